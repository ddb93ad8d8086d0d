"""Check queries that have exact results against their reference implementations."""

from tests.support import by_hand
from tests.support.compare import assert_same_rows, sql_table
from tripmart import plain_sql
from tripmart.queries import QUERIES

EXACT_QUERIES = [
    name for name in QUERIES if name in plain_sql.names() or hasattr(by_hand, name)
]


def assert_matches_reference(query_name, result, folder):
    """Assert that a query result (an Arrow table) matches its SQL or brute-force reference."""
    if query_name in plain_sql.names():
        expected = sql_table(query_name, folder)
        assert result.schema.names == expected.schema.names
        assert result.schema.types == expected.schema.types
        assert_same_rows(result.to_pylist(), expected.to_pylist())
        return
    if query_name.startswith("load_"):
        assert result["_loaded_at"].null_count == 0
        result = result.drop_columns("_loaded_at")
    assert_same_rows(result.to_pylist(), getattr(by_hand, query_name)(folder))
