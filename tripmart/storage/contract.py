"""Table contracts, schema validation, and the error raised when a write violates a contract."""

from dataclasses import dataclass

from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Contract:
    """A table's schema, not-null constraints and physical layout.

    `partition_by` names a date column. Within a partition, rows are sorted across and within files
    by `cluster_by`, which enables data skipping on Parquet statistics. End `cluster_by` with a
    unique column so that a skewed value can be spread over many files and tasks.

    `sort_by` only sorts rows within each file, which requires no shuffle.
    """

    schema: StructType
    not_null: tuple[str, ...] = ()
    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()


class ContractViolation(ValueError):
    """Raised when a write violates the table's contract.

    `problem` is `missing_column`, `extra_column`, `wrong_type` or `null_value`.
    """

    def __init__(self, problem: str, column: str):
        super().__init__(f"Write refused: {problem} at {column}")
        self.problem = problem
        self.column = column


def require_same_columns(actual: StructType, expected: StructType) -> None:
    """Raise `ContractViolation` if column names or types differ, ignoring order and nullability."""
    for field in expected:
        if field.name not in actual.names:
            raise ContractViolation("missing_column", field.name)
    for field in actual:
        if field.name not in expected.names or actual.names.count(field.name) > 1:
            raise ContractViolation("extra_column", field.name)
    for field in expected:
        if actual[field.name].dataType.simpleString() != field.dataType.simpleString():
            raise ContractViolation("wrong_type", field.name)
