"""Fault injection to simulate a job crashing at a chosen point."""

from contextlib import contextmanager

import pytest

from tripmart.storage.table import Table


@contextmanager
def fail_before_publishing(table_name):
    """Inject a failure between writing and publishing the table, and assert the block raises it."""
    original_publish = Table._publish

    def publish_or_fail(table, *args):
        if table.path.endswith(f"/{table_name}"):
            raise RuntimeError("stopped by the test")
        original_publish(table, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_publish", publish_or_fail)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
