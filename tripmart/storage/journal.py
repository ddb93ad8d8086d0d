"""A log of sequentially numbered JSON records that tracks commits and completed work."""

import json
from typing import Any

from pyspark.sql import SparkSession

from tripmart.storage.files import Folder

Record = dict[str, Any]


class Journal:
    """An append-only log with one file per record. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._length = 0
        self._records: dict[int, Record] = {}

    def __len__(self) -> int:
        # Exponential search finds the end of a long journal without listing the folder.
        length, step = self._length, 1
        while step:
            if self._folder.has(_file_name(length + step)):
                length, step = length + step, step * 2
            else:
                step //= 2
        self._length = length
        return length

    def latest(self) -> Record:
        """Return the latest record, or an empty dict if the journal is empty."""
        length = len(self)
        return self._record(length) if length else {}

    def records(self) -> list[Record]:
        """Return all records, oldest first."""
        return [self._record(seq_num) for seq_num in range(1, len(self) + 1)]

    def append(self, record: Record) -> None:
        """Append a record atomically."""
        self._folder.create_text(
            _file_name(len(self) + 1), json.dumps(record, indent=1)
        )

    def _record(self, seq_num: int) -> Record:
        if seq_num not in self._records:
            self._records[seq_num] = json.loads(
                self._folder.read_text(_file_name(seq_num))
            )
        return self._records[seq_num]


def _file_name(seq_num: int) -> str:
    return f"{seq_num:010d}.json"
