"""Job history stored as sequentially numbered small JSON records on shared storage."""

import json

from pyspark.sql import SparkSession

from plaintscope.runtime import filesystem
from plaintscope.runtime.filesystem import PathType, join


class Journal:
    """An append-only log of immutable, atomically written records numbered from 1."""

    def __init__(self, spark: SparkSession, folder: PathType):
        self._spark = spark
        self._folder = folder

    def __len__(self) -> int:
        return filesystem.count_glob_matches(self._spark, self._folder, "*.json")

    def __getitem__(self, sequence_number: int) -> dict:
        return json.loads(
            filesystem.read_text(self._spark, self._path(sequence_number))
        )

    def latest(self) -> dict | None:
        """Return the latest record, or ``None`` if the journal is empty."""
        sequence_number = len(self)
        return self[sequence_number] if sequence_number else None

    def append(self, record: dict) -> None:
        """Append a record with the next sequence number."""
        filesystem.create_text(
            self._spark, self._path(len(self) + 1), json.dumps(record)
        )

    def _path(self, sequence_number: int) -> str:
        return join(self._folder, f"{sequence_number:010d}.json")
