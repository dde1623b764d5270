"""Versioned Parquet tables with atomic commits, so an interrupted job never exposes partial output.

Overwriting a directory deletes the old rows before the new ones are fully written. Instead, each
write goes to the next numbered directory and is committed by adding a small marker file::

    table/00000001/part-*.parquet
    table/00000001/_COMPLETE.json
    table/00000002/...

A table supports one writer at a time and any number of readers.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plaintscope.runtime import filesystem
from plaintscope.runtime.filesystem import PathType, OwnFolder, join
from plaintscope.sources.files import read_parquet

_COMMIT_MARKER = "_COMPLETE.json"
_BLANK = "is_blank"
_VERSION_DIGITS = 8
_VERSION_GLOB = "[0-9]" * _VERSION_DIGITS

# Retain the previous version for readers that are still using it.
_VERSIONS_TO_RETAIN = 2


@dataclass(frozen=True)
class Version:
    """A committed table version: its directory, its rows, and the JSON metadata saved with it."""

    folder: str
    rows: DataFrame
    notes: dict[str, Any]

    @property
    def is_blank(self) -> bool:
        """Whether this is the empty version that a table was created with."""
        return self.notes.get(_BLANK, False)


class VersionedTable:
    """A table that is replaced atomically. Readers see the old version until the next commit."""

    def __init__(self, spark: SparkSession, path: PathType):
        self.spark = spark
        self.path = str(path)
        self._own_folders: list[OwnFolder] = []

    def folders(self) -> list[str]:
        """Return the directories of all committed versions, oldest first."""
        names = filesystem.list_subdirs(
            self.spark, self.path, _VERSION_GLOB, holding=_COMMIT_MARKER
        )
        return [join(self.path, name) for name in names]

    def exists(self) -> bool:
        """Return whether a committed version exists."""
        return bool(self.folders())

    def is_begun(self) -> bool:
        """Return whether any version exists, committed or not."""
        return bool(filesystem.count_glob_matches(self.spark, self.path, _VERSION_GLOB))

    def current(self) -> Version:
        """Return the latest committed version."""
        folders = self.folders()
        if not folders:
            raise FileNotFoundError(f"There is no stored table at {self.path}")
        marker = json.loads(
            filesystem.read_text(self.spark, join(folders[-1], _COMMIT_MARKER))
        )
        schema = StructType.fromJson(marker["schema"])
        df = read_parquet(self.spark, marker["source"] or folders[-1], schema)
        return Version(folders[-1], df, marker["notes"])

    def read(self) -> DataFrame:
        """Return the rows of the current version."""
        return self.current().rows

    def create(self, schema: StructType, source: PathType | None = None) -> None:
        """Create the table if it does not exist, empty or referencing the Parquet at ``source``."""
        if not self.exists():
            source = source and filesystem.qualify_path(self.spark, source)
            self._mark_complete(
                self._new_folder(), schema, {_BLANK: source is None}, source
            )

    def add(
        self,
        df: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        check: Callable[[DataFrame], None] | None = None,
        notes: dict[str, Any] | None = None,
    ) -> None:
        """Write and commit the next version. Roll back if ``check`` raises on the written data."""
        folder = self._new_folder()
        try:
            df.write.mode("append").partitionBy(*partition_by).parquet(folder.path)
            if check:
                check(read_parquet(self.spark, folder.path, df.schema))
        except Exception:
            folder.remove()
            raise
        self._mark_complete(folder, df.schema, notes or {})

    def replace(self, df: DataFrame, **options: Any) -> None:
        """Commit a version with :meth:`add`, then remove old versions written by this instance.

        ``df`` may be derived from the table itself.
        """
        self.add(df, **options)
        while len(self._own_folders) > _VERSIONS_TO_RETAIN:
            self._own_folders.pop(0).remove()

    def superseded_folders(self) -> list[str]:
        """List older versions, committed or not, for an external retention job to remove."""
        current_folder = self.current().folder
        names = filesystem.list_subdirs(self.spark, self.path, _VERSION_GLOB)
        return [
            folder
            for name in names
            if (folder := join(self.path, name)) < current_folder
        ]

    def remove_superseded(self) -> dict[str, bool]:
        """Remove the superseded versions created by this run.

        Returns a mapping from each superseded directory to whether it was removed.
        """
        folders = self.superseded_folders()
        owned_folders = [OwnFolder.made_at(self.spark, folder) for folder in folders]
        for folder in filter(None, owned_folders):
            folder.remove()
        return dict(zip(folders, map(bool, owned_folders)))

    def _new_folder(self) -> OwnFolder:
        existing_versions = filesystem.list_subdirs(
            self.spark, self.path, _VERSION_GLOB
        )
        next_version = int(existing_versions[-1]) + 1 if existing_versions else 1
        return OwnFolder(
            self.spark, join(self.path, f"{next_version:0{_VERSION_DIGITS}d}")
        )

    def _mark_complete(
        self,
        folder: OwnFolder,
        schema: StructType,
        notes: dict,
        source: str | None = None,
    ) -> None:
        marker = {"schema": schema.jsonValue(), "notes": notes, "source": source}
        filesystem.create_text(
            self.spark, join(folder.path, _COMMIT_MARKER), json.dumps(marker)
        )
        self._own_folders.append(folder)
