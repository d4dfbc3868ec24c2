"""Versioned overwrites using a stage-and-swap commit.

New data is written once, to a staging location (a draft) next to the target, and renamed into place only when
complete. The replaced data is kept as a previous version that can be restored. Versions are never deleted here;
retention is up to the data owner. On stores that implement rename as a copy, the swap is not instantaneous.
"""

import logging
import posixpath
import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from barloom.sources.files import Location

log = logging.getLogger(__name__)

# Identifies a catalog table name passed in place of a path.
CATALOG_PREFIX = "table:"

# Captures a previous version's number and the id of the write attempt that replaced it.
_VERSION_PATTERN = re.compile(r"v(\d+)_([0-9a-f]+)")


class VersionStore(ABC):
    """Manages a dataset's ``current`` location, drafts and previous versions. Supports one writer at a time."""

    current: str

    @abstractmethod
    def is_taken(self) -> bool:
        """Return whether the current location is occupied."""

    @abstractmethod
    def _labels(self) -> list[str]: ...

    @abstractmethod
    def _place(self, label: str) -> str: ...

    @abstractmethod
    def _exists(self, location: str) -> bool: ...

    @abstractmethod
    def _move(self, source: str, target: str) -> None: ...

    @abstractmethod
    def _discard(self, staging_location: str) -> None: ...

    def _earlier(self) -> list[re.Match]:
        return list(
            filter(None, map(_VERSION_PATTERN.fullmatch, sorted(self._labels())))
        )

    def earlier(self) -> list[str]:
        """Return the locations of the previous versions, oldest first."""
        return [self._place(version[0]) for version in self._earlier()]

    def readable(self) -> str:
        """Return the current location, or that of the version being replaced if a job failed mid-swap."""
        if not self.is_taken():
            for version in self._earlier()[-1:]:
                if f"draft_{version[2]}" in self._labels():
                    return self._place(version[0])
        return self.current

    def _swap_in(self, source: str, attempt_id: str) -> None:
        if not self._exists(self.current):
            self._move(source, self.current)
            return
        version_number = 1 + max(
            (int(version[1]) for version in self._earlier()), default=0
        )
        backup_location = self._place(f"v{version_number:06d}_{attempt_id}")
        self._move(self.current, backup_location)
        try:
            self._move(source, self.current)
        except BaseException:
            self._move(backup_location, self.current)
            raise
        log.info(
            "replaced %s; its earlier rows are kept as %s",
            self.current,
            backup_location,
        )

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield a staging location, and promote it to the current version if the block succeeds."""
        attempt_id = uuid.uuid4().hex[:12]
        staging_location = self._place(f"draft_{attempt_id}")
        try:
            yield staging_location
        except BaseException:
            self._discard(staging_location)
            raise
        self._swap_in(staging_location, attempt_id)

    @contextmanager
    def replacement(self) -> Iterator[str]:
        """Yield a staging location if data already exists, otherwise the current location to avoid a rename."""
        if self.is_taken():
            with self.draft() as staging_location:
                yield staging_location
        else:
            yield self.current

    def restore(self) -> None:
        """Roll back to the most recent previous version. Calling this again undoes the rollback."""
        if not (previous_versions := self.earlier()):
            raise FileNotFoundError(f"{self.current} has no earlier version")
        self._swap_in(previous_versions[-1], uuid.uuid4().hex[:12])


class FolderVersionStore(VersionStore):
    """Version store for a folder. Other versions are kept in the sibling ``_versions/<name>``, which scans skip."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._location = Location(spark, path)
        self.current = self._location.path

    def is_taken(self) -> bool:
        """Return whether the path is a file or a non-empty folder."""
        return not self._location.is_empty()

    def _labels(self) -> list[str]:
        return Location(self._spark, self._place("")).names()

    def _place(self, label: str) -> str:
        parent, name = posixpath.split(self._location.absolute())
        return posixpath.join(parent, "_versions", name, label)

    def _exists(self, location: str) -> bool:
        return Location(self._spark, location).exists()

    def _move(self, source: str, target: str) -> None:
        Location(self._spark, source).move_to(Location(self._spark, target))
        self._spark.catalog.refreshByPath(target)

    def _discard(self, staging_location: str) -> None:
        Location(self._spark, staging_location).remove()


class TableVersionStore(VersionStore):
    """Version store for a catalog table. Other versions are kept as tables named ``<name>__<version>``."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        database, _, table = name.replace("`", "").lower().rpartition(".")
        self._spark = spark
        self._database = database or spark.catalog.currentDatabase()
        self._prefix = f"{table}__"
        self.current = f"{self._database}.{table}"

    def is_taken(self) -> bool:
        """Return whether the table exists."""
        return self._exists(self.current)

    def _labels(self) -> list[str]:
        tables = self._spark.catalog.listTables(self._database, f"{self._prefix}*")
        return [table.name.removeprefix(self._prefix) for table in tables]

    def _place(self, label: str) -> str:
        return f"{self._database}.{self._prefix}{label}"

    def _exists(self, location: str) -> bool:
        return self._spark.catalog.tableExists(location)

    def _move(self, source: str, target: str) -> None:
        self._spark.sql(f"ALTER TABLE {source} RENAME TO {target}")

    def _discard(self, staging_location: str) -> None:
        self._spark.sql(f"DROP TABLE IF EXISTS {staging_location}")


def get_version_store(spark: SparkSession, path: str) -> VersionStore:
    """Return the version store for a folder, or for the catalog table given as ``table:<name>``."""
    if str(path).startswith(CATALOG_PREFIX):
        return TableVersionStore(spark, path.removeprefix(CATALOG_PREFIX))
    return FolderVersionStore(spark, path)
