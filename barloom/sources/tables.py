"""Parquet-backed tables with atomic, append-only loads.

Each load is written to its own folder and is committed only once its receipt, a small commit file, exists.
Readers and restarted jobs therefore see all of a load or none of it, even on object stores. A table supports
one writer at a time. Data files are immutable; a compacted load may supersede earlier loads with the same rows.
"""

import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from functools import cached_property
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructType

from barloom.functions.text import quoted
from barloom.operators.panel import keep_max_per_key
from barloom.schemas import build_schema
from barloom.session import create_isolated_session, create_local_df
from barloom.sources.buckets import BUCKETED_JOIN_CONF, read_folder
from barloom.sources.files import Location
from barloom.sources.parquet import RowCountError, read_parquet, write_parquet

# The name of the load that wrote a row. Names sort in commit order.
LOAD = build_schema(load=StringType())

# Whether a reconciled or extended row's key was new to the table.
IS_NEW = build_schema(is_new=BooleanType())

_DELETED = build_schema(_deleted=BooleanType())
_COMPLETE = "complete"
_COMPACTED = "compacted"


def parse_load_tag(load: str) -> str:
    """Extract the tag from a load name."""
    return load.split("-", 2)[2]


class AppendOnlyTable:
    """An append-only table."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Location(spark, path)
        self.path = self.folder.path
        self._description = self.folder / "_table.json"
        self._receipt_folder = self.folder / "_receipts"
        self._receipts: dict[str, dict[str, Any]] = {}
        self._own_loads: set[str] = set()

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._description.exists()

    def create(
        self, schema: StructType, history: str | None = None, keys: Sequence[str] = ()
    ) -> Self:
        """Create the table if it does not exist.

        ``history`` is the path of a Parquet dataset with the table's initial rows. It is read in
        place and never modified, so even a very large archive can be registered without copying.
        """
        if not self.exists():
            if self.folder.names():
                raise ValueError(
                    f"{self.path} holds other data; adopt it as a new table's history"
                )
            history = history and Location(self.spark, history).absolute()
            metadata = {
                "schema": schema.jsonValue(),
                "history": history,
                "keys": list(keys),
            }
            self._description.write_record(metadata)
        return self

    @cached_property
    def _described(self) -> dict[str, Any]:
        if not self.exists():
            raise FileNotFoundError(f"there is no table at {self.path}")
        return self._description.read_record()

    @property
    def schema(self) -> StructType:
        """The schema that the table was created with."""
        return StructType.fromJson(self._described["schema"])

    @property
    def keys(self) -> list[str]:
        """The key columns if this is the change log of a ``KeyedTable``, otherwise an empty list."""
        return self._described["keys"]

    @property
    def history(self) -> str | None:
        """The path of the table's initial dataset, if any."""
        return self._described["history"]

    def path_of(self, load: str) -> str:
        """Return the folder path of a load."""
        return f"{self.path}/load={load}"

    def _logged(self) -> list[str]:
        """Return the names of all loads ever committed, oldest first."""
        return self._receipt_folder.names()

    def loads(self) -> list[str]:
        """Return the names of the active loads, oldest first, formatted as ``<number>-<attempt>-<tag>``."""
        committed_loads = self._logged()
        for index in reversed(range(len(committed_loads))):
            if parse_load_tag(committed_loads[index]) == _COMPACTED:
                return (
                    self.receipt(committed_loads[index])["beside"]
                    + committed_loads[index:]
                )
        return committed_loads

    def superseded(self) -> list[str]:
        """Return the unreferenced folders: superseded loads and orphans from failed writes."""
        existing_loads = {
            name.removeprefix("load=")
            for name in self.folder.names()
            if name.startswith("load=")
        }
        return sorted(map(self.path_of, existing_loads - set(self.loads())))

    def load_tagged(self, tag: str) -> str | None:
        """Return the name of the latest load with this tag, even if superseded, or ``None``."""
        return next(
            (name for name in self._logged()[::-1] if parse_load_tag(name) == tag), None
        )

    def receipt(self, load: str) -> dict[str, Any]:
        """Return a load's commit metadata: its notes, its metrics, and its name under the ``load`` key."""
        if load not in self._receipts:
            self._receipts[load] = (self._receipt_folder / load).read_record()
        return self._receipts[load]

    def newest_receipts(self) -> Iterator[dict[str, Any]]:
        """Lazily read the receipts, newest first, skipping those written by ``replace_loads``."""
        return (
            self.receipt(name)
            for name in self._logged()[::-1]
            if parse_load_tag(name) != _COMPACTED
        )

    def read_loads(self, *extra_schemas: StructType) -> DataFrame:
        """Read all active loads, with the table's columns plus those in ``extra_schemas``."""
        df = self.read_only(
            self.loads(),
            *(extra_schema for extra_schema in extra_schemas if extra_schema != LOAD),
        )
        return df.selectExpr(
            *map(quoted, build_schema(self.schema, *extra_schemas).fieldNames())
        )

    def read_only(self, loads: Sequence[str], *extra_schemas: StructType) -> DataFrame:
        """Read the given loads, including the ``load`` column, without listing the files of any other load."""
        schema = build_schema(self.schema, *extra_schemas, LOAD)
        if not loads:
            return create_local_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self.path_of, loads))

    def read_as_stored(self, loads: Sequence[str]) -> DataFrame:
        """Read one or more loads, merging their schemas."""
        return self.spark.read.parquet(*map(self.path_of, loads), mergeSchema=True)

    def read_load(self, load: str, *extra_schemas: StructType) -> DataFrame:
        """Read a single load."""
        return read_parquet(
            self.spark, self.path_of(load), build_schema(self.schema, *extra_schemas)
        )

    def read_buckets(self, load: str, *extra_schemas: StructType) -> DataFrame:
        """Like ``read_load``, but expose the load's bucketing, if any, to Spark."""
        df = read_folder(self.spark, self.path_of(load))
        schema = build_schema(self.schema, *extra_schemas)
        missing_columns = {
            field.name: F.lit(None).cast(field.dataType)
            for field in schema
            if field.name not in df.columns
        }
        return df.withColumns(missing_columns | {"load": F.lit(load)}).selectExpr(
            *map(quoted, schema.fieldNames())
        )

    def read_history(self, *extra_schemas: StructType) -> DataFrame:
        """Read the table's initial dataset. Columns in ``extra_schemas`` are NULL."""
        if self.history is None:
            return create_local_df(
                self.spark, [], build_schema(self.schema, *extra_schemas)
            )
        return read_parquet(
            self.spark, self.history, build_schema(self.schema, *extra_schemas)
        )

    def read(self, *extra_schemas: StructType) -> DataFrame:
        """Read a snapshot of the table. Loads committed later are not visible in the result."""
        return self.read_history(*extra_schemas).unionByName(
            self.read_loads(*extra_schemas)
        )

    def _aside_path(self, load: str) -> str:
        return f"{self.path}/_set_aside/{load}"

    def read_set_aside(self, schema: StructType, load: str | None = None) -> DataFrame:
        """Read the quarantine report of one load, or of all loads by default."""
        receipts = [self.receipt(load)] if load else self.newest_receipts()
        paths = [
            self._aside_path(receipt["load"])
            for receipt in receipts
            if receipt.get("set_aside")
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_df(self.spark, [], schema)
        )

    def _next_number(self) -> int:
        return 1 + max(
            (int(name.partition("-")[0]) for name in self._logged()), default=0
        )

    def append(
        self,
        df: DataFrame,
        tag: str = "rows",
        notes: Mapping[str, Any] | None = None,
        measure: Mapping[str, str] | None = None,
        set_aside: DataFrame | None = None,
        expected_rows: int | None = None,
        buckets: int | None = None,
        dealt: bool = False,
    ) -> dict[str, Any]:
        """Append ``df`` as one load, matching columns by name, and return its receipt.

        ``set_aside`` is a report of quarantined rows, committed with the load. The load is not committed
        if its row count differs from ``expected_rows``. See ``write_parquet`` for ``buckets`` and ``dealt``.
        """
        actual_types = dict(df.dtypes)
        mismatched_columns = [
            f.name
            for f in self.schema
            if actual_types.get(f.name) != f.dataType.simpleString()
        ]
        if mismatched_columns:
            raise ValueError(
                f"columns missing or of another type than in {self.path}: {mismatched_columns}"
            )
        sequence_number = self._next_number()
        load = f"{sequence_number:09d}-{uuid.uuid4().hex[:8]}-{tag}"
        self._own_loads.add(load)
        # Compaction plans its files from the sizes of earlier loads, so append-only tables keep the session's codec.
        codec_options = (
            {}
            if self.keys
            else {
                "compression": self.spark.conf.get(
                    "spark.sql.parquet.compression.codec"
                )
            }
        )
        result = write_parquet(
            df,
            self.path_of(load),
            buckets=buckets,
            dealt=dealt,
            measure=measure,
            **codec_options,
        )
        if expected_rows not in (None, result.row_count):
            raise RowCountError(
                f"got {result.row_count} rows for {self.path} instead of {expected_rows}"
            )
        receipt = {"load": load, **result.figures, **(notes or {})}
        if set_aside is not None:
            receipt["set_aside"] = write_parquet(
                set_aside, self._aside_path(load)
            ).row_count
        if self._next_number() != sequence_number:
            raise RuntimeError(
                f"another job wrote to {self.path} meanwhile; this load was not stored"
            )
        (self._receipt_folder / load).write_record(receipt)
        return receipt

    def replace_loads(self, loads: Sequence[str], df: DataFrame) -> None:
        """Supersede ``loads`` with one compacted load. ``df`` must hold the same rows in a different layout.

        The original receipts are retained, including their notes and tags. Afterwards, unreferenced folders
        written by this instance are deleted.
        """
        retained_loads = sorted(set(self.loads()) - set(loads))
        self.append(
            df,
            _COMPACTED,
            {"beside": retained_loads},
            expected_rows=self.read_only(loads).count(),
        )
        for load in self._own_loads - set(self.loads()):
            Location(self.spark, self.path_of(load)).remove()
            self._own_loads.remove(load)

    def append_once(self, df: DataFrame, tag: str) -> str:
        """Append idempotently, skipping the write if a load already has this tag. Return the load name."""
        return self.load_tagged(tag) or self.append(df, tag)["load"]


class KeyedTable:
    """A merge-on-read table with one row per key. Key columns are never NULL.

    An update writes only the changed rows, and reads merge them into the latest full snapshot. The
    cost of an update therefore scales with its own size, not the table's.

    A table keyed by ticker and date can store its full snapshots in ``buckets``. It is then read in an
    isolated session that merges updates with a bucketed join, which avoids shuffling the snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        buckets: int | None = None,
    ) -> None:
        self.log = AppendOnlyTable(
            create_isolated_session(spark, BUCKETED_JOIN_CONF) if buckets else spark,
            path,
        )
        self.keys = list(keys)
        self.buckets = buckets

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open an existing keyed table."""
        keys = AppendOnlyTable(spark, path).keys
        if not keys:
            raise ValueError(f"the table at {path} has no keys")
        return cls(spark, path, keys)

    def create(self, schema: StructType, history: str | None = None) -> Self:
        """Create the table if it does not exist; see ``AppendOnlyTable.create``."""
        self.log.create(schema, history, self.keys)
        return self

    def replace(self, df: DataFrame, dealt: bool = False) -> Self:
        """Overwrite the table with ``df``, creating it if needed. See ``write_parquet`` for ``dealt``."""
        self.create(df.schema).log.append(
            df, _COMPLETE, buckets=self.buckets, dealt=dealt
        )
        return self

    def upsert(
        self, df: DataFrame, tag: str | None = None, delete: DataFrame | None = None
    ) -> str:
        """Upsert ``df``, delete the keys in ``delete``, and return the load name.

        Each key may appear only once across both inputs. Repeating a tag is a no-op.
        """
        if delete is not None:
            df = df.unionByName(
                delete.selectExpr(*self.keys, "true AS _deleted"),
                allowMissingColumns=True,
            )
        return self.log.append_once(df, tag) if tag else self.log.append(df)["load"]

    def reconcile(
        self, existing_df: DataFrame, desired_df: DataFrame, tag: str | None = None
    ) -> str:
        """Update ``existing_df``, a subset of this table, to match ``desired_df``, writing only the differences."""
        value_columns = [
            name for name in self.log.schema.fieldNames() if name not in self.keys
        ]
        struct_expr = f"struct({', '.join(map(quoted, value_columns))})"
        joined_df = desired_df.selectExpr(*self.keys, f"{struct_expr} AS wanted").join(
            existing_df.selectExpr(*self.keys, f"{struct_expr} AS stored"),
            self.keys,
            "full",
        )
        changes_df = joined_df.where("wanted IS DISTINCT FROM stored")
        flag_exprs = ["stored IS NULL AS is_new", "wanted IS NULL AS _deleted"]
        return self.upsert(
            changes_df.selectExpr(*self.keys, "wanted.*", *flag_exprs), tag
        )

    def read_updated(self, tags: Collection[str]) -> DataFrame:
        """Read the current rows written under ``tags``, which must cover every load from some point onward."""
        changes_df = self.log.read_only(
            [name for name in self.log.loads() if parse_load_tag(name) in tags],
            _DELETED,
        )
        return (
            self._newest(changes_df)
            .where("_deleted IS NOT TRUE")
            .drop("_deleted", "load")
        )

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        return keep_max_per_key(
            changes_df, self.keys, "int(substring_index(load, '-', 1))"
        )

    def read(self, *extra_schemas: StructType) -> DataFrame:
        """Read the current row for each key, including any ``extra_schemas`` columns stored in its load."""
        columns = [
            quoted(name)
            for name in build_schema(self.log.schema, *extra_schemas).fieldNames()
        ]
        read_schemas = [
            extra_schema for extra_schema in extra_schemas if extra_schema != LOAD
        ] + [_DELETED, LOAD]
        log_df = self.log.read_loads(*read_schemas)
        snapshot_load = self.log.load_tagged(_COMPLETE) or ""
        if snapshot_load and self.buckets:
            base_df = self.log.read_buckets(snapshot_load, *read_schemas)
        else:
            base_df = (
                log_df.where(f"load = '{snapshot_load}'")
                if snapshot_load
                else self.log.read_history(*read_schemas)
            )
        update_loads = [name for name in self.log.loads() if name > snapshot_load]
        if not update_loads:
            return base_df.selectExpr(*columns)
        changes_df = log_df.where(f"load > '{snapshot_load}'")
        latest_df = changes_df if len(update_loads) == 1 else self._newest(changes_df)
        unchanged_df = base_df.join(changes_df, self.keys, "left_anti")
        return unchanged_df.unionByName(
            latest_df.where("_deleted IS NOT TRUE")
        ).selectExpr(*columns)

    def compact(self) -> list[str]:
        """Write a full snapshot to speed up reads, and return the folders it supersedes.

        These include orphans from failed writes. The caller should delete them once no reader uses them.
        """
        superseded_paths = [
            f"{self.log.path}/{name}" for name in self.log.folder.names()
        ]
        self.replace(self.read())
        return superseded_paths
