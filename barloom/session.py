"""Spark session setup and shared scratch storage for intermediate job output."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_NANOS_AS_LONG_KEY = "spark.sql.legacy.parquet.nanosAsLong"

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # pandas writes nanosecond timestamps, which Spark cannot read by default.
    _NANOS_AS_LONG_KEY: "true",
    # Keep each ticker's window partition in memory: 32,768 bars cover 130 trading years.
    "spark.sql.windowExec.buffer.in.memory.threshold": "32768",
    # Wide plans and streaming micro-batches generate more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Avoid generated methods that are too large for the JVM to JIT-compile.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Write partitioned output without sorting it first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Store streaming state on disk in RocksDB rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Clean up checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the call site of each Column makes building plans several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. If ``master`` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("barloom").config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_isolated_session(
    spark: SparkSession, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session on the same cluster with its own temp views and the config of ``spark`` plus ``extra_conf``."""
    session = spark.newSession()
    runtime_overrides = spark.conf.getAll.items() - session.conf.getAll.items()
    for key, value in (*runtime_overrides, *(extra_conf or {}).items()):
        session.conf.set(key, value)
    return session


def allow_nanosecond_timestamps(spark: SparkSession) -> None:
    """Configure an externally created session to read nanosecond Parquet timestamps as longs instead of failing."""
    spark.conf.set(_NANOS_AS_LONG_KEY, "true")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="barloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A fresh path under ``spark.checkpoint.dir``.

    Only a local session without that setting falls back to a temporary folder of its own.
    """
    return f"{_get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def enable_checkpoints(spark: SparkSession) -> None:
    """Set the SparkContext's checkpoint directory to the shared directory, unless one is already set."""
    checkpoint_dir = _get_checkpoint_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so that the data survives executor loss."""
    enable_checkpoints(rows.sparkSession)
    return rows.checkpoint()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow to avoid running Python tasks."""
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
