"""A directory of market tables, each a Parquet file or directory named ``<table>.parquet``."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from barloom import schemas
from barloom.operators.blocks import feature_matrix
from barloom.operators.panel import (
    current_bars,
    get_current_histories,
    high_water_mark,
    restrict_to_universe,
)
from barloom.session import new_scratch_path
from barloom.sources.landing import DropTable, TextFiles
from barloom.sources.tables import AppendOnlyTable
from barloom.sources.universe import write_universe

TABLES = {
    "daily_bars": schemas.BAR_SCHEMA,
    "bar_drops": schemas.DROP_SCHEMA,
    "landed_files": schemas.FILE_LISTING_SCHEMA,
    "drop_lines": schemas.LINE_SCHEMA,
    "upload_lines": schemas.LINE_SCHEMA,
    "ticker_master": schemas.TICKER_MASTER_SCHEMA,
    "ticker_metrics": schemas.METRICS_SCHEMA,
    "metrics_feed": schemas.METRICS_SCHEMA,
    "watchlist": schemas.UNIVERSE_SCHEMA,
    "training_samples": schemas.SAMPLE_SCHEMA,
    "event_samples": schemas.SAMPLE_SCHEMA,
    "net_weights": schemas.WEIGHTS_SCHEMA,
}


@dataclass(frozen=True)
class Market:
    """Reads the tables in a directory using their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read all rows of a table as stored."""
        return self.spark.read.schema(TABLES[name]).parquet(self.path(name))

    def stream(self, name: str) -> DataFrame:
        """Read a table as a file stream."""
        # The streaming file source accepts only directories and globs; this glob also matches a single file.
        pattern = f"{self.folder}/{{{name}}}.parquet"
        return self.spark.readStream.schema(TABLES[name]).parquet(pattern)

    def bars(self) -> DataFrame:
        """Return the current version of every daily bar."""
        return current_bars(self.table("daily_bars"))

    def histories(self, num_buckets: int | None = None) -> DataFrame:
        """Return the same rows as ``bars``, partitioned for per-ticker operations that use all columns."""
        return get_current_histories(self.table("daily_bars"), num_buckets)

    def watched_bars(self) -> DataFrame:
        """Return the current bars for the tickers on the watchlist."""
        return restrict_to_universe(self.bars(), self.table("watchlist"))

    def matrix(self) -> DataFrame:
        """Return the watchlist's feature matrix as a lazy plan, so unused columns are pruned."""
        return feature_matrix(self.watched_bars())

    def mark(self, name: str = "daily_bars") -> dt.date | None:
        """Return a table's high-water mark (its maximum date)."""
        return high_water_mark(self.table(name))

    def screen_inputs(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the bars, security master and metrics, in the argument order that screens expect."""
        return (
            self.table("daily_bars"),
            self.table("ticker_master"),
            self.table("ticker_metrics"),
        )

    def listing(self, folder: str) -> DataFrame:
        """Return the file listing for one folder of the landing zone."""
        return self.table("landed_files").where(f"folder = '{folder}'")

    def drops(self) -> DropTable:
        """Return the typed daily files pending merge."""
        return DropTable(self.table("bar_drops"))

    def daily_csv_files(self) -> TextFiles:
        """Return the daily CSV files pending conversion, fingerprinted by ``landed_at`` to detect redeliveries."""
        headers_df = self.listing("daily").selectExpr(
            "*", "string(landed_at) AS fingerprint"
        )
        return TextFiles(headers_df, self.table("drop_lines"))

    def uploads(self) -> TextFiles:
        """Return the uploaded files, each of which has its own schema."""
        return TextFiles(self.listing("uploads"), self.table("upload_lines"))

    def writable(self, name: str) -> AppendOnlyTable:
        """Create a scratch table initialized from a stored table, without copying its data."""
        table = AppendOnlyTable(self.spark, new_scratch_path(self.spark, name))
        return table.create(TABLES[name], history=self.path(name))

    def publish_watchlist(self) -> str:
        """Write the watchlist as a universe file in the scratch directory and return its path."""
        return write_universe(
            self.table("watchlist"), new_scratch_path(self.spark, "watchlist")
        )
