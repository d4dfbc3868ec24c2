"""Universe files: CSV with a header and a ``ticker`` column."""

from pyspark.sql import DataFrame, SparkSession

from barloom.sources.versions import FolderVersionStore

# Tickers must round-trip exactly: do not trim whitespace or parse any ticker as NULL.
_VERBATIM_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\x00",
}


def write_universe(tickers_df: DataFrame, path: str) -> str:
    """Overwrite the universe at ``path`` with the non-null tickers, and return the path."""
    non_null_df = tickers_df.select("ticker").where("ticker IS NOT NULL")
    with FolderVersionStore(
        non_null_df.sparkSession, path
    ).replacement() as output_path:
        non_null_df.write.options(**_VERBATIM_CSV_OPTIONS).csv(
            output_path, mode="overwrite", quoteAll=True
        )
    return path


def read_universe(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``ticker`` column of a CSV file or folder as strings, preserving leading zeros."""
    input_path = FolderVersionStore(spark, path).readable()
    return (
        spark.read.options(**_VERBATIM_CSV_OPTIONS)
        .csv(input_path, multiLine=True)
        .select("ticker")
    )
