"""Queries that split ticker histories into frames, sliding windows and labelled samples."""

from pyspark.sql import DataFrame, SparkSession

from barloom.jobs.sequences import write_frames, write_training_set, write_windows
from barloom.operators import frames, samples, sliding
from barloom.operators.channels import CAUSAL_CHANNELS
from barloom.schemas import BAR_KEYS
from barloom.session import new_scratch_path
from barloom.sources.market import Market

QUARTER = 60


def build_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return frames of one trading year and their remainders, with three channels per bar."""
    return write_frames(
        Market(spark, folder).bars(), new_scratch_path(spark, "frames")
    ).read()


def _materialize_windows(spark: SparkSession, folder: str, **shape) -> DataFrame:
    market = Market(spark, folder)
    output_path = new_scratch_path(spark, "windows")
    return write_windows(
        market.bars(), market.publish_watchlist(), output_path, **shape
    ).read()


def build_sliding_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the watchlist's windows of one trading year, keeping short years as remainders."""
    return _materialize_windows(spark, folder)


def dense_sliding_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return every quarter-length sliding window, for sequence models that need many samples."""
    windows_df = _materialize_windows(
        spark, folder, size=QUARTER, include_last=True, remainders=False
    )
    return windows_df.drop("is_remainder")


def build_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return samples with forward-aligned channels, which leak the label into the tensor."""
    labelled_df = frames.training_set(Market(spark, folder).bars())
    return write_training_set(labelled_df, new_scratch_path(spark, "samples")).read()


def causal_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return samples with causal channels, which use no data from later bars."""
    labelled_df = frames.training_set(
        Market(spark, folder).bars(), channels=CAUSAL_CHANNELS
    )
    return write_training_set(labelled_df, new_scratch_path(spark, "samples")).read()


def label_leak_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit each tensor position of the forward-aligned samples for label leakage."""
    return samples.audit_label_leakage(
        frames.training_set(Market(spark, folder).bars())
    )


def _numbered(spark: SparkSession, folder: str) -> DataFrame:
    return frames.assign_frames(Market(spark, folder).bars().select(*BAR_KEYS))


def tumbling_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Return the frame ID and position of every bar in a complete frame."""
    return _numbered(spark, folder).where("NOT is_remainder").drop("is_remainder")


def frame_remainder(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ticker's trailing bars that do not fill a complete frame."""
    return _numbered(spark, folder).where("is_remainder").drop("is_remainder")


def complete_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored frame rows whose frame has exactly the expected size."""
    return frames.filter_complete_frames(build_frames(spark, folder))


def attach_next_bar(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored frame row together with its next bar."""
    return frames.attach_next_bar(
        build_frames(spark, folder), Market(spark, folder).bars()
    )


def frame_tensor(spark: SparkSession, folder: str) -> DataFrame:
    """Convert every complete frame to a tensor, including frames that cannot be labelled yet."""
    return frames.build_frame_tensors(frames.build_frames(Market(spark, folder).bars()))


def frame_label(spark: SparkSession, folder: str) -> DataFrame:
    """Return the label and dates of every stored frame that has a next bar."""
    return frames.label_frames(
        build_frames(spark, folder), Market(spark, folder).bars()
    ).drop("x")


def _filter_windows(spark: SparkSession, folder: str, which: str) -> DataFrame:
    return (
        sliding.sliding_windows(Market(spark, folder).bars())
        .where(which)
        .drop("is_remainder")
    )


def sliding_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the NULL-free sliding windows of one trading year for all tickers."""
    return _filter_windows(spark, folder, "NOT is_remainder")


def short_year_remainder(spark: SparkSession, folder: str) -> DataFrame:
    """Return the NULL-free bars of every ticker-year that is too short to fill a window."""
    return _filter_windows(spark, folder, "is_remainder")
