"""Streaming aggregations whose changed rows are upserted into a keyed table.

These accept arbitrarily late data, so they have no watermark, and their state holds one row per key.
Each micro-batch is pre-aggregated before its shuffle.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from barloom.functions.columns import to_named_columns
from barloom.functions.text import is_one_of
from barloom.operators.drops import filter_after_watermark
from barloom.operators.panel import high_water_mark, drop_null_keys
from barloom.operators.screen import MIN_VOLUME, flag_candidates, get_latest_volumes
from barloom.schemas import BAR_VALUE_COLUMNS, BAR_KEYS
from barloom.session import checkpointed
from barloom.sources.tables import KeyedTable, AppendOnlyTable
from barloom.streaming.progress import StreamCheckpoint


def _upsert_stream(
    changes_df: DataFrame,
    table: KeyedTable,
    progress: StreamCheckpoint,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> KeyedTable:
    table.create(transform(changes_df).schema)
    # Upsert retried batches too: the rows are identical, and the batch must run for its state to be committed.
    progress.drain(
        changes_df, lambda batch_df, _: table.upsert(transform(batch_df)), mode="update"
    )
    return table


def keep_latest_bars(
    drops: DataFrame, path: str, progress: StreamCheckpoint
) -> KeyedTable:
    """Maintain the latest version of each streamed bar, with its source file and ``deliveries`` count."""
    version_expr = f"struct({', '.join(BAR_VALUE_COLUMNS)}, lastupdated, file_name)"
    agg_exprs = to_named_columns(
        latest=f"max_by({version_expr}, struct(lastupdated, file_name))",
        deliveries="count(*)",
    )
    latest_df = (
        drop_null_keys(drops)
        .groupBy(*BAR_KEYS)
        .agg(*agg_exprs)
        .select(*BAR_KEYS, "latest.*", "deliveries")
    )
    return _upsert_stream(
        latest_df, KeyedTable(progress.spark, path, BAR_KEYS), progress
    )


def count_daily_loads(
    drops: DataFrame, path: str, progress: StreamCheckpoint
) -> KeyedTable:
    """Maintain row counts, exact distinct ticker counts and late-arrival metrics per bar date.

    Streaming does not support distinct aggregations, and its deduplication sends every duplicate of a key to
    one task. Each batch therefore logs running totals for its dates, one row per date and ticker. Its receipt
    maps each date to the load with its latest totals, so the next batch reads only the loads for its own dates.
    """
    deliveries_df = drops.where("date IS NOT NULL").selectExpr(
        *BAR_KEYS, "datediff(file_date, date) AS delay"
    )

    def aggregate_by_bar_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*BAR_KEYS).agg(
            *to_named_columns(
                total="count(*)", late="count_if(delay > 0)", delay="max(delay)"
            )
        )

    def aggregate_by_date(df: DataFrame) -> DataFrame:
        agg_exprs = to_named_columns(
            row_count="sum(total)",
            ticker_count="count(DISTINCT ticker)",
            late_rows="sum(late)",
            max_delay_days="max(delay)",
        )
        return df.groupBy("date").agg(*agg_exprs)

    totals_log = AppendOnlyTable(
        progress.spark, f"{progress.folder.path}/deliveries"
    ).create(aggregate_by_bar_key(deliveries_df).schema)
    table = KeyedTable(progress.spark, path, ["date"]).create(
        aggregate_by_date(totals_log.read()).schema
    )

    def append_running_totals(totals_df: DataFrame, tag: str) -> str:
        last_receipt = next(totals_log.newest_receipts(), {"holders": {}})
        load_by_date = {
            date: load or last_receipt["load"]
            for date, load in last_receipt["holders"].items()
        }
        # Safe to collect: one small row per calendar day.
        batch_dates = [
            str(row.date) for row in totals_df.select("date").distinct().collect()
        ]
        if previous_loads := {
            date: load_by_date[date] for date in batch_dates if date in load_by_date
        }:
            is_current = is_one_of(
                "concat(date, load)",
                (date + load for date, load in previous_loads.items()),
            )
            previous_df = (
                totals_log.read_only(sorted(set(previous_loads.values())))
                .where(is_current)
                .drop("load")
            )
            merge_exprs = to_named_columns(
                total="sum(total)", late="sum(late)", delay="max(delay)"
            )
            totals_df = (
                totals_df.unionByName(previous_df).groupBy(*BAR_KEYS).agg(*merge_exprs)
            )
        return totals_log.append(
            totals_df, tag, notes={"holders": load_by_date | dict.fromkeys(batch_dates)}
        )["load"]

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        load = totals_log.load_tagged(tag) or append_running_totals(
            checkpointed(aggregate_by_bar_key(batch_df)), tag
        )
        table.upsert(aggregate_by_date(totals_log.read_load(load)), tag)

    progress.drain(deliveries_df, process_batch)
    return table


def keep_candidates(
    feed: DataFrame,
    history: DataFrame,
    master: DataFrame,
    path: str,
    progress: StreamCheckpoint,
    min_volume: float = MIN_VOLUME,
) -> KeyedTable:
    """Maintain each ticker's latest volume and whether it qualifies as a universe candidate.

    The table is seeded from the stored metric ``history``. Only feed rows after its high-water mark are
    processed, so a streamed value always replaces a stored one and the history never enters the streaming state.
    """
    table = KeyedTable(progress.spark, path, ["ticker"])
    cutoff_date = progress.mark(lambda: high_water_mark(history))

    def add_candidate_flag(volumes_df: DataFrame) -> DataFrame:
        return flag_candidates(volumes_df, master, min_volume)

    if not table.log.loads():
        table.replace(add_candidate_flag(get_latest_volumes(history)))
    return _upsert_stream(
        get_latest_volumes(filter_after_watermark(feed, cutoff_date)),
        table,
        progress,
        add_candidate_flag,
    )
