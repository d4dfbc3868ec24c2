"""Ingest landed bars and metrics into stored tables."""

import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

from barloom.functions.columns import to_named_columns
from barloom.functions.dates import DailyFilePattern, date_literal, parse_optional_date
from barloom.operators.drops import (
    get_bar_upserts,
    filter_dated_files,
    deduplicate_per_file,
    filter_after_watermark,
)
from barloom.operators.fitting import CAST_ERRORS_SCHEMA, conform_to_schema, misfits
from barloom.operators.panel import high_water_mark, union_by_name
from barloom.schemas import BAR_SCHEMA, SOURCE_FILE_SCHEMA, build_schema
from barloom.session import create_local_df
from barloom.sources.bars import cast_to_schema
from barloom.sources.landing import DailyFile, DropSource, DropTable, find_daily_files
from barloom.sources.tables import LOAD, KeyedTable, AppendOnlyTable

log = logging.getLogger(__name__)

_RUNS_SCHEMA = build_schema(
    file_name=StringType(), run_date=DateType(), mark=DateType(), status=StringType()
)
_OUTCOME_SCHEMA = build_schema(outcome=StringType())


def get_high_water_mark(table: AppendOnlyTable) -> dt.date | None:
    """Return the table's maximum date. Merges store it in their commit metadata to avoid a scan."""
    commit = next(table.newest_receipts(), {})
    return (
        parse_optional_date(commit["mark"])
        if "mark" in commit
        else high_water_mark(table.read())
    )


def get_merged_files(table: AppendOnlyTable) -> set[str]:
    """Return the names of the daily files merged into the table. The latest merge commit lists them all."""
    return set(
        next(
            (
                commit["consumed"]
                for commit in table.newest_receipts()
                if "consumed" in commit
            ),
            (),
        )
    )


def misfit_values(table: AppendOnlyTable) -> DataFrame:
    """Return every value that could not be cast to the table's type, with its source file and rejected row."""
    return table.read_set_aside(CAST_ERRORS_SCHEMA)


def _warn_on_cast_failures(table: AppendOnlyTable, commit: dict) -> None:
    if commit.get("set_aside"):
        grouped_errors = table.read_set_aside(
            CAST_ERRORS_SCHEMA, commit["load"]
        ).groupBy("file_name", "column_name", "wanted_type")
        for file_name, column, target_type, count in sorted(
            grouped_errors.count().collect()
        ):
            log.warning(
                "left out %d rows of %s whose %s does not fit the type %s",
                count,
                file_name,
                column,
                target_type,
            )


def append_with_high_water_mark(
    table: AppendOnlyTable,
    df: DataFrame,
    watermark: dt.date | None,
    file_names: Sequence[str] = (),
    tag: str = "rows",
    unfit: DataFrame | None = None,
) -> dict:
    """Append ``df`` and advance the table's high-water mark from its current value, ``watermark``.

    The rows, new high-water mark, file names and cast errors (``unfit``) are committed atomically.
    """
    watermark_expr = f"string(greatest(max(date), {date_literal(watermark)}))"
    merged_files = sorted(get_merged_files(table).union(file_names))
    commit = table.append(
        df,
        tag,
        notes={"consumed": merged_files},
        measure={"mark": watermark_expr},
        set_aside=unfit,
    )
    _warn_on_cast_failures(table, commit)
    return commit


@dataclass(frozen=True)
class ConformedBatch:
    """The ``rows`` that conform to a table's schema, any cast errors (``unfit``), and the columns the table lacks."""

    rows: DataFrame
    unfit: DataFrame | None
    unmerged_columns: list[str]


def conform_to_table(
    dfs: Sequence[DataFrame], table: AppendOnlyTable
) -> ConformedBatch:
    """Cast incoming rows to the table's schema, keeping their source file columns.

    Raises ValueError if the files lack a column, since filling it with NULL would invalidate all their features.
    """
    target_schema = build_schema(table.schema, SOURCE_FILE_SCHEMA)
    if missing_columns := sorted(
        {
            name
            for df in dfs
            for name in target_schema.fieldNames()
            if name not in df.columns
        }
    ):
        raise ValueError(
            f"daily files lack these columns of {table.path}: {missing_columns}"
        )
    if extra_columns := sorted(
        {name for df in dfs for name in df.columns} - set(target_schema.fieldNames())
    ):
        log.warning("not merging columns that %s lacks: %s", table.path, extra_columns)
    error_dfs = [
        error_df for df in dfs if (error_df := misfits(df, target_schema)) is not None
    ]
    return ConformedBatch(
        union_by_name(conform_to_schema(df, target_schema) for df in dfs),
        union_by_name(error_dfs) if error_dfs else None,
        extra_columns,
    )


@dataclass(frozen=True)
class MergeResult:
    """The files found for a merge and, once it has run, the load it committed and the data it excluded."""

    mark: dt.date | None
    files: list[DailyFile]
    skipped: list[str]
    misnamed: list[str]
    appended_rows: int = 0
    load: str | None = None
    unmerged_columns: Sequence[str] = ()
    misfit_values: int = 0


def preview_merge(table: AppendOnlyTable, *sources: DropSource) -> MergeResult:
    """Classify the landed files as new (oldest first), skipped or misnamed, without merging them."""
    listings = [find_daily_files(source) for source in sources]
    files = sorted(file for dated_files, _ in listings for file in dated_files)
    watermark, merged_files = (
        (get_high_water_mark(table), get_merged_files(table))
        if table.exists()
        else (None, set())
    )
    skipped = {
        file
        for file in files
        if file.name in merged_files or (watermark and file.date <= watermark)
    }
    return MergeResult(
        watermark,
        [file for file in files if file not in skipped],
        sorted(file.name for file in skipped),
        [name for _, misnamed in listings for name in misnamed],
    )


def _read_landed_files(
    sources: Sequence[DropSource], files: Sequence[DailyFile]
) -> list[DataFrame]:
    names_per_source = [
        [file.name for file in files if source.naming.date_in(file.name)]
        for source in sources
    ]
    return [
        df
        for source, names in zip(sources, names_per_source)
        if names
        for df in source.scans(names)
    ]


def bootstrap_table(
    table: AppendOnlyTable,
    sources: Sequence[DropSource],
    file: DailyFile,
    keys: Sequence[str] = (),
) -> None:
    """Create an empty table with the columns of one daily file, if the table does not exist."""
    if not table.exists():
        (df,) = _read_landed_files(sources, [file])
        table.create(
            cast_to_schema(
                df.drop(*SOURCE_FILE_SCHEMA.fieldNames()), BAR_SCHEMA
            ).schema,
            keys=keys,
        )


def merge_daily_files(
    table: AppendOnlyTable, *sources: DropSource, max_files: int | None = None
) -> MergeResult:
    """Deduplicate each new daily file and append its rows dated after the table's high-water mark.

    The high-water mark is read once, and files whose name is dated on or before it are not opened. A missing
    table is created with the earliest file's columns. A run commits its files atomically; ``max_files``
    caps the batch and leaves the rest for the next run. Each source must use a distinct file name pattern.
    Rows with a value that cannot be cast to the table's type are rejected and reported by ``misfit_values``.
    """
    plan = preview_merge(table, *sources)
    plan = replace(plan, files=plan.files[:max_files])
    for name in plan.misnamed:
        log.warning("not merging %s: its name holds no real date", name)
    if not plan.files:
        log.info("no new daily files for %s", table.path)
        return plan
    bootstrap_table(table, sources, plan.files[0])
    batch = conform_to_table(_read_landed_files(sources, plan.files), table)
    new_df = deduplicate_per_file(filter_after_watermark(batch.rows, plan.mark))
    commit = append_with_high_water_mark(
        table, new_df, plan.mark, [file.name for file in plan.files], unfit=batch.unfit
    )
    log.info("appended %d rows from %d files", commit["row_count"], len(plan.files))
    result = replace(plan, appended_rows=commit["row_count"], load=commit["load"])
    return replace(
        result,
        unmerged_columns=batch.unmerged_columns,
        misfit_values=commit.get("set_aside", 0),
    )


def append_metrics(table: AppendOnlyTable, feed: DataFrame) -> int:
    """Append the feed's rows dated after the table's high-water mark, keeping duplicates, and return the count.

    Raises ValueError if the table has no dated rows, because the feed can only extend an existing history.
    """
    watermark = get_high_water_mark(table)
    if watermark is None:
        raise ValueError(f"{table.path} has no dated row to continue from")
    new_df = filter_after_watermark(feed, watermark)
    appended_count = (
        0
        if new_df.isEmpty()
        else append_with_high_water_mark(table, new_df, watermark)["row_count"]
    )
    log.info("appended %d metric rows dated after %s", appended_count, watermark)
    return appended_count


def _sort_by_landing_date(
    listing: DataFrame, pattern: DailyFilePattern
) -> list[tuple[dt.date, dt.date, str]]:
    """Return sorted (landing date, file date, file name) tuples for the files with a valid name."""
    return sorted(
        filter_dated_files(listing, pattern)
        .selectExpr("date(landed_at)", "file_date", "file_name")
        .collect()
    )


def group_by_landing_date(source: DropTable, listing: DataFrame) -> list[DropTable]:
    """Return one source per landing date in ``listing``, oldest first, listing the files that landed that day."""
    groups = groupby(
        _sort_by_landing_date(listing, source.naming), key=lambda file: file[0]
    )
    return [
        replace(source, listed=[name for _, _, name in files]) for _, files in groups
    ]


def replay_merges(
    table: AppendOnlyTable, source: DropSource, listing: DataFrame
) -> DataFrame:
    """Backfill as if one merge had run on each landing date, and return a per-file report.

    Each run advances the high-water mark to the latest date in the files it merges. The maximum date per
    file therefore determines every run's high-water mark, so all rows can be appended in a single pass.
    """
    files = _sort_by_landing_date(listing, source.naming)
    if not files:
        return create_local_df(table.spark, [], _RUNS_SCHEMA).selectExpr(
            "*", "0L AS appended_rows"
        )
    landed_df = source.read([name for _, _, name in files])
    max_date_by_file = dict(
        landed_df.groupBy("file_name")
        .agg(*to_named_columns(newest="max(date)"))
        .collect()
    )

    merged_files = get_merged_files(table)
    initial_watermark = watermark = get_high_water_mark(table)
    decisions = []
    for run_date, run_files in groupby(files, key=lambda file: file[0]):
        watermark_candidates = [watermark]
        for _, file_date, name in run_files:
            should_merge = name not in merged_files and (
                watermark is None or file_date > watermark
            )
            decisions.append(
                (name, run_date, watermark, "merged" if should_merge else "skipped")
            )
            watermark_candidates.append(
                max_date_by_file.get(name) if should_merge else None
            )
        watermark = max(filter(None, watermark_candidates), default=None)

    runs_df = create_local_df(table.spark, decisions, _RUNS_SCHEMA)
    # Small enough to broadcast: one narrow row per daily file, so at most one per calendar day.
    watermarks_df = F.broadcast(
        runs_df.where("status = 'merged'").select("file_name", "mark")
    )
    new_df = (
        landed_df.join(watermarks_df, "file_name")
        .where("mark IS NULL OR date > mark")
        .drop("mark")
    )
    files_to_merge = [name for name, _, _, status in decisions if status == "merged"]
    load_id = append_with_high_water_mark(
        table, deduplicate_per_file(new_df), initial_watermark, files_to_merge
    )["load"]
    counts_df = (
        table.read_load(load_id, SOURCE_FILE_SCHEMA)
        .groupBy("file_name")
        .agg(*to_named_columns(appended_rows="count(*)"))
    )
    return runs_df.join(counts_df, "file_name", "left").fillna({"appended_rows": 0})


def upsert_bars(table: KeyedTable, incoming_df: DataFrame) -> DataFrame:
    """Upsert corrections and backfills into a table of current bars, regardless of their dates.

    Returns the updated table, with this run's ``outcome`` for every bar.
    """
    load_id = table.upsert(get_bar_upserts(table.read(), incoming_df))
    outcome_expr = f"if(load = '{load_id}', outcome, 'kept') AS outcome"
    return table.read(_OUTCOME_SCHEMA, LOAD).selectExpr(
        "* EXCEPT (outcome, load)", outcome_expr
    )


def upsert_daily_files(table: KeyedTable, *sources: DropSource) -> int:
    """Upsert all daily files, using all of the table's columns, and return the number of bars changed.

    A missing table is created with the earliest file's columns. Rows with cast errors are rejected, as in a merge.
    """
    if not (
        files := sorted(
            file for source in sources for file in find_daily_files(source)[0]
        )
    ):
        return 0
    bootstrap_table(table.log, sources, files[0], table.keys)
    batch = conform_to_table(_read_landed_files(sources, files), table.log)
    commit = table.log.append(
        get_bar_upserts(table.read(), batch.rows), set_aside=batch.unfit
    )
    _warn_on_cast_failures(table.log, commit)
    log.info(
        "%d bars were inserted or updated from %d files",
        commit["row_count"],
        len(files),
    )
    return commit["row_count"]
