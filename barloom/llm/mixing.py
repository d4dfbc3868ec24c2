"""Mix sources according to target weights, with exact word counts.

Every document gets a pseudorandom hash key. One range sort by source and key and a distributed prefix sum
give each document its offset in its source's random order. A source's budget is a number of full epochs
plus a remainder, which is taken from the start of that order. A large source spans many range partitions,
and nothing is collected to the driver per source, not even the list of sources.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.columns import to_named_columns
from barloom.llm.documents import (
    DOC_KEY,
    WORD,
    doc_key_columns,
    unique_column_name,
    text_or_empty,
)
from barloom.llm.prefix_sums import with_prefix_sums
from barloom.llm.workspace import Workspace
from barloom.session import checkpointed

# Matches the boundary between a word and the whitespace after it.
_WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"

# Rows that match on these columns are duplicates: a mix plan cannot distinguish them.
_DUPLICATE_KEY = [*DOC_KEY, "source_hash"]

# The optimizer may evaluate this before the texts without words are filtered out.
_EPOCHS_EXPR = """transform(sequence(0, int((taken - 1) div greatest(size, 1))), n -> named_struct(
    'number', n, 'n_words', least(size, taken - n * size), 'is_cut', taken < (n + 1) * size))"""


@dataclass(frozen=True)
class MixConfig:
    """Configuration for how much of each source a mix includes.

    ``weights`` maps sources to weights, and unlisted sources get weight 0. A sequence is assigned cyclically to
    the sources in name order, NULL last. The total budget is ``scale`` times the corpus word count. Each source
    is capped at ``max_epochs`` times its own size, and the excess is redistributed among the others.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.scale) < 0 or self.max_epochs < 1:
            raise ValueError(
                "a mix needs weights and a scale of 0 or more, and at least one epoch"
            )

    def weight(self, source: Column, rank: Column) -> Column:
        """Return the weight of ``source``, given its zero-based ``rank`` in name order."""
        if isinstance(self.weights, Mapping):
            cases = (
                F.when(source.eqNullSafe(name), float(weight))
                for name, weight in self.weights.items()
            )
            return F.coalesce(*cases, F.lit(0.0))
        return F.get(
            F.lit([float(weight) for weight in self.weights]),
            (rank % len(self.weights)).cast("int"),
        )


def _compute_source_targets(
    workspace: Workspace, sizes: DataFrame, config: MixConfig
) -> DataFrame:
    """Return each ``source`` with its ``source_size``, its ``target`` and the total size of all preceding sources."""
    totals = workspace.store(
        sizes.groupBy("source").agg(*to_named_columns(source_size="sum(size)"))
    )
    ranked = with_prefix_sums(
        workspace,
        totals,
        [F.asc_nulls_last("source")],
        {"rank": "1", "source_start": "source_size"},
    )
    limits = {
        "weight": config.weight(F.col("source"), F.col("rank")),
        "cap": F.col("source_size") * config.max_epochs,
    }
    sources = workspace.store(ranked.withColumns(limits))
    total_size, total_weight = (
        total or 0
        for total in sources.agg(F.sum("source_size"), F.sum("weight")).first()
    )

    # Water-filling: sources reach their caps in order of cap / weight. If all earlier sources are capped, the rest
    # share the remaining budget at some rate per unit weight. That rate rises while sources overflow, so take its max.
    weighted = sources.where("weight > 0").selectExpr("*", "cap / weight AS room")
    cumulative = with_prefix_sums(
        workspace,
        weighted,
        ["room", "rank"],
        {"full_words": "cap", "full_weight": "weight"},
    )
    remaining_weight = F.greatest(total_weight - F.col("full_weight"), "weight")
    rate = (
        cumulative.agg(
            F.max((config.scale * total_size - F.col("full_words")) / remaining_weight)
        ).first()[0]
        or 0.0
    )
    target = F.least(F.col("cap").cast("double"), F.col("weight") * rate)
    return sources.select(
        "source", "source_size", "source_start", target.alias("target")
    )


def plan_mix(
    docs: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source`` and the ``DOC_KEY`` per row.

    ``size`` is the word count unless another count, such as tokens, is given. ``taken`` is how much of the
    document the mix includes, counting repeats. It sums to each source's rounded ``target``, and at
    most one document per source is truncated.

    NULL is treated as a separate source. A NULL or empty text has size 0, and a source with only such texts
    contributes nothing. Duplicate rows count separately. Other columns are ignored, and empty input gives empty
    output. The result depends on the rows and the seed, never on row order or partitioning.
    """
    size = (
        F.regexp_count(text_or_empty(), F.lit(WORD))
        if size is None
        else F.greatest(size, F.lit(0))
    )
    sizes = docs.select(
        "doc_id",
        *doc_key_columns(),
        F.col("source").cast("string"),
        size.cast("long").alias("size"),
    )
    # The tiebreaker lets the rows of a heavily duplicated document span several range partitions.
    sort_keys = {
        "draw": F.xxhash64(F.lit(config.seed), *DOC_KEY),
        "tie": F.monotonically_increasing_id(),
    }
    with Workspace(docs.sparkSession, "mixing") as workspace:
        sizes = workspace.store(sizes.withColumns(sort_keys))
        targets = workspace.store(
            _compute_source_targets(workspace, sizes, config).withColumnRenamed(
                "source", "name"
            )
        )
        offsets = with_prefix_sums(
            workspace,
            sizes,
            [F.asc_nulls_last("source"), "draw", *DOC_KEY, "tie"],
            {"start": "size"},
        )
        budgeted = offsets.join(targets, F.expr("source <=> name")).selectExpr(
            "*", "bigint(round(target)) AS budget"
        )
        last_epoch_expr = (
            "least(size, greatest(0, budget % source_size - (start - source_start)))"
        )
        taken_expr = f"if(size = 0, 0, budget div source_size * size + {last_epoch_expr}) AS taken"
        return checkpointed(
            budgeted.selectExpr(
                "doc_id",
                "size",
                "source_size",
                "target",
                taken_expr,
                "source",
                *DOC_KEY,
            )
        )


def _join_by_row_number(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join ``left`` and ``right`` by row number. Both must have the same row count per ``_DUPLICATE_KEY``.

    Rows are numbered with prefix sums rather than a window, so duplicates are not forced into a single task.
    """
    with Workspace(left.sparkSession, "twins") as workspace:

        def add_row_number(df: DataFrame) -> DataFrame:
            with_tiebreaker = workspace.store(
                df.withColumn("tie", F.monotonically_increasing_id())
            )
            return with_prefix_sums(
                workspace, with_tiebreaker, [*_DUPLICATE_KEY, "tie"], {"number": "1"}
            ).drop(*_DUPLICATE_KEY, "tie")

        return checkpointed(
            add_row_number(left)
            .join(add_row_number(right).hint("merge"), "number")
            .drop("number")
        )


def _with_epochs(docs: DataFrame, plans: DataFrame) -> DataFrame:
    """Return each row of ``docs`` that ``plans`` includes, as a ``doc`` struct with its ``epochs``.

    Duplicates all get the same allocation, unless their source's budget runs out among them. Only those groups
    are joined by row number.
    """
    source_hash = F.xxhash64(F.col("source").cast("string")).alias("source_hash")
    keyed_docs = docs.select(
        *doc_key_columns(), source_hash, F.struct("*").alias("doc")
    )
    plans = plans.select(*DOC_KEY, source_hash, "size", "taken")
    aggregates = to_named_columns(
        size="min(size)", taken="min(taken)", is_even="min(taken) = max(taken)"
    )
    allocations = checkpointed(plans.groupBy(*_DUPLICATE_KEY).agg(*aggregates))
    planned = keyed_docs.join(
        allocations.where("is_even AND taken > 0").hint("merge"), _DUPLICATE_KEY
    ).select("doc", "size", "taken")
    if not (uneven := allocations.where("NOT is_even")).isEmpty():
        paired = _join_by_row_number(
            *(
                side.join(uneven, _DUPLICATE_KEY, "left_semi")
                for side in (keyed_docs, plans)
            )
        )
        planned = planned.union(paired.where("taken > 0"))
    return planned.select("doc", F.expr(_EPOCHS_EXPR).alias("epochs"))


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Build the mix planned by ``plan_mix``, with one row per document and zero-based ``epoch`` that includes it.

    ``n_words`` is the row's word count. The text in which a source's budget runs out is truncated after the last
    budgeted word. Other columns pass through unless they share a name with an output column.
    """
    plan_col = unique_column_name(docs, "_plan")
    exploded = _with_epochs(docs, plan_mix(docs, config)).select(
        "doc.*", F.explode("epochs").alias(plan_col)
    )
    epoch = F.col(plan_col)
    truncated_text = F.array_join(
        F.slice(F.split("text", _WORD_END_PATTERN), 1, epoch["n_words"].cast("int")), ""
    )
    text = F.when(epoch["is_cut"], truncated_text).otherwise(F.col("text"))
    output_columns = {
        "text": text,
        "epoch": epoch["number"],
        "n_words": epoch["n_words"],
    }
    return exploded.withColumns(output_columns).drop(plan_col)
