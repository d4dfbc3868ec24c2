"""A word n-gram language model with Katz backoff, trained on a whole corpus.

One shuffle routes the n-grams to their shards (see ``ngram_shards``), where their counts and backoff weights are
computed (see ``backoff``). The model is a directory of partitioned Parquet tables and is never collected. For
scoring, the distinct n-grams of each block of documents are cogrouped with their shards, and the resulting
probabilities are regrouped by block. Texts that are available at fit time skip this cogroup: their n-grams are
included in the counting shuffle and scored by the task that computes their shard's weights.

Texts are split on ASCII whitespace, A-Z is lowercased, and one end token is appended per text. Words are
identified by 64-bit hashes.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.llm.backoff import (
    MASS_COLUMNS,
    WEIGHT_COLUMNS,
    Estimator,
    ModelSummary,
    compute_context_weights,
)
from barloom.llm.batches import sizes_to_offsets
from barloom.llm.exchange import (
    DOCS_SCHEMA,
    Block,
    to_single_row_array,
    cogroup_blocks_in_parts,
    cell_to_numpy,
    per_document,
    build_word_blocks,
)
from barloom.llm.ngram_shards import (
    ShardLayout,
    Shard,
    select_rows,
    context_columns,
    distinct_rows,
    lookup_shard_rows,
    map_rows,
    ngram_columns,
    is_run_start,
    pack_table,
    pack_numbers,
    packed_type,
    sum_by_key,
    unpack_numbers,
)
from barloom.llm.vocabulary import (
    START,
    UNKNOWN,
    TokenCounts,
    encode_blocks,
    store_vocabulary,
)
from barloom.llm.workspace import PACKED_ROWS, Workspace, store
from barloom.session import checkpointed
from barloom.sources.files import Location

SHARD_TOKENS = 1 << 20

# Shards and scored blocks are processed in this many parts, so only one shuffle needs disk space at a time.
_PARTS, _BLOCK_PARTS = 2, 3

_MODEL_FILE = "_model.json"
_SCORES = f"{DOCS_SCHEMA}, n_tokens long, n_known long, base_score double, score double"
_COPY = ["shard", "copy"]
_ANSWERS = "block long, shard int, scores binary"
_QUESTIONS = ["blocks", "sizes", "places", "unseen"]


def _n_parts(layout: ShardLayout) -> int:
    return min(_PARTS, layout.n_shards)


def _write_partitioned(shards: DataFrame, layout: ShardLayout, path: str) -> DataFrame:
    return store(
        shards.withColumn("part", F.col("shard") % _n_parts(layout)),
        path,
        "part",
        **PACKED_ROWS,
    )


def _write_each_partition(
    build_part: Callable[[int], DataFrame], layout: ShardLayout, path: str
) -> DataFrame:
    """Like ``_write_partitioned``, but build and write one partition at a time."""
    parts = [
        store(build_part(part), f"{path}/part={part}", **PACKED_ROWS)
        for part in range(_n_parts(layout))
    ]
    return (
        parts[0]
        .sparkSession.read.schema(f"{parts[0].schema.toDDL()}, part int")
        .parquet(path)
    )


def _shard_slice_for_part(layout: ShardLayout, part: int, min_shard: int = 0) -> slice:
    """Return the slice of shards in ``part``, starting from ``min_shard``."""
    return slice(
        min_shard + (part - min_shard) % _n_parts(layout), None, _n_parts(layout)
    )


def _union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)


def _get_score_indices(
    ngrams: pa.Table, counts: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each of the sorted ``ngrams`` in its shard's score array, and a mask of those that back off.

    The array holds the counted full-order n-grams, followed by those that back off. N-grams whose context
    occurs once all have the same score, so they share an index, which makes the stored indices much smaller.
    """
    context = [column.to_numpy() for column in ngrams.columns[1:]]
    is_full_order = (counts > 0) & (context[-1] != UNKNOWN)
    is_unseen = ~is_full_order | (counts < min_count)
    indices = np.cumsum(is_full_order, dtype=np.int32) - 1
    indices[is_unseen] = is_full_order.sum() + np.arange(is_unseen.sum())
    is_context_start = is_run_start(context)
    singletons = np.flatnonzero(
        is_context_start & np.roll(is_context_start, -1) & (counts == 1) & ~is_unseen
    )
    indices[singletons] = indices[singletons[:1]]
    return indices, is_unseen


def _count_ngrams(
    batches: DataFrame, layout: ShardLayout, training: "Training", with_scores: bool
) -> DataFrame:
    """Count the ``ngrams`` of each ``shard`` in ``batches``, the output of ``ShardLayout.by_shard``.

    ``tallies[n - 2][c]`` is the number of order-n n-grams with count c, for small c. If ``with_scores`` is set,
    each shard also records its queries: the ``blocks`` and ``sizes`` of its batches, the score indices of their
    n-grams (``places``, from ``_get_score_indices``), and the ``unseen`` n-grams among them.
    """
    keys = ngram_columns(layout.order)
    n_bins = training.reliable_above + 2

    def count_histogram(ngrams: pa.Table) -> np.ndarray:
        counts = ngrams["count"].to_numpy()
        return np.bincount(counts[counts < n_bins], minlength=n_bins)

    def count_shard(rows: pa.Table) -> pa.Table:
        unpacked = layout.unpacked(rows["ngrams"])
        distinct, inverse = distinct_rows(unpacked.select(keys))
        counts = np.bincount(inverse, unpacked["times"].to_numpy()).astype(np.int64)
        counted = select_rows(
            distinct.append_column("count", pa.array(counts)), counts > 0
        )
        row = {"shard": rows["shard"][:1], "ngrams": pack_table(counted)}
        by_order = Shard(layout, pa.table(row)).ngrams
        row["tallies"] = [[count_histogram(by_order[n]) for n in layout.orders]]
        if with_scores:
            score_indices, is_unseen = _get_score_indices(
                distinct, counts, training.min_count
            )
            row["blocks"], row["sizes"] = [rows["block"].to_numpy()], [
                layout.sizes(rows["ngrams"])
            ]
            row["places"], row["unseen"] = pack_numbers(
                score_indices[inverse], [0]
            ), pack_table(select_rows(distinct, is_unseen))
        return pa.table(row)

    schema = (
        f"shard int, ngrams {packed_type([*keys, 'count'])}, tallies array<array<long>>"
    )
    query_fields = f", blocks array<long>, sizes array<int>, places binary, unseen {packed_type(keys)}"
    return batches.groupBy("shard").applyInArrow(
        count_shard, schema + query_fields * with_scores
    )


def _compute_unsplit_shard_weights(
    ngrams: DataFrame, layout: ShardLayout, estimator: Estimator, with_scores: bool
) -> DataFrame:
    """Compute ``contexts{n}`` for each ``shard`` of unsplit pivots, plus its ``answers`` if ``with_scores`` is set."""

    def compute_weights(row: pa.StructScalar) -> pa.Table:
        shard = Shard.of(layout, row)
        contexts = estimator.weigh_contexts(shard)
        if not with_scores:
            return contexts
        weights = Shard(layout, contexts)
        backoff_scores = estimator.log_probabilities(
            shard, weights, shard["unseen"], layout.order
        )
        scores = np.concatenate(
            [estimator.seen_log_probabilities(shard, weights), backoff_scores]
        )
        indices = unpack_numbers(shard.rows["places"], "int")
        starts = sizes_to_offsets(cell_to_numpy(row["sizes"]))[:-1]
        scored = pa.table(
            {
                "block": row["blocks"].values,
                "scores": pack_numbers(scores[indices], starts),
            }
        )
        return contexts.append_column(
            "answers", to_single_row_array(scored.to_struct_array().chunk(0))
        )

    schema = ", ".join(
        f"contexts{n} {packed_type([*context_columns(n), *WEIGHT_COLUMNS])}"
        for n in layout.orders
    )
    scores_field = ", answers array<struct<block: long, scores: binary>>"
    return map_rows(
        ngrams.where(F.col("shard") >= layout.n_split),
        compute_weights,
        f"shard int, {schema}{scores_field * with_scores}",
    )


def _explode_split_ngrams(
    shards: DataFrame, layout: ShardLayout, order: int
) -> DataFrame:
    """Explode each ``shard`` of a split pivot into one row per n-gram of ``order``, with its per-shard ``count``."""

    def explode_shard(row: pa.StructScalar) -> pa.Table:
        shard = Shard.of(layout, row)
        return shard.labelled(shard.ngrams[order].select(columns))

    columns = [*ngram_columns(order), "count"]
    return map_rows(
        shards.where(F.col("shard") < layout.n_split),
        explode_shard,
        f"shard int, {layout.schema(columns)}",
    )


def _count_of_counts(counts_df: DataFrame, reliable_above: int) -> dict[int, int]:
    return dict(
        counts_df.where(F.col("count") <= reliable_above + 1)
        .groupBy("count")
        .agg(F.count("*"))
        .collect()
    )


def _compute_split_context_weights(
    workspace: Workspace,
    tables: Mapping[str, DataFrame],
    layout: ShardLayout,
    estimator: Estimator,
    path: str,
) -> dict[str, DataFrame]:
    """Sum the masses across each split pivot's shards and write the resulting ``contexts{n}`` as unpacked rows."""
    counts = [
        tables["ngrams"]
        .where(F.col("shard") < layout.n_split)
        .select("shard", "ngrams")
    ]
    for order in layout.orders[:-1]:
        name = f"shared{order}"
        shard_ngrams = _explode_split_ngrams(tables["ngrams"], layout, order).drop(
            "count"
        )
        counts.append(lookup_shard_rows(tables[name], shard_ngrams, ["shard"], name))
    schema = (
        f"order long, {layout.schema([*context_columns(layout.order), *MASS_COLUMNS])}"
    )
    shards = _union_by_name(counts).groupBy("shard")
    partials = workspace.store(
        shards.applyInArrow(
            lambda rows: estimator.partial_masses(Shard(layout, rows)), schema
        )
    )

    context_tables: dict[str, DataFrame] = {}
    for order in layout.orders:
        context = context_columns(order)
        masses = (
            partials.where(F.col("order") == order)
            .groupBy(*context)
            .agg(*(F.sum(x).alias(x) for x in MASS_COLUMNS))
        )
        lower_order_total = F.lit(estimator.summary.unigram_total)
        if (lower_order := context_tables.get(f"contexts{order - 1}")) is not None:
            masses = masses.join(lower_order, context[:-1])
            lower_order_total = lower_order["total"]
        weights = compute_context_weights(
            masses, (masses["freed"] == 0).cast("int"), lower_order_total
        )
        rows = masses.withColumns(weights).select(*context, *WEIGHT_COLUMNS)
        context_tables[f"contexts{order}"] = store(rows, f"{path}/contexts{order}")
    workspace.discard(partials)
    return context_tables


def _score_shard_ngrams(
    estimator: Estimator, layout: ShardLayout, asked: pa.Table, known: pa.Table
) -> pa.Table:
    """Return the packed ``scores`` of the n-grams that each ``block`` looks up in a ``shard``."""
    ngrams, inverse = distinct_rows(layout.unpacked(asked["ngrams"]))
    shard = Shard(layout, known)
    scores = estimator.log_probabilities(shard, shard, ngrams, layout.order)[inverse]
    starts = sizes_to_offsets(layout.sizes(asked["ngrams"]))[:-1]
    return asked.select(["block", "shard"]).append_column(
        "scores", pack_numbers(scores, starts)
    )


def _score_block(
    estimator: Estimator, layout: ShardLayout, block: Block, answers: pa.Table
) -> pa.Table:
    """Return a ``_SCORES`` row per document. A token after an unknown word is in no shard and gets its unigram score."""
    lengths = cell_to_numpy(block["lengths"])
    tokens = layout.tokens(block)
    summary = estimator.summary
    starts = sizes_to_offsets(lengths)[:-1]
    counts = estimator.token_counts[tokens]
    _, _, ends, inverse = layout.distinct_ngrams(tokens)
    scores = estimator.unigram_log_probabilities(counts)
    scores[ends] = unpack_numbers(answers.sort_by("shard")["scores"], "double")[inverse]

    def sum_per_doc(values: np.ndarray) -> np.ndarray:
        values[starts] = 0
        return np.add.reduceat(values, starts)

    return per_document(
        block,
        n_tokens=lengths - 1,
        n_known=sum_per_doc(np.sign(counts)),
        base_score=sum_per_doc(
            np.log10((counts + 1) / (summary.n_tokens + summary.n_types + 1))
        ),
        score=sum_per_doc(scores),
    )


class _ShardReplication:
    """The replication factor of each shard for scoring, based on the ``count`` of n-grams looked up in it.

    The scored corpus may be far larger than the training corpus, or skewed towards other words. Each shard is
    therefore replicated in proportion to its load, and each block is routed to one replica (``copy``).
    """

    def __init__(
        self, workspace: Workspace, layout: ShardLayout, loads: DataFrame
    ) -> None:
        self._copies = workspace.store(
            loads.selectExpr(
                "shard", f"ceil(count / {2 * layout.shard_tokens}) AS copies"
            )
        )

    def assigned(self, batches: DataFrame) -> DataFrame:
        """Assign each row of ``ShardLayout.by_shard`` to the replica (``copy``) that will score it."""
        return self._numbered(batches, "pmod(xxhash64(block), copies)")

    def of(self, shards: DataFrame) -> DataFrame:
        """Replicate the queried shards, once per ``copy``."""
        return self._numbered(
            shards.drop("tallies"), "explode(sequence(0, copies - 1))"
        )

    def _numbered(self, df: DataFrame, copy: str) -> DataFrame:
        return (
            df.join(self._copies, "shard", "left")
            .withColumn("copy", F.expr(copy))
            .drop("copies")
        )


@dataclass(frozen=True)
class KatzModel:
    """A fitted model, with its ``tables`` keyed by name.

    ``vocabulary`` has one row per token, and ``ngrams`` and ``contexts`` have one per shard. Data shared across
    the shards of a split pivot is in ``shared{n}`` (one row per n-gram) and ``contexts{n}`` (one row per context).
    """

    tables: Mapping[str, DataFrame]
    layout: ShardLayout
    summary: ModelSummary
    token_counts: TokenCounts

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the model that ``fit_katz_model`` wrote to ``path``."""
        metadata = (Location(spark, path) / _MODEL_FILE).read_record()
        tables = {
            name: spark.read.schema(ddl).parquet(f"{path}/{name}")
            for name, ddl in metadata["tables"].items()
        }
        token_counts = TokenCounts(**metadata["token_counts"])
        return cls(
            tables,
            ShardLayout(**metadata["layout"]),
            ModelSummary(**metadata["summary"]),
            token_counts,
        )

    @property
    def _estimator(self) -> Estimator:
        return Estimator(self.summary, self.token_counts)

    def _record(self) -> dict:
        metadata = {
            name: asdict(getattr(self, name))
            for name in ("layout", "summary", "token_counts")
        }
        return metadata | {
            "tables": {
                name: table.schema.toDDL() for name, table in self.tables.items()
            }
        }

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the ``DOC_KEY``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        ``score`` is the log10 probability of the whole text, and ``base_score`` is the same under an add-one
        unigram model. All unknown words map to one token. A NULL or empty text has only an end token. Each text is
        scored in a single task, whose memory grows with the word count. Every row is scored, and duplicate rows get
        the same scores. Other columns are ignored, and empty input gives empty output.
        """
        with Workspace(docs.sparkSession, "katz-scoring") as workspace:
            blocks = encode_blocks(
                workspace,
                workspace.store(build_word_blocks(docs), **PACKED_ROWS),
                self.tables["vocabulary"],
            )
            return self.score_blocks(workspace, blocks)

    def score_blocks(
        self,
        workspace: Workspace,
        blocks: DataFrame,
        unsplit_scores: DataFrame | None = None,
    ) -> DataFrame:
        """Like ``score``, for blocks that are already encoded with this model's vocabulary.

        The shards of unsplit pivots are not queried if ``unsplit_scores`` were precomputed during fitting.
        """
        shard_scores = [
            (
                self._whole_answers(workspace, blocks)
                if unsplit_scores is None
                else unsplit_scores
            )
        ]
        if self.layout.n_split:
            shard_scores.append(self._split_answers(workspace, blocks))
        score_block = partial(_score_block, self._estimator, self.layout)
        return checkpointed(
            cogroup_blocks_in_parts(
                workspace, blocks, shard_scores, score_block, _SCORES, _BLOCK_PARTS
            )
        )

    def _whole_answers(self, workspace: Workspace, blocks: DataFrame) -> DataFrame:
        """Return the ``_score_shard_ngrams`` rows for the shards of unsplit pivots."""
        layout = self.layout
        replication = _ShardReplication(workspace, layout, layout.loads(blocks))

        def get_queries(part: int) -> DataFrame:
            return replication.assigned(
                layout.by_shard(
                    blocks, _shard_slice_for_part(layout, part, layout.n_split)
                )
            )

        shards = _union_by_name(
            [
                self.tables["ngrams"].where(F.col("shard") >= layout.n_split),
                self.tables["contexts"],
            ]
        )
        return self._answered(workspace, get_queries, replication.of(shards))

    def _split_answers(self, workspace: Workspace, blocks: DataFrame) -> DataFrame:
        """Return the ``_score_shard_ngrams`` rows for the shards of split pivots."""
        layout = self.layout
        batches = _write_partitioned(
            layout.by_shard(blocks, slice(layout.n_split)), layout, workspace.new_path()
        )
        loads = batches.groupBy("shard").agg(
            (F.sum(F.length("ngrams.w0")) / layout.id_bytes).alias("count")
        )
        replication = _ShardReplication(workspace, layout, loads)
        queries = replication.assigned(batches)
        shared = _write_partitioned(
            self._shared_rows(queries), layout, workspace.new_path()
        )
        shards = _union_by_name(
            [
                replication.of(
                    self.tables["ngrams"].where(F.col("shard") < layout.n_split)
                ),
                shared,
            ]
        )
        return self._answered(
            workspace, lambda part: queries.where(F.col("part") == part), shards
        )

    def _answered(
        self,
        workspace: Workspace,
        get_queries: Callable[[int], DataFrame],
        shards: DataFrame,
    ) -> DataFrame:
        """Cogroup the replicated ``shards`` with their queries and score them, one part at a time."""
        score_shard = partial(_score_shard_ngrams, self._estimator, self.layout)
        part_scores = []
        for part in range(_n_parts(self.layout)):
            cogrouped = (
                get_queries(part)
                .groupBy(*_COPY)
                .cogroup(shards.where(F.col("part") == part).groupBy(*_COPY))
            )
            part_scores.append(
                workspace.store(
                    cogrouped.applyInArrow(score_shard, _ANSWERS), **PACKED_ROWS
                )
            )
        return _union_by_name(part_scores)

    def _shared_rows(self, asked: DataFrame) -> DataFrame:
        """Look up the shared counts and contexts that each split-pivot shard replica needs for the ``asked`` n-grams."""
        layout = self.layout

        def get_lookup_keys(keys: Sequence[str]) -> DataFrame:
            def deduplicate(rows: pa.Table) -> pa.Table:
                return Shard(layout, rows).labelled(
                    sum_by_key(layout.unpacked(rows["ngrams"]), keys, []), _COPY
                )

            return asked.groupBy(*_COPY).applyInArrow(
                deduplicate, f"shard int, copy long, {layout.schema(keys)}"
            )

        table_keys = {f"shared{n}": ngram_columns(n) for n in layout.orders[:-1]}
        table_keys |= {f"contexts{n}": context_columns(n) for n in layout.orders}
        return _union_by_name(
            lookup_shard_rows(self.tables[name], get_lookup_keys(keys), _COPY, name)
            for name, keys in table_keys.items()
        )


@dataclass(frozen=True)
class Training:
    """Training parameters for a Katz model.

    N-grams of up to ``order`` words are counted, and counts above ``reliable_above`` are not discounted. By
    default every n-gram is used. With a ``min_count`` above 1, rarer n-grams of two or more words contribute to the
    discounts and totals, but are scored as unseen. ``shard_tokens`` bounds the memory of a task, and has
    no effect on the model's probabilities.
    """

    order: int = 3
    reliable_above: int = 5
    min_count: int = 1
    shard_tokens: int = SHARD_TOKENS

    def __post_init__(self) -> None:
        if self.order < 2 or min(self.min_count, self.shard_tokens) < 1:
            raise ValueError(
                "backoff needs an order of 2 or more, and min_count and shard_tokens must be positive"
            )

    def fit(
        self,
        workspace: Workspace,
        blocks: DataFrame,
        vocabulary: DataFrame,
        path: str,
        held_out_blocks: DataFrame | None = None,
    ) -> tuple[KatzModel, DataFrame | None]:
        """Fit a model on encoded ``blocks``, whose ``vocabulary`` is already stored in the model directory ``path``.

        Given ``held_out_blocks``, which are not counted, the second result is the ``unsplit_scores`` argument of
        ``score_blocks`` for both sets of blocks. It is None if the held-out blocks would overload a shard.
        """
        layout = ShardLayout.of(vocabulary, self.order, self.shard_tokens)
        is_overloaded = f"shard >= {layout.n_split} AND count > {2 * self.shard_tokens}"
        with_scores = (
            held_out_blocks is not None
            and layout.loads(held_out_blocks).where(is_overloaded).isEmpty()
        )

        def count_part(part: int) -> DataFrame:
            batches = layout.by_shard(
                blocks, _shard_slice_for_part(layout, part), weight=1
            )
            if with_scores:
                batches = batches.union(
                    layout.by_shard(
                        held_out_blocks,
                        _shard_slice_for_part(layout, part, layout.n_split),
                        weight=0,
                    )
                )
            return _count_ngrams(batches, layout, self, with_scores)

        def compute_part_weights(part: int) -> DataFrame:
            return _compute_unsplit_shard_weights(
                ngrams.where(F.col("part") == part), layout, estimator, with_scores
            )

        ngrams = _write_each_partition(count_part, layout, f"{path}/ngrams")
        tables = {"vocabulary": vocabulary, "ngrams": ngrams.drop(*_QUESTIONS)}
        for n in layout.orders[:-1]:
            partials = _explode_split_ngrams(ngrams, layout, n).groupBy(
                *ngram_columns(n)
            )
            tables[f"shared{n}"] = store(
                partials.agg(F.sum("count").alias("count")), f"{path}/shared{n}"
            )

        estimator = Estimator(self._summary(tables, layout), TokenCounts.of(vocabulary))
        contexts = _write_each_partition(
            compute_part_weights, layout, f"{path}/contexts"
        )
        tables["contexts"] = contexts.drop("answers")
        if layout.n_split:
            tables |= _compute_split_context_weights(
                workspace, tables, layout, estimator, path
            )
        model = KatzModel(tables, layout, estimator.summary, estimator.token_counts)
        (Location(blocks.sparkSession, path) / _MODEL_FILE).write_record(
            model._record()
        )
        return model, (
            contexts.select("shard", F.inline("answers")) if with_scores else None
        )

    def _summary(
        self, tables: Mapping[str, DataFrame], layout: ShardLayout
    ) -> ModelSummary:
        unigrams = tables["vocabulary"].where(F.col("token") != START)
        count_tables = [unigrams, *(tables[f"shared{n}"] for n in layout.orders[:-1])]
        histograms = [
            *(
                Counter(_count_of_counts(table, self.reliable_above))
                for table in count_tables
            ),
            Counter(),
        ]
        by_order = tables["ngrams"].selectExpr(
            "shard", "posexplode(tallies) AS (place, tally)"
        )
        complete = by_order.where(
            f"shard >= {layout.n_split} OR place = {self.order - 2}"
        )
        by_count = complete.selectExpr(
            "place", "posexplode(tally) AS (count, types)"
        ).groupBy("place", "count")
        for order_index, count, n_ngrams in by_count.sum("types").collect():
            histograms[order_index + 1][count] += n_ngrams
        n_tokens, n_types = unigrams.selectExpr(
            "coalesce(sum(count), 0)", "count(*)"
        ).first()
        return ModelSummary.of(
            n_tokens, n_types, histograms, self.reliable_above, self.min_count
        )


def _encode_training_docs(
    workspace: Workspace, docs: DataFrame, path: str
) -> tuple[DataFrame, DataFrame]:
    """Write the vocabulary of ``docs`` to the model directory, and return the encoded blocks and the vocabulary."""
    word_blocks = workspace.store(build_word_blocks(docs), **PACKED_ROWS)
    vocabulary = store_vocabulary(word_blocks, f"{path}/vocabulary")
    return encode_blocks(workspace, word_blocks, vocabulary), vocabulary


def fit_katz_model(
    docs: DataFrame, path: str, training: Training = Training()
) -> KatzModel:
    """Count every n-gram of every text, and write the model to the new directory ``path``.

    A NULL text is treated as empty, and duplicate rows are counted each time. A model fitted on no documents
    assigns probability 1 to every text.
    """
    with Workspace(docs.sparkSession, "katz-fitting") as workspace:
        return training.fit(
            workspace, *_encode_training_docs(workspace, docs, path), path
        )[0]


def fit_and_score(
    docs: DataFrame, held_out: DataFrame, path: str, training: Training = Training()
) -> tuple[KatzModel, DataFrame]:
    """Fit a model on ``docs`` as ``fit_katz_model`` does, and return it with the scores of ``docs`` and ``held_out``.

    The scores match ``KatzModel.score``, but each text is encoded once and the shards of unsplit pivots
    are not shuffled again. Their queries and scores remain on disk in columns that the model never reads.
    """
    with Workspace(docs.sparkSession, "katz") as workspace:
        blocks, vocabulary = _encode_training_docs(workspace, docs, path)
        held_out_blocks = encode_blocks(
            workspace,
            workspace.store(build_word_blocks(held_out), **PACKED_ROWS),
            vocabulary,
        )
        held_out_blocks = held_out_blocks.withColumn("block", F.bitwise_not("block"))
        model, unsplit_scores = training.fit(
            workspace, blocks, vocabulary, path, held_out_blocks
        )
        return model, model.score_blocks(
            workspace, blocks.union(held_out_blocks), unsplit_scores
        )
