"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes a SparkSession, the previous stage's output, and the table directory described in
``barloom.llm.queries``. All stages but the last preserve their input columns.

Every stage processes texts of any length without truncation, returns empty output for empty input, and passes
extra columns through regardless of name; only the last overwrites an existing ``epoch`` or ``n_words`` column.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.llm import decontamination, jaccard, mixing, passages
from barloom.llm.queries import RECIPE, read_table, toxicity_model
from barloom.llm.workspace import Workspace, store
from barloom.session import new_scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``sf_dir``'s labels. Empty and NULL texts are kept."""
    return toxicity_model(spark, sf_dir).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 Jaccard similarity over five-word shingles, keeping the smallest ID in each group.

    NULL IDs sort last, and each text without words forms its own group.
    """
    return jaccard.drop_near_duplicates(
        docs, jaccard.SimilarityConfig(ngram_words=5, threshold=0.8)
    )


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 100-byte passages that occurred earlier, drop documents left blank, and recompute ``n_chars``.

    Empty and NULL texts pass through unchanged.
    """
    deduped_df = passages.remove_repeats(
        docs, passages.RepeatSearchConfig(window_bytes=100)
    )
    return deduped_df.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose current or original text shares ten consecutive words with a benchmark item.

    Empty and NULL texts are kept.
    """
    benchmark_df, originals_df = (
        read_table(spark, sf_dir, name) for name in ("benchmark", "documents")
    )
    return decontamination.drop_contaminated(
        docs, benchmark_df, originals=originals_df, window_words=10
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources weighted 5, 2, 1 in turn, with one row per document and ``epoch``. Drop texts without words."""
    mixed_df = mixing.mix_sources(docs, RECIPE)
    return mixed_df.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in the shared folder.

    Only the final result is kept.
    """
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with Workspace(spark, "corpus-stages") as workspace:
        for _, stage in cleaning_stages:
            previous_docs, docs = docs, workspace.store(stage(spark, docs, sf_dir))
            workspace.discard(previous_docs)
        return store(
            last_stage(spark, docs, sf_dir), new_scratch_path(spark, "training-mix")
        )
