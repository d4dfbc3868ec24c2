"""Predefined queries that each apply one operator, with production settings, to a directory of tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic),
``benchmark`` (item_id, text) and ``conversations`` (conv_id, turn, role, text), each as ``<name>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.llm import (
    chat,
    decontamination,
    infilling,
    jaccard,
    katz,
    language,
    mixing,
    packing,
    passages,
    prefix_trie,
    quality,
    token_counts,
    toxicity,
)
from barloom.llm.documents import in_fold
from barloom.llm.token_ids import Encoder
from barloom.llm.workspace import Workspace
from barloom.session import checkpointed, new_scratch_path

RECIPE = mixing.MixConfig(weights=(5, 2, 1), scale=1.0, max_epochs=3)

# Conversations are grouped in fives by id, and each inherits up to eight turns from the first in its group.
FAMILIES = prefix_trie.BranchingConfig(
    base="conv_id - conv_id % 5", head="crc32(binary(string(conv_id))) % 9"
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return each document's removal counts and a hash of the remaining text."""
    marked_docs = passages.mark_repeats(
        read_table(spark, folder, "documents"),
        passages.RepeatSearchConfig(window_bytes=100),
    )
    return marked_docs.selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.stop - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using a model trained with one of five folds held out."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", in_fold(0, 5))
    model = language.fit_language_model(docs.where("NOT held_out"))
    return model.predict(docs).select(
        "doc_id", "held_out", "lang_pred", "score", "family"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs whose three-word shingles have Jaccard similarity >= 0.9."""
    config = jaccard.SimilarityConfig(ngram_words=3, threshold=0.9)
    groups = jaccard.find_similarity_groups(
        read_table(spark, folder, "documents"), config
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matching benchmark items."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.mark_contamination(
        docs, benchmark, window_words=10
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Round-trip plain-text turns through the chat format, then hash the parsed turns and the loss text."""
    parsed = chat.parse_conversations(
        chat.format_conversations(chat.with_text_parts(turns))
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        F.size("attachments").cast("long").alias("n_attachments"),
        "n_tokens",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document when source weights cycle through 5, 2, 1."""
    mix_plan = mixing.plan_mix(read_table(spark, folder, "documents"), RECIPE)
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's unigram tokens using the SentencePiece vocabulary in ``TOKENIZER_DIR``."""
    doc_counts = token_counts.count_tokens(
        read_table(spark, folder, "documents"), token_counts.UnigramVocabulary.load()
    )
    return doc_counts.select("doc_id", "n_pre_tokens", "n_tokens")


def _materialize_quality_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return quality.write_quality_metrics(
        read_table(spark, folder, "documents"),
        new_scratch_path(spark, "quality-ledger"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, failure bitmask and results under the base and current policies."""
    return _materialize_quality_metrics(spark, folder).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.passes(quality.BASE_POLICY)).alias("base_failed"),
        quality.passes(quality.CURRENT_POLICY).alias("kept"),
        "failures",
    )


def quality_policy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report retention totals and per-rule ablations for each quality policy version."""
    return quality.build_policy_report(_materialize_quality_metrics(spark, folder))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's log10 probability under a Katz trigram model trained with one of seven folds held out."""
    docs = read_table(spark, folder, "documents")
    is_held_out = in_fold(2, 7)
    with Workspace(spark, "katz-model") as workspace:
        training_config = katz.Training(order=3)
        model, scores = katz.fit_and_score(
            docs.where(~is_held_out),
            docs.where(is_held_out),
            workspace.new_path(),
            training_config,
        )
    return scores.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.summary.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.expr("pow(10, -score / n_tokens)").alias("perplexity"),
    )


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the labels in ``folder``, with one of five folds held out."""
    train_labels = read_table(spark, folder, "labels").where(~in_fold(0, 5))
    return toxicity.fit_toxicity_model(
        read_table(spark, folder, "documents"), train_labels
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and number of toxic sentences."""
    return (
        toxicity_model(spark, folder)
        .score(read_table(spark, folder, "documents"))
        .select(
            "doc_id",
            in_fold(0, 5).alias("held_out"),
            "score",
            "predicted",
            "n_sentences",
            F.size("toxic_sentences").cast("long").alias("n_toxic_sentences"),
        )
    )


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fill-in-the-middle format, split points and hashes of the output and restored text."""
    return infilling.fill_in_middle(read_table(spark, folder, "documents")).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infilling.restore_original_text(), 256).alias("restored_sha256"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return each chunk's position and token id checksum."""
    chunks = packing.encode_and_chunk(
        read_table(spark, folder, "documents"), Encoder.load()
    )
    packed = packing.pack_sequences(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )
    return packed.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct prefix of the branched conversations with its sharing statistics and byte tokens saved."""
    with Workspace(spark, "conversation-trie") as workspace:
        trie = prefix_trie.build_prefix_trie(
            read_table(spark, folder, "conversations"), workspace.new_path(), FAMILIES
        )
        return checkpointed(
            trie.with_end_digests()
            .drop("ref")
            .withColumnRenamed("saved_bytes", "saved_tokens")
        )
