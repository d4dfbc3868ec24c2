"""Toxicity classification by multiple-instance learning: documents are labelled, and the model scores sentences.

A sentence's toxicity probability is a logistic function of its cues (words and stems associated with toxic labels),
or 0 if it has none. Sentence scores are combined with a noisy-OR: a document is toxic unless every sentence is clean.
A small leak term accounts for labels that no sentence explains, so length alone never makes a document toxic.
Fitting to document labels trains the sentence model, which can then identify the toxic sentences.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.columns import to_named_columns
from barloom.llm.batches import (
    add_text_metrics,
    changes,
    sizes_to_offsets,
    get_bytes_and_offsets,
    iter_slices,
)
from barloom.llm.documents import sample_per_label, text_or_empty
from barloom.llm.workspace import Workspace

THRESHOLD = 0.5

# A word is a run of ASCII letters, digits and non-ASCII characters, with surrounding punctuation trimmed.
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_UNICODE_PUNCTUATION = "¡¿«»‹›„“”‚‘’…–—·\N{NO-BREAK SPACE}"
_IS_SENTENCE_TERMINATOR = np.isin(np.arange(256), list(b".!?\n"))
_STEM_LENGTHS = (3, 4, 5, 6, 7, 8)

# To be selected as a cue, a feature needs this support in toxic documents and this lift over clean ones.
_MIN_SUPPORT = 2
_MIN_LIFT = 3

# Sentence-level intercept that the cue weights must overcome. Weights are penalised, so it also sets a cue's cost.
_BIAS = -7.0

# Fraction of sentences dropped at each training step. Without dropout, one toxic sentence explains a
# document's label and the model learns nothing from the others.
_DROPOUT = 0.2

# Upper bound on the leak logit. It keeps the leak below the threshold, so it alone cannot make a text toxic.
_MAX_LEAK_LOGIT = -0.5

_TRAINING_STEPS = 400
_LEARNING_RATE = 0.3

_SCORES_SCHEMA = (
    "score double, predicted int, n_sentences long, "
    "toxic_sentences array<struct<start: long, stop: long, score: double>>"
)


class Sentences(NamedTuple):
    """Texts split into sentences and dictionary-encoded words.

    Word ``i`` is ``distinct[ids[i]]`` and belongs to sentence ``of_word[i]``. For each sentence, ``owners``
    holds the index of its text, and ``starts`` and ``stops`` hold its byte span.
    """

    distinct: pa.Array
    ids: np.ndarray
    of_word: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts on full stops, exclamation marks, question marks and newlines, skipping sentences with no words."""
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(texts, *pa.array(["", "\n"], texts.type))
    )
    in_word = _IS_WORD_BYTE[data]
    starts, stops = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(stops - starts)),
        pa.py_buffer(data[in_word]),
    ]
    words = pa.Array.from_buffers(
        pa.large_string(), len(starts), buffers
    ).dictionary_encode()
    is_sentence_start = changes(
        np.searchsorted(np.flatnonzero(_IS_SENTENCE_TERMINATOR[data]), starts)
    )
    doc_indices = np.searchsorted(offsets, starts[is_sentence_start], "right") - 1
    return Sentences(
        pc.utf8_trim(pc.utf8_lower(words.dictionary), _UNICODE_PUNCTUATION).cast(
            pa.string()
        ),
        words.indices.to_numpy(),
        np.cumsum(is_sentence_start) - 1,
        doc_indices,
        starts[is_sentence_start] - offsets[doc_indices],
        stops[np.roll(is_sentence_start, -1)] - offsets[doc_indices],
    )


def _extract_features(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their hyphen-suffixed stems of each length (NULL where a word is too short)."""
    yield words
    for length in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "", "-"
        )
        yield pc.if_else(pc.greater(pc.utf8_length(words), length), stems, None)


def _find_cues(sentences: Sentences, cues: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sentence index and the index into ``cues`` of every cue occurrence, in order."""
    cue_lookup = np.stack(
        [
            pc.index_in(features, cues).fill_null(-1).to_numpy()
            for features in _extract_features(sentences.distinct)
        ],
        1,
    )
    matched_words = np.flatnonzero((cue_lookup >= 0).any(axis=1)[sentences.ids])
    cue_indices = cue_lookup[sentences.ids[matched_words]]
    return (
        sentences.of_word[matched_words[np.nonzero(cue_indices >= 0)[0]]],
        cue_indices[cue_indices >= 0],
    )


def _logits_to_hazards(logits: np.ndarray | float) -> np.ndarray:
    """Convert logits to hazards, ``-log(1 - p)``, which are additive under a noisy-OR."""
    return np.logaddexp(0.0, logits)


def _hazards_to_probabilities(hazards: np.ndarray) -> np.ndarray:
    return -np.expm1(-hazards)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted noisy-OR model: the ``cues``, their ``weights`` and the ``leak`` logit."""

    cues: pa.Array
    weights: np.ndarray
    leak: float

    def _score_texts(self, texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        sentences = split_sentences(texts)
        sentence_indices, cue_indices = _find_cues(sentences, self.cues)
        hazards = _logits_to_hazards(
            _BIAS
            + np.bincount(
                sentence_indices, self.weights[cue_indices], len(sentences.owners)
            )
        ) - _logits_to_hazards(_BIAS)
        scores = _hazards_to_probabilities(
            _logits_to_hazards(self.leak)
            + np.bincount(sentences.owners, hazards, len(texts))
        )
        max_hazards = np.zeros(len(texts))
        np.maximum.at(max_hazards, sentences.owners, hazards)
        is_top_contributor = (
            (scores >= THRESHOLD)[sentences.owners]
            & (hazards == max_hazards[sentences.owners])
            & (hazards > 0)
        )
        is_toxic = is_top_contributor | (
            _hazards_to_probabilities(hazards) >= THRESHOLD
        )
        spans = [
            column[is_toxic]
            for column in (
                sentences.starts,
                sentences.stops,
                _hazards_to_probabilities(hazards),
            )
        ]
        return {
            "score": scores,
            "predicted": (scores >= THRESHOLD).astype(np.int32),
            "n_sentences": np.bincount(sentences.owners, minlength=len(texts)),
            "toxic_sentences": pa.ListArray.from_arrays(
                sizes_to_offsets(
                    np.bincount(sentences.owners[is_toxic], minlength=len(texts))
                ),
                pa.StructArray.from_arrays(spans, ["start", "stop", "score"]),
            ),
        }

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, ``predicted``, ``n_sentences`` and ``toxic_sentences``, computed from each row's full text.

        ``toxic_sentences`` holds the UTF-8 byte span and score of every sentence that reaches the threshold,
        plus the highest-scoring sentences of a toxic document. A NULL or empty text gets the leak probability
        and is never toxic. Rows are scored independently, including duplicates. Other columns pass through
        unless their names collide with an output column.
        """
        return add_text_metrics(docs, self._score_texts, _SCORES_SCHEMA)

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Filter out the rows predicted to be toxic, leaving the others unchanged."""
        return (
            self.score(docs.select(F.struct("*").alias("row"), "text"))
            .where("predicted = 0")
            .select("row.*")
        )


def _count_feature_support(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each feature's toxic and clean document counts for every slice of labelled texts."""
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            sentences, labels = (
                split_sentences(batch["text"][row_slice]),
                batch["label"][row_slice].to_numpy(),
            )
            word_doc_indices = sentences.owners[sentences.of_word]
            for features in _extract_features(sentences.distinct):
                encoded = features.dictionary_encode()
                feature_ids = encoded.indices.fill_null(-1).to_numpy()[sentences.ids]
                pairs = np.sort(
                    (word_doc_indices << 32 | feature_ids)[feature_ids >= 0]
                )
                doc_indices, feature_ids = np.divmod(pairs[changes(pairs)], 1 << 32)
                support = [
                    np.bincount(
                        feature_ids[labels[doc_indices] == label],
                        minlength=len(encoded.dictionary),
                    )
                    for label in (1, 0)
                ]
                yield pa.record_batch(
                    [encoded.dictionary, *support], ["feature", "toxic", "clean"]
                )


def _select_cues(sample_df: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """Return the features that meet the support and lift thresholds, and their weight of evidence in nats."""
    n_toxic, n_clean = sample_df.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    support_df = sample_df.mapInArrow(
        _count_feature_support, "feature string, toxic long, clean long"
    )
    lift_expr = f"(sum(toxic) / {n_toxic + 1}) / ((sum(clean) + 0.5) / {n_clean + 1})"
    features_df = support_df.groupBy("feature").agg(
        *to_named_columns(toxic="sum(toxic)", lift=lift_expr)
    )
    cues_df = features_df.where(f"toxic >= {_MIN_SUPPORT} AND lift >= {_MIN_LIFT}")
    cue_table = (
        cues_df.selectExpr("feature", "toxic * ln(lift) AS evidence")
        .toArrow()
        .sort_by("feature")
    )
    return cue_table["feature"].combine_chunks(), cue_table["evidence"].to_numpy()


def _build_cue_bags(sample_df: DataFrame, cues: pa.Array) -> DataFrame:
    """Return each document's label, text hash and cue indices per sentence, omitting sentences without cues."""

    def extract_cues(texts: pa.Array) -> dict[str, pa.Array]:
        sentences = split_sentences(texts)
        sentence_indices, cue_indices = _find_cues(sentences, cues)
        matched_sentences, cue_counts = np.unique(sentence_indices, return_counts=True)
        doc_offsets = sizes_to_offsets(
            np.bincount(sentences.owners[matched_sentences], minlength=len(texts))
        )
        return {
            "cues": pa.ListArray.from_arrays(
                doc_offsets,
                pa.ListArray.from_arrays(sizes_to_offsets(cue_counts), cue_indices),
            )
        }

    return add_text_metrics(
        sample_df, extract_cues, "cues array<array<int>>"
    ).withColumn("text", F.xxhash64("text"))


def _fit_noisy_or(
    bags: pa.Table, label_counts: dict[int, int], l1_penalties: np.ndarray
) -> np.ndarray:
    """Maximise the L1-penalised likelihood with Adam, and return the cue weights followed by the leak logit."""
    bags = bags.sort_by([("text", "ascending"), ("label", "ascending")])
    labels = bags["label"].to_numpy()
    cue_lists = bags["cues"].combine_chunks()
    doc_indices, sentence_indices = (
        pc.list_parent_indices(lists).to_numpy()
        for lists in (cue_lists, cue_lists.flatten())
    )
    cue_indices = cue_lists.flatten().flatten().to_numpy()
    # The sample is stratified by label, so reweight it to the true class proportions.
    class_priors = np.array([label_counts.get(label, 0) for label in (0, 1)]) / max(
        1, sum(label_counts.values())
    )
    sample_weights = (
        len(labels) * class_priors[labels] / np.bincount(labels, minlength=2)[labels]
    )

    parameters = np.append(np.full(len(l1_penalties), 0.5), -4.0)
    weights = parameters[:-1]
    first_moment = 0.0
    second_moment = 0.0
    rng = np.random.default_rng(0)
    for step in range(1, _TRAINING_STEPS + 1):
        keep_mask = rng.random(len(doc_indices)) >= _DROPOUT
        leak_hazard = _logits_to_hazards(parameters[-1])
        hazards = _logits_to_hazards(
            _BIAS
            + np.bincount(sentence_indices, weights[cue_indices], len(doc_indices))
        )
        doc_hazards = leak_hazard + np.bincount(
            doc_indices, keep_mask * (hazards - _logits_to_hazards(_BIAS)), len(labels)
        )
        doc_grads = sample_weights * (
            1 - labels / _hazards_to_probabilities(doc_hazards)
        )
        weight_grads = np.bincount(
            cue_indices,
            (keep_mask * doc_grads[doc_indices] * _hazards_to_probabilities(hazards))[
                sentence_indices
            ],
            len(l1_penalties),
        )
        gradient = np.append(
            weight_grads + l1_penalties,
            doc_grads.sum() * _hazards_to_probabilities(leak_hazard),
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        parameters -= _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * direction
        np.maximum(weights, 0.0, out=weights)
        parameters[-1] = min(parameters[-1], _MAX_LEAK_LOGIT)
    return parameters


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    docs_per_label: int = 10_000,
    penalty: float = 1.0,
) -> ToxicityModel:
    """Fit a model on the full texts of a stratified sample of at most ``docs_per_label`` documents per class.

    ``labels`` has columns ``doc_id`` and ``toxic``. Rows with a NULL in either are ignored, an id with any toxic
    label counts as toxic, and texts are deduplicated within each class. Every cue gets a weight, and ``penalty``
    regularises it more strongly the less evidence it has. With no toxic examples, the model never predicts
    toxic. Cues are extracted in parallel, and the weights are fitted in a single task.
    """
    doc_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("label")
    ).dropna()
    doc_labels = (
        doc_labels.groupBy("doc_id")
        .agg(*to_named_columns(label="max(label)"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    with Workspace(docs.sparkSession, "toxicity") as workspace:
        sampled_labels, label_counts = sample_per_label(
            workspace.store(doc_labels), docs_per_label
        )
        if 1 not in label_counts:
            return ToxicityModel(pa.array([], pa.string()), np.zeros(0), -np.inf)
        texts_df = docs.select(
            "doc_id", F.make_valid_utf8(text_or_empty()).alias("text")
        )
        sample_df = workspace.store(
            texts_df.join(F.broadcast(sampled_labels), "doc_id")
            .select("label", "text")
            .distinct()
        )
        cues, evidence = _select_cues(sample_df)

        def fit_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            parameters = _fit_noisy_or(
                pa.Table.from_batches(batches),
                label_counts,
                penalty / np.sqrt(evidence),
            )
            yield pa.record_batch({"parameter": parameters})

        parameter_table = (
            workspace.store(_build_cue_bags(sample_df, cues))
            .coalesce(1)
            .mapInArrow(fit_partition, "parameter double")
            .toArrow()
        )
    weights, (leak,) = np.split(parameter_table["parameter"].to_numpy(), [-1])
    return ToxicityModel(cues.filter(weights > 0), weights[weights > 0], float(leak))
