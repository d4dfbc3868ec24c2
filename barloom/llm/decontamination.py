"""Finding benchmark text in documents by a prefix-filtered set join, with built-in functions only.

Each window of a benchmark item is a set of word shingles, ordered by how rare they are in the corpus.
A document that contains the window contains all of them, so the necessary prefix is the rarest one.
Documents are joined on those prefixes, bounds on length and position fix where the window would have
to lie, and the words in that place are compared with the window's own.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.columns import to_named_columns
from barloom.llm.documents import (
    DOC_KEY,
    join_on_doc_key,
    doc_key_columns,
    text_or_empty,
    exclude_and_deduplicate,
)
from barloom.llm.workspace import Workspace
from barloom.session import checkpointed

# A word is a run of ASCII letters, digits and characters beyond ASCII.
_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())

# How many words some spans cover, if they are sorted and may overlap.
_COVERED_WORDS_EXPR = """aggregate(hit_spans, named_struct('words', 0L, 'reach', 0), (seen, span) -> named_struct(
    'words', seen.words + greatest(0, span.stop - greatest(span.start, seen.reach)),
    'reach', greatest(seen.reach, span.stop))).words"""


def _tokenize_words() -> Column:
    plain = F.translate(
        text_or_empty(),
        ascii_uppercase + _SEPARATORS,
        ascii_lowercase + " " * len(_SEPARATORS),
    )
    return F.array_remove(F.split(plain, " "), "").alias("words")


def _count_words() -> Column:
    # A class of single characters is one table look-up, where each range would be a test of its own.
    separators = "".join(f"\\x{ord(character):02X}" for character in _SEPARATORS)
    return F.size(
        F.array_remove(F.split(text_or_empty(), f"[{separators}]+"), "")
    ).cast("long")


def _explode_shingles(rows: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Replace ``words`` by ``n_words`` and a row for each ``position``, ``width`` and hashed ``shingle``."""
    # An outer explode keeps the optimizer from adding a filter that would split every text twice.
    placed = rows.select("*", F.posexplode_outer("words").alias("position", "word"))
    sized = placed.withColumn(
        "width", F.explode(F.lit(list(widths))) if len(widths) > 1 else F.lit(widths[0])
    )
    following = (
        F.expr(f"if({step} < width, get(words, position + {step}), NULL)")
        for step in range(1, max(widths))
    )
    hashed = sized.withColumns(
        {"n_words": F.size("words"), "shingle": F.xxhash64("width", "word", *following)}
    )
    return hashed.drop("words", "word")


def _extract_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """The distinct pairs of ``item_id`` and a window's ``words``."""
    items = benchmark.select(F.col("item_id").cast("string"), _tokenize_words()).where(
        "size(words) > 0"
    )
    starts = items.selectExpr(
        "*",
        f"explode(sequence(1, greatest(1, size(words) - {window_words - 1}))) AS start",
    )
    return starts.selectExpr(
        "item_id", f"slice(words, start, {window_words}) AS words"
    ).distinct()


def _select_rarest_shingles(members: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Each window's rarest ``shingle``, with its ``offset`` in the window and the window's ``length``."""
    rarity = (
        "struct(coalesce(frequency, 0), shingle, position AS offset, n_words AS length)"
    )
    rarest = (
        members.join(frequencies, "shingle", "left")
        .groupBy("phrase")
        .agg(*to_named_columns(rarest=f"min({rarity})"))
    )
    return rarest.select("rarest.shingle", "rarest.offset", "rarest.length").distinct()


def _group_items_by_phrase(windows: DataFrame) -> DataFrame:
    """Each distinct ``phrase`` with its ``item_ids``, and a digest of them as its ``item_set``."""
    phrases = windows.groupBy("phrase").agg(
        *to_named_columns(item_ids="sort_array(collect_set(item_id))")
    )
    return phrases.selectExpr("*", "md5(to_json(item_ids)) AS item_set")


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, phrases: DataFrame
) -> DataFrame:
    """Per document, the candidate places that hold a window word for word, and those windows' ``item_sets``."""
    places = candidates.groupBy(*DOC_KEY).agg(
        *to_named_columns(places="collect_set(struct(start, start + length AS stop))")
    )
    suspects = texts.join(places, DOC_KEY).select(*DOC_KEY, "places", _tokenize_words())
    found = suspects.selectExpr(
        *DOC_KEY, "words", "explode(places) AS place"
    ).selectExpr(
        *DOC_KEY,
        "place",
        "array_join(slice(words, place.start + 1, place.stop - place.start), ' ') AS phrase",
    )
    hits = found.join(phrases.select("phrase", "item_set"), "phrase")
    return hits.groupBy(*DOC_KEY).agg(
        *to_named_columns(
            hit_spans="sort_array(collect_set(place))",
            item_sets="sort_array(collect_set(item_set))",
        )
    )


def _with_item_ids(work: Workspace, hits: DataFrame, phrases: DataFrame) -> DataFrame:
    """Spell out the ``item_sets``, once for all documents that agree in them, as when they share a prompt."""
    sets = phrases.select("item_set", "item_ids").dropDuplicates(["item_set"])
    hits = hits.selectExpr("*", "md5(array_join(item_sets, '')) AS combination")
    wanted = hits.selectExpr("combination", "explode(item_sets) AS item_set").distinct()
    items = wanted.join(sets, "item_set").selectExpr(
        "combination", "explode_outer(item_ids) AS item_id"
    )
    united = items.groupBy("combination").agg(
        *to_named_columns(item_ids="sort_array(collect_set(item_id))")
    )
    return hits.join(work.store(united), "combination").drop("combination")


def find_benchmark_windows(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    broadcast_rows: int = 2_000_000,
    with_items: bool = True,
) -> DataFrame:
    """The ``KEY``, ``hit_spans`` and, if wanted, ``item_ids`` of the documents that hold a benchmark window.

    A window is ``window_words`` consecutive words of an item, or a whole shorter item. Words ignore
    ASCII case and punctuation. A span is a window's ``start`` and ``stop``, in words from 0.

    If the benchmark is counted to have at most ``broadcast_rows`` shingles, their hashes are
    broadcast and the corpus's shingles never leave their tasks. Otherwise the same joins shuffle.
    Likewise, only the texts with a candidate are shuffled if they are counted to be that few.
    """
    with Workspace(docs.sparkSession, "decontamination") as work:
        windows = work.store(
            _extract_benchmark_windows(benchmark, window_words).withColumn(
                "phrase", F.array_join("words", " ")
            )
        )
        widths = windows.agg(
            F.collect_set(F.least(F.size("words"), F.lit(shingle_words)))
        ).first()[0]
        widths = sorted(widths) or [shingle_words]
        members = _explode_shingles(
            windows.select("phrase", "words").distinct(), widths
        )
        members = work.store(
            members.where(
                f"width = least(n_words, {shingle_words}) AND position + width <= n_words"
            )
        )

        def counted(rows: DataFrame) -> DataFrame:
            rows = work.store(rows)
            return (
                F.broadcast(rows)
                if rows.count() <= broadcast_rows
                else rows.hint("merge")
            )

        corpus = _explode_shingles(
            docs.select(*doc_key_columns(), _tokenize_words()), widths
        )
        shared = corpus.join(
            counted(members.select("shingle").distinct()), "shingle", "left_semi"
        )
        frequencies = shared.groupBy("shingle").agg(
            *to_named_columns(frequency="count(*)")
        )
        probed = corpus.join(
            counted(_select_rarest_shingles(members, frequencies)), "shingle"
        )
        candidates = probed.selectExpr("*", "position - offset AS start").where(
            "start BETWEEN 0 AND n_words - length"
        )
        candidates = work.store(candidates.select(*DOC_KEY, "start", "length"))
        texts = docs.select(*doc_key_columns(), "text").join(
            counted(candidates.select(*DOC_KEY).distinct()), DOC_KEY, "left_semi"
        )
        phrases = work.store(_group_items_by_phrase(windows))
        hits = work.store(_verify_candidates(texts, candidates, phrases))
        return checkpointed(
            (_with_item_ids(work, hits, phrases) if with_items else hits).drop(
                "item_sets"
            )
        )


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Add ``n_words``, ``hit_spans``, ``n_hit`` (words in those spans), ``item_ids`` and ``contaminated``.

    ``options`` go to ``find_benchmark_windows``. A NULL or empty text, of a document or of an item,
    has no words and matches nothing, as does an empty benchmark. Item ids are distinct and sorted as
    strings; an item without an id hits words but is not listed. Repeated rows get equal results.
    Other columns pass through unless they have a result's name.
    """
    counted = docs.withColumn("n_words", _count_words())
    marked = join_on_doc_key(
        counted, find_benchmark_windows(docs, benchmark, **options)
    )
    marked = marked.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("hit_spans", "item_ids")}
    )
    return marked.withColumns(
        {"n_hit": F.expr(_COVERED_WORDS_EXPR), "contaminated": F.size("hit_spans") > 0}
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    originals: DataFrame | None = None,
    **options: int,
) -> DataFrame:
    """The rows of ``docs``, unchanged, that ``mark_contamination`` would not call contaminated.

    Cutting a quoted question out of a text leaves its answer behind. So if ``docs`` were edited from some
    ``originals``, an edited row also goes if any text of its id is contaminated, an original one included.
    """
    texts = docs.select("doc_id", "text")
    if originals is None:
        return exclude_and_deduplicate(
            docs, find_benchmark_windows(texts, benchmark, with_items=False, **options)
        )
    with Workspace(docs.sparkSession, "edited") as work:
        edited = work.store(
            texts.select(*doc_key_columns()).subtract(
                originals.select(*doc_key_columns())
            )
        )
        unedited = originals.select(*texts.columns, doc_key_columns()[0]).join(
            edited, "doc_order", "left_semi"
        )
        versions = texts.union(work.store(unedited.drop("doc_order")))
        found = find_benchmark_windows(versions, benchmark, with_items=False, **options)
        return exclude_and_deduplicate(
            docs,
            checkpointed(
                edited.join(found, "doc_order", "left_semi").union(
                    found.select(*DOC_KEY)
                )
            ),
        )
