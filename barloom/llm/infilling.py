"""Generate fill-in-the-middle (FIM) examples (Bavarian et al., 2022) by moving a text's middle span to its end.

A single full match of a repeated group splits a text into units. The ``regex`` library captures every repetition,
so the group's end offsets give the unit count and both split points by indexing. The Python UDF returns only those
three integers; Spark generates the random values, slices the text and restores it. No shuffle is required.
"""

from dataclasses import dataclass
from itertools import permutations, product
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import IntegerType

from barloom.llm.batches import limit_arrow_batch_size
from barloom.llm.documents import unique_column_name, text_or_empty
from barloom.schemas import build_schema

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"

_SPLIT_POINTS_SCHEMA = build_schema(
    n_units=IntegerType(), prefix_end=IntegerType(), middle_end=IntegerType()
)

# Discard regex backtracking state after this many repetitions; otherwise a multi-MB text would exhaust the stack.
_UNITS_PER_CHUNK = 1024


class Sentinels(NamedTuple):
    """Sentinel tokens that mark the start of the prefix, suffix and middle."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def can_overlap(self) -> bool:
        """Return whether a sentinel is a substring of another, or could match across a sentinel's boundary."""
        is_nested = any(inner in outer for inner, outer in permutations(self, 2))
        return is_nested or any(
            a.endswith(b[:n]) for a, b in product(self, self) for n in range(1, len(b))
        )


@dataclass(frozen=True)
class InfillingConfig:
    """Configuration for FIM split points and transformation rates.

    ``unit`` is a regex whose matches are never split; each unmatched character is a separate unit.
    ``percent`` of the texts are transformed, and ``suffix_first_percent`` of those use suffix-first (SPM) order.
    """

    unit: str = "[A-Za-z]+|[^A-Za-z]"
    percent: int = 90
    suffix_first_percent: int = 20
    seed: int = 1
    sentinels: Sentinels = Sentinels()

    def __post_init__(self) -> None:
        if not all(
            0 <= percentage <= 100
            for percentage in (self.percent, self.suffix_first_percent)
        ):
            raise ValueError("percentages lie between 0 and 100")
        if regex.fullmatch(self.unit, ""):
            raise ValueError("a unit must hold at least one character")
        if self.sentinels.can_overlap():
            raise ValueError(
                f"texts could not be restored, as the sentinels {tuple(self.sentinels)} can overlap"
            )


DEFAULT_INFILLING = InfillingConfig()


def _seeded_random_columns(seed: int) -> list[Column]:
    """Return four pseudorandom unsigned 32-bit values that depend only on ``seed`` and ``doc_id``."""
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    return [F.conv(digest.substr(8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def _cuts(
    unit_pattern: str, text: Column, first_rand: Column, second_rand: Column
) -> Column:
    """Return a struct of the text's unit count and the code point offsets where its prefix and middle end."""
    pattern = regex.compile(f"(?:({unit_pattern}|(?s:.)){{1,{_UNITS_PER_CHUNK}}}+)*+")

    def find_split_points(text: str, *rands: int) -> tuple[int, ...]:
        end_offsets = pattern.fullmatch(text).ends(1)
        unit_counts = sorted(rand % (len(end_offsets) + 1) for rand in rands)
        return len(end_offsets), *(
            end_offsets[count - 1] if count else 0 for count in unit_counts
        )

    def find_split_points_batch(
        texts: pa.Array, first_rands: pa.Array, second_rands: pa.Array
    ) -> pa.Array:
        return pa.array(
            map(
                find_split_points,
                texts.to_pylist(),
                first_rands.to_pylist(),
                second_rands.to_pylist(),
            ),
            to_arrow_type(_SPLIT_POINTS_SCHEMA),
        )

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call for every use of its result.
    return F.arrow_udf(
        find_split_points_batch, _SPLIT_POINTS_SCHEMA
    ).asNondeterministic()(text, first_rand, second_rand)


def fill_in_middle(
    docs: DataFrame, config: InfillingConfig = DEFAULT_INFILLING
) -> DataFrame:
    """Apply the FIM transformation, adding ``n_units``, ``form``, ``output``, ``prefix_chars`` and ``middle_chars``.

    Split points can fall on any unit boundary, including either end of the text; equal points give an empty middle.
    A text stays ``plain``, with NULL lengths, if it is not sampled, contains a sentinel, or is empty or NULL (which
    gives an empty output). Rows with the same ID get the same random values, as do all rows with a NULL ID. Invalid
    UTF-8 is replaced with U+FFFD. Other columns pass through unless they share a name with an output column.
    Empty input gives empty output.

    Text length is limited only by Spark; regex matching uses about 60 bytes per unit outside the JVM.
    """
    limit_arrow_batch_size(docs.sparkSession)
    text = F.make_valid_utf8(text_or_empty())
    splits_col = unique_column_name(docs, "_cuts")
    first_split_rand, second_split_rand, sample_rand, order_rand = (
        _seeded_random_columns(config.seed)
    )
    is_plain = (text == "") | (sample_rand % 100 >= config.percent)
    for sentinel in config.sentinels:
        is_plain |= text.contains(sentinel)
    form = (
        F.when(is_plain, PLAIN)
        .when(order_rand % 100 < config.suffix_first_percent, SUFFIX_FIRST)
        .otherwise(PREFIX_FIRST)
    )
    with_splits = docs.withColumns(
        {
            splits_col: _cuts(config.unit, text, first_split_rand, second_split_rand),
            "form": form,
        }
    )

    n_units, prefix_end, middle_end = (
        F.col(splits_col)[name] for name in _SPLIT_POINTS_SCHEMA.fieldNames()
    )
    prefix = F.concat(F.lit(config.sentinels.prefix), F.left(text, prefix_end))
    middle = F.concat(
        F.lit(config.sentinels.middle),
        F.substr(text, prefix_end + 1, middle_end - prefix_end),
    )
    suffix = F.concat(F.lit(config.sentinels.suffix), F.substr(text, middle_end + 1))
    context = F.when(F.col("form") == PREFIX_FIRST, F.concat(prefix, suffix)).otherwise(
        F.concat(suffix, prefix)
    )
    is_transformed = F.col("form") != PLAIN
    output_columns = {
        "n_units": n_units.cast("long"),
        "prefix_chars": F.when(is_transformed, prefix_end).cast("long"),
        "middle_chars": F.when(is_transformed, middle_end - prefix_end).cast("long"),
        "output": F.when(is_transformed, F.concat(context, middle)).otherwise(text),
    }
    return with_splits.withColumns(output_columns).drop(splits_col)


def restore_original_text(sentinels: Sentinels = DEFAULT_INFILLING.sentinels) -> Column:
    """Reconstruct the original text from the ``output`` and ``form`` columns of ``fill_in_middle``."""
    context, middle = (
        F.substring_index("output", sentinels.middle, side) for side in (1, -1)
    )
    prefix = F.substring_index(
        F.substring_index(context, sentinels.prefix, -1), sentinels.suffix, 1
    )
    suffix = F.substring_index(
        F.substring_index(context, sentinels.suffix, -1), sentinels.prefix, 1
    )
    return F.when(F.col("form") == PLAIN, F.col("output")).otherwise(
        F.concat(prefix, middle, suffix)
    )
