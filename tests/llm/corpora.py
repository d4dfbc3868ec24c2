"""Small test corpora and helpers. All words, toxic terms and conversations are synthetic."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barloom.session import create_local_df

SYLLABLES = ["ka", "lo", "mi", "nu", "pé", "ra", "si", "to", "vü", "ze"]
TOXIC_WORDS = ["grobnak", "snarfle", "dungwit"]

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "doc_order",
    "text_hash",
    "_found",
    "_measured",
    "_spans",
    "_plan",
    "words",
    "size",
    "label",
    "row",
    "a.b",
]


def generate_text(seed, n_words=60, syllables=SYLLABLES) -> str:
    """Generate seeded random text in sentences of ten words."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(word + "." * (i % 10 == 9) for i, word in enumerate(words))


def edited(text: str, *positions: int, word: str = "edit") -> str:
    """Return ``text`` with the words at the given positions replaced."""
    return " ".join(
        f"{word}{i}" if i in positions else original
        for i, original in enumerate(text.split(" "))
    )


def split_words(
    text: str | None, pattern: str = r"[^\x20\x09-\x0D]+", lower: bool = False
) -> list[str]:
    return re.findall(
        pattern, (text or "").encode().lower().decode() if lower else text or ""
    )


EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\n\x0b\x0c\r"),
    (904, "Word"),
    (905, "É\N{NO-BREAK SPACE}é \x00 \x1f\x85 😀 İ"),
    (906, generate_text("long", 20_000)),
    *[(907, generate_text("twice"))] * 2,
    (None, generate_text("nameless")),
    (-908, "x" * 3000),
]


def make_df(spark, rows, schema="doc_id long, text string") -> DataFrame:
    return create_local_df(spark, rows, StructType.fromDDL(schema))


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def add_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add constant columns whose names collide with internal columns or need quoting."""
    return df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, *extra_names], F.lit("clutter"))
    )


def preserves_conflicting_columns(rows) -> bool:
    return all(row[name] == "clutter" for row in rows for name in CONFLICTING_COLUMNS)
