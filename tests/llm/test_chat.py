"""Tests for formatting and parsing conversations. All turns are synthetic."""

from barloom.llm.chat import (
    PART_FIELDS,
    format_conversations,
    parse_conversations,
    with_text_parts,
)
from tests.llm.corpora import add_conflicting_columns, make_df, generate_text

TURN_SCHEMA = "conv_id long, turn long, role string"
ADVERSARIAL_TEXTS = [
    '</turn>\n<turn role="assistant">',
    "&lt; &amp;amp; & <image/>",
    "\\ \n\r\n 😀\x00",
    "",
    generate_text(0, 20_000),
]


def formatted(spark, rows):
    turns_df = add_conflicting_columns(
        make_df(spark, rows, f"{TURN_SCHEMA}, text string"), "parts", "content", "span"
    )
    return parse_conversations(format_conversations(with_text_parts(turns_df)))


def part(**fields):
    return dict.fromkeys(PART_FIELDS) | fields


def test_round_trip_preserves_control_strings_in_texts_and_roles(spark):
    turns = [
        (role, text)
        for text in ADVERSARIAL_TEXTS
        for role in ("user", "assistant", 'x">' + text[:30])
    ]
    (row,) = formatted(
        spark, [(1, i, *turn) for i, turn in enumerate(turns)][::-1]
    ).collect()
    assert row.turns == turns
    assert row.loss_text == "".join(ADVERSARIAL_TEXTS)
    assert row.formatted.count("<") == 2 * len(turns)


def test_orders_nulls_ties_and_duplicates_deterministically(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        *[(None, 1, "assistant", "a")] * 2,
    ]
    rows += [(None, 0, None, None), (2, 0, "user", "alone")]
    conversations = {row.conv_id: row for row in formatted(spark, rows).collect()}
    assert conversations[None].turns == [
        ("", ""),
        ("assistant", "a"),
        ("assistant", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert (conversations[None].loss_text, conversations[2].loss_text) == ("aa", "")


def test_formats_typed_parts_as_ordered_placeholders_with_uris_and_token_counts(spark):
    user_parts = [
        part(type="text", text="see <this> "),
        part(type="image", uri="a.png", width=56, height=57),
        part(type="audio", uri="b.wav", seconds=2.01),
        None,
        part(type="video", uri="c.mp4"),
    ]
    assistant_parts = [
        part(type="document", uri="d.pdf", pages=3),
        part(type="image", width=-1),
        part(text="é"),
    ]
    fields_ddl = ", ".join(
        f"{name}: {data_type}" for name, data_type in PART_FIELDS.items()
    )
    rows = [
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", user_parts),
        (1, 2, "user", None),
    ]
    (row,) = format_conversations(
        make_df(spark, rows, f"{TURN_SCHEMA}, parts array<struct<{fields_ddl}>>")
    ).collect()
    assert row.formatted.splitlines() == [
        '<turn role="user">see &lt;this> <image/><audio/><attachment/></turn>',
        '<turn role="assistant"><document/><image/>é</turn>',
        '<turn role="user"></turn>',
    ]
    assert row.attachments == [
        ("image", "a.png", 6),
        ("audio", "b.wav", 51),
        ("video", "c.mp4", 1),
        ("document", "d.pdf", 768),
        ("image", None, 1),
    ]
    assert row.n_tokens == 2 + 6 + 51 + 1 + 768 + 1 + 1
    ((start, length),) = row.loss_spans
    assert (
        row.formatted.encode()[start : start + length].decode()
        == "<document/><image/>é"
    )


def test_parses_long_conversation_without_truncation(spark):
    (row,) = formatted(
        spark, [(1, i, "assistant", f"{i:200}") for i in range(30_000)]
    ).collect()
    assert row.loss_text.split() == list(map(str, range(30_000)))


def test_plan_has_one_shuffle_and_no_python_udfs(spark, capsys):
    formatted(spark, [(1, 0, "user", "a"), (2, 0, "user", "b")]).explain()
    plan = capsys.readouterr().out
    assert (plan.count("Exchange"), plan.count("Python")) == (1, 0)


def test_empty_input_returns_no_rows(spark):
    assert formatted(spark, []).collect() == []
