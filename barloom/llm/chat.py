"""Formatting conversations of typed content parts as training text, with built-in functions only.

A turn becomes ``<turn role="user">...</turn>`` and a line feed. A visitor flattens its parts in order:
text is escaped as in XML, and an image, a sound or a document leaves a placeholder such as ``<image/>``.
The n-th placeholder of a conversation belongs to its n-th attachment, which records the reference and
the number of tokens that the placeholder expands to.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.llm.documents import WORD, text_or_empty, apply_to_utf8_bytes

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}

# Applied in this order to escape, and in the opposite order to restore.
_TEXT_ESCAPES = {"&": "&amp;", "<": "&lt;"}
_ROLE_ESCAPES = {**_TEXT_ESCAPES, '"': "&quot;"}
_TURN_CLOSING_TAG = "</turn>\n"
_TURN_PATTERN = '(?s)^<turn role="([^"]*)">(.*)'


def _escape(text: Column, escapes: dict[str, str]) -> Column:
    for plain, entity in escapes.items():
        text = F.replace(text, F.lit(plain), F.lit(entity))
    return text


def _unescape(text: Column, escapes: dict[str, str]) -> Column:
    for plain, entity in reversed(escapes.items()):
        text = F.replace(text, F.lit(entity), F.lit(plain))
    return text


def _build_part_struct(
    kind: Column, markup: Column, uri: Column, tokens: Column
) -> Column:
    return F.struct(
        kind.alias("type"),
        markup.alias("markup"),
        uri.alias("uri"),
        tokens.cast("long").alias("tokens"),
    )


def _build_placeholder_part(kind: str, part: Column, tokens: Column) -> Column:
    return _build_part_struct(
        F.lower(part["type"]), F.lit(f"<{kind}/>"), part["uri"], tokens
    )


def _ceil_or_one(amount: Column) -> Column:
    """An amount rounded up, and 1 if it is missing or makes no sense."""
    return (
        F.when((amount > 0) & (amount < 2**31), F.ceil(amount))
        .otherwise(1)
        .cast("long")
    )


@dataclass(frozen=True)
class PartVisitor:
    """Says what each type of part becomes. Subclass it for a model that counts tokens differently."""

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """A part's ``type``, ``markup``, ``uri`` and ``tokens``. A part without a type is text."""
        kind = F.lower(part["type"])
        return (
            F.when(kind.isNull() | (kind == "text"), self.visit_text(part))
            .when(kind == "image", self.visit_image(part))
            .when(kind == "audio", self.visit_audio(part))
            .when(kind == "document", self.visit_document(part))
            .otherwise(self.visit_unknown(part))
        )

    def visit_text(self, part: Column) -> Column:
        """Escaped text, counted as one token per word."""
        text = F.coalesce(part["text"], F.lit(""))
        words = F.regexp_count(text, F.lit(WORD))
        return _build_part_struct(
            F.lit("text"),
            _escape(text, _TEXT_ESCAPES),
            F.lit(None).cast("string"),
            words,
        )

    def visit_image(self, part: Column) -> Column:
        """One token per square patch."""
        across, down = (
            _ceil_or_one(part[side] / self.patch_pixels) for side in ("width", "height")
        )
        return _build_placeholder_part("image", part, across * down)

    def visit_audio(self, part: Column) -> Column:
        """Tokens by duration."""
        return _build_placeholder_part(
            "audio", part, _ceil_or_one(part["seconds"] * self.tokens_per_second)
        )

    def visit_document(self, part: Column) -> Column:
        """Tokens by page."""
        return _build_placeholder_part(
            "document", part, _ceil_or_one(part["pages"]) * self.tokens_per_page
        )

    def visit_unknown(self, part: Column) -> Column:
        """One token, so that the reference is not lost."""
        return _build_placeholder_part("attachment", part, F.lit(1))


def with_text_parts(turns: DataFrame) -> DataFrame:
    """Give turns of plain ``text`` the column ``parts``, holding that text as their one part."""
    given = {"type": F.lit("text"), "text": text_or_empty()}
    fields = (
        given.get(name, F.lit(None)).cast(kind).alias(name)
        for name, kind in PART_FIELDS.items()
    )
    return turns.withColumn("parts", F.array(F.struct(*fields)))


def format_turns(turns: DataFrame, visitor: PartVisitor = PartVisitor()) -> DataFrame:
    """Each turn's ``opening`` tag, ``content``, ``attachments`` and ``n_tokens``, without any shuffle.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``parts``, an array of structs of ``PART_FIELDS``.
    """
    flattened = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.transform(
            F.coalesce("parts", F.array()), lambda part: visitor.visit(part)
        ).alias("parts"),
    )
    attached = F.filter("parts", lambda part: part["type"] != "text")
    return flattened.select(
        "conv_id",
        "turn",
        "role",
        F.concat(
            F.lit('<turn role="'), _escape(F.col("role"), _ROLE_ESCAPES), F.lit('">')
        ).alias("opening"),
        F.array_join("parts.markup", "").alias("content"),
        F.transform(attached, lambda part: part.dropFields("markup")).alias(
            "attachments"
        ),
        F.expr("aggregate(parts.tokens, 0L, (total, tokens) -> total + tokens)").alias(
            "n_tokens"
        ),
    )


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``loss_spans``, ``attachments``, ``n_tokens``.

    ``loss_spans`` holds the ``start`` and ``length``, in UTF-8 bytes from 0, of the content of each
    turn of ``trained_role``. A conversation is one value and must fit in a row; ``format_turns`` has
    no such limit.

    Turns go by ``turn`` with NULL last, and ties by role and content; repeated rows all stay. A NULL
    role, text or list of parts is empty, and the rows without a ``conv_id`` form one conversation.
    Other columns are ignored, and no turns give no rows.
    """
    order = [F.asc_nulls_last("turn"), "role", "content", "attachments"]
    so_far = (
        Window.partitionBy("conv_id")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    length = F.octet_length("content").cast("long")
    end = F.sum(F.octet_length("opening") + length + len(_TURN_CLOSING_TAG)).over(
        so_far
    ) - len(_TURN_CLOSING_TAG)
    span = F.struct((end - length).alias("start"), length.alias("length"))
    placed = format_turns(turns, visitor).withColumn("span", span)
    markup = F.concat("opening", "content", F.lit(_TURN_CLOSING_TAG)).alias("markup")
    gathered = placed.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("span", markup, "attachments"))).alias(
            "turns"
        ),
        F.sort_array(
            F.collect_list(F.when(F.col("role") == trained_role, F.col("span")))
        ).alias("loss_spans"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    return gathered.select(
        "conv_id",
        F.array_join("turns.markup", "").alias("formatted"),
        "loss_spans",
        F.flatten("turns.attachments").alias("attachments"),
        "n_tokens",
    )


def parse_conversations(conversations: DataFrame) -> DataFrame:
    """Add ``turns`` (``role`` and ``text``) and ``loss_text``, restored from the formatted text and its mask."""

    def parse(turn: Column) -> Column:
        role = _unescape(F.regexp_extract(turn, _TURN_PATTERN, 1), _ROLE_ESCAPES)
        return F.struct(
            role.alias("role"),
            _unescape(F.regexp_extract(turn, _TURN_PATTERN, 2), _TEXT_ESCAPES).alias(
                "text"
            ),
        )

    def masked(data: Column) -> Column:
        return F.transform(
            "loss_spans",
            lambda span: data.substr(span["start"] + 1, span["length"]).cast("string"),
        )

    return conversations.withColumns(
        {
            "turns": F.transform(
                F.array_remove(F.split("formatted", _TURN_CLOSING_TAG), ""), parse
            ),
            "loss_text": _unescape(
                F.array_join(apply_to_utf8_bytes(F.col("formatted"), masked), ""),
                _TEXT_ESCAPES,
            ),
        }
    )
