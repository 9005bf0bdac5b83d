"""Chat formatting: typed content parts flattened into a marked-up text, in SQL functions only.

A turn is a role and a list of text, image, audio and document parts. It is written as::

    <|im_start|>role<|im_sep|>text<|image|>more text<|im_end|>

followed by a line feed. A visitor turns each part into a *fragment*: escaped text, or a placeholder with the
attachment's reference and the number of tokens that the model's encoder will put in its place.

A conversation is formatted in *segments* of consecutive turn numbers, so a very long one is spread over rows
and tasks. Its text is that of its segments in order.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    greatest,
    length,
    lit,
    nvl,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

TURN_START = "<|im_start|>"
ROLE_END = "<|im_sep|>"
TURN_END = "<|im_end|>\n"
TURNS_PER_SEGMENT = 128

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
_LAST_SEGMENT = 2**63 - 1


def escape(text: Column) -> Column:
    """Break every control string by a backslash after its ``<``.

    A ``<`` before a backslash gets one too, which keeps the change reversible; and so does one at the very
    end, so that no control string forms where two parts meet.
    """
    return regexp_replace(nvl(text, lit("")), r"<(?=[|\\]|\z)", r"<\\")


def unescape(text: Column) -> Column:
    """The reverse of :func:`escape`."""
    return replace(text, lit("<\\"), lit("<"))


def text_parts(text: Column) -> Column:
    """A plain message as a list of one text part."""
    given = {"type": lit("text"), "text": text}
    fields = (
        given.get(name, lit(None)).cast(kind).alias(name)
        for name, kind in PART_FIELDS.items()
    )
    return array(struct(*fields))


def _make_fragment(
    kind: str, text: Column, uri: Column | None = None, tokens: Column | int = 0
) -> Column:
    return struct(
        lit(kind).alias("kind"),
        text.alias("text"),
        lit(uri).cast("string").alias("uri"),
        lit(tokens).cast("bigint").alias("tokens"),
    )


@dataclass(frozen=True)
class PartVisitor:
    """Makes a fragment of each type of part. An attachment of unknown size counts as one tile, second or page."""

    tile_pixels: int = 512
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 512

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's type. A part without one is text."""
        kind = nvl(part["type"], lit("text"))
        return (
            when(kind == "text", self.visit_text(part))
            .when(kind == "image", self.visit_image(part))
            .when(kind == "audio", self.visit_audio(part))
            .when(kind == "document", self.visit_document(part))
            .otherwise(self.visit_unknown(part))
        )

    def visit_text(self, part: Column) -> Column:
        """The escaped text."""
        return _make_fragment("text", escape(part["text"]))

    def visit_image(self, part: Column) -> Column:
        """A placeholder for the tiles that cover the image."""
        tiles = self._units(part["width"] / self.tile_pixels) * self._units(
            part["height"] / self.tile_pixels
        )
        return self._placeholder("image", part, tiles * self.tokens_per_tile)

    def visit_audio(self, part: Column) -> Column:
        """A placeholder for the started seconds of sound."""
        return self._placeholder(
            "audio", part, self._units(part["seconds"]) * self.tokens_per_second
        )

    def visit_document(self, part: Column) -> Column:
        """A placeholder for the pages."""
        return self._placeholder(
            "document", part, self._units(part["pages"]) * self.tokens_per_page
        )

    def visit_unknown(self, part: Column) -> Column:
        """A placeholder of one token, so that the reference is not lost."""
        return self._placeholder("attachment", part, lit(1))

    @staticmethod
    def _units(amount: Column) -> Column:
        return greatest(ceil(amount).try_cast("int"), lit(1)).cast("bigint")

    @staticmethod
    def _placeholder(kind: str, part: Column, tokens: Column) -> Column:
        return _make_fragment(kind, lit(f"<|{kind}|>"), part["uri"], tokens)


def _collect_sorted(key: str, value: Column, where: Column | bool = True) -> Column:
    """An aggregate: the values of the chosen rows, sorted by ``key``."""
    return sort_array(
        collect_list(when(lit(where), struct(key, value.alias("value"))))
    )["value"]


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Format ``turns`` (``conv_id``, ``turn``, ``role``, ``parts`` with the fields ``PART_FIELDS``) in one shuffle.

    Per segment: ``conv_id``, ``segment``, ``text``, ``loss_spans`` over the text parts of ``trained_role``,
    ``attachments`` (``kind``, ``uri``, ``start``, ``tokens``) and their total ``attachment_tokens``. Offsets
    count code points of the segment's text from 0.

    Null roles, texts and part lists are empty. Rows with the same turn number are all kept, ordered by role and
    content; rows without one come last. Rows without a ``conv_id`` form one conversation.
    """
    header = _make_fragment(
        "marker", concat(lit(TURN_START), escape(col("role")), lit(ROLE_END))
    )
    content = nvl(transform("parts", visitor.visit), array())
    fragments = concat(
        array(header), content, array(_make_fragment("marker", lit(TURN_END)))
    )
    turn = struct(
        "turn", nvl("role", lit("")).alias("role"), fragments.alias("fragments")
    )
    segment = expr(
        f"nvl(turn div {int(turns_per_segment)}, {_LAST_SEGMENT}) AS segment"
    )
    segments = turns.select("conv_id", segment, turn.alias("turn")).groupBy(
        "conv_id", "segment"
    )
    flat = (
        segments.agg(sort_array(collect_list("turn")).alias("turns"))
        .selectExpr("conv_id", "segment", "posexplode(turns) AS (turn_no, turn)")
        .selectExpr(
            "conv_id",
            "segment",
            "turn_no",
            "turn.role",
            "posexplode(turn.fragments) AS (part_no, fragment)",
        )
        .selectExpr(
            "conv_id",
            "segment",
            "role",
            "struct(turn_no, part_no) AS place",
            "fragment.*",
        )
    )
    so_far = (
        Window.partitionBy("conv_id", "segment")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    placed = flat.withColumn("end", F.sum(length("text")).over(so_far)).selectExpr(
        "*", "end - length(text) AS start"
    )

    trained = (col("kind") == "text") & (col("role") == trained_role)
    attached = ~col("kind").isin("text", "marker")
    return placed.groupBy("conv_id", "segment").agg(
        array_join(_collect_sorted("place", col("text")), "").alias("text"),
        _collect_sorted("place", struct("start", "end"), trained).alias("loss_spans"),
        _collect_sorted(
            "place", struct("kind", "uri", "start", "tokens"), attached
        ).alias("attachments"),
        F.sum("tokens").alias("attachment_tokens"),
    )


def parse_turns(text: Column) -> Column:
    """The ``role`` and unescaped ``text`` of each turn of a formatted text; attachments stay placeholders."""

    def parse(turn: Column) -> Column:
        role, content = (
            substring_index(substring_index(turn, TURN_START, -1), ROLE_END, side)
            for side in (1, -1)
        )
        return struct(unescape(role).alias("role"), unescape(content).alias("text"))

    return transform(
        F.filter(split(text, rf"\Q{TURN_END}\E"), lambda turn: turn != ""), parse
    )


def extract_masked_text(text: Column, spans: Column) -> Column:
    """All that ``spans`` cover of a formatted text, unescaped."""
    covered = transform(
        spans, lambda span: substr(text, span["start"] + 1, span["end"] - span["start"])
    )
    return unescape(array_join(covered, ""))


def audit_conversations(formatted: DataFrame) -> DataFrame:
    """Audit formatted segments from their text and mask alone.

    Per conversation: ``n_turns``; ``turns_sha256`` of each role and text, a line feed after both; ``loss_chars``
    and ``loss_sha256`` of the masked text; ``formatted_chars``. A digest cannot be built from those of its parts,
    so this step, unlike the formatting, holds a whole conversation in one row.
    """
    turns = parse_turns(col("text"))
    lines = transform(
        turns, lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    parsed = formatted.select(
        "conv_id",
        "segment",
        lines.alias("lines"),
        extract_masked_text(col("text"), col("loss_spans")).alias("masked"),
        length("text").alias("chars"),
    )
    return parsed.groupBy("conv_id").agg(
        F.sum(size("lines")).alias("n_turns"),
        sha2(
            array_join(flatten(_collect_sorted("segment", col("lines"))), ""), 256
        ).alias("turns_sha256"),
        F.sum(length("masked")).alias("loss_chars"),
        sha2(array_join(_collect_sorted("segment", col("masked")), ""), 256).alias(
            "loss_sha256"
        ),
        F.sum("chars").alias("formatted_chars"),
    )
