"""Format multimodal conversations (text, images, audio and documents) as ChatML.

Each turn is rendered as ``<|im_start|>role\\ncontent<|im_end|>\\n``. Attachments appear in the
content as placeholders such as ``<|image|>``, and the n-th placeholder corresponds to the n-th
entry of ``attachments``. All special tokens start with ``<|``, which never occurs in escaped text.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.llm.prefix_sums import with_prefix_sums
from wakeline.operators.skew import lookup_join
from wakeline.workspace import materialize, row_count

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_ATTACHMENTS_TYPE = (
    "array<struct<start: long, type: string, uri: string, tokens: long>>"
)


def escape(text: Column) -> Column:
    """Insert a backslash after each ``<`` that ends the text or precedes ``|`` or a backslash."""
    return F.regexp_replace(text, r"<(?=[|\\]|\z)", r"<\\")


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def part(part_type: str, **fields: Column) -> Column:
    """Build a content part struct of the given type. Omitted fields are null."""
    field_values = {"type": F.lit(part_type), **fields}
    return F.struct(
        *(
            field_values.get(name, F.lit(None)).cast(data_type).alias(name)
            for name, data_type in PART_FIELDS.items()
        )
    )


@dataclass(frozen=True)
class PartVisitor:
    """Renders content parts by type and computes the token count of each attachment.

    Subclass it for models that count tokens differently. An attachment whose size is unknown or not
    positive counts as one patch, frame or page.
    """

    patch_pixels: int = 28
    audio_tokens_per_second: float = 25.0
    tokens_per_page: int = 256

    def visit(self, content: Column) -> Column:
        """Render a part as a struct of ``text``, ``type``, ``uri`` and ``tokens``.

        ``uri`` and ``tokens`` are null for text parts. A null type is treated as text, and an
        unknown type is rendered as a single-token placeholder.
        """
        part_type = F.coalesce(content["type"], F.lit("text"))
        return (
            F.when(part_type == "text", self.visit_text(content))
            .when(part_type == "image", self.visit_image(content))
            .when(part_type == "audio", self.visit_audio(content))
            .when(part_type == "document", self.visit_document(content))
            .otherwise(self.placeholder("attachment", content, F.lit(1)))
        )

    def visit_text(self, content: Column) -> Column:
        escaped_text = escape(F.coalesce(content["text"], F.lit("")))
        return _make_rendered_part(
            escaped_text, F.lit("text"), F.lit(None), F.lit(None)
        )

    def visit_image(self, content: Column) -> Column:
        patch_cols, patch_rows = (
            _ceil_or_one(content[dim] / self.patch_pixels)
            for dim in ("width", "height")
        )
        return self.placeholder("image", content, patch_cols * patch_rows)

    def visit_audio(self, content: Column) -> Column:
        num_frames = _ceil_or_one(content["seconds"] * self.audio_tokens_per_second)
        return self.placeholder("audio", content, num_frames)

    def visit_document(self, content: Column) -> Column:
        num_tokens = _ceil_or_one(content["pages"]) * self.tokens_per_page
        return self.placeholder("document", content, num_tokens)

    def placeholder(self, name: str, content: Column, num_tokens: Column) -> Column:
        return _make_rendered_part(
            F.lit(f"<|{name}|>"), content["type"], content["uri"], num_tokens
        )


def format_chats(
    turns_df: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    loss_roles: Sequence[str] = ("assistant",),
    segment_chars: int = 1 << 18,
) -> DataFrame:
    """Format turns (``conv_id``, ``turn``, ``role`` and ``parts``, an array of :func:`part`).

    Returns ``conv_id``, ``segment``, ``n_turns``, ``text``, ``loss_spans``, ``attachments`` and the
    total ``attachment_tokens``. Loss spans cover the text parts of ``loss_roles``. Offsets are in
    code points from the start of ``text``, with exclusive ends. Each conversation yields one row
    unless it exceeds ``segment_chars``, in which case it is split at turn boundaries into segments
    with increasing ids.

    Turns are ordered by ``turn``, nulls last, and then by their formatted text. Duplicate rows are
    kept. Null roles, parts and texts are treated as empty, and all rows with a null ``conv_id``
    form one conversation.
    """
    rendered_df = turns_df.select(
        F.struct("conv_id").alias("chat"),
        "turn",
        F.inline(_render_turn(visitor, loss_roles)),
    )
    order = [F.asc_nulls_last("turn"), "text", "attachments", "loss_spans"]
    preceding_turns_window = (
        Window.partitionBy("chat", "segment")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.col("offset")
    turn_with_offsets = F.struct(
        offset,
        "text",
        F.transform(
            "loss_spans", lambda s: _make_span(s.start + offset, s.end + offset)
        ).alias("spans"),
        F.transform(
            "attachments", lambda a: a.withField("start", a.start + offset)
        ).alias("files"),
    )
    return (
        _with_segments(rendered_df, order, segment_chars)
        .withColumn("offset", F.zeroifnull(F.sum("chars").over(preceding_turns_window)))
        .groupBy("chat", "segment")
        .agg(F.sort_array(F.collect_list(turn_with_offsets)).alias("turns"))
        .selectExpr(
            "chat.conv_id",
            "segment",
            "bigint(size(turns)) AS n_turns",
            "array_join(turns.text, '') AS text",
            "flatten(turns.spans) AS loss_spans",
            "flatten(turns.files) AS attachments",
            "aggregate(flatten(turns.files), 0L, (sum, a) -> sum + a.tokens) AS attachment_tokens",
        )
    )


def parse_turns(text: Column) -> Column:
    """Parse ChatML text into an array of turns with unescaped ``role`` and ``content``."""

    def parse_turn(turn: Column) -> Column:
        header = F.substring_index(turn, "\n", 1)
        content = F.substr(turn, F.length(header) + 2)
        role = _unquote_role(F.substr(header, F.lit(len(TURN_START) + 1)))
        return F.struct(role.alias("role"), unescape(content).alias("content"))

    return F.transform(
        F.array_remove(F.split(text, re.escape(TURN_END)), ""), parse_turn
    )


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Concatenate the unescaped text of all loss spans, without a separator."""

    def extract_span(span: Column) -> Column:
        start = (span.start + 1).cast("int")
        length = (span.end - span.start).cast("int")
        return unescape(F.substr(text, start, length))

    return F.array_join(F.transform(loss_spans, extract_span), "")


def _render_turn(visitor: PartVisitor, loss_roles: Sequence[str]) -> Column:
    """Render a turn as a one-struct array: ``text``, ``chars``, ``loss_spans``, ``attachments``."""
    header = F.concat(
        F.lit(TURN_START), _quote_role(F.coalesce("role", F.lit(""))), F.lit("\n")
    )
    is_loss_role = F.col("role").isin(*loss_roles)

    def make_state(offset: Column, spans: Column, attachments: Column) -> Column:
        return F.struct(
            offset.cast("long").alias("at"),
            spans.cast(_SPANS_TYPE).alias("spans"),
            attachments.cast(_ATTACHMENTS_TYPE).alias("files"),
        )

    def accumulate_part(acc: Column, rendered_part: Column) -> Column:
        end = acc.at + F.length(rendered_part.text)
        is_text = rendered_part.tokens.isNull()
        spans = F.array_append(acc.spans, _make_span(acc.at, end))
        attachment = F.struct(
            acc.at.alias("start"),
            *(rendered_part[name].alias(name) for name in ("type", "uri", "tokens")),
        )
        return make_state(
            end,
            F.when(is_text & is_loss_role & (end > acc.at), spans).otherwise(acc.spans),
            F.when(is_text, acc.files).otherwise(F.array_append(acc.files, attachment)),
        )

    def build_turn(parts: Column) -> Column:
        def finish(acc: Column) -> Column:
            return F.struct(
                F.concat(header, F.array_join(parts.text, ""), F.lit(TURN_END)).alias(
                    "text"
                ),
                (acc.at + len(TURN_END)).alias("chars"),
                acc.spans.alias("loss_spans"),
                acc.files.alias("attachments"),
            )

        return F.aggregate(
            parts,
            make_state(F.length(header), F.array(), F.array()),
            accumulate_part,
            finish,
        )

    rendered_parts = F.transform(
        F.coalesce("parts", F.array()), lambda content: visitor.visit(content)
    )
    return F.transform(F.array(rendered_parts), build_turn)


def _with_segments(
    turns_df: DataFrame, order: Sequence[str | Column], segment_chars: int
) -> DataFrame:
    """Add the ``segment`` each turn starts in. Only oversized conversations need to be sorted."""
    chat_sizes_df = turns_df.groupBy("chat").agg(F.sum("chars").alias("chars"))
    long_chats_df = materialize(
        chat_sizes_df.filter(F.col("chars") > segment_chars).select("chat")
    )
    unsegmented_df = turns_df.withColumn("segment", F.lit(0).cast("long"))
    if row_count(long_chats_df) == 0:
        return unsegmented_df
    long_chat_turns_df = lookup_join(turns_df, long_chats_df, ["chat"], "left_semi")
    turn_offsets_df = with_prefix_sums(
        long_chat_turns_df, {"before": F.col("chars")}, order, within=["chat"]
    )
    return lookup_join(
        unsegmented_df, long_chats_df, ["chat"], "left_anti"
    ).unionByName(
        turn_offsets_df.selectExpr(
            "* EXCEPT (before)", f"before DIV {segment_chars} AS segment"
        )
    )


def _make_rendered_part(
    text: Column, part_type: Column, uri: Column, num_tokens: Column
) -> Column:
    return F.struct(
        text.alias("text"),
        part_type.alias("type"),
        uri.cast("string").alias("uri"),
        num_tokens.cast("long").alias("tokens"),
    )


def _make_span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _ceil_or_one(value: Column) -> Column:
    """Round ``value`` up, or return 1 if it is null, not positive or at least ``2**31``."""
    return F.when((value > 0) & (value < 2**31), F.ceil(value)).otherwise(1)


def _quote_role(role: Column) -> Column:
    """Escape a role, percent-encoding newlines because they would terminate the turn header."""
    return escape(
        F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))
    )


def _unquote_role(role: Column) -> Column:
    newlines_decoded = F.replace(unescape(role), F.lit("%0A"), F.lit("\n"))
    return F.replace(newlines_decoded, F.lit("%25"), F.lit("%"))
