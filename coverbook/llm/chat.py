"""Format conversations whose turns are lists of typed content parts.

A visitor renders each text, image, audio or document part as escaped text or a placeholder and computes its token
count. A turn is formatted as `<s>role<|content|>parts</s>`, with parts separated by newlines. Offsets are zero-based
and measured in UTF-8 bytes.

A null role, text or parts list is treated as empty. A part with an unknown or null type is treated as a document if it
has a `uri`, and as text otherwise. Turns are ordered by number (nulls last), then by role and content; duplicates are
kept. Rows with a null `conv_id` form one conversation. Other input columns are ignored, and empty input produces empty
output.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from coverbook.functions.columns import named_struct
from coverbook.llm.expressions import null_to_empty
from coverbook.operators.running import rows_before_current

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}

TURN_START = "<s>"
CONTENT_START = "<|content|>"
TURN_END = "</s>"
PART_SEPARATOR = "\n"

# Strings that a tokenizer may read as special tokens. `<|` opens the content marker and every placeholder.
CONTROL_STRINGS = (TURN_START, TURN_END, "<|", "<unk>", "[INST]", "[/INST]")

_CONTROL_PREFIX_PATTERN = "|".join(
    rf"{re.escape(control[0])}(?=\\*{re.escape(control[1:])})"
    for control in CONTROL_STRINGS
)


def escape(text: Column) -> Column:
    r"""Escape each control string with a backslash: `</s>` becomes `<\/s>`, and `<\/s>` becomes `<\\/s>`.

    All other text, including backslashes, is unchanged.
    """
    return regexp_replace(null_to_empty(text), _CONTROL_PREFIX_PATTERN, r"$0\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, rf"({_CONTROL_PREFIX_PATTERN})\\", "$1")


@dataclass(frozen=True)
class PartVisitor:
    """Renders parts by type. The fields describe the model's encoders; missing or invalid sizes use defaults."""

    bytes_per_token: float = 4.0
    patch_pixels: int = 28
    default_pixels: int = 448
    tokens_per_second: float = 25.0
    default_seconds: float = 30.0
    tokens_per_page: int = 1024

    def visit(self, part: Column) -> Column:
        """Return a struct with the part's `type`, `uri`, rendered `text` and `n_tokens`."""
        part_type = lower(part["type"])
        return (
            when(part_type == "text", self.text(part))
            .when(part_type == "image", self.image(part))
            .when(part_type == "audio", self.audio(part))
            .when(
                (part_type == "document") | part["uri"].isNotNull(), self.document(part)
            )
            .otherwise(self.text(part))
        )

    def text(self, part: Column) -> Column:
        estimated_tokens = ceil(
            octet_length(null_to_empty(part["text"])) / self.bytes_per_token
        )
        return named_struct(
            type=lit("text"),
            uri=lit(None).cast("string"),
            text=escape(part["text"]),
            n_tokens=estimated_tokens,
        )

    def image(self, part: Column) -> Column:
        patches_x, patches_y = (
            _positive_or_default(part[dim], self.default_pixels) / self.patch_pixels
            for dim in ("width", "height")
        )
        return _placeholder("image", part, ceil(patches_x) * ceil(patches_y))

    def audio(self, part: Column) -> Column:
        seconds = _positive_or_default(part["seconds"], self.default_seconds)
        return _placeholder("audio", part, ceil(seconds * self.tokens_per_second))

    def document(self, part: Column) -> Column:
        return _placeholder(
            "document",
            part,
            _positive_or_default(part["pages"], 1).cast("bigint")
            * self.tokens_per_page,
        )


def content_part(part_type: str, **fields: Column) -> Column:
    """Build a content part of the given type, with unspecified fields set to null."""
    values = {"type": lit(part_type), **fields}
    return named_struct(
        **{
            name: values.get(name, lit(None)).cast(dtype)
            for name, dtype in PART_FIELDS.items()
        }
    )


def with_text_parts(turns: DataFrame) -> DataFrame:
    """Convert each turn's plain `text` to a `parts` array containing a single text part."""
    return turns.select(
        "conv_id",
        "turn",
        "role",
        array(content_part("text", text=col("text"))).alias("parts"),
    )


def format_turns(turns: DataFrame, visitor: PartVisitor = PartVisitor()) -> DataFrame:
    """Return each turn's `formatted` text and `pieces`: the type, uri, token count, start and length of each part.

    Turns are not grouped, so this scales to conversations of any length.
    """
    rendered_parts = coalesce(
        transform("parts", lambda part: visitor.visit(part)), array()
    )
    rendered_turns = turns.select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        rendered_parts.alias("parts"),
    )
    header = concat(lit(TURN_START), escape(col("role")), lit(CONTENT_START))
    lengths = transform("parts", lambda part: octet_length(part["text"]).cast("bigint"))
    rendered_turns = rendered_turns.withColumns({"head": header, "lengths": lengths})

    def build_part_span(part: Column, index: Column) -> Column:
        start = (
            octet_length("head")
            + _array_sum(F.slice("lengths", 1, index))
            + index * len(PART_SEPARATOR)
        )
        metadata = {name: part[name] for name in ("type", "uri", "n_tokens")}
        return named_struct(start=start, length=col("lengths")[index], **metadata)

    formatted = concat("head", array_join("parts.text", PART_SEPARATOR), lit(TURN_END))
    part_spans = transform("parts", build_part_span)
    return rendered_turns.select(
        "conv_id",
        "turn",
        "role",
        formatted.alias("formatted"),
        part_spans.alias("pieces"),
    )


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_example: int | None = None,
) -> DataFrame:
    """Build one training example per `conv_id` from rows of `conv_id`, `turn`, `role` and `parts`.

    Each example contains the `formatted` text, the `loss_spans` covering text parts from `loss_roles`, the
    `attachments` in placeholder order, and the totals `text_tokens` (an estimate) and `attachment_tokens`.

    An example is a single value, so it must fit in task memory. Setting `turns_per_example` buckets turn numbers into
    ranges of that size, with one example per `segment`, so long conversations are distributed across the cluster.
    """
    segment = (
        floor(col("turn") / turns_per_example)
        if turns_per_example
        else lit(0).cast("bigint")
    )
    turn_window = Window.partitionBy("conv_id", "segment").orderBy(
        asc_nulls_last("turn"), "role", "formatted", "pieces"
    )
    start = coalesce(
        F.sum(octet_length("formatted")).over(rows_before_current(turn_window)), lit(0)
    )
    with_offsets = (
        format_turns(turns, visitor)
        .withColumn("segment", segment)
        .withColumn("start", start)
    )
    part_spans = transform(
        "pieces", lambda span: span.withField("start", span["start"] + col("start"))
    )
    turn = struct("start", "role", "formatted", part_spans.alias("pieces"))
    grouped = with_offsets.groupBy("conv_id", "segment").agg(
        sort_array(collect_list(turn)).alias("turns")
    )

    def filter_spans_by_type(
        turn_array: Column, predicate: Callable[[Column], Column]
    ) -> Column:
        return F.filter(
            flatten(turn_array["pieces"]), lambda span: predicate(span["type"])
        )

    loss_turns = F.filter("turns", lambda turn: turn["role"].isin(*loss_roles))
    loss_spans = transform(
        filter_spans_by_type(loss_turns, lambda part_type: part_type == "text"),
        lambda span: named_struct(start=span["start"], length=span["length"]),
    )
    attachments = filter_spans_by_type(
        col("turns"), lambda part_type: part_type != "text"
    )
    return grouped.select(
        "conv_id",
        "segment",
        array_join("turns.formatted", "").alias("formatted"),
        loss_spans.alias("loss_spans"),
        attachments.alias("attachments"),
        _array_sum(
            filter_spans_by_type(col("turns"), lambda part_type: part_type == "text")[
                "n_tokens"
            ]
        ).alias("text_tokens"),
        _array_sum(attachments["n_tokens"]).alias("attachment_tokens"),
    )


def parse_formatted_examples(examples: DataFrame) -> DataFrame:
    """Parse the formatted text, adding `turns` (role and text) and `learnt` (the text of each loss span)."""

    def parse_turn(raw_turn: Column) -> Column:
        role, text = (
            substring_index(raw_turn, CONTENT_START, side) for side in (1, -1)
        )
        return named_struct(role=unescape(role), text=unescape(text))

    def extract_loss_texts(encoded: Column) -> Column:
        return transform(
            "loss_spans",
            lambda span: unescape(
                substring(encoded, span["start"] + 1, span["length"]).cast("string")
            ),
        )

    raw_turns = regexp_extract_all("formatted", lit(f"(?s){TURN_START}(.*?){TURN_END}"))
    # Passing the bytes through a one-element array encodes the example once, not once per span.
    loss_texts = transform(array(col("formatted").cast("binary")), extract_loss_texts)[
        0
    ]
    return examples.withColumns(
        {"turns": transform(raw_turns, parse_turn), "learnt": loss_texts}
    )


def compute_audit_digests(examples: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests of the parsed examples, for auditing them against their source."""
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    loss_text = array_join("learnt", "")
    return parse_formatted_examples(examples).select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length(loss_text).cast("bigint").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        length("formatted").cast("bigint").alias("formatted_chars"),
    )


def _placeholder(part_type: str, part: Column, n_tokens: Column) -> Column:
    return named_struct(
        type=lit(part_type),
        uri=part["uri"],
        text=lit(f"<|{part_type}|>"),
        n_tokens=n_tokens,
    )


def _positive_or_default(value: Column, default: float) -> Column:
    return when((value > 0) & (value < float("inf")), value).otherwise(default)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + x)
