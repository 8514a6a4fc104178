"""Render conversations as training text with a loss mask, and parse that text back into turns."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    col,
    collect_list,
    concat,
    flatten,
    inline,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
    zip_with,
)

from fraudmart.llm.expressions import bind_once, null_to_empty, record, prefix_scan
from fraudmart.operators.joins import skew_join
from fraudmart.operators.ordered import RunningAggregate, with_running
from fraudmart.scratch import materialize

_TURN_ORDER = ["is_unnumbered", "turn", "role", "text"]


@dataclass(frozen=True)
class ChatTemplate:
    """The control tokens of a chat format.

    A conversation is rendered as ``begin`` followed, for each message, by ``role_start``, the role,
    ``text_start``, its turns separated by ``turn_break``, and ``end``. ``reserved`` lists other
    strings that a tokenizer would interpret as control tokens.

    A control token inside a role or text is escaped with a backslash after its first character. If
    it already has backslashes there, one more is added. All other text is unchanged.
    """

    begin: str = "<s>"
    role_start: str = "<|role|>"
    text_start: str = "<|text|>"
    turn_break: str = "<|more|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<|endoftext|>",
        "<|im_start|>",
        "<|im_end|>",
    )

    def __post_init__(self):
        if any(len(token) < 2 or "\\" in token for token in self.controls):
            raise ValueError(
                "A control string needs two characters and must have no backslash"
            )
        if {c[0] for c in self.controls} & set("".join(c[1:] for c in self.controls)):
            raise ValueError(
                "Control strings could overlap: a first character recurs in one"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        delimiters = (
            self.begin,
            self.role_start,
            self.text_start,
            self.turn_break,
            self.end,
        )
        return delimiters + self.reserved

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, self._control_starts(), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, self._control_starts() + r"\\", "$1")

    def _control_starts(self) -> str:
        patterns = (
            rf"{re.escape(c[0])}(?=\\*+{re.escape(c[1:])})" for c in self.controls
        )
        first_chars = re.escape("".join(sorted({token[0] for token in self.controls})))
        return f"(?=[{first_chars}])({'|'.join(patterns)})"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: tuple[str, ...] = ("assistant",),
    turns_per_part: int = 1000,
) -> DataFrame:
    """Render conversations as ``conv_id``, ``part``, ``is_whole``, ``formatted``, ``loss_spans``.

    ``turns`` must have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Consecutive turns with the same role are merged into one message. Spans are zero-based,
    end-exclusive code point offsets that cover exactly the texts of ``loss_roles``. A conversation
    with more than ``turns_per_part`` turns is split into well-formed parts, so that no single row
    or task has to hold an entire oversized conversation.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role
    and then text, and duplicate rows are kept. Rows with a null ``conv_id`` form one conversation.
    """
    turns_df = turns.select(
        struct("conv_id").alias("conversation"),
        col("turn").isNull().alias("is_unnumbered"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    sorted_turns = sort_array(collect_list(struct(*_TURN_ORDER))).alias("turns")
    rendered = bind_once(
        _pieces(_merge_adjacent_turns(col("turns")), template, loss_roles),
        _concat_pieces,
    )
    return (
        _with_part(turns_df, turns_per_part)
        .groupBy("conversation", "part", "is_whole")
        .agg(sorted_turns)
        .select("conversation.conv_id", "part", "is_whole", inline(array(rendered)))
    )


def parse_turns(
    formatted: Column | str, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Parse formatted text into an array with the ``role`` and ``text`` of each turn."""

    def parse_message(header_and_body: Column) -> Column:
        role = template.unescape(header_and_body[0])
        body = substring_index(header_and_body[1], template.end, 1)
        texts = split(body, re.escape(template.turn_break))
        return transform(
            texts, lambda text: record(role=role, text=template.unescape(text))
        )

    messages = F.filter(
        split(formatted, re.escape(template.role_start)), lambda _, i: i > 0
    )
    sections = transform(
        messages, lambda text: split(text, re.escape(template.text_start))
    )
    return flatten(transform(sections, parse_message))


def extract_loss_text(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Concatenate the unescaped text of all loss spans, without a separator."""

    def extract_span(span: Column) -> Column:
        return template.unescape(
            formatted.substr(span["start"] + 1, span["end"] - span["start"])
        )

    return array_join(transform(loss_spans, extract_span), "")


def _with_part(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add ``part`` and ``is_whole``, splitting conversations that exceed ``turns_per_part``.

    Only oversized conversations need row numbers, and computing them is distributed across tasks.
    """
    oversized_df = materialize(
        df.groupBy("conversation")
        .count()
        .filter(col("count") > turns_per_part)
        .drop("count")
    )
    unsplit_df = df.selectExpr("*", "0L AS part", "true AS is_whole")
    if oversized_df.isEmpty():
        return unsplit_df
    numbered_df = with_running(
        materialize(
            skew_join(df, oversized_df, "conversation", "semi").withColumn(
                "copy", monotonically_increasing_id()
            )
        ),
        ["conversation"],
        [*_TURN_ORDER, "copy"],
        place=RunningAggregate("sum", "1"),
    )
    part_expr = f"(place - 1) DIV {turns_per_part} AS part"
    split_df = numbered_df.selectExpr(*df.columns, part_expr, "false AS is_whole")
    return skew_join(unsplit_df, oversized_df, "conversation", "anti").unionByName(
        split_df
    )


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into messages of ``role`` and ``texts``."""

    def append_turn(messages: Column, turn: Column) -> Column:
        last = try_element_at(messages, lit(-1))
        same_role = last["role"].eqNullSafe(turn["role"])
        preceding = F.slice(messages, 1, size(messages) - same_role.cast("int"))
        texts = array_append(
            when(same_role, last["texts"]).otherwise(array()), turn["text"]
        )
        return array_append(preceding, record(role=turn["role"], texts=texts))

    return aggregate(
        turns,
        array().cast("array<struct<role:string,texts:array<string>>>"),
        append_turn,
    )


def _pieces(
    messages: Column, template: ChatTemplate, loss_roles: tuple[str, ...]
) -> Column:
    """Render messages as ordered ``text`` pieces; ``is_learned`` flags those in the loss mask."""

    def markup(text: Column | str) -> Column:
        return record(text=text, is_learned=False)

    def render_message(message: Column) -> Column:
        role = message["role"]
        header = concat(
            lit(template.role_start), template.escape(role), lit(template.text_start)
        )
        turns = transform(
            message["texts"],
            lambda text, i: array(
                markup(when(i == 0, header).otherwise(template.turn_break)),
                record(text=template.escape(text), is_learned=role.isin(*loss_roles)),
            ),
        )
        return array_append(flatten(turns), markup(template.end))

    return array_prepend(
        flatten(transform(messages, render_message)), markup(template.begin)
    )


def _concat_pieces(pieces: Column) -> Column:
    def to_loss_span(piece: Column, end: Column) -> Column:
        return when(
            piece["is_learned"], record(start=end - length(piece["text"]), end=end)
        )

    end_offsets = prefix_scan(transform(pieces["text"], length))
    return record(
        formatted=array_join(pieces["text"], ""),
        loss_spans=F.filter(zip_with(pieces, end_offsets, to_loss_span), isnotnull),
    )
