"""Render conversations as training text with a loss mask, verified by a round-trip parse.

Content that contains template markers could inject a fake turn into the training data. Each chat
is therefore parsed back and compared with its source, and conflicts are escaped until the two
match. See ``chat_template`` for the grammar. Texts are shuffled once, by conversation.
"""

from __future__ import annotations

from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    concat,
    length,
    lit,
    struct,
    transform,
)

from spanwise.functions.columns import col
from spanwise.llm.chat_template import ChatTemplate
from spanwise.llm.conversations import (
    PartSize,
    TurnColumns,
    combine_parts,
    aggregate_parts,
    assign_turn_positions,
)
from spanwise.llm.tasks import Columns, add_computed_columns

CHATML = ChatTemplate()

_FORMATTED_SCHEMA = (
    "formatted string, loss_spans array<struct<start: long, end: long>>, n_escaped int"
)
_PARSED_SCHEMA = "turns array<struct<role: string, text: string>>, loss_text string"


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    columns: TurnColumns = TurnColumns(),
    loss_roles: Collection[str] = ("assistant",),
    loss_on_end: bool = False,
    size: PartSize = PartSize(turns=1 << 16),
) -> DataFrame:
    """Render each conversation with ``template`` so that it parses back to exactly the same turns.

    Returns the conversation id, ``part``, ``is_last``, the ``formatted`` text, its ``loss_spans``
    and ``n_escaped``, the number of turns that needed escaping. The text of each turn in
    ``loss_roles`` gets one span, in code points and with an exclusive end. With ``loss_on_end``
    the span also covers the end marker, so that the model learns when to stop.

    A conversation is one row unless it exceeds ``size``, in which case it is split at turn
    boundaries into parts that are each a valid chat. A very long text is never split and needs a
    few times its size in memory. A null role or text is treated as empty, and rows with a null id
    form one conversation. Null turn numbers sort first, ties are broken as in
    ``assign_turn_positions``, and duplicate rows are all rendered. Other columns are ignored, and
    empty input produces empty output.
    """
    end_marker_length = len(template.end) if loss_on_end else 0

    def render_chat(records: list[dict[str, str]]) -> tuple:
        turns = [(turn["role"], turn["text"]) for turn in records]
        chat, layouts = template.format(turns)
        loss_spans, n_escaped = [], 0
        for turn, (_, role_span, text_span) in zip(turns, layouts, strict=True):
            n_escaped += turn != (chat[slice(*role_span)], chat[slice(*text_span)])
            if turn[0] in loss_roles:
                loss_spans.append((text_span[0], text_span[1] + end_marker_length))
        return chat, loss_spans, n_escaped

    def render_batch(batch: pa.Array) -> Columns:
        return list(zip(*map(render_chat, batch.to_pylist()), strict=True))

    positioned_turns = assign_turn_positions(turns, columns, size)
    parts = positioned_turns.transform(
        lambda df: aggregate_parts(df, ["role", "text"])
    ).rows
    chats = add_computed_columns(
        parts, F.col("turns"), render_batch, _FORMATTED_SCHEMA
    ).drop("turns")
    return chats.withColumnRenamed("id", columns.conversation)


def parse_chats(chats: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Add ``turns``, parsed from ``formatted``, and ``loss_text``, the text within ``loss_spans``.

    Both are unescaped and overwrite any existing column of the same name. ``turns`` is null if the
    chat is null or does not match the template. Null spans are treated as empty.
    """

    def parse_chat(chat: dict) -> tuple:
        if (text := chat["formatted"]) is None:
            return None, None
        loss_segments = (
            text[span["start"] : span["end"]] for span in chat["loss_spans"] or ()
        )
        return template.parse(text), "".join(map(template.unescape, loss_segments))

    def parse_batch(batch: pa.Array) -> Columns:
        return list(zip(*map(parse_chat, batch.to_pylist()), strict=True))

    return add_computed_columns(
        chats, struct("formatted", "loss_spans"), parse_batch, _PARSED_SCHEMA
    )


def compute_chat_digests(
    chats: DataFrame, template: ChatTemplate = CHATML, id_col: str = "conv_id"
) -> DataFrame:
    """Parse the output of ``format_chats`` into one row of counts and digests per conversation.

    ``turns_sha256`` hashes each role and text followed by a newline, and ``loss_sha256`` hashes the
    ``loss_chars`` characters in the loss mask. Neither depends on the template or the part size.
    """

    def serialize_turn(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    metrics = {
        "n_turns": array_size("turns"),
        "turns_sha256": array_join(transform("turns", serialize_turn), ""),
        "loss_chars": length("loss_text"),
        "loss_sha256": F.col("loss_text"),
        "formatted_chars": length("formatted"),
    }
    return combine_parts(
        parse_chats(chats, template).withColumns(metrics),
        id_col,
        totals=["n_turns", "loss_chars", "formatted_chars"],
        digests={"turns_sha256": "", "loss_sha256": ""},
    ).select(col(id_col), *metrics)
