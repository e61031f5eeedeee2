"""Format conversations for training and compute the loss mask, treating the chat template as a black box.

A template is any function from turns to text. It is applied to each prefix of the conversation, and a turn's
span is the text appended to the previous output. A template *rewrites history* if an output does not start
with the previous one, for example when it strips reasoning from earlier turns or appends a closing token.
Within a span, the turn's content is located by rendering two different placeholders and diffing the outputs.
"""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, islice, pairwise
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from ledgerrisk.llm import chat_template
from ledgerrisk.llm.chat_template import Turn
from ledgerrisk.llm.frames import sanitize_text, with_struct_fields

Template = Callable[[Sequence[Turn]], str]

LOSS_ROLES = ("assistant",)

_ROWS_PER_BATCH = 256
_SPAN_TYPE = pa.struct(
    {
        "role": pa.string(),
        **dict.fromkeys(["start", "end", "text_start", "text_end"], pa.int64()),
    }
)
_RENDERING_TYPE = pa.struct(
    {
        "formatted": pa.string(),
        "spans": pa.list_(_SPAN_TYPE),
        "rewrites_history": pa.bool_(),
    }
)
_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "rewrites_history": pa.bool_(),
    }
)


class Span(NamedTuple):
    """Code point offsets of a turn and its content in the formatted conversation. End offsets are exclusive."""

    role: str
    start: int
    end: int
    text_start: int
    text_end: int


class Rendering(NamedTuple):
    formatted: str
    spans: list[Span]
    rewrites_history: bool


def locate_turns(
    template: Template, turns: Sequence[Turn], n_context: int = 0
) -> Rendering:
    """Render a conversation and compute the span of each turn after the first ``n_context``.

    If the template rewrites history, offsets from earlier outputs do not apply to the final one. Content is then
    located in the full conversation, and each turn runs from the end of the previous content to the end of its own.
    """
    formatted = template(turns[:n_context]) if n_context else ""
    indices = range(n_context, len(turns))
    ends = [len(formatted)]
    rewrites_history = False
    for i in indices:
        previous, formatted = formatted, template(turns[: i + 1])
        rewrites_history = rewrites_history or not formatted.startswith(previous)
        ends.append(len(formatted))
    if rewrites_history:
        text_spans = [
            _find_text_span(template, turns, i, len(formatted)) for i in indices
        ]
        ends[0] = (
            _find_text_span(template, turns, n_context - 1, len(formatted))[1]
            if n_context
            else 0
        )
        ends[1:-1] = [end for _, end in text_spans[:-1]]
    else:
        text_spans = [
            _find_text_span(template, turns[: i + 1], i, end)
            for i, end in zip(indices, ends[1:])
        ]
    spans = [
        Span(turn.role, *bounds, *span)
        for turn, bounds, span in zip(turns[n_context:], pairwise(ends), text_spans)
    ]
    return Rendering(formatted, spans, rewrites_history)


def _find_text_span(
    template: Template, turns: Sequence[Turn], index: int, length: int
) -> tuple[int, int]:
    """Return a turn's content offsets in an output of ``length``, or an empty span if the template omits the content."""
    left, right = (
        template(
            [*turns[:index], turns[index]._replace(text=char), *turns[index + 1 :]]
        )
        for char in "ab"
    )
    if left == right:
        start = _common_prefix_length(left, template(turns[:index])) if index else 0
        return start, start
    start = min(_common_prefix_length(left, right), length)
    return start, max(length - _common_suffix_length(left, right), start)


def _common_prefix_length(left: str, right: str) -> int:
    """Return the length of the longest common prefix."""
    low, high = 0, min(len(left), len(right))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high)
            if left.startswith(right[low:middle], low)
            else (low, middle - 1)
        )
    return low


def _common_suffix_length(left: str, right: str) -> int:
    """Return the length of the longest common suffix. It is usually short, so only a growing tail is reversed."""
    tail_size = 32
    while (
        length := _common_prefix_length(
            left[-tail_size:][::-1], right[-tail_size:][::-1]
        )
    ) == tail_size:
        tail_size *= 8
    return length


def format_chats(
    turns: DataFrame,
    template: Template = chat_template.render,
    loss_roles: Sequence[str] = LOSS_ROLES,
    max_turns: int | None = None,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training examples. Other columns are ignored.

    Returns ``conv_id``, ``part``, ``is_whole``, the fields of ``Rendering``, and ``loss_spans``: the content spans
    of ``loss_roles``. By default each conversation is one example, regardless of length. It must fit in one task's
    memory, and rendering all its prefixes takes time quadratic in the number of turns.

    ``max_turns`` distributes that work across tasks. A longer conversation then yields one example per ``max_turns``
    rows, which has spans for those rows only and starts with all earlier turns as context outside the loss mask.

    Rows are ordered by ``turn``, nulls first, then by role and text. Duplicate rows are kept. A null role or text
    is treated as empty, and rows with a null ``conv_id`` form one conversation.
    """

    @F.arrow_udf(from_arrow_type(_RENDERING_TYPE))
    def render_chats(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in _iter_row_batches(batches):
            chats = (
                (
                    [Turn(turn["role"], turn["text"]) for turn in row["turns"]],
                    row["context"],
                )
                for row in rows
            )
            yield pa.array(
                [locate_turns(template, *chat) for chat in chats], _RENDERING_TYPE
            )

    row = F.struct(
        "turn", sanitize_text("role").alias("role"), sanitize_text().alias("text")
    )
    parts = _split_into_parts(
        turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns")),
        max_turns,
    )
    loss_spans = F.transform(
        F.filter("spans", lambda span: span["role"].isin(*loss_roles)),
        lambda span: F.struct(
            span["text_start"].alias("start"), span["text_end"].alias("end")
        ),
    )
    examples = with_struct_fields(parts, render_chats(F.struct("turns", "context")))
    return examples.drop("turns", "context").withColumn("loss_spans", loss_spans)


def _iter_row_batches(batches: Iterator[pa.Array | pa.RecordBatch]) -> Iterator[list]:
    """Yield Arrow batches as Python lists of at most ``_ROWS_PER_BATCH`` rows."""
    for batch in batches:
        for offset in range(0, len(batch), _ROWS_PER_BATCH):
            yield batch[offset : offset + _ROWS_PER_BATCH].to_pylist()


def _split_into_parts(chats: DataFrame, max_turns: int | None) -> DataFrame:
    """Return one row per ``part`` with all ``turns`` up to its end. The first ``context`` belong to earlier parts."""
    if max_turns is None:
        return chats.selectExpr(
            "conv_id", "0L AS part", "true AS is_whole", "turns", "0 AS context"
        )
    part_offsets = chats.selectExpr(
        "*", f"explode(sequence(0, size(turns) - 1, {max_turns})) AS context"
    )
    return part_offsets.selectExpr(
        "conv_id",
        f"context DIV {max_turns} AS part",
        f"size(turns) <= {max_turns} AS is_whole",
        f"slice(turns, 1, context + {max_turns}) AS turns",
        "context",
    ).repartition("conv_id", "part")


def audit_chats(examples: DataFrame) -> DataFrame:
    """Parse ``format_chats`` output rendered with the built-in template, and compute checksums per conversation.

    ``turns_sha256`` covers role, newline, text, newline of every turn. ``loss_sha256`` and ``loss_chars`` cover
    the unescaped text in the loss mask. SHA-256 cannot be parallelized, so the parts of a long conversation
    stream through one task in order, in small batches. Unsplit conversations are hashed without a shuffle.
    """
    examples = examples.withColumn("conv_id", F.col("conv_id").cast("long"))
    sorted_parts = (
        examples.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    columns = [
        "conv_id",
        "formatted",
        "loss_spans",
        "rewrites_history",
        F.expr("spans[0].start AS own_start"),
    ]
    schema = from_arrow_schema(_AUDIT_SCHEMA)
    whole, split = (
        df.select(columns).mapInArrow(_audit_batches, schema)
        for df in (examples.where("is_whole"), sorted_parts)
    )
    return whole.union(split)


def _audit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (part for rows in _iter_row_batches(batches) for part in rows)
    audits = (
        _audit_conversation(conv_id, group)
        for conv_id, group in groupby(parts, itemgetter("conv_id"))
    )
    while rows := list(islice(audits, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*rows))), schema=_AUDIT_SCHEMA)


def _audit_conversation(conv_id: int | None, parts: Iterator[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    rewrites_history = False
    for part in parts:
        part_text = part["formatted"][part["own_start"] :]
        for role, text in chat_template.parse(part_text):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            text = chat_template.unescape(
                part["formatted"][span["start"] : span["end"]]
            )
            loss_hash.update(text.encode())
            loss_chars += len(text)
        formatted_chars += len(part_text)
        rewrites_history |= part["rewrites_history"]
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        rewrites_history,
    )
