"""Format conversations as training texts with loss masks, using any chat template.

The template is treated as a black box. Rendering one more turn must append to the previous output,
and the appended text is that turn's span. This would produce wrong masks for a template that
changes earlier output, for example by hiding old answers or moving the system prompt, so such
templates are detected and flagged.
"""

from bisect import bisect_left
from collections.abc import Collection, Iterable, Iterator, Sequence
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.batches import map_records
from barloom.llm.chat_template import ChatTemplate, Turn

_FORMATTED_SCHEMA = """
    conv_id long, section long, piece int, is_whole boolean, text string, rewrites_history boolean,
    spans array<struct<role: string, start: int, end: int, text_start: int, text_end: int>>,
    loss_mask array<struct<start: int, end: int>>
"""


class TurnSpan(NamedTuple):
    """Code point offsets of a turn with and without its markers. End offsets are exclusive."""

    role: str
    start: int
    end: int
    text_start: int
    text_end: int


class RenderedConversation(NamedTuple):
    text: str
    rewrites_history: bool
    spans: list[TurnSpan]


def render_incrementally(
    template: ChatTemplate, turns: Sequence[Turn]
) -> RenderedConversation:
    """Render successive prefixes of ``turns`` and derive each turn's span from the text it appends.

    If the template rewrites history, the spans exclude markers and refer to the final rendering.
    A text that the template omits has an empty span.
    """
    turns = [Turn(template.escape(role), template.escape(text)) for role, text in turns]
    previous, spans = "", []
    for index, turn in enumerate(turns):
        prefix = turns[: index + 1]
        current = template.render(prefix)
        if not current.startswith(previous):
            return _render_rewritten_history(template, turns)
        text_span = _find_text_span(template, prefix, index, len(current))
        spans.append(TurnSpan(turn.role, len(previous), len(current), *text_span))
        previous = current
    return RenderedConversation(previous, False, spans)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate,
    *,
    loss_roles: Collection[str] = ("assistant",),
    section_turns: int = 256,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    The result has the fields of :class:`RenderedConversation` and a ``loss_mask`` covering the
    texts of ``loss_roles``. There is one row per conversation, except that a new ``section`` starts
    every ``section_turns`` turn numbers, and a new ``piece`` every ``section_turns`` rows within a
    section. Each row is a separate training text, so long conversations are distributed across
    tasks without splitting or dropping turns. ``is_whole`` marks rows known to contain an entire
    conversation.

    A null text or role is treated as an empty string. Rows are ordered by turn (nulls last), then
    by role and text; duplicate rows become repeated turns. Rows with a null id form one
    conversation. Empty input produces empty output.
    """

    def render_partition(records: Iterable[dict]) -> Iterator[tuple]:
        for (conv_id, section), rows in groupby(
            records, itemgetter("conv_id", "section")
        ):
            first = next(rows)
            is_sentinel = first["role"] is None
            pieces = _chunk_turns(
                rows if is_sentinel else chain([first], rows), section_turns
            )
            for piece, piece_turns in enumerate(pieces):
                is_whole = (
                    section == piece == 0
                    and len(piece_turns) < section_turns
                    and not is_sentinel
                )
                rendered = render_incrementally(template, piece_turns)
                loss_spans = (
                    span for span in rendered.spans if span.role in loss_roles
                )
                loss_mask = [(span.text_start, span.text_end) for span in loss_spans]
                yield conv_id, section, piece, is_whole, *rendered, loss_mask

    normalized = turns.select(
        "conv_id",
        F.floor(F.col("turn") / section_turns).alias("section"),
        "turn",
        *(
            F.coalesce(F.make_valid_utf8(name), F.lit("")).alias(name)
            for name in ("role", "text")
        ),
    )
    # A sentinel row with a null role sorts first in section 0 and signals that other sections exist.
    sentinels = (
        normalized.filter("not section <=> 0")
        .select("conv_id", F.lit(0).alias("section"))
        .distinct()
    )
    sorted_turns = (
        normalized.unionByName(sentinels, allowMissingColumns=True)
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", "turn", "role", "text")
    )
    return map_records(sorted_turns, render_partition, _FORMATTED_SCHEMA)


def _chunk_turns(rows: Iterator[dict], size: int) -> Iterator[list[Turn]]:
    while chunk := [Turn(row["role"], row["text"]) for row in islice(rows, size)]:
        yield chunk


def _render_rewritten_history(
    template: ChatTemplate, turns: list[Turn]
) -> RenderedConversation:
    text = template.render(turns)
    text_spans = (
        _find_text_span(template, turns, index, len(text))
        for index in range(len(turns))
    )
    spans = [
        TurnSpan(turn.role, *span, *span)
        for turn, span in zip(turns, text_spans, strict=True)
    ]
    return RenderedConversation(text, True, spans)


def _find_text_span(
    template: ChatTemplate, turns: list[Turn], index: int, length: int
) -> tuple:
    """Locate a turn's text from the common prefix and suffix of two placeholder renderings."""
    first, second = (
        template.render(
            [*turns[:index], Turn(turns[index].role, placeholder), *turns[index + 1 :]]
        )
        for placeholder in "ab"
    )
    if first == second:
        return length, length
    start = min(_common_prefix_length(first, second), length)
    return start, max(
        start, length - _common_prefix_length(first[:start:-1], second[:start:-1])
    )


def _common_prefix_length(first: str, second: str) -> int:
    return bisect_left(
        range(len(first)), True, key=lambda end: not second.startswith(first[: end + 1])
    )
