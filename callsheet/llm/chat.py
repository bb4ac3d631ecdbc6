"""Format conversations for fine-tuning and parse them back, using only Spark SQL expressions.

Each conversation's turns are collected as structs and sorted. An array aggregation merges
consecutive turns with the same role into a block, and the blocks are joined with the template's
markers. Control strings in the text are backslash-escaped to prevent marker injection.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from callsheet.functions.expressions import literal
from callsheet.functions.frames import (
    broadcast_if_small,
    extend,
    project,
    union_all,
    summarize,
)
from callsheet.llm.frames import CLEAN_TEXT_EXPR, stored
from callsheet.operators.windows import GROUP_SIZE, POSITION, OrderedGroups

MAX_TURNS = 1024

_TURN_ORDER = ("turn is null", "turn", "role", "text")


@dataclass(frozen=True)
class ChatTemplate:
    """Markers used to render a conversation.

    A block consists of ``opening``, the role, ``body``, the texts separated by ``joint``, and
    ``closing``. ``reserved`` lists other tokenizer control strings that must also be escaped.
    """

    opening: str = "<|im_start|>"
    body: str = "<|im_sep|>"
    joint: str = "<|im_next|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = (
        "<s>",
        "[INST]",
        "[/INST]",
        "<|im_end|>",
        "<|endoftext|>",
    )
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        if any(
            len(c) < 2 or "\\" in c or first_chars & set(c[1:]) for c in self.controls
        ) or any(
            control.startswith(other)
            for control, other in permutations(self.controls, 2)
        ):
            raise ValueError(
                "Control strings need two characters, no backslash and no overlaps."
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings that require escaping."""
        return self.opening, self.body, self.joint, self.closing, *self.reserved

    def escaped(self, text_expr: str) -> str:
        """Build SQL that adds a backslash after each backslash or control string's first character."""
        control_patterns = (
            f"{_escape_regex(c[0])}(?={_escape_regex(c[1:])})" for c in self.controls
        )
        pattern = "|".join([r"\\", *control_patterns])
        replacement = r"$0\\"
        return (
            f"regexp_replace({text_expr}, {literal(pattern)}, {literal(replacement)})"
        )

    def unescaped(self, text_expr: str) -> str:
        """Build SQL that reverses ``escaped``."""
        pattern = r"(?s)\\(.)"
        return f"regexp_replace({text_expr}, {literal(pattern)}, {literal('$1')})"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    max_turns: int = MAX_TURNS,
) -> DataFrame:
    """Render conversation turns as ``formatted`` text with its ``loss_spans``.

    The input has ``conv_id``, ``turn``, ``role`` and ``text``. Each span gives the ``start`` and
    ``length``, in code points, of one text from the trained role. A conversation yields one row,
    unless it exceeds ``max_turns``. It is then split into ``n_parts`` rows of at most ``max_turns``
    turns, with a zero-based ``part`` index, so no task has to hold the whole conversation.

    Null roles and texts are treated as empty, and null ids form one conversation. Null turns sort
    last, ties are broken by role and text, and duplicate rows are preserved.
    """
    cleaned_df = project(
        turns,
        "conv_id",
        "turn",
        role="coalesce(string(role), '')",
        text=CLEAN_TEXT_EXPR,
    )
    sorted_turns = f"sort_array(collect_list(struct({', '.join(_TURN_ORDER)})))"
    parts_df = summarize(
        _assign_parts(cleaned_df, max_turns),
        "conv_id",
        "part",
        "n_parts",
        turns=sorted_turns,
    )
    blocks_df = extend(parts_df, blocks=_merge_consecutive_turns("turns"))
    return project(
        extend(blocks_df, pieces=_pieces("blocks", template)),
        "conv_id",
        "part",
        "n_parts",
        formatted="concat_ws('', pieces.text)",
        loss_spans=_loss_spans("pieces"),
    )


def parse_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add ``turns``, parsed from the formatted text, and ``loss_text``, extracted from its spans."""

    def split(text_expr: str, marker: str) -> str:
        return f"split({text_expr}, {literal(_escape_regex(marker))})"

    blocks = f"array_remove({split('formatted', template.closing)}, '')"
    role_and_body = split(
        f"substring(block, {len(template.opening) + 1})", template.body
    )
    turn = f"struct({template.unescaped('sides[0]')} as role, {template.unescaped('text')} as text)"
    turns = f"transform({split('sides[1]', template.joint)}, text -> {turn})"
    span_text = template.unescaped("substring(formatted, span.start + 1, span.length)")
    return formatted_df.withColumns(
        {
            "turns": expr(
                f"flatten(transform(transform({blocks}, block -> {role_and_body}), sides -> {turns}))"
            ),
            "loss_text": expr(
                f"concat_ws('', transform(loss_spans, span -> {span_text}))"
            ),
        }
    )


def build_part_transcripts(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse each part into a ``transcript`` of roles and texts, along with its ``loss_text``."""
    lines = "transform(turns, turn -> concat(turn.role, chr(10), turn.text, chr(10)))"
    return project(
        parse_conversations(formatted_df, template),
        "conv_id",
        "part",
        "n_parts",
        "loss_text",
        transcript=f"concat_ws('', {lines})",
        n_turns="bigint(size(turns))",
        formatted_chars="bigint(length(formatted))",
    )


def transcript_digests(transcripts: DataFrame) -> DataFrame:
    """Compute sizes and SHA-256 digests per part, so no task holds an entire long conversation."""
    return project(
        transcripts,
        "conv_id",
        "part",
        "n_parts",
        "n_turns",
        turns_sha256="sha2(transcript, 256)",
        loss_chars="bigint(length(loss_text))",
        loss_sha256="sha2(loss_text, 256)",
        formatted_chars="formatted_chars",
    )


def _assign_parts(df: DataFrame, max_turns: int) -> DataFrame:
    """Add ``part`` and ``n_parts``. Only conversations over ``max_turns`` need row numbering."""
    oversized_df = summarize(df, "conv_id", size="count(*)").filter(
        f"size > {max_turns}"
    )
    long_ids = stored(project(oversized_df, long_id="conv_id"))
    if long_ids.isEmpty():
        return extend(df, part="0L", n_parts="1L")
    long_ids = broadcast_if_small(long_ids)
    join_condition = expr("conv_id <=> long_id")
    long_df = stored(df.join(long_ids, join_condition, "left_semi"))
    numbered_df = project(
        OrderedGroups.of(long_df, ["conv_id"], _TURN_ORDER).accumulate(),
        *df.columns,
        part=f"({POSITION} - 1) div {max_turns}",
        n_parts=f"({GROUP_SIZE} - 1) div {max_turns} + 1",
    )
    short_df = df.join(long_ids, join_condition, "left_anti")
    return union_all([extend(short_df, part="0L", n_parts="1L"), numbered_df])


def _merge_consecutive_turns(turns_expr: str) -> str:
    """Build SQL that merges consecutive turns with the same role into (role, texts) structs."""
    last_block = "try_element_at(blocks, -1)"
    merged_block = (
        f"struct(turn.role, array_append({last_block}.texts, turn.text) as texts)"
    )
    return (
        f"aggregate({turns_expr}, cast(array() as array<struct<role: string, texts: array<string>>>),"
        f" (blocks, turn) -> if({last_block}.role = turn.role,"
        f" array_append(slice(blocks, 1, size(blocks) - 1), {merged_block}),"
        " array_append(blocks, struct(turn.role, array(turn.text) as texts))))"
    )


def _pieces(blocks_expr: str, template: ChatTemplate) -> str:
    """Build SQL for the ordered markers and escaped texts, each with a ``trained`` flag."""

    def make_piece(text_expr: str, trained_expr: str = "false") -> str:
        return f"struct({text_expr} as text, {trained_expr} as trained)"

    role = template.escaped("block.role")
    header = f"concat({literal(template.opening)}, {role}, {literal(template.body)})"
    prefix = make_piece(f"if(place = 0, {header}, {literal(template.joint)})")
    content = make_piece(
        template.escaped("text"), f"block.role = {literal(template.trained_role)}"
    )
    texts = (
        f"flatten(transform(block.texts, (text, place) -> array({prefix}, {content})))"
    )
    closing = make_piece(literal(template.closing))
    return (
        f"flatten(transform({blocks_expr}, block -> array_append({texts}, {closing})))"
    )


def _loss_spans(pieces_expr: str) -> str:
    span = "struct(so_far.place as start, length(piece.text) as length)"
    spans = f"if(piece.trained, array_append(so_far.spans, {span}), so_far.spans)"
    return (
        f"aggregate({pieces_expr},"
        " struct(0 as place, cast(array() as array<struct<start: int, length: int>>) as spans),"
        f" (so_far, piece) -> struct(so_far.place + length(piece.text) as place, {spans} as spans),"
        " whole -> whole.spans)"
    )


def _escape_regex(text: str) -> str:
    """Return a Java regex that matches ``text`` literally."""
    return rf"\Q{text}\E"
