"""Format conversations for training and parse them back, using only Spark expressions.

A message is a run of consecutive turns with the same role, and is formatted as::

    <s>[ROLE]assistant[/ROLE]first text[TURN]second text</s>

Control strings inside roles and texts are escaped reversibly, so no text can inject a turn.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import product
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlink.operators.ranking import number_within
from rosterlink.operators.skew import lookup
from rosterlink.sources.scratch import materialize_counted


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings of a chat format, plus the tokenizer's ``reserved`` special tokens.

    Inside a text, each of these strings is replaced by the ``escape`` character followed by a
    letter. The escape character itself is encoded the same way.
    """

    open_message: str = "<s>[ROLE]"
    close_role: str = "[/ROLE]"
    next_turn: str = "[TURN]"
    close_message: str = "</s>"
    reserved: tuple[str, ...] = (
        "<s>",
        "[ROLE]",
        "[INST]",
        "[/INST]",
        "<unk>",
        "<|endoftext|>",
    )
    escape: str = "\N{SYMBOL FOR ESCAPE}"

    def __post_init__(self) -> None:
        controls = (*self._markers, *self.reserved)
        if len(self.escape) != 1 or len(controls) >= len(ascii_lowercase):
            raise ValueError(
                "a template has one escape character and at most 25 control strings"
            )
        ambiguous = (not c or self.escape in c or c[0].islower() for c in controls)
        if any(ambiguous) or self.escape.islower():
            raise ValueError(
                "a control string must not be empty or look like part of an escape"
            )
        for left, right in product(self._markers, repeat=2):
            overlaps = any(right.startswith(left[i:]) for i in range(1, len(left)))
            if overlaps or sum(left in marker for marker in self._markers) > 1:
                raise ValueError(
                    f"the marker {left!r} cannot be told from its surroundings"
                )

    def heading(self, role: Column) -> Column:
        return F.concat(
            F.lit(self.open_message), self.escaped(role), F.lit(self.close_role)
        )

    def escaped(self, text: Column) -> Column:
        for control, code in self._codes:
            text = F.replace(text, F.lit(control), F.lit(code))
        return text

    def unescaped(self, text: Column) -> Column:
        for control, code in reversed(self._codes):
            text = F.replace(text, F.lit(code), F.lit(control))
        return text

    @property
    def _markers(self) -> tuple[str, ...]:
        return self.open_message, self.close_role, self.next_turn, self.close_message

    @property
    def _codes(self) -> list[tuple[str, str]]:
        controls = (self.escape, *self._markers, *self.reserved)
        return [
            (control, self.escape + code)
            for control, code in zip(controls, ascii_lowercase)
        ]


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    turns_per_segment: int = 256,
) -> DataFrame:
    """Render each conversation as ``formatted`` text with a ``loss_mask``, in one or more rows.

    The input has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. The mask
    lists the zero-based ``start`` and the ``length``, in characters, of each ``trained_role`` text.

    Each conversation is split into ``n_segments`` rows of at most ``turns_per_segment`` turns, so
    no task has to collect a very large conversation. Concatenating the rows in ``segment`` order
    gives the same text regardless of segment size. If a segment starts mid-message, ``open_role``
    is that message's role; otherwise it is null.

    Null texts and roles are treated as empty strings, and empty turns are kept. Rows with duplicate
    turn numbers are all kept, however many there are, ordered by role and text. Rows with a null
    turn number sort last, and rows with a null conversation ID form a single conversation. An empty
    input returns an empty result.
    """
    turn_bucket = F.floor(
        F.col("turn").cast("decimal(19, 0)") / turns_per_segment
    ).cast("long")
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    span = F.coalesce(turn_bucket, F.lit((1 << 63) - 1))
    key = F.struct("conv_id", span.alias("span"), F.expr("0L AS part")).alias("key")
    keyed_turns = turns.select(key, "turn", role.alias("role"), text.alias("text"))
    keyed_turns = _split_oversized_spans(keyed_turns, turns_per_segment)
    return (
        keyed_turns.groupBy("key")
        .agg(
            F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias(
                "turns"
            )
        )
        .join(_compute_segment_context(keyed_turns), "key")
        .withColumn("messages", _merge_adjacent(F.col("turns")))
        .withColumn(
            "pieces",
            F.flatten(
                F.transform("messages", _make_message_renderer(template, trained_role))
            ),
        )
        .select(
            "key.conv_id",
            "segment",
            "n_segments",
            "open_role",
            F.array_join("pieces.text", "").alias("formatted"),
            _compute_loss_spans(F.col("pieces")).alias("loss_mask"),
        )
    )


def parse_turns(
    formatted: Column,
    template: ChatTemplate = ChatTemplate(),
    open_role: Column | None = None,
) -> Column:
    """Parse formatted text into the ``role`` and ``text`` of each original, unmerged turn.

    To parse a segment on its own, pass its ``open_role``.
    """
    if open_role is not None:
        body = F.substr(formatted, F.lit(len(template.next_turn) + 1))
        with_header = F.concat(template.heading(open_role), body)
        formatted = F.when(open_role.isNull(), formatted).otherwise(with_header)

    def parse_message(parts: Column) -> Column:
        role = template.unescaped(
            F.substr(parts[0], F.lit(len(template.open_message) + 1))
        )
        return F.transform(
            _split_on_literal(parts[1], template.next_turn),
            lambda text: F.struct(
                role.alias("role"), template.unescaped(text).alias("text")
            ),
        )

    messages = F.array_remove(_split_on_literal(formatted, template.close_message), "")
    message_parts = F.transform(
        messages, lambda msg: _split_on_literal(msg, template.close_role)
    )
    return F.flatten(F.transform(message_parts, parse_message))


def extract_masked_texts(
    formatted: Column, loss_mask: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the unescaped texts covered by a loss mask, in order."""
    return F.transform(
        loss_mask,
        lambda span: template.unescaped(
            F.substr(formatted, span["start"] + 1, span["length"])
        ),
    )


def _split_oversized_spans(turns: DataFrame, max_turns: int) -> DataFrame:
    """Set ``key.part`` to split spans that exceed ``max_turns`` due to duplicate turn numbers."""
    sizes = turns.groupBy("key").count()
    hot_keys, count = materialize_counted(
        sizes.filter(F.col("count") > max_turns).select("key")
    )
    if not count:
        return turns
    hot_rows, other_rows = (
        lookup(turns, hot_keys, ["key"], how) for how in ("semi", "anti")
    )
    numbered = number_within(
        hot_rows, ["key"], ["turn", "role", "text"], "place", hot=True
    )
    key = F.col("key").withField("part", F.expr(f"(place - 1) div {max_turns}"))
    return other_rows.unionByName(numbered.withColumn("key", key).drop("place"))


def _compute_segment_context(turns: DataFrame) -> DataFrame:
    """Compute ``segment``, ``n_segments``, ``open_role`` and ``runs_on`` for each segment.

    ``runs_on`` is true if the last message continues into the next segment. The window functions
    process one small row per segment, without the text.
    """
    conversation_window = Window.partitionBy("key.conv_id")
    ordered_window = conversation_window.orderBy("key.span", "key.part")
    first = F.col("first.role")
    last = F.col("last.role")
    turn_role = F.struct("turn", "role")
    return (
        turns.groupBy("key")
        .agg(F.min(turn_role).alias("first"), F.max(turn_role).alias("last"))
        .select(
            "key",
            (F.row_number().over(ordered_window) - 1).alias("segment"),
            F.count("*").over(conversation_window).alias("n_segments"),
            F.when(F.lag(last).over(ordered_window) == first, first).alias("open_role"),
            F.lead(first).over(ordered_window).eqNullSafe(last).alias("runs_on"),
        )
    )


def _merge_adjacent(turns: Column) -> Column:
    """Merge consecutive same-role turns of a sorted array into (``role``, ``texts``) messages."""

    def merge_turn(messages: Column, turn: Column) -> Column:
        last = F.try_element_at(messages, F.lit(-1))
        same_role = last["role"] == turn["role"]
        prefix = F.when(
            same_role, F.slice(messages, 1, F.size(messages) - 1)
        ).otherwise(messages)
        new_texts = F.array(turn["text"])
        texts = F.when(same_role, F.concat(last["texts"], new_texts)).otherwise(
            new_texts
        )
        return F.concat(
            prefix, F.array(F.struct(turn["role"].alias("role"), texts.alias("texts")))
        )

    initial = F.array().cast("array<struct<role: string, texts: array<string>>>")
    return F.aggregate(turns, initial, merge_turn)


def _make_message_renderer(
    template: ChatTemplate, trained_role: str
) -> Callable[[Column], Column]:
    """Return a function that renders a message as pieces with ``text`` and a ``trained`` flag."""

    def make_piece(text: Column, trained: Column | bool = False) -> Column:
        return F.struct(text.alias("text"), F.lit(trained).alias("trained"))

    def render_message(message: Column, index: Column) -> Column:
        needs_header = (index > 0) | F.col("open_role").isNull()
        needs_footer = (index < F.size("messages") - 1) | ~F.col("runs_on")
        header = template.heading(message["role"])
        footer = F.when(needs_footer, template.close_message).otherwise("")
        turns = F.transform(
            message["texts"],
            lambda text, i: F.array(
                make_piece(
                    F.when(needs_header & (i == 0), header).otherwise(
                        template.next_turn
                    )
                ),
                make_piece(template.escaped(text), message["role"] == trained_role),
            ),
        )
        return F.concat(F.flatten(turns), F.array(make_piece(footer)))

    return render_message


def _compute_loss_spans(pieces: Column) -> Column:
    def add_piece(state: Column, piece: Column) -> Column:
        length = F.length(piece["text"])
        span = F.array(
            F.struct(state["position"].alias("start"), length.alias("length"))
        )
        spans = F.when(piece["trained"], F.concat(state["spans"], span)).otherwise(
            state["spans"]
        )
        return F.struct(
            (state["position"] + length).alias("position"), spans.alias("spans")
        )

    empty_spans = F.array().cast("array<struct<start: int, length: int>>")
    initial = F.struct(F.lit(0).alias("position"), empty_spans.alias("spans"))
    return F.aggregate(pieces, initial, add_piece, lambda state: state["spans"])


def _split_on_literal(text: Column, delimiter: str) -> Column:
    return F.split(
        text, "".join(f"\\x{{{ord(character):x}}}" for character in delimiter)
    )
