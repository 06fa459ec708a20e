"""Chat transcripts laid out by a declarative template, with a loss flag per text segment, and read back again."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame

#: Segments collected before they leave a task as one batch.
SEGMENTS_AT_ONCE = 4096


@dataclass(frozen=True)
class ChatTemplate:
    """Markers around each role's turns, the roles that may follow each role, and the roles whose text is trained on.

    `follows` is the transition table of a finite-state machine whose state is the last turn's role, "" at the start.
    Roles without markers of their own are spelled out between the `named` markers. Control strings inside texts are
    escaped, so the layout can always be taken apart again.
    """

    markers: dict[str, tuple[str, str]] = field(
        default_factory=lambda: {"system": ("[SYS]", "[/SYS]"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
    )
    named: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    follows: dict[str, frozenset[str]] = field(
        default_factory=lambda: {
            "": frozenset({"system", "user"}),
            "system": frozenset({"user"}),
            "user": frozenset({"assistant"}),
            "assistant": frozenset({"user"}),
        }
    )
    trained: frozenset[str] = frozenset({"assistant"})

    def __post_init__(self):
        firsts = {c[0] for c in self.control_strings} | {"\\"}
        if any(first in c[1:] for c in self.control_strings for first in firsts):
            raise ValueError("the first character of a control string may not occur later in one")

    @cached_property
    def control_strings(self) -> list[str]:
        return [*(m for pair in self.markers.values() for m in pair), *self.named]

    @cached_property
    def to_escape(self) -> re.Pattern:
        return re.compile("|".join([r"\\", *(re.escape(c[0]) + f"(?={re.escape(c[1:])})" for c in self.control_strings)]))

    def escape(self, text: str) -> str:
        """Replace each backslash and the first character of each control string by its code point: `\\5b;`."""
        return self.to_escape.sub(lambda found: f"\\{ord(found[0]):x};", text)

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\([0-9a-f]+);", lambda found: chr(int(found[1], 16)), text)

    def lay_out(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The segments of one turn, each with its loss flag."""
        opening, closing = self.markers.get(role) or (self.named[0] + self.escape(role) + self.named[1], self.named[2])
        return [(opening, False), (self.escape(text), role in self.trained), (closing, False)]

    def take_apart(self, turn: str) -> tuple[str, str]:
        """Role and text of one laid-out turn."""
        for role, (opening, closing) in self.markers.items():
            if turn.startswith(opening):
                return role, self.unescape(turn[len(opening) : -len(closing)])
        role, _, text = turn[len(self.named[0]) : -len(self.named[2])].partition(self.named[1])
        return self.unescape(role), self.unescape(text)

    def closes(self, segment: str) -> bool:
        """Whether a segment ends a turn; escaped text never does."""
        return segment == self.named[2] or any(segment == closing for _, closing in self.markers.values())


SEGMENTS = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("segment", pa.string()), ("loss", pa.bool_()), ("in_order", pa.bool_())])
DIGESTS = pa.schema([
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
    ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("valid_order", pa.bool_()),
])


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    waiting = []
    for row in rows:
        waiting.append(row)
        if len(waiting) == SEGMENTS_AT_ONCE:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting), schema)], schema=schema)
            waiting = []
    if waiting:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting), schema)], schema=schema)


def format_chats(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """The laid-out text of every conversation in `turns` (conv_id, turn, role, text), one row per segment.

    Returns conv_id, part (position in the conversation, from 0), segment, loss (whether the segment is trained on)
    and in_order (whether the turn's role may follow the one before). Rows with one conv_id lie together and in
    order. Turns are ordered by turn, then role and text, so ties have a fixed order; repeated rows are turns of their
    own; null roles and texts count as empty; turns without conv_id form one conversation; an empty table gives none.
    Turns stream through the task, so a conversation may be longer than memory.
    """
    template = template or ChatTemplate()

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def segments():
            conversation, part, state = None, -1, ""
            for conv_id, role, text in rows_of(batches):
                if part < 0 or conv_id != conversation:
                    conversation, part, state = conv_id, 0, ""
                role = role or ""
                in_order = role in template.follows.get(state, ())
                state = role
                for segment, loss in template.lay_out(role, text or ""):
                    yield conv_id, part, segment, loss, in_order
                    part += 1

        return in_batches(segments(), SEGMENTS)

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(lay_out, "conv_id bigint, part bigint, segment string, loss boolean, in_order boolean")


def read_back(segments: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per conversation with digests of what its laid-out text says, from the output of `format_chats`.

    turns_sha256 covers role, line break, text and line break of every turn; loss_sha256 all unescaped text under the
    loss flag; loss_chars and formatted_chars count code points; valid_order says whether every turn was in order.
    """
    template = template or ChatTemplate()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def conversations():
            conversation = None
            for conv_id, part, segment, loss, in_order in rows_of(batches):
                if part == 0:
                    if conversation:
                        yield result()
                    conversation, turn = (conv_id,), []
                    n_turns = loss_chars = chars = 0
                    turns_hash, loss_hash, valid = hashlib.sha256(), hashlib.sha256(), True
                chars += len(segment)
                valid &= in_order
                if loss:
                    trained = template.unescape(segment)
                    loss_chars += len(trained)
                    loss_hash.update(trained.encode())
                turn.append(segment)
                if template.closes(segment):
                    role, text = template.take_apart("".join(turn))
                    turns_hash.update(f"{role}\n{text}\n".encode())
                    n_turns, turn = n_turns + 1, []

                def result():
                    return (*conversation, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), chars, valid)

            if conversation:
                yield result()

        return in_batches(conversations(), DIGESTS)

    return segments.mapInArrow(
        digest,
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint, valid_order boolean",
    )
