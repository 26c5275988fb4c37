"""Chat transcripts as training text, with a mask of what the model should learn.

A declarative template says which role may follow which, how a turn is marked, and whose
texts are learned.  A finite-state machine walks each conversation's turns in order: its
state is the last role, it checks that the next role may follow, and it emits the turn as
segments, each with a loss flag.  Control strings inside texts are escaped, so no text can
open or close a turn, and formatted text can be read back exactly.

Conversations are sorted within tasks and handled turn by turn, so one with very many
turns needs no more memory than a short one.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm.texts import slices
from meridian.session import share_package

START = "start"


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written.  ``next_roles`` holds the allowed successors of each state."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    learned_roles: frozenset[str] = frozenset({"assistant"})
    next_roles: dict[str, frozenset[str]] = field(default_factory=lambda: {
        START: frozenset({"system", "user"}), "system": frozenset({"user"}),
        "user": frozenset({"assistant"}), "assistant": frozenset({"user"})})

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """A turn as (text, learned) segments."""
        return [(self.opening + escape(role).replace("\n", "\\n") + self.after_role, False),
                (escape(text), role in self.learned_roles), (self.closing, False)]

    def read(self, formatted: str) -> list[tuple[str, str]]:
        """The (role, text) turns of formatted text."""
        turns = []
        for turn in formatted.split(self.opening)[1:]:
            role, _, text = turn.removesuffix(self.closing).partition(self.after_role)
            turns.append((unescape(role), unescape(text)))
        return turns


def escape(text: str) -> str:
    """Break up every ``<|``, which begins all control strings; backslashes are doubled."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text) if "\\" in text else text


SEGMENTS = pa.list_(pa.struct([("text", pa.string()), ("learned", pa.bool_())]))


def format_turns(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Every turn as segments with loss flags, in order within its conversation.

    Reads conv_id, turn, role and text; null roles and texts count as empty, and other
    columns are ignored.  Turns with the same or no number follow in the order of role and
    text, those without a number last.  Returns one row per turn: conv_id, in_order
    (whether its role may follow the one before) and segments (text, learned).  Rows of one
    conversation are consecutive and in one partition.
    """
    share_package(conversations.sparkSession)
    text = F.coalesce("text", F.lit("")).alias("text")
    turns = (conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text)
             .repartition("conv_id")
             .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "role", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, state = object(), START
        for batch in batches:
            for part in slices(batch, "text"):
                allowed, segments = [], []
                for own, role, content in zip(*(part.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                    if own != conversation:
                        conversation, state = own, START
                    allowed.append(role in template.next_roles.get(state, ()))
                    segments.append([{"text": t, "learned": f} for t, f in template.segments(role, content)])
                    state = role
                yield pa.RecordBatch.from_arrays(
                    [part.column("conv_id"), pa.array(allowed, pa.bool_()), pa.array(segments, SEGMENTS)],
                    ["conv_id", "in_order", "segments"])

    key = turns.schema["conv_id"].dataType.simpleString()
    return turns.mapInArrow(run, f"conv_id {key}, in_order boolean, segments array<struct<text: string, learned: boolean>>")


class _Summary:
    """Digests of one conversation, fed turn by turn."""

    def __init__(self, conversation):
        self.conversation = conversation
        self.turns = self.learned = self.formatted = 0
        self.in_order = True
        self.all_text, self.learned_text = hashlib.sha256(), hashlib.sha256()

    def add(self, in_order: bool, segments: Iterable[dict], template: ChatTemplate) -> None:
        whole = "".join(s["text"] for s in segments)
        for role, text in template.read(whole):
            self.turns += 1
            self.all_text.update(f"{role}\n{text}\n".encode())
        for text in (unescape(s["text"]) for s in segments if s["learned"]):
            self.learned += len(text)
            self.learned_text.update(text.encode())
        self.formatted += len(whole)
        self.in_order &= in_order

    def row(self) -> tuple:
        return (self.conversation, self.turns, self.all_text.hexdigest(), self.learned,
                self.learned_text.hexdigest(), self.formatted, self.in_order)


def summarise(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Read formatted turns back and describe each conversation.

    Takes the result of ``format_turns`` and returns one row per conversation: conv_id,
    n_turns, turns_sha256 (of role, newline, text, newline per turn), loss_chars and
    loss_sha256 (of the learned texts, unescaped, without anything between them),
    formatted_chars and in_order (whether every role was allowed).  The digests run over a
    conversation's text in order, so they are updated turn by turn.
    """
    key = formatted.schema["conv_id"].dataType
    schema = (f"conv_id {key.simpleString()}, n_turns bigint, turns_sha256 string, loss_chars bigint, "
              "loss_sha256 string, formatted_chars bigint, in_order boolean")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done, kind = [], batch.schema.field("conv_id").type
            for conversation, in_order, segments in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or conversation != current.conversation:
                    if current is not None:
                        done.append(current.row())
                    current = _Summary(conversation)
                current.add(in_order, segments, template)
            yield _rows(done, kind)
        if current is not None:
            yield _rows([current.row()], kind)

    return formatted.mapInArrow(run, schema)


def _rows(rows: list[tuple], key: pa.DataType) -> pa.RecordBatch:
    kinds = [key, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"]
    columns = list(zip(*rows)) or [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)
