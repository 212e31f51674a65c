"""Chat conversations as training sequences that hold shared first turns only once.

A sequence packs neighbouring conversations of the prefix tree, depth first. Each
turn is a segment. It follows its parent segment in position, not in place, and its
tokens attend to the intervals of its ancestors beside the earlier tokens of its own.
A conversation so sees exactly the tokens and positions that it would have alone.

The template marks a user's turn as ``[INST]text[/INST]``, the assistant's as
``text</s>`` and any other as ``[ROLE]role[/ROLE]text</s>``. A backslash behind the
first character breaks up such marks inside texts. Marks that held backslashes
already get one more, so reading can take exactly one away.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answerscope.llm.turns import ID_BYTES, key_of, with_turn_ids

# A sequence is complete once another conversation would make it longer than this. Only the
# turns that the next conversation shares with it are then written again.
SEQUENCE_TOKENS = 1 << 16
MARKS = r"(?:/s>|/?(?:INST|ROLE)\])"
PLAIN_MARK = re.compile(rf"([<\[])(\\*{MARKS})")
BROKEN_MARK = re.compile(rf"([<\[])\\(\\*{MARKS})")
TURN = re.compile(r"\[INST\](?P<user>.*?)\[/INST\]|(?:\[ROLE\](?P<role>.*?)\[/ROLE\])?(?P<text>.*?)</s>", re.DOTALL)
SEQUENCE = (
    "tokens array<int>, position_ids array<int>, segments array<struct<parent: int, begin: int, end: int, loss_begin: int, "
    "loss_end: int, attends: array<struct<begin: int, end: int>>>>, conversations array<struct<conv_id: long, segment: int>>"
)
_INTERVAL = pa.struct([("begin", pa.int32()), ("end", pa.int32())])
_SCHEMA = pa.schema({
    "tokens": pa.list_(pa.int32()), "position_ids": pa.list_(pa.int32()),
    "segments": pa.list_(pa.struct([*((c, pa.int32()) for c in ("parent", "begin", "end", "loss_begin", "loss_end")),
                                    ("attends", pa.list_(_INTERVAL))])),
    "conversations": pa.list_(pa.struct([("conv_id", pa.int64()), ("segment", pa.int32())])),
})


def escaped(text: str) -> str:
    return PLAIN_MARK.sub(r"\1\\\2", text)


def unescaped(text: str) -> str:
    return BROKEN_MARK.sub(r"\1\2", text)


def formatted(role: str, text: str) -> tuple[str, str, str]:
    """A turn in the template: what comes before its text, the text, and what ends it."""
    if role == "user":
        return "[INST]", escaped(text), "[/INST]"
    return "" if role == "assistant" else f"[ROLE]{escaped(role)}[/ROLE]", escaped(text), "</s>"


def turns_of(conversation: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation."""
    turns = []
    for turn in TURN.finditer(conversation):
        user, role, text = turn.group("user", "role", "text")
        role = "user" if user is not None else "assistant" if role is None else unescaped(role)
        turns.append((role, unescaped(text if user is None else user)))
    return turns


def code_points(text: str) -> np.ndarray:
    """Each character as a token of its own."""
    return np.frombuffer(text.encode("utf-32-le"), "<i4")


def from_code_points(tokens: np.ndarray) -> str:
    return np.asarray(tokens, "<i4").tobytes().decode("utf-32-le")


class Sequences:
    """Conversations in tree order, packed into one training sequence after another."""

    def __init__(self, encode: Callable[[str], Sequence[int]], most: int):
        self.encode, self.most = encode, most
        self._clear()

    def _clear(self) -> None:
        self.tokens: list[np.ndarray] = []
        self.positions: list[np.ndarray] = []
        self.segments: list[dict] = []
        self.conversations: list[dict] = []
        self.path: list[tuple[bytes, int, int]] = []  # turn id, segment and next position from the first turn on
        self.size = 0

    def add(self, conv_id: int, ids: list[bytes], turns: list[dict]) -> Iterator[pa.RecordBatch]:
        """Add a conversation; yield the sequence before it if that is complete."""
        shared = next((i for i, (known, new) in enumerate(zip(self.path, ids)) if known[0] != new), min(len(self.path), len(ids)))
        added = [self._encoded(**turn) for turn in turns[shared:]]
        # Each member counts as well, so that many equal conversations fill sequences too.
        if self.size + sum(len(tokens) for tokens, _, _ in added) >= self.most and self.size:
            yield self.finished()
            added = [self._encoded(**turn) for turn in turns[:shared]] + added
            shared = 0
        del self.path[shared:]
        for turn_id, turn in zip(ids[shared:], added):
            self._append(turn_id, *turn)
        self.conversations.append({"conv_id": conv_id, "segment": self.path[-1][1]})
        self.size += 1

    def _encoded(self, role: str, text: str) -> tuple[np.ndarray, int, int]:
        """Tokens of a turn, and where its trained text begins and ends."""
        before, inside, after = (np.asarray(self.encode(part), np.int32) for part in formatted(role, text))
        trained = len(inside) if role == "assistant" else 0
        return np.concatenate([before, inside, after]), len(before), len(before) + trained

    def _append(self, turn_id: bytes, tokens: np.ndarray, loss_begin: int, loss_end: int) -> None:
        _, parent, position = self.path[-1] if self.path else (b"", -1, 0)
        attends = []
        if self.path:
            above = self.segments[parent]
            attends = above["attends"] + [{"begin": above["begin"], "end": above["end"]}]
            if len(attends) > 1 and attends[-2]["end"] == attends[-1]["begin"]:
                attends[-2:] = [{"begin": attends[-2]["begin"], "end": attends[-1]["end"]}]
        begin = self.segments[-1]["end"] if self.segments else 0
        self.path.append((turn_id, len(self.segments), position + len(tokens)))
        self.segments.append({"parent": parent, "begin": begin, "end": begin + len(tokens), "loss_begin": begin + loss_begin,
                              "loss_end": begin + loss_end, "attends": attends})
        self.tokens.append(tokens)
        self.positions.append(np.arange(position, position + len(tokens), dtype=np.int32))
        self.size += len(tokens)

    def finished(self) -> pa.RecordBatch:
        row = {"tokens": np.concatenate(self.tokens), "position_ids": np.concatenate(self.positions),
               "segments": self.segments, "conversations": self.conversations}
        self._clear()
        return pa.RecordBatch.from_pylist([row], _SCHEMA)


def training_sequences(turns: DataFrame, encode: Callable[[str], Sequence[int]] = code_points,
                       sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """All conversations of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), packed into sequences.

    A conversation's turns go by ``turn``, null first, then role and text. A null role or
    text is empty; rows without a conversation are ignored, as are other columns. ``encode``
    turns text into token ids; marks and texts are encoded apart. A sequence has about
    ``sequence_tokens`` tokens at most, or one longer conversation. Equal conversations
    share all their segments. An empty table gives no sequence.

    Columns:

    - ``tokens`` and, for each of them, ``position_ids``.
    - ``segments``: one per turn, from ``begin`` to before ``end``. It continues segment
      ``parent`` (-1: none) and attends to the intervals ``attends``. Tokens from ``loss_begin`` to before
      ``loss_end`` are trained: the assistant's texts.
    - ``conversations``: each ``conv_id`` and the ``segment`` of its last turn.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = Sequences(encode, sequence_tokens)
        for batch in batches:
            for row in range(batch.num_rows):
                conv_id, key, said = (column[row].as_py() for column in batch.columns)
                yield from sequences.add(conv_id, [key[i:i + ID_BYTES] for i in range(0, len(key), ID_BYTES)], said)
        if sequences.size:
            yield sequences.finished()

    said = with_turn_ids(turns.where("conv_id is not null")).groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", "id"))).alias("said"))
    keyed = said.select("conv_id", key_of(F.col("said.id")).alias("key"),
                        F.transform("said", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("said"))
    # Ranges over the id as well: neither a common first turn nor a common conversation fills one task.
    return keyed.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").mapInArrow(pack, SEQUENCE)


def read_conversations(sequences: DataFrame, decode: Callable[[np.ndarray], str] = from_code_points) -> DataFrame:
    """The conversations of ``training_sequences``, read back from tokens and segments.

    ``conv_id``; ``formatted``, the tokens that its last turn sees, as text; ``turns``
    (role, text); and ``trained``, the trained texts joined without a break.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tokens, segments, conversations in zip(*(batch.column(c) for c in ("tokens", "segments", "conversations"))):
                tokens, segments = tokens.values.to_numpy(), segments.as_py()
                rows = []
                for conversation in conversations.as_py():
                    path, at = [], conversation["segment"]
                    while at >= 0:
                        path.append(segments[at])
                        at = path[-1]["parent"]
                    text = decode(np.concatenate([tokens[s["begin"]:s["end"]] for s in reversed(path)]))
                    trained = "".join(unescaped(decode(tokens[s["loss_begin"]:s["loss_end"]])) for s in reversed(path))
                    rows.append({"conv_id": conversation["conv_id"], "formatted": text, "trained": trained,
                                 "turns": [{"role": role, "text": said} for role, said in turns_of(text)]})
                yield pa.RecordBatch.from_pylist(rows, pa.schema({
                    "conv_id": pa.int64(), "formatted": pa.string(), "trained": pa.string(),
                    "turns": pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))}))

    return sequences.mapInArrow(read, "conv_id long, formatted string, trained string, turns array<struct<role: string, text: string>>")
