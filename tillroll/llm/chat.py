"""Formatting conversations as token sequences with a loss mask.

A turn is laid out as ``<turn>role</role>text</turn>``.  The three control
strings are reserved ids outside the vocabulary, spliced between separately
encoded segments, so no text can produce one.  Inside texts they are escaped
with a backslash, which keeps the sequence readable as a plain string too.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

CONTROLS = ("<turn>", "</role>", "</turn>")
LEARNED_ROLE = "assistant"

_TO_ESCAPE = re.compile("|".join(map(re.escape, ("\\", *CONTROLS))))
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)

FORMATTED = "conv_id long, ids binary, loss_mask binary"
REPORT = """conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long"""


def escape(text: str) -> str:
    return _TO_ESCAPE.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


class ChatTemplate:
    """Turns conversations into ids and back, under a lossless byte-level vocabulary."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        first = max(self.tokenizer.get_vocab(with_added_tokens=True).values()) + 1
        self.open, self.middle, self.close = self.reserved = range(first, first + 3)

    def encode(self, turns: Iterable[tuple[str, str]]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a conversation, and a mask that is 1 on the texts to learn."""
        turns = list(turns)
        texts = [escape(part) for turn in turns for part in turn]
        encoded = [e.ids for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]
        ids: list[int] = []
        edges: list[tuple[int, int]] = []
        for (role, _), role_ids, text_ids in zip(turns, encoded[::2], encoded[1::2], strict=True):
            ids += [self.open, *role_ids, self.middle]
            if role == LEARNED_ROLE:
                edges.append((len(ids), len(ids) + len(text_ids)))
            ids += [*text_ids, self.close]
        change = np.zeros(len(ids) + 1, np.int64)
        for start, end in edges:
            change[start] += 1
            change[end] -= 1
        return np.array(ids, np.uint32), np.cumsum(change[:-1]).astype(np.uint8)

    def text(self, ids: np.ndarray) -> str:
        """A stretch of ids as a plain string, with control strings where the reserved ids are."""
        at = np.flatnonzero(ids >= self.open)
        pieces = np.split(ids, at)
        out = [self.tokenizer.decode(pieces[0].tolist(), skip_special_tokens=False)]
        for piece in pieces[1:]:
            out += [CONTROLS[piece[0] - self.open], self.tokenizer.decode(piece[1:].tolist(), skip_special_tokens=False)]
        return "".join(out)

    def decode(self, ids: np.ndarray) -> list[tuple[str, str]]:
        """The turns of a formatted conversation, unescaped."""
        turns = []
        for turn in np.split(ids, np.flatnonzero(ids == self.open))[1:]:
            middle = int(np.flatnonzero(turn == self.middle)[0])
            turns.append((unescape(self.text(turn[1:middle])), unescape(self.text(turn[middle + 1:-1]))))
        return turns


_templates: dict[str, ChatTemplate] = {}


def _template(vocabulary: str) -> ChatTemplate:
    """The template of this worker process, kept from task to task."""
    if vocabulary not in _templates:
        _templates.clear()
        _templates[vocabulary] = ChatTemplate(vocabulary)
    return _templates[vocabulary]


def _broadcast_file(conversations: DataFrame, path: str):
    with open(path, encoding="utf-8") as file:
        return conversations.sparkSession.sparkContext.broadcast(file.read())


def format_conversations(conversations: DataFrame, vocabulary_path: str) -> DataFrame:
    """One row per conversation: ``conv_id``, ``ids`` and ``loss_mask``.

    ``ids`` are unsigned 32-bit little-endian, ``loss_mask`` has a byte for
    each.  Turns follow their number, then role and text, nulls first; null
    roles and texts are empty; repeated rows are repeated turns; rows without
    a ``conv_id`` form one conversation; an empty table gives no rows; other
    columns are not read.  A task holds one conversation at a time.
    """
    vocabulary = _broadcast_file(conversations, vocabulary_path)

    def turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True)

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = _template(vocabulary.value)
        for conv_id, rows in groupby(turns(batches), key=lambda row: row[0]):
            ids, mask = template.encode((role or "", text or "") for _, role, text in rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array([conv_id], pa.int64()), pa.array([ids.astype("<u4").tobytes()]), pa.array([mask.tobytes()])],
                ["conv_id", "ids", "loss_mask"])

    order = ["conv_id", "turn", "role", "text"]
    return (conversations.select(F.col("conv_id").cast("long"), "turn", F.col("role").cast("string"),
                                 F.col("text").cast("string"))
            .repartition("conv_id").sortWithinPartitions(*order).mapInArrow(lay_out, FORMATTED))


def formatting_report(formatted: DataFrame, vocabulary_path: str) -> DataFrame:
    """Reads formatted conversations back: digests of their turns and of what is learned.

    ``turns_sha256`` covers role, line feed, text and line feed of each turn,
    ``loss_sha256`` and ``loss_chars`` the unescaped text under the loss mask,
    ``formatted_chars`` the whole sequence as a string.
    """
    vocabulary = _broadcast_file(formatted, vocabulary_path)

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = _template(vocabulary.value)
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                ids, mask = np.frombuffer(row["ids"], "<u4"), np.frombuffer(row["loss_mask"], np.uint8)
                turns = template.decode(ids)
                learned = "".join(unescape(template.text(part[part_mask == 1])) for part, part_mask in zip(
                    *(np.split(x, np.flatnonzero(ids == template.open)) for x in (ids, mask)), strict=True))
                rows.append({
                    "conv_id": row["conv_id"], "n_turns": len(turns),
                    "turns_sha256": digest("".join(f"{role}\n{text}\n" for role, text in turns)),
                    "loss_chars": len(learned), "loss_sha256": digest(learned),
                    "formatted_chars": len(template.text(ids))})
            if rows:
                yield pa.RecordBatch.from_pylist(rows, pa.schema([
                    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                    ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]))

    return formatted.mapInArrow(read, REPORT)
