"""Vectorised helpers for the text columns of Arrow batches.

The jobs of this package read texts inside ``mapInArrow``.  These functions
look at a text column as one run of UTF-8 bytes with offsets, so that words
are found and hashed with a few numpy passes instead of a loop over strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19  # small enough for the arrays made from it to stay in the processor's cache

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = b" \t\n\x0b\x0c\r"

_POWER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values, so that every bit depends on every other."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
           size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches into runs of rows with about ``size`` bytes of text each.

    A row is never divided: one longer text is a chunk of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, end - start)
            start = end


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after the other, and the offset of each (null: empty)."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    first, last = int(offsets[0]), int(offsets[-1])
    data = np.frombuffer(data, np.uint8)[first:last] if data is not None else np.zeros(0, np.uint8)
    return data, offsets.astype(np.int64) - first


def byte_set(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[np.frombuffer(members, np.uint8)] = True
    return table


def spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray,
          cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of each longest run of bytes outside ``separators``.

    Runs end with their text, and also before each position in ``cuts``.
    """
    if not len(data):
        return (np.zeros(0, np.int64),) * 3
    inside = ~separators[data]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    if cuts is not None:
        edges = np.concatenate([edges, cuts])
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    first[edges] = inside[edges]
    last[:-1] &= ~inside[1:]
    last[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return start, end, np.searchsorted(offsets, start, side="right") - 1


def _byte_codes(fold_case: bool) -> np.ndarray:
    codes = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
    if fold_case:
        codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    return codes


_CODES = {fold: _byte_codes(fold) for fold in (False, True)}


_known_powers: dict[np.uint64, np.ndarray] = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """The first n powers of ``base``, kept for the next call."""
    if len(_known_powers.get(base, ())) < n:
        factors = np.full(n + n // 8, base, np.uint64)
        factors[:1] = 1
        _known_powers[base] = np.multiply.accumulate(factors)
    return _known_powers[base][:n]


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; with ``fold_case``, A-Z counts as a-z.

    Equal bytes have equal hashes in every batch and on every machine.
    """
    terms = _CODES[fold_case][data]
    terms *= _powers(_POWER, len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(terms, out=total[1:])
    return mix((total[end] - total[start]) * _powers(_INVERSE, len(data) + 1)[start])


def take_ragged(values: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Concatenates ``values[s:s + n]`` for each pair of ``start`` and ``length``."""
    ends = np.cumsum(length)
    if not len(ends) or not ends[-1]:
        return values[:0]
    return values[np.arange(ends[-1]) + np.repeat(start - (ends - length), length)]


def order_by_text(text: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The order that sorts by text number, then by value; equal pairs come in any order."""
    order = np.argsort(values)
    # Numbers of 16 bits are sorted in linear time.
    short = text.astype(np.min_scalar_type(int(text.max(initial=0))))
    return order[np.argsort(short[order], kind="stable")]
