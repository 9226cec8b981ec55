"""Removing passages that repeat across documents, found with suffix arrays.

Equal stretches of 50 bytes must meet in one task without any task seeing all
text.  Each stretch is therefore sent where its anchor goes: the stretch of 24
bytes in it with the smallest hash.  Neighbouring stretches mostly share their
anchor and travel as one segment, and only anchors found in different texts
travel at all.

A task builds the Burrows-Wheeler transform of its segments column by column:
each round puts one more symbol in front of every segment's suffix, which
re-sorts the transform by a single stable pass and raises the common prefixes
by one.  In the end, equal stretches are neighbours whose common prefix is 50
or longer.

Where very many texts share a passage, one anchor would bring a segment of
each to one task.  The stretches with such an anchor are dealt by their own
hashes instead, and only the smallest document of each chunk of texts travels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.components import stored
from tillroll.llm.text import chunks, mix, take_ragged, utf8
from tillroll.sources.tables import table_path

LENGTH = 50  # bytes of a repeated stretch
ANCHOR = 24
LONGEST_SEGMENT = LENGTH + 2 * (LENGTH - ANCHOR)

BUCKET_BYTES = 8 << 20  # of text, for which one task compares anchors and segments
SORTED_BYTES = 1 << 16  # of segments sorted at once, so that they stay in the processor's cache
COMMON = SORTED_BYTES // LONGEST_SEGMENT  # occurrences of an anchor from which its segments may not fit there
BROADCAST_IDS = 1 << 20


def _hashes(data: np.ndarray, size: int = ANCHOR) -> np.ndarray:
    """Hashes of the stretches of ``size`` bytes from each position on."""
    hashes = np.zeros(max(0, len(data) - size + 1), np.uint64)
    for at in sorted({*range(0, size - 7, 8), size - 8}):
        hashes ^= np.ndarray(len(hashes), "<u8", data, at, (1,))
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    return mix(hashes)


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring stretches with the same anchor.

    For each run: its text, the anchor's hash, and the positions of its first
    and last stretch in ``data``.
    """
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none.view(np.uint64), none, none
    least = _hashes(data)
    span, wanted = 1, LENGTH - ANCHOR + 1
    while span < wanted:  # the smallest hash within a growing span
        step = min(span, wanted - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(least)]
    inside = np.flatnonzero(np.arange(len(least)) + LENGTH <= offsets[text + 1])
    least, text = least[inside], text[inside]
    new = np.ones(len(inside), bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
    number = np.cumsum(new) - 1
    begin = np.flatnonzero(new)
    # In monotonous text an anchor goes on and on: cut such runs.
    new |= (np.arange(len(inside)) - begin[number]) % (LONGEST_SEGMENT - LENGTH + 1) == 0 if len(inside) else False
    begin = np.flatnonzero(new)
    return text[begin], least[begin], inside[begin], inside[np.append(begin[1:], len(inside)) - 1] if len(begin) else none


def least_between(values: np.ndarray, first: np.ndarray, last: np.ndarray, logs: np.ndarray) -> np.ndarray:
    """The smallest of ``values[first..last]`` for each pair; ``logs`` holds the binary logarithms, rounded down."""
    level = logs[last - first + 1]
    # Row k has the smallest of 2 ** k values from each position on: two such spans cover any range.
    spans = np.empty((int(level.max()) + 1, len(values)), np.uint8)
    spans[0] = values
    for k in range(1, len(spans)):
        step = 1 << (k - 1)
        np.minimum(spans[k - 1, :-step], spans[k - 1, step:], out=spans[k, :-step])
    flat, row = spans.ravel(), level * np.int64(len(values))
    return np.minimum(flat[row + first], flat[row + last + 1 - (np.int64(1) << level)])


def sort_suffixes(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All suffixes of the segments, sorted: segment, position in it, and common prefix with the one before.

    ``before`` is the Burrows-Wheeler transform so far: the symbol in front of
    each suffix, 0 in front of a whole segment.
    """
    ends = np.cumsum(length + 1)
    text = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)  # a 0, then the segment; UTF-8 has no byte 255
    text[take_ragged(np.arange(len(text)), ends - length, length)] = take_ragged(data, start, length) + np.uint8(1)
    empty, none = ends.astype(np.int32), np.zeros(len(ends), np.uint8)
    suffix, common = empty, none
    logs = np.zeros(len(text) + 1, np.uint8)
    for power in range(1, len(logs).bit_length()):
        logs[1 << power:] = power
    for _ in range(int(length.max(initial=0))):
        # The next column: every suffix that is not a whole segment gets the symbol in front of it.
        before = text[suffix - 1]
        order = np.argsort(before, kind="stable")[np.count_nonzero(before == 0):]
        symbol = before[order]
        # Two new neighbours with the same first symbol share one more than all that lay between them.
        same = np.flatnonzero(symbol[1:] == symbol[:-1]) + 1
        raised = np.zeros(len(order), np.uint8)
        if len(same):
            raised[same] = np.minimum(least_between(common, order[same - 1] + 1, order[same], logs), 254) + 1
        # The empty suffixes come first again.
        suffix, common = np.concatenate([empty, suffix[order] - 1]), np.concatenate([none, raised])
    segment = np.searchsorted(ends, suffix)
    return segment, suffix - (ends - length)[segment], common


def repeated_stretches(data: np.ndarray, start: np.ndarray, length: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Segment and position of each stretch that a smaller owner has too."""
    segment, position, common = sort_suffixes(data, start, length)
    whole = np.flatnonzero(length[segment] - position >= LENGTH)
    if not len(whole):
        return whole, whole
    # Shorter suffixes may lie between two of these: the least common prefix on the way counts.
    shared = np.minimum.reduceat(np.append(common, np.uint8(0)), whole + 1)[:-1]
    first = np.flatnonzero(np.append(True, shared < LENGTH))
    least = np.minimum.reduceat(owner[segment[whole]], first)
    again = owner[segment[whole]] > np.repeat(least, np.diff(np.append(first, len(whole))))
    return segment[whole[again]], position[whole[again]]


def may_repeat(data: np.ndarray, start: np.ndarray, length: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Which segments may share more than their anchor with another one that has it too.

    A shared stretch reaches beyond the anchor by half of what is left, or
    more, on one side.  Segments without another that agrees on either side
    need no sorting.
    """
    side = (LENGTH - ANCHOR) // 2
    # A margin on both sides, so that the bytes next to each anchor can be read.
    text = np.concatenate([np.zeros(side, np.uint8), take_ragged(data, start, length), np.zeros(side + ANCHOR, np.uint8)])
    end = np.cumsum(length) + side
    segment = np.repeat(np.arange(len(length)), length)
    at = np.flatnonzero(_hashes(text)[side:side + len(segment)] == anchor.view(np.uint64)[segment]) + side
    at = at[at + ANCHOR <= end[segment[at - side]]]
    segment = segment[at - side]
    anchor = anchor.view(np.uint64)[segment]
    again = np.zeros(len(length), bool)
    for first, inside in ((at - side, at - side >= (end - length)[segment]), (at + ANCHOR, at + ANCHOR + side <= end[segment])):
        code = anchor[inside]
        for i in range(side):
            code = mix(code ^ text[first[inside] + i])
        # An anchor that a segment has twice may also agree with itself, which only costs time.
        _, number, times = np.unique(code, return_inverse=True, return_counts=True)
        again[segment[inside][times[number] > 1]] = True
    return again


def _shared_anchors(texts: DataFrame, buckets: int) -> DataFrame:
    """``text_id`` and ``anchor`` for the anchors of each text that another text has too.

    ``common`` tells whether the anchor occurs more than ``COMMON`` times.
    """
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # equal texts of this partition
        for batch in chunks(batches):
            ids = batch.column("text_id").to_numpy()
            fresh = [i for i, t in enumerate(ids.tolist()) if not (t in seen or seen.add(t))]
            batch = batch.take(pa.array(fresh, pa.int64()))
            ids = ids[fresh]
            text, anchor, _, _ = anchors(*utf8(batch.column("text")))
            bucket = (anchor % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            text, anchor, bucket = text[order], anchor[order], bucket[order]
            found, begin = np.unique(bucket, return_index=True)
            parts = list(zip(begin, np.append(begin[1:], len(bucket)), strict=True))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found), pa.array([anchor[a:b].tobytes() for a, b in parts], pa.binary()),
                 pa.array([ids[text[a:b]].tobytes() for a, b in parts], pa.binary())], ["bucket", "anchors", "texts"])

    def compare(table: pa.Table) -> pa.Table:
        anchor = np.frombuffer(b"".join(table["anchors"].to_pylist()), np.int64)
        text = np.frombuffer(b"".join(table["texts"].to_pylist()), np.int64)
        order = np.lexsort((text, anchor))
        anchor, text = anchor[order], text[order]
        first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
        last = np.append(first[1:], len(anchor)) - 1
        times = last - first + 1
        common = np.repeat(times > COMMON, times)
        shared = np.repeat(text[first] != text[last], times)
        shared[1:] &= (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])  # once for each text
        return pa.table([pa.array(x[shared]) for x in (text, anchor, common)], ["text_id", "anchor", "common"])

    return (texts.select("text_id", "text").mapInArrow(collect, "bucket long, anchors binary, texts binary")
            .groupBy("bucket").applyInArrow(compare, "text_id long, anchor long, common boolean"))


def _asked_runs(batch: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The runs of ``anchors`` whose anchor is among those in the text's column ``anchors``."""
    text, anchor, first, last = anchors(data, offsets)
    wanted = batch.column("anchors")
    keys = wanted.flatten().to_numpy().view(np.uint64)
    owner = np.repeat(np.arange(len(wanted)), np.diff(wanted.offsets.to_numpy()))
    # An anchor counts only in a text for which it was asked.
    take = np.isin(mix(anchor ^ mix(text.astype(np.uint64))), mix(keys ^ mix(owner.astype(np.uint64))))
    return text[take], anchor[take], first[take], last[take]


def _segments(texts: DataFrame, buckets: int) -> DataFrame:
    """The segments of ``texts`` (``doc_id``, ``text``, ``anchors``) that lie around the given anchors."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            data, offsets = utf8(batch.column("text"))
            text, anchor, first, last = _asked_runs(batch, data, offsets)
            bucket = (anchor % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            text, bucket, anchor, first, length = text[order], bucket[order], anchor[order], first[order], (last - first + LENGTH)[order]
            found, begin = np.unique(bucket, return_index=True)
            rows = []
            for number, a, b in zip(found.tolist(), begin, np.append(begin[1:], len(bucket)), strict=True):
                rows.append((number, take_ragged(data, first[a:b], length[a:b]).tobytes(), length[a:b].astype(np.int64).tobytes(),
                             batch.column("doc_id").to_numpy()[text[a:b]].tobytes(), (first[a:b] - offsets[text[a:b]]).tobytes(),
                             anchor[a:b].tobytes()))
            if rows:
                number, *binary = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(number, pa.int64()), *(pa.array(x, pa.binary()) for x in binary)],
                                                 ["bucket", "bytes", "lengths", "owners", "starts", "anchors"])

    return texts.mapInArrow(cut, "bucket long, bytes binary, lengths binary, owners binary, starts binary, anchors binary")


def _joined(doc_id: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.Table:
    """``doc_id``, ``start`` and ``end`` of stretches, those that follow each other as one."""
    order = np.lexsort((begin, doc_id))
    doc_id, begin, end = doc_id[order], begin[order], end[order]
    new = np.ones(len(order), bool)
    new[1:] = (doc_id[1:] != doc_id[:-1]) | (begin[1:] > begin[:-1] + 1)
    at = np.flatnonzero(new)
    return pa.table({"doc_id": doc_id[at], "start": begin[at], "end": np.maximum.reduceat(end, at) if len(at) else end})


def _compare_segments(table: pa.Table) -> pa.Table:
    """Stretches of one bucket's segments that repeat one of a smaller document: ``doc_id``, ``start``, ``end``."""
    data = np.frombuffer(b"".join(table["bytes"].to_pylist()), np.uint8)
    length, owner, place, anchor = (np.frombuffer(b"".join(table[c].to_pylist()), np.int64)
                                    for c in ("lengths", "owners", "starts", "anchors"))
    start = np.cumsum(length) - length
    # Equal segments are sorted once, for the smallest document that has them.
    raw = data.tobytes()
    numbers: dict[bytes, int] = {}
    same = np.fromiter((numbers.setdefault(raw[a:b], len(numbers)) for a, b in zip(start.tolist(), (start + length).tolist(), strict=True)),
                       np.int64, len(start))
    order = np.lexsort((owner, same))
    first = order[np.append(True, same[order][1:] != same[order][:-1])] if len(order) else order
    # Only segments with the same anchor can share a stretch; those alone with theirs need no sorting.
    _, number, times = np.unique(anchor[first], return_inverse=True, return_counts=True)
    several = np.argsort(number, kind="stable")
    several = several[times[number[several]] > 1]
    several = several[may_repeat(data, *(x[first[several]] for x in (start, length, anchor)))]
    block = np.cumsum(length[first[several]]) // SORTED_BYTES
    block = block[np.searchsorted(number[several], number[several])]  # an anchor's segments stay together
    found = []
    for part in np.split(several, np.flatnonzero(np.diff(block)) + 1):
        segment, position = repeated_stretches(data, *(x[first[part]] for x in (start, length, owner)))
        found.append((part[segment], position))
    segment, position = map(np.concatenate, zip(*found, strict=True))
    # What was found holds wherever that document has the segment; larger documents repeat all of it.
    position = position[np.argsort(segment, kind="stable")]
    count = np.bincount(segment, minlength=len(first))
    own, copies = np.flatnonzero(owner == owner[first][same]), np.flatnonzero(owner > owner[first][same])
    times = count[same[own]]
    begin = np.repeat(place[own], times) + take_ragged(position, (np.cumsum(count) - count)[same[own]], times)
    doc_id = np.concatenate([np.repeat(owner[own], times), owner[copies]])
    end = np.concatenate([begin + LENGTH, place[copies] + length[copies]])
    begin = np.concatenate([begin, place[copies]])
    return _joined(doc_id, begin, end)


def _common_ranges(texts: DataFrame) -> DataFrame:
    """The parts of ``texts`` (``doc_id``, ``text``, ``anchors``) whose stretches all have one of the given anchors, by chunk."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            data, offsets = utf8(batch.column("text"))
            text, _, first, last = _asked_runs(batch, data, offsets)
            if not len(text):
                continue
            begin = np.flatnonzero(np.append(True, first[1:] != last[:-1] + 1))
            text, first, last = text[begin], first[begin], last[np.append(begin[1:], len(last)) - 1]
            length = last - first + LENGTH
            columns = (take_ragged(data, first, length), length, batch.column("doc_id").to_numpy()[text], first - offsets[text])
            yield pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns], ["bytes", "lengths", "owners", "starts"])

    return texts.mapInArrow(cut, "bytes binary, lengths binary, owners binary, starts binary").withColumn(
        "chunk", F.monotonically_increasing_id())


def _stretches(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, document and position of each stretch in a row of ``_common_ranges``."""
    length, owner, place = (np.frombuffer(row[c], np.int64) for c in ("lengths", "owners", "starts"))
    start, times = np.cumsum(length) - length, length - LENGTH + 1
    hashes = take_ragged(mix(_hashes(np.frombuffer(row["bytes"], np.uint8), LENGTH)), start, times)
    inside = np.arange(len(hashes)) - np.repeat(np.cumsum(times) - times, times)
    return hashes, np.repeat(owner, times), np.repeat(place, times) + inside


def _common_repeats(ranges: DataFrame) -> DataFrame:
    """Stretches in ``ranges`` that repeat one of a smaller document: ``doc_id``, ``start``, ``end``."""
    buckets = max(1, 4 * (ranges.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0) // BUCKET_BYTES)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                stretch, owner, _ = _stretches(row)
                bucket = stretch % np.uint64(buckets)
                order = np.lexsort((owner, stretch, bucket))
                stretch, owner, bucket = stretch[order], owner[order], bucket[order]
                first = np.flatnonzero(np.append(True, stretch[1:] != stretch[:-1]))
                last = np.append(first[1:], len(stretch)) - 1
                columns = stretch[first], owner[first], owner[last]
                found, begin = np.unique(bucket[first], return_index=True)
                parts = list(zip(begin, np.append(begin[1:], len(first)), strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.astype(np.int64)), pa.array(np.full(len(found), row["chunk"])),
                     *(pa.array([c[a:b].tobytes() for a, b in parts], pa.binary()) for c in columns)],
                    ["bucket", "chunk", "stretches", "least", "most"])

    def compare(table: pa.Table) -> pa.Table:
        stretch, least, most = (np.frombuffer(b"".join(table[c].to_pylist()), np.int64) for c in ("stretches", "least", "most"))
        chunk = np.repeat(table["chunk"].to_numpy(), [len(x) // 8 for x in table["stretches"].to_pylist()])
        order = np.argsort(stretch, kind="stable")
        first = np.flatnonzero(np.append(True, stretch[order][1:] != stretch[order][:-1]))
        overall = np.empty_like(least)
        overall[order] = np.repeat(np.minimum.reduceat(least[order], first), np.diff(np.append(first, len(order))))
        again = np.flatnonzero(most > overall)  # only chunks in which a larger document has it need to know
        again = again[np.argsort(chunk[again], kind="stable")]
        found, begin = np.unique(chunk[again], return_index=True)
        parts = [again[a:b] for a, b in zip(begin, np.append(begin[1:], len(again)), strict=True)]
        return pa.table([pa.array(found, pa.int64()), *(pa.array([c[p].tobytes() for p in parts], pa.binary()) for c in (stretch, overall))],
                        ["chunk", "stretches", "least"])

    def find(chunk: pa.Table, known: pa.Table) -> pa.Table:
        none = np.zeros(0, np.int64)
        if not known.num_rows:
            return _joined(none, none, none)
        stretch, owner, place = _stretches(chunk.to_pylist()[0])
        hashes = np.frombuffer(b"".join(known["stretches"].to_pylist()), np.uint64)
        least = np.frombuffer(b"".join(known["least"].to_pylist()), np.int64)
        order = np.argsort(hashes)
        at = order[np.minimum(np.searchsorted(hashes[order], stretch), len(order) - 1)]
        again = (hashes[at] == stretch) & (least[at] < owner)
        return _joined(owner[again], place[again], place[again] + LENGTH)

    least = (ranges.mapInArrow(collect, "bucket long, chunk long, stretches binary, least binary, most binary")
             .groupBy("bucket").applyInArrow(compare, "chunk long, stretches binary, least binary"))
    return ranges.groupBy("chunk").cogroup(least.groupBy("chunk")).applyInArrow(find, "doc_id long, start long, end long")


def repeated_passages(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (``start``, ``end`` in UTF-8 bytes) of what a document with a smaller id has too.

    Spans are sorted and cover each byte of every stretch of 50 bytes that
    also starts in a document with a smaller ``doc_id``; they may touch or
    overlap.  Documents without such stretches have no row.  Rows without an
    id take no part; rows that repeat an id count as one document.
    """
    texts = documents.where("doc_id is not null and octet_length(text) >= 50").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
        F.xxhash64("text").alias("text_id"), F.octet_length("text").alias("n_bytes"))
    known = stored(texts.select("doc_id", "text_id", "n_bytes"), "text-ids")
    buckets = max(1, (known.agg(F.sum("n_bytes")).first()[0] or 0) // BUCKET_BYTES)
    owners = known.groupBy("text_id").agg(F.min("doc_id").alias("owner"))

    shared = stored(_shared_anchors(texts, buckets), "shared-anchors")
    asked = shared.groupBy("text_id").agg(
        F.collect_list(F.when(~F.col("common"), F.col("anchor"))).alias("anchors"),
        F.collect_list(F.when(F.col("common"), F.col("anchor"))).alias("common")).join(owners, "text_id")
    asked = stored(asked.select(F.col("owner").alias("doc_id"), "anchors", "common"), "asked-anchors")

    def with_anchors(column: str) -> DataFrame:
        some = asked.where(F.size(column) > 0).select("doc_id", F.col(column).alias("anchors"))
        ids = some.select("doc_id")
        chosen = texts.select("doc_id", "text").join(F.broadcast(ids) if some.count() <= BROADCAST_IDS else ids, "doc_id", "left_semi")
        return chosen.join(some, "doc_id")

    found = _segments(with_anchors("anchors"), buckets).groupBy("bucket").applyInArrow(
        _compare_segments, "doc_id long, start long, end long")
    if not asked.where(F.size("common") > 0).isEmpty():
        found = found.unionByName(_common_repeats(stored(_common_ranges(with_anchors("common")), "common-ranges")))
    copies = known.join(owners, "text_id").where("doc_id > owner").select(
        "doc_id", F.lit(0).cast("long").alias("start"), F.col("n_bytes").cast("long").alias("end"))
    return found.unionByName(copies).groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))


def cut_spans(text: bytes, spans: list[dict]) -> tuple[bytes, int]:
    """What is left of ``text`` without the sorted ``spans``, and how many runs were cut out."""
    kept, end, runs = [], 0, 0
    for span in spans:
        if span["start"] > end or not runs:
            runs += 1
            kept.append(text[end:span["start"]])
        end = max(end, span["end"])
    return b"".join([*kept, text[end:]]), runs


def without_repeats(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """``doc_id``, ``kept`` (bytes left), ``n_bytes`` and ``n_spans`` for each row of ``documents``.

    A null text is empty; an empty table gives no rows; other columns are not read.
    """
    spans = stored(spans, "repeated-passages")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ids = spans.select("doc_id")
    if spans.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = [(t.as_py() or "").encode() for t in batch.column("text")]
            left = [cut_spans(text, s) for text, s in zip(raw, batch.column("spans").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([k for k, _ in left], pa.binary()), pa.array(list(map(len, raw)), pa.int64()),
                 pa.array([n for _, n in left], pa.int64())], ["doc_id", "kept", "n_bytes", "n_spans"])

    some = texts.join(ids, "doc_id", "left_semi").join(spans, "doc_id").select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, kept binary, n_bytes long, n_spans long")
    whole = F.coalesce("text", F.lit("")).cast("binary")
    others = texts.join(ids, "doc_id", "left_anti").select(
        "doc_id", whole.alias("kept"), F.octet_length(whole).cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_spans"))
    return some.unionByName(others)


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` with all their columns, each text without what documents with smaller ids have too.

    A character that is cut in two goes whole.  Documents of which nothing is
    left are dropped; those without repeats stay as they are.
    """
    spans = stored(repeated_passages(documents), "repeated-passages").select(
        F.col("doc_id").alias("repeating_doc_id"), F.col("spans").alias("repeated_spans"))
    if spans.count() <= BROADCAST_IDS:
        ids = F.broadcast(spans.select("repeating_doc_id"))
    else:
        ids = spans.select("repeating_doc_id")
    columns = documents.columns
    text = next(i for i, c in enumerate(columns) if c.lower() == "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = [cut_spans(t.as_py().encode(), s)[0].decode(errors="ignore")
                    for t, s in zip(batch.column(text), batch.column("repeated_spans").to_pylist(), strict=True)]
            batch = batch.select(columns).set_column(text, columns[text], pa.array(left, pa.string()))
            yield batch.filter(pa.array([bool(t) for t in left], pa.bool_()))

    same = documents["doc_id"] == F.col("repeating_doc_id")
    some = documents.join(ids, same, "left_semi").where(F.col("text").isNotNull()).join(spans, same).select(
        *columns, "repeated_spans").mapInArrow(cut, documents.schema)
    return documents.join(ids, same, "left_anti").unionByName(some)


def run_repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each stored document repeats documents with smaller ids, and a digest of the rest."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    left = without_repeats(documents, repeated_passages(documents))
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))
