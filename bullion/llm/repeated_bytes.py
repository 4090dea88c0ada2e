"""Exact removal of byte strings that occurred before, across all texts.

Equal windows of `length` bytes share their anchor, the fixed-size gram of lowest hash
within the window, so windows are dealt by anchor. Where an anchor occurs more than
once, the text around it goes into a Burrows-Wheeler transform of its bucket. Backward
extension, breadth first, finds common prefixes by increasing length and stops at
`length`: boundaries between sorted suffixes that it hasn't reached by then separate
equal windows. All of these but the first are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bullion.llm import vectors

GRAM = 32
PLACE_BITS = 28
#: Bits of the filter that tells which anchors may be repeated. It only spares traffic: a full one lets all pass.
FILTER_BITS = 27
CHUNK_BYTES = 1 << 20
#: A byte that UTF-8 never has.
BREAK = 255

SEGMENT = np.dtype([("content", "<u8"), ("anchor", "<u4"), ("doc", "<i8"), ("row", "<i8"), ("start", "<i4"), ("windows", "<u2"), ("known", "?")])


def segments(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, vectors.SpanHashes]:
    """Runs of windows with a common anchor: first byte, number of windows, hash of the anchor; and hashes of any span."""
    spans, grams, width = vectors.SpanHashes(data), len(data) - GRAM + 1, length - GRAM + 1
    if len(data) < length:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.uint64), spans
    place = np.arange(grams)
    hashes = spans.of(place, place + GRAM)
    least = (hashes >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | place.astype(np.uint64)
    step = 1
    while 2 * step <= width:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    least = np.minimum(least[: len(data) - length + 1], least[width - step :][: len(data) - length + 1])
    anchor = (least & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    inside = np.zeros(len(data) + 1, np.int32)
    sized = np.diff(offsets) >= length
    np.add.at(inside, offsets[:-1][sized], 1)
    np.add.at(inside, offsets[1:][sized] - length + 1, -1)
    whole = np.cumsum(inside[: len(anchor)]) > 0
    edge = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (whole[1:] != whole[:-1])])
    # A window that begins a text has no run in common with the text before.
    edge[offsets[:-1][sized]] = True
    start = np.flatnonzero(edge)
    windows = np.diff(np.append(start, len(anchor)))
    start, windows = start[whole[start]], windows[whole[start]]
    return start, windows, hashes[anchor[start]], spans


def ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All places of ranges, one range after the other."""
    return np.repeat(start - (np.cumsum(size) - size), size) + np.arange(size.sum())


def sorted_suffixes(data: np.ndarray, length: int) -> np.ndarray:
    """Rotations of the data in the order of their first `length` bytes at least."""
    rank, known = data.astype(np.uint64), 1
    for _ in range(3):
        rank = rank << np.uint64(8 * known) | np.roll(rank, -known)
        known *= 2
    while True:
        order = np.argsort(rank, kind="stable")
        if known >= length:
            return order
        ordered = rank[order]
        rank[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]])).astype(np.uint64)
        rank = rank << np.uint64(32) | np.roll(rank, -known)
        known *= 2


def repeated_windows(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and whether each differs from the one before within `length` bytes."""
    order, n = sorted_suffixes(data, length), len(data)
    before = data[order - 1]
    extended = np.empty(n, np.int64)
    extended[np.argsort(before, kind="stable")] = np.arange(n)
    differs = np.zeros(n + 1, bool)
    differs[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(length):
        size = high - low
        rows = ranges(low, size)
        interval, to = np.repeat(np.arange(len(low)), size), extended[rows]
        by_place = np.argsort(to)
        rows, interval, to = rows[by_place], interval[by_place], to[by_place]
        letter = before[rows]
        begins = np.flatnonzero(np.concatenate([[True], (to[1:] != to[:-1] + 1) | (interval[1:] != interval[:-1]) | (letter[1:] != letter[:-1])]))
        low, high = to[begins], to[np.append(begins[1:], len(to)) - 1] + 1
        new = ~differs[high]
        low, high = low[new], high[new]
        if not len(low):
            break
        differs[high] = True
    return order, differs[:-1]


def covered(rows: np.ndarray, text: np.ndarray, length: int) -> np.ndarray:
    """For segments in order of place, and their bytes end to end: which windows begin an earlier string again, segment by segment."""
    size = rows["windows"].astype(np.int64) + length - 1
    begins = np.cumsum(size + 1) - size
    data = np.full(int(size.sum()) + len(size) + 1, BREAK, np.uint8)
    data[ranges(begins, size)] = text
    order, differs = repeated_windows(data, length)
    window = np.zeros(len(data), bool)
    places = ranges(begins, rows["windows"].astype(np.int64))
    window[places] = True
    group, kept = np.cumsum(differs)[window[order]], order[window[order]]
    first = np.full(group.max(initial=0) + 1, len(data))
    np.minimum.at(first, group, kept)
    again = np.zeros(len(data), bool)
    again[kept] = kept > first[group]
    return again[places]


def pack(rows: np.ndarray, text: np.ndarray) -> bytes:
    """Segments by column, then their bytes, compressed."""
    parts = [np.int64(len(rows)).tobytes(), *(rows[c].tobytes() for c in SEGMENT.names), text.tobytes()]
    raw = b"".join(parts)
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    raw = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True)
    rows, at = np.zeros(int.from_bytes(raw[:8], "little"), SEGMENT), 8
    for column in SEGMENT.names:
        rows[column] = np.frombuffer(raw, SEGMENT[column], len(rows), at)
        at += len(rows) * SEGMENT[column].itemsize
    return rows, np.frombuffer(raw, np.uint8, offset=at)


def repeated_anchors(documents: DataFrame, length: int, buckets: int) -> np.ndarray:
    """Filter bits of all anchors that occur more than once, each bucket being a range of the filter."""
    shift = np.uint64(64 - FILTER_BITS)
    per_bucket = -(-(1 << FILTER_BITS) // buckets // 8) * 8

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in vectors.slices(batches):
            anchors, count = np.unique(segments(*vectors.text_bytes(batch.column("text")), length)[2], return_counts=True)
            anchors = np.repeat(anchors, np.minimum(count, 2))
            yield vectors.scattered((anchors >> shift).astype(np.int64) // per_bucket, anchors)

    def merge(key: tuple, group: pa.Table) -> pa.Table:
        anchors, bits = np.sort(vectors.gathered(group.column("rows"), np.dtype("<u8"))), np.zeros(per_bucket, bool)
        again = anchors[1:][anchors[1:] == anchors[:-1]]
        bits[(again >> shift).astype(np.int64) - key[0].as_py() * per_bucket] = True
        return pa.table({"bucket": pa.array([key[0].as_py()], pa.int32()), "rows": [np.packbits(bits).tobytes()]})

    found = documents.select("text").mapInArrow(emit, "bucket int, rows binary").groupBy("bucket").applyInArrow(merge, "bucket int, rows binary")
    bits = np.zeros(buckets * per_bucket // 8, np.uint8)
    for x in found.toLocalIterator():
        at = x["bucket"] * per_bucket // 8
        bits[at : at + per_bucket // 8] = np.frombuffer(x["rows"], np.uint8)
    return bits


def repeated_spans(spark: SparkSession, documents: DataFrame, length: int) -> DataFrame:
    """(row, start, stop) of bytes covered by strings that occurred before, for rows of (row, doc_id, text)."""
    buckets = 8 * max(64, int(spark.conf.get("spark.sql.shuffle.partitions")))
    bits = spark.sparkContext.broadcast(repeated_anchors(documents, length, buckets))  # 2^27 bits

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in vectors.slices(batches):
            data, offsets = vectors.text_bytes(batch.column("text"))
            start, windows, anchor, spans = segments(data, offsets, length)
            bit = (anchor >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
            passed = (bits.value[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8)) & 1 == 1
            start, windows, anchor = start[passed], windows[passed], anchor[passed]
            text = np.searchsorted(offsets, start, "right") - 1
            rows = np.zeros(len(start), SEGMENT)
            rows["anchor"], rows["windows"], rows["start"] = anchor & np.uint64(0xFFFFFFFF), windows, start - offsets[text]
            rows["doc"], rows["row"] = batch.column("doc_id").to_numpy()[text], batch.column("row").to_numpy()[text]
            # Of equal segments in this batch only the first needs to send its bytes.
            order = np.lexsort((rows["start"], rows["row"], rows["doc"]))
            rows, start, windows, anchor = rows[order], start[order], windows[order], anchor[order]
            rows["content"], rows["known"] = spans.of(start, start + windows + length - 1), True
            rows["known"][np.unique(rows["content"], return_index=True)[1]] = False
            bucket = ((anchor >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            numbers, cuts = np.unique(bucket[order], return_index=True)
            packed = []
            for part in np.split(order, cuts[1:]) if len(order) else []:
                sent = part[~rows["known"][part]]
                packed.append(pack(rows[part], data[ranges(start[sent], windows[sent] + length - 1)]))
            yield pa.RecordBatch.from_arrays([pa.array(numbers.astype(np.int32)), pa.array(packed, pa.binary())], names=["bucket", "rows"])

    def find(key: tuple, group: pa.Table) -> pa.Table:
        parts = [unpack(x.as_py()) for x in group.column("rows")]
        rows, text = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
        spans = [(x["row"], x["start"], x["start"] + x["windows"].astype(np.int64) + length - 1) for x in (rows[rows["known"]],)]
        rows = rows[~rows["known"]]
        size = rows["windows"].astype(np.int64) + length - 1
        begins = np.cumsum(size) - size
        order = np.lexsort((rows["start"], rows["row"], rows["doc"]))
        rows, begins, size = rows[order], begins[order], size[order]
        first = np.zeros(len(rows), bool)
        first[np.unique(rows["content"], return_index=True)[1]] = True
        same = rows[~first]
        spans.append((same["row"], same["start"], same["start"] + size[~first]))
        rows, begins, size = rows[first], begins[first], size[first]
        # What is left of an anchor matters if several texts surround it.
        _, anchor, count = np.unique(rows["anchor"], return_inverse=True, return_counts=True)
        several = np.flatnonzero(count[anchor] > 1)
        several = several[np.argsort(anchor[several], kind="stable")]
        total = np.cumsum(size[several])
        chunk = total // CHUNK_BYTES
        leader = np.searchsorted(anchor[several], anchor[several])  # anchors aren't parted
        chunk = chunk[leader] if len(several) else chunk
        for part in np.split(several, np.flatnonzero(np.diff(chunk)) + 1) if len(several) else []:
            part = np.sort(part)
            chosen, windows = rows[part], rows["windows"][part].astype(np.int64)
            again = covered(chosen, text[ranges(begins[part], size[part])], length)
            segment, offset = np.repeat(np.arange(len(part)), windows), ranges(np.zeros(len(part), int), windows)
            segment, offset = segment[again], offset[again]
            edge = np.flatnonzero(np.concatenate([[True], (np.diff(segment) != 0) | (np.diff(offset) != 1)])) if len(segment) else segment
            last = np.append(edge[1:], len(segment)) - 1 if len(segment) else segment
            at = chosen["start"][segment[edge]]
            spans.append((chosen["row"][segment[edge]], at + offset[edge], at + offset[last] + length))
        row, start, stop = (np.concatenate([s[k] for s in spans]).astype(np.int64) for k in range(3))
        return pa.table({"row": row, "start": start, "stop": stop})

    packed = documents.select("row", F.coalesce("doc_id", F.lit(-(2**63))).alias("doc_id"), "text").mapInArrow(emit, "bucket int, rows binary")
    return packed.groupBy("bucket").applyInArrow(find, "row long, start long, stop long")


def remove_repeated(spark: SparkSession, documents: DataFrame, length: int = 100, keep_text: bool = False) -> DataFrame:
    """Removes each byte covered by a string of `length` bytes that also begins earlier, in any text.

    Earlier means a smaller doc_id (null first, then by stored order), or the same row and an earlier
    byte. Returns doc_id, n_bytes, n_removed, n_spans and kept_sha256 for every row, and with
    `keep_text` the bytes that are left as `kept`. Null counts as empty. The documents have to come
    from a stored table, which gives its rows in the same order each time.
    """
    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    spans = repeated_spans(spark, rows, length).groupBy("row").agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in vectors.slices(batches):
            found = {c: [] for c in ("n_bytes", "n_removed", "n_spans", "kept_sha256", *(["kept"] if keep_text else []))}
            for text, starts, stops in zip(*(batch.column(c) for c in ("text", "starts", "stops"))):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                depth = np.zeros(len(data) + 1, np.int32)
                if starts.is_valid:
                    np.add.at(depth, starts.values.to_numpy(), 1)
                    np.add.at(depth, stops.values.to_numpy(), -1)
                removed = np.cumsum(depth)[:-1] > 0
                kept = data[~removed].tobytes()
                values = (len(data), removed.sum(), np.count_nonzero(np.diff(removed.astype(np.int8), prepend=0) == 1), hashlib.sha256(kept).hexdigest(), kept)
                for column, value in zip(found.values(), values):
                    column.append(value)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, found.values())], names=["doc_id", *found])

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + (", kept binary" if keep_text else "")
    return rows.join(spans, "row", "left").select("doc_id", "text", "starts", "stops").mapInArrow(cut, schema)
