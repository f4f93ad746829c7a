"""Removes passages that an earlier document of the corpus already holds.

A passage is a string of 50 bytes. Whether two documents share one is decided by
sorting: positions of the text fall into buckets by their first eight bytes, and
buckets are refined by the bucket numbers of later positions until a bucket
holds exactly the places where the same 50 bytes start.

So that no task sorts the whole corpus, every passage is sorted where its mark
sends it. The mark is the least hash among the passage's 20-byte runs, which
depends on its bytes alone. Neighbouring passages mostly have the same mark and
travel as one slice, and only marks that two texts have travel at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from costbook.llm.words import BYTE_VALUES, mix, powers, text_blocks, text_bytes
from costbook.session import cut_lineage

PASSAGE = 50
RUN = 20
SEGMENT_BYTES = 1 << 20
#: Bytes of text per bucket of marks, and of text per bucket of slices.
MARKS_SHARE = 12 << 20
SLICES_SHARE = 4 << 20
#: Slices of a mark that more texts have go to the bucket of each single passage instead.
CROWDED = 50_000

SLICE_ROW = "bucket int, keys array<long>, docs array<long>, starts array<long>, sizes array<long>, bytes binary"
REPLY_ROW = "part int, keys array<long>, first array<long>, second array<long>"


def _sums(data: np.ndarray) -> np.ndarray:
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(len(data) + 1)[0][: len(data)], out=total[1:])
    return total


def marked_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring passages with one mark: first position, number of passages, text and mark."""
    parts = []
    for low in range(0, len(data), SEGMENT_BYTES):
        piece = data[low : low + SEGMENT_BYTES + PASSAGE - 1]
        if len(piece) < PASSAGE:
            break
        total, inverse = _sums(piece), powers(len(piece) + 1)[1]
        least = mix((total[RUN:] - total[:-RUN]) * inverse[: len(piece) - RUN + 1])
        width, wanted = 1, PASSAGE - RUN + 1
        while width < wanted:
            step = min(width, wanted - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        text = np.searchsorted(offsets, np.arange(low, low + len(least)), side="right") - 1
        whole = np.flatnonzero(np.arange(low, low + len(least)) + PASSAGE <= offsets[text + 1])
        least, text = least[whole], text[whole]
        new = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (text[1:] != text[:-1])]) if len(whole) else whole
        parts.append((whole[new] + low, np.diff(np.r_[new, len(whole)]), text[new], least[new]))
    return tuple(np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)


def _lists(borders: np.ndarray, values: np.ndarray, kind: pa.DataType = pa.int64()) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(borders.astype(np.int32)), pa.array(values, kind))


def _borders(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin, and the end."""
    return np.r_[np.flatnonzero(np.r_[True, values[1:] != values[:-1]]), len(values)] if len(values) else np.zeros(1, np.int64)


def _short(marks: np.ndarray) -> np.ndarray:
    return (marks & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32)


def _bucket(marks: np.ndarray, buckets: int) -> np.ndarray:
    return ((marks >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)


def _full(marks: np.ndarray, buckets: int) -> np.ndarray:
    """A mark as it is compared: its bucket and its lower half."""
    return (_bucket(marks, buckets).astype(np.int64) << 32) | _short(marks).view(np.uint32)


def _reply(key: np.ndarray, first: np.ndarray, second: np.ndarray, parts: int) -> pa.Table:
    """Pairs of values for texts, in one row per part of the texts."""
    part = (key.astype(np.int64).view(np.uint64) % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    borders = _borders(part[order])
    return pa.Table.from_arrays([pa.array(part[order][borders[:-1]]), *(_lists(borders, x[order]) for x in (key, first, second))], names=["part", "keys", "first", "second"])


def _by_text(replies: DataFrame) -> DataFrame:
    """One row per text with all pairs of values it got."""

    def gather(table: pa.Table) -> pa.Table:
        key, first, second = (table.column(c).combine_chunks().flatten().to_numpy() for c in ("keys", "first", "second"))
        order = np.argsort(key, kind="stable")
        borders = _borders(key[order])
        return pa.Table.from_arrays([pa.array(key[order][borders[:-1]]), *(_lists(borders, x[order]) for x in (first, second))], names=["key", "first", "second"])

    return replies.groupBy("part").applyInArrow(gather, "key long, first array<long>, second array<long>")


def _shared_marks(texts: DataFrame, buckets: int, parts: int, crowded: int) -> DataFrame:
    """Per text key its `marks` that other texts have too, and for each whether more than `crowded` texts have it."""

    def send(batches):
        for batch in text_blocks(batches):
            _, _, text, mark = marked_runs(*text_bytes(batch.column("text")))
            bucket = _bucket(mark, buckets)
            order = np.lexsort((_short(mark), text, bucket))
            bucket, text, mark = bucket[order], text[order], _short(mark)[order]
            once = np.r_[True, (mark[1:] != mark[:-1]) | (text[1:] != text[:-1]) | (bucket[1:] != bucket[:-1])] if len(mark) else np.zeros(0, bool)
            bucket, text, mark = bucket[once], text[once], mark[once]
            borders = _borders(bucket)
            keys = batch.column("key").to_numpy()[text]
            yield pa.RecordBatch.from_arrays([pa.array(bucket[borders[:-1]]), _lists(borders, mark, pa.int32()), _lists(borders, keys)], names=["bucket", "marks", "keys"])

    def compare(table: pa.Table) -> pa.Table:
        mark, key = (table.column(c).combine_chunks().flatten().to_numpy() for c in ("marks", "keys"))
        order = np.lexsort((key, mark))
        mark, key = mark[order], key[order]
        once = np.r_[True, (mark[1:] != mark[:-1]) | (key[1:] != key[:-1])]
        mark, key = mark[once], key[once]
        texts_of_mark = np.repeat(np.diff(_borders(mark)), np.diff(_borders(mark)))
        shared = np.flatnonzero(texts_of_mark > 1)
        full = (np.int64(table.column("bucket")[0].as_py()) << 32) | mark[shared].view(np.uint32)
        return _reply(key[shared], full, (texts_of_mark[shared] > crowded).astype(np.int64), parts)

    sent = texts.mapInArrow(send, "bucket int, marks array<int>, keys array<long>")
    return _by_text(sent.groupBy("bucket").applyInArrow(compare, REPLY_ROW)).withColumnsRenamed({"first": "marks", "second": "crowded"})


def _has_earlier_equal(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether an equal slice is in an earlier document."""
    order = np.lexsort((docs, hashes))
    borders = _borders(hashes[order])
    least = np.empty(len(hashes), np.int64)
    least[order] = np.repeat(docs[order[borders[:-1]]], np.diff(borders))
    return docs > least


def _slices(batches: Iterator[pa.RecordBatch], buckets: int, mark_buckets: int) -> Iterator[pa.RecordBatch]:
    """The slices of each text around its shared marks, packed by bucket.

    Of equal slices in a block only the earliest document's goes on. The others
    repeat it, which is known at once: they travel without bytes.
    """
    for batch in text_blocks(batches):
        data, offsets = text_bytes(batch.column("text"))
        start, count, text, mark = marked_runs(data, offsets)
        shared, crowded = (batch.column(c).flatten().to_numpy() for c in ("marks", "crowded"))
        found = np.isin(_full(mark, mark_buckets), shared)
        start, count, text, mark = start[found], count[found], text[found], mark[found]
        alone = np.isin(_full(mark, mark_buckets), shared[crowded == 1])
        times = np.where(alone, count, 1)
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        start, text, mark, alone = np.repeat(start, times) + nth, np.repeat(text, times), np.repeat(mark, times), np.repeat(alone, times)
        size = np.where(alone, 1, np.repeat(count, times)) + PASSAGE - 1
        if not len(start):
            continue
        total, inverse = _sums(data), powers(len(data) + 1)[1]
        content = mix((total[start + size] - total[start]) * inverse[start]) + size.astype(np.uint64)
        doc, key = batch.column("doc").to_numpy()[text], batch.column("key").to_numpy()[text]
        known = _has_earlier_equal(content, doc)
        bucket = (np.where(alone, content, mark >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
        for packed_rows in (False, True):
            rows = np.flatnonzero(known != packed_rows)
            rows = rows[np.argsort(bucket[rows], kind="stable")]
            borders = _borders(bucket[rows])
            columns = [_lists(borders, x[rows]) for x in (key, doc, start - offsets[text], size)]
            if packed_rows:
                ends = np.r_[0, np.cumsum(size[rows])]
                packed = data[np.repeat(start[rows] - ends[:-1], size[rows]) + np.arange(ends[-1])]
                content_bytes = pa.Array.from_buffers(pa.binary(), len(borders) - 1, [None, pa.py_buffer(ends[borders].astype(np.int32)), pa.py_buffer(packed)])
            else:
                content_bytes = pa.nulls(len(borders) - 1, pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(bucket[rows][borders[:-1]]), *columns, content_bytes], names=["bucket", "keys", "docs", "starts", "sizes", "bytes"])


def _numbered(keys: np.ndarray) -> np.ndarray:
    """Numbers buckets of equal keys in sorted order."""
    order = np.argsort(keys, kind="stable")
    out = np.empty(len(keys), np.int64)
    out[order] = np.cumsum(np.r_[False, keys[order][1:] != keys[order][:-1]]) if len(keys) else 0
    return out


def passage_buckets(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every passage of every slice its position and the number of its bucket: equal for equal passages.

    The first buckets hold positions that share eight bytes. Each round then
    sorts on a position's bucket and that of the position where the compared
    bytes end, which doubles them; what a round finds is the next round's key.
    """
    positions = np.repeat(start - (np.cumsum(size) - size), size) + np.arange(size.sum())
    left = np.repeat(start + size, size) - positions
    eight = np.lib.stride_tricks.sliding_window_view(np.r_[data, np.zeros(8, np.uint8)], 8)
    fits = positions[left >= 8]
    bucket = np.zeros(len(data) + PASSAGE, np.int64)
    bucket[fits] = _numbered(np.ascontiguousarray(eight[fits]).view(">u8").ravel().astype(np.uint64))
    depth = 8
    while depth < PASSAGE:
        step = min(depth, PASSAGE - depth)
        fits = positions[left >= depth + step]
        refined = _numbered((bucket[fits] << 32) | bucket[fits + step])
        bucket = np.zeros_like(bucket)
        bucket[fits] = refined
        depth += step
    return fits, bucket[fits]


def _repeats(table: pa.Table, parts: int) -> pa.Table:
    """The parts of a bucket's slices that an earlier document has, by text key."""
    known = table.filter(table.column("bytes").is_null())
    key, start, size = (known.column(c).combine_chunks().flatten().to_numpy() for c in ("keys", "starts", "sizes"))
    found = [(key, start, start + size)]
    table = table.filter(table.column("bytes").is_valid())
    if table.num_rows:
        key, doc, start, size = (table.column(c).combine_chunks().flatten().to_numpy() for c in ("keys", "docs", "starts", "sizes"))
        data = np.frombuffer(b"".join(table.column("bytes").to_pylist()), np.uint8)
        place = np.cumsum(size) - size
        total, inverse = _sums(data), powers(len(data) + 1)[1]
        copies = _has_earlier_equal(mix((total[place + size] - total[place]) * inverse[place]) + size.astype(np.uint64), doc)
        found.append((key[copies], start[copies], (start + size)[copies]))
        rows = np.flatnonzero(~copies)
        at, bucket = passage_buckets(data, place[rows], size[rows])
        row = rows[np.searchsorted(place[rows], at, side="right") - 1]
        least = np.full(bucket.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, bucket, doc[row])
        again = np.flatnonzero(doc[row] > least[bucket])
        if len(again):
            at, row = at[again], row[again]
            first = np.flatnonzero(np.r_[True, (at[1:] != at[:-1] + 1) | (row[1:] != row[:-1])])
            last = np.r_[first[1:], len(at)] - 1
            begin = at[first] - place[row[first]] + start[row[first]]
            found.append((key[row[first]], begin, begin + at[last] - at[first] + PASSAGE))
    return _reply(*(np.concatenate(x) for x in zip(*found)), parts)


def repeated_spans(documents: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Per distinct text (`key`) the `starts` and `ends` of passages that documents before its first one hold.

    `documents` has the columns doc (long), key (a hash of the text) and text.
    Spans may overlap; a text that repeats nothing has no row.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    least = documents.groupBy("key").agg(F.min("doc").alias("doc"))
    mark_buckets, buckets = size // MARKS_SHARE + 1, size // SLICES_SHARE + 1
    shared = cut_lineage(_shared_marks(documents.select("key", "text"), mark_buckets, buckets, crowded))
    around = documents.join(shared.join(least, "key"), ["key", "doc"]).select("key", "doc", "text", "marks", "crowded")
    slices = around.mapInArrow(lambda batches: _slices(batches, buckets, mark_buckets), SLICE_ROW)
    found = _by_text(slices.groupBy("bucket").applyInArrow(lambda table: _repeats(table, buckets), REPLY_ROW))
    return found.withColumnsRenamed({"first": "starts", "second": "ends"})


def merged(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """The same spans without overlaps; spans that touch become one."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.r_[True, starts[1:] > ends[:-1]])
    return list(zip(starts[new].tolist(), ends[np.r_[new[1:], len(ends)] - 1].tolist()))


def without_repeats(documents: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Per row of `documents`: doc_id, n_bytes, the removed spans (start, end) and the `kept` bytes.

    A byte is removed if it lies in a 50-byte string that also starts in a
    document with a smaller doc_id. Texts are compared as they came, not as
    they are left, and no string reaches over two documents. A null text is
    empty. Rows that share a doc_id don't repeat each other. A doc_id that is
    null or no whole number has no order: its row stays as it is and nothing
    counts as its repeat.
    """

    def remove(batches):
        for batch in text_blocks(batches):
            rows = {"doc_id": batch.column("doc_id"), "n_bytes": [], "removed": [], "kept": []}
            columns = (batch.column(c).to_pylist() for c in ("text", "copied"))
            for row, (text, copied) in enumerate(zip(*columns)):
                data = (text or "").encode()
                starts, ends = batch.column("starts")[row], batch.column("ends")[row]
                if copied and len(data) >= PASSAGE:
                    spans = [(0, len(data))]
                else:
                    spans = merged(starts.values.to_numpy(), ends.values.to_numpy()) if starts.is_valid and not copied else []
                at, kept = 0, []
                for start, end in spans:
                    kept.append(data[at:start])
                    at = end
                rows["n_bytes"].append(len(data))
                rows["removed"].append([{"start": a, "end": b} for a, b in spans])
                rows["kept"].append(b"".join([*kept, data[at:]]))
            rows["n_bytes"] = pa.array(rows["n_bytes"], pa.int64())
            rows["removed"] = pa.array(rows["removed"], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            rows["kept"] = pa.array(rows["kept"], pa.binary())
            yield pa.RecordBatch.from_pydict(rows)

    texts = documents.select("doc_id", F.expr("try_cast(doc_id AS long)").alias("doc"), F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("text"))
    spans = cut_lineage(repeated_spans(texts.where("doc IS NOT NULL").select("doc", "key", "text"), crowded))
    earliest = texts.where("doc IS NOT NULL").groupBy("key").agg(F.min("doc").alias("earliest"))
    known = earliest.join(spans, "key", "left")
    rows = texts.join(known, "key", "left").select("doc_id", "text", "starts", "ends", F.coalesce(F.col("doc") > F.col("earliest"), F.lit(False)).alias("copied"))
    rows = rows.withColumns({c: F.when(F.expr("try_cast(doc_id AS long)").isNotNull(), F.col(c)) for c in ("starts", "ends")})
    kind = documents.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(remove, f"doc_id {kind}, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")


def document_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated passages leaves of every document of a tables folder: sizes, runs and a digest."""
    rows = without_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return rows.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
