"""A character n-gram model with modified Kneser-Ney smoothing.

The n-grams are of whole characters, whatever their script. Spark counts those
of all texts and smooths the counts, so the model is a table that grows with
the variety of the corpus. Texts are scored with one slice of it at a time, of
a size that a worker can hold.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from costbook.llm.words import BASE, mix, text_blocks, text_bytes
from costbook.session import cut_lineage

ORDER = 4
#: So many n-grams are sent to the workers at once, 12 bytes each.
SLICE_GRAMS = 4_000_000
#: Text whose n-grams are hashed at once; they take many times its size.
BLOCK_BYTES = 1 << 19
#: Blocks whose counts are added up before Spark gets them.
BLOCKS_COUNTED = 64


def characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each character starts, with the end of the last, and its UTF-8 bytes as one number."""
    start = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    size = np.diff(start)
    codes = data[start[:-1]].astype(np.uint64)
    for i in range(1, 4):
        longer = np.flatnonzero(size > i)
        codes[longer] = codes[longer] << np.uint64(8) | data[start[longer] + i]
    return start, codes


def grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The hash of each n-gram within one text, its first and last byte border, and each text's first n-gram."""
    start, codes = characters(data)
    first = np.searchsorted(start[:-1], offsets)
    count = max(0, len(codes) - ORDER + 1)
    key = np.zeros(count, np.uint64)
    for i in range(ORDER):
        key = key * BASE + codes[i : i + count]
    whole = np.ones(count + ORDER, bool)
    for i in range(1, ORDER):
        whole[np.maximum(first[1:] - i, 0)] = False
    at = np.flatnonzero(whole[:count])
    return mix(key[at]).view(np.int64), start[at], start[at + ORDER], np.searchsorted(at, first)


def count_grams(texts: DataFrame) -> DataFrame:
    """gram, key (its hash) and n of every n-gram in all texts; each task adds up those of many texts first."""

    def added_up(counts: list[pa.RecordBatch]) -> pa.RecordBatch:
        total = pa.Table.from_batches(counts).group_by(["gram", "key"], use_threads=False).aggregate([("n", "sum")])
        return pa.RecordBatch.from_arrays([total[c].combine_chunks() for c in ("gram", "key", "n_sum")], names=["gram", "key", "n"])

    def count(batches):
        counts = []
        for batch in text_blocks(batches, limit=BLOCK_BYTES):
            data, offsets = text_bytes(batch.column("text"))
            key, start, end, _ = grams(data, offsets)
            coded = pa.array(key).dictionary_encode()
            place = coded.indices.to_numpy()
            at = np.zeros(len(coded.dictionary), np.int64)
            at[place] = np.arange(len(key))  # one place where each occurs
            raw = data.tobytes()
            found = [raw[a:b] for a, b in zip(start[at].tolist(), end[at].tolist())]
            counts.append(pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), coded.dictionary, pa.array(np.bincount(place, minlength=len(at)))], names=["gram", "key", "n"]))
            if len(counts) == BLOCKS_COUNTED:
                yield added_up(counts)
                counts = []
        if counts:
            yield added_up(counts)

    counted = texts.select("text").mapInArrow(count, "gram binary, key long, n long")
    return counted.groupBy(F.col("gram").cast("string").alias("gram"), "key").agg(F.sum("n").alias("n"))


def discounts(seen: DataFrame) -> list[float]:
    """What is taken off counts of 1, 2, and 3 or more."""
    often = {r.n: r["count"] for r in seen.where("n <= 4").groupBy("n").count().collect()}
    n = [often.get(i, 1) for i in range(1, 5)]
    y = n[0] / (n[0] + 2 * n[1])
    return [min(max(i - (i + 1) * y * n[i] / n[i - 1], 0.05), most) for i, most in ((1, 0.95), (2, 1.9), (3, 2.9))]


def train(texts: DataFrame) -> DataFrame:
    """key and cost (bits for the last character, given those before it) of every n-gram in the texts."""
    orders = [cut_lineage(count_grams(texts))]
    for _ in range(ORDER - 1):  # a shorter n-gram counts once for each character it follows
        orders.append(orders[-1].groupBy(F.expr("substring(gram, 2)").alias("gram")).agg(F.count("*").alias("n")))
    shorter = orders[-1].agg(F.lit("").alias("shorter"), F.expr("1 / greatest(count(*), 1)").alias("backed"))
    context = Window.partitionBy(F.expr("left(gram, length(gram) - 1)"))
    for seen in reversed(orders):
        one, two, more = discounts(seen)
        off = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
        total = F.sum("n").over(context)
        taken = seen.withColumns({"own": (F.col("n") - off) / total, "left": F.sum(off).over(context) / total, "shorter": F.expr("substring(gram, 2)")})
        smoothed = taken.join(shorter, "shorter").withColumn("likely", F.expr("own + left * backed"))
        shorter = smoothed.select(F.col("gram").alias("shorter"), F.col("likely").alias("backed"))
    return smoothed.select("key", (-F.log2("likely")).cast("float").alias("cost"))


def add_costs(texts: DataFrame, keys: np.ndarray, costs: np.ndarray) -> DataFrame:
    """copy, bits and n_grams of each text, counting only the n-grams listed in `keys`, which are sorted."""
    shared = texts.sparkSession.sparkContext.broadcast((keys, costs))

    def add(batches):
        keys, costs = shared.value
        for batch in text_blocks(batches, limit=BLOCK_BYTES):
            key, _, _, first = grams(*text_bytes(batch.column("text")))
            coded = pa.array(key).dictionary_encode()
            asked = coded.dictionary.to_numpy()
            place = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
            listed = keys[place] == asked
            at = coded.indices.to_numpy()
            columns = [np.r_[0, np.cumsum(x[at])][first] for x in ((costs[place] * listed).astype(np.float64), listed.astype(np.int64))]
            yield pa.RecordBatch.from_arrays([batch.column("copy"), *(pa.array(np.diff(x)) for x in columns)], names=["copy", "bits", "n_grams"])

    return texts.select("copy", "text").mapInArrow(add, "copy long, bits double, n_grams long")


def text_costs(texts: DataFrame) -> DataFrame:
    """copy, cost and n_grams of each text (columns copy, its key, and text) by the model of all of them.

    The cost is the mean over the text's n-grams, 0 without any.
    """
    model = cut_lineage(train(texts))
    slices = model.count() // SLICE_GRAMS + 1
    parts = []
    for i in range(slices):
        part = model.where(F.pmod("key", F.lit(slices)) == i).orderBy("key").toArrow()
        if part.num_rows or not i:
            parts.append(add_costs(texts, part["key"].to_numpy(), part["cost"].to_numpy()))
    summed = reduce(DataFrame.union, parts).groupBy("copy").agg(F.sum("bits").alias("bits"), F.sum("n_grams").alias("n_grams"))
    return summed.select("copy", F.expr("coalesce(bits / nullif(n_grams, 0), 0)").alias("cost"), "n_grams")
