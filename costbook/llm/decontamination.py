"""Finds passages of benchmark items in documents by winnowing.

Every benchmark window of 13 words is known by the smallest hash of its 5-word
grams. A document keeps the same smallest hash for each run of its own
windows, looks it up among the benchmark's, and only windows whose smallest
gram is known are compared whole. Equal windows have equal smallest grams, so
no shared span of 13 words or more is missed.

The benchmark is split into blocks of a stated number of words. Each block is
broadcast and marks its spans in all documents in one pass, so the memory
needed doesn't grow with the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from costbook.llm.words import BASE, LETTERS, HashLookup, find_words, mix, text_blocks, window_fits, windows
from costbook.session import cut_lineage

WINDOW_WORDS = 13
GRAM_WORDS = 5
BLOCK_WORDS = 2_000_000
SPANS, ITEMS, WORDS = "_overlap_spans", "_overlap_items", "_overlap_words"
MARKS = [
    T.StructField(WORDS, T.LongType()),
    T.StructField(SPANS, T.ArrayType(T.IntegerType())),
    T.StructField(ITEMS, T.ArrayType(T.StringType())),
]


def smallest_grams(hashes: np.ndarray) -> np.ndarray:
    """For each window of WINDOW_WORDS words the smallest hash of its grams."""
    grams, width = windows(hashes, GRAM_WORDS), WINDOW_WORDS - GRAM_WORDS + 1
    step = 1
    while step * 2 <= width:
        grams = np.minimum(grams[:-step], grams[step:]) if len(grams) > step else grams[:0]
        step *= 2
    rest = width - step
    return np.minimum(grams[:-rest], grams[rest:]) if rest and len(grams) > rest else grams if not rest else grams[:0]


class BenchmarkIndex:
    """Window hashes of some benchmark items, with the items that hold each window."""

    def __init__(self, item_ids: list, texts: list[str]):
        words, _, _ = find_words(pa.array(texts, pa.string()), LETTERS)
        counts, item = np.diff(words.first), words.text_of_word()
        fits = np.flatnonzero(window_fits(words, WINDOW_WORDS))
        self.known = HashLookup(smallest_grams(words.hash)[fits])
        keys, owners = [windows(words.hash, WINDOW_WORDS)[fits]], [item[fits]]
        short = [(int(n), i) for i, n in enumerate(counts) if 0 < n < WINDOW_WORDS]
        self.short_first = HashLookup(np.array([words.hash[words.first[i]] for _, i in short], np.uint64))
        self.short_lengths = sorted({n for n, _ in short})
        for n, i in short:
            keys.append(self.short_key(words.hash[words.first[i] : words.first[i + 1]], np.zeros(1, np.int64), n))
            owners.append(np.array([i]))
        key, owner = np.concatenate(keys), np.concatenate(owners)
        order = np.argsort(key, kind="stable")
        self.keys, self.owners, self.item_ids = key[order], owner[order], item_ids

    @staticmethod
    def short_key(hashes: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
        """The hash of the n words from each position on, told apart from those of other lengths."""
        out = np.full(len(at), n, np.uint64)
        for i in range(n):
            out = mix(out + hashes[at + i])
        return out

    def matches(self, words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, length and key of every window that the items hold."""
        fits = window_fits(words, WINDOW_WORDS)
        least = smallest_grams(words.hash)
        head = np.ones(len(least), bool)
        head[1:] = least[1:] != least[:-1]
        heads = np.flatnonzero(head)
        runs = self.known.positions(least[heads])
        ends = np.r_[heads[1:], len(least)]
        sizes = ends[runs] - heads[runs]
        at = np.repeat(heads[runs] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        at = at[fits[at]]
        key = np.zeros(len(at), np.uint64)
        for i in range(WINDOW_WORDS):
            key = key * BASE + words.hash[at + i]
        found, lengths, keys = [at], [np.full(len(at), WINDOW_WORDS)], [mix(key)]
        if self.short_lengths:
            first = self.short_first.positions(words.hash)
            last = np.repeat(words.first[1:], np.diff(words.first))[first]
            for n in self.short_lengths:
                at = first[first + n <= last]
                found.append(at)
                lengths.append(np.full(len(at), n))
                keys.append(self.short_key(words.hash, at, n))
        at, length, key = np.concatenate(found), np.concatenate(lengths), np.concatenate(keys)
        if not len(self.keys):
            return at[:0], length[:0], key[:0]
        same = self.keys[np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)] == key
        return at[same], length[same], key[same]

    def items_of(self, key: np.ndarray, text: np.ndarray) -> set[tuple[int, str]]:
        """Each (text, item id) whose text holds one of the item's windows."""
        low, high = np.searchsorted(self.keys, key), np.searchsorted(self.keys, key, side="right")
        pairs = {(t, o) for t, a, b in {*zip(text.tolist(), low.tolist(), high.tolist())} for o in self.owners[a:b].tolist()}
        return {(t, str(self.item_ids[o])) for t, o in pairs if self.item_ids[o] is not None}



def benchmark_blocks(benchmark: DataFrame, block_words: int) -> Iterator[BenchmarkIndex]:
    """Indexes over the benchmark's items, each of about `block_words` words."""
    ids, texts, size = [], [], 0
    for row in benchmark.select("item_id", "text").where("text IS NOT NULL").toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        size += row.text.count(" ") + 1
        if size >= block_words:
            yield BenchmarkIndex(ids, texts)
            ids, texts, size = [], [], 0
    if texts:
        yield BenchmarkIndex(ids, texts)


def marked(batch: pa.RecordBatch, index: BenchmarkIndex) -> pa.RecordBatch:
    """The batch with the spans and items of this index added to those it has."""
    words, _, _ = find_words(batch.column("text"), LETTERS)
    at, length, key = index.matches(words)
    text = np.searchsorted(words.first, at, side="right") - 1
    items = [[] for _ in range(batch.num_rows)]
    for t, item in index.items_of(key, text):
        items[t].append(item)
    names = batch.schema.names
    if SPANS in names:
        before = batch.column(SPANS)
        owner = np.repeat(np.arange(batch.num_rows), np.diff(before.offsets.to_numpy()))[::2]
        pairs = before.flatten().to_numpy().reshape(-1, 2)
        at = np.r_[at, pairs[:, 0] + words.first[owner]]
        length = np.r_[length, pairs[:, 1] - pairs[:, 0]]
        items = [sorted({*a, *b}) for a, b in zip(items, batch.column(ITEMS).to_pylist())]
        batch = batch.select([n for n in names if n not in (WORDS, SPANS, ITEMS)])
    depth = np.zeros(len(words.hash) + 1, np.int32)
    np.add.at(depth, at, 1)
    np.add.at(depth, at + length, -1)
    hit = np.zeros(len(words.hash) + 2, bool)
    hit[1:-1] = np.cumsum(depth[:-1]) > 0
    border = np.zeros(len(words.hash) + 1, bool)
    border[words.first] = True
    start = np.flatnonzero(hit[1:-1] & (~hit[:-2] | border[:-1]))
    end = np.flatnonzero(hit[1:-1] & (~hit[2:] | border[1:])) + 1
    base = words.first[np.searchsorted(words.first, start, side="right") - 1]
    spans = np.column_stack([start - base, end - base]).astype(np.int32).ravel()
    offsets = (2 * np.searchsorted(start, words.first)).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [*batch.columns, pa.array(np.diff(words.first)), pa.ListArray.from_arrays(offsets, spans), pa.array(items, pa.list_(pa.string()))],
        names=[*batch.schema.names, WORDS, SPANS, ITEMS],
    )


def mark_overlaps(documents: DataFrame, benchmark: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """All documents with the word spans and items they share with the benchmark.

    Adds `_overlap_words` (words of the text), `_overlap_spans` (first word and
    the word after the last of each span, one after another) and
    `_overlap_items` (distinct item ids as strings). A null text has no words.
    Items without words match nothing; those with fewer than 13 words match
    whole. An item without an id marks its spans but isn't listed. Repeated
    documents and items, and columns of any other name, are kept as they are.
    """
    spark = documents.sparkSession
    columns = [c for c in documents.columns if c not in (WORDS, SPANS, ITEMS)]
    documents, found = documents.select(columns), None
    for index in benchmark_blocks(benchmark, block_words):
        shared = spark.sparkContext.broadcast(index)

        def mark(batches, shared=shared):
            for batch in text_blocks(batches):
                yield marked(batch, shared.value)

        source = documents if found is None else cut_lineage(found)
        found = source.mapInArrow(mark, T.StructType([*documents.schema.fields, *MARKS]))
    if found is None:
        return mark_overlaps(documents, spark.createDataFrame([(None, "")], "item_id string, text string"), block_words)
    return found


def words_hit() -> Column:
    """The summed length of a document's spans."""
    signed = F.transform(SPANS, lambda x, i: F.when(i % 2 == 0, -x).otherwise(x))
    return F.aggregate(signed, F.lit(0).cast("bigint"), lambda total, x: total + x)


def overlap_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document how many of its words lie in benchmark passages, and of which items.

    A document is contaminated if at least one word in twenty is such a word.
    `items_sha256` digests the item ids, sorted as strings and joined by commas.
    """
    hit = words_hit()
    return (
        mark_overlaps(documents.select("doc_id", "text"), benchmark)
        .select("doc_id", F.col(WORDS).alias("n_words"), hit.alias("n_hit"), F.size(ITEMS).cast("bigint").alias("n_items"), F.sha2(F.concat_ws(",", F.array_sort(ITEMS)), 256).alias("items_sha256"))
        .withColumn("contaminated", F.expr("n_hit > 0 AND 20 * n_hit >= n_words"))
    )


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, of which less than a twentieth is benchmark text."""
    hit = words_hit()
    return mark_overlaps(documents, benchmark).where((hit == 0) | (20 * hit < F.col(WORDS))).select(documents.columns)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in all documents of a tables folder."""
    return overlap_report(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
