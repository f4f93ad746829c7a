"""Shows how text filters overlap: what each removes, alone and in every order.

Four filters look at one text. The fifth drops texts that an earlier document
has too, which needs all texts: they are dealt out by ranges of prefixes, which
are longer where many texts begin alike, and each prefix's texts go into a
radix trie that keeps the least doc_id where a text ends.

What a filter removes in any order follows from how many documents fail each
set of filters, so documents are counted once, not once per order.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from costbook.llm.words import text_blocks
from costbook.session import cut_lineage

#: Few words, few distinct words, many capitals, symbols, and a repeated text.
FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
CAPITALS = bytes(range(65, 91))
SYMBOLS = b"#$%&*|"
PREFIX = 16
PREFIX_BYTES = 16 << 20


class RadixTrie:
    """Byte strings by shared beginnings; where one ends are its least id and the rows that gave it."""

    __slots__ = ("label", "children", "least", "rows")

    def __init__(self, label: bytes = b""):
        self.label = label
        self.children = {}
        self.least = None
        self.rows = []

    def insert(self, text: bytes, number: int, row) -> None:
        node, at = self, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = RadixTrie(text[at:])
            elif not text.startswith(child.label, at):
                child = node.children[text[at]] = child.split(text[at : at + len(child.label)])
            node, at = child, at + len(child.label)
        node.rows.append((number, row))
        node.least = number if node.least is None else min(node.least, number)

    def split(self, other: bytes) -> RadixTrie:
        """A new parent that holds what this label and `other` begin with."""
        low, high = 1, min(len(self.label), len(other))
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if other[:middle] == self.label[:middle] else (low, middle - 1)
        parent = RadixTrie(self.label[:low])
        self.label = self.label[low:]
        parent.children[self.label[0]] = self
        return parent

    def repeats(self) -> Iterator[tuple[object, bool]]:
        """Every inserted row and whether its text also came with a smaller number."""
        stack = [self]
        while stack:
            node = stack.pop()
            for number, row in node.rows:
                yield row, number > node.least
            stack.extend(node.children.values())


def failed_filters(text: str) -> int:
    """A bit for each of the first four filters that `text` fails."""
    data = text.encode()
    words = data.split()
    few = len(words) < 50
    poor = 100 * len(set(words)) < 65 * len(words)
    loud = 100 * (len(data) - len(data.translate(None, CAPITALS))) > 5 * len(text)
    return few | poor << 1 | loud << 2 | (len(data.translate(None, SYMBOLS)) < len(data)) << 3


def _judged(documents: DataFrame) -> DataFrame:
    """doc_id, number, part and failed filters of every row; the text only if no earlier document of its block has it."""

    def judge(batches):
        for batch in text_blocks(batches):
            texts = batch.column("text").to_pylist()
            failed = [failed_filters(text) for text in texts]
            trie = RadixTrie()
            for row, (number, text) in enumerate(zip(batch.column("number").to_pylist(), texts)):
                if number is None:
                    texts[row] = None
                else:
                    trie.insert(text.encode(), number, row)
            for row, repeated in trie.repeats():
                if repeated:
                    failed[row] |= REPEATED
                    texts[row] = None
            columns = [*(batch.column(c) for c in ("doc_id", "number", "part")), pa.array(failed, pa.int32()), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "number", "part", "failed", "text"])

    rows = documents.select(
        F.col("doc_id").cast("string").alias("doc_id"),
        F.expr("try_cast(doc_id AS long)").alias("number"),
        F.coalesce("source", F.lit("")).alias("part"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    return rows.mapInArrow(judge, "doc_id string, number long, part string, failed int, text string")


def _with_prefixes(texts: DataFrame, prefix_bytes: int) -> DataFrame:
    """Adds each text's shortest prefix that texts of no more than `prefix_bytes` share; equal texts have equal ones."""
    size, done = PREFIX, []
    rows = texts.withColumn("prefix", F.substring("text", 1, size))
    while True:
        longer = rows.where(F.length("text") > size).groupBy("prefix").agg(F.sum(F.octet_length("text")).alias("size"))
        crowded = cut_lineage(longer.where(F.col("size") > prefix_bytes).select("prefix"))
        if crowded.isEmpty():
            break
        done.append(rows.join(crowded, "prefix", "left_anti").select(rows.columns))
        size *= 8
        rows = rows.join(crowded, "prefix", "left_semi").select(texts.columns).withColumn("prefix", F.substring("text", 1, size))
    for part in done:
        rows = rows.unionByName(part)
    return rows


def failures(documents: DataFrame, prefix_bytes: int = PREFIX_BYTES) -> DataFrame:
    """doc_id (as text), part and `failed`, a bit per failed filter, of every row of `documents`.

    The part is the source, or empty text for null. A null text is empty. A
    text is repeated if a smaller doc_id has the same one; a doc_id that is
    null or no whole number has no order, so its row neither repeats nor is
    repeated.
    """

    def mark(batches):
        def finished(trie):
            rows = [(*row[:2], row[2] | repeated * REPEATED) for row, repeated in trie.repeats()]
            columns = list(zip(*rows)) or [[], [], []]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int32()))], names=["doc_id", "part", "failed"])

        trie, last = RadixTrie(), None
        for batch in batches:
            for doc_id, number, part, failed, text, prefix in zip(*(column.to_pylist() for column in batch.columns)):
                if prefix != last:
                    if trie.children or trie.rows:
                        yield finished(trie)
                    trie, last = RadixTrie(), prefix
                trie.insert(text.encode(), number, (doc_id, part, failed))
        yield finished(trie)

    judged = cut_lineage(_judged(documents))
    ranges = _with_prefixes(judged.where("text IS NOT NULL"), prefix_bytes).repartitionByRange("prefix").sortWithinPartitions("prefix")
    marked = ranges.select("doc_id", "number", "part", "failed", "text", "prefix").mapInArrow(mark, "doc_id string, part string, failed int")
    return marked.union(judged.where("text IS NULL").select("doc_id", "part", "failed"))


def _steps() -> Column:
    """All orders of the filters, each with its steps: the filters before a step and its own, as bits."""
    rows = []
    for order in itertools.permutations(FILTERS):
        earlier = 0
        for step, name in enumerate(order, 1):
            own = 1 << FILTERS.index(name)
            rows.append({"filter_order": "".join(order), "step": step, "earlier": earlier, "own": own})
            earlier |= own
    return F.from_json(F.lit(json.dumps(rows)), "array<struct<filter_order: string, step: int, earlier: int, own: int>>")


def filter_interactions(documents: DataFrame, labels: DataFrame, prefix_bytes: int = PREFIX_BYTES) -> DataFrame:
    """For each part, order of the five filters and step: what is kept, removed and lost there.

    `redundant` documents fail the step's filter but were removed earlier,
    `unique_fails` fail no other one. `good_lost` and `toxic_lost` count the
    removed ones that `labels` marks. `shapley` is what the filter removes in
    all orders together: of the orders, the k filters that a document fails
    come first equally often.
    """
    marks = labels.groupBy(F.col("doc_id").cast("string").alias("doc_id")).agg(F.max(F.expr("quality = 1")).alias("good"), F.max(F.expr("toxic = 1")).alias("toxic"))
    marked = failures(documents, prefix_bytes).join(marks, "doc_id", "left")
    cells = marked.groupBy("part", "failed").agg(F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("cells"))
    steps = parts.select("part", "cells", F.explode(_steps()).alias("at")).select("part", "cells", "at.*")

    def total(condition, value="n"):
        return F.aggregate("cells", F.lit(0).cast("long"), lambda sum_, cell: sum_ + F.when(condition(cell["failed"]), value(cell) if callable(value) else cell[value]).otherwise(0))

    def fails(failed, filters):
        return failed.bitwiseAND(F.col(filters)) != 0

    def removed(failed):
        return fails(failed, "own") & ~fails(failed, "earlier")

    orders = len(list(itertools.permutations(FILTERS)))
    return steps.select(
        "part",
        "filter_order",
        "step",
        total(lambda failed: ~fails(failed, "own") & ~fails(failed, "earlier")).alias("kept"),
        total(removed).alias("removed"),
        total(lambda failed: fails(failed, "own") & fails(failed, "earlier")).alias("redundant"),
        total(lambda failed: failed == F.col("own")).alias("unique_fails"),
        total(removed, "good").alias("good_lost"),
        total(removed, "toxic").alias("toxic_lost"),
        total(lambda failed: fails(failed, "own"), lambda cell: (cell["n"] * orders / F.bit_count(cell["failed"])).cast("long")).alias("shapley"),
    )


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How five filters interact on all documents of a tables folder, by source."""
    return filter_interactions(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/labels.parquet"))
