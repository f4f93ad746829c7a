"""Groups words that differ by one letter from a much more frequent one.

Words are compared through their letter counts: one edit changes the squared
distance of two count vectors by at most two, and a matrix product gives the
distances of a whole block of words at once. Pairs within that distance are
then compared letter by letter.

Blocks hold words that agree everywhere but in one stretch, the gap. Each word
is in one block per gap, so wherever an edit lies, both words meet in the block
of the gap around it. A block with too many words gets narrower gaps.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from costbook.session import cut_lineage

LETTERS = "a-zÀ-ÿ"
MIN_LENGTH = 7
MIN_COUNT = 2
#: How many times more frequent a word must be to count as the right form.
FREQUENCY_RATIO = 10
GAPS = 4
BLOCK_WORDS = 1000
TILE = 128
COUNTED = 200_000


def word_counts(documents: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """Words of `min_length` letters or more that occur `min_count` times or more in all texts, with their number `n`.

    A word is a longest run of A-Z, a-z and the characters U+00C0 to U+00FF; of
    these only A-Z are lower-cased. A null text has none.
    """
    pattern = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def rows(counts):
        return pa.RecordBatch.from_pydict({"word": pa.array(counts, pa.string()), "n": pa.array(counts.values(), pa.int64())})

    def count(batches):
        counts = Counter()
        for batch in batches:
            for text in batch.column("text"):
                counts.update(pattern.findall((text.as_py() or "").encode().lower().decode()))
                if len(counts) > COUNTED:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    counted = documents.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _block(length: Column, low: Column, high: Column) -> Column:
    """The hash of a word without its gap from `low` to `high`, for pairs whose shorter word has `length` letters."""
    word = F.col("word")
    after = F.length(word) - length + high
    return F.xxhash64(length, low, high, word.substr(F.lit(1), low), word.substr(after + 1, F.length(word)))


def _blocks(words: DataFrame, block_words: int) -> DataFrame:
    """One row per word, length of the shorter word of its pairs, and gap."""
    length = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("length")
    gap = F.explode(F.transform(F.sequence(F.lit(0), F.lit(GAPS - 1)), lambda i: F.struct((i * F.col("length") / GAPS).cast("int").alias("low"), ((i + 1) * F.col("length") / GAPS).cast("int").alias("high"))))
    rows = words.select("word", "n", length).where("length > 0").select("word", "n", "length", gap.alias("gap")).select("word", "n", "length", "gap.*").where("low < high")
    done = []
    while True:
        rows = rows.withColumn("block", _block(F.col("length"), F.col("low"), F.col("high")))
        crowded = cut_lineage(rows.where("high - low > 1").groupBy("block").count().where(F.col("count") > block_words).select("block"))
        if crowded.isEmpty():
            break
        done.append(rows.join(crowded, "block", "left_anti").select(rows.columns))
        middle = F.expr("(low + high) div 2").cast("int")
        halves = F.explode(F.array(F.struct("low", middle.alias("high")), F.struct(middle.alias("low"), "high"))).alias("gap")
        rows = rows.join(crowded, "block", "left_semi").select("word", "n", "length", halves).select("word", "n", "length", "gap.*")
    for part in done:
        rows = rows.unionByName(part)
    return rows


def edit_place(short: str, long: str) -> int:
    """The last place at which one inserted or replaced letter can turn `short` into `long`, or -1."""
    place = next((i for i, (a, b) in enumerate(zip(short, long)) if a != b), len(short))
    rest = short[place + 1 :] if len(short) == len(long) else short[place:]
    return place if rest == long[place + 1 :] else -1


def letter_counts(words: list[str]) -> np.ndarray:
    """How often each of 32 classes of letters occurs in each word; a-z have a class each."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32) % 32
    place = np.repeat(np.arange(len(words)), sizes) * 32 + letters
    return np.bincount(place, minlength=32 * len(words)).reshape(-1, 32).astype(np.float32)


def _pairs(table: pa.Table) -> pa.RecordBatch:
    """Both directions of every pair of near words among rows sorted by block."""
    block, length, low, high, n = (table.column(c).to_numpy() for c in ("block", "length", "low", "high", "n"))
    words = table.column("word").to_pylist()
    counts = letter_counts(words)
    square = (counts * counts).sum(1)
    longer = np.fromiter(map(len, words), np.int64, len(words)) > length
    left, right = [], []
    for start in range(0, len(words), TILE):
        end = min(start + TILE, len(words))
        stop = int(np.searchsorted(block, block[end - 1], side="right"))
        distance = square[start:end, None] + square[None, start:stop] - 2 * counts[start:end] @ counts[start:stop].T
        near = (distance <= 2) & (block[start:end, None] == block[None, start:stop]) & ~(longer[start:end, None] & longer[None, start:stop])
        for i, j in zip(*(x.tolist() for x in np.nonzero(np.triu(near, 1)))):
            i, j = start + i, start + j
            a, b = (j, i) if longer[i] else (i, j)
            place = edit_place(words[a], words[b])
            # An edit is counted in the one gap that holds its place.
            if words[a] != words[b] and (low[a] <= place < high[a] or place == length[a] == high[a]):
                left += (i, j)
                right += (j, i)
    word = table.column("word").combine_chunks()
    return pa.RecordBatch.from_arrays([word.take(pa.array(left, pa.int64())), word.take(pa.array(right, pa.int64())), pa.array(n[right] if right else [], pa.int64())], names=["word", "near", "near_n"])


def near_words(words: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """word, near, near_n: every ordered pair of distinct words that one inserted, deleted or replaced letter apart."""

    def compare(batches):
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest is not None else table
            if not table.num_rows:
                continue
            # The last block may go on in the next batch.
            block = table.column("block").to_numpy()
            cut = int(np.searchsorted(block, block[-1]))
            if cut:
                yield _pairs(table.slice(0, cut))
            rest = table.slice(cut)
        if rest is not None and rest.num_rows:
            yield _pairs(rest)

    rows = _blocks(words, block_words).select("block", "length", "low", "high", "word", "n")
    return rows.repartition("block").sortWithinPartitions("block").mapInArrow(compare, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """word, root: where following forms ends. Each round doubles the steps taken; forms grow in number, so none comes back."""
    steps = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = cut_lineage(steps.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        steps = further.select("word", "root")
        if further.where("moved").isEmpty():
            return steps


def spelling_groups(words: DataFrame, ratio: int = FREQUENCY_RATIO, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Per word its more frequent near form, the root that forms lead to, and the counts n, n_near and form_n.

    `words` holds distinct words and their number n. A word's form is the most
    frequent of its near words, if that occurs `ratio` times as often as the
    word or more; of equally frequent ones it is the first in code-point order.
    A word without a form has null there and is its own root.
    """
    words = cut_lineage(words.select("word", "n"))
    best = near_words(words, block_words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    likely = -F.col("best.rank") >= F.col("n") * ratio
    joined = words.join(best, "word", "left")
    named = cut_lineage(joined.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(likely, F.col("best.near")).alias("form"), F.when(likely, -F.col("best.rank")).alias("form_n")))
    return named.join(_roots(named.where("form IS NOT NULL")), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spelling_groups(documents: DataFrame) -> DataFrame:
    """Spelling groups of the words in all texts of `documents`."""
    return spelling_groups(word_counts(documents))
