"""Scores documents by how much more they read like a target than like the corpus.

Two bigram models, one of the target's texts and one of all documents, share
one vocabulary and one smoothing. A document's score is the mean over its words
of the background model's loss less the target model's. Every distinct word and
word pair has its own count, so the models grow with the corpus.

Documents are dealt into blocks. A block asks once for the corpus-wide count of
each distinct word and pair it holds, and then scores its own texts. Questions
travel as sorted arrays of hashes, one for each range of hashes, and the counts
come back in the same order, so neither side repeats a key.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from costbook.llm.words import BASE, BLOCK_BYTES, PRINTED, find_words, mix

PRIOR = 20.0
ASKED = pa.schema([("block", pa.int64()), ("part", pa.int64()), ("keys", pa.binary()), ("whole", pa.binary()), ("near", pa.binary())])


def pack(values: np.ndarray) -> bytes:
    """64-bit values as bytes: all lowest ones first, all highest last, so that Spark's shuffle compresses small values well."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel()


class BlockCounts:
    """Words of a block of texts, and how often its distinct words and pairs occur in it.

    Key 0 stands for any word, so its count is the number of words.
    """

    def __init__(self, block: pa.Table):
        words, _, _ = find_words(block.column("text").combine_chunks(), PRINTED)
        self.n_words = np.diff(words.first)
        self.text = words.text_of_word()
        self.follows = np.ones(len(self.text), bool)  # a text's first word makes no pair
        self.follows[words.first[:-1][self.n_words > 0]] = False
        after = np.flatnonzero(self.follows)
        pairs = mix(words.hash[after - 1] * BASE + words.hash[after])
        self.keys, self.place = np.unique(np.r_[np.uint64(0), words.hash, pairs], return_inverse=True)

    def count(self, chosen: np.ndarray) -> np.ndarray:
        """Each key's occurrences in the chosen texts."""
        word = chosen[self.text]
        return np.bincount(self.place, np.r_[word.sum(), word, word[self.follows]], len(self.keys)).astype(np.int64)

    def by_word(self, counts: np.ndarray) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
        """From every key's count: the total, and each word's count, that of the word before, and that of both together."""
        found = counts[self.place]
        word = found[1 : len(self.text) + 1]
        before, pair = np.zeros_like(word), np.zeros_like(word)
        before[self.follows] = word[:-1][self.follows[1:]]
        pair[self.follows] = found[len(self.text) + 1 :]
        return int(found[0]), word, before, pair


def ask(ranges: int):
    """For a block, one row for each range of hashes: the steps between the keys in it, and their counts in the block."""

    def questions(block: pa.Table, examples: pa.Table) -> pa.Table:
        if not block.num_rows:  # examples that no text belongs to
            return ASKED.empty_table()
        own, whole = BlockCounts(block), block.column("whole")
        near = pc.invert(whole)
        if examples.num_rows:  # a side without rows comes without columns
            near = pc.or_(near, pc.is_in(block.column("doc_id"), examples.column("doc_id").combine_chunks()))
        counts = [own.count(marks.to_numpy()) for marks in (whole, near)]
        part = (own.keys >> np.uint64(64 - ranges)).astype(np.int64)
        parts, start = np.unique(part, return_index=True)
        cut = [np.split(x, start[1:]) for x in (own.keys, *counts)]
        cut[0] = [np.diff(keys, prepend=np.uint64(0)) for keys in cut[0]]
        return pa.table([pa.repeat(block.column("block")[0], len(parts)), parts, *([pack(x) for x in column] for column in cut)], schema=ASKED)

    return questions


def answer(asked: pa.Table) -> pa.Table:
    """For one range of hashes, the counts over all blocks, in the order of each block's question."""
    keys = [np.cumsum(unpack(x)) for x in asked.column("keys").to_pylist()]
    _, place = np.unique(np.concatenate(keys), return_inverse=True)
    ends = np.cumsum([len(x) for x in keys])
    columns = [asked.column("block"), asked.column("part")]
    for model in ("whole", "near"):
        counts = np.concatenate([unpack(x) for x in asked.column(model).to_pylist()])
        total = np.bincount(place, counts).astype(np.int64)[place]
        columns.append(pa.array([pack(x) for x in np.split(total, ends[:-1])], pa.binary()))
    return pa.table(columns, names=["block", "part", "whole", "near"])


def score(block: pa.Table, answers: pa.Table) -> pa.Table:
    """doc_id, n_words and score of a block's documents.

    A word's probability given the word before is backed by its plain one, and
    this by the shared vocabulary's. A text's first word has the plain one.
    """
    own, answers = BlockCounts(block), answers.sort_by("part")
    models = [own.by_word(np.concatenate([unpack(x) for x in answers.column(model).to_pylist()])) for model in ("near", "whole")]
    vocabulary = sum(word for _, word, _, _ in models) / max(1, sum(total for total, _, _, _ in models))
    near, whole = ((pair + PRIOR * (word + PRIOR * vocabulary) / (total + PRIOR)) / (before + PRIOR) for total, word, before, pair in models)
    gain = np.bincount(own.text, np.log2(near / whole), len(own.n_words)) / np.maximum(own.n_words, 1)
    scored = pa.table([block.column("doc_id"), pa.array(own.n_words), pa.array(gain)], names=["doc_id", "n_words", "score"])
    return scored.filter(block.column("whole"))


def score_texts(texts: DataFrame, examples: DataFrame) -> DataFrame:
    """Scores the texts marked `whole`, the corpus; the target is the others and those that `examples` names.

    Takes place (a hash to deal by), doc_id, text and whole, and place and
    doc_id of the examples, whose places must be those of their texts.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    # The block follows from the row alone, so a task that runs again deals alike.
    block = F.pmod("place", F.lit(blocks)).alias("block")
    dealt = texts.select(block, "doc_id", "text", "whole").groupBy("block")
    asked = dealt.cogroup(examples.select(block, "doc_id").groupBy("block")).applyInArrow(ask(max(1, (blocks // 2).bit_length())), "block long, part long, keys binary, whole binary, near binary")
    answers = asked.groupBy("part").applyInArrow(answer, "block long, part long, whole binary, near binary")
    kind = texts.schema["doc_id"].dataType.simpleString()
    return dealt.cogroup(answers.groupBy("block")).applyInArrow(score, f"doc_id {kind}, n_words long, score double")


def with_language_scores(documents: DataFrame, target: DataFrame) -> DataFrame:
    """doc_id, n_words and score of every document; above 0 it reads more like `target` (column text).

    All texts of both tables are counted. A text without words scores 0. Rows
    are kept as often as they occur.
    """
    kind = documents.schema["doc_id"].dataType
    texts = documents.select("doc_id", "text", F.lit(True).alias("whole")).union(target.select(F.lit(None).cast(kind), "text", F.lit(False)))
    texts = texts.select(F.xxhash64("doc_id", "text").alias("place"), "*")
    return score_texts(texts, texts.where("false"))


def with_scores_by_example(documents: DataFrame, examples: DataFrame) -> DataFrame:
    """The same scores, with those documents as target whose doc_id is in `examples`.

    Their texts needn't be found and sent a second time. Documents that share
    an id are scored in one block.
    """
    kind = documents.schema["doc_id"].dataType
    texts = documents.select(F.xxhash64("doc_id", F.when(F.isnull("doc_id"), F.col("text"))).alias("place"), "doc_id", "text", F.lit(True).alias("whole"))
    named = examples.select(F.col("doc_id").cast(kind)).where("doc_id IS NOT NULL").distinct()
    return score_texts(texts, named.select(F.xxhash64("doc_id", F.lit(None).cast("string")).alias("place"), "doc_id"))


def document_language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores all documents of a tables folder against those labelled as good and harmless."""
    documents, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    return with_scores_by_example(documents, labels.where("quality = 1 AND toxic = 0"))
