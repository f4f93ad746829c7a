"""Groups of nearly equal documents by minwise hashing with darts.

A document is a set of 5-word shingles; how often it repeats one doesn't count.
Every shingle throws hashed darts at random coordinates and times, the same in
every document that has the shingle. The earliest dart of each coordinate is the
signature; two documents share it with the probability of their Jaccard
similarity. Only as many darts are thrown as are needed to fill all coordinates,
however long the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from costbook.llm.near_copies import PARTNERS, flipped_bits, groups, links, signature_columns
from costbook.llm.words import BASE, LETTERS, Words, find_words, mix, text_blocks, window_fits, windows
from costbook.session import cut_lineage

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 16
BAND_ROWS = 5
COORDINATES = BANDS * BAND_ROWS
SKETCH_WORDS = 32
SIGNED = ["bands", "marks", "shingles", "sketch"]
STEP = np.uint64(0xD1342543DE82EF95)


def shingle_hashes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all 5-word runs and their texts; a shorter text is one run."""
    fits = np.flatnonzero(window_fits(words, SHINGLE_WORDS))
    count = np.diff(words.first)
    short = np.flatnonzero((count > 0) & (count < SHINGLE_WORDS))
    whole = count[short].astype(np.uint64)
    for i in range(SHINGLE_WORDS - 1):
        more = i < count[short]
        at = np.minimum(words.first[short] + i, max(0, len(words.hash) - 1))
        whole = np.where(more, mix(whole + words.hash[at]) if len(short) else whole, whole)
    return np.r_[windows(words.hash, SHINGLE_WORDS)[fits], whole], np.r_[words.text_of_word()[fits], short]


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return shingle_hashes(find_words(column, LETTERS)[0])


def distinct_shingles(shingle: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's shingles once."""
    order = np.argsort(key := shingle ^ mix(text.astype(np.uint64)), kind="stable")
    start = order[np.flatnonzero(np.r_[True, key[order][1:] != key[order][:-1]])] if len(key) else order
    return shingle[start], text[start]


def throw_darts(shingle: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """The time of the earliest dart at each coordinate, for each text; infinite without shingles."""
    shingle, text = distinct_shingles(shingle, text)
    seed = mix(shingle)
    total = np.bincount(text, minlength=texts)
    until = COORDINATES * (np.log(COORDINATES) + 2) / np.maximum(total, 1)

    first = np.full(texts * COORDINATES, np.inf)
    now, thrown = np.zeros(len(seed)), np.zeros(len(seed), np.uint64)
    active = np.arange(len(seed))
    while len(active):
        while len(active):
            many = int(np.clip(300_000 // len(active), 1, 64))
            dart = mix(seed[active, None] + (thrown[active, None] + np.arange(1, many + 1, dtype=np.uint64)) * BASE)
            wait = -np.log((dart >> np.uint64(11)) * 2.0**-53 + 2.0**-54)
            time = np.cumsum(np.column_stack([now[active], wait]), axis=1)[:, 1:]
            where = mix(dart + STEP)
            hit = time < until[text[active], None]
            coordinate = text[active, None] * COORDINATES + ((where & np.uint64(0xFFFFFFFF)) % np.uint64(COORDINATES)).astype(np.int64)
            np.minimum.at(first, coordinate[hit], time[hit])
            going = time[:, -1] < until[text[active]]
            now[active[going]] = time[going, -1]
            thrown[active[going]] += np.uint64(many)
            active = active[going]
        # The rare texts with an empty coordinate get darts for longer.
        empty = np.isinf(first).reshape(texts, COORDINATES).any(1) & (total > 0)
        until = np.where(empty, until * 2, until)
        active = np.flatnonzero(empty[text])
    return first.reshape(texts, COORDINATES)


def signatures(documents: DataFrame) -> DataFrame:
    """id, two hashes of the words in order (0, 0 without words), the bands, marks, number of shingles and sketch of every document."""

    def sign(batches):
        for batch in text_blocks(batches):
            words, _, _ = find_words(batch.column("text"), LETTERS)
            shingle, text = distinct_shingles(*shingle_hashes(words))
            columns = signature_columns(throw_darts(shingle, text, batch.num_rows), BANDS)
            columns += [pa.array(np.bincount(text, minlength=batch.num_rows)), flipped_bits(shingle, text, batch.num_rows, SKETCH_WORDS)]
            place = np.arange(len(words.hash)) - np.repeat(words.first[:-1], np.diff(words.first))
            copies = []
            for seed in (1, 2):
                sums = np.zeros(len(words.hash) + 1, np.uint64)
                np.cumsum(mix(words.hash + mix(place.astype(np.uint64) * np.uint64(2) + np.uint64(seed * 7919))), out=sums[1:])
                copies.append(pa.array((sums[words.first[1:]] - sums[words.first[:-1]]).view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), *copies, *columns], names=["id", "copy_a", "copy_b", *SIGNED])

    source = documents.select(F.col("doc_id").cast("long").alias("id"), "text").where("id IS NOT NULL")
    return source.mapInArrow(sign, "id long, copy_a long, copy_b long, bands array<long>, marks array<long>, shingles long, sketch array<long>")


def near_duplicate_groups(documents: DataFrame, threshold: float = SIMILARITY, partners: int | None = PARTNERS) -> DataFrame:
    """Per distinct doc_id: group_id, the least doc_id of its group of near copies, and whether it is that one.

    Documents are linked if the Jaccard similarity of their 5-word shingles is
    at least `threshold`, or if their words are equal; groups follow links.
    A document without words is a group of its own. Rows without a doc_id are
    left out; rows that share one are one document. In crowded buckets a text is
    first compared with its closest `partners` in each round, then with the rest.
    """
    signed = cut_lineage(signatures(documents))
    worded = signed.where("copy_a != 0 OR copy_b != 0")
    first = cut_lineage(worded.groupBy("copy_a", "copy_b").agg(F.min(F.struct("id", *SIGNED)).alias("x")).select("copy_a", "copy_b", "x.*"))
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text").where("id IS NOT NULL")
    linked = groups(links(first, texts, shingles, threshold, COORDINATES, partners))
    exact = worded.join(first.select("copy_a", "copy_b", F.col("id").alias("first")), ["copy_a", "copy_b"]).select("id", "first")
    named = exact.join(linked.select(F.col("id").alias("first"), "root"), "first", "left").select("id", F.coalesce("root", "first").alias("root"))
    alone = signed.where("copy_a = 0 AND copy_b = 0").select("id", F.col("id").alias("root"))
    rows = named.union(alone).groupBy("id").agg(F.min("root").alias("root"))
    return rows.select(F.col("id").alias("doc_id"), F.col("root").alias("group_id"), (F.col("id") == F.col("root")).alias("kept"))


def one_of_each_group(documents: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """The documents, with all their columns, that come first in their group of near copies.

    Rows without a doc_id all stay. Of rows that share a doc_id one stays.
    """
    dropped = cut_lineage(near_duplicate_groups(documents, threshold).where("NOT kept").select("doc_id"))
    left = documents.join(dropped, "doc_id", "left_anti").select(documents.columns)
    repeated = cut_lineage(documents.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return left
    once = left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return left.join(repeated, "doc_id", "left_anti").select(documents.columns).union(once.select(documents.columns))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies among all documents of a tables folder."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
