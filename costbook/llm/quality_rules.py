"""Keeps documents that read like their language.

Counting rules drop very short and repetitive texts. The others are scored by
a character n-gram model of the corpus's distinct texts, and a text goes if its mean cost
per character lies outside the band of its language, above it (noise, tables)
or below it (boilerplate, strings of signs).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from costbook.llm.perplexity import text_costs
from costbook.llm.words import PRINTED, count_by_text, find_words, hash_spans, mix, text_blocks, window_fits, windows
from costbook.session import cut_lineage

REPEAT_WORDS = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
#: Half the width of a band, in standard deviations of the language's texts.
BAND_DEVIATIONS = 4.0
#: A longer text isn't held to a narrower band than one of this many characters.
STEADY_CHARACTERS = 2000
#: Hashes of repeated texts are noted in so many slots.
SLOTS = 1 << 20
MARKS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


def repeated(keys: np.ndarray, later_only: bool) -> np.ndarray:
    """Whether each key occurs more than once; with `later_only`, whether it occurred before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    if not later_only:
        out[order[:-1][same]] = True
    return out


def text_counts(column: pa.Array) -> list[np.ndarray]:
    """The COUNTS of each text of a column."""
    words, data, offsets = find_words(column, PRINTED)
    in_words = (PRINTED[data] != 0) & (data & 0xC0 != 0x80)

    breaks = np.unique(np.r_[np.flatnonzero(data == 10) + 1, offsets[:-1]])
    breaks = breaks[breaks < len(data)]
    ends = np.r_[breaks[1:], len(data)]
    ends = ends - (data[ends - 1] == 10) if len(ends) else ends
    filled = np.searchsorted(words.start, ends) > np.searchsorted(words.start, breaks)
    line, text = breaks[filled], np.searchsorted(offsets, breaks[filled], side="right") - 1
    again = repeated(hash_spans(data, line, ends[filled]) ^ mix(text.astype(np.uint64)), later_only=True)

    fits = np.flatnonzero(window_fits(words, REPEAT_WORDS))
    owner = words.text_of_word()[fits].astype(np.uint64)
    twice = fits[repeated(windows(words.hash, REPEAT_WORDS)[fits] ^ mix(owner), later_only=False)]
    depth = np.zeros(len(words.hash) + 1, np.int32)
    depth[twice] += 1
    depth[twice + REPEAT_WORDS] -= 1
    return [
        np.diff(words.first),
        count_by_text(in_words, offsets),
        count_by_text(MARKS[data], offsets),
        np.bincount(text[again], minlength=len(column)),
        count_by_text(np.cumsum(depth[:-1]) > 0, words.first),
    ]


def distinct_texts(documents: DataFrame) -> DataFrame:
    """One row (text, copy) for each text; `copy` is its hash.

    Only texts whose slot also holds a repeated one are shuffled; the others occur once.
    """
    texts = documents.select("text", F.xxhash64("text").alias("copy"))
    repeated = texts.groupBy("copy").count().where("count > 1")
    slots = np.zeros(SLOTS, bool)
    slots[repeated.select(F.pmod("copy", F.lit(SLOTS)).alias("slot")).distinct().toArrow()["slot"].to_numpy()] = True
    shared = documents.sparkSession.sparkContext.broadcast(slots)

    def pick(noted: bool):
        def rows(batches):
            for batch in batches:
                yield batch.filter(pa.array(shared.value[batch.column("copy").to_numpy() % SLOTS] == noted))

        return texts.mapInArrow(rows, "text string, copy long")

    return pick(False).union(pick(True).dropDuplicates(["copy"]))


COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def judge_documents(documents: DataFrame, deviations: float = BAND_DEVIATIONS) -> DataFrame:
    """Counts and verdict of every document (columns doc_id, text and lang).

    A text of fewer than 10 words, or with more than a fifth of its words in
    repeated 5-word runs, fails at once; null and empty texts do. A language's
    band is centred on the median cost of its other texts; its width follows
    their spread, or that of all languages' texts if this is larger, and grows
    for short texts, whose cost varies more. Copies of a text count once in the
    model and the bands.
    Texts without a language share one band. Rows are kept as often as they occur.
    """
    costs = cut_lineage(text_costs(distinct_texts(documents)))

    def count(batches):
        for batch in text_blocks(batches):
            counts = text_counts(batch.column("text"))
            names = ["doc_id", "lang", "copy", *(field.split()[0] for field in COUNTS.split(", "))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("lang"), batch.column("copy"), *map(pa.array, counts)], names=names)

    columns = documents.select("doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"), F.xxhash64("text").alias("copy"), "text")
    kind = columns.schema["doc_id"].dataType.simpleString()
    failed = f"n_words < {LEAST_WORDS} OR 100 * n_repeat_words > {MOST_REPEATED_PERCENT} * n_words"
    counts = columns.mapInArrow(count, f"doc_id {kind}, lang string, copy long, {COUNTS}").withColumn("base_failed", F.expr(failed))
    counted = cut_lineage(counts.join(costs, "copy", "left"))
    good = cut_lineage(counted.where("NOT base_failed").groupBy("lang", "copy").agg(F.first("cost").alias("cost"), F.first("n_grams").alias("n_grams")))
    middle = good.groupBy("lang").agg(F.percentile_approx("cost", 0.5, 10000).alias("middle"))
    length = F.sqrt(F.greatest(F.lit(1), F.least("n_grams", F.lit(STEADY_CHARACTERS))))
    off = F.abs(F.col("cost") - F.col("middle")) * length
    # The median distance from the middle is 0.6745 standard deviations.
    spread = F.percentile_approx("off", 0.5, 10000) / 0.6745
    distances = good.join(middle, "lang").select("lang", off.alias("off"))
    least = distances.agg(spread.alias("least")).first().least
    spreads = distances.groupBy("lang").agg(F.greatest(spread, F.lit(least)).alias("spread"))
    bands = middle.join(spreads, "lang")
    half = F.col("spread") * deviations / length
    return (
        counted.drop("copy")
        .join(bands, "lang", "left")
        .withColumn("lowest", F.col("middle") - half)
        .withColumn("highest", F.col("middle") + half)
        .withColumn("kept", F.expr("NOT base_failed AND coalesce(cost BETWEEN lowest AND highest, true)"))
    )


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rules' counts and verdict for all documents of a tables folder."""
    judged = judge_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "cost", "lowest", "highest")
