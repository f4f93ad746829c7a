"""A learned quality score for documents.

Every word has a vector that sums the random index vectors of its neighbours
over the whole corpus, so words used alike have similar vectors. A document is
described by the mean and the spread of its words' vectors, how far they lie
from those of the next words, and its length. A small network
learns from labelled documents to tell good from bad ones, and its outputs are
scaled so that they can be read as probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from costbook.llm.words import PRINTED, find_words, text_blocks

WORD_ROWS = 4096
DIMENSIONS = 32
#: Numbers that describe a document.
INPUTS = 3 * DIMENSIONS + 1
BLOCK_BYTES = 2 << 20
#: At most so many labelled documents are used to fit the network.
LABELLED_DOCUMENTS = 20_000
HIDDEN = 24
THRESHOLD = 0.7
SCORE = "_quality_score"
#: Words are runs of letters, of digits or of one kind of sign.
KINDS = np.arange(256, dtype=np.uint8)
KINDS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
KINDS[48:58] = 2


def word_rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The row of each word in the table of word vectors, and each text's first word."""
    words, _, _ = find_words(column, PRINTED, KINDS)
    return (words.hash >> np.uint64(52)).astype(np.int64), words.first


def learn_word_vectors(documents: DataFrame) -> np.ndarray:
    """Unit vectors of all word rows, from every text's neighbouring words.

    The table has WORD_ROWS x DIMENSIONS cells whatever the corpus; words share
    rows by hash. Each task adds up its own texts before the cells are summed.
    """
    random = np.random.default_rng(11)
    place, sign = random.integers(0, DIMENSIONS, WORD_ROWS), random.choice([-1.0, 1.0], WORD_ROWS)

    def add_up(batches):
        total = np.zeros(WORD_ROWS * DIMENSIONS)
        for batch in text_blocks(batches, limit=BLOCK_BYTES):
            row, first = word_rows(batch.column("text"))
            together = np.ones(max(0, len(row) - 1), bool)
            together[first[(first > 0) & (first < len(row))] - 1] = False
            left, right = row[:-1][together], row[1:][together]
            for word, near in ((left, right), (right, left)):
                total += np.bincount(word * DIMENSIONS + place[near], sign[near], len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], names=["cell", "n"])

    cells = documents.select("text").mapInArrow(add_up, "cell int, n double").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(WORD_ROWS * DIMENSIONS)
    table[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    table = table.reshape(WORD_ROWS, DIMENSIONS)
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pool(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of each text's word vectors, mean step from word to word, and log length; zeros without words."""
    row, first = word_rows(column)
    count = np.diff(first)
    out = np.zeros((len(column), INPUTS), np.float32)
    filled = np.flatnonzero(count)
    if len(filled):
        found = vectors[row]
        n = count[filled, None]
        mean = np.add.reduceat(found, first[filled]) / n
        square = np.add.reduceat(found * found, first[filled]) / n
        found[1:] -= found[:-1].copy()
        found[first[filled]] = 0
        step = np.add.reduceat(np.abs(found, out=found), first[filled]) / n
        out[filled] = np.hstack([mean, np.sqrt(np.maximum(square - mean * mean, 0)), step, np.log(n)])
    return out


@dataclass
class Network:
    """Two layers over standardised inputs, and the temperature its outputs are divided by."""

    middle: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def raw(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.layers
        return np.tanh((x - self.middle) / self.scale @ a + b) @ c + d[0]

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.raw(x) / self.temperature, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, steps: int = 3000, batch: int = 256) -> Network:
    """A network fitted to four fifths of the rows by Adam and calibrated on the rest.

    With labels of one class only, it always gives that class's smoothed share.
    """
    random = np.random.default_rng(5)
    width = x.shape[1]
    middle, scale = (x.mean(0), x.std(0) + 1e-6) if len(x) else (np.zeros(width), np.ones(width))
    share = (y.sum() + 1) / (len(y) + 2)
    if len(np.unique(y)) < 2 or len(y) < 10:
        return Network(middle, scale, [np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.array([np.log(share / (1 - share))])])
    order = random.permutation(len(x))
    held, used = order[: len(x) // 5], order[len(x) // 5 :]
    layers = [random.normal(0, width**-0.5, (width, HIDDEN)), np.zeros(HIDDEN), random.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
    net = Network(middle, scale, layers)
    mean, square = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    inputs = (x - middle) / scale
    for step in range(1, steps + 1):
        rows = used[random.integers(0, len(used), batch)]
        h = np.tanh(inputs[rows] @ layers[0] + layers[1])
        off = (1 / (1 + np.exp(-np.clip(h @ layers[2] + layers[3][0], -30, 30))) - y[rows]) / batch
        back = off[:, None] * layers[2] * (1 - h * h)
        slopes = [inputs[rows].T @ back + 1e-4 * layers[0], back.sum(0), h.T @ off + 1e-4 * layers[2], np.array([off.sum()])]
        rate = 0.01 * (1 - step / (steps + 1))
        for p, g, m, s in zip(layers, slopes, mean, square):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    raw = np.clip(net.raw(x[held]), -50, 50)
    temperatures = np.geomspace(0.25, 10, 60)
    net.temperature = float(min(temperatures, key=lambda t: np.logaddexp(0, np.where(y[held] == 1, -raw, raw) / t).mean()))
    return net


def train(documents: DataFrame, labels: DataFrame, most: int = LABELLED_DOCUMENTS) -> tuple[np.ndarray, Network]:
    """Word vectors of the corpus, and a network fitted to at most `most` labelled documents.

    Documents whose crc32(doc_id as text) leaves 2 when divided by 4 are never
    learnt from, so they can be used to measure the score. Labels without a
    doc_id or a quality are left out; of several for one document the lowest counts.
    """
    spark = documents.sparkSession
    vectors = spark.sparkContext.broadcast(learn_word_vectors(documents))
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sample = known.where(~held_out("doc_id")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).toPandas()
    quality = spark.sparkContext.broadcast(dict(zip(sample["doc_id"].tolist(), sample["quality"].tolist())))

    def describe(batches):
        for batch in batches:
            label = [quality.value.get(i) for i in batch.column("doc_id").to_pylist()]
            wanted = batch.append_column("label", pa.array(label, pa.int64())).filter(pa.array([x is not None for x in label]))
            for part in text_blocks([wanted], limit=BLOCK_BYTES):
                pooled = pool(part.column("text"), vectors.value)
                values = pa.FixedSizeListArray.from_arrays(pooled.ravel(), INPUTS).cast(pa.list_(pa.float32()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("label"), values], names=["doc_id", "label", "x"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.select("doc_id", "text").mapInArrow(describe, f"doc_id {kind}, label long, x array<float>").dropDuplicates(["doc_id"]).toPandas().sort_values("doc_id")
    x = np.array(rows["x"].tolist(), np.float64).reshape(-1, INPUTS)
    return vectors.value, fit(x, rows["label"].to_numpy(np.float64))


def held_out(column: str):
    return F.crc32(F.col(column).cast("string").cast("binary")) % 4 == 2


def with_scores(documents: DataFrame, vectors: np.ndarray, net: Network) -> DataFrame:
    """The documents with `_quality_score`, from 0 to 1; only the text is looked at. Null and empty texts are scored alike."""
    shared = documents.sparkSession.sparkContext.broadcast((vectors, net))

    def score(batches):
        table, network = shared.value
        for batch in text_blocks(batches, limit=BLOCK_BYTES):
            scores = network.probabilities(pool(batch.column("text"), table).astype(np.float64))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*batch.schema.names, SCORE])

    plain = documents.select([c for c in documents.columns if c != SCORE])
    return plain.mapInArrow(score, T.StructType([*plain.schema.fields, T.StructField(SCORE, T.DoubleType())]))


def good_documents(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents, with all their columns, that score at least `threshold`."""
    return with_scores(documents, *train(documents, labels)).where(F.col(SCORE) >= threshold).select(documents.columns)


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents of a tables folder, learnt from its labels."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    scored = with_scores(documents.select("doc_id", "text"), *train(documents, spark.read.parquet(f"{tables_dir}/labels.parquet")))
    return scored.select("doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), F.col(SCORE).alias("score"), (F.col(SCORE) >= THRESHOLD).cast("int").alias("predicted"))
