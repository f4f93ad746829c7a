"""Writes a tokenized corpus compactly and reads it back.

Token ids are replaced by their rank in the corpus, the commonest token being
0, so most of them fit in one byte. Ranks are stored in one to four bytes
each; the byte lengths stand apart from the data, two bits per rank and four
ranks to a control byte. Both parts can then be decoded by whole arrays: a
table gives the four lengths of every possible control byte.

A folder holds `ranks` (the token id of each rank) and `blocks` (runs of
documents in ascending doc_id order), both as Parquet, which any file system
that Spark reaches can hold.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from costbook.llm.pretokens import encoder, split_dropping_space, tokenizer_file
from costbook.llm.words import text_blocks
from costbook.session import cut_lineage, new_output_dir

END_ID = 2
VOCABULARY = 1 << 16
BLOCK_TOKENS = 1 << 20
#: Byte lengths of the four ranks that each control byte describes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit values."""
    values = values.astype("<u4")
    size = 1 + (values > 0xFF) + (values > 0xFFFF) + (values > 0xFFFFFF).astype(np.int64)
    codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    codes[: len(values)] = size - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1).astype(np.uint8)
    data = values.view(np.uint8).reshape(-1, 4)[np.arange(4) < size[:, None]]
    return control.tobytes(), data.tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The values that `pack` was given."""
    size = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    out = np.zeros((count, 4), np.uint8)
    out[np.arange(4) < size[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").ravel()


def encode_documents(documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """doc_id and ids (16 or 32 bits each, as `wide` tells) of each document, with `end_id` at its end."""

    def encode(batches):
        for batch in text_blocks(batches):
            texts = pc.fill_null(batch.column("text"), "")
            pieces, owner = split_dropping_space(texts)
            ids, sizes = encoder(tokenizer).tokens(pieces)
            count = np.bincount(owner, sizes, len(texts)).astype(np.int64)
            stop = np.cumsum(count)
            ids = np.insert(ids, stop, end_id).astype("<u2" if ids.max(initial=end_id) < VOCABULARY else "<u4")
            border = np.r_[0, stop + np.arange(1, len(texts) + 1)] * ids.itemsize
            packed = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(border.astype(np.int32)), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), packed, pa.array(np.full(len(texts), ids.itemsize == 4))], names=["doc_id", "ids", "wide"])

    columns = documents.select("doc_id", "text")
    return columns.mapInArrow(encode, f"doc_id {columns.schema['doc_id'].dataType.simpleString()}, ids binary, wide boolean")


def unpacked_ids(ids: bytes, wide: bool) -> np.ndarray:
    return np.frombuffer(ids, "<u4" if wide else "<u2")


def token_frequencies(encoded: DataFrame) -> DataFrame:
    """How often each token id occurs: each task adds up its own before they are summed."""

    def count(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            for wide in (False, True):
                part = batch.filter(pc.equal(batch.column("wide"), wide)).column("ids")
                ids = unpacked_ids(b"".join(part.to_pylist()), wide)
                found = np.bincount(ids, minlength=len(total))
                found[: len(total)] += total
                total = found
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["id", "n"])

    return encoded.mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_tokens(documents: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Tokenizes whole documents and writes them to a new folder, in ascending doc_id order.

    A null text has only its end id. Rows without a doc_id come first; rows
    that share one follow each other. `tokenizer` is the path of a tokenizer
    file, of at most as many entries as a driver can hold several times over
    (the ranks of all its ids are broadcast).
    """
    spark = documents.sparkSession
    encoded = cut_lineage(encode_documents(documents, tokenizer, end_id))
    ranks = token_frequencies(encoded).orderBy(F.desc("n"), "id").toPandas()
    spark.createDataFrame(ranks.reset_index(names="rank")[["rank", "id"]].astype("int64"), "rank long, id long").coalesce(1).write.parquet(f"{path}/ranks")
    rank_of = np.zeros(int(ranks["id"].max()) + 1 if len(ranks) else 1, np.uint32)
    rank_of[ranks["id"].to_numpy(np.int64)] = np.arange(len(ranks))
    shared = spark.sparkContext.broadcast(rank_of)

    def to_blocks(batches):
        from pyspark import TaskContext

        part, number, ids, docs = TaskContext.get().partitionId(), 0, [], []

        def block():
            sizes = np.array([len(x) for x in ids], np.int64)
            control, data = pack(shared.value[np.concatenate(ids)])
            return pa.RecordBatch.from_pylist([{"part": part, "block": number, "doc_ids": docs, "sizes": sizes.tolist(), "control": control, "data": data}], schema=layout)

        layout = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(doc_type)), ("sizes", pa.list_(pa.int64())), ("control", pa.binary()), ("data", pa.binary())])
        total = 0
        for batch in batches:
            for doc, packed, wide in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "ids", "wide"))):
                docs.append(doc)
                ids.append(unpacked_ids(packed, wide))
                total += len(ids[-1])
                if total >= BLOCK_TOKENS:
                    yield block()
                    number, total, ids, docs = number + 1, 0, [], []
        if docs:
            yield block()

    kind = encoded.schema["doc_id"].dataType.simpleString()
    doc_type = {"int": pa.int32(), "string": pa.string()}.get(kind, pa.int64())
    partitions = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = encoded.repartitionByRange(partitions, F.col("doc_id")).sortWithinPartitions("doc_id")
    ordered.mapInArrow(to_blocks, f"part int, block int, doc_ids array<{kind}>, sizes array<long>, control binary, data binary").write.parquet(f"{path}/blocks")


def read_tokens(spark: SparkSession, path: str, function, fields: str) -> DataFrame:
    """Decodes each block of a folder and returns the rows that `function` makes of it.

    `function` gets the block's doc_ids, the offset of each document in the
    whole corpus, their lengths and all their ids, and returns a list of columns.
    """
    ids = spark.read.parquet(f"{path}/ranks").toPandas().sort_values("rank")["id"].to_numpy(np.uint32)
    shared = spark.sparkContext.broadcast(ids)
    blocks = spark.read.parquet(f"{path}/blocks")
    size = F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, x: a + x)
    totals = blocks.groupBy("part").agg(F.sum(size).alias("total"))
    before_part = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before_part"))
    before_block = blocks.select("part", "block", (F.sum(size).over(Window.partitionBy("part").orderBy("block")) - size).alias("before_block"))
    starts = before_block.join(before_part, "part").select("part", "block", (F.col("before_part") + F.col("before_block")).alias("start"))

    def decode(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                docs = batch.column("doc_ids")[row].values
                start, control, data = (batch.column(c)[row].as_py() for c in ("start", "control", "data"))
                sizes = batch.column("sizes")[row].values.to_numpy()
                tokens = shared.value[unpack(control, data, int(sizes.sum()))]
                columns = function(docs, start + np.cumsum(sizes) - sizes, sizes, tokens)
                yield pa.RecordBatch.from_arrays(columns, names=[f"c{i}" for i in range(len(columns))])

    return blocks.join(starts, ["part", "block"]).mapInArrow(decode, fields)


def digests(docs: pa.Array, starts: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> list[pa.Array]:
    """Each document's place in the corpus and the CRC-32 of its ids as little-endian 32-bit numbers."""
    raw, border = memoryview(ids.astype("<u4").tobytes()), np.r_[0, np.cumsum(sizes)] * 4
    return [docs, pa.array(starts), pa.array(sizes), pa.array([zlib.crc32(raw[a:b]) for a, b in zip(border[:-1], border[1:])], pa.int64())]


def tokenized_corpus(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes all documents of a tables folder as token files and describes each document as read back from them."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    path = new_output_dir(spark, "token-files")
    write_tokens(documents, path, tokenizer_file("word_bpe_49k.json", tokenizer_dir))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return read_tokens(spark, path, digests, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")
