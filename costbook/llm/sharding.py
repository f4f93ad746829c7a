"""Divides documents into shards of a limited size by extendible hashing.

A directory is indexed by the first bits of a document's hash. It begins with
one bucket for all; only buckets over the byte limit are split, on one more
bit, until each fits. New documents change only the buckets they fall into.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from costbook.session import cut_lineage

SHARD_BYTES = 64 << 20
SPARE_BITS = 5
MOST_BITS = 60
HASH, CELL, DEPTH = "_shard_hash", "_shard_cell", "_shard_depth"


def prefix(bits: int) -> Column:
    """The first `bits` bits of the hash; 0 for none."""
    return F.when(F.lit(bits) == 0, F.lit(0).cast("bigint")).otherwise(F.expr(f"shiftrightunsigned({HASH}, {64 - bits})"))


def directory(sizes: DataFrame, limit: int) -> tuple[DataFrame, int]:
    """For each cell of the returned number of bits, how many of them name its bucket.

    `sizes` has the hash and bytes of every document.
    """
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    bits = min(MOST_BITS, (total // limit).bit_length() + SPARE_BITS)
    while True:
        cells = cut_lineage(sizes.groupBy(prefix(bits).alias(CELL)).agg(F.sum("bytes").alias("bytes"), F.min(HASH).alias("low"), F.max(HASH).alias("high")))
        over = cells.where((F.col("bytes") > limit) & (F.col("low") != F.col("high")))
        if bits >= MOST_BITS or over.isEmpty():
            break
        bits = min(MOST_BITS, bits + SPARE_BITS)
    # Every bucket that a cell could belong to, from the whole down to the cell itself.
    chain = cells.select(CELL, "bytes", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth")).withColumn("bucket", F.expr(f"shiftright({CELL}, {bits} - depth)"))
    fitting = chain.groupBy("depth", "bucket").agg(F.sum("bytes").alias("bytes")).where((F.col("bytes") <= limit) | (F.col("depth") == bits)).select("depth", "bucket")
    return chain.join(fitting, ["depth", "bucket"]).groupBy(CELL).agg(F.min("depth").alias(DEPTH)), bits


def with_shards(documents: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """The documents with `shard`, the hash bits that name their shard ("all" if one holds everything).

    No shard has more than `limit` bytes of UTF-8 text, unless a single text
    has, or copies of one row have, since these share a hash; they then have a
    shard of their own. Null texts have no bytes.
    """
    columns = [c for c in documents.columns if c != "shard"]
    hashed = documents.select(*columns, F.xxhash64("doc_id", "text").alias(HASH))
    sizes = cut_lineage(hashed.select(HASH, F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("bytes")))
    depths, bits = directory(sizes, limit)
    named = hashed.withColumn(CELL, prefix(bits)).join(cut_lineage(depths), CELL)
    path = F.substring(F.lpad(F.bin(CELL), bits, "0"), F.lit(1), F.col(DEPTH))
    return named.select(*columns, F.when(F.col(DEPTH) == 0, F.lit("all")).otherwise(path).alias("shard"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Writes each shard to a folder of its own."""
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and size of every document of a tables folder."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return with_shards(documents).select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes"), "shard")
