"""Counts the tokens of every document without keeping any token ids.

Each distinct pre-token of a block of documents is encoded once; its number of
pieces is then joined to where it occurs and summed per document. Blocks stay
in the task that read them, so nothing is shuffled, and a word that fills a
third of the corpus costs as little as any other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from costbook.llm.pretokens import encoder, split_keeping_space, tokenizer_file
from costbook.llm.words import text_blocks

TOKEN_LIMIT = 512


def with_token_counts(documents: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of every row; a null text counts as an empty one.

    `tokenizer` is the path of a byte-level BPE file that every executor can
    read. Special tokens are neither added nor left out: their strings inside a
    text count as one token. Rows are kept as often as they occur.
    """

    def count(batches):
        for batch in text_blocks(batches):
            texts = pc.fill_null(batch.column("text"), "")
            pieces, owner = split_keeping_space(texts, encoder(tokenizer).specials)
            n = np.bincount(owner, encoder(tokenizer).counts(pieces), len(texts)).astype(np.int64)
            size = pc.binary_length(texts).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), size, pa.array(n)], names=["doc_id", "n_bytes", "n_tokens"])

    columns = documents.select("doc_id", "text")
    return columns.mapInArrow(count, f"doc_id {columns.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Token counts of all documents of a tables folder, and whether a document exceeds `limit` tokens."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    counted = with_token_counts(documents, tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
