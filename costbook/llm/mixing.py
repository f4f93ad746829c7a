"""Mixes the sources of a corpus to tempered weights.

A source's weight is its share of all tokens raised to an exponent between 0
(all sources alike) and 1 (as they are). The exponent is the least that keeps
the mixture within a target entropy and a limit on repetition. Weights are then
realised exactly: each source's documents are put in a random order block by
block, read as often as its budget of tokens allows, and spread evenly over the
blocks of the mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from costbook.session import cut_lineage

MOST_REPETITIONS = 2.0
ENTROPY_SHARE = 0.98
BLOCK_DOCUMENTS = 1000
MIXTURE_BLOCK_TOKENS = 1_000_000
SECTIONS = 64
ADDED = ("mix_epoch", "mix_tokens", "mix_block")
SOURCE, TOKENS, BLOCK, ORDER = "_mix_source", "_mix_tokens", "_mix_block", "_mix_order"


def find_exponent(sources: DataFrame, entropy_share: float, most_repetitions: float) -> float:
    """The least exponent that meets both limits, or 1 if none does.

    `sources` has the tokens of each. An interval is cut into 64 sections at a
    time, all tried in one aggregation, so the table of sources isn't collected.
    """
    low, high = 0.0, 1.0
    share = F.col("tokens") / F.sum("tokens").over(Window.partitionBy())
    shares = cut_lineage(sources.where("tokens > 0").select(share.alias("share")))
    for _ in range(3):
        step = (high - low) / SECTIONS
        powers = F.sequence(F.lit(0), F.lit(SECTIONS)).alias("i")
        tried = shares.select("share", F.explode(powers).alias("i")).withColumn("weight", F.pow("share", F.lit(low) + F.col("i") * step))
        # With weights w / W the entropy is log W - sum(w log w) / W.
        sums = tried.groupBy("i").agg(
            F.sum("weight").alias("total"),
            F.sum(F.col("weight") * F.log("weight")).alias("logs"),
            (F.max(F.col("weight") / F.col("share")) / F.min(F.col("weight") / F.col("share"))).alias("repetitions"),
            F.log(F.count("*")).alias("most"),
        )
        fits = (F.log("total") - F.col("logs") / F.col("total") <= F.col("most") * entropy_share + 1e-9) & (F.col("repetitions") <= most_repetitions + 1e-9)
        found = sums.where(fits).agg(F.min("i")).first()[0]
        if found is None:
            return high
        low, high = low + max(0, found - 1) * step, low + found * step
    return high


def read_in_turn(
    documents: DataFrame,
    budget_tokens: int | None = None,
    entropy_share: float = ENTROPY_SHARE,
    most_repetitions: float = MOST_REPETITIONS,
    seed: int = 1,
) -> DataFrame:
    """The readings of the mixture. Document columns are renamed to own_0, own_1 and so on, so that none clashes."""
    own = [f"own_{i}" for i in range(len(documents.columns))]
    doc_id, source, text = (own[documents.columns.index(c)] for c in ("doc_id", "source", "text"))
    blocks = max(1, documents.count() // BLOCK_DOCUMENTS)
    marked = documents.toDF(*own).select(
        "*",
        F.coalesce(F.col(source).cast("string"), F.lit("")).alias(SOURCE),
        F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("bigint").alias(TOKENS),
        F.xxhash64(doc_id, F.lit(seed)).alias(ORDER),
    ).withColumn(BLOCK, F.pmod(ORDER, F.lit(blocks)))

    sizes = cut_lineage(marked.groupBy(SOURCE, BLOCK).agg(F.sum(TOKENS).alias("tokens")))
    sources = cut_lineage(sizes.groupBy(SOURCE).agg(F.sum("tokens").alias("tokens")))
    exponent = find_exponent(sources, entropy_share, most_repetitions)
    # Readings of a source are weight / tokens, which is its tokens to this power but for a factor.
    relative = F.when(F.col("tokens") > 0, F.pow(F.col("tokens").cast("double"), F.lit(exponent - 1)))
    readings = sources.select(SOURCE, F.col("tokens").alias("source_tokens"), relative.alias("relative"))
    sums = readings.agg(F.min("relative").alias("least"), F.sum(F.col("relative") * F.col("source_tokens")).alias("total")).first()
    factor = 1.0 if not sums.least else budget_tokens / sums.total if budget_tokens is not None else 1 / sums.least
    readings = readings.withColumn("readings", F.coalesce(F.round(F.col("relative") * factor, 9), F.lit(1.0)))
    mixture_blocks = max(1, round((sums.total or 0) * factor / MIXTURE_BLOCK_TOKENS))

    before = F.sum("tokens").over(Window.partitionBy(SOURCE).orderBy(BLOCK)) - F.col("tokens")
    starts = sizes.select(SOURCE, BLOCK, before.alias("before")).join(readings, SOURCE)
    inside = F.sum(TOKENS).over(Window.partitionBy(SOURCE, BLOCK).orderBy(ORDER, doc_id).rowsBetween(Window.unboundedPreceding, 0)) - F.col(TOKENS)
    placed = marked.withColumn("_mix_inside", inside).join(starts, [SOURCE, BLOCK])
    place = (F.col("before") + F.col("_mix_inside")) / F.greatest("source_tokens", F.lit(1))
    # The reading of epoch k begins at k + place of its source, of `readings` in all.
    # A text without words may stand at the very end, where no reading begins; only a budget leaves texts out.
    fewest = F.lit(0) if budget_tokens is not None else F.when(F.col(TOKENS) == 0, 1).otherwise(0)
    times = F.greatest(fewest, F.ceil(F.col("readings") - place)).cast("int")
    read = placed.withColumn("_mix_place", place).withColumn("mix_epoch", F.explode(F.when(times > 0, F.sequence(F.lit(0), times - 1))))
    at = (F.col("mix_epoch") + F.col("_mix_place")) / F.col("readings")
    return read.select(*own, "mix_epoch", F.col(TOKENS).alias("mix_tokens"), F.least(F.floor(at * mixture_blocks), F.lit(mixture_blocks - 1)).alias("mix_block"))


def mixture(documents: DataFrame, **limits) -> DataFrame:
    """One row per reading of a document, with all its columns.

    Adds `mix_epoch` (0 for its first reading), `mix_tokens` (words of the text)
    and `mix_block`, the block of the mixture that the reading belongs to. Blocks
    hold about a million tokens, each in the weights of the whole. Without a
    budget the mixture is the smallest in which every document is read at least
    once. `entropy_share` is of the entropy of equal weights. Documents without
    a source form one. Those without words are read once. Equal rows are read
    as often as they occur. Columns of the documents that are named like the
    added ones are left out. `limits` are those of `read_in_turn`.
    """
    kept = [F.col(f"own_{i}").alias(c) for i, c in enumerate(documents.columns) if c not in ADDED]
    return read_in_turn(documents, **limits).select(*kept, *ADDED)


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The documents as often as the mixture reads them, with their own columns, whatever their names."""
    return read_in_turn(documents).drop(*ADDED).toDF(*documents.columns)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mixture of all documents of a tables folder: one row per reading."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return mixture(documents.select("doc_id", "source", "text")).select("doc_id", "source", "mix_epoch", "mix_tokens", "mix_block")
