"""Material descriptions: variant groups, similarity clusters, price statistics and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costbook.functions.text import material_key
from costbook.operators.common import active
from costbook.session import cut_lineage

TREND_ORIGIN = "2019-01-01"


def with_material_key(purchases: DataFrame) -> DataFrame:
    return purchases.withColumn("material_key", material_key("material_description"))


def material_description_groups(purchases: DataFrame) -> DataFrame:
    """Descriptions differing only in case or spacing, grouped under one key (archived included).

    Two partial aggregations: rows per (key, description), then per key. The
    main variant is the description with most rows, ties to the smallest by
    code point, chosen with `min_by` on (-rows, description).
    """
    per_variant = (
        with_material_key(purchases)
        .groupBy("material_key", "material_description")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return per_variant.groupBy("material_key").agg(
        F.count(F.lit(1)).alias("variants"),
        F.sum("rows").alias("purchases"),
        F.min_by("material_description", F.struct((-F.col("rows")).alias("r"), F.col("material_description").alias("d"))).alias(
            "main_variant"
        ),
    ).select(
        "material_key",
        F.col("variants").cast("long"),
        F.col("purchases").cast("long"),
        "main_variant",
    )


def approx_median_unit_cost(purchases: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median unit cost per material key over active purchases.

    `percentile_approx` keeps a mergeable quantile summary per key (partial
    aggregation, bounded memory) and returns a value of the group whose rank
    is within n / accuracy of the true median rank.
    """
    live = with_material_key(active(purchases))
    return live.groupBy("material_key").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.percentile_approx(F.col("unit_cost").cast("double"), 0.5, accuracy).alias("approx_median_unit_cost"),
    )


def approx_distinct_materials_by_vendor(purchases: DataFrame) -> DataFrame:
    """Distinct material keys per vendor over active purchases.

    Distinct (vendor, key) pairs are far fewer than purchases, so they are
    found with a partial aggregation and counted: the count is exact (within
    any stated error) and costs one shuffle of pairs, less than carrying a
    HyperLogLog register array per vendor through every partition.
    """
    live = with_material_key(active(purchases))
    pairs = live.groupBy("vendor_id", "material_key").agg(F.count(F.lit(1)).alias("rows"))
    return pairs.groupBy("vendor_id").agg(
        F.sum("rows").cast("long").alias("purchases"),
        F.count(F.lit(1)).cast("long").alias("approx_materials"),
    )


def unit_cost_trend(purchases: DataFrame, min_purchases: int = 10) -> DataFrame:
    """Least-squares line of ln(unit_cost) on years since 2019-01-01, per material key.

    Only the five sums of the normal equations are aggregated, so the fit is
    one partial aggregation however many purchases a material has.
    """
    live = with_material_key(active(purchases)).where(F.col("unit_cost") > 0)
    t = F.datediff(F.col("purchase_date"), F.lit(TREND_ORIGIN).cast("date")).cast("double") / 365.25
    y = F.log(F.col("unit_cost").cast("double"))
    sums = live.select("material_key", "purchase_date", t.alias("t"), y.alias("y")).groupBy("material_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("t").alias("st"),
        F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"),
        F.sum(F.col("t") * F.col("y")).alias("sty"),
        F.min("purchase_date").alias("first"),
        F.max("purchase_date").alias("last"),
    )
    fit = sums.where((F.col("n") >= min_purchases) & (F.col("first") < F.col("last")))
    slope = (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / (F.col("n") * F.col("stt") - F.col("st") * F.col("st"))
    return fit.select("material_key", "n", slope.alias("slope"), "st", "sy").select(
        "material_key",
        F.col("n").cast("long").alias("n"),
        "slope",
        ((F.col("sy") - F.col("slope") * F.col("st")) / F.col("n")).alias("intercept"),
        (F.exp("slope") - 1).alias("annual_growth"),
    )


# ---------------------------------------------------------------- near-duplicate clusters


def _prefix_length(size, threshold: float):
    """Tokens of a set's prefix: |x| - ceil(t |x|) + 1 (prefix filtering for Jaccard >= t)."""
    return size - F.ceil(size * F.lit(threshold)).cast("int") + 1


def similar_key_links(keys: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of keys (a < b) whose distinct-word sets have Jaccard similarity >= threshold.

    Exact prefix filtering: words are ordered globally by ascending frequency
    (ties by text); two sets reaching the threshold must share a word among
    the first |x| - ceil(t|x|) + 1 words of each, so only keys sharing such a
    rare word are compared, and the length filter |small| >= t |large| prunes
    further. Similarity is then computed exactly for the candidates, where they
    meet: keys that share several rare words count at the first one only, so
    pairs needn't be shuffled to drop repeats.
    """
    words = keys.select("material_key", F.array_distinct(F.split("material_key", " ")).alias("words")).where(
        F.size("words") > 0
    )
    exploded = words.select("material_key", F.explode("words").alias("word"), F.size("words").alias("size"))
    freq = exploded.groupBy("word").agg(F.count(F.lit(1)).alias("freq"))
    ranked_words = exploded.join(freq, "word", "inner")
    order = F.struct(F.col("freq"), F.col("word"))
    per_key = ranked_words.groupBy("material_key", "size").agg(
        F.array_sort(F.collect_list(F.struct(order.alias("o"), F.col("word").alias("w")))).alias("ordered")
    )
    prefixes = per_key.select(
        "material_key",
        "size",
        F.transform("ordered", lambda x: x["w"]).alias("words"),
        F.explode(F.slice(F.transform("ordered", lambda x: x["w"]), 1, _prefix_length(F.col("size"), threshold))).alias(
            "token"
        ),
    )
    a = prefixes.select(F.col("material_key").alias("a"), F.col("size").alias("a_size"), F.col("words").alias("a_words"), "token")
    b = prefixes.select(F.col("material_key").alias("b"), F.col("size").alias("b_size"), F.col("words").alias("b_words"), "token")
    shared = F.array_intersect("a_words", "b_words")
    candidates = (
        a.join(b, "token", "inner")
        .where(F.col("a") < F.col("b"))
        .where(
            (F.least("a_size", "b_size").cast("double") >= F.lit(threshold) * F.greatest("a_size", "b_size").cast("double"))
        )
        .select("a", "b", "a_size", "b_size", "token", shared.alias("shared"))
        .where(F.col("token") == F.get("shared", F.lit(0)))
    )
    common = F.size("shared")
    union = F.col("a_size") + F.col("b_size") - common
    return candidates.where(common.cast("double") >= F.lit(threshold) * union.cast("double")).select("a", "b")


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest-vertex label of each vertex's component, by iterated min-label propagation.

    Every round is a join and a grouped min over the edge list; labels are
    checkpointed each round to keep the lineage short. Stops when no label
    changes. `vertices` has column v, `edges` columns a, b (undirected).
    """
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = cut_lineage(both)
    labels = cut_lineage(vertices.select("v", F.col("v").alias("label")))
    while True:
        proposals = both.join(labels.select(F.col("v").alias("a"), "label"), "a", "inner").select(
            F.col("b").alias("v"), "label"
        )
        merged = labels.unionByName(proposals).groupBy("v").agg(F.min("label").alias("label"))
        # Taking over the label's own label halves the way along a long chain.
        ahead = merged.select(F.col("v").alias("label"), F.col("label").alias("next"))
        merged = cut_lineage(merged.join(ahead, "label").select("v", F.col("next").alias("label")))
        changed = merged.join(labels.withColumnRenamed("label", "old"), "v", "inner").where(
            F.col("label") != F.col("old")
        )
        labels = merged
        if changed.isEmpty():
            break
    return labels


def material_description_clusters(purchases: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Clusters of material keys linked by word-set Jaccard >= threshold, followed transitively."""
    keys = with_material_key(purchases).select("material_key").distinct()
    keys = cut_lineage(keys)
    links = similar_key_links(keys, threshold)
    labels = connected_components(keys.select(F.col("material_key").alias("v")), links)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label", "inner").select(
        F.col("v").alias("material_key"),
        F.col("label").alias("cluster_key"),
        F.col("cluster_size").cast("long"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

_KEY_SQL = "lower(regexp_replace(regexp_replace(material_description, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'))"

MATERIAL_DESCRIPTION_GROUPS_SQL = f"""
WITH v AS (SELECT {_KEY_SQL} AS material_key, material_description, COUNT(*) AS n
           FROM material_purchases GROUP BY ALL),
     r AS (SELECT *, row_number() OVER (PARTITION BY material_key ORDER BY n DESC, material_description) AS rk FROM v)
SELECT material_key, COUNT(*) AS variants, SUM(n) AS purchases,
       max(material_description) FILTER (WHERE rk = 1) AS main_variant
FROM r GROUP BY material_key
"""

APPROX_DISTINCT_MATERIALS_BY_VENDOR_SQL = f"""
SELECT vendor_id, COUNT(*) AS purchases, COUNT(DISTINCT {_KEY_SQL}) AS approx_materials
FROM material_purchases WHERE archived_at IS NULL GROUP BY vendor_id
"""

UNIT_COST_TREND_SQL = f"""
WITH x AS (SELECT {_KEY_SQL} AS material_key, purchase_date,
                  (purchase_date - DATE '2019-01-01') / 365.25 AS t, ln(CAST(unit_cost AS DOUBLE)) AS y
           FROM material_purchases WHERE archived_at IS NULL AND unit_cost > 0),
     f AS (SELECT material_key, COUNT(*) AS n, regr_slope(y, t) AS slope, regr_intercept(y, t) AS intercept
           FROM x GROUP BY material_key HAVING COUNT(*) >= 10 AND COUNT(DISTINCT purchase_date) >= 2)
SELECT material_key, n, slope, intercept, exp(slope) - 1 AS annual_growth FROM f
"""
