"""Dense positions and pages without a single-partition window.

A global `row_number()` (or one per project when a project holds a third of
the rows) would put that whole group in one task. Instead:

1. range-partition on (group, order key) and sort inside partitions, so a hot
   group is spread over several contiguous partitions;
2. tag rows with `monotonically_increasing_id` (partition index in the upper
   bits, row index below) and checkpoint, so the tags are fixed even if a task
   is retried;
3. count rows per (partition, group) - a table of at most groups + partitions
   rows - and prefix-sum those counts per group;
4. position = offset of the partition within the group + index within the
   partition.

Only step 3's small table is windowed; every fact row is handled in parallel.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costbook.session import cut_lineage

_ROW_BITS = 33


def with_positions(
    df: DataFrame,
    order_col: str,
    group_cols: tuple[str, ...] | list[str] = (),
    num_partitions: int | None = None,
    position_col: str = "position",
) -> DataFrame:
    """Adds `position`: the 1-based rank of each row by `order_col` within `group_cols`.

    `order_col` must be unique within a group (ids are) for ranks to be dense and stable.
    """
    spark = df.sparkSession
    groups = list(group_cols)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*groups, order_col]
    ranged = df.repartitionByRange(n, *[F.col(k).asc_nulls_first() for k in keys]).sortWithinPartitions(
        *[F.col(k).asc_nulls_first() for k in keys]
    )
    tagged = cut_lineage(
        ranged.withColumn("_row", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_row", _ROW_BITS))
    )
    stats = tagged.groupBy("_part", *groups).agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    renamed = {c: f"_g{i}" for i, c in enumerate(["_part", *groups])}
    offsets = stats.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).select(
        *[F.col(c).alias(alias) for c, alias in renamed.items()], "_first", "_before"
    )
    if not groups:
        # At most one row per partition: a proven bound, so broadcast it.
        offsets = F.broadcast(offsets)
    on = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(alias)) for c, alias in renamed.items()])
    joined = tagged.join(offsets, on, "inner")
    position = (F.col("_row") - F.col("_first") + F.col("_before") + F.lit(1)).cast("long")
    keep = [F.col(c) for c in df.columns]
    return joined.select(*keep, position.alias(position_col))


def with_pages(
    df: DataFrame,
    page_size: int = 25,
    order_col: str = "id",
    group_cols: tuple[str, ...] | list[str] = (),
) -> DataFrame:
    """Adds `page` and `position` (pages of `page_size` by ascending `order_col` per group)."""
    check_page_size(page_size)
    ranked = with_positions(df, order_col, group_cols)
    return ranked.withColumn("page", (F.floor((F.col("position") - 1) / F.lit(page_size)) + 1).cast("long"))


def check_page_size(page_size: int) -> None:
    if not isinstance(page_size, int) or isinstance(page_size, bool) or not 1 <= page_size <= 100:
        raise ValueError("page_size must be between 1 and 100.")


def page_count(total: Column, page_size: int = 25) -> Column:
    """ceil(total / page_size); 0 when there are no rows."""
    return F.when(total > 0, F.floor((total - 1) / F.lit(page_size)) + 1).otherwise(F.lit(0)).cast("long")


def with_running_totals(
    df: DataFrame,
    totals: dict[str, str],
    order_col: str,
    group_cols: tuple[str, ...] | list[str] = (),
    num_partitions: int | None = None,
    largest: bool = False,
) -> DataFrame:
    """Adds running sums {out: value column} by `order_col` within `group_cols` (current row included).

    With `largest`, it adds the largest value so far instead of the sum.

    Same shape as `with_positions`: range partitions split a long group, a
    small per-(partition, group) table carries the totals of earlier
    partitions, and the in-partition running sum is a window keyed by
    (partition, group), so no task holds a whole long group.
    """
    spark = df.sparkSession
    fold = F.max if largest else F.sum
    groups = list(group_cols)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*groups, order_col]
    ranged = df.repartitionByRange(n, *[F.col(k).asc_nulls_first() for k in keys])
    tagged = cut_lineage(ranged.withColumn("_part", F.spark_partition_id()))
    stats = tagged.groupBy("_part", *groups).agg(*[fold(v).alias(f"_sum_{o}") for o, v in totals.items()])
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    renamed = {c: f"_g{i}" for i, c in enumerate(["_part", *groups])}
    offsets = stats.select(
        *[F.col(c).alias(alias) for c, alias in renamed.items()],
        *[fold(f"_sum_{o}").over(before).alias(f"_before_{o}") for o in totals],
    )
    if not groups:
        offsets = F.broadcast(offsets)
    local = Window.partitionBy("_part", *groups).orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_local = tagged.select("*", *[fold(v).over(local).alias(f"_local_{o}") for o, v in totals.items()])
    on = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(alias)) for c, alias in renamed.items()])
    joined = with_local.join(offsets, on, "inner")

    def through(out: str) -> Column:
        here, earlier = F.col(f"_local_{out}"), F.col(f"_before_{out}")
        return F.greatest(here, earlier) if largest else here + F.coalesce(earlier, F.lit(0))

    return joined.select(*[F.col(c) for c in df.columns], *[through(o).alias(o) for o in totals])
