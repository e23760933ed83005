"""Running counts in a per-group order that stay balanced under skewed groups.

A window partitioned by a group key puts a whole group in one task. When a
single file, term or run holds a large share of all rows, that task holds
the job up. Instead we:

1. range-partition the rows by (group, order): Spark samples the keys, so a
   large group is spread over several partitions, each holding a contiguous
   slice of it in order;
2. compute running values inside each (partition, group) slice;
3. add, per slice, the totals of the same group's earlier slices. The slice
   totals are one row per (partition, group), a small table.

The slice assignment is checkpointed once, so the two reads of it agree
even after a lost executor forces a recomputation.

The result equals the window over the whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferrodata.session import maybe_broadcast, shared_dir


def running_sums(df: DataFrame, group_cols: list[str], order_cols: list[str],
                 values: dict[str, Column], num_partitions: int | None = None) -> DataFrame:
    """Add, for each name in `values`, the running sum of its column.

    Rows of a group are taken in `order_cols` order; rows with equal order
    keys are taken in an arbitrary but consistent order. Each sum includes
    the current row.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = group_cols + order_cols
    tmp = {name: f"_v_{name}" for name in values}
    base = df
    for name, expr in values.items():
        base = base.withColumn(tmp[name], expr.cast("long"))
    # The slice a row lands in depends on sampled range borders, and sampling
    # can differ between evaluations when the input order does. A reliable
    # checkpoint (in the shared checkpoint folder) fixes the slices once, so
    # the totals and the positions below come from the same assignment.
    shared_dir(spark)
    ranged = base.repartitionByRange(n, *keys).withColumn("_slice", F.spark_partition_id()).checkpoint(eager=True)
    local_w = (Window.partitionBy("_slice", *group_cols).orderBy(*order_cols)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged
    for name in values:
        local = local.withColumn(f"_l_{name}", F.sum(tmp[name]).over(local_w))
    totals = ranged.groupBy("_slice", *group_cols).agg(
        *[F.sum(tmp[name]).alias(f"_t_{name}") for name in values])
    before = (Window.partitionBy(*group_cols).orderBy("_slice")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(
        "_slice", *group_cols,
        *[F.coalesce(F.sum(f"_t_{name}").over(before), F.lit(0)).alias(f"_o_{name}")
          for name in values])
    joined = local.join(maybe_broadcast(offsets), ["_slice", *group_cols], "inner")
    for name in values:
        joined = joined.withColumn(name, F.col(f"_l_{name}") + F.col(f"_o_{name}"))
    drop = ["_slice"] + list(tmp.values()) + [f"_l_{n_}" for n_ in values] + [f"_o_{n_}" for n_ in values]
    return joined.drop(*drop)


def with_latest_mark(rows: DataFrame, marks: DataFrame, group: str, order: str, mark: str,
                     ties: list[str] | None = None, num_partitions: int | None = None) -> DataFrame:
    """Add to each row the last mark of its group that does not lie after it (an as-of join).

    `marks` has the columns `group`, `order` and `mark`. A row before its group's
    first mark gets that first mark; a row of a group without marks gets null.

    Rows and marks are sorted together into slices as in `running_sums`, so a large
    group is the work of many tasks. Each slice is then told the last mark of the
    slices before it. `ties` are further columns of `rows` by which rows of equal
    `order` may be dealt to different slices.
    """
    spark = rows.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared_dir(spark)
    placed = marks.select(group, order, F.struct(F.col(order).alias("at"), F.col(mark).alias("mark")).alias("_mark"),
                          F.lit(0).alias("_kind"))
    both = rows.withColumn("_kind", F.lit(1)).unionByName(placed, allowMissingColumns=True)
    # Marks come before rows of the same order, so such a row finds its own mark.
    ranged = (both.repartitionByRange(n, group, order, "_kind", *(ties or []))
              .withColumn("_slice", F.spark_partition_id()).checkpoint())
    so_far = (Window.partitionBy("_slice", group).orderBy(order, "_kind")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    of_group = Window.partitionBy("_group")
    ends = (ranged.groupBy("_slice", F.col(group).alias("_group"))
            .agg(F.max("_mark").alias("_last"), F.min("_mark").alias("_least"))
            .select(F.col("_slice").alias("_of_slice"), "_group", F.min("_least").over(of_group).alias("_first"),
                    F.max("_last").over(of_group.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1))
                    .alias("_before")))
    near = ranged.withColumn("_near", F.last("_mark", ignorenulls=True).over(so_far)).where("_kind = 1")
    joined = near.join(maybe_broadcast(ends), (F.col("_slice") == F.col("_of_slice"))
                       & F.col(group).eqNullSafe(F.col("_group")))
    return joined.select(*rows.columns, F.coalesce("_near", "_before", "_first")["mark"].alias(mark))
