"""Exact ranking without funnelling a group through one task.

A plain ``row_number() OVER (PARTITION BY g ORDER BY ...)`` sends every row
of a group to one task, and a global ranking sends the whole table to one
task. Both helpers here give the same numbers while keeping every task
bounded:

* :func:`top_k` keeps the ``k`` best rows per group in two stages: first per
  group and hash bucket, then per group over at most ``k`` rows per bucket.
* :func:`row_number` numbers all rows: a range-partitioned sort spreads even
  a hot group over many partitions, per-partition counts give each segment's
  starting position, and a join adds that offset to the position inside the
  partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.session import shared_dir

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def top_k(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnLike],
    k: int,
    name: str = "rank",
    tie_break: Sequence[str] | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """The first ``k`` rows of each group by ``order_by``, numbered 1..k in ``name``.

    ``order_by`` must be a total order within a group (end it with a unique
    column). ``tie_break`` names the columns hashed to spread a group over
    buckets; it defaults to the plain column names in ``order_by``.
    """
    spark = df.sparkSession
    n_buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = list(tie_break) if tie_break else [c for c in order_by if isinstance(c, str)]
    order = [_col(c) for c in order_by]
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in spread]), F.lit(n_buckets))
    staged = df.withColumn("_bucket", bucket)
    first = Window.partitionBy(*group_by, "_bucket").orderBy(*order)
    candidates = staged.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k)
    final = Window.partitionBy(*group_by).orderBy(*order)
    return (
        candidates.drop("_r", "_bucket")
        .withColumn(name, F.row_number().over(final))
        .where(F.col(name) <= k)
    )


def row_number(
    df: DataFrame,
    order_by: Sequence[ColumnLike],
    partition_by: Sequence[str] = (),
    name: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """Number every row 1, 2, ... within ``partition_by`` by ``order_by`` (a total order).

    The sorted, tagged rows are checkpointed to the shared folder so that the
    partition tags stay fixed between counting and numbering, and so that a
    lost executor does not force the sort to be recomputed.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = list(partition_by)
    sort_cols = [F.col(c) for c in keys] + [_col(c) for c in order_by]
    tagged = (
        df.repartitionByRange(n, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    segments = tagged.groupBy("_pid", *keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    segments = segments.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    seg = segments.select(
        F.col("_pid").alias("_s_pid"),
        *[F.col(c).alias(f"_s_{c}") for c in keys],
        "_before",
        "_first",
    )
    cond = tagged["_pid"] == seg["_s_pid"]
    for c in keys:
        cond = cond & tagged[c].eqNullSafe(seg[f"_s_{c}"])
    joined = tagged.join(seg, cond, "inner")
    numbered = joined.withColumn(
        name, (F.col("_before") + F.col("_mid") - F.col("_first") + F.lit(1)).cast("bigint")
    )
    return numbered.drop("_pid", "_mid", "_s_pid", "_before", "_first", *[f"_s_{c}" for c in keys])
