"""Ordering helpers that never pull a whole table into one task.

``global_rank`` numbers rows 1..n in a total order: the table is range
partitioned on the sort order, sorted within partitions and written once to the
checkpoint folder with each row's partition and position.  Each partition
counts its rows, and a tiny table of per-partition offsets (one row per
partition, so its size is bounded by the partition count) is broadcast back.
No single-partition window over the data is involved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import work_root

_POS_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def global_rank(df: DataFrame, order: list[Column], name: str = "rank",
                num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order``.

    ``order`` holds sort expressions (``F.col("x")``, ``F.desc_nulls_last("y")``).
    Rows that tie on every key get distinct consecutive numbers, so give a
    total order when the numbering must be reproducible.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    work_root(spark)  # a local session without a checkpoint folder gets one here
    # both reads below must see the same ranges, so they are computed once
    ranged = (df.repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .withColumn("_gr_mid", F.monotonically_increasing_id())
              .withColumn("_gr_part", F.shiftright("_gr_mid", _POS_BITS))
              .withColumn("_gr_pos", F.col("_gr_mid").bitwiseAND((1 << _POS_BITS) - 1))
              .checkpoint())
    counts = ranged.groupBy("_gr_part").agg(F.count(F.lit(1)).alias("_gr_n"))
    before = Window.orderBy("_gr_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_gr_part", F.coalesce(F.sum("_gr_n").over(before), F.lit(0)).alias("_gr_off"))
    out = ranged.join(F.broadcast(offsets), "_gr_part")
    out = out.withColumn(name, F.col("_gr_off") + F.col("_gr_pos") + 1)
    return out.drop("_gr_mid", "_gr_part", "_gr_pos", "_gr_off")


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int,
                    name: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order``, numbered from 1.

    ``row_number() <= n`` is planned as a WindowGroupLimit, which trims every
    group to ``n`` rows inside each task before the shuffle, so a hot group
    never moves more than ``n`` rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= n)



def bucketed_row_number(df: DataFrame, group: list[str], bucket: Column, order: list[Column],
                        name: str = "rank") -> DataFrame:
    """Add ``name`` = ``row_number()`` within ``group`` in ``order``, where
    ``bucket`` is a coarse key that never decreases along ``order`` (such as
    the minute of a time column).

    Rows are numbered inside each (group, bucket) window, and the counts of
    a group's earlier buckets (a table of one row per group and bucket) are
    added back, so a hot group is spread over as many tasks as it has buckets.
    """
    staged = df.withColumn("_rb", bucket)
    inner = Window.partitionBy(*group, "_rb").orderBy(*order)
    staged = staged.withColumn("_rw", F.row_number().over(inner))
    counts = staged.groupBy(*group, "_rb").agg(F.count(F.lit(1)).alias("_rn"))
    before = Window.partitionBy(*group).orderBy("_rb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, "_rb", F.coalesce(F.sum("_rn").over(before), F.lit(0)).alias("_ro"))
    cond = [staged[g].eqNullSafe(offsets[g]) for g in group] + [staged["_rb"].eqNullSafe(offsets["_rb"])]
    out = staged.join(offsets, cond).select(staged["*"], offsets["_ro"])
    return out.withColumn(name, (F.col("_ro") + F.col("_rw")).cast("int")).drop("_rb", "_rw", "_ro")
