"""Dense 1..n ranks within runs by score, highest first, ties by market_uid.

A plain ``row_number()`` over one run puts the whole run in a single task.
Here the rows are range-partitioned on (run, score desc, market_uid) so a
run, including a large block of tied top scores, spreads over many tasks;
each task numbers its rows locally, and a small per-partition count table
(at most partitions + runs rows) supplies the offsets. The range sample is
pinned by a reliable checkpoint, so counting and numbering see the same
partitioning even if a task is retried.
"""

from pyspark.sql import Window
from pyspark.sql import functions as F


def _partitions(spark, num_partitions):
    if num_partitions:
        return int(num_partitions)
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def rank_runs(df, run_cols=("run_at",), score_col="trend_score", tie_col="market_uid",
              rank_col="rank", num_partitions=None):
    """Add ``rank_col``: position within each run by score descending, then tie_col ascending."""
    spark = df.sparkSession
    run_cols = list(run_cols)
    order = [F.col(c).asc() for c in run_cols] + [F.col(score_col).desc(), F.col(tie_col).asc()]
    staged = (df.repartitionByRange(_partitions(spark, num_partitions), *order)
              .sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_idx", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = staged.groupBy("_part", *run_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first"))
    before = Window.partitionBy(*run_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # offsets has one row per (partition, run) present: bounded by partitions + runs.
    ranked = staged.join(F.broadcast(offsets.select("_part", *run_cols, "_first", "_offset")),
                         ["_part", *run_cols])
    ranked = ranked.withColumn(
        rank_col, (F.col("_idx") - F.col("_first") + F.col("_offset") + F.lit(1)).cast("int"))
    return ranked.drop("_part", "_idx", "_first", "_offset")


def mean_ranks(df, groups, value_col, rank_col):
    """Add ``rank_col``: the rank of value_col within its group, least first, equal values sharing their mean rank.

    Equal values are counted first, with a map-side partial step. The distinct values are then numbered in
    ranges, so that a large group spreads over many tasks, and joined back.
    """
    counts = df.groupBy(*groups, value_col).agg(F.count(F.lit(1)).alias("_n"))
    order = [*groups, value_col]
    staged = (counts.repartitionByRange(_partitions(df.sparkSession, None), *order)
              .withColumn("_part", F.spark_partition_id()).checkpoint(eager=True))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = staged.groupBy("_part", *groups).agg(F.sum("_n").alias("_n")).select(
        "_part", *groups, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_part", *groups).orderBy(value_col)
    # offsets has one row per (partition, group) present: bounded by partitions + groups.
    ranks = (staged.withColumn("_upto", F.sum("_n").over(within)).join(F.broadcast(offsets), ["_part", *groups])
             .select(*order, (F.col("_offset") + F.col("_upto") - (F.col("_n") - 1) / 2).alias(rank_col)))
    return df.join(ranks, order)


def top_of_run(df, n):
    """The n highest ranks of the single run in df, found without sorting the whole run."""
    order = [F.col("trend_score").desc(), F.col("market_uid").asc()]
    place = F.row_number().over(Window.partitionBy("run_at").orderBy(*order))
    return df.orderBy(*order).limit(n).withColumn("rank", place)
