"""Links between many rows: comparing the members of a bucket in blocks, and connected components.

All joins here are merge joins. Either side may have a row for each row of the corpus, and a broadcast would gather
them in Spark's driver; files of sorted ids are so small that Spark takes even millions of rows for a small table.
"""

from pyspark.sql import functions as F

from trendline.llm.tables import staged

BLOCK = 2_048


def comparison_blocks(keyed, key, member, value):
    """Rows (values, other_values) such that every two members of a bucket meet in exactly one row.

    keyed has columns key, member (its identity) and value (what is compared). Buckets of one are left
    out. A bucket of more than BLOCK members is dealt into chunks and each pair of chunks becomes a row
    of its own, so no task gathers a whole large bucket; other_values is empty where a chunk meets itself.
    """
    sizes = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    chunks = F.ceil(F.col("_n") / F.lit(BLOCK)).cast("int")
    dealt = (keyed.join(sizes.hint("merge"), key).withColumn("_chunks", chunks)
             .withColumn("_own", F.pmod(F.xxhash64(member), F.col("_chunks")).cast("int"))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1))))
    low, high = F.least("_own", "_other"), F.greatest("_own", "_other")
    return (dealt.groupBy(key, low.alias("_low"), high.alias("_high"))
            .agg(F.collect_list(F.when(F.col("_own") == low, F.col(value))).alias("values"),
                 F.collect_list(F.when(F.col("_own") != low, F.col(value))).alias("other_values"))
            .select("values", "other_values"))


def components(links):
    """(node, component): the smallest node reachable over links (a, b). Nodes without a link are absent.

    Alternates two steps until nothing changes: every node's larger neighbours are tied to its smallest
    neighbour, then its smaller ones are. Links never grow in number, and a node with very many
    neighbours is only aggregated or split by the join, never gathered.
    """
    edges = staged(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = (both.join(lowest.hint("merge"), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct())
        parents = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(parents.hint("merge"), "a")
                 .select(F.explode(F.array(F.struct(F.col("a"), F.col("low").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
                 .select("e.*").where("a <> b").distinct())
        edges = staged(small, "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
