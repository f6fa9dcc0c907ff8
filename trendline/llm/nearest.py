"""Nearest neighbours through randomly rotated one-bit codes.

A vector is rotated at random and only the sign of each coordinate is kept, with two numbers: its length
and the inner product of the signs with the vector itself. These estimate the inner product with any
query, and bound the error of the estimate. Only vectors whose best possible distance beats the worst
possible distance of the k-th candidate are compared exactly, in double precision.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Window
from pyspark.sql import functions as F

from trendline.llm.tables import read_table, record_batch, staged

SEED = 17
#: Width of the error bound in standard deviations of the estimate.
DEVIATIONS = 3.0
QUERY_BLOCK = 1_024
ROWS_AT_ONCE = 2_048
PAIRS_AT_ONCE = 100_000


def rotation(size):
    """A random rotation, the same in every task."""
    return np.linalg.qr(np.random.default_rng(SEED).normal(size=(size, size)))[0]


def usable(vector):
    """Whether a vector column takes part: not null or zero, and all components finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def comparable(vectors):
    """The rows of vectors (vec_id, embedding) that take part: usable, with an id, and of the usual length.

    That is the length most vectors have; of equally common ones the longer.
    """
    good = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    length = F.size("embedding")
    usual = good.groupBy(length.alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return good.where(length == usual["n"]) if usual else good


def _matrix(column):
    column = column.cast(pa.list_(pa.float64()))
    return column.flatten().to_numpy().reshape(len(column), -1)


def _encode(batches):
    schema = [("code", pa.binary()), ("size", pa.float64()), ("along", pa.float64())]
    for batch in batches:
        if not len(batch):
            continue
        vectors = _matrix(batch.column("embedding"))
        size = np.linalg.norm(vectors, axis=1)
        turned = vectors @ rotation(vectors.shape[1]) / size[:, None]
        along = np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1])
        codes = [c.tobytes() for c in np.packbits(turned > 0, axis=1)]
        made = record_batch(schema, [codes, size, along])
        yield pa.RecordBatch.from_arrays([*batch.columns, *made.columns],
                                         names=[*batch.schema.names, *made.schema.names])


def index(vectors):
    """Codes for all comparable rows of vectors (vec_id, embedding)."""
    rows = comparable(vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")))
    return rows.mapInArrow(_encode, "vec_id long, embedding array<double>, code binary, size double, along double")


def _search(shared, k):
    schema = [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]

    def search(batches):
        query_ids, queries = shared.value
        width = queries.shape[1]
        lengths = np.linalg.norm(queries, axis=1)
        turned = (queries @ rotation(width) / lengths[:, None]).astype(np.float32)
        best = np.full((len(queries), k), np.inf)
        best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        for batch in (b.slice(i, ROWS_AT_ONCE) for b in batches for i in range(0, len(b), ROWS_AT_ONCE)):
            ids, vectors = batch.column("vec_id").to_numpy(), _matrix(batch.column("embedding"))
            codes = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(len(ids), -1)
            size, along = (batch.column(c).to_numpy() for c in ("size", "along"))
            signs = np.unpackbits(codes, axis=1, count=width).astype(np.float32) * 2 - 1
            cosine = turned @ signs.T / (np.sqrt(width) * along)
            error = DEVIATIONS * np.sqrt(np.maximum(0, 1 - along**2)) / along / np.sqrt(max(1, width - 1)) + 1e-6
            own = query_ids[:, None] == ids
            middle, reach = size**2 + lengths[:, None]**2, 2 * size * lengths[:, None]
            worst = np.where(own, np.inf, middle - reach * np.maximum(cosine - error, -1))
            limit = best[:, -1]**2
            if len(ids) > k:
                limit = np.minimum(limit, np.partition(worst, k - 1, axis=1)[:, k - 1])
            hopeful = (middle - reach * np.minimum(cosine + error, 1) <= limit[:, None] * (1 + 1e-9) + 1e-12) & ~own
            rows, columns = np.nonzero(hopeful)
            exact = np.empty(len(rows))
            for i in range(0, len(rows), PAIRS_AT_ONCE):
                part = slice(i, i + PAIRS_AT_ONCE)
                exact[part] = np.sqrt(((queries[rows[part]] - vectors[columns[part]])**2).sum(axis=1))
            starts = np.searchsorted(rows, np.arange(len(queries) + 1))
            for q in np.nonzero(np.diff(starts))[0]:
                part = slice(starts[q], starts[q + 1])
                scores = np.concatenate([best[q], exact[part]])
                names = np.concatenate([best_ids[q], ids[columns[part]]])
                order = np.lexsort((names, scores))[:k]
                best[q], best_ids[q] = scores[order], names[order]
        found = np.isfinite(best)
        yield record_batch(schema, [np.repeat(query_ids, k)[found.ravel()], best_ids[found], best[found]])
    return search


def nearest(vectors, is_query, k=10):
    """(query_id, rank, vec_id, score): the k nearest other rows of every row for which is_query holds.

    Queries are taken in blocks of about QUERY_BLOCK; each block is sent to all tasks, which return their
    k best. Score is the Euclidean distance; ties go to the smaller id. Rows that repeat an id count as
    candidates each, but never for a query of that id. Only `comparable` rows take part.
    """
    spark = vectors.sparkSession
    coded = staged(index(vectors), "vector-codes")
    queries = coded.where(is_query).select("vec_id", "embedding").dropDuplicates(["vec_id"])
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    found = None
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect()   # one block
        if rows:
            shared = spark.sparkContext.broadcast((np.array([r[0] for r in rows], np.int64),
                                                   np.array([r[1] for r in rows], float)))
            part = coded.mapInArrow(_search(shared, k), "query_id long, vec_id long, score double")
            found = part if found is None else found.unionByName(part)
    if found is None:
        found = spark.createDataFrame([], "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark, folder):
    """The ten nearest embeddings of every hundredth one."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
