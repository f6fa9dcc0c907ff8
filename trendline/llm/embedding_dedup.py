"""Near-duplicate embeddings by cross-polytope hashing.

A hash turns the vector with three rounds of random signs and a fast Hadamard transform, then names the
axis it lies closest to. Two hashes together make a bucket. Each table also probes the next likeliest
buckets, so close vectors rarely miss each other in all tables. Members of a bucket are compared exactly,
in double precision. A pair that shares several buckets counts only in the smallest of them, so links are
counted without ever listing all pairs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from trendline.llm.graph import comparison_blocks, components
from trendline.llm.nearest import _matrix, comparable
from trendline.llm.tables import read_table, record_batch, staged

SEED = 29
TABLES = 10
PROBES = 4
PAIRS_AT_ONCE = 50_000
#: Blocks of up to so many members are compared together.
SMALL = 64


def _hadamard(x):
    """Normalised fast Hadamard transform of each row; the width is a power of two."""
    width, step = x.shape[1], 1
    while step < width:
        x = x.reshape(len(x), -1, 2, step)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(len(x), width)
        step *= 2
    return x / np.sqrt(width)


def buckets(vectors):
    """(n, TABLES * PROBES) bucket numbers of unit vectors, likeliest first in each table."""
    width = 1 << max(1, vectors.shape[1] - 1).bit_length()
    padded = np.zeros((len(vectors), width))
    padded[:, :vectors.shape[1]] = vectors
    rng, found, rows = np.random.default_rng(SEED), [], np.arange(len(vectors))[:, None]
    for table in range(TABLES):
        picks = []
        for _ in range(2):
            turned = padded
            for signs in rng.choice([-1.0, 1.0], (3, width)):
                turned = _hadamard(turned * signs)
            axes = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :3]
            size = np.abs(turned[rows, axes])
            picks.append((axes * 2 + (turned[rows, axes] < 0), size[:, :1] - size))
        (a, loss_a), (b, loss_b) = picks
        both = (a[:, :, None] * 2 * width + b[:, None, :]).reshape(len(a), 9)
        loss = (loss_a[:, :, None]**2 + loss_b[:, None, :]**2).reshape(len(a), 9)
        likeliest = np.argsort(loss, axis=1, kind="stable")[:, :PROBES]
        found.append(both[rows, likeliest] + table * 4 * width * width)
    return np.concatenate(found, axis=1)


def _units(column):
    vectors = _matrix(column)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _hash(batches):
    for batch in batches:
        if len(batch):
            schema = [("bucket", pa.int64()), ("vec_id", pa.int64()), ("embedding", batch.column("embedding").type)]
            keys = buckets(_units(batch.column("embedding")))
            rows = np.repeat(np.arange(len(batch)), keys.shape[1])
            taken = batch.take(pa.array(rows))
            yield record_batch(schema, [keys.ravel(), taken.column("vec_id"), taken.column("embedding")])


def _joined(label, x, y):
    """Labels after the members x and y are linked pairwise; linked members share the smallest label."""
    while True:
        a, b = label[x], label[y]
        if (a == b).all():
            return label
        low = np.minimum(a, b)
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        while (label[label] != label).any():
            label = label[label]


def _compare(least):
    schema = [("a", pa.int64()), ("b", pa.int64()), ("n", pa.int64())]

    def members(column):
        flat = column.flatten()
        return flat.field("vec_id").to_numpy(), _units(flat.field("embedding")), flat.field("bucket").to_numpy()

    def compare(batches):
        """Rows (a, a, n) count n links of a; rows (a, b, 0) connect what is linked."""
        for batch in batches:
            alone = np.array([len(v) <= SMALL and not len(o) for v, o in
                              zip(batch.column("values"), batch.column("other_values"))], bool)
            found = [part for i in np.nonzero(~alone)[0] for part in block(batch.slice(int(i), 1))]
            found += small_blocks(batch.filter(pa.array(alone)))
            yield record_batch(schema, list(np.concatenate(found, axis=1)) if found else [[], [], []])

    def small_blocks(batch):
        """The parts (a, b, n) of many small blocks at once: each member meets the next, the one after, ..."""
        if not len(batch):
            return
        ids, units, bucket = members(batch.column("values"))
        x, y = [], []
        for step in range(1, SMALL):
            left = np.nonzero(bucket[:-step] == bucket[step:])[0]
            if not len(left):
                break
            left = left[np.einsum("ij,ij->i", units[left], units[left + step]) >= least]
            x.append(left)
            y.append(left + step)
        if not x or not sum(map(len, x)):
            return
        x, y = np.concatenate(x), np.concatenate(y)
        used, at = np.unique(np.concatenate([x, y]), return_inverse=True)
        keys = buckets(units[used]).reshape(len(used), TABLES, PROBES)
        left, right = keys[at[:len(x)]], keys[at[len(x):]]
        shared = (left[..., None] == right[:, :, None, :]).any(axis=3)
        first = np.where(shared, left, np.iinfo(np.int64).max).min(axis=(1, 2)) == bucket[x]
        a, b = ids[x[first]], ids[y[first]]
        one, none = np.ones(len(a), np.int64), np.zeros(len(a), np.int64)
        yield np.array([[*a, *b, *a], [*a, *b, *b], [*one, *one, *none]], np.int64)

    def block(batch):
        """Parts (a, b, n) of one comparison block."""
        ids, units, bucket = members(batch.column("values"))
        others = len(batch.column("other_values").flatten()) > 0
        ids2, units2, _ = members(batch.column("other_values")) if others else (ids, units, bucket)
        keys = keys2 = None
        label, counts = np.arange(len(ids) + len(ids2) * others), {}
        for i in range(0, len(ids), 256):
            near = units[i:i + 256] @ units2.T >= least - 1e-12
            rows, columns = np.nonzero(near)
            rows += i
            if not others:
                rows, columns = rows[rows < columns], columns[rows < columns]
            if len(rows) and keys is None:
                keys = buckets(units)
                keys2 = buckets(units2) if others else keys
            for j in range(0, len(rows), PAIRS_AT_ONCE):
                x, y = rows[j:j + PAIRS_AT_ONCE], columns[j:j + PAIRS_AT_ONCE]
                exact = np.einsum("ij,ij->i", units[x], units2[y]) >= least
                x, y = x[exact], y[exact]
                left = keys[x].reshape(len(x), TABLES, PROBES, 1)
                shared = (left == keys2[y].reshape(len(x), TABLES, 1, PROBES)).any(axis=3)
                first = np.where(shared, left[..., 0], np.iinfo(np.int64).max).min(axis=(1, 2))
                x, y = x[first == bucket[0]], y[first == bucket[0]]
                for side in (ids[x], ids2[y]):
                    for name, n in zip(*np.unique(side, return_counts=True)):
                        counts[name] = counts.get(name, 0) + n
                label = _joined(label, x, y + len(ids) * others)
        names = np.concatenate([ids, ids2]) if others else ids
        tied = np.nonzero(label != np.arange(len(label)))[0]
        if counts:
            yield np.array([[*counts, *names[tied]], [*counts, *names[label[tied]]],
                            [*counts.values(), *[0] * len(tied)]], np.int64)

    return compare


def near_duplicates(vectors, least=0.9):
    """(vec_id, n_links, component_id, kept) for every row of vectors (vec_id, embedding).

    Links join different rows whose cosine is at least `least`. Null or zero vectors, those with null or
    non-finite components and those of another length than most have none. Rows must have distinct ids; a null id links with nothing.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding")
    kind = rows.schema["embedding"].dataType.simpleString()
    placed = comparable(rows).mapInArrow(
        _hash, f"bucket long, vec_id long, embedding {kind}")
    blocks = comparison_blocks(placed.withColumn("member", F.struct("bucket", "vec_id", "embedding")),
                               "bucket", "vec_id", "member")
    links = staged(blocks.mapInArrow(_compare(least), "a long, b long, n long"), "embedding-links")
    counts = links.where("n > 0").groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("n_links"))
    found = components(links.where("n = 0").select("a", "b")).withColumnRenamed("node", "vec_id")
    component = F.coalesce("component", "vec_id")
    return (rows.select("vec_id").join(counts, "vec_id", "left").join(found, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    (F.col("vec_id") == component).alias("kept")))


def duplicate_embeddings(spark, folder):
    """Links, group and survivor flag of every embedding at cosine 0.9 or more."""
    return near_duplicates(read_table(spark, folder, "embeddings"))
