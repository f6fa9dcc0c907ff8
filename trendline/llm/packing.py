"""Packing documents into fixed-length training sequences with a grouping genetic algorithm.

Only lengths matter for packing, and there are at most `capacity` of them, however many documents there
are. A packing is therefore a list of bins as (lengths, times): the same filling used many times. That
keeps one candidate packing small (a few thousand fillings), so islands of candidates evolve as Spark
tasks. Crossover injects whole well-filled bins of one parent into the other, removes what is then
packed twice, and best-fits the displaced documents. After each epoch the islands' best packings migrate
to all islands.

The documents are then dealt to the places of the winning packing by their rank within their length.
"""

import random
from bisect import bisect_right
from collections import Counter
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Window
from pyspark.sql import functions as F

from trendline.llm.tables import read_table, record_batch, staged
from trendline.llm.tokens import WordEncoder, tokenizer_path

CAPACITY = 2048
END_ID = 0
QUEUE_PARTS = 1024
#: Python workers keep their encoder for later tasks, also those of other steps, which need the memory too.
CACHED_WORDS = 400_000
PIECES = [("doc_id", pa.int64()), ("row_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
          ("length", pa.int64()), ("ids_crc32", pa.int64())]


@cache
def _encoder(path):
    return WordEncoder(path, keeps_space=True, cached_words=CACHED_WORDS)


def cut(n, capacity):
    """(start, length) of a document's pieces: all full but the first, which may be shorter."""
    ends = range((n - 1) % capacity + 1, n + 1, capacity)
    return [(max(0, end - capacity), end - max(0, end - capacity)) for end in ends]


def _pieces(path, capacity):
    def pieces(batches):
        encode = _encoder(path)
        for batch in batches:
            rows = []
            for doc, row, text in zip(*(batch.column(c) for c in ("doc_id", "row_id", "text"))):
                ids = np.append(encode(text.as_py()), np.uint32(END_ID)).astype("<u4")
                for i, (start, length) in enumerate(cut(len(ids), capacity)):
                    rows.append((doc.as_py(), row.as_py(), i, start, length,
                                 crc32(ids[start:start + length].tobytes())))
            yield record_batch(PIECES, list(zip(*rows)) or [[]] * len(PIECES))
    return pieces


# ---- packings: Counter of fillings, each a descending tuple of lengths ----

def best_fit(counts, capacity, rng=None):
    """Pack all counted lengths, longest first, each bin topped up with the longest that still fits.

    With rng, a bin is now and then topped up by a shorter length, which gives different packings.
    """
    left = {k: n for k, n in counts.items() if n > 0}
    lengths = sorted(left)
    packing = Counter()
    while lengths:
        room, filling, used = capacity, [], Counter()
        limit = len(lengths)
        while limit:
            at = limit - 1
            if rng and filling and at and rng.random() < 0.05:
                at = rng.randrange(limit)
            length = lengths[at]
            times = min(room // length, left[length] - used[length])
            if rng and times > 1 and rng.random() < 0.3:
                times = 1
            if times:
                filling += [length] * times
                used[length] += times
                room -= length * times
            limit = min(bisect_right(lengths, room), at if used[length] == left[length] or not times else limit)
        repeats = min(left[k] // n for k, n in used.items())
        packing[tuple(sorted(filling, reverse=True))] += repeats
        for k, n in used.items():
            left[k] -= n * repeats
            if not left[k]:
                lengths.remove(k)
    return packing


def cross(receiver, donor, counts, capacity, rng):
    """A child: well-filled bins of donor, then receiver's bins as far as their documents are unpacked."""
    left, child = Counter(counts), Counter()

    def inject(packing, chosen):
        for filling in chosen:
            need = Counter(filling)
            times = min(packing[filling], *(left[k] // n for k, n in need.items()))
            if times > 0:
                child[filling] += times
                for k, n in need.items():
                    left[k] -= n * times

    full = [f for f in donor if sum(f) >= capacity - 1]
    inject(donor, rng.sample(full, len(full) // 2))
    inject(receiver, sorted((f for f in receiver if sum(f) >= 0.98 * capacity), key=sum, reverse=True))
    return child + best_fit(left, capacity, rng)


def _evolve(counts, elites, capacity, population, generations, epoch):
    """One island per input row: a fresh or migrated population evolves, and its best packing returns."""
    schema = [("bins", pa.int64()), ("packing", pa.list_(pa.struct(
        [("filling", pa.list_(pa.int32())), ("times", pa.int64())])))]

    def evolve(batches):
        for batch in batches:
            for island in batch.column(0).to_pylist():
                rng = random.Random(f"{epoch} {island}")
                people = [*elites, best_fit(counts, capacity)]
                people += [best_fit(counts, capacity, rng) for _ in range(population - len(people))]
                least = -(-sum(k * n for k, n in counts.items()) // capacity)
                for _ in range(generations):
                    people.sort(key=Counter.total)
                    if people[0].total() <= least:
                        break
                    a, b = rng.sample(people[:max(2, population // 2)], 2)
                    people[-1] = min(people[-1], cross(a, b, counts, capacity, rng), key=Counter.total)
                best = min(people, key=Counter.total)
                yield record_batch(schema, [[best.total()], [[{"filling": f, "times": n} for f, n in
                                                              best.items()]]])
    return evolve


def evolve_packing(spark, counts, capacity=CAPACITY, islands=6, population=6, generations=10, epochs=2):
    """The best packing found for {length: number of pieces}; at most `capacity` lengths, so it is small."""
    elites = []
    least = -(-sum(k * n for k, n in counts.items()) // capacity)
    for epoch in range(epochs):
        found = (spark.range(0, islands, 1, islands)
                 .mapInArrow(_evolve(counts, elites[:population - 2], capacity, population, generations, epoch),
                             "bins long, packing array<struct<filling: array<int>, times: bigint>>")
                 .orderBy("bins").collect())    # one small packing per island
        elites = [Counter({tuple(f["filling"]): f["times"] for f in row["packing"]}) for row in found]
        if not elites or elites[0].total() <= least:
            break
    return elites[0] if elites else Counter()


def places(packing):
    """Rows (length, rank, sequence, step, offset): from that rank on, pieces of a length go to sequence,
    sequence + 1, ... at offset. There are as many rows as places in different fillings."""
    rows, rank, sequence = [], Counter(), 0
    for filling, times in sorted(packing.items(), reverse=True):
        offset = 0
        for length in filling:
            rows.append((length, rank[length], sequence, offset))
            rank[length] += times
            offset += length
        sequence += times
    return rows


def pack(docs, tokenizer, capacity=CAPACITY, **evolution):
    """Every piece of every row of docs (doc_id, text) with its sequence_id and offset there.

    Null texts count as empty and still take one end id. Rows that repeat an id are packed each.
    """
    spark = docs.sparkSession
    pieces = staged(docs.select(F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("row_id"), "text")
                    .mapInArrow(_pieces(tokenizer, capacity),
                                "doc_id long, row_id long, piece int, start long, length long, ids_crc32 long"),
                    "pieces")
    part = F.pmod(F.xxhash64("row_id", "piece"), F.lit(QUEUE_PARTS))
    sizes = staged(pieces.groupBy("length", part.alias("part")).agg(F.count(F.lit(1)).alias("n")), "piece-lengths")
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = spark.createDataFrame(places(evolve_packing(spark, counts, capacity, **evolution)),
                                  "length long, first long, sequence long, offset long")
    upto = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "part", F.coalesce(F.sum("n").over(upto), F.lit(0)).alias("before"))
    ranked = (pieces.withColumn("part", part).join(sizes, ["length", "part"])
              .withColumn("rank", F.col("before") - 1 + F.row_number().over(
                  Window.partitionBy("length", "part").orderBy("row_id", "piece"))))
    # At most `capacity` rows, each with the places of one length in rank order.
    by_length = F.broadcast(slots.groupBy("length").agg(
        F.sort_array(F.collect_list(F.struct("first", "sequence", "offset"))).alias("slots")))
    return (ranked.join(by_length, "length")
            .withColumn("slot", F.element_at(F.filter("slots", lambda s: s["first"] <= F.col("rank")), -1))
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("slot.sequence") + F.col("rank") - F.col("slot.first")).alias("sequence_id"),
                    F.col("slot.offset").alias("offset")))


def packed_documents(spark, folder):
    """All documents packed into sequences of at most 2048 byte-level BPE tokens."""
    return pack(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"))
