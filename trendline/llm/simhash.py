"""Near-duplicate texts by SimHash fingerprints, compared at the anchors of a covering code.

Two 64-bit fingerprints that differ in at most 3 bits differ in at most 1 bit of one of their halves.
The anchors of a half are the words of the Hamming code on 31 of its bits, which lie within 1 bit of any
value (the covering radius). A fingerprint is replicated to every anchor within covering radius plus
threshold, 1 + 1 = 2 bits: at most 16 anchors per half. The anchor nearest to one fingerprint of a pair
is then also an anchor of the other, so comparing per anchor finds every pair.

Equal fingerprints are merged before that, so thousands of copies cost one comparison. As in trendline.llm.graph, all
joins are merge joins, so that no table of documents passes through Spark's driver.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from trendline.llm.graph import comparison_blocks, components
from trendline.llm.tables import read_table, record_batch, staged

SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 3
CODE_BITS = 31
SHINGLES_AT_ONCE = 100_000


def fingerprint(text, shingle_words=SHINGLE_WORDS):
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words."""
    words = (text or "").encode().lower().split()    # bytes: only A-Z and ASCII white space count
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    last = ends[shingle_words - 1:].tolist() or [len(joined)]
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for i in range(0, len(last), SHINGLES_AT_ONCE):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in
                           zip(starts[i:i + SHINGLES_AT_ONCE], last[i:i + SHINGLES_AT_ONCE])], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(last)).tobytes(), "big")


def fingerprint_column(shingle_words=SHINGLE_WORDS):
    """A column function: text -> fingerprint as a signed long."""
    def of(texts: pa.Array) -> pa.Array:
        values = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
        return pa.array(values.view(np.int64))
    return F.arrow_udf(of, "long")


def _code_moves():
    """For each of the 32 syndromes, the up to 16 bit flips of at most 2 bits that lead to a code word."""
    moves = [[] for _ in range(CODE_BITS + 1)]
    moves[0].append(0)
    for i in range(1, CODE_BITS + 1):
        moves[i].append(1 << (i - 1))
        for j in range(i + 1, CODE_BITS + 1):
            moves[i ^ j].append(1 << (i - 1) | 1 << (j - 1))
    return moves


def anchors(values):
    """(index, anchor) arrays: every anchor of each fingerprint; bit 32 of an anchor names the half."""
    moves = _code_moves()
    table = np.array([m + m[:1] * (16 - len(m)) for m in moves], np.uint64)
    checks = [np.uint64(sum(1 << (i - 1) for i in range(1, CODE_BITS + 1) if i >> k & 1)) for k in range(5)]
    index, found = [], []
    for half in (0, 1):
        part = (values >> np.uint64(32 * half)) & np.uint64((1 << CODE_BITS) - 1)
        syndrome = sum((np.bitwise_count(part & c) & 1).astype(np.int64) << k for k, c in enumerate(checks))
        words = part[:, None] ^ table[syndrome]
        width = np.array([len(m) for m in moves])[syndrome]
        used = np.arange(16)[None, :] < width[:, None]
        index.append(np.nonzero(used)[0])
        found.append(words[used] | np.uint64(half << 32))
    return np.concatenate(index), np.concatenate(found)


def _replicate(batches):
    schema = [("anchor", pa.int64()), ("print", pa.int64())]
    for batch in batches:
        values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
        index, found = anchors(values)
        yield record_batch(schema, [found.view(np.int64), values[index].view(np.int64)])


def _forest(values, others, max_bits):
    """Links (a, b) that connect whatever is connected within max_bits among values, or values and others."""
    left = np.array(values, np.int64).view(np.uint64)
    right = np.array(others, np.int64).view(np.uint64) if others else left
    everything = np.concatenate([left, right]) if others else left
    base = len(left) if others else 0
    todo = np.ones(len(everything), bool)
    for first in range(len(everything)):      # breadth first; each member is compared with the rest once
        if not todo[first]:
            continue
        todo[first] = False
        queue = [first]
        while queue:
            at = queue.pop()
            near = np.bitwise_count(everything ^ everything[at]) <= max_bits
            near &= todo
            if base:
                near[:base] &= at >= base
                near[base:] &= at < base
            reached = np.nonzero(near)[0]
            todo[reached] = False
            queue.extend(reached.tolist())
            for other in reached:
                yield int(everything[at].view(np.int64)), int(everything[other].view(np.int64))


def _compare(max_bits):
    schema = [("a", pa.int64()), ("b", pa.int64())]

    def compare(batches):
        for batch in batches:
            pairs = set()
            for values, others in zip(batch.column("values"), batch.column("other_values")):
                pairs.update(_forest(values.as_py(), others.as_py(), max_bits))
            yield record_batch(schema, [[a for a, _ in pairs], [b for _, b in pairs]])
    return compare


def groups(prints):
    """(print, component, kept) for each distinct fingerprint; prints has (print, first), first being its id.

    component is the smallest id reachable over links of at most MAX_BITS bits, kept the fingerprint that has
    it. Fingerprints with equal ids are told apart, so they form one group only if links join them.
    """
    replicas = prints.select("print").mapInArrow(_replicate, "anchor long, print long")
    blocks = comparison_blocks(replicas, "anchor", "print", "print")
    links = blocks.mapInArrow(_compare(MAX_BITS), "a long, b long").distinct()
    first = prints.select("print", F.struct("first", "print").alias("id"))
    named = (links.join(first.select(F.col("print").alias("a"), F.col("id").alias("ida")).hint("merge"), "a")
             .join(first.select(F.col("print").alias("b"), F.col("id").alias("idb")).hint("merge"), "b")
             .select(F.col("ida").alias("a"), F.col("idb").alias("b")))
    found = components(named).withColumnRenamed("node", "id")
    smallest = F.coalesce("component", "id")
    return (first.join(found.hint("merge"), "id", "left")
            .select("print", smallest["first"].alias("component"), smallest["print"].alias("kept")))


def _with_groups(printed):
    """(doc_id, print, component, kept) per row of printed (doc_id, print)."""
    prints = staged(printed.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("first")),
                    "distinct-fingerprints")
    return printed.join(groups(prints).hint("merge"), "print", "left")


def _grouped(docs, shingle_words):
    """(doc_id, print, component, kept) per row of docs."""
    return _with_groups(staged(docs.select("doc_id", fingerprint_column(shingle_words)("text").alias("print")),
                               "fingerprints"))


def keep_one_of_each_group(docs, shingle_words=SHINGLE_WORDS):
    """The rows of docs that stay after near-duplicates go: one per group, the one with the smallest id.

    All columns are unchanged. Rows that share an id but not a group are different documents. Rows with a
    null id always stay, as nothing can name them. Rows are staged with their fingerprints, so texts are read
    by Python once and shuffled once.
    """
    printed = staged(docs.select("doc_id", fingerprint_column(shingle_words)("text").alias("print"),
                                 F.struct(*docs.columns).alias("row")), "fingerprints")
    kept = staged(_with_groups(printed.select("doc_id", "print")).where("doc_id = component and print = kept")
                  .select("doc_id", "print").distinct(), "kept-documents")
    one = printed.join(kept.hint("merge"), ["doc_id", "print"], "left_semi").dropDuplicates(["doc_id", "print"])
    return one.select("row.*").unionByName(printed.where("doc_id is null").select("row.*"))


def document_fingerprints(spark, folder):
    """Fingerprint and near-duplicate group of every document."""
    found = _grouped(read_table(spark, folder, "documents"), SHINGLE_WORDS)
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                        F.coalesce("component", "doc_id").alias("component_id"))
