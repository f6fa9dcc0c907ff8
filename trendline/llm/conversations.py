"""The trie of conversation beginnings: which first turns conversations share, and what sharing them saves.

A node is a distinct sequence of first turns; its members are the conversations that start with it. Each
conversation is turned into a path of digests, one per prefix. Most prefixes belong to one conversation only, so a
count-min sketch of all digests is built first: it never counts too few, hence an estimate of one proves a
prefix unshared, and its node is written where it was read. Only prefixes that may be shared are shuffled and
grouped exactly. A small sketch sends more of them that way, with the same result.

Totals over subtrees need no walk by levels. Every node hands its value to its smallest member, a
conversation adds up what lies at or below each of its prefixes, and these sums are grouped by node.

Texts are reduced to digests and lengths before the first shuffle. A conversation's turns are read in order as
a stream, and no group of members is ever gathered in memory.
"""

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Window
from pyspark.sql import functions as F

from trendline.llm.tables import staged

ROOT = bytes(16)
PATHS = "conv_id long, depth long, node binary, parent binary, size long, is_last boolean"
#: Rows of counters in a sketch, and the most counters of a row (one byte each).
SKETCH_ROWS, MOST_COUNTERS = 2, 1 << 24
SKETCH_BLOCK = 1 << 16
#: Ids of members are first joined within ranges of 2 to this power.
ID_RANGE_BITS = 16
NOTHING = hashlib.sha256(b"").hexdigest()


def _digests(batches):
    """The digest of each prefix, from rows sorted by conversation and depth: each continues the one before."""
    node = ROOT
    for batch in batches:
        nodes, parents = [], []
        for depth, turn in zip(batch.column("depth").to_pylist(), batch.column("turn").to_pylist()):
            parent = ROOT if depth == 1 else node
            node = hashlib.blake2b(parent + turn, digest_size=16).digest()
            nodes.append(node)
            parents.append(parent)
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("depth"), pa.array(nodes, pa.binary()),
             pa.array(parents, pa.binary()), batch.column("size"), batch.column("is_last")],
            names=["conv_id", "depth", "node", "parent", "size", "is_last"])


def prefix_paths(turns, conversations):
    """A row (PATHS) for each prefix of each conversation, from the empty one (depth 0, ROOT) to the whole."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turns = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").alias("place"),
        F.length(text).cast("long").alias("size"),
        F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256)).alias("turn"))
    in_order = Window.partitionBy("conv_id").orderBy(F.col("place").asc_nulls_first(), "turn")
    ordered = turns.select("conv_id", F.row_number().over(in_order).cast("long").alias("depth"), "turn", "size",
                           F.lead(F.lit(1)).over(in_order).isNull().alias("is_last"))
    known = turns.select("conv_id", F.lit(False).alias("is_last"))
    if conversations is not None:
        known = known.unionByName(conversations.where(F.col("conv_id").isNotNull()).select(
            F.col("conv_id").cast("long").alias("conv_id"), F.lit(True).alias("is_last")))
    roots = known.groupBy("conv_id").agg(F.min("is_last").alias("is_last")).select(
        "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("node"),
        F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("size"), "is_last")
    return ordered.mapInArrow(_digests, PATHS).unionByName(roots)


def _cells(digests, width):
    """The counter of each digest in each row of a sketch."""
    halves = np.frombuffer(b"".join(digests), np.uint64).reshape(-1, SKETCH_ROWS)
    return (halves % np.uint64(width)).astype(np.int64)


def _sketch(paths, width):
    """Counters, SKETCH_ROWS x width, of how many rows of paths hold each digest: 0, 1, or 2 for more."""
    def count(batches):
        counters = np.zeros((SKETCH_ROWS, width), np.uint8)
        for batch in batches:
            if batch.num_rows:
                for row, cells in zip(counters, _cells(batch.column("node").to_pylist(), width).T):
                    found, n = np.unique(cells, return_counts=True)
                    row[found] = np.minimum(row[found] + np.minimum(n, 2), 2)
        blocks = counters.reshape(-1, min(SKETCH_BLOCK, width))
        for at in np.flatnonzero(blocks.any(1)):
            yield pa.RecordBatch.from_pydict({"block": [int(at)], "counters": [blocks[at].tobytes()]})

    def merge(batches):
        held, total = None, None
        for batch in batches:
            for block, counters in zip(*(c.to_pylist() for c in batch.columns)):
                more = np.frombuffer(counters, np.uint8)
                if block == held:
                    total = np.minimum(total + more, 2)
                else:
                    if held is not None:
                        yield pa.RecordBatch.from_pydict({"block": [held], "counters": [total.tobytes()]})
                    held, total = block, more
        if held is not None:
            yield pa.RecordBatch.from_pydict({"block": [held], "counters": [total.tobytes()]})

    schema = "block long, counters binary"
    parts = (paths.select("node").mapInArrow(count, schema).repartition("block").sortWithinPartitions("block")
             .mapInArrow(merge, schema))
    sketch = np.zeros((SKETCH_ROWS * width // min(SKETCH_BLOCK, width), min(SKETCH_BLOCK, width)), np.uint8)
    for block, counters in parts.toLocalIterator():                   # SKETCH_ROWS * width bytes in all
        sketch[block] = np.frombuffer(counters, np.uint8)
    return sketch.reshape(SKETCH_ROWS, width)


def _screened(paths, most_counters):
    """paths with `alone`, whether the sketch proves a node unshared; parents it proves so become null."""
    rows = max(1, paths.count())
    width = min(most_counters, 1 << (4 * rows - 1).bit_length())
    inner = paths.where("depth > 0")
    sketch = paths.sparkSession.sparkContext.broadcast(_sketch(inner, width))

    def proven(digests):
        cells = _cells(digests, width)
        least = np.minimum(*(row[c] for row, c in zip(sketch.value, cells.T)))
        return (least == 1) & np.array([d != ROOT for d in digests])

    def screen(batches):
        for batch in batches:
            if batch.num_rows:
                alone, parent_alone = (proven(batch.column(name).to_pylist()) for name in ("node", "parent"))
                columns = dict(zip(batch.schema.names, batch.columns))
                columns["parent"] = pc.if_else(pa.array(parent_alone), None, columns["parent"])
                yield pa.RecordBatch.from_pydict(columns | {"alone": pa.array(alone)})

    found = inner.mapInArrow(screen, PATHS + ", alone boolean")
    return found.unionByName(paths.where("depth = 0").withColumn("alone", F.lit(False)))


def _hashed_members(ends):
    """(node, ends_sha256) over ends (node, conv_id): the ids in ascending order, joined by commas.

    Ids are joined within ranges, which bounds each group, and a node's ranges are then hashed one after
    another as they stream by.
    """
    parts = (ends.groupBy("node", F.shiftright("conv_id", ID_RANGE_BITS).alias("range"))
             .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
             .repartition("node").sortWithinPartitions("node", "range").select("node", "ids"))

    def run(batches):
        held, state = None, None
        for batch in batches:
            done = []
            for node, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if node == held:
                    state.update(b"," + ids.encode())
                else:
                    if held is not None:
                        done.append((held, state.hexdigest()))
                    held, state = node, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pydict({"node": pa.array([d[0] for d in done], pa.binary()),
                                              "ends_sha256": pa.array([d[1] for d in done], pa.string())})
        if held is not None:
            yield pa.RecordBatch.from_pydict({"node": [held], "ends_sha256": [state.hexdigest()]})

    return parts.mapInArrow(run, "node binary, ends_sha256 string")


def prefix_trie(turns, conversations=None, most_counters=MOST_COUNTERS):
    """One row per distinct sequence of first turns in turns (conv_id, turn, role, text).

    Turns are ordered by turn, null first, ties by a digest of role and text; a null role or text counts as empty.
    conversations (conv_id) names those that may have no turn at all; rows without conv_id are left out,
    and no conversation gives no rows. Returned are

    - conv_id: the smallest member; depth: number of turns; parent_conv_id: the parent's conv_id, null for the root
    - n_convs, n_children; n_leaves: nodes without children in the subtree, itself included
    - saved_tokens: over the subtree, each node's (n_convs - 1) times the code points of its last text
    - ends_sha256: SHA-256 of the ids of members that end here, ascending and joined by commas
    """
    paths = staged(prefix_paths(turns, conversations), "prefixes")
    paths = staged(_screened(paths, most_counters), "screened-prefixes")
    shared, alone = paths.where("not alone"), paths.where("alone")
    zero, one, no_node = F.lit(0).cast("long"), F.lit(1).cast("long"), F.lit(None).cast("binary").alias("node")

    nodes = staged(shared.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        F.first("size").alias("size"), F.count(F.lit(1)).alias("n_convs"), F.count_if("is_last").alias("n_ends")),
        "nodes")
    # What each conversation hands up: the savings and leaves of the nodes whose smallest member it is.
    handed = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("size")).alias("saved"),
                          (F.col("n_ends") == F.col("n_convs")).cast("long").alias("leaf"), no_node)
    tails = alone.where("is_last").select("conv_id", "depth", zero.alias("saved"), one.alias("leaf"), no_node)
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rangeBetween(Window.unboundedPreceding, 0)
    sums = (shared.select("conv_id", "depth", zero.alias("saved"), zero.alias("leaf"), "node")
            .unionByName(handed).unionByName(tails)
            .select("node", F.sum("saved").over(below).alias("saved"), F.sum("leaf").over(below).alias("leaf"),
                    zero.alias("child"))
            .where(F.col("node").isNotNull()))
    children = nodes.select("parent").unionByName(alone.select("parent")).where(F.col("parent").isNotNull()).select(
        F.col("parent").alias("node"), zero.alias("saved"), zero.alias("leaf"), one.alias("child"))
    totals = sums.unionByName(children).groupBy("node").agg(
        F.sum("saved").alias("saved_tokens"), F.sum("leaf").alias("n_leaves"), F.sum("child").alias("n_children"))
    ends = _hashed_members(shared.where("is_last").select("node", "conv_id"))
    full = nodes.join(totals, "node").join(ends, "node", "left").select(
        "conv_id", "depth", "parent", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256"))
    tail = alone.select(
        "conv_id", "depth", "parent", one.alias("n_convs"),
        F.when(F.col("is_last"), zero).otherwise(one).alias("n_children"),
        one.alias("n_leaves"), zero.alias("saved_tokens"),
        F.when(F.col("is_last"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(F.lit(NOTHING))
        .alias("ends_sha256"))
    # Only nodes below one that may be shared look their parent up; an unshared parent has the same only member.
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    columns = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    rows = full.unionByName(tail)
    own = F.when(F.col("depth") > 0, F.col("conv_id")).alias("parent_conv_id")
    return (rows.where(F.col("parent").isNotNull()).join(parents, "parent").select(*columns)
            .unionByName(rows.where(F.col("parent").isNull()).select("*", own).select(*columns)))
