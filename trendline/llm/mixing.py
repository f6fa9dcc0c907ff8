"""Mixing sources to target weights along a curriculum that changes during training.

Each source has a weight schedule: its weight at the start and at the end of training, linear between.
The schedule's integral is the source's share of the words that the mix takes. The integral up to any
moment is the demand for the source by then, so inverting it turns a document's place in its source's
queue into the moment at which training reaches it. Sorting by that moment gives the training order.

A source may be asked for more than it holds: its queue then starts again, up to `repeats` times.
"""

from pyspark.sql import Window
from pyspark.sql import functions as F

from trendline.llm.tables import read_table, staged

#: Weights at the start and end of training for the 1st, 2nd, 3rd, 4th ... source: 5, 2 and 1 on average.
#: Their sum is 8 at every moment, so large sources lead early and small ones gain ground later.
SCHEDULES = ((6.0, 4.0), (2.0, 2.0), (0.0, 2.0))
SHARE = 1.5
REPEATS = 2
QUEUE_PARTS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text):
    """Number of words separated by ASCII white space; a null text has none."""
    return F.coalesce(F.size(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))), F.lit(0)).cast("long")


def source_targets(sources, schedules=SCHEDULES, share=SHARE, repeats=REPEATS):
    """Adds start, end (weights) and target (words to take) to one row per (source, source_size).

    Sources take the schedules in turn, by code point with null last. No target exceeds repeats times the
    source's size; what is above is shared again among the others by weight, until none is above.
    """
    # One row per source, aggregated before: this numbering never sees documents.
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    turn = F.pmod(place, F.lit(len(schedules))) + 1
    weighted = staged(
        sources.withColumn("start", F.element_at(F.array(*[F.lit(float(a)) for a, _ in schedules]), turn))
        .withColumn("end", F.element_at(F.array(*[F.lit(float(b)) for _, b in schedules]), turn))
        .withColumn("weight", (F.col("start") + F.col("end")) / 2), "source-weights")
    most = F.lit(float(repeats)) * F.col("source_size")
    budget = float(share) * (weighted.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0     # words per unit of weight; rises as full sources pass on their excess
    while True:
        full = most < F.col("weight") * F.lit(level)
        taken, open_weight = weighted.agg(F.coalesce(F.sum(F.when(full, most)), F.lit(0.0)),
                                          F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0))).first()
        raised = (budget - taken) / open_weight if open_weight else level
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    return weighted.withColumn("target", F.least(most, F.col("weight") * F.lit(level))).drop("weight")


def moment(demand, start, end):
    """When, from 0 to 1, a schedule has asked for this part (0 to 1) of its integral."""
    rise = end - start
    area = demand * (start + end) / 2
    # start * t + rise * t^2 / 2 = area, solved without cancellation
    return F.when(area <= 0, F.lit(0.0)).otherwise(2 * area / (start + F.sqrt(start * start + 2 * rise * area)))


def mix(sized, schedules=SCHEDULES, share=SHARE, repeats=REPEATS, whole=False):
    """What the mix takes of each row of sized (row_id, source, size).

    Returns those columns with source_size, target, taken (words, repeats counted) and passes: for every
    pass that reaches the row, the words it takes and its moment in training. At the end of a source's
    demand one document is taken in part, so that a source gives its target to the word. With whole, that
    document is taken or left as a whole, whichever is nearer, unless it alone exceeds the target. The queue order
    is a hash of row_id, hence the same in every run. Rows of one source are dealt over QUEUE_PARTS parts
    whose sums are added first, so a source that holds most rows is still spread over many tasks.
    """
    keyed = sized.withColumn("_part", F.pmod(F.xxhash64("row_id"), F.lit(QUEUE_PARTS)))
    parts = staged(keyed.groupBy("source", "_part").agg(F.sum("size").alias("_words")), "queue-parts")
    targets = source_targets(parts.groupBy("source").agg(F.sum("_words").alias("source_size")),
                             schedules, share, repeats)
    before = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_words").over(before), F.lit(0)))
    parts = parts.alias("p").join(targets.alias("t"), F.expr("p.source <=> t.source")).select(
        F.col("p.source").alias("_source"), F.col("p._part").alias("_part_of"), "_before", "source_size",
        "start", "end", "target")
    joined = keyed.join(parts, F.expr("source <=> _source and _part = _part_of"))
    queue = (Window.partitionBy("source", "_part").orderBy(F.xxhash64("row_id", F.lit("queue")), "row_id")
             .rowsBetween(Window.unboundedPreceding, -1))
    placed = joined.withColumn("_at", F.col("_before") + F.coalesce(F.sum("size").over(queue), F.lit(0)))
    passes = []
    for n in range(repeats):
        at = F.col("_at") + n * F.col("source_size")
        left = F.round("target").cast("long") - at
        words = F.greatest(F.lit(0), F.least(F.col("size"), left)).cast("long")
        if whole:
            words = F.when(F.col("size") > F.round("target"), words).when(2 * left >= F.col("size"), F.col("size")).otherwise(0)
        passes.append(F.struct(words.alias("words"), moment(at / F.col("target"), F.col("start"), F.col("end"))
                               .alias("moment")))
    placed = placed.withColumn("passes", F.filter(F.array(*passes), lambda p: p["words"] > 0))
    taken = F.aggregate("passes", F.lit(0).cast("long"), lambda total, p: total + p["words"])
    return placed.withColumn("taken", taken).select(*sized.columns, "source_size", "target", "taken", "passes")


def first_words(text, n):
    """The text up to the end of its n-th word."""
    rest = F.element_at(F.split(F.ltrim(text), r"[\x20\x09-\x0D]+", n + 1), -1)
    return F.rtrim(F.substring(text, F.lit(1), F.length(text) - F.length(rest)))


def mixed_documents(docs):
    """The training mix of docs, all columns kept: documents repeated or left out, in training order.

    Documents stay whole; only one that alone exceeds its source's target is cut after the words taken.
    Texts without words take no part in a mix. Different texts with one id are documents of their own; rows with equal
    ids, texts and sources are taken or left together.
    """
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("row_id"), "source",
                       word_count(F.col("text")).alias("size"))
    sized = staged(rows.groupBy("row_id", "source").agg(F.sum("size").alias("size")), "document-sizes")
    plan = (mix(sized, whole=True).where("taken > 0")
            .select(F.col("row_id").alias("id"), F.col("source").alias("of"), F.explode("passes").alias("pass")))
    joined = rows.join(plan, F.expr("row_id = id and source <=> of"))
    part = F.col("pass.words") < F.col("size")
    cut = F.when(part, first_words(F.col("row.text"), F.col("pass.words").cast("int"))).otherwise(F.col("row.text"))
    row = F.col("row").withField("text", cut)
    if "n_chars" in docs.columns:
        length = F.when(part, F.length(cut)).otherwise(F.col("row.n_chars"))
        row = row.withField("n_chars", length.cast(docs.schema["n_chars"].dataType))
    placed = staged(joined.select(row.alias("row"), "pass.moment"), "mixed")
    return placed.orderBy("moment", "row.doc_id").select("row.*")


def document_mix(spark, folder):
    """How many words of each document the mix takes, with its source's size and target."""
    docs = read_table(spark, folder, "documents")
    sized = staged(docs.select(F.col("doc_id").alias("row_id"), "source", word_count(F.col("text")).alias("size")),
                   "document-sizes")
    taken = mix(sized).select(F.col("row_id").alias("doc_id"), "size", "source_size", "target", "taken", "source",
                              F.transform("passes", lambda p: p["moment"]).alias("moments"))
    return staged(taken, "mix").orderBy(F.try_element_at("moments", F.lit(1)).asc_nulls_last(), "doc_id")
