"""Text quality by a generalised additive model with pairwise interactions.

A text is described by a few shares and averages (FEATURES). Each feature is cut into bins, and the model
is one lookup table per feature plus a few tables over pairs of features. A text's log odds are the sum of
the entries it falls into, so scoring is one addition per table for a whole batch of texts.

Training is cyclic gradient boosting: the features take turns, and each turn adds a shallow tree of that
feature alone to its table. The pairs whose best four quadrants explain most of what is left then take
turns in the same way. It needs a bounded sample of labelled texts (a parameter); scoring reads every text whole.
"""

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from trendline.llm.tables import id_remainder, read_table

FEATURES = ("log_bytes", "letters", "upper_case", "digits", "white_space", "sentence_marks", "symbols", "word_bytes",
            "distinct_words", "commonest_word", "distinct_lines")
#: Words and lines are counted in stretches of about so many bytes, which end where a word or line does.
BYTES_AT_ONCE = 4_000_000
SPACE, LINE_END = re.compile(rb"\s"), re.compile(rb"\n")
BINS = 32
PAIRS = 8
ROUNDS, RATE, DEPTH = 150, 0.1, 2
#: Added to the weight of each leaf, which keeps small leaves near 0.
SHRINK = 2.0
CLEAN_FROM = 0.7


def _byte_classes():
    classes = np.zeros((256, 6))
    for byte in range(256):
        char = chr(byte)
        column = (0 if byte > 127 or char.isalpha() else 2 if char.isdigit() else 3 if char.isspace()
                  else 4 if char in ".,;:?!'\"-()" else 5)
        classes[byte, column] = 1
        classes[byte, 1] = 65 <= byte <= 90
    return classes


BYTE_CLASSES = _byte_classes()


def _counted(text, edge, split):
    """How often each part of the text occurs; split gives the parts of a stretch between two edges."""
    counts, start = Counter(), 0
    while start <= len(text):
        border = edge.search(text, start + BYTES_AT_ONCE)
        end = border.start() if border else len(text)
        counts.update(split(text[start:end]))
        start = end + 1
    return counts


def text_features(text):
    """The FEATURES of one UTF-8 text, read whole. A null text counts as empty; an empty one has only zeros."""
    if not text:
        return np.zeros(len(FEATURES))
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ BYTE_CLASSES / len(text)
    words, lines = _counted(text, SPACE, bytes.split), _counted(text, LINE_END, lambda part: part.split(b"\n"))
    total = words.total()
    return np.array([np.log1p(len(text)), *shares, (1 - shares[3]) * len(text) / max(total, 1),
                     len(words) / max(total, 1), max(words.values(), default=0) / max(total, 1),
                     len(lines) / lines.total()])


def _tree(gradient, weight, depth):
    """Values per bin of a tree that splits a row of bins up to depth times."""
    total, size = gradient.sum(), weight.sum() + SHRINK
    if depth and len(gradient) > 1:
        left, left_size = gradient.cumsum()[:-1], weight.cumsum()[:-1] + SHRINK
        gain = left ** 2 / left_size + (total - left) ** 2 / (size + SHRINK - left_size) - total ** 2 / size
        if gain.max() > 1e-9:
            cut = int(gain.argmax()) + 1
            return np.concatenate([_tree(gradient[:cut], weight[:cut], depth - 1),
                                   _tree(gradient[cut:], weight[cut:], depth - 1)])
    return np.full(len(gradient), total / size)


def _quadrants(gradient, weight):
    """(values, gain) of the best split of a table of bins into four quadrants."""
    def parts(table):
        sums = table.cumsum(0).cumsum(1)
        both = sums[:-1, :-1]
        upper, left = sums[:-1, -1:], sums[-1:, :-1]
        return np.stack([both, upper - both, left - both, sums[-1, -1] - upper - left + both])

    if min(gradient.shape) < 2:
        return np.zeros(gradient.shape), 0.0
    sums, sizes = parts(gradient), parts(weight) + SHRINK
    gains = (sums ** 2 / sizes).sum(0)
    i, j = np.unravel_index(gains.argmax(), gains.shape)
    leaves = (sums / sizes)[:, i, j]
    values = np.empty(gradient.shape)
    values[:i + 1, :j + 1], values[:i + 1, j + 1:], values[i + 1:, :j + 1], values[i + 1:, j + 1:] = leaves
    return values, float(gains[i, j])


class AdditiveModel:
    """Lookup tables over binned features, fitted to rows of features and their labels 0 or 1."""

    def __init__(self, features, labels):
        self.cuts = [np.unique(np.quantile(column, np.arange(1, BINS) / BINS)) for column in features.T]
        bins = self._bins(features)
        share = (labels.sum() + 1) / (len(labels) + 2)
        self.start = np.log(share / (1 - share))
        self.tables = [np.zeros(len(c) + 1) for c in self.cuts]
        self.pairs = {}
        logits = np.full(len(labels), self.start)

        def sums(at, size):
            chance = 1 / (1 + np.exp(-logits))
            return np.bincount(at, labels - chance, size), np.bincount(at, chance * (1 - chance), size)

        for _ in range(ROUNDS):
            for feature, table in enumerate(self.tables):
                step = RATE * _tree(*sums(bins[feature], len(table)), DEPTH)
                table += step
                logits += step[bins[feature]]

        def square(a, b):
            shape = len(self.tables[a]), len(self.tables[b])
            at = bins[a] * shape[1] + bins[b]
            return at, [s.reshape(shape) for s in sums(at, shape[0] * shape[1])]

        gains = {pair: _quadrants(*square(*pair)[1])[1] for pair in combinations(range(len(self.tables)), 2)}
        for pair in sorted(gains, key=gains.get, reverse=True)[:PAIRS]:
            self.pairs[pair] = np.zeros((len(self.tables[pair[0]]), len(self.tables[pair[1]])))
        for _ in range(ROUNDS):
            for pair, table in self.pairs.items():
                at, found = square(*pair)
                step = RATE * _quadrants(*found)[0]
                table += step
                logits += step.ravel()[at]

    def _bins(self, features):
        return [np.searchsorted(cuts, column, "right") for cuts, column in zip(self.cuts, features.T)]

    def scores(self, features):
        """The probability of label 1 for each row of features."""
        bins = self._bins(features)
        logits = self.start + sum(table[at] for table, at in zip(self.tables, bins))
        for (a, b), table in self.pairs.items():
            logits = logits + table[bins[a], bins[b]]
        return 1 / (1 + np.exp(-logits))


def fit(docs, labels, sample_rows=50_000):
    """An AdditiveModel from the texts of docs (doc_id, text) that labels (doc_id, quality) marks 0 or 1.

    About sample_rows labelled ids are used, chosen by a hash of the id, and only their texts are read into
    features. An id with both marks counts as 0. None if no text is labelled.
    """
    marks = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.min("quality").alias("quality")))
    share = sample_rows / max(1, marks.count())
    place = F.pmod(F.xxhash64("doc_id", F.lit("quality sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = F.broadcast(marks.where(place < share))          # about sample_rows rows at most

    def describe(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([text_features(t.as_py()).tolist() for t in batch], pa.list_(pa.float64()))

    features = F.arrow_udf(describe, "array<double>")
    rows = (docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(sample, "doc_id")
            .select(features("text").alias("features"), "quality").toPandas())
    if not len(rows):
        return None
    return AdditiveModel(np.stack(rows["features"]), rows["quality"].to_numpy(float))


def scorer(spark, model):
    """A column function: text -> probability that it is of good quality. Without a model all texts get 0.5."""
    shared = spark.sparkContext.broadcast(model)

    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            if shared.value is None or not len(batch):
                yield pa.array(np.full(len(batch), 0.5))
            else:
                yield pa.array(shared.value.scores(np.stack([text_features(t.as_py()) for t in batch])))

    udf = F.arrow_udf(score, "double")
    return lambda text: udf(F.col(text).cast("binary"))


def document_quality(spark, folder):
    """Quality score of every document; a quarter of the ids is held out of training.

    Null and empty texts are scored like any other, by the features of an empty text.
    """
    docs = read_table(spark, folder, "documents")
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    score = scorer(spark, fit(docs.where(~held_out), read_table(spark, folder, "labels")))
    return (docs.select("doc_id", held_out.alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", F.when(F.col("score") >= CLEAN_FROM, 1).otherwise(0)))
