"""Grouping spelling variants: words one edit apart, and the far more frequent word each one stands for.

Two words are near if one inserted, deleted or replaced code point turns one into the other. They are found
through pivotal bigrams. All bigrams of the vocabulary are ordered from rare to frequent. A word's prefix
is its three rarest bigrams with all that tie with the last, and its pivots are the two rarest prefix bigrams
that share no character. One edit can't touch both pivots, so of two near words, the one whose prefix ends
earlier in that order has a pivot untouched, and the other has it in its prefix. Position limits narrow this: the
edit lies wholly to one side of an untouched bigram, so on the other side both words are equal up to their
end, and of the edited side one half is equal too. Matches are therefore looked up by the pivot together with these
equal pieces, and verified by edit distance. No words are compared that don't share them.
"""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from trendline.llm.tables import staged

WORD = re.compile("[A-Za-zÀ-ÿ]+")
#: Bigrams are counted under so many hashes. Equal ones always meet; a chance meeting costs one verification.
GRAM_HASHES = 1 << 16
#: One edit touches at most two bigrams, so a prefix of three keeps one.
PREFIX = 3


def lower_ascii(word):
    """word with A-Z, and no other letters, in lower case."""
    return word.encode().lower().decode()


def word_counts(docs, shortest=1):
    """(word, n): occurrences in all whole texts of docs of each word of at least shortest letters."""
    def count(batches):
        for batch in batches:
            found = Counter()
            for text in batch.column("text"):
                found.update(WORD.findall(text.as_py() or ""))
            words = [w for w in found if len(w) >= shortest]
            yield pa.RecordBatch.from_pydict({"word": pa.array(map(lower_ascii, words), pa.string()),
                                              "n": pa.array([found[w] for w in words], pa.int64())})

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _gram(word, at):
    return (ord(word[at]) * 8191 + ord(word[at + 1])) % GRAM_HASHES


def _gram_counts(words):
    """How many words of a DataFrame hold each hashed bigram, as an array of GRAM_HASHES numbers."""
    def count(batches):
        for batch in batches:
            found = np.zeros(GRAM_HASHES, np.int64)
            for word in batch.column("word").to_pylist():
                for gram in {_gram(word, i) for i in range(len(word) - 1)}:
                    found[gram] += 1
            at = np.flatnonzero(found)
            yield pa.RecordBatch.from_pydict({"gram": at, "n": found[at]})

    counts = np.zeros(GRAM_HASHES, np.int64)
    rows = words.select("word").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n")).collect()
    for gram, n in rows:                                                # at most GRAM_HASHES rows
        counts[gram] = n
    return counts


def pivots(places, costs):
    """The cheapest two of some ascending places that lie at least two apart, by dynamic programming.

    Walks the places once, knowing the cheapest place that ended two or more characters earlier.
    """
    best, pair, cheapest, behind = math.inf, None, None, 0
    for place, cost in zip(places, costs):
        while places[behind] <= place - 2:
            if cheapest is None or costs[behind] < costs[cheapest]:
                cheapest = behind
            behind += 1
        if cheapest is not None and costs[cheapest] + cost < best:
            best, pair = costs[cheapest] + cost, (places[cheapest], place)
    return pair


def index_entries(word, order):
    """(key, whether it is a pivot's) for each prefix bigram of a word and each way an edit may leave it untouched.

    order holds the place of each hashed bigram from rare to frequent. A pair of pivots needs one side each: an edit
    right of the first leaves the text up to it, any other edit leaves the text from the second on. A key is that
    text and half of the rest. As an edit may change the length of the rest by one, so may it the half that a
    near word looks for, and keys are made for both.
    """
    places = [int(order[_gram(word, i)]) for i in range(len(word) - 1)]
    last = sorted(places)[PREFIX - 1]
    prefix = [i for i, p in enumerate(places) if p <= last]
    first, second = pivots(prefix, [places[i] for i in prefix])
    for i in prefix:
        for side, equal, rest, is_pivot in (("<", word[:i + 2], word[i + 2:], i == first),
                                            (">", word[i:], word[:i], i == second)):
            for half in {max(len(rest) - 1, 0) // 2, len(rest) // 2, min(len(rest), (len(rest) + 1) // 2)}:
                own = is_pivot and half == len(rest) // 2
                yield f"{side}{equal}<{rest[:half]}", own
                if half:
                    yield f"{side}{equal}>{rest[len(rest) - half:]}", own


def near_pairs(words):
    """(word, n, other, other_n) for every ordered pair of words (word, n) that are one edit apart.

    words are distinct and of at least 4 code points, so that each has a full prefix.
    """
    order = np.empty(GRAM_HASHES, np.int64)
    order[np.argsort(_gram_counts(words), kind="stable")] = np.arange(GRAM_HASHES)
    shared = words.sparkSession.sparkContext.broadcast(order)

    def index(batches):
        for batch in batches:
            at, keys, pivot = [], [], []
            for i, word in enumerate(batch.column("word").to_pylist()):
                for key, is_pivot in index_entries(word, shared.value):
                    at.append(i)
                    keys.append(key)
                    pivot.append(is_pivot)
            at = pa.array(at, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.string()), batch.column("word").take(at), batch.column("n").take(at),
                 pa.array(pivot, pa.bool_())], names=["key", "word", "n", "pivot"])

    entries = staged(words.select("word", "n").mapInArrow(index, "key string, word string, n long, pivot boolean")
                     .withColumn("key", F.xxhash64("key")), "pivots")
    others = entries.select("key", F.col("word").alias("other"), F.col("n").alias("other_n"))
    one, two = F.struct("word", "n"), F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"))
    found = (entries.where("pivot").drop("pivot").join(others, "key")
             .where(F.levenshtein("word", "other", 1) == 1)
             .select(F.least(one, two).alias("a"), F.greatest(one, two).alias("b")).distinct())
    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    return found.select(both.alias("p")).select(
        F.col("p.a.word").alias("word"), F.col("p.a.n").alias("n"),
        F.col("p.b.word").alias("other"), F.col("p.b.n").alias("other_n"))


def variants(words, ratio=5):
    """word, form, root, n, n_near, form_n for every row of words (word, n).

    form is the most frequent near word (ties: the first in code-point order) if it is at least ratio times
    as frequent as the word, else null. root is reached by following forms to the last. ratio is above 1.
    """
    if ratio <= 1:
        raise ValueError(f"ratio must be above 1, got {ratio!r}")
    best = F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("word")))
    near = near_pairs(words).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    stands = -F.col("best.n") >= F.col("n") * ratio
    near = staged(near.select("word", "n_near", F.when(stands, F.col("best.word")).alias("form"),
                              F.when(stands, -F.col("best.n")).alias("form_n")), "near-words")
    roots = near.where("form is not null").select("word", F.col("form").alias("root"))
    # Each step makes a word ratio times as frequent, which bounds a chain; each round doubles the steps taken.
    largest = words.agg(F.max("n")).first()[0] or 1
    steps = math.log(largest) / math.log(ratio)
    for _ in range(math.ceil(math.log2(max(steps, 1)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = staged(roots.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root")), "roots")
    return (words.select("word", "n").join(near, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))


def text_variants(docs, shortest=6, least=5, ratio=5):
    """The variants among words of at least shortest letters that occur least times or more in docs (text).

    Null texts hold no words. Repeated rows count each time.
    """
    words = staged(word_counts(docs, shortest).where(F.col("n") >= least), "vocabulary")
    return variants(words, ratio)
