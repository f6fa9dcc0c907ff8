"""Language identification by words first, character n-grams for the words never seen.

A model holds, for every language, log relative frequencies of words and of character n-grams (4 down to
1 characters, with a blank marking each end of a word). A known word scores its log frequency in each
language. An unseen word is read left to right: at each place the longest known n-gram scores, and only
where none of that length is known a shorter one is tried. A text's score per language is the sum over
its words, and the reported score is the posterior of the best language under equal priors.

The model is fitted on a bounded sample of labelled texts and holds a bounded number of entries, so it
can be broadcast at any corpus size; prediction then needs no shuffle. Both bounds are parameters.
"""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Window
from pyspark.sql import functions as F

from trendline.llm.tables import id_remainder, read_table, record_batch

UNDETERMINED = "und"
LETTERS = re.compile(r"[^\W\d_]+")
LONGEST_GRAM = 4
#: Log frequency of a single character that no language has shown.
FLOOR = -16.0
CACHED_WORDS = 300_000


def _words(text):
    return LETTERS.findall(text.lower())


def _grams(word, n):
    padded = f" {word} "
    return [padded[i:i + n] for i in range(len(padded) - n + 1)]


def _count_batches(batches):
    """(lang, size, gram, n) for each batch of labelled texts; size 0 stands for whole words."""
    schema = [("lang", pa.string()), ("size", pa.int32()), ("gram", pa.string()), ("n", pa.int64())]
    for batch in batches:
        by_lang = {}
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            by_lang.setdefault(lang, Counter()).update(_words(text))
        for lang, words in by_lang.items():
            for size in range(LONGEST_GRAM + 1):
                counts = words if size == 0 else Counter()
                if size:
                    for word, n in words.items():
                        for gram in _grams(word, size):
                            counts[gram] += n
                grams = list(counts)
                yield record_batch(schema, [[lang] * len(grams), [size] * len(grams), grams,
                                            [counts[g] for g in grams]])


def sample_labelled(labelled, texts_per_language):
    """About texts_per_language rows of each language, or all it has, chosen by id hash."""
    per_language = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("texts"))
    share = F.lit(float(texts_per_language)) / F.col("texts")
    place = F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return (labelled.join(F.broadcast(per_language), "lang")   # one row per language
            .where(place < share).select("lang", "text"))


class LanguageModel:
    """Log frequencies per language; scores any word by backing off from words to short n-grams."""

    def __init__(self, rows):
        """rows: (lang, size, gram, n, total), total being all counts of that language and size."""
        self.languages = sorted({r["lang"] for r in rows})
        column = {lang: i for i, lang in enumerate(self.languages)}
        unseen = np.zeros((LONGEST_GRAM + 1, len(self.languages)), np.float32)
        for r in rows:
            unseen[r["size"], column[r["lang"]]] = np.log(0.5 / r["total"])
        self.rows = [{} for _ in range(LONGEST_GRAM + 1)]     # per size: gram -> row of values
        values = []
        for r in rows:
            at = self.rows[r["size"]].setdefault(r["gram"], len(values))
            if at == len(values):
                values.append(unseen[r["size"]] / max(1, r["size"]))
            values[at][column[r["lang"]]] = np.log(r["n"] / r["total"]) / max(1, r["size"])
        values.append(np.full(len(self.languages), FLOOR, np.float32))
        self.values = np.array(values, np.float32)

    def score(self, word):
        """Log frequency of a word in each language."""
        known = self.rows[0].get(word)
        if known is not None:
            return self.values[known]
        padded, found = f" {word} ", []
        for i in range(len(padded) - 1):
            for size in range(min(LONGEST_GRAM, len(padded) - i), 0, -1):
                at = self.rows[size].get(padded[i:i + size])
                if at is not None:
                    found.append(at)
                    break
            else:
                found.append(-1)
        return self.values[found].sum(axis=0) * (2 / len(found))


def fit(docs, texts_per_language=2_000, max_entries=400_000, least_entries=400):
    """A LanguageModel from the rows of docs (doc_id, text, lang) that have both text and lang.

    Every language is learned. texts_per_language bounds the sample and max_entries the model, which keeps each
    language's most frequent words and n-grams. With very many languages the model grows with their number, as each
    has at least least_entries words and n-grams of every size. Repeated ids stay together. None if no row is labelled.
    """
    labelled = docs.select("doc_id", "text", "lang").where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sample = sample_labelled(labelled, texts_per_language)
    counts = (sample.mapInArrow(_count_batches, "lang string, size int, gram string, n long")
              .groupBy("lang", "size", "gram").agg(F.sum("n").alias("n")))
    group = Window.partitionBy("lang", "size")
    place = F.row_number().over(group.orderBy(F.desc("n"), "gram"))
    languages = max(1, labelled.select("lang").distinct().count())
    kept = max(least_entries, max_entries // (languages * (LONGEST_GRAM + 1)))
    rows = (counts.withColumn("total", F.sum("n").over(group)).withColumn("place", place)
            .where(F.col("place") <= kept).drop("place").collect())    # bounded by the entries kept
    return LanguageModel(rows) if rows else None


def predictor(spark, model):
    """A column function: text -> struct(lang_pred, score). Null and letterless texts give `und` and 0."""
    shared = spark.sparkContext.broadcast(model)
    result = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])

    def predict(batches):
        model = shared.value
        rows = {}                                             # word -> row of values
        values = np.zeros((CACHED_WORDS, len(model.languages) if model else 0), np.float32)
        for texts in batches:
            names, scores = [], []
            for text in texts:
                text = text.as_py()
                if model is None or text is None or not any(map(str.isalpha, text)):
                    names.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                total = np.zeros(len(model.languages))
                words = _words(text)
                for i in range(0, len(words), CACHED_WORDS // 4):
                    part = words[i:i + CACHED_WORDS // 4]
                    if len(rows) + len(part) > CACHED_WORDS:
                        rows.clear()
                    for word in part:
                        if word not in rows:
                            values[len(rows)] = model.score(word)
                            rows[word] = len(rows)
                    total += values[[rows[word] for word in part]].sum(axis=0, dtype=float)
                best = int(total.argmax())
                names.append(model.languages[best])
                scores.append(float(1.0 / np.exp(total - total[best]).sum()))
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             fields=list(result))

    from collections.abc import Iterator
    predict.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(predict, "lang_pred string, score double")


def keep_identified(spark, docs, training):
    """The rows of docs, all columns unchanged, whose language can be told; the rest are rejected.

    Rejected are null texts and texts without any letter, also when training holds no labelled row.
    """
    model = fit(training)
    if model is None:
        return docs.where(docs["text"].rlike(r"\p{L}"))
    predict = predictor(spark, model)
    return docs.where(predict(docs["text"])["lang_pred"] != UNDETERMINED)


def training_rows(docs):
    """The rows a model may learn from: four fifths of the ids. The others measure its accuracy."""
    return docs.where(id_remainder(F.col("doc_id"), 5) != 0)


def document_languages(spark, folder):
    """The language of every document, with held_out telling the rows the model did not learn from."""
    docs = read_table(spark, folder, "documents")
    predict = predictor(spark, fit(training_rows(docs)))
    return (docs.select("doc_id", (id_remainder(F.col("doc_id"), 5) == 0).alias("held_out"),
                        predict("text").alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))
