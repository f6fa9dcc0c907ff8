"""Text quality: features, held-out accuracy on made-up texts, odd rows and missing labels."""

import random

import numpy as np
from pyspark.sql import functions as F

from trendline.llm import quality

WORDS = "river stone quiet market letter window garden winter story bridge".split()


def made_up_texts(n, seed):
    """Plain sentences (1) and the same in capitals, with symbols, or of one repeated word (0)."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        text = ". ".join(" ".join(rng.choices(WORDS, k=rng.randint(4, 9))) for _ in range(rng.randint(2, 30)))
        spoil = rng.choice([None, None, str.upper, lambda t: t.replace(" ", "$$ "),
                            lambda t: "stone " * len(t.split())])
        rows.append((i, spoil(text) if spoil else text, 0 if spoil else 1))
    return rows


def test_features_of_a_text():
    found = dict(zip(quality.FEATURES, quality.text_features("Ab 12 ab!\nAb 12 ab!".encode())))
    assert found["letters"] == 8 / 19 and found["digits"] == 4 / 19 and found["upper_case"] == 2 / 19
    assert found["distinct_words"] == 3 / 6 and found["commonest_word"] == 2 / 6 and found["distinct_lines"] == 1 / 2
    assert not quality.text_features(b"").any() and not quality.text_features(None).any()


def test_features_do_not_depend_on_the_stretches_a_text_is_counted_in(monkeypatch):
    texts = [b"Ab 12 ab!\nAb 12 ab!\n\nlast  line\n", b"\n\n", b"word", b" a\tb "]
    whole = [quality.text_features(t).tolist() for t in texts]
    for size in range(1, 12):
        monkeypatch.setattr(quality, "BYTES_AT_ONCE", size)
        assert [quality.text_features(t).tolist() for t in texts] == whole


def test_pairs_learn_what_single_features_cannot():
    rng = np.random.default_rng(1)
    features = rng.random((4000, 3))
    labels = ((features[:, 0] > 0.5) != (features[:, 2] > 0.5)).astype(float)
    model = quality.AdditiveModel(features[:3000], labels[:3000])
    assert ((model.scores(features[3000:]) > 0.5) == labels[3000:]).mean() > 0.95


def test_unseen_texts_are_told_apart(spark):
    rows = made_up_texts(600, 1)
    docs = spark.createDataFrame([(i, t, 7) for i, t, _ in rows], "doc_id long, text string, quality int")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows], "doc_id long, quality int")
    score = quality.scorer(spark, quality.fit(docs.where("doc_id < 400"), labels))
    got = {r["doc_id"]: r["s"] for r in docs.select("doc_id", score("text").alias("s")).collect()}
    right = [(got[i] >= 0.5) == (q == 1) for i, _, q in rows if i >= 400]
    assert np.mean(right) > 0.97 and all(0 <= s <= 1 for s in got.values())


def test_odd_rows_and_missing_labels(spark, tmp_path):
    docs = [(1, None), (2, ""), (3, " \n "), (4, "word " * 900_000), (4, "same id"), (None, "漢字"), (5, "ÿ")]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    rows = quality.document_quality(spark, str(tmp_path)).collect()
    assert len(rows) == len(docs) and {r["score"] for r in rows} == {0.5} and {r["predicted"] for r in rows} == {0}
    model = quality.fit(spark.createDataFrame(docs, "doc_id long, text string"),
                        spark.createDataFrame([(4, 1), (4, 0), (3, 1)], "doc_id long, quality int"))
    scores = spark.createDataFrame(docs, "doc_id long, text string").select(
        quality.scorer(spark, model)("text").alias("s"))
    assert scores.where(F.col("s").between(0, 1)).count() == len(docs)
    assert scores.where("false").count() == 0
