"""The language model against plain counts and the laws of probability, on texts made up for the tests."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from trendline.llm import language_model


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["The", "the", "cat", "sat", "ÉCOLE", "漢字", "on", "mat\x0b", "a b"]
    return [None, "", " \n ", *(" ".join(rng.choices(words, k=rng.randrange(1, 30))) for _ in range(40)),
            "the cat sat on the mat", "the cat sat on the mat", "never seen words"]


def tokens(text):
    return (text or "").encode().lower().split() + [None]


def test_scores_equal_counts_and_probabilities_sum_to_one(spark, texts):
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n string")
    model = language_model.fit(table.where(f"doc_id < {len(texts) - 1}"))
    counts = Counter(w for t in texts[:-1] for w in tokens(t))
    assert (model.tokens, model.vocabulary) == (counts.total(), len(counts))
    words = {r.key: r for r in model.words.collect()}
    seen = {(r.context, r.word): r.seen for r in model.pairs.collect()}
    for u in words.values():
        total = sum(w.p * u.b * (1 + seen.get((u.key, w.key), 0)) for w in words.values()) + model.unseen * u.b
        assert total == pytest.approx(1)
    rows = {r.doc_id: r for r in language_model.score(table, model).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        own = tokens(text)
        assert (rows[i].n_tokens, rows[i].n_known) == (len(own), sum(w in counts for w in own))
        base = sum(math.log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in own)
        assert rows[i].base_score == pytest.approx(base)
    assert rows[len(texts) - 2].score > rows[len(texts) - 2].base_score


def test_long_texts_are_cut_between_words(monkeypatch, texts):
    import pyarrow as pa
    data = pa.array([t and t.encode() for t in texts])
    whole = [np.concatenate(c).tolist() for c in zip(*language_model.token_groups(data))]
    monkeypatch.setattr(language_model, "BYTES_AT_ONCE", 20)
    assert [np.concatenate(c).tolist() for c in zip(*language_model.token_groups(data))] == whole


def test_reseating_follows_the_restaurant_process():
    n, discount, opening = 40_000, 0.6, 0.5
    tables = language_model.draw_tables(np.full(n, 2), np.full(n, opening), discount, np.arange(n, dtype=np.uint64))
    alone = (tables == 2).mean()
    assert set(tables) == {1, 2} and alone == pytest.approx(opening / (opening + 1 - discount), abs=0.01)


@pytest.mark.parametrize("discount", [0.3, 0.6, 0.85])
@pytest.mark.parametrize("customers", [5, 100, 2000])
@pytest.mark.parametrize("opening", [0.01, 3.0, 50.0, 900.0])
def test_every_customer_is_reseated(discount, customers, opening):
    weights, tables = np.full(customers + 1, -np.inf), np.arange(customers + 1)
    weights[1] = 0.0
    for n in range(1, customers):
        joined = weights + np.log(np.maximum(n - discount * tables, 1e-300))
        weights = np.logaddexp(joined, np.append(-np.inf, weights[:-1]))
    weights += tables * np.log(opening)
    shares = np.exp(weights - weights.max())
    shares /= shares.sum()
    mean = shares @ tables
    deviation = math.sqrt(shares @ (tables - mean) ** 2)
    drawn = language_model.draw_tables(np.full(4000, customers), np.full(4000, opening), discount,
                                       np.arange(1, 4001, dtype=np.uint64))
    assert drawn.mean() == pytest.approx(mean, rel=0.04)
    assert drawn.std() == pytest.approx(deviation, rel=0.1, abs=0.05)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    model = language_model.fit(empty)
    assert language_model.score(empty, model).count() == 0
    assert language_model.score(spark.createDataFrame([(None, "a b")], "doc_id long, text string"), model).count() == 1


def test_groups_of_pairs_do_not_change_scores_and_finished_steps_leave_no_files(spark, texts, monkeypatch):
    from pathlib import Path

    from trendline.session import shared_root
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    folder = Path(shared_root(spark).removeprefix("file:")) / "trendline"

    def scores():
        before = set(folder.glob("*"))
        model = language_model.fit(table)
        rows = sorted(language_model.score(table, model).collect())
        return model.groups.count, rows, {p.name.rsplit("-", 1)[0] for p in set(folder.glob("*")) - before}

    whole, rows, left = scores()
    assert left == {"word-probabilities", "model-0", "model-1", "scores-0", "scores-1"}
    monkeypatch.setattr(language_model, "TOKENS_A_GROUP", 25)        # splits the pairs of frequent contexts
    groups, same, _ = scores()
    assert whole == 1 and groups > 10
    for a, b in zip(rows, same, strict=True):
        assert a[:3] == b[:3] and list(a[3:]) == pytest.approx(list(b[3:]))


def test_order_of_hashes_that_differ_in_their_last_bits():
    values = np.array([7, 3, 1 << 63, 5, 3, 0], np.uint64)
    assert values[language_model._order(values)].tolist() == sorted(values.tolist())
