"""Spelling variants against comparing every two words; the words are made up for the tests."""

import random
from itertools import combinations

import pytest

from trendline.llm import spelling


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def misspelt(rng, word):
    at = rng.randrange(len(word))
    return rng.choice([word[:at] + word[at + 1:], word[:at] + rng.choice("abcé") + word[at:],
                       word[:at] + rng.choice("abcé") + word[at + 1:]])


@pytest.fixture(scope="module")
def counts():
    rng = random.Random(3)
    words = {"".join(rng.choices("abcé", k=rng.randint(6, 9))) for _ in range(150)}
    words |= {"aaaaaa", "aaaaaaa", "ababababab"}
    for word in sorted(words):
        words.update(misspelt(rng, word) for _ in range(3))
    return {w: rng.choice([1, 5, 30, 200, 5000]) for w in sorted(words) if len(w) >= 4}


def test_variants_equal_comparing_all_words(spark, counts):
    near = {w: [] for w in counts}
    for a, b in combinations(counts, 2):
        if one_edit_apart(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None
    expected = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        expected.add((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    got = spelling.variants(words)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(r) for r in got.collect()} == expected and got.count() == len(expected)
    assert any(f and form[f] for f in form.values())            # some forms are followed more than once


def test_pivots_are_the_cheapest_disjoint_pair():
    rng = random.Random(4)
    for _ in range(200):
        places = sorted(rng.sample(range(12), rng.randint(3, 7)))
        costs = [rng.randrange(20) for _ in places]
        cost = dict(zip(places, costs))
        best = min(cost[a] + cost[b] for a, b in combinations(places, 2) if b - a >= 2)
        a, b = spelling.pivots(places, costs)
        assert b - a >= 2 and cost[a] + cost[b] == best


def test_counts_words_of_whole_texts(spark):
    texts = [(1, None), (2, ""), (3, "Über ÜBER über-all"), (4, "x1y " * 50_000), (4, "same Same"), (None, "漢字 same")]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts], "doc_id long, text string, word string")
    got = {r["word"]: r["n"] for r in spelling.word_counts(docs).collect()}
    assert got == {"Über": 2, "über": 1, "all": 1, "x": 50_000, "y": 50_000, "same": 3}
    assert spelling.text_variants(docs.where("false")).count() == 0
    with pytest.raises(ValueError):
        spelling.variants(docs.selectExpr("word", "doc_id as n"), ratio=1)
