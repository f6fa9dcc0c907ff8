"""Corpus operators against brute-force versions, on small tables made up for the tests."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from trendline.llm import embedding_dedup, language_id, mixing, nearest, packing, simhash, token_counts, token_files, tokens
from trendline.llm.tokens import WordEncoder, tokenizer_path
from trendline.session import new_run_folder

DOCS = "doc_id long, text string, lang string, source string, n_chars long, component string"
ODD_TEXTS = [None, "", " \n\t ", "one", "Two words", "123 456 !!", " lead  double\n\nlines ", "naïve ÉCOLE 漢字 ",
             "word " * 3000, "the same text again", "the same text again"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 3 else "en", None if i % 4 == 0 else f"s{i % 3}", None, "extra")
            for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.mark.parametrize("name,keeps_space", [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
@pytest.mark.parametrize("cached_words", [3, 1_000])
def test_word_encoder_equals_whole_text_encoding(monkeypatch, name, keeps_space, cached_words):
    monkeypatch.setattr(tokens, "CACHED_WORDS", cached_words)
    encoder = WordEncoder(tokenizer_path(name), keeps_space)
    for text in ODD_TEXTS + ["it's a. test ,  x  y", "a \n b", " a", "a ", "  ", "Word, word. été! İ, don't; ...?", "a | b|c ||",
                             "\u05e9\u05c1, \ufb2a, e\u0301, 5, x.\nY, , .", "J\u030c j\u030c T\u0308 one Two words",
                             "end.\nThe  next\u00a0 one \u0120 <|endoftext|> A<|endoftext|> Two"]:
        assert encoder(text).tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_anchors_join_every_close_pair():
    rng = random.Random(1)
    for _ in range(300):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), rng.randint(0, 3)):
            b ^= 1 << bit
        index, found = simhash.anchors(np.array([a, b], np.uint64))
        assert set(found[index == 0]) & set(found[index == 1])


def test_fingerprint_groups(spark):
    rng = random.Random(2)
    centres = [rng.getrandbits(63) for _ in range(40)]
    values = sorted({c ^ (1 << rng.randrange(62)) ^ (1 << rng.randrange(62)) for c in centres for _ in range(6)})
    parent = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= 3:
                low, high = sorted((parent[i], parent[j]))
                parent = [low if p == high else p for p in parent]
    prints = spark.createDataFrame(list(zip(values, range(len(values)))), "print long, first long")
    got = {r["print"]: r["component"] for r in simhash.groups(prints).collect()}
    assert [got[v] for v in values] == parent


def test_grouping_sends_no_table_through_the_driver(spark):
    docs = spark.createDataFrame([(i, f"text number {i % 7}") for i in range(20)], "doc_id long, text string")
    for found in (simhash._grouped(docs, 3), simhash.keep_one_of_each_group(docs)):
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_dropping_duplicates_reads_texts_in_python_once(spark):
    docs = spark.createDataFrame([(i, f"text number {i % 7}") for i in range(20)], "doc_id long, text string")
    plan = simhash.keep_one_of_each_group(docs)._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in plan          # fingerprints come from the staged rows


def test_odd_documents_pass_every_stage(spark, docs):
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} >= {3, 4, 9}
    assert 10 not in {r.doc_id for r in kept.collect()}
    known = language_id.keep_identified(spark, docs, docs)
    assert {r.doc_id for r in known.collect()} == {3, 4, 6, 7, 8, 9, 10}
    assert mixing.mixed_documents(docs).columns == docs.columns
    for stage in (simhash.keep_one_of_each_group, mixing.mixed_documents,
                  lambda d: packing.pack(d, tokenizer_path("byte_bpe_50k.json"))):
        assert stage(docs.limit(0)).count() == 0


def test_different_texts_with_one_id_all_stay(spark):
    rng = random.Random(4)
    a, b, c = (" ".join(str(rng.random()) for _ in range(50)) for _ in range(3))
    docs = spark.createDataFrame([(1, a), (1, b), (1, b), (2, a), (3, b), (4, c)], "doc_id long, text string")
    kept = simhash.keep_one_of_each_group(docs).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == sorted([(1, a), (1, b), (4, c)])


def test_unlabelled_documents_with_letters_stay(spark, docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    known = language_id.keep_identified(spark, unlabelled, unlabelled)
    assert {r.doc_id for r in known.collect()} == {3, 4, 6, 7, 8, 9, 10}


def test_mixed_documents_stay_whole(spark):
    rng = random.Random(5)
    texts = {i: " ".join(["word"] * rng.randrange(1, 90)) for i in range(120)}
    docs = spark.createDataFrame([(i, t, f"s{i % 3}") for i, t in texts.items()], "doc_id long, text string, source string")
    rows = mixing.mixed_documents(docs).collect()
    assert rows and all(r.text == texts[r.doc_id] for r in rows)
    words = sum(len(t.split()) for t in texts.values())
    assert abs(sum(len(r.text.split()) for r in rows) - 1.5 * words) <= 3 * 46


def test_mix_meets_targets(spark):
    rng = random.Random(3)
    sized = spark.createDataFrame([(i, rng.choice(["a", "b", "c", None]), rng.randrange(50)) for i in range(900)],
                                  "row_id long, source string, size long")
    rows = mixing.mix(sized).groupBy("source").agg(
        F.sum("taken").alias("taken"), F.first("target").alias("target"), F.sum("size").alias("size"),
        F.max(F.col("taken") - 2 * F.col("size")).alias("over")).collect()
    assert all(abs(r.taken - r.target) <= 1 and r.over <= 0 for r in rows)
    assert sum(r.target for r in rows) == pytest.approx(1.5 * sum(r["size"] for r in rows))


def test_packing_places_every_piece_once(docs):
    rows = packing.pack(docs, tokenizer_path("byte_bpe_50k.json")).collect()
    assert {r.doc_id for r in rows} == set(range(len(ODD_TEXTS)))
    bins = {}
    for r in rows:
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in bins.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(bins) == -(-sum(r.length for r in rows) // 2048)


@pytest.mark.parametrize("width", [1, 7, 15, 16, 17, 32])
def test_bits_round_trip(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 1001).astype(np.uint32)
    assert token_files.unpack_bits(token_files.pack_bits(ids, width), width, len(ids)).tolist() == ids.tolist()


def test_token_files_round_trip(spark, docs):
    path = tokenizer_path("word_bpe_49k.json")
    manifest = token_files.write_token_files(docs, new_run_folder(spark, "test"), path)
    encoder, at = WordEncoder(path, False), 0
    for row in sorted(token_files.read_documents(manifest).collect()):
        ids = np.append(encoder(ODD_TEXTS[row.doc_id]), np.uint32(1)).astype("<u4")
        assert tuple(row)[1:] == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)


def test_embedding_operators_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = np.repeat(rng.normal(size=(60, 32)), 5, axis=0)
    vectors = centres + 0.1 * rng.normal(size=centres.shape)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [
        (900, None), (901, [0.0] * 32), (902, [float("nan")] * 32), (903, [None] * 32)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (units @ units.T >= 0.9).sum(axis=1) - 1
    got = {r.vec_id: r.n_links for r in embedding_dedup.near_duplicates(table).collect()}
    assert len(got) == 304 and sum(got[i] for i in range(300)) >= 0.99 * links.sum()
    assert all(got[i] <= links[i] for i in range(300)) and got[900] == got[902] == 0
    found = nearest.nearest(table, F.col("vec_id") % 20 == 0, k=4).collect()
    hits = 0
    for q in range(0, 300, 20):
        distance = np.linalg.norm(vectors - vectors[q], axis=1)
        distance[q] = np.inf
        hits += len({r.vec_id for r in found if r.query_id == q} & set(np.argsort(distance)[:4].tolist()))
    assert len(found) == 60 and hits >= 54


def test_token_counts_equal_the_best_segmentation():
    scores = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -3.0, "▁ab": -4.0, "ba": -2.2, "bab": -4.1}

    def best(word):
        if not word:
            return 0.0, 0
        return max(((scores[word[:n]] + best(word[n:])[0], best(word[n:])[1] - 1)
                    for n in range(1, 4) if word[:n] in scores), default=(-1e9, 0))
    words = {"▁" + "".join(random.Random(i).choices("ab", k=i % 9)) for i in range(60)}
    assert token_counts.count_tokens(words, scores, 3) == {w: -best(w)[1] for w in words}


def test_rarest_of_many_languages_is_learned(spark):
    # 230 made-up languages, each with words of its own; the rarest has a single short text.
    rows = []
    for n in range(230):
        rng = random.Random(n)
        words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(8)]
        rows += [(len(rows) + i, " ".join(rng.choices(words, k=12)), f"l{n}") for i in range(1 if n == 229 else 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    predict = language_id.predictor(spark, language_id.fit(docs))
    got = docs.select("lang", predict("text")["lang_pred"].alias("pred")).collect()
    assert all(r["lang"] == r["pred"] for r in got) and {r["pred"] for r in got} == {f"l{n}" for n in range(230)}


def test_mix_counts_each_text_that_shares_an_id(spark):
    texts = [f"w{i} " + "word " * 9 for i in range(90)]
    docs = spark.createDataFrame([(7, t, "s", "clash", 1) for t in texts],
                                 "doc_id long, text string, source string, _id string, moment int")
    rows = mixing.mixed_documents(docs).collect()
    assert abs(sum(len(r["text"].split()) for r in rows) - 1350) <= 10 and {r["_id"] for r in rows} == {"clash"}


def test_crossover_improves_a_packing():
    # Made-up lengths of a quarter to a half of the capacity, which best fit alone packs badly.
    rng = random.Random(8)
    counts = Counter(rng.randrange(600, 1100) for _ in range(2000))
    first = packing.best_fit(counts, 2048)
    rows = next(packing._evolve(counts, [], 2048, 6, 10, 0)([pa.record_batch({"id": [0]})])).to_pylist()
    best = Counter({tuple(p["filling"]): p["times"] for p in rows[0]["packing"]})
    packed = Counter()
    for filling, times in best.items():
        assert sum(filling) <= 2048
        for length in filling:
            packed[length] += times
    assert packed == counts and best.total() == rows[0]["bins"] < first.total()
    child = packing.cross(first, best, counts, 2048, rng)
    assert sum((Counter({k: n * t for k, n in Counter(f).items()}) for f, t in child.items()), Counter()) == counts
