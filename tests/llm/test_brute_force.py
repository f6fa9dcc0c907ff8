"""Corpus operators against plain versions of their rules, on small tables made up for the tests."""

import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trendline.llm import embedding_dedup, licenses, mixing, nearest, packing, simhash, token_files
from trendline.llm.tokens import tokenizer_path
from trendline.session import new_run_folder

VECTORS = "vec_id long, embedding array<double>"


def test_fingerprints_are_majorities_of_shingle_hashes():
    rng = random.Random(1)
    texts = ["", None, "One", "one TWO", "É é a\u00a0b c d", *(" ".join(rng.choices("aBcd", k=n)) for n in range(3, 40))]
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) == expected


def test_excess_of_full_sources_is_shared_again(spark):
    sizes = {"a": 10, "b": 5_000, "c": 40, "d": 700, "e": 3_000, None: 0}
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(table).collect()}
    weights = dict(zip(sizes, [5, 2, 1, 5, 2, 1]))
    budget, full = 1.5 * sum(sizes.values()), set()
    while True:
        rest = budget - sum(2 * sizes[s] for s in full)
        share = {s: rest * w / sum(weights[t] for t in sizes if t not in full)
                 for s, w in weights.items() if s not in full}
        above = {s for s, words in share.items() if words > 2 * sizes[s]}
        if not above:
            break
        full |= above
    assert len(full) > 1 and got == pytest.approx({s: share.get(s, 2 * sizes[s]) for s in sizes})


def test_moments_invert_the_schedule(spark):
    rows = [(d / 10, *ends) for d in range(11) for ends in mixing.SCHEDULES]
    table = spark.createDataFrame(rows, "demand double, start double, end double")
    for r in table.withColumn("t", mixing.moment(F.col("demand"), F.col("start"), F.col("end"))).collect():
        reached = r.start * r.t + (r.end - r.start) * r.t ** 2 / 2
        assert 0 <= r.t <= 1 + 1e-12 and reached == pytest.approx(r.demand * (r.start + r.end) / 2)


def test_pieces_are_the_documents_tokens(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    texts = [None, "", "Two words", "word " * 5000, "a b " * 1023 + "a"]
    tokenizer, expected = Tokenizer.from_file(path), {}
    for doc, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        first = len(ids) % 2048 or 2048
        starts = [0, *range(first, len(ids), 2048)]
        for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)])):
            expected[doc, piece] = (start, end - start, zlib.crc32(np.array(ids[start:end], "<u4").tobytes()))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packing.pack(docs, path).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == expected


def test_groups_of_embeddings(spark):
    rng = np.random.default_rng(6)
    # Chains: each vector is close to the next one, but the ends of a chain are not close to each other.
    basis = np.linalg.qr(rng.normal(size=(24, 24)))[0]
    vectors = [np.cos(a) * basis[2 * c] + np.sin(a) * basis[2 * c + 1] for c in range(10) for a in np.arange(5) * 0.25]
    order = rng.permutation(len(vectors))
    units = np.array(vectors)[order]
    near = units @ units.T >= 0.9
    component = np.arange(len(units))
    for _ in units:
        component = np.where(near, component, len(units)).min(axis=1)
    rows = [(i, (v * 3).tolist()) for i, v in enumerate(units)] + [(90, [1.0, 2.0]), (None, units[0].tolist())]
    got = embedding_dedup.near_duplicates(spark.createDataFrame(rows, VECTORS)).collect()
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got}
    assert len(got) == len(rows) and found[90] == (0, 90, True)
    assert all(found[i] == (near[i].sum() - 1, c, i == c) for i, c in enumerate(component))


def test_nearest_ranks_scores_and_ties(spark):
    rng = np.random.default_rng(7)
    vectors = np.repeat(rng.integers(-3, 4, size=(20, 8)).astype(float), 3, axis=0)      # each vector three times
    vectors[:, 0] += 10
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(100, [1.0]), (110, [1.0, 2.0, 3.0])]
    found = nearest.nearest(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 10 == 0, k=5).collect()
    expected = []
    for q in range(0, 60, 10):
        others = sorted((float(np.sqrt(((vectors[q] - v) ** 2).sum())), i) for i, v in enumerate(vectors) if i != q)
        expected += [(q, rank, i, pytest.approx(d)) for rank, (d, i) in enumerate(others[:5], 1)]
    assert sorted((r.query_id, r.rank, r.vec_id, r.score) for r in found) == expected


def test_empty_tables(spark):
    vectors = spark.createDataFrame([], VECTORS)
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert embedding_dedup.near_duplicates(vectors).count() == 0
    assert nearest.nearest(vectors, F.col("vec_id") % 10 == 0).count() == 0
    assert licenses.license_notices(docs).count() == 0
    manifest = token_files.write_token_files(docs, new_run_folder(spark, "test"), tokenizer_path("word_bpe_49k.json"))
    assert token_files.read_documents(manifest).count() == 0
