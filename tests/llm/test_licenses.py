"""License notices in texts made up for the test."""

import random
from collections import Counter

from trendline.llm.licenses import NOTICES, TEXTS, Notices, license_notices


def test_notices_are_found_and_plain_texts_left_alone(spark):
    texts = [None, "", "under the", "All about licenses, released under pressure by the city of MIT.",
             *(f"some words before. {notice} And after." for notice in NOTICES.values())]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.license, r.first_word, r.containment) for r in license_notices(docs).collect()}
    assert found == {(i, name, 3, 1.0) for i, name in enumerate(NOTICES, 4)}


def test_full_texts_headers_and_short_forms_are_told_apart(spark):
    wanted = {path.stem: path.read_text("utf-8") for path in TEXTS.glob("*.txt")}
    assert {"MIT", "BSD-3-Clause", "GPL-3.0", "MPL-2.0", "CC-BY-4.0", "Apache-2.0"} <= set(wanted)
    texts = [*wanted.items(), ("MIT", "Licensed under the MIT License."), ("All-Rights-Reserved", "all rights reserved"),
             ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
             ("CC-BY-SA-3.0", "https://creativecommons.org/licenses/by-sa/3.0/"),
             ("MIT", " ".join(wanted["MIT"].split()[:150]))]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    found = sorted((r.doc_id, r.license) for r in license_notices(docs).collect())
    assert found == [(i, name) for i, (name, _) in enumerate(texts)]


def test_notices_under_five_words_need_their_whole_sequence(spark):
    docs = spark.createDataFrame([(1, "Yes: no copying!"), (2, "no one is copying"), (3, "no")], "doc_id long, text string")
    assert [(r.doc_id, r.first_word) for r in license_notices(docs, {"own": "No copying"}).collect()] == [(1, 1)]


def test_windows_hold_what_plain_counting_finds():
    rng = random.Random(3)
    for _ in range(200):
        wording, words = rng.choices("ab", k=12), rng.choices("abc", weights=[5, 5, 1], k=40)
        known = Notices([("own", " ".join(wording))])
        wanted = Counter(zip(*(wording[i:] for i in range(5))))
        most = max((wanted & Counter(zip(*(words[at:at + 12][i:] for i in range(5))))).total() for at in range(40))
        found = max((share for _, share, _, _ in known.windows(known.coded(words))), default=0)
        assert found == (most / 8 if most >= 0.8 * 8 else 0)
