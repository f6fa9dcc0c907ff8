"""Scan whole texts for license notices by the share of a notice's shingles that a window of words holds.

A notice of n words is looked for in every window of n words that begins with one of its shingles. A window
holds it if at least 0.8 of its 5-word shingles are there, each as often as in the notice. Notices under 5
words are one shingle, so their whole word sequence must be there. All windows are counted exactly, and a
text without a notice costs one lookup for each of its words and shingles.

The notices are the full texts in `license_texts`, the usual headers of source files, and short forms made
from the names of the licenses. Many licenses share most of their wording or name others, so of notices that
overlap, the one with most words in the text counts.
"""

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from trendline.llm.tables import read_table, record_batch

#: Wordings of common license notices.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "All-Rights-Reserved": "All rights reserved.",
}
TEXTS = Path(__file__).with_name("license_texts")
#: What stands before a license's name in a short notice.
OPENINGS = [f"{verb} under {article}" for verb in ("", "licensed", "released", "distributed", "published", "available",
                                                   "this work is licensed")
            for article in ("", "the", "a", "the terms of the")]
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0", "Apache-2.0 License"],
    "MIT": ["MIT License", "MIT/X11 License", "Expat License"],
    "BSD": ["BSD License", "BSD-style License"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD License", "FreeBSD License"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD License", "Modified BSD License"],
    "ISC": ["ISC License"],
    "Zlib": ["zlib License", "zlib/libpng License"],
    "BSL-1.0": ["Boost Software License"],
    "Unlicense": ["Unlicense"],
    "Artistic-1.0": ["Artistic License", "Artistic License 1.0"],
    "OFL-1.1": ["SIL Open Font License", "Open Font License"],
    "EPL-1.0": ["Eclipse Public License 1.0", "Eclipse Public License v1.0", "Eclipse Public License, Version 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License, Version 2.0"],
    "MPL-1.1": ["Mozilla Public License 1.1", "Mozilla Public License Version 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0",
                "MPL 2.0"],
    "CC0-1.0": ["CC0", "Creative Commons Zero", "Creative Commons CC0"],
}
HEADERS = {
    "Apache-2.0": ["""Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See
        the License for the specific language governing permissions and limitations under the License."""],
    "MPL-2.0": ["""This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""],
    "MPL-1.1": ["""The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you
        may not use this file except in compliance with the License."""],
    "MIT": ["Licensed under MIT", "Released under MIT", "License: MIT", "opensource.org/licenses/MIT"],
    "BSD": ["Use of this source code is governed by a BSD-style license"],
    "CC0-1.0": ["creativecommons.org/publicdomain/zero/1.0"],
}
GNU = {"GPL": ("General", "GPL", "123"), "LGPL": ("Lesser General", "LGPL", ["2.1", "3"]),
       "LGPL-2.0": ("Library General", "Library GPL", "2"), "AGPL": ("Affero General", "AGPL", "3"),
       "GFDL": ("Free Documentation", "GFDL", ["1.2", "1.3"])}
COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
           "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
           "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
SHINGLE = 5
LEAST = 0.8
WORDS = re.compile(r"[^\W_]+")
FACTORS = np.random.default_rng(5).integers(1, 1 << 63, SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FOUND = [("doc_id", pa.int64()), ("license", pa.string()), ("first_word", pa.int64()), ("containment", pa.float64())]


def common_notices():
    """(license, wording) of every full text, header and short form."""
    names = {name: list(forms) for name, forms in NAMES.items()}
    headers = {name: list(forms) for name, forms in HEADERS.items()}
    for family, (title, short, versions) in GNU.items():
        title = f"GNU {title}{'' if family == 'GFDL' else ' Public'} License"
        names[family] = [title, short, f"GNU {short}"]
        for version in versions:
            name = family if "-" in family else f"{family}-{version}{'' if '.' in version else '.0'}"
            names.setdefault(name, []).extend(
                f"{form}{join}{version}" for form in (title, short, f"GNU {short}") for join in (" ", " version ", " v", " v "))
            headers.setdefault(name, []).append(
                f"you can redistribute it and/or modify it under the terms of the {title} as published by the Free "
                f"Software Foundation; either version {version} of the License, or (at your option) any later version")
    for kind, title in COMMONS.items():
        for version in ("2.0", "2.5", "3.0", "4.0"):
            names[f"CC-{kind}-{version}"] = [f"Creative Commons {title} {version}", f"CC {kind} {version}",
                                             f"Creative Commons {kind} {version}"]
            headers[f"CC-{kind}-{version}"] = [f"creativecommons.org/licenses/{kind}/{version}"]
    yield from NOTICES.items()
    for name, forms in names.items():
        yield name, f"SPDX-License-Identifier: {name}"
        yield from ((name, f"{opening} {form}") for form in forms for opening in OPENINGS)
    yield from ((name, form) for name, forms in headers.items() for form in forms)
    yield from ((path.stem, path.read_text("utf-8")) for path in sorted(TEXTS.glob("*.txt")))


class Notices:
    """Notices (license, wording), with a sorted table of their shingles."""

    def __init__(self, notices):
        wordings = list(dict.fromkeys((name, tuple(WORDS.findall(text.lower()))) for name, text in notices))
        if not all(words for _, words in wordings):
            raise ValueError("notices need at least one word")
        self.names = [name for name, _ in wordings]
        self.codes = {w: i for i, w in enumerate(sorted({w for _, words in wordings for w in words}), 1)}
        self.spans = np.array([min(SHINGLE, len(words)) for _, words in wordings])
        self.widths = np.array([len(words) for _, words in wordings]) - self.spans + 1
        self.tables = {}
        for span in sorted(set(self.spans.tolist())):
            rows = [(i, *np.unique(self.shingles(self.coded(wordings[i][1]), span), return_counts=True))
                    for i in np.flatnonzero(self.spans == span).tolist()]
            keys = np.concatenate([keys for _, keys, _ in rows])
            order = np.argsort(keys, kind="stable")
            self.tables[span] = (keys[order], np.repeat([i for i, *_ in rows], [len(k) for _, k, _ in rows])[order],
                                 np.concatenate([counts for *_, counts in rows])[order])

    def coded(self, words):
        """The number of each word, 0 for words that no notice has."""
        return np.array([self.codes.get(w, 0) for w in words], np.uint64)

    @staticmethod
    def shingles(codes, span):
        """One number for each shingle of span words."""
        count = max(0, len(codes) - span + 1)
        return sum(codes[i:i + count] * FACTORS[i] for i in range(span))

    def windows(self, codes):
        """(words held, containment, first word, notice) of the best windows that hold a notice."""
        for span, (keys, notices, counts) in self.tables.items():
            hashes = self.shingles(codes, span)
            low = np.searchsorted(keys, hashes)
            places = np.flatnonzero(keys[np.minimum(low, len(keys) - 1)] == hashes)
            if not len(places):
                continue
            low = low[places]
            many = np.searchsorted(keys, hashes[places], "right") - low
            entry = np.arange(many.sum()) + np.repeat(low - np.cumsum(many) + many, many)
            places = np.repeat(places, many)
            enough = np.bincount(notices[entry], minlength=len(self.names)) >= LEAST * self.widths
            entry, places = (a[enough[notices[entry]]] for a in (entry, places))
            order = np.argsort(notices[entry], kind="stable")
            entry, places = entry[order], places[order]
            edges = np.flatnonzero(np.diff(notices[entry], prepend=-1, append=-1)) if len(entry) else [0]
            for start, end in zip(edges[:-1], edges[1:]):
                notice = int(notices[entry[start]])
                width = int(self.widths[notice])
                held = held_shingles(places[start:end], entry[start:end], counts[entry[start:end]], width)
                good = np.flatnonzero(held >= LEAST * width)
                for run in np.split(good, np.flatnonzero(np.diff(good) > 1) + 1) if width > 1 else good[:, None]:
                    if len(run):
                        best = run[np.argmax(held[run])]
                        yield int(held[best]) + span - 1, held[best] / width, int(places[start + best]), notice

    def scan(self, words):
        """(license, first word, containment) of the notices in a text; one inside a longer one is part of it."""
        codes = self.coded(words)
        if not codes.any():
            return []
        found, taken = [], np.zeros(len(words), bool)
        for _, share, at, notice in sorted(self.windows(codes), key=lambda w: (-w[0], -w[1], w[2])):
            window = taken[at:at + int(self.widths[notice] + self.spans[notice]) - 1]
            if 2 * np.count_nonzero(window) <= len(window):
                window[:] = True
                found.append((self.names[notice], at, float(share)))
        return found


def held_shingles(places, keys, counts, width):
    """How many of a notice's shingles each window of width shingles holds that begins at one of places.

    places are those of the notice's shingles in a text, in order, with their keys and their counts in the
    notice. A shingle counts in a window unless as many of its kind as the notice has are before it there.
    """
    order = np.argsort(keys, kind="stable")
    back = np.arange(len(order)) - counts[order]
    same = (back >= 0) & (keys[order[back]] == keys[order])
    earliest = np.zeros(len(places), np.int64)
    earliest[order] = np.where(same, places[order[back]] + 1, 0)
    first = np.searchsorted(places, np.maximum(earliest, places - width + 1))
    steps = np.bincount(first, minlength=len(places) + 1)
    steps[1:] -= 1
    return np.cumsum(steps[:-1])


def license_notices(docs, notices=None):
    """One row per document and license found: its best window and how much of the notice that holds.

    docs has (doc_id, text). Null texts hold none. notices are {license: wording}, by default the common ones.
    """
    known = Notices(notices.items() if notices else common_notices())

    def search(batches):
        for batch in batches:
            rows = [(doc.as_py(), *match) for doc, text in zip(batch.column(0), batch.column(1))
                    for match in known.scan(WORDS.findall((text.as_py() or "").lower()))]
            yield record_batch(FOUND, list(zip(*rows)) or [[]] * len(FOUND))

    best = F.max_by(F.struct("first_word", "containment"), F.struct("containment", -F.col("first_word")))
    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(search, "doc_id long, license string, first_word long, containment double")
            .groupBy("doc_id", "license").agg(best.alias("best")).select("doc_id", "license", "best.*"))


def document_licenses(spark, folder):
    """License notices in all documents."""
    return license_notices(read_table(spark, folder, "documents"))
