"""License scans, spelling variants and hard negatives over small made-up tables."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailflow.llm import hard_negatives, licenses, spelling

CLASHING = "doc_id long, text string, words string, found int, n long, id string, labels double"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, 2, "y", 3.0) for i, t in enumerate(texts)], CLASHING)


# ------------------------------------------------------------------- licenses --

NAMED = {
    None: (0, "", "", 0.0),
    "": (0, "", "", 0.0),
    " .,;": (0, "", "", 0.0),
    "Released under the MIT License.": (1, "mit", "mit", 1.0),
    "MIT\n\tlicense, MIT-License": (2, "mit", "mit", 0.8),
    "Unter der GNU Lesser General Public Licence v2.1 veröffentlicht": (0, "", "lgpl-2.1", 0.8),
    "Dual licensed: CC BY-SA 4.0 or the GNU General Public License, version 2 or later": (2, "cc-by,gpl", "cc-by,cc-by-sa-4.0,gpl,gpl-2", 0.8),
    "SPDX-License-Identifier: Apache-2.0": (0, "", "apache-2", 1.0),
    "see gplv3 for details": (0, "", "gpl-3", 0.5),
    "der Apache und mit Licht, cc bye, mitlicense": (0, "", "", 0.0),
}


def test_named_licenses(spark):
    # The last text is long and made up of places that follow one another.
    texts = [*NAMED, "mit license " * 60_000]
    found = licenses.find_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    for text, row, expected in zip(NAMED, found, NAMED.values(), strict=False):
        assert (row.n_base, row.base_labels, row.labels, row.score) == expected, text
    last = found[-1]
    assert (last.n_words, last.n_base, last.first_word, last.last_word) == (120_000, 60_000, 0, 119_998)


def test_phrase_places_match_a_plain_search(spark):
    rng = random.Random(3)
    pieces = "GNU general public license apache License cc by mit É1 é -- by. the".split(" ")
    texts = ["".join(rng.choice(pieces) + rng.choice(" \n-") for _ in range(rng.randrange(60))) for _ in range(300)]
    for text, row in zip(texts, licenses.find_licenses(documents(spark, texts)).orderBy("doc_id").collect(), strict=True):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        at = {i: label for phrase, label in licenses.PHRASES.items() for i in range(len(words)) if words[i : i + phrase.count(" ") + 1] == phrase.split()}
        expected = (len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({*at.values()})))
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == expected
        assert {*row.base_labels.split(",")} - {""} <= {*row.labels.split(",")}


def test_every_rule_matches_its_own_words():
    assert len(licenses.rules()) > 200
    for _, _, pattern in licenses.rules():
        assert re.search(rf"\b{licenses.keyword(pattern)}\b", pattern)


def test_no_documents_to_scan(spark):
    assert licenses.find_licenses(documents(spark, ["x"]).limit(0)).count() == 0


# ------------------------------------------------------------------- spelling --


def variants_by_comparing_all(words, times):
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 7 and n >= 2}

    def near(a, b):
        if len(a) < len(b):
            a, b = b, a
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))

    around = {w: [v for v in counts if near(w, v)] for w in counts}
    best = {w: min(around[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= times * counts[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), counts[w], len(around[w]), counts.get(form[w])) for w in counts}


def test_variants_match_comparing_all(spark):
    rng = random.Random(5)
    # Few letters and runs of equal ones, so that words have many neighbours.
    words = ["".join(rng.choice("aabé") for _ in range(rng.randrange(6, 10))) for _ in range(400)]
    # Chains of forms: each word ten times as frequent as the one before.
    chain = ["colourful"] * 2000 + ["colorful"] * 200 + ["colorfull"] * 20 + ["colorfulll"] * 2
    made = [w for w in words for _ in range(rng.choice([1, 2, 3, 40]))] + chain
    found = spelling.spelling_variants(spark.createDataFrame([(w,) for w in made], "word string"))
    assert {tuple(r) for r in found.collect()} == variants_by_comparing_all(made, 10)
    assert found.filter("word = 'colorfulll'").first().root == "colourful"


def test_words_of_odd_texts(spark):
    docs = documents(spark, [None, "", "short words", "ÉTUDIANT étudiantE", "Straßenbahn-STRASSEN 1234567", "Ab" * 40_000])
    words = [r.word for r in spelling.text_words(docs).orderBy("id", "word").collect()]
    assert words[:-1] == ["Étudiant", "étudiante", "strassen", "straßenbahn"] and words[-1] == "ab" * 40_000
    assert spelling.spelling_variants(spelling.text_words(docs.limit(0))).count() == 0


# ------------------------------------------------------------- hard negatives --


def negatives_by_comparing_all(rows, is_anchor):
    ids = np.array([r[0] for r in rows])
    labels = np.array([r[1] for r in rows])
    vectors = np.floor(256 * np.array([r[2] for r in rows]))
    out = set()
    for a in np.flatnonzero([is_anchor(i) for i in ids]):
        scores = vectors @ vectors[a]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fit = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            out |= {(ids[a], ids[p], n, ids[i], scores[p], scores[i]) for n, i in enumerate(fit[:3], 1)}
    return out


@pytest.mark.parametrize("copies", [0, 700])
def test_negatives_match_comparing_all(spark, monkeypatch, copies):
    monkeypatch.setattr(hard_negatives, "SMALL_TILE", 300)
    rng = np.random.default_rng(copies)
    centres = rng.normal(size=(8, 6))
    # Coarse coordinates give ties; the copies are one vector under several labels.
    rows = [(i, int(rng.integers(4)), (np.round(centres[i % 8] + rng.normal(size=6) / 2, 1)).tolist()) for i in range(1200)]
    rows += [(5000 + i, i % 3, [1.0, 0.5, 0.0, 0.0, 0.25, 2.0]) for i in range(copies)]
    odd = [(9000, None, [1.0] * 6), (9001, 1, None), (9050, 1, [None] * 6), (9100, 2, [float("nan")] * 6), (9150, 2, []), (None, 1, [1.0] * 6), rows[50]]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows + odd], "vec_id long, label int, embedding array<double>, score string, tile int")
    found = hard_negatives.mine_negatives(table, F.col("vec_id") % 50 == 0).collect()
    assert len(found) > 100 and {tuple(r) for r in found} == negatives_by_comparing_all(rows, lambda i: i % 50 == 0)
    assert len(found) == len({*found})


def test_no_vectors_to_mine(spark):
    table = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard_negatives.mine_negatives(table, F.col("vec_id") % 50 == 0).count() == 0
    few = spark.createDataFrame([(0, 1, [1.0, 2.0]), (1, 1, [1.0]), (2, 2, [0.0, 1.5, 9.0])], "vec_id long, label int, embedding array<float>")
    found = hard_negatives.mine_negatives(few, F.col("vec_id") == 0, percent=(0, 500)).collect()
    assert [(r.positive_id, r.negative_id, r.positive_score, r.negative_score) for r in found] == [(1, 2, 65536, 196608)]
