"""Shared ids, changing row order, lists of numbers and pages without an article."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailflow.llm import embeddings, html_text, packing, pii, simhash, suffixes

PROSE = "The river rose slowly through the night and by morning the lower fields lay under water again, as they do each spring."


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choice("abcdefghij") * 3 + str(rng.randrange(99)) for _ in range(60)) for _ in range(4)]
    rows = [(1, texts[0]), (2, texts[0]), (2, texts[1]), (3, texts[2]), (3, texts[2]), (None, texts[2]), (None, texts[3]), (None, texts[3])]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(kept, key=str) == sorted([(1, texts[0]), (2, texts[1]), (3, texts[2]), (None, texts[3])], key=str)


def test_repeats_do_not_depend_on_row_order(spark):
    line = "".join(random.Random(2).choices("abcdefgh ", k=400))
    docs = spark.createDataFrame([(i, f"{i} {line} and once more {line}") for i in range(300)], "doc_id long, text string")
    # Rows come in another order each time they are computed.
    shuffled = docs.repartition(3).orderBy(F.rand())
    counts = [sorted(map(tuple, suffixes.remove_repeats(d).select("doc_id", "n_spans", F.length("kept")).collect())) for d in (docs, shuffled)]
    assert counts[0] == counts[1]


def test_places_do_not_depend_on_row_order(spark):
    pieces = spark.range(3000).select(F.col("id").alias("doc_id"), (F.xxhash64("id") % 2000 + 2001).alias("length"))
    first, second = (sorted(map(tuple, packing.place_pieces(p).collect())) for p in (pieces, pieces.orderBy(F.desc("doc_id"))))
    assert first == second


def test_lists_of_numbers_are_no_cards():
    rng = random.Random(4)
    for _ in range(500):
        years = " ".join(str(rng.randrange(1900, 2030)) for _ in range(rng.randrange(6, 12)))
        assert pii.mask(years) == years
    # Test numbers of the card networks, not real cards.
    assert pii.mask("4111 1111 1111 1111 5500 0000 0000 0004") == "<CARD> <CARD>"


COMMENTS = "".join(f'<div class="comment"><p>{PROSE} I was there too, number {i}.</p></div>' for i in range(6))


@pytest.mark.parametrize(
    "page, text",
    [
        (f"<body><article><h1>Flood</h1><p>Short.</p><p>Shorter.</p><section class='comments'>{COMMENTS}</section></article></body>", "Flood\nShort.\nShorter."),
        (f"<body><div class='cookie-notice'><p>{PROSE}</p></div></body>", ""),
        ("<body><form action='/in'><label>Name</label><input><label>Street and number</label><input><p>Send</p></form></body>", ""),
        (f"<body><form><div><p>{PROSE}</p><p>{PROSE}</p></div></form></body>", f"{PROSE}\n{PROSE}"),
        (f"<body class='has-sidebar'><p>{PROSE}</p></body>", PROSE),
    ],
)
def test_comments_notices_and_forms_are_left_out(page, text):
    assert html_text.main_text(page) == text


@pytest.mark.parametrize("n", [2, 40, 900])
def test_few_vectors_are_linked_through_codes(spark, n):
    rng = np.random.default_rng(n)
    centres = rng.normal(size=(n // 2, 24))
    vectors = np.repeat(centres, 2, axis=0) + rng.normal(size=(n, 24)) * 0.2
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in embeddings.link_embeddings(table).collect()}
    assert all(found[i] <= links[i] for i in range(n)) and sum(found.values()) >= 0.9 * links.sum()
