"""Mixing, packing, chats, pages, archives and embeddings over small made-up tables."""

from __future__ import annotations

import hashlib
import os
import random
import tempfile
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from retailflow.llm import conversations, embeddings, html_text, jobs, mixing, packing, warc
from retailflow.llm.rows import map_batches

ODD = [None, "", "one", "the quick fox " * 3000, "<|endoftext|> <|ENDOFTEXT|> It's 2 ÄÖ'LL", "same", "same"]
CLASHING = "doc_id long, text string, source string, length long, copy int, weight double, sequence_id string"


def documents(spark, texts, source=lambda i: "ab"[i % 2]):
    return spark.createDataFrame([(i, t, source(i), 1, 2, 3.0, "x") for i, t in enumerate(texts)], CLASHING)


# --------------------------------------------------------------------- mixing --


def test_mix_meets_its_targets(spark):
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.lit("some words").alias("text"), F.when(F.col("id") % 10 == 0, "small").otherwise("large").alias("source")
    )
    targets = spark.createDataFrame([("small", 3.0), ("large", 1.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, targets)
    count = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(count["small"] / 15_000 - 1) < 0.05 and abs(count["large"] / 5_000 - 1) < 0.05
    times = np.array([r["count"] for r in mixed.filter("source = 'small'").groupBy("doc_id").count().collect()] + [0])
    assert times.max() < 30
    assert sorted(mixed.collect()) == sorted(mixing.mix_sources(docs, targets).collect())


@pytest.mark.parametrize("rate", [0.3, 1.0, 40.0])
def test_draws_follow_the_poisson_distribution(spark, rate):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("w").alias("text"), F.lit("s").alias("source"))
    drawn = mixing.mix_sources(docs, size_of_mix=rate).groupBy("doc_id").count().collect()
    times = np.zeros(4000)
    for r in drawn:
        times[r.doc_id] = r["count"]
    assert abs(times.mean() - rate) < 5 * (rate / 4000) ** 0.5
    assert abs(times.var() / rate - 1) < 0.15


def test_mix_of_odd_rows(spark):
    docs = documents(spark, ODD, lambda i: None if i == 2 else "a")
    mixed = mixing.mix_sources(docs, size_of_mix=5.0)
    assert mixed.columns == docs.columns and mixed.count() > len(ODD)
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    nobody = spark.createDataFrame([("other", 1.0)], "source string, weight double")
    assert mixing.mix_sources(docs, nobody).count() == 0


# -------------------------------------------------------------------- packing --


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 50), max_size=200))
def test_sequences_are_gapless_and_few(lengths):
    place, offset = packing.sum_of_squares(np.array(lengths, np.int64), 50)
    filled = {}
    for at, start, size in sorted(zip(place.tolist(), offset.tolist(), lengths)):
        assert start == filled.get(at, 0)
        filled[at] = start + size
        assert filled[at] <= 50
    # Only one sequence can be half empty, or two would have been one.
    assert sum(f <= 25 for f in filled.values()) <= 1


def test_pieces_hold_the_tokens_of_the_tokenizer(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = documents(spark, ODD)
    got = packing.pack_documents(docs, jobs.tokenizer_definition(), capacity=1000).collect()
    filled = {}
    for doc, text in enumerate(ODD):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        pieces = sorted((r for r in got if r.doc_id == doc), key=lambda r: r.piece)
        assert [r.start for r in pieces] == list(range(0, len(ids), 1000))
        for r in pieces:
            part = np.array(ids[r.start : r.start + r.length], "<u4").tobytes()
            assert r.ids_crc32 == zlib.crc32(part)
            filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for spans in filled.values():
        assert [o for o, _ in sorted(spans)] == [sum(n for _, n in sorted(spans)[:i]) for i in range(len(spans))]
    sequences = packing.packed_sequences(docs, jobs.tokenizer_definition(), capacity=1000).collect()
    assert sum(len(s.ids) for s in sequences) == sum(r.length for r in got) and len(sequences) == len(filled)
    assert packing.pack_documents(docs.limit(0), jobs.tokenizer_definition()).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([*"abXé1'., \n\x1c\x85　ΣİẞÅ|<>", "<|endoftext|>", "<|ENDOFTEXT|>", "'ll"]), max_size=25).map("".join))
def test_word_memory_gives_the_tokenizer_ids(text):
    encoder = packing.encoder(jobs.tokenizer_definition())
    want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == want


# ---------------------------------------------------------------------- chats --

# Made-up chat turns: 1 and 2 begin 3; 4 equals 3; 5 differs in a role; 6 has odd turns.
TURNS = [
    (1, 0, "user", "hi"),
    (2, 0, "user", "hi"), (2, 1, "assistant", "yes?"),
    (3, 0, "user", "hi"), (3, 1, "assistant", "yes?"), (3, 2, "user", None),
    (4, 5, "user", "hi"), (4, 6, "assistant", "yes?"), (4, 9, "user", ""),
    (5, 0, "system", "hi"),
    (6, None, None, "first"), (6, 1, "user", "b"), (6, 1, "user", "b"),
    (None, 0, "user", "lost"),
]


def test_only_maximal_conversations_are_rendered(spark):
    log = spark.createDataFrame([(*t, "x", 1) for t in TURNS], "conv_id long, turn long, role string, text string, hash1 string, place int")
    got = {r.conv_id: (r.n_turns, r.text) for r in conversations.render_conversations(log, before="[{role}]", after=";").collect()}
    assert got == {3: (3, "[user]hi;[assistant]yes?;[user];"), 5: (1, "[system]hi;"), 6: (2, "[unknown]first;[user]b;")}
    assert conversations.render_conversations(log.limit(0)).count() == 0


# ---------------------------------------------------------------------- pages --

# A made-up page with everything around an article that should go.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body>
<header class="site-header"><a href="/">Home</a> All the news about everything that happens in the world today</header>
<div id="sidebar"><p>A long teaser in the sidebar which goes on and on with many more words than anyone needs.</p></div>
<div class="cookie-notice"><p>We use cookies to improve your experience on this site, and for much else.</p></div>
<div class="post-content"><h1>Big &amp; bold</h1><p>First   paragraph with <a href="x">a link</a> and enough words to look like prose to anyone.
<p>Short.<div class="ad"><p>Buy our great product now, it is the best product that you can buy anywhere now.</p></div>
<p>Line<br>break &lt;ok&gt;<script>var t = "</p>";</script></div>
<form><p>Please fill in this form to go on reading our stories, which are long and good.</p></form>
<section class="comments"><p>I do not agree with this article at all, says a reader in a long comment here.</p></section>
<footer>&copy; 2025 by all of us</footer>"""


def test_main_text_of_a_page():
    want = ["Big & bold", "First paragraph with a link and enough words to look like prose to anyone.", "Short.", "Line break <ok>"]
    assert html_text.main_text(PAGE).split("\n") == want


@pytest.mark.parametrize("wrapper", ['body class="has-sidebar"', "form", 'div class="page nav-open"', 'form class="search"'])
def test_wrappers_of_the_whole_page_do_not_count(wrapper):
    want = html_text.main_text(PAGE)
    body = PAGE.split("<body>")[1]
    assert html_text.main_text(f"<{wrapper}>{body}</{wrapper.split()[0]}>") == want
    prose = "A paragraph with enough words in it to look like prose to anyone who reads all of it."
    assert html_text.main_text(f"<{wrapper}><p>{prose}</p></{wrapper.split()[0]}><footer>All of us</footer>") == prose


@pytest.mark.parametrize(
    "tag", ["<svg-icon></svg-icon>", "<button-group></button-group>", '<svg class="x"/>', "<svg><title>a</title></svg>", "<button>", "</svg>"]
)
def test_text_after_harmless_tags_stays(tag):
    assert html_text.main_text(f"<p>Before the tag.</p>{tag}<p>After the tag.</p>") == "Before the tag.\nAfter the tag."


def test_pages_without_markup_or_text(spark):
    pages = spark.createDataFrame([(1, None, None, "x"), (2, "u", "", "x"), (3, "u", "just text", "x"), (4, "u", PAGE, "x")], "page_id long, url string, html string, text string")
    got = {r.page_id: (r.text, r.n_chars) for r in html_text.extract_text(pages).collect()}
    assert got[1] == got[2] == ("", 0) and got[3] == ("just text", 9) and got[4][1] == len(got[4][0])


@pytest.mark.parametrize("markup", ["<div>", "<!--", '<a title="', "<p><b>", "<script>", "<li>x", "<", "</p>", "<svg>", "<button>x", "<form>x", "<div class=nav>x"])
def test_broken_markup_takes_linear_time(markup):
    html_text.main_text(markup * 50_000)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(-9, 9), min_size=1, max_size=8), st.data())
def test_minimum_cut_equals_trying_all_labels(scores, data):
    n = len(scores)
    edges = data.draw(st.lists(st.tuples(st.integers(0, n - 1), st.integers(0, n - 1), st.integers(1, 5)), max_size=12))

    def cost(labels):
        lost = sum(abs(s) for s, content in zip(scores, labels) if (s > 0) != content and s)
        return lost + sum(c for a, b, c in edges if labels[a] != labels[b])

    found = html_text.minimum_cut(list(map(float, scores)), [(a, b, float(c)) for a, b, c in edges])
    assert cost(found) == min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(1 << n))


# ------------------------------------------------------------------- archives --


def test_archived_pages_come_back(spark):
    big, other = "ä" * 700, "b" * 1500
    bodies = [None, "", "small", "small", big, big, other, big, PAGE]
    urls = ["http://b.example/x y", None, "no address", "http://[bad", "https://www.a.example:8080/p?q=1", "http://a.example/\r\nX: 1", "", "http://a.example/", "http://ü.example/ä"]
    pages = spark.createDataFrame([(i, u, b, "x") for i, (u, b) in enumerate(zip(urls, bodies))], "page_id long, url string, html string, key string")
    folder = tempfile.mkdtemp(prefix="warc-")
    captures = warc.write_archives(pages.repartition(3), folder, captured="2025-01-01T00:00:00Z")
    warc.write_index(captures, folder)
    got = {r.page_id: tuple(r)[1:] for r in warc.read_pages(pages, folder).collect()}
    for i, body in enumerate(bodies):
        raw = (body or "").encode()
        copy = i in (4, 5)
        assert got[i] == (len(raw), hashlib.sha1(raw).hexdigest(), "revisit" if copy else "response", 7 if copy else None)
    unknown = spark.createDataFrame([(99, "http://nowhere.example/")], "page_id long, url string")
    assert warc.read_pages(unknown, folder).count() == 0


def test_lookup_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(warc, "LINES_PER_BLOCK", 7)
    captures = spark.range(500).select(
        F.format_string("com,example,h%s)/ %s", F.col("id") % 9, "id").alias("key"), F.lit("a").alias("archive"), F.col("id").alias("start"), F.lit(5).alias("size")
    )
    folder = tempfile.mkdtemp(prefix="index-")
    warc.write_index(captures, folder)
    index = warc.CaptureIndex(folder)
    keys = captures.collect()
    random.Random(1).shuffle(keys)
    assert all([*index.find(r.key)] == [("a", r.start, 5)] for r in keys)
    assert not any([*index.find(key)] for key in ("com,example,h1)/ 9999", "a", "z"))


def test_pages_without_ids_and_repeated_pages(spark, monkeypatch):
    monkeypatch.setattr(warc, "LINES_PER_BLOCK", 2)
    long = "c" * 1200
    rows = [(None, "u", "one"), (None, "u", "two"), (None, "u", long), (None, None, None), (5, "u", long), (5, "u", long), (6, "u", long)]
    rows += [(7, "v", "three")] * 5
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = tempfile.mkdtemp(prefix="warc-")
    warc.write_index(warc.write_archives(pages, folder, captured="2025-01-01T00:00:00Z"), folder)
    expected = Counter()
    for page, _, html in rows:
        payload = (html or "").encode()
        copy = page == 5
        expected[page, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if copy else "response", 6 if copy else None] += 1
    assert Counter(map(tuple, warc.read_pages(pages, folder).collect())) == expected


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    folder = tempfile.mkdtemp(prefix="warc-")
    warc.write_index(warc.write_archives(pages, folder, captured="2025-01-01T00:00:00Z"), folder)
    assert warc.read_pages(pages, folder).count() == 0


# ----------------------------------------------------------------- embeddings --


def plain_links(vectors, threshold):
    unit = np.array(vectors, float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= threshold
    np.fill_diagonal(near, False)
    group = np.arange(len(unit))
    for _ in range(len(unit)):
        group = np.minimum(group, np.where(near, group, len(unit)).min(axis=1))
    return near.sum(axis=1), group


def test_embedding_links_are_right_and_nearly_all_found(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 20)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 32))
    vectors = np.concatenate([centres + rng.normal(size=(40, 32)) * noise for noise in np.linspace(0, 0.6, 8)])
    vectors = np.concatenate([vectors, np.repeat(vectors[:1], 60, axis=0), vectors[:1] + rng.normal(size=(60, 32)) * 0.02]).astype(np.float32)
    bad = [None, [], [0.0] * 32, [float("nan")] + [1.0] * 31, [None] + [1.0] * 31, [float("inf")] * 32]
    rows = [(i, v, "x", 1) for i, v in enumerate([*vectors.tolist(), *bad])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, node string, weight int")
    got = embeddings.link_embeddings(table).orderBy("vec_id").collect()
    links, group = plain_links(vectors, 0.9)
    found = np.array([r.n_links for r in got])
    assert (found[: len(links)] <= links).all() and found.sum() >= 0.97 * links.sum()
    assert np.mean([r.component_id == g for r, g in zip(got, group)]) > 0.95
    assert all((r.n_links, r.component_id) == (0, r.vec_id) for r in got[len(links) :])
    assert embeddings.link_embeddings(table.limit(0)).count() == 0


@pytest.mark.parametrize("common", [0.0, 0.5, 0.8, 0.95])
@pytest.mark.parametrize("n_vectors", [4_000, 1_000_000])
def test_codes_find_links_of_vectors_with_a_common_part(common, n_vectors):
    rng = np.random.default_rng(4)
    own, other = (np.linalg.qr(rng.normal(size=(4000, 63, 2)))[0][..., i] for i in (0, 1))
    # Pairs with a cosine of 0.9, whose squared mean has the length ``common``.
    near = max(-1.0, 1 - 0.1 / (1 - common))
    twin = near * own + np.sqrt(1 - near**2) * other
    a, b = (np.column_stack([np.full(4000, common**0.5), (1 - common) ** 0.5 * x]) for x in (own, twin))
    codes = embeddings.learn_codes(a, n_vectors, 0.9)
    assert (codes.keys(a) != codes.keys(b)).all(axis=1).mean() < 0.07


def test_vectors_of_every_length_are_linked(spark):
    vectors = [[1.0, 0.0, 0.0], [1.0, 0.1, 0.0], [0.0, 0.0, 1.0], [1.0, 0.0], [2.0, 0.1], [1.0, 0.0], [5.0], [1.0] * 4, [1.0] * 4]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.link_embeddings(table).collect()}
    assert got == {0: (1, 0), 1: (1, 0), 2: (0, 2), 3: (2, 3), 4: (2, 3), 5: (2, 3), 6: (0, 6), 7: (1, 7), 8: (1, 7)}


def test_crowded_entries_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 20)
    monkeypatch.setattr(embeddings, "ROWS_PER_TASK", 1000)
    compared = []
    monkeypatch.setattr(embeddings, "map_batches", lambda df, run, schema: compared.append(df) or map_batches(df, run, schema))
    near = np.ones(16) + np.random.default_rng(3).normal(size=(800, 16)) * 0.001
    near[::2] *= -1
    table = spark.createDataFrame(list(enumerate(near.tolist())), "vec_id long, embedding array<double>")
    assert {r.n_links for r in embeddings.link_embeddings(table).collect()} == {399}
    assert compared[0].rdd.getNumPartitions() >= compared[0].count() / 1000 > 8


# ------------------------------------------------------------------- pipeline --


def test_pipeline_stages_keep_the_columns(spark, base):
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, base).columns == docs.columns
    packed = corpus_pipeline.run(spark, base)
    assert packed.count() > 0 and packed.filter("offset + length > 4096").count() == 0
