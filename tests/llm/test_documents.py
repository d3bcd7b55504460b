"""Operators on documents against plain versions, over small made-up tables."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from retailflow.llm import pii, quality, simhash, suffixes
from retailflow.operators.components import connected_components

# Column names that the operators also use for results of their own.
SCHEMA = "doc_id long, text string, source string, n_words long, component_id string, kept boolean, id string, spans int"


def documents(spark, texts):
    rows = [(i, t, "web", None, "x", None, None, 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


# Made-up texts: none, hardly any, repeated, very long, with white space that only Unicode knows.
ODD = [None, "", " \n\t ", "one", "two words", "a b " * 5000, "x" * 100_000, "ä ö\x1c ü\x85 é", "same text here", "same text here"]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_measures(text):
    words, lines = words_of(text), (text or "").split("\n")
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    inside = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
    repeated = sum(bool(words_of(line)) and line in lines[:i] for i, line in enumerate(lines))
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    failed = len(words) < 20 or 100 * len(inside) > 30 * len(words)
    return len(words), sum(map(len, words)), symbols, repeated, len(inside), failed


def test_repetition_report_equals_plain_counting(spark):
    rng = random.Random(3)
    texts = ODD + [" ".join(rng.choices(["a", "bé", "c|", "d\n", "\n"], k=rng.randint(0, 120))) for _ in range(60)]
    got = quality.repetition_report(documents(spark, texts)).collect()
    assert [tuple(r)[1:7] for r in sorted(got)] == [plain_measures(t) for t in texts]
    assert not any(r.kept for r in got if r.base_failed)


def test_repeated_prose_goes_and_clean_prose_stays(spark):
    rng = random.Random(4)
    prose = " ".join(f"w{rng.randint(0, 400)}" for _ in range(300))
    looped = " ".join([" ".join(f"v{i}" for i in range(6))] * 40)
    docs = documents(spark, [prose, looped, prose + "\n" + prose[:200]])
    assert [r.doc_id for r in quality.keep_good(docs).collect()] == [0, 2]
    assert quality.keep_good(docs).columns == docs.columns


BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    found = []
    for kind, pattern in BASE_PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            checks = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else True,
                "card": 13 <= len(digits) <= 19 and pii.luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }
            if checks[kind]:
                found.append((kind, *m.span()))
    return found


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet="0123456789.@ab-+ ()é%", max_size=60))
def test_spans_equal_plain_patterns(text):
    assert [tuple(s[:3]) for s in pii.find_spans(text, pii.BASE_KINDS)] == plain_spans(text)


def test_luhn_and_bank_checks():
    # Published example numbers, not anyone's.
    assert pii.luhn("4111111111111111") and not pii.luhn("4111111111111112")
    assert pii.mod97("GB82 WEST 1234 5698 7654 32") and not pii.mod97("GB83 WEST 1234 5698 7654 32")


def test_context_decides_on_weak_forms():
    # Made-up numbers.
    assert [s.kind for s in pii.find_spans("please call 555-010-9999 now")] == ["national_phone"]
    assert not pii.find_spans("part 555-010-9999 fits")


@pytest.mark.parametrize(
    "text,masked",
    [
        # Published example numbers and made-up ones, not anyone's.
        ("pay 4111111111111111 5500000000000004 now", "pay <CARD> <CARD> now"),
        ("pay 4111 1111 1111 1111 12/27", "pay <CARD> 12/27"),
        ("room 12 3782-822463-10005 77", "room 12 <CARD> 77"),
        ("+1 (826) 555-4081 190.137.223.204 up", "<PHONE> <IP> up"),
        ("+49 30 5550124 190.137.223.204", "<PHONE> <IP>"),
        ("+1 826 555 4081 2024 2025", "<PHONE> 2024 2025"),
        ("AT61 1904 3002 3457 3201 BIC", "<IBAN> BIC"),
        ("AB12 CODE AT61 1904 3002 3457 3201 GB82 WEST 1234 5698 7654 32", "AB12 CODE <IBAN> <IBAN>"),
    ],
)
def test_numbers_side_by_side_are_masked(text, masked):
    assert pii.mask(text) == masked
    assert [tuple(s[:3]) for s in pii.find_spans(text, pii.BASE_KINDS)] == plain_spans(text)


@pytest.mark.parametrize("part", ["1", "1 ", "1234 ", "+1 ", "+1 2", "AB12 ", "AB12", "1.1."])
def test_long_rows_of_numbers_take_linear_time(part):
    pii.mask(part * 100_000)


def test_masking_keeps_rows_and_columns(spark):
    docs = documents(spark, [*ODD, "mail a.b@c.example or 10.0.0.1!"])
    got = pii.mask_documents(docs)
    assert got.columns == docs.columns
    texts = {r.doc_id: r.text for r in got.collect()}
    assert texts[len(ODD)] == "mail <EMAIL> or <IP>!"
    assert [texts[i] for i in range(len(ODD))] == ODD


def test_personal_data_report(spark):
    text = "a@b.example 10.0.0.1"
    row = pii.personal_data_report(documents(spark, [None, text])).orderBy("doc_id").collect()
    assert tuple(row[0])[1:] == (0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
    assert row[1].spans == "email:0:11,ip:12:20" and (row[1].n_email, row[1].n_ip) == (1, 1)


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, links):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


@pytest.mark.parametrize("distance", [1, 2])
def test_near_duplicates_equal_all_pairs(spark, distance):
    rng = random.Random(5)
    base = [[f"w{rng.randint(0, 99)}" for _ in range(80)] for _ in range(6)]
    texts = list(ODD)
    for words in base:
        for _ in range(12):
            copy = list(words)
            copy[rng.randrange(80)] = "Changed"
            texts.append(" ".join(copy))
    prints = [plain_fingerprint(t) for t in texts]
    near = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= distance]
    want = plain_components(range(len(texts)), near)
    got = simhash.near_duplicates(documents(spark, texts), max_distance=distance).collect()
    assert {r.doc_id: (r.bits & (1 << 64) - 1, r.component_id) for r in got} == {i: (prints[i], want[i]) for i in want}


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, ODD)
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert 8 in ids and 9 not in ids and 0 in ids and not ids & {1, 2}


def test_components_of_random_graphs(spark):
    rng = random.Random(6)
    for n, m in ((40, 30), (200, 190), (60, 0)):
        links = [(rng.randrange(n), rng.randrange(n)) for _ in range(m)] + [(i, i + 1) for i in range(1000, 1000 + n)]
        frame = spark.createDataFrame(links, "a long, b long")
        want = plain_components({x for link in links for x in link}, links)
        linked = {x for a, b in links if a != b for x in (a, b)}
        assert dict(map(tuple, connected_components(frame).collect())) == {x: want[x] for x in linked}


def plain_removal(texts):
    """Bytes left of each text when every later copy of a 100-byte string is removed."""
    seen, left = set(), []
    for text in texts:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for at in range(len(raw) - 99):
            string = raw[at : at + 100]
            if string in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(string)
        spans = len(re.findall(b"\1+", bytes(gone)))
        left.append((len(raw), spans, bytes(b for b, g in zip(raw, gone) if not g)))
    return left


def passages(seed):
    rng = random.Random(seed)
    shared = ["".join(rng.choices("abcdeé  ", k=rng.randint(95, 400))) for _ in range(5)]
    made = []
    for _ in range(40):
        parts = [rng.choice(shared)[rng.randint(0, 20) :] if rng.random() < 0.5 else "".join(rng.choices("abcdeé  ", k=150)) for _ in range(4)]
        made.append("".join(parts))
    return made


@pytest.mark.parametrize("seed,bucket", [(1, 200_000), (2, 40), (3, 15)])
def test_removed_repeats_equal_brute_force(spark, monkeypatch, seed, bucket):
    monkeypatch.setattr(suffixes, "SUFFIXES_PER_BUCKET", bucket)
    texts = [t if t is None else t[:20_000] for t in ODD] + passages(seed)
    docs = documents(spark, texts)
    got = suffixes.remove_repeats(docs.union(docs.filter("doc_id > 30"))).distinct().orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_spans, bytes(r.kept)) for r in got] == plain_removal(texts)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.tuples(*[st.integers(0, 2)] * 4), min_size=1, max_size=60))
def test_multikey_sort(rows):
    order, differs = suffixes.multikey_sort(np.array(rows, np.uint64))
    ordered = [rows[i] for i in order]
    assert ordered == sorted(rows)
    for a, b, at in zip(ordered, ordered[1:], differs[1:]):
        assert at == next((i for i in range(4) if a[i] != b[i]), 4)


@pytest.mark.parametrize(
    "operator",
    [quality.repetition_report, quality.keep_good, pii.personal_data_report, pii.mask_documents, simhash.near_duplicates,
     simhash.keep_one_per_group, suffixes.remove_repeats],
)
def test_empty_tables_and_missing_ids(spark, operator):
    docs = documents(spark, ODD[:5])
    assert operator(docs.limit(0)).count() == 0
    unnamed = docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert operator(unnamed).count() <= 5
