"""Remove passages that repeat earlier ones, found by sorting suffixes.

A byte goes if a string of ``length`` bytes around it also starts earlier, in
a document of smaller id or further up in the same one.

Sorting the suffix at every byte would move each text a hundred times over.
It is enough to sort one suffix in about forty.  Every string of ``length``
bytes elects an anchor, the place in it whose next ``LEAD`` bytes have the
smallest hash; equal strings elect the same place, so a repeated string shows
up as a repeated suffix at its anchor, with equal bytes before it.

1. Anchors whose lead occurs once in the whole table have no repeat and go.
2. The other suffixes, with the bytes before them that their strings need,
   are range-partitioned by their leading bytes at sampled splitters.  The
   place in the table is the last part of the key, so a passage found in very
   many documents spreads over several buckets.
3. Each bucket sorts its suffixes by multikey quicksort, eight bytes a step.
   Suffixes equal in all their strings are one class and only its first
   member can be original.  Between classes with one lead the strings
   themselves are compared.
4. Suffixes of one lead may continue in the next bucket.  Strings that are the
   first of their bucket there are compared across buckets by hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.llm.rolling import RollingHash
from retailflow.llm.rows import field, map_batches, map_rows
from retailflow.session import stored

LENGTH, LEAD = 100, 24
# How far before or after its string's start an anchor can lie.
REACH = LENGTH - LEAD
BYTES_AT_ONCE = 1 << 20
SUFFIXES_PER_BUCKET = 200_000
# Bytes of a shipped suffix: what follows the anchor, what precedes it
# (nearest first), the two numbers that say which strings elected it.
RECORD = LENGTH + REACH + 8

# One random number per byte value, so that hashes of texts spread well.
_NOISE = np.random.default_rng(1).integers(0, 1 << 63, 256, dtype=np.uint64)


def anchors(text: bytes) -> np.ndarray:
    """Rows (lead hash, anchor, first start, last start) of all strings of the text.

    Strings from the first to the last start elected that anchor.
    """
    found = []
    for base in range(0, len(text) - LENGTH + 1, BYTES_AT_ONCE):
        part = np.frombuffer(text, np.uint8, min(BYTES_AT_ONCE + LENGTH - 1, len(text) - base), base)
        leads = RollingHash(_NOISE[part]).windows(LEAD)
        leads ^= leads >> np.uint64(29)
        leads *= np.uint64(0xBF58476D1CE4E5B9)
        # The place fills the low half, so the first of equal hashes wins.
        least = leads & np.uint64(0xFFFFFFFF00000000) | np.arange(len(leads), dtype=np.uint64)
        width = 1
        while 2 * width <= REACH + 1:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        rest = REACH + 1 - width
        least = np.minimum(least[: len(least) - rest], least[rest:])
        at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        starts = np.flatnonzero(np.diff(at, prepend=-1))
        ends = np.append(starts[1:], len(at)) - 1
        found.append(np.stack([leads[at[starts]].view(np.int64), at[starts] + base, starts + base, ends + base]))
    return np.concatenate(found, axis=1) if found else np.empty((4, 0), np.int64)


def _once_per_text(lead: np.ndarray, doc: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lead and count of each anchor, so that a lead is sent once per text.

    The first anchor of a lead found again in its text counts twice.  The
    others are known to be repeated: they count twice under a number of their
    own, made from ``place``, which also spreads them.  The numbers depend on
    the text alone, so rows that are computed again get the same ones.
    """
    order = np.lexsort((lead, doc))
    same = (lead[order][1:] == lead[order][:-1]) & (doc[order][1:] == doc[order][:-1])
    later, several = np.zeros(len(lead), bool), np.zeros(len(lead), bool)
    later[order[1:]] = same
    several[order[:-1]] = same
    return np.where(later, lead ^ (place * 0x9E3779B97F4A7C1 + 1), lead), 1 + (later | several)


def _pack(anchor: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    return anchor << 14 | (anchor - first) << 7 | anchor - last


def _unpack(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, and how far before it its first and last string start."""
    return packed >> 14, packed >> 7 & 127, packed & 127


def records(text: bytes, packed: np.ndarray) -> np.ndarray:
    """The shipped form of the suffixes at the given anchors, one row each."""
    at, far, near = _unpack(packed)
    data = np.frombuffer(text, np.uint8)
    out = np.zeros((len(at), RECORD), np.uint8)
    after, before = np.arange(LENGTH), np.arange(1, REACH + 1)
    places = at[:, None] + after
    out[:, :LENGTH] = np.where(after < LENGTH - near[:, None], data[np.minimum(places, len(data) - 1)], 0)
    places = at[:, None] - before
    out[:, LENGTH : LENGTH + REACH] = np.where(before <= far[:, None], data[np.maximum(places, 0)], 0)
    out[:, -2], out[:, -1] = far, near
    return out


def multikey_sort(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows, and the first word in which each differs from the one before.

    Every step sorts only rows that are still tied, by their next word, inside
    the ranges where they are tied.
    """
    n, width = words.shape
    order, group = np.arange(n), np.zeros(n, np.int64)
    differs = np.full(n, width)
    differs[:1] = 0
    tied = np.arange(n if n > 1 else 0)
    for word in range(width):
        if not len(tied):
            break
        rows, own = order[tied], group[tied]
        keys = words[rows, word]
        by_key = np.lexsort((keys, own))
        order[tied], keys = rows[by_key], keys[by_key]
        new_group = np.diff(own, prepend=-1) != 0
        new = new_group | (np.concatenate(([True], keys[1:] != keys[:-1])))
        split = new & ~new_group
        differs[tied[split]] = word
        heads = np.flatnonzero(new)
        sizes = np.diff(np.append(heads, len(tied)))
        group[tied] = np.repeat(tied[heads], sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
    return order, differs


def judge_bucket(body: np.ndarray, doc: np.ndarray, packed: np.ndarray) -> tuple[np.ndarray, ...]:
    """Repeats among one bucket's suffixes: (row, start, end, key).

    ``doc`` ranks the documents.  Rows without a key (zero) are repeated
    bytes.  The others are strings that no earlier one in this bucket equals,
    from leads that may continue in another bucket; the key identifies them.
    """
    at, far, near = _unpack(packed)
    order, differs = multikey_sort(np.ascontiguousarray(body).view(">u8").astype(np.uint64))
    place = _dense_rank(doc, at)[order]
    heads = np.flatnonzero(differs < RECORD // 8)
    sizes = np.diff(np.append(heads, len(order)))
    original = place == np.repeat(np.minimum.reduceat(place, heads), sizes)
    copies = order[~original]
    rows, starts, ends = [copies], [at[copies] - far[copies]], [at[copies] - near[copies] + LENGTH]
    keys = [np.zeros(len(copies), np.uint64)]

    lead = np.cumsum(differs < LEAD // 8)
    classes = np.bincount(lead[heads])
    edge = (lead == lead[0]) | (lead == lead[-1])
    open_rows = order[original & ((classes[lead] > 1) | edge)]
    on_edge = np.zeros(len(order), bool)
    on_edge[order] = edge
    hashes, owner, back = _strings(body, open_rows, far, near)
    place = _dense_rank(doc[owner], at[owner] - back)
    rank = np.lexsort((place, hashes))
    hashes, owner, back, place = hashes[rank], owner[rank], back[rank], place[rank]
    heads = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1]))[: len(hashes)])
    again = place != np.repeat(place[heads], np.diff(np.append(heads, len(hashes))))
    unsure = ~again & on_edge[owner]
    rows.append(owner[unsure])
    starts.append((at[owner] - back)[unsure])
    ends.append(starts[-1] + LENGTH)
    keys.append(hashes[unsure] | np.uint64(1))
    # Repeated strings that start side by side make one range.
    owner, back = owner[again], back[again]
    rank = np.lexsort((-back, owner))
    owner, back = owner[rank], back[rank]
    first = np.concatenate(([True], (owner[1:] != owner[:-1]) | (back[1:] != back[:-1] - 1)))[: len(owner)]
    last = np.append(first[1:], True)[: len(owner)]
    rows.append(owner[first])
    starts.append(at[owner[first]] - back[first])
    ends.append(at[owner[last]] - back[last] + LENGTH)
    keys.append(np.zeros(first.sum(), np.uint64))
    return tuple(map(np.concatenate, (rows, starts, ends, keys)))


def _dense_rank(doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Rank of each place in the table; repeated rows of a document share theirs."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    rank = np.empty(len(order), np.int64)
    rank[order] = np.cumsum(np.concatenate(([True], (doc[1:] != doc[:-1]) | (start[1:] != start[:-1])))[: len(order)])
    return rank


def _strings(body: np.ndarray, rows: np.ndarray, far: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hash, row and distance before the anchor of every string of the given suffixes."""
    found: list[tuple] = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))]
    for at in range(0, len(rows), 8192):
        part = rows[at : at + 8192]
        line = np.concatenate([body[part, LENGTH : LENGTH + REACH][:, ::-1], body[part, :LENGTH]], axis=1)
        hashes = RollingHash(_NOISE[line]).windows(LENGTH)
        back = REACH - np.arange(REACH + 1)
        row, column = np.nonzero((back >= near[part, None]) & (back <= far[part, None]))
        found.append((hashes[row, column], part[row], back[column]))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def repeated_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, spans)``: byte ranges of each document that repeat earlier text.

    A range is start * 256 + length; `merged` joins them.  Documents without repeats are left out.  Ids order the
    documents and are unique, except that a row may be repeated; repeated rows
    count as one document.  Rows without an id take no part.
    """
    kind = dict(docs.dtypes)[id_column]
    texts = docs.select(field(docs, id_column).alias("id"), field(docs, text_column).alias("text"))
    texts = texts.filter(f"id is not null and octet_length(text) >= {LENGTH}")

    def find(ids: list, bodies: list) -> list:
        found = [anchors(t.encode()) for t in bodies]
        lead, at, first, last = np.concatenate(found, axis=1)
        doc = np.repeat(np.arange(len(ids)), [f.shape[1] for f in found])
        number = np.array([crc32(str(i).encode()) for i in ids], np.int64)
        return [*_once_per_text(lead, doc, (number[doc] << 24) + at), np.array(ids)[doc], _pack(at, first, last)]

    # A text has dozens of anchors and sends each lead once, so even a text
    # copied into a third of all rows gives no lead more than a hundredth of
    # them.  The count and the join stream through the same shuffled rows.
    leads = map_rows(texts, ["id", "text"], f"lead long, times long, id {kind}, packed long", find).repartition("lead")
    repeated = leads.groupBy("lead").agg(F.sum("times").alias("times")).filter("times > 1").select("lead")
    kept = leads.join(repeated, "lead", "left_semi").groupBy("id").agg(F.collect_set("packed").alias("anchors"))
    kept = stored(kept, "repeated-anchors")
    buckets = -(-(kept.agg(F.sum(F.size("anchors"))).first()[0] or 0) // SUFFIXES_PER_BUCKET) or 1

    def cut(ids: list, bodies: list, found: list) -> list:
        chosen = [np.array(f) for f in found]
        rows = np.concatenate([records(t.encode(), p) for t, p in zip(bodies, chosen, strict=True)])
        ends = np.arange(0, rows.size + 1, RECORD, dtype=np.int32)
        suffixes = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(rows)])
        return [suffixes, np.repeat(np.array(ids), [len(p) for p in chosen]), np.concatenate(chosen)]

    suffixes = map_rows(texts.join(kept, "id"), ["id", "text", "anchors"], f"suffix binary, id {kind}, packed long", cut)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if b.num_rows]
        if not rows:
            return
        table = pa.Table.from_batches(rows).combine_chunks()
        ids = table.column("id").to_numpy()
        suffix = table.column("suffix").combine_chunks()
        body = np.frombuffer(suffix.buffers()[2], np.uint8, RECORD * len(suffix), RECORD * suffix.offset).reshape(-1, RECORD)
        row, start, end, key = judge_bucket(body, np.unique(ids, return_inverse=True)[1], table.column("packed").to_numpy())
        out = pa.table({"id": table.column("id").take(pa.array(row)), "start": start, "end": end, "key": key.view(np.int64)})
        yield from out.to_batches(max_chunksize=10_000)

    ranges = suffixes.repartitionByRange(buckets, "suffix", "id", "packed")
    judged = map_batches(ranges, judge, f"id {kind}, start long, end long, key long")
    judged = stored(judged, "repeats")
    unsure = judged.filter("key <> 0")
    first = unsure.groupBy("key").agg(F.min(F.struct("id", "start")).alias("first"))
    later = unsure.join(first, "key").filter(F.struct("id", "start") > F.col("first"))
    spans = judged.filter("key = 0").select("id", "start", "end").union(later.select("id", "start", "end"))
    # A range is shorter than 256 bytes, so one number holds start and length.
    packed = F.shiftleft("start", 8).bitwiseOR(F.col("end") - F.col("start"))
    return spans.groupBy("id").agg(F.collect_list(packed).alias("spans")).withColumnRenamed("id", id_column)


def merged(spans: list[int] | None) -> list[int]:
    """Starts and ends, in turn, of the maximal ranges that the given ones cover."""
    if not spans:
        return []
    packed = np.sort(np.array(spans))
    starts, reach = packed >> 8, np.maximum.accumulate((packed >> 8) + (packed & 255))
    new = np.flatnonzero(np.append(True, starts[1:] > reach[:-1]))
    return np.stack([starts[new], np.append(reach[new[1:] - 1], reach[-1])], axis=1).ravel().tolist()


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, n_bytes, n_spans, kept)``: each text's bytes without repeated passages.

    ``kept`` is binary, since a passage may end inside a character.  Every row
    of the table gives one row; a null text counts as empty.
    """

    def run(ids: list, texts: list, spans: list) -> list:
        rows = []
        for text, found in zip(texts, spans, strict=True):
            raw, runs = (text or "").encode(), merged(found)
            edges = [0, *runs, len(raw)]
            rows.append((len(raw), len(runs) // 2, b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))))
        return [ids, *zip(*rows, strict=True)]

    kind = dict(docs.dtypes)[id_column]
    texts = docs.select(field(docs, id_column).alias("id"), field(docs, text_column).alias("text"))
    found = repeated_spans(docs, id_column, text_column).toDF("id", "spans")
    return map_rows(
        texts.join(found.hint("shuffle_hash"), "id", "left"),
        ["id", "text", "spans"],
        f"`{id_column}` {kind}, n_bytes long, n_spans long, kept binary",
        run,
    )
