"""Group near-duplicate documents by SimHash fingerprints.

A fingerprint has a bit for every bit that is set in more than half of the
hashes of a text's word shingles, so texts that share most shingles differ in
few bits.  Finding all pairs within ``max_distance`` bits takes these steps:

1. Equal fingerprints collapse to one, however many documents share them.
2. A fingerprint's 32 segments of two bits become their numbers of set
   bits.  The Manhattan distance between two such vectors never exceeds the
   number of differing bits, so linked fingerprints lie at most that far
   apart, and some grid point is at most one step away from both.  Each
   fingerprint is filed under its own grid point and the points one step
   away; those that share no point with another one have no link.
3. The rest is checked exactly.  Two fingerprints differ in at most two bits
   if and only if one number is at most one bit away from both.  Such a
   number has 65 fingerprints around it at most, so the links it stands for
   fit a small star and no list of pairs is ever made.
4. Connected components join the stars into groups.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.llm.rows import field, map_rows
from retailflow.operators.components import connected_components
from retailflow.session import stored

SEED = 42
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The text's fingerprint as a signed 64-bit number; zero without words.

    Letters A-Z are lowered and words end at ASCII white space.  A text with
    fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    starts, ends = starts[:n].tolist(), ends[-n:].tolist()
    votes = np.zeros(64, np.int64)
    for at in range(0, n, HASHES_AT_ONCE):
        hashes = [
            xxhash.xxh64_intdigest(line[s:e], SEED)
            for s, e in zip(starts[at : at + HASHES_AT_ONCE], ends[at : at + HASHES_AT_ONCE], strict=True)
        ]
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<i8")[0])


def _segment_counts(bits: Column) -> Column:
    """The number of set bits, 0 to 2, of every segment, in the segment's own two bits."""
    low = F.lit(0x5555555555555555)
    upper = F.shiftrightunsigned(bits, 1)
    both, one = upper.bitwiseAND(bits).bitwiseAND(low), upper.bitwiseXOR(bits).bitwiseAND(low)
    return F.shiftleft(both, 1).bitwiseOR(one)


def _mask(bits: int) -> Column:
    """A bit pattern as Spark's signed number."""
    return F.lit(bits - (1 << 64) if bits >> 63 else bits)


def _grid_points(counts: Column) -> Column:
    """A vector of counts and its neighbours, in which one count is one more or less."""
    near = []
    for i in range(0, 64, 2):
        low, high, both = _mask(1 << i), _mask(2 << i), _mask(3 << i)
        count = counts.bitwiseAND(both)
        # Counts 0 and 1 differ in the low bit, 1 and 2 in both bits.
        near.append(F.when(count != high, counts.bitwiseXOR(low)))
        near.append(F.when(count != 0, counts.bitwiseXOR(both)))
    return F.array_compact(F.array(counts, *near))


def link_fingerprints(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``max_distance`` bits.

    ``prints`` has distinct ``bits`` and a number ``node`` for each.  Every
    link is one; links implied by a chain of others may be left out.
    """
    if max_distance not in (1, 2):
        raise ValueError("max_distance must be 1 or 2")
    counted = prints.withColumn("counts", _segment_counts(F.col("bits")))
    filed = counted.select("bits", "node", F.explode(_grid_points(F.col("counts"))).alias("point"))
    shared = filed.groupBy("point").agg(F.min("bits").alias("low"), F.max("bits").alias("high")).filter("low < high")
    near = filed.join(shared, "point", "left_semi").select("bits", "node").distinct()
    flips = F.array(F.col("bits"), *[F.col("bits").bitwiseXOR(_mask(1 << i)) for i in range(64)])
    around = near.select("node", "bits", F.explode(flips).alias("centre"))
    if max_distance == 1:
        hub = F.min(F.when(F.col("bits") == F.col("centre"), F.col("node")))
    else:
        hub = F.min("node")
    stars = around.groupBy("centre").agg(hub.alias("hub"), F.collect_list("node").alias("members"))
    links = stars.filter("size(members) > 1 and hub is not null").select("hub", F.explode("members").alias("member"))
    return links.filter("hub <> member")


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3, max_distance: int = 2
) -> DataFrame:
    """``(id, bits, component_id)``: each document's fingerprint and its group's smallest id.

    Groups are the connected components of links between fingerprints that
    differ in at most ``max_distance`` bits.  Texts without words share the
    fingerprint zero and are linked like any other.  Rows that repeat an id
    count as one document; a row without an id is given its text's group.
    """
    found = _grouped(docs, id_column, text_column, shingle, max_distance)
    return found.select(F.col("id").alias(id_column), "bits", "component_id")


def _grouped(docs: DataFrame, id_column: str, text_column: str, shingle: int, max_distance: int) -> DataFrame:
    """``(id, digest, bits, component_id)`` for every row, with a digest of its text."""
    kind = dict(docs.dtypes)[id_column]
    texts = docs.select(
        field(docs, id_column).alias("id"), field(docs, text_column).alias("text"), _digest(docs, text_column).alias("digest")
    )
    prints = stored(
        map_rows(
            texts,
            ["id", "text", "digest"],
            f"id {kind}, digest long, bits long",
            lambda ids, texts, digests: [ids, digests, [fingerprint(t, shingle) for t in texts]],
        ),
        "fingerprints",
    )
    nodes = prints.groupBy("bits").agg(F.min("id").alias("node"))
    groups = connected_components(link_fingerprints(nodes.filter("node is not null"), max_distance))
    grouped = nodes.join(groups, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(grouped, "bits").select("id", "digest", "bits", "component_id")


def _digest(docs: DataFrame, text_column: str) -> Column:
    return F.xxhash64(field(docs, text_column))


def keep_one_per_group(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3, max_distance: int = 2
) -> DataFrame:
    """The documents without near copies: exactly one row of each group stays.

    That is the row of smallest id, then of smallest text digest, so texts that
    share an id are told apart.  Rows without an id give way to others; they
    are grouped by equal fingerprints where no row of theirs has an id.
    """
    found = stored(_grouped(docs, id_column, text_column, shingle, max_distance), "groups")
    group = F.struct("component_id", F.when(F.col("component_id").isNull(), F.col("bits")).alias("bits"))
    row = F.struct(F.col("id").isNull().alias("last"), "id", "digest")
    counted = found.groupBy(group.alias("group"), row.alias("row")).count()
    first = counted.groupBy("group").agg(F.min("row").alias("row")).select("row", F.lit(True).alias("first"))
    # What goes altogether, and what stays once though it is there several times.
    # Rows find out by their own values, not by their group, which may hold a third of them.
    stays = F.coalesce("first", F.lit(False)).alias("stays")
    judged = counted.join(first, "row", "left").select("row.id", "row.digest", "count", stays)
    marked = stored(judged.filter("not stays or count > 1"), "copies")

    def match(marks: DataFrame) -> Column:
        return field(docs, id_column).eqNullSafe(marks["id"]) & (_digest(docs, text_column) == marks["digest"])

    # The side that is hashed holds bare ids; sorting whole texts to merge them would spill.
    kept = docs.join(marked.hint("shuffle_hash"), match(marked), "left_anti")
    repeated = marked.filter("stays")
    if repeated.isEmpty():
        return kept
    again = docs.join(repeated.hint("shuffle_hash"), match(repeated), "left_semi")
    return kept.union(again.dropDuplicates([id_column, text_column]))
