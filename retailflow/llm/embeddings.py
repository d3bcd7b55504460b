"""Link near-duplicate embeddings through binary codes, checked on the vectors.

1. Equal vectors collapse to one that counts for all of them.
2. On a bounded sample, iterative quantisation learns rotations after which
   the signs of the coordinates are balanced and lose little of the vectors.
   The signs of several rotations make one long binary code.
3. The code is cut into substrings and each has a table of its own.  Vectors
   that share a substring are compared by cosine, in double precision.  The
   number and length of substrings follow from the number of vectors, from how
   far they lie from their mean, and from the share of links at the threshold
   that may be missed; closer pairs are missed far less often.
4. A pair that meets in several tables counts in the first only.  Tasks send
   on link counts and one row per vector that names its group there, never
   lists of pairs.  Table entries with many vectors are cut into blocks that
   are compared two by two in separate tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.llm.rows import field, map_batches, map_rows
from retailflow.operators.components import connected_components
from retailflow.session import stored

# Rows compared by one task, and vectors of one table entry compared together.
ROWS_PER_TASK, BLOCK = 100_000, 2_000
# Every row sent holds its keys in all tables.  Rather than take more tables, substrings get shorter.
MOST_TABLES, LEAST_BITS = 100, 8


@dataclass(frozen=True)
class Codes:
    """Learned rotations, and how their signs are cut into substrings."""

    mean: np.ndarray
    rotations: np.ndarray
    bits: int
    tables: int

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """One number per vector and table."""
        signs = (vectors - self.mean) @ self.rotations > 0
        cut = signs[:, : self.bits * self.tables].reshape(len(vectors), self.tables, self.bits)
        return cut @ (1 << np.arange(self.bits, dtype=np.int64))


def _tables_needed(cosines: np.ndarray, bits: int, missed: float) -> int:
    """Tables after which pairs with these cosines have met, but for a share of ``missed``.

    Two vectors differ in a sign with probability angle / pi.  More than
    ``MOST_TABLES`` are not counted.
    """
    apart = 1 - (1 - np.arccos(cosines) / np.pi) ** bits
    return next((n for n in range(1, MOST_TABLES + 1) if (apart**n).mean() <= missed), MOST_TABLES + 1)


def learn_codes(sample: np.ndarray, n_vectors: int, threshold: float, missed: float = 0.05, rounds: int = 25) -> Codes:
    """Learn codes for ``n_vectors`` unit vectors from a sample of them.

    Enough substrings are taken that two vectors at the threshold differ in
    all of them with probability ``missed``.  Seen from the mean, which balances
    the signs, they stand at a wider angle than from the origin.  Where vectors
    lie so close to their mean that this takes too many tables, signs are taken
    from the origin.
    """
    size = sample.shape[1]
    longest = max(12, math.ceil(math.log2(max(2, n_vectors))))
    mean = sample.mean(axis=0)
    spread = np.maximum(((sample - mean) ** 2).sum(axis=1), 1e-12)
    seen = np.clip(1 - (1 - threshold) / spread, -1, 1)
    for bits in range(longest, LEAST_BITS - 1, -1):
        tables = _tables_needed(seen, bits, missed)
        if tables <= MOST_TABLES:
            break
    else:
        mean, bits = np.zeros(size), longest
        same = (1 - math.acos(threshold) / math.pi) ** bits
        tables = math.ceil(math.log(missed) / math.log1p(-same))
    centred, rng, rotations = sample - mean, np.random.default_rng(7), []
    for _ in range(math.ceil(bits * tables / size)):
        rotation = np.linalg.qr(rng.normal(size=(size, size)))[0]
        for _ in range(rounds):
            # The closest signs for this rotation, then the closest rotation for these signs.
            left, _, right = np.linalg.svd(centred.T @ np.sign(centred @ rotation))
            rotation = left @ right
        rotations.append(rotation[:, rng.permutation(size)])
    return Codes(mean, np.concatenate(rotations, axis=1), bits, tables)


def compare_entries(
    entry: np.ndarray,
    side: np.ndarray,
    table: np.ndarray,
    keys: np.ndarray,
    vectors: np.ndarray,
    weight: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Links of rows sorted by entry: how many per row, and each row's group.

    A group is named by its smallest row.  ``side`` is 0 where all rows of an
    entry are compared, else 1 or 2, and only different sides are.
    """
    n = len(entry)
    links, group = np.zeros(n, np.int64), np.arange(n)
    left, step = np.arange(n), 0
    while len(left):
        step += 1
        left = left[: np.searchsorted(left, n - step)]
        left = left[entry[left] == entry[left + step]]
        for at in range(0, len(left), 1 << 15):
            a = left[at : at + (1 << 15)]
            b = a + step
            use = (side[a] == 0) | (side[a] != side[b])
            a, b = a[use], b[use]
            use = np.einsum("ij,ij->i", vectors[a], vectors[b]) >= threshold
            a, b = a[use], b[use]
            earlier = (keys[a] == keys[b]) & (np.arange(keys.shape[1]) < table[a, None])
            use = ~earlier.any(axis=1)
            a, b = a[use], b[use]
            links += np.bincount(a, weight[b], n).astype(np.int64) + np.bincount(b, weight[a], n).astype(np.int64)
            low, high = np.minimum(group[a], group[b]), np.maximum(group[a], group[b])
            while (low != high).any():
                np.minimum.at(group, high, low)
                while (group != group[group]).any():
                    group = group[group]
                low, high = np.minimum(group[a], group[b]), np.maximum(group[a], group[b])
    return links, group


def _unit(values: list) -> np.ndarray:
    vectors = np.array(values, np.float64)
    # Dividing by the largest component first keeps the squares in range.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def link_embeddings(
    table: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    threshold: float = 0.9,
    sample_rows: int = 20_000,
) -> DataFrame:
    """``(id, n_links, component_id)`` for every row.

    ``n_links`` counts the other rows with a cosine of ``threshold`` or more
    that were found, ``component_id`` is the smallest id reachable over links.
    Vectors that are null, empty, zero or hold null or non-finite components
    link with nothing.  Vectors link with others of their length, through codes
    learned for that length.  Ids are unique; rows without one get no links.
    """
    rows = table.select(field(table, id_column).alias("id"), field(table, vector_column).alias("vector"))
    usable = F.expr(
        "id is not null and size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
        " and exists(vector, x -> x <> 0)"
    )
    distinct = stored(
        rows.filter(usable).groupBy("vector").agg(F.min("id").alias("node"), F.count("*").alias("weight")), "vectors"
    )
    kind = dict(distinct.dtypes)["node"]
    found = table.sparkSession.createDataFrame([], f"node {kind}, links long, other {kind}")
    for size, count in distinct.groupBy(F.size("vector")).count().filter("count > 1").collect():
        alike = distinct.filter(F.size("vector") == size)
        sample = alike.orderBy(F.xxhash64("node")).select("vector").limit(sample_rows).collect()
        codes = learn_codes(_unit([r[0] for r in sample]), count, threshold)
        found = found.union(stored(_compare(alike, codes, threshold), "vector-links"))

    groups = connected_components(found.filter("node <> other").select("node", "other"))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = (
        distinct.join(counts, "node", "left")
        .join(groups, "node", "left")
        .select(
            F.col("vector").alias("known"),
            (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    return rows.join(known, usable & (F.col("vector") == F.col("known")), "left").select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    )


def _compare(distinct: DataFrame, codes: Codes, threshold: float) -> DataFrame:
    """``(node, links, other)``: links found in one task, and a linked node or itself."""
    kinds = dict(distinct.dtypes)
    kind = kinds["node"]

    def encode(nodes: list, weights: list, vectors: list) -> list:
        return [nodes, weights, vectors, codes.keys(_unit(vectors)).tolist()]

    coded = stored(
        map_rows(
            distinct,
            ["node", "weight", "vector"],
            f"node {kind}, weight long, vector {kinds['vector']}, keys array<int>",
            encode,
        ),
        "vector-codes",
    )
    entries = coded.select("node", F.posexplode("keys").alias("table", "key"))
    crowds = entries.groupBy("table", "key").count().filter("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")
    crowds = stored(crowds.select("table", "key", "count", blocks), "table-entries")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = (
        coded.select("*", F.posexplode("keys").alias("table", "key"))
        .join(crowds.drop("count"), ["table", "key"])
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "node", "weight", "vector", "keys", "table", "key",
            F.least("own", "other").alias("low"),
            F.greatest("own", "other").alias("high"),
            F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2).alias("side"),
        )
    )
    # Inside a block all rows meet; two blocks meet in an entry of their own, so each row is sent once per block.
    tasks = math.ceil((crowds.agg(F.sum(F.col("count") * F.col("blocks"))).first()[0] or 0) / ROWS_PER_TASK)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if not parts:
            return
        rows = pa.Table.from_batches(parts).combine_chunks()
        column = {c: rows.column(c).to_numpy() for c in ("table", "key", "low", "high", "side", "weight", "node")}
        order = np.lexsort(tuple(column[c] for c in ("node", "high", "low", "key", "table")))
        column = {c: v[order] for c, v in column.items()}
        place = np.stack([column[c] for c in ("table", "key", "low", "high")])
        entry = np.cumsum(np.append(False, (place[:, 1:] != place[:, :-1]).any(axis=0)))

        def matrix(name: str) -> np.ndarray:
            return rows.column(name).combine_chunks().flatten().to_numpy().reshape(len(order), -1)[order]

        links, group = compare_entries(
            entry, column["side"], column["table"], matrix("keys"), _unit(matrix("vector")), column["weight"], threshold
        )
        told = np.flatnonzero(links)
        yield from pa.table(
            {"node": column["node"][told], "links": links[told], "other": column["node"][group[told]]}
        ).to_batches(max_chunksize=10_000)

    tasks = max(tasks, int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    spread = placed.repartition(tasks, "table", "key", "low", "high")
    return map_batches(spread, run, f"node {kind}, links long, other {kind}")
