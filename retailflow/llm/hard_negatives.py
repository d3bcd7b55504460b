"""Mine hard negatives: near vectors of other labels, through an R-tree of boxes.

1. The vectors, scaled to integers, are packed by sort-tile-recursion: Spark
   sorts them by label and first coordinate into tiles of bounded size, and
   each tile is cut along its widest coordinates into leaves.  A leaf's
   smallest and largest coordinates bound its inner product with any anchor
   from both sides, and so do the boxes around several leaves.
2. A search takes boxes from a queue, the one with the highest bound first.
   Boxes whose interval lies outside the wanted scores go, and so do those
   strictly below the k-th best score found; equal ones stay, as they may
   hold a smaller id.
3. Anchors are a fixed share of the rows.  They travel to the tiles, one row
   each, and every tile answers with its k best, from which the best are taken.

A first search finds each anchor's positives, its nearest rows of the same
label; a second one the best rows of other labels whose score lies in a window
below that of each positive.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailflow.llm.rows import field, map_batches
from retailflow.session import stored

# Vectors of one tile, which a task holds in memory, and of one leaf; boxes under one box.
TILE, LEAF, FAN = 50_000, 128, 16
# Below this, another tile costs more than it saves.
SMALL_TILE = 5_000

_FOUND = "anchor long, positive long, other long, score long"


def _cut(rows: np.ndarray, vectors: np.ndarray, axes: int) -> list[np.ndarray]:
    """Cut rows into leaves: slabs along the widest coordinate, each cut along others."""
    if len(rows) <= LEAF or not axes:
        return [rows[i : i + LEAF] for i in range(0, len(rows), LEAF)]
    axis = np.ptp(vectors[rows], axis=0).argmax()
    rows = rows[vectors[rows, axis].argsort(kind="stable")]
    pages = -(-len(rows) // LEAF)
    slabs = max(2, round(pages ** (1 / axes)))
    size = -(-pages // slabs) * LEAF
    return [leaf for i in range(0, len(rows), size) for leaf in _cut(rows[i : i + size], vectors, axes - 1)]


class Tree:
    """A packed R-tree over the vectors of one tile."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        leaves, rest = [], []
        for rows in np.split(np.argsort(labels, kind="stable"), np.flatnonzero(np.diff(np.sort(labels))) + 1):
            # Labels that fill leaves get their own, so that a search by label skips the others.
            leaves += _cut(rows, vectors, vectors.shape[1]) if len(rows) >= LEAF else []
            rest += [rows] if len(rows) < LEAF else []
        if rest:
            leaves += _cut(np.concatenate(rest), vectors, vectors.shape[1])
        order = np.concatenate(leaves)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        starts = np.cumsum([0, *map(len, leaves)])[:-1]
        tagged = np.column_stack([self.labels, self.vectors])
        low, high = np.minimum.reduceat(tagged, starts), np.maximum.reduceat(tagged, starts)
        # Per level, leaves first: where each box's contents start, and its corners.
        self.levels = [(np.append(starts, len(order)), low, high)]
        while len(low) > FAN:
            starts = np.arange(0, len(low), FAN)
            ends = np.append(starts, len(low))
            low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            self.levels.append((ends, low, high))

    def search(
        self, anchor: np.ndarray, own: int, label: int, same: bool, lows: np.ndarray, highs: np.ndarray, k: int
    ) -> list[list[tuple[float, int]]]:
        """For each window of scores, the k best rows in it as (-score, id).

        Rows of the same label count, or only those of others; the row whose
        id is ``own`` never does.
        """
        found: list[list[tuple[float, int]]] = [[] for _ in lows]
        floors = lows.astype(float)
        up, down = np.maximum(anchor, 0), np.minimum(anchor, 0)
        queue: list[tuple[float, float, int, int]] = []

        def open_boxes(level: int, start: int, end: int) -> None:
            _, low, high = (part[start:end] for part in self.levels[level])
            most = high[:, 1:] @ up + low[:, 1:] @ down
            least = low[:, 1:] @ up + high[:, 1:] @ down
            alike = (low[:, 0] <= label) & (label <= high[:, 0])
            use = alike if same else (low[:, 0] != label) | (high[:, 0] != label)
            for i in np.flatnonzero(use & (most >= floors.min())):
                heapq.heappush(queue, (-most[i], least[i], level, start + int(i)))

        open_boxes(len(self.levels) - 1, 0, len(self.levels[-1][1]))
        while queue and -queue[0][0] >= floors.min():
            most, least, level, box = heapq.heappop(queue)
            wanted = np.flatnonzero((least <= highs) & (-most >= floors))
            if not len(wanted):
                continue
            start, end = self.levels[level][0][box : box + 2].tolist()
            if level:
                open_boxes(level - 1, start, end)
                continue
            scores, ids = self.vectors[start:end] @ anchor, self.ids[start:end]
            use = ((self.labels[start:end] == label) == same) & (ids != own)
            for w in wanted:
                hits = np.flatnonzero(use & (scores >= floors[w]) & (scores <= highs[w]))
                if len(hits):
                    best = heapq.nsmallest(k, [*found[w], *zip((-scores[hits]).tolist(), ids[hits].tolist(), strict=True)])
                    found[w] = best
                    if len(best) == k:
                        floors[w] = -best[-1][0]
        return found


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of lists as rows of equal length; short lists end in zeros."""
    rows = [np.asarray(v, np.float64) for v in column.to_numpy(zero_copy_only=False)]
    out = np.zeros((len(rows), max(map(len, rows), default=0)))
    for target, row in zip(out, rows, strict=True):
        target[: len(row)] = row
    return out


def _search(tiles: DataFrame, anchors: DataFrame, same: bool, k: int) -> DataFrame:
    """The k best rows of each tile for every anchor and window, as ``_FOUND``.

    ``anchors`` has id, label, vector and windows, an array of (positive, low,
    high).  A tile's rows come first in its partition, then the anchors.
    """
    n_tiles = tiles.agg(F.max("tile")).first()[0]
    none = F.lit(None).cast("array<struct<positive:long,low:double,high:double>>")
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(n_tiles or 0))).alias("tile")
    rows = tiles.select("tile", "id", "label", "vector", none.alias("windows")).unionByName(
        anchors.select(everywhere, "id", "label", "vector", "windows")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, parts, tree = None, [], None
        for batch in batches:
            numbers, asks = batch.column("tile").to_numpy(), batch.column("windows").is_valid().to_numpy(zero_copy_only=False)
            # Runs of rows that belong to one tile and are all vectors or all anchors.
            edges = np.flatnonzero((np.diff(numbers) != 0) | (asks[1:] != asks[:-1])) + 1
            for start, end in zip([0, *edges], [*edges, batch.num_rows], strict=True):
                if start == end:
                    continue
                if numbers[start] != tile:
                    tile, parts, tree = numbers[start], [], None
                part = batch.slice(start, end - start)
                if not asks[start]:
                    parts.append((part.column("id").to_numpy(), part.column("label").to_numpy(), _matrix(part.column("vector"))))
                elif parts or tree:
                    if tree is None:
                        tree, parts = Tree(*_joined(parts)), []
                    yield from _answers(tree, part, same, k)

    dealt = rows.repartition((n_tiles or 0) + 1, "tile").sortWithinPartitions("tile", F.col("windows").isNotNull())
    return map_batches(dealt, run, _FOUND)


def _joined(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Batches of ids, labels and vectors as one of each."""
    width = max(vectors.shape[1] for _, _, vectors in parts)
    ids, labels, vectors = zip(*parts, strict=True)
    padded = [np.pad(v, ((0, 0), (0, width - v.shape[1]))) for v in vectors]
    return np.concatenate(ids), np.concatenate(labels), np.concatenate(padded)


def _answers(tree: Tree, anchors: pa.RecordBatch, same: bool, k: int) -> Iterator[pa.RecordBatch]:
    out = []
    width = tree.vectors.shape[1]
    for row in anchors.to_pylist():
        vector = np.zeros(width)
        given = np.asarray(row["vector"], np.float64)[:width]
        vector[: len(given)] = given
        lows, highs = (np.array([w[end] for w in row["windows"]], float) for end in ("low", "high"))
        found = tree.search(vector, row["id"], row["label"], same, lows, highs, k)
        for window, best in zip(row["windows"], found, strict=True):
            out += [(row["id"], window["positive"], other, int(-score)) for score, other in best]
    columns = zip(*out, strict=True) if out else [[]] * 4
    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor", "positive", "other", "score"])


def mine_negatives(
    table: DataFrame,
    is_anchor: Column,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    scale: int = 256,
) -> DataFrame:
    """Hard negatives for each positive of each anchor, best first.

    Scores are inner products of the vectors, whose components are multiplied
    by ``scale`` and rounded down, so results do not depend on the order of
    sums (as long as scores stay below 2**53).  A negative's score lies between
    the given percentages of its positive's.  Equal scores go by smaller id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score.  Rows with a null id, label or vector, an empty vector
    or components that are null or not finite take no part; labels are whole numbers.  Of rows that share
    an id one counts, the smallest by label and vector.  Shorter vectors count
    as if they ended in zeros.
    """
    columns = [field(table, c) for c in (id_column, label_column, vector_column)]
    fit = F.forall(columns[2], lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    fit = columns[0].isNotNull() & columns[1].isNotNull() & (F.size(columns[2]) > 0) & fit
    scaled = F.transform(columns[2], lambda x: F.floor(scale * x.cast("double")).cast("double"))
    rows = table.filter(fit).select(
        columns[0].cast("long").alias("id"),
        F.struct(columns[1].cast("long").alias("label"), scaled.alias("vector"), is_anchor.alias("anchor")).alias("row"),
    )
    points = stored(rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "points")

    count, cores = points.count(), table.sparkSession.sparkContext.defaultParallelism
    n_tiles = max(1, -(-count // TILE), min(cores, count // SMALL_TILE))
    # The id is part of the order, so equal vectors, however many, fill several tiles.
    sliced = points.repartitionByRange(n_tiles, "label", F.get("vector", F.lit(0)), "id")
    tiles = stored(sliced.select(F.spark_partition_id().alias("tile"), "id", "label", "vector"), "tiles")

    anchors = points.filter("anchor").select("id", "label", "vector")
    anything = F.struct(
        F.lit(0).cast("long").alias("positive"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")
    )
    near = _search(tiles, anchors.withColumn("windows", F.array(anything)), same=True, k=positives)
    best = F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("score"), "other"))
    near = near.withColumn("place", best).filter(F.col("place") <= positives)
    chosen = stored(
        near.select("anchor", F.col("other").alias("positive"), F.col("score").alias("positive_score")), "positives"
    )

    low, high = (F.col("positive_score") * p / 100 for p in percent)
    window = F.struct("positive", F.ceil(low).cast("double").alias("low"), F.floor(high).cast("double").alias("high"))
    asked = chosen.groupBy("anchor").agg(F.collect_list(window).alias("windows"))
    far = _search(
        tiles, anchors.join(asked, anchors["id"] == asked["anchor"]).drop("anchor"), same=False, k=negatives
    )
    rank = F.row_number().over(Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "other"))
    return (
        far.withColumn("rank", rank)
        .filter(F.col("rank") <= negatives)
        .join(chosen, ["anchor", "positive"])
        .select(
            F.col("anchor").alias("anchor_id"),
            F.col("positive").alias("positive_id"),
            "rank",
            F.col("other").alias("negative_id"),
            "positive_score",
            F.col("score").alias("negative_score"),
        )
    )
