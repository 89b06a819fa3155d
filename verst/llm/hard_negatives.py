"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Components are scaled to integers, and a row's score is its inner product with
the anchor. The search goes through a multiway hyperplane tree. Each node has
split points, and a vector belongs to the nearest of them; every split point
keeps the least and greatest distance to the vectors in each sibling's subtree.
With the lengths of the vectors, a window of scores is a ring around the anchor
in terms of distance. By the triangle inequality, a sibling whose distances do
not fit that ring holds nothing in it and is passed over. Leaves that remain are
searched in full, so results are exact.

The split points come from a bounded sample; distances and leaves cover all
rows. The best scores within the sample narrow each window before the search.
How many leaves can be passed over depends on the vectors: few, if all of them
lie about equally far apart. Then the work grows with anchors times rows.

Leaves, and the anchors that visit one, are cut into blocks of bounded size, so
copies of one vector do not end up in one task. Defined results: rows without
an id or label, and vectors that are null or hold a null or non-finite
component, take no part. Of rows with the same id, the one with the least label
and vector counts. Shorter vectors count as ending in zeros. Scores beyond
2**53 are rounded.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from verst.llm.links import by_cell, saved, spans, whole_cells
from verst.operators.search import top_k_per_group

SCALE = 256
FAN_OUT = 16
LEAF_ROWS = 1024
MOST_LEAVES = 2048
#: Components in the sample that the tree is made from, and in one block of a leaf.
BLOCK_VALUES = 1 << 20
ANCHOR_BLOCK = 4096
#: Scores lie between these bounds.
OPEN = 1 << 62
#: In the ranges of a node: the origin, from which a distance is a vector's length.
ORIGIN = -1


def scaled(embedding: pa.Array | pa.ChunkedArray, size: int, scale: float) -> np.ndarray:
    """Vectors as rows of ``size`` whole numbers."""
    if isinstance(embedding, pa.ChunkedArray):
        embedding = embedding.combine_chunks()
    lengths = embedding.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(embedding), size))
    out[np.arange(size) < lengths[:, None]] = embedding.flatten().to_numpy(zero_copy_only=False)
    return np.floor(scale * out)


def distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (vectors**2).sum(axis=1)[:, None] + (points**2).sum(axis=1) - 2 * vectors @ points.T
    return np.sqrt(np.maximum(squares, 0))


class HyperplaneTree:
    """Nodes with split points. Children are other nodes, or leaves as ``-1 - leaf``."""

    def __init__(self, sample: np.ndarray, leaves: int):
        self.points: list[np.ndarray] = []
        self.children: list[list[int]] = []
        self.ranges: dict[tuple[int, int], np.ndarray] = {}
        self.leaves = 0
        self.root = self._grow(sample, leaves)

    def _grow(self, sample: np.ndarray, leaves: int) -> int:
        points = self._spread_points(sample, min(FAN_OUT, leaves))
        if len(points) < 2:
            self.leaves += 1
            return -self.leaves
        node = len(self.points)
        self.points.append(points)
        self.children.append([])
        nearest = distances(sample, points).argmin(axis=1)
        # One leaf for each child, and the others in proportion to its vectors.
        share = np.cumsum(np.bincount(nearest, minlength=len(points))) * (leaves - len(points)) // len(sample)
        for child, more in enumerate(np.diff(share, prepend=0).tolist()):
            self.children[node].append(self._grow(sample[nearest == child], 1 + more))
        return node

    @staticmethod
    def _spread_points(sample: np.ndarray, count: int) -> np.ndarray:
        """Of some first rows, each time the one farthest from those taken."""
        some = sample[: 3 * count]
        if not len(some):
            return some
        taken, away = [0], distances(some, some[:1])[:, 0]
        while len(taken) < count and away.max() > 0:
            taken.append(int(away.argmax()))
            away = np.minimum(away, distances(some, some[taken[-1:]])[:, 0])
        return some[taken]

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        out, todo = np.zeros(len(vectors), np.int32), [(self.root, np.arange(len(vectors)))]
        while todo:
            node, rows = todo.pop()
            if node < 0:
                out[rows] = -1 - node
            elif len(rows):
                nearest = distances(vectors[rows], self.points[node]).argmin(axis=1)
                todo += [(child, rows[nearest == i]) for i, child in enumerate(self.children[node])]
        return out

    def measure(self, vectors: np.ndarray) -> Iterator[tuple[int, int, int, float, float]]:
        """Node, child, split point, least and greatest distance of the vectors to it."""
        todo = [(self.root, vectors)]
        while todo:
            node, own = todo.pop()
            if node < 0 or not len(own):
                continue
            away = distances(own, self.points[node])
            nearest, all_away = away.argmin(axis=1), np.column_stack([away, np.linalg.norm(own, axis=1)])
            for i, child in enumerate(self.children[node]):
                part = all_away[nearest == i]
                if len(part):
                    points = [*range(away.shape[1]), ORIGIN]
                    yield from ((node, i, *r) for r in zip(points, part.min(axis=0).tolist(), part.max(axis=0).tolist()))
                    todo.append((child, own[nearest == i]))

    def learn_ranges(self, rows: Iterable[tuple[int, int, int, float, float]]) -> None:
        for node, child, point, low, high in rows:
            own = self.ranges.setdefault((node, child), np.zeros((len(self.points[node]) + 1, 2)))
            own[point] = low, high

    def visits(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Anchors by number, and leaves, that may hold a score from low to high."""
        length, found = np.linalg.norm(anchors, axis=1), []
        todo = [(self.root, np.flatnonzero(low <= high))]
        while todo:
            node, rows = todo.pop()
            if node < 0:
                found.append((rows, np.full(len(rows), -1 - node)))
                continue
            away = np.column_stack([distances(anchors[rows], self.points[node]), length[rows]])
            for i, child in enumerate(self.children[node]):
                if (node, i) not in self.ranges:
                    continue  # no row lies there
                least, most = self.ranges[node, i].T
                inner = np.sqrt(np.maximum(length[rows] ** 2 + least[-1] ** 2 - 2.0 * high[rows], 0))[:, None]
                outer = length[rows] ** 2 + most[-1] ** 2 - 2.0 * low[rows]
                reach, slack = np.sqrt(np.maximum(outer, 0))[:, None], 1e-6 * (1 + most)
                fits = (least - slack <= away + reach) & (most + slack >= away - reach) & (most + slack >= inner - away)
                kept = rows[fits.all(axis=1) & (outer >= -1)]
                if len(kept):
                    todo.append((child, kept))
        return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int))


def best_in_windows(
    scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, low: np.ndarray, high: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and place of each row's ``k`` highest allowed scores from low to high; ties by id."""
    i, j = np.nonzero(allowed & (scores >= low[:, None]) & (scores <= high[:, None]))
    order = np.lexsort((ids[j], -scores[i, j], i))
    i, j = i[order], j[order]
    place = np.arange(len(i)) - np.searchsorted(i, i)
    return i[place < k], j[place < k], place[place < k]


def numbers(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """A column of arrays of equal length."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


class VectorIndex:
    """All vectors of a table by leaf of a hyperplane tree."""

    def __init__(self, vectors: DataFrame, scale: float = SCALE):
        rows = saved(vectors)
        count, size = rows.agg(F.count("*"), F.max(F.size("embedding"))).first()
        self.scale, self.size = scale, max(1, size or 1)
        self.block = max(1, BLOCK_VALUES // self.size)
        sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(self.block).toArrow()
        self.sample_ids, self.sample_labels = (sample.column(c).to_numpy() for c in ("vec_id", "label"))
        self.sample = scaled(sample.column("embedding"), self.size, scale)
        self.tree = HyperplaneTree(self.sample, min(MOST_LEAVES, max(FAN_OUT, count // LEAF_ROWS)))
        tree, width = self.tree, self.size

        @F.arrow_udf("int")
        def leaf(embedding: pa.Array) -> pa.Array:
            return pa.array(tree.leaf_of(scaled(embedding, width, scale)))

        def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = list(tree.measure(scaled(batch.column("embedding"), width, scale)))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["node", "child", "point", "low", "high"])

        # Sorted by leaf, so a task measures few subtrees.
        self.rows = saved(rows.withColumn("leaf", leaf("embedding")).repartitionByRange("leaf", "vec_id"))
        measured = self.rows.select("embedding").mapInArrow(measure, "node long, child long, point long, low double, high double")
        ranges = measured.groupBy("node", "child", "point").agg(F.min("low"), F.max("high"))
        self.tree.learn_ranges(map(tuple, ranges.collect()))  # as many as the tree has split points, times their siblings

    def search(self, requests: DataFrame, same_label: bool, k: int, windows: int) -> DataFrame:
        """The ``k`` best rows in each window of ``requests(vec_id, label, embedding,
        low, high)``, whose last two hold one bound for each window: anchor_id,
        window (from 0), vec_id, score and rank."""
        tree, size, scale = self.tree, self.size, self.scale
        sample, sample_ids, sample_labels = self.sample, self.sample_ids, self.sample_labels

        def permitted(ids: np.ndarray, labels: np.ndarray, other_ids: np.ndarray, other_labels: np.ndarray) -> np.ndarray:
            return ((labels[:, None] == other_labels) == same_label) & (ids[:, None] != other_ids)

        def route(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, 256):
                    part = batch.slice(at, 256)
                    ids, labels = (part.column(c).to_numpy() for c in ("vec_id", "label"))
                    low, high = (numbers(part.column(c), windows).copy() for c in ("low", "high"))
                    anchors = scaled(part.column("embedding"), size, scale)
                    scores, allowed = anchors @ sample.T, permitted(ids, labels, sample_ids, sample_labels)
                    for w in range(windows):  # the sample's k-th best score is a lower bound
                        i, j, place = best_in_windows(scores, allowed, sample_ids, low[:, w], high[:, w], k)
                        low[i[place == k - 1], w] = scores[i, j][place == k - 1]
                    open_window = low <= high
                    who, leaf = tree.visits(
                        anchors, np.where(open_window, low, OPEN).min(axis=1), np.where(open_window, high, -OPEN).max(axis=1)
                    )
                    sent = part.set_column(part.schema.get_field_index("low"), "low", pa.array(list(low), pa.list_(pa.int64())))
                    yield sent.take(pa.array(who)).append_column("leaf", pa.array(leaf, pa.int32()))

        def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in whole_cells(batches):
                asks = table.column("low").is_valid().to_numpy()
                ids, labels = (table.column(c).to_numpy() for c in ("vec_id", "label"))
                found = []
                for first, last in spans(table.column("cell").to_numpy()):
                    members, anchors = (first + np.flatnonzero(asks[first:last] == side) for side in (False, True))
                    rows = scaled(table.column("embedding").take(pa.array(members)), size, scale)
                    for at in range(0, len(anchors), 256):
                        own = anchors[at : at + 256]
                        part = table.take(pa.array(own))
                        low, high = (numbers(part.column(c), windows) for c in ("low", "high"))
                        scores = scaled(part.column("embedding"), size, scale) @ rows.T
                        allowed = permitted(ids[own], labels[own], ids[members], labels[members])
                        for w in range(windows):
                            i, j, _ = best_in_windows(scores, allowed, ids[members], low[:, w], high[:, w], k)
                            found.append((ids[own[i]], np.full(len(i), w), ids[members[j]], scores[i, j].astype(np.int64)))
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(c)) for c in zip(*found)], ["anchor_id", "window", "vec_id", "score"]
                    )

        columns = "vec_id long, label long, embedding array<float>, low array<long>, high array<long>"
        asked = saved(requests.mapInArrow(route, f"{columns}, leaf int"))
        row_blocks = self.rows.groupBy("leaf").agg(F.ceil(F.count("*") / self.block).alias("row_blocks"))
        anchor_blocks = asked.groupBy("leaf").agg(F.ceil(F.count("*") / ANCHOR_BLOCK).alias("anchor_blocks"))
        blocks = F.broadcast(row_blocks.join(anchor_blocks, "leaf"))  # at most MOST_LEAVES rows

        def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
            """Each row in one block of its own side, against all blocks of the other."""
            return df.join(blocks, "leaf").withColumn(own, F.pmod(F.xxhash64("vec_id"), own)).withColumn(
                other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))
            ).withColumn("cell", F.xxhash64("leaf", "row_blocks", "anchor_blocks"))

        empty = F.lit(None).cast("array<long>")
        members = dealt(self.rows, "row_blocks", "anchor_blocks").withColumn("low", empty).withColumn("high", empty)
        sides = ["cell", "vec_id", "label", "embedding", "low", "high"]
        both = members.select(*sides).union(dealt(asked, "anchor_blocks", "row_blocks").select(*sides))
        hits = by_cell(both).mapInArrow(compare, "anchor_id long, window long, vec_id long, score long")
        return top_k_per_group(hits, ["anchor_id", "window"], [F.col("score").desc(), F.col("vec_id").asc()], k, ["vec_id"])


def mine_hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3,
    least_percent: int = 50, most_percent: int = 95, scale: float = SCALE,
) -> DataFrame:
    """For each anchor among ``vectors(vec_id, embedding, label)`` and each of its
    ``positives`` best rows of the same label: the ``negatives`` best rows of other
    labels that score from ``least_percent`` to ``most_percent`` of the positive."""
    usable = F.expr("forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    row = F.struct(F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<float>").alias("embedding"))
    chosen = vectors.where(usable & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    index = VectorIndex(
        chosen.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(row).alias("row")).select("vec_id", "row.*"), scale
    )
    asking = index.rows.where(anchors).select("vec_id", "label", "embedding")
    whole = [F.array(F.lit(bound)).alias(name) for bound, name in ((-OPEN, "low"), (OPEN, "high"))]
    best = saved(
        index.search(asking.select("*", *whole), True, positives, 1)
        .select("anchor_id", (F.col("rank") - 1).cast("long").alias("window"), F.col("vec_id").alias("positive_id"),
                F.col("score").alias("positive_score"))
    )

    def bounds(percent: int, rounding: str, closed: int) -> Column:
        """One bound for each positive; a missing one has an empty window."""
        bound = F.expr(f"{rounding}({percent} * positive_score / 100.0)").cast("long")
        return F.array(*[F.coalesce(F.max(F.when(F.col("window") == w, bound)), F.lit(closed)) for w in range(positives)])

    windows = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        bounds(least_percent, "ceil", 1).alias("low"), bounds(most_percent, "floor", 0).alias("high")
    )
    found = index.search(asking.join(windows, "vec_id"), False, negatives, positives)
    return found.join(best, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )
