"""Hard negatives for contrastive training, found with packed R-trees over embeddings.

For an anchor and one of its positives (a near row of the same label), hard negatives are
rows of other labels that score high, but not so high that they may be mislabelled. A score
is an inner product. All rows are dealt into parts of bounded size and the anchors into
blocks; wherever a part meets a block, the part's rows are packed into an R-tree. Minimum bounding boxes
bound the scores inside them, so a best-first search leaves out boxes that cannot matter.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a leaf and children of an inner box.
LEAF, CHILDREN = 256, 8
#: Rows of a tree and anchors that search it together.
PART, BLOCK = 8192, 4096


def pack(points: np.ndarray, leaf: int = LEAF) -> list[np.ndarray]:
    """Sort-tile-recursive packing: row numbers of each leaf, tiled along the coordinates that vary most."""
    pages = math.ceil(len(points) / leaf)
    axes = np.argsort(-points.astype(float).var(axis=0), kind="stable")[: max(1, pages.bit_length() - 1)]

    def tile(rows: np.ndarray, axes: np.ndarray) -> list[np.ndarray]:
        pages = math.ceil(len(rows) / leaf)
        if pages <= 1 or not len(axes):
            return [rows[i : i + leaf] for i in range(0, len(rows), leaf)]
        slabs = math.ceil(pages ** (1 / len(axes)) - 1e-9)
        rows = rows[np.argsort(points[rows, axes[0]], kind="stable")]
        size = math.ceil(pages / slabs) * leaf
        return [page for i in range(0, len(rows), size) for page in tile(rows[i : i + size], axes[1:])]

    return tile(np.arange(len(points)), axes)


class BoxTree:
    """An R-tree in flat arrays: boxes from the leaves to the root, each with its rows or its children."""

    def __init__(self, points: np.ndarray, leaf: int = LEAF):
        self.points = points
        self.members = pack(points, leaf)
        self.leaves = len(self.members)
        low = [points[rows].min(axis=0) for rows in self.members]
        high = [points[rows].max(axis=0) for rows in self.members]
        level = range(self.leaves)
        while len(level) > 1:
            groups = [list(level[i : i + CHILDREN]) for i in range(0, len(level), CHILDREN)]
            low += [np.min([low[i] for i in group], axis=0) for group in groups]
            high += [np.max([high[i] for i in group], axis=0) for group in groups]
            self.members += groups
            level = range(len(low) - len(groups), len(low))
        self.low, self.high = np.array(low), np.array(high)

    def intervals(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and highest possible inner product of each anchor with a point of each box."""
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        return up @ self.low.T + down @ self.high.T, up @ self.high.T + down @ self.low.T


class Search:
    """The searches of one anchor in one tree; scores of a leaf are computed once."""

    def __init__(self, tree: BoxTree, ids: np.ndarray, anchor: np.ndarray, least: np.ndarray, most: np.ndarray):
        self.tree, self.ids, self.anchor = tree, ids, anchor
        self.least, self.most = least.tolist(), most.tolist()
        self.scores: dict[int, np.ndarray] = {}

    def best(self, allowed: np.ndarray, k: int, floor: float = -math.inf, ceiling: float = math.inf) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and scores of the first ``k`` allowed rows that score from ``floor`` to ``ceiling``.

        Higher scores come first, then smaller ids. A box is left out if all its scores lie outside the
        limits or strictly below the k-th score found so far; on a tie it may hold a smaller id.
        """
        tree, least, most = self.tree, self.least, self.most
        rows, scores = np.zeros(0, np.int64), np.zeros(0, tree.points.dtype)
        queue = [(-min(most[-1], ceiling), len(most) - 1)]
        while queue:
            bound, box = heapq.heappop(queue)
            if -bound < floor:
                break
            if box >= tree.leaves:
                for child in tree.members[box]:
                    if least[child] <= ceiling and most[child] >= floor:
                        heapq.heappush(queue, (-min(most[child], ceiling), child))
                continue
            members = tree.members[box]
            if box not in self.scores:
                self.scores[box] = tree.points[members] @ self.anchor
            found = self.scores[box]
            hits = np.flatnonzero(allowed[members] & (found >= floor) & (found <= ceiling))
            if not len(hits):
                continue
            rows, scores = np.r_[rows, members[hits]], np.r_[scores, found[hits]]
            if len(rows) >= k:
                first = np.lexsort((self.ids[rows], -scores))[:k]
                rows, scores = rows[first], scores[first]
                floor = max(floor, scores[-1])
        first = np.lexsort((self.ids[rows], -scores))
        return rows[first], scores[first]


def _points(*vectors: pd.Series) -> list[np.ndarray]:
    """The vectors as matrices of one width, filled up with zeros; floating-point numbers where their sums are exact."""
    width = max((len(v) for series in vectors for v in series), default=0) or 1
    matrices = []
    for series in vectors:
        out = np.zeros((len(series), width), np.int64)
        for row, vector in zip(out, series):
            row[: len(vector)] = vector
        matrices.append(out)
    largest = [float(np.abs(m.astype(float)).max(initial=0)) for m in matrices]
    exact = largest[0] * largest[-1] * width < 2**53
    return [m.astype(float) for m in matrices] if exact else matrices


def _grid(rows: DataFrame, anchors: DataFrame, search, schema: str, n_parts: int, n_blocks: int) -> DataFrame:
    """Apply ``search`` (rows, anchors) wherever a part of the rows meets a block of the anchors."""
    part, block = F.pmod(F.xxhash64("id"), F.lit(n_parts)).cast("int"), F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = rows.select("*", part.alias("part"), every(n_blocks).alias("block")).groupBy("part", "block")
    right = anchors.select("*", block.alias("block"), every(n_parts).alias("part")).groupBy("part", "block")
    return left.cogroup(right).applyInPandas(search, schema)


def _near_positives(k: int):
    def search(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(anchors):
            points, queries = _points(rows["vector"], anchors["vector"])
            ids, labels, tree = rows["id"].to_numpy(), rows["label"].to_numpy(), BoxTree(points)
            for anchor, label, query, least, most in zip(anchors["id"], anchors["label"], queries, *tree.intervals(queries)):
                near, scores = Search(tree, ids, query, least, most).best((labels == label) & (ids != anchor), k)
                found += [(anchor, ids[i], int(score)) for i, score in zip(near, scores)]
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score"])

    return search


def _negatives_between(k: int, least_percent: int, most_percent: int):
    def search(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(anchors):
            points, queries = _points(rows["vector"], anchors["vector"])
            ids, labels, tree = rows["id"].to_numpy(), rows["label"].to_numpy(), BoxTree(points)
            for anchor, label, query, positives, low, high in zip(
                anchors["id"], anchors["label"], queries, anchors["positives"], *tree.intervals(queries)
            ):
                searches, others = Search(tree, ids, query, low, high), labels != label
                for positive in positives:
                    score = int(positive["score"])
                    near, scores = searches.best(others, k, -(-least_percent * score // 100), most_percent * score // 100)
                    found += [(anchor, positive["id"], score, ids[i], int(s)) for i, s in zip(near, scores)]
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    return search


def whole_vectors(vectors: DataFrame, id_col: str, label_col: str, vector_col: str, scale: int) -> DataFrame:
    """id, label and the components times ``scale``, rounded down, of rows where nothing is null, NaN or infinite."""
    component = F.col(vector_col).cast("array<double>")
    usable = F.forall(component, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & usable).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.transform(component, lambda x: F.floor(x * scale).cast("long")).alias("vector")
    )


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
    n_positives: int = 5, n_negatives: int = 10, least_percent: int = 30, most_percent: int = 90, scale: int = 256,
    part: int = PART, block: int = BLOCK,
) -> DataFrame:
    """The hardest usable negatives for every anchor and each of its nearest positives.

    Anchors are the rows where ``is_anchor`` (a condition on the id column) holds; all rows are searched. Scores are inner
    products of components times ``scale``, rounded down. Positives are the ``n_positives`` best other rows of the anchor's label,
    negatives the ``n_negatives`` best rows of other labels that score from ``least_percent`` to ``most_percent`` of the positive;
    ties go to smaller ids. Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.

    Rows with a null id, label, vector or component, or one that is not finite, take no part. Shorter vectors are filled up with
    zeros. Repeated rows count as often as they occur, but a repeated positive is used once, and an id that repeats among the
    anchors is searched once, with its smallest label and vector. Without rows, anchors or positives the result is empty. Scores must fit a long integer.
    """
    rows = whole_vectors(vectors, id_col, label_col, vector_col, scale)
    anchors = (
        whole_vectors(vectors.where(is_anchor), id_col, label_col, vector_col, scale)
        .groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.label", "row.vector")
    )
    size = vectors.agg(F.count("*").alias("rows"), F.count_if(is_anchor).alias("anchors")).first()
    cells = max(1, math.ceil(size["rows"] / part)), max(1, math.ceil(size["anchors"] / block))
    id_type = rows.schema["id"].dataType.simpleString()

    schema = f"anchor_id {id_type}, positive_id {id_type}, positive_score long"
    nearest = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    positives = (
        _grid(rows, anchors, _near_positives(n_positives), schema, *cells)
        .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= n_positives)
        .groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives"))
    )
    hardest = Window.partitionBy("anchor_id", "positive_id", "positive_score").orderBy(F.desc("negative_score"), "negative_id")
    search = _negatives_between(n_negatives, least_percent, most_percent)
    return (
        _grid(rows, anchors.join(positives, "id"), search, f"{schema}, negative_id {id_type}, negative_score long", *cells)
        .withColumn("rank", F.row_number().over(hardest)).where(F.col("rank") <= n_negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
