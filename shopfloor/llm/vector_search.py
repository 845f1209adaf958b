"""Exact top-k search by inner product over M-trees.

Vectors get one more component that makes them all equally long; then the nearest vectors
are those with the highest inner product, and metric pruning applies. Spark deals the
vectors to trees by their nearest routing vector (a full one is split over several trees),
and each tree is built and searched in one task.

A tree's nodes are pages of entries. An inner entry has a centre, a covering radius and its
distance from the page's own centre (its parent); a leaf entry is a vector with its
distance from the parent. A search takes the page that may hold the best vector first. It
knows the query's distance from the parent, so by the triangle inequality most entries are
passed over without computing theirs, and it stops when no page can better the k-th best.

Queries first search the tree they belong to. Their k-th best score then rules out most
other trees by centre and radius; only the rest are searched.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.llm.common import share_of, stored, table

TREE_ROWS = 10_000
PAGE = 128
QUERY_BLOCK = 256
SCALE = 256
# Relative slack for rounding in distances; scores themselves are whole numbers.
SLACK = 1e-9


def distances(points: np.ndarray, to: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - to) ** 2).sum(1))


class Tree:
    """An M-tree over ``points`` (whole numbers and the evening component) and their ids."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        self.pages: list[tuple] = []
        self.ids, self.points = ids, points
        self.centre = points.mean(0)
        self.root = self._page(np.arange(len(ids)), self.centre, np.random.default_rng(0))
        self.radius = float(distances(points, self.centre).max(initial=0))

    def dump(self) -> bytes:
        return pickle.dumps(vars(self))

    @classmethod
    def load(cls, data: bytes) -> Tree:
        tree = cls.__new__(cls)
        vars(tree).update(pickle.loads(data))
        return tree

    def _page(self, rows: np.ndarray, parent: np.ndarray, rng: np.random.Generator) -> int:
        if len(rows) <= PAGE:
            order = np.argsort(self.ids[rows], kind="stable")
            self.pages.append((True, rows[order], distances(self.points[rows[order]], parent)))
            return len(self.pages) - 1
        seeds = self.points[rng.choice(rows, min(PAGE, -(-len(rows) // PAGE) + 1), replace=False)]
        near = (-2 * self.points[rows] @ seeds.T + (seeds ** 2).sum(1)).argmin(1)
        groups = [rows[near == i] for i in np.unique(near)]
        if len(groups) == 1:  # equal vectors cannot be told apart
            groups = np.array_split(rows, -(-len(rows) // max(PAGE, len(rows) // PAGE)))
        centres = np.array([self.points[g].mean(0) for g in groups])
        radii = np.array([distances(self.points[g], c).max() for g, c in zip(groups, centres)])
        children = np.array([self._page(g, c, rng) for g, c in zip(groups, centres)])
        self.pages.append((False, children, distances(centres, parent), centres, radii))
        return len(self.pages) - 1

    def search(self, query_id: int, query: np.ndarray, k: int, least: float) -> list[tuple[int, int]]:
        """The best (score, id) with score >= ``least``, by falling score and rising id; the
        query's own id is passed over."""
        longest = float((self.points[0] ** 2).sum() + (query ** 2).sum()) if len(self.ids) else 0.0
        best: list[tuple[int, int]] = []  # heap of (score, -id), the worst first

        def reach() -> float:
            """Largest distance at which a vector can still be among the best."""
            score = max(least, best[0][0]) if len(best) == k else least
            return float(np.sqrt(max(longest - 2 * score, 0) + SLACK * longest)) if score > -np.inf else np.inf

        start = float(distances(self.centre[None], query)[0])
        queue = [(max(start - self.radius, 0), self.root, start)]
        while queue:
            nearest, page, from_parent = heapq.heappop(queue)
            limit = reach()
            if nearest > limit:
                break
            leaf, entries, parent_distance, *inner = self.pages[page]
            slack = SLACK * (from_parent + 1)
            if leaf:
                rows = entries[np.abs(parent_distance - from_parent) <= limit + slack]
                scores = np.rint(self.points[rows, :-1] @ query[:-1]).astype(np.int64)
                floor = max(least, best[0][0]) if len(best) == k else least
                for i in np.nonzero(scores >= floor)[0]:
                    entry = (int(scores[i]), -int(self.ids[rows[i]]))
                    if entry[1] == -query_id:
                        continue
                    if len(best) < k:
                        heapq.heappush(best, entry)
                    elif entry > best[0]:
                        heapq.heapreplace(best, entry)
                continue
            centres, radii = inner
            open_ = np.nonzero(np.abs(parent_distance - from_parent) - radii <= limit + slack)[0]
            far = distances(centres[open_], query)
            for i, d in zip(open_, far):
                if d - radii[i] <= limit + slack:
                    heapq.heappush(queue, (max(float(d - radii[i]) - slack, 0), int(entries[i]), float(d)))
        return [(score, -negative) for score, negative in sorted(best, reverse=True)]


def unpack(packed, width: int, evened_to: float | None = None) -> np.ndarray:
    """Vectors of whole numbers with the component that makes them ``evened_to`` long
    (squared); 0 for queries. Shorter vectors are filled with zeros."""
    points = np.zeros((len(packed), width + 1))
    for i, v in enumerate(packed):
        values = np.frombuffer(v, "<i8")
        points[i, :len(values)] = values
    if evened_to is not None:
        points[:, -1] = np.sqrt(np.maximum(evened_to - (points ** 2).sum(1), 0))
    return points


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id, packed, width, norm: components times ``scale``, rounded down. Vectors that
    are null or hold a null or non-finite component are left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = [np.floor(scale * np.array(v, np.float64)).astype("<i8") for v in batch.column("v").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array([w.tobytes() for w in whole], pa.binary()),
                 pa.array(list(map(len, whole)), pa.int32()), pa.array([float((w.astype(float) ** 2).sum()) for w in whole], pa.float64())],
                names=["vec_id", "packed", "width", "norm"])

    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v")) \
        .filter(F.col("vec_id").isNotNull() & F.col("v").isNotNull()).filter(F.coalesce(finite, F.lit(False))) \
        .mapInArrow(run, "vec_id long, packed binary, width int, norm double")


def _searched(blocks: DataFrame, trees: DataFrame, width: int, k: int) -> DataFrame:
    """Search each tree for the queries that name it: query_id, vec_id, score."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                tree = Tree.load(batch.column("pages")[row].as_py())
                queries = batch.column("queries")[row].as_py()
                points = unpack([q["packed"] for q in queries], width)
                found = [(q["vec_id"], i, score) for q, point in zip(queries, points)
                         for score, i in tree.search(q["vec_id"], point, k, q["least"])]
                columns = zip(*found) if found else ([], [], [])
                yield pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in columns],
                                                 names=["query_id", "vec_id", "score"])

    return blocks.join(trees.select("tree", "pages"), "tree").select("queries", "pages") \
        .mapInArrow(run, "query_id long, vec_id long, score long")


def _blocks(queries: DataFrame, per_tree: int) -> DataFrame:
    """Queries (tree, vec_id, packed, least) in groups of about QUERY_BLOCK for each tree."""
    block = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, -(-per_tree // QUERY_BLOCK))))
    return queries.groupBy("tree", block.alias("block")) \
        .agg(F.collect_list(F.struct("vec_id", "packed", "least")).alias("queries"))


def nearest_vectors(vectors: DataFrame, every: int = 50, k: int = 5, scale: int = SCALE,
                    tree_rows: int = TREE_ROWS) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors: query_id, rank
    (from 1), vec_id, score; ties go to the smaller vec_id.

    ``vectors`` has vec_id and embedding; queries are the rows whose vec_id is divisible by
    ``every``. Rows with the query's own vec_id are not candidates. Vectors that are null or
    hold null or non-finite components take no part; shorter ones count as filled with zeros.
    """
    spark = vectors.sparkSession
    rows = stored(whole_vectors(vectors, scale))
    count, width, longest = rows.agg(F.count("*"), F.max("width"), F.max("norm")).first()
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    routing = rows.orderBy(share_of("vec_id"), "vec_id").limit(-(-count // tree_rows)).select("packed").collect()
    routes = unpack([r["packed"] for r in routing], width, longest)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = unpack(batch.column("packed").to_pylist(), width, longest)
            route = ((routes ** 2).sum(1) - 2 * points @ routes.T).argmin(1)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("packed"), pa.array(route)],
                                             names=["vec_id", "packed", "route"])

    dealt = rows.select("vec_id", "packed").mapInArrow(deal, "vec_id long, packed binary, route long")
    sizes = dict(dealt.groupBy("route").count().collect())
    splits = F.try_element_at(F.create_map(*[F.lit(int(x)) for r, n in sizes.items() for x in (r, -(-n // tree_rows))]),
                              F.col("route").cast("int"))
    dealt = stored(dealt.withColumn("tree", F.col("route") * (1 << 32) + F.pmod(F.xxhash64("vec_id", "packed"), splits)))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        tree = Tree(group["vec_id"].to_numpy(), unpack(group["packed"], width, longest))
        return pd.DataFrame({"tree": group["tree"].iloc[:1], "centre": [tree.centre.tolist()],
                             "radius": [tree.radius], "pages": [tree.dump()]})

    trees = stored(dealt.groupBy("tree").applyInPandas(build, "tree long, centre array<double>, radius double, pages binary"))
    queries = dealt.filter(F.col("vec_id") % every == 0).select("tree", "vec_id", "packed").distinct()
    at_home = queries.withColumn("least", F.lit(float("-inf")))
    first = stored(_searched(_blocks(at_home, tree_rows // every), trees, width, k))
    kth = first.groupBy("query_id").agg(F.min("score").alias("low"), F.count("*").alias("n"))
    asking = queries.join(kth, F.col("vec_id") == F.col("query_id"), "left").select(
        "tree", "vec_id", "packed", F.when(F.col("n") >= k, F.col("low").cast("double"))
        .otherwise(float("-inf")).alias("least"))
    outline = trees.select("tree", "centre", "radius").toPandas()
    numbers, centres = outline["tree"].to_numpy(), np.array(outline["centre"].tolist())
    radii = outline["radius"].to_numpy()

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = unpack(batch.column("packed").to_pylist(), width)
            home, least = batch.column("tree").to_numpy(), batch.column("least").to_numpy()
            for i, point in enumerate(points):
                length = longest + (point ** 2).sum()
                reach = np.sqrt(np.maximum(length * (1 + SLACK) - 2 * least[i], 0))
                others = numbers[(distances(centres, point) - radii <= reach * (1 + SLACK)) & (numbers != home[i])]
                row = batch.slice(i, 1).take(pa.array(np.zeros(len(others), np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(others, pa.int64()), *row.columns[1:]], names=row.schema.names)

    away = asking.mapInArrow(visit, "tree long, vec_id long, packed binary, least double")
    found = first.unionByName(_searched(_blocks(away, -(-count // every)), trees, width, k))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all."""
    return nearest_vectors(table(spark, data_dir, "embeddings"))
