"""Exact top-k search by inner product in a paged M-tree.

Vectors get one more component that gives them all the same length.  Then the
Euclidean distance orders them for any query just as the inner product does, and
being a metric it obeys the triangle inequality.

Routing vectors from a sample divide the space.  The vectors nearest to each form
pages of bounded size, and a page is cut into nodes.  A node keeps its centre, its
covering radius and its distance to the routing vector above it, and each of its
entries keeps the distance to the node's centre.  A search opens nodes in the order
of the least distance that they can hold.  The stored distances bound others from
below, so that most are never computed.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.storage import ship_code, staged

# Vectors in a page and in a node.
PAGE_ROWS = 2048
NODE_ROWS = 128
# At most so many routing vectors are sampled; all vectors are indexed.
MAX_ROUTES = 1024
# Queries that search a page in one task.
QUERY_BLOCK = 4096
SCALE = 1024


def whole_numbers(vector: Column, scale: int = SCALE) -> Column:
    """floor(scale * x) of each component; null if the vector is, or holds null or a non-finite number."""
    numbers = F.transform(vector, lambda x: x.cast("double"))
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.when(~F.exists(numbers, bad), F.transform(numbers, lambda x: F.floor(scale * x).cast("long")))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows, short ones filled up with zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def _raised(matrix: np.ndarray, square: float) -> np.ndarray:
    """Rows with one more component, so that each has the squared length ``square``."""
    rest = np.sqrt(np.maximum(square - (matrix**2).sum(1), 0))
    return np.column_stack([matrix, rest])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T, 0))


def build_nodes(page: pd.DataFrame, route: np.ndarray, width: int, square: float) -> pd.DataFrame:
    """Cut one page (vec_id, v) into nodes around some of its own vectors, evenly chosen."""
    page = page.sort_values("vec_id")
    points = _raised(_matrix(page["v"], width), square)
    centres = np.unique(points[:: max(1, NODE_ROWS)], axis=0)
    apart = _distances(points, centres)
    nearest = apart.argmin(1)
    rows = []
    for n in np.unique(nearest):
        inside = np.flatnonzero(nearest == n)
        inside = inside[np.argsort(apart[inside, n], kind="stable")]
        to_centre = apart[inside, n]
        rows.append(
            {
                "centre": centres[n],
                "radius": to_centre.max(),
                "to_route": float(np.linalg.norm(centres[n] - route)),
                "ids": page["vec_id"].to_numpy()[inside],
                "to_centre": to_centre,
                "vectors": points[inside, :width].astype("<i8").tobytes(),
            }
        )
    return pd.DataFrame(rows)


class Best:
    """The k highest scores so far, ties to smaller ids."""

    def __init__(self, k: int, floor: float):
        self.k, self.floor = k, floor
        self.scores, self.ids = np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.r_[self.scores, scores], np.r_[self.ids, ids]
        first = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[first], ids[first]
        if len(first) == self.k:
            self.floor = max(self.floor, float(self.scores[-1]))


def search_page(nodes: list[tuple], query: np.ndarray, own: int, route_distance: float, best: Best, square: float) -> None:
    """Best-first search of one page's nodes.

    A node first waits under a bound from its stored distance to the routing vector.
    When its turn comes, its true distance is computed and it waits again; when it
    comes up once more, it is opened.  The search ends when no node can hold a score
    that counts.
    """
    length = float(query @ query)
    # Rounding must never hide a score: bounds are taken a little wider.
    slack = 1e-6 * np.sqrt(length + square) + 1e-6
    reach = lambda: np.sqrt(max(length + square - 2 * best.floor, 0)) + slack if best.floor > -np.inf else np.inf
    raised = np.r_[query.astype(float), 0.0]
    waiting = [(abs(route_distance - node[2]) - node[1], i, None) for i, node in enumerate(nodes)]
    heapq.heapify(waiting)
    while waiting and waiting[0][0] <= reach():
        _, i, distance = heapq.heappop(waiting)
        centre, radius, _, ids, to_centre, vectors = nodes[i]
        if distance is None:
            distance = float(np.linalg.norm(raised - centre))
            heapq.heappush(waiting, (distance - radius, i, distance))
            continue
        low, high = np.searchsorted(to_centre, (distance - reach(), distance + reach()))
        inside = slice(low, high)
        other = ids[inside] != own
        best.add((vectors[inside] @ query)[other], ids[inside][other])


def top_inner_products(
    vectors: DataFrame, is_query: Column, k: int = 10, vec_id: str = "vec_id", embedding: str = "embedding"
) -> DataFrame:
    """The k highest inner products of every query row with all other rows.

    Works on whole numbers (see ``whole_numbers``), so scores are exact.  Returns
    query_id, rank (from 1), vec_id, score; ties go to the smaller vec_id.  Vectors
    that are null or hold null or non-finite components take no part; shorter ones
    count as filled up with zeros; a repeated row counts once; rows with the query's
    own vec_id are never its results.  An empty table gives no rows.
    """
    spark = vectors.sparkSession
    ship_code(spark)
    usable = vectors.select(
        F.col(vec_id).cast("long").alias("vec_id"),
        whole_numbers(F.col(embedding)).alias("v"),
        F.coalesce(is_query, F.lit(False)).alias("asks"),
    )
    usable = staged(usable.where("v is not null and vec_id is not null").dropDuplicates(["vec_id", "v"]), "vectors")
    norm = F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    rows, width, square, asking = usable.agg(
        F.count("*"), F.coalesce(F.max(F.size("v")), F.lit(0)), F.coalesce(F.max(norm), F.lit(0.0)), F.count_if("asks")
    ).first()
    routes = min(MAX_ROUTES, -(-rows // PAGE_ROWS))
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(max(routes, 1)).toPandas()["v"]
    centres = np.unique(_raised(_matrix(sample, width), square), axis=0)

    @F.pandas_udf("int")
    def nearest(v: pd.Series) -> pd.Series:
        return pd.Series(_distances(_raised(_matrix(v, width), square), centres).argmin(1))

    routed = staged(usable.withColumn("route", nearest("v")), "routed-vectors")
    held = {r["route"]: r["count"] for r in routed.groupBy("route").count().collect()}
    pages = [max(1, -(-held.get(i, 0) // PAGE_ROWS)) for i in range(max(len(centres), 1))]
    pages_of = F.element_at(F.array(*map(F.lit, pages)), F.col("route") + 1)

    def build(key: tuple, page: pd.DataFrame) -> pd.DataFrame:
        return build_nodes(page, centres[key[0]], width, square).assign(route=key[0], page=key[1])

    node = (
        "route int, page int, centre array<double>, radius double, to_route double, "
        "ids array<long>, to_centre array<double>, vectors binary"
    )
    paged = routed.withColumn("page", F.pmod(F.xxhash64("vec_id"), pages_of).cast("int"))
    nodes = staged(paged.select("route", "page", "vec_id", "v").groupBy("route", "page").applyInPandas(build, node), "nodes")
    radii = {r[0]: r[1] for r in nodes.groupBy("route").agg(F.max(F.col("to_route") + F.col("radius"))).collect()}
    blocks = max(1, -(-asking // QUERY_BLOCK))

    def search(key: tuple, page: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(page) and len(asked):
            opened = [
                (c, r, t, i, d, np.frombuffer(v, "<i8").reshape(-1, width))
                for c, r, t, i, d, v in zip(*(page[x] for x in ("centre", "radius", "to_route", "ids", "to_centre", "vectors")))
            ]
            queries = _matrix(asked["v"], width)
            far = _distances(np.column_stack([queries, np.zeros(len(queries))]), centres[key[0] : key[0] + 1])[:, 0]
            for own, query, distance, floor in zip(asked["query_id"], queries.astype(np.int64), far, asked["floor"]):
                best = Best(k, floor)
                search_page(opened, query, own, distance, best, square)
                found.append(pd.DataFrame({"query_id": own, "vec_id": best.ids, "score": best.scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    spread = nodes.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def searched(asked: DataFrame) -> DataFrame:
        keys = ["route", "page", "block"]
        pairs = spread.groupBy(*keys).cogroup(asked.groupBy(*keys))
        return staged(pairs.applyInPandas(search, "query_id long, vec_id long, score long"), "found")

    queries = paged.where("asks").select(
        F.col("vec_id").alias("query_id"), "v", "route", "page", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block")
    )
    # First each query's own page, for a score to beat; then all pages that may hold a better one.
    home = searched(queries.withColumn("floor", F.lit(float("-inf"))))
    floors = home.groupBy("query_id").agg(F.min("score").alias("least"), F.count("*").alias("n"))
    floors = floors.select(F.col("query_id").alias("id"), F.when(F.col("n") >= k, F.col("least").cast("double")).alias("least"))
    known = queries.join(floors, F.col("query_id") == F.col("id"), "left").withColumn(
        "floor", F.coalesce("least", F.lit(float("-inf")))
    )

    @F.pandas_udf("array<int>")
    def reachable(v: pd.Series, floor: pd.Series) -> pd.Series:
        asked = _matrix(v, width)
        length = (asked**2).sum(1)
        distance = _distances(np.column_stack([asked, np.zeros(len(asked))]), centres)
        reach = np.sqrt(np.maximum(length + square - 2 * np.maximum(floor.to_numpy(), -1e300), 0))
        cover = np.array([radii.get(i, -np.inf) for i in range(len(centres))])
        slack = 1e-6 * np.sqrt(length + square) + 1e-6
        return pd.Series([np.flatnonzero(row).astype(np.int32) for row in distance - cover <= (reach + slack)[:, None]])

    others = (
        known.select("query_id", "v", "block", "floor", F.struct("route", "page").alias("home"), F.explode(reachable("v", "floor")).alias("route"))
        .withColumn("page", F.explode(F.sequence(F.lit(0), pages_of - 1)))
        .where(F.col("home") != F.struct("route", "page"))
    )
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = home.union(searched(others)).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
