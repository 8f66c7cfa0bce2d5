"""Nearest vectors by inverted lists and an adaptive scan of their dimensions.

Every vector belongs to the list of its nearest centre; a query probes the lists
nearest to it.  How many is measured on the table itself: some vectors are compared with
all others, and so many lists are probed as hold nearly all of their neighbours.  Vectors are rotated at random, so any block of columns is a fair sample
of a distance.  A list is scanned block by block, and a candidate is given up as soon
as its partial distance makes it unlikely, by a test, to be nearer than the best so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import stored

#: Vectors that the centres are fitted on, at most; lists, at most; vectors in a list, about.
SAMPLE_ROWS, MOST_LISTS, LIST_ROWS = 16_384, 4096, 400
#: Share of the true neighbours that the probed lists hold, and vectors it is measured with.
RECALL, HELD_OUT = 0.97, 256
#: Vectors that are scanned at a time, about; small lists share a chunk, large ones are split.
CHUNK_ROWS = 10_000
_COLUMNS, _DOUBT = 16, 2.1


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` as doubles, without null keys and vectors that are null, empty,
    zero, or hold a null or a number that isn't finite."""
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return vectors.where(F.col(key).isNotNull() & finite & F.exists(values, lambda x: x != 0)) \
        .select(F.col(key).alias("id"), values.alias("vector"))


def fit_centres(sample: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """K-means; centres without vectors are left out."""
    sample = np.unique(sample, axis=0)
    rng = np.random.default_rng(5)
    centres = sample[rng.choice(len(sample), min(lists, len(sample)), replace=False)]
    for _ in range(rounds):
        own = nearest(sample, centres, 1)[:, 0]
        count = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, sample)
        centres = sums[count > 0] / count[count > 0, None]
    return centres


def nearest(vectors: np.ndarray, centres: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` centres nearest to each vector, nearest first."""
    out = [np.argsort((centres**2).sum(axis=1) - 2 * part @ centres.T, axis=1, kind="stable")[:, :n]
           for part in np.array_split(vectors, max(1, len(vectors) // 2048))]
    return np.concatenate(out)


def scan(query: np.ndarray, vectors: np.ndarray, ids: np.ndarray, turned: np.ndarray,
         turned_query: np.ndarray, k: int, live: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` nearest of ``vectors`` at ``live``, ties by id; ``turned`` are their rotated forms."""
    def exact(at: np.ndarray) -> np.ndarray:
        return np.sqrt(((vectors[at] - query)**2).sum(axis=1))

    size = turned.shape[1]
    partial = np.zeros(len(live))
    limit = np.inf
    for low in range(0, size, _COLUMNS):
        if len(live) <= k:
            break
        high = min(low + _COLUMNS, size)
        partial = partial + ((turned[live, low:high] - turned_query[low:high])**2).sum(axis=1)
        if low == 0:  # the best by the first block set the limit
            first = np.argpartition(partial, min(2 * k, len(live)) - 1)[:2 * k]
            limit = np.sort(exact(live[first]))[k - 1]**2 if len(first) >= k else np.inf
        doubt = (1 + _DOUBT / np.sqrt(high))**2 if high < size else 1 + 1e-5
        stays = partial <= limit * high / size * doubt + 1e-9
        live, partial = live[stays], partial[stays]
    distance = exact(live)
    order = np.lexsort((ids[live], distance))[:k]
    return ids[live][order], distance[order]


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, size)


def probes_needed(filed: DataFrame, held_out: list, centres: np.ndarray, k: int, recall: float) -> int:
    """How many lists hold the share ``recall`` of the ``k`` nearest neighbours of ``held_out``.

    Those are found among all vectors in ``filed``.  Without any, all lists are needed."""
    if not held_out:
        return len(centres)
    own, queries = np.array([r["id"] for r in held_out]), np.array([r["vector"] for r in held_out])
    sent = filed.sparkSession.sparkContext.broadcast((own, queries))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, queries = sent.value
        distance, lists = np.full((len(own), k), np.inf), np.zeros((len(own), k), np.int32)
        for batch in batches:
            values = _matrix(batch.column("vector"), queries.shape[1])
            new = (values**2).sum(axis=1) - 2 * queries @ values.T
            new[own[:, None] == batch.column("id").to_numpy()] = np.inf
            distance = np.hstack([distance, new])
            lists = np.hstack([lists, np.broadcast_to(batch.column("list").to_numpy(), new.shape)])
            first = np.argpartition(distance, k - 1, axis=1)[:, :k]
            distance, lists = (np.take_along_axis(x, first, axis=1) for x in (distance, lists))
        query, at = np.nonzero(np.isfinite(distance))
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(distance[query, at]), pa.array(lists[query, at])],
                                         ["query", "distance", "list"])

    place = F.row_number().over(Window.partitionBy("query").orderBy("distance", "list"))
    near = filed.select("id", "vector", "list").mapInArrow(best, "query long, distance double, list int") \
        .withColumn("place", place).where(F.col("place") <= k).select("query", "list").collect()
    if not near:
        return len(centres)
    rank = np.argsort(nearest(queries, centres, len(centres)), axis=1)
    ranks = np.sort([rank[r["query"], r["list"]] for r in near])
    return int(ranks[int(np.ceil(recall * len(ranks))) - 1]) + 1


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int = 10, key: str = "vec_id",
                       vector: str = "embedding", recall: float = RECALL) -> DataFrame:
    """Return ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean distance.

    Queries are the rows for which the SQL condition ``is_query`` on ``id`` holds; rows
    with a query's own id are no candidates for it.  Only vectors as long as most of the
    sample take part.  Rows that repeat in id and vector count once.
    """
    spark = vectors.sparkSession
    rows = stored(usable(vectors, key, vector).distinct(), "vectors")
    total = rows.count()
    sample = [r["vector"] for r in rows.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).select("vector").collect()]
    shape = "query_id long, rank int, vec_id long, score double"
    if not sample:
        return spark.createDataFrame([], shape)
    size = int(np.bincount([len(v) for v in sample]).argmax())
    rows = rows.where(F.size("vector") == size)
    centres = fit_centres(np.array([v for v in sample if len(v) == size]),
                          min(MOST_LISTS, max(1, total // LIST_ROWS)))
    turn = np.linalg.qr(np.random.default_rng(3).normal(size=(size, size)))[0]
    held = spark.sparkContext.broadcast((centres, turn))

    def file(column: pa.Array) -> pa.Array:
        return pa.array(nearest(_matrix(column, size), held.value[0], 1)[:, 0].astype(np.int32))

    filed = stored(rows.withColumn("list", F.arrow_udf(file, "int").asNondeterministic()("vector")), "vector-lists")
    # The last by hash: in larger tables, the centres were fitted without them.
    held_out = rows.where(~F.coalesce(F.expr(is_query), F.lit(False))).orderBy(F.xxhash64("id").desc()) \
        .limit(HELD_OUT).collect()
    probes = probes_needed(filed, held_out, centres, k, recall)

    # One row for each list: at most MOST_LISTS.
    count = np.zeros(len(centres), np.int64)
    for r in filed.groupBy("list").count().collect():
        count[r["list"]] = r["count"]
    shelf, parts = (np.cumsum(count) - count) // CHUNK_ROWS, np.maximum(1, -(-count // CHUNK_ROWS))
    places = spark.createDataFrame([(i, int(a), int(b)) for i, (a, b) in enumerate(zip(shelf, parts))],
                                   "list int, shelf long, parts long")

    def reach(column: pa.Array) -> pa.Array:
        out = []
        for lists in np.sort(nearest(_matrix(column, size), held.value[0], probes), axis=1):
            row = []
            for some in np.split(lists, np.flatnonzero(np.diff(shelf[lists])) + 1):
                row += [{"shelf": shelf[some[0]], "part": part, "lists": some[parts[some] > part].astype(np.int32)}
                        for part in range(parts[some].max())]
            out.append(row)
        return pa.array(out, pa.list_(pa.struct([("shelf", pa.int64()), ("part", pa.int64()),
                                                 ("lists", pa.list_(pa.int32()))])))

    reached = F.arrow_udf(reach, "array<struct<shelf:long,part:long,lists:array<int>>>").asNondeterministic()
    asked = rows.where(is_query).withColumn("at", F.explode(reached("vector"))) \
        .select("at.shelf", "at.part", "id", "vector", F.lit(-1).alias("list"), "at.lists")
    found = filed.join(F.broadcast(places), "list").select(
        "shelf", F.pmod(F.xxhash64("id"), F.col("parts")).alias("part"), "id", "vector", "list",
        F.lit(None).cast("array<int>").alias("lists"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Hold the vectors of a chunk, which come first, and scan them for each query."""
        now, chunk, table = None, [], None
        for batch in batches:
            values, ids, own = _matrix(batch.column("vector"), size), batch.column("id").to_numpy(), \
                batch.column("list").to_numpy()
            place = np.stack([batch.column("shelf").to_numpy(), batch.column("part").to_numpy(), own < 0])
            edges = [0, *(np.flatnonzero((np.diff(place) != 0).any(axis=0)) + 1), len(ids)]
            out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
            for a, b in zip(edges, edges[1:]):
                if now != tuple(place[:2, a]):
                    now, chunk, table = tuple(place[:2, a]), [], None
                if own[a] >= 0:
                    chunk.append((own[a:b].copy(), ids[a:b].copy(), values[a:b].copy()))
                    continue
                if not chunk:
                    continue
                if table is None:
                    of, names, points = (np.concatenate(x) for x in zip(*chunk))
                    order = np.argsort(of, kind="stable")
                    table = of[order], names[order], points[order], points[order] @ held.value[1]
                of, names, points, turned = table
                for i in range(a, b):
                    lists = batch.column("lists")[i].values.to_numpy()
                    live = np.concatenate([np.arange(x, y) for x, y in zip(
                        np.searchsorted(of, lists), np.searchsorted(of, lists, "right"))])
                    near, distance = scan(values[i], points, names, turned, values[i] @ held.value[1], k + 1, live)
                    other = near != ids[i]
                    near, distance = near[other][:k], distance[other][:k]
                    out.append((np.full(len(near), ids[i]), near, distance))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)],
                                             ["query_id", "vec_id", "score"])

    near = found.unionByName(asked).repartition("shelf", "part") \
        .sortWithinPartitions("shelf", "part", F.col("list") < 0) \
        .mapInArrow(search, "query_id long, vec_id long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.distinct().withColumn("rank", place).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
