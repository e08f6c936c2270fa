"""Approximate nearest neighbours by inner product, with a neighbour graph.

NN-descent builds the graph. Vectors that fall into the same cells of random
hyperplanes make a first guess. In each round, every vector then introduces its
neighbours, and those it is a neighbour of, to each other: a join of neighbours
of neighbours. Queries walk the graph greedily, from their best neighbours so far
along the links of those, in both directions. Both go on until they find hardly anything new,
so larger tables get more rounds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopweave.session import checkpoint_root

#: Neighbours kept per vector; of them, those that are introduced to each other.
NEIGHBOURS, CLOSE = 32, 14
#: Random partitions for the first guess, and vectors in a cell of one.
PARTITIONS, CELL = 16, 1500
#: Neighbours kept per query while it searches, and those that it goes on from in one step.
BEAM, STEP = 128, 28
#: Descent and search go on until at most this share of the nearest neighbours is new.
DESCENT_SETTLED, SEARCH_SETTLED = 0.02, 0.003

_FOUND = "id long, ids array<long>, scores array<double>"


def _matrix(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = packed.to_pylist()
    return np.frombuffer(b"".join(values), np.float32).reshape(len(values), -1).astype(np.float64)


def _pack(embedding: Column) -> Column:
    """A vector as bytes; null unless all components are finite and one isn't zero."""

    @F.arrow_udf("binary")
    def pack(vectors: pa.Array) -> pa.Array:
        out = []
        for vector in vectors.to_pylist():
            usable = vector and None not in vector
            values = np.array(vector if usable else [], np.float32)
            out.append(values.tobytes() if len(values) and np.isfinite(values).all() and values.any() else None)
        return pa.array(out, pa.binary())

    return pack(embedding)


def _nearest(ids: np.ndarray, vectors: np.ndarray, keep: int) -> list[tuple[int, list[int], list[float]]]:
    """For each of a few vectors: the nearest among the others."""
    keep = min(keep, len(ids) - 1)
    if keep < 1:
        return []
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    near = np.argpartition(-scores, keep - 1, axis=1)[:, :keep]
    return list(zip(ids.tolist(), ids[near].tolist(), np.take_along_axis(scores, near, 1).tolist()))


def _rows(found: list[tuple[int, list[int], list[float]]]) -> pa.RecordBatch:
    ids, near, scores = zip(*found) if found else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array(near, pa.list_(pa.int64())), pa.array(scores, pa.list_(pa.float64()))], names=["id", "ids", "scores"]
    )


def _merged(found: DataFrame, keep: int = NEIGHBOURS) -> DataFrame:
    """One list per vector: the best of all lists found for it, nearest first, ties to the smaller id."""

    @F.arrow_udf("struct<ids: array<long>, scores: array<double>>")
    def best(ids: pa.Array, scores: pa.Array) -> pa.Array:
        out = []
        for own_ids, own_scores in zip(ids.to_pylist(), scores.to_pylist()):
            near, first = np.unique(np.array([i for part in own_ids for i in part], np.int64), return_index=True)
            score = np.array([s for part in own_scores for s in part])[first]
            order = np.lexsort((near, -score))[:keep]
            out.append({"ids": near[order], "scores": score[order]})
        return pa.array(out, pa.struct([("ids", pa.list_(pa.int64())), ("scores", pa.list_(pa.float64()))]))

    lists = found.groupBy("id").agg(F.collect_list("ids").alias("ids"), F.collect_list("scores").alias("scores"))
    return lists.select("id", best("ids", "scores").alias("m")).select("id", "m.*")


def _first_guess(nodes: DataFrame, count: int) -> DataFrame:
    """Nearest vectors within the cells of random partitions. Ranges bound every cell, however alike its vectors are."""
    bits = max(0, int(np.ceil(np.log2(max(1, count / CELL)))))

    @F.arrow_udf("array<struct<cell: long, place: double>>")
    def place(packed: pa.Array) -> pa.Array:
        vectors = _matrix(packed)
        planes = np.random.default_rng(0).standard_normal((PARTITIONS, bits + 1, vectors.shape[1]))
        sides = np.einsum("nd,pbd->npb", vectors, planes)
        cells = (sides[:, :, :bits] > 0) @ (1 << np.arange(bits, dtype=np.int64))
        kind = pa.list_(pa.struct([("cell", pa.int64()), ("place", pa.float64())]))
        return pa.array([[{"cell": c, "place": s} for c, s in zip(*row)] for row in zip(cells.tolist(), sides[:, :, bits].tolist())], kind)

    def compare(batches):
        batches = [b for b in batches if b.num_rows]
        if batches:
            table = pa.Table.from_batches(batches)
            tree, ids, vectors = table.column("tree").to_numpy(), table.column("id").to_numpy(), _matrix(table.column("v"))
            for one in np.unique(tree):
                yield _rows(_nearest(ids[tree == one], vectors[tree == one], NEIGHBOURS))

    return (
        nodes.select("id", "v", F.posexplode(place("v")).alias("tree", "at"))
        .repartitionByRange(PARTITIONS * max(1, -(-count // CELL)), "tree", "at.cell", "at.place")
        .select("tree", "id", "v")
        .mapInArrow(compare, _FOUND)
    )


def _introductions(graph: DataFrame, nodes: DataFrame) -> DataFrame:
    """Each vector's close neighbours, and as many of those it is close to, compared with each other."""
    links = graph.select(F.col("id").alias("host"), F.explode(F.slice("ids", 1, CLOSE)).alias("id"))
    # A vector can be close to very many; the hash picks which of them it hosts.
    hosted = links.groupBy("id").agg(F.count("*").alias("n"))
    back = links.join(hosted, "id").where(F.pmod(F.xxhash64("host", "id"), F.col("n")) < CLOSE).select(F.col("id").alias("host"), F.col("host").alias("id"))
    guests = links.union(back).distinct().join(nodes, "id").groupBy("host").agg(F.collect_list("id").alias("ids"), F.collect_list("v").alias("vs"))

    def introduce(batches):
        for batch in batches:
            found = []
            for ids, packed in zip(batch.column("ids").to_pylist(), batch.column("vs").to_pylist()):
                found += _nearest(np.array(ids), _matrix(pa.array(packed, pa.binary())), CLOSE)
            yield _rows(found)

    return guests.mapInArrow(introduce, _FOUND)


def _paths(graph: DataFrame) -> DataFrame:
    """Links of the graph in both directions (``via``, ``next``), since many vectors are in no other's list.

    Of the vectors that have ``via`` in their lists, the nearest ones count.
    """
    links = graph.select("id", F.explode(F.arrays_zip("ids", "scores")).alias("to")).select("id", "to.ids", "to.scores")
    order = F.row_number().over(Window.partitionBy("ids").orderBy(F.desc("scores"), "id"))
    back = links.select("ids", "id", order.alias("n")).where(F.col("n") <= NEIGHBOURS).groupBy("ids").agg(F.collect_list("id").alias("back"))
    both = graph.join(back.withColumnRenamed("ids", "to"), F.col("id") == F.col("to"), "left")
    return both.select(F.col("id").alias("via"), F.array_union("ids", F.coalesce("back", F.array().cast("array<long>"))).alias("next"))


def _walk(near: DataFrame, steps: DataFrame, nodes: DataFrame) -> DataFrame:
    """One step of the search: what the links from the vectors ``via`` lead each query to, scored."""
    reached = near.join(steps, "via").select("id", F.explode("next").alias("to")).where("id <> to").distinct()

    @F.arrow_udf("double")
    def product(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(np.einsum("nd,nd->n", _matrix(a), _matrix(b)) if len(a) else [], pa.float64())

    scored = reached.join(nodes.select(F.col("id").alias("to"), F.col("v").alias("w")), "to").join(nodes, "id").select("id", "to", product("v", "w").alias("score"))
    return scored.groupBy("id").agg(F.collect_list("to").alias("ids"), F.collect_list("score").alias("scores"))


def _news(before: DataFrame, after: DataFrame, keep: int) -> float:
    """The share of the ``keep`` nearest neighbours that a round found."""
    lists = after.select("id", F.slice("ids", 1, keep).alias("ids")).join(before.select("id", F.col("ids").alias("old")), "id", "left")
    known = F.size(F.array_intersect("ids", F.coalesce("old", F.array().cast("array<long>"))))
    found, total = lists.agg(F.sum(F.size("ids") - known), F.sum(F.size("ids"))).first()
    return found / total if total else 0.0


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows found for each query row: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    All rows are candidates but the query's own. Ties go to the smaller id. Vectors
    that are null, zero, or hold null or non-finite components take no part. All
    vectors must have one length. Equal vectors are one node of the graph, with the
    ``k + 1`` smallest ids: no result can need more.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).alias("row"), is_query.alias("asks"), _pack(F.col(vector_col)).alias("v")).where("v is not null").checkpoint()
    order = F.row_number().over(Window.partitionBy("v").orderBy("row"))
    copies = rows.select("v", "row", order.alias("n")).where(F.col("n") <= k + 1)
    nodes = copies.groupBy("v").agg(F.min("row").alias("id"), F.sort_array(F.collect_list("row")).alias("copies")).checkpoint()
    packed = nodes.select("id", "v")
    graph = _merged(_first_guess(packed, nodes.count())).checkpoint()
    news = 1.0
    while news > DESCENT_SETTLED:
        before, graph = graph, _merged(graph.union(_introductions(graph, packed))).checkpoint()
        news = _news(before, graph, CLOSE)

    asked = rows.where("asks").select("row", "v").join(nodes.select("v", "id"), "v").select("row", "id")
    lists = graph.join(asked.select("id").distinct(), "id", "left_semi")
    paths, news = _paths(graph).checkpoint(), 1.0
    walked = lists.select("id", F.array().cast("array<long>").alias("walked"))
    while news > SEARCH_SETTLED:
        # Each step goes on from the nearest vectors that no earlier one went on from.
        steps = lists.join(walked, "id").select("id", "walked", F.slice(F.array_except("ids", "walked"), 1, STEP).alias("via")).checkpoint()
        walked = steps.select("id", F.concat("walked", "via").alias("walked"))
        before, lists = lists, _merged(lists.union(_walk(steps.select("id", F.explode("via").alias("via")), paths, packed)), BEAM).checkpoint()
        news = _news(before, lists, k)

    @F.arrow_udf("double")
    def square(packed: pa.Array) -> pa.Array:
        return pa.array((_matrix(packed) ** 2).sum(axis=1) if len(packed) else [], pa.float64())

    # A query's own node holds its copies.
    own = asked.select("id").distinct().join(packed, "id").select("id", F.col("id").alias("to"), square("v").alias("score"))
    found = lists.select("id", F.explode(F.arrays_zip("ids", "scores")).alias("f")).select("id", "f.ids", "f.scores").union(own)
    answers = (
        found.toDF("id", "to", "score")
        .join(nodes.select(F.col("id").alias("to"), "copies"), "to")
        .select("id", F.explode("copies").alias("vec"), "score")
        .groupBy("id")
        .agg(F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec"))), 1, k + 1).alias("near"))
    )
    ranked = asked.join(answers, "id").select("row", F.filter("near", lambda x: x["vec"] != F.col("row")).alias("near"))
    return ranked.select("row", F.posexplode(F.slice("near", 1, k)).alias("at", "x")).select(
        F.col("row").alias("query_id"), (F.col("at") + 1).alias("rank"), F.col("x.vec").alias(id_col), (-F.col("x.far")).alias("score")
    )
