"""Nearest neighbours by inner product: one navigable graph per shard, and the shards' results merged.

The index is a table with one row per shard: its vectors, their ids and the graph's neighbours as flat
arrays. Queries travel to every shard in a stream, so a task holds one shard's graph and a few
thousand queries at a time. What the graphs find is scored again on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerflow.llm.neighbour_graph import NeighbourGraph
from offerflow.llm.tables import written
from offerflow.session import ship_package

#: About how many vectors a shard holds, and how many nodes a search keeps in view (at least twice the results).
SHARD_ROWS, BEAM = 8192, 128
INDEX = ("shard int, dims int, rows array<long>, ids array<long>, firsts array<int>, vectors array<double>, layers array<array<int>>")
SEED = 20240301


def usable(column: str) -> Column:
    """Whether a vector can take part: all components finite numbers, and not all of them zero."""
    return (F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
            & F.exists(column, lambda x: x != 0))


def numbered(vectors: DataFrame, column: str) -> DataFrame:
    """row, vec_id and vector of all usable vectors; rows get numbers of their own, since ids may repeat."""
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col(column).cast("array<double>").alias("vector"))
    return written(rows.where(F.col("vec_id").isNotNull() & usable("vector")).withColumn("row", F.monotonically_increasing_id()), "vectors")


def build_index(vectors: DataFrame, n_shards: int, keep: int) -> DataFrame:
    """The index of numbered vectors: a row per shard (and vector length), with equal vectors held once.

    Of equal vectors, the ``keep`` smallest ids stay, which is all that a result of that length can name.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (parts := list(batches)):
            return
        table = pa.Table.from_batches(parts)
        lengths = pc.list_value_length(table["vector"])
        for shard, dims in {(s, n) for s, n in zip(table["shard"].to_pylist(), lengths.to_pylist())}:
            part = table.filter(pc.and_(pc.equal(table["shard"], shard), pc.equal(lengths, dims))).combine_chunks()
            order = np.lexsort((part["row"].to_numpy(), part["vec_id"].to_numpy()))
            own = part["vector"].combine_chunks().flatten().to_numpy().reshape(-1, dims)[order]
            distinct, node = np.unique(own, axis=0, return_inverse=True)
            turn = np.random.default_rng(SEED).permutation(len(distinct))
            place = np.empty(len(distinct), np.int64)
            place[turn] = np.arange(len(distinct))
            node = place[node.ravel()]
            by_node = np.argsort(node, kind="stable")
            begins = np.searchsorted(node[by_node], np.arange(len(distinct)))
            rank = np.arange(len(node)) - begins[node[by_node]]
            by_node, held = by_node[rank < keep], np.minimum(np.diff(begins, append=len(node)), keep)
            graph = NeighbourGraph.build(distinct[turn])
            yield pa.RecordBatch.from_pylist([{
                "shard": shard, "dims": dims, "rows": part["row"].to_numpy()[order][by_node], "ids": part["vec_id"].to_numpy()[order][by_node],
                "firsts": np.concatenate(([0], np.cumsum(held))).astype(np.int32), "vectors": distinct[turn].ravel(),
                "layers": [links.ravel() for links in graph.layers]}], schema=SCHEMA)

    shard = F.pmod(F.xxhash64("row"), F.lit(n_shards)).cast("int")
    return vectors.withColumn("shard", shard).repartitionById(n_shards, F.col("shard")).mapInArrow(build, INDEX)


SCHEMA = pa.schema([("shard", pa.int32()), ("dims", pa.int32()), ("rows", pa.list_(pa.int64())), ("ids", pa.list_(pa.int64())),
                    ("firsts", pa.list_(pa.int32())), ("vectors", pa.list_(pa.float64())), ("layers", pa.list_(pa.list_(pa.int32())))])


class Shard:
    """One row of the index, ready for queries."""

    def __init__(self, row: dict[str, pa.Scalar]):
        flat = {name: row[name].values.to_numpy(zero_copy_only=False) for name in ("rows", "ids", "firsts", "vectors")}
        self.rows, self.ids, self.firsts = flat["rows"], flat["ids"], flat["firsts"]
        self.vectors = flat["vectors"].reshape(-1, row["dims"].as_py())
        sizes = [layer.values.to_numpy() for layer in row["layers"]]
        self.graph = NeighbourGraph(NeighbourGraph.levelled(self.vectors), NeighbourGraph.shaped(sizes, len(self.vectors)))

    def nearest(self, rows: np.ndarray, queries: np.ndarray, k: int, beam: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, id, product) of each query's ``k`` nearest rows found, without itself."""
        nodes = self.graph.search(queries, beam)
        query, at = np.nonzero(nodes >= 0)
        node = nodes[query, at]
        product = (self.vectors[node] * queries[query]).sum(axis=1)
        sizes = self.firsts[node + 1] - self.firsts[node]
        copy = np.repeat(self.firsts[node] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        query, product = np.repeat(query, sizes), np.repeat(product, sizes)
        other = self.rows[copy] != rows[query]
        query, product, ids = query[other], product[other], self.ids[copy[other]]
        order = np.lexsort((ids, -product, query))
        query, product, ids = query[order], product[order], ids[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        return query[rank < k], ids[rank < k], product[rank < k]


def search_index(index: DataFrame, queries: DataFrame, n_shards: int, k: int, beam: int) -> DataFrame:
    """query_id, query row, vec_id and score of the ``k`` nearest rows of every shard for numbered queries."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards: dict[tuple[int, int], Shard] = {}
        for batch in batches:
            for i in np.flatnonzero(batch.column("ids").is_valid().to_numpy(zero_copy_only=False)):
                row = {name: batch.column(name)[int(i)] for name in SCHEMA.names}
                shards[row["shard"].as_py(), row["dims"].as_py()] = Shard(row)
            asked = pa.Table.from_batches([batch]).filter(pc.is_valid(batch.column("vector"))).combine_chunks()
            for (shard, dims), held in shards.items():
                part = asked.filter(pc.and_(pc.equal(asked["shard"], shard), pc.equal(asked["dims"], dims)))
                if len(part):
                    own, ids = part["row"].to_numpy(), part["vec_id"].to_numpy()
                    vectors = part["vector"].combine_chunks().flatten().to_numpy().reshape(-1, dims)
                    query, found, product = held.nearest(own, vectors, k, beam)
                    yield pa.RecordBatch.from_arrays([pa.array(own[query]), pa.array(ids[query]), pa.array(found), pa.array(product)],
                                                     ["row", "query_id", "vec_id", "score"])

    asked = queries.select(F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))).alias("shard"), F.size("vector").alias("dims"), "row", "vec_id", "vector")
    return (index.unionByName(asked, allowMissingColumns=True).repartitionById(n_shards, F.col("shard"))
            .sortWithinPartitions(F.col("ids").isNull()).mapInArrow(search, "row long, query_id long, vec_id long, score double"))


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 20, column: str = "embedding",
                       shard_rows: int = SHARD_ROWS, beam: int = BEAM) -> DataFrame:
    """query_id, rank, vec_id and score: the rows with the largest inner products for every row that ``queries`` selects.

    ``queries`` is a condition on ``vec_id``. A query's own row is no candidate; all other rows are, also copies of it and
    rows that share its id. Ties go to the smaller vec_id. Vectors that are null, zero, without an id, or hold a null or
    non-finite component take no part, and vectors of different length never meet. Each query
    gets ``k`` rows, or all that the graphs reach where there are fewer; an empty table gives no rows.
    """
    ship_package(vectors.sparkSession)
    rows = numbered(vectors, column)
    n_shards = max(1, -(-rows.count() // shard_rows))
    index = written(build_index(rows, n_shards, k + 1), "neighbour-graphs")
    found = search_index(index, rows.where(queries), n_shards, k, max(beam, 2 * k))
    best = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
