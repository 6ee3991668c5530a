"""Exact top-k search by inner product, in tiles.

Queries and candidates are cut into blocks, and every pair of a query block
and a candidate block is a tile: one matrix product, of which each query keeps
its best k. The lists of a query then merge in a tree, ``FAN_IN`` at a time,
so no task holds more than that many lists for the queries of a block.

Vectors are compared as whole numbers, floor(scale * x) of every component,
so scores are exact and ties are real: the smaller id goes first.

Defined cases: a null vector, one with a null or non-finite component and a
null id take no part as query or candidate; vectors are only compared with
vectors of the same length; rows with the query's id are its own and no
candidates for it, while other repeated rows count once each, as queries and
as candidates; scores beyond a long stop at its limits; an empty table gives
an empty result; other columns are not read.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.tables import stored

#: Vectors in a block of queries and in a block of candidates.
QUERY_BLOCK = 1024
BLOCK = 4096
#: Lists of a query that one merge takes.
FAN_IN = 16

LISTS = "query_block long, query_row int, part long, query_id long, vec_id long, score long"


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers held as doubles, in a type that holds them."""
    bound = abs(queries).max(initial=0) * abs(vectors).max(initial=0) * max(1, queries.shape[1])
    if bound < 2**24:
        return (queries.astype(np.float32) @ vectors.astype(np.float32).T).astype(np.int64)
    if bound < 2**53:
        return (queries @ vectors.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    exact = whole(queries).astype(object) @ whole(vectors).astype(object).T
    return np.clip(exact, -(2**63), 2**63 - 1).astype(np.int64)


def best_of_tile(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of each row's k highest scores; of equal scores the earlier column goes first."""
    n = scores.shape[1]
    if n > k and abs(scores).max(initial=0) < 2**62 // n:
        # A key that no two columns share makes the partial selection exact.
        keys = scores * n + (n - 1 - np.arange(n))
        top = np.argpartition(keys, n - k, axis=1)[:, n - k :]
        return np.take_along_axis(top, np.argsort(-np.take_along_axis(keys, top, 1), axis=1), 1)
    return np.argsort(~scores, axis=1, kind="stable")[:, :k]


def _blocks(vectors: DataFrame, size: int, name: str) -> DataFrame:
    """Rows of ``id`` and ``vector`` packed into blocks of vectors of one length."""

    def block(width, rows):
        rows = sorted(rows, key=lambda r: r[0])
        ids = np.array([r[0] for r in rows], np.int64)
        values = np.array([r[1] for r in rows], np.float64)
        return pa.RecordBatch.from_arrays(
            [pa.array([width], pa.int32()), pa.array([ids.tobytes()]), pa.array([values.tobytes()])],
            names=["width", f"{name}_ids", f"{name}_values"],
        )

    def pack(batches):
        held: dict[int, list] = {}
        for batch in batches:
            for row in zip(batch.column(0).to_pylist(), (v.values.to_numpy() for v in batch.column(1)), strict=True):
                rows = held.setdefault(len(row[1]), [])
                rows.append(row)
                if len(rows) == size:
                    yield block(len(row[1]), held.pop(len(row[1])))
        for width, rows in held.items():
            yield block(width, rows)

    packed = vectors.mapInArrow(pack, f"width int, {name}_ids binary, {name}_values binary")
    return stored(packed.withColumn(name, F.monotonically_increasing_id()), f"{name}_blocks")


def _merge(lists: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best entries of each query row."""
    lists = lists.sort_values(["query_row", "score", "vec_id"], ascending=[True, False, True])
    return lists[lists.groupby("query_row").cumcount() < k]


def top_k(
    vectors: DataFrame, is_query, *, k: int = 20, scale: int = 64, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` best candidates of every row for which the column ``is_query`` is true.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; all
    candidates if there are fewer than ``k``.
    """
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = vectors.where(F.col(id_col).isNotNull() & finite)

    @F.arrow_udf("array<double>")
    def whole(column: pa.Array) -> pa.Array:
        values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
        starts = np.concatenate(([0], np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))))
        return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values))

    kept = [F.col(id_col).cast("long").alias("id"), whole(vector).alias("vector")]
    queries = _blocks(usable.where(is_query).select(*kept), QUERY_BLOCK, "query")
    shards = _blocks(usable.select(*kept), BLOCK, "shard")
    # Which blocks meet is settled on their numbers alone; the vectors then join each tile by number.
    tiles = queries.select("query", "width").join(shards.select("shard", "width"), "width").select("query", "shard")
    tiles = tiles.join(queries.drop("width"), "query").join(shards, "shard").repartition("query", "shard")

    def score(batches):
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                ids, theirs = (np.frombuffer(row[c], np.int64) for c in ("query_ids", "shard_ids"))
                mine, vectors = (np.frombuffer(row[c]).reshape(-1, row["width"]) if row["width"] else np.zeros((len(i), 0))
                                 for c, i in (("query_values", ids), ("shard_values", theirs)))
                scores = products(mine, vectors)
                # The query's own rows take places in the selection, so it is made larger by as many.
                own = np.searchsorted(theirs, ids, "right") - np.searchsorted(theirs, ids)
                best = best_of_tile(scores, k + int(own.max(initial=0)))
                found = pd.DataFrame({
                    "query_block": row["query"],
                    "query_row": np.repeat(np.arange(len(ids), dtype=np.int32), best.shape[1]),
                    "part": row["shard"],
                    "query_id": np.repeat(ids, best.shape[1]),
                    "vec_id": theirs[best].ravel(),
                    "score": np.take_along_axis(scores, best, 1).ravel(),
                })
                yield pa.RecordBatch.from_pandas(_merge(found[found["query_id"] != found["vec_id"]], k), preserve_index=False)

    lists = tiles.mapInArrow(score, LISTS)
    numbers = shards.select("shard", (F.row_number().over(Window.orderBy("shard")) - 1).alias("place"))
    lists = lists.join(numbers, F.col("part") == F.col("shard")).withColumn("part", F.col("place").cast("long"))
    lists, parts = lists.drop("shard", "place"), shards.count()
    while parts > 1:
        lists = lists.withColumn("part", F.floor(F.col("part") / FAN_IN)).groupBy("query_block", "part")
        lists, parts = lists.applyInPandas(lambda rows: _merge(rows, k), LISTS), -(-parts // FAN_IN)
    rank = F.row_number().over(Window.partitionBy("query_block", "query_row").orderBy(F.desc("score"), "vec_id"))
    return lists.select("query_id", rank.cast("int").alias("rank"), "vec_id", "score")

