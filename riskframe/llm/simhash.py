"""Near-duplicate detection with SimHash fingerprints and BK-trees.

A text becomes a 64-bit fingerprint: a bit is set when it is set in more than
half of the hashes of the text's word shingles. Fingerprints within
``max_distance`` bits are linked, and linked documents form a component.

Fingerprints are compared once each, however many documents share them. Two
fingerprints at most r bits apart agree on at least one of r + 1 blocks of
bits, so the blocks deal them into shards. Every shard has a BK-tree, whose
children are keyed by their distance to the parent; a search follows only
edges whose distance can still lead to a match. A shard above ``max_shard``
fingerprints becomes several trees, each searched by the whole shard.

Defined cases: words are runs without ASCII white space, A-Z in lower case; a
text with fewer words than a shingle is one shingle; a null text or one
without words has fingerprint zero, which links like any other; a null id
ranks above all ids when a component takes its smallest; repeated rows are
returned as often as they come; columns beyond the id and the text are not
read. An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.components import connected_components
from riskframe.llm.tables import free_name, stored, text_values

SEED = 42
#: Distinct fingerprints that a shard holds on average before finer blocks are taken.
SHARD_AIM = 64
#: Pairs of a fingerprint and a tree node that a search looks at together.
SEARCH_WIDTH = 1 << 21


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of one text as an unsigned 64-bit number."""
    words = text.lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    joined, width = b" ".join(words), min(shingle, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True)
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], np.uint64)
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part : part + (1 << 16)].byteswap().view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, *, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the text's ``fingerprint`` as a signed long."""

    @F.arrow_udf("long")
    def simhash(text: pa.Array) -> pa.Array:
        found = np.array([fingerprint(t, shingle) for t in text_values(text)], np.uint64)
        return pa.array(found.view(np.int64))

    return docs.select(F.col(id_col).alias("doc_id"), simhash(F.col(text_col)).alias("fingerprint"))


def block_masks(max_distance: int, fingerprint_count: int) -> list[int]:
    """Bit masks such that near fingerprints agree under at least one of them.

    With b blocks, a mask covers b - max_distance of them; more blocks make
    longer masks, hence smaller shards, at the price of more masks.
    """
    from itertools import combinations

    for blocks in range(max_distance + 1, max_distance + 4):
        edges = [64 * i // blocks for i in range(blocks + 1)]
        parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
        kept = blocks - max_distance
        if fingerprint_count >> min(p.bit_count() for p in parts) * kept <= SHARD_AIM:
            break
    return [sum(c) for c in combinations(parts, kept)]


def plant(shard: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, ...]:
    """BK-trees of all shards at once, as arrays over the sorted nodes.

    Level by level, the first fingerprint at each distance from a parent
    becomes that parent's child, and the others move on below it. Returns the
    fingerprints, and for each node the parent and the distance to it (-1 for
    roots, whose parent entry is the shard).
    """
    nodes, parents, edges = [], [], []
    above, edge, rest, base = shard, np.full(len(prints), -1), prints, 0
    while len(rest):
        order = np.lexsort((edge, above))
        above, edge, rest = above[order], edge[order], rest[order]
        new = np.ones(len(rest), bool)
        new[1:] = (above[1:] != above[:-1]) | (edge[1:] != edge[:-1])
        nodes.append(rest[new])
        parents.append(above[new])
        edges.append(edge[new])
        at = base + np.cumsum(new) - 1
        base += int(new.sum())
        above, rest = at[~new], rest[~new]
        edge = np.bitwise_count(rest ^ np.concatenate(nodes)[above]).astype(np.int64)
    return np.concatenate(nodes), np.concatenate(parents), np.concatenate(edges)


def matches(shard: np.ndarray, queries: np.ndarray, tree: tuple[np.ndarray, ...], radius: int):
    """Yield arrays (query fingerprint, node fingerprint) of pairs within ``radius`` bits."""
    nodes, parents, edges = tree
    roots = int((edges < 0).sum())
    # Children lie sorted by parent and edge, so those within a range of edges are neighbours.
    order = np.lexsort((edges[roots:], parents[roots:])) + roots
    keys = parents[order] * 65 + edges[order]
    at = np.searchsorted(parents[:roots], shard)
    found = at < roots
    found[found] = parents[:roots][at[found]] == shard[found]
    work = [(queries[found], at[found])]
    while work:
        query, node = work.pop()
        if len(query) > SEARCH_WIDTH:
            half = len(query) // 2
            work += [(query[:half], node[:half]), (query[half:], node[half:])]
            continue
        distance = np.bitwise_count(query ^ nodes[node]).astype(np.int64)
        near = (distance <= radius) & (distance > 0)
        if near.any():
            yield query[near], nodes[node[near]]
        first = np.searchsorted(keys, node * 65 + np.maximum(distance - radius, 0))
        count = np.searchsorted(keys, node * 65 + np.minimum(distance + radius, 64), "right") - first
        if total := int(count.sum()):
            step = np.arange(total) - np.repeat(np.cumsum(count) - count, count)
            work.append((np.repeat(query, count), order[np.repeat(first, count) + step]))


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A star for each component of the links (a, b): every member with its smallest."""
    values, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(values))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for end in (a, b):
            np.minimum.at(new, end, low)
            np.minimum.at(new, root[end], low)
        new = new[new]
        if (new == root).all():
            return values, values[root]
        root = new


def near_links(prints: DataFrame, *, max_distance: int = 3, max_shard: int = 50_000) -> DataFrame:
    """Links that connect all fingerprints within ``max_distance`` bits.

    ``prints`` has distinct longs in column ``fingerprint``. Each tree reports
    one link per fingerprint that has a neighbour in it, to the smallest
    member of its group there, instead of every pair.
    """
    masks = block_masks(max_distance, prints.count())
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    dealt = prints.select(
        "fingerprint",
        F.explode(F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)]))
        .alias("shard"),
    )
    large = dealt.groupBy("shard").count().where(F.col("count") > max_shard)
    trees = F.coalesce(F.ceil(F.col("count") / max_shard), F.lit(1)).cast("int")
    dealt = (
        dealt.join(large, "shard", "left")
        .withColumn("trees", trees)
        .select(
            "fingerprint",
            F.pmod(F.xxhash64("fingerprint"), F.col("trees")).alias("own"),
            F.explode(F.sequence(F.lit(0), F.col("trees") - 1)).alias("tree"),
            "shard",
        )
        .select(F.xxhash64("shard", "tree").alias("shard"), "fingerprint", (F.col("own") == F.col("tree")).alias("member"))
    )

    def link(batches):
        tables = [b for b in batches if b.num_rows]
        if not tables:
            return
        rows = pa.Table.from_batches(tables)
        shard, member = rows["shard"].to_numpy(), rows["member"].to_numpy()
        prints = rows["fingerprint"].to_numpy().view(np.uint64)
        tree = plant(shard[member], prints[member])
        found_a, found_b = np.empty(0, np.uint64), np.empty(0, np.uint64)
        for a, b in matches(shard, prints, tree, max_distance):
            # What is known to hang together is kept as stars, so memory follows the nodes, not the pairs.
            found_a, found_b = forest(np.concatenate((found_a, a)), np.concatenate((found_b, b)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(found_a.view(np.int64)), pa.array(found_b.view(np.int64))], names=["a", "b"]
        )

    return dealt.repartition("shard").mapInArrow(link, "a long, b long")


def _components(prints: DataFrame, max_distance: int) -> DataFrame:
    """``print`` and ``root`` for each distinct ``fingerprint``; linked ones share a root."""
    classes = stored(prints.select("fingerprint").distinct(), "fingerprint_classes")
    roots = connected_components(near_links(classes, max_distance=max_distance))
    return classes.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        F.col("fingerprint").alias("print"), F.coalesce("root", "fingerprint").alias("root")
    )


def near_duplicates(
    docs: DataFrame, *, shingle: int = 3, max_distance: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id reachable."""
    prints = stored(fingerprints(docs, shingle=shingle, id_col=id_col, text_col=text_col), "fingerprints")
    rooted = stored(_components(prints, max_distance), "fingerprint_roots")
    low = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("low"))
    low = rooted.join(low, F.col("print") == F.col("fingerprint"))
    lowest = low.groupBy(F.col("root").alias("top")).agg(F.min("low").alias("component_id"))
    component = rooted.join(lowest, F.col("root") == F.col("top")).select("print", "component_id")
    return prints.join(component, F.col("fingerprint") == F.col("print")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle: int = 3, max_distance: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with one document from each component, columns unchanged.

    The smallest id stays, null last. Rows are told apart by id and text, so
    another text with the same id is not lost, and of rows that are equal in both
    one stays. Only fingerprints and hashes are shuffled to find the groups.
    """
    key = F.xxhash64(F.col(id_col), F.col(id_col).isNull(), F.coalesce(text_col, F.lit("")))
    keyed = docs.withColumn(row := free_name(docs, "row_key"), key)
    prints = fingerprints(keyed.withColumn(row, F.struct(F.col(id_col).isNull(), F.col(id_col), row)), shingle=shingle, id_col=row, text_col=text_col)
    prints = stored(prints, "fingerprints")
    rooted = prints.join(_components(prints, max_distance), F.col("fingerprint") == F.col("print"))
    stays = rooted.groupBy("root").agg(F.min("doc_id").alias("first")).select("root", f"first.{row}")
    of_rows = rooted.groupBy("root", F.col(f"doc_id.{row}").alias("row")).count()
    found = of_rows.join(stays, "root").where((F.col("row") != F.col(row)) | (F.col("count") > 1))
    found = stored(found.select(F.col("row").alias(row), (F.col("row") == F.col(row)).alias("stays")), "near_copies")
    kept = keyed.join(found.select(row), row, "left_anti")
    once = keyed.join(found.where("stays").select(row), row, "left_semi").dropDuplicates([row])
    return kept.unionByName(once).drop(row)
