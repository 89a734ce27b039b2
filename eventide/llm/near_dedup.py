"""Near-duplicate documents, found by a Hamming join of MinHash signatures.

A document is its set of four-word shingles.  A signature holds the smallest value of each
of 70 hash functions over the set, cut to 16 bits; two sets of similarity ``s`` agree in
about ``70 s`` places.  The join finds every pair that disagrees in at most 27 places: the
signature is split into 14 chunks of 5 places, and by the pigeonhole principle such a pair
has a chunk with at most one disagreement.  Each chunk is therefore indexed five times, each
time without one of its places, and the pair meets under at least one key.  At similarity
0.8 a pair disagrees in 14 places on average, and in over 27 about once in 20,000 pairs.

Documents that meet are gathered into clusters, and inside a cluster the full shingle sets
decide.  Equal sets are compared once, a large cluster is dealt out in blocks of bounded
size, and only enough links to connect the duplicates leave a task, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.llm.documents import join_few, join_groups, wrapped
from eventide.llm.shingles import in_slices, mixed, shingle_sets
from eventide.session import new_run_dir, write_table
from eventide.sources.tables import read_table

SHINGLE_WORDS = 4
MIN_PERCENT = 80

CHUNKS, PLACES = 14, 5

#: Members of a cluster that are compared with each other in one task.
BLOCK = 1000

#: Slots of the broadcast filter that selects the texts to read again.
FILTER_SLOTS = 1 << 20

_drawn = np.random.default_rng(70)
_FLIPS = _drawn.integers(0, 1 << 63, CHUNKS * PLACES, dtype=np.uint64)
_FACTORS = _drawn.integers(0, 1 << 63, CHUNKS * PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 16-bit places per set; the sets must not be empty."""
    found = np.zeros((len(sets), CHUNKS * PLACES), np.uint16)
    if sets:
        values = np.concatenate(sets)
        begins = np.cumsum([0] + [len(s) for s in sets[:-1]])
        for place, (flip, factor) in enumerate(zip(_FLIPS, _FACTORS)):
            found[:, place] = mixed(np.minimum.reduceat((values ^ flip) * factor, begins)) & np.uint64(0xFFFF)
    return found


def index_keys(signed: np.ndarray) -> np.ndarray:
    """Per signature, a key for every chunk and left-out place."""
    keys = np.empty(signed.shape, np.uint64)
    chunks = signed.reshape(len(signed), CHUNKS, PLACES).astype(np.uint64)
    for chunk in range(CHUNKS):
        for left_out in range(PLACES):
            packed = np.zeros(len(signed), np.uint64)
            for place in range(PLACES):
                if place != left_out:
                    packed = (packed << np.uint64(16)) | chunks[:, chunk, place]
            number = chunk * PLACES + left_out
            keys[:, number] = mixed(packed ^ _FLIPS[number])
    return keys


def _set_hash(shingles: np.ndarray) -> bytes:
    return np.array([shingles.sum(), mixed(shingles ^ _FLIPS[0]).sum()], np.uint64).tobytes()


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        begin = 0
        for texts in in_slices(s.as_py() for s in batch.column("text")):
            sets = list(shingle_sets(texts, SHINGLE_WORDS))
            signed = iter(signatures([s for s in sets if len(s)]))
            rows = batch.slice(begin, len(texts))
            begin += len(texts)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("row_id"),
                    rows.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_set_hash(s) for s in sets], pa.binary()),
                    pa.array([next(signed).tobytes() if len(s) else None for s in sets], pa.binary()),
                ],
                ["row_id", "doc_id", "n_shingles", "set_hash", "signature"],
            )


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin in range(0, batch.num_rows, 2000):
            rows = batch.slice(begin, 2000)
            signed = np.frombuffer(b"".join(rows.column("signature").to_pylist()), np.uint16)
            keys = index_keys(signed.reshape(-1, CHUNKS * PLACES)).view(np.int64)
            places = pa.array(np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1])
            yield pa.RecordBatch.from_arrays(
                [rows.column("node"), pa.ListArray.from_arrays(places, pa.array(keys.ravel()))], ["node", "keys"]
            )


def _member_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingle sets of the texts that have the set their member row names."""
    for batch in batches:
        begin = 0
        for texts in in_slices(s.as_py() for s in batch.column("text")):
            rows = batch.slice(begin, len(texts))
            begin += len(texts)
            sets = [
                s.tobytes() if _set_hash(s) == expected.as_py() else None
                for s, expected in zip(shingle_sets(texts, SHINGLE_WORDS), rows.column("set_hash"))
            ]
            yield pa.RecordBatch.from_arrays(
                [rows.column(c) for c in ("node", "cluster", "blocks")] + [pa.array(sets, pa.binary())],
                ["node", "cluster", "blocks", "shingles"],
            )


def similar_links(nodes: list[int], sides: list[bool], sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all sets which are similar to each other, directly or by others.

    Sets of one side are compared with those of the other; with one side only, with each other.
    """
    one_side = len(set(sides)) < 2
    root = list(range(len(nodes)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    indexed = [i for i, side in enumerate(sides) if side or one_side]
    sizes = np.array([len(s) for s in sets])
    values = np.concatenate([sets[i] for i in indexed])
    owners = np.repeat(indexed, sizes[indexed])
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    links = []
    for i, shingles in enumerate(sets):
        if sides[i] and not one_side:
            continue
        lows, highs = np.searchsorted(values, shingles), np.searchsorted(values, shingles, "right")
        counts = highs - lows
        hits = np.repeat(lows - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        shared = np.bincount(owners[hits], minlength=len(sets))
        near = 100 * shared >= MIN_PERCENT * (sizes + len(shingles) - shared)
        for j in np.flatnonzero(near & (shared > 0)):
            a, b = top(i), top(int(j))
            if a != b:
                root[b] = a
                links.append((nodes[i], nodes[j]))
    return links


def _links_of_block(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.drop_duplicates("node").sort_values("node")
    sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
    sides = (rows["block"] == rows["second"]).tolist()
    return pd.DataFrame(similar_links(rows["node"].tolist(), sides, sets), columns=["a", "b"], dtype="int64")


def _candidate_clusters(nodes: DataFrame) -> DataFrame:
    """``node, cluster``: nodes that share an index key, directly or by others."""
    keys = nodes.select("node", "signature").mapInArrow(_keys, "node bigint, keys array<bigint>")
    keys = keys.select("node", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("members")).where("members > 1")
    shared = write_table(shared, new_run_dir(nodes.sparkSession, "near-dedup-keys"))
    met = join_groups(keys, shared, "key", "members", nodes.count())
    return connected_components(met.select(F.col("first").alias("a"), F.col("node").alias("b"))).withColumnRenamed(
        "component", "cluster"
    )


def _similar_pairs(rows: DataFrame, nodes: DataFrame, clusters: DataFrame, folder: str) -> DataFrame:
    """``a, b``: links confirmed on full shingle sets that connect all near duplicates."""
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    members = write_table(
        clusters.join(sizes, "cluster").join(nodes.select("node", "first_doc", "set_hash"), "node"), f"{folder}/members"
    )
    slot = lambda doc_id: F.pmod(F.xxhash64(doc_id), F.lit(FILTER_SLOTS)).alias("slot")
    wanted = F.broadcast(members.select(slot("first_doc")).distinct())
    texts = rows.select("doc_id", "text", slot("doc_id")).join(wanted, "slot", "left_semi")
    sets = texts.join(members, texts["doc_id"].eqNullSafe(members["first_doc"])).select(
        "node", "cluster", "blocks", "set_hash", "text"
    )
    sets = sets.mapInArrow(_member_sets, "node bigint, cluster bigint, blocks int, shingles binary").where("shingles is not null")
    sets = sets.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    # Each pair of blocks is one task's work; a block is also compared with itself.
    placed = sets.select(
        "node", "cluster", "shingles", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    ).select(
        "node", "cluster", "shingles", "block", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("second")
    )
    return placed.groupBy("cluster", "one", "second").applyInPandas(_links_of_block, "a bigint, b bigint")


def group_near_duplicates(rows: DataFrame) -> DataFrame:
    """The group of near duplicates of every row of ``rows`` (``row_id``, ``doc_id``, ``text``).

    Two documents are linked when their shingle sets have a Jaccard similarity of 0.8 or
    more; a group is all that links connect.  Texts without words are alone.  The smallest
    ``doc_id`` names the group and its row is kept; of rows that share it, the first.

    Returns ``row_id, doc_id, n_shingles, component_id, kept``.
    """
    folder = new_run_dir(rows.sparkSession, "near-dedup")
    signed = write_table(
        rows.select("row_id", "doc_id", "text").mapInArrow(
            _sign, "row_id bigint, doc_id bigint, n_shingles bigint, set_hash binary, signature binary"
        ),
        f"{folder}/signed",
    )
    nodes = write_table(
        signed.where("n_shingles > 0")
        .groupBy("set_hash")
        .agg(
            F.min("row_id").alias("node"),
            F.min("doc_id").alias("first_doc"),
            F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_id")).alias("first"),
            F.any_value("signature").alias("signature"),
            F.count(F.lit(1)).alias("copies"),
        ),
        f"{folder}/nodes",
    )
    clusters = _candidate_clusters(nodes)
    groups = connected_components(_similar_pairs(rows, nodes, clusters, folder))
    grouped = nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    firsts = grouped.groupBy("component").agg(F.min("first").alias("kept_row"))
    named = write_table(
        grouped.select("set_hash", "copies", "component").join(firsts, "component").drop("component"), f"{folder}/named"
    )
    alone = signed.where("n_shingles = 0").select(
        "row_id", "doc_id", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(True).alias("kept")
    )
    placed = join_groups(signed.where("n_shingles > 0").drop("signature"), named, "set_hash", "copies", signed.count())
    return alone.unionByName(
        placed.select(
            "row_id",
            "doc_id",
            "n_shingles",
            F.col("kept_row.doc_id").alias("component_id"),
            (F.col("row_id") == F.col("kept_row.row_id")).alias("kept"),
        )
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of near duplicates it belongs to, and whether it stays."""
    docs = wrapped(read_table(spark, data_dir, "documents"), ["doc_id"]).select("doc_id", "text")
    return group_near_duplicates(docs.withColumn("row_id", F.monotonically_increasing_id())).drop("row_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near duplicates; columns are unchanged."""
    folder = new_run_dir(docs.sparkSession, "near-dedup")
    numbered = wrapped(docs).select("document", F.monotonically_increasing_id().alias("row_id"))
    rows = write_table(numbered, f"{folder}/rows")
    texts = rows.select("row_id", F.col("document.doc_id").alias("doc_id"), F.coalesce("document.text", F.lit("")).alias("text"))
    dropped = write_table(group_near_duplicates(texts).where("not kept").select("row_id"), f"{folder}/dropped")
    return join_few(rows, dropped, "row_id", "left_anti").select("document.*")
