"""Ranked search: for every query text, the documents that score highest for its words.

The documents are cut into blocks, and each block is searched on its own.  For one query,
the words are taken one at a time, the rarest first, and every document that holds the word
adds to its accumulator.  Common words come last.  By then a document without an
accumulator can often no longer reach the best ones, whatever the remaining words add.  From
there on no accumulator is created, and those that exist are updated to their exact score.

A block returns its best documents of each query.  The best of those are the result, so
nothing else is shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.session import new_run_dir, write_table
from eventide.sources.tables import read_table

TOP = 20

#: Characters of query text that are searched in one pass over the documents.
QUERY_CHARS = 1 << 23
#: Entries (a document and a word) that are searched at once.
ENTRIES_PER_BLOCK = 1 << 22

BENCHMARK = "item_id bigint, text string"

_LETTERS = bytes(code for code in range(256) if code >= 128 or chr(code).isalnum())
_ONLY_TERMS = bytes(code if code in _LETTERS else 32 for code in range(256))


def terms_of(text: bytes) -> list[bytes]:
    """Runs of digits, letters and characters beyond ASCII in a UTF-8 text, with A-Z lower-cased."""
    return text.lower().translate(_ONLY_TERMS).split()


def _index(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, length, terms, times``: how often each document holds each term of the queries."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            lengths, ends, terms, times = [], [0], [], []
            for text in batch.column(1):
                found = terms_of(text.as_py())
                counts = Counter(map(number, found))
                counts.pop(None, None)
                lengths.append(len(found))
                terms.append(np.fromiter(counts.keys(), np.int32, len(counts)))
                times.append(np.fromiter(counts.values(), np.int64, len(counts)))
                ends.append(ends[-1] + len(counts))
            if lengths:
                lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate(parts)) for parts in (terms, times)]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), *lists], ["doc_id", "length", "terms", "times"])

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(read, "doc_id bigint, length bigint, terms array<int>, times array<bigint>")


class Block:
    """Documents with the entries of each term, ready to be searched.

    ``weights`` holds the weight of each term in all documents, and ``sizes`` what the length
    of each document counts in its score.
    """

    def __init__(self, sizes: np.ndarray, docs: np.ndarray, terms: np.ndarray, times: np.ndarray, weights: np.ndarray):
        order = np.argsort(terms, kind="stable")
        self.docs, times = docs[order], times[order]
        self.starts = np.searchsorted(terms[order], np.arange(len(weights) + 1))
        self.gains = 1_000_000_000 * times // (1000 * times + 12 * sizes[self.docs])
        self.n_docs, self.weights = len(sizes), weights

    def search(self, query: list[tuple[int, int]], top: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents that may be among the ``top`` for ``query``, with their exact scores.

        ``query`` lists terms with their number of repeats, the rarest first.  ``least`` is a
        score that ``top`` documents elsewhere are known to reach.
        """
        found = []
        for term, repeats in query:
            entries = slice(self.starts[term], self.starts[term + 1])
            if entries.start < entries.stop and self.weights[term]:
                gains = self.gains[entries] * (self.weights[term] * repeats)
                found.append((self.docs[entries], gains, int(gains.max())))
        left = sum(most for _, _, most in found)
        scores = np.zeros(self.n_docs, np.int64)
        reached = 0
        for place, (docs, gains, most) in enumerate(found):
            if left < reached and len(scores) > top:
                least = max(least, int(np.partition(scores, -top)[-top]))
            if left < least:
                return self._finish(scores, found[place:])
            scores[docs] += gains
            reached, left = reached + most, left - most
        known = np.flatnonzero(scores)
        return known, scores[known]

    def _finish(self, scores: np.ndarray, found: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
        """Adds the remaining terms to the documents that have an accumulator."""
        known = np.flatnonzero(scores)
        sums = scores[known]
        for docs, gains, _ in found:
            if not len(known):
                break
            place = np.minimum(np.searchsorted(docs, known), len(docs) - 1)
            sums += np.where(docs[place] == known, gains[place], 0)
        return known, sums


def _best(hits: DataFrame, groups: list[str], top: int) -> DataFrame:
    order = Window.partitionBy(*groups).orderBy(F.desc("score"), F.col("doc_id").asc_nulls_first())
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _search_blocks(index: DataFrame, queries: list[tuple[int, list[tuple[int, int]]]], weights: np.ndarray, mean: tuple[int, int], top: int) -> DataFrame:
    """``query, doc_id, score`` of the best documents of every block."""
    shared = index.sparkSession.sparkContext.broadcast((queries, weights))
    n_docs, n_terms = mean

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        # The lowest of the best scores that this task has found for each query.
        least = np.zeros(len(queries), np.int64)
        best: list[list] = [[] for _ in queries]

        def take(held: list[pa.RecordBatch]) -> None:
            ids, lengths, terms, times = (pa.chunked_array([batch.column(i) for batch in held]).combine_chunks() for i in range(4))
            sizes = 75 + 25 * lengths.to_numpy() * n_docs // n_terms
            docs = np.repeat(np.arange(len(ids)), np.diff(terms.offsets.to_numpy()))
            block = Block(sizes, docs, terms.flatten().to_numpy(), times.flatten().to_numpy(), weights)
            # A null id comes before all others.
            given, numbers = ids.is_valid().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()
            for place, (_, query) in enumerate(queries):
                known, scores = block.search(query, top, int(least[place]))
                if len(known) > top:
                    near = scores >= np.partition(scores, -top)[-top]
                    known, scores = known[near], scores[near]
                chosen = np.lexsort((numbers[known], given[known], -scores))[:top]
                found = zip((-scores[chosen]).tolist(), given[known[chosen]].tolist(), numbers[known[chosen]].tolist())
                best[place] = sorted([*best[place], *found])[:top]
                if len(best[place]) == top:
                    least[place] = -best[place][-1][0]

        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch.column(2).flatten())
            if size >= ENTRIES_PER_BLOCK:
                take(held)
                held, size = [], 0
        if held:
            take(held)
        rows = [(query, doc_id if given else None, -score) for (query, _), hits in zip(queries, best) for score, given, doc_id in hits]
        if rows:
            arrays = [pa.array(column, pa.int64()) for column in zip(*rows)]
            yield pa.RecordBatch.from_arrays(arrays, ["query", "doc_id", "score"])

    return index.mapInArrow(search, "query bigint, doc_id bigint, score bigint")


def _search(docs: DataFrame, queries: list[tuple[int, bytes]], top: int, folder: str) -> DataFrame:
    spark = docs.sparkSession
    wanted = [(number, Counter(terms_of(text))) for number, text in queries]
    vocabulary = {term: place for place, term in enumerate(sorted(set().union(*(terms for _, terms in wanted))))}
    index = write_table(_index(docs, vocabulary), f"{folder}/index")

    n_docs, n_terms = index.where("length > 0").agg(F.count(F.lit(1)), F.sum("length")).first()
    holders = np.zeros(len(vocabulary), np.int64)
    counted = index.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("docs")).toArrow()
    holders[counted["term"].to_numpy()] = counted["docs"].to_numpy()
    weights = np.array([int(1000 * math.log((2 * n_docs + 2) / (2 * held + 1))) for held in holders.tolist()], np.int64)

    ordered = []
    for number, terms in wanted:
        rarest_first = sorted((holders[vocabulary[term]], vocabulary[term], repeats) for term, repeats in terms.items())
        ordered.append((number, [(term, repeats) for held, term, repeats in rarest_first if held]))
    hits = _search_blocks(index, ordered, weights, (n_docs, n_terms or 1), top)
    # First within groups of tasks, so that no task gets the hits of all others.
    some = _best(hits.withColumn("group", F.spark_partition_id() % 256), ["query", "group"], top)
    return _best(some.drop("rank", "group"), ["query"], top)


def search_documents(docs: DataFrame, queries: DataFrame, top: int = TOP, query_chars: int = QUERY_CHARS) -> DataFrame:
    """The ``top`` documents for each row of ``queries`` (``item_id, text``).

    Terms are runs of digits, letters and characters beyond ASCII, with A-Z lower-cased.  A
    rare term weighs more, repeats in a document count ever less, and long documents are
    marked down (BM25 in whole numbers).  Only scores above 0 count, and equal ones are
    ranked by ascending ``doc_id``, a null id first.

    Null texts have no terms.  Repeated documents are ranked side by side, and repeated
    queries are answered each.  Returns ``item_id, rank, doc_id, score``.  The queries are
    searched in parts of about ``query_chars`` characters, each in one pass over the documents.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "lexical-search")
    texts = queries.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    numbered = write_table(texts.withColumn("query", F.monotonically_increasing_id()), f"{folder}/queries")
    chars = numbered.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = -(-chars // query_chars)
    found = spark.createDataFrame([], "query bigint, doc_id bigint, score bigint, rank int")
    for part in range(parts):
        chosen = numbered.where(F.pmod(F.xxhash64("query"), F.lit(parts)) == part).select("query", "text").collect()
        if chosen:
            queries_here = [(row.query, row.text.encode()) for row in chosen]
            found = found.unionByName(_search(docs, queries_here, top, f"{folder}/{part}"))
    return numbered.select("query", "item_id").join(found, "query").select("item_id", "rank", "doc_id", "score")


def lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that rank highest for each item of the table ``benchmark``."""
    items = spark.read.schema(BENCHMARK).parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return search_documents(read_table(spark, data_dir, "documents"), items)
