"""Exact top-k search by BM25 with whole texts as queries.

The queries' words are few next to the documents' and are sent to every executor with
their frequencies among all documents.  The documents are split into words once; what they
share with the queries is written down.  Each task turns its documents into inverted indexes
and searches them by block-max WAND, in bulk:

* A query's words are taken by the most that each adds to any score.  Those of the
  frequent words that together can't lift a document to the query's limit, the lowest
  score still of interest, are set aside; only documents with another word can pass.
* Documents lie in blocks of similar ones, and each frequent word has its maximum in
  each block.  A document is scored in full only if what it has so far and the maxima
  of its block reach the limit.
* Where that would spare little, as for long queries, the most frequent words are added up
  for many queries at once, by a matrix product.

The limit starts as the tenth best score among a sample of the documents and rises as
better ones are found, so no document is lost, and what tasks return stays in
proportion to the queries.  Scores are whole multiples of a small unit, which makes
their sums independent of the order: equal texts get equal scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.llm.stored import stored
from tradeflow.llm.words import texts_of

BEST = 10
K1, B = 1.2, 0.75
QUERY_WORDS_AT_ONCE = 4_000_000
INDEX_WORDS, SAMPLE_WORDS = 4_000_000, 50_000
"""An index has so many words of queries.  Those of the sample start small and double in size, so that
limits rise early."""
FREQUENT_CELLS = 1 << 23
"""The scores of the most frequent words are kept for every document, up to so many in all."""
ROWS_AT_ONCE = 256
BLOCK = 64
MATRIX_WORDS, MATRIX_QUERIES = 512, 256
"""A matrix product adds up so many of the most frequent words for so many queries."""
MATRIX_FROM = 0.5
"""It is used for queries that would otherwise add up more than so many scores for each document."""
ROUNDING = 1e-4
"""The product's error is below this share of a sum."""
UNIT = 2.0**-32
SAMPLE_EVERY, SAMPLE_DOCUMENTS = 8, 8_000
"""One document in eight is in the sample, which is searched in parts of 8,000."""

FOUND = "query_id long, doc_id long, score double"
SHARED = "doc_id long, length long, places binary"
"""A document's number of words, and the places of those that queries have as 32-bit numbers, ascending."""


@dataclass
class Queries:
    """Queries by their number; query i has the words places[bounds[i]] to places[bounds[i + 1] - 1]."""

    ids: np.ndarray
    bounds: np.ndarray
    places: np.ndarray
    words: np.ndarray
    """The hashes of all queries' words, ascending."""
    rarities: np.ndarray
    least: np.ndarray
    """A score that the best documents of each query reach."""
    length: float = 1.0
    """The mean length of a document."""


def similar_documents(documents: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """Find the ``best`` rows of ``documents`` for each row of ``queries`` (both doc_id, text).

    A query consists of all different words of its text.  Words are separated by
    white space; A-Z count as a-z.  Returns ``query_id``, ``rank``, ``doc_id`` and
    ``score``; equal scores are ranked by doc_id.  Documents without any of the
    words aren't returned.  Null and empty texts neither find nor are found, and
    rows without a doc_id are left out.  Queries with the same id are one query of all
    their words; documents with the same id are ranked one by one.
    """
    documents, queries = (
        table.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
        for table in (documents, queries)
    )
    asked = stored(queries.mapInArrow(_different_words, "doc_id long, words array<long>"), "search-queries")
    parts = -(-(asked.agg(F.sum(F.size("words"))).first()[0] or 0) // QUERY_WORDS_AT_ONCE)
    found = documents.sparkSession.createDataFrame([], FOUND)
    if parts:
        words = np.sort(asked.select(F.explode("words").alias("word")).distinct().toArrow()["word"].to_numpy())
        send = documents.sparkSession.sparkContext.broadcast
        shared = stored(documents.mapInArrow(_shared_words(send(words)), SHARED), "search-documents")
        rarities, length = _rarities(shared, len(words))
        part = F.pmod(F.xxhash64("doc_id"), F.lit(parts))
        for i in range(parts):
            queries = _queries(asked.where(part == i).toArrow(), words, rarities, length)
            found = found.union(_found(shared, queries, best))
    return _ranked(found).where(F.col("rank") <= best).select("query_id", "rank", "doc_id", "score")


def _ranked(found: DataFrame) -> DataFrame:
    return found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")))


def _rarities(shared: DataFrame, size: int) -> tuple[np.ndarray, float]:
    """The weight of each word, and the mean length of a document."""
    count, length = shared.where("length > 0").agg(F.count("*"), F.sum("length")).first()
    counted = shared.mapInArrow(_counted(size), "place long, times long")
    counted = counted.groupBy("place").agg(F.sum("times").alias("times")).toArrow()
    times = np.zeros(size)
    times[counted["place"].to_numpy()] = counted["times"].to_numpy()
    return np.log(1 + (count - times + 0.5) / (times + 0.5)), (length or 0) / max(count, 1) or 1.0


def _found(shared: DataFrame, queries: Queries, best: int) -> DataFrame:
    """The best documents for each query, and some more."""
    send = shared.sparkSession.sparkContext.broadcast
    sample = shared.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE_EVERY)) == 0)
    sample = sample.repartition(1 + sample.count() // SAMPLE_DOCUMENTS)
    limits = _ranked(sample.mapInArrow(_searched(send(queries), best, SAMPLE_WORDS), FOUND)).where(F.col("rank") == best).toArrow()
    queries.least[np.searchsorted(queries.ids, limits["query_id"].to_numpy())] = limits["score"].to_numpy()
    return shared.mapInArrow(_searched(send(queries), best), FOUND)


def _different_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different words of each text, as hashes."""
    for batch in batches:
        for texts in texts_of(batch.column("text")):
            hashes = texts.hashes(lower=True).view(np.int64)
            words = [np.unique(hashes[a:b]) for a, b in zip(texts.bounds[:-1], texts.bounds[1:])]
            ids = batch.column("doc_id").slice(texts.rows.start, len(words))
            yield pa.RecordBatch.from_arrays([ids, pa.array(words, pa.list_(pa.int64()))], ["doc_id", "words"])


def _queries(asked: pa.Table, words: np.ndarray, rarities: np.ndarray, length: float) -> Queries:
    """Rows with the same id are one query."""
    lists = asked["words"].combine_chunks()
    places = np.searchsorted(words, lists.flatten().to_numpy())
    ids, numbers = np.unique(asked["doc_id"].to_numpy(), return_inverse=True)
    numbers = np.repeat(numbers, lists.value_lengths().to_numpy())
    numbers, places = np.divmod(np.unique(numbers * len(words) + places), len(words))
    bounds = np.searchsorted(numbers, np.arange(len(ids) + 1))
    return Queries(ids, bounds, places.astype(np.int32), words, rarities, np.zeros(len(ids)), length)


def _shared_words(sent) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The words that each document shares with any query."""

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = sent.value
        for batch in batches:
            for texts in texts_of(batch.column("text")):
                hashes = texts.hashes(lower=True).view(np.int64)
                places = np.searchsorted(words, hashes)
                known = np.flatnonzero(np.take(words, places, mode="clip") == hashes)
                lengths = np.diff(texts.bounds)
                rows = np.repeat(np.arange(len(lengths)), lengths)
                rows, places = np.divmod(np.sort(rows[known] * len(words) + places[known]), len(words))
                bounds = 4 * np.searchsorted(rows, np.arange(len(lengths) + 1))
                ids = batch.column("doc_id").slice(texts.rows.start, len(lengths))
                buffers = [None, *(pa.py_buffer(part.astype(np.int32)) for part in (bounds, places))]
                packed = pa.Array.from_buffers(pa.binary(), len(lengths), buffers)
                yield pa.RecordBatch.from_arrays([ids, pa.array(lengths), packed], ["doc_id", "length", "places"])

    return share


def _unpacked(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The row and the place of each word."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return np.repeat(np.arange(len(column)), np.diff(offsets) // 4), data[offsets[0] : offsets[-1]].view(np.int32)


def _counted(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How many documents hold each word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros(size, dtype=np.int64)
        for batch in batches:
            rows, places = _unpacked(batch.column("places"))
            again = (rows[1:] == rows[:-1]) & (places[1:] == places[:-1])
            times += np.bincount(places, minlength=size) - np.bincount(places[1:][again], minlength=size)
        held = np.flatnonzero(times)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(times[held])], ["place", "times"])

    return count


@dataclass
class Index:
    """Some documents, and the scores of the words that they share with queries, in units."""

    ids: np.ndarray
    starts: np.ndarray
    """Where each word's documents start; word i has holders[starts[i]] to holders[starts[i + 1] - 1]."""
    holders: np.ndarray
    scores: np.ndarray
    frequent: np.ndarray
    """The row that a word has in the following tables, or -1."""
    dense: np.ndarray
    """Each frequent word's score in every document."""
    block_most: np.ndarray
    most: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, lengths: np.ndarray, rows: np.ndarray, places: np.ndarray, queries: Queries) -> Index:
        # Documents are ordered by their first word, whose choice is random: similar documents tend to share it.
        firsts = np.full(len(ids), len(queries.words))
        np.minimum.at(firsts, rows, places)
        order = np.argsort(firsts, kind="stable")
        moved = np.empty_like(order)
        moved[order] = np.arange(len(order))
        ids, lengths, documents = ids[order], lengths[order], len(ids)

        keys, times = np.unique(places.astype(np.int64) * documents + moved[rows], return_counts=True)
        words, holders = np.divmod(keys, documents)
        norm = K1 * (1 - B + B * lengths / queries.length)
        scores = np.rint(queries.rarities[words] * times * (K1 + 1) / (times + norm[holders]) / UNIT)
        held = np.bincount(words, minlength=len(queries.words))
        starts = np.concatenate([[0], np.cumsum(held)])

        size = min(FREQUENT_CELLS // documents, np.count_nonzero(held))
        common = np.argpartition(-held, min(size, len(held) - 1))[:size]
        common = common[np.argsort(-held[common], kind="stable")]
        frequent = np.full(len(held), -1)
        frequent[common] = np.arange(len(common))
        dense = np.zeros((len(common), documents))
        inside = frequent[words] >= 0
        dense[frequent[words[inside]], holders[inside]] = scores[inside]
        block_most = np.maximum.reduceat(dense, np.arange(0, documents, BLOCK), axis=1)
        return cls(ids, starts, holders, scores, frequent, dense, block_most, block_most.max(axis=1, initial=0))

    def search(self, words: np.ndarray, limit: float) -> tuple[np.ndarray, np.ndarray]:
        """The documents that score ``limit`` or more for a query's words, and their scores."""
        return self._pruned(*self._parted(words, limit), limit)

    def _pruned(self, aside: np.ndarray, needed: np.ndarray, limit: float) -> tuple[np.ndarray, np.ndarray]:
        scores = self._sums(needed)
        reach = np.repeat(self.block_most[aside].sum(axis=0), BLOCK)[: len(scores)]
        found = np.flatnonzero((scores > 0) & (scores + reach >= limit))
        full = scores[found] + self.dense[np.ix_(aside, found)].sum(axis=0)
        return found[full >= limit], full[full >= limit]

    def search_all(self, queries: list[np.ndarray], limits: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Search for many queries; returns the number of each with its documents and their scores."""
        long = []
        for i, words in enumerate(queries):
            aside, needed = self._parted(words, limits[i])
            if (self.starts[needed + 1] - self.starts[needed]).sum() > MATRIX_FROM * len(self.ids):
                long.append(i)
            else:
                yield i, *self._pruned(aside, needed, limits[i])
        matrix = self.dense[:MATRIX_WORDS].astype(np.float32)
        for start in range(0, len(long), MATRIX_QUERIES):
            some = long[start : start + MATRIX_QUERIES]
            rows = [self.frequent[queries[i]] for i in some]
            inside = [(row >= 0) & (row < len(matrix)) for row in rows]
            chosen = np.zeros((len(some), len(matrix)), dtype=np.float32)
            for j, row in enumerate(rows):
                chosen[j, row[inside[j]]] = 1
            for i, row, known, sums in zip(some, rows, inside, chosen @ matrix):
                scores = self._sums(queries[i][~known])
                # The product is rounded; what is near the limit is added up again, exactly.
                found = np.flatnonzero(scores + sums >= limits[i] * (1 - ROUNDING))
                full = scores[found] + self.dense[np.ix_(row[known], found)].sum(axis=0)
                kept = (full >= limits[i]) & (full > 0)
                yield i, found[kept], full[kept]

    def _parted(self, words: np.ndarray, limit: float) -> tuple[np.ndarray, np.ndarray]:
        """The rows of frequent words that can't reach the limit together, and the other words."""
        rows = self.frequent[words]
        rows = rows[rows >= 0]
        rows = rows[np.argsort(self.most[rows])]
        aside = rows[: np.searchsorted(np.cumsum(self.most[rows]), limit)]
        put = np.zeros(len(self.most) + 1, dtype=bool)
        put[aside] = True
        return aside, words[~put[self.frequent[words]]]

    def _sums(self, words: np.ndarray) -> np.ndarray:
        """What the words add to the score of each document."""
        starts = self.starts[words]
        counts = self.starts[words + 1] - starts
        ends = np.cumsum(counts)
        if not len(ends) or not ends[-1]:
            return np.zeros(len(self.ids))
        entries = np.repeat(starts - ends + counts, counts)
        entries += np.arange(ends[-1])
        return np.bincount(self.holders[entries], self.scores[entries], len(self.ids))


def _indexes(batches: Iterator[pa.RecordBatch], queries: Queries, enough: int) -> Iterator[Index]:
    ids, lengths, rows, places = [], [], [], []
    documents = size = 0
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_ONCE):
            some = batch.slice(start, ROWS_AT_ONCE)
            held, known = _unpacked(some.column("places"))
            rows.append(held + documents)
            places.append(known)
            lengths.append(some.column("length").to_numpy())
            ids.append(some.column("doc_id").to_numpy())
            documents += len(some)
            size += len(known)
            if size >= enough:
                yield Index.of(*map(np.concatenate, (ids, lengths, rows, places)), queries)
                ids, lengths, rows, places = [], [], [], []
                documents = size = 0
                enough = min(2 * enough, INDEX_WORDS)
    if size:
        yield Index.of(*map(np.concatenate, (ids, lengths, rows, places)), queries)


def _searched(sent, best: int, enough: int = INDEX_WORDS) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = sent.value
        limits = queries.least / UNIT
        asked = np.split(queries.places, queries.bounds[1:-1])
        found: list[tuple[np.ndarray, np.ndarray] | None] = [None] * len(limits)
        for index in _indexes(batches, queries, enough):
            for i, rows, scores in index.search_all(asked, limits.copy()):
                if not len(rows):
                    continue
                ids = index.ids[rows]
                if found[i]:
                    ids, scores = np.concatenate([found[i][0], ids]), np.concatenate([found[i][1], scores])
                if len(ids) >= best:
                    top = np.lexsort((ids, -scores))[:best]
                    ids, scores = ids[top], scores[top]
                    limits[i] = max(limits[i], scores[-1])
                found[i] = ids, scores
        some = [i for i, best_ones in enumerate(found) if best_ones]
        if some:
            ids, scores = (np.concatenate(column) for column in zip(*(found[i] for i in some)))
            asked = np.repeat(queries.ids[some], [len(found[i][0]) for i in some])
            yield pa.RecordBatch.from_arrays([pa.array(asked), pa.array(ids), pa.array(scores * UNIT)], ["query_id", "doc_id", "score"])

    return search
