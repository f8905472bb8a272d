"""A training mixture that takes each source's words in proportion to a weight.

Each source's documents are laid end to end and packed into blocks of equal length.
Output shards draw how many blocks they take from each source; a source's draws
over all shards follow a multinomial distribution and add up to its target.  Its
draws number its blocks in a pseudorandom order, one permutation after another,
so every block is taken before any is taken again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.llm.stored import stored
from tradeflow.llm.words import mix, texts_of

BLOCK_WORDS = 32
"""A source's words meet its target to within half a block."""
TRAINING_WORDS = 1024
"""The length of the blocks that a training text is made of."""
WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
SHARD_BLOCKS = 1 << 16
STRETCH_DOCUMENTS = 5_000
"""So many documents of a source are laid out by one task."""
DRAWS_AT_ONCE = 1 << 16

WORD = r"[^\x20\x09-\x0D]+"


def mixture(documents: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """How often the mixture takes each of ``documents`` (doc_id, text, source).

    Sources weigh 1, 2, 3, 1, ... in code point order, null last.  They share as
    many words as the documents have; a source gets three times its own size at
    most, and the others share the excess by weight.

    Returns one row per input row: ``doc_id``, ``size`` in words, the
    ``source_size``, the source's ``target`` and ``taken``, the words that the
    mixture takes from the document, repeats counted.  Null and empty texts have
    no words.  The result depends on nothing but the input rows.
    """
    sizes = documents.select("doc_id", "source", _size().alias("size"))
    sources, laid = _layout(sizes, block_words)
    times = _draws(sources).groupBy("source_no", "block").agg(F.count("*").alias("times"))
    taken = (
        _blocks_of(laid, block_words)
        .join(_many(times), ["source_no", "block"])
        .groupBy("source_no", "start", "size")
        .agg(F.sum(F.col("words") * F.col("times")).alias("taken"))
    )
    return (
        laid.join(taken, ["source_no", "start", "size"], "left")
        .join(sources.select("source_no", "source_size", "target"), "source_no")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken"))
    )


def mixed_text(documents: DataFrame, block_words: int = TRAINING_WORDS) -> DataFrame:
    """The mixture's text: the pieces of documents that each output shard takes.

    Sources and null or empty texts are treated as in :func:`mixture`.

    Returns ``shard``, ``draw`` (numbered within the source), ``source``,
    ``doc_id``, ``first_word`` (of the piece in its document), ``n_words`` and
    ``text``.  A block that spans several documents gives a piece of each.
    """
    documents = documents.select("doc_id", "source", "text", _size().alias("size"))
    named = documents.withColumn("text_key", F.xxhash64("text"))
    sources, laid = _layout(named.drop("text"), block_words)
    pieces = (
        named.where("size > 0")
        .select("doc_id", "text_key", "text")
        .dropDuplicates(["doc_id", "text_key"])
        .join(laid.where("size > 0"), ["doc_id", "text_key"])
        .mapInArrow(_pieces(block_words), "doc_id long, source_no int, block long, first_word long, n_words long, text string")
    )
    return (
        pieces.join(_many(_draws(sources)), ["source_no", "block"])
        .join(sources.select("source_no", "source"), "source_no")
        .select("shard", "draw", "source", "doc_id", "first_word", "n_words", "text")
    )


def _size():
    return F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")


def _many(draws: DataFrame) -> DataFrame:
    """Have both sides of a join with ``draws`` shuffled.

    Spark takes them for as few as the sources that they are made from, and would send
    them all through the driver.
    """
    return draws.hint("merge")


def _layout(sizes: DataFrame, block_words: int) -> tuple[DataFrame, DataFrame]:
    """The sources with their targets, and each document's first word in its source's order."""
    sizes = stored(sizes, "mixture-sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    sources = stored(_targets(totals, block_words), "mixture-sources")
    stretch = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("documents") / STRETCH_DOCUMENTS))
    same_source = sizes["source"].eqNullSafe(sources["source"])
    laid = sizes.join(sources.select("source", "source_no", "documents"), same_source).drop("source")
    laid = laid.withColumn("stretch", stretch).drop("documents")
    within = Window.partitionBy("source_no", "stretch").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("source_no").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = (
        laid.groupBy("source_no", "stretch")
        .agg(F.sum("size").alias("words"))
        .select("source_no", "stretch", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset"))
    )
    laid = (
        laid.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(stretches, ["source_no", "stretch"])
        .withColumn("start", F.col("start") + F.col("offset"))
        .drop("stretch", "offset")
    )
    return sources, stored(laid, "mixture-layout")


def _targets(totals: DataFrame, block_words: int) -> DataFrame:
    """Add each source's number, target and count of blocks and draws.

    If sources are taken in the order in which they reach their limit, the share
    that a unit of weight gets is the largest that is left at any of them.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.lit(list(WEIGHTS))[F.pmod(F.col("source_no") - 1, F.lit(len(WEIGHTS)))]
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    rest = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    blocks = F.ceil(F.col("source_size") / block_words)
    draws = F.round(F.col("target") / F.col("source_size") * F.col("blocks")).cast("long")
    return (
        totals.withColumn("source_no", F.row_number().over(order))
        .withColumn("weight", weight)
        .withColumn("most", MOST_REPEATS * F.col("source_size"))
        .withColumn("unit", left / F.sum("weight").over(rest))
        .withColumn("target", F.least(F.col("most").cast("double"), F.max("unit").over(everything) * F.col("weight")))
        .withColumn("blocks", blocks)
        .withColumn("draws", F.when(F.col("blocks") > 0, F.least(draws, MOST_REPEATS * F.col("blocks"))).otherwise(0))
        .withColumn("shards", F.ceil(F.sum("draws").over(everything) / SHARD_BLOCKS))
        .select("source", "source_no", "source_size", "documents", "target", "blocks", "draws", "shards")
    )


def _draws(sources: DataFrame) -> DataFrame:
    """Each block that a shard takes: source_no, shard, draw, block."""
    counts = sources.where("draws > 0").mapInArrow(
        _shard_counts, "source_no int, blocks long, shard long, first long, count long"
    )
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("count") - 1, F.lit(DRAWS_AT_ONCE).cast("long")))
    return (
        counts.withColumn("part", parts)
        .select(
            "source_no",
            "blocks",
            "shard",
            (F.col("first") + F.col("part")).alias("first"),
            F.least(F.col("count") - F.col("part"), F.lit(DRAWS_AT_ONCE)).alias("count"),
        )
        .repartition("source_no", "shard", "first")
        .mapInArrow(_drawn_blocks, "source_no int, shard long, draw long, block long")
    )


def _shard_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for source in batch.to_pylist():
            random = np.random.Generator(np.random.PCG64(source["source_no"]))
            shards = source["shards"]
            counts = random.multinomial(source["draws"], np.full(shards, 1 / shards))
            firsts = np.cumsum(counts) - counts
            some = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(some), source["source_no"], dtype=np.int32)),
                    pa.array(np.full(len(some), source["blocks"])),
                    pa.array(some),
                    pa.array(firsts[some]),
                    pa.array(counts[some]),
                ],
                ["source_no", "blocks", "shard", "first", "count"],
            )


def _drawn_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in batch.to_pylist():
            draws = np.arange(part["first"], part["first"] + part["count"])
            rounds, places = np.divmod(draws, part["blocks"])
            blocks = permuted(places, rounds, part["blocks"], part["source_no"])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(draws), part["source_no"], dtype=np.int32)),
                    pa.array(np.full(len(draws), part["shard"])),
                    pa.array(draws),
                    pa.array(blocks),
                ],
                ["source_no", "shard", "draw", "block"],
            )


def permuted(places: np.ndarray, rounds: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Where a pseudorandom permutation of 0 to ``size`` - 1 puts each place.

    There is one permutation for each seed and round.  A four-step Feistel network
    permutes the next larger power of four; what falls outside goes through again.
    """
    half = max(1, ((int(size) - 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)
    keys = mix(rounds.astype(np.uint64) + np.uint64(seed << 32))
    out = places.astype(np.uint64)
    pending = np.arange(len(out))
    while len(pending):
        left, right = out[pending] >> np.uint64(half), out[pending] & low
        for step in range(4):
            left, right = right, left ^ (mix(right + keys[pending] + np.uint64(step << 48)) & low)
        out[pending] = left << np.uint64(half) | right
        pending = pending[out[pending] >= size]
    return out.astype(np.int64)


def _blocks_of(laid: DataFrame, block_words: int) -> DataFrame:
    """Which blocks each document lies in, with the words it has there."""
    start, end = F.col("start"), F.col("start") + F.col("size")
    block = F.explode(F.sequence(F.floor(start / block_words), F.floor((end - 1) / block_words)))
    return (
        laid.where("size > 0")
        .select("source_no", "start", "size", block.alias("block"))
        .withColumn(
            "words",
            F.least(end, (F.col("block") + 1) * block_words) - F.greatest(start, F.col("block") * block_words),
        )
    )


def _pieces(block_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut each document's text where blocks end; within a piece white space stays as it is."""
    names = ["doc_id", "source_no", "block", "first_word", "n_words", "text"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.string()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(name).to_pylist() for name in ("doc_id", "source_no", "start")]
            for texts in texts_of(batch.column("text")):
                rows = []
                for row, a, b in zip(range(texts.rows.start, texts.rows.stop), texts.bounds[:-1], texts.bounds[1:]):
                    doc_id, source_no, start = (column[row] for column in columns)
                    size = int(b - a)
                    cuts = [0, *range(block_words - start % block_words, size, block_words), size]
                    for first, last in zip(cuts, cuts[1:]):
                        text = texts.data[texts.starts[a + first] : texts.ends[a + last - 1]].tobytes().decode()
                        rows.append((doc_id, source_no, (start + first) // block_words, first, last - first, text))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return cut
