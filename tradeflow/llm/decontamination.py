"""Benchmark items that leaked into documents, found with SimHash.

Words are runs of letters and digits in lower case.  An item is compared with
windows of its own length:

1. A five-word shingle that a document shares with an item puts a window of the
   item's length where the two line up.  Similar windows always share some.  A
   window ends where the document does, so that items cut off there are found.
2. Each window and each item gets a 64-bit SimHash of its words.
3. Fingerprints are split into four blocks of 16 bits.  If two differ in at most
   15 bits, some block differs in at most three, so looking up every item block
   with up to three bits flipped finds all fingerprints within that radius.
4. Candidates are confirmed by the weighted Jaccard similarity of their shingles,
   each weighing as often as it occurs.

Everything runs as Spark's built-in functions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.stored import few, stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BLOCKS, BLOCK_BITS, BLOCK_FLIPS = 4, 16, 3
RADIUS = BLOCKS * (BLOCK_FLIPS + 1) - 1


def leaked_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find items of ``benchmark`` (item_id, text) in ``documents`` (doc_id, text).

    Returns a row for each document and item that it holds: ``doc_id``,
    ``item_id``, ``similarity`` (0.8 or more, of the best window),
    ``first_word`` (the window's place in the document, from 0) and ``n_words``,
    less than the item's where the document begins or ends within it.

    An item of one to four words is a single shingle, so that only the same words in
    the same order count as a leak.  Null and empty texts, and items without words,
    match nothing.  Rows without an id are left out.  Other columns are ignored.
    """
    items = benchmark.select("item_id", _words(F.col("text")).alias("words"))
    items = items.where("item_id is not null and size(words) > 0").withColumn(
        "shingles", _shingles(F.col("words"), _shingle_size(F.size("words")))
    )
    items = stored(items.select("item_id", F.size("words").alias("n_words"), "shingles", _simhash(F.col("words")).alias("print")).distinct(), "benchmark-items")
    places = stored(_places(documents, items), "benchmark-places")
    texts = documents.where("doc_id is not null").select("doc_id", "text")
    found = texts.join(few(places), "doc_id").select("doc_id", "windows", _words(F.col("text")).alias("words"))
    found = (
        found.select(
            "doc_id",
            F.explode(
                F.transform(
                    "windows",
                    lambda w: F.struct(
                        w["first_word"].alias("first_word"),
                        w["item_words"].alias("item_words"),
                        F.slice("words", w["first_word"] + 1, w["n_words"]).alias("words"),
                    ),
                )
            ).alias("window"),
        )
        .select("doc_id", "window.*")
        .select(
            "doc_id",
            "first_word",
            "item_words",
            F.size("words").alias("n_words"),
            _shingles(F.col("words"), _shingle_size(F.col("item_words"))).alias("found"),
            _simhash(F.col("words")).alias("found_print"),
        )
    )
    similarity = _weighted_similarity(F.col("found"), F.col("shingles"))
    return (
        _within_radius(stored(found, "benchmark-windows"), items)
        .withColumn("similarity", similarity)
        .where(F.col("similarity") >= SIMILARITY)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("similarity", -F.col("first_word"), "first_word", "n_words")).alias("best"))
        .select("doc_id", "item_id", "best.similarity", "best.first_word", "best.n_words")
    )


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once even where it is used within a lambda."""
    return F.transform(F.array(value), use)[0]


def _hashes(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _shingle_size(item_words: Column) -> Column:
    """How many words make a shingle of an item."""
    return F.least(item_words, F.lit(SHINGLE_WORDS))


def _shingles(words: Column, size: Column | int = SHINGLE_WORDS) -> Column:
    """A hash of every ``size`` consecutive words."""

    def hashed(words: Column) -> Column:
        starts = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - size + 1)).otherwise(
            F.array().cast("array<int>")
        )
        return F.transform(starts, lambda start: F.xxhash64(F.slice(words, start, size)))

    return _with(_hashes(words), hashed)


def _simhash(words: Column) -> Column:
    """The 64 bits that are set in most of the words' hashes."""

    def voted(hashes: Column) -> Column:
        def bit(place: int) -> Column:
            votes = F.aggregate(hashes, F.lit(0), lambda total, value: total + F.getbit(value, F.lit(place)))
            return F.shiftleft((2 * votes > F.size(hashes)).cast("long"), place)

        return reduce(Column.bitwiseOR, [bit(place) for place in range(64)])

    return _with(_hashes(words), voted)


def _places(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Where windows of each document line up with an item: doc_id and windows (first_word, n_words, item_words).

    Where an item would begin before the document, one window leaves out the
    words before it and another has as many more at its end.
    """
    wanted = items.select(F.col("n_words").alias("item_words"), F.posexplode("shingles").alias("offset", "shingle")).distinct()
    wanted = stored(wanted, "benchmark-shingles")
    words = documents.where("doc_id is not null").select("doc_id", _words(F.col("text")).alias("words"))
    short = wanted.where(f"item_words < {SHINGLE_WORDS}").select("item_words").distinct().collect()
    held = reduce(
        DataFrame.union,
        (
            words.select("doc_id", F.posexplode(_shingles(F.col("words"), size)).alias("position", "shingle"))
            for size in [SHINGLE_WORDS, *(row["item_words"] for row in short)]
        ),
    )
    start = F.col("position") - F.col("offset")

    def window(size: Column) -> Column:
        return F.struct(F.greatest(start, F.lit(0)).alias("first_word"), size.alias("n_words"), "item_words")

    whole, rest = F.col("item_words"), F.col("item_words") + F.least(start, F.lit(0))
    return (
        held.join(few(wanted), "shingle")
        .select("doc_id", F.explode(F.array_distinct(F.array(window(whole), window(rest)))).alias("window"))
        .groupBy("doc_id")
        .agg(F.collect_set("window").alias("windows"))
    )


def _within_radius(windows: DataFrame, items: DataFrame) -> DataFrame:
    """Windows with each item of the length they were placed for whose fingerprint differs in at most RADIUS bits."""
    flips = [sum(1 << bit for bit in bits) for n in range(BLOCK_FLIPS + 1) for bits in combinations(range(BLOCK_BITS), n)]

    def blocks(fingerprint: str) -> Column:
        cut = [
            F.shiftrightunsigned(fingerprint, BLOCK_BITS * i).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))
            for i in range(BLOCKS)
        ]
        return F.posexplode(F.array(*cut)).alias("block", "bits")

    items = items.select("item_id", F.col("n_words").alias("item_words"), "shingles", "print", blocks("print"))
    near = items.select(
        "item_id", "item_words", "print", "block",
        F.explode(F.transform(F.lit(flips), lambda flip: F.col("bits").bitwiseXOR(flip.cast("long")))).alias("bits"),
    )
    pairs = (
        windows.select("doc_id", "first_word", "n_words", "item_words", "found_print", blocks("found_print"))
        .join(near, ["item_words", "block", "bits"])
        .where(F.bit_count(F.col("print").bitwiseXOR(F.col("found_print"))) <= RADIUS)
        .select("doc_id", "first_word", "n_words", "item_words", "item_id")
        .distinct()
    )
    return pairs.join(windows, ["doc_id", "first_word", "n_words", "item_words"]).join(
        items.select("item_id", "item_words", "shingles").distinct(), ["item_id", "item_words"]
    )


def _weighted_similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two lists, each value weighing as often as it occurs."""

    def times(values: Column, value: Column) -> Column:
        return F.size(F.filter(values, lambda other: other == value))

    common = F.aggregate(
        F.array_intersect(a, b), F.lit(0), lambda total, value: total + F.least(times(a, value), times(b, value))
    )
    return common / (F.size(a) + F.size(b) - common)
