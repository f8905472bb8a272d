"""Near-duplicate documents by b-bit MinHash.

A document is the set of its five-word shingles.  Each set keeps 384 minima
under random permutations:

* Bands of five minima give candidates.  There are as many as it takes for two
  sets at the least similarity asked for to share a band with a probability of
  more than 0.999999: 25 for 0.85, 37 for 0.8.
* The lowest four bits of every minimum are packed into a signature.  The share
  of equal positions, corrected for chance agreement, estimates the similarity.

Documents with equal sets count as one from the start, so copies never meet.
In each band bucket, every member is first held against one leader, the member
that shares buckets with most others; in a group of edited copies this is the
text they stem from.  Only members that are still in different components
are then held against each other, if their overlaps with the leader and their
signatures leave a link possible.  All links are confirmed on the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.components import components
from tradeflow.llm.stored import few, stored
from tradeflow.llm.words import Texts, mix, texts_of, windows

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 85
LEAST_PERCENT = 71
"""Below this, the bands would need more minima than there are."""
BAND_MINIMA = 5
BAND_MISSES = 5e-7
MINIMA = 384
LOW_BITS = 4
ESTIMATE_DEVIATIONS = 4.5

_RANDOM = np.random.Generator(np.random.PCG64(2024))
_FACTORS = _RANDOM.integers(0, 1 << 32, MINIMA, dtype=np.uint32) | np.uint32(1)
_OFFSETS = _RANDOM.integers(0, 1 << 32, MINIMA, dtype=np.uint32)
_ROWS_AT_ONCE = 1024

SKETCH = (
    "doc_id long, text_key long, n_shingles long, set_key binary, buckets array<long>, signature array<long>"
)


def band_count(percent: int) -> int:
    """How many bands two sets of this similarity need to share one almost surely."""
    return math.ceil(math.log(BAND_MISSES) / math.log(1 - (percent / 100) ** BAND_MINIMA))


def least_estimate(percent: int) -> float:
    """What the estimate for two sets of this similarity almost surely reaches."""
    chance = 0.5**LOW_BITS
    equal = percent / 100 * (1 - chance) + chance
    return percent / 100 - ESTIMATE_DEVIATIONS * math.sqrt(equal * (1 - equal) / MINIMA) / (1 - chance)


def near_duplicates(documents: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Group ``documents`` (doc_id, text) whose shingle sets are at least ``percent`` (71 to 99) alike.

    Returns one row per input row:

    * ``doc_id``;
    * ``n_shingles``, the size of its set.  A text of one to four words is a
      single shingle; a null text or one without words has none;
    * ``component_id``, the smallest doc_id reachable over links.  Documents
      without shingles are linked with nothing;
    * ``kept``, true for the document that gives its component the name;
    * ``text_key``, Spark's ``xxhash64`` of the text, which tells rows of one doc_id apart.

    Where rows share a doc_id, each is judged by its own text.  Rows without a doc_id
    are left out.  Other columns are ignored.
    """
    if not LEAST_PERCENT <= percent <= 99:
        raise ValueError(f"percent must be from {LEAST_PERCENT} to 99, not {percent}")
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where(
        "doc_id is not null"
    )
    documents = documents.withColumn("text_key", F.xxhash64("text"))
    sketches = stored(documents.mapInArrow(_sketches(band_count(percent)), SKETCH), "near-sketches")
    classes = stored(
        sketches.where("n_shingles > 0")
        .groupBy("set_key")
        .agg(F.min(F.struct("doc_id", "text_key", "n_shingles", "buckets", "signature")).alias("first"))
        .select("set_key", "first.*", F.monotonically_increasing_id().alias("node")),
        "near-classes",
    )
    names = components(_links(classes, documents, percent))
    least = names.join(classes.select("node", "doc_id"), "node").groupBy("component").agg(F.min("doc_id").alias("least"))
    names = names.join(stored(least, "near-components"), "component").select("node", "least")
    classes = (
        classes.select("set_key", "node", "doc_id")
        .join(names, "node", "left")
        .select("set_key", F.coalesce("least", "doc_id").alias("component"))
    )
    return (
        sketches.select("doc_id", "text_key", "n_shingles", "set_key")
        .join(classes, "set_key", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"), "text_key")
        .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"), "text_key")
    )


def _links(classes: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between nodes that connect whatever is linked; within a component some may be left out."""
    members = classes.select("node", "n_shingles", F.explode("buckets").alias("bucket"))
    crowded = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(members.join(crowded, "bucket"), "near-members")

    # Each node's text is that of the row that stands for it, which its doc_id and text_key tell.
    crowd = classes.join(members.select("node").distinct(), "node").select("node", "doc_id", "text_key")
    sets = documents.join(few(stored(crowd, "near-crowd")), ["doc_id", "text_key"])
    sets = stored(sets.select("node", "text").mapInArrow(_sets, "node long, shingles binary").dropDuplicates(["node"]), "near-sets")
    company = members.groupBy("node").agg(F.sum("size").alias("company"))
    leaders = (
        members.join(company, "node")
        .groupBy("bucket")
        .agg(F.max(F.struct("company", -F.col("node"), "node")).alias("top"))
        .select("bucket", F.col("top.node").alias("leader"))
    )
    members = stored(members.join(leaders, "bucket"), "near-led")
    led = members.where("node != leader").select(F.col("node").alias("a"), F.col("leader").alias("b"))
    led = stored(_compared(led.distinct(), sets, percent), "near-leader-pairs")
    links = led.where("linked").select("a", "b")

    names = components(links)
    members = (
        members.join(names, "node", "left")
        .join(led.select(F.col("a").alias("node"), F.col("b").alias("leader"), "common"), ["node", "leader"], "left")
        .select(
            "bucket",
            "node",
            "n_shingles",
            F.coalesce("component", "node").alias("component"),
            F.coalesce("common", "n_shingles").alias("common"),
        )
    )
    mixed = members.groupBy("bucket").agg(
        F.min("component").alias("least"), F.max("component").alias("most"), F.count("*").alias("size")
    )
    members = members.join(mixed.where("least != most and size > 2").select("bucket"), "bucket")
    members = stored(members.join(classes.select("node", "buckets", "signature"), "node"), "near-open")
    rest = stored(_compared(_open_pairs(members, percent), sets, percent), "near-open-pairs")
    return links.union(rest.where("linked").select("a", "b"))


def _open_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pairs in different components that may be linked, each from the first bucket it shares.

    Two members can't have more in common than the smaller of their overlaps with
    the leader plus the smaller of their remainders.
    """
    a, b = members.alias("a"), members.alias("b")
    least_common = F.expr(f"{percent} * (a.n_shingles + b.n_shingles) / {100 + percent}")
    most_common = F.expr(
        "least(a.common, b.common) + least(a.n_shingles - a.common, b.n_shingles - b.common)"
    )
    return a.join(
        b,
        (F.col("a.bucket") == F.col("b.bucket"))
        & (F.col("a.node") < F.col("b.node"))
        & (F.col("a.component") != F.col("b.component"))
        & (most_common >= least_common)
        & (estimate(F.col("a.signature"), F.col("b.signature")) >= least_estimate(percent))
        & (F.array_intersect("a.buckets", "b.buckets")[0] == F.col("a.bucket")),
    ).select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))


def estimate(a: Column, b: Column) -> Column:
    """The similarity of two sets by their packed signatures.

    A signature holds one plane of 384 bits for each of the four low bits.
    Positions differ if any plane does; equal ones agree by chance in one of 16.
    """
    words = MINIMA // 64
    different = F.lit(0)
    for word in range(words):
        planes = [a[word + words * bit].bitwiseXOR(b[word + words * bit]) for bit in range(LOW_BITS)]
        merged = planes[0]
        for plane in planes[1:]:
            merged = merged.bitwiseOR(plane)
        different = different + F.bit_count(merged)
    return 1 - different / MINIMA / (1 - 0.5**LOW_BITS)


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Count what the full sets of each pair (a, b) have in common."""
    first = sets.select(F.col("node").alias("a"), F.col("shingles").alias("first"))
    second = sets.select(F.col("node").alias("b"), F.col("shingles").alias("second"))
    return (
        pairs.join(first, "a").join(second, "b").select("a", "b", "first", "second")
        .mapInArrow(_overlaps(percent), "a long, b long, common long, linked boolean")
    )


def _overlaps(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            common, linked = [], []
            for x, y in zip(batch.column("first"), batch.column("second")):
                x = np.frombuffer(x.as_buffer(), dtype=np.uint64)
                y = np.frombuffer(y.as_buffer(), dtype=np.uint64)
                both = np.sort(np.concatenate([x, y]), kind="stable")
                same = int(np.count_nonzero(both[1:] == both[:-1]))
                common.append(same)
                linked.append(100 * same >= percent * (len(both) - same))
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array(common, pa.int64()), pa.array(linked, pa.bool_())],
                ["a", "b", "common", "linked"],
            )

    return compare


def _shingle_sets(texts: Texts) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    hashes = texts.hashes(lower=True)
    shingles = windows(hashes, SHINGLE_WORDS)
    for start, end in zip(texts.bounds[:-1], texts.bounds[1:]):
        if end - start >= SHINGLE_WORDS:
            yield np.unique(shingles[start : end - SHINGLE_WORDS + 1])
        elif end > start:
            yield windows(hashes[start:end], int(end - start))
        else:
            yield np.zeros(0, dtype=np.uint64)


def _minima(shingles: np.ndarray) -> np.ndarray:
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(MINIMA, 0xFFFFFFFF, dtype=np.uint32)
    for first in range(0, len(values), _ROWS_AT_ONCE):
        some = values[first : first + _ROWS_AT_ONCE, None] * _FACTORS
        some += _OFFSETS
        np.minimum(least, some.min(axis=0), out=least)
    return least


def _sketches(bands: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = np.arange(LOW_BITS, dtype=np.uint32)[None, :, None]
        for batch in batches:
            for texts in texts_of(batch.column("text")):
                sizes, keys, minima = [], [], []
                for shingles in _shingle_sets(texts):
                    sizes.append(len(shingles))
                    keys.append(_key(shingles) if len(shingles) else None)
                    minima.append(_minima(shingles))
                minima = np.array(minima)
                banded = minima[:, : bands * BAND_MINIMA].astype(np.uint64).reshape(-1, bands, BAND_MINIMA)
                buckets = np.broadcast_to(np.arange(bands, dtype=np.uint64), banded.shape[:2])
                for i in range(BAND_MINIMA):
                    buckets = mix(buckets + banded[:, :, i])
                bits = (minima[:, None, :] >> planes & 1).astype(np.uint8)
                packed = np.packbits(bits, axis=2).reshape(len(minima), -1).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(texts.rows.start, len(sizes)),
                        batch.column("text_key").slice(texts.rows.start, len(sizes)),
                        pa.array(sizes, pa.int64()),
                        pa.array(keys, pa.binary()),
                        _lists(buckets.view(np.int64)),
                        _lists(packed),
                    ],
                    ["doc_id", "text_key", "n_shingles", "set_key", "buckets", "signature"],
                )

    return sketch


def _key(shingles: np.ndarray) -> bytes:
    """128 bits that stand for a whole set."""
    total = np.array([shingles.sum(), mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum()], dtype=np.uint64)
    return total.tobytes()


def _lists(values: np.ndarray) -> pa.Array:
    width = values.shape[1]
    offsets = np.arange(0, values.size + 1, width, dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.ascontiguousarray(values).ravel()))


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in texts_of(batch.column("text")):
            sets = [shingles.tobytes() for shingles in _shingle_sets(texts)]
            nodes = batch.column("node").slice(texts.rows.start, len(sets))
            yield pa.RecordBatch.from_arrays([nodes, pa.array(sets, pa.binary())], ["node", "shingles"])
