"""Removal of passages of 50 or more words that an earlier document holds too.

Hashing every run of 50 words would move more data than the texts themselves.
Instead, 20-word anchors are taken at the positions of a difference cover: for
any two positions in two documents there is a shift below the period that puts
both on the cover.  With a period of 31 and anchors of 20 words, any two equal
runs of 50 words therefore share an anchor at the same place within them.  Only
around anchors that several documents hold are full runs hashed and compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.stored import few, stored
from tradeflow.llm.words import texts_of, windows

RUN_WORDS = 50
PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)
"""Every number modulo the period is the difference of two of these."""
ANCHOR_WORDS = RUN_WORDS - PERIOD + 1


def without_repeated_passages(documents: DataFrame) -> DataFrame:
    """Remove what an earlier document of ``documents`` (doc_id, text) says in the same words.

    Words are separated by white space and compared unchanged.  A word goes if it
    lies in a run of 50 words that also occurs in a document with a smaller
    doc_id; runs are compared as they stand in the input.  Returns one row per
    input row: ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` (of the
    kept words joined by single spaces) and ``kept_text``, which is null where
    nothing was removed and the document stays as it is.

    A null text has no words.  Rows that share a doc_id don't count as earlier
    than one another.  Rows without a doc_id are left out, and other columns are
    ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where(
        "doc_id is not null"
    )
    whole = stored(documents.mapInArrow(_whole, "doc_id long, n_words long, sha binary"), "passage-texts")
    first = whole.where(f"n_words >= {RUN_WORDS}").groupBy("sha").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    # Joins with written tables can be split where a text or passage is very frequent; joins with aggregates can't.
    first = stored(first.where("first_id < last_id").drop("last_id"), "passage-first-copies")

    # All of a copy is in the first document of its kind, so only that one is searched.
    copies = (
        whole.join(first, "sha", "left")
        .groupBy("doc_id")
        .agg(F.min(F.coalesce(F.col("first_id") < F.col("doc_id"), F.lit(False))).alias("copied"))
        .where("copied")
        .select("doc_id")
    )
    documents = documents.join(few(stored(copies, "passage-copies")), "doc_id", "left_anti")
    anchors = documents.mapInArrow(_anchors, "anchor long, doc_id long, position int")
    common = anchors.groupBy("anchor").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
    common = stored(common.where("least != most").select("anchor"), "passage-anchors")
    places = (
        anchors.join(common, "anchor")
        .groupBy("doc_id")
        .agg(F.collect_list("position").alias("positions"))
    )
    suspects = documents.join(places, "doc_id").withColumn("text_key", F.xxhash64("text"))
    suspects = stored(suspects, "passage-suspects")

    runs = stored(suspects.mapInArrow(_runs, "run long, doc_id long, text_key long, start int"), "passage-runs")
    earliest = runs.groupBy("run").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
    earliest = stored(earliest.where("earliest < latest").drop("latest"), "passage-earliest")
    repeated = (
        runs.join(earliest, "run")
        .where("earliest < doc_id")
        .groupBy("doc_id", "text_key")
        .agg(F.collect_list("start").alias("starts"))
    )
    cut = (
        suspects.drop("positions")
        .join(repeated, ["doc_id", "text_key"])
        .mapInArrow(_cut, "doc_id long, sha binary, n_removed long, kept_sha binary, kept_text string")
        .dropDuplicates(["doc_id", "sha"])
    )
    copied = F.col("first_id") < F.col("doc_id")
    return (
        whole.join(first, "sha", "left")
        .join(cut, ["doc_id", "sha"], "left")
        .select(
            "doc_id",
            "n_words",
            F.when(copied, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
            F.when(copied, F.lit(hashlib.sha256().hexdigest()))
            .otherwise(F.lower(F.hex(F.coalesce("kept_sha", "sha"))))
            .alias("kept_sha256"),
            F.when(copied, F.lit("")).otherwise(F.col("kept_text")).alias("kept_text"),
        )
    )


def _words(text: pa.Scalar) -> list[bytes]:
    return text.as_buffer().to_pybytes().split() if text.is_valid else []


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, hashes = [], []
        for text in batch.column("text"):
            words = _words(text)
            counts.append(len(words))
            hashes.append(hashlib.sha256(b" ".join(words)).digest())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(hashes, pa.binary())],
            ["doc_id", "n_words", "sha"],
        )


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    covered = np.isin(np.arange(PERIOD), COVER)
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        for texts in texts_of(batch.column("text")):
            anchors = windows(texts.hashes(), ANCHOR_WORDS)
            sizes = np.diff(texts.bounds)
            row = np.repeat(np.arange(len(sizes)), sizes)[: len(anchors)]
            position = np.arange(len(anchors)) - texts.bounds[row]
            taken = covered[position % PERIOD] & (position + ANCHOR_WORDS <= sizes[row]) & (sizes[row] >= RUN_WORDS)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(anchors[taken].view(np.int64)),
                    pa.array(ids[texts.rows][row[taken]]),
                    pa.array(position[taken].astype(np.int32)),
                ],
                ["anchor", "doc_id", "position"],
            )


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of 50 words that cover a common anchor."""
    for batch in batches:
        ids, keys = batch.column("doc_id").to_numpy(), batch.column("text_key").to_numpy()
        for texts in texts_of(batch.column("text")):
            runs = windows(texts.hashes(), RUN_WORDS)
            for row, (start, end) in enumerate(zip(texts.bounds[:-1], texts.bounds[1:]), texts.rows.start):
                count = end - start - RUN_WORDS + 1
                if count < 1:
                    continue
                positions = batch.column("positions")[row].values.to_numpy(zero_copy_only=False)
                reach = RUN_WORDS - ANCHOR_WORDS
                # Shifted by their reach, so that no interval starts below 0.
                near = np.flatnonzero(_covered(positions, reach + 1, count + reach)[reach:])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(runs[start : start + count][near].view(np.int64)),
                        pa.array(np.full(len(near), ids[row])),
                        pa.array(np.full(len(near), keys[row])),
                        pa.array(near.astype(np.int32)),
                    ],
                    ["run", "doc_id", "text_key", "start"],
                )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, starts in zip(batch.column("text"), batch.column("starts")):
            words = _words(text)
            kept = ~_covered(starts.values.to_numpy(zero_copy_only=False), RUN_WORDS, len(words))
            text_left = b" ".join(compress(words, kept))
            rows.append(
                (
                    hashlib.sha256(b" ".join(words)).digest(),
                    int(len(words) - kept.sum()),
                    hashlib.sha256(text_left).digest(),
                    text_left.decode(),
                )
            )
        sha, removed, kept_sha, kept_text = zip(*rows) if rows else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(sha, pa.binary()),
                pa.array(removed, pa.int64()),
                pa.array(kept_sha, pa.binary()),
                pa.array(kept_text, pa.string()),
            ],
            ["doc_id", "sha", "n_removed", "kept_sha", "kept_text"],
        )


def _covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in an interval of ``length`` from one of ``starts``."""
    change = np.zeros(size + length + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + length, -1)
    return np.cumsum(change)[:size] > 0
