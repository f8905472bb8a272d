"""Toxicity scores from gradient-boosted trees over a few dense features.

The features count abusive words, how close they stand to a second-person
pronoun, capitals, exclamation, and words disguised by digits or signs between
their letters.  The word list starts from common insults and grows by word stems
that the labelled documents use mostly in toxic texts.  An isotonic regression turns the
trees' output into a probability.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.stored import stored

TRAINING_ROWS = 20_000
"""The models learn from so many labelled documents at most, chosen by a hash of their id."""
LEARNED_STEMS = 100
STEM_LETTERS = 5
LEAST_USES = 5
LEAST_RATIO = 10

# Common insults and abusive adjectives in English, French, German and Spanish.
INSULTS = """
idiot idiots stupid moron morons dumb loser losers scum trash garbage filth vermin worthless pathetic disgusting
clown fool imbecile bastard bitch asshole fuck fucking shit crap jerk creep freak coward parasite retard slut whore
connard connasse salope abruti imbécile crétin débile ordure minable dégueulasse
arschloch idioten dummkopf abschaum drecksack trottel erbärmlich widerlich wertlos
idiota imbécil estúpido estúpida basura escoria cabrón gilipollas patético asqueroso inútil
""".split()
# Second-person pronouns in the same languages.
SECOND_PERSON = frozenset("you your yours yourself u ur tu te toi ton vous votre du dich dir dein ihr euch tú ti usted".split())
NEAR_WORDS = 5

# Signs and digits that stand for letters in disguised words.
DISGUISES = str.maketrans("013457@$!|", "oieastasil")
_WORD = re.compile(r"[^\W\d_]+")
_DISGUISED = re.compile(r"(?<!\S)[^\W\d_]++[\d@$!|*._-]++[^\W\d_]\S*+")
_REPEATED = re.compile(r"(.)\1+")
_CAPITALS = re.compile(r"\b[A-ZÀ-ÖØ-Þ]{3,}\b")

FEATURES = (
    "abuse density", "abuse count", "share near second person", "capitals", "exclamation", "disguised abuse", "length"
)


def toxicity_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score ``documents`` (doc_id, text), having learned from ``labels`` (doc_id, toxic).

    A fifth of the documents, those whose id has a CRC-32 divisible by 5, is held
    out: their labels are never learned from.  Returns one row per input row:
    ``doc_id``, ``held_out``, ``score`` (the probability of label 1) and
    ``predicted`` (1 from a score of 0.5).

    Null and empty texts are scored as texts without words.  Labels other than 0
    and 1 are ignored, and so are rows without a doc_id.  With labels of one
    kind or none, every score is the share of label 1.
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where(
        "doc_id is not null"
    )
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    chosen = (
        labels.where("toxic in (0, 1) and doc_id is not null")
        .where(~held_out)
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max("toxic").cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(TRAINING_ROWS)
    )
    labelled = stored(documents.join(F.broadcast(chosen), "doc_id"), "toxicity-labelled")
    measured = _measured(_word_list(labelled.where(_learned_from())))
    training = stored(
        measured(labelled).join(labelled.select("doc_id", "label").distinct(), "doc_id"), "toxicity-training"
    )
    kinds = training.agg(F.avg("label").alias("share"), F.countDistinct("label").alias("kinds")).first()
    scored = measured(documents).withColumn("held_out", held_out)
    if kinds["kinds"] < 2:
        scored = scored.withColumn("score", F.lit(kinds["share"] or 0.0))
    else:
        scored = _model(training)(scored)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def _model(training: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Fit the trees on three quarters of the rows, and the calibration on the quarter that they haven't seen.

    Where either part has labels of one kind only, all rows serve for both.
    """
    parts = training.groupBy(_learned_from().alias("learned_from")).agg(F.countDistinct("label").alias("kinds"))
    if parts.where("kinds = 2").count() == 2:
        unseen, training = training.where(~_learned_from()), training.where(_learned_from())
    else:
        unseen = training
    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.2, minInstancesPerNode=3, seed=1).fit(
        training.withColumn("features", array_to_vector("values")).coalesce(1)
    )

    def raw(rows: DataFrame) -> DataFrame:
        rows = trees.transform(rows.withColumn("features", array_to_vector("values")))
        return rows.withColumn("raw", vector_to_array("probability")[1])

    curve = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(
        raw(unseen).select("raw", "label")
    )
    return lambda rows: curve.transform(raw(rows))


def _learned_from() -> Column:
    """Whether words and trees are learned from a labelled document; the others calibrate the scores."""
    return F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(4)) > 0


def _word_list(labelled: DataFrame) -> frozenset[str]:
    """The insults, and stems with a closing hyphen that stand out in toxic documents.

    A use is a word together with the one before it, so that a text and its
    copies count once.
    """
    uses = labelled.mapInArrow(_uses, "stem string, use long, label double").distinct()
    counts = uses.groupBy("stem").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    totals = labelled.agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")).first()
    ratio = (F.col("toxic") + 0.5) / (F.col("clean") + 0.5) * ((totals["clean"] or 0) + 1) / ((totals["toxic"] or 0) + 1)
    learned = (
        counts.where((F.col("toxic") >= LEAST_USES) & (ratio >= LEAST_RATIO))
        .orderBy(F.desc(F.log(ratio) * F.sqrt("toxic")), "stem")
        .limit(LEARNED_STEMS)
    )
    return frozenset(INSULTS) | {row["stem"] + "-" for row in learned.collect()}


def _uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import xxhash

    for batch in batches:
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            words = _WORD.findall((text or "").lower())
            uses = set(zip(words, ["", *words]))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([word[:STEM_LETTERS] for word, _ in uses], pa.string()),
                    pa.array([xxhash.xxh64_intdigest(f"{before} {word}") >> 1 for word, before in uses], pa.int64()),
                    pa.array([label] * len(uses), pa.float64()),
                ],
                ["stem", "use", "label"],
            )


def _measured(abuse: frozenset[str]) -> Callable[[DataFrame], DataFrame]:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [features(text.as_py() or "", abuse) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(values, pa.list_(pa.float64()))], ["doc_id", "values"]
            )

    return lambda rows: rows.select("doc_id", "text").mapInArrow(measure, "doc_id long, values array<double>")


def features(text: str, abuse: frozenset[str]) -> list[float]:
    """The values named in FEATURES for one text."""
    words = _WORD.findall(text.lower())
    count = max(1, len(words))
    used = set(words)
    used = {word for word in used if word in abuse or word[:STEM_LETTERS] + "-" in abuse}
    places = [place for place, word in enumerate(words) if word in used] if used else []
    near = sum(
        not SECOND_PERSON.isdisjoint(words[max(0, place - NEAR_WORDS) : place + NEAR_WORDS + 1]) for place in places
    )
    disguised = sum(_plain(match[0], abuse) for match in _DISGUISED.finditer(text))
    return [
        (len(places) + disguised) / count,
        float(len(places) + disguised),
        near / max(1, len(places)),
        len(_CAPITALS.findall(text)) / count,
        text.count("!") / count,
        disguised / count,
        float(count),
    ]


def _plain(word: str, abuse: frozenset[str]) -> bool:
    """Whether a word with digits or signs between its letters is on the list without them."""
    word = word.lower()
    if not abuse.isdisjoint(_WORD.findall(word)):
        return False
    plain = "".join(_WORD.findall(word.translate(DISGUISES)))
    return plain in abuse or "".join(_WORD.findall(word)) in abuse or _REPEATED.sub(r"\1", plain) in abuse
