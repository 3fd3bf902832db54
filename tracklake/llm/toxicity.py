"""Toxicity scores: gradient-boosted trees over dense text features, calibrated."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.llm.storage import small, stored
from tracklake.session import work_dir

TRAIN_ROWS = 20_000
STEM = 5
_FEATURES = ("hits", "density", "terms", "addressed", "capitals", "punctuation", "obfuscated", "length")
#: Second-person pronouns of English, German, French and Spanish.
_YOU = frozenset("you your yours yourself du dich dir dein deine sie ihr euch tu te toi ton ta vous votre tú ti usted ustedes vosotros".split())
_WORD = re.compile(r"\w+(?:[*@$!.\-]\w+)*")
_SIGNS = re.compile(r"[!?*#$%&@]")
_CAPITALS = re.compile(r"[A-ZÀ-ÖØ-Þ]")
_LEET = str.maketrans("013457@$!", "oieastasi")


class ToxicityModel:
    """A fitted lexicon, trees and calibration."""

    def __init__(self, lexicon: frozenset[str], trees: GBTClassificationModel, scale: IsotonicRegressionModel):
        self.lexicon, self.trees, self.scale = lexicon, trees, scale

    def scored(self, docs: DataFrame) -> DataFrame:
        """``doc_id`` and ``score`` (0 to 1) of each whole text; a null text is scored as an empty one."""
        raw = _trees_say(self.trees, text_features(docs.select("doc_id", "text"), self.lexicon))
        score = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("prediction")))
        return self.scale.transform(raw.select("doc_id", "raw")).select("doc_id", score.alias("score"))


class ConstantModel:
    """What can be said without examples of both kinds: every text has the same score."""

    def __init__(self, score: float):
        self.score = score

    def scored(self, docs: DataFrame) -> DataFrame:
        """``doc_id`` and the ``score`` of all texts."""
        return docs.select(F.col("doc_id").cast("bigint"), F.lit(self.score).alias("score"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fifth of all, by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fitted(docs: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS) -> ToxicityModel | ConstantModel:
    """Learn from the labelled documents that are not held out.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic``;
    rows where one of these is null are left out.  Of more than ``train_rows``
    documents, about that many are drawn by a hash of their id.  A quarter of
    them, which the trees don't see, calibrates the scores.  Without toxic and
    clean documents in both parts there is nothing to learn: all texts then score
    the share of toxic ones, or 0 if no document is labelled.
    """
    folder = work_dir(docs.sparkSession, "toxicity")
    known = labels.select("doc_id", F.col("toxic").cast("double").alias("label")).dropna()
    known = stored(known.where(~held_out(F.col("doc_id"))).dropDuplicates(["doc_id"]), folder, "labels")
    part = max(1, round(known.count() / train_rows))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(part)) == 0)
    rows = docs.select("doc_id", "text").dropna()
    rows = stored(rows.join(small(known), "doc_id"), folder, "train")
    calibration = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0
    kinds = rows.groupBy(calibration.alias("part")).agg(F.sum("label").alias("toxic"), F.count("*").alias("n")).collect()
    if len(kinds) < 2 or not all(0 < part.toxic < part.n for part in kinds):
        return ConstantModel(sum(part.toxic for part in kinds) / max(1, sum(part.n for part in kinds)))
    lexicon = toxic_terms(rows)
    features = stored(text_features(rows.select("doc_id", "text"), lexicon).join(known, "doc_id"), folder, "features")
    trees = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.3, seed=5, cacheNodeIds=False).fit(_assembled(features.where(~calibration)))
    scale = IsotonicRegression(featuresCol="raw").fit(_trees_say(trees, features.where(calibration)).select("label", "raw"))
    return ToxicityModel(lexicon, trees, scale)


def toxic_terms(rows: DataFrame) -> frozenset[str]:
    """Words and word beginnings that toxic texts use far more often than chance allows.

    With toxic texts at a rate r, a term's k toxic texts out of n are compared
    with r by a bound on the binomial tail.  The bound has to stay below a
    hundredth for all terms together.  ``rows`` are the bounded training rows,
    with toxic and clean ones among them, so the terms are bounded too.
    """
    texts = rows.select("label", F.array_distinct(F.flatten(F.transform(_words(F.col("text")), _terms))).alias("terms"))
    total = rows.agg(F.avg("label").alias("rate"), F.count("*").alias("n")).first()
    counts = texts.select("label", F.explode("terms").alias("term")).groupBy("term").agg(
        F.count("*").alias("n"), F.avg("label").alias("share")
    )
    counts = counts.where("n >= 3")
    chance = F.col("share") * F.log(F.col("share") / total["rate"]) + F.when(
        F.col("share") < 1, (1 - F.col("share")) * F.log((1 - F.col("share")) / (1 - total["rate"]))
    ).otherwise(0.0)
    strength = (F.col("n") * chance).alias("strength")
    likely = counts.where(F.col("share") > max(0.5, 2 * total["rate"] if total["rate"] < 0.4 else 0.8)).select("term", strength)
    least = math.log(100 * max(1, counts.count()))
    return frozenset(row["term"] for row in likely.where(F.col("strength") > least).collect())


def _words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"(?U)\w+"), 0))


def _terms(word: Column) -> Column:
    """The word itself, and its beginning if it is longer."""
    return F.array_distinct(F.array(word, F.substring(word, 1, STEM), F.substring(word, 1, STEM - 1)))


def text_features(docs: DataFrame, lexicon: frozenset[str]) -> DataFrame:
    """``doc_id`` and the dense features of each text.

    ``hits`` and ``density`` count lexicon words, ``terms`` different ones;
    ``addressed`` is the share of hits with a second-person pronoun within five
    words; ``capitals``, ``punctuation`` and ``obfuscated`` (words written with
    digits or signs inside) are rates; ``length`` is the logarithm of the words.
    """
    schema = "doc_id bigint, " + ", ".join(f"{name} double" for name in _FEATURES)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(text.as_py() or "", lexicon) for text in batch.column(1)]
            columns = [pa.array(c, pa.float64()) for c in zip(*rows, strict=True)] or [pa.array([], pa.float64())] * len(_FEATURES)
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", *_FEATURES])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(measure, schema)


def features(text: str, lexicon: frozenset[str]) -> tuple[float, ...]:
    words = _WORD.findall(text.lower())
    count = max(1, len(words))
    odd = {w: re.sub(r"\W", "", w.translate(_LEET)) for w in set(words) if not w.isalpha() and not w.isdigit()}
    at = [i for i, w in enumerate(words) if _listed(odd.get(w, w), lexicon)]
    near = sum(1 for i in at if not _YOU.isdisjoint(words[max(0, i - 5) : i + 6]))
    letters = max(1, len(text))
    return (
        float(len(at)),
        len(at) / count,
        float(len({words[i] for i in at})),
        near / max(1, len(at)),
        len(_CAPITALS.findall(text)) / letters,
        len(_SIGNS.findall(text)) / letters,
        sum(1 for w in words if w in odd) / count,
        math.log1p(len(words)),
    )


def _listed(word: str, lexicon: frozenset[str]) -> bool:
    return word in lexicon or word[:STEM] in lexicon or word[: STEM - 1] in lexicon


def _assembled(features: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(_FEATURES), outputCol="features").transform(features)


def _trees_say(trees: GBTClassificationModel, features: DataFrame) -> DataFrame:
    return trees.transform(_assembled(features)).withColumn("raw", vector_to_array("probability")[1])
