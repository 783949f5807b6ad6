"""Toxicity scores from a linear classifier on character n-grams.

Each n-gram that occurs in a text counts once and is scaled by its naive Bayes log-count
ratio: how much more common it is among toxic than among other texts. N-grams whose ratio may
be chance are left out, as their sum would outweigh a short insult in a long text. A logistic
regression on these features gives the score. Training uses at most ``TRAINING_TEXTS``
labelled texts; scoring reads every whole text and takes one table lookup per n-gram.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType

TRAINING_TEXTS = 10_000
GRAM_SIZES = (4, 5)
BUCKET_BITS = 18
#: An n-gram counts if its ratio is at least so many standard errors from zero.
LEAST_ERRORS = 3.0
STEPS, PENALTY = 200, 2e-4
THRESHOLD = 0.7


class GramReader:
    """Distinct n-grams of a text, as places in a table of weights."""

    def __init__(self):
        self.last_seen = np.zeros(len(GRAM_SIZES) << BUCKET_BITS, np.int64)

    def read(self, text: str) -> np.ndarray:
        letters = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32).astype(np.uint64)
        found = []
        for k, size in enumerate(GRAM_SIZES):
            n = len(letters) - size + 1
            if n <= 0:
                continue
            grams, factor = np.zeros(n, np.uint64), 1
            for at in range(size):
                grams += letters[at : at + n] * np.uint64(factor)
                factor = factor * 0x9E3779B97F4A7C15 % (1 << 64)
            grams = (grams * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - BUCKET_BITS)
            places, order = grams.astype(np.int64) + (k << BUCKET_BITS), np.arange(n)
            self.last_seen[places] = order
            found.append(places[self.last_seen[places] == order])
        return np.concatenate(found) if found else np.zeros(0, np.int64)


class ToxicityModel:
    """Weights of the n-grams and the classifier's constant."""

    def __init__(self, weights: np.ndarray, constant: float):
        self.weights, self.constant = weights, constant

    @classmethod
    def fit(cls, texts: list[str], toxic: list[int]) -> ToxicityModel:
        """Train on texts and labels (1: toxic); with one label only, every score is its share."""
        reader, label = GramReader(), np.array(toxic, float)
        size = len(GRAM_SIZES) << BUCKET_BITS
        share = (label.sum() + 1) / (len(label) + 2)
        if not 0 < label.sum() < len(label):
            return cls(np.zeros(size, np.float32), float(np.log(share / (1 - share))))
        grams = [reader.read(text).astype(np.int32) for text in texts]
        counts = np.zeros((2, size))
        for places, y in zip(grams, toxic):
            counts[y, places] += 1
        smoothed = counts + 1
        ratio = np.log(smoothed[1] / (label.sum() + 2)) - np.log(smoothed[0] / (len(label) - label.sum() + 2))
        ratio[np.abs(ratio) < LEAST_ERRORS * np.sqrt((1 / smoothed).sum(0))] = 0
        grams = [places[ratio[places] != 0] for places in grams]
        used, column = np.unique(np.concatenate(grams), return_inverse=True)
        row, scale = np.repeat(np.arange(len(grams)), [len(g) for g in grams]), ratio[used]
        value = scale[column]
        slope, constant = np.zeros(len(used) + 1), float(np.log(share / (1 - share)))
        slope[-1] = constant
        mean, spread = np.zeros_like(slope), np.zeros_like(slope)
        for step in range(1, STEPS + 1):
            margin = np.bincount(row, value * slope[column], len(grams)) + slope[-1]
            error = 1 / (1 + np.exp(-np.clip(margin, -40, 40))) - label
            gradient = np.append(np.bincount(column, value * error[row], len(used)) / len(grams) + PENALTY * slope[:-1], error.mean())
            mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
            slope -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        weights = np.zeros(size, np.float32)
        weights[used] = slope[:-1] * scale
        return cls(weights, float(slope[-1]))

    def scores(self, texts: pa.Array) -> np.ndarray:
        reader = GramReader()
        margins = [self.constant + float(self.weights[reader.read(text.as_py() or "")].sum()) for text in texts]
        return 1 / (1 + np.exp(-np.clip(margins, -40, 40)))


def train(docs: DataFrame, labels: DataFrame, may_learn: Column) -> ToxicityModel:
    """A model from the labelled documents for which ``may_learn`` holds.

    Null labels, and documents whose labels contradict each other, aren't used.
    """
    agreed = labels.where("toxic IN (0, 1)").groupBy("doc_id").agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("_most")).where("toxic = _most")
    known = agreed.where(may_learn).select("doc_id", "toxic")
    share = min(1.0, TRAINING_TEXTS / max(known.count(), 1))
    lot = F.pmod(F.xxhash64("doc_id", F.lit("train")), F.lit(1_000_000))
    chosen = known.where(lot < int(share * 1_000_000)).limit(TRAINING_TEXTS)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id").select("text", "toxic").toArrow()
    return ToxicityModel.fit([text or "" for text in rows["text"].to_pylist()], rows["toxic"].to_pylist())


def toxicity(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """Score of each whole text from 0 to 1; a null text counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(texts), pa.float64())

    return score(text)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the ids is held out of training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), ~held_out)
    return docs.select("doc_id", held_out.alias("held_out"), toxicity(spark, model, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )
