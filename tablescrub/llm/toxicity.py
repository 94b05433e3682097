"""Severity of toxic language by cumulative-link ordinal regression.

Ordered grades share one weight per text feature; each step between two grades has its own
threshold. A document's probability of exceeding grade k is ``sigmoid(score - threshold_k)``
and its expected severity is the sum of these over all steps. Features are the words of a
text and their beginnings, so that inflected forms count too. The model is fitted on a
bounded sample of labelled documents; every document is scored over its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescrub.llm.batches import text_slices
from tablescrub.llm.storage import Workspace

SAMPLE_ROWS = 20_000
#: Probability from which a document is toxic. Below one half, as one let through does more harm than a clean one lost.
REJECT_FROM = 0.4
#: Features of the model, those that tell the classes apart best; rarer ones hardly change a score.
MAX_FEATURES = 5_000
#: Lengths of the word beginnings that are features of their own.
STEM_BYTES = (4, 5, 6)
_FITTING_STEPS = 400
#: Upper-case ASCII to lower case; other ASCII characters outside a-z and 0-9 to a space.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def features(text: bytes | None) -> set[bytes]:
    """The distinct words of a text, and their beginnings of ``STEM_BYTES`` bytes."""
    words = set(text.translate(_PLAIN).split()) if text else set()
    return words | {w[:n] + b"*" for n in STEM_BYTES for w in words if len(w) >= n}


@dataclass
class SeverityModel:
    """Weights by feature and one threshold for each step to a higher grade."""

    weights: dict[bytes, float]
    thresholds: np.ndarray

    def exceeding(self, text: bytes | None) -> np.ndarray:
        """Probability of each grade above 0 or a higher one."""
        known = self.weights
        score = sum(known[f] for f in features(text) if f in known)
        return 1 / (1 + np.exp(np.clip(self.thresholds - score, -50, 50)))


def _grades(toxic: np.ndarray, marked: np.ndarray) -> np.ndarray:
    """0 for clean documents; toxic ones are split at the median share of marked words."""
    if not toxic.any():
        return toxic
    return toxic * (1 + (marked > np.median(marked[toxic > 0])))


def _fit(rows: np.ndarray, cols: np.ndarray, n_features: int, grades: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximum likelihood with a small ridge penalty, by Adam; returns weights and thresholds."""
    steps, n = int(grades.max()), len(grades)
    above = (grades[:, None] > np.arange(steps)).astype(float)
    start = np.log((1 - above.mean(0)) / above.mean(0))
    # The first threshold and the logarithms of the gaps keep the thresholds in order.
    params = np.concatenate([np.zeros(n_features), start[:1], np.log(np.maximum(np.diff(start), 0.1))])
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for t in range(1, _FITTING_STEPS + 1):
        weights, first, gaps = params[:n_features], params[n_features], np.exp(params[n_features + 1:])
        thresholds = first + np.concatenate([[0], np.cumsum(gaps)])
        score = np.bincount(rows, weights[cols], n)
        p = 1 / (1 + np.exp(np.clip(thresholds - score[:, None], -50, 50)))
        p = np.hstack([np.ones((n, 1)), p, np.zeros((n, 1))])
        at = np.arange(n)
        chance = np.maximum(p[at, grades] - p[at, grades + 1], 1e-9)
        slope = p * (1 - p)
        upper, lower = slope[at, grades] / chance, slope[at, grades + 1] / chance
        by_score = (lower - upper) / n
        by_threshold = np.array([(upper[grades == k + 1].sum() - lower[grades == k].sum()) / n for k in range(steps)])
        gradient = np.concatenate([
            np.bincount(cols, by_score[rows], n_features) + 1e-4 * weights, [by_threshold.sum()],
            [gaps[k] * by_threshold[k + 1:].sum() for k in range(steps - 1)]])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        params -= 0.05 * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.999**t)) + 1e-8)
    thresholds = params[n_features] + np.concatenate([[0], np.cumsum(np.exp(params[n_features + 1:]))])
    return params[:n_features], thresholds


def fit_severity(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> SeverityModel | None:
    """Learn severity from labelled documents; ``None`` when they do not hold both classes.

    At most ``sample_rows`` labels are used, those whose ids hash lowest, so the sample is
    the same on every run and small enough to broadcast and to fit on the driver.
    """
    chosen = (labels.select(F.col(id_col).alias("doc"), F.col(label_col).cast("int").alias("toxic"))
              .dropna().dropDuplicates(["doc"]).orderBy(F.xxhash64("doc"), "doc").limit(sample_rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (x for batch in batches for x in text_slices(batch)):
            found = [sorted(features(t)) for t in part.column("text").to_pylist()]
            yield pa.record_batch({"doc": part.column("doc"), "toxic": part.column("toxic"),
                                   "features": pa.array(found, pa.list_(pa.binary()))})

    source = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("binary").alias("text"))
    doc_type = source.schema["doc"].dataType.simpleString()
    sample = Workspace(docs.sparkSession, "toxicity").keep(
        source.join(F.broadcast(chosen), "doc").mapInArrow(run, f"doc {doc_type}, toxic int, features array<binary>"), "sample")
    sizes = dict(sample.groupBy("toxic").count().collect())
    if not sizes.get(1) or not sizes.get(0):
        return None
    share = lambda k: (F.count_if(F.col("toxic") == k) + 0.5) / (sizes[k] + 1)
    lift = F.log(share(1) / share(0))
    vocabulary = (sample.select("toxic", F.explode("features").alias("feature")).groupBy("feature")
                  .agg(F.count("*").alias("n"), lift.alias("lift"), (F.abs(share(1) - share(0)) * F.abs(lift)).alias("gain"))
                  .where("n >= 3").orderBy(F.desc("gain"), "feature").limit(MAX_FEATURES).collect())
    index = {bytes(r.feature): i for i, r in enumerate(vocabulary)}
    numbers = sample.sparkSession.createDataFrame([(r.feature, i) for i, r in enumerate(vocabulary)], "feature binary, i int")
    table = (sample.select("doc", "toxic", F.explode_outer("features").alias("feature"))
             .join(F.broadcast(numbers), "feature", "left").groupBy("doc")
             .agg(F.max("toxic").alias("toxic"), F.count("feature").alias("n"), F.collect_set("i").alias("found"))
             .orderBy("doc").toPandas())
    found = [np.asarray(x, np.int64) for x in table["found"]]
    rows, cols = np.repeat(np.arange(len(found)), [len(x) for x in found]), np.concatenate(found)
    strong = np.array([r.lift > 3 for r in vocabulary])
    marked = np.bincount(rows, strong[cols], len(found)) / np.maximum(table["n"].to_numpy(), 1)
    grades = _grades((table["toxic"].to_numpy() > 0).astype(int), marked)
    weights, thresholds = _fit(rows, cols, len(vocabulary), grades)
    return SeverityModel({f: float(weights[i]) for f, i in index.items()}, thresholds)


def rate_toxicity(docs: DataFrame, model: SeverityModel | None, *, id_col: str = "doc_id", text_col: str = "text",
                  reject_from: float = REJECT_FROM) -> DataFrame:
    """Expected severity of every document, and whether it is toxic.

    Returns ``id_col``, ``severity`` (0 to the highest grade), ``p_toxic`` (the probability
    of any grade above 0) and ``toxic`` (``p_toxic`` reaches ``reject_from``), one row per
    input row. A null or empty text has no features and gets the model's base rate. Without
    a model nothing is toxic. Other columns are not read, and rows without an id are rated too.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above = [model.exceeding(t.as_py()) if model else np.zeros(1) for t in batch.column("text")]
            first = np.array([p[0] for p in above], float)
            yield pa.record_batch({"doc": batch.column("doc"), "severity": pa.array([float(p.sum()) for p in above], pa.float64()),
                                   "p_toxic": pa.array(first), "toxic": pa.array(first >= reject_from)})

    source = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("binary").alias("text"))
    doc_type = source.schema["doc"].dataType.simpleString()
    return source.mapInArrow(run, f"doc {doc_type}, severity double, p_toxic double, toxic boolean").withColumnRenamed("doc", id_col)
