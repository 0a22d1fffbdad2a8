"""Toxicity classifier learnt from confirmed toxic examples and unlabelled text.

Few documents are ever confirmed as toxic, and those that aren't may still be. So the
model learns from positives and unlabelled text alone (non-negative PU learning,
Kiryo et al. 2017). The risk on negatives is the risk of calling unlabelled text
toxic, less the share that toxic text has in it by the class prior; it is kept from
going below zero, where a flexible model would only overfit.

The model is a logistic one over the words of a text and their beginnings, each
counted once. It is trained with numpy on a bounded sample and scores whole texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataflow.llm.samples import first_by_hash
from strataflow.plans.panel import write_table

WORD = re.compile(r"\w+")
STEMS = (4, 5, 6)  # lengths of the word beginnings that are features


def text_features(text: str | None) -> set[str]:
    """The distinct words of a text in lower case, and their beginnings marked by ``*``."""
    words = set(WORD.findall((text or "").lower()))
    return words.union(*({w[:n] + "*" for w in words if len(w) > n} for n in STEMS))


def fit_non_negative_pu(rows: np.ndarray, cols: np.ndarray, positive: np.ndarray, n_features: int, prior: float,
                        steps: int = 400, rate: float = 0.05, shrink: float = 3e-4) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic model from positive and unlabelled examples.

    ``rows`` and ``cols`` name the features that are present; ``positive`` has a
    boolean per example. Minimises prior * loss(positives as toxic) + max(0,
    loss(unlabelled as clean) - prior * loss(positives as clean)) with Adam and
    returns the mean of the later half of the steps.
    """
    w, first, second, later = np.zeros((4, n_features + 1))
    w[-1] = np.log(prior / (1 - prior))
    n_pos, n_unl = positive.sum(), (~positive).sum()
    for step in range(1, steps + 1):
        z = np.bincount(rows, w[cols], minlength=len(positive)) + w[-1]
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        clean_loss = np.logaddexp(0, z)
        negative_risk = clean_loss[~positive].mean() - prior * clean_loss[positive].mean()
        as_clean = np.where(positive, -prior * p / n_pos, p / n_unl)
        slope = as_clean + np.where(positive, prior * (p - 1) / n_pos, 0) if negative_risk >= 0 else -as_clean
        grad = np.append(np.bincount(cols, slope[rows], minlength=n_features), slope.sum()) + shrink * np.append(w[:-1], 0)
        first, second = 0.9 * first + 0.1 * grad, 0.999 * second + 0.001 * grad**2
        w -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        if step > steps // 2:
            later += w / (steps - steps // 2)
    return later[:-1], float(later[-1])


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic."""
        z = self.bias + sum(self.weights[f] for f in text_features(text) & self.weights.keys())
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def _telling_features(examples: DataFrame, n_toxic: int, n_unlabelled: int, max_features: int) -> list[str]:
    """Features whose frequency in toxic text differs from that in unlabelled text by more
    than chance, the most telling ones first."""
    found = examples.select("confirmed", F.explode(F.split("features", " ")).alias("feature")).where("feature != ''")
    counts = found.groupBy("feature").agg(F.count_if("confirmed").alias("a"), F.count_if(~F.col("confirmed")).alias("b")).where("a >= 3 OR b >= 20")
    share = (F.col("a") + F.col("b") + 1) / (n_toxic + n_unlabelled + 2)
    spread = F.sqrt(share * (1 - share) * (1 / n_toxic + 1 / n_unlabelled))
    surprise = F.abs((F.col("a") / n_toxic - F.col("b") / n_unlabelled) / spread)
    telling = counts.select("feature", surprise.alias("surprise")).where("surprise > 4")
    return [r[0] for r in telling.orderBy(F.desc("surprise"), "feature").limit(max_features).collect()]


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                 max_toxic: int = 4_000, max_unlabelled: int = 12_000, max_features: int = 50_000) -> ToxicityModel:
    """Train on at most ``max_toxic`` documents labelled 1 and ``max_unlabelled`` others
    drawn from ``docs`` without regard to labels. The class prior is the share of 1
    among the labels. Both samples are fixed by a hash of the id. Copies count once.

    Executors turn the texts into features and choose the telling ones. Only these and
    their places in each example reach the driver, never a text. Without toxic examples
    the model calls nothing toxic.
    """
    spark = docs.sparkSession
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    prior = known.agg(F.avg(F.col(label_col).cast("double"))).first()[0] or 0.0
    toxic = first_by_hash(known.where(F.col(label_col) == 1).select(id_col), id_col, max_toxic)
    drawn = first_by_hash(docs.where(F.col(id_col).isNotNull()).select(id_col), id_col, max_unlabelled)
    ids = toxic.withColumn("confirmed", F.lit(True)).unionByName(drawn.withColumn("confirmed", F.lit(False)))

    @F.pandas_udf("string")
    def features(texts: pd.Series) -> pd.Series:
        """Joined by blanks: lists of Python strings would take ten times the memory."""
        return pd.Series([" ".join(text_features(t)) for t in texts], dtype=object)

    text = F.coalesce(F.col(text_col), F.lit(""))
    examples = docs.select(id_col, text_col).join(F.broadcast(ids), id_col).select("confirmed", F.sha2(text, 256).alias("digest"), features(text).alias("features"))
    examples = write_table(spark, examples.dropDuplicates(["confirmed", "digest"]), "toxicity_examples")
    n_toxic, n_unlabelled = examples.agg(F.count_if("confirmed"), F.count_if(~F.col("confirmed"))).first()
    if not n_toxic or not n_unlabelled or prior <= 0:
        return ToxicityModel({}, -30.0)

    chosen = _telling_features(examples, n_toxic, n_unlabelled, max_features)
    place = spark.sparkContext.broadcast({f: i for i, f in enumerate(chosen)})

    @F.pandas_udf("binary")
    def places(found: pd.Series) -> pd.Series:
        """Packed: collecting lists of numbers for each example would take many times the memory."""
        known = place.value
        return pd.Series([np.array(sorted(known[f] for f in x.split(" ") if f in known), dtype="<i4").tobytes() for x in found], dtype=object)

    found = examples.select("confirmed", "digest", places("features").alias("places")).orderBy("confirmed", "digest").toPandas()
    rows = np.repeat(np.arange(len(found)), found["places"].map(len) // 4)
    cols = np.frombuffer(b"".join(found["places"]), dtype="<i4").astype(np.int64)
    w, bias = fit_non_negative_pu(rows, cols, found["confirmed"].to_numpy(dtype=bool), len(chosen), min(prior, 0.9))
    return ToxicityModel(dict(zip(chosen, w.tolist())), bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """All rows and columns of ``docs`` with ``score_col``, the probability of toxicity of
    the whole text, added (or replaced)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = shared.value
        for t in texts:
            yield pd.Series([model.score(x) for x in t], dtype=float)

    return docs.withColumn(score_col, score(text_col))
