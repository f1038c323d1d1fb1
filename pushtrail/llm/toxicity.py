"""Score text for toxicity from confirmed toxic examples and unlabelled text.

Labels say which documents are toxic, but nothing vouches for the rest.  The
classifier therefore learns from positives and unlabelled text: the risk of the
negatives is the risk of the unlabelled text minus the share that its hidden
positives contribute, which the class prior gives.  Where that estimate falls below
zero the model has begun to fit the sample, and the step is taken back
(non-negative risk).  The model is linear over hashed words and word beginnings.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Width of the hashed feature space.
FEATURES = 1 << 18
#: Lengths of word beginnings, which stand for a word's other endings.
STEMS = (4, 5, 6)
PUNCTUATION = b".,;:!?|*&%$#()\"'"
#: Training sample: at most so many confirmed toxic and so many unlabelled documents.
POSITIVES, UNLABELLED = 4_000, 8_000
#: Words whose weight a task remembers.
REMEMBERED_WORDS = 500_000


def words(text: str) -> set[bytes]:
    """The distinct words of a text, in lower case and without surrounding punctuation."""
    found = {word.strip(PUNCTUATION) for word in text.lower().encode().split()}
    found.discard(b"")
    return found


def features(word: bytes) -> list[int]:
    """Numbers of the features that a word has."""
    return [zlib.crc32(word) % FEATURES, *[zlib.crc32(word[:n] + b"*") % FEATURES for n in STEMS if len(word) > n]]


@dataclass
class Model:
    """A weight for each feature, and what is added to their sum."""

    weights: np.ndarray
    bias: float

    def score(self) -> Column:
        """A function of a text column: 0 to 1, higher for likelier toxic text; null counts as empty."""
        weights, bias = self.weights, self.bias

        @F.pandas_udf("double")
        def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            known: dict[bytes, float] = {}

            def total(text: str | None) -> float:
                found = words(text or "")
                new = [word for word in found if word not in known]
                if len(known) + len(new) > REMEMBERED_WORDS:
                    known.clear()
                    new = found
                for word in new:
                    known[word] = sum(float(weights[i]) for i in features(word))
                return sum(map(known.__getitem__, sorted(found)))

            for texts in batches:
                yield pd.Series([1 / (1 + np.exp(-np.clip(total(t) + bias, -500, 500))) for t in texts], dtype="float64")

        return toxicity


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(
    positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float,
    steps: int = 200, rate: float = 0.05, sparsity: float = 0.3, least_documents: int = 5,
) -> Model:
    """Minimise the non-negative positive-unlabelled risk over documents given as arrays of feature numbers.

    ``prior`` is the share of positives in the unlabelled text.  Features of fewer
    than ``least_documents`` documents keep weight 0, and ``sparsity`` draws weights to
    0, so that long texts don't gather noise.  Finally the bias is set so that the
    model calls the share ``prior`` of the unlabelled documents positive.
    """
    if not positive or not unlabelled:
        return Model(np.zeros(FEATURES, np.float32), -500.0)
    columns, counts = np.unique(np.concatenate([*positive, *unlabelled]), return_counts=True)
    columns = columns[counts >= least_documents]
    width = len(columns)

    def matrix(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        row, feature = np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.concatenate(rows)
        place = np.minimum(np.searchsorted(columns, feature), max(width - 1, 0))
        kept = columns[place] == feature if width else np.zeros(len(feature), bool)
        return row[kept], place[kept]

    (p_row, p_col), (u_row, u_col) = matrix(positive), matrix(unlabelled)
    n_p, n_u = len(positive), len(unlabelled)
    weights, bias = np.zeros(width), 0.0
    mean, square = np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, steps + 1):
        p = np.bincount(p_row, weights[p_col], n_p) + bias
        u = np.bincount(u_row, weights[u_col], n_u) + bias
        negative_risk = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, p).mean()
        if negative_risk >= 0:
            grad_p, grad_u = -prior / n_p * np.ones(n_p), _sigmoid(u) / n_u
        else:
            grad_p, grad_u = prior * _sigmoid(p) / n_p, -_sigmoid(u) / n_u
        grad = np.append(
            np.bincount(p_col, grad_p[p_row], width) + np.bincount(u_col, grad_u[u_row], width),
            grad_p.sum() + grad_u.sum(),
        )
        mean, square = 0.9 * mean + 0.1 * grad, 0.999 * square + 0.001 * grad**2
        move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-6)
        weights, bias = weights - move[:-1], bias - move[-1]
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * sparsity, 0)
    scores = np.bincount(u_row, weights[u_col], n_u)
    full = np.zeros(FEATURES, np.float32)
    full[columns] = weights
    return Model(full, -float(np.quantile(scores, 1 - prior)) - 1e-3)


def train(docs: DataFrame, labels: DataFrame, positives: int = POSITIVES, unlabelled: int = UNLABELLED) -> Model:
    """Learn from the texts of ``docs`` that ``labels`` (doc_id, toxic) lists.

    The class prior counts all labels.  The classifier is fitted on a bounded sample of
    labelled documents, chosen by a hash of their ids: ``positives`` toxic ones, and
    ``unlabelled`` of any kind whose label is not used.  Rows with a null id or label are
    left out; of several labels for one id the highest counts.  Without any toxic
    example every text scores 0.
    """
    known = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).where("doc_id is not null and toxic is not null")
    prior = known.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    order = [F.xxhash64("doc_id"), "doc_id"]
    sample = (
        known.where("toxic = 1").orderBy(*order).limit(positives).select("doc_id", F.lit(True).alias("positive"))
        .unionByName(known.orderBy(*order).limit(unlabelled).select("doc_id", F.lit(False).alias("positive")))
    )

    @F.pandas_udf("array<int>")
    def numbers(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: np.unique([i for word in words(text or "") for i in features(word)]).astype(np.int32))

    texts = docs.select("doc_id", "text").join(F.broadcast(sample.select("doc_id").distinct()), "doc_id")
    described = {r["doc_id"]: np.array(r["n"], np.int32) for r in texts.dropDuplicates(["doc_id"]).select("doc_id", numbers("text").alias("n")).collect()}
    rows = [(r["positive"], described[r["doc_id"]]) for r in sample.collect() if r["doc_id"] in described]
    return fit([f for positive, f in rows if positive], [f for positive, f in rows if not positive], min(max(prior, 1e-6), 0.99))
