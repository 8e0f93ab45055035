"""Document quality classifier trained on pairwise preferences (Bradley and Terry, 1952).

A document's Bradley-Terry strength is a linear function of its text features, and it is preferred to another
with probability ``sigmoid(difference of strengths)``. The weights minimise the logistic loss on the feature
differences of preference pairs. Strengths are only relative, so the threshold is a quantile over the corpus.
"""

import math
import random
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    count_if,
    exp,
    floor,
    greatest,
    least,
    lit,
    zip_with,
)

from propensa.llm.arrays import chunk_slices
from propensa.llm.fitting import minimize, resolve_quality_labels, deterministic_sample
from propensa.llm.frames import valid_text
from propensa.llm.text_features import FEATURES, surface_features
from propensa.runtime import collect_small, create_local_df

# Maximum number of preference pairs used for training.
MAX_PAIRS = 20_000

# Score of a document whose strength equals the threshold.
PASS_SCORE = 0.7

_PAIRS_PER_DOCUMENT = 8
_L2_PENALTY = 1e-4

# Bin width and absolute clipping bound of the strength histogram used to compute quantiles.
_BIN_WIDTH, _MAX_STRENGTH = 0.01, 200


@dataclass(frozen=True)
class QualityClassifier:
    """Feature ``weights`` and a strength ``threshold`` at the ``reject_share`` quantile of the training corpus."""

    weights: tuple[float, ...]
    threshold: float
    reject_share: float

    def score(self) -> Column:
        """Return a score from 0 to 1 that increases with strength and equals ``PASS_SCORE`` at the threshold."""
        margin = strength(self.weights) - self.threshold
        return 1 / (1 + exp(-margin - math.log(PASS_SCORE / (1 - PASS_SCORE))))

    def classify(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` and ``predicted`` (1 if the score is at least ``PASS_SCORE``) without a shuffle.

        The score depends only on the full text, so identical texts get identical scores. Null text is
        treated as empty. The row count is preserved.
        """
        meets_threshold = col("score") >= PASS_SCORE
        return docs.withColumn("score", self.score()).withColumn(
            "predicted", meets_threshold.cast("int")
        )

    def keep_good(self, docs: DataFrame) -> DataFrame:
        """Filter to the rows that ``classify`` predicts as 1, without adding columns."""
        return docs.filter(self.score() >= PASS_SCORE)


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_pairs: int = MAX_PAIRS,
) -> QualityClassifier:
    """Fit on at most ``max_pairs`` pairs sampled from ``labels`` (``doc_id``, ``quality``), then set the threshold.

    The threshold is the ``reject_share`` quantile of all document strengths; tied documents pass together.
    ``reject_share`` defaults to the value that misclassifies the fewest labelled documents. Training needs
    both positive and negative examples; if either class is missing, every document passes by default.
    """
    weights = fit_strengths(docs, preference_pairs(labels, max_pairs), max_pairs)
    histogram = _Histogram(docs, labels, weights)
    if reject_share is None:
        reject_share = histogram.best_reject_share() if any(weights) else 0.0
    return QualityClassifier(weights, histogram.quantile(reject_share), reject_share)


def preference_pairs(labels: DataFrame, max_pairs: int = MAX_PAIRS) -> DataFrame:
    """Sample up to ``max_pairs`` pairs of a positive ``winner`` and a negative ``loser``, with a fixed seed."""
    resolved_labels = resolve_quality_labels(labels)
    pos_ids, neg_ids = (
        [
            row.doc_id
            for row in deterministic_sample(
                resolved_labels.filter(col("quality") == label), max_pairs
            ).collect()
        ]
        for label in (1, 0)
    )
    n_pairs = (
        min(max_pairs, _PAIRS_PER_DOCUMENT * (len(pos_ids) + len(neg_ids)))
        if pos_ids and neg_ids
        else 0
    )
    random_choice = random.Random(0).choice
    pairs = [(random_choice(pos_ids), random_choice(neg_ids)) for _ in range(n_pairs)]
    return create_local_df(labels.sparkSession, pairs, "winner long, loser long")


def fit_strengths(
    docs: DataFrame, preferences: DataFrame, max_pairs: int = MAX_PAIRS
) -> tuple[float, ...]:
    """Fit the weights of ``FEATURES`` on a sample of up to ``max_pairs`` (``winner``, ``loser``) id pairs.

    Pairs that reference an unknown document are ignored. Features are averaged over rows with the same id.
    """
    pairs = deterministic_sample(
        preferences.select("winner", "loser").dropna(), max_pairs
    ).collect()
    ids = create_local_df(
        docs.sparkSession,
        {(doc_id,) for pair in pairs for doc_id in pair},
        "doc_id long",
    )
    features_df = docs.join(broadcast(ids), "doc_id", "left_semi").select(
        "doc_id", _features().alias("x")
    )
    means = features_df.groupBy("doc_id").agg(
        *(avg(col("x")[i]) for i in range(len(FEATURES)))
    )
    features = {
        row[0]: np.array(row[1:]) for row in collect_small(means, 2 * max_pairs)
    }
    diffs = np.array(
        [
            features[winner] - features[loser]
            for winner, loser in pairs
            if {winner, loser} <= features.keys()
        ]
    )
    if not diffs.size:
        return (0.0,) * len(FEATURES)

    def logistic_loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = diffs @ weights
        misrank_probs = np.exp(-np.logaddexp(0, margins))
        loss = np.logaddexp(0, -margins).mean() + _L2_PENALTY / 2 * weights @ weights
        return loss, _L2_PENALTY * weights - misrank_probs @ diffs / len(diffs)

    return tuple(minimize(logistic_loss, len(FEATURES)).tolist())


def strength(weights: tuple[float, ...]) -> Column:
    """Return the Bradley-Terry strength of each row's text."""
    terms = zip_with(
        _features(), lit(list(weights)), lambda feature, weight: feature * weight
    )
    return aggregate(terms, lit(0.0), lambda acc, term: acc + term)


def _features() -> Column:
    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        values = np.concatenate(
            [surface_features(texts[chunk]).ravel() for chunk in chunk_slices(texts)]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(FEATURES), values
        )

    return extract_features(valid_text())


class _Histogram:
    """Document and label counts by strength, with candidate thresholds between non-empty bins and at both ends."""

    def __init__(self, docs: DataFrame, labels: DataFrame, weights: tuple[float, ...]):
        clipped = greatest(
            lit(-_MAX_STRENGTH), least(lit(_MAX_STRENGTH), strength(weights))
        )
        binned = docs.select("doc_id", floor(clipped / _BIN_WIDTH).alias("bin"))
        count_exprs = (
            count("*"),
            count_if(col("quality") == 1),
            count_if(col("quality") == 0),
        )
        bin_counts = (
            binned.join(resolve_quality_labels(labels), "doc_id", "left")
            .groupBy("bin")
            .agg(*count_exprs)
        )
        bins, *columns = np.array(sorted(collect_small(bin_counts)) or [(0, 1, 0, 0)]).T
        docs_below, self._good_below, self._bad_below = (
            np.r_[0, np.cumsum(column)] for column in columns
        )
        self._shares_below = docs_below / docs_below[-1]
        self._gaps = np.r_[1, np.diff(bins), 1]
        self._cuts = (
            np.r_[bins[0] - 1, (bins[:-1] + 1 + bins[1:]) / 2, bins[-1] + 2]
            * _BIN_WIDTH
        )

    def quantile(self, share: float) -> float:
        """Return the highest candidate threshold with at most ``share`` of the documents below it."""
        if not 0 <= share <= 1:
            raise ValueError(f"The share to reject must be from 0 to 1; got {share}")
        return float(
            self._cuts[np.searchsorted(self._shares_below, share, "right") - 1]
        )

    def best_reject_share(self) -> float:
        """Return the reject share with the fewest misclassifications, breaking ties by the widest gap between bins."""
        errors = self._good_below + self._bad_below[-1] - self._bad_below
        return float(self._shares_below[np.lexsort((-self._gaps, errors))[0]])
