"""Document quality scoring that combines a text classifier with hierarchical site priors.

A logistic classifier maps a text's structural features to a log-likelihood ratio. The prior odds
come from a hierarchy: the corpus-wide rate of good documents is the prior for each host, a host's
posterior is the prior for its paths, and a path's posterior is the prior for its documents.

The shrinkage of each level toward its parent is estimated from the corpus by the method of moments
for a beta-binomial model. Small sites stay close to their parent, large sites are dominated by
their own data, and if sites do not differ, the site has no effect on the score.

Toxic text can be well written, so the classifier can also learn lexical features of toxicity.
Toxic documents are rejected regardless of their structural features or site prior.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import ROW_KEY, pack_rows_with_key, build_row_key
from tallyhouse.llm.stems import select_predictive_stems
from tallyhouse.llm.text_features import FEATURES, with_features
from tallyhouse.operators.joins import broadcast_if_small, spread_join
from tallyhouse.session import reliable_checkpoint

MAX_TRAINING_ROWS = 50_000
MAX_TOXIC_ROWS = 10_000
SITE_LEVELS = ("source", "lang")

_RIDGE_PENALTY = 1.0
# Prior strength bounds, in pseudo-documents, for maximal and zero between-site variance.
_PRIOR_STRENGTH_RANGE = (1.0, 1e9)


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression over the frequencies of word ``stems``. Predicts 0 without stems."""

    stems: tuple[bytes, ...] = ()
    weights: tuple[float, ...] = ()
    intercept: float = 0.0

    def chance(self, features: Column) -> Column:
        """Return the toxicity probability. ``features`` must end with the stem frequencies."""
        if not self.stems:
            return F.lit(0.0)
        rates = F.slice(features, len(FEATURES) + 1, len(self.stems))
        terms = F.zip_with(
            rates, F.lit(list(self.weights)), lambda rate, weight: rate * weight
        )
        return _sigmoid(
            F.aggregate(terms, F.lit(self.intercept), lambda acc, term: acc + term)
        )


@dataclass(frozen=True)
class QualityClassifier:
    """Logistic regression over ``FEATURES``, with the training base rate of good documents."""

    weights: tuple[float, ...]
    intercept: float
    base_rate: float
    toxic: ToxicityModel = ToxicityModel()

    def log_odds(self, features: Column) -> Column:
        """Return the log-odds that a document is good, before applying its site prior."""
        terms = (features[index] * weight for index, weight in enumerate(self.weights))
        return sum(terms, F.lit(self.intercept))


def add_url_levels(docs: DataFrame) -> DataFrame:
    """Add ``host`` and ``path`` (the first directory of ``url``) for use as site levels."""
    host, path = (F.try_parse_url("url", F.lit(part)) for part in ("HOST", "PATH"))
    first_dir = F.regexp_extract(path, "^/([^/]*)/", 1)
    return docs.withColumns({"host": F.lower(host), "path": first_dir})


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    toxic_label: str | None = None,
    max_toxic_rows: int = MAX_TOXIC_ROWS,
) -> QualityClassifier:
    """Fit the classifier on at most ``max_rows`` labelled documents, sampled by id hash.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad. Null labels and null ids
    are ignored, and multiple labels for a document are averaged. With no labelled documents, the
    classifier has zero weights and a base rate of 0.5.

    ``toxic_label`` names an additional column of ``labels``, 1 for toxic and 0 for non-toxic. Stem
    selection and toxicity model training use at most ``max_toxic_rows`` documents.
    """
    quality_model = _fit_logistic_regression(
        *_build_training_set(_sample_labelled_docs(docs, labels, "quality", max_rows))
    )
    if not toxic_label:
        return quality_model
    labelled_docs = _sample_labelled_docs(docs, labels, toxic_label, max_toxic_rows)
    stems = select_predictive_stems(labelled_docs, "label")
    features, toxic_labels = _build_training_set(labelled_docs, stems)
    stem_model = _fit_logistic_regression(features[:, len(FEATURES) :], toxic_labels)
    return replace(
        quality_model,
        toxic=ToxicityModel(stems, stem_model.weights, stem_model.intercept),
    )


def score_quality(
    docs: DataFrame,
    classifier: QualityClassifier,
    levels: Sequence[str] = SITE_LEVELS,
    threshold: float = 0.5,
) -> DataFrame:
    """Score every row of ``docs``, which has ``doc_id``, ``text`` and the ``levels`` columns.

    ``levels`` lists the site hierarchy from coarsest to finest, such as host and path. Null is
    treated as a separate site. A text with no words scores 0 and is excluded from site statistics.
    Duplicate rows each count, and a document's own score is left out of its site prior.

    Returns:
        ``doc_id``; ``text_score`` from the text alone; ``site_prior``; ``quality_score``, the
        probability of being good given both; ``toxic_score``, the probability of being toxic; and
        ``keep``, true if quality is at least ``threshold`` and toxicity is below 0.5.
    """
    return _compute_scores(docs, classifier, levels, threshold).drop(*ROW_KEY)


def drop_low_quality(
    docs: DataFrame,
    classifier: QualityClassifier,
    levels: Sequence[str] = SITE_LEVELS,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows of ``docs`` that ``score_quality`` marks as ``keep``, unchanged."""
    scores = _compute_scores(docs, classifier, levels, threshold)
    rejected_keys = reliable_checkpoint(
        scores.filter(~F.col("keep")).select(*ROW_KEY).distinct()
    )
    accepted = pack_rows_with_key(docs, *levels).join(
        broadcast_if_small(rejected_keys), ROW_KEY, "left_anti"
    )
    return accepted.select("row.*")


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and mean ``label_col`` as ``label`` for up to ``max_rows`` ids."""
    doc_labels = labels.select(
        "doc_id", F.col(label_col).cast("double").alias("label")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.avg("label").alias("label"))
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")


def _build_training_set(
    labelled_docs: DataFrame, stems: Sequence[bytes] = ()
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the feature matrix and label vector, with one row per ``doc_id``."""
    grouped = with_features(labelled_docs, stems).groupBy("doc_id", "label")
    sample = (
        grouped.agg(F.max("features").alias("features")).toArrow().sort_by("doc_id")
    )
    features = sample["features"].combine_chunks().flatten().to_numpy().astype(float)
    return features.reshape(-1, len(FEATURES) + len(stems)), sample["label"].to_numpy()


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> QualityClassifier:
    """Fit ridge logistic regression on standardised features using Newton's method."""
    if not len(labels):
        return QualityClassifier((0.0,) * features.shape[1], 0.0, 0.5)
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 0.01)
    design = np.column_stack([(features - mean) / std, np.ones(len(labels))])
    coefs = np.zeros(design.shape[1])
    for _ in range(100):
        probs = (1 + np.tanh(design @ coefs / 2)) / 2
        hessian = (design.T * probs * (1 - probs)) @ design + _RIDGE_PENALTY * np.eye(
            len(coefs)
        )
        step = np.linalg.solve(
            hessian, design.T @ (labels - probs) - _RIDGE_PENALTY * coefs
        )
        coefs += step / max(np.abs(step).max(), 1)
        if np.abs(step).max() < 1e-9:
            break
    weights = coefs[:-1] / std
    base_rate = float(probs.mean())
    return QualityClassifier(
        tuple(weights.tolist()), float(coefs[-1] - weights @ mean), base_rate
    )


def _compute_scores(
    docs: DataFrame,
    classifier: QualityClassifier,
    levels: Sequence[str],
    threshold: float,
) -> DataFrame:
    # Site 0 is the whole corpus. xxhash64 skips nulls, so each level also hashes a null indicator.
    site_keys = [F.lit(0).cast("long")]
    for level in levels:
        site_keys.append(F.xxhash64(site_keys[-1], F.isnull(level), level))
    texts = docs.select(
        *build_row_key(*levels), "doc_id", F.array(*site_keys).alias("sites"), "text"
    )
    has_words = F.col("features")[0] > 0
    log_odds = F.when(has_words, classifier.log_odds(F.col("features"))).alias(
        "log_odds"
    )
    toxic_prob = F.when(
        has_words, classifier.toxic.chance(F.col("features"))
    ).otherwise(0.0)
    scored = with_features(texts, classifier.toxic.stems).withColumn(
        "toxic_score", F.round(toxic_prob, 9)
    )
    scored = reliable_checkpoint(
        scored.select(*ROW_KEY, "doc_id", "sites", log_odds, "toxic_score")
    )
    scored = scored.withColumn("text_score", _sigmoid(F.col("log_odds")))

    posteriors = _compute_site_posteriors(scored.dropna(subset="log_odds"), len(levels))
    with_site = scored.withColumn("site", F.element_at("sites", -1))
    with_site = spread_join(with_site, broadcast_if_small(posteriors), "site")
    prior = F.try_divide(F.col("good") - F.col("text_score"), F.col("documents") - 1)
    clipped_prior = F.least(F.greatest(prior, F.lit(1e-6)), F.lit(1 - 1e-6))
    log_likelihood_ratio = F.col("log_odds") - math.log(
        classifier.base_rate / (1 - classifier.base_rate)
    )
    score = F.coalesce(
        F.round(
            _sigmoid(log_likelihood_ratio + F.log(clipped_prior / (1 - clipped_prior))),
            9,
        ),
        F.lit(0.0),
    )
    return with_site.select(
        *ROW_KEY,
        "doc_id",
        F.coalesce("text_score", F.lit(0.0)).alias("text_score"),
        prior.alias("site_prior"),
        score.alias("quality_score"),
        "toxic_score",
        ((score >= threshold) & (F.col("toxic_score") < 0.5)).alias("keep"),
    )


def _sigmoid(log_odds: Column) -> Column:
    return (1 + F.tanh(log_odds / 2)) / 2


def _compute_site_posteriors(scored: DataFrame, depth: int) -> DataFrame:
    """Return ``good`` and ``documents`` per leaf ``site``, including prior pseudo-counts."""
    # Decimal sums are independent of row order, so results are exactly reproducible.
    good_sum = F.sum(F.col("text_score").cast("decimal(13, 12)")).alias("good")
    counts = reliable_checkpoint(
        scored.groupBy("sites").agg(good_sum, F.count("*").alias("documents"))
    )
    total_good, total_docs = counts.agg(F.sum("good"), F.sum("documents")).first()
    posteriors = counts.sparkSession.range(1).select(
        F.col("id").alias("site"),
        F.lit(float(total_good or 0) + 1).alias("good"),
        F.lit((total_docs or 0) + 2.0).alias("documents"),
    )
    for level in range(1, depth + 1):
        parent_priors = posteriors.select(
            F.col("site").alias("parent"),
            (F.col("good") / F.col("documents")).alias("prior"),
        )
        site_counts = counts.groupBy(
            F.col("sites")[level - 1].alias("parent"),
            F.col("sites")[level].alias("site"),
        ).agg(
            F.sum("good").cast("double").alias("good"),
            F.sum("documents").alias("documents"),
        )
        site_counts = reliable_checkpoint(
            spread_join(site_counts, parent_priors, "parent", "inner")
        )
        prior_strength = _estimate_prior_strength(site_counts)
        posteriors = site_counts.select(
            "site",
            (F.col("good") + prior_strength * F.col("prior")).alias("good"),
            (F.col("documents") + prior_strength).alias("documents"),
        )
    return posteriors


def _estimate_prior_strength(site_counts: DataFrame) -> float:
    """Estimate the prior strength, in pseudo-documents, from between-site overdispersion."""
    n_docs, prior = F.col("documents"), F.col("prior")
    variance = prior * (1 - prior)
    excess_variance = F.sum(n_docs * (F.col("good") / n_docs - prior) ** 2 - variance)
    correlation = site_counts.agg(
        F.try_divide(excess_variance, F.sum((n_docs - 1) * variance))
    ).first()[0]
    min_strength, max_strength = _PRIOR_STRENGTH_RANGE
    if not correlation or correlation < 0:
        return max_strength
    return min(max(round(1 / correlation - 1, 3), min_strength), max_strength)
