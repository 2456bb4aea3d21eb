"""Train a document quality classifier with co-training (Blum and Mitchell, 1998).

One logistic regression model uses text content features. The other uses only page metadata:
catalogue columns and layout features. In each round, both models score all unlabelled documents
and pass a sample of high-confidence predictions to each other as pseudo-labels. A labelled holdout
set is used to calibrate each view and fit the ensemble weights.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_insert,
    array_repeat,
    col,
    concat,
    exp,
    expr,
    inline,
    lit,
    log1p,
    octet_length,
    pmod,
    replace,
    signum,
    when,
    zip_with,
)
from pyspark.sql.types import NumericType

from airledger.distributed.frames import (
    add_optimizer_barrier,
    join_summary,
    materialize_as_parquet,
)
from airledger.llm.corpus import row_key, sample_per_group, sanitize_text
from airledger.llm.kernels import arrays, content

VIEWS = ("content", "metadata")

_CATEGORY_BUCKETS = 32
_PENALTY, _PRIOR_PENALTY = 0.03, 1.0
_NEWTON_STEPS = 25

# Hold out every Nth labelled row for calibration, provided each class gets enough holdout rows.
_HOLDOUT_DIVISOR = 4
_MIN_HOLDOUT_ROWS = 3


@dataclass(frozen=True)
class CoTrainingConfig:
    """Sample size limits and hyperparameters for co-training.

    The models are fitted on at most ``labelled_per_class`` labelled rows per class. In each of the
    ``rounds``, each view pseudo-labels at most ``exchanged_per_class`` rows per class, sampled from
    all rows with a calibrated probability of at least ``confidence``. Pseudo-labelled rows are
    weighted by ``pseudo_weight``. Tokens are hashed into ``token_buckets`` features.
    """

    labelled_per_class: int = 10_000
    rounds: int = 3
    exchanged_per_class: int = 500
    confidence: float = 0.95
    pseudo_weight: float = 0.3
    token_buckets: int = 128


@dataclass(frozen=True)
class _LinearModel:
    """A linear model that predicts log-odds from features."""

    weights: np.ndarray
    bias: float

    def of(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias

    def column(self, features: Column | str) -> Column:
        terms = zip_with(
            features, lit(self.weights), lambda value, weight: value * weight
        )
        return aggregate(terms, lit(float(self.bias)), lambda acc, x: acc + x)


def _fit_logistic_regression(
    features: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    prior: _LinearModel | None = None,
) -> _LinearModel:
    """Fit with Newton's method, L2-regularized weakly towards 0 or strongly towards ``prior``."""
    design = np.column_stack([features, np.ones(len(features))])
    prior_mean = (
        np.append(prior.weights, prior.bias) if prior else np.zeros(design.shape[1])
    )
    penalty = _PRIOR_PENALTY if prior else _PENALTY

    def loss(params: np.ndarray) -> float:
        logits = design @ params
        delta = params - prior_mean
        return (
            weights @ (np.logaddexp(0, logits) - targets * logits)
            + penalty / 2 * delta @ delta
        )

    coefs = prior_mean.copy()
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(design @ coefs / 2)) / 2
        gradient = design.T @ (weights * (probs - targets)) + penalty * (
            coefs - prior_mean
        )
        scaled = design * np.sqrt(weights * probs * (1 - probs))[:, None]
        step = np.linalg.solve(
            scaled.T @ scaled + penalty * np.eye(len(coefs)), gradient
        )
        if gradient @ step < 1e-4:
            break
        while loss(coefs - step) > loss(coefs):
            step /= 2
        coefs -= step
    return _LinearModel(coefs[:-1], coefs[-1])


def _to_feature_matrix(table: pa.Table, view: str) -> np.ndarray:
    return arrays.flatten(table[view]).reshape(len(table), -1)


def _get_labels_and_weights(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table["label"].to_numpy(), table["weight"].to_numpy()


def _fit_calibrated_model(
    view: str, train: pa.Table, holdout: pa.Table
) -> _LinearModel:
    """Fit a view's model with Platt scaling, which is more conservative with fewer labels."""
    model = _fit_logistic_regression(
        _to_feature_matrix(train, view), *_get_labels_and_weights(train)
    )
    labels, weights = _get_labels_and_weights(holdout)
    targets = np.abs(labels - 1 / (np.bincount(labels)[labels] + 2))
    calibrator = _fit_logistic_regression(
        model.of(_to_feature_matrix(holdout, view))[:, None], targets, weights
    )
    return _LinearModel(
        model.weights * calibrator.weights, calibrator.of(np.array([model.bias]))
    )


def _fit_ensemble(models: dict[str, _LinearModel], holdout: pa.Table) -> _LinearModel:
    """Fit ensemble weights on the holdout set, with a prior that treats views as independent."""
    labels, weights = _get_labels_and_weights(holdout)
    negatives, positives = np.bincount(labels, weights, 2) + 1
    logits = np.column_stack(
        [models[view].of(_to_feature_matrix(holdout, view)) for view in VIEWS]
    )
    return _fit_logistic_regression(
        logits,
        labels,
        weights,
        _LinearModel(np.ones(len(VIEWS)), np.log(negatives / positives)),
    )


def _build_metadata_vector(docs: DataFrame, columns: Sequence[str]) -> Column:
    """Concatenate layout features, log-scaled numeric columns and hashed one-hot categoricals."""
    text_bytes = octet_length(sanitize_text())

    def log_count(separator: str) -> Column:
        return log1p(
            text_bytes - octet_length(replace(sanitize_text(), lit(separator)))
        )

    features = [
        array(
            log1p(text_bytes) / 4,
            log_count("\n") / 4,
            log1p(text_bytes) - log_count(" "),
        )
    ]
    for name in columns:
        if isinstance(docs.schema[name].dataType, NumericType):
            value = col(name).cast("double")
            finite = when(F.abs(value) < float("inf"), value).otherwise(0)
            features.append(array(signum(finite) * log1p(F.abs(finite)) / 4))
        else:
            bucket = pmod(F.hash(name), lit(_CATEGORY_BUCKETS))
            zeros = array_repeat(lit(0.0), _CATEGORY_BUCKETS - 1)
            features.append(array_insert(zeros, bucket + 1, lit(1.0)))
    return concat(*features).cast("array<float>")


def _featurize_documents(
    docs: DataFrame, labels: DataFrame, metadata: Sequence[str], token_buckets: int
) -> DataFrame:
    """Build both feature vectors per document and attach its ``label`` if it has exactly one."""
    features = docs.select(
        row_key().alias("row"),
        _build_metadata_vector(docs, metadata).alias("metadata"),
        (~sanitize_text().rlike(r"\S")).alias("blank"),
        sanitize_text().alias("text"),
    )
    features = features.mapInArrow(
        partial(content.describe, n_buckets=token_buckets),
        f"{features.drop('text').schema.toNullable().toDDL()}, content array<float>",
    )
    doc_labels = labels.select(
        col("doc_id").cast("long"), col("label").try_cast("int").alias("y")
    )
    doc_labels = doc_labels.where("y IN (0, 1)").groupBy("doc_id")
    doc_labels = doc_labels.agg(expr("if(min(y) = max(y), min(y), NULL) AS label"))
    return join_summary(
        features.withColumn("doc_id", col("row.doc_id")), doc_labels, ["doc_id"], "left"
    )


def _sample_and_split_labelled(
    features: DataFrame, max_per_class: int
) -> tuple[pa.Table, pa.Table]:
    """Return training and holdout samples, weighted to preserve the original class balance."""
    labelled = features.where("label IS NOT NULL")
    class_counts = dict(labelled.groupBy("label").count().collect())
    sample = sample_per_group(labelled, "label", ["row"], max_per_class)
    sample = sample.select(*VIEWS, "label", "draw").toArrow()
    sample = sample.sort_by(
        [("label", "ascending"), ("draw", "ascending")]
    ).drop_columns("draw")
    labels = sample["label"].to_numpy()
    sample_counts = np.bincount(labels, minlength=2)
    weights = (
        np.array([class_counts.get(label, 0) for label in (0, 1)])[labels]
        / sample_counts[labels]
    )
    sample = sample.append_column(
        "weight", [weights * len(labels) / max(weights.sum(), 1)]
    )
    if sample_counts.min() < _HOLDOUT_DIVISOR * _MIN_HOLDOUT_ROWS:
        return sample, sample
    holdout_mask = np.arange(len(sample)) % _HOLDOUT_DIVISOR == 0
    return sample.filter(~holdout_mask), sample.filter(holdout_mask)


def _select_pseudo_labels(
    unlabelled: DataFrame,
    models: dict[str, _LinearModel],
    round_idx: int,
    config: CoTrainingConfig,
) -> pa.Table:
    """Sample each ``teacher`` view's confident predictions, excluding confident disagreements."""
    min_logit = float(np.log(config.confidence / (1 - config.confidence)))
    logit_cols = {f"{view}_odds": model.column(view) for view, model in models.items()}
    predictions = [
        expr(f"struct('{view}' AS teacher, {view}_odds AS odds, {other}_odds AS other)")
        for view, other in zip(VIEWS, reversed(VIEWS))
    ]
    scored = add_optimizer_barrier(
        unlabelled.select("row", *VIEWS).withColumns(logit_cols)
    )
    candidates = scored.select(
        "*", inline(array(*predictions)), lit(round_idx).alias("turn")
    )
    candidates = candidates.where(
        f"abs(odds) >= {min_logit} AND signum(odds) * other > -{min_logit}"
    )
    candidates = candidates.withColumn("label", expr("int(odds > 0)"))
    candidates = candidates.withColumn("lesson", concat("teacher", "label"))
    sample = sample_per_group(
        candidates, "lesson", ["row", "turn"], config.exchanged_per_class
    )
    sample = sample.select(*VIEWS, "label", "teacher", "draw").toArrow()
    return sample.sort_by("draw").drop_columns("draw")


def _weight_pseudo_labels(
    labelled: pa.Table, pseudo_labelled: pa.Table, pseudo_weight: float
) -> pa.Table:
    """Add row weights, capping each class total at ``pseudo_weight`` times its labelled weight."""
    labels = pseudo_labelled["label"].to_numpy()
    class_weights = np.bincount(*_get_labels_and_weights(labelled), 2)
    weights = np.minimum(
        class_weights[labels] / np.bincount(labels, minlength=2)[labels], 1
    )
    return pseudo_labelled.append_column("weight", [pseudo_weight * weights]).cast(
        labelled.schema
    )


def _co_train(
    unlabelled: DataFrame,
    labelled: pa.Table,
    holdout: pa.Table,
    config: CoTrainingConfig,
) -> dict[str, _LinearModel]:
    train_sets = dict.fromkeys(VIEWS, labelled)
    models = {view: _fit_calibrated_model(view, labelled, holdout) for view in VIEWS}
    for round_idx in range(config.rounds):
        pseudo_labelled = _select_pseudo_labels(unlabelled, models, round_idx, config)
        if not len(pseudo_labelled):
            break
        for view in VIEWS:
            new_examples = pseudo_labelled.filter(
                pc.field("teacher") != view
            ).drop_columns("teacher")
            new_examples = _weight_pseudo_labels(
                labelled, new_examples, config.pseudo_weight
            )
            train_sets[view] = pa.concat_tables([train_sets[view], new_examples])
            models[view] = _fit_calibrated_model(view, train_sets[view], holdout)
    return models


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str],
    config: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Predict the probability of label 1 for each document.

    ``labels`` has a ``doc_id`` and a ``label`` of 0 or 1; documents with no valid label or with
    conflicting labels are treated as unlabelled. ``metadata`` lists the page metadata columns in
    ``docs``. Nulls are a separate category in categorical columns and 0 in numeric columns.
    Duplicate rows count as one example. If a class has fewer than 12 labels, the holdout split is
    skipped and calibration reuses the training set.

    Returns one row per input row: ``doc_id``, the calibrated ``content_score`` and
    ``metadata_score``, the combined ``score``, and ``keep`` (true if ``score`` is at least 0.5).
    Null or blank text gets a combined score of 0. If there are no labels, all other scores are 0.5.
    """
    features = materialize_as_parquet(
        _featurize_documents(docs, labels, metadata, config.token_buckets)
    )
    labelled, holdout = _sample_and_split_labelled(
        features.where("NOT blank"), config.labelled_per_class
    )
    if len(labelled):
        unlabelled = features.where("label IS NULL AND NOT blank")
        models = _co_train(unlabelled, labelled, holdout, config)
        logits = array(*(models[view].column(view) for view in VIEWS))
        ensemble_logit = _fit_ensemble(models, holdout).column("odds")
    else:
        logits = lit([0.0] * len(VIEWS))
        ensemble_logit = lit(0.0)

    def sigmoid(logit: Column) -> Column:
        return 1 / (1 + exp(-logit))

    scored = add_optimizer_barrier(
        features.select("doc_id", "blank", logits.alias("odds"))
    ).select(
        "doc_id",
        *(
            sigmoid(col("odds")[i]).alias(f"{view}_score")
            for i, view in enumerate(VIEWS)
        ),
        when(col("blank"), 0.0).otherwise(sigmoid(ensemble_logit)).alias("score"),
    )
    return scored.withColumn("keep", col("score") >= 0.5)
