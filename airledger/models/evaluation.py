"""Classification reports and a calendar-rule baseline for fault models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct

from airledger.distributed.frames import add_optimizer_barrier, materialize, union_all
from airledger.functions.clock import CALENDAR_FEATURES, calendar_features, moment
from airledger.schema import NORMAL_STATUS, TRAINING_CUTOFF

_COUNT_COLUMNS = ("support", "n_predicted", "n_correct")
_METRIC_COLUMNS = ("precision", "recall", "f1")

# Maps each summary row's label to the SQL that aggregates a metric across statuses.
_SUMMARY_EXPRS = {
    "macro avg": "avg({ratio})",
    "weighted avg": "sum({ratio} * support) / sum(support)",
    "accuracy": "sum(n_correct) / sum(support)",
}


def calendar_counts(statuses: DataFrame, is_test: Column) -> DataFrame:
    """Materialize ``n_rows`` per hour, weekday, month and status, separately for training and test rows."""
    with_features = statuses.withColumns({**calendar_features(), "is_test": is_test})
    grouped = with_features.groupBy("is_test", *CALENDAR_FEATURES, "status")
    return materialize(grouped.agg(count("*").alias("n_rows")))


def classification_report(
    confusion_counts: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute precision, recall and F1 per status and overall. Undefined metrics are 0.

    ``confusion_counts`` holds the count ``n_rows`` for pairs of ``status`` and ``predicted_status``.
    """
    stacked_counts = confusion_counts.selectExpr(
        *by,
        """stack(2,
            status, n_rows, 0L, if(status = predicted_status, n_rows, 0),
            predicted_status, 0L, n_rows, 0L
        ) AS (status, support, n_predicted, n_correct)""",
    )
    totals = stacked_counts.groupBy(*by, "status").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    class_metrics = add_optimizer_barrier(totals).selectExpr(
        *by,
        "string(status) AS label",
        *_COUNT_COLUMNS,
        "coalesce(try_divide(n_correct, n_predicted), 0) AS precision",
        "coalesce(try_divide(n_correct, support), 0) AS recall",
        "2 * n_correct / (support + n_predicted) AS f1",
    )
    summaries = [
        struct(
            lit(label).alias("label"),
            *(expr(f"sum({name}) AS {name}") for name in _COUNT_COLUMNS),
            *(
                expr(f"{template.format(ratio=name)} AS {name}")
                for name in _METRIC_COLUMNS
            ),
        )
        for label, template in _SUMMARY_EXPRS.items()
    ]
    overall = class_metrics.groupBy(*by).agg(array(*summaries).alias("summaries"))
    return union_all(
        [class_metrics, overall.select(*by, inline("summaries")).where("support > 0")]
    )


def calendar_rule_report(
    statuses: DataFrame, cutoff: str = TRAINING_CUTOFF
) -> DataFrame:
    """Fit the baseline rule on rows before ``cutoff`` and return its classification report on the rest.

    For each hour, weekday and month, the rule predicts the status with the largest fraction of its
    own training rows in that combination. Unseen combinations default to the normal status.
    """
    counts = calendar_counts(statuses, col("ts") >= moment(cutoff))
    class_fraction = col("n_rows") / F.sum("n_rows").over(Window.partitionBy("status"))
    rule = (
        counts.where("NOT is_test")
        .withColumn("deficit", -class_fraction)
        .groupBy(*CALENDAR_FEATURES)
        .agg(expr("min(struct(deficit, status)).status AS predicted_status"))
    )
    confusion_counts = counts.where("is_test").join(
        rule, list(CALENDAR_FEATURES), "left"
    )
    return classification_report(
        confusion_counts.fillna({"predicted_status": NORMAL_STATUS})
    )
