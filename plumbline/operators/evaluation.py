"""Evaluation metrics for classifiers and forecasts.

A *scored* table has a ``label`` of 0 or 1 and a ``score``; a row is predicted positive when its
score is at least the threshold. A *predictions* table has ``label`` and ``predicted``
classes. All operators work per group of ``keys``, and a zero denominator gives 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.functions.arrays import most_likely_class, probability_of
from plumbline.functions.columns import ColumnLike, as_column, quoted
from plumbline.functions.numbers import divide_or_zero
from plumbline.functions.windows import difference
from plumbline.operators.groups import fill_missing_counts
from plumbline.operators.ordering import with_running_sums

DEFAULT_THRESHOLD = 0.5
# Added inside logarithms, so that a confidently wrong score has a large but finite loss.
LOG_LOSS_EPSILON = 1e-9

_F1 = "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0) AS f1"
_PRECISION = "coalesce(try_divide(tp, tp + fp), 0) AS precision"
_RECALL = "coalesce(try_divide(tp, tp + fn), 0) AS recall"
_ACCURACY = "coalesce(try_divide(tp + tn, tp + fp + fn + tn), 0) AS accuracy"
_RATES = (_ACCURACY, _PRECISION, _RECALL, _F1)


def to_outcome_counts(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert each scored row to its ``score`` and 0/1 counts of ``positives`` and ``negatives``."""
    return scored.selectExpr(
        *map(quoted, keys),
        "score",
        "bigint(label) AS positives",
        "1L - label AS negatives",
    )


def to_predictions(
    scored: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add the ``predicted`` label and the ``probabilities`` of classes 0 and 1 to a scored table."""
    score = F.col("score")
    predicted = (score >= threshold).cast("int")
    return scored.withColumns(
        {"predicted": predicted, "probabilities": F.array(1 - score, score)}
    )


def with_prediction(df: DataFrame, classes: Sequence[str | int]) -> DataFrame:
    """Add the most likely class in ``probabilities`` as ``predicted`` and its probability as ``confidence``."""
    predicted = most_likely_class("probabilities", classes)
    return df.withColumns(
        {"predicted": predicted, "confidence": F.array_max("probabilities")}
    )


def compute_threshold_metrics(
    scored: DataFrame, keys: Sequence[str], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall and F1 at a threshold, plus the log loss."""
    counts = (
        to_outcome_counts(scored, keys)
        .groupBy(*keys)
        .agg(*_threshold_aggregates(threshold))
    )
    return counts.selectExpr(
        *map(quoted, keys), "tp", "fp", "fn", "tn", *_RATES, "log_loss"
    )


def with_always_negative_baseline(
    scored: DataFrame, predictor_col: str = "predictor"
) -> DataFrame:
    """Emit each row twice: as 'model' with its score, and as 'always_0' with a score of 0.

    The always-negative baseline shows how misleading accuracy is when positives are rare.
    """
    stacked = F.expr(
        f"stack(2, 'model', double(score), 'always_0', 0D) AS ({quoted(predictor_col)}, score)"
    )
    return scored.select(*(name for name in scored.columns if name != "score"), stacked)


def compute_operating_points(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the outcome counts for each distinct score, plus ``tp`` and ``fp`` at that threshold.

    The curves and ranking metrics are all derived from this table.
    """
    grouped = to_outcome_counts(scored, keys).groupBy(*keys, "score")
    counts = grouped.agg(
        F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives")
    )
    return with_running_sums(
        counts, keys, [F.desc("score")], {"tp": "positives", "fp": "negatives"}
    )


def compute_roc_pr_curves(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ROC and precision-recall curves; a rate is null if its class is absent."""
    return points.selectExpr(
        *map(quoted, keys),
        "score AS threshold",
        "tp",
        "fp",
        "try_divide(tp, tp_total) AS tpr",
        "try_divide(fp, fp_total) AS fpr",
        "tp / (tp + fp) AS precision",
    )


def compute_ranking_metrics(
    points: DataFrame, keys: Sequence[str], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute exact ROC AUC, average precision and threshold metrics from :func:`compute_operating_points`.

    Tied pairs get half credit in the AUC. ``auc`` is null if either class is absent, and
    ``average_precision`` is null if there are no positives.
    """
    auc_numerator = "sum(CAST(negatives AS decimal(38, 0)) * (2 * tp - positives))"
    auc_denominator = "CAST(sum(negatives) AS decimal(38, 0)) * sum(positives) * 2"
    metrics = points.groupBy(*keys).agg(
        F.expr(
            f"try_divide(double({auc_numerator}), double({auc_denominator})) AS auc"
        ),
        F.expr(
            "try_divide(sum(positives * (tp / (tp + fp))), sum(positives)) AS average_precision"
        ),
        *_threshold_aggregates(threshold),
    )
    return metrics.selectExpr(
        "*", "tp + fp + fn + tn AS n", "tp + fn AS n_positive", *_RATES
    )


def evaluate_scores(
    scored: DataFrame, keys: Sequence[str], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute the metrics of :func:`compute_ranking_metrics` directly from a scored table."""
    return compute_ranking_metrics(
        compute_operating_points(scored, keys), keys, threshold
    )


def rank_models(
    metrics: DataFrame, keys: Sequence[str], order: Column, model_col: str
) -> DataFrame:
    """Add a 1-based ``rank`` per group to a table with one row per model, breaking ties by model name."""
    return metrics.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(order, model_col))
    )


def select_best_by_auc(metrics: DataFrame, models: Sequence[str]) -> str:
    """Return the model with the highest ``auc``. An undefined AUC counts as 0; ties go to the first listed."""
    auc_by_model = dict(
        metrics.filter(F.col("model").isin(*models)).select("model", "auc").collect()
    )
    return max(models, key=lambda model: auc_by_model.get(model) or 0.0)


def confusion_matrix(
    predictions: DataFrame,
    keys: Sequence[str],
    classes: Sequence[str | int],
    groups: DataFrame | None = None,
) -> DataFrame:
    """Compute the count ``n`` and ``row_share`` per ``actual`` and ``predicted`` class, including zero counts."""
    counts = predictions.groupBy(
        *keys, F.col("label").alias("actual"), "predicted"
    ).agg(F.count("*").alias("n"))
    cells = fill_missing_counts(
        counts, keys, {"actual": classes, "predicted": classes}, groups
    )
    return cells.withColumn(
        "row_share",
        divide_or_zero("n", F.sum("n").over(Window.partitionBy(*keys, "actual"))),
    )


def build_classification_report(
    predictions: DataFrame, keys: Sequence[str], classes: Sequence[str | int]
) -> DataFrame:
    """Compute support, precision, recall and F1 per class, with 'macro' and 'weighted' averages.

    Every row also includes its group's accuracy and the log loss of the ``probabilities`` column,
    which must follow the order of ``classes``.
    """
    key_cols = list(map(quoted, keys))
    over_clause = f"OVER (PARTITION BY {', '.join(key_cols)})" if keys else "OVER ()"
    loss = -F.log(probability_of("label", "probabilities", classes) + LOG_LOSS_EPSILON)
    cells = predictions.groupBy(*keys, "label", "predicted").agg(
        F.count("*").alias("n"), F.sum(loss).alias("loss")
    )
    # Each confusion matrix cell adds TP or FN to its actual class and, if misclassified, FP to its predicted class.
    contributions = cells.selectExpr(
        "*", "IF(label = predicted, n, 0) AS hits"
    ).selectExpr(
        *key_cols,
        "stack(2, label, hits, 0L, n - hits, loss, predicted, 0L, n - hits, 0L, 0D) AS (item, tp, fp, fn, loss)",
    )
    per_class = (
        contributions.groupBy(*keys, "item")
        .agg(*(F.sum(name).alias(name) for name in ("tp", "fp", "fn", "loss")))
        .selectExpr(
            *key_cols,
            "string(item) AS item",
            "tp + fn AS support",
            _PRECISION,
            _RECALL,
            _F1,
            f"sum(tp) {over_clause} / sum(tp + fn) {over_clause} AS accuracy",
            f"sum(loss) {over_clause} / sum(tp + fn) {over_clause} AS log_loss",
        )
    )
    # Per-class rows and both averages are all weighted means, over one class or over every class.
    weighted = per_class.selectExpr(
        "*",
        "stack(3, item, 1L, 'macro', 1L, 'weighted', support) AS (row_name, weight)",
    )
    return weighted.groupBy(*keys, F.col("row_name").alias("item")).agg(
        F.sum("support").alias("support"),
        *(
            F.expr(f"sum({name} * weight) / sum(weight) AS {name}")
            for name in ("precision", "recall", "f1")
        ),
        F.max("accuracy").alias("accuracy"),
        F.max("log_loss").alias("log_loss"),
    )


def compute_recall_by_class(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute support and recall per label; ``weakness_rank`` 1 marks each group's lowest-recall class."""
    rank_window = Window.partitionBy(*keys).orderBy("recall", "label")
    return (
        predictions.groupBy(*keys, "label")
        .agg(
            F.count("*").alias("support"),
            F.expr("count_if(label = predicted) AS n_correct"),
        )
        .withColumn("recall", F.expr("n_correct / support"))
        .withColumn("weakness_rank", F.row_number().over(rank_window))
    )


def forecast_error_aggregates(
    actual: ColumnLike, forecast: ColumnLike, *, mape_above: float | None = None
) -> list[Column]:
    """Return aggregate expressions for ``mae``, ``rmse`` and ``mape`` (as a percentage).

    If ``mape_above`` is set, MAPE covers only actuals above that value, which suits sales data
    with store closures. Otherwise all rows are included and an epsilon prevents division by zero.
    """
    actual = as_column(actual)
    error = F.abs(actual - as_column(forecast))
    ape = (
        error / (F.abs(actual) + 1e-8)
        if mape_above is None
        else F.when(actual > mape_above, error / actual)
    )
    return [
        F.avg(error).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        (F.avg(ape) * 100).alias("mape"),
    ]


def compute_backtest_metrics(
    df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Compute error metrics and directional accuracy of ``forecast`` against ``actual``, per series.

    ``direction_pct`` is the percentage of steps at which the forecast, compared with the previous
    forecast, moves in the same direction as the actual value.
    """
    window = Window.partitionBy(*keys).orderBy(order_col)
    diffs = df.withColumns(
        {f"_{name}_move": difference(name, window) for name in ("actual", "forecast")}
    )
    actual, forecast = (
        f"IF(abs(_{name}_move) < 1e-9, 0, sign(_{name}_move))"
        for name in ("actual", "forecast")
    )
    return diffs.groupBy(*keys).agg(
        F.count("*").alias("n_test"),
        *forecast_error_aggregates("actual", "forecast"),
        F.expr(f"100 * avg(int({actual} = {forecast})) AS direction_pct"),
    )


def _threshold_aggregates(threshold: float) -> list[Column]:
    predicted_positive = f"score >= double('{threshold!r}')"
    log_likelihood = f"positives * ln(score + {LOG_LOSS_EPSILON}) + negatives * ln(1 - score + {LOG_LOSS_EPSILON})"
    return [
        F.expr(f"sum(IF({predicted_positive}, positives, 0)) AS tp"),
        F.expr(f"sum(IF({predicted_positive}, negatives, 0)) AS fp"),
        F.expr(f"sum(IF({predicted_positive}, 0, positives)) AS fn"),
        F.expr(f"sum(IF({predicted_positive}, 0, negatives)) AS tn"),
        F.expr(f"-sum({log_likelihood}) / sum(positives + negatives) AS log_loss"),
    ]
