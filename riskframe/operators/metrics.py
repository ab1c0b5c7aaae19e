"""Binary classification metrics. Higher scores are assumed to indicate label 1.

Every operator ignores rows without a 0/1 label or a finite score. Exact ranking metrics first
aggregate to one row of counts per distinct score, so ties cause no skew, and then process each
score range separately.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskframe.functions.numeric import INFINITY, finite_or_null, share
from riskframe.functions.sql import (
    array,
    double,
    aliased_columns,
    quote_identifier,
    explode_structs,
    struct,
    text,
)
from riskframe.operators.partitioning import coalesce_for_sketches
from riskframe.operators.ranking import (
    RANGE_COL,
    compute_range_boundaries,
    running_totals,
    sum_before,
    with_range_id,
)

_CLASS_TOTALS = {"positives": "sum(positives)", "negatives": "sum(negatives)"}


def _outcomes(
    df: DataFrame, label_col: str, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Map each row to a score and class counts; invalid rows count toward neither class."""
    finite_score = finite_or_null(quote_identifier(score_col))
    return df.selectExpr(
        *by,
        f"coalesce({finite_score}, 0D) AS score",
        f"if({quote_identifier(label_col)} = 1 AND {finite_score} IS NOT NULL, 1L, 0L) AS positives",
        f"if({quote_identifier(label_col)} = 0 AND {finite_score} IS NOT NULL, 1L, 0L) AS negatives",
    )


def _valid_outcomes(df: DataFrame, label_col: str, score_col: str) -> DataFrame:
    return _outcomes(df, label_col, score_col).filter("positives + negatives > 0")


def _cumulative_class_counts(
    outcomes_df: DataFrame, points: Sequence[float]
) -> DataFrame:
    per_score_df = outcomes_df.groupBy("score").agg(*aliased_columns(**_CLASS_TOTALS))
    return running_totals(per_score_df, "score", list(_CLASS_TOTALS), points)


def roc_auc(
    df: DataFrame, label_col: str, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact ROC AUC per group, returning ``positives``, ``negatives`` and ``auc``.

    AUC is the fraction of positive-negative pairs in which the positive scores higher, with ties
    counting as half. It is null unless both classes are present. Pairs are counted from running
    totals without being materialized: first within each score range, then across ranges.
    """
    outcomes_df = _outcomes(df, label_col, score_col, by)
    per_score_df = outcomes_df.groupBy(*by, "score").agg(
        *aliased_columns(**_CLASS_TOTALS)
    )
    lower_negatives_in_range = sum_before("negatives", "score", [*by, RANGE_COL])
    per_range_df = (
        with_range_id(
            per_score_df, "score", compute_range_boundaries(outcomes_df, "score")
        )
        .selectExpr(
            "*", f"positives * ({lower_negatives_in_range} + negatives / 2) AS wins"
        )
        .groupBy(*by, RANGE_COL)
        .agg(*aliased_columns(**_CLASS_TOTALS, wins_inside="sum(wins)"))
    )
    negatives_before_range = sum_before("negatives", RANGE_COL, by)
    return (
        per_range_df.selectExpr(
            "*", f"wins_inside + double(positives) * {negatives_before_range} AS wins"
        )
        .groupBy(*by)
        .agg(
            *aliased_columns(
                positives="coalesce(sum(positives), 0)",
                negatives="coalesce(sum(negatives), 0)",
                auc=share("sum(wins)", "double(sum(positives)) * sum(negatives)"),
            )
        )
    )


def approx_roc_auc(
    df: DataFrame,
    label_col: str,
    score_col: str,
    by: Sequence[str] = (),
    points: int = 500,
) -> DataFrame:
    """Estimate the AUC per group to within ``1.5 / points``, in one pass and without a sort.

    Each class is summarized by ``points`` evenly spaced score quantiles, which preserve ties and
    make no assumption about the score range. ``auc_estimate`` is the exact AUC of those quantiles.
    """
    probabilities = array(f"{(i + 0.5) / points!r}D" for i in range(points))
    sketches = {
        f"{class_col}_at": f"percentile_approx(if({class_col} = 1, score, NULL), {probabilities}, {10 * points})"
        for class_col in _CLASS_TOTALS
    }
    u_statistic = """aggregate(positives_at, 0D, (wins, high) -> wins + aggregate(
        negatives_at, 0D, (won, low) -> won + if(low < high, 1D, if(low = high, 0.5D, 0D))))"""
    return (
        coalesce_for_sketches(_outcomes(df, label_col, score_col, by))
        .groupBy(*by)
        .agg(*aliased_columns(**_CLASS_TOTALS, **sketches))
        .selectExpr(
            *by,
            "positives",
            "negatives",
            f"{u_statistic} / {points * points} AS auc_estimate",
        )
    )


def roc_curve(df: DataFrame, label_col: str, score_col: str) -> DataFrame:
    """Return one ROC point per distinct score ``threshold``, plus the origin at infinity.

    ``tp`` and ``fp`` count scores at or above the threshold. ``kept`` is false for intermediate
    points with equal incoming and outgoing steps; dropping them does not change the plotted curve.
    """
    negated_scores_df = _valid_outcomes(df, label_col, score_col).selectExpr(
        "-score AS score", *_CLASS_TOTALS
    )

    def build_roc_point(threshold: str, tp: str, fp: str, is_retained: str) -> str:
        tpr = share(tp, "positives_total")
        fpr = share(fp, "negatives_total")
        return struct(
            threshold=threshold, tp=tp, fp=fp, tpr=tpr, fpr=fpr, kept=is_retained
        )

    origin = build_roc_point(INFINITY, "0L", "0L", "true")
    boundaries = compute_range_boundaries(negated_scores_df, "score")
    if not boundaries:
        zero_totals_df = df.sparkSession.range(1).select(
            *aliased_columns(positives_total="0", negatives_total="0")
        )
        return zero_totals_df.selectExpr(explode_structs([origin]))
    is_first = "positives_before + negatives_before = 0"
    is_same_step = "positives <=> positives_next AND negatives <=> negatives_next"
    current_point = build_roc_point(
        "0D - score",
        "positives_before + positives",
        "negatives_before + negatives",
        f"{is_first} OR NOT ({is_same_step})",
    )
    points = (
        f"if({is_first}, {array([origin, current_point])}, {array([current_point])})"
    )
    return _cumulative_class_counts(negated_scores_df, boundaries).selectExpr(
        f"inline({points})"
    )


def calibration_table(
    df: DataFrame, label_col: str, score_col: str, num_bands: int = 10
) -> DataFrame:
    """Compare mean score with observed rate in roughly equal-sized bands; ties share a band."""
    preceding_count = "positives_before + negatives_before"
    total_count = "positives_total + negatives_total"
    outcomes_df = _valid_outcomes(df, label_col, score_col)
    return (
        _cumulative_class_counts(
            outcomes_df, compute_range_boundaries(outcomes_df, "score")
        )
        .selectExpr(
            "score",
            "positives",
            "positives + negatives AS tied",
            f"int(1 + ({num_bands} * ({preceding_count})) div ({total_count})) AS band",
        )
        .groupBy("band")
        .agg(
            *aliased_columns(
                row_count="sum(tied)",
                defaults="sum(positives)",
                min_score="min(score)",
                max_score="max(score)",
                mean_score="sum(score * tied) / sum(tied)",
                default_rate="sum(positives) / sum(tied)",
            )
        )
    )


def threshold_sweep(
    df: DataFrame, label_col: str, score_col: str, steps: int = 100
) -> DataFrame:
    """Count approvals (below) and rejections (above) at each cutoff ``step / steps`` in [0, 1].

    Scores are bucketed: even buckets hold scores equal to a cutoff and odd buckets those between
    cutoffs. The running totals therefore cover at most ``2 * steps + 3`` rows for any input size.
    """
    nearest_step = f"int(rint(greatest(least(score, 1D), 0D) * {steps}))"
    bucket_expr = f"2 * {nearest_step} + int(signum(score - {nearest_step} / {steps}))"
    bucketed_df = _valid_outcomes(df, label_col, score_col).selectExpr(
        f"{bucket_expr} AS slot",
        "1L AS cases",
        "positives AS defaults",
        "int(NULL) AS step",
    )
    cutoffs_df = df.sparkSession.range(0, steps + 1, numPartitions=1).selectExpr(
        "int(2 * id) AS slot", "0L AS cases", "0L AS defaults", "int(id) AS step"
    )
    return (
        bucketed_df.unionByName(cutoffs_df)
        .groupBy("slot")
        .agg(
            *aliased_columns(
                cases="sum(cases)", defaults="sum(defaults)", step="max(step)"
            )
        )
        .selectExpr(
            "step",
            f"{sum_before('cases', 'slot')} AS approved",
            f"{sum_before('defaults', 'slot')} AS approved_defaults",
            f"{sum_before('cases', 'slot DESC')} AS rejected",
            f"{sum_before('defaults', 'slot DESC')} AS rejected_defaults",
            "sum(cases) OVER () AS all_cases",
            "sum(defaults) OVER () AS all_defaults",
        )
        .filter("step IS NOT NULL")
        .selectExpr(
            "step",
            "approved",
            "approved_defaults",
            "rejected",
            "rejected_defaults",
            f"{share('approved_defaults', 'approved')} AS approved_default_rate",
            f"{share('rejected_defaults', 'rejected')} AS reject_precision",
            f"{share('rejected_defaults', 'all_defaults')} AS reject_recall",
            "all_cases",
            "all_defaults",
        )
    )


def _ratio_or_zero(numerator: str, denominator: str) -> str:
    return f"coalesce({share(numerator, denominator)}, 0D)"


def classification_summary(
    df: DataFrame, label_col: str, score_col: str, cutoff: float = 0.5
) -> DataFrame:
    """Return one row of confusion matrix counts and derived metrics; undefined ratios are 0.

    A score above ``cutoff`` predicts class 1.
    """
    is_predicted_positive = f"score > {double(cutoff)}"
    counts_df = _valid_outcomes(df, label_col, score_col).selectExpr(
        "count(*) AS cases",
        f"count_if(negatives = 1 AND NOT {is_predicted_positive}) AS tn",
        f"count_if(negatives = 1 AND {is_predicted_positive}) AS fp",
        f"count_if(positives = 1 AND NOT {is_predicted_positive}) AS fn",
        f"count_if(positives = 1 AND {is_predicted_positive}) AS tp",
    )
    return counts_df.selectExpr(
        "*",
        f"{_ratio_or_zero('tn + tp', 'cases')} AS accuracy",
        f"{_ratio_or_zero('tn', 'tn + fn')} AS precision_0",
        f"{_ratio_or_zero('tn', 'tn + fp')} AS recall_0",
        f"{_ratio_or_zero('2 * tn', '2 * tn + fn + fp')} AS f1_0",
        f"{_ratio_or_zero('tp', 'tp + fp')} AS precision_1",
        f"{_ratio_or_zero('tp', 'tp + fn')} AS recall_1",
        f"{_ratio_or_zero('2 * tp', '2 * tp + fn + fp')} AS f1_1",
    ).selectExpr(
        "*",
        "(f1_0 + f1_1) / 2 AS macro_f1",
        f"{_ratio_or_zero('f1_0 * (tn + fp) + f1_1 * (fn + tp)', 'cases')} AS weighted_f1",
    )


def confusion_matrix(summary_df: DataFrame) -> DataFrame:
    """Unpivot a :func:`classification_summary` into four matrix cells, including zero counts."""
    cells = {("0", "0"): "tn", ("0", "1"): "fp", ("1", "0"): "fn", ("1", "1"): "tp"}
    return summary_df.selectExpr(
        explode_structs(
            struct(true_class=actual, predicted_class=predicted, row_count=count_col)
            for (actual, predicted), count_col in cells.items()
        )
    )


def classification_report(summary_df: DataFrame) -> DataFrame:
    """Reshape a :func:`classification_summary` into per-class, accuracy and average rows."""
    metrics = ("precision", "recall", "f1")

    def build_report_row(name: str, support: str, values: Sequence[str]) -> str:
        scores = {
            f"{metric}_score": value
            for metric, value in zip(metrics, values, strict=True)
        }
        return struct(line=text(name), **scores, support=support)

    weighted_avgs = [
        _ratio_or_zero(f"{m}_0 * (tn + fp) + {m}_1 * (fn + tp)", "cases")
        for m in metrics
    ]
    report_rows = [
        build_report_row("0", "tn + fp", [f"{metric}_0" for metric in metrics]),
        build_report_row("1", "fn + tp", [f"{metric}_1" for metric in metrics]),
        build_report_row(
            "accuracy", "cases", ["double(NULL)", "double(NULL)", "accuracy"]
        ),
        build_report_row(
            "macro avg",
            "cases",
            [f"({metric}_0 + {metric}_1) / 2" for metric in metrics],
        ),
        build_report_row("weighted avg", "cases", weighted_avgs),
    ]
    return summary_df.selectExpr(explode_structs(report_rows))
