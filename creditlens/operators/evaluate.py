"""Classifier evaluation: ROC curves, AUC, tuned cut-offs and confusion metrics.

Every function takes ``by`` (for example ``["model", "split"]``) so one job
evaluates many models and samples at once.  Scores and labels are reduced to
counts per distinct score first; everything after that works on those counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.functions.rates import pct_half_even
from creditlens.operators.copies import n_rows
from creditlens.operators.ordered import coarse_cuts, count_below, running_totals
from creditlens.session import cut_lineage

INF = float("inf")


def _scored(df: DataFrame, label: str, score: str) -> DataFrame:
    return df.where(F.col(score).isNotNull() & F.col(label).isNotNull())


def score_counts(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """``by..., score, pos, neg``: label counts per distinct score (map-side combined)."""
    return _scored(df, label, score).groupBy(*by, F.col(score).alias("score")).agg(
        n_rows(df, F.col(label) == 1).alias("pos"), n_rows(df, F.col(label) == 0).alias("neg")
    )


def roc_points(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """ROC points with their counts: ``by..., threshold, tp, fp, tn, fn, sensitivity, specificity``.

    Thresholds are minus infinity, the midpoint of each pair of adjacent
    distinct scores, and plus infinity.  A row is predicted bad when its score
    is above the threshold, so tied scores never straddle a threshold.
    """
    by, df, drop = _grouped(by, df)
    return points_from_counts(score_counts(df, label, score, by), by).drop(*drop)


def points_from_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """ROC points (see :func:`roc_points`) from ``by..., score, pos, neg`` counts; ``by`` not empty."""
    return _points(running_totals(counts, by, "score", ["pos", "neg"]), list(by))


def _points(counts: DataFrame, by: list[str]) -> DataFrame:
    """ROC points from counts with their running totals."""
    totals = counts.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    # One row per group (model x sample), so the totals are broadcast.
    run = counts.join(F.broadcast(totals), by)
    # The point after each distinct score: everything at or below it is predicted good.
    mids = run.select(
        *by,
        F.when(F.col("next_x").isNull(), F.lit(INF))
        .otherwise((F.col("score") + F.col("next_x")) / 2)
        .alias("threshold"),
        (F.col("P") - F.col("cum_pos")).alias("tp"),
        (F.col("N") - F.col("cum_neg")).alias("fp"),
        F.col("cum_neg").alias("tn"),
        F.col("cum_pos").alias("fn"),
        "P",
        "N",
    )
    lowest = totals.select(
        *by, F.lit(-INF).alias("threshold"), F.col("P").alias("tp"), F.col("N").alias("fp"),
        F.lit(0).cast("long").alias("tn"), F.lit(0).cast("long").alias("fn"), "P", "N",
    )
    pts = lowest.unionByName(mids)
    return pts.select(
        *by,
        "threshold",
        *[F.col(c).cast("long").alias(c) for c in ("tp", "fp", "tn", "fn")],
        F.when(F.col("P") > 0, F.col("tp") / F.col("P")).alias("sensitivity"),
        F.when(F.col("N") > 0, F.col("tn") / F.col("N")).alias("specificity"),
    )


def roc_curve(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """``by..., threshold, sensitivity, specificity`` (see :func:`roc_points`)."""
    return roc_points(df, label, score, by).select(*by, "threshold", "sensitivity", "specificity")


def roc_auc(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """``by..., n_pos, n_neg, auc``: the exact probability a bad row outscores a good one.

    Ties count one half.  The numerator is summed in exact decimal arithmetic:
    ``sum(pos * (2 * neg_below + neg)) / (2 * n_pos * n_neg)``.
    """
    by, df, drop = _grouped(by, df)
    return _auc_from_counts(score_counts(df, label, score, by), by).drop(*drop)


def roc_auc_approx(
    df: DataFrame, label: str, score: str, by: Sequence[str] = (), n_bins: int = 4096,
    accuracy: int = 20_000,
) -> DataFrame:
    """``by..., n_pos, n_neg, auc`` from scores binned at approximate quantiles.

    Scores are reduced to label counts per distinct score, so rows that stand for several are never
    repeated.  One aggregate finds ``n_bins`` cut points per group and class of scores that hold
    about as many rows, a second adds up the counts per bin, and the small binned table gives the
    AUC with pairs inside a bin counted one half.  Scores equal to a cut point form their own bin,
    so heavily tied scores stay exact; the error is at most the largest bin's share of good rows,
    about ``2 / n_bins``.
    """
    by, df, drop = _grouped(by, df)
    counts = cut_lineage(score_counts(df, label, score, by))
    probs = F.array(*[F.lit(i / n_bins) for i in range(1, n_bins)])
    # Scores in one class differ at most by half in their rows, and there are at most 63 classes.
    size = F.floor(F.log2(F.col("pos") + F.col("neg")))
    alike = counts.groupBy(*by, size.alias("_size")).agg(F.percentile_approx("score", probs, accuracy).alias("_cuts"))
    cuts = alike.groupBy(*by).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_cuts")))).alias("_cuts")
    ).withColumn("_coarse", coarse_cuts(F.col("_cuts")))
    # A two-level search over the sorted cut points; the first cut at or
    # above the score tells whether the score sits on a cut.
    placed = counts.join(F.broadcast(cuts), by).withColumn("_below", count_below(F.col("_cuts"), F.col("_coarse"), F.col("score")))
    on_cut = F.coalesce(F.try_element_at(F.col("_cuts"), F.col("_below") + 1) == F.col("score"), F.lit(False)).cast("int")
    binned = placed.groupBy(*by, (2 * F.col("_below") + on_cut).alias("score")).agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    return _auc_from_counts(binned, by).drop(*drop)


def _grouped(by: Sequence[str], df: DataFrame) -> tuple[list[str], DataFrame, list[str]]:
    """Give an ungrouped input one constant group so every step can join on it."""
    if by:
        return list(by), df, []
    return ["_all"], df.withColumn("_all", F.lit(0)), ["_all"]


def _auc_from_counts(counts: DataFrame, by: list[str]) -> DataFrame:
    return _auc(running_totals(counts, by, "score", ["neg"]), by)


def _auc(run: DataFrame, by: list[str]) -> DataFrame:
    """AUC from counts with the running total of good rows."""
    dec = "decimal(38,0)"
    term = F.col("pos").cast(dec) * (2 * (F.col("cum_neg") - F.col("neg")) + F.col("neg")).cast(dec)
    agg = run.groupBy(*by).agg(
        F.sum("pos").cast("long").alias("n_pos"),
        F.sum("neg").cast("long").alias("n_neg"),
        F.sum(term).alias("_num"),
    )
    den = 2 * F.col("n_pos").cast(dec) * F.col("n_neg").cast(dec)
    return agg.select(
        *by, "n_pos", "n_neg",
        F.when(den > 0, F.col("_num").cast("double") / den.cast("double")).alias("auc"),
    )


def _with_distance(points: DataFrame) -> DataFrame:
    """Add ``_distance``, which sorts points by their distance to the top-left corner.

    ``(1 - sens)^2 + (1 - spec)^2 = (fn^2 N^2 + fp^2 P^2) / (P^2 N^2)``, so the numerators
    decide.  They can have 72 digits: both products are split into halves of 18 digits and
    squared by parts, and the sum is compared as three decimals.  Exact for counts below 1e18.
    """
    half = "1000000000000000000"
    return (
        points.selectExpr(
            "*",
            "cast(fn as decimal(18,0)) * cast(tn + fp as decimal(18,0)) as _a",
            "cast(fp as decimal(18,0)) * cast(tp + fn as decimal(18,0)) as _b",
        )
        .selectExpr(
            "*", *[f"cast(_{x} div {half} as decimal(18,0)) as _{x}1" for x in "ab"],
            *[f"cast(_{x} % {half} as decimal(18,0)) as _{x}0" for x in "ab"],
        )
        .selectExpr("*", "_a1 * _a1 + _b1 * _b1 as _high", "2 * (_a1 * _a0 + _b1 * _b0) as _mid", "_a0 * _a0 + _b0 * _b0 as _low")
        .selectExpr("*", f"_mid + _low div {half} as _carried")
        .selectExpr(*points.columns, f"struct(_high + _carried div {half} as h, _carried % {half} as m, _low % {half} as l) as _distance")
    )


def best_threshold(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``by..., threshold, sensitivity, specificity``: the ROC point nearest (0, 1).

    ``points`` comes from :func:`roc_points`; exact ties go to the lowest threshold.
    """
    by = list(by)
    pts = _with_distance(points.where(F.col("sensitivity").isNotNull() & F.col("specificity").isNotNull()))
    best = pts.groupBy(*by).agg(F.min(F.struct("_distance", "threshold", "sensitivity", "specificity")).alias("b"))
    return best.select(*by, "b.threshold", "b.sensitivity", "b.specificity")


def refusal_outcomes(df: DataFrame, label: str, score: str, by: Sequence[str], pcts: Sequence[int]) -> DataFrame:
    """``by..., refused_pct, caught_pct, accepted_bad_rate`` when the riskiest share is refused.

    Rows tied at the cut are refused in part, all by the same fraction, so exactly the given share
    is refused. ``by`` must name at least one column.
    """
    counts = cut_lineage(score_counts(df, label, score, by))
    run = running_totals(counts, by, "score", ["pos", "neg"])
    totals = counts.groupBy(*by).agg(F.sum("pos").alias("_bad"), (F.sum("pos") + F.sum("neg")).alias("_n"))
    run = run.join(F.broadcast(totals), list(by))
    above, own = F.col("_n") - F.col("cum_pos") - F.col("cum_neg"), F.col("pos") + F.col("neg")

    def caught(pct: int) -> Column:
        share = (F.col("_n") * pct / 100 - above) / own
        return F.sum(F.greatest(F.lit(0.0), F.least(F.lit(1.0), share)) * F.col("pos"))

    wide = run.groupBy(*by, "_bad", "_n").agg(*[caught(p).alias(str(p)) for p in pcts])
    long = wide.unpivot([*by, "_bad", "_n"], [str(p) for p in pcts], "refused_pct", "_caught")
    pct = F.col("refused_pct").cast("int")
    return long.select(
        *by, pct.alias("refused_pct"),
        F.when(F.col("_bad") > 0, 100 * F.col("_caught") / F.col("_bad")).alias("caught_pct"),
        F.when(pct < 100, 100 * (F.col("_bad") - F.col("_caught")) / (F.col("_n") * (100 - pct) / 100)).alias("accepted_bad_rate"),
    )


def classify(df: DataFrame, score: str, threshold: Column | float, out: str = "prediction") -> DataFrame:
    """``out`` = 1 when the score is strictly above the threshold, else 0."""
    t = threshold if isinstance(threshold, Column) else F.lit(threshold)
    return df.withColumn(out, (F.col(score) > t).cast("int"))


def confusion_counts(df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()) -> DataFrame:
    """``by..., tp, fp, tn, fn`` in one aggregate."""
    p, y = F.col(prediction), F.col(label)
    return df.groupBy(*by).agg(
        n_rows(df, (p == 1) & (y == 1)).cast("long").alias("tp"),
        n_rows(df, (p == 1) & (y == 0)).cast("long").alias("fp"),
        n_rows(df, (p == 0) & (y == 0)).cast("long").alias("tn"),
        n_rows(df, (p == 0) & (y == 1)).cast("long").alias("fn"),
    )


def confusion_matrix(df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()) -> DataFrame:
    """``by..., predicted, actual, n``: four cells per group, empty cells 0."""
    c = confusion_counts(df, label, prediction, by)
    cells = F.array(
        *[
            F.struct(F.lit(pr).alias("predicted"), F.lit(ac).alias("actual"), F.col(name).alias("n"))
            for name, pr, ac in (("tp", 1, 1), ("fp", 1, 0), ("tn", 0, 0), ("fn", 0, 1))
        ]
    )
    return c.select(*by, F.inline(cells))


def classification_metrics(counts: DataFrame) -> DataFrame:
    """Add ``accuracy, sensitivity, specificity`` in percent (half-even, two decimals)."""
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    return counts.withColumns(
        {
            "accuracy": pct_half_even(tp + tn, tp + fp + tn + fn),
            "sensitivity": pct_half_even(tp, tp + fn),
            "specificity": pct_half_even(tn, tn + fp),
        }
    )


def evaluate_holdout(
    scored: DataFrame,
    label: str,
    score: str,
    split: str = "split",
    by: Sequence[str] = (),
    train_value: str = "train",
) -> DataFrame:
    """Tune the cut-off on the training rows, apply it unchanged to every split.

    Returns ``by..., split, threshold, auc, tp, fp, tn, fn, accuracy,
    sensitivity, specificity``.  Rows are reduced once to label counts per
    ``(by, split, score)`` and sorted once for their running totals; the training
    ROC, the confusion cells at the tuned cut-off (sums of counts above and below
    it) and the AUC all read that table.
    """
    by, scored, drop = _grouped(by, scored)
    counts = cut_lineage(score_counts(scored, label, score, [*by, split]))
    counts = running_totals(counts, [*by, split], "score", ["pos", "neg"])
    train = counts.where(F.col(split) == train_value).drop(split)
    thr = best_threshold(_points(train, by), by).select(*by, "threshold")
    # One threshold per group: broadcast.
    above = F.col("score") > F.col("threshold")
    cells = counts.join(F.broadcast(thr), by).groupBy(*by, split).agg(
        F.sum(F.when(above, F.col("pos")).otherwise(0)).cast("long").alias("tp"),
        F.sum(F.when(above, F.col("neg")).otherwise(0)).cast("long").alias("fp"),
        F.sum(F.when(~above, F.col("neg")).otherwise(0)).cast("long").alias("tn"),
        F.sum(F.when(~above, F.col("pos")).otherwise(0)).cast("long").alias("fn"),
    )
    auc = _auc(counts, [*by, split]).select(*by, split, "auc")
    out = cells.join(thr, by, "left").join(auc, [*by, split], "left")
    return classification_metrics(out).select(
        *by, split, "threshold", "auc", "tp", "fp", "tn", "fn", "accuracy", "sensitivity", "specificity"
    ).drop(*drop)


def evaluate_classes(
    scored: DataFrame, label: str, score: str, prediction: str, split: str = "split",
    by: Sequence[str] = (),
) -> DataFrame:
    """Metrics of a model's own classes (no tuned cut-off), with the AUC of its scores."""
    by, scored, drop = _grouped(by, scored)
    s = _scored(scored, label, score)
    counts = confusion_counts(s, label, prediction, [*by, split])
    auc = roc_auc(s, label, score, [*by, split]).select(*by, split, "auc")
    out = classification_metrics(counts.join(auc, [*by, split], "left")).drop(*drop)
    by = [b for b in by if b not in drop]
    return out.select(*by, split, "auc", "tp", "fp", "tn", "fn", "accuracy", "sensitivity", "specificity")
