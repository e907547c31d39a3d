"""Logistic default models: fits, diagnostics, scores and holdout evaluation.

Every job builds the master table once, writes it for the seeded split to the
shared folder (so iterative fits re-read it rather than replaying the joins),
fits on training rows only and scores both samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.functions.codes import CODE_LABELS
from creditlens.operators import evaluate, logit
from creditlens.functions.rates import pct_half_even
from creditlens.operators.copies import COPIES, copies, copies_column, expanded, n_rows
from creditlens.operators.features import Design, learn_levels
from creditlens.operators.ordered import exact_quantiles
from creditlens.plans.master import counted_master
from creditlens.plans.scoring import split_master
from creditlens.session import cut_lineage, written

NUMERIC_ALL = ["debtinc", "creddebt", "othdebt", "emp", "address", "zone", "branch"]
CATEGORICAL_ALL = ["gender", "ms", "child", "house", "veh", "selfemp", "account", "deposit", "preloan", "debtinc_cat"]
BASELINES = {**{c: labels[0] for c, labels in CODE_LABELS.items()}, "debtinc_cat": "High"}

# Model 1: every predictor; model 2: debt band; model 3: debt-to-income as a number.
LOGIT_MODELS = {
    1: (NUMERIC_ALL, CATEGORICAL_ALL),
    2: (["creddebt", "emp", "address", "branch"], ["debtinc_cat"]),
    3: (["creddebt", "emp", "address", "branch", "debtinc"], []),
}
SCORED_MODELS = (2, 3)
HIGH_RISK_MODEL = 3
HIGH_RISK_TOP = 100
CALIBRATION_MODEL = 3
CALIBRATION_BINS = 10
REMOVAL_P_VALUE = 0.05


def counted_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled master rows with their split, for repeated use; equal rows of
    customers without an id stand once, with their number in ``copies``."""
    return split_master(counted_master(spark, data_dir))


def split_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled master rows with their split, every row by itself."""
    return expanded(counted_split(spark, data_dir))


def training_rows(split: DataFrame) -> DataFrame:
    return split.where(F.col("split") == "train")


def fit_model(split: DataFrame, model_id: int) -> logit.LogitFit:
    numeric, categorical = LOGIT_MODELS[model_id]
    train = training_rows(split)
    rows = train.where(Design(numeric, categorical, BASELINES).complete())
    design = learn_levels(rows, numeric, categorical, {c: BASELINES[c] for c in categorical})
    return logit.logit_fit(train, "bad", design)


def model2_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric design of model 2 for the training rows, debt band coded against High."""
    split = split_master(counted_master(spark, data_dir))
    d = Design(["creddebt", "emp", "address", "branch"], ["debtinc_cat"], BASELINES)
    rows = expanded(training_rows(split).where(d.complete()))
    return rows.select(
        "custid",
        F.col("bad").cast("double").alias("bad"),
        *[F.col(c).cast("double").alias(c) for c in d.numeric],
        (F.col("debtinc_cat") == "Low").cast("double").alias("debtinc_cat_low"),
        (F.col("debtinc_cat") == "Medium").cast("double").alias("debtinc_cat_medium"),
    )


def logit_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients and Wald tests of the three models."""
    split = counted_split(spark, data_dir)
    out = None
    for m in LOGIT_MODELS:
        t = logit.coefficient_table(spark, fit_model(split, m), m)
        out = t if out is None else out.unionByName(t)
    return out


def logit_fit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deviance, null deviance, degrees of freedom and AIC of the three models."""
    split = counted_split(spark, data_dir)
    rows = [logit.fit_stats_row(fit_model(split, m), m) for m in LOGIT_MODELS]
    return spark.createDataFrame(rows, logit.FIT_STATS_SCHEMA)


def logit_predictor_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which predictors of model 1 stay when the least significant one is removed again and again.

    All fits use the training rows complete in every predictor. A category with one level is left out.
    """
    numeric, categorical = LOGIT_MODELS[1]
    train = training_rows(counted_split(spark, data_dir)).where(Design(numeric, categorical, BASELINES).complete())
    design = learn_levels(train, numeric, categorical, {c: BASELINES[c] for c in categorical})
    for c, known in design.known.items():
        # One level is the baseline, also where the usual one does not occur.
        design.levels[c] = design.levels[c][: max(len(known) - 1, 0)]
    terms = F.array(F.lit(1.0), *design.term_columns()).alias("x")
    rows = written(train.select(F.col("bad").cast("double").alias("y"), COPIES, terms), "selection_rows")
    groups = {c: [place + 1 for place in places] for c, places in design.term_groups().items() if places}
    found = {} if rows.isEmpty() else logit.backward_elimination(rows, groups, REMOVAL_P_VALUE)
    return spark.createDataFrame([(c, *test) for c, test in found.items()], "variable string, removed_in int, df int, wald double")


def logit_vif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance inflation factors of model 3."""
    split = counted_split(spark, data_dir)
    fit = fit_model(split, 3)
    cov = logit.covariance(training_rows(split), "bad", fit)
    return spark.createDataFrame(logit.vif(cov, fit), "term string, vif double")


def logit_gvif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generalised variance inflation factors of model 2."""
    split = counted_split(spark, data_dir)
    fit = fit_model(split, 2)
    cov = logit.covariance(training_rows(split), "bad", fit)
    return spark.createDataFrame(logit.gvif(cov, fit), "term string, gvif double, df int, gvif_adj double")


def scores_for(split: DataFrame, models=SCORED_MODELS) -> DataFrame:
    """``model, custid, split, bad, score`` for rows complete in each model's columns."""
    out = None
    for m in models:
        fit = fit_model(split, m)
        s = split.where(fit.design.complete()).select(
            F.lit(m).alias("model"), "custid", "split", "bad", *copies_column(split), fit.score().alias("score")
        )
        out = s if out is None else out.unionByName(s)
    return cut_lineage(out)


def logit_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of default under models 2 and 3 for both samples."""
    return expanded(scores_for(counted_split(spark, data_dir)))


def logit_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curves of models 2 and 3 per sample."""
    s = scores_for(counted_split(spark, data_dir))
    return evaluate.roc_curve(s, "bad", "score", ["model", "split"])


def logit_holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut-off tuned on training per model; metrics and AUC on both samples."""
    s = scores_for(counted_split(spark, data_dir))
    return evaluate.evaluate_holdout(s, "bad", "score", "split", by=["model"])


def score_calibration(scored: DataFrame, label: str, score: str, n_bins: int) -> DataFrame:
    """``bin, n, n_bad, bad_rate, mean_score, min_score, max_score`` per score quantile bin.

    Bin ``d`` holds the scores above the exact ``(d-1)/n_bins`` quantile and at
    or below the ``d/n_bins`` quantile (bin 1 also holds the lowest score), so
    tied scores always share a bin and a bin may be empty or uneven.  The cut
    points come from running counts over the score histogram
    (:func:`exact_quantiles`); one small row of cuts is broadcast back.
    """
    s = scored.where(F.col(score).isNotNull() & F.col(label).isNotNull()).withColumn("_g", F.lit(0))
    hist = cut_lineage(s.groupBy("_g", F.col(score).alias("_s")).agg(n_rows(s).alias("_c")))
    cuts = exact_quantiles(hist, ["_g"], "_s", "_c", [i / n_bins for i in range(1, n_bins)])
    x = F.col(score)
    binned = s.join(F.broadcast(cuts), "_g").withColumn(
        "bin", (F.size(F.filter(F.col("q"), lambda c: c < x)) + 1).cast("int")
    )
    out = binned.groupBy("bin").agg(
        n_rows(s).cast("long").alias("n"),
        n_rows(s, F.col(label) == 1).cast("long").alias("n_bad"),
        (F.sum(F.col(score) * copies(s)) / n_rows(s)).alias("mean_score"),
        F.min(score).alias("min_score"),
        F.max(score).alias("max_score"),
    )
    return out.select(
        "bin", "n", "n_bad", pct_half_even(F.col("n_bad"), F.col("n")).alias("bad_rate"),
        "mean_score", "min_score", "max_score",
    )


def logit_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed default rate per decile of the model 3 score on the holdout sample.

    A well calibrated model shows default rates rising with the deciles and
    close to the mean score of each decile.
    """
    s = scores_for(counted_split(spark, data_dir), models=(CALIBRATION_MODEL,))
    return score_calibration(s.where(F.col("split") == "test"), "bad", "score", CALIBRATION_BINS)


def high_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout customers most likely to default under model 3, above its tuned cut-off."""
    s = scores_for(counted_split(spark, data_dir), models=(HIGH_RISK_MODEL,))
    thr = evaluate.best_threshold(
        evaluate.roc_points(s.where(F.col("split") == "train"), "bad", "score"), []
    ).select("threshold").scalar()
    best = (
        s.where((F.col("split") == "test") & F.col("score").isNotNull())
        .groupBy("custid")
        .agg(F.max("score").alias("score"))
        .where(F.col("score") > thr)
    )
    order = [F.desc("score"), F.asc_nulls_last("custid")]
    top = best.orderBy(*order).limit(HIGH_RISK_TOP)
    # At most HIGH_RISK_TOP rows: a global window over them is small.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "custid", "score")


# ------------------------------------------------- DuckDB reference queries

def _model2_design_sql() -> str:
    from creditlens.plans.scoring import TRAIN_TEST_SPLIT_SQL

    return f"""
select custid, cast(bad as double) as bad, cast(creddebt as double) as creddebt, cast(emp as double) as emp,
       cast(address as double) as address, cast(branch as double) as branch,
       case when debtinc_cat = 'Low' then 1.0 else 0.0 end as debtinc_cat_low,
       case when debtinc_cat = 'Medium' then 1.0 else 0.0 end as debtinc_cat_medium
from ({TRAIN_TEST_SPLIT_SQL}) s
where split = 'train' and creddebt is not null and emp is not null and address is not null
  and branch is not null and debtinc_cat is not null
"""


MODEL2_DESIGN_MATRIX_SQL = _model2_design_sql()
