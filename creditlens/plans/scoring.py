"""The training/holdout split and the evaluation of a fixed stand-in score.

Debt-to-income itself serves as a risk score: it needs no model, so the
evaluation jobs (ROC curve, AUC, tuned cut-off, confusion matrix) can be
checked on their own before any model is fitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions.rates import pct_half_even_sql
from creditlens.operators import evaluate, sampling
from creditlens.operators.copies import COPIES, expanded
from creditlens.plans.master import MASTER_COLUMNS, MASTER_SQL, counted_master

SPLIT_SEED = 123
TRAIN_SHARE = 0.8
BY_SPLIT = ["split"]


def split_master(m: DataFrame) -> DataFrame:
    """Seeded 80/20 split of master rows, stratified by default status.

    The split writes the rows once, so the dedup and both joins run once however
    often the result is read.
    """
    return sampling.stratified_split(m, "custid", "bad", TRAIN_SHARE, SPLIT_SEED, MASTER_COLUMNS)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master rows with a label, each marked 'train' or 'test'."""
    return expanded(split_master(counted_master(spark, data_dir)))


def _debtinc_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with debt-to-income as their score; the evaluation may read them several times."""
    s = split_master(counted_master(spark, data_dir))
    return s.select("custid", "split", "bad", COPIES, F.col("debtinc").alias("score")).where(F.col("score").isNotNull())


def debtinc_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve of debt-to-income as a risk score, per sample."""
    return evaluate.roc_curve(_debtinc_scored(spark, data_dir), "bad", "score", BY_SPLIT)


def debtinc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of debt-to-income as a risk score, per sample."""
    return evaluate.roc_auc(_debtinc_scored(spark, data_dir), "bad", "score", BY_SPLIT)


def debtinc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC from binned scores, for samples too large to rank exactly."""
    return evaluate.roc_auc_approx(_debtinc_scored(spark, data_dir), "bad", "score", BY_SPLIT)


def debtinc_best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut-off of debt-to-income nearest a perfect classifier, per sample."""
    pts = evaluate.roc_points(_debtinc_scored(spark, data_dir), "bad", "score", BY_SPLIT)
    return evaluate.best_threshold(pts, BY_SPLIT)


def debtinc_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrices at the cut-off tuned on the training sample."""
    s = _debtinc_scored(spark, data_dir)
    thr = evaluate.best_threshold(
        evaluate.roc_points(s.where(F.col("split") == "train"), "bad", "score"), []
    ).select("threshold")
    pred = evaluate.classify(s, "score", thr.scalar())
    return evaluate.confusion_matrix(pred, "bad", "prediction", BY_SPLIT)


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, sensitivity, specificity and AUC per sample, cut-off tuned on training."""
    return evaluate.evaluate_holdout(_debtinc_scored(spark, data_dir), "bad", "score", "split")


# ------------------------------------------------- DuckDB reference queries

_ORDER = ", ".join(
    ["md5('123:' || cast(custid as varchar)) asc nulls first"]
    + [f"{c} asc nulls first" for c in MASTER_COLUMNS if c != "bad"]
)

TRAIN_TEST_SPLIT_SQL = f"""
with m as ({MASTER_SQL}),
r as (select *, row_number() over (partition by bad order by {_ORDER}) as rn,
             count(*) over (partition by bad) as n
      from m where bad is not null)
select {", ".join(MASTER_COLUMNS)},
       case when rn <= (4 * n + 4) // 5 then 'train' else 'test' end as split
from r
"""

_SCORED = f"""
select custid, split, bad, debtinc as score from ({TRAIN_TEST_SPLIT_SQL}) s where debtinc is not null
"""


def roc_sql(scored_sql: str, keys: list[str]) -> str:
    """ROC points (with counts) per group, as DuckDB SQL."""
    k = ", ".join(keys)
    on = " and ".join(f"c.{x} = t.{x}" for x in keys)
    return f"""
with s as ({scored_sql}),
c as (select {k}, score, count_if(bad = 1) as pos, count_if(bad = 0) as neg from s group by {k}, score),
t as (select {k}, sum(pos) as P, sum(neg) as N from c group by {k}),
r as (select c.*, t.P, t.N,
             sum(pos) over (partition by {", ".join("c." + x for x in keys)} order by score) as cpos,
             sum(neg) over (partition by {", ".join("c." + x for x in keys)} order by score) as cneg,
             lead(score) over (partition by {", ".join("c." + x for x in keys)} order by score) as nxt
      from c join t on {on}),
p as (select {k}, '-inf'::double as threshold, P as tp, N as fp, 0 as tn, 0 as fn, P, N from t
      union all
      select {k}, case when nxt is null then 'inf'::double else (score + nxt) / 2 end,
             P - cpos, N - cneg, cneg, cpos, P, N from r)
select {k}, threshold, tp::bigint as tp, fp::bigint as fp, tn::bigint as tn, fn::bigint as fn,
       case when P > 0 then tp / P end as sensitivity,
       case when N > 0 then tn / N end as specificity
from p
"""


def auc_sql(scored_sql: str, keys: list[str]) -> str:
    k = ", ".join(keys)
    return f"""
with s as ({scored_sql}),
c as (select {k}, score, count_if(bad = 1) as pos, count_if(bad = 0) as neg from s group by {k}, score),
r as (select *, sum(neg) over (partition by {k} order by score) - neg as below from c)
select {k}, sum(pos)::bigint as n_pos, sum(neg)::bigint as n_neg,
       case when sum(pos) > 0 and sum(neg) > 0
            then cast(sum(pos * (2 * below + neg)) as double) / (2.0 * sum(pos) * sum(neg)) end as auc
from r group by {k}
"""


def best_sql(roc: str, keys: list[str]) -> str:
    k = ", ".join(keys)
    return f"""
select {k}, threshold, sensitivity, specificity from (
  select *, row_number() over (partition by {k} order by
      (cast(fn as hugeint) * (tn + fp)) * (cast(fn as hugeint) * (tn + fp))
      + (cast(fp as hugeint) * (tp + fn)) * (cast(fp as hugeint) * (tp + fn)), threshold) as rn
  from ({roc}) where sensitivity is not null and specificity is not null)
where rn = 1
"""


def evaluation_sql(scored_sql: str, keys: list[str]) -> str:
    """Cut-off tuned on 'train' per group of ``keys``; metrics per group and split."""
    k = ", ".join(keys)
    kk = keys + ["split"]
    on = " and ".join(f"s.{x} = b.{x}" for x in keys)
    roc_train = roc_sql(f"select * from ({scored_sql}) where split = 'train'", keys)
    pct = pct_half_even_sql
    return f"""
with s as ({scored_sql}),
b as ({best_sql(roc_train, keys)}),
p as (select s.*, b.threshold, case when s.score > b.threshold then 1 else 0 end as pred
      from s join b on {on}),
c as (select {", ".join(kk)}, any_value(threshold) as threshold,
             count_if(pred = 1 and bad = 1)::bigint as tp, count_if(pred = 1 and bad = 0)::bigint as fp,
             count_if(pred = 0 and bad = 0)::bigint as tn, count_if(pred = 0 and bad = 1)::bigint as fn
      from p group by {", ".join(kk)}),
a as ({auc_sql(scored_sql, kk)})
select {", ".join("c." + x for x in kk)}, c.threshold, a.auc, tp, fp, tn, fn,
       {pct("tp + tn", "tp + fp + tn + fn")} as accuracy, {pct("tp", "tp + fn")} as sensitivity,
       {pct("tn", "tn + fp")} as specificity
from c left join a on {" and ".join(f"c.{x} = a.{x}" for x in kk)}
"""


DEBTINC_ROC_CURVE_SQL = f"select split, threshold, sensitivity, specificity from ({roc_sql(_SCORED, ['split'])})"
DEBTINC_AUC_SQL = auc_sql(_SCORED, ["split"])
DEBTINC_BEST_THRESHOLD_SQL = best_sql(roc_sql(_SCORED, ["split"]), ["split"])
HOLDOUT_EVALUATION_SQL = f"select * exclude (k) from ({evaluation_sql(f'select 1 as k, * from ({_SCORED})', ['k'])})"
DEBTINC_CONFUSION_SQL = f"""
with h as ({HOLDOUT_EVALUATION_SQL})
select split, 1 as predicted, 1 as actual, tp as n from h
union all select split, 1, 0, fp from h
union all select split, 0, 0, tn from h
union all select split, 0, 1, fn from h
"""
