"""Naive Bayes default model: parameters, scores, ROC curve and holdout evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions.rates import pct_half_even_sql
from creditlens.operators import bayes, evaluate
from creditlens.operators.copies import copies_column, expanded
from creditlens.plans.models import CATEGORICAL_ALL, NUMERIC_ALL, counted_split, training_rows
from creditlens.plans.scoring import TRAIN_TEST_SPLIT_SQL, evaluation_sql, roc_sql
from creditlens.session import cut_lineage


def fit(split: DataFrame) -> bayes.NaiveBayes:
    return bayes.naive_bayes_fit(training_rows(split), "bad", NUMERIC_ALL, CATEGORICAL_ALL)


def scores_for(split: DataFrame) -> DataFrame:
    model = fit(split)
    return cut_lineage(split.select("custid", "split", "bad", *copies_column(split), model.score().alias("score")))


def naive_bayes_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class priors, Gaussian moments and level frequencies fitted on the training rows."""
    return fit(counted_split(spark, data_dir)).table(spark)


def naive_bayes_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posterior probability of default for every row of both samples."""
    return expanded(scores_for(counted_split(spark, data_dir)))


def naive_bayes_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve of the naive Bayes scores per sample."""
    return evaluate.roc_curve(scores_for(counted_split(spark, data_dir)), "bad", "score", ["split"])


def naive_bayes_holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut-off tuned on training; metrics and AUC on both samples."""
    return evaluate.evaluate_holdout(scores_for(counted_split(spark, data_dir)), "bad", "score", "split")


# ------------------------------------------------- DuckDB reference queries

_NUM_LONG = " union all ".join(
    f"select id, bad, '{c}' as feature, cast({c} as double) as v from s" for c in NUMERIC_ALL
)
_CAT_LONG = " union all ".join(
    f"select id, bad, '{c}' as feature, cast({c} as varchar) as level from s" for c in CATEGORICAL_ALL
)

_PARAMS = f"""
s as (select row_number() over () as id, * from ({TRAIN_TEST_SPLIT_SQL})),
t as (select * from s where split = 'train'),
n as (select bad, count(*) as nc, sum(count(*)) over () as ntot from t group by bad),
nl as ({_NUM_LONG.replace(' from s', ' from t')}),
cl as ({_CAT_LONG.replace(' from s', ' from t')}),
num as (select bad, feature, avg(v) as mean, stddev_samp(v) as sd from nl group by bad, feature),
lv as (select distinct feature, level from cl where level is not null),
cc as (select bad, feature, level, count(*) as c from cl where level is not null group by all),
ct as (select bad, feature, count(*) as tot from cl where level is not null group by all),
params as (
  select num.bad, num.feature, null::varchar as level, n.nc / n.ntot as prior, mean, sd, null::double as probability
  from num join n on num.bad = n.bad
  union all
  select n.bad, lv.feature, lv.level, n.nc / n.ntot, null, null, coalesce(cc.c, 0) / ct.tot
  from n cross join lv
  left join cc on cc.bad = n.bad and cc.feature = lv.feature and cc.level = lv.level
  left join ct on ct.bad = n.bad and ct.feature = lv.feature)
"""

NAIVE_BAYES_PARAMETERS_SQL = f"with {_PARAMS} select * from params"

_SCORES = f"""{_PARAMS},
cls as (select distinct bad as c, prior from params),
nll as (select s.id, cls.c, ln(case when exp(-0.5 * pow((x.v - p.mean) / (case when p.sd = 0 then 0.001 else p.sd end), 2))
                                        / ((case when p.sd = 0 then 0.001 else p.sd end) * sqrt(2 * pi())) = 0 then 0.001
                                   else exp(-0.5 * pow((x.v - p.mean) / (case when p.sd = 0 then 0.001 else p.sd end), 2))
                                        / ((case when p.sd = 0 then 0.001 else p.sd end) * sqrt(2 * pi())) end) as ll
        from ({_NUM_LONG}) x join s on x.id = s.id cross join cls
        join params p on p.bad = cls.c and p.feature = x.feature and p.level is null
        where x.v is not null and p.sd is not null),
cll as (select x.id, cls.c, ln(case when p.probability = 0 then 0.001 else p.probability end) as ll
        from ({_CAT_LONG}) x cross join cls
        join params p on p.bad = cls.c and p.feature = x.feature and p.level = x.level
        where x.level is not null),
lw as (select id, c, sum(ll) as ll from (select * from nll union all select * from cll) group by id, c),
w as (select s.id, cls.c, ln(cls.prior) + coalesce(lw.ll, 0) as lw from s cross join cls
      left join lw on lw.id = s.id and lw.c = cls.c),
sc as (select s.custid, s.split, s.bad,
              1 / (1 + exp(max(case when w.c = 0 then w.lw end) - max(case when w.c = 1 then w.lw end))) as score
       from s join w on s.id = w.id group by s.id, s.custid, s.split, s.bad)
"""

NAIVE_BAYES_SCORES_SQL = f"with {_SCORES} select custid, split, bad, score from sc"
_SCORED = f"select * from ({NAIVE_BAYES_SCORES_SQL}) where score is not null"
NAIVE_BAYES_ROC_CURVE_SQL = f"select split, threshold, sensitivity, specificity from ({roc_sql(_SCORED, ['split'])})"
NAIVE_BAYES_HOLDOUT_EVALUATION_SQL = (
    f"select * exclude (k) from ({evaluation_sql(f'select 1 as k, * from ({_SCORED})', ['k'])})"
)
