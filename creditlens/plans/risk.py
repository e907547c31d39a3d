"""Risk profile of the master table: default rates by segment and distributions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.functions.rates import pct_half_even_sql
from creditlens.operators import prepare, profile, segments
from creditlens.plans.master import DEBT_MEASURES, MASTER_SQL, NUMERIC_MEASURES, counted_master, master
from creditlens.session import written

# The ten attributes of the risk profile, in report order.
PROFILE_VARIABLES = [
    "gender", "zone", "ms", "child", "house", "veh", "selfemp", "account", "deposit", "preloan",
]
# Quantile accuracy of the approximate summaries: rank error about 1e-4 of n.
APPROX_ACCURACY = 10_000


def zone_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate in each zone, null zone included: the headline risk-by-region answer."""
    return segments.bad_rate_by(counted_master(spark, data_dir), "zone")


def branch_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate in each booking branch."""
    return segments.bad_rate_by(counted_master(spark, data_dir), "branch")


def debtinc_band_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate in each debt-to-income band present."""
    m = counted_master(spark, data_dir)
    return segments.bad_rate_by(m.where(F.col("debtinc_cat").isNotNull()), "debtinc_cat")


def zone_branch_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per zone and booking branch, to tell regional risk from branch policy.

    Cells are the observed pairs, NULL being a level of its own; as in the
    one-way rates, a missing label in a cell leaves its bad count and rate
    missing.
    """
    return segments.bad_rate_by(counted_master(spark, data_dir), ["zone", "branch"])


def branch_zone_rate_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per branch, the lowest and highest zone default rate and their spread, ranked.

    Ranks branches by how much region matters within them; a branch whose
    zones differ little sets its risk by policy rather than by region.  Cells
    without a defined rate are left out.
    """
    cells = zone_branch_default_rates(spark, data_dir).where(F.col("bad_rate").isNotNull())
    per_branch = cells.groupBy("branch").agg(
        F.count("*").alias("n_zones"),
        F.min("bad_rate").alias("min_rate"),
        F.max("bad_rate").alias("max_rate"),
    ).withColumn("spread", _spread(F.col("min_rate"), F.col("max_rate")))
    # One row per branch, so a global window over them is small.
    return per_branch.withColumn("rank", F.rank().over(Window.orderBy(F.desc("spread"))).cast("int"))


def _spread(low: Column, high: Column) -> Column:
    """Difference of two rates of two decimals, in whole hundredths so that equal spreads tie."""
    return (F.round(high * 100) - F.round(low * 100)) / 100


def portfolio_bad_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall default percentage."""
    return segments.bad_rate_overall(counted_master(spark, data_dir))


def default_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate by level of each of the ten profile attributes, in one scan."""
    return segments.bad_rate_profile(counted_master(spark, data_dir), PROFILE_VARIABLES)


def zone_segment_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone by marital status and zone by child status; a NULL label counts as not bad."""
    return segments.bad_rate_grids(counted_master(spark, data_dir), "zone", {"zone_ms": "ms", "zone_child": "child"})


def risk_factor_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributes ranked by the spread between their highest and lowest default rate."""
    report = default_rate_report(spark, data_dir).where(F.col("bad_rate").isNotNull())
    spread = report.groupBy("variable").agg(
        _spread(F.min("bad_rate"), F.max("bad_rate")).alias("spread")
    )
    # At most one row per profiled attribute, so a global window is tiny here.
    return spread.withColumn(
        "rank", F.rank().over(Window.orderBy(F.desc("spread"))).cast("int")
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distribution summary of the five numeric measures."""
    return profile.column_summary(counted_master(spark, data_dir), NUMERIC_MEASURES)


def numeric_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution summary with approximate quartiles, for very large master tables."""
    return profile.column_summary(counted_master(spark, data_dir), NUMERIC_MEASURES, APPROX_ACCURACY)


def debtinc_band_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per debt-to-income band present."""
    return profile.frequency_table(counted_master(spark, data_dir), "debtinc_cat")


def debt_measures_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five measures in long form with custid and label, for distribution charts."""
    m = master(spark, data_dir)
    return prepare.unpivot_long(m, NUMERIC_MEASURES, ids=["custid", "bad"])


def debt_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of the three debt measures."""
    return segments.box_stats(counted_master(spark, data_dir), DEBT_MEASURES)


def debt_box_stats_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of the five measures split by default status."""
    out = segments.box_stats(counted_master(spark, data_dir), NUMERIC_MEASURES, by=["bad"])
    return out.select("variable", "bad", *[c for c in out.columns if c not in ("variable", "bad")])


def debt_box_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics with approximate quartiles and exact whiskers for those fences."""
    measures = written(master(spark, data_dir).select(*DEBT_MEASURES), "debt_measures")
    return segments.box_stats(measures, DEBT_MEASURES, approx_accuracy=APPROX_ACCURACY)


def debt_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master rows whose debt measures lie beyond the box-plot fences (for review)."""
    measures = written(master(spark, data_dir).select("custid", *DEBT_MEASURES), "debt_measures")
    return segments.iqr_outliers(measures, "custid", DEBT_MEASURES)


# ------------------------------------------------- DuckDB reference queries

_RATE = pct_half_even_sql("n_bad", "total")


def _rates_sql(group: str, where: str = "true") -> str:
    return f"""
select {group}, total, n_bad, {_RATE} as bad_rate from (
  select {group}, count(*)::bigint as total,
         (case when count_if(bad is null) = 0 then count_if(bad = 1) end)::bigint as n_bad
  from ({MASTER_SQL}) m where {where} group by {group})
"""


ZONE_DEFAULT_RATES_SQL = _rates_sql("zone")
BRANCH_DEFAULT_RATES_SQL = _rates_sql("branch")
DEBTINC_BAND_DEFAULT_RATES_SQL = _rates_sql("debtinc_cat", "debtinc_cat is not null")
ZONE_BRANCH_DEFAULT_RATES_SQL = _rates_sql("zone, branch")
BRANCH_ZONE_RATE_SPREAD_SQL = f"""
with r as ({ZONE_BRANCH_DEFAULT_RATES_SQL}),
s as (select branch, count(*)::bigint as n_zones, min(bad_rate) as min_rate, max(bad_rate) as max_rate,
             (round(max(bad_rate) * 100) - round(min(bad_rate) * 100)) / 100 as spread
      from r where bad_rate is not null group by branch)
select *, (rank() over (order by spread desc))::int as rank from s
"""

PORTFOLIO_BAD_RATE_SQL = f"""
select total, n_bad, {_RATE} as bad_rate from (
  select count(*)::bigint as total,
         (case when count_if(bad is null) = 0 then count_if(bad = 1) end)::bigint as n_bad
  from ({MASTER_SQL}) m)
"""

_PROFILE_LONG = " union all ".join(
    f"select '{v}' as variable, cast({v} as varchar) as level, bad from m" for v in PROFILE_VARIABLES
)

DEFAULT_RATE_REPORT_SQL = f"""
with m as ({MASTER_SQL}), l as ({_PROFILE_LONG})
select variable, level, total, n_bad, {_RATE} as bad_rate from (
  select variable, level, count(*)::bigint as total,
         (case when count_if(bad is null) = 0 then count_if(bad = 1) end)::bigint as n_bad
  from l group by variable, level)
"""

ZONE_SEGMENT_GRIDS_SQL = f"""
with m as ({MASTER_SQL}),
g as (select 'zone_ms' as grid, zone, ms as level, bad from m
      union all select 'zone_child', zone, child, bad from m)
select grid, zone, level, total, n_bad, {_RATE} as bad_rate from (
  select grid, zone, level, count(*)::bigint as total, count_if(bad = 1)::bigint as n_bad
  from g group by grid, zone, level)
"""

RISK_FACTOR_RANKING_SQL = f"""
with r as ({DEFAULT_RATE_REPORT_SQL}),
s as (select variable, (round(max(bad_rate) * 100) - round(min(bad_rate) * 100)) / 100 as spread from r
      where bad_rate is not null group by variable)
select variable, spread, (rank() over (order by spread desc))::int as rank from s
"""

_LONG5 = " union all ".join(
    f"select custid, bad, '{v}' as variable, cast({v} as double) as value from m" for v in NUMERIC_MEASURES
)
_LONG3 = " union all ".join(
    f"select custid, bad, '{v}' as variable, cast({v} as double) as value from m" for v in DEBT_MEASURES
)

NUMERIC_SUMMARY_SQL = f"""
with m as ({MASTER_SQL}), l as ({_LONG5})
select variable, min(value) as min, quantile_cont(value, 0.25) as q1,
       quantile_cont(value, 0.5) as median, avg(value) as mean,
       quantile_cont(value, 0.75) as q3, max(value) as max,
       count_if(value is null)::bigint as n_missing
from l group by variable
"""

DEBTINC_BAND_FREQUENCY_SQL = f"""
select debtinc_cat as level, count(*)::bigint as n from ({MASTER_SQL}) m
where debtinc_cat is not null group by debtinc_cat
"""

DEBT_MEASURES_LONG_SQL = f"with m as ({MASTER_SQL}) {_LONG5}"


def _box_sql(long_sql: str, by: str) -> str:
    g = f"{by}, variable" if by else "variable"
    on = " and ".join(f"l.{c} is not distinct from q.{c}" for c in ([by] if by else []) + ["variable"])
    sel = f"any_value(q.{by}) as {by}, " if by else ""
    grp = f"q.{by}, " if by else ""
    return f"""
with m as ({MASTER_SQL}), l as ({long_sql}),
q as (select {g}, quantile_cont(value, 0.25) as q1, quantile_cont(value, 0.5) as median,
             quantile_cont(value, 0.75) as q3
      from l where value is not null group by {g}),
f as (select *, q1 - 1.5 * (q3 - q1) as lo, q3 + 1.5 * (q3 - q1) as hi from q)
select q.variable, {sel}min(case when value >= lo and value <= hi then value end) as whisker_lo,
       any_value(q.q1) as q1, any_value(q.median) as median, any_value(q.q3) as q3,
       max(case when value >= lo and value <= hi then value end) as whisker_hi,
       count_if(value < lo or value > hi)::bigint as n_outliers
from f q join l on {on}
where l.value is not null
group by {grp}q.variable
"""


DEBT_BOX_STATS_SQL = _box_sql(_LONG3, "")
DEBT_BOX_STATS_BY_LABEL_SQL = _box_sql(_LONG5, "bad")

DEBT_OUTLIERS_SQL = f"""
with m as ({MASTER_SQL}), l as ({_LONG3}),
q as (select variable, quantile_cont(value, 0.25) as q1, quantile_cont(value, 0.75) as q3
      from l where value is not null group by variable)
select l.custid, l.variable, l.value from l join q using (variable)
where l.value < q1 - 1.5 * (q3 - q1) or l.value > q3 + 1.5 * (q3 - q1)
"""
