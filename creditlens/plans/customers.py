"""Customers that the master table loses, and customers whose records disagree."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators import prepare, profile
from creditlens.plans.master import EXTRACTS, INVALID_CODES, KEEP_NULL, MASTER_SQL, REQUIRED, load_extracts
from creditlens.sources import SCHEMAS


def _codes(df: DataFrame) -> dict[str, tuple[int, ...]]:
    return {c: bad for c, bad in INVALID_CODES.items() if c in df.columns}


def exclusions(t: dict[str, DataFrame]) -> DataFrame:
    """``custid, reason, recoverable`` for credit customers without a master row.

    Each extract is reduced to a few flags per customer before the joins, so a customer with very
    many rows costs no more than any other. A customer is kept if the credit row kept for it is
    complete and valid, it has an info row, and one of its profile rows is valid.
    """
    credit, info, profiles = (t[name] for name in EXTRACTS)
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in REQUIRED])
    usable = complete & prepare.valid_codes(_codes(credit), KEEP_NULL)
    flags = credit.withColumns({"_complete": complete, "_usable": usable})
    first = flags.groupBy(*prepare.null_safe_key("custid")).agg(
        F.min("custid").alias("custid"),
        F.min_by("_complete", "row_ord").alias("complete"),
        F.min_by("_usable", "row_ord").alias("usable"),
        F.bool_or("_usable").alias("any_usable"),
    )
    has_info = info.groupBy(*prepare.null_safe_key("custid")).agg(F.lit(True).alias("has_info"))
    valid = prepare.valid_codes(_codes(profiles), KEEP_NULL)
    has_profile = profiles.withColumn("_valid", valid).groupBy(*prepare.null_safe_key("custid")).agg(F.bool_or("_valid").alias("valid_profile"))
    known = first.join(has_info, ["_k", "_kn"], "left").join(has_profile, ["_k", "_kn"], "left")
    joinable = F.coalesce(F.col("has_info") & F.col("valid_profile"), F.lit(False))
    reason = (
        F.when(F.col("has_info").isNull(), "no info")
        .when(F.col("valid_profile").isNull(), "no profile")
        .when(~F.col("complete"), "missing value")
        .otherwise("invalid code")
    )
    return known.where(~(joinable & F.col("usable"))).select(
        "custid", reason.alias("reason"), (joinable & F.col("any_usable")).alias("recoverable")
    )


def excluded_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit customers missing from the master table, the first reason that applies, and whether
    another of their credit records would have kept them."""
    return exclusions(load_extracts(spark, data_dir))


def customer_record_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose rows in one extract disagree, per extract and column."""
    parts = []
    for name, df in load_extracts(spark, data_dir).items():
        compared = [c for c in df.columns if c not in ("custid", "row_ord")]
        parts.append(profile.record_conflicts(df, "custid", compared).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


# ------------------------------------------------- DuckDB reference queries

EXCLUDED_CUSTOMERS_SQL = f"""
with kept as (select distinct custid from ({MASTER_SQL})),
good as (select row_ord, custid from credit_details
         where debtinc is not null and othdebt is not null and preloan is not null and preloan <> 11),
sound as (select custid from customer_profiles
          where (veh is null or veh not in (11, 22)) and selfemp is not null and selfemp <> 11
            and deposit is not null and deposit <> 11)
select c.custid,
       case when not exists (select 1 from customer_info i where i.custid is not distinct from c.custid) then 'no info'
            when not exists (select 1 from customer_profiles p where p.custid is not distinct from c.custid) then 'no profile'
            when c.debtinc is null or c.othdebt is null or c.preloan is null then 'missing value'
            else 'invalid code' end as reason,
       exists (select 1 from good g where g.custid is not distinct from c.custid and g.row_ord <> c.row_ord)
       and exists (select 1 from customer_info i where i.custid is not distinct from c.custid)
       and exists (select 1 from sound s where s.custid is not distinct from c.custid) as recoverable
from (select * from credit_details qualify row_number() over (partition by custid order by row_ord) = 1) c
where not exists (select 1 from kept k where k.custid is not distinct from c.custid)
"""

CUSTOMER_RECORD_CONFLICTS_SQL = " union all ".join(
    f"select '{t}' as table_name, custid, '{c}' as variable, count(*)::bigint as n_rows, "
    f"(count(distinct {c}) + max(case when {c} is null then 1 else 0 end))::bigint as n_values "
    f"from {t} group by custid having n_values > 1"
    for t in EXTRACTS
    for c in SCHEMAS[t].fieldNames()
    if c not in ("custid", "row_ord")
)
