"""The customer master table and the audits around its build.

The master table is built from the three extracts: the first credit row per
customer in file order, inner-joined to every info and profile row of the same
customer, cleaned of incomplete and invalid rows, decoded and banded.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.functions.codes import CODE_LABELS, DEBTINC_EDGES, DEBTINC_LABELS
from creditlens.operators import prepare, profile
from creditlens.operators.copies import copies_column, expanded, n_rows
from creditlens.session import bound_methods, written
from creditlens.sources import SCHEMAS, read_csv_table, read_table, table_path
from creditlens.sources.extracts import field_counts, load_csv

log = logging.getLogger(__name__)

EXTRACTS = ("credit_details", "customer_info", "customer_profiles")

# Rows missing any of these are dropped; nothing is imputed.
REQUIRED = ("debtinc", "othdebt", "preloan")
# Invalid codes per column; a NULL veh is kept, a NULL in the others is dropped.
INVALID_CODES = {"veh": (11, 22), "selfemp": (11,), "deposit": (11,), "preloan": (11,)}
KEEP_NULL = ("veh",)

MASTER_COLUMNS = [
    "custid", "bad", "debtinc", "creddebt", "othdebt", "branch", "gender", "ms", "child", "zone",
    "emp", "address", "house", "veh", "selfemp", "account", "deposit", "preloan", "debtinc_cat",
]
NUMERIC_MEASURES = ["debtinc", "creddebt", "othdebt", "emp", "address"]
DEBT_MEASURES = ["debtinc", "creddebt", "othdebt"]


def read_csv_extract(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A headed CSV extract with its declared types; columns are found by normalised name."""
    header = spark.read.option("header", True).csv(path)
    names = prepare.normalize_column_names(header).columns
    types = {f.name: f.dataType for f in SCHEMAS[name].fields}
    fields = [T.StructField(raw, types.get(n, T.StringType())) for raw, n in zip(header.columns, names, strict=True)]
    return prepare.normalize_column_names(read_csv_table(spark, path, T.StructType(fields)))


def load_extracts(spark: SparkSession, data_dir: str, file_format: str = "parquet") -> dict[str, DataFrame]:
    """The three extracts with declared columns, from ``<name>.parquet`` or ``<name>.csv``.

    Expected columns that a file lacks are logged by name and are NULL.
    """
    bound_methods(spark)
    out = {}
    for name in EXTRACTS:
        expected = SCHEMAS[name].fieldNames()
        if file_format == "csv":
            found, gone = prepare.select_columns(read_csv_extract(spark, f"{data_dir}/{name}.csv", name), expected)
            absent = [F.lit(None).cast(SCHEMAS[name][c].dataType).alias(c) for c in gone]
            df = found.select("*", *absent).select(*expected)
        else:
            # The declared schema fills absent columns with NULL, so the file's own one is asked.
            _, gone = prepare.select_columns(spark.read.parquet(table_path(data_dir, name)), expected)
            df = read_table(spark, data_dir, name)
        if gone:
            log.warning("%s lacks expected columns %s", name, gone)
        out[name] = df
    return out


def extract_report(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Load extracts from CSV files (table name to path), write the typed tables to the shared
    folder, and count per column the fields read, missing and unreadable."""
    parts = []
    for name, path in paths.items():
        loaded, absent = load_csv(spark, path, SCHEMAS[name])
        counts = field_counts(written(loaded, f"{name}-loaded"), absent)
        parts.append(counts.select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


def first_credit_rows(credit: DataFrame) -> DataFrame:
    """First credit row per customer in file order, with the null-safe key columns."""
    return prepare.dedup_keep_first(credit, "custid", "row_ord")


def merged(t: dict[str, DataFrame]) -> DataFrame:
    """First credit rows joined to all info and profile rows, before cleaning; equal rows
    without an id stand once, with their number in ``copies``."""
    first = first_credit_rows(t["credit_details"])
    return prepare.merge_on_key(first, [t["customer_info"], t["customer_profiles"]], "custid", counted=True)


def clean(merged_df: DataFrame) -> DataFrame:
    """Drop incomplete and invalid rows, decode codes, add the debt-to-income band."""
    df = prepare.drop_missing(merged_df, REQUIRED)
    df = prepare.drop_invalid_codes(df, INVALID_CODES, KEEP_NULL)
    df = prepare.decode_categories(df, CODE_LABELS)
    df = prepare.bin_numeric(df, "debtinc", DEBTINC_EDGES, DEBTINC_LABELS, "debtinc_cat")
    return df.select(*MASTER_COLUMNS, *copies_column(df))


def master(spark: SparkSession, data_dir: str, file_format: str = "parquet") -> DataFrame:
    """The cleaned, decoded master table as a lazy plan (no write)."""
    return expanded(counted_master(spark, data_dir, file_format))


def counted_master(spark: SparkSession, data_dir: str, file_format: str = "parquet") -> DataFrame:
    """The master table with equal rows of customers without an id once, their number in ``copies``.

    Those rows grow with the product of the extracts' counts; what only counts or sums rows reads this.
    """
    return clean(merged(load_extracts(spark, data_dir, file_format)))


# ---------------------------------------------------------------- named jobs


def credit_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's first credit row in file order, unchanged."""
    credit = load_extracts(spark, data_dir)["credit_details"]
    return first_credit_rows(credit).select(*credit.columns)


def customer_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """First credit rows joined to customer info and profiles, before any cleaning."""
    return expanded(merged(load_extracts(spark, data_dir)))


def credit_master_build(spark: SparkSession, data_dir: str, file_format: str = "parquet") -> DataFrame:
    """Build the master table, write it to the shared folder and return the written table.

    Writing cuts the lineage: readers of the returned DataFrame scan Parquet
    instead of replaying the dedup and both joins.
    """
    return written(master(spark, data_dir, file_format), "credit_master")


def cleaning_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left after each build step: raw, first rows, merged, complete, valid."""
    t = load_extracts(spark, data_dir)
    credit = t["credit_details"]
    first = first_credit_rows(credit)
    m = prepare.merge_on_key(first, [t["customer_info"], t["customer_profiles"]], "custid", counted=True)
    complete = F.col("debtinc").isNotNull() & F.col("othdebt").isNotNull() & F.col(
        "preloan"
    ).isNotNull()
    valid = (
        complete
        & (F.col("veh").isNull() | ~F.col("veh").isin(11, 22))
        & F.col("selfemp").isNotNull() & (F.col("selfemp") != 11)
        & F.col("deposit").isNotNull() & (F.col("deposit") != 11)
        & (F.col("preloan") != 11)
    )
    counts = (
        credit.agg(F.count("*").alias("credit_rows"))
        .select(F.lit("credit_rows").alias("stage"), F.col("credit_rows").alias("n"))
        .unionByName(first.agg(F.count("*").alias("n")).select(F.lit("first_rows").alias("stage"), "n"))
        .unionByName(
            m.agg(
                n_rows(m).alias("merged"),
                n_rows(m, complete).alias("complete"),
                n_rows(m, valid).alias("valid"),
            ).unpivot([], ["merged", "complete", "valid"], "stage", "n")
        )
    )
    return counts.select("stage", F.col("n").cast("long"))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in each raw extract."""
    return profile.row_counts(load_extracts(spark, data_dir))


def duplicate_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows beyond the first per customer id in each raw extract."""
    t = load_extracts(spark, data_dir)
    parts = [
        profile.duplicate_key_count(df, "custid").select(
            F.lit(name).alias("table_name"), "n_duplicates"
        )
        for name, df in t.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def master_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the merged table before cleaning."""
    return profile.null_counts(merged(load_extracts(spark, data_dir)))


def data_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, repeated ids and missing values per column of each raw extract."""
    t = load_extracts(spark, data_dir)
    out = None
    for name, df in t.items():
        part = profile.table_audit(df, "custid").select(F.lit(name).alias("table_name"), "*")
        out = part if out is None else out.unionByName(part)
    return out


# ------------------------------------------------- DuckDB reference queries

FIRST_ROWS_SQL = """
select * from credit_details
qualify row_number() over (partition by custid order by row_ord) = 1
"""

MERGED_SQL = f"""
select c.custid, c.row_ord, c.branch, c.debtinc, c.creddebt, c.othdebt, c.preloan, c.bad,
       i.gender, i.ms, i.child, i.zone, i.emp, i.address,
       p.house, p.veh, p.selfemp, p.account, p.deposit
from ({FIRST_ROWS_SQL}) c
join customer_info i on c.custid is not distinct from i.custid
join customer_profiles p on c.custid is not distinct from p.custid
"""


def _decode_sql(col: str) -> str:
    a, b = CODE_LABELS[col]
    return f"case {col} when 1 then '{a}' when 2 then '{b}' else cast({col} as varchar) end as {col}"


MASTER_SQL = f"""
select custid, bad, debtinc, creddebt, othdebt, branch, {_decode_sql('gender')}, {_decode_sql('ms')},
       {_decode_sql('child')}, zone, emp, address, {_decode_sql('house')}, {_decode_sql('veh')},
       {_decode_sql('selfemp')}, {_decode_sql('account')}, {_decode_sql('deposit')},
       {_decode_sql('preloan')},
       case when debtinc < 10 then 'Low' when debtinc < 20 then 'Medium'
            when debtinc >= 20 then 'High' end as debtinc_cat
from ({MERGED_SQL}) m
where debtinc is not null and othdebt is not null and preloan is not null
  and (veh is null or veh not in (11, 22))
  and selfemp is not null and selfemp <> 11
  and deposit is not null and deposit <> 11
  and preloan <> 11
"""

CREDIT_FIRST_ROWS_SQL = FIRST_ROWS_SQL
CUSTOMER_MERGE_SQL = MERGED_SQL
CREDIT_MASTER_BUILD_SQL = MASTER_SQL

CLEANING_ATTRITION_SQL = f"""
select 'credit_rows' as stage, count(*)::bigint as n from credit_details
union all select 'first_rows', count(*)::bigint from ({FIRST_ROWS_SQL})
union all select 'merged', count(*)::bigint from ({MERGED_SQL})
union all select 'complete', count(*)::bigint from ({MERGED_SQL})
  where debtinc is not null and othdebt is not null and preloan is not null
union all select 'valid', count(*)::bigint from ({MASTER_SQL})
"""

TABLE_ROW_COUNTS_SQL = """
select 'credit_details' as table_name, count(*)::bigint as n from credit_details
union all select 'customer_info', count(*)::bigint from customer_info
union all select 'customer_profiles', count(*)::bigint from customer_profiles
"""

DUPLICATE_KEY_COUNTS_SQL = " union all ".join(
    f"select '{t}' as table_name, (count(*) - (select count(*) from (select distinct custid from {t})))::bigint"
    f" as n_duplicates from {t}"
    for t in EXTRACTS
)


def _missing_sql(table: str, alias_cols: list[str]) -> str:
    return " union all ".join(
        f"select '{c}' as variable, count_if({c} is null)::bigint as n_missing from {table}" for c in alias_cols
    )


MASTER_NULL_COUNTS_SQL = f"""
with m as ({MERGED_SQL})
{_missing_sql('m', ['custid', 'row_ord', 'branch', 'debtinc', 'creddebt', 'othdebt', 'preloan', 'bad',
                    'gender', 'ms', 'child', 'zone', 'emp', 'address', 'house', 'veh', 'selfemp',
                    'account', 'deposit'])}
"""

DATA_QUALITY_AUDIT_SQL = " union all ".join(
    [
        f"select '{t}' as table_name, 'rows' as metric, '*' as variable, count(*)::bigint as value from {t}"
        for t in EXTRACTS
    ]
    + [
        f"select '{t}', 'duplicate_keys', 'custid', (count(*) - (select count(*) from (select distinct custid from {t})))::bigint from {t}"
        for t in EXTRACTS
    ]
    + [
        f"select '{t}', 'missing', '{c}', count_if({c} is null)::bigint from {t}"
        for t in EXTRACTS
        for c in SCHEMAS[t].fieldNames()
    ]
)
