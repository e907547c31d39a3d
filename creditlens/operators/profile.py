"""Data-quality profiling: row counts, repeated keys, missing values, distributions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.operators.copies import COPIES, copies_column, expanded, n_rows
from creditlens.operators.ordered import exact_quantiles
from creditlens.operators.prepare import null_safe_key
from creditlens.session import cut_lineage


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, n`` for each named table."""
    out = None
    for name, df in tables.items():
        part = df.agg(F.count("*").cast("long").alias("n")).select(
            F.lit(name).alias("table_name"), "n"
        )
        out = part if out is None else out.unionByName(part)
    return out


def _distinct_keys(key: str):
    # count_distinct skips NULL; all NULL keys count as one more value.
    return F.count_distinct(F.col(key)) + F.max(F.col(key).isNull().cast("int"))


def duplicate_key_count(df: DataFrame, key: str) -> DataFrame:
    """``n_duplicates``: rows beyond the first for each key, NULL keys as one key."""
    return df.agg((F.count("*") - _distinct_keys(key)).cast("long").alias("n_duplicates"))


def null_counts(df: DataFrame) -> DataFrame:
    """``variable, n_missing`` for every column, in one pass."""
    columns = [c for c in df.columns if c != COPIES]
    wide = df.agg(*[n_rows(df, F.col(c).isNull()).cast("long").alias(c) for c in columns])
    return wide.unpivot([], columns, "variable", "n_missing")


def table_audit(df: DataFrame, key: str) -> DataFrame:
    """``metric, variable, value``: rows, repeated keys and missing values per column.

    One aggregate computes every figure, so the table is scanned once.
    """
    aggs = [
        F.count("*").cast("long").alias("rows|*"),
        (F.count("*") - _distinct_keys(key)).cast("long").alias(f"duplicate_keys|{key}"),
    ] + [F.count_if(F.col(c).isNull()).cast("long").alias(f"missing|{c}") for c in df.columns]
    wide = df.agg(*aggs)
    long = wide.unpivot([], [F.col(f"`{c}`") for c in wide.columns], "mv", "value")
    parts = F.split(F.col("mv"), r"\|", 2)
    return long.select(
        parts[0].alias("metric"), parts[1].alias("variable"), F.col("value").cast("long")
    )


def column_summary(df: DataFrame, cols: Sequence[str], approx_accuracy: int | None = None) -> DataFrame:
    """``variable, min, q1, median, mean, q3, max, n_missing`` per numeric column.

    Quartiles interpolate linearly between order statistics.  The values are
    first reduced to a ``(variable, value, count)`` histogram (repeats are
    combined before any shuffle); the exact quartiles then come from running
    counts over that histogram (:func:`exact_quantiles`), so no task holds a
    whole column.  With ``approx_accuracy`` the quartiles come from
    ``percentile_approx`` instead (rank error about ``1 / accuracy``).
    """
    long = df.unpivot(copies_column(df), [F.col(c).cast("double").alias(c) for c in cols], "variable", "value")
    probs = [0.25, 0.5, 0.75]
    if approx_accuracy is not None:
        long = expanded(long)
        stats = long.groupBy("variable").agg(
            F.percentile_approx("value", F.array(*[F.lit(p) for p in probs]), approx_accuracy).alias("q"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
            F.avg("value").alias("mean"),
            F.count_if(F.col("value").isNull()).cast("long").alias("n_missing"),
        )
    else:
        # Read by the moments and several times by the quantiles: checkpointed once.
        hist = cut_lineage(long.groupBy("variable", "value").agg(n_rows(long).alias("cnt")))
        present = F.col("value").isNotNull()
        v = F.when(present, F.col("value"))
        w = F.when(present, F.col("cnt"))
        moments = hist.groupBy("variable").agg(
            F.min(v).alias("min"),
            F.max(v).alias("max"),
            (F.sum(v * w) / F.sum(w)).alias("mean"),
            F.coalesce(F.sum(F.when(~present, F.col("cnt"))), F.lit(0)).cast("long").alias("n_missing"),
        )
        q = exact_quantiles(hist.where(present), ["variable"], "value", "cnt", probs)
        # Both sides hold one row per column summarised.
        stats = moments.join(F.broadcast(q), "variable", "left")
    return stats.select(
        "variable",
        "min",
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("median"),
        "mean",
        F.col("q")[2].alias("q3"),
        "max",
        "n_missing",
    )


def frequency_table(df: DataFrame, col: str) -> DataFrame:
    """``level, n``: rows per non-missing level."""
    return df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("level")).agg(
        n_rows(df).cast("long").alias("n")
    )


def record_conflicts(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """``key, variable, n_rows, n_values``: columns in which the rows of one key differ.

    NULL counts as a value, and as one key. One aggregate of smallest and largest values and NULL
    counts finds the few keys that disagree; distinct values are counted for their rows only.
    """
    ends = [f(c).alias(f"_{n}_{c}") for c in cols for n, f in (("low", F.min), ("high", F.max))]
    nulls = [F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in cols]
    seen = df.groupBy(*null_safe_key(key)).agg(F.count("*").alias("n_rows"), *ends, *nulls)
    differ = [
        (F.col(f"_low_{c}") != F.col(f"_high_{c}")) | ((F.col(f"_null_{c}") > 0) & (F.col(f"_null_{c}") < F.col("n_rows"))) for c in cols
    ]
    torn = seen.where(F.col("n_rows") > 1).where(F.coalesce(F.greatest(*differ), F.lit(False)) if len(cols) > 1 else differ[0])
    rows = df.select(*null_safe_key(key), key, *[F.col(c).cast("double").alias(c) for c in cols]).join(torn.select("_k", "_kn", "n_rows"), ["_k", "_kn"])
    long = rows.unpivot([key, "n_rows"], list(cols), "variable", "value")
    counts = long.groupBy(key, "variable", "n_rows").agg(
        (F.count_distinct("value") + F.max(F.col("value").isNull().cast("int"))).cast("long").alias("n_values")
    )
    return counts.where("n_values > 1").select(key, "variable", "n_rows", "n_values")
