"""Default rates by segment and box-plot statistics of the measures."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.functions.rates import pct_half_even
from creditlens.operators.copies import copies, copies_column, n_rows
from creditlens.operators.ordered import exact_quantiles
from creditlens.session import cut_lineage

PROBS = (0.25, 0.5, 0.75)


def _rate_aggs(df: DataFrame, label: str, skip_null_labels: bool) -> list[Column]:
    """``total, n_bad`` aggregates.

    With ``skip_null_labels=False`` (reports) a NULL label makes ``n_bad`` NULL
    for its group; with ``True`` (heatmap grids) a NULL label counts as not bad.
    """
    bad = n_rows(df, F.col(label) == 1)
    if not skip_null_labels:
        bad = F.when(F.count_if(F.col(label).isNull()) == 0, bad)
    return [n_rows(df).cast("long").alias("total"), bad.cast("long").alias("n_bad")]


def _with_rate(df: DataFrame) -> DataFrame:
    return df.withColumn("bad_rate", pct_half_even(F.col("n_bad"), F.col("total")))


def bad_rate_overall(df: DataFrame, label: str = "bad", skip_null_labels: bool = False) -> DataFrame:
    """``total, n_bad, bad_rate`` over all rows."""
    return _with_rate(df.agg(*_rate_aggs(df, label, skip_null_labels)))


def bad_rate_by(
    df: DataFrame, col: str | Sequence[str], label: str = "bad", skip_null_labels: bool = False
) -> DataFrame:
    """``col..., total, n_bad, bad_rate`` per observed level; NULL is its own level."""
    cols = [col] if isinstance(col, str) else list(col)
    return _with_rate(df.groupBy(*cols).agg(*_rate_aggs(df, label, skip_null_labels)))


def bad_rate_profile(
    df: DataFrame, cols: Sequence[str], label: str = "bad", skip_null_labels: bool = False
) -> DataFrame:
    """``variable, level, total, n_bad, bad_rate`` for several attributes in one scan.

    Each row is expanded to one ``(variable, level)`` pair per attribute and
    aggregated once; partial aggregation keeps the shuffle to a few rows per
    partition and level.
    """
    own = copies_column(df)
    long = df.select(label, *own, *cols).unpivot(
        [label, *own], [F.col(c).cast("string").alias(c) for c in cols], "variable", "level"
    )
    return bad_rate_by(long, ["variable", "level"], label, skip_null_labels)


def bad_rate_grids(
    df: DataFrame, row: str, grids: Mapping[str, str], label: str = "bad", skip_null_labels: bool = True
) -> DataFrame:
    """``grid, row, level, total, n_bad, bad_rate`` for each observed pair (heatmap cells).

    ``grids`` names the column that each grid sets against ``row``. Each row counts in
    every grid, so all grids come from one pass.
    """
    own = copies_column(df)
    wide = df.select(row, label, *own, *[F.col(col).alias(grid) for grid, col in grids.items()])
    cells = wide.unpivot([row, label, *own], list(grids), "grid", "level")
    return bad_rate_by(cells, ["grid", row, "level"], label, skip_null_labels)


def score_bias(df: DataFrame, cols: Sequence[str], label: str, score: str) -> DataFrame:
    """``variable, level, n, n_bad, expected_bad, ratio``: actual against predicted defaults.

    ``score`` is a probability, so its sum is the number of defaults to expect; a ratio above 1
    means that the level's risk is underrated. All attributes come from one scan.
    """
    own = copies_column(df)
    long = df.select(label, score, *own, *cols).unpivot([label, score, *own], [F.col(c).cast("string").alias(c) for c in cols], "variable", "level")
    sums = long.groupBy("variable", "level").agg(
        n_rows(long).alias("n"), n_rows(long, F.col(label) == 1).alias("n_bad"), F.sum(F.col(score) * copies(long)).alias("expected_bad")
    )
    return sums.withColumn("ratio", F.col("n_bad") / F.col("expected_bad"))


def _hist(df: DataFrame, cols: Sequence[str], by: Sequence[str]) -> DataFrame:
    own = copies_column(df)
    long = df.select(*by, *own, *cols).unpivot(
        [*by, *own], [F.col(c).cast("double").alias(c) for c in cols], "variable", "value"
    )
    return (
        long.where(F.col("value").isNotNull())
        .groupBy(*by, "variable", "value")
        .agg(n_rows(long).alias("cnt"))
    )


def _whiskers(hist: DataFrame, quartiles: DataFrame, by: Sequence[str]) -> DataFrame:
    keys = [*by, "variable"]
    iqr = F.col("q3") - F.col("q1")
    fences = quartiles.withColumns({"lo": F.col("q1") - 1.5 * iqr, "hi": F.col("q3") + 1.5 * iqr})
    inside = (F.col("value") >= F.col("lo")) & (F.col("value") <= F.col("hi"))
    # The fence table has one row per group and is broadcast to the histogram;
    # group keys match null-safely, so a NULL label is a group of its own.
    f = fences.select(*[F.col(k).alias(f"_f_{k}") for k in keys], "lo", "hi")
    cond = [hist[k].eqNullSafe(f[f"_f_{k}"]) for k in keys]
    joined = hist.join(F.broadcast(f), cond).drop(*[f"_f_{k}" for k in keys])
    w = joined.groupBy(*keys).agg(
        F.min(F.when(inside, F.col("value"))).alias("whisker_lo"),
        F.max(F.when(inside, F.col("value"))).alias("whisker_hi"),
        F.coalesce(F.sum(F.when(~inside, F.col("cnt"))), F.lit(0)).cast("long").alias("n_outliers"),
    )
    w = w.select(*[F.col(k).alias(f"_w_{k}") for k in keys], "whisker_lo", "whisker_hi", "n_outliers")
    cond2 = [fences[k].eqNullSafe(w[f"_w_{k}"]) for k in keys]
    return fences.join(w, cond2).select(
        *keys, "whisker_lo", "q1", "median", "q3", "whisker_hi", "n_outliers"
    )


def box_stats(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), approx_accuracy: int | None = None
) -> DataFrame:
    """``by..., variable, whisker_lo, q1, median, q3, whisker_hi, n_outliers``.

    Quartiles interpolate linearly; fences lie 1.5 IQR beyond the quartiles;
    whiskers are the extreme values inside the fences (fences included) and
    outliers the values strictly beyond.  Everything is computed from a
    ``(group, value, count)`` histogram, so each statistic costs one pass over
    distinct values; exact quartiles come from running counts over it
    (:func:`exact_quantiles`), so no task holds a whole group.
    ``approx_accuracy`` switches the quartiles to ``percentile_approx``;
    whiskers and outliers stay exact for those fences.
    """
    by = list(by)
    hist = _hist(df, cols, by)
    probs = F.array(*[F.lit(p) for p in PROBS])
    if approx_accuracy is None:
        # Read by the whiskers and several times by the quantiles: checkpointed once.
        hist = cut_lineage(hist)
        q = exact_quantiles(hist, [*by, "variable"], "value", "cnt", PROBS)
    else:
        long = df.select(*by, *cols).unpivot(
            by, [F.col(c).cast("double").alias(c) for c in cols], "variable", "value"
        )
        q = long.groupBy(*by, "variable").agg(
            F.percentile_approx("value", probs, approx_accuracy).alias("q")
        )
    q = q.where(F.col("q").isNotNull()).select(
        *by, "variable", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q3"),
    )
    return _whiskers(hist, q, by)


def iqr_outliers(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """``key, variable, value`` for each value strictly beyond its column's fences."""
    hist = cut_lineage(_hist(df, cols, []))
    q1, q3 = F.col("q")[0], F.col("q")[1]
    stats = exact_quantiles(hist, ["variable"], "value", "cnt", (0.25, 0.75)).select(
        "variable", (q1 - 1.5 * (q3 - q1)).alias("lo"), (q3 + 1.5 * (q3 - q1)).alias("hi")
    )
    long = df.select(key, *cols).unpivot(
        [key], [F.col(c).cast("double").alias(c) for c in cols], "variable", "value"
    )
    return (
        long.join(F.broadcast(stats), "variable")
        .where((F.col("value") < F.col("lo")) | (F.col("value") > F.col("hi")))
        .select(key, "variable", "value")
    )
