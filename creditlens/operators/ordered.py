"""Exact running totals in score order, spread over many tasks.

A running total over a whole column (``sum(...) over (order by x)``) is one
task holding every row.  Here each group's values are cut into slices at
approximate quantiles (cut points computed in one aggregate, one row per
group, broadcast back); totals run inside each slice, and every slice then
adds the sums of the slices before it (a table with one row per slice).
Slices are derived from the data, never from physical partitioning, so every
branch of the plan sees the same slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.session import cut_lineage

CUT_ACCURACY = 10_000
# Block length of the two-level search over ascending cut points.
CUT_BLOCK = 64


def coarse_cuts(cuts: Column) -> Column:
    """Every ``CUT_BLOCK``-th entry of an ascending array of cut points."""
    return F.filter(cuts, lambda c, i: (i + 1) % CUT_BLOCK == 0)


def count_below(cuts: Column, coarse: Column, x: Column) -> Column:
    """How many entries of the ascending, distinct ``cuts`` are below ``x``.

    ``coarse`` (from :func:`coarse_cuts`) locates the block holding ``x``,
    then only that block is scanned: at most ``len / CUT_BLOCK + CUT_BLOCK``
    comparisons per row (128 for 4,096 cut points) instead of one per cut.
    """
    j = F.size(F.filter(coarse, lambda c: c < x))
    block = F.slice(cuts, j * CUT_BLOCK + 1, F.lit(CUT_BLOCK))
    return j * CUT_BLOCK + F.size(F.filter(block, lambda c: c < x))


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    x: str,
    cols: Sequence[str],
    n_slices: int | None = None,
) -> DataFrame:
    """Add ``cum_<c>`` (sum of ``c`` over rows with ``x`` at or below this row's)
    and ``next_x`` (the next larger ``x`` in the group, NULL for the last).

    ``df`` must hold one row per ``(by, x)``, e.g. counts per distinct score,
    and ``by`` must name at least one column.
    """
    by = list(by)
    if not by:
        raise ValueError("running_totals needs at least one group column")
    spark = df.sparkSession
    n = n_slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    probs = F.array(*[F.lit(i / n) for i in range(1, n)]) if n > 1 else F.array().cast("array<double>")
    cuts = df.groupBy(*by).agg(
        F.array_distinct(F.percentile_approx(F.col(x).cast("double"), probs, CUT_ACCURACY)).alias("_cuts")
    ).withColumn("_coarse", coarse_cuts(F.col("_cuts")))
    xv = F.col(x)
    # One row per group: broadcast. Equal values always fall in the same slice.
    r = join_null_safe(df, cuts, by).withColumn(
        "_slice", count_below(F.col("_cuts"), F.col("_coarse"), xv)
    ).drop("_cuts", "_coarse")
    w = Window.partitionBy(*by, "_slice").orderBy(x)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    r = r.withColumns(
        {**{f"_in_{c}": F.sum(c).over(upto) for c in cols}, "_in_next": F.lead(x).over(w)}
    )
    # Both reads below would sort all rows again.
    r = cut_lineage(r)
    slices = r.groupBy(*by, "_slice").agg(
        *[F.sum(c).alias(f"_tot_{c}") for c in cols], F.min(x).alias("_first")
    )
    ws = Window.partitionBy(*by).orderBy("_slice")
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select(
        *by,
        "_slice",
        *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in cols],
        F.lead("_first").over(ws).alias("_next_first"),
    )
    # One row per (group, slice): bounded by groups x slices, so broadcast.
    out = join_null_safe(r, offsets, [*by, "_slice"])
    return out.select(
        *df.columns,
        *[(F.col(f"_in_{c}") + F.col(f"_off_{c}")).alias(f"cum_{c}") for c in cols],
        F.coalesce(F.col("_in_next"), F.col("_next_first")).alias("next_x"),
    )


def join_null_safe(left: DataFrame, small: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join ``left`` to the broadcast ``small`` on ``keys``, NULL matching NULL.

    ``small`` must be bounded (one row per group or so); the keys appear once.
    """
    r = small.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in small.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(F.broadcast(r), cond).drop(*[f"_r_{k}" for k in keys])


def exact_quantiles(hist: DataFrame, by: Sequence[str], value: str, count: str, probs: Sequence[float]) -> DataFrame:
    """``by..., q``: exact quantiles per group from a ``(by, value, count)`` histogram.

    ``q`` lists one quantile per entry of ``probs``, interpolated linearly
    between order statistics: with ``n`` rows and position ``h = (n - 1) p``,
    the values at 0-based ranks ``floor(h)`` and ``ceil(h)`` are weighted by
    their distance to ``h`` (R's type 7, Spark's ``percentile``).

    No task buffers a group's values: running counts in value order come
    from :func:`running_totals`, and the rows holding the wanted ranks are
    picked by a broadcast join against a table of ``groups x probs`` targets.
    ``hist`` must hold one row per non-null ``(by, value)``; NULL group keys
    form their own group.  It is read several times (cut points, slice
    totals, running counts, group sizes), so pass a materialised table (a
    checkpoint or a written histogram), not a plan that rebuilds it each time.
    """
    by = list(by)
    grouped = bool(by)
    if not grouped:
        hist = hist.withColumn("_all", F.lit(0))
        by = ["_all"]
    h = hist.select(*by, F.col(value).cast("double").alias("_v"), F.col(count).cast("long").alias("_c"))
    run = running_totals(h, by, "_v", ["_c"])
    n = h.groupBy(*by).agg(F.sum("_c").alias("_n"))
    wanted = F.array(*[F.struct(F.lit(i).alias("_i"), F.lit(float(p)).alias("_p")) for i, p in enumerate(probs)])
    targets = (
        n.select(*by, "_n", F.explode(wanted).alias("_t"))
        .select(*by, "_t._i", ((F.col("_n") - 1) * F.col("_t._p")).alias("_pos"))
        .withColumns({"_lo": F.floor("_pos"), "_hi": F.ceil("_pos")})
    )
    start = F.col("cum__c") - F.col("_c")
    at_lo = (start <= F.col("_lo")) & (F.col("_lo") < F.col("cum__c"))
    at_hi = (start <= F.col("_hi")) & (F.col("_hi") < F.col("cum__c"))
    # At most two histogram rows per target survive the join.
    picked = join_null_safe(run.select(*by, "_v", "_c", "cum__c"), targets, by).where(at_lo | at_hi)
    ends = picked.groupBy(*by, "_i", "_pos", "_lo", "_hi").agg(
        F.max(F.when(at_lo, F.col("_v"))).alias("_vlo"), F.max(F.when(at_hi, F.col("_v"))).alias("_vhi")
    )
    q = F.when((F.col("_lo") == F.col("_hi")) | (F.col("_vlo") == F.col("_vhi")), F.col("_vlo")).otherwise(
        (F.col("_hi") - F.col("_pos")) * F.col("_vlo") + (F.col("_pos") - F.col("_lo")) * F.col("_vhi")
    )
    out = ends.groupBy(*by).agg(F.array_sort(F.collect_list(F.struct("_i", q.alias("_q")))).alias("_qs"))
    out = out.select(*by, F.transform("_qs", lambda e: e["_q"]).alias("q"))
    return out if grouped else out.drop("_all")
