"""Seeded, exactly stratified training/holdout split."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.operators.copies import COPIES, copies, expanded, n_rows
from creditlens.session import cut_lineage

# Buckets come from the first five hex digits of the hash: about a million.
_BUCKET_HEX = 5


def _hash(key: str, seed: int) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def _hashed(df: DataFrame, key: str, label: str, seed: int) -> DataFrame:
    """Labelled rows with the hash ``_h`` that orders them and its bucket ``_b``."""
    bucket = F.conv(F.substring("_h", 1, _BUCKET_HEX), 16, 10).cast("long")
    rows = df.where(F.col(label).isNotNull()).withColumn("_h", _hash(key, seed))
    return rows.withColumn("_b", F.when(F.col("_h").isNull(), F.lit(-1)).otherwise(bucket))


def stratified_split(
    df: DataFrame,
    key: str,
    label: str,
    p: float = 0.8,
    seed: int = 123,
    order_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``split`` ('train' or 'test'): exactly ``ceil(p * n)`` rows of each class train.

    Rows with a NULL label are left out.  Within a class, rows are ordered by
    ``md5('<seed>:<key>')``, then ``key``, then ``order_cols`` (NULLs first),
    and the first ``ceil(p * n)`` are 'train'.  Repeated keys are allowed;
    identical rows are interchangeable.

    The order is never materialised as one global ranking: rows are counted
    per (class, hash bucket), the bucket holding each class's cut-off is found
    from those counts, and only that bucket's rows are ranked.  All other rows
    are assigned without a shuffle.  A row that stands for several (``copies``) is
    ranked once; if the cut-off falls among its copies, it appears in both samples.

    ``df`` is read once: its labelled rows are written with their bucket, as are the ranked ones.
    The result compares buckets as it is read, so it can be read repeatedly and need not be written.
    """
    order_cols = [c for c in (order_cols if order_cols is not None else df.columns) if c not in (key, COPIES)]
    frac = Fraction(str(p))
    rows = cut_lineage(_hashed(df, key, label, seed).drop("_h"))
    counts = rows.groupBy(label, "_b").agg(n_rows(rows).alias("_c"))
    wc = Window.partitionBy(label).orderBy("_b")
    cum = counts.select(
        label,
        "_b",
        "_c",
        F.coalesce(F.sum("_c").over(wc.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "_before"
        ),
        F.sum("_c").over(Window.partitionBy(label)).alias("_n"),
    ).withColumn(
        "_k", ((F.col("_n") * frac.numerator + (frac.denominator - 1)) / frac.denominator).cast("long")
    )
    # One row per class: the bucket where the cut-off falls and how many of
    # its rows still go to train.
    cut = cum.where((F.col("_before") < F.col("_k")) & (F.col("_before") + F.col("_c") >= F.col("_k"))).select(
        label, F.col("_b").alias("_cut_b"), (F.col("_k") - F.col("_before")).alias("_cut_r")
    )
    tagged = rows.join(F.broadcast(cut_lineage(cut)), label, "left")
    outside = tagged.where(F.col("_cut_b").isNull() | (F.col("_b") != F.col("_cut_b"))).withColumn(
        "split",
        F.when(F.col("_cut_b").isNotNull() & (F.col("_b") < F.col("_cut_b")), "train").otherwise("test"),
    )
    order = [F.col("_h").asc_nulls_first(), F.col(key).asc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in order_cols if c != label
    ]
    inside = tagged.where(F.col("_b") == F.col("_cut_b")).withColumn("_h", _hash(key, seed))
    if COPIES in df.columns:
        upto = Window.partitionBy(label).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        left = F.col("_cut_r") - F.sum(COPIES).over(upto) + F.col(COPIES)
        inside = inside.withColumn("_train", F.greatest(F.lit(0), F.least(F.col(COPIES), left)))
        train = F.struct(F.lit("train").alias("split"), F.col("_train").alias("_part"))
        test = F.struct(F.lit("test").alias("split"), (F.col(COPIES) - F.col("_train")).alias("_part"))
        inside = inside.select("*", F.inline(F.array(train, test))).where("_part > 0")
        inside = inside.withColumn(COPIES, F.col("_part")).drop("_train", "_part")
    else:
        rank = F.row_number().over(Window.partitionBy(label).orderBy(*order))
        inside = inside.withColumn("split", F.when(rank <= F.col("_cut_r"), "train").otherwise("test"))
    columns = [*df.columns, "split"]
    return outside.select(*columns).union(cut_lineage(inside.select(*columns)))


def stratified_folds(df: DataFrame, key: str, label: str, n_folds: int, seed: int, order_cols: Sequence[str]) -> DataFrame:
    """Add ``fold``: the rows of each class, in the order of :func:`stratified_split`, are dealt to
    folds 1, 2, ... ``n_folds`` in turn. Rows with a NULL label are left out.

    Rows are ranked inside their hash bucket only; the rows in earlier buckets are added from one
    count per bucket. ``df`` is read twice.
    """
    rows = _hashed(df, key, label, seed)
    earlier = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    # At most one row per class and bucket, about a million a class.
    counts = rows.groupBy(label, "_b").agg(n_rows(rows).alias("_c"))
    before = counts.select(label, "_b", F.coalesce(F.sum("_c").over(earlier), F.lit(0)).alias("_before"))
    order = [F.col(c).asc_nulls_first() for c in ("_h", key, *(c for c in order_cols if c not in (key, label, COPIES)))]
    upto = Window.partitionBy(label, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = rows.withColumn("_rank", F.sum(copies(rows)).over(upto)).join(before, [label, "_b"])
    last = F.col("_before") + F.col("_rank") - 1
    if COPIES not in df.columns:
        return ranked.select(*df.columns, (last % n_folds + 1).cast("int").alias("fold"))

    def dealt(fold: int) -> Column:
        """How many of a row's copies go to this fold."""
        return F.floor((last - fold + 1) / n_folds) - F.floor((last - F.col(COPIES) - fold + 1) / n_folds)

    parts = F.array(*[F.struct(F.lit(n).alias("fold"), dealt(n).alias("_part")) for n in range(1, n_folds + 1)])
    rest = [c for c in df.columns if c != COPIES]
    return ranked.select(*rest, F.inline(parts)).where("_part > 0").select(*rest, F.col("_part").alias(COPIES), "fold")


def holdout_complement(df: DataFrame, train: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose key is not among ``train``'s keys (NULL matching NULL)."""
    t = train.select(F.col(key).alias("_tk")).distinct()
    return df.join(t, df[key].eqNullSafe(t["_tk"]), "left_anti")


def bounded_sample(rows: DataFrame, label: str, most: int, seed: int) -> DataFrame:
    """At most about ``most`` rows with the classes in proportion, picked by a hash of the row."""
    n = rows.agg(n_rows(rows)).first()[0]
    if n <= most:
        return expanded(rows)
    order = F.pmod(F.xxhash64(*[c for c in rows.columns if c != COPIES], F.lit(seed)), F.lit(1_000_000))
    # At most a million places a class.
    places = rows.groupBy(label, order.alias("_place")).agg(n_rows(rows).alias("_c"))
    upto = Window.partitionBy(label).orderBy("_place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = F.sum("_c").over(upto) / F.sum("_c").over(Window.partitionBy(label))
    cuts = places.select(label, "_place", share.alias("_share")).where(F.col("_share") >= most / n).groupBy(label).agg(F.min("_place").alias("_cut"))
    return expanded(rows.join(F.broadcast(cuts), label).where(order <= F.col("_cut")).drop("_cut"))
