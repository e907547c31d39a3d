"""Cleaning and reshaping of the customer extracts.

The extracts repeat customers, so the build keeps the first credit row per
customer, joins the other two extracts (whose repeats multiply rows, by
design), drops incomplete and invalid rows and decodes the codes.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.functions.codes import bin_numeric as _bin
from creditlens.functions.codes import decode
from creditlens.operators.copies import COPIES, copies_column

# Rows without a join key are dealt over so many parts.
NULL_KEY_PARTS = 32
NULL_KEY_SEED = 17


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Turn spaces in column names into ``_`` and lowercase them; raise on a collision."""
    names = [c.replace(" ", "_").lower() for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"normalised column names collide: {names}")
    return df.toDF(*names)


def select_columns(
    df: DataFrame, include: Sequence[str] | None = None, exclude: Sequence[str] = ()
) -> tuple[DataFrame, list[str]]:
    """Keep ``include`` (or all) columns minus ``exclude``; also return missing names."""
    wanted = list(include) if include is not None else list(df.columns)
    missing = [c for c in list(wanted) + list(exclude) if c not in df.columns]
    keep = [c for c in wanted if c in df.columns and c not in set(exclude)]
    return df.select(*keep), missing


def null_safe_key(key: str) -> list[Column]:
    """Two plain columns that identify ``key`` with NULL as one value.

    Grouping and joining on ``(coalesce(key, 0), isnull(key))`` treats all NULL
    keys as one key without a null-safe join, and lets the dedup's hash
    partitioning be reused by the joins that follow it.
    """
    return [F.coalesce(F.col(key), F.lit(0)).alias("_k"), F.col(key).isNull().alias("_kn")]


def dedup_keep_first(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """The row with the smallest ``order_by`` for each ``key``; NULL keys form one key.

    Written as ``min_by(column, order_by)`` for every column: a hash aggregate
    with map-side partial aggregation, so a key repeated across many
    partitions is reduced before the shuffle and a hot key never lands whole
    in one task.  ``order_by`` must be unique and non-null (file position), so
    every column comes from the same row.
    """
    firsts = [
        (F.min(F.col(c)) if c == order_by else F.min_by(F.col(c), F.col(order_by))).alias(c)
        for c in df.columns
    ]
    return df.groupBy(*null_safe_key(key)).agg(*firsts).select("_k", "_kn", *df.columns)


def merge_on_key(first: DataFrame, others: Iterable[DataFrame], key: str, counted: bool = False) -> DataFrame:
    """Inner-join ``first`` to each of ``others`` on ``key``, NULL matching NULL.

    ``first`` may carry the ``_k``/``_kn`` columns of :func:`dedup_keep_first`;
    they are added when absent and dropped from the result. The key appears once.
    Rows with a key join on the columns that the dedup grouped by, so its
    partitioning serves both joins.

    Rows without a key all match each other, so their joined rows grow with the
    product of the tables' counts.  They are joined apart, dealt over ``NULL_KEY_PARTS``
    parts: each such row of the first of ``others`` goes to one part, those of all other
    tables to every part.  With ``counted`` equal rows without a key are joined once, and ``copies``
    says how many joined rows each row of the result stands for.
    """
    every_part = F.explode(F.sequence(F.lit(0), F.lit(NULL_KEY_PARTS - 1)))
    one_part = F.floor(F.rand(NULL_KEY_SEED) * NULL_KEY_PARTS).cast("int")

    def keyed(df: DataFrame) -> DataFrame:
        return df if "_k" in df.columns else df.select(*null_safe_key(key), *df.columns)

    others = list(others)
    with_key = keyed(first).where("NOT _kn")
    without = keyed(first).where("_kn").withColumn("_part", every_part if others else F.lit(0))
    for i, other in enumerate(others):
        rows = keyed(other).drop(key)
        lone = rows.where("_kn")
        if counted:
            lone = lone.groupBy(*lone.columns).agg(F.count("*").alias(f"_copies{i}"))
        with_key = with_key.join(rows.where("NOT _kn"), ["_k", "_kn"])
        without = without.join(lone.withColumn("_part", every_part if i else one_part), ["_k", "_kn", "_part"])
    cols = [key] + [c for c in with_key.columns if c not in ("_k", "_kn", key)]
    if counted:
        with_key = with_key.withColumn(COPIES, F.lit(1).cast("long"))
        without = without.withColumn(COPIES, reduce(mul, [F.col(f"_copies{i}") for i in range(len(others))], F.lit(1).cast("long")))
        cols.append(COPIES)
    return with_key.select(*cols).union(without.select(*cols))


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL; nothing is imputed."""
    return df.dropna(subset=list(cols))


def valid_codes(codes: Mapping[str, Sequence[int]], keep_null: Iterable[str] = ()) -> Column:
    """True for rows without an invalid code; a NULL is valid only for the columns in ``keep_null``."""
    keep = set(keep_null)
    cond = F.lit(True)
    for c, bad in codes.items():
        ok = ~F.col(c).isin(list(bad))
        ok = (F.col(c).isNull() | ok) if c in keep else (F.col(c).isNotNull() & ok)
        cond = cond & ok
    return cond


def drop_invalid_codes(
    df: DataFrame, codes: Mapping[str, Sequence[int]], keep_null: Iterable[str] = ()
) -> DataFrame:
    """Drop rows whose column holds one of its invalid codes (see :func:`valid_codes`)."""
    return df.where(valid_codes(codes, keep_null))


def decode_categories(df: DataFrame, mappings: Mapping[str, tuple[str, ...]]) -> DataFrame:
    """Replace codes by labels in one projection (see :func:`creditlens.functions.codes.decode`)."""
    return df.withColumns({c: decode(c, labels) for c, labels in mappings.items()})


def bin_numeric(
    df: DataFrame, col: str, edges: tuple[float, ...], labels: tuple[str, ...], out: str
) -> DataFrame:
    """Add ``out``, the left-closed bin of ``col``; NULL stays NULL."""
    return df.withColumn(out, _bin(col, edges, labels))


def unpivot_long(
    df: DataFrame, cols: Sequence[str], ids: Sequence[str] = (), value_type: str = "double"
) -> DataFrame:
    """Wide to long: one row per input row and column, NULL values kept."""
    return df.unpivot(
        [*ids, *copies_column(df)], [F.col(c).cast(value_type).alias(c) for c in cols], "variable", "value"
    )
