"""Tables that hold equal rows once, with their number.

Customers without an id all match each other when the extracts are joined, so
their joined rows grow with the product of the tables' counts, while few of them
differ. Such a table may hold each of these rows once and their number in
``copies``. Operators that count or sum rows take tables with and without it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COPIES = "copies"


def copies_column(df: DataFrame) -> list[str]:
    """The column ``copies`` if the table has one, to be kept in a selection."""
    return [COPIES] if COPIES in df.columns else []


def copies(df: DataFrame) -> Column:
    """How many rows each row of the table stands for."""
    return F.col(COPIES) if COPIES in df.columns else F.lit(1).cast("long")


def n_rows(df: DataFrame, where: Column | None = None) -> Column:
    """Aggregate: the number of rows, of those with ``where`` if given."""
    if COPIES not in df.columns:
        return F.count("*") if where is None else F.count_if(where)
    return F.coalesce(F.sum(F.col(COPIES) if where is None else F.when(where, F.col(COPIES))), F.lit(0).cast("long"))


def expanded(df: DataFrame) -> DataFrame:
    """Every row as often as it counts. Rows that stand for several are dealt over all tasks first."""
    if COPIES not in df.columns:
        return df
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    several = df.where(F.col(COPIES) > 1).repartition(n)
    each = several.select(*df.columns, F.explode(F.sequence(F.lit(1).cast("long"), F.col(COPIES))).alias("_copy"))
    return df.where(F.col(COPIES) == 1).union(each.drop("_copy")).drop(COPIES)
