"""Declared schemas and readers.

Every job reads its inputs through :func:`read_table`, which applies a declared
schema instead of inferring one, so a column whose type drifts in the files
fails at read time rather than in the middle of a report.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

L, I, D, S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "credit_details": _schema(
        ("row_ord", L), ("custid", L), ("branch", I), ("debtinc", D), ("creddebt", D),
        ("othdebt", D), ("preloan", I), ("bad", I),
    ),
    "customer_info": _schema(
        ("custid", L), ("gender", I), ("ms", I), ("child", I), ("zone", I), ("emp", I),
        ("address", I),
    ),
    "customer_profiles": _schema(
        ("custid", L), ("house", I), ("veh", I), ("selfemp", I), ("account", I), ("deposit", I),
    ),
    "feedback_lines": _schema(("line_no", L), ("received_at", T.TimestampType()), ("text", S)),
    "contraction_map": _schema(("contraction", S), ("expansion", S)),
    "stop_words": _schema(("word", S), ("list_name", S)),
    "emotion_lexicon": _schema(("word", S), ("sentiment", S)),
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def stream_path(data_dir: str, name: str) -> str:
    """A path for ``readStream`` that matches the table whether it is one file or a folder.

    The file stream source only lists folders unless the path is a glob, so the
    table name is wrapped in a one-choice ``{...}`` pattern.
    """
    return os.path.join(data_dir, "{" + name + ".parquet}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def _blank_to_null(c: str, dtype: T.DataType) -> Column:
    col = F.col(c)
    if isinstance(dtype, T.StringType):
        trimmed = F.trim(col)
        return F.when((trimmed == "") | (trimmed == "NA"), None).otherwise(trimmed).alias(c)
    return col.alias(c)


def read_csv_table(
    spark: SparkSession, path: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read a headed CSV: fields are trimmed, and empty or ``NA`` fields are missing.

    With ``schema`` the types are declared; without it they are inferred, which
    costs an extra pass and should be kept to exploration.
    """
    reader = (
        spark.read.option("header", True)
        .option("nullValue", "NA")
        .option("ignoreLeadingWhiteSpace", True)
        .option("ignoreTrailingWhiteSpace", True)
    )
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    df = reader.csv(path)
    return df.select([_blank_to_null(f.name, f.dataType) for f in df.schema.fields])


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of text files, blank lines kept, as ``text``, with the name of its ``file``.

    A text scan has no stable row number; callers that need one should read a
    keyed table (``feedback_lines``) or assign an id once and persist it.
    """
    return spark.read.text(path).select(F.col("value").alias("text"), F.col("_metadata.file_name").alias("file"))
