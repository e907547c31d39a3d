"""Loading customer comments from text files, one comment per line and one file per month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.session import written
from creditlens.sources import read_text_lines

MONTH_IN_NAME = r"(\d{4}-\d{2})"


def load_comment_files(spark: SparkSession, path: str) -> DataFrame:
    """Store the lines of files named like ``2025-01.txt`` and return them as a table.

    ``comment_no`` is unique, but has gaps and says nothing about the order of lines. Blank lines are
    kept. A file whose name has no month gets a NULL month.
    """
    month = F.regexp_extract("file", MONTH_IN_NAME, 1)
    lines = read_text_lines(spark, path).select(F.when(month != "", month).alias("month"), "text")
    return written(lines.select(F.monotonically_increasing_id().alias("comment_no"), "month", "text"), "comments")


def comment_file_report(comments: DataFrame) -> DataFrame:
    """Per month: its lines, and how many are blank, new, or repeat a line of that month or an earlier one.

    Lines are compared without spaces and tabs at their ends. Each distinct line is new once, in its
    first month, so a line that is repeated very often is reduced before the shuffle.
    """
    line = F.btrim("text", F.lit(" \t"))
    files = comments.groupBy("month").agg(F.count("*").alias("n_lines"), F.count_if(line == "").alias("n_blank"))
    firsts = comments.where(line != "").groupBy(line.alias("line")).agg(F.min("month").alias("month"))
    new = firsts.groupBy("month").agg(F.count("*").alias("n_new"))
    n_new = F.coalesce(new["n_new"], F.lit(0).cast("bigint"))
    joined = files.join(new, files["month"].eqNullSafe(new["month"]), "left")
    return joined.select(files["month"], "n_lines", "n_blank", n_new.alias("n_new"), (F.col("n_lines") - F.col("n_blank") - n_new).alias("n_repeated"))
