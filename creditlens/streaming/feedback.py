"""Running emotion totals and term frequencies over a stream of feedback lines.

Lines arrive as files in any order and batches; the totals are stateful
streaming aggregates whose state lives in a folder that lasts, so a query that
is started again resumes without losing or recounting lines.  Each batch writes
the totals it changed to a folder of its own: a batch replayed after a failure
replaces only that folder, and readers always find the totals written before.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators import sentiment, text
from creditlens.session import lasting_path, small_table
from creditlens.sources import SCHEMAS, read_table
from creditlens.sources.tables import stream_path


def read_feedback_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Feedback lines as a stream of Parquet files, with the declared schema."""
    reader = spark.readStream.schema(SCHEMAS["feedback_lines"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _run(agg: DataFrame, key: str, total: str, checkpoint: str, output: str) -> DataFrame:
    """Process what is available and return the running totals, ``key, total``.

    Totals only grow, so the largest one written for a key is its latest.
    """
    spark = agg.sparkSession
    # Readers find a table before the first line arrives.
    spark.createDataFrame([], agg.schema).write.mode("ignore").parquet(os.path.join(output, "batch=-1"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(output, f"batch={batch_id}"))

    q = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return spark.read.schema(agg.schema).parquet(output).groupBy(key).agg(F.max(total).alias(total))


def emotion_totals_stream(
    spark: SparkSession, lines: DataFrame, lexicon: DataFrame, checkpoint: str, output: str
) -> DataFrame:
    """Process every available line, update the totals in ``output`` and return them."""
    scores = sentiment.with_emotions(lines.select("text"), "text", lexicon).select(*sentiment.EMOTIONS)
    agg = scores.unpivot([], sentiment.EMOTIONS, "sentiment", "score").groupBy("sentiment").agg(
        F.sum("score").alias("score")
    )
    totals = _run(agg, "sentiment", "score", checkpoint, output)
    names = spark.createDataFrame([(s,) for s in sentiment.EMOTIONS], "sentiment string")
    return sentiment.emotion_polarity(
        names.join(totals, "sentiment", "left").select("sentiment", F.coalesce("score", F.lit(0)).alias("score"))
    )


def word_counts_stream(
    spark: SparkSession,
    lines: DataFrame,
    contraction_map: DataFrame,
    stop_words: DataFrame,
    checkpoint: str,
    output: str,
) -> DataFrame:
    """Process every available line, update the term counts in ``output`` and return them."""
    pairs = text.contraction_pairs(contraction_map)
    short = [r[0] for r in small_table(text.word_list(stop_words, "short"), text.MAX_LOOKUP_ROWS, "stop list")]
    long = [r[0] for r in small_table(text.word_list(stop_words, "long"), text.MAX_LOOKUP_ROWS, "stop list")]
    cleaned = lines.select("line_no", text.clean_text(F.col("text"), pairs, short).alias("text"))
    toks = text.tokenize(cleaned, "line_no", "text").where(~F.col("word").isin(long))
    agg = toks.groupBy("word").agg(F.count("*").cast("long").alias("n"))
    return _run(agg, "word", "n", checkpoint, output)


def feedback_emotions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emotion totals kept by a streaming query over the feedback log; each call adds new lines."""
    lines = read_feedback_stream(spark, stream_path(data_dir, "feedback_lines"))
    base = lasting_path(spark, "feedback_emotions_stream", data_dir)
    return emotion_totals_stream(
        spark, lines, read_table(spark, data_dir, "emotion_lexicon"),
        os.path.join(base, "checkpoint"), os.path.join(base, "totals"),
    )


def feedback_word_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term frequencies kept by a streaming query over the feedback log; each call adds new lines."""
    lines = read_feedback_stream(spark, stream_path(data_dir, "feedback_lines"))
    base = lasting_path(spark, "feedback_word_counts_stream", data_dir)
    return word_counts_stream(
        spark, lines, read_table(spark, data_dir, "contraction_map"), read_table(spark, data_dir, "stop_words"),
        os.path.join(base, "checkpoint"), os.path.join(base, "counts"),
    )
