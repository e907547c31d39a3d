"""Emotion scoring of raw comments against a word-to-sentiment lexicon."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.functions.text import EMOTION_SPLIT
from creditlens.session import small_table

MAX_LEXICON_ROWS = 100_000
# The eight emotions and two polarities, in column order.
SENTIMENTS = [
    "anger", "anticipation", "disgust", "fear", "joy", "sadness", "surprise", "trust",
    "negative", "positive",
]
EMOTIONS = SENTIMENTS[:8]
# Emotions reported as positive; the others are negative.
POSITIVE_EMOTIONS = ["joy", "trust", "anticipation", "surprise"]


def with_emotions(df: DataFrame, text: str, lexicon: DataFrame) -> DataFrame:
    """``df`` with ten counts: distinct lower-case words of ``text`` carrying each sentiment.

    A line's counts depend on that line alone, so this is a projection without a
    shuffle.  The lexicon is collected after a check of its size and tested as hash
    sets.  A NULL text counts 0 throughout.
    """
    rows = small_table(lexicon.select("word", "sentiment").distinct(), MAX_LEXICON_ROWS, "emotion lexicon")
    carriers = {s: [r["word"] for r in rows if r["sentiment"] == s and r["word"]] for s in SENTIMENTS}
    every = sorted({w for words in carriers.values() for w in words})
    words = F.array_distinct(F.filter(F.split(F.lower(F.col(text)), EMOTION_SPLIT), lambda w: w.isin(every)))

    def count(sentiment: str) -> Column:
        found = F.size(F.filter("_words", lambda w: w.isin(carriers[sentiment])))
        return F.coalesce(found, F.lit(0)).cast("long")

    return df.withColumn("_words", words).withColumns({s: count(s) for s in SENTIMENTS}).drop("_words")


def emotion_totals(scores: DataFrame) -> DataFrame:
    """``sentiment, score``: the sum of each emotion column (not an average)."""
    wide = scores.agg(*[F.coalesce(F.sum(s), F.lit(0)).cast("long").alias(s) for s in EMOTIONS])
    return wide.unpivot([], EMOTIONS, "sentiment", "score")


def emotion_polarity(totals: DataFrame) -> DataFrame:
    """Add ``type``: 'Positive' for joy, trust, anticipation and surprise, else 'Negative'."""
    return totals.withColumn(
        "type", F.when(F.col("sentiment").isin(POSITIVE_EMOTIONS), "Positive").otherwise("Negative")
    )


def net_polarity() -> Column:
    """'positive' or 'negative' by the larger polarity count of a scored line; NULL on ties."""
    return F.when(F.col("positive") > F.col("negative"), "positive").when(
        F.col("positive") < F.col("negative"), "negative"
    )
