"""Themes of the feedback comments, by a topic model over their words."""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators import sentiment
from creditlens.plans.feedback import comment_emotions, feedback_tokens
from creditlens.session import written

THEMES = 10
THEME_TERMS = 10
THEME_SEED = 123
#: The model has a weight per theme and word, so it tells apart this many words, the most frequent.
MOST_WORDS = 1 << 18
#: Passes over a random tenth of the comments each.
PASSES, PASS_SHARE = 40, 0.1


def comment_themes(comments: DataFrame, n_themes: int = THEMES) -> tuple[DataFrame, DataFrame]:
    """``comments`` (column ``words``) with the ``theme`` that has the largest share in each, and
    per theme its most probable ``terms``. Themes are numbered from 1."""
    counter = CountVectorizer(inputCol="words", outputCol="_counts", vocabSize=MOST_WORDS).fit(comments)
    lda = LDA(k=n_themes, maxIter=PASSES, subsamplingRate=PASS_SHARE, seed=THEME_SEED, featuresCol="_counts", topicDistributionCol="_mix")
    counted = counter.transform(comments)
    model = lda.fit(counted)
    mix = vector_to_array("_mix")
    placed = model.transform(counted).withColumn("theme", F.array_position(mix, F.array_max(mix)).cast("int"))
    vocabulary = counter.vocabulary
    described = model.describeTopics(THEME_TERMS).collect()
    terms = [(row["topic"] + 1, [vocabulary[i] for i in row["termIndices"]]) for row in described]
    return placed.drop("_counts", "_mix"), comments.sparkSession.createDataFrame(terms, "theme int, terms array<string>")


def feedback_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten themes with their terms, and how many comments of each are positive and negative."""
    words = feedback_tokens(spark, data_dir).groupBy("line_no").agg(F.collect_list("word").alias("words"))
    sides = comment_emotions(spark, data_dir).select("line_no", sentiment.net_polarity().alias("polarity"))
    placed, terms = comment_themes(written(words.join(sides, "line_no"), "comment_words"))
    counts = placed.groupBy("theme").agg(
        F.count("*").alias("n_comments"),
        F.count_if(F.col("polarity") == "positive").alias("n_positive"),
        F.count_if(F.col("polarity") == "negative").alias("n_negative"),
    )
    zero = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_comments", "n_positive", "n_negative")]
    return terms.join(counts, "theme", "left").select("theme", "terms", *zero)
