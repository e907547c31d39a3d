"""Decisions, trade-offs, folds and themes against direct computations."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditlens.operators import evaluate, logit, sampling
from creditlens.operators.features import Design
from creditlens.plans import master, models, scoring, themes
from creditlens.plans.feedback import feedback_tokens
from tests.conftest import duck


@pytest.fixture(scope="module")
def split(spark, sf01):
    return models.split_table(spark, sf01)


def test_refusals_split_ties_and_ignore_increasing_transforms(spark):
    rng = np.random.default_rng(5)
    scores, bad = rng.integers(0, 6, 97), rng.integers(0, 2, 97)
    rows = [("a", float(s), int(y)) for s, y in zip(scores, bad)] + [("b", float(s) ** 3 - 7, int(y)) for s, y in zip(scores, bad)]
    df = spark.createDataFrame(rows, "model string, s double, bad int")
    found = {(r["model"], r["refused_pct"]): (r["caught_pct"], r["accepted_bad_rate"]) for r in evaluate.refusal_outcomes(df, "bad", "s", ["model"], (10, 50, 90)).collect()}
    for pct in (10, 50, 90):
        left, caught = 97 * pct / 100, 0.0
        for s in sorted(set(scores), reverse=True):
            n, k = int((scores == s).sum()), int(bad[scores == s].sum())
            caught += k * min(1.0, left / n)
            left = max(0.0, left - n)
        want = 100 * caught / bad.sum(), 100 * (bad.sum() - caught) / (97 * (100 - pct) / 100)
        assert np.allclose(found["a", pct], want) and np.allclose(found["b", pct], want)
    none = evaluate.refusal_outcomes(df.where("bad = 0"), "bad", "s", ["model"], (50,)).first()
    assert none["caught_pct"] is None and none["accepted_bad_rate"] == 0


def test_folds_are_dealt_in_the_order_of_the_split(spark, sf01):
    m = master.master(spark, sf01)
    folds = sampling.stratified_folds(m, "custid", "bad", 10, scoring.SPLIT_SEED, master.MASTER_COLUMNS)
    found = {tuple(r) for r in folds.groupBy("custid", "bad", "fold").count().collect()}
    want = duck(sf01).sql(f"""
        select custid, bad, fold, count(*) from (
          select *, 1 + (row_number() over (partition by bad order by {scoring._ORDER}) - 1) % 10 as fold
          from ({master.MASTER_SQL}) where bad is not null) group by all""").fetchall()
    assert found == set(want)


def test_fold_fits_equal_single_fits(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(600, 2)) * [1, 30]
    y = (rng.random(600) < 1 / (1 + np.exp(-(x @ [1.0, 0.02] - 0.5)))).astype(int)
    df = spark.createDataFrame([(float(a), float(b), int(c), n % 3 + 1) for n, ((a, b), c) in enumerate(zip(x, y))], "a double, b double, bad int, fold int")
    rows = df.select(F.col("bad").cast("double").alias("y"), "fold", F.array(F.lit(1.0), "a", "b").alias("x"))
    betas = logit.fold_fits(rows, 3)
    for fold in (1, 2, 3):
        fit = logit.logit_fit(df.where(F.col("fold") != fold), "bad", Design(["a", "b"], [], {}))
        assert np.allclose(betas[fold - 1], fit.estimates, rtol=1e-6)
        score = logit.fold_scores(rows, betas).where(F.col("fold") == fold).agg(F.sum("score")).first()[0]
        assert abs(score - df.where(F.col("fold") == fold).agg(F.sum(fit.score())).first()[0]) < 1e-6


def test_themes_cover_every_comment(spark, sf01):
    rows = themes.feedback_themes(spark, sf01).collect()
    assert sorted(r["theme"] for r in rows) == list(range(1, 11))
    assert all(len(set(r["terms"])) == 10 for r in rows)
    assert sum(r["n_comments"] for r in rows) == feedback_tokens(spark, sf01).select("line_no").distinct().count()


def test_themes_separate_distinct_vocabularies(spark):
    subjects = [["loan", "rate", "interest"], ["app", "login", "phone"]]
    comments = spark.createDataFrame([(n, subjects[n % 2] * (1 + n % 3)) for n in range(400)], "n int, words array<string>")
    placed, _ = themes.comment_themes(comments, 2)
    assert placed.select((F.col("n") % 2).alias("s"), "theme").distinct().count() == 2
