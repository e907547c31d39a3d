"""Model jobs: reference SQL where the result is fixed, an independent fit or invariants otherwise."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from creditlens.plans import bayes, models
from tests.conftest import assert_same, duck

SQL_CASES = [
    (models.model2_design_matrix, models.MODEL2_DESIGN_MATRIX_SQL),
    (bayes.naive_bayes_parameters, bayes.NAIVE_BAYES_PARAMETERS_SQL),
    (bayes.naive_bayes_scores, bayes.NAIVE_BAYES_SCORES_SQL),
    (bayes.naive_bayes_roc_curve, bayes.NAIVE_BAYES_ROC_CURVE_SQL),
    (bayes.naive_bayes_holdout_evaluation, bayes.NAIVE_BAYES_HOLDOUT_EVALUATION_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_reference_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), duck(sf01), sql)


def _numpy_logit(x, y, iters=50):
    X = np.column_stack([np.ones(len(x)), x])
    b = np.zeros(X.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-X @ b))
        w = p * (1 - p)
        b = b + np.linalg.solve(X.T @ (X * w[:, None]), X.T @ (y - p))
    p = 1 / (1 + np.exp(-X @ b))
    cov = np.linalg.inv(X.T @ (X * (p * (1 - p))[:, None]))
    return b, np.sqrt(np.diag(cov))


def _design_by_hand(rows, model):
    """Numbers as they are, and a column of 0 and 1 for each level but the baseline."""
    numeric, categorical = models.LOGIT_MODELS[model]
    columns = {c: rows[c].to_numpy(float) for c in numeric}
    for c in categorical:
        columns |= {f"{c}{level}": (rows[c] == level).to_numpy(float) for level in sorted(rows[c].unique()) if level != models.BASELINES[c]}
    return columns


def test_logit_reports_match_an_independent_fit(spark, sf01):
    coefficients = {(r["model"], r["term"]): r for r in models.logit_coefficients(spark, sf01).collect()}
    stats = {r["model"]: r for r in models.logit_fit_stats(spark, sf01).collect()}
    split = models.split_table(spark, sf01).toPandas()
    for model, (numeric, categorical) in models.LOGIT_MODELS.items():
        rows = split[split["split"] == "train"].dropna(subset=[*numeric, *categorical])
        columns, y = _design_by_hand(rows, model), rows["bad"].to_numpy(float)
        x = np.column_stack(list(columns.values()))
        b, se = _numpy_logit(x, y)
        own = [coefficients[model, term] for term in ["(Intercept)", *columns]]
        assert np.allclose([r["estimate"] for r in own], b, rtol=1e-5, atol=1e-8)
        assert np.allclose([r["std_error"] for r in own], se, rtol=1e-4)
        assert np.allclose([r["z"] for r in own], b / se, rtol=1e-4, atol=1e-6)
        p = 1 / (1 + np.exp(-(b[0] + x @ b[1:])))
        deviance = -2 * np.sum(y * np.log(p) + (1 - y) * np.log(1 - p))
        null = -2 * (y.sum() * np.log(y.mean()) + (1 - y).sum() * np.log(1 - y.mean()))
        r = stats[model]
        assert (r["n_obs"], r["df_null"], r["df_residual"]) == (len(y), len(y) - 1, len(y) - len(b))
        assert np.allclose([r["deviance"], r["null_deviance"], r["aic"]], [deviance, null, deviance + 2 * len(b)], rtol=1e-7)


@pytest.mark.parametrize("job,model", [(models.logit_vif, 3), (models.logit_gvif, 2)], ids=["vif", "gvif"])
def test_inflation_factors_match_an_independent_fit(spark, sf01, job, model):
    numeric, categorical = models.LOGIT_MODELS[model]
    split = models.split_table(spark, sf01).toPandas()
    rows = split[split["split"] == "train"].dropna(subset=[*numeric, *categorical])
    columns = _design_by_hand(rows, model)
    x = np.column_stack([np.ones(len(rows)), *columns.values()])
    b, _ = _numpy_logit(x[:, 1:], rows["bad"].to_numpy(float))
    p = 1 / (1 + np.exp(-x @ b))
    cov = np.linalg.inv(x.T @ (x * (p * (1 - p))[:, None]))[1:, 1:]
    r = cov / np.sqrt(np.outer(np.diag(cov), np.diag(cov)))
    found = {row["term"]: row for row in job(spark, sf01).collect()}
    assert set(found) == {*numeric, *categorical}
    for term, row in found.items():
        own = np.array([name.startswith(term) for name in columns])
        value = np.linalg.det(r[np.ix_(own, own)]) * np.linalg.det(r[np.ix_(~own, ~own)]) / np.linalg.det(r)
        assert np.isclose(row[1], value, rtol=1e-5)
        if model == 2:
            assert row["df"] == own.sum() and np.isclose(row["gvif_adj"], value ** (1 / (2 * own.sum())), rtol=1e-5)


def test_high_risk_customers_are_the_top_of_the_holdout(spark, sf01):
    from creditlens.operators import evaluate

    s = models.scores_for(models.split_table(spark, sf01), models=(3,))
    cut = evaluate.best_threshold(evaluate.roc_points(s.where("split = 'train'"), "bad", "score")).first()["threshold"]
    best = s.where("split = 'test'").toPandas().groupby("custid", dropna=False).score.max()
    want = sorted(((-v, k) for k, v in best.items() if v > cut))[:100]
    got = models.high_risk_customers(spark, sf01).orderBy("rank").collect()
    assert [(r["rank"], r["custid"]) for r in got] == [(i + 1, k) for i, (_, k) in enumerate(want)]


def test_spread_ranks_tie_on_equal_hundredths(spark):
    from creditlens.plans.risk import _spread

    df = spark.createDataFrame([(10.2, 12.5), (3.0, 5.3)], "low double, high double")
    assert df.select(_spread(F.col("low"), F.col("high"))).distinct().count() == 1


def test_auc_matches_brute_force_on_model_scores(spark, sf01):
    from creditlens.operators import evaluate

    split = models.split_table(spark, sf01)
    s = models.scores_for(split)
    auc = {(r["model"], r["split"]): r["auc"] for r in evaluate.roc_auc(s, "bad", "score", ["model", "split"]).collect()}
    p = s.where(F.col("score").isNotNull()).toPandas()
    for (m, sp), g in p.groupby(["model", "split"]):
        pos = g[g.bad == 1].score.values
        neg = np.sort(g[g.bad == 0].score.values)
        lo, hi = np.searchsorted(neg, pos, "left"), np.searchsorted(neg, pos, "right")
        assert abs(auc[(m, sp)] - (lo + 0.5 * (hi - lo)).sum() / (len(pos) * len(neg))) < 1e-12


def test_calibration_bins_match_brute_force(spark):
    # Scores and labels made up for the test: heavy ties, a NULL score and
    # a NULL label, which are left out.
    rng = np.random.default_rng(3)
    score = np.round(rng.uniform(0, 1, 500), 2)
    bad = (rng.uniform(0, 1, 500) < score).astype(int)
    rows = [(float(s), int(b)) for s, b in zip(score, bad)] + [(None, 1), (0.5, None)]
    df = spark.createDataFrame(rows, "score double, bad int")
    got = {r["bin"]: r for r in models.score_calibration(df, "bad", "score", 10).collect()}
    cuts = np.percentile(score, [10 * i for i in range(1, 10)])
    bins = 1 + (cuts[None, :] < score[:, None]).sum(axis=1)
    assert sum(r["n"] for r in got.values()) == 500
    for b in np.unique(bins):
        sel = bins == b
        r = got[int(b)]
        assert r["n"] == sel.sum() and r["n_bad"] == bad[sel].sum()
        assert abs(r["mean_score"] - score[sel].mean()) < 1e-12
        assert r["min_score"] == score[sel].min() and r["max_score"] == score[sel].max()


def test_logit_calibration_covers_the_holdout(spark, sf01):
    cal = models.logit_calibration(spark, sf01).collect()
    split = models.split_table(spark, sf01)
    s = models.scores_for(split, models=(3,)).where("split = 'test' and score is not null")
    assert sum(r["n"] for r in cal) == s.count()
    assert all(1 <= r["bin"] <= 10 for r in cal)
