"""Tables that hold equal rows once give what the rows themselves give."""

import pytest
from pyspark.sql import functions as F

from creditlens.operators import bayes, evaluate, logit, prepare, sampling, segments, tree
from creditlens.operators.copies import COPIES, expanded
from creditlens.operators.features import Design
from creditlens.plans.master import load_extracts
from creditlens.session import METHOD_BYTES
from tests.conftest import normalise


@pytest.fixture(scope="module")
def counted(spark):
    # Customers made up for the test; those without an id stand for many rows.
    rows = [(n, float(n * 7 % 31), "ab"[n % 2], int(n * 7 % 31 > n % 40), 1) for n in range(120)]
    rows += [(None, 3.5, "a", 0, 97), (None, 3.5, "b", 0, 41), (None, 8.0, "a", 1, 203), (None, None, "a", 1, 5)]
    return spark.createDataFrame(rows, "id bigint, x double, c string, bad int, copies bigint").cache()


def test_rows_without_a_key_are_joined_once(spark):
    first = spark.createDataFrame([(None, 1), (5, 2)], "k bigint, a int")
    infos = spark.createDataFrame([(None, n % 3) for n in range(300)] + [(5, 9), (5, 9)], "k bigint, b int")
    profiles = spark.createDataFrame([(None, n % 2) for n in range(200)] + [(5, 4)], "k bigint, d int")
    once = prepare.merge_on_key(first, [infos, profiles], "k", counted=True)
    assert once.count() == 3 * 2 + 2
    assert once.agg(F.sum(COPIES)).first()[0] == 300 * 200 + 2
    every = prepare.merge_on_key(first, [infos, profiles], "k").groupBy("k", "a", "b", "d").count()
    assert normalise(expanded(once).groupBy("k", "a", "b", "d").count().collect()) == normalise(every.collect())


@pytest.mark.parametrize("p", [0.2, 0.5, 0.8])
def test_split_and_folds_deal_copies_as_rows(counted, p):
    order = ["bad", "x", "c"]
    for deal in (
        lambda df: sampling.stratified_split(df, "id", "bad", p, 123, order),
        lambda df: sampling.stratified_folds(df, "id", "bad", 7, 123, order),
    ):
        assert normalise(expanded(deal(counted)).collect()) == normalise(deal(expanded(counted)).collect())


def test_a_split_runs_its_input_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = spark.range(200).selectExpr("id", "cast(id % 2 as int) AS bad").mapInArrow(count, "id bigint, bad int")
    split = sampling.stratified_split(rows, "id", "bad", 0.8, 123, [])
    assert [split.where(f"split = '{name}'").count() for name in ("train", "test")] == [160, 40]
    assert seen.value == 200


def test_operators_count_copies(counted):
    every = expanded(counted)
    for job in (
        lambda df: segments.bad_rate_profile(df, ["c", "x"]),
        lambda df: segments.box_stats(df, ["x"], ["bad"]),
        lambda df: evaluate.roc_curve(df, "bad", "x"),
        lambda df: evaluate.roc_auc(df, "bad", "x", ["c"]),
        lambda df: evaluate.roc_auc_approx(df, "bad", "x", ["c"]),
        lambda df: tree.class_prior_weights(df, "bad"),
        lambda df: bayes.naive_bayes_fit(df, "bad", ["x"], ["c"]).table(df.sparkSession),
        lambda df: sampling.bounded_sample(df, "bad", 100, 5),
    ):
        assert normalise(job(counted).collect()) == normalise(job(every).collect())


def test_a_logistic_fit_counts_copies(counted):
    fits = [logit.logit_fit(df, "bad", Design(["x"], [], {})) for df in (counted, expanded(counted))]
    one, other = ([f.n_obs, f.deviance, f.null_deviance, *f.estimates, *f.std_errors] for f in fits)
    assert one == pytest.approx(other, rel=1e-6)


def test_a_fit_that_starts_from_a_part_of_the_rows_is_that_of_all_rows(spark, monkeypatch):
    rows = spark.range(4000).selectExpr("cast(id % 37 as double) as x", "cast(pmod(hash(id), 50) < id % 37 as int) as bad")
    design = Design(["x"], [], {})
    whole = logit.logit_fit(rows, "bad", design)
    monkeypatch.setattr(logit, "START_ROWS", 500)
    passes, sums = [], logit.newton_sums
    monkeypatch.setattr(logit, "newton_sums", lambda part, betas: passes.append(part.count()) or sums(part, betas))
    found = logit.logit_fit(rows, "bad", design)
    assert found.estimates == pytest.approx(whole.estimates, rel=1e-7)
    assert found.std_errors == pytest.approx(whole.std_errors, rel=1e-6)
    assert found.n_obs == 4000 and passes[-1] == 4000 and passes.count(4000) <= 4


def test_long_expressions_are_cut_into_methods_that_the_jvm_compiles(spark, odd):
    before = spark.conf.get(METHOD_BYTES, None)
    try:
        spark.conf.unset(METHOD_BYTES)
        load_extracts(spark, odd)
        assert spark.conf.get(METHOD_BYTES) == "8000"
        spark.conf.set(METHOD_BYTES, 9000)
        load_extracts(spark, odd)
        assert spark.conf.get(METHOD_BYTES) == "9000"
    finally:
        spark.conf.set(METHOD_BYTES, before) if before else spark.conf.unset(METHOD_BYTES)


def test_approximate_auc_does_not_repeat_rows(spark):
    # Customers made up for the test; one of them stands for more rows than could be written out.
    rows = [(n % 2, float(n % 37), 1 + n % 5) for n in range(200)] + [(0, 11.0, 10**12)]
    scored = spark.createDataFrame(rows, "bad int, x double, copies bigint")
    exact = evaluate.roc_auc(scored, "bad", "x").first()
    assert evaluate.roc_auc_approx(scored, "bad", "x").first() == exact
