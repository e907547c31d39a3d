"""Hand-computed cases for the operators' definitions, on small rows built here."""

import math

import numpy as np
from pyspark.sql import functions as F

from creditlens.functions import text as rx
from creditlens.functions.rates import pct_half_even
from creditlens.operators import evaluate, ordered, prepare, profile, sampling, segments, text
from creditlens.operators.features import learn_levels
from creditlens.operators.logit import covariance, logit_fit, vif


def test_half_even_percentages_from_integers(spark):
    df = spark.createDataFrame([(1, 32), (1, 3), (2, 3), (0, 0), (1, 8)], "a long, b long")
    got = [r[0] for r in df.select(pct_half_even(F.col("a"), F.col("b"))).collect()]
    assert got == [3.12, 33.33, 66.67, None, 12.5]


def test_null_keys_dedup_as_one_key(spark):
    df = spark.createDataFrame(
        [(1, 1, "a"), (2, 1, "b"), (3, 1, "c"), (4, 2, "d"), (5, None, "e"), (6, None, "f")],
        "row_ord long, custid long, v string",
    )
    assert profile.duplicate_key_count(df, "custid").collect()[0][0] == 3
    first = prepare.dedup_keep_first(df, "custid", "row_ord").select("row_ord").collect()
    assert sorted(r[0] for r in first) == [1, 4, 5]


def test_code_filters_keep_null_only_for_vehicle(spark):
    df = spark.createDataFrame([(None, 1), (1, None), (11, 1), (1, 11), (2, 2)], "veh int, selfemp int")
    out = prepare.drop_invalid_codes(df, {"veh": (11, 22), "selfemp": (11,)}, keep_null=["veh"])
    assert sorted(out.collect(), key=str) == sorted([(None, 1), (2, 2)], key=str)


def test_rows_without_a_key_match_each_other_in_many_parts(spark):
    first = spark.createDataFrame([(None, "a"), (1, "b"), (2, "c")], "k long, x string")
    infos = spark.createDataFrame([(None, i) for i in range(200)] + [(1, 7)], "k long, y int")
    profiles = spark.createDataFrame([(None, i) for i in range(3)] + [(1, 8), (1, 9)], "k long, z int")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold"), spark.conf.get("spark.sql.adaptive.enabled")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        rows = prepare.merge_on_key(first, [infos, profiles], "k").withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before[0])
        spark.conf.set("spark.sql.adaptive.enabled", before[1])
    want = [(None, "a", y, z) for y in range(200) for z in range(3)] + [(1, "b", 7, 8), (1, "b", 7, 9)]
    assert sorted((r[:4] for r in rows), key=str) == sorted(want, key=str)
    assert len({r["task"] for r in rows if r["k"] is None}) > 3


def test_decoding_keeps_unmapped_codes_and_nulls(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (None,)], "ms int")
    got = [r[0] for r in prepare.decode_categories(df, {"ms": ("Single", "Married")}).collect()]
    assert got == ["Single", "Married", "3", None]


def test_debt_bands(spark):
    df = spark.createDataFrame([(9.99,), (10.0,), (19.99,), (20.0,), (None,)], "debtinc double")
    got = [r[1] for r in prepare.bin_numeric(df, "debtinc", (10.0, 20.0), ("Low", "Medium", "High"), "b").collect()]
    assert got == ["Low", "Medium", "Medium", "High", None]


def test_rate_with_null_label(spark):
    df = spark.createDataFrame([(1,), (0,), (None,)], "bad int")
    one = segments.bad_rate_overall(df).collect()[0]
    assert one["n_bad"] is None and one["bad_rate"] is None
    grid = segments.bad_rate_overall(df, skip_null_labels=True).collect()[0]
    assert grid["bad_rate"] == 33.33


def test_box_stats_whiskers_and_outliers(spark):
    df = spark.createDataFrame([(float(x),) for x in (1, 2, 3, 4, 5, 100)], "x double")
    r = segments.box_stats(df, ["x"]).collect()[0]
    assert (r["q1"], r["median"], r["q3"]) == (2.25, 3.5, 4.75)
    assert (r["whisker_lo"], r["whisker_hi"], r["n_outliers"]) == (1.0, 5.0, 1)


def test_split_takes_the_ceiling_per_class(spark):
    rows = [(i, 0) for i in range(11)] + [(100 + i, 1) for i in range(6)]
    df = spark.createDataFrame(rows, "custid long, bad int")
    out = sampling.stratified_split(df, "custid", "bad", 0.8, 123, [])
    counts = {(r["bad"], r["split"]): r["count"] for r in out.groupBy("bad", "split").count().collect()}
    assert counts[(0, "train")] == 9 and counts[(1, "train")] == 5
    assert out.count() == 17


def _scored(spark, good, bad):
    rows = [(0, float(s)) for s in good] + [(1, float(s)) for s in bad]
    return spark.createDataFrame(rows, "bad int, score double")


def test_roc_auc_and_best_threshold(spark):
    df = _scored(spark, [0.1, 0.2, 0.4, 0.6], [0.4, 0.7, 0.9])
    assert abs(evaluate.roc_auc(df, "bad", "score").collect()[0]["auc"] - 0.875) < 1e-12
    best = evaluate.best_threshold(evaluate.roc_points(df, "bad", "score")).collect()[0]
    assert abs(best["threshold"] - 0.65) < 1e-12
    m = evaluate.classification_metrics(
        evaluate.confusion_counts(evaluate.classify(df, "score", best["threshold"]), "bad", "prediction")
    ).collect()[0]
    assert (m["accuracy"], m["sensitivity"], m["specificity"]) == (85.71, 66.67, 100.0)


def test_tied_best_thresholds_take_the_lowest(spark):
    df = _scored(spark, [0.1, 0.5], [0.3, 0.7])
    assert evaluate.roc_auc(df, "bad", "score").collect()[0]["auc"] == 0.75
    best = evaluate.best_threshold(evaluate.roc_points(df, "bad", "score")).collect()[0]
    assert abs(best["threshold"] - 0.2) < 1e-12


def test_best_threshold_is_exact_for_very_large_counts(spark):
    # Points made up for the test: the first two are equally far from the corner, the third
    # is farther by one row in 10^11.
    n = 10**11
    rows = [(0.7, n - 3, 4, n - 4, 3), (0.2, n - 4, 3, n - 3, 4), (0.1, n - 4, 4, n - 4, 4)]
    far = [(t, tp - n // 2, fp + n // 2, tn - n // 2, fn + n // 2) for t, tp, fp, tn, fn in rows]
    for points in (rows, far):
        df = spark.createDataFrame(points, "threshold double, tp long, fp long, tn long, fn long")
        df = df.selectExpr("*", "tp / (tp + fn) as sensitivity", "tn / (tn + fp) as specificity")
        assert evaluate.best_threshold(df).first()["threshold"] == 0.2


def test_auc_survives_increasing_transform(spark):
    rng = np.random.default_rng(7)
    rows = [(int(b), float(s)) for b, s in zip(rng.integers(0, 2, 400), rng.normal(size=400))]
    df = spark.createDataFrame(rows, "bad int, score double")
    a = evaluate.roc_auc(df, "bad", "score").collect()[0]["auc"]
    b = evaluate.roc_auc(df.withColumn("score", F.exp(3 * F.col("score"))), "bad", "score").collect()[0]["auc"]
    assert abs(a - b) < 1e-12
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert abs(a - brute) < 1e-12


def test_logit_closed_form(spark):
    rows = [(0.0, 1 if i < 2 else 0) for i in range(10)] + [(1.0, 1 if i < 6 else 0) for i in range(10)]
    df = spark.createDataFrame(rows, "x double, bad int")
    fit = logit_fit(df, "bad", learn_levels(df, ["x"], [], {}))
    assert abs(fit.intercept - math.log(2 / 8)) < 1e-6
    assert abs(fit.coefficients[0] - (math.log(6 / 4) - math.log(2 / 8))) < 1e-6
    assert abs(fit.std_errors[0] - 0.790569) < 1e-5 and abs(fit.std_errors[1] - 1.020621) < 1e-5
    assert abs(fit.deviance + 4 - 27.468282) < 1e-5


def test_vif_of_correlated_slopes(spark):
    rng = np.random.default_rng(1)
    x1 = rng.normal(size=500)
    x2 = 0.6 * x1 + 0.8 * rng.normal(size=500)
    y = (rng.random(500) < 1 / (1 + np.exp(-(0.5 * x1 - 0.5 * x2)))).astype(int)
    df = spark.createDataFrame([(float(a), float(b), int(c)) for a, b, c in zip(x1, x2, y)], "x1 double, x2 double, bad int")
    fit = logit_fit(df, "bad", learn_levels(df, ["x1", "x2"], [], {}))
    v = dict(vif(covariance(df, "bad", fit), fit))
    assert abs(v["x1"] - v["x2"]) < 1e-9 and v["x1"] >= 1


def test_text_cleaning_fuses_words_across_punctuation(spark):
    df = spark.createDataFrame([("fee.Low no-fuss",)], "t string")
    got = df.select(text.clean_text(F.col("t"), [], [])).collect()[0][0]
    assert got == "feelow nofuss"


def test_contractions_need_whole_words_and_ascii_apostrophes(spark):
    # Sentences made up for the test.
    df = spark.createDataFrame([("Don't go; I don’t know. xdon't",)], "t string")
    got = df.select(text.expand_contractions(F.col("t"), [("don't", "do not")])).collect()[0][0]
    assert got == "do not go; I don’t know. xdon't"


# Lines made up for the test: mixed case, digits glued to words, curly
# apostrophes, non-breaking spaces, accents, emoji, blanks and a NULL.
_ODD_LINES = [
    "CAN'T stop, won't STOP: can't2 2can't i'm I'M o'clock",
    "Y'all\u00a0can't\u2019t; ma'am's can'tt 'can't' \"won't\"",
    "the a an café the-end the_end thé a b  a-b don't dont",
    "\U0001F600can't\U0001F600 ",
    "",
    "   ",
    None,
]


def test_run_lookups_equal_one_regex_per_entry(spark):
    df = spark.createDataFrame([(s,) for s in _ODD_LINES], "t string")
    pairs = [("can't", "cannot"), ("won't", "will not"), ("i'm", "i am"), ("y'all", "you all"),
             ("o'clock", "of the clock"), ("ma'am", "madam")]
    got = df.select(text.expand_contractions(F.col("t"), pairs)).collect()
    one_by_one = F.col("t")
    for short, long in pairs:
        whole = rx.CONTRACTION_EDGE_BEFORE + "(?i:" + short + ")" + rx.CONTRACTION_EDGE_AFTER
        one_by_one = F.regexp_replace(one_by_one, whole, long)
    assert got == df.select(one_by_one).collect()
    words = ["the", "a", "an", "café", "b", "don't", "a b", "end"]
    got = df.select(text.remove_words(F.col("t"), words)).collect()
    want = df.select(F.regexp_replace("t", rx.whole_words_pattern(words), "")).collect()
    assert got == want


def test_contractions_with_other_characters_leave_the_rest_alone(spark):
    # Sentences made up for the test; the expansion of can't holds another contraction.
    df = spark.createDataFrame([("I can't go W/O it, xw/o; a.k.a. can't/w/o",)], "t string")
    pairs = [("can't", "shan't not"), ("shan't", "shall not"), ("w/o", "without"), ("a.k.a.", "also")]
    got = df.select(text.expand_contractions(F.col("t"), pairs)).collect()[0][0]
    assert got == "I shan't not go without it, xw/o; also shan't not/without"


def test_exact_quantiles_match_linear_interpolation(spark):
    # Groups made up for the test: ties, a NULL group key, one-row and
    # two-row groups, negative values and a wide spread.
    rng = np.random.default_rng(7)
    groups = {
        "ties": list(rng.integers(0, 5, 400).astype(float)),
        None: list(rng.normal(0, 1, 333)),
        "one": [4.5],
        "two": [-1.0, 3.0],
        "wide": list(rng.exponential(50, 1000)) + [1e9, -1e9],
    }
    rows = [(g, float(v)) for g, vals in groups.items() for v in vals]
    df = spark.createDataFrame(rows, "g string, v double")
    hist = df.groupBy("g", "v").agg(F.count("*").alias("c"))
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = {r["g"]: r["q"] for r in ordered.exact_quantiles(hist, ["g"], "v", "c", probs).collect()}
    assert set(got) == set(groups)
    for g, vals in groups.items():
        want = np.percentile(np.array(vals), [100 * p for p in probs])
        assert np.allclose(got[g], want, rtol=1e-12, atol=1e-9), g
    whole = ordered.exact_quantiles(hist, [], "v", "c", [0.5]).collect()
    assert np.isclose(whole[0]["q"][0], np.median([v for _, v in rows]))


def test_two_level_search_counts_like_a_full_scan(spark):
    rng = np.random.default_rng(11)
    rows = []
    for n in (0, 1, 63, 64, 65, 128, 200, 4095):
        cuts = sorted(set(np.round(rng.normal(0, 10, n), 3).tolist()))
        probes = list(rng.normal(0, 12, 30)) + cuts[:5] + cuts[-5:] + [-1e9, 1e9]
        rows += [(cuts, float(x)) for x in probes]
    df = spark.createDataFrame(rows, "cuts array<double>, x double")
    got = df.select(
        ordered.count_below(F.col("cuts"), ordered.coarse_cuts(F.col("cuts")), F.col("x")).alias("n"),
        F.size(F.filter("cuts", lambda c: c < F.col("x"))).alias("want"),
    ).collect()
    assert all(r["n"] == r["want"] for r in got)


def test_top_with_ties(spark):
    df = spark.createDataFrame([("a", 9), ("b", 7), ("c", 7), ("d", 6), ("e", 5)], "word string, n long")
    assert sorted(r[0] for r in text.top_with_ties(df, 2).collect()) == ["a", "b", "c"]


def test_emotion_counts_distinct_words_once(spark):
    from creditlens.operators import sentiment

    lines = spark.createDataFrame([(1, "not glad glad"), (2, "")], "line_no long, text string")
    lex = spark.createDataFrame([("glad", "joy"), ("glad", "positive")], "word string, sentiment string")
    out = sentiment.with_emotions(lines, "text", lex)
    assert "Exchange" not in out._jdf.queryExecution().executedPlan().toString()
    r = {x["line_no"]: x for x in out.collect()}
    assert r[1]["joy"] == 1 and r[1]["positive"] == 1 and r[1]["anger"] == 0
    assert all(r[2][s] == 0 for s in sentiment.SENTIMENTS)


def test_csv_round_trip_with_spaced_headers(spark):
    import os
    import tempfile

    from creditlens.sources import read_csv_table

    folder = os.path.join(tempfile.mkdtemp(prefix="csv-"), "table")
    df = spark.createDataFrame(
        [(1, 10, "a"), (2, None, " b "), (3, 30, None)], "`Row Ord` long, `Cust ID` long, Note string"
    )
    df.write.option("header", True).option("nullValue", "NA").csv(folder)
    back = prepare.normalize_column_names(read_csv_table(spark, folder))
    assert back.columns == ["row_ord", "cust_id", "note"]
    rows = sorted(tuple(r) for r in back.collect())
    assert rows == [(1, 10, "a"), (2, None, "b"), (3, 30, None)]


def test_text_lines_keep_blank_lines(spark):
    import os
    import tempfile

    from creditlens.sources import read_text_lines

    folder = tempfile.mkdtemp(prefix="text-")
    path = os.path.join(folder, "lines.txt")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("first line\n\n   \nlast")
    got = [r[0] for r in read_text_lines(spark, path).collect()]
    assert got == ["first line", "", "   ", "last"]


def test_name_collisions_raise(spark):
    import pytest

    df = spark.createDataFrame([(1, 2)], "`A b` int, `a_b` int")
    with pytest.raises(ValueError):
        prepare.normalize_column_names(df)


def test_holdout_complement_is_the_test_split(spark):
    rows = [(i, i % 3 == 0 and 1 or 0) for i in range(60)]
    df = spark.createDataFrame(rows, "custid long, bad int")
    split = sampling.stratified_split(df, "custid", "bad", 0.8, 123, [])
    train = split.where(F.col("split") == "train")
    rest = sampling.holdout_complement(df, train, "custid")
    want = sorted(r[0] for r in split.where(F.col("split") == "test").select("custid").collect())
    assert sorted(r[0] for r in rest.select("custid").collect()) == want


def test_spread_only_splits_narrow_inputs(spark):
    from creditlens.session import spread

    cores = spark.sparkContext.defaultParallelism
    one = spark.range(0, 1000, numPartitions=1)
    wide = spark.range(0, 1000, numPartitions=cores + 1)
    assert spread(one).rdd.getNumPartitions() == cores
    assert spread(wide).rdd.getNumPartitions() == cores + 1
    assert sorted(r[0] for r in spread(one).collect()) == list(range(1000))
