"""Split and stand-in score evaluation against DuckDB reference queries."""

import pytest

from creditlens.plans import scoring
from tests.conftest import assert_same, duck

CASES = [
    (scoring.train_test_split, scoring.TRAIN_TEST_SPLIT_SQL),
    (scoring.debtinc_roc_curve, scoring.DEBTINC_ROC_CURVE_SQL),
    (scoring.debtinc_auc, scoring.DEBTINC_AUC_SQL),
    (scoring.debtinc_best_threshold, scoring.DEBTINC_BEST_THRESHOLD_SQL),
    (scoring.debtinc_confusion, scoring.DEBTINC_CONFUSION_SQL),
    (scoring.holdout_evaluation, scoring.HOLDOUT_EVALUATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_approx_auc_is_close(spark, sf01):
    exact = {r["split"]: r for r in scoring.debtinc_auc(spark, sf01).collect()}
    for r in scoring.debtinc_auc_approx(spark, sf01).collect():
        e = exact[r["split"]]
        assert (r["n_pos"], r["n_neg"]) == (e["n_pos"], e["n_neg"])
        assert 0 <= r["auc"] <= 1 and abs(r["auc"] - e["auc"]) <= 0.001
