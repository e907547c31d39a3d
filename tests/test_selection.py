"""Backward elimination of predictors against plain NumPy fits of every smaller model."""

import numpy as np
import pytest

from creditlens.operators.logit import backward_elimination, chi_squared_tail
from creditlens.operators.features import Design
from creditlens.plans import models


def plain_elimination(x, y, groups):
    kept, found = dict(groups), {}
    while kept:
        own = [0, *sum(kept.values(), [])]
        beta = np.zeros(len(own))
        for _ in range(40):
            p = 1 / (1 + np.exp(-x[:, own] @ beta))
            information = (x[:, own] * (p * (1 - p))[:, None]).T @ x[:, own]
            beta += np.linalg.solve(information, x[:, own].T @ (y - p))
        covariance = np.linalg.inv(information)
        for name, places in kept.items():
            at = [own.index(place) for place in places]
            found[name] = (None, len(at), beta[at] @ np.linalg.inv(covariance[np.ix_(at, at)]) @ beta[at])
        worst = max(kept, key=lambda name: chi_squared_tail(found[name][2], found[name][1]))
        if chi_squared_tail(found[worst][2], found[worst][1]) <= 0.05:
            break
        found[worst] = (len(groups) - len(kept) + 1, *found[worst][1:])
        del kept[worst]
    return found


def same(found, wanted):
    assert {c: test[:2] for c, test in found.items()} == {c: test[:2] for c, test in wanted.items()}
    assert all(np.isclose(found[c][2], wanted[c][2], rtol=1e-5, atol=1e-8) for c in wanted)


@pytest.mark.parametrize("value,df,chance", [(3.841459, 1, 0.05), (5.991465, 2, 0.05), (7.814728, 3, 0.05), (9.487729, 4, 0.05), (0, 3, 1), (0, 4, 1)])
def test_chi_squared_tail(value, df, chance):
    assert abs(chi_squared_tail(value, df) - chance) < 1e-6


def test_elimination_on_made_up_rows(spark):
    rng = np.random.default_rng(8)
    level = rng.integers(0, 3, 900)
    x = np.column_stack([np.ones(900), rng.normal(size=900), 1000 * rng.normal(size=900), level == 1, level == 2, rng.normal(size=900)])
    y = (rng.random(900) < 1 / (1 + np.exp(-(x[:, 1] + 1.5 * x[:, 3] - 1)))).astype(float)
    groups = {"a": [1], "wide": [2], "level": [3, 4], "noise": [5]}
    rows = spark.createDataFrame([(float(b), a.tolist()) for a, b in zip(x, y)], "y double, x array<double>")
    found = backward_elimination(rows, groups)
    same(found, plain_elimination(x, y, groups))
    assert found["a"][0] is None and found["level"][:2] == (None, 2)


def test_selection_from_the_full_model(spark, sf01):
    found = {r["variable"]: tuple(r)[1:] for r in models.logit_predictor_selection(spark, sf01).collect()}
    numeric, categorical = models.LOGIT_MODELS[1]
    rows = models.training_rows(models.split_table(spark, sf01)).where(Design(numeric, categorical, {}).complete()).toPandas()
    columns, groups = [np.ones(len(rows))], {}
    for c in numeric:
        groups[c] = [len(columns)]
        columns.append(rows[c].astype(float))
    for c in categorical:
        levels = sorted(set(rows[c]))[1:]
        if levels:
            groups[c] = list(range(len(columns), len(columns) + len(levels)))
            columns += [(rows[c] == level).astype(float) for level in levels]
    same(found, plain_elimination(np.column_stack(columns), rows["bad"].to_numpy(float), groups))
