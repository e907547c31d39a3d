"""Unpenalised logistic regression with Wald tests and collinearity diagnostics.

The fit takes Newton steps; each one is a distributed aggregate of ``X'WX`` and
``X'(y - p)``, so only the p x p system reaches the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators.copies import COPIES, copies, copies_column
from creditlens.operators.features import Design
from creditlens.session import cut_lineage

# A fit on more rows starts from the coefficients of about so many of them.
START_ROWS = 500_000
START_SEED = 123


@dataclass
class LogitFit:
    design: Design
    intercept: float
    coefficients: list[float]
    std_errors: list[float]  # intercept first
    n_obs: int
    deviance: float
    null_deviance: float

    @property
    def terms(self) -> list[str]:
        return ["(Intercept)", *self.design.terms]

    @property
    def estimates(self) -> list[float]:
        return [self.intercept, *self.coefficients]

    def eta(self) -> Column:
        e = F.lit(self.intercept)
        for b, col in zip(self.coefficients, self.design.term_columns()):
            e = e + F.lit(b) * col
        return e

    def score(self) -> Column:
        """Fitted probability; NULL for incomplete rows or unseen levels."""
        p = F.lit(1.0) / (F.lit(1.0) + F.exp(-self.eta()))
        return F.when(self.design.complete() & self.design.seen(), p)


def logit_fit(train: DataFrame, label: str, design: Design, max_iter: int = 25, tol: float = 1e-8) -> LogitFit:
    """Fit on rows complete in the model's columns (and the label)."""
    used = train.where(F.col(label).isNotNull() & design.complete())
    terms = F.array(F.lit(1.0), *design.term_columns()).alias("x")
    rows = used.select(F.col(label).cast("double").alias("y"), F.lit(0).alias("fold"), copies(used).alias(COPIES), terms)
    beta, count = np.zeros(1 + len(design.terms)), rows.count()
    if count > START_ROWS:
        # Most steps need a part of the rows only; the last ones take all, so the fit is that of all rows.
        newton_fit(cut_lineage(rows.sample(START_ROWS / count, seed=START_SEED)), beta, np.arange(len(beta)), max_iter, tol)
    covariance = newton_fit(rows, beta, np.arange(len(beta)), max_iter, tol)
    fit = LogitFit(design, float(beta[0]), [float(b) for b in beta[1:]], [float(e) for e in np.sqrt(np.diag(covariance))], 0, 0.0, 0.0)
    eta, bad, times = fit.eta(), F.col(label).cast("double"), copies(used)
    # log(1 + exp(eta)) without overflow.
    lost = F.greatest(eta, F.lit(0.0)) + F.log1p(F.exp(-F.abs(eta))) - bad * eta
    n, n_bad, deviance = used.agg(F.sum(times), F.sum(times * bad), F.sum(2 * times * lost)).first()
    fit.n_obs, fit.deviance = int(n), float(deviance)
    fit.null_deviance = -2 * sum(k * math.log(k / n) for k in (n_bad, n - n_bad) if k > 0)
    return fit


def newton_sums(rows: DataFrame, betas: np.ndarray) -> np.ndarray:
    """Per fit, ``X'WX`` and beside it ``X'(y - p)`` at its coefficients, over the rows (``y, fold, x``)
    outside the fold of its number: one pass over the rows for all fits. A row counts as often as
    its ``copies`` says, if there is such a column."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((*betas.shape, betas.shape[1] + 1))
        for batch in batches:
            x = batch["x"].flatten().to_numpy().reshape(-1, betas.shape[1])
            y, fold = batch["y"].to_numpy(), batch["fold"].to_numpy()
            times = batch[COPIES].to_numpy() if COPIES in batch.schema.names else np.ones(len(y))
            for n, beta in enumerate(betas):
                use = fold != n + 1
                own = x[use]
                p = 1 / (1 + np.exp(-np.clip(own @ beta, -500, 500)))
                total[n] += (own * times[use, None]).T @ np.column_stack((own * (p * (1 - p))[:, None], y[use] - p))
        places = np.arange(total.size)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total.ravel())], ["place", "part"])

    parts = rows.mapInArrow(sums, "place bigint, part double").groupBy("place").agg(F.sum("part").alias("part"))
    # A few hundred numbers: terms squared for each fit.
    return np.array([row["part"] for row in sorted(parts.collect())]).reshape(*betas.shape, -1)


def newton_fit(rows: DataFrame, beta: np.ndarray, own: np.ndarray, max_iter: int, tol: float) -> np.ndarray:
    """Move the coefficients at the places ``own`` of ``beta`` to their best fit, and return their covariance.

    Each step is one pass over the rows (see :func:`newton_sums`).
    """
    for _ in range(max_iter):
        total = newton_sums(rows, beta[None])[0][own]
        scale = np.sqrt(np.maximum(np.diag(total[:, own]), 1e-300))
        covariance = np.linalg.pinv(total[:, own] / np.outer(scale, scale), hermitian=True) / np.outer(scale, scale)
        step = covariance @ total[:, -1]
        beta[own] += step
        if np.abs(step * scale).max() <= tol * max(1.0, np.abs(beta[own] * scale).max()):
            break
    return covariance


def fold_fits(rows: DataFrame, n_folds: int, max_iter: int = 25, tol: float = 1e-8) -> np.ndarray:
    """Coefficients of one fit per fold, each on the rows (``y, fold, x``) of all other folds.

    ``x`` lists the terms, the intercept's 1 included. All fits take their Newton steps together:
    each step is one pass over the rows, whose sums per fit are added up by Spark.
    """
    width = rows.select(F.size("x")).first()
    betas = np.zeros((n_folds, width[0] if width else 0))
    for _ in range(max_iter if width else 0):
        total = newton_sums(rows, betas)
        steps = np.array([np.linalg.lstsq(t[:, :-1], t[:, -1], rcond=None)[0] for t in total])
        betas = betas + steps
        if np.abs(steps).max() <= tol * max(1.0, np.abs(betas).max()):
            break
    return betas


def chi_squared_tail(value: float, df: int) -> float:
    """The chance that a chi-squared variable with ``df`` degrees of freedom exceeds ``value``."""
    half = max(value, 0.0) / 2
    chance, start = (math.exp(-half), 2) if df % 2 == 0 else (math.erfc(math.sqrt(half)), 1)
    for n in range(start, df, 2):
        chance += math.exp(n / 2 * math.log(half) - half - math.lgamma(n / 2 + 1)) if half else 0.0
    return chance


def backward_elimination(
    rows: DataFrame, groups: dict[str, list[int]], limit: float = 0.05, max_iter: int = 25, tol: float = 1e-8
) -> dict[str, tuple[int | None, int, float]]:
    """Remove the least significant predictor, fit again, and stop when none has a p-value above ``limit``.

    ``rows`` are ``y, x`` with the intercept's 1 first in ``x``; ``groups`` gives each predictor's
    places in ``x``. Per predictor: the fit after which it was removed (from 1, None if it stays), its
    coefficients, and the Wald statistic of all of them together in its last fit. A removed
    coefficient stays 0, so all fits read the same rows; each starts where the last one would be
    without the removed predictor and needs few passes.
    """
    rows = rows.withColumn("fold", F.lit(0))
    kept, found = dict(groups), {}
    beta = np.zeros(1 + sum(map(len, groups.values())))
    while kept:
        own = np.array([0, *(place for places in kept.values() for place in places)])
        covariance = newton_fit(rows, beta, own, max_iter, tol)
        chances = {}
        for name, places in kept.items():
            at = np.flatnonzero(np.isin(own, places))
            wald = float(beta[own[at]] @ np.linalg.pinv(covariance[np.ix_(at, at)], hermitian=True) @ beta[own[at]])
            found[name] = (None, len(places), wald)
            chances[name] = chi_squared_tail(wald, len(places))
        worst = max(kept, key=chances.get)
        if chances[worst] <= limit:
            break
        found[worst] = (len(groups) - len(kept) + 1, *found[worst][1:])
        at = np.flatnonzero(np.isin(own, kept.pop(worst)))
        beta[own] -= covariance[:, at] @ np.linalg.pinv(covariance[np.ix_(at, at)], hermitian=True) @ beta[own[at]]
        beta[own[at]] = 0.0
    return found


def fold_scores(rows: DataFrame, betas: np.ndarray) -> DataFrame:
    """``y, fold, score``: each row's probability under the fit that did not use its fold."""
    fits = F.array(*[F.array(*[F.lit(float(b)) for b in beta]) for beta in betas])
    products = F.zip_with("x", F.get(fits, F.col("fold") - 1), lambda x, b: x * b)
    eta = F.aggregate(products, F.lit(0.0), lambda total, part: total + part)
    return rows.select("y", "fold", *copies_column(rows), (1 / (1 + F.exp(-eta))).alias("score"))


def coefficient_table(spark: SparkSession, fit: LogitFit, model_id: int) -> DataFrame:
    """``model, term, estimate, std_error, z, p_value`` (two-sided normal p-values)."""
    rows = []
    for term, b, se in zip(fit.terms, fit.estimates, fit.std_errors):
        z = b / se if se and se > 0 else None
        p = math.erfc(abs(z) / math.sqrt(2)) if z is not None else None
        rows.append((model_id, term, b, se, z, p))
    return spark.createDataFrame(
        rows, "model int, term string, estimate double, std_error double, z double, p_value double"
    )


def fit_stats_row(fit: LogitFit, model_id: int) -> tuple:
    k = len(fit.terms)
    return (
        model_id, fit.n_obs, fit.null_deviance, fit.deviance, fit.n_obs - 1, fit.n_obs - k,
        fit.deviance + 2 * k,
    )


FIT_STATS_SCHEMA = (
    "model int, n_obs bigint, null_deviance double, deviance double, df_null bigint, "
    "df_residual bigint, aic double"
)


def covariance(train: DataFrame, label: str, fit: LogitFit) -> np.ndarray:
    """Inverse of ``X'WX`` at the fitted coefficients, W = p(1 - p); intercept first."""
    rows = train.where(F.col(label).isNotNull() & fit.design.complete())
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-fit.eta()))
    w = p * (1 - p) * copies(rows)
    xs = [F.lit(1.0)] + fit.design.term_columns()
    k = len(xs)
    aggs = [F.sum(w * xs[i] * xs[j]).alias(f"s{i}_{j}") for i in range(k) for j in range(i, k)]
    r = rows.agg(*aggs).collect()[0]
    m = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            m[i, j] = m[j, i] = r[f"s{i}_{j}"]
    return np.linalg.inv(m)


def _correlation_without_intercept(cov: np.ndarray) -> np.ndarray:
    c = cov[1:, 1:]
    d = np.sqrt(np.diag(c))
    return c / np.outer(d, d)


def vif(cov: np.ndarray, fit: LogitFit) -> list[tuple[str, float]]:
    """Variance inflation per single-coefficient term: diagonal of the inverse correlation."""
    r = _correlation_without_intercept(cov)
    inv = np.linalg.inv(r)
    return [(t, float(inv[i, i])) for i, t in enumerate(fit.design.terms)]


def gvif(cov: np.ndarray, fit: LogitFit) -> list[tuple[str, float, int, float]]:
    """Generalised VIF per model column: det(R_term) det(R_rest) / det(R)."""
    r = _correlation_without_intercept(cov)
    det_all = np.linalg.det(r)
    out = []
    n = r.shape[0]
    for col, idx in fit.design.term_groups().items():
        if not idx:
            continue
        rest = [i for i in range(n) if i not in idx]
        d_term = np.linalg.det(r[np.ix_(idx, idx)])
        d_rest = np.linalg.det(r[np.ix_(rest, rest)]) if rest else 1.0
        g = float(d_term * d_rest / det_all)
        df = len(idx)
        out.append((col, g, df, g ** (1.0 / (2 * df))))
    return out
