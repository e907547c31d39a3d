"""Naive Bayes with Gaussian numeric and frequency-table categorical predictors.

Fitting is two grouped aggregates over the training rows (moments per class
and feature, counts per class and level); the resulting parameter table is
model-sized.  Scoring is a column expression: the sum of per-feature log
likelihoods for each class, so no Python runs per row.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators.copies import copies, copies_column, n_rows
from creditlens.session import small_table

# Stand-in for a zero likelihood or a zero standard deviation.
EPSILON = 0.001
PARAM_SCHEMA = (
    "bad int, feature string, level string, prior double, mean double, sd double, probability double"
)


@dataclass
class NaiveBayes:
    label: str
    numeric: list[str]
    categorical: list[str]
    params: list[tuple]  # rows of PARAM_SCHEMA

    @property
    def classes(self) -> list[int]:
        return sorted({r[0] for r in self.params})

    def table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.params, PARAM_SCHEMA)

    def log_weight(self, cls: int) -> Column:
        rows = [r for r in self.params if r[0] == cls]
        prior = rows[0][3]
        total = F.lit(math.log(prior))
        for f in self.numeric:
            r = next((r for r in rows if r[1] == f), None)
            if r is None or r[4] is None or r[5] is None:
                continue
            mean, sd = r[4], (r[5] if r[5] != 0 else EPSILON)
            x = F.col(f).cast("double")
            dens = F.exp(-0.5 * ((x - F.lit(mean)) / F.lit(sd)) ** 2) / F.lit(sd * math.sqrt(2 * math.pi))
            lik = F.when(dens == 0, F.lit(EPSILON)).otherwise(dens)
            total = total + F.when(x.isNotNull(), F.log(lik)).otherwise(F.lit(0.0))
        for f in self.categorical:
            expr = None
            x = F.col(f).cast("string")
            for r in rows:
                if r[1] != f or r[6] is None:
                    continue
                v = math.log(r[6] if r[6] > 0 else EPSILON)
                expr = F.when(x == r[2], F.lit(v)) if expr is None else expr.when(x == r[2], F.lit(v))
            if expr is not None:
                total = total + expr.otherwise(F.lit(0.0))
        return total

    def score(self) -> Column:
        """Posterior probability of class 1."""
        lw0, lw1 = self.log_weight(0), self.log_weight(1)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(lw0 - lw1))


def _moments(t: DataFrame, label: str, numeric: list[str]) -> list[tuple]:
    """Class, feature, mean and sample deviation. The second pass sums squares about the first
    one's means, since a row may stand for several; equal values deviate by exactly 0."""
    x = {c: F.col(c).cast("double") for c in numeric}
    first = [f for c in numeric for f in (F.min(x[c]), F.max(x[c]), n_rows(t, x[c].isNotNull()), F.sum(x[c] * copies(t)))]
    found = {}
    for row in t.groupBy(label).agg(*first).collect():
        for i, c in enumerate(numeric):
            low, high, n, total = row[1 + 4 * i : 5 + 4 * i]
            found[row[0], c] = (n, low if low == high else total / n)
    squares = []
    for c in numeric:
        mean = reduce(lambda e, k: e.when(F.col(label) == k[0], found[k][1]), [k for k in found if k[1] == c], F.when(F.lit(False), 0.0))
        squares.append(F.sum((x[c] - mean) * (x[c] - mean) * copies(t)))
    out = []
    for row in t.groupBy(label).agg(*squares).collect():
        for c, square in zip(numeric, row[1:], strict=True):
            n, mean = found[row[0], c]
            out.append((row[0], c, mean, math.sqrt(square / (n - 1)) if n > 1 else None))
    return out


def naive_bayes_fit(train: DataFrame, label: str, numeric: list[str], categorical: list[str]) -> NaiveBayes:
    """Priors, class means and sample deviations, and level frequencies (no smoothing)."""
    t = train.where(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in t.groupBy(label).agg(n_rows(t)).collect()}
    n = sum(counts.values())
    prior = {c: counts[c] / n for c in counts}
    own = copies_column(t)
    moments = _moments(t, label, numeric)
    levels = small_table(
        t.unpivot([label, *own], [F.col(c).cast("string").alias(c) for c in categorical], "feature", "level")
        .where(F.col("level").isNotNull())
        .groupBy(label, "feature", "level")
        .agg(n_rows(t).alias("count")),
        1_000_000,
        "category levels",
    )
    params: list[tuple] = []
    for c in sorted(counts):
        for r in moments:
            if r[0] == c:
                params.append((c, r[1], None, prior[c], r[2], r[3], None))
    seen: dict[str, set] = {}
    cnt: dict[tuple, int] = {}
    for r in levels:
        seen.setdefault(r["feature"], set()).add(r["level"])
        cnt[(r[label], r["feature"], r["level"])] = r["count"]
    for c in sorted(counts):
        for f in categorical:
            tot = sum(v for (cc, ff, _), v in cnt.items() if cc == c and ff == f)
            for lvl in sorted(seen.get(f, ())):
                p = cnt.get((c, f, lvl), 0) / tot if tot else None
                params.append((c, f, lvl, prior[c], None, None, p))
    return NaiveBayes(label, list(numeric), list(categorical), params)
