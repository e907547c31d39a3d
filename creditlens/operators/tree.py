"""Weighted classification tree, pruned to risk segments.

The tree is grown by MLlib (Gini, class weights as row weights).  Its node
table (at most a few thousand rows) is then pruned on the driver: a node with
fewer than ``min_split`` training rows is not split, and a split is collapsed
when its gain in weighted misclassification per extra leaf is under ``cp``
times the root's.  Scoring walks the pruned tree as one nested column
expression.  A missing value has a place of its own in every feature, before all others.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.operators.copies import copies, n_rows
from creditlens.session import new_work_path, small_table

# Where a missing number stands among a feature's values, and where it ends.
MISSING, LOWEST = -1e12, -1e11


@dataclass
class Node:
    node_id: int
    weights: tuple[float, float]  # weighted class-0 and class-1 totals
    raw_count: int
    feature: int | None = None
    threshold: float | None = None
    left: "Node | None" = None
    right: "Node | None" = None

    @property
    def is_leaf(self) -> bool:
        return self.left is None

    @property
    def p_bad(self) -> float:
        tot = self.weights[0] + self.weights[1]
        return self.weights[1] / tot if tot else 0.0

    @property
    def risk(self) -> float:
        return min(self.weights)


@dataclass
class FeatureCoding:
    """How features enter the tree: numbers as they are, categories as level indices."""

    numeric: list[str]
    categorical: list[str]
    levels: dict[str, list[str]] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [*self.numeric, *self.categorical]

    def column(self, name: str) -> Column:
        if name in self.levels:
            expr = None
            for i, lvl in enumerate(self.levels[name]):
                expr = F.when(F.col(name) == lvl, float(i)) if expr is None else expr.when(F.col(name) == lvl, float(i))
            return expr if expr is not None else F.lit(None).cast("double")
        return F.col(name).cast("double")

    def columns(self) -> list[Column]:
        return [self.column(n).alias(n) for n in self.names]

    def placed(self, name: str) -> Column:
        """The feature with missing values and unseen levels before all others."""
        return F.coalesce(self.column(name), F.lit(-1.0 if name in self.levels else MISSING))

    def describe(self, feature: int, threshold: float, left: bool) -> str:
        name = self.names[feature]
        if threshold < (0 if name in self.levels else LOWEST):
            return f"{name} IS NULL" if left else f"{name} IS NOT NULL"
        if name in self.levels:
            level = ["'" + x.replace("'", "''") + "'" for i, x in enumerate(self.levels[name]) if (i <= threshold) == left]
            rule = f"{name} IN ({', '.join(level)})"
        else:
            rule = f"{name} {'<=' if left else '>'} {threshold!r}"
        return f"({rule} OR {name} IS NULL)" if left else rule


def learn_coding(train: DataFrame, numeric: list[str], categorical: list[str]) -> FeatureCoding:
    long = train.select(*[F.col(c).cast("string").alias(c) for c in categorical]).unpivot(
        [], categorical, "variable", "level"
    )
    rows = small_table(long.where(F.col("level").isNotNull()).distinct(), 100_000, "category levels")
    levels = {c: sorted(r["level"] for r in rows if r["variable"] == c) for c in categorical}
    return FeatureCoding(list(numeric), list(categorical), levels)


def class_prior_weights(train: DataFrame, label: str, priors: dict[int, float] | None = None) -> DataFrame:
    """``label, n, weight``: ``prior * N / n`` per class (equal priors by default)."""
    counts = train.groupBy(label).agg(n_rows(train).cast("long").alias("n"))
    # One row per class, so a global window over them is small.
    total = F.sum("n").over(Window.partitionBy())
    prior = F.lit(0.5)
    if priors:
        prior = None
        for k, v in priors.items():
            prior = F.when(F.col(label) == k, v) if prior is None else prior.when(F.col(label) == k, v)
    return counts.select(label, "n", (prior * total / F.col("n")).alias("weight"))


def _read_nodes(spark: SparkSession, path: str) -> dict[int, dict]:
    data = spark.read.parquet(os.path.join(path, "data"))
    rows = small_table(data, 1_000_000, "tree nodes")
    out = {}
    for r in rows:
        d = r.asDict(recursive=True)
        out[d["id"]] = d
    return out


def tree_fit(
    train: DataFrame,
    label: str,
    coding: FeatureCoding,
    weight_col: str,
    cp: float = 0.01,
    min_split: int = 20,
    min_bucket: int = 7,
    max_depth: int = 30,
    max_bins: int = 256,
    seed: int = 123,
) -> Node:
    """Grow on all labelled rows, then prune; returns the root node.

    ``max_depth`` is the deepest MLlib grows.
    """
    spark = train.sparkSession
    rows = train.where(F.col(label).isNotNull()).select(
        *[coding.placed(n).alias(n) for n in coding.names], F.col(label).cast("double").alias("_y"), F.col(weight_col).alias("_w")
    )
    vec = VectorAssembler(inputCols=coding.names, outputCol="_x").transform(rows)
    model = DecisionTreeClassifier(
        featuresCol="_x", labelCol="_y", weightCol="_w", impurity="gini", maxDepth=max_depth,
        minInstancesPerNode=min_bucket, maxBins=max_bins, seed=seed,
    ).fit(vec)
    path = new_work_path(spark, "tree_model")
    model.write().save(path)
    raw = _read_nodes(spark, path)

    def build(mid: int, hid: int) -> Node:
        d = raw[mid]
        stats = d["impurityStats"] or [0.0, 0.0]
        w = (float(stats[0]), float(stats[1]) if len(stats) > 1 else 0.0)
        node = Node(hid, w, int(d["rawCount"]))
        if d["leftChild"] >= 0:
            node.feature = int(d["split"]["featureIndex"])
            node.threshold = float(d["split"]["leftCategoriesOrThreshold"][0])
            node.left = build(d["leftChild"], 2 * hid)
            node.right = build(d["rightChild"], 2 * hid + 1)
        return node

    root_id = next(i for i in raw if all(d["leftChild"] != i and d["rightChild"] != i for d in raw.values()))
    root = build(root_id, 1)
    root_risk = root.risk

    def prune(t: Node) -> tuple[float, int]:
        if t.is_leaf:
            return t.risk, 1
        if t.raw_count < min_split:
            t.left = t.right = None
            return t.risk, 1
        rl, nl = prune(t.left)
        rr, nr = prune(t.right)
        sub, leaves = rl + rr, nl + nr
        # On ties the smaller tree; the margin is for rounding in the weights' sums.
        if t.risk - sub <= (cp * (leaves - 1) + 1e-9) * root_risk:
            t.left = t.right = None
            return t.risk, 1
        return sub, leaves

    prune(root)
    return root


def recount(root: Node, rows: DataFrame, label: str, coding: FeatureCoding, weight_col: str) -> None:
    """Set every node's counts and class weights to those of all labelled ``rows``, in one pass.

    The tree may have been grown on a sample; its nodes then still describe the whole table.
    """
    leaf = _by_leaf(root, coding, lambda t: F.lit(t.node_id))
    bad, weight = F.col(label) == 1, F.col(weight_col) * copies(rows)
    sums = rows.where(F.col(label).isNotNull()).groupBy(leaf.alias("leaf")).agg(
        n_rows(rows).alias("n"),
        F.coalesce(F.sum(F.when(~bad, weight)), F.lit(0.0)).alias("good"),
        F.coalesce(F.sum(F.when(bad, weight)), F.lit(0.0)).alias("bad"),
    )
    found = {r["leaf"]: r for r in small_table(sums, 1_000_000, "tree leaves")}

    def total(t: Node) -> None:
        if t.is_leaf:
            r = found.get(t.node_id)
            # A leaf without rows keeps its weights; it cannot occur if the tree was grown on these rows.
            t.weights, t.raw_count = ((r["good"], r["bad"]), r["n"]) if r else (t.weights, 0)
            return
        total(t.left)
        total(t.right)
        t.weights = tuple(a + b for a, b in zip(t.left.weights, t.right.weights, strict=True))
        t.raw_count = t.left.raw_count + t.right.raw_count

    total(root)


def tree_nodes(spark: SparkSession, root: Node, coding: FeatureCoding) -> DataFrame:
    """``node_id, rule, is_leaf, prediction, p_bad, share`` for every node of the pruned tree."""
    total = root.raw_count
    rows = []

    def walk(t: Node, rule: list[str]) -> None:
        p = t.p_bad
        rows.append((t.node_id, " AND ".join(rule), t.is_leaf, int(p > 0.5), p, t.raw_count / total))
        if not t.is_leaf:
            walk(t.left, rule + [coding.describe(t.feature, t.threshold, True)])
            walk(t.right, rule + [coding.describe(t.feature, t.threshold, False)])

    walk(root, [])
    return spark.createDataFrame(
        rows, "node_id bigint, rule string, is_leaf boolean, prediction int, p_bad double, share double"
    )


def tree_score(root: Node, coding: FeatureCoding) -> Column:
    """Leaf ``p_bad`` of each row as a nested column expression."""
    return _by_leaf(root, coding, lambda t: F.lit(t.p_bad))


def _by_leaf(t: Node, coding: FeatureCoding, value: Callable[[Node], Column]) -> Column:
    if t.is_leaf:
        return value(t)
    go_left = coding.placed(coding.names[t.feature]) <= F.lit(t.threshold)
    # Each child appears once, so the expression grows with the tree, not 2^depth.
    return F.when(go_left, _by_leaf(t.left, coding, value)).otherwise(_by_leaf(t.right, coding, value))
