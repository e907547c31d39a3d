"""Design matrices: numeric columns as doubles, categories dummy-coded against a baseline."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.session import small_table

MAX_LEVELS = 1000


@dataclass
class Design:
    """How rows become model terms.

    ``levels[c]`` lists the non-baseline levels of category ``c`` that get a
    term named ``c + level``; ``known[c]`` is every level seen in training, so
    a row with an unseen level can be recognised and left unscored.
    """

    numeric: list[str]
    categorical: list[str]
    baselines: dict[str, str]
    levels: dict[str, list[str]] = field(default_factory=dict)
    known: dict[str, list[str]] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [*self.numeric, *self.categorical]

    @property
    def terms(self) -> list[str]:
        out = list(self.numeric)
        for c in self.categorical:
            out += [f"{c}{lvl}" for lvl in self.levels[c]]
        return out

    def term_groups(self) -> dict[str, list[int]]:
        """Coefficient positions (intercept excluded) of each model column."""
        groups, i = {}, 0
        for c in self.numeric:
            groups[c] = [i]
            i += 1
        for c in self.categorical:
            groups[c] = list(range(i, i + len(self.levels[c])))
            i += len(self.levels[c])
        return groups

    def term_columns(self) -> list[Column]:
        cols = [F.col(c).cast("double").alias(c) for c in self.numeric]
        for c in self.categorical:
            cols += [(F.col(c) == lvl).cast("double").alias(f"{c}{lvl}") for lvl in self.levels[c]]
        return cols

    def complete(self) -> Column:
        cond = F.lit(True)
        for c in self.columns:
            cond = cond & F.col(c).isNotNull()
        return cond

    def seen(self) -> Column:
        """True when every category holds a level seen in training."""
        cond = F.lit(True)
        for c in self.categorical:
            cond = cond & F.col(c).isin(self.known[c])
        return cond


def learn_levels(
    train: DataFrame, numeric: Sequence[str], categorical: Sequence[str], baselines: Mapping[str, str]
) -> Design:
    """Learn each category's levels from the training rows (one small aggregate)."""
    d = Design(list(numeric), list(categorical), dict(baselines))
    if categorical:
        long = train.select(*[F.col(c).cast("string").alias(c) for c in categorical]).unpivot(
            [], list(categorical), "variable", "level"
        )
        rows = small_table(
            long.where(F.col("level").isNotNull()).distinct(), MAX_LEVELS * len(categorical), "category levels"
        )
        for c in categorical:
            lv = sorted(r["level"] for r in rows if r["variable"] == c)
            d.known[c] = lv
            d.levels[c] = [x for x in lv if x != baselines[c]]
    return d


def design_matrix(df: DataFrame, design: Design, keep: Sequence[str] = ()) -> DataFrame:
    """``keep..., <terms>`` for rows complete in the model's columns."""
    return df.where(design.complete()).select(*keep, *design.term_columns())
