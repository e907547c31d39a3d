"""Code books of the customer extracts.

Two-level attributes are stored as 1/2 codes; 11 and 22 mark invalid entries.
The labels below are the presentation values used in every report.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels for codes 1 and 2 of each two-level attribute.
CODE_LABELS: dict[str, tuple[str, str]] = {
    "gender": ("Male", "Female"),
    "ms": ("Single", "Married"),
    "child": ("No Child", "With Child"),
    "house": ("No House", "Own House"),
    "account": ("No Account", "Has Account"),
    "deposit": ("No Deposit", "Has Deposit"),
    "preloan": ("No Prior Loan", "Prior Loan"),
    "selfemp": ("No", "Yes"),
    "veh": ("No Vehicle", "Has Vehicle"),
}

# Debt-to-income bands: below 10 Low, 10 to below 20 Medium, 20 and up High.
DEBTINC_EDGES = (10.0, 20.0)
DEBTINC_LABELS = ("Low", "Medium", "High")


def decode(col: str, labels: tuple[str, ...]) -> Column:
    """Code ``i`` becomes ``labels[i-1]``; other codes keep their digits; NULL stays NULL."""
    c = F.col(col)
    expr = None
    for code, label in enumerate(labels, start=1):
        expr = (F.when(c == code, label) if expr is None else expr.when(c == code, label))
    return expr.otherwise(c.cast("string"))


def bin_numeric(col: str, edges: tuple[float, ...], labels: tuple[str, ...]) -> Column:
    """Left-closed bins: ``x < edges[0]`` gets ``labels[0]`` and so on; NULL stays NULL."""
    c = F.col(col)
    expr = F.when(c < edges[0], labels[0])
    for i in range(1, len(edges)):
        expr = expr.when(c < edges[i], labels[i])
    return expr.when(c >= edges[-1], labels[-1])
