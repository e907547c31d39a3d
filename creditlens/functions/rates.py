"""Exact percentages from integer counts.

Rates are reported as percentages with two decimals, rounded half to even.
Rounding a double (``bround(100.0 * a / b, 2)``) is wrong for ratios such as
1/32 = 3.125 % whose binary value is not exact, so the rounding is done on
integers: ``q, r = divmod(10000 * a, b)``, then ``q`` goes up when ``2r > b``
or when ``2r == b`` and ``q`` is odd.  Counts up to 9e14 stay in range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pct_half_even(num: Column, den: Column) -> Column:
    """``100 * num / den`` rounded half to even at two decimals; NULL when den is 0."""
    scaled = num.cast("long") * F.lit(10000)
    den = den.cast("long")
    q = F.floor(scaled / den).cast("long")
    r = scaled - q * den
    up = (F.lit(2) * r > den) | ((F.lit(2) * r == den) & (q % 2 == 1))
    rounded = q + F.when(up, 1).otherwise(0)
    return F.when(den > 0, rounded / F.lit(100.0))


def pct_half_even_sql(num: str, den: str) -> str:
    """The same rounding as a SQL expression (used by the DuckDB reference queries)."""
    s = f"(cast({num} as bigint) * 10000)"
    d = f"cast({den} as bigint)"
    q = f"({s} // {d})"
    r = f"({s} - {q} * {d})"
    return (
        f"(case when {d} > 0 then ({q} + case when 2 * {r} > {d} or (2 * {r} = {d} and {q} % 2 = 1)"
        f" then 1 else 0 end) / 100.0 end)"
    )
