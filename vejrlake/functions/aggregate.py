"""Exact decimal means.

``avg`` over ``DECIMAL(5,2)`` keeps only six fractional digits, so rounding that
to two places rounds twice (10,000 values of 0.01 and 10,001 of 0.00 would give
0.01 instead of 0.00). Here the mean is computed from the integer sum of cents
``s`` and the non-null count ``n`` as ``(2|s| + n) div 2n`` cents with the sign of
``s``: one rounding, half away from zero. Sum and count are ordinary partial
aggregates, so map-side combining still applies, and the parts can be summed
again when groups are merged in two steps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _name(c: str) -> str:
    return "`" + c.replace("`", "``") + "`"


def cents(col_name: str) -> Column:
    """A ``DECIMAL(5,2)`` column as a whole number of cents."""
    return (F.col(col_name) * F.lit(100)).cast("bigint")


def cents_sum(col_name: str) -> Column:
    """Aggregate: sum of the non-null values in cents."""
    return F.sum(cents(col_name))


def exact_mean(sum_cents: str, count: str) -> Column:
    """Mean from a cents sum and a count, rounded once half away from zero to 2 places."""
    s, n = _name(sum_cents), _name(count)
    return F.expr(
        f"CASE WHEN {n} IS NULL OR {n} = 0 THEN NULL "
        f"ELSE cast(cast((CASE WHEN {s} < 0 THEN -1 ELSE 1 END) * ((2 * abs({s}) + {n}) div (2 * {n})) "
        f"AS decimal(20,0)) / 100 AS decimal(5,2)) END")


def exact_avg(col_name: str) -> Column:
    """Aggregate: exact mean of a ``DECIMAL(5,2)`` column, rounded once to 2 places."""
    c = _name(col_name)
    s = f"sum(cast({c} * 100 AS bigint))"
    n = f"count({c})"
    return F.expr(
        f"CASE WHEN {n} = 0 THEN NULL "
        f"ELSE cast(cast((CASE WHEN {s} < 0 THEN -1 ELSE 1 END) * ((2 * abs({s}) + {n}) div (2 * {n})) "
        f"AS decimal(20,0)) / 100 AS decimal(5,2)) END")


def duckdb_exact_avg(col_name: str) -> str:
    """The same exact mean as DuckDB SQL text, for reference queries in tests."""
    s = f"sum(CAST({col_name} * 100 AS BIGINT))"
    n = f"count({col_name})"
    return (f"CASE WHEN {n} = 0 THEN NULL ELSE CAST(CAST(sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n})) "
            f"AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) END")
