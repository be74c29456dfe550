"""Statistical Column expressions: Student-t tail probabilities.

With t = sqrt(nu) * tan(u), the two-sided tail probability of Student's t is

    p = integral(theta .. pi/2) cos(u)^(nu-1) du / integral(0 .. pi/2) cos(u)^(nu-1) du

with theta = atan(|t| / sqrt(nu)). Both integrals are evaluated by Simpson's
rule with higher-order array functions, so the test statistics stay in the
JVM next to the aggregates that produce them. For large nu the integrand is
negligible beyond 40 / sqrt(nu) from the lower limit, so the upper limit is
capped there to keep the grid fine where the mass is.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SIMPSON_STEPS = 2000
HALF_PI = math.pi / 2


def _simpson(lo: Column, nu: Column, steps: int = SIMPSON_STEPS) -> Column:
    hi = F.least(F.lit(HALF_PI), lo + F.lit(40.0) / F.sqrt(nu))
    h = (hi - lo) / steps

    def step(acc: Column, i: Column) -> Column:
        weight = (
            F.when((i == 0) | (i == steps), F.lit(1.0))
            .when(i % 2 == 1, F.lit(4.0))
            .otherwise(F.lit(2.0))
        )
        return acc + weight * F.pow(F.greatest(F.cos(lo + i * h), F.lit(0.0)), nu - 1)

    total = F.aggregate(F.sequence(F.lit(0), F.lit(steps)), F.lit(0.0), step)
    return total * h / 3


def t_two_sided_p(t: Column, nu: Column) -> Column:
    """Two-sided p-value of statistic ``t`` at ``nu`` degrees of freedom."""
    theta = F.atan(F.abs(t) / F.sqrt(nu))
    return F.when(
        t.isNotNull() & nu.isNotNull() & (nu > 0),
        _simpson(theta, nu) / _simpson(F.lit(0.0), nu),
    )


def duckdb_t_two_sided_p(t: str, nu: str, steps: int = SIMPSON_STEPS) -> str:
    """The same tail probability as a DuckDB expression (for the DuckDB statements)."""

    def simpson(lo: str) -> str:
        hi = f"least(pi() / 2, ({lo}) + 40.0 / sqrt({nu}))"
        h = f"(({hi}) - ({lo})) / {steps}"
        body = (
            f"(CASE WHEN i = 0 OR i = {steps} THEN 1.0 WHEN i % 2 = 1 THEN 4.0 ELSE 2.0 END) "
            f"* pow(greatest(cos(({lo}) + i * {h}), 0.0), ({nu}) - 1)"
        )
        return f"(list_sum(list_transform(range(0, {steps + 1}), lambda i: {body})) * {h} / 3)"

    theta = f"atan(abs({t}) / sqrt({nu}))"
    return f"(CASE WHEN ({nu}) > 0 THEN {simpson(theta)} / {simpson('0.0')} END)"
