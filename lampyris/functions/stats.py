"""Statistics expressions that Spark lacks as built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 0.975 quantile of Student's t for 1 to 30 degrees of freedom (standard table).
T_975 = (
    12.706204736, 4.302652730, 3.182446305, 2.776445105, 2.570581836,
    2.446911851, 2.364624252, 2.306004135, 2.262157163, 2.228138852,
    2.200985160, 2.178812830, 2.160368656, 2.144786688, 2.131449546,
    2.119905299, 2.109815578, 2.100922040, 2.093024054, 2.085963447,
    2.079613845, 2.073873068, 2.068657610, 2.063898562, 2.059538553,
    2.055529439, 2.051830516, 2.048407142, 2.045229642, 2.042272456,
)

# Above 30 degrees of freedom: the Cornish-Fisher expansion of Abramowitz and Stegun
# 26.7.5 around the normal quantile z = 1.959963984540054; error below 1e-7.
_Z = 1.959963984540054
_G1 = (_Z**3 + _Z) / 4
_G2 = (5 * _Z**5 + 16 * _Z**3 + 3 * _Z) / 96
_G3 = (3 * _Z**7 + 19 * _Z**5 + 17 * _Z**3 - 15 * _Z) / 384
_G4 = (79 * _Z**9 + 776 * _Z**7 + 1482 * _Z**5 - 1920 * _Z**3 - 945 * _Z) / 92160


def t_quantile_975(df) -> Column:
    """Two-sided 95% critical value of Student's t for ``df`` degrees of freedom (null if < 1)."""
    v = (F.col(df) if isinstance(df, str) else df).cast("double")
    table = F.array(*[F.lit(x) for x in T_975])
    expansion = F.lit(_Z) + F.lit(_G1) / v + F.lit(_G2) / v**2 + F.lit(_G3) / v**3 + F.lit(_G4) / v**4
    return (
        F.when(v < 1, F.lit(None).cast("double"))
        .when(v <= 30, F.element_at(table, v.cast("int")))
        .otherwise(expansion)
    )


def exact_mean(col) -> Column:
    """Mean of a decimal column's non-null values as a double: exact sum divided by count.

    Summing decimals is exact and order independent, so the mean does not depend on
    how rows are partitioned. Null when there are no values.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.try_divide(F.sum(c).cast("double"), F.count(c))
