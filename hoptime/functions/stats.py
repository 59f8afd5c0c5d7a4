"""Outlier scoring expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale that makes the MAD of normal data comparable to a standard deviation.
MAD_SCALE = 0.6745


def modified_z(x: Column, median: Column, mad: Column) -> Column:
    """0.6745 * (x - median) / mad in double precision, NULL when mad is 0 or NULL."""
    return F.when(mad != 0, F.lit(MAD_SCALE) * (x - median) / mad)


def outlier_flag(x: Column, median: Column, mad: Column, z_cutoff: float) -> Column:
    """1 when |modified z| > cutoff (strict), else 0; never flags when MAD is 0 or NULL."""
    return (F.when(mad.isNull() | (mad == 0), F.lit(0))
            .when(F.abs(modified_z(x, median, mad)) > F.lit(float(z_cutoff)), F.lit(1))
            .otherwise(F.lit(0)))
