"""Geometric mean as a distributive aggregate built from Spark's own aggregates.

The mean is ``exp(avg(log(|x|)))`` with the sign and zero cases decided by counts, so Spark can
combine partial aggregates map-side and the result stays finite where the raw product of the
values would overflow a double. Rules, checked in this order:

* no non-null value: NaN
* one value: that value (even a negative one)
* any NaN: NaN
* any zero: 0
* an odd number of negatives: NaN
* otherwise the positive n-th root of the product of the absolute values

NULL inputs are skipped, as SQL aggregates do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def geometric_mean(x: Column | str) -> Column:
    """Aggregate Column for ``df.agg(...)`` or ``df.groupBy(...).agg(...)``."""
    x = (F.col(x) if isinstance(x, str) else x).cast("double")
    n = F.count(x)
    nans = F.count_if(F.isnan(x))
    zeros = F.count_if(x == 0.0)
    negatives = F.count_if(x < 0.0)
    # log of |x| over non-zero, non-NaN values; zeros and NaNs are decided by the counts above.
    log_mean = F.avg(F.when((x != 0.0) & ~F.isnan(x), F.log(F.abs(x))))
    return (
        F.when(n == 0, F.lit(float("nan")))
        .when(n == 1, F.first(x, ignorenulls=True))
        .when(nans > 0, F.lit(float("nan")))
        .when(zeros > 0, F.lit(0.0))
        .when(negatives % 2 == 1, F.lit(float("nan")))
        .otherwise(F.exp(log_mean))
    )
