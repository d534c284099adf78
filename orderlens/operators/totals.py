"""Exact decimal sums at close to the speed of integer sums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Nine trillion values of up to this many units can be summed without overflowing 64 bits.
_MAX_FAST_PATH_UNITS = 1_000_000


def sum_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Sum every non-key column per key. Null counts as 0 and true as 1.

    Spark sums high-precision decimals as BigDecimal objects, which is slower than parsing them.
    Small values are instead summed as integer units, such as cents, and only large ones as decimals.
    """
    sum_exprs = []
    for field in df.drop(*keys).schema:
        name = field.name
        if not isinstance(field.dataType, DecimalType):
            sum_exprs.append(f"sum(coalesce(bigint({name}), 0)) AS {name}")
            continue
        scale = field.dataType.scale
        units = f"rint(double({name}) * 1e{scale})"
        fits_fast_path = f"abs({units}) < {_MAX_FAST_PATH_UNITS}"
        fast_path_sum = f"sum(if({fits_fast_path}, bigint({units}), 0)) * 1e-{scale}BD"
        fallback_sum = f"coalesce(sum({name}) FILTER (WHERE NOT {fits_fast_path}), 0)"
        sum_exprs.append(
            f"CAST({fast_path_sum} + {fallback_sum} AS DECIMAL(38, {scale})) AS {name}"
        )
    return df.groupBy(*keys).agg(*map(F.expr, sum_exprs))
