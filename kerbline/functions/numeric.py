"""Column expressions for doubles that may be null, NaN or infinite."""

import math
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def all_finite(*values: Column | str) -> Column:
    """Check that no value is null, NaN or infinite. The result is never null."""
    # Spark orders NaN above infinity, so two comparisons suffice, and both push down to Parquet.
    conditions = (
        c.isNotNull() & (c > -math.inf) & (c < math.inf) for c in map(as_column, values)
    )
    return reduce(and_, conditions)


def finite_or(value: Column | str, default: float | None = None) -> Column:
    """Return `value` if it is finite, otherwise `default`."""
    return when(all_finite(value), as_column(value)).otherwise(default)


def floor_div(value: Column | str, divisor: int) -> Column:
    """Perform integer floor division, exact over the full 64-bit range."""
    value = as_column(value)
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def unit_hash(*values: Column | str) -> Column:
    """Hash the values to a deterministic pseudo-random number, uniform on (0, 1)."""
    return (shiftrightunsigned(xxhash64(*values), 12) + 0.5) / float(1 << 52)


def format_two_decimals(value: Column | str) -> Column:
    """Format a value with two decimal places, returning null if it is not finite.

    The exact binary value is rounded half to even, so 2.675 becomes 2.67. This needs a Python UDF
    because JVM formatters round the shortest decimal representation instead. Intended for small
    result sets.
    """

    @arrow_udf("string")
    def format_exactly(numbers: pa.Array) -> pa.Array:
        formatted = [
            None if number is None else f"{number:.2f}"
            for number in numbers.to_pylist()
        ]
        return pa.array(formatted, pa.string())

    return format_exactly(finite_or(value))
