"""Decoders for load-service records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermoload.functions.numeric import is_finite

#: A decimal number, in digits with an optional sign, point and exponent.
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def load_value(value: Column) -> Column:
    """A record's ``value`` text as a double; a non-number fails the job.

    The service sends quoted numbers, bare numbers or null. NULL stays NULL;
    names of special values (``NaN``), numbers out of range and type suffixes fail.
    The check does not depend on ANSI mode.
    """
    parsed = F.when(value.rlike(NUMBER), value.try_cast("double"))
    return F.when(value.isNull(), F.lit(None).cast("double")).when(
        ~is_finite(parsed),
        F.raise_error(F.concat(F.lit("load value is not a number: "), value)),
    ).otherwise(parsed)
