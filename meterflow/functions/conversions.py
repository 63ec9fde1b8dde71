"""Type conversions that remove drift between landing files.

All conversions are built-in expressions, so they stay inside whole-stage
code generation. Values that cannot be converted become NULL instead of
failing the job, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EPOCH_NTZ = "1970-01-01 00:00:00"


def _try_cast(col: Column, dtype: T.DataType, target: T.DataType) -> Column:
    if dtype == target:
        return col
    return col.try_cast(target)


def to_long(col: Column, dtype: T.DataType) -> Column:
    """Column as bigint; integer types widen exactly."""
    return _try_cast(col, dtype, T.LongType())


def to_double(col: Column, dtype: T.DataType) -> Column:
    """Column as double; integers convert exactly within 2**53."""
    return _try_cast(col, dtype, T.DoubleType())


def to_wall_clock(col: Column, dtype: T.DataType) -> Column:
    """Column as a zone-less wall-clock timestamp.

    * zone-less timestamps are kept as they are;
    * instants become their UTC wall-clock time, whatever the session time
      zone (the epoch offset in microseconds is added to the zone-less epoch,
      which is exact and has no daylight-saving gaps);
    * dates become midnight; strings are parsed, unparseable ones give NULL.
    """
    if isinstance(dtype, T.TimestampNTZType):
        return col
    if isinstance(dtype, T.TimestampType):
        return F.timestamp_add(
            "MICROSECOND", F.unix_micros(col), F.lit(_EPOCH_NTZ).cast("timestamp_ntz")
        )
    if isinstance(dtype, (T.DateType, T.StringType)):
        return col.try_cast(T.TimestampNTZType())
    return F.lit(None).cast(T.TimestampNTZType())
