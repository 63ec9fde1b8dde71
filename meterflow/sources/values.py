"""Small literal tables built inside the JVM.

``createDataFrame`` on a Python list plans a scan of a Python RDD, which
needs Python workers to decode the rows. The few literal rows the jobs need
(expected file names, an outcome grid, schema metadata) are instead written
as one SQL expression, ``inline(array(named_struct(...), ...))``, which
Spark folds into a local table scan. Strings are passed hex-encoded, so no
value needs escaping.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return f"{value}L"
    if isinstance(value, float):
        if math.isnan(value):
            return "double('NaN')"
        if math.isinf(value):
            return "double('Infinity')" if value > 0 else "double('-Infinity')"
        return f"{value!r}D"
    if isinstance(value, str):
        return f"decode(X'{value.encode('utf-8').hex()}', 'UTF-8')"
    raise TypeError(f"unsupported literal {value!r}")


def values_frame(spark: SparkSession, rows: Sequence[Sequence], schema: StructType) -> DataFrame:
    """A DataFrame of ``rows`` with ``schema`` (column names and types)."""
    typed = [F.col(f"c{i}").cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    structs = ", ".join(
        "named_struct(" + ", ".join(f"'c{i}', {_literal(v)}" for i, v in enumerate(row)) + ")" for row in rows
    )
    return spark.sql(f"SELECT inline(array({structs}))").select(*typed)
