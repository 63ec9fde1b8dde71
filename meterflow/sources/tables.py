"""Published tables, addressed by storage path or by catalog name.

Writes are full overwrites that replace data and schema, so a rerun on the
same input leaves the same table. ``replace_partition`` swaps a single
partition, which is how one landing file's rows are re-loaded without
rewriting the rest of the table.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class TableLocation:
    """A table stored at ``path`` or registered as ``name`` (``namespace.table``)."""

    path: str | None = None
    name: str | None = None
    partition_by: Sequence[str] = ()
    format: str = "parquet"

    def __post_init__(self) -> None:
        if (self.path is None) == (self.name is None):
            raise ValueError("give exactly one of path or name")

    @property
    def label(self) -> str:
        return self.name or self.path

    @property
    def namespace(self) -> str | None:
        if self.name and "." in self.name:
            return self.name.rsplit(".", 1)[0]
        return None


def ensure_namespaces(spark: SparkSession, names: Iterable[str], location_root: str | None = None) -> None:
    """Create each namespace if absent; a new one is placed under ``location_root`` when given."""
    for ns in names:
        if spark.catalog.databaseExists(ns):
            continue
        where = f" LOCATION '{location_root.rstrip('/')}/{ns}.db'" if location_root else ""
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {ns}{where}")


def read_table(spark: SparkSession, table: TableLocation, schema: StructType | None = None) -> DataFrame:
    """Read a published table; with ``schema``, columns come back in its order and types.

    A partitioned table stores its partition columns in directory names, so
    a declared schema is what keeps their types and the column order stable.
    """
    if table.name:
        df = spark.table(table.name)
    else:
        reader = spark.read.format(table.format)
        if schema is not None and table.format == "parquet":
            reader = reader.schema(schema)
        df = reader.load(table.path)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def append(df: DataFrame, table: TableLocation) -> None:
    """Add the rows of ``df`` to the table, which is created if absent."""
    writer = df.write.format(table.format).mode("append")
    writer.saveAsTable(table.name) if table.name else writer.save(table.path)


def _writer(df: DataFrame, table: TableLocation):
    writer = df.write.format(table.format).mode("overwrite")
    if table.format == "delta":
        writer = writer.option("overwriteSchema", "true")
    if table.partition_by:
        writer = writer.partitionBy(*table.partition_by)
    return writer


def _named_path(spark: SparkSession, table: TableLocation) -> str:
    """The folder of a named table: its own name under its namespace's location."""
    namespace = table.namespace or spark.catalog.currentDatabase()
    return f"{spark.catalog.getDatabase(namespace).locationUri.rstrip('/')}/{table.name.rsplit('.', 1)[-1]}"


def overwrite(df: DataFrame, table: TableLocation, namespace_root: str | None = None) -> None:
    """Replace the table's data and schema with ``df``.

    For a named table the namespace is created first if absent. The table's
    folder is given explicitly, so that files left by a stopped write, which
    has no catalog entry, are replaced instead of standing in the way.
    """
    if table.name:
        if table.namespace:
            ensure_namespaces(df.sparkSession, [table.namespace], namespace_root)
        _writer(df, table).option("path", _named_path(df.sparkSession, table)).saveAsTable(table.name)
    else:
        _writer(df, table).save(table.path)


# Characters that Spark writes as %XX in the folder name of a partition.
_ESCAPED_IN_FOLDERS = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def _partition_folder(column: str, value: str) -> str:
    return f"{column}=" + _ESCAPED_IN_FOLDERS.sub(lambda found: f"%{ord(found[0]):02X}", value)


def replace_partition(df: DataFrame, table: TableLocation, partition: Mapping[str, str]) -> None:
    """Overwrite the partition with these column values; all others stay as they are.

    ``partition`` gives the values of all partition columns, or of the first
    ones, as text, and all rows of ``df`` must belong there. A ``df`` without
    rows empties the partition.
    """
    inner = table.partition_by[len(partition):]
    if (*partition, *inner) != tuple(table.partition_by) or not partition:
        raise ValueError(f"{table.label} is not partitioned by {', '.join(partition) or 'any column'}")
    spark = df.sparkSession
    if table.format == "delta":
        quoted = {c: v.replace("\\", "\\\\").replace("'", "\\'") for c, v in partition.items()}
        writer = df.write.format("delta").mode("overwrite")
        writer = writer.option("replaceWhere", " AND ".join(f"{c} = '{v}'" for c, v in quoted.items()))
        writer.saveAsTable(table.name) if table.name else writer.save(table.path)
    elif table.name:
        spec = ", ".join([*(f"{column} = {{{column}}}" for column in partition), *inner])
        stored = [c for c in spark.table(table.name).columns if c not in partition]
        spark.sql(
            f"INSERT OVERWRITE TABLE {table.name} PARTITION ({spec}) SELECT * FROM {{rows}}",
            rows=df.select(*stored),
            **partition,
        )
    else:
        folders = [_partition_folder(column, value) for column, value in partition.items()]
        part = TableLocation(path="/".join([table.path, *folders]), partition_by=inner, format=table.format)
        overwrite(df.drop(*partition), part)


def materialize(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` once to ``path`` (a folder of the caller's run) and read it back.

    The write fully evaluates ``df`` and cuts its lineage, so later steps
    start from stored files instead of recomputing, and a failure while
    evaluating it leaves every published table untouched.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    reread = df.sparkSession.read.schema(df.schema).parquet(path)
    return reread.select(*df.columns)
