"""The landing area: one Parquet dataset per expected month.

A dataset is a Parquet file or a directory of part files named after its
month (``trips_2023_04.parquet``). The month in the name is the month its
trips must belong to. Each dataset is read with its own stored schema,
because column types drift between months and a single multi-file scan
cannot reconcile them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date, datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from meterflow.operators.combine import union_batches
from meterflow.operators.validation import silver_batch

DEFAULT_NAME_FORMAT = "trips_{year:04d}_{month:02d}.parquet"
# Error conditions of a path that is absent or holds no data file.
_ABSENT = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")
# Driver threads used to resolve dataset schemas concurrently.
_RESOLVE_THREADS = 8


def months_between(first: date, last: date) -> tuple[date, ...]:
    """First days of every month from ``first`` to ``last``, both included."""
    out, y, m = [], first.year, first.month
    while (y, m) <= (last.year, last.month):
        out.append(date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return tuple(out)


# The five monthly deliveries the Silver table is built from.
EXPECTED_MONTHS = months_between(date(2023, 1, 1), date(2023, 5, 1))


class MissingLandingFilesError(FileNotFoundError):
    """Expected landing datasets are absent or hold no files."""


@dataclass(frozen=True)
class LandingArea:
    """Where the monthly datasets land and which months are expected."""

    root: str
    months: Sequence[date] = field(default=EXPECTED_MONTHS)
    name_format: str = DEFAULT_NAME_FORMAT

    @property
    def base(self) -> str:
        return self.root.rstrip("/")

    def file_name(self, month: date) -> str:
        return self.name_format.format(year=month.year, month=month.month)

    def file_names(self) -> list[str]:
        return [self.file_name(m) for m in self.months]

    def month_of(self, file_name: str) -> date:
        for m in self.months:
            if self.file_name(m) == file_name:
                return m
        raise KeyError(f"{file_name} is not an expected landing file")

    def path_of(self, file_name: str) -> str:
        return f"{self.base}/{file_name}"

    def read(self, spark: SparkSession, file_name: str) -> DataFrame:
        """One dataset with the schema stored in it (column names and types as written)."""
        return spark.read.parquet(self.path_of(file_name))

    def read_all(
        self,
        spark: SparkSession,
        transform: Callable[[str, DataFrame], DataFrame] | None = None,
    ) -> dict[str, DataFrame]:
        """Every expected dataset, or an error naming all absent ones.

        Resolving a dataset reads its Parquet footers in a small Spark job;
        the datasets are resolved concurrently from a few driver threads,
        so the check costs about one such job, not one per month. With
        ``transform``, each dataset's plan is also built in its thread.
        No row data is read here.
        """
        names = self.file_names()

        def resolve(name: str) -> DataFrame | None:
            try:
                df = self.read(spark, name)
            except AnalysisException as exc:
                if _condition(exc) not in _ABSENT:
                    raise
                return None
            return transform(name, df) if transform else df

        with ThreadPoolExecutor(max_workers=max(1, min(_RESOLVE_THREADS, len(names)))) as pool:
            resolved = list(pool.map(resolve, names))
        missing = [n for n, df in zip(names, resolved) if df is None]
        if missing:
            raise MissingLandingFilesError(f"Missing landing files: {', '.join(missing)}")
        return dict(zip(names, resolved))


def _condition(exc: AnalysisException) -> str | None:
    getter = getattr(exc, "getCondition", None) or getattr(exc, "getErrorClass", None)
    return getter() if getter else None


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read one Parquet file or directory with the schema stored in it."""
    return spark.read.parquet(path)


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


def monthly_ingest(
    spark: SparkSession, landing: LandingArea, ingested_at: datetime | None = None
) -> DataFrame:
    """Validate every expected dataset against its own month and combine them.

    Nothing is written. One load time is taken (or given) for the whole load.
    Raises before any data is read if a dataset is absent or lacks required
    columns.
    """
    load_time = ingested_at or utc_now()
    batches = landing.read_all(
        spark,
        lambda name, df: silver_batch(
            df, expected_month=landing.month_of(name), source_file=name, ingested_at=load_time
        ),
    )
    return union_batches(list(batches.values()))
