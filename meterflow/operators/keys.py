"""Search for the smallest sets of columns that tell all rows of a table apart."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.plans.workspace import shared_root

KEY_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("key_columns", T.StringType()),
        T.StructField("column_count", T.IntegerType()),
    ]
)
ColumnSet = tuple[str, ...]
# Column sets that one pass over the table tries out.
_SETS_A_PASS = 100
# Pairs of rows that a pass brings back as reasons against each set.
_REASONS = 50
# Whole rows that a pass compares: so many, and a share of the table.
_COMPARED_ROWS, _COMPARED_SHARE = 300_000, 1 / 64
# Column sets whose clashes are looked for in the whole table at once, and the clashes that each may have about.
_SEARCHED_SETS, _FEW_CLASHES = 8, 20_000


def smallest_keys(df: DataFrame) -> list[ColumnSet]:
    """All keys of ``df`` with the fewest columns; none if it has fewer than two different rows.

    NULL equals NULL, NaN equals NaN and -0 equals 0. Two different rows that agree in some columns rule out every set within these:
    a key needs one of the columns in which they differ. So only sets with a column of every difference found so far are tried.

    Most sets clash often, which a part of their values shows. Those without a clash there are checked on all rows: rows that
    agree in a set also agree in each smaller one, so the rows that clash in a small set with few clashes, which are
    looked for once in the whole table and stored, decide all sets around it.
    """
    names = {f"c{i}": name for i, name in enumerate(df.columns)}
    rows = _renamed(df, names)
    row_hash = _hash_of(tuple(names))
    count, least, greatest = rows.agg(F.count("*"), F.min(row_hash), F.max(row_hash)).first()
    if least == greatest:
        return []
    most = int(_COMPARED_ROWS + count * _COMPARED_SHARE)
    differences: set[frozenset[str]] = set()
    known: set[ColumnSet] = set()
    stored: list[tuple[list[ColumnSet], DataFrame, int]] = []
    for size in range(1, len(names) + 1):
        tried_in_part: set[ColumnSet] = set()
        while open_ := [s for s in combinations(names, size) if s not in known and all(d.intersection(s) for d in differences)]:
            table, tried, part = rows, open_[:_SETS_A_PASS], 1
            for bases, clashing, clashing_count in stored:
                if decided := [s for s in open_ if any(set(b) <= set(s) for b in bases)]:
                    table, tried = clashing, decided[: min(max(most // max(clashing_count, 1), 1), _SETS_A_PASS)]
                    break
            else:
                if len(open_) * count > most:
                    tried = [s for s in open_ if s not in tried_in_part][:_SETS_A_PASS]
                    part = -(-len(tried) * count // most)
                    tried_in_part.update(tried)
            if not tried:
                bases = _sets_to_search(rows, open_, -(-_SETS_A_PASS * count // most))
                clashing = _clashing_rows(rows, bases)
                stored.append((bases, clashing, clashing.count()))
                continue
            found = _differences(table, tried, list(names), part)
            differences.update(d for reasons in found.values() for d in reasons)
            if part == 1:
                known.update(s for s in tried if s not in found)
        if known:
            return [tuple(names[c] for c in s) for s in sorted(known, key=lambda s: [int(c[1:]) for c in s])]
    return []


def _renamed(df: DataFrame, names: dict[str, str]) -> DataFrame:
    """The columns of ``df`` under their short names, -0 as 0."""
    numbers = {f.name for f in df.schema.fields if f.dataType.typeName() in ("float", "double")}
    return df.select(*[(F.col(f"`{name}`") + 0.0 if name in numbers else F.col(f"`{name}`")).alias(c) for c, name in names.items()])


def _hash_of(columns: ColumnSet) -> Column:
    """A hash of a row's values in some columns. Hashing skips NULL, so each value goes with its column and with whether it is NULL."""
    return reduce(lambda a, b: a.bitwiseXOR(b), [F.xxhash64(F.lit(c), F.col(c).isNull(), c) for c in columns])


def _valued(rows: DataFrame, sets: list[ColumnSet], row: Column, part: int = 1) -> DataFrame:
    """``row`` once a set, with the ``set``'s number and the hash of the row's ``value`` there; of these values one in ``part``."""
    used = sorted({c for s in sets for c in s})
    hashed = rows.select(row.alias("row"), *[_hash_of((c,)).alias(c) for c in used])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = {c: batch.column(i + 1).to_numpy() for i, c in enumerate(used)}
            found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
            for i, columns in enumerate(sets):
                value = reduce(np.bitwise_xor, [hashes[c] for c in columns])
                at = np.flatnonzero(value % part == 0)
                found.append((np.full(len(at), i, np.int32), value[at], at))
                if i == len(sets) - 1 or sum(len(x[2]) for x in found) >= batch.num_rows:
                    number, value, at = (np.concatenate(x) for x in zip(*found))
                    yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(value), batch.column(0).take(pa.array(at))], names=["set", "value", "row"])
                    found = []

    fields = [T.StructField("set", T.IntegerType()), T.StructField("value", T.LongType()), hashed.schema["row"]]
    return hashed.mapInArrow(run, T.StructType(fields))


def _clashes(rows: DataFrame, sets: list[ColumnSet], part: int = 1) -> DataFrame:
    """The values (set, value) that different rows share."""
    hashes = _valued(rows, sets, _hash_of(tuple(rows.columns)), part).repartition("set", "value")
    return hashes.groupBy("set", "value").agg(F.min("row").alias("one"), F.max("row").alias("other")).where("one < other").select("set", "value")


def _sets_to_search(rows: DataFrame, open_: list[ColumnSet], part: int) -> list[ColumnSet]:
    """Sets with few clashes that lie within as many of the ``open_`` sets as possible, or some of these themselves."""
    within = Counter(b for s in open_ for b in combinations(s, len(s) - 1) if b)
    options = [b for b, times in within.most_common(_SETS_A_PASS) if times > 1]
    clashes = {r["set"]: r["count"] for r in _clashes(rows, options, part).groupBy("set").count().collect()} if options else {}
    rare = [b for i, b in enumerate(options) if clashes.get(i, 0) * part <= _FEW_CLASHES]
    chosen: list[ColumnSet] = []
    left = list(open_)
    while left and len(chosen) < _SEARCHED_SETS:
        around = {b: sum(set(b) <= set(s) for s in left) for b in rare}
        best = max(around, key=around.get, default=left[0])
        chosen.append(best if around.get(best, 0) > 1 else left[0])
        left = [s for s in left if not set(chosen[-1]) <= set(s)]
    return chosen


def _clashing_rows(rows: DataFrame, sets: list[ColumnSet]) -> DataFrame:
    """All rows of the table that differ from another one but agree with it in one of the ``sets``, stored."""
    shared_root(rows.sparkSession)
    clashes = _clashes(rows, sets).checkpoint()
    valued = rows.select("*", F.posexplode(F.array(*[_hash_of(s) for s in sets])).alias("set", "value"))
    return valued.join(F.broadcast(clashes), ["set", "value"], "left_semi").select(*rows.columns).distinct().checkpoint()


def _differences(rows: DataFrame, sets: list[ColumnSet], columns: list[str], part: int) -> dict[ColumnSet, list[frozenset[str]]]:
    """For each set with a clash in this part of its values: the columns in which some rows differ that agree in the set."""
    agreeing = _valued(rows, sets, F.struct(*columns), part).groupBy("set", "value").agg(F.min("row").alias("one"), F.max("row").alias("other")).where("one < other")
    differ = F.array_compact(F.array(*[F.when(~F.col(f"one.{c}").eqNullSafe(F.col(f"other.{c}")), F.lit(c)) for c in columns]))
    reasons = agreeing.select("set", differ.alias("differ")).distinct()
    fewest = Window.partitionBy("set").orderBy(F.size("differ"), "differ")
    found: dict[ColumnSet, list[frozenset[str]]] = {}
    for r in reasons.withColumn("place", F.row_number().over(fewest)).where(F.col("place") <= _REASONS).collect():
        # Rows that differ within the set only share the hash.
        if not set(r.differ).intersection(sets[r["set"]]):
            found.setdefault(sets[r["set"]], []).append(frozenset(r.differ))
    return found
