"""Trip-by-trip comparison of a re-delivered month with what Silver holds.

Trips are matched by ``trip_id``. Within a delivery, equal rows count once; a
trip delivered with several different values is a conflict, and nothing is
taken from it. Values are compared as groups are: NULL equals NULL and NaN
equals NaN.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.operators.contract import require_columns
from meterflow.operators.validation import batch_month_literal, load_time_literal, validated_columns
from meterflow.schema import (
    DROPOFF,
    KEYED_SILVER_SCHEMA,
    PICKUP,
    REQUIRED_COLUMNS,
    TRIP_VALUE_COLUMNS,
)


def keyed_trips(delivery: DataFrame, expected_month: date) -> DataFrame:
    """The delivery's valid rows: trip_id and the five values in Silver types.

    Raises before any data is read if a required column is missing.
    """
    require_columns(delivery, ("trip_id", *REQUIRED_COLUMNS))
    rows = validated_columns(delivery, expected_month=expected_month, columns=("trip_id", *TRIP_VALUE_COLUMNS))
    return rows.drop("pickup_month")


def trip_states(trips: DataFrame) -> DataFrame:
    """One row per trip_id: its values as the struct ``trip``, and whether its rows differ (``conflicting``).

    All rows of a trip are equal iff the least equals the greatest, so copies
    collapse before the exchange and no group is ever collected.
    """
    values = F.struct(*TRIP_VALUE_COLUMNS)
    ends = trips.groupBy("trip_id").agg(F.min(values).alias("trip"), F.max(values).alias("greatest"))
    return ends.select("trip_id", "trip", (~F.col("trip").eqNullSafe(F.col("greatest"))).alias("conflicting"))


def first_load(trips: DataFrame, source_file: str, ingested_at: datetime) -> DataFrame:
    """Silver rows with trip ids from a month's first delivery; conflicting trips are left out."""
    states = trip_states(trips).where(~F.col("conflicting"))
    lineage = {"source_file": F.lit(source_file), "ingested_at": load_time_literal(ingested_at)}
    return _silver_rows(states.withColumns(lineage))


def merged_trips(silver: DataFrame, trips: DataFrame, expected_month: date, source_file: str, ingested_at: datetime) -> DataFrame:
    """Silver after ``trips``, the complete re-delivery of a month; merging it again changes nothing.

    The month's trips that were not delivered again are removed. A conflicting
    trip stays as Silver has it, present or absent. New and changed trips get the
    new lineage, all others keep theirs. Trips of other months are only copied.
    """
    in_month = F.col("pickup_month") == batch_month_literal(expected_month)
    return _merged_month(silver.where(in_month), trips, source_file, ingested_at).unionByName(
        silver.where(~in_month).select(*KEYED_SILVER_SCHEMA.names))


def _merged_month(silver: DataFrame, trips: DataFrame, source_file: str, ingested_at: datetime) -> DataFrame:
    held = silver.select(
        "trip_id", F.struct(*TRIP_VALUE_COLUMNS).alias("held"), F.struct("source_file", "ingested_at").alias("lineage")
    )
    both = trip_states(trips).join(held, "trip_id", "left").where("NOT conflicting OR held IS NOT NULL")
    stays = F.col("conflicting") | F.col("held").eqNullSafe(F.col("trip"))
    return _silver_rows(
        both.select(
            "trip_id",
            F.when(stays, F.col("held")).otherwise(F.col("trip")).alias("trip"),
            F.when(stays, F.col("lineage.source_file")).otherwise(F.lit(source_file)).alias("source_file"),
            F.when(stays, F.col("lineage.ingested_at")).otherwise(load_time_literal(ingested_at)).alias("ingested_at"),
        )
    )


def _silver_rows(states: DataFrame) -> DataFrame:
    rows = states.select("trip_id", "trip.*", "source_file", "ingested_at").withColumns(
        {"pickup_month": F.trunc(F.col(PICKUP), "month"), "pickup_hour": F.hour(F.col(PICKUP))}
    )
    return rows.select(*KEYED_SILVER_SCHEMA.names)


def conflicting_rows(trips: DataFrame, source_file: str, ingested_at: datetime) -> DataFrame:
    """The different rows of every conflicting trip, for the quarantine."""
    ids = trip_states(trips).where("conflicting").select("trip_id")
    return trips.join(ids, "trip_id", "left_semi").distinct().select(
        F.lit(source_file).alias("source_file"), "trip_id", *TRIP_VALUE_COLUMNS,
        F.lit("conflict").alias("reason"), load_time_literal(ingested_at).alias("ingested_at"),
    )


# Names of the values in the change log, after old_ and new_.
_LOGGED = {"vendor_id": "VendorID", "passenger_count": "passenger_count", "total_amount": "total_amount",
           "pickup": PICKUP, "dropoff": DROPOFF}


def change_log(first: DataFrame, second: DataFrame) -> DataFrame:
    """One row per trip that the second delivery adds, removes, changes or leaves in conflict.

    Both sides are grouped by trip_id, so the outer join needs no exchange of its own.
    """
    old = trip_states(first).where(~F.col("conflicting")).select("trip_id", F.col("trip").alias("old"))
    new = trip_states(second).select("trip_id", F.col("trip").alias("new"), "conflicting")
    change = (
        F.when(F.col("conflicting"), "conflict")
        .when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(~F.col("old").eqNullSafe(F.col("new")), "changed")
    )
    stated = F.when(F.col("change") != "conflict", F.col("new"))
    log = old.join(new, "trip_id", "full_outer").withColumn("change", change).where("change IS NOT NULL")
    sides = {"old": F.col("old"), "new": stated}
    return log.select(
        "trip_id", "change",
        *[side[column].alias(f"{label}_{name}") for name, column in _LOGGED.items() for label, side in sides.items()],
    )


def changes_without_ids(first: DataFrame, second: DataFrame) -> DataFrame:
    """What the complete re-delivery ``second`` changes in a month whose trips have no id.

    A trip is a distinct combination of the five values. Trips of both
    deliveries are unchanged. Of the rest, two trips that agree in two of
    pickup, dropoff and amount are partners. A pair of trips with no other
    partners is one changed trip; all others were removed or added.

    Partners are never listed. Trips are grouped by each two values they may
    agree in, and a trip has one partner only if the least and the greatest
    trip of the other delivery in all its groups are the same.
    """
    values = F.struct(*TRIP_VALUE_COLUMNS)
    sides = first.select(*TRIP_VALUE_COLUMNS, F.lit(True).alias("is_old")).union(
        second.select(*TRIP_VALUE_COLUMNS, F.lit(False).alias("is_old")))
    single = sides.groupBy(*TRIP_VALUE_COLUMNS).agg(F.min("is_old").alias("is_old"), F.max("is_old").alias("any_old"))
    rest = single.where("is_old = any_old").select("is_old", values.alias("trip"))
    agreeing = (PICKUP, DROPOFF, "total_amount")
    keys = [F.struct(*[F.when(F.lit(c != left_out), F.col(f"trip.{c}")).alias(c) for c in agreeing]) for left_out in agreeing]
    keyed = rest.select("is_old", "trip", F.explode(F.array(*keys)).alias("key"))
    ends = [end(F.when(F.col("is_old") == old, F.col("trip"))).alias(f"{name}_{side}")
            for old, side in ((True, "old"), (False, "new")) for name, end in (("least", F.min), ("greatest", F.max))]
    others = keyed.join(keyed.groupBy("key").agg(*ends), "key")
    partners = others.groupBy("is_old", "trip").agg(
        F.min(F.when(F.col("is_old"), F.col("least_new")).otherwise(F.col("least_old"))).alias("least"),
        F.max(F.when(F.col("is_old"), F.col("greatest_new")).otherwise(F.col("greatest_old"))).alias("greatest"))
    only = F.when(F.col("least") == F.col("greatest"), F.col("least"))
    # Both trips of a pair give it the same name; a trip without an only partner has a name of its own.
    old = F.when(F.col("is_old"), F.col("trip")).otherwise(only)
    new = F.when(~F.col("is_old"), F.col("trip")).otherwise(only)
    pairs = partners.select("is_old", "trip", old.alias("old"), new.alias("new"))
    met = pairs.groupBy("old", "new").agg(F.count(F.lit(1)).alias("sides"), F.min("is_old").alias("is_old"))
    changed = F.col("sides") == 2
    log = met.select(
        F.when(changed, "changed").when(F.col("is_old"), "removed").otherwise("added").alias("change"),
        F.when(changed | F.col("is_old"), F.col("old")).alias("old"),
        F.when(changed | ~F.col("is_old"), F.col("new")).alias("new"))
    return log.select("change", *[
        F.col(f"{side}.{column}").alias(f"{side}_{name}") for name, column in _LOGGED.items() for side in ("old", "new")])
