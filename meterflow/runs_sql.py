"""DuckDB statements that state what the runs in ``meterflow.runs`` return.

They run over the landing tables registered as views under their names
(``trips_2023_01`` ... ``trips_2023_06``, ``landing_files``) and are used by
the test suite to check the Spark jobs against an independent engine.
Each statement is named for what it computes.
"""

from __future__ import annotations

_MONTHS = (1, 2, 3, 4, 5)
# Landing files whose timestamps are stored as instants rather than wall clock.
_INSTANT_FILES = (3,)


def _converted(month: int, instant: bool, extra: str = "") -> str:
    name = f"trips_2023_{month:02d}"
    if instant:
        ts = "timezone('UTC', {c})"
    else:
        ts = "CAST({c} AS TIMESTAMP)"
    return f"""
    SELECT '{name}.parquet' AS source_file,
           DATE '2023-{month:02d}-01' AS expected_month,
           TRY_CAST(VendorID AS BIGINT) AS VendorID,
           TRY_CAST(passenger_count AS DOUBLE) AS passenger_count,
           TRY_CAST(total_amount AS DOUBLE) AS total_amount,
           {ts.format(c='tpep_pickup_datetime')} AS tpep_pickup_datetime,
           {ts.format(c='tpep_dropoff_datetime')} AS tpep_dropoff_datetime{extra}
    FROM {name}"""


# Every landing row of the five expected files, converted, with its file
# name and the month it must belong to.
CONVERTED_ROWS = "\n    UNION ALL".join(_converted(m, m in _INSTANT_FILES) for m in _MONTHS)

_RULES = {
    "in_month": "coalesce(tpep_pickup_datetime >= expected_month "
    "AND tpep_pickup_datetime < expected_month + INTERVAL 1 MONTH, false)",
    "in_order": "coalesce(tpep_dropoff_datetime >= tpep_pickup_datetime, false)",
    "has_values": "(VendorID IS NOT NULL AND total_amount IS NOT NULL)",
}

_SILVER_SELECT = """
    SELECT VendorID, passenger_count, total_amount, tpep_pickup_datetime, tpep_dropoff_datetime,
           CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month,
           CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
           source_file,
           {load_time} AS ingested_at
    FROM converted
    WHERE {in_month} AND {in_order} AND {has_values}"""

_LOAD_TIME = "TIMESTAMPTZ '2023-06-01 12:00:00+00'"
_RELOAD_TIME = "TIMESTAMPTZ '2023-06-02 08:00:00+00'"

# Silver rows of the five expected files with the pinned load time.
SILVER_ROWS = (
    f"WITH converted AS ({CONVERTED_ROWS})\n" + _SILVER_SELECT.format(load_time=_LOAD_TIME, **_RULES)
)


def _with_silver(body: str) -> str:
    """``body`` over the Silver rows; it may start with a comma and more named subqueries."""
    return f"WITH silver AS ({SILVER_ROWS})\n{body}"


def _with_converted(body: str) -> str:
    return f"WITH converted AS ({CONVERTED_ROWS})\n{body}"


MONTHLY_AVERAGE_AMOUNT = _with_silver(
    """SELECT pickup_month,
           CAST(avg(total_amount) AS DOUBLE) AS average_total_amount,
           CAST(count(*) AS BIGINT) AS trip_count,
           CAST(count(*) FILTER (WHERE total_amount < 0) AS BIGINT) AS negative_amount_count
    FROM silver GROUP BY pickup_month"""
)

_PASSENGER_STATS = """CAST(avg(passenger_count) AS DOUBLE) AS average_passenger_count,
           CAST(count(*) AS BIGINT) AS trip_count,
           CAST(count(*) FILTER (WHERE passenger_count IS NULL) AS BIGINT) AS null_passenger_count"""

MAY_HOURLY_AVERAGE_PASSENGERS = _with_silver(
    f"""SELECT pickup_hour, {_PASSENGER_STATS}
    FROM silver WHERE pickup_month = DATE '2023-05-01' GROUP BY pickup_hour"""
)

HOURLY_PASSENGERS_ALL_MONTHS = _with_silver(
    f"""SELECT pickup_month, pickup_hour, {_PASSENGER_STATS}
    FROM silver GROUP BY pickup_month, pickup_hour"""
)

DAILY_TRIP_VOLUME = _with_silver(
    """SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
           CAST(count(*) AS BIGINT) AS trip_count,
           CAST(avg(total_amount) AS DOUBLE) AS average_total_amount,
           CAST(count(*) FILTER (WHERE total_amount < 0) AS BIGINT) AS negative_amount_count
    FROM silver GROUP BY 1 ORDER BY 1"""
)

MONTHLY_VENDOR_VOLUME = _with_silver(
    """SELECT pickup_month, VendorID,
           CAST(count(*) AS BIGINT) AS trip_count,
           CAST(avg(total_amount) AS DOUBLE) AS average_total_amount,
           CAST(count(*) FILTER (WHERE total_amount < 0) AS BIGINT) AS negative_amount_count
    FROM silver GROUP BY 1, 2 ORDER BY 1, 2"""
)

MONTHLY_TRIP_DURATION = _with_silver(
    """SELECT pickup_month,
           CAST(count(*) AS BIGINT) AS trip_count,
           CAST(avg(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) AS DOUBLE) / 60000000.0
               AS average_duration_minutes,
           CAST(count(*) FILTER (WHERE tpep_dropoff_datetime = tpep_pickup_datetime) AS BIGINT) AS zero_length_trips,
           CAST(count(*) FILTER (WHERE epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) > 10800000000)
               AS BIGINT) AS over_three_hours_trips
    FROM silver GROUP BY 1 ORDER BY 1"""
)

SILVER_ROW_COUNT = _with_silver("SELECT CAST(count(*) AS BIGINT) AS total_trips FROM silver")

MONTHLY_REPORT = f"""WITH monthly AS ({MONTHLY_AVERAGE_AMOUNT})
    SELECT strftime(pickup_month, '%Y-%m') AS pickup_month,
           round(average_total_amount, 2) AS average_total_amount,
           trip_count, negative_amount_count,
           round(negative_amount_count * 100.0 / trip_count, 2) AS negative_amount_pct
    FROM monthly ORDER BY pickup_month"""

HOURLY_REPORT = f"""WITH hourly AS ({MAY_HOURLY_AVERAGE_PASSENGERS})
    SELECT lpad(CAST(pickup_hour AS VARCHAR), 2, '0') AS pickup_hour,
           round(average_passenger_count, 2) AS average_passenger_count,
           trip_count, null_passenger_count,
           round(null_passenger_count * 100.0 / trip_count, 2) AS null_passenger_pct
    FROM hourly ORDER BY pickup_hour"""

MONTHLY_VIEW_ROWS = f"""WITH monthly AS ({MONTHLY_AVERAGE_AMOUNT})
    SELECT strftime(pickup_month, '%Y-%m') AS pickup_month,
           round(average_total_amount, 2) AS average_total_amount,
           trip_count, negative_amount_count
    FROM monthly"""

HOURLY_VIEW_ROWS = f"""WITH hourly AS ({MAY_HOURLY_AVERAGE_PASSENGERS})
    SELECT pickup_hour, round(average_passenger_count, 2) AS average_passenger_count,
           trip_count, null_passenger_count
    FROM hourly"""

TRIPS_BY_MONTH = f"SELECT pickup_month, trip_count FROM ({MONTHLY_VIEW_ROWS}) ORDER BY pickup_month"
AMOUNT_BY_MONTH = f"SELECT pickup_month, average_total_amount FROM ({MONTHLY_VIEW_ROWS}) ORDER BY pickup_month"
PASSENGERS_BY_HOUR = f"SELECT pickup_hour, average_passenger_count FROM ({HOURLY_VIEW_ROWS}) ORDER BY pickup_hour"

JANUARY_AS_STORED = "SELECT * FROM trips_2023_01"

SOURCE_FILE_COUNTS = _with_silver(
    """SELECT source_file, CAST(count(*) AS BIGINT) AS trip_count,
           strftime(try_strptime(regexp_extract(source_file, '([0-9]{4}_[0-9]{2})', 1), '%Y_%m'), '%Y-%m') AS pickup_month
    FROM silver GROUP BY source_file ORDER BY source_file"""
)

FULL_REFRESH_COUNTS = f"""
    SELECT 'silver.yellow_trips' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({SILVER_ROWS})
    UNION ALL
    SELECT 'gold.monthly_average_total_amount', CAST(count(*) AS BIGINT) FROM ({MONTHLY_AVERAGE_AMOUNT})
    UNION ALL
    SELECT 'gold.may_hourly_average_passengers', CAST(count(*) AS BIGINT) FROM ({MAY_HOURLY_AVERAGE_PASSENGERS})"""

SILVER_AFTER_APRIL_RELOAD = _with_silver(
    f"""SELECT * REPLACE (CASE WHEN source_file = 'trips_2023_04.parquet'
                               THEN {_RELOAD_TIME} ELSE ingested_at END AS ingested_at)
    FROM silver"""
)

_TRIP_VALUES = "VendorID, passenger_count, total_amount, tpep_pickup_datetime, tpep_dropoff_datetime"

CONVERTED_TRIP_VALUES = _with_converted(f"SELECT source_file, {_TRIP_VALUES} FROM converted")
NORMALIZED_TYPES = _with_converted("SELECT source_file, VendorID, passenger_count, total_amount FROM converted")
WALL_CLOCK_TIMES = _with_converted("SELECT source_file, tpep_pickup_datetime, tpep_dropoff_datetime FROM converted")
ROWS_IN_BATCH_MONTH = _with_converted(
    f"SELECT source_file, {_TRIP_VALUES} FROM converted WHERE {_RULES['in_month']}"
)
ROWS_IN_TIME_ORDER = _with_converted(
    f"SELECT source_file, {_TRIP_VALUES} FROM converted WHERE {_RULES['in_order']}"
)
ROWS_WITH_REQUIRED_VALUES = _with_converted(
    f"SELECT source_file, {_TRIP_VALUES} FROM converted WHERE {_RULES['has_values']}"
)
CALENDAR_PARTS = _with_converted(
    """SELECT source_file, tpep_pickup_datetime,
           CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month,
           CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour
    FROM converted"""
)
LINEAGE_STAMPED = _with_converted(
    f"SELECT {_TRIP_VALUES}, source_file, {_LOAD_TIME} AS ingested_at FROM converted"
)
MAY_PROJECTED_UNFILTERED = _with_converted(
    f"""SELECT {_TRIP_VALUES},
           CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month,
           CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
           source_file, {_LOAD_TIME} AS ingested_at
    FROM converted WHERE source_file = 'trips_2023_05.parquet'"""
)
MAY_SILVER_ROWS = _with_silver("SELECT * FROM silver WHERE source_file = 'trips_2023_05.parquet'")
REPORT_MONTH_ROWS = _with_silver("SELECT * FROM silver WHERE pickup_month = DATE '2023-05-01'")

_OUTCOME = f"""CASE WHEN NOT {_RULES['in_month']} THEN 'wrong_month'
                WHEN NOT {_RULES['in_order']} THEN 'bad_time_order'
                WHEN NOT {_RULES['has_values']} THEN 'missing_value'
                ELSE 'kept' END"""

REJECTION_COUNTS = _with_converted(
    f"""SELECT f.source_file, o.outcome, CAST(count(c.source_file) AS BIGINT) AS row_count
    FROM (SELECT DISTINCT source_file FROM converted) f
    CROSS JOIN (VALUES ('wrong_month'), ('bad_time_order'), ('missing_value'), ('kept')) o(outcome)
    LEFT JOIN (SELECT source_file, {_OUTCOME} AS outcome FROM converted) c
      ON c.source_file = f.source_file AND c.outcome = o.outcome
    GROUP BY f.source_file, o.outcome"""
)

QUARANTINED_ROWS = _with_converted(
    f"""SELECT source_file, {_TRIP_VALUES}, {_OUTCOME} AS reason, {_LOAD_TIME} AS ingested_at
    FROM converted WHERE {_OUTCOME} <> 'kept'"""
)

_EXPECTED_NAMES = ", ".join(f"('trips_2023_{m:02d}.parquet')" for m in _MONTHS)

MANIFEST_DIFFERENCES = f"""
    WITH present AS (
        SELECT DISTINCT split_part(path, '/', 1) AS file_name FROM landing_files
        WHERE split_part(path, '/', 1) LIKE '%.parquet'),
    expected AS (SELECT * FROM (VALUES {_EXPECTED_NAMES}) e(file_name))
    SELECT file_name, 'missing' AS status FROM expected WHERE file_name NOT IN (SELECT file_name FROM present)
    UNION ALL
    SELECT file_name, 'unexpected' FROM present WHERE file_name NOT IN (SELECT file_name FROM expected)"""

DELIVERY_AUDIT = _with_converted(
    f"""SELECT e.file_name,
           CAST(coalesce(l.part_files, 0) AS BIGINT) AS part_files,
           CAST(coalesce(l.listed_bytes, 0) AS BIGINT) AS listed_bytes,
           CAST(coalesce(l.unsized_part_files, 0) AS BIGINT) AS unsized_part_files,
           CAST(coalesce(c.landed_rows, 0) AS BIGINT) AS landed_rows,
           CAST(coalesce(c.kept_rows, 0) AS BIGINT) AS kept_rows,
           round(c.kept_rows * 100.0 / c.landed_rows, 2) AS kept_pct
    FROM (VALUES {_EXPECTED_NAMES}) e(file_name)
    LEFT JOIN (
        SELECT split_part(path, '/', 1) AS file_name,
               count(*) FILTER (WHERE path LIKE '%.parquet') AS part_files,
               sum(CASE WHEN path LIKE '%.parquet' THEN coalesce(size_bytes, 0) ELSE 0 END) AS listed_bytes,
               count(*) FILTER (WHERE path LIKE '%.parquet' AND size_bytes IS NULL) AS unsized_part_files
        FROM landing_files GROUP BY 1) l ON l.file_name = e.file_name
    LEFT JOIN (
        SELECT source_file AS file_name, count(*) AS landed_rows,
               count(*) FILTER (WHERE {_OUTCOME} = 'kept') AS kept_rows
        FROM converted GROUP BY 1) c ON c.file_name = e.file_name
    ORDER BY e.file_name"""
)

_ZONED_ROWS = "\n    UNION ALL".join(_converted(m, m in _INSTANT_FILES, ", PULocationID") for m in _MONTHS)

MONTHLY_ZONE_VOLUME = f"""
    WITH converted AS ({_ZONED_ROWS}),
    counts AS (
        SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month,
               PULocationID AS pickup_zone, CAST(count(*) AS BIGINT) AS trip_count
        FROM converted
        WHERE {_RULES['in_month']} AND {_RULES['in_order']} AND {_RULES['has_values']}
        GROUP BY 1, 2)
    SELECT pickup_month, pickup_zone, trip_count,
           round(trip_count * 100.0 / sum(trip_count) OVER (PARTITION BY pickup_month), 2) AS month_share_pct
    FROM counts ORDER BY 1, 2"""

MISPLACED_TRIP_COUNTS = _with_converted(
    f"""SELECT source_file, CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month,
           CASE CAST(date_trunc('month', tpep_pickup_datetime) AS DATE)
               {" ".join(f"WHEN DATE '2023-{m:02d}-01' THEN 'trips_2023_{m:02d}.parquet'" for m in _MONTHS)}
           END AS belongs_to,
           CAST(count(*) AS BIGINT) AS row_count
    FROM converted WHERE NOT {_RULES['in_month']}
    GROUP BY 1, 2 ORDER BY 1, 2 NULLS FIRST"""
)

MONTHLY_AMOUNT_DISTRIBUTION = _with_silver(
    """SELECT pickup_month, CAST(count(*) AS BIGINT) AS trip_count, min(total_amount) AS minimum,
           quantile_disc(total_amount, 0.25) AS p25, quantile_disc(total_amount, 0.5) AS median,
           quantile_disc(total_amount, 0.75) AS p75, quantile_disc(total_amount, 0.99) AS p99,
           quantile_disc(total_amount, 0.999) AS p999, max(total_amount) AS maximum
    FROM silver GROUP BY pickup_month"""
)

_PARTS = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
          "congestion_surcharge", "airport_fee")
_CHARGED_ROWS = "\n    UNION ALL".join(
    _converted(m, m in _INSTANT_FILES, ", payment_type, " + " + ".join(f"coalesce({p}, 0)" for p in _PARTS) + " AS parts, "
               + " OR ".join(f"{p} IS NULL" for p in _PARTS) + " AS part_missing")
    for m in _MONTHS
)

CHARGE_RECONCILIATION = f"""
    WITH converted AS ({_CHARGED_ROWS}),
    charged AS (
        SELECT *, isnan(total_amount) OR isnan(parts) OR round(total_amount * 100) <> round(parts * 100) AS differs
        FROM converted WHERE {_RULES['in_month']} AND {_RULES['in_order']} AND {_RULES['has_values']})
    SELECT expected_month AS pickup_month, payment_type, CAST(count(*) AS BIGINT) AS trip_count,
           CAST(count(*) FILTER (WHERE part_missing) AS BIGINT) AS missing_part_count,
           CAST(count(*) FILTER (WHERE differs) AS BIGINT) AS mismatch_count,
           round(coalesce(sum(total_amount - parts) FILTER (WHERE differs), 0), 2) AS mismatch_amount
    FROM charged GROUP BY 1, 2"""

# The alias of the whole row stands for all stored columns.
_STORED_ROWS = "\n    UNION ALL".join(
    _converted(m, m in _INSTANT_FILES, f", CAST(to_json(trips_2023_{m:02d}) AS VARCHAR) AS stored") for m in _MONTHS
)

REPEATED_TRIP_IMPACT = f"""
    WITH converted AS ({_STORED_ROWS}),
    counted AS (
        SELECT expected_month AS pickup_month, total_amount, stored, count(*) AS copies
        FROM converted WHERE {_RULES['in_month']} AND {_RULES['in_order']} AND {_RULES['has_values']}
        GROUP BY ALL)
    SELECT pickup_month, CAST(sum(copies) AS BIGINT) AS trip_count, CAST(sum(copies - 1) AS BIGINT) AS extra_copies,
           sum(total_amount * copies) / sum(copies) AS average_total_amount, avg(total_amount) AS average_without_copies
    FROM counted GROUP BY pickup_month"""

HOURLY_DEMAND_BASELINE = _with_silver(
    """, hours AS (
        SELECT h AS hour_start, CAST(count(pickup_month) AS BIGINT) AS trip_count
        FROM generate_series(TIMESTAMP '2023-01-01 00:00:00', TIMESTAMP '2023-05-31 23:00:00', INTERVAL 1 HOUR) g(h)
        LEFT JOIN silver ON date_trunc('hour', tpep_pickup_datetime) = h GROUP BY h)
    SELECT now.hour_start, any_value(now.trip_count) AS trip_count, avg(past.trip_count) AS usual_count,
           any_value(now.trip_count) / nullif(avg(past.trip_count), 0) AS ratio
    FROM hours now LEFT JOIN hours past
      ON past.hour_start IN (now.hour_start - INTERVAL 7 DAY, now.hour_start - INTERVAL 14 DAY,
                             now.hour_start - INTERVAL 21 DAY, now.hour_start - INTERVAL 28 DAY)
    GROUP BY now.hour_start"""
)

DAILY_PEAK_TRIPS_IN_PROGRESS = _with_silver(
    """, changes AS (
        SELECT tpep_pickup_datetime AS instant, 1 AS change FROM silver
        UNION ALL SELECT tpep_dropoff_datetime, -1 FROM silver
        UNION ALL SELECT d, 0 FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2023-05-31', INTERVAL 1 DAY) g(d)),
    levels AS (
        SELECT instant, sum(sum(change)) OVER (ORDER BY instant) AS level FROM changes GROUP BY instant)
    SELECT CAST(instant AS DATE) AS trip_day, CAST(level AS BIGINT) AS peak_trips, instant AS peak_at
    FROM levels WHERE instant < TIMESTAMP '2023-06-01'
    QUALIFY row_number() OVER (PARTITION BY CAST(instant AS DATE) ORDER BY level DESC, instant) = 1"""
)

LANDING_MONTH_CLAIMS = r"""
    WITH datasets AS (
        SELECT split_part(path, '/', 1) AS dataset,
               CAST(count(*) FILTER (WHERE path LIKE '%.parquet') AS BIGINT) AS file_count,
               CAST(coalesce(sum(size_bytes) FILTER (WHERE path LIKE '%.parquet'), 0) AS BIGINT) AS total_bytes
        FROM landing_files WHERE split_part(path, '/', 1) LIKE '%.parquet' GROUP BY 1),
    claims AS (
        SELECT *, replace(regexp_extract(dataset, '[0-9]{4}[_-][0-9]{2}'), '_', '-') AS claim FROM datasets),
    months AS (
        SELECT dataset, CASE WHEN regexp_matches(claim, '-(0[1-9]|1[0-2])$') THEN claim END AS pickup_month,
               file_count, total_bytes FROM claims)
    SELECT *, (SELECT nullif(count(*), 0) FROM months other WHERE other.pickup_month = months.pickup_month) AS candidate_count
    FROM months"""

_ALL_CONVERTED = CONVERTED_ROWS + "\n    UNION ALL" + _converted(6, False)

LATE_TRIPS_RECOVERED = f"""
    WITH converted AS ({_ALL_CONVERTED}),
    silver AS (SELECT {_TRIP_VALUES} FROM converted WHERE expected_month < DATE '2023-06-01'
               AND {_RULES['in_month']} AND {_RULES['in_order']} AND {_RULES['has_values']}),
    late AS (SELECT {_TRIP_VALUES}, min(source_file) AS source_file FROM converted
             WHERE NOT {_RULES['in_month']} AND {_RULES['in_order']} AND {_RULES['has_values']}
               AND tpep_pickup_datetime >= TIMESTAMP '2023-01-01' AND tpep_pickup_datetime < TIMESTAMP '2023-06-01'
             GROUP BY {_TRIP_VALUES}),
    missing AS (SELECT {_TRIP_VALUES} FROM late EXCEPT SELECT * FROM silver)
    SELECT {_TRIP_VALUES}, CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month,
           CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, source_file, {_RELOAD_TIME} AS ingested_at
    FROM late WHERE ({_TRIP_VALUES}) IN (SELECT ({_TRIP_VALUES}) FROM missing)
       OR (passenger_count IS NULL AND (VendorID, total_amount, tpep_pickup_datetime, tpep_dropoff_datetime) IN
           (SELECT (VendorID, total_amount, tpep_pickup_datetime, tpep_dropoff_datetime) FROM missing WHERE passenger_count IS NULL))"""


def _keyed_rows(table: str) -> str:
    """The different valid rows of a delivery with trip ids, and how many each trip has."""
    return f"""SELECT *, count(*) OVER (PARTITION BY trip_id) AS versions FROM (
        SELECT DISTINCT trip_id, CAST(VendorID AS BIGINT) AS VendorID, CAST(passenger_count AS DOUBLE) AS passenger_count,
               total_amount, tpep_pickup_datetime, tpep_dropoff_datetime
        FROM {table}
        WHERE tpep_pickup_datetime >= TIMESTAMP '2023-04-01' AND tpep_pickup_datetime < TIMESTAMP '2023-05-01'
          AND tpep_dropoff_datetime >= tpep_pickup_datetime AND {_RULES['has_values']})"""


_DELIVERIES = f"""WITH first_sent AS (SELECT * FROM ({_keyed_rows('keyed_trips_2023_04')}) WHERE versions = 1),
    sent_again AS ({_keyed_rows('resent_trips_2023_04')})"""
_SAME_TRIP = " AND ".join(f"o.{c} IS NOT DISTINCT FROM n.{c}" for c in _TRIP_VALUES.split(", "))
_SILVER_PARTS = """CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month,
           CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour"""

SILVER_AFTER_TRIP_MERGE = f"""{_DELIVERIES}
    SELECT trip_id, {_TRIP_VALUES}, {_SILVER_PARTS}, 'keyed_trips_2023_04.parquet' AS source_file, {_LOAD_TIME} AS ingested_at
    FROM first_sent o WHERE EXISTS (
        SELECT 1 FROM sent_again n WHERE n.trip_id = o.trip_id AND (n.versions > 1 OR ({_SAME_TRIP})))
    UNION ALL
    SELECT trip_id, {_TRIP_VALUES}, {_SILVER_PARTS}, 'resent_trips_2023_04.parquet', {_RELOAD_TIME}
    FROM sent_again n WHERE versions = 1 AND NOT EXISTS (
        SELECT 1 FROM first_sent o WHERE n.trip_id = o.trip_id AND {_SAME_TRIP})"""

REDELIVERY_CHANGES = f"""{_DELIVERIES},
    single AS (SELECT * FROM sent_again WHERE versions = 1),
    conflicts AS (SELECT DISTINCT trip_id FROM sent_again WHERE versions > 1)
    SELECT coalesce(o.trip_id, n.trip_id, c.trip_id) AS trip_id,
           CASE WHEN c.trip_id IS NOT NULL THEN 'conflict' WHEN o.trip_id IS NULL THEN 'added'
                WHEN n.trip_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
           o.VendorID AS old_vendor_id, n.VendorID AS new_vendor_id,
           o.passenger_count AS old_passenger_count, n.passenger_count AS new_passenger_count,
           o.total_amount AS old_total_amount, n.total_amount AS new_total_amount,
           o.tpep_pickup_datetime AS old_pickup, n.tpep_pickup_datetime AS new_pickup,
           o.tpep_dropoff_datetime AS old_dropoff, n.tpep_dropoff_datetime AS new_dropoff
    FROM first_sent o FULL JOIN single n ON o.trip_id = n.trip_id
    FULL JOIN conflicts c ON c.trip_id = o.trip_id
    WHERE c.trip_id IS NOT NULL OR o.trip_id IS NULL OR n.trip_id IS NULL OR NOT ({_SAME_TRIP})"""


# The rows of each file that Silver keeps, with both zones.
_ROUTED_TRIPS = "WITH converted AS (" + "\n    UNION ALL".join(
    _converted(m, m in _INSTANT_FILES, ", PULocationID AS pickup_zone, DOLocationID AS dropoff_zone") for m in _MONTHS
) + f"""), routed AS (
        SELECT *, expected_month AS pickup_month FROM converted
        WHERE {_RULES['in_month']} AND {_RULES['in_order']} AND {_RULES['has_values']})"""

IMPLAUSIBLE_AMOUNTS = f"""{_ROUTED_TRIPS},
    usual AS (SELECT pickup_zone, dropoff_zone, quantile_disc(total_amount, 0.5) AS usual_amount FROM routed GROUP BY 1, 2),
    months AS (SELECT pickup_month, count(*) AS trips FROM routed GROUP BY 1)
    SELECT pickup_month, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, pickup_zone, dropoff_zone, total_amount,
           usual_amount, (total_amount - usual_amount) / trips AS average_effect
    FROM routed JOIN usual USING (pickup_zone, dropoff_zone) JOIN months USING (pickup_month)
    WHERE usual_amount > 0 AND total_amount > 10 * usual_amount"""

NEAR_REPEATED_TRIPS = f"""{_ROUTED_TRIPS},
    trips AS (
        SELECT DISTINCT pickup_month, VendorID, pickup_zone, dropoff_zone, tpep_pickup_datetime AS pickup,
               tpep_dropoff_datetime AS dropoff, total_amount AS amount
        FROM routed)
    SELECT pickup_month, VendorID, pickup_zone, dropoff_zone, a.pickup AS first_pickup, b.pickup AS second_pickup,
           a.dropoff AS first_dropoff, b.dropoff AS second_dropoff, a.amount AS first_amount, b.amount AS second_amount
    FROM trips a JOIN trips b USING (pickup_month, VendorID, pickup_zone, dropoff_zone)
    WHERE (a.pickup, a.dropoff, a.amount) < (b.pickup, b.dropoff, b.amount)
      AND b.pickup <= a.pickup + INTERVAL 5 SECOND
      AND b.dropoff BETWEEN a.dropoff - INTERVAL 5 SECOND AND a.dropoff + INTERVAL 5 SECOND
      AND abs(a.amount - b.amount) < 0.055"""

_RESENT_APRIL = """SELECT CAST(VendorID AS BIGINT) AS VendorID, total_amount, tpep_pickup_datetime, tpep_dropoff_datetime,
               DATE '2023-04-01' AS expected_month FROM resent_trips_2023_04"""

GOLD_AFTER_APRIL_UPDATE = f"""{_ROUTED_TRIPS},
    silver AS (
        SELECT pickup_month, total_amount FROM routed WHERE pickup_month <> DATE '2023-04-01'
        UNION ALL SELECT expected_month, total_amount FROM ({_RESENT_APRIL})
        WHERE {_RULES['in_month']} AND {_RULES['in_order']} AND {_RULES['has_values']})
    SELECT pickup_month, avg(total_amount) AS average_total_amount, CAST(count(*) AS BIGINT) AS trip_count,
           CAST(count(*) FILTER (WHERE total_amount < 0) AS BIGINT) AS negative_amount_count,
           CASE WHEN pickup_month = DATE '2023-04-01' THEN {_RELOAD_TIME} ELSE {_LOAD_TIME} END AS refreshed_at
    FROM silver GROUP BY 1"""

_ZONED_FILES = "\n    UNION ALL".join(
    _converted(m, m in _INSTANT_FILES, ", PULocationID AS pickup_zone") for m in (*_MONTHS, 6))

ZONE_DEMAND = f"""WITH converted AS ({_ZONED_FILES}),
    arrived AS (
        SELECT date_trunc('hour', tpep_pickup_datetime) AS hour_start, pickup_zone,
               CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS own_month, expected_month
        FROM converted WHERE {_RULES['in_order']} AND {_RULES['has_values']}
          AND tpep_pickup_datetime >= TIMESTAMP '2023-01-01' AND tpep_pickup_datetime < TIMESTAMP '2023-06-01')
    SELECT hour_start, pickup_zone, CAST(count(*) FILTER (WHERE own_month = expected_month) AS BIGINT) AS trip_count,
           CAST(count(*) FILTER (WHERE own_month < expected_month) AS BIGINT) AS late_count
    FROM arrived WHERE own_month <= expected_month GROUP BY 1, 2"""

# Every pair of remaining trips that agree in two values is listed here.
CHANGES_WITHOUT_IDS = f"""WITH sent AS (SELECT {_TRIP_VALUES} FROM ({_keyed_rows('keyed_trips_2023_04')})),
    again AS (SELECT {_TRIP_VALUES} FROM ({_keyed_rows('resent_trips_2023_04')})),
    gone AS (SELECT *, row_number() OVER () AS id FROM (SELECT * FROM sent EXCEPT SELECT * FROM again)),
    come AS (SELECT *, row_number() OVER () AS id FROM (SELECT * FROM again EXCEPT SELECT * FROM sent)),
    partners AS (
        SELECT o.id AS old_id, n.id AS new_id, count(*) OVER (PARTITION BY o.id) AS of_old, count(*) OVER (PARTITION BY n.id) AS of_new
        FROM gone o JOIN come n
          ON CAST(o.tpep_pickup_datetime = n.tpep_pickup_datetime AS INT) + CAST(o.tpep_dropoff_datetime = n.tpep_dropoff_datetime AS INT)
             + CAST(o.total_amount = n.total_amount AS INT) >= 2),
    pairs AS (SELECT old_id, new_id FROM partners WHERE of_old = 1 AND of_new = 1)
    SELECT CASE WHEN n.id IS NULL THEN 'removed' WHEN o.id IS NULL THEN 'added' ELSE 'changed' END AS change,
           o.VendorID AS old_vendor_id, n.VendorID AS new_vendor_id,
           o.passenger_count AS old_passenger_count, n.passenger_count AS new_passenger_count,
           o.total_amount AS old_total_amount, n.total_amount AS new_total_amount,
           o.tpep_pickup_datetime AS old_pickup, n.tpep_pickup_datetime AS new_pickup,
           o.tpep_dropoff_datetime AS old_dropoff, n.tpep_dropoff_datetime AS new_dropoff
    FROM gone o LEFT JOIN pairs p ON o.id = p.old_id FULL JOIN come n ON n.id = p.new_id"""
