"""Zone rankings, volume shifts, forecasts, amount summaries and column keys on small cases; all rows are made up."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from itertools import combinations

import numpy as np

from meterflow import runs
from meterflow.operators import keys
from meterflow.operators.forecast import forecast_error, hourly_zone_trips, zone_demand_forecast
from meterflow.operators.keys import smallest_keys
from meterflow.operators.summaries import QUANTILES, SUMMARY_STEPS, daily_amount_summaries, period_amount_quantiles
from meterflow.operators.zones import FOLLOWED_SHARE, level_runs, zone_flow_ranking, zone_volume_shifts


def test_scores_solve_the_equations_of_the_walk(spark):
    made = random.Random(4)
    month = date(2023, 1, 1)
    # Zones 8 and 9 are only ever reached.
    trips = [(month, made.randint(1, 7), made.choice([1, 1, 1, *range(2, 10)])) for _ in range(60)]
    frame = spark.createDataFrame(trips + [(date(2023, 2, 1), 5, 5)], "pickup_month date, pickup_zone int, dropoff_zone int")
    rows = {(r.pickup_month, r.zone): r for r in zone_flow_ranking(frame.union(frame)).collect()}
    zones = sorted({z for _, *pair in trips for z in pair})
    step = np.full((len(zones), len(zones)), 1 / len(zones))
    for i, zone in enumerate(zones):
        own = [d for _, o, d in trips if o == zone]
        if own:
            step[i] = (1 - FOLLOWED_SHARE) / len(zones) + FOLLOWED_SHARE * np.array([own.count(z) / len(own) for z in zones])
    equations = np.vstack([step.T - np.eye(len(zones)), np.ones(len(zones))])
    exact = np.linalg.lstsq(equations, np.append(np.zeros(len(zones)), 1), rcond=None)[0]
    assert np.allclose([rows[month, z].score for z in zones], exact, atol=1e-11)
    assert [rows[month, z].trips_from for z in zones] == [2 * sum(o == z for _, o, _ in trips) for z in zones]
    assert tuple(rows[date(2023, 2, 1), 5])[1:] == (5, 2, 2, 1.0)


def cost(counts, begins):
    price = 3 * math.log(len(counts)) * np.mean(np.diff(counts) ** 2) / 2
    runs_ = np.split(counts, begins[1:])
    return sum(((r - r.mean()) ** 2).sum() + price for r in runs_)


def test_no_other_division_is_cheaper():
    made = np.random.default_rng(8)
    for _ in range(40):
        counts = made.poisson(20, 9).astype(float) + np.where(np.arange(9) >= made.integers(1, 9), made.integers(0, 40), 0)
        least = min(cost(counts, [0, *cuts]) for k in range(9) for cuts in combinations(range(1, 9), k))
        assert math.isclose(cost(counts, level_runs(counts)), least, rel_tol=1e-9)
    assert level_runs(np.full(9, 3.0)) == [0] == level_runs(np.array([4.0]))


def test_a_closed_street_shows_as_a_shift(spark):
    first, last = date(2023, 1, 1), date(2023, 2, 9)
    trips = [(7, datetime(2023, 1, 1, 9) + timedelta(days=d)) for d in range(40) for _ in range(30 + d % 3 if d < 25 else 4 + d % 2)]
    frame = spark.createDataFrame(trips + [(8, datetime(2023, 1, 5))], "pickup_zone int, tpep_pickup_datetime timestamp_ntz")
    rows = sorted((tuple(r) for r in zone_volume_shifts(frame, first, last).collect()))
    assert [r[:3] for r in rows if r[0] == 7] == [(7, first, date(2023, 1, 25)), (7, date(2023, 1, 26), last)]
    assert rows[0][4] is None and math.isclose(rows[1][4], rows[1][3] - rows[0][3])
    # A single trip in 40 days stands out as a run of its own; together a zone's runs cover all days once.
    assert [(r[2] - r[1]).days + 1 for r in rows if r[0] == 8] == [4, 1, 35]


def test_amounts_from_summaries_stay_within_the_stated_error(spark):
    made = random.Random(6)
    amounts = {1: [round(made.lognormvariate(3, 1), 2) for _ in range(9000)], 2: [7.5] * 3000 + [math.nan] * 200, 4: [-3.0, 5.0]}
    rows = [(date(2023, 1, 1), datetime(2023, 1, day, 5), a) for day, own in amounts.items() for a in own]
    silver = spark.createDataFrame(rows, "pickup_month date, tpep_pickup_datetime timestamp_ntz, total_amount double")
    stored = daily_amount_summaries(silver)
    assert all(r["count"] <= SUMMARY_STEPS for r in stored.groupBy("pickup_day").count().collect())
    got = {(r.last_day.day, r.day_count): r for r in period_amount_quantiles(stored, date(2023, 1, 1), date(2023, 1, 12), (1, 7)).collect()}
    assert len(got) == 24
    for (day, length), row in got.items():
        own = sorted((a for d in range(day - length + 1, day + 1) for a in amounts.get(d, ())), key=lambda a: (a != a, a))
        assert row.trip_count == len(own)
        for name, share in QUANTILES.items():
            if not own:
                assert row[name] is None
                continue
            smaller = sum(a == a and not a >= row[name] for a in own)
            up_to = sum(a <= row[name] for a in own) if row[name] == row[name] else len(own)
            assert smaller <= (share + 0.005) * len(own) and up_to >= (share - 0.005) * len(own)


def test_all_smallest_keys_are_found(spark):
    made = random.Random(9)
    values = [None, math.nan, 0.0, -0.0, 1.0, 2.0]
    for width in (3, 5):
        rows = [tuple(made.choice(values) for _ in range(width)) for _ in range(25)]
        frame = spark.createDataFrame(rows * 2, ", ".join(f"`C {i}` double" for i in range(width)))
        different = {tuple("nan" if v != v else v for v in r) for r in rows}
        keys = [[s for s in combinations(range(width), k) if len({tuple(r[i] for i in s) for r in different}) == len(different)]
                for k in range(1, width + 1)]
        fewest = next(k for k in keys if k)
        assert smallest_keys(frame) == [tuple(f"C {i}" for i in s) for s in fewest]
    assert smallest_keys(frame.limit(1)) == [] == smallest_keys(frame.limit(0))
    assert smallest_keys(spark.createDataFrame([(1, 2), (2, 1)], "a int, b int")) == [("a",), ("b",)]


def test_rare_clashes_rule_out_keys_of_a_large_table(spark, monkeypatch):
    """With few rows to compare at once, sets are tried on a part of their values, then on the stored rows that clash in smaller sets."""
    monkeypatch.setattr(keys, "_COMPARED_ROWS", 300)
    made = random.Random(5)
    rows = [(made.randrange(300), made.randrange(300), made.randrange(40), made.choice([None, 1, 2]), "s") for _ in range(1500)]
    different = set(rows)
    frame = spark.createDataFrame(rows + rows[:9], "a int, b int, c int, d int, e string")
    sets = [[s for s in combinations(range(5), k) if len({tuple(r[i] for i in s) for r in different}) == len(different)] for k in range(1, 6)]
    assert keys.smallest_keys(frame) == [tuple("abcde"[i] for i in s) for s in next(s for s in sets if s)]


def test_forecast_beats_the_plain_one_and_never_sees_the_month(spark, sf001):
    month = date(2023, 5, 1)
    hourly = hourly_zone_trips(runs._routed_trips(spark, sf001), date(2023, 1, 1)).cache()
    forecast = zone_demand_forecast(hourly, date(2023, 1, 1), month)
    assert forecast_error(forecast).first().ratio < 0.95
    assert forecast.count() == 744 * hourly.where("hour < 2880").select("pickup_zone").distinct().count()
    blind = zone_demand_forecast(hourly.where("hour < 2880"), date(2023, 1, 1), month)
    sums = [f.agg({"expected_count": "sum", "trip_count": "sum"}).first() for f in (forecast, blind)]
    assert math.isclose(sums[0]["sum(expected_count)"], sums[1]["sum(expected_count)"]) and sums[1]["sum(trip_count)"] == 0
    plain = forecast.where("hour_start = timestamp_ntz'2023-05-02 18:00:00' AND pickup_zone = 142").first().plain_count
    earlier = hourly.where("pickup_zone = 142 AND hour IN (2754, 2586, 2418, 2250)").agg({"trip_count": "sum"}).first()[0]
    assert plain == (earlier or 0) / 4
    assert zone_demand_forecast(hourly.limit(0), date(2023, 1, 1), month).count() == 0
