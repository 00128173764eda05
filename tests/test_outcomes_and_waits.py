"""Jobs that look records up by time, distance, wait or address: reference SQL, and operators against brute force."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from parcelwatch.operators.spatial import pairs_within
from parcelwatch.operators.stats import survival_curve
from parcelwatch.operators.timeline import carry_extremes, running_totals
from parcelwatch.plans import areas, landing, outcomes
from parcelwatch.plans import reference_sql as sql
from tests.compare import assert_same

CASES = [
    ("complaint_enforcement_outcomes", outcomes.complaint_enforcement_outcomes_query, sql.COMPLAINT_ENFORCEMENT_OUTCOMES_SQL),
    ("complaints_outside_license", outcomes.complaints_outside_license_query, sql.COMPLAINTS_OUTSIDE_LICENSE_SQL),
    ("property_timeline", outcomes.property_timeline_query, sql.PROPERTY_TIMELINE_SQL),
    ("service_requests_near_properties", areas.service_requests_near_properties_query,
     sql.SERVICE_REQUESTS_NEAR_PROPERTIES_SQL),
    ("investigation_wait_by_income", areas.investigation_wait_by_income_query, sql.INVESTIGATION_WAIT_BY_INCOME_SQL),
    ("tract_hot_spots", areas.tract_hot_spots_query, sql.TRACT_HOT_SPOTS_SQL),
    ("missing_account_recovery", landing.missing_account_recovery_query, sql.MISSING_ACCOUNT_RECOVERY_SQL),
]


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, duck_sf001, odd, duck_odd, name, job, query):
    assert assert_same(job(spark, sf001), duck_sf001, query) > 0
    assert_same(job(spark, odd), duck_odd, query)


@pytest.mark.parametrize("later", [False, True])
def test_carried_values_equal_brute_force_for_a_busy_key(spark, later):
    r = random.Random(11)

    def made_up(n):
        return [(r.choice(["busy", "busy", "a", "b", None]), dt.datetime(2024, 1, 1) + dt.timedelta(hours=r.randrange(200)) if r.random() < 0.95 else None, i)
                for i in range(n)]

    rows, events = made_up(600), made_up(60)
    got = carry_extremes(
        spark.createDataFrame(rows, "k string, at timestamp_ntz, id long"),
        spark.createDataFrame(events, "k string, at timestamp_ntz, value long"), "k", "at", ["value"], later=later, partitions=7)
    want = []
    for k, at, i in rows:
        near = [v for ek, et, v in events if None not in (k, at, et) and ek == k and (et >= at if later else et <= at)]
        want.append((k, at, i, (min if later else max)(near, default=None)))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_running_totals_equal_brute_force_for_a_busy_key(spark):
    r = random.Random(12)
    rows = [(r.choice(["busy", "busy", "busy", "a", None]), dt.datetime(2024, 1, 1) + dt.timedelta(hours=r.randrange(300)), r.choice([None, 1, -1, 5])) for _ in range(700)]
    rows.append(("a", None, 100))
    got = running_totals(spark.createDataFrame(rows, "k string, at timestamp_ntz, n long"), "k", "at", ["n"], partitions=7)
    moments = {(k, at) for k, at, _ in rows if k and at}
    want = {(k, at, sum(n or 0 for ek, et, n in rows if ek == k and et and et <= at)) for k, at in moments}
    assert {tuple(x) for x in got.collect()} == want and got.count() == len(want)


def test_distance_pairs_equal_brute_force(spark):
    r = random.Random(5)
    centres = [(-75.1, 40.0), (179.9999, 10.0), (-179.9999, 10.0), (30.0, 85.0)]

    def made_up(n):
        spots = [(c[0] + r.uniform(-0.003, 0.003), c[1] + r.uniform(-0.003, 0.003)) for c in r.choices(centres, k=n)]
        return [(i, x - 360 if x > 180 else x + 360 if x < -180 else x, y) for i, (x, y) in enumerate(spots)] + [(n, None, 1.0)]

    places, points = made_up(150), made_up(150)
    got = pairs_within(spark.createDataFrame(places, "a long, x double, y double"),
                       spark.createDataFrame(points, "b long, px double, py double"), 150.0)

    def apart(x1, y1, x2, y2):
        a, b, c, d = map(math.radians, (x1, y1, x2, y2))
        return 2 * 6378137 * math.asin(math.sqrt(math.sin((d - b) / 2) ** 2 + math.cos(b) * math.cos(d) * math.sin((c - a) / 2) ** 2))

    want = [(a, b) for a, x, y in places[:-1] for b, px, py in points[:-1] if apart(x, y, px, py) <= 150]
    assert len(want) > 100 and sorted(tuple(p) for p in got.select("a", "b").collect()) == want


def test_survival_curve_of_a_worked_example(spark):
    # made up: ends after 1, 2, 2 and 4 days; two others were last seen waiting after 2 and 3 days
    waits = spark.createDataFrame([("g", d, e) for d, e in ((1, True), (2, True), (2, True), (2, False), (3, False), (4, True))], "g string, d int, e boolean")
    curve = {r["d"]: (r["at_risk"], r["e"], round(r["waiting_share"], 9)) for r in survival_curve(waits, "g", "d", "e").collect()}
    assert curve == {1: (6, 1, round(5 / 6, 9)), 2: (5, 2, 0.5), 4: (1, 1, 0.0)}


def test_a_new_license_never_adds_a_complaint(spark):
    day = dt.datetime(2024, 5, 1)
    complaints = spark.createDataFrame([(i, "1", "X", day + dt.timedelta(days=i)) for i in range(40)], "cartodb_id long, opa_account_num string, complaintcodename string, complaintdate timestamp_ntz")
    held = [("1", "Hazardous Materials", day + dt.timedelta(days=a), b and day + dt.timedelta(days=b)) for a, b in ((2, 5), (4, 9), (20, 21), (35, None))]
    schema = "opa_account_num string, licensetype string, initialissuedate timestamp_ntz, expirationdate timestamp_ntz"
    left = [{r["cartodb_id"] for r in outcomes.complaints_outside_license(complaints, spark.createDataFrame(held[:n], schema)).collect()} for n in range(5)]
    assert left[4] == set(range(40)) - {*range(2, 10), 20, 21, *range(35, 40)}
    assert all(b < a for a, b in zip(left, left[1:]))
