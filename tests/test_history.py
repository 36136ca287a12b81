"""Periods of place details and restated sales. All places and lines here are made up for the tests."""

import datetime as dt
import json
import random
from decimal import Decimal
from itertools import groupby

import pytest

from tests.conftest import assert_same, spark_rows, sql_text
from venuelens.operators import history
from venuelens.plans import sales

T0 = dt.datetime(2025, 1, 1)


def periods(rows):
    """Plain version: walk through each place's responses."""
    out = []
    best = {}
    for n, place, at, result in rows:
        if place is not None and result is not None and n >= best.get((place, at), (-1,))[0]:
            best[place, at] = (n, result)
    for place, moments in groupby(sorted(best), key=lambda k: k[0]):
        state, runs = (None,) * 4, []
        for _, at in moments:
            new = tuple(best[place, at][1].get(c) for c in history.PLACE_FIELDS)
            state = tuple(b if a is None or a == "NaN" else a for a, b in zip(new, state))
            if runs and runs[-1][1] == state:
                runs[-1][2] += 1
            else:
                runs.append([at, state, 1])
        ends = [r[0] for r in runs[1:]] + [None]
        out += [(place, r[0], end, *r[1], r[2]) for r, end in zip(runs, ends)]
    return out


def test_periods_equal_a_walk_through_the_responses(spark):
    rng = random.Random(8)
    rows = []
    for n in range(300):
        result = {"name": rng.choice(["A", "a", None]), "rating": rng.choice([4.0, 4.5, None, "NaN"]),
                  "user_ratings_total": rng.choice([7, None, None]), "price_level": rng.choice([1, 2, None, None, None])}
        rows.append((n, rng.choice(["p", "q", "P", None]), T0 + dt.timedelta(hours=rng.randrange(80)), result if rng.random() < 0.9 else None))
    landed = [(n, "details", None, place, at, 200, json.dumps({"status": "OK", "result": result})) for n, place, at, result in rows]
    landed += [(999, "details", None, "p", T0, 500, landed[0][-1]), (998, "details", None, "p", T0, 200, "{cut")]
    got = history.place_history(spark.createDataFrame(
        landed, "response_id long, endpoint string, site_id long, place_id string, fetched_at timestamp, http_status int, body string"))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == periods(rows)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_restated_sales_equal_sql_and_end_in_daily_demand(spark, folder, request):
    root = request.getfixturevalue(folder)
    got = sales.sales_restatement_job(spark, root).cache()
    assert_same(got, root, sql_text("sales_restatement"))
    assert spark_rows(got.where("is_latest").select("restaurant_id", "ds", "orders", "sales")) == spark_rows(
        sales.daily_demand_job(spark, root).select("restaurant_id", "ds", "orders", "sales"))


def test_booking_day_by_day_equals_booking_at_once(spark, tmp_path):
    rows = [(r, 1, 1, T0 + dt.timedelta(hours=7 * r), T0 + dt.timedelta(hours=7 * r + 30 * (r % 3)), None if r % 4 else Decimal(r)) for r in range(12)]
    spark.createDataFrame(rows + rows[:5], "receipt_id long, line_no int, restaurant_id long, transaction_date timestamp, received_at timestamp, "
                                           "total_amount decimal(12,2)").write.parquet(str(tmp_path / "transactions.parquet"))
    root, out = str(tmp_path), str(tmp_path / "booked")
    days = sorted({r[4].date() for r in rows})
    for day in [*days, days[0]]:  # the first day a second time
        got = sales.sales_restatement_job(spark, root, out, day)
    assert len(days) > 3 and spark_rows(got) == spark_rows(sales.sales_restatement_job(spark, root))
