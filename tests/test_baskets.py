"""Items ordered together, against the reference SQL and a worked example."""

import pytest

from tests.conftest import assert_same, sql_text
from venuelens.operators.baskets import menu_pairs
from venuelens.plans import sales


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_pairs_equal_sql(spark, folder, request):
    root = request.getfixturevalue(folder)
    got = sales.menu_pairs_job(spark, root)
    assert_same(got, root, sql_text("menu_pairs"))


def test_lift_of_three_shared_receipts_in_ten(spark):
    baskets = ["AB", "AB", "AB", "A", "B", "B", "C", "C", "C", "CC"]
    lines = [(1, r, item) for r, items in enumerate(baskets) for item in items]
    got = menu_pairs(spark.createDataFrame(lines, "restaurant_id long, receipt_id long, menu_item string")).collect()
    assert [tuple(r) for r in got] == [(1, "A", "B", 3, 4, 5, 1.5)]
