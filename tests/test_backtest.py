"""The monthly backtest against SQL that scores each month from its own reviews, and what late arrivals change."""

import os
from datetime import date, datetime

import pytest

from occasio.plans import backtest
from tests.oracle import compare, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    ok, message = compare(backtest.backtest_by_month(spark, base), duck(base), backtest.BACKTEST_BY_MONTH_SQL)
    assert ok, message


def test_reviews_count_after_their_arrival(spark):
    rows = [("c", "p", "u", 8.0, datetime(2016, 1, 31, 23)), ("c", "p", "u", 4.0, datetime(2016, 2, 1)), ("c", "p", "w", None, datetime(2016, 5, 1))]
    reviews = spark.createDataFrame(rows, "context string, product_code string, user_id string, rating double, loaded_at timestamp_ntz")
    months = spark.createDataFrame([(date(2016, m, 1),) for m in (1, 2, 4, 6)], "month date")
    got = {r.month.month: (r.n_users, r.n_rated, r.sum_rating, r.n_reviews) for r in backtest.cells_by_month(reviews, months).collect()}
    assert got == {2: (1, 1, 8.0, 1), 4: (1, 2, 12.0, 2), 6: (1, 2, 12.0, 3)}


def test_months_without_news_are_not_shuffled(spark):
    reviews = spark.createDataFrame([("c", "p", "u", 8.0, datetime(2016, 1, 31))], "context string, product_code string, user_id string, rating double, loaded_at timestamp_ntz")
    months = spark.createDataFrame([(date(2016, m, 1),) for m in range(1, 13)], "month date")
    cells = backtest.cells_by_month(reviews, months)
    plan = cells._jdf.queryExecution().executedPlan().toString()
    assert cells.count() == 11 and "Window" not in plan and "hashpartitioning" not in plan
    # The months' means are few; the cells that meet them are not.
    joined = backtest.lists_by_month(cells)._jdf.queryExecution().optimizedPlan().toString()
    assert "rightHint=(strategy=broadcast)" in joined
