"""Streaming ingestion and aggregates: copies, invalid rows, late rows and restarts."""

import datetime as dt
import os
import tempfile

import pytest

from occasio.sources.tables import RENTAL_REVIEWS
from occasio.streaming import aggregates, ingest

T0 = dt.datetime(2016, 1, 1)


def review(rid, user="u1", item="i1", rating=8.0, occasion="party", body="pear", fit="fit", written=0, loaded=1):
    return (rid, user, item, rating, occasion, body, "dress", None, None, None, None, fit, None, None, None,
            T0 + dt.timedelta(days=written), T0 + dt.timedelta(days=loaded))


# Made-up deliveries for the test: a copy re-sent in a later file, a blank user,
# a rating out of range, a row loaded before it was written, and a late row.
DELIVERIES = [
    [review(1), review(2, user="u2", rating=6.0), review(3, user="  ")],
    [review(1), review(4, rating=12.0), review(5, user="u3", rating=None, fit="small", written=5, loaded=2)],
    [review(6, user="u1", item="i2", rating=10.0, written=3, loaded=300), review(7, user="u2", rating=4.0, occasion=" Party ")],
]


def write_deliveries(spark, folder, batches):
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(batches):
        path = os.path.join(folder, f"part-{i}")
        spark.createDataFrame(rows, RENTAL_REVIEWS).coalesce(1).write.parquet(path)
        for root, _, files in os.walk(path):
            for name in files:
                if name.endswith(".parquet"):
                    target = os.path.join(folder, f"delivery-{i:03d}.parquet")
                    os.link(os.path.join(root, name), target)
                    os.utime(target, (1_600_000_000 + i, 1_600_000_000 + i))


def run_ingest(spark, landing, out):
    stream = ingest.delivery_stream(spark, landing, RENTAL_REVIEWS, 1)
    q = ingest.start_ingest(stream, ingest.rental_invalid_reason(), out + "/table", out + "/quarantine", out + "/checkpoint")
    q.awaitTermination()


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_ingest_dedups_and_quarantines(spark, work):
    landing = os.path.join(work, "landing")
    write_deliveries(spark, landing, DELIVERIES)
    run_ingest(spark, landing, work + "/out")
    table = ingest.read_table(spark, work + "/out/table", RENTAL_REVIEWS)
    assert sorted(r[0] for r in table.select("review_id").collect()) == [1, 2, 6, 7]
    bad = {r[0]: r[1] for r in spark.read.parquet(work + "/out/quarantine").select("review_id", "reason").collect()}
    assert bad == {3: "blank user_id", 4: "rating outside 0..10", 5: "loaded before written"}


def test_ingest_restart_neither_loses_nor_repeats(spark, work):
    landing = os.path.join(work, "landing")
    write_deliveries(spark, landing, DELIVERIES[:2])
    run_ingest(spark, landing, work + "/out")
    write_deliveries(spark, os.path.join(work, "later"), DELIVERIES[2:])
    for name in os.listdir(os.path.join(work, "later")):
        if name.endswith(".parquet"):
            os.link(os.path.join(work, "later", name), os.path.join(landing, "z-" + name))
    run_ingest(spark, landing, work + "/out")
    ids = [r[0] for r in ingest.read_table(spark, work + "/out/table", RENTAL_REVIEWS).select("review_id").collect()]
    assert sorted(ids) == [1, 2, 6, 7]


def test_stream_scores_equal_batch(spark, work):
    from occasio.operators.scoring import bayesian_scores
    from occasio.operators.views import rated_with_context, review_view

    landing = os.path.join(work, "landing")
    write_deliveries(spark, landing, DELIVERIES)
    valid = [r for batch in DELIVERIES for r in batch]
    stream = ingest.delivery_stream(spark, landing, RENTAL_REVIEWS, 1)
    q = aggregates.start_context_scores(stream, work + "/changes", work + "/cp")
    q.awaitTermination()
    got = sorted(tuple(r) for r in aggregates.current_context_scores(spark, work + "/changes").collect())
    batch = spark.createDataFrame(valid, RENTAL_REVIEWS)
    want = sorted(tuple(r) for r in bayesian_scores(rated_with_context(review_view(batch))).collect())
    assert [g[:2] for g in got] == [w[:2] for w in want]
    for g, w in zip(got, want):
        assert g[2:] == pytest.approx(w[2:])


def test_daily_volume_counts_late_rows(spark, work):
    landing = os.path.join(work, "landing")
    write_deliveries(spark, landing, DELIVERIES)
    stream = ingest.delivery_stream(spark, landing, RENTAL_REVIEWS, 1)
    q = aggregates.start_daily_occasion_volume(stream, work + "/changes", work + "/cp")
    q.awaitTermination()
    got = {(str(r[0]), r[1]): (r[2], r[3], r[4]) for r in aggregates.current_daily_occasion_volume(spark, work + "/changes").collect()}
    # Review 6 was written on day 3 and arrived 297 days later: it still counts on day 3.
    assert got[("2016-01-04", "party")] == (1, 1, 10.0)
    assert got[("2016-01-01", "party")] == (5, 5, pytest.approx((8 + 6 + 8 + 12 + 4) / 5))
    assert got[("2016-01-06", "party")] == (1, 0, None)
