"""Reviews placed in stored body clusters, against a plain computation."""

import numpy as np
import pytest

from occasio.plans import later_reviews
from occasio.sources import store

ROWS = "source string, review_id long, rented_for string, height_cm double, size_numeric double, band string, cup string"


def test_rows_are_placed_by_stored_values_alone(spark):
    rng = np.random.default_rng(5)
    earlier = [("rental", i, "work", float(h) if i % 9 else None, float(s) if i % 8 else None, str(b) if i % 7 else "unknown", c)
               for i, (h, s, b, c) in enumerate(zip(rng.integers(150, 185, 200), rng.integers(2, 30, 200), rng.integers(30, 42, 200),
                                                    rng.choice(list("abcd"), 200)))]
    store.publish(later_reviews.fit_body_model(spark.createDataFrame(earlier, ROWS).checkpoint()), "test_body_model")
    model = store.current(spark.newSession(), "test_body_model")
    later = [("rental", 1, " Work ", 170.0, 8.0, "34", "b"), ("rental", 2, None, None, None, "unknown", "unknown"),
             ("rental", 3, "party", 230.0, 90.0, "60", "zz"), ("rental", 4, "party", 100.0, 0.0, "20", None)]
    got = {r.review_id: r for r in later_reviews.place(spark.createDataFrame(later, ROWS), model).collect()}
    assert len(got) == len(later)

    columns = [np.array([np.nan if v is None else v for v in values], dtype=float) for values in (
        [r[3] for r in earlier], [r[4] for r in earlier], [None if r[5] == "unknown" else float(r[5]) for r in earlier])]
    medians = [np.nanmedian(c) for c in columns]
    filled = [np.where(np.isnan(c), m, c) for c, m in zip(columns, medians)]
    prototypes = model.first().prototypes
    assert len(prototypes) == 10
    for _, key, occasion, height, size, band, cup in later:
        row, values = got[key], (height, size, None if band == "unknown" else float(band))
        z = [((m if v is None else v) - f.mean()) / f.std() for v, m, f in zip(values, medians, filled)]
        assert (row.height_z, row.size_z, row.band_z) == pytest.approx(z)
        costs = {p.cluster_id: sum((a - b) ** 2 for a, b in zip(z, (p.height_z, p.size_z, p.band_z))) + 0.5 * (cup != p.cup) for p in prototypes}
        assert row.cost == pytest.approx(min(costs.values())) and costs[row.cluster_id] == pytest.approx(row.cost)
        centre = next(p for p in prototypes if p.cluster_id == row.cluster_id)
        assert (row.centre_height_z, row.centre_size_z, row.centre_band_z, row.centre_cup) == tuple(centre)[1:5]
        assert row.context == (f"cluster_{row.cluster_id}_{occasion.strip().lower()}" if occasion else None)
    low, high = np.nanmin(columns[1]), np.nanmax(columns[1])
    assert [got[i].size_scaled for i in (1, 2, 3, 4)] == [pytest.approx(10 * (8 - low) / (high - low)), None, 10.0, 0.0]
    alone = later_reviews.place(spark.createDataFrame(later[:1], ROWS), model).collect()
    assert alone == [got[1]]


def test_later_runs_do_not_fit_again(spark, sf0001, monkeypatch):
    first = later_reviews.place_later_reviews(spark, sf0001).collect()
    assert first and len({r.review_id for r in first}) == len(first)

    def fail(rows):
        raise AssertionError("fitted again")

    monkeypatch.setattr(later_reviews, "fit_body_model", fail)
    assert sorted(later_reviews.place_later_reviews(spark, sf0001).collect(), key=lambda r: r.review_id) == sorted(first, key=lambda r: r.review_id)
