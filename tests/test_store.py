"""Results that later runs find, and merges that touch only what changes."""

import os
import uuid

from occasio.session import local_path, shared_dir
from occasio.sources import store


def test_versions(spark):
    name = uuid.uuid4().hex
    assert store.current(spark, name) is None
    store.publish(spark.range(3), name, "first input")
    assert store.current(spark, name).count() == 3
    old = store.current(spark, name, "first input")
    store.publish(spark.range(5), name, "second input")
    assert store.current(spark, name).count() == 5 and old.count() == 3
    assert store.current(spark, name, "first input") is None and store.current(spark, name, "second input").count() == 5
    # Another session of the same cluster finds it too.
    assert store.current(spark.newSession(), name).count() == 5


def test_merge_writes_only_touched_buckets(spark):
    name, schema = uuid.uuid4().hex, "id long, value double, flag boolean"
    first = [(i, float(i) if i % 7 else None, i % 2 == 0) for i in range(200)]

    def files():
        root = local_path(shared_dir(spark, "store", name, "rows"))
        return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, fs in os.walk(root) for f in fs if f.endswith(".parquet")}

    def merged(rows):
        return sorted(tuple(r) for r in store.merge(spark.createDataFrame(rows, schema), name, "id", buckets=16).collect())

    assert merged(first) == first
    before = files()
    assert merged(first) == first and files() == before
    changes = [(3, None, True), (500, 1.0, None)]
    assert merged(changes) == sorted([r for r in first if r[0] != 3] + changes)
    after = files()
    assert 1 <= len({os.path.dirname(f) for f in before.keys() - after.keys()}) <= 2
    assert merged(changes + first[:2]) == sorted([r for r in first if r[0] != 3] + changes) and files() == after
