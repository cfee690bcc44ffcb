"""As-of joins against a search through all rows."""

import random

import pytest
from pyspark.sql import functions as F

from tickforge.operators.asof import asof_join


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_matches_a_search_through_all_rows(spark, width):
    rng = random.Random(width)
    known = {(key, at): (rng.choice([None, 1.5, 2.5]), rng.random()) for key in ("a", "b", None) for at in rng.sample(range(100), 12)}
    asked = [(i, rng.choice(["a", "b", "c", None]), rng.choice([None, *range(-5, 105)])) for i in range(400)]
    right = spark.createDataFrame([(k, at, *v) for (k, at), v in known.items()], "key string, since int, price double, _value double")
    left = spark.createDataFrame(asked, "id int, key string, at int")
    joined = asof_join(left, right, ["key"], "at", "since", lambda at: F.floor(at / width))
    assert joined.columns == ["id", "key", "at", "price", "_value"]
    got = {r.id: (r.price, r["_value"]) for r in joined.collect()}
    want = {}
    for i, key, at in asked:
        earlier = [t for k, t in known if k == key and at is not None and t <= at]
        want[i] = known[key, max(earlier)] if earlier else (None, None)
    assert got == want


def test_without_keys_or_rows(spark):
    left = spark.createDataFrame([(3,), (9,)], "at int")
    right = spark.createDataFrame([(5, "x")], "since int, name string")
    day = lambda at: F.floor(at / 2)
    assert sorted(map(tuple, asof_join(left, right, [], "at", "since", day).collect())) == [(3, None), (9, "x")]
    assert [r.name for r in asof_join(left, right.limit(0), [], "at", "since", day).collect()] == [None, None]
    assert asof_join(left.limit(0), right, [], "at", "since", day).count() == 0
