"""Property checks on small generated tables."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.operators import markets, routes, splits

SLOW = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(st.lists(st.tuples(st.integers(0, 40), st.sampled_from("xyz")), min_size=1, max_size=60),
       st.integers(1, 7))
def test_stratified_split_is_complete_exact_and_stable(spark, rows, parts):
    df = spark.createDataFrame([(f"p{k}", lab) for k, lab in rows], "post_id STRING, label STRING")
    a = sorted(tuple(r) for r in splits.split_stratified(df, "post_id", "label", bits=2).collect())
    b = sorted(tuple(r) for r in splits.split_stratified(df.repartition(parts), "post_id", "label",
                                                          bits=2).collect())
    assert a == b and len(a) == len(rows)
    n_train = sum(1 for r in a if r[2] == "train")
    assert n_train == (len(rows) * 4) // 5


@SLOW
@given(st.lists(st.integers(0, 30), min_size=1, max_size=50), st.floats(0.05, 0.95))
def test_split_rows_sizes(spark, keys, ratio):
    import math
    from decimal import Decimal
    df = spark.createDataFrame([(k,) for k in keys], "k INT")
    out = splits.split_rows(df, "k", ratio)
    assert out.count() == len(keys)
    assert out.where("split = 'test'").count() == math.ceil(Decimal(len(keys)) * Decimal(str(ratio)))


@SLOW
@given(st.dictionaries(st.tuples(st.sampled_from(["a", "b c", "d-e"]), st.integers(0, 9)),
                       st.floats(0.001, 1e6, allow_nan=False), min_size=1, max_size=15))
def test_wide_long_round_trip(spark, prices):
    rows = [(asset, dt.date(2024, 1, 1) + dt.timedelta(days=d), float(p)) for (asset, d), p in prices.items()]
    daily = spark.createDataFrame(rows, "asset_id STRING, day DATE, price DOUBLE")
    back = markets.from_wide(markets.to_wide(daily))
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 999), st.integers(0, 999)), min_size=1, max_size=12),
       st.integers(0, 2 ** 31))
def test_tours_are_permutations(coords, seed):
    import numpy as np
    names = np.array([f"s{i}" for i in range(len(coords))])
    found = routes.evolve_tours(names, np.array(coords, dtype=float), np.random.default_rng(seed),
                                generations=20)
    assert len(found) == 50
    for order, length in found:
        assert sorted(order.tolist()) == list(range(len(coords)))
        assert length >= 0
