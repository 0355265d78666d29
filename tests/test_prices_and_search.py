"""Price streams, forest parameter search and the per-tag report."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from tessera.plans import flower_model, text_model
from tessera.plans.tag_preparation import read_tagged_posts
from tessera.sources.schemas import FLOWER_SCHEMA, table_path
from tessera.sources.tables import read_text
from tessera.streaming import asset_prices

MONDAY = dt.datetime(2024, 1, 1)


def _message(offset, hours, price, asset="coin"):
    value = json.dumps({"id": asset, "priceUsd": price}).encode()
    return "t", 0, offset, MONDAY + dt.timedelta(hours=hours), None, value


def test_move_is_compared_exactly(spark):
    rows = [("t", 0, k, "coin", MONDAY + dt.timedelta(hours=k), Decimal(p)) for k, p in enumerate(
        ["1.000000000000000000", "1.049999999999999999", "1", "1.050000000000000000"])]
    moves = asset_prices.price_moves(spark.createDataFrame(rows, asset_prices.PRICE_SCHEMA))
    assert [r.offset for r in moves.collect()] == [3]


def test_search_scores_every_sample_once_and_saves_the_best(spark, tmp_path):
    rows = [(k, float(k % 2), 1.0, float(k % 2) * 3, 0.5, "ab"[k % 2]) for k in range(21)]
    rows += [rows[0], (90, None, 1.0, 1.0, 1.0, "a"), (91, 1.0, 1.0, 1.0, 1.0, None)]
    found = flower_model.search_parameters(spark, spark.createDataFrame(rows, FLOWER_SCHEMA), str(tmp_path), folds=2).collect()
    assert len(found) == 6 and {(r.n_scored, r.accuracy) for r in found} == {(21, 1.0)}
    assert [(r.n_estimators, r.criterion) for r in found if r.best] == [(10, "gini")]
    assert json.loads(read_text(spark, f"{tmp_path}/params.json"))["n_trees"] == 10


def test_tag_report_adds_up_to_the_accuracy(spark, sf, tmp_path):
    posts = read_tagged_posts(spark, table_path(sf, "tagged_posts"))
    summary, bundle = text_model.run_text_training(spark, posts, str(tmp_path), max_iter=8)
    trained, rows = summary.first(), text_model.evaluate_tags(spark, bundle).collect()
    assert len(rows) == trained.n_labels
    assert sum(r.n_test for r in rows) == sum(r.n_predicted for r in rows) == trained.n_test
    assert sum(r.hits for r in rows) / trained.n_test == pytest.approx(trained.accuracy)
    assert all(r.hits <= r.hits_top5 <= r.n_test and (r.precision is None) == (r.n_predicted == 0) for r in rows)
