"""Similar names, funnels, feed gaps and as-of prices against plain versions."""

import datetime as dt
import json
import random
import re

from helpers import duck_rows

from tessera.operators import matching
from tessera.plans import events, text_model

NOON = dt.datetime(2024, 1, 1, 12)


def test_similar_sets_match_comparing_all(spark):
    draw = random.Random(2)
    names = [" ".join(draw.choices("ab cd ef gh ij kl mn op qr st".split(), k=draw.randint(0, 9))) for _ in range(250)]
    names += ["Tea, green (500 g)", "green TEA 500 g!", "tea green 500 kg x", None, "", "--", "Ünit ünit 2", "ünit 2 2"]
    sets = [set(re.findall(r"[^\W_]+", (n or "").lower())) for n in names]
    rows = spark.createDataFrame(list(enumerate(names)), "id INT, name STRING").select("id", matching.word_set(matching.F.col("name")).alias("words"))
    for percent in (80, 60):
        want = {(a, b, len(x & y), len(x | y)) for a, x in enumerate(sets) for b, y in enumerate(sets[: 100])
                if x and y and 100 * len(x & y) >= percent * len(x | y)}
        assert {tuple(r) for r in matching.similar_sets(rows, rows.where("id < 100"), percent).collect()} == want


def test_only_sets_with_several_rare_words_in_common_meet(spark):
    draw, vocabulary = random.Random(3), [f"w{k:03d}" for k in range(400)]  # the rarest word first
    pairs = [(vocabulary[:6], vocabulary[:2] + vocabulary[6:10])]  # two words in common
    for size in (1, 2, 4, 5, 9, 10, 15, 16, 30, 44, 46, 60, 100):
        one = draw.sample(vocabulary, size)
        pairs += [(sorted(one), sorted(one[size * lost // 500:])) for lost in (0, 100)]  # 100 and at least 80 percent
        swapped = size // 9
        pairs.append((sorted(one), sorted(one[swapped:] + draw.sample([w for w in vocabulary if w not in one], swapped))))
    x, y = (matching.meeting_points(matching.F.col(c), 80) for c in "xy")
    rows = spark.createDataFrame(pairs, "x ARRAY<STRING>, y ARRAY<STRING>").select("x", "y", matching.F.arrays_overlap(x, y).alias("meet"))
    for r in rows.collect():
        assert r.meet == (5 * len({*r.x} & {*r.y}) >= 4 * len({*r.x} | {*r.y})) or len(r.x) > 9 and r.meet


def test_similar_sets_are_paired_once_and_without_their_words(spark, monkeypatch):
    staged, write = {}, matching.stage
    monkeypatch.setattr(matching, "stage", lambda df, name: staged.setdefault(name, write(df, name)))
    words = [f"w{k}" for k in range(12)]
    rows = spark.createDataFrame([(k, words[:k] + words[k + 1:]) for k in range(12)] + [(None, words), (12, words), (12, words), (13, []), (14, None)],
                                 "id INT, words ARRAY<STRING>")
    assert matching.similar_sets(rows, rows).count() == 15 * 15
    pairs = staged["similar-sets"]
    assert pairs.count() == 13 * 14 // 2
    assert {kind for _, kind in pairs.dtypes} == {"bigint", "int"}


def test_duplicate_questions_are_all_found(spark, sf):
    folder = sf.replace("sf0.01", "sf0.001")
    words = {}
    for post, title in duck_rows("SELECT post_id, title FROM tagged_posts", folder):
        words.setdefault(post, set()).update(re.findall(r"[^\W_]+", (title or "").lower()))
    want = {(a, b, len(x & y), len(x | y)) for a, x in words.items() for b, y in words.items() if a < b and x and 5 * len(x & y) >= 4 * len(x | y)}
    assert {tuple(r) for r in text_model.duplicate_questions(spark, folder).collect()} == want


def test_funnel_steps_follow_strictly_within_a_day(spark):
    at = lambda hours: NOON + dt.timedelta(hours=hours)
    rows = [(1, 0, "view"), (1, 1, "click"), (1, 1, "signup"), (1, 24, "signup"), (1, 24.01, "purchase"), (1, 0, "view"),
            (2, 0, "view"), (2, 0, "click"), (3, 5, "click"), (None, 0, "view")]
    table = spark.createDataFrame([(u, at(h), kind) for u, h, kind in rows], "user_id LONG, ts TIMESTAMP, event_type STRING")
    assert [r.users for r in events.event_funnel(table).orderBy("step").collect()] == [2, 1, 1, 0]
