"""Phrases, repeated lines and whitening against plain versions, on tables made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import bit_filter, phrases, whitening


def lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def plain_phrases(rows, least, most):
    counts, total, out = {}, Counter(), []
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts.setdefault(lang or "und", Counter()).update(
                tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    for lang, found in counts.items():
        found = {p: a for p, a in found.items() if a >= least}
        rows = []
        for p, a in found.items():
            inside = [b for q, b in found.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if len(p) > 1 and max(inside, default=0) < a:
                score, k = min((1000 * a * total[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(rows)[:most], 1)]
    return sorted(out)


def test_rare_phrases_are_counted_by_hash_only():
    words = [phrases.END, *(f"w{i}".encode() for i in range(40))]  # each pair of them is frequent, hardly any longer phrase is
    text = np.array(random.Random(4).choices(range(1, 41), k=50_000), np.int32)
    proposed, likely = bit_filter.BitFilter(2 ** 14), bit_filter.BitFilter(2 ** 14)

    def given(*held):
        return {length: (hashes, counts) for length, _, hashes, counts in phrases.count_chunk("aa", words, text, 5, proposed, *held)}

    for length in (1, 2):
        hashes, counts = given()[length]
        proposed.add(hashes[counts >= 10])
    border = given()
    for hashes, counts in border.values():
        likely.add(hashes[counts >= 10])
    assert len(border[3][0]) > 30_000 and 1640 <= sum(len(hashes) for hashes, _ in given(likely).values()) < 2000


def test_best_phrases_do_not_depend_on_buckets(spark):
    rows = [("aa", f"p{i} q", i % 7, 1, 1, 1, i % 5) for i in range(300)]
    table = spark.createDataFrame(rows, "lang STRING, phrase STRING, a LONG, l LONG, r LONG, n LONG, score LONG")
    few, many = (sorted((r.rank, r.phrase) for r in phrases.best(table, 20, size).collect()) for size in (1000, 10))
    assert few == many and [k for k, _ in few] == list(range(1, 21))


def test_scores_are_exact_beyond_64_bits(spark):
    big = 3 * 10 ** 15
    rows = [("aa", "", 10 ** 17 + 1), ("aa", "x", big), ("aa", "y", big + 1), ("aa", "x y", big - 1)]
    found = phrases.cohesion(spark.createDataFrame(rows, "lang STRING, phrase STRING, n LONG")).first()
    assert found.score == 1000 * (big - 1) * (10 ** 17 + 1) // (big * (big + 1))


def test_filters_hold_what_was_seen(spark):
    values, others = np.random.default_rng(1).integers(-2 ** 63, 2 ** 63, (2, 5000))
    rows = spark.createDataFrame([(int(v),) for v in np.concatenate([values, values[:500]])], "h LONG").repartition(6)
    once, twice = bit_filter.seen_filters(rows, 20_000)
    assert once.has(values).all() and twice.has(values[:500]).all()
    assert twice.has(values[500:]).mean() < 0.01 and once.has(others).mean() < 0.01


def plain_whitening(vectors, count):
    whole = np.floor(vectors * 256).astype(int)
    fit = np.unique(whole, axis=0)
    centred = fit - fit.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(fit))
    n, sums = len(fit), fit.sum(0)
    deviations = [int(((n * x.astype(object) - sums) ** 2).sum()) for x in whole]
    return deviations, (whole - fit.mean(0)) @ directions[:, ::-1][:, :count] / np.sqrt(values[::-1][:count]), values[::-1][:count] / values.sum()


@pytest.mark.parametrize("dependent", [False, True])
def test_whitening_matches_eigenvectors(spark, dependent):
    vectors = np.random.default_rng(4).normal(size=(300, 6)) * [5, 4, 3, 2, 1, 1e-2] + 7
    if dependent:  # one column repeats another, one never changes
        vectors[:, 4], vectors[:, 5] = vectors[:, 0], 1.5
    vectors[200:] = vectors[0]
    rows = [(i, v) for i, v in enumerate(vectors.tolist())] + [(900, None), (901, [None] * 6), (902, [float("nan")] * 6), (903, [float("inf")])]
    table = spark.createDataFrame(rows, "vec_id LONG, embedding ARRAY<DOUBLE>").withColumn("vector", F.lit("x")).repartition(4)
    deviations, whitened, explained = plain_whitening(vectors, 4)
    got = {(r.vec_id, r.component): r for r in whitening.whiten(table).collect()}
    assert got.keys() == {(i, k) for i in range(300) for k in range(1, 5)}
    for k in range(4):
        mine = np.array([got[i, k + 1].whitened for i in range(300)])
        assert np.allclose(mine, np.sign(mine @ whitened[:, k]) * whitened[:, k], atol=1e-8)
        assert np.isclose(got[0, k + 1].explained, explained[k], rtol=1e-9) and got[0, k + 1].identity_error < 1e-9
    assert [int(got[i, 1].deviation) for i in range(300)] == deviations and got[0, 1].n == 200


def test_whitening_without_variance_gives_no_rows(spark):
    for rows in ([], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whitening.whiten(spark.createDataFrame(rows, "vec_id LONG, embedding ARRAY<FLOAT>")).count() == 0
