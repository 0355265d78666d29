"""The whole pipeline over a small table made up for the test."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import piece_codec
from tessera.session import run_dir

SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"


def rows():
    draw = random.Random(5)
    texts = [" ".join("".join(draw.choices(["ba", "ke", "lo", "mi", "nu", "ra"], k=3)) for _ in range(80)) for _ in range(60)]
    texts += [texts[0], texts[0].upper(), None, "", "12 34", " ".join(reversed(texts[1].split())) + " write to ann@mail.example"]  # an invented address
    return [(i, t, None if i % 9 == 0 else "aa", "a" if i % 3 else None, len(t or "")) for i, t in enumerate(texts)]


@pytest.mark.parametrize("kept", [None, "doc_id < 0"])
def test_stages_keep_clean_documents(spark, kept):
    folder = run_dir(spark, "pipeline-test")
    table = spark.createDataFrame(rows() + rows()[3:4], SCHEMA)
    (table.where(kept) if kept else table).write.parquet(f"{folder}/documents.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    seen = {}
    for name, function in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stage(function(spark, docs, folder), "pipeline-test")
        assert docs.columns == table.columns
        seen[name] = [r.doc_id for r in docs.orderBy("doc_id").collect()]
    if kept:
        assert not any(seen.values()) and corpus_pipeline.run(spark, folder).count() == 0
        return
    assert seen["language"] == sorted([*range(62), 65, 3])
    assert seen["near duplicates"] == seen["personal data"] == [*range(60), 65]
    assert set(seen["mixture"]) <= set(seen["personal data"]) and len(seen["mixture"]) > 60
    assert docs.where(F.col("text").contains("@")).count() == 0
    tokens = corpus_pipeline.run(spark, folder)
    model = piece_codec.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    back = {r.doc_id: r.t for r in tokens.select("doc_id", piece_codec.decode(F.col("ids"), model).alias("t")).collect()}
    assert back == {r.doc_id: r.text for r in docs.collect()}


def test_rows_without_an_id_or_sharing_one_are_kept(spark):
    texts = [r[1] for r in rows()[:12]]
    ids = [7, 7, 7, None, None, 3, 4, 5, 6, 8, 9, 10]
    table = spark.createDataFrame([(i, t, "aa", "a", 1) for i, t in zip(ids + [None, 2], texts + [texts[3], texts[5]])], SCHEMA).repartition(3)
    firsts = corpus_pipeline.drop_near_duplicates(spark, table, "")
    kept = [(r.doc_id, r.text) for r in firsts.collect()]
    assert sorted(kept, key=str) == sorted(zip(ids[:5] + [2] + ids[6:], texts), key=str)
    mixed = corpus_pipeline.mix_sources(spark, firsts, "").collect()
    assert {(r.doc_id, r.text) for r in mixed} == set(kept)  # one source aims at one and a half times its words
    # Made-up contact records without an id.
    names = [(None, f"Zanthippe: +1 555 010 0199 {t}", "aa", "a", 1) for t in texts]
    masked = corpus_pipeline.mask_personal_data(spark, spark.createDataFrame(names + [(i, t * 3, "aa", "a", 1) for i, t in enumerate(texts * 20)], SCHEMA), "")
    assert masked.where("text LIKE '%Zanthippe%'").count() == 0


def test_language_stage_keeps_texts_of_several_languages(spark):
    draw = random.Random(8)
    parts = {"aa": ["ba", "ke", "lo"], "bb": ["mi", "nu", "ra"], "cc": ["zof", "xis", "gep"]}

    def prose(lang: str) -> str:
        return " ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(60))

    texts = [(i, prose(lang), lang) for i, lang in enumerate([*parts] * 20)]
    texts += [(100, " ".join(map(prose, parts)), "aa"), (101, "ภาษา ไทย " * 30 + "ba", None)]
    docs = spark.createDataFrame(texts, "doc_id LONG, text STRING, lang STRING")
    kept = corpus_pipeline.identify_language(spark, docs, "").collect()
    assert sorted(r.doc_id for r in kept) == [*range(60), 100]
