import pytest

from tessera.sources.files import read_any, read_csv, write_csv


def _csv(tmp_path, text, name="t.csv"):
    path = tmp_path / name
    path.write_text(text)
    return str(path)


def test_read_csv_all_text_inferred_and_declared(spark, tmp_path):
    path = _csv(tmp_path, "a,b\n1,x\n2,y\n3,z\n")
    assert [f.dataType.simpleString() for f in read_csv(spark, path).schema] == ["string", "string"]
    assert read_csv(spark, path, infer=True).schema["a"].dataType.simpleString() == "int"
    declared = read_csv(spark, path, schema="a BIGINT, b STRING")
    assert [tuple(r) for r in declared.orderBy("a").collect()] == [(1, "x"), (2, "y"), (3, "z")]


def test_read_any_dispatches_by_extension(spark, tmp_path):
    csv_path = _csv(tmp_path, "a,b\n1,x\n")
    assert read_any(spark, csv_path).count() == 1
    spark.range(4).write.parquet(str(tmp_path / "p.parquet"))
    assert read_any(spark, str(tmp_path / "p.parquet")).count() == 4
    with pytest.raises(ValueError, match="unsupported"):
        read_any(spark, str(tmp_path / "points.txt"))


def test_csv_round_trip_keeps_spaces_quotes_and_line_feeds(spark, tmp_path):
    df = spark.createDataFrame([(" lead", 'say "hi"\nthen', None, "")], "a STRING, b STRING, c STRING, d STRING")
    out = str(tmp_path / "out")
    write_csv(df, out)
    back = read_csv(spark, out, schema="a STRING, b STRING, c STRING, d STRING", multiline=True).first()
    # CSV keeps text exactly but reads an empty text back as NULL; tables are published as Parquet.
    assert (back.a, back.b, back.c, back.d) == (" lead", 'say "hi"\nthen', None, None)
