"""CSV exchange, column naming and the wide matrix round trip."""

import csv as python_csv
import os
import tempfile

import pytest
from pyspark.sql import types as T

from occasio.operators.columns import harmonize_schema, normalize_columns, normalize_name
from occasio.sources import csv, matrix


def test_normalize_name():
    assert normalize_name(" Rented  For! ") == "rented_for"


def test_normalize_collision(spark):
    df = spark.createDataFrame([(1, 2)], "`a b` int, `a_b` int")
    with pytest.raises(ValueError):
        normalize_columns(df)


def test_harmonize(spark):
    df = spark.createDataFrame([(1,)], "bust_size int")
    assert harmonize_schema(df, {"bra_size": ["bra size", "bust_size"]}).columns == ["bra_size"]
    with pytest.raises(ValueError):
        harmonize_schema(df, {"cup": ["cup size"]})


def test_csv_read_quotes_newlines_latin1_and_bad_rows(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "t.csv")
    # Made-up rows for the test: a quoted height, an embedded newline, a Latin-1
    # byte, a missing-value token, an over-long row and a short row.
    text = ('id,height,note\n1,"5\' 8""","two\nlines"\n2,NA,caf\xe9\n3,5ft,a,b,c\n4,5ft\n')
    with open(path, "wb") as fh:
        fh.write(text.encode("latin-1"))
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("height", T.StringType()),
                           T.StructField("note", T.StringType())])
    rows = {r["id"]: r for r in csv.read_csv_table(spark, path, schema, "ISO-8859-1", tolerant=True, null_tokens=csv.NA_TOKENS).collect()}
    assert rows[1]["height"] == "5' 8\"" and rows[1]["note"] == "two\nlines"
    assert rows[2]["height"] is None and rows[2]["note"] == "café"
    assert 3 not in rows and rows[4]["note"] is None


@pytest.mark.parametrize("block", ["20b", "128m"])
def test_csv_records_survive_any_split(spark, block):
    # Made-up fields for the test, with all that needs quotes; small blocks cut most records.
    rows = [("1", 'say ""'.replace('""', '"hi"'), "a\nb\r\nc\n\n\nd" * 5), ("2", " NA\t", "x,y\\"), ("3", None, "\r"), ("4", "\n" * 70, "é\u2028日"), ("5", "", '"'),
            ("6", "\u00a0", None)] * 3
    schema = T.StructType([T.StructField(n, T.StringType()) for n in ("id", "a", "b")])
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("one", "two"):
        with open(os.path.join(folder, name + ".csv"), "w", newline="", encoding="utf-8") as file:
            writer = python_csv.writer(file, lineterminator="\n")
            writer.writerow(schema.names)
            writer.writerows(rows)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        got = [tuple(r) for r in csv.read_csv_table(spark, folder, schema).collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(got, key=str) == sorted(([tuple(v or None for v in r) for r in rows] * 2), key=str)
    other = T.StructType([*schema.fields[:2], T.StructField("c", T.StringType())])
    with pytest.raises(Exception, match="unexpected header"):
        csv.read_csv_table(spark, folder, other).collect()
    with pytest.raises(Exception, match="unexpected header|additional fields"):
        csv.read_csv_table(spark, folder, T.StructType(schema.fields[:2])).collect()


@pytest.mark.parametrize("contexts_per_file", [2, 1000])
def test_matrix_round_trip(spark, contexts_per_file, monkeypatch):
    monkeypatch.setattr(matrix, "CONTEXTS_PER_FILE", contexts_per_file)
    # One column for each of 6,000 products; made-up names, some of which need quotes.
    rows = [(f"c{i % 5}", f"p{i:04}", i / 7) for i in range(6000)] + [("c1", 'a "b", c', 0.1 + 0.2), ("x,\ny", "p0000", 10.0), ("x,\ny", "é", 2.0)]
    means = spark.createDataFrame(rows, "context string, product_code string, mean_rating double")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert tuple(matrix.write_matrix(means, folder + "/m").first())[1:] == (6, 6002)
    assert sorted(tuple(r) for r in matrix.read_matrix(spark, folder + "/m").collect()) == sorted(rows)
    matrix.write_matrix(means.limit(0), folder + "/empty")
    assert matrix.read_matrix(spark, folder + "/empty").count() == 0


def test_arrange_and_coerce(spark):
    from occasio.operators.columns import arrange_columns, coerce_numeric
    df = spark.createDataFrame([("1", "x", "a", "4.5"), ("2", "y", "b", "oops"), ("3", "z", "c", "NaN")],
                               "item_id string, prod_name string, junk string, n string")
    out = arrange_columns(df, first=["product_code", "prod_name"], rename={"item_id": "product_code"}, drop=["junk"])
    assert out.columns == ["product_code", "prod_name", "n"]
    got = [r[0] for r in coerce_numeric(out, ["n"], default=0.0).select("n").collect()]
    assert got == [4.5, 0.0, 0.0]
    assert [r[0] for r in coerce_numeric(out, ["n"]).select("n").collect()] == [4.5, None, None]


def test_short_rows_with_quoted_commas_stay(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "t.csv")
    # Made-up rows for the test.
    with open(path, "w") as fh:
        fh.write('id,a,b\n1,"x, y, z, w"\n2,"p, q",r\n3,a,b,c\n')
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("a", T.StringType()), T.StructField("b", T.StringType())])
    rows = {r["id"]: (r["a"], r["b"]) for r in csv.read_csv_table(spark, path, schema, tolerant=True).collect()}
    assert rows == {1: ("x, y, z, w", None), 2: ("p, q", "r")}


def test_matrix_keeps_blanks_and_line_breaks_in_contexts(spark):
    means = spark.createDataFrame([("pear_party\t", "p1", 7.5), (" pear_party", "p1", 6.0), ("a\nb", "p1", 5.0), ('say "x", y', "p1", 4.0)],
                                  "context string, product_code string, mean_rating double")
    manifest = matrix.write_matrix(means, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/m")
    back = matrix.read_matrix(spark, [r["path"] for r in manifest.collect()])
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in means.collect())


def test_first_row_comes_from_the_first_file(spark):
    from occasio.operators.catalog import first_per_key, with_load_order
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([("k", "first")], "code string, v string").coalesce(1).write.parquet(folder + "/t/part=a")
    many = spark.range(20_000).selectExpr("if(id = 5, 'k', cast(id as string)) code", "concat('later', id) v").coalesce(1)
    many.write.parquet(folder + "/t/part=b")
    table = with_load_order(spark.read.parquet(folder + "/t").select("code", "v"))
    assert first_per_key(table, "code").where("code = 'k'").first()["v"] == "first"
