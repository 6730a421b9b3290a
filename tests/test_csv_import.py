from pyspark.sql import types as T

from riskframe.operators import profile
from riskframe.plans.csv_import import import_csv_tables
from riskframe.sources.csv_tables import scan_csv_table, write_csv_table
from riskframe.sources.tables import read_table

SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("note", T.StringType()), T.StructField("amount", T.StringType()),
    T.StructField("share", T.DoubleType()), T.StructField("flag", T.IntegerType()),
])


def test_any_text_comes_back(spark, tmp_path):
    texts = ["a,b", 'say "x"', '"', "two\nlines", "cr\r\nlf", "\r", " both ends ", "back\\slash", 'end\\"', "\t", "#", "é🙂", "null", "NaN", ",", None, ""]
    rows = [(i, t, None, i / 3, 1) for i, t in enumerate(texts)]
    write_csv_table(spark.createDataFrame(rows, SCHEMA).repartition(3), str(tmp_path / "t.csv"))
    got = scan_csv_table(spark, str(tmp_path / "t.csv"), SCHEMA).orderBy("id").collect()
    assert [(r.id, r.note, r.share, r.unreadable) for r in got] == [(i, t or None, i / 3, None) for i, t in enumerate(texts)]


def test_unreadable_cells_are_set_aside(spark, tmp_path):
    # Made-up cells, some of them no numbers.
    lines = ["id,note,amount,share,flag", "1,x, 6.1e-01 ,0.5,1", "2,,n/a,half,7.5", "9223372036854775808,y,,-0.0,", "2,,n/a,half,7.5"]
    (tmp_path / "t.csv").write_text("\n".join(lines) + "\n")
    out = str(tmp_path / "out")
    report = import_csv_tables(spark, str(tmp_path), {"t": SCHEMA}, {"t": ["amount"]}, out).collect()
    assert {r.column_name: tuple(r)[2:] for r in report} == {
        "id": (1, 4, 1, 1, 2), "note": (2, 4, 2, 0, 2), "amount": (3, 4, 3, 2, 1), "share": (4, 4, 2, 2, 2), "flag": (5, 4, 3, 2, 1),
    }
    assert sorted(r.amount or 0 for r in read_table(spark, f"{out}/tables", "t").collect()) == [0, 0, 0, 0.61]
    kept = {r.id: {c.column_name: c.text for c in r.unreadable} for r in read_table(spark, f"{out}/quarantine", "t").collect()}
    assert kept == {2: {"amount": "n/a", "share": "half", "flag": "7.5"}, None: {"id": "9223372036854775808"}}


def test_a_wide_import_is_counted_in_shares(spark, tmp_path, monkeypatch):
    """Values that come in several blocks and tasks count once."""
    monkeypatch.setattr(profile, "BLOCK_BYTES", 1)
    monkeypatch.setattr(profile, "CELLS_PER_TASK", 500)
    rows = spark.range(2000).selectExpr("id", "if(id % 4 = 0, null, concat('n', id % 4)) as note")
    write_csv_table(rows.repartition(3), str(tmp_path / "t.csv"))
    report = import_csv_tables(spark, str(tmp_path), {"t": rows.schema}, {}, str(tmp_path / "out")).collect()
    assert {r.column_name: tuple(r)[2:] for r in report} == {"id": (1, 2000, 0, 0, 2000), "note": (2, 2000, 500, 0, 3)}


def test_another_header_stops_the_job(spark, tmp_path):
    (tmp_path / "t.csv").write_text("id,amount,note,share,flag\n1,2,3,4,5\n")
    try:
        scan_csv_table(spark, str(tmp_path / "t.csv"), SCHEMA).collect()
    except Exception as error:
        assert "header" in str(error).lower()
    else:
        raise AssertionError("columns in another order were read by position")
