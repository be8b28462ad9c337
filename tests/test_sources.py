"""Bronze landing from CSV and the rule-table conform engine, on inline rows."""

import tempfile

from pyspark.sql import functions as F

from funnelstar.operators.conform import ConformSpec, conform_columns
from funnelstar.sources.export import read_export_csv, safe_name


def test_csv_landing_keeps_values_verbatim(spark):
    folder = tempfile.mkdtemp(prefix="fs-csv-")
    # Made-up export rows for the test: a quoted note with a comma, quote and newline, a short row, a long row.
    text = (
        'lead id,Customer Name,notes\r\n'
        'L-1," Lopez, Maria ","said ""call me"", then\nleft"\r\n'
        'L-2,Short Row\r\n'
        'L-3,Long Row,n,extra,fields\r\n'
    )
    with open(f"{folder}/export.csv", "w") as fh:
        fh.write(text)
    df = read_export_csv(spark, folder, header_names=["lead id", "Customer Name", "notes"])
    rows = sorted(df.collect())
    assert df.columns == ["lead_id", "Customer_Name", "notes"]
    assert rows[0] == ("L-1", " Lopez, Maria ", 'said "call me", then\nleft')
    assert rows[1] == ("L-2", "Short Row", None)
    assert rows[2] == ("L-3", "Long Row", "n")


def test_safe_header_names():
    assert [safe_name(h) for h in [" Customer Name ", "lead_id_legacy", "Estimated Value"]] == [
        "Customer_Name", "lead_id_legacy", "Estimated_Value"]


def test_rule_order_and_match_kinds(spark):
    rules = spark.createDataFrame([
        ("source", 10, "contains", "search", "Search Ads"),
        ("source", 20, "contains", "ads", "Other Ads"),
        ("source", 30, "exact", "pa", "Photo App"),
        ("source", 40, "contains", "photo", "Photo App"),
        ("stage", 50, "exact", "won", "won"),
    ], "rule_set string, priority int, match_kind string, pattern string, canonical string")
    texts = [("GOOGLE SEARCH ADS", "Won "), (" pa ", " closed won"), ("papa", None), (None, "WON"), ("PhotoApp", "w")]
    df = spark.createDataFrame(texts, "src string, stg string")
    out = conform_columns(df, rules, [ConformSpec("source", "src", "s"), ConformSpec("stage", "stg", "t")])
    got = sorted((r.src or "", r.s, r.t) for r in out.collect())
    assert got == sorted([("GOOGLE SEARCH ADS", "Search Ads", "won"), (" pa ", "Photo App", "unknown"),
                          ("papa", "Unknown", "unknown"), ("", "Unknown", "won"), ("PhotoApp", "Photo App", "unknown")])


def test_typed_csv_fails_on_a_bad_value(spark):
    import pytest
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    from funnelstar.sources.catalog import read_typed_csv

    folder = tempfile.mkdtemp(prefix="fs-typed-")
    with open(f"{folder}/t.csv", "w") as fh:
        fh.write("k,n\na,1\nb,x\n")
    schema = StructType([StructField("k", StringType()), StructField("n", LongType())])
    with pytest.raises(Exception):
        read_typed_csv(spark, folder, schema).collect()


def test_publish_and_list(spark):
    from funnelstar.session import fresh_folder
    from funnelstar.sources.catalog import list_columns, list_tables, publish

    path = fresh_folder(spark, "t")
    spark.createDataFrame([(1, "a")], "k int, v string").write.parquet(path)
    publish(spark, "funnel_test", {"facts": path}, location=fresh_folder(spark, "db"))
    assert [r.name for r in list_tables(spark, "funnel_test").collect()] == ["facts"]
    assert [(r.ordinal, r.column) for r in list_columns(spark, "funnel_test", ["facts"]).collect()] == [(1, "k"), (2, "v")]
    assert spark.table("funnel_test.facts").count() == 1


def test_export_rows_csv(spark, small_tables):
    from funnelstar import reports
    from funnelstar.operators.dashboard import EXPORT_HEADERS, export_rows

    rows = reports.dashboard_rows(spark, small_tables)
    folder = tempfile.mkdtemp(prefix="fs-export-") + "/out"
    export_rows(rows, folder)
    back = spark.read.option("header", True).option("multiLine", True).csv(folder)
    assert back.columns == [h for _, h in EXPORT_HEADERS]
    assert back.count() == rows.count()
    assert {r.Stalled for r in back.select("Stalled").distinct().collect()} <= {"Yes", "No"}
    import glob
    first = sorted(glob.glob(f"{folder}/part-*.csv"))[0]
    assert open(first, "rb").read().count(b"\r\n") >= 1


def test_landed_export_has_the_profile_of_the_written_one(spark, small_tables):
    """Made-up cells that CSV files often spoil stand beside the given rows."""
    from funnelstar import reports
    from funnelstar.session import fresh_folder
    from funnelstar.sources.export import profile_columns, write_export_csv
    from funnelstar.sources.tables import read_table

    export = read_table(spark, small_tables, "lead_export")
    cells = [None, "", " ", " x ", 'say "hi", you', "two\nlines", "a\\b", '\\"', "é"]
    odd = spark.createDataFrame([[c] * len(export.columns) for c in cells], export.schema)
    export = export.unionByName(odd).unionByName(odd)
    headers = [c.replace("Customer_Name", "Customer Name") for c in export.columns]
    folder = fresh_folder(spark, "export_csv")
    write_export_csv(export.toDF(*headers), folder)
    got = sorted(tuple(r) for r in reports.land_export(spark, folder).collect())
    assert got == sorted(tuple(r) for r in profile_columns(export, headers).collect())
    values = [r.notes for r in export.select("notes").collect()]
    assert got[18] == (19, "notes", "notes", len(values), sum(bool(v) for v in values), len({*values} - {None, ""}), max(len(v or "") for v in values))
    assert got[1][1:3] == ("Customer Name", "Customer_Name")


def test_exported_files_hold_the_records_in_order(spark, small_tables):
    """The first three rows are made up: texts with quotes and line breaks, missing cells, equal values."""
    import glob

    from funnelstar import reports
    from funnelstar.operators.dashboard import export_rows

    given = reports.dashboard_rows(spark, small_tables)
    made = spark.createDataFrame([
        ('Moss, "Ada"', " Ivo ", None, "Ads\nFair", "", "New", 99_000_000.50, "2026-01", 3, 1),
        ("Lind", None, "austin", "Ads", "Closet", "Won", 99_000_000.00, "2026-02", None, 0),
        ("Lind", "", "austin", "Ads", "Closet", "Won", 99_000_000.00, "2026-01", 100, 0),
    ], "customerName string, repName string, showroom string, sourceName string, projectType string, stageName string, "
       "estimatedValue double, yearMonth string, daysIdle int, isStalled int")
    made = made.withColumn("estimatedValue", F.col("estimatedValue").cast("decimal(18,2)"))
    rows = given.unionByName(made, allowMissingColumns=True)
    folder = tempfile.mkdtemp(prefix="fs-export-") + "/out"
    records = [r.record for r in export_rows(rows, folder).orderBy("position").collect()]
    assert records[:3] == [
        '"Moss, ""Ada""", Ivo ,,"Ads\nFair",,New,99000000.5,2026-01,3,Yes',
        "Lind,,austin,Ads,Closet,Won,99000000,2026-01,100,No",
        "Lind,,austin,Ads,Closet,Won,99000000,2026-02,,No",
    ]
    assert len(records) == given.count() + 3
    header = "﻿Customer,Rep,Showroom,Source,Project,Stage,Value,Created month,Days idle,Stalled\r\n"
    written = []
    for path in sorted(glob.glob(f"{folder}/part-*.csv")):
        text = open(path, "rb").read().decode()
        assert text.startswith(header) and text.endswith("\r\n")
        written += text.removeprefix(header).split("\r\n")[:-1]
    assert written == records

    export_rows(rows.where("1 = 0"), f"{folder}-empty")
    assert [open(path, "rb").read().decode() for path in glob.glob(f"{folder}-empty/part-*.csv")] == [header]
