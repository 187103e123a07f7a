"""Reading survey responses and CSV files, optional inputs and CSV output."""

import json
import os

import pytest

from terrapanel.catalog import MissingInputError
from terrapanel.sources.files import read_csv_table, read_header_json, read_optional, write_csv_table
from terrapanel.sources.survey import survey_profiles


def test_header_json_lines_up_columns_by_name(spark, tmp_path):
    # Made-up survey responses: the second file lists its columns in another order.
    a = [["NAME", "DP02_0068PE", "state", "county"], ["Alpha County, Northland", "27.8", "01", "000001"],
         ["Beta County, Northland", "-666666666", "01", "000002"]]
    b = [["state", "county", "NAME", "DP02_0068PE"], ["02", "000003", "Gamma Borough, Southland", "N"],
         ["02", "000004", "Delta Borough, Southland", "31.5"]]
    (tmp_path / "a.json").write_text(json.dumps(a))
    (tmp_path / "b.json").write_text(json.dumps(b, indent=1))
    df = read_header_json(spark, str(tmp_path), ["NAME", "DP02_0068PE", "state", "county"])
    rows = {r["county"]: r for r in df.collect()}
    assert set(rows) == {"000001", "000002", "000003", "000004"}
    assert rows["000003"]["NAME"] == "Gamma Borough, Southland"
    assert rows["000004"]["DP02_0068PE"] == "31.5"
    typed = {r["area_key"]: r["bachelors_or_higher_pct"] for r in survey_profiles(df).collect()}
    assert typed == {"01000001": 27.8, "01000002": None, "02000003": None, "02000004": 31.5}


def test_header_json_header_from_data(spark, tmp_path):
    # Made-up response for the test.
    (tmp_path / "s.json").write_text(json.dumps([["NAME", "state"], ["Northland", "01"]]))
    df = read_header_json(spark, str(tmp_path / "s.json"))
    assert df.columns == ["NAME", "state", "source_file"]
    assert [tuple(r)[:2] for r in df.collect()] == [("Northland", "01")]


def test_header_json_keeps_the_columns_of_all_files(spark, tmp_path):
    # Made-up responses with different columns.
    (tmp_path / "a.json").write_text(json.dumps([["NAME", "state"], ["Northland", "01"]]))
    (tmp_path / "b.json").write_text(json.dumps([["NAME", "DP05_0018E", "state", "county"], ["Alpha", "40.1", "02", "000003"]]))
    (tmp_path / "c.json").write_text("[]")
    df = read_header_json(spark, str(tmp_path)).drop("source_file")
    assert df.columns == ["NAME", "DP05_0018E", "state", "county"]
    assert sorted(tuple(r) for r in df.collect()) == [("Alpha", "40.1", "02", "000003"), ("Northland", None, "01", None)]


def test_csv_round_trip_keeps_text_keys_and_nulls(spark, tmp_path):
    df = spark.createDataFrame([("01001", "Ñandú", None), ("48001", None, "7")], "FIPS string, name string, code string")
    out = str(tmp_path / "out")
    write_csv_table(df, out)
    write_csv_table(df, out)
    back = read_csv_table(spark, out, ["FIPS", "name", "code"])
    assert sorted(tuple(r) for r in back.collect()) == [("01001", "Ñandú", None), ("48001", None, "7")]


def test_latin1_csv(spark, tmp_path):
    p = tmp_path / "l.csv"
    p.write_bytes("FIPS,name\n06001,Doña Ana\n".encode("latin-1"))
    rows = read_csv_table(spark, str(p), encoding="ISO-8859-1").collect()
    assert tuple(rows[0]) == ("06001", "Doña Ana")
    with pytest.raises(MissingInputError):
        read_csv_table(spark, str(p), ["FIPS", "missing"])


def test_read_optional(spark, tmp_path):
    empty = read_optional(spark, [str(tmp_path / "nope")], ["a", "b"])
    assert empty.columns == ["a", "b"] and empty.count() == 0
    path = str(tmp_path / "t.parquet")
    spark.createDataFrame([("x",)], "a string").write.parquet(path)
    got = read_optional(spark, [str(tmp_path / "nope"), path], ["a", "b"])
    assert [tuple(r) for r in got.collect()] == [("x", None)]
    with pytest.raises(MissingInputError):
        read_optional(spark, [path], ["a"], required=["c"])
    with pytest.raises(MissingInputError):
        read_optional(spark, [os.path.join(str(tmp_path), "nope")], ["a"], required=["a"])
