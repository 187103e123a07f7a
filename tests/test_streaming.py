"""The streaming ingest ends with the batch ingest's rows, also across a restart."""

import os
import shutil

from terrapanel.catalog import read_table
from terrapanel.plans.ingest import ingest_area_extracts
from terrapanel.streaming.ingest_stream import read_landed_series, start_ingest_stream

from helpers import assert_same_rows


def test_stream_restart_matches_batch(spark, sf0001, tmp_path):
    jobs_df = read_table(spark, sf0001, "jobs_extract")
    gdp_df = read_table(spark, sf0001, "gdp_extract")
    # Land the inputs as several files, with copies of some rows split across files.
    landing = {"jobs_extract": str(tmp_path / "in_jobs"), "gdp_extract": str(tmp_path / "in_gdp")}
    jobs_df.repartition(3).write.parquet(landing["jobs_extract"] + "_all")
    gdp_df.repartition(3).write.parquet(landing["gdp_extract"] + "_all")
    for name, folder in landing.items():
        os.makedirs(folder)
        files = sorted(f for f in os.listdir(folder + "_all") if f.endswith(".parquet"))
        shutil.copy(os.path.join(folder + "_all", files[0]), os.path.join(folder, files[0]))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    q = start_ingest_stream(spark, landing, out, ckpt)
    q.awaitTermination()
    # More files arrive, including a repeat of the first file under a new name.
    for name, folder in landing.items():
        files = sorted(f for f in os.listdir(folder + "_all") if f.endswith(".parquet"))
        for f in files[1:]:
            shutil.copy(os.path.join(folder + "_all", f), os.path.join(folder, f))
        shutil.copy(os.path.join(folder + "_all", files[0]), os.path.join(folder, "repeat-" + files[0]))
    q = start_ingest_stream(spark, landing, out, ckpt)
    q.awaitTermination()
    got = read_landed_series(spark, out)
    want, _ = ingest_area_extracts({"jobs_extract": jobs_df, "gdp_extract": gdp_df})
    cols = got.columns
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r[c] for c in cols) for r in want.collect()])


def test_each_extract_is_read_once_and_every_bad_row_is_kept(spark, tmp_path):
    # Made-up rows: a good key in two spellings, and a footnote and a missing key that come twice each.
    rows = [("01001", 1), (" 01001", 1), ("Note: x", None), ("Note: x", None), (None, 1), (None, 1)]
    years = {"long": ["'5' AS y2001", "'(NA)' AS y2002", "CAST(NULL AS string) AS y2003"], "short": ["'7' AS y2002"]}
    sources = {name: str(tmp_path / name) for name in years}
    for name, folder in sources.items():
        table = spark.createDataFrame(rows, "GeoFIPS string, LineCode long").coalesce(1)
        for _ in range(2):
            table.selectExpr("*", "'A' AS GeoName", f"'{name}' AS TableName", *years[name]).write.mode("append").parquet(folder)
    out = str(tmp_path / "out")
    query = start_ingest_stream(spark, sources, out, str(tmp_path / "ckpt"), max_files_per_trigger=1)
    query.awaitTermination()
    assert sum(progress["numInputRows"] for progress in query.recentProgress) == 2 * 2 * len(rows)
    assert sorted(map(tuple, read_landed_series(spark, out).collect())) == [
        ("long", "00001001", "00", 1, 2001, 5.0, None), ("long", "00001001", "00", 1, 2002, None, "(NA)"),
        ("long", "00001001", "00", 1, 2003, None, None), ("short", "00001001", "00", 1, 2002, 7.0, None)]
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert sorted(map(tuple, quarantine.groupBy("source", "raw_key", "cleaned_key", "line_code").count().collect()), key=str) == [
        ("long", "Note: x", "00Note:x", None, 4), ("long", None, None, 1, 4), ("short", "Note: x", "00Note:x", None, 4), ("short", None, None, 1, 4)]
    assert quarantine.where("raw_row LIKE '%y2001%'").count() == 8
