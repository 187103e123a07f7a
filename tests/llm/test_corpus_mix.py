import os

import pytest

from helpers import assert_same_rows, data_root, duck, rows_of_spark, rows_of_sql
from terrapanel.llm.corpus_mix import CORPUS_MIX_SQL, corpus_mix, corpus_mix_table


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
def test_matches_sql(spark, tables):
    data_dir = os.path.join(data_root(), tables)
    columns, got = rows_of_spark(corpus_mix_table(spark, data_dir))
    assert any(share > 0 for share in (row[columns.index("near_copy_share")] for row in got))
    assert_same_rows(got, rows_of_sql(duck(data_dir), CORPUS_MIX_SQL, columns))


def test_case_white_space_and_odd_rows(spark):
    line = "one two three four five six seven"
    docs = [
        (1, line, "en", "a", 0), (2, line.replace(" ", "　"), "en", "a", 0), (3, line.upper(), "en", "a", 0),
        (4, "short text", "en", None, 0), (5, " short text\n", None, "a", 0), (6, None, None, "a", 0), (7, "  ", None, "a", 0),
        (8, "", None, "a", 0), (9, "a row given twice", "fr", "b", 0), (9, "a row given twice", "fr", "b", 0), (None, line, "fr", "b", 0),
    ]
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, toxic int").repartition(3)
    labels = spark.createDataFrame([(1, 1, "x"), (2, 0, "x"), (3, None, "x"), (9, 0, "x"), (9, 1, "x"), (77, 1, "x")], "doc_id long, toxic int, lang string")
    got = {(r.lang, r.source): tuple(r)[2:] for r in corpus_mix(table, labels).collect()}
    assert got == {
        ("en", "a"): (3, 21, 2 / 3, 2, 0.5),
        ("en", None): (1, 2, 1.0, 0, None),
        (None, "a"): (4, 2, 0.25, 0, None),
        ("fr", "b"): (3, 15, 0.0, 2, 1.0),
    }
    assert corpus_mix(table.limit(0), labels).count() == 0
