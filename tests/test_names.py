"""Finding areas by part of their clean name."""

import os

from helpers import data_root
from terrapanel.catalog import read_table
from terrapanel.plans.names import leaf_area_names, match_area_names


def test_match_area_names_rules(spark):
    # Made-up areas and patterns for the test.
    extract = spark.createDataFrame(
        [
            (' "48000003"', "Santa Clara County, QX"),
            ("48000002", "Santa Rosa County, QX"),
            ("48000002", "Santa Rosa County, QX"),
            ("48000000", "Parent Total, QX"),
            ("1000007", "Ñandú Borough, AB"),
            ("01000008", "Countyville County, AB"),
            ("94000000", "Santa Region"),
            ("bad-key", "Santa Nowhere, QX"),
        ],
        "GeoFIPS string, GeoName string",
    )
    patterns = spark.createDataFrame(
        [
            ("48", "santa"),
            ("48", "  CLARA "),
            ("48", "Parent"),
            ("48", "nowhere"),
            ("01", "ñANDÚ"),
            ("01", "countyville"),
            ("01", ""),
            ("01", "x" * 40),
            ("02", "a"),
        ],
        "parent_code string, pattern string",
    )
    got = {tuple(r) for r in match_area_names(leaf_area_names(extract), patterns).collect()}
    assert got == {
        ("48", "santa", "48000002", "Santa Rosa"),
        ("48", "  CLARA ", "48000003", "Santa Clara"),
        ("01", "ñANDÚ", "01000007", "Ñandú Borough"),
        ("01", "countyville", "01000008", "Countyville"),
        ("01", "", "01000007", "Ñandú Borough"),
    }


def test_pieces_of_all_names(spark):
    """Patterns cut from every area name, some in capitals or between spaces, against a plain scan."""
    areas = leaf_area_names(read_table(spark, os.path.join(data_root(), "odd"), "income_extract"))
    names = [(r.area_key, r.parent_code, r.clean_name) for r in areas.collect() if r.clean_name]
    asked = {("99", "a")}
    for _, parent, name in names:
        piece = name[len(name) % 3 :][: 3 + len(name) % 4]
        asked |= {(parent, f"  {piece} " if len(name) % 3 else piece.upper()), (parent, "~no such area~")}
    want = set()
    for parent, pattern in asked:
        hits = [(key, name) for key, own, name in names if own == parent and pattern.strip().lower() in name.lower()]
        want |= {(parent, pattern, *min(hits))} if hits else set()
    patterns = spark.createDataFrame(sorted(asked), "parent_code string, pattern string")
    assert {tuple(r) for r in match_area_names(areas, patterns).collect()} == want
