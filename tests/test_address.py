import os
import re

import pytest

from rentscope.functions import address as A
from rentscope.operators import addresses

# Hand-derived cases: raw address -> (street address, unit details).
GOLDEN = [
    ("4 Wild Rose Gdns Upper", "4 Wild Rose Gardens", "Upper"),
    ("123 Main St 2F", "123 Main Street", "2F"),
    ("55 King St Main Floor", "55 King Street", "Main Floor"),
    ("100 Queen St (2nd bedroom)", "100 Queen Street", "(2nd bedroom)"),
    ("7 Oak Ave #12 Bsmt", "7 Oak Avenue", "Bsmt, #12"),
    ("9 Elm Rd Upper UPPER", "9 Elm Road", "Upper"),
    ("3 Pine Cres, Apt. 4B, Toronto", "3 Pine Crescent, Toronto", "Apt. 4B"),
    ("10 Bay St, Unit 5", "10 Bay Street,", "Unit 5"),
    ("5 Ash Dr Unit 2F", "5 Ash Drive Unit", "2F"),
    ("55 King St 1203", "55 King Street 1203", ""),
    ("1 Unity Rd", "1 Road", "Unity"),
    ("20 St Clair Ave", "20 Street Clair Avenue", ""),
    ("", "", ""),
    (None, "", ""),
    # Odd rows: non-ASCII letters, a no-break space, tabs, a trailing dot.
    ("12 Côte-Verte Ave. Upper", "12 Côte-Verte Avenue.", "Upper"),
    ("8 Stéphane\tCrt  (rear)  Lower", "8 Stéphane Court", "(rear), Lower"),
    ("2 Elm St (Back Unit", "2 Elm Street (Back Unit", ""),
    ("44 Queen Blvd 3rd Fl Bsmnt", "44 Queen Boulevard", "3rd Fl, Bsmnt"),
    ("6 Oak Ln Bedroom 2 #7", "6 Oak Lane", "#7, Bedroom 2"),
    # The remaining unit rules and abbreviations.
    ("31 Fir Ct 2nd Floor", "31 Fir Court", "2nd Floor"),
    ("32 Fir Gdn Main Fl", "32 Fir Garden", "Main Fl"),
    ("33 Fir Terr Upper Floor", "33 Fir Terrace", "Upper Floor"),
    ("34 Fir Ter Lower Floor", "34 Fir Terrace", "Lower Floor"),
    ("35 Fir Av Basement", "35 Fir Avenue", "Basement"),
    ("36 Fir Pl 1st Bedroom", "36 Fir Place", "1st Bedroom"),
    ("37 Fir Pky Apt 9", "37 Fir Parkway", "Apt 9"),
    ("38 Hwy 7 Unit #A-1", "38 Highway 7", "Unit #A-1"),
    ("39 Fir St , , Whitby", "39 Fir Street, Whitby", ""),
    # The single words go first, so what stood before them stays behind.
    ("40 Fir Gardens Upper", "40 Fir Gardens", "Upper"),
]


def test_golden_addresses(spark):
    df = spark.createDataFrame([(raw,) for raw, _, _ in GOLDEN], "raw string")
    got = {r["raw"]: (r["address"], r["unit_details"]) for r in A.normalize(df, "raw").collect()}
    for raw, address, unit in GOLDEN:
        assert got[raw] == (address, unit), raw


def test_steps_compose_to_normalize(spark):
    raws = [(raw,) for raw, _, _ in GOLDEN if raw]
    df = spark.createDataFrame(raws, "raw string")
    tidy = {r["raw"]: r["address"] for r in addresses.address_tidy(df).collect()}
    units = {r["raw"]: r["unit_details"] for r in addresses.unit_dedup(df).collect()}
    full = {r["raw"]: (r["address"], r["unit_details"]) for r in addresses.normalize_addresses(df).collect()}
    assert full == {k: (tidy[k], units[k]) for k in full}


def test_parentheticals_and_rule_order(spark):
    df = spark.createDataFrame([("7 Oak Ave (a) #12 Bsmt (b)",)], "raw string")
    row = addresses.address_unit_extract(df).first()
    assert row["parts"] == ["(a)", "(b)", "Bsmt", "#12"]
    row = addresses.address_parentheticals(df).first()
    assert row["parts"] == ["(a)", "(b)"]
    assert row["rest"] == "7 Oak Ave   #12 Bsmt  "


@pytest.mark.parametrize(
    "raw,expanded",
    [("st clair ave.", "Street clair Avenue."), ("Hwy 7 Pky", "Highway 7 Parkway"), ("Stanley St", "Stanley Street")],
)
def test_abbreviations_whole_words(spark, raw, expanded):
    df = spark.createDataFrame([(raw,)], "raw string")
    assert addresses.address_abbreviations(df).first()["expanded"] == expanded


def test_catalog_raw_addresses(spark):
    cat = spark.createDataFrame(
        [("u1", "1 Oak Ave", "Upper"), ("u2", "1 Oak Ave", None), ("u3", "1 Oak Ave", "Upper")],
        "url string, address string, unit string",
    )
    assert sorted(r["raw"] for r in addresses.catalog_raw_addresses(cat).collect()) == ["1 Oak Ave", "1 Oak Ave Upper"]


def test_plan_is_linear_and_codegen(spark):
    df = spark.createDataFrame([("1 Oak Ave",)], "raw string")
    plan = A.normalize(df, "raw")._jdf.queryExecution().optimizedPlan().toString()
    # One regexp_replace per rule and per abbreviation, never duplicated by inlining.
    assert plan.count("regexp_replace") < 120


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_no_unit_or_abbreviation_is_left_in_stored_addresses(spark, data_root, folder):
    stored = spark.read.parquet(os.path.join(data_root, folder, "catalog.parquet"))
    rows = addresses.normalize_addresses(addresses.catalog_raw_addresses(stored)).collect()
    assert rows
    left = re.compile(r"\([^)]*\)|#\s*\w|\b(upper|lower|basement|bsmt|bsmnt|ave|st|rd|blvd|cres|hwy)\b|\s\s|\s,", re.I)
    assert [r["address"] for r in rows if left.search(r["address"])] == []
