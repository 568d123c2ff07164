"""Tests for column expressions on hand-picked values. Names and malformed strings are synthetic."""

import json
import re
import sys
import unicodedata
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, make_df
from wildledger import Corrections
from wildledger.functions import geometry, rules, text
from wildledger.functions import vocabulary as V

RUN_TIME = datetime(2025, 1, 1, tzinfo=UTC)


@pytest.fixture
def check(spark):
    """Return a helper that checks ``columns`` against cases of inputs (per ``input_schema``) then expected outputs."""

    def assert_cases(input_schema, columns, cases):
        assert_rows(make_df(spark, input_schema, cases).select("*", *columns), cases)

    return assert_cases


def test_parses_integers(check):
    valid = [
        ("7", 7),
        (" +007 ", 7),
        ("-0", 0),
        ("9223372036854775807", 2**63 - 1),
        ("-9223372036854775808", -(2**63)),
    ]
    invalid = [
        None,
        "",
        " ",
        "-",
        "1 2",
        "12.0",
        "1e3",
        "\t1",
        "1\n",
        "\u00a01",
        "١",
        "9223372036854775808",
    ]
    check(
        "raw string",
        [text.parse_integer(F.col("raw"))],
        valid + [(raw, None) for raw in invalid],
    )


def test_parses_and_validates_id_lists(check):
    valid = [
        ("23&45", [23, 45], False),
        ("7&7", [7, 7], False),
        (" 7 & -08", [7, -8], False),
        ("", None, False),
        (None, None, False),
    ]
    malformed = [
        (raw, None, True)
        for raw in ("7&", "&7", "7&&8", "7&x", "7,8", " ", "7&9223372036854775808")
    ]
    check(
        "raw string",
        [text.parse_id_list(F.col("raw")), text.is_malformed_id_list(F.col("raw"))],
        valid + malformed,
    )


def test_parses_long_id_list_with_custom_delimiter(check):
    check(
        "raw string",
        [F.size(text.parse_id_list(F.col("raw"), "|"))],
        [("|".join(["12"] * 100_000), 100_000)],
    )


def test_parses_decision_dates(check):
    valid = [
        ("Avis du 05/11/2021 à 09:30", date(2021, 11, 5)),
        ("Vu le 01/02/2020\nrevu le 03/04/2021", date(2021, 4, 3)),
        ("Lot du 01/02/2020 (fin:03/04/2021)", date(2020, 2, 1)),
        ("Relu le 01/02/2020, photo 1/2", date(2020, 2, 1)),
        ("  7/8/20199", date(2019, 8, 7)),
    ]
    invalid = [
        None,
        "",
        "oui/non",
        "le 31/02/2020",
        "le 05/11/21",
        "le 1/2/2020",
        "01/02/2020 puis 05/11/",
        "1/1/0000",
    ]
    check(
        "note string",
        [text.parse_decision_date(F.col("note"))],
        valid + [(note, None) for note in invalid],
    )


def test_normalizes_surnames_and_formats_display_names(check):
    surname = text.normalize_surname(F.col("nom"))
    cases = [
        (" martin ", " Éloi ", "MARTIN", "MARTIN Éloi"),
        ("\tétang", "", "\tÉTANG", "\tÉTANG"),
        (None, "Éloi", None, "Éloi"),
        (None, None, None, ""),
    ]
    check(
        "nom string, prenom string",
        [surname, text.display_name(surname, F.trim("prenom"))],
        cases,
    )


def test_ascii_folding_matches_unicodedata_for_every_character(check):
    all_chars = "".join(
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point <= 0xDFFF
    )
    expected = re.sub("[^a-z]", "", unicodedata.normalize("NFD", all_chars).lower())
    check(
        "raw string",
        [text.fold_to_ascii_letters(F.col("raw")).alias("folded")],
        [(all_chars, expected), (None, None)],
    )


def test_derives_count_columns(check):
    cases = [
        (4, None, None, "Pr", 4, 4, "IND"),
        (None, 2, 6, "No", 2, 6, "IND"),
        (None, 0, 5, "No", 5, 5, "IND"),
        (2, 3, None, "Pr", 3, 2, "IND"),
        (0, None, None, "No", 0, 0, "IND"),
        (None, 0, None, "No", None, 0, None),
        (None, -1, None, "No", None, -1, "IND"),
        (None, None, None, "No", None, None, None),
    ]
    check(
        "effectif int, effectif_min int, effectif_max int",
        rules.alias_columns(rules.counts(Corrections()))[:4],
        cases,
    )


def test_exact_date_overrides_date_range(check):
    start = date(2020, 1, 1)
    exact = date(2020, 1, 5)
    end = date(2020, 1, 9)
    cases = [
        (exact, start, end, exact, exact),
        (None, start, None, start, None),
        (None, end, start, end, start),
    ]
    check(
        "date_obs date, date_debut_obs date, date_fin_obs date",
        rules.alias_columns(rules.date_range()),
        cases,
    )


def test_altitude_is_null_on_decimal_overflow(check):
    cases = [
        (9999, Decimal("9999.00")),
        (-12, Decimal("-12.00")),
        (10000, None),
        (-(2**31), None),
        (None, None),
    ]
    check("elevation int", rules.alias_columns(rules.altitude_range())[:1], cases)


def test_record_is_restricted_without_explicit_permission(check):
    restricted = ("NON", RUN_TIME, "4", "ORG", "ORG V1.0")
    cases = [
        (True, "OUI", None, "0", None, None),
        (False, *restricted),
        (None, *restricted),
    ]
    check(
        "diffusable boolean",
        rules.alias_columns(rules.provisional_sensitivity("ORG", RUN_TIME)),
        cases,
    )


def test_vocabularies_map_labels_to_codes(check):
    validity_cases = [
        ("à valider", "3"),
        ("non valide", "4"),
        (None, "6"),
        ("", "1"),
        ("Non valide", "1"),
        ("validée", "1"),
    ]
    check("statut_validation string", [V.VALIDITY.code()], validity_cases)
    detection_cases = [
        ("Vu", "0", "2"),
        ("Cadavre", "20", "3"),
        ("Indéterminé", "21", "0"),
        ("vu", "21", "1"),
        (None, "21", "1"),
    ]
    check(
        "determination string",
        [V.OBSERVATION_METHOD.code(), V.BIOLOGICAL_STATE.code()],
        detection_cases,
    )
    check(
        "phenologie string",
        [V.SEX.code()],
        [("Femelle", 2), ("MÂLE", 3), ("male", 0), (None, 0)],
    )


def test_recode_can_pass_through_unmapped_labels(check):
    label = F.col("label")
    check(
        "label string",
        [V.recode(label, {"a": "b"}, default=label)],
        [("a", "b"), ("A", "A"), (None, None)],
    )


def test_subject_json_preserves_nulls_and_numeric_types(spark):
    sighting_df = make_df(
        spark, "determination string, type_effectif string", [("Entendu", "Juvénile")]
    )
    subject = json.loads(
        sighting_df.select(
            rules.json_object(rules.subject_columns(Corrections()))
        ).first()[0]
    )
    assert len(subject) == 13
    expected = {
        "obs_methode": "1",
        "occ_sexe": 0,
        "occ_stade_de_vie": 3,
        "preuve_numerique": None,
    }
    assert expected.items() <= subject.items()


def test_source_id_requires_canonical_integer_string(check):
    cases = [
        ("12", 12),
        ("-5", -5),
        *[(origin, None) for origin in ("012", "+12", " 12", "-0", "R-12", "", None)],
    ]
    check("origin string", [rules.source_id(F.col("origin"))], cases)


def test_parses_wkt_point_variants(check):
    invalid = [
        (wkt, None, None)
        for wkt in ("POINT EMPTY", "MULTIPOINT((1 2))", "LINESTRING(1 2,3 4)", None)
    ]
    cases = [("POINT(1 -2.5)", 1.0, -2.5), ("POINT ( 1e3  .5 )", 1000.0, 0.5), *invalid]
    point = F.when(geometry.is_point("wkt"), geometry.parse_point("wkt"))
    check("wkt string", [point["x"], point["y"]], cases)


def test_edges_do_not_connect_separate_rings(check):
    cases = [
        ("MULTIPOLYGON (((0 0, 1 0, 0 1, 0 0)), ((5 5, 6 5, 5 6, 5 5)))", 8, 6),
        ("MULTIPOINT((1 2))", 1, 0),
        ("POLYGON EMPTY", 0, 0),
    ]
    check(
        "wkt string",
        [
            F.size(geometry.vertices("wkt")).alias("vertices"),
            F.size(geometry.edges("wkt")).alias("edges"),
        ],
        cases,
    )
