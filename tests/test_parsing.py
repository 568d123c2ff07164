"""Tests that compare queries on raw values with hand-computed results. All people are synthetic."""

from tests.support import assert_rows, write_data_folder
from wildledger.queries import parsing, people


def test_regex_rewrite_changes_only_notes_with_dates(spark, tmp_path):
    cases = {
        "vu le 01/02/2020, revu le 03/04/2021\npar X": "2021-04-03",
        " 5/6/2019 ok": "2019-6-5",
        "oui/non $1": "oui/non $1",
        "le 01/02/20": "le 01/02/20",
        "": "",
        None: None,
    }
    rows = [{"id_obs": i, "decision_validation": note} for i, note in enumerate(cases)]
    result_df = parsing.regex_rewrite(
        spark, write_data_folder(tmp_path, src_sightings=rows)
    )
    assert_rows(result_df, cases.items(), "note", "rewritten")


def test_comparisons_follow_three_valued_logic(spark, tmp_path):
    input_cols = [
        "statut_validation",
        "decision_validation",
        "effectif",
        "effectif_min",
    ]
    cases = {
        ("validée", "ok", 2, 5): (True, True, False, True),
        ("à valider", "1/2/2020", 0, None): (False, False, True, False),
        ("non valide", "", 2, None): (True, True, False, None),
        (None, None, None, None): (None, None, None, None),
    }
    rows = [
        {"id_obs": i} | dict(zip(input_cols, values)) for i, values in enumerate(cases)
    ]
    result_df = parsing.null_aware_predicates(
        spark, write_data_folder(tmp_path, src_sightings=rows)
    )
    assert_rows(
        result_df,
        cases.values(),
        "is_judged",
        "note_lacks_date",
        "counted_none",
        "counted_below_bound",
    )


def test_distinct_people_deduplicates_accounts_without_merging_by_name(spark, tmp_path):
    accounts = [
        (1, "Martin", "Ana", None, 1),
        (2, " martin", "Ana", None, 1),
        (2, "MARTIN", "Ana ", None, 1),
    ]
    folder = write_data_folder(
        tmp_path,
        src_people=[*accounts, (3, None, None, None, 1)],
        src_organisations=[(1, "Club")],
    )
    expected = [
        (1, "MARTIN", "Ana", "MARTIN Ana"),
        (2, "MARTIN", "Ana", "MARTIN Ana"),
        (3, None, None, ""),
    ]
    assert_rows(
        people.distinct_people(spark, folder),
        [(*person, None, "Club", False) for person in expected],
    )
