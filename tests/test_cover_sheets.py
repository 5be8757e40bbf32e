"""Tests for linking cover sheets to providers. The names and their misspellings are synthetic."""

from pyspark.sql.functions import lit

from tests.support import assert_rows, to_records
from triagelake.identity import aliases
from triagelake.identity.cover_sheets import link_cover_sheets
from triagelake.sources.datasets import COVER_SHEETS_TABLE, PROVIDERS
from triagelake.sources.tables import SourceTables

ALIASES_SCHEMA = "code string, name string, is_provider boolean"
CROSSWALK_SCHEMA = "detail_code string, provider_code string"
SHEETS_SCHEMA = "cover_id bigint, period_label string, org_code string, org_name string"


def test_reconciles_name_and_code_matches(frame):
    providers = {
        "A": "ashwick_general_hospital_trust",
        "B": "brindlemoor_minor_injury_unit",
        "C": "college_hospitals_of_kelborborpool",
        "E1": "elmstead_eye_infirmary",
        "E2": "elmstead_eye_infirmary",
        "H": "h_pital_dunmere_trust",
        "S": "st_orrin_s_walk_in_centre",
    }
    cases = [
        (" a ", "ASHWICK GEN. HOSP", "A", "name_and_code"),
        (None, "Brindlemoor Minor Injuries Unit", "B", "name"),
        ("", "Kelborborpool Coll Hosps", "C", "name"),
        (None, "Hopital Dunmere", "H", "name"),
        (None, "Saint Orrin's Walkkin Ctr", "S", "name"),
        ("A", "Brindlemoor MIU", None, "conflict"),
        (None, "Elmstead Eye Infirmary", None, "ambiguous"),
        ("E2", "Elmstead Eye Infirmary", "E2", "code"),
        ("LINKED", None, "B", "code"),
        ("VOTED", "Ashwick General", "A", "name_and_code"),
        ("VOTED", "Ashwick General", "A", "name_and_code"),
        ("VOTED", "Brindlemoor MIU", None, "conflict"),
        ("VOTED", "???", "A", "code"),
        ("TIED", "Ashwick General", "A", "name"),
        ("TIED", "Foxley Minor Injury Unit", None, "none"),
        (None, "", None, "none"),
        (None, None, None, "none"),
    ]
    linked_df = link_cover_sheets(
        frame(
            [(cover_id, None, *case[:2]) for cover_id, case in enumerate(cases)],
            SHEETS_SCHEMA,
        ),
        frame([(*provider, True) for provider in providers.items()], ALIASES_SCHEMA),
        frame([("LINKED", "B"), ("VOTED", None)], CROSSWALK_SCHEMA),
    )
    assert_rows(
        linked_df.select("org_code", "org_name", "provider_code", "matched_by"), cases
    )


def test_name_only_matching_meets_recall_and_precision_thresholds(
    spark, frame, sample_tables
):
    tables = SourceTables(spark, sample_tables)
    sheets_df = tables.read(COVER_SHEETS_TABLE)
    aliases_df = aliases.build_aliases(tables.raw([PROVIDERS]))
    linked_df = link_cover_sheets(
        sheets_df.withColumn("org_code", lit("")),
        aliases_df,
        frame([], CROSSWALK_SCHEMA),
    )
    predictions = dict(to_records(linked_df.select("cover_id", "provider_code")))
    codes = dict(to_records(sheets_df.select("cover_id", "org_code")))
    providers = {row[0] for row in to_records(aliases_df)}
    assert predictions.keys() == codes.keys()

    code_pairs = [
        (predictions[cover_id], code)
        for cover_id, code in codes.items()
        if code in providers
    ]
    n_correct = sum(predicted == expected for predicted, expected in code_pairs)
    assert n_correct >= 0.85 * len(code_pairs) > 0
    assert n_correct >= 0.99 * sum(predicted is not None for predicted, _ in code_pairs)


def test_empty_tables(frame):
    assert link_cover_sheets(
        frame([], SHEETS_SCHEMA), frame([], ALIASES_SCHEMA), frame([], CROSSWALK_SCHEMA)
    ).isEmpty()
