"""Tests for matching organisations by code and name. All names and misspellings are synthetic."""

import random
from collections import Counter, defaultdict

import pytest

from tests.support import assert_rows, to_records, shuffling_at_most
from triagelake.identity import aliases, crosswalk, fuzzy
from triagelake.queries import identity
from triagelake.sources.datasets import PROVIDERS
from triagelake.sources.tables import SourceTables

ALIASES_SCHEMA = "code string, name string, is_provider boolean"


@pytest.mark.parametrize(
    "common_above", [3, 1000], ids=["with common names", "with rare names only"]
)
def test_crosswalk_matches_brute_force(frame, common_above):
    rng = random.Random(6)
    names = [
        None,
        *["placeholder"] * 20,
        *["unknown"] * 10,
        *(f"name_{i}" for i in range(120)),
    ]
    rows = {(f"P{rng.randrange(60)}", rng.choice(names), True) for _ in range(110)}
    rows |= {
        (f"{rng.choice('DDDP')}{rng.randrange(60)}", rng.choice(names), False)
        for _ in range(110)
    }
    names_by_code = {True: defaultdict(set), False: defaultdict(set)}
    for code, name, is_provider in rows:
        names_by_code[is_provider][code] |= {name} - {None}

    def get_expected_match(code: str, detail_names: set) -> tuple:
        if code in names_by_code[True]:
            return code, code, "code", 1
        candidates = [
            provider
            for provider, provider_names in names_by_code[True].items()
            if detail_names & provider_names
        ]
        if len(candidates) == 1:
            return code, candidates[0], "name", 1
        return code, None, "ambiguous" if candidates else "none", len(candidates)

    expected = [get_expected_match(*detail) for detail in names_by_code[False].items()]
    assert {row[2] for row in expected} == {"code", "name", "ambiguous", "none"}
    assert_rows(
        crosswalk.code_crosswalk(frame(list(rows), ALIASES_SCHEMA), common_above),
        expected,
    )


def get_proposed_matches(frame, providers: list[tuple], detail_names: list[str]):
    """Return fuzzy match proposals, using each detail name as its own code, unmatched in the crosswalk."""
    rows = [(code, name, True) for code, name in providers] + [
        (name, name, False) for name in detail_names
    ]
    unmatched_df = frame(
        [(name, "none") for name in detail_names],
        "detail_code string, matched_by string",
    )
    return fuzzy.propose_providers(frame(rows, ALIASES_SCHEMA), unmatched_df)


def test_fuzzy_matching_handles_name_variants(frame):
    similar_providers = [
        (f"C{i}", f"college_hospitals_of_town{i:03}x{i:03}") for i in range(300)
    ]
    providers = [
        ("A", "ashwick_general_hospital_trust"),
        ("A2", "ashwick_general_hospital_annex"),
        ("B", "brindlemoor_minor_injury_unit"),
        ("D", "dunmere_acute_care_trust"),
        ("E1", "elmstead_eye_infirmary"),
        ("E2", "elmstead_eye_infirmary"),
    ]
    expected = {
        "ashwick_gen_hosp": ("A", 1, "proposed"),
        "brindlemoor_miu": ("B", 1, "proposed"),
        "brindelmoor_minor_injry": ("B", 1, "proposed"),
        "dunmere": ("D", 1, "proposed"),
        "dunmere_care": ("D", 1, "proposed"),
        "dunmere_acutecare": ("D", 1, "proposed"),
        "the_dunnmere_acute_care_north_site": ("D", 1, "proposed"),
        "colege_hosps_town123x123": ("C123", 1, "proposed"),
        "elmstead_eye_inf": ("E1", 2, "ambiguous"),
        "college_hosps": ("C0", 300, "ambiguous"),
        "college_hospitals_of_nowhere": (None, 0, "none"),
        "foxley_minor_injury_unit": (None, 0, "none"),
        "the": (None, 0, "none"),
    }
    proposals_df = get_proposed_matches(
        frame, providers + similar_providers, list(expected)
    )
    assert_rows(
        proposals_df.select("detail_name", "provider_code", "candidates", "status"),
        [(name, *proposal) for name, proposal in expected.items()],
    )


def test_flags_ties_as_ambiguous_and_low_similarity_as_weak(frame):
    providers = [
        ("A", "bolton_general_hospital"),
        ("B", "boston_general_hospital"),
        ("C", "boston_eye_clinic"),
        ("D", "royal_trust"),
        ("E1", "elmstead_north_clinic"),
        ("E2", "elmstead_south_clinic"),
        ("F", "foxley_north_clinic"),
        ("F", "foxley_south_clinic"),
    ]
    expected = {
        "boton_general_hospital": ("A", 2, "ambiguous"),
        "boton_eye_clinic": ("C", 1, "proposed"),
        "royal_zedbury_childrens_eye_infirmary": ("D", 1, "weak"),
        "elmstead_north_south_clinic": ("E1", 2, "ambiguous"),
        "foxley_north_south_clinic": ("F", 1, "proposed"),
    }
    proposals_df = get_proposed_matches(frame, providers, list(expected)).select(
        "detail_name", "provider_code", "candidates", "status"
    )
    assert_rows(
        proposals_df, [(name, *proposal) for name, proposal in expected.items()]
    )


def test_misspelled_names_match_original_provider(spark, frame, sample_tables):
    aliases_df = aliases.build_aliases(
        SourceTables(spark, sample_tables).raw([PROVIDERS])
    )
    providers = sorted(to_records(aliases.filter_provider_aliases(aliases_df).dropna()))
    rng, expected = random.Random(8), {}
    for name, provider_count in Counter(name for _, name in providers).items():
        short_name = (
            name.replace("hospital_", "hosp_")
            .replace("centre", "ctr")
            .removesuffix("_trust")
        )
        typo_index = rng.choice(
            [index for index, letter in enumerate(short_name) if letter != "_"]
        )
        expected[
            short_name[:typo_index]
            + rng.choice(["", "q", "q" + short_name[typo_index]])
            + short_name[typo_index + 1 :]
        ] = (name, provider_count)

    proposals_df = get_proposed_matches(frame, providers, list(expected)).filter(
        "status != 'none'"
    )
    matches = {
        row[0]: row[1:]
        for row in to_records(
            proposals_df.select("detail_name", "provider_name", "candidates")
        )
    }
    assert matches.items() <= expected.items()
    assert len(matches) >= 0.95 * len(expected)


def test_proposes_provider_for_every_unmatched_sample_name(spark, sample_tables):
    proposals = to_records(
        identity.proposed_providers(spark, sample_tables).select(
            "detail_name", "provider_name"
        )
    )
    assert proposals
    for detail_name, provider_name in proposals:
        assert max(detail_name.split("_"), key=len) in provider_name


def test_shortened_names_without_full_name_match_are_not_shuffled(spark, frame):
    rng = random.Random(8)
    words = ["".join(rng.choices("bcdfghklmnpr", k=9)) for _ in range(60)]
    names = ["_".join(rng.sample(words, 8)) for _ in range(3000)]
    aliases_df = frame(
        [(f"P{i}", name, True) for i, name in enumerate(names)], ALIASES_SCHEMA
    )
    expected = [
        (names[0], "P0"),
        (names[1].partition("_")[2], "P1"),
        (f"{names[2]}_annexe", "P2"),
    ]
    with shuffling_at_most(spark, 1000 * len(names)):
        matched_df = fuzzy.match_names(
            frame([row[:1] for row in expected], "name string"), aliases_df
        )
        assert_rows(matched_df.select("name", "provider_code"), expected)
