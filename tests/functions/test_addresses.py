"""Tests for address normalization. All addresses and typos are synthetic."""

from geomart.functions.addresses import (
    address_key,
    plain_address,
    standard_street,
    typo_tolerant_hashes,
)
from tests.support import evaluate_column


def check(spark, function, cases):
    assert dict(zip(cases, evaluate_column(spark, function("value"), cases))) == cases


def test_address_key_normalizes_only_case_and_ascii_whitespace(spark):
    cases = {
        " 12  mill\t\r\nrd\x0b": "12 MILL RD",
        "5 Café Straße": "5 CAFÉ STRASSE",
        "5\xa0Dock St": "5\xa0DOCK ST",
        " \n": None,
        None: None,
    }
    check(spark, address_key, cases)


def test_plain_address_strips_notes_accents_and_punctuation(spark):
    cases = {
        "5 CAFÉ ST., REAR": "5 CAFE ST",
        "5 CAFÉ ST (BACK\nDOOR)": "5 CAFE ST",
        "5 MILL/DOCK": "5 MILL DOCK",
    }
    check(spark, plain_address, cases)


def test_standard_street_abbreviates_street_suffix(spark):
    cases = {
        "MILL ROAD GATE 2": "MILL RD",
        "MILL AVENE NE": "MILL AVE NE",
        "OLD COURT STREET": "OLD COURT ST",
        "BROADWAY": "BROADWAY",
    }
    check(spark, standard_street, cases)


def test_typo_tolerant_hashes_overlap_within_one_edit(spark):
    should_match = {
        "MARKT": True,
        "MARKETS": True,
        "MORKET": True,
        "AMRKET": True,
        "MRKT": False,
        "MORKAT": False,
    }
    base_hashes, *variant_hashes = evaluate_column(
        spark, typo_tolerant_hashes("value"), ["MARKET", *should_match]
    )
    assert {
        text: bool(set(base_hashes) & set(hashes))
        for text, hashes in zip(should_match, variant_hashes)
    } == should_match
