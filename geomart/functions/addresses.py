"""Street address normalization and fuzzy matching."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from geomart.functions.columns import ColumnOrName, as_column, collection_literal

# Street suffixes and their postal abbreviations.
STREET_SUFFIXES = {
    "AVENUE": "AVE",
    "BOULEVARD": "BLVD",
    "COURT": "CT",
    "DRIVE": "DR",
    "HIGHWAY": "HWY",
    "LANE": "LN",
    "PARKWAY": "PKWY",
    "PLACE": "PL",
    "ROAD": "RD",
    "STREET": "ST",
    "TERRACE": "TER",
    "WAY": "WAY",
}

# Accented uppercase Latin letters and their unaccented equivalents.
_ACCENTED = "".join(
    c
    for c in map(chr, range(0xC0, 0x180))
    if c.isupper() and unicodedata.normalize("NFD", c) != c
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", c)[0] for c in _ACCENTED)

_TRAILING_NOTE_PATTERN = r'(?s)\s*([,;"\\(#]| - ).*'


def _build_suffix_variants() -> dict[str, str]:
    """Map full and abbreviated suffixes to the abbreviation. Long suffixes also match with one letter missing."""
    variants = {}
    for suffix, abbreviation in STREET_SUFFIXES.items():
        typos = (
            [suffix[:i] + suffix[i + 1 :] for i in range(len(suffix))]
            if len(suffix) > 5
            else []
        )
        variants |= dict.fromkeys([suffix, abbreviation, *typos], abbreviation)
    return variants


def address_key(address: ColumnOrName) -> Column:
    """Uppercase an address and normalize its whitespace. Blank addresses become null."""
    address = as_column(address)
    return F.when(
        address.rlike(r"\S"), F.trim(F.regexp_replace(F.upper(address), r"\s+", " "))
    )


def plain_address(key: ColumnOrName) -> Column:
    """Strip the trailing note, accents and punctuation from an address key."""
    unaccented = F.translate(
        F.regexp_replace(key, _TRAILING_NOTE_PATTERN, ""), _ACCENTED, _UNACCENTED
    )
    stripped = F.regexp_replace(unaccented, r"[\p{M}.]", "")
    return F.trim(F.regexp_replace(stripped, r"[^\p{L}\p{N}]+", " "))


def standard_street(text: ColumnOrName) -> Column:
    """Standardize a street to its name, abbreviated suffix and directional, dropping any trailing gate, unit, etc."""
    suffix_variants = _build_suffix_variants()
    suffix_pattern = "|".join(suffix_variants)
    pattern = rf"^(.+?) ({suffix_pattern})(?! (?:{suffix_pattern})\b)( [NS][EW]?| [EW])?(?: |\z)"
    name, suffix, directional = (
        F.regexp_extract(text, pattern, group) for group in (1, 2, 3)
    )
    return F.coalesce(
        F.concat(
            name,
            F.lit(" "),
            collection_literal(suffix_variants, "map<string,string>")[suffix],
            directional,
        ),
        text,
    )


def typo_tolerant_hashes(text: ColumnOrName) -> Column:
    """Return an array of hashes. Strings that differ by a deletion, substitution or adjacent transposition share one."""
    text, wildcard = as_column(text), F.lit("*")

    def hash_edits_at(prefix_length: Column) -> Column:
        bigram = F.substr(text, prefix_length + 1, F.lit(2))
        replacements = {0: wildcard, 1: wildcard, 2: F.least(bigram, F.reverse(bigram))}
        return F.array(
            *(
                F.xxhash64(
                    F.left(text, prefix_length),
                    replacement,
                    F.substr(text, prefix_length + replaced_length + 1),
                )
                for replaced_length, replacement in replacements.items()
            )
        )

    return F.flatten(F.transform(F.sequence(F.lit(0), F.length(text)), hash_edits_at))
