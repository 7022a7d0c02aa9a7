"""PII kind definitions: the candidate pattern and labeling rules for each kind.

Patterns are Java regular expressions. They use possessive quantifiers and only match from the start of a character
run, so matching takes linear time and does not overflow the stack on long texts.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gazetteers.
GIVEN_NAMES = (
    "Ahmed Alice Ana Andrea Anna Antonio Barbara Camille Carlos Carmen Charles Claire Daniel David Elena Elizabeth "
    "Emily Emma Fatima Francisco Hans James Jane Javier Jean Jennifer John José Joseph Juan Julia Jürgen Karen Klaus "
    "Laura Linda Louis Lucía Luis Lukas Manuel Maria María Marie Mary Michael Michel Mohammed Monika Nathalie Nicolas "
    "Olivia Patricia Paul Peter Pierre Priya Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William"
)
FAMILY_NAMES = (
    "Becker Bernard Brown Chen Davis Dubois Dupont Durand Fernández Fischer Garcia García González Johnson Jones Khan "
    "Kim López Martin Martínez Meyer Miller Moreau Müller Nguyen Patel Pérez Rodríguez Sánchez Schmidt Schneider "
    "Singh Smith Taylor Wagner Wang Weber Williams Wilson"
)
STREET_TYPES = "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street Terrace Way"
TOP_LEVEL_DOMAINS = "co com de edu es eu fr gov info io net org uk"
IBAN_COUNTRIES = "AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT SE"
KEY_PREFIXES = "AKIA ASIA AIza ghp_ glpat- sk- sk_live_ xoxb- xoxp-"
PHONE_NUMBER_PATTERNS = (
    r"(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[.-])[0-9]{3}[.-][0-9]{4}",
    r"0[1-9](?:[ .][0-9]{2}){4}",
)

# Negative signals: placeholder values, and context words that precede non-personal numbers or names.
PLACEHOLDERS = "changeme dummy placeholder redacted sample your"
IMPERSONAL_CUES = "build chapter checksum commit figure hash invoice isbn md5 model order part sha1 sha256 sku version"

_OBFUSCATED_AT_PATTERN = r"(?: ?[\[({](?i:at)[\])}] ?| (?:at|AT|@) )"
_OBFUSCATED_DOT_PATTERN = r"(?: ?[\[({](?i:dot)[\])}] ?| (?i:dot) )"
_OCTET_PATTERN = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def regex_alternation(words: str) -> str:
    """Build a regex that matches any of the whitespace-separated ``words``."""
    return f"(?:{'|'.join(words.split())})"


def _extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _digit_count_between(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda text: F.length(_extract_digits(text)).between(min_digits, max_digits)


def _is_card_number(text: Column) -> Column:
    """Return whether the text has 12 to 19 digits that pass the Luhn check."""

    def luhn_term(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (index % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    checksum = F.aggregate(
        F.transform(F.split(F.reverse(_extract_digits(text)), ""), luhn_term),
        F.lit(0),
        lambda a, b: a + b,
    )
    return F.when(_digit_count_between(12, 19)(text), checksum % 10 == 0).otherwise(
        False
    )


def _is_valid_iban(text: Column) -> Column:
    """Validate an IBAN per ISO 7064: with its first four characters moved to the end, it must equal 1 modulo 97."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.regexp_replace(F.replace(text, F.lit(" ")), "^(....)(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII. ``base`` kinds rely on ``check`` alone; others use the span classifier.

    ``pattern`` extracts candidate spans from texts that match the cheaper ``trigger`` prefilter. The labelers test
    each span against its expected ``shape``, its ``check`` and the ``gazetteer``, and test the preceding words
    against ``cues``. A check that returns null abstains.
    """

    name: str
    trigger: str
    pattern: str
    cues: str
    shape: str | None = None
    check: Callable[[Column], Column] | None = None
    gazetteer: str | None = None
    base: bool = False


_EMAIL_CUES = "contact correo courriel e-mail email kontakt mail mailto write"
_PHONE_CUES = "call cell fax handy mobile móvil phone portable tel telefon teléfono telephone téléphone tél"

PII_KINDS = (
    PiiKind(
        "email",
        trigger="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cues=_EMAIL_CUES,
        shape=r"^[A-Za-z0-9][^@]{0,63}@.*\.[A-Za-z]{2,}$",
        gazetteer=rf"(?i)\.{regex_alternation(TOP_LEVEL_DOMAINS)}$",
        base=True,
    ),
    PiiKind(
        "ip",
        trigger="[0-9]",
        pattern=r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        cues="addr address client host ip ipv4 server",
        shape=r"^(?:(?:0|[1-9][0-9]{0,2})(?:\.|$)){4}$",
        check=lambda text: text.rlike(rf"^(?>{_OCTET_PATTERN}(?:\.|$)){{4}}$"),
        base=True,
    ),
    PiiKind(
        "card",
        trigger="[0-9]",
        pattern=r"[0-9](?:[ -]?[0-9])++",
        cues="amex card carte credit debit karte kreditkarte mastercard tarjeta visa",
        shape=r"^(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{3,6}){2,4})$",
        check=_is_card_number,
        gazetteer=r"^(?:4|5[1-5]|3[47]|6011).{10}",
        base=True,
    ),
    PiiKind(
        "phone",
        trigger="[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        cues=_PHONE_CUES,
        shape=r"^\+[1-9][0-9]{0,2}[ .-]?(?:\([0-9]{1,4}\))?(?:[ .-]?[0-9]){6,14}$",
        check=_digit_count_between(9, 15),
        gazetteer=r"^\+(?:1|3[1349]|4[1349]|5[25]|61|8[16]|91)",
        base=True,
    ),
    PiiKind(
        "mailbox",
        trigger=r"[@\[({]|dot |DOT ",
        pattern=rf"(?<![\w.+-])[\w.+-]++(?:{_OBFUSCATED_AT_PATTERN}|@)[\w-]++(?:(?:{_OBFUSCATED_DOT_PATTERN}|\.)[\w-]++){{1,4}}",
        cues=_EMAIL_CUES,
        shape=rf"[\[({{@]|{_OBFUSCATED_DOT_PATTERN}",
        gazetteer=rf"(?i)\b{regex_alternation(TOP_LEVEL_DOMAINS)}$",
    ),
    PiiKind(
        "telephone",
        trigger="[0-9]",
        pattern=r"(?<![0-9+])(?:\([0-9]{2,5}\) ?[0-9]{2,8}+|[0-9]{2,5}+)(?:[ ./-][0-9]{2,8}+){1,4}+(?![0-9])",
        cues=_PHONE_CUES,
        check=lambda text: F.when(~_digit_count_between(9, 12)(text), False),
        gazetteer=f"^(?:{'|'.join(PHONE_NUMBER_PATTERNS)})$",
    ),
    PiiKind(
        "ssn",
        trigger="[0-9]",
        pattern=r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9]|-[0-9])",
        cues="security ssn taxpayer",
        shape=r"^[0-8]",
        check=lambda text: ~text.rlike("^(?:000|666)|-00-|0000$"),
    ),
    PiiKind(
        "iban",
        trigger="[0-9]",
        pattern=r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3}+\b)?",
        cues="account bank compte cuenta iban konto",
        check=_is_valid_iban,
        gazetteer=f"^{regex_alternation(IBAN_COUNTRIES)}",
    ),
    PiiKind(
        "secret",
        trigger="[0-9]",
        pattern=r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{12,}+",
        cues="api_key apikey bearer contraseña key passe passwd password passwort pwd secret token",
        gazetteer=f"^{regex_alternation(KEY_PREFIXES)}",
    ),
    PiiKind(
        "person",
        trigger=r" (?<=\p{Ll} )\p{Lu}",
        pattern=r"(?=\p{Lu})(?!(?:Dr|Frau|Herr|Mme|Mr|Mrs|Ms|Sr|Sra) )\p{Lu}\p{Ll}++ \p{Lu}\p{Ll}++(?! \p{Lu}\p{Ll})",
        cues="author dear dr frau herr madame mme monsieur mr mrs ms name nom nombre prof señor señora signed sr sra",
        gazetteer=rf"^{regex_alternation(GIVEN_NAMES)} | {regex_alternation(FAMILY_NAMES)}$",
    ),
    PiiKind(
        "address",
        trigger="[0-9]",
        pattern=r"(?<![0-9.-])[0-9]{1,5}+(?: \p{Lu}\p{Ll}++){2,4}+",
        cues="address adresse dirección lives resides ship",
        gazetteer=rf" {regex_alternation(STREET_TYPES)}\b",
    ),
)
