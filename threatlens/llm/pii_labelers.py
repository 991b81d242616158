"""Finders that generate candidate PII spans, and the labeling functions that vote on them.

Patterns use possessive quantifiers and only match from the start of a run of their characters, so they
run in linear time and cannot overflow the stack on any input.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gazetteers: common given names and surnames, and public lists of prefixes and suffixes.
GIVEN_NAMES = """
    Ahmed Alice Andrea Anna Antonio Barbara Carlos Carmen Charles Daniel David Elizabeth Emily Emma Fatima Hans
    Isabel James Jane Jean Jennifer Jessica John José Joseph Juan Julia Karen Klaus Laura Linda Lucas Manuel
    Maria Marie Mary Michael Mohammed Nicolas Olivia Patricia Paul Peter Pierre Richard Robert Sarah Sophie
    Stefan Susan Thomas Wei William
""".split()
SURNAMES = """
    Anderson Becker Bernard Brown Chen Davis Doe Dubois Dupont Durand Fernández Fischer Garcia García González
    Jackson Johnson Jones Khan Kim Kumar Lee Lopez López Martin Martinez Meyer Miller Moore Moreau Müller Nguyen
    Patel Pérez Rodriguez Rossi Sánchez Schmidt Schneider Singh Smith Taylor Wagner Wang Weber Williams Wilson
""".split()
TITLES = (
    "Mr Mrs Ms Miss Dr Prof Dear Herr Frau Monsieur Madame Mme Señor Señora Sra".split()
)
STREET_TYPES = "Street Avenue Ave Road Rd Boulevard Blvd Lane Drive Court Place Square Terrace Way".split()
TOP_LEVEL_DOMAINS = "com org net edu gov info io uk de fr es it nl ca au".split()
CARD_PREFIXES = "4 51 52 53 54 55 34 37 35 36 6011 62 65".split()
CALLING_CODES = "1 7 31 33 34 39 41 44 49 52 55 61 81 86 91".split()
IBAN_COUNTRIES = "AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT SE".split()

# Context words indicating that the following number is not PII.
NON_PII_CUES = "version release build section chapter order invoice serial isbn sku tracking reference".split()

Test = Callable[[Column], Column]


@dataclass(frozen=True)
class Labeler:
    """A labeling function that fires or abstains based on a span's ``value``, ``before`` and ``after`` fields.

    The rates are initial estimates of how often it fires on PII and non-PII spans. They only set the
    polarity of its vote; its reliability is learned from the corpus. Gazetteers are always incomplete,
    so they have a limited ``coverage``, which stops an abstention from outweighing other votes.
    """

    name: str
    fires: Test
    rate_if_personal: float
    rate_otherwise: float
    coverage: float = 1.0


@dataclass(frozen=True)
class SpanFinder:
    """Generates candidate spans from the leftmost non-overlapping matches of ``pattern``.

    Only texts that match the ``needs`` prefilter are searched. For a base finder, a span is always
    kept if the first labeler fires on it, regardless of the fitted model.
    """

    name: str
    kind: str
    needs: str
    pattern: str
    labelers: tuple[Labeler, ...]
    is_base: bool = False


def _regex_alternation(words: list[str]) -> str:
    return f"(?:{'|'.join(words)})"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _extract_alphanumerics(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("[0-9A-Z]"), 0)


def _is_card(value: Column) -> Column:
    """Check that the value has 14 to 19 digits and a valid Luhn checksum."""
    doubled = F.expr("array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)")
    digits = F.reverse(_extract_alphanumerics(value)).cast("array<int>")
    terms = F.transform(
        digits, lambda digit, i: F.when(i % 2 == 1, doubled[digit]).otherwise(digit)
    )
    return F.length(_extract_digits(value)).between(14, 19) & (
        F.aggregate(terms, F.lit(0), lambda a, b: a + b) % 10 == 0
    )


def _is_iban(value: Column) -> Column:
    """Validate the ISO 13616 checksum: with the first four characters moved to the end, the number is 1 modulo 97."""
    rotated = _extract_alphanumerics(F.regexp_replace(value, "^(.{4})(.*)", "$2$1"))
    numbers = F.transform(
        rotated, lambda character: F.conv(character, 36, 10).cast("int")
    )
    return (
        F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
        )
        == 1
    )


def _format_labeler(validator: Test | str, non_pii_rate: float) -> Labeler:
    def matches_format(span: Column) -> Column:
        return (
            span["value"].rlike(validator)
            if isinstance(validator, str)
            else validator(span["value"])
        )

    return Labeler("form", matches_format, 0.98, non_pii_rate)


def _dictionary_labeler(
    name: str, pattern: str, pii_rate: float, non_pii_rate: float
) -> Labeler:
    return Labeler(
        name,
        lambda span: span["value"].rlike(pattern),
        pii_rate,
        non_pii_rate,
        coverage=pii_rate,
    )


def _context_labelers(
    cues: list[str], between: str = r"\W+(?:\w+\W+){0,3}"
) -> tuple[Labeler, Labeler]:
    """Build a positive labeler for ``cues`` and a negative one for non-PII cues shortly before the span."""

    def preceded_by(words: list[str], gap: str) -> Test:
        return lambda span: span["before"].rlike(
            rf"(?iu)\b{_regex_alternation(words)}{gap}\z"
        )

    return (
        Labeler("cue", preceded_by(cues, between), 0.4, 0.01),
        Labeler(
            "impersonal_cue", preceded_by(NON_PII_CUES, r"\W+(?:\w+\W+)?"), 0.01, 0.2
        ),
    )


_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_CAPITALISED = r"\p{Lu}\p{Ll}++"
_NAME_WORD = rf"(?!{_regex_alternation(TITLES)}(?!\p{{L}})){_CAPITALISED}"
_AT = r" ?[\[(]at[\])] ?"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"
_TLD_LABELER = _dictionary_labeler(
    "top_level_domain", rf"(?i)\W{_regex_alternation(TOP_LEVEL_DOMAINS)}$", 0.9, 0.1
)
_EMAIL_CONTEXT = _context_labelers("e-?mail mailto contact write reach".split())
_PHONE_CONTEXT = _context_labelers(
    "phone tel telephone telefon téléphone teléfono mobile fax call reach".split()
)

# This order breaks ties between spans with the same start offset.
FINDERS = (
    SpanFinder(
        "email",
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        (_format_labeler("@", 0.5), _TLD_LABELER, *_EMAIL_CONTEXT),
        is_base=True,
    ),
    SpanFinder(
        "ip",
        "ip",
        "[0-9]",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        (
            _format_labeler(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$", 0.1),
            *_context_labelers("ip host client address".split()),
        ),
        is_base=True,
    ),
    SpanFinder(
        "card",
        "card",
        "[0-9]",
        r"[0-9](?:[\x20-]?[0-9]){13,}+",
        (
            _format_labeler(_is_card, 0.05),
            _dictionary_labeler(
                "issuer", rf"^{_regex_alternation(CARD_PREFIXES)}", 0.8, 0.3
            ),
            *_context_labelers("card visa mastercard amex karte carte tarjeta".split()),
        ),
        is_base=True,
    ),
    SpanFinder(
        "phone",
        "phone",
        "[0-9]",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        (
            _format_labeler(
                lambda value: F.length(_extract_digits(value)).between(10, 15), 0.1
            ),
            _dictionary_labeler(
                "calling_code", rf"^\+{_regex_alternation(CALLING_CODES)}", 0.8, 0.4
            ),
            *_PHONE_CONTEXT,
        ),
        is_base=True,
    ),
    SpanFinder(
        "spelled_email",
        "email",
        r"[\[(]at[\])]",
        rf"(?<![\w.%+-])[\w.%+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++",
        (
            _format_labeler(r"^[A-Za-z].*[A-Za-z]{2}$", 0.4),
            _TLD_LABELER,
            *_EMAIL_CONTEXT,
        ),
    ),
    SpanFinder(
        "national_phone",
        "phone",
        "[0-9]",
        r"[(0-9](?<![\w.+-].)(?:\d{3}\) ?|\d{2}[ .-])\d{3}[ .-]\d{4}(?![.-]?\d)",
        (
            _format_labeler(r"^\(?[2-9]\d\d\W+[2-9]", 0.5),
            _dictionary_labeler(
                "usual_layout", r"^(?:\(\d{3}\) ?|\d{3}-)\d{3}-", 0.8, 0.15
            ),
            *_PHONE_CONTEXT,
        ),
    ),
    SpanFinder(
        "social_security_number",
        "ssn",
        "[0-9]",
        r"\d(?<![\w-].)\d\d-\d\d-\d{4}(?!-?\d)",
        (
            _format_labeler(r"^(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)", 0.25),
            *_context_labelers(["ssn", "social security"]),
        ),
    ),
    SpanFinder(
        "bank_account",
        "iban",
        "[0-9]",
        r"[A-Z](?<!\w.)[A-Z]\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        (
            _format_labeler(_is_iban, 0.02),
            _dictionary_labeler(
                "country", rf"^{_regex_alternation(IBAN_COUNTRIES)}", 0.9, 0.2
            ),
            *_context_labelers("iban account konto compte cuenta".split()),
        ),
    ),
    SpanFinder(
        "street_address",
        "address",
        "[0-9]",
        rf"\d(?<![\w.,-].)\d{{0,4}}(?: {_CAPITALISED}){{2,4}}",
        (
            _dictionary_labeler(
                "street_type", rf" {_regex_alternation(STREET_TYPES)}\b", 0.95, 0.01
            ),
            *_context_labelers("address lives? resides? living".split()),
        ),
    ),
    SpanFinder(
        "person_name",
        "name",
        "",
        rf"(?=\p{{Lu}})(?<!\p{{L}}){_NAME_WORD}(?: {_NAME_WORD}){{1,2}}",
        (
            _format_labeler(r"^(\S+) (?!\1\b)", 0.7),
            _dictionary_labeler(
                "given_name", rf"(?:^| ){_regex_alternation(GIVEN_NAMES)} ", 0.6, 0.02
            ),
            _dictionary_labeler(
                "surname", rf" {_regex_alternation(SURNAMES)}(?: |$)", 0.4, 0.02
            ),
            *_context_labelers(
                [*TITLES, "name", "name is", "signed by", "written by"],
                between=r"[.:]? ",
            ),
        ),
    ),
)

# Span features that the final classifier uses in addition to the labeler votes.
SPAN_FEATURES: tuple[Test, ...] = (
    lambda span: span["before"].rlike(r"[\p{L}\p{N}_/=#]\z"),
    lambda span: span["after"].rlike(r"^[\p{L}\p{N}_/]"),
    lambda span: span["before"].rlike(r":\s*\z"),
    lambda span: F.length(span["value"]) > 24,
)
