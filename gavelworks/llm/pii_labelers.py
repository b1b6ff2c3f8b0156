"""PII candidate patterns and the labeling functions (labelers) that vote on each candidate.

A candidate is a row with its `kind`, its `value`, and the three lowercased words `before` and
`after` it. A labeler votes 1 for PII, -1 for non-PII, or 0 to abstain. Each kind is covered by
several labelers using different signals, since accuracy is estimated only from their agreement.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_overlap,
    coalesce,
    col,
    concat,
    conv,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    replace,
    reverse,
    size,
    split,
    transform,
    when,
)

from gavelworks.functions.binding import null_to_false

# Common given names in English, French, German and Spanish.
GIVEN_NAMES = """
    alice ana andrea andreas anna anne antonio barbara carlos carmen catherine charles christopher
    claire daniel david elena elizabeth emily emma francisco françois hans isabel jacques james jane
    javier jean jennifer jessica john jorge josé joseph juan julia jürgen karen klaus laura linda
    luis manuel maria maría marie martin mary matthew michael michel miguel nathalie nicolas olivia
    patricia paul pedro peter petra philippe pierre richard robert sabine sarah sophie stefan susan
    thomas ursula william wolfgang
""".split()
# Some of the world's most common family names, and common family name suffixes.
FAMILY_NAMES = """
    ali chen garcia garcía khan kim kumar lee li liu müller nguyen patel sato schmidt silva singh
    smith suzuki wang zhang
""".split()
FAMILY_NAME_ENDINGS = "berg enko escu ez mann ova poulos sen ski son stein vich".split()
# Words indicating that a capitalized phrase is a location or an organization.
PLACE_WORDS = """
    airport avenue bank bay bridge city college company county east fort hospital institute island
    lake las los mount museum new north park port river road saint san santa school south square
    states station street university valley west
""".split()
IBAN_COUNTRIES = "AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT SE".split()
TOP_LEVEL_DOMAINS = (
    "at au be ca ch co com de edu es eu fr gov io it mx net nl org uk us".split()
)
FILE_EXTENSIONS = "css gif jpeg jpg js png svg webp".split()
# Issuer prefixes of the major card networks, and selected country calling codes.
CARD_ISSUERS = "22 23 24 25 26 27 34 35 37 4 51 52 53 54 55 6011 62 65".split()
CALLING_CODES = "1 31 32 33 34 39 41 43 44 49 52 54 55 61 81 86 91".split()
# IP addresses that do not identify a person: unspecified, private, loopback and netmask ranges.
NON_PII_IP_PREFIXES = "0 10 127 192.168 255".split()
# Access key prefixes of widely used services.
KEY_PREFIXES = "AIza AKIA ghp_ glpat- sk- sk_live_ xoxb- xoxp-".split()
# Context words indicating that the following number or name is not PII.
NEGATIVE_CUES = (
    "build checksum commit doi hash invoice isbn md5 order serial sha1 sha256 version"
)
# Words that follow a person's name, and words that directly precede a place name.
PERSON_VERBS = (
    "asked dijo dit replied sagte said says told who whose writes wrote".split()
)
PLACE_CUES = "across around at in inside near the".split()

_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_NAME_PART = r"\p{Lu}\p{Ll}++"
_TITLES = "dear dr frau herr mme mr mrs ms prof sr sra"


class PiiKind(NamedTuple):
    """A kind of PII, defined by its candidate pattern, format validator and context cues.

    A well-formed match of a `certain` kind is treated as PII regardless of the votes.
    """

    pattern: str
    well_formed: Callable[[Column], Column]
    cues: str
    certain: bool = False


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    """Check for 16 to 19 digits with a valid Luhn checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return weighted - when(weighted > 9, 9).otherwise(0)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    checksum = aggregate(terms, lit(0), lambda acc, x: acc + x)
    return when(
        length(_extract_digits(value)).between(16, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_iban(value: Column) -> Column:
    """Validate the IBAN checksum: 1 modulo 97, with the first four characters last and A as 10."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    rotated = regexp_replace(replace(value, lit(" ")), "^(....)(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _is_ipv6(value: Column) -> Column:
    """Check for eight groups or the compressed `::` form, with at least one decimal digit."""
    groups = r"\w++(?::\w++)*+"
    return value.rlike(rf"^(?=.*\d)(?:\w++(?::\w++){{7}}|{groups}::(?:{groups})?)$")


# Quantifiers are possessive and only match from the start of a run, so matching takes linear time
# and constant stack space on any input.
KINDS = {
    "email": PiiKind(
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
        "contact correo courriel e-mail email mail mailto write",
        certain=True,
    ),
    "ip": PiiKind(
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        lambda value: value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        "address client host ip login server",
        certain=True,
    ),
    "card": PiiKind(
        "[0-9](?:[ -]?[0-9])++",
        _is_card_number,
        "amex card carte karte mastercard tarjeta visa",
        certain=True,
    ),
    "phone": PiiKind(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(8, 15),
        "call fax mobile phone tel telefon teléfono téléphone",
        certain=True,
    ),
    "local_phone": PiiKind(
        r"[(0-9](?<![(+0-9].)(?<![0-9][ .-].)"
        r"[0-9]{2,3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![ .-]?[0-9])",
        lambda value: value.rlike(r"^(?:\([2-9][0-9]{2}\) |[2-9][0-9]{2}[.-])[2-9]"),
        "call fax mobile phone tel telefon teléfono téléphone",
    ),
    "national_id": PiiKind(
        "[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        lambda value: value.rlike("^(?!000|666|9)...-(?!00)..-(?!0000)"),
        "security ssn taxpayer",
    ),
    "iban": PiiKind(
        "[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}"
        "(?: ?[A-Z0-9]{4}){2,7}+(?: ?[0-9][A-Z0-9]{0,2})?+(?![A-Za-z0-9])",
        _is_iban,
        "account compte cuenta iban konto transfer",
    ),
    "ipv6": PiiKind(
        r"\p{XDigit}(?<![\w:].)\p{XDigit}{0,3}+(?::\p{XDigit}{0,4}+){2,7}+(?![\w:])",
        _is_ipv6,
        "address client host ip login server",
    ),
    "secret": PiiKind(
        "(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{20,}+",
        lambda value: when(
            value.rlike("^(?:[0-9a-fA-F]++-){4}|[a-z]{3}-[a-z]{3}"), False
        ),
        "api_key apikey bearer key password secret token",
    ),
    "person": PiiKind(
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++(?= \p{{Lu}})(?<!\b(?i:{'|'.join(_TITLES.split())}))"
        rf"(?: {_NAME_PART})++",
        lambda value: lit(None).cast("boolean"),
        f"{_TITLES} author name named regards signed sincerely",
    ),
}


def is_well_formed() -> Column:
    """Return whether a candidate passes its kind's format validator, or null if inconclusive."""
    return _select_by_kind(
        {name: kind.well_formed(col("value")) for name, kind in KINDS.items()}
    )


def is_certain() -> Column:
    """Return whether a candidate is PII based on its format alone."""
    certain_kinds = [name for name, kind in KINDS.items() if kind.certain]
    return col("kind").isin(certain_kinds) & null_to_false(is_well_formed())


def is_plausible() -> Column:
    """Require 13 to 19 digits for card candidates, since the card pattern matches any two digits."""
    return (col("kind") != "card") | length(_extract_digits(col("value"))).between(
        13, 19
    )


def labeler_votes() -> dict[str, Column]:
    """Return the vote column for each labeler, keyed by labeler name."""
    value = col("value")
    before = col("before")
    after = col("after")
    words = split(lower(value), " ")
    has_given_name = arrays_overlap(
        F.slice(words, 1, size(words) - 1), lit(GIVEN_NAMES)
    )
    family_name_pattern = (
        f"(?: {_regex_any_of(FAMILY_NAMES)}|{_regex_any_of(FAMILY_NAME_ENDINGS)})$"
    )
    is_place = arrays_overlap(words, lit(PLACE_WORDS))
    person_votes = {
        "gazetteer_given_names": when(has_given_name & ~is_place, True),
        "gazetteer_family_names": when(
            lower(value).rlike(family_name_pattern) & ~is_place, True
        ),
        "gazetteer_places": when(is_place, False),
        "context_action": when(
            after.rlike(rf"\A,?\s++{_regex_any_of(PERSON_VERBS)}\b"), True
        ),
        "context_place": when(
            before.rlike(rf"\b{_regex_any_of(PLACE_CUES)}\s++\z"), False
        ),
    }
    gazetteer_votes = {
        "email": when(
            value.rlike(rf"(?i)\.{_regex_any_of(TOP_LEVEL_DOMAINS)}$"), True
        ).when(value.rlike(rf"(?i)\.{_regex_any_of(FILE_EXTENSIONS)}$"), False),
        "ip": when(value.rlike(rf"^{_regex_any_of(NON_PII_IP_PREFIXES)}\."), False),
        "card": when(~value.rlike(f"^{_regex_any_of(CARD_ISSUERS)}"), False),
        "phone": when(value.rlike(rf"^\+{_regex_any_of(CALLING_CODES)}[ (-]"), True),
        "iban": when(value.rlike(f"^{_regex_any_of(IBAN_COUNTRIES)}"), True),
        "ipv6": value.rlike(r"^[23]\p{XDigit}{3}:"),
        "secret": when(value.rlike(f"^{_regex_any_of(KEY_PREFIXES)}"), True),
    }
    has_cue = _select_by_kind(
        {name: _has_preceding_cue(before, kind.cues) for name, kind in KINDS.items()}
    )
    is_inside_token = before.rlike(r"[\p{L}/_#]\z") | after.rlike(r"^[\p{L}/_]")
    votes = {
        "regex_format": is_well_formed(),
        "regex_placeholder": when(
            value.rlike(r"(?i)0{8}|1234567|x{4}|^no-?reply@"), False
        ),
        "gazetteer_codes": _select_by_kind(gazetteer_votes),
        **{
            name: _select_by_kind({"person": vote})
            for name, vote in person_votes.items()
        },
        "context_cue": when(has_cue, True),
        "context_counter_cue": when(_has_preceding_cue(before, NEGATIVE_CUES), False),
        "context_inside_token": when(is_inside_token, False),
    }
    return {
        name: when(vote, 1).when(~vote, -1).otherwise(0) for name, vote in votes.items()
    }


def candidate_features() -> dict[str, Column]:
    """Return binary feature columns, whose weights the classifier learns from the votes."""
    value = col("value")
    before = col("before")
    after = col("after")
    shared_features = {
        "is_quoted": before.rlike("[\"']\\z"),
        "follows_a_label": before.rlike("[:=][ \"']*+\\z"),
        "opens_a_sentence": before.rlike(r"(?:^|[.!?] |\n)\z"),
    }
    code_features = {
        "is_grouped": value.rlike("[0-9][ ().-]+[0-9]"),
        "is_long": length(value) >= 32,
    }
    person_features = {
        "has_two_words": regexp_count(value, lit(" ")) == 1,
        "follows_by_or_with": before.rlike(r"\b(?:by|with)\s++\z"),
        "follows_a_direction": before.rlike(
            r"\b(?:from|of|on|over|through|to|toward)\s++\z"
        ),
        "has_a_past_verb": after.rlike(r"\A\s++\p{L}++(?<=ed)"),
    }
    is_person = col("kind") == "person"
    features = {
        **{f"is_{name}": col("kind") == name for name in KINDS},
        **{
            f"code_{name}": ~is_person & feature
            for name, feature in (shared_features | code_features).items()
        },
        **{
            f"name_{name}": is_person & feature
            for name, feature in (shared_features | person_features).items()
        },
    }
    return {name: feature.cast("int") for name, feature in features.items()}


def _select_by_kind(columns: dict[str, Column]) -> Column:
    return coalesce(
        *(when(col("kind") == name, column) for name, column in columns.items())
    )


def _regex_any_of(words: list[str]) -> str:
    return "(?:" + "|".join(rf"\Q{word}\E" for word in words) + ")"


def _has_preceding_cue(before: Column, cues: str) -> Column:
    """Return whether any of the three preceding words is a cue."""
    return before.rlike(
        rf"(?<!\p{{L}}){_regex_any_of(cues.split())}(?:\P{{L}}++\p{{L}}++){{0,2}}\P{{L}}*\z"
    )
