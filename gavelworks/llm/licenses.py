"""Detect licenses by sentence matching, using built-in Spark functions and no shuffle.

Text is split into sentences, and those containing a license keyword are normalized and mapped to
known sentence IDs. The ID sequence is then matched against ordered rules (German, Manabe and
Inoue, "A sentence-matching method for automatic license identification", 2010). Matching ignores
line breaks, comment markers, case and punctuation within a sentence. Each license in a list or
SPDX expression is treated as a separate sentence, as is a negated grant (`denial`).
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    arrays_overlap,
    coalesce,
    col,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    trim,
    when,
)

from gavelworks.functions.binding import let, once
from gavelworks.llm.license_rules import (
    CATEGORIES,
    INCIDENTAL_SENTENCES,
    KEYWORDS,
    LICENSE_LABEL,
    LEGAL_KEYWORDS,
    OTHER_TERMS,
    PREAMBLE_SENTENCES,
    RULES,
    SENTENCE_PATTERNS,
    UNKNOWN,
    LicenseRule,
)

# Matches a period followed by whitespace (except in "v." for version), or a line with no words.
_SENTENCE_END = r"\.(?<!\bv\.)\s|\n[^\p{L}\p{N}\n]*+\n"
_NON_WORD_PATTERN = r"(?:[^\p{L}\p{N}.]|(?<![0-9])\.|\.(?![0-9]))++"

_SPDX_TAG = "spdx-license-identifier:"
# Matches a license, optional exception and trailing operator, after the tag or previous operand.
_SPDX_OPERAND = (
    rf"((?:{_SPDX_TAG}|\G(?!\A))[ \t(]*+[\w.+:-]++(?:[ \t]++with[ \t]++[\w.+:-]++)?+)"
    r"[ \t)]++(?:or|and)(?=[ \t(])(?![ \t]++(?:any )?later\b)"
)


def sentence_ids(text: Column) -> Column:
    """Return matched sentence IDs in order, with `unknown` for other license-related sentences."""

    def classify_sentence(sentence: Column) -> Column:
        def add_unknown_fallback(ids: Column) -> Column:
            is_unmatched = size(array_remove(ids, "denial")) == 0
            is_unknown = is_unmatched & _contains_any(sentence, LEGAL_KEYWORDS)
            return when(is_unknown, array_append(ids, UNKNOWN)).otherwise(ids)

        return let(
            _match_patterns(sentence, list(SENTENCE_PATTERNS.items())),
            add_unknown_fallback,
        )

    def scan_text(lower_text: Column) -> Column:
        sentences = split(_split_spdx_expression(lower_text), _SENTENCE_END)
        candidates = F.filter(
            sentences, lambda sentence: _contains_any(sentence, KEYWORDS)
        )
        ids = flatten(transform(transform(candidates, _normalize), classify_sentence))
        return when(_contains_any(lower_text, KEYWORDS), ids).otherwise(array())

    return let(lower(text), scan_text)


def scan_licenses(documents: DataFrame, rules: list[LicenseRule] = RULES) -> DataFrame:
    """Return `doc_id`, `licenses` (in order of appearance), `category` and `sentence_ids` per row.

    The category is that of the most restrictive license, even if the text offers a choice.
    Unrecognized terms make it at least as restrictive as `unknown`. If no license is detected, it
    is `unknown` when other license-related sentences are present and `none` otherwise, including
    for null or empty text. Rows are classified independently and without truncation, regardless
    of ID or length. Empty input returns an empty DataFrame.
    """

    def has_category(category_name: str) -> Column:
        names = lit([rule.license for rule in rules if rule.category == category_name])
        has_other_terms = array_contains("sentence_ids", OTHER_TERMS) & lit(
            category_name == UNKNOWN
        )
        return arrays_overlap("licenses", names.cast("array<string>")) | has_other_terms

    preamble = "".join(f"(?:{name} )?" for name in PREAMBLE_SENTENCES)
    patterns = [(rule.license, preamble + rule.sentences) for rule in rules]
    licenses = array_distinct(
        _match_patterns(
            _collapse_copyright_notices(array_join("sentence_ids", " ")), patterns
        )
    )
    has_license_text = size(array_except("sentence_ids", lit(INCIDENTAL_SENTENCES))) > 0
    category = coalesce(
        *(when(has_category(name), name) for name in reversed(CATEGORIES)),
        when(has_license_text, UNKNOWN).otherwise("none"),
    )
    return (
        documents.select("doc_id", once(sentence_ids(col("text")), "sentence_ids"))
        .select("*", once(licenses, "licenses"))
        .select("doc_id", "licenses", category.alias("category"), "sentence_ids")
    )


def _collapse_copyright_notices(ids: Column) -> Column:
    """Collapse consecutive copyright notices into one, keeping `all_rights_reserved` if present."""
    copyright_id, reserved_id = PREAMBLE_SENTENCES
    collapsed = regexp_replace(
        ids, rf"\b{reserved_id}(?: (?:{copyright_id}|{reserved_id})\b)++", reserved_id
    )
    return regexp_replace(
        collapsed, rf"\b{copyright_id}(?: {copyright_id}\b)++", copyright_id
    )


def _contains_any(text: Column, keywords: list[str]) -> Column:
    return reduce(lambda a, b: a | b, (text.contains(keyword) for keyword in keywords))


def _split_spdx_expression(text: Column) -> Column:
    """Split `tag: a or b` into the two sentences `tag: a. tag: b`."""
    tagged = regexp_replace(text, _SPDX_OPERAND, f"$1. {_SPDX_TAG}")
    return when(text.contains(_SPDX_TAG), tagged).otherwise(text)


def _normalize(sentence: Column) -> Column:
    expanded = regexp_replace(sentence, r"\+(?<=[0-9]\+)", " or later")
    labeled = regexp_replace(
        expanded, r"\blicen[cs]e[\"']?\s*+[:=]", f"{LICENSE_LABEL} "
    )
    cleaned = trim(regexp_replace(labeled, _NON_WORD_PATTERN, " "))
    return replace(cleaned, lit("licenc"), lit("licens"))


def _match_patterns(text: Column, patterns: list[tuple[str, str]]) -> Column:
    """Return matched pattern names from left to right, breaking ties by pattern order."""
    combined_pattern = rf"\b(?:{'|'.join(pattern for _, pattern in patterns)})\b"

    def get_pattern_name(match: Column) -> Column:
        return coalesce(
            *(when(match.rlike(f"^(?:{pattern})$"), name) for name, pattern in patterns)
        )

    return transform(
        regexp_extract_all(text, lit(combined_pattern), 0), get_pattern_name
    )
