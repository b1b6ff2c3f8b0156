"""Tests for column expressions on fixed and generated inputs. Malformed inputs are synthetic."""

import html
import json
import re
import sys
import unicodedata
from datetime import UTC, date, datetime
from decimal import Decimal
from functools import partial
from html.entities import html5
from html.parser import HTMLParser

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, expr, lit, transform, when

from gavelworks.functions import dates, documents, errors, markup, naming, numbers, text
from gavelworks.functions.binding import once
from tests.support import collect_tuples

HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def evaluate(frame):
    """Return a helper that evaluates an expression on each input, preserving input order."""

    def apply(expression, inputs, schema="a string"):
        rows = [
            (n, *(v if isinstance(v, tuple) else (v,))) for n, v in enumerate(inputs)
        ]
        df = frame(f"n int, {schema}", rows)
        result = df.select("n", expression(*map(F.col, df.columns[1:])).alias("value"))
        return [value for _, value in collect_tuples(result)]

    return apply


def check(evaluate, expression, cases, schema="a string"):
    assert dict(zip(cases, evaluate(expression, cases, schema))) == cases


def title_slug(title):
    timestamp = dates.timestamp_literal(datetime(2025, 12, 23, 1))
    return naming.slug(lit("XA"), lit("House"), title, timestamp)


def plain_slug(title):
    cleaned = re.sub(
        f"[^a-z0-9{text.WHITESPACE}-]", "", unicodedata.normalize("NFD", title.lower())
    )
    hyphenated = re.sub(f"[{text.WHITESPACE}-]+", "-", cleaned.strip(text.WHITESPACE))
    return f"xa-house-{hyphenated}-2025-12-23"


def test_slug_examples(evaluate):
    titles = {
        "Agriculture & Forestry!": "agriculture-forestry",
        "Comité  Économique": "comite-economique",
        "Comite\u0301\u00a0Eau": "comite-eau",
        "Straße_1": "strae1",
        "- a -": "-a-",
        "İkinci": "ikinci",
        "!!!": "",
    }
    cases = {title: f"xa-house-{part}-2025-12-23" for title, part in titles.items()}
    check(evaluate, title_slug, cases | {None: None})


def test_slug_matches_unicode_normalization_for_all_code_points(evaluate):
    characters = [
        chr(n) for n in range(1, sys.maxunicode + 1) if not 0xD800 <= n <= 0xDFFF
    ]
    titles = [
        "7".join(characters[n : n + 4096]) for n in range(0, len(characters), 4096)
    ]
    assert evaluate(title_slug, titles) == list(map(plain_slug, titles))


def test_object_key_uses_the_utc_month(evaluate):
    def build_key(timestamp):
        return naming.object_key(lit("XA"), lit("house"), lit("s"), timestamp)

    cases = {
        datetime(2026, 1, 1, 0, 30, tzinfo=UTC): "videos/XA/house/2026/01/s.mp4",
        datetime(
            1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC
        ): "videos/XA/house/1969/12/s.mp4",
        None: "videos/XA/house/1970/01/s.mp4",
    }
    check(evaluate, build_key, cases, "a timestamp")


def test_stable_ids_are_uuids_that_preserve_key_boundaries(evaluate):
    keys = [("ab", "c"), ("a", "bc"), ("ab", "c")]
    first, second, repeated = evaluate(
        partial(naming.stable_id, "k"), keys, "a string, b string"
    )
    assert first == repeated != second
    assert re.fullmatch(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", first)


def test_key_in_signed_url(evaluate):
    cases = {
        "https://store.example/videos/a%20b.mp4?sig=x/y": "videos/a%20b.mp4",
        "https://store.example?next=/videos/a.mp4": None,
        "https://store.example/": None,
        "videos/a.mp4": None,
    }
    check(evaluate, naming.key_in_signed_url, cases)


def test_parses_long_form_dates(evaluate):
    cases = {
        "Thursday, November 13, 2025": date(2025, 11, 13),
        "MARCH 5, 2025": date(2025, 3, 5),
        "February 30, 2025": date(2025, 3, 2),
        "March 0, 2025": date(2025, 2, 28),
        "Mayday\u00a01,\n20255": date(2025, 5, 1),
        "June 1, 2025 moved to July 2, 2025": date(2025, 6, 1),
        "Nov 13, 2025": None,
        "November 13 2025": None,
        "Room4January 2, 2026": None,
        "Recording\nJanuary 2, 2026": None,
        None: None,
    }
    check(evaluate, dates.written_date, cases)


def test_parses_iso_timestamps(evaluate):
    valid = [
        "2026-01-05T10:20:30.123456Z",
        "2026-01-05T10:20:30.5-05:00",
        "2026-01-05T10:20+0530",
        "2026-01-05T102030Z",
    ]
    invalid = [
        "2026",
        "2026-02-30",
        "2026-13-41T10:00:00Z",
        "2026-01-05 10:20",
        "2026-01-05T24:01",
        "",
    ]
    cases = {value: datetime.fromisoformat(value) for value in valid} | dict.fromkeys(
        invalid
    )
    cases["2026-01-05"] = cases["2026-01-04T24:00:00"] = datetime(
        2026, 1, 5, tzinfo=UTC
    )
    check(evaluate, dates.iso_instant, cases)


def test_start_of_day_in_named_timezone(evaluate):
    cases = {date(2026, 7, 1): datetime(2026, 7, 1, 4, tzinfo=UTC)}
    check(
        evaluate,
        lambda day: dates.start_of_day(day, "America/New_York"),
        cases,
        "a date",
    )


def test_percent_is_exact_and_rounds_half_up(evaluate):
    cases = {(23, 80): Decimal("28.8"), (9999, 10000): Decimal("100.0"), (1, 0): None}
    cases[(287_499_999_999, 10**12)] = Decimal("28.7")
    check(evaluate, numbers.percent, cases, "a bigint, b bigint")


def test_error_rules(evaluate):
    cases = {(code, None): 1 for code in (408, 425, 429, 499, 500, 599)} | {
        (None, "gateway gave Status 503"): 1,
        (0, "status 000000000000000000429"): 1,
        (404, "read ECONNRESET"): 2,
        (None, "status 401, then status 503"): 2,
        (None, "HTTP Error 403 ETIMEDOUT"): 3,
        (None, "HTTP Error 410 ETIMEDOUT"): 4,
        (302, "Fetch Failed"): 4,
        (None, "status 50300000000000000000 but socket hang up"): 4,
        (None, "ſocket hang up"): 5,
        (None, "HTTP Error 503"): 5,
        (600, None): 5,
    }
    check(evaluate, errors.error_rule, cases, "a int, b string")
    retryable = [error for error, rule in cases.items() if rule in errors.RETRY_RULES]
    assert [error for error in cases if errors.should_retry(*error)] == retryable


def test_parse_document_accepts_only_complete_json_values(evaluate):
    valid = ["{}", " [1] ", "null", '{"a": 1, "a": 2}', '"x"']
    invalid = [
        "",
        "{} x",
        "{}{}",
        "{}]",
        "1,2",
        '{"a": 1',
        "{'a': 1}",
        '{"a": NaN}',
        None,
    ]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    check(evaluate, lambda col: documents.parse_document(col).isNotNull(), cases)


def test_json_getters_do_not_coerce_types(evaluate):
    values = ["7", "", 7, 2.5, 1e30, True, None, {"b": "x"}, ["x"]]
    inputs = [json.dumps({"a": value, "A": "other"}) for value in values]

    def extract_field(getter):
        return evaluate(
            lambda col: getter(documents.parse_document(col), "$.a"), inputs
        )

    assert extract_field(documents.string_at) == ["7", "", *[None] * 7]
    assert extract_field(documents.number_at) == [None, None, 7, 2.5, 1e30, *[None] * 4]


def test_text_helpers(evaluate):
    blanks = dict.fromkeys([" \t\u00a0\ufeff", "", None], False)
    check(evaluate, text.has_text, blanks | {"\u200b": True})
    check(
        evaluate,
        lambda col: text.truncate(col, 5),
        {"👏" * 5: "👏" * 5, "👏" * 6: "👏👏..."},
    )
    check(evaluate, text.terms, {"L'Été 2-B_c": ["l", "été", "2", "b", "c"]})


def links_of(page):
    return transform(
        markup.links(page), lambda link: array(link["href"], link["link_text"])
    )


def test_extracts_links_from_malformed_html(evaluate):
    cases = {
        "<A class=x HREF='/v?a=1&amp;t=2'><b>May</b>&nbsp;2&#44; 2025</A>": [
            ["/v?a=1&t=2", "May\u00a02, 2025"]
        ],
        '<a title="a > b href=no" data-href="no" href = "yes" href="late">t</a>': [
            ["yes", "t"]
        ],
        "<a href=/v?a=1&copy=2&amp;b=it's>&copy 1 < 2</a>": [
            ["/v?a=1&copy=2&b=it's", "© 1 < 2"]
        ],
        "<!-- <a href=1>x</a> --><script>'<a href=2>x</a>'</script><a href=3>y<!--z--></a>": [
            ["3", "y"]
        ],
        '<img alt="<a href=1>x</a>"><textarea><a href=2>x</a></textarea><abbr href=3>x</abbr>': [],
        "<li><a href=1>one<li><a href=2>two<a href=3><p>th</p>ree</a>": [
            ["1", "one"],
            ["2", "two"],
            ["3", "three"],
        ],
        "<a href=1>&amp;lt; &bogus; &#x1F600;&#150;&#0;": [
            ["1", "&lt; &bogus; 😀–\ufffd"]
        ],
        "<a href='?a&notes&not;&#38;&reg'>t</a>": [["?a&notes¬&®", "t"]],
        "<!-- never closed <a href=1>x</a>": [],
    }
    check(evaluate, links_of, cases)


def test_unclosed_anchors_match_browser_behavior(evaluate):
    cases = {
        "<table><tr><td><a href=1>TBA</td><td>May 9</a></td></tr></table>": [
            ["1", "TBA"]
        ],
        "<table><td><a href=1>TBA<td>x</table>after": [["1", "TBA"]],
        "<a href=1><table><tr><td>in</td><td>side</td></tr></table>!</a>": [
            ["1", "inside!"]
        ],
        "<div><a href=1><div>Budget</div> May 9</div>": [["1", "Budget May 9"]],
        "<p><a href=1>Part 1</p><p>May 9</p>": [["1", "Part 1"], ["1", "May 9"]],
        "<P>See <b>it</b> <a href=1>one<p>two<p>three</a>": [
            ["1", "one"],
            ["1", "two"],
            ["1", "three"],
        ],
        "<ul><li><a href=1>one<li>two</li></ul>": [["1", "one"], ["1", "two"]],
        "<ul><li><a href=1>a<ul><li>b<li>c</ul>d</li></ul>": [["1", "abcd"]],
        "<div><a href=1>a<!-- </div> -->b</a></div>c": [["1", "ab"]],
    }
    check(evaluate, links_of, cases)


def test_end_tag_handling_depends_on_enclosing_blocks(evaluate):
    cases = {
        "<a>January 9,</td> 2026</a>": ["January 9, 2026"],
        "<a>January</div> 9, 2026</a>": ["January 9, 2026"],
        "<p><a>x</a> <a>Part 1<p>January 9, 2026</p>": [
            "x",
            "Part 1",
            "January 9, 2026",
        ],
        "<div></div><!-- <div> --><a>one</div>two": ["onetwo"],
        "<div><a>x</a>" + "<p>text" * 600 + "<a>one</div>two": ["x", "one", "two"],
        "<div><table><td><a>one</div>two</table>three": ["onetwo"],
        "<H2><a>one</h3>two": ["one", "two"],
        "<dl><dt><a>one<dd>two": ["one", "two"],
        "<p><a>one</p><table> <td>two</table>three": ["one", "three"],
        "<a>one<div>two</a>three</div>": ["one", "two"],
        "<a>one<div>two": ["onetwo"],
    }
    check(evaluate, lambda page: markup.links(page)["link_text"], cases)


def test_extracts_all_unclosed_anchors_from_deeply_nested_page(evaluate):
    page = "<div>" * 2000 + "<ul>" + "<li><a href=y>z</li>" * 1000
    assert evaluate(links_of, [page]) == [[["y", "z"]] * 1000]


def test_json_over_parser_limits_is_parsed_or_distinguished_from_invalid_json(evaluate):
    def parse_outcome(json_col):
        value = documents.string_at(documents.parse_document(json_col), "$.a")
        return coalesce(value, when(documents.may_be_too_large(json_col), "too large"))

    def make_nested_array(depth):
        return "[" * (depth - 1) + "]" * (depth - 1)

    cases = {
        f'"b": {"7" * 1000}': "read",
        f'"b": -{"7" * 700}.{"7" * 5000}': "read",
        f'"b": {make_nested_array(999)}': "read",
        f'"b": {make_nested_array(1000)}': "too large",
        f'"{"b" * 50_000}": 1': "read",
        f'"{"b" * 50_001}": 1': "too large",
        f'"b": "{"[" * 60_000}", "c": [{"[], " * 2000}': None,
        f'"b": {"7" * 2000}x': None,
    }
    assert evaluate(parse_outcome, [f'{{"a": "read", {x}}}' for x in cases]) == list(
        cases.values()
    )


def test_json_parser_rejects_spoofed_sentinel_and_accepts_long_strings(spark):
    def get_parsed_length(json_col):
        value = documents.string_at(documents.parse_document(F.col("text")), "$.a")
        return (
            spark.range(1)
            .select(once(json_col, "text"))
            .select(F.length(value))
            .first()[0]
        )

    def make_document(length, suffix=""):
        return expr(f"""concat('{{"a":"', repeat('x', {length} + id), '"}}{suffix}')""")

    assert get_parsed_length(lit('{"a":"x"},"end of document"] junk')) is None
    assert get_parsed_length(lit('{"a":"x"},0] junk')) is None
    assert get_parsed_length(make_document(19_000_000)) == 19_000_000
    assert get_parsed_length(make_document(21_000_000)) == 21_000_000
    assert get_parsed_length(make_document(21_000_000, suffix=" junk")) is None


def test_every_named_entity_is_decoded(evaluate):
    content = "".join(f"[&{name}]" for name in html5)
    assert evaluate(links_of, [f"<a href=x>{content}</a>"]) == [
        [["x", html.unescape(content)]]
    ]


def test_large_page_is_parsed_without_truncation(evaluate):
    page = (
        "<a href=x>"
        + "<b class='c'>word</b> " * 100_000
        + "end</a>"
        + "<a href=y>z</a>" * 5000
    )
    (links,) = evaluate(links_of, [page])
    assert links == [["x", "word " * 100_000 + "end"], *[["y", "z"]] * 5000]


class LinkCollector(HTMLParser):
    def __init__(self, page):
        super().__init__()
        self.links, self.inside = [], False
        self.feed(page)

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self.inside = True
            self.links.append([dict(attrs)["href"], ""])

    def handle_endtag(self, tag):
        self.inside &= tag != "a"

    def handle_data(self, data):
        if self.inside:
            self.links[-1][1] += data


def concat_strategy(*choices):
    return st.lists(st.sampled_from(choices), max_size=4).map("".join)


ATTRIBUTES = concat_strategy(
    " hidden", " id=7", " title='x > y'", '\ndata-href = "/no"'
)
CONTENT = concat_strategy(
    "May 1", " ", "&amp;", "&#x41;", "<b>", "</b>", "<br/>", "<!-- </a> -->", "\n"
)
FILLER = concat_strategy(
    "<p>text", "<style>a{}</style>", "<script>w('<a href=s>')</script>", "</div>"
)
HREFS = st.sampled_from(
    [' href="/v?a=1&amp;b"', " HREF='/w x'", " href=/u", ' href=""']
)
ANCHORS = st.builds(
    "{}<a{}{}{}>{}</A >".format, FILLER, ATTRIBUTES, HREFS, ATTRIBUTES, CONTENT
)


@HYPOTHESIS_SETTINGS
@given(st.lists(st.lists(ANCHORS, max_size=3).map("".join), min_size=15, max_size=20))
def test_links_match_stdlib_html_parser(evaluate, pages):
    expected = [
        [[href, t.strip()] for href, t in LinkCollector(page).links] for page in pages
    ]
    assert evaluate(links_of, pages) == expected
