"""Tests for the URL wildcard automaton against a per-rule regex reference. URLs are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import lit

from gavelworks.llm.url_filters import ALLOW, BLOCK, Rule, drop_blocked, classify_urls
from tests.llm.samples import with_conflicting_columns
from tests.support import collect_mapping, collect_tuples

SITES = [
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
]


def brute_force(url, rules, default=ALLOW):
    def glob_to_regex(glob):
        wildcards = {"*": ".*", "?": "."}
        return "".join(
            wildcards.get(x) or re.escape(x[-1]) for x in re.findall(r"(?s)\\.|.", glob)
        )

    def matches(rule):
        suffix = "" if rule.whole_path else ".*"
        host_match = re.fullmatch(rf"(?s)(.*\.)?{glob_to_regex(rule.host)}", host)
        return host_match and re.fullmatch(
            f"(?s){glob_to_regex(rule.path)}{suffix}", path
        )

    address = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = address.partition("/")
    host, path = "".join(x.lower() if x.isascii() else x for x in host), slash + path
    matching_rules = filter(matches, rules)
    best = max(
        matching_rules, key=lambda x: (x.priority, len(x.name), x.verdict), default=None
    )
    return host, path, best and best.name, best.verdict if best else default


@pytest.fixture
def judge(frame):
    def classify(urls, rules, **options):
        pages = with_conflicting_columns(
            frame("page_id long, url string", enumerate(urls))
        )
        pages = pages.withColumns(
            dict.fromkeys(("host", "path", "winner", "rule"), lit(1))
        )
        classified_df = classify_urls(pages, rules, **options)
        return list(collect_mapping(classified_df, *classified_df.columns).values())

    return classify


def test_rules_match_host_and_subdomains_and_longest_match_wins(judge):
    expected = {
        "http://W.Example.NET/en/1?x=/de/": (
            "w.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", BLOCK),
        "http://net/": ("net", "/", "net/", BLOCK),
        "http://planet/": ("planet", "/", None, ALLOW),
        "http://a.net#/": ("a.net", "", None, ALLOW),
        "http://a.org/b.net/": ("a.org", "/b.net/", None, ALLOW),
        "x://É.com/y://a.net/": ("É.com", "/y://a.net/", None, ALLOW),
        "a.net/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    assert judge(expected, SITES) == list(expected.values())


def test_random_globs_match_regex_reference(judge):
    def random_text(alphabet, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))

    rng = random.Random(1)
    symbols = [*"aab.é語*?", "\\*"]
    rules = [
        Rule(
            rng.choice([ALLOW, BLOCK]),
            "a" + random_text(symbols, 5),
            rng.choice(["", "/" + random_text([*symbols, "/"], 6)]),
            whole_path=rng.random() < 0.5,
            priority=rng.randrange(2),
        )
        for _ in range(300)
    ]
    urls = [
        f"s://{random_text('aaAb.é語*', 7)}{random_text('/', 1)}{random_text('ab./é語*\n', 8)}"
        for _ in range(3000)
    ]
    expected = [brute_force(url, rules, BLOCK) for url in urls]
    assert judge(urls, rules, default=BLOCK) == expected
    assert len({rule for _, _, rule, _ in expected}) > 50


def test_long_glob_on_long_url_does_not_backtrack(judge):
    rule = Rule(BLOCK, "*", "/" + "*a" * 100 + "b", whole_path=True)
    urls = ["s://h/" + "a" * 100_000 + suffix for suffix in ("b", "c")]
    assert [row[3] for row in judge(urls, [rule])] == [BLOCK, ALLOW]


def test_block_takes_precedence_among_equal_length_rules(judge):
    rules = [Rule(ALLOW, "a.b"), Rule(BLOCK, "?.b"), Rule(BLOCK, "a.?")]
    assert judge(["s://a.b"], rules) == [("a.b", "", "?.b", BLOCK)]


def test_url_normalization_prevents_rule_bypass(judge):
    urls = [
        "s://me@example.com.:80//d%65/a+b",
        "s://a.net",
        "s://example.com/de/%zz",
        None,
    ]
    assert judge(urls, SITES, normalize=True) == [
        ("example.com", "/de/a+b", "example.com/de/", BLOCK),
        ("a.net", "/", "net/", BLOCK),
        ("example.com", "/de/%zz", "example.com/de/", BLOCK),
        ("", "", None, ALLOW),
    ]


def test_drop_blocked_preserves_columns_and_duplicate_rows(frame):
    rows = [(None, "s://a.org/"), (1, None), (1, None), (2, "s://a.net/")]
    pages = with_conflicting_columns(frame("page_id long, url string", rows))
    allowed_df = drop_blocked(pages, SITES)
    assert allowed_df.columns == pages.columns
    assert collect_tuples(allowed_df, "page_id", "url") == rows[:3]


def test_handles_empty_inputs_and_rejects_invalid_rules(judge):
    assert judge([], SITES) == []
    assert judge(["s://a.net/"], []) == [("a.net", "/", None, ALLOW)]
    for invalid_args in (("deny", "a"), (BLOCK, "a/b"), (BLOCK, "a", "b")):
        with pytest.raises(ValueError):
            Rule(*invalid_args)
