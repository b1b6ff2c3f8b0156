"""Allow or block URLs using glob rules, matching all rules in a single pass over each URL.

Each glob compiles to a sequence of states, one per byte to match, and `*` adds a self-loop.
The states of all rules are concatenated into one bit vector, so a shift and two masks advance
every rule by a byte (Shift-And; Baeza-Yates and Gonnet, "A new approach to text searching", 1992).
There is no backtracking: the cost per URL is its length times one machine word per 64 states.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    translate,
    try_url_decode,
    when,
)

from gavelworks.functions.text import null_to_empty
from gavelworks.llm.arrays import Texts
from gavelworks.llm.staging import broadcast

ALLOW = "allow"
BLOCK = "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_WORDS_PER_STEP = 1 << 16
_BYTES = np.arange(256)
_IS_CONTINUATION_BYTE = _BYTES >> 6 == 0b10


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`.

    Both are globs: `*` matches any characters, `?` matches one, and a backslash escapes the next
    character. Host wildcards do not extend into the path. With `whole_path`, the glob must match
    the entire path. If several rules match, precedence goes to the highest `priority`, then the
    longest rule, then a block rule, then the first listed.
    """

    verdict: str
    host: str
    path: str = ""
    whole_path: bool = False
    priority: int = 0

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")
        if "/" in self.host or self.path[:1] not in ("", "/"):
            raise ValueError(f"The path must begin at the first slash of {self.name!r}")

    @property
    def name(self) -> str:
        """The rule as one writes it, such as `example.com/de/`."""
        return self.host + self.path


class Automaton:
    """A Shift-And matcher with rules packed into bitmasks by precedence, at 64 bytes per state."""

    def __init__(self, rules: Sequence[Rule]):
        sorted_rules = sorted(
            rules, key=lambda x: (-x.priority, -len(x.name), x.verdict != BLOCK)
        )
        self._outcomes = pa.array(
            [(rule.name, rule.verdict) for rule in sorted_rules],
            pa.struct({"rule": pa.string(), "verdict": pa.string()}),
        )
        state_counts = np.array(
            [sum(1 for _ in _build_rule_states(rule)) for rule in sorted_rules],
            np.int64,
        )
        self._last_states = np.cumsum(state_counts) - 1
        n_words = int(state_counts.sum()) // 64 + 1
        self._initial = _mask(self._last_states - state_counts + 1, n_words)
        self._accepting = _mask(self._last_states, n_words)
        self._enters, self._stays = np.zeros((2, 256, n_words), np.uint64)
        for state, (entry_mask, loop_mask) in enumerate(
            x for rule in sorted_rules for x in _build_rule_states(rule)
        ):
            word = state // 64
            bit = np.uint64(1 << state % 64)
            self._enters[entry_mask, word] |= bit
            self._stays[loop_mask, word] |= bit

    def match(self, urls: pa.Array) -> pa.StructArray:
        """Return the best matching `rule` and its `verdict` per canonical URL, or null if none."""
        batch_size = max(_WORDS_PER_STEP // len(self._initial), 1)
        rule_indices = np.empty(len(urls), np.int64)
        for start in range(0, len(urls), batch_size):
            accepted = (
                self._run(Texts(urls[start : start + batch_size])) & self._accepting
            )
            rule_indices[start : start + batch_size] = self._first_rules(accepted)
        return self._outcomes.take(pa.array(rule_indices, mask=rule_indices < 0))

    def _run(self, urls: Texts) -> np.ndarray:
        """Return each URL's final states. URLs advance in lockstep, and shorter ones stop early."""
        lengths = np.diff(urls.offsets)
        order = np.argsort(lengths)
        starts = urls.offsets[order]
        states = np.tile(self._initial, (len(order), 1))
        n_finished = np.searchsorted(
            lengths[order], np.arange(lengths.max()), side="right"
        )
        for position, first_active in enumerate(n_finished):
            active = states[first_active:]
            byte = urls.data[starts[first_active:] + position]
            shifted = active << 1
            shifted[:, 1:] |= active[:, :-1] >> 63
            active &= self._stays[byte]
            active |= shifted & self._enters[byte]
        return states[np.argsort(order)]

    def _first_rules(self, accepted: np.ndarray) -> np.ndarray:
        word = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(word)), word]
        lowest_set_bit = 64 * word + np.bitwise_count(~bits & (bits - 1))
        return np.where(
            bits != 0, np.searchsorted(self._last_states, lowest_set_bit), -1
        )


def split_url(url: Column, normalize: bool = False) -> tuple[Column, Column]:
    """Split a URL into its ASCII-lowercased host and its path. Both are empty without a `://`.

    `normalize` also handles URL variants that could bypass a rule. It strips credentials, the port
    and a trailing dot from the host. In the path, it decodes percent escapes, collapses repeated
    slashes and replaces an empty path with `/`.
    """
    host, path = (
        null_to_empty(regexp_extract(url, _URL_PATTERN, group)) for group in (1, 2)
    )
    host = translate(host, ascii_uppercase, ascii_lowercase)
    if not normalize:
        return host, path
    decoded_path = coalesce(try_url_decode(replace(path, lit("+"), lit("%2B"))), path)
    absolute_path = when(host != "", concat(lit("/"), decoded_path)).otherwise(
        decoded_path
    )
    normalized_host = regexp_replace(host, r"(?s)\A.*@|\.?(?::\d*+)?\z", "")
    return normalized_host, regexp_replace(absolute_path, "/+", "/")


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    default: str = ALLOW,
    normalize: bool = False,
) -> DataFrame:
    """Return each row's `page_id`, URL `host` and `path`, best matching `rule` and `verdict`.

    If no rule matches, `rule` is null and the verdict is `default`. A null or empty `url` is
    classified as an empty host and path. URLs are never truncated. Duplicate rows and rows with a
    null id are preserved, and empty input gives empty output. No shuffle is needed, and the size of
    the broadcast masks depends only on the rules.
    """
    host, path = split_url(col("url"), normalize)
    url_parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    best_match = _match_rule(pages.sparkSession, rules, col("host"), col("path"))
    verdict = coalesce("winner.verdict", lit(default)).alias("verdict")
    return url_parts.withColumn("winner", best_match).select(
        *url_parts.columns, "winner.rule", verdict
    )


def drop_blocked(
    pages: DataFrame,
    rules: Sequence[Rule],
    default: str = ALLOW,
    normalize: bool = False,
) -> DataFrame:
    """Keep the rows whose `url` is allowed by `classify_urls`, preserving all columns."""
    best_match = _match_rule(
        pages.sparkSession, rules, *split_url(col("url"), normalize)
    )
    return pages.filter(coalesce(best_match["verdict"], lit(default)) == ALLOW)


def _match_rule(
    spark: SparkSession, rules: Sequence[Rule], host: Column, path: Column
) -> Column:
    """Match the rules against the canonical URL, `.<host>/<path>`.

    The leading dot lets one glob match a domain and its subdomains. The extra slash terminates the
    host even when the path is empty.
    """
    automaton = broadcast(spark, Automaton(rules))

    @arrow_udf("rule string, verdict string")
    def match(urls: pa.Array) -> pa.Array:
        return automaton.value.match(urls)

    return match(concat(lit("."), host, lit("/"), path))


def _build_rule_states(rule: Rule) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the byte masks for the incoming transition and self-loop of each state in a rule."""
    no_bytes = _BYTES < 0
    all_bytes = _BYTES >= 0
    host_bytes = _BYTES != ord("/")
    host = re.sub("[A-Z]+", lambda match: match[0].lower(), rule.host)
    entry_mask, loop_mask = no_bytes, no_bytes
    for glob, wildcard_mask in ((f"*.{host}/", host_bytes), (rule.path, all_bytes)):
        for token in re.findall(r"(?s)\\.|.", glob):
            if token == "*":
                loop_mask = wildcard_mask
            elif token == "?":
                yield entry_mask, loop_mask
                entry_mask = wildcard_mask & ~_IS_CONTINUATION_BYTE
                loop_mask = _IS_CONTINUATION_BYTE
            else:
                for byte in token[-1].encode():
                    yield entry_mask, loop_mask
                    entry_mask, loop_mask = _BYTES == byte, no_bytes
    yield entry_mask, loop_mask if rule.whole_path else all_bytes


def _mask(states: np.ndarray, n_words: int) -> np.ndarray:
    bits = np.zeros(64 * n_words, bool)
    bits[states] = True
    return np.packbits(bits, bitorder="little").view("<u8")
