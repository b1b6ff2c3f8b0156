"""Quality filters based on the fraction of a text covered by duplicate lines and word n-grams.

Each text is evaluated independently, so there is no shuffle. Null or blank texts score zero on all
metrics and are rejected as too short. Duplicate rows and null ids get no special handling.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from gavelworks.llm.arrays import (
    GOLDEN_GAMMA,
    Words,
    iter_block_slices,
    sizes_to_offsets,
    repeat_indices,
    mix64,
)

# Maximum fraction of a text's characters in its most frequent n-gram and in duplicate n-grams,
# keyed by n-gram length. From Rae et al., "Scaling language models", 2021, table A1.
TOP_NGRAM_THRESHOLDS = {2: 0.20, 3: 0.18, 4: 0.16}
DUPLICATE_NGRAM_THRESHOLDS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_REPEAT_WINDOW = 3
_COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds that a text must meet to pass the quality filters."""

    min_words: int = 50
    max_repeat_percent: int = 50
    dup_line_share: float = 0.20
    top_ngram_shares: Mapping[int, float] = field(
        default_factory=TOP_NGRAM_THRESHOLDS.copy
    )
    dup_ngram_shares: Mapping[int, float] = field(
        default_factory=DUPLICATE_NGRAM_THRESHOLDS.copy
    )

    @property
    def limits(self) -> dict[str, float]:
        """The maximum allowed value for each `*_share` column."""
        return {
            "dup_line_share": self.dup_line_share,
            **{
                f"top_{n}gram_share": limit
                for n, limit in self.top_ngram_shares.items()
            },
            **{
                f"dup_{n}gram_share": limit
                for n, limit in self.dup_ngram_shares.items()
            },
        }


def repetition_metrics(
    text: Column, thresholds: QualityThresholds = QualityThresholds()
) -> Column:
    """Return a struct with a text's repetition metrics and quality flags.

    Counts: `n_words`; `word_chars`, code points in words; `n_symbols`, characters among `#*$%&|<>`;
    `n_dup_lines`, non-blank lines that duplicate an earlier line; and `n_repeat_words`, words in
    any three-word window that occurs more than once.

    The `*_share` fields are fractions of `word_chars`: in lines or n-grams seen earlier in the text
    (overlaps counted once), and in all occurrences of the repeated n-gram with the most coverage.

    `base_failed` flags too few words or too many repeated words. `kept` is true if the text passes
    both checks and no share exceeds its threshold.
    """
    fields = [f"{name} long" for name in _COUNT_COLUMNS] + [
        "base_failed boolean",
        "kept boolean",
    ]
    fields += [f"{name} double" for name in thresholds.limits]

    @arrow_udf(", ".join(fields))
    def measure_repetition(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _evaluate_quality(Words(texts[block]), thresholds)
                for block in iter_block_slices(texts)
            ]
        )

    return measure_repetition(text)


def compute_document_metrics(
    documents: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return each row's `doc_id` with the fields of `repetition_metrics`.

    Long texts are processed in full, using about 30 times their size in memory. Empty input
    produces empty output.
    """
    metrics = repetition_metrics(col("text"), thresholds).alias("measures")
    return documents.select("doc_id", metrics).select("doc_id", "measures.*")


def drop_repetitive(
    documents: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return the rows whose text passes the quality filters."""
    return documents.filter(repetition_metrics(col("text"), thresholds)["kept"])


def _evaluate_quality(words: Words, thresholds: QualityThresholds) -> pa.StructArray:
    n_texts = len(words.counts)
    text_bytes = words.texts.data
    word_to_text = repeat_indices(words.counts)
    char_offsets = sizes_to_offsets(_count_code_points(words))
    word_chars = np.diff(char_offsets[words.offsets])

    def sum_by_text(
        positions: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(word_to_text[positions], weights, n_texts).astype(np.int64)

    def count_chars(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return char_offsets[ends] - char_offsets[starts]

    line_starts, line_ends = _find_duplicate_lines(words, word_to_text)
    covered_chars = {
        "dup_line_share": sum_by_text(line_starts, count_chars(line_starts, line_ends))
    }
    symbol_offsets = np.flatnonzero(_IS_SYMBOL[text_bytes])
    counts = {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": np.diff(np.searchsorted(symbol_offsets, words.texts.offsets)),
        "n_dup_lines": sum_by_text(line_starts),
    }

    max_n = max(
        [_REPEAT_WINDOW, *thresholds.top_ngram_shares, *thresholds.dup_ngram_shares]
    )
    for n, starts, frequencies, is_first in _find_duplicate_ngrams(
        words, word_to_text, max_n
    ):
        if n == _REPEAT_WINDOW:
            counts["n_repeat_words"] = sum_by_text(
                starts, _clip_window_ends(starts, n) - starts
            )
        if n in thresholds.top_ngram_shares:
            top_ngram_chars = np.zeros(n_texts, np.int64)
            np.maximum.at(
                top_ngram_chars,
                word_to_text[starts],
                frequencies * count_chars(starts, starts + n),
            )
            covered_chars[f"top_{n}gram_share"] = np.minimum(
                top_ngram_chars, word_chars
            )
        if n in thresholds.dup_ngram_shares:
            dup_starts = starts[~is_first]
            dup_chars = count_chars(dup_starts, _clip_window_ends(dup_starts, n))
            covered_chars[f"dup_{n}gram_share"] = sum_by_text(dup_starts, dup_chars)

    shares = {
        name: covered_chars[name] / np.maximum(word_chars, 1)
        for name in thresholds.limits
    }
    too_repetitive = (
        100 * counts["n_repeat_words"] > thresholds.max_repeat_percent * words.counts
    )
    base_failed = (words.counts < thresholds.min_words) | too_repetitive
    within_limits = np.all(
        [shares[name] <= limit for name, limit in thresholds.limits.items()], axis=0
    )
    columns = (
        counts
        | {"base_failed": base_failed, "kept": ~base_failed & within_limits}
        | shares
    )
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _count_code_points(words: Words) -> np.ndarray:
    continuation_offsets = np.flatnonzero(words.texts.data & 0xC0 == 0x80)
    word_indices = np.searchsorted(words.starts, continuation_offsets, side="right") - 1
    return (
        words.ends
        - words.starts
        - np.bincount(word_indices, minlength=len(words.starts))
    )


def _find_duplicate_lines(
    words: Words, word_to_text: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `[start, end)` word indices of lines that duplicate an earlier line in their text."""
    lines = pc.split_pattern(words.texts.values, b"\n")
    line_to_text = repeat_indices(lines.value_lengths().to_numpy())
    flat_lines = lines.flatten()
    # Every line except the last in each text is followed by a newline.
    byte_offsets = (
        sizes_to_offsets(pc.binary_length(flat_lines).to_numpy() + 1)[:-1]
        - line_to_text
    )
    word_offsets = np.append(
        np.searchsorted(words.starts, byte_offsets), len(word_to_text)
    )
    line_keys = line_to_text << 32 | flat_lines.dictionary_encode().indices.to_numpy()
    is_duplicate = np.diff(word_offsets) > 0
    is_duplicate[np.unique(line_keys, return_index=True)[1]] = False
    return word_offsets[:-1][is_duplicate], word_offsets[1:][is_duplicate]


def _find_duplicate_ngrams(
    words: Words, word_to_text: np.ndarray, max_n: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield n (from 2) with the starts, frequencies and first-occurrence mask of repeated n-grams.

    A polynomial rolling hash is extended by one word to get the next length. Only repeated n-grams
    are extended, since a unique n-gram cannot be the prefix of a longer repeat.
    """
    word_hashes = mix64(word_to_text << 32 | words.numbered()[0])
    starts = np.arange(len(word_to_text))
    ngram_hashes = word_hashes
    for n in range(2, max_n + 1):
        in_bounds = starts + n <= words.offsets[word_to_text[starts] + 1]
        starts = starts[in_bounds]
        ngram_hashes = (
            ngram_hashes[in_bounds] * GOLDEN_GAMMA + word_hashes[starts + n - 1]
        )
        unique = np.unique_all(ngram_hashes)
        frequencies = unique.counts[unique.inverse_indices]
        is_first = unique.indices[unique.inverse_indices] == np.arange(len(starts))
        is_repeated = frequencies > 1
        starts = starts[is_repeated]
        ngram_hashes = ngram_hashes[is_repeated]
        yield n, starts, frequencies[is_repeated], is_first[is_repeated]


def _clip_window_ends(starts: np.ndarray, length: int) -> np.ndarray:
    """Return the window ends for sorted `starts`, each clipped to the start of the next window."""
    ends = starts + length
    ends[:-1] = np.minimum(ends[:-1], starts[1:])
    return ends
