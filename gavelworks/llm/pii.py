"""PII detection with weak supervision, using only built-in Spark functions.

High-recall patterns generate candidate spans. Regex, gazetteer and context labelers vote on them.
Expectation-maximization estimates each labeler's accuracy from their agreement across the corpus,
and the resulting soft labels train a logistic classifier, which scores every span.

Votes and features take two or three values each, so the number of distinct combinations is bounded
regardless of corpus size. Only the counts per combination are collected to the driver for training.
"""

from collections.abc import Callable
from dataclasses import dataclass
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_position,
    array_sort,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    exp,
    floor,
    get,
    greatest,
    inline,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    reverse,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
)

from gavelworks.functions.binding import let, named_struct
from gavelworks.llm import label_model, pii_labelers
from gavelworks.llm.pii_labelers import KINDS
from gavelworks.llm.staging import document_key, save

_THREE_WORDS = r"\A(?:\P{L}*+\p{L}++){0,3}+\P{L}*+"
_CHUNK_CHARS = 256

# Soft label (PII probability) for a candidate on which every labeler abstains.
_ALL_ABSTAIN_LABEL = 0.1


@dataclass(frozen=True)
class SpanClassifier:
    """Estimated labeler accuracies and logistic regression weights for votes and features."""

    accuracies: dict[str, float]
    weights: dict[str, float]

    def probability(self) -> Column:
        """Return the probability that a row from `label_candidates` is PII."""
        logit = sum(weight * col(name) for name, weight in self.weights.items())
        return 1 / (1 + exp(-logit))


def label_candidates(documents: DataFrame) -> DataFrame:
    """Return each candidate's `document`, `kind`, `start`, `end`, `is_certain`, votes and features."""
    matches = [
        _find_matches(col("text"), name, kind.pattern) for name, kind in KINDS.items()
    ]
    candidates = documents.select(
        document_key("text").alias("document"), inline(concat(*matches))
    )
    label_columns = {
        "is_certain": pii_labelers.is_certain(),
        **pii_labelers.labeler_votes(),
    }
    labeled = candidates.filter(pii_labelers.is_plausible()).withColumns(
        label_columns | pii_labelers.candidate_features()
    )
    return labeled.drop("value", "before", "after")


def train_classifier(candidates: DataFrame) -> SpanClassifier:
    """Fit the label model, then the classifier, on the full output of `label_candidates`.

    Each example is used twice: with its votes, and with all votes masked. This makes the classifier
    learn from the features for cases that every labeler misses, instead of just copying the votes.
    There is no shared intercept, so a kind that is nearly always PII does not bias the others.
    """
    labeler_names = list(pii_labelers.labeler_votes())
    feature_names = list(pii_labelers.candidate_features())
    input_columns = labeler_names + feature_names
    n_votes = len(labeler_names)
    frequency_table = np.array(
        sorted(candidates.groupBy(*input_columns).count().collect()), float
    )
    frequency_table = frequency_table.reshape(-1, len(input_columns) + 1)
    features = frequency_table[:, :-1]
    counts = frequency_table[:, -1]

    accuracies = label_model.estimate_accuracies(features[:, :n_votes], counts)
    posterior = label_model.posterior(features[:, :n_votes], accuracies)
    soft_labels = np.where(
        features[:, :n_votes].any(axis=1), posterior, _ALL_ABSTAIN_LABEL
    )
    augmented = np.vstack(
        [features, features * (np.arange(features.shape[1]) >= n_votes)]
    )
    prior = np.pad(label_model.log_odds(accuracies), (0, len(feature_names)))
    coefficients = label_model.fit_logistic(
        augmented, np.tile(soft_labels, 2), np.tile(counts / 2, 2), prior
    )
    weights = dict(zip(input_columns, coefficients.tolist()))
    return SpanClassifier(dict(zip(labeler_names, accuracies.tolist())), weights)


def find_personal_data(
    documents: DataFrame,
    classifier: SpanClassifier | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return each row's `doc_id`, `text` and PII `spans`, with spans in `KINDS` order, then by start.

    A span has a `kind`, a `start` and exclusive `end` in code points, a `probability`, and an
    `is_certain` flag based on its format. Certain spans are always included; others are included if
    their probability exceeds the threshold, even without votes. Spans of different kinds may
    overlap. If no classifier is given, one is trained on these documents.

    Null and empty texts have no spans, and long texts are scanned in full in linear time. Each row
    is evaluated on its own text, regardless of its id. Empty input produces empty output.
    """
    candidates = save(label_candidates(documents), "candidates")
    probability = (
        (classifier or train_classifier(candidates)).probability().alias("probability")
    )
    rank = array_position(lit(list(KINDS)), col("kind")).alias("rank")
    ranked_spans = collect_set(
        struct(rank, "kind", "start", "end", probability, "is_certain")
    )
    spans = transform(sort_array(ranked_spans), lambda span: span.dropFields("rank"))
    document_spans = (
        candidates.filter(col("is_certain") | (probability > threshold))
        .groupBy("document")
        .agg(spans.alias("spans"))
    )
    keyed_documents = documents.select(document_key("text").alias("document"), "text")
    return keyed_documents.join(document_spans, "document", "left").select(
        "document.doc_id", "text", coalesce("spans", array()).alias("spans")
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with `<KIND>`, merging overlapping spans under the first span's placeholder.

    Spark locates a code point by scanning from the start of the string. The text between spans is
    therefore sliced from short chunks, to avoid quadratic time on long texts with many spans.
    """

    def replace_spans(chunks: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            prev_end = coalesce(get(max_ends, index - 1), lit(0))
            placeholder = concat(lit("<"), upper(span["kind"]), lit(">"))
            return when(
                span["start"] >= prev_end,
                concat(_slice_chunks(chunks, prev_end, span["start"]), placeholder),
            )

        suffix = substr(text, array_max(max_ends) + 1)
        return concat(array_join(transform(sorted_spans, build_segment), ""), suffix)

    def redact_sorted_spans(sorted_spans: Column) -> Column:
        chunks = regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_CHARS}}}"), 0)
        max_ends = _prefix_scan(greatest, sorted_spans["end"], F.size(sorted_spans))
        bindings = named_struct(chunks=chunks, covered=max_ends)
        return let(
            bindings,
            lambda bound: replace_spans(
                bound["chunks"], sorted_spans, bound["covered"]
            ),
        )

    spans_by_start = array_sort(spans, lambda a, b: a["start"] - b["start"])
    return when(F.size(spans) == 0, text).otherwise(
        let(spans_by_start, redact_sorted_spans)
    )


def _slice_chunks(chunks: Column, start: Column, end: Column) -> Column:
    """Return the code points in `[start, end)` from a text split into chunks."""
    first_chunk, last_chunk = (
        floor(offset / _CHUNK_CHARS).cast("int") for offset in (start, end)
    )
    joined_chunks = array_join(
        transform(sequence(first_chunk, last_chunk), lambda i: get(chunks, i)), ""
    )
    return substring(joined_chunks, start % _CHUNK_CHARS + 1, end - start)


def _find_matches(text: Column, kind: str, pattern: str) -> Column:
    """Find the leftmost non-overlapping matches, deriving offsets from match and gap lengths."""

    def build_candidates(matches: Column, gaps: Column) -> Column:
        def build_candidate(end: Column, index: Column) -> Column:
            return named_struct(
                kind=lit(kind),
                start=end - length(matches[index]),
                end=end,
                value=matches[index],
                before=lower(reverse(_first_three_words(reverse(gaps[index])))),
                after=lower(_first_three_words(gaps[index + 1])),
            )

        segment_lengths = transform(
            matches, lambda value, index: length(gaps[index]) + length(value)
        )
        return transform(
            _prefix_scan(add, segment_lengths, F.size(matches)), build_candidate
        )

    def locate_matches(matches: Column) -> Column:
        candidates = let(
            split(text, pattern), lambda gaps: build_candidates(matches, gaps)
        )
        return when(F.size(matches) > 0, candidates).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _first_three_words(text: Column) -> Column:
    return regexp_extract(text, _THREE_WORDS, 0)


def _prefix_scan(
    combine: Callable[[Column, Column], Column], values: Column, size: Column
) -> Column:
    """Compute prefix sums or maxima in O(log n) passes, doubling the stride on each pass."""

    def scan_step(acc: Column, bit: Column) -> Column:
        stride = call_function("shiftleft", lit(1), bit)
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    return aggregate(sequence(lit(0), length(F.bin(size)) - 1), values, scan_step)
