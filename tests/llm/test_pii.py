"""Tests for PII detection and redaction against reference regexes and held-out examples.

All names, addresses, numbers and keys in this module are synthetic.
"""

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, size

from gavelworks.llm import label_model
from gavelworks.llm.pii import (
    find_personal_data,
    label_candidates,
    redact,
    train_classifier,
)
from tests.llm.samples import prose, with_conflicting_columns
from tests.support import collect_mapping, collect_tuples


def digits(value):
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value):
    weighted_digits = (
        digit * (1 + i % 2) for i, digit in enumerate(digits(value)[::-1])
    )
    return sum(sum(divmod(x, 10)) for x in weighted_digits) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda x: all(int(octet) <= 255 for octet in x.split(".")),
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda x: 16 <= len(digits(x)) <= 19 and passes_luhn(x),
    ),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 8 <= len(digits(x)) <= 15),
}


def plain_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def generate_examples(seed, count):
    """Generate (sentence, PII kind) pairs; the kind is None if the sentence has no PII."""
    rng = random.Random(seed)

    def random_digits(length):
        return "".join(rng.choices("234578", k=length))

    def generate_example():
        key = f"a1{rng.getrandbits(150):038x}"
        return rng.choice(
            [
                (f'token = "{key}"', "secret"),
                (f"AKIA{key[:16].upper()}", "secret"),
                (f"see commit {key}", None),
                (f"https://files.example/{key}/view", None),
                (
                    f"call ({random_digits(3)}) {random_digits(3)}-{random_digits(4)}",
                    "local_phone",
                ),
                (
                    f"order 0{random_digits(2)}-{random_digits(3)}-{random_digits(4)}",
                    None,
                ),
                (
                    f"SSN: {random_digits(3)}-{random_digits(2)}-{random_digits(4)}",
                    "national_id",
                ),
                (f"part 9{random_digits(2)}-00-{random_digits(4)}", None),
                (f"version {random_digits(1)}.{random_digits(4)}.1.0", None),
                (f"signed by {rng.choice(['Maria', 'Klaus'])} Quellwort", "person"),
                ("ask Dr Zabrin Quellwort", "person"),
                ("in the Northern Valley", None),
                (f"mail to a{random_digits(3)}@mail.example.com", "email"),
                (f"phone +1 ({random_digits(3)}) 555-{random_digits(4)}", "phone"),
            ]
        )

    examples = [generate_example() for _ in range(count)]
    return [
        (f"{prose(rng.random(), 6)} {text} {prose(0, 3)}", kind)
        for text, kind in examples
    ]


def test_certain_spans_match_reference_regexes(corpus):
    rng = random.Random(1)
    fragments = [*"0019 .-@+()a_%😀\n", "4111 1111 1111 1111", "a@b.co", "1.2.3.4"]
    fragments += ["255", "256", "+49 30"]
    texts = [
        None,
        "",
        "a@b.c_d@e.f+g@h.i",
        "1.2.3.4.5.6.7.8",
        "000000000000000000000255.1.1.1",
    ]
    texts += ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    spans_by_doc = collect_mapping(find_personal_data(corpus(texts)), "doc_id", "spans")
    certain_spans = {
        doc_id: [
            (span["kind"], span["start"], span["end"])
            for span in spans
            if span["is_certain"]
        ]
        for doc_id, spans in spans_by_doc.items()
    }
    assert certain_spans == dict(enumerate(map(plain_spans, texts)))
    assert {
        span[0] for spans in certain_spans.values() for span in spans
    } == REFERENCE_RULES.keys()


def test_pathological_inputs_avoid_stack_overflow_and_quadratic_time(corpus):
    long_runs = [
        "a" * 300_000,
        "1" * 300_000,
        "1 " * 150_000,
        "a@" + "b." * 100_000,
        "Ab " * 100_000,
    ]
    pii_df = find_personal_data(corpus([*long_runs, "a@b.co " * 20_000]))
    span_counts = collect_mapping(pii_df.withColumn("n", size("spans")), "doc_id", "n")
    assert span_counts == {0: 0, 1: 0, 2: 0, 3: 1, 4: 0, 5: 20_000}


def test_expectation_maximization_recovers_labeler_accuracies():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.9, 0.75, 0.6, 0.5])
    true_labels = np.where(rng.random((20_000, 1)) < 0.3, 1, -1)
    votes = np.where(rng.random((20_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert label_model.estimate_accuracies(patterns, counts) == pytest.approx(
        accuracies, abs=0.02
    )


def test_non_overlapping_labelers_keep_prior_accuracy():
    accuracies = label_model.estimate_accuracies(np.eye(2), np.array([10**6, 5]))
    assert accuracies == pytest.approx(label_model.PRIOR_ACCURACY)


def test_classifier_is_accurate_on_held_out_sentences(corpus):
    classifier = train_classifier(
        label_candidates(corpus([x for x, _ in generate_examples(1, 600)]))
    )
    held_out = generate_examples(2, 300)
    pii_df = find_personal_data(corpus([text for text, _ in held_out]), classifier)
    kinds = collect_mapping(pii_df, "doc_id", "spans.kind")
    n_correct = sum(
        kinds[n] == ([kind] if kind else []) for n, (_, kind) in enumerate(held_out)
    )
    assert n_correct >= 0.97 * len(held_out)


TRAINING_TEMPLATES = """
    {person} said so|as {person} wrote|Dr {person} agreed|a talk with {person}, who smiled
    signed by {person}|{person} resigned|then {person} replied|dinner with {person}|Dear {person},
    we live in {place}|the road to {place}|a map of {place}|it lies near {place}|far from {place}
    token = "{secret}"|api_key: {secret}|see commit {hash}|sha256 {hash}|the blob {hash} is gone
    IBAN {iban}|pay to {iban}|login from {ipv6}|seen at {time}"""
HELD_OUT_TEMPLATES = """
    yesterday {person} objected|a novel by {person}|{person} told us|we worked with {person} too
    kind regards, {person}|a flight over {place}|snow fell across {place}|trains through {place}
    credential="{secret}"|Bearer {secret}|checksum {hash}|cached as {hash} here
    wire it ({iban}) today|peer [{ipv6}] left|it ended {time} sharp"""
IBANS = [
    "DE89 3704 0044 0532 0130 00",
    "GB82 WEST 1234 5698 7654 32",
    "NL91ABNA0417164300",
]


def fill_templates(templates, given_names, family_names, places, count):
    """Generate sentences from templates, each paired with its set of (kind, value) PII labels."""
    rng, sentences = random.Random(count), []
    for template in rng.choices(re.split(r"\||\n +", templates.strip()), k=count):
        key = f"a1{rng.getrandbits(150):038x}"
        pii_values = {
            "person": f"{rng.choice(given_names.split())} {rng.choice(family_names.split())}",
            "secret": key,
            "iban": rng.choice(IBANS),
            "ipv6": f"2001:db8:{rng.getrandbits(16):x}::{rng.getrandbits(12):x}",
        }
        non_pii_values = {
            "place": rng.choice(places.split(",")),
            "hash": key,
            "time": "12:30:45",
        }
        spans = {
            (kind, value)
            for kind, value in pii_values.items()
            if f"{{{kind}}}" in template
        }
        sentences.append((template.format(**pii_values, **non_pii_values), spans))
    return sentences


def test_classifier_generalizes_to_unseen_templates_and_names(corpus):
    training_names = "Maria Klaus Peter Zabrin", "Smith Olsen Novaski Quellwort"
    places = "Charles River,New Harbor,Upper Vessing,Lake Olsen,Maria Alm"
    training = fill_templates(TRAINING_TEMPLATES, *training_names, places, 1500)
    classifier = train_classifier(
        label_candidates(corpus([text for text, _ in training]))
    )
    unseen_names = "Priya Wei Oluwa Tamsin", "Raman Okoro Lindqvist Haddad"
    held_out = fill_templates(
        HELD_OUT_TEMPLATES,
        *unseen_names,
        "San Francisco,Lake Charles,Buenos Aires",
        500,
    )
    spans_by_doc = collect_mapping(
        find_personal_data(corpus([text for text, _ in held_out]), classifier),
        "doc_id",
        "spans",
    )
    expected = {(n, *span) for n, (_, spans) in enumerate(held_out) for span in spans}
    predicted = {
        (n, span["kind"], held_out[n][0][span["start"] : span["end"]])
        for n, spans in spans_by_doc.items()
        for span in spans
    }
    assert len(expected & predicted) >= 0.9 * max(len(expected), len(predicted))
    agreeing_labelers = [
        "gazetteer_given_names",
        "gazetteer_family_names",
        "context_action",
        "context_cue",
    ]
    assert (
        min(map(classifier.accuracies.get, agreeing_labelers))
        > label_model.PRIOR_ACCURACY + 0.1
    )


def test_context_cue_matches_across_any_amount_of_whitespace(corpus):
    texts = [
        f"token{' ' * width}= a1b2c3d4e5f6a7b8c9d0e1f2" for width in (30, 40, 100_000)
    ]
    assert (
        collect_tuples(find_personal_data(corpus(texts)), "spans.kind")
        == [(["secret"],)] * 3
    )


def test_redaction_handles_nulls_and_duplicate_rows(corpus):
    text = "é a@b.co, 1.2.3.4@c.de or +1 555 010 9999."
    rows = [(None, text), (1, text), (1, text), (1, "nothing"), (2, None)]
    pii_df = find_personal_data(with_conflicting_columns(corpus(rows)))
    redacted_df = pii_df.select("doc_id", redact(col("text"), col("spans")))
    expected = "é <EMAIL>, <EMAIL> or <PHONE>."
    assert collect_tuples(redacted_df) == [
        (None, expected),
        (1, "nothing"),
        (1, expected),
        (1, expected),
        (2, None),
    ]


def test_redaction_matches_reference_on_nested_spans_and_long_texts(frame):
    rng = random.Random(3)

    def generate_case(n_chars, n_spans, max_span_length):
        starts = rng.sample(range(n_chars), n_spans)
        ends = (
            min(start + rng.randint(1, max_span_length), n_chars) for start in starts
        )
        spans = [(rng.choice(["ip", "card"]), *bounds) for bounds in zip(starts, ends)]
        return "".join(rng.choices("ab é語😀\n\r", k=n_chars)), spans

    def reference_redact(text, spans):
        parts, cursor = [], 0
        for kind, start, end in sorted(spans, key=lambda span: span[1]):
            if start >= cursor:
                parts += [text[cursor:start], f"<{kind.upper()}>"]
            cursor = max(cursor, end)
        return "".join(parts) + text[cursor:]

    cases = [
        generate_case(rng.choice([256, 512, 3000]), n % 12, rng.choice([2, 400]))
        for n in range(90)
    ]
    cases += [
        generate_case(0, 0, 1),
        generate_case(512, 512, 1),
        generate_case(1_000_000, 50_000, 8),
    ]
    schema = (
        "n long, text string, spans array<struct<kind: string, start: int, end: int>>"
    )
    df = frame(schema, [(n, *case) for n, case in enumerate(cases)])
    redacted_df = df.withColumn("text", redact(col("text"), col("spans")))
    assert collect_mapping(redacted_df, "n", "text") == {
        n: reference_redact(*case) for n, case in enumerate(cases)
    }


def test_empty_input_returns_no_rows(corpus):
    assert collect_tuples(find_personal_data(corpus([]))) == []
