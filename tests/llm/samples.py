"""Synthetic text generators and column names that conflict with the operators' internal ones."""

import random
import re

from pyspark.sql.functions import lit

CONFLICTING_COLUMNS = """
    kept measures row document fingerprint component start end spans hash check offset text_hash
    size queue position weight target place tie number run prefix kind value licenses
""".split()

_SYLLABLES = "an ble ción de é er ing la ou sch th ti ß ø 語".split()


def prose(seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def with_conflicting_columns(documents):
    return documents.withColumns(
        {name: lit(name) for name in [*CONFLICTING_COLUMNS, "dotted.name"]}
    )


def generate_overlapping_texts(seed, n_texts, n_words, alphabet=None):
    """Build texts from overlapping excerpts of a few sources, giving repeats of varying length."""
    rng = random.Random(seed)
    sources = [
        (
            rng.choices(alphabet, k=n_words)
            if alphabet
            else words(prose(rng.random(), n_words))
        )
        for _ in range(4)
    ]

    def sample_excerpt():
        start = rng.randrange(n_words)
        return " ".join(
            rng.choice(sources)[start : start + rng.randrange(n_words // 2)]
        )

    return [
        rng.choice([" ", "\n", " \t "]).join(
            [sample_excerpt(), prose(rng.random(), 3), sample_excerpt()]
        )
        for _ in range(n_texts)
    ]
