"""Fixtures for small test corpora. All texts, personal data and keys are synthetic."""

import pytest

from tests.support import frame


@pytest.fixture(scope="session")
def corpus(spark):
    """Return a document DataFrame factory taking texts (IDs from 0) or (doc_id, text) tuples."""

    def build_corpus(rows, partitions=3):
        pairs = [
            row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
        ]
        return frame(spark, "doc_id long, text string", pairs).repartition(partitions)

    return build_corpus
