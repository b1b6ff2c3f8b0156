"""Tests for token files against encoding each full text directly with the tokenizer."""

import os
import struct
import tracemalloc
import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from gavelworks.llm.encoding import Encoder, WordEncoder
from gavelworks.llm.token_files import (
    TokenFileLayout,
    MappedSequences,
    read_token_files,
    write_token_files,
)
from tests.llm.samples import prose, with_conflicting_columns
from tests.support import collect_tuples

LAYOUT = TokenFileLayout(end_id=1, sequence_length=16)
EDGE_CASE_FRAGMENTS = [
    *" \n\t\xa0\x1c.,'\"!aZsÉßİΣ́語😀12",
    "'ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "the",
]


def tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_texts(texts, name="word_bpe_49k.json"):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for text in texts
    ]


@pytest.fixture(scope="module")
def forgetful():
    return WordEncoder(tokenizer_path(), remembered_words=20)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        )
        | st.none()
    )
)
def test_per_word_encoding_matches_full_text_encoding(forgetful, texts):
    array = pa.array(texts, pa.string())
    actual = forgetful.encode(array)
    expected = Encoder.encode(forgetful, array)
    assert [part.tolist() for part in actual] == [part.tolist() for part in expected]


def test_long_text_peak_memory_is_proportional_to_output_size():
    passage = prose(0, 1000) + ".\n"
    encoder = WordEncoder(tokenizer_path())
    texts = pa.array(["short", passage * 1500])
    tracemalloc.start()
    try:
        ids, counts = encoder.encode(texts)
        assert tracemalloc.get_traced_memory()[1] < 2.5 * ids.nbytes
    finally:
        tracemalloc.stop()
    assert ids[counts[0] :].tolist() == encode_texts([passage])[0][:-1] * 1500


def test_word_encoder_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="independently"):
        WordEncoder(tokenizer_path("byte_bpe_50k.json"))


def test_splitting_into_more_files_preserves_token_ids(spark, corpus, tmp_path):
    texts = [f"text {n:05d}" for n in range(120)]
    layout = TokenFileLayout(end_id=1, sequence_length=16, text_bytes_per_file=50)
    manifest = write_token_files(
        corpus(texts), str(tmp_path), Encoder(tokenizer_path()), layout
    )
    assert manifest.count() >= 24
    actual = collect_tuples(read_token_files(spark, str(tmp_path)), "start", "ids")
    assert [ids for _, ids in sorted(actual)] == encode_texts(texts)


def test_documents_round_trip_in_doc_id_order(spark, corpus, tmp_path):
    rows = [
        (None, "no id"),
        (-4, None),
        (0, ""),
        (1, '"a"b'),
        (2, "twice"),
        (2, "twice"),
    ]
    rows += [
        (3, "a " * 15),
        (4, prose(0, 40_000)),
        *((n, prose(n, n)) for n in range(5, 60)),
    ]
    documents = with_conflicting_columns(corpus(rows[::-1]))
    manifest = write_token_files(
        documents, str(tmp_path), WordEncoder(tokenizer_path()), LAYOUT
    )
    expected, token_stream = [], []
    for (doc_id, _), ids in zip(rows, encode_texts(text for _, text in rows)):
        checksum = zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        expected.append((doc_id, len(token_stream), len(ids), checksum, ids))
        token_stream += ids
    assert manifest.count() > 1
    assert collect_tuples(read_token_files(spark, str(tmp_path))) == expected

    sequences = MappedSequences(str(tmp_path))
    allocated_before = pa.total_allocated_bytes()
    loaded = list(sequences)
    assert pa.total_allocated_bytes() <= allocated_before
    assert {(len(ids), len(mask), ids.flags.owndata) for ids, mask in loaded} == {
        (16, 16, False)
    }
    assert [
        token_id for ids, mask in loaded for token_id in ids[mask.to_pylist()].tolist()
    ] == token_stream


def test_documents_are_packed_across_batches_with_byte_level_tokenizer(
    spark, corpus, tmp_path
):
    texts = [prose(n, n % 9) + "\n" * (n % 3) for n in range(80)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    try:
        encoder = Encoder(tokenizer_path("byte_bpe_50k.json"))
        write_token_files(corpus(texts), str(tmp_path), encoder, LAYOUT)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    actual = collect_tuples(read_token_files(spark, str(tmp_path)), "doc_id", "ids")
    assert actual == list(enumerate(encode_texts(texts, "byte_bpe_50k.json")))


def test_orphaned_file_from_failed_task_attempt_is_ignored(spark, corpus, tmp_path):
    class CrashingEncoder(Encoder):
        def encode(self, texts):
            if (TaskContext.get().partitionId(), TaskContext.get().attemptNumber()) == (
                0,
                0,
            ):
                os._exit(1)
            return super().encode(texts)

    texts = [prose(n, 20) for n in range(4)]
    manifest = write_token_files(
        corpus(texts), str(tmp_path), CrashingEncoder(tokenizer_path()), LAYOUT
    )
    assert len(list(tmp_path.glob("*.arrows"))) == manifest.count() + 1
    actual = collect_tuples(read_token_files(spark, str(tmp_path)), "doc_id", "ids")
    assert actual == list(enumerate(encode_texts(texts)))


def test_empty_input_writes_no_sequences(spark, corpus, tmp_path):
    write_token_files(corpus([]), str(tmp_path), Encoder(tokenizer_path()), LAYOUT)
    assert collect_tuples(read_token_files(spark, str(tmp_path))) == []
    assert len(MappedSequences(str(tmp_path))) == 0
