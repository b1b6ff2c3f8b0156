"""Stage-by-stage and end-to-end tests of the corpus pipeline on synthetic data."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.samples import prose, with_conflicting_columns
from tests.support import collect_tuples

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = prose("item", 25)


def write_tables(frame, data_dir, rows):
    documents = frame(
        DOCUMENTS, [(n, text, None, source, None) for n, text, source in rows]
    )
    with_conflicting_columns(documents).write.parquet(f"{data_dir}/documents.parquet")
    frame("item_id long, text string", [(1, ITEM)]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def planted(frame, tmp_path_factory):
    clean = [(n, prose(n, 100), "large") for n in range(20)] + [
        (20, prose(20, 100), None)
    ]
    low_quality = [
        (30, None, None),
        (31, "", "large"),
        (32, "again and " * 100_000, "large"),
    ]
    duplicates = [
        (40, prose(1, 100), "large"),
        (None, prose(2, 100), "large"),
        clean[3],
    ]
    contaminated = [(50, f"{prose(50, 60)} {ITEM[:40]}~{ITEM[41:]}", "large")]
    return write_tables(
        frame,
        tmp_path_factory.mktemp("planted"),
        clean + low_quality + duplicates + contaminated,
    )


def test_each_stage_processes_previous_stage_output(spark, planted, tmp_path):
    docs = spark.read.parquet(f"{planted}/documents.parquet")
    columns, stage_id_counts = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, planted).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        stage_id_counts.append(
            Counter(row.doc_id for row in docs.select("doc_id").collect())
        )
    filtered, deduplicated, decontaminated, mixed, encoded = stage_id_counts
    assert filtered == Counter([*range(21), 40, None, 3, 50])
    assert deduplicated == Counter([*range(21), 50])
    assert decontaminated == Counter(range(21))
    assert (mixed.total(), mixed[20], len(mixed)) == (21, 3, 19)
    assert encoded == mixed
    files = sorted((tmp_path / "source_mixing").glob("*.parquet"))
    mixed_ids = [n for path in files for n in pq.read_table(path)["doc_id"].to_pylist()]
    assert [n for _, n in collect_tuples(docs, "start", "doc_id")] == mixed_ids
    assert all(abs(mixed_ids[:n].count(20) - n * 2 / 7) < 1 for n in range(12))
    assert collect_tuples(corpus_pipeline.run(spark, planted)) == collect_tuples(docs)


def test_empty_corpus_passes_through_all_stages(spark, frame, tmp_path):
    assert (
        collect_tuples(corpus_pipeline.run(spark, write_tables(frame, tmp_path, [])))
        == []
    )
