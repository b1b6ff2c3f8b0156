"""From raw documents to token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last preserve the input schema, including any extra columns. Texts are never truncated,
and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from gavelworks.llm import decontamination, queries, repetition, simhash
from gavelworks.llm.staging import materialize, write_order_key
from gavelworks.operators.skew import repartition_if_small
from gavelworks.sources.folders import scratch_path, scratch_scope


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are repetitive or too short, including null and empty texts.

    The filter depends only on the text, so duplicate rows are all kept or all dropped.
    """
    return repetition.drop_repetitive(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster (3-word shingles, Hamming distance <= 3).

    Duplicate rows are reduced to one. Null and empty texts form a single cluster.
    """
    return simhash.drop_near_duplicates(
        docs, shingle_words=3, grids=simhash.GridBlocking(max_distance=3)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in `sf_dir`.

    Null and empty texts are kept. Each row is checked on its own text, regardless of its id.
    """
    return decontamination.drop_contaminated(
        docs, queries.find_benchmark_matches(docs, sf_dir)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. A document may be sampled more than once.

    Null counts as its own source. Texts without words are dropped; duplicates are sampled together.
    """
    return queries.build_weighted_mix(docs).apply(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row, including duplicates, to token files and return a listing of their contents.

    The files preserve the mix order, so any prefix follows the source weights. A null or empty
    text is encoded as just the end-of-document token.
    """
    return queries.tokenize(docs, order_by=write_order_key(docs))


STAGES = [
    ("quality_rules", keep_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing to Parquet between stages.

    A stage's intermediate tables are deleted once its output is written. Stage outputs and the
    token files remain under `spark.checkpoint.dir`.
    """
    docs = queries.read_documents(spark, sf_dir)
    *document_stages, (final_name, final_stage) = STAGES
    for name, stage in document_stages:
        path = scratch_path(spark, name)
        with scratch_scope(spark):
            docs = repartition_if_small(materialize(stage(spark, docs, sf_dir), path))
    return materialize(
        final_stage(spark, docs, sf_dir), scratch_path(spark, final_name)
    )
