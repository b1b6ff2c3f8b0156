"""Predefined queries that run the corpus operators on a directory of `NAME.parquet` tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    lower,
    lpad,
    octet_length,
    posexplode,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
    when,
)

from gavelworks.llm import (
    byte_repeats,
    decontamination,
    licenses,
    mixing,
    pii,
    repetition,
    sharding,
    simhash,
    substrings,
    token_files,
    url_filters,
    whitening,
)
from gavelworks.llm.encoding import WordEncoder
from gavelworks.llm.url_filters import ALLOW, BLOCK, Rule
from gavelworks.operators.skew import repartition_if_small
from gavelworks.sources.folders import scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
SOURCE_WEIGHTS = (5, 2, 1)

# Site-specific rules, which take precedence over the generic URL patterns.
SITE_URL_RULES = [
    Rule(BLOCK, "net", "/", priority=1),
    Rule(ALLOW, "example.net", "/en/", priority=1),
    Rule(BLOCK, "example.com", "/de/", priority=1),
    Rule(ALLOW, "org", "/fr/", priority=1),
]
# Blocklist patterns for gambling, adult, pharmacy, tracking and spam hosts, and non-prose paths.
BLOCKED_HOSTS = "*casino* *-bets.* adult-* *porn* *-pills.* ads.* ads-* spam-*".split()
BLOCKED_PATHS = (
    "/*.css /*.exe /*.js /*.zip /wp-admin/* /login /*/login /cart /*/cart".split()
)
URL_PATTERNS = [
    *(Rule(BLOCK, host) for host in BLOCKED_HOSTS),
    *(Rule(BLOCK, "*", path, whole_path=True) for path in BLOCKED_PATHS),
]


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, repartitioning if needed to use all cores."""
    return repartition_if_small(spark.read.parquet(f"{data_dir}/documents.parquet"))


def tokenize(
    documents: DataFrame,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
    order_by: Column | str = "doc_id",
) -> DataFrame:
    """Write token files, by default to the shared scratch directory, and read back their metadata."""
    spark = documents.sparkSession
    output_dir = output_dir or scratch_path(spark, "tokens")
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    layout = token_files.TokenFileLayout(end_id=END_ID)
    token_files.write_token_files(
        documents, output_dir, WordEncoder(tokenizer_file), layout, order_by
    )
    return token_files.read_token_files(spark, output_dir, with_ids=False)


def find_benchmark_matches(documents: DataFrame, data_dir: str) -> DataFrame:
    """Find matches between the documents and `benchmark.parquet` in `data_dir`."""
    benchmark = documents.sparkSession.read.parquet(f"{data_dir}/benchmark.parquet")
    return decontamination.find_leaks(documents, benchmark)


def build_weighted_mix(documents: DataFrame) -> mixing.MixPlan:
    """Plan a mix with the input's total word count, assigning `SOURCE_WEIGHTS` round-robin."""
    return mixing.plan_mix(
        documents, mixing.assign_round_robin_weights(documents, SOURCE_WEIGHTS)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document matches benchmark items, which ones, and how closely."""
    documents = read_documents(spark, data_dir)
    report = decontamination.build_contamination_report(
        documents, find_benchmark_matches(documents, data_dir)
    )
    return report.withColumn(
        "item_ids", array_join(col("item_ids").cast("array<string>"), ",")
    )


def token_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files and read back each document's position, length and checksum."""
    return tokenize(spark.read.parquet(f"{data_dir}/documents.parquet"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the `is_certain` spans."""

    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return array_join(parts, ",")

    def count_certain_spans(kind: str) -> Column:
        return size(F.filter(certain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    certain_spans = F.filter("spans", lambda span: span["is_certain"])
    return pii.find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            count_certain_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        sha2(serialize_spans(certain_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
        size("spans").cast("long").alias("n_spans"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the first document of its near-duplicate group."""
    groups = simhash.find_near_duplicates(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word windows seen in earlier documents; return counts and remaining-text digests."""
    deduplicated = substrings.remove_repeated_passages(read_documents(spark, data_dir))
    normalized_text = regexp_replace(
        coalesce("text", lit("")), r"\s{2,}|[\x09-\x0D]", " "
    )
    digest = sha2(trim(normalized_text), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 400-byte substrings; return counts and digests of the remaining bytes.

    `n_borrowed` also flags documents that share 256 bytes (about 40 words) with an earlier one.
    """
    deduplicated = byte_repeats.remove_repeated_bytes(
        read_documents(spark, data_dir), min_shared=256
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2(coalesce("kept", lit(b"")), 256).alias("kept_sha256"),
        "n_borrowed",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, their most restrictive category, and the matched sentences."""
    scanned = licenses.scan_licenses(read_documents(spark, data_dir))
    return scanned.withColumns(
        {name: array_join(name, ",") for name in ("licenses", "sentence_ids")}
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count `build_weighted_mix` uses from each document, and its source's target."""
    return build_weighted_mix(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    ).usage()


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filters."""
    return repetition.compute_document_metrics(read_documents(spark, data_dir))


def ring_shards(spark: SparkSession, data_dir: str, n_shards: int = 16) -> DataFrame:
    """Return each document's shard, slot, size (bytes plus one) and checksum.

    `law` identifies the balancing guarantee: shard row counts differ by at most one. A row's shard
    therefore depends on the other rows, so `grown_shard` (its shard in a larger ring) is left null.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    metadata = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    sharded = sharding.assign_shards(metadata, sharding.HashRing(n_shards))
    return sharded.withColumn("grown_shard", lit(None).cast("int"))


def url_filter_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed, with the matching site `rule` or generic `pattern`."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    classified = url_filters.classify_urls(pages, [*SITE_URL_RULES, *URL_PATTERNS])
    matched_rule = col("rule")
    is_site_rule = matched_rule.isin([rule.name for rule in SITE_URL_RULES])
    rule_columns = {
        "rule": when(is_site_rule, matched_rule),
        "pattern": when(~is_site_rule, matched_rule),
    }
    return classified.withColumns(rule_columns)


def whitened_embeddings(
    spark: SparkSession, data_dir: str, n_components: int = 16
) -> DataFrame:
    """Return each embedding's whitened value per leading component, with the fit statistics."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    model = whitening.fit_whitening(embeddings, n_components)
    exploded_values = posexplode("whitened").alias("place", "whitened")
    variance_ratios = lit(model.explained).cast("array<double>")
    return (
        model.apply(embeddings)
        .select("vec_id", "deviation", exploded_values)
        .select(
            "vec_id",
            (col("place") + 1).alias("component"),
            lit(model.n).cast("long").alias("n"),
            "deviation",
            "whitened",
            get(variance_ratios, col("place")).alias("explained"),
            lit(model.identity_error).alias("identity_error"),
        )
    )
