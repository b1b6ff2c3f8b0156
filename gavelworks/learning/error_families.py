"""Clustering of free-text errors by root cause, using only word statistics.

One cause produces many message variants: with different hosts, numbers and step names, reported
directly in an outcome or quoted in a log line. Boilerplate words occur in many message patterns,
and noise words in very few messages. The word that meets a minimum support and occurs in the fewest
patterns is therefore used as the marker of the cause, and messages with the same marker form a
family. This needs neither a preset number of clusters nor pairwise comparisons.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    isnotnull,
    length,
    lit,
    md5,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    when,
)

from gavelworks.domain import ERROR, FAILED, FATAL
from gavelworks.functions.errors import RETRY_RULES, UNKNOWN_RULE, error_rule
from gavelworks.functions.text import null_to_empty, terms
from gavelworks.operators.skew import (
    salted_join,
    repartition_if_small,
    with_group_totals,
)
from gavelworks.sources.folders import materialize

# A token with a digit, or with a dot or slash inside it, is a variable: an id, count, host or path.
_VARIABLE_TOKEN_PATTERN = r"(?<!\S)[^\s\d./]*+(?:\d|[./]++\w)\S*+"

_COUNT_COLUMNS = ["n_messages", "n_outcomes", "n_recognized", "n_retryable"]


def extract_error_messages(logs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Union error log lines with distinct failed or fatal outcomes, keeping any status code."""
    outcome_errors = (
        outcomes.filter(col("kind").isin(FAILED, FATAL))
        .select(
            "outcome_id",
            null_to_empty(col("error_message")).alias("message"),
            "status_code",
        )
        .distinct()
    )
    log_errors = (
        repartition_if_small(logs).filter(col("level") == ERROR).select("message")
    )
    return outcome_errors.unionByName(log_errors, allowMissingColumns=True)


def templates(messages: DataFrame) -> DataFrame:
    """Aggregate message counts by `template`, a message's words with variable tokens removed.

    Outcomes are matched against the retry rules using their raw message and status. Log lines have no
    status and are far more numerous, so they are normalized and deduplicated before matching.
    """
    normalized = regexp_replace("message", _VARIABLE_TOKEN_PATTERN, "")
    rule = when(isnotnull("outcome_id"), error_rule(col("status_code"), col("message")))
    n_messages = col("n_messages")
    return (
        messages.groupBy(normalized.alias("wording"), rule.alias("rule"))
        .agg(count("*").alias("n_messages"), count("outcome_id").alias("n_outcomes"))
        .withColumn("rule", coalesce("rule", error_rule(lit(0), col("wording"))))
        .groupBy(array_join(terms(col("wording")), " ").alias("template"))
        .agg(
            F.sum(n_messages).alias("n_messages"),
            F.sum("n_outcomes").alias("n_outcomes"),
            F.sum(n_messages * (col("rule") != UNKNOWN_RULE).cast("int")).alias(
                "n_recognized"
            ),
            F.sum(n_messages * col("rule").isin(RETRY_RULES).cast("int")).alias(
                "n_retryable"
            ),
        )
        .withColumn("template_id", md5("template"))
    )


def select_marker_words(template_counts: DataFrame, min_support: int = 3) -> DataFrame:
    """Return the `marker` of each `template_id`: the word that identifies its family.

    Words in fewer than `min_support` messages are noise. Templates that differ only in noise words
    count as one message pattern, and a noise word is the marker only if there is no frequent word.
    """
    word = explode(array_distinct(split("template", " "))).alias("word")
    with_support = with_group_totals(
        template_counts.select("template_id", "n_messages", word),
        ["word"],
        ["template_id"],
        support=(F.sum, col("n_messages")),
    )
    frequent_words = sort_array(
        collect_list(when(col("support") >= min_support, col("word")))
    )
    pattern = when(size(frequent_words) > 0, frequent_words).otherwise(
        array(F.min("word"))
    )
    patterns = materialize(
        with_support.groupBy("template_id").agg(pattern.alias("words")), "message-kinds"
    )

    pattern_id = md5(array_join("words", " ")).alias("kind_id")
    occurrences = patterns.select(
        "template_id", pattern_id, explode("words").alias("word")
    )
    pattern_counts = occurrences.groupBy("word").agg(
        count_distinct("kind_id").alias("n_kinds")
    )
    most_specific_word = F.min(struct("n_kinds", -length("word"), "word"))["word"]
    candidates = salted_join(
        occurrences, pattern_counts, ["word"], spread_by=["template_id"]
    )
    return candidates.groupBy("template_id").agg(most_specific_word.alias("marker"))


def cluster_error_families(logs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return message and retry-rule counts for each `family`, named after its shortest template.

    `is_unknown` flags families in which no message matches a rule. These errors are never retried,
    so large unknown families are the best candidates for a new rule.
    """
    template_counts = materialize(
        templates(extract_error_messages(logs, outcomes)), "templates"
    )
    return (
        template_counts.join(select_marker_words(template_counts), "template_id")
        .groupBy("marker")
        .agg(
            F.min(struct(length("template"), "template"))["template"].alias("family"),
            count("*").alias("n_templates"),
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        )
        .withColumn("is_unknown", col("n_recognized") == 0)
        .drop("marker")
    )
