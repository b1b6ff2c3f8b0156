"""Language identification from transcript text."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    lit,
    log,
    log1p,
    sha2,
    size,
    struct,
    unwrap_udt,
)

from gavelworks.functions.text import empty_to_null, has_text, terms
from gavelworks.operators.skew import salted_join, repartition_if_small
from gavelworks.operators.transcripts import (
    DEFAULT_LANGUAGE,
    with_response_fields,
    filter_nonempty_transcripts,
)
from gavelworks.sources.folders import materialize

_WORD_BUCKETS = 1 << 16
_SMOOTHING = 0.1


def with_predicted_language(
    texts: DataFrame, transcripts: DataFrame, max_labels_in_memory: int = 500
) -> DataFrame:
    """Add `predicted_language` to rows with `text`, using naive Bayes trained on all transcripts.

    Term frequencies are binary, so one long, mislabeled transcript cannot dominate the model.
    Each label adds half a megabyte to the model. Above `max_labels_in_memory` labels, the counts
    stay in a DataFrame and the same scores are computed with joins.
    """
    labeled = filter_nonempty_transcripts(repartition_if_small(transcripts)).filter(
        col("language") != ""
    )
    labels = labeled.select("language").distinct().take(max_labels_in_memory + 1)
    languages = sorted(row.language for row in labels)
    if len(languages) > max_labels_in_memory:
        return _predict_with_joins(texts, labeled)
    if len(languages) < 2:
        return texts.withColumn(
            "predicted_language", lit([*languages, DEFAULT_LANGUAGE][0])
        )
    label = array_position(lit(languages), col("language")) - 1
    model = NaiveBayes(smoothing=_SMOOTHING).fit(
        _with_features(labeled).withColumn("label", label)
    )
    predicted = get(lit(languages), col("prediction").cast("int"))
    scored = model.transform(_with_features(texts))
    return scored.select(*texts.columns, predicted.alias("predicted_language"))


def fill_missing_languages(responses: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Return the reported, predicted and final language for each response that has text."""
    reported = empty_to_null(col("detected_language")).alias("reported_language")
    texts = (
        with_response_fields(
            repartition_if_small(responses), "text", "detected_language"
        )
        .filter(has_text(col("text")))
        .select("response_id", reported, "text")
    )
    predictions = with_predicted_language(texts, transcripts).drop("text").distinct()
    final_language = coalesce("reported_language", "predicted_language")
    return predictions.withColumn("final_language", final_language)


def _with_features(texts: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=_WORD_BUCKETS
    )
    return hashing_tf.setBinary(True).transform(
        texts.withColumn("words", terms(col("text")))
    )


def _predict_with_joins(texts: DataFrame, labeled: DataFrame) -> DataFrame:
    """Predict languages by computing naive Bayes scores with joins.

    A label's score is a baseline that treats all words as unseen, plus a gain for each word seen in
    training. Labels with equal text and word counts share a baseline, so it is computed for only one
    label per group, and only once per distinct word count.
    """
    buckets = unwrap_udt("features")["indices"].alias("buckets")
    n_words = size("buckets")
    training = materialize(
        _with_features(labeled).select("language", buckets), "training"
    )
    label_stats = training.groupBy("language").agg(
        log(count("*") + _SMOOTHING).alias("prior"),
        log(_SMOOTHING / (F.sum(n_words) + _WORD_BUCKETS * _SMOOTHING)).alias("unseen"),
    )
    gain = log1p(count("*") / _SMOOTHING).alias("gain")
    gains = (
        training.select("language", explode("buckets"))
        .groupBy("language", "col")
        .agg(gain)
    )
    label_stats = materialize(label_stats, "labels")
    gains = materialize(gains, "gains")

    keyed_texts = texts.withColumn("_text", sha2(coalesce("text", lit("")), 256))
    to_score = (
        _with_features(keyed_texts)
        .select("_text", buckets)
        .withColumn("n_words", n_words)
    )
    to_score = materialize(to_score.distinct(), "texts")
    text_gains = (
        to_score.select("_text", "n_words", explode("buckets"))
        .join(gains, "col")
        .groupBy("_text", "n_words", "language")
        .agg(F.sum("gain").alias("gain"))
    )
    loss = -(col("prior") + col("n_words") * col("unseen") + col("gain"))
    best_label = F.min(struct(loss.alias("loss"), "language")).alias("best")
    label_groups = label_stats.groupBy("prior", "unseen").agg(
        F.min("language").alias("language")
    )
    word_counts = explode(to_score.agg(collect_set("n_words")).scalar()).alias(
        "n_words"
    )
    baselines = (
        label_groups.select("*", word_counts, lit(0.0).alias("gain"))
        .groupBy("n_words")
        .agg(best_label)
    )
    fallbacks = salted_join(
        to_score.drop("buckets"),
        materialize(baselines, "guesses"),
        ["n_words"],
        ["_text"],
    )
    matches = salted_join(
        materialize(text_gains, "scores"), label_stats, ["language"], ["_text"]
    )
    candidates = (
        matches.groupBy("_text")
        .agg(best_label)
        .union(fallbacks.select("_text", "best"))
    )
    predictions = candidates.groupBy("_text").agg(
        F.min("best")["language"].alias("predicted_language")
    )
    return keyed_texts.join(materialize(predictions, "answers"), "_text").drop("_text")
