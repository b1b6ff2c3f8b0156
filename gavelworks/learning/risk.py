"""Scoring new videos by their risk of never being completed."""

import json
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    concat_ws,
    exp,
    floor,
    from_json,
    length,
    lit,
    log2,
    regexp_extract,
    unwrap_udt,
    when,
    zip_with,
)

from gavelworks.domain import COMPLETED, LANE_KEY, MAX_RETRIES, PERMANENT_FAILURE
from gavelworks.functions.binding import null_to_false
from gavelworks.functions.dates import timestamp_literal
from gavelworks.functions.naming import media_url, url_host
from gavelworks.functions.text import is_non_empty, null_to_empty
from gavelworks.operators.lifecycle import is_abandoned
from gavelworks.sources.folders import materialize

_FEATURE_BUCKETS = 1 << 14

# L2 regularization strength, expressed as an equivalent number of training videos.
_PRIOR_STRENGTH = 4.0


def score_failure_risk(
    videos: DataFrame, train_before: datetime, max_retries: int = MAX_RETRIES
) -> DataFrame:
    """Return the `risk` of each video not created before `train_before`, and its `label` if known.

    A logistic regression is trained on earlier videos that completed (0) or that permanently failed or
    were abandoned (1). All features are known at discovery, so a video can be scored before processing.
    """
    status = col("status")
    is_failed = (status == PERMANENT_FAILURE) | is_abandoned(max_retries)
    label = when(status == COMPLETED, 0).when(is_failed, 1)
    feature_cols = _feature_columns()
    examples = videos.withColumns({**feature_cols, "label": label})
    is_training = col("created_at") < timestamp_literal(train_before)
    to_score = examples.filter(~null_to_false(is_training))

    # Aggregate identical feature rows into weighted examples, so training does not grow with the catalog.
    labeled = examples.filter(is_training & col("label").isNotNull())
    training = materialize(
        labeled.groupBy(*feature_cols, "label").count(), "risk-examples"
    )
    label_counts = dict(training.groupBy("label").sum("count").collect())
    n_labeled = sum(label_counts.values())
    n_failed = label_counts.get(1, 0)
    if len(label_counts) < 2:
        return to_score.select(
            "id", "label", lit((n_failed + 1) / (n_labeled + 2)).alias("risk")
        )

    hasher = FeatureHasher(
        inputCols=[*feature_cols], outputCol="features", numFeatures=_FEATURE_BUCKETS
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=_PRIOR_STRENGTH / n_labeled,
        standardization=False,
        tol=1e-3,
    )
    model = regression.fit(hasher.transform(training))

    # Score with column expressions: the model references the session, which is no longer
    # serializable once it has been used with `observe`.
    weights = from_json(
        lit(json.dumps(model.coefficients.toArray().tolist())), "array<double>"
    )
    features = unwrap_udt("features")
    terms = zip_with(
        features["indices"], features["values"], lambda i, x: weights[i] * x
    )
    logit = aggregate(terms, lit(model.intercept), lambda acc, term: acc + term)
    return hasher.transform(to_score).select(
        "id", "label", (1 / (1 + exp(-logit))).alias("risk")
    )


def _feature_columns() -> dict[str, Column]:
    url = null_to_empty(media_url())
    return {
        "host": url_host(url),
        "media_type": regexp_extract(url, r"\.(\w{2,4})(?:\?|\z)", 1),
        "chamber": col("source"),
        "lane": concat_ws("/", *LANE_KEY),
        "has_media_url": is_non_empty(col("original_video_url")),
        "has_date": col("hearing_date").isNotNull(),
        "title_size": floor(log2(length(null_to_empty(col("title"))) + 1)).cast(
            "string"
        ),
    }
