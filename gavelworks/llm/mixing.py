"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of documents in random order, repeated up to `max_repeats` times. A
document's virtual finish time is its source's cumulative word count divided by the source's
weight. Sorting all queues by finish time and stopping at the word budget produces a mix in which
every prefix, not just the full output, has the target proportions.

Only IDs and sizes are sorted. Sources of any size are distributed across tasks and are never
collected to the driver. A null source is treated like any other. Documents with no words are
excluded, and documents are never truncated. Duplicate rows (same ID, text and source) are queued
and sampled together.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    regexp_count,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from gavelworks.llm.staging import (
    document_key,
    estimate_num_partitions,
    running_sums,
    save,
    unique_column_name,
)

_WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a data mix.

    `sizes` holds `document`, `queue` and `size` per input row. `targets` holds `weight`,
    `source_size` and `target` per queue. `schedule` has one row per sampled occurrence of a
    document, with its `finish_time` and zero-based `position` in the mix.
    """

    sizes: DataFrame
    targets: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target` and words sampled (`taken`) per row."""
        sample_counts = self.schedule.groupBy("document").count()
        joined = self.sizes.join(self.targets, "queue").join(
            sample_counts, "document", "left"
        )
        sampled_words = (col("size") * zeroifnull("count")).alias("taken")
        return joined.select(
            "document.doc_id", "size", "source_size", "target", sampled_words
        )

    def apply(
        self,
        documents: DataFrame,
        position: str | None = None,
        words_per_range: int = 50_000_000,
    ) -> DataFrame:
        """Return the sampled rows in schedule order, including repeats.

        If `position` is set, each row's position is added as a column with that name. Positions
        are contiguous, so range partitioning needs no sampling pass over the texts. Each task
        sorts at most about `words_per_range` words, regardless of the size of the mix.
        """
        key_col = unique_column_name(documents, "document")
        position_col = unique_column_name(documents, "position")
        schedule = self.schedule.select("document", "position").toDF(
            key_col, position_col
        )
        n_partitions = estimate_num_partitions(
            self.targets, col("target"), words_per_range
        )
        partition_id = (
            col(position_col) * n_partitions / max(schedule.count(), 1)
        ).cast("int")
        sampled = documents.join(schedule, _document_key() == col(key_col)).drop(
            key_col
        )
        mixed = sampled.repartitionById(
            n_partitions, partition_id
        ).sortWithinPartitions(position_col)
        return (
            mixed.withColumnRenamed(position_col, position)
            if position
            else mixed.drop(position_col)
        )


def assign_round_robin_weights(
    documents: DataFrame, weights: tuple[float, ...]
) -> DataFrame:
    """Assign weights round-robin to sources sorted by code point, nulls last."""
    sources = (
        documents.select("source").distinct().withColumn("is_null", isnull("source"))
    )
    numbered = running_sums(sources, [], ["is_null", "source"], number=lit(1))
    weight_index = ((col("number") - 1) % len(weights)).cast("int")
    return numbered.select(
        "source", lit([float(x) for x in weights])[weight_index].alias("weight")
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_repeats: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of at most `budget` words, defaulting to the total word count of `documents`.

    `weights` has a `weight` per `source`; sources without a positive weight are excluded. Each
    target is capped at `max_repeats` times the source size, and the excess is redistributed to the
    other sources by weight. Each source ends up within one of its documents of its target. Ties in
    finish time are broken by `doc_id`, nulls last, so the result is deterministic. Empty input
    produces an empty mix.
    """
    size = zeroifnull(regexp_count("text", lit(_WORD))).cast("long").alias("size")
    sizes = save(
        documents.select(_document_key().alias("document"), _source_join_key(), size),
        "sizes",
    )
    weight = greatest(F.max("weight").cast("double"), lit(0.0)).alias("weight")
    sources = save(
        sizes.groupBy("queue")
        .agg(F.sum("size").alias("source_size"))
        .join(weights.groupBy(_source_join_key()).agg(weight), "queue", "left")
        .fillna(0.0, ["weight"]),
        "sources",
    )
    if budget is None:
        budget = sources.select(F.sum("source_size")).first()[0] or 0
    targets = sources.withColumn(
        "target", _compute_target_size(sources, budget, max_repeats)
    )
    schedule = _build_schedule(sizes, targets, budget, max_repeats, seed)
    return MixPlan(sizes, targets, save(schedule, "schedule"))


def _document_key() -> Column:
    return document_key("text", "source")


def _source_join_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return struct("source").alias("queue")


def _compute_target_size(sources: DataFrame, budget: int, max_repeats: int) -> Column:
    """Allocate the budget by water-filling, redistributing any excess to uncapped sources."""
    cap = max_repeats * col("source_size")
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = cap <= words_per_weight * weight
        capped_words, uncapped_weight = sources.select(
            F.sum(when(is_capped, cap).otherwise(0)), F.sum(when(~is_capped, weight))
        ).first()
        if (
            not uncapped_weight
            or (budget - capped_words) / uncapped_weight <= words_per_weight
        ):
            return least(cap.cast("double"), words_per_weight * weight)
        words_per_weight = (budget - capped_words) / uncapped_weight


def _build_schedule(
    sizes: DataFrame, targets: DataFrame, budget: int, max_repeats: int, seed: int
) -> DataFrame:
    size = col("size")
    shuffled = (
        sizes.filter(size > 0)
        .groupBy("queue", "document")
        .agg(F.sum(size).alias("size"))
        .withColumn("draw", xxhash64(lit(seed), "document"))
    )
    queued = running_sums(shuffled, ["queue"], ["draw", "document"], in_first_pass=size)
    cumulative_words = col("pass") * col("source_size") + col("in_first_pass")
    finish_times = (
        queued.join(targets, "queue")
        .withColumn("pass", explode(lit(list(range(max_repeats))).cast("array<int>")))
        .filter(cumulative_words - size < col("target"))
        .select(
            "document", "size", (cumulative_words / col("weight")).alias("finish_time")
        )
    )
    ranked = running_sums(
        finish_times, [], ["finish_time", "document"], spent=size, number=lit(1)
    )
    position = (col("number") - 1).alias("position")
    return ranked.filter(col("spent") <= budget).select(
        "document", "finish_time", position
    )
