"""Speech recognition with a frame-wise linear model.

The model scores every unit on each frame of signed 8-bit samples, as `weights @ frame + bias`. A
unit is a word, a phrase, a punctuation mark or silence (an empty token). Frames are independent,
so each recording is split into chunks on frame boundaries. The chunks are scored separately and
then reassembled in order.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_min,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    flatten,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    pmod,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from gavelworks.functions.binding import let, once
from gavelworks.functions.text import upper
from gavelworks.operators.skew import with_skew_flag
from gavelworks.operators.transcripts import DEFAULT_LANGUAGE
from gavelworks.session import task_count
from gavelworks.sources.folders import materialize
from gavelworks.sources.speech import SpeechOptions

_PUNCTUATION = (".", ",")
_SCORES_PER_STEP = 1 << 20
# Structs compare field by field, so the smaller of two is the better unit for a frame.
_UNITS_TYPE = (
    "array<struct<loss: double, unit_id: bigint, token: string, language: string>>"
)
_CHUNK_SCHEMA = f"""object_key string, is_only_chunk boolean, chunk_no int, audio binary, n_frames bigint,
    units {_UNITS_TYPE}, text string, language string"""


def recognize_speech(
    recordings: DataFrame,
    model: DataFrame,
    options: SpeechOptions = SpeechOptions(),
    chunk_frames: int = 1 << 13,
    units_per_block: int = 100_000,
) -> DataFrame:
    """Return `n_frames`, `text` and `language` for each `object_key` with non-null `audio`.

    Each frame gets the highest-scoring unit, with ties broken by lowest id. A trailing partial frame
    is ignored, and consecutive repeats of a unit are collapsed. The most common unit language is used.

    A recording's first chunk is scored in its input partition, so only later chunks shuffle audio.
    Single-chunk recordings are also decoded before the shuffle, as text is far smaller than units.
    The model is broadcast in blocks of about `units_per_block`, each requiring one pass over the
    audio. Neither the chunk size nor the block size affects the result.
    """
    n_units, widths = model.agg(count("*"), collect_set(size("weights"))).first()
    if len(widths) != 1:
        raise ValueError(
            "A speech model needs units, all with the same number of weights"
        )
    chunks = _split_into_chunks(recordings, widths[0], chunk_frames)
    n_blocks = -(-n_units // units_per_block)
    if n_blocks == 1:
        scored = _score_chunks(chunks, model, options, is_whole_model=True)
    else:
        block_no = pmod(xxhash64("unit_id"), n_blocks)
        blocks = (model.filter(block_no == i) for i in range(n_blocks))
        results = (
            _score_chunks(chunks, block, options, False)
            for block in blocks
            if not block.isEmpty()
        )
        scored = reduce(
            _merge_best_units, (materialize(result, "frames") for result in results)
        )

    ordered_units = flatten(
        sort_array(collect_list(struct("chunk_no", "units")))["units"]
    )
    reassembled = scored.groupBy("object_key").agg(
        F.sum("n_frames").alias("n_frames"),
        ordered_units.alias("units"),
        F.max("text").alias("text"),
        F.max("language").alias("language"),
    )
    return _decode_units(reassembled, isnull("text"), options).drop("units")


def _decode_units(
    df: DataFrame, should_decode: Column, options: SpeechOptions
) -> DataFrame:
    """Where `should_decode` is true, decode `units` into `text` and `language` and set it to null."""

    def should_emit(unit: Column, i: Column) -> Column:
        is_repeat = unit["unit_id"].eqNullSafe(get("units", i - 1)["unit_id"])
        return (unit["token"] != "") & ~is_repeat

    language = (
        _most_common_language(col("said.language"))
        if options.detect_language
        else lit(None)
    )
    decoded = {
        "units": lit(None),
        "text": _format_transcript(col("said"), options),
        "language": coalesce(language, lit(DEFAULT_LANGUAGE)),
    }
    updates = {
        name: when(should_decode, value).otherwise(col(name))
        for name, value in decoded.items()
    }
    emitted_units = once(when(should_decode, F.filter("units", should_emit)), "said")
    return df.select("*", emitted_units).withColumns(updates).drop("said")


def _split_into_chunks(
    recordings: DataFrame, frame_width: int, chunk_frames: int
) -> DataFrame:
    chunk_bytes = frame_width * chunk_frames
    starts = sequence(lit(1), greatest(length("audio"), lit(1)), lit(chunk_bytes))
    audio_slices = let(
        col("audio"),
        lambda x: transform(starts, lambda i: substring(x, i, chunk_bytes)),
    )
    # Recordings with a duplicate key are concatenated as if they were chunks of one recording.
    with_audio = with_skew_flag(recordings, ["object_key"], most_rows=1).filter(
        "audio IS NOT NULL"
    )
    is_only_chunk = ~col("is_crowded") & (length("audio") <= chunk_bytes)
    chunks = with_audio.withColumn("is_only_chunk", is_only_chunk).select(
        "object_key",
        "is_only_chunk",
        posexplode(audio_slices).alias("chunk_no", "audio"),
    )
    return chunks.selectExpr(
        "*",
        f"length(audio) div {frame_width} AS n_frames",
        f"CAST(NULL AS {_UNITS_TYPE}) AS units",
        "CAST(NULL AS string) AS text",
        "CAST(NULL AS string) AS language",
    )


def _score_chunks(
    chunks: DataFrame, units: DataFrame, options: SpeechOptions, is_whole_model: bool
) -> DataFrame:
    spark = chunks.sparkSession
    block = spark.sparkContext.broadcast(
        units.toArrow().sort_by("unit_id").combine_chunks()
    )
    score = partial(_score_batches, block, is_whole_model)
    first_pass = chunks.mapInArrow(partial(score, 0), _CHUNK_SCHEMA)
    if is_whole_model:
        first_pass = _decode_units(first_pass, col("is_only_chunk"), options)
    repartitioned = first_pass.repartition(task_count(spark), "object_key", "chunk_no")
    return repartitioned.mapInArrow(partial(score, math.inf), _CHUNK_SCHEMA).drop(
        "audio"
    )


def _merge_best_units(first: DataFrame, second: DataFrame) -> DataFrame:
    """Merge the results of two model blocks, keeping the lower-loss unit for each frame."""
    join_keys = ["object_key", "chunk_no"]
    joined = first.join(second.selectExpr(*join_keys, "units AS others"), join_keys)
    best_units = zip_with("units", "others", lambda left, right: least(left, right))
    return joined.withColumn("units", best_units).drop("others")


def _score_batches(
    block: Broadcast,
    is_whole_model: bool,
    last_chunk: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Convert `audio` to `units` for chunks up to `last_chunk`, passing other rows through."""
    model = block.value
    weights = (
        model["weights"]
        .chunk(0)
        .flatten()
        .to_numpy()
        .reshape(len(model), -1)
        .astype(float)
    )
    biases = model["bias"].to_numpy()
    step = max(_SCORES_PER_STEP // len(model), 1)
    for batch in batches:
        should_score = np.asarray(batch["audio"].is_valid())
        should_score = should_score & (batch["chunk_no"].to_numpy() <= last_chunk)
        pending = batch.filter(should_score)
        yield batch.filter(~should_score)

        frame_counts, frame_width = pending["n_frames"].to_numpy(), weights.shape[1]
        samples = b"".join(
            x[: n * frame_width]
            for x, n in zip(pending["audio"].to_pylist(), frame_counts)
        )
        frames = np.frombuffer(samples, np.int8).reshape(-1, frame_width)
        best_units = np.zeros(len(frames), np.int64)
        losses = np.zeros(len(frames))
        for frame_slice in (
            slice(first, first + step) for first in range(0, len(frames), step)
        ):
            scores = frames[frame_slice] @ weights.T + biases
            best_units[frame_slice], losses[frame_slice] = scores.argmax(
                axis=1
            ), -scores.max(axis=1)

        # With the whole model in one block, consecutive repeats can be collapsed right away.
        offsets = np.concatenate([[0], frame_counts.cumsum()])
        change_points = np.flatnonzero(
            (np.diff(best_units, prepend=-1) != 0) | (not is_whole_model)
        )
        keep_indices = np.union1d(change_points, offsets[offsets < len(frames)])
        metadata = model.select(["unit_id", "token", "language"]).take(
            best_units[keep_indices]
        )
        flat_units = (
            metadata.add_column(0, "loss", [losses[keep_indices]])
            .to_struct_array()
            .combine_chunks()
        )
        units = pa.ListArray.from_arrays(
            np.searchsorted(keep_indices, offsets).astype(np.int32), flat_units
        )
        columns = dict(zip(pending.column_names, pending)) | {
            "audio": pa.nulls(len(pending)),
            "units": units,
        }
        yield pa.record_batch(columns).cast(batch.schema)


def _most_common_language(languages: Column) -> Column:
    def sort_key(name: Column) -> Column:
        return struct(size(array_remove(languages, name)), name.alias("name"))

    return array_min(transform(array_remove(array_distinct(languages), ""), sort_key))[
        "name"
    ]


def _format_transcript(units: Column, options: SpeechOptions) -> Column:
    """Join tokens into text with no space before punctuation; `smart_format` capitalizes sentences."""

    def format_token(unit: Column, i: Column) -> Column:
        token = unit["token"]
        is_sentence_start = (i == 0) | (get(units, i - 1)["token"] == ".")
        capitalized = concat(upper(F.left(token, lit(1))), substr(token, lit(2)))
        word = when(
            is_sentence_start & lit(options.smart_format), capitalized
        ).otherwise(token)
        punctuation = token if options.punctuate else lit("")
        return when(token.isin(*_PUNCTUATION), punctuation).otherwise(
            concat(lit(" "), word)
        )

    return regexp_replace(array_join(transform(units, format_token), ""), r"\A ", "")
