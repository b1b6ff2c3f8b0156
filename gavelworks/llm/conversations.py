"""Repair conversations at minimum edit cost so that roles alternate as chat templates require.

A valid conversation is either empty or an optional system turn followed by user/assistant pairs.
Roles are matched by their first letter. Each row is kept (K), assigned a new role (R) or deleted
(D), and empty turns are inserted (I). These edits are the arcs of a lattice with four states and
one layer per row, in which `Auction` finds the minimum-cost path. Texts stay in the JVM; the solver
receives only a two-character code per row.

A conversation too large for one task is split into parts. Each part's layers are merged into one,
and the minimum-cost path through the merged layers gives every part its start and end states.
"""

import hashlib
import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby, product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    expr,
    format_string,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from gavelworks.functions.binding import named_struct
from gavelworks.functions.text import null_to_empty
from gavelworks.llm.auction import Auction, Layer, merge_layers
from gavelworks.llm.staging import running_sums, save
from gavelworks.operators.skew import with_group_totals

FINDINGS = ["gaps", "blank", "duplicate", "truncated", "illegal"]

# The state is the last role in the repaired output so far. The end marker resets it to _NOTHING.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = _STATES = range(4)
_EXPECTED_ROLE = {_NOTHING: "u", _SYSTEM: "u", _USER: "a", _ASSISTANT: "u"}
_STATE_AFTER_ROLE = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}
_MISSING_AT_END = {_NOTHING: "", _SYSTEM: "ua", _USER: "a", _ASSISTANT: ""}

# A row's shape is the first letter of its role (x if unrecognized) followed by a fault code.
_FAULT_CODES = {"blank": "b", "duplicate": "d", "truncated": "t"}
_NO_FAULT = "-"
_END_MARKER = "$$"

_SORT_COLUMNS = ["turn", "role", "opening", "digest"]
_SORT_PREFIX_LENGTH = 64
_ROW_BYTES = 256
_REPORTS_PER_BATCH = 1024


@dataclass(frozen=True)
class EditCosts:
    """Cost per edit. Keeping a row is free; `truncated` is a penalty per truncated row retained."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "Every edit must cost at least 1, and no row less than nothing"
            )


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    part_bytes: int = 1 << 22,
    fan_in: int = 1024,
) -> DataFrame:
    """Validate and repair conversations given as rows of `conv_id`, `turn`, `role` and `text`.

    Returns one row per conversation, or per `part` of about `part_bytes` for larger ones, with its
    `FINDINGS`, edit `cost`, edit codes (`audit`) and repaired `turns` as an array of roles and
    texts. Cost ties are broken by the lexicographically smallest audit. Neither `part_bytes` nor
    `fan_in`, the number of parts merged in one task, affects the repair.

    Only a row's first fault is counted: `blank` if it has no words, `duplicate` if an earlier row
    has the same role and text, `truncated` if its last word does not end in `.`, `!` or `?`. Blank
    and duplicate rows are always deleted. `gaps` counts skipped turn numbers, and `illegal` counts
    adjacent pairs of rows whose roles do not alternate.

    Rows are ordered by turn (nulls first), then by role, text prefix and text hash. A null role or
    text is treated as empty, and rows with a null `conv_id` form one conversation. A repeated row
    counts as a duplicate. Texts are never shortened, and empty input produces empty output.
    """
    role, text = (null_to_empty(col(name)).alias(name) for name in ("role", "text"))
    key = struct("conv_id").alias("key")
    df = turns.select(key, col("turn").cast("long"), role, text)
    df = df.withColumn("size", octet_length("text").cast("long") + _ROW_BYTES)
    sizes = df.groupBy("key").agg(F.sum("size").alias("total"))
    large_keys = save(sizes.where(col("total") > part_bytes), "large-conversations")
    layers = _build_layers(costs)
    if large_keys.isEmpty():
        return _repair_parts(_group_conversations(df), layers)
    parts = save(_split_conversations(df.join(large_keys, "key"), part_bytes), "parts")
    small_df = _group_conversations(df.join(large_keys, "key", "left_anti"))
    return _repair_parts(
        small_df.unionByName(_with_boundary_states(parts, layers, fan_in)), layers
    )


def build_repair_report(parts: DataFrame) -> DataFrame:
    """Return one row per conversation with `FINDINGS`, `cost`, `audit` and `repaired_sha256`.

    The hash covers the repaired turns as newline-separated `role:text`. It depends on part order,
    so a conversation's parts are streamed through a single task, which buffers only the audit.
    """
    lines = transform("turns", lambda turn: concat_ws(":", turn["role"], turn["text"]))
    content = array_join(lines, "\n").cast("binary").alias("content")
    rendered = parts.select("conv_id", "part", *FINDINGS, "cost", "audit", content)
    sorted_df = rendered.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    schema = (
        rendered.drop("part", "content").withColumn("repaired_sha256", lit("")).schema
    )
    schema = schema.toNullable()
    return sorted_df.mapInArrow(
        partial(_merge_part_reports, to_arrow_schema(schema)), schema
    )


def _with_sort_keys(df: DataFrame) -> DataFrame:
    text_prefix = substring("text", 1, _SORT_PREFIX_LENGTH)
    return df.withColumns({"opening": text_prefix, "digest": unhex(sha2("text", 256))})


def _build_row_aggregation(is_duplicate: Column) -> tuple[Column, Column]:
    """Return a row struct with its fault code, and an aggregate that collects `row` in order."""
    content = rtrim("text", lit(" \t\n\v\f\r"))
    fault = (
        when(content == "", _FAULT_CODES["blank"])
        .when(is_duplicate, _FAULT_CODES["duplicate"])
        .when(
            content.endswith(".") | content.endswith("!") | content.endswith("?"),
            _NO_FAULT,
        )
        .otherwise(_FAULT_CODES["truncated"])
    )
    row = struct(
        *_SORT_COLUMNS,
        (fault == _FAULT_CODES["duplicate"]),
        fault.alias("fault"),
        "text",
    )
    return row, sort_array(collect_list("row")).alias("rows")


def _group_conversations(df: DataFrame) -> DataFrame:
    """Group each conversation into a single part using one shuffle."""
    turns = df.select("key.conv_id", "turn", "role", "text")
    partitioned = _with_sort_keys(turns.repartition("conv_id"))
    dedup_window = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    row, sorted_rows = _build_row_aggregation(row_number().over(dedup_window) > 1)
    parts = partitioned.withColumn("row", row).groupBy("conv_id").agg(sorted_rows)
    return parts.withColumns(
        {
            "part": lit(0).cast("long"),
            "shape": _encode_shape(lit(True)),
            "before": lit(None).cast("struct<turn: long, role: string>"),
            "origin": lit(_NOTHING),
            "goal": lit(_NOTHING),
        }
    )


def _split_conversations(df: DataFrame, part_bytes: int) -> DataFrame:
    """Split large conversations into parts, each with `start` and `end` byte offsets."""
    # A unique ID breaks ties between duplicates, so any number of them can be spread across tasks.
    with_ids = save(
        _with_sort_keys(df).withColumn("copy", monotonically_increasing_id()), "turns"
    )
    with_offsets = running_sums(
        with_ids, ["key"], [*_SORT_COLUMNS, "copy"], end=col("size")
    )
    first_end = F.min, col("end")
    with_first_end = with_group_totals(
        save(with_offsets, "placed"),
        ["key", "role", "digest"],
        ["end"],
        first_end=first_end,
    )
    row, sorted_rows = _build_row_aggregation(col("end") > col("first_end"))
    part = expr(f"(end - size) div {part_bytes}").alias("part")
    bounds = F.min(col("end") - col("size")).alias("start"), F.max("end").alias("end")
    parts = (
        with_first_end.withColumn("row", row)
        .groupBy("key", "total", part)
        .agg(sorted_rows, *bounds)
    )
    last_row = element_at("rows", -1)
    return parts.withColumns(
        {
            "shape": _encode_shape(col("end") == col("total")),
            "last": named_struct(turn=last_row["turn"], role=last_row["role"]),
        }
    )


def _with_boundary_states(
    parts: DataFrame, layers: dict[str, Layer], fan_in: int
) -> DataFrame:
    """Add each part's preceding row (`before`) and the start and end states of its repair."""
    merged_layer = _apply_memoized_udf(
        lambda shape: json.dumps(merge_layers(_build_lattice(layers, shape))),
        "string",
        "shape",
    )
    endpoints = _resolve_path_endpoints(
        parts.select("key", "part", merged_layer.alias("layer")), fan_in
    )
    previous = parts.selectExpr("key", "end AS start", "last AS before")
    with_previous = parts.select("key", "part", "start").join(
        previous, ["key", "start"], "left"
    )
    joined = parts.join(with_previous.join(endpoints, ["key", "part"]), ["key", "part"])
    return joined.select(
        "key.conv_id", "rows", "part", "shape", "before", "origin", "goal"
    )


def _resolve_path_endpoints(part_layers: DataFrame, fan_in: int) -> DataFrame:
    """Find each `part`'s `origin` and `goal` on the minimum-cost path from its merged `layer`."""
    members = sort_array(collect_list(struct("part", "layer"))).alias("members")
    grouped = part_layers.groupBy("key", expr(f"part div {fan_in}").alias("part")).agg(
        members
    )
    lattice = format_string("[%s]", array_join("members.layer", ",")).alias("lattice")
    groups = save(
        grouped.select("key", "part", expr("members.part AS parts"), lattice), "steps"
    )
    if groups.where("part > 0").isEmpty():
        groups = groups.withColumns(dict.fromkeys(("origin", "goal"), lit(_NOTHING)))
    else:
        merged_layer = _apply_memoized_udf(
            lambda lattice: json.dumps(merge_layers(json.loads(lattice))),
            "string",
            "lattice",
        )
        group_layers = groups.select("key", "part", merged_layer.alias("layer"))
        groups = groups.join(
            _resolve_path_endpoints(group_layers, fan_in), ["key", "part"]
        )

    def trace_states(lattice: str, origin: int, goal: int) -> list[int]:
        path = Auction(json.loads(lattice), [origin], goal).trace(origin)
        return [origin, *(arc[0] for _, arc in path)]

    def build_endpoints(part: Column, i: Column) -> Column:
        return named_struct(
            part=part, origin=col("states")[i], goal=col("states")[i + 1]
        )

    traced = groups.withColumn(
        "states",
        _apply_memoized_udf(trace_states, "array<int>", "lattice", "origin", "goal"),
    )
    return traced.select("key", inline(transform("parts", build_endpoints)))


def _encode_shape(is_last_part: Column) -> Column:
    def encode_row(row: Column) -> Column:
        role_code = substring(row["role"], 1, 1)
        return concat(
            when(role_code.isin(*_STATE_AFTER_ROLE), role_code).otherwise("x"),
            row["fault"],
        )

    end_marker = when(is_last_part, _END_MARKER).otherwise("")
    return concat(array_join(transform("rows", encode_row), ""), end_marker)


def _build_layers(costs: EditCosts) -> dict[str, Layer]:
    """Build the lattice layer for each row shape. An arc is (next state, cost, edits, output roles).

    An insert before a delete is equivalent to one after it, and two inserts before a row only
    return to the same role, so neither appears in the lexicographically first minimum-cost audit.
    """

    def iter_retain_arcs(state: int, role_code: str, penalty: int) -> Iterator[tuple]:
        if role_code == _EXPECTED_ROLE[state] or (state, role_code) == (_NOTHING, "s"):
            yield _STATE_AFTER_ROLE[role_code], penalty, "K", role_code
        yield _STATE_AFTER_ROLE[
            _EXPECTED_ROLE[state]
        ], penalty + costs.rerole, "R", _EXPECTED_ROLE[state]

    def iter_arcs(state: int, role_code: str, fault: str) -> Iterator[tuple]:
        yield state, costs.delete, "D", " "
        if fault not in (_FAULT_CODES["blank"], _FAULT_CODES["duplicate"]):
            penalty = costs.truncated if fault == _FAULT_CODES["truncated"] else 0
            for next_state, cost, edit, role in iter_retain_arcs(
                _STATE_AFTER_ROLE[_EXPECTED_ROLE[state]], role_code, penalty
            ):
                yield next_state, costs.insert + cost, "I" + edit, _EXPECTED_ROLE[
                    state
                ] + role
            yield from iter_retain_arcs(state, role_code, penalty)

    end_layer = [
        [(_NOTHING, costs.insert * len(roles), "I" * len(roles), roles)]
        for roles in _MISSING_AT_END.values()
    ]
    return {_END_MARKER: end_layer} | {
        role_code
        + fault: [list(iter_arcs(state, role_code, fault)) for state in _STATES]
        for role_code, fault in product(
            [*_STATE_AFTER_ROLE, "x"], [*_FAULT_CODES.values(), _NO_FAULT]
        )
    }


def _build_lattice(layers: dict[str, Layer], shape: str) -> list[Layer]:
    return [layers[shape[i : i + 2]] for i in range(0, len(shape), 2)]


def _find_min_cost_edits(
    layers: dict[str, Layer], shape: str, origin: int, goal: int
) -> dict:
    """Return a part's cost and audit, plus the source row and new role of each repaired turn."""
    path = [
        arc
        for _, arc in Auction(_build_lattice(layers, shape), [origin], goal).trace(
            origin
        )
    ]
    role_names = {"u": "user", "a": "assistant"}
    return {
        "cost": sum(cost for _, cost, _, _ in path),
        "audit": "".join(edits for _, _, edits, _ in path),
        "turns": [
            {
                "row": None if edit == "I" else row,
                "role": None if edit == "K" else role_names[role_code],
            }
            for row, (_, _, edits, role_codes) in enumerate(path)
            for edit, role_code in zip(edits, role_codes)
            if edit != "D"
        ],
    }


def _repair_parts(parts: DataFrame, layers: dict[str, Layer]) -> DataFrame:
    def sum_adjacent_pairs(
        metric: Callable[[Column, Column], Column], field: str
    ) -> Column:
        values = col(f"rows.{field}")
        lagged = concat(F.array(col(f"before.{field}")), values)
        pair_metrics = array_compact(zip_with(lagged, values, metric))
        return aggregate(pair_metrics, lit(0).cast("long"), lambda acc, x: acc + x)

    def count_skipped_turns(previous: Column, current: Column) -> Column:
        return when(current > previous, current - previous - 1)

    def is_illegal_transition(previous: Column, current: Column) -> Column:
        transition = concat(substring(previous, 1, 1), substring(current, 1, 1))
        return (~transition.isin("su", "ua", "au")).cast("long")

    def count_faults(fault: str) -> Column:
        return size(F.filter("rows.fault", lambda x: x == fault)).cast("long")

    def build_turn(source: Column) -> Column:
        original = get("rows", source["row"])
        return named_struct(
            role=coalesce(source["role"], original["role"]),
            text=null_to_empty(original["text"]),
        )

    schema = "cost long, audit string, turns array<struct<row: int, role: string>>"
    edits = _apply_memoized_udf(
        partial(_find_min_cost_edits, layers), schema, "shape", "origin", "goal"
    )
    return parts.withColumn("edits", edits).select(
        "conv_id",
        "part",
        sum_adjacent_pairs(count_skipped_turns, "turn").alias("gaps"),
        *(count_faults(code).alias(name) for name, code in _FAULT_CODES.items()),
        sum_adjacent_pairs(is_illegal_transition, "role").alias("illegal"),
        "edits.cost",
        "edits.audit",
        transform("edits.turns", build_turn).alias("turns"),
    )


def _apply_memoized_udf(func: Callable, schema: str, *columns: str) -> Column:
    """Apply `func` to the columns as an Arrow UDF, calling it once per distinct row in a batch."""

    def call(*arrays: pa.Array) -> pa.Array:
        rows = list(zip(*(array.to_pylist() for array in arrays)))
        row_to_index = {row: i for i, row in enumerate(dict.fromkeys(rows))}
        results = pa.array([func(*row) for row in row_to_index], result_type)
        return results.take(pa.array([row_to_index[row] for row in rows], pa.int64()))

    result_type = to_arrow_type(DataType.fromDDL(schema))
    return arrow_udf(call, schema)(*columns)


def _merge_part_reports(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_reports() -> Iterator[dict]:
        parts = (part for batch in batches for part in batch.to_pylist())
        for conv_id, conv_parts in groupby(parts, lambda part: part["conv_id"]):
            totals, audits = dict.fromkeys([*FINDINGS, "cost"], 0), []
            digest, separator = hashlib.sha256(), b""
            for part in conv_parts:
                totals = {name: total + part[name] for name, total in totals.items()}
                audits.append(part["audit"])
                if part["content"]:
                    digest.update(separator + part["content"])
                    separator = b"\n"
            string_fields = {
                "audit": "".join(audits),
                "repaired_sha256": digest.hexdigest(),
            }
            yield {"conv_id": conv_id, **totals, **string_fields}

    for report_batch in batched(iter_reports(), _REPORTS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(report_batch), schema)
