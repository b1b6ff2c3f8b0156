"""Helpers for evaluating an expensive expression once and reusing its result.

A `Column` is an unevaluated expression: it is recomputed for every reference and for every filter
that Catalyst pushes below it. Passing it through a one-element array binds its value to a name.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    concat,
    element_at,
    explode,
    inline,
    lit,
    sequence,
    size,
    struct,
    transform,
)

_SCAN_CHUNK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and apply `body` to the result."""
    return transform(array(value), lambda bound: body(bound))[0]


def once(value: Column, name: str) -> Column:
    """Alias `value` for a `select` so that downstream filters reuse it without recomputing it."""
    return explode(array(value)).alias(name)


def unpack(
    value: Column, build_fields: Callable[[Column], dict[str, Column]]
) -> Column:
    """Derive several named columns from `value`, for use in a `select`."""
    return inline(
        transform(array(value), lambda bound: named_struct(**build_fields(bound)))
    )


def exclusive_scan(
    values: Column, initial: Column, merge: Callable[[Column, Column], Column]
) -> Column:
    """Return a fold's accumulator before each array element, followed by its final value.

    Appending to an array copies it, so the states are accumulated in chunks.
    """

    def append_state(states: Column, value: Column) -> Column:
        return array_append(states, merge(element_at(states, -1), value))

    def scan_chunk(states: Column, chunk_start: Column) -> Column:
        chunk_states = aggregate(
            F.slice(values, chunk_start, _SCAN_CHUNK_SIZE),
            F.slice(states, -1, 1),
            append_state,
        )
        return concat(states, F.slice(chunk_states, 2, _SCAN_CHUNK_SIZE))

    chunk_starts = sequence(lit(1), size(values) + 1, lit(_SCAN_CHUNK_SIZE))
    return aggregate(chunk_starts, array(initial), scan_chunk)


def named_struct(**fields: Column) -> Column:
    """Build a struct with the given named fields."""
    return struct(*(column.alias(name) for name, column in fields.items()))


def null_to_false(condition: Column) -> Column:
    """Replace null with false in a boolean column."""
    return coalesce(condition, lit(False))
