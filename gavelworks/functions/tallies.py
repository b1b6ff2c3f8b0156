"""Per-key counts as a single aggregate, so they can be collected as observed metrics on a write."""

import json
from collections import Counter

from pyspark.sql import Column
from pyspark.sql.functions import array, call_function, lit, to_json, when


def count_by_key(
    key_cols: list[str], max_keys: int, condition: Column | bool = True
) -> Column:
    """Build an aggregate counting rows that match `condition` per key, for up to `max_keys` keys.

    The frequent-items sketch is exact as long as its capacity covers every distinct key plus null.
    """
    item = when(lit(condition), to_json(array(*key_cols)))
    capacity = lit(max_keys + 8)
    return call_function("approx_top_k", item, capacity, capacity)


def to_counter(counts: list[dict]) -> Counter:
    """Convert a `count_by_key` result to a `Counter` indexed by key tuple."""
    return Counter(
        {tuple(json.loads(x["item"])): x["count"] for x in counts if x.get("item")}
    )
