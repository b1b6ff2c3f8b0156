"""Helpers for text spans, represented as half-open intervals [`start`, `end`)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import collect_list, lit, struct, when

from gavelworks.llm.arrays import repeat_indices

SPANS_TYPE = "array<struct<start: int, end: int>>"


def collect_spans(condition: Column | bool = True) -> Column:
    """Aggregate a text's spans that satisfy `condition` into a `spans` array.

    The array size is bounded by the number of positions in the text.
    """
    return collect_list(when(lit(condition), struct("start", "end"))).alias("spans")


class Spans:
    """A column of sorted span lists with overlapping or adjacent spans merged.

    Null lists are treated as empty.
    """

    def __init__(self, span_lists: pa.ListArray):
        self._n_rows = len(span_lists)
        flat = span_lists.flatten()
        row_bits = (
            repeat_indices(span_lists.value_lengths().fill_null(0).to_numpy()) << 32
        )
        starts, ends = (
            np.sort(row_bits | flat.field(name).to_numpy()) for name in ("start", "end")
        )
        is_new_span = np.ones(len(starts), bool)
        is_new_span[1:] = starts[1:] > ends[:-1]
        self.rows, self.starts = np.divmod(starts[is_new_span], 1 << 32)
        self.ends = ends[np.roll(is_new_span, -1)] % (1 << 32)

    def total_lengths(self) -> np.ndarray:
        """Return the number of positions covered by each row's spans."""
        return np.bincount(self.rows, self.ends - self.starts, self._n_rows).astype(
            np.int64
        )

    def to_arrow(self) -> pa.ListArray:
        """Return each row's merged spans as an Arrow list array."""
        bounds = [
            pa.array(positions, pa.int32()) for positions in (self.starts, self.ends)
        ]
        offsets = np.searchsorted(self.rows, np.arange(self._n_rows + 1)).astype(
            np.int32
        )
        spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
        return pa.ListArray.from_arrays(offsets, spans)
