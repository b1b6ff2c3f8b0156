"""Exact sets of 64-bit ids, stored as tables of `block` and `bitmap` with one bit per id.

A block covers 32,768 consecutive ids, so a feed with sequential ids can be tracked indefinitely at
one bit per row. Bitmaps are built and merged within each task before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_or_agg,
    col,
    conv,
    shiftright,
    substring,
)

from gavelworks.functions.binding import null_to_false
from gavelworks.operators.skew import semi_join
from gavelworks.session import coalesce_if_small


def with_block(df: DataFrame, id_col: str) -> DataFrame:
    """Add the bitmap `block` number and `bit` position of each row's id."""
    position_cols = {
        "block": bitmap_bucket_number(id_col),
        "bit": bitmap_bit_position(id_col),
    }
    return df.withColumns(position_cols)


def unseen(df: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return the rows whose id is not in `bitmaps`.

    Ids must be distinct, which bounds the rows per block and limits join skew.
    """
    byte = conv(F.hex(substring("bitmap", shiftright("bit", 3) + 1, 1)), 16, 10).cast(
        "int"
    )
    is_seen = null_to_false(bit_get(byte, col("bit") % 8) == 1)
    joined = df.join(semi_join(bitmaps, df, ["block"]), "block", "left")
    return joined.filter(~is_seen).select(df.columns)


def add_to_bitmap(bitmaps: DataFrame, df: DataFrame) -> DataFrame:
    """Merge the ids in `df` into `bitmaps`, returning only the affected blocks."""
    new_bitmaps = df.groupBy("block").agg(bitmap_construct_agg("bit").alias("bitmap"))
    combined = new_bitmaps.unionByName(
        coalesce_if_small(semi_join(bitmaps, df, ["block"]))
    )
    return combined.groupBy("block").agg(bitmap_or_agg("bitmap").alias("bitmap"))
