"""A DataFrame-backed Bloom filter for pre-filtering the large side of a join before the shuffle."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each cell stores an index and a 64-bit mask, so a full filter takes 32 MB.
_DEFAULT_CELLS = 1 << 21
# A hash's low bits select the cell; the six bits at each of these offsets select a bit within it.
_BIT_OFFSETS = (40, 46, 52, 58)


def apply_bloom_filter(
    df: DataFrame, members: DataFrame, column: str, cells: int = _DEFAULT_CELLS
) -> DataFrame:
    """Keep the rows whose 64-bit hash ``column`` occurs in ``members``, plus some false positives.

    At most ``cells`` rows are broadcast, regardless of the number of members. With ten million
    members, the false positive rate is about 1%.
    """
    hash_value = F.col(column)
    one = F.lit(1).cast("long")
    cell = F.pmod(hash_value, F.lit(cells))
    bit_positions = (
        (F.shiftrightunsigned(hash_value, offset) % 64).cast("int")
        for offset in _BIT_OFFSETS
    )
    mask = reduce(
        Column.bitwiseOR,
        (F.call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    bloom_df = members.groupBy(cell.alias("cell")).agg(F.bit_or(mask).alias("bits"))
    might_contain = (cell == bloom_df["cell"]) & (
        bloom_df["bits"].bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bloom_df), might_contain, "left_semi")
