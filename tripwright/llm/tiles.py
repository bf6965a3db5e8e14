"""Tile the pairwise comparisons within a group so that task size stays bounded regardless of group size."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def assign_blocks(
    is_main: Column, row_hash: Column, num_outer_blocks: Column, num_main_blocks: Column
) -> tuple[Column, Column]:
    """Return a row's block id and the number of blocks to compare it with. Main-to-main comparisons are skipped.

    ``row_hash`` distributes non-main rows over the first ``num_outer_blocks`` blocks of the group, and main rows over
    the next ``num_main_blocks``.
    """
    block = F.when(
        is_main, num_outer_blocks + F.pmod(row_hash, num_main_blocks)
    ).otherwise(F.pmod(row_hash, num_outer_blocks))
    return block, F.when(is_main, num_outer_blocks).otherwise(
        num_outer_blocks + num_main_blocks
    )


def explode_tiles(block: Column, num_paired_blocks: Column) -> Column:
    """Emit one row per tile, pairing ``block`` with each of the first ``num_paired_blocks`` blocks of its group.

    A tile is keyed by its ``low`` and ``high`` block ids, so both blocks get the same shuffle key.
    """

    def build_tile_key(other_block: Column) -> Column:
        return F.struct(
            F.least(block, other_block).alias("low"),
            F.greatest(block, other_block).alias("high"),
        )

    return F.inline(
        F.transform(
            F.sequence(F.lit(0).cast("long"), num_paired_blocks - 1), build_tile_key
        )
    )
