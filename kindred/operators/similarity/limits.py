"""Size thresholds at which the similarity operators switch execution plans. None of them affects exact results."""

from dataclasses import dataclass, fields

from pyspark.sql import SparkSession

from kindred.plans.joins import BROADCAST_ROWS


@dataclass(frozen=True)
class Limits:
    """What one task may hold. Each can be set on the session as `spark.kindred.<name>`."""

    # Maximum left-side ratings per block, and therefore per user.
    block_ratings: int = 250_000
    # Maximum right-side raters per posting list.
    list_ratings: int = 250_000
    # Maximum values (eight bytes each) across a tile's right-side lists, or in one stored block.
    tile_values: int = 16_000_000
    # Maximum multiplications per tile.
    tile_products: int = 200_000_000
    # Maximum ratings to broadcast.
    broadcast_ratings: int = BROADCAST_ROWS
    # Maximum replicated ratings a search may shuffle. Larger searches read stored user blocks instead.
    copied_ratings: int = 4_000_000
    # Stored blocks that a task scans sequentially before emitting its results.
    strip_blocks: int = 32
    # Pairs computed per task when building a larger pair table.
    tile_pairs: int = 4_000_000
    # Rows per chunk when a hot key is split for a join.
    part_raters: int = 500
    # Minimum block count at which blocks are clustered by shared items instead of hash-partitioned.
    clustered_blocks: int = 64
    # Minimum products per rating at which a small-k cosine search uses a pruned index.
    pruning_products: int = 2_000
    # In the pruned index, an item with more raters than this gets an item-pair list with each more popular item.
    long_raters: int = 200
    # Item-pair lists only include users with at most this many items.
    paired_items: int = 256
    # An item with more raters than this is a hot item.
    hit_raters: int = 20_000
    # Above this item count, scanning a user's items once per similar user is too expensive.
    prolific_items: int = 10_000

    @classmethod
    def of(cls, spark: SparkSession) -> "Limits":
        return cls(
            *(
                int(spark.conf.get(f"spark.kindred.{limit.name}", str(limit.default)))
                for limit in fields(cls)
            )
        )
