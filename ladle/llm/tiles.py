"""Comparing all members of a bucket with each other, tile by tile.

A bucket of any size is cut into tiles of bounded size, and every pair of
tiles is one piece of work that any task can take. Tiles follow a level of the
members (such as a bit count), and pairs of tiles whose levels are further
apart than a reach are never formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ladle.llm.common import keep, spread

#: Columns that name a pair of tiles, in sort order; ``second`` tells a pair's two sides apart.
PAIR = ["bucket", "tile", "other"]


def tile_pairs(members: DataFrame, tile_rows: int, reach: int) -> DataFrame:
    """Deal ``members`` (``bucket``, ``level``, ``member`` and more columns) out to tile pairs.

    Two members of one bucket whose levels differ by at most ``reach`` meet in
    exactly one pair of tiles: within the tile where ``tile = other``, and on
    two sides (``second``) otherwise. Partitions come sorted by ``PAIR`` and
    ``second``.
    """
    level = Window.partitionBy("bucket").orderBy("level")
    near = level.rangeBetween(-reach, reach)
    cells = members.groupBy("bucket", "level").agg(F.count(F.lit(1)).alias("size"))
    # Where each level of a large bucket begins, and the tiles its members must meet.
    large = keep(
        cells.withColumn("total", F.sum("size").over(Window.partitionBy("bucket")))
        .where(F.col("total") > tile_rows)
        .withColumn("begin", F.sum("size").over(level) - F.col("size"))
        .withColumn("low", F.floor(F.min("begin").over(near) / tile_rows))
        .withColumn("high", F.floor((F.max(F.col("begin") + F.col("size")).over(near) - 1)
                                    / tile_rows))
        .drop("total"))
    place = F.col("begin") + F.pmod(F.xxhash64("member"), F.col("size"))
    own = F.coalesce(F.floor(place / tile_rows), F.lit(0))
    pairs = (members.join(large, ["bucket", "level"], "left")
             .withColumn("own", own)
             .withColumn("met", F.explode(F.sequence(F.coalesce("low", F.lit(0)),
                                                     F.coalesce("high", F.lit(0)))))
             .withColumn("tile", F.least("own", "met")).withColumn("other", F.greatest("own", "met"))
             .withColumn("second", F.col("own") > F.col("met"))
             .select(*PAIR, "second", *[c for c in members.columns if c != "bucket"]))
    return spread(pairs, *PAIR).sortWithinPartitions(*PAIR, "second")
