"""Post counts on a map whose cells get finer where posts are dense."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.sources.tables import unique_posts

MOST_POSTS = 100
FINEST = 20


def _border(cell: Column, level: Column, low: int) -> Column:
    """The south or west border of a cell in degrees; exact, as ``low`` is a small whole number."""
    return F.lit(float(low)) + cell * F.lit(-2.0 * low) / F.pow(F.lit(2.0), level)


def _finest_cell(degrees: Column, low: int) -> Column:
    """The cell of the finest level that holds a coordinate, borders belonging to the next cell."""
    level, last = F.lit(FINEST), (1 << FINEST) - 1
    near = F.floor((degrees - low) / (-2.0 * low) * (1 << FINEST))  # rounding may cross a border
    cell = near + (_border(near + 1, level, low) <= degrees).cast("int") - (
        _border(near, level, low) > degrees).cast("int")
    return F.least(cell, F.lit(last))


def adaptive_map_cells(posts: DataFrame, most: int = MOST_POSTS, finest: int = FINEST) -> DataFrame:
    """Cells that together hold every post with valid coordinates once.

    The map starts as one cell.  A cell with more than ``most`` posts is replaced
    by its four quarters, down to level ``finest`` (at most ``FINEST``).

    Posts are counted per finest cell first, and these counts summed for all
    coarser levels.  A cell remains if it may stay whole and its parent may not;
    the parent's count is the sum of its quarters, so no join is needed.
    """
    placed = unique_posts(posts.where(
        F.col("geo.latitude").between(-90, 90) & F.col("geo.longitude").between(-180, 180)), "geo")
    counts = placed.groupBy(_finest_cell(F.col("geo.latitude"), -90).alias("lat"),
                            _finest_cell(F.col("geo.longitude"), -180).alias("lon")).agg(
        F.count(F.lit(1)).alias("posts"))
    shift = lambda cell, levels: F.call_function("shiftright", cell, levels)
    cells = counts.select("lat", "lon", "posts", F.explode(F.sequence(F.lit(0), F.lit(finest))).alias("level")).groupBy(
        "level", *(shift(F.col(c), F.lit(FINEST) - F.col("level")).alias(f"{c}_cell") for c in ("lat", "lon"))).agg(
        F.sum("posts").alias("posts"))
    # The whole map is the only quarter of a parent that can't stay whole.
    families = cells.groupBy("level", *(shift(F.col(f"{c}_cell"), F.lit(1)).alias(c) for c in ("lat", "lon"))).agg(
        F.sum("posts").alias("held"), F.collect_list(F.struct("lat_cell", "lon_cell", "posts")).alias("quarters"))
    left = families.where((F.col("held") > most) | (F.col("level") == 0)).select(
        "level", F.inline("quarters")).where((F.col("posts") <= most) | (F.col("level") == finest))
    return left.select("level", F.col("lat_cell").cast("int"), F.col("lon_cell").cast("int"),
                       _border(F.col("lat_cell"), F.col("level"), -90).alias("south"),
                       _border(F.col("lon_cell"), F.col("level"), -180).alias("west"), "posts")


ADAPTIVE_MAP_CELLS_SQL = """
WITH RECURSIVE p AS (
  SELECT geo.latitude AS lat, geo.longitude AS lon FROM posts
  WHERE geo.latitude BETWEEN -90 AND 90 AND geo.longitude BETWEEN -180 AND 180
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1),
c AS (
  SELECT 0 AS level, 0 AS lat_cell, 0 AS lon_cell, count(*) AS posts, list({'lat': lat, 'lon': lon}) AS held FROM p
  UNION ALL
  SELECT level + 1, la, lo, count(*), list(q)
  FROM (SELECT level, q,
               2 * lat_cell + CAST(q.lat >= -90 + (2 * lat_cell + 1) * 180.0::DOUBLE / (2 << level) AS INTEGER) AS la,
               2 * lon_cell + CAST(q.lon >= -180 + (2 * lon_cell + 1) * 360.0::DOUBLE / (2 << level) AS INTEGER) AS lo
        FROM (SELECT level, lat_cell, lon_cell, unnest(held) AS q FROM c WHERE posts > 100 AND level < 20))
  GROUP BY level, la, lo)
SELECT level, lat_cell, lon_cell, -90 + lat_cell * 180.0::DOUBLE / (1 << level) AS south,
       -180 + lon_cell * 360.0::DOUBLE / (1 << level) AS west, posts
FROM c WHERE posts > 0 AND (posts <= 100 OR level = 20)
"""
