"""Requests in space: reports of one incident, and boroughs from the nearest located request."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from requestlens.operators import cleanse, geography
from requestlens.operators.components import connected_components
from requestlens.plans.rowsets import TYPED_SQL
from requestlens.sources import tables
from requestlens.sources.staged import stored

LINK_FEET = 1000
LINK_SECONDS = 24 * 3600
#: Cells a side, and days, of the blocks in which neighbouring cells meet.
BLOCK = 16
_EPOCH = dt.datetime(1970, 1, 1)

#: Side in feet of the smallest cells in the search for nearest positions.
FINEST_CELL = 64.0
#: Cells per side that one cell is split into from one step of the search to the next.
SPLIT = 4


def _squared_distance(ax: str, ay: str, bx: str, by: str) -> Column:
    dx, dy = F.col(ax) - F.col(bx), F.col(ay) - F.col(by)
    return dx * dx + dy * dy


def _bounds(a: str, b: str, c: str) -> tuple[Column, Column]:
    """The least and the greatest gap between values of ``c`` in two cells, from their extremes."""
    ahead = [F.col(f"{b}_first_{c}") - F.col(f"{a}_last_{c}"), F.col(f"{b}_last_{c}") - F.col(f"{a}_first_{c}")]
    return F.greatest(ahead[0], -ahead[1], F.lit(0.0)), F.greatest(ahead[1], -ahead[0])


def neighbouring_cells(cells: DataFrame) -> DataFrame:
    """Pairs of cells that may hold linked requests, one direction of each, as columns a_... and b_...

    Cells meet in blocks of ``BLOCK`` cells a side. A cell is copied only to the
    blocks that it lies in or near to, and a block holds no more rows than it has cells.
    """
    reach = math.ceil(math.sqrt(2))
    reaches = {"cx": (reach, reach), "cy": (reach, reach), "day": (1, 0)}
    block = ["complaint_type", *[f"{c}_block" for c in reaches]]

    def block_of(c: Column) -> Column:
        return F.floor(c / BLOCK)

    def named(side: str) -> dict[str, str]:
        return {c: f"{side}_{c}" for c in cells.columns if c != "complaint_type"}

    here = cells.withColumns({f"{c}_block": block_of(F.col(c)) for c in reaches}).withColumnsRenamed(named("a"))
    there = cells
    for c, (back, ahead) in reaches.items():
        near = F.sequence(block_of(F.col(c) - back), block_of(F.col(c) + ahead))
        there = there.withColumn(f"{c}_block", F.explode(near))
    there = there.withColumnsRenamed(named("b"))
    return here.join(there, block).filter(
        (F.abs(F.col("a_cx") - F.col("b_cx")) <= reach)
        & (F.abs(F.col("a_cy") - F.col("b_cy")) <= reach)
        & (
            (F.col("b_day") == F.col("a_day") + 1)
            | (
                (F.col("b_day") == F.col("a_day"))
                & ((F.col("b_cx") > F.col("a_cx")) | ((F.col("b_cx") == F.col("a_cx")) & (F.col("b_cy") > F.col("a_cy"))))
            )
        )
    )


def incident_groups(requests: DataFrame) -> DataFrame:
    """Group keys whose rows have one complaint type and lie close in place and time.

    ``requests`` has unique_key, complaint_type, x_coord, y_coord and created_ts,
    none of them null. Cells are one day long and so small that all requests of
    a type in one cell are linked; they count as one, under the least of
    their keys. Between neighbouring cells one close pair is enough. Mostly the
    cells' extremes tell whether there is one; only for the rest are positions
    compared, with the first and last request at each. A crowded
    place or a frequent type therefore never leads to pairs of its requests.
    """
    side = LINK_FEET / math.sqrt(2)
    seconds = (F.col("created_ts") - F.lit(_EPOCH).cast("timestamp_ntz")).cast("long")
    cell = ["complaint_type", "cx", "cy", "day"]
    placed = requests.select(
        "unique_key",
        "complaint_type",
        F.col("x_coord").alias("x"),
        F.col("y_coord").alias("y"),
        seconds.alias("t"),
        F.floor(F.col("x_coord") / side).alias("cx"),
        F.floor(F.col("y_coord") / side).alias("cy"),
        F.floor(seconds / LINK_SECONDS).alias("day"),
    )
    extremes = [f(c).alias(f"{name}_{c}") for c in ("x", "y", "t") for name, f in (("first", F.min), ("last", F.max))]
    cells = stored(
        placed.groupBy(*cell).agg(F.min("unique_key").alias("key"), F.max("unique_key").alias("last_key"), *extremes),
        "cells",
    )
    shared = stored(cells.filter("key != last_key").select(*cell, "key"), "shared_cells")
    members = placed.join(shared, cell).filter("unique_key != key").select(F.col("unique_key").alias("a"), F.col("key").alias("b"))

    (near_x, far_x), (near_y, far_y), (near_t, far_t) = (_bounds("a", "b", c) for c in ("x", "y", "t"))
    # Within a day every two requests are close in time.
    same_day = F.col("a_day") == F.col("b_day")
    surely = (far_x * far_x + far_y * far_y <= LINK_FEET**2) & (same_day | (far_t <= LINK_SECONDS))
    maybe = (near_x * near_x + near_y * near_y <= LINK_FEET**2) & (same_day | (near_t <= LINK_SECONDS))
    pairs = stored(
        neighbouring_cells(cells.drop("last_key"))
        .filter(maybe & (F.col("a_key") != F.col("b_key")))
        .select("complaint_type", *[f"{s}_{c}" for s in "ab" for c in ("key", *cell[1:])], surely.alias("linked")),
        "cell_pairs",
    )
    unsure = stored(pairs.filter("NOT linked").drop("linked"), "unsure_pairs")

    def positions(s: str) -> DataFrame:
        """First and last request at each position of the cells on one side of the unsure pairs."""
        ends = {c: f"{s}_{c}" for c in cell[1:]}
        wanted = unsure.select("complaint_type", *ends.values()).distinct()
        return (
            placed.withColumnsRenamed(ends)
            .join(wanted, ["complaint_type", *ends.values()])
            .groupBy("complaint_type", *ends.values(), F.col("x").alias(f"{s}x"), F.col("y").alias(f"{s}y"))
            .agg(F.min("t").alias(f"{s}_first_t"), F.max("t").alias(f"{s}_last_t"))
        )

    close = (
        unsure.join(positions("a"), ["complaint_type", "a_cx", "a_cy", "a_day"])
        .join(positions("b"), ["complaint_type", "b_cx", "b_cy", "b_day"])
        # Across days the last and the first are closest.
        .filter(same_day | (F.col("b_first_t") - F.col("a_last_t") <= LINK_SECONDS))
        .filter(_squared_distance("ax", "ay", "bx", "by") <= LINK_FEET**2)
    )
    links = members.union(pairs.filter("linked").select("a_key", "b_key")).union(close.select("a_key", "b_key"))
    links = stored(links.distinct(), "incident_links")
    incidents = stored(connected_components(links).toDF("unique_key", "incident_key"), "incidents")
    sizes = incidents.groupBy("incident_key").agg(F.count("*").alias("incident_requests"))
    # A key without links is an incident of its own.
    return (
        placed.select("unique_key")
        .distinct()
        .join(incidents.join(sizes, "incident_key"), "unique_key", "left")
        .select(
            "unique_key",
            F.coalesce("incident_key", "unique_key").alias("incident_key"),
            F.coalesce("incident_requests", F.lit(1)).cast("long").alias("incident_requests"),
        )
    )


def duplicate_incident_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that report the same incident: one complaint type, close together in place and time.

    Two requests are linked if rows of theirs lie at most 1,000 feet and 24 hours
    apart; an incident is what links connect.
    """
    rows = tables.service_requests(spark, tables_dir).select(
        "unique_key", "created_date", "complaint_type", "x_coordinate", "y_coordinate"
    )
    typed = cleanse.with_created_ts(cleanse.with_coordinates(rows))
    return incident_groups(typed.dropna(subset=["created_ts", "x_coord", "y_coord"]))


def _cells(points: DataFrame, side: float, prefix: str) -> list[Column]:
    return [F.floor(F.col(c) / side).alias(f"{prefix}{c}") for c in ("x", "y")]


def _gap(least: bool, side: float) -> Column:
    """Squared distance that points of two cells have at least, or at most."""
    def along(axis: str) -> Column:
        apart = F.abs(F.col(f"l{axis}") - F.col(f"k{axis}")).cast("double")
        return (F.greatest(apart - 1, F.lit(0.0)) if least else apart + 1) * side

    return along("x") * along("x") + along("y") * along("y")


def nearest_positions(lost: DataFrame, known: DataFrame) -> DataFrame:
    """For each position of ``lost`` (x, y) the nearest of ``known`` (x, y, borough).

    Returns x, y, borough and squared_distance; of equally near positions the
    least borough wins, also if one position has several. Positions of ``lost`` must
    be distinct.

    The search runs on whole cells, from coarse to fine. Of the cells that hold
    known positions, those stay that may hold the nearest one of some position
    in a lost cell: none of them begins further away than another one ends.
    Only the finest of these cells are compared position by position. The number of
    steps grows with the logarithm of the area's width.
    """
    both = lost.select("x", "y").union(known.select("x", "y"))
    width = both.agg(F.max(F.greatest(F.abs("x"), F.abs("y"))).alias("width")).first()["width"]
    levels = max(1, math.ceil(math.log(max(width or 1.0, FINEST_CELL) / FINEST_CELL, SPLIT)) + 1)
    candidates = None
    for level in reversed(range(levels)):
        side = FINEST_CELL * SPLIT**level
        lost_cells = lost.select(*_cells(lost, side, "l")).distinct()
        known_cells = known.select(*_cells(known, side, "k")).distinct()
        if candidates is None:
            # At this size the area spans three cells an axis at most, so either side has nine rows or fewer.
            pairs = lost_cells.join(known_cells, F.lit(True))
        else:
            def parent(c: str) -> Column:
                return F.floor(F.col(c) / SPLIT).alias(f"p{c}")

            pairs = (
                candidates.toDF("plx", "ply", "pkx", "pky")
                .join(lost_cells.select("*", parent("lx"), parent("ly")), ["plx", "ply"])
                .join(known_cells.select("*", parent("kx"), parent("ky")), ["pkx", "pky"])
            )
        bound = pairs.groupBy("lx", "ly").agg(F.min(_gap(False, side)).alias("bound"))
        candidates = stored(
            pairs.join(bound, ["lx", "ly"]).filter(_gap(True, side) <= F.col("bound")).select("lx", "ly", "kx", "ky"),
            "candidates",
        )
    there = known.select(F.col("x").alias("nx"), F.col("y").alias("ny"), "borough", *_cells(known, FINEST_CELL, "k"))
    return (
        lost.select("x", "y", *_cells(lost, FINEST_CELL, "l"))
        .join(candidates, ["lx", "ly"])
        .join(there, ["kx", "ky"])
        # A least number is found without sorting the pairs; that leaves a row for each borough to compare.
        .groupBy("x", "y", "borough")
        .agg(F.min(_squared_distance("x", "y", "nx", "ny")).alias("d"))
        .groupBy("x", "y")
        .agg(F.min(F.struct("d", "borough")).alias("nearest"))
        .select("x", "y", "nearest.borough", F.col("nearest.d").alias("squared_distance"))
    )


def recover_request_boroughs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The borough of requests without a known postal code, from the nearest request that has one."""
    rows = tables.service_requests(spark, tables_dir).select(
        "unique_key", "incident_zip", "x_coordinate", "y_coordinate"
    )
    usable = cleanse.with_coordinates(rows).dropna(subset=["x_coord", "y_coord"])
    located = geography.with_lookup_borough(usable, tables.postal_areas(spark, tables_dir))
    position = [F.col("x_coord").alias("x"), F.col("y_coord").alias("y")]
    lost = located.filter("borough IS NULL").drop("borough")
    known = located.filter("borough IS NOT NULL").select(*position, "borough").distinct()
    nearest = nearest_positions(
        stored(lost.select(*position).distinct(), "lost_positions"), stored(known, "known_positions")
    )
    return lost.join(nearest, (F.col("x_coord") == F.col("x")) & (F.col("y_coord") == F.col("y"))).select(
        "unique_key",
        "incident_zip",
        "x_coord",
        "y_coord",
        "borough",
        F.sqrt("squared_distance").alias("distance_feet"),
    )


RECOVER_REQUEST_BOROUGHS_SQL = TYPED_SQL + """,
p AS (SELECT DISTINCT x_coord AS nx, y_coord AS ny, zip_borough AS borough FROM timed
      WHERE zip_borough IS NOT NULL AND x_coord IS NOT NULL AND y_coord IS NOT NULL),
l AS (SELECT DISTINCT x_coord, y_coord FROM timed
      WHERE zip_borough IS NULL AND x_coord IS NOT NULL AND y_coord IS NOT NULL),
n AS (SELECT x_coord, y_coord, MIN((power(x_coord - nx, 2) + power(y_coord - ny, 2), borough)) AS r
      FROM l, p GROUP BY ALL)
SELECT unique_key, incident_zip, x_coord, y_coord, r[2] AS borough, sqrt(r[1]) AS distance_feet
FROM timed JOIN n USING (x_coord, y_coord) WHERE zip_borough IS NULL"""

# Every pair of close rows, followed from each key to the least key it can reach.
DUPLICATE_INCIDENT_GROUPS_SQL = TYPED_SQL.replace("WITH", "WITH RECURSIVE", 1) + """,
u AS (SELECT DISTINCT unique_key, complaint_type, x_coord, y_coord, created_ts FROM timed
      WHERE created_ts IS NOT NULL AND x_coord IS NOT NULL AND y_coord IS NOT NULL),
e AS (SELECT DISTINCT a.unique_key AS a, b.unique_key AS b FROM u a JOIN u b
      ON a.complaint_type = b.complaint_type AND power(a.x_coord - b.x_coord, 2) + power(a.y_coord - b.y_coord, 2) <= 1000000
      AND abs(date_diff('second', a.created_ts, b.created_ts)) <= 86400),
r AS (SELECT a, b FROM e UNION SELECT r.a, e.b FROM r JOIN e ON r.b = e.a),
g AS (SELECT a AS unique_key, MIN(b) AS incident_key FROM r GROUP BY a)
SELECT *, COUNT(*) OVER (PARTITION BY incident_key)::BIGINT AS incident_requests FROM g"""
