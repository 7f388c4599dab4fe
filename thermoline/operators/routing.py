"""Routing readings on a temperature threshold, and merging the routes again.

A reading is ``high`` when its temperature is strictly above the threshold and
not NaN (Spark orders NaN above every number, the JVM compares it as false);
everything else, including NULL, is ``low``, so the two routes partition the
readings. Every operator is a projection or filter over one input, so a whole
routing job is a single scan and a single stage; selecting a route tests the
threshold itself, in the same generated code as the parse, rather than
building and searching a tag array.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoline.operators.running import DEFAULT_BUCKET_WIDTH, previous_value

HIGH = "high"
LOW = "low"
DEFAULT_THRESHOLD = 60.0
WARMING = "warming"
HEALTHY = "healthy"


def is_high(temperature: Column, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """True for temperatures strictly above ``threshold``; NaN and NULL are False."""
    return F.coalesce((temperature > F.lit(threshold)) & ~F.isnan(temperature), F.lit(False))


def route_name(temperature: Column, threshold: float = DEFAULT_THRESHOLD) -> Column:
    return F.when(is_high(temperature, threshold), F.lit(HIGH)).otherwise(F.lit(LOW))


def route_tags(readings: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Add ``tags``: a one-element list naming the reading's route."""
    return readings.withColumn("tags", F.array(route_name(F.col("temperature"), threshold)))


def _route_predicate(names: Sequence[str], threshold: float) -> Column:
    wanted = set(names)
    high = is_high(F.col("temperature"), threshold)
    if {HIGH, LOW} <= wanted:
        return F.lit(True)
    if HIGH in wanted:
        return high
    if LOW in wanted:
        return ~high
    return F.lit(False)


def select_route(readings: DataFrame, name: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Readings on route ``name`` (``high`` or ``low``), without a tag column."""
    return select_routes(readings, [name], threshold)


def select_routes(readings: DataFrame, names: Sequence[str], threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Readings on any of the routes ``names``, each reading once."""
    return readings.filter(_route_predicate(names, threshold)).drop("tags")


def select_tagged(tagged: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rows of a tagged frame whose ``tags`` share a name with ``names``."""
    wanted = F.array(*[F.lit(n) for n in names])
    return tagged.filter(F.arrays_overlap(F.col("tags"), wanted)).drop("tags")


def union_all(*frames: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates are kept."""
    first, *rest = frames
    for frame in rest:
        first = first.unionByName(frame)
    return first


def union_of_selections(frame: DataFrame, predicates: Sequence[Column]) -> DataFrame:
    """Bag union of several filters of one frame, computed in one pass.

    Equal to ``union_all(frame.filter(p1), frame.filter(p2), ...)``, but each
    row is emitted once per predicate it satisfies by a generator in the same
    stage, so the input is scanned once instead of once per branch.
    """
    picks = F.array(*[F.when(p, F.lit(i)) for i, p in enumerate(predicates)])
    return (
        frame.withColumn("_pick", F.explode(F.filter(picks, lambda x: x.isNotNull())))
        .drop("_pick")
    )


def union_of_routes(readings: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Union of the high route, the low route and the route with both names.

    Every reading appears exactly twice: once on its own route and once on the
    route that selects both names.
    """
    selections = [[HIGH], [LOW], [HIGH, LOW]]
    return union_of_selections(
        readings.drop("tags"), [_route_predicate(names, threshold) for names in selections]
    )


def project_constant(readings: DataFrame, status: str = WARMING, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """``(line_id, id, temperature, status)`` for the high readings, status constant."""
    return select_route(readings, HIGH, threshold).select(
        "line_id", "id", "temperature", F.lit(status).alias("status")
    )


def comap_status(readings: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """One status record per reading: ``warming`` when high, ``healthy`` when low."""
    status = F.when(is_high(F.col("temperature"), threshold), F.lit(WARMING)).otherwise(F.lit(HEALTHY))
    return readings.select("line_id", "id", "temperature", status.alias("status"))


def comap_mixed(readings: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """High readings as ``alert`` status triples, low ones as whole ``reading`` rows.

    The missing side of each shape is NULL: ``ts_ms`` for alerts, ``status``
    for readings.
    """
    high = is_high(F.col("temperature"), threshold)
    return readings.select(
        F.when(high, F.lit("alert")).otherwise(F.lit("reading")).alias("kind"),
        "line_id",
        "id",
        "temperature",
        F.when(high, F.lit(WARMING)).alias("status"),
        F.when(~high, F.col("ts_ms")).alias("ts_ms"),
    )


def route_counts(readings: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Number of readings per route that occurs."""
    return (
        readings.groupBy(route_name(F.col("temperature"), threshold).alias("route"))
        .agg(F.count(F.lit(1)).alias("readings"))
    )


def route_transitions(readings: DataFrame, threshold: float = DEFAULT_THRESHOLD, bucket_width: int | None = None) -> DataFrame:
    """Readings whose route differs from the same sensor's previous reading.

    ``(line_id, id, temperature, ts_ms, from_route, to_route)``, in arrival
    order per sensor; a sensor's first reading is not a transition.
    """
    routed = readings.withColumn("to_route", route_name(F.col("temperature"), threshold))
    with_previous = previous_value(
        routed, "id", "line_id", "to_route", "from_route", bucket_width or DEFAULT_BUCKET_WIDTH
    )
    return with_previous.filter(F.col("from_route") != F.col("to_route")).select(
        "line_id", "id", "temperature", "ts_ms", "from_route", "to_route"
    )
