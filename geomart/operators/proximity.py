"""Spatiotemporal proximity search that avoids shuffling row-event pairs.

Inputs must have the columns from ``space_time_columns``. Time is bucketed into slots as long as the search window, and
space into cubes. In a sparse cell, each row is joined to an array of the cell's events and filters it.

In a dense cell, the events within the radius of a location are covered by a few nodes: single points, and cubes that lie
entirely within the radius. Each node's events are unioned with the distinct query points that use it to form a short
timeline. Running aggregates over that timeline resolve all those rows at once, so a thousand calls and a thousand crimes
take thousands of steps rather than a million, whether they share one address or all have different ones.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geomart.functions.clock import duration_to_micros, time_bucket, to_micros
from geomart.functions.columns import let, zero_if_null, quoted, stack, named_struct
from geomart.functions.earth import (
    chord_length,
    coordinate_to_double,
    to_cartesian,
    within_metres,
)
from geomart.operators.bloom import KeyFilter
from geomart.operators.cells import SpaceTimeGrid
from geomart.operators.costly import with_costly_columns
from geomart.operators.joins import skew_join
from geomart.operators.look_back import make_latest_event_mapper
from geomart.operators.reach import (
    find_covering_nodes,
    explode_point_nodes,
    join_within_radius,
    point_node,
)
from geomart.scratch import checkpointed
from geomart.session import partitions_for

# Cell width in search radii, and the number of candidate events above which a cell is treated as dense.
_CELL_RADII = 4
_MAX_EVENTS_PER_LIST = 512

# A look-back search stops at the first match, so it can use larger cells, which reduces event replication.
_LOOK_BACK_RADII = 8
_LOOK_BACK_WINDOWS = 4

# Counts both rows and events, before the events are replicated to their cells.
_ROWS_PER_PARTITION = 300_000

# Sentinel level unused by cube and point nodes, so it can key a timeline specific to one query location.
_MULTI_LOCATION_LABEL_LEVEL = -2


def space_time_columns() -> list[Column]:
    """Return an incident's ``x`` and ``y`` in degrees as doubles, and its timestamp as ``micros``."""
    x = coordinate_to_double("longitude")
    y = coordinate_to_double("latitude")
    return [x.alias("x"), y.alias("y"), to_micros("datetime").alias("micros")]


def _distinct_query_points(
    rows: DataFrame, by: Sequence[str], slot_length: timedelta
) -> DataFrame:
    """Return the rows' distinct locations and times with their ``_slot``, flagged as queries by ``_asks``."""
    query_points = checkpointed(rows.select(*by, "x", "y", "micros").distinct())
    return query_points.withColumns(
        {"_slot": time_bucket("micros", slot_length), "_asks": F.lit(True)}
    )


def _build_timelines(
    query_points: DataFrame, events: DataFrame, by: Sequence[str], metres: float
) -> tuple[DataFrame, DataFrame]:
    """Key query points by each covering ``_node``, and events (which need a ``_slot``) by each queried node they are in."""
    keys = ["_slot", *by]
    covering_nodes, levels = find_covering_nodes(
        query_points.select(*keys, "x", "y").distinct(), events, keys, metres
    )
    node_events = events.withColumn("_node", explode_point_nodes(metres, levels)).drop(
        "x", "y"
    )
    return query_points.join(covering_nodes, [*keys, "x", "y"]), node_events.join(
        covering_nodes, ["_node", *keys], "left_semi"
    )


def _search_cells(
    rows: DataFrame,
    events: DataFrame,
    metres: float,
    before: timedelta,
    after: timedelta,
    by: Sequence[str],
    aggregate_sparse: Callable[[DataFrame], DataFrame],
    aggregate_dense: Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    """Process each row with one of two exact strategies, depending on the number of candidate events in its cell.

    ``aggregate_sparse`` receives rows with their matching events in the ``_near`` array. ``aggregate_dense`` receives
    the rows and events of the dense cells, and their join keys.
    """
    grid = SpaceTimeGrid(_CELL_RADII * metres, before + after)
    cell_keys = ["_cell", *by]
    queries = grid.own(rows)
    candidates = grid.reached(events, metres, before, after)
    num_partitions = partitions_for(
        rows.sparkSession, rows.count() + events.count(), _ROWS_PER_PARTITION
    )

    def is_within_range(event: Column) -> Column:
        is_in_window = (event["micros"] - F.col("micros")).between(
            -duration_to_micros(before), duration_to_micros(after)
        )
        return is_in_window & within_metres("_place", event["_place"], metres)

    def search_sparse_cells(queries: DataFrame, candidates: DataFrame) -> DataFrame:
        position = to_cartesian("x", "y").alias("_place")
        event = F.struct(*events.drop("x", "y", *by).columns, position)
        events_by_cell = (
            candidates.repartition(num_partitions, *cell_keys)
            .groupBy(*cell_keys)
            .agg(F.collect_list(event).alias("_listed"))
        )
        joined = (
            queries.repartition(num_partitions, *cell_keys)
            .select("*", position)
            .join(events_by_cell.hint("merge"), cell_keys, "left")
        )
        matched = with_costly_columns(
            joined, _near=F.filter(F.coalesce("_listed", F.array()), is_within_range)
        )
        return aggregate_sparse(
            matched.select(*map(quoted, rows.columns), "_near")
        ).drop("_near")

    cell_counts = (
        candidates.select(*cell_keys)
        .repartition(num_partitions, *cell_keys)
        .groupBy(*cell_keys)
        .count()
    )
    dense_cells = checkpointed(
        cell_counts.filter(F.col("count") > _MAX_EVENTS_PER_LIST)
    )
    if dense_cells.isEmpty():
        return search_sparse_cells(queries, candidates)
    dense_filter = KeyFilter.of(dense_cells, cell_keys)
    dense_results = aggregate_dense(
        checkpointed(dense_filter.matching(queries)),
        checkpointed(dense_filter.matching(candidates)),
        cell_keys,
    )
    return search_sparse_cells(
        dense_filter.others(queries), dense_filter.others(candidates)
    ).unionByName(dense_results.drop("_cell"))


def with_events_near(
    rows: DataFrame,
    events: DataFrame,
    metres: float,
    before: timedelta,
    after: timedelta,
    by: Sequence[str] = (),
) -> DataFrame:
    """Summarize the events within ``metres`` of each row, from ``before`` its time to ``after`` it, inclusive.

    Events must match the row on the ``by`` columns and have a non-null ``event`` struct; timestamp ties go to
    the lowest ``event``. Adds the count ``events``, plus ``previous`` (the latest event at or before the row's
    time) and ``next`` (the earliest at or after it), each ``struct<micros, event>`` or null. Spark prunes any
    of these columns that are unused. Both inputs are read several times.
    """
    micros = F.col("micros")

    def aggregate_sparse(rows: DataFrame) -> DataFrame:
        nearby_events = F.transform(
            "_near", lambda e: named_struct(micros=e["micros"], event=e["event"])
        )
        latest_micros = F.array_max(
            F.filter(F.col("_near.micros"), lambda time: time <= micros)
        )
        return rows.withColumns(
            {
                "events": F.size("_near").cast("long"),
                "previous": let(
                    latest_micros,
                    lambda time: F.array_min(
                        F.filter(nearby_events, lambda e: e["micros"] == time)
                    ),
                ),
                "next": F.array_min(
                    F.filter(nearby_events, lambda e: e["micros"] >= micros)
                ),
            }
        )

    def aggregate_dense(
        rows: DataFrame, events: DataFrame, cell_keys: Sequence[str]
    ) -> DataFrame:
        return _count_events_in_dense_cells(
            rows, events, metres, before, after, cell_keys
        )

    events = events.select(*by, "x", "y", "micros", "event")
    return _search_cells(
        rows, events, metres, before, after, by, aggregate_sparse, aggregate_dense
    )


def _count_events_in_dense_cells(
    rows: DataFrame,
    events: DataFrame,
    metres: float,
    before: timedelta,
    after: timedelta,
    by: Sequence[str],
) -> DataFrame:
    query_keys = [*by, "x", "y", "micros"]
    micros = F.col("micros")
    query_points = _distinct_query_points(rows, by, before + after)
    first_slot = time_bucket(micros - duration_to_micros(after), before + after)
    grouped_events = (
        events.groupBy("micros", "x", "y", *by)
        .agg(
            F.count("*").alias("_count"),
            named_struct(micros=micros, event=F.min("event")).alias("_burst"),
        )
        .withColumn("_slot", F.explode(F.array(first_slot, first_slot + 1)))
    )
    timeline_window = Window.partitionBy("_node", "_slot", *by)

    def cumulative_count(offset: int) -> Column:
        return zero_if_null(
            F.sum("_count").over(
                timeline_window.orderBy(micros).rangeBetween(
                    Window.unboundedPreceding, offset
                )
            )
        )

    def nearest_event(sort_order: Column, max_gap: timedelta) -> Column:
        running_window = timeline_window.orderBy(
            sort_order, F.desc("_burst")
        ).rowsBetween(Window.unboundedPreceding, 0)
        event = F.last("_burst", ignorenulls=True).over(running_window)
        return F.when(
            F.abs(event["micros"] - micros) <= duration_to_micros(max_gap), event
        )

    node_queries, node_events = _build_timelines(
        query_points, grouped_events, by, metres
    )
    latest_first = F.when(
        F.isnotnull("previous"),
        named_struct(age=-F.col("previous.micros"), event="previous.event"),
    )
    results = (
        node_queries.unionByName(node_events, allowMissingColumns=True)
        .select(
            *query_keys,
            "_asks",
            (
                cumulative_count(duration_to_micros(after))
                - cumulative_count(-duration_to_micros(before) - 1)
            ).alias("events"),
            nearest_event(micros.asc(), before).alias("previous"),
            nearest_event(micros.desc(), after).alias("next"),
        )
        .filter(F.col("_asks") & (F.col("events") > 0))
        .groupBy(*query_keys)
        .agg(F.sum("events"), F.min_by("previous", latest_first), F.min("next"))
        .toDF(*query_keys, "events", "previous", "next")
    )
    return skew_join(rows, results, query_keys).withColumn(
        "events", zero_if_null("events")
    )


def with_latest_event_near(
    rows: DataFrame,
    events: DataFrame,
    metres: float,
    before: timedelta,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add only the ``previous`` column of ``with_events_near``, stopping each search at the first match.

    Rows and events are shuffled once, into one timeline per cell. Each row scans its timeline backwards until it
    finds an event within the radius. Denser events produce a match sooner, so the cost per row does not grow with
    event density. Both inputs are read twice.
    """
    grid = SpaceTimeGrid(_LOOK_BACK_RADII * metres, _LOOK_BACK_WINDOWS * before)
    timeline_keys = ["_cell", *by]
    entry_columns = [*timeline_keys, "x", "y", "micros"]
    queries = grid.own(rows).select(
        *entry_columns, F.struct(*map(quoted, rows.columns)).alias("_row")
    )
    candidates = grid.reached(events, metres, before, timedelta(0)).select(
        *entry_columns, "event"
    )
    num_partitions = partitions_for(
        rows.sparkSession, rows.count() + events.count(), _ROWS_PER_PARTITION
    )
    position = to_cartesian("x", "y").alias("_place")
    previous = F.when(F.isnull("_row"), F.struct("micros", "event"))
    entries = (
        queries.unionByName(candidates, allowMissingColumns=True)
        .repartition(num_partitions, *timeline_keys)
        .sortWithinPartitions(*timeline_keys, "micros", F.desc_nulls_last("event"))
        .select(*timeline_keys, "micros", position, "_row", previous.alias("previous"))
    )
    mapper = make_latest_event_mapper(
        timeline_keys, chord_length(metres), duration_to_micros(before)
    )
    return entries.mapInArrow(mapper, entries.select("_row", "previous").schema).select(
        "_row.*", "previous"
    )


def _build_label_timelines(
    query_points: DataFrame, events: DataFrame, by: Sequence[str], metres: float
) -> tuple[DataFrame, DataFrame]:
    """Like ``_build_timelines``, but each label appears in at most one of a query point's timelines.

    The few labels with multiple locations in a slot are instead copied to a dedicated timeline for each query
    location within the radius.
    """
    keys = ["_slot", *by]
    has_multiple_locations = (F.min("x") < F.max("x")) | (F.min("y") < F.max("y"))
    multi_location_labels = checkpointed(
        events.groupBy(*keys, "label")
        .agg(has_multiple_locations.alias("roams"))
        .filter("roams")
    )
    single_location_events, multi_location_events = (
        events.join(multi_location_labels, [*keys, "label"], how)
        for how in ("left_anti", "left_semi")
    )
    node_queries, node_events = _build_timelines(
        query_points, single_location_events, by, metres
    )
    location_node = point_node(_MULTI_LOCATION_LABEL_LEVEL)
    location_events = join_within_radius(
        query_points.select(*keys, "x", "y").distinct(),
        multi_location_events,
        keys,
        metres,
    )
    location_events = checkpointed(
        location_events.withColumn("_node", location_node).drop("x", "y")
    )
    location_queries = query_points.withColumn("_node", location_node).join(
        location_events, ["_node", *keys], "left_semi"
    )
    return node_queries.unionByName(location_queries), node_events.unionByName(
        location_events
    )


def with_labels_near(
    rows: DataFrame, events: DataFrame, metres: float, window: timedelta
) -> DataFrame:
    """Return the rows that have labeled events within ``metres`` and ``window``.

    Adds ``labels`` (the distinct label count) and ``first_label`` (the lowest). Both inputs are read several times.
    """

    def aggregate_sparse(rows: DataFrame) -> DataFrame:
        labels = F.col("_near.label")
        label_stats = {
            "labels": F.size(F.array_distinct(labels)).cast("long"),
            "first_label": F.array_min(labels),
        }
        return rows.filter(F.size("_near") > 0).withColumns(label_stats)

    def aggregate_dense(
        rows: DataFrame, events: DataFrame, cell_keys: Sequence[str]
    ) -> DataFrame:
        return _count_labels_in_dense_cells(rows, events, metres, window, cell_keys)

    events = events.select("x", "y", "micros", "label").filter(F.isnotnull("label"))
    return _search_cells(
        rows, events, metres, window, window, [], aggregate_sparse, aggregate_dense
    )


def _count_labels_in_dense_cells(
    rows: DataFrame,
    events: DataFrame,
    metres: float,
    window: timedelta,
    by: Sequence[str],
) -> DataFrame:
    """Count the distinct labels near each row using running aggregates over interval boundaries.

    An event is in range for exactly one slot length, spanning the end of one slot and the start of the next.
    Within a slot, each ``label`` is therefore in range up to one boundary and again from another. Counting the
    start boundaries up to a row's time and the end boundaries from that time on counts every label once.
    """
    query_keys = [*by, "x", "y", "micros"]
    timeline_keys = ["_node", "_slot", *by]
    micros = F.col("micros")
    label = F.col("label")
    range_start = F.col("comes")
    range_end = F.col("goes")
    query_points = _distinct_query_points(rows, by, 2 * window)
    first_slot = time_bucket(micros - duration_to_micros(window), 2 * window)
    slot_intervals = stack(
        ["_slot", "comes", "goes"],
        (first_slot, micros - duration_to_micros(window), None),
        (first_slot + 1, None, micros + duration_to_micros(window)),
    )
    disjoint_boundaries = stack(
        ["micros", "coming", "going"],
        (range_start, label, None),
        (
            F.when(range_end >= range_start, range_start - 1).otherwise(range_end),
            None,
            label,
        ),
    )
    node_queries, node_events = _build_label_timelines(
        query_points, events.select(*by, "x", "y", "label", slot_intervals), by, metres
    )
    boundaries = (
        node_events.groupBy(*timeline_keys, "label")
        .agg(F.min(range_start).alias("comes"), F.max(range_end).alias("goes"))
        .select(*timeline_keys, disjoint_boundaries)
        .filter(micros.isNotNull())
        .groupBy(*timeline_keys, "micros")
        .agg(
            F.count("coming").alias("comers"),
            F.min("coming").alias("coming"),
            F.count("going").alias("goers"),
            F.min("going").alias("going"),
        )
    )
    asc_window, desc_window = (
        Window.partitionBy(*timeline_keys).orderBy(order)
        for order in (micros.asc(), micros.desc())
    )
    results = (
        node_queries.unionByName(boundaries, allowMissingColumns=True)
        .select(
            *query_keys,
            "_asks",
            (
                zero_if_null(F.sum("comers").over(asc_window))
                + zero_if_null(F.sum("goers").over(desc_window))
            ).alias("labels"),
            F.least(
                F.min("coming").over(asc_window), F.min("going").over(desc_window)
            ).alias("first_label"),
        )
        .filter(F.col("_asks") & (F.col("labels") > 0))
        .groupBy(*query_keys)
        .agg(F.sum("labels").alias("labels"), F.min("first_label").alias("first_label"))
    )
    return skew_join(rows, results, query_keys, "inner")
