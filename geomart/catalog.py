"""Registry of the jobs that run on a directory of raw tables, grouped by domain."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from geomart.plans.ingest import extracts, landed_files, paging, turnover
from geomart.plans.loads import (
    append_only,
    backfill,
    changes,
    incremental_star,
    save_modes,
)
from geomart.plans.mart import (
    build,
    cleaning,
    flat,
    neighborhoods,
    publishing,
    refresh,
    star,
    warehouse,
)
from geomart.plans.models import classifiers, clusters, emerging, forecast, places
from geomart.plans.quality import crime_records, locations, profiles
from geomart.plans.reports import addresses, dashboards, estimates, offenses, trends
from geomart.plans.spatial import encounters, grids, layers, map_usage
from geomart.streaming import episodes, loading, scenes, totals

TableJob = Callable[[SparkSession, str], DataFrame]

JOBS_BY_DOMAIN: dict[str, list[TableJob]] = {
    "mart": [
        build.incident_mart_build,
        build.incident_mart_from_files,
        warehouse.mart_warehouse_load,
        refresh.monthly_refresh,
        publishing.mart_publish_restart,
        cleaning.crime_row_repair,
        cleaning.fire_feed_clean,
        cleaning.crime_feed_clean,
        neighborhoods.point_in_neighborhood,
        star.all_incidents,
        star.dim_neighborhood,
        star.dim_date,
        star.dim_incident_type,
        star.dim_crime_details,
        star.dim_fire_details,
        star.fact_incident,
        flat.incident_flat,
    ],
    "ingest": [
        extracts.fire_feed_extract,
        extracts.crime_feed_extract,
        landed_files.fire_csv_scan,
        landed_files.crime_csv_scan,
        landed_files.geojson_feature_scan,
        landed_files.landed_file_check,
        landed_files.landed_header_report,
        paging.ordered_feed_pages,
        paging.pull_audit,
        paging.page_column_drift,
        turnover.extract_run_turnover,
    ],
    "loads": [
        save_modes.table_save_modes,
        append_only.fire_append_new,
        append_only.incident_key_registry,
        incremental_star.mart_incremental_load,
        backfill.late_month_backfill,
        changes.monthly_change_report,
        changes.fire_call_history,
        changes.map_revision_retag,
    ],
    "quality": [
        crime_records.crime_offense_bridge,
        crime_records.crime_quarantine,
        crime_records.leftover_shift_repair,
        crime_records.crime_hierarchy_conflicts,
        profiles.feed_column_profile,
        profiles.duplicate_key_audit,
        profiles.mart_reconciliation,
        locations.report_location_check,
        locations.untagged_incident_reasons,
        locations.nearest_neighborhood_fallback,
        locations.address_coordinate_fill,
    ],
    "spatial": [
        layers.shape_validation,
        layers.point_in_parcel,
        layers.parcel_neighborhood_overlay,
        layers.land_use_incident_rates,
        map_usage.neighborhood_key_clashes,
        map_usage.neighborhood_overlaps,
        map_usage.beat_neighborhood_crosswalk,
        map_usage.neighborhood_incident_density,
        grids.grid_heat_map,
        grids.hotspot_regions,
        encounters.fire_crime_nearby,
        encounters.near_repeat_crimes,
        encounters.linked_call_groups,
    ],
    "reports": [
        addresses.block_incident_summary,
        addresses.repeat_addresses,
        dashboards.star_quarterly_report,
        dashboards.area_calendar_rollup,
        dashboards.top_categories_by_neighborhood,
        trends.neighborhood_monthly_trend,
        trends.weekday_hour_profile,
        trends.daily_spikes,
        offenses.report_delay_stats,
        offenses.offense_pairs,
        offenses.offense_hour_weights,
        estimates.approx_distinct_addresses,
        estimates.approx_landing_lag_quantiles,
        estimates.approx_frequent_addresses,
        estimates.map_point_sample,
    ],
    "models": [
        clusters.response_post_placement,
        clusters.neighborhood_profile_clusters,
        forecast.weekly_demand_forecast,
        classifiers.beat_from_location,
        classifiers.call_type_model,
        places.address_matching,
        emerging.emerging_cluster_scan,
    ],
    "streaming": [
        loading.stream_landed_files,
        loading.stream_incident_tagging,
        loading.stream_crime_upsert,
        totals.stream_hourly_district_counts,
        totals.stream_corrected_daily_totals,
        episodes.stream_address_episodes,
        scenes.stream_fire_crime_match,
    ],
}

JOBS: dict[str, TableJob] = {
    job.__name__: job for jobs in JOBS_BY_DOMAIN.values() for job in jobs
}
