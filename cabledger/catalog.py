"""Registry of all jobs by name, used to list them and run them from the CLI."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from cabledger.plans.demand import chosen_days, fleet, hourly, patterns, places
from cabledger.plans.learning import discovery, durations, fares, forecast
from cabledger.plans.loading import (
    compaction,
    corrections,
    gap_filling,
    ingest,
    screening,
    windows,
    zone_lookup,
)
from cabledger.plans.operations import full_run, housekeeping, timing
from cabledger.plans.quality import overview, profile, soundness
from cabledger.plans.revenue import billing, cube, rate_codes, restatement, takings
from cabledger.plans.traffic import grid, pooling, speed, travel_times
from cabledger.streaming import intake, summaries

Job = Callable[..., DataFrame]

# Jobs that write their own output and return the written rows.
WRITE_JOBS: tuple[Job, ...] = (
    ingest.ingest_coord_csv,
    ingest.ingest_zone_csv,
    windows.prepare_coord_window,
    windows.prepare_zone_window,
    ingest.unified_trips,
    ingest.export_zone_csv,
    screening.csv_quarantine,
    zone_lookup.zone_lookup_load,
    corrections.late_trip_upsert,
    corrections.hourly_load_merge,
    gap_filling.trip_gap_filling,
    cube.revenue_cube,
    overview.eda_metrics_report,
    hourly.hourly_load_report,
    chosen_days.csv_to_chosen_days_report,
    speed.speed_report,
    housekeeping.run_metrics_record,
    timing.report_timing_comparison,
    intake.stream_csv_ingest,
    intake.stream_distinct_trips,
    summaries.stream_hourly_load,
    summaries.stream_congestion_windows,
    summaries.stream_zone_leaderboard,
)

# Jobs that return a report for the caller to write.
REPORTING_JOBS: tuple[Job, ...] = (
    ingest.ingest_inferred_csv,
    screening.csv_file_audit,
    screening.csv_null_causes,
    zone_lookup.zone_lookup_changes,
    compaction.trip_archive_compaction,
    profile.schema_profile,
    profile.anomaly_listing,
    profile.numeric_summary,
    profile.log_histograms,
    profile.monthly_null_profile,
    soundness.trip_validation_funnel,
    soundness.text_key_joinability,
    soundness.delivery_delay_profile,
    hourly.window_time_band_summary,
    hourly.hourly_load_all_hours,
    hourly.time_band_summary,
    hourly.busiest_hours_sql,
    hourly.calendar_enriched_trips,
    patterns.weekday_hour_load,
    patterns.year_comparison,
    patterns.window_sweep,
    patterns.demand_surges,
    fleet.cabs_on_the_road,
    fleet.zone_cab_balance,
    places.trips_by_zone_name,
    places.top_zones_per_hour,
    places.route_matrix,
    places.borough_flows,
    places.distinct_routes_estimate,
    places.zone_flow_rank,
    speed.trip_geometry,
    speed.speed_report_sql,
    speed.slowest_trips,
    speed.fastest_trips,
    speed.custom_distance_hourly_trips,
    travel_times.weekly_speed_profile,
    travel_times.route_duration_quantiles,
    travel_times.speed_outlier_clipping,
    grid.congestion_grid,
    grid.top_grid_routes,
    grid.frequent_grid_routes,
    grid.congestion_episodes,
    pooling.shared_ride_potential,
    rate_codes.rate_code_report,
    rate_codes.rate_code_counts_sql,
    rate_codes.rate_codes_by_service_zone,
    takings.route_tip_correlation_report,
    takings.pairwise_correlations,
    takings.tip_rates,
    takings.daily_revenue_trend,
    billing.total_reconciliation,
    billing.refund_matching,
    billing.route_fare_outliers,
    restatement.repeated_record_report,
    restatement.revenue_restatement,
    fares.fare_model,
    fares.tip_prediction,
    durations.duration_prediction,
    forecast.hourly_load_forecast,
    discovery.pickup_hotspots,
    discovery.trip_anomaly_scores,
    housekeeping.output_inventory,
    full_run.run_all_reports,
)

# Jobs whose output order is meaningful and should not be re-sorted by column.
PRESORTED_JOBS: tuple[Job, ...] = (overview.eda_metrics_report,)

JOBS: dict[str, Job] = {job.__name__: job for job in WRITE_JOBS + REPORTING_JOBS}
