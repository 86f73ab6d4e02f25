"""Every job by name, for the command-line runner."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stratum.plans import checks, hosts, ingest, layers, reports, risk, runs, withdrawal
from stratum.streaming import bookings as stream_bookings

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # layers
    "bronze_hosts": layers.bronze_hosts,
    "bronze_listings": layers.bronze_listings,
    "bronze_bookings": layers.bronze_bookings,
    "silver_hosts": layers.silver_hosts,
    "silver_listings": layers.silver_listings,
    "silver_bookings": layers.silver_bookings,
    "dim_hosts": layers.dim_hosts,
    "dim_listings": layers.dim_listings,
    "dim_bookings": layers.dim_bookings,
    "fact_bookings": layers.fact_bookings,
    "obt_mart": layers.obt_mart,
    "hosts_snapshot": layers.hosts_snapshot,
    "listings_snapshot": layers.listings_snapshot,
    "bookings_snapshot": layers.bookings_snapshot,
    "hwm_filter": layers.hwm_filter_bookings,
    "merge_listing_delta": layers.merge_listing_delta,
    "dedup_latest_bookings": layers.dedup_latest_bookings,
    "clean_listing_text": layers.clean_listing_text,
    # checks
    "check_source_not_null": checks.check_source_not_null,
    "check_not_empty": checks.check_not_empty,
    "check_fact_not_null": checks.check_fact_not_null,
    "check_fact_unique": checks.check_fact_unique,
    "check_fact_relationships": checks.check_fact_relationships,
    "source_gate": checks.source_gate,
    "model_gate": checks.model_gate,
    "run_quality_rules": checks.run_quality_rules,
    "snapshot_integrity": checks.snapshot_integrity,
    "same_run_key_conflicts": checks.same_run_key_conflicts,
    # reports
    "revenue_by_city_month": reports.revenue_by_city_month,
    "host_performance": reports.host_performance,
    "listing_nights_by_month": reports.listing_nights_by_month,
    "cancellation_by_band": reports.cancellation_by_band,
    "top_listings_per_city": reports.top_listings_per_city,
    "revenue_rollup_geography": reports.revenue_rollup_geography,
    "lead_time_profile": reports.lead_time_profile,
    "orphan_bookings_report": reports.orphan_bookings_report,
    "late_listing_repair": reports.late_listing_repair,
    "host_cohort_retention": hosts.host_cohort_retention,
    "host_earnings_statement": hosts.host_earnings_statement,
    "host_portfolio": reports.host_portfolio,
    "dim_date": reports.dim_date,
    "daily_bookings_calendar": reports.daily_bookings_calendar,
    "load_volume_per_run": reports.load_volume_per_run,
    "bookings_current_enriched": reports.bookings_current_enriched,
    "price_change_history": reports.price_change_history,
    "superhost_transitions": reports.superhost_transitions,
    "cancellations_after_confirmation": reports.cancellations_after_confirmation,
    "fact_drift_vs_current": reports.fact_drift_vs_current,
    "approx_listings_per_city": reports.approx_listings_per_city,
    "approx_amount_quantiles": reports.approx_amount_quantiles,
    "hosts_as_of": reports.hosts_as_of,
    "bookings_as_of": reports.bookings_as_of,
    "booked_amount_by_run": reports.booked_amount_by_run,
    "cancellation_risk_model": risk.cancellation_risk_model,
    # schedule-driven refreshes
    "incremental_matches_rebuild": runs.incremental_matches_rebuild,
    "hourly_refresh": runs.hourly_refresh,
    "refresh_restart_after_stop": runs.refresh_restart_after_stop,
    "hourly_refresh_from_files": runs.hourly_refresh_from_files,
    "withdraw_faulty_run": withdrawal.withdraw_faulty_run,
    "next_day_mart_changes": runs.next_day_mart_changes,
    "snapshot_as_of_range": reports.snapshot_as_of_range,
    # landing files
    "csv_field_split": ingest.csv_field_split,
    "file_pattern_select": ingest.file_pattern_select,
    "landing_manifest": ingest.landing_manifest,
    "bad_value_report": ingest.bad_value_report,
    "landing_file_audit": ingest.landing_file_audit,
    "load_hosts_files": ingest.load_hosts_files,
    "load_listings_files": ingest.load_listings_files,
    "load_bookings_files": ingest.load_bookings_files,
    "load_named_file": ingest.load_named_file,
    "load_new_files_only": ingest.load_new_files_only,
    "initial_load": ingest.initial_load,
    # streams over the booking log
    "stream_bookings_upsert": stream_bookings.stream_bookings_upsert,
    "stream_hourly_load_totals": stream_bookings.stream_hourly_load_totals,
    "stream_first_delivery": stream_bookings.stream_first_delivery,
}
