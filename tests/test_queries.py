"""Compare each SQL-expressible query with its reference SQL on sample data with edge cases."""

import pytest

from bitsieve.queries import (
    audits,
    building,
    designs,
    estimating,
    file_jobs,
    preparing,
    serving,
    sites,
    streams,
    upkeep,
)
from bitsieve.queries.statements import load_statement
from tests.comparing import assert_same_rows, run_sql

STATEMENTS = {
    file_jobs.audit_murmur3: "file_jobs/dump_error_rates",
    file_jobs.audit_murmur2: "file_jobs/dump_false_positives",
    file_jobs.count_ratings_job: "file_jobs/dump_counts",
    file_jobs.fill_filter_files_job: "file_jobs/dump_filter_files",
    file_jobs.probe_filter_files_job: "file_jobs/dump_on_older_filters",
    file_jobs.read_ratings_tsv: "file_jobs/valid_lines",
    preparing.parse_ratings: "preparing/line_verdicts",
    preparing.validate_rating_files: "preparing/file_verdicts",
    preparing.bucket_ratings: "preparing/rating_verdicts",
    preparing.count_by_group: "preparing/bucket_counts",
    preparing.order_by_group: "preparing/bucket_counts",
    preparing.negatives_by_group: "preparing/bucket_negatives",
    preparing.size_filters: "preparing/sizes_by_setting",
    preparing.attach_params: "preparing/rows_with_shapes",
    preparing.write_counts_tsv: "preparing/bucket_counts",
    preparing.read_counts_tsv: "preparing/counts_by_site",
    building.key_positions_murmur3: "building/murmur3_positions",
    building.key_positions_murmur2: "building/murmur2_positions",
    building.build_filters: "building/bucket_words",
    building.build_partial_filters: "building/words_by_load",
    building.build_site_filters: "building/site_checksums",
    building.save_filters: "building/bucket_checksums",
    building.load_filters: "building/bucket_words",
    building.save_load_filters: "building/own_rows_accepted",
    audits.probe_other_groups: "audits/other_bucket_hits",
    audits.false_positive_counts: "audits/bucket_false_positives",
    audits.false_positive_rates: "audits/bucket_error_rates",
    audits.write_rate_report: "audits/rate_report",
    audits.false_positive_matrix: "audits/hit_matrix",
    audits.audit_settings_sweep: "audits/error_rates_by_setting",
    audits.audit_fine_buckets: "audits/error_rates_by_tenth",
    audits.audit_names_by_kind: "audits/error_rates_by_kind",
    audits.audit_document_languages: "audits/error_rates_by_language",
    audits.split_large_filters: "audits/false_positives_by_slice",
    audits.audit_distinct_ids: "audits/error_rates_on_sets",
    audits.audit_by_genre: "audits/error_rates_by_genre",
    audits.audit_against_theory: "audits/errors_against_theory",
    audits.audit_unrated_titles: "audits/error_rates_on_unrated",
    audits.threshold_filters: "audits/false_positives_by_threshold",
    sites.describe_filters: "sites/filter_health",
    sites.filter_set_bits: "sites/stored_set_bits",
    sites.compare_filters: "sites/copy_differences",
    sites.merge_filters: "sites/merged_shards",
    sites.export_filter_blobs: "sites/exported_blobs",
    sites.import_filter_blobs: "sites/decoded_files",
    sites.reconcile_site_runs: "sites/files_against_counts",
    sites.shrink_saved_filters: "sites/folded_filters",
    serving.might_contain: "serving/lookup_answers",
    serving.probe_site_filters: "serving/site_answers",
    serving.candidate_buckets: "serving/buckets_by_requested_id",
    serving.prefiltered_join: "serving/screened_matches",
    serving.top_false_positive_ids: "serving/costliest_false_positives",
    serving.unknown_ids_anti_join: "serving/unknown_ids",
    serving.shard_skipping_lookup: "serving/reads_by_load",
    upkeep.stale_filter_check: "upkeep/misses_by_cause",
    upkeep.dump_delta: "upkeep/changed_memberships",
    upkeep.filter_saturation_by_day: "upkeep/fill_by_day",
    upkeep.forecast_filter_capacity: "upkeep/growth_forecast",
    upkeep.append_to_saved_filters: "upkeep/filters_after_dump",
    upkeep.merge_updates_and_rebuild: "upkeep/filters_after_rebuild",
    upkeep.counting_filter_updates: "upkeep/counters_after_updates",
    designs.tune_filter_size: "designs/tuned_sizes",
    designs.tune_hash_count: "designs/false_positives_by_hash_count",
    designs.hash_spread_check: "designs/hash_spread",
    designs.allocate_bit_budget: "designs/bit_shares",
    estimating.returning_users_by_day: "estimating/returning_users",
    streams.stream_bucket_counts: "streams/dump_shapes",
    streams.stream_filter_upkeep: "streams/filters_after_feed",
    streams.stream_merge_filters: "streams/unions_by_shape",
    streams.stream_lookup_screening: "streams/lookup_routes",
    streams.stream_hourly_false_positives: "streams/error_rates_by_hour",
    streams.stream_recent_id_filters: "streams/weekly_checksums",
}


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, awkward_dir, query):
    assert_same_rows(
        query(spark, awkward_dir),
        run_sql(load_statement(STATEMENTS[query]), awkward_dir),
    )
