"""Tests that compare every SQL-expressible query with its reference result from DuckDB."""

import pytest

from rowferry.queries import (
    changes,
    copying,
    letters,
    loading,
    profiling,
    records,
    references,
    selecting,
    user_steps,
    verifying,
)
from tests.support import assert_matches_sql

QUERY_CASES = [
    (copying.copy_and_analyze, copying.COPIED_ROWS_AND_HITS_SQL),
    (copying.copy_table, copying.TARGET_PLUS_SOURCE_SQL),
    (copying.copy_above, copying.ROWS_ABOVE_THRESHOLD_SQL),
    (copying.copy_incremental, copying.TARGET_PLUS_NEWER_ROWS_SQL),
    (copying.copy_in_rounds, copying.EIGHTHS_IN_KEY_ORDER_SQL),
    (copying.copy_requested_ranges, copying.REQUESTED_ROWS_SQL),
    (copying.copy_all_types, copying.ALL_PROFILES_SQL),
    (copying.copy_many_tables, copying.ORDER_TABLE_SUMMARIES_SQL),
    (copying.copy_routed, copying.ROUTED_ROWS_SQL),
    (copying.copy_joined_query, copying.PROFILES_WITH_NAMES_SQL),
    (copying.copy_rekeyed, copying.REKEYED_PROFILES_SQL),
    (loading.seed_table, loading.SEEDED_ROWS_SQL),
    (loading.seed_then_copy, loading.SEEDED_COPY_SQL),
    (loading.create_and_load, loading.TOTALS_AFTER_EACH_LOAD_SQL),
    (loading.append_by_position, loading.NICKNAMES_TWICE_SQL),
    (loading.accumulate_name_counts, loading.ROWS_PER_NAME_SQL),
    (loading.copy_with_quarantine, loading.PRIMARY_KEY_OUTCOMES_SQL),
    (references.load_related_tables, references.OUTCOMES_PER_KEY_SQL),
    (records.export_text_lines, records.TAB_SEPARATED_LINES_SQL),
    (letters.count_letter, letters.H_PER_NAME_SQL),
    (letters.letter_hits, letters.POSITIVE_COUNT_LINES_SQL),
    (letters.letter_hits_documents, letters.H_PER_DOCUMENT_SQL),
    (letters.letter_count_histogram, letters.NAMES_PER_COUNT_SQL),
    (letters.count_listed_letters, letters.LISTED_LETTER_TOTALS_SQL),
    (letters.character_frequencies, letters.CODE_POINT_TOTALS_SQL),
    (letters.seed_uniformity, letters.LETTER_EVENNESS_SQL),
    (letters.random_letters, letters.MD5_DERIVED_LETTERS_SQL),
    (user_steps.user_flat_map, user_steps.H_POSITIONS_SQL),
    (user_steps.user_map_filter, user_steps.H_PER_TARGET_ROW_SQL),
    (user_steps.user_step_quarantine, user_steps.COUNTS_OR_ERRORS_SQL),
    (selecting.project, selecting.SECOND_COLUMN_SQL),
    (selecting.filter_key_range, selecting.ROWS_IN_LOADED_SPAN_SQL),
    (selecting.filter_above, selecting.ROWS_WITH_POSITIVE_IDS_SQL),
    (selecting.filter_positive, selecting.NAMES_WITH_H_SQL),
    (selecting.named_records, selecting.ROWS_AS_RECORDS_SQL),
    (selecting.row_count, selecting.ROWS_PER_TABLE_SQL),
    (profiling.key_bounds, profiling.KEY_BOUNDS_SQL),
    (profiling.key_range_profile, profiling.ROWS_PER_KEY_RANGE_SQL),
    (profiling.key_gaps, profiling.ID_GAPS_SQL),
    (profiling.balanced_key_ranges, profiling.EQUAL_COUNT_RANGES_SQL),
    (profiling.split_ranges_until_fit, profiling.HALVED_RANGES_SQL),
    (profiling.range_request_totals, profiling.TOTALS_PER_REQUEST_SQL),
    (profiling.column_profile, profiling.COLUMN_STATS_SQL),
    (verifying.reconcile_rows, verifying.FINDINGS_PER_ID_SQL),
    (verifying.reconcile_ranges, verifying.MISMATCHED_ROWS_PER_RANGE_SQL),
    (verifying.lost_and_repeated_runs, verifying.COPY_COUNT_RUNS_SQL),
    (verifying.backfill_missing_rows, verifying.TARGET_PLUS_MISSING_ROWS_SQL),
    (verifying.reload_key_ranges, verifying.TARGET_WITH_RELOADED_RANGES_SQL),
    (verifying.repair_drifted_ranges, verifying.SOURCE_PLUS_NULL_KEY_TARGET_ROWS_SQL),
    (verifying.dangling_foreign_keys, verifying.ORPHANED_NAME_IDS_SQL),
    (verifying.dedupe_target, verifying.DISTINCT_TARGET_ROWS_SQL),
    (verifying.mirror_target, verifying.MINIMAL_ROW_DIFF_SQL),
    (changes.update_by_key, changes.UPDATED_TARGET_SQL),
    (changes.delete_by_key, changes.TARGET_WITHOUT_DELETED_IDS_SQL),
    (changes.upsert_by_key, changes.UPSERTED_SOURCE_SQL),
    (changes.apply_changes, changes.REPLAYED_SOURCE_SQL),
    (changes.name_history, changes.NAME_VERSIONS_SQL),
]
parametrize_queries = pytest.mark.parametrize(
    "query, sql", QUERY_CASES, ids=[case[0].__name__ for case in QUERY_CASES]
)


@parametrize_queries
def test_matches_sql_on_sample_tables(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


@parametrize_queries
def test_matches_sql_on_edge_case_tables_without_broadcast_joins(
    spark, awkward_dir, large_tables, query, sql
):
    assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir)


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, empty_dir, query, sql):
    assert_matches_sql(query(spark, empty_dir), sql, empty_dir)
