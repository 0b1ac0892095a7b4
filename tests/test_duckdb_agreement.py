"""Every job with an exact definition equals its DuckDB statement at sf0.01."""

from __future__ import annotations

import pytest

from decaysel.plans import duckdb_sql as sql
from decaysel.plans import jobs

from compare import assert_same, duck

CASES = {
    "select_by_testset": (jobs.select_by_testset_job, sql.TESTSET_SELECTION_SQL),
    "select_from_prepared_corpus": (jobs.select_from_prepared_corpus_job, sql.TESTSET_SELECTION_SQL),
    "select_with_feature_cap": (jobs.select_with_feature_cap_job, sql.CAPPED_SELECTION_SQL),
    "select_reverse_direction": (jobs.select_reverse_direction_job, sql.REVERSE_SELECTION_SQL),
    "select_with_custom_stop_list": (jobs.select_with_custom_stop_list_job, sql.CUSTOM_STOP_SELECTION_SQL),
    "select_shipped_setting": (jobs.select_shipped_setting_job, sql.SHIPPED_SETTING_SELECTION_SQL),
    "select_relevance_ties": (jobs.select_relevance_ties_job, sql.RELEVANCE_TIES_SELECTION_SQL),
    "phrase_matches": (jobs.phrase_matches_job, sql.PHRASE_MATCHES_SQL),
    "feature_hit_counts": (jobs.feature_hit_counts_job, sql.FEATURE_HIT_COUNTS_SQL),
    "unmatched_features": (jobs.unmatched_features_job, sql.UNMATCHED_FEATURES_SQL),
    "hottest_features": (jobs.hottest_features_job, sql.HOTTEST_FEATURES_SQL),
    "candidate_pairs": (jobs.candidate_pairs_job, sql.CANDIDATE_PAIRS_SQL),
    "normalized_lengths": (jobs.normalized_lengths_job, sql.NORMALIZED_LENGTHS_SQL),
    "feature_positions": (jobs.feature_positions_job, sql.FEATURE_POSITIONS_SQL),
    "top_per_feature": (jobs.top_per_feature_job, sql.TOP_PER_FEATURE_SQL),
    "decay_exponents": (jobs.decay_exponents_job, sql.DECAY_EXPONENTS_SQL),
    "all_pair_scores": (jobs.all_pair_scores_job, sql.ALL_PAIR_SCORES_SQL),
    "select_documents_for_benchmark": (jobs.select_documents_for_benchmark_job, sql.DOCUMENT_SELECTION_SQL),
    "pair_side_files": (jobs.pair_side_files_job, sql.PAIRED_SIDE_FILES_SQL),
    "pair_sizes": (jobs.pair_sizes_job, sql.PAIR_SIZES_SQL),
    "prepare_corpus": (jobs.prepare_corpus_job, sql.PREPARED_PAIRS_SQL),
    "reload_prepared_corpus": (jobs.reload_prepared_corpus_job, sql.PREPARED_PAIRS_SQL),
    "incremental_prepare_corpus": (jobs.incremental_prepare_corpus_job, sql.PREPARED_PAIRS_SQL),
    "orient_corpus": (jobs.orient_corpus_job, sql.REVERSED_PAIRS_SQL),
    "word_counts": (jobs.word_counts_job, sql.WORD_COUNTS_SQL),
    "corpus_stats": (jobs.corpus_stats_job, sql.CORPUS_STATS_SQL),
    "duplicate_pairs": (jobs.duplicate_pairs_job, sql.DUPLICATE_PAIRS_SQL),
    "merge_line_deliveries": (jobs.merge_line_deliveries_job, sql.MERGED_LINES_SQL),
    "corpus_lines_as_of": (jobs.corpus_lines_as_of_job, sql.LINES_AS_OF_SQL),
    "corrected_lines": (jobs.corrected_lines_job, sql.CORRECTED_LINES_SQL),
    "corpus_stems": (jobs.corpus_stems_job, sql.CORPUS_STEMS_SQL),
    "line_count_mismatches": (jobs.line_count_mismatches_job, sql.LINE_COUNT_MISMATCHES_SQL),
    "read_feature_lines": (jobs.read_feature_lines_job, sql.FEATURE_FILE_FEATURES_SQL),
    "rejected_feature_lines": (jobs.rejected_feature_lines_job, sql.REJECTED_FEATURE_LINES_SQL),
    "feature_file_stats": (jobs.feature_file_stats_job, sql.FEATURE_FILE_STATS_SQL),
    "phrase_table_fanout": (jobs.phrase_table_fanout_job, sql.PHRASE_TABLE_FANOUT_SQL),
    "testset_to_features": (jobs.testset_to_features_job, sql.TESTSET_NGRAM_FEATURES_SQL),
    "testset_ngrams": (jobs.testset_ngrams_job, sql.TESTSET_NGRAMS_SQL),
    "benchmark_ngram_features": (jobs.benchmark_ngram_features_job, sql.BENCHMARK_NGRAMS_SQL),
    "word_counts_by_language": (jobs.word_counts_by_language_job, sql.WORD_COUNTS_BY_LANGUAGE_SQL),
    "corpus_line_anomalies": (jobs.corpus_line_anomalies_job, sql.CORPUS_LINE_ANOMALIES_SQL),
    "validate_selection_requests": (jobs.validate_selection_requests_job, sql.VALIDATED_REQUESTS_SQL),
    "select_by_feature_file": (jobs.select_by_feature_file_job, sql.FEATURE_FILE_SELECTION_SQL),
    "phrase_pair_matches": (jobs.phrase_pair_matches_job, sql.PHRASE_PAIR_MATCHES_SQL),
    "index_phrase_search": (jobs.index_phrase_search_job, sql.PHRASE_PAIR_MATCHES_SQL),
    "select_mixed_features": (jobs.select_mixed_features_job, sql.MIXED_SELECTION_SQL),
    "select_decay_base_sweep": (jobs.select_decay_base_sweep_job, sql.DECAY_BASE_SWEEP_SQL),
    "select_order_sweep": (jobs.select_order_sweep_job, sql.ORDER_SWEEP_SQL),
    "select_per_corpus": (jobs.select_per_corpus_job, sql.PER_CORPUS_SELECTION_SQL),
    "select_from_all_corpora": (jobs.select_from_all_corpora_job, sql.POOLED_SELECTION_SQL),
    "select_documents_by_language": (jobs.select_documents_by_language_job, sql.DOCUMENTS_BY_LANGUAGE_SQL),
    "select_document_lines_for_benchmark": (jobs.select_document_lines_for_benchmark_job, sql.DOCUMENT_LINES_SQL),
    "token_index": (jobs.token_index_job, sql.TOKEN_INDEX_SQL),
    "tokenize_lines": (jobs.tokenize_lines_job, sql.TOKENIZED_LINES_SQL),
    "testset_oov_words": (jobs.testset_oov_words_job, sql.TESTSET_OOV_SQL),
    "testset_coverage": (jobs.testset_coverage_job, sql.TESTSET_COVERAGE_SQL),
    "selection_summary": (jobs.selection_summary_job, sql.SELECTION_SUMMARY_SQL),
    "selection_feature_coverage": (jobs.selection_feature_coverage_job, sql.SELECTION_FEATURE_COVERAGE_SQL),
    "prepare_all_corpora": (jobs.prepare_all_corpora_job, sql.ALL_CORPORA_PAIRS_SQL),
    "export_feature_file": (jobs.export_feature_file_job, sql.EXPORTED_FEATURE_LINES_SQL),
    "selection_overlap": (jobs.selection_overlap_job, sql.SELECTION_OVERLAP_SQL),
    "select_for_every_testset": (jobs.select_for_every_testset_job, sql.EVERY_TESTSET_SELECTION_SQL),
    "stream_merge_line_deliveries": (jobs.stream_merge_line_deliveries_job, sql.MERGED_LINES_SQL),
    "stream_word_counts": (jobs.stream_word_counts_job, sql.WORD_COUNTS_BY_LANGUAGE_SQL),
    "stream_pair_assembly": (jobs.stream_pair_assembly_job, sql.PREPARED_PAIRS_SQL),
    "stream_feature_hit_counts": (jobs.stream_feature_hit_counts_job, sql.FEATURE_HIT_COUNTS_SQL),
    "stream_select_by_testset": (jobs.stream_select_by_testset_job, sql.TESTSET_SELECTION_SQL),
    "stream_corpus_stems": (jobs.stream_corpus_stems_job, sql.CORPUS_STEMS_SQL),
    "stream_feature_lines": (jobs.stream_feature_lines_job, sql.FEATURE_FIRST_LINES_SQL),
}


@pytest.fixture(scope="module")
def con(tables):
    return duck(tables)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_sql(spark, tables, con, name):
    job, statement = CASES[name]
    assert_same(job(spark, tables), con, statement)
