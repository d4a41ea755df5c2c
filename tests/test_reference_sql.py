"""Every job with reference SQL returns exactly what DuckDB computes over the same tables."""

import pytest

from helpers import duck, rows_of, sql_rows
from tessera.plans import cases, corpus, graph, messages, people, ratings, samples, streams

BATCH_JOBS = {
    cases: ["case_report_ingest", "province_level_table", "top_provinces_by_confirmed", "top_cities_per_province",
            "national_rate_report", "city_change_report", "city_growth_top10", "city_change_with_listed",
            "case_measure_vectors", "case_daily_new_cases", "province_recovery_ranking", "province_city_reconciliation"],
    corpus: ["word_count", "word_count_top3", "word_count_letters_saved", "word_pair_count", "keyword_counts",
             "vocabulary_difference", "shared_vocabulary", "corpus_comparison_report", "letter_s_count",
             "word_count_sequence_file", "unknown_words", "line_search"],
    people: ["people_json_unpack", "people_under_20", "people_field_counts", "people_age_rank", "people_age_total",
             "people_by_age_band", "student_total_by_name", "course_average_score", "scores_by_student",
             "course_allowlist_scores", "course_index", "course_word_score_totals", "exam_course_rank", "student_profiles"],
    graph: ["graph_vertices", "graph_triplets", "graph_size", "graph_degrees", "graph_max_degree", "graph_degree_distribution",
            "graph_vertex_filter", "graph_heavy_edges", "graph_descending_edge_count", "graph_reverse",
            "graph_subgraph_age30", "graph_components", "graph_components_masked", "graph_older_followers_age",
            "graph_edge_descriptions", "graph_age_shift", "graph_edge_layout", "graph_edge_rewrite", "follow_suggestions"],
    samples: ["sparse_to_dense", "slot_slice", "categorical_slots", "feature_summary", "feature_summary_weighted"],
    ratings: ["rating_parse", "similar_movies"],
    messages: ["message_tokens", "message_stop_words", "message_tf_idf"],
}
STREAM_JOBS = ["case_file_stream", "case_stream_first_of_month", "stream_batch_word_count", "stream_batch_word_files",
               "stream_allowlist_word_count", "stream_line_frequency", "stream_running_word_count",
               "stream_word_state_by_batch", "stream_sliding_line_count", "stream_sliding_word_count",
               "stream_tumbling_word_count", "stream_watermark_word_count", "stream_token_events",
               "stream_line_csv_archive", "stream_word_sessions", "region_current_figures", "stream_trending_words"]

CASES = [(m, n) for m, names in BATCH_JOBS.items() for n in names] + [(streams, n) for n in STREAM_JOBS]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_reference_sql(spark, small, module, name):
    got = rows_of(getattr(module, name)(spark, small))
    want = sql_rows(duck(small), getattr(module, name.upper() + "_SQL"))
    assert got == want


ODD_JOBS = [(cases, "city_change_with_listed"), (cases, "province_recovery_ranking"), (cases, "province_city_reconciliation"), (ratings, "similar_movies"), (cases, "national_rate_report"), (cases, "top_cities_per_province"),
            (corpus, "word_pair_count"), (corpus, "unknown_words"), (corpus, "line_search"), (people, "student_profiles"), (people, "people_age_rank"), (people, "scores_by_student"), (people, "exam_course_rank"),
            (graph, "graph_components"), (graph, "follow_suggestions"), (graph, "graph_degrees"), (messages, "message_tf_idf"),
            (streams, "stream_word_state_by_batch"), (streams, "stream_word_sessions"), (streams, "region_current_figures"), (streams, "stream_trending_words")]


@pytest.mark.parametrize("module,name", ODD_JOBS, ids=[n for _, n in ODD_JOBS])
def test_odd_rows_match_reference_sql(spark, odd, module, name):
    got = rows_of(getattr(module, name)(spark, odd))
    want = sql_rows(duck(odd), getattr(module, name.upper() + "_SQL"))
    assert got == want
