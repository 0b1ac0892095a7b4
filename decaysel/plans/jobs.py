"""Ready-to-run jobs over a folder of input tables.

Every function here takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``corpus_lines.parquet``, ``phrase_lines.parquet``, ``testset_lines.parquet``,
``selection_requests.parquet`` and, for the monolingual jobs,
``documents.parquet`` and ``benchmark.parquet``.  Each job fixes the
settings of one standard task (which corpus stem, direction, test set, N)
and returns a DataFrame; jobs that must also write files write them under
the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decaysel.functions.text import DEFAULT_STOP_PHRASES
from decaysel.operators.corpus import (
    corpus_stats,
    duplicate_pairs,
    orient,
    pair_side_files,
    pair_sizes,
    token_index,
    word_counts,
)
from decaysel.operators.features import feature_file_features, rejected_lines, text_ngrams
from decaysel.operators.matching import (
    feature_hit_counts,
    match_phrase_pairs,
    match_phrases,
    token_index_search,
)
from decaysel.operators.scoring import (
    feature_positions,
    normalized_lengths,
    sentence_scores,
    with_exponent,
    with_norm_len,
)
from decaysel.operators import greedy, sketches, translation
from decaysel.operators.joins import bounded_broadcast, spread, text_tasks
from decaysel.operators.selection import decay_plan, fetch_pairs, some_pairs
from decaysel.plans import deliveries, incremental, index_lookup, maintained, prepare, reports, requests, select, vocabulary
from decaysel.plans.storage import fresh_dir, materialize
from decaysel.streaming import jobs as streams
from decaysel.sources.documents import document_lines_corpus, documents_corpus, item_features, item_ngrams
from decaysel.sources.files import read_text_in_order, write_phrase_pairs, write_phrases
from decaysel.sources.lines import (
    CORPUS_LINES_SCHEMA,
    PHRASE_LINES_SCHEMA,
    current_lines,
    lines_as_of,
    read_corpus_lines,
    read_phrase_lines,
    read_testset_lines,
    testset_file,
)

# Standard settings of the jobs below.
STEM = "crawl/bulk"
SRC_TAG, TRG_TAG = "en", "es"
SRC_FILE, TRG_FILE = f"{STEM}.{SRC_TAG}", f"{STEM}.{TRG_TAG}"
TESTSET = "testsets/legal-01.en"
FEATURE_FILE = "phrases/p000/table-000.en-es"
N = 1000
MAX_ORDER = 3
BASE = 0.5


def _t(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_corpus_lines(spark, _t(tables_dir, "corpus_lines"))


def phrase_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_phrase_lines(spark, _t(tables_dir, "phrase_lines"))


def testset_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_testset_lines(spark, _t(tables_dir, "testset_lines"))


def _corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return select.oriented_corpus(corpus_lines(spark, tables_dir), STEM, SRC_TAG, TRG_TAG)


def _features(spark: SparkSession, tables_dir: str, path: str = TESTSET, max_order: int = MAX_ORDER) -> DataFrame:
    return select.testset_features(testset_lines(spark, tables_dir), path, max_order)


def _phrases(spark: SparkSession, tables_dir: str, path: str = TESTSET) -> DataFrame:
    """Feature phrases F of a test set with their order."""
    grams = select.testset_phrases(testset_lines(spark, tables_dir), path, MAX_ORDER)
    return grams.where(~F.col("phrase").isin(*DEFAULT_STOP_PHRASES)).select("phrase", "ngram_order")


def _matches(spark: SparkSession, tables_dir: str, tasks: int | None = None) -> DataFrame:
    phrases = _phrases(spark, tables_dir)
    return match_phrases(_corpus(spark, tables_dir), phrases, tasks=tasks)


def _capped_matches(spark: SparkSession, tables_dir: str, limit: int) -> DataFrame:
    """The first ``limit`` matches of each phrase with their place."""
    corpus = _corpus(spark, tables_dir)
    tasks = text_tasks(corpus, ["src"])
    part = None
    if tasks > spark.sparkContext.defaultParallelism:
        part = with_norm_len(match_phrases(some_pairs(corpus, ["id"]), _phrases(spark, tables_dir)))
    normed = with_norm_len(_matches(spark, tables_dir, tasks))
    return feature_positions(normed, ["phrase"], limit=limit, tasks=tasks, part=part)


# --- preparation -----------------------------------------------------------


def prepare_corpus_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepares crawl/bulk (en, es) into a fresh folder; returns the stored pairs."""
    out = fresh_dir(spark, "prepared")
    pairs = prepare.prepare_corpus(corpus_lines(spark, tables_dir), SRC_FILE, TRG_FILE, out)
    return pairs.select(*prepare.PAIR_COLS)


def reload_prepared_corpus_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores a preparation, then reads its pairs back."""
    out = fresh_dir(spark, "prepared")
    tables = prepare.prepared_tables(corpus_lines(spark, tables_dir), SRC_FILE, TRG_FILE)
    prepare.write_prepared(tables, out)
    return prepare.read_prepared(spark, out).select(*prepare.PAIR_COLS)


def prepare_all_corpora_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of all stems with two sides; the stems that lack one are stored beside them."""
    folder = fresh_dir(spark, "all-corpora")
    stored, one_sided = prepare.prepare_all_corpora(corpus_lines(spark, tables_dir), folder)
    one_sided.write.parquet(f"{folder}-one-sided")
    return stored


def incremental_prepare_corpus_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the incremental preparation three times over growing deliveries."""
    lines = corpus_lines(spark, tables_dir)
    state = fresh_dir(spark, "incremental")
    cuts = ["2026-03-01 00:00:00", "2026-05-01 00:00:00"]
    result = None
    for cut in [*cuts, None]:
        seen_so_far = lines if cut is None else lines.where(F.col("ingested_at") <= F.lit(cut).cast("timestamp"))
        result = incremental.incremental_prepare(spark, seen_so_far, state, SRC_FILE, TRG_FILE)
    return result


def pair_side_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pair_side_files(corpus_lines(spark, tables_dir), SRC_FILE, TRG_FILE)


def pair_sizes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pair_sizes(pair_side_files(corpus_lines(spark, tables_dir), SRC_FILE, TRG_FILE))


def orient_corpus_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = prepare.prepared_tables(corpus_lines(spark, tables_dir), SRC_FILE, TRG_FILE)["pairs"]
    return orient(stored, "es", "en").select("id", "src", "trg", "size")


def token_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = pair_side_files(corpus_lines(spark, tables_dir), SRC_FILE, TRG_FILE)
    stored = fresh_dir(spark, "token-index")
    # A common token spreads over several files.
    order = ["token", "side", "id", "pos"]
    token_index(pairs).repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(stored)
    return spark.read.parquet(stored)


def word_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = current_lines(corpus_lines(spark, tables_dir), with_versions=False)
    return word_counts(current, [SRC_FILE, TRG_FILE])


def corpus_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus_stats(corpus_lines(spark, tables_dir), SRC_FILE, TRG_FILE)


def duplicate_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_pairs(pair_side_files(corpus_lines(spark, tables_dir), SRC_FILE, TRG_FILE))


# --- deliveries ------------------------------------------------------------


def merge_line_deliveries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges all deliveries in three batches, then one batch again (a no-op)."""
    lines = corpus_lines(spark, tables_dir)
    table = fresh_dir(spark, "current-lines")
    batches = deliveries.delivery_batches(lines, ["2026-03-01 00:00:00", "2026-05-01 00:00:00"])
    for batch in [batches[1], batches[0], batches[2], batches[1]]:
        deliveries.merge_deliveries(spark, table, batch)
    return deliveries.read_current_lines(spark, table)


def corpus_lines_as_of_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines_as_of(corpus_lines(spark, tables_dir), "2026-04-01 00:00:00+00:00")


def corrected_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.corrected_lines(corpus_lines(spark, tables_dir))


def corpus_stems_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.corpus_stems(corpus_lines(spark, tables_dir))


def line_count_mismatches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.line_count_mismatches(corpus_lines(spark, tables_dir))


def corpus_line_anomalies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.corpus_line_anomalies(current_lines(corpus_lines(spark, tables_dir), with_versions=False))


def tokenize_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.tokenize_lines(current_lines(corpus_lines(spark, tables_dir), with_versions=False))


def word_counts_by_language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.token_frequencies(current_lines(corpus_lines(spark, tables_dir), with_versions=False))


# --- features --------------------------------------------------------------


def testset_ngrams_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = testset_file(testset_lines(spark, tables_dir), "testsets/mixed-01.en")
    return text_ngrams(lines, "text", MAX_ORDER, keep=["line_no"])


def testset_to_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the test set's n-grams as a feature file and returns the phrases."""
    grams = select.testset_phrases(testset_lines(spark, tables_dir), TESTSET, MAX_ORDER)
    grams = materialize(grams)
    write_phrases(grams, fresh_dir(spark, "features"))
    return grams.select("phrase", "ngram_order", "occurrences")


def export_feature_file_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    grams = select.testset_phrases(testset_lines(spark, tables_dir), TESTSET, MAX_ORDER)
    out = fresh_dir(spark, "features")
    write_phrases(grams, out)
    return spark.read.text(out).select(F.col("value").alias("line"))


def testset_phrase_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the phrase-table entries whose source phrase occurs in a test set, and reads them back."""
    table = phrase_lines(spark, tables_dir).where(F.col("file_path").endswith(f".{SRC_TAG}-{TRG_TAG}"))
    entries = feature_file_features(table).where("trg_phrase <> ''")
    tests = testset_file(testset_lines(spark, tables_dir), "testsets/it-01.en")
    tests = tests.select(F.col("line_no").alias("id"), F.col("text").alias("src"))
    found = match_phrases(tests, entries.select(F.col("src_phrase").alias("phrase")), carry=())
    out = fresh_dir(spark, "phrase-pairs")
    write_phrase_pairs(entries.join(found.select(F.col("phrase").alias("src_phrase")), "src_phrase", "left_semi"), out)
    written = spark.read.text(out, lineSep="\n").withColumnRenamed("value", "line")
    return feature_file_features(written)


def read_feature_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return select.file_features(phrase_lines(spark, tables_dir), FEATURE_FILE)


def rejected_feature_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejected_lines(phrase_lines(spark, tables_dir).dropDuplicates(["file_path", "line_no"]))


def feature_file_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.feature_file_stats(phrase_lines(spark, tables_dir))


def phrase_table_fanout_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.phrase_table_fanout(select.file_features(phrase_lines(spark, tables_dir), FEATURE_FILE))


def testset_oov_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = corpus_lines(spark, tables_dir)
    current = current_lines(lines.where(F.col("file_path") == F.lit(SRC_FILE)), with_versions=False)
    tests = testset_file(testset_lines(spark, tables_dir), "testsets/news-01.en")
    return reports.testset_oov_words(tests, current)


def testset_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = corpus_lines(spark, tables_dir)
    current = current_lines(lines.where(F.col("file_path") == F.lit(SRC_FILE)), with_versions=False)
    return reports.testset_coverage(testset_lines(spark, tables_dir), current)


# --- matching and scoring stages -------------------------------------------


def phrase_matches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _matches(spark, tables_dir).select("phrase", "id", "freq", "src_tokens")


def phrase_pair_matches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    feats = select.file_features(phrase_lines(spark, tables_dir), FEATURE_FILE)
    m = match_phrase_pairs(_corpus(spark, tables_dir), feats)
    return m.select("src_phrase", "trg_phrase", "id", "freq")


def index_phrase_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the token index, then answers the phrase-pair lookups from it alone."""
    out = fresh_dir(spark, "prepared")
    tables = prepare.prepared_tables(corpus_lines(spark, tables_dir), SRC_FILE, TRG_FILE)
    prepare.write_prepared(tables, out)
    index = prepare.read_prepared(spark, out, "token_index")
    feats = select.file_features(phrase_lines(spark, tables_dir), FEATURE_FILE)
    return token_index_search(index, feats)


def token_index_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Looks up the three-word phrases of a test set in the stored token index, from their rarest word on."""
    out = fresh_dir(spark, "prepared")
    prepare.prepare_corpus(corpus_lines(spark, tables_dir), SRC_FILE, TRG_FILE, out)
    index_lookup.write_directory(spark, out)
    phrases = select.testset_phrases(testset_lines(spark, tables_dir), "testsets/medical-01.en", MAX_ORDER)
    return index_lookup.find_pairs(spark, out, phrases.where("ngram_order = 3"))


def feature_hit_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_hit_counts(_phrases(spark, tables_dir), _matches(spark, tables_dir), ["phrase"])


def unmatched_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    hits = feature_hit_counts_job(spark, tables_dir)
    return hits.where(F.col("hits") == 0).select("phrase", "ngram_order")


def hottest_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    hits = feature_hit_counts_job(spark, tables_dir)
    pairs = _corpus(spark, tables_dir).agg(F.count(F.lit(1)).alias("pairs"))
    return reports.hottest_features(hits, pairs, 100)


def candidate_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalized_lengths(_matches(spark, tables_dir)).select("id", "size")


def normalized_lengths_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalized_lengths(_matches(spark, tables_dir)).select("id", "size", "k", "norm_len")


def feature_positions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    normed = with_norm_len(_matches(spark, tables_dir))
    return feature_positions(normed, ["phrase"]).select("phrase", "id", "norm_len", "pos")


def top_per_feature_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _capped_matches(spark, tables_dir, 100).select("phrase", "id", "norm_len", "pos")


def decay_exponents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = _capped_matches(spark, tables_dir, N)
    return with_exponent(kept, BASE).select("phrase", "id", "pos", "exponent")


def all_pair_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = _capped_matches(spark, tables_dir, N)
    return sentence_scores(kept, base=BASE).select("id", "k", "norm_len", "score")


# --- selections ------------------------------------------------------------


def select_by_testset_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return select.select_by_testset(
        corpus_lines(spark, tables_dir), testset_lines(spark, tables_dir), STEM, SRC_TAG, TRG_TAG, TESTSET,
        n=N, output_path=fresh_dir(spark, "selection"),
    )


def select_by_feature_file_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return select.select_by_feature_file(
        corpus_lines(spark, tables_dir), phrase_lines(spark, tables_dir), STEM, SRC_TAG, TRG_TAG, FEATURE_FILE,
        n=N, output_path=fresh_dir(spark, "selection"),
    )


def export_selection_file_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = fresh_dir(spark, "selection")
    select.select_by_testset(
        corpus_lines(spark, tables_dir), testset_lines(spark, tables_dir), STEM, SRC_TAG, TRG_TAG, TESTSET,
        n=N, output_path=out,
    )
    return read_text_in_order(spark, out)


def select_reverse_direction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return select.select_by_testset(
        corpus_lines(spark, tables_dir), testset_lines(spark, tables_dir), STEM, "es", "en", "testsets/news-02.es",
        n=N,
    )


def select_with_feature_cap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return select.select_by_testset(
        corpus_lines(spark, tables_dir), testset_lines(spark, tables_dir), STEM, SRC_TAG, TRG_TAG, TESTSET,
        n=N, per_feature_limit=50,
    )


def select_relevance_ties_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return select.select_by_testset(
        corpus_lines(spark, tables_dir), testset_lines(spark, tables_dir), STEM, SRC_TAG, TRG_TAG, TESTSET,
        n=N, tie_break="relevance",
    )


def select_with_custom_stop_list_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return select.select_by_testset(
        corpus_lines(spark, tables_dir), testset_lines(spark, tables_dir), STEM, SRC_TAG, TRG_TAG, TESTSET,
        n=N, stop=(".", ",", "?", "!", '"'),
    )


def select_shipped_setting_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return select.select_by_testset(
        corpus_lines(spark, tables_dir), testset_lines(spark, tables_dir), STEM, SRC_TAG, TRG_TAG,
        "testsets/it-01.en", n=100_000, output_path=fresh_dir(spark, "selection"),
    )


def select_mixed_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return select.select_mixed(
        corpus_lines(spark, tables_dir), testset_lines(spark, tables_dir), phrase_lines(spark, tables_dir),
        STEM, SRC_TAG, TRG_TAG, "testsets/mixed-01.en", FEATURE_FILE, n=N,
    )


def select_decay_base_sweep_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return select.decay_base_sweep(_corpus(spark, tables_dir), _features(spark, tables_dir), 500, [0.25, 0.5, 0.75])


def select_order_sweep_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return select.order_sweep(_corpus(spark, tables_dir), testset_lines(spark, tables_dir), TESTSET, 500, [1, 2, 3, 4])


def selection_feature_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    selection = select_by_testset_job(spark, tables_dir)
    hits = feature_hit_counts(_phrases(spark, tables_dir), _matches(spark, tables_dir), ["phrase"])
    return reports.selection_feature_coverage(hits, _matches(spark, tables_dir), selection, N)


def selection_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    selection = select_by_testset_job(spark, tables_dir)
    sizes = _corpus(spark, tables_dir).select("id", "size")
    return reports.selection_summary(selection, sizes, _phrases(spark, tables_dir), _matches(spark, tables_dir), N)


def selection_overlap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines, tests = corpus_lines(spark, tables_dir), testset_lines(spark, tables_dir)
    a = select.select_by_testset(lines, tests, STEM, SRC_TAG, TRG_TAG, TESTSET, n=N)
    b = select.select_by_testset(lines, tests, STEM, SRC_TAG, TRG_TAG, "testsets/it-01.en", n=N)
    return reports.selection_overlap(a, b)


def selection_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs to add, remove or replace in the selection made before the deliveries since April 2026."""
    lines, tests = corpus_lines(spark, tables_dir), testset_lines(spark, tables_dir)
    then = lines.where(F.col("ingested_at") <= F.lit("2026-04-01 00:00:00+00:00").cast("timestamp"))
    new = select.select_by_testset(lines, tests, STEM, SRC_TAG, TRG_TAG, TESTSET, n=N)
    sides = then.where(F.col("file_path").isin(SRC_FILE, TRG_FILE)).select("file_path").distinct().count()
    # Nothing could be selected while a side had not been delivered.
    old = select.select_by_testset(then, tests, STEM, SRC_TAG, TRG_TAG, TESTSET, n=N) if sides == 2 else new.where("false")
    return reports.selection_changes(old, new)


def selection_coverage_curve_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How coverage and text volume grow with each pair of the selection of 100,000."""
    n = 100_000
    plan = decay_plan(_corpus(spark, tables_dir), _features(spark, tables_dir, "testsets/it-01.en"), n, store_matches=True)
    return reports.selection_coverage_curve(plan.scores, plan.matches, ["src_phrase", "trg_phrase"], n)


def maintain_selection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keeps the standard selection current month by month; returns what each month changes."""
    feats = materialize(_features(spark, tables_dir))
    state = fresh_dir(spark, "maintained-selection")
    return maintained.monthly_updates(spark, state, corpus_lines(spark, tables_dir), feats, SRC_FILE, TRG_FILE, N)


def select_for_every_testset_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return select.select_for_every_testset(
        corpus_lines(spark, tables_dir), testset_lines(spark, tables_dir), STEM, (SRC_TAG, TRG_TAG), n=100
    )


def select_per_corpus_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    pool = prepare.pool_pairs(corpus_lines(spark, tables_dir), SRC_TAG, TRG_TAG)
    feats = _features(spark, tables_dir)
    plan = decay_plan(pool, feats, 100, ids=["stem", "id"], pools=["stem"])
    out = fetch_pairs(plan.top, pool, ids=["stem", "id"], max_rows=10_000_000)
    return out.select("stem", "rank", "id", "src", "trg", "score")


def select_from_all_corpora_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    pool = prepare.pool_pairs(corpus_lines(spark, tables_dir), SRC_TAG, TRG_TAG)
    feats = _features(spark, tables_dir)
    plan = decay_plan(pool, feats, N, ids=["stem", "id"])
    out = fetch_pairs(plan.top, pool, ids=["stem", "id"], max_rows=N)
    return out.select("rank", "stem", "id", "src", "trg", "score")


# --- monolingual selections on documents -----------------------------------


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(_t(tables_dir, "documents"))


def _benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(_t(tables_dir, "benchmark"))


def select_documents_for_benchmark_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    corpus = documents_corpus(_documents(spark, tables_dir))
    plan = decay_plan(corpus, item_features(_benchmark(spark, tables_dir)), 100)
    return plan.top.select("rank", "id", "size", "k", "score")


def select_documents_by_language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    corpus = documents_corpus(_documents(spark, tables_dir), keep=("lang",))
    plan = decay_plan(corpus, item_features(_benchmark(spark, tables_dir)), 20, ids=["lang", "id"], pools=["lang"])
    return plan.top.select("lang", "rank", "id", "k", "score")


def select_document_lines_for_benchmark_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    corpus = document_lines_corpus(_documents(spark, tables_dir))
    # Ids of lines are not unique where a document has more lines than its range of ids.
    plan = decay_plan(corpus, item_features(_benchmark(spark, tables_dir)), 100, ids=["id", "doc_id"])
    return plan.top.select("rank", "id", "doc_id", "size", "k", "score")


def benchmark_ngram_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_ngrams(_benchmark(spark, tables_dir), MAX_ORDER)


# --- selection requests ----------------------------------------------------


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(_t(tables_dir, "selection_requests"))


def _request_inputs(spark: SparkSession, tables_dir: str):
    return (
        _requests(spark, tables_dir),
        corpus_lines(spark, tables_dir),
        testset_lines(spark, tables_dir),
        phrase_lines(spark, tables_dir),
    )


def validate_selection_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All requests with their status; the rejected ones are also stored with their reason."""
    checked = materialize(requests.validate_requests(*_request_inputs(spark, tables_dir)).select(*requests.VALIDATION_COLS))
    checked.where("status = 'rejected'").write.parquet(fresh_dir(spark, "rejected-requests"))
    return checked


def run_selection_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.run_and_record(spark, *_request_inputs(spark, tables_dir), fresh_dir(spark, "requests"))


def resume_selection_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs all requests so that a restart over the same folder finishes only what is missing."""
    return requests.resume_requests(spark, *_request_inputs(spark, tables_dir), fresh_dir(spark, "requests"))


def selection_request_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.request_report(*_request_inputs(spark, tables_dir))


def run_one_request_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the earliest valid request on its own."""
    inputs = _request_inputs(spark, tables_dir)
    checked = requests.validate_requests(*inputs)
    first = (
        checked.where(F.col("status") == F.lit("ok"))
        .join(inputs[0].select("request_id", "requested_at"), "request_id")
        .orderBy("requested_at", "request_id")
        .select("request_id")
        .limit(1)
        .collect()
    )
    if not first:
        raise ValueError("no valid selection request")
    return requests.run_one_request(spark, first[0][0], *inputs, fresh_dir(spark, "selection"))


# --- streams ---------------------------------------------------------------


def _line_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streams.stream_source(spark, _t(tables_dir, "corpus_lines"), CORPUS_LINES_SCHEMA)


def stream_merge_line_deliveries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streams.stream_current_lines(spark, _line_stream(spark, tables_dir), fresh_dir(spark, "stream-lines"))


def stream_word_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streams.stream_token_counts(spark, _line_stream(spark, tables_dir), fresh_dir(spark, "stream-words"))


def stream_pair_assembly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streams.stream_pairs(
        spark, _line_stream(spark, tables_dir), fresh_dir(spark, "stream-pairs"), SRC_FILE, TRG_FILE
    )


def stream_feature_hit_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    phrases = materialize(_phrases(spark, tables_dir))
    return streams.stream_hit_counts(
        spark, _line_stream(spark, tables_dir), fresh_dir(spark, "stream-hits"), SRC_FILE, TRG_FILE, phrases
    )


def stream_select_by_testset_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    feats = materialize(_features(spark, tables_dir))
    return streams.stream_selection(
        spark,
        _line_stream(spark, tables_dir),
        fresh_dir(spark, "stream-selection"),
        SRC_FILE,
        TRG_FILE,
        lambda pairs: select.select_pairs(pairs, feats, N),
    )


def stream_corpus_stems_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streams.stream_stems(spark, _line_stream(spark, tables_dir), fresh_dir(spark, "stream-stems"))


def stream_feature_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    source = streams.stream_source(spark, _t(tables_dir, "phrase_lines"), PHRASE_LINES_SCHEMA)
    features, _ = streams.stream_feature_lines(spark, source, fresh_dir(spark, "stream-features"))
    return features


# --- estimates and greedy decay --------------------------------------------


def approx_distinct_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = current_lines(corpus_lines(spark, tables_dir), with_versions=False)
    return sketches.approx_distinct_tokens(current)


def approx_frequent_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = current_lines(corpus_lines(spark, tables_dir), with_versions=False)
    return sketches.frequent_tokens(current, support=0.001, error=0.0005)


def approx_feature_hit_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_hit_counts(_corpus(spark, tables_dir), _phrases(spark, tables_dir))


def greedy_decay_selection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    corpus = _corpus(spark, tables_dir)
    matches = materialize(_matches(spark, tables_dir).select("phrase", "id", "size"))
    steps = greedy.greedy_selection(matches, 200, BASE)
    text = corpus.select("id", "src", "trg")
    return text.join(bounded_broadcast(steps, 200), "id").select("step", "id", "value", "src", "trg")


def select_from_prepared_corpus_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepares crawl/bulk once, then selects for the standard test set from the stored pairs."""
    out = fresh_dir(spark, "prepared")
    stored = prepare.prepare_corpus(corpus_lines(spark, tables_dir), SRC_FILE, TRG_FILE, out)
    return select.select_pairs(stored.select(*prepare.PAIR_COLS), _features(spark, tables_dir), N)


# --- between the two languages ----------------------------------------------


def vocabulary_growth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adds the deliveries month by month, then reads the growth from the stored sketches."""
    path = fresh_dir(spark, "vocabulary")
    lines = corpus_lines(spark, tables_dir).withColumn("month", vocabulary.utc_month("ingested_at"))
    for (month,) in sorted(lines.select("month").distinct().collect()):
        vocabulary.add_month(spark, path, lines.where(F.col("month") == month), month)
    return vocabulary.vocabulary_growth(spark, path)


def phrase_table_support_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts the pairs behind every en-es phrase-table entry; supported entries are written as a feature file."""
    tables = phrase_lines(spark, tables_dir).where(F.col("file_path").endswith(".en-es"))
    entries = feature_file_features(tables).where(F.col("trg_phrase") != "")
    corpus = materialize(prepare.pool_pairs(corpus_lines(spark, tables_dir), "en", "es"))
    support = materialize(translation.phrase_pair_support(corpus, entries, ["stem", "id"]))
    write_phrase_pairs(support.where("both_pairs > 0"), fresh_dir(spark, "supported-phrases"))
    return support


def learn_translation_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learns word translations from crawl/bulk and writes them as a feature file."""
    learned = materialize(translation.word_translations(_corpus(spark, tables_dir)))
    write_phrase_pairs(learned, fresh_dir(spark, "learned-pairs"))
    return learned


def translation_memory_matches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five stored pairs most like each line of a test set, over all en-es corpora."""
    lines = testset_file(testset_lines(spark, tables_dir), "testsets/it-01.en")
    corpus = materialize(prepare.pool_pairs(corpus_lines(spark, tables_dir), "en", "es"))
    best = materialize(translation.similar_sentences(lines, spread(corpus), ids=["stem", "id"]))
    found = fetch_pairs(best, corpus, ["stem", "id"], max_rows=best.count())
    return found.select("line_no", "rank", "stem", "id", "similarity", "src", "trg")
