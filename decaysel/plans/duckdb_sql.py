"""The standard jobs of :mod:`decaysel.plans.jobs` restated as DuckDB SQL.

Each constant computes, independently of Spark, what one job returns, over
tables registered as views under their own names (``corpus_lines``,
``testset_lines``, ``phrase_lines``, ``selection_requests``, ``documents``,
``benchmark``).  The tests compare every job with its statement.  The SQL
follows the definitions directly: n-grams by list slicing, phrase matches
by joining all n-grams, positions by one unbounded window per feature.
"""

from __future__ import annotations

# Java white space as a regular-expression class for DuckDB (RE2): U+0009-U+000D,
# U+001C-U+001F, U+0020, U+1680, U+2000-U+2006, U+2008-U+200A, U+2028, U+2029,
# U+205F, U+3000.
TOKEN_RE = (
    r"[^\x{9}-\x{D}\x{1C}-\x{1F}\x{20}\x{1680}\x{2000}-\x{2006}"
    r"\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]+"
)


def _fields(x: str) -> str:
    return (
        f"(CASE WHEN {x} IS NULL THEN 0 WHEN rtrim({x}, ' ') = '' AND {x} <> '' THEN 0 "
        f"ELSE len(string_split(rtrim({x}, ' '), ' ')) END)"
    )


def _toks(x: str) -> str:
    return f"regexp_extract_all({x}, '{TOKEN_RE}')"


_CURRENT = """cur AS (
  SELECT file_path, line_no, text, ingested_at FROM corpus_lines
  QUALIFY row_number() OVER (PARTITION BY file_path, line_no ORDER BY ingested_at DESC) = 1
)"""


def _pairs(src: str, trg: str) -> str:
    return f"""pairs AS (
  SELECT s.line_no AS id, s.text AS src, t.text AS trg,
         {_fields('s.text')} + {_fields('t.text')} AS size
  FROM cur s JOIN cur t ON s.line_no = t.line_no
  WHERE s.file_path = '{src}' AND t.file_path = '{trg}'
)"""


def _testset_grams(path: str, max_order: int = 3) -> str:
    return f"""tlines AS (
  SELECT DISTINCT line_no, text FROM testset_lines WHERE file_path = '{path}'
),
ttok AS (SELECT line_no, {_toks('text')} AS t FROM tlines),
tgrams AS (
  SELECT line_no, n, i - 1 AS start, array_to_string(t[i:i + n - 1], ' ') AS phrase
  FROM (SELECT line_no, t, n, unnest(range(1, len(t) - n + 2)) AS i FROM ttok, range(1, {max_order} + 1) r(n))
)"""


def _stop_list(stop) -> str:
    return ", ".join("'" + s.replace("'", "''") + "'" for s in stop)


def _source_matches(max_order: int = 3) -> str:
    """Matches of ``feats(phrase)`` in ``pairs.src``."""
    return f"""ctok AS (SELECT id, size, {_toks('src')} AS t FROM pairs),
cgrams AS (
  SELECT id, size, len(t) AS src_tokens, array_to_string(t[i:i + n - 1], ' ') AS phrase
  FROM (SELECT id, size, t, n, unnest(range(1, len(t) - n + 2)) AS i FROM ctok, range(1, {max_order} + 1) r(n))
),
matches AS (
  SELECT phrase, id, count(*) AS freq, any_value(src_tokens) AS src_tokens, any_value(size) AS size
  FROM cgrams JOIN feats USING (phrase) GROUP BY phrase, id
)"""


def _scoring(cap, n, base: float = 0.5, order: str = "norm_len, id", key: str = "phrase") -> str:
    return f"""kk AS (SELECT id, count(*) AS k FROM matches GROUP BY id),
normed AS (SELECT m.*, kk.k, m.size::DOUBLE / kk.k AS norm_len FROM matches m JOIN kk USING (id)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) - 1 AS pos FROM normed),
kept AS (SELECT * FROM ranked WHERE pos < {cap}),
agg AS (
  SELECT id, any_value(k) AS k, any_value(size) AS size, any_value(norm_len) AS norm_len,
         list_sort(list(pos)) AS ps
  FROM kept GROUP BY id
),
sc AS (
  SELECT id, k, size, norm_len, ps[1] AS pmin,
         list_reduce(list_transform(ps, lambda p: pow({base}, p - ps[1])), lambda a, x: a + x) AS rel
  FROM agg
),
scored AS (
  SELECT id, k, size, norm_len,
         CASE WHEN (k::DOUBLE / size) * pow({base}, pmin) * rel >= 1e-300
              THEN ln((k::DOUBLE / size) * pow({base}, pmin) * rel)
              ELSE ln(k::DOUBLE / size) + pmin * ln({base}) + ln(rel) END AS score
  FROM sc
),
top AS (
  SELECT row_number() OVER (ORDER BY score DESC, id) AS rank, * FROM scored
  QUALIFY rank <= {n}
)"""


def _testset_selection(
    src: str, trg: str, testset: str, n: int, cap: int | None = None, stop=(".", ","),
    order: str = "norm_len, id",
) -> str:
    cap = n if cap is None else cap
    return f"""WITH {_CURRENT},
{_pairs(src, trg)},
{_testset_grams(testset)},
feats AS (SELECT DISTINCT phrase FROM tgrams WHERE phrase NOT IN ({_stop_list(stop)})),
{_source_matches()},
{_scoring(cap, n, order=order)}
SELECT top.rank::BIGINT AS rank, top.id, pairs.src, pairs.trg, top.score
FROM top JOIN pairs USING (id)"""


# The flagship: 1,000 pairs of crawl/bulk (en to es) for testsets/legal-01.en.
TESTSET_SELECTION_SQL = _testset_selection("crawl/bulk.en", "crawl/bulk.es", "testsets/legal-01.en", 1000)

# The same with a per-feature cap of 50.
CAPPED_SELECTION_SQL = _testset_selection("crawl/bulk.en", "crawl/bulk.es", "testsets/legal-01.en", 1000, cap=50)

# Spanish as source for testsets/news-02.es.
REVERSE_SELECTION_SQL = _testset_selection("crawl/bulk.es", "crawl/bulk.en", "testsets/news-02.es", 1000)

# With the stop list . , ? ! and the double quote.
CUSTOM_STOP_SELECTION_SQL = _testset_selection(
    "crawl/bulk.en", "crawl/bulk.es", "testsets/legal-01.en", 1000, stop=(".", ",", "?", "!", '"')
)

# N = 100,000 for testsets/it-01.en.
SHIPPED_SETTING_SELECTION_SQL = _testset_selection("crawl/bulk.en", "crawl/bulk.es", "testsets/it-01.en", 100_000)

# Equal normalised lengths ordered by freq / src_tokens, highest first.
RELEVANCE_TIES_SELECTION_SQL = _testset_selection(
    "crawl/bulk.en", "crawl/bulk.es", "testsets/legal-01.en", 1000,
    order="norm_len, freq::DOUBLE / src_tokens DESC, id",
)

_STAGES = f"""WITH {_CURRENT},
{_pairs('crawl/bulk.en', 'crawl/bulk.es')},
{_testset_grams('testsets/legal-01.en')},
fphr AS (SELECT phrase, max(n) AS ngram_order FROM tgrams WHERE phrase NOT IN ('.', ',') GROUP BY phrase),
feats AS (SELECT phrase FROM fphr),
{_source_matches()},
{_scoring(1000, 1000)}"""

PHRASE_MATCHES_SQL = _STAGES + "\nSELECT phrase, id, freq, src_tokens FROM matches"

FEATURE_HIT_COUNTS_SQL = _STAGES + """
SELECT f.phrase, f.ngram_order, coalesce(h.hits, 0) AS hits
FROM fphr f LEFT JOIN (SELECT phrase, count(*) AS hits FROM matches GROUP BY phrase) h USING (phrase)"""

UNMATCHED_FEATURES_SQL = _STAGES + """
SELECT phrase, ngram_order FROM fphr WHERE phrase NOT IN (SELECT phrase FROM matches)"""

HOTTEST_FEATURES_SQL = _STAGES + """,
hits AS (
  SELECT f.phrase, coalesce(h.hits, 0) AS hits
  FROM fphr f LEFT JOIN (SELECT phrase, count(*) AS hits FROM matches GROUP BY phrase) h USING (phrase)
)
SELECT row_number() OVER (ORDER BY hits DESC, phrase) AS rank, phrase, hits,
       hits::DOUBLE / (SELECT count(*) FROM pairs) AS share
FROM hits QUALIFY rank <= 100"""

CANDIDATE_PAIRS_SQL = _STAGES + "\nSELECT DISTINCT id, size FROM matches"

NORMALIZED_LENGTHS_SQL = _STAGES + "\nSELECT DISTINCT id, size, k, norm_len FROM normed"

FEATURE_POSITIONS_SQL = _STAGES + "\nSELECT phrase, id, norm_len, pos FROM ranked"

TOP_PER_FEATURE_SQL = _STAGES + "\nSELECT phrase, id, norm_len, pos FROM ranked WHERE pos < 100"

DECAY_EXPONENTS_SQL = _STAGES + "\nSELECT phrase, id, pos, pos - ln(norm_len) / ln(0.5) AS exponent FROM kept"

ALL_PAIR_SCORES_SQL = _STAGES + "\nSELECT id, k, norm_len, score FROM scored"

# The flagship on documents and benchmark items, whitespace collapsed.
DOCUMENT_SELECTION_SQL = f"""WITH
docs AS (SELECT doc_id AS id, {_toks('text')} AS t FROM documents),
pairs AS (SELECT id, t, coalesce(len(t), 0) AS size FROM docs),
btok AS (SELECT item_id, {_toks('text')} AS t FROM benchmark),
bgrams AS (
  SELECT array_to_string(t[i:i + n - 1], ' ') AS phrase
  FROM (SELECT t, n, unnest(range(1, len(t) - n + 2)) AS i FROM btok, range(1, 4) r(n))
),
feats AS (SELECT DISTINCT phrase FROM bgrams WHERE phrase NOT IN ('.', ',')),
cgrams AS (
  SELECT id, size, array_to_string(t[i:i + n - 1], ' ') AS phrase
  FROM (SELECT id, size, t, n, unnest(range(1, len(t) - n + 2)) AS i FROM pairs, range(1, 4) r(n))
),
matches AS (SELECT phrase, id, any_value(size) AS size FROM cgrams JOIN feats USING (phrase) GROUP BY phrase, id),
{_scoring(100, 100)}
SELECT rank::BIGINT AS rank, id, size::BIGINT AS size, k, score FROM top"""

PAIRED_SIDE_FILES_SQL = f"""WITH {_CURRENT}
SELECT s.line_no AS id, s.text AS src, t.text AS trg, 'en' AS src_lang, 'es' AS trg_lang
FROM cur s JOIN cur t ON s.line_no = t.line_no
WHERE s.file_path = 'crawl/bulk.en' AND t.file_path = 'crawl/bulk.es'"""

PAIR_SIZES_SQL = f"""WITH {_CURRENT}
SELECT s.line_no AS id, {_fields('s.text')}::BIGINT AS src_fields, {_fields('t.text')}::BIGINT AS trg_fields,
       ({_fields('s.text')} + {_fields('t.text')})::BIGINT AS size
FROM cur s JOIN cur t ON s.line_no = t.line_no
WHERE s.file_path = 'crawl/bulk.en' AND t.file_path = 'crawl/bulk.es'"""

PREPARED_PAIRS_SQL = f"""WITH {_CURRENT},
{_pairs('crawl/bulk.en', 'crawl/bulk.es')}
SELECT id, src, trg, size::BIGINT AS size FROM pairs"""

REVERSED_PAIRS_SQL = f"""WITH {_CURRENT},
{_pairs('crawl/bulk.es', 'crawl/bulk.en')}
SELECT id, src, trg, size::BIGINT AS size FROM pairs"""

WORD_COUNTS_SQL = f"""WITH {_CURRENT},
w AS (
  SELECT CASE file_path WHEN 'crawl/bulk.en' THEN 'en' ELSE 'es' END AS lang,
         unnest(CASE WHEN rtrim(text, ' ') = '' AND text <> '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(text, ' '), ' ') END) AS word
  FROM cur WHERE file_path IN ('crawl/bulk.en', 'crawl/bulk.es') AND text IS NOT NULL
)
SELECT lang, word, count(*) AS count FROM w GROUP BY lang, word"""

CORPUS_STATS_SQL = """WITH
s AS (SELECT DISTINCT line_no FROM corpus_lines WHERE file_path = 'crawl/bulk.en'),
t AS (SELECT DISTINCT line_no FROM corpus_lines WHERE file_path = 'crawl/bulk.es')
SELECT 'en' AS src_lang, 'es' AS trg_lang, (SELECT count(*) FROM s) AS num_lines,
       (SELECT count(*) FROM t) AS trg_lines, (SELECT count(*) FROM s JOIN t USING (line_no)) AS num_pairs"""

DUPLICATE_PAIRS_SQL = f"""WITH {_CURRENT},
{_pairs('crawl/bulk.en', 'crawl/bulk.es')}
SELECT src, trg, count(*) AS copies, min(id) AS min_id, max(id) AS max_id
FROM pairs GROUP BY src, trg HAVING count(*) >= 2"""

MERGED_LINES_SQL = f"""WITH {_CURRENT},
v AS (SELECT file_path, line_no, count(DISTINCT ingested_at) AS versions FROM corpus_lines GROUP BY ALL)
SELECT cur.file_path, cur.line_no, cur.text, cur.ingested_at AT TIME ZONE 'UTC' AS ingested_at, v.versions
FROM cur JOIN v USING (file_path, line_no)"""

LINES_AS_OF_SQL = """SELECT file_path, line_no, text, ingested_at AT TIME ZONE 'UTC' AS ingested_at FROM corpus_lines
WHERE ingested_at <= TIMESTAMPTZ '2026-04-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY file_path, line_no ORDER BY ingested_at DESC) = 1"""

CORRECTED_LINES_SQL = """WITH g AS (
  SELECT file_path, line_no,
         count(DISTINCT coalesce('s:' || text, 'null')) AS texts,
         count(DISTINCT ingested_at) AS versions,
         min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
  FROM corpus_lines GROUP BY file_path, line_no
),
firsts AS (
  SELECT file_path, line_no, text AS first_text FROM corpus_lines
  QUALIFY row_number() OVER (PARTITION BY file_path, line_no ORDER BY ingested_at) = 1
),
lasts AS (
  SELECT file_path, line_no, text AS last_text FROM corpus_lines
  QUALIFY row_number() OVER (PARTITION BY file_path, line_no ORDER BY ingested_at DESC) = 1
)
SELECT g.file_path, g.line_no, first_text, last_text,
       first_ingested AT TIME ZONE 'UTC' AS first_ingested, last_ingested AT TIME ZONE 'UTC' AS last_ingested, versions
FROM g JOIN firsts USING (file_path, line_no) JOIN lasts USING (file_path, line_no)
WHERE texts >= 2"""

CORPUS_STEMS_SQL = """WITH l AS (
  SELECT regexp_extract(file_path, '^(.*)\\.[^.]*$', 1) AS stem, regexp_extract(file_path, '\\.([^.]*)$', 1) AS tag,
         line_no, ingested_at
  FROM corpus_lines
),
f AS (
  SELECT stem, tag, count(DISTINCT line_no) AS lines, min(line_no) AS first_line, max(line_no) AS last_line,
         min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested, count(*) AS rows_delivered
  FROM l GROUP BY stem, tag
)
SELECT stem, tag, lines, first_line, last_line, first_ingested AT TIME ZONE 'UTC' AS first_ingested,
       last_ingested AT TIME ZONE 'UTC' AS last_ingested, rows_delivered, count(*) OVER (PARTITION BY stem) AS sides
FROM f"""

LINE_COUNT_MISMATCHES_SQL = """WITH l AS (
  SELECT DISTINCT regexp_extract(file_path, '^(.*)\\.[^.]*$', 1) AS stem,
         regexp_extract(file_path, '\\.([^.]*)$', 1) AS tag, line_no
  FROM corpus_lines
),
st AS (SELECT stem, min(tag) AS tag_a, max(tag) AS tag_b FROM (SELECT DISTINCT stem, tag FROM l) GROUP BY stem
       HAVING count(*) = 2),
c AS (
  SELECT st.stem, tag_a, tag_b,
         count(DISTINCT CASE WHEN tag = tag_a THEN line_no END) AS lines_a,
         count(DISTINCT CASE WHEN tag = tag_b THEN line_no END) AS lines_b
  FROM l JOIN st USING (stem) GROUP BY ALL
),
p AS (
  SELECT a.stem, count(*) AS paired FROM l a JOIN st USING (stem) JOIN l b
    ON a.stem = b.stem AND a.line_no = b.line_no AND a.tag = st.tag_a AND b.tag = st.tag_b
  GROUP BY a.stem
)
SELECT c.stem, tag_a, tag_b, lines_a, lines_b, coalesce(paired, 0) AS paired,
       lines_a - coalesce(paired, 0) AS dropped_a, lines_b - coalesce(paired, 0) AS dropped_b
FROM c LEFT JOIN p USING (stem)
WHERE lines_a + lines_b - 2 * coalesce(paired, 0) > 0"""

_PARSED = f"""p AS (
  SELECT file_path, line_no, line,
         array_to_string({_toks("string_split(line, '|||')[1]")}, ' ') AS src_phrase,
         coalesce(array_to_string({_toks("string_split(line, '|||')[2]")}, ' '), '') AS trg_phrase
  FROM (SELECT DISTINCT file_path, line_no, line FROM phrase_lines)
)"""

FEATURE_FILE_FEATURES_SQL = f"""WITH {_PARSED}
SELECT DISTINCT src_phrase, trg_phrase FROM p
WHERE file_path = 'phrases/p000/table-000.en-es' AND src_phrase <> '' AND src_phrase NOT IN ('.', ',')"""

REJECTED_FEATURE_LINES_SQL = f"""WITH {_PARSED}
SELECT file_path, line_no, line, CASE WHEN src_phrase = '' THEN 'no_source' ELSE 'stop' END AS reason
FROM p WHERE src_phrase = '' OR src_phrase IN ('.', ',')"""

FEATURE_FILE_STATS_SQL = f"""WITH {_PARSED},
ok AS (SELECT * FROM p WHERE src_phrase <> '' AND src_phrase NOT IN ('.', ',')),
f AS (
  SELECT file_path, count(*) AS features, count(*) FILTER (WHERE trg_phrase = '') AS source_only,
         max(len(string_split(src_phrase, ' '))) AS max_tokens
  FROM (SELECT DISTINCT file_path, src_phrase, trg_phrase FROM ok) GROUP BY file_path
),
a AS (SELECT file_path, count(*) AS accepted FROM ok GROUP BY file_path),
l AS (SELECT file_path, count(*) AS lines, count(*) FILTER (WHERE src_phrase = '' OR src_phrase IN ('.', ','))
      AS rejected FROM p GROUP BY file_path)
SELECT l.file_path, l.lines, coalesce(f.features, 0) AS features, coalesce(f.source_only, 0) AS source_only,
       l.rejected, coalesce(a.accepted, 0) - coalesce(f.features, 0) AS repeated, f.max_tokens
FROM l LEFT JOIN f USING (file_path) LEFT JOIN a USING (file_path)"""

PHRASE_TABLE_FANOUT_SQL = f"""WITH {_PARSED},
f AS (SELECT DISTINCT src_phrase, trg_phrase FROM p
      WHERE file_path = 'phrases/p000/table-000.en-es' AND src_phrase <> '' AND src_phrase NOT IN ('.', ','))
SELECT src_phrase, count(*) FILTER (WHERE trg_phrase <> '') AS targets, bool_or(trg_phrase = '') AS source_only
FROM f GROUP BY src_phrase"""

TESTSET_NGRAM_FEATURES_SQL = f"""WITH {_testset_grams('testsets/legal-01.en')}
SELECT phrase, max(n) AS ngram_order, count(*) AS occurrences FROM tgrams GROUP BY phrase"""

TESTSET_NGRAMS_SQL = f"""WITH {_testset_grams('testsets/mixed-01.en')}
SELECT line_no, n::BIGINT AS n, start::BIGINT AS start, phrase FROM tgrams"""

BENCHMARK_NGRAMS_SQL = f"""WITH
btok AS (SELECT item_id, {_toks('text')} AS t FROM benchmark),
g AS (
  SELECT item_id, n, array_to_string(t[i:i + n - 1], ' ') AS phrase
  FROM (SELECT item_id, t, n, unnest(range(1, len(t) - n + 2)) AS i FROM btok, range(1, 4) r(n))
)
SELECT phrase, max(n) AS ngram_order, count(DISTINCT item_id) AS items FROM g GROUP BY phrase"""

WORD_COUNTS_BY_LANGUAGE_SQL = f"""WITH {_CURRENT},
t AS (
  SELECT regexp_extract(file_path, '\\.([^.]*)$', 1) AS lang, file_path, line_no,
         unnest({_toks('text')}) AS token
  FROM cur
)
SELECT lang, token, count(*) AS occurrences, count(DISTINCT (file_path, line_no)) AS lines
FROM t GROUP BY lang, token"""

CORPUS_LINE_ANOMALIES_SQL = f"""WITH {_CURRENT}
SELECT file_path, count(*) AS lines,
       count(*) FILTER (WHERE text IS NULL) AS null_lines,
       count(*) FILTER (WHERE text IS NOT NULL AND len({_toks('text')}) = 0) AS blank_lines,
       count(*) FILTER (WHERE contains(text, '  ')) AS double_space_lines,
       count(*) FILTER (WHERE starts_with(text, ' ') OR ends_with(text, ' ')) AS edge_space_lines,
       count(*) FILTER (WHERE contains(text, chr(13))) AS cr_lines,
       count(*) FILTER (WHERE contains(text, chr(9))) AS tab_lines,
       count(*) FILTER (WHERE len(list_filter({_toks('text')}, lambda x: length(x) > 255)) > 0) AS long_token_lines,
       count(*) FILTER (WHERE contains(text, '|||')) AS separator_lines
FROM cur GROUP BY file_path"""

VALIDATED_REQUESTS_SQL = """WITH
r AS (
  SELECT request_id, corpus_stem, testset_path, feature_path,
         regexp_replace(lang_from, '^\\s+|\\s+$', '', 'g') AS lang_from,
         regexp_replace(lang_to, '^\\s+|\\s+$', '', 'g') AS lang_to,
         num_selected, coalesce(max_order, 3) AS max_order, coalesce(decay_base, 0.5) AS decay_base
  FROM selection_requests
),
cf AS (SELECT DISTINCT file_path FROM corpus_lines),
tf AS (SELECT DISTINCT file_path FROM testset_lines),
ff AS (SELECT DISTINCT file_path FROM phrase_lines),
v AS (
  SELECT r.*, CASE
    WHEN testset_path IS NULL AND feature_path IS NULL THEN 'no_features'
    WHEN num_selected IS NULL OR num_selected < 1 THEN 'bad_n'
    WHEN max_order < 1 THEN 'bad_order'
    WHEN isnan(decay_base) OR decay_base <= 0 OR decay_base >= 1 THEN 'bad_base'
    WHEN lang_from = lang_to THEN 'same_tags'
    WHEN corpus_stem || '.' || lang_from NOT IN (SELECT file_path FROM cf)
      OR corpus_stem || '.' || lang_to NOT IN (SELECT file_path FROM cf) THEN 'missing_side'
    WHEN testset_path IS NOT NULL AND testset_path NOT IN (SELECT file_path FROM tf) THEN 'missing_testset'
    WHEN feature_path IS NOT NULL AND feature_path NOT IN (SELECT file_path FROM ff) THEN 'missing_features'
  END AS reason
  FROM r
)
SELECT request_id, CASE WHEN reason IS NULL THEN 'ok' ELSE 'rejected' END AS status, reason,
       lang_from, lang_to, num_selected, max_order, decay_base
FROM v"""

FEATURE_FIRST_LINES_SQL = f"""WITH {_PARSED}
SELECT file_path, src_phrase, trg_phrase, min(line_no) AS first_line FROM p
WHERE src_phrase <> '' AND src_phrase NOT IN ('.', ',')
GROUP BY file_path, src_phrase, trg_phrase"""


def _decay(
    pairs: str,
    feats: str,
    n: int,
    cap: int | None = None,
    base: str = "0.5",
    groups: tuple[str, ...] = (),
    pools: tuple[str, ...] = (),
    max_order: int = 5,
    out: str = "rank, id, src, trg, score",
    join_pairs: bool = True,
    keys: tuple[str, ...] = (),
) -> str:
    """A selection over CTEs ``pairs(pools, id, src, trg, size)`` and
    ``feats(groups, src_phrase, trg_phrase)``; ``base`` may name a column of feats."""
    cap = n if cap is None else cap
    g = "".join(f"{c}, " for c in groups)
    p = "".join(f"{c}, " for c in (*keys, *pools))
    sel = g + p
    using = "".join(f", {c}" for c in keys)
    pool_eq = "".join(f" AND t.{c} IS NOT DISTINCT FROM s.{c}" for c in (*keys, *pools))
    sel_eq = "".join(f" AND m.{c} IS NOT DISTINCT FROM kk.{c}" for c in (*groups, *keys, *pools))
    return f"""{pairs},
{feats},
ctok AS (SELECT {p}id, size, {_toks('src')} AS t FROM pairs),
cgrams AS (
  SELECT {p}id, size, len(t) AS src_tokens, array_to_string(t[i:i + n - 1], ' ') AS phrase
  FROM (SELECT {p}id, size, t, n, unnest(range(1, len(t) - n + 2)) AS i FROM ctok, range(1, {max_order} + 1) r(n))
),
smatch AS (
  SELECT {p}phrase AS src_phrase, id, count(*) AS freq, any_value(src_tokens) AS src_tokens, any_value(size) AS size
  FROM cgrams WHERE phrase IN (SELECT src_phrase FROM feats) GROUP BY ALL
),
trgtok AS (SELECT {p}id, {_toks('trg')} AS t FROM pairs),
trggrams AS (
  SELECT DISTINCT {p}id, array_to_string(t[i:i + n - 1], ' ') AS phrase
  FROM (SELECT {p}id, t, n, unnest(range(1, len(t) - n + 2)) AS i FROM trgtok, range(1, {max_order} + 1) r(n))
),
matches AS (
  SELECT f.*, s.* EXCLUDE (src_phrase{using})
  FROM smatch s JOIN feats f USING (src_phrase{using})
  WHERE f.trg_phrase = '' OR EXISTS (
    SELECT 1 FROM trggrams t WHERE t.id = s.id AND t.phrase = f.trg_phrase{pool_eq})
),
kk AS (SELECT {sel}id, count(*) AS k FROM matches GROUP BY ALL),
normed AS (
  SELECT m.*, kk.k, m.size::DOUBLE / kk.k AS norm_len FROM matches m JOIN kk ON m.id = kk.id{sel_eq}
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY {sel}src_phrase, trg_phrase ORDER BY norm_len, {p}id) - 1 AS pos
  FROM normed
),
kept AS (SELECT * FROM ranked WHERE pos < {cap}),
agg AS (
  SELECT {sel}id, any_value(k) AS k, any_value(size) AS size, any_value({base}) AS b,
         list_sort(list(pos)) AS ps
  FROM kept GROUP BY ALL
),
sc AS (
  SELECT {sel}id, k, size, b, ps[1] AS pmin,
         list_reduce(list_transform(ps, lambda q: pow(b, q - ps[1])), lambda a, x: a + x) AS rel
  FROM agg
),
scored AS (
  SELECT {sel}id, k, size,
         CASE WHEN (k::DOUBLE / size) * pow(b, pmin) * rel >= 1e-300
              THEN ln((k::DOUBLE / size) * pow(b, pmin) * rel)
              ELSE ln(k::DOUBLE / size) + pmin * ln(b) + ln(rel) END AS score
  FROM sc
),
top AS (
  SELECT row_number() OVER (PARTITION BY {sel}NULL ORDER BY score DESC, {p}id)::BIGINT AS rank, *
  FROM scored QUALIFY rank <= {n}
)
SELECT {out} FROM top""" + (f" JOIN pairs USING ({p}id)" if join_pairs else "")


def _file_feats(path: str, name: str = "ffeats") -> str:
    return f"""{_PARSED},
{name} AS (
  SELECT DISTINCT src_phrase, trg_phrase FROM p
  WHERE file_path = '{path}' AND src_phrase <> '' AND src_phrase NOT IN ('.', ',')
)"""


_BULK_PAIRS = f"""{_CURRENT},
{_pairs('crawl/bulk.en', 'crawl/bulk.es')}"""

# The 1,000 pairs best covering the phrases and phrase pairs of phrases/p000/table-000.en-es.
FEATURE_FILE_SELECTION_SQL = "WITH " + _decay(
    _BULK_PAIRS, _file_feats("phrases/p000/table-000.en-es") + ",\nfeats AS (SELECT * FROM ffeats)", 1000
)

# Every (feature, pair) match of that feature file, with source occurrences.
PHRASE_PAIR_MATCHES_SQL = FEATURE_FILE_SELECTION_SQL.rsplit("SELECT rank", 1)[0].replace(
    "top AS (", "unused_top AS ("
) + "SELECT src_phrase, trg_phrase, id, freq FROM matches"

# The test set testsets/mixed-01.en's n-grams and that feature file together.
MIXED_SELECTION_SQL = "WITH " + _decay(
    _BULK_PAIRS,
    _testset_grams("testsets/mixed-01.en") + ",\n" + _file_feats("phrases/p000/table-000.en-es")
    + """,
feats AS (
  SELECT DISTINCT phrase AS src_phrase, '' AS trg_phrase FROM tgrams WHERE phrase NOT IN ('.', ',')
  UNION SELECT src_phrase, trg_phrase FROM ffeats
)""",
    1000,
)

_LEGAL_FEATS = _testset_grams("testsets/legal-01.en")

# One selection of 500 per decay base 0.25, 0.5 and 0.75.
DECAY_BASE_SWEEP_SQL = "WITH " + _decay(
    _BULK_PAIRS,
    _LEGAL_FEATS + """,
feats AS (
  SELECT DISTINCT b.base, phrase AS src_phrase, '' AS trg_phrase
  FROM tgrams, (VALUES (0.25), (0.5), (0.75)) b(base) WHERE phrase NOT IN ('.', ',')
)""",
    500,
    base="base",
    groups=("base",),
    out="base::DOUBLE AS base, rank, id, src, trg, score",
)

# One selection of 500 per maximum n-gram order 1 to 4.
ORDER_SWEEP_SQL = "WITH " + _decay(
    _BULK_PAIRS,
    _testset_grams("testsets/legal-01.en", 4) + """,
feats AS (
  SELECT DISTINCT m.max_order, phrase AS src_phrase, '' AS trg_phrase
  FROM tgrams, (VALUES (1), (2), (3), (4)) m(max_order) WHERE n <= m.max_order AND phrase NOT IN ('.', ',')
)""",
    500,
    groups=("max_order",),
    out="max_order::BIGINT AS max_order, rank, id, src, trg, score",
)

_STEM_PAIRS = f"""{_CURRENT},
st AS (
  SELECT regexp_extract(file_path, '^(.*)\\.[^.]*$', 1) AS stem,
         regexp_extract(file_path, '\\.([^.]*)$', 1) AS tag, line_no, text
  FROM cur
),
two AS (SELECT stem FROM (SELECT DISTINCT stem, tag FROM st) GROUP BY stem
        HAVING count(*) = 2 AND min(tag) = 'en' AND max(tag) = 'es'),
pairs AS (
  SELECT s.stem, s.line_no AS id, s.text AS src, t.text AS trg,
         {_fields('s.text')} + {_fields('t.text')} AS size
  FROM st s JOIN st t ON s.stem = t.stem AND s.line_no = t.line_no
  WHERE s.tag = 'en' AND t.tag = 'es' AND s.stem IN (SELECT stem FROM two)
)"""

_LEGAL_SOURCE_FEATS = _LEGAL_FEATS + """,
feats AS (SELECT DISTINCT phrase AS src_phrase, '' AS trg_phrase FROM tgrams WHERE phrase NOT IN ('.', ','))"""

# The 100 best pairs of every English-Spanish stem, ranked within the stem.
PER_CORPUS_SELECTION_SQL = "WITH " + _decay(
    _STEM_PAIRS, _LEGAL_SOURCE_FEATS, 100, pools=("stem",), out="stem, rank, id, src, trg, score"
).replace("PARTITION BY stem, src_phrase", "PARTITION BY stem, src_phrase").replace(
    "ORDER BY norm_len, stem, id", "ORDER BY norm_len, id"
).replace("ORDER BY score DESC, stem, id", "ORDER BY score DESC, id")

# The 1,000 best pairs of all English-Spanish stems pooled, ties by stem then id.
POOLED_SELECTION_SQL = "WITH " + _decay(
    _STEM_PAIRS, _LEGAL_SOURCE_FEATS, 1000, pools=("stem",), out="rank, stem, id, src, trg, score"
).replace("PARTITION BY stem, src_phrase", "PARTITION BY src_phrase").replace(
    "PARTITION BY stem, NULL", "PARTITION BY NULL"
)


_BENCH_FEATS = f"""btok AS (SELECT {_toks('text')} AS t FROM benchmark),
bgrams AS (
  SELECT array_to_string(t[i:i + n - 1], ' ') AS phrase
  FROM (SELECT t, n, unnest(range(1, len(t) - n + 2)) AS i FROM btok, range(1, 4) r(n))
),
feats AS (SELECT DISTINCT phrase AS src_phrase, '' AS trg_phrase FROM bgrams WHERE phrase NOT IN ('.', ','))"""

# The 20 best documents of every language (NULL is a language of its own).
DOCUMENTS_BY_LANGUAGE_SQL = "WITH " + _decay(
    f"""pairs AS (
  SELECT lang, doc_id AS id, array_to_string({_toks('text')}, ' ') AS src, NULL::VARCHAR AS trg,
         coalesce(len({_toks('text')}), 0) AS size
  FROM documents
)""",
    _BENCH_FEATS,
    20,
    pools=("lang",),
    max_order=3,
    out="lang, rank, id, k, score",
    join_pairs=False,
)

# The 100 best single document lines; id = doc_id * 100000 + line index.
DOCUMENT_LINES_SQL = "WITH " + _decay(
    f"""dl AS (SELECT doc_id, string_split_regex(text, '\\r?\\n') AS ls FROM documents),
li AS (SELECT doc_id, i - 1 AS line_index, ls[i] AS line FROM (SELECT doc_id, ls, unnest(range(1, len(ls) + 1)) AS i FROM dl)),
pairs AS (
  SELECT doc_id * 100000 + line_index AS id, array_to_string({_toks('line')}, ' ') AS src, NULL::VARCHAR AS trg,
         len({_toks('line')}) AS size
  FROM li WHERE len({_toks('line')}) > 0
)""",
    _BENCH_FEATS,
    100,
    max_order=3,
    out="rank, id, (id // 100000)::BIGINT AS doc_id, size::BIGINT AS size, k, score",
    join_pairs=False,
)

TOKEN_INDEX_SQL = f"""WITH {_CURRENT},
{_pairs('crawl/bulk.en', 'crawl/bulk.es')},
sides AS (
  SELECT 'src' AS side, id, {_toks('src')} AS t FROM pairs
  UNION ALL SELECT 'trg' AS side, id, {_toks('trg')} AS t FROM pairs
)
SELECT side, id, (i - 1)::BIGINT AS pos, t[i] AS token
FROM (SELECT side, id, t, unnest(range(1, len(t) + 1)) AS i FROM sides)"""

TOKENIZED_LINES_SQL = f"""WITH {_CURRENT}
SELECT file_path, line_no, {_toks('text')} AS tokens FROM cur"""

TESTSET_OOV_SQL = f"""WITH {_CURRENT},
corpus_tokens AS (SELECT DISTINCT unnest({_toks('text')}) AS token FROM cur WHERE file_path = 'crawl/bulk.en'),
test_tokens AS (
  SELECT unnest({_toks('text')}) AS token
  FROM (SELECT DISTINCT line_no, text FROM testset_lines WHERE file_path = 'testsets/news-01.en')
)
SELECT token, count(*) AS occurrences FROM test_tokens
WHERE token NOT IN (SELECT token FROM corpus_tokens) GROUP BY token"""

TESTSET_COVERAGE_SQL = f"""WITH {_CURRENT},
ctok AS (SELECT {_toks('text')} AS t FROM cur WHERE file_path = 'crawl/bulk.en'),
cg AS (
  SELECT DISTINCT array_to_string(t[i:i + n - 1], ' ') AS phrase
  FROM (SELECT t, n, unnest(range(1, len(t) - n + 2)) AS i FROM ctok, range(1, 4) r(n))
),
tl AS (SELECT DISTINCT file_path, line_no, text FROM testset_lines),
tt AS (SELECT file_path, {_toks('text')} AS t FROM tl),
tg AS (
  SELECT DISTINCT file_path, array_to_string(t[i:i + n - 1], ' ') AS phrase
  FROM (SELECT file_path, t, n, unnest(range(1, len(t) - n + 2)) AS i FROM tt, range(1, 4) r(n))
),
per AS (
  SELECT file_path, count(*) AS ngrams, count(*) FILTER (WHERE phrase IN (SELECT phrase FROM cg)) AS covered
  FROM tg WHERE phrase NOT IN ('.', ',') GROUP BY file_path
)
SELECT f.file_path, coalesce(ngrams, 0) AS ngrams, coalesce(covered, 0) AS covered,
       CASE WHEN coalesce(ngrams, 0) > 0 THEN covered::DOUBLE / ngrams END AS share
FROM (SELECT DISTINCT file_path FROM testset_lines) f LEFT JOIN per USING (file_path)"""

SELECTION_SUMMARY_SQL = _STAGES + """
SELECT (SELECT count(*) FROM top) AS pairs,
       coalesce((SELECT sum(size) FROM top), 0)::BIGINT AS total_size,
       (SELECT count(*) FROM fphr) AS features,
       (SELECT count(DISTINCT phrase) FROM matches WHERE id IN (SELECT id FROM top)) AS covered,
       (SELECT min(score) FROM top) AS min_score,
       (SELECT max(score) FROM top) AS max_score"""

SELECTION_FEATURE_COVERAGE_SQL = _STAGES + """
SELECT f.phrase,
       (SELECT count(*) FROM matches m WHERE m.phrase = f.phrase) AS in_corpus,
       (SELECT count(*) FROM matches m WHERE m.phrase = f.phrase AND m.id IN (SELECT id FROM top)) AS in_selection
FROM fphr f"""

ALL_CORPORA_PAIRS_SQL = f"""WITH {_CURRENT},
st AS (
  SELECT regexp_extract(file_path, '^(.*)\\.[^.]*$', 1) AS stem,
         regexp_extract(file_path, '\\.([^.]*)$', 1) AS tag, line_no, text
  FROM cur
),
two AS (
  SELECT stem, min(tag) AS a, max(tag) AS b FROM (SELECT DISTINCT stem, tag FROM st)
  GROUP BY stem HAVING count(*) = 2
)
SELECT s.stem, s.line_no AS id, two.a AS src_lang, two.b AS trg_lang, s.text AS src, t.text AS trg,
       ({_fields('s.text')} + {_fields('t.text')})::BIGINT AS size
FROM st s JOIN two ON s.stem = two.stem AND s.tag = two.a
JOIN st t ON t.stem = s.stem AND t.line_no = s.line_no AND t.tag = two.b"""

EXPORTED_FEATURE_LINES_SQL = f"""WITH {_testset_grams('testsets/legal-01.en')}
SELECT DISTINCT phrase AS line FROM tgrams"""


# Two selections of 1,000 (legal-01 and it-01) compared by id.
SELECTION_OVERLAP_SQL = f"""WITH
a AS ({TESTSET_SELECTION_SQL}),
b AS ({_testset_selection("crawl/bulk.en", "crawl/bulk.es", "testsets/it-01.en", 1000)}),
c AS (
  SELECT (SELECT count(*) FROM a) AS in_a, (SELECT count(*) FROM b) AS in_b,
         (SELECT count(*) FROM a JOIN b USING (id)) AS "both"
)
SELECT in_a, in_b, "both",
       CASE WHEN in_a + in_b - "both" > 0 THEN "both"::DOUBLE / (in_a + in_b - "both") END AS jaccard
FROM c"""

# One selection of 100 per English or Spanish test set, its side as source.
EVERY_TESTSET_SELECTION_SQL = "WITH " + _decay(
    f"""{_CURRENT},
pairs AS (
  SELECT d.lang_from, s.line_no AS id, s.text AS src, t.text AS trg,
         {_fields('s.text')} + {_fields('t.text')} AS size
  FROM (VALUES ('en', 'es'), ('es', 'en')) d(lang_from, lang_to)
  JOIN cur s ON s.file_path = 'crawl/bulk.' || d.lang_from
  JOIN cur t ON t.file_path = 'crawl/bulk.' || d.lang_to AND t.line_no = s.line_no
)""",
    f"""tl AS (
  SELECT DISTINCT file_path, line_no, text, regexp_extract(file_path, '\\.([^.]*)$', 1) AS lang_from
  FROM testset_lines
),
tt AS (SELECT file_path, lang_from, {_toks('text')} AS t FROM tl WHERE lang_from IN ('en', 'es')),
tg AS (
  SELECT file_path, lang_from, array_to_string(t[i:i + n - 1], ' ') AS phrase
  FROM (SELECT file_path, lang_from, t, n, unnest(range(1, len(t) - n + 2)) AS i FROM tt, range(1, 4) r(n))
),
feats AS (
  SELECT DISTINCT file_path, lang_from, phrase AS src_phrase, '' AS trg_phrase
  FROM tg WHERE phrase NOT IN ('.', ',')
)""",
    100,
    groups=("file_path",),
    keys=("lang_from",),
    max_order=3,
    out="file_path, rank, id, src, trg, score",
)
