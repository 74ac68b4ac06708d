"""Reference SQL (DuckDB dialect) for the named jobs whose results are fixed.

Each constant states, over the landed tables registered as views under their
names, what the job of the same name in ``jobs`` returns with the same
parameters. Tests run both and compare. Jobs whose output depends on the
scorer's numbers (ingest, upsert, collect, stream) or that only report panel
sizes have no constant here; they are tested against a brute-force scorer and
round trips instead.
"""

from __future__ import annotations

from datetime import timedelta

from civicmood.functions.labels import BUCKET_ORDER
from civicmood.functions.text import DEFAULT_STOPWORDS
from civicmood.operators.ingest import (DEFAULT_BASE_URL, DEFAULT_COMMENTS_PER_POST, DEFAULT_LIMIT,
                                        DEFAULT_MIN_LENGTH)
from civicmood.plans.maintenance import DEFAULT_KEEP_DAYS
from civicmood.plans.jobs import ANALYSIS_DAYS, AS_OF, COVERAGE_SPEC, SEARCH_PATTERN, WINDOW_DAYS

# Python's white space as an RE2 class.
WS = r"\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}"
CAP = DEFAULT_LIMIT // 3


def _ts(dt) -> str:
    return f"TIMESTAMPTZ '{dt:%Y-%m-%d %H:%M:%S}+00'"


def _since(days) -> str:
    return "TRUE" if days is None else f"created_utc >= {_ts(AS_OF - timedelta(days=days))}"


def _utc(col: str) -> str:
    return f"timezone('UTC', {col})"


def _pyround(x: str, d: int) -> str:
    """Python's round(x, d) (nearest to the exact double, ties to even)."""
    m = f"CAST({10 ** d} AS DOUBLE)"
    a = f"abs({x})"
    f = f"floor({a} * {m})"
    hi = f"CAST(CAST({a} AS FLOAT) AS DOUBLE)"
    e = f"(({hi} * {m} - ({f} + CAST(0.5 AS DOUBLE))) + ({a} - {hi}) * {m})"
    q = f"(CASE WHEN {e} > 0 OR ({e} = 0 AND {f} % 2 = 1) THEN {f} + 1 ELSE {f} END)"
    return f"(CASE WHEN {x} IS NULL THEN NULL ELSE CAST(sign({x}) AS DOUBLE) * {q} / {m} + CAST(0 AS DOUBLE) END)"


def _pct(part: str, whole: str) -> str:
    return f"(CASE WHEN {whole} > 0 THEN CAST({part} AS DOUBLE) * CAST(100 AS DOUBLE) / CAST({whole} AS DOUBLE) END)"


def _k(col: str) -> str:
    """A three-decimal score in integer thousandths."""
    return f"CAST(round({col} * CAST(1000 AS DOUBLE)) AS BIGINT)"


def _mean(total: str, n: str) -> str:
    return f"(CASE WHEN {n} > 0 THEN CAST({total} AS DOUBLE) / CAST({n} AS DOUBLE) / CAST(1000 AS DOUBLE) END)"


def _title(col: str) -> str:
    runs = f"regexp_extract_all({col}, '(\\pL+|[^\\pL]+)')"
    cased = (f"list_transform({runs}, lambda r: CASE WHEN regexp_matches(r, '^\\pL') "
             f"THEN upper(r[1]) || lower(r[2:]) ELSE r END)")
    return f"array_to_string({cased}, '')"


def _city(alias: str = "p") -> str:
    return f"coalesce(c.city, {_title(alias + '.subreddit')})"


def _strip(col: str) -> str:
    return f"regexp_replace({col}, '^[{WS}]+|[{WS}]+$', '', 'g')"


def _tokens(col: str) -> str:
    stop = ", ".join(f"'{w}'" for w in DEFAULT_STOPWORDS)
    blanked = f"regexp_replace(lower({col}), 'http[^{WS}]+|www\\.[^{WS}]+', ' ', 'g')"
    return (f"coalesce(list_filter(regexp_extract_all({blanked}, '[a-z'']{{3,}}'), "
            f"lambda t: NOT list_contains([{stop}], t)), CAST([] AS VARCHAR[]))")


def _epoch(col: str) -> str:
    return f"timezone('UTC', make_timestamp(CAST(round({col} * 1000000) AS BIGINT)))"


LISTING_COLS = ("run_id, subreddit, source, position, id, title, selftext, author, created_utc, score, "
                "upvote_ratio, num_comments, url, permalink, fetched_at")
COMMENT_RAW_COLS = "run_id, subreddit, post_id, position, id, author, body, score, created_utc, permalink, depth, fetched_at"

NORMALIZED_POSTS = f"""
SELECT run_id, id AS post_id, subreddit, title, coalesce(selftext, '') AS text,
       CASE WHEN coalesce(selftext, '') = '' THEN title ELSE title || '. ' || selftext END AS full_text,
       coalesce(author, '[deleted]') AS author, {_epoch('created_utc')} AS created_utc,
       score, upvote_ratio, num_comments, url, '{DEFAULT_BASE_URL}' || permalink AS permalink, source, fetched_at
FROM raw_listings"""

NORMALIZED_COMMENTS = f"""
SELECT run_id, id AS comment_id, post_id, subreddit, coalesce(author, '[deleted]') AS author,
       coalesce(body, '') AS body, coalesce(score, 0) AS score,
       coalesce({_epoch('created_utc')}, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS created_utc,
       '{DEFAULT_BASE_URL}' || permalink AS permalink, coalesce(depth, 0) AS depth, fetched_at
FROM raw_comments"""

DEDUPED = f"""
SELECT {LISTING_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, subreddit, id ORDER BY
    CASE source WHEN 'hot' THEN 1 WHEN 'new' THEN 2 WHEN 'top' THEN 3 ELSE 4 END, position) AS rn
  FROM raw_listings WHERE id IS NOT NULL AND {{where}}) WHERE rn = 1"""

GATE = f"length(CASE WHEN selftext IS NULL OR selftext = '' THEN title ELSE selftext END) >= {DEFAULT_MIN_LENGTH}"


def _accepted_ctes(listing_filter: str = "TRUE", comment_filter: str = "TRUE") -> str:
    """CTEs fetched, accepted (posts) and kept (comments) of the collection steps."""
    deduped = DEDUPED.format(where=f"position <= {CAP} AND id <> '' AND {listing_filter}")
    return f"""
fetched AS (SELECT * FROM ({deduped}) WHERE {GATE}),
accepted AS (SELECT run_id, id AS post_id, subreddit, fetched_at FROM fetched WHERE title IS NOT NULL),
gated AS (SELECT * FROM raw_comments
          WHERE length({_strip("coalesce(body, '')")}) >= {DEFAULT_MIN_LENGTH} AND {comment_filter}),
distinct_comments AS (SELECT DISTINCT ON (run_id, post_id, position) * FROM gated),
top_comments AS (SELECT * EXCLUDE (r) FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, post_id ORDER BY coalesce(score, 0) DESC, position) AS r
  FROM distinct_comments) WHERE r <= {DEFAULT_COMMENTS_PER_POST}),
kept AS (SELECT * EXCLUDE (k) FROM (
  SELECT t.*, row_number() OVER (PARTITION BY run_id, id ORDER BY fetched_at DESC NULLS LAST, position, post_id) AS k
  FROM top_comments t
  WHERE EXISTS (SELECT 1 FROM accepted a WHERE a.run_id = t.run_id AND a.post_id = t.post_id)) WHERE k = 1)"""


CAP_LISTINGS_SQL = f"SELECT * FROM raw_listings WHERE position <= {CAP}"

DEDUP_LISTINGS_SQL = DEDUPED.format(where="TRUE")

GATE_POST_LENGTH_SQL = f"SELECT * FROM raw_listings WHERE {GATE}"

NORMALIZE_POSTS_SQL = NORMALIZED_POSTS

COMMENTS_FOR_POSTS_SQL = f"""
WITH {_accepted_ctes()}
SELECT r.* FROM raw_comments r
WHERE EXISTS (SELECT 1 FROM accepted a WHERE a.run_id = r.run_id AND a.post_id = r.post_id)"""

GATE_COMMENT_LENGTH_SQL = f"""
SELECT * FROM raw_comments WHERE length({_strip("coalesce(body, '')")}) >= {DEFAULT_MIN_LENGTH}"""

TOP_COMMENTS_PER_POST_SQL = f"""
WITH {_accepted_ctes()}
SELECT {COMMENT_RAW_COLS} FROM top_comments"""

NORMALIZE_COMMENTS_SQL = NORMALIZED_COMMENTS

SPLIT_POST_REJECTS_SQL = f"""
SELECT *, CASE WHEN post_id IS NULL THEN 'post_id' WHEN subreddit IS NULL THEN 'subreddit'
               ELSE 'title' END AS reason
FROM ({NORMALIZED_POSTS}) WHERE post_id IS NULL OR subreddit IS NULL OR title IS NULL"""

SPLIT_COMMENT_REJECTS_SQL = f"""
SELECT *, CASE WHEN comment_id IS NULL THEN 'comment_id' WHEN post_id IS NULL THEN 'post_id'
               ELSE 'subreddit' END AS reason
FROM ({NORMALIZED_COMMENTS}) WHERE comment_id IS NULL OR post_id IS NULL OR subreddit IS NULL"""


def _collection_report(community_filter: str) -> str:
    return f"""
WITH {_accepted_ctes(community_filter, community_filter)},
batch_posts AS (SELECT post_id, subreddit, fetched_at, run_id, 1 AS b FROM accepted),
all_posts AS (SELECT * FROM batch_posts
              UNION ALL SELECT post_id, subreddit, fetched_at, CAST(NULL AS BIGINT), 0 FROM post_store),
written_posts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY post_id
                    ORDER BY fetched_at DESC NULLS LAST, run_id DESC NULLS LAST, b DESC) AS rn FROM all_posts)
                  WHERE rn = 1 AND b = 1),
batch_comments AS (SELECT id AS comment_id, subreddit, fetched_at, run_id, 1 AS b FROM kept),
all_comments AS (SELECT * FROM batch_comments
                 UNION ALL SELECT comment_id, subreddit, fetched_at, CAST(NULL AS BIGINT), 0 FROM comment_store),
written_comments AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY comment_id
                       ORDER BY fetched_at DESC NULLS LAST, run_id DESC NULLS LAST, b DESC) AS rn FROM all_comments)
                     WHERE rn = 1 AND b = 1),
tagged AS (SELECT subreddit, 0 AS k FROM fetched UNION ALL SELECT subreddit, 1 FROM written_posts
           UNION ALL SELECT subreddit, 2 FROM written_comments),
per AS (SELECT subreddit, count(*) FILTER (WHERE k = 0) AS f, count(*) FILTER (WHERE k = 1) AS p,
               count(*) FILTER (WHERE k = 2) AS c FROM tagged GROUP BY subreddit),
base AS (SELECT s.subreddit, CAST(coalesce(f, 0) AS BIGINT) AS posts_fetched,
                CAST(coalesce(p, 0) AS BIGINT) AS posts_stored, CAST(coalesce(c, 0) AS BIGINT) AS comments_stored
         FROM (SELECT DISTINCT subreddit FROM cities) s LEFT JOIN per USING (subreddit))
SELECT * FROM base
UNION ALL
SELECT NULL, CAST(sum(posts_fetched) AS BIGINT), CAST(sum(posts_stored) AS BIGINT),
       CAST(sum(comments_stored) AS BIGINT) FROM base"""


COLLECT_ALL_CITIES_SQL = _collection_report("subreddit IN (SELECT subreddit FROM cities)")

LOAD_LISTINGS_SQL = "SELECT * FROM raw_listings"
LOAD_COMMENTS_SQL = "SELECT * FROM raw_comments"

STORE_STATS_REPORT_SQL = """
SELECT (SELECT count(*) FROM post_store) AS total_posts, (SELECT count(*) FROM comment_store) AS total_comments,
       (SELECT min(created_utc) FROM post_store) AS earliest_post,
       (SELECT max(created_utc) FROM post_store) AS latest_post,
       (SELECT count(DISTINCT subreddit) FROM post_store) AS subreddit_count"""

ALIGN_POST_STORE_SQL = f"""
SELECT * REPLACE (coalesce(sentiment_bucket, sentiment) AS sentiment_bucket),
       CAST(NULL AS BIGINT) AS run_id, CAST({_utc('created_utc')} AS DATE) AS created_date
FROM post_store"""

ALIGN_COMMENT_STORE_SQL = f"""
SELECT * REPLACE (coalesce(sentiment_bucket, sentiment) AS sentiment_bucket),
       CAST(NULL AS BIGINT) AS run_id, CAST({_utc('created_utc')} AS DATE) AS created_date
FROM comment_store"""

REPAIR_COMMENT_COMMUNITIES_SQL = f"""
SELECT c.* REPLACE (coalesce(p.subreddit, c.subreddit) AS subreddit)
FROM comment_store c LEFT JOIN (SELECT post_id, subreddit FROM post_store) p ON c.post_id = p.post_id"""

LATEST_POSTS_SQL = """
SELECT *, row_number() OVER (ORDER BY created_utc DESC NULLS LAST, post_id) AS rank FROM post_store"""

LATEST_COMMENTS_SQL = """
SELECT *, row_number() OVER (ORDER BY created_utc DESC NULLS LAST, comment_id) AS rank FROM comment_store"""

POSTS_IN_TIMEFRAME_SQL = f"""
SELECT *, row_number() OVER (ORDER BY created_utc DESC NULLS LAST, post_id) AS rank
FROM post_store WHERE {_since(WINDOW_DAYS)}"""

COMMENTS_IN_TIMEFRAME_SQL = f"""
SELECT *, row_number() OVER (ORDER BY created_utc DESC NULLS LAST, comment_id) AS rank
FROM comment_store WHERE {_since(WINDOW_DAYS)}"""


def _filtered_posts(days, min_score: int = 0, min_comments: int = 0) -> str:
    def at_least(col, n):
        return f"({col} >= {n} OR {col} IS NULL)" if n <= 0 else f"{col} >= {n}"
    return f"""
passed AS (SELECT * REPLACE (coalesce(sentiment_bucket, sentiment) AS sentiment_bucket) FROM post_store
           WHERE {_since(days)} AND {at_least('score', min_score)} AND {at_least('num_comments', min_comments)}),
shown AS (SELECT * FROM passed
          WHERE source IS NOT NULL OR NOT EXISTS (SELECT 1 FROM passed WHERE source IS NOT NULL))"""


FILTER_POSTS_SQL = f"""
WITH {_filtered_posts(WINDOW_DAYS)}
SELECT p.*, {_city()} AS city FROM shown p LEFT JOIN cities c ON p.subreddit = c.subreddit"""

FILTER_COMMENTS_SQL = f"""
SELECT * REPLACE (coalesce(sentiment_bucket, sentiment) AS sentiment_bucket)
FROM comment_store WHERE {_since(WINDOW_DAYS)}"""

SEARCH_POSTS_SQL = f"""
SELECT * FROM post_store WHERE coalesce(regexp_matches(full_text, '{SEARCH_PATTERN}', 'i'), false)"""

FILTER_COVERAGE_SQL = f"""
WITH {_filtered_posts(COVERAGE_SPEC.days, COVERAGE_SPEC.min_score, COVERAGE_SPEC.min_comments)}
SELECT (SELECT count(*) FROM shown) AS shown,
       (SELECT count(*) FROM post_store WHERE {_since(COVERAGE_SPEC.days)}
          AND {'score >= ' + str(COVERAGE_SPEC.min_score) if COVERAGE_SPEC.min_score > 0 else 'TRUE'}) AS considered"""

AVAILABLE_CITIES_SQL = f"""
SELECT p.subreddit, {_city()} AS city,
       row_number() OVER (ORDER BY p.subreddit) AS ordinal, row_number() OVER (ORDER BY p.subreddit) <= 3 AS default_selected
FROM (SELECT DISTINCT subreddit FROM post_store WHERE subreddit IS NOT NULL) p
LEFT JOIN cities c ON p.subreddit = c.subreddit"""

AVAILABLE_SOURCES_SQL = f"""
SELECT source, row_number() OVER (ORDER BY source) AS ordinal
FROM (SELECT DISTINCT source FROM post_store WHERE {_since(ANALYSIS_DAYS)} AND source IS NOT NULL)"""


def _label_counts() -> str:
    return ", ".join(f"count(*) FILTER (WHERE sentiment = '{l}') AS {l.lower()}_count"
                     for l in ("Positive", "Neutral", "Negative"))


def _recent_posts(days=ANALYSIS_DAYS) -> str:
    return f"(SELECT * FROM post_store WHERE {_since(days)})"


def _recent_comments(days=ANALYSIS_DAYS) -> str:
    return f"(SELECT * FROM comment_store WHERE {_since(days)})"


SENTIMENT_SUMMARY_SQL = f"""
WITH a AS (SELECT count(*) AS total_posts, {_label_counts()}, sum({_k('compound')}) AS cs, count(compound) AS cn,
                  sum(score) AS ss, count(score) AS sn FROM post_store)
SELECT total_posts, positive_count, neutral_count, negative_count,
       {_pyround(_pct('positive_count', 'total_posts'), 1)} AS positive_pct,
       {_pyround(_pct('neutral_count', 'total_posts'), 1)} AS neutral_pct,
       {_pyround(_pct('negative_count', 'total_posts'), 1)} AS negative_pct,
       coalesce({_pyround(_mean('cs', 'cn'), 3)}, 0) + CAST(0 AS DOUBLE) AS avg_compound,
       coalesce({_pyround('(CASE WHEN sn > 0 THEN CAST(ss AS DOUBLE) / CAST(sn AS DOUBLE) END)', 1)}, 0)
         + CAST(0 AS DOUBLE) AS avg_score
FROM a WHERE total_posts > 0"""

CITY_SUMMARY_SQL = f"""
WITH a AS (SELECT subreddit, count(*) AS total_posts, {_label_counts()},
                  sum(coalesce({_k('compound')}, 0)) AS cs FROM post_store GROUP BY subreddit)
SELECT subreddit, total_posts, positive_count, neutral_count, negative_count,
       {_pyround(_pct('positive_count', 'total_posts'), 1)} AS positive_pct,
       {_pyround(_pct('neutral_count', 'total_posts'), 1)} AS neutral_pct,
       {_pyround(_pct('negative_count', 'total_posts'), 1)} AS negative_pct,
       {_pyround(_mean('cs', 'total_posts'), 3)} AS avg_compound_score
FROM a"""

OVERALL_SENTIMENT_SQL = f"""
WITH a AS (SELECT count(*) AS total_posts, {_label_counts()} FROM {_recent_posts()})
SELECT total_posts, positive_count, negative_count, neutral_count,
       coalesce({_pct('positive_count', 'total_posts')}, 0) AS positive_pct,
       coalesce({_pct('negative_count', 'total_posts')}, 0) AS negative_pct,
       coalesce({_pct('neutral_count', 'total_posts')}, 0) AS neutral_pct
FROM a"""

_WITH_CITY = f"(SELECT p.*, {_city()} AS city FROM {_recent_posts()} p LEFT JOIN cities c ON p.subreddit = c.subreddit)"

CITY_SENTIMENT_SHARE_SQL = f"""
WITH pairs AS (SELECT city, sentiment, count(*) AS count FROM {_WITH_CITY} GROUP BY city, sentiment),
totals AS (SELECT city, sum(count) AS total FROM pairs GROUP BY city)
SELECT p.city, p.sentiment, p.count, CAST(t.total AS BIGINT) AS total,
       round_even(CAST(p.count AS DOUBLE) * CAST(100 AS DOUBLE) / CAST(t.total AS DOUBLE) * CAST(10 AS DOUBLE), 0)
         / CAST(10 AS DOUBLE) AS percentage
FROM pairs p JOIN totals t ON p.city = t.city WHERE p.sentiment IS NOT NULL"""

CITY_RANKING_SQL = f"""
WITH m AS (SELECT city, {_mean(f"sum({_k('compound')})", 'count(compound)')} AS compound
           FROM {_WITH_CITY} GROUP BY city)
SELECT city, compound,
       CASE WHEN compound > 0.05 THEN 'positive' WHEN compound < -0.05 THEN 'negative' ELSE 'neutral' END AS mood,
       row_number() OVER (ORDER BY compound DESC NULLS LAST, city) AS rank
FROM m"""

POST_LABEL_COUNTS_SQL = f"""
SELECT sentiment, count(*) AS count FROM {_recent_posts()} WHERE sentiment IS NOT NULL GROUP BY sentiment"""

COMMENT_LABEL_COUNTS_SQL = f"""
SELECT sentiment, count(*) AS count FROM {_recent_comments()} WHERE sentiment IS NOT NULL GROUP BY sentiment"""

BUCKET_BREAKDOWN_SQL = f"""
WITH b(bucket, ordinal) AS (VALUES {", ".join(f"('{b}', {i})" for i, b in enumerate(BUCKET_ORDER))}),
n AS (SELECT coalesce(sentiment_bucket, sentiment) AS bucket, count(*) AS count FROM {_recent_posts()} GROUP BY 1)
SELECT b.bucket, CAST(b.ordinal AS INTEGER) AS ordinal, CAST(coalesce(n.count, 0) AS BIGINT) AS count
FROM b LEFT JOIN n ON b.bucket = n.bucket"""

COMPONENT_MEANS_SQL = f"""
WITH a AS (SELECT count(*) AS n, sum(coalesce({_k('positive')}, 0)) AS p, sum(coalesce({_k('neutral')}, 0)) AS u,
                  sum(coalesce({_k('negative')}, 0)) AS g FROM {_recent_posts()})
SELECT 'positive' AS component, {_mean('p', 'n')} AS avg FROM a
UNION ALL SELECT 'neutral', {_mean('u', 'n')} FROM a
UNION ALL SELECT 'negative', {_mean('g', 'n')} FROM a"""

SOURCE_SENTIMENT_SQL = f"""
WITH pairs AS (SELECT source, sentiment, count(*) AS posts FROM {_recent_posts()} GROUP BY source, sentiment)
SELECT source, sentiment, posts,
       CAST(posts AS DOUBLE) * CAST(100 AS DOUBLE) / CAST(sum(posts) OVER (PARTITION BY source) AS DOUBLE) AS share
FROM pairs"""

_PER_POST_COMMENTS = f"""(SELECT post_id, count(*) AS comments, sum({_k('compound')}) AS ccs, count(compound) AS ccn
                         FROM comment_store GROUP BY post_id)"""

CITY_SCORECARD_SQL = f"""
WITH kept AS {_WITH_CITY},
means AS (SELECT city, count(*) AS posts, count(*) FILTER (WHERE sentiment = 'Positive') AS pc,
                 count(*) FILTER (WHERE sentiment = 'Negative') AS nc, sum({_k('compound')}) AS cs,
                 count(compound) AS cn FROM kept GROUP BY city),
threads AS (SELECT k.city, sum(t.comments) AS comments, sum(t.ccs) AS ccs, sum(t.ccn) AS ccn
            FROM kept k JOIN {_PER_POST_COMMENTS} t ON k.post_id = t.post_id GROUP BY k.city),
out AS (SELECT m.city, m.posts, {_pct('pc', 'm.posts')} AS positive_pct, {_pct('nc', 'm.posts')} AS negative_pct,
               {_mean('cs', 'cn')} AS avg_compound, CAST(coalesce(t.comments, 0) AS BIGINT) AS comments,
               {_mean('t.ccs', 't.ccn')} AS avg_comment_compound
        FROM means m LEFT JOIN threads t ON m.city = t.city)
SELECT *, row_number() OVER (ORDER BY avg_compound DESC NULLS LAST, city) AS rank FROM out"""

THREAD_SENTIMENT_SQL = f"""
SELECT p.post_id, p.subreddit, p.compound, CAST(t.comments AS BIGINT) AS comments,
       {_mean('t.ccs', 't.ccn')} AS avg_comment_compound, {_mean('t.ccs', 't.ccn')} - p.compound AS gap
FROM post_store p JOIN {_PER_POST_COMMENTS} t ON p.post_id = t.post_id"""

CLEAN_TEXT_SQL = f"""
SELECT post_id, trim(regexp_replace(regexp_replace(full_text, 'http[^{WS}]+|www.[^{WS}]+', '', 'g'),
                                   '[{WS}]+', ' ', 'g'), ' ') AS clean_text
FROM post_store"""

POST_TOKENS_SQL = f"SELECT post_id, {_tokens('full_text')} AS tokens FROM post_store"


def _top_keywords(source: str, column: str) -> str:
    return f"""
WITH w AS (SELECT unnest({_tokens(column)}) AS keyword FROM {source}),
c AS (SELECT keyword, count(*) AS count FROM w GROUP BY keyword)
SELECT keyword, count, row_number() OVER (ORDER BY count DESC, keyword) AS rank
FROM c ORDER BY count DESC, keyword LIMIT 40"""


TOP_POST_KEYWORDS_SQL = _top_keywords(_recent_posts(), "full_text")
TOP_COMMENT_KEYWORDS_SQL = _top_keywords(_recent_comments(), "body")

KEYWORD_SENTIMENT_SQL = f"""
WITH w AS (SELECT post_id, {_k('compound')} AS c, unnest({_tokens('full_text')}) AS keyword FROM {_recent_posts()}),
pp AS (SELECT post_id, keyword, count(*) AS occ, any_value(c) AS c FROM w GROUP BY post_id, keyword)
SELECT keyword, count(*) AS posts, CAST(sum(occ) AS BIGINT) AS occurrences, {_mean('sum(c)', 'count(c)')} AS avg_compound
FROM pp GROUP BY keyword"""

POST_ENGAGEMENT_SQL = """
SELECT post_id, CAST(coalesce(score, 0) + 2 * coalesce(num_comments, 0) AS BIGINT) AS engagement,
       compound, score, num_comments, sentiment, title FROM post_store"""

DAILY_LABEL_COUNTS_SQL = f"""
SELECT CAST({_utc('created_utc')} AS DATE) AS date, sentiment, count(*) AS count
FROM {_recent_posts()} WHERE sentiment IS NOT NULL AND created_utc IS NOT NULL GROUP BY 1, 2"""


def _daily(source: str, by: str = "") -> str:
    sel = f"{by}, " if by else ""
    part = f"PARTITION BY {by}" if by else ""
    lags = [f"avg_compound" if i == 0 else f"lag(avg_compound, {i}) OVER w" for i in range(7)]
    total = "CAST(0 AS DOUBLE)" + "".join(f" + coalesce({v}, CAST(0 AS DOUBLE))" for v in lags)
    count = "0" + "".join(f" + CASE WHEN {v} IS NOT NULL THEN 1 ELSE 0 END" for v in lags)
    return f"""
WITH d AS (SELECT {sel}CAST({_utc('created_utc')} AS DATE) AS day, count(*) AS posts,
                  sum({_k('compound')}) AS cs, count(compound) AS cn
           FROM {source} WHERE created_utc IS NOT NULL GROUP BY {sel}day),
span AS (SELECT {sel}min(day) AS lo, max(day) AS hi FROM d {'GROUP BY ' + by if by else ''}),
spine AS (SELECT {sel}CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
series AS (SELECT {'s.' + by + ', ' if by else ''}s.day, CAST(coalesce(d.posts, 0) AS BIGINT) AS posts,
                  {_mean('d.cs', 'd.cn')} AS avg_compound
           FROM spine s LEFT JOIN d ON s.day = d.day {'AND s.' + by + ' = d.' + by if by else ''})
SELECT {sel}day, posts, avg_compound,
       CASE WHEN ({count}) > 0 THEN ({total}) / ({count}) END AS rolling_7d
FROM series WINDOW w AS ({part} ORDER BY day)"""


DAILY_TREND_SQL = f"SELECT day, posts, avg_compound FROM ({_daily(_recent_posts())})"
ROLLING_SENTIMENT_SQL = _daily(_recent_posts())
CITY_DAILY_TREND_SQL = _daily(_WITH_CITY, "city")

WEEKDAY_HOUR_HEATMAP_SQL = f"""
WITH cells AS (SELECT CAST(isodow({_utc('created_utc')}) - 1 AS INTEGER) AS weekday,
                      hour({_utc('created_utc')}) AS hour, {_k('compound')} AS c
               FROM {_recent_posts()} WHERE created_utc IS NOT NULL),
days(weekday, dow) AS (VALUES (0, 'Monday'), (1, 'Tuesday'), (2, 'Wednesday'), (3, 'Thursday'),
                              (4, 'Friday'), (5, 'Saturday'), (6, 'Sunday'))
SELECT CAST(d.weekday AS INTEGER) AS weekday, d.dow,
       {", ".join(f"CAST(sum(c) FILTER (WHERE hour = {h}) AS DOUBLE) / CAST(count(c) FILTER (WHERE hour = {h}) AS DOUBLE) / CAST(1000 AS DOUBLE) AS h{h}" for h in range(24))}
FROM days d LEFT JOIN cells ON d.weekday = cells.weekday GROUP BY d.weekday, d.dow"""


def _compound_histogram(source: str) -> str:
    return f"""
SELECT CAST(least(29, floor((CAST(round(compound * 1000) AS BIGINT) + 1000) * 30 / CAST(2000 AS DOUBLE))) AS INTEGER) AS bin,
       sentiment, count(*) AS count
FROM {source} WHERE compound IS NOT NULL GROUP BY 1, 2"""


POST_COMPOUND_HISTOGRAM_SQL = _compound_histogram(_recent_posts())
COMMENT_COMPOUND_HISTOGRAM_SQL = _compound_histogram(_recent_comments())

ENGAGEMENT_HISTOGRAM_SQL = f"""
WITH e AS (SELECT CAST(coalesce(score, 0) + 2 * coalesce(num_comments, 0) AS BIGINT) AS engagement FROM {_recent_posts()}),
b AS (SELECT min(engagement) AS lo, max(engagement) AS hi FROM e)
SELECT CAST(CASE WHEN hi = lo THEN 0 ELSE least(29, (engagement - lo) * 30 // (hi - lo)) END AS INTEGER) AS bin,
       count(*) AS count, any_value(lo) AS lo, any_value(hi) AS hi
FROM e, b GROUP BY 1"""


def _post_previews(where: str, order: str) -> str:
    return f"""
SELECT row_number() OVER (ORDER BY {order}, created_utc DESC NULLS LAST, post_id) AS rank, post_id,
       substring(title, 1, 80) || '...' AS title_preview,
       CASE WHEN text <> '' THEN substring(text, 1, 300) || '...' END AS text_preview,
       score, sentiment, compound, author, created_utc, num_comments, permalink
FROM {_recent_posts()} WHERE {where}
ORDER BY {order}, created_utc DESC NULLS LAST, post_id LIMIT 10"""


MOST_POSITIVE_POSTS_SQL = _post_previews("sentiment = 'Positive' AND compound IS NOT NULL", "compound DESC")
MOST_NEGATIVE_POSTS_SQL = _post_previews("sentiment = 'Negative' AND compound IS NOT NULL", "compound")
MOST_POPULAR_POSTS_SQL = _post_previews("score IS NOT NULL", "score DESC")

MOST_NEGATIVE_COMMENTS_SQL = f"""
SELECT row_number() OVER (ORDER BY compound, created_utc DESC NULLS LAST, comment_id) AS rank, comment_id, compound,
       replace(substring(coalesce(body, ''), 1, 180), chr(10), ' ') || '…' AS preview, permalink
FROM {_recent_comments()} WHERE compound IS NOT NULL
ORDER BY compound, created_utc DESC NULLS LAST, comment_id LIMIT 10"""


# Exact sums of scores, as the jobs add them.
_SCORE = "CAST(compound AS DECIMAL(18,16))"
_PARENT = "coalesce(p.subreddit, c.subreddit)"
_NO_TIME = "TIMESTAMPTZ '1970-01-01 00:00:00+00'"

SENTIMENT_SPIKES_SQL = f"""
WITH named AS (
  SELECT {_city()} AS city, CAST({_utc('p.created_utc')} AS DATE) AS day, p.compound
  FROM post_store p LEFT JOIN cities c ON p.subreddit = c.subreddit WHERE p.created_utc IS NOT NULL),
daily AS (SELECT city, day, count(*) AS posts, avg({_SCORE}) AS avg_compound FROM named GROUP BY city, day),
level AS (
  SELECT d.city, d.day, any_value(d.posts) AS posts, any_value(d.avg_compound) AS avg_compound,
         avg(b.avg_compound) AS baseline, stddev_samp(b.avg_compound) AS spread, count(b.avg_compound) AS known
  FROM daily d JOIN daily b ON b.city = d.city AND b.day BETWEEN d.day - 30 AND d.day - 1
  GROUP BY d.city, d.day)
SELECT city, day, posts, avg_compound, baseline, spread, avg_compound - baseline AS deviation
FROM level WHERE known >= 7 AND abs(avg_compound - baseline) > 2 * spread + 0.000001"""

DEPTH_SENTIMENT_SQL = f"""
SELECT {_PARENT} AS subreddit, coalesce(c.depth, 0) AS depth, count(*) AS comments,
       avg({_SCORE.replace('compound', 'c.compound')}) AS avg_compound
FROM comment_store c LEFT JOIN post_store p ON p.post_id = c.post_id GROUP BY 1, 2"""

MOOD_AT_COMMENT_SQL = f"""
WITH c AS (
  SELECT c.comment_id, {_PARENT} AS subreddit, c.compound, nullif(c.created_utc, {_NO_TIME}) AS at
  FROM comment_store c LEFT JOIN post_store p ON p.post_id = c.post_id),
m AS (
  SELECT c.comment_id, count(*) AS posts, avg({_SCORE.replace('compound', 'p.compound')}) AS mood
  FROM c JOIN post_store p ON p.subreddit = c.subreddit AND p.compound IS NOT NULL
       AND p.created_utc BETWEEN c.at - INTERVAL 168 HOURS AND c.at
  GROUP BY c.comment_id)
SELECT c.comment_id, c.subreddit, c.compound, coalesce(m.posts, 0) AS posts, m.mood, c.compound - m.mood AS gap
FROM c LEFT JOIN m ON m.comment_id = c.comment_id"""

TRENDING_KEYWORDS_SQL = f"""
WITH dated AS (
  SELECT post_id, subreddit, CAST(date_trunc('week', {_utc('created_utc')}) AS DATE) AS week, full_text
  FROM post_store WHERE created_utc IS NOT NULL),
totals AS (SELECT subreddit, week, count(*) AS n FROM dated GROUP BY 1, 2),
uses AS (SELECT DISTINCT post_id, subreddit, week, unnest({_tokens('full_text')}) AS keyword FROM dated),
words AS (SELECT subreddit, week, keyword, count(*) AS posts FROM uses GROUP BY 1, 2, 3),
known AS (
  SELECT t.subreddit, t.week, any_value(t.n) AS n, sum(b.n) AS nb FROM totals t
  JOIN totals b ON b.subreddit = t.subreddit AND b.week BETWEEN t.week - 28 AND t.week - 7 GROUP BY 1, 2),
risen AS (
  SELECT w.subreddit, w.week, w.keyword, any_value(w.posts) AS posts, any_value(k.n) AS n, any_value(k.nb) AS nb,
         coalesce(sum(b.posts), 0) AS pb
  FROM words w JOIN known k ON k.subreddit = w.subreddit AND k.week = w.week
  LEFT JOIN words b ON b.subreddit = w.subreddit AND b.keyword = w.keyword AND b.week BETWEEN w.week - 28 AND w.week - 7
  GROUP BY 1, 2, 3),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY subreddit, week ORDER BY posts * nb - pb * n DESC, keyword) AS rank
  FROM risen WHERE posts * nb > pb * n)
SELECT subreddit, week, rank, keyword, posts, posts / n AS share, pb / nb AS before, posts / n - pb / nb AS rise
FROM ranked WHERE rank <= 10"""

AUTHOR_SESSIONS_SQL = f"""
WITH timed AS (
  SELECT *, lag(created_utc) OVER w AS last_at FROM comment_store
  WHERE author <> '[deleted]' AND created_utc <> {_NO_TIME}
  WINDOW w AS (PARTITION BY author ORDER BY created_utc, comment_id)),
numbered AS (
  SELECT *, sum(CASE WHEN last_at IS NULL OR created_utc >= last_at + INTERVAL 60 MINUTES THEN 1 ELSE 0 END)
            OVER (PARTITION BY author ORDER BY created_utc, comment_id ROWS UNBOUNDED PRECEDING) AS sitting
  FROM timed)
SELECT author, min(created_utc) AS started_at, max(created_utc) AS ended_at, count(*) AS comments,
       count(DISTINCT post_id) AS posts, avg({_SCORE}) AS avg_compound,
       (array_agg(compound ORDER BY created_utc DESC, comment_id DESC))[1]
       - (array_agg(compound ORDER BY created_utc, comment_id))[1] AS drift
FROM numbered GROUP BY author, sitting"""

LISTING_MOVEMENT_SQL = """
WITH seen AS (
  SELECT subreddit, source, run_id, id, position, score FROM raw_listings WHERE id <> ''
  QUALIFY row_number() OVER (PARTITION BY subreddit, source, run_id, id ORDER BY position) = 1),
runs AS (
  SELECT subreddit, source, run_id, lag(run_id) OVER (PARTITION BY subreddit, source ORDER BY run_id) AS before
  FROM (SELECT DISTINCT subreddit, source, run_id FROM seen)),
now AS (SELECT r.before, s.* FROM seen s JOIN runs r USING (subreddit, source, run_id) WHERE r.before IS NOT NULL),
was AS (SELECT r.run_id AS next, s.* FROM seen s JOIN runs r
        ON r.subreddit = s.subreddit AND r.source = s.source AND r.before = s.run_id)
SELECT coalesce(n.subreddit, w.subreddit) AS subreddit, coalesce(n.source, w.source) AS source,
       coalesce(n.run_id, w.next) AS run_id, coalesce(n.id, w.id) AS id, coalesce(n.before, w.run_id) AS previous_run_id,
       CASE WHEN w.id IS NULL THEN 'entered' WHEN n.id IS NULL THEN 'left' WHEN n.position < w.position THEN 'rose'
            WHEN n.position > w.position THEN 'fell' ELSE 'stayed' END AS state,
       n.position AS position, w.position AS previous_position, n.score - w.score AS votes
FROM now n FULL JOIN was w ON w.subreddit = n.subreddit AND w.source = n.source AND w.next = n.run_id AND w.id = n.id"""

POST_HISTORY_SQL = """
WITH seen AS (
  SELECT * FROM raw_listings WHERE id <> '' QUALIFY row_number() OVER (PARTITION BY run_id, id ORDER BY
    CASE source WHEN 'hot' THEN 1 WHEN 'new' THEN 2 WHEN 'top' THEN 3 ELSE 4 END, position, subreddit) = 1),
marked AS (
  SELECT *, CASE WHEN lag(run_id) OVER w IS NOT NULL
    AND lag(subreddit) OVER w IS NOT DISTINCT FROM subreddit AND lag(title) OVER w IS NOT DISTINCT FROM title
    AND lag(selftext) OVER w IS NOT DISTINCT FROM selftext AND lag(author) OVER w IS NOT DISTINCT FROM author
    AND lag(score) OVER w IS NOT DISTINCT FROM score AND lag(upvote_ratio) OVER w IS NOT DISTINCT FROM upvote_ratio
    AND lag(num_comments) OVER w IS NOT DISTINCT FROM num_comments THEN 0 ELSE 1 END AS changed
  FROM seen WINDOW w AS (PARTITION BY id ORDER BY fetched_at, run_id)),
numbered AS (SELECT *, CAST(sum(changed) OVER (PARTITION BY id ORDER BY fetched_at, run_id ROWS UNBOUNDED PRECEDING) AS BIGINT) AS version
             FROM marked),
spans AS (
  SELECT id AS post_id, version, min(fetched_at) AS valid_from, count(*) AS sightings, any_value(subreddit) AS subreddit,
         any_value(title) AS title, any_value(selftext) AS selftext, any_value(author) AS author, any_value(score) AS score,
         any_value(upvote_ratio) AS upvote_ratio, any_value(num_comments) AS num_comments
  FROM numbered GROUP BY id, version)
SELECT post_id, version, valid_from, lead(valid_from) OVER (PARTITION BY post_id ORDER BY version) AS valid_to,
       sightings, subreddit, title, selftext, author, score, upvote_ratio, num_comments
FROM spans"""

AUDIT_COLLECTION_SQL = """
WITH runs AS (SELECT run_id FROM raw_listings UNION SELECT run_id FROM raw_comments),
frame AS (SELECT run_id, subreddit FROM runs, (SELECT DISTINCT subreddit FROM cities)),
l AS (SELECT *, count(*) AS n FROM raw_listings GROUP BY ALL),
c AS (SELECT *, count(*) AS n FROM raw_comments GROUP BY ALL),
posts AS (
  SELECT run_id, subreddit, list(DISTINCT source) AS sources, count(DISTINCT nullif(id, '')) AS posts,
         count(*) FILTER (WHERE coalesce(id, '') = '') AS no_id, sum(n - 1) AS copies FROM l GROUP BY 1, 2),
comments AS (SELECT run_id, subreddit, count(DISTINCT nullif(id, '')) AS comments, sum(n - 1) AS copies FROM c GROUP BY 1, 2)
SELECT f.run_id, f.subreddit,
       list_filter(['hot', 'new', 'top'], lambda s: NOT coalesce(list_contains(p.sources, s), FALSE)) AS missing,
       coalesce(p.posts, 0) AS posts, coalesce(c.comments, 0) AS comments, coalesce(p.no_id, 0) AS no_id,
       CAST(coalesce(p.copies, 0) + coalesce(c.copies, 0) AS BIGINT) AS copies
FROM frame f LEFT JOIN posts p ON p.run_id = f.run_id AND p.subreddit = f.subreddit
LEFT JOIN comments c ON c.run_id = f.run_id AND c.subreddit = f.subreddit"""

PRUNE_STORES_SQL = f"""
WITH cutoff AS (SELECT max(created_utc) - INTERVAL {24 * DEFAULT_KEEP_DAYS} HOURS AS at FROM post_store),
c AS (
  SELECT c.comment_id, c.created_utc, p.post_id IS NOT NULL AS stored, p.created_utc AS post_time
  FROM comment_store c LEFT JOIN post_store p ON p.post_id = c.post_id)
SELECT 'post' AS kind, post_id AS id, created_utc FROM post_store, cutoff WHERE created_utc < cutoff.at
UNION ALL
SELECT 'comment', comment_id, created_utc FROM c, cutoff
WHERE CASE WHEN stored THEN post_time < cutoff.at ELSE created_utc < cutoff.at AND created_utc <> {_NO_TIME} END"""

EXPORT_STORES_SQL = "SELECT * FROM post_store"

LIVE_COMMENT_RATES_SQL = f"""
WITH known AS (SELECT subreddit, id, min({_epoch('created_utc')}) AS first FROM raw_comments WHERE created_utc IS NOT NULL GROUP BY 1, 2)
SELECT subreddit, date_trunc('hour', first) AS hour, count(*) AS comments FROM known GROUP BY 1, 2"""
