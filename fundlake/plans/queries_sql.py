"""Reference SQL for the named queries, in DuckDB's dialect.

Each constant is a complete query over the raw tables registered as views
under their own names (index_pages, company_profiles, statement_lines,
news_feed, news_payloads). They restate what each query returns in plain SQL,
written independently of the DataFrame code, and serve as its test oracle.
Shared steps are common table expressions defined once below.
"""

from __future__ import annotations

# ---------------------------------------------------------------- shared steps

_UNIVERSE = r"""
page_tables AS (
  SELECT page_id,
         list_filter(string_split_regex(html, '(?i)<table\b')[2:],
                     lambda x: regexp_matches(split_part(x, '>', 1), '(?i)\bclass\s*=\s*["''][^"'']*wikitable')
                      AND regexp_matches(split_part(x, '>', 1), '(?i)\bclass\s*=\s*["''][^"'']*sortable')) AS t
  FROM index_pages
),
page_bodies AS (
  SELECT page_id, regexp_extract(t[1], '(?is)^[^>]*>(.*?)(?:</table\s*>|$)', 1) AS body
  FROM page_tables WHERE len(t) > 0
),
page_rows AS (
  SELECT page_id, unnest(r) AS row_html, generate_subscripts(r, 1) - 1 AS row_pos
  FROM (SELECT page_id, string_split_regex(body, '(?i)<tr\b') AS r FROM page_bodies)
),
candidates AS (
  SELECT page_id, row_pos,
         regexp_replace(
           replace(replace(replace(replace(replace(
             regexp_replace(regexp_extract(row_html, '(?is)<td\b[^>]*>(.*?)(?:</td\s*>|<td\b|<th\b|</tr\s*>|$)', 1), '<[^>]*>', '', 'g'),
             '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&'),
           '^\s+|\s+$', '', 'g') AS ticker
  FROM page_rows
  WHERE row_pos > 0 AND regexp_matches(row_html, '(?i)<td\b')
),
first_seen AS (
  SELECT ticker, min(page_id * 1000000000 + row_pos) AS k FROM candidates WHERE ticker <> '' GROUP BY ticker
),
universe AS (
  SELECT ticker, CAST(row_number() OVER (ORDER BY k) - 1 AS BIGINT) AS universe_pos FROM first_seen
)"""

_FEED_LANDING = r"""
news_latest AS (
  SELECT ticker, fetch_id FROM (
    SELECT ticker, fetch_id,
           row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM (SELECT DISTINCT ticker, fetch_id, fetched_at FROM news_feed))
  WHERE rn = 1
),
news_landing AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT n.*, row_number() OVER (PARTITION BY n.ticker, n.feed_pos ORDER BY n.fetch_id) AS rn
    FROM news_feed n JOIN news_latest l ON n.ticker = l.ticker AND n.fetch_id = l.fetch_id
    WHERE n.feed_pos BETWEEN 0 AND 9)
  WHERE rn = 1
)"""


def _scores_from(landing: str) -> str:
    """Usable 32-bit scores, per-ticker sums and sentiment figures over a landing table."""
    return r"""
scores AS (
  SELECT ticker, feed_pos, score FROM (
    SELECT ticker, feed_pos,
           CASE WHEN regexp_full_match(regexp_replace(overall_sentiment_score, '^\s+|\s+$', '', 'g'),
                                       '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(regexp_replace(overall_sentiment_score, '^\s+|\s+$', '', 'g') AS FLOAT) END AS score
    FROM LANDING)
  WHERE score IS NOT NULL AND isfinite(score)
),
sums AS (
  SELECT ticker, count(*) AS n_scores, sum(CAST(score AS DOUBLE)) AS sentiment_sum FROM scores GROUP BY ticker
),
averages AS (
  SELECT ticker, sentiment_sum / 10.0 AS average_sentiment FROM sums
)""".replace("LANDING", landing)


_NEWS_LANDING = _FEED_LANDING + "," + _scores_from("news_landing")

# Raw responses: usable ones (a JSON object whose feed is a non-empty array),
# with bare-number scores quoted so their literal text survives parsing.
_PAYLOADS = r"""
usable_payloads AS (
  SELECT fetch_id, ticker, fetched_at,
         regexp_replace(payload, '("overall_sentiment_score"\s*:\s*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)',
                        '\1"\2"', 'g') AS quoted
  FROM news_payloads
  WHERE json_valid(payload) AND json_type(payload, '$.feed') = 'ARRAY' AND json_array_length(payload, '$.feed') > 0
),
payload_items AS (
  SELECT fetch_id, ticker, fetched_at, unnest(items) AS a, generate_subscripts(items, 1) - 1 AS feed_pos
  FROM (SELECT *, json_extract(quoted, '$.feed[*]') AS items FROM usable_payloads)
),
payload_rows AS (
  SELECT ticker, CAST(feed_pos AS INTEGER) AS feed_pos, fetch_id, fetched_at,
         s.title, s.url, s.time_published, s.authors, s.summary, s.source, s.category_within_source,
         s.source_domain, s.topics, s.overall_sentiment_score, s.overall_sentiment_label, s.ticker_sentiment
  FROM (SELECT *, json_transform(a, '{"title":"VARCHAR","url":"VARCHAR","time_published":"VARCHAR",
          "authors":["VARCHAR"],"summary":"VARCHAR","source":"VARCHAR","category_within_source":"VARCHAR",
          "source_domain":"VARCHAR","topics":[{"topic":"VARCHAR","relevance_score":"VARCHAR"}],
          "overall_sentiment_score":"VARCHAR","overall_sentiment_label":"VARCHAR",
          "ticker_sentiment":[{"ticker":"VARCHAR","relevance_score":"VARCHAR","ticker_sentiment_score":"VARCHAR",
                               "ticker_sentiment_label":"VARCHAR"}]}') AS s
        FROM payload_items)
),
payload_latest AS (
  SELECT ticker, fetch_id FROM (
    SELECT ticker, fetch_id, row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM usable_payloads)
  WHERE rn = 1
),
merged_landing AS (
  SELECT ticker, feed_pos, fetch_id, fetched_at, title, url, time_published, authors, summary, source,
         category_within_source, source_domain, topics, overall_sentiment_score, overall_sentiment_label,
         ticker_sentiment
  FROM news_landing WHERE ticker NOT IN (SELECT ticker FROM payload_latest)
  UNION ALL
  SELECT r.* FROM payload_rows r JOIN payload_latest l ON l.ticker = r.ticker AND l.fetch_id = r.fetch_id
  WHERE r.feed_pos < 10
)"""

_STATEMENT_LANDING = r"""
st_latest AS (
  SELECT ticker, max(fetched_at) AS fetched_at FROM statement_lines GROUP BY ticker
),
st_cells AS (
  SELECT s.ticker, s.metric, CAST(s.period_end AT TIME ZONE 'UTC' AS DATE) AS report_date,
         CASE WHEN isfinite(s.value) THEN s.value END AS value
  FROM statement_lines s JOIN st_latest l ON s.ticker = l.ticker AND s.fetched_at = l.fetched_at
),
st_cell AS (
  SELECT ticker, report_date, metric,
         (count(value) > 0 AND count(value) < count(*)) OR coalesce(min(value) <> max(value), false) AS conflict,
         min(value) AS lo
  FROM st_cells GROUP BY ticker, report_date, metric
),
landing_cells AS (
  SELECT ticker, report_date, metric, CASE WHEN NOT conflict THEN lo END AS value, conflict FROM st_cell
),
reports AS (
  SELECT ticker, report_date,
         max(value) FILTER (WHERE metric = 'Total Revenue') AS total_revenue,
         max(value) FILTER (WHERE metric = 'Net Income') AS net_income,
         max(value) FILTER (WHERE metric = 'Total Expenses') AS total_expenses,
         max(value) FILTER (WHERE metric = 'Total Revenue') - max(value) FILTER (WHERE metric = 'Total Expenses') AS gross_profit,
         max(value) FILTER (WHERE metric = 'Basic EPS') AS eps,
         bool_or(conflict) AS duplicated
  FROM landing_cells GROUP BY ticker, report_date
)"""

_STAR = r"""
no_reports AS (
  SELECT ticker, universe_pos FROM universe WHERE ticker NOT IN (SELECT ticker FROM statement_lines)
),
no_sentiment AS (
  SELECT ticker, universe_pos FROM universe WHERE ticker NOT IN (SELECT ticker FROM sums)
),
skipped AS (
  SELECT ticker, 'no_sentiment' AS reason, universe_pos FROM no_sentiment
  UNION ALL
  SELECT ticker, 'no_reports' AS reason, universe_pos FROM no_reports
),
eligible AS (
  SELECT ticker, universe_pos FROM universe WHERE ticker NOT IN (SELECT ticker FROM skipped)
),
ticker_flags AS (
  SELECT c.ticker,
         NOT (bool_or(metric = 'Total Revenue') AND bool_or(metric = 'Total Expenses')
              AND bool_or(metric = 'Net Income') AND bool_or(metric = 'Basic EPS')) AS missing
  FROM landing_cells c GROUP BY c.ticker
),
row_flags AS (
  SELECT ticker, bool_or(total_revenue IS NULL OR total_expenses IS NULL OR duplicated) AS bad
  FROM reports GROUP BY ticker
),
incomplete AS (
  SELECT e.ticker, e.universe_pos FROM eligible e
  JOIN ticker_flags t ON t.ticker = e.ticker JOIN row_flags r ON r.ticker = e.ticker
  WHERE t.missing OR r.bad
),
enriched AS (
  SELECT e.ticker, coalesce(p.long_name, 'N/A') AS company_name, p.sector
  FROM eligible e JOIN company_profiles p ON p.ticker = e.ticker
),
dim_ticker AS (
  SELECT e.ticker, e.company_name, e.sector, a.average_sentiment
  FROM enriched e JOIN averages a ON a.ticker = e.ticker
  WHERE e.ticker NOT IN (SELECT ticker FROM incomplete)
),
dim_report AS (
  SELECT ticker, report_date, total_revenue, net_income, total_expenses, gross_profit, eps
  FROM reports WHERE ticker IN (SELECT ticker FROM dim_ticker)
),
fact_analysis AS (
  SELECT CAST(row_number() OVER (ORDER BY u.universe_pos, r.report_date DESC) AS BIGINT) AS fact_id,
         r.ticker, r.report_date
  FROM dim_report r JOIN universe u ON u.ticker = r.ticker
),
star_join AS (
  SELECT f.fact_id, f.ticker, f.report_date, t.company_name, t.sector, t.average_sentiment,
         r.total_revenue, r.net_income, r.total_expenses, r.gross_profit, r.eps
  FROM fact_analysis f
  JOIN dim_report r ON r.ticker = f.ticker AND r.report_date = f.report_date
  JOIN dim_ticker t ON t.ticker = f.ticker
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(p.strip("\n") for p in parts) + "\n"


# ---------------------------------------------------------------- universe and landings

UNIVERSE_INGEST_SQL = _with(_UNIVERSE) + "SELECT ticker, universe_pos FROM universe"

NEWS_FEED_LANDING_SQL = _with(_NEWS_LANDING) + """
SELECT ticker, feed_pos, fetch_id, fetched_at, title, url, time_published, authors, summary, source,
       category_within_source, source_domain, topics, overall_sentiment_score, overall_sentiment_label,
       ticker_sentiment
FROM news_landing"""

REPORT_METRICS_SQL = _with(_STATEMENT_LANDING) + """
SELECT ticker, report_date, total_revenue, net_income, total_expenses, gross_profit, eps FROM reports"""

LATEST_REPORT_SQL = _with(_STATEMENT_LANDING) + """
SELECT ticker, report_date, total_revenue, net_income FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY report_date DESC) AS rn FROM reports)
WHERE rn = 1"""

FINANCIALS_DESCRIBE_SQL = _with(_STATEMENT_LANDING) + """
SELECT ticker, metric, count(value) AS n_values, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS min_value, max(value) AS max_value
FROM landing_cells GROUP BY ticker, metric"""

# ---------------------------------------------------------------- sentiment

SENTIMENT_SCORES_SQL = _with(_NEWS_LANDING) + "SELECT ticker, feed_pos, score FROM scores"

SENTIMENT_SUM_BY_TICKER_SQL = _with(_NEWS_LANDING) + "SELECT ticker, n_scores, sentiment_sum FROM sums"

AVERAGE_SENTIMENT_SQL = _with(_NEWS_LANDING) + "SELECT ticker, average_sentiment FROM averages"

MEAN_SENTIMENT_SQL = _with(_NEWS_LANDING) + """
SELECT ticker, n_scores, sentiment_sum / n_scores AS mean_sentiment FROM sums"""

TOP_SENTIMENT_SQL = _with(_UNIVERSE, _NEWS_LANDING) + """
SELECT CAST(row_number() OVER (ORDER BY s.sentiment_sum DESC, u.universe_pos) AS INTEGER) AS rank,
       s.ticker, s.sentiment_sum, s.sentiment_sum / 10.0 AS average_sentiment
FROM sums s JOIN universe u ON u.ticker = s.ticker
ORDER BY rank LIMIT 5"""

SENTIMENT_LOOKUP_SQL = _with(_UNIVERSE, _NEWS_LANDING) + """
SELECT u.ticker, coalesce(a.average_sentiment, 0.0) AS average_sentiment
FROM universe u LEFT JOIN averages a ON a.ticker = u.ticker"""

SENTIMENT_LABEL_MIX_SQL = _with(_NEWS_LANDING) + """
SELECT ticker, overall_sentiment_label AS label, count(*) AS n_articles,
       count(*) / sum(count(*)) OVER (PARTITION BY ticker) AS share
FROM news_landing GROUP BY ticker, overall_sentiment_label"""

# ---------------------------------------------------------------- reject lists and the star

TICKERS_WITHOUT_NEWS_SQL = _with(_UNIVERSE) + """
SELECT ticker, universe_pos FROM universe WHERE ticker NOT IN (SELECT ticker FROM news_feed)"""

TICKERS_WITHOUT_REPORTS_SQL = _with(_UNIVERSE) + """
SELECT ticker, universe_pos FROM universe WHERE ticker NOT IN (SELECT ticker FROM statement_lines)"""

_STAR_ALL = (_UNIVERSE, _NEWS_LANDING, _STATEMENT_LANDING, _STAR)

TICKERS_WITHOUT_SENTIMENT_SQL = _with(*_STAR_ALL) + "SELECT ticker, universe_pos FROM no_sentiment"

SKIPPED_TICKERS_SQL = _with(*_STAR_ALL) + "SELECT ticker, reason, universe_pos FROM skipped"

ELIGIBLE_TICKERS_SQL = _with(*_STAR_ALL) + "SELECT ticker, universe_pos FROM eligible"

INCOMPLETE_TICKERS_SQL = _with(*_STAR_ALL) + "SELECT ticker, universe_pos FROM incomplete"

COMPANY_ENRICH_SQL = _with(*_STAR_ALL) + "SELECT ticker, company_name, sector FROM enriched"

DIM_TICKER_SQL = _with(*_STAR_ALL) + "SELECT ticker, company_name, sector, average_sentiment FROM dim_ticker"

DIM_REPORT_SQL = _with(*_STAR_ALL) + """
SELECT ticker, report_date, total_revenue, net_income, total_expenses, gross_profit, eps FROM dim_report"""

FACT_ANALYSIS_SQL = _with(*_STAR_ALL) + "SELECT fact_id, ticker, report_date FROM fact_analysis"

STAR_JOIN_SQL = _with(*_STAR_ALL) + "SELECT * FROM star_join"

STAR_SCHEMA_BUILD_SQL = STAR_JOIN_SQL

EXCLUSION_REPORT_SQL = _with(*_STAR_ALL) + """
SELECT ticker, 'no_reports' AS reason, universe_pos FROM no_reports
UNION ALL SELECT ticker, 'no_sentiment', universe_pos FROM no_sentiment
UNION ALL SELECT ticker, 'no_profile', universe_pos FROM eligible
          WHERE ticker NOT IN (SELECT ticker FROM company_profiles)
UNION ALL SELECT ticker, 'incomplete', universe_pos FROM incomplete"""

EXCLUDED_TICKERS_SQL = _with(*_STAR_ALL) + """
SELECT DISTINCT ticker FROM (
  SELECT ticker FROM skipped
  UNION ALL SELECT ticker FROM eligible WHERE ticker NOT IN (SELECT ticker FROM company_profiles)
  UNION ALL SELECT ticker FROM incomplete)"""

SENTIMENT_BY_SECTOR_SQL = _with(*_STAR_ALL) + """
SELECT sector, count(*) AS n_tickers, avg(average_sentiment) AS avg_sentiment FROM dim_ticker GROUP BY sector"""

TICKER_METRICS_BY_SECTOR_SQL = _with(*_STAR_ALL) + """
SELECT sector, ticker, report_date, company_name, total_revenue, net_income, total_expenses, gross_profit, eps,
       average_sentiment, fact_id
FROM star_join WHERE sector IN ('Technology', 'Energy') ORDER BY sector, ticker, report_date"""

GROSS_PROFIT_BY_QUARTER_SQL = _with(*_STAR_ALL) + """
SELECT sector, CAST(date_trunc('quarter', report_date) AS DATE) AS quarter, count(*) AS n_reports,
       sum(gross_profit) AS gross_profit
FROM star_join GROUP BY ALL"""

NET_INCOME_BY_QUARTER_SQL = _with(*_STAR_ALL) + """
SELECT sector, CAST(date_trunc('quarter', report_date) AS DATE) AS quarter, count(*) AS n_reports,
       sum(net_income) AS net_income
FROM star_join GROUP BY ALL"""

SECTOR_QUARTER_SCORECARD_SQL = _with(*_STAR_ALL) + """
SELECT sector, quarter, count(*) AS n_tickers, sum(rev) AS total_revenue, sum(gp) AS gross_profit,
       sum(ni) AS net_income, avg(s) AS avg_sentiment
FROM (SELECT sector, CAST(date_trunc('quarter', report_date) AS DATE) AS quarter, ticker,
             sum(total_revenue) AS rev, sum(gross_profit) AS gp, sum(net_income) AS ni,
             max(average_sentiment) AS s
      FROM star_join GROUP BY ALL)
GROUP BY sector, quarter"""

SECTOR_REVENUE_SHARE_SQL = _with(*_STAR_ALL) + """
SELECT sector, quarter, ticker, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY sector, quarter) <> 0
            THEN revenue / sum(revenue) OVER (PARTITION BY sector, quarter) END AS share
FROM (SELECT sector, CAST(date_trunc('quarter', report_date) AS DATE) AS quarter, ticker,
             sum(total_revenue) AS revenue
      FROM star_join GROUP BY ALL)"""

_MARGINS = r"""
margins AS (
  SELECT t.sector, t.ticker, r.report_date, r.net_income / r.total_revenue AS net_margin,
         t.average_sentiment, r.total_revenue
  FROM dim_ticker t
  JOIN (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY report_date DESC) AS rn FROM dim_report) r
    ON r.ticker = t.ticker AND r.rn = 1
  WHERE r.net_income IS NOT NULL AND r.total_revenue <> 0
)"""

NET_MARGIN_RANK_IN_SECTOR_SQL = _with(*_STAR_ALL, _MARGINS) + """
SELECT sector, ticker, report_date, net_margin,
       CAST(rank() OVER (PARTITION BY sector ORDER BY net_margin DESC) AS INTEGER) AS rank
FROM margins"""

SENTIMENT_EARNINGS_CORRELATION_SQL = _with(*_STAR_ALL, _MARGINS) + """
SELECT 'sector' AS sector_scope, sector, count(*) AS n_tickers,
       CASE WHEN count(*) >= 3 AND var_pop(average_sentiment) > 0 AND var_pop(net_margin) > 0
            THEN corr(average_sentiment, net_margin) END AS pearson
FROM margins GROUP BY sector
UNION ALL
SELECT 'all', NULL, count(*),
       CASE WHEN count(*) >= 3 AND var_pop(average_sentiment) > 0 AND var_pop(net_margin) > 0
            THEN corr(average_sentiment, net_margin) END
FROM margins"""

TOP_REVENUE_SQL = _with(_UNIVERSE, _STATEMENT_LANDING) + """
SELECT CAST(row_number() OVER (ORDER BY v DESC, universe_pos) AS INTEGER) AS rank, ticker, v AS total_revenue
FROM (SELECT r.ticker, u.universe_pos, CAST(trunc(r.total_revenue) AS BIGINT) AS v
      FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY report_date DESC) AS rn FROM reports) r
      JOIN universe u ON u.ticker = r.ticker
      WHERE r.rn = 1 AND r.total_revenue IS NOT NULL)
ORDER BY rank LIMIT 5"""

TOP_NET_INCOME_SQL = _with(_UNIVERSE, _STATEMENT_LANDING) + """
SELECT CAST(row_number() OVER (ORDER BY v DESC, universe_pos) AS INTEGER) AS rank, ticker, v AS net_income
FROM (SELECT r.ticker, u.universe_pos, CAST(trunc(r.net_income) AS BIGINT) AS v
      FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY report_date DESC) AS rn FROM reports) r
      JOIN universe u ON u.ticker = r.ticker
      WHERE r.rn = 1 AND r.net_income IS NOT NULL)
ORDER BY rank LIMIT 5"""

PROFILE_GAPS_SQL = _with(_UNIVERSE) + """
SELECT u.ticker, u.universe_pos, p.ticker IS NULL AS missing_profile,
       p.ticker IS NULL OR p.long_name IS NULL AS missing_name,
       p.ticker IS NULL OR p.sector IS NULL AS missing_sector
FROM universe u LEFT JOIN company_profiles p ON p.ticker = u.ticker
WHERE p.ticker IS NULL OR p.long_name IS NULL OR p.sector IS NULL"""

UNIVERSE_ORPHANS_SQL = _with(_UNIVERSE) + """
SELECT ticker, bool_or(src = 1) AS in_statements, bool_or(src = 2) AS in_news, bool_or(src = 3) AS in_profiles
FROM (SELECT ticker, 1 AS src FROM statement_lines UNION ALL SELECT ticker, 2 FROM news_feed
      UNION ALL SELECT ticker, 3 FROM company_profiles)
WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM universe)
GROUP BY ticker"""

# ---------------------------------------------------------------- news over all fetches

SOURCE_COVERAGE_SQL = r"""
SELECT source_domain, count(DISTINCT url) AS n_articles, count(DISTINCT ticker) AS n_tickers,
       min(timezone('UTC', try_strptime(time_published, '%Y%m%dT%H%M%S'))) AS first_published,
       max(timezone('UTC', try_strptime(time_published, '%Y%m%dT%H%M%S'))) AS last_published
FROM news_feed GROUP BY source_domain"""

AUTHOR_COVERAGE_SQL = """
SELECT author, count(DISTINCT url) AS n_articles, count(DISTINCT source_domain) AS n_sources
FROM (SELECT unnest(authors) AS author, url, source_domain FROM news_feed)
GROUP BY author"""

SYNDICATED_STORIES_SQL = """
SELECT url, count(DISTINCT ticker) AS n_tickers, count(*) AS n_rows
FROM news_feed GROUP BY url HAVING count(DISTINCT ticker) >= 2"""

NEWS_DUPLICATE_ROWS_SQL = """
SELECT fetch_id, feed_pos, any_value(ticker) AS ticker, count(*) AS n_copies
FROM news_feed GROUP BY fetch_id, feed_pos HAVING count(*) > 1"""

CO_MENTION_PAIRS_SQL = _with(_NEWS_LANDING) + """
, row_tickers AS (
  SELECT row_number() OVER () AS rid,
         list_distinct(list_filter(list_concat([ticker], [m.ticker FOR m IN coalesce(ticker_sentiment, [])]),
                                   lambda t: t IS NOT NULL AND NOT contains(t, ':'))) AS ts
  FROM news_landing
),
members AS (SELECT rid, unnest(ts) AS t FROM row_tickers)
SELECT a.t AS ticker_a, b.t AS ticker_b, count(*) AS n_articles
FROM members a JOIN members b ON a.rid = b.rid AND a.t < b.t
GROUP BY a.t, b.t"""

STATEMENT_CELL_QUARANTINE_SQL = """
SELECT ticker, metric, period_end, fetched_at,
       CASE WHEN conflict THEN 'conflict' WHEN not_finite THEN 'not_finite' END AS reason, n_rows
FROM (
  SELECT ticker, metric, period_end, fetched_at, count(*) AS n_rows,
         (count(value) > 0 AND count(value) < count(*))
           OR count(DISTINCT CASE WHEN isnan(value) THEN 'nan' ELSE CAST(value AS VARCHAR) END) > 1 AS conflict,
         coalesce(bool_or(NOT isfinite(value)), false) AS not_finite,
         count(value) < count(*) AS has_null
  FROM statement_lines GROUP BY ticker, metric, period_end, fetched_at)
WHERE conflict OR not_finite OR has_null"""

PAYLOAD_QUARANTINE_SQL = """
SELECT fetch_id, ticker, fetched_at,
       CASE WHEN NOT json_valid(payload) THEN 'not_json'
            WHEN json_type(payload, '$.feed') IS DISTINCT FROM 'ARRAY' THEN 'no_feed'
            ELSE 'empty_feed' END AS reason
FROM news_payloads
WHERE NOT json_valid(payload) OR json_type(payload, '$.feed') IS DISTINCT FROM 'ARRAY'
   OR json_array_length(payload, '$.feed') = 0"""

# ---------------------------------------------------------------- statements over time

STATEMENT_LANDING_SQL = _with(_STATEMENT_LANDING) + """
SELECT ticker, report_date, map_from_entries(list(struct_pack(k := metric, v := value) ORDER BY metric)) AS metrics,
       bool_or(conflict) AS duplicated
FROM landing_cells GROUP BY ticker, report_date"""

STATEMENT_STREAM_UPSERT_SQL = STATEMENT_LANDING_SQL

QUARTER_OVER_QUARTER_GROWTH_SQL = _with(_STATEMENT_LANDING) + """
SELECT ticker, report_date, prev_report_date,
       CASE WHEN prev_revenue <> 0 THEN total_revenue / prev_revenue - 1 END AS revenue_growth,
       net_income - prev_net_income AS net_income_change
FROM (SELECT ticker, report_date, total_revenue, net_income,
             lag(report_date) OVER w AS prev_report_date, lag(total_revenue) OVER w AS prev_revenue,
             lag(net_income) OVER w AS prev_net_income
      FROM reports WINDOW w AS (PARTITION BY ticker ORDER BY report_date))
WHERE prev_report_date IS NOT NULL"""

YEAR_OVER_YEAR_GROWTH_SQL = _with(_STATEMENT_LANDING) + """
SELECT c.ticker, c.report_date, max(p.report_date) AS prior_report_date,
       arg_max(CASE WHEN p.total_revenue <> 0 THEN c.total_revenue / p.total_revenue - 1 END, p.report_date) AS revenue_growth,
       arg_max(CASE WHEN p.net_income > 0 THEN c.net_income / p.net_income - 1 END, p.report_date) AS net_income_growth
FROM reports c JOIN reports p
  ON p.ticker = c.ticker AND year(p.report_date) = year(c.report_date) - 1 AND month(p.report_date) = month(c.report_date)
GROUP BY c.ticker, c.report_date"""

TRAILING_TWELVE_MONTH_TOTALS_SQL = _with(_STATEMENT_LANDING) + """
SELECT c.ticker, c.report_date,
       CASE WHEN count(w.total_revenue) = 4 THEN sum(w.total_revenue) END AS ttm_revenue,
       CASE WHEN count(w.net_income) = 4 THEN sum(w.net_income) END AS ttm_net_income
FROM reports c JOIN reports w
  ON w.ticker = c.ticker AND w.report_date <= c.report_date AND w.report_date > c.report_date - INTERVAL 12 MONTH
GROUP BY c.ticker, c.report_date
HAVING count(*) = 4"""

RESTATEMENT_CHANGES_SQL = r"""
WITH fetches AS (
  SELECT ticker, fetched_at, row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC) AS rk
  FROM (SELECT DISTINCT ticker, fetched_at FROM statement_lines)
),
cells AS (
  SELECT s.ticker, f.rk, s.fetched_at, s.metric, CAST(s.period_end AT TIME ZONE 'UTC' AS DATE) AS report_date,
         CASE WHEN isfinite(s.value) THEN s.value END AS value
  FROM statement_lines s JOIN fetches f ON f.ticker = s.ticker AND f.fetched_at = s.fetched_at
  WHERE f.rk <= 2
),
cell AS (
  SELECT ticker, rk, fetched_at, metric, report_date, min(value) AS value
  FROM cells GROUP BY ALL
  HAVING NOT ((count(value) > 0 AND count(value) < count(*)) OR coalesce(min(value) <> max(value), false))
)
SELECT n.ticker, n.metric, n.report_date, o.value AS old_value, n.value AS new_value,
       o.fetched_at AS old_fetched_at, n.fetched_at AS new_fetched_at
FROM cell n JOIN cell o ON o.ticker = n.ticker AND o.metric = n.metric AND o.report_date = n.report_date
WHERE n.rk = 1 AND o.rk = 2 AND o.value IS DISTINCT FROM n.value"""

# ---------------------------------------------------------------- news over time

_ARTICLES = r"""
articles AS (
  SELECT ticker, url,
         CAST(timezone('UTC', try_strptime(arg_max(time_published, (fetched_at, fetch_id, -feed_pos)), '%Y%m%dT%H%M%S')) AT TIME ZONE 'UTC' AS DATE) AS pub_date,
         arg_max(overall_sentiment_score, (fetched_at, fetch_id, -feed_pos)) AS score_text
  FROM news_feed GROUP BY ticker, url
),
scored_articles AS (
  SELECT ticker, url, pub_date,
         CASE WHEN regexp_full_match(regexp_replace(score_text, '^\s+|\s+$', '', 'g'),
                                     '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(regexp_replace(score_text, '^\s+|\s+$', '', 'g') AS DOUBLE))
              THEN TRY_CAST(regexp_replace(score_text, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS score
  FROM articles
)"""

DAILY_TICKER_SENTIMENT_SQL = _with(_ARTICLES) + """
SELECT ticker, pub_date, count(*) AS n_articles, count(score) AS n_scored, avg(score) AS mean_score
FROM scored_articles GROUP BY ticker, pub_date"""

SECTOR_DAILY_SENTIMENT_SQL = _with(_ARTICLES) + """
SELECT p.sector, a.pub_date, count(DISTINCT a.ticker) AS n_tickers, count(a.score) AS n_scored, avg(a.score) AS mean_score
FROM scored_articles a LEFT JOIN company_profiles p ON p.ticker = a.ticker
GROUP BY p.sector, a.pub_date"""

DAILY_NEWS_VOLUME_STREAM_SQL = """
SELECT ticker, CAST(timezone('UTC', try_strptime(time_published, '%Y%m%dT%H%M%S')) AT TIME ZONE 'UTC' AS DATE) AS pub_date,
       count(DISTINCT url) AS n_articles
FROM news_feed WHERE url IS NOT NULL GROUP BY ALL"""

NEWS_SENTIMENT_STREAM_SQL = _with(_NEWS_LANDING) + """
SELECT s.ticker, l.fetch_id, s.n_scores, s.sentiment_sum / 10.0 AS average_sentiment
FROM sums s JOIN news_latest l ON l.ticker = s.ticker"""

NEWS_FRESHNESS_SQL = _with(_UNIVERSE, _NEWS_LANDING) + """
, latest_pub AS (
  SELECT n.ticker, max(n.fetched_at) AS last_fetched_at,
         max(timezone('UTC', try_strptime(n.time_published, '%Y%m%dT%H%M%S'))) AS last_published
  FROM news_feed n JOIN news_latest l ON l.ticker = n.ticker AND l.fetch_id = n.fetch_id
  GROUP BY n.ticker
)
SELECT u.ticker, u.universe_pos, p.last_fetched_at, p.last_published,
       p.last_fetched_at IS NULL OR coalesce(p.last_published < p.last_fetched_at - INTERVAL 30 DAY, false) AS stale
FROM universe u LEFT JOIN latest_pub p ON p.ticker = u.ticker"""

TOPIC_SENTIMENT_SQL = _with(_NEWS_LANDING) + r"""
, topic_rows AS (
  SELECT unnest(list_distinct([t.topic FOR t IN topics])) AS topic,
         CASE WHEN regexp_full_match(regexp_replace(overall_sentiment_score, '^\s+|\s+$', '', 'g'),
                                     '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(regexp_replace(overall_sentiment_score, '^\s+|\s+$', '', 'g') AS DOUBLE))
              THEN TRY_CAST(regexp_replace(overall_sentiment_score, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS score
  FROM news_landing
)
SELECT topic, count(*) AS n_articles, count(score) AS n_scored, avg(score) AS mean_score
FROM topic_rows GROUP BY topic"""

TICKER_MENTION_SENTIMENT_SQL = _with(_NEWS_LANDING) + r"""
, mentions AS (
  SELECT m.ticker AS mentioned_ticker,
         CASE WHEN regexp_full_match(regexp_replace(m.relevance_score, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(regexp_replace(m.relevance_score, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS rel,
         CASE WHEN regexp_full_match(regexp_replace(m.ticker_sentiment_score, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(regexp_replace(m.ticker_sentiment_score, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS score
  FROM (SELECT unnest(ticker_sentiment) AS m FROM news_landing)
)
SELECT mentioned_ticker, count(*) AS n_mentions,
       CASE WHEN sum(rel) <> 0 THEN sum(rel * score) / sum(rel) END AS weighted_score
FROM mentions WHERE isfinite(rel) AND isfinite(score)
GROUP BY mentioned_ticker"""

SENTIMENT_HISTORY_SCD2_SQL = r"""
WITH head AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fetch_id, feed_pos ORDER BY fetched_at) AS rn
                 FROM news_feed WHERE feed_pos BETWEEN 0 AND 9) WHERE rn = 1
),
scored AS (
  SELECT ticker, fetch_id, fetched_at,
         CASE WHEN regexp_full_match(regexp_replace(overall_sentiment_score, '^\s+|\s+$', '', 'g'),
                                     '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(regexp_replace(overall_sentiment_score, '^\s+|\s+$', '', 'g') AS FLOAT) END AS score
  FROM head
),
figures AS (
  SELECT ticker, fetch_id, fetched_at, sum(CAST(score AS DOUBLE)) / 10.0 AS average_sentiment
  FROM scored WHERE score IS NOT NULL AND isfinite(score) GROUP BY ALL
),
starts AS (
  SELECT * FROM (SELECT *, lag(average_sentiment) OVER (PARTITION BY ticker ORDER BY fetched_at, fetch_id) AS prev FROM figures)
  WHERE prev IS NULL OR prev <> average_sentiment
)
SELECT ticker, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY ticker ORDER BY fetched_at, fetch_id) AS valid_to,
       average_sentiment,
       lead(fetched_at) OVER (PARTITION BY ticker ORDER BY fetched_at, fetch_id) IS NULL AS is_current
FROM starts"""


# ---------------------------------------------------------------- raw payloads

PAYLOAD_ARTICLES_SQL = _with(_PAYLOADS) + """
SELECT fetch_id, ticker, fetched_at, CAST(feed_pos AS INTEGER) AS feed_pos, title, url, time_published,
       overall_sentiment_score
FROM payload_rows"""

NEWS_PAYLOAD_LANDING_SQL = _with(_FEED_LANDING, _PAYLOADS) + "SELECT * FROM merged_landing"

_REFRESHED_STAR = (_UNIVERSE, _FEED_LANDING, _PAYLOADS, _scores_from("merged_landing"), _STATEMENT_LANDING, _STAR)

STAR_SNAPSHOT_REFRESH_SQL = _with(*_REFRESHED_STAR) + "SELECT * FROM star_join"

_NEWEST_LANDING = """
newest_landing AS (
  SELECT ticker, feed_pos, overall_sentiment_score
  FROM (SELECT *, rank() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, fetch_id DESC, raw DESC) AS place
        FROM (SELECT ticker, feed_pos, overall_sentiment_score, fetched_at, fetch_id, false AS raw FROM news_landing
              UNION ALL
              SELECT r.ticker, r.feed_pos, r.overall_sentiment_score, r.fetched_at, r.fetch_id, true
              FROM payload_rows r JOIN payload_latest l ON l.ticker = r.ticker AND l.fetch_id = r.fetch_id
              WHERE r.feed_pos < 10))
  WHERE place = 1
)"""

_NEWEST_STAR = (_UNIVERSE, _FEED_LANDING, _PAYLOADS, _NEWEST_LANDING, _scores_from("newest_landing"), _STATEMENT_LANDING, _STAR)

#: The raw tables as they were before the second of two deliveries.
_FIRST_DELIVERY = tuple(
    f"\n{name} AS (SELECT * FROM memory.main.{name} WHERE fetched_at < TIMESTAMPTZ '2024-10-01 00:00:00+00')"
    for name in ("index_pages", "company_profiles", "statement_lines", "news_feed", "news_payloads")
)

LAKE_REFRESH_SQL = f"""
SELECT 1 AS run, * FROM ({_with(*_FIRST_DELIVERY, *_NEWEST_STAR)} SELECT * FROM star_join)
UNION ALL
SELECT 2 AS run, * FROM ({_with(*_NEWEST_STAR)} SELECT * FROM star_join)"""

STAR_CHANGE_FEED_SQL = f"""
WITH first_companies AS ({_with(*_FIRST_DELIVERY, *_NEWEST_STAR)} SELECT * FROM dim_ticker),
first_reports AS ({_with(*_FIRST_DELIVERY, *_NEWEST_STAR)} SELECT * FROM dim_report),
companies AS ({_with(*_NEWEST_STAR)} SELECT * FROM dim_ticker),
reports AS ({_with(*_NEWEST_STAR)} SELECT * FROM dim_report),
both_stars AS (
  SELECT 'dim_ticker' AS table_name, ticker, NULL AS report_date, company_name, sector, average_sentiment,
         NULL AS total_revenue, NULL AS net_income, NULL AS total_expenses, NULL AS gross_profit, NULL AS eps, 1 AS run
  FROM first_companies
  UNION ALL SELECT 'dim_ticker', ticker, NULL, company_name, sector, average_sentiment, NULL, NULL, NULL, NULL, NULL, 2 FROM companies
  UNION ALL SELECT 'dim_report', ticker, report_date, NULL, NULL, NULL, total_revenue, net_income, total_expenses, gross_profit, eps, 1
  FROM first_reports
  UNION ALL SELECT 'dim_report', ticker, report_date, NULL, NULL, NULL, total_revenue, net_income, total_expenses, gross_profit, eps, 2
  FROM reports
),
unlike AS (  -- rows that the other star does not have just so
  SELECT * EXCLUDE (run), min(run) AS run FROM both_stars GROUP BY ALL HAVING count(*) = 1
)
SELECT table_name, ticker, report_date,
       CASE WHEN count(*) OVER key = 2 THEN 'update' WHEN run = 2 THEN 'insert' ELSE 'delete' END AS change,
       company_name, sector, average_sentiment, total_revenue, net_income, total_expenses, gross_profit, eps
FROM unlike WINDOW key AS (PARTITION BY table_name, ticker, report_date)
QUALIFY run = max(run) OVER key"""

LOAD_RECONCILIATION_SQL = f"""
WITH universe AS ({UNIVERSE_INGEST_SQL}),
excluded AS ({EXCLUDED_TICKERS_SQL}),
articles AS (
  SELECT *, row_number() OVER (PARTITION BY n) > 1 AS repeated FROM news_feed n
),
scores AS ({SENTIMENT_SCORES_SQL}),
rows AS (
  SELECT 'news_feed' AS table_name, n.ticker, n.repeated,
         (n.fetched_at, n.fetch_id) < max((n.fetched_at, n.fetch_id)) OVER (PARTITION BY n.ticker) AS superseded,
         n.feed_pos NOT BETWEEN 0 AND 9 AS beyond_cap, s.score IS NULL AS unused
  FROM articles n LEFT JOIN scores s ON s.ticker = n.ticker AND s.feed_pos = n.feed_pos
  UNION ALL
  SELECT 'statement_lines', ticker, row_number() OVER (PARTITION BY ticker, metric, period_end, value, fetched_at) > 1,
         fetched_at < max(fetched_at) OVER (PARTITION BY ticker), false,
         metric NOT IN ('Total Revenue', 'Total Expenses', 'Net Income', 'Basic EPS')
  FROM statement_lines
  UNION ALL
  SELECT 'company_profiles', ticker, row_number() OVER (PARTITION BY p) > 1, false, false, false FROM company_profiles p
)
SELECT table_name,
       CASE WHEN repeated THEN 'repeated' WHEN superseded THEN 'superseded' WHEN beyond_cap THEN 'beyond_cap'
            WHEN ticker NOT IN (SELECT ticker FROM universe) THEN 'outside_universe'
            WHEN ticker IN (SELECT ticker FROM excluded) THEN 'excluded' WHEN unused THEN 'unused' ELSE 'loaded' END AS outcome,
       count(*) AS n_rows, count(DISTINCT ticker) AS n_tickers
FROM rows GROUP BY ALL"""

SHARE_PRICE_LANDING_SQL = """
SELECT ticker, trade_date, close, volume, fetched_at FROM (
  SELECT *, row_number() OVER (
    PARTITION BY ticker, trade_date ORDER BY fetched_at DESC NULLS LAST, close DESC, volume DESC NULLS LAST) AS rn
  FROM share_prices
  WHERE isfinite(close) AND close > 0)
WHERE rn = 1
"""
