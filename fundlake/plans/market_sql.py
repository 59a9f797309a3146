"""DuckDB reference SQL of the queries on share prices, over the raw tables as views."""

from __future__ import annotations

from fundlake.plans.queries_sql import (
    DAILY_TICKER_SENTIMENT_SQL,
    DIM_REPORT_SQL,
    DIM_TICKER_SQL,
    NEWS_FEED_LANDING_SQL,
    SHARE_PRICE_LANDING_SQL,
)

_DAYS = f"""
prices AS ({SHARE_PRICE_LANDING_SQL}),
daily AS (SELECT * FROM ({DAILY_TICKER_SENTIMENT_SQL}) WHERE pub_date IS NOT NULL),
days AS (SELECT ticker, trade_date AS day FROM prices UNION SELECT ticker, pub_date FROM daily),
sentiment_vs_price AS (
  SELECT d.ticker, d.day, p.close, coalesce(n.n_articles, 0) AS n_articles, coalesce(n.n_scored, 0) AS n_scored,
         n.mean_score, p.close / earlier.close - 1 AS day_return, later.close / latest.close - 1 AS next_return
  FROM days d
  LEFT JOIN prices p ON p.ticker = d.ticker AND p.trade_date = d.day
  LEFT JOIN daily n ON n.ticker = d.ticker AND n.pub_date = d.day
  ASOF LEFT JOIN prices earlier ON earlier.ticker = d.ticker AND earlier.trade_date < d.day
  ASOF LEFT JOIN prices latest ON latest.ticker = d.ticker AND latest.trade_date <= d.day
  ASOF LEFT JOIN prices later ON later.ticker = d.ticker AND later.trade_date > d.day
)"""

TICKER_SENTIMENT_VS_PRICE_SQL = f"WITH {_DAYS} SELECT * FROM sentiment_vs_price"

SENTIMENT_LEAD_LAG_SQL = f"""
WITH {_DAYS},
priced AS (
  SELECT ticker, day, day_return, row_number() OVER (PARTITION BY ticker ORDER BY day) AS place
  FROM sentiment_vs_price WHERE close IS NOT NULL
),
ends AS (SELECT ticker, max(day) AS last_day FROM priced GROUP BY ticker),
anchored AS (
  SELECT s.ticker, s.mean_score, a.place
  FROM sentiment_vs_price s
  JOIN ends e ON e.ticker = s.ticker AND s.day <= e.last_day
  ASOF JOIN priced a ON a.ticker = s.ticker AND a.day <= s.day
  WHERE s.mean_score IS NOT NULL
),
pairs AS (
  SELECT c.sector, CAST(p.place - a.place AS INTEGER) AS lag, a.mean_score AS x, p.day_return AS y
  FROM anchored a
  JOIN priced p ON p.ticker = a.ticker AND p.place BETWEEN a.place - 5 AND a.place + 5
  LEFT JOIN company_profiles c ON c.ticker = a.ticker
  WHERE p.day_return IS NOT NULL
),
scoped AS (
  SELECT 'sector' AS sector_scope, * FROM pairs UNION ALL SELECT 'all', NULL, lag, x, y FROM pairs
)
SELECT sector_scope, sector, lag, count(*) AS n_pairs,
       CASE WHEN count(*) >= 3 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson
FROM scoped GROUP BY sector_scope, sector, lag"""

PRICE_EARNINGS_HISTORY_SQL = f"""
WITH prices AS ({SHARE_PRICE_LANDING_SQL}),
known AS (
  SELECT p.ticker, p.trade_date, p.close, max(s.fetched_at) AS fetched_at
  FROM prices p
  LEFT JOIN (SELECT DISTINCT ticker, fetched_at FROM statement_lines) s
    ON s.ticker = p.ticker AND CAST(s.fetched_at AT TIME ZONE 'UTC' AS DATE) <= p.trade_date
  GROUP BY ALL
),
cells AS (
  SELECT ticker, fetched_at, CAST(period_end AT TIME ZONE 'UTC' AS DATE) AS report_date, metric,
         CASE WHEN isfinite(value) THEN value END AS value
  FROM statement_lines
),
eps AS (
  SELECT ticker, fetched_at, report_date, min(value) AS eps
  FROM cells WHERE metric = 'Basic EPS' GROUP BY ALL
  HAVING count(value) = count(*) AND min(value) = max(value)
),
dates AS (
  SELECT d.*, e.eps, max(d.report_date) OVER (PARTITION BY d.ticker, d.fetched_at) AS newest
  FROM (SELECT DISTINCT ticker, fetched_at, report_date FROM cells) d LEFT JOIN eps e USING (ticker, fetched_at, report_date)
),
earnings AS (
  SELECT ticker, fetched_at, newest,
         CASE WHEN count(*) FILTER (WHERE report_date > newest - INTERVAL 12 MONTH) = 4
               AND count(eps) FILTER (WHERE report_date > newest - INTERVAL 12 MONTH) = 4
              THEN round(sum(eps) FILTER (WHERE report_date > newest - INTERVAL 12 MONTH), 6) END AS ttm_eps
  FROM dates GROUP BY ticker, fetched_at, newest
)
SELECT k.ticker, k.trade_date, k.close, k.fetched_at AS statement_fetched_at, e.newest AS report_date, e.ttm_eps,
       CASE WHEN e.ttm_eps > 0 THEN k.close / e.ttm_eps END AS price_earnings
FROM known k LEFT JOIN earnings e ON e.ticker = k.ticker AND e.fetched_at = k.fetched_at"""

COMPANY_BRIEF_SQL = f"""
WITH companies AS ({DIM_TICKER_SQL}),
reports AS ({DIM_REPORT_SQL}),
prices AS ({SHARE_PRICE_LANDING_SQL}),
landed AS ({NEWS_FEED_LANDING_SQL}),
articles AS (
  SELECT ticker, list({{'feed_pos': feed_pos, 'title': title, 'url': url, 'source': source,
                       'time_published': time_published, 'overall_sentiment_score': overall_sentiment_score}}
                      ORDER BY feed_pos) AS articles
  FROM landed GROUP BY ticker
)
SELECT c.ticker, c.company_name, c.sector, c.average_sentiment, r.report_date, r.total_revenue, r.net_income,
       r.gross_profit, r.eps, p.trade_date, p.close, a.articles
FROM companies c
LEFT JOIN (SELECT * FROM reports QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY report_date DESC) = 1) r
  ON r.ticker = c.ticker
LEFT JOIN (SELECT * FROM prices QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) = 1) p
  ON p.ticker = c.ticker
LEFT JOIN articles a ON a.ticker = c.ticker"""

SECTOR_NEWS_SHARE_SQL = f"""
WITH daily AS (SELECT * FROM ({DAILY_TICKER_SENTIMENT_SQL}) WHERE pub_date IS NOT NULL),
counted AS (
  SELECT CAST(date_trunc('month', d.pub_date) AS DATE) AS month, c.sector, d.n_articles
  FROM daily d LEFT JOIN company_profiles c ON c.ticker = d.ticker
),
grid AS (
  SELECT month, sector FROM (SELECT DISTINCT month FROM counted),
                            (SELECT sector FROM counted UNION SELECT sector FROM company_profiles)
),
shares AS (
  SELECT g.month, g.sector,
         CAST(coalesce((SELECT sum(n_articles) FROM counted c WHERE c.month = g.month AND c.sector IS NOT DISTINCT FROM g.sector), 0) AS BIGINT) AS n_articles,
         (SELECT count(*) FROM company_profiles p WHERE p.sector IS NOT DISTINCT FROM g.sector)
           / (SELECT count(*) FROM company_profiles) AS company_share
  FROM grid g
)
SELECT month, sector, n_articles, n_articles / sum(n_articles) OVER (PARTITION BY month) AS news_share, company_share,
       CASE WHEN company_share > 0
            THEN n_articles / sum(n_articles) OVER (PARTITION BY month) / company_share END AS coverage
FROM shares"""

_RETURNS = f"""
prices AS ({SHARE_PRICE_LANDING_SQL}),
returns AS (
  SELECT p.ticker, p.trade_date, p.close, e.trade_date AS previous_date, p.close / e.close - 1 AS day_return
  FROM prices p ASOF LEFT JOIN prices e ON e.ticker = p.ticker AND e.trade_date < p.trade_date
)"""

COMPANY_RISK_REPORT_SQL = f"""
WITH {_RETURNS},
market AS (SELECT trade_date, avg(day_return) AS market_return FROM returns GROUP BY trade_date),
falls AS (
  SELECT p.ticker, p.trade_date, 1 - p.close / max(h.close) AS fall
  FROM prices p JOIN prices h ON h.ticker = p.ticker AND h.trade_date <= p.trade_date GROUP BY p.ticker, p.trade_date, p.close
),
worst AS (
  SELECT ticker, fall, trade_date FROM falls
  QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY round(fall, 12) DESC, trade_date) = 1
),
moved AS (
  SELECT ticker, count(*) AS n, CASE WHEN count(*) > 1 THEN stddev_samp(day_return) END AS volatility,
         CASE WHEN count(*) > 1 AND round(min(market_return), 12) < round(max(market_return), 12)
              THEN regr_slope(day_return, market_return) END AS beta
  FROM returns JOIN market USING (trade_date) WHERE day_return IS NOT NULL GROUP BY ticker
)
SELECT w.ticker, coalesce(m.n, 0) AS n_returns, m.volatility, m.beta, w.fall AS max_drawdown,
       CASE WHEN w.fall > 0 THEN w.trade_date END AS trough_date
FROM worst w LEFT JOIN moved m ON m.ticker = w.ticker"""

_SCORE = """CASE WHEN regexp_full_match(trim(overall_sentiment_score), '[+-]?[0-9.]+([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(overall_sentiment_score AS DOUBLE) END"""

PRICE_MOVE_NEWS_SQL = f"""
WITH {_RETURNS},
moves AS (SELECT * FROM returns WHERE round(abs(day_return), 9) >= 0.05),
stories AS (
  SELECT url, title, TRY_STRPTIME(time_published, '%Y%m%dT%H%M%S') AT TIME ZONE 'UTC' AS published_at, {_SCORE} AS score
  FROM news_feed WHERE url IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC, feed_pos) = 1
),
about AS (
  SELECT url, ticker FROM news_feed UNION SELECT url, unnest(ticker_sentiment).ticker FROM news_feed
),
articles AS (
  SELECT a.ticker, s.*, CAST(s.published_at AT TIME ZONE 'UTC' AS DATE) AS pub_date
  FROM about a JOIN stories s ON s.url = a.url WHERE s.published_at IS NOT NULL
)
SELECT m.ticker, m.trade_date, m.day_return, a.url, a.title, a.published_at, a.score
FROM moves m LEFT JOIN articles a ON a.ticker = m.ticker AND a.pub_date BETWEEN m.previous_date AND m.trade_date"""

MONTHLY_COMPANY_PANEL_SQL = f"""
WITH prices AS ({SHARE_PRICE_LANDING_SQL}),
ends AS (
  SELECT ticker, CAST(date_trunc('month', trade_date) AS DATE) AS month, max(trade_date) AS as_of, max_by(close, trade_date) AS close
  FROM prices GROUP BY ALL
),
occurrences AS (
  SELECT e.ticker, e.month, e.as_of, n.time_published, {_SCORE} AS score
  FROM ends e JOIN news_feed n ON n.ticker = e.ticker AND CAST(n.fetched_at AT TIME ZONE 'UTC' AS DATE) <= e.as_of
  QUALIFY row_number() OVER (PARTITION BY e.ticker, e.month, n.url ORDER BY n.fetched_at DESC, n.fetch_id DESC, n.feed_pos) = 1
),
news AS (
  SELECT ticker, month, count(*) AS n_articles, avg(score) AS mean_score FROM occurrences
  WHERE CAST(TRY_STRPTIME(time_published, '%Y%m%dT%H%M%S') AS DATE) BETWEEN as_of - 29 AND as_of
  GROUP BY ticker, month
),
margins AS (
  SELECT ticker, fetched_at, CAST(period_end AT TIME ZONE 'UTC' AS DATE) AS report_date, metric, min(value) AS value
  FROM statement_lines WHERE metric IN ('Net Income', 'Total Revenue') GROUP BY ALL
  HAVING count(*) FILTER (WHERE value IS NOT NULL AND isfinite(value)) = count(*) AND min(value) = max(value)
)
SELECT e.ticker, e.month, e.as_of, e.close, e.close / b.close - 1 AS last_return, coalesce(n.n_articles, 0) AS n_articles,
       n.mean_score, p.report_date, CASE WHEN r.value <> 0 THEN i.value / r.value END AS net_margin, p.price_earnings,
       a.close / e.close - 1 AS next_return
FROM ends e
LEFT JOIN ends b ON b.ticker = e.ticker AND b.month = e.month - INTERVAL 1 MONTH
LEFT JOIN ends a ON a.ticker = e.ticker AND a.month = e.month + INTERVAL 1 MONTH
LEFT JOIN news n ON n.ticker = e.ticker AND n.month = e.month
LEFT JOIN ({PRICE_EARNINGS_HISTORY_SQL}) p ON p.ticker = e.ticker AND p.trade_date = e.as_of
LEFT JOIN margins i ON i.ticker = e.ticker AND i.fetched_at = p.statement_fetched_at AND i.report_date = p.report_date
  AND i.metric = 'Net Income'
LEFT JOIN margins r ON r.ticker = e.ticker AND r.fetched_at = p.statement_fetched_at AND r.report_date = p.report_date
  AND r.metric = 'Total Revenue'"""

SENTIMENT_PORTFOLIO_BACKTEST_SQL = f"""
WITH used AS (
  SELECT month, ticker, round(mean_score, 12) AS score, next_return FROM ({MONTHLY_COMPANY_PANEL_SQL})
  WHERE mean_score IS NOT NULL AND next_return IS NOT NULL
),
months AS (SELECT month, count(*) AS n, avg(next_return) AS of_all FROM used GROUP BY month),
placed AS (
  SELECT u.month, u.next_return, m.of_all,
         CAST(1 + (5 * (SELECT count(*) FROM used l WHERE l.month = u.month AND l.score < u.score)) // m.n AS INTEGER) AS portfolio
  FROM used u JOIN months m ON m.month = u.month
),
earned AS (
  SELECT month, portfolio, count(*) AS n_companies, avg(next_return) AS portfolio_return, avg(next_return) - min(of_all) AS excess_return
  FROM placed GROUP BY month, portfolio
)
SELECT *, (SELECT product(1 + b.portfolio_return) FROM earned b WHERE b.portfolio = e.portfolio AND b.month <= e.month) AS value
FROM earned e"""
