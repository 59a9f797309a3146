"""fundlake: a Spark-native lake for company fundamentals and news sentiment.

Raw inputs (index constituent pages, company profiles, statement cells and news
feeds) are landed per ticker, checked, and turned into a three-table star schema
(company, report, fact) that feeds dashboard views and analytics. Every step is a
set-based DataFrame transformation over all tickers at once.
"""

__version__ = "0.1.0"
