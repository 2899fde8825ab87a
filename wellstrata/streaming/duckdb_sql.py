"""DuckDB reference queries for the final state of the streams, used to cross-check the jobs.

The weather stream produces the same table as the batch rollup, `MONTHLY_WEATHER`.
"""

from wellstrata.plans.warehouse.duckdb_sql import CLEANED_ARTICLES, VALID_INDICATORS

CURRENT_INDICATORS = f"""
SELECT * EXCLUDE (line_no), line_no, count(*) OVER indicator AS versions
FROM ({VALID_INDICATORS})
WINDOW indicator AS (PARTITION BY year, category, indicator_name)
QUALIFY line_no = max(line_no) OVER indicator
"""

ARTICLES_PER_MONTH_AND_TYPE = f"""
SELECT strftime(publish_date, '%Y-%m') AS publish_month, content_type, count(*) AS article_total,
       count(DISTINCT source) AS source_count
FROM ({CLEANED_ARTICLES}) GROUP BY ALL
"""
