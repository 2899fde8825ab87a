"""DuckDB reference queries for cross-checking the article jobs."""

from wellstrata.functions.duckdb_sql import (
    normalize_url,
    blank,
    clean,
    apply_to_columns,
    strip_whitespace,
    text,
    written_date,
)
from wellstrata.plans.warehouse.duckdb_sql import VALID_ARTICLES, deduplicate_by_key

ROW_OUTCOMES = f"""
WITH checked AS (
    SELECT line_no, {clean("title")} AS heading, {clean("source")} AS publisher, coalesce(publish_date, '') AS written,
           length({clean("summary")}) AS size,
           CASE WHEN heading = '' THEN 'empty_title' WHEN {blank("source_url")} THEN 'empty_url'
                WHEN NOT regexp_matches(source_url, '^https?://') THEN 'invalid_url' END AS fault,
           CASE WHEN fault IS NULL THEN {normalize_url("source_url")} END AS url
    FROM portal_articles
), by_address AS (
    SELECT * REPLACE (
        coalesce(fault, CASE WHEN line_no > min(line_no) OVER (PARTITION BY url) THEN 'duplicate_url' END) AS fault)
    FROM checked
)
SELECT line_no,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN row_number() OVER (PARTITION BY fault, heading, publisher, written ORDER BY size DESC, url) = 1
            THEN 'kept' ELSE 'duplicate_combo' END AS outcome,
       url
FROM by_address
"""

NORMAL_FIELDS = f"""
SELECT line_no, {apply_to_columns(clean, "title")}, kind AS content_type,
       CASE kind WHEN 'news' THEN '新闻公告' WHEN 'policy' THEN '政策资讯' WHEN 'knowledge' THEN '健康知识'
                 WHEN 'application' THEN '应用' ELSE '' END AS category,
       {apply_to_columns(written_date, "publish_date")}, {apply_to_columns(clean, "source")},
       CASE WHEN length(digest) > 200 THEN left(digest, 200) || '…' ELSE digest END AS summary,
       CASE WHEN {strip_whitespace("status")} = 'draft' THEN 'draft' ELSE 'published' END AS status
FROM (SELECT *, {clean("summary")} AS digest, {clean("category")} AS section,
             CASE WHEN NOT {blank("content_type")} THEN {strip_whitespace("content_type")}
                  WHEN section = '新闻公告' THEN 'news' WHEN section = '政策资讯' THEN 'policy'
                  WHEN section = '健康知识' THEN 'knowledge' WHEN section = '应用' THEN 'application'
                  WHEN contains(source_url, 'health.gov.example') THEN 'news'
                  WHEN contains(source_url, 'gov.example') THEN 'policy'
                  WHEN contains(source_url, 'prevent.example') THEN 'knowledge' ELSE '' END AS kind
      FROM portal_articles)
"""

_ROWS_WITH_OUTCOMES = f"""
SELECT *, length({clean("raw.summary")}) AS size
FROM ({ROW_OUTCOMES}) JOIN ({NORMAL_FIELDS}) USING (line_no)
JOIN (SELECT line_no, article AS raw FROM portal_articles article) USING (line_no)
"""

CLEANED_ARTICLE_FILE = f"""
SELECT printf('CONTENT_%05d', row_number() OVER (ORDER BY size DESC, url)) AS content_id, title, content_type, category,
       publish_date, source, url AS source_url, summary, coalesce(raw.content, '') AS content, status,
       '公开' AS security_level, 'crawler' AS data_source
FROM ({_ROWS_WITH_OUTCOMES}) WHERE outcome = 'kept'
"""

_OUTCOME_COUNTS = apply_to_columns(
    lambda outcome: f"(SELECT count(*) FROM decided WHERE outcome = '{outcome}')",
    "empty_title empty_url invalid_url duplicate_url duplicate_combo kept",
)

CLEANING_METRICS = f"""
WITH decided AS ({_ROWS_WITH_OUTCOMES})
SELECT * FROM (
    SELECT (SELECT count(*) FROM decided) AS raw_total, {_OUTCOME_COUNTS},
           count(*) FILTER (publish_date IS NULL AND NOT {blank("raw.publish_date")}) AS date_unparseable,
           count(*) FILTER (size > 200) AS summary_truncated,
           count(*) - count(*) FILTER (raw.content_type IN ('news', 'policy', 'knowledge', 'application'))
               AS content_type_invalid,
           count(*) FILTER (raw.security_level IS DISTINCT FROM '公开') AS security_level_fixed,
           count(*) FILTER (raw.data_source IS DISTINCT FROM 'crawler') AS data_source_fixed,
           count(*) FILTER (content_type = 'news') AS type_news,
           count(*) FILTER (content_type = 'policy') AS type_policy,
           count(*) FILTER (content_type = 'knowledge') AS type_knowledge,
           count(*) FILTER (content_type = 'application') AS type_application,
           count(*) FILTER (summary = '') AS empty_summary, count(*) - count(publish_date) AS empty_date,
           count(*) FILTER ({blank("raw.content")}) AS empty_content,
           count(*) FILTER (status = 'draft') AS non_published,
           (count(*) FILTER (category = '') > 0)::BIGINT AS has_invalid_type,
           (least(type_news, type_policy, type_knowledge) > 0)::BIGINT AS all_types_present,
           (non_published = 0)::BIGINT AS all_published
    FROM decided WHERE outcome = 'kept')
UNPIVOT (value FOR metric IN (COLUMNS(*)))
"""

DELIVERED_ARTICLES = f"""
SELECT line_no,
       {apply_to_columns(text, "content_id content_type title category publish_date source source_url status summary content")}
FROM portal_articles
"""

_IN_CONTROLLED_CATEGORY = f"""{VALID_ARTICLES} AND category IN (
    '传染病', '慢性非传染性疾病', '免疫规划', '公共卫生事件', '烟草控制', '营养与健康', '环境健康',
    '职业健康与中毒控制', '放射卫生', '中心要闻', '工作动态', '政策文件', '规范性文件', '政策解读')"""

MONTHLY_ACTIVITY = f"""
SELECT strftime(publish_date, '%Y-%m') AS publish_month, content_type, category, count(*) AS article_total,
       min(publish_date) AS first_publish_date, max(publish_date) AS last_publish_date,
       count(DISTINCT source) AS source_count, count(DISTINCT publish_date) AS record_days
FROM ({deduplicate_by_key(_IN_CONTROLLED_CATEGORY, "content_id")}) GROUP BY ALL
"""
