"""DuckDB reference queries for cross-checking the lists and updated tables produced by the portal jobs."""

from wellstrata.functions.duckdb_sql import (
    normalize_url,
    blank,
    try_parse_date,
    strip_whitespace,
)
from wellstrata.plans.articles.duckdb_sql import CLEANED_ARTICLE_FILE

_CONTENT = """
SELECT c.*, cate_name AS category
FROM portal_content c LEFT JOIN catalog_categories ON cate_kind = 'content' AND cate_id = category_id
"""

HOME_PAGE_ARTICLES = """
SELECT content_type,
       row_number() OVER (PARTITION BY content_type ORDER BY publishing_date DESC NULLS LAST, content_id)::INT
           AS position,
       content_id, title, summary, publishing_date, source
FROM portal_content WHERE status = 1
QUALIFY position <= CASE content_type WHEN 'news' THEN 6 WHEN 'policy' THEN 3 WHEN 'knowledge' THEN 3 END
"""

SECOND_LIST_PAGES = f"""
SELECT request,
       row_number() OVER (PARTITION BY request ORDER BY publishing_date DESC NULLS LAST, content_id) AS position,
       count(*) OVER (PARTITION BY request) AS total,
       content_id, content_type, title, summary, source, source_url, publishing_date, views, category
FROM ({_CONTENT})
JOIN (SELECT unnest(['all', 'news', 'policy', 'knowledge']) AS request) ON request IN ('all', content_type)
WHERE status = 1 QUALIFY position BETWEEN 13 AND 24
"""

ARTICLES_BY_TOPIC = f"""
SELECT topic, content_id, content_type, coalesce(nullif(title, ''), '未命名内容') AS display_title,
       coalesce(nullif(summary, ''), '暂无摘要') AS display_summary,
       coalesce(nullif(source, ''), '来源待补充') AS display_source,
       coalesce(strftime(publishing_date, '%Y-%m-%d'), '日期待补充') AS display_date
FROM ({_CONTENT})
JOIN (VALUES ('news', '行业动态'), ('news', '通知公告'), ('policy', '国家政策'), ('policy', '地方政策'),
             ('policy', '行业规范'), ('knowledge', '疾病预防'), ('knowledge', '营养健康'), ('knowledge', '心理健康')
     ) tabs(content_type, topic) USING (content_type)
WHERE status = 1 AND (contains(category, topic) OR contains(title, topic) OR contains(summary, topic))
"""

EDITOR_ARTICLE_LIST = f"""
SELECT content_id, content_type,
       row_number() OVER (PARTITION BY content_type ORDER BY update_time DESC NULLS LAST, content_id) AS position,
       title, category, status, views, update_time
FROM ({_CONTENT})
"""

EDITOR_RESOURCE_LIST = """
SELECT resource_id, row_number() OVER (ORDER BY update_time DESC NULLS LAST, resource_id) AS position,
       cate_name AS category, resource_name, department, record_count, security_level, resource_status, update_time
FROM data_resource LEFT JOIN catalog_categories ON cate_kind = 'resource' AND cate_id = category_id
"""

PUBLIC_CATALOG_PAGES = """
SELECT resource_id, (row_number() OVER latest + 9) // 10 AS page,
       ((row_number() OVER latest - 1) % 10 + 1)::INT AS slot,
       count(*) OVER () AS total, resource_name, resource_type, source_type, file_format, record_count, update_time,
       description
FROM data_resource WHERE security_level = '公开' AND resource_status = '已发布'
WINDOW latest AS (ORDER BY update_time DESC NULLS LAST, resource_id)
"""

FIRST_CATALOG_PAGE = f"""
SELECT slot::BIGINT AS position, total, * EXCLUDE (page, slot, total) FROM ({PUBLIC_CATALOG_PAGES}) WHERE page = 1
"""

COUNTERS = """
SELECT count(*) AS content_count, count(*) FILTER (content_type = 'news') AS news_count,
       count(*) FILTER (content_type = 'policy') AS policy_count,
       count(*) FILTER (content_type = 'knowledge') AS knowledge_count,
       (SELECT count(*) FROM data_resource WHERE resource_status = '已发布') AS resource_count,
       (SELECT count(*) FROM data_resource WHERE resource_status = '已发布' AND security_level = '公开')
           AS public_resource_count
FROM portal_content WHERE status = 1
"""

CATEGORY_PROBLEMS = """
WITH uses AS (SELECT 'content' AS cate_kind, category_id FROM portal_content
              UNION ALL SELECT 'resource', category_id FROM data_resource),
     defined AS (SELECT cate_kind, cate_id AS category_id FROM catalog_categories)
SELECT cate_kind, category_id, 'unknown' AS problem, count(*) AS row_count
FROM uses ANTI JOIN defined USING (cate_kind, category_id) WHERE category_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT cate_kind, category_id, 'unused', 0
FROM defined ANTI JOIN uses USING (cate_kind, category_id) WHERE cate_kind IN ('content', 'resource')
"""

_NEXT_CONTENT_ID_EXPR = "(SELECT coalesce(max(content_id), 0) FROM portal_content) + row_number() OVER (ORDER BY line_no)"

CONTENT_AFTER_IMPORT = rf"""
SELECT content_id, content_type, category_id, title, summary, source, source_url, publishing_date, status, views
FROM portal_content
UNION ALL
SELECT {_NEXT_CONTENT_ID_EXPR}, kind, CASE kind WHEN 'policy' THEN 2 WHEN 'knowledge' THEN 3 ELSE 1 END, heading,
       left(coalesce(summary, ''), 500), left(coalesce(source, ''), 100), left(coalesce(source_url, ''), 300), day,
       CASE WHEN status IN ('published', '已发布', '1') THEN 1 ELSE 0 END, 0
FROM (SELECT *, {strip_whitespace("title")} AS heading, left(publish_date, 10) AS stamp,
             CASE WHEN regexp_full_match(stamp, '\d{{8}}')
                  THEN {try_parse_date("concat_ws('-', stamp[1:4], stamp[5:6], stamp[7:8])")}
                  WHEN regexp_full_match(stamp, '\d{{4}}[-/.]\d\d?[-/.]\d\d?') THEN {try_parse_date("stamp")} END AS day,
             CASE WHEN content_type IN ('policy', '政策') THEN 'policy'
                  WHEN content_type IN ('knowledge', '知识') THEN 'knowledge'
                  WHEN content_type IN ('application', '应用') THEN 'application' ELSE 'news' END AS kind
      FROM portal_articles)
WHERE length(heading) BETWEEN 1 AND 200 AND (coalesce(publish_date, '') = '' OR day IS NOT NULL)
"""

CONTENT_AFTER_MERGE = f"""
WITH batch AS (
    SELECT line_no, content_type, {normalize_url("source_url")} AS url, left({strip_whitespace("title")}, 200) AS heading,
           left(summary, 500) AS digest
    FROM portal_articles WHERE NOT {blank("title")} AND regexp_matches(source_url, '^https?://')
    QUALIFY line_no = max(line_no) OVER (PARTITION BY url)
)
SELECT content_id, c.content_type, coalesce(heading, title) AS title, coalesce(digest, summary) AS summary,
       source_url, status, views
FROM portal_content c LEFT JOIN batch ON url = source_url
UNION ALL
SELECT {_NEXT_CONTENT_ID_EXPR}, CASE WHEN content_type IN ('policy', 'knowledge') THEN content_type ELSE 'news' END,
       heading, digest, url, 1, 0
FROM batch ANTI JOIN portal_content ON url = source_url
"""

_DATASET_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS name, count(*) AS size, '{name}: ' || count(*) || ' rows' AS note FROM {name}"
    for name in (
        "medical_resources",
        "health_statistics",
        "health_industry",
        "weather_environment",
        "portal_articles",
    )
)

CATALOG_AFTER_REGISTRATION = f"""
WITH sizes AS (SELECT *, TIMESTAMP '2026-07-01' AS stamp, '已清洗' AS state FROM ({_DATASET_ROW_COUNTS}))
SELECT resource_id, resource_name, category_id, file_format, coalesce(size, record_count) AS record_count,
       coalesce(stamp, update_time) AS update_time, security_level, coalesce(state, resource_status) AS resource_status,
       coalesce(note, description) AS description
FROM data_resource LEFT JOIN sizes ON name = resource_name
UNION ALL
SELECT (SELECT coalesce(max(resource_id), 0) FROM data_resource) + row_number() OVER (ORDER BY name),
       name, NULL, 'CSV', size, stamp, '公开', state, note
FROM sizes ANTI JOIN data_resource ON name = resource_name
"""

TABLES_AFTER_PUBLISHING = f"""
WITH cleaned AS MATERIALIZED ({CLEANED_ARTICLE_FILE}),
entry AS (
    SELECT '门户内容数据' AS entry_name, count(*) AS articles,
           printf('新闻公告(%d条)、政策资讯(%d条)、健康知识(%d条)。', count(*) FILTER (content_type = 'news'),
                  count(*) FILTER (content_type = 'policy'), count(*) FILTER (content_type = 'knowledge')) AS told
    FROM cleaned
)
SELECT 'portal_content' AS target, content_id AS row_id, 'unchanged' AS action, title AS name, source_url AS location,
       summary AS note, NULL::BIGINT AS record_count
FROM portal_content
UNION ALL
SELECT 'portal_content', (SELECT coalesce(max(content_id), 0) FROM portal_content)
           + row_number() OVER (ORDER BY publish_date DESC NULLS LAST, content_type, title, source_url),
       'inserted', {strip_whitespace("title")}, left(source_url, 300), left(summary, 500), NULL
FROM cleaned WHERE length({strip_whitespace("title")}) BETWEEN 1 AND 200
UNION ALL
SELECT 'data_resource', resource_id, if(told IS NULL, 'unchanged', 'updated'), resource_name, storage_location,
       coalesce(told, description), coalesce(articles, record_count)
FROM data_resource LEFT JOIN entry ON resource_name = entry_name
UNION ALL
SELECT 'data_resource', (SELECT coalesce(max(resource_id), 0) + 1 FROM data_resource), 'inserted', entry_name,
       'data/clean/portal_contents.csv', told, articles
FROM entry ANTI JOIN data_resource ON resource_name = entry_name
"""
