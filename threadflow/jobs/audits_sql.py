"""DuckDB SQL reference queries for the audit jobs."""

from threadflow.jobs import shared_sql as sql
from threadflow.jobs.extraction_sql import listed_posts_cte

FILTER_AUDIT = f"""WITH {sql.LATEST_COMMENTS_CTE}
SELECT *, n_comments / sum(n_comments) OVER (PARTITION BY community) AS share
FROM (SELECT community,
             CASE WHEN kind = 'more' THEN 'placeholder' WHEN author IS NULL THEN 'no_author'
                  WHEN contains(lower(author), 'bot') THEN 'bot' WHEN body IS NULL THEN 'no_body'
                  WHEN starts_with(body, {sql.NOTICE_PREFIX}) THEN 'notice' ELSE 'kept' END AS verdict,
             count(*) AS n_comments, count(DISTINCT author) AS n_authors
      FROM latest GROUP BY ALL)"""

MISSED_NOTICES = rf"""WITH {sql.CLEAN_COMMENTS_CTE}
SELECT regexp_extract(body, '(?i)^[[:space:]]*welcome to r/[^![:space:]]+!') AS opening,
       count(*) AS n_comments, count(DISTINCT author) AS n_authors
FROM kept WHERE opening != '' GROUP BY ALL"""

LISTING_COVERAGE = f"""
WITH {listed_posts_cte("(SELECT DISTINCT * FROM forum_posts)", "community, polled_at")},
per_post AS (
    SELECT community, post_id, count(*) FILTER (category = 'new') AS n_new,
           count(*) FILTER (category = 'hot') AS n_hot
    FROM (SELECT DISTINCT community, post_id FROM forum_posts)
    LEFT JOIN listed USING (community, post_id) GROUP BY ALL)
SELECT community, n_polls, count(*) AS n_posts,
       count(*) FILTER (n_new > 0 AND n_hot = 0) AS n_new_only,
       count(*) FILTER (n_new = 0 AND n_hot > 0) AS n_hot_only,
       count(*) FILTER (n_new > 0 AND n_hot > 0) AS n_both,
       count(*) FILTER (n_new + n_hot = 0) AS n_missed, sum(n_new + n_hot)::BIGINT AS n_listed
FROM per_post
JOIN (SELECT community, count(DISTINCT polled_at) AS n_polls FROM forum_posts GROUP BY ALL)
USING (community) GROUP BY ALL"""

INTEGRITY_VIOLATIONS = f"""WITH {sql.LATEST_COMMENTS_CTE},
comments AS (
    SELECT *, {sql.created("created_utc")} IS NOT NULL AS sound FROM latest WHERE kind != 'more')
SELECT * FROM (
    SELECT c.comment_id,
           unnest([if(c.post_id NOT IN (SELECT post_id FROM forum_posts), 'missing_post', NULL),
                   if(c.parent_id IS NOT NULL AND p.comment_id IS NULL, 'missing_parent', NULL),
                   if(NOT c.sound, 'bad_time', NULL),
                   if(c.sound AND p.sound AND c.created_utc < p.created_utc, 'before_parent', NULL)
           ]) AS problem, c.post_id, c.community
    FROM comments c LEFT JOIN comments p ON p.comment_id = c.parent_id AND p.post_id = c.post_id)
WHERE problem IS NOT NULL"""

SCHEMA_DRIFT = f"""WITH {sql.MESSAGES_CTE},
objects AS (
    SELECT {sql.POSITION_COLUMNS}, msg_time, '' AS prefix, doc AS item FROM messages
    UNION ALL
    SELECT {sql.POSITION_COLUMNS}, msg_time, 'comments[].', unnest(json_extract(doc, '$.comments[*]'))
    FROM messages),
fields AS (
    SELECT {sql.POSITION_COLUMNS}, msg_time, prefix || unnest(json_keys(item)) AS path,
           lower(unnest(json_type(item, '$.*'))) AS kind
    FROM objects WHERE json_type(item) = 'OBJECT')
SELECT *, CASE json_type
    WHEN 'string' THEN path IN ('category', 'title', 'url', 'post_body', 'comments[].body')
    WHEN 'number'
      THEN path IN ('score', 'created_utc', 'comments[].score', 'comments[].created_utc')
    ELSE json_type = 'array' AND path = 'comments' END AS expected
FROM (SELECT path,
             CASE WHEN kind = 'varchar' THEN 'string'
                  WHEN kind IN ('bigint', 'ubigint', 'double') THEN 'number' ELSE kind
             END AS json_type,
             count(DISTINCT ({sql.POSITION_COLUMNS})) AS n_messages, min(msg_time) AS first_seen,
             max(msg_time) AS last_seen
      FROM fields GROUP BY ALL)"""

OFFSET_GAPS = f"""WITH {sql.MESSAGES_CTE}
SELECT topic, msg_partition, lag(msg_offset) OVER log + 1 AS first_missing,
       msg_offset - 1 AS last_missing, msg_offset - first_missing AS n_missing,
       lag(msg_time) OVER log AS time_before, msg_time AS time_after
FROM messages WINDOW log AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
QUALIFY n_missing > 0"""

DAILY_METRICS = f"""WITH {sql.SILVER_CTE}, {sql.STOP_WORDS_CTE}
SELECT msg_time::DATE AS day, topic, msg_partition, sum(n)::BIGINT AS n_deliveries,
       count(*) AS n_messages, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS n_bytes,
       count(*) FILTER (doc IS NULL) AS n_unreadable,
       count(doc) FILTER (category IS NULL OR title IS NULL OR score IS NULL OR url IS NULL
           OR created_utc IS NULL OR post_body IS NULL OR comments IS NULL) AS n_incomplete,
       coalesce(sum(len(raw_comments)), 0)::BIGINT AS bronze_comments,
       coalesce(sum(len(comments)), 0)::BIGINT AS silver_comments,
       coalesce(sum(len({sql.extract_terms("post_body")})), 0)::BIGINT AS gold_tokens
FROM silver
JOIN (SELECT {sql.POSITION_COLUMNS}, count(*) AS n FROM post_messages GROUP BY ALL) USING ({sql.POSITION_COLUMNS}),
     stops
GROUP BY ALL"""

_EXPORTS_CTE = """
layers(layer) AS (VALUES ('bronze'), ('silver'), ('gold')),
exports AS (
    SELECT 'bronze' AS layer, * FROM stored_bronze UNION ALL SELECT 'silver', * FROM stored_silver
    UNION ALL SELECT 'gold', * FROM stored_gold)"""

LAYER_DISCREPANCIES = f"""WITH {sql.BRONZE_CTE}, {_EXPORTS_CTE},
compared AS (
    SELECT layer, {sql.POSITION_COLUMNS}, count(row_id) AS n_stored, any_value(msg_time) AS msg_time,
           bool_or(e.category IS DISTINCT FROM m.category OR e.title IS DISTINCT FROM m.title
                   OR e.score IS DISTINCT FROM m.score) AS differs
    FROM (FROM bronze, layers) m FULL JOIN exports e USING (layer, {sql.POSITION_COLUMNS}) GROUP BY ALL),
reached AS (SELECT layer, topic, msg_partition, max(msg_offset) AS last FROM exports GROUP BY ALL)
SELECT layer, {sql.POSITION_COLUMNS}, problem, n_stored, msg_time
FROM (SELECT *, unnest([
          CASE WHEN n_stored = 0 THEN if(last > msg_offset, 'missing', 'pending') END,
          CASE WHEN msg_time IS NULL THEN 'orphan' END,
          CASE WHEN n_stored > 1 THEN 'duplicate' END,
          CASE WHEN n_stored > 0 AND msg_time IS NOT NULL AND differs THEN 'mismatch' END
      ]) AS problem
      FROM compared LEFT JOIN reached USING (layer, topic, msg_partition))
WHERE problem IS NOT NULL"""

HOURLY_BACKLOG = f"""WITH {_EXPORTS_CTE},
fates AS (
    SELECT layer, sent, if(first_row < sent, sent, first_row) AS written
    FROM (SELECT DISTINCT layer, {sql.POSITION_COLUMNS}, {sql.to_utc("msg_time")} AS sent
          FROM post_messages, layers)
    LEFT JOIN (SELECT layer, {sql.POSITION_COLUMNS}, min({sql.to_utc("written_at")}) AS first_row
               FROM exports GROUP BY ALL) USING (layer, {sql.POSITION_COLUMNS})),
hours AS (
    SELECT DISTINCT date_trunc('hour', moment) AS hour_start, hour_start + INTERVAL 1 HOUR AS ends
    FROM (SELECT unnest([sent, written]) AS moment FROM fates) WHERE moment IS NOT NULL)
SELECT layer, hour_start, count(*) FILTER (sent >= hour_start) AS n_sent,
       count(*) FILTER (written >= hour_start AND written < ends) AS n_written,
       max(epoch_us(written) - epoch_us(sent)) FILTER (written >= hour_start AND written < ends)
           / 1e6 AS max_delay,
       count(*) FILTER (coalesce(written >= ends, true)) AS backlog,
       min(sent) FILTER (coalesce(written >= ends, true)) AS oldest_waiting
FROM hours JOIN fates ON sent < ends GROUP BY layer, hour_start"""
