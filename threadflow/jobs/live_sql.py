"""DuckDB SQL reference queries for the final results of the streaming views."""

from threadflow.jobs import shared_sql as sql
from threadflow.jobs.terms_sql import COMMENT_TERMS_CTE

POST_STATES = f"""WITH {sql.POST_SNAPSHOTS_CTE}
SELECT url, created, min(msg_time) OVER post AS first_seen, msg_time AS last_seen,
       count(*) OVER post AS n_messages,
       bool_or(category IS NOT DISTINCT FROM 'hot') OVER post AS ever_hot,
       max(score) OVER post AS max_score, title, score, n_comments
FROM sightings WINDOW post AS (PARTITION BY url, created)
QUALIFY row_number() OVER (post ORDER BY {sql.MESSAGE_ORDER_DESC}) = 1"""

DISTINCT_TEXTS = f"""WITH {sql.POST_SNAPSHOTS_CTE}, {sql.STOP_WORDS_CTE}
SELECT url, created, post_body, {sql.array_join(sql.extract_terms("post_body"))} AS cleaned_post_body_tokens
FROM (SELECT DISTINCT url, created, post_body FROM sightings WHERE post_body IS NOT NULL), stops"""

HOURLY_ACTIVITY = f"""WITH {sql.BRONZE_CTE}
SELECT date_trunc('hour', msg_time) AS hour_start, category, count(*) AS n_messages,
       count(DISTINCT url) AS n_urls, max(score) AS max_score, avg(score) AS mean_score,
       coalesce(sum(len(comments)), 0)::BIGINT AS n_comments
FROM bronze GROUP BY ALL"""

TIME_TO_HOT = f"""WITH {sql.POST_SNAPSHOTS_CTE},
starts AS (
    SELECT url, created, min(msg_time) AS first_new FROM sightings WHERE category = 'new'
    GROUP BY ALL)
SELECT *, (epoch_us(first_hot) - epoch_us(first_new)) / 1e6 AS wait_seconds
FROM (SELECT url, created, first_new,
             min(msg_time) FILTER (category = 'hot'
                 AND msg_time BETWEEN first_new AND first_new + INTERVAL 24 HOURS) AS first_hot
      FROM starts JOIN sightings USING (url, created) GROUP BY ALL)"""

HOURLY_SUBJECT_SENTIMENT = f"""WITH {sql.BRONZE_CTE},
mentions AS (
    SELECT DISTINCT id, msg_time, subject
    FROM (SELECT id, msg_time, unnest({sql.tokenize("post_body")}) AS term FROM bronze)
    JOIN watch_terms USING (term))
SELECT date_trunc('hour', msg_time) AS hour_start, subject, count(*) AS n_messages,
       count(*) FILTER (polarity_sum < 0) AS n_negative,
       avg(coalesce(polarity_sum, 0)) AS mean_polarity
FROM mentions LEFT JOIN ({sql.polarity_query("bronze", "id", "post_body")}) USING (id) GROUP BY ALL"""

SLIDING_TERMS = f"""WITH {COMMENT_TERMS_CTE},
counts AS (
    SELECT time_bucket(INTERVAL 6 HOURS, created) - to_hours(back) AS window_start, term,
           count(*) AS n_comments
    FROM uses, unnest([0, 6, 12, 18]) h(back) WHERE created IS NOT NULL GROUP BY ALL)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY n_comments DESC, term)::INT AS rank,
       term, n_comments
FROM counts QUALIFY rank <= 10"""

THREAD_BURSTS = f"""
WITH events AS (
    SELECT DISTINCT post_id, comment_id, {sql.created("created_utc")} AS created
    FROM forum_comments WHERE kind != 'more' AND created IS NOT NULL),
marked AS (
    SELECT *, coalesce(created > lag(created) OVER (PARTITION BY post_id ORDER BY created)
                                 + INTERVAL 1800 SECONDS, true) AS opens
    FROM events)
SELECT post_id, min(created) AS started, max(created) AS ended, count(*) AS n_comments
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY post_id ORDER BY created) AS burst FROM marked)
GROUP BY post_id, burst"""
