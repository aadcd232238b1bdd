"""DuckDB SQL reference queries for the post history jobs."""

from threadflow.jobs import shared_sql as sql

_MESSAGE_ORDER_WINDOW = (
    f"WINDOW sent AS (PARTITION BY url, created ORDER BY {sql.MESSAGE_ORDER_ASC})"
)

BODY_VERSIONS = f"""WITH {sql.POST_SNAPSHOTS_CTE},
marked AS (
    SELECT *, post_body IS DISTINCT FROM lag(post_body) OVER sent AS opens
    FROM sightings WHERE post_body IS NOT NULL {_MESSAGE_ORDER_WINDOW}),
versions AS (
    SELECT url, created, version, post_body, min(msg_time) AS valid_from, count(*) AS n_messages
    FROM (SELECT *, (sum(opens::INT) OVER sent)::INT AS version FROM marked {_MESSAGE_ORDER_WINDOW})
    GROUP BY ALL)
SELECT url, created, version, post_body, valid_from,
       lead(valid_from) OVER (PARTITION BY url, created ORDER BY version) AS valid_to, n_messages
FROM versions"""

SCORE_HISTORY = f"""WITH {sql.POST_SNAPSHOTS_CTE}
SELECT {sql.POSITION_COLUMNS}, url, created, msg_time, score,
       score::BIGINT - lag(score) OVER sent AS score_change,
       n_comments - lag(n_comments) OVER sent AS comment_change,
       score_change / (nullif(epoch_us(msg_time) - epoch_us(lag(msg_time) OVER sent), 0)
                       / 1e6 / 3600) AS points_per_hour,
       max(score) OVER sent AS peak_score
FROM sightings WHERE score IS NOT NULL {_MESSAGE_ORDER_WINDOW}"""

HOT_SESSIONS = f"""WITH {sql.POST_SNAPSHOTS_CTE},
marked AS (
    SELECT *, coalesce(msg_time > lag(msg_time) OVER sent + INTERVAL 1800 SECONDS, true) AS opens
    FROM sightings WHERE category = 'hot' {_MESSAGE_ORDER_WINDOW})
SELECT url, created, spell, min(msg_time) AS entered, max(msg_time) AS last_seen,
       count(*) AS n_messages, max(score) AS peak_score
FROM (SELECT *, (sum(opens::INT) OVER sent)::INT AS spell FROM marked {_MESSAGE_ORDER_WINDOW})
GROUP BY ALL"""

RECOVERED_COMMENTS = f"""WITH {sql.POST_SNAPSHOTS_CTE},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY url, created ORDER BY {sql.MESSAGE_ORDER_DESC}) AS age
    FROM sightings WHERE comments IS NOT NULL),
held AS (
    SELECT url, created, msg_time, age, unnest(comments) AS item,
           generate_subscripts(comments, 1) AS place
    FROM ranked)
SELECT url, created, {sql.created("item.created_utc")} AS comment_created, item.body,
       min(msg_time) AS first_seen, max(msg_time) AS last_seen, count(DISTINCT age) AS n_messages,
       first(item.score ORDER BY age, place DESC) AS score, min(age) > 1 AS vanished
FROM held WHERE comment_created IS NOT NULL GROUP BY ALL"""
