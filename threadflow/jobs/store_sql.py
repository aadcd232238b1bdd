"""The results of the table maintenance jobs, stated in DuckDB SQL."""

from threadflow.jobs import shared_sql as sql

LATEST_WRITES = f"""
SELECT id, category, title, score, url, created_utc, post_body, comments,
       {sql.to_utc("written_at")} AS written_at
FROM stored_posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY written_at DESC) = 1"""

# Without the comments of new rows, since engines spell a 32-bit time differently.
RAW_TABLE_WITH_LOG = f"""WITH {sql.BRONZE_CTE}
SELECT NULL AS stored_id, {sql.POSITION_COLUMNS}, id, category, title, score, url,
       created_utc::FLOAT AS created_utc, post_body, NULL AS comments,
       len(comments)::INT AS n_comments
FROM bronze
UNION ALL
SELECT id, NULL, NULL, NULL, id, category, title, score, url, created_utc, post_body, comments,
       len({sql.parse_json_comments("try(comments::JSON)")})::INT
FROM ({LATEST_WRITES})"""

REBUILT_LAYERS = f"""WITH {sql.STOP_WORDS_CTE},
parsed AS (
    SELECT *, {sql.parse_json_comments("try(comments::JSON)")} AS items FROM ({LATEST_WRITES}))
SELECT id, category, title, score, {sql.created("created_utc::DOUBLE")} AS created,
       len(cleaned)::INT AS n_comments, {sql.concat_comment_bodies("cleaned")} AS comment_text,
       {sql.array_join(sql.extract_terms("post_body"))} AS cleaned_post_body_tokens
FROM (SELECT *, {sql.to_silver_comments("items")} AS cleaned FROM parsed), stops"""

DEDUPLICATION_RESULTS = f"""
SELECT id, first(id) OVER (copies ORDER BY written_at, id) AS kept_id,
       count(*) OVER copies AS n_copies, id != kept_id AS removed
FROM ({LATEST_WRITES})
WINDOW copies AS (PARTITION BY category, title, score, url, created_utc, post_body, comments)"""

PURGED_LAYERS = f"""WITH {sql.POST_SNAPSHOTS_CTE}, {sql.STOP_WORDS_CTE},
last_bodies AS (
    SELECT url, created, post_body = '[removed]' AS removed FROM sightings
    WHERE post_body IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url, created ORDER BY {sql.MESSAGE_ORDER_DESC}) = 1),
judged AS (
    SELECT *, coalesce(removed, false) AS purged, if(removed, NULL, post_body) AS body
    FROM silver LEFT JOIN last_bodies USING (url, created))
SELECT {sql.POSITION_COLUMNS}, purged, body AS bronze_body, body AS silver_body, title,
       len(comments)::INT AS n_comments, {sql.lower("body")} AS cleaned_post_body,
       {sql.array_join(sql.extract_terms("body"))} AS cleaned_post_body_tokens
FROM judged, stops"""

EVOLVED_BRONZE = f"""WITH {sql.BRONZE_CTE}
SELECT {sql.POSITION_COLUMNS}, if(wide, 2, 1) AS schema_version, title, score,
       coalesce(post_body, if(wide, doc ->> 'selftext', NULL)) AS post_body,
       if(wide, doc ->> 'flair', NULL) AS flair,
       if(wide, {sql.parse_json_double("(doc -> 'upvote_ratio')")}, NULL) AS upvote_ratio
FROM (SELECT *, msg_time >= TIMESTAMP '2025-03-20' AS wide FROM bronze)"""
