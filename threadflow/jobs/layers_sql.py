"""DuckDB SQL reference queries for the layer jobs."""

from threadflow.jobs import shared_sql as sql

_GOLD_CTE = f"""{sql.SILVER_CTE}, {sql.STOP_WORDS_CTE},
gold AS (SELECT *, {sql.extract_terms("post_body")} AS terms FROM silver, stops)"""
_UNNEST_LAYERS = "unnest(['bronze', 'silver', 'gold']) l(layer)"
_IS_BEFORE_CUTOFF = "msg_time < TIMESTAMP '2025-03-17'"

BRONZE_ROWS = f"""WITH {sql.BRONZE_CTE}
SELECT {sql.POSITION_COLUMNS}, id, category, title, score, url, created_utc, post_body,
       {sql.comments_to_json("comments")} AS comments, len(comments)::INT AS n_comments
FROM bronze"""

SILVER_ROWS = f"""WITH {sql.SILVER_CTE}
SELECT {sql.POSITION_COLUMNS}, id, category, title, score, url, post_body, created,
       {sql.comments_to_json("comments")} AS comments, len(comments)::INT AS n_comments,
       {sql.concat_comment_bodies("comments")} AS comment_text
FROM silver"""

GOLD_ROWS = f"""WITH {_GOLD_CTE}
SELECT {sql.POSITION_COLUMNS}, id, category, title, score, {sql.comments_to_json("comments")} AS comments,
       len(comments)::INT AS n_comments, {sql.lower("post_body")} AS cleaned_post_body,
       {sql.array_join("terms")} AS cleaned_post_body_tokens, len(terms)::INT AS n_tokens
FROM gold"""

GOLD_COMMENT_TOKENS = f"""WITH {sql.SILVER_CTE}, {sql.STOP_WORDS_CTE}
SELECT {sql.POSITION_COLUMNS}, ordinal, item.score, item.created_utc, {sql.lower("item.body")} AS body,
       {sql.array_join(sql.extract_terms(f"regexp_replace({sql.lower('item.body')}, {sql.LINK_PATTERN}, '', 'g')"))}
         AS tokens
FROM (SELECT {sql.POSITION_COLUMNS}, unnest(comments) AS item,
             generate_subscripts(comments, 1)::INT AS ordinal
      FROM silver), stops"""

UNICODE_TOKENS = rf"""WITH {sql.BRONZE_CTE}, {sql.STOP_WORDS_CTE}
SELECT {sql.POSITION_COLUMNS}, {sql.array_join("terms")} AS tokens, len(terms)::INT AS n_tokens,
       len(list_filter(terms, lambda t: regexp_matches(t, '[^\x00-\x7F]')))::INT AS n_non_ascii
FROM (SELECT *, {sql.extract_terms("post_body", r"[\p{L}\p{M}\p{N}_]+")} AS terms FROM bronze, stops)"""

LEGACY_SILVER_DIFFERENCES = f"""WITH {sql.SILVER_CTE}
SELECT {sql.POSITION_COLUMNS}, legacy_created,
       date_diff('second', created, legacy_created) AS shift_seconds,
       {sql.concat_comment_bodies("legacy")} AS legacy_comment_text,
       len(list_filter(legacy, lambda c, i: c.body != comments[i].body))::INT AS n_differing
FROM (SELECT *, {sql.created("try_cast(created_utc AS FLOAT)::DOUBLE")} AS legacy_created,
             {sql.to_silver_comments("raw_comments", r"'http\\S+'")} AS legacy
      FROM silver)"""

JOINED_LAYERS = f"""WITH {_GOLD_CTE}
SELECT {sql.POSITION_COLUMNS}, id, category, score, url, created_utc,
       len(raw_comments)::INT AS bronze_comments, created, len(comments)::INT AS silver_comments,
       title, {sql.array_join("terms")} AS cleaned_post_body_tokens
FROM gold"""

ROWS_PER_LAYER = f"""WITH {sql.MESSAGES_CTE}
SELECT layer, n AS rows_written, n AS rows_stored
FROM (SELECT count(*) AS n FROM messages), {_UNNEST_LAYERS}"""

LAYERS_AFTER_RESTARTS = f"""WITH {sql.BRONZE_CTE},
arrivals AS (SELECT score, if({_IS_BEFORE_CUTOFF}, 1, 2) AS arrival FROM bronze)
SELECT run, layer, count(arrival) AS n_rows, count(arrival) AS n_ids,
       count(*) FILTER (arrival = run) AS n_added, coalesce(sum(score), 0)::BIGINT AS score_sum
FROM (FROM unnest([1, 2, 3]) r(run), {_UNNEST_LAYERS}) LEFT JOIN arrivals ON arrival <= run
GROUP BY ALL"""

LAYERS_AFTER_REPLAY = f"""WITH {sql.SILVER_CTE}
SELECT layer, category, count(*) AS n_rows, count(*) FILTER ({_IS_BEFORE_CUTOFF}) AS n_known,
       coalesce(sum(len(if(layer = 'bronze', raw_comments, comments))), 0)::BIGINT AS n_comments
FROM silver, {_UNNEST_LAYERS} GROUP BY ALL"""

MESSAGE_ROUTES = f"""WITH {sql.MESSAGES_CTE}, {sql.validation_errors_cte("messages", sql.POSITION_COLUMNS)}
SELECT {sql.POSITION_COLUMNS}, if(n IS NULL, 'bronze', 'dead_letter') AS route,
       coalesce(n, 0)::INT AS n_problems, first_path,
       if(n IS NULL, {sql.coerce_json_int("(doc -> 'score')")}, NULL) AS score
FROM messages
LEFT JOIN (SELECT {sql.POSITION_COLUMNS}, count(*) AS n, min(path) AS first_path FROM problems GROUP BY ALL)
USING ({sql.POSITION_COLUMNS})"""
