"""DuckDB SQL reference queries for the extraction jobs."""

from threadflow.jobs import shared_sql as sql


def listed_posts_cte(source: str, partition_by: str) -> str:
    """Build the ``listed`` CTE: the five newest and five highest-scoring posts per partition."""
    return f"""
listed AS (
    SELECT *, row_number() OVER (
               PARTITION BY {partition_by}, category
               ORDER BY if(isnan(merit), NULL, merit) DESC NULLS LAST, post_id)::INT AS place
    FROM (SELECT *, selftext AS post_body, 'new' AS category, created_utc AS merit FROM {source}
          UNION ALL SELECT *, selftext, 'hot', score FROM {source})
    QUALIFY place <= 5)"""


def _validation_cte(join_keys: str) -> str:
    return f"""
checked AS (
    SELECT *, coalesce(
               title IS NOT NULL AND score IS NOT NULL AND url IS NOT NULL
               AND isfinite(created_utc) AND post_body IS NOT NULL
               AND len(comments) = len(list_filter(comments, lambda c:
                   c.body IS NOT NULL AND c.score IS NOT NULL AND isfinite(c.created_utc))),
               false) AS valid,
           if(valid, 'published', 'rejected') AS status, len(comments)::INT AS n_comments
    FROM (SELECT listed.*, coalesce(comments, []) AS comments
          FROM listed LEFT JOIN nested USING ({join_keys})))"""


_CURRENT_LISTINGS_CTE = f"""WITH RECURSIVE {sql.LATEST_POSTS_CTE}, {listed_posts_cte("posts", "community")}, {sql.LATEST_COMMENTS_CTE},
{sql.tree_cte("latest", "post_id")}, {_validation_cte("post_id")}"""

_MESSAGE_JSON_EXPR = f"""'{{"category":' || to_json(category) || ',"title":' || to_json(title)
    || ',"score":' || score || ',"url":' || to_json(url)
    || ',"created_utc":' || {sql.format_json_number("created_utc")}
    || ',"post_body":' || to_json(post_body)
    || ',"comments":' || {sql.comments_to_json("comments")} || '}}'"""

_RECORD_ERRORS_CTE = f"""WITH records AS (
    SELECT *, {sql.parse_json_object("payload")} AS doc FROM pulled_records),
{sql.validation_errors_cte("records", "record_id")}"""

LISTED_COMMENTS = f"""{_CURRENT_LISTINGS_CTE}
SELECT community, category, post_id, title, score, url, created_utc, post_body, ordinal,
       comments[ordinal].body AS comment_body, comments[ordinal].score AS comment_score,
       comments[ordinal].created_utc AS comment_created_utc
FROM (SELECT *, unnest(generate_series(least(n_comments, 1), n_comments))::INT AS ordinal
      FROM checked)"""

PUBLISHED_LISTINGS = f"""{_CURRENT_LISTINGS_CTE}
SELECT community, category, post_id, status, n_comments, if(valid, 'posts', NULL) AS topic,
       if(valid, left(title, 50) || '...', NULL) AS preview, if(valid, {_MESSAGE_JSON_EXPR}, NULL) AS message
FROM checked"""


def _polls_cte(predicate: str) -> str:
    return f"""
WITH RECURSIVE
{listed_posts_cte(f"(SELECT DISTINCT * FROM forum_posts WHERE {predicate})", "community, polled_at")},
polled AS (SELECT DISTINCT post_id, polled_at FROM listed),
versions AS (
    SELECT *, lead(fetched_at) OVER (PARTITION BY comment_id ORDER BY fetched_at) AS replaced_at
    FROM (SELECT DISTINCT * FROM forum_comments WHERE {predicate})),
seen AS (
    SELECT * FROM versions JOIN polled USING (post_id)
    WHERE fetched_at <= polled_at AND (replaced_at IS NULL OR replaced_at > polled_at)),
{sql.tree_cte("seen", "post_id, polled_at")}, {_validation_cte("post_id, polled_at")}"""


PUBLISHED_POLLS = f"""{_polls_cte("true")}
SELECT community, {sql.to_utc("polled_at")} AS polled_at, category, place, post_id, score,
       n_comments, status
FROM checked"""

# Exclude the id column because it depends on the order in which messages were published.
_LAYERS_QUERY = f"""{sql.STOP_WORDS_CTE}
SELECT category, title, score, url, {sql.created("created_utc")} AS created,
       n_comments AS bronze_comments, len(cleaned)::INT AS n_comments,
       {sql.concat_comment_bodies("cleaned")} AS comment_text,
       {sql.array_join(sql.extract_terms("post_body"))} AS cleaned_post_body_tokens
FROM (SELECT *, {sql.to_silver_comments("comments")} AS cleaned FROM checked WHERE valid), stops"""

LISTING_LAYERS = f"{_CURRENT_LISTINGS_CTE}, {_LAYERS_QUERY}"
SINGLE_COMMUNITY_LAYERS = f"""{_polls_cte("community = 'Morocco'")}, {_LAYERS_QUERY}"""

PUBLISHED_RECORDS = f"""{_RECORD_ERRORS_CTE},
valid AS (
    SELECT record_id, doc ->> 'category' AS category, doc ->> 'title' AS title,
           {sql.coerce_json_int("(doc -> 'score')")} AS score, doc ->> 'url' AS url,
           {sql.coerce_json_double("(doc -> 'created_utc')")} AS created_utc,
           doc ->> 'post_body' AS post_body,
           list_transform(json_extract(doc, '$.comments[*]'), lambda c: {{
               body: c ->> 'body', score: {sql.coerce_json_int("(c -> 'score')")},
               created_utc: {sql.coerce_json_double("(c -> 'created_utc')")}}}) AS comments
    FROM records ANTI JOIN problems USING (record_id))
SELECT record_id, if(title IS NULL, 'rejected', 'published') AS status, score, created_utc,
       len(comments)::INT AS n_comments, left(title, 50) || '...' AS preview, {_MESSAGE_JSON_EXPR} AS message
FROM records LEFT JOIN valid USING (record_id)"""

REJECTED_FIELDS = f"""{_RECORD_ERRORS_CTE}
SELECT record_id, {sql.to_utc("pulled_at")} AS pulled_at, path, problem
FROM problems JOIN records USING (record_id)"""

SINGLE_COMMUNITY_POSTS = f"""
WITH comments AS (
    SELECT * FROM forum_comments WHERE community = 'Morocco'
    QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY fetched_at DESC) = 1),
posts AS (
    SELECT * FROM forum_posts WHERE community = 'Morocco'
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY polled_at DESC) = 1)
SELECT post_id, {sql.to_utc("polled_at")} AS polled_at, p.author, title, selftext, url, p.score,
       p.created_utc, count(*) FILTER (kind != 'more') AS n_comments,
       count(*) FILTER (kind = 'more') AS n_placeholders
FROM posts p LEFT JOIN comments USING (post_id) GROUP BY ALL"""
