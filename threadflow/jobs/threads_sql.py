"""DuckDB reference queries for the thread jobs."""

from threadflow.jobs import shared_sql as sql

_TREES_CTE = (
    f"WITH RECURSIVE {sql.LATEST_COMMENTS_CTE}, {sql.tree_cte('latest', 'post_id')}"
)

THREAD_POSITIONS = f"""{_TREES_CTE}
SELECT comment_id, l.post_id, depth, root_id, ordinal
FROM latest l LEFT JOIN placed USING (comment_id) WHERE l.kind != 'more'"""

SUBTREE_TOTALS = f"""{_TREES_CTE}
SELECT path[2 * (depth - distance + 1)] AS comment_id, post_id,
       count(*) FILTER (distance = 1) AS n_children, count(*) - 1 AS n_descendants,
       max(distance)::INT AS height, coalesce(sum(score), 0)::BIGINT AS subtree_score
FROM (SELECT post_id, path, depth, score, unnest(range(depth + 1)) AS distance FROM placed)
GROUP BY ALL"""

NESTED_THREADS = f"""{_TREES_CTE}, {sql.LATEST_POSTS_CTE}
SELECT post_id, community, title, score, {sql.comments_to_json("items")} AS comments,
       len(items)::INT AS n_comments, {sql.concat_comment_bodies("items")} AS comment_text
FROM (SELECT *, coalesce(comments, []) AS items FROM posts LEFT JOIN nested USING (post_id))"""

THREAD_PAGES = f"""{_TREES_CTE}
SELECT post_id, (ordinal - 1) // 100 + 1 AS page, count(*)::INT AS n_comments,
       string_agg(coalesce(body, ''), chr(10) ORDER BY ordinal) AS comment_text
FROM placed WHERE NOT contains(lower(author), 'bot') GROUP BY ALL"""

CLEAN_COMMENTS = f"WITH {sql.CLEAN_COMMENTS_CTE} SELECT * FROM clean"

CURRENT_COMMENTS = f"""WITH {sql.LATEST_COMMENTS_CTE}
SELECT comment_id, l.post_id, l.author, l.body, l.score,
       {sql.to_utc("min(f.fetched_at)")} AS first_fetched,
       {sql.to_utc("max(f.fetched_at)")} AS last_fetched, count(DISTINCT f.fetched_at) AS n_fetches,
       bool_or(f.body IS DISTINCT FROM l.body) AS body_changed,
       bool_or(l.author IS NULL AND f.author IS NOT NULL) AS deleted
FROM latest l JOIN forum_comments f USING (comment_id) GROUP BY ALL"""
