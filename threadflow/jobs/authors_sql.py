"""DuckDB SQL reference queries for the author and community jobs."""

from threadflow.jobs import shared_sql as sql

_REPLIES_CTE = f"""{sql.CLEAN_COMMENTS_CTE},
replies AS (
    SELECT r.author AS source, p.author AS target
    FROM clean r JOIN clean p ON p.comment_id = r.parent_id AND p.post_id = r.post_id
    WHERE r.author != p.author)"""

ACTIVITY_ROLLUP = f"""WITH {sql.CLEAN_COMMENTS_CTE}
SELECT ['community_day', 'community', 'day', 'total'][grouping(community, day) + 1] AS grain,
       community, day, count(*) AS n_comments, count(DISTINCT post_id) AS n_threads,
       count(DISTINCT author) AS n_authors, avg(score) AS mean_score, median(score) AS median_score
FROM (SELECT *, created::DATE AS day FROM clean WHERE created IS NOT NULL)
GROUP BY CUBE (community, day) HAVING count(*) > 0"""

REPETITIVE_ACCOUNTS = f"""WITH {sql.CLEAN_COMMENTS_CTE},
comments AS (
    SELECT *, count(*) OVER (PARTITION BY author, body) AS n_alike,
           epoch(created) - epoch(lag(created) OVER (PARTITION BY author ORDER BY created)) AS gap
    FROM clean WHERE body != '')
SELECT author, count(*) AS n_comments, count(DISTINCT body) AS n_bodies,
       count(DISTINCT community) AS n_communities,
       first(body ORDER BY n_alike DESC, body) AS top_body, median(gap) AS median_gap
FROM comments GROUP BY author HAVING n_comments >= 3 AND 2 * n_bodies <= n_comments"""

CITED_HOSTS = rf"""WITH {sql.CLEAN_COMMENTS_CTE},
links AS (SELECT *, unnest(regexp_extract_all(body, {sql.LINK_PATTERN})) AS link FROM kept)
SELECT rtrim(regexp_replace(lower(regexp_extract(link, '^https?://([A-Za-z0-9.-]*)', 1)),
                            '^www\.', ''), '.') AS host,
       count(*) AS n_links, count(DISTINCT comment_id) AS n_comments,
       count(DISTINCT author) AS n_authors, count(DISTINCT community) AS n_communities
FROM links WHERE host != '' GROUP BY ALL"""

AUTHOR_PAGERANK = f"""WITH RECURSIVE {_REPLIES_CTE},
authors AS (
    SELECT author, sum(gave)::BIGINT AS replies_given, sum(1 - gave)::BIGINT AS replies_received,
           count(*) OVER () AS n
    FROM (SELECT source AS author, 1 AS gave FROM replies UNION ALL SELECT target, 0 FROM replies)
    GROUP BY author),
flows AS (
    SELECT source, target, 1 / replies_given AS share, false AS is_silent, n
    FROM replies JOIN authors ON author = source
    UNION ALL SELECT author, author, 0, replies_given = 0, n FROM authors),
ranks AS (
    SELECT 0 AS step, author, 1 / n AS influence FROM authors
    UNION ALL
    SELECT step + 1, target,
           0.15 / n + 0.85 * (sum(influence * share)
                              + sum(sum(if(is_silent, influence, 0))) OVER () / n)
    FROM ranks JOIN flows ON source = author WHERE step < 20 GROUP BY step, target, n)
SELECT author, influence, replies_given, replies_received
FROM ranks JOIN authors USING (author) WHERE step = 20"""

MUTUAL_REPLY_COMPONENTS = f"""WITH RECURSIVE {_REPLIES_CTE},
partners AS (SELECT source, target FROM replies INTERSECT SELECT target, source FROM replies),
reached AS (
    SELECT source AS author, source AS origin FROM partners
    GROUP BY source HAVING source < min(target)
    UNION
    SELECT target, origin FROM reached JOIN partners ON source = author WHERE origin < target)
SELECT author, circle, count(*) OVER (PARTITION BY circle) AS circle_size, n_partners
FROM (SELECT author, min(origin) AS circle FROM reached GROUP BY ALL)
JOIN (SELECT source AS author, count(*) AS n_partners FROM partners GROUP BY ALL) USING (author)"""

# Exact results used to validate the approximate jobs.
ACTIVE_AUTHORS = f"""WITH {sql.CLEAN_COMMENTS_CTE},
seen AS (
    SELECT DISTINCT unnest([community, NULL]) AS community, created::DATE AS day, author
    FROM clean WHERE created IS NOT NULL)
SELECT d.community, d.day, count(DISTINCT author) FILTER (s.day = d.day) AS authors_day,
       count(DISTINCT author) AS authors_week
FROM (SELECT DISTINCT community, day FROM seen) d
JOIN seen s ON s.community IS NOT DISTINCT FROM d.community AND d.day - s.day BETWEEN 0 AND 6
GROUP BY ALL"""

REPLY_DELAYS = f"""WITH {sql.CLEAN_COMMENTS_CTE}
SELECT r.community, list_sort(list(date_diff('second', p.created, r.created))) AS delays
FROM clean r JOIN clean p
  ON p.comment_id = r.parent_id AND p.post_id = r.post_id AND p.comment_id != r.comment_id
WHERE r.created >= p.created GROUP BY ALL"""

AUDIENCE_OVERLAPS = f"""WITH {sql.CLEAN_COMMENTS_CTE},
members AS (
    SELECT *, count(*) OVER (PARTITION BY community) AS size
    FROM (SELECT DISTINCT community, author FROM clean))
SELECT a.community AS community_a, b.community AS community_b,
       count(*) / (a.size + b.size - count(*)) AS overlap
FROM members a JOIN members b ON a.author = b.author AND a.community < b.community
GROUP BY a.community, b.community, a.size, b.size"""
