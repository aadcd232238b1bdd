"""DuckDB reference queries for the term analysis jobs."""

from threadflow.jobs import shared_sql as sql

TERM_COUNTS_CTE = f"""{sql.LATEST_POSTS_CTE}, {sql.STOP_WORDS_CTE},
counts AS (
    SELECT post_id, community, term, count(*) AS tf
    FROM (SELECT post_id, community, unnest({sql.extract_terms("selftext")}) AS term FROM posts, stops)
    GROUP BY ALL)"""

COMMENT_TERMS_CTE = f"""{sql.CLEAN_COMMENTS_CTE}, {sql.STOP_WORDS_CTE},
uses AS (
    SELECT DISTINCT comment_id, created, unnest({sql.extract_terms("body")}) AS term FROM clean, stops)"""

TOP_TERMS = f"""WITH {sql.BRONZE_CTE}, {sql.STOP_WORDS_CTE}
SELECT category,
       row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, term)::INT AS rank,
       term, count(*) AS n_occurrences
FROM (SELECT category, unnest({sql.extract_terms("post_body")}) AS term FROM bronze, stops)
WHERE category IS NOT NULL GROUP BY category, term QUALIFY rank <= 20"""

STOP_WORD_IMPACT = f"""WITH {sql.BRONZE_CTE},
uses AS (SELECT id, unnest({sql.tokenize("post_body")}) AS word FROM bronze)
SELECT word, is_extra, count(id) AS n_removed, count(DISTINCT id) AS n_messages,
       count(id) / (SELECT nullif(count(*), 0) FROM uses) AS share
FROM (SELECT word, NOT bool_or(word_list = 'english') AS is_extra FROM stop_words GROUP BY ALL)
LEFT JOIN uses USING (word) GROUP BY word, is_extra"""

TOKENIZER_LOSS = rf"""WITH {sql.LATEST_POSTS_CTE},
letters AS (
    SELECT community, len(regexp_extract_all(coalesce(selftext, ''), '\pL')) AS total,
           total - len(regexp_extract_all(coalesce(selftext, ''), '[A-Za-z]')) AS lost
    FROM posts)
SELECT community, count(*) AS n_posts, count(*) FILTER (lost > 0) AS n_damaged,
       count(*) FILTER (2 * lost > total) AS n_mostly_lost, sum(total)::BIGINT AS n_letters,
       sum(lost)::BIGINT AS n_lost, sum(lost) / nullif(sum(total), 0) AS lost_share
FROM letters GROUP BY community"""

VOCABULARY = f"""WITH {TERM_COUNTS_CTE}
SELECT term, row_number() OVER (ORDER BY sum(tf) DESC, term) - 1 AS term_id,
       sum(tf)::BIGINT AS n_occurrences, count(*) AS n_posts
FROM counts GROUP BY term HAVING count(*) >= 2"""

KEYWORDS = f"""WITH {TERM_COUNTS_CTE},
weighted AS (
    SELECT *, tf * ln(((SELECT count(DISTINCT post_id) FROM counts) + 1)
                      / (count(*) OVER (PARTITION BY term) + 1)) AS weight
    FROM counts)
SELECT post_id,
       row_number() OVER (PARTITION BY post_id ORDER BY round(weight, 9) DESC, term)::INT AS rank,
       term, tf, weight
FROM weighted QUALIFY rank <= 5"""

DISTINCTIVE_TERMS = f"""WITH {TERM_COUNTS_CTE},
sizes AS (
    SELECT community, count(*) AS here, sum(count(*)) OVER () - count(*) AS elsewhere
    FROM posts GROUP BY community),
spread AS (
    SELECT community, term, count(*) AS n_here,
           (sum(count(*)) OVER (PARTITION BY term) - count(*))::BIGINT AS n_elsewhere
    FROM counts GROUP BY community, term)
SELECT community,
       row_number() OVER (
           PARTITION BY community ORDER BY n_here / (n_elsewhere + 1) DESC, term)::INT AS rank,
       term, n_here, n_elsewhere, (n_here / here) / ((n_elsewhere + 1) / (elsewhere + 1)) AS lift
FROM spread JOIN sizes USING (community) WHERE n_here >= 2 QUALIFY rank <= 10"""

COLLOCATIONS = f"""WITH {sql.CLEAN_COMMENTS_CTE},
pairs AS (
    SELECT first_term, second_term, count(*) AS n_pair
    FROM (SELECT unnest(words) AS first_term, unnest(words[2:]) AS second_term
          FROM (SELECT {sql.tokenize("body")} AS words FROM clean))
    WHERE second_term IS NOT NULL AND first_term NOT IN (SELECT word FROM stop_words)
      AND second_term NOT IN (SELECT word FROM stop_words)
    GROUP BY ALL)
SELECT *, n_pair * sum(n_pair) OVER () / (sum(n_pair) OVER (PARTITION BY first_term)
                                        * sum(n_pair) OVER (PARTITION BY second_term)) AS lift
FROM pairs QUALIFY n_pair >= 5 AND lift > 1"""

TRENDING_TERMS = f"""WITH {COMMENT_TERMS_CTE},
daily AS (
    SELECT created::DATE AS day, term, count(*) AS n FROM uses WHERE created IS NOT NULL
    GROUP BY ALL),
surges AS (
    SELECT d.day, d.term, d.n AS n_comments, coalesce(sum(b.n), 0)::BIGINT AS n_before
    FROM daily d LEFT JOIN daily b ON b.term = d.term AND d.day - b.day BETWEEN 1 AND 7
    WHERE d.n >= 3 AND d.day >= (SELECT min(created)::DATE + 7 FROM clean) GROUP BY ALL)
SELECT day,
       row_number() OVER (
           PARTITION BY day ORDER BY n_comments / (n_before + 1) DESC, term)::INT AS rank,
       term, n_comments, n_before, n_comments / (n_before + 1) AS surge
FROM surges QUALIFY rank <= 10"""

# Exact counts used to validate the approximate phrase counts.
PHRASE_COUNTS = f"""WITH {sql.CLEAN_COMMENTS_CTE}
SELECT phrase, count(*) AS n
FROM (SELECT unnest(words) || ' ' || unnest(words[2:]) || ' ' || unnest(words[3:]) AS phrase
      FROM (SELECT {sql.tokenize("body")} AS words FROM clean))
WHERE phrase IS NOT NULL GROUP BY ALL"""
