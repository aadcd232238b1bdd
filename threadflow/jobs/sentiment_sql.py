"""DuckDB SQL reference queries for the sentiment and subject jobs."""

from threadflow.jobs import shared_sql as sql
from threadflow.jobs.terms_sql import COMMENT_TERMS_CTE, TERM_COUNTS_CTE

_MENTIONS_CTE = f"""
mentions AS (
    SELECT DISTINCT comment_id, subject
    FROM (SELECT comment_id, unnest({sql.tokenize("body")}) AS term FROM clean)
    JOIN watch_terms USING (term))"""

_DAILY_SENTIMENT_CTE = f"""{sql.SCORED_COMMENTS_CTE}, {_MENTIONS_CTE},
dated AS (
    SELECT *, created::DATE AS day FROM scored JOIN mentions USING (comment_id)
    WHERE created IS NOT NULL),
daily AS (
    SELECT subject, day, count(*) AS n_comments, count(DISTINCT author) AS n_authors,
           count(*) FILTER (polarity_sum > 0) AS n_positive,
           count(*) FILTER (polarity_sum < 0) AS n_negative, avg(polarity_sum) AS mean_polarity
    FROM dated GROUP BY ALL)"""

COMMENT_SENTIMENT = f"""WITH {sql.SCORED_COMMENTS_CTE}
SELECT comment_id, post_id, n_hits, polarity_sum, sentiment FROM scored"""

POST_AND_COMMENT_SENTIMENT = f"""WITH {sql.POST_SNAPSHOTS_CTE},
last AS (
    SELECT * FROM sightings
    QUALIFY row_number() OVER (PARTITION BY url, created ORDER BY {sql.MESSAGE_ORDER_DESC}) = 1),
items AS (SELECT id, unnest(comments) AS item, generate_subscripts(comments, 1) AS i FROM last),
tones AS (
    SELECT id, avg(coalesce(polarity_sum, 0)) AS mean_polarity,
           sum(coalesce(polarity_sum, 0) * greatest(item.score, 1)) / sum(greatest(item.score, 1))
             AS voted_polarity
    FROM items LEFT JOIN ({sql.polarity_query("items", "id, i", "item.body")}) USING (id, i) GROUP BY id)
SELECT url, created, if(post_body IS NULL, NULL, coalesce(polarity_sum, 0)) AS post_polarity,
       coalesce(n_comments, 0) AS n_comments, mean_polarity, voted_polarity,
       coalesce(sign(post_polarity) * sign(mean_polarity) = -1, false) AS opposed
FROM last LEFT JOIN ({sql.polarity_query("last", "id", "post_body")}) USING (id)
LEFT JOIN tones USING (id)"""

THREAD_POLARIZATION = f"""WITH {sql.SCORED_COMMENTS_CTE}
SELECT post_id, count(*) AS n_comments, count(*) FILTER (sentiment = 'positive') AS n_positive,
       count(*) FILTER (sentiment = 'negative') AS n_negative,
       2 * least(n_positive, n_negative) / (n_positive + n_negative) AS balance,
       stddev_pop(polarity_sum) AS polarity_sd, count(*) FILTER (score < 0) AS n_downvoted
FROM scored GROUP BY post_id HAVING n_positive + n_negative > 0"""

SENTIMENT_TRANSITIONS = f"""WITH {sql.SCORED_COMMENTS_CTE}
SELECT r.community, p.sentiment AS parent_sentiment, r.sentiment AS reply_sentiment,
       count(*) AS n_replies,
       count(*) / sum(count(*)) OVER (PARTITION BY r.community, p.sentiment) AS share,
       avg(r.score) AS mean_score
FROM scored r JOIN scored p
  ON p.comment_id = r.parent_id AND p.post_id = r.post_id AND p.comment_id != r.comment_id
GROUP BY r.community, p.sentiment, r.sentiment"""

LEXICON_CONFUSION_MATRIX = f"""WITH {sql.SCORED_COMMENTS_CTE},
classes AS (SELECT unnest(['negative', 'neutral', 'positive']) AS name),
verdicts AS (
    SELECT comment_id, l.sentiment AS actual, s.sentiment AS predicted
    FROM scored s JOIN sentiment_labels l USING (comment_id)),
cells AS (
    SELECT actual, predicted, count(comment_id) AS n_comments
    FROM (FROM classes a(actual), classes p(predicted))
    LEFT JOIN verdicts USING (actual, predicted) GROUP BY ALL)
SELECT *, n_comments / nullif(sum(n_comments) OVER (PARTITION BY actual), 0) AS share_of_actual,
       n_comments / nullif(sum(n_comments) OVER (PARTITION BY predicted), 0) AS share_of_predicted
FROM cells"""

LEXICON_CANDIDATES = f"""WITH {COMMENT_TERMS_CTE},
training AS (FROM clean JOIN sentiment_labels USING (comment_id) WHERE NOT holdout),
sizes AS (
    SELECT count(*) FILTER (sentiment = 'positive') AS p,
           count(*) FILTER (sentiment = 'negative') AS n
    FROM training),
counts AS (
    SELECT term, count(*) FILTER (sentiment = 'positive') AS n_positive,
           count(*) FILTER (sentiment = 'negative') AS n_negative
    FROM uses JOIN training USING (comment_id)
    WHERE term NOT IN (SELECT word FROM sentiment_lexicon) GROUP BY term)
SELECT term, n_positive, n_negative,
       (n_positive + 1) * (n + 2) / ((n_negative + 1) * (p + 2)) AS ratio,
       CASE WHEN ratio >= 3 THEN 1 WHEN ratio <= 1 / 3 THEN -1 ELSE 0 END AS suggested
FROM counts, sizes WHERE n_positive + n_negative >= 5"""

DAILY_SUBJECT_SENTIMENT = f"WITH {_DAILY_SENTIMENT_CTE} SELECT * FROM daily"

SENTIMENT_SHIFTS = f"""WITH {_DAILY_SENTIMENT_CTE}
SELECT *, coalesce(n_comments >= 5 AND n_baseline >= 5
    AND abs(mean_polarity - baseline_mean) > 3 * baseline_sd / sqrt(n_comments), false) AS alert
FROM (SELECT d.subject, d.day, n_comments, mean_polarity, count(b.day) AS n_baseline,
             avg(b.polarity_sum) AS baseline_mean, stddev_pop(b.polarity_sum) AS baseline_sd
      FROM daily d LEFT JOIN dated b ON b.subject = d.subject AND d.day - b.day BETWEEN 1 AND 7
      GROUP BY ALL)"""

SHARE_OF_VOICE = f"""WITH {sql.CLEAN_COMMENTS_CTE}, {_MENTIONS_CTE},
weekly AS (
    SELECT *, n_mentions / sum(n_mentions) OVER (PARTITION BY community, week) AS share
    FROM (SELECT community, date_trunc('week', created)::DATE AS week, subject,
                 count(*) AS n_mentions
          FROM clean JOIN mentions USING (comment_id) WHERE created IS NOT NULL GROUP BY ALL))
SELECT *, (SELECT sum(if(b.subject = w.subject, b.share, 0)) FROM weekly b
           WHERE b.community = w.community AND b.week = w.week - 7) AS previous_share
FROM weekly w"""

ASSOCIATED_TERMS = f"""WITH {COMMENT_TERMS_CTE}, {_MENTIONS_CTE},
together AS (
    SELECT subject, term, count(*) AS n_both FROM mentions JOIN uses USING (comment_id)
    ANTI JOIN watch_terms USING (subject, term) GROUP BY ALL HAVING count(*) >= 2),
scored AS (
    SELECT *, n_both / (n_subject + n_term - n_both) AS overlap FROM together
    JOIN (SELECT subject, count(*) AS n_subject FROM mentions GROUP BY ALL) USING (subject)
    JOIN (SELECT term, count(*) AS n_term FROM uses GROUP BY ALL) USING (term))
SELECT subject, row_number() OVER (PARTITION BY subject ORDER BY overlap DESC, term)::INT AS rank,
       term, n_both, overlap
FROM scored QUALIFY rank <= 20"""

RELEVANT_POSTS = f"""WITH {TERM_COUNTS_CTE},
lengths AS (SELECT post_id, sum(tf)::DOUBLE AS l FROM counts GROUP BY ALL),
scored AS (
    SELECT subject, post_id,
           sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 0.3 + 0.9 * l / m))
             AS relevance
    FROM (SELECT *, count(*) OVER (PARTITION BY term) AS df FROM counts)
    JOIN watch_terms USING (term) JOIN lengths USING (post_id),
         (SELECT count(*) AS n, avg(l) AS m FROM lengths)
    GROUP BY ALL)
SELECT subject,
       row_number() OVER (
           PARTITION BY subject ORDER BY round(relevance, 9) DESC, post_id)::INT AS rank,
       post_id, relevance
FROM scored QUALIFY rank <= 20"""
