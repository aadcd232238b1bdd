"""DuckDB SQL reference query for word similarity, the only purely count-based model."""

from threadflow.jobs import shared_sql as sql

NEAREST_WORD_NEIGHBOURS = f"""WITH {sql.CLEAN_COMMENTS_CTE}, {sql.STOP_WORDS_CTE},
pairs AS (
    SELECT unnest(terms) AS word, unnest(terms[step + 1:]) AS context
    FROM (SELECT {sql.extract_terms("body")} AS terms FROM clean, stops), range(1, 5) steps(step)),
counts AS (
    SELECT word, context, count(*) AS n FROM (FROM pairs UNION ALL SELECT context, word FROM pairs)
    WHERE word != context GROUP BY ALL),
totals AS (SELECT word, sum(n) AS total FROM counts GROUP BY ALL),
telling AS (
    SELECT c.word, context, n * ln(n / w.total / x.total * (SELECT sum(n) FROM counts)) AS weight
    FROM counts c JOIN totals w ON w.word = c.word JOIN totals x ON x.word = context
    WHERE weight > 1e-9),
vectors AS (
    SELECT word, context, weight / sqrt(sum(weight * weight) OVER (PARTITION BY word)) AS weight,
           count(*) OVER (PARTITION BY word) AS n_contexts
    FROM telling),
scored AS (
    SELECT t.word AS term, v.word AS neighbour, sum(t.weight * v.weight) AS similarity
    FROM vectors t JOIN vectors v USING (context)
    WHERE t.word IN (SELECT term FROM watch_terms) AND v.word != t.word
    GROUP BY ALL)
SELECT term,
       row_number() OVER (
           PARTITION BY term ORDER BY round(similarity, 9) DESC, neighbour)::INT AS rank,
       neighbour, similarity, neighbour IN (SELECT term FROM watch_terms) AS watched
FROM scored QUALIFY rank <= 10"""
