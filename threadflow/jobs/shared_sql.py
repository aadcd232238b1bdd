"""DuckDB SQL fragments for the reference queries that tests compare job output against.

Names ending in _CTE are common table expressions. Timestamps are UTC, without a time zone.
"""

POSITION_COLUMNS = "topic, msg_partition, msg_offset"
MESSAGE_ORDER_ASC = f"msg_time, {POSITION_COLUMNS}"
MESSAGE_ORDER_DESC = "msg_time DESC, topic DESC, msg_partition DESC, msg_offset DESC"
LINK_PATTERN = r"'http[^ \t\n\x0B\f\r]+'"
NOTICE_PREFIX = "chr(10) || 'Welcome to r/Morocco!'"


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def created(epoch: str) -> str:
    return f"""CASE WHEN {epoch} >= 0 AND {epoch} < 253402300800
               THEN make_timestamp(floor({epoch})::BIGINT * 1000000) END"""


def lower(text: str) -> str:
    """Lowercase text, keeping the combining dot of a dotted capital I, which DuckDB would drop."""
    return f"lower(replace({text}, chr(304), 'i' || chr(775)))"


def tokenize(text: str, pattern: str = "[a-z0-9_]+") -> str:
    return f"regexp_extract_all({lower(text)}, '{pattern}')"


def extract_terms(text: str, pattern: str = "[a-z0-9_]+") -> str:
    """Tokenize and remove stop words. Requires the one-row ``stops`` CTE in the FROM clause."""
    return f"list_filter({tokenize(text, pattern)}, lambda t: NOT list_contains(stop_list, t))"


def array_join(items: str, separator: str = "' '") -> str:
    return f"if({items} IS NULL, NULL, coalesce(array_to_string({items}, {separator}), ''))"


def concat_comment_bodies(comments: str) -> str:
    return array_join(
        f"list_transform({comments}, lambda c: coalesce(c.body, ''))", "chr(10)"
    )


def format_json_number(value: str) -> str:
    """Format a double as Spark does in JSON, using scientific notation from ten million up."""
    digits = f"rtrim(replace(split_part(abs({value})::VARCHAR, 'e', 1), '.', ''), '0')"
    return f"""CASE
        WHEN isnan({value}) THEN '"NaN"'
        WHEN isinf({value}) THEN if({value} < 0, '"-Infinity"', '"Infinity"')
        WHEN abs({value}) >= 1e7 THEN if({value} < 0, '-', '') || {digits}[1] || '.'
          || coalesce(nullif({digits}[2:], ''), '0') || 'E' || floor(log10(abs({value})))::INT
        ELSE {value}::VARCHAR END"""


def comments_to_json(comments: str) -> str:
    fields = f"""concat_ws(',', '"body":' || CASE WHEN c.body IS NOT NULL THEN to_json(c.body) END,
        '"score":' || c.score, '"created_utc":' || {format_json_number("c.created_utc")})"""
    item = f"if(c IS NULL, 'null', '{{' || {fields} || '}}')"
    objects = f"list_transform({comments}, lambda c: {item})"
    return f"'[' || {array_join(objects, "','")} || ']'"


def parse_json_int(value: str) -> str:
    return f"CASE WHEN json_type({value}) LIKE '%BIGINT' THEN try_cast({value}::VARCHAR AS INT) END"


def parse_json_double(value: str) -> str:
    return f"""CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
               THEN {value}::VARCHAR::DOUBLE END"""


def parse_json_comments(value: str) -> str:
    return f"""CASE WHEN json_type({value}) = 'ARRAY' THEN list_transform(
        json_extract({value}, '$[*]'),
        lambda c: CASE WHEN json_type(c) = 'OBJECT' THEN {{
            body: c ->> 'body', score: {parse_json_int("(c -> 'score')")},
            created_utc: {parse_json_double("(c -> 'created_utc')")}}} END) END"""


def parse_json_object(text: str) -> str:
    return f"CASE WHEN try(json_type({text})) = 'OBJECT' THEN {text}::JSON END"


def to_silver_comments(comments: str, link_pattern: str = LINK_PATTERN) -> str:
    return f"""list_transform(
        list_filter({comments}, lambda c: NOT starts_with(c.body, {NOTICE_PREFIX})),
        lambda c: {{body: regexp_replace(c.body, {link_pattern}, '', 'g'), score: c.score,
                   created_utc: c.created_utc}})"""


def polarity_query(source: str, key: str, text: str) -> str:
    """Build a query for n_hits and polarity_sum per ``key``, for rows with a lexicon match."""
    return f"""
        SELECT {key}, count(*)::INT AS n_hits,
               sum(if(before IN ('not', 'no', 'never', 't'), -polarity, polarity))::BIGINT
                 AS polarity_sum
        FROM (SELECT {key}, unnest(words) AS word, unnest([''] || words) AS before
              FROM (SELECT *, {tokenize(text)} AS words FROM {source}))
        JOIN sentiment_lexicon USING (word) GROUP BY ALL"""


def tree_cte(nodes: str, thread_key: str) -> str:
    """Build CTEs ``tree`` (recursive), ``placed`` (reachable nodes with ordinals), ``nested``."""
    same_thread = " AND ".join(
        f"n.{name} = t.{name}" for name in thread_key.split(", ")
    )
    return f"""
tree AS (
    SELECT *, 0 AS depth, comment_id AS root_id, [sibling_pos::BIGINT, comment_id] AS path
    FROM {nodes} WHERE parent_id IS NULL AND kind != 'more'
    UNION ALL
    SELECT n.*, t.depth + 1, t.root_id, t.path || [n.sibling_pos::BIGINT, n.comment_id]
    FROM {nodes} n JOIN tree t ON n.parent_id = t.comment_id AND {same_thread}
    WHERE n.kind != 'more'),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY {thread_key} ORDER BY depth, path)::INT AS ordinal
    FROM tree),
nested AS (
    SELECT {thread_key},
           list({{body: body, score: score, created_utc: created_utc}} ORDER BY ordinal) AS comments
    FROM placed WHERE NOT contains(lower(author), 'bot') GROUP BY ALL)"""


STOP_WORDS_CTE = (
    "stops AS (SELECT coalesce(list(word), []) AS stop_list FROM stop_words)"
)

LATEST_POSTS_CTE = """
posts AS (
    SELECT * FROM forum_posts
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY polled_at DESC) = 1)"""

LATEST_COMMENTS_CTE = """
latest AS (
    SELECT * FROM forum_comments
    QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY fetched_at DESC) = 1)"""

CLEAN_COMMENTS_CTE = f"""{LATEST_COMMENTS_CTE},
kept AS (
    SELECT * FROM latest
    WHERE kind != 'more' AND NOT contains(lower(author), 'bot')
      AND NOT starts_with(body, {NOTICE_PREFIX})),
clean AS (
    SELECT comment_id, post_id, parent_id, community, author,
           regexp_replace(body, {LINK_PATTERN}, '', 'g') AS body, score, {created("created_utc")} AS created
    FROM kept)"""

SCORED_COMMENTS_CTE = f"""{CLEAN_COMMENTS_CTE},
scored AS (
    SELECT clean.*, coalesce(n_hits, 0) AS n_hits, coalesce(h.polarity_sum, 0) AS polarity_sum,
           CASE WHEN h.polarity_sum > 0 THEN 'positive' WHEN h.polarity_sum < 0 THEN 'negative'
                ELSE 'neutral' END AS sentiment
    FROM clean LEFT JOIN ({polarity_query("clean", "comment_id", "body")}) h USING (comment_id))"""

MESSAGES_CTE = f"""
messages AS (
    SELECT *, {parse_json_object("payload")} AS doc
    FROM (SELECT DISTINCT {POSITION_COLUMNS}, {to_utc("msg_time")} AS msg_time, msg_value,
                 try(decode(msg_value)) AS payload
          FROM post_messages))"""

BRONZE_CTE = f"""{MESSAGES_CTE},
bronze AS (
    SELECT {POSITION_COLUMNS}, msg_time, msg_value, doc,
           md5(concat_ws(':', {POSITION_COLUMNS}))::UUID::VARCHAR AS id,
           doc ->> 'category' AS category, doc ->> 'title' AS title,
           {parse_json_int("(doc -> 'score')")} AS score, doc ->> 'url' AS url,
           {parse_json_double("(doc -> 'created_utc')")} AS created_utc,
           doc ->> 'post_body' AS post_body, {parse_json_comments("(doc -> 'comments')")} AS comments
    FROM messages)"""

SILVER_CTE = f"""{BRONZE_CTE},
silver AS (
    SELECT * REPLACE ({to_silver_comments("comments")} AS comments),
           comments AS raw_comments, {created("created_utc")} AS created
    FROM bronze)"""

POST_SNAPSHOTS_CTE = f"""{SILVER_CTE},
sightings AS (
    SELECT *, len(comments)::INT AS n_comments FROM silver
    WHERE url IS NOT NULL AND created IS NOT NULL)"""


def coerce_json_int(value: str) -> str:
    return f"""CASE
        WHEN json_type({value}) = 'VARCHAR' AND regexp_full_match({value} ->> '$', '-?[0-9]+')
          THEN try_cast({value} ->> '$' AS INT)
        WHEN {parse_json_double(value)} % 1 = 0 THEN try_cast({parse_json_double(value)} AS INT) END"""


def coerce_json_double(value: str) -> str:
    return rf"""CASE
        WHEN json_type({value}) = 'VARCHAR'
          AND regexp_full_match({value} ->> '$', '-?[0-9]+(\.[0-9]+)?')
          THEN ({value} ->> '$')::DOUBLE
        ELSE {parse_json_double(value)} + 0.0 END"""


def validation_errors_cte(source: str, key: str) -> str:
    """Build the ``problems`` CTE: each JSON path in ``source``'s ``doc`` that fails validation."""
    return f"""
elements AS (
    SELECT {key}, 'comments[' || (generate_subscripts(items, 1) - 1) || ']' AS path,
           unnest(items) AS item
    FROM (SELECT *, json_extract(doc, '$.comments[*]') AS items FROM {source})),
places AS (
    SELECT {key}, field AS path, field, doc -> field AS item
    FROM {source}, unnest(['category', 'title', 'score', 'url', 'created_utc', 'post_body',
                           'comments']) f(field)
    WHERE doc IS NOT NULL
    UNION ALL
    SELECT {key}, path, 'comment', item FROM elements
    UNION ALL
    SELECT {key}, path || '.' || field, field, item -> field
    FROM elements, unnest(['body', 'score', 'created_utc']) f(field)
    WHERE json_type(item) = 'OBJECT'),
problems AS (
    SELECT {key}, '$' AS path, 'unreadable' AS problem FROM {source} WHERE doc IS NULL
    UNION ALL
    SELECT {key}, path,
           CASE WHEN item IS NULL THEN 'missing' WHEN json_type(item) = 'NULL' THEN 'null'
                ELSE 'invalid' END
    FROM places
    WHERE CASE field
        WHEN 'score' THEN {coerce_json_int("item")} IS NOT NULL
        WHEN 'created_utc' THEN {coerce_json_double("item")} IS NOT NULL
        WHEN 'comments' THEN json_type(item) = 'ARRAY'
        WHEN 'comment' THEN json_type(item) = 'OBJECT'
        ELSE json_type(item) = 'VARCHAR' END IS NOT TRUE)"""
