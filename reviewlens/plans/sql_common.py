"""DuckDB SQL building blocks mirroring the loaders, used by the SQL statements of each module.

They are common table expressions over the raw tables `reviews`, `tips`,
`businesses`, `tip_feed_lines`, `positive_words` and `negative_words`.
"""


def valid_id(col: str) -> str:
    """SQL predicate: the id is not NULL, not blank and not the `#NAME?` error value."""
    return f"({col} IS NOT NULL AND trim({col}) <> '' AND {col} <> '#NAME?')"


def mdy_date(col: str) -> str:
    """SQL expression: `M/d/yyyy` text parsed to a DATE, NULL when not a real date."""
    return (
        f"(CASE WHEN regexp_matches(trim({col}), '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') "
        f"THEN CAST(try_strptime(trim({col}), '%m/%d/%Y') AS DATE) END)"
    )


def stars_value(col: str) -> str:
    """SQL expression: stars text as a DOUBLE in [1, 5], else NULL."""
    v = (
        f"(CASE WHEN regexp_matches(trim({col}), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$') "
        f"THEN TRY_CAST(trim({col}) AS DOUBLE) END)"
    )
    return f"(CASE WHEN {v} BETWEEN 1 AND 5 THEN {v} END)"


def tokens(col: str) -> str:
    """SQL expression: lower-cased pieces between spaces, empty ones dropped."""
    return f"coalesce(list_filter(string_split(lower({col}), ' '), lambda t: t <> ''), [])"


def norm_city(col: str) -> str:
    """SQL expression: white space runs collapsed, trimmed, lower-cased; NULL if empty."""
    s = f"lower(trim(regexp_replace({col}, '[ \\t\\n\\r\\f\\v]+', ' ', 'g')))"
    return f"(CASE WHEN {s} <> '' THEN {s} END)"


def great_circle_km(a: str, b: str) -> str:
    """SQL expression: kilometres between the rows named `a` and `b`, both with latitude and longitude."""
    h = (f"pow(sin(radians({b}.latitude - {a}.latitude) / 2), 2) + cos(radians({a}.latitude)) "
         f"* cos(radians({b}.latitude)) * pow(sin(radians({b}.longitude - {a}.longitude) / 2), 2)")
    return f"(2 * 6371.0088 * asin(least(1, sqrt({h}))))"


LOADED_REVIEWS = f"""loaded_reviews AS (
    SELECT review_id, user_id, business_id, {stars_value('stars')} AS stars,
           {mdy_date('review_date')} AS review_date, text, ingested_at
    FROM reviews
    WHERE {stars_value('stars')} IS NOT NULL
)"""

CURRENT_REVIEWS = LOADED_REVIEWS + """,
current_reviews AS (
    SELECT review_id, user_id, business_id, stars, review_date, text, ingested_at
    FROM loaded_reviews
    QUALIFY row_number() OVER (
        PARTITION BY review_id
        ORDER BY ingested_at DESC, stars DESC, text DESC NULLS LAST, review_date DESC NULLS LAST,
                 user_id DESC NULLS LAST, business_id DESC NULLS LAST) = 1
)"""

CLEAN_BUSINESSES = f"""business_distinct AS (
    SELECT DISTINCT * FROM businesses WHERE {valid_id('business_id')}
),
clean_businesses AS (
    SELECT business_id, name, city, {norm_city('city')} AS city_norm, state, postal_code,
           latitude, longitude, stars, review_count, is_open, categories
    FROM business_distinct
    WHERE business_id IN (SELECT business_id FROM business_distinct GROUP BY business_id HAVING count(*) = 1)
)"""

CLEAN_WORDS = """positive_clean AS (
    SELECT line_no, lower(regexp_replace(word, '^[ \\t\\r\\n\\f\\v]+|[ \\t\\r\\n\\f\\v]+$', '', 'g')) AS word
    FROM positive_words
),
negative_clean AS (
    SELECT line_no, lower(regexp_replace(word, '^[ \\t\\r\\n\\f\\v]+|[ \\t\\r\\n\\f\\v]+$', '', 'g')) AS word
    FROM negative_words
)"""

LEXICON = CLEAN_WORDS + """,
lexicon AS (
    SELECT word, CAST(max(polarity) AS INTEGER) AS polarity FROM (
        SELECT word, 1 AS polarity FROM positive_clean WHERE word <> ''
        UNION ALL
        SELECT word, -1 AS polarity FROM negative_clean WHERE word <> ''
    ) GROUP BY word
)"""

RATINGS = LOADED_REVIEWS + f""",
ratings AS (
    SELECT user_id, business_id, avg(stars) AS stars
    FROM loaded_reviews
    WHERE {valid_id('user_id')} AND {valid_id('business_id')}
    GROUP BY user_id, business_id
)"""


def scored(source: str, key: str = "review_id") -> str:
    """CTE `scored`: rows of `source` (needing `key` and text) with token and lexicon counts.

    `source` must be unique on `key`. The CTE `lexicon` must be defined.
    """
    return f"""review_tokens AS (
    SELECT {key} AS review_id, unnest({tokens('text')}) AS token FROM {source}
),
token_hits AS (
    SELECT t.review_id,
           count(*) FILTER (WHERE l.polarity = 1) AS n_positive,
           count(*) FILTER (WHERE l.polarity = -1) AS n_negative
    FROM review_tokens t JOIN lexicon l ON t.token = l.word
    GROUP BY t.review_id
),
scored AS (
    SELECT s.*, CAST(len({tokens('s.text')}) AS INTEGER) AS n_tokens,
           CAST(coalesce(h.n_positive, 0) AS INTEGER) AS n_positive,
           CAST(coalesce(h.n_negative, 0) AS INTEGER) AS n_negative,
           CASE WHEN len({tokens('s.text')}) > 0
                THEN (coalesce(h.n_positive, 0) - coalesce(h.n_negative, 0)) / len({tokens('s.text')}) END
               AS sentiment
    FROM {source} s LEFT JOIN token_hits h ON s.{key} = h.review_id
)"""
