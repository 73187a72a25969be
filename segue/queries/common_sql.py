"""Common table expressions shared by the DuckDB reference queries."""

from segue.operators.tokens import DEFAULT_ATTRIBUTES
from segue.sources.schemas import TRACK

CATALOG = """
catalog AS (
    SELECT * FROM tracks WHERE track_uri IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY track_uri ORDER BY row_id) = 1
)"""

WHITESPACE_CHARS = r"\p{Z}\t-\r\x85"
_QUOTED = r"""(?:''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*")"""
_OPTIONAL_WHITESPACE = f"[{WHITESPACE_CHARS}]*"
_HEX_ESCAPE = r"\\x[[:xdigit:]]{2}|\\u[[:xdigit:]]{4}|\\U[[:xdigit:]]{8}"

ARTISTS = rf"""
quoted_artists AS (
    SELECT row_id, unnest(names) AS quoted, generate_subscripts(names, 1) - 1 AS pos
    FROM (
        SELECT row_id, regexp_extract_all(artists, '(?s){_QUOTED}') AS names FROM tracks
        WHERE regexp_full_match(
            artists, '(?s){_OPTIONAL_WHITESPACE}\[{_OPTIONAL_WHITESPACE}(?:{_QUOTED}{_OPTIONAL_WHITESPACE},{_OPTIONAL_WHITESPACE})*(?:{_QUOTED}{_OPTIONAL_WHITESPACE})?\]{_OPTIONAL_WHITESPACE}')
    )
),
artist_names AS (
    SELECT row_id, pos::INTEGER AS pos, coalesce(list_aggregate([
        CASE WHEN regexp_full_match(piece, '{_HEX_ESCAPE}') THEN chr(('0x' || piece[3:])::INTEGER)
             WHEN piece IN ('\\', '\''', '\"') THEN piece[2]
             WHEN piece = '\n' THEN chr(10)
             WHEN piece = '\r' THEN chr(13)
             WHEN piece = '\t' THEN chr(9)
             ELSE piece END
        FOR piece IN regexp_extract_all(quoted[2:-2], '(?s){_HEX_ESCAPE}|\\.|[^\\]+')
    ], 'string_agg', ''), '') AS artist
    FROM quoted_artists
)"""


def level_sql(column: str) -> str:
    """Build SQL that buckets a numeric column into low, medium or high.

    NaN is checked explicitly because Parquet statistics exclude it.
    """
    return f"""CASE WHEN isnan({column}) THEN 'high' WHEN {column} <= 0.4 THEN 'low'
                    WHEN {column} <= 0.7 THEN 'medium' ELSE 'high' END"""


def _tokens_sql(attribute: str) -> str:
    if attribute == "artists":
        return "(SELECT list(artist ORDER BY pos) FROM artist_names a WHERE a.row_id = c.row_id)"
    if TRACK[attribute] == "double":
        return f"[{level_sql(attribute)} || '_{attribute}']"
    return f"coalesce(regexp_extract_all({attribute}, '[^{WHITESPACE_CHARS}]+'), ['high_{attribute}'])"


_TOKEN_LISTS = " UNION ALL ".join(
    f"SELECT track_uri, {position} AS place, '{name}' AS attribute, {_tokens_sql(name)} AS items "
    "FROM catalog c"
    for position, name in enumerate(DEFAULT_ATTRIBUTES)
)

TOKENS = f"""{CATALOG}, {ARTISTS},
tokens AS (
    SELECT track_uri, attribute, token,
           (row_number() OVER (PARTITION BY track_uri ORDER BY place, item) - 1)::INTEGER AS pos
    FROM (SELECT *, unnest(items) AS token, generate_subscripts(items, 1) AS item
          FROM ({_TOKEN_LISTS}))
)"""

TRACK_VALUES = f"""{TOKENS},
track_values AS (
    SELECT track_uri, dim::INTEGER AS dim, coalesce(avg(embedding[dim + 1]::DOUBLE), 0) AS value,
           count(embedding)::INTEGER AS known_tokens
    FROM (SELECT track_uri, embedding, unnest(range(50)) AS dim
          FROM tokens LEFT JOIN word_vectors USING (token))
    GROUP BY track_uri, dim
)"""

VECTORS = f"""{TRACK_VALUES},
playlist_values AS (
    SELECT playlist_id, dim, avg(value) AS value, count(*) AS n_rows
    FROM memberships JOIN track_values USING (track_uri)
    WHERE playlist_id IS NOT NULL GROUP BY ALL
),
track_vectors AS (SELECT track_uri, list(value ORDER BY dim) AS t FROM track_values GROUP BY ALL),
playlist_vectors AS (
    SELECT playlist_id, list(value ORDER BY dim) AS p FROM playlist_values GROUP BY ALL
)"""

COSINE = """coalesce(
    list_dot_product(p, t) / nullif(sqrt(list_dot_product(p, p) * list_dot_product(t, t)), 0), 0)"""

COSINES = f"""{VECTORS},
cosines AS (
    SELECT playlist_id, track_uri, {COSINE} AS cosine, held IS NOT NULL AS in_playlist
    FROM (SELECT * FROM playlist_vectors, track_vectors)
    LEFT JOIN (SELECT DISTINCT *, true AS held FROM memberships) USING (playlist_id, track_uri)
)"""

COSINE_RANK = """row_number() OVER (
    PARTITION BY playlist_id ORDER BY round(cosine, 9) DESC, track_uri)"""

CONTENT_LISTS = f"""{COSINES},
content_ranking AS (
    SELECT playlist_id, track_uri, {COSINE_RANK} AS rank, cosine,
           exp(cosine) / sum(exp(cosine)) OVER (PARTITION BY playlist_id) AS predicted_rating
    FROM cosines WHERE NOT in_playlist
),
content_lists AS (
    SELECT playlist_id, rank::INTEGER AS rank, track_uri, predicted_rating FROM content_ranking
    WHERE rank <= 10
      AND playlist_id IN (SELECT playlist_id FROM memberships GROUP BY ALL HAVING count(*) >= 10)
)"""

SCORES = """
scores AS (
    SELECT playlist_id, model_type, track_uri, max(predicted_rating) AS predicted_rating
    FROM candidate_scores WHERE track_uri IS NOT NULL AND isfinite(predicted_rating) GROUP BY ALL
)"""


def shuffled(salt: str) -> str:
    """Build a CTE with each row's seeded random `position` in a playlist of `size` rows."""
    return f"""
shuffled AS (
    SELECT *, count(*) OVER (PARTITION BY playlist_id) AS size,
           row_number() OVER (
               PARTITION BY playlist_id
               ORDER BY md5(concat_ws(':', '42:{salt}', playlist_id, track_uri, occurrence))
           ) AS position
    FROM (SELECT *, (row_number() OVER (PARTITION BY playlist_id, track_uri))::INTEGER AS occurrence
          FROM memberships WHERE playlist_id IS NOT NULL AND track_uri IS NOT NULL)
)"""
