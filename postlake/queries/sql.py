"""SQL fragments shared by the queries."""

from postlake.schema import EXPORTED_POST_SCHEMA

POST_FIELDS = ", ".join(EXPORTED_POST_SCHEMA.names)

AUTHORS = "(SELECT DISTINCT author_id FROM posts WHERE author_id IS NOT NULL)"

LATEST_FEED_RECORDS = """(
    SELECT * FROM post_feed
    QUALIFY row_number() OVER (
        PARTITION BY blog_id, post_id ORDER BY exported_at DESC, feed_id DESC) = 1
)"""

# The full export, upserted with the latest feed record for each post.
CURRENT_POSTS = f"""(
    SELECT * FROM posts ANTI JOIN post_feed USING (blog_id, post_id)
    UNION ALL BY NAME SELECT * FROM {LATEST_FEED_RECORDS}
)"""

# The raw lines, with ``doc`` null unless the line is a single JSON object.
JSON_OBJECTS = r"""(
    SELECT *, regexp_full_match(line, '[\s\pZ]*') AS blank,
           if(json_valid(line) AND regexp_matches(line, '^\s*\{'), line, NULL)::JSON AS doc
    FROM post_lines
)"""


def parsed_lines() -> str:
    """Build a subquery that adds the post columns and a ``mistyped`` flag to ``JSON_OBJECTS``."""
    integer_types = {"bigint": "BIGINT", "int": "INTEGER", "array<bigint>": "BIGINT[]"}
    columns, mistyped_conditions = [], []
    for field in EXPORTED_POST_SCHEMA:
        value = f"(doc ->> '{field.name}')"
        raw_json = f"(doc -> '{field.name}')::VARCHAR"
        if sql_type := integer_types.get(field.dataType.simpleString()):
            mistyped_conditions.append(
                f"({value} IS NOT NULL AND {field.name} IS NULL)"
            )
            pattern = r"\[((-?\d+|null),?)*\]" if sql_type.endswith("[]") else r"-?\d+"
            matches_type = f"regexp_full_match({raw_json}, '{pattern}')"
            value = f"if({matches_type}, try({raw_json}::{sql_type}), NULL)"
        columns.append(f"{value} AS {field.name}")
    return f"""(
    SELECT *, {" OR ".join(mistyped_conditions)} AS mistyped
    FROM (SELECT *, {", ".join(columns)} FROM {JSON_OBJECTS})
)"""


def typed(source: str = "posts") -> str:
    """Build a subquery equivalent to ``postlake.operators.cleaning.cast_posts``."""
    return rf"""(
    SELECT *, published_at::DATE AS post_day, year(published_at)::INTEGER AS "year"
    FROM (
        SELECT * REPLACE (
            nullif(lang, '') AS lang,
            CASE WHEN regexp_full_match(comment_count, ' *[+-]?\d+ *')
                 THEN try_cast(comment_count AS INTEGER) END AS comment_count),
            CASE WHEN date_gmt SIMILAR TO '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){{2}}'
                  AND date_gmt >= '0001' THEN try_cast(date_gmt AS TIMESTAMP) END AS published_at
        FROM {source})
)"""


def flattened(source: str = "posts") -> str:
    """Build a subquery for ``postlake.operators.cleaning.flatten_posts``, keeping extra columns."""
    id_list_exprs = ", ".join(
        f"if({name} IS NULL, NULL, coalesce(array_to_string({name}, ','), '')) AS {name}"
        for name in ("liker_ids", "commenter_ids")
    )
    return f"(SELECT * REPLACE (post_day AS date_gmt, {id_list_exprs}) FROM {typed(source)})"


def likes(source: str = "posts") -> str:
    """Build a subquery that explodes ``liker_ids`` into one row per ``liker_id``."""
    return f"(SELECT *, unnest(liker_ids) AS liker_id FROM {source})"


def words(source: str, column: str) -> str:
    """Build a subquery that tokenises a text column into one row per ``word``.

    DuckDB lowercases one character at a time, so two Unicode special cases are handled explicitly:
    the dotted capital I and the word-final sigma.
    """
    token_expr = (
        rf"regexp_replace(replace(token, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')"
    )
    return rf"""(
    SELECT *, regexp_replace(regexp_replace(lower({token_expr}), ',$', ''), '\.$', '') AS word
    FROM (SELECT * EXCLUDE ({column}), unnest(string_split_regex({column}, '[ \r\n]')) AS token
          FROM {source})
    WHERE word <> ''
)"""


def draw(*columns: str) -> str:
    """Build the SQL equivalent of ``postlake.functions.hashes.draw`` with the default seed."""
    return f"('0x' || left(md5(concat_ws(':', 42, {', '.join(columns)})), 8))::BIGINT / 4294967296"
