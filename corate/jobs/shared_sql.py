"""Shared DuckDB SQL fragments used to build the job queries.

Uppercase constants and functions that return ``name AS (...)`` define common table expressions.
"""


def rounded(expr: str) -> str:
    """Build SQL to round the exact value half-even to three decimals, unlike DuckDB's ``round``."""
    return f"printf('%.3f', {expr})::DOUBLE"


def trimmed(expr: str) -> str:
    """Build SQL to strip leading and trailing characters up to U+0020."""
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def decimal(expr: str) -> str:
    """Build SQL to parse a finite decimal, returning null for invalid input."""
    return rf"""CASE WHEN regexp_full_match({expr}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) END"""


def integer(expr: str) -> str:
    """Build SQL to parse a 64-bit integer, returning null for invalid input."""
    return rf"CASE WHEN regexp_full_match({expr}, '[+-]?\d+') THEN TRY_CAST({expr} AS BIGINT) END"


def top_k_per_group(
    source: str, partition_by: str, order_by: str, k: int | str = 5
) -> str:
    """Build a subquery that selects the top ``k`` rows per group, with their ``rank``."""
    rank_expr = f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})"
    return f"(SELECT *, {rank_expr} AS rank FROM {source} QUALIFY {rank_expr} <= {k})"


def used(condition: str = "true") -> str:
    """Build a CTE of the valid rating events that match ``condition``."""
    return f"""used AS (SELECT * FROM ratings
        WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating) AND {condition})"""


def cooc(threshold: int = 0) -> str:
    """Build a CTE that computes the co-occurrence matrix from ``cells``."""
    return f"""cooc AS (
        SELECT a.item_id AS item_a, b.item_id AS item_b, sum(a.n * b.n)::BIGINT AS cooc
        FROM cells a JOIN cells b USING (user_id)
        GROUP BY ALL HAVING sum(a.n * b.n) > {threshold})"""


def _stage_rows(
    cte_name: str, table: str, separators: str, columns: str, condition: str
) -> str:
    fields = rf"list_transform(regexp_split_to_array(text, '[\t:,]'), lambda x: {trimmed('x')})"
    return rf"""{cte_name} AS (SELECT * FROM (SELECT file_name, {columns} FROM (
        SELECT file_name, {fields} AS f FROM (SELECT *, {trimmed("line")} AS text FROM {table})
        WHERE regexp_replace(text, '[^\t:,]', '', 'g') = '{separators}')
        WHERE f[1] <> '' AND f[2] <> '') WHERE {condition})"""


TRAINING_END = "TIMESTAMPTZ '2024-11-01 00:00:00+00'"
LAST_RUN = "TIMESTAMPTZ '2024-12-01 00:00:00+00'"

USABLE_RATINGS = used()
TIMESTAMPED_RATINGS = used("rated_at IS NOT NULL")
CELLS = """cells AS (
    SELECT user_id, item_id, max(rating) AS rating, count(*) AS n FROM used GROUP BY ALL)"""
RATER_COUNTS = (
    "audiences AS (SELECT item_id, count(*) AS raters FROM cells GROUP BY ALL)"
)
SHARED_RATERS = """shared AS (SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS raters
    FROM cells a JOIN cells b USING (user_id) WHERE a.item_id <> b.item_id GROUP BY ALL)"""
TERMS = """matches AS (SELECT user_id, item_a AS item_id, item_b, cooc, rating
        FROM cells JOIN cooc ON cells.item_id = item_b),
    terms AS (SELECT * FROM matches ANTI JOIN cells USING (user_id, item_id))"""
SCORES = f"""{TERMS},
    exact AS (SELECT user_id, item_id, sum(cooc * rating) / sum(cooc) AS score, sum(cooc) AS weight
        FROM terms GROUP BY ALL),
    scores AS (SELECT * REPLACE ({rounded("score")} AS score) FROM exact)"""
LISTS = f"""predictions AS (SELECT * FROM scores WHERE score > 2.5),
    lists AS (SELECT user_id, rank, item_id, score
        FROM {top_k_per_group("predictions", "user_id", "score DESC, item_id")})"""
MATRIX = f"{USABLE_RATINGS}, {CELLS}"
RECOMMENDER_STAGES = f"{CELLS}, {cooc()}, {SCORES}, {LISTS}"
RECOMMENDER = f"{USABLE_RATINGS}, {RECOMMENDER_STAGES}"
HOLDOUT = f"""train AS (SELECT * FROM used WHERE rated_at < {TRAINING_END}),
    cells AS (
        SELECT user_id, item_id, max(rating) AS rating, count(*) AS n FROM train GROUP BY ALL),
    test AS (SELECT user_id, item_id, max(rating) AS actual
        FROM used ANTI JOIN cells USING (user_id, item_id) GROUP BY ALL),
    {cooc()}, {SCORES}, {LISTS}"""

RATING_ROWS = rf"""rating_fields AS (
        SELECT file_name, line, len(f) AS fields, f[1] AS user_id, f[2] AS item_id,
            f[3] AS rating_text, {decimal("f[3]")} AS rating
        FROM (SELECT *, list_transform(string_split(line, ','), lambda x: {trimmed("x")}) AS f
            FROM rating_lines)),
    rating_rows AS (SELECT * FROM rating_fields
        WHERE user_id <> '' AND item_id <> '' AND rating IS NOT NULL)"""
STORABLE_RATINGS = rf"""{RATING_ROWS},
    used AS (SELECT * FROM rating_rows WHERE NOT regexp_matches(user_id || item_id, '[\t:]'))"""
DUMP_ROWS = f"""dump_rows AS (
    SELECT f[1] AS user_id, f[2] AS item_id, f[3] AS rating_text, {decimal("f[3]")} AS rating
    FROM (SELECT list_transform(string_split(line, if(layout = 'tab', chr(9), '::')),
        lambda x: {trimmed("x")}) AS f FROM rating_dumps WHERE layout IN ('tab', 'colons'))
    WHERE user_id <> '' AND item_id <> '' AND rating IS NOT NULL)"""
HISTORY_ROWS = f"""history_rows AS (
    SELECT line_id, entry_no, len(f) AS fields, {trimmed("f[1]")} AS user_id,
        {trimmed("split_part(entry, ':', 1)")} AS item_id,
        {trimmed("regexp_extract(entry, ':(.*)', 1)")} AS rating_text,
        {decimal("rating_text")} AS rating
    FROM (SELECT *, unnest(string_split(f[2], ',')) AS entry,
            generate_subscripts(string_split(f[2], ','), 1) AS entry_no
        FROM (SELECT line_id, string_split({trimmed("line")}, chr(9)) AS f FROM history_lines))
    WHERE item_id <> '')"""
MATRIX_ROWS = _stage_rows(
    "matrix_rows",
    "matrix_lines",
    ":\t",
    f"f[1] AS item_a, f[2] AS item_b, {integer('f[3]')} AS cooc",
    "cooc > 0",
)
CONTRIBUTION_ROWS = _stage_rows(
    "contribution_rows",
    "contribution_lines",
    ":\t,",
    f"f[1] AS user_id, f[2] AS item_id, {decimal('f[3]')} AS weighted, {integer('f[4]')} AS cooc",
    "weighted IS NOT NULL AND cooc > 0",
)
PREDICTION_ROWS = _stage_rows(
    "prediction_rows",
    "prediction_lines",
    "\t:",
    f"f[1] AS user_id, f[2] AS item_id, {decimal('f[3]')} AS score",
    "score IS NOT NULL",
)
STORED_MODEL = f"""{STORABLE_RATINGS}, {CELLS}, {MATRIX_ROWS},
    cooc AS (SELECT item_a, item_b, max(cooc) AS cooc FROM matrix_rows GROUP BY ALL),
    {SCORES}, {LISTS}"""
STORED_SCORES = f"""{CONTRIBUTION_ROWS},
    exact AS (SELECT user_id, item_id, sum(weighted) / sum(cooc) AS score,
        sum(cooc)::DOUBLE AS weight FROM contribution_rows GROUP BY ALL),
    scores AS (SELECT user_id, item_id, {rounded("score")} AS score FROM exact)"""
STORED_LISTS = f"""{PREDICTION_ROWS}, lists AS (SELECT user_id, rank, item_id, score
    FROM {top_k_per_group("prediction_rows", "user_id", "score DESC, item_id")})"""
# Scores with a magnitude of 1e7 or more are formatted in scientific notation.
PREDICTION_LINE = r"""user_id || chr(9) || item_id || ':' || if(abs(score) < 1e7, score::VARCHAR,
    regexp_replace(printf('%.14E', score), '(\.\d+?)0*E\+0*', '\1E')) AS line"""
