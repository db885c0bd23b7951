"""DuckDB SQL equivalents of the queries in :mod:`fraudprep.queries.encoding`.

The neighbour queries deliberately use a brute-force all-pairs comparison, as a reference for the
optimized search.
"""

from collections.abc import Iterable

from fraudprep.queries.cleaning_sql import CLEAN_CARDS
from fraudprep.queries.exploration_sql import for_both_datasets
from fraudprep.queries.features_sql import FEATURE_TABLE
from fraudprep.schemas import CREDIT, FRAUD


def _scale_sql(column: str) -> str:
    return (
        f"CASE WHEN min({column}) = max({column}) THEN 1 ELSE stddev_pop({column}) END"
    )


def _standardize_sql(columns: Iterable[str], suffix: str = "") -> str:
    return ", ".join(
        f"""({name} - (SELECT avg({name}) FROM learned))
        / (SELECT {_scale_sql(name)} FROM learned) AS {name}{suffix}"""
        for name in columns
    )


SCALES = for_both_datasets(
    lambda dataset: " UNION ALL ".join(
        f"""SELECT '{name}' AS feature, {position} AS vector_position, count({name}) AS value_count,
            avg({name}) AS mean, {_scale_sql(name)} AS scale FROM labelled"""
        for position, name in enumerate(dataset.numeric)
    )
)

SCALED_CARDS = f"""
WITH learned AS MATERIALIZED ({CLEAN_CARDS})
SELECT txn_id, class AS label, {_standardize_sql(CREDIT.numeric)} FROM learned"""

_VOCABULARY = f"""
SELECT feature, category_no, category,
    CASE WHEN category_no > 0 THEN CAST(9 + count(*) FILTER (category_no > 0) OVER (
        ORDER BY list_position({list(FRAUD.categorical)}, feature), category_no) AS INTEGER)
    END AS vector_position
FROM (
    SELECT feature, category, CAST(row_number() OVER (
        PARTITION BY feature ORDER BY category NULLS LAST) - 1 AS INTEGER) AS category_no
    FROM learned UNPIVOT INCLUDE NULLS (category FOR feature IN ({", ".join(FRAUD.categorical)}))
    GROUP BY feature, category)"""

VOCABULARY = f"WITH learned AS ({FEATURE_TABLE}) {_VOCABULARY}"


def encode_sql(source_sql: str) -> str:
    """Return SQL that adds encoded feature columns to a query, fitted on the feature table."""
    category_lookups = ", ".join(
        f"""(SELECT {column} FROM vocabulary
        WHERE feature = '{name}' AND category IS NOT DISTINCT FROM {name}) AS {name}_{suffix}"""
        for name in FRAUD.categorical
        for column, suffix in (
            ("vector_position", "position"),
            ("category_no", "category_no"),
        )
    )
    return f"""
WITH learned AS MATERIALIZED ({FEATURE_TABLE}), vocabulary AS MATERIALIZED ({_VOCABULARY})
SELECT *, {_standardize_sql(FRAUD.numeric, "_z")}, {category_lookups},
    (SELECT CAST(10 + count(vector_position) AS INTEGER) FROM vocabulary) AS vector_length
FROM ({source_sql})"""


COMPACT_COLUMNS = (
    "txn_id, class AS label, COLUMNS('_z$'), COLUMNS('_position$'), vector_length"
)

ENCODED_PURCHASES = f"SELECT {COMPACT_COLUMNS} FROM ({encode_sql('FROM learned')})"


def _minority_neighbours_sql(
    source_sql: str, numeric_columns: list[str], position_columns: list[str]
) -> str:
    squared_diffs = [f"(a.{name} - b.{name}) ** 2" for name in numeric_columns] + [
        f"""CASE WHEN a.{name} IS NOT DISTINCT FROM b.{name} THEN 0
        WHEN a.{name} IS NULL OR b.{name} IS NULL THEN 1 ELSE 2 END"""
        for name in position_columns
    ]
    return f"""
WITH complete AS MATERIALIZED (FROM ({source_sql}) WHERE {" + ".join(numeric_columns)} IS NOT NULL),
minority AS MATERIALIZED (
    FROM complete WHERE label = (SELECT CAST(avg(label) <= 0.5 AS INTEGER) FROM complete))
SELECT txn_id, CAST(row_number() OVER (
        PARTITION BY txn_id ORDER BY round(distance, 9), neighbour_txn_id
    ) AS INTEGER) AS neighbour_rank,
    neighbour_txn_id, distance
FROM (
    SELECT a.txn_id, b.txn_id AS neighbour_txn_id, sqrt({" + ".join(squared_diffs)}) AS distance
    FROM minority AS a JOIN minority AS b ON a.txn_id <> b.txn_id)
QUALIFY neighbour_rank <= 5"""


CARD_NEIGHBOURS = _minority_neighbours_sql(SCALED_CARDS, list(CREDIT.numeric), [])

PURCHASE_NEIGHBOURS = _minority_neighbours_sql(
    ENCODED_PURCHASES,
    [f"{name}_z" for name in FRAUD.numeric],
    [f"{name}_position" for name in FRAUD.categorical],
)
