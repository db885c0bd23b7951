"""DuckDB SQL equivalents of the queries in :mod:`fraudprep.queries.loading`."""

from collections.abc import Mapping

from fraudprep.functions.csv_text import MISSING_TOKENS
from fraudprep.schemas import RAW_CARDS, RAW_PURCHASES, RAW_RANGES

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",][^,]*|),'
_TYPE_CHECKS = {
    "string": "true",
    "bigint": "regexp_full_match({0}, '[+-]?[0-9]+') AND TRY_CAST({0} AS BIGINT) IS NOT NULL",
    "double": "regexp_full_match({0}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')",
}

_HEADERS_AND_RECORDS = f"""
WITH split AS (
    SELECT file_path, line_no, [
        CASE WHEN field LIKE '"%' THEN replace(field[2:-3], '""', '"') ELSE left(field, -1) END
        FOR field IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN}')] AS fields
    FROM export_lines
    WHERE line_text <> '' AND regexp_full_match(line_text || ',', '({_CSV_FIELD_PATTERN})+')),
headers AS (SELECT file_path, fields AS names FROM split WHERE line_no = 1),
records AS (
    SELECT file_path, [lower(name) FOR name IN names] AS lowered, [
        CASE WHEN NOT list_contains({list(MISSING_TOKENS)}, field) THEN field END
        FOR field IN fields] AS texts
    FROM split JOIN headers USING (file_path)
    WHERE line_no <> 1 AND len(fields) <= len(names))"""


def _scan_sql(folder: str, columns: Mapping[str, str]) -> str:
    raw_fields = (
        f"texts[list_position(lowered, '{name}')] AS {name}" for name in columns
    )
    casts = (
        f"TRY_CAST({name} AS {dtype}) AS {name}" for name, dtype in columns.items()
    )
    type_checks = (
        f"(line.{name} IS NULL OR {_TYPE_CHECKS[dtype].format(f'line.{name}')})"
        for name, dtype in columns.items()
    )
    return f"""{_HEADERS_AND_RECORDS}
SELECT file_path, {", ".join(casts)}
FROM (SELECT file_path, {", ".join(raw_fields)} FROM records) AS line
WHERE starts_with(file_path, '{folder}/') AND {" AND ".join(type_checks)}"""


SCANNED_PURCHASES = _scan_sql("purchases", RAW_PURCHASES)

SCANNED_CARDS = _scan_sql("cards", RAW_CARDS)

SCANNED_RANGES = _scan_sql("ranges", RAW_RANGES)

COLUMN_TYPES = f"""{_HEADERS_AND_RECORDS},
cells AS (
    SELECT named.*, texts IS NOT NULL AS has_line, texts[column_no] AS cell
    FROM (
        SELECT file_path, generate_subscripts(names, 1) AS column_no, unnest(names) AS column_name
        FROM headers) AS named
    LEFT JOIN records USING (file_path))
SELECT file_path, CAST(column_no AS INTEGER) AS column_no, column_name,
    CASE WHEN bool_and(cell IS NOT NULL AND {_TYPE_CHECKS["bigint"].format("cell")}) THEN 'bigint'
        WHEN bool_and(cell IS NULL OR {_TYPE_CHECKS["double"].format("cell")}) THEN 'double'
        ELSE 'string' END AS inferred_type,
    count(cell) AS value_count, count(*) FILTER (has_line) - count(cell) AS missing_count
FROM cells
GROUP BY file_path, column_no, column_name"""
