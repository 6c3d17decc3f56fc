"""DuckDB SQL equivalents of the ingestion jobs."""

from dealcast.sources import schemas

_CSV_FIELD_PATTERN = r'("(?:[^"]|"")*"|[^",\r\n]*)'


def _parse_records_sql(feed: str, field_names: list[str]) -> str:
    """Build a subquery that parses a feed's CSV records into nullable string fields and a ``well_formed`` flag."""
    record_pattern = ",".join([_CSV_FIELD_PATTERN] * len(field_names))
    field_expressions = ", ".join(
        f"""nullif(nullif(CASE WHEN starts_with(f.{name}, '"') THEN replace(f.{name}[2:-2], '""', '"')
            ELSE f.{name} END, ''), 'NA') AS {name}"""
        for name in field_names
    )
    return f"""(
        SELECT record_no, csv_text, regexp_full_match(csv_text, '{record_pattern}') AS well_formed, {field_expressions}
        FROM (SELECT *, regexp_extract(csv_text, '^{record_pattern}$', {field_names}) AS f FROM csv_records WHERE feed = '{feed}')
    )"""


def _is_date_sql(column: str) -> str:
    return rf"""({column} IS NULL OR regexp_full_match({column}, '\d{{4}}-\d\d-\d\d')
        AND {column} >= '0001' AND try_cast({column} AS DATE) IS NOT NULL)"""


INGEST_LISTING_CSV = rf"""
SELECT * EXCLUDE (csv_text, well_formed) REPLACE (
    try_cast(price AS DOUBLE) AS price, try_cast(item_seq_number AS INT) AS item_seq_number,
    try_cast(activation_date AS DATE) AS activation_date
)
FROM {_parse_records_sql("ads", schemas.AD.names)} r
WHERE well_formed AND item_id IS NOT NULL AND {_is_date_sql("r.activation_date")}
    AND (r.price IS NULL OR regexp_full_match(r.price, '-?\d+(\.\d+)?'))
    AND (r.item_seq_number IS NULL
        OR regexp_full_match(r.item_seq_number, '-?\d+') AND try_cast(r.item_seq_number AS INT) IS NOT NULL)
"""

INGEST_PERIOD_CSV = f"""
WITH judged AS (
    SELECT record_no, item_id, coalesce(activation_date, date_from) AS ordered_on, date_from, date_to,
        CASE
            WHEN csv_text = '' OR [item_id, activation_date, date_from, date_to] = {schemas.PERIOD.names} THEN 'skipped'
            WHEN NOT (well_formed AND {_is_date_sql("activation_date")}
                AND {_is_date_sql("date_from")} AND {_is_date_sql("date_to")}) THEN 'malformed'
            WHEN item_id IS NULL OR date_from IS NULL OR date_to IS NULL THEN 'incomplete'
            WHEN date_from BETWEEN ordered_on AND date_to THEN 'ok'
            ELSE 'out_of_order'
        END AS status
    FROM {_parse_records_sql("periods", schemas.PERIOD.names)}
)
SELECT record_no, status, item_id, try_cast(ordered_on AS DATE) AS activation_date,
    try_cast(date_from AS DATE) AS date_from, try_cast(date_to AS DATE) AS date_to
FROM judged WHERE status = 'ok'
UNION ALL BY NAME SELECT record_no, status FROM judged WHERE status <> 'ok'
"""

_CSV_ROUND_TRIP_EXPRESSIONS = {
    "string": "nullif({0}, '') AS {0}",
    "double": "CASE WHEN NOT isnan({0}) THEN {0} END AS {0}",
}

LISTING_CSV_ROUND_TRIP = f"""
SELECT {", ".join(_CSV_ROUND_TRIP_EXPRESSIONS.get(field.dataType.typeName(), "{0}").format(field.name) for field in schemas.TRAIN_AD)}
FROM ads_train
"""

LOAD_AND_QUERY_LISTINGS = """
SELECT item_id, region, category_name, price, item_seq_number, deal_probability
FROM ads_train WHERE price > 10000 AND NOT isnan(price)
"""
