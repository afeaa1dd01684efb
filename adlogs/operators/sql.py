"""The shared steps in plain SQL, for DuckDB.

Each package's ``sql`` module states what its queries return, as directly as SQL allows and with no
regard for scale. The jobs never run these statements; the tests compare the jobs with them.
"""

from adlogs.functions.csv_fields import MISSING_TOKENS
from adlogs.schema import LOG_COLUMNS, MEASURES

LOG_COLUMN_LIST = ", ".join(LOG_COLUMNS)

_SPACE = r"[\s\v\x{85}\pZ]"
_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

IS_NEGATIVE = f"coalesce(least({', '.join(MEASURES)}) < 0, false)"
LOG_COLUMNS_ARE_EMPTY = """(
    coalesce(ad_id, xyz_campaign_id, fb_campaign_id, interest, impressions, clicks,
             total_conversion, approved_conversion) IS NULL
    AND coalesce(age, gender) IS NULL AND coalesce(isnan(spent), true))"""
IS_EMPTY = f"({LOG_COLUMNS_ARE_EMPTY} AND ad_name IS NULL)"
GENDER_LABEL = (
    "CASE gender WHEN 'm' THEN 'Male' WHEN 'f' THEN 'Female' ELSE 'Other' END"
)
CENTS = "(spent::VARCHAR::DECIMAL(18, 2) * 100)::BIGINT"
DELIVERY_DATE = "(DATE '1970-01-01' + floor(epoch(delivered_at) / 86400)::INT)"


def strip_sql(text: str) -> str:
    """Text without its outer white space."""
    return f"regexp_replace({text}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


_LOW, _HIGH = (strip_sql(f"string_split(age, '-')[{part}]") for part in (1, 2))
AGE_IS_VALID = f"""(
    age IS NULL OR lower({strip_sql("age")}) = 'nan'
    OR regexp_full_match({_LOW}, '{_NUMBER}')
       AND coalesce(regexp_full_match({_HIGH}, '{_NUMBER}'), true))"""

_CLEAN_VALUES = {
    "age": f"coalesce({strip_sql('age')}, 'nan')",
    "gender": f"coalesce(lower({strip_sql('gender')}), 'nan')",
    "interest": "coalesce(interest::VARCHAR, 'NA')",
    **{name: f"coalesce({name}, 0)" for name in MEASURES},
    "spent": "if(isnan(spent), 0, coalesce(spent, 0))",
}


def cleaned(table: str, keep: str = f"NOT {IS_EMPTY}") -> str:
    """The cleaned rows of a table that meet ``keep`` and are not negative."""
    values = ", ".join(f"{value} AS {name}" for name, value in _CLEAN_VALUES.items())
    return (
        f"(SELECT * REPLACE ({values}) FROM {table} WHERE {keep} AND NOT {IS_NEGATIVE})"
    )


CLEANED_LOGS = cleaned("ad_logs")
CLEANED_PRIOR_LOGS = cleaned("ad_logs_prior")
VALID_RECORDS = cleaned("ad_reports", "ad_id IS NOT NULL AND report_date IS NOT NULL")


def latest_records_sql(among: str = "true") -> str:
    """The standing record of each ad-day among the usable records that meet a condition."""
    return f"""(
    SELECT * FROM {VALID_RECORDS} WHERE {among}
    QUALIFY row_number() OVER (
        PARTITION BY ad_id, report_date ORDER BY delivered_at DESC, record_id DESC) = 1)"""


def daily_logs_sql(staging: str) -> str:
    """The daily log model."""
    return f"""(
    SELECT * REPLACE (lower(gender) AS gender, coalesce(interest, 'NA') AS interest)
    FROM (SELECT {LOG_COLUMN_LIST} FROM {staging}))"""


def campaign_totals_sql(rows: str, keys: str, ads: str) -> str:
    """Totals per key, with the click-through rate rounded twice in whole-number arithmetic."""
    return f"""(
    SELECT * EXCLUDE (billionths),
           sign(total_clicks) * sign(total_impressions)
               * ((billionths + 50000) // 100000) / 10000 AS ctr
    FROM (
        SELECT {keys}, {ads} AS total_ads, sum(impressions)::BIGINT AS total_impressions,
               sum(clicks)::BIGINT AS total_clicks, sum(spent) AS total_spent,
               sum(total_conversion)::BIGINT AS total_conversion,
               sum(approved_conversion)::BIGINT AS total_approved_conversion,
               (2000000000 * abs(sum(clicks)) + abs(sum(impressions)))
                   // nullif(2 * abs(sum(impressions)), 0) AS billionths
        FROM {rows} GROUP BY {keys}))"""


def data_model(staging: str) -> str:
    """The data model, with no midpoint for an unreadable age."""
    return f"""(
    SELECT ad_id, xyz_campaign_id AS campaign_id, fb_campaign_id, age, {GENDER_LABEL} AS gender,
           interest, {", ".join(MEASURES)}, ad_name,
           if({AGE_IS_VALID},
              (try_cast({_LOW} AS DOUBLE) + try_cast({_HIGH} AS DOUBLE)) / 2, NULL) AS age_mid,
           coalesce(clicks / nullif(impressions, 0), 0) * 100 AS click_rate,
           if(isnan(spent), 0, coalesce(spent / nullif(clicks, 0), 0)) * 100 AS spent_rate,
           coalesce(clicks / nullif(impressions, 0), 0) AS reach
    FROM {staging})"""


def segment_metrics_sql(staging: str) -> str:
    """The campaign metrics of staging rows."""
    return f"""(
    SELECT xyz_campaign_id AS campaign_id, fb_campaign_id, age, {GENDER_LABEL} AS gender, interest,
           sum(impressions)::BIGINT AS total_impressions, sum(clicks)::BIGINT AS total_clicks,
           sum(spent) AS total_spent, sum(total_conversion)::BIGINT AS total_conversion,
           sum(approved_conversion)::BIGINT AS approved_conversion,
           if(sum(impressions) > 0, sum(clicks) / nullif(sum(impressions), 0), 0) AS click_rate,
           if(sum(clicks) > 0, sum(spent) / nullif(sum(clicks), 0), 0) AS spent_rate,
           click_rate AS reach
    FROM {staging} GROUP BY ALL)"""


def _failure_count_sql(rows: str) -> str:
    return f"(SELECT count(*) FROM ({rows}))"


def duplicate_count_sql(table: str, columns: str, where: str = "true") -> str:
    """How many combinations of the columns occur more than once."""
    return _failure_count_sql(
        f"SELECT 1 FROM {table} WHERE {where} GROUP BY {columns} HAVING count(*) > 1"
    )


def _check_report_sql(name: str, rows: list[tuple[str, str, str]]) -> str:
    selects = (
        f"SELECT '{test}', '{column}', {failed}" for test, column, failed in rows
    )
    return f"""(
    SELECT *, failed = 0 AS passed
    FROM ({" UNION ALL ".join(selects)}) AS results({name}, column_name, failed))"""


def staging_checks_sql(table: str) -> str:
    """The report of the first gate."""
    nulls = [
        ("null_values", name, _failure_count_sql(f"FROM {table} WHERE {name} IS NULL"))
        for name in ("ad_id", "impressions", "clicks")
    ]
    negatives = [
        ("min_value", name, _failure_count_sql(f"FROM {table} WHERE {name} < 0"))
        for name in ("impressions", "clicks", "spent")
    ]
    key = "ad_id,xyz_campaign_id,fb_campaign_id"
    duplicates = ("duplicate_keys", key, duplicate_count_sql(table, key))
    return _check_report_sql("check_name", [*nulls, duplicates, *negatives])


def daily_log_tests_sql(table: str) -> str:
    """The report of the second gate."""
    nulls = [
        ("not_null", name, _failure_count_sql(f"FROM {table} WHERE {name} IS NULL"))
        for name in LOG_COLUMNS
        if name != "total_conversion"
    ]
    negatives = [
        ("non_negative", name, _failure_count_sql(f"FROM {table} WHERE {name} < 0"))
        for name in MEASURES
    ]
    unique = (
        "unique",
        "ad_id",
        duplicate_count_sql(table, "ad_id", "ad_id IS NOT NULL"),
    )
    genders = _failure_count_sql(
        f"SELECT DISTINCT gender FROM {table} WHERE gender NOT IN ('m', 'f')"
    )
    accepted = ("accepted_values", "gender", genders)
    return _check_report_sql("test_name", [*nulls, *negatives, unique, accepted])


def _split_fields_sql(line: str) -> str:
    raw = f"""regexp_extract_all(',' || {line}, ',("(?:[^"]|"")*"|[^,]*)', 1)"""
    return f"""[if(f LIKE '"%', replace(f[2:-2], '""', '"'), f) FOR f IN {raw}]"""


def _cast_column_sql(name: str) -> str:
    kind = {
        "age": "VARCHAR",
        "gender": "VARCHAR",
        "ad_name": "VARCHAR",
        "spent": "DOUBLE",
    }
    text = f"fields[list_position(names, '{name}')]"
    return f"try_cast({text} AS {kind.get(name, 'BIGINT')}) AS {name}"


_HEADER_NAMES = f"""[replace(lower({strip_sql("n")}), ' ', '_')
                     FOR n IN {_split_fields_sql("ltrim(header, chr(65279))")}]"""
_NUMERIC_COLUMNS = [name for name in LOG_COLUMNS if name not in ("age", "gender")]
_IS_BAD_NUMBER = f"""
    names[i] IN {_NUMERIC_COLUMNS} AND fields[i] IS NOT NULL AND NOT (
        regexp_full_match(fields[i], ' *{_NUMBER} *') AND (names[i] = 'spent' OR coalesce(
            try_cast(fields[i] AS BIGINT) = try_cast(fields[i] AS DECIMAL(38, 18)), false)))"""
_CLEAN_IF_SUPPLIED = ", ".join(
    f"if('{name}' IN names, {value}, NULL) AS {name}"
    for name, value in _CLEAN_VALUES.items()
)

# Defines headers, parsed (one row per non-blank line), refused and staged.
WITH_PARSED_EXPORT = f"""
WITH headers AS (
    SELECT file_id, {_HEADER_NAMES} AS names, list_unique(names) < len(names) AS bad_header
    FROM export_files
), split AS (
    SELECT *, [if(v IN {list(MISSING_TOKENS)}, NULL, v) FOR v IN {_split_fields_sql("line")}] AS fields
    FROM export_lines JOIN headers USING (file_id)
    WHERE NOT bad_header AND trim(line, ' ' || chr(9)) <> ''
), parsed AS MATERIALIZED (
    SELECT *, {", ".join(map(_cast_column_sql, (*LOG_COLUMNS, "ad_name")))},
           [names[i] FOR i IN range(1, len(names) + 1) IF {_IS_BAD_NUMBER}][1] AS bad_column,
           CASE WHEN regexp_full_match(line, '(("([^"]|"")*"|[^",][^,]*|),)*"([^"]|"")*')
                    THEN 'unclosed_quote'
                WHEN len(fields) > len(names) THEN 'too_many_fields'
                WHEN bad_column IS NOT NULL THEN 'bad_number' END AS reason
    FROM split
), refused AS (
    SELECT file_id FROM parsed WHERE reason IS NOT NULL
    UNION SELECT file_id FROM headers WHERE bad_header
), staged AS (
    SELECT * REPLACE ({_CLEAN_IF_SUPPLIED})
    FROM parsed WHERE reason IS NULL AND list_count(fields) > 0 AND NOT {IS_NEGATIVE}
)"""
