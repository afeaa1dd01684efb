"""Tests for cleaning raw rows, using hand-written cases."""

import pytest

from adlogs.errors import DataError
from adlogs.operators.cleaning import clean_logs, rejected_rows
from adlogs.plans.staging import LoadCounts, load_logs
from adlogs.schema import EXPORT_COLUMNS, MEASURES
from adlogs.sources.warehouse import STAGING
from tests.rows import export, values

NAN = float("nan")
EMPTY_ROW = dict.fromkeys(EXPORT_COLUMNS)


def test_drops_empty_rows_unless_extra_columns_have_values(spark):
    logs = export(
        spark, EMPTY_ROW, EMPTY_ROW | {"spent": NAN}, EMPTY_ROW | {"ad_name": "kept"}
    )
    assert [tuple(row) for row in clean_logs(logs).collect()] == [
        (None, None, None, "nan", "nan", "NA", 0, 0, 0.0, 0, 0, "kept")
    ]


def test_rejects_negative_measures_and_fills_missing_with_zero(spark):
    logs = export(
        spark, {"spent": NAN}, {"clicks": None}, *({name: -1} for name in MEASURES)
    )
    assert values(clean_logs(logs), "ad_id", "clicks", "spent") == [
        (1, 10, 0.0),
        (2, 0, 12.5),
    ]
    assert values(rejected_rows(logs), "negative_columns") == [
        [name] for name in MEASURES
    ]


def test_trims_unicode_whitespace_and_lowercases_gender(spark):
    genders = [" M ", "\tF\n", "\N{EM SPACE}\xc9\xa0", "", None]
    logs = export(spark, *({"gender": gender, "age": gender} for gender in genders))
    assert values(clean_logs(logs), "gender", "age") == [
        ("m", "M"),
        ("f", "F"),
        ("\xe9", "\xc9"),
        ("", ""),
        ("nan", "nan"),
    ]


def test_unknown_text_can_stay_null(spark):
    logs = export(spark, {"gender": None, "age": None})
    assert values(clean_logs(logs, unknown_text=None), "gender", "age") == [
        (None, None)
    ]


def test_normalises_column_names_and_warns_on_missing_measure(spark, caplog):
    logs = spark.sql("SELECT 1 AS ` Ad ID `, int(NULL) AS Clicks, 'x' AS `Note.2`")
    assert clean_logs(logs).first().asDict() == {"ad_id": 1, "clicks": 0, "note.2": "x"}
    assert "no spent column" in caplog.text


def test_rejects_duplicate_column_names_after_normalisation(spark):
    with pytest.raises(DataError, match=r"\['Age', ' age '\]"):
        clean_logs(spark.sql("SELECT 1 AS Age, 2 AS ` age `"))


def test_float_interest_codes_drop_trailing_zero_decimal(spark):
    logs = spark.sql(
        "SELECT 1 AS ad_id, explode(array(12D, 1.5D, double('nan'))) AS interest"
    )
    assert values(clean_logs(logs), "interest") == ["12", "1.5", "NA"]


def test_load_returns_row_counts_and_overwrites_staging(spark, warehouse):
    assert load_logs(export(spark, {}, {}, EMPTY_ROW), warehouse) == LoadCounts(
        read=3, written=2
    )
    assert load_logs(export(spark, {"ad_id": 9}), warehouse) == LoadCounts(
        read=1, written=1
    )
    assert values(warehouse.read(STAGING), "ad_id") == [9]
    assert load_logs(export(spark), warehouse) == LoadCounts(read=0, written=0)
