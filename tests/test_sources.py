"""Readers: delimited round trips with awkward values, projections, schemas."""

from __future__ import annotations

import math

import pytest

from tabmodel.sources import readers, store


def _awkward(spark):
    # Made-up rows: padded text, quotes, the delimiters themselves, NaN and nulls.
    rows = [
        (1, "  padded  ", 'say "hi"', 1.5, True),
        (2, "a,b|c\tz", None, float("nan"), False),
        (3, None, "plain", None, None),
        (4, "Ünïcødé", "x", -0.25, True),
    ]
    return spark.createDataFrame(rows, "id long, text string, note string, amount double, flag boolean")


@pytest.mark.parametrize("sep", [",", "|", "\t"])
def test_delimited_round_trip_keeps_values(spark, tmp_path, sep):
    src = _awkward(spark)
    path = str(tmp_path / "file")
    (src.coalesce(1).write.option("header", True).option("sep", sep)
     .option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
    back = readers.read_delimited(spark, path, sep)
    assert back.columns == src.columns
    assert dict(back.dtypes) == {"id": "int", "text": "string", "note": "string",
                                 "amount": "double", "flag": "boolean"}
    got = {r.id: r for r in back.collect()}
    for r in src.collect():
        b = got[r.id]
        assert b.text == r.text and b.note == r.note and b.flag == r.flag
        if r.amount is not None and math.isnan(r.amount):
            assert math.isnan(b.amount)
        else:
            assert b.amount == r.amount
    again = readers.read_delimited(spark, path, sep, schema=readers.delimited_schema(back))
    assert again.schema == back.schema


def test_read_table_projects_case_insensitively(spark, sf001):
    df = readers.read_table(spark, f"{sf001}/dev_accounts.parquet",
                            ["TENURE_MONTHS", "Plan_Tier"], "Target")
    assert df.columns == ["tenure_months", "plan_tier", "target"]
    with pytest.raises(ValueError):
        readers.read_table(spark, f"{sf001}/dev_accounts.parquet", ["no_such_column"], "target")


def test_describe_columns_uses_spark_type_names(spark, sf001):
    rows = readers.describe_columns(spark.read.parquet(f"{sf001}/dev_accounts.parquet")).collect()
    types = {r.col_name: r.data_type for r in rows}
    assert types["balance_due"] == "decimal(12,2)"
    assert types["recent_products"] == "array<string>"
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))


def test_reports_read_back_unchanged(spark, tmp_path):
    df = _awkward(spark)
    store.write_report(df, str(tmp_path), "awkward")
    store.write_report(df, str(tmp_path), "awkward")
    back = store.read_report(spark, str(tmp_path), "awkward")
    assert store.same_rows(df, back)


def test_development_input_is_required(spark):
    with pytest.raises(ValueError):
        readers.load_datasets(spark, None)
