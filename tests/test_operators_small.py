"""Hand-checked preparation and column-rule cases on tiny tables."""

from __future__ import annotations

import pytest

from tabmodel.operators import columns as colsel, profile
from tabmodel.operators.prepare import (
    encoder_from_dictionary,
    fit_deviations,
    fit_label_encoder,
    impute_constant,
    label_encode,
    scale_features,
)
from tabmodel.operators.selection import select_champion
from tabmodel.sources.readers import load_datasets, read_variable_list


def test_encoder_orders_by_frequency_then_value(spark):
    df = spark.createDataFrame([("c",), ("c",), ("b",), ("a",), (None,)], "s string")
    dictionary = fit_label_encoder(df, ["s"])
    got = {r.value: r.idx for r in dictionary.collect()}
    assert got == {"c": 0.0, "a": 1.0, "b": 2.0}
    new = spark.createDataFrame([("c",), ("a",), ("b",), (None,), ("zzz",)], "s string")
    encoded = label_encode(new, encoder_from_dictionary(dictionary, ["s"]), ["s"])
    assert [r.s for r in encoded.collect()] == [0.0, 1.0, 2.0, 3.0, 3.0]


def test_scaling_divides_by_sample_sd_without_centring(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    sds = fit_deviations(df, ["a", "b"])
    assert sds == [1.0, 0.0]
    out = scale_features(df, ["a", "b"], sds).collect()
    assert [(r.a, r.b) for r in out] == [(1.0, 0.0), (2.0, 0.0), (3.0, 0.0)]


def test_missing_fraction_counts_nan_and_keeps_the_limit(spark):
    df = spark.createDataFrame([(1.0, ""), (None, ""), (float("nan"), None), (None, "x")],
                               "v double, s string")
    rows = {r.column_name: r for r in profile.missing_profile(df).collect()}
    assert rows["v"].missing_count == 3 and rows["v"].missing_fraction == 0.75
    assert rows["s"].missing_count == 1
    kept = {r.column_name for r in profile.drop_sparse_columns(profile.missing_profile(df)).collect()}
    assert kept == {"v", "s"}


def test_fractional_fill_is_not_truncated(spark):
    df = spark.createDataFrame([(None, True), (2, False), (3, None)], "i int, b boolean")
    out = impute_constant(df, ["i", "b"], 0.5).collect()
    assert [(r.i, r.b) for r in out] == [(0.5, 1.0), (2.0, 0.0), (3.0, 0.5)]


def test_column_rules_match_names_prefixes_and_suffixes():
    cols = ["amt_a", "b_amt", "Amt_Old", "other"]
    included = colsel.include_columns(cols, [], ["amt"], ["amt"])
    assert colsel.exclude_columns(included, [], [], ["old"]) == ["amt_a", "b_amt"]
    assert colsel.include_columns(cols, [" "], [], []) == cols
    with pytest.raises(ValueError):
        colsel.exclude_columns(cols, cols, [], [])


def test_variable_list_strips_the_encoder_suffix(spark):
    df = spark.createDataFrame([(" C_segment_index ",), ("li_cnt",), ("li_cnt",)], "variable string")
    assert sorted(r.variable for r in read_variable_list(df).collect()) == ["c_segment", "li_cnt"]
    other = spark.createDataFrame([(1, 2, 0)], "a int, b int, target int")
    assert sorted(r.variable for r in read_variable_list(other).collect()) == ["a", "b"]


def test_missing_out_of_time_input_falls_back_to_development(spark):
    dev = spark.createDataFrame([(1, 0), (2, 1)], "obs_id long, target int")
    oot1 = spark.createDataFrame([(3, 1)], "obs_id long, target int")
    bound = load_datasets(spark, dev, oot1, None)
    assert bound.fallbacks == ("oot2",)
    counts = {r.source: r["count"] for r in bound.rows.groupBy("source").count().collect()}
    assert counts == {"dev": 2, "oot1": 1, "oot2": 2}


def _metric_rows(spark, ks_by_model):
    rows = []
    for model, values in ks_by_model.items():
        for d, v in zip(("train", "valid", "test", "oot1", "oot2"), values):
            rows.append((model, d, "ks", None if v is None else float(v)))
    return spark.createDataFrame(rows, "model_type string, dataset string, metric string, value double")


def test_stable_weak_model_beats_unstable_strong_one(spark):
    ks = {"logistic": [40, 39, 38, 37, 38], "decision_tree": [35, 34, 34, 33, 33],
          "gradient_boosting": [45, 44, 43.5, 42.5, 41], "random_forest": [55, 48, 47, 45, 44]}
    picked = {r.model_type: (r.counter, r.selected_model)
              for r in select_champion(_metric_rows(spark, ks)).collect()}
    assert picked == {"logistic": (0, "Champion"), "decision_tree": (0, "Challenger"),
                      "gradient_boosting": (1, ""), "random_forest": (4, "")}
    by_test = {r.model_type: (r.counter, r.selected_model)
               for r in select_champion(_metric_rows(spark, ks), baseline="test").collect()}
    assert by_test["gradient_boosting"] == (0, "Champion")
    assert by_test["logistic"] == (0, "Challenger")
    assert by_test["random_forest"][0] == 1


def test_single_model_has_no_challenger(spark):
    picked = select_champion(_metric_rows(spark, {"logistic": [40, 40, 40, 40, 40]})).collect()
    assert [(r.selected_model) for r in picked] == ["Champion"]


def test_null_metric_counts_as_unstable(spark):
    rows = _metric_rows(spark, {"m": [40.0, None, 40.0, 40.0, 40.0]})
    assert select_champion(rows).collect()[0].counter == 1


def test_a_column_may_have_very_many_values(spark):
    # Made-up values: v000000 twice, all others once.
    train = spark.range(150_001).selectExpr("format_string('v%06d', greatest(id - 1, 0)) as s")
    encoder = encoder_from_dictionary(fit_label_encoder(train, ["s"]), ["s"])
    new = spark.createDataFrame([("v000000", "x"), ("v149999", "x"), ("other", "x"), (None, "x")], "s string, note string")
    assert [r.s for r in label_encode(new, encoder, ["s"]).orderBy("s").collect()] == [0.0, 149_999.0, 150_000.0, 150_000.0]
