"""Tests for the side outputs that queries write in addition to the rows they return."""

import json

import numpy as np
import pandas as pd

from tests.brute_force import expected
from tests.comparing import assert_same_rows
from tillstats.queries import model, preparation, stores


def test_preprocessing_writes_missingness_outlier_and_scaling_tables(
    spark, odd, tmp_path
):
    preparation.preprocess_sales(spark, odd.folder, str(tmp_path))
    for table, compute_expected in (
        ("missingness", expected.missingness_tests),
        ("outliers", expected.outlier_limits),
        ("scaling", expected.scaler_parameters),
    ):
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/{table}"), compute_expected(odd)
        )


def test_features_are_written_as_sparse_vectors_with_encoding(spark, odd, tmp_path):
    model.model_features(spark, odd.folder, str(tmp_path))
    features_pdf = pd.read_parquet(tmp_path / "features").sort_values(
        "row_no", ignore_index=True
    )
    expected_features = odd.model.features(odd.prepared)
    dense_features = np.zeros(expected_features.shape)
    for row, indices, values in zip(
        dense_features, features_pdf["indices"], features_pdf["values"], strict=True
    ):
        row[indices] = values
    np.testing.assert_allclose(dense_features, expected_features)
    channels_pdf = pd.read_parquet(tmp_path / "channel_levels").sort_values("level_no")
    assert list(channels_pdf.canal) == sorted(odd.prepared.canal.dropna().unique())
    encoding = json.loads((tmp_path / "encoding.json").read_text("utf-8"))
    assert [encoding["discount_fill"], encoding["age_fill"]] == list(
        odd.model.fills.values()
    )
    assert encoding["store_levels"] == sorted([*map(str, odd.model.top_stores), "OTRO"])


def test_store_report_has_one_line_per_store_in_order(spark, odd, tmp_path):
    stores.store_report_text(spark, odd.folder, str(tmp_path))
    lines = "".join(
        part.read_text("utf-8") for part in sorted((tmp_path / "report").glob("part-*"))
    ).splitlines()
    for line, store in zip(lines, expected.store_report_text(odd), strict=True):
        assert line.startswith(
            f"Local {store['local_id']}: {store['rows_text']} ventas"
        )
        assert line.endswith(f"difiere del resto: {store['verdict_text']}")
