import numpy as np
import pandas as pd
import pytest

from ledgerrisk.operators import sketches
from ledgerrisk.operators.screening import screen_columns
from tests.support import index_by_key, make_payment, make_payments_df, settings


def test_screening_matches_pandas_on_edge_case_columns(spark):
    rng = np.random.default_rng(10)
    base = rng.normal(size=3000)
    null_mask = rng.random(3000) < 0.4
    pdf = pd.DataFrame(
        {
            "base": base,
            "far_from_zero": 1e9 + rng.normal(size=3000),
            "near_copy": np.where(null_mask, np.nan, -base + rng.normal(0, 0.01, 3000)),
            "constant": 0.1,
            "constant_beside_the_copy": np.where(null_mask, rng.pareto(1.1, 3000), 0.3),
            "tiny": rng.normal(0, 0.01, 3000),
            "single": [1.0] + [np.nan] * 2999,
            "empty": np.nan,
        }
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 128}):
        stats = index_by_key(
            screen_columns(spark.createDataFrame(pdf), list(pdf)), "column_name"
        )
    correlations = (pdf - pdf.median()).corr().abs()
    for index, name in enumerate(pdf):
        expected = [
            pdf[name].count(),
            pdf[name].var(),
            correlations[name].iloc[:index].max(),
        ]
        actual = [
            stats[name][metric] for metric in ("n_values", "variance", "max_abs_corr")
        ]
        assert actual == pytest.approx(
            [None if np.isnan(value) else value for value in expected], abs=1e-7
        )
    assert [name for name in pdf if stats[name]["keep"]] == [
        "base",
        "far_from_zero",
        "constant_beside_the_copy",
    ]


def test_sketch_estimates_are_within_tolerance_for_high_cardinality_wallet(spark):
    payments_df = spark.range(300_000).selectExpr(
        "string(id DIV 2) AS src_wallet", "'exchange' AS dst_wallet"
    )
    [row] = sketches.estimated_fans(payments_df).where("wallet = 'exchange'").collect()
    assert row == ("exchange", 300_000, pytest.approx(150_000, rel=0.05), 0)


def test_monthly_sketches_use_utc_and_count_empty_address_as_sender(spark):
    january_end_seconds = 31 * 86400
    payments = [
        make_payment(f"t{i}", january_end_seconds + i, "", "x", src_ip="ip")
        for i in (-1, 0, 1)
    ]
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        rows = sketches.estimated_senders(
            sketches.monthly_sender_sketches(make_payments_df(spark, payments))
        ).collect()
    assert sorted(rows) == [
        ("ip", "2026-01", 1, 1),
        ("ip", "2026-02", 2, 1),
        ("ip", "all", 3, 1),
    ]
