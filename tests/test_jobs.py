"""End-to-end CLI tests of the pipeline and its stored outputs. A few trees are enough to test the integration."""

import json
import logging
import math
from pathlib import Path

import pytest

from ledgerrisk import cli
from ledgerrisk.plans import prepare
from ledgerrisk.queries import features_sql, graph_sql, ingest_sql, scoring_sql
from ledgerrisk.schemas import FEATURES, QUALITY, RISK, SCORES
from ledgerrisk.sources.csv_files import read_csv
from ledgerrisk.sources.outputs import OutputFolder
from tests.support import assert_same_rows, index_by_key, collect_records, run_sql


@pytest.fixture(scope="module")
def raw(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def output(spark, raw, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("run"))
    assert cli.main(["prepare", raw, path]) == 0
    assert cli.main(["score", path, "--trees", "5"]) == 0
    return OutputFolder(spark, path)


def get_file_mtimes(folder) -> dict:
    return {file: file.stat().st_mtime_ns for file in Path(folder).rglob("*")}


def test_final_score_is_weighted_sum_of_four_signals(output, raw):
    risk = index_by_key(output.read("risk"), "wallet")
    for name, statement in {
        "cluster_risk": graph_sql.CLUSTER_RISKS,
        "network_redflags": features_sql.REDFLAGS,
    }.items():
        expected = index_by_key(run_sql(statement, raw), "wallet", name)
        assert {wallet: row[name] for wallet, row in risk.items()} == pytest.approx(
            expected
        )
    for row in risk.values():
        *signals, final_score = (row[name] for name in SCORES)
        assert all(0 <= signal <= 1 for signal in signals)
        assert final_score == pytest.approx(
            sum(w * signal for w, signal in zip((0.3, 0.4, 0.2, 0.1), signals))
        )


def test_explanations_match_stored_model_scores(output):
    risk = index_by_key(output.read("risk"), "risk_rank")
    explanations = collect_records(output.read("explanations"))
    assert [row["risk_rank"] for row in explanations] == list(range(1, 21))
    for row in explanations:
        assert {name: row[name] for name in RISK} == risk[row["risk_rank"]]
        log_odds = math.log(row["gbt_prob"] / (1 - row["gbt_prob"]))
        assert row["base_value"] + sum(row["attributions"]) == pytest.approx(
            log_odds, abs=1e-9
        )


def test_metrics_are_written_as_single_json_object(output):
    [file] = Path(output.location("metrics")).glob("*.json")
    metrics = json.loads(file.read_text())
    assert metrics["n_test"] == math.ceil(
        output.read("risk").filter("wallet_label IN (1, 2)").count() * 3 / 10
    )
    assert (
        metrics["true_positives"] + metrics["false_negatives"]
        == metrics["n_test_illicit"]
    )
    assert (
        metrics["feature_importances"].keys()
        == metrics["feature_gains"].keys()
        == FEATURES.keys()
    )
    assert all(
        (metrics["feature_gains"][name] > 0) == (n > 0)
        for name, n in metrics["feature_importances"].items()
    )
    assert sum(metrics["ensemble_weights"].values()) == pytest.approx(1)


def test_investigation_commands_print_results_and_are_read_only(output, capsys):
    mtimes_before = get_file_mtimes(output.path)
    payment = output.read("payments").filter("src_wallet != dst_wallet").first()
    commands = {
        ("overview",): "wallets_scored",
        ("search", payment.src_wallet.upper()): payment.src_wallet,
        ("wallet", payment.src_wallet): "wallet's",
        ("neighborhood", payment.src_wallet, "--radius", "1"): f"tx::{payment.txid}",
        (
            "path",
            payment.src_wallet,
            payment.dst_wallet,
        ): f"wallet::{payment.dst_wallet}]",
    }
    for (command, *arguments), expected in commands.items():
        assert cli.main([command, output.path, *arguments]) == 0
        assert expected in capsys.readouterr().out
    assert get_file_mtimes(output.path) == mtimes_before


def test_rescore_with_pretrained_models(spark, output, raw, tmp_path):
    copy = OutputFolder(spark, str(tmp_path))
    for name in ("features", "edges", "metrics"):
        copy.write(name, output.read(name))
    assert (
        cli.main(["rescore", copy.path, "--models", f"{raw}/model_trees.parquet"]) == 0
    )
    assert_same_rows(
        copy.read("metrics").select(*QUALITY),
        run_sql(scoring_sql.CLASSIFIER_METRICS, raw),
    )
    assert cli.main(["csv", copy.path, "risk"]) == 0
    assert_same_rows(
        read_csv(spark, f"{copy.path}/csv/risk", RISK),
        run_sql(scoring_sql.RANKED_WALLETS, raw),
    )


def test_tuning_options_propagate_to_all_scoring_steps(spark, output, tmp_path, caplog):
    copy = OutputFolder(spark, str(tmp_path))
    for name in ("features", "vertices", "edges"):
        copy.write(name, output.read(name))
    options = "--trees 3 --top 4 --test-share 0.5 --seed 7 --weights 1 0 0 0 --csv"
    assert cli.main(["score", copy.path, *options.split()]) == 0
    risk_df = read_csv(spark, f"{copy.path}/csv/risk", RISK)
    metrics = copy.read("metrics").first()
    assert index_by_key(risk_df, "wallet", "final_score") == index_by_key(
        risk_df, "wallet", "iso_score"
    )
    assert index_by_key(risk_df, "wallet", "iso_score") != index_by_key(
        output.read("risk"), "wallet", "iso_score"
    )
    assert metrics.n_test == math.ceil(
        risk_df.filter("wallet_label IN (1, 2)").count() / 2
    )
    assert (
        metrics.k,
        copy.read("explanations").count(),
        copy.read("classifier").count(),
    ) == (4, 4, 3)
    assert "Score by label" in caplog.text and "hit_rate" in caplog.text


def test_backtest_writes_results_and_prints_summary(spark, output, tmp_path, capsys):
    copy = OutputFolder(spark, str(tmp_path))
    for name in ("payments", "classifier", "forest"):
        copy.write(name, output.read(name))
    assert cli.main(["backtest", copy.path, "2026-03-01", "--top", "5"]) == 0
    historical_pairs = (
        output.read("payments")
        .filter("timestamp < '2026-03-01'")
        .select("src_wallet", "dst_wallet")
        .collect()
    )
    assert index_by_key(copy.read("backtest"), "wallet").keys() == {
        wallet for pair in historical_pairs for wallet in pair
    }
    assert "top_share" in capsys.readouterr().out


def test_load_command_writes_selected_exports(spark, tmp_path):
    (tmp_path / "addr_tx.csv").write_text('input_address,txid\n"two\nlines",t\n')
    assert (
        cli.main(["load", str(tmp_path), str(tmp_path / "typed"), "--names", "addr_tx"])
        == 0
    )
    assert spark.read.parquet(
        str(tmp_path / "typed" / "addr_tx.parquet")
    ).collect() == [(1, "two\nlines", "t")]


def test_score_rejects_too_many_trees_before_writing(output, caplog):
    mtimes_before = get_file_mtimes(output.path)
    assert cli.main(["score", output.path, "--trees", "2500"]) == 1
    assert (
        "trees must be" in caplog.text and get_file_mtimes(output.path) == mtimes_before
    )


def test_query_command_saves_results(spark, raw, tmp_path):
    assert (
        cli.main(["query", "first_endpoints", raw, "--save", str(tmp_path / "saved")])
        == 0
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "saved")),
        run_sql(ingest_sql.FIRST_ENDPOINTS, raw),
    )
