"""Tests for the graph network: neighbor features, training and data leakage."""

import math

import pytest

from ledgerrisk import cli
from ledgerrisk.errors import UnusableDataError
from ledgerrisk.operators.graph import edges
from ledgerrisk.operators.sampling import stratified_split
from ledgerrisk.plans.graph_training import train_graph_network
from ledgerrisk.schemas import FEATURE_TABLE, FEATURES
from ledgerrisk.sources.outputs import OutputFolder
from tests.brute_force import roc_auc
from tests.support import make_df, make_payment, make_payments_df, collect_records


def wallet(address, fan_in=0, label=3):
    return dict.fromkeys(FEATURES, 0) | {
        "wallet": address,
        "fan_in": fan_in,
        "wallet_label": label,
    }


@pytest.fixture(scope="module")
def output(spark, tmp_path_factory):
    """Score a graph where labeled wallets have identical features and differ only in their unlabeled payees."""
    folder = OutputFolder(spark, str(tmp_path_factory.mktemp("network")))
    wallet_ids = range(120)
    wallets = [wallet(f"w{n}", label=2 if n % 4 else 1) for n in wallet_ids]
    wallets += [wallet(f"payee{n}", fan_in=1 if n % 4 else 50) for n in wallet_ids]
    folder.write("features", make_df(spark, FEATURE_TABLE, wallets))
    folder.write(
        "edges",
        edges(
            make_payments_df(
                spark,
                [make_payment(f"t{n}", n, f"w{n}", f"payee{n}") for n in wallet_ids],
            )
        ),
    )
    assert cli.main(["graphscore", folder.path]) == 0
    return folder


def test_wallets_are_scored_using_unlabeled_neighbor_features(output):
    rows = collect_records(output.read("graph_scores"))
    assert len(rows) == 240 and all(
        (row["split"] is None) == (row["wallet_label"] == 3) for row in rows
    )
    test_rows = [row for row in rows if row["split"] == "test"]
    assert (
        roc_auc(
            *(
                [row["graph_prob"] for row in test_rows if row["wallet_label"] == label]
                for label in (1, 2)
            )
        )
        == 1
    )


def test_training_rejects_class_with_single_wallet(spark, output, tmp_path):
    folder = OutputFolder(spark, str(tmp_path))
    folder.write(
        "features", output.read("features").filter("wallet_label != 1 OR wallet = 'w0'")
    )
    folder.write("edges", output.read("edges"))
    with pytest.raises(UnusableDataError, match="1 illicit"):
        train_graph_network(folder)
    assert not folder.has("graph_network")
