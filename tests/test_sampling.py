from collections import Counter

import pytest

from ledgerrisk.errors import ConfigurationError, UnusableDataError
from ledgerrisk.operators import sampling
from ledgerrisk.plans.subsample import subsample
from ledgerrisk.queries.sampling import subsample_ledger
from ledgerrisk.sources.ledger import RawFolder
from tests.support import (
    index_by_key,
    make_dirty_tables,
    make_df,
    random_payments,
    collect_records,
    run_sql,
    write_raw,
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    edges = [(f"t{i % 150}", f"t{i * 7 % 160}") for i in range(400)] + [
        ("t1", None),
        ("t1", "t1"),
        ("t1", "t1"),
    ]
    tables = make_dirty_tables(9, random_payments(9, 150, wallets=60)) | {
        "txs_edgelist": edges
    }
    return write_raw(tmp_path_factory.mktemp("full"), tables)


def labels(spark, n_illicit, n_licit):
    codes = [1] * n_illicit + [2] * n_licit + [3, 0]
    return make_df(
        spark,
        "wallet string, wallet_label int",
        [(f"w{i}", code) for i, code in enumerate(codes)],
    )


def test_sample_has_exact_size_and_is_uniform_and_independent_of_partitioning(spark):
    df = spark.range(50_000).selectExpr("string(id) AS key")
    sample = index_by_key(
        sampling.sample_without_replacement(df, "key", 2000, population=50_000),
        "draw_no",
        "key",
    )
    assert sorted(sample) == list(range(1, 2001))
    assert (
        index_by_key(
            sampling.sample_without_replacement(df.repartition(5), "key", 2000),
            "draw_no",
            "key",
        )
        == sample
    )
    assert all(
        150 < count < 250
        for count in Counter(int(key) // 5000 for key in sample.values()).values()
    )
    reseeded_sample = index_by_key(
        sampling.sample_without_replacement(df, "key", 2000, seed=1), "key"
    )
    assert len(reseeded_sample.keys() & set(sample.values())) < 130


def test_quota_sample_keeps_entire_small_stratum_and_fills_from_other(spark):
    rows = [("bad", 1), ("bad", 2), (None, 1), ("blank", None)] + [
        (f"t{i}", 4) for i in range(200)
    ]
    classes_df = make_df(spark, "txid string, tx_class int", rows)
    strata = index_by_key(sampling.quota_sample(classes_df, 100), "txid", "stratum")
    assert Counter(strata.values()) == {"illicit": 1, "other": 99}
    assert sampling.quota_sample(classes_df, 1000).count() == 202


@pytest.mark.parametrize(
    "illicit, licit, held_out, weight",
    [
        (2, 2, (1, 1), 1.0),
        (5, 5, (2, 1), 4 / 3),
        (2, 98, (1, 29), 69.0),
        (11, 90, (3, 28), 62 / 8),
    ],
)
def test_split_sizes_and_weights(spark, illicit, licit, held_out, weight):
    split = collect_records(sampling.stratified_split(labels(spark, illicit, licit)))
    test_counts = Counter(row["target"] for row in split if row["split"] == "test")
    assert (
        len(split) == illicit + licit and (test_counts[1], test_counts[0]) == held_out
    )
    assert {(row["target"], row["class_weight"]) for row in split} == {
        (0, 1.0),
        (1, weight),
    }


def test_split_is_independent_of_partitioning(spark):
    wallets_df = labels(spark, 30, 70)
    shuffled_df = wallets_df.repartition(7).sortWithinPartitions(
        "wallet", ascending=False
    )
    assert index_by_key(
        sampling.stratified_split(wallets_df), "wallet"
    ) == index_by_key(sampling.stratified_split(shuffled_df), "wallet")


def test_split_rejects_class_with_single_member(spark):
    with pytest.raises(UnusableDataError, match="1 illicit and 50 licit"):
        sampling.stratified_split(labels(spark, 1, 50))


@pytest.mark.parametrize("wallet_cap", [30, 1000], ids=["capped", "uncapped"])
def test_subsample_filters_all_tables_by_sampled_txids_and_wallets(
    spark, folder, tmp_path, wallet_cap
):
    sample = subsample(
        RawFolder(spark, folder), str(tmp_path), 100, wallet_cap, with_observations=True
    )
    sampled_txids = set(index_by_key(sample.drawn_txids, "txid"))
    wallets = set(index_by_key(sample.kept_wallets, "address"))
    edge_lists = [
        [
            (row["txid"], row[column])
            for row in run_sql(f"FROM {table}", folder)
            if row["txid"] in sampled_txids
        ]
        for table, column in (
            ("addr_tx", "input_address"),
            ("tx_addr", "output_address"),
        )
    ]
    linked_wallets = {address for edges in edge_lists for _, address in edges} - {None}
    assert (
        len(sampled_txids) == 100
        and wallets <= linked_wallets
        and len(wallets) == min(wallet_cap, len(linked_wallets))
    )
    retained_txids = sampled_txids
    if wallets != linked_wallets:
        retained_txids = set.intersection(
            *(
                {txid for txid, address in edges if address in wallets}
                for edges in edge_lists
            )
        )
    assert sample.orphaned == len(sampled_txids - retained_txids)

    def is_retained(row):
        txids = {value for name, value in row.items() if name.startswith("txid")}
        return (
            txids <= retained_txids
            and {value for name, value in row.items() if name.endswith("address")}
            <= wallets
        )

    for table in sample.tables:
        expected = filter(is_retained, run_sql(f"FROM {table}", folder))
        assert Counter(map(repr, collect_records(sample.tables[table]))) == Counter(
            map(repr, expected)
        )


def test_manifest_lists_every_written_row(spark, folder, tmp_path):
    row_counts = Counter(
        row.dataset for row in subsample_ledger(spark, folder, tmp_path).collect()
    )
    assert (
        row_counts.pop("drawn_txids")
        and row_counts.pop("kept_wallets")
        and len(row_counts) == 6
    )
    assert row_counts == {
        name: RawFolder(spark, str(tmp_path)).table(name).count() for name in row_counts
    }


def test_subsample_rejects_overwriting_source_tables(spark, folder):
    with pytest.raises(ConfigurationError):
        subsample(RawFolder(spark, folder), folder, 10, 10)
