"""Tests for validation and deduplication on synthetic and deliberately malformed rows."""

import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerrisk.errors import MissingInputError, UnusableDataError
from ledgerrisk.operators import audit, enrichment, ingest
from ledgerrisk.plans import prepare
from ledgerrisk.queries import features, ingest_sql
from ledgerrisk.queries import ingest as queries
from ledgerrisk.schemas import PAYMENTS, RAW_TABLES
from ledgerrisk.sources.ledger import Ledger, RawFolder
from ledgerrisk.sources.outputs import OutputFolder
from tests.support import (
    assert_same_rows,
    index_by_key,
    make_dirty_tables,
    make_df,
    make_payment,
    random_payments,
    make_raw_tables,
    collect_records,
    run_sql,
    settings,
    write_raw,
)

MALFORMED_TIMESTAMPS = [
    "",
    "2026-01",
    "2026-02-29T00:00:00",
    "2026-01-01T24:00:00",
    "2026-01-01T00:00:60",
    "2026-01-01T00:00:00Z",
    "2026-01-01T00:00:00.1234567",
    "2026-01-01T00:00:00\n",
    " 2026-01-01T00:00:00",
    "２０２６-01-01T00:00:00",
]
# (table, column, value, field expected to fail validation or None if the row is valid)
EDGE_CASES = [
    *(
        ("net_observations", "observed_at", text, "timestamp")
        for text in MALFORMED_TIMESTAMPS
    ),
    ("net_observations", "observed_at", "2028-02-29 23:59:59.999999", None),
    *(
        ("net_observations", "src_port", text, "src_port")
        for text in (None, "", "80.5", "80.", "+80", "1234567890")
    ),
    *(
        ("net_observations", "dst_port", text, None)
        for text in ("8333.00", "70000", "-1", "007")
    ),
    *(
        ("net_observations", name, None, name)
        for name in ("src_ip", "dst_ip", "country", "asn")
    ),
    *(
        ("net_observations", name, text, None)
        for name in ("src_ip", "country")
        for text in ("", "NA")
    ),
    *(("txs_classes", "tx_class", code, "tx_class") for code in (None, 0, 4)),
    ("txs_features", "total_btc_transacted", -1e-9, "amount_btc"),
    ("txs_features", "fee_btc", -1e-9, "fee_btc"),
    *(
        ("txs_features", "total_btc_transacted", amount, None)
        for amount in (None, math.nan, 0.0, -0.0)
    ),
]


@pytest.fixture(scope="module")
def dirty(spark, tmp_path_factory):
    return write_raw(
        tmp_path_factory.mktemp("dirty"),
        make_dirty_tables(1, random_payments(1, 200, wallets=40, ips=8)),
    )


def test_validation_rules_reject_only_invalid_rows(spark, tmp_path):
    tables = make_raw_tables(
        [make_payment(f"t{i}", i, "a", "b") for i in range(len(EDGE_CASES))]
    )
    for index, (table, column, value, _) in enumerate(EDGE_CASES):
        tables[table][index][column] = value
    folder = write_raw(tmp_path, tables)
    expected_errors = {
        f"t{i}": [field] for i, (*_, field) in enumerate(EDGE_CASES) if field
    }
    assert (
        index_by_key(queries.rejected_rows(spark, folder), "txid", "errors")
        == expected_errors
    )
    valid_rows = index_by_key(queries.ingest_transactions(spark, folder), "txid")
    assert (
        valid_rows.keys()
        == {f"t{i}" for i in range(len(EDGE_CASES))} - expected_errors.keys()
    )
    assert {row["dst_port"] for row in valid_rows.values()} == {8333, 70000, -1, 7}
    assert {row["amount_btc"] for row in valid_rows.values()} == {None, 0.0, 1.0}


def test_deduplication_keeps_first_valid_row_without_address_fallback(spark, tmp_path):
    tables = make_raw_tables(
        [make_payment("t", 0, "a", "b", -5.0), make_payment("t", 9, "c", "d", 7.0)]
    )
    for name, rows in make_raw_tables(
        [make_payment("u", 0, None, "b"), make_payment("u", 0, "a", "b")]
    ).items():
        tables[name] = [row | {"ord": row["ord"] + 100} for row in rows] + tables[name][
            ::-1
        ]
    payments_df = ingest.payments(
        *RawFolder(spark, write_raw(tmp_path, tables)).ledger_and_observations()
    )
    assert collect_records(payments_df) == [make_payment("t", 0, "a", "b", 7.0)]


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.ingest_transactions, ingest_sql.PAYMENTS),
        (queries.ingest_anonymized_transactions, ingest_sql.ANONYMIZED_PAYMENTS),
        (queries.fuse_layers, ingest_sql.JOINED_ROWS),
        (queries.ingest_funnel, ingest_sql.INGEST_FUNNEL),
        (features.resolve_labels, ingest_sql.RESOLVED_LABELS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_queries_match_sql_on_dirty_skewed_data_in_non_utc_time_zone(
    spark, dirty, at_scale, query, statement
):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        assert_same_rows(query(spark, dirty), run_sql(statement, dirty))


@pytest.mark.parametrize("export", ["txs_features", "txs_features_anon"])
def test_funnel_counts_match_rejected_rows(spark, dirty, export):
    ledger, observations = RawFolder(spark, dirty).ledger_and_observations(export)
    rejected_df = audit.rejected_rows(ledger, observations)
    errors = [
        ",".join(row.errors)
        for row in rejected_df.orderBy(*rejected_df.columns[:3]).collect()
    ]
    audited_df, funnel = audit.audited_transactions(ledger, observations)
    assert funnel.invalid_rows == len(errors)
    assert sum(funnel[1:]) == funnel.joined_rows
    for limit in (1, 8, 25):
        assert (
            audit.first_errors(audited_df, ledger, observations, limit)
            == errors[:limit]
        )


def test_funnel_counts_duplicate_keys_without_join_explosion(spark, tmp_path):
    raw = RawFolder(
        spark, write_raw(tmp_path, make_raw_tables([make_payment("t", 0, "a", "b")]))
    )
    export, classes, observations = (
        spark.range(2_200_000).select(
            F.col("id").alias("ord"), table.select(F.struct("*")).scalar().alias("row")
        )
        for table in (
            raw.table(name).drop("ord")
            for name in ("txs_features", "txs_classes", "net_observations")
        )
    )
    ledger = Ledger(
        export.select("ord", "row.*"),
        classes.select("ord", "row.*"),
        *raw.tables("addr_tx", "tx_addr"),
    )
    _, funnel = audit.audited_transactions(ledger, observations.select("ord", "row.*"))
    assert funnel == (2_200_000**3, 0, 0, 2_200_000**3 - 1, 1)


def test_only_duplicate_or_rejected_transactions_use_decimal_counts(spark, tmp_path):
    tables = make_raw_tables(
        [
            make_payment(txid, 0, "a", "b")
            for txid in ("plain", "twice", "negative", "unseen", "also plain")
        ]
    )
    tables["txs_classes"].append(tables["txs_classes"][1] | {"ord": 99})
    tables["txs_features"][2]["total_btc_transacted"] = -1.0
    del tables["net_observations"][3]
    raw = RawFolder(spark, write_raw(tmp_path, tables))
    audited_df, funnel = audit.audited_transactions(*raw.ledger_and_observations())
    assert funnel == audit.IngestFunnel(
        joined_rows=6, incomplete_rows=1, invalid_rows=1, duplicate_rows=1, payments=3
    )
    decimal_counts_df = audited_df.filter(
        "coalesce(joined_rows, complete_rows, valid_rows) IS NOT NULL"
    )
    assert {row.txid for row in decimal_counts_df.collect()} == {
        "twice",
        "negative",
        "unseen",
    }


def test_output_is_not_overwritten_when_all_rows_are_rejected(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path / "out"))
    valid = make_payment("t", 0, "a", "b")
    invalid = make_payment("t", 0, "a", "b", tx_class=4)
    prepare.ingest(
        RawFolder(spark, write_raw(tmp_path / "good", make_raw_tables([valid]))), output
    )
    with pytest.raises(UnusableDataError, match="tx_class"):
        prepare.ingest(
            RawFolder(spark, write_raw(tmp_path / "bad", make_raw_tables([invalid]))),
            output,
        )
    assert collect_records(output.read("payments")) == [valid]


def test_export_format_is_detected_from_columns(spark, tmp_path):
    raw = RawFolder(
        spark,
        write_raw(
            tmp_path,
            make_raw_tables([make_payment("t", 0, "a", "b", 2.0, fee_btc=0.5)]),
        ),
    )
    export, *other_tables = raw.tables(
        "txs_features", "txs_classes", "addr_tx", "tx_addr"
    )
    without_fee_df = ingest.payments(
        Ledger(export.drop("fee_btc"), *other_tables), raw.observations()
    )
    assert collect_records(without_fee_df) == [
        make_payment("t", 0, "a", "b", 2.0, fee_btc=0.0)
    ]
    with pytest.raises(MissingInputError, match="btc_transacted_mean"):
        ingest.payments(
            Ledger(export.drop("total_btc_transacted"), *other_tables),
            raw.observations(),
        )


def test_stored_payments_are_sorted_by_timestamp(spark, dirty, tmp_path):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        queries.ingest_transactions(spark, dirty, tmp_path)
    files = sorted(Path(tmp_path, "payments").glob("*.parquet"))
    timestamps = [
        ts for file in files for ts in pq.read_table(file)["timestamp"].to_pylist()
    ]
    assert len(files) > 1 and timestamps == sorted(timestamps)


def test_export_file_names_follow_timestamp_order(spark, dirty, tmp_path):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        exported_df = queries.export_time_ordered_payments(spark, dirty, tmp_path)
    files = sorted(Path(tmp_path, "export").glob("*.parquet"))
    sequence_numbers = [
        number
        for file in files
        for number in pq.read_table(file)["sequence_no"].to_pylist()
    ]
    assert len(files) > 1 and sequence_numbers == list(
        range(1, len(sequence_numbers) + 1)
    )
    assert_same_rows(exported_df, run_sql(ingest_sql.TIME_ORDERED_PAYMENTS, dirty))


def test_geolocation_uses_narrowest_matching_ip_range(spark, at_any_scale):
    ranges = [
        (5, -10, 2**40, "XW", "wide"),
        (4, 65530, 65540, "XA", "AS64500"),
        (3, 65530, 65540, None, "AS64500"),
        (9, 65536, 65536, "XA", "AS64500"),
        (1, 70000, 69000, "XS", "swapped"),
    ]
    expected = {
        "0.0.255.249": (5, False),
        "0.0.255.250": (3, False),
        "0.1.0.0": (9, True),
        "0.1.0.4": (3, False),
        "0.1.0.5": (5, False),
        "0.1.15.0": (5, False),
        "255.255.255.255": (5, False),
        **dict.fromkeys(
            [None, "", "0.01.0.0", "0.1.0.0 ", "0.1.0.256", "0.1.0", "2001:db8::1"],
            (None, None),
        ),
    }
    rows = [
        {"ord": i, "src_ip": ip, "country": "XA", "asn": "AS64500"}
        for i, ip in enumerate(expected)
    ] * 2
    observations = make_df(spark, RAW_TABLES["net_observations"].columns, rows)
    enriched_df = enrichment.geolocate_observations(
        observations, make_df(spark, RAW_TABLES["ip_ranges"].columns, ranges)
    )
    assert {
        ip: (row["range_id"], row["agrees"])
        for ip, row in index_by_key(enriched_df, "src_ip").items()
    } == expected


def test_rejected_rows_avoids_join_explosion_on_valid_duplicates(spark, tmp_path):
    """Joining all of these source rows would produce a trillion rows."""
    tables = make_raw_tables(
        [make_payment("sound", 0, "a", "b")] * 10_000
        + [make_payment("faulty", 0, "a", "b", tx_class=4)]
    )
    rejected_df = queries.rejected_rows(spark, write_raw(tmp_path, tables))
    assert rejected_df.select("txid", "errors").collect() == [("faulty", ["tx_class"])]
