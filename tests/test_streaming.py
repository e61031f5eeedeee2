"""Streaming results must match batch results despite late data, failures and restarts."""

import random
from collections import defaultdict
from functools import partial
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from ledgerrisk.queries import features_sql, ingest_sql
from ledgerrisk.schemas import RAW_TABLES
from ledgerrisk.sources.ledger import RawFolder
from ledgerrisk.streaming.alerts import IllicitIpAlerts
from ledgerrisk.streaming.base import read_observation_stream
from ledgerrisk.streaming.features import ActivityStream, BurstStream, NetworkStream
from ledgerrisk.streaming.feed import FeedHealth, PaymentStream
from tests.support import (
    READ_METRICS_SETTINGS,
    make_arrow_table,
    assert_same_rows,
    index_by_key,
    bytes_read,
    make_dirty_tables,
    make_payment,
    random_payments,
    make_raw_tables,
    collect_records,
    run_sql,
    settings,
    shuffled_rows,
    stopped_before_writing,
    stored_bytes,
    write_raw,
)

TABLES = make_dirty_tables(17, random_payments(17, 400, wallets=40, ips=6, hours=200))
FEED = sorted(TABLES["net_observations"], key=lambda row: row["ord"])
# The second batch overlaps the first, and the third contains only duplicates.
BATCHES = [FEED[:200], FEED[180:350], FEED[:5], FEED[350:]]


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    delivered_tables = TABLES | {
        "net_observations": [row for batch in BATCHES for row in batch]
    }
    return RawFolder(spark, write_raw(tmp_path_factory.mktemp("raw"), delivered_tables))


def write_landing_file(landing_dir, file_id, rows):
    """Write a Parquet file to the landing directory atomically, as the file source requires."""
    landing_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(RAW_TABLES["net_observations"].columns, rows),
        landing_dir / "_arriving",
    )
    (landing_dir / "_arriving").rename(landing_dir / f"{file_id}.parquet")


def feed(job_factory, landing_dir, last_table, batches=BATCHES):
    """Process the batches in order and return the job. Fail before the second batch's last write, then restart."""
    job = job_factory()
    for batch_id, rows in enumerate(batches):
        write_landing_file(landing_dir, batch_id, rows)
        if batch_id == 1:
            with stopped_before_writing(last_table):
                job.catch_up(read_observation_stream(job.spark, landing_dir))
            job = job_factory()
        else:
            job.catch_up(
                read_observation_stream(job.spark, landing_dir, files_per_batch=1)
            )
    return job


def test_payment_stream_handles_out_of_order_batches(raw, tmp_path):
    job = feed(
        partial(PaymentStream, raw.ledger(), tmp_path / "job"),
        tmp_path / "landing",
        "payments",
        BATCHES[::-1],
    )
    assert_same_rows(job.read(), run_sql(ingest_sql.PAYMENTS, raw.path))
    observations = run_sql(ingest_sql.PARSED_OBSERVATIONS, raw.path)
    invalid_ords = [
        row["ord"] for row in observations if not row["is_valid"] or row["txid"] is None
    ]
    assert sorted(
        row.ord for row in job.quarantined().filter("size(errors) > 0").collect()
    ) == sorted(invalid_ords)


@pytest.mark.parametrize(
    "job_type, last_table, statement",
    [
        (ActivityStream, "wallets", features_sql.WALLET_ACTIVITY),
        (BurstStream, "senders", features_sql.BURST_RATIOS),
        (NetworkStream, "senders", features_sql.SENDER_ORIGINS),
    ],
    ids=["activity", "bursts", "network"],
)
def test_streaming_features_match_batch_results(
    raw, tmp_path, at_scale, job_type, last_table, statement
):
    job = feed(
        partial(job_type, raw.ledger(), tmp_path / "job"),
        tmp_path / "landing",
        last_table,
    )
    assert_same_rows(job.read(), run_sql(statement, raw.path))


@pytest.mark.parametrize("job_type", [ActivityStream, BurstStream, NetworkStream])
def test_small_batch_reads_and_shuffles_stay_bounded_as_history_grows_tenfold(
    spark, tmp_path, job_type
):
    tables = make_raw_tables(
        [
            make_payment(f"t{i}", 3600 * i, f"from{i % 499}", f"to{i}")
            for i in range(5000)
        ]
    )
    job = job_type(
        RawFolder(spark, write_raw(tmp_path / "raw", tables)).ledger(), tmp_path / "job"
    )
    landing_dir = tmp_path / "landing"
    batch_metrics = []
    landing_dir.mkdir()
    with settings(spark, READ_METRICS_SETTINGS):
        [query] = job.start(read_observation_stream(spark, landing_dir))
    try:
        for start, end in pairwise([0, 490, 500, 4990, 5000]):
            with bytes_read(spark) as input_bytes, shuffled_rows(
                spark
            ) as shuffle_counts:
                write_landing_file(
                    landing_dir, start, tables["net_observations"][start:end]
                )
                while (
                    sum(progress.numInputRows for progress in query.recentProgress)
                    < 5000 + end
                ):
                    query.processAllAvailable()
            batch_metrics.append((sum(input_bytes), max(shuffle_counts)))
    finally:
        query.stop()
    _, (baseline_bytes, _), _, (final_bytes, final_shuffle_rows) = batch_metrics
    assert (
        0
        < final_bytes
        < 1.2 * baseline_bytes
        < stored_bytes(tmp_path / "job" / "ledger") / 2
    )
    assert 0 < final_shuffle_rows < 200


def test_burst_windows_include_late_events_on_the_boundary(spark, tmp_path):
    rng = random.Random(19)
    offsets_by_wallet = {
        "closed": [86400, 0],
        "just missed": [86400.000001, 0],
        "filled in later": [100, 86000, 500_000, 500_001, 500_002, 40_000, 50_000],
        "on slot borders": [864 * rng.randrange(400) for _ in range(150)],
        "before 1970": [-1_767_225_600 + rng.uniform(-2e5, 2e5) for _ in range(60)],
    }
    events = sorted(
        (i / len(offsets), wallet, offset)
        for wallet, offsets in offsets_by_wallet.items()
        for i, offset in enumerate(offsets)
    )
    tables = make_raw_tables(
        [
            make_payment(f"t{i}", offset, wallet, "x")
            for i, (_, wallet, offset) in enumerate(events)
        ]
    )
    raw = RawFolder(spark, write_raw(tmp_path / "raw", tables))
    for start in range(0, len(events), 75):
        write_landing_file(
            tmp_path / "landing", start, tables["net_observations"][start : start + 75]
        )
    job = BurstStream(raw.ledger(), tmp_path / "job")
    job.catch_up(
        read_observation_stream(spark, tmp_path / "landing", files_per_batch=1)
    )
    assert_same_rows(job.read(), run_sql(features_sql.BURST_RATIOS, raw.path))


def test_running_job_can_be_read_between_batches(spark, raw, tmp_path):
    job = ActivityStream(raw.ledger(), tmp_path / "job")
    landing_dir = tmp_path / "landing"
    write_landing_file(landing_dir, 0, FEED[:300])
    [query] = job.start(
        read_observation_stream(spark, landing_dir), processingTime="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        first_batch_path = write_raw(
            tmp_path / "so_far", TABLES | {"net_observations": FEED[:300]}
        )
        assert_same_rows(
            job.read(), run_sql(features_sql.WALLET_ACTIVITY, first_batch_path)
        )
        write_landing_file(landing_dir, 1, FEED[300:])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.read(), run_sql(features_sql.WALLET_ACTIVITY, raw.path))


def test_alerts_follow_arrival_order(raw, tmp_path):
    ord_by_txid = index_by_key(
        run_sql(ingest_sql.DEDUPLICATED_OBSERVATIONS, raw.path), "txid", "ord"
    )
    wallet_labels = {
        address: label for _, address, label, _ in reversed(TABLES["wallets"])
    }
    illicit_wallets_by_ip = defaultdict(set)
    expected = []
    for row in sorted(
        collect_records(run_sql(ingest_sql.PAYMENTS, raw.path)),
        key=lambda row: ord_by_txid[row["txid"]],
    ):
        if other_illicit_wallets := illicit_wallets_by_ip[row["src_ip"]] - {
            row["src_wallet"]
        }:
            payment_fields = {
                name: row[name] for name in ("timestamp", "src_wallet", "src_ip")
            }
            observation_fields = {
                "txid": row["txid"],
                "observation_ord": ord_by_txid[row["txid"]],
            }
            expected.append(
                observation_fields
                | payment_fields
                | {"illicit_wallets": len(other_illicit_wallets)}
            )
        if wallet_labels.get(row["src_wallet"]) == 1:
            illicit_wallets_by_ip[row["src_ip"]].add(row["src_wallet"])
    job_factory = partial(
        IllicitIpAlerts, raw.ledger(), raw.label_directory(), tmp_path / "job"
    )
    assert max(row["illicit_wallets"] for row in expected) > 1
    assert_same_rows(
        feed(job_factory, tmp_path / "landing", "tainted_ips").read(), expected
    )


def test_feed_health_reports_total_and_distinct_counts(spark, raw, tmp_path):
    rows_by_day = defaultdict(list)
    for row in run_sql(ingest_sql.PARSED_OBSERVATIONS, raw.path):
        rows_by_day[row["observed_at"][:10] if row["seen_at"] else "unknown"].append(
            row
        )
    expected = [
        {
            "day": day,
            "delivered_rows": len(rows),
            "observations": len({row["ord"] for row in rows}),
            "invalid_observations": len(
                {row["ord"] for row in rows if not row["is_valid"]}
            ),
            "transactions": len(
                {row["txid"] for row in rows if row["is_valid"]} - {None}
            ),
        }
        for day, rows in rows_by_day.items()
    ]
    assert_same_rows(
        feed(
            partial(FeedHealth, spark, tmp_path / "job"), tmp_path / "landing", "days"
        ).read(),
        expected,
    )
