"""Test data builders and assertion helpers. All addresses, IPs and transactions are synthetic."""

import math
import random
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerrisk.schemas import PAYMENTS, RAW_TABLES, to_ddl
from ledgerrisk.sources.batch_table import BatchTable

START = datetime(2026, 1, 1, tzinfo=UTC)
# Disable vectored I/O because Spark's input metrics miss bytes that Parquet reads in the background.
READ_METRICS_SETTINGS = {"parquet.hadoop.vectored.io.enabled": False}


@contextmanager
def settings(spark, overrides):
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def stage_figures(spark, metric_name: str):
    """Yield a list that is populated on exit with the given metric for each stage run in the block, on any thread."""
    sc, metrics = spark.sparkContext._jsc.sc(), []
    first_stage_id = sc.dagScheduler().nextStageId()
    yield metrics
    sc.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, sc.dagScheduler().nextStageId()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            metrics.append(
                getattr(sc.statusStore().lastStageAttempt(stage_id), metric_name)()
            )


def shuffled_rows(spark):
    return stage_figures(spark, "shuffleWriteRecords")


@contextmanager
def bytes_read(spark):
    with settings(spark, READ_METRICS_SETTINGS), stage_figures(
        spark, "inputBytes"
    ) as input_bytes:
        yield input_bytes


def uncompressed_shuffle_bytes(collected_df) -> int:
    """Return the total uncompressed shuffle size in bytes. The DataFrame must already have been collected."""
    total = 0
    nodes = [collected_df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("dataSize").value()
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += map(node.children().apply, range(node.children().size()))
    return total


def stored_bytes(data_dir: Path) -> int:
    return sum(file.stat().st_size for file in data_dir.rglob("*.parquet"))


@contextmanager
def stopped_before_writing(table_name: str):
    """Inject a failure just before the upsert into the named batch table, and assert that the block raises it."""
    original_upsert = BatchTable.upsert

    def failing_upsert(self, *args):
        if self.path.endswith(f"/{table_name}"):
            raise RuntimeError("stopped by the test")
        original_upsert(self, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(BatchTable, "upsert", failing_upsert)
        yield


def make_arrow_table(schema, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts. ``schema`` is a DDL string or a dict of column types."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema if isinstance(schema, str) else to_ddl(schema))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_payment(txid, seconds, src, dst, amount=1.0, **overrides) -> dict:
    """Build a payment timestamped ``seconds`` after ``START``. By default, each wallet has a unique IP."""
    return {
        "txid": txid,
        "timestamp": START + timedelta(seconds=seconds),
        "src_wallet": src,
        "dst_wallet": dst,
        "amount_btc": amount,
        "fee_btc": 0.0,
        "src_ip": f"ip-{src}",
        "dst_ip": f"ip-{dst}",
        "src_port": 40000,
        "dst_port": 8333,
        "country": "XA",
        "asn": "AS64500",
        "tx_class": 3,
    } | overrides


def make_payments_df(spark, payments) -> DataFrame:
    return make_df(spark, PAYMENTS, payments)


def random_payments(seed, count, wallets, ips=None, hours=100) -> list[dict]:
    """Generate payments with wallet and IP skew, tied timestamps, self-payments, null amounts and empty strings."""
    rng = random.Random(seed)
    addresses = ["hub", "", "Hub", " hub", "é,\"'"] + [
        f"w{i}" for i in range(wallets - 5)
    ]

    def choose_wallet():
        return "hub" if rng.random() < 0.2 else rng.choice(addresses)

    def choose_ip(wallet):
        if ips is None or rng.random() < 0.5:
            return f"ip-{wallet}"
        return "" if rng.random() < 0.2 else f"shared{rng.randrange(ips)}"

    payments = []
    for index in range(count):
        src, dst = choose_wallet(), choose_wallet()
        payments.append(
            make_payment(
                f"t{index}",
                3600 * rng.randrange(hours),
                src,
                dst,
                rng.choice([None, 0.0, 1.0, 1.0, 1.05, 1.1, 2.0, 4.0, 4.0, 8.0]),
                fee_btc=rng.choice([None, 0.25, 0.5]),
                src_ip=choose_ip(src),
                dst_ip=choose_ip(dst),
                country=rng.choice(["XA", "xa", "NA"]),
                asn=rng.choice(["AS64500", "64500", ""]),
                tx_class=rng.choice([1, 2, 2, 3]),
            )
        )
    return payments


def unrelated_payments(spark, count: int) -> DataFrame:
    """Generate one payment per second, with no wallets or IPs shared between payments."""
    unique_column_names = "txid", "src_wallet", "dst_wallet", "src_ip", "dst_ip"
    overrides = {
        name: F.md5(F.concat(F.lit(name), "id")) for name in unique_column_names
    }
    overrides["timestamp"] = F.timestamp_seconds(F.col("id") + int(START.timestamp()))
    columns = {
        name: F.lit(value) for name, value in make_payment("", 0, "", "").items()
    } | overrides
    return spark.range(count).withColumns(columns).drop("id")


def make_raw_tables(payments) -> dict[str, list[dict]]:
    """Build raw tables that produce exactly ``payments`` when ingested. ``ord`` values are 10, 20, 30 and so on."""
    rows = [
        row
        | {
            "ord": 10 * index,
            "total_btc_transacted": row["amount_btc"],
            "input_address": row["src_wallet"],
            "output_address": row["dst_wallet"],
            "observed_at": row["timestamp"].replace(tzinfo=None).isoformat(),
            "src_port": str(row["src_port"]),
            "dst_port": str(row["dst_port"]),
        }
        for index, row in enumerate(payments, start=1)
    ]
    table_names = (
        "txs_features",
        "txs_classes",
        "addr_tx",
        "tx_addr",
        "net_observations",
    )
    return {name: [dict(row) for row in rows] for name in table_names} | {"wallets": []}


def make_dirty_tables(seed, payments) -> dict[str, list[dict]]:
    """Return ``make_raw_tables`` output with deliberately missing, duplicate, conflicting and malformed rows."""
    rng = random.Random(seed)
    dirty_values = {
        "txid": [None, "t0", "unknown"],
        "total_btc_transacted": [None, math.nan, -1.0, 3.0],
        "fee_btc": [None, math.nan, -0.1],
        "tx_class": [None, 0, 4, 1],
        "input_address": [None, "other"],
        "output_address": [None, "other"],
        "observed_at": [None, "", "2026-02-30T00:00:00", "2026-03-01 12:00:00.5"],
        "src_ip": [None, "junk"],
        "src_port": [None, "80.5", "8333.0"],
        "asn": [None],
    }
    tables = make_raw_tables(payments)
    for name, rows in tables.items():
        fields = [field for field in dirty_values if field in RAW_TABLES[name].columns]
        rows += [dict(row) for row in rng.choices(rows, k=len(rows) // 2)]
        rng.shuffle(rows)
        del rows[: len(rows) // 20]
        for index, row in enumerate(rows):
            row["ord"] = 10 * index
            while rng.random() < 0.2:
                field = rng.choice(fields)
                row[field] = rng.choice(dirty_values[field])
        rng.shuffle(rows)
    tables["net_observations"] += tables["net_observations"][:10]
    addresses = sorted({row["src_wallet"] for row in payments})
    tables["wallets"] = [
        (
            index,
            rng.choice([None, *addresses]),
            rng.choice([None, 0, 1, 1, 2, 3]),
            rng.choice([None, math.nan, -1, 2]),
        )
        for index in range(len(addresses))
    ]
    tables["txs_features_anon"] = tables["txs_features"][::2]
    return tables


def write_raw(raw_dir: Path, tables) -> str:
    raw_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(RAW_TABLES[name].columns, rows),
            raw_dir / f"{name}.parquet",
        )
    return str(raw_dir)


def run_sql(statement: str, raw_dir) -> list[dict]:
    """Run a DuckDB SQL statement against the Parquet tables in ``raw_dir``."""
    connection = duckdb.connect()
    for table_path in Path(raw_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    result = connection.sql(str(statement))
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_records(rows) -> list[dict]:
    """Return rows as dicts, with timestamps normalized to UTC regardless of the system time zone."""
    rows = rows.toArrow().to_pylist() if isinstance(rows, DataFrame) else rows
    return [{name: _to_utc(value) for name, value in row.items()} for row in rows]


def _to_utc(value):
    if not isinstance(value, datetime):
        return value
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


def index_by_key(rows, key_column: str, value_column: str | None = None) -> dict:
    """Map each key to its row, or to the value of ``value_column`` if given. Keys must be unique."""
    rows = collect_records(rows)
    lookup = {
        row[key_column]: row[value_column] if value_column else row for row in rows
    }
    assert len(lookup) == len(rows), f"{key_column} repeats"
    return lookup


def assert_same_rows(actual, expected) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a tolerance of 1e-9."""

    def sort_key(row):
        non_float_values = [
            repr(value) for value in row.values() if not isinstance(value, float)
        ]
        return non_float_values, [
            f"{value:.6g}" for value in row.values() if isinstance(value, float)
        ]

    def values_match(a, b):
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
        return a == b

    actual = sorted(collect_records(actual), key=sort_key)
    expected = sorted(collect_records(expected), key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} != {list(expected_row)}"
        assert all(
            map(values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} rows"
