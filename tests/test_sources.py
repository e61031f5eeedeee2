import csv
import math
import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from ledgerrisk.errors import ConfigurationError, MissingInputError, MissingOutputError
from ledgerrisk.plans.load import load_exports, record_report
from ledgerrisk.plans.prepare import ingest
from ledgerrisk.schemas import RAW_TABLES
from ledgerrisk.sources import scratch
from ledgerrisk.sources.batch_table import BatchTable
from ledgerrisk.sources.csv_files import read_csv, read_numbered_csv, write_csv
from ledgerrisk.sources.csv_records import csv_records
from ledgerrisk.sources.files import exists, paths_overlap
from ledgerrisk.sources.ledger import RawFolder
from ledgerrisk.sources.outputs import OutputFolder
from tests.support import (
    START,
    index_by_key,
    make_df,
    make_payment,
    make_payments_df,
    collect_records,
    settings,
    stage_figures,
)

# Synthetic strings that cover CSV edge cases such as quoting, escaping, whitespace and encoding.
EDGE_CASE_STRINGS = [
    "",
    " ",
    "NA",
    "007",
    " padded ",
    "#x",
    "é€😀",
    "a,b",
    "a\nb",
    "a\r\nb",
    "a\r",
    "\n",
]
EDGE_CASE_STRINGS += ['"', '""', 'say "hi"', '"hi" there', '",', "back\\", '\\"']


def write_files(folder: Path, contents: dict[str, str]) -> str:
    for name, text in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def test_csv_round_trip_preserves_strings_timestamps_doubles_and_arrays(
    spark, tmp_path
):
    schema = {
        "text": "string",
        "time": "timestamp",
        "number": "double",
        "names": "array<string>",
    }
    rows = [
        (text, START.replace(microsecond=i), math.pi * 10.0**-i, [text])
        for i, text in enumerate(EDGE_CASE_STRINGS)
    ]
    source_df = make_df(spark, schema, [*rows, (None, None, None, None)])
    with settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        write_csv(source_df, str(tmp_path / "out"))
    assert index_by_key(
        read_csv(spark, str(tmp_path / "out"), schema), "text"
    ) == index_by_key(source_df, "text")


def test_csv_files_are_read_in_name_order_with_per_file_headers(spark, tmp_path):
    files = {
        "addr_tx/b.csv": 'extra,TXID,input_address\r\nx,t3,"two\nlines"\r\nx,t4,\r\n'
        + "x,t5,last\r\n" * 50,
        "addr_tx/a b.csv": "\N{BYTE ORDER MARK}input_address,txid\n007,t1\n",
        "addr_tx/a!.csv": "input_address,txid\nNA,t2",
        "addr_tx/c.csv": "txid,input_address\n",
    }
    rows = (
        RawFolder(spark, write_files(tmp_path, files))
        .table("addr_tx")
        .orderBy("ord")
        .collect()
    )
    expected = [("t1", "007"), ("t2", "NA"), ("t3", "two\nlines"), ("t4", None)] + [
        ("t5", "last")
    ] * 50
    assert [(row.txid, row.input_address) for row in rows] == expected
    assert len({row.ord for row in rows}) == len(rows)


def test_large_csv_is_partitioned_and_preserves_row_order(spark, tmp_path):
    single_line = [text for text in EDGE_CASE_STRINGS if not set(text) & set("\r\n")]
    rows = [(f"t{i}", single_line[i % len(single_line)]) for i in range(3000)]
    (tmp_path / "addr_tx").mkdir()
    for name, file_rows in {
        "1.csv": rows[:2500],
        "2.csv": rows[2500:2510],
        "3.csv": rows[2510:],
    }.items():
        with open(
            tmp_path / "addr_tx" / name, "w", encoding="utf-8", newline=""
        ) as file:
            csv.writer(file).writerows([("txid", "input_address"), *file_rows])
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 3000,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        df = RawFolder(spark, str(tmp_path)).table("addr_tx")
        assert df.rdd.getNumPartitions() > 10
        assert [row[1:] for row in sorted(df.collect())] == [
            (txid, text or None) for txid, text in rows
        ]


@pytest.mark.parametrize("split_bytes, line_end", [(997, "\r\n"), (4001, "\n")])
def test_multiline_csv_is_read_in_parallel_and_preserves_row_order(
    spark, tmp_path, monkeypatch, split_bytes, line_end
):
    """One quoted value resembles thousands of records and spans entire splits; others contain arbitrary line breaks."""
    monkeypatch.setattr("ledgerrisk.sources.csv_records._CHUNK_BYTES", 300)
    rng = random.Random(3)
    rows = [
        (f"t{i}", "".join(rng.choices(EDGE_CASE_STRINGS, k=i % 4))) for i in range(1500)
    ]
    rows.insert(700, ("long", "t0,forged\n\n" * 1000))
    with open(tmp_path / "addr_tx.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [("txid", "input_address"), *rows]
        )
    with settings(
        spark, {"spark.sql.files.maxPartitionBytes": split_bytes}
    ), stage_figures(spark, "numTasks") as task_counts:
        numbered_df = read_numbered_csv(
            spark, str(tmp_path / "addr_tx.csv"), RAW_TABLES["addr_tx"]
        )
        raw_df = RawFolder(spark, str(tmp_path)).table("addr_tx")
    expected = [(txid, text or None) for txid, text in rows]
    assert task_counts[0] >= 8 and sorted(numbered_df.collect()) == [
        (n, *row) for n, row in enumerate(expected, start=1)
    ]
    assert [row[1:] for row in sorted(raw_df.collect())] == expected


def test_malformed_quotes_and_blank_lines_do_not_corrupt_other_records(spark, tmp_path):
    expected = [
        "a,b",
        '5" disk,1',
        '"x\n""\n",2',
        '"said" so,"3\n"',
        '\\,"never\nclosed',
    ]
    path = write_files(
        tmp_path, {"odd.csv": "\N{BYTE ORDER MARK}\n" + "\r\n\n".join(expected)}
    )
    for split_bytes in (7, 1000):
        with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
            records_df = csv_records(spark, path)
        assert sorted(records_df.select("record_no", "record").collect()) == list(
            enumerate(expected)
        )


def test_loaded_exports_are_typed_ordered_and_readable_as_raw_folder(spark, tmp_path):
    exports = {
        "txs_features.csv": 'anon_feat_7,memo,total_btc_transacted,txId\n0.1,"a\nb",NaN,t\nNaN,,1e-7,""\n',
        "wallets.csv": "address,class,btc_transacted_mean,memo\nw,1,0.30000000000000004, x \nw,2,,\n",
    }
    raw = RawFolder(spark, write_files(tmp_path / "raw", exports))
    loaded = load_exports(raw, str(tmp_path / "loaded"))
    assert dict(loaded["txs_features"].dtypes)["anon_feat_7"] == "double"
    assert sorted(record_report(loaded, "memo").collect()) == [
        ("txs_features", 1, "t", None, "a\nb", 1),
        ("txs_features", 2, None, 1e-7, None, 3),
        ("wallets", 1, "w", 0.1 + 0.2, " x ", 0),
        ("wallets", 2, "w", None, None, 2),
    ]
    assert sorted(
        RawFolder(spark, str(tmp_path / "loaded")).label_directory().collect()
    ) == [(1, "w", 1), (2, "w", 2)]
    assert {
        file.name: file.read_text() for file in (tmp_path / "raw").iterdir()
    } == exports
    with pytest.raises(MissingInputError, match="exactly one CSV file"):
        read_numbered_csv(spark, raw.path, RAW_TABLES["wallets"])


def test_csv_ingest_accepts_common_format_variants_and_rejects_unparseable_amounts(
    spark, tmp_path
):
    observation = "2026-01-01T00:00:00,ip-a,ip-b,40000,8333.0,XA,AS64500"
    files = {
        "txs_features.csv": "txId,Time step,total_btc_transacted,fee_btc\n1,3,abc,0\n1,3,2.5,0\n1,3,9,0\n",
        "txs_classes.csv": "txId,class\n1,1.5\n1,unknown\n1,2.0\n",
        "inputs.csv": "input_address,txId\na,1\nz,1\n",
        "tx_addr.csv": "txId,output_address\n1,b\n",
        "net_observations.csv": f"txId,timestamp,src_ip,dst_ip,src_port,dst_port,country,asn\n1,{observation}\n",
    }
    raw = RawFolder(
        spark, write_files(tmp_path, files), {"addr_tx": str(tmp_path / "inputs.csv")}
    )
    result = ingest(raw, OutputFolder(spark, str(tmp_path / "out")), as_csv=True)
    assert collect_records(result.payments) == [
        make_payment("1", 0, "a", "b", 2.5, tx_class=2)
    ]
    assert result.first_errors == [
        "amount_btc,tx_class",
        "amount_btc,tx_class",
        "amount_btc",
    ]


def test_errors_report_missing_table_and_column_names(spark, tmp_path):
    raw = RawFolder(
        spark,
        write_files(
            tmp_path,
            {"tx_addr/a.csv": "txid,output_address\n", "tx_addr/b.csv": "txid\n"},
        ),
    )
    with pytest.raises(MissingInputError, match="table addr_tx not found"):
        raw.table("addr_tx")
    with pytest.raises(
        MissingInputError, match="b.csv lacks the required column.* output_address"
    ):
        raw.table("tx_addr")


@pytest.mark.parametrize(
    "files", [{}, {"wallets.csv": "address\na\n"}, {"wallets.csv": "class\n1\n"}]
)
def test_missing_or_invalid_label_table_is_treated_as_empty(spark, tmp_path, files):
    labels_df = RawFolder(spark, write_files(tmp_path, files)).label_directory()
    assert (
        labels_df.columns == ["ord", "address", "wallet_class"] and labels_df.isEmpty()
    )


def test_rejects_output_paths_overlapping_raw_tables(spark, tmp_path):
    raw = RawFolder(
        spark, write_files(tmp_path / "raw", {"wallets/a.csv": "address\n"})
    )
    raw.protect_from(str(tmp_path / "raw" / "wallets-sample"))
    for overlapping_path in (
        tmp_path,
        tmp_path / "raw" / "wallets",
        f"file:{tmp_path}/x/../raw/wallets/out",
    ):
        with pytest.raises(ConfigurationError):
            raw.protect_from(str(overlapping_path))


def test_table_without_success_marker_is_treated_as_missing(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    output.write("payments", make_payments_df(spark, [make_payment("t", 0, "a", "b")]))
    (tmp_path / "payments" / "_SUCCESS").unlink()
    assert output.read_optional("payments").isEmpty()
    with pytest.raises(MissingOutputError, match="payments, risk"):
        output.require("payments", "risk")


def test_staged_tables_remain_in_checkpoint_dir_until_scope_exit(spark):
    unscoped_df = scratch.stage(spark.range(3))
    with scratch.scratch_scope(spark):
        released_df, count = scratch.stage_with_count(spark.range(0))
        paths = [
            df.inputFiles()[0]
            for df in (unscoped_df, released_df, scratch.stage(spark.range(2)))
        ]
        scratch.release_staged(released_df, unscoped_df.select("id"))
        assert count == 0 and [exists(spark, path) for path in paths] == [
            True,
            False,
            True,
        ]
    assert [exists(spark, path) for path in paths] == [True, False, False]
    assert all(
        paths_overlap(spark, path, scratch.get_checkpoint_dir(spark)) for path in paths
    )


def test_uses_configured_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: "hdfs:///shared/app-1"
    )
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert scratch.new_checkpoint_path(session, "stage").startswith("hdfs:///shared/")


def test_local_session_falls_back_to_temp_checkpoint_dir():
    dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: dirs[-1],
        setCheckpointDir=dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert Path(scratch.get_checkpoint_dir(session)).is_dir()
    assert [scratch.get_checkpoint_dir(session)] == dirs[1:]


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_batch_table_upserts_deletes_replays_and_snapshots(spark, tmp_path):
    schema = {"key": "string", "value": "int"}
    table = BatchTable(
        spark, str(tmp_path / "table"), schema, ("key",), batches_per_snapshot=2
    )
    assert table.read().isEmpty() and table.last_batch() is None
    expected = {}
    for batch_id, changes in enumerate(
        [{"a": 1, "b": 1}, {"a": 2}, {"b": None}, {}, {"b": 5, "c": 5}, {"a": None}]
    ):
        for _attempt in range(2):
            table.upsert(
                batch_id,
                make_df(spark, schema, changes.items()),
                deleted="value IS NULL",
            )
        assert index_by_key(table.read(before=batch_id), "key", "value") == expected
        expected = {key: value for key, value in (expected | changes).items() if value}
    assert index_by_key(table.read(), "key", "value") == expected
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3
    with pytest.raises(ConfigurationError, match="later batches"):
        table.upsert(0, make_df(spark, schema, []))


def test_batch_table_deletes_only_its_own_superseded_dirs(spark, tmp_path):
    schema = {"key": "string", "value": "int"}
    earlier_run, table = (
        BatchTable(spark, str(tmp_path), schema, ("key",), batches_per_snapshot=2)
        for _ in range(2)
    )
    for batch_id in range(8):
        (table if batch_id else earlier_run).upsert(
            batch_id, make_df(spark, schema, [(f"k{batch_id}", batch_id)])
        )
    retained_dirs = {
        (prefix, int(number))
        for prefix, number in (path.name.split("-") for path in tmp_path.iterdir())
    }
    assert retained_dirs == {
        ("batch", 0),
        ("snapshot", 5),
        ("batch", 5),
        ("batch", 6),
        ("snapshot", 7),
        ("batch", 7),
    }
    assert table.read().count() == 8
