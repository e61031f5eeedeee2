"""End-to-end pipeline test from raw tables to CSV output, with addresses that are CSV edge cases."""

import logging
import math

import pytest

from ledgerrisk import cli
from ledgerrisk.defaults import BlendWeights
from ledgerrisk.schemas import RISK
from tests.support import make_payment, make_raw_tables, write_raw

ADDRESSES = [
    "",
    " ",
    " padded ",
    '"',
    '""',
    'a,"b"',
    "back\\",
    "#hash",
    "two\nlines",
    "null",
    *"abcdefg",
]
EXPECTED_CHECK_LABELS = (
    "Sample payment",
    "Payments per class",
    "Missing values",
    "Feature ranges",
    "Wallets per label",
    "hit_rate",
)


def test_logs_first_failed_stage(spark, tmp_path, caplog):
    raw_dir = write_raw(tmp_path / "raw", make_raw_tables([]))
    assert (
        cli.main(["run", raw_dir, str(tmp_path / "out"), "--top", "5", "--seed", "7"])
        == 1
    )
    assert "stage 'ingest' failed" in caplog.text and not (tmp_path / "out").exists()
