"""Find each sender's busiest sliding window (one day by default).

For most wallets, sends are sorted once and a window's count is the difference of two running counts.

To avoid sorting a hot wallet in one task, its sends are bucketed into time slots, a fixed number per window.
The window starting at a send covers the whole slots from that send's slot onwards, minus the earlier sends in
the starting slot, plus the sends in the ending slot up to the same offset. These two corrections need only
two slots per task, and the whole slots need one row each, regardless of the number of payments.
"""

from pyspark.sql import DataFrame

from ledgerrisk.defaults import BURST_WINDOW_SECONDS
from ledgerrisk.functions.numbers import round_fraction
from ledgerrisk.functions.sql import exprs
from ledgerrisk.operators.skew import HotKeys, hot_keys

SLOTS_PER_WINDOW = 100

# A single send does not count as a burst.
BURST_RATIO = f"if(sends = 1, 0D, {round_fraction('busiest_sends', 'sends', decimals=4)}) AS burst_ratio"


def burst_ratios(
    payments: DataFrame, window_seconds: int = BURST_WINDOW_SECONDS
) -> DataFrame:
    """Return each sender's busiest window and the fraction of its sends that fall in it."""
    return busiest_windows(
        payments, hot_keys(payments, "src_wallet"), window_seconds
    ).selectExpr("*", BURST_RATIO)


def busiest_windows(
    payments: DataFrame, hot_senders: HotKeys, window_seconds: int
) -> DataFrame:
    """Return each sender's total sends, peak window count and earliest peak start. Window bounds are inclusive."""
    window_micros = window_seconds * 1_000_000
    sends = payments.selectExpr(
        "src_wallet AS wallet", "unix_micros(timestamp) AS instant"
    )
    if not hot_senders:
        return _select_busiest_window(_windows_by_wallet(sends, window_micros))
    marked = hot_senders.marked(sends, "wallet", "slices")
    regular_sends = marked.filter("slices = 1")
    hot_sends = marked.filter("slices > 1")
    return _select_busiest_window(
        _windows_by_wallet(regular_sends, window_micros)
    ).union(_select_busiest_window(_windows_by_slot(hot_sends, window_micros)))


def _select_busiest_window(windows: DataFrame) -> DataFrame:
    """Select each wallet's busiest window. Each candidate starts at ``instant`` and adds ``sends`` to the wallet's total."""
    busiest = windows.groupBy("wallet").agg(
        *exprs("sum(sends) AS sends", "min(struct(-inside AS lack, instant)) AS best")
    )
    return busiest.selectExpr(
        "wallet",
        "sends",
        "-best.lack AS busiest_sends",
        "timestamp_micros(best.instant) AS busiest_start",
    )


def _windows_by_wallet(sends: DataFrame, window_micros: int) -> DataFrame:
    running_count = "count(*) OVER (PARTITION BY wallet ORDER BY instant RANGE BETWEEN UNBOUNDED PRECEDING AND {})"
    window_count_expr = f"{running_count.format(f'{window_micros}L FOLLOWING')} - {running_count.format('1 PRECEDING')} AS inside"
    return sends.selectExpr("*", "1L AS sends", window_count_expr)


def _windows_by_slot(sends: DataFrame, window_micros: int) -> DataFrame:
    """Return the busiest window starting in each time slot."""
    slot_micros = window_micros // SLOTS_PER_WINDOW
    counts_by_timestamp = sends.groupBy("wallet", "instant").agg(
        *exprs(
            "count(*) AS sends",
            f"pmod(instant, {slot_micros}) AS offset",
            f"(instant - offset) DIV {slot_micros} AS own_slot",
        )
    )
    boundary_events = counts_by_timestamp.selectExpr(
        "*",
        f"stack(2, own_slot, true, own_slot - {SLOTS_PER_WINDOW}, false) AS (slot, opens)",
    )
    with_corrections = boundary_events.selectExpr(
        "*",
        """coalesce(sum(if(opens, -sends, sends)) OVER (
               PARTITION BY wallet, slot ORDER BY offset, opens
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS correction""",
    )
    slots = (
        with_corrections.filter("opens")
        .groupBy("wallet", "slot")
        .agg(
            *exprs(
                "sum(sends) AS sends",
                "min(struct(-correction AS lack, instant)) AS best",
            )
        )
    )
    return slots.selectExpr(
        "wallet",
        "best.instant",
        "sends",
        f"""sum(sends) OVER (PARTITION BY wallet ORDER BY slot
                RANGE BETWEEN CURRENT ROW AND {SLOTS_PER_WINDOW - 1} FOLLOWING) - best.lack AS inside""",
    )
