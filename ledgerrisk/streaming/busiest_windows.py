"""Track each sender's busiest sliding window over an out-of-order payment stream, using only keyed state.

Time is divided into slots, a fixed number per window. A window starting at a payment fully covers the slots between
its first and last slot, and partially covers those two, its *edges*. Three aggregations are chained:

1. Per wallet and slot: collect the payments in both edge slots and find the maximum edge count.
2. Per wallet and *period* (one window long): collect the slot summaries for that period and the next.
3. Per wallet: keep the busiest window so far. Counts never decrease, so no earlier result has to be retracted.

A payment therefore updates only a few keys however late it arrives, and a hot wallet is spread over one key per slot.
"""

from pyspark.sql import DataFrame

from ledgerrisk.functions.sql import exprs
from ledgerrisk.operators.bursts import SLOTS_PER_WINDOW
from ledgerrisk.schemas import Columns

BUSIEST_WINDOW: Columns = {
    "sends": "bigint",
    "busiest_sends": "bigint",
    "busiest_start": "timestamp",
}

_NOW_EXPR = "current_timestamp() AS now"


def running_busiest_windows(payments_df: DataFrame, window_seconds: int) -> DataFrame:
    """Emit the ``BUSIEST_WINDOW`` columns for each sending ``wallet`` in a batch. Payments must be deduplicated."""
    periods_df = _aggregate_periods(
        _aggregate_slots(payments_df, window_seconds * 1_000_000 // SLOTS_PER_WINDOW)
    )
    return (
        periods_df.groupBy("wallet")
        .agg(*exprs("sum(fresh) AS sends", "min(best) AS best"))
        .selectExpr(
            "wallet",
            "sends",
            "-best.lack AS busiest_sends",
            "timestamp_micros(best.start) AS busiest_start",
        )
    )


def _aggregate_slots(payments_df: DataFrame, slot_micros: int) -> DataFrame:
    """Compute each updated slot's total (``sends``), new (``fresh``) and peak ``edges`` counts, and the peak ``start``.

    Each payment emits an odd marker in its own slot, and an even marker in the slot one window earlier.
    """
    slotted_df = payments_df.selectExpr(
        "src_wallet AS wallet",
        f"pmod(unix_micros(timestamp), {slot_micros}) AS offset",
        f"(unix_micros(timestamp) - offset) DIV {slot_micros} AS own_slot",
    )
    markers_expr = f"stack(2, own_slot, 2 * offset + 1, own_slot - {SLOTS_PER_WINDOW}, 2 * offset) AS (slot, mark)"
    slots_df = (
        slotted_df.selectExpr("wallet", _NOW_EXPR, markers_expr)
        .groupBy("wallet", "slot")
        .agg(
            *exprs(
                "sort_array(collect_list(mark)) AS marks",
                "collect_list(if(mark % 2 = 1, now, NULL)) AS arrivals",
            )
        )
    )
    # As the window slides through its slot, a payment enters at each even marker and leaves after each odd marker.
    max_gain_expr = """aggregate(marks, struct(0L AS gain, -1L AS best, 0L AS offset), (so_far, mark) -> struct(
                     so_far.gain + 1 - 2 * (mark % 2) AS gain,
                     if(mark % 2 = 1, greatest(so_far.best, so_far.gain), so_far.best) AS best,
                     if(mark % 2 = 1 AND so_far.gain > so_far.best, mark DIV 2, so_far.offset) AS offset))"""
    return (
        slots_df.filter("size(arrivals) > 0")
        .selectExpr("*", _NOW_EXPR, f"inline(array({max_gain_expr}))")
        .selectExpr(
            "wallet",
            "slot",
            "size(arrivals) AS sends",
            "size(arrivals) - size(array_remove(arrivals, now)) AS fresh",
            "size(arrivals) + best AS edges",
            f"slot * {slot_micros} + offset AS start",
            "now AS arrived",
        )
    )


def _aggregate_periods(slots_df: DataFrame) -> DataFrame:
    """Compute each updated period's new payment count (``fresh``) and busiest window (``best``) from slot summaries."""
    period_expr = f"(slot - pmod(slot, {SLOTS_PER_WINDOW})) DIV {SLOTS_PER_WINDOW}"
    period_slots_df = slots_df.selectExpr(
        "*",
        f"stack(2, {period_expr}, fresh, {period_expr} - 1, 0) AS (period, counted)",
    )
    # This sort order puts each slot's latest summary last.
    versions_expr = "sort_array(collect_list(struct(slot, sends, edges, -start AS earliness, counted, arrived))) AS versions"
    periods_df = (
        period_slots_df.groupBy("wallet", "period")
        .agg(*exprs(versions_expr))
        .selectExpr(
            "*",
            _NOW_EXPR,
            "filter(versions, (v, n) -> v.slot IS DISTINCT FROM get(versions, n + 1).slot) AS slots",
        )
    )
    interior_count_expr = (
        f"if(other.slot - s.slot BETWEEN 1 AND {SLOTS_PER_WINDOW - 1}, other.sends, 0)"
    )
    window_count_expr = (
        f"aggregate(slots, s.edges, (total, other) -> total + {interior_count_expr})"
    )
    return periods_df.selectExpr(
        "wallet",
        "aggregate(versions, 0L, (total, v) -> total + if(v.arrived = now, v.counted, 0)) AS fresh",
        f"array_min(transform(slots, s -> struct(-{window_count_expr} AS lack, -s.earliness AS start))) AS best",
    )
