"""Propagate taint from known-illicit payments forward in time.

An illicit payment is fully tainted. Any other payment inherits the tainted fraction of all funds its sender
received strictly earlier. There is no limit on hops or elapsed time, and no minimum taint threshold.

Payments are partitioned by time into *slots* of bounded size, which also splits hot wallets. A single task
propagates taint across any number of hops within its slot. Spark then forwards each wallet's new taint to the
later slots in which it sends. Taint is additive, so each iteration propagates only the previous iteration's
delta, and the number of iterations is bounded by the number of cross-slot hops on a path.

Payments with the same timestamp cannot fund each other. Slots are therefore ordered by *period*, and a
timestamp that spans several slots gets its own period.
"""

import math
from collections import defaultdict
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerrisk.functions.sql import exprs, safe_divide, union_all
from ledgerrisk.operators.activity import payment_legs
from ledgerrisk.operators.ranking import with_rank
from ledgerrisk.operators.skew import skew_join
from ledgerrisk.schemas import ILLICIT
from ledgerrisk.session import SINGLE_TASK_ROWS
from ledgerrisk.sources.scratch import (
    estimate_size_bytes,
    stage,
    stage_bucketed,
    stage_with_count,
    stage_measured,
)

_TASK_KEYS = ["period", "slot"]
_STRICTLY_EARLIER_FRAME = "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_IS_ELIGIBLE_PAYMENT = "src_wallet != dst_wallet AND amount_btc > 0"
_TAINT_SCHEMA = pa.schema(
    {"wallet": pa.string(), "period": pa.int64(), "indirect_btc": pa.float64()}
)


def fund_exposure(payments: DataFrame) -> DataFrame:
    """Return each wallet's BTC received, tainted amounts and tainted fraction (``exposure``).

    ``payments`` should be a materialized table. ``direct_btc`` is received in illicit payments, and
    ``indirect_btc`` through other wallets. Spending does not reduce the received totals. Self-payments and
    payments without an amount contribute nothing, but their wallets still get a row, defaulting to zeros.
    """
    is_eligible_receipt = f"NOT sent AND {_IS_ELIGIBLE_PAYMENT}"
    receipts = payment_legs(payments).selectExpr(
        "wallet",
        f"if({is_eligible_receipt}, amount_btc, 0D) AS btc_received",
        f"if({is_eligible_receipt} AND tx_class = {ILLICIT}, amount_btc, 0D) AS direct_btc",
    )
    totals = (
        f"coalesce(sum({name}), 0D) AS {name}"
        for name in ("btc_received", "direct_btc", "indirect_btc")
    )
    wallets = (
        union_all([receipts, *_propagate_taint(payments)])
        .groupBy("wallet")
        .agg(*exprs(*totals))
    )
    return wallets.selectExpr(
        "*",
        f"least({safe_divide('direct_btc + indirect_btc', 'btc_received')}, 1D) AS exposure",
    )


def _propagate_taint(payments: DataFrame) -> list[DataFrame]:
    """Return one DataFrame per iteration, holding the taint it added per wallet and period."""
    flows, row_count = stage_with_count(
        payments.filter(_IS_ELIGIBLE_PAYMENT).selectExpr(
            "txid",
            "unix_micros(timestamp) AS time",
            "src_wallet",
            "dst_wallet",
            "amount_btc",
            "tx_class",
        )
    )
    stage_by_keys = partial(stage_bucketed, size_bytes=estimate_size_bytes(flows))
    candidates = stage_by_keys(
        _taint_candidates(_assign_time_slots(flows, row_count)), _TASK_KEYS
    )
    senders = stage_by_keys(
        candidates.selectExpr("src_wallet AS wallet", *_TASK_KEYS).distinct(),
        ["wallet"],
    )
    deltas = []
    active = candidates
    incoming_taint = senders.selectExpr("*", "0D AS indirect_btc").limit(0)
    while True:
        cogrouped = active.groupBy(*_TASK_KEYS).cogroup(
            incoming_taint.groupBy(*_TASK_KEYS)
        )
        deltas.append(
            stage(
                cogrouped.applyInArrow(
                    _propagate_taint_in_slot,
                    "wallet string, period bigint, indirect_btc double",
                )
            )
        )
        incoming_taint, slot_range = stage_measured(
            _handed_on(deltas[-1], senders), first="min(slot)", last="max(slot)"
        )
        if slot_range["first"] is None:
            return deltas
        # Direct taint propagates only in the first iteration. Later ones process only slots with incoming taint.
        in_range = candidates.filter(
            f"slot BETWEEN {slot_range['first']} AND {slot_range['last']}"
        )
        active = in_range.join(
            incoming_taint.select(*_TASK_KEYS).distinct(), _TASK_KEYS, "left_semi"
        )
        active = active.withColumn("direct_before", *exprs("0D"))


def _assign_time_slots(flows: DataFrame, row_count: int) -> DataFrame:
    """Add ``slot`` and ``period``, the sum of the first and last slots containing the payment's timestamp."""
    spark = flows.sparkSession
    slot_size = max(
        1,
        min(
            SINGLE_TASK_ROWS.get(spark),
            math.ceil(row_count / spark.sparkContext.defaultParallelism),
        ),
    )
    ranked = with_rank(flows, ["time", "txid"], "place")
    slotted = ranked.selectExpr(
        "* EXCEPT (place, txid)", f"(place - 1) DIV {slot_size} AS slot"
    )
    slot_bounds = slotted.groupBy("slot").agg(
        *exprs("array(min(time), max(time)) AS ends")
    )
    bounds_by_time = slot_bounds.selectExpr("slot", "explode(ends) AS time").groupBy(
        "time"
    )
    periods = stage(bounds_by_time.agg(*exprs("min(slot) + max(slot) AS period")))
    return skew_join(slotted, periods, "time", "left").withColumn(
        "period", *exprs("coalesce(period, 2 * slot)")
    )


def _taint_candidates(flows: DataFrame) -> DataFrame:
    """Return payments that can propagate taint, with the total and illicit BTC their sender received earlier."""
    amounts = {
        "btc": "if(sent, 0D, amount_btc)",
        "direct": f"if(NOT sent AND tx_class = {ILLICIT}, amount_btc, 0D)",
    }
    slot_window = (
        f"PARTITION BY wallet, period, slot ORDER BY time {_STRICTLY_EARLIER_FRAME}"
    )
    period_window = f"PARTITION BY wallet ORDER BY period {_STRICTLY_EARLIER_FRAME}"
    legs = flows.selectExpr(
        "*", "stack(2, src_wallet, true, dst_wallet, false) AS (wallet, sent)"
    )
    opening_totals = (
        legs.groupBy("wallet", *_TASK_KEYS)
        .agg(*exprs(*(f"sum({amount}) AS {name}" for name, amount in amounts.items())))
        .selectExpr(
            "wallet",
            *_TASK_KEYS,
            *(
                f"sum({name}) OVER ({period_window}) AS {name}_opening"
                for name in amounts
            ),
        )
    )
    running_totals = (
        f"sum({amount}) OVER ({slot_window}) AS {name}_recent"
        for name, amount in amounts.items()
    )
    outgoing = legs.selectExpr("*", *running_totals).filter(
        f"sent AND tx_class IS DISTINCT FROM {ILLICIT}"
    )
    prior_totals = (
        f"coalesce({name}_opening, 0D) + coalesce({name}_recent, 0D) AS {name}_before"
        for name in amounts
    )
    joined = outgoing.join(opening_totals, ["wallet", *_TASK_KEYS])
    return joined.selectExpr(
        *_TASK_KEYS, "time", "src_wallet", "dst_wallet", "amount_btc", *prior_totals
    ).filter("btc_before > 0")


def _handed_on(gains: DataFrame, senders: DataFrame) -> DataFrame:
    """Sum each wallet's taint from earlier periods for every slot in which it sends.

    A wallet has few rows per slot, which limits the size of its window partition.
    """
    events = union_all(
        [gains, senders.join(gains.select("wallet"), "wallet", "left_semi")]
    )
    prior_taint = f"sum(indirect_btc) OVER (PARTITION BY wallet ORDER BY period {_STRICTLY_EARLIER_FRAME}) AS indirect_btc"
    return events.selectExpr("wallet", *_TASK_KEYS, prior_taint).filter(
        "slot IS NOT NULL AND indirect_btc > 0"
    )


def _propagate_taint_in_slot(
    task: tuple, candidates: pa.Table, incoming_taint: pa.Table
) -> pa.Table:
    """Compute the taint each wallet gains within a single slot."""
    opening_taint = dict(
        zip(
            incoming_taint["wallet"].to_pylist(),
            incoming_taint["indirect_btc"].to_pylist(),
        )
    )
    columns = (
        "time",
        "src_wallet",
        "dst_wallet",
        "amount_btc",
        "direct_before",
        "btc_before",
    )
    gains = defaultdict(float)
    for _, rows in groupby(
        zip(*candidates.sort_by("time").select(columns).to_pydict().values()),
        itemgetter(0),
    ):
        transfers = [
            (receiver, amount * (tainted / received))
            for _, sender, receiver, amount, direct, received in rows
            if (tainted := direct + opening_taint.get(sender, 0) + gains.get(sender, 0))
        ]
        for receiver, taint in transfers:
            gains[receiver] += taint
    return pa.table(
        [list(gains), [task[0].as_py()] * len(gains), list(gains.values())],
        schema=_TAINT_SCHEMA,
    )
