"""Peel chain detection: sequences of wallet-to-wallet payments with roughly non-increasing amounts.

In a chain each payment is sent by the previous receiver, no earlier, for at most ``tolerance`` times
the previous amount, and no wallet sends twice. The search is exact and has no depth limit.

It operates on *runs*: chains summarized by their first payment, their last payment and the 64-bit hashes of the
senders that a longer chain could revisit. Runs are deduplicated on those three, keeping the longest. Only a wallet
in a strongly connected component (SCC) of the payment graph can be revisited, and a chain never re-enters an SCC
that it has left, so a run only tracks senders in the SCCs at its two endpoints.
A *hub* is a wallet with so many incoming and outgoing payments that joining them would be quadratic.

1. Between hubs, open runs are extended by path doubling, so n hops take about log2(n) iterations.
   A wallet that accumulates many runs on both sides, as in a cycle, is promoted to a hub. Only the wallets whose
   runs touch it are recomputed; all others continue. A longer run ends where a shorter one did, so runs from
   any other wallet are pruned, and the cost of an iteration scales with the active runs, not the ledger size.
2. Each hub keeps only its outgoing runs that are not dominated on time, amount and senders, which is a tiny
   fraction of them. These *exit runs* are propagated backward from hub to hub until no longer one is found.
3. Every other run into a hub is extended with that hub's exit runs.

SCCs only allow more runs to be merged, and computing them takes dozens of iterations once the graph exceeds one task.
Such a ledger is therefore first searched as a single component, which is still exact. The search computes the SCCs
and restarts only if it encounters a hub or the number of runs explodes.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from ledgerrisk.defaults import PEEL_TOLERANCE
from ledgerrisk.functions.sql import double, exprs, union_all
from ledgerrisk.operators.activity import payment_legs
from ledgerrisk.operators.cycles import strong_components
from ledgerrisk.operators.skew import (
    NO_HOT_KEYS,
    HotKeys,
    hot_keys,
    most_rows_per_key,
    shuffle_strategy,
    skew_join,
)
from ledgerrisk.operators.subsets import filter_by_keys
from ledgerrisk.session import HUB_HANDOFFS, SINGLE_TASK_ROWS
from ledgerrisk.sources.scratch import (
    stage,
    stage_with_count,
    stage_filtered,
    stage_measured,
)
from ledgerrisk.sources.shards import NUM_SLOTS, Slots, stage_keys

CHAIN_COLUMNS = ("txid", "timestamp", "src_wallet", "dst_wallet", "amount_btc")

# Columns for a run's first payment. ``follows`` indicates whether any payment could precede it.
_RUN_START_COLUMNS = ["wallet", "from_hub", "follows", "start_time", "start_amount"]
# Columns for a run's last payment, all null once the run is closed (no longer extendable). ``last_senders`` holds the
# senders in the receiver's SCC. It is null while that is the first wallet's SCC, whose senders are in ``senders``.
_RUN_END_COLUMNS = ["receiver", "into_hub", "end_time", "end_amount", "last_senders"]

# Matches wallets that receive and later send.
_CAN_FORWARD = "first_in <= last_out"
_IS_EXTENSION_CANDIDATE = "follows AND NOT from_hub"
# Estimated relative size of a run. Eight senders take about as much space as the rest of the row.
_RUN_WEIGHT_SQL = "1 + (size(senders) + coalesce(array_size(last_senders), 0)) DIV 8"

# Promote a wallet to a hub once its run pairs exceed both the hub threshold and its run count by this factor.
_HUB_FANOUT_FACTOR = 8
# Abort the search without SCCs once an iteration produces more than this many runs per payment.
_MAX_UNGROUPED_RUNS = 4
# Prune unreachable runs once an iteration would read more than this many runs per active run.
_READS_PER_ACTIVE_RUN = 8
# Limits on the backward traversal of an incremental update, in hops and in equivalent full scans of the history.
_TRACED_HOPS, _TRACED_SCANS = 8, 2


def peel_chain_depths(
    payments: DataFrame,
    tolerance: float = PEEL_TOLERANCE,
    last_payment: str = "true",
    by_period: bool = False,
) -> DataFrame:
    """Return the length of the longest chain from each sender, or 0 if all its payment amounts are null.

    ``last_payment`` is a SQL predicate on payments; only chains that end in a matching payment count.
    With ``by_period``, return one row per sender and ``period`` value, covering the chains that end in that period.
    """
    period_cols = ["period"] if by_period else []
    runs = (
        _ChainSearch(payments, tolerance, last_payment, by_period=by_period)
        .run()
        .filter("depth > 1")
    )
    # The scan for null amounts also yields the single-payment chains, which avoids rereading their runs.
    single_payments = payments.filter(
        f"amount_btc IS NULL OR ({last_payment})"
    ).selectExpr(
        "src_wallet AS wallet", *period_cols, "if(amount_btc IS NULL, 0L, 1L) AS depth"
    )
    chains = runs.select(*single_payments.columns).union(single_payments)
    return chains.groupBy("wallet", *period_cols).agg(
        *exprs("max(depth) AS peel_chain_depth")
    )


def peel_chain_traces(
    payments: DataFrame, wallets: DataFrame, tolerance: float = PEEL_TOLERANCE
) -> DataFrame:
    """Return the payments of one longest chain from each of ``wallets``, one row per hop.

    During the search a run only references its two parent runs. The chains of the requested wallets are then
    reconstructed by resolving those references through the staged tables in reverse order.
    """
    search = _ChainSearch(payments, tolerance, with_parts=True)
    longest_chains = (
        search.run().groupBy("wallet").agg(*exprs("max(struct(depth, parts)) AS chain"))
    )
    segments = longest_chains.join(wallets, "wallet", "left_semi").selectExpr(
        "wallet", "chain.depth", "1 AS hop", "string(NULL) AS id", "chain.parts"
    )
    split_expr = """inline(if(parts.tail IS NULL, array(struct(hop, id, parts)), array(
                    struct(hop, parts.head AS id, NULL AS parts),
                    struct(int(hop + parts.head_depth) AS hop, parts.tail AS id, NULL AS parts))))"""
    for table in reversed(search.stored):
        expanded = stage(segments.selectExpr("wallet", "depth", split_expr))
        segments = skew_join(
            expanded, table.selectExpr("id", "parts AS found"), "id", "left"
        ).selectExpr("wallet", "depth", "hop", "id", "coalesce(parts, found) AS parts")
    hops = stage(
        segments.selectExpr(
            "wallet", "hop", "depth AS peel_chain_depth", "parts.head AS txid"
        )
    )
    return skew_join(hops, payments.select(*CHAIN_COLUMNS), "txid")


def find_upstream_payments(
    new_payments: DataFrame,
    read_history: Callable[[str, Slots], DataFrame],
    previous_depths: DataFrame,
    tolerance: float = PEEL_TOLERANCE,
    share_read: Callable[[Slots], float] = lambda slots: len(slots) / NUM_SLOTS,
) -> DataFrame:
    """Return ``new_payments`` plus every historical payment that a chain leading into them can use.

    ``read_history(column, slots)`` returns at least the historical payments whose ``column`` (``src_wallet`` or
    ``dst_wallet``) is in those slots. Payments are traversed backward for a few hops. Any payment further upstream
    starts a longer chain than that, so its sender can be found in ``previous_depths``. ``share_read(slots)`` is the
    fraction of the history that a hop scans, so an update too wide to prune any shard falls back to the depths early.
    """
    frontier, slots = stage_keys(new_payments.select(*CHAIN_COLUMNS), "src_wallet")
    levels = [frontier]
    condition = _peel_hop_condition(
        "timestamp", "amount_btc", "last_out", "least_out", tolerance
    )
    hops, scans = 0, 0.0
    while slots and hops < _TRACED_HOPS and scans < _TRACED_SCANS:
        hops, scans = hops + 1, scans + share_read(slots)
        outgoing_stats = frontier.groupBy("src_wallet").agg(
            *exprs("max(timestamp)", "min(amount_btc)")
        )
        bounds = outgoing_stats.toDF("dst_wallet", "last_out", "least_out")
        incoming = read_history("dst_wallet", slots)
        upstream = skew_join(
            incoming.select(*CHAIN_COLUMNS),
            bounds,
            "dst_wallet",
            "left_semi",
            condition=condition,
        )
        frontier, slots = stage_keys(upstream, "src_wallet")
        levels.append(frontier)
    if slots:
        long_chain_senders = (
            previous_depths.filter(f"peel_chain_depth > {hops}")
            .select("wallet")
            .distinct()
        )
        long_chain_senders, slots = stage_keys(long_chain_senders, "wallet")
        levels.append(
            filter_by_keys(
                read_history("src_wallet", slots).select(*CHAIN_COLUMNS),
                src_wallet=long_chain_senders,
            )
        )
    return stage(union_all(levels).distinct())


class _ChainSearch:
    """Runs the three-step search in the module docstring on one staged payments table, detecting hot keys once."""

    def __init__(
        self,
        payments: DataFrame,
        tolerance: float,
        last_payment: str = "true",
        with_parts: bool = False,
        by_period: bool = False,
    ):
        self._tolerance = tolerance
        # Tie-breaking between longest chains depends on row order, so tracing always uses the same query plan.
        self._is_tracing = with_parts
        self._priced = payments.filter("amount_btc IS NOT NULL").selectExpr(
            "src_wallet",
            "dst_wallet",
            "unix_micros(timestamp) AS time",
            "amount_btc AS amount",
            f"{last_payment} AS may_end",
            # A run takes its last payment's period. Runs are never merged or pruned across periods.
            *(["period"] if by_period else []),
            *(
                [
                    "struct(txid AS head, string(NULL) AS tail, 0L AS head_depth) AS parts"
                ]
                if with_parts
                else []
            ),
        )
        self._profiles, max_degrees = self._passing_wallets()
        self._busy_ends = {
            side: hot_keys(payments, f"{side}_wallet", max_degrees.get(side))
            for side in ("src", "dst")
        }
        # Staged run tables, in creation order.
        self.stored: list[DataFrame] = []
        self._reached_a_hub = False
        self._most_offers = 0
        # Metrics from the latest iteration.
        self._counts: dict[str, int] = {}
        # Total weight of all staged runs, and of the pruned runs that later iterations skip.
        self._weight = self._set_aside = 0

    def run(self) -> DataFrame:
        """Return runs that include a longest chain for every wallet."""
        payments, counts = self._rated_payments()
        runs = None
        if counts["open"] > SINGLE_TASK_ROWS.get(payments.sparkSession) and not (
            counts["at_hubs"] or self._is_tracing
        ):
            runs = self._without_groups(payments, counts)
        if runs is None:
            self.stored, self._most_offers, self._weight, self._set_aside = [], 0, 0, 0
            self._counts = {"growing": counts["payments"]}
            sccs = strong_components(
                payments.filter("is_open").select("src_wallet", "dst_wallet"),
                counts["open"],
            )
            seed_runs = _single_payment_runs(
                self._with_ends(payments, sccs.toDF("wallet", "root")),
                "src.root",
                "dst.root",
            )
            runs = self._between_hubs(*self._store_pass(seed_runs))
        return union_all(
            [runs, *(self._through_hubs(runs) if self._reached_a_hub else [])]
        ).filter("may_end")

    def _store(self, runs: DataFrame, **aggregates: str) -> tuple[DataFrame, dict]:
        if "parts" in runs.columns:
            id_expr = (
                f"concat('{len(self.stored)}:', monotonically_increasing_id()) AS id"
            )
            runs = runs.drop("id").selectExpr("*", id_expr)
        runs, metrics = stage_measured(runs, **aggregates)
        self.stored.append(runs)
        return runs, metrics

    def _store_pass(self, runs: DataFrame) -> tuple[DataFrame, int]:
        """Stage runs between hubs and return them with an upper bound on the active runs per receiver.

        Small iterations use a sketch to tighten the bounds. Large ones use plain counts, because every task would
        send the driver a full sketch whose error is too large to skip any check.
        """
        is_small = self._counts["growing"] <= SINGLE_TASK_ROWS.get(runs.sparkSession)
        max_rows_sql = (
            most_rows_per_key if is_small or self._is_tracing else "count({})".format
        )
        runs, counts = self._store(
            runs,
            stored=f"coalesce(sum({_RUN_WEIGHT_SQL}), 0)",
            growing=f"coalesce(sum(if(NOT into_hub, {_RUN_WEIGHT_SQL}, 0)), 0)",
            at_hubs="count_if(into_hub)",
            arriving=f"least(count_if(NOT into_hub), {max_rows_sql('if(into_hub, NULL, receiver)')})",
            leaving=max_rows_sql(f"if({_IS_EXTENSION_CANDIDATE}, wallet, NULL)"),
        )
        self._reached_a_hub |= counts["at_hubs"] > 0
        self._most_offers += counts["leaving"]
        self._weight += counts["stored"]
        self._counts = counts
        return runs, counts["arriving"]

    def _passing_wallets(self) -> tuple[DataFrame, dict[str, int]]:
        """Return profiles of wallets that can forward funds and, unless tracing, the maximum out- and in-degree."""
        profiles = _wallet_profiles(self._priced)
        if self._is_tracing:
            return profiles.filter(_CAN_FORWARD), {}
        # Stage the profiles: the src and dst joins need different columns, so Spark would compute them twice.
        return stage_filtered(
            profiles,
            _CAN_FORWARD,
            src="coalesce(max(sends), 0)",
            dst="coalesce(max(receipts), 0)",
        )

    def _rated_payments(self) -> tuple[DataFrame, dict[str, int]]:
        """Stage all payments with flags for a possible predecessor and successor, and return them with counts."""
        can_follow = _peel_hop_condition(
            "src.first_in", "src.most_in", "time", "amount", self._tolerance
        )
        can_extend = _peel_hop_condition(
            "time", "amount", "dst.last_out", "dst.least_out", self._tolerance
        )
        strategy = None if self._is_tracing else shuffle_strategy(self._priced)
        return stage_measured(
            self._with_ends(
                self._priced, self._profiles.drop("sends", "receipts"), strategy
            ).selectExpr(
                *self._priced.columns,
                "coalesce(src.is_hub, false) AS from_hub",
                "dst.is_hub AS into_hub",
                "src.may_recur",
                f"coalesce({can_follow}, false) AS follows",
                f"src_wallet != dst_wallet AND {can_extend} AS is_open",
            ),
            payments="count(*)",
            open="count_if(is_open)",
            at_hubs="count_if(is_open AND into_hub)",
        )

    def _with_ends(
        self, payments: DataFrame, wallets: DataFrame, strategy: str | None = None
    ) -> DataFrame:
        """Left-join sender and receiver attributes from ``wallets`` as the structs ``src`` and ``dst``."""
        for side, hot_wallets in self._busy_ends.items():
            attributes = wallets.selectExpr(
                f"wallet AS {side}_wallet", f"struct(* EXCEPT (wallet)) AS {side}"
            )
            payments = skew_join(
                payments,
                attributes,
                f"{side}_wallet",
                "left",
                hot_wallets,
                strategy=strategy,
            )
        return payments

    def _without_groups(
        self, payments: DataFrame, counts: dict[str, int]
    ) -> DataFrame | None:
        """Return all runs of a ledger whose chains enter no hub, or None if the run count explodes without SCCs."""
        seed_runs = _single_payment_runs(payments, "0", "0")
        # A wallet with any incoming payment and more outgoing candidates than this threshold would be a hub.
        self._most_offers, self._counts = HUB_HANDOFFS.get(payments.sparkSession), {
            "growing": counts["open"]
        }
        self._weight = counts["payments"]
        return self._between_hubs(
            seed_runs, counts["open"], _MAX_UNGROUPED_RUNS * counts["payments"]
        )

    def _between_hubs(
        self, seed_runs: DataFrame, max_incoming: int, max_runs: int | None = None
    ) -> DataFrame | None:
        """Return all runs that pass through no hub.

        If ``max_runs`` is set, return None as soon as an iteration exceeds it or a new hub is detected.

        Loop invariant: every chain has a run as a prefix, and that run is active, ends at a hub, or is closed and
        covers the whole chain. Each iteration joins the active runs to all runs, then closes the originals.
        A chain may be dropped in favor of one of equal length that differs only in its last payment.
        """
        latest, previous, reachable, new_hubs = seed_runs, [], [], []
        while max_incoming:
            active = latest.filter("NOT into_hub")
            candidates = union_all([latest, *reachable]).filter(_IS_EXTENSION_CANDIDATE)
            if latest is not seed_runs and self._most_are_out_of_reach(latest):
                candidates, max_incoming = self._within_reach(active, candidates)
                reachable = [_close_runs(candidates, "NOT into_hub")]
            else:
                reachable.append(_close_runs(latest, "NOT into_hub"))
            if latest is seed_runs:
                # Pruning reuses the sort of a sort-merge join. With a broadcast join it would need an extra sort.
                is_large = self._counts["growing"] > SINGLE_TASK_ROWS.get(
                    seed_runs.sparkSession
                )
                extensions = (
                    _prune_dominated_ends(candidates)
                    if is_large and not self._is_tracing
                    else candidates
                )
                # No skew handling needed: a wallet with many payments on either side is a hub or forwards nothing.
                extended = self._extended(active, extensions, NO_HOT_KEYS, NO_HOT_KEYS)
            elif (
                hub_stats := _detect_hubs(
                    active, candidates, max_incoming, self._most_offers
                )
            ).wallets is None:
                hot_wallets = hot_keys(active, "receiver", hub_stats.most_in), hot_keys(
                    candidates, "wallet", hub_stats.most_out
                )
                extended = _merge_equivalent_runs(
                    self._extended(active, candidates, *hot_wallets)
                )
            elif max_runs:
                return None
            else:
                new_hubs.append(hub_stats.wallets)
                active_weight = self._counts["growing"]
                affected = stage(
                    _wallets_affected_by_hubs(
                        union_all([latest, *previous]), hub_stats.wallets
                    )
                )
                latest, *previous = (
                    skew_join(df, affected, "wallet", "left_anti")
                    for df in (latest, *previous)
                )
                reseeded, reseeded_bound = self._store_pass(
                    _with_hub_flags(
                        filter_by_keys(seed_runs, wallet=affected), union_all(new_hubs)
                    )
                )
                latest, max_incoming = (
                    latest.unionByName(reseeded),
                    max_incoming + reseeded_bound,
                )
                self._counts["growing"] += active_weight
                reachable, self._set_aside = list(previous), 0
                continue
            previous.append(_close_runs(latest, "NOT into_hub"))
            latest, max_incoming = self._store_pass(extended)
            if max_runs and max_incoming and self._counts["stored"] > max_runs:
                return None
        return union_all([latest, *previous])

    def _most_are_out_of_reach(self, latest: DataFrame) -> bool:
        """Return whether scanned runs outnumber active runs enough to justify staging the reachable ones first."""
        threshold = max(
            SINGLE_TASK_ROWS.get(latest.sparkSession),
            _READS_PER_ACTIVE_RUN * self._counts["growing"],
        )
        return not self._is_tracing and self._weight - self._set_aside > threshold

    def _within_reach(
        self, growing: DataFrame, candidates: DataFrame
    ) -> tuple[DataFrame, int]:
        """Stage the candidates that start where a ``growing`` run ends; also return a bound on runs per receiver.

        The join key is the wallet hash. A collision only retains a few extra candidates, which the iteration ignores.
        """
        receiver_counts = growing.groupBy(*exprs("xxhash64(receiver) AS place")).count()
        receiver_counts, metrics = stage_measured(
            receiver_counts, arriving="coalesce(max(count), 0)"
        )
        reachable = filter_by_keys(
            candidates.selectExpr("*", "xxhash64(wallet) AS place"),
            place=receiver_counts.select("place"),
        )
        reachable, reachable_count = stage_with_count(reachable.drop("place"))
        self._set_aside = self._weight - reachable_count
        return reachable, metrics["arriving"]

    def _through_hubs(self, runs: DataFrame) -> list[DataFrame]:
        """Return the runs that pass through at least one hub and could be a wallet's longest chain."""
        runs = runs.selectExpr(
            "* EXCEPT (senders)",
            "if(from_hub, array_intersect(senders, array(xxhash64(wallet))), array()) AS hubs",
            "if(from_hub, array_remove(senders, xxhash64(wallet)), senders) AS senders",
        )
        hot_senders = self._busy_ends["src"] | hot_keys(
            runs.filter("from_hub"), "wallet"
        )
        hot_receivers = self._busy_ends["dst"] | hot_keys(
            runs.filter("into_hub"), "receiver"
        )
        hub_edges, hub_edge_count = stage_with_count(
            runs.filter("from_hub AND into_hub AND wallet != receiver")
        )
        exits, candidates = [], runs.filter("from_hub")
        while True:
            latest, counts = self._store(
                _hub_exit_runs(candidates, hot_senders), wanted="count_if(follows)"
            )
            exits.append(latest)
            if not hub_edge_count or not counts["wanted"]:
                break
            candidates = self._continued(
                hub_edges,
                latest,
                hot_receivers,
                hot_keys(latest, "wallet", counts["wanted"]),
            )
        all_exits = union_all(exits)
        entry_runs = runs.filter("into_hub AND NOT from_hub")
        return [
            all_exits,
            self._continued(
                entry_runs, all_exits, hot_receivers, hot_keys(all_exits, "wallet")
            ),
        ]

    def _extended(
        self,
        growing: DataFrame,
        candidates: DataFrame,
        hot_receivers: HotKeys,
        hot_senders: HotKeys,
    ) -> DataFrame:
        """Extend runs once. Broadcast them only if measured to be small, which avoids shuffling the candidates."""
        if self._is_tracing:
            return self._continued(growing, candidates, hot_receivers, hot_senders)
        if (
            self._counts["growing"] <= SINGLE_TASK_ROWS.get(growing.sparkSession)
            and not hot_receivers
            and not hot_senders
        ):
            return self._continued(
                growing.hint("broadcast"), candidates, hot_receivers, hot_senders
            )
        return self._continued(growing, candidates, hot_receivers, hot_senders, "merge")

    def _continued(
        self,
        runs: DataFrame,
        candidates: DataFrame,
        hot_receivers: HotKeys,
        hot_senders: HotKeys,
        strategy: str | None = None,
    ) -> DataFrame:
        """Join each open run to every candidate that can follow it, and return the concatenated runs."""
        visited_cols = _existing_columns(runs, "senders", "hubs")
        hop_condition = _peel_hop_condition(
            "end_time",
            "end_amount",
            "next_start_time",
            "next_start_amount",
            self._tolerance,
        )
        visited_exprs = {name: name for name in visited_cols} | {
            "senders": "coalesce(last_senders, senders)"
        }
        disjoint_conditions = (
            f"NOT arrays_overlap({expr}, next_{name})"
            for name, expr in visited_exprs.items()
        )
        joined = skew_join(
            runs.withColumnRenamed("receiver", "next_wallet"),
            candidates.filter("follows").toDF(
                *(f"next_{name}" for name in candidates.columns)
            ),
            "next_wallet",
            hot_left=hot_receivers,
            hot_right=hot_senders,
            condition=" AND ".join([hop_condition, *disjoint_conditions]),
            strategy=strategy,
        )
        last_senders = "coalesce(next_last_senders, sort_array(concat(last_senders, next_senders)))"
        parts_expr = "struct(id AS head, next_id AS tail, depth AS head_depth)"
        return joined.selectExpr(
            *_RUN_START_COLUMNS,
            *(
                f"next_{name} AS {name}"
                for name in (
                    *_RUN_END_COLUMNS[:-1],
                    "may_end",
                    *_existing_columns(runs, "period"),
                )
            ),
            f"if(next_receiver IS NULL, NULL, {last_senders}) AS last_senders",
            *(
                f"if(last_senders IS NULL, sort_array(concat({name}, next_{name})), {name}) AS {name}"
                for name in visited_cols
            ),
            *(f"{parts_expr} AS {name}" for name in _existing_columns(runs, "parts")),
            "depth + next_depth AS depth",
        ).filter("may_end OR receiver IS NOT NULL")


def _peel_hop_condition(
    time: str, amount: str, next_time: str, next_amount: str, tolerance: float
) -> str:
    return (
        f"({next_time} >= {time} AND {next_amount} <= {amount} * {double(tolerance)})"
    )


def _existing_columns(df: DataFrame, *names: str) -> list[str]:
    return [name for name in names if name in df.columns]


def _single_payment_runs(payments: DataFrame, src_scc: str, dst_scc: str) -> DataFrame:
    """Convert each flagged payment to a one-hop run, closed if its receiver has no possible next payment."""
    empty_array = "CAST(array() AS array<bigint>)"
    end_exprs = zip(
        _RUN_END_COLUMNS,
        (
            "dst_wallet",
            "into_hub",
            "time",
            "amount",
            f"if({src_scc} = {dst_scc}, NULL, {empty_array})",
        ),
    )
    return payments.selectExpr(
        "src_wallet AS wallet",
        "from_hub",
        "follows",
        "time AS start_time",
        "amount AS start_amount",
        *(f"if(is_open, {value}, NULL) AS {name}" for name, value in end_exprs),
        f"if(may_recur AND {src_scc} IS NOT NULL, array(xxhash64(src_wallet)), {empty_array}) AS senders",
        "may_end",
        "1L AS depth",
        *_existing_columns(payments, "period", "parts"),
    )


def _prune_dominated_ends(seed_runs: DataFrame) -> DataFrame:
    """Drop each closed one-hop run whose sender has another valid final payment that is no earlier and no larger.

    Any chain ending in the dropped payment could end in the other with the same length. Senders must not be hubs.
    """
    window_frame = "ORDER BY start_time DESC, start_amount, receiver IS NULL ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    partition_keys = ", ".join(_existing_columns(seed_runs, "wallet", "period"))
    min_amount_expr = f"min(if(may_end, start_amount, NULL)) OVER (PARTITION BY {partition_keys} {window_frame}) AS rival_amount"
    # Repartition by wallet only, so the downstream join needs no second shuffle or sort.
    annotated = seed_runs.repartition("wallet").selectExpr("*", min_amount_expr)
    return annotated.filter(
        "receiver IS NOT NULL OR coalesce(start_amount < rival_amount, true)"
    ).drop("rival_amount")


def _wallet_profiles(payments: DataFrame) -> DataFrame:
    """Aggregate the counts and the time and amount bounds of each wallet's incoming and outgoing payments."""
    hub_threshold = HUB_HANDOFFS.get(payments.sparkSession)
    return (
        payment_legs(payments)
        .groupBy("wallet")
        .agg(
            *exprs(
                "count_if(sent) AS sends",
                "count_if(NOT sent) AS receipts",
                f"double(count_if(sent)) * count_if(NOT sent) > {hub_threshold} AS is_hub",
                "min(if(sent, NULL, time)) AS first_in",
                "max(if(sent, NULL, amount)) AS most_in",
                "max(if(sent, time, NULL)) AS last_out",
                "min(if(sent, amount, NULL)) AS least_out",
                # To send twice in one chain, a wallet has to be paid again after it has sent.
                "max(if(sent, NULL, time)) >= min(if(sent, time, NULL)) AS may_recur",
            )
        )
    )


class _HubStats(NamedTuple):
    """Newly detected hubs, if any, and upper bounds on the incoming and outgoing runs per wallet."""

    wallets: DataFrame | None
    most_in: int
    most_out: int


def _detect_hubs(
    growing: DataFrame, candidates: DataFrame, most_in: int, most_out: int
) -> _HubStats:
    """Find the wallets where joining incoming runs to outgoing runs would cause a row explosion.

    Unless the given bounds rule that out, the runs are counted per wallet, which also makes the bounds exact.
    """
    max_pairs = _HUB_FANOUT_FACTOR * HUB_HANDOFFS.get(growing.sparkSession)
    if most_in * most_out <= max_pairs:
        return _HubStats(None, most_in, most_out)
    endpoints = growing.selectExpr("receiver AS wallet", "true AS arrives").union(
        candidates.selectExpr("wallet", "false")
    )
    is_hub = f"double(runs_in) * runs_out > greatest({_HUB_FANOUT_FACTOR} * (runs_in + runs_out), {max_pairs})"
    hubs, counts = stage_filtered(
        endpoints.groupBy("wallet").agg(
            *exprs("count_if(arrives) AS runs_in", "count_if(NOT arrives) AS runs_out")
        ),
        is_hub,
        wallets=f"count_if({is_hub})",
        most_in="coalesce(max(runs_in), 0)",
        most_out="coalesce(max(runs_out), 0)",
    )
    return _HubStats(
        hubs.select("wallet") if counts["wallets"] else None,
        counts["most_in"],
        counts["most_out"],
    )


def _wallets_affected_by_hubs(runs: DataFrame, hubs: DataFrame) -> DataFrame:
    """Return the wallets with a run that starts or ends at one of the new ``hubs``, or tracks one as a sender."""
    wallet_hashes = "concat(array(xxhash64(wallet), xxhash64(receiver)), senders, coalesce(last_senders, array()))"
    references = runs.selectExpr(
        "wallet", f"explode({wallet_hashes}) AS hub"
    ).distinct()
    return (
        filter_by_keys(references, hub=hubs.selectExpr("xxhash64(wallet)"))
        .select("wallet")
        .distinct()
    )


def _with_hub_flags(seed_runs: DataFrame, hubs: DataFrame) -> DataFrame:
    """Set ``from_hub`` and ``into_hub`` on the payments from and to the new ``hubs``."""
    flagged = seed_runs
    for join_key, flag in (("wallet", "from_hub"), ("receiver", "into_hub")):
        joined = skew_join(
            flagged,
            hubs.selectExpr(f"wallet AS {join_key}", "true AS listed"),
            join_key,
            "left",
        )
        flagged = joined.withColumn(flag, *exprs(f"coalesce(listed, {flag})")).drop(
            "listed"
        )
    return flagged


def _merge_equivalent_runs(runs: DataFrame) -> DataFrame:
    parts_aggs = (
        f"max(struct(depth, {name})).{name} AS {name}"
        for name in _existing_columns(runs, "parts")
    )
    grouped = runs.groupBy(
        *_RUN_START_COLUMNS,
        *_RUN_END_COLUMNS,
        "senders",
        "may_end",
        *_existing_columns(runs, "period"),
    )
    return grouped.agg(*exprs("max(depth) AS depth", *parts_aggs))


def _close_runs(runs: DataFrame, condition: str = "true") -> DataFrame:
    """Null out the last-payment columns of the runs that match the SQL ``condition``."""
    columns = (
        f"if({condition}, NULL, {name}) AS {name}" if name in _RUN_END_COLUMNS else name
        for name in runs.columns
    )
    return runs.selectExpr(*columns)


def _hub_exit_runs(hub_runs: DataFrame, hot_hubs: HotKeys) -> DataFrame:
    """Return each hub's non-dominated runs. Hot hubs are pruned per salt bucket first, then in a single task."""
    candidates = _close_runs(hub_runs.filter("may_end"))
    partition_keys = ", ".join(_existing_columns(hub_runs, "wallet", "period"))
    if hot_hubs:
        candidates = _prune_dominated_runs(
            hot_hubs.sliced(candidates, "wallet", "slice"), f"{partition_keys}, slice"
        ).drop("slice")
    return _prune_dominated_runs(candidates, partition_keys)


def _prune_dominated_runs(runs: DataFrame, partition_keys: str) -> DataFrame:
    """Drop each run dominated by another that starts no earlier and with no larger amount.

    The dominating run must have the same depth and hubs, and either the same non-hub senders or none. It can
    therefore extend any chain that the dropped run could.
    """
    # A leading hash key lets the sort order nearly all rows without comparing their arrays.
    partition_by = f"PARTITION BY sort_key, {partition_keys}, depth, hubs"
    window_frame = "ORDER BY start_time DESC, start_amount, size(senders) ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    min_no_senders = f"min(if(size(senders) = 0, start_amount, NULL)) OVER ({partition_by} {window_frame})"
    min_same_senders = f"min(if(size(senders) = 0, NULL, start_amount)) OVER ({partition_by}, senders {window_frame})"
    # Each run contributes to only one window; otherwise tied runs ordered differently could eliminate each other.
    annotated = runs.selectExpr(
        "*", f"xxhash64({partition_keys}, depth, hubs) AS sort_key"
    ).selectExpr("*", f"least({min_no_senders}, {min_same_senders}) AS rival_amount")
    return annotated.filter("rival_amount IS NULL OR start_amount < rival_amount").drop(
        "sort_key", "rival_amount"
    )
