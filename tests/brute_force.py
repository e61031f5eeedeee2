"""Brute-force reference implementations for checking results on small inputs."""

import math
from collections import defaultdict
from itertools import combinations

import numpy as np

from ledgerrisk.schemas import FEATURES


def may_follow(earlier: dict, later: dict) -> bool:
    return (
        later["src_wallet"] == earlier["dst_wallet"]
        and later["timestamp"] >= earlier["timestamp"]
        and later["amount_btc"] <= earlier["amount_btc"] * 1.05
    )


def peel_depths(payments, is_valid_end=lambda payment: True) -> dict[str, int]:
    by_sender = defaultdict(list)
    for payment in payments:
        if payment["amount_btc"] is not None:
            by_sender[payment["src_wallet"]].append(payment)
    depths = {payment["src_wallet"]: 0 for payment in payments}
    chains = [[payment] for outgoing in by_sender.values() for payment in outgoing]
    for chain in chains:
        senders = [payment["src_wallet"] for payment in chain]
        if is_valid_end(chain[-1]):
            depths[senders[0]] = len(chain)
        if chain[-1]["dst_wallet"] not in senders:
            chains += [
                [*chain, later]
                for later in by_sender[chain[-1]["dst_wallet"]]
                if may_follow(chain[-1], later)
            ]
    return depths


def adjacency(edges) -> dict[object, set]:
    neighbors = defaultdict(set)
    for a, b in edges:
        neighbors[a].add(b)
        neighbors[b].add(a)
    return dict(neighbors)


def payment_graph(payments) -> dict[str, set[str]]:
    return adjacency(
        (f"wallet::{payment[f'{side}_wallet']}", neighbor)
        for payment in payments
        for side in ("src", "dst")
        for neighbor in (f"tx::{payment['txid']}", f"ip::{payment[f'{side}_ip']}")
    )


def bfs_distances(neighbors, start, max_depth=math.inf) -> dict[object, int]:
    distances = {start: 0} if start in neighbors else {}
    queue = list(distances)
    for vertex in queue:
        if distances[vertex] < max_depth:
            for neighbor in neighbors[vertex].difference(distances):
                distances[neighbor] = distances[vertex] + 1
                queue.append(neighbor)
    return distances


def expected_output(nodes, wallet: dict, known_features, node_index=0) -> float:
    """Return a tree's expected output given ``known_features``, averaging other splits weighted by cover."""
    node = nodes[node_index]
    if node["feature"] is None:
        return node["leaf_value"]
    left = node["left_child"]
    right = node["right_child"]
    if node["feature"] in known_features:
        return expected_output(
            nodes,
            wallet,
            known_features,
            left if wallet[node["feature"]] <= node["threshold"] else right,
        )
    weighted = (
        nodes[child]["cover"] * expected_output(nodes, wallet, known_features, child)
        for child in (left, right)
    )
    return sum(weighted) / node["cover"]


def shapley_values(trees, wallet: dict) -> list[float]:
    values = dict.fromkeys(FEATURES, 0.0)
    for nodes in trees:
        features = {node["feature"] for node in nodes} - {None}
        coalitions = (
            frozenset(subset)
            for size in range(len(features) + 1)
            for subset in combinations(features, size)
        )
        outputs = {
            coalition: expected_output(nodes, wallet, coalition)
            for coalition in coalitions
        }
        for coalition in outputs:
            for feature in features - coalition:
                normalizer = len(features) * math.comb(
                    len(features) - 1, len(coalition)
                )
                values[feature] += (
                    outputs[coalition | {feature}] - outputs[coalition]
                ) / normalizer
    return list(values.values())


def roc_auc(positives, negatives) -> float:
    u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return u_statistic / (len(positives) * len(negatives))


def fund_exposure(payments) -> list[dict]:
    """Compute wallet exposure in time order, propagating the amount-weighted taint of each sender's prior receipts."""
    receipts = {
        row[column]: [] for row in payments for column in ("src_wallet", "dst_wallet")
    }
    for row in sorted(payments, key=lambda row: row["timestamp"]):
        if row["amount_btc"] is not None and row["src_wallet"] != row["dst_wallet"]:
            earlier = [
                r
                for r in receipts[row["src_wallet"]]
                if r["timestamp"] < row["timestamp"]
            ]
            taint_ratio = sum(r["tainted"] for r in earlier) / (
                sum(r["amount_btc"] for r in earlier) or 1
            )
            tainted = row["amount_btc"] * (1 if row["tx_class"] == 1 else taint_ratio)
            receipts[row["dst_wallet"]].append(row | {"tainted": tainted})
    return [
        {
            "wallet": wallet,
            "btc_received": sum((r["amount_btc"] for r in rows), 0.0),
            "direct_btc": sum((r["tainted"] for r in rows if r["tx_class"] == 1), 0.0),
            "indirect_btc": sum(
                (r["tainted"] for r in rows if r["tx_class"] != 1), 0.0
            ),
            "exposure": sum(r["tainted"] for r in rows)
            / (sum(r["amount_btc"] for r in rows) or 1),
        }
        for wallet, rows in receipts.items()
    ]


def isolation_scores(points: np.ndarray, seed: int, num_trees: int = 200) -> np.ndarray:
    """Return each row's isolation forest anomaly score, building and traversing each tree in one recursive pass."""
    rng = np.random.default_rng(seed)
    sample_size = min(256, len(points))
    path_lengths = np.zeros(len(points))

    def average_path_length(size):
        return (
            max(size - 1, 0)
            if size <= 2
            else 2 * (np.log(size - 1) + np.euler_gamma) - 2 * (size - 1) / size
        )

    def isolate(sample, indices, depth):
        splittable_features = np.flatnonzero(np.ptp(sample, axis=0))
        if depth >= np.log2(sample_size) or not len(splittable_features):
            path_lengths[indices] += depth + average_path_length(len(sample))
            return
        feature = rng.choice(splittable_features)
        threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        for op in (np.less_equal, np.greater):
            isolate(
                sample[op(sample[:, feature], threshold)],
                indices[op(points[indices, feature], threshold)],
                depth + 1,
            )

    for _ in range(num_trees):
        isolate(
            rng.choice(points, sample_size, replace=False), np.arange(len(points)), 0
        )
    return 2 ** (-path_lengths / num_trees / average_path_length(sample_size))
