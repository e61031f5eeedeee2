import random
from collections import Counter

import numpy as np
import pytest

from ledgerrisk.errors import UnusableDataError
from ledgerrisk.functions import wording
from ledgerrisk.models import attribution, boosting, isolation, trees
from ledgerrisk.operators.sampling import stratified_split
from ledgerrisk.queries import features_sql
from ledgerrisk.schemas import FEATURE_TABLE, FEATURES, MODEL_TREES
from ledgerrisk.sources.scratch import stage
from tests import brute_force
from tests.support import index_by_key, make_df, run_sql


def make_synthetic_wallets(count, seed=11):
    """Generate random wallet features. Wallets with deep peel chains are illicit; the first three are outliers."""
    rng = random.Random(seed)
    wallets = []
    for i in range(count):
        row = {
            name: rng.randrange(10) if dtype == "bigint" else rng.uniform(0, 9)
            for name, dtype in FEATURES.items()
        }
        row["geo_country_diversity"] = 1
        if i < 3:
            row |= {
                name: 500 * (i + 1)
                for name in ("fan_in", "fan_out", "num_tx_total", "total_btc_volume")
            }
        wallets.append(
            {"wallet": f"w{i}"}
            | row
            | {"wallet_label": 1 if row["peel_chain_depth"] >= 8 else 2}
        )
    return wallets


def random_tree(rng, depth):
    """Build a tree with repeated features along paths, thresholds equal to feature values and shuffled node order."""
    nodes = []

    def build_subtree(remaining_depth):
        node = dict.fromkeys(
            ["feature", "threshold", "left_child", "right_child", "leaf_value"]
        )
        nodes.insert(rng.randint(1, len(nodes)) if nodes else 0, node)
        if remaining_depth == 0 or rng.random() < 0.15:
            node.update(leaf_value=rng.uniform(-1, 1), cover=rng.randint(1, 50))
        else:
            node.update(
                feature=rng.choice(list(FEATURES)[:7]),
                threshold=float(rng.randrange(9)),
            )
            node["children"] = build_subtree(remaining_depth - 1), build_subtree(
                remaining_depth - 1
            )
            node["cover"] = sum(child["cover"] for child in node["children"])
        return node

    build_subtree(depth)
    indices = {id(node): index for index, node in enumerate(nodes)}
    for node in nodes:
        node.update(
            zip(
                ("left_child", "right_child"),
                (indices[id(child)] for child in node.pop("children", ())),
            )
        )
    return nodes


def load(spark, node_lists):
    model_df = make_df(
        spark,
        MODEL_TREES,
        [(i, trees.BOOSTED, nodes) for i, nodes in enumerate(node_lists)],
    )
    return trees.load_trees(model_df, trees.BOOSTED)


@pytest.fixture(scope="module")
def features(spark):
    return stage(make_df(spark, FEATURE_TABLE, make_synthetic_wallets(600)))


def test_scores_and_attributions_match_brute_force(spark):
    rng = random.Random(12)
    model = [random_tree(rng, depth) for depth in (0, 1, 2, 5, 5, 5, 7)]
    wallets = make_synthetic_wallets(25)
    classifier = load(spark, model)
    scored_df = boosting.with_probability(
        make_df(spark, FEATURE_TABLE, wallets).coalesce(2), classifier
    )
    actual = index_by_key(
        attribution.with_attributions(scored_df, classifier), "wallet"
    )
    for wallet in wallets:
        row = actual[wallet["wallet"]]
        assert row["log_odds"] == pytest.approx(
            sum(brute_force.expected_output(t, wallet, FEATURES) for t in model)
        )
        assert row["base_value"] == pytest.approx(
            sum(brute_force.expected_output(t, wallet, ()) for t in model)
        )
        assert row["attributions"] == pytest.approx(
            brute_force.shapley_values(model, wallet)
        )
        assert row["attributions"][7:] == [0.0] * 5


def test_load_trees_rejects_invalid_models(spark):
    leaf = {"leaf_value": 0.0, "cover": 1}
    with pytest.raises(UnusableDataError, match="unknown features: age"):
        load(
            spark,
            [
                [
                    {
                        "feature": "age",
                        "threshold": 1.0,
                        "left_child": 1,
                        "right_child": 2,
                        "cover": 2,
                    },
                    leaf,
                    leaf,
                ]
            ],
        )
    for model in (
        [],
        [[leaf]] * (trees.MAX_TREES + 1),
        [[leaf] * (trees.MAX_NODES_PER_TREE + 1)],
    ):
        with pytest.raises(UnusableDataError, match="must have"):
            load(spark, model)


def test_reasons_list_up_to_three_features_in_plain_english(spark):
    names = list(FEATURES)
    descriptions = list(wording.FEATURE_DESCRIPTIONS.values())
    cases = [
        ([-1.0, 0.0, 1e-12, 0.0], [], None),
        ([0.0, 0.5, -1.0, 0.0], [1], "{1}"),
        ([0.1, 0.0, 0.0, 0.2], [3, 0], "{3} and {0}"),
        ([0.1, 0.3, 0.3 + 1e-12, 0.2], [1, 2, 3], "{1}, {2}, and {3}"),
    ]
    reasons_df = (
        make_df(
            spark, "attributions array<double>", [(values,) for values, *_ in cases]
        )
        .selectExpr(f"{wording.top_features('attributions')} AS strongest")
        .selectExpr("*", wording.format_reason("strongest"))
    )
    assert list(wording.FEATURE_DESCRIPTIONS) == names and len(
        set(descriptions)
    ) == len(names)
    for (top_features, reason), (_, indices, template) in zip(
        reasons_df.collect(), cases, strict=True
    ):
        assert top_features == [names[index] for index in indices]
        assert reason == (
            f"{wording.REASON_PREFIX}{template.format(*descriptions)}."
            if template
            else wording.NO_REASON
        )


def test_isolation_forest_is_well_formed_deterministic_and_detects_outliers(features):
    model_df = isolation.fit_forest(features)
    forest = trees.load_trees(model_df, trees.ISOLATION)
    assert len(forest) == 200
    for tree in forest:
        assert (
            tree.cover[0] == tree.cover[tree.feature == trees.LEAF].sum() == 256
            and tree.cover.min() >= 1
        )
        assert max(map(len, tree.paths())) <= 9
        assert list(FEATURES).index("geo_country_diversity") not in tree.feature
    scores = index_by_key(
        isolation.anomaly_scores(features, forest), "wallet", "iso_score"
    )
    assert set(sorted(scores, key=scores.get)[-3:]) == {"w0", "w1", "w2"}
    assert index_by_key(
        isolation.fit_forest(features.repartition(5)), "tree_id"
    ) == index_by_key(model_df, "tree_id")


def test_isolation_forest_rankings_are_correlated_across_seeds(spark, data_root):
    wallets_df = stage(
        make_df(
            spark,
            FEATURE_TABLE,
            run_sql(features_sql.WALLET_FEATURES, data_root / "sf0.01"),
        )
    )
    forests = (
        trees.load_trees(isolation.fit_forest(wallets_df, seed=seed), trees.ISOLATION)
        for seed in (42, 1)
    )
    ranks = (
        wallets_df.select(*map(isolation.raw_anomaly_score, forests))
        .toDF("one", "other")
        .toPandas()
        .rank()
    )
    assert 0.95 < ranks.one.corr(ranks.other) < 1


def test_single_wallet_is_not_anomalous(features):
    wallet_df = features.where("wallet = 'w7'")
    [row] = isolation.anomaly_scores(
        wallet_df, trees.load_trees(isolation.fit_forest(wallet_df), trees.ISOLATION)
    ).collect()
    assert 0 < row.raw_score <= 1 and row.iso_score == 0


def test_trees_sample_independently_from_all_wallets(spark):
    wallets_df = stage(spark.range(200_000).selectExpr("string(id) AS wallet"))
    sampled_rows = isolation.tree_samples(
        wallets_df, trees=20, sample_size=100
    ).collect()
    assert set(Counter(row.tree_id for row in set(sampled_rows)).values()) == {100}
    assert len({row.wallet for row in sampled_rows}) > 0.98 * 2000


def test_first_tree_scales_newton_step_by_learning_rate():
    values = np.zeros((len(FEATURES), 40))
    values[1, 20:] = 3
    [[root, left, right]], _ = boosting.fit_boosted_trees(
        values, values[1] / 3, np.ones(40), trees=1
    )
    assert (root["feature"], root["threshold"], root["cover"]) == ("fan_out", 1.5, 40)
    assert (left["leaf_value"], right["leaf_value"]) == pytest.approx(
        (-0.05 * 10 / 6, 0.05 * 10 / 6)
    )
    assert (
        root["gain"] == pytest.approx(10**2 / 6 + 10**2 / 6 - 0) and "gain" not in left
    )


def test_split_gains_match_recomputation_on_training_data(features):
    split_df = stratified_split(features)
    model_df = stage(boosting.fit_classifier(features, split_df, trees=8))
    train_pdf = (
        features.join(split_df.where("split = 'train'"), "wallet")
        .toPandas()
        .assign(log_odds=0.0)
    )
    gains = dict.fromkeys(FEATURES, 0.0)
    for tree in model_df.orderBy("tree_id").collect():
        p = 1 / (1 + np.exp(-train_pdf.log_odds))
        rows_by_node = {
            0: train_pdf.assign(
                g=train_pdf.class_weight * (p - train_pdf.target),
                h=train_pdf.class_weight * p * (1 - p),
            )
        }
        for index, node in enumerate(tree.nodes):
            rows = rows_by_node[index]
            if node.feature is None:
                train_pdf.loc[rows.index, "log_odds"] += node.leaf_value
                continue
            left, right = (
                rows[rows[node.feature] <= node.threshold],
                rows[rows[node.feature] > node.threshold],
            )
            rows_by_node |= {node.left_child: left, node.right_child: right}
            scores = [
                subset.g.sum() ** 2 / (subset.h.sum() + 1)
                for subset in (left, right, rows)
            ]
            gains[node.feature] += scores[0] + scores[1] - scores[2]
    ranked = trees.split_gains(model_df).orderBy("gain_rank").collect()
    assert {row.feature: row.total_gain for row in ranked} == pytest.approx(gains)
    assert [row.feature for row in ranked] == sorted(
        FEATURES, key=lambda name: -gains[name]
    )
    assert [row.gain_share for row in ranked] == pytest.approx(
        [row.total_gain / sum(gains.values()) for row in ranked]
    )


def test_external_model_has_split_counts_but_no_gains(features):
    model_df = boosting.fit_classifier(
        features, stratified_split(features), trees=1
    ).drop("gains")
    actual = {
        (row.split_count > 0, row.total_gain, row.gain_share)
        for row in trees.split_gains(model_df).collect()
    }
    assert actual == {(True, None, 0), (False, 0, 0)}


@pytest.mark.parametrize("limit", [100, 400, 10_000])
def test_training_sample_respects_limit_and_preserves_class_weight_totals(
    features, limit
):
    train_df = features.selectExpr(
        "*", "2 - wallet_label AS target", "double(wallet_label) AS class_weight"
    )
    n_illicit = train_df.where("target = 1").count()
    sample = boosting.training_sample(train_df, limit).toPandas()
    assert len(sample) == sample.wallet.nunique() == min(
        limit, 600
    ) and sample.target.sum() == min(n_illicit, limit // 2)
    assert sample.groupby("target").class_weight.sum().tolist() == pytest.approx(
        [2 * (600 - n_illicit), n_illicit]
    )


def make_scored_df(spark, outcomes):
    return make_df(
        spark,
        "wallet string, target int, gbt_prob double",
        [(f"w{i}", *o) for i, o in enumerate(outcomes)],
    )


def test_histogram_subtraction_reduces_work_without_changing_trees(monkeypatch):
    rng = np.random.default_rng(5)
    values = np.floor(rng.lognormal(2, 1, (len(FEATURES), 5000)))
    values[3] = -values[1]
    targets = (rng.random(5000) < values[1] / (values[1] + values[0])).astype(int)
    weights = np.ones(5000)
    input_sizes, original_bincount = [], np.bincount

    def bincount_spy(bin_indices, *args):
        input_sizes.append(len(bin_indices))
        return original_bincount(bin_indices, *args)

    monkeypatch.setattr(np, "bincount", bincount_spy)
    fitted_trees, _ = boosting.fit_boosted_trees(values, targets, weights, trees=10)
    splits = [node for tree in fitted_trees for node in tree if "feature" in node]
    assert sum(input_sizes) < 0.75 * 3 * len(FEATURES) * sum(
        node["cover"] for node in splits
    )
    monkeypatch.setattr(boosting, "_ROUNDING", 1.0)
    assert (
        boosting.fit_boosted_trees(values, targets, weights, trees=10)[0]
        == fitted_trees
    )
