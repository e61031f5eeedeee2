"""DuckDB SQL for scoring with the saved models. A wallet falls within the feature bounds of one leaf per tree."""

from ledgerrisk.queries.features_sql import MIN_MAX_SCALED, REDFLAGS, WALLET_FEATURES
from ledgerrisk.queries.graph_sql import CLUSTER_RISKS
from ledgerrisk.queries.statements import Statement
from ledgerrisk.schemas import FEATURES

_INITIAL_BOUNDS = ", ".join(
    f"'-inf'::DOUBLE AS {name}_low, 'inf'::DOUBLE AS {name}_high" for name in FEATURES
)
_NARROWED_BOUNDS = ", ".join(
    f"if(node.feature = '{name}' AND NOT is_left, greatest({name}_low, node.threshold), {name}_low),"
    f" if(node.feature = '{name}' AND is_left, least({name}_high, node.threshold), {name}_high)"
    for name in FEATURES
)
_WITHIN_BOUNDS = " AND ".join(
    f"{name} > {name}_low AND {name} <= {name}_high" for name in FEATURES
)
_PATH_LENGTH = "CASE {0} WHEN 1 THEN 0 WHEN 2 THEN 1 ELSE 2 * (ln({0} - 1) + 0.5772156649) - 2 * ({0} - 1) / {0} END"

TREE_NODE_BOUNDS = Statement(
    "tree_boxes",
    f"""
    SELECT tree_id, model_name, 0 AS depth, nodes[1] AS node, {_INITIAL_BOUNDS} FROM model_trees
    UNION ALL
    SELECT tree_id, t.model_name, depth + 1, nodes[1 + if(is_left, node.left_child, node.right_child)],
           {_NARROWED_BOUNDS}
    FROM tree_boxes JOIN model_trees t USING (tree_id), (VALUES (true), (false)) sides(is_left)
    WHERE node.feature IS NOT NULL
    """,
)

PROBABILITIES = Statement(
    "probabilities",
    f"""
    SELECT wallet, sum(node.leaf_value) AS log_odds, 1 / (1 + exp(-log_odds)) AS gbt_prob
    FROM wallet_features JOIN tree_boxes ON {_WITHIN_BOUNDS}
    WHERE model_name = 'boosted' AND node.feature IS NULL GROUP BY wallet
    """,
    WALLET_FEATURES,
    TREE_NODE_BOUNDS,
)

ANOMALY_SCORES = Statement(
    "anomaly_scores",
    f"""
    SELECT wallet, raw_score, {MIN_MAX_SCALED.format("raw_score")} AS iso_score
    FROM (SELECT wallet,
                 pow(2, -avg(depth + {_PATH_LENGTH.format("node.cover")}) / {_PATH_LENGTH.format(256)})
                     AS raw_score
          FROM wallet_features JOIN tree_boxes ON {_WITHIN_BOUNDS}
          WHERE model_name = 'isolation' AND node.feature IS NULL GROUP BY wallet)
    """,
    WALLET_FEATURES,
    TREE_NODE_BOUNDS,
)

RANKED_WALLETS = Statement(
    "ranked_wallets",
    """
    SELECT row_number() OVER (ORDER BY round(final_score, 9) DESC, wallet) AS risk_rank, *
    FROM (SELECT wallet, wallet_label, iso_score, gbt_prob, cluster_risk, network_redflags,
                 0.3 * iso_score + 0.4 * gbt_prob + 0.2 * cluster_risk + 0.1 * network_redflags AS final_score
          FROM anomaly_scores JOIN probabilities USING (wallet)
          JOIN cluster_risks USING (wallet) JOIN redflags USING (wallet))
    """,
    ANOMALY_SCORES,
    PROBABILITIES,
    CLUSTER_RISKS,
    REDFLAGS,
)

PREDICTIONS = Statement(
    "predictions",
    """
    SELECT wallet_label AS truth, if(gbt_prob >= 0.5, 1, 2) AS guess,
           row_number() OVER (ORDER BY round(gbt_prob, 9) DESC, wallet) AS place
    FROM probabilities JOIN wallet_features USING (wallet) WHERE wallet_label IN (1, 2)
    """,
    PROBABILITIES,
)

PER_CLASS_METRICS = Statement(
    "class_measures",
    """
    SELECT entry, coalesce(avg((truth = code)::INT) FILTER (guess = code), 0) AS "precision",
           coalesce(avg((guess = code)::INT) FILTER (truth = code), 0) AS recall,
           if("precision" + recall = 0, 0, 2 * "precision" * recall / ("precision" + recall)) AS f1,
           count(*) FILTER (truth = code) AS support
    FROM (VALUES ('illicit', 1), ('licit', 2)) classes(entry, code) LEFT JOIN predictions ON true
    GROUP BY entry
    """,
    PREDICTIONS,
)

CLASSIFIER_METRICS = Statement(
    "classifier_quality",
    """
    SELECT counts.*, "precision", recall, f1, (precision_at_k < 0.2) IS TRUE AS weak_model
    FROM (SELECT count(*) AS n_test, count(*) FILTER (truth = 1) AS n_test_illicit, least(count(*), 20) AS k,
                 count(*) FILTER (truth = 1 AND guess = 1) AS true_positives,
                 count(*) FILTER (truth = 2 AND guess = 1) AS false_positives,
                 count(*) FILTER (truth = 1 AND guess = 2) AS false_negatives,
                 avg((truth = 1)::INT) FILTER (place <= 20) AS precision_at_k
          FROM predictions) counts
    JOIN class_measures ON entry = 'illicit'
    """,
    PER_CLASS_METRICS,
)

CLASSIFICATION_REPORT = Statement(
    "class_report",
    """
    SELECT * FROM (
        SELECT * FROM class_measures
        UNION ALL SELECT 'accuracy', NULL, NULL, coalesce(avg((truth = guess)::INT), 0), count(*)
        FROM predictions
        UNION ALL SELECT 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
        FROM class_measures
        UNION ALL SELECT 'weighted avg', sum("precision" * support) / greatest(sum(support), 1),
                         sum(recall * support) / greatest(sum(support), 1),
                         sum(f1 * support) / greatest(sum(support), 1), sum(support)::BIGINT
        FROM class_measures)
    """,
    PER_CLASS_METRICS,
)

SPLIT_COUNTS = f"""
    SELECT feature, count(used) AS split_count,
           count(used) / greatest(sum(count(used)) OVER (), 1) AS split_share,
           (row_number() OVER (ORDER BY count(used) DESC, list_position({list(FEATURES)}, feature)))::INT
               AS importance_rank
    FROM (SELECT unnest({list(FEATURES)}) AS feature)
    LEFT JOIN (SELECT unnest(nodes).feature AS used FROM model_trees WHERE model_name = 'boosted')
      ON used = feature
    GROUP BY feature
"""
