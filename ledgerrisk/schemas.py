"""Schemas of the raw input tables and the stored results."""

from dataclasses import dataclass, field

ILLICIT, LICIT, UNKNOWN = 1, 2, 3

Columns = dict[str, str]


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


# Named transaction-level features in the ledger export.
NAMED_TX_FEATURES: Columns = {
    "total_btc_transacted": "double",
    "avg_btc_per_tx": "double",
    "num_input_addresses": "int",
    "num_output_addresses": "int",
    "fee_btc": "double",
    "tx_size_bytes": "int",
    "num_inputs": "int",
    "num_outputs": "int",
    "in_degree": "int",
    "out_degree": "int",
    "local_time_step": "int",
    "time_since_first_seen": "int",
    "time_since_last_seen": "int",
    "loop_flag": "int",
    "self_change_ratio": "double",
    "max_input_value": "double",
    "max_output_value": "double",
}

MODEL_TREES: Columns = {
    "tree_id": "bigint",
    "model_name": "string",
    "nodes": "array<struct<feature:string,threshold:double,left_child:int,right_child:int,"
    "leaf_value:double,cover:bigint>>",
}

# Loss reduction from each node's split, null for leaves. May be absent from an externally trained classifier.
SPLIT_GAINS: Columns = {"gains": "array<double>"}


@dataclass(frozen=True)
class RawTableSchema:
    """Required and optional columns of an input table. Undeclared columns are passed through unchanged.

    ``ord`` is a row's position in the input and determines which of several rows comes first.
    ``aliases`` maps common alternative column names, in lowercase, to the canonical names.
    ``anonymous`` lists the prefixes of anonymized feature columns; an export may have any number of such columns.
    """

    required: Columns
    optional: Columns = field(default_factory=dict)
    aliases: dict[str, str] = field(default_factory=dict)
    anonymous: tuple[str, ...] = ()

    @property
    def columns(self) -> Columns:
        return self.required | self.optional


_ANONYMOUS_FEATURE_PREFIXES = ("anon_feat_", "local_feature_", "aggregate_feature_")

RAW_TABLES = {
    "txs_features": RawTableSchema(
        {"ord": "bigint", "txid": "string"},
        optional=NAMED_TX_FEATURES | {"time_step": "int"},
        aliases={"time step": "time_step"},
        anonymous=_ANONYMOUS_FEATURE_PREFIXES,
    ),
    "txs_features_anon": RawTableSchema(
        {"ord": "bigint", "txid": "string"},
        optional={"time_step": "int"},
        aliases={"time step": "time_step"},
        anonymous=_ANONYMOUS_FEATURE_PREFIXES,
    ),
    "txs_classes": RawTableSchema(
        {"ord": "bigint", "txid": "string", "tx_class": "int"},
        aliases={"class": "tx_class"},
    ),
    "txs_edgelist": RawTableSchema({"txid1": "string", "txid2": "string"}),
    "addr_tx": RawTableSchema(
        {"ord": "bigint", "input_address": "string", "txid": "string"}
    ),
    "tx_addr": RawTableSchema(
        {"ord": "bigint", "txid": "string", "output_address": "string"}
    ),
    "wallets": RawTableSchema(
        {"ord": "bigint", "address": "string"},
        optional={"wallet_class": "int", "btc_transacted_mean": "double"},
        aliases={"class": "wallet_class"},
    ),
    "net_observations": RawTableSchema(
        {
            "ord": "bigint",
            "txid": "string",
            "observed_at": "string",
            "src_ip": "string",
            "dst_ip": "string",
            "src_port": "string",
            "dst_port": "string",
            "country": "string",
            "asn": "string",
        },
        aliases={"timestamp": "observed_at"},
    ),
    "ip_ranges": RawTableSchema(
        {
            "range_id": "bigint",
            "first_ip": "bigint",
            "last_ip": "bigint",
            "country": "string",
            "asn": "string",
        }
    ),
    "wallet_lookups": RawTableSchema(
        {"lookup_id": "bigint", "wallet": "string"},
        optional={"other_wallet": "string", "radius": "int"},
    ),
    "model_trees": RawTableSchema(MODEL_TREES, optional=SPLIT_GAINS),
}

LABEL_DIRECTORY: Columns = {
    name: RAW_TABLES["wallets"].columns[name]
    for name in ("ord", "address", "wallet_class")
}

PAYMENTS: Columns = {
    "txid": "string",
    "timestamp": "timestamp",
    "src_wallet": "string",
    "dst_wallet": "string",
    "amount_btc": "double",
    "fee_btc": "double",
    "src_ip": "string",
    "dst_ip": "string",
    "src_port": "int",
    "dst_port": "int",
    "country": "string",
    "asn": "string",
    "tx_class": "int",
}

# An export row joined to one class row and one observation, before cleaning.
JOINED: Columns = dict.fromkeys(
    ["features_ord", "class_ord", "observation_ord"], "bigint"
) | {
    "txid": "string",
    "observed_at": "string",
    "src_wallet": "string",
    "dst_wallet": "string",
    "amount_btc": "double",
    "fee_btc": "double",
    "src_ip": "string",
    "dst_ip": "string",
    "src_port": "string",
    "dst_port": "string",
    "country": "string",
    "asn": "string",
    "tx_class": "int",
}

SENDER_SKETCHES: Columns = {
    "ip": "string",
    "period": "string",
    "payments": "bigint",
    "senders": "binary",
}

# Model input features. Their order determines the order of attributions and breaks ties between features.
FEATURES: Columns = {
    "fan_in": "bigint",
    "fan_out": "bigint",
    "total_btc_volume": "double",
    "num_tx_total": "bigint",
    "avg_tx_value": "double",
    "active_lifespan_days": "double",
    "peel_chain_depth": "bigint",
    "ip_reuse_score": "bigint",
    "burst_ratio": "double",
    "geo_country_diversity": "bigint",
    "geo_asn_diversity": "bigint",
    "fee_btc": "double",
}

FEATURE_TABLE: Columns = {"wallet": "string"} | FEATURES | {"wallet_label": "int"}

VERTICES: Columns = {
    "id": "string",
    "type": "string",
    "address": "string",
    "txid": "string",
    "amount_btc": "double",
    "timestamp": "timestamp",
    "tx_class": "int",
    "ip": "string",
    "country": "string",
    "asn": "string",
}

EDGES: Columns = {
    "src": "string",
    "dst": "string",
    "relation": "string",
    "timestamp": "timestamp",
}

SCORES: Columns = dict.fromkeys(
    ["iso_score", "gbt_prob", "cluster_risk", "network_redflags", "final_score"],
    "double",
)

RISK: Columns = {
    "risk_rank": "bigint",
    "wallet": "string",
    "wallet_label": "int",
} | SCORES

BACKTEST: Columns = (
    {"cutoff": "timestamp"}
    | RISK
    | {"later_sends": "bigint", "later_illicit_sends": "bigint"}
)

SPLIT: Columns = {"wallet": "string", "split": "string"}

GRAPH_NETWORK: Columns = {
    "unit": "int",
    "weights": "array<double>",
    "bias": "double",
    "output_weight": "double",
}

GRAPH_SCORES: Columns = {
    "wallet": "string",
    "wallet_label": "int",
    "split": "string",
    "graph_prob": "double",
}

EXPLANATIONS: Columns = RISK | {
    "base_value": "double",
    "attributions": "array<double>",
    "drivers": "array<string>",
    "reason": "string",
    "label_text": "string",
    "alert_line": "string",
}

QUALITY: Columns = {
    "n_test": "bigint",
    "n_test_illicit": "bigint",
    "k": "bigint",
    "true_positives": "bigint",
    "false_positives": "bigint",
    "false_negatives": "bigint",
    "precision_at_k": "double",
    "precision": "double",
    "recall": "double",
    "f1": "double",
    "weak_model": "boolean",
}

METRICS: Columns = QUALITY | {
    "feature_importances": "map<string,bigint>",
    "feature_gains": "map<string,double>",
    "ensemble_weights": "map<string,double>",
}
