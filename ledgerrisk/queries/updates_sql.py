"""DuckDB SQL for the incremental updates, comparing full recomputations before and after the latest week."""

from ledgerrisk.queries.features_sql import WALLET_FEATURES
from ledgerrisk.queries.graph_sql import IP_COMPONENTS
from ledgerrisk.queries.ingest_sql import PAYMENTS
from ledgerrisk.queries.statements import Statement

_IS_NEW = """"timestamp" >= TIMESTAMP '2026-12-10'"""


def _exclude_latest_week(statement: Statement) -> str:
    payments_sql = PAYMENTS.steps["payments"]
    return statement.replace(
        payments_sql, f"SELECT * FROM ({payments_sql}) WHERE NOT {_IS_NEW}"
    )


FEATURE_CHANGES = Statement(
    "feature_changes",
    f"""
    SELECT f.*,
           CASE WHEN o.wallet IS NULL THEN 'inserted'
                WHEN f.peel_chain_depth > o.peel_chain_depth OR f.ip_reuse_score > o.ip_reuse_score
                  OR f.wallet IN (SELECT unnest([src_wallet, dst_wallet]) FROM payments WHERE {_IS_NEW})
                THEN 'updated' ELSE 'unchanged' END AS change_kind
    FROM wallet_features f LEFT JOIN ({_exclude_latest_week(WALLET_FEATURES)}) o ON o.wallet = f.wallet
    """,
    WALLET_FEATURES,
)

COMPONENT_CHANGES = Statement(
    "component_changes",
    f"""
    SELECT c.wallet, o.component AS previous_component, c.component, c.component_size
    FROM ip_components c LEFT JOIN ({_exclude_latest_week(IP_COMPONENTS)}) o ON o.wallet = c.wallet
    """,
    IP_COMPONENTS,
)
