"""DuckDB SQL over the raw tables for the sampling queries that involve no randomness."""

INDUCED_EDGES = """
    SELECT txid1, txid2 FROM txs_edgelist
    WHERE txid1 IN (SELECT txid FROM txs_classes WHERE tx_class IN (1, 2))
      AND txid2 IN (SELECT txid FROM txs_classes WHERE tx_class IN (1, 2))
"""

_TRANSACTION_ADDRESSES = """
    (SELECT txid, input_address AS address, true AS is_input FROM addr_tx
     UNION ALL SELECT txid, output_address, false FROM tx_addr)"""

ILLICIT_TRANSACTION_WALLETS = f"""
    SELECT address, count(DISTINCT txid) FILTER (is_input) AS input_txs,
           count(DISTINCT txid) FILTER (NOT is_input) AS output_txs
    FROM {_TRANSACTION_ADDRESSES}
    WHERE address IS NOT NULL AND txid IN (SELECT txid FROM txs_classes WHERE tx_class = 1)
    GROUP BY address
"""

TRANSACTION_SIDES = f"""
    SELECT txid, bool_or(kept AND is_input) AS has_input, bool_or(kept AND NOT is_input) AS has_output,
           NOT (has_input AND has_output) AS orphaned
    FROM (SELECT *, (address IN (SELECT address FROM wallets)) IS TRUE AS kept FROM {_TRANSACTION_ADDRESSES})
    WHERE txid IS NOT NULL
    GROUP BY txid
"""
