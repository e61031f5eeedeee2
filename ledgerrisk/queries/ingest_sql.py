"""The ingest queries as DuckDB SQL over the raw tables."""

from ledgerrisk.queries.statements import Statement

LABEL_NAME = """CASE {0} WHEN 1 THEN 'Known illicit' WHEN 2 THEN 'Known licit' WHEN 3 THEN 'Unlabeled'
                ELSE 'Unknown (' || {0} || ')' END"""

PARSED_OBSERVATIONS = Statement(
    "parsed_observations",
    r"""
    SELECT *,
           CASE WHEN observed_at NOT LIKE '0000%' AND regexp_full_match(
                    observed_at, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
                THEN try_cast(observed_at AS TIMESTAMP) END AS seen_at,
           CASE WHEN regexp_full_match(src_port, '-?\d{1,9}(\.0+)?')
                THEN try_cast(split_part(src_port, '.', 1) AS INT) END AS src_port_number,
           CASE WHEN regexp_full_match(dst_port, '-?\d{1,9}(\.0+)?')
                THEN try_cast(split_part(dst_port, '.', 1) AS INT) END AS dst_port_number,
           seen_at IS NOT NULL AND src_port_number IS NOT NULL AND dst_port_number IS NOT NULL
               AND src_ip IS NOT NULL AND dst_ip IS NOT NULL
               AND country IS NOT NULL AND asn IS NOT NULL AS is_valid
    FROM net_observations
    """,
)

DEDUPLICATED_OBSERVATIONS = Statement(
    "first_sightings",
    """
    SELECT * FROM parsed_observations WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY txid ORDER BY ord) = 1
    """,
    PARSED_OBSERVATIONS,
)

DEDUPLICATED_TX_FEATURES = Statement(
    "first_entries",
    """
    SELECT * FROM txs_features
    WHERE (total_btc_transacted < 0 OR fee_btc < 0) IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY txid ORDER BY ord) = 1
    """,
)

FIRST_ENDPOINTS = Statement(
    "first_endpoints",
    """
    SELECT txid, src_wallet, dst_wallet
    FROM (SELECT txid, first(input_address ORDER BY ord) AS src_wallet FROM addr_tx GROUP BY txid)
    FULL JOIN (SELECT txid, first(output_address ORDER BY ord) AS dst_wallet FROM tx_addr GROUP BY txid)
    USING (txid)
    WHERE txid IS NOT NULL
    """,
)

_ENDPOINT_CLASS_OBSERVATION_JOINS = """
    JOIN first_endpoints USING (txid)
    JOIN (SELECT txid, arg_min(tx_class, ord) AS tx_class
          FROM txs_classes WHERE tx_class IN (1, 2, 3) GROUP BY txid) USING (txid)
    JOIN first_sightings USING (txid)"""
_AMOUNT_AND_FEE = """if(isnan(total_btc_transacted), NULL, total_btc_transacted) AS amount_btc,
                     if(isnan(fee_btc), NULL, fee_btc) AS fee_btc"""
_OBSERVATION_COLUMNS = "src_ip, dst_ip, src_port_number AS src_port, dst_port_number AS dst_port, country, asn"

PAYMENTS = Statement(
    "payments",
    f"""
    SELECT txid, seen_at AS "timestamp", src_wallet, dst_wallet,
           {_AMOUNT_AND_FEE},
           {_OBSERVATION_COLUMNS}, tx_class
    FROM first_entries {_ENDPOINT_CLASS_OBSERVATION_JOINS}
    WHERE src_wallet IS NOT NULL AND dst_wallet IS NOT NULL
    """,
    DEDUPLICATED_TX_FEATURES,
    FIRST_ENDPOINTS,
    DEDUPLICATED_OBSERVATIONS,
)

ANONYMIZED_PAYMENTS = Statement(
    "anonymized_payments",
    f"""
    SELECT txid, seen_at AS "timestamp", src_wallet, dst_wallet,
           coalesce(mean_amount, 0) AS amount_btc, 0::DOUBLE AS fee_btc, {_OBSERVATION_COLUMNS}, tx_class
    FROM (SELECT DISTINCT txid FROM txs_features_anon) {_ENDPOINT_CLASS_OBSERVATION_JOINS}
    LEFT JOIN (SELECT address, avg(btc_transacted_mean) AS mean_amount
               FROM wallets WHERE NOT isnan(btc_transacted_mean) GROUP BY address) ON address = src_wallet
    WHERE src_wallet IS NOT NULL AND dst_wallet IS NOT NULL AND coalesce(mean_amount, 0) >= 0
    """,
    FIRST_ENDPOINTS,
    DEDUPLICATED_OBSERVATIONS,
)

JOINED_ROWS = Statement(
    "fused_rows",
    f"""
    SELECT f.ord AS features_ord, c.ord AS class_ord, o.ord AS observation_ord, f.txid, observed_at,
           src_wallet, dst_wallet,
           {_AMOUNT_AND_FEE},
           src_ip, dst_ip, src_port, dst_port, country, asn, tx_class
    FROM txs_features f
    LEFT JOIN txs_classes c ON c.txid = f.txid
    LEFT JOIN first_endpoints e ON e.txid = f.txid
    LEFT JOIN net_observations o ON o.txid = f.txid
    """,
    FIRST_ENDPOINTS,
)

VALIDATED_ROWS = Statement(
    "checked_rows",
    """
    SELECT f.*, list_filter([
               if(txid IS NULL, 'txid', NULL),
               if(seen_at IS NULL, 'timestamp', NULL),
               if(amount_btc < 0, 'amount_btc', NULL),
               if(fee_btc < 0, 'fee_btc', NULL),
               if(src_ip IS NULL, 'src_ip', NULL),
               if(dst_ip IS NULL, 'dst_ip', NULL),
               if(src_port_number IS NULL, 'src_port', NULL),
               if(dst_port_number IS NULL, 'dst_port', NULL),
               if(country IS NULL, 'country', NULL),
               if(asn IS NULL, 'asn', NULL),
               if(tx_class IN (1, 2, 3), NULL, 'tx_class')], lambda name: name IS NOT NULL) AS errors
    FROM fused_rows f
    JOIN (SELECT DISTINCT ord, seen_at, src_port_number, dst_port_number FROM parsed_observations)
      ON ord = observation_ord
    WHERE src_wallet IS NOT NULL AND dst_wallet IS NOT NULL AND observed_at IS NOT NULL
    """,
    JOINED_ROWS,
    PARSED_OBSERVATIONS,
)

REJECTED_ROWS = Statement(
    "rejected_rows", "SELECT * FROM checked_rows WHERE len(errors) > 0", VALIDATED_ROWS
)

INGEST_FUNNEL = Statement(
    "funnel",
    """
    SELECT (SELECT count(*) FROM fused_rows) AS joined_rows,
           (SELECT count(*) FROM fused_rows) - (SELECT count(*) FROM checked_rows) AS incomplete_rows,
           (SELECT count(*) FROM rejected_rows) AS invalid_rows,
           count(*) - count(DISTINCT txid) AS duplicate_rows,
           count(DISTINCT txid) AS payments,
           (SELECT coalesce(list(array_to_string(errors, ',')
                                 ORDER BY features_ord, class_ord, observation_ord)[:3], [])
            FROM rejected_rows) AS first_errors
    FROM checked_rows WHERE len(errors) = 0
    """,
    REJECTED_ROWS,
)

TIME_ORDERED_PAYMENTS = Statement(
    "time_ordered_payments",
    """SELECT row_number() OVER (ORDER BY "timestamp", txid) AS sequence_no, * FROM payments""",
    PAYMENTS,
)

NULL_PROFILE = Statement(
    "null_profile",
    " UNION ALL ".join(
        f"""
        SELECT '{table}' AS dataset, column_name, null_count, (SELECT count(*) FROM {table}) AS row_count
        FROM (SELECT count(CASE WHEN COLUMNS(*) IS NULL THEN 1
                                WHEN typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan'
                                THEN 1 END)
              FROM {table})
        UNPIVOT (null_count FOR column_name IN (COLUMNS(*)))
        WHERE null_count > 0
        """
        for table in (
            "txs_features",
            "txs_classes",
            "addr_tx",
            "tx_addr",
            "net_observations",
            "payments",
        )
    ),
    PAYMENTS,
)

GEOLOCATED_OBSERVATIONS = Statement(
    "located_observations",
    r"""
    SELECT ord, txid, src_ip, range_id, r.country AS geo_country, r.asn AS geo_asn,
           CASE WHEN range_id IS NOT NULL THEN (r.country = o.country AND r.asn = o.asn) IS TRUE END AS agrees
    FROM (SELECT DISTINCT *,
                 CASE WHEN regexp_full_match(src_ip, '((0|[1-9]\d{0,2})\.){3}(0|[1-9]\d{0,2})')
                      THEN try_cast(string_split(src_ip, '.') AS BIGINT[]) END AS octets,
                 CASE WHEN list_max(octets) <= 255
                      THEN ((octets[1] * 256 + octets[2]) * 256 + octets[3]) * 256 + octets[4] END AS number
          FROM net_observations) o
    LEFT JOIN ip_ranges r ON number BETWEEN first_ip AND last_ip
    QUALIFY row_number() OVER (PARTITION BY ord ORDER BY last_ip - first_ip, range_id) = 1
    """,
)

ALIGNED_TIME_STEPS = Statement(
    "aligned_steps",
    """
    SELECT dialect, s.ord, s.txid, time_step,
           CASE WHEN time_step BETWEEN 1 AND 49
                THEN TIMESTAMP '2026-01-01' + to_weeks(time_step) END AS step_start,
           seen_at AS observed_time,
           (epoch_us(seen_at) - epoch_us(step_start)) / 1e6 AS lag_seconds,
           lag_seconds >= 0 AND lag_seconds < 604800 AS within_step
    FROM (SELECT 'named' AS dialect, ord, txid, local_time_step AS time_step FROM txs_features
          UNION ALL SELECT 'anonymized', ord, txid, time_step FROM txs_features_anon) s
    LEFT JOIN first_sightings o ON o.txid = s.txid
    """,
    DEDUPLICATED_OBSERVATIONS,
)

ANONYMOUS_FEATURE_VALUES = Statement(
    "anonymous_values",
    """
    SELECT ord, column_name, substr(column_name, 11)::INT AS place, nullif(x, 'NaN') AS x
    FROM (SELECT ord, COLUMNS('anon_feat_.*') FROM txs_features)
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS('anon_feat_.*')))
    """,
)

FEATURE_SCREENING = Statement(
    "column_screen",
    """
    SELECT column_name, n_values, variance, max_abs_corr,
           (variance >= 0.001) IS TRUE AND (max_abs_corr > 0.95) IS NOT TRUE AS keep
    FROM (SELECT column_name, count(x) AS n_values, var_samp(x) AS variance FROM anonymous_values GROUP BY 1)
    LEFT JOIN (SELECT column_name, max(abs(r)) AS max_abs_corr
               FROM (SELECT a.column_name, corr(a.x, b.x) AS r
                     FROM anonymous_values a JOIN anonymous_values b ON a.ord = b.ord AND b.place < a.place
                     WHERE a.x IS NOT NULL AND b.x IS NOT NULL
                     GROUP BY a.column_name, b.place
                     HAVING min(a.x) < max(a.x) AND min(b.x) < max(b.x))
               GROUP BY 1) USING (column_name)
    """,
    ANONYMOUS_FEATURE_VALUES,
)

PREPARED_TABLES = Statement(
    "prepared_tables",
    """
    SELECT unnest(['payments', 'features', 'vertices', 'edges']) AS dataset,
           unnest([n, wallet_total, n + wallet_total + ip_total, 4 * n]) AS row_count,
           wallet_total AS wallet_count,
           unnest([coin, 2 * coin, coin, NULL]) AS total_btc
    FROM (SELECT count(*) // 2 AS n, coalesce(sum(amount_btc), 0) / 2 AS coin,
                 count(DISTINCT wallet) AS wallet_total, count(DISTINCT ip) AS ip_total
          FROM (SELECT amount_btc, unnest([src_wallet, dst_wallet]) AS wallet, unnest([src_ip, dst_ip]) AS ip
                FROM payments))
    """,
    PAYMENTS,
)

MAJORITY_LABELS = Statement(
    "majority_labels",
    """
    SELECT wallet, coalesce(tx_class, 3) AS wallet_label, coalesce(votes, 0) AS votes,
           coalesce(sends, 0)::BIGINT AS sends
    FROM (SELECT src_wallet AS wallet FROM payments UNION SELECT dst_wallet FROM payments)
    LEFT JOIN (SELECT src_wallet AS wallet, tx_class, count(*) AS votes,
                      sum(count(*)) OVER (PARTITION BY src_wallet) AS sends
               FROM payments GROUP BY src_wallet, tx_class
               QUALIFY row_number() OVER (PARTITION BY src_wallet ORDER BY count(*) DESC, tx_class) = 1)
    USING (wallet)
    """,
    PAYMENTS,
)

RESOLVED_LABELS = Statement(
    "resolved_labels",
    """
    SELECT wallet, if(address IS NULL, wallet_label, coalesce(wallet_class, 3)) AS wallet_label,
           CASE WHEN address IS NOT NULL THEN 'listed' WHEN sends > 0 THEN 'majority'
                ELSE 'default' END AS label_source
    FROM majority_labels
    LEFT JOIN (SELECT address, first(wallet_class ORDER BY ord) AS wallet_class FROM wallets GROUP BY address)
      ON address = wallet
    """,
    MAJORITY_LABELS,
)

CLASS_BALANCE = Statement(
    "class_balance",
    f"""
    SELECT level, class_code, {LABEL_NAME.format("class_code")} AS class_name, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY level) AS share
    FROM (SELECT 'payment' AS level, tx_class AS class_code FROM payments
          UNION ALL SELECT 'wallet', wallet_label FROM resolved_labels)
    GROUP BY level, class_code
    """,
    RESOLVED_LABELS,
)
