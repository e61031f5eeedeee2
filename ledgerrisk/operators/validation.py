"""Validation rules for joined ledger and observation rows, as SQL predicates that are true for an invalid field."""

from ledgerrisk.functions.parsing import parse_port, parse_utc_timestamp
from ledgerrisk.schemas import ILLICIT, LICIT, PAYMENTS, UNKNOWN

Rules = dict[str, str]

# A null amount or fee is valid: the payment is still counted, but adds nothing to sums.
MONEY_RULES: Rules = {
    name: f"coalesce({name} < 0, false)" for name in ("amount_btc", "fee_btc")
}

CLASS_RULES: Rules = {
    "tx_class": f"coalesce(tx_class NOT IN ({ILLICIT}, {LICIT}, {UNKNOWN}), true)"
}

# The payment fields that come from an observation. All must be non-null after parsing.
OBSERVED_FIELDS = {
    "timestamp": parse_utc_timestamp("observed_at"),
    "src_ip": "src_ip",
    "dst_ip": "dst_ip",
    "src_port": parse_port("src_port"),
    "dst_port": parse_port("dst_port"),
    "country": "country",
    "asn": "asn",
}
OBSERVATION_RULES: Rules = {
    name: f"{expr} IS NULL" for name, expr in OBSERVED_FIELDS.items()
}

FEED_RULES: Rules = {"txid": "txid IS NULL"} | OBSERVATION_RULES

ALL_RULES: Rules = FEED_RULES | MONEY_RULES | CLASS_RULES


def is_valid_sql(rules: Rules) -> str:
    """Build a SQL predicate that is true for rows that violate none of the rules."""
    return f"NOT ({' OR '.join(rules.values())})"


def invalid_fields_sql(rules: Rules) -> str:
    """Build a SQL array of the names of a row's invalid fields, in payment schema order."""
    checks = (
        f"if({rules[name]}, '{name}', NULL)" for name in PAYMENTS if name in rules
    )
    return f"array_compact(array({', '.join(checks)}))"
