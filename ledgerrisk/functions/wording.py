"""SQL expressions that format labels, explanations and alerts for investigators."""

from ledgerrisk.defaults import REASONS_PER_WALLET
from ledgerrisk.functions.numbers import COMPARISON_DECIMALS
from ledgerrisk.schemas import FEATURES, ILLICIT, LICIT, UNKNOWN

# Descriptions are neutral: a positive attribution means a value raised the score, not that the value is high.
FEATURE_DESCRIPTIONS = {
    "fan_in": "the number of wallets that pay it",
    "fan_out": "the number of wallets that it pays",
    "total_btc_volume": "the amount of coin passing through it",
    "num_tx_total": "how many payments it takes part in",
    "avg_tx_value": "the typical size of its payments",
    "active_lifespan_days": "how long it has been active",
    "peel_chain_depth": "the length of the hand-off chain that it starts",
    "ip_reuse_score": "how many senders use the same IP",
    "burst_ratio": "how much of its sending falls within one day",
    "geo_country_diversity": "the number of countries it sends from",
    "geo_asn_diversity": "the number of networks it sends from",
    "fee_btc": "the fees that it pays",
}
REASON_PREFIX = "This wallet's score is raised most by "
NO_REASON = "None of this wallet's features raises its classifier score."


def _string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def label_name(code: str) -> str:
    """Map a class code to its display name in reports."""
    return (
        f"CASE {code} WHEN {ILLICIT} THEN 'Known illicit' WHEN {LICIT} THEN 'Known licit' "
        f"WHEN {UNKNOWN} THEN 'Unlabeled' ELSE concat('Unknown (', {code}, ')') END"
    )


def alert_label(code: str) -> str:
    """Map a class code to its alert label, using uppercase to highlight known illicit wallets."""
    return (
        f"CASE {code} WHEN {ILLICIT} THEN 'KNOWN ILLICIT' WHEN {LICIT} THEN 'known licit' "
        "ELSE 'unlabeled' END"
    )


def top_features(attributions: str, limit: int = REASONS_PER_WALLET) -> str:
    """Select the names of the features with the largest positive attributions, breaking ties by feature order."""
    names = ", ".join(map(_string_literal, FEATURES))
    sort_keys = f"transform({attributions}, (a, i) -> struct(-round(a, {COMPARISON_DECIMALS}) AS pull, i))"
    top_positive = (
        f"slice(sort_array(filter({sort_keys}, f -> f.pull < 0)), 1, {limit})"
    )
    return f"transform({top_positive}, f -> array({names})[f.i])"


def format_reason(features: str) -> str:
    """Format an array of feature names as a sentence, listing them as 'A', 'A and B' or 'A, B, and C'."""
    entries = ", ".join(
        f"{_string_literal(name)}, {_string_literal(phrase)}"
        for name, phrase in FEATURE_DESCRIPTIONS.items()
    )
    phrase = f"coalesce(try_element_at(map({entries}), name), name)"
    needs_conjunction = f"i > 0 AND i = size({features}) - 1"
    phrases = f"transform({features}, (name, i) -> concat(if({needs_conjunction}, 'and ', ''), {phrase}))"
    joined_phrases = f"array_join({phrases}, if(size({features}) > 2, ', ', ' '))"
    sentence = f"concat({_string_literal(REASON_PREFIX)}, {joined_phrases}, '.')"
    return f"if(size({features}) = 0, {_string_literal(NO_REASON)}, {sentence})"


def alert_line(wallet: str, score: str, label_text: str, reason: str) -> str:
    """Format a wallet's address, risk score, label and reason as a single alert line."""
    return f"format_string('%s | risk %.3f | %s | %s', {wallet}, {score}, {label_text}, {reason})"
