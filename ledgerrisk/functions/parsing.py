"""Strict parsers for raw values. Each takes and returns a SQL expression; malformed input yields null."""

from ledgerrisk.defaults import CALENDAR_ORIGIN, DAYS_PER_STEP, LAST_STEP

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_OF_DAY = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
_PORT = r"-?[0-9]{1,9}(\.0+)?"
_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"


def _matches(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'\A{pattern}\z'"


def parse_utc_timestamp(text: str) -> str:
    """Parse a timezone-naive ISO timestamp as UTC, regardless of the session time zone."""
    is_valid = _matches(text, f"{_DATE}[T ]{_TIME_OF_DAY}")
    return f"if({is_valid}, try_cast(concat({text}, 'Z') AS TIMESTAMP), NULL)"


def parse_port(text: str) -> str:
    """Parse a port as an integer, accepting forms such as ``8333.0``. The range is not validated."""
    return f"if({_matches(text, _PORT)}, try_cast(substring_index({text}, '.', 1) AS INT), NULL)"


def ipv4_to_long(text: str) -> str:
    """Convert a dotted IPv4 address to a BIGINT. Padding and leading zeros are rejected."""
    octets = [
        f"try_cast(split_part({text}, '.', {i + 1}) AS BIGINT) * {256 ** (3 - i)}"
        for i in range(4)
    ]
    is_valid = _matches(text, rf"({_OCTET}\.){{3}}{_OCTET}")
    return f"if({is_valid}, {' + '.join(octets)}, NULL)"


def nan_to_null(value: str) -> str:
    """Replace NaN with null. Exports use both for missing values, but aggregates only skip nulls."""
    return f"nanvl(CAST({value} AS DOUBLE), CAST(NULL AS DOUBLE))"


def step_start(
    step: str, origin: str = CALENDAR_ORIGIN, last_step: int = LAST_STEP
) -> str:
    """Convert a ledger time step to its start timestamp, or null if the step is out of range."""
    epoch_seconds = (
        f"unix_seconds(TIMESTAMP '{origin}') + {step} * {DAYS_PER_STEP * 86_400}L"
    )
    return f"if({step} BETWEEN 1 AND {last_step}, timestamp_seconds({epoch_seconds}), NULL)"
