"""Default analysis parameters. Operators expose the tunable ones as keyword arguments."""

from typing import NamedTuple

SEED = 42

# Ledger calendar: step n is the week that starts n * 7 days after the origin.
CALENDAR_ORIGIN = "2026-01-01T00:00:00Z"
DAYS_PER_STEP = 7
LAST_STEP = 49

# Size of a development sample.
SAMPLE_TRANSACTIONS = 20_000
SAMPLE_WALLETS = 30_000
SAMPLE_ILLICIT_FRACTION = 0.08

# Behavioural features.
PEEL_TOLERANCE = 1.05
BURST_WINDOW_SECONDS = 86_400

# Models.
ISOLATION_TREES = 200
ISOLATION_SAMPLE = 256
BOOSTED_TREES = 300
BOOSTED_DEPTH = 5
LEARNING_RATE = 0.05
TEST_FRACTION = 0.30
GRAPH_UNITS = 32
# Maximum number of labeled wallets used to train a classifier. All wallets are scored.
TRAINING_WALLETS = 200_000

# Reports.
TOP_K = 20
ALERT_LIST_LENGTHS = (20, 100, 1000)
DECISION_THRESHOLD = 0.5
LOW_PRECISION_THRESHOLD = 0.2
HIGH_RISK_SCORE = 0.7
REASONS_PER_WALLET = 3


class BlendWeights(NamedTuple):
    """Weight of each signal in the final risk score."""

    iso_score: float = 0.30
    gbt_prob: float = 0.40
    cluster_risk: float = 0.20
    network_redflags: float = 0.10


BLEND_WEIGHTS = BlendWeights()
