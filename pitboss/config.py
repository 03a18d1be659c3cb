"""Business constants of the player and floor analytics.

Every value here is a default; the functions that use them take an
override argument so a property can tune its own floor without editing
this module.
"""

from __future__ import annotations

# Length of the tumbling feature window, in minutes.
WINDOW_MINUTES = 5

# House edge per game, as a fraction of the amount bet. Games missing here
# (roulette, misspelt or NULL game names) earn no theo.
HOUSE_EDGE = {
    "slots": 0.0750,
    "baccarat": 0.0115,
    "blackjack": 0.0075,
}

# High-roller similarity: (feature, weight, cap). Each term adds
# weight * min(feature / cap, 1); the weights sum to 1.
SIMILARITY_TERMS = (
    ("avg_bet", 0.20, 500.0),
    ("pct_baccarat", 0.20, 0.65),
    ("pct_blackjack", 0.10, 0.30),
    ("fnb_spend", 0.08, 150.0),
    ("hotel_spend", 0.06, 200.0),
    ("category_diversity", 0.06, 3.0),
    ("spend_per_minute", 0.10, 50.0),
    ("cumulative_theo_win", 0.20, 1500.0),
)

# The radar keeps non-high-roller windows scoring strictly above this.
RADAR_THRESHOLD = 0.4

# Player action rules.
URGENT_CHURN = 0.45
RETENTION_CHURN = 0.38
URGENT_TIERS = ("silver", "gold", "platinum", "diamond")
VIP_EXCLUDED_TIERS = ("platinum", "diamond")

# Offer sizing: (share of lifetime theo, multiple of the average bet) for
# urgent retention, a high-roller trajectory, a retention offer and the rest.
OFFER_RATES = {
    "urgent": (0.40, 2.0),
    "trajectory": (0.35, 1.5),
    "retention": (0.25, 1.0),
    "standard": (0.15, 0.5),
}

# Table limit rules.
RAISE_MIN_PLAYERS = 3
RAISE_BET_SHARE_OF_MAX = 0.70
LOWER_MAX_PLAYERS = 1
LOWER_MAX_BETS = 8
LOWER_MIN_LIMIT = 10.0
HOT_MIN_PLAYERS = 2
HOT_MIN_THEO = 300.0
COLD_MAX_BETS = 3
RAISE_FACTOR = 1.5
LOWER_FACTOR = 0.5
LOWEST_LIMIT = 1.0

# Monthly KPI baselines for the dashboard deltas, with the smallest delta
# worth showing.
KPI_BASELINE = {
    "avg_bet": 185.0,
    "total_wagered": 150000.0,
    "theo_win_window": 7500.0,
    "avg_house_edge": 0.05,
}
KPI_MIN_DELTA = 1.0
KPI_MIN_EDGE_DELTA = 0.0001

# Radar display bands on the 3-place similarity.
BAND_HIGH = 0.70
BAND_MEDIUM = 0.55

# Tier display order of the tier report.
TIER_ORDER = ("diamond", "platinum", "gold", "silver", "bronze")

# Model features, in the order the models read them.
MODEL_FEATURES = (
    "avg_bet",
    "win_rate",
    "pct_slots",
    "pct_baccarat",
    "pct_blackjack",
    "fnb_spend",
    "hotel_spend",
    "category_diversity",
    "spend_per_minute",
    "high_roller_similarity",
)

# Games the next-game model chooses from, in their tie-break order.
NEXT_GAMES = ("slots", "baccarat", "blackjack")
OFFER_TYPES = ("free_play", "fnb_voucher", "hotel_upgrade", "cashback")

# Label rules.
CHURN_WEIGHTS = {"spend": 0.35, "diversity": 0.25, "win_rate": 0.20, "noise": 0.20}
CHURN_NOISE_MAX = 0.4
CHURN_POWER = 1.3
TRAJECTORY_SIMILARITY = 0.45
TRAJECTORY_MIN_DIVERSITY = 2
LABEL_SEED = 42
TEST_SHARE = 0.2

# Model sizes.
FOREST_TREES = 100
FOREST_DEPTH = 10
BOOSTED_ROUNDS = 100
BOOSTED_DEPTH = 5
MODEL_SEED = 42

# Chat memory: messages per session, characters per part, result rows.
MEMORY_MESSAGES = 6
MEMORY_CHARS = 500
MEMORY_RESULT_ROWS = 8
