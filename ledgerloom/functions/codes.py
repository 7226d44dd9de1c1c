"""Business code lists shared by the gaming-wallet jobs.

Every list here is small, fixed and known when the plan is built, so the
jobs turn them into `isin` / `when` expressions instead of lookup joins.
"""

from __future__ import annotations

# Currency classes: the soft (in-game) currency and the hard (on-chain or fiat)
# codes.  A bonus currency is the letter B followed by a hard code (BETH, BUSD).
SOFT_CURRENCIES = ("soft",)
HARD_CURRENCIES = ("USD", "ETH", "XTZ", "BOLT")

# Ledger reasons by money direction; "neutral" reasons move no balance.
CREDIT_REASONS = ("deposit", "game_win", "game_refund", "bonus_grant", "daily_reward")
DEBIT_REASONS = ("withdraw", "game_entry", "withdraw_fee", "confiscate")
NEUTRAL_REASONS = ("admin_adjust",)
KNOWN_REASONS = (
    "deposit", "withdraw", "game_entry", "game_win", "game_refund",
    "bonus_grant", "daily_reward", "admin_adjust", "withdraw_fee", "confiscate",
)
# Reasons grouped under the "game" category; every other known reason is its own category.
GAME_REASONS = ("game_entry", "game_win", "game_refund")

# Payment status labels by payment type and status code.
DEPOSIT_STATUS = {0: "not processed", 2: "rejected", 3: "processed"}
WITHDRAW_STATUS = {
    0: "requested", 1: "approved", 2: "rejected", 3: "processed",
    4: "paypal pending", 6: "confiscate",
}

# Play status bit set: the lowest set bit among these names the status.
PLAY_STATUS_BITS = (
    (1, "01. started"),
    (2, "02. cancelled"),
    (4, "03. pending"),
    (8, "04. finished"),
    (16, "05. expired"),
)
PLAY_STATUS_UNKNOWN = "99. unknown"
FAKE_PLAY_BIT = 32
FINISHED = "04. finished"

# Room flag bits.
ROOM_DELETED_BIT = 1
ROOM_NON_PAYING_BIT = 2
ROOM_FAKE_ALLOWED_BIT = 4

# User flag bit that marks a valid (accepted) user.
VALID_USER_BIT = 4

# Telemetry event names kept by the flattened event table.
EVENT_NAMES = ("Session_Start", "Session_End", "Wallet_Connected", "Onramp", "Award", "Level_Up")
ALLOWED_EVENT_FORMATS = ("v2",)

# Issue labels written to quarantine tables, by rule number.
ISSUE_INVALID_USER = "user_id flags column issue"
ISSUE_USER_APP = "app not of the user's company"
ISSUE_SEVERAL_IDENTITIES = "user with several identities"
ISSUE_DUPLICATE = "DUPLICATE in source"
ISSUE_PRIZE_CURRENCY = "prize currency differs from room"
ISSUE_FEE_CURRENCY = "fee currency differs from room"
ISSUE_UNKNOWN_WALLET = "ident_value not among accepted identities"
ISSUE_NUMBERS = {
    ISSUE_INVALID_USER: 11, ISSUE_UNKNOWN_WALLET: 11, ISSUE_USER_APP: 12, ISSUE_SEVERAL_IDENTITIES: 12,
    ISSUE_DUPLICATE: 21, ISSUE_PRIZE_CURRENCY: 41, ISSUE_FEE_CURRENCY: 42,
}
