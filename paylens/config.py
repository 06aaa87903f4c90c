"""Fixed vocabularies, versions and the change-detection policy."""

from __future__ import annotations

from dataclasses import dataclass

METRIC_VERSION = "2.0.0"
POLICY_VERSION = "1.0.0"
DEFAULT_CURRENCY = "IRR"

# The 22 columns an attempt file must carry, in the gateway's documented order.
ATTEMPT_COLUMNS = (
    "session_key", "try_seq", "terminal_key", "merchant_key", "category_id", "category_title",
    "amount", "adjusted_fee", "session_status", "try_status", "switch_response_code", "psp_code",
    "issuer_bank_code", "payer_card_key", "verify_type", "init_time_ms", "verify_time_ms",
    "created_at", "try_created_at", "verified_at", "settled_at", "expire_in",
)
INTEGER_COLUMNS = ("try_seq",)
BIGINT_COLUMNS = ("amount", "adjusted_fee", "init_time_ms", "verify_time_ms")
TIMESTAMP_COLUMNS = ("created_at", "try_created_at", "verified_at", "settled_at", "expire_in")

# Known statuses, lower case. A session carries one of the first four; an attempt may also be
# in the bank or have never been attempted.
SESSION_STATUSES = ("verified", "paid", "failed", "reversed")
ATTEMPT_STATUSES = ("verified", "paid", "failed", "reversed", "inbank", "noattempt")
BANK_ENTRY_STATUSES = ("inbank", "paid", "verified", "reversed")

# Data-quality reasons in report order.
QUALITY_REASONS = (
    "duplicate_attempt_key",
    "inconsistent_merchant",
    "inconsistent_terminal",
    "inconsistent_amount",
    "malformed_required_value",
    "non_positive_amount",
    "impossible_event_order",
    "unknown_status",
)
# Reasons that make a session invalid (excluded unless its status already decided it).
INVALIDATING_REASONS = (
    "inconsistent_merchant",
    "inconsistent_terminal",
    "inconsistent_amount",
    "malformed_required_value",
)

# Session amount buckets: (label, exclusive upper bound in rials); the last has no bound.
AMOUNT_BUCKETS = (
    ("under_1m", 1_000_000),
    ("1m_to_10m", 10_000_000),
    ("10m_to_100m", 100_000_000),
    ("100m_and_above", None),
)

SEVERITY_ORDER = ("critical", "high", "medium", "low")


@dataclass(frozen=True)
class InsightPolicy:
    """Thresholds of the success-rate change detector (policy 1.0.0 defaults)."""

    minimum_sample: int = 30
    minimum_change: float = 0.03
    z_threshold: float = 1.96
    shift_z_threshold: float = 3.2  # for the clearest of many days
    max_drivers: int = 5
    recovery_fraction: float = 0.5
    driver_recovery_fraction: float = 0.5
    # Severity bounds: (absolute change, impact share of baseline sales), inclusive.
    critical: tuple[float, float] = (0.20, 0.25)
    high: tuple[float, float] = (0.10, 0.15)
    medium: tuple[float, float] = (0.05, 0.05)
    version: str = POLICY_VERSION


DEFAULT_POLICY = InsightPolicy()
