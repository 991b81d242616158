"""Display formatting for audit log lines and the threat dashboard."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# The dashboard style class for each attack type.
BADGES = {"SQLi": "sqli", "DDoS": "ddos", "Brute Force": "brute"}
DEFAULT_BADGE = "normal"

# Shown for a record without a score, such as a manual block.
UNSCORED_CONFIDENCE = "99.0%"

# The audit line template and its placeholder for missing fields.
AUDIT_LINE = "  [BLOCKED] IP: %s | Type: %s | Score: %s"
MISSING_TEXT = "None"


def format_fixed_point(units: Column, decimals: int) -> Column:
    """Format an integer count of ``10 ** -decimals`` units as a decimal string, e.g. 63 and 2 give ``0.63``."""
    return (units.cast("decimal(20, 0)") * F.lit(Decimal(1).scaleb(-decimals))).cast(
        "string"
    )


def percent_label(count: Column, total: Column) -> Column:
    """Format ``count / total`` as a percentage with two decimals, using exact half-up rounding."""
    basis_points = F.call_function(
        "div", count.cast("decimal(30, 0)") * 20_000 + total, F.nullifzero(total) * 2
    )
    return F.concat(format_fixed_point(basis_points, 2), F.lit("%"))


def format_alert_line() -> Column:
    """Format the audit line for a scored request that triggers a block."""
    address, attack_type = (
        F.coalesce(name, F.lit(MISSING_TEXT)) for name in ("source_ip", "attack_type")
    )
    return F.format_string(
        AUDIT_LINE,
        address,
        attack_type,
        format_fixed_point(F.floor(F.col("ml_score") * 100 + 0.5), 2),
    )


def attack_badge(attack_type: str = "attack_type") -> Column:
    """Return the dashboard style class for an attack type."""
    badge_cases = (
        F.when(F.col(attack_type) == name, badge) for name, badge in BADGES.items()
    )
    return F.coalesce(*badge_cases, F.lit(DEFAULT_BADGE))


def request_target(method: str = "http_method", path: str = "url_path") -> Column:
    """Join the method and path with a space, treating nulls as empty strings."""
    return F.concat_ws(" ", F.coalesce(method, F.lit("")), F.coalesce(path, F.lit("")))


def confidence_label(
    score: str = "ml_score", fallback: str = UNSCORED_CONFIDENCE
) -> Column:
    """Format the score as a percentage with one decimal, or return ``fallback`` if it is null or zero."""
    tenths = F.col(score) * 1000 + 0.5
    # A double this large is already an integer, and may overflow the return type of floor.
    rounded = F.when(F.abs(tenths) >= 2.0**53, tenths).otherwise(F.floor(tenths))
    return F.when(F.col(score) != 0, F.format_string("%.1f%%", rounded / 10)).otherwise(
        fallback
    )
