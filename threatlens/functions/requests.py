"""Column expressions for a request's status, route, label and threat flag."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from threatlens.defaults import ATTACK_TYPES, NORMAL, THREAT_THRESHOLD

FIRST_ERROR_STATUS = 400
UNAUTHORIZED = 401
LOGIN_PATH = "/login"


def as_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def error_flag(status: str = "response_status") -> Column:
    """Return 1 for a client or server error and 0 otherwise, including for a null status."""
    return as_flag(F.col(status) >= FIRST_ERROR_STATUS)


def threat_flag(score: str = "ml_score", threshold: float = THREAT_THRESHOLD) -> Column:
    """Return 1 for a score strictly above the threshold and 0 otherwise, including for a null score."""
    return as_flag(F.col(score) > threshold)


def is_attack() -> Column:
    """Return whether the ground truth is a known attack type, or null if unlabelled."""
    return F.col("attack_type").isin(*ATTACK_TYPES)


def is_normal() -> Column:
    """Return whether the ground truth is benign, or null if unlabelled."""
    return F.col("attack_type") == NORMAL


def attack_label() -> Column:
    """Return the training label: 1 for an attack, 0 for normal traffic, null otherwise."""
    return F.when(is_attack(), 1).when(is_normal(), 0)


def is_login() -> Column:
    """Return whether the request is a login attempt."""
    return (F.col("http_method") == "POST") & (F.col("url_path") == LOGIN_PATH)


def is_root_get() -> Column:
    """Return whether the request is a GET of the root path, which is typical of HTTP floods."""
    return (F.col("http_method") == "GET") & (F.col("url_path") == "/")


def route_of(path: Column | str = "url_path") -> Column:
    """Normalize a path by stripping the query string and replacing all-digit segments with ``:id``."""
    return F.regexp_replace(
        F.substring_index(path, "?", 1), r"(?<![^/])[0-9]++(?![^/])", ":id"
    )


def total_bytes() -> Column:
    """Sum the response sizes in a group, returning 0 if there are none."""
    return F.coalesce(F.sum("response_size"), F.lit(0))
