"""Column expressions for IPv4 addresses, networks and blocklist store keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from threatlens.defaults import THREAT_KEY_PREFIX

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
IPV4_PATTERN = rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"
_OCTET_SHIFTS = (24, 16, 8, 0)


def is_ipv4(address: Column | str) -> Column:
    """Return whether the string is a dotted-decimal IPv4 address with no padding or leading zeros."""
    return F.regexp_like(address, F.lit(IPV4_PATTERN))


def ipv4_number(address: Column | str) -> Column:
    """Convert an IPv4 address to an integer below 2**32, or null if it is invalid."""
    octets = (
        F.split_part(address, F.lit("."), F.lit(part)).cast("bigint")
        for part in (1, 2, 3, 4)
    )
    return F.when(is_ipv4(address), sum(map(F.shiftleft, octets, _OCTET_SHIFTS)))


def network_size(prefix_length: Column) -> Column:
    """Return the number of addresses in a network with the given prefix length."""
    return F.pow(2.0, 32 - prefix_length).cast("bigint")


def format_cidr(first_address: Column | str, prefix_length: Column | str) -> Column:
    """Format a network in CIDR notation, e.g. ``10.1.2.0/24``, given its first address as an integer."""
    octets = (
        F.pmod(F.shiftright(first_address, shift), 256) for shift in _OCTET_SHIFTS
    )
    return F.concat_ws("/", F.concat_ws(".", *octets), prefix_length)


def threat_key(address: Column | str = "source_ip") -> Column:
    """Build the blocklist store key for an IP address."""
    return F.concat(F.lit(THREAT_KEY_PREFIX), address)


def is_threat_key(key: str = "store_key") -> Column:
    """Return whether a store key belongs to the blocklist rather than another application."""
    return F.col(key).startswith(THREAT_KEY_PREFIX)


def address_from_key(key: Column | str = "store_key") -> Column:
    """Extract the IP address from a threat key."""
    return F.substr(key, F.lit(len(THREAT_KEY_PREFIX) + 1))
