"""Parse logged client IP addresses, which may contain proxy chains, ports or malformed text."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract, split_part, when

# Four digit groups separated by any single character. The dots are intentionally unescaped.
IP_LIKE_PATTERN = "[0-9]+.[0-9]+.[0-9]+.[0-9]+"

_OCTET_PATTERN = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
_IPV4_PATTERN = rf"\A{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}\z"


def clean_ip(remote_ip: Column) -> Column:
    """Extract the first IP-like substring, or ``''``. For a proxy chain, this is the client IP."""
    return regexp_extract(remote_ip, f"(?s){IP_LIKE_PATTERN}", 0)


def ipv4_number(address: Column) -> Column:
    """Convert a dotted IPv4 address to its unsigned 32-bit value, or null if it is invalid."""
    number = lit(0)
    for position in range(1, 5):
        number = number * 256 + split_part(address, lit("."), lit(position)).try_cast(
            "long"
        )
    return when(address.rlike(_IPV4_PATTERN), number)
