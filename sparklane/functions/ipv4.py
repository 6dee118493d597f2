"""Convert between dotted-decimal IPv4 addresses and integers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET_PATTERN = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
_ADDRESS_PATTERN = rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}\z"


def address_to_number(address: Column) -> Column:
    """Convert an IPv4 address to its unsigned 32-bit value. Octets with leading zeros are parsed as decimal.

    Returns null for any other input, such as an IPv6 address or a hostname. No DNS lookup is performed.
    """
    a, b, c, d = (
        F.split_part(address, F.lit("."), F.lit(position)).try_cast("bigint")
        for position in (1, 2, 3, 4)
    )
    return F.when(address.rlike(_ADDRESS_PATTERN), ((a * 256 + b) * 256 + c) * 256 + d)


def number_to_address(ip_number: Column | str) -> Column:
    """Format an unsigned 32-bit value as a dotted-decimal IPv4 address without leading zeros."""
    return F.concat_ws(
        ".",
        *(
            F.shiftright(ip_number, bits).bitwiseAND(255).cast("string")
            for bits in (24, 16, 8, 0)
        ),
    )


def subnet(ip_number: Column | str) -> Column:
    """Return the /24 network prefix of a numeric IPv4 address as an integer."""
    return F.shiftright(ip_number, 8)
