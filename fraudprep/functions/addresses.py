"""Conversions between dotted-decimal and numeric IPv4 addresses."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr, lit, shiftright, when

from fraudprep.functions.values import quoted

MAX_IPV4_ADDRESS = 2**32 - 1

_OCTET = r"(?:[01]?\d?\d|2[0-4]\d|25[0-5])"
_IPV4_PATTERN = rf"\A *+{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET} *+\z"


def ipv4_to_long(col_name: str) -> Column:
    """Parse an ``a.b.c.d`` address to a long, returning null for invalid input.

    Octets with leading zeros are parsed as decimal, and surrounding spaces are ignored.
    """
    col_sql = quoted(col_name)
    octets_by_weight = {
        2**24: f"substring_index({col_sql}, '.', 1)",
        2**16: f"substring_index(substring_index({col_sql}, '.', 2), '.', -1)",
        2**8: f"substring_index(substring_index({col_sql}, '.', -2), '.', 1)",
        1: f"substring_index({col_sql}, '.', -1)",
    }
    address_sql = " + ".join(
        f"try_cast({octet} AS bigint) * {weight}"
        for weight, octet in octets_by_weight.items()
    )
    return expr(f"IF({col_sql} RLIKE r'{_IPV4_PATTERN}', {address_sql}, NULL)")


def long_to_ipv4(address: Column) -> Column:
    """Format a numeric address as ``a.b.c.d``, returning null outside the IPv4 range."""
    octets = (shiftright(address, bits).bitwiseAND(255) for bits in (24, 16, 8, 0))
    return when(address.between(0, MAX_IPV4_ADDRESS), concat_ws(".", *octets))


def address_block(address: Column) -> Column:
    """Return the CIDR block ``a.b.0.0/16`` that contains a numeric address."""
    first_octet = shiftright(address, 24)
    second_octet = shiftright(address, 16).bitwiseAND(255)
    return concat_ws(".", first_octet, second_octet, lit("0.0/16"))
