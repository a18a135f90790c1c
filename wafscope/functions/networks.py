"""The network that a client address belongs to."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_V4 = rf"{_BYTE}(?:\.{_BYTE}){{3}}"
_GROUPS = "[0-9a-f]{1,4}(?::[0-9a-f]{1,4})*"


def _v6_groups(text: Column) -> Column:
    """The eight groups of a lower-case IPv6 address as written, ``0`` for those left out; NULL if it is none."""
    # An IPv4 tail stands for the last two groups.
    tail = F.regexp_extract(text, f"(?<=:){_V4}$", 0)
    digits = F.transform(F.split(tail, r"\."), lambda part: F.lpad(F.lower(F.conv(part, 10, 16)), 2, "0"))
    groups = F.regexp_replace(F.array_join(digits, ""), "^(.{4})", "$1:")
    v6 = F.when(tail != "", F.concat(F.substr(text, F.lit(1), F.length(text) - F.length(tail)), groups)).otherwise(text)
    halves = F.split(v6, "::")
    head, tail = (
        F.filter(F.split(F.coalesce(F.get(halves, F.lit(i)), F.lit("")), ":"), lambda group: group != "") for i in (0, 1)
    )
    missing = F.lit(8) - F.size(head) - F.size(tail)
    complete = F.when(v6.contains("::"), missing >= 1).otherwise(missing == 0)
    return F.when(
        v6.rlike(f"^(?:{_GROUPS})?(?:::(?:{_GROUPS})?)?$") & complete, F.concat(head, F.array_repeat(F.lit("0"), missing), tail)
    )


def client_network(address: Column) -> Column:
    """The /24 of an IPv4 address, the /64 of an IPv6 one; NULL if it is neither.

    IPv6 spellings of one network give one text: its first four groups in
    lower case without leading zeros, such as ``2001:db8:0:2::/64``.
    """
    text = F.lower(address)
    short = F.transform(F.slice(_v6_groups(text), 1, 4), lambda group: F.regexp_replace(group, "^0+(?=.)", ""))
    return (
        F.when(text.rlike(f"^{_V4}$"), F.concat(F.substring_index(text, ".", 3), F.lit(".0/24")))
        .otherwise(F.concat(F.array_join(short, ":"), F.lit("::/64")))
    )


def address_bits(address: Column) -> Column:
    """An address as text of 32 bits (IPv4) or 128 bits (IPv6); NULL if it is neither."""
    text = F.lower(address)
    bits = lambda parts, base, width: F.array_join(F.transform(parts, lambda part: F.lpad(F.conv(part, base, 2), width, "0")), "")
    return F.when(text.rlike(f"^{_V4}$"), bits(F.split(text, r"\."), 10, 8)).otherwise(bits(_v6_groups(text), 16, 16))


def network_name(prefix: Column, width: Column) -> Column:
    """A network as its first address and prefix length, from its leading bits.

    IPv6 addresses are written as eight groups of four digits.
    """
    bits = F.rpad(prefix, 128, "0")
    v4 = F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: F.conv(F.substr(bits, i * 8 + 1, F.lit(8)), 2, 10))
    v6 = F.transform(F.sequence(F.lit(0), F.lit(7)), lambda i: F.lpad(F.lower(F.conv(F.substr(bits, i * 16 + 1, F.lit(16)), 2, 16)), 4, "0"))
    first = F.when(width == 32, F.array_join(v4, ".")).when(width == 128, F.array_join(v6, ":"))
    return F.concat(first, F.lit("/"), F.length(prefix).cast("string"))
