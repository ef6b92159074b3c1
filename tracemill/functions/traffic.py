"""Column expressions over typed packet fields: time, size, flags and addresses."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, expr, shiftright, when

from tracemill.schema import FLAG_BITS

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US

_SYN = FLAG_BITS["syn"]
_SYN_ACK = FLAG_BITS["syn"] | FLAG_BITS["ack"]


def time_bucket(width_us: int, time_col: str = "time_us") -> Column:
    """Return the timestamp's bucket index, for buckets of `width_us` counted from the Unix epoch."""
    return expr(f"{time_col} div {width_us}")


def minute_start() -> Column:
    return (time_bucket(MINUTE_US) * 60).alias("minute_sec")


def is_syn() -> Column:
    """Return whether the packet is a TCP connection request: SYN set, ACK clear."""
    return col("flags").bitwiseAND(_SYN_ACK) == _SYN


def is_syn_ack() -> Column:
    """Return whether the packet accepts a TCP connection: SYN and ACK set."""
    return col("flags").bitwiseAND(_SYN_ACK) == _SYN_ACK


def flag_names(flags: Column) -> Column:
    """Format a TCP flag bitmask as flag names, such as ``syn+ack``."""
    return concat_ws(
        "+",
        *(when(flags.bitwiseAND(bit) != 0, name) for name, bit in FLAG_BITS.items()),
    )


def network_address(address: Column, prefix_len: int) -> Column:
    """Return the network address by zeroing all but the first `prefix_len` bits."""
    return address.bitwiseAND(2**32 - 2 ** (32 - prefix_len))


def format_ipv4(address: Column) -> Column:
    octets = (
        shiftright(address, shift).bitwiseAND(255).cast("string")
        for shift in (24, 16, 8, 0)
    )
    return concat_ws(".", *octets)
