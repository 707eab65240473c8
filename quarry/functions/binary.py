"""Fixed-layout binary records as column expressions (no per-row Python).

Machine events are 8 bytes: a little-endian int32 source address, then a little-endian int32 event
type ordinal 0..6 naming types a..g.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event type names by ordinal.
EVENT_TYPES = ["a", "b", "c", "d", "e", "f", "g"]


def _le_hex(hex_col: Column, start: int) -> Column:
    """The 4 bytes at byte offset ``start`` of a hex string, re-ordered most significant first."""
    p = 2 * start + 1
    return F.concat(F.substring(hex_col, p + 6, 2), F.substring(hex_col, p + 4, 2),
                    F.substring(hex_col, p + 2, 2), F.substring(hex_col, p, 2))


def _hex_to_long(h: Column) -> Column:
    return F.conv(h, 16, 10).cast("bigint")


def decode_machine_event(payload: Column) -> Column:
    """Struct(valid, address, address_text, event_type) of an 8-byte payload."""
    h = F.hex(payload)
    ordinal = _hex_to_long(_le_hex(h, 4))
    unsigned = _hex_to_long(_le_hex(h, 0))
    valid = (F.length(payload) == 8) & ordinal.between(0, 6)
    address = F.when(unsigned >= (1 << 31), unsigned - (1 << 32)).otherwise(unsigned).cast("int")
    octets = [F.conv(F.substring(h, p, 2), 16, 10) for p in (7, 5, 3, 1)]
    types = F.array(*[F.lit(t) for t in EVENT_TYPES])
    return F.struct(
        F.coalesce(valid, F.lit(False)).alias("valid"),
        F.when(valid, address).alias("address"),
        F.when(valid, F.concat_ws(".", *octets)).alias("address_text"),
        F.when(valid, F.element_at(types, (ordinal + 1).cast("int"))).alias("event_type"))


def encode_machine_event(address: Column, event_type: Column) -> Column:
    """The inverse: 8-byte payload from an int address and a type name a..g."""
    u = F.when(address < 0, address.cast("bigint") + (1 << 32)).otherwise(address.cast("bigint"))
    ah = F.lpad(F.hex(u), 8, "0")
    ordinal = F.array_position(F.array(*[F.lit(t) for t in EVENT_TYPES]), event_type) - 1
    oh = F.lpad(F.hex(ordinal), 8, "0")
    return F.unhex(F.concat(_le_hex_from_be(ah), _le_hex_from_be(oh)))


def _le_hex_from_be(h: Column) -> Column:
    return F.concat(F.substring(h, 7, 2), F.substring(h, 5, 2), F.substring(h, 3, 2), F.substring(h, 1, 2))
