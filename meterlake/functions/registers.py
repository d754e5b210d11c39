"""Decoding of 16-bit Modbus register words with native column arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    get,
    greatest,
    lit,
    lpad,
    regexp_substr,
    shiftleft,
    shiftright,
    when,
)

from meterlake.functions import ColumnOrName, as_column

# Maps each integer encoding to its base type and the divisor that scales it to engineering units.
INTEGER_ENCODINGS = {
    "u16": ("u16", 1),
    "s16": ("s16", 1),
    "uint32_be": ("uint32_be", 1),
    "uint32_le": ("uint32_le", 1),
    "int32_be": ("int32_be", 1),
    "int32_le": ("int32_le", 1),
    "u16_scale_0p1": ("u16", 10),
    "u16_scale_0p001": ("u16", 1000),
    "uint32_be_scale_0p01": ("uint32_be", 100),
    "uint32_be_scale_0p001": ("uint32_be", 1000),
    "int32_be_scale_0p001": ("int32_be", 1000),
}


def word(words: ColumnOrName, index: int) -> Column:
    """Return the word at a zero-based index; null if it is missing or outside the uint16 range."""
    value = get(words, index).cast("bigint")
    return when(value.between(0, 0xFFFF), value)


def _sign_extend(value: Column, bit_width: int) -> Column:
    return shiftright(shiftleft(value, 64 - bit_width), 64 - bit_width)


def _swap_bytes(value: Column) -> Column:
    return value.bitwiseAND(0xFF) * 0x100 + shiftright(value, 8)


def _decode_float32(bits: Column) -> Column:
    """Decode IEEE 754 single-precision bits exactly; null for NaN and infinities."""
    sign = 1 - 2 * shiftright(bits, 31)
    exponent = shiftright(bits, 23).bitwiseAND(0xFF)
    significand = bits.bitwiseAND(0x7FFFFF) + when(exponent > 0, 0x800000).otherwise(0)
    scale = F.pow(lit(2.0), greatest(exponent, lit(1)) - 150)
    return when(exponent < 0xFF, sign * significand * scale)


def decode_register_value(
    word_type: ColumnOrName, word0: Column, word1: Column
) -> Column:
    """Decode two register words to a double; null for an unknown encoding or a missing word."""
    word_type = as_column(word_type)
    big_endian = word0 * 0x10000 + word1
    little_endian = word1 * 0x10000 + word0
    unscaled_values = {
        "u16": word0,
        "s16": _sign_extend(word0, 16),
        "uint32_be": big_endian,
        "uint32_le": little_endian,
        "int32_be": _sign_extend(big_endian, 32),
        "int32_le": _sign_extend(little_endian, 32),
    }
    byte_swapped = _swap_bytes(word0) * 0x10000 + _swap_bytes(word1)
    value = when(word_type == "float32_be", _decode_float32(big_endian))
    value = value.when(word_type == "float32_le", _decode_float32(byte_swapped))
    for encoding, (base_type, divisor) in INTEGER_ENCODINGS.items():
        value = value.when(word_type == encoding, unscaled_values[base_type] / divisor)
    return value


def packed_serial(words: ColumnOrName) -> Column:
    """Decode a 12-digit packed BCD serial number from three words; null if any digit is invalid."""
    packed = (
        shiftleft(word(words, 0), 32) + shiftleft(word(words, 1), 16) + word(words, 2)
    )
    return regexp_substr(lpad(F.hex(packed), 12, "0"), lit(r"^[0-9]{12}\z"))
