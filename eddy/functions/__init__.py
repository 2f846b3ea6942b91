"""Column expressions used by the operators."""

from eddy.functions.codec import be8_to_long, long_to_be8, utf8_bytes
from eddy.functions.readings import millis_to_timestamp, parse_reading, reading_fields
from eddy.functions.slots import DEFAULT_SLOTS, slot_hash, slot_of
from eddy.functions.text import body_lines, decode_utf8, is_valid_utf8, tokens

__all__ = [
    "DEFAULT_SLOTS", "be8_to_long", "body_lines", "decode_utf8", "is_valid_utf8",
    "long_to_be8", "millis_to_timestamp", "parse_reading", "reading_fields", "slot_hash", "slot_of",
    "tokens", "utf8_bytes",
]
