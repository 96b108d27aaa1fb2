"""Preserve the exact digits of decimal numbers through Spark's JSON parser.

When Spark returns a JSON fragment as a string, it converts each decimal to a double. This drops the
trailing zero in ``1.50`` and rounds long numbers. Encoding decimals as marked strings avoids both.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

# The prefix is random so that input documents cannot forge it.
_DECIMAL_MARKER = f"~{uuid.uuid4().hex}~"

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_INTEGER = r"-?\d++(?![.eE])"
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"

# Anchor each match to the end of the previous one, to scan once and never start inside a string.
_UP_TO_DECIMAL = rf'\G((?:[^"\d-]++|{_STRING}|{_INTEGER})*+)({_NUMBER})(?=\s*+[,\]}}])'


def encode_decimals(json: Column) -> Column:
    """Encode each JSON decimal as a marker-prefixed string. Malformed JSON stays malformed."""
    return F.regexp_replace(json, _UP_TO_DECIMAL, f'$1"{_DECIMAL_MARKER}$2"')


def decode_decimals(json: Column) -> Column:
    """Reverse ``encode_decimals`` on a document or any value extracted from it."""
    decoded = F.regexp_replace(json, f'"?{_DECIMAL_MARKER}([^"]++)"?', "$1")
    return F.when(json.contains(_DECIMAL_MARKER), decoded).otherwise(json)
