"""Reversible escaping for file names that Spark's readers would misinterpret.

Hadoop treats a colon as the end of a URI scheme, and Spark uses a file's extension to select a
compression codec or skip the file. Unsafe characters are escaped as `~~` plus two hex digits.
"""

from __future__ import annotations

import re

_CODEC_EXTENSION = (
    r"\.(?=(?i:gz|gzip|bz2|deflate|lz4|lzo|lzo_deflate|snappy|zst|zstd)\Z)"
)
_UNSAFE = rf"[:~\x00-\x1f]|{_CODEC_EXTENSION}|\.(?=_COPYING_\Z)"
_ESCAPE = "~~([0-7][0-9A-F])"


def escape_name(name: str) -> str:
    return re.sub(_UNSAFE, lambda match: f"~~{ord(match[0]):02X}", name)


def unescape_name(name: str) -> str:
    return re.sub(_ESCAPE, lambda match: chr(int(match[1], 16)), name)


def original_name_sql(uri_column: str) -> str:
    """Return SQL that extracts the file name from a URI and unescapes it like `unescape_name`."""
    encoded_name = f"replace(substring_index({uri_column}, '/', -1), '+', '%2B')"
    return f"url_decode(regexp_replace({encoded_name}, '{_ESCAPE}', '%$1'))"


def has_codec_extension(name: str) -> bool:
    return re.search(_CODEC_EXTENSION, name) is not None
