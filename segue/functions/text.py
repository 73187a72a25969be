"""Column expressions for tokenizing text and parsing artist lists."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    decode,
    length,
    lit,
    lpad,
    regexp_extract_all,
    substring,
    transform,
    unhex,
    when,
)

_WORD = r"\P{IsWhite_Space}+"
_WHITESPACE = r"\p{IsWhite_Space}*+"
_QUOTED_STRING = r"""(?s:'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+")"""
_LIST_LITERAL = rf"\A{_WHITESPACE}\[{_WHITESPACE}(?:{_QUOTED_STRING}{_WHITESPACE}(?:,{_WHITESPACE}|(?=\])))*+\]{_WHITESPACE}\z"

# Unicode escape sequences, excluding surrogates and values above U+10FFFF.
_CODE_POINT = (
    r"\\(?:x\p{XDigit}{2}"
    r"|(?:u|U0000)(?![dD][89a-fA-F])\p{XDigit}{4}"
    r"|U00(?:0[1-9a-fA-F]|10)\p{XDigit}{4})"
)
_STRING_TOKEN = rf"(?s){_CODE_POINT}|\\.|[^\\]+"

# Two-character escape sequences and their decoded values.
_ESCAPES = {"\\\\": "\\", "\\'": "'", '\\"': '"', "\\n": "\n", "\\r": "\r", "\\t": "\t"}


def words(text: Column) -> Column:
    """Split `text` into words on Unicode whitespace."""
    return regexp_extract_all(text, lit(_WORD), 0)


def is_artist_list(literal: Column) -> Column:
    """Return whether `literal` is a list of quoted names, e.g. `['Mira', "D'Oru"]`. Never null."""
    return coalesce(literal.rlike(_LIST_LITERAL), lit(False))


def artist_names(literal: Column) -> Column:
    """Parse the names in a list literal, in order. Null or invalid input gives an empty array."""
    quoted = regexp_extract_all(literal, lit(_QUOTED_STRING), 0)
    names = transform(
        quoted, lambda name: _unescape(substring(name, 2, length(name) - 2))
    )
    return when(is_artist_list(literal), names).otherwise(array())


def _unescape(text: Column) -> Column:
    tokens = transform(regexp_extract_all(text, lit(_STRING_TOKEN), 0), _decode_escape)
    return when(text.contains("\\"), array_join(tokens, "")).otherwise(text)


def _decode_escape(piece: Column) -> Column:
    # Prepend a byte order mark so the decoder does not strip an escaped U+FEFF.
    utf32 = concat(lit("0000FEFF"), lpad(substring(piece, 3, 8), 8, "0"))
    decoded = when(piece.rlike(rf"\A{_CODE_POINT}"), decode(unhex(utf32), "UTF-32"))
    for escape, character in _ESCAPES.items():
        decoded = decoded.when(piece == escape, character)
    return decoded.otherwise(piece)
