"""Column expressions over record text: UTF-8 codec, literal prefixes, words.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(c: ColumnLike) -> Column:
    """Bytes to text as a string deserializer reads them.

    Each maximal ill-formed subsequence becomes one U+FFFD (the Unicode
    recommended practice); null stays null and empty bytes give the empty
    string. A plain cast would keep ill-formed bytes inside the string.
    """
    return F.make_valid_utf8(col(c).cast("string"))


def encode_utf8(c: ColumnLike) -> Column:
    """Text to its UTF-8 bytes; null stays null."""
    return col(c).cast("binary")


def has_prefix(c: ColumnLike, prefix: str | None) -> Column:
    """Literal, case-sensitive test that ``prefix`` starts the text.

    No trimming or normalisation; underscores are not wildcards (unlike LIKE).
    The empty prefix matches any non-null text; a null prefix matches nothing.
    The result is null when the text is null.
    """
    if prefix is None:
        return F.lit(False) & col(c).isNotNull()
    return col(c).startswith(F.lit(prefix))


def bytes_have_prefix(c: ColumnLike, prefix: str | None) -> Column:
    """``has_prefix(decode_utf8(c), prefix)`` computed on the UTF-8 bytes.

    Decoding maps each well-formed sequence to its own character and each
    ill-formed piece to U+FFFD, left to right, so a prefix free of U+FFFD
    starts the decoded text exactly when its UTF-8 bytes start the raw bytes.
    The test then compares a few bytes instead of validating the whole
    value; a prefix holding U+FFFD falls back to decoding.
    """
    if prefix is None or "\ufffd" in prefix:
        return has_prefix(decode_utf8(c), prefix)
    return col(c).cast("string").startswith(F.lit(prefix))


def text_has_prefix(c: ColumnLike, prefix: str | None, encoded: bool = False) -> Column:
    """Prefix test on text, or on the UTF-8 bytes of text when ``encoded``."""
    return bytes_have_prefix(c, prefix) if encoded else has_prefix(c, prefix)


def loose_pattern(prefix: str) -> str:
    """Pattern of texts that start with ``prefix`` if U+0020 spaces are left out
    and the letters A to Z equal a to z."""
    letters = [f"[{x.upper()}{x.lower()}]" if x.isascii() and x.isalpha() else re.escape(x)
               for x in prefix.replace(" ", "")]
    return r"\A *" + " *".join(letters)


def mistyped_prefix(c: ColumnLike, prefix: str, encoded: bool = False) -> Column:
    """``text_has_prefix`` blind to U+0020 spaces and to the case of A to Z.

    Everything else counts as it is: other white space and full-width letters
    are no match. The pattern is anchored, so it gives up after a few
    characters; bytes need no decoding for an ASCII prefix.
    """
    text = decode_utf8(c) if encoded and not prefix.isascii() else col(c).cast("string")
    return text.rlike(loose_pattern(prefix))


def mend_prefix(c: ColumnLike, prefix: str) -> Column:
    """The text with a mistyped ``prefix``, and all spaces after it, replaced by
    the exact one. A text that starts with ``prefix``, or not even loosely, stays."""
    mistyped = mistyped_prefix(c, prefix) & ~has_prefix(c, prefix)
    return F.when(mistyped, F.concat(F.lit(prefix), F.regexp_replace(col(c), loose_pattern(prefix) + " *", ""))).otherwise(col(c))


def space_words(c: ColumnLike) -> Column:
    """Array of the maximal runs of characters other than U+0020.

    Only the ASCII space separates words: tabs, non-breaking and other spaces
    stay inside words. Text without words gives an empty array; null stays null.
    """
    return F.filter(F.split(col(c), " "), lambda w: w != F.lit(""))
