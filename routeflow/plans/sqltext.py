"""Building blocks of the reference SQL that states what each job returns.

The reference SQL is written for DuckDB over the record tables registered as
views under their own names. DuckDB has no decoder that replaces ill-formed
UTF-8 with U+FFFD, so ``sql_decode`` spells the Unicode recommended practice
out: the bytes are cut, as hex, into well-formed sequences, maximal
ill-formed prefixes of a sequence, and single bytes; each piece that is not a
well-formed sequence becomes EF BF BD.
"""

from __future__ import annotations

from routeflow.defaults import BRANCH_1_PREFIX, BRANCH_2_PREFIX, FILTER_PREFIX

_HEX = "[0-9A-F]"
_CONT = "[89AB][0-9A-F]"  # a continuation byte, 80..BF

# Well-formed UTF-8 byte sequences (Unicode Table 3-7), as uppercase hex.
WELL_FORMED_HEX = "|".join([
    "[0-7]" + _HEX,
    "(?:C[2-9A-F]|D[0-9A-F])" + _CONT,
    "E0[AB][0-9A-F]" + _CONT,
    "E[1-9A-CEF]" + _CONT + _CONT,
    "ED[89][0-9A-F]" + _CONT,
    "F0(?:9[0-9A-F]|[AB][0-9A-F])" + _CONT + _CONT,
    "F[1-3]" + _CONT + _CONT + _CONT,
    "F48[0-9A-F]" + _CONT + _CONT,
])

# Incomplete but so far well-formed starts of a multi-byte sequence, longest
# first; each is one maximal ill-formed subsequence.
TRUNCATED_HEX = "|".join([
    "F0(?:9[0-9A-F]|[AB][0-9A-F])" + _CONT,
    "F[1-3]" + _CONT + _CONT,
    "F48[0-9A-F]" + _CONT,
    "F0(?:9[0-9A-F]|[AB][0-9A-F])",
    "F[1-3]" + _CONT,
    "F48[0-9A-F]",
    "E0[AB][0-9A-F]",
    "E[1-9A-CEF]" + _CONT,
    "ED[89][0-9A-F]",
])


def sql_decode(column: str) -> str:
    """DuckDB expression decoding a BLOB column with U+FFFD replacement."""
    return (
        "decode(unhex(array_to_string(list_transform("
        f"regexp_extract_all(hex({column}), '(?:{WELL_FORMED_HEX}|{TRUNCATED_HEX}|..)'), "
        f"lambda t: CASE WHEN regexp_full_match(t, '(?:{WELL_FORMED_HEX})') THEN t "
        "ELSE 'EFBFBD' END), '')))"
    )


def sql_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def sql_starts(column: str, prefix: str) -> str:
    """Literal, anchored prefix test (``LIKE`` would treat ``_`` as a wildcard)."""
    return f"starts_with({column}, {sql_literal(prefix)})"


def decoded_topic_sql(table: str = "topic_records") -> str:
    """Subquery of the topic's records with key and value decoded."""
    return (f"(SELECT topic, \"partition\", \"offset\", \"timestamp\", timestampType, "
            f"{sql_decode('key')} AS key, {sql_decode('value')} AS value, headers FROM {table})")


# The input topic decoded, the filter stage's keep test, the branch stage's
# route and the routed records, shared by the reference SQL of every job.
DECODED_TOPIC = decoded_topic_sql()
KEY_KEPT = f"key IS NOT NULL AND NOT {sql_starts('key', FILTER_PREFIX)}"
ROUTE = (f"CASE WHEN {sql_starts('value', BRANCH_1_PREFIX)} THEN 'branch1' "
         f"WHEN {sql_starts('value', BRANCH_2_PREFIX)} THEN 'branch2' END")
ROUTED_TOPIC = (f"(SELECT * FROM (SELECT *, {ROUTE} AS route FROM {DECODED_TOPIC} WHERE {KEY_KEPT}) "
                "WHERE route IS NOT NULL)")
