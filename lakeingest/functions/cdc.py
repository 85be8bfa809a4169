"""Expressions for the readable logical-decoding line format.

A change line reads ``table <schema>.<table>: <OP>: <body>``. The body is a
list of ``name[type]:value`` tokens, optionally split into ``old-key:`` and
``new-tuple:`` parts. Identifiers may be double-quoted (``""`` is one quote);
values are bare or single-quoted (``''`` is one quote) and quoted values may
hold spaces, brackets and line breaks.

The patterns are Java regular expressions evaluated by Spark on the JVM;
possessive quantifiers keep backtracking linear on very long values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bare or double-quoted identifier.
IDENT = r'(?:"(?:[^"]++|"")++"|[^\s.:"]++)'

# A decodable row change: schema, table, operation and body.
CHANGE = rf"(?s)^table ({IDENT})\.({IDENT}): (INSERT|UPDATE|DELETE): (.*)$"

# The header of a row change alone (schema, table, operation), anchored at the
# start so that matching it never scans the body.
CHANGE_HEAD = rf"^table ({IDENT})\.({IDENT}): (INSERT|UPDATE|DELETE): "

# A truncate line.
TRUNCATE = rf"(?s)^table {IDENT}\.{IDENT}: TRUNCATE: "

# A transaction marker, optionally followed by the transaction number.
MARKER = r"^(?:BEGIN|COMMIT)(?: \d+)?\z"
COMMIT = r"^COMMIT(?: \d+)?\z"

# One body token: a part marker, or name, [type] and value.
TOKEN = r"""old-key:|new-tuple:|("(?:[^"]++|"")++"|[^\s\["]++)\[(.+?)\]:('(?:[^']++|'')*+'|\S++)"""

# Value test_decoding prints for a large column that did not change.
UNCHANGED_TOAST = "unchanged-toast-datum"


def unquote_ident(c: Column) -> Column:
    """Remove surrounding double quotes; a doubled quote inside stands for one."""
    inner = F.replace(c.substr(F.lit(2), F.length(c) - 2), F.lit('""'), F.lit('"'))
    return F.when(c.startswith('"') & c.endswith('"') & (F.length(c) >= 2), inner).otherwise(c)


def decode_value(c: Column) -> Column:
    """Single-quoted text is unquoted (``''`` is one quote); bare ``null`` is NULL."""
    inner = F.replace(c.substr(F.lit(2), F.length(c) - 2), F.lit("''"), F.lit("'"))
    return F.when(c.startswith("'") & c.endswith("'") & (F.length(c) >= 2), inner).when(c == "null", F.lit(None)).otherwise(c)


# Raw name of a double-quoted identifier at the start of a token.
QUOTED_NAME = r"""^("(?:[^"]++|"")++")\["""


def tokens(body: Column) -> Column:
    """The body's tokens as an array of ``(t, n, v)``: whole token, raw name and raw value.

    The body is scanned once by the token pattern; each token is then split
    with plain string functions: the name ends at the first ``[`` (or at the
    closing quote of a quoted name) and the value starts after the first
    ``]:``, which closes the type. Evaluate this once per line (in its own
    projection).
    """

    def split(t: Column) -> Column:
        marker = (t == "old-key:") | (t == "new-tuple:")
        quoted = t.startswith('"')
        qname = F.regexp_extract(t, QUOTED_NAME, 1)
        # From the type on for a quoted name (its text may hold "]:"), else the whole token.
        rest = F.when(quoted, t.substr(F.length(qname) + 2, F.length(t))).otherwise(t)
        head = F.substring_index(rest, "]:", 1)
        name = F.when(quoted, qname).otherwise(F.substring_index(head, "[", 1))
        value = rest.substr(F.length(head) + 3, F.length(rest))
        return F.struct(
            t.alias("t"),
            F.when(marker, F.lit("")).otherwise(name).alias("n"),
            F.when(marker, F.lit("")).otherwise(value).alias("v"),
        )

    return F.transform(F.regexp_extract_all(body, F.lit(TOKEN), 0), split)


def part_entries(toks: Column, part: str) -> Column:
    """Decoded ``(key, value)`` entries of the new tuple (``part="new"``) or the old key (``"old"``).

    Tokens after ``new-tuple:`` (or all tokens when there are no markers)
    form the new tuple; tokens between ``old-key:`` and ``new-tuple:`` form
    the old key. Returns NULL for ``"old"`` when there is no ``old-key:``.
    Lambdas refer only to their own element, so the expression stays linear
    even where the optimizer inlines ``toks``.
    """
    size = F.size(toks)
    marks = F.transform(toks, lambda t: t["t"])
    old_at = F.array_position(marks, "old-key:").cast("int")
    new_at = F.array_position(marks, "new-tuple:").cast("int")
    if part == "new":
        lo = F.when(new_at > 0, new_at).when(old_at > 0, size).otherwise(F.lit(0))
        hi = size
    else:
        lo = old_at
        hi = F.when(new_at > 0, new_at - 1).otherwise(size)
    picked = F.filter(F.slice(toks, lo + 1, F.greatest(hi - lo, F.lit(0))), lambda t: F.length(t["n"]) > 0)
    entries = F.transform(picked, lambda t: F.struct(unquote_ident(t["n"]).alias("key"), decode_value(t["v"]).alias("value")))
    return entries if part == "new" else F.when(old_at > 0, entries)


ENTRY_ARRAY = "array<struct<key:string,value:string>>"


def last_wins_map(entries: Column) -> Column:
    """A map from ``(key, value)`` entries in which a repeated key keeps its last value."""
    kept = F.aggregate(
        F.reverse(entries),
        F.array().cast(ENTRY_ARRAY),
        lambda acc, e: F.when(F.exists(acc, lambda a: a["key"] == e["key"]), acc).otherwise(F.concat(acc, F.array(e))),
    )
    return F.map_from_entries(kept)
