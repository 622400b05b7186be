"""Expressions for fingerprints, display names and deterministic ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterflow.schemas import FINGERPRINT_FIELDS


def fingerprint(fields: Sequence[str] = FINGERPRINT_FIELDS, sep: str = "|") -> Column:
    """Lower-case hex MD5 of the fields joined by ``sep``.

    NULL is the empty string, booleans 'true'/'false', dates ISO. The
    separator is not escaped, so the hash stays compatible with fingerprints
    already stored elsewhere.
    """
    parts = [F.coalesce(F.col(f).cast("string"), F.lit("")) for f in fields]
    return F.md5(F.concat_ws(sep, *parts))


def blank(c: Column) -> Column:
    """True when text is NULL or empty."""
    return c.isNull() | (c == "")


def display_name(preferred: Column, original: Column, fallback: Column | None = None) -> Column:
    """The preferred name when set, else the identity name.

    With ``fallback``, a blank identity name leaves that value (the stored
    display name) instead of blanking the display name.
    """
    out = F.when(~blank(preferred), preferred)
    if fallback is not None:
        out = out.when(blank(original), fallback)
    return out.otherwise(original)


def stable_id(*parts: Column) -> Column:
    """A UUID-shaped id hashed from the given parts.

    Recomputing a plan gives the same ids, unlike ``uuid()``, so a rerun of
    the same input produces the same rows.
    """
    h = F.md5(F.concat_ws("\u001f", *[F.coalesce(p.cast("string"), F.lit("\u0000")) for p in parts]))
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
        F.substring(h, 17, 4), F.substring(h, 21, 12),
    )


def declared_order(c: Column, values: Sequence[str]) -> Column:
    """Sort key placing ``values`` first in their listed order, others after.

    Values outside the list get len(values)+1; callers add the value itself
    as a tie-break when unknown values must sort by byte order.
    """
    pos = F.array_position(F.array(*[F.lit(v) for v in values]), c)
    return F.when(pos > 0, pos).otherwise(F.lit(len(values) + 1))


def lookup(c: Column, mapping: dict, default: Column | None = None) -> Column:
    """Exact lookup of ``c`` in a literal map; misses give ``default`` (NULL)."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    hit = F.try_element_at(m, c)
    return hit if default is None else F.coalesce(hit, default)
