"""JSON checks and member extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LEADING_BLANKS = r"^[ \t\n\r]+"


def is_json_object(text: Column) -> Column:
    """True when ``text`` is exactly one JSON object, blanks around it allowed.

    A lone parse accepts text after a complete value, so the text is also parsed
    inside an array and as the value of an object member: trailing text can
    close at most one of those two wrappers early, never both.  Null, empty,
    scalar, array and truncated texts give false.
    """
    starts_with_brace = F.startswith(F.regexp_replace(text, _LEADING_BLANKS, ""), F.lit("{"))
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_member = F.try_parse_json(F.concat(F.lit('{"k":'), text, F.lit("}")))
    return F.coalesce(
        starts_with_brace & in_array.isNotNull() & in_member.isNotNull(), F.lit(False))


def object_variant(text: Column) -> Column:
    """The parsed object as a VARIANT when ``text`` is exactly one JSON object, else null.

    The validity check's own parse is reused, so each text is parsed twice in
    all (once per wrapper), not three times.
    """
    starts_with_brace = F.startswith(F.regexp_replace(text, _LEADING_BLANKS, ""), F.lit("{"))
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_member = F.try_parse_json(F.concat(F.lit('{"k":'), text, F.lit("}")))
    ok = F.coalesce(starts_with_brace & in_array.isNotNull() & in_member.isNotNull(), F.lit(False))
    return F.when(ok, F.variant_get(in_array, "$[0]", "variant"))


def member_text(v: Column, path: str) -> Column:
    """Member at ``path`` of a VARIANT as text: strings unquoted, other values as JSON, null when absent."""
    return F.try_variant_get(v, path, "string")


def member_integer(v: Column, path: str, quoted_digits: bool = True) -> Column:
    """Member at ``path`` as bigint when it is a JSON integer or (optionally) text of digits only."""
    member = F.try_variant_get(v, path, "variant")
    kind = F.schema_of_variant(member)
    as_text = F.try_variant_get(member, "$", "string")
    from_number = F.when(kind == F.lit("BIGINT"), F.try_variant_get(member, "$", "bigint"))
    if not quoted_digits:
        return from_number
    from_text = F.when((kind == F.lit("STRING")) & as_text.rlike(r"^[0-9]+\z"), as_text.try_cast("bigint"))
    return F.coalesce(from_number, from_text)
