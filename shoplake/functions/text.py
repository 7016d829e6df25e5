"""Tab-separated lines, form bodies and URL decoding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TAB = "\t"
REPLACEMENT_CHAR = "�"


def strip_trailing_tabs(line: Column) -> Column:
    return F.regexp_replace(line, r"\t+\z", "")


def tab_fields(line: Column) -> Column:
    """All tab-separated fields of ``line``, trailing empty fields kept."""
    return F.split(line, TAB, -1)


def field(fields: Column, index: int) -> Column:
    """Zero-based field ``index`` of an array, null when out of range."""
    return F.try_element_at(fields, F.lit(index + 1))


def _count(text: Column, needle: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(needle), F.lit("")))


def url_decode_utf8(raw: Column) -> Column:
    """Decode a form value: ``+`` is a space, ``%XX`` a byte, any other ``%`` is dropped.

    The bytes are read as UTF-8 and an invalid sequence makes the result null.
    The decoder substitutes U+FFFD for invalid input, so a result with more
    U+FFFD characters than the input spelled out (raw or as ``%EF%BF%BD``) held
    an invalid sequence.
    """
    repaired = F.regexp_replace(raw, r"%(?![0-9A-Fa-f]{2})", "")
    decoded = F.try_url_decode(repaired)
    spelled = _count(repaired, REPLACEMENT_CHAR) + F.size(
        F.regexp_extract_all(repaired, F.lit(r"(?i)%EF%BF%BD"), F.lit(0)))
    return F.when(_count(decoded, REPLACEMENT_CHAR) == spelled, decoded)


def last_param(body: Column, name: str) -> Column:
    """Encoded value of the last form parameter called exactly ``name``, or null when absent.

    Parameters are separated by ``&``; a name is the text before a
    parameter's first ``=`` and the value is the rest (empty without ``=``).
    One greedy regular expression finds the last match, so no arrays are built.
    """
    amp = F.concat(F.lit("&"), body)
    quoted = "\\Q" + name + "\\E"
    present = amp.rlike("&" + quoted + "(=|&|$)")
    value = F.regexp_extract(amp, "(?s)^.*&" + quoted + "(?:=([^&]*))?(?:&|$)", 1)
    return F.when(present, value)


def from_first_brace(text: Column) -> Column:
    """The text from its first ``{`` to the end, null without one."""
    pos = F.instr(text, "{")
    return F.when(pos > 0, F.substr(text, pos))


def remove_line_feeds(text: Column) -> Column:
    return F.translate(text, "\n", "")


def with_url_decoded(df: DataFrame, src: str, dst: str) -> DataFrame:
    """Add ``dst``: column ``src`` decoded as by ``url_decode_utf8``, each step computed once.

    The steps are separate projections, so the repaired and decoded texts are
    computed once per row instead of once per reference.
    """
    df = df.withColumn("_repaired", F.regexp_replace(F.col(src), r"%(?![0-9A-Fa-f]{2})", ""))
    df = df.withColumn("_decoded", F.try_url_decode(F.col("_repaired")))
    spelled = _count(F.col("_repaired"), REPLACEMENT_CHAR) + F.size(
        F.regexp_extract_all(F.col("_repaired"), F.lit(r"(?i)%EF%BF%BD"), F.lit(0)))
    ok = _count(F.col("_decoded"), REPLACEMENT_CHAR) == spelled
    return df.withColumn(dst, F.when(ok, F.col("_decoded"))).drop("_repaired", "_decoded")
