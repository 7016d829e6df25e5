"""Replace personal data in texts by keyed pseudonyms of the same format.

Phone, card and account numbers, IPv4 addresses and dates are permuted among the
values of their format by a Feistel network: the value is cut into two halves,
and ten times one half is shifted by a keyed hash of the other. Different values
get different pseudonyms, and equal values the same one in every document, so
they stay linked. Mail addresses and secrets have no small set of values to
permute; they get keyed digests. Everything runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

ROUNDS = 10
# The Gregorian calendar repeats after 400 years of 146,097 = 189 * 773 days.
FIRST_DAY, DAY_PARTS = "1800-01-01", (189, 773)

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
PATTERNS = {
    "mail": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "secret": r"(?i:\b(?:token|secret|password|passwd|api[_-]?key)\b\s{0,3}[=:]\s{0,3}[\"'][^\"'\s]{6,}+[\"'])",
    "ip": rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\d|\.\d)",
    "date": r"(?<![\d/.-])(?:\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4})(?![\d/-])",
    "phone": r"(?<!\d)(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{4}(?!\d)|(?<!\d)\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?!\d)|(?<![\d-])\d{3}-\d{2,3}-\d{4}(?![\d-])",
    "number": r"(?<!\d)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())


def _keyed(key: str, *values: Column | str) -> Column:
    """A keyed digest of values, in hexadecimal."""
    inner = F.sha2(F.concat_ws("\x1f", F.lit(key), *values).cast("binary"), 256)
    return F.sha2(F.concat(F.lit(key), inner).cast("binary"), 256)


def permuted(key: str, format_: Column, left: Column, right: Column, left_size: Column, right_size: Column) -> tuple[Column, Column]:
    """Permute the pair (left, right) among all pairs below the two sizes; `format_` selects the permutation."""

    def shift(turn: Column, half: Column, size: Column) -> Column:
        return F.conv(F.substring(_keyed(key, format_, turn.cast("string"), half.cast("string")), 1, 15), 16, 10).cast("long") % size

    def turned(pair: Column, turn: Column) -> Column:
        a, b = pair["a"], pair["b"]
        return F.when(turn % 2 == 0, F.struct(((a + shift(turn, b, left_size)) % left_size).alias("a"), b.alias("b"))) \
            .otherwise(F.struct(a.alias("a"), ((b + shift(turn, a, right_size)) % right_size).alias("b")))

    start = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"))
    done = F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turned)
    return done["a"], done["b"]


def _power(n: Column) -> Column:
    return F.concat(F.lit("1"), F.repeat(F.lit("0"), n)).cast("long")


def permuted_digits(key: str, format_: str, digits: Column) -> Column:
    """Permute a text of 2 to 36 digits among the texts of its length."""
    size = F.length(digits)
    half = F.floor(size / 2).cast("int")
    rest = (size - half).cast("int")
    a, b = permuted(key, F.concat(F.lit(format_), size.cast("string")), F.substr(digits, F.lit(1), half).cast("long"),
                    F.substr(digits, half + 1, rest).cast("long"), _power(half), _power(rest))
    return F.concat(F.lpad(a.cast("string"), half, F.lit("0")), F.lpad(b.cast("string"), rest, F.lit("0")))


def luhn_digit(digits: Column) -> Column:
    """The digit that makes digits followed by it a valid card number."""
    places = F.split(F.reverse(digits), "(?!^)(?!$)")
    doubled = F.transform(places, lambda d, i: F.when(i % 2 == 1, d.cast("int")).otherwise(
        F.when(d.cast("int") > 4, d.cast("int") * 2 - 9).otherwise(d.cast("int") * 2)))
    return (F.lit(10) - F.aggregate(doubled, F.lit(0), lambda a, b: a + b) % 10) % 10


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _put_back(value: Column, digits: Column) -> Column:
    """Write digits over those of a value, leaving all other characters."""
    marks = F.split(value, "(?!^)(?!$)")
    return F.array_join(F.transform(marks, lambda c, i: F.when(
        c.rlike("[0-9]"), F.substr(digits, F.length(_digits(F.substr(value, F.lit(1), i + 1))), F.lit(1))).otherwise(c)), "")


def _number(key: str, value: Column) -> Column:
    """Numbers with a valid check digit are permuted among themselves; others are no card or account numbers and give null."""
    digits = _digits(value)
    body = F.substr(digits, F.lit(1), F.length(digits) - 1)
    new = permuted_digits(key, "number", body)
    return F.when(F.right(digits, F.lit(1)).cast("int") == luhn_digit(body), _put_back(value, F.concat(new, luhn_digit(new).cast("string"))))


def _phone(key: str, value: Column) -> Column:
    """The country code stays."""
    country = F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-])", 0)
    rest = F.substr(value, F.length(country) + 1)
    return F.concat(country, _put_back(rest, permuted_digits(key, "phone", _digits(rest))))


def _ip(key: str, value: Column) -> Column:
    part = lambda i: F.split_part(value, F.lit("."), F.lit(i)).cast("long")
    size = F.lit(65536)
    a, b = permuted(key, F.lit("ip"), part(1) * 256 + part(2), part(3) * 256 + part(4), size, size)
    return F.concat_ws(".", *[x.cast("string") for half in (a, b) for x in (F.floor(half / 256), half % 256)])


def _date(key: str, value: Column) -> Column:
    """Dates that do not exist, or lie outside 1800 to 2199, give null.

    A date with slashes that can be read day first is read so. Those that cannot
    are permuted among themselves: the permutation is repeated until it meets one.
    """
    first_day = F.lit(FIRST_DAY).cast("date")

    def permute(pair: Column) -> Column:
        a, b = permuted(key, F.lit("date"), pair["a"], pair["b"], *map(F.lit, DAY_PARTS))
        return F.struct(a.alias("a"), b.alias("b"))

    def date_of(pair: Column) -> Column:
        return F.date_add(first_day, (pair["a"] * DAY_PARTS[1] + pair["b"]).cast("int"))

    out = F.lit(None).cast("string")
    for form in ("MM/dd/yyyy", "dd/MM/yyyy", "dd.MM.yyyy", "yyyy-MM-dd"):
        day = F.datediff(F.try_to_timestamp(value, F.lit(form)).cast("date"), first_day).cast("long")
        new = permute(F.struct(F.floor(day / DAY_PARTS[1]).alias("a"), (day % DAY_PARTS[1]).alias("b")))
        if form == "MM/dd/yyyy":  # 64 steps all end below the 13th with a probability of 1e-26
            new = F.aggregate(F.sequence(F.lit(1), F.lit(64)), new, lambda pair, _: F.when(F.dayofmonth(date_of(pair)) > 12, pair).otherwise(permute(pair)))
        shape = "^" + form.replace(".", r"\.").translate(str.maketrans("yMd", "000")).replace("0", r"\d") + "$"
        out = F.when(value.rlike(shape) & day.between(0, DAY_PARTS[0] * DAY_PARTS[1] - 1), F.date_format(date_of(new), form)).otherwise(out)
    return out


def _mail(key: str, value: Column) -> Column:
    digest = _keyed(key, F.lit("mail"), F.lower(value))
    return F.concat(F.lit("user"), F.substring(digest, 1, 16), F.lit("@mail"), F.substring(digest, 17, 8), F.lit(".example"))


def _secret(key: str, value: Column) -> Column:
    """The name and the quotes stay."""
    start = F.regexp_extract(value, "^[^\"']*[\"']", 0)
    size = F.length(value) - F.length(start) - 1
    inside = F.substr(value, F.length(start) + 1, size)
    return F.concat(start, F.substr(F.repeat(_keyed(key, F.lit("secret"), inside), F.ceil(size / 64).cast("int")), F.lit(1), size), F.right(value, F.lit(1)))


def pseudonym(key: str, value: Column) -> Column:
    """The pseudonym of one value that the patterns found, or null if it only looks like personal data."""
    whole = {k: value.rlike(f"^(?:{p})$") for k, p in PATTERNS.items()}
    return (F.when(whole["mail"], _mail(key, value)).when(whole["secret"], _secret(key, value))
            .when(whole["ip"], _ip(key, value)).when(whole["date"], _date(key, value))
            .when(whole["phone"], _phone(key, value)).otherwise(_number(key, value)))


def with_pseudonyms(docs: DataFrame, key: str, text: str = "text", found: str | None = None) -> DataFrame:
    """Replace personal data in the text column; the other columns stay.

    `found` names a column to add with the number of values that were replaced.
    Null texts stay null, and texts without such data stay as they are. Whoever has
    the key can undo the permutations, so keep it apart from the data.
    """
    values = F.regexp_extract_all(F.col(text), F.lit(ANY), F.lit(0))
    some = F.col(text).rlike("[0-9@=:]")  # all such data has one of these
    pairs = f"{text} {found} pairs"  # a column of its own, so that text and count share the work
    paired = docs.withColumn(pairs, F.when(some, F.transform(values, lambda v: F.struct(v.alias("old"), pseudonym(key, v).alias("new")))))
    replaced = F.array_join(F.zip_with(F.split(F.col(text), ANY, -1), F.col(pairs),
                                       lambda gap, pair: F.concat(gap, F.coalesce(pair["new"], pair["old"], F.lit("")))), "")
    real = F.size(F.filter(pairs, lambda pair: pair["new"].isNotNull()))
    count = {found: F.when(F.col(pairs).isNotNull(), real).otherwise(F.lit(0)).cast("long")} if found else {}
    return paired.withColumns(count | {text: F.when(F.col(pairs).isNotNull(), replaced).otherwise(F.col(text))}).drop(pairs)
