"""Pseudonyms of odd values. All personal data is made up."""

import datetime as dt

from pyspark.sql import functions as F

from shoplake.llm import pseudonyms


def test_an_address_of_very_many_parts_is_replaced(spark):
    text = "see a@" + ".".join(["part"] * 20_000) + " and b@c.example"
    row = pseudonyms.with_pseudonyms(spark.createDataFrame([(text,)], "text string"), "key", found="n").first()
    assert row.n == 2 and "part" not in row.text and row.text.count("@mail") == 2


def test_slash_dates_keep_their_identity(spark):
    days = [dt.date(1950, 1, 1) + dt.timedelta(n) for n in range(0, 110 * 365, 3)]
    written = sorted({d.strftime(form) for d in days for form in ("%d/%m/%Y", "%m/%d/%Y")})
    values = spark.createDataFrame([(w,) for w in written], "old string").repartition(8)
    pairs = values.select("old", pseudonyms._date("key", F.col("old")).alias("new")).collect()
    assert len({r.new for r in pairs}) == len(written) > 20_000
    for r in pairs:
        assert (int(r.old[3:5]) > 12) == (int(r.new[3:5]) > 12)  # month first stays month first
        first, second, year = map(int, r.new.split("/"))
        dt.date(year, *((first, second) if second > 12 else (second, first)))
