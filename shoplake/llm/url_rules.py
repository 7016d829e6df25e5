"""Allow and block rules for web addresses, by host suffix and path prefix.

A rule names a host, which stands for its subdomains too, and the start of a
path. Each address is expanded into the shorter forms under which a rule could
stand in the list, and these meet the rules in an equi-join on the first bits of
a hash; the whole digest and the path then confirm the match. Of several
matching rules the longest decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

PREFIX_DIGITS = 8
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z lower-cased; empty without ://."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ? or #; empty without ://."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _form(host: Column, path: Column, labels: int, folders: int) -> Column:
    """The last labels of a host and the first folders of a path; null if there are fewer."""
    folder = F.concat(F.substring_index(path, "/", folders), F.lit("/")) if folders else F.lit("")
    enough = (F.size(F.split(host, r"\.")) >= labels) & (F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit(""))) >= folders)
    return F.when(enough, F.concat(F.substring_index(host, ".", -labels), F.lit("\n"), folder))


def with_verdicts(pages: DataFrame, rules: DataFrame, otherwise: str = "allow", url: str = "url") -> DataFrame:
    """Append `host`, `path`, `rule` and `verdict` to pages.

    `rules` has the columns host, path and verdict (allow or block). A rule fits an
    address whose host is the rule's or ends with a dot and the rule's, if the path
    starts with the rule's. The longest rule wins; of equally long ones that with
    the longer host, then block before allow. Where none fits, `rule` is null and
    the verdict is `otherwise`. Rules without a host or verdict are left out.
    """
    rules = (rules.where("host is not null and host <> '' and verdict is not null")
             .select(F.translate("host", _UPPER, _LOWER).alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"), F.col("verdict").alias("rule_verdict")))
    # A list has few shapes (labels in the host, folders in the path), however many rules it has.
    rules = rules.withColumns({"labels": F.size(F.split("rule_host", r"\.")),
                               "folders": F.length("rule_path") - F.length(F.replace(F.col("rule_path"), F.lit("/"), F.lit("")))})
    shapes = rules.select("labels", "folders").distinct().collect()
    keyed = (rules.withColumn("digest", F.sha2(F.concat("rule_host", F.lit("\n"), F.when(F.col("folders") > 0, F.regexp_extract("rule_path", "(?s)^.*/", 0)).otherwise("")), 256))
             .withColumn("start", F.substring("digest", 1, PREFIX_DIGITS)))

    parsed = pages.select(*[c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")],
                          url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    forms = F.array_compact(F.array(*[_form(F.col("host"), F.col("path"), s.labels, s.folders) for s in shapes]))
    expanded = (parsed.select("host", "path").distinct().withColumn("form", F.explode(forms))
                .withColumn("form_digest", F.sha2("form", 256)).withColumn("start", F.substring("form_digest", 1, PREFIX_DIGITS))) \
        if shapes else None
    if expanded is None:
        return parsed.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(otherwise)})
    rule = F.concat("rule_host", "rule_path")
    best = (expanded.join(keyed, "start").where(F.col("digest") == F.col("form_digest")).where(F.startswith(F.col("path"), F.col("rule_path")))
            .groupBy("host", "path").agg(F.max(F.struct(F.length(rule).alias("size"), F.length("rule_host").alias("host_size"),
                                                        F.col("rule_verdict").alias("verdict"), rule.alias("rule"))).alias("best"))
            .select(F.col("host").alias("at_host"), F.col("path").alias("at_path"), "best.rule", F.col("best.verdict").alias("decided")))
    return (parsed.join(best, (F.col("host") == F.col("at_host")) & (F.col("path") == F.col("at_path")), "left")
            .select(*parsed.columns, "rule", F.coalesce("decided", F.lit(otherwise)).alias("verdict")))
