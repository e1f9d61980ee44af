"""Allow and block rules for page addresses, carried over redirects and canonical links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from occasio.llm.common import staged, table
from occasio.llm.components import connected_components

#: (verdict, host, start of the path)
RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/"))

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z lower-cased; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to a query or fragment; empty if there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...]) -> Column:
    """Struct (``length``, ``rule``, ``verdict``) of the longest rule that fits, or null.

    A rule fits its host and all subdomains where the path starts as the
    rule's does.  Of equally long rules, allow comes first.
    """
    fits = [F.when(((host == h) | F.endswith(host, F.lit("." + h))) & F.startswith(path, F.lit(p)),
                   F.struct(F.lit(len(h + p)).alias("length"), F.lit(int(v == "allow")).alias("rank"),
                            F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
            for v, h, p in rules]
    return F.array_max(F.array(*fits))


def without_dots(path: Column) -> Column:
    """The path with its ``.`` and ``..`` steps taken, as browsers do."""
    steps = F.aggregate(F.split(path, "/"), F.array().cast("array<string>"), lambda kept, step: (
        F.when(step == "..", F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(1)))).when(step == ".", kept)
        .otherwise(F.concat(kept, F.array(step)))))
    taken = F.concat(F.array_join(steps, "/"), F.when(F.rlike(path, F.lit(r"/\.\.?$")), "/").otherwise(""))
    return F.when(F.rlike(path, F.lit(r"^/(?s:.*/)?\.\.?(/|$)")), taken).otherwise(path)


def origin_of(url: Column) -> Column:
    """The address up to its path, A-Z lower-cased; empty if there is no ``://``."""
    return F.translate(F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1), UPPER, LOWER)


def resource(url: Column) -> Column:
    """The node that links join: one spelling for all addresses of a page, without the fragment."""
    rest = r"(?s)^(?:.*?://[^/?#]*)?([^?#]*)([^#]*)"
    path = F.regexp_extract(url, rest, 1)
    return F.concat(origin_of(url), F.when((path == "") & (origin_of(url) != ""), "/").otherwise(without_dots(path)),
                    F.regexp_extract(url, rest, 2))


def resolved(url: Column, to: Column) -> Column:
    """The address that ``to`` means on page ``url``; null where it names something else, such as a mail address."""
    starts = lambda pattern: F.rlike(to, F.lit(pattern))
    path = path_of(url)
    folder = F.when(path == "", "/").otherwise(F.regexp_extract(path, r"(?s)^(.*/)", 1))
    return (F.when(starts(r"^[A-Za-z][A-Za-z0-9+.-]*://"), to)
            .when(starts("^//"), F.concat(F.regexp_extract(url, r"(?s)^(.*?:)//", 1), to))
            .when(starts("^/"), F.concat(origin_of(url), to))
            .when(starts(r"^\?"), F.concat(origin_of(url), path, to))
            .when(starts("^#"), url)
            .when(~starts(r"^[A-Za-z][A-Za-z0-9+.-]*:"), F.concat(origin_of(url), folder, to)))


def page_links(pages: DataFrame) -> DataFrame:
    """Edges (``a``, ``b``) from each page to its canonical address and to where it redirects at once."""
    url, html = F.col("url"), F.col("html")
    canonical = F.regexp_extract(html, r"(?is)<link\s[^>]*?rel\s*=\s*[\"']?canonical\b[^>]*>", 0)
    refresh = F.regexp_extract(html, r"(?is)<meta\s[^>]*?http-equiv\s*=\s*[\"']?refresh\b[^>]*>", 0)
    targets = F.array(F.regexp_extract(canonical, r"(?is)\shref\s*=\s*[\"']?\s*([^\"'\s>]+)", 1),
                      F.regexp_extract(refresh, r"(?is)url\s*=\s*[\"']?\s*([^\"'\s>]+)", 1))
    found = pages.select(url.alias("url"), F.explode(targets).alias("to")).where("to <> '' and url is not null")
    return found.select(resource(F.col("url")).alias("a"), resource(
        resolved(F.col("url"), F.replace("to", F.lit("&amp;"), F.lit("&")))).alias("b")).where("b is not null")


def judge(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES, redirects: DataFrame | None = None) -> DataFrame:
    """Verdict (``allow`` or ``block``) for the address of every page.

    Takes ``page_id``, ``url`` and ``html``, and optionally known redirects
    (columns ``from_url``, ``to_url``).  Where a rule fits, it decides.  An
    address that no rule fits follows its aliases, which redirects and
    canonical links connect: allowed if a rule allows one of them, else
    blocked if a rule blocks one, else allowed.  Null addresses and those
    without ``://`` have empty host and path, fit no rule and are allowed.

    ``rules`` is a short list kept in the plan.  Returns ``page_id``,
    ``host``, ``path``, ``rule`` and ``verdict``, one row a page.
    """
    links = page_links(pages)
    if redirects is not None:
        links = links.union(redirects.select(resource(F.col("from_url")), resource(F.col("to_url"))))
    aliases = staged(connected_components(links), "aliases")
    rule = matching_rule(host_of(F.col("node")), path_of(F.col("node")), rules)["verdict"]
    decided = aliases.withColumn("by_rule", rule).groupBy("component").agg(F.min("by_rule").alias("carried"))
    carried = staged(aliases.join(decided, "component").where("carried is not null").select("node", "carried"), "carried")
    judged = (pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
              .withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules)))
    return judged.join(carried, resource(judged["url"]) == carried["node"], "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", "carried", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge the address of every page by the library's rules."""
    return judge(table(spark, base_dir, "pages"))
