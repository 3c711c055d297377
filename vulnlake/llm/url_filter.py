"""Filter URLs by host and path rules, with redirects taken into account.

A URL that a rule fits has that rule's verdict. For all others, what is known
of their aliases decides: URLs that redirects and canonical links connect, in
any number of steps, are one resource. It is allowed if a rule allows one of
its URLs, else blocked if a rule blocks one, else allowed.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.llm.components import connected_components
from vulnlake.llm.scratch import Scratch
from vulnlake.sources.tables import read_table

# (host, path, verdict)
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]

CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>;]+)"""


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def plain_form(url: Column) -> Column:
    """The https URL without fragment and tracking parameters: what servers
    redirect the other spellings to."""
    query = F.regexp_replace(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), r"(^|&)utm_[^&]*", "")
    query = F.regexp_replace(query, "^&", "")
    return F.when(host_of(url) != "", F.concat(F.lit("https://"), host_of(url), path_of(url),
                                               F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def absolute(link: Column, url: Column) -> Column:
    """The address a link in the page at ``url`` leads to."""
    link = F.regexp_replace(link, "&amp;", "&")
    scheme = F.regexp_extract(url, r"(?s)^(.*?)://", 1)
    site = F.concat(scheme, F.lit("://"), host_of(url))
    folder = F.regexp_replace(path_of(url), "[^/]*$", "")
    return (F.when((link == "") | link.startswith("#"), None).when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
            .when(link.startswith("//"), F.concat(scheme, F.lit(":"), link)).when(link.startswith("/"), F.concat(site, link))
            .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), link)))


def alias_links(pages: DataFrame) -> DataFrame:
    """Pairs of URLs of one resource: a page's own, its plain form, its
    canonical link and where it redirects to, these in their plain form too."""
    targets = F.array("url", *(absolute(F.regexp_extract("html", p, 1), F.col("url")) for p in (CANONICAL, REFRESH)))
    found = pages.where("url is not null").select("url", F.explode(targets).alias("target")).where("target is not null")
    return found.select("url", F.coalesce(plain_form(F.col("target")), "target").alias("alias"))


def rule_verdicts(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each of the distinct ``urls`` (column url):
    url, rule, verdict. A rule fits its host and the hosts under it, where the
    path starts with the rule's. An allowing rule wins over a blocking equal."""
    parts = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    named = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict")
    spread = (urls.select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")).where("host != ''")
              .select("url", "path", F.explode(above).alias("rule_host")))
    rule = F.concat("rule_host", "rule_path")
    best = F.max(F.struct(F.length(rule), F.length("rule_host"), F.col("verdict") == "allow", rule.alias("rule"), "verdict"))
    return (spread.join(named, "rule_host").where(F.col("path").startswith(F.col("rule_path")))
            .groupBy("url").agg(best.alias("best")).select("url", "best.rule", "best.verdict"))


def judge_pages(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """Per row of ``pages`` (page_id, url, html): host, path, rule and verdict.

    ``redirects`` may add known pairs (url, alias), for example from a crawl's
    log. Null URLs and those without ``://`` have empty host and path, fit no
    rule and are allowed. An empty table gives no rows.
    """
    scratch = Scratch(pages.sparkSession, "urls")
    links = alias_links(pages)
    if redirects is not None:
        for name in ("url", "alias"):
            links = links.union(redirects.select(name, plain_form(F.col(name))).where(f"{name} is not null"))
        links = links.union(redirects.select("url", "alias")).where("url is not null and alias is not null")
    links = scratch.keep(links, "aliases")
    own = scratch.keep(pages.select("page_id", "url"), "pages")
    urls = own.select("url").union(links.select("url")).union(links.select("alias")).where("url is not null").distinct()
    fitted = scratch.keep(rule_verdicts(urls, rules), "fitted")
    components = scratch.keep(connected_components(links.select("url", "alias"), scratch)
                              .toDF("url", "resource"), "components")
    resources = (fitted.join(components, "url", "left").groupBy(F.coalesce("resource", "url").alias("resource"))
                 .agg(F.min("verdict").alias("shared")))  # "allow" comes before "block"
    resources = scratch.keep(resources, "resources")
    members = own.select("url").where("url is not null").distinct().join(components, "url", "left")
    verdicts = (members.withColumn("resource", F.coalesce("resource", "url")).join(resources, "resource", "left")
                .join(fitted, "url", "left").select("url", "rule", F.coalesce("verdict", "shared").alias("verdict")))
    verdicts = scratch.keep(verdicts, "verdicts")
    return own.join(verdicts, "url", "left").select(
        "page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "rule",
        F.coalesce("verdict", F.lit("allow")).alias("verdict"))


def url_verdicts_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's URL may be used."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_pages(read_table(spark, base_dir, "pages"), rules)
