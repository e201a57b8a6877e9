"""Allow or block pages by their address.

Fixed rules for hosts and paths come first.  Other pages are judged by rules
that frequent-pattern mining finds in labelled addresses: combinations of
address parts that nearly always belong to bad pages.  An inverted index from
each rule's rarest part to the rule finds the rules that an address may meet.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.llm.frames import broadcast_if_small, read_table
from valuelens.session import cut_lineage

BAD = "label=bad"


@dataclass(frozen=True)
class AddressRule:
    """A verdict for a host, its subdomains, and paths with this beginning."""

    host: str
    path: str
    verdict: str


RULES = (
    AddressRule("org", "/", "allow"),
    AddressRule("example.org", "/es/", "block"),
    AddressRule("example.org", "/en/1", "block"),
    AddressRule("com", "/fr/", "allow"),
    AddressRule("com", "/de/", "block"),
)

_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit("")), ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    """The path, without query and fragment."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def address_parts(url: Column) -> Column:
    """The distinct parts of an address: host names, path steps, query names."""
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"\?([^#]*)", 1)
    parts = F.concat(
        F.transform(F.split(host_of(url), r"\."), lambda p: F.concat(F.lit("host="), p)),
        F.transform(F.split(path_of(url), "/"), lambda p: F.concat(F.lit("path="), p)),
        F.transform(F.split(query, "&"), lambda p: F.concat(F.lit("query="), F.substring_index(p, "=", 1))),
    )
    return F.array_distinct(F.filter(parts, lambda p: ~p.endswith("=")))


def mined_rules(labelled: DataFrame, *, least_support: float, least_pages: int, least_confidence: float) -> DataFrame:
    """Part combinations that mark bad pages, from ``url`` and ``bad``.

    Returns ``parts``, their ``anchor`` (the rarest one), ``support`` (bad
    pages that have all parts) and ``confidence`` (their share of all pages
    that do).  A rule rests on at least ``least_pages`` bad pages, and on the
    share ``least_support`` of all.  No labelled pages give no rules.
    """
    from pyspark.ml.fpm import FPGrowth

    items = F.when(F.col("bad"), F.array_append(address_parts(F.col("url")), BAD)).otherwise(address_parts(F.col("url")))
    baskets = labelled.select(items.alias("items")).where(F.size("items") > 0)
    baskets = cut_lineage(baskets)
    support = min(1.0, max(least_support, least_pages / max(1, baskets.count())))
    frequent = cut_lineage(FPGrowth(minSupport=support, minConfidence=1.0).fit(baskets).freqItemsets)
    sets = frequent.select(F.sort_array(F.array_except("items", F.array(F.lit(BAD)))).alias("parts"), F.array_contains("items", BAD).alias("bad"), "freq")
    bad = sets.where("bad and size(parts) > 0").where(F.col("freq") >= least_pages).select("parts", F.col("freq").alias("support"))
    rules = bad.join(sets.where("not bad").select("parts", "freq"), "parts").withColumn("confidence", F.col("support") / F.col("freq"))
    single = sets.where("not bad and size(parts) = 1").select(F.col("parts")[0].alias("part"), F.col("freq").alias("pages"))
    rarest = (
        rules.where(F.col("confidence") >= least_confidence)
        .withColumn("part", F.explode("parts"))
        .join(single, "part")
        .groupBy("parts", "support", "confidence")
        .agg(F.min_by("part", F.struct("pages", "part")).alias("anchor"))
    )
    return rarest.select("parts", "anchor", "support", "confidence")


def judge_addresses(
    pages: DataFrame,
    labelled: DataFrame,
    rules: tuple[AddressRule, ...] = RULES,
    *,
    least_support: float = 0.001,
    least_pages: int = 10,
    least_confidence: float = 0.8,
) -> DataFrame:
    """A verdict for every page (``page_id``, ``url``).

    Adds ``host``, ``path``, the fixed ``rule`` that fits, as ``org/``, and
    ``verdict``: that of the longest fitting rule, else ``block`` if the
    address has all parts of a mined rule, else ``allow``.  A null address or
    one without ``://`` has empty host and path and is allowed.  Repeated pages
    are judged each.  ``rules`` is a short list, compiled into the query.
    """
    judged = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == r.host) | F.col("host").endswith(f".{r.host}")) & F.col("path").startswith(r.path)
        rule, verdict = (F.when(fits, F.lit(value)).otherwise(old) for value, old in ((r.host + r.path, rule), (r.verdict, verdict)))
    mined = mined_rules(labelled, least_support=least_support, least_pages=least_pages, least_confidence=least_confidence)
    mined = broadcast_if_small(cut_lineage(mined.select("parts", "anchor")))
    parts = judged.select("url", address_parts(F.col("url")).alias("own")).distinct()
    met = (
        parts.select("url", "own", F.explode("own").alias("anchor")).join(mined, "anchor")
        .where(F.size(F.array_except("parts", "own")) == 0).select("url").distinct()
    )
    found = judged.join(met.withColumn("met", F.lit(True)), "url", "left")
    method = F.when(F.col("met"), F.lit("block")).otherwise(F.lit("allow"))
    return found.select("page_id", "url", "host", "path", rule.alias("rule"), F.coalesce(verdict, method).alias("verdict"))


def labelled_addresses(pages: DataFrame, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Addresses of pages whose document has a quality label.

    A page's title is the first line of its document, cut at 60 characters.
    Titles of documents with different labels say nothing and are left out.
    """
    title = F.regexp_extract("html", "(?s)<title>(.*?)</title>", 1)
    for code, character in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#x27;", "'"), ("&amp;", "&")):
        title = F.replace(title, F.lit(code), F.lit(character))
    first_line = F.substring(F.substring_index("text", "\n", 1), 1, 60)
    known = (
        documents.select("doc_id", first_line.alias("title")).join(labels.where("quality in (0, 1)"), "doc_id")
        .groupBy("title").agg(F.min("quality").alias("least"), F.max("quality").alias("most"))
        .where("least = most and title != ''").select("title", (F.col("least") == 0).alias("bad"))
    )
    return pages.select("url", title.alias("title")).join(known, "title").select("url", "bad")


def address_verdicts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict for every stored page."""
    pages, documents, labels = (read_table(spark, tables_dir, name) for name in ("pages", "documents", "labels"))
    judged = judge_addresses(pages, labelled_addresses(pages, documents, labels))
    return judged.select("page_id", "host", "path", "rule", "verdict")
