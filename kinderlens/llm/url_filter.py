"""URL filtering: listed rules first, mined association rules for the rest.

A listed rule names a host and a path prefix; it fits the host and all its
subdomains, and the longest fitting rule decides. URLs that no rule fits are
judged by what they have in common with those that were decided: FP-growth
mines combinations of URL tokens (domain labels, directories, parameters, file
type) that come with one verdict, and rules with enough support and confidence
are looked up in an inverted index, each posted under its rarest token.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinderlens.llm.storage import stored

ALLOW, BLOCK = "allow", "block"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_VERDICT = "verdict="


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, ``?`` or ``#``, A-Z lower-cased; empty without one."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _UPPER.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """The rest of the URL after its host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """Distinct tokens of a URL: its domain's ending and labels, directories, parameter names and file type."""
    labels = F.split(host, r"[.]")
    folders = F.filter(F.split(path, "/"), lambda p: p.rlike("^[^0-9.]+$"))
    names = F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit(r"[?&]([^=&#]+)="), F.lit(1))
    kind = F.regexp_extract(path, r"[.]([A-Za-z]+)$", 1)
    every = F.concat(
        F.array(F.concat(F.lit("ending="), F.element_at(labels, -1)), F.concat(F.lit("type="), kind)),
        F.transform(F.slice(labels, 1, F.greatest(F.size(labels) - 1, F.lit(0))), lambda x: F.concat(F.lit("label="), x)),
        F.transform(folders, lambda x: F.concat(F.lit("folder="), x)),
        F.transform(names, lambda x: F.concat(F.lit("parameter="), x)))
    return F.array_sort(F.array_distinct(F.filter(every, lambda t: ~t.endswith("="))))


def fitting_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """(``named``, ``rules``): for every distinct host that some rule fits, those rules. Hosts are
    looked up by each of their parent domains, so a rule list of any size is one equi-join."""
    parents = F.expr("transform(sequence(1, size(split(host, '[.]'))), i -> substring_index(host, '.', -i))")
    of_host = hosts.distinct().select("host", F.explode(F.array_distinct(parents)).alias("parent"))
    listed = rules.select(F.col("host").alias("parent"), F.struct(
        F.length(F.concat("host", "path")).alias("size"), F.concat("host", "path").alias("rule"), "path", "verdict").alias("r"))
    return of_host.join(listed, "parent").groupBy(F.col("host").alias("named")).agg(F.collect_list("r").alias("rules"))


def mine_rules(labelled: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """(``key``, ``needs``, ``verdict``, ``confidence``, ``support``) from (``tokens``, ``verdict``) rows.

    ``needs`` is the token combination and ``key`` its rarest token, under which the rule is posted.
    """
    baskets = labelled.select(F.array_append("tokens", F.concat(F.lit(_VERDICT), "verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    decided = model.associationRules.where(F.element_at("consequent", 1).startswith(_VERDICT)).select(
        F.array_sort("antecedent").alias("needs"), F.expr(f"substring(consequent[0], {len(_VERDICT) + 1})").alias("verdict"),
        "confidence", "support")
    single = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    rarest = decided.select("needs", F.explode("needs").alias("token")).join(single, "token").groupBy("needs").agg(
        F.min(F.struct("freq", "token"))["token"].alias("key"))
    return decided.join(rarest, "needs").select("key", "needs", "verdict", "confidence", "support")


def filter_urls(pages: DataFrame, rules: DataFrame, min_support: float = 0.002, min_confidence: float = 0.9) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``confidence`` of every page's URL.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). ``rule`` is null where the mined
    rules decide: the most confident fitting one, then the best supported; a URL that none fits is
    allowed. Null URLs and URLs without ``://`` have an empty host and path. Every row is returned once.
    """
    url = F.col("url").cast("string")
    split = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"), url.alias("url"))
    fits = F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"]))
    best = F.when(F.size(fits) > 0, F.array_max(fits))
    # rules per host and verdicts per token set are stored first, so that the joins can split a host with very many pages
    of_hosts = stored(fitting_rules(split.select("host"), rules), "host-rules")
    ruled = stored(split.join(of_hosts, F.col("host") == F.col("named"), "left").select(
        "page_id", "host", "path", url_tokens(F.col("url"), F.col("host"), F.col("path")).alias("tokens"), best.alias("best")), "urls")
    index = stored(mine_rules(ruled.where("best is not null").select("tokens", "best.verdict"), min_support, min_confidence), "mined")
    open_sets = ruled.where("best is null").select("tokens").distinct()
    judged = stored(open_sets.select("tokens", F.explode("tokens").alias("key")).join(index, "key").where(
        F.size(F.array_except("needs", "tokens")) == 0).groupBy(F.col("tokens").alias("of")).agg(
        F.max(F.struct("confidence", "support", "verdict")).alias("mined")), "judged")
    return ruled.join(judged, F.col("best").isNull() & (F.col("tokens") == F.col("of")), "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", "mined.verdict", F.lit(ALLOW)).alias("verdict"),
        F.when(F.col("best").isNull(), F.col("mined.confidence")).alias("confidence"))
