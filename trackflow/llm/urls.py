"""Allowing or blocking web pages by their URL.

Rules decide the addresses that they fit.  All others are judged by two Markov
models of the signs in an address, one of allowed and one of blocked addresses.
The addresses that the rules decide are the examples to learn from.  The part
that a rule names is left out of them, or the models would only repeat the rules.

A model gives the chance of each sign after the three before it.  Where these are
rare, shorter contexts take over (Witten-Bell smoothing).  Signs are reduced to
32 kinds, so a model has 32^4 chances however many pages there are.  Everything
runs on SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackflow.session import checkpoint_root

# kinds of signs: any other, letters, digits, marks, and the edge of an address
_SIGNS = "abcdefghijklmnopqrstuvwxyz0./-|"
_KINDS = 32
_EDGE = 31
_ORDER = 3
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks a host with its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    allow: bool

    def fits(self) -> Column:
        host = F.col("host")
        return (((host == self.host) | host.endswith(f".{self.host}"))
                & F.col("path").startswith(self.path))


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add host (A-Z lower-cased) and path of the url; both are empty without a ``://``."""
    def part(number: int) -> Column:
        return F.coalesce(F.regexp_extract("url", r"(?s)://([^/?#]*)([^?#]*)", number), F.lit(""))

    return (pages.withColumn("host", F.translate(part(1), _UPPER, _LOWER))
            .withColumn("path", part(2)))


def _with_rule(pages: DataFrame, rules: list[UrlRule]) -> DataFrame:
    """Add rule, rule_allows, rest (the address without the parts that rules can name), site and half.

    A site is known by the last name of its host that rules cannot name.  All its
    addresses are in one half, 0 or 1.

    Of several rules that fit, the longest wins; of equally long ones, that with
    the longer host, then the first in alphabetical order.
    """
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), -len(r.host), r.host, r.path))
    chosen = F.coalesce(*[F.when(rule.fits(), F.struct(F.lit(rule.host + rule.path).alias("text"),
                                                       F.lit(rule.allow).alias("allow")))
                          for rule in ordered],
                        F.lit(None).cast("struct<text: string, allow: boolean>"))
    labels = max((rule.host.count(".") + 1 for rule in rules), default=0)
    folders = max((rule.path.count("/") for rule in rules), default=1)
    names, steps = F.split("host", r"\."), F.split("path", "/")
    own_names = F.slice(names, 1, F.greatest(F.size(names) - labels, F.lit(0)))
    own_steps = F.slice(steps, folders + 1, F.greatest(F.size(steps) - folders, F.lit(0)))
    site = F.coalesce(F.get(own_names, F.size(own_names) - 1), F.lit(""))
    return (pages.withColumn("chosen", chosen)
            .withColumn("site", F.xxhash64(site)).withColumn("half", F.pmod("site", F.lit(2)))
            .withColumn("rest", F.concat(F.array_join(own_names, "."), F.lit("/"),
                                         F.array_join(own_steps, "/")))
            .withColumn("rule", F.col("chosen.text")).withColumn("rule_allows", F.col("chosen.allow"))
            .drop("chosen"))


def _grams(address: str) -> Column:
    """Each sign of an address and of its end with the three before it, as one number."""
    plain = F.translate(F.lower(address), "123456789", "000000000")
    signs = F.transform(F.filter(F.split(plain, ""), lambda sign: sign != ""),
                        lambda sign: F.instr(F.lit(_SIGNS), sign))
    start = F.struct(F.lit((_KINDS ** _ORDER - 1)).alias("last"), F.array().cast("array<int>").alias("all"))

    def add(so_far: Column, sign: Column) -> Column:
        gram = so_far["last"] % _KINDS ** _ORDER * _KINDS + sign
        return F.struct(gram.alias("last"), F.array_append(so_far["all"], gram).alias("all"))

    return F.aggregate(F.array_append(signs, F.lit(_EDGE)), start, add, lambda end: end["all"])


def fit_models(examples: DataFrame) -> DataFrame:
    """One row with weights: for each gram, the log of its chance if blocked over that if allowed.

    ``examples`` has rest (an address), site and rule_allows.  A gram counts once for
    each site, so that one with very many pages weighs no more than others.
    """
    counts = (examples.select("rule_allows", "site", F.explode(_grams("rest")).alias("gram")).distinct()
              .groupBy("rule_allows", "gram").agg(F.count(F.lit(1)).alias("times")).checkpoint())
    # without any example, all signs are equally likely
    models = (examples.sparkSession.range(2)
              .select((F.col("id") == 1).alias("allows"), F.lit(0).alias("context"),
                      F.array_repeat(F.lit(1 / _KINDS), _KINDS).alias("chances")))
    for order in range(_ORDER + 1):
        seen = (counts.groupBy("rule_allows", (F.floor(F.col("gram") / _KINDS) % _KINDS ** order).alias("after"),
                               (F.col("gram") % _KINDS).alias("sign")).agg(F.sum("times").alias("times"))
                .groupBy("rule_allows", "after")
                .agg(F.map_from_entries(F.collect_list(F.struct("sign", "times"))).alias("times"),
                     F.sum("times").alias("total"), F.count(F.lit(1)).alias("kinds")))
        if order:  # every longer context starts from the chances of the shorter one that it ends with
            models = (models.withColumn("before", F.explode(F.sequence(F.lit(0), F.lit(_KINDS - 1))))
                      .withColumn("context", F.col("context") + F.col("before") * _KINDS ** (order - 1)))
        smoothed = F.transform("chances", lambda chance, sign: (
            F.coalesce(F.col("times")[sign], F.lit(0)) + F.col("kinds") * chance)
            / (F.col("total") + F.col("kinds")))
        models = (models.join(seen, (F.col("allows") == F.col("rule_allows"))
                              & (F.col("context") == F.col("after")), "left")
                  .select("allows", "context",
                          F.when(F.col("total") > 0, smoothed).otherwise(F.col("chances")).alias("chances")))
    allowed = models.filter("allows").select("context", F.col("chances").alias("allowed"))
    blocked = models.filter("not allows").select("context", F.col("chances").alias("blocked"))
    ratio = F.zip_with("blocked", "allowed", lambda b, a: F.ln(b / a).cast("float"))
    return (allowed.join(blocked, "context").select("context", ratio.alias("ratio"))
            .agg(F.array_sort(F.collect_list(F.struct("context", "ratio"))).alias("rows"))
            .select(F.flatten(F.col("rows.ratio")).alias("weights")).checkpoint())


def _scored(pages: DataFrame, models: list[DataFrame]) -> DataFrame:
    """Add score: how much more likely the address is as a blocked one, in logs per sign.

    The models of the other half have not seen the address's site.
    """
    weights = F.when(F.col("half") == 0, models[1].scalar()).otherwise(models[0].scalar())
    start = F.struct(F.lit(0.0).alias("total"), F.lit(0).alias("signs"))

    def add(so_far: Column, gram: Column) -> Column:
        return F.struct((so_far["total"] + F.get("weights", gram)).alias("total"),
                        (so_far["signs"] + 1).alias("signs"))

    # both columns are used once, so Spark puts them in place and never copies the weights into rows
    return (pages.withColumn("grams", _grams("rest")).withColumn("weights", weights)
            .withColumn("score", F.aggregate("grams", start, add, lambda end: end["total"] / end["signs"]))
            .drop("grams", "weights"))


def judge_urls(pages: DataFrame, rules: list[UrlRule], max_lost: float = 0.01) -> DataFrame:
    """Allow or block each page (page_id, url).

    Returns page_id, host, path, rule (its text, null if none fits), verdict
    (``allow`` or ``block``) and score (null where a rule decides).  Sites are
    split in halves, and each is scored by models learnt from the other half: a
    site with one blocked folder is not blocked for having been an example.  The
    score from which pages are blocked is set so that the share ``max_lost`` of the
    addresses that rules allow lies above it; it is never below 0.  If the rules
    allow nothing or block nothing there is nothing to compare, and pages without a
    rule are allowed.  So are pages with an empty or no address.  ``rules`` is a
    short list.
    """
    checkpoint_root(pages.sparkSession)
    judged = _with_rule(with_host_and_path(pages.select("page_id", "url")), rules)
    examples = judged.filter("rule is not null").select("half", "site", "rest", "rule_allows")
    models = [fit_models(examples.filter(F.col("half") == half)) for half in (0, 1)]
    limit, allowed, blocked = _scored(examples, models).agg(
        F.percentile_approx(F.when(F.col("rule_allows"), F.col("score")), 1 - max_lost, 10_000),
        F.count_if("rule_allows"), F.count_if(~F.col("rule_allows"))).first()
    known = bool(allowed and blocked)
    blocks = F.lit(known) & (F.col("score") > max(limit or 0.0, 0.0)) & (F.col("rest") != "/")
    allows = F.coalesce("rule_allows", ~blocks)
    return _scored(judged, models).select(
        "page_id", "host", "path", "rule", F.when(allows, "allow").otherwise("block").alias("verdict"),
        F.when(F.col("rule").isNull(), F.col("score")).alias("score"))
