"""Allow or block URLs: by stated rules, and elsewhere by rules mined from labelled URLs.

A stated rule names a host and the start of a path; it holds for the host and its subdomains, and the longest rule
wins.  For the other URLs, FP-growth mines combinations of URL tokens that go with one label.  Those with enough
support and confidence are posted under their rarest token, so a URL only meets rules of tokens that it has.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from itertools import product
from typing import NamedTuple

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class MinedRule(NamedTuple):
    tokens: frozenset[str]
    label: str
    confidence: float
    support: float


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def stated_rule(host: Column, path: Column, rules: Iterable[tuple[str, str]]) -> Column:
    """Struct ``rule, verdict`` of the longest (verdict, ``host/path``) rule that fits, or null."""
    fitting = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        fitting = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fitting)
    return fitting


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens: each label of the host, each segment of the path's folders, and the host's last two labels."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    folders = F.transform(F.filter(F.split(F.regexp_extract(path, r"(?s)^(.*)/", 1), "/"), lambda x: x != ""), lambda x: F.concat(F.lit("path:"), x))
    site = F.concat(F.lit("site:"), F.substring_index(host, ".", -2))
    return F.array_distinct(F.concat(folders, F.array(site), F.reverse(labels)))


def mine_rules(labelled: DataFrame, support: float = 0.01, confidence: float = 0.9) -> list[MinedRule]:
    """Token combinations of ``tokens, label`` rows that go with one label, as often and as surely as asked.

    Every token of every labelled URL is counted on its own first, however deep it stands.  Tokens below the support
    can't be part of a rule, and a token that always has the same label needs no company.  FP-growth combines all the
    others.  Tokens that stand in the same URLs, like the folders of one deep path, count as one there, as a rule gains
    nothing from a second of them; its rules are then stated for each of them.  On average a URL has few tokens, and at
    most that average / ``support`` of them are frequent, whatever the input's size.  No labelled row, no rule.
    """
    baskets = labelled.where("label is not null and size(tokens) > 0").select(F.array_distinct("tokens").alias("tokens"), "label")
    total = baskets.count()
    if not total:
        return []
    # Tokens stand in the same URLs if their numbers of URLs and the sums over hashes of those URLs agree.
    url = [F.xxhash64(F.array_sort("tokens"), F.lit(seed)).cast("decimal(20,0)").alias(f"url{seed}") for seed in (0, 1)]
    uses = baskets.select(F.explode("tokens").alias("token"), "label", *url)
    by_label = uses.groupBy("token", "label").agg(F.count("*").alias("n"), F.sum("url0").alias("url0"), F.sum("url1").alias("url1"))
    counted = by_label.groupBy("token").agg(
        F.sum("n").alias("uses"), F.max(F.struct("n", "label")).alias("top"), F.sum("url0").alias("url0"), F.sum("url1").alias("url1")
    )
    frequent = counted.where(F.col("uses") >= support * total).orderBy(F.desc("uses"), "token").collect()
    rules = [
        MinedRule(frozenset([r.token]), r.top.label, r.top.n / r.uses, r.top.n / total)
        for r in frequent if r.top.n >= confidence * r.uses and r.top.n >= support * total
    ]
    alike: dict[tuple, list[str]] = defaultdict(list)
    for r in frequent:
        if r.top.n < r.uses:
            alike[r.uses, r.url0, r.url1].append(r.token)
    if alike:
        members = {tokens[0]: tokens for tokens in alike.values()}
        known = F.array_intersect(F.lit(list(members)), "tokens")
        items = baskets.select(F.concat(known, F.array(F.concat(F.lit("label:"), "label"))).alias("items"))
        found = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(items).associationRules
        label = F.substring(F.col("consequent")[0], 7, 1000).alias("label")
        rows = found.where("consequent[0] like 'label:%' and size(antecedent) > 1").select("antecedent", label, "confidence", "support").collect()
        rules += [MinedRule(frozenset(tokens), *r[1:]) for r in rows for tokens in product(*(members[t] for t in r[0]))]
    return sorted(rules, key=lambda r: (-r.confidence, -r.support, len(r.tokens), sorted(r.tokens)))


def mined_label(tokens: Column, rules: list[MinedRule], default: str = ALLOW) -> Column:
    """Label of the surest mined rule whose tokens a URL has, or the default."""
    posted: dict[str, list[int]] = defaultdict(list)
    uses = defaultdict(int)
    for rule in rules:
        for token in rule.tokens:
            uses[token] += 1
    for place, rule in enumerate(rules):
        posted[min(rule.tokens, key=lambda t: (uses[t], t))].append(place)
    posted = dict(posted)

    @F.pandas_udf("string")
    def match(tokens: pd.Series) -> pd.Series:
        def best(own: set[str]) -> str:
            places = (next((i for i in posted.get(t, ()) if rules[i].tokens <= own), None) for t in own)
            return min(((i, rules[i].label) for i in places if i is not None), default=(0, default))[1]

        return tokens.map(lambda x: best(set(x)))

    return match(tokens)


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], labels: DataFrame | None = None, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``id, host, path, rule, verdict`` for every row of ``pages``.

    ``labels`` holds ``tokens, label`` rows to mine; by default, the URLs that stated rules decide are the labelled
    ones.  ``rule`` is null where no stated rule fits.  A null URL, or one without ``://``, has an empty host and
    path and is allowed unless mined rules say otherwise; repeated rows are judged alike.
    """
    host, path = host_of(F.col(url_col)), path_of(F.col(url_col))
    split = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    decided = split.select("*", stated_rule(F.col("host"), F.col("path"), rules).alias("stated"), url_tokens(F.col("host"), F.col("path")).alias("tokens"))
    mined = mine_rules(decided.select("tokens", F.col("stated.verdict").alias("label")) if labels is None else labels)
    return decided.select("id", "host", "path", F.col("stated.rule").alias("rule"), F.coalesce("stated.verdict", mined_label(F.col("tokens"), mined)).alias("verdict"))
