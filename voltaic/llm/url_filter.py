"""URL filtering with pattern rules that are found through their rarest literal token."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RULES = 1_000_000
TOKEN = r"[A-Za-z0-9]+"

#: Words of host names that mark gambling, advertising, pill and adult sites.
BLOCKED_HOST_WORDS = ["adult", "ads", "bets", "casino", "pills", "porn", "spam"]


@dataclass(frozen=True)
class Rule:
    """A regular expression over host and path joined, with the tokens that any match must hold.

    Rules of a higher ``priority`` go first; among equals the longer ``name`` wins,
    then ``block``, then the smaller name. ``tokens`` lists whole tokens only: a
    word that the pattern lets run on isn't one. A rule without tokens is tried
    on every URL.
    """

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    priority: int = 0


def address_rule(address: str, verdict: str, priority: int = 1) -> Rule:
    """A rule for a host, its subdomains and the paths that start as ``address`` does (``host/path``)."""
    host, slash, path = address.partition("/")
    host = host.lower()
    whole = re.findall(TOKEN, host) + [m[0] for m in re.finditer(TOKEN, path) if m.end() < len(path)]
    return Rule(address, verdict, rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape(slash + path)}" + ("" if slash else "(?:/|$)"), tuple(whole), priority)


def host_word_rule(word: str, verdict: str = "block") -> Rule:
    """A rule for hosts that hold ``word`` between dots or hyphens."""
    return Rule(f"*{word}*", verdict, rf"^(?:[^/]*[.-])?{re.escape(word.lower())}(?:[.-][^/]*)?(?:/|$)", (word.lower(),))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and the path of a URL; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^?#]*)", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/]*(/.*)$", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def index_rules(rules: Sequence[Rule], frequency: dict[str, int]) -> dict[str, list[Rule]]:
    """Rules by their rarest token; those without any are under the empty string."""
    index = defaultdict(list)
    for rule in rules:
        index[min(rule.tokens, key=lambda t: (frequency.get(t, 0), -len(t), t), default="")].append(rule)
    return dict(index)


def judge_urls(
    pages: DataFrame, rules: Sequence[Rule], default: str = "allow", id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """The rule that decides on each URL, and its verdict.

    Tokens of all URLs are counted first, so that each rule is filed under the
    token that the fewest URLs hold. A URL's tokens then fetch the few rules
    whose regular expressions are run. URLs that no rule fits get ``default``.

    Returns one row for each row of ``pages``: the id, ``host``, ``path``,
    ``rule`` (null if none fits) and ``verdict``. A null URL or one without
    ``://`` has an empty host and path. Other columns are ignored.
    ``rules`` are sent to every executor, so more than ``MAX_RULES`` are refused.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MAX_RULES} can be sent to each executor")
    host, path = host_and_path(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))

    wanted = pages.sparkSession.createDataFrame([(t,) for t in sorted({t for r in rules for t in r.tokens})], "token string")
    tokens = urls.select(F.explode(F.array_distinct(F.regexp_extract_all(F.concat("host", "path"), F.lit(TOKEN), 0))).alias("token"))
    counts = tokens.join(F.broadcast(wanted), "token").groupBy("token").count()
    index = pages.sparkSession.sparkContext.broadcast(index_rules(rules, {r["token"]: r["count"] for r in counts.collect()}))

    @F.pandas_udf("rule string, verdict string")
    def decide(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        find, filed = re.compile(TOKEN).findall, index.value
        order = lambda r: (-r.priority, -len(r.name), r.verdict != "block", r.name)
        compiled = {r: re.compile(r.pattern) for group in filed.values() for r in group}

        def best(url: str) -> tuple[str | None, str]:
            candidates = [r for t in {"", *find(url)} for r in filed.get(t, ())]
            fits = [r for r in candidates if compiled[r].search(url)]
            return (r.name, r.verdict) if fits and (r := min(fits, key=order)) else (None, default)

        for part in parts:
            yield pd.DataFrame([best(url) for url in part], columns=["rule", "verdict"])

    return urls.withColumn("found", decide(F.concat("host", "path"))).select("page_id", "host", "path", "found.rule", "found.verdict")
