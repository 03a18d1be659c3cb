"""Allow and block pages by host and path rules, with a sorted sweep.

A host is read from its last label to its first, so a rule's host and all its
subdomains form one interval of the sorted keys; so do the paths that begin with
a rule's path. Pages are sorted within each task and swept once: a stack holds
the rules whose interval is open, nested ones on top.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DEFAULT_VERDICT = "allow"


@dataclass(frozen=True)
class Rule:
    host: str
    path: str
    verdict: str

    def __str__(self) -> str:
        return self.host + self.path


SITE_RULES = (
    Rule("org", "/", "allow"), Rule("example.org", "/es/", "block"), Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"), Rule("com", "/de/", "block"),
)


def host_key(host: str) -> str:
    """`a.example.org` as `org.example.a.`; the key of a host begins with that of each parent domain."""
    return "".join(f"{label}." for label in reversed(host.split("."))) if host else ""


@dataclass
class Sweep:
    """Which of some prefixes begin each of a rising series of keys."""

    prefixes: list[tuple[str, list[Rule]]]
    next: int = 0
    open: list[tuple[str, list[Rule]]] = field(default_factory=list)

    def at(self, key: str) -> list[Rule]:
        while self.open and not key.startswith(self.open[-1][0]):
            self.open.pop()
        while self.next < len(self.prefixes) and self.prefixes[self.next][0] <= key:
            if key.startswith(self.prefixes[self.next][0]):
                self.open.append(self.prefixes[self.next])
            self.next += 1
        return [rule for _, rules in self.open for rule in rules]


def _sorted_prefixes(rules: Sequence[Rule], key) -> list[tuple[str, list[Rule]]]:
    groups: dict[str, list[Rule]] = {}
    for rule in rules:
        groups.setdefault(key(rule), []).append(rule)
    return sorted(groups.items())


def _judge(rules: Sequence[Rule], default: str):
    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hosts, paths = Sweep(_sorted_prefixes(rules, lambda r: host_key(r.host))), Sweep([])
        last = None
        for batch in batches:
            names, verdicts = [], []
            for key, path in zip(batch.column("host_key").to_pylist(), batch.column("path").to_pylist()):
                if key != last:
                    paths, last = Sweep(_sorted_prefixes(hosts.at(key), lambda r: r.path)), key
                rule = max(paths.at(path), key=lambda r: (len(str(r)), len(r.host)), default=None)
                names.append(None if rule is None else str(rule))
                verdicts.append(default if rule is None else rule.verdict)
            yield pa.record_batch([batch.column("page_id"), batch.column("host"), batch.column("path"),
                                   pa.array(names, pa.string()), pa.array(verdicts, pa.string())],
                                  names=["page_id", "host", "path", "rule", "verdict"])
    return sweep


def url_part(url: Column, group: int) -> Column:
    """Host (1) or path (2) of a url; empty without `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", group)


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = SITE_RULES, default: str = DEFAULT_VERDICT) -> DataFrame:
    """page_id, host, path, rule and verdict for every row of `pages` (page_id, url).

    A rule fits its host and all subdomains if the path begins with the rule's;
    of several, the longest decides, and of equally long ones that with the
    longer host. Without a fitting rule, `rule` is null and the verdict is
    `default`; so it is for null urls, whose host and path are empty. Repeated
    rows are judged one by one and other columns are ignored. `rules` are
    settings that every task receives.
    """
    parts = pages.select("page_id", F.translate(url_part(F.col("url"), 1), CAPITALS, CAPITALS.lower()).alias("host"),
                         url_part(F.col("url"), 2).alias("path"))
    key = F.when(F.col("host") == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split("host", r"\.")), "."), F.lit(".")))
    kind = parts.schema["page_id"].dataType.simpleString()
    return (parts.withColumn("host_key", key).sortWithinPartitions("host_key", "path")
            .mapInArrow(_judge(tuple(rules), default), f"page_id {kind}, host string, path string, rule string, verdict string"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every url of `pages` under the site rules."""
    return judge_urls(spark.read.parquet(f"{base_dir}/pages.parquet"))
