"""URL filtering by rules and, where none fits, by two character models.

One model is learned from URLs that the rules allow, one from URLs they block.
Each is a variable-order Markov model: the next character is predicted after
the last four, and each shorter context gets the share of probability that
the longer one leaves to characters it has not seen (Witten-Bell).  A URL is
allowed if its log-likelihood under the first model exceeds that under the
second, per character, by a threshold calibrated on URLs held back.
"""

from __future__ import annotations

import math
import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclestat.sources.tables import read_table

_START, _END = "\x02", "\x03"


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with its subdomains, below a path."""

    host: str
    path: str
    allow: bool

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("com", "/", True),
    Rule("example.com", "/en/", False),
    Rule("www.example.com", "/en/", True),
    Rule("net", "/es/", False),
    Rule("net", "/fr/", False),
)


class MarkovModel:
    """Character counts after contexts of every length up to ``order``."""

    def __init__(self, texts: Iterable[str], order: int = 4):
        self.order = order
        self.after: dict[str, Counter] = defaultdict(Counter)
        for text in texts:
            line = _START * order + text + _END
            for at in range(order, len(line)):
                for length in range(order + 1):
                    self.after[line[at - length:at]][line[at]] += 1
        self.total = {context: seen.total() for context, seen in self.after.items()}

    def mean_log(self, text: str) -> float:
        """Mean log probability of the characters of ``text`` and its end."""
        line, total = _START * self.order + text + _END, 0.0
        for at in range(self.order, len(line)):
            share = 1 / 0x110000
            for length in range(self.order + 1):
                context = line[at - length:at]
                count = self.total.get(context)
                if count is None:
                    break
                seen = self.after[context]
                share = (seen[line[at]] + len(seen) * share) / (count + len(seen))
            total += math.log(share)
        return total / (len(line) - self.order)


@dataclass(frozen=True)
class UrlFilter:
    """Both models with the calibrated threshold on the difference of their mean log-likelihoods."""

    accepted: MarkovModel
    rejected: MarkovModel
    threshold: float

    def difference(self, url: str) -> float:
        return self.accepted.mean_log(url) - self.rejected.mean_log(url)


def fit_filter(accepted: Sequence[str], rejected: Sequence[str], held_back: int = 5) -> UrlFilter:
    """Fit on all but every ``held_back``-th URL, and put the threshold where the fewest of those fall on the wrong side.

    Both sides count alike, however many URLs they have.
    """
    train = [[url for place, url in enumerate(side) if place % held_back or len(side) < held_back] for side in (accepted, rejected)]
    fitted = UrlFilter(MarkovModel(train[0]), MarkovModel(train[1]), 0.0)
    marks = sorted([(fitted.difference(url), -1 / len(rejected[::held_back])) for url in rejected[::held_back]]
                   + [(fitted.difference(url), 1 / len(accepted[::held_back])) for url in accepted[::held_back]])
    wrong, best, threshold = 1.0, 1.0, -math.inf
    for (value, weight), (following, _) in zip(marks, [*marks[1:], (math.inf, 0)], strict=True):
        # A threshold above this value rejects it: right for a rejected URL, wrong for an accepted one.
        wrong += weight
        if wrong < best - 1e-12 and following > value:
            best, threshold = wrong, (value + following) / 2 if following < math.inf else value + 1
    return UrlFilter(fitted.accepted, fitted.rejected, threshold)


def host_of(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(rules: Sequence[Rule]) -> Column:
    """Name and decision of the longest rule that fits columns ``host`` and ``path``; NULL if none does."""
    found = F.lit(None).cast("struct<name: string, allow: boolean>")
    for rule in sorted(rules, key=lambda rule: len(rule.name)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.allow).alias("allow"))).otherwise(found)
    return found


def filter_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, id_column: str = "page_id", url_column: str = "url",
                most_urls: int = 5000) -> DataFrame:
    """Judge every URL: by the longest rule that fits, else by the two models.

    The models learn from at most ``most_urls`` distinct URLs for each side,
    chosen by hash.  Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``
    (``allow`` or ``block``) and ``difference``, the models' figure where no
    rule fits.  A NULL URL is judged as an empty text.  Where the rules allow
    nothing or block nothing there is nothing to compare, and URLs without a
    rule are allowed.  Other columns are not carried.
    """
    urls = pages.select(F.col(id_column).alias("page_id"), F.coalesce(F.col(url_column), F.lit("")).alias("url"))
    urls = urls.withColumns({"host": host_of("url"), "path": path_of("url")}).withColumn("found", matching_rule(rules))

    def sample(allow: bool) -> list[str]:
        side = urls.where(F.col("found.allow") == allow).groupBy("url").agg(F.first(F.xxhash64("url")).alias("code"))
        return [row["url"] for row in side.orderBy("code", "url").limit(most_urls).collect()]

    accepted, rejected = sample(True), sample(False)
    by_rule = F.when(F.col("found.allow"), "allow").when(~F.col("found.allow"), "block")
    if not accepted or not rejected:
        return urls.select("page_id", "host", "path", F.col("found.name").alias("rule"), F.coalesce(by_rule, F.lit("allow")).alias("verdict"),
                           F.lit(None).cast("double").alias("difference"))
    fitted = fit_filter(accepted, rejected)
    # Pickled with its class, so that executors need not have this package.
    shared = urls.sparkSession.sparkContext.broadcast(cloudpickle.dumps(fitted))

    def judge(batches):
        model = cloudpickle.loads(shared.value)
        for batch in batches:
            open_ = [url if rule is None else None for url, rule in zip(batch.column("url").to_pylist(), batch.column("rule").to_pylist(), strict=True)]
            values = pa.array([None if url is None else model.difference(url) for url in open_], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, values], [*batch.schema.names, "difference"])

    judged = urls.select("page_id", "url", "host", "path", F.col("found.name").alias("rule"), by_rule.alias("verdict"))
    judged = judged.mapInArrow(judge, f"page_id {urls.schema['page_id'].dataType.simpleString()}, url string, host string, path string, "
                               "rule string, verdict string, difference double")
    method = F.when(F.col("difference") > fitted.threshold, "allow").otherwise("block")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("verdict", method).alias("verdict"), "difference")


def page_verdicts(spark, tables_dir: str) -> DataFrame:
    """The verdict on the URL of every page."""
    return filter_urls(read_table(spark, tables_dir, "pages"))
