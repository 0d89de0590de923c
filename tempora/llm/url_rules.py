"""Allow and block rules for URLs, applied by a sort-merge range join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempora.llm.batches import ready_workers

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", rows_per_part: int = 5_000_000) -> DataFrame:
    """Find the rule that decides on each URL: page_id, host, path, rule, verdict.

    `rules` has rule (a host, then a path from its first slash on) and verdict. A
    rule fits its host and all subdomains where the URL's path starts with the
    rule's; the longest rule that fits wins, then the one with the longer host. Of equal
    rules the verdict that sorts last holds. A URL that
    none fits gets `default`.

    Hosts are written backwards ("net.example.www."), so that a host and its
    subdomains are one interval of keys. URLs and rules are sorted by key, and a
    sweep keeps a stack of the rules whose interval it is in. The sorted keys are
    cut into parts of about `rows_per_part` URLs, also within one host, and a rule
    goes to every part that its interval touches. The cuts come from a sample, which
    decides the size of the parts, never a verdict.

    The host lies between the first "://" and the next "/", "?", "#" or the end,
    with A-Z lower-cased; the path goes on to "?", "#" or the end. Null URLs and
    those without "://" have neither. Ids may be null or repeat.
    """
    ready_workers(pages.sparkSession)
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    plain = F.regexp_extract(F.coalesce(rest, F.lit("")), r"(?s)^([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(F.coalesce(rest, F.lit("")), r"(?s)^([^/?#]*)([^?#]*)", 2)
    urls = pages.select("page_id", F.translate(plain, _UPPER, _LOWER).alias("host"), path.alias("path"))
    urls = urls.withColumn("key", _backwards(F.col("host"))).withColumn(
        "place", F.concat("key", F.lit("\0"), F.lpad(F.hex(F.xxhash64("page_id", "path")), 16, "0"))
    )

    parts = max(1, -(-urls.count() // rows_per_part))
    cuts = _cuts(urls, parts)

    @F.pandas_udf("int")
    def part_of(place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, place.to_numpy(object), "right"))

    @F.pandas_udf("int")
    def part_before(end: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, end.to_numpy(object), "left"))

    rule_host = F.translate(F.regexp_extract("rule", r"^[^/]*", 0), _UPPER, _LOWER)
    known = rules.where((F.col("rule").isNotNull()) & (rule_host != "")).select(
        "rule", "verdict", F.regexp_extract("rule", r"(?s)^[^/]*(.*)$", 1).alias("path"), _backwards(rule_host).alias("key")
    )
    after = F.expr("concat(substring(key, 1, length(key) - 1), '/')")  # "/" comes right after "."
    spread = known.withColumn("part", F.explode(F.sequence(part_of("key"), part_before(after))))
    kind = urls.schema["page_id"].dataType.simpleString()
    rows = urls.select(part_of("place").alias("part"), "key", F.lit(1).alias("is_url"), "page_id", "host", "path").unionByName(
        spread.withColumn("is_url", F.lit(0)), allowMissingColumns=True
    )
    ordered = rows.repartition("part").sortWithinPartitions("part", "key", "is_url", "verdict")
    return ordered.mapInPandas(_sweep(default), f"page_id {kind}, host string, path string, rule string, verdict string")


def _backwards(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _cuts(urls: DataFrame, parts: int, sample: int = 20) -> np.ndarray:
    """Places that cut the sorted URLs into about equal parts, from about `sample` URLs for each."""
    if parts == 1:
        return np.array([], object)
    drawn = sorted(row.place for row in urls.select("place").sample(min(1.0, sample / (urls.count() / parts)), seed=7).collect())
    return np.array([drawn[len(drawn) * part // parts] for part in range(1, parts)] if drawn else [], object)


def _sweep(default: str):
    def sweep(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Each entry: a rule's key, its rules by path, and the lengths of those paths.
        stack: list[tuple[str, dict[str, tuple[str, str]], set[int]]] = []
        at = None
        for frame in frames:
            urls = frame["is_url"].to_numpy() == 1
            found = []
            for part, key, is_url, path, rule, verdict in zip(
                frame["part"], frame["key"], urls, frame["path"], frame["rule"], frame["verdict"]
            ):
                if (part, key) != at:
                    if at and at[0] != part:
                        stack.clear()
                    while stack and not key.startswith(stack[-1][0]):
                        stack.pop()
                    at = (part, key)
                if is_url:
                    fits = [rules[path[:size]] for _, rules, sizes in stack for size in sizes if path[:size] in rules]
                    found.append(max(reversed(fits), key=lambda fit: len(fit[0]), default=(None, default)))
                else:
                    if not stack or stack[-1][0] != key:
                        stack.append((key, {}, set()))
                    stack[-1][1][path] = (rule, verdict)
                    stack[-1][2].add(len(path))
            judged = frame.loc[urls, ["page_id", "host", "path"]]
            yield judged.assign(rule=[rule for rule, _ in found], verdict=[verdict for _, verdict in found])

    return sweep
