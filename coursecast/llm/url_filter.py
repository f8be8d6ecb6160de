"""Allow or block URLs by host and path rules, using a sort-merge range join.

With its host reversed, a rule is a prefix of every key it matches, so it defines an interval in the sort order. Any two
such intervals are nested or disjoint. Rules and URLs are sorted together, and a single sweep with a stack of open
intervals finds the longest prefix match for each key. Spark range-partitions the sorted rows evenly, so neither a hot
host nor a large blocklist has to fit in one task.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursecast.llm.tables import aliased, to_struct, enrich_with_lookup
from coursecast.operators.joins import Lookup
from coursecast.session import checkpoint_table

ALLOW, BLOCK = "allow", "block"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
_MATCH_COLUMNS = ("host", "path", "rule", "verdict")

# An entry on the rule stack: (key, rule name, verdict).
_Rule = tuple[str, str, str]


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the best matching ``rule``, and the ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path
    follows, up to ``?`` or ``#``. ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and
    all subdomains if its path is a prefix of the URL's path. The longest rule (host plus path) takes precedence, and
    ties resolve to ``block``. If no rule matches, ``rule`` is null and the verdict is ``default``.

    A URL that is null or has no ``://`` gets an empty host and path. Rules without a host are ignored, rules without a
    path match all paths, and any verdict other than ``allow`` blocks. Duplicate pages are preserved and rules are
    deduplicated. Existing columns with the four output names are replaced; others are kept. Either input may be empty.
    """
    url = F.coalesce("url", F.lit(""))
    url_parts = {
        "host": _ascii_lower(F.regexp_extract(url, _URL_PARTS_PATTERN, 1)),
        "path": F.regexp_extract(url, _URL_PARTS_PATTERN, 2),
    }
    intervals = _build_rule_intervals(rules)
    depths = sorted(
        depth for (depth,) in intervals.select("depth").distinct().collect()
    )
    points = _build_lookup_points(pages.select(aliased(url_parts)).distinct(), depths)
    events = intervals.select("key", "rule", "verdict").unionByName(
        points, allowMissingColumns=True
    )
    # Rules have a null host, so they sort before lookup points with the same key. Sorting by host also spreads a hot
    # key across partitions.
    sorted_events = checkpoint_table(
        events.sort("key", "host").withColumn("range", F.spark_partition_id())
    )
    best_rule = F.max(
        F.struct(F.length("rule").alias("length"), "verdict", "rule")
    ).alias("strongest")
    best_matches = (
        _match_longest_prefix(
            sorted_events, _initial_rule_stacks(sorted_events, intervals)
        )
        .groupBy(*url_parts)
        .agg(best_rule)
    )
    result = to_struct(
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("strongest.rule"),
        verdict=F.coalesce("strongest.verdict", F.lit(default)),
    )
    return enrich_with_lookup(
        pages, Lookup.of_large(best_matches), url_parts, result, hot_keys=None
    )


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _reversed_host_labels(host: Column | str) -> Column:
    """Split a host into its labels, top-level domain first."""
    return F.reverse(F.split(host, r"\."))


def _prefix_key(labels: Column, path: Column | str) -> Column:
    """Build the sort key. A slash, which no host contains, ends the host so that ``org`` doesn't match ``organic``."""
    return F.concat(F.array_join(labels, "."), F.lit("/"), path)


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    host = _ascii_lower("host")
    path = F.coalesce("path", F.lit(""))
    verdict = F.when(F.col("verdict") == ALLOW, ALLOW).otherwise(BLOCK)
    rule_columns = {
        "key": _prefix_key(_reversed_host_labels(host), path),
        "rule": F.concat(host, path),
        "depth": F.array_size(_reversed_host_labels(host)),
    }
    valid_rules = rules.filter((host != "") & ~host.contains("/")).select(
        *aliased(rule_columns), verdict.alias("verdict")
    )
    return valid_rules.groupBy(*rule_columns).agg(F.max("verdict").alias("verdict"))


def _build_lookup_points(urls: DataFrame, depths: list[int]) -> DataFrame:
    """Explode each URL into one key per domain depth used by the rules, as a rule's path also applies to subdomains."""
    labels = _reversed_host_labels("host")
    applicable_depths = F.filter(
        F.lit(depths).cast("array<int>"), lambda depth: depth <= F.array_size(labels)
    )
    keys = F.transform(
        applicable_depths, lambda depth: _prefix_key(F.slice(labels, 1, depth), "path")
    )
    return urls.select(F.explode(keys).alias("key"), "host", "path")


def _initial_rule_stacks(
    sorted_events: DataFrame, intervals: DataFrame
) -> dict[int, list[_Rule]]:
    """Return each partition's initial stack: the rules that are prefixes of its first key, at most one per length."""
    start_keys = sorted_events.groupBy("range").agg(F.min("key").alias("start"))
    same_domain = F.substring_index("start", "/", 1) == F.substring_index("key", "/", 1)
    matching_rules = intervals.join(
        F.broadcast(start_keys), same_domain & F.col("start").startswith(F.col("key"))
    )
    stacks = defaultdict(list)
    for partition_id, *rule in sorted(
        matching_rules.select("range", "key", "rule", "verdict").collect()
    ):
        stacks[partition_id].append(tuple(rule))
    return stacks


def _match_longest_prefix(
    sorted_events: DataFrame, initial_stacks: dict[int, list[_Rule]]
) -> DataFrame:
    """Return the longest matching rule for each lookup point, dropping unmatched points."""

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_partition_id, stack = None, []
        for batch in batches:
            matches = []
            for partition_id, key, rule, verdict, host, path in zip(
                *batch.to_pydict().values()
            ):
                if partition_id != current_partition_id:
                    current_partition_id = partition_id
                    stack = list(initial_stacks[partition_id])
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if rule is not None:
                    stack.append((key, rule, verdict))
                elif stack:
                    matches.append((host, path, *stack[-1][1:]))
            if matches:
                yield pa.record_batch(dict(zip(_MATCH_COLUMNS, zip(*matches))))

    events = sorted_events.select("range", "key", "rule", "verdict", "host", "path")
    return events.mapInArrow(
        match_batches, ", ".join(f"{name} string" for name in _MATCH_COLUMNS)
    )
