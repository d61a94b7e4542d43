"""URL allowlist and blocklist filtering, backed by a Bloom filter cascade."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    greatest,
    least,
    left,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract,
    sequence,
    struct,
    transform,
    when,
)

from partcast.llm.bloom_cascade import BloomCascade, build_cascade
from partcast.llm.expressions import ascii_lower, or_empty
from partcast.session import materialize

ALLOW, BLOCK = "allow", "block"
_BLOCKED_DOMAIN = "domain"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host: from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return ascii_lower(regexp_extract(or_empty(url), _HOST_AND_PATH, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path: the text after the host, up to ``?`` or ``#``."""
    return regexp_extract(or_empty(url), _HOST_AND_PATH, 2)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocked_domains: DataFrame | None = None,
    bits_per_key: float = 10,
    keys_per_cascade: int = 1_000_000,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` for the ``url`` of every page.

    ``rules`` has a ``host``, a ``path`` (empty, or starting with a slash) and a ``verdict`` (allow
    or block). A rule matches its host and all subdomains if its path is a prefix of the page's
    path. The longest match applies, and block wins ties. A page with no matching rule has a null
    ``rule`` and is blocked only if it belongs to one of the ``blocked_domains`` (column ``host``).

    Each page is expanded into the lookup keys that could match it. The keys of all pages form the
    cascade's universe, so there are no false positives and pages are never joined or shuffled.
    With more than ``keys_per_cascade`` distinct entries, the lists are sharded across several
    cascades, each with its own pass over the pages, so that a task never holds more than one.

    A URL that is null or lacks ``://`` has an empty host and path and is allowed. Duplicate pages
    get the same verdict, and list entries containing a null are ignored.
    """
    entries = rules.select("verdict", "host", "path")
    if blocked_domains is not None:
        entries = entries.union(
            blocked_domains.select(lit(_BLOCKED_DOMAIN), "host", lit(""))
        )
    entries = entries.dropna().withColumn("host", ascii_lower(col("host")))
    entries = materialize(entries.distinct())
    keys = entries.select(
        _key(_entry(concat("host", "path"), col("verdict"))).alias("key")
    )
    n_entries, max_labels, path_lengths = entries.agg(
        count("*"), F.max(_label_count(col("host"))), collect_set(length("path"))
    ).first()

    parsed_pages = pages.withColumns(
        {"host": extract_host("url"), "path": extract_path("url")}
    )
    domains = _domain_suffixes(col("host"), max_labels or 1)
    candidates = concat(
        _candidate_rules(domains, col("path"), path_lengths),
        transform(domains, lambda name: _entry(name, lit(_BLOCKED_DOMAIN))),
    )
    universe = parsed_pages.select(explode(transform(candidates, _key)).alias("key"))

    result = parsed_pages.withColumn("rule", lit(None))
    n_cascades = max(1, math.ceil(n_entries / keys_per_cascade))
    n_keys = universe.count()
    for shard_id in range(n_cascades):
        shard = keys.filter(pmod(F.hash("key"), lit(n_cascades)) == shard_id)
        best_match = _highest_priority_match(
            candidates, build_cascade(shard, universe, bits_per_key, n_keys=n_keys)
        )
        previous_result = materialize(result) if shard_id else result
        result = previous_result.withColumn("rule", greatest("rule", best_match))

    verdict = col("rule.verdict")
    return result.withColumns(
        {
            "rule": when(verdict != _BLOCKED_DOMAIN, col("rule.name")),
            "verdict": when(verdict != ALLOW, BLOCK).otherwise(ALLOW),
        }
    )


def _highest_priority_match(entries: Column, cascade: BloomCascade) -> Column:
    return array_max(F.filter(entries, lambda entry: cascade.contains(_key(entry))))


def _label_count(host: Column) -> Column:
    return regexp_count(host, lit(r"\.")) + 1


def _domain_suffixes(host: Column, max_labels: int) -> Column:
    """Return the host and its parent domains, excluding any with over ``max_labels`` labels."""
    depths = sequence(lit(1), least(_label_count(host), lit(max_labels)))
    return transform(
        depths, lambda n: call_function("substring_index", host, lit("."), -n)
    )


def _candidate_rules(domains: Column, path: Column, path_lengths: list[int]) -> Column:
    lengths = F.filter(
        lit(path_lengths).cast("array<int>"), lambda n: n <= length(path)
    )
    names = flatten(
        transform(
            domains, lambda d: transform(lengths, lambda n: concat(d, left(path, n)))
        )
    )
    return flatten(
        transform(
            names, lambda name: array(*(_entry(name, lit(v)) for v in (ALLOW, BLOCK)))
        )
    )


def _entry(name: Column, verdict: Column) -> Column:
    """Build an entry struct. Greater entries take priority; any rule outranks a blocked domain."""
    rank = when(verdict == _BLOCKED_DOMAIN, -1).otherwise(length(name))
    return struct(rank.alias("rank"), verdict.alias("verdict"), name.alias("name"))


def _key(entry: Column) -> Column:
    return concat_ws(" ", entry["verdict"], entry["name"])
