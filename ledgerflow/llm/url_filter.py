"""URL allowlist and blocklist filtering, implemented as a sort-merge range join with Spark's built-in functions.

With its labels reversed, a host is a prefix of all its subdomains, and keys sharing a prefix form a contiguous
interval in sort order. These intervals are either nested or disjoint, so sorting their endpoints together with the
keys lets a sweep line maintain a stack of open intervals. The first sweep matches each URL to rule hosts, and the
second matches rule paths within each of those hosts. Neither URLs nor rules are broadcast or collected.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.corpus import ascii_lower, salted_left_join, get_shuffle_partitions
from ledgerflow.runtime import materialize, union_all

ALLOW, BLOCK = "allow", "block"

_URL = r"://([^/?#]*)([^?#]*)"
# For equal keys, an interval's open event sorts before the points it contains.
_OPEN, _POINT, _CLOSE = 1, 0, -1
_SAMPLES_PER_RANGE = 20
_RANGE_BOUNDARY_BYTES = 256


def apply_url_rules(
    pages_df: DataFrame, rules_df: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the best matching ``rule`` and its ``verdict`` for each page.

    ``rules_df`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all subdomains when its
    path is a prefix of the URL's path. The longest rule takes precedence, with ties going to the longer host and then
    to "block". If no rule matches, ``rule`` is null and the verdict is ``default``. A null rule path is treated as
    empty. Rules with no verdict, no host, or a "/" in the host are ignored.

    The host is parsed from the first "://" up to "/", "?" or "#", and its ASCII letters are lowercased. A ``url`` that
    is null or has no "://" gets an empty host and path. URLs are never truncated. Duplicate rows and null ids are
    preserved, empty input produces empty output, and extra columns are ignored.
    """
    host, path = (
        F.coalesce(F.regexp_extract("url", _URL, group), F.lit("")) for group in (1, 2)
    )
    urls_df = materialize(
        pages_df.select("page_id", ascii_lower(host).alias("host"), path.alias("path")),
        "urls",
    )
    canonical_rules_df = materialize(_canonicalize_rules(rules_df), "url-rules")

    # The path doesn't affect host matching, but it reduces skew by spreading a large host over many ranges.
    url_keys_df = (
        urls_df.select("host", "path")
        .distinct()
        .withColumn("key", _build_path_key(_build_host_key(F.col("host"))))
    )
    host_stacks_df = add_matching_prefixes(
        url_keys_df,
        canonical_rules_df.select(
            F.col("host_key").alias("key"), "host_key"
        ).distinct(),
    )
    host_matches_df = host_stacks_df.select("host", "path", F.inline("stack"))
    path_keys_df = host_matches_df.select(
        "host", "path", _build_path_key("host_key").alias("key")
    )
    prefixes_df = canonical_rules_df.select(
        _build_path_key("host_key").alias("key"),
        "length",
        "host_length",
        "verdict",
        "rule",
    )
    path_matches_df = add_matching_prefixes(path_keys_df, prefixes_df).filter(
        F.size("stack") > 0
    )

    best_matches_df = path_matches_df.groupBy("host", "path").agg(
        F.max(F.element_at("stack", -1)).alias("winner")
    )
    joined_df = salted_left_join(urls_df, best_matches_df, ["host", "path"])
    verdict = F.coalesce("winner.verdict", F.lit(default))
    return joined_df.select(
        "page_id", "host", "path", "winner.rule", verdict.alias("verdict")
    )


def add_matching_prefixes(points_df: DataFrame, prefixes_df: DataFrame) -> DataFrame:
    """Add a ``stack`` column listing the prefixes that match each point's binary ``key``, shortest first.

    Each stack entry holds a prefix's non-key columns. Keys must be unique within each input. The key space is
    partitioned into ranges of similar size, even within a single host. An interval is reopened in every range it
    overlaps, so that each range can be swept independently.
    """
    points_df = materialize(points_df, "url-keys")
    get_range_id = _build_range_partitioner(
        points_df.select("key").union(prefixes_df.select("key"))
    )

    # 0xFF never occurs in valid UTF-8, so the end key sorts after every key that starts with the prefix.
    start_key = F.col("key")
    end_key = F.concat("key", F.lit(b"\xff"))
    entry = F.struct(*prefixes_df.drop("key").columns).alias("entry")
    overlapping_ranges = F.explode(
        F.sequence(get_range_id(start_key), get_range_id(end_key))
    ).alias("range")
    open_events_df = prefixes_df.select(
        "key", overlapping_ranges, F.lit(_OPEN).alias("step"), entry
    )
    close_events_df = prefixes_df.select(
        end_key.alias("key"),
        get_range_id(end_key).alias("range"),
        F.lit(_CLOSE).alias("step"),
    )
    point_events_df = points_df.withColumns(
        {"range": get_range_id(start_key), "step": F.lit(_POINT)}
    )

    sweep_window = (
        Window.partitionBy("range")
        .orderBy("key", F.desc("step"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    depth = F.sum("step").over(sweep_window).cast("int")
    max_depth = (
        union_all([open_events_df, close_events_df])
        .select(depth.alias("depth"))
        .agg(F.max("depth"))
        .first()[0]
        or 1
    )
    # Each stack level holds the entry most recently pushed at that depth.
    stack_levels = [
        F.last(F.when(F.col("depth") == level, F.col("entry")), ignorenulls=True).over(
            sweep_window
        )
        for level in range(1, max_depth + 1)
    ]
    events_df = union_all(
        [open_events_df, close_events_df, point_events_df]
    ).withColumn("depth", depth)
    stacks_df = events_df.withColumn(
        "stack", F.slice(F.array(*stack_levels), 1, F.col("depth"))
    )
    return stacks_df.filter(F.col("step") == _POINT).select(*points_df.columns, "stack")


def _build_range_partitioner(keys_df: DataFrame) -> Callable[[Column], Column]:
    """Return a function that finds a key's range id by binary search. The sampled boundaries only affect balance."""
    sample_size = 2 * get_shuffle_partitions(keys_df.sparkSession) * _SAMPLES_PER_RANGE
    sample = (
        keys_df.orderBy(F.xxhash64("key"))
        .limit(sample_size)
        .select(F.substring("key", 1, _RANGE_BOUNDARY_BYTES))
        .collect()
    )
    boundaries = sorted(
        {b"", *sorted(bytes(row[0]) for row in sample)[::_SAMPLES_PER_RANGE]}
    )
    # Use a single literal regardless of the number of boundaries. Hex encoding preserves the byte sort order.
    hex_boundaries = F.split(
        F.lit(",".join(boundary.hex().upper() for boundary in boundaries)), ","
    )
    strides = F.lit(
        [1 << power for power in reversed(range(len(boundaries).bit_length()))]
    )

    def get_range_id(key: Column) -> Column:
        def search_step(index: Column, stride: Column) -> Column:
            return F.when(
                F.unhex(F.get(hex_boundaries, index + stride)) <= key, index + stride
            ).otherwise(index)

        return F.aggregate(strides, F.lit(0), search_step)

    return get_range_id


def _canonicalize_rules(rules_df: DataFrame) -> DataFrame:
    """Drop invalid rules, deduplicate by normalized host and path, and add the key and ranking columns."""
    valid_df = rules_df.filter(
        F.col("host").rlike("^[^/]+$") & F.col("verdict").isNotNull()
    )
    group_keys = ascii_lower(F.col("host")).alias("host"), F.coalesce(
        "path", F.lit("")
    ).alias("path")
    rule = F.concat("host", "path")
    return (
        valid_df.groupBy(*group_keys)
        .agg(F.max("verdict").alias("verdict"))
        .select(
            _build_host_key(F.col("host")).alias("host_key"),
            "path",
            F.length(rule).alias("length"),
            F.length("host").alias("host_length"),
            "verdict",
            rule.alias("rule"),
        )
    )


def _build_host_key(host: Column) -> Column:
    """Convert ``www.example.com`` to ``com.example.www.``. The trailing dot stops ``example`` matching ``examples``."""
    return F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")
    ).cast("binary")


def _build_path_key(host_key: Column | str) -> Column:
    return F.concat(host_key, F.lit(b"/"), F.col("path").cast("binary"))
