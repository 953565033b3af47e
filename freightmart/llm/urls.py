"""Allow or block URLs using a rule list of any size.

Each URL is expanded into its candidate lookup keys: combinations of a host suffix and a path
prefix. These are joined to the rules on a hash prefix, and the few resulting matches are verified
against the full digest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightmart.llm.text import ascii_lower, null_to_empty
from freightmart.operators.joins import join_skewed
from freightmart.sources.scratch import materialize

RULE_SCHEMA = "host string, path string, verdict string"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host: the text after the first `://` up to `/`, `?` or `#`."""
    return ascii_lower(F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path: the text after the host up to `?` or `#`."""
    return F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 2)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Return each `page_id` with its URL's `host` and `path`, the matched `rule` and `verdict`.

    A rule matches its `host` and all subdomains if the URL's path starts with its `path`. The
    longest rule takes precedence; ties are broken by the longer host, then `block` over `allow`.
    If no rule matches, the rule is null and the verdict is `default`.

    A URL that is null or lacks `://` has an empty host and path. Long URLs are expanded only to
    the host depths and path lengths found in the rules. Every input row produces one output row,
    including duplicates and rows with a null id. A rule without a host or verdict is ignored, and
    one without a path matches every path.
    """
    if not 1 <= prefix_bytes <= 7:
        raise ValueError("A hash prefix has 1 to 7 bytes.")
    host, path = F.col("host"), F.col("path")
    valid_rules = materialize(
        rules.select(
            ascii_lower(host).alias("host"),
            null_to_empty(path).alias("path"),
            "verdict",
        )
        .filter("host != '' AND verdict IS NOT NULL")
        .distinct()
    )
    # Safe to collect: the size of both lists is bounded by the length of the longest rule.
    host_depths, path_lengths = valid_rules.agg(
        F.collect_set(F.size(F.split(host, r"\."))), F.collect_set(F.length(path))
    ).first()

    def hash_prefix(digest_column: str) -> Column:
        return F.conv(F.substring(digest_column, 1, 2 * prefix_bytes), 16, 10).cast(
            "bigint"
        )

    rule_priority = F.struct(
        (F.length(host) + F.length(path)).alias("length"),
        F.length(host).alias("host_length"),
        "verdict",
        F.concat(host, path).alias("rule"),
    )
    hashed_rules = valid_rules.select(
        _digest(host, path).alias("rule_digest"), rule_priority.alias("choice")
    )
    parsed_urls = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    # Append one null sentinel per row. It matches no rule and is used to count duplicate rows.
    digests = F.array_append(
        _lookup_digests(host, path, host_depths, path_lengths),
        F.lit(None).cast("string"),
    )
    exploded = parsed_urls.select("*", F.explode(digests).alias("digest"))
    candidates = join_skewed(
        exploded.withColumn("prefix", hash_prefix("digest")),
        hashed_rules.withColumn("prefix", hash_prefix("rule_digest")),
        "prefix",
    )
    best_matches = candidates.groupBy(*parsed_urls.columns).agg(
        F.expr("max(choice) FILTER (WHERE digest = rule_digest) AS best"),
        F.expr("count_if(digest IS NULL) AS copies"),
    )
    return best_matches.select("*", F.expr("explode(sequence(1, copies))")).select(
        *parsed_urls.columns,
        "best.rule",
        F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )


def _lookup_digests(
    host: Column, path: Column, host_depths: list[int], path_lengths: list[int]
) -> Column:
    """Hash each host suffix of `host_depths` labels with each path prefix of `path_lengths`."""
    suffixes = _distinct_strings(
        [F.substring_index(host, ".", -depth) for depth in host_depths]
    )
    prefixes = _distinct_strings(
        [F.substring(path, 1, length) for length in path_lengths]
    )
    return F.flatten(
        F.transform(
            suffixes,
            lambda suffix: F.transform(
                prefixes, lambda prefix: _digest(suffix, prefix)
            ),
        )
    )


def _distinct_strings(columns: list[Column]) -> Column:
    return F.array_distinct(F.array(*columns).cast("array<string>"))


def _digest(host: Column, path: Column) -> Column:
    # "#" is a safe separator because a URL's host and path cannot contain it.
    return F.sha2(F.concat(host, F.lit("#"), path), 256)
