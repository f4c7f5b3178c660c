"""URL allowlists and blocklists, matched on hashed host suffixes and path prefixes.

Each URL is expanded into the few candidate expressions that a rule could match. Candidates are joined to
the rules on the first four bytes of their SHA-256, which keeps the lookup table small enough to broadcast
even with millions of rules. Only the prefix matches are then verified against the full digest.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    explode,
    expr,
    left,
    lit,
    regexp_count,
    regexp_extract,
    sha2,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from reelsift.scaling.joins import join_lookup
from reelsift.schema import InvalidDataError, require_columns
from reelsift.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host and path between the first ``://`` and any query or fragment. Both are empty if absent."""
    host, path = (
        coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    return _lowercase_ascii(host), path


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    id_column: str = "page_id",
    url_column: str = "url",
    prefix_bytes: int = 4,
) -> DataFrame:
    """Return each row's id, ``host``, ``path``, applied ``rule`` (null if none) and ``verdict``.

    ``rules`` has columns ``verdict``, ``host`` and ``path``. A rule matches its host and all subdomains if
    its path is a prefix of the URL's path; a null or empty rule path matches every path. The longest rule
    takes precedence, with ties broken by longer host, then block over allow. Unmatched URLs get ``default``.

    A null URL, or one without ``://``, has an empty host and path. Duplicate rows and rows with a null id
    are evaluated normally, and other columns are ignored. Either DataFrame may be empty.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"default must be {ALLOW} or {BLOCK}, not {default}")
    if not 1 <= prefix_bytes <= 7:
        raise ValueError(f"prefix_bytes must lie between 1 and 7, not {prefix_bytes}")
    rules = materialize(_hash_rules(rules))
    hash_prefix = (
        conv(F.hex(substring("digest", 1, prefix_bytes)), 16, 10)
        .cast("long")
        .alias("prefix")
    )

    host, path = parse_host_and_path(col(url_column))
    urls = pages.select(
        struct(
            col(id_column).alias("id"), host.alias("host"), path.alias("path")
        ).alias("url")
    )
    candidates = _expand_match_candidates(urls, _collect_rule_shapes(rules)).select(
        "url", _digest(concat("suffix", "start"))
    )
    prefix_matches = join_lookup(
        candidates.select("*", hash_prefix),
        rules.select(hash_prefix).distinct(),
        "prefix",
        "left_semi",
    )
    digest_matches = join_lookup(
        prefix_matches, rules.select("digest", "precedence"), "digest"
    )
    best_matches = digest_matches.groupBy("url").agg(
        F.max("precedence").alias("winner")
    )
    return urls.join(best_matches, "url", "left").select(
        col("url.id").alias(id_column),
        "url.host",
        "url.path",
        "winner.rule",
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )


def _lowercase_ascii(host: Column) -> Column:
    return translate(host, ascii_uppercase, ascii_lowercase)


def _digest(expression: Column) -> Column:
    return unhex(sha2(expression, 256)).alias("digest")


def _hash_rules(rules: DataFrame) -> DataFrame:
    require_columns(rules, ("verdict", "host", "path"), "rules")
    rules = rules.select(
        "verdict", _lowercase_ascii(col("host")), coalesce("path", lit(""))
    )
    rule_text = concat("host", "path")
    precedence = struct(
        F.length(rule_text), F.length("host"), "verdict", rule_text.alias("rule")
    ).alias("precedence")
    return (
        rules.toDF("verdict", "host", "path")
        .distinct()
        .select("*", _digest(rule_text), precedence)
    )


def _collect_rule_shapes(rules: DataFrame) -> Row:
    """Validate the rules and collect their distinct host label counts, directory depths and other path lengths.

    Expanding URLs only to these sizes keeps the number of candidates small regardless of URL length.
    """
    valid_condition = f"verdict IN ('{ALLOW}', '{BLOCK}') AND host RLIKE '^[^/]+$' AND left(path, 1) IN ('', '/')"
    is_directory = col("path").endswith("/")
    shapes = rules.agg(
        collect_set(regexp_count("host", lit("[.]")) + 1).alias("labels"),
        collect_set(when(is_directory, regexp_count("path", lit("/")))).alias("depths"),
        collect_set(when(~is_directory, F.length("path"))).alias("lengths"),
        F.min(
            when(
                expr(f"({valid_condition}) IS NOT TRUE"),
                struct("verdict", "host", "path"),
            )
        ).alias("unsound"),
    ).first()
    if shapes.unsound:
        raise InvalidDataError(
            f"a rule needs a verdict, a host and a path from /, unlike {tuple(shapes.unsound)}"
        )
    return shapes


def _expand_match_candidates(urls: DataFrame, shapes: Row) -> DataFrame:
    """Explode each URL into one row per combination of host suffix (``suffix``) and path prefix (``start``)."""
    label_counts, depths, lengths = (
        lit(sorted(sizes)).cast("array<int>") for sizes in shapes[:3]
    )
    host = col("url.host")
    path = col("url.path")
    slash = lit("/")
    host_suffixes = transform(
        label_counts,
        lambda count: call_function("substring_index", host, lit("."), -count),
    )
    directories = transform(
        depths,
        lambda depth: concat(
            call_function("substring_index", path, slash, depth), slash
        ),
    )
    path_prefixes = array_union(
        F.filter(directories, lambda directory: path.startswith(directory)),
        transform(lengths, lambda length: left(path, length)),
    )
    return urls.withColumn("start", explode(path_prefixes)).withColumn(
        "suffix", explode(array_distinct(host_suffixes))
    )
