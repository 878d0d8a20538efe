"""Allow or block URLs using a large rule set, testing each URL against only a few candidate rules.

Patterns are matched against the address: the lowercased host followed by the path and the query.

    *     any sequence of characters
    ^     a non-alphanumeric character, or the start or end of the address
    ||    at the start of a pattern: the start of the host or of one of its parent domains
    |     at the start or end of a pattern: anchors it to that end of the address

A token is a maximal run of ASCII letters and digits. Each rule is indexed by whichever of its tokens is
rarest among the URLs. URLs are joined to this inverted index by token, and only the resulting candidates'
regular expressions are evaluated. Rules are held in a DataFrame, so they can number in the millions.
"""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.plans.joins import skew_join
from kindred.plans.scratch import materialize

RULE_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "pattern": pa.string(),
        "action": pa.string(),
        "priority": pa.int32(),
    }
)

UPPER_CASE_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Captures the host, path and query after the first "://".
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"

TOKEN_PATTERN = "[A-Za-z0-9]+"

# A pattern token is guaranteed to be a token of every matching address only if no wildcard can extend it.
WHOLE_TOKEN_PATTERN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?!\*)"

# Catch-all token added to every address. Rules with no token of their own are indexed under it.
ANY_TOKEN = ""

Rule = tuple[str | None, str, str, int]


def site_rule(action: str, host: str, path: str = "/", priority: int = 0) -> Rule:
    """Build a rule that matches URLs on `host` or its subdomains whose path starts with `path`."""
    if not path.startswith("/") or set(host + path) & set("*^|?#"):
        raise ValueError(f"{host}{path} is not a plain host and path")
    return f"{host.lower()}{path}", f"||{host.lower()}{path}", action, priority


def build_rule_table(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Build a DataFrame of rules with `name`, `pattern`, `action` ('allow' or 'block') and `priority`."""
    records = [dict(zip(RULE_SCHEMA.names, rule)) for rule in rules]
    return spark.createDataFrame(pa.Table.from_pylist(records, RULE_SCHEMA))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return each `page_id` with the `host` and `path` of its `url`, the matched `rule` and `pattern`, and a `verdict`.

    Among matching rules, the highest priority takes precedence, then the longest pattern, then 'allow'. If no
    rule matches, the verdict is `default`. A null URL, or one without '://', has an empty host and path.
    Every row is evaluated on its untruncated URL, including duplicates and rows with a null id. Rules with no
    pattern or an unknown action are ignored, and a null priority is treated as 0. Other columns are not read,
    and empty input produces no rows.
    """
    host, path, query = (
        F.regexp_extract(F.nvl(F.col("url"), F.lit("")), URL_PARTS_PATTERN, group)
        for group in (1, 2, 3)
    )
    host = F.translate(host, UPPER_CASE_LETTERS, UPPER_CASE_LETTERS.lower())
    parsed = pages.select(
        "page_id", host.alias("host"), path.alias("path"), query.alias("query")
    )
    parsed = materialize(parsed).selectExpr(
        "page_id", "host", "path", "concat(host, path, query) AS address"
    )

    tokens = F.array_append(
        F.array_distinct(F.regexp_extract_all("address", F.lit(TOKEN_PATTERN), 0)),
        ANY_TOKEN,
    )
    postings = (
        parsed.select("address")
        .distinct()
        .select("address", F.explode(tokens).alias("token"))
    )
    best_matches = (
        skew_join(postings, build_rule_index(rules, postings), "token")
        .filter("regexp_like(address, regex)")
        .groupBy("address")
        .agg(F.expr("max(rule) AS winner"))
    )
    return skew_join(parsed, best_matches, "address", "left").select(
        "page_id",
        "host",
        "path",
        F.col("winner.name").alias("rule"),
        F.coalesce("winner.action", F.lit(default)).alias("verdict"),
        F.col("winner.pattern").alias("pattern"),
    )


def build_rule_index(rules: DataFrame, postings: DataFrame) -> DataFrame:
    """Index each `rule` and its `regex` by the rule's least frequent `token` in `postings`.

    Rules with a token that appears in no address are dropped. The index is materialized so that Spark
    knows its size and broadcasts it only if it is small.
    """
    pattern = F.col("pattern")
    # Structs compare field by field, so the field order defines rule precedence.
    rule = F.struct(
        F.expr("nvl(priority, 0) AS priority"),
        F.length(_strip_anchors(pattern)).alias("length"),
        F.expr("action = 'allow' AS allows"),
        "pattern",
        "name",
        "action",
    )
    rule_tokens = rules.filter("pattern != '' AND action IN ('allow', 'block')").select(
        rule.alias("rule"),
        _pattern_to_regex(pattern).alias("regex"),
        F.explode(_extract_pattern_tokens(pattern)).alias("token"),
    )
    rule_tokens = materialize(rule_tokens)
    token_counts = (
        skew_join(postings, rule_tokens.select("token"), "token", "left_semi")
        .groupBy("token")
        .count()
    )
    rarest_tokens = (
        skew_join(rule_tokens, token_counts, "token", "left")
        .groupBy("rule", "regex")
        .agg(F.expr("min(struct(nvl(count, 0) AS count, token)) AS rarest"))
    )
    return materialize(
        rarest_tokens.filter("rarest.count > 0").select("rarest.token", "regex", "rule")
    )


def _strip_anchors(pattern: Column) -> Column:
    return F.regexp_replace(pattern, r"\A\|\|?|\|\z", "")


def _pattern_to_regex(pattern: Column) -> Column:
    escaped = F.regexp_replace(_strip_anchors(pattern), r"[\p{Punct}&&[^*^]]", r"\\$0")
    with_wildcards = F.regexp_replace(escaped, r"\*+", ".*")
    body = F.replace(with_wildcards, F.lit("^"), F.lit(r"(?:[^A-Za-z0-9]|\A|\z)"))
    prefix = (
        F.when(pattern.startswith("||"), r"\A(?:[^/?]*\.)?")
        .when(pattern.startswith("|"), r"\A")
        .otherwise("")
    )
    return F.concat(
        F.lit("(?s)"), prefix, body, F.when(pattern.endswith("|"), r"\z").otherwise("")
    )


def _extract_pattern_tokens(pattern: Column) -> Column:
    tokens = F.array_distinct(
        F.regexp_extract_all(
            F.concat(F.lit("*"), pattern, F.lit("*")), F.lit(WHOLE_TOKEN_PATTERN), 0
        )
    )
    return F.when(F.size(tokens) > 0, tokens).otherwise(F.array(F.lit(ANY_TOKEN)))
