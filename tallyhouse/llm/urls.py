"""URL allow and block rules that propagate to aliases, using only built-in Spark functions.

Two URLs are aliases if a chain of redirects and canonical links connects them, in either direction.
Without propagation, a blocked page could still pass the filter under another URL.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import (
    ColumnOrName,
    column,
    let,
    literal_array,
    make_struct,
)
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.frames import Workspace, join_lookup, materialize

ALLOW, BLOCK = "allow", "block"

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_PATH_QUERY = r"://([^/?#]*+)([^?#]*+)(\?[^#]*+)?"
# Also match comments and scripts, so that tags inside them are skipped.
_LINK_AND_META_TAGS = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)


def host_of(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host, or an empty string if there is none.

    The host runs from the first `://` to the next `/`, `?` or `#`.
    """
    return _ascii_lower(_extract_url_part(url, 1))


def path_of(url: ColumnOrName) -> Column:
    """Extract the path up to `?` or `#`, or an empty string if the URL is null or has no `://`."""
    return _extract_url_part(url, 2)


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for `judge_urls` from a small list of (action, host, path) tuples."""
    rows = [dict(zip(("action", "host", "path"), rule, strict=True)) for rule in rules]
    literal = literal_array(rows, "struct<action: string, host: string, path: string>")
    return spark.range(0, 1, 1, 1).select(F.inline(literal))


def extract_aliases(
    pages: DataFrame, url: str = "url", html: str = "html"
) -> DataFrame:
    """Extract a `source` and an absolute `target` URL for each canonical link and meta refresh."""
    tags = F.regexp_extract_all(column(html), F.lit(_LINK_AND_META_TAGS), 1)
    tag = F.col("tag")
    is_canonical = tag.rlike("(?i)^link") & _extract_attribute(tag, "rel").rlike(
        r"(?i)\bcanonical\b"
    )
    is_refresh = tag.rlike("(?i)^meta") & _extract_attribute(tag, "http-equiv").rlike(
        "(?i)^refresh$"
    )
    refresh_url = F.regexp_extract(
        _extract_attribute(tag, "content"), r"""(?i)url\s*=\s*['"]?([^'"]*)""", 1
    )
    reference = F.when(is_canonical, _extract_attribute(tag, "href")).when(
        is_refresh, refresh_url
    )
    return (
        pages.select(
            column(url).alias("source"),
            F.explode(F.array_remove(tags, "")).alias("tag"),
        )
        .select(
            "source",
            F.trim(F.replace(reference, F.lit("&amp;"), F.lit("&"))).alias("target"),
        )
        .filter(F.col("target") != "")
        .withColumn(
            "target", let(F.col("target"), lambda target: _resolved("source", target))
        )
    )


def judge_urls(
    pages: DataFrame, rules: DataFrame, aliases: DataFrame, url: str = "url"
) -> DataFrame:
    """Add `host`, `path`, `rule`, `alias_rule` and `verdict` columns to every row of `pages`.

    `rules` has the columns `action`, `host` and `path`, and may be of any size. A rule matches its
    host and all subdomains if the URL's path starts with the rule's path. The longest match takes
    precedence, and ties go to allow rules. `aliases` has a `source` and a `target` URL in each row,
    such as the output of `extract_aliases` combined with a crawler's redirects.

    A direct match always determines the verdict. Without one, a URL inherits the verdict of
    `alias_rule`, a rule matching any of its aliases, where allow rules take precedence over all
    block rules. Unmatched URLs are allowed. Aliases need not appear in `pages`, and are matched
    ignoring scheme and fragment.

    A URL that is null or has no host matches no rule and has no aliases. Duplicate rows are
    preserved, and existing columns with the output names are overwritten. Empty input returns an
    empty result.
    """
    page_url = F.coalesce(column(url), F.lit(""))
    with Workspace() as workspace:
        rules = workspace.store(_validate_rules(rules))
        components = connected_components(
            aliases.select(_url_key("source"), _url_key("target"))
        )
        urls = workspace.store(pages.select(page_url.alias("url")).distinct())
        keyed_urls = urls.withColumn("node", _url_key("url"))
        nodes = keyed_urls.select("node").union(components.select("node"))
        # URLs compress so well that Spark would underestimate this table's size and broadcast it.
        direct_matches = workspace.store(_match_longest_rules(nodes, rules)).hint(
            "merge"
        )
        precedence = F.struct("own.allows", "own.length", "own.rule")
        component_rules = components.join(direct_matches, "node").groupBy("component")
        component_rules = workspace.store(
            component_rules.agg(F.max(precedence).alias("shared"))
        )
        inherited_rules = components.join(component_rules, "component")
        is_allowed = F.coalesce("own.allows", "shared.allows", F.lit(True))
        verdicts = (
            keyed_urls.withColumn("node", F.coalesce("node", "url"))
            .join(direct_matches, "node", "left")
            .join(inherited_rules, "node", "left")
            .select(
                "url",
                host_of("url").alias("host"),
                path_of("url").alias("path"),
                F.col("own.rule").alias("rule"),
                F.when(F.col("own").isNull(), F.col("shared.rule")).alias("alias_rule"),
                F.when(is_allowed, ALLOW).otherwise(BLOCK).alias("verdict"),
            )
        )
        return join_lookup(
            pages, page_url, materialize(verdicts, "url-verdicts"), "url"
        )


def _validate_rules(rules: DataFrame) -> DataFrame:
    """Normalise and deduplicate the rules that have a host. An unknown action raises an error."""
    action = F.col("action")
    error_message = F.format_string("A rule must allow or block, not %s.", action)
    allows = F.when(action.isin(ALLOW, BLOCK), action == ALLOW).otherwise(
        F.raise_error(error_message)
    )
    return (
        rules.filter(F.col("host") != "")
        .select(
            allows.alias("allows"),
            _ascii_lower(F.col("host")).alias("domain"),
            F.coalesce("path", F.lit("")).alias("prefix"),
        )
        .distinct()
    )


def _match_longest_rules(nodes: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each node's longest matching rule as `own`, omitting unmatched nodes."""
    max_depth = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1

    def get_domain_suffixes(labels: Column) -> Column:
        depths = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max_depth)))
        return F.transform(
            depths, lambda depth: F.array_join(F.slice(labels, -depth, depth), ".")
        )

    node_domains = nodes.select(
        "node",
        path_of("node").alias("path"),
        F.explode(let(F.split(host_of("node"), r"\."), get_domain_suffixes)).alias(
            "domain"
        ),
    )
    rule = F.concat("domain", "prefix")
    precedence = make_struct(length=F.length(rule), allows=F.col("allows"), rule=rule)
    matches = node_domains.join(rules, "domain").filter(F.startswith("path", "prefix"))
    return matches.groupBy("node").agg(F.max(precedence).alias("own"))


def _url_key(url: ColumnOrName) -> Column:
    """Build a join key: the URL from `://` onward, without the fragment. Null if it has no host."""
    host = host_of(url)
    return F.when(
        host != "",
        F.concat(F.lit("://"), host, path_of(url), _extract_url_part(url, 3)),
    )


def _extract_url_part(url: ColumnOrName, group: int) -> Column:
    return F.regexp_extract(F.coalesce(column(url), F.lit("")), _HOST_PATH_QUERY, group)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _CAPITALS, _CAPITALS.lower())


def _extract_attribute(tag: Column, name: str) -> Column:
    value = F.regexp_extract(
        tag, rf"""(?i)\s{name}\s*=\s*("[^"]*+"|'[^']*+'|[^\s"']++)""", 1
    )
    return F.regexp_replace(value, r"""\A["']|["']\z""", "")


def _resolved(base_col: str, reference: Column) -> Column:
    """Resolve a reference to an absolute URL against the base URL in `base_col`."""
    scheme = F.substring_index(base_col, "://", 1)
    reference_path = F.regexp_extract(reference, r"\A[^?#]*+", 0)
    base_dir = F.regexp_extract(path_of(base_col), r"(?s)\A/(.*/)?", 1)
    path = (
        F.when(
            reference.startswith("#"),
            F.concat(path_of(base_col), _extract_url_part(base_col, 3)),
        )
        .when(reference_path == "", path_of(base_col))
        .when(
            reference_path.startswith("/"),
            _remove_dot_segments(F.substr(reference_path, F.lit(2))),
        )
        .otherwise(_remove_dot_segments(F.concat(base_dir, reference_path)))
    )
    query_and_fragment = F.substr(reference, F.length(reference_path) + 1)
    return (
        F.when(reference.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*+:"), reference)
        .when(reference.startswith("//"), F.concat(scheme, F.lit(":"), reference))
        .otherwise(
            F.concat(scheme, F.lit("://"), host_of(base_col), path, query_and_fragment)
        )
    )


def _remove_dot_segments(relative_path: Column) -> Column:
    """Resolve `.` and `..` segments in a path relative to the root and return the absolute path."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        child = F.concat(acc, F.array(segment))
        return (
            F.when(segment == "..", parent).when(segment == ".", acc).otherwise(child)
        )

    segments = F.split(
        F.regexp_replace(relative_path, r"(\A|/)(\.\.?)\z", "$1$2/"), "/"
    )
    resolved_segments = F.aggregate(
        segments, F.array().cast("array<string>"), apply_segment
    )
    return F.concat(F.lit("/"), F.array_join(resolved_segments, "/"))
