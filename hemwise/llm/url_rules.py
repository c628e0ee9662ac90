"""URL filtering for rule sets of any size, using only built-in Spark functions.

Each rule is a regular expression plus the alphanumeric tokens that any matching URL must contain.
A rule is indexed by its least frequent token across the URLs. Joining a URL's tokens to this index
yields a few candidate rules, and only their expressions are evaluated.
"""

from string import ascii_lowercase, ascii_uppercase
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemwise.operators.joins import join_panel, lookup
from hemwise.operators.ranking import first_row_per_group
from hemwise.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
PREFIX, PATTERN = "prefix", "pattern"

# Patterns for sites whose pages are mostly advertising: gambling, pills and pornography.
SPAM_PATTERNS = (
    "^bets^",
    "^betting^",
    "^casino^",
    "^jackpot^",
    "^poker^",
    "^slots^",
    "^cheap^*^meds^",
    "^cialis^",
    "^pills^",
    "^viagra^",
    "^porn^",
    "^xxx^",
)

# Capture groups: host, path, and the remainder (query and fragment).
_URL_PATTERN = r"(?s)://([^/?#]*+)([^?#]*+)(.*)"
_HOST_OR_SUBDOMAIN = r"\A(?:[^/?#]*\.)?"
_TOKEN_BOUNDARY = r"(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"
# Sentinel token added to every URL. Rules without any tokens are indexed under it.
_ANY_URL = ""
_RULE_COLUMNS = ("rule_kind", "rule", "action", "regex")


def compile_prefix_rules(rules: DataFrame) -> DataFrame:
    """Compile rows of ``host``, ``path`` and ``action``. A null path is treated as empty.

    A prefix rule matches its host and all subdomains if the URL's path starts with the rule's path.
    """
    host = _lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    regex = F.concat(
        F.lit(_HOST_OR_SUBDOMAIN),
        _escape_regex(host),
        F.lit("(?![^/?#])"),
        _escape_regex(path),
    )
    literal = F.concat(F.lit("."), host, F.lit("/"), path)
    return _compile_rules(rules, PREFIX, F.concat(host, path), regex, literal)


def compile_pattern_rules(rules: DataFrame) -> DataFrame:
    """Compile rows of ``pattern`` and ``action``. A pattern may match anywhere after ``://``.

    ``*`` matches any text and ``^`` matches a token boundary. A leading ``||`` anchors the pattern
    to the start of the host or one of its labels, and a trailing ``|`` to the end of the URL. All
    other characters match literally, ignoring ASCII case.
    """
    pattern = F.col("pattern")
    body = _escape_regex(F.regexp_replace(pattern, r"\A\|\||\|\z", ""), spared="*^")
    for metachar, replacement in (("^", _TOKEN_BOUNDARY), ("*", ".*")):
        body = F.replace(body, F.lit(metachar), F.lit(replacement))
    start = F.when(pattern.startswith("||"), _HOST_OR_SUBDOMAIN).otherwise("")
    end = F.when(pattern.endswith("|"), r"\z").otherwise("")
    return _compile_rules(
        rules, PATTERN, pattern, F.concat(F.lit("(?is)"), start, body, end), pattern
    )


def judge_urls(
    rows: DataFrame, rules: DataFrame, *, url: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, the best-matching ``rule``, its ``rule_kind``, and the ``verdict``.

    ``rules`` is a union of compiled rules. Prefix rules take precedence over patterns, then longer
    rules over shorter ones. Ties prefer ``block``, then the rule that sorts last. If no rule
    matches, the rule is null and the verdict is ``default``.

    All rows are kept, including duplicates, and existing columns with these names are replaced. A
    URL that is null or lacks ``://`` has an empty host and path, and matches no rule. Rules without
    a host, pattern or action are ignored.
    """
    host, path, rest = (
        F.ifnull(F.regexp_extract(url, _URL_PATTERN, n), F.lit("")) for n in (1, 2, 3)
    )
    address = F.concat(_lower(host), path, rest)
    join_key = f"_{uuid4().hex}"
    tokens = _tokenize_urls(rows.select(address.alias("address")))
    matches = join_panel(tokens, build_rule_index(rules, tokens), ["token"]).where(
        F.regexp_like("address", "regex")
    )
    precedence = F.struct(
        F.col("rule_kind") == PREFIX, F.length("rule"), "action", *_RULE_COLUMNS[:2]
    )
    best_matches = matches.groupBy(F.col("address").alias(join_key)).agg(
        F.max(precedence).alias(f"{join_key}_")
    )
    best_match = F.col(f"{join_key}_")
    output_columns = {
        "host": _lower(host),
        "path": path,
        "rule": best_match["rule"],
        "rule_kind": best_match["rule_kind"],
        "verdict": F.coalesce(best_match["action"], F.lit(default)),
    }
    joined = lookup(
        rows.withColumn(join_key, address), best_matches, [join_key], "left"
    )
    return joined.withColumns(output_columns).drop(*best_matches.columns)


def build_rule_index(rules: DataFrame, tokens: DataFrame) -> DataFrame:
    """Index each distinct rule by its least frequent ``token``, as counted in ``tokens``."""
    rule_tokens = rules.select(
        *_RULE_COLUMNS, F.explode_outer("tokens").alias("token")
    ).fillna(_ANY_URL)
    distinct_tokens = rule_tokens.select("token").distinct()
    counts = join_panel(tokens, distinct_tokens, ["token"]).groupBy("token").count()
    rarest_first = [F.col("count").asc_nulls_first(), F.length("token").desc(), "token"]
    rule_index = first_row_per_group(
        lookup(rule_tokens, counts, ["token"], "left"), _RULE_COLUMNS, rarest_first
    )
    return materialize(rule_index.drop("count"))


def _tokenize_urls(addresses: DataFrame) -> DataFrame:
    url_tokens = F.regexp_extract_all(_lower(F.col("address")), F.lit("[a-z0-9]+"), 0)
    token = F.explode(F.array_union(url_tokens, F.array(F.lit(_ANY_URL))))
    return addresses.where(F.col("address") != "").withColumn("token", token)


def _compile_rules(
    rules: DataFrame, kind: str, name: Column, regex: Column, literal: Column
) -> DataFrame:
    """Build rule rows, skipping partial tokens: those at an end of ``literal`` or next to ``*``."""
    whole_token = F.lit("(?<=[^a-z0-9*])[a-z0-9]++(?=[^*])")
    action = F.col("action")
    action_error = F.raise_error(
        F.concat(F.lit("An action must be allow or block, not "), action)
    )
    return rules.where(name.isNotNull() & action.isNotNull()).select(
        F.lit(kind).alias("rule_kind"),
        name.alias("rule"),
        F.when(~action.isin(ALLOW, BLOCK), action_error)
        .otherwise(action)
        .alias("action"),
        regex.alias("regex"),
        F.regexp_extract_all(_lower(literal), whole_token, 0).alias("tokens"),
    )


def _lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _escape_regex(text: Column, spared: str = "") -> Column:
    """Escape the text for literal regex matching, except for the characters in ``spared``."""
    return F.regexp_replace(text, rf"[\p{{Punct}}&&[^_{spared}]]", r"\\$0")
