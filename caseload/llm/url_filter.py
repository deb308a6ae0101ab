"""URL filtering by explicit rules and host reputation, using only DataFrame operations.

Reputation is an empirical Bayes estimate. Labelled pages are counted per host, registered domain
and public suffix. Each level's bad-page rate is shrunk towards its parent's through a beta prior,
whose strength is estimated from the variance between the groups at that level. An unlabelled host
therefore falls back to its domain, and a domain to its suffix. A page is blocked when the lower
credible bound of its host's rate exceeds the threshold.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.llm.columns import let
from caseload.operators import skew
from caseload.sources import scratch

ALLOW, BLOCK = "allow", "block"

# Common second-level labels under country-code TLDs, as in com.sg and ac.uk.
REGISTRY_LABELS = (
    "ac",
    "co",
    "com",
    "edu",
    "go",
    "gob",
    "gov",
    "mil",
    "ne",
    "net",
    "or",
    "org",
)

_LEVELS = ("suffix", "domain", "site")
_WEAKEST_PRIOR = 1.0
_STRONGEST_PRIOR = 1000.0
_DEFAULT_PRIOR = 10.0


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class Policy:
    """Configuration that determines when a page is blocked.

    Attributes:
        rules: Take precedence over reputation. The longest match wins, and block wins ties.
        most_bad_rate: The maximum acceptable bad-page rate for a host.
        confidence: The posterior probability of exceeding `most_bad_rate` required to block.
        suffixes: A DataFrame of any size whose `suffix` column holds public suffix list entries,
            such as `github.io`, `*.ck` and `!www.ck`. If omitted, the suffix is the last label, or
            one of `REGISTRY_LABELS` followed by a country code.
    """

    rules: Sequence[Rule] = ()
    most_bad_rate: float = 0.4
    confidence: float = 0.95
    suffixes: DataFrame | None = None


def _parse_urls(pages: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select `extra_cols` plus the URL's `host`, `path` and `site` (the reputation key)."""
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    letters = "abcdefghijklmnopqrstuvwxyz"
    parsed = pages.select(
        *extra_cols,
        F.translate(host, letters.upper(), letters).alias("host"),
        path.alias("path"),
    )
    # Strip credentials, the port and a trailing dot so these variants map to the same site.
    site = F.regexp_replace(F.substring_index("host", "@", -1), r"\.?(:[0-9]*)?\z", "")
    return parsed.withColumn("site", site)


def _match_suffix_depths(sites: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Return each `site` that matches the suffix list, with its suffix's label count as `depth`."""
    lines = suffixes.select(F.lower(F.trim("suffix")).alias("line")).filter(
        "line NOT LIKE '//%'"
    )
    lines = scratch.materialize(lines.distinct(), "suffixes")
    max_depth = lines.agg(F.max(F.size(F.split("line", r"\.")))).first()[0] or 1
    label_count = "length(site) - length(replace(site, '.')) + 1"
    suffix, parent = (f"substring_index(site, '.', {n} - labels)" for n in (0, 1))
    candidates = sites.selectExpr(
        "site", f"explode(sequence(1, least({max_depth}, {label_count}))) AS labels"
    ).selectExpr(
        "*", f"explode(array({suffix}, '!' || {suffix}, '*.' || {parent})) AS line"
    )
    matches = skew.join(candidates, lines, ["line"], "semi", ["site"]).groupBy("site")
    exception_depth = F.max(F.when(F.col("line").startswith("!"), F.col("labels") - 1))
    return matches.agg(F.coalesce(exception_depth, F.max("labels")).alias("depth"))


def _with_domain_levels(sites: DataFrame, policy: Policy) -> DataFrame:
    """Add the registered `domain` and public `suffix` to a DataFrame that is unique on `site`."""
    if policy.suffixes is None:
        registry_pattern = rf"\A({'|'.join(REGISTRY_LABELS)})\.[a-z]{{2}}\z"
        is_under_registry = F.substring_index("site", ".", -2).rlike(registry_pattern)
        sites = sites.withColumn("depth", F.when(is_under_registry, 2))
    else:
        sites = sites.join(_match_suffix_depths(sites, policy.suffixes), "site", "left")
    depth = F.coalesce("depth", F.lit(1))
    is_ip_address = F.col("site").rlike(r"\A([0-9.]+|\[.*\])\z")

    def last_labels(num_labels: Column) -> Column:
        return F.when(is_ip_address, F.col("site")).otherwise(
            F.call_function("substring_index", "site", F.lit("."), -num_labels)
        )

    return sites.withColumns(
        {"domain": last_labels(depth + 1), "suffix": last_labels(depth)}
    ).drop("depth")


def _estimate_prior_strength(groups: DataFrame) -> float:
    """Estimate the beta prior's strength, in pages, by the method of moments around `prior` rates.

    With n pages and an intra-class correlation rho, a group's bad-page count has 1 + (n - 1) * rho
    times the binomial variance, and the prior's effective sample size is 1 / rho - 1 pages.
    """
    overdispersion = F.expr(
        "pow(bad - pages * prior, 2) / (pages * prior * (1 - prior)) - 1"
    )
    excess, dof = (
        groups.filter("pages > 1")
        .agg(F.sum(overdispersion), F.sum(F.col("pages") - 1))
        .first()
    )
    if not dof:
        return _DEFAULT_PRIOR
    strength = dof / excess - 1 if excess > 0 else _STRONGEST_PRIOR
    return min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR)


def reputation(outcomes: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Compute the beta posterior (`alpha`, `beta`) of the bad-page rate per `level` and `name`.

    `outcomes` has a `url` column and a `bad` label. Rows with a null in either, or without a host,
    are ignored, and duplicates are all counted. The `all` level always has one row, even for empty
    input. `strength` is the weight of the prior that a level passes to its child level.
    """
    labelled = _parse_urls(outcomes.filter(F.col("bad").isNotNull()), "bad").filter(
        "site != ''"
    )
    sites = labelled.groupBy("site").agg(
        F.count("*").alias("pages"),
        F.count_if(F.col("bad").cast("boolean")).alias("bad"),
    )
    sites = _with_domain_levels(sites, policy).withColumn("all", F.lit(""))
    sites, site_count = scratch.materialize_with_count(sites, "sites")
    count_aggs = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("pages", "bad")
    ]
    posteriors = sites.agg(*count_aggs).selectExpr(
        "'all' AS level",
        "'' AS name",
        "pages",
        "bad + 1D AS alpha",
        "pages - bad + 1D AS beta",
    )
    level_dfs = []
    for parent, level in zip(("all", *_LEVELS), _LEVELS):
        groups = sites.groupBy(
            F.col(parent).alias("parent"), F.col(level).alias("name")
        ).agg(*count_aggs)
        priors = posteriors.selectExpr(
            "name AS parent", "alpha / (alpha + beta) AS prior"
        )
        hot_keys = skew.detect_hot_keys(groups, ["parent"], site_count)
        groups = skew.join(groups, priors, ["parent"], "inner", ["name"], hot_keys)
        groups = scratch.materialize(groups, level)
        strength = _estimate_prior_strength(groups)
        level_dfs.append(posteriors.withColumn("strength", F.lit(strength)))
        posteriors = groups.selectExpr(
            f"'{level}' AS level",
            "name",
            "pages",
            f"bad + {strength}D * prior AS alpha",
            f"pages - bad + {strength}D * (1 - prior) AS beta",
        )
    for level_df in level_dfs:
        posteriors = posteriors.unionByName(level_df, allowMissingColumns=True)
    return scratch.materialize(posteriors, "reputation")


def _lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Approximate a beta variable's one-sided lower bound using the Wilson score interval."""
    z = NormalDist().inv_cdf(confidence)
    n = alpha + beta
    return (alpha + z * z / 2 - z * F.sqrt(alpha * beta / n + z * z / 4)) / (n + z * z)


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the `name` and `verdict` of the longest rule matching `host` and `path`, or null."""
    rules_by_host: dict[str, list[Column]] = {}
    for rule in rules:
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"the verdict of rule {rule.name} is neither {ALLOW} nor {BLOCK}"
            )
        fields = {"length": len(rule.name), "verdict": rule.verdict, "name": rule.name}
        entry = F.struct(
            *(F.lit(v).alias(k) for k, v in (fields | {"path": rule.path}).items())
        )
        rules_by_host.setdefault(rule.host.lower(), []).append(entry)
    if not rules_by_host:
        return F.lit(None).cast("struct<name: string, verdict: string>")
    rule_map = F.create_map(
        *(
            col
            for h, entries in rules_by_host.items()
            for col in (F.lit(h), F.array(*entries))
        )
    )
    max_depth = max(host.count(".") for host in rules_by_host) + 1
    suffixes = F.array(
        *(F.substring_index("host", ".", -n) for n in range(1, max_depth + 1))
    )
    host_rules = F.flatten(
        F.array_compact(F.transform(suffixes, lambda s: F.try_element_at(rule_map, s)))
    )
    return let(
        F.col("path"),
        lambda p: F.array_max(F.filter(host_rules, lambda r: p.startswith(r.path))),
    )


def classify_urls(
    pages: DataFrame, scores: DataFrame, policy: Policy = Policy(), key: str = "page_id"
) -> DataFrame:
    """Classify each row, returning `key`, `host`, `path`, the matching `rule` and the `verdict`.

    The host runs from the first `://` to `/`, `?` or `#`, with ASCII letters lowercased. The path
    runs from there to `?` or `#`. If no rule matches, the verdict comes from `scores`, the output
    of `reputation`. The result also includes the most specific `level` that has a score, the
    posterior `bad_rate` and its lower bound, `bad_rate_bound`.

    A null URL, or one without `://`, gets an empty host and path and the global reputation. Long
    URLs are not truncated. Duplicate rows are each classified, empty input returns no rows, and
    other columns are ignored.
    """
    parsed = _parse_urls(pages, F.col(key).alias("key"))
    sites = _with_domain_levels(parsed.select("site").distinct(), policy)
    sites, site_count = scratch.materialize_with_count(sites, "hosts")
    mean = F.col("alpha") / (F.col("alpha") + F.col("beta"))
    # An unlabelled site inherits the prior of its nearest ancestor that has a score.
    beta_params = F.struct(
        "level",
        F.coalesce(mean * F.col("strength"), "alpha").alias("alpha"),
        F.coalesce((1 - mean) * F.col("strength"), "beta").alias("beta"),
    )
    site_scores = sites
    for level in _LEVELS:
        lookup = scores.filter(F.col("level") == level).select(
            F.col("name").alias(level), beta_params.alias(f"of_{level}")
        )
        site_scores = skew.join(
            site_scores,
            lookup,
            [level],
            "left",
            ["site"],
            skew.detect_hot_keys(sites, [level], site_count),
        )
    global_prior = scores.filter("level = 'all'").select(beta_params).scalar()
    nearest = F.coalesce(*(f"of_{level}" for level in reversed(_LEVELS)), global_prior)
    site_scores = site_scores.select("site", nearest.alias("nearest")).select(
        "site", "nearest.*"
    )
    site_scores = scratch.materialize(site_scores, "standing")

    scored = skew.join(
        parsed, site_scores, ["site"], "inner", ["key", "path"]
    ).withColumns(
        {
            "fit": _longest_matching_rule(policy.rules),
            "bad_rate_bound": _lower_bound(
                F.col("alpha"), F.col("beta"), policy.confidence
            ),
        }
    )
    reputation_verdict = F.when(
        F.col("bad_rate_bound") > policy.most_bad_rate, BLOCK
    ).otherwise(ALLOW)
    return scored.select(
        F.col("key").alias(key),
        "host",
        "path",
        F.col("fit.name").alias("rule"),
        F.coalesce("fit.verdict", reputation_verdict).alias("verdict"),
        "level",
        mean.alias("bad_rate"),
        "bad_rate_bound",
    )
