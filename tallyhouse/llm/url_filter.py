"""Filtering pages by URL: explicit rules first, then the reputation of the host.

A host's rate of bad pages has a beta prior around that of its registered domain, the domain's
around that of its suffix, and the suffix's around that of all pages. How firmly each level clings
to the one above is estimated from the labelled pages themselves, which makes it empirical Bayes.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.bounds import lower_bound
from tallyhouse.operators.columns import make_temp_column_names
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize

Rules = Mapping[str, Literal["allow", "block"]]

# Common public suffixes with more than one label. Any single label is a suffix too.
SHARED_SUFFIXES = (
    *("ac.jp", "ac.uk", "co.id", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za"),
    *("com.ar", "com.au", "com.br", "com.cn", "com.mx", "com.tr", "com.tw", "gov.uk"),
    *("ne.jp", "net.au", "or.jp", "org.au", "org.uk", "blogspot.com", "github.io"),
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_IP_ADDRESS_PATTERN = r"^([0-9.]+|\[.*\])\z"


@dataclass(frozen=True)
class ReputationModel:
    """A host is blocked if, with this ``confidence``, over ``max_bad_rate`` of its pages are bad.

    ``strongest_priors`` are the pages that the prior of a host, a domain and a suffix may count as
    at most. So a lone bad host among thousands of alike ones is still found, and one domain can't
    speak for the unrelated ones under its suffix.
    """

    max_bad_rate: float = 0.5
    confidence: float = 0.95
    strongest_priors: tuple[float, float, float] = (50.0, 10.0, 10.0)
    suffixes: Collection[str] = SHARED_SUFFIXES


def url_host() -> Column:
    """What follows the first ``://`` of ``url`` up to ``/``, ``?`` or ``#``, A to Z lowered."""
    host = F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path() -> Column:
    """What follows the host of ``url`` up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, 2)


def compute_host_reputation(
    outcomes: DataFrame, model: ReputationModel = ReputationModel()
) -> DataFrame:
    """A stored row per ``site`` of pages with a ``url`` and a boolean ``bad``, null if unknown.

    A site is a host without user, port and final dot. Its row has ``domain``, ``suffix``, the
    ``labelled`` and the ``bad`` pages, the posterior mean ``bad_rate`` and its ``lower_bound``.
    A site without labels inherits from its domain. An IP address is its own domain.
    """
    counted = outcomes.groupBy(_site(url_host()).alias("site")).agg(
        F.count_if("bad").alias("bad"), F.count("bad").alias("labelled")
    )
    sites = counted.withColumns(_domain_hierarchy(F.col("site"), model.suffixes))
    levels = ["site", "domain", "suffix", "web"]
    bound = lower_bound(F.col("alpha"), F.col("mass"), model.confidence)
    return _compute_posteriors(sites, levels, model.strongest_priors).select(
        *levels[:-1],
        "labelled",
        "bad",
        F.round(F.col("alpha") / F.col("mass"), 6).alias("bad_rate"),
        F.round(bound, 6).alias("lower_bound"),
    )


def evaluate_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Rules,
    model: ReputationModel = ReputationModel(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and ``lower_bound`` to pages.

    A rule such as ``example.org/ads/`` fits that host and its subdomains if the path starts as it
    does. The longest fitting rule gives the verdict, a block winning a tie. Without one the host's
    reputation does, learnt from ``outcomes`` as in :func:`host_reputation`.

    A null URL, or one without ``://``, has an empty host and path and is judged as that host.
    Without any label only rules block. Every row gives one row, whatever its id, and repeated
    outcomes count each time. Other columns pass through, but for those named like the new ones,
    which are replaced.
    """
    unlabelled = pages.select("url", F.lit(None).cast("boolean").alias("bad"))
    sites = compute_host_reputation(
        outcomes.select("url", "bad").unionByName(unlabelled), model
    )
    site, standing = make_temp_column_names(pages, "_site", "_standing")
    sites = sites.select("site", F.struct("bad_rate", "lower_bound")).toDF(
        site, standing
    )
    parsed = pages.withColumns({"host": url_host(), "path": url_path()})
    rated = lookup_join(parsed.withColumn(site, _site(F.col("host"))), sites, site)
    rule = _longest_matching_rule(rules)
    is_bad = F.col(standing)["lower_bound"] > model.max_bad_rate
    judged = {
        "rule": rule["rule"],
        "verdict": F.coalesce(
            rule["verdict"], F.when(is_bad, "block").otherwise("allow")
        ),
        "bad_rate": F.col(standing)["bad_rate"],
        "lower_bound": F.col(standing)["lower_bound"],
    }
    return rated.withColumns(judged).drop(site, standing)


def _longest_matching_rule(rules: Rules) -> Column:
    match = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda rule: (-len(rule), rules[rule] != "block", rule)
    ):
        host, slash, path = rule.partition("/")
        fits_host = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        found = F.struct(F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict"))
        match = match.when(fits_host & F.col("path").startswith(slash + path), found)
    return match


def _site(host: Column) -> Column:
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")


def _domain_hierarchy(site: Column, suffixes: Collection[str]) -> dict[str, Column]:
    depth = F.lit(1)
    for labels in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        is_listed = F.substring_index(site, ".", -labels).isin(
            [suffix for suffix in suffixes if suffix.count(".") + 1 == labels]
        )
        depth = F.when(is_listed, labels).otherwise(depth)

    def last(labels: Column) -> Column:
        return F.call_function("substring_index", site, F.lit("."), -labels)

    return {
        "domain": F.when(site.rlike(_IP_ADDRESS_PATTERN), site).otherwise(
            last(depth + 1)
        ),
        "suffix": F.when(site.rlike(_IP_ADDRESS_PATTERN), "").otherwise(last(depth)),
        "web": F.lit(0),
    }


def _compute_posteriors(
    nodes: DataFrame, levels: Sequence[str], strongest: Sequence[float]
) -> DataFrame:
    """Store the first level's nodes with their posterior, Beta(``alpha``, ``mass - alpha``).

    A node tells its parent its counts discounted by their design effect, so that one huge host
    doesn't speak for its domain. Its prior leaves that message out, so no page counts twice, and
    is the weaker the less is known of the parent itself.
    """
    bad, labelled = F.col("bad"), F.col("labelled")
    _, *above = levels
    if not above:
        return materialize(
            nodes.withColumns({"alpha": bad + 0.5, "mass": labelled + 1.0})
        )
    nodes = materialize(nodes)
    strength = _estimate_prior_strength(nodes, above[0], strongest[0])
    discount = (strength + 1) / (strength + labelled)
    told = nodes.groupBy(*above).agg(
        F.sum(bad * discount).alias("bad"), F.sum(labelled * discount).alias("labelled")
    )
    parents = _compute_posteriors(told, above, strongest[1:]).select(
        above[0], "alpha", "mass"
    )
    others = F.col("mass") - labelled * discount
    prior_rate = (F.col("alpha") - bad * discount) / others
    prior_mass = strength * others / (strength + others + 1)
    updated = {"alpha": prior_mass * prior_rate + bad, "mass": prior_mass + labelled}
    return materialize(lookup_join(nodes, parents, above[0]).withColumns(updated))


def _estimate_prior_strength(nodes: DataFrame, parent: str, strongest: float) -> float:
    """The beta-binomial's alpha plus beta, by moments: how much more siblings differ than chance.

    This is the analysis-of-variance estimator of the correlation within a node.
    """
    siblings = nodes.filter("labelled > 0").groupBy(parent)
    between, within, spare_nodes, spare_pages, size = (
        siblings.agg(
            F.expr(
                "sum(pow(bad, 2) / labelled) - pow(sum(bad), 2) / sum(labelled) AS between"
            ),
            F.expr("sum(bad - pow(bad, 2) / labelled) AS within"),
            F.expr("count(*) - 1 AS spare_nodes"),
            F.expr("sum(labelled - 1) AS spare_pages"),
            F.expr("sum(labelled) - sum(pow(labelled, 2)) / sum(labelled) AS size"),
        )
        .drop(parent)
        .groupBy()
        .sum()
        .first()
    )
    if not spare_nodes or spare_pages <= 0:
        return strongest
    chance = within / spare_pages
    excess = between - spare_nodes * chance
    return min(max(size * chance / excess, 1.0), strongest) if excess > 0 else strongest
