"""URL filtering based on allow/block rules and empirical Bayes host reputation.

A host's bad-page rate has a beta prior centred on the estimate for its registered domain. Domains are likewise shrunk
towards their public suffix, and suffixes towards the global rate. Each level's shrinkage is estimated from the variance
between its members. The prior dominates for hosts with few labels, and the observed rate for hosts with many.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    exp,
    explode,
    get,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    sort_array,
    sqrt,
    struct,
    substring_index,
    translate,
    when,
)

from reelwise.llm.corpus import configure, unwrap_keyed_rows
from reelwise.operators.frames import as_skew_join_lookup
from reelwise.scratch import store, store_with_metrics

ALLOW, BLOCK = "allow", "block"

# Common multi-label public suffixes. All other hosts use their last label as the suffix.
PUBLIC_SUFFIXES = (
    "ac.uk",
    "blogspot.com",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "edu.au",
    "github.io",
    "gov.uk",
    "ne.jp",
    "net.au",
    "org.uk",
)

_LEVELS = ("world", "suffix", "domain", "host")
_WEAKEST_PRIOR = 2.0
_DEFAULT_PRIOR = 20.0
_STRONGEST_PRIOR = 200.0


class UrlRule(NamedTuple):
    """A ``verdict`` for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


@dataclass(frozen=True)
class BlockingPolicy:
    """Policy that blocks a host if its bad-page rate exceeds ``max_bad_rate`` with probability ``confidence``."""

    max_bad_rate: float = 0.5
    confidence: float = 0.95
    public_suffixes: Sequence[str] = PUBLIC_SUFFIXES


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and ``/``, ``?`` or ``#``; empty if there is none."""
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, ascii_uppercase, ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def _with_domain_and_suffix(
    hosts: DataFrame, public_suffixes: Sequence[str]
) -> DataFrame:
    """Add each host's registered domain and public suffix, ignoring userinfo, port and any trailing dot."""
    name = regexp_replace(substring_index("host", "@", -1), r"\.?(:\d*)?\z", "")
    n_labels = lit(1)
    for depth in sorted({suffix.count(".") + 1 for suffix in public_suffixes}):
        suffixes_at_depth = [
            suffix for suffix in public_suffixes if suffix.count(".") + 1 == depth
        ]
        n_labels = when(
            substring_index(name, ".", -depth).isin(suffixes_at_depth), depth
        ).otherwise(n_labels)
    is_ip_address = name.rlike(r"\A([\d.]+|\[.*\])\z")
    domain, suffix = (
        call_function("substring_index", name, lit("."), -n_labels - offset)
        for offset in (1, 0)
    )
    ancestors = {
        "domain": when(is_ip_address, name).otherwise(domain),
        "suffix": when(is_ip_address, "").otherwise(suffix),
    }
    return hosts.withColumns({**ancestors, "world": lit("")})


def _prior_strength(counts: DataFrame, parent_col: str) -> float:
    """Estimate the strength of the parent prior, as a pseudo-count of pages, by the beta-binomial method of moments.

    The variance of the child rates around their parent's rate, minus the expected sampling variance, gives the
    intraclass correlation between pages of the same child. The strength is its reciprocal minus 1.
    """
    n = col("n").cast("double")
    bad = col("bad").cast("double")
    rate = F.sum(bad) / F.sum(n)
    variance = rate * (1 - rate)
    dof = count("*") - 1
    by_parent = counts.filter(n > 0).groupBy(parent_col)
    by_parent = by_parent.agg(
        (F.sum(bad * bad / n) - F.sum(bad) * rate - variance * dof).alias("excess"),
        (variance * (F.sum(n) - F.sum(n * n) / F.sum(n) - dof)).alias("room"),
    )
    excess_variance, max_excess = by_parent.agg(F.sum("excess"), F.sum("room")).first()
    if (max_excess or 0) < 1:
        return _DEFAULT_PRIOR
    return round(
        min(
            max(max_excess / max(excess_variance, 1e-9) - 1, _WEAKEST_PRIOR),
            _STRONGEST_PRIOR,
        ),
        6,
    )


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Approximate the ``1 - confidence`` quantile of a beta distribution (Abramowitz and Stegun, 26.5.22).

    The approximation requires parameters of at least 1, so smaller values are clamped to 1.
    """
    z = NormalDist().inv_cdf(confidence)
    skew = (z * z - 3) / 6
    alpha = greatest(alpha, lit(1.0))
    beta = greatest(beta, lit(1.0))
    alpha_term = 1 / (2 * alpha - 1)
    beta_term = 1 / (2 * beta - 1)
    harmonic = 2 / (alpha_term + beta_term)
    shift = z * sqrt(harmonic + skew) / harmonic - (beta_term - alpha_term) * (
        skew + 5 / 6 - 2 / (3 * harmonic)
    )
    return alpha / (alpha + beta * exp(2 * shift))


def host_reputation(
    pages: DataFrame, labels: DataFrame, policy: BlockingPolicy = BlockingPolicy()
) -> DataFrame:
    """Return host, n_labelled, bad_rate (posterior mean) and bad_rate_bound (lower bound) per host in either input.

    ``labels`` has one row per labelled page, with ``url`` and ``is_bad``: a boolean, or a fraction from 0 to 1 where
    labels disagree. Null labels are ignored, and duplicate rows are counted separately. A host without labels
    inherits the prior of its nearest labelled ancestor.
    """
    configure(pages.sparkSession)
    # Cast to decimal so that the sum does not depend on aggregation order.
    observations = labels.select(
        extract_host("url").alias("host"), col("is_bad").cast("decimal(8, 7)")
    )
    observations = observations.unionByName(
        pages.select(extract_host("url").alias("host")), allowMissingColumns=True
    )
    bad = coalesce(F.sum("is_bad").cast("double"), lit(0.0))
    hosts = observations.groupBy("host").agg(
        count("is_bad").alias("n"), bad.alias("bad")
    )
    hosts = _with_domain_and_suffix(hosts, policy.public_suffixes)
    hosts, totals = store_with_metrics(hosts, "hosts", n=F.sum("n"), bad=F.sum("bad"))
    estimates = None
    for parent, level in zip(_LEVELS, _LEVELS[1:]):
        parent_keys = list(_LEVELS[: _LEVELS.index(level)])
        counts = hosts.groupBy(*parent_keys, level).agg(
            F.sum("n").alias("n"), F.sum("bad").alias("bad")
        )
        strength = _prior_strength(counts, parent)
        if estimates is None:
            counts = counts.withColumn(
                "prior", lit(((totals["bad"] or 0) + 1) / ((totals["n"] or 0) + 2))
            )
        else:
            counts = counts.join(
                as_skew_join_lookup(
                    estimates.select(*parent_keys, col("rate").alias("prior"))
                ),
                parent_keys,
            )
        weight = col("n") + strength
        estimates = counts.withColumns(
            {"weight": weight, "rate": (col("bad") + strength * col("prior")) / weight}
        )
    rate, weight = col("rate"), col("weight")
    bound = least(
        rate, beta_lower_bound(rate * weight, (1 - rate) * weight, policy.confidence)
    )
    return estimates.select(
        "host",
        col("n").alias("n_labelled"),
        rate.alias("bad_rate"),
        bound.alias("bad_rate_bound"),
    )


def _with_rules(hosts: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add a ``rules`` column with the rules matching each host or its parent domains, longest first."""
    if unknown := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"A rule must allow or block, not {sorted(unknown)}")
    schema = pa.schema(
        [("verdict", pa.string()), ("ancestor", pa.string()), ("path", pa.string())]
    )
    rule_rows = [
        dict(zip(schema.names, rule._replace(host=rule.host.lower()))) for rule in rules
    ]
    rule_rows = hosts.sparkSession.createDataFrame(
        pa.Table.from_pylist(rule_rows, schema)
    )
    depths = {1, *(rule.host.count(".") + 1 for rule in rules)}
    ancestors = array_distinct(
        array(*(substring_index("host", ".", -depth) for depth in depths))
    )
    host_rules = hosts.withColumn("ancestor", explode(ancestors)).join(
        rule_rows, "ancestor", "left"
    )
    name = concat("ancestor", "path")
    rule = struct(
        length(name).alias("size"),
        length("ancestor").alias("depth"),
        "verdict",
        "path",
        name.alias("name"),
    )
    sorted_rules = sort_array(collect_set(when(isnotnull("verdict"), rule)), asc=False)
    return host_rules.groupBy(hosts.columns).agg(sorted_rules.alias("rules"))


def classify_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[UrlRule] = (),
    policy: BlockingPolicy = BlockingPolicy(),
) -> DataFrame:
    """Classify each row of ``pages`` by ``url``, adding host, path, rule, verdict, bad_rate and bad_rate_bound.

    The longest matching rule (host plus path) applies; ties prefer the longer host, then blocking. If none matches,
    ``rule`` is null and the page is blocked if the ``host_reputation`` lower bound exceeds ``policy.max_bad_rate``.
    Null or malformed URLs have an empty host and path, and the empty host is scored like any other. Existing columns
    with the added names are replaced; all others are preserved. Duplicate rows get the same verdict. If ``labels``
    is empty, the rules determine the verdict. If ``pages`` is empty, no rows are returned.
    """
    hosts = store(
        _with_rules(host_reputation(pages, labels, policy), rules), "host-verdicts"
    )
    rows = pages.select(
        struct("*").alias("row"),
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
    )
    rule = get(F.filter("rules", lambda rule: col("path").startswith(rule["path"])), 0)
    reputation_verdict = when(
        col("bad_rate_bound") > policy.max_bad_rate, BLOCK
    ).otherwise(ALLOW)
    return unwrap_keyed_rows(
        rows.join(hosts, "host"),
        host=col("host"),
        path=col("path"),
        rule=rule["name"],
        verdict=coalesce(rule["verdict"], reputation_verdict),
        bad_rate=col("bad_rate"),
        bad_rate_bound=col("bad_rate_bound"),
    )
