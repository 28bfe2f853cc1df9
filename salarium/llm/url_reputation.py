"""Judging urls by rules and by the reputation of their host.

A host's reputation is the share of good pages among its labelled pages,
shrunk towards its registered domain, the domain towards its suffix and the
suffix towards the whole web (beta-binomial priors whose strengths are
estimated from the labels themselves).  A host is allowed if the lower bound
of its posterior share reaches a threshold, so a host with few labels is
judged mostly by its domain, and one bad page does not condemn it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salarium.llm.tables import read_table
from salarium.workspace import checkpointed

#: (action, rule): a host, which covers its subdomains, and the start of a path.
URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)

#: Public suffixes of two labels; every other suffix counts as one label.
TWO_LABEL_SUFFIXES = ("ac.uk", "co.jp", "co.nz", "co.uk", "com.au", "com.br", "gov.uk", "org.uk")

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, with
    ASCII letters lower-cased; empty for null and for text without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, _URL, 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Path after the host, without query and fragment; empty as for the host."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Struct (action, rule) of the longest rule that fits, or null."""
    found = []
    for action, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found.append(F.when(fits, F.struct(F.lit(action).alias("action"), F.lit(rule).alias("rule"))))
    nothing = F.lit(None).cast("struct<action:string,rule:string>")
    return F.coalesce(*found, nothing)


def host_reputation(visits: DataFrame, z: float = 1.645) -> DataFrame:
    """Posterior share of good pages of every host.

    ``visits`` has a row per page: host, and good (1, 0, or null if nobody
    labelled the page).  Returns host, n_labelled, n_good, posterior_mean and
    posterior_low, the mean less ``z`` standard deviations.  A host without
    labels gets its domain's posterior as its prior; without any labels at
    all the share is taken to be one half.  Null hosts count as ''.
    """
    name = F.regexp_replace(F.regexp_replace("host", r"^.*@", ""), r":[0-9]*$", "")
    labels = F.when(
        F.substring_index(name, ".", -2).isin(*TWO_LABEL_SUFFIXES), F.lit(2)
    ).otherwise(F.lit(1))
    part = lambda extra: F.when(
        labels + extra == 1, F.substring_index(name, ".", -1)
    ).when(labels + extra == 2, F.substring_index(name, ".", -2)).otherwise(F.substring_index(name, ".", -3))
    hosts = checkpointed(
        visits.groupBy(F.coalesce("host", F.lit("")).alias("host"))
        .agg(F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("k"))
        .withColumns({"suffix": part(0), "domain": part(1)})
    )
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("n").alias("domain_n"), F.sum("k").alias("domain_k"))
    suffixes = domains.groupBy("suffix").agg(
        F.sum("domain_n").alias("suffix_n"), F.sum("domain_k").alias("suffix_k")
    )
    total = suffixes.agg(F.sum("suffix_n"), F.sum("suffix_k")).first()
    overall = total[1] / total[0] if total[0] else 0.5
    strength = {
        "suffix": _prior_strength(suffixes, "suffix_n", "suffix_k", overall),
        "domain": _prior_strength(domains, "domain_n", "domain_k", overall),
        "host": _prior_strength(hosts, "n", "k", overall),
    }
    shrunk = lambda k, n, level, prior: (F.col(k) + strength[level] * prior) / (F.col(n) + strength[level])
    by_domain = domains.join(suffixes, "suffix").select(
        "suffix",
        "domain",
        shrunk("domain_k", "domain_n", "domain", shrunk("suffix_k", "suffix_n", "suffix", F.lit(overall))).alias("prior"),
    )
    mean = shrunk("k", "n", "host", F.col("prior"))
    return (
        hosts.join(by_domain, ["suffix", "domain"])
        .withColumn("posterior_mean", mean)
        .select(
            "host",
            F.col("n").alias("n_labelled"),
            F.col("k").alias("n_good"),
            "posterior_mean",
            (
                F.col("posterior_mean")
                - z * F.sqrt(F.col("posterior_mean") * (1 - F.col("posterior_mean")) / (F.col("n") + strength["host"] + 1))
            ).alias("posterior_low"),
        )
    )


def _prior_strength(groups: DataFrame, n: str, k: str, share: float) -> float:
    """How many labels the prior of a level is worth, by the method of moments.

    The spread of the groups' shares beyond what sampling explains is the
    variance of the prior; the less spread, the stronger the prior.  Kept
    between 2 and 200 labels.
    """
    row = groups.filter(F.col(n) > 0).agg(
        F.count("*").alias("groups"),
        F.sum(n).alias("n"),
        F.sum(F.col(n).cast("double") * F.col(n)).alias("squares"),
        F.sum(F.col(n) * F.pow(F.col(k) / F.col(n) - share, F.lit(2.0))).alias("spread"),
    ).first()
    noise = share * (1 - share)
    if row["groups"] < 2 or noise == 0:
        return 200.0
    between = (row["spread"] - (row["groups"] - 1) * noise) / (row["n"] - row["squares"] / row["n"])
    return 200.0 if between <= noise / 201 else max(2.0, noise / between - 1)


def judge_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[tuple[str, str]] = URL_RULES,
    least_share: float = 0.5,
) -> DataFrame:
    """Every page with its verdict: the longest fitting rule's, else its host's.

    ``pages`` has page_id and url (other columns are ignored; repeated rows
    are judged each); ``outcomes`` has page_id and good (1 or 0); of
    several outcomes of a page the worst counts.  Returns page_id, host, path, rule, verdict, posterior_mean,
    posterior_low, n_labelled.  A null or malformed url has the host '',
    which has a reputation like any other.
    """
    parsed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    known = outcomes.groupBy(F.col("page_id").alias("labelled_id")).agg(F.min("good").alias("good"))
    visits = parsed.join(known, F.col("page_id") == F.col("labelled_id"), "left").select("host", "good")
    reputation = host_reputation(visits)
    rule = longest_rule(F.col("host"), F.col("path"), rules)
    own = F.when(F.col("posterior_low") >= least_share, "allow").otherwise("block")
    return (
        parsed.withColumn("found", rule)
        .join(reputation, "host", "left")
        .select(
            "page_id",
            "host",
            "path",
            F.col("found.rule").alias("rule"),
            F.coalesce("found.action", own).alias("verdict"),
            "posterior_mean",
            "posterior_low",
            "n_labelled",
        )
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict for every row of ``pages``.

    A page's url ends in the number of the document taken from it; the page
    is good if that document is labelled as of good quality and not toxic.
    """
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    labels = (
        read_table(spark, tables_dir, "labels")
        .groupBy("doc_id")
        .agg(F.min(F.when((F.col("quality") == 1) & (F.col("toxic") == 0), 1).otherwise(0)).alias("good"))
    )
    number = F.regexp_extract(url_path(F.col("url")), r"/([0-9]{1,18})(?:\.html|/)?$", 1)
    outcomes = (
        pages.select("page_id", number.alias("number"))
        .filter("number <> ''")
        .select("page_id", F.col("number").cast("bigint").alias("doc_id"))
        .join(labels, "doc_id")
        .select("page_id", "good")
    )
    return judge_urls(pages, outcomes)
