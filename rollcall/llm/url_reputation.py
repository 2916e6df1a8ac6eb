"""URL filters: fixed rules first, then the reputation of the host.

A host's reputation is the share of its pages that turned out usable, shrunk
towards its registered domain's share, which is shrunk towards its suffix's and
that towards the share of all pages (an empirical-Bayes beta-binomial model).
How strongly each level is shrunk follows from how much its members differ. A
host is blocked only if even the upper bound of its share is too low, so hosts
with few pages pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.workspace import Workspace
from rollcall.sources.tables import read_table

#: Host, start of the path, verdict. A rule holds for the host and all its subdomains; the longest that fits wins.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
#: Suffixes of two labels under which domains are registered.
LONG_SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.nz", "co.uk", "co.za", "com.au", "com.br", "com.cn", "com.mx", "gov.uk", "org.uk")
#: A host is blocked if its share of usable pages is below this with the certainty of ``BOUND`` standard deviations.
LEAST_USABLE = 0.5
BOUND = 1.645
#: A page is usable if its visible text has this many words.
LEAST_WORDS = 50

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """A URL's host with A-Z in lower case, and its path; both empty for NULL or without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), _UPPER, _LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple = RULES) -> tuple[Column, Column]:
    """The longest rule that fits, as text and as verdict; NULL if none does."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule_host, rule_path, rule_verdict in sorted(rules, key=lambda rule: len(rule[0] + rule[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        name = F.when(fits, rule_host + rule_path).otherwise(name)
        verdict = F.when(fits, rule_verdict).otherwise(verdict)
    return name, verdict


def usable_page(html: Column) -> Column:
    """1 if a page shows at least ``LEAST_WORDS`` words outside of scripts, styles and navigation, else 0."""
    shown = F.regexp_replace(html, r"(?is)<(script|style|nav)\b.*?</\1>|<[^>]*>", " ")
    return F.coalesce((F.regexp_count(shown, F.lit(r"\S+")) >= LEAST_WORDS).cast("int"), F.lit(0))


def shrunk(units: DataFrame, prior: Column) -> DataFrame:
    """``units`` (``pages``, ``usable``) with the beta posterior ``a``, ``b`` of each unit's share around its ``prior`` share.

    The prior's strength comes from the spread of the units' shares beyond
    what chance gives (method of moments), between 1 and 1,000 pages.
    """
    chance = prior * (1 - prior)
    spread, room = units.agg(
        F.sum(F.col("pages") * F.pow(F.col("usable") / F.col("pages") - prior, 2) - chance), F.sum((F.col("pages") - 1) * chance)
    ).first()
    alike = min(max((spread or 0) / room, 0.001), 0.5) if room else 0.5
    strength = 1 / alike - 1
    return units.withColumns({"a": F.col("usable") + strength * prior, "b": F.col("pages") - F.col("usable") + strength * (1 - prior)})


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """``host``, ``usable_share`` and ``upper_bound`` of every host in ``outcomes`` (``host``, ``usable`` 0 or 1).

    Rows with NULL in either column are left out.
    """
    workspace = Workspace(outcomes.sparkSession)
    last_two = F.substring_index("host", ".", -2)
    suffix = F.when(last_two.isin(*LONG_SUFFIXES), last_two).otherwise(F.substring_index("host", ".", -1))
    labels = F.when(last_two.isin(*LONG_SUFFIXES), F.substring_index("host", ".", -3)).otherwise(last_two)
    counted = outcomes.where("host is not null and usable is not null").groupBy("host").agg(F.count("*").alias("pages"), F.sum("usable").alias("usable"))
    hosts = workspace.store(counted.withColumns({"domain": labels, "suffix": suffix}))
    sums = [F.sum("pages").alias("pages"), F.sum("usable").alias("usable")]
    pages, usable = hosts.agg(*sums).first()
    overall = F.lit((usable or 0) + 1.0) / F.lit((pages or 0) + 2.0)

    def share(level: DataFrame, key: str) -> DataFrame:
        return level.select(key, (F.col("a") / (F.col("a") + F.col("b"))).alias("prior"))

    suffixes = shrunk(hosts.groupBy("suffix").agg(*sums), overall)
    domains = shrunk(hosts.groupBy("domain", "suffix").agg(*sums).join(share(suffixes, "suffix"), "suffix"), F.col("prior"))
    judged = shrunk(hosts.join(share(domains, "domain"), "domain"), F.col("prior"))
    total = F.col("a") + F.col("b")
    mean = F.col("a") / total
    return judged.select("host", mean.alias("usable_share"), F.least(F.lit(1.0), mean + BOUND * F.sqrt(mean * (1 - mean) / (total + 1))).alias("upper_bound"))


def filter_urls(pages: DataFrame, reputation: DataFrame, rules: tuple = RULES) -> DataFrame:
    """All columns of the pages with ``host``, ``path``, ``rule``, ``verdict`` and ``upper_bound``; columns of those names are replaced.

    Where no rule fits, the host's reputation decides; hosts without one are allowed.
    """
    host, path = host_and_path(F.col("url"))
    located = pages.drop("host", "path", "rule", "verdict", "upper_bound").withColumns({"host": host, "path": path})
    rule, ruled = fitting_rule(F.col("host"), F.col("path"), rules)
    judged = located.join(reputation.select("host", "upper_bound"), "host", "left")
    by_host = F.when(F.col("upper_bound") < LEAST_USABLE, "block").otherwise("allow")
    return judged.withColumns({"rule": rule, "verdict": F.coalesce(ruled, by_host)})


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every page's URL by the rules and by how usable the pages of its host are."""
    pages = read_table(spark, tables_dir, "pages")
    outcomes = pages.select(host_and_path(F.col("url"))[0].alias("host"), usable_page(F.col("html")).alias("usable"))
    return filter_urls(pages.select("page_id", "url"), host_reputation(outcomes)).select("page_id", "host", "path", "rule", "verdict", "upper_bound")


#: What ``url_verdicts`` returns for the URL itself, in DuckDB's SQL; where no rule fits, the verdict isn't part of it.
URL_RULES_SQL = r"""
WITH parts AS (
    SELECT page_id, CASE WHEN contains(url, '://') THEN substr(url, instr(url, '://') + 3) ELSE '' END AS rest FROM pages
), located AS (
    SELECT page_id, lower(regexp_extract(rest, '^[^/?#]*')) AS host, regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path FROM parts
), rules (rule_host, rule_path, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'), ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), fitting AS (
    SELECT page_id, arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule, arg_max(verdict, length(rule_host || rule_path)) AS verdict
    FROM located JOIN rules ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path) GROUP BY page_id
)
SELECT page_id, host, path, rule, verdict FROM located LEFT JOIN fitting USING (page_id)
"""
