"""URL filtering by a curated list and by association rules mined from labelled URLs.

The list decides the hosts and paths that it names. For all other URLs, rules are mined from
labelled ones: frequent token combinations that nearly always go with a block. Each mined
rule is indexed under its rarest token, so a URL meets only rules that share that
token with it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.llm.common import materialise, read_table


@dataclass(frozen=True)
class ListRule:
    """A host with all its subdomains, the start of the path, and the verdict."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


URL_LIST = (
    ListRule("com", "/", "allow"),
    ListRule("example.com", "/en/", "block"),
    ListRule("www.example.com", "/en/", "allow"),
    ListRule("net", "/es/", "block"),
    ListRule("net", "/fr/", "block"),
)
BLOCKED = "verdict=block"


@dataclass(frozen=True)
class MiningSettings:
    """Limits of the mined rules.

    ``min_lift`` is how many times likelier than any labelled URL one with the
    tokens must be to be blocked; where the list blocks most of what it names,
    tokens that merely occur there often make no rule.
    Rules are learned from at most ``max_training_urls`` labelled URLs, those with
    the smallest hash. ``broadcast_rules`` is the largest number of rules that is
    sent to every task; beyond it the index is joined by a shuffle.
    """

    min_support: float = 0.01
    min_confidence: float = 0.9
    min_lift: float = 1.5
    max_training_urls: int = 20_000
    broadcast_rules: int = 50_000


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _listed(rules: tuple[ListRule, ...], column: str) -> Column:
    """Name or verdict of the longest rule that fits ``host`` and ``path``."""
    dotted = F.concat(F.lit("."), F.col("host"))
    fits = lambda r: dotted.endswith("." + r.host) & F.col("path").startswith(r.path)
    ordered = sorted(rules, key=lambda r: len(r.name), reverse=True)
    return F.coalesce(F.lit(None).cast("string"), *(F.when(fits(r), F.lit(getattr(r, column))) for r in ordered))


def _tokens() -> Column:
    """Host labels, path parts and query names; numbers count as one token."""
    part = lambda prefix, parts: F.transform(
        F.filter(parts, lambda p: p != ""), lambda p: F.concat(F.lit(prefix), F.regexp_replace(p, r"[0-9]+", "0"))
    )
    query = F.regexp_extract("url", r"\?([^#]*)", 1)
    return F.array_distinct(
        F.concat(
            part("host:", F.split("host", "[.-]")),
            part("path:", F.split("path", "[/.-]")),
            part("query:", F.transform(F.split(query, "&"), lambda q: F.substring_index(q, "=", 1))),
        )
    )


def _parsed(urls: DataFrame) -> DataFrame:
    """Add ``host`` and ``path`` of every ``url``; both are empty without an address."""
    address = lambda pattern: F.coalesce(F.regexp_extract("url", pattern, 1), F.lit(""))
    return urls.withColumns({"host": ascii_lower(address(r"://([^/?#]*)")), "path": address(r"://[^/?#]*([^?#]*)")})


def mine_rules(labelled: DataFrame, settings: MiningSettings = MiningSettings()) -> DataFrame:
    """Token combinations that go with a block, each with its rarest token; none without a blocked URL.

    ``labelled`` has ``url``, ``tokens`` and ``verdict``.
    """
    sample = labelled.orderBy(F.xxhash64("url"), "url").limit(settings.max_training_urls)
    mark = F.when(F.col("verdict") == "block", F.array(F.lit(BLOCKED))).otherwise(F.array().cast("array<string>"))
    baskets = materialise(sample.select(F.concat("tokens", mark).alias("items")))
    if baskets.where(F.array_contains("items", BLOCKED)).isEmpty():
        schema = "antecedent array<string>, confidence double, support double, token string"
        return labelled.sparkSession.createDataFrame([], schema)
    model = FPGrowth(minSupport=settings.min_support, minConfidence=settings.min_confidence).fit(baskets)
    rules = model.associationRules.where((F.col("consequent")[0] == BLOCKED) & (F.col("lift") >= settings.min_lift))
    single = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    rarest = (
        rules.withColumn("token", F.explode("antecedent"))
        .join(single, "token")
        .groupBy("antecedent", "confidence", "support")
        .agg(F.min_by("token", F.struct("freq", "token")).alias("token"))
    )
    return materialise(rarest)


def judge_urls(
    pages: DataFrame,
    rules: tuple[ListRule, ...] = URL_LIST,
    settings: MiningSettings = MiningSettings(),
    labelled: DataFrame | None = None,
) -> DataFrame:
    """Verdict on every row's ``url``: the list's, else that of the mined rules, else allow.

    ``labelled`` has ``url`` and ``blocked`` (1, 0, or NULL if unknown); without it, rules are mined
    from the URLs that the list decides. ``confidence`` is that of the best mined rule that fits, NULL if none does
    or the list decides. A NULL URL, or one without ``://``, has an empty host and path, fits no rule
    and is allowed. Every input row gives one result row; other columns than
    ``page_id`` and ``url`` are ignored.
    """
    parsed = _parsed(pages.select("page_id", "url"))
    parsed = parsed.withColumns({"rule": _listed(rules, "name"), "verdict": _listed(rules, "verdict")})
    urls = parsed.where(F.col("url").isNotNull()).select("url", "verdict", _tokens().alias("tokens"))
    if labelled is None:
        examples = urls.where(F.col("verdict").isNotNull())
    else:
        known = _parsed(labelled.where("url is not null and blocked in (0, 1)").select("url", "blocked"))
        verdict = F.when(F.col("blocked") == 1, F.lit("block")).otherwise(F.lit("allow"))
        examples = known.select("url", verdict.alias("verdict"), _tokens().alias("tokens"))
    mined = mine_rules(examples, settings)
    index = F.broadcast(mined) if mined.count() <= settings.broadcast_rules else mined
    open_urls = urls.where(F.col("verdict").isNull()).select("url", "tokens")
    blocked = (
        open_urls.select("url", "tokens", F.explode("tokens").alias("token"))
        .join(index, "token")
        .where(F.size(F.array_except("antecedent", "tokens")) == 0)
        .groupBy("url")
        .agg(F.max("confidence").alias("confidence"))
    )
    mined_verdict = F.when(F.col("confidence").isNotNull(), F.lit("block")).otherwise(F.lit("allow"))
    return parsed.join(blocked, "url", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", mined_verdict).alias("verdict"), "confidence"
    )


def page_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Verdict on the URL of every page, by the list and by rules mined from the labelled URLs."""
    return judge_urls(read_table(spark, location, "pages"), labelled=read_table(spark, location, "url_labels"))
