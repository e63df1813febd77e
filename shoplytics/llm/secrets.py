"""Secrets in documents, told from copied examples by who else holds them.

Patterns find assigned passwords, access ids and long hexadecimal strings, and
besides them any long key-like string as a candidate. A hash of each found value
is counted over the whole corpus: how many repositories and how many owners hold
it. A value that many owners share is a copied example; one that belongs to an
owner or two looks live. Key-like candidates count as secrets only if they do.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.llm.common import free_names, materialise, read_table


@dataclass(frozen=True)
class SecretPattern:
    """A kind of secret: the pattern, the group that holds its value and the value's least length."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


BASE_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=1,
        min_length=6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)
#: Long strings of key characters; only those that ``_random`` tells from words, paths and numbers are candidates.
CANDIDATE = SecretPattern("key", r"[A-Za-z0-9+/_-]{20,}")
SPAN = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


def _spans(text: Column, found: SecretPattern, rank: int) -> Column:
    """Spans of all matches, from the lengths of the matches and of the text between them."""
    pattern = F.lit(found.pattern)
    parts = F.arrays_zip(
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, pattern, F.lit(found.group)).alias("value"),
        F.split(text, found.pattern, -1).alias("before"),
    )

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["before"])
        end = start + F.length(part["whole"])
        span = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
            F.lit(found.kind).alias("kind"), part["value"].alias("value"),
        )
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    matches = F.filter(parts, lambda p: p["whole"].isNotNull())
    spans = F.aggregate(matches, none, add, lambda done: done["spans"])
    spans = F.filter(spans, lambda s: F.length(s["value"]) >= found.min_length)
    return F.when(text.rlike(found.pattern), spans).otherwise(F.array().cast(SPAN))


def _random(value: Column) -> Column:
    """Whether a string looks drawn at random: lower case, upper case and digits in quick change.

    Identifiers and UUIDs change less often or lack a kind of character. A path has
    whole words between its slashes, whatever else it holds.
    """
    mixed = value.rlike("[0-9]") & value.rlike("[a-z]") & value.rlike("[A-Z]")
    parts = F.size(F.regexp_extract_all(value, F.lit("[A-Z]?[a-z]+|[A-Z]+|[0-9]+"), F.lit(0)))
    path = value.rlike("/") & value.rlike("(?:^|/)[A-Za-z][a-z]+(?:/|$)")
    return mixed & ~path & (parts >= 0.4 * F.length(value))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_secrets(
    docs: DataFrame, owner: str = "source", repository: str = "doc_id", max_owners: int = 2
) -> DataFrame:
    """Find secrets in every whole text; one result row for each input row.

    ``base`` holds the spans of the plain patterns and ``spans`` also the
    key-like values of at most ``max_owners`` owners that no base span touches,
    both sorted by start. ``n_live`` and ``n_copied`` count the found values on
    either side of that limit. A NULL text is empty; a NULL owner counts as one
    owner. Rows that are equal in id and text get equal results.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    base = F.array_sort(F.concat(*(_spans(text, p, i) for i, p in enumerate(BASE_PATTERNS))))
    keys = F.filter(
        _spans(text, CANDIDATE, len(BASE_PATTERNS)),
        lambda s: _random(s["value"]),
    )
    scanned = docs.select(
        "doc_id",
        F.xxhash64("doc_id", text).alias("text_key"),
        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
        F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
        base.alias("base"),
        keys.alias("keys"),
    )
    apart = lambda k: ~F.exists("base", lambda b: (b["start"] < k["end"]) & (k["start"] < b["end"]))
    scanned = materialise(scanned.withColumn("keys", F.filter("keys", apart)))

    found = scanned.select("doc_id", "text_key", "owner", "repository", F.explode(F.concat("base", "keys")).alias("span"))
    found = found.withColumn("value_hash", F.sha2("span.value", 256))
    # Distinct holders first, so that a value which the whole corpus shares shrinks before it meets itself.
    holders = found.groupBy("value_hash", "owner", "repository").agg(F.count("*").alias("n"))
    owners = holders.groupBy("value_hash", "owner").agg(F.count("*").alias("n"))
    spread = owners.groupBy("value_hash").agg(F.count("*").alias("n_owners"), F.sum("n").alias("n_repositories"))
    live = (F.col("n_owners") <= max_owners).cast("int")
    judged = (
        found.select("doc_id", "text_key", "span", "value_hash")
        .distinct()
        .join(spread, "value_hash")
        .groupBy("doc_id", "text_key")
        .agg(
            F.collect_list(F.when((live == 1) & (F.col("span.kind") == CANDIDATE.kind), F.col("span"))).alias("more"),
            F.sum(live).alias("n_live"),
            F.sum(1 - live).alias("n_copied"),
            F.max("n_repositories").alias("most_repositories"),
        )
        .select(F.col("doc_id").alias("judged_id"), F.col("text_key").alias("judged_key"), "more", "n_live", "n_copied", "most_repositories")
    )
    same = F.col("doc_id").eqNullSafe(F.col("judged_id")) & (F.col("text_key") == F.col("judged_key"))
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    return scanned.join(judged, same, "left").select(
        "doc_id", "text_key", "base",
        F.array_sort(F.concat("base", F.coalesce("more", F.array().cast(SPAN)))).alias("spans"),
        count("n_live"), count("n_copied"), count("most_repositories"),
    )


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """Replace every secret in the texts by a mask; overlapping secrets get one.

    All rows and columns stay, and texts without a secret stay as they are. A
    column ``n_chars`` is brought up to date.
    """
    found_id, found_key, found_spans = free_names(docs, "found_id", "found_key", "found_spans")
    found = scan_secrets(docs).where(F.size("spans") > 0).select(
        F.col("doc_id").alias(found_id), F.col("text_key").alias(found_key), F.col("spans").alias(found_spans)
    ).dropDuplicates([found_id, found_key])

    def add(done: Column, span: Column) -> Column:
        gap = F.substring(F.col("text"), done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        apart = (span["start"] > done["at"]) | (done["at"] == 0)
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(apart, F.concat(done["text"], gap, F.lit(mask))).otherwise(done["text"]).alias("text"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    masked = F.aggregate(
        found_spans, start, add, lambda done: F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, 2**31 - 1))
    )
    text_key = F.xxhash64("doc_id", F.coalesce("text", F.lit("")))
    same = F.col("doc_id").eqNullSafe(F.col(found_id)) & (text_key == F.col(found_key))
    text = F.when(F.col(found_spans).isNotNull(), masked).otherwise(F.col("text"))
    columns = [text.alias(c) if c == "text" else F.col(c) for c in docs.columns]
    result = docs.join(found, same, "left").select(columns)
    return result.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else result


def document_secrets(spark: SparkSession, location: str) -> DataFrame:
    """Counts, digest and places of the secrets in every document."""
    found = scan_secrets(read_table(spark, location, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *(count(p.kind) for p in BASE_PATTERNS),
        F.sha2(_joined(F.col("base")), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"),
        "n_live", "n_copied", "most_repositories",
    )
