"""URL verdicts from a rule list, and from boosted trees where no rule fits.

The rules that allow or block hosts and paths also label URLs. Trees trained
on lexical features of the labelled URLs judge the others.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edustats.session import stored

#: Hosts are folded into so many slots by their last two labels, which bounds the table of suffix statistics.
SUFFIX_SLOTS = 4096
FEATURES = ("n_chars", "host_chars", "depth", "digit_share", "entropy", "n_params", "host_labels", "suffix_blocked", "suffix_seen")


@dataclass(frozen=True)
class UrlRule:
    """Allow or block a host with its subdomains, below a path prefix that starts with a slash."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both empty if it is NULL or has no ``://``.

    The host reaches to the first ``/``, ``?`` or ``#`` and has A-Z in lower
    case; the path follows up to the first ``?`` or ``#``.
    """
    url = F.coalesce(url, F.lit(""))
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def first_rule(rules: tuple[UrlRule, ...]) -> Column:
    """The longest rule that fits the columns host and path, as a struct (name, verdict)."""
    chosen = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        chosen = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def _features(pages: DataFrame, url: str) -> DataFrame:
    text = F.coalesce(F.col(url), F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))
    share = F.transform(F.array_distinct(F.split(text, "")), lambda c: (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / size)
    entropy = F.aggregate(share, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0))
    return pages.withColumns({
        "n_chars": F.length(text), "host_chars": F.length("host"),
        "depth": F.length(F.regexp_replace("path", "[^/]+", "")),
        "digit_share": F.length(F.regexp_replace(text, "[^0-9]+", "")) / size,
        "entropy": entropy,
        "n_params": F.when(text.contains("?"), F.length(F.regexp_replace(text, "[^&]+", "")) + 1).otherwise(0),
        "host_labels": F.size(F.split("host", r"\.")),
        "slot": F.pmod(F.xxhash64(F.substring_index("host", ".", -2)), F.lit(SUFFIX_SLOTS)),
    })


def judge_urls(spark: SparkSession, pages: DataFrame, rules: tuple[UrlRule, ...], url: str = "url", trees: int = 10,
               depth: int = 4, training_rows: int = 20_000) -> DataFrame:
    """Append host, path, rule (NULL where none fits) and verdict to every row.

    The trees are fitted on at most ``training_rows`` labelled rows of each
    class, those of least URL hash. If the rules label fewer than two classes,
    the rest gets the class that there is, or ``allow``. Other columns of the
    input are kept; columns of the four names are replaced.
    """
    host, path = split_url(F.col(url))
    parts = pages.withColumns({"host": host, "path": path}).withColumn("_rule", first_rule(rules))
    known = [c for c in parts.columns if c not in ("host", "path", "_rule", "rule", "verdict")]
    plain = parts.select(F.col(url).alias("url"), "host", "path", "_rule").withColumn(
        "blocked", (F.col("_rule.verdict") == "block").cast("double"))
    labelled = _features(plain.where(F.col("_rule").isNotNull()), "url")
    suffixes = stored(spark, labelled.groupBy("slot").agg(
        F.sum("blocked").alias("n_blocked"), F.count(F.lit(1)).alias("n_seen")), "suffixes")
    totals = suffixes.agg(F.sum("n_blocked"), F.sum("n_seen")).first()
    n_blocked, n_seen = totals[0] or 0.0, totals[1] or 0
    ruled = parts.select(*known, "host", "path", F.col("_rule.name").alias("rule"), F.col("_rule.verdict").alias("_by_rule"))
    if n_blocked in (0, n_seen):
        rest = "block" if n_blocked else "allow"
        return ruled.withColumn("verdict", F.coalesce("_by_rule", F.lit(rest))).drop("_by_rule")

    def with_suffix(rows: DataFrame, own: Column) -> DataFrame:
        """Share of blocked URLs among the labelled ones of the suffix, smoothed and without the row's own label."""
        seen = F.coalesce("n_seen", F.lit(0)) - F.when(own.isNull(), 0).otherwise(1)
        blocked = F.coalesce("n_blocked", F.lit(0.0)) - F.coalesce(own, F.lit(0.0))
        return rows.join(F.broadcast(suffixes), "slot", "left").withColumns({
            "suffix_blocked": (blocked + 10 * n_blocked / n_seen) / (seen + 10), "suffix_seen": F.log1p(seen)})

    sample = None
    for label in (0.0, 1.0):
        part = labelled.where(F.col("blocked") == label).orderBy(F.xxhash64("url")).limit(training_rows)
        sample = part if sample is None else sample.union(part)
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="_features")
    training = assembler.transform(with_suffix(sample, F.col("blocked"))).select("_features", "blocked")
    model = GBTClassifier(featuresCol="_features", labelCol="blocked", predictionCol="_blocked", maxIter=trees,
                          maxDepth=depth, seed=7).fit(stored(spark, training.coalesce(4), "labelled-urls"))
    # A struct keeps the caller's columns apart from the features.
    rows = ruled.select(F.struct(*(F.col(c) for c in ruled.columns)).alias("_row"))
    rows = _features(rows.select("_row", F.col(f"_row.{url}").alias("url"), F.col("_row.host").alias("host"),
                                 F.col("_row.path").alias("path")), "url")
    scored = model.transform(assembler.transform(with_suffix(rows, F.lit(None).cast("double"))))
    return scored.select("_row.*", F.coalesce("_row._by_rule", F.when(F.col("_blocked") == 1.0, "block").otherwise("allow"))
                         .alias("verdict")).drop("_by_rule")
