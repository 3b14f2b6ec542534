"""Judging URLs: explicit host and path rules first, gradient-boosted trees for the rest.

The trees learn from the URLs that the rules decide.  They see how a URL is
written, never the rules: its length, depth, share of digits, character
entropy, number of parameters, and how common the last part and the last two
parts of its host are over all pages.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

from passerby.llm.words import bind

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = ["url_length", "host_length", "path_length", "depth", "labels", "digit_share", "entropy", "parameters",
            "hyphens", "secure", "suffix_share", "domain_share"]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path; both empty when the URL is null or has no ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return (F.translate(host, UPPER, LOWER),
            F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """Struct (``length``, ``rule``, ``verdict``) of the longest rule that fits, or null.

    A rule is ``host/path-start`` and fits the host, its subdomains, and every
    path that starts so.  The rules are settings, written into the query.
    """
    fits = []
    for rule, verdict in rules.items():
        name, slash, start = rule.partition("/")
        on_host = (host == name) | F.endswith(host, F.lit(f".{name}"))
        fits.append(F.when(on_host & F.startswith(path, F.lit(slash + start)), F.struct(
            F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    none = F.lit(None).cast("struct<length:int,rule:string,verdict:string>")
    return F.array_max(F.array(*fits, none))


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """How a URL is written, as numbers; null counts as empty."""
    text = F.coalesce(url, F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))
    letters = F.split(text, "")
    entropy = bind(letters, lambda all_: F.aggregate(F.array_distinct(all_), F.lit(0.0), lambda s, c: bind(
        F.size(F.filter(all_, lambda x: x == c)) / F.size(all_), lambda p: s - p * F.log2(p))))
    return {
        "url_length": F.length(text), "host_length": F.length(host), "path_length": F.length(path),
        "depth": F.regexp_count(path, F.lit("/[^/]")), "labels": F.regexp_count(host, F.lit(r"[^.]+")),
        "digit_share": F.regexp_count(text, F.lit("[0-9]")) / size, "entropy": entropy,
        "parameters": F.regexp_count(text, F.lit("[?&][^=&#]+=")), "hyphens": F.regexp_count(text, F.lit("-")),
        "secure": F.startswith(text, F.lit("https")).cast("int"),
    }


def judge_urls(pages: DataFrame, rules: dict[str, str], training_rows: int = 20_000, trees: int = 10, depth: int = 4,
               block_from: float = 0.5, seed: int = 7) -> DataFrame:
    """Every row of ``pages`` (needs ``url``) with a struct column ``judged``.

    ``judged`` holds ``host``, ``path``, ``rule`` (null when none fits),
    ``verdict`` (``allow`` or ``block``) and ``block_score``, the trees'
    estimate from 0 to 1.  Up to about ``training_rows`` URLs with a rule
    train the trees; where all of those share one verdict, or there are none,
    URLs without a rule get that verdict, or ``allow``.  Null URLs are judged
    like empty ones.
    """
    keep = [c for c in pages.columns if c.lower() != "judged"]
    host, path = url_parts(F.col("url"))
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("page"), F.col("url").alias("url"),
                        host.alias("host"), path.alias("path"))
    rows = rows.withColumns({"fit": matching_rule(F.col("host"), F.col("path"), rules),
                             "suffix": F.substring_index("host", ".", -1), "domain": F.substring_index("host", ".", -2)})

    written = lexical_features(F.col("url"), F.col("host"), F.col("path"))
    known = rows.where("fit is not null").select("url", "host", "path", "suffix", "domain",
                                                 (F.col("fit.verdict") == "block").cast("double").alias("label"))
    seen = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    pages_seen = rows.groupBy("suffix", "domain").agg(F.count("*").alias("n"))
    total = rows.count()
    by_domain = pages_seen.select(F.col("domain").alias("of_domain"), (F.col("n") / total).alias("domain_share"))
    by_suffix = pages_seen.groupBy(F.col("suffix").alias("of_suffix")).agg((F.sum("n") / total).alias("suffix_share"))

    def described(df: DataFrame) -> DataFrame:
        df = df.join(by_domain, F.col("domain") == F.col("of_domain"), "left").join(
            by_suffix, F.col("suffix") == F.col("of_suffix"), "left")
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(df.withColumns(written))

    if len(seen) == 2:
        share = min(1.0, training_rows / sum(seen.values()))
        chosen = known.where(F.pmod(F.xxhash64(F.lit(seed), "url"), F.lit(1 << 20)) < share * (1 << 20))
        model = GBTClassifier(maxIter=trees, maxDepth=depth, maxBins=32, seed=seed).fit(described(chosen).select("features", "label"))
        scored = model.transform(described(rows)).withColumn("block_score", vector_to_array("probability")[1])
    else:
        scored = rows.withColumn("block_score", F.lit(float(max(seen, default=0.0))))
    verdict = F.coalesce("fit.verdict", F.when(F.col("block_score") >= block_from, "block").otherwise("allow"))
    return scored.select(*[F.col("page")[c].alias(c) for c in keep], F.struct(
        "host", "path", "fit.rule", verdict.alias("verdict"), "block_score").alias("judged"))
