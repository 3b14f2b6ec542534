"""Rule-based quality filter: repetition limits plus distance from how a language usually looks.

Every document is described by counts (words, symbols, repeated lines and
passages) and by two histograms: its character classes, and its use of the
most common words of its language.  The usual histogram of each language is
the median over the whole corpus.  A document is rejected when it breaks a
base rule, or when either histogram lies too far from the usual one by
Jensen-Shannon distance.  Short documents give unreliable histograms, so
those distances count only from a minimum length on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from passerby.llm.stored import stored
from passerby.llm.words import bind, total, words_of

# The ten most common words of each language.
COMMON_WORDS = {
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich"),
    "en": ("the", "of", "and", "to", "in", "a", "is", "that", "for", "it"),
    "es": ("de", "la", "que", "el", "en", "y", "los", "del", "las", "un"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "que", "une"),
}
# Everything that is neither a lower-case letter nor a plain space falls into one of these.
CHARACTER_CLASSES = {
    "upper": r"\p{Lu}",
    "digit": r"\p{N}",
    "stop": r"[.,;:?]",
    "blank": r"[\x09-\x0D]",
    "mark": r"[^\p{L}\p{N}\x09-\x0D.,;:?]",
}
SYMBOLS = r"[#*$%&|<>]"


@dataclass(frozen=True)
class QualityLimits:
    """Thresholds; the distances run from 0 (the same) to 1 (nothing in common)."""

    min_words: int = 10
    max_repeat_percent: int = 20
    min_histogram_words: int = 50
    max_character_distance: float = 0.18
    max_word_distance: float = 0.3


def repeated_words(words: Column) -> Column:
    """Words covered by five-word runs that occur at least twice in the text, first time included."""
    def pairs(a: Column, b: Column, shift: int) -> Column:
        return F.zip_with(a, F.slice(b, shift + 1, F.greatest(F.lit(0), F.size(b) - shift)), lambda x, y: F.xxhash64(x, y))

    def runs(h: Column) -> Column:
        four = bind(pairs(h, h, 1), lambda two: pairs(two, two, 2))
        return F.slice(pairs(four, h, 4), 1, F.greatest(F.lit(0), F.size(h) - 4))

    def covered(prints: Column) -> Column:
        ordered = F.sort_array(F.transform(prints, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeats = bind(ordered, lambda s: F.filter(s, lambda x, i: (
            x["h"].eqNullSafe(F.get(s, i - 1)["h"]) | x["h"].eqNullSafe(F.get(s, i + 1)["h"]))))
        starts = F.sort_array(F.transform(repeats, lambda x: x["i"]))
        return bind(starts, lambda p: total(F.transform(p, lambda at, i: F.least(
            F.lit(5), F.coalesce(F.get(p, i + 1) - at, F.lit(5))))))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return bind(bind(hashes, runs), lambda g: F.when(F.size(F.array_distinct(g)) == F.size(g), F.lit(0).cast("long"))
                .otherwise(covered(g)))


def character_shares(text: Column) -> Column:
    """Share of each character class, the last being lower-case letters and plain spaces."""
    rest = F.regexp_replace(text, r"[\p{Ll}\x20]++", "")
    counts = bind(rest, lambda r: F.array(*[F.regexp_count(r, F.lit(p)) for p in CHARACTER_CLASSES.values()]))
    return bind(F.length(text), lambda n: bind(counts, lambda c: F.concat(
        F.transform(c, lambda x: x / n), F.array((n - total(c)) / n))))


def common_word_use(text: Column, words: Column) -> Column:
    """The language whose common words the text uses most, and the share of bytes in each word and in the rest."""
    known = sorted({w for words in COMMON_WORDS.values() for w in words})
    # Spaces on both sides of each word, so that counting " the " never counts part of another word.
    found = F.concat(F.lit(" "), F.array_join(F.filter(words, lambda w: w.isin(known)), "  "), F.lit(" "))

    def shares(f: Column, words: tuple[str, ...]) -> Column:
        return F.array(*[(F.octet_length(f) - F.octet_length(F.replace(f, F.lit(f" {w} "), F.lit(""))))
                         * (len(w) / (len(w) + 2)) / F.octet_length(text) for w in words])

    uses = bind(found, lambda f: F.array(*[F.struct(shares(f, words).alias("each"), F.lit(lang).alias("lang"))
                                           for lang, words in COMMON_WORDS.items()]))
    summed = F.transform(uses, lambda u: F.struct(
        F.aggregate(u["each"], F.lit(0.0), lambda s, x: s + x).alias("all"), u["lang"].alias("lang"), u["each"].alias("each")))
    return bind(F.array_max(summed), lambda u: F.struct(
        u["lang"].alias("lang"), F.concat(u["each"], F.array(1 - u["all"])).alias("shares")))


def shannon_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2) of two arrays of shares; each is scaled to sum to 1."""
    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    def scaled(a: Column) -> Column:
        return bind(F.aggregate(a, F.lit(0.0), lambda s, x: s + x), lambda s: F.transform(a, lambda x: x / s))

    terms = F.zip_with(scaled(p), scaled(q), lambda a, b: (part(a, b) + part(b, a)) / 2)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda s, x: s + x)))


def judge_quality(docs: DataFrame, keep: list[str] | None = None, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """Every row of ``docs`` (needs ``text``) with a struct column ``quality``.

    ``keep`` names the columns to carry along (default all).  ``quality``
    holds the counts ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words``, then ``base_failed``,
    ``character_distance`` and ``word_distance`` (null below the minimum
    length) and ``kept``.  Null and empty texts have no words and fail the
    base rules.  A column called ``quality`` in the input is replaced.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c.lower() != "quality"]
    body = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    seen = bind(words_of(body), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(body, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(w).alias("n_repeat_words"),
        F.when(F.size(w) >= limits.min_histogram_words, character_shares(body)).alias("characters"),
        F.when(F.size(w) >= limits.min_histogram_words, common_word_use(body, w)).alias("use")))
    seen = stored(docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("doc"), seen.alias("c")), "quality")

    def median(name: str, n: int) -> Column:
        return F.array(*[F.percentile_approx(F.col(name)[i], 0.5, 1000) for i in range(n)])

    # One row for each language in COMMON_WORDS.
    usual = seen.where("c.use is not null").groupBy(F.col("c.use.lang").alias("lang")).agg(
        median("c.use.shares", 11).alias("usual_words"),
        median("c.characters", len(CHARACTER_CLASSES) + 1).alias("usual_characters"))
    judged = seen.join(F.broadcast(usual), F.col("c.use.lang") == F.col("lang"), "left").select(
        "doc", "c",
        ((F.col("c.n_words") < limits.min_words)
         | (100 * F.col("c.n_repeat_words") > limits.max_repeat_percent * F.col("c.n_words"))).alias("base_failed"),
        shannon_distance(F.col("c.characters"), F.col("usual_characters")).alias("character_distance"),
        shannon_distance(F.col("c.use.shares"), F.col("usual_words")).alias("word_distance"))
    usual_enough = ((F.coalesce("character_distance", F.lit(0.0)) <= limits.max_character_distance)
                    & (F.coalesce("word_distance", F.lit(0.0)) <= limits.max_word_distance))
    return judged.select(*[F.col("doc")[c].alias(c) for c in keep], F.struct(
        "c.n_words", "c.word_chars", "c.n_symbols", "c.n_dup_lines", "c.n_repeat_words", "base_failed",
        "character_distance", "word_distance", (~F.col("base_failed") & usual_enough).alias("kept")).alias("quality"))
