"""Dropping repeated lines across documents, lines with a few typing differences included.

The longer a line, the more edits it may have.  When at most ``edits`` changes
lie between two lines, one of ``edits`` + 1 segments is whole.  Some of these
are counted from the start of the line and the others from its end, so that
edits in one half don't move the segments of the other.  Lines of nearly one
length that share a segment, and have nearly the same letters, are verified by
banded edit distance.  Lines linked this way are then gone through in the
order of their documents: each stays unless it is within the allowed edits of
one that stays already, so no chain of small edits drops a line that is unlike
all others left.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window, functions as F

from passerby.llm.linking import link_members
from passerby.llm.stored import stored
from passerby.llm.words import bind

# Every edit changes the number of at most two of these by one.
COUNTED = " eationrshldu"
# Lines are looked up among those whose lengths are in the same range of so many characters.
LENGTHS = 10


def segment_keys(line: Column, allowed: Callable[[Column], Column], max_edits: int, min_chars: int) -> Column:
    """Hashes of which a line shares at least one with every line within the edits ``allowed`` for the shorter length.

    A segment with n others before it, counted from its end of the line, need
    only be looked for up to n characters away: if more edits came before it,
    a later one is whole.
    """
    def keys(size: Column, part: Column) -> Column:
        def of_edits(edits: int) -> Column:
            width, found = F.floor(part * LENGTHS / (edits + 1)).cast("int"), []
            for n in range(edits + 1):
                from_start = n <= edits // 2
                before = n if from_start else edits - n
                start = width * n if from_start else size - width * (before + 1)
                found += [F.xxhash64(part, F.lit(n), F.substring(line, start + moved + 1, width)) for moved in range(-before, before + 1)]
            return F.array(*found)

        most = allowed(part * LENGTHS + LENGTHS - 1)
        return reduce(lambda other, edits: F.when(most == edits, of_edits(edits)).otherwise(other), range(1, max_edits + 1), of_edits(0))

    size = F.length(line)
    parts = F.sequence(F.floor(F.greatest(F.lit(min_chars), size - max_edits) / LENGTHS).cast("int"), F.floor(size / LENGTHS).cast("int"))
    return F.when(size >= min_chars, F.array_distinct(F.flatten(bind(size, lambda n: F.transform(parts, lambda part: keys(n, part))))))


def settle(lines: DataFrame, near: Callable[[Column, Column], Column], at_once: int = 16) -> DataFrame:
    """For every line the first one that stays and is ``near`` it, which may be the line itself: ``id``, ``stays``.

    ``lines`` has a group ``of`` similar lines, a struct ``first`` that orders
    them and holds their ``id``, and the text ``line``.  In each pass the first
    ``at_once`` open lines of every group are compared with each other, and all
    others with those of them that stay.
    """
    settled, open_lines = None, stored(lines, "open-lines")
    while not open_lines.isEmpty():
        order = F.row_number().over(Window.partitionBy("of").orderBy("first"))
        heads = open_lines.withColumn("turn", order).where(F.col("turn") <= at_once).groupBy("of").agg(
            F.array_sort(F.collect_list(F.struct("first", "line"))).alias("heads"))
        stay = F.aggregate("heads", F.slice("heads", 1, 0), lambda kept, x: F.when(
            F.exists(kept, lambda y: near(x["line"], y["line"])), kept).otherwise(F.concat(kept, F.array(x))))
        staying = heads.select(F.col("of").alias("group"), stay.alias("staying"))
        judged = stored(open_lines.join(staying, F.col("of") == F.col("group")).select("of", "first", "line", F.get(
            F.filter("staying", lambda y: near(F.col("line"), y["line"])), F.lit(0))["first"].alias("stays")), "judged-lines")
        done = judged.where(F.col("stays").isNotNull()).select("first.id", "stays")
        settled = done if settled is None else settled.unionAll(done)
        open_lines = judged.where(F.col("stays").isNull()).drop("stays")
    return lines.select("first.id", F.col("first").alias("stays")) if settled is None else settled


def drop_repeated_lines(docs: DataFrame, max_edits: int = 4, min_chars: int = 40, chars_per_edit: int = 30) -> DataFrame:
    """``docs`` (needs ``doc_id``, ``text``) without repeated lines, and with their number in ``lines_dropped``.

    Lines are compared whole and stay only where they first occur, by
    ``doc_id`` (null last) and place; documents that share an id, or have none,
    come in the order of a hash of their text.  They may differ by an edit for every
    ``chars_per_edit`` characters of the shorter one, by one at least and
    ``max_edits`` at most.  Lines shorter than
    ``min_chars`` go only when they repeat exactly, as an edit can turn one
    into another of different meaning.  Blank lines always stay.  Rows that
    agree in id and text are treated alike.  Null and empty texts stay as they
    are.
    """
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))
    whole = F.xxhash64("text")
    lines = docs.select(order.alias("doc"), whole.alias("whole"), F.explode(F.split("text", "\n")).alias("line")).where(
        F.col("line").rlike(r"[^\x20\x09-\x0D]")).withColumn("id", F.xxhash64("line"))

    def allowed(size: Column) -> Column:
        return F.least(F.lit(max_edits), F.greatest(F.lit(1), F.floor(size / chars_per_edit))).cast("int")

    keys = segment_keys(F.col("line"), allowed, max_edits, min_chars)
    distinct = stored(lines.select("id", "doc", "whole", keys.alias("keys")).groupBy("id", "keys").agg(
        F.min(F.struct("doc", "whole", "id")).alias("first"), F.count("*").alias("n")), "lines")

    members = distinct.select("id", F.explode("keys").alias("key"))
    shared = members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(members.join(shared, "key"), "segments")
    wanted = members.groupBy("id").agg(F.sum("n").alias("met"))
    letters = [(F.length("line") - F.length(F.replace("line", F.lit(c), F.lit("")))).alias(f"n{i}") for i, c in enumerate(COUNTED)]
    texts = stored(lines.join(wanted, "id").select("id", "line", "met").dropDuplicates(["id"]).select(
        "id", "line", F.struct("id", "met", F.length("line").alias("size"), *letters).alias("item")), "line-texts")
    members = members.join(texts.select("id", "item"), "id").select("key", "item")

    def plausible(x: Column, y: Column) -> Column:
        edits = allowed(F.least(x["size"], y["size"]))
        changed = reduce(add, [F.abs(x[f"n{i}"] - y[f"n{i}"]) for i in range(len(COUNTED))])
        return (F.abs(x["size"] - y["size"]) <= edits) & (changed <= 2 * edits)

    def near(x: Column, y: Column) -> Column:
        return F.call_function("levenshtein", x, y, allowed(F.least(F.length(x), F.length(y)))) >= 0

    def verified(pairs: DataFrame) -> DataFrame:
        left, right = (texts.select(F.col("id").alias(x), F.col("line").alias(f"{x}_line")) for x in ("a", "b"))
        return stored(pairs.join(right, "b").join(left, "a").where(near(F.col("a_line"), F.col("b_line"))).select("a", "b"), "similar-lines")

    linked = link_members(members, plausible, verified).select("node", F.col("component").alias("of"))
    similar = distinct.select("id", "first").join(linked, F.col("id") == F.col("node")).join(texts.select("id", "line"), "id")
    settled = settle(similar.select("of", "first", "line"), near)
    alone = distinct.where("n > 1").join(linked, F.col("id") == F.col("node"), "left_anti").select("id", F.col("first").alias("stays"))
    repeated = settled.unionAll(alone)

    here = (F.col("stays.doc") == F.col("doc")) & (F.col("stays.whole") == F.col("whole")) & (F.col("stays.id") == F.col("id"))
    marked = lines.select("doc", "whole", "id").join(repeated, "id").groupBy("doc", "whole").agg(
        F.collect_set(F.when(~here, F.col("id"))).alias("gone"), F.collect_set(F.when(here, F.col("id"))).alias("once"))
    keep = [c for c in docs.columns if c.lower() not in ("text", "lines_dropped")]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), "text", order.alias("of_doc"), whole.alias("of_text"))
    rows = rows.join(marked, (F.col("of_doc") == F.col("doc")) & (F.col("of_text") == F.col("whole")), "left")

    def kept(all_lines: Column) -> Column:
        ids = F.transform(all_lines, lambda x: F.xxhash64(x))
        return bind(ids, lambda h: F.filter(all_lines, lambda x, i: bind(h[i], lambda own: ~F.array_contains("gone", own) & (
            ~F.array_contains("once", own) | (F.array_position(h, own) == i + 1)))))

    before = F.split("text", "\n")
    after = F.when(F.col("gone").isNotNull(), bind(before, kept))
    return rows.withColumn("after", after).select(
        *[F.col("row")[c].alias(c) for c in keep],
        F.when(F.col("after").isNotNull(), F.array_join("after", "\n")).otherwise(F.col("text")).alias("text"),
        F.coalesce(F.size(before) - F.size("after"), F.lit(0)).cast("long").alias("lines_dropped")).select(
        *[c for c in docs.columns if c.lower() != "lines_dropped"], "lines_dropped")
