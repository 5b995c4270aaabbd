"""Fingerprints that keep every shingle hash below a fixed fraction of the hash range.

Because the fraction is fixed, fingerprints of parts can be united, and a
short document can be compared with a long one that contains it.  Half of the
hashes are kept, so that texts of a few dozen words still have enough of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Hashes have this many bits, written as 12 hexadecimal digits.
HASH_BITS = 48
WHITE = r"[\x20\x09-\x0D]+"


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def fingerprint(text: Column, width: int = 5, one_in: int = 2) -> Column:
    """Sorted distinct hashes of the ``width``-word shingles, one in ``one_in`` of them.

    A text of fewer words is one shingle.  If no hash lies below the fraction,
    the least one stands in, so only a text without words (or a null one) has
    an empty fingerprint.  A stand-in tells equal texts from others, but is no
    sample: ``containment`` and ``united`` leave it out.
    """
    words = F.transform(F.filter(F.split(F.coalesce(text, F.lit("")), WHITE), lambda w: w != ""), lambda w: F.xxhash64(w))

    def shingles(h: Column) -> Column:
        last = F.greatest(F.size(h) - width, F.lit(0)) + 1
        hashed = F.transform(F.sequence(F.lit(1), last), lambda i: F.shiftrightunsigned(F.xxhash64(F.slice(h, i, width)), 64 - HASH_BITS))
        return F.when(F.size(h) > 0, hashed).otherwise(F.array().cast("array<bigint>"))

    def low(s: Column) -> Column:
        kept = F.filter(s, lambda x: x < F.lit((1 << HASH_BITS) // one_in))
        return _let(kept, lambda k: F.when((F.size(k) > 0) | (F.size(s) == 0), F.sort_array(F.array_distinct(k))).otherwise(F.array(F.array_min(s))))

    return _let(_let(words, shingles), low)


def as_text(prints: Column) -> Column:
    return F.array_join(F.transform(prints, lambda x: F.lpad(F.lower(F.hex(x)), HASH_BITS // 4, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two texts from their fingerprints; 1 when both are empty."""
    shared = F.size(F.array_intersect(a, b))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(shared / (F.size(a) + F.size(b) - shared))


def _sampled(prints: Column, one_in: int) -> Column:
    """The hashes below the fraction, without a stand-in."""
    return F.filter(prints, lambda x: x < F.lit((1 << HASH_BITS) // one_in))


def containment(a: Column, b: Column, one_in: int = 2) -> Column:
    """Estimated part of the first text's shingles that the second one has.

    Null, for unknown, when no hash of the first lies below the fraction.
    """
    return _let(_sampled(a, one_in), lambda s: F.when(F.size(s) > 0, F.size(F.array_intersect(s, b)) / F.size(s)))


def united(a: Column, b: Column, one_in: int = 2) -> Column:
    """The fingerprint of the shingles of both texts together."""
    least = lambda all_: F.when(F.size(all_) > 0, F.array(F.array_min(all_))).otherwise(all_)
    return _let(F.array_union(a, b), lambda u: _let(_sampled(u, one_in), lambda s: F.when(F.size(s) > 0, F.sort_array(s)).otherwise(least(u))))


def with_next(docs: DataFrame, columns: list[str], prepare=lambda rows: rows) -> DataFrame:
    """Add ``next_<column>`` of the next document by descending ``doc_id``; the first follows the last.

    Documents are dealt to ranges of ids, and each range also gets the first
    document of the next one, so no task sees more than its range.  Null ids
    come last; equal ids follow a hash of the first of ``columns``.  ``prepare``
    adds further columns once the documents are dealt.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)] or [0.5], 100 * parts)).first()[0] or []
    cuts = F.array(*map(F.lit, sorted(set(cuts)))).cast("array<bigint>")
    ranged = docs.withColumn("_range", F.coalesce(F.size(F.filter(cuts, lambda c: c < F.col("doc_id"))), F.lit(0)))
    ranged = ranged.withColumn("_tie", F.xxhash64(columns[0])).withColumn("_guest", F.lit(False))
    # One document for each range: the first in order.
    top = ranged.groupBy("_range").agg(F.max(F.struct("doc_id", "_tie")).alias("top"))
    above = Window.orderBy(F.desc("_range"))
    top = top.withColumn("_host", F.coalesce(F.lag("_range").over(above), F.min("_range").over(Window.partitionBy())))
    at_top = (F.col("doc_id").eqNullSafe(F.col("top.doc_id"))) & (F.col("_tie") == F.col("top._tie"))
    guests = ranged.join(F.broadcast(top), "_range").where(at_top)
    guests = guests.dropDuplicates(["_range"]).withColumn("_range", F.col("_host")).withColumn("_guest", F.lit(True))
    order = Window.partitionBy("_range").orderBy("_guest", F.desc_nulls_last("doc_id"), F.desc("_tie"))
    both = prepare(ranged.unionByName(guests.select(ranged.columns)))
    both = both.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
    return both.where("not _guest").drop("_range", "_tie", "_guest")


def edited_comparison(docs: DataFrame, width: int = 5, one_in: int = 2) -> DataFrame:
    """Fingerprint each document, an edited version of it, and compare both and the next document.

    The edited text has its last third of code points replaced by the start of
    the next document by descending id.  Null texts count as empty.  Returns
    ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next, held_in_edited``.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"))
    rows = with_next(rows, ["text", "print"], lambda r: r.withColumn("print", fingerprint(F.col("text"), width, one_in)))
    third = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - third), F.substring("next_text", F.lit(1), third))
    rows = rows.withColumn("edited", edited)
    rows = rows.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        "print",
        "next_print",
        fingerprint(F.col("edited"), width, one_in).alias("edited_print"),
    )
    return rows.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text(F.col("print")).alias("fingerprint"),
        as_text(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next"),
        containment(F.col("print"), F.col("edited_print"), one_in).alias("held_in_edited"),
    )
