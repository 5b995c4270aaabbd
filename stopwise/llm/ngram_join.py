"""Near-duplicate documents by an exact Jaccard join on word shingles.

Documents are put in one group when their rarest shingles (the prefix that a
partner must meet) and their set sizes are equal.  Groups that share a prefix
shingle and pass the length and position bounds are compared, then expanded to
their different sets and verified on the whole sets.

The order of shingles that defines a prefix may be any fixed one, so it uses
counts per hash bucket: a table of fixed size that places shingles shared by
many documents last, where prefixes seldom reach them.

A shingle that many near copies share would still yield all their pairs.  The
join therefore runs twice.  The first turn compares each group only with the
shingle's most central one, which links almost all copies.  The second
compares the pairs that are left between different components, so no link
that could join two components is ever missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopwise.llm.components import connected_components
from stopwise.llm.key_filter import build_filter, passes
from stopwise.llm.word_hashes import mix, shingle_sets, text_bytes
from stopwise.session import settle

#: Entries of the table of shingle counts (4 MB on each executor).
COUNT_BUCKETS = 1 << 19
#: Parts of the histogram of a set; histograms bound how much two sets can share.
BINS = 64


def shingle_counts(docs: DataFrame, width: int, buckets: int = COUNT_BUCKETS) -> np.ndarray:
    """How many (document, shingle) pairs of all ``docs(text)`` fall in each hash bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for s in shingle_sets(text_bytes(batch.column("text")), width):
                np.add.at(total, (s & np.uint64(buckets - 1)).astype(np.int64), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used.astype(np.int32), "n": total[used]})

    rows = docs.select("text").mapInArrow(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, dtype=np.int64)
    got = rows.toArrow()
    out[got["bucket"].to_numpy()] = got["n"].to_numpy()
    return out


def _set_key(s: np.ndarray) -> bytes:
    """128 bits that name a set of shingle hashes."""
    n = np.uint64(len(s))
    low = mix(s).sum(dtype=np.uint64) + n
    high = mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64) ^ n
    return int(low).to_bytes(8, "little") + int(high).to_bytes(8, "little")


def signatures(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: set size, set key, histogram and the prefix in order of rarity.

    ``text_hash`` tells rows of one id with different texts apart.
    """
    counts = docs.sparkSession.sparkContext.broadcast(shingle_counts(docs, width))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank = counts.value
        for batch in batches:
            sizes, keys, bins, prefixes = [], [], [], []
            for s in shingle_sets(text_bytes(batch.column("text")), width):
                n = len(s)
                sizes.append(n)
                keys.append(_set_key(s))
                bins.append(np.bincount((s >> np.uint64(58)).astype(np.int64), minlength=BINS).astype(np.int32))
                order = np.argsort(rank[(s & np.uint64(len(rank) - 1)).astype(np.int64)], kind="stable")
                prefixes.append(s[order[: n - -(-n * percent // 100) + 1]].astype(np.int64) if n else [])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_hash"),
                    pa.array(sizes, pa.int64()),
                    pa.array(keys, pa.binary()),
                    pa.array(bins, pa.list_(pa.int32())),
                    pa.array(prefixes, pa.list_(pa.int64())),
                ],
                names=["doc_id", "text_hash", "n", "set_key", "bins", "prefix"],
            )

    schema = "doc_id bigint, text_hash bigint, n bigint, set_key binary, bins array<int>, prefix array<bigint>"
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(sign, schema)


def _meeting(signed: DataFrame) -> DataFrame:
    """Add ``group``, and keep of each prefix the ``(pos, shingle)`` that another document's prefix may have too.

    Most rare shingles occur once in a corpus and can meet no partner.  They
    are counted by Spark and left out through a bitmap of fixed size, which
    may let some of them pass but never loses one that is shared.
    """
    several = signed.select(F.explode("prefix").alias("shingle")).groupBy("shingle").count().where("count > 1")
    shared = signed.sparkSession.sparkContext.broadcast(build_filter(several, "shingle"))

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("prefix")
            first = lists.offsets.to_numpy()
            flat = lists.flatten().to_numpy()
            place = np.arange(len(flat)) - np.repeat(first[:-1] - first[0], np.diff(first))
            keep = passes(shared.value, flat)
            bounds = np.concatenate([[0], np.cumsum(keep)])[first - first[0]]
            pairs = pa.StructArray.from_arrays([pa.array(place[keep].astype(np.int32)), pa.array(flat[keep])], names=["pos", "shingle"])
            pruned = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pairs)
            others = [c for c in batch.schema.names if c != "prefix"]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in others], pruned], names=[*others, "prefix"])

    rows = signed.select("doc_id", "n", "set_key", "bins", F.xxhash64("n", "prefix").alias("group"), "prefix")
    schema = "doc_id bigint, n bigint, set_key binary, bins array<int>, group bigint, prefix array<struct<pos:int,shingle:bigint>>"
    return rows.mapInArrow(prune, schema)


def _needed(n: str, m: str, percent: int) -> str:
    """Least number of shared shingles that links sets of these sizes, in SQL."""
    return f"ceil({percent} * ({n} + {m}) / {100 + percent}D)"


def _verified(docs: DataFrame, sets: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of set keys whose sets are alike enough, judged on the whole sets."""

    def side(x: str) -> DataFrame:
        return sets.select(*[F.col(c).alias(f"{c}_{x}") for c in ("n", "bins", "doc_id")], F.col("set_key").alias(x))

    apart = "aggregate(zip_with(bins_a, bins_b, (x, y) -> abs(x - y)), 0, (s, x) -> s + x)"
    close = settle(
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .where(f"{apart} <= n_a + n_b - 2 * {_needed('n_a', 'n_b', percent)}")
        .select("a", "b", "n_a", "n_b", "doc_id_a", "doc_id_b")
    )
    ends = close.select(F.explode(F.array("doc_id_a", "doc_id_b")).alias("doc_id"))
    wanted = docs.sparkSession.sparkContext.broadcast(build_filter(ends, "doc_id"))

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(passes(wanted.value, batch.column("doc_id").to_numpy(zero_copy_only=False))))
            for at in range(0, batch.num_rows, 500):
                found = list(shingle_sets(text_bytes(batch.column("text").slice(at, 500)), width))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(at, 500),
                        pa.array([_set_key(s) for s in found], pa.binary()),
                        pa.array([s.astype(np.int64) for s in found], pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "set_key", "shingles"],
                )

    schema = "doc_id bigint, set_key binary, shingles array<bigint>"
    found = docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(whole_sets, schema)
    keys = close.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
    found = settle(found.join(keys, "set_key", "left_semi").dropDuplicates(["set_key"]).select("set_key", "shingles"))
    return settle(
        close.join(found.select(F.col("set_key").alias("a"), F.col("shingles").alias("of_a")), "a")
        .join(found.select(F.col("set_key").alias("b"), F.col("shingles").alias("of_b")), "b")
        .where(f"size(array_intersect(of_a, of_b)) >= {_needed('n_a', 'n_b', percent)}")
        .select("a", "b")
    )


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, text_hash, component)`` for each row of ``docs(doc_id, text, ...)``.

    Two documents are linked when their sets of ``width``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100.  ``component_id`` is the
    smallest ``doc_id`` that links lead to, the document's own included.
    ``component`` also tells components apart that hold rows of one id.

    A null text counts as empty.  Texts without words are linked with nothing,
    not even with each other; a text of fewer than ``width`` words is one
    shingle.  Rows without a ``doc_id`` are returned with a null component and
    link nothing.  Rows that repeat a ``doc_id`` are judged by their own text.
    """
    signed = settle(signatures(docs, width, percent))
    filled = signed.where("n > 0 and doc_id is not null")
    # Equal sets are one entry from here on, so copies cost nothing in the join.
    same = [F.first(c).alias(c) for c in ("n", "bins", "group", "prefix")]
    sets = settle(_meeting(filled).groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), *same))

    # Turn 1: groups of equal size and prefix; each shingle's groups against its most central one.
    member = sets.select("set_key", "n", "group", "prefix")
    group = member.groupBy("group", "n").agg(F.min(F.struct("set_key", "prefix")).alias("head"))
    group = group.select("group", "n", F.col("head.set_key").alias("head"), F.col("head.prefix").alias("prefix"))
    entry = group.select("group", "n", F.inline("prefix"))
    center = entry.groupBy("shingle").agg(
        F.min(F.struct("pos", "group", "n")).alias("c"), F.count(F.lit(1)).alias("groups")
    ).where("groups > 1")
    fits = f"least(n - pos, c.n - c.pos) >= {_needed('n', 'c.n', percent)}"
    met = entry.join(center, "shingle").where("group != c.group").where(fits).select(F.col("c.group").alias("center"), "group")
    met = met.distinct().join(group.select(F.col("group").alias("center"), F.col("head").alias("a")), "center").select("a", "group")
    own = group.select(F.col("head").alias("a"), "group")
    pairs = met.unionByName(own).distinct().join(member.select("group", F.col("set_key").alias("b")), "group")
    pairs = settle(pairs.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    links = _verified(docs, sets, pairs, width, percent)
    tied = connected_components(links)

    # Turn 2: what shares a prefix shingle but is not in one component yet.
    placed = sets.join(tied.withColumnRenamed("node", "set_key"), "set_key", "left")
    # Postings carry short hashes of keys; a pair that two keys share is only verified once more.
    component = F.xxhash64(F.coalesce("component", "set_key")).alias("component")
    placed = placed.select(F.xxhash64("set_key").alias("short"), "n", component, F.inline("prefix"))
    full = sets.select("set_key", F.xxhash64("set_key").alias("short"))
    main = (
        placed.groupBy("shingle")
        .agg(F.min(F.struct("pos", "component")).alias("m"), F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low != high")
        .select("shingle", F.col("m.component").alias("main"))
    )
    open_ = settle(placed.join(main, "shingle"))
    left = open_.where("component != main").alias("x")
    fits = f"least(x.n - x.pos, y.n - y.pos) >= {_needed('x.n', 'y.n', percent)}"
    rest = (
        left.join(open_.alias("y"), F.expr(f"x.shingle = y.shingle and x.component != y.component and {fits}"))
        .select(F.least("x.short", "y.short").alias("p"), F.greatest("x.short", "y.short").alias("q"))
        .distinct()
        .join(full.select(F.col("short").alias("p"), F.col("set_key").alias("k")), "p")
        .join(full.select(F.col("short").alias("q"), F.col("set_key").alias("l")), "q")
        .select(F.least("k", "l").alias("a"), F.greatest("k", "l").alias("b"))
        .join(pairs, ["a", "b"], "left_anti")
    )
    links = links.unionByName(_verified(docs, sets, rest, width, percent))

    tied = connected_components(links)
    named = sets.join(tied.withColumnRenamed("node", "set_key"), "set_key", "left")
    named = named.select("set_key", "doc_id", F.coalesce("component", "set_key").alias("component"))
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(least, "component").select("set_key", "component_id", "component")
    return (
        filled.select("doc_id", "n", "set_key", "text_hash")
        .join(named, "set_key")
        .select("doc_id", F.col("n").alias("n_shingles"), "component_id", "text_hash", "component")
        .unionByName(
            signed.where("n = 0 or doc_id is null").select(
                "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") == 0, F.col("doc_id")).alias("component_id"),
                "text_hash", F.lit(None).cast("binary").alias("component"),
            )
        )
    )


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` with one document of each component, that of the smallest id, and all its columns.

    Texts without words and rows without an id are no near duplicates and
    stay; rows that are equal in id and text are one document.
    """
    found = near_duplicates(docs, width, percent)
    linked = F.expr("n_shingles > 0 and doc_id is not null")
    one = found.where(linked).groupBy("component").agg(F.min(F.struct("doc_id", "text_hash")).alias("one")).select("one.*")
    stay = settle(one.unionByName(found.where(~linked).select("doc_id", "text_hash")).distinct())
    # Whole texts are shuffled once: repeated rows fall and the join meets its keys in one dealing of the rows.
    key = [F.coalesce("doc_id", F.lit(0)).alias("id"), F.isnull("doc_id").alias("no_id")]
    rows = docs.select(*key, F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row"))
    names = ["id", "no_id", "text_hash"]
    return rows.dropDuplicates(names).join(stay.select(*key, "text_hash"), names, "left_semi").select("row.*")
