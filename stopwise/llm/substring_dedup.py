"""Removal of byte strings that occur earlier in the corpus.

Every string of ``length`` bytes has an anchor: the place inside it where a
short stretch of bytes has the least hash.  Equal strings have equal anchors,
so only places with equal anchor bytes need to meet.  Neighbouring strings
with one anchor are handled together as a span.

Spans that are wholly equal to an earlier one are covered by an aggregation,
which takes spans as equal when two 64-bit hashes of them agree.
The others that share an anchor, at the edges of repeated passages, are parted
by the bytes next to it that all their strings hold, so that different passages
around one common anchor are apart.  Each part goes through a suffix sort: a merge sort whose comparisons find the common extension of two
suffixes by binary search over prefix hashes.  Runs in the sorted order, with
the bytes before the anchor, give the classes of equal strings; here the bytes
themselves are compared before anything is removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopwise.llm.key_filter import build_filter, passes
from stopwise.llm.word_hashes import blocks, mix, powers, prefix_hashes, span_hashes, text_bytes
from stopwise.session import brief_shuffles, scratch_path

#: Bytes of an anchor.
SEED = 20
#: A number for a span's document and start, to skip others in a scan.
PLACE = "doc ^ shiftleft(cast(start as bigint), 8)"
#: Bytes of spans that are sorted at once, unless those of one part are more; the sort takes about 45 times as much.
SORTED_AT_ONCE = 4 << 20


@dataclass
class Spans:
    """Runs of ``count`` neighbouring strings, the first at ``start``, that have the anchor at ``anchor``."""

    text: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    seed: np.ndarray
    whole: np.ndarray


def spans(texts: list[bytes], length: int) -> tuple[Spans, bytes]:
    """The spans of all texts of one block, with places in the joined texts, which are returned too."""
    joined = b"".join(texts)
    size = np.array([len(t) for t in texts], dtype=np.int64)
    first = np.cumsum(size) - size
    p = prefix_hashes(np.frombuffer(joined, dtype=np.uint8))
    n = max(len(joined) - SEED + 1, 0)
    at = np.arange(n, dtype=np.int64)
    seeds = span_hashes(p, at, at + SEED)
    # The place in the low bits settles ties for the leftmost, whatever the text's own place.
    low = np.uint64((1 << max(len(joined), 1).bit_length()) - 1)
    least, wide = (seeds & ~low) | at.astype(np.uint64), 1
    reach = length - SEED + 1
    while wide < reach:
        step = min(wide, reach - wide)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        wide += step
    text = np.repeat(np.arange(len(texts)), np.maximum(size - length + 1, 0))
    inside = np.maximum(size - length + 1, 0)
    begins = np.arange(len(text)) - np.repeat(np.cumsum(inside) - inside, inside) + first[text]
    anchor = (least[begins] & low).astype(np.int64)
    new = np.ones(len(text), dtype=bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    head = np.flatnonzero(new)
    count = np.diff(np.append(head, len(text)))
    start, anchor = begins[head], anchor[head]
    return Spans(text[head], start, count, anchor, seeds[anchor], span_hashes(p, start, start + count - 1 + length)), joined


def _scan(docs: DataFrame, length: int, wanted: np.ndarray | None = None, places: np.ndarray | None = None) -> DataFrame:
    """Spans of ``docs(doc_id, doc, text)`` whose anchor passes ``wanted``; those that pass ``places`` with their bytes."""
    shared = docs.sparkSession.sparkContext.broadcast((wanted, places))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, chosen = shared.value
        for batch in batches:
            texts, doc = text_bytes(batch.column("text")), batch.column("doc").to_numpy()
            for a, b in blocks(texts):
                s, joined = spans(texts[a:b], length)
                first = np.cumsum([0, *map(len, texts[a:b])])[s.text]
                place = doc[a + s.text] ^ ((s.start - first) << 8)  # as in PLACE
                keep = np.arange(len(place)) if anchors is None else np.flatnonzero(passes(anchors, s.seed))
                if chosen is not None:
                    keep = keep[passes(chosen, place[keep])]
                columns = {
                    "seed": s.seed[keep].view(np.int64),
                    "whole": s.whole[keep].view(np.int64),
                    "doc_id": batch.column("doc_id").take(pa.array(a + s.text[keep])),
                    "doc": doc[a + s.text[keep]],
                    "start": (s.start - first)[keep].astype(np.int32),
                    "count": s.count[keep].astype(np.int32),
                }
                if chosen is not None:
                    columns["anchor"] = (s.anchor - s.start)[keep].astype(np.int32)
                    ends = s.start + s.count - 1 + length
                    columns["bytes"] = pa.array([joined[x:y] for x, y in zip(s.start[keep], ends[keep], strict=True)], pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    schema = "seed bigint, whole bigint, doc_id bigint, doc bigint, start int, count int"
    return docs.mapInArrow(run, schema + ", anchor int, bytes binary" * (places is not None))


def common_extension(p: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many bytes the suffixes at ``a`` and ``b`` share, up to ``most``, by binary search over prefix hashes."""
    _, down = powers(len(p))
    low, high = np.zeros(len(a), dtype=np.int64), most.astype(np.int64).copy()
    while (low < high).any():
        half = (low + high + 1) >> 1
        same = (p[a + half] - p[a]) * down[a] == (p[b + half] - p[b]) * down[b]
        low, high = np.where(same, half, low), np.where(same, high, half - 1)
    return low


def sort_suffixes(data: np.ndarray, p: np.ndarray, at: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Order of the suffixes that begin at ``at`` and have ``size`` bytes, by merge sort.

    All merges of one turn run together: each suffix finds its rank in the
    neighbouring sorted run by binary search.
    """
    n, order = len(at), np.arange(len(at))

    def before(x: np.ndarray, y: np.ndarray, ties: np.ndarray) -> np.ndarray:
        most = np.minimum(size[x], size[y])
        same = common_extension(p, at[x], at[y], most)
        end = same == most
        i, j = np.minimum(at[x] + same, len(data) - 1), np.minimum(at[y] + same, len(data) - 1)
        return np.where(end, (size[x] < size[y]) | ((size[x] == size[y]) & ties), data[i] < data[j])

    width = 1
    while width < n:
        slot = np.arange(n)
        run = slot // width
        own = run * width
        low = np.minimum((run ^ 1) * width, n)
        high = np.minimum(low + width, n)
        other = low.copy()
        left = run % 2 == 1  # elements of the right run let equal ones of the left run go first
        while (open_ := np.flatnonzero(low < high)).size:
            half = (low[open_] + high[open_]) >> 1
            less = before(order[half], order[open_], left[open_])
            low[open_] = np.where(less, half + 1, low[open_])
            high[open_] = np.where(less, high[open_], half)
        merged = np.empty_like(order)
        merged[np.minimum(own, (run & ~1) * width) + (slot - own) + (low - other)] = order
        order, width = merged, width * 2
    return order


def repeated_strings(fragments: list[bytes], anchor: np.ndarray, count: np.ndarray, length: int) -> np.ndarray:
    """``covered[i, j]``: whether string j of span i also occurs in an earlier span of the list."""
    size = np.array([len(f) for f in fragments], dtype=np.int64)
    first = np.cumsum(size) - size
    data = np.frombuffer(b"".join(fragments), dtype=np.uint8)
    p, at = prefix_hashes(data), first + anchor
    right = np.minimum(size - anchor, length)
    order = sort_suffixes(data, p, at, right)
    shared = np.zeros(len(order), dtype=np.int64)
    shared[1:] = common_extension(p, at[order[:-1]], at[order[1:]], np.minimum(right[order[:-1]], right[order[1:]]))
    covered = np.zeros((len(fragments), int(count.max())), dtype=bool)
    for back in range(length - SEED + 1):
        run = np.empty(len(order), dtype=np.int64)
        run[order] = np.cumsum(shared < length - back)
        here = np.flatnonzero((anchor >= back) & (anchor - back < count))
        if not len(here):
            continue
        klass = mix(span_hashes(p, at[here] - back, at[here]) ^ mix(run[here].astype(np.uint64)))
        by = np.argsort(klass, kind="stable")
        fresh = np.ones(len(by), dtype=bool)
        fresh[1:] = klass[by][1:] != klass[by][:-1]
        earliest = here[by][np.flatnonzero(fresh)[np.cumsum(fresh) - 1]]
        later, earliest = here[by][~fresh], earliest[~fresh]
        for i in range(0, len(later), 20_000):
            x, y = later[i : i + 20_000], earliest[i : i + 20_000]
            offset = np.arange(length)
            same = (data[(at[x] - back)[:, None] + offset] == data[(at[y] - back)[:, None] + offset]).all(axis=1)
            covered[x[same], (anchor[x] - back)[same]] = True
    return covered


def _parts(spans_: DataFrame, length: int) -> DataFrame:
    """Cut each span in two and name the ``part`` of each piece by bytes that all its strings hold.

    Strings with at least half of their other bytes before the anchor hold
    that half, and the others hold as many behind it.  Equal strings have
    equal parts.
    """
    half = (length - SEED) // 2
    early = F.greatest(F.lit(0), F.least(F.col("count"), F.col("anchor") - half + 1))

    def piece(begin: Column, end: Column, at: Column, size: int) -> Column:
        return F.struct(
            F.xxhash64(F.lit(size), F.substring("bytes", at + 1, F.lit(size))).alias("part"),
            (F.col("start") + begin).alias("start"),
            (end - begin).alias("count"),
            (F.col("anchor") - begin).alias("anchor"),
            F.substring("bytes", begin + 1, end - begin + length - 1).alias("bytes"),
        )

    before = piece(F.lit(0), F.col("early"), F.col("anchor") - half, half + SEED)
    behind = piece(F.col("early"), F.col("count"), F.col("anchor"), length - half + 1)
    pieces = spans_.withColumn("early", early).select("doc_id", "doc", F.explode(F.array(before, behind)).alias("piece"))
    return pieces.select("piece.part", "doc_id", "doc", "piece.start", "piece.count", "piece.anchor", "piece.bytes").where("count > 0")


def _edges(length: int):
    """For spans sorted by part and place in the corpus: ``(doc, start, stop)`` of bytes that repeat earlier ones."""

    def found(table: pa.Table) -> pa.RecordBatch:
        part = table["part"].to_numpy()
        like = part[1:] == part[:-1]
        table = table.filter(pa.array(np.append(like, False) | np.append(False, like)))  # one alone repeats nothing
        if not len(table):
            return pa.RecordBatch.from_pydict({"doc": pa.array([], pa.int64()), "start": pa.array([], pa.int32()), "stop": pa.array([], pa.int32())})
        count = table["count"].to_numpy().astype(np.int64)
        covered = repeated_strings(table["bytes"].to_pylist(), table["anchor"].to_numpy().astype(np.int64), count, length)
        edge = np.diff(np.pad(covered.astype(np.int8), ((0, 0), (1, 1))), axis=1)
        (i, a), (_, b) = np.nonzero(edge == 1), np.nonzero(edge == -1)
        start = table["start"].to_numpy()[i]
        columns = {"doc": table["doc"].to_numpy()[i], "start": (start + a).astype(np.int32), "stop": (start + b - 1 + length).astype(np.int32)}
        return pa.RecordBatch.from_pydict(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            size += batch.nbytes
            if size >= SORTED_AT_ONCE:
                table = pa.Table.from_batches(held)
                part = table["part"].to_numpy()
                cut = int(np.searchsorted(part, part[-1]))  # the last part may go on in the next batch
                if cut:
                    yield found(table.slice(0, cut))
                    held = table.slice(cut).to_batches()
                    size = sum(b.nbytes for b in held)
        if held:
            yield found(pa.Table.from_batches(held))

    return run


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written once as a compressed table in the shared folder."""
    path = scratch_path(rows.sparkSession, name)
    with brief_shuffles(rows.sparkSession):
        rows.select("*").write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for each row of ``docs(doc_id, text, ...)``.

    A byte is removed when a string of ``length`` bytes that covers it also
    starts earlier: in a document of smaller id, or further ahead in the same
    one.  ``n_spans`` counts the stretches removed and ``kept`` holds the bytes
    that are left, which may begin or end inside a character.  Null texts count
    as empty.  A null id comes before all others; among equal ids a hash of the
    text decides, and rows equal in both are judged as one document.
    """
    docs = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("doc"), F.col("text").cast("string"))
    seeds = _scan(docs, length).groupBy("seed").count().where("count > 1")
    found = _stored(_scan(docs, length, build_filter(seeds, "seed")), "repeated-spans")
    first = found.groupBy("seed", "whole").agg(F.min(F.struct("doc_id", "doc", "start")).alias("first"))
    first = _stored(first.select("seed", "whole", "first.doc", "first.start"), "first-spans")
    equal = (
        found.alias("f")
        .join(first.alias("e"), ["seed", "whole"])
        .where("f.doc != e.doc or f.start != e.start")
        .select("f.doc", "f.start", (F.col("f.start") + F.col("count") - 1 + length).alias("stop"))
    )
    several = first.groupBy("seed").count().where("count > 1").select("seed")
    edge = _stored(first.join(several, "seed", "left_semi").select("seed", "doc", "start"), "edge-spans")
    sought = _scan(docs, length, build_filter(edge, "seed"), build_filter(edge.select(F.expr(PLACE).alias("place")), "place"))
    sought = sought.join(edge, ["seed", "doc", "start"], "left_semi").dropDuplicates(["seed", "doc", "start"])
    sought = _parts(sought, length).repartition("part").sortWithinPartitions("part", "doc_id", "doc", "start")
    parts = sought.mapInArrow(_edges(length), "doc bigint, start int, stop int")
    cuts = equal.distinct().unionByName(parts).groupBy("doc").agg(F.collect_list(F.struct("start", "stop")).alias("cuts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans_ in zip(text_bytes(batch.column("text")), batch.column("cuts").to_pylist(), strict=True):
                change = np.zeros(len(text) + 1, dtype=np.int64)
                for s in spans_ or ():
                    change[s["start"]] += 1
                    change[s["stop"]] -= 1
                gone = np.cumsum(change[:-1]) > 0
                kept = np.frombuffer(text, dtype=np.uint8)[~gone].tobytes()
                runs = int((np.diff(np.concatenate([[0], gone.astype(np.int8)])) == 1).sum())
                out.append((len(text), int(gone.sum()), runs, kept))
            columns = list(zip(*out, strict=True)) or [[], [], [], []]
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = docs.join(cuts, "doc", "left").select("doc_id", "text", "cuts")
    return joined.mapInArrow(cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
