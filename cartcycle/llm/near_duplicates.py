"""Near-duplicate documents by 64-bit fingerprints of their shingles.

Fingerprints that differ in at most four bits agree in at least four of their
eight bytes. An index keyed by every choice of four byte positions and the
bytes there therefore brings each such pair together. Candidates count the
bytes they share, and those with enough are verified bit by bit. Equal
fingerprints are merged first, large index entries are split by further bits in
five ways, of which one keeps each such pair, and an index entry passes on only enough links
to join what belongs together, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcycle.llm.components import smallest_reachable
from cartcycle.llm.frames import slices, stored

#: Every fifth bit, from each of five starts: four differing bits leave one of the parts equal.
PARTS = [sum(1 << b for b in range(start, 64, 5)) for start in range(5)]
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str | None, shingle: int = 4, seed: int = 42) -> int:
    """The majority of each bit over the hashes of all shingles; 0 without words."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    hash_of = xxhash.xxh64_intdigest
    hashes = [hash_of(joined[a : b - 1], seed) for a, b in zip(starts, ends[shingle - 1 :] or ends[-1:])]
    bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    major = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(major, bitorder="little").view("<u8")[0])


def _joined(members: np.ndarray, most_bits: int, least_bytes: int, block: int = 1 << 22) -> list[tuple[int, int]]:
    """Links that connect the members of one index entry exactly as all their pairs would."""
    links = []
    left = members
    while len(left) > 1:  # grow one component from its first member, then go on with the rest
        reached, left = left[:1], left[1:]
        root = reached[0]
        while len(reached) and len(left):
            near = np.zeros(len(left), dtype=bool)
            step = max(1, block // len(left))
            for k in range(0, len(reached), step):
                near |= _near(reached[k : k + step, None], left[None, :], most_bits, least_bytes).any(axis=0)
            reached, left = left[near], left[~near]
            links += [(root, x) for x in reached]
    return links


def _near(a: np.ndarray, b: np.ndarray, most_bits: int, least_bytes: int) -> np.ndarray:
    """Whether fingerprints share enough positional bytes and differ in few enough bits."""
    differ = a ^ b
    near = np.bitwise_count(differ) <= most_bits
    at = np.nonzero(near)
    same = (differ[at].view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
    near[at] = same >= least_bytes
    return near


def near_links(prints: DataFrame, most_bits: int = 4, large: int = 8_192) -> DataFrame:
    """Links (a, b) that connect the distinct ``fingerprint`` longs at ``most_bits`` or fewer differing bits.

    Index entries of about ``large`` fingerprints or more, by the count of one in
    sixteen, are split by a second key.
    """
    least_bytes = 8 - most_bits
    if not 1 <= least_bytes <= 4:
        raise ValueError("the index serves distances of 4 to 7 bits")

    def piece(positions: tuple[int, ...]) -> str:
        return " | ".join(f"shiftleft(shiftrightunsigned(fingerprint, {8 * p}) & 255L, {8 * k})" for k, p in enumerate(positions))

    keys = [f"{k}L << 32 | {piece(p)}" for k, p in enumerate(combinations(range(8), least_bytes))]
    index = prints.selectExpr(f"explode(array({', '.join(keys)})) AS key", "fingerprint")
    if most_bits < len(PARTS):
        counted = index.where(F.pmod(F.xxhash64("fingerprint"), F.lit(16)) == 0).groupBy("key").count()
        split = stored(counted.where(F.col("count") >= large / 16).select("key", F.lit(True).alias("split")), "large_entries")
        parts = [f"xxhash64(key, {k}, fingerprint & {mask - (mask >> 63 << 64)}L)" for k, mask in enumerate(PARTS)]
        index = index.join(split, "key", "left").selectExpr(f"explode(if(split, array({', '.join(parts)}), array(key))) AS key", "fingerprint")

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(keys: np.ndarray, members: np.ndarray) -> Iterator[pa.RecordBatch]:
            starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
            sizes = np.diff(starts, append=len(keys))
            two = starts[sizes == 2]
            a, b = members[two], members[two + 1]
            near = _near(a, b, most_bits, least_bytes)
            pairs = [(a[near], b[near])]
            for s, n in zip(starts[sizes > 2], sizes[sizes > 2]):
                if links := _joined(members[s : s + n], most_bits, least_bytes):
                    pairs.append(tuple(np.array(links, dtype=np.uint64).T))
            a, b = (np.concatenate(x).view(np.int64) for x in zip(*pairs))
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        keys, members = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.uint64)]
        for batch in batches:
            new = batch.column(0).to_numpy()
            if not len(new):
                continue
            keys.append(new)
            members.append(batch.column(1).to_numpy().view(np.uint64))
            if len(keys[-2]) and new[0] == new[-1] == keys[-2][-1]:
                continue  # still the same entry
            k, m = np.concatenate(keys), np.concatenate(members)
            cut = np.searchsorted(k, k[-1])  # the last entry may go on in the next batch
            yield from found(k[:cut], m[:cut])
            keys, members = [k[cut:]], [m[cut:]]
        yield from found(np.concatenate(keys), np.concatenate(members))

    return index.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, most_bits: int = 4) -> DataFrame:
    """Group the documents of ``docs`` (doc_id, text) whose fingerprints are linked, directly or through others.

    Returns one row per document: doc_id, text_hash (of its text), fingerprint
    and root (longs; root is the same for a whole group), component_id (the
    smallest doc_id of the group). A null or blank text has fingerprint 0 and is
    linked like any other. A null doc_id stays null and counts for component_id
    only if its whole group has none; repeated rows are answered as often as they
    occur.
    """

    def prints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = np.array([fingerprint(t, shingle) for t in batch.column(1).to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(found.view(np.int64))], names=["doc_id", "text_hash", "fingerprint"])

    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    rows = stored(rows.mapInArrow(prints, "doc_id long, text_hash long, fingerprint long"), "fingerprints")
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    roots = smallest_reachable(near_links(distinct.select("fingerprint"), most_bits))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "doc_id", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    groups = rooted.join(smallest, "root").select("fingerprint", "root", "component_id")
    return rows.join(groups, "fingerprint").select("doc_id", "text_hash", "fingerprint", "root", "component_id")


def one_of_each(docs: DataFrame, shingle: int = 4, most_bits: int = 4) -> DataFrame:
    """``docs`` (doc_id, text and any more) with one document of each group, that of the smallest doc_id.

    All columns stay as they are, whatever their names. Of repeated rows one stays,
    and of documents without a doc_id only one whose group has no other.
    """
    first = F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_hash"))
    kept = near_duplicates(docs, shingle, most_bits).groupBy("root").agg(first.alias("first"))
    kept = kept.select(F.coalesce("first.doc_id", F.lit(0)).alias("kept_id"), F.isnull("first.doc_id").alias("kept_null"), F.col("first.text_hash").alias("kept_hash"))
    keys = [F.coalesce("doc_id", F.lit(0)), F.isnull("doc_id"), F.xxhash64("text")]
    keyed = docs.select(F.struct("*").alias("document"), *[k.alias(name) for name, k in zip(kept.columns, keys)])
    return keyed.join(kept, kept.columns, "left_semi").dropDuplicates(kept.columns).select("document.*")
