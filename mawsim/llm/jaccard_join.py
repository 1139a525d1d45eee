"""Similarity join of texts on word n-grams, by T-occurrence search in inverted lists.

Two texts are linked when the Jaccard similarity of their sets of word n-grams
("shingles") reaches a threshold.  The join loses no link:

1. Texts with equal sets form one class and are compared once.
2. The shingles of a class are ordered rarest first.  Similar sets share
   several of the first ones (see ``_reach``), so classes that share such a
   shingle meet in a cell, named by the smallest class among them, and a class
   that shares too few with others is left out at once.
3. A cell is searched through inverted lists.  A partner must occur in at least
   T of a set's lists.  The short lists are merged and counted, the long ones
   are only probed, by binary search, for the partners still possible
   (DivideSkip; Li, Lu and Lu, 2008).
4. Links are joined to components.

A large cell is dealt into blocks and searched by pairs of blocks, so that no
task holds a hot group whole; a cell returns a spanning forest of its links
rather than all pairs.  Sets are compared by 64-bit hashes.

Defined results: a text with fewer words than a shingle is one shingle; a text
without words, or null, has no shingles and is linked with nothing; repeated
rows are linked with each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mawsim.llm import arrow_text
from mawsim.llm.components import connected_components
from mawsim.session import checkpoint_root

U = np.uint64
WHITE = np.isin(np.arange(256), [32, *range(9, 14)])
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256))
BYTES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)[LOWER]
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
# Powers for texts, or slices of short texts, of up to a million bytes.
POWERS = {base: np.cumprod(np.full(1 << 20, base, np.uint64)) for base in (BASE, INVERSE)}
# At most so many frequent shingles are put last; the number affects speed only.
FREQUENT = 1 << 17
# A frequent shingle is dealt into so many parts.
SALTS = 32
# Shingles that one task compares at a time.
BLOCK = 1 << 20
# Bits of the filter that keeps texts without a partner from being moved (16 MB).
FILTER_BITS = 27


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, from the first on."""
    return POWERS[base][:n] if n <= len(POWERS[base]) else np.cumprod(np.full(n, base, np.uint64))


def _distinct(s: np.ndarray) -> np.ndarray:
    """Sorted distinct values; for whole numbers, sorting is faster than the hash table of ``np.unique``."""
    s = np.sort(s)
    return s[np.append(True, s[1:] != s[:-1])] if len(s) else s


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the word n-grams of each text."""
    data, offsets = arrow_text.utf8(texts)
    sets = [np.empty(0, np.uint64)] * len(texts)
    if not len(data):
        return sets
    white, filled = WHITE[data], np.diff(offsets) > 0
    before, after = np.ones(len(data), bool), np.ones(len(data), bool)
    before[1:], after[:-1] = white[:-1], white[1:]
    before[offsets[:-1][filled]] = after[offsets[1:][filled] - 1] = True
    starts, ends = np.flatnonzero(~white & before), np.flatnonzero(~white & after) + 1
    # Polynomial hash of each word from running sums over all bytes.
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTES[data] * _powers(BASE, len(data)), out=running[1:])
    words = _mix((running[ends] - running[starts]) * _powers(INVERSE, len(data))[starts])
    first = np.searchsorted(starts, offsets)
    grams = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for k in range(size):
        grams = grams * U(BASE) + words[k:k + len(grams)]
    grams = _mix(grams)
    for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
        if b - a >= size:
            sets[i] = _distinct(grams[a:b - size + 1])
        elif b > a:
            whole = U(b - a)
            for w in words[a:b]:
                whole = _mix(np.array([whole], np.uint64))[0] ^ w
            sets[i] = _mix(np.array([whole], np.uint64))
    return sets


def _key(s: np.ndarray) -> int:
    """Hash of a whole set, as a signed integer."""
    return int(_mix(np.array([_mix(s ^ U(BASE)).sum() + U(len(s))], np.uint64)).view(np.int64)[0])


def _frequent(docs: DataFrame, text_col: str, size: int) -> np.ndarray:
    """Frequent shingles and their counts, as two rows sorted by shingle.

    A shingle is counted wherever it occurs in several texts of one slice, over
    all slices of the table.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow_text.slices(batches, text_col, 16 << 20):
            sets = {_key(s): s for part in arrow_text.slices(iter([batch]), text_col)
                    for s in shingle_sets(part.column(text_col), size) if len(s)}
            if sets:
                found, counts = np.unique(np.concatenate(list(sets.values())), return_counts=True)
                some = counts > 2
                yield pa.RecordBatch.from_arrays([pa.array(found[some].view(np.int64)), pa.array(counts[some])], ["s", "n"])

    rows = (docs.select(text_col).mapInArrow(count, "s long, n long").groupBy("s").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "s").limit(FREQUENT).toArrow())
    found, counts = rows.column("s").to_numpy().view(np.uint64), rows.column("n").to_numpy()
    order = np.argsort(found)
    return np.stack([found[order], counts[order].astype(np.uint64)])


def _rare_first(s: np.ndarray, frequent: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``length`` rarest shingles of a set, and whether each is frequent all the same."""
    if not frequent.shape[1]:
        return s[:length], np.zeros(len(s[:length]), bool)
    at = np.minimum(np.searchsorted(frequent[0], s), frequent.shape[1] - 1)
    counts = np.where(frequent[0][at] == s, frequent[1][at], U(0))
    first = np.lexsort((s, counts))[:length]
    return s[first], counts[first] > 0


def _reach(threshold: float, n: int) -> int:
    """How many of the rarest shingles of a set of ``n`` are shared out.

    Similar sets agree in ``threshold x n`` shingles at least.  Of their first
    ``n - ceil(threshold x n) + k`` they share k or more, where k is that of the
    smaller set; here k is a tenth of a set, plus one.
    """
    return n - math.ceil(threshold * n - 1e-9) + n // 10 + 1


class Lists:
    """Inverted lists of a block of sets, ordered by size, and the search for similar ones."""

    def __init__(self, sets: list[np.ndarray], threshold: float):
        self.threshold, self.sizes = threshold, np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        _, codes, lengths = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        self.owners = owner[np.argsort(codes, kind="stable")]
        self.ends = np.cumsum(lengths)
        self.starts, self.lengths = self.ends - lengths, lengths
        self.codes = np.split(codes, np.cumsum(self.sizes)[:-1])

    def partners(self, query: int) -> np.ndarray:
        """Earlier (not larger) sets similar to set ``query``."""
        size, codes = self.sizes[query], self.codes[query]
        needed = math.ceil(self.threshold * size - 1e-9)
        codes = codes[self.lengths[codes] > 1]
        if len(codes) < needed:
            return codes[:0]
        codes = codes[np.argsort(self.lengths[codes], kind="stable")]
        # Lists left out of the merge: the more, the fewer counts a candidate needs.
        skipped = min(int(needed / (0.02 * math.log2(self.lengths[codes[-1]] + 1) + 1)) // 2, needed - 1)
        short, long = codes[:len(codes) - skipped], codes[len(codes) - skipped:]
        lengths = self.lengths[short]
        ends = np.cumsum(lengths)
        entries = np.arange(ends[-1]) + np.repeat(self.starts[short] - (ends - lengths), lengths)
        counts = np.bincount(self.owners[entries], minlength=query + 1)[:query]
        found = np.flatnonzero(counts >= needed - skipped)
        found = found[self.sizes[found] >= self.threshold * size - 1e-9]
        counts = counts[found]
        for left, code in zip(range(len(long) - 1, -1, -1), long.tolist()):
            if not len(found):
                break
            owners = self.owners[self.starts[code]:self.ends[code]]
            at = np.minimum(np.searchsorted(owners, found), len(owners) - 1)
            counts = counts + (owners[at] == found)
            possible = counts + left >= needed
            found, counts = found[possible], counts[possible]
        union = size + self.sizes[found] - counts
        return found[counts >= self.threshold * union - 1e-9]


def forest(nodes: list[int], sets: list[np.ndarray], threshold: float) -> list[tuple[int, int]]:
    """Edges that connect all nodes linked with each other, directly or not."""
    unique = {n: s for n, s in zip(nodes, sets)}
    order = sorted(unique, key=lambda n: (len(unique[n]), n))
    if len(order) < 2:
        return []
    lists, parent = Lists([unique[n] for n in order], threshold), list(range(len(order)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for query in range(1, len(order)):
        for other in lists.partners(query).tolist():
            a, b = root(query), root(other)
            parent[max(a, b)] = min(a, b)
    return [(order[i], order[root(i)]) for i in range(len(order)) if root(i) != i]


def _with_partners(members: DataFrame, threshold: float, passes: int = 2) -> DataFrame:
    """Drop classes that share too few shingles to have a partner, and cells in which one is left alone."""
    # The partner may be smaller by the threshold, and its k with it.
    least = F.floor(F.floor(F.lit(threshold) * F.col("n_shingles")) / 10) + 1
    for _ in range(passes):
        # Only classes of similar size count as company: sizes agree within the threshold.
        band = F.floor(F.log("n_shingles") / -math.log(threshold)).cast("int")
        near = members.withColumn("band", F.explode(F.array(band - 1, band, band + 1)))
        company = near.groupBy("cell", "band").agg(F.count("*").alias("company")).filter("company > 1")
        members = members.withColumn("band", band).join(company, ["cell", "band"]).drop("band", "company")
        enough = members.groupBy("node", "n_shingles").agg(F.sum("n").alias("shared")).filter(F.col("shared") >= least)
        members = members.join(enough.select("node"), "node").checkpoint()
    return members


def _cells(docs: DataFrame, classes: DataFrame, threshold: float, size: int, id_col: str, text_col: str) -> DataFrame:
    """``(__id, cells)``: for one text of each class that may have partners, the cells it belongs to."""
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent(docs, text_col, size))

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in arrow_text.slices(batches, text_col):
            shingles, parts, nodes = [], [], []
            for s in shingle_sets(batch.column(text_col), size):
                node = _key(s) if len(s) else None
                if node is None or node in seen:
                    continue
                seen.add(node)
                rare, often = _rare_first(s, frequent.value, _reach(threshold, len(s)))
                # 48 bits suffice to bring texts together; whether they are similar is decided on whole hashes.
                shingles.append(rare >> U(16))
                parts.append(np.where(often, 1 + node % SALTS, 0).astype(np.int32))
                nodes.append(np.full(len(rare), node, np.int64))
            if nodes:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(shingles).view(np.int64)), pa.array(np.concatenate(parts)),
                                                  pa.array(np.concatenate(nodes))], ["s", "part", "node"])

    # Dealt once by shingle, the frequent ones in several parts; both uses below read that one exchange.
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    postings = docs.select(text_col).mapInArrow(post, "s long not null, part int not null, node long not null").repartition(partitions, "s", "part")
    groups = (postings.groupBy("s", "part").agg(F.min("node").alias("low"), F.max("node").alias("high"))
              .filter("low < high or part > 0"))
    # The parts of a shingle as bits of one number, so that they need not be read again.
    part_bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("part"))
    hubs = (groups.groupBy("s").agg(F.min("low").alias("cell"), F.max("high").alias("last"), F.bit_or(part_bit).alias("parts"))
            .filter("cell < last"))
    parts = F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(F.filter(
        F.sequence(F.lit(0), F.lit(SALTS)), lambda p: F.call_function("getbit", F.col("parts"), p) == 1))
    shared = postings.join(hubs.select("s", "cell", F.explode(parts).alias("part")), ["s", "part"])
    members = shared.groupBy("node", "cell").agg(F.count_distinct("s").alias("n")).join(classes, "node").checkpoint()
    members = _with_partners(members, threshold)
    blocks = members.groupBy("cell").agg(F.ceil(F.sum("n_shingles") / BLOCK).cast("int").alias("blocks"))
    # A member of block i takes part in the searches of i with every block.
    own = F.pmod("node", "blocks").cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: F.struct(
        F.col("cell").alias("cell"), F.least(own, j).alias("i"), F.greatest(own, j).alias("j")))
    return (members.join(blocks, "cell").select(F.col("id").alias(id_col), pairs.alias("pairs"))
            .groupBy(id_col).agg(F.flatten(F.collect_list("pairs")).alias("cells")))


def _likely(docs: DataFrame, wanted: DataFrame, id_col: str) -> DataFrame:
    """Rows of ``docs`` whose id is in ``wanted``, and a few others: a filter of fixed size, applied where rows are read."""
    spot = F.shiftrightunsigned(F.xxhash64(id_col), 64 - FILTER_BITS)
    group, place = F.shiftright(spot, 15), spot.bitwiseAND(F.lit((1 << 15) - 1))
    bits = wanted.groupBy(group.alias("__group")).agg(F.bitmap_construct_agg(place).alias("__bits"))
    byte = F.conv(F.hex(F.substring("__bits", (F.shiftright(place, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    held = F.call_function("getbit", byte, place.bitwiseAND(F.lit(7)).cast("int")) == 1
    return docs.join(F.broadcast(bits), group == F.col("__group")).filter(held).select(docs.columns)


def _links(docs: DataFrame, cells: DataFrame, threshold: float, size: int, id_col: str, text_col: str) -> DataFrame:
    """A spanning forest ``(a, b)`` of the links between classes."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, found, total, last = [], [], 0, None

        def finish() -> pa.RecordBatch:
            edges = forest(nodes, found, threshold)
            return pa.RecordBatch.from_arrays([pa.array([e[k] for e in edges], pa.int64()) for k in (0, 1)], ["a", "b"])

        for batch in arrow_text.slices(batches, "text"):
            for cell, shingles in zip(batch.column("cell").to_pylist(), shingle_sets(batch.column("text"), size)):
                if not len(shingles):
                    continue
                # Small cells are searched together; their texts may be linked across cells as well.
                if cell != last and total >= BLOCK:
                    yield finish()
                    nodes, found, total = [], [], 0
                last = cell
                nodes.append(_key(shingles))
                found.append(shingles)
                total += len(shingles)
        yield finish()

    # Texts are moved rather than their shingles, which take twice the room.
    members = (_likely(docs.select(id_col, text_col), cells, id_col).join(cells, id_col)
               .select(F.explode("cells").alias("cell"), F.col(text_col).alias("text")))
    return members.repartition("cell").sortWithinPartitions("cell").mapInArrow(search, "a long, b long")


def similar_groups(docs: DataFrame, threshold: float = 0.75, size: int = 5, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``(id, n_shingles, component_id)`` per document: the smallest id reachable by links, itself included."""
    def keys(texts: pa.Array) -> list[pa.Array]:
        found = shingle_sets(texts, size)
        return [pa.array([len(s) for s in found], pa.int64()), pa.array([_key(s) if len(s) else None for s in found], pa.int64())]

    checkpoint_root(docs.sparkSession)
    docs = docs.select(id_col, text_col)
    marked = arrow_text.add_columns(docs, text_col, "n_shingles long, node long", keys, keep=[id_col]).checkpoint()
    classes = marked.filter("node is not null").groupBy("node").agg(F.min(id_col).alias("id"), F.first("n_shingles").alias("n_shingles"))
    cells = _cells(docs, classes, threshold, size, id_col, text_col)
    linked = connected_components(_links(docs, cells, threshold, size, id_col, text_col))
    named = classes.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node")).select("node", "component", "id")
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    groups = named.join(smallest, "component").select("node", "component_id")
    return marked.join(groups, "node", "left").select(
        id_col, "n_shingles", F.coalesce("component_id", id_col).alias("component_id"))
