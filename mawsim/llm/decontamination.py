"""Benchmark decontamination: passages within a few edits of a test item, by pigeonhole pieces.

Texts are compared as lower-case words with single spaces, one also before the
first and after the last word, so that an item is not found inside a longer word.
An item of length m may differ in ``k = error_rate x m`` characters.  It is cut into k + 1 pieces, so
any passage within k edits holds at least one piece unchanged.  One automaton
finds the exact hits of all pieces; around each hit the bit-parallel edit
distance of Myers decides.

Items are read in blocks of bounded size.  Each block costs one pass over the
texts, of which only those with leaks are stored before the next block is read.
A benchmark of any size is thus searched in full with the memory of one block.

Defined results: null or empty texts and items match nothing; texts are read
whole, however long; an empty table of items leaves every text without leaks; an
input column named ``leaks`` is replaced; equal rows get equal results; of several places of one item in a text the closest is
reported, the first among equals.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, chain

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mawsim.llm import arrow_text
from mawsim.session import checkpoint_root

WORD = re.compile(r"[^\W_]+")
LEAK = "item_id: bigint, start: bigint, stop: bigint, distance: bigint"
LEAKS = pa.list_(pa.struct([(name, pa.int64()) for name in ("item_id", "start", "stop", "distance")]))


def normal(text: str) -> str:
    """Lower-case words with a space around each; empty without words."""
    words = " ".join(WORD.findall(text)).lower()
    return words and f" {words} "


def closest(pattern: str, text: str, budget: int) -> tuple[int, int] | None:
    """End and distance of the first closest approximate occurrence within ``budget`` edits (Myers, 1999)."""
    m = len(pattern)
    full, high = (1 << m) - 1, 1 << (m - 1)
    masks: dict[str, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    plus, minus, distance, best = full, 0, m, None
    for end, c in enumerate(text, 1):
        equal = masks.get(c, 0)
        vertical = equal | minus
        carried = (((equal & plus) + plus) ^ plus) | equal
        up, down = minus | ~(carried | plus) & full, plus & carried
        distance += bool(up & high) - bool(down & high)
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | ~(vertical | up) & full, up & vertical
        if distance <= budget and (best is None or distance < best[1]):
            best = end, distance
    return best


class Items:
    """The pieces of a block of items, and the search for their passages."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        self.items, self.finder = [], ahocorasick.Automaton()
        owners: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            text = normal(text or "")
            if not text:
                continue
            budget = int(error_rate * len(text))
            cuts = [len(text) * k // (budget + 1) for k in range(budget + 2)]
            for start, stop in zip(cuts, cuts[1:]):
                owners.setdefault(text[start:stop], []).append((len(self.items), start))
            self.items.append((item_id, text, budget))
        for piece, uses in owners.items():
            self.finder.add_word(piece, (len(piece), uses))
        self.finder.make_automaton()

    def search(self, text: str) -> list[dict]:
        plain = normal(text)
        windows: dict[int, list[list[int]]] = {}
        for last, (size, uses) in self.finder.iter(plain) if self.items and plain else ():
            for item, offset in uses:
                begin = last + 1 - size - offset  # where the item would start without edits
                _, pattern, budget = self.items[item]
                begin, end = max(begin - budget, 0), begin + len(pattern) + budget
                mine = windows.setdefault(item, [])
                if mine and begin <= mine[-1][1]:
                    mine[-1][0], mine[-1][1] = min(begin, mine[-1][0]), max(end, mine[-1][1])
                else:
                    mine.append([begin, end])
        found = []
        for item, mine in windows.items():
            item_id, pattern, budget = self.items[item]
            best = None
            for begin, end in mine:
                hit = closest(pattern, plain[begin:end], budget)
                if hit and (best is None or hit[1] < best[2]):
                    stop = begin + hit[0]
                    back = closest(pattern[::-1], plain[max(stop - len(pattern) - budget, 0):stop][::-1], budget)
                    best = stop - back[0], stop, hit[1]
            if best:
                found.append((item_id, best))
        return self._in_text(text, found) if found else []

    @staticmethod
    def _in_text(text: str, found: list[tuple[int, tuple[int, int, int]]]) -> list[dict]:
        """Translate places in the plain text to whole words of the original."""
        words = list(WORD.finditer(text))
        # A word starts with the space before it; the last space belongs to the last word.
        starts = [0, *accumulate(len(w.group().lower()) + 1 for w in words)]
        at = lambda place: words[min(bisect_right(starts, place) - 1, len(words) - 1)]
        return [{"item_id": i, "start": at(start).start(), "stop": at(max(stop - 2, start)).end(), "distance": d}
                for i, (start, stop, d) in sorted(found)]


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, limit: int) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for row in benchmark.select(id_col, text_col).filter(F.col(text_col).isNotNull()).distinct().toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1])
        if size >= limit:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.05, text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text", keep: list[str] | None = None,
               block_chars: int = 4_000_000) -> DataFrame:
    """Adds ``leaks``: for each benchmark item found in the text its id, place (code points) and edit distance."""
    spark = docs.sparkSession
    kept = [c for c in (keep or docs.columns) if c.lower() != "leaks"]

    def search_in(frame: DataFrame, block: list[tuple[int, str]], names: list[str]) -> DataFrame:
        shared, cache = spark.sparkContext.broadcast(block), []

        def search(texts: pa.Array) -> list[pa.Array]:
            if not cache:
                cache.append(Items(shared.value, error_rate))
            return [pa.array([cache[0].search(t or "") for t in texts.to_pylist()], LEAKS)]

        return arrow_text.add_columns(frame, text_col, f"leaks array<struct<{LEAK}>>", search, names)

    blocks = _blocks(benchmark, item_id_col, item_text_col, block_chars)
    first, second = next(blocks, []), next(blocks, None)
    if second is None:
        return search_in(docs, first, kept)
    # What a text holds depends on the text alone, so only texts with leaks are stored, under their digest.
    checkpoint_root(spark)
    digest, found = F.sha2(F.col(text_col), 256), []
    for block in chain([first, second], blocks):
        hits = search_in(docs.select(text_col), block, [text_col]).filter(F.size("leaks") > 0)
        found.append(hits.select(digest.alias("__digest"), "leaks").dropDuplicates(["__digest"]).checkpoint())
    leaks = reduce(DataFrame.unionAll, found).groupBy("__digest").agg(
        F.array_sort(F.flatten(F.collect_list("leaks"))).alias("__leaks"))
    none = F.array().cast(f"array<struct<{LEAK}>>")
    return docs.withColumn("__digest", digest).join(leaks, "__digest", "left").select(
        *kept, F.coalesce("__leaks", none).alias("leaks"))
