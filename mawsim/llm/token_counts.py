"""Exact token counts at every prefix of a text, by dynamic programming.

For a byte-pair vocabulary the last token of a prefix decides the rest: the
tokens of a prefix are those of the shorter prefix before its last token, plus
that token, and exactly one token fits there.  A token fits when it and the
token before it stay apart when their joined text is tokenised.  So one pass
over a text gives the number of tokens of all its prefixes, and questions such
as "how many tokens has the first half?" or "where does token 4096 end?" need no
further tokenising.

Tokens never join a word to the white space after it, so the pass runs over
words, and the result of a repeated word is kept.

Defined results: null or empty text has no tokens and no prefixes.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mawsim.llm import arrow_text

SPACE = "▁"
UNIT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
# Entries kept per worker; beyond them the memory is cleared, which costs time only.
MEMORY = 700_000


class PrefixCounter:
    """Token counts of all prefixes of a text, for one SentencePiece BPE model."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        special = lambda i: self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.vocab_size()) if not special(i)]
        self.whole = {p for p in pieces if self._tokens(p) == [p]}
        # Every end of a token, and whether that end is a token itself.
        self.ends = {p[k:]: False for p in self.whole for k in range(1, len(p))} | dict.fromkeys(self.whole, True)
        self.apart: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {}

    def _tokens(self, text: str) -> list[str]:
        # A line feed never joins a neighbour, so it shields the text from the space put before it.
        return self.model.encode("\n" + text.replace(SPACE, " "), out_type=str)[2:]

    def _fits(self, left: str, right: str) -> bool:
        if len(self.apart) >= MEMORY:
            self.apart.clear()
        known = self.apart[left, right] = left + right not in self.whole and self._tokens(left + right) == [left, right]
        return known

    def learn(self, words: set[str]) -> None:
        """Store the counts of all prefixes of each word; neighbours in sorted order share their common start."""
        ends, apart, fits = self.ends.get, self.apart.get, self._fits
        last, counts, before = [""], array("i", [0]), ""
        for word in sorted(words):
            same = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                same += 1
            del last[same + 1:], counts[same + 1:]
            for i in range(same + 1, len(word) + 1):
                for start in range(i - 1, -1, -1):
                    token = word[start:i]
                    whole = ends(token)
                    if whole is None:  # no token ends like this: a character outside the vocabulary
                        start = -1
                        break
                    if whole:
                        left = last[start]
                        known = apart((left, token)) if left else True
                        if fits(left, token) if known is None else known:
                            break
                else:
                    start = -1
                if start < 0:  # one token for each byte of the character
                    last.append("")
                    counts.append(counts[i - 1] + len(word[i - 1].encode()))
                else:
                    last.append(token)
                    counts.append(counts[start] + 1)
            before = word
            self.words[word] = counts[1:].tobytes()

    def prefixes(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token counts of ``text[:i]`` (i from 1) for all texts, one after the other, and each text's offset."""
        # The model puts one space before every text that is not empty.
        units = [UNIT.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        flat = list(chain.from_iterable(units))
        if len(self.words) >= MEMORY:
            self.words.clear()
        self.learn(set(flat) - self.words.keys())
        counts = np.frombuffer(b"".join(map(self.words.__getitem__, flat)), np.int32)
        sizes = np.fromiter(map(len, flat), np.int64, len(flat))
        ends = np.cumsum(sizes)
        running = np.concatenate([[0], np.cumsum(counts[ends - 1])]) if flat else np.zeros(1, np.int64)
        first = np.cumsum([0, *map(len, units)])  # a text's first unit
        base = np.repeat(running[:-1] - np.repeat(running[first[:-1]], np.diff(first)), sizes)
        starts = np.concatenate([[0], ends])[first[:-1]]
        filled = np.array([bool(u) for u in units], bool)
        keep = np.ones(len(counts), bool)
        keep[starts[filled]] = False  # the space put before
        return (counts + base).astype(np.int32)[keep], np.cumsum([0, *map(len, texts)])


@lru_cache(maxsize=2)
def _counter(model: bytes) -> PrefixCounter:
    return PrefixCounter(model)


def prefix_token_counts(docs: DataFrame, model_path: str | None = None, text_col: str = "text",
                        keep: list[str] | None = None) -> DataFrame:
    """Adds ``prefix_tokens``: its entry i is the token count of the first i characters (i from 1).

    ``model_path`` names a SentencePiece BPE model; by default
    ``piece_bpe_32k.model`` in the folder named by ``TOKENIZER_DIR``.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def count(texts: pa.Array) -> list[pa.Array]:
        counts, offsets = _counter(model.value).prefixes([t or "" for t in texts.to_pylist()])
        return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(counts))]

    return arrow_text.add_columns(docs, text_col, "prefix_tokens array<int>", count, keep)


def tokens_within(prefix_tokens: Column, characters: Column | int) -> Column:
    """Exact token count of the first ``characters`` characters."""
    at = F.least(F.lit(characters) if isinstance(characters, int) else characters, F.size(prefix_tokens))
    return F.coalesce(F.get(prefix_tokens, at - 1), F.lit(0)).cast("long")


def characters_within(prefix_tokens: Column, budget: int) -> Column:
    """Length of the longest prefix of at most ``budget`` tokens."""
    return F.aggregate(F.transform(prefix_tokens, lambda n, i: F.when(n <= budget, i + 1).otherwise(0)),
                       F.lit(0), lambda acc, x: F.greatest(acc, x)).cast("long")
