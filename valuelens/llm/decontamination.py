"""Find benchmark passages in training documents, small edits included.

A passage of m characters that was copied with at most e edits still shares
m - q + 1 - q * e of its character q-grams with the copy, and all of them on
nearly the same diagonal (place in the document minus place in the passage).
So shared q-grams are counted in overlapping diagonal bands, only bands that
reach this bound are kept, and banded alignment gives their true edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.llm.frames import packed_row, read_table, unpacked

#: Characters of documents searched at a time, and characters of passages in
#: one index; both bound memory only.
CHARS_AT_ONCE = 500_000
INDEX_CHARS = 2_000_000

LEAKS = "array<struct<item_id:long,start:int,end:int,edits:int>>"

_HASH_BITS, _TABLE_BITS = 32, 22
_ONE_EDIT = 1 << 16  # a path's cost; the low bits hold where the path began
_BORDER = 0x110000  # ends a text; no path may cross it


def _characters(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case characters of all texts, white space runs as one space.

    Also returns each kept character's place in the joined texts, and where
    each text starts there.  A text ends with a character that no text has.
    """
    # the one letter whose lower case is longer than itself would shift places
    joined = "\n".join(texts).replace("İ", "i").lower() + "\n"
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).copy()
    starts = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    space = (codes <= 0x20) | (codes == 0xA0)
    codes[space] = 0x20
    codes[starts[1:] - 1] = _BORDER
    space[starts[1:] - 1] = False
    origin = np.flatnonzero(~(space & np.concatenate([[False], space[:-1]])))
    return codes[origin], origin, starts


def _grams(codes: np.ndarray, q: int) -> np.ndarray:
    """A 32-bit hash of the q characters from each place on."""
    n = max(0, codes.size - q + 1)
    hashed = np.zeros(n, dtype=np.uint32)
    for k in range(q):
        hashed *= np.uint32(0x01000193)
        hashed += codes[k : k + n]
    hashed *= np.uint32(0x9E3779B1)
    return hashed ^ (hashed >> np.uint32(15))


class PassageIndex:
    """The q-grams of benchmark passages and where they stand."""

    def __init__(self, items: list[tuple[int, str]], q: int, edit_rate: float):
        self.q = q
        texts = [_characters([" ".join(text.split())])[0][:-1] for _, text in items]
        self.items = [(item, codes) for (item, _), codes in zip(items, texts) if codes.size >= q]
        sizes = np.array([codes.size for _, codes in self.items], dtype=np.int64)
        # the most edits under which a copy must still share a q-gram
        self.edits = np.minimum((sizes * edit_rate).astype(np.int64), (sizes - q) // q)
        self.needed = sizes - q + 1 - q * self.edits
        grams = [_grams(codes, q) for _, codes in self.items] or [np.zeros(0, dtype=np.uint32)]
        every = np.concatenate(grams)
        order = np.argsort(every, kind="stable")
        self.gram, self.first, self.count = np.unique(every[order], return_index=True, return_counts=True)
        self.item = np.repeat(np.arange(len(self.items)), [g.size for g in grams][: len(self.items)])[order]
        self.place = np.concatenate([np.arange(g.size) for g in grams])[order]
        self.seen = np.zeros(1 << _TABLE_BITS, dtype=bool)
        self.seen[self.gram >> np.uint32(_HASH_BITS - _TABLE_BITS)] = True

    def _bands(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Passages and diagonal slices that reach the bound of shared q-grams.

        Slices are one wider than the passage's edits, so the diagonals of a
        copy lie in two neighbouring slices; those two form a band.
        """
        hashed = _grams(codes, self.q)
        at = np.flatnonzero(self.seen[hashed >> np.uint32(_HASH_BITS - _TABLE_BITS)])
        gram = np.minimum(np.searchsorted(self.gram, hashed[at]), self.gram.size - 1)
        hit = self.gram[gram] == hashed[at]
        at, gram = at[hit], gram[hit]
        n = self.count[gram]
        entry = np.repeat(self.first[gram] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        item = self.item[entry]
        longest = 1 + max((codes.size for _, codes in self.items), default=0)
        part = (np.repeat(at, n) - self.place[entry] + longest) // (self.edits[item] + 1)
        key, shared = np.unique(item << 40 | part, return_counts=True)
        together = shared.copy()
        together[:-1] += np.where(key[1:] == key[:-1] + 1, shared[1:], 0)
        key = key[together >= self.needed[key >> 40]]
        item = key >> 40
        return item, (key & ((1 << 40) - 1)) * (self.edits[item] + 1) - longest

    def _aligned(self, item: int, codes: np.ndarray, diagonal: np.ndarray) -> tuple[np.ndarray, ...]:
        """Fewest edits between the passage and text on each band's diagonals.

        Also the first and the last place of the text's part.  A column of
        ``cost`` is a diagonal; all bands advance by one passage character.  A
        path into the next text costs more than any passage allows.
        """
        passage, edits = self.items[item][1], int(self.edits[item])
        width = 3 * (edits + 1)
        start = diagonal - (edits + 1)
        places = start[:, None] + np.arange(passage.size + width)
        text = np.where((places >= 0) & (places < codes.size), codes[np.clip(places, 0, codes.size - 1)], 0x110001)
        border = (text == _BORDER) * (np.int64(_ONE_EDIT) << 24)
        # what it costs to leave out the text before each place
        left_out = np.cumsum(np.pad(border + _ONE_EDIT, ((0, 0), (1, 0))), axis=1)
        cost = np.tile(np.arange(width, dtype=np.int64), (diagonal.size, 1))
        for j, character in enumerate(passage):
            new = cost + (text[:, j : j + width] != character) * _ONE_EDIT + border[:, j : j + width]
            np.minimum(new[:, :-1], cost[:, 1:] + _ONE_EDIT, out=new[:, :-1])
            steps = left_out[:, j + 1 : j + 1 + width]
            cost = np.minimum.accumulate(new - steps, axis=1) + steps
        end = cost.argmin(axis=1)
        best = cost[np.arange(diagonal.size), end]
        return best // _ONE_EDIT, start + best % _ONE_EDIT, start + passage.size + end

    def search(self, texts: list[str]) -> list[list[dict]]:
        """For each text, its best copy of every passage found in it."""
        found: list[dict[int, tuple]] = [{} for _ in texts]
        if not self.items or not texts:
            return [[] for _ in texts]
        codes, origin, starts = _characters(texts)
        items, diagonals = self._bands(codes)
        for item in np.unique(items).tolist():
            for edits, first, last in zip(*self._aligned(item, codes, diagonals[items == item])):
                if edits <= self.edits[item]:
                    begin, end = int(origin[max(first, 0)]), int(origin[min(last, codes.size) - 1]) + 1
                    owner = int(np.searchsorted(starts, begin, side="right")) - 1
                    copy = (int(edits), begin - int(starts[owner]), min(end, int(starts[owner + 1]) - 1) - int(starts[owner]))
                    found[owner][item] = min(copy, found[owner].get(item, copy))
        return [
            [{"item_id": self.items[k][0], "start": s, "end": e, "edits": d} for k, (d, s, e) in sorted(own.items())]
            for own in found
        ]


def _blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[int, str]]]:
    """The passages in blocks of bounded size."""
    block, chars = [], 0
    for row in benchmark.select(F.col(f"`{item_id}`").cast("long"), F.col(f"`{text}`")).toLocalIterator():
        if row[1]:
            block.append((row[0], row[1]))
            chars += len(row[1])
            if chars >= INDEX_CHARS:
                yield block
                block, chars = [], 0
    if block:
        yield block


def _search_column(index: PassageIndex):
    @F.pandas_udf(LEAKS)
    def leaks(texts: pd.Series) -> pd.Series:
        found: list[list[dict]] = []
        part, chars = [], 0
        for value in texts:
            part.append(value or "")
            chars += len(part[-1])
            if chars >= CHARS_AT_ONCE:
                found += index.search(part)
                part, chars = [], 0
        return pd.Series(found + index.search(part), dtype=object)

    return leaks


def mark_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    edit_rate: float = 0.1,
    q: int = 8,
) -> DataFrame:
    """Documents with ``leaks``: the benchmark passages they contain.

    A leak is a part of the text that becomes the passage with at most
    ``edit_rate`` edits per passage character, whatever the case of letters
    and the amount of white space.  ``start`` and ``end`` are its characters
    in the text (end excluded).  A passage is listed once per document, at its
    closest copy.  Short passages, for which q-grams cannot bound as many
    edits, allow fewer; passages of fewer than ``q`` characters are not
    searched, nor null ones.  A null or empty text has no leaks.

    Passages are searched in blocks of bounded size, one pass each.
    """
    source = F.col("__row").getField(text)
    parts = [_search_column(PassageIndex(block, q, edit_rate))(source) for block in _blocks(benchmark, item_id, item_text)]
    packed = documents.select(packed_row(documents))
    found = F.concat(*parts) if parts else F.array().cast(LEAKS)
    return unpacked(packed.withColumn("found", found), documents.columns, {"leaks": F.col("found")})


def benchmark_leaks_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark passage found in a stored document, one row each."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    marked = mark_leaks(documents, read_table(spark, tables_dir, "benchmark"))
    return marked.select("doc_id", F.inline("leaks"))
