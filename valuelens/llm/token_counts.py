"""Count the tokens a byte-pair vocabulary gives each document.

Spark deals the texts out; each task splits them into pre-tokens and merges
the pre-tokens it has not met before as one ragged NumPy array.  In a round,
every pre-token applies its own best pair at once, so the number of rounds is
that of the longest merge sequence, not of the pre-tokens.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.llm.frames import packed_row, read_table, unpacked

#: Characters of text whose pre-tokens a task holds at a time, and pre-tokens
#: it remembers; both bound memory only.
CHARS_AT_ONCE = 4_000_000
REMEMBERED = 1_000_000


class MergeTable:
    """Pair merges of a SentencePiece byte-pair model, as sorted arrays.

    A symbol is a piece or a single character of one.  ``rank`` orders merges,
    best first.  ``alone`` marks merges whose result can take part in a better
    merge than itself, or that tie with another: those are applied one at a
    time, as a later occurrence may be overtaken.
    """

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
        ids = [i for i in range(model.get_piece_size()) if not any(is_kind(i) for is_kind in special)]
        scores = {model.id_to_piece(i): model.get_score(i) for i in ids}
        self.symbols = {s: k for k, s in enumerate(dict.fromkeys([*scores, *(c for piece in scores for c in piece)]))}
        self.n = len(self.symbols)
        #: Tokens for a symbol that survives: one, or its bytes if it is no piece.
        self.tokens = np.array([1 if s in scores else len(s.encode()) for s in self.symbols], dtype=np.int64)
        self.of_character = np.full(0x110000, -1, dtype=np.int64)
        for s, k in self.symbols.items():
            if len(s) == 1:
                self.of_character[ord(s)] = k
        ordered = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
        tied = len(scores) != len(ordered)
        uses = pd.Series(list(scores.values())).value_counts() if tied else {}
        pairs, alone = {}, set()
        for piece, score in scores.items():
            for k in range(1, len(piece)):
                left, right = piece[:k], piece[k:]
                if left in self.symbols and right in self.symbols:
                    pairs[self.symbols[left] * self.n + self.symbols[right]] = (ordered[score], self.symbols[piece])
                    alone.update(part for part in (left, right) if len(part) > 1 and scores[part] <= score)
            if tied and uses[score] > 1:
                alone.add(piece)
        self.keys = np.array(sorted(pairs), dtype=np.int64)
        self.rank, self.merged = (np.array([pairs[k][x] for k in self.keys.tolist()], dtype=np.int64) for x in (0, 1))
        self.alone = np.zeros(self.n, dtype=bool)
        self.alone[[self.symbols[piece] for piece in alone]] = True
        #: White space before a word starts a pre-token: no piece has it inside.
        #: A character that only stands alone in pieces is a pre-token itself.
        inside = {c for piece in scores if len(piece) > 1 for c in piece}
        breaks = "" if "\n" in inside else "\n"
        if any("▁" in piece.lstrip("▁") for piece in scores):
            raise ValueError("the vocabulary has pieces with white space inside")
        self.pre_token = re.compile(f"▁+[^▁{breaks}]*|[^▁{breaks}]+" + (f"|{breaks}+" if breaks else ""))

    def pre_tokens(self, text: str) -> list[str]:
        """The text's pre-tokens, with the leading space the model adds."""
        return self.pre_token.findall("▁" + text.replace(" ", "▁")) if text else []

    def count(self, words: list[str]) -> np.ndarray:
        """Tokens of each pre-token, merged by rank in step."""
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        owner, word = np.repeat(np.arange(len(words)), lengths), np.arange(len(words))
        code = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
        symbol = self.of_character[code]
        total = np.zeros(len(words), dtype=np.int64)
        strange = np.flatnonzero(symbol < 0)  # characters that no piece has: their UTF-8 bytes
        np.add.at(total, owner[strange], 1 + sum((code[strange] > top).astype(np.int64) for top in (0x7F, 0x7FF, 0xFFFF)))
        while symbol.size:
            left = np.flatnonzero((owner[1:] == owner[:-1]) & (symbol[1:] >= 0) & (symbol[:-1] >= 0))
            pair = symbol[left] * self.n + symbol[left + 1]
            at = np.minimum(np.searchsorted(self.keys, pair), self.keys.size - 1)
            known = self.keys[at] == pair
            left, at = left[known], at[known]
            # pre-tokens without a merge are finished: count and leave them
            active = np.zeros(word.size, dtype=bool)
            active[owner[left]] = True
            done = ~active[owner] & (symbol >= 0)
            total += np.bincount(word[owner[done]], self.tokens[symbol[done]], len(words)).astype(np.int64) if done.any() else 0
            if not left.size:
                break
            mine = owner[left]
            first = np.concatenate([[True], mine[1:] != mine[:-1]])
            group = np.cumsum(first) - 1
            chosen = self.rank[at] == np.minimum.reduceat(self.rank[at], np.flatnonzero(first))[group]
            left, mine, into = left[chosen], mine[chosen], self.merged[at[chosen]]
            lone = np.zeros(word.size, dtype=bool)
            lone[mine[self.alone[into]]] = True
            keep = np.concatenate([[True], mine[1:] != mine[:-1]]) | ~lone[mine]
            left, into = left[keep], into[keep]
            # of overlapping pairs in a row, every other one merges, from the left
            start = np.concatenate([[True], left[1:] != left[:-1] + 1])
            place = np.arange(left.size)
            keep = (place - np.maximum.accumulate(np.where(start, place, 0))) % 2 == 0
            left, into = left[keep], into[keep]
            symbol[left] = into
            stays = active[owner]
            stays[left + 1] = False
            symbol, owner, word = symbol[stays], (np.cumsum(active) - 1)[owner[stays]], word[active]
        return total


@lru_cache(maxsize=1)
def _loaded(model_file: str) -> tuple[MergeTable, dict[str, int]]:
    """The merges and the pre-tokens met so far, kept while a worker lives."""
    return MergeTable(model_file), {}


def _counted(tables: MergeTable, texts: Iterable[str], known: dict[str, int]) -> list[int]:
    """Tokens per text; ``known`` remembers pre-tokens across calls."""
    split = [tables.pre_tokens(t) for t in texts]
    new = list({w for words in split for w in words if w not in known})
    known.update(zip(new, tables.count(new).tolist()))
    counts = [sum(map(known.__getitem__, words)) for words in split]
    if len(known) > REMEMBERED:
        known.clear()
    return counts


def token_counts(documents: DataFrame, model_file: str, *, text: str = "text", limit: int = 4096) -> DataFrame:
    """Tokens of every document, as SentencePiece encodes it.

    ``model_file`` is a byte-pair model with byte fallback and unchanged
    input, readable at that path by every executor.  Adds to the columns of
    ``documents``: ``n_bytes`` (UTF-8), ``n_tokens`` without begin and end
    marks, and ``over_limit`` (more than ``limit`` tokens).  Strings that look
    like special tokens are ordinary text.  A null text counts as empty: 0
    bytes, 0 tokens.  Repeated rows are counted each.
    """
    packed = documents.select(packed_row(documents))
    schema = packed.select("__row", F.lit(0).cast("long").alias("n")).schema

    def counted(batches: Iterator) -> Iterator:
        import pyarrow as pa

        tables, known = _loaded(model_file)
        for batch in batches:
            column = batch.column(0).field(text)
            counts: list[int] = []
            part, chars = [], 0
            for value in column:
                part.append(value.as_py() or "")
                chars += len(part[-1])
                if chars >= CHARS_AT_ONCE:
                    counts += _counted(tables, part, known)
                    part, chars = [], 0
            counts += _counted(tables, part, known)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], names=["__row", "n"])

    result = packed.mapInArrow(counted, schema)
    source = F.col("__row").getField(text)
    return unpacked(
        result,
        documents.columns,
        {
            "n_bytes": F.coalesce(F.octet_length(source), F.lit(0)).cast("long"),
            "n_tokens": F.col("n"),
            "over_limit": F.col("n") > limit,
        },
    )


def token_counts_from_tables(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all stored documents under the 32,000-piece vocabulary.

    ``tokenizer_dir`` defaults to the folder in ``TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = token_counts(documents, os.path.join(folder, "piece_bpe_32k.model"))
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")
