"""Pack documents into training batches with little padding.

Sequences are padded to the upper edge of their length bucket.  The edges are
optimal: one aggregate gives the corpus's histogram of sequence lengths, and
dynamic programming over it finds the edges with the least padding in total.
Inside a bucket, sequences of similar length form batches that hold as many
padded tokens as a batch may have.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from valuelens.llm.frames import WORD, packed_row, read_table, unpacked

#: Full batches that one sorted slice of a bucket holds; a slice ends with at
#: most one batch that is not full.
BATCHES_PER_SLICE = 16

#: A zero-width cut after each word that white space follows: joined again, the
#: parts are the text unchanged.  White space at the end is a part of its own.
WORD_ENDS = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def bucket_edges(counts: dict[int, int], n_buckets: int) -> list[int]:
    """Upper edges of at most ``n_buckets`` length buckets with least padding.

    ``counts`` maps a sequence length to its number of sequences.  Padding is
    the sum over sequences of edge minus length; the last edge is the greatest
    length.  ``least[k][j]`` is the cheapest cover of the ``j`` shortest
    lengths by ``k`` buckets.
    """
    lengths = np.array(sorted(n for n, c in counts.items() if n > 0 and c > 0), dtype=np.int64)
    if lengths.size == 0:
        return []
    below = np.concatenate([[0], np.cumsum([counts[int(n)] for n in lengths], dtype=np.float64)])
    k_max, size = min(n_buckets, lengths.size), lengths.size
    least = np.full((k_max + 1, size + 1), np.inf)
    least[0, 0] = 0.0
    cut = np.zeros((k_max + 1, size + 1), dtype=np.int64)
    for j in range(1, size + 1):
        padded = least[:-1, :j] + lengths[j - 1] * (below[j] - below[:j])
        cut[1:, j] = padded.argmin(axis=1)
        least[1:, j] = padded.min(axis=1)
    edges, k, j = [], int(least[1:, size].argmin()) + 1, size
    while j:
        edges.append(int(lengths[j - 1]))
        j = int(cut[k, j])
        k -= 1
    return edges[::-1]


def _length_counts(documents: DataFrame, text: str, max_tokens: int) -> dict[int, int]:
    """Sequences by length: at most ``max_tokens`` rows reach the driver."""
    words = F.coalesce(F.regexp_count(F.col(f"`{text}`"), F.lit(WORD)), F.lit(0))
    rows = (
        documents.select(words.alias("n"))
        .groupBy((F.col("n") % max_tokens).alias("rest"))
        .agg(F.count("*").alias("documents"), F.sum(F.floor(F.col("n") / max_tokens)).alias("full"))
        .collect()
    )
    counts = {r["rest"]: r["documents"] for r in rows if r["rest"]}
    full = sum(r["full"] for r in rows)
    return counts | ({max_tokens: full} if full else {})


def _pieces(text: Column, n_words: Column, max_tokens: int) -> Column:
    """The text as consecutive pieces of ``max_tokens`` words, nothing lost."""
    last = F.floor((n_words - 1) / max_tokens).cast("int")
    cut = F.flatten(
        F.transform(
            F.array(F.split(text, WORD_ENDS)),
            lambda words: F.transform(
                F.sequence(F.lit(0), last),
                lambda i: F.array_join(F.slice(words, i * max_tokens + 1, max_tokens + (i == last).cast("int")), ""),
            ),
        )
    )
    return F.when(n_words > max_tokens, cut).otherwise(F.array(text))


def pack_documents(
    documents: DataFrame,
    *,
    text: str = "text",
    max_tokens: int = 4096,
    n_buckets: int = 16,
    batch_tokens: int = 65536,
) -> DataFrame:
    """Documents cut into sequences and dealt into padded batches.

    A token is a word.  Longer documents give several consecutive sequences;
    their texts joined are the document.  Returns the columns of ``documents``
    (``text`` now holds the sequence's text) with

    * ``piece``: number of the sequence in its document, from 0;
    * ``n_tokens``: its length, and ``padded_tokens``, its bucket's edge;
    * ``batch``: number of the batch in its bucket, and ``batch_row``, the
      place in it from 0.  A batch has at most ``batch_tokens`` padded tokens,
      or one sequence.

    A null, empty or blank text is one sequence of no tokens with null
    ``padded_tokens``, ``batch`` and ``batch_row``.  Repeated rows are packed
    each.  An empty table gives an empty result.
    """
    counts = _length_counts(documents, text, max_tokens)
    edges = bucket_edges(counts, n_buckets) or [max_tokens]
    rows_per_batch = [max(1, batch_tokens // edge) for edge in edges]
    in_bucket = [sum(c for n, c in counts.items() if low < n <= edge) for low, edge in zip([0, *edges], edges)]
    slices = [max(1, n // (rows * BATCHES_PER_SLICE)) for n, rows in zip(in_bucket, rows_per_batch)]

    source = F.col("__row").getField(text)
    words = F.coalesce(F.regexp_count(source, F.lit(WORD)), F.lit(0))
    sequences = (
        documents.select(packed_row(documents))
        .select("__row", words.alias("n_words"))
        .select("__row", "n_words", F.posexplode(_pieces(source, F.col("n_words"), max_tokens)).alias("piece", "piece_text"))
        .withColumn("n", F.least(F.lit(max_tokens), F.col("n_words") - F.col("piece") * max_tokens))
    )
    bucket = reduce(lambda index, edge: index + (F.col("n") > edge).cast("int"), edges[:-1], F.lit(0))

    def of_bucket(values: list[int]) -> Column:
        return F.element_at(F.array(*[F.lit(v).cast("long") for v in values]), F.col("bucket") + 1)

    others = [F.col("__row").getField(c) for c, kind in documents.dtypes if c != text and "map<" not in kind and kind != "variant"]
    dealt = (
        sequences.withColumn("bucket", F.when(F.col("n") > 0, bucket))
        .withColumn("mixed", F.xxhash64("piece", "piece_text", *others))
        .withColumn("slice", F.when(F.col("n") > 0, F.pmod("mixed", of_bucket(slices))).otherwise(F.pmod("mixed", F.lit(64))))
    )
    order = Window.partitionBy("bucket", "slice").orderBy("n", "mixed")
    place = F.col("place")
    rows = of_bucket(rows_per_batch)
    has_words = F.col("n") > 0
    return unpacked(
        dealt.withColumn("place", (F.row_number().over(order) - 1).cast("long")),
        documents.columns,
        {
            text: F.col("piece_text"),
            "piece": F.col("piece"),
            "n_tokens": F.col("n"),
            "padded_tokens": F.when(has_words, of_bucket(edges)),
            "batch": F.when(has_words, F.floor(place / rows) * of_bucket(slices) + F.col("slice")),
            "batch_row": F.when(has_words, place % rows),
        },
    )


def packed_documents_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored document in sequences of at most 4,096 words, batched."""
    documents = read_table(spark, tables_dir, "documents")
    return pack_documents(documents.select("doc_id", "text"))
