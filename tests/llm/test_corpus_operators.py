"""Corpus operators against brute force on small rows; the texts are made up."""

from __future__ import annotations

import itertools
import os
import re

import numpy as np
import pytest

from valuelens.llm.decontamination import PassageIndex, mark_leaks
from valuelens.llm.disclosure import KINDS, sanitise
from valuelens.llm.licenses import NOTICES, NoticeIndex, mark_licenses
from valuelens.llm.near_duplicates import Forest, _frequencies, central_pairs, forest_neighbours, forest_regions, near_duplicate_groups
from valuelens.llm.neighbours import nearest_neighbours, usable_vectors
from valuelens.llm.packing import bucket_edges, pack_documents
from valuelens.llm.quality import held_out, quality_scores_from_tables
from valuelens.llm.sharding import shard_documents
from valuelens.llm.token_counts import token_counts
from valuelens.llm.url_rules import judge_addresses

# odd texts: missing, empty, blank, one word, repeated, very long, many scripts
ODD = [None, "", " \n\t", "one", "one", "a b", "word " * 9000, "x" * 60_000, "été 漢字 😀 <s>   end", "a  b\n\nc "]


@pytest.fixture
def odd(spark):
    """Odd texts with columns named like the operators' own results."""
    rows = [(i, text, i, None, "kept") for i, text in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, size int, batch string, row string")


def test_bucket_edges_have_least_padding():
    counts = {1: 50, 2: 3, 5: 20, 6: 1, 9: 7, 14: 2}

    def padding(edges):
        return sum(c * (min(e for e in edges if e >= n) - n) for n, c in counts.items())

    best = min(padding((*inner, 14)) for k in range(3) for inner in itertools.combinations([1, 2, 5, 6, 9], k))
    assert padding(bucket_edges(counts, 3)) == best


def test_packing_loses_nothing(odd):
    rows = pack_documents(odd, max_tokens=1000, n_buckets=3, batch_tokens=3000).collect()
    for i, text in enumerate(ODD):
        pieces = [r.text for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)]
        assert pieces == [None] if text is None else "".join(pieces) == text
    batches = {}
    for r in rows:
        if r.batch is not None:
            batches.setdefault((r.padded_tokens, r.batch), []).append(r.batch_row)
            assert r.n_tokens <= r.padded_tokens
    assert all(sorted(places) == list(range(len(places))) and edge * len(places) <= 3000 for (edge, _), places in batches.items())
    assert {r.row for r in rows} == {"kept"}


def test_shards_are_equal_and_gapless(spark, odd):
    rows = spark.range(3000).selectExpr("id as doc_id", "if(id % 3 = 0, 'the same text', repeat('ab ', cast(id % 50 as int))) as text")
    found = shard_documents(rows, 4, range_bytes=8000).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() <= 2 * 151 + 0.002 * sizes.mean()
    assert all(sorted(own) == list(range(len(own))) for _, own in found.groupby("shard")["slot"])
    assert shard_documents(odd).count() == len(ODD)
    assert shard_documents(odd.limit(0)).count() == 0


def test_token_counts_equal_sentencepiece(odd):
    from sentencepiece import SentencePieceProcessor

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=model)
    found = {r.doc_id: r.n_tokens for r in token_counts(odd, model).collect()}
    assert found == {i: len(library.encode(text or "")) for i, text in enumerate(ODD)}


def _sets(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def test_near_duplicates_equal_brute_force(spark):
    random = np.random.default_rng(1)
    texts = list(ODD)
    for _ in range(12):
        base = [f"w{n}" for n in random.integers(0, 400, 60)]
        for edits in (0, 0, 1, 2, 4, 9):
            copy = list(base)
            for place in random.integers(0, 60, edits):
                copy[place] = f"v{random.integers(0, 400)}"
            texts.append(" ".join(copy))
    sets = [_sets(t, 2) for t in texts]
    first = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((first[a], first[b]))
            first = [low if f == high else f for f in first]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicate_groups(rows, words=2).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(first))
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (r.doc_id == r.component_id) for r in found)


def test_distinct_near_copies_form_one_group(spark):
    # made-up words; most copies are linked only to the few that are hardly changed
    random = np.random.default_rng(6)
    base = [f"w{n}" for n in range(201)]
    texts = []
    for i in range(1000):
        copy = list(base)
        for place in random.choice(np.arange(5, 196, 3), i % 4 if i % 50 == 0 else 8, replace=False):
            copy[place] = f"v{i}x{place}"
        texts.append(" ".join(copy))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for forest in (Forest(), Forest(crowd=100)):
        assert {r.component_id for r in near_duplicate_groups(rows, words=2, forest=forest).collect()} == {0}


def test_candidates_of_near_copies_grow_with_their_number_only(spark):
    forest = Forest(trees=10)
    copies = []
    for i in range(400):
        signature = bytearray(forest.hashes)
        signature[i % forest.hashes] = i % 5
        copies.append((i, signature))
    regions = forest_regions(spark.createDataFrame(copies, "id long, signature binary"), forest).cache()
    alone = spark.range(400).selectExpr("id", "id AS group")
    assert 399 <= central_pairs(regions).count() <= 3 * 400
    assert 200 <= forest_neighbours(regions, alone, forest).count() <= 400
    together = alone.selectExpr("id", "0L AS group")
    assert forest_neighbours(regions, together, forest).count() == 0


def test_leaks_within_the_edit_budget(spark, odd):
    passage = "Which of these nine planets was first seen through a telescope, and in what year was it described?"
    edited = passage.replace("nine", "eight").replace("described", "recorded").upper()
    texts = [f"Before. {passage} After.", f"x  {edited}", passage[: len(passage) // 2], "nothing of the kind", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(7, passage), (8, None), (9, "short")], "item_id long, text string")
    found = {r.doc_id: r.leaks for r in mark_leaks(rows, bench).collect()}
    assert [len(found[i]) for i in range(5)] == [1, 1, 0, 0, 0]
    assert texts[0][found[0][0].start : found[0][0].end] == passage and found[0][0].edits == 0
    assert 0 < found[1][0].edits <= len(passage) // 10
    assert mark_leaks(odd, bench).where("size(leaks) > 0").count() == 0
    assert PassageIndex([], 8, 0.1).search(["text"]) == [[]]


def _fewest_edits(passage, text):
    """Edits between the passage and its nearest part of the text."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(passage, 1):
        last, row = row, [i] + [0] * len(text)
        for j, d in enumerate(text, 1):
            row[j] = min(last[j - 1] + (c != d), last[j] + 1, row[j - 1] + 1)
    return min(row)


def test_leaks_equal_brute_force_in_any_company():
    random = np.random.default_rng(10)
    letters = np.array(list("abcdefgh"))
    passages = ["".join(random.choice(letters, 60)) for _ in range(6)]
    texts = []
    for n in range(90):
        copy = list(passages[n % 6])
        for place in random.integers(0, 60, n % 9):
            copy[place] = random.choice(["", "x", "yz"])
        cut = n % 5 * 15 if n % 2 else 60
        # neighbours often hold the two parts of one passage
        texts += ["".join(random.choice(letters, 20)) + "".join(copy[:cut]), "".join(copy[cut:]) + "".join(random.choice(letters, 20))]
    index = PassageIndex(list(enumerate(passages)), 8, 0.1)
    wanted = [{k: n for k, p in enumerate(passages) if (n := _fewest_edits(p, t)) <= index.edits[k]} for t in texts]
    for size in (1, 7, len(texts)):
        found = [own for at in range(0, len(texts), size) for own in index.search(texts[at : at + size])]
        assert [{x["item_id"]: x["edits"] for x in own} for own in found] == wanted
    assert 10 < sum(map(len, wanted)) < len(texts)


def test_personal_data_and_revealing_terms(spark, odd):
    # invented people and numbers
    texts = [f"note {i} zorblax +1 (555) 010-4477 said {i}" for i in range(5)] + ["ask zorblax", "1.2.3.4 300.1.1.1 or 4111 1111 1111 1111", "plain"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in sanitise(rows).collect()}
    assert found[5].text == "ask [TERM]" and found[7].text == "plain"
    assert found[6].text == "[IP] 300.1.1.1 or [CARD]"
    assert [KINDS[s.kind] for s in found[0].spans if s.kind < 4] == ["phone"]
    assert {r.doc_id: r.text for r in sanitise(odd).collect()} == dict(enumerate(ODD))


def test_a_document_counts_once_for_a_term(spark):
    # an invented log that repeats one address, and texts with an ordinary word of it
    log = " ".join(f"item{i} server 10.1.2.3 {'x' * 90}" for i in range(50))
    rows = spark.createDataFrame(list(enumerate([log] + [f"the server {i}" for i in range(20)])), "doc_id long, text string")
    found = {r.doc_id: r.text for r in sanitise(rows).collect()}
    assert found[1] == "the server 0" and "10.1.2.3" not in found[0]


def test_license_notices(spark, odd):
    texts = ["Prose. Released under the MIT License. More prose", "licensed under the apache license version 2.0", "the license to drive"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [x.license for x in r.licenses] for r in mark_licenses(rows).collect()}
    assert found == {0: ["MIT"], 1: ["Apache-2.0"], 2: []}
    assert mark_licenses(odd).where("size(licenses) > 0").count() == 0


def test_similar_licenses_are_told_apart():
    index = NoticeIndex(NOTICES, 5, 0.8)
    for name, notices in NOTICES.items():
        for found in index.search([f"Some prose before it. {notice} And some prose after it." for notice in notices]):
            assert {x["license"] for x in found} == {name}
    unknown = NOTICES["GPL-3.0"][1].replace("version 3", "version 4")
    assert index.search([unknown]) == [[]]


def test_address_rules_and_mined_rules(spark):
    urls = [None, "no address", "http://a.ORG/x", "http://b.example.org/es/1", "http://c.com?q=://d.com/de/1", "http://spam.example.net/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labelled = spark.createDataFrame([(f"http://{h}.example.net/{i}", h == "spam") for i in range(20) for h in ("spam", "good")], "url string, bad boolean")
    found = {r.page_id: (r.host, r.rule, r.verdict) for r in judge_addresses(pages, labelled).collect()}
    assert found[0] == found[1] == ("", None, "allow")
    assert found[2] == ("a.org", "org/", "allow") and found[3][1:] == ("example.org/es/", "block")
    assert found[4] == ("c.com", None, "allow") and found[5][2] == "block"


def test_neighbours_against_brute_force(spark):
    vectors = np.random.default_rng(2).normal(size=(600, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8)]
    table = usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id", "embedding")
    found = nearest_neighbours(table, table.where("id % 20 = 0"), 5).toPandas()
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    hits = sum(len(set(own["id"]) & set(np.argsort(-scores[q])[:5])) for q, own in found.groupby("query_id"))
    assert len(found) == 150 and hits >= 0.9 * 150
    assert nearest_neighbours(table.limit(0), table).count() == 0


def test_quality_is_learnt(spark, tables_mid):
    found = quality_scores_from_tables(spark, tables_mid)
    labels = spark.read.parquet(f"{tables_mid}/labels.parquet")
    unseen = found.join(labels, "doc_id").where("held_out")
    assert unseen.where("predicted = quality").count() >= 0.95 * unseen.count()
    assert found.where(held_out(found["doc_id"]) != found["held_out"]).count() == 0


def test_shingle_frequencies_count_every_text(spark):
    texts = spark.range(25_000).selectExpr("'one two' as text")  # made up
    assert _frequencies(texts, 2).max() == 25_000
