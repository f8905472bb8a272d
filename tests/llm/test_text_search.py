"""Indexes of the text search against the sums of all scores.  Words are random numbers."""

import numpy as np
import pyarrow as pa
import pytest

from tradeflow.llm import text_search
from tradeflow.llm.text_search import Index, Queries


@pytest.mark.parametrize("cells", [0, 2_000, 1 << 20])
def test_no_document_above_the_limit_is_missed(monkeypatch, cells):
    monkeypatch.setattr(text_search, "FREQUENT_CELLS", cells)
    chance = np.random.default_rng(4)
    documents, vocabulary = 500, 300
    places = np.minimum(chance.zipf(1.3, 30_000) - 1, vocabulary - 1)
    rows = np.sort(chance.integers(0, documents, len(places)))
    held = np.array([len(np.unique(rows[places == word])) for word in range(vocabulary)])
    words = np.arange(vocabulary)
    queries = Queries(words[:0], words[:0], words[:0], words, np.log(1 + (documents - held + 0.5) / (held + 0.5)), words[:0], 60.0)
    index = Index.of(np.arange(documents) + 7, np.bincount(rows, minlength=documents), rows, places, queries)
    scores = np.zeros((vocabulary, documents))
    scores[np.repeat(words, np.diff(index.starts)), index.holders] = index.scores
    for size in (1, 5, 40, 200):
        query = np.sort(chance.choice(vocabulary, size, replace=False))
        full = scores[query].sum(axis=0)
        for limit in (0.0, np.sort(full)[-10], full.max(), full.max() + 1):
            found, got = index.search(query, limit)
            assert found.tolist() == np.flatnonzero((full >= limit) & (full > 0)).tolist()
            assert got.tolist() == full[found].tolist()


@pytest.mark.parametrize("matrix_words", [10, 512])
def test_long_queries_find_the_same_by_matrix_products(monkeypatch, matrix_words):
    monkeypatch.setattr(text_search, "MATRIX_WORDS", matrix_words)
    chance = np.random.default_rng(5)
    documents, vocabulary = 500, 300
    places = np.minimum(chance.zipf(1.3, 30_000) - 1, vocabulary - 1)
    rows = np.sort(chance.integers(0, documents, len(places)))
    words = np.arange(vocabulary)
    queries = Queries(words[:0], words[:0], words[:0], words, chance.random(vocabulary) * 9, words[:0], 60.0)
    index = Index.of(np.arange(documents), np.bincount(rows, minlength=documents), rows, places, queries)
    asked = [np.sort(chance.choice(vocabulary, size, replace=False)) for size in (1, 5, 40, 200, 299)]
    for best in (1, 10, documents):
        limits = np.array([np.sort(index.search(query, 0.0)[1])[-best:][0] for query in asked])
        found = {i: (rows.tolist(), scores.tolist()) for i, rows, scores in index.search_all(asked, limits)}
        assert found == {i: tuple(column.tolist() for column in index.search(query, limits[i])) for i, query in enumerate(asked)}


def test_documents_are_split_once_for_all_parts_of_the_queries(spark, monkeypatch):
    chance = np.random.default_rng(6)
    texts = [(i, " ".join(f"w{word}" for word in chance.zipf(1.3, 60) % 900)) for i in range(120)]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    whole = text_search.similar_documents(documents, documents.where("doc_id % 4 = 0")).collect()
    passes = []
    share = text_search._shared_words
    monkeypatch.setattr(text_search, "_shared_words", lambda sent: passes.append(1) or share(sent))
    monkeypatch.setattr(text_search, "QUERY_WORDS_AT_ONCE", 400)
    parts = text_search.similar_documents(documents, documents.where("doc_id % 4 = 0")).collect()
    assert sorted(parts) == sorted(whole) and len(whole) == 300
    assert len(passes) == 1


def test_words_are_read_from_a_part_of_a_batch():
    column = pa.array([np.arange(i % 4, dtype=np.int32).tobytes() for i in range(600)], pa.binary())
    rows, places = text_search._unpacked(column.slice(258, 300))
    assert rows.tolist() == [i - 258 for i in range(258, 558) for _ in range(i % 4)]
    assert places.tolist() == [place for i in range(258, 558) for place in range(i % 4)]


def test_many_words_in_many_documents():
    documents, vocabulary = 3_000, 1_000_000
    words = np.arange(vocabulary)
    queries = Queries(words[:0], words[:0], words[:0], words, np.ones(vocabulary), words[:0], 1.0)
    places = np.arange(vocabulary - documents, vocabulary, dtype=np.int32)
    index = Index.of(np.arange(documents), np.ones(documents), np.arange(documents), places, queries)
    assert [index.ids[index.search(places[i : i + 1], 1.0)[0]].tolist() for i in (0, 1_500, 2_999)] == [[0], [1_500], [2_999]]
