"""Each corpus operator against a plain version, on small tables with odd rows.

All texts, addresses, numbers and credentials here are made up for the tests.
"""

import hashlib
import itertools
import math
import random
import re
from collections import Counter

import pytest

from corpus_pipeline import drop_near_duplicates
from tradeflow.llm.decontamination import leaked_items
from tradeflow.llm.mixture import mixed_text, mixture, permuted
from tradeflow.llm.near_dedup import near_duplicates
from tradeflow.llm.page_text import main_text
from tradeflow.llm.passage_dedup import COVER, PERIOD, without_repeated_passages
from tradeflow.llm.personal_data import personal_data
from tradeflow.llm.secrets import leaked_secrets, without_secrets
from tradeflow.llm.text_search import similar_documents
from tradeflow.llm.token_counts import Automaton, byte_characters
from tradeflow.llm.toxicity import toxicity_scores

RANDOM = random.Random(5)
VOCABULARY = ["".join(RANDOM.choices("abcdefghij", k=RANDOM.randint(2, 7))) for _ in range(400)]
# Columns that operators use for themselves must not clash with those of the input.
SCHEMA = "doc_id long, text string, source string, score double, size long, bucket string, words string"


def words(count):
    return RANDOM.choices(VOCABULARY, k=count)


def edited(text, edits):
    out = text.split()
    for place in RANDOM.sample(range(len(out)), edits):
        out[place] = "edited"
    return " ".join(out)


def table(spark, texts, source=lambda i: f"s{i % 3}"):
    rows = [(i, text, source(i), 0.5, 1, "b", "w") for i, text in texts]
    return spark.createDataFrame(rows, SCHEMA)


def sample():
    base, passage = " ".join(words(300)), " ".join(words(80))
    texts = [base, edited(base, 2), edited(base, 9), base.upper(), None, "", " \t\n ", "one two", "One  two"]
    texts += [" ".join(words(n)) for n in (4, 5, 49, 50, 51, 3000)]
    texts += [" ".join([*words(40), passage, *words(30)]) for _ in range(4)] + [passage, base]
    return list(enumerate(texts, 10)) + [(10, base), (11, "the same id with another text")]


@pytest.fixture(scope="module")
def texts():
    return sample()


def rows(frame, *columns):
    return sorted((tuple(row[c] for c in columns) for row in frame.collect()), key=str)


def test_near_duplicates_match_all_pairs(spark, texts):
    unique = texts[:-2]

    def shingles(text):
        found = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").split()
        return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()

    sets = {i: shingles(text) for i, text in unique}
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    got = rows(near_duplicates(table(spark, unique)), "doc_id", "n_shingles", "component_id", "kept")
    assert got == sorted(((i, len(sets[i]), group[i], i == group[i]) for i in sets), key=str)


def test_near_duplicates_from_the_similarity_asked_for(spark):
    # 6 of 300 words changed, far apart: 266 of 326 shingles are shared, 0.816.
    documents = []
    for i in range(0, 60, 2):
        base = words(300)
        documents += [(i, " ".join(base)), (i + 1, " ".join("edited" if k % 50 == 25 else word for k, word in enumerate(base)))]
    frame = table(spark, documents)
    assert near_duplicates(frame, 80).where("not kept").count() == 30
    assert near_duplicates(frame, 85).where("not kept").count() == 0
    assert rows(drop_near_duplicates(spark, frame, ""), "doc_id") == sorted(((i,) for i in range(0, 60, 2)), key=str)


def test_cover_holds_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_repeated_passages_match_all_windows(spark, texts):
    split = [(i, (text or "").split()) for i, text in texts]
    first = {}
    for i, found in split:
        for k in range(len(found) - 49):
            run = tuple(found[k : k + 50])
            first[run] = min(i, first.get(run, i))
    want = []
    for i, found in split:
        gone = {k + j for k in range(len(found) - 49) if first[tuple(found[k : k + 50])] < i for j in range(50)}
        kept = " ".join(word for k, word in enumerate(found) if k not in gone)
        want.append((i, len(found), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    got = rows(without_repeated_passages(table(spark, texts)), "doc_id", "n_words", "n_removed", "kept_sha256")
    assert got == sorted(want, key=str)


def test_leaks_are_found_and_clean_documents_left_alone(spark, texts):
    items = [" ".join(words(n)) for n in (14, 40, 60)]
    holding = [" ".join([*words(100), item, *words(5)]) for item in items]
    near = " ".join([*words(20), items[1][: items[1].rindex(" ")], "another", *words(9)])
    documents = table(spark, texts + list(enumerate([*holding, near], 1000)))
    benchmark = spark.createDataFrame([*enumerate(items), (7, None), (8, ""), (9, "too short")], "item_id long, text string")
    got = rows(leaked_items(documents, benchmark), "doc_id", "item_id", "first_word")
    assert got == [(1000, 0, 100), (1001, 1, 100), (1002, 2, 100), (1003, 1, 20)]


def test_leaks_with_missing_words_at_the_edges_of_a_document(spark):
    item, before, after = words(40), words(30), words(30)
    documents = {
        1: before + item[:-1], 2: before + item[:-3], 3: item[:-1], 4: item[1:], 5: item[:3] + item[4:],
        6: item[5:] + after, 8: before + item[:20], 9: before + item + after,
    }
    frame = table(spark, [(i, " ".join(found)) for i, found in documents.items()])
    benchmark = spark.createDataFrame([(0, " ".join(item))], "item_id long, text string")
    got = {r["doc_id"]: r for r in leaked_items(frame, benchmark).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6, 9]
    assert [got[i]["similarity"] for i in (1, 3, 4, 6)] == pytest.approx([35 / 36, 35 / 36, 35 / 36, 31 / 36])
    assert [(got[i]["first_word"], got[i]["n_words"]) for i in (1, 3, 6, 9)] == [(30, 39), (0, 39), (0, 35), (30, 40)]


def test_mixture_meets_its_targets(spark):
    documents = [(i, " ".join(words(RANDOM.randint(0, 400)))) for i in range(120)] + [(500, None), (501, "")]
    frame = table(spark, documents, lambda i: None if i < 5 else f"s{i % 4}")
    found = mixture(frame).collect()
    sizes = {i: len((text or "").split()) for i, text in documents}
    assert {r["doc_id"]: r["size"] for r in found} == sizes
    assert all(r["taken"] <= 3 * r["size"] for r in found)
    targets = {r["source_size"]: r["target"] for r in found}
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    for size, target in targets.items():
        assert target <= 3 * size + 1e-6
        assert sum(r["taken"] for r in found if r["source_size"] == size) == pytest.approx(target, abs=100)
    assert rows(mixture(frame), "doc_id", "taken") == sorted(((r["doc_id"], r["taken"]) for r in found), key=str)
    pieces = mixed_text(frame, 32).collect()
    texts = dict(documents)
    for r in pieces:
        assert r["text"] == " ".join(texts[r["doc_id"]].split()[r["first_word"] : r["first_word"] + r["n_words"]])
    assert sum(r["n_words"] for r in pieces) == sum(r["taken"] for r in found)


def test_mixed_text_keeps_white_space_and_draws_are_shuffled(spark):
    frame = table(spark, [(1, " One é\n\ntwo\tthree  four "), (2, "five"), (3, None)], lambda i: "s")
    mixed = mixed_text(frame, 3)
    assert {r["text"] for r in mixed.collect()} == {"One é\n\ntwo", "three  four", "five"}
    plan = mixed._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin \[source_no#\d+, block#", plan)


def test_permutations_reach_every_place():
    import numpy as np

    for size in (1, 2, 5, 64, 1000):
        places = np.arange(size)
        assert sorted(permuted(places, np.zeros(size, dtype=int), size, 3)) == list(range(size))


def test_personal_data_by_format_and_by_context(spark):
    known = [f"please write to anna{i}@mail.example soon or later" for i in range(8)]
    documents = [*enumerate(known), (20, "é please write to anna@localhost soon or later"), (21, None), (22, "")]
    documents += [(23, "1.2.3.4 and 300.1.1.1, +1 (555) 555-0100, 4111 1111 1111 1111 and 4111111111111112")]
    got = {r["doc_id"]: r for r in personal_data(table(spark, documents)).collect()}
    assert got[0]["spans"] == "email:16:34"
    assert (got[20]["n_email"], got[20]["spans"], got[20]["n_by_context"]) == (0, "email:18:32", 1)
    assert [got[23][f"n_{kind}"] for kind in ("email", "ip", "card", "phone")] == [0, 1, 1, 1]
    assert got[21]["spans"] == got[22]["spans"] == ""
    assert got[21]["base_sha256"] == hashlib.sha256(b"").hexdigest()


def test_secrets_by_format_and_by_likelihood(spark):
    def key(length):
        return "".join(RANDOM.choices("0123456789abcdef", k=length))

    documents = [(i, f"Token = '{key(40)}' and an-ordinary-name-{i}-of-a-file") for i in range(200)]
    documents += [(900, f"see {key(22)} there"), (901, None), (902, ""), (903, "AKIA" + "A1" * 8), (904, "plain words")]
    frame = table(spark, documents)
    got = {r["doc_id"]: r for r in leaked_secrets(frame).collect()}
    assert got[0]["spans"] == "assign:0:49,hex:9:49"
    assert got[900]["spans"] == "hex:4:26" and got[900]["n_hex"] == 0
    assert got[903]["n_access"] == 1 and got[901]["spans"] == got[904]["spans"] == ""
    clean = {r["doc_id"]: r["text"] for r in without_secrets(frame).collect()}
    assert clean[900] == "see [secret] there" and clean[904] == "plain words" and clean[901] is None
    assert clean[0] == "[secret]' and an-ordinary-name-0-of-a-file"


def test_short_secrets_are_scored_too(spark):
    """Made-up passwords: three capitals, a sign and four digits."""

    def password():
        return "".join(RANDOM.choices("ABCDXYZ", k=3)) + "_" + "".join(RANDOM.choices("0123456789", k=4))

    ordinary = [f"item{i} in version-{i}.{i % 7} of part{i}b" for i in range(300)]
    documents = [*enumerate(ordinary), *((1000 + i, f"password: {password()}") for i in range(200)), (2000, f"it is {password()} now")]
    got = {r["doc_id"]: r for r in leaked_secrets(table(spark, documents)).collect()}
    assert got[2000]["spans"] == "assign:6:14" and got[2000]["n_assign"] == 0
    assert not any(got[i]["spans"] for i in range(300))


def test_token_lengths_match_greedy_cuts():
    pieces = {"a", "b", "c", "ab", "abc", "bcb", "a</w>", "b</w>", "cb</w>", "c</w>", "abcba</w>"}

    def greedy(word):
        count, start = 0, 0
        while start < len(word):
            ends = (e for e in range(len(word), start, -1) if word[start:e] in pieces or e == len(word) and word[start:] + "</w>" in pieces)
            start, count = next(ends), count + 1
        return count

    automaton = Automaton(sorted(pieces))
    for size in range(8):
        for word in map("".join, itertools.product("abc", repeat=size)):
            assert automaton.length(byte_characters(word)) == greedy(word)
    assert automaton.length("axb") == 1


def test_toxicity_on_held_out_documents(spark):
    insults = ["you idiot", "what a worthless loser you are", "stupid scum"]
    documents, labels = [], []
    for i in range(400):
        toxic = i % 4 == 0
        documents.append((i, " ".join([*words(40), *([RANDOM.choice(insults)] if toxic else []), *words(20)])))
        labels.append((i, int(toxic)))
    documents += [(900, None), (901, "")]
    scores = toxicity_scores(table(spark, documents), spark.createDataFrame([*labels, (900, None)], "doc_id long, toxic int"))
    held = {r["doc_id"]: r for r in scores.collect()}
    assert len(held) == len(documents) and held[900]["score"] == held[901]["score"] < 0.5
    wrong = [i for i, toxic in labels if held[i]["held_out"] and held[i]["predicted"] != toxic]
    assert len(wrong) <= 2


def test_search_matches_all_scores(spark, texts):
    unique = [(i, text) for i, text in texts[:-2]]
    frame = table(spark, unique)
    found = similar_documents(frame, frame.where("doc_id % 2 = 0")).collect()
    asked = {i for i, text in unique if i % 2 == 0 and (text or "").split()}
    assert {r["query_id"] for r in found} == asked
    for query in asked:
        ranked = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1)) and len(ranked) <= 10
        assert ranked == sorted(ranked, key=lambda r: (-r["score"], r["doc_id"]))


def test_search_scores_every_word_of_the_query(spark):
    documents = {i: " ".join(words(RANDOM.randint(1, 120))) for i in range(150)}
    documents |= {200: documents[3], 201: documents[3].upper(), 202: documents[4] + " " + documents[5]}
    split = {i: text.lower().split() for i, text in documents.items()}
    holders = Counter(word for found in split.values() for word in set(found))
    mean = sum(map(len, split.values())) / len(split)

    def score(query, document):
        total = 0.0
        for word in sorted(set(split[query]) & set(split[document])):
            times = split[document].count(word)
            rarity = math.log(1 + (len(split) - holders[word] + 0.5) / (holders[word] + 0.5))
            total += rarity * times * 2.2 / (times + 1.2 * (0.25 + 0.75 * len(split[document]) / mean))
        return total

    frame = table(spark, documents.items())
    found = {(r["query_id"], r["rank"]): r for r in similar_documents(frame, frame.where("doc_id % 5 = 0")).collect()}
    want = {}
    for query in (i for i in documents if i % 5 == 0):
        scores = sorted((-round(score(query, i), 9), i) for i in documents)
        want |= {(query, rank): (i, -s) for rank, (s, i) in enumerate(scores[:10], 1) if s}
    assert {key: r["doc_id"] for key, r in found.items()} == {key: i for key, (i, _) in want.items()}
    assert all(r["score"] == pytest.approx(want[key][1]) for key, r in found.items())


def test_main_text_without_its_surroundings(spark):
    page = (
        '<html><head><title>T</title></head><body><nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies.</div>'
        "<div class=post><h1>Title</h1><p>Caf&eacute; &amp;\n bar<br>opens.<p>Second.<script>x('<p>')</script></div>"
        '<div class="comments"><p>Great article, thank you!</p></div><footer>&copy; Site</footer></body></html>'
    )
    pages = spark.createDataFrame([(1, "u", page, "x"), (2, None, None, "x"), (3, "u", "", "x"), (4, "u", "<p", "x")], "page_id long, url string, html string, text string")
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in main_text(pages).collect()}
    assert got[1] == ("Title\n\nCafé & bar opens.\n\nSecond.", 33)
    assert got[2] == got[3] == ("", 0)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    items = spark.createDataFrame([], "item_id long, text string")
    results = [
        near_duplicates(empty), without_repeated_passages(empty), leaked_items(empty, items), mixture(empty), mixed_text(empty),
        personal_data(empty), leaked_secrets(empty), toxicity_scores(empty, labels), similar_documents(empty, empty), main_text(pages),
    ]
    assert [result.count() for result in results] == [0] * len(results)
