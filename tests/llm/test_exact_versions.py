"""Operators against plain versions that go through everything.

All texts, addresses, numbers and credentials here are made up for the tests.
"""

import json
import random
import re
from collections import Counter

import pytest

from corpus_pipeline import drop_benchmark_leaks, drop_near_duplicates, drop_toxic, redact_secrets
from tradeflow.llm.decontamination import leaked_items
from tradeflow.llm.near_dedup import near_duplicates
from tradeflow.llm.personal_data import KINDS, fixed_formats, personal_data
from tradeflow.llm.token_counts import token_counts

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int"


def documents(spark, rows):
    return spark.createDataFrame([(i, text, "en", "s", len(text or "")) for i, text in rows], DOCUMENTS)


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_personal_data(text):
    """Each format as one pattern, whose finds are checked afterwards."""
    for match in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        yield "email", *match.span()
    for match in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(part) <= 255 for part in match[0].split(".")):
            yield "ip", *match.span()
    for match in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", match[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            yield "card", *match.span()
    for match in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", match[0])) <= 15:
            yield "phone", *match.span()


def test_fixed_formats_on_random_texts():
    chance = random.Random(11)
    parts = ["a", "b.", "@", "@x", ".y", "-", "+", "1", "25", "255.", "300.", "4111 1111 1111 1111", "0", " ", "(", ")", "é", "\n", "%", "٣"]
    for _ in range(20_000):
        text = "".join(chance.choices(parts, k=chance.randint(1, 14)))
        assert [(KINDS[kind], start, end) for kind, start, end in fixed_formats(text)] == list(plain_personal_data(text)), text


def test_contexts_of_long_words_and_neighbouring_identifiers(spark):
    long_word = "x" * 300
    rows = [(i, f"contact {long_word} anna{i}@mail.example today or later") for i in range(8)]
    rows += [(20, f"contact {long_word} anna@localhost"), (21, f"contact {long_word[1:]} anna@localhost")]
    rows += [(30 + i, f"from b{i}@mail.example to c{i}@mail.example") for i in range(8)]
    rows += [(40, "from b@mail.example to root@localhost")]
    found = {r["doc_id"]: r["n_by_context"] for r in personal_data(documents(spark, rows)).collect()}
    assert {i: n for i, n in found.items() if n} == {20: 1, 40: 1}


def similarity(a, b, size):
    a, b = (Counter(tuple(words[i : i + size]) for i in range(len(words) - size + 1)) for words in (a, b))
    return (a & b).total() / max(1, (a | b).total())


def test_leaks_match_all_windows(spark):
    chance = random.Random(12)
    vocabulary = [f"w{i}" for i in range(300)]
    items = {i: chance.choices(vocabulary, k=size) for i, size in enumerate([1, 3, 4, 5, 8, 20, 40, 40, 90])}
    items[0], items[1] = ["rareword"], ["two", "and", "more"]
    texts = {}
    for i in range(190):
        held = list(items[chance.randrange(len(items))])
        for _ in range(chance.choice([0, 0, 1, 1, 2, 3]) if len(held) > 5 else 0):
            held[chance.randrange(len(held))] = "changed"
        texts[i] = chance.choices(vocabulary, k=chance.randint(0, 60)) + held + chance.choices(vocabulary, k=chance.randint(0, 60))
    texts |= {200: [], 201: ["two", "and"], 202: ["and", "two", "more"], 203: ["two", "and", "more"]}
    want = {}
    for i, words in texts.items():
        for item_id, item in items.items():
            size = min(5, len(item))
            found = max(similarity(words[k : k + len(item)], item, size) for k in range(max(1, len(words) - len(item) + 1)))
            if found >= 0.8:
                want[i, item_id] = found
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in items.items()] + [(50, ""), (51, None)], "item_id long, text string")
    frame = documents(spark, [(i, " ".join(words)) for i, words in texts.items()] + [(300, None)])
    got = {(r["doc_id"], r["item_id"]): r["similarity"] for r in leaked_items(frame, benchmark).collect()}
    assert len(want) > 100 and got == pytest.approx(want)


def test_rows_of_one_document_are_judged_by_their_own_texts(spark):
    chance = random.Random(13)
    first, second, third = (" ".join(chance.choices([f"w{i}" for i in range(900)], k=200)) for _ in range(3))
    rows = [(1, first), (2, second), (5, first + " more"), (5, second + " more"), (5, third), (5, third), (6, third + " more"), (7, None)]
    frame = documents(spark, rows)
    got = sorted((r["doc_id"], r["component_id"]) for r in near_duplicates(frame).collect())
    assert got == [(1, 1), (2, 2), (5, 1), (5, 2), (5, 5), (5, 5), (6, 5), (7, 7)]
    kept = drop_near_duplicates(spark, frame, "")
    assert kept.columns == frame.columns
    assert sorted((r["doc_id"], r["text"] or "") for r in kept.collect()) == [(1, first), (2, second), (5, third), (7, "")]


def test_token_counts(spark, scratch):
    path = f"{scratch}/pieces.json"
    pieces = ["a", "b", "ab", "a</w>", "b</w>", "ab</w>", "1</w>", "!</w>"]
    with open(path, "w") as file:
        json.dump({"model": {"vocab": {piece: i for i, piece in enumerate(pieces)}}}, file)
    rows = [(1, "ab abab  Ab!"), (2, None), (3, ""), (4, "11"), (None, "a"), (1, "ab " * 50_000)]
    frame = documents(spark, rows).selectExpr("*", "1 as n_tokens")
    got = sorted((r["doc_id"] or 0, r["n_words"], r["n_tokens"]) for r in token_counts(frame, path).collect())
    assert got == [(0, 1, 1), (1, 4, 5), (1, 50_000, 50_000), (2, 0, 0), (3, 0, 0), (4, 2, 2)]
    assert token_counts(frame.limit(0), path).count() == 0


def test_stages_keep_clean_documents_and_columns(spark, scratch):
    chance = random.Random(14)

    def prose(size):
        return " ".join(chance.choices([f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(600)], k=size))

    item = prose(30)
    rows = [(i, prose(60) + (" you stupid worthless idiot " if i % 5 == 0 else " ") + prose(20)) for i in range(300)]
    rows += [(400, f"{prose(20)} {item} {prose(20)}"), (401, None), (402, ""), (403, "password = Abc12345 here")]
    frame = documents(spark, rows)
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    def ids(kept):
        assert kept.columns == frame.columns
        return {r["doc_id"] for r in kept.collect()}

    everything = {i for i, _ in rows}
    assert ids(drop_toxic(spark, frame, scratch)) == everything - set(range(0, 300, 5))
    assert ids(drop_benchmark_leaks(spark, frame, scratch)) == everything - {400}
    redacted = {r["doc_id"]: r for r in redact_secrets(spark, frame, scratch).collect()}
    assert redacted.keys() == everything
    assert (redacted[403]["text"], redacted[403]["n_chars"]) == ("[secret] here", 13)
    assert all(redacted[i]["text"] == text for i, text in rows if i != 403)
