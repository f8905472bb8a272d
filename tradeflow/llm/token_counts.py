"""Token counts of texts by a linear longest-match automaton.

A text's words are cut greedily into the longest pieces that the vocabulary
holds.  The vocabulary is a trie in which every node knows where matching goes on
once it can't be extended (its failure link), and how many pieces are complete by
then.  Each character is read once, and no piece is ever built.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOCABULARY = "word_bpe_49k.json"
WORD_END = "</w>"
_CACHED_WORDS = 200_000
_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


def token_counts(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Count the tokens of ``documents`` (doc_id, text).

    ``vocabulary`` is the path of a tokenizer's JSON file whose pieces are UTF-8
    bytes written as characters, with a mark at word ends.  By default it is
    word_bpe_49k.json in the folder that TOKENIZER_DIR names.  The driver reads it.

    Returns one row per input row: ``doc_id``, ``n_words`` (runs of letters,
    single digits and runs of signs) and ``n_tokens``.  A null text has none.  Rows
    without a doc_id are counted too, and other columns are ignored.

    Cutting off the longest piece each time can give other pieces than the merges
    of a byte-pair tokenizer with the same vocabulary.  The count is an estimate of
    such a tokenizer's, which needs some 3% more tokens for ordinary prose.
    """
    if vocabulary is None:
        vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(vocabulary, encoding="utf-8") as file:
        pieces = sorted(json.load(file)["model"]["vocab"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, lengths = Automaton(pieces), {}
        for batch in batches:
            words, tokens = [], []
            for text in batch.column("text"):
                found = _WORD.findall(unicodedata.normalize("NFC", text.as_py() or "").lower())
                for word in set(found).difference(lengths):
                    lengths[word] = automaton.length(byte_characters(word))
                words.append(len(found))
                tokens.append(sum(map(lengths.__getitem__, found)))
                if len(lengths) > _CACHED_WORDS:
                    lengths.clear()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                ["doc_id", "n_words", "n_tokens"],
            )

    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return documents.mapInArrow(count, "doc_id long, n_words long, n_tokens long")


def _byte_alphabet() -> list[str]:
    """Printable Latin-1 characters stand for their own byte; the other bytes follow from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


_BYTES = _byte_alphabet()


def byte_characters(word: str) -> str:
    return "".join([_BYTES[byte] for byte in word.encode()])


class Automaton:
    """A trie of pieces with failure links; node 0 is its root."""

    def __init__(self, pieces: Iterable[str]) -> None:
        self.next: list[dict[str, int]] = [{}]
        complete = [False]
        for piece in pieces:
            ends_word = piece.endswith(WORD_END) and piece != WORD_END
            node = 0
            for symbol in [*piece.removesuffix(WORD_END), WORD_END] if ends_word else piece:
                if symbol not in self.next[node]:
                    self.next[node][symbol] = len(self.next)
                    self.next.append({})
                    complete.append(False)
                node = self.next[node][symbol]
            complete[node] = True
        self.failure: list[int | None] = [None] * len(self.next)
        self.popped = [0] * len(self.next)
        waiting = deque([0])
        while waiting:
            parent = waiting.popleft()
            for symbol, node in self.next[parent].items():
                waiting.append(node)
                if complete[node]:
                    self.failure[node], self.popped[node] = 0, 1
                    continue
                state, popped = self.failure[parent], self.popped[parent]
                while state is not None and symbol not in self.next[state]:
                    state, popped = self.failure[state], popped + self.popped[state]
                if state is not None:
                    self.failure[node], self.popped[node] = self.next[state][symbol], popped

    def length(self, word: str) -> int:
        """How many pieces ``word`` is cut into; 1 if some part of it is in no piece.

        The mark at a word's end may belong to the last piece, but needs none of its own.
        """
        state, total = 0, 0
        for symbol in word:
            while symbol not in self.next[state]:
                if self.failure[state] is None:
                    return 1
                total += self.popped[state]
                state = self.failure[state]
            state = self.next[state][symbol]
        while state and WORD_END not in self.next[state]:
            if self.failure[state] is None:
                return 1
            total += self.popped[state]
            state = self.failure[state]
        return total + 1 if state else total
