"""Byte-level BPE as a streaming transducer, and back to text.

Text comes in blocks of any size and ids leave as soon as no later text can change them.
Merges only reach a bounded way back from unseen text: a merge (left, right) at the edge
moves it to the start of ``left``, and the next one to move it comes later in the merge
list and has a right part that begins with this ``left``. The longest such chain is the
sufficient lookahead. So a word of any length, like a text without spaces, needs no more
memory than a block and the lookahead.
"""

from __future__ import annotations

import codecs
import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardwise.llm.tables import parts, text_bytes

# In the folder that TOKENIZER_DIR names, unless a full path is given.
TOKENIZER = "byte_bpe_50k.json"
BLOCK_CHARS = 1 << 16
PART_BYTES = 4 << 20
# Words of more characters are encoded each time instead of being remembered.
REMEMBERED_CHARS = 64
# The tokenizer's words: contractions, letters, digits, other marks, white space.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# The same for ASCII texts, where the standard library is faster.
_SPACE = r"\x20\x09-\x0D"
_ASCII_WORDS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^{_SPACE}A-Za-z0-9]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
# One character of each kind of word that has no fixed length.
_KINDS = "a1. "
# Bytes that stand for themselves in the vocabulary; the others follow from character 256 on.
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_CHARS = {b: chr(b) for b in _PRINTED} | {
    b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in _PRINTED)}
_LATIN = str.maketrans({chr(b): c for b, c in _BYTE_CHARS.items()})


def sufficient_lookahead(merges: Iterable[tuple[str, str]]) -> int:
    """How many bytes before unseen text a token may still change.

    Needs a merge list whose parts are single bytes or made by earlier merges.
    """
    made, reach, most = set(), {}, 0
    for left, right in merges:
        if any(len(x) > 1 and x not in made for x in (left, right)):
            raise ValueError(f"the merge of {left!r} and {right!r} comes before its parts")
        made.add(left + right)
        far = len(left) + max(reach.get(right[:n], 0) for n in range(1, len(right) + 1))
        reach[left] = max(far, reach.get(left, 0))
        most = max(most, far)
    return most


class Vocabulary(dict):
    """A tokenizer file: ids of words, remembered up to ``most`` of them, and bytes of ids."""

    def __init__(self, path: str, most: int = 500_000):
        self.tokenizer, self.most, self.assigned = Tokenizer.from_file(path), most, set()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.lookahead = sufficient_lookahead(map(tuple, spec["model"]["merges"]))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.marks = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")"
                                if self.special else "(?!)()")
        self.held = max(3, *map(len, self.special), 3)
        byte_of = {c: b for b, c in _BYTE_CHARS.items()}
        self.bytes_of = {i: bytes(byte_of[c] for c in token) for token, i in spec["model"]["vocab"].items()
                         if token not in self.special}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}

    def words(self, text: str) -> list[str]:
        if text.isascii():
            return _ASCII_WORDS.findall(text)
        new = set(text) - self.assigned
        # Libraries differ on characters that are too new for one of them.
        if any(unicodedata.category(c) == "Cn" for c in new):
            return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        self.assigned |= new
        return _WORDS.findall(text)

    def merged(self, chars: str) -> list[tuple[int, int]]:
        """Ids and lengths of the tokens of one word, given in the vocabulary's characters."""
        return [(t.id, len(t.value)) for t in self.tokenizer.model.tokenize(chars)]

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = tuple(i for i, _ in self.merged(byte_chars(word)))
        if len(word) <= REMEMBERED_CHARS:
            if len(self) >= self.most:
                self.clear()
            self[word] = ids
        return ids


def byte_chars(text: str) -> str:
    """The text's bytes, each as its character in the vocabulary."""
    return text.encode("utf-8", "replace").decode("latin-1").translate(_LATIN)


class Encoder:
    """Turns blocks of one text into ids: ``feed`` each block, then ``finish``."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.rest = ""      # text whose words may still change
        self.kind = ""      # of the open word, if a part of it has been taken from the rest
        self.tail = ""      # the bytes of that part whose tokens may still change

    def feed(self, block: str) -> list[int]:
        *ended, rest = self.vocabulary.marks.split(self.rest + block)
        ids = []
        for i, part in enumerate(ended):
            ids += [self.vocabulary.special[part]] if i % 2 else self._close(part)
        self.rest = rest
        return ids + self._advance()

    def finish(self) -> list[int]:
        rest, self.rest = self.rest, ""
        return self._close(rest)

    def _close(self, text: str) -> list[int]:
        return self._ids(self.vocabulary.words(self.kind + text))

    def _ids(self, words: list[str]) -> list[int]:
        ids = []
        if self.kind:
            ids = [i for i, _ in self.vocabulary.merged(self.tail + byte_chars(words[0][1:]))]
            words, self.kind, self.tail = words[1:], "", ""
        ids.extend(chain.from_iterable(map(self.vocabulary.__getitem__, words)))
        return ids

    def _advance(self) -> list[int]:
        """Ids of the words that later text can't change, and of a long open word's stable tokens."""
        text = self.kind + self.rest
        words, end, sure = self.vocabulary.words(text), len(text), len(text) - self.vocabulary.held
        while words and end > sure:
            end -= len(words.pop())
        ids = []
        if words:
            ids, self.rest = self._ids(words), text[end:]
        inside = self.rest[:-self.vocabulary.held]
        if len(inside) > self.vocabulary.lookahead:
            self.kind = self.kind or next(k for k in _KINDS if len(self.vocabulary.words(k + inside[-1])) == 1)
            self.tail += byte_chars(inside)
            self.rest = self.rest[len(inside):]
            stable = len(self.tail) - self.vocabulary.lookahead
            end = 0
            for i, size in self.vocabulary.merged(self.tail):
                if end + size > stable:
                    break
                ids.append(i)
                end += size
            self.tail = self.tail[end:]
        return ids


class Decoder:
    """Turns ids into text as they come; a character may spread over several ids."""

    def __init__(self, vocabulary: Vocabulary):
        self.bytes_of = vocabulary.bytes_of
        self.state = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int], final: bool = False) -> str:
        return self.state.decode(b"".join([self.bytes_of.get(i, b"") for i in ids]), final)


@lru_cache(1)
def vocabulary(tokenizer: str = TOKENIZER) -> Vocabulary:
    """The worker's vocabulary; kept between tasks."""
    return Vocabulary(os.path.join(os.environ.get("TOKENIZER_DIR", ""), tokenizer))


def encode_text(text: str, known: Vocabulary, block_chars: int = BLOCK_CHARS) -> Iterator[list[int]]:
    encoder = Encoder(known)
    for at in range(0, len(text), block_chars):
        yield encoder.feed(text[at:at + block_chars])
    yield encoder.finish()


def encode(docs: DataFrame, tokenizer: str = TOKENIZER) -> DataFrame:
    """``doc_id`` and the token ``ids`` of every whole text, row by row.

    The ids are the tokenizer library's, control strings inside a text included. A null or
    empty text has no ids; repeated rows stay; an empty table gives an empty one; other
    columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(tokenizer)
        for batch in parts(batches, PART_BYTES):
            found = [np.fromiter(chain.from_iterable(encode_text(text.decode("utf-8", "replace"), known)), np.int32)
                     for text in text_bytes(batch.column("text"))]
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *found])))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, ids array<int>")


def decode(encoded: DataFrame, tokenizer: str = TOKENIZER) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with the ``text`` that the ids stand for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(tokenizer)
        for batch in batches:
            texts = [Decoder(known).feed(ids.values.to_pylist() if ids.is_valid else (), final=True) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), pa.array(texts, pa.string())],
                                             ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids array<int>, text string")


def round_trip_digests(docs: DataFrame, tokenizer: str = TOKENIZER) -> DataFrame:
    """Per document: its number of tokens, and digests of its ids and of the text decoded from them."""
    return decode(encode(docs, tokenizer), tokenizer).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
