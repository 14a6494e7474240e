"""Token ids of whole texts, each distinct word encoded once per worker."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from cardwise.llm.tables import text_bytes

# In the folder that TOKENIZER_DIR names, unless a full path is given.
TOKENIZER = "word_bpe_49k.json"
_MARKS = '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'


class WordIds(dict):
    """Numbers of words whose ids lie one after another in ``ids``.

    For tokenizers that drop white space and split letters from other characters, such
    as the default one: the ids of a text are those of its words. Words of letters only
    go straight to the merge model. Control strings get their own ids, as the tokenizer gives
    them, unless ``control`` is off: then they are ordinary text. Past ``most`` words it starts anew, which bounds a
    worker's memory and changes no result.
    """

    def __init__(self, path: str, most: int = 1_000_000, control: bool = True):
        self.tokenizer, self.most = Tokenizer.from_file(path), most
        self.control = {t.content.encode(): i for i, t in self.tokenizer.get_added_tokens_decoder().items()} if control else {}
        self.marks = re.compile(b"(" + b"|".join(map(re.escape, self.control)) + b")")
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.rest = lru_cache(100_000)(lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids)
        self._restart()

    def _restart(self):
        self.clear()
        self.ids, self.starts, self.sizes = array("I", [0]), array("q"), array("q")

    def word(self, word: str) -> list[int]:
        core = word.rstrip(_MARKS)
        if not core.isalpha() or not (core.isascii() or core.islower() and is_normalized("NFC", core)):
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        # Letters of ASCII stand for their own bytes.
        found = [t.id for t in self.model.tokenize(core if core.isascii() else self.letters.pre_tokenize_str(core)[0][0])]
        return found + self.rest(word[len(core):]) if len(core) < len(word) else found

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self.starts)
        found = self.word(word.decode("utf-8", "replace"))
        self.starts.append(len(self.ids))
        self.sizes.append(len(found))
        self.ids.extend(found)
        return number

    def encode(self, text: bytes) -> np.ndarray:
        """The ids of a text in UTF-8."""
        if any(mark in text for mark in self.control):
            return np.concatenate([np.array([self.control[x]], np.uint32) if i % 2 else self._plain(x)
                                   for i, x in enumerate(self.marks.split(text))])
        return self._plain(text)

    def encode_all(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text of a string column; a null is empty. Words are looked up once for
        all texts, so the column should be small enough to hold the ids of all."""
        marked = {i: x for i, x in enumerate(text_bytes(texts)) if any(mark in x for mark in self.control)}
        if len(self) > self.most:
            self._restart()
        words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
        found = words.flatten().dictionary_encode()
        distinct = found.dictionary.cast(pa.binary()).to_pylist()
        numbers = np.fromiter(map(self.__getitem__, distinct), np.int64, len(distinct))[found.indices.to_numpy()]
        ids, ends = self._ids(numbers)
        upto = np.append(0, ends)[words.offsets.to_numpy() - words.offsets[0].as_py()]
        return [self.encode(marked[i]) if i in marked else ids[start:end]
                for i, (start, end) in enumerate(zip(upto[:-1].tolist(), upto[1:].tolist()))]

    def _plain(self, text: bytes) -> np.ndarray:
        if len(self) > self.most:
            self._restart()
        words = text.lower().split()
        if not words:
            return np.empty(0, np.uint32)
        return self._ids(np.fromiter(map(self.__getitem__, words), np.int64, len(words)))[0]

    def _ids(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words one after another, and how many there are up to the end of each word."""
        sizes = np.frombuffer(self.sizes, np.int64)[numbers]
        starts = np.frombuffer(self.starts, np.int64)[numbers]
        ends = np.cumsum(sizes)
        at = np.repeat(starts - (ends - sizes), sizes)
        at += np.arange(len(at))
        return np.frombuffer(self.ids, np.uint32)[at], ends


@lru_cache(1)
def word_ids(tokenizer: str = TOKENIZER) -> WordIds:
    """The worker's encoder; kept between tasks."""
    return WordIds(os.path.join(os.environ.get("TOKENIZER_DIR", ""), tokenizer))
