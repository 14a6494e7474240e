"""Streaming BPE against the tokenizer library, on made-up texts."""

import hashlib
import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from cardwise.llm import byte_bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.TOKENIZER)
ODD = ["", " ", "  \n\n x  ", "it's 'tis we'RE I'll 12ab ½", "<|endoftext|>", "a <|endoftext|><|endoftext| >  <|endoftext|>b",
       "naïve 한국어 \U0001f9d1‍\U0001f680", "՘࢏x\U0003fc3b new letters", "  \x1c\x85", "-" * 5000, " " * 4000 + "x",
       "\n" * 700, "abcd" * 2000, "é" * 3000, "7" * 2500, "word" * 300 + "'s" + "!" * 900 + "'s"]


@pytest.fixture(scope="module")
def plain():
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def known():
    return byte_bpe.Vocabulary(PATH, most=50)


def _ids(text, known, block):
    return [i for ids in byte_bpe.encode_text(text, known, block) for i in ids]


@pytest.mark.parametrize("block", [1, 7, 400, 1 << 16])
def test_any_blocks_give_the_librarys_ids(plain, known, block):
    for text in ODD:
        want = plain.encode(text, add_special_tokens=False).ids
        assert _ids(text, known, block) == want, text[:40]
        decoder = byte_bpe.Decoder(known)
        assert "".join([decoder.feed([i]) for i in want]) + decoder.feed([], True) == plain.decode(want, skip_special_tokens=False)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["a", " ", "  ", "\n", "'s", "'", "9", "é", "...", "<|endoftext|>", "<|endo", "the", "-" * 40, "ing"]), max_size=30),
       st.integers(1, 20))
def test_mixed_texts(pieces, block):
    known, text = byte_bpe.vocabulary(PATH), "".join(pieces)
    assert _ids(text, known, block) == known.tokenizer.encode(text, add_special_tokens=False).ids


def test_lookahead_is_sufficient(tmp_path):
    """Random merge lists over few letters, where tokens change far back."""
    pick = random.Random(3)
    for n in range(60):
        tokens, merges = list("abc"), []
        while len(merges) < 12:
            pair = pick.choice(tokens), pick.choice(tokens)
            if "".join(pair) not in tokens:
                merges.append(pair)
                tokens.append("".join(pair))
        rest = sorted(set(pre_tokenizers.ByteLevel.alphabet()) - set(tokens))
        made = Tokenizer(models.BPE(vocab={t: i for i, t in enumerate(tokens + rest)}, merges=merges))
        made.pre_tokenizer, made.decoder = pre_tokenizers.ByteLevel(add_prefix_space=False), decoders.ByteLevel()
        path = str(tmp_path / f"{n}.json")
        made.save(path)
        known = byte_bpe.Vocabulary(path)
        for _ in range(20):
            text = "".join(pick.choices("abc", k=pick.randint(1, 400)))
            assert _ids(text, known, 5) == made.encode(text).ids


def test_merges_before_their_parts_are_refused():
    with pytest.raises(ValueError):
        byte_bpe.sufficient_lookahead([("ab", "c"), ("a", "b")])
    assert byte_bpe.sufficient_lookahead([]) == 0


def test_memory_of_a_long_word_is_bounded(known):
    encoder = byte_bpe.Encoder(known)
    for _ in range(200):
        encoder.feed("x" * 1000)
        assert len(encoder.tail) + len(encoder.rest) < 3 * known.lookahead + 1000


def test_digests(spark, plain):
    rows = [(i, t, "own") for i, t in enumerate(ODD)] + [(None, "no id", "own"), (99, None, "own"), (3, ODD[3], "own")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids string")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = []
    for i, text, _ in rows:
        ids = plain.encode(text or "", add_special_tokens=False).ids
        want.append((i, len(ids), digest(",".join(map(str, ids))), digest(plain.decode(ids, skip_special_tokens=False))))
    got = [tuple(r) for r in byte_bpe.round_trip_digests(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert byte_bpe.round_trip_digests(docs.where("false")).count() == 0
