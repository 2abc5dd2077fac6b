import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from lineledger.llm import bpe

SCHEMA = "doc_id long, text string, ids string"


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def prose(seed, words, letters="abcdeghiorstu"):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(1, 9))) + rng.choice(["", "", ",", ".\n", "'s"]) for _ in range(words))


def odd_texts():
    """Made-up texts: copies, shared passages, passages without spaces, special tokens and white space of all kinds."""
    passage = prose(1, 900)
    solid, cyrillic = prose(2, 900).replace(" ", ""), prose(3, 900, "абвгдежзик")
    texts = [passage, passage, passage[7:], prose(4, 50) + passage + prose(5, 50), "x" + passage + "  <|endoftext|>" + passage]
    texts += [solid, "a" + solid + "b", solid + passage, cyrillic, "　" + cyrillic + " \n\n " + passage, "<|endof" + passage + "text|>"]
    return texts + [None, "", " ", "\n" * 50, "a" * 30_000, "ab" * 9_000, "ab" * 9_000 + "c", " " * 300_000 + "x", "🙂é" * 2_000, "\u0000  b"]


def test_ids_equal_those_of_the_tokenizers_library_and_decode_to_the_text(spark, path):
    texts = odd_texts()
    docs = spark.createDataFrame([(i if i % 7 else None, t, "own") for i, t in enumerate(texts)] + [(3, texts[3], "own")], SCHEMA)
    rows = bpe.decoded(bpe.encoded(docs.repartition(5), path), path).collect()
    tokenizer = Tokenizer.from_file(path)
    expected = [(i if i % 7 else None, tokenizer.encode(t or "", add_special_tokens=False).ids, t or "") for i, t in enumerate(texts)]
    assert sorted(map(tuple, rows), key=str) == sorted([*expected, expected[3]], key=str)


def test_repeated_stretches_are_encoded_once(spark, path):
    docs = spark.createDataFrame([(i, prose(1, 4_000) if i else prose(2, 4_000), "") for i in range(20)], SCHEMA)
    field = bpe.shared_stretches(docs)
    shared = bpe.stretches_of(prose(1, 4_000).encode(), bpe.cuts(np.frombuffer(prose(1, 4_000).encode(), np.uint8)))
    assert 10 < len(shared) == int(np.unpackbits(field).sum())


def test_cuts_follow_the_text_and_not_its_place():
    text = prose(8, 20_000).encode()
    at = bpe.cuts(np.frombuffer(text, np.uint8))
    moved = bpe.cuts(np.frombuffer(b"some words before" + text, np.uint8)) - len(b"some words before")
    assert len(at) > 20 and set(at) <= set(moved)


def test_an_empty_table_gives_an_empty_result(spark, path):
    assert bpe.decoded(bpe.encoded(spark.createDataFrame([], SCHEMA), path), path).collect() == []


def test_other_kinds_of_vocabularies_are_refused(path):
    with pytest.raises((ValueError, KeyError)):
        bpe.Vocabulary(path.replace("byte_bpe_50k", "word_bpe_49k"))
