"""Texts without spaces are encoded as the SentencePiece library does, and in time."""

import os
import random

import pyarrow as pa
import pytest
import sentencepiece

from listing_engine.llm.sentence_pieces import MODEL_FILE, WordCodes, decode_ids, read_vocabulary

COMMON = "的一是不了人我在有他这中大来上国个到说们为子和你地出道也时年得就那要下以生会自着去之过家学对可"


def made_up_texts():
    """Long runs without spaces, invented for the test."""
    r = random.Random(5)
    base64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    return {
        "chinese": "".join(r.choice(COMMON) if r.random() < 0.5 else chr(r.randint(0x4E00, 0x9FA5)) for _ in range(340_000)),
        "base64": "".join(r.choice(base64) for _ in range(300_000)),
        "one_letter": "a" * 100_001,
        "joined_words": "theinternationalorganisation" * 3_000 + "é" * 99,
        "ruler": "=" * 5_001 + "\n" + "-" * 70 + " " * 200,
        "genome": "".join(r.choice("ACGT") for _ in range(50_000)),
    }


@pytest.fixture(scope="module")
def model():
    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return read_vocabulary(path), sentencepiece.SentencePieceProcessor(model_file=path)


@pytest.mark.parametrize("name", made_up_texts())
def test_texts_without_spaces_get_the_ids_of_the_library(model, name):
    vocabulary, library = model
    text = made_up_texts()[name]
    [ids] = WordCodes(vocabulary).encode(pa.array([text]))
    assert ids.to_pylist() == [library.encode(text)]
    assert decode_ids(vocabulary, ids).to_pylist() == [text]
