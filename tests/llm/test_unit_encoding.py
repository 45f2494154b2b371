"""Units encoded together or one by one have the ids of the whole texts."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from reelhouse.llm import unit_encoding
from reelhouse.llm.textbatch import utf8

ODD_PARTS = [" ", "  ", "\n", "\n\n", "\t", "\N{NO-BREAK SPACE}", "\N{IDEOGRAPHIC SPACE}",
             "\N{EM SPACE}", "\x85", "\x1c", "'s", "'", ",", "...", "<|endoftext|>", "<|endof",
             "text|>", "\N{LATIN SMALL LETTER E WITH ACUTE}", "e\N{COMBINING ACUTE ACCENT}",
             "12", "\N{VULGAR FRACTION ONE HALF}", "\N{CJK UNIFIED IDEOGRAPH-65E5}",
             "\N{SLIGHTLY SMILING FACE}"]


@pytest.fixture
def definition():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


@pytest.fixture
def encoder(definition):
    """An encoder that has met nothing yet, and the texts it gives to the tokenizer."""
    unit_encoding.byte_level_encoder.cache_clear()
    found, given = unit_encoding.byte_level_encoder(definition, special_tokens=True), []
    encode = found._encode
    found._encode = lambda texts: given.extend(texts) or encode(texts)
    yield found, given
    unit_encoding.byte_level_encoder.cache_clear()


def made_up_words(rng, n):
    return ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 12))) for _ in range(n)]


def check(encoder, definition, texts):
    ids, at = unit_encoding.document_ids(encoder, *utf8(pa.array(texts)))
    wanted = Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:], strict=True)] \
        == [e.ids for e in wanted]


def test_new_words_are_encoded_many_to_a_text(encoder, definition):
    words = made_up_words(random.Random(1), 20_000)
    check(encoder[0], definition, [" ".join(words[k:k + 500]) for k in range(0, len(words), 500)])
    assert len(encoder[1]) < len(words) / 50


def test_odd_texts_encoded_together_have_the_same_ids(encoder, definition):
    rng = random.Random(2)
    parts = ODD_PARTS + made_up_words(rng, 300)
    for _ in range(20):
        check(encoder[0], definition, ["".join(rng.choices(parts, k=rng.randint(0, 60)))
                                       for _ in range(200)])


def test_bytes_that_are_no_text_leave_other_ids_as_they_are(encoder, definition):
    words = made_up_words(random.Random(3), 1000)
    # Made up for the test: a cut-off letter in the middle of a text.
    raw = " ".join(words).encode() + b" \xc3 " + " ".join(words[::-1]).encode()
    ids, _ = unit_encoding.document_ids(encoder[0], np.frombuffer(raw, np.uint8),
                                        np.array([0, len(raw)]))
    wanted = Tokenizer.from_str(definition).encode(raw.decode("utf-8", "replace"),
                                                   add_special_tokens=False)
    assert ids.tolist() == wanted.ids


def test_frequent_words_stay_known_when_room_runs_out(encoder, definition, monkeypatch):
    monkeypatch.setattr(unit_encoding, "CACHED_UNITS", 3000)
    rng = random.Random(4)
    frequent = made_up_words(rng, 500)
    for turn in range(12):
        encoder[1].clear()
        check(encoder[0], definition, [" " + " ".join(frequent + made_up_words(rng, 500))])
        assert turn == 0 or not any(" " + frequent[7] + " " in text + " " for text in encoder[1])
