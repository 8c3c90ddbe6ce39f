"""Texts are encoded by pieces, with the ids that their tokenizer gives to the whole text."""

import os
import random
from array import array

import tiktoken
from tokenizers import Tokenizer

from tidewater.llm.chunked_text import PieceEncoder, pieces
from tidewater.llm.prefix_bpe import RANKS_FILE, SPLIT_PATTERN, codec
from tidewater.llm.token_records import TOKENIZER_FILE, token_encoder

# Made-up parts of texts: words, contractions, scripts, marks and every kind of white space.
PARTS = [
    *" \n\t\r.,'-_!%×÷²1٣aéŁжʼ字\x00\x1ć  \x85🙂", "  ", "\n\n", " \n", "\r\n", "...", "'s", "'ll", "tide", "Tide", " naïve", " don't", "<|endoftext|>"
]


def _texts(n):
    draw = random.Random(5)
    return ["", *PARTS, *("".join(draw.choices(PARTS, k=draw.randint(2, 14))) for _ in range(n))]


def test_a_word_is_encoded_once_whatever_ends_it():
    given = []
    encoder = PieceEncoder(lambda new: given.extend(new) or [p.encode() for p in new])
    texts = ["The tide. A tide, one tide!\nThe tide...\n\nThe tide"]
    assert [t.decode() for t in encoder(texts)] == texts
    assert [p for p in given if "tide" in p] == [" tide"]


def test_ids_are_those_of_the_whole_text():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        content = f.read()
    tokenizer = Tokenizer.from_str(content)
    tokenizer.encode_special_tokens = True
    texts = _texts(20_000)
    assert all("".join(pieces(t)) == t for t in texts)
    expected = [array("H", e.ids).tobytes() for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert list(token_encoder(content)[0](texts)) == expected


def test_every_match_of_the_split_pattern_is_encoded_alone():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        own = codec(f.read())
    ranks = {token: rank for rank, token in own.vocabulary.tokens.items()}
    encoding = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = _texts(5_000)
    assert list(own.encode(texts)) == [array("I", encoding.encode_ordinary(t)).tobytes() for t in texts]
