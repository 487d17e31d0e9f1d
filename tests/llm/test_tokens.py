"""Token counts and encodings against the tokenizer libraries."""

from __future__ import annotations

import base64
import os
import random
import time

from ledgerflow.llm.byte_pairs import LONG_PIECE, SPLIT, PieceEncoder, encode_texts
from ledgerflow.llm.prefix_tokens import PrefixCounter, count_tokens


def _file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_pair_library():
    import tiktoken
    with open(_file("byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def _piece_encoder() -> PieceEncoder:
    with open(_file("byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return PieceEncoder(file.read())


def test_counts_equal_the_library(docs, no_docs, texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(_file("word_bpe_49k.json"))
    found = {r.doc_id: r for r in count_tokens(docs, budget=50).collect()}
    assert found.keys() == texts.keys()
    for key, text in texts.items():
        text = text or ""
        row = found[key]
        assert row.n_tokens == len(tokenizer.encode(text, add_special_tokens=False))
        assert row.n_bytes == len(text.encode()) and row.over_limit == (row.n_tokens > 50)
        assert len(tokenizer.encode(text[:row.budget_chars], add_special_tokens=False)) <= 50
    assert count_tokens(no_docs).count() == 0


def test_every_prefix_of_a_word():
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(_file("word_bpe_49k.json"))
    with open(_file("word_bpe_49k.json"), "rb") as file:
        counter = PrefixCounter(file.read())
    for word in ("internationalization", "aaaaaaaaaa", "thththing", "!!!???"):
        assert counter.prefix_counts(word) == [
            len(tokenizer.encode(word[:i], add_special_tokens=False)) for i in range(1, len(word) + 1)]


def test_encoding_equals_the_library_and_decodes_back(docs, no_docs, texts):
    library = _byte_pair_library()
    rows = encode_texts(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.token_ids == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
    assert encode_texts(no_docs).count() == 0


def test_new_words_take_a_small_multiple_of_the_library_s_time(texts):
    library, encoder, text = _byte_pair_library(), _piece_encoder(), texts[16]
    start = time.process_time()
    expected = library.encode_ordinary(text)
    middle = time.process_time()
    found = encoder.encode([text])
    end = time.process_time()
    assert found.to_pylist() == [expected]
    assert end - middle < 20 * (middle - start)


def test_long_unbroken_pieces_equal_the_library():
    library, encoder, rng = _byte_pair_library(), _piece_encoder(), random.Random(7)
    made_up = ["".join(rng.choice(letters) for _ in range(LONG_PIECE + more))
               for letters in ("ab", "thenig", "-=", "日本語の") for more in (-300, -1, 0, 1, 900)]
    found = encoder.encode(made_up)
    assert found.to_pylist() == [library.encode_ordinary(text) for text in made_up]
    assert encoder.decode(found).to_pylist() == [text.encode() for text in made_up]
