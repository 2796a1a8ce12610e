"""Pieces of texts against the library that defines them."""

import hashlib
import os
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from batchwise.llm import pieces
from tests.llm.samples import rows

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def encoder():
    return pieces.Encoder(pieces.Pieces.read(MODEL))


@settings(max_examples=400, deadline=None)
@given(text=st.text(st.sampled_from("abehinorst  \n.,-=0ABé漢😀▁\0<>"), max_size=120) | st.text(max_size=60))
def test_ids_and_decoded_text_equal_the_library(library, encoder, text):
    ids = library.encode(text)
    assert encoder.encode(text) == ids
    assert encoder.pieces.decode(ids) == library.decode(ids)


def test_long_words_equal_the_library(library, encoder):
    draw = random.Random(5)
    texts = [" " * 5000, "a" * 5000, "".join(draw.choices("aeinrst", k=3000)), "".join(draw.choices("ab ", k=3000))]
    assert [encoder.encode(text) for text in texts] == library.encode(texts)


def test_digests_of_odd_documents(spark, docs, library):
    want = Counter()
    for doc_id, text in docs.select("doc_id", "text").collect():
        ids = library.encode(text or "")
        digests = (hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), library.decode(ids)))
        want[(doc_id, len(ids), *digests)] += 1
    model = pieces.Pieces.read(MODEL)
    found = pieces.piece_digests(docs, model, drop=("text",))
    assert rows(found, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == want
    assert found.columns == [*(c for c in docs.columns if c != "text"), "n_tokens", "ids_sha256", "decoded_sha256"]
    decoded = pieces.add_decoded_text(pieces.add_piece_ids(docs, model), model)
    assert all(row.decoded == (row.text or "") for row in decoded.collect())
    assert pieces.piece_digests(docs.limit(0), model).count() == 0
