from __future__ import annotations

import os

import pytest
import sentencepiece

from tillroll.llm.pieces import Encoder, PieceModel, decode, default_model, encode_documents, encode_texts

TEXTS = ["a  b", "  a\nb c ", " ", "x\r\n\ty", "\x00a", "中文 🙂 é́ ﬁ", "if x:\n        return  tokenization(12345)\n\n", "=" * 70, "<s> hi </s>", "unbelievably " * 3]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the model file")
def test_ids_equal_the_librarys_and_decode():
    model, library = PieceModel.load(default_model()), sentencepiece.SentencePieceProcessor(model_file=default_model())
    ids, bounds, same = encode_texts(Encoder(model), TEXTS)
    own = [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])]
    assert own == [library.encode(text) for text in TEXTS]
    assert [decode(model, i) for i in own] == TEXTS and same.all()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the model file")
def test_table(documents, no_documents, rows):
    found = encode_documents(documents, default_model()).collect()
    assert len(found) == len(rows) and all(r.decodes and r.n_pieces == len(r.pieces) for r in found)
    assert {r.n_pieces for r in found if r.doc_id in (37, 40)} == {0}
    assert encode_documents(no_documents, default_model()).count() == 0
