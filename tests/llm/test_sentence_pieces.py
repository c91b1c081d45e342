"""Encoding by agenda against the sentencepiece library, on made-up texts."""
import hashlib
import os
import random

import pytest
import sentencepiece

from clickweave.llm.sentence_pieces import Encoder, encode


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def texts():
    chance = random.Random(4)
    parts = ["the ", "tokenization", " ", "  ", "\n", "\t", "▁", "über", "ééé", "漢字仮名", "\x00", "ﷺ", "🙂", "<s>", "</s>", "<0x0A>", "!!!!", "====", "a" * 70, "1234567", "thereupon", "l'été", "\r\n"]
    made = ["".join(chance.choice(parts) for _ in range(chance.randrange(12))) for _ in range(400)]
    return [None, "", " ", "▁", "   ", "a ", " a", "x" * 3000, " ".join(made[:200]), *made]


def test_same_as_library(spark, model):
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    rows = list(enumerate(texts()))
    found = encode(spark.createDataFrame(rows, "encoded int, text string").withColumnRenamed("encoded", "doc_id"), model).collect()
    assert len(found) == len(rows)
    for row in found:
        ids = library.encode(row["text"] or "")
        assert row["encoded"]["ids"] == ids, row["text"]
        assert row["encoded"]["n_tokens"] == len(ids)
        assert row["encoded"]["decoded"] == library.decode(ids)
        assert row["encoded"]["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row["encoded"]["decoded_sha256"] == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_both_agendas_agree(model):
    pieces = Encoder(model).pieces
    words = sorted({w for t in texts() for w in ("▁" + (t or "")).replace(" ", "▁").split("▁") if 0 < len(w) < 49})
    assert [pieces.encode_long(w) for w in words] == pieces.encode_words(words)


def test_no_rows(spark, model):
    assert encode(spark.createDataFrame([], "text string, encoded int"), model).collect() == []
