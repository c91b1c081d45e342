"""Transducer counts against the tokenizers library, on made-up texts."""
import os
import random

import tokenizers

from clickweave.llm.token_counts import count_tokens

PARTS = ["the", "'s", "'ll", "'l", "'re", "'r", "'v", "'ve", "'", "''", " ", "  ", "\n", "\t", "12", "é", "!", "?!", "a", "<|endoftext|>", "漢", "🙂", "　",
         "\x00", "\x85", "'d", "ing", "tion", "½", "ª", "_", "Unbelievable", "x" * 90]


def test_same_as_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, chance = tokenizers.Tokenizer.from_file(path), random.Random(6)
    texts = [None, "", " ", "\n", "'r", "a ", *("".join(chance.choice(PARTS) for _ in range(chance.randrange(14))) for _ in range(1500))]
    texts.append(" ".join(x for x in texts if x))
    rows = count_tokens(spark.createDataFrame([(t, 1) for t in texts], "text string, counted int"), path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = row["text"] or ""
        assert tuple(row["counted"]) == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids)), text


def test_no_rows(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert count_tokens(spark.createDataFrame([], "text string"), path).collect() == []
