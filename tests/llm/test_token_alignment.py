"""Alignment of tokens against a plain comparison of byte ranges, on made-up texts."""
import collections
import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece
import tokenizers

from clickweave.llm.token_alignment import align, byte_level, common_ends

PARTS = ["the ", "tokenization", " ", "  ", "\n", "über", "ééé", "漢字仮名", "\x00", "🙂", "<s>", "<|endoftext|>", "<0x0A>", "!!!!", "a" * 40, "1234567", "l'été", "'ll"]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def texts():
    chance = random.Random(5)
    made = ["".join(chance.choice(PARTS) for _ in range(chance.randrange(12))) for _ in range(150)]
    return [None, "", " ", "a ", " a", "with ▁ inside", "x" * 3000, " ".join(made), *made, made[3], made[3]]


def expected(files, rows):
    """Ids, groups and links of each text, by comparing all pairs of byte ranges near each other."""
    one, two = tokenizers.Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    one.encode_special_tokens = True
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(x): x for x in plain} | {chr(256 + k): x for k, x in enumerate(x for x in range(256) if x not in plain)}
    result, counts = [], collections.Counter()
    for text in rows:
        a = one.encode(" " + text, add_special_tokens=False).ids if text else []
        b = two.encode(text) if text else []
        spelled = [[bytes(byte[c] for c in one.id_to_token(k)) for k in a],
                   [bytes([int(two.id_to_piece(k)[3:5], 16)]) if two.is_byte(k) else two.id_to_piece(k).replace("▁", " ").encode() for k in b]]
        if not text or any(b"".join(x) != (" " + text).encode() for x in spelled):
            result.append((0, 0, "", []))
            continue
        spans = []
        for tokens in spelled:
            ends = [sum(map(len, tokens[: k + 1])) for k in range(len(tokens))]
            spans.append(list(zip([0, *ends], ends, strict=False)))
        shared = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        groups = [[[str(k) for k, (s, e) in zip(ids, span, strict=True) if low <= s and e <= high] for ids, span in zip((a, b), spans, strict=True)]
                  for low, high in zip([0, *shared], shared, strict=False)]
        links = [(x, y) for x, (s, e) in zip(a, spans[0], strict=True) for y, (t, f) in zip(b, spans[1], strict=True) if s < f and t < e]
        counts.update(links)
        result.append((len(a), len(b), ";".join("|".join(map(",".join, g)) for g in groups), links))
    best = collections.Counter()
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    return [(n_a, n_b, g.count("|"), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), hashlib.sha256(g.encode()).hexdigest() if g else "", g)
            for n_a, n_b, g, links in result]


@pytest.mark.parametrize("common", [0, 40, 1 << 19])
def test_same_as_comparing_all_tokens(spark, files, common):
    """Counts are the same whether all pairs, some or none are looked up in the broadcast table."""
    rows = texts()
    found = align(spark.createDataFrame([(t, k, 0) for k, t in enumerate(rows)], "text string, doc_id int, pair int").repartition(3), *files, common=common).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == expected(files, rows)


def test_common_ends():
    chance = np.random.default_rng(1)
    for _ in range(300):
        a, b = (np.unique(np.append(chance.integers(0, 300, chance.integers(1, 200)), 300)) for _ in range(2))
        assert common_ends(a, b).tolist() == np.flatnonzero(np.isin(a, b)).tolist()


def test_repeated_ids_and_no_rows(spark, files):
    found = align(spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b")], "doc_id int, text string"), *files, full=False).collect()
    assert {(r["n_a"], r["n_links"], r["count_sum"], r["groups"]) for r in found} == {(2, 2, 6, None)} and len(found) == 3
    assert align(spark.createDataFrame([], "doc_id int, text string"), *files).collect() == []


def test_other_tokenizer_files_are_refused():
    with pytest.raises(ValueError, match="no byte-level"):
        byte_level(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
