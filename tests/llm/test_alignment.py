"""The alignment of two tokenizers against a plain comparison of every pair of tokens."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from functools import lru_cache

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from rsvpkit.llm import alignment

NO_TOKENS = (0, 0, 0, 0, 0, 0, "")


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model")


def _spans(tokens):
    """Id, first byte and end byte of each token, given ids with their bytes."""
    at, out = 0, []
    for number, spelled in tokens:
        out.append((number, at, at + len(spelled)))
        at += len(spelled)
    return out


@lru_cache
def _libraries(files):
    tokenizer = Tokenizer.from_file(os.path.join(os.path.dirname(files[0]), "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return tokenizer, sentencepiece.SentencePieceProcessor(model_file=files[1])


def _tokens(text, files):
    """Both token lists by the tokenizers' own libraries, or nothing where they do not spell the text."""
    tokenizer, model = _libraries(files)
    ids = tokenizer.encode(" " + text, add_special_tokens=False).ids
    first = [(i, alignment._byte_level(files[0])[1][i]) for i in ids]
    second = []
    for i in model.encode(text):
        piece = model.id_to_piece(i)
        second.append((i, bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()))
    whole = (" " + text).encode()
    fits = text and all(b"".join(spelled for _, spelled in tokens) == whole for tokens in (first, second))
    return (_spans(first), _spans(second)) if fits else ([], [])


def _plain(texts, files):
    """The expected row of every text, by comparing all pairs of tokens."""
    tokens = [_tokens(text or "", files) for text in texts]
    links = [[(a[0], b[0]) for a in first for b in second if a[1] < b[2] and b[1] < a[2]] for first, second in tokens]
    documents = Counter(pair for found in links for pair in set(found))
    highest = {}
    for (a, _), count in documents.items():
        highest[a] = max(highest.get(a, 0), count)
    rows = []
    for (first, second), found in zip(tokens, links, strict=True):
        cuts = sorted({a[2] for a in first} & {b[2] for b in second})
        groups, begin = [], 0
        for cut in cuts:
            sides = [",".join(str(t[0]) for t in side if begin < t[2] <= cut) for side in (first, second)]
            groups.append("|".join(sides))
            begin = cut
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        best = sum(documents[pair] == highest[pair[0]] for pair in found)
        rows.append((len(first), len(second), len(cuts), len(found), best, sum(documents[p] for p in found), digest))
    return rows


def _aligned(frame, files):
    rows = alignment.align_tokenizers(frame, *files).collect()
    return {r["doc_id"]: tuple(r)[1:] for r in rows}


def test_alignment_equals_comparing_all_pairs(documents, files, monkeypatch):
    monkeypatch.setattr(alignment, "COMMON_PAIRS", 20)  # so that most pairs take the way of rare ones
    chance = random.Random(5)
    words = ["the", "plate", "naïve", "Überraschung", "中文", "😀", "é", "don't", "12345", "<|endoftext|>", "<s>", "\n", "  "]
    texts = [" ".join(chance.choices(words, k=chance.randint(1, 30))) for _ in range(60)]
    texts += [None, "", " ", "a", "the plate", "the plate", "\x00", "one ▁ two", "word " * 900]
    got = _aligned(documents(texts), files)
    want = _plain(texts, files)
    assert [got[i] for i in range(len(texts))] == want
    assert got[60] == got[61] == NO_TOKENS
    assert sum(row == NO_TOKENS for row in want) < len(texts) / 2


def test_a_text_is_aligned_alike_in_any_company(files):
    aligner = alignment.Aligner(*files)
    texts = ["one two", "", "three ▁ four", "Grüße aus München"]
    together = [column.to_pylist() for column in aligner.align(texts)]
    for i, text in enumerate(texts):
        assert [column[i] for column in together] == [column.to_pylist()[0] for column in aligner.align([text])]


def test_null_and_repeated_ids_and_an_empty_table(spark, files):
    rows = spark.createDataFrame([(None, "one two"), (7, "one two"), (7, "one two")], "doc_id long, text string")
    out = alignment.align_tokenizers(rows, *files).collect()
    assert sorted(str(r["doc_id"]) for r in out) == ["7", "7", "None"]
    assert {r["count_sum"] for r in out} == {3 * out[0]["n_links"]}
    assert alignment.align_tokenizers(rows.limit(0), *files).count() == 0


def test_galloping_finds_the_same_places_as_a_sorted_search():
    chance = np.random.default_rng(3)
    for size in (1, 2, 50, 3000):
        ends = np.cumsum(chance.integers(1, 9, size))
        wanted = chance.integers(1, ends[-1] + 1, 400)
        start = chance.integers(0, size, 400)
        assert (alignment.gallop(ends, wanted, start) == np.searchsorted(ends, wanted)).all()
