"""Token files and packed sequences hold exactly the ids that the tokenizer gives."""

from __future__ import annotations

import os
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from crashscope.llm.packing import balance_steps, pack, pack_documents
from crashscope.llm.token_files import compress, expand, read_token_files, token_range, write_token_files
from crashscope.llm.tokens import encoder

BYTES, WORDS = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "word_bpe_49k.json"))


#: Texts are made up of these: letters, marks and spaces that tokenizers treat apart, and added tokens in both cases.
PARTS = [*"aZé́'.,#|1 \n\t\r\x1c  \x00ßΣ<>", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"]


@lru_cache
def whole_text_tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def plain_ids(path: str, text: str | None) -> list[int]:
    return [*whole_text_tokenizer(path).encode(text or "", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize("path", [BYTES, WORDS])
@settings(max_examples=150, deadline=None)
@given(text=st.lists(st.sampled_from(PARTS), max_size=40).map("".join))
def test_word_lookup_equals_whole_text_encoding(path, text):
    found = list(encoder(path).encode([text, text]))
    assert np.frombuffer(found[0], "<u4").tolist() == plain_ids(path, text)[:-1] and found[0] == found[1]


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_added_tokens_keep_their_ids(path):
    text = "end <|endoftext|> next<|endoftext|>"
    ids = np.frombuffer(next(encoder(path).encode([text])), "<u4").tolist()
    assert ids == plain_ids(path, text)[:-1] and ids.count(whole_text_tokenizer(path).token_to_id("<|endoftext|>")) == 2


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_memory_stays_bounded_and_long_texts_whole(path):
    words = [f"word{i} Straße{i % 500}," for i in range(450_000)]
    text, encode = " ".join(words), encoder(path)
    found = [*encode.encode([*words[:200_000], text, "end"])]
    assert len(text) > 8_000_000 and len(found) == 200_002
    assert len(encode.known) + len(encode.older) < 600_000  # what a slice adds comes on top of the bound
    assert [np.frombuffer(data, "<u4").tolist() for data in found[:50]] == [plain_ids(path, word)[:-1] for word in words[:50]]
    parts = [np.frombuffer(data, "<u4") for data in encode.encode([" " * (i > 0) + word for i, word in enumerate(words)])]
    assert np.array_equal(np.frombuffer(found[-2], "<u4"), np.concatenate(parts))
    encode.forget()
    assert not encode.known and not encode.older


def test_token_files_round_trip(odd_documents, odd_rows, no_documents):
    found = read_token_files(write_token_files(odd_documents, BYTES, block_tokens=5000)).collect()
    order = sorted(odd_rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    found.sort(key=lambda r: r.start)
    assert [r.doc_id for r in found] == [r[0] for r in order]
    start = 0
    for row, (_, text, *_) in zip(found, order):
        ids = plain_ids(BYTES, text)
        assert (row.start, row.n_tokens, np.frombuffer(row.token_ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    assert read_token_files(write_token_files(no_documents, BYTES)).count() == 0


def test_grammar_gives_random_access():
    draw = np.random.default_rng(0)
    phrases = [draw.integers(0, 50, 9) for _ in range(6)]
    documents = [np.concatenate([phrases[i] for i in draw.integers(0, 6, n)]).astype("<u4") for n in (1, 40, 300, 2)]
    tokens, ends = np.concatenate(documents), np.cumsum([len(x) for x in documents])
    symbols, cuts, rules, spans = compress(tokens, ends, 50)
    assert len(symbols) < len(tokens) / 3 and (expand(symbols, rules, 50) == tokens).all()
    for document, a, b in zip(documents, [0, *cuts[:-1]], cuts):
        for start, stop in [(0, len(document)), (0, 1), (3, 8), (len(document) - 1, len(document))]:
            assert (token_range(symbols[a:b], rules, spans, 50, start, stop) == document[start:stop]).all()


def test_grammar_folds_long_passages_whole():
    draw = np.random.default_rng(1)
    passage = draw.integers(0, 30_000, 1024).astype("<u4")
    tokens, ends = np.tile(passage, 40), np.arange(1, 41) * 1024
    symbols, cuts, rules, spans = compress(tokens, ends, 30_000)
    assert spans.max() > 32 and (expand(symbols, rules, 30_000) == tokens).all()
    inside = np.setdiff1d(np.arange(len(symbols) - 1), cuts - 1)
    counts = np.unique(np.stack([symbols[inside], symbols[inside + 1]]), axis=1, return_counts=True)[1]
    assert counts.max(initial=0) < 16


def check_packed(rows, texts: list[tuple]) -> None:
    sequences, documents = defaultdict(list), defaultdict(list)
    for row in rows:
        assert row.length * 4 == len(row.token_ids) > 0
        sequences[row.sequence_id].append(row)
        documents[row.doc_id].append(row)
    for pieces in sequences.values():
        at = 0
        for piece in sorted(pieces, key=lambda r: r.offset):
            assert piece.offset == at
            at += piece.length
        assert at == pieces[0].sequence_length <= 4096 and at & (at - 1) == 0
    for doc_id, text in texts:
        pieces = sorted(documents[doc_id], key=lambda r: r.start)
        ids = plain_ids(WORDS, text)
        assert b"".join(p.token_ids for p in pieces) == np.array(ids, "<u4").tobytes() and {p.doc_tokens for p in pieces} == {len(ids)}


def test_packed_sequences_are_full_and_whole(odd_documents, odd_rows, no_documents):
    once = odd_documents.dropDuplicates(["doc_id"])
    check_packed(pack_documents(once, WORDS).collect(), [(r[0], r[1]) for r in {r[0]: r for r in odd_rows}.values()])
    assert pack_documents(no_documents, WORDS).count() == 0
    copies = pack_documents(odd_documents.where("doc_id = 0"), WORDS).groupBy().sum("length").first()[0]
    assert copies == 2 * len(plain_ids(WORDS, odd_rows[0][1]))


@settings(max_examples=80, deadline=None)
@given(sizes=st.lists(st.integers(1, 9000), max_size=40))
def test_every_id_is_packed_once(sizes):
    pieces, lengths = pack(sizes, 4096)
    covered, used = defaultdict(list), defaultdict(int)
    for document, start, length, sequence, offset in pieces:
        covered[document].append((start, start + length))
        used[sequence] += length
    for document, size in enumerate(sizes):
        spans = sorted(covered[document])
        assert spans[0][0] == 0 and spans[-1][1] == size and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
    assert [used[s] for s in range(len(lengths))] == lengths and sum(lengths) == sum(sizes)


@settings(max_examples=80, deadline=None)
@given(counts=st.lists(st.integers(0, 150), min_size=13, max_size=13))
def test_steps_are_balanced(counts):
    lengths = [1 << tier for tier, n in enumerate(counts) for _ in range(n)]
    tokens = defaultdict(int)
    for length, step in zip(lengths, balance_steps(lengths, 4096, 65536), strict=True):
        tokens[step] += length
    assert sorted(tokens) == list(range(len(tokens))) and max(tokens.values(), default=0) <= 65536
    assert len(tokens) < 2 or min(tokens.values()) >= 65536 // 2 - 4096
