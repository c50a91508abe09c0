"""Pack documents into training sequences of several context sizes."""

from __future__ import annotations

from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from heapq import heapreplace

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from crashscope.llm.tokens import encoder

PACKED = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, sequence_length int, step_id long, token_ids binary"


def pack_documents(
    documents: DataFrame, tokenizer: str, end_id: int = 2, longest: int = 4096, step_tokens: int = 65536, block_tokens: int = 4_000_000
) -> DataFrame:
    """Tokenize every text and lay it out in sequences whose lengths are powers of two up to `longest`.

    Each task packs the documents it reads, block by block, so no row moves and memory is bounded by
    `block_tokens` and one document. Sequences are full: nothing is padded. Steps group sequences to
    at most `step_tokens` tokens, evenly, as `balance_steps` says. `tokenizer` is the path of a tokenizer file on every worker.

    One row per piece of a document: its place there (start, length), the document's token count with
    its end id, the place in its sequence, and token_ids as little-endian unsigned 32-bit integers.
    A null or empty text is one end id. Repeated rows are packed as documents of their own.
    """

    def pack_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = TaskContext.get().partitionId() << 36
        words, ending = encoder(tokenizer), np.uint32(end_id).astype("<u4").tobytes()
        ids, texts, held = [], [], 0
        for batch in batches:
            for doc_id, found in zip(batch["doc_id"].array, words.encode(batch["text"])):
                ids.append(doc_id)
                texts.append(found + ending)
                held += len(texts[-1]) // 4
                if held >= block_tokens:
                    out = lay_out(ids, texts, first, longest, step_tokens)
                    first = int(max(out["sequence_id"].max(), out["step_id"].max())) + 1
                    yield out
                    ids, texts, held = [], [], 0
        words.forget()
        if ids:
            yield lay_out(ids, texts, first, longest, step_tokens)

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInPandas(pack_task, PACKED)


def lay_out(ids: list, texts: list[bytes], first: int, longest: int, step_tokens: int) -> pd.DataFrame:
    """The pieces of one block; sequences and steps are numbered from `first`."""
    pieces, lengths = pack([len(x) // 4 for x in texts], longest)
    steps = balance_steps(lengths, longest, step_tokens)
    rows = [
        (ids[d], start, length, len(texts[d]) // 4, first + s, offset, lengths[s], first + steps[s], texts[d][4 * start : 4 * (start + length)])
        for d, start, length, s, offset in pieces
    ]
    out = pd.DataFrame(rows, columns=[c.split()[0] for c in PACKED.split(", ")])
    return out.astype({"doc_id": "Int64"})


def balance_steps(lengths: list[int], longest: int, step_tokens: int) -> list[int]:
    """The step of each sequence, so that a block's steps hold similar numbers of tokens.

    Sequences of one length share steps where they fill at least one. Lengths with fewer tokens go to
    common steps, or to those of the shortest length that fills one if together they don't fill half a
    step. Each group has as few steps as hold it; a sequence goes to the emptiest, longest first.
    """
    most = max(step_tokens // longest, 1) * longest
    by_length, groups, few = defaultdict(list), [], []
    for s, length in enumerate(lengths):
        by_length[length].append(s)
    for length in sorted(by_length, reverse=True):
        if len(by_length[length]) * length >= most:
            groups.append(by_length[length])
        else:
            few += by_length[length]
    if groups and 2 * sum(lengths[s] for s in few) < most:
        groups[-1] += few
    elif few:
        groups.append(few)
    steps, first = [0] * len(lengths), 0
    for group in groups:
        number = -(-sum(lengths[s] for s in group) // most)
        filled = [(0, first + i) for i in range(number)]
        for s in sorted(group, key=lambda s: -lengths[s]):
            tokens, steps[s] = filled[0]
            heapreplace(filled, (tokens + lengths[s], steps[s]))
        first += number
    return steps


def pack(sizes: list[int], longest: int) -> tuple[list[tuple[int, int, int, int, int]], list[int]]:
    """Pieces (document, start, length, sequence, offset) and the length of each sequence.

    Whole windows are cut off long documents. What remains goes to the shortest tier that holds it,
    longest first, and the gap behind it is filled with the longest remainders of shorter tiers that
    fit; the last one is cut to fit. When too little is left to fill a gap, the remainder itself is cut
    at powers of two.
    """
    pieces, lengths, rest = [], [], []
    for document, size in enumerate(sizes):
        for start in range(0, size - longest + 1, longest):
            pieces.append((document, start, longest, len(lengths), 0))
            lengths.append(longest)
        if size % longest:
            rest.append((size % longest, document, size - size % longest))
    rest.sort()
    left = sum(size for size, _, _ in rest)
    while rest:
        size, document, start = rest.pop()
        tier = 1 << (size - 1).bit_length()
        if left < tier:
            tier = 1 << (size.bit_length() - 1)
            if size > tier:
                insort(rest, (size - tier, document, start + tier))
            size = tier
        pieces.append((document, start, size, len(lengths), 0))
        filled = size
        while filled < tier:
            fits = bisect_right(rest, tier - filled, key=lambda x: x[0])
            size, document, start = rest.pop(max(fits - 1, 0))
            if size > tier - filled:
                insort(rest, (size - (tier - filled), document, start + tier - filled))
                size = tier - filled
            pieces.append((document, start, size, len(lengths), filled))
            filled += size
        left -= tier
        lengths.append(tier)
    return pieces, lengths
