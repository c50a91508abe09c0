"""Token files compressed by Re-Pair grammars.

A file is a Parquet table whose rows are blocks of consecutive documents:

* part, block: the block's place in the corpus; n_tokens: the ids it holds
* doc_ids, doc_tokens, doc_ends: each document's id, number of ids, and end in `symbols`
* symbols: the compressed sequence; rules: the pairs that the nonterminals stand for;
  spans: how many ids each nonterminal expands to. All are little-endian unsigned 32-bit integers.

Symbols below `first_rule` are token ids; `first_rule + i` stands for pair i.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from crashscope.llm.shared import stored
from crashscope.llm.tokens import encoder

BLOCKS = (
    "part int, block int, n_tokens long, doc_ids array<long>, doc_tokens array<long>, doc_ends array<long>, "
    "first_rule long, symbols binary, rules binary, spans binary"
)


def write_token_files(documents: DataFrame, tokenizer: str, end_id: int = 2, block_tokens: int = 2_000_000) -> DataFrame:
    """Tokenize every text and store the ids, in ascending doc_id order; returns the files' rows.

    Each document ends with `end_id`. Null texts count as empty; rows with equal ids follow in order of
    their texts, and null ids come first. `tokenizer` is the path of a tokenizer file on every worker.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, number = TaskContext.get().partitionId(), 0
        words, ending = encoder(tokenizer), np.uint32(end_id).astype("<u4").tobytes()
        vocabulary = max(words.tokenizer.get_vocab_size(), end_id + 1)
        ids, texts, held = [], [], 0
        for batch in batches:
            for doc_id, found in zip(batch["doc_id"].array, words.encode(batch["text"])):
                ids.append(None if pd.isna(doc_id) else int(doc_id))
                texts.append(found + ending)
                held += len(texts[-1]) // 4
                if held >= block_tokens:
                    yield _block(part, number, ids, texts, vocabulary)
                    ids, texts, held, number = [], [], 0, number + 1
        words.forget()
        if ids:
            yield _block(part, number, ids, texts, vocabulary)

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stored(ordered.mapInPandas(encode, BLOCKS), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the files: doc_id, start (ids of all documents before it), n_tokens, token_ids."""
    inside = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # one row a task of the writer
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = files.select("part", "block", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)).alias("in_part"))
    starts = starts.join(parts.select("part", before.alias("ahead")), "part").select("part", "block", (F.col("ahead") + F.col("in_part")).alias("start"))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                symbols, rules = np.frombuffer(row.symbols, "<u4"), np.frombuffer(row.rules, "<u4").reshape(-1, 2)
                data, ends = expand(symbols, rules, row.first_rule).tobytes(), np.cumsum(row.doc_tokens)
                begins = ends - row.doc_tokens
                yield pd.DataFrame({
                    "doc_id": pd.array(row.doc_ids, dtype="Int64"), "part": row.part, "block": row.block, "inside": begins, "n_tokens": row.doc_tokens,
                    "token_ids": [data[4 * a : 4 * b] for a, b in zip(begins.tolist(), ends.tolist())],
                })

    found = files.select("part", "block", "doc_ids", "doc_tokens", "first_rule", "symbols", "rules").mapInPandas(
        decode, "doc_id long, part int, block int, inside long, n_tokens long, token_ids binary"
    )
    return found.join(F.broadcast(starts), ["part", "block"]).select("doc_id", (F.col("start") + F.col("inside")).alias("start"), "n_tokens", "token_ids")


def _block(part: int, number: int, ids: list, texts: list[bytes], vocabulary: int) -> pd.DataFrame:
    tokens = np.frombuffer(b"".join(texts), "<u4")
    lengths = np.array([len(x) // 4 for x in texts], dtype=np.int64)
    symbols, ends, rules, spans = compress(tokens, np.cumsum(lengths), vocabulary)
    return pd.DataFrame({
        "part": [part], "block": [number], "n_tokens": [len(tokens)], "doc_ids": [ids], "doc_tokens": [lengths], "doc_ends": [ends],
        "first_rule": [vocabulary], "symbols": [symbols.tobytes()], "rules": [rules.tobytes()], "spans": [spans.tobytes()],
    })


def compress(tokens: np.ndarray, ends: np.ndarray, first_rule: int, at_least: int = 16, new_rules: int = 8192):
    """Replace frequent neighbours by nonterminals, round by round, until no pair is frequent.

    A round replaces its most frequent pairs together, from left to right where they overlap, so each
    round shortens the sequence. Pairs never span two documents. Returns symbols, the documents' ends among them, rules and spans.
    """
    symbols, last = tokens.astype("<u4"), np.zeros(len(tokens), bool)
    last[ends - 1] = True
    rules, spans = np.zeros((0, 2), "<u4"), np.ones(0, "<u4")
    while True:
        pair = symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:]
        ordered = np.sort(pair[~last[:-1]])
        edges = np.flatnonzero(np.diff(ordered, prepend=ordered[:1] + np.uint64(1)))
        counts = np.diff(edges, append=len(ordered))
        frequent = np.flatnonzero(counts >= at_least)
        if not len(frequent):
            break
        chosen = ordered[edges[frequent[np.argsort(-counts[frequent], kind="stable")[:new_rules]]]]
        slots = np.full(1 << 17, -1, np.int32)
        slots[_slot(chosen)] = np.arange(len(chosen))
        chosen = chosen[kept := np.unique(slots[slots >= 0])]  # one pair a slot; another round may take the others
        slots[slots >= 0] = np.searchsorted(kept, slots[slots >= 0])
        rule = slots[_slot(pair)]
        at = np.flatnonzero((rule >= 0) & (chosen[rule] == pair) & ~last[:-1])
        place = np.arange(len(at))
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, place, 0))
        at = at[(place - run) % 2 == 0]
        symbols[at] = first_rule + len(rules) + rule[at]
        last[at] = last[at + 1]
        stays = np.ones(len(symbols), bool)
        stays[at + 1] = False
        symbols, last = symbols[stays], last[stays]
        new = np.stack([chosen >> np.uint64(32), chosen & np.uint64(0xFFFFFFFF)], axis=1).astype("<u4")
        size = np.concatenate([np.ones(first_rule, "<u4"), spans])
        rules, spans = np.concatenate([rules, new]), np.concatenate([spans, size[new].sum(axis=1, dtype="<u4")])
    return symbols, np.flatnonzero(last) + 1, rules, spans


def _slot(pair: np.ndarray) -> np.ndarray:
    return (pair * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(47)).astype(np.int64)


def expand(symbols: np.ndarray, rules: np.ndarray, first_rule: int) -> np.ndarray:
    """The token ids that `symbols` stand for."""
    while (pairs := symbols >= first_rule).any():
        rule, at = rules[symbols[pairs] - first_rule], np.flatnonzero(pairs)
        at = at + np.arange(len(at))
        symbols = np.repeat(symbols, 1 + pairs)
        symbols[at], symbols[at + 1] = rule[:, 0], rule[:, 1]
    return symbols


def token_range(symbols: np.ndarray, rules: np.ndarray, spans: np.ndarray, first_rule: int, start: int, stop: int) -> np.ndarray:
    """Ids start to stop of a document, expanding only the symbols that cover them."""
    sizes = np.ones(len(symbols), np.int64)
    sizes[symbols >= first_rule] = spans[symbols[symbols >= first_rule] - first_rule]
    ends = np.cumsum(sizes)
    a, b = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop, side="left") + 1
    skipped = int(ends[a] - sizes[a]) if a < len(ends) else 0
    return expand(symbols[a:b], rules, first_rule)[start - skipped : stop - skipped]
