"""Token ids of whole texts, with each distinct word encoded once per Python worker."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

#: Text between places where a non-space character meets a following space or line break.
PIECE = re.compile(r"\s*\S+(?:[^\S \n]\s*\S*)*|\s+")
#: Marks after a letter start a token of their own.
CLOSING = ".,;:!?|#$%&*)"
SPACES_MEET = re.compile(r"\s[ \n]|\x00")
#: Characters that are split into words at a time.
SLICE = 2_000_000
#: Pieces that are encoded in one text.
TOGETHER = 64
#: A place where any tokenizer starts afresh, so that a very long text can be cut there.
BORDER = re.compile(r"[A-Za-z0-9.,](?=[ \n])")


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The encoder for a tokenizer file, kept for all tasks of a worker process."""
    return WordEncoder(path)


class WordEncoder:
    """Encodes texts by looking up their words.

    The tokenizers in use never join characters over the border between a non-space character and a
    space or line break, so a text's ids are those of its pieces between such borders. Where a tokenizer
    ignores case and white space, pieces are words with A-Z as a-z. Added tokens such as <|endoftext|>
    have ids of their own and divide a text before anything else happens to it.

    `remembered` bounds the pieces kept from one slice of text to the next. They fill two dictionaries in
    turn: when one is full it becomes the older one, from which only pieces that occur again move on.
    """

    def __init__(self, path: str, remembered: int = 200_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # a piece in lower case may look like an added token that the text doesn't hold
        self.added = {token.content: number for number, token in self.tokenizer.get_added_tokens_decoder().items()}
        self.dividers = re.compile(f"({'|'.join(map(re.escape, sorted(self.added, key=len, reverse=True))) or '(?!)'})")
        ids = [found.ids for found in self.tokenizer.encode_batch([" THE\n\tEnd\r\x0b ", "the\x0cend"], add_special_tokens=False)]
        self.folds = ids[0] == ids[1]
        self.closing = CLOSING.encode() if self.folds else CLOSING
        self.token_bytes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)  # token texts hold one character a byte
        for token, number in self.tokenizer.get_vocab().items():
            self.token_bytes[number] = len(token.removesuffix("</w>") if self.folds else token)
        self.remembered = remembered
        self.forget()

    def forget(self) -> None:
        """Drop all remembered pieces. Workers outlive their tasks, so a task calls this when it ends."""
        self.known: dict[str | bytes | int, bytes] = {}
        self.older: dict[str | bytes | int, bytes] = {}

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers, slice by slice."""
        held: list[str] = []
        size = 0
        for text in texts:
            if len(text) > 2 * SLICE:
                yield from self._encode(held)
                yield b"".join(data for part in _sections(text) for data in self._encode([part]))
                held, size = [], 0
                continue
            held.append(text)
            size += len(text)
            if size >= SLICE:
                yield from self._encode(held)
                held, size = [], 0
        yield from self._encode(held)

    def _encode(self, texts: list[str]) -> list[bytes]:
        split = [self._pieces(text) for text in texts]
        if 2 * len(self.known) > self.remembered:
            self.known, self.older = {}, self.known
        known = self.known
        new = set().union(*split) - known.keys()
        for piece in new & self.older.keys():
            known[piece] = self.older[piece]
        self._learn(new - known.keys())
        return [b"".join(map(known.__getitem__, pieces)) for pieces in split]

    def _pieces(self, text: str) -> list[str | bytes | int]:
        """The text's pieces in order, with the ids of added tokens between them."""
        parts = self.dividers.split(text)
        if len(parts) == 1:
            return self._words(text)
        return [piece for n, part in enumerate(parts) for piece in ([self.added[part]] if n % 2 else self._words(part))]

    def _words(self, text: str) -> list[str] | list[bytes]:
        if self.folds:
            return text.encode().lower().split()
        if SPACES_MEET.search(text):
            return PIECE.findall(text)
        return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")

    def _learn(self, new: set[str | bytes | int]) -> None:
        """Add pieces to `known`. A word before closing marks is encoded once, whatever marks follow it."""
        known = self.known
        for number in {piece for piece in new if isinstance(piece, int)}:
            known[number] = array("I", [number]).tobytes()
            new.remove(number)
        stems = {piece: stem for piece in new if (stem := piece.rstrip(self.closing)) != piece and stem[-1:].isalpha()}
        parts = {part for piece, stem in stems.items() for part in (stem, piece[len(stem) :])}
        alone = list((new | parts) - known.keys() - stems.keys())
        together = alone if self.folds else [piece for piece in alone if piece[:1] in " \n" and not piece[-1:].isspace()]
        self._learn_alone(self._learn_together(together) + ([] if self.folds else list(set(alone).difference(together))))
        for piece, stem in stems.items():
            known[piece] = known[stem] + known[piece[len(stem) :]]

    def _learn_together(self, pieces: list[str] | list[bytes]) -> list[str | bytes]:
        """Encode many pieces as one text, since each text costs more than a word, and add each one's ids.

        The bytes that tokens stand for show where a piece ends. Returns the pieces of texts where that
        doesn't come out even, as when the tokenizer composes accents.
        """
        groups = [pieces[i : i + TOGETHER] for i in range(0, len(pieces), TOGETHER)]
        texts = [b" ".join(group).decode() if self.folds else "".join(group) for group in groups]
        left = []
        for group, found in zip(groups, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            ends = np.cumsum(self.token_bytes[ids])
            borders = np.cumsum([len(piece if self.folds else piece.encode()) for piece in group])
            last = np.searchsorted(ends, borders)
            if len(ids) and ends[-1] == borders[-1] and (ends[last] == borders).all():
                data, start = ids.tobytes(), 0
                for piece, end in zip(group, (4 * last + 4).tolist()):
                    self.known[piece] = data[start:end]
                    start = end
            else:
                left += group
        return left

    def _learn_alone(self, pieces: list[str | bytes]) -> None:
        texts = [piece.decode() for piece in pieces] if self.folds else pieces
        for piece, found in zip(pieces, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            self.known[piece] = array("I", found.ids).tobytes()


def _sections(text: str) -> Iterator[str]:
    """A long text in parts of about SLICE characters that can be encoded on their own."""
    start = 0
    while start < len(text):
        border = BORDER.search(text, start + SLICE)
        end = border.end() if border else len(text)
        yield text[start:end]
        start = end
