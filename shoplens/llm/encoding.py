"""Fast encoding of many texts with a byte-level BPE file of the ``tokenizers`` library.

Such a tokenizer splits a text before it merges bytes, and always before a single space
that a word follows. A word with its space therefore has the same ids in every text.
Words are looked up; new ones are split into the tokenizer's own pieces (letters, digits,
signs), of which fewer are new; only those are encoded.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np

SIGNS = ".,!?;:*$%&#|<>()[]-"
WORDS_KEPT = 600_000
PIECES_KEPT = 1_000_000
#: How byte-level BPE files of this family split a text.
PIECE = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_json(path: str | None = None) -> str:
    """A tokenizer file's content, to send along with tasks; default: the byte-level file
    in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


@lru_cache(2)
def encoder(content: str, special: bool = True) -> Encoder:
    """One encoder for each Python worker."""
    return Encoder(content, special)


class Encoder:
    """Encodes texts to little-endian 32-bit ids.

    A string such as ``<|endoftext|>`` becomes the ``special`` token that it names, as the
    library does by default; without ``special`` it is encoded as ordinary text.
    """

    def __init__(self, content: str, special: bool = True):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import regex
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.encode_special_tokens = not special
        named = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()] if special else []
        self.names_token = regex.compile("|".join(map(regex.escape, named))).search if named else None
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.size = max(vocabulary.values()) + 1
        self.spaced = np.zeros(self.size, bool)
        self.spaced[[i for piece, i in vocabulary.items() if piece.startswith("Ġ")]] = True
        model = json.loads(content)
        self.by_word = model["model"]["type"] == "BPE" and (model.get("pre_tokenizer") or {}).get("type") == "ByteLevel" and not model["pre_tokenizer"].get("add_prefix_space") and not model.get("normalizer")
        self.split = regex.compile(PIECE).findall
        self.line_end = int(np.frombuffer(self._plain(["\n"])[0], "<u4")[0])
        self.words: dict[str, bytes | None] = {}
        self.pieces: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_word:
            return self._plain(texts)
        apart = [i for i, t in enumerate(texts) if self.names_token(t)] if self.names_token else []
        if apart:
            ids = dict(zip(apart, self._plain([texts[i] for i in apart])))
            rest = iter(self.encode([t for i, t in enumerate(texts) if i not in ids]))
            return [ids[i] if i in ids else next(rest) for i in range(len(texts))]
        split = [t.split(" ") for t in texts]
        heads = [x.pop(0) for x in split]
        every = set().union(*split)
        known = self.words
        new = {w for w in every if w not in known}
        if len(self.words) + len(new) > WORDS_KEPT:
            self.words.clear()
            new = every
        first = self._joined([self.split(x) for x in heads])
        # After a word's space more white space may follow. Its ids depend on what stands before: None.
        loose = {w for w in new if not w or w[0].isspace()}
        self.words.update(dict.fromkeys(loose))
        fresh = list(new.difference(loose))
        self.words.update(zip(fresh, self._joined([self._word(w) for w in fresh])))
        word, out = self.words.__getitem__, []
        for text, head, rest in zip(texts, first, split):
            try:
                out.append(head + b"".join(map(word, rest)))
            except TypeError:
                out += self._joined([self.split(text)])
        return out

    def _word(self, word: str) -> list[str]:
        """The pieces of a word after a space; letters and then signs need no pattern."""
        letters = word.rstrip(SIGNS)
        if not letters.isalpha():
            return self.split(" " + word)
        return [" " + letters, word[len(letters) :]] if len(letters) < len(word) else [" " + word]

    def _joined(self, split: list[list[str]]) -> list[bytes]:
        every = set().union(*split)
        known = self.pieces
        new = {x for x in every if x not in known}
        if len(self.pieces) + len(new) > PIECES_KEPT:
            self.pieces.clear()
            new = every
        self._learn(list(new))
        piece = self.pieces.__getitem__
        return [b"".join(map(piece, x)) for x in split]

    def _plain(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, new: list[str]) -> None:
        """Encode pieces, many at a time: those with a space end to end, others a line each."""
        spaced = [x for x in new if x[0] == " " and not x.isspace()]
        bare = [x for x in new if not x[0].isspace()]
        blank = [x for x in new if x.isspace()]
        self.pieces.update(zip(blank, self._plain(blank)))
        for at in range(0, len(spaced), 500):
            some = spaced[at : at + 500]
            ids = self._plain(["".join(some)])[0]
            starts = np.flatnonzero(self.spaced[np.frombuffer(ids, "<u4")])
            self._keep(some, ids, starts, np.r_[starts[1:], len(ids) // 4])
        for at in range(0, len(bare), 500):
            some = bare[at : at + 500]
            ids = self._plain(["\n".join(["", *some, ""])])[0]
            breaks = np.flatnonzero(np.frombuffer(ids, "<u4") == self.line_end)
            self._keep(some, ids, breaks[:-1] + 1, breaks[1:])

    def _keep(self, some: list[str], ids: bytes, starts: np.ndarray, ends: np.ndarray) -> None:
        if len(starts) == len(some):
            self.pieces.update((x, ids[4 * a : 4 * b]) for x, a, b in zip(some, starts.tolist(), ends.tolist()))
        else:
            self.pieces.update(zip(some, self._plain(some)))
