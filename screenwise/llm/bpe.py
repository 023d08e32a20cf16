"""Byte-pair merging of many sequences at once in numpy.

Sequences are held together as one ragged array of symbols.  In each round
every sequence applies its own lowest-ranked pair at all its places, all
sequences at once, until no pair is left; the symbols that survive are the
tokens.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_symbols() -> list[str]:
    """The character that stands for each byte: itself if printable, else the next from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class MergeTable:
    """The merges of a tokenizer file as sorted arrays."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            stored = json.load(f)
        vocab = stored["model"]["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in stored["model"]["merges"]]
        suffix = stored["model"].get("end_of_word_suffix") or ""
        self.symbol = np.array([vocab[c] for c in _byte_symbols()], dtype=np.int64)
        self.last_symbol = np.array([vocab[c + suffix] for c in _byte_symbols()], dtype=np.int64)
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        special = sorted((t["content"] for t in stored["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special))) if special else None

    def merge(self, sequences: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of the byte sequences (none is empty), and the sequence each belongs to.

        The tokens of one sequence are in order; the sequences are not.
        """
        lengths = np.fromiter(map(len, sequences), dtype=np.int64, count=len(sequences))
        data = np.frombuffer(b"".join(sequences), dtype=np.uint8)
        symbols = self.symbol[data]
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.last_symbol[data[ends]]
        owner = np.repeat(np.arange(len(sequences)), lengths)
        none = len(self.merged)
        rank = np.full(len(symbols), none)
        fresh = np.arange(len(symbols) - 1)  # places whose pair is new
        done = []
        while len(symbols):
            pair = symbols[fresh] << 32 | symbols[fresh + 1]
            found = np.minimum(np.searchsorted(self.keys, pair), none - 1)
            known = (self.keys[found] == pair) & (owner[fresh] == owner[fresh + 1])
            rank[fresh] = np.where(known, self.ranks[found], none)
            rank[-1] = none
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.minimum.reduceat(rank, first)
            lowest = np.repeat(lowest, np.diff(np.append(first, len(owner))))
            chosen = (rank == lowest) & (rank < none)
            # In a run like "aaa" the places overlap: take every other one from the left.
            run = np.flatnonzero(chosen & ~np.append(False, chosen[:-1]))
            places = np.flatnonzero(chosen)
            since = places - run[np.searchsorted(run, places, side="right") - 1]
            places = places[since % 2 == 0]
            symbols[places] = self.merged[rank[places]]
            new = np.zeros(len(symbols), dtype=bool)
            new[places] = True
            stays = lowest < none
            done.append((symbols[~stays], owner[~stays]))
            stays[places + 1] = False
            symbols, owner, rank, new = symbols[stays], owner[stays], rank[stays], new[stays]
            fresh = np.flatnonzero(new[:-1] | new[1:])
        if not done:
            return symbols, owner
        return np.concatenate([d[0] for d in done]), np.concatenate([d[1] for d in done])
