"""Byte-level BPE encoding and decoding in batched numpy merge rounds.

The words of a batch of texts are found with array operations, and each distinct
word is encoded once.  In a merge round, every unfinished word merges its pair
of lowest rank; all words lie in one flat array of symbols, and a pair's rank is
found by binary search over the sorted pair keys.  The ids equal those of the
``tokenizers`` library for the same file.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np

from clickyard.llm.textcodes import RangeHasher, byte_values, ragged, slices

NO_PAIR = 2**31 - 1
MOST_KNOWN = 1_000_000  # distinct words that a task remembers
SPACE, LETTER, NUMBER, OTHER = range(4)
#: White space in Unicode's sense.
WHITE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Endings that are split off after an apostrophe.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


def byte_characters() -> list[str]:
    """The character that stands for each byte in the vocabulary's strings."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class ByteBpe:
    """A byte-level BPE vocabulary as arrays; small enough to ship to every task."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab = spec["model"]["vocab"]
        chars = byte_characters()
        byte_of = {c: b for b, c in enumerate(chars)}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec.get("added_tokens", [])):
            raise ValueError("added tokens that take in their surroundings are not supported")
        pieces = {i: bytes(byte_of[c] for c in t) for t, i in vocab.items() if t not in self.special}
        pieces |= {i: t.encode() for t, i in self.special.items()}
        size = max(pieces) + 1
        self.piece_bytes = np.frombuffer(b"".join(pieces.get(i, b"") for i in range(size)), np.uint8)
        self.piece_length = np.array([len(pieces.get(i, b"")) for i in range(size)])
        self.piece_start = np.cumsum(self.piece_length) - self.piece_length
        self.byte_id = np.array([vocab[c] for c in chars])
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        # A merge may be applied to all its places in a word at once if no pair
        # with the new symbol has a lower rank.
        lowest = np.full(size, NO_PAIR)
        np.minimum.at(lowest, keys >> 32, np.arange(len(keys)))
        np.minimum.at(lowest, keys & 0xFFFFFFFF, np.arange(len(keys)))
        self.at_once = lowest[self.merged] > np.arange(len(keys))

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NO_PAIR)

    def merge(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode words that lie one after the other in ``data``: (ids, number of ids of each word)."""
        slots = np.cumsum(lengths) - lengths  # where each word's ids go
        out, number = np.zeros(len(data), np.int64), np.zeros(len(lengths), np.int64)
        symbols, word, size = self.byte_id[data], np.arange(len(lengths)), lengths.astype(np.int64)
        rank = np.full(len(symbols), NO_PAIR)
        rank[:-1] = self.pair_ranks(symbols[:-1], symbols[1:])
        rank[np.cumsum(size) - 1] = NO_PAIR
        while len(word):
            heads = np.cumsum(size) - size
            best = np.minimum.reduceat(rank, heads)
            if (done := best == NO_PAIR).any():
                number[word[done]] = size[done]
                of_done = np.repeat(done, size)
                out[ragged(slots[word[done]], size[done])] = symbols[of_done]
                symbols, rank, word, size, best = symbols[~of_done], rank[~of_done], word[~done], size[~done], best[~done]
                if not len(word):
                    break
            owner = np.repeat(np.arange(len(word)), size)
            hits = np.flatnonzero(rank == best[owner])
            # In a run such as "aaa" every other place merges, from the left.
            run = np.flatnonzero(np.diff(hits, prepend=-2) != 1)
            from_run = np.arange(len(hits)) - np.repeat(run, np.diff(run, append=len(hits)))
            leftmost = np.diff(owner[hits], prepend=-1) != 0
            hits = hits[(from_run % 2 == 0) & (self.at_once[rank[hits]] | leftmost)]
            symbols[hits] = self.merged[rank[hits]]
            last = np.zeros(len(symbols), bool)
            last[np.cumsum(size) - 1] = True
            ended = last[hits + 1]
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            size = size - np.bincount(owner[hits], minlength=len(word))
            place = np.cumsum(keep)[hits] - 1
            symbols, rank, owner = symbols[keep], rank[keep], owner[keep]
            rank[place[ended]] = NO_PAIR
            before = place[place > 0] - 1
            before = before[owner[before] == owner[before + 1]]
            for at in (place[~ended], before):
                rank[at] = self.pair_ranks(symbols[at], symbols[at + 1])
        return out[ragged(slots, number)], number


class Encoder:
    """Encodes and decodes batches of texts; made once per task."""

    def __init__(self, bpe: ByteBpe):
        self.bpe, self.ranges, self.values = bpe, RangeHasher(), byte_values()
        self.forget()
        kinds = {"L": LETTER, "N": NUMBER}
        self.kind = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
        self.kind[WHITE] = SPACE
        special = "|".join(map(re.escape, sorted(bpe.special, key=len, reverse=True)))
        self.split = re.compile(f"({special})").split if special else lambda text: [text]

    def word_starts(self, c: np.ndarray, cut: np.ndarray) -> np.ndarray:
        """Mark where words begin in the code points ``c``; ``cut`` marks where pieces of text begin.

        A word is a run of letters, of digits or of other signs, with one blank
        before it; the endings after an apostrophe are words, and so is white
        space that no word takes.
        """
        kind = self.kind[c]
        run = np.concatenate([[True], kind[1:] != kind[:-1]]) | cut
        begin = run.copy()
        follows = np.flatnonzero(run & (kind != SPACE) & ~cut)
        follows = follows[kind[follows - 1] == SPACE]
        begin[follows - 1] = True
        begin[follows[c[follows - 1] == 32]] = False
        quote = np.flatnonzero((c == 39) & begin & run)
        quote = quote[quote + 1 < len(c)]
        quote = quote[~cut[quote + 1]]
        for ending in ENDINGS:
            at = quote[quote + len(ending) < len(c)]
            for j, letter in enumerate(ending, 1):
                at = at[(c[at + j] == ord(letter)) & ~cut[at + j]]
            for j in range(len(ending)):
                begin[at + 1 + j] = False
            after = at + len(ending) + 1
            begin[after[after < len(c)]] = True
        return begin

    def forget(self) -> None:
        self.codes, self.first, self.number = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int64)

    def word_ids(self, codes: np.ndarray, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Where each of these distinct words, in order of their codes, stands among the known ones.

        Unknown words are encoded first and kept for the next batches.
        """
        if len(self.codes) > MOST_KNOWN:
            self.forget()
        at = np.searchsorted(self.codes, codes)
        known = self.codes[np.minimum(at, len(self.codes) - 1)] == codes if len(self.codes) else np.zeros(len(codes), bool)
        if not known.all():
            new = ~known
            ids, number = self.bpe.merge(data[ragged(starts[new], lengths[new])], lengths[new])
            self.codes = np.insert(self.codes, at[new], codes[new])
            self.first = np.insert(self.first, at[new], np.cumsum(number) - number + len(self.ids))
            self.number = np.insert(self.number, at[new], number)
            self.ids = np.append(self.ids, ids)
            at = at + np.cumsum(new) - new
        return at

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, number of ids of each)."""
        pieces = [self.split(t) for t in texts]
        flat = [p for ps in pieces for p in ps]
        special = np.array([i % 2 == 1 for ps in pieces for i in range(len(ps))], bool)
        joined = "".join(flat)
        if not joined:
            return np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
        c = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        sizes = np.array([len(p) for p in flat])
        begins = np.cumsum(sizes) - sizes
        cut = np.zeros(len(c), bool)
        cut[begins[sizes > 0]] = True
        begin = self.word_starts(c, cut)
        for i in np.flatnonzero(special):
            begin[begins[i] + 1:begins[i] + sizes[i]] = False
        starts = np.flatnonzero(begin)
        data = np.frombuffer(joined.encode(), np.uint8)
        if len(data) == len(c):
            at = np.append(starts, len(c))
        else:
            width = 1 + (c >= 0x80) + (c >= 0x800).astype(np.int64) + (c >= 0x10000)
            at = np.append(0, np.cumsum(width))[np.append(starts, len(c))]
        codes = self.ranges(self.values[data], at[:-1], at[1:])
        order = np.argsort(codes)
        ordered = codes[order]
        new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
        one, which = order[new], np.empty(len(codes), np.int64)
        which[order] = np.cumsum(new) - 1
        length = at[one + 1] - at[one]
        known = self.word_ids(ordered[new], data, at[one], length)
        ids, first, number = self.ids, self.first[known], self.number[known]
        if special.any():  # their ids stand after those of the words
            of = np.searchsorted(starts, begins[special])
            which[of] = len(number) + np.arange(len(of))
            first = np.append(first, len(ids) + np.arange(len(of)))
            number = np.append(number, np.ones(len(of), np.int64))
            ids = np.append(ids, [self.bpe.special[flat[i]] for i in np.flatnonzero(special)])
        total = np.append(0, np.cumsum(number[which]))
        text_at = np.cumsum([0] + [sum(map(len, ps)) for ps in pieces])
        return ids[ragged(first[which], number[which])], np.diff(total[np.searchsorted(starts, text_at)])

    def batches(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        for a, b in slices(texts):
            ids, number = self.encode(texts[a:b])
            yield from np.split(ids.astype("<u4"), np.cumsum(number)[:-1])

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids; bytes that are no valid UTF-8 become replacement characters."""
        at = ragged(self.bpe.piece_start[ids], self.bpe.piece_length[ids])
        return self.bpe.piece_bytes[at].tobytes().decode("utf-8", "replace")
