"""Find test items of a benchmark in documents, edited copies included.

Seeds are all five-word sequences of the items, so a copy is found if it has five
words in a row unchanged.  The words around each seed are aligned with its item
(Smith-Waterman), and passages that match a large part of the item are kept.
Items of fewer words are their own seeds.

Items are taken in blocks of bounded size, which are sent to all tasks; each
block is one more pass over the documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickyard.llm.tables import map_texts
from clickyard.llm.textcodes import WordHasher, ragged, slices

SEED_WORDS = 5
BLOCK_CHARS = 20_000_000


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """(best local score, where it ends): 1 for an equal word, -1 for another or a missing one."""
    step = np.arange(len(passage) + 1)
    row, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        new = np.maximum(row - 1, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, 1, -1))
        row = np.maximum.accumulate(new + step) - step  # words of the passage that the item lacks
        if (top := int(row.max())) > best:
            best, end = top, int(row.argmax())
    return best, end


class Items:
    """A block of items: their words, and the places of their seeds, by the seeds' length and hash."""

    def __init__(self, rows: list, hasher: WordHasher):
        self.ids = [r[0] for r in rows]
        texts = [r[1] for r in rows]
        self.words, self.first = hasher.words(texts)
        sizes = np.minimum(np.diff(self.first), SEED_WORDS)
        self.seeds = {}
        for size in np.unique(sizes[sizes > 0]).tolist():
            own = np.flatnonzero(sizes == size)
            codes, at, offset = hasher.shingles([texts[i] for i in own], size)
            order = np.argsort(codes, kind="stable")
            self.seeds[size] = codes[order], np.repeat(own, np.diff(at))[order], offset[order]


def _hits(sorted_codes: np.ndarray, maybe: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Which codes are among the sorted ones; ``maybe`` marks the low 20 bits of those."""
    near = np.flatnonzero(maybe[(codes & np.uint64(0xFFFFF)).astype(np.int64)])
    at = np.minimum(np.searchsorted(sorted_codes, codes[near]), len(sorted_codes) - 1)
    return near[sorted_codes[at] == codes[near]]


def _marks(codes: np.ndarray) -> np.ndarray:
    maybe = np.zeros(1 << 20, bool)
    maybe[(codes & np.uint64(0xFFFFF)).astype(np.int64)] = True
    return maybe


def find_items(docs: DataFrame, items: DataFrame, id_: str = "doc_id", text: str = "text", item_id: str = "item_id",
               item_text: str = "text", least: float = 0.5) -> DataFrame:
    """(id, item id, score, first_word, last_word) of each item found in a document, at its best place.

    ``score`` is the alignment's score as a share of the item's words; passages
    under ``least`` don't count.  An item of under five words is found where all
    of its words stand in a row.  Null and blank texts and items have no matches;
    equal items and repeated documents are reported each.
    """
    out = f"{item_id} bigint, score double, first_word bigint, last_word bigint"
    found = docs.sparkSession.createDataFrame([], f"{id_} bigint, {out}")
    for block in _blocks(items.select(item_id, item_text).where(F.col(item_text).isNotNull())):
        chosen = Items(block, WordHasher())
        if chosen.seeds:
            found = found.union(_search(docs, chosen, id_, text, out, least))
    return found


def _blocks(items: DataFrame):
    block, size = [], 0
    for row in items.toLocalIterator():
        if block and size + len(row[1]) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append(tuple(row))
        size += len(row[1])
    if block:
        yield block


def _search(docs: DataFrame, items: Items, id_: str, text: str, out: str, least: float) -> DataFrame:
    length = np.diff(items.first)

    def make():
        hasher, marks = WordHasher(), {size: _marks(codes) for size, (codes, _, _) in items.seeds.items()}

        def work(texts):
            result = [[] for _ in texts]
            for size, (seeds, item, offset) in items.seeds.items():
                codes, at, within = hasher.shingles(texts, size)
                hits = _hits(seeds, marks[size], codes)
                if not len(hits):
                    continue
                words, first = hasher.words(texts)
                low = np.searchsorted(seeds, codes[hits], side="left")
                number = np.searchsorted(seeds, codes[hits], side="right") - low
                seed, hit = ragged(low, number), np.repeat(hits, number)
                doc = np.searchsorted(at, hit, side="right") - 1
                begin = within[hit] - offset[seed]  # where the item would begin
                order = np.lexsort((begin, item[seed], doc))
                best: dict[tuple[int, int], tuple] = {}
                reach = (-1, -1, 0)
                for d, i, b in zip(doc[order].tolist(), item[seed[order]].tolist(), begin[order].tolist(), strict=True):
                    n = int(length[i])
                    slack = n // 4 + 1
                    if reach[:2] == (d, i) and b <= reach[2]:
                        continue  # the passage aligned before holds this place
                    start, end = max(0, b - slack), min(b + n + 2 * slack, int(first[d + 1] - first[d]))
                    reach = (d, i, b + slack)
                    own, passage = items.words[items.first[i]:items.first[i + 1]], words[first[d] + start:first[d] + end]
                    if np.isin(own, passage).sum() < least * n:
                        continue  # no alignment scores more than the words that the passage has
                    score, last = align(own, passage)
                    if score >= least * n and score > best.get((d, i), (0,))[0]:
                        best[d, i] = (score, max(0, start + last - n), start + last - 1)
                for (d, i), (score, a, b) in best.items():
                    result[d].append((items.ids[i], score / int(length[i]), a, b))
            return [result]

        kinds = pa.list_(pa.struct([(n, pa.int64() if t == "bigint" else pa.float64())
                                    for n, t in (x.split() for x in out.split(", "))]))
        names = [x.split()[0] for x in out.split(", ")]
        return lambda texts: [pa.array([[dict(zip(names, m, strict=True)) for m in ms] for ms in work(texts)[0]], kinds)]

    matches = map_texts(docs, text, [id_], "found array<struct<" + out.replace(" ", ":").replace(",:", ",") + ">>", make)
    return matches.select(id_, F.inline("found"))
