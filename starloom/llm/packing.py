"""Packing of tokenized documents into fixed windows with optimal, order-preserving cuts."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm.pretokens import WordEncoder

#: Tokens gathered before their cuts are chosen.
BLOCK_TOKENS = 1 << 19
#: Cost of a cut, in tokens of padding: after a sentence, and inside one.
SENTENCE_CUT, INNER_CUT = 2, 12
#: Sentences longer than this many tokens may be cut inside, at every multiple of it.
INNER_STEP = 64

PIECES = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def choose_cuts(positions: list[int], costs: list[int], window: int) -> list[int]:
    """Cuts that minimise padding plus cut costs when no stretch may exceed the window.

    `positions` rises from 0 in steps of at most `window`; `costs` is what a cut there adds.
    Padding of a stretch is linear in its length, so the best previous cut is the smallest
    `total + position` within reach, which a queue with rising values keeps at its head.
    """
    total, before = [0] * len(positions), [0] * len(positions)
    queue = deque([(0, 0, 0)])
    for j in range(1, len(positions)):
        at = positions[j]
        while queue[0][1] < at - window:
            queue.popleft()
        value, _, before[j] = queue[0]
        total[j] = value + window - at + costs[j]
        value = total[j] + at
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, at, j))
    cuts, j = [], len(positions) - 1
    while j:
        cuts.append(positions[j])
        j = before[j]
    return cuts[::-1]


def cut_places(ids: np.ndarray, doc_ends: np.ndarray, sentence_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where the token stream may be cut, 0 included, and the cost of each."""
    after = np.flatnonzero(np.isin(ids, sentence_ends)) + 1
    places = np.unique(np.concatenate(([0], after, doc_ends)))
    gaps = np.diff(places)
    inner = [np.arange(places[i] + INNER_STEP, places[i + 1], INNER_STEP) for i in np.flatnonzero(gaps > INNER_STEP)]
    everywhere = np.unique(np.concatenate([places, *inner])).astype(np.int64)
    costs = np.full(len(everywhere), INNER_CUT)
    costs[np.searchsorted(everywhere, places)] = SENTENCE_CUT
    costs[np.searchsorted(everywhere, doc_ends)] = 0
    return everywhere, costs


def halving_cuts(length: int) -> list[int]:
    """Cuts of a short rest into stretches whose lengths are powers of two, the longest first."""
    sizes = [1 << k for k in range(length.bit_length() - 1, -1, -1) if length >> k & 1]
    return np.cumsum(sizes, dtype=np.int64).tolist()


class Packer:
    """Packs the documents of one partition, in order, a block of tokens at a time."""

    def __init__(self, encoder: WordEncoder, window: int, end_id: int, sentence_ends: np.ndarray, first_sequence: int):
        self.encoder, self.window, self.sentence_ends = encoder, window, sentence_ends
        self.end = np.array([end_id], "<u4").tobytes()
        self.sequence = first_sequence
        self.rows: list[int] = []  # of the documents with tokens in the buffer
        self.sizes: list[int] = []  # their tokens in the buffer
        self.known: list[tuple[int, int]] = []  # their tokens cut off before, and all their tokens
        self.buffer: list[bytes] = []
        self.held = 0

    def add(self, row, text: str | None) -> None:
        ids = (self.encoder.encode(text) if text else b"") + self.end
        n = len(ids) // 4
        self.rows.append(row)
        self.sizes.append(n)
        self.known.append((0, n))
        self.buffer.append(ids)
        self.held += n

    def take(self, last: bool) -> tuple[list, pd.DataFrame]:
        """Pieces of all full windows; the stretch after them stays for the next block unless this is the last."""
        raw = b"".join(self.buffer)
        ids = np.frombuffer(raw, "<u4")
        doc_ends = np.cumsum(self.sizes, dtype=np.int64)
        places, costs = cut_places(ids, doc_ends, self.sentence_ends)
        cuts = choose_cuts(places.tolist(), costs.tolist(), self.window)
        rest = cuts[-2] if len(cuts) > 1 else 0
        if last:
            cuts = cuts[:-1] + [rest + c for c in halving_cuts(len(ids) - rest)]
        else:
            cuts = cuts[:-1]
        done = cuts[-1] if cuts else 0
        ends = np.unique(np.concatenate((np.array(cuts, np.int64), doc_ends[doc_ends <= done])))
        starts = np.concatenate(([0], ends[:-1])).astype(np.int64)[: len(ends)]
        doc = np.searchsorted(doc_ends, starts, side="right")
        window = np.searchsorted(cuts, starts, side="right")
        known = np.array(self.known, np.int64).reshape(-1, 2)
        window_starts = np.concatenate(([0], cuts)).astype(np.int64)
        out = pd.DataFrame(
            {
                "start": starts - (doc_ends - self.sizes)[doc] + known[doc, 0],
                "length": ends - starts,
                "doc_tokens": known[doc, 1],
                "sequence_id": self.sequence + window,
                "offset": starts - window_starts[window],
                "ids": [raw[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist())],
            }
        )
        rows = [self.rows[i] for i in doc.tolist()]
        self.sequence += len(cuts)
        i = int(np.searchsorted(doc_ends, done, side="right"))
        if i < len(self.sizes):
            cut_off = done - int(doc_ends[i] - self.sizes[i])
            self.sizes, self.known = self.sizes[i:], self.known[i:]
            self.sizes[0] -= cut_off
            self.known[0] = (self.known[0][0] + cut_off, self.known[0][1])
            self.rows = self.rows[i:]
        else:
            self.rows, self.sizes, self.known = [], [], []
        self.buffer = [raw[4 * done :]]
        self.held = len(ids) - done
        return rows, out


@lru_cache(maxsize=1)
def _tools(definition: str) -> tuple[WordEncoder, np.ndarray]:
    tokenizer = Tokenizer.from_str(definition)
    encoder = WordEncoder(tokenizer, lambda ids: np.array(ids, "<u4").tobytes(), b"".join, keeps_blanks=False)
    suffix = tokenizer.model.end_of_word_suffix or ""
    ends = [i for t, i in tokenizer.get_vocab(with_added_tokens=False).items() if t.removesuffix(suffix)[-1:] in (".", "!", "?") and t.endswith(suffix)]
    return encoder, np.array(sorted(ends), np.uint32)


def pack_documents(
    documents: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", window: int = 2048, end_id: int = 1
) -> DataFrame:
    """Pack all documents into sequences of at most `window` tokens; one row for each piece of a document.

    A document is its text's ids followed by `end_id`; a null or empty text is `end_id` alone.
    Within a partition documents keep their order and form one stream, which is cut after
    documents or sentences so that padding plus cut costs are smallest; sentences of more than
    `INNER_STEP` tokens may also be cut inside. The last, short stretch of a partition is cut
    into lengths that are powers of two, which need no padding.

    Columns: the id, `start` (tokens of the document before the piece), `length`, `doc_tokens`,
    `sequence_id`, `offset` (place in the sequence) and `ids` (little-endian unsigned 32-bit).
    Other columns of the documents are not read. Repeated rows are packed as often as they occur.
    Each partition is packed by itself, so a task that runs again replaces its own sequences whole.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = documents.sparkSession.sparkContext.broadcast(f.read())
    id_type = documents.schema[id_col].dataType.simpleString()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, sentence_ends = _tools(definition.value)
        packer = Packer(encoder, window, end_id, sentence_ends, TaskContext.get().partitionId() << 36)

        def pieces(last: bool = False) -> pd.DataFrame:
            rows, out = packer.take(last)
            out.insert(0, "id", pd.Series(rows, dtype=object))
            return out

        for batch in batches:
            for row, text in zip(batch["id"].astype(object).where(batch["id"].notna(), None), batch["text"]):
                packer.add(row, text)
                if packer.held >= BLOCK_TOKENS:
                    yield pieces()
        if packer.held:
            yield pieces(last=True)

    chosen = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return chosen.mapInPandas(pack, f"id {id_type}, {PIECES}").withColumnRenamed("id", id_col)
