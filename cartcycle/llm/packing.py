"""Packing documents into training sequences of equal length and balanced cost.

A piece of ``n`` tokens costs ``n + n * n / (6 * width)``: the matrix products
of a transformer layer grow with the tokens, attention with their square. The
longest piece goes first, always to the cheapest sequence that still has room.
Sequences hold exactly as many tokens as there are, so a piece that fits
nowhere whole is cut to fill the roomiest one and nothing is padded.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from cartcycle.llm.frames import slices
from cartcycle.llm.tokenization import encoder_for

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, cost double"
_FIELDS = pa.schema(
    [(c, pa.int64()) for c in ("doc_id", "start", "length")]
    + [("ids", pa.binary())]
    + [(c, pa.int64()) for c in ("doc_tokens", "sequence_id", "offset")]
    + [("cost", pa.float64())]
)


def room(tokens: int, capacity: int) -> list[int]:
    """Lengths of the sequences for ``tokens``: full ones, then powers of two for the rest."""
    full, rest = divmod(tokens, capacity)
    return [capacity] * full + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]


def assign(lengths: list[int], rooms: list[int], width: int) -> list[tuple[int, int, int, int, int]]:
    """Place pieces in sequences; the lengths must add up to the rooms.

    Returns (piece, first token in it, tokens, sequence, offset there) for each part placed.
    """
    free = np.array(rooms, dtype=np.int64)
    cost = np.zeros(len(rooms))
    waiting = [(-n, k, 0) for k, n in enumerate(lengths) if n]
    heapq.heapify(waiting)
    placed = []
    while waiting:
        n, piece, first = heapq.heappop(waiting)
        n = -n
        fits = np.flatnonzero(free >= n)
        if len(fits):
            at = int(fits[np.argmin(cost[fits])])
            take = n
        else:
            at = int(np.argmax(free))
            take = int(free[at])
            heapq.heappush(waiting, (take - n, piece, first + take))
        placed.append((piece, first, take, at, rooms[at] - int(free[at])))
        free[at] -= take
        cost[at] += take + take * take / (6 * width)
    return placed


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    end_id: int,
    capacity: int = 2048,
    width: int = 4096,
    window_tokens: int = 1 << 20,
) -> DataFrame:
    """Pack every document of ``docs`` (doc_id, text) into sequences of ``capacity`` tokens.

    One row for each piece of a document: where it starts in the document, its
    ids (little-endian unsigned 32-bit), the document's tokens with its end id,
    the sequence and the offset there, and the attention cost of the piece.
    Each task packs windows of ``window_tokens`` tokens as it reads them, so
    memory is bounded and nothing is shuffled. Only the last sequences of a
    task are shorter than ``capacity``; their lengths are powers of two.

    A null or empty text is the end id alone. A null doc_id stays null, and
    repeated rows are packed as often as they occur. No rows give no pieces.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder_for(tokenizer.value)
        made = TaskContext.get().partitionId() << 40
        held: list[tuple[int | None, int, int, bytes]] = []  # doc_id, start, doc_tokens, ids
        tokens = 0

        def emit(pieces: list, rooms: list[int]) -> pa.RecordBatch:
            nonlocal made
            rows = []
            for k, first, n, at, offset in assign([len(p[3]) // 4 for p in pieces], rooms, width):
                doc_id, start, total, ids = pieces[k]
                rows.append((doc_id, start + first, n, ids[4 * first : 4 * (first + n)], total, made + at, offset, n + n * n / (6 * width)))
            made += len(rooms)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _FIELDS)], schema=_FIELDS)

        for batch in slices(batches, "text"):
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encode(text) + end
                held.append((doc_id, 0, len(ids) // 4, ids))
                tokens += len(ids) // 4
                if tokens >= window_tokens:
                    rest, over = [], tokens % capacity
                    tokens = over
                    while over:  # what exceeds whole sequences waits for the next window
                        doc_id, start, total, ids = held.pop()
                        n = len(ids) // 4
                        if n > over:
                            held.append((doc_id, start, total, ids[: 4 * (n - over)]))
                            start, ids, n = start + n - over, ids[4 * (n - over) :], over
                        rest.append((doc_id, start, total, ids))
                        over -= n
                    yield emit(held, room(sum(len(p[3]) // 4 for p in held), capacity))
                    held = rest
        if held:
            yield emit(held, room(tokens, capacity))

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)
