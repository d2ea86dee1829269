"""Vectors compressed to short codes by ball k-means, one codebook for each stretch of the vector.

A vector is cut into equal parts, and each part is replaced by the number of the nearest entry in the
codebook of its place. Codebooks improve in rounds: parts go to their nearest entry, then every entry
moves to the middle of its parts.

Ball k-means spares most distances of a round. An entry and the parts it held form a ball. Another
entry can only win a part that lies at least half the distance between both entries from its own, so
the ball's radius limits the neighbours that matter. Parts nearer than half the way to the closest
neighbour are the ball's stable core and keep their entry unseen. Around it, each neighbour opens a
ring: parts in the n-th ring are compared with the n nearest neighbours alone.

All numbers are whole, so the result does not depend on how the rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kauri.llm.storage import stored
from kauri.llm.vectors import matrix, whole_vectors

#: Numbers that one step compares at most; a task works through its rows in blocks that keep to it.
BLOCK_NUMBERS = 1 << 22


@dataclass(frozen=True)
class Codebooks:
    """The entries by part, number and position: whole numbers, ``scale`` times the vectors' own."""

    entries: np.ndarray
    scale: int

    def digest(self) -> str:
        """SHA-256 of all numbers in decimal, separated by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def decode(self, code: bytes) -> np.ndarray:
        """The vector that a code stands for."""
        return np.concatenate([book[number] for book, number in zip(self.entries, code, strict=True)]) / self.scale


def nearest_entries(points: np.ndarray, held: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest entry, ties to the smaller number, and its squared distance.

    ``held`` is the entry that holds each point so far; the better it is, the fewer distances are computed.
    """
    own = ((points - book[held]) ** 2).sum(axis=1)
    between = ((book[:, None] - book[None]) ** 2).sum(axis=2)
    best = own * len(book) + held  # one number orders by distance, then by entry
    by_ball = np.argsort(held, kind="stable")
    edges = np.searchsorted(held[by_ball], np.arange(len(book) + 1))
    for ball in np.flatnonzero(np.diff(edges)):
        members = by_ball[edges[ball] : edges[ball + 1]]
        reach = 4 * own[members]  # squares of twice the distances
        near = np.flatnonzero(between[ball] <= reach.max())
        near = near[near != ball]
        near = near[np.argsort(between[ball, near], kind="stable")]
        ring = np.searchsorted(between[ball, near], reach, side="right")
        members, ring = members[ring > 0], ring[ring > 0]
        if not len(members):
            continue
        first = np.cumsum(ring) - ring
        other = near[np.arange(ring.sum()) - np.repeat(first, ring)]
        found = ((points[np.repeat(members, ring)] - book[other]) ** 2).sum(axis=1) * len(book) + other
        best[members] = np.minimum(best[members], np.minimum.reduceat(found, first))
    return best % len(book), best // len(book)


def assign(rows: DataFrame, books: np.ndarray, *kept: str) -> DataFrame:
    """``rows`` with every part given to its nearest entry: the columns ``kept``, ``code`` (one byte a part) and ``error``.

    A column ``code`` of an earlier round says where to start from.
    """
    parts, entries, width = books.shape
    block = max(1, BLOCK_NUMBERS // (entries * width))

    def give(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for some in (whole.slice(first, block) for first in range(0, whole.num_rows, block)):
                points = matrix(some["vector"]).reshape(-1, parts, width)
                held = np.zeros((len(points), parts), np.int64)
                if "code" in some.schema.names:
                    held[:] = np.frombuffer(b"".join(some["code"].to_pylist()), np.uint8).reshape(held.shape)
                error = np.zeros(len(points), np.int64)
                for part in range(parts):
                    held[:, part], distance = nearest_entries(points[:, part], held[:, part], books[part])
                    error += distance
                codes = pa.array([code.tobytes() for code in held.astype(np.uint8)], pa.binary())
                yield pa.RecordBatch.from_arrays([*(some[name] for name in kept), codes, pa.array(error)], [*kept, "code", "error"])

    kinds = dict(rows.dtypes)
    return rows.mapInArrow(give, ", ".join([*(f"`{name}` {kinds[name]}" for name in kept), "code binary", "error long"]))


def move_entries(coded: DataFrame, books: np.ndarray) -> np.ndarray:
    """Every entry moved to the middle of its parts, rounded down; entries without parts stay.

    Each task adds up its own rows; what reaches the driver is as large as the codebooks.
    """
    parts, entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros_like(books), np.zeros((parts, entries), np.int64)
        for batch in batches:
            if batch.num_rows:
                points = matrix(batch["vector"]).reshape(-1, parts, width)
                code = np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8).reshape(-1, parts)
                place = np.broadcast_to(np.arange(parts), code.shape)
                np.add.at(total, (place, code), points)
                np.add.at(count, (place, code), 1)
        used = np.flatnonzero(np.repeat(count.ravel(), width))
        yield pa.RecordBatch.from_pydict({"cell": used, "total": total.ravel()[used], "n": np.repeat(count.ravel(), width)[used]})

    moved = books.copy().ravel()
    for cell, total, n in coded.mapInArrow(add_up, "cell long, total long, n long").groupBy("cell").agg(F.sum("total"), F.sum("n")).collect():
        moved[cell] = total // n
    return moved.reshape(books.shape)


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> tuple[DataFrame, Codebooks | None]:
    """Codes of all vectors, and the codebooks that read them.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; other columns are ignored. Returns ``vec_id``,
    ``label``, ``code`` (one byte a part) and ``error`` (squared distance to the vector that the code stands
    for, in units of 1 / ``scale``), one row for each vector that ``whole_vectors`` keeps. Codebooks start
    from the ``entries`` smallest ids, fewer if there are fewer rows. Equal vectors, also under one
    id, get equal codes. Without any usable vector the result is empty and there are no codebooks.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has one byte a part, which counts 256 entries at most")
    rows, size = whole_vectors(vectors, scale, "vec_id", "label")
    if not size:
        kinds = dict(vectors.dtypes)
        return vectors.sparkSession.createDataFrame([], f"vec_id {kinds['vec_id']}, label {kinds['label']}, code binary, error long"), None
    if size % parts:
        raise ValueError(f"vectors of {size} numbers cannot be cut into {parts} equal parts")
    first = rows.select("vec_id", "vector").orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()
    books = np.array([row.vector for row in first], np.int64).reshape(len(first), parts, size // parts).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        rows = stored(assign(rows, books, "vec_id", "label", "vector").drop("error"), "vector-codes")
        books = move_entries(rows, books)
    return stored(assign(rows, books, "vec_id", "label"), "vector-codes"), Codebooks(books, scale)


def with_label_error(coded: DataFrame) -> DataFrame:
    """``coded`` with ``label_error``: the errors of all rows with the same label added up, null labels together.

    Null where the sum is too large for a long. Errors are added up before anything is shuffled.
    """
    totals = stored(coded.groupBy("label").agg(F.try_sum("error").alias("label_error")), "label-errors")
    return coded.join(totals, coded["label"].eqNullSafe(totals["label"])).drop(totals["label"])
