"""Pack tokenised documents into fixed-length training sequences by best fit.

Only the histogram of piece lengths (at most ``size`` counts) reaches the
driver.  Best fit runs over those counts, which treats all sequences with the
same free space as one run of numbers.  Each piece then looks up its planned
slot by its rank within its length.  The plan's size depends on the sequence
length, not on the number of documents.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellforge.llm.frames import bucket_count, running_total, stored

# How byte-level vocabularies split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def encoder(ranks_file: str):
    """The byte-level tokenizer of a rank file (``base64-token rank`` lines).

    ``<|endoftext|>`` in a text becomes the id after the last rank, as it does
    in the JSON form of the same vocabulary.
    """
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        "byte_level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={"<|endoftext|>": len(ranks)}
    )


PIECES = "piece int, start bigint, length bigint, ids binary"


def token_pieces(
    docs: DataFrame, ranks_file: str, size: int = 1024, end_id: int = 2, key: str = "doc_id"
) -> DataFrame:
    """Tokenise whole texts and cut those longer than ``size`` tokens.

    Returns ``key, piece, start, length, ids``: ``ids`` holds the token ids as
    little-endian unsigned 32-bit numbers, ``end_id`` after each document.  All
    pieces of a cut document but the first have exactly ``size`` tokens.  Null
    and empty texts are one piece with the end id only.  Repeated rows of
    ``docs`` give repeated pieces.
    """
    kind = docs.schema[key].dataType

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks_file).encode_to_numpy
        for batch in batches:
            rows: list[tuple] = []
            for row, text in enumerate(batch.column(1)):
                ids = np.append(encode(text.as_py() or "", allowed_special="all"), end_id).astype("<u4")
                first = len(ids) % size or size
                edges = [0, *range(first, len(ids) + 1, size)]
                rows += ((row, k, a, b - a, ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(edges, edges[1:])))
            source, piece, start, length, data = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(source, pa.int64())),
                    pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.array(data, pa.binary()),
                ],
                [key, "piece", "start", "length", "ids"],
            )

    return docs.select(key, "text").mapInArrow(cut, f"`{key}` {kind.simpleString()}, {PIECES}")


def plan_slots(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit, longest pieces first, over counts of lengths.

    Returns slots ``(length, first_rank, last_rank, first_sequence, each, offset)``:
    the pieces of that length with those ranks (from 0, last excluded) fill
    sequences from ``first_sequence`` on, ``each`` to a sequence, from ``offset``.
    """
    room: dict[int, list[tuple[int, int]]] = {}  # free space -> runs of sequences (first, how many)
    slots, opened = [], 0
    for length in sorted((n for n, c in counts.items() if c), reverse=True):
        rank, left = 0, counts[length]
        while left:
            space = min((s for s in room if s >= length), default=None)
            if space is None:
                space, first, many = size, opened, -(-left // (size // length))
                opened += many
            else:
                first, many = room[space].pop()
                if not room[space]:
                    del room[space]
            each = min(space // length, left)
            used = min(many, left // each)
            slots.append((length, rank, rank + used * each, first, each, size - space))
            rank, left = rank + used * each, left - used * each
            if rest := space - each * length:
                room.setdefault(rest, []).append((first, used))
            if many > used:
                room.setdefault(space, []).append((first + used, many - used))
    return slots


def pack(pieces: DataFrame, size: int = 1024, order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Give every piece its ``sequence_id`` and ``offset``.

    ``pieces`` needs ``length`` (1 to ``size``) and the ``order`` columns; other
    columns are carried along and stored once, so leave out long ones.  Each
    sequence is filled from offset 0 without gaps and holds at most ``size``
    tokens.  An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    pieces = stored(pieces)
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    buckets = bucket_count(max(counts.values(), default=0))
    ranked = running_total(
        pieces, ["length"], F.pmod(F.xxhash64(*order), F.lit(buckets)), list(order), F.lit(1), "_rank"
    )
    slots = spark.createDataFrame(
        plan_slots(counts, size),
        "_length bigint, _from bigint, _to bigint, _first bigint, _each bigint, _at bigint",
    )
    turn = F.col("_rank") - F.col("_from")
    return ranked.join(
        F.broadcast(slots),
        (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")),
    ).select(
        *pieces.columns,
        (F.col("_first") + F.floor(turn / F.col("_each"))).cast("bigint").alias("sequence_id"),
        (F.col("_at") + (turn % F.col("_each")) * F.col("length")).cast("bigint").alias("offset"),
    )
