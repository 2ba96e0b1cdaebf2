"""Packing documents into training sequences of several permitted lengths.

Pieces are placed from the longest to the shortest, each in the open sequence with
the least room that holds it.  If none does, a sequence opens with the permitted
length that costs least per token, as far as the pieces left can fill it.  At the
end every sequence shrinks to the shortest permitted length that holds its contents.
Pieces are packed in blocks of bounded size, so tasks run apart and stream.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridlens.session import ship_package

CAPACITIES = (512, 1024, 2048, 4096)
# Cost of a sequence besides its length, in tokens: step overhead that favours fuller, longer sequences.
OVERHEAD = 16
# Pieces packed together; only the last sequences of a block stay partly empty.
BLOCK_ROWS = 50_000


def pack(lengths: list[int], capacities: tuple[int, ...] = CAPACITIES, overhead: int = OVERHEAD) -> list[tuple[int, list[int]]]:
    """Sequences ``(capacity, positions in lengths)``; no length may exceed the largest capacity."""
    sizes, left = sorted(capacities), sum(lengths)
    contents: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(sizes[-1] + 1)]
    rooms = 0  # bit r is set while a sequence has room r
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        n = lengths[i]
        if fitting := rooms >> n:
            room = n + (fitting & -fitting).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room = min((s for s in sizes if s >= n), key=lambda s: ((s + overhead) / max(min(s, left), 1), s))
            at = len(contents)
            contents.append([])
        contents[at].append(i)
        with_room[room - n].append(at)
        rooms |= 1 << room - n
        left -= n
    used = [sum(lengths[i] for i in pieces) for pieces in contents]
    return [(next(s for s in sizes if s >= n), pieces) for n, pieces in zip(used, contents)]


def pack_documents(docs: DataFrame, capacities: tuple[int, ...] = CAPACITIES, overhead: int = OVERHEAD,
                   block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Where each document's tokens go: one row per piece.

    ``docs`` has ``doc_id`` and ``n_tokens``.  A document longer than the
    largest capacity is cut into full sequences and a rest.  Returns ``doc_id,
    first_token, n_tokens, sequence_id, capacity, position``, with ``position``
    the token at which the piece starts in its sequence.  Rows without tokens
    (null counts too) take a place of length 0, so every row is in the result;
    repeated rows are packed as often as they occur.
    """
    ship_package(docs.sparkSession)
    most = max(capacities)
    tokens = F.greatest(F.coalesce(F.col("n_tokens").cast("long"), F.lit(0)), F.lit(0))
    pieces = docs.select("doc_id", tokens.alias("all")).select(
        "doc_id", "all", F.explode(F.sequence(F.lit(0), F.greatest("all", F.lit(1)) - 1, F.lit(most))).alias("first_token")
    ).select("doc_id", "first_token", F.least(F.col("all") - F.col("first_token"), F.lit(most)).alias("n_tokens"))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, held, count = TaskContext.get().partitionId(), [], 0
        block = 0
        for batch in batches:
            for at in range(0, len(batch), block_rows):
                part = batch.iloc[at:at + block_rows]
                if count + len(part) > block_rows:
                    yield placed(pd.concat(held), task, block)
                    held, count, block = [], 0, block + 1
                held.append(part)
                count += len(part)
        if held:
            yield placed(pd.concat(held), task, block)

    def placed(rows: pd.DataFrame, task: int, block: int) -> pd.DataFrame:
        lengths = rows["n_tokens"].tolist()
        order, sequences, sizes, positions = [], [], [], []
        for number, (capacity, contents) in enumerate(pack(lengths, capacities, overhead)):
            position = 0
            for i in contents:
                order.append(i)
                sequences.append(f"{task}-{block}-{number}")
                sizes.append(capacity)
                positions.append(position)
                position += lengths[i]
        return rows.iloc[order].assign(sequence_id=sequences, capacity=sizes, position=positions)

    schema = StructType(list(pieces.schema)).add("sequence_id", "string").add("capacity", "integer").add("position", "integer")
    return pieces.mapInPandas(place, schema)
