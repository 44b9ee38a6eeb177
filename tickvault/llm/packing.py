"""Bounded-space packing of tokenised documents into fixed windows.

Each partition keeps a fixed number of open windows. A document fills whole
windows first; its remainder goes where it leaves the least room. When it fits
nowhere and no further window may be opened, the fullest one is emitted. What is
still open at a partition's end is merged with the leftovers of neighbouring
partitions, cutting freely, so that padding doesn't grow with the partitions.
"""

from __future__ import annotations

import base64
import functools
import os
import re
import zlib
from array import array

import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.llm.common import map_rows, stage, struct

#: How the byte-level vocabulary splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Open windows per partition; partitions whose leftovers are merged together.
OPEN, MERGED = 32, 64
REMEMBERED = 150_000
#: A space inside or at the end of a run of white space: there the words don't encode one by one.
_INNER_SPACE = re.compile(r"\s (?:\s|\Z)")


class Encoder(dict):
    """Ids of a text as little-endian 32-bit integers; remembers those of each word."""

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.encode = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def plain(self, text: str) -> bytes:
        return array("I", self.encode(text)).tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.plain(" " + word)
        if len(word) <= 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids

    def ids(self, text: str) -> bytes:
        if _INNER_SPACE.search(text):
            return self.plain(text)
        first, *words = text.split(" ")
        return self.plain(first) + b"".join([self[w] for w in words])


@functools.lru_cache(maxsize=2)
def _encoder(rank_file: str) -> Encoder:
    return Encoder(rank_file)


class Windows:
    """The open windows of one partition. A piece is (key, start, ids, document's length)."""

    def __init__(self, size: int, most: int):
        self.size, self.most = size, most
        self.open: list[tuple[int, list[tuple]]] = []  # room left, pieces

    def add(self, piece: tuple):
        """Place a piece; yields the windows that it completes or pushes out."""
        need = len(piece[2]) // 4
        fitting = [(room, i) for i, (room, _) in enumerate(self.open) if room >= need]
        if fitting:
            room, i = min(fitting)
            pieces = self.open[i][1]
            pieces.append(piece)
            if room == need:
                del self.open[i]
                yield pieces
            else:
                self.open[i] = room - need, pieces
            return
        if len(self.open) == self.most:
            i = min(range(len(self.open)), key=lambda k: self.open[k][0])
            yield self.open.pop(i)[1]
        self.open.append((self.size - need, [piece]))


def _cut(key, ids: bytes, size: int):
    """Whole windows of a document, then what remains."""
    total = len(ids) // 4
    for at in range(0, total, size):
        yield key, at, ids[4 * at : 4 * (at + size)], total


def pack_documents(df: DataFrame, rank_file: str | None = None, size: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = True) -> DataFrame:
    """Pack all texts into sequences of at most ``size`` tokens.

    Each document is its tokens, then ``end_id``. Returns one row per piece: the
    id, ``start`` (tokens of the document before it), ``length``, ``ids_crc32``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and ``ids``, the
    little-endian 32-bit ids (null unless ``keep_ids``). Null and empty texts
    are one ``end_id``; repeated rows are packed each on their own.
    """
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    end = end_id.to_bytes(4, "little")
    schema = struct(df, id_col, "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary, part int")

    def laid_out(pieces, sequence, part=None):
        """Rows of one sequence; those of a leftover window name their partition and keep their ids."""
        offset = 0
        for key, start, ids, total in pieces:
            n = len(ids) // 4
            yield key, start, n, zlib.crc32(ids), total, sequence, offset, ids if keep_ids or part is not None else None, part
            offset += n

    def pack(stream):
        encoder, windows = _encoder(path), Windows(size, OPEN)
        part = TaskContext.get().partitionId()
        sequence = part << 32
        for key, text in stream:
            for piece in _cut(key, encoder.ids(text or "") + end, size):
                for full in [[piece]] if len(piece[2]) == 4 * size else windows.add(piece):
                    yield from laid_out(full, sequence)
                    sequence += 1
        for _, pieces in windows.open:
            yield from laid_out(pieces, sequence, part)
            sequence += 1

    def merge(stream):
        """Join the pieces of leftover windows end to end and cut them at each full window."""
        group, sequence, room, pieces = None, 0, size, []
        for key, start, _, _, total, _, _, ids, part in stream:
            if part // MERGED != group:
                if pieces:
                    yield from laid_out(pieces, sequence)
                group, room, pieces = part // MERGED, size, []
                sequence = 1 << 62 | group << 32
            while ids:
                head, ids = ids[: 4 * room], ids[4 * room :]
                pieces.append((key, start, head, total))
                start += len(head) // 4
                room -= len(head) // 4
                if not room:
                    yield from laid_out(pieces, sequence)
                    sequence, room, pieces = sequence + 1, size, []
        if pieces:
            yield from laid_out(pieces, sequence)

    # Written once: the leftovers' second pass must see the same windows as the result.
    packed = stage(map_rows(df.select(id_col, text_col), pack, schema), "packed")
    left = packed.where("part is not null").repartition(F.expr(f"part div {MERGED}")).sortWithinPartitions("part", "sequence_id", "offset")
    return packed.where("part is null").unionByName(map_rows(left, merge, schema)).drop("part")
