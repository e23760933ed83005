"""Pack documents into fixed-length training sequences with little waste.

Only the number of pieces of each token length decides how well they pack, and
there are no more lengths than tokens in a sequence. So the packing itself is
worked out on that histogram, whose size does not depend on the data: bin
completion takes the largest piece left, lists the undominated ways to fill up
its sequence, and repeats the chosen filling as often as the counts allow. A
branch is cut when its waste exceeds what a better packing could have. Spark then
deals the pieces out: each finds its place from its length and its rank among
pieces of that length.
"""

from __future__ import annotations

import base64
import re
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ferrodata.functions.ordered import running_sums
from ferrodata.session import shared_dir

SEQUENCE_TOKENS = 2048
END_ID = 0
# Fillings tried before the best packing found so far is taken.
MOST_STEPS = 20_000
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
END_OF_TEXT = "<|endoftext|>"
# The fast tokenizer fails on white space far longer than this; such texts take the slow one, with equal ids.
LONG_SPACE = re.compile(r"\s{10000}")


@lru_cache(maxsize=2)
def _encoding(ranks: bytes):
    import tiktoken

    known = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=known, special_tokens={END_OF_TEXT: len(known)})


@lru_cache(maxsize=2)
def _slow_encoding(definition: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def token_pieces(docs: DataFrame, vocabulary: str, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize `docs` (doc_id, text), end each with id 0, and cut those longer than `most`.

    `vocabulary` names a byte-pair vocabulary without its ending: both its forms, .tiktoken
    (ranks) and .json (tokenizer definition), are read once, here.
    Returns one row per piece: doc_id, piece (from 0), start and length in the
    document's ids, and `ids_crc32` over the ids as little-endian 32-bit numbers.
    Only the first piece of a cut document may be shorter. A null or empty text is
    the end id alone. Repeated rows give repeated pieces.
    """
    share = docs.sparkSession.sparkContext.broadcast
    with open(f"{vocabulary}.tiktoken", "rb") as file:
        ranks = share(file.read())
    with open(f"{vocabulary}.json", encoding="utf-8") as file:
        definition = share(file.read())

    names = ["piece", "start", "length", "ids_crc32"]

    @arrow_udf("array<struct<piece: int, start: bigint, length: bigint, ids_crc32: bigint>>")
    def cut(texts: pa.Array) -> pa.Array:
        encoding = _encoding(ranks.value)
        offsets, rows = [0], []
        for text in texts:
            text = text.as_py() or ""
            if LONG_SPACE.search(text):
                ids = _slow_encoding(definition.value).encode(text, add_special_tokens=False).ids
            elif END_OF_TEXT in text:
                ids = encoding.encode(text, allowed_special="all")
            else:
                ids = encoding.encode_ordinary(text)
            ids.append(END_ID)
            ids = np.array(ids, "<u4")
            cuts = [0, *range(len(ids) % most or most, len(ids) + 1, most)] if len(ids) > most else [0, len(ids)]
            rows += [(k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            offsets.append(len(rows))
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                        pa.StructArray.from_arrays(columns, names))

    return docs.select("doc_id", F.explode(cut("text")).alias("cut")).select("doc_id", "cut.*")


def _filled(room: int, counts: np.ndarray, start: tuple[int, ...]) -> tuple[int, ...]:
    """Complete a filling with the largest length that fits, again and again."""
    filling = list(start)
    room -= sum(start)
    used = Counter(start)
    while room > 0:
        lengths = np.flatnonzero(counts[:room + 1])
        at = len(lengths) - 1
        while at >= 0 and counts[lengths[at]] <= used[int(lengths[at])]:
            at -= 1
        if at < 0:
            break
        length = int(lengths[at])
        copies = min(room // length, int(counts[length]) - used[length])
        filling += [length] * copies
        used[length] += copies
        room -= copies * length
    return tuple(filling)


def _fillings(room: int, counts: np.ndarray) -> Iterator[tuple[int, ...]]:
    """All ways to fill `room` with the lengths left: the largest that fit first, then the fullest.

    They are worked out one at a time. `counts` must be the same at the first two steps; later ones do not read it.
    """
    greedy = _filled(room, counts, ())
    yield greedy
    lengths = np.flatnonzero(counts[:room + 1]).tolist()
    copies = [min(int(counts[length]), room // length) for length in lengths]
    # For the k smallest lengths, the sums that they can reach, as the bits of a number.
    reach = [1]
    for length, n in zip(lengths, copies):
        sums, part = reach[-1], 1
        while n:
            part = min(part, n)
            sums |= sums << part * length
            n, part = n - part, 2 * part
        reach.append(sums & (1 << room + 1) - 1)

    def adding_up(total: int, k: int) -> Iterator[tuple[int, ...]]:
        if not total:
            yield ()
        for i in range(min(k, bisect_right(lengths, total)) - 1, -1, -1):
            for n in range(min(copies[i], total // lengths[i]), 0, -1):
                rest = total - n * lengths[i]
                if reach[i] >> rest & 1:
                    yield from ((lengths[i],) * n + more for more in adding_up(rest, i))

    for total in range(room, -1, -1):
        if reach[-1] >> total & 1:
            yield from (filling for filling in adding_up(total, len(lengths)) if filling != greedy)


def _dominated(room: int, filling: tuple[int, ...], left: np.ndarray) -> bool:
    """True if a length left over fits in as well, or in place of a smaller one."""
    space = room - sum(filling)
    used = Counter(filling)
    return space > 0 and any(left[b] > used[b] for a in {0, *filling} for b in (np.flatnonzero(left[a + 1:a + space + 1]) + a + 1).tolist())


def _least_sequences(counts: np.ndarray, room: int) -> int:
    """A lower bound: pieces over half a sequence never share one, nor do those too long for the rest."""
    lengths = np.arange(len(counts))
    total = -(-int((lengths * counts).sum()) // room)
    best = total
    for small in range(1, room // 2 + 1):
        alone = counts[room - small + 1:].sum()
        large = slice(room // 2 + 1, room - small + 1)
        free = counts[large].sum() * room - (lengths[large] * counts[large]).sum()
        middle = slice(small, room // 2 + 1)
        need = max(0, int((lengths[middle] * counts[middle]).sum() - free))
        best = max(best, int(alone + counts[large].sum() - (-need // room)))
    return best


def complete_bins(counts: np.ndarray, room: int, most_steps: int = MOST_STEPS) -> list[tuple[tuple[int, ...], int]]:
    """Fillings and how often to use each, packing `counts[length]` pieces of each length.

    A depth-first search over the undominated fillings around the largest piece
    left. Its first descent always takes the best fit, which gives the first packing
    to beat. Each filling is used as often as the counts allow, and then once, so
    that others may follow it. The best packing found within `most_steps` is taken.
    """
    least = _least_sequences(counts, room)
    total = int((np.arange(len(counts)) * counts).sum())
    left = counts.astype(np.int64).copy()
    best, fewest = None, None
    # Each level: the largest piece, its fillings, the one in use, its copies, and one still to be used once.
    path: list[list] = []
    waste, used, steps = 0, 0, 0
    down = True
    while True:
        if down:
            some = np.flatnonzero(left)
            if len(some):
                path.append([int(some[-1]), _fillings(room - int(some[-1]), left), None, 0, None])
            elif fewest is None or used < fewest:
                best, fewest = [(level[2], level[3]) for level in path], used
                if fewest <= least:
                    break
        if not path or best is not None and steps >= most_steps:
            break
        steps += 1
        down = False
        level = path[-1]
        largest, ways, filling, copies, once = level
        if filling is not None:
            for length, n in Counter(filling).items():
                left[length] += n * copies
            waste -= (room - sum(filling)) * copies
            used -= copies
        if once:
            filling, copies = once, 1
        else:
            left[largest] -= 1
            more = next(ways, None)
            left[largest] += 1
            if more is None:
                path.pop()
                continue
            filling = (largest, *more)
            copies = min(int(left[length]) // n for length, n in Counter(filling).items())
        level[2:] = None, 0, filling if copies > 1 else None
        added = (room - sum(filling)) * copies
        if fewest is not None and (waste + added > (fewest - 1) * room - total or _dominated(room, filling, left)):
            continue
        for length, n in Counter(filling).items():
            left[length] -= n * copies
        level[2], level[3] = filling, copies
        waste += added
        used += copies
        down = True
    return best or []


def pack(pieces: DataFrame, room: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give each piece a `sequence_id` and its `offset` there, without gaps from 0.

    `pieces` has doc_id, piece and length (1 to `room`) and any other columns,
    which stay; columns named like the two new ones are replaced. The same pieces
    always get the same places. An empty table stays empty.
    """
    shared_dir(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset").checkpoint()
    counts = np.zeros(room + 1, np.int64)
    for r in pieces.groupBy("length").count().collect():
        counts[r["length"]] = r["count"]
    # Where the ranks of each length go: first rank, pieces per sequence, first sequence, offset.
    places, sequence, taken = [], 0, np.zeros(room + 1, np.int64)
    for filling, copies in complete_bins(counts, room):
        offset = 0
        for length, n in Counter(filling).items():
            places.append((length << 40 | int(taken[length]), n, sequence, offset))
            taken[length] += n * copies
            offset += n * length
        sequence += copies
    table = np.array(sorted(places), np.int64).reshape(-1, 4)

    @arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        lengths, ranks = lengths.to_numpy(zero_copy_only=False), ranks.to_numpy(zero_copy_only=False) - 1
        key = (lengths << 40) | ranks
        first, n, start, offset = table[np.searchsorted(table[:, 0], key, "right") - 1].T
        ahead = key - first
        return pa.StructArray.from_arrays([pa.array(start + ahead // n), pa.array(offset + ahead % n * lengths)],
                                          ["sequence_id", "offset"])

    ranked = running_sums(pieces, ["length"], ["doc_id", "piece"], {"_rank": F.lit(1)})
    return (ranked.withColumn("_place", place("length", "_rank"))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))
