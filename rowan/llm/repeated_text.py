"""Remove text that already occurs in an earlier document, by suffix arrays.

Most of a corpus occurs once, so the first step finds what may not. Each string of
``LENGTH`` bytes is named by the smallest hash of the byte runs in it, its anchor. Equal
strings have equal anchors, and neighbouring strings mostly share one, so a document has
few. The strings with one anchor lie in one piece of text. Where a smaller document has the
same piece, all of it repeats. Only pieces that differ from others with their anchor go on:
they are dealt out by anchor, so that equal strings meet, and worked through in shards. A
suffix array by Larsson-Sadakane refinement and Kasai's common prefixes tell which strings
are equal. Where one anchor fills more than one shard, the strings of the earlier shards are
merged in by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LENGTH = 50
RUN = 16  # bytes that are hashed for an anchor
BLOCK = 1 << 20  # anchors that a task gathers before it passes them on
SHARD_BYTES = 1 << 20
CHAIN = 64
NO_KEY = -(2**63)


def as_bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The anchors of a text's strings, and the starts of the runs of strings that share them.

    One more start stands at the end.
    """
    strings = len(data) - LENGTH + 1
    if strings < 1:
        return np.zeros(0, np.uint64), np.zeros(1, np.int64)
    first, second = (np.ndarray(len(data) - RUN + 1, np.uint64, data, at, (1,)) for at in (0, 8))
    low = first * np.uint64(0x9E3779B97F4A7C15)
    low ^= low >> np.uint64(32)
    low += second
    low *= np.uint64(0xC2B2AE3D27D4EB4F)
    low ^= low >> np.uint64(29)
    width, wanted = 1, LENGTH - RUN + 1
    while width < wanted:
        step = min(width, wanted - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    starts = np.concatenate([[0], np.flatnonzero(low[1:] != low[:-1]) + 1, [strings]])
    return low[starts[:-1]], starts


def piece_names(data: bytes, starts: np.ndarray) -> np.ndarray:
    """A hash of 63 bits of each piece: the text of all strings between two starts."""
    ends = starts[1:] - 1 + LENGTH
    return np.array([xxhash.xxh3_64_intdigest(data[s:e]) for s, e in zip(starts.tolist(), ends.tolist())], np.uint64) >> np.uint64(1)


def shorten(hashes: np.ndarray) -> bytes:
    """The lower 6 bytes of each hash."""
    return np.ascontiguousarray(hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]).tobytes()


def lengthen(short: bytes) -> np.ndarray:
    full = np.zeros((len(short) // 6, 8), np.uint8)
    full[:, :6] = np.frombuffer(short, np.uint8).reshape(-1, 6)
    return full.view("<i8").ravel()


def gather_anchors(parts: int):
    """Each document's pieces by name and anchor, in one row for each part of the anchors and block."""

    def deal(block: list[tuple[int, np.ndarray, np.ndarray]]) -> pd.DataFrame:
        anchor, piece = (np.concatenate([b[i] for b in block]) for i in (1, 2))
        doc = np.repeat(np.array([b[0] for b in block], np.int64), [len(b[1]) for b in block])
        part = (anchor % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        ends = np.cumsum(np.bincount(part, minlength=parts))[:-1]
        return pd.DataFrame({
            "part": range(parts),
            "anchors": [shorten(a) for a in np.split(anchor[order], ends)],
            "pieces": [p.tobytes() for p in np.split(piece[order], ends)],
            "docs": [d.tobytes() for d in np.split(doc[order], ends)],
        })

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, held = [], 0
        for batch in batches:
            for doc, text in zip(batch["doc"], batch["text"]):
                data = as_bytes(text)
                anchor, starts = anchors(data)
                piece, first = np.unique(piece_names(data, starts), return_index=True)
                block.append((doc, anchor[first], piece))
                held += len(piece)
                if held >= BLOCK:
                    yield deal(block)
                    block, held = [], 0
        if held:
            yield deal(block)

    return gather


def occurs_again(values: np.ndarray) -> np.ndarray:
    """Which elements have an equal one elsewhere."""
    order = np.argsort(values)
    in_order = values[order]
    same = in_order[1:] == in_order[:-1]
    again = np.zeros(len(values), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    return again


def compare_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Which pieces of a document a smaller one has (``known``), and which differ from others (``open``)."""
    rows = [r for b in batches for r in zip(b["anchors"], b["pieces"], b["docs"])]
    if not rows:
        return
    anchor = lengthen(b"".join(r[0] for r in rows))
    shared = occurs_again(anchor)  # few anchors do; only these need their pieces and documents
    anchor = anchor[shared]
    piece, doc = (np.frombuffer(b"".join(r[i] for r in rows), np.int64)[shared] for i in (1, 2))
    del rows
    order = np.lexsort((doc, piece, anchor))
    anchor, piece, doc = anchor[order], piece[order], doc[order]
    new_anchor = np.append(True, anchor[1:] != anchor[:-1])[: len(anchor)]
    new_piece = new_anchor | np.append(True, piece[1:] != piece[:-1])[: len(piece)]
    group = np.cumsum(new_piece) - 1
    known = doc > doc[new_piece][group]
    several = np.bincount(np.cumsum(new_anchor) - 1, new_piece)[np.cumsum(new_anchor) - 1] > 1
    for at in range(0, len(doc), BLOCK):
        part = slice(at, at + BLOCK)
        told = known[part] | several[part]
        yield pd.DataFrame({"doc": doc[part][told], "piece": np.where(known[part], piece[part], ~piece[part])[told]})


def cut_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The text of open pieces, and the byte ranges of known ones, joined where they touch."""
    for batch in batches:
        rows = []
        for doc, text, told in zip(batch["doc"], batch["text"], batch["told"]):
            data = as_bytes(text)
            anchor, starts = anchors(data)
            names, anchor = piece_names(data, starts).view(np.int64), anchor.view(np.int64)
            for i in np.flatnonzero(np.isin(~names, told)):
                rows.append((anchor[i], doc, starts[i], 0, data[starts[i] : starts[i + 1] - 1 + LENGTH]))
            known = np.isin(names, told).astype(np.int8)
            turns = np.diff(known, prepend=0, append=0)
            for first, last in zip(np.flatnonzero(turns > 0), np.flatnonzero(turns < 0)):
                # These are done with. Dealt out by document, those of many copies don't end up in one task.
                rows.append((doc, doc, starts[first], starts[last] - 1 + LENGTH, None))
        yield pd.DataFrame(rows, columns=["anchor", "doc", "start", "end", "piece"])


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Positions of all suffixes in order (Larsson-Sadakane).

    Suffixes are sorted by their first 8 bytes; then those that are still equal by the rank
    of what follows, which doubles the bytes compared each time.
    """
    size, known = len(data), 8
    padded = np.concatenate([data, np.zeros(known, np.uint8)]).tobytes()
    keys = np.ndarray(size, ">u8", padded, 0, (1,)).astype(np.uint64)
    # Zero bytes look like the padding at the end; there the shorter suffix comes first.
    tail = np.minimum(size - np.arange(size), known)
    order = np.lexsort((tail, keys)) if not data.all() else np.argsort(keys)
    rank = np.zeros(size + 1, np.int64)  # one more for the empty suffix, the smallest
    keys, tail = keys[order], tail[order]
    changed = np.append(True, (keys[1:] != keys[:-1]) | (tail[1:] != tail[:-1]))
    del keys, tail
    rank[order] = np.maximum.accumulate(np.where(changed, np.arange(size), 0)) + 1
    slots = np.flatnonzero(~(changed & np.append(changed[1:], True)))
    while len(slots):
        suffixes = order[slots]
        both = rank[suffixes] * (size + 1) + rank[np.minimum(suffixes + known, size)]  # one number sorts faster than two
        by = np.argsort(both)
        suffixes, both = suffixes[by], both[by]
        order[slots] = suffixes
        changed = np.append(True, both[1:] != both[:-1])
        rank[suffixes] = np.maximum.accumulate(np.where(changed, slots, 0)) + 1
        slots = slots[~(changed & np.append(changed[1:], True))]
        known *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """Bytes, up to ``most``, that each suffix shares with the one before it in order (Kasai).

    A suffix shares at least one byte less than the suffix that starts one byte earlier. Many
    chains of ``CHAIN`` positions are followed at once.
    """
    size = len(data)
    before = np.full(size, size)
    before[order[1:]] = order[:-1]
    padded = np.append(data, np.zeros(most + 1, np.uint8))
    shared = np.zeros(size, np.int64)
    chain = np.arange(0, size, CHAIN)
    length = np.zeros(len(chain), np.int64)
    for step in range(min(CHAIN, size)):
        chain = chain[chain + step < size]
        length = np.maximum(length[: len(chain)] - 1, 0)
        here = chain + step
        other = before[here]
        length[other == size] = 0
        room = np.minimum(most, size - np.maximum(here, other))
        growing = np.flatnonzero(length < room)
        while len(growing):
            n = length[growing]
            growing = growing[padded[here[growing] + n] == padded[other[growing] + n]]
            length[growing] += 1
            growing = growing[length[growing] < room[growing]]
        shared[here] = length
    return shared[order]


class Repeats:
    """Finds the repeated strings of one shard after another, sorted by anchor and document."""

    def __init__(self) -> None:
        self.anchor, self.strings, self.docs = None, np.zeros(0, f"S{LENGTH + 1}"), np.zeros(0, np.int64)

    def find(self, shard: pd.DataFrame, continues: bool) -> pd.DataFrame:
        """Byte ranges (doc, start, end) of the shard that occur in a smaller document.

        ``continues``: the last anchor goes on in the next shard.
        """
        code, pieces = pd.factorize(shard["piece"])
        anchor, doc, at = (shard[c].to_numpy(np.int64) for c in ("anchor", "doc", "start"))
        first = np.unique(code, return_index=True)[1]
        known = doc > doc[first][code]  # a whole piece that a smaller document has, too
        length = np.array([len(p) for p in pieces])
        found = [pd.DataFrame({"doc": doc[known], "start": at[known], "end": at[known] + length[code[known]]})]
        last = anchor[-1]
        # Pieces that are alone with their anchor hold nothing that other pieces have.
        _, group, members = np.unique(anchor[first], return_inverse=True, return_counts=True)
        kept = np.flatnonzero((members[group] > 1) | (anchor[first] == self.anchor) | (continues & (anchor[first] == last)))
        if len(kept):
            start, end, piece = self.strings_before(pieces[kept], anchor[first][kept], doc[first][kept], last if continues else None)
            ranges = pd.DataFrame({"code": kept[piece], "start": start, "end": end})
            rows = pd.DataFrame({"code": code[~known], "doc": doc[~known], "at": at[~known]}).merge(ranges, on="code")
            found.append(pd.DataFrame({"doc": rows["doc"], "start": rows["at"] + rows["start"], "end": rows["at"] + rows["end"]}))
        return pd.concat(found)

    def strings_before(self, pieces, anchor, doc, going_on) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ranges of distinct pieces whose strings smaller documents have: start, end, piece."""
        data = np.frombuffer(b"".join(pieces), np.uint8)
        length = np.array([len(p) for p in pieces])
        begin = np.cumsum(length) - length
        piece = np.repeat(np.arange(len(pieces)), length)
        inside = np.arange(len(data)) - begin[piece] <= length[piece] - LENGTH
        order = suffix_array(data)
        equal = common_prefixes(data, order, LENGTH) >= LENGTH
        owner = np.where(inside, doc[piece], np.iinfo(np.int64).max)
        starts = np.flatnonzero(~equal)
        least = np.minimum.reduceat(owner[order], starts)
        earliest = np.empty(len(data), np.int64)
        earliest[order] = np.repeat(least, np.diff(np.append(starts, len(data))))

        for name in {self.anchor, going_on} - {None}:
            own = np.flatnonzero(inside & (anchor[piece] == name))
            strings = np.ones((len(own), LENGTH + 1), np.uint8)  # a last byte of 1: zeros before it count
            strings[:, :LENGTH] = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[own]
            strings = strings.view(f"S{LENGTH + 1}").ravel()
            if name == self.anchor:
                place = np.searchsorted(self.strings, strings)
                there = place < len(self.strings)
                there[there] = self.strings[place[there]] == strings[there]
                earliest[own[there]] = np.minimum(earliest[own[there]], self.docs[place[there]])
            if name == going_on:
                new, index = np.unique(strings, return_index=True)
                docs = earliest[own[index]]
                if name == self.anchor:
                    absent = ~there[index]
                    place = place[index[absent]]
                    new, docs = np.insert(self.strings, place, new[absent]), np.insert(self.docs, place, docs[absent])
                upcoming = new, docs
        self.anchor, (self.strings, self.docs) = going_on, upcoming if going_on is not None else (self.strings[:0], self.docs[:0])

        repeated = np.flatnonzero(inside & (earliest < doc[piece]))
        cut = np.append(True, (np.diff(repeated) != 1) | (np.diff(piece[repeated]) != 0)) if len(repeated) else np.zeros(0, bool)
        opening, closing = repeated[cut], repeated[np.append(cut[1:], True)] if len(repeated) else repeated
        return opening - begin[piece[opening]], closing - begin[piece[opening]] + LENGTH, piece[opening]


def find_repeats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut the sorted pieces of a partition into shards and find what repeats in them."""
    repeats, waiting, held = Repeats(), [], 0
    for batch in batches:
        known = batch["piece"].isna()
        yield batch.loc[known, ["doc", "start", "end"]]
        batch = batch[~known]
        size = batch["piece"].map(len).astype("int64")
        for _, part in batch.groupby(size.cumsum() // (SHARD_BYTES // 4)):
            if held >= SHARD_BYTES:
                continues = waiting[-1]["anchor"].iloc[-1] == part["anchor"].iloc[0]
                yield repeats.find(pd.concat(waiting, ignore_index=True), continues)
                waiting, held = [], 0
            waiting.append(part)
            held += int(size[part.index].sum())
    if waiting:
        yield repeats.find(pd.concat(waiting, ignore_index=True), False)


def remove_repeated_text(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut out every byte that belongs to a 50-byte string which a smaller document also has.

    Texts are compared as UTF-8 bytes, as they are in the input: what is cut from one document
    still counts against others. Returns ``key``, ``n_bytes`` (long), ``kept`` (binary, the
    bytes that stay) and ``spans`` (array of start and end: the longest cut runs, in order).
    A null text is an empty one. Rows with equal keys don't cut each other. ``key`` is a whole
    number; a row without one neither cuts nor is cut.
    """
    spark = documents.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Both joins need the texts dealt out by key. Without nulls they read the same exchange.
    texts = documents.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("doc"), F.col(text).alias("text"))
    named = documents.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    told = (
        named.mapInPandas(gather_anchors(parts), "part int, anchors binary, pieces binary, docs binary")
        .repartition(parts, "part")
        .mapInPandas(compare_pieces, "doc long, piece long")
        .groupBy("doc")
        .agg(F.collect_list("piece").alias("told"))
    )
    pieces = texts.join(told, "doc").mapInPandas(cut_pieces, "anchor long, doc long, start long, end long, piece binary")
    spans = (
        pieces.repartition("anchor")
        .sortWithinPartitions("anchor", "doc", "start")
        .mapInPandas(find_repeats, "doc long, start long, end long")
        .groupBy("doc")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("found"))
    )

    @F.pandas_udf("n_bytes long, kept binary, spans array<struct<start: long, end: long>>")
    def cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = []
        for t, start, end in zip(texts, starts, ends):
            data, kept, runs, upto = as_bytes(t), [], [], 0
            for s, e in zip(start if start is not None else (), end if end is not None else ()):
                if runs and s <= runs[-1]["end"]:
                    runs[-1]["end"] = max(runs[-1]["end"], int(e))
                else:
                    runs.append({"start": int(s), "end": int(e)})
            for r in runs:
                kept.append(data[upto : r["start"]])
                upto = r["end"]
            rows.append((len(data), b"".join([*kept, data[upto:]]), runs))
        return pd.DataFrame(rows, columns=["n_bytes", "kept", "spans"])

    return (
        texts.join(spans, "doc", "left")
        .select(F.nullif("doc", F.lit(NO_KEY)).alias(key), cut("text", "found.start", "found.end").alias("cut"))
        .select(key, "cut.*")
    )
