"""Passages that repeat, exactly or nearly, in several documents."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.llm.tables import stored

#: Shortest passage, words per shingle and least share of common shingles.
MIN_WORDS, SHINGLE_WORDS, SIMILARITY = 50, 5, 0.8
#: Independent orders of the shingles. A passage at the least similarity shares
#: its least shingle in each with probability 0.8, and is missed by all with 0.2^5.
HASHES = 5

_ODD = np.uint64(0x9E3779B97F4A7C15)
_SHIFT, _HALF = np.uint64(31), np.uint64(32)
_NONE = np.uint64(2**64 - 1)
_INVERSE = np.uint64(pow(int(_ODD), -1, 2**64))
#: The constants of XXH64, and which bytes part words.
_PRIMES = np.array(
    [0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5], np.uint64
)
_SPACES = np.isin(np.arange(256), list(b" \t\n\v\f\r"))

#: Bytes of short texts that a task looks at together.
JOINED_BYTES = 1 << 18

#: Windows that a task gathers before it hands them over.
CHUNK_WINDOWS = 1 << 18

#: Shingles of wanted parts that a task gathers before it hands them over.
CUT_SHINGLES = 1 << 20

#: Shingles of the shortest passage, and how many of them a near copy has at least.
WIDTH = MIN_WORDS - SHINGLE_WORDS + 1
COMMON = -int(-2 * WIDTH * SIMILARITY // (1 + SIMILARITY))

#: Variants of the words around one shingle that a task compares with as many others.
BLOCK_VARIANTS = 4096

#: Variants that a task gathers before it compares them, whole groups at a time.
GATHERED_VARIANTS = 1 << 14

#: ``same`` stands for the words around the least shingle, ``at`` is its position
#: and ``reach`` how far the window extends before (high half) and after it.
_WINDOWS = "key long, same long, doc long, at long, reach long"
_VARIANTS = "cell long, doc long, at long, reach long, words binary"
_LINKS = "doc long, at long, reach long, other_doc long, other_at long, other_reach long"
_CUTS = "a long, b long, part long, doc long, first int, shingles array<int>"


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> _SHIFT)) * _ODD
    values ^= values >> _SHIFT
    return values * _ODD


#: A 64-bit hash for every 16-bit one.
_WORD_CODES = _mixed(np.arange(1 << 16, dtype=np.uint64) + _ODD)


def _xxh64(codes: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """XXH64 of many words at once: ``size`` bytes from ``first`` on.

    Words of 32 bytes or more are hashed one by one. ``codes`` goes on for at
    least 8 bytes after the last word.
    """
    p1, p2, p3, p4, p5 = _PRIMES
    eight, four = (np.ndarray(len(codes) - 7, f"<u{n}", codes, strides=(1,)) for n in (8, 4))

    def turned(x: np.ndarray, bits: int) -> np.ndarray:
        return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))

    out, at, left = size.astype(np.uint64) + p5, first.copy(), np.where(size < 32, size, 0)
    while len(rows := np.flatnonzero(left >= 8)):
        out[rows] = turned(out[rows] ^ (turned(eight[at[rows]] * p2, 31) * p1), 27) * p1 + p4
        at[rows] += 8
        left[rows] -= 8
    rows = np.flatnonzero(left >= 4)
    out[rows] = turned(out[rows] ^ (four[at[rows]].astype(np.uint64) * p1), 23) * p2 + p3
    at[rows] += 4
    left[rows] -= 4
    while len(rows := np.flatnonzero(left)):
        out[rows] = turned(out[rows] ^ (codes[at[rows]].astype(np.uint64) * p5), 11) * p1
        at[rows] += 1
        left[rows] -= 1
    out = (out ^ (out >> np.uint64(33))) * p2
    out = (out ^ (out >> np.uint64(29))) * p3
    out ^= out >> _HALF
    for i in np.flatnonzero(size >= 32).tolist():
        out[i] = xxhash.xxh64_intdigest(codes[first[i] : first[i] + size[i]])
    return out


def word_hashes(texts: pa.Array) -> list[np.ndarray]:
    """A hash for each word of every text, without ASCII case."""
    parts = [text or b"" for text in texts.cast(pa.binary()).to_pylist()]
    codes = np.frombuffer(b" ".join([b"", *parts, bytes(8)]).lower(), np.uint8)
    space = _SPACES[codes[:-8]]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    first, end = edges[::2], edges[1::2]
    hashes = _xxh64(codes, first, end - first)
    ends = np.searchsorted(first, np.cumsum([len(p) + 1 for p in parts])).tolist()
    return [hashes[i:j] for i, j in zip([0, *ends], ends)]


def shingled(words: np.ndarray) -> np.ndarray:
    """A hash for each run of ``SHINGLE_WORDS`` entries in the last dimension."""
    n = max(words.shape[-1] - SHINGLE_WORDS + 1, 0)
    out = words[..., :n].copy()
    for i in range(1, SHINGLE_WORDS if n else 0):
        out = _mixed(out) + words[..., i : i + n]
    return out


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def compact_windows(order: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group all runs of at least ``width`` entries by their least entry.

    Returns its position and how far its runs reach before and after it: the
    node of the Cartesian tree over ``order`` and the span of its subtree, for
    all nodes whose span is wide enough. The nearest smaller entry around
    such a node is such a node itself, so the tree is built of these alone.
    Of equal entries the first in a run is its least; entries equal to
    2^64 - 1 never are.
    """
    if len(order) < width:
        empty = np.empty(0, np.int64)
        return empty, empty, empty
    least = _sliding(np.minimum, order, width)
    edge = np.zeros(width - 1, np.uint64)
    best = _sliding(np.maximum, np.concatenate([edge, least, edge]), width)
    at = np.flatnonzero((best == order) & (order != _NONE))
    values, places = order[at].tolist(), at.tolist()
    first, end = [0] * len(at), [len(order)] * len(at)
    stack: list[int] = []
    for i, value in enumerate(values):
        while stack and values[stack[-1]] > value:
            end[stack.pop()] = places[i]
        if stack:
            first[i] = places[stack[-1]] + 1
        stack.append(i)
    before, after = at - np.array(first, np.int64), np.array(end, np.int64) - 1 - at
    wide = before + after + 1 >= width
    return at[wide], before[wide], after[wide]


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def _text_windows(docs: Sequence[int], texts: Sequence[np.ndarray]) -> tuple[np.ndarray, ...]:
    """The columns of ``_WINDOWS`` for texts given as word hashes.

    The texts stand one after the other. The shingles across two of them get
    the least place in every order, so no window reaches from one into another.
    A shingle that repeats the one before it, as in one word over and over,
    anchors no window.
    """
    size = np.array([len(t) for t in texts])
    start = np.cumsum(size) - size
    shingles = shingled(np.concatenate([*texts, np.zeros(SHINGLE_WORDS - 1, np.uint64)]))
    across = ((start + size)[:, None] - np.arange(1, SHINGLE_WORDS)).ravel()
    repeats = np.concatenate([[False], shingles[1:] == shingles[:-1]])
    repeats[start] = False
    powers, inverses = (np.full(len(shingles), x).cumprod(dtype=np.uint64) for x in (_ODD, _INVERSE))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mixed(shingles) * powers, dtype=np.uint64)])
    text = np.repeat(np.arange(len(texts)), size)
    doc = np.array(docs, np.int64)
    parts = []
    for k in range(HASHES):
        order = _mixed(shingles + np.uint64(k))
        order[repeats] = _NONE
        order[across] = 0
        at, before, after = compact_windows(order, WIDTH)
        inside = order[at] != 0
        at, before, after = at[inside], before[inside], after[inside]
        near, far = np.minimum(before, WIDTH - 1), np.minimum(after, WIDTH - 1)
        around = (total[at + far + 1] - total[at - near]) * inverses[at - near]
        same = _mixed(around + (near * WIDTH + far).astype(np.uint64))
        parts.append((order[at], same, doc[text[at]], at - start[text[at]], (before << 32) + after))
    return tuple(np.concatenate(p) for p in zip(*parts, strict=True))


def _split_groups(windows: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Join the windows of many texts so that no key gathers very many equal rows.

    Windows of several documents with equal key and words get a key of their
    own within this chunk, and only the first of them also keeps the common
    key. A passage copied with its surroundings into a third of all documents
    is thus one row per chunk for the others to meet.
    """
    columns = [np.concatenate(c) for c in zip(*windows, strict=True)]
    key, same, doc = columns[:3]
    both = _mixed(key + _mixed(same))
    _, first, group = np.unique(both, return_index=True, return_inverse=True)
    several = np.zeros(len(first), bool)
    several[group[doc != doc[first[group]]]] = True
    own = _mixed(both + _mixed(doc[:1].view(np.uint64)))
    rows = np.concatenate([np.arange(len(key)), first[several]])
    columns = [c[rows] for c in columns]
    columns[0] = np.concatenate([np.where(several[group], own, key), key[first[several]]])
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns], _names(_WINDOWS))


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Some rows at a time, with the word hashes of their texts (column 1)."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.diff(np.cumsum(size, dtype=np.int64) // JOINED_BYTES, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)], strict=True):
            part = batch.slice(start, end - start)
            yield part, word_hashes(part.column(1))


def _all_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    gathered, n = [], 0
    for part, texts in _joined(batches):
        long = [(doc, t) for doc, t in zip(part.column(0).to_pylist(), texts, strict=True) if len(t) >= MIN_WORDS]
        if long:
            gathered.append(_text_windows(*zip(*long, strict=True)))
            n += len(gathered[-1][0])
        if n >= CHUNK_WINDOWS:
            yield _split_groups(gathered)
            gathered, n = [], 0
    if n:
        yield _split_groups(gathered)


def _longest_run(common: np.ndarray, share: float) -> tuple[int, int]:
    """First and last place of the longest run with at least that share set."""
    total = np.concatenate([[0.0], np.cumsum(common - share)]) + 1e-9 * np.arange(len(common) + 1)
    start = np.searchsorted(-np.minimum.accumulate(total), -total, side="left")
    end = int(np.argmax(np.arange(len(total)) - start))
    inside = np.flatnonzero(common[start[end] : end]) + start[end]
    return (int(inside[0]), int(inside[-1])) if len(inside) else (0, -1)


def _most_common(common: np.ndarray) -> np.ndarray:
    """The most entries set in a run of ``WIDTH``, for each row."""
    total = np.zeros((len(common), common.shape[1] + 1), np.int16)
    np.cumsum(common, axis=1, out=total[:, 1:])
    return (total[:, WIDTH:] - total[:, :-WIDTH]).max(axis=1)


def _shared(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The most entries in a run of ``WIDTH`` that the same row of ``other`` holds."""
    return _most_common((one[:, :, None] == other[:, None, :]).any(axis=2) & (one > 0))


def linked_variants(cell: np.ndarray, doc: np.ndarray, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Link rows of one cell that hold near copies of a passage.

    ``shingles`` has one row each, 0 where there is none. Every two rows of
    different documents are compared unless links connect them already, so
    the links connect all near copies and number fewer than the rows. Rows
    whose shingles are most frequent go first: an original meets all its
    copies at once, however they differ from each other.
    """
    _, cell = np.unique(cell, return_inverse=True)
    tagged = np.where(shingles != 0, _mixed(shingles + _mixed(cell.astype(np.uint64) + _ODD)[:, None]), 0)
    # Most shingles are alone in their bin and need no sorting to be told apart.
    bins = (tagged >> np.uint64(42)).astype(np.int64)
    several = (np.bincount(bins.ravel())[bins] > 1) & (shingles != 0)
    single = ~several & (shingles != 0)
    _, found, count = np.unique(tagged[several], return_inverse=True, return_counts=True)
    ids = np.zeros(shingles.shape, np.int32)
    ids[several] = found + 1
    ids[single] = np.arange(single.sum()) + len(count) + 1
    count = np.concatenate([[0], count, np.ones(single.sum(), np.int64)])
    held = np.where(ids > 0, count[ids], 0)
    rows = np.flatnonzero((held > 1).sum(axis=1) >= COMMON - SHINGLE_WORDS)
    rows = rows[np.lexsort((-held[rows].sum(axis=1), cell[rows]))]
    label, flags = np.arange(len(cell)), np.zeros(len(count), bool)
    ones, others = [], []
    while len(rows):
        starts = np.flatnonzero(np.diff(cell[rows], prepend=-1))
        hubs = rows[starts]
        hub = np.repeat(hubs, np.diff(starts, append=len(rows)))
        open_ = (label[rows] != label[hub]) & (doc[rows] != doc[hub])
        a, b = hub[open_], rows[open_]
        flags[ids[hubs]] = True
        flags[0] = False
        common = flags[ids[b]]
        flags[ids[hubs]] = False
        maybe = np.flatnonzero(common.view(np.uint8).sum(axis=1, dtype=np.uint8) >= COMMON - SHINGLE_WORDS)
        near = _most_common(common[maybe])
        maybe, near = maybe[near >= COMMON - SHINGLE_WORDS], near[near >= COMMON - SHINGLE_WORDS]
        a, b = a[maybe], b[maybe]
        if len(a):
            back = np.concatenate([_shared(ids[a[i : i + 128]], ids[b[i : i + 128]]) for i in range(0, len(a), 128)])
            alike = np.minimum(near, back) >= COMMON
            for i in np.flatnonzero(~alike & (np.maximum(near, back) >= COMMON)):
                alike[i] = bool(alike_passages(*(ids[r][ids[r] > 0] for r in (a[i], b[i])), only_one=True))
            a, b = a[alike], b[alike]
            ones.append(a)
            others.append(b)
            merged = np.arange(len(label))
            merged[label[b]] = label[a]
            label = merged[label]
        rows = np.delete(rows, starts)
        # A cell whose rows are all connected needs no more comparisons.
        if len(rows):
            starts = np.flatnonzero(np.diff(cell[rows], prepend=-1))
            apart = np.minimum.reduceat(label[rows], starts) != np.maximum.reduceat(label[rows], starts)
            rows = rows[np.repeat(apart, np.diff(starts, append=len(rows)))]
    empty = np.empty(0, np.int64)
    return np.concatenate([empty, *ones]), np.concatenate([empty, *others])


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the variants of each cell; the rows come sorted by cell."""

    def links(table: pa.Table) -> pa.RecordBatch:
        cell, doc, at, reach = (table.column(i).to_numpy() for i in range(4))
        texts = table.column(4).to_pylist()
        size = np.fromiter(map(len, texts), np.int64, len(texts)) // 2
        words = np.zeros((len(texts), 2 * WIDTH - 2 + SHINGLE_WORDS), np.uint16)
        words[np.arange(words.shape[1]) < size[:, None]] = np.frombuffer(b"".join(texts), np.uint16)
        shingles = shingled(_WORD_CODES[words])
        shingles[np.arange(shingles.shape[1]) > (size - SHINGLE_WORDS)[:, None]] = 0
        a, b = linked_variants(cell, doc, shingles)
        return pa.RecordBatch.from_arrays([pa.array(c[i]) for i in (a, b) for c in (doc, at, reach)], _names(_LINKS))

    kept: list[pa.RecordBatch] = []
    n = 0
    for batch in batches:
        kept.append(batch)
        n += len(batch)
        if n >= GATHERED_VARIANTS:
            table = pa.Table.from_batches(kept)
            cells = table.column(0).to_numpy()
            whole = int(np.searchsorted(cells != cells[-1], False)) if cells[0] == cells[-1] else int(np.flatnonzero(cells != cells[-1])[-1]) + 1
            if whole:
                yield links(table.slice(0, whole))
            kept = table.slice(whole).to_batches()
            n = len(table) - whole
    if n:
        yield links(pa.Table.from_batches(kept))


def alike_passages(
    one: np.ndarray, other: np.ndarray, only_one: bool = False
) -> list[tuple[int, int, int, int, float]]:
    """All disjoint near-duplicate passages of two shingle sequences, or any one.

    First and last shingle in each, and the share of common ones. The longest
    run comes first, then what lies left and right of it. A run that is too
    different as a whole is split where the opposite positions jump most;
    last come short passages that lie across such a place.
    """
    common = np.isin(one, other)
    if common.sum() < COMMON:
        return []
    places = np.sort((other.astype(np.int64) << 32) + np.arange(len(other)))

    def measured(first: int, last: int) -> tuple[int, int, float, np.ndarray, np.ndarray]:
        at = np.flatnonzero(common[first : last + 1]) + first
        opposite = _opposite(one, at, places)
        shift = opposite - at
        # A passage this similar moves by a quarter of its length at most.
        near = opposite[np.abs(shift - np.sort(shift)[len(shift) // 2]) <= (last - first + 1) / 4]
        low, high = int(near.min()), int(near.max())
        own, theirs = np.unique(one[first : last + 1]), np.unique(other[low : high + 1])
        both = len(np.intersect1d(own, theirs, assume_unique=True))
        alike = both / (len(own) + len(theirs) - both)
        return low, high, alike if high - low + 1 >= COMMON else 0.0, at, opposite

    found, parts = [], [(0, len(one))]
    while parts:
        start, end = parts.pop()
        if end - start < WIDTH:
            continue
        first, last = _longest_run(common[start:end], 2 * SIMILARITY / (1 + SIMILARITY))
        if last - first + 1 < WIDTH:
            continue
        first, last = first + start, last + start
        low, high, alike, at, opposite = measured(first, last)
        if alike >= SIMILARITY:
            found.append((first, last, low, high, alike))
            if only_one:
                return found
            parts += [(start, first), (last + 1, end)]
        else:
            jump = np.abs(np.diff(opposite) - np.diff(at))
            cut = int(np.argmax(jump if jump.any() else np.diff(at))) + 1
            parts += [(start, int(at[cut - 1]) + 1), (int(at[cut]), end)]
    free = common.astype(np.int64)
    for first, last, *_ in found:
        free[first : last + 1] = -len(one)
    total = np.concatenate([[0], np.cumsum(free)])
    after = 0
    for first in np.flatnonzero(total[WIDTH:] - total[:-WIDTH] >= COMMON).tolist():
        if first < after:
            continue
        last, best = first + WIDTH - 1, None
        while last < len(one) and free[last] >= 0 and (m := measured(first, last))[2] >= SIMILARITY:
            best = (first, last, *m[:3])
            if only_one:
                return [best]
            last += 1
        if best:
            found.append(best)
            after = best[1] + 1
    return sorted(found)


def _opposite(one: np.ndarray, at: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Where the shingles at ``at`` stand in the other text.

    Of several places, the one that lies nearest to the opposite of the others.
    """
    value = one[at].astype(np.int64) << 32
    left = np.searchsorted(places, value)
    single = np.searchsorted(places, value + (1 << 32)) - left == 1
    shift = (places[left] & 0xFFFFFFFF) - at
    if single.all():
        return shift + at
    wanted = np.maximum(at + int(np.median(shift[single]) if single.any() else shift[0]), 0)
    after = np.searchsorted(places, value + wanted)
    near = np.stack([places[np.maximum(after - 1, 0)], places[np.minimum(after, len(places) - 1)]])
    off = np.where(near >> 32 == value >> 32, np.abs((near & 0xFFFFFFFF) - wanted), 1 << 40)
    return np.where(off[0] <= off[1], near[0], near[1]) & 0xFFFFFFFF


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Find passages of at least 50 words that other documents repeat.

    docs: any columns, among them ``doc_id`` and ``text``. Returns pairs:
    ``doc_id, first_word, last_word``, the same of the other document with
    the prefix ``other_``, and ``similarity``, the share of common five-word
    shingles, at least 0.8. Words count from 0.

    Documents that share a passage are not linked each with each: the pairs
    connect them all, and their number grows with the documents. Rows without
    a ``doc_id`` or with fewer words are in no pair; rows that share a
    ``doc_id`` are one document, of which one text is read.

    Runs of words are grouped into compact windows, each with the least
    shingle of all runs in it. Windows with one such shingle and equal words
    around it are linked in a chain, and one of them stands for all. These
    are compared with all others of that shingle, in blocks if there are many.
    """
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc"), "text")
    windows = texts.mapInArrow(_all_windows, _WINDOWS).repartition("key")
    equal = Window.partitionBy("key", "same")
    row = F.struct("doc", "at", "reach")
    lower = F.max(row).over(equal.orderBy("doc").rangeBetween(Window.unboundedPreceding, -1))
    group = Window.partitionBy("key")
    met = stored(
        windows.withColumns({"lower": lower, "top": F.max(row).over(equal)})
        .withColumns({f"{f}_{c}": getattr(F, f)(c).over(group) for f in ("min", "max") for c in ("same", "doc")})
        .select(
            "key", "doc", "at", "reach",
            F.coalesce("lower", F.when(F.expr("top.doc <> doc"), F.col("top"))).alias("other"),
            F.expr("lower IS NULL AND min_same <> max_same AND min_doc <> max_doc").alias("open"),
        )
        .where("open OR other IS NOT NULL"),
        "passages",
    )
    near = (
        met.where("other IS NOT NULL")
        .selectExpr("doc", "at", "reach", "other.doc AS other_doc", "other.at AS other_at", "other.reach AS other_reach")
        .union(_near_links(texts, met.where("open").select("key", "doc", "at", "reach")))
        .select(_side("doc", "at", "reach").alias("one"), _side("other_doc", "other_at", "other_reach").alias("two"))
        .select(
            F.least("one", "two").alias("a"),
            F.greatest("one", "two").alias("b"),
            F.least("one.before", "two.before").alias("before"),
            F.least("one.after", "two.after").alias("after"),
        )
        .selectExpr(
            "a.doc AS a", "b.doc AS b", "a.at - before AS first", "a.at + after AS last",
            "b.at - before AS other_first", "b.at + after AS other_last", "b.at - a.at AS shift",
        )
        .distinct()
    )
    # Overlapping matches of two documents are one part, compared as a whole,
    # unless they lie opposite to different places.
    shifts = Window.partitionBy("a", "b").orderBy("shift")
    order = Window.partitionBy("a", "b", "lane").orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("first") > reached, F.lit(True)).cast("long")
    pairs = stored(
        near.withColumn("jumps", (F.col("shift") - F.lag("shift").over(shifts) >= MIN_WORDS).cast("long"))
        .withColumn("lane", F.coalesce(F.sum("jumps").over(shifts), F.lit(0)))
        .withColumn("starts", starts)
        .withColumn("run", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("a", "b", "lane", "run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.min("other_first").alias("other_first"), F.max("other_last").alias("other_last"))
        .withColumn("part", F.expr("shiftleft(lane, 32) + run"))
        .drop("lane", "run"),
        "passages",
    )
    wanted = (
        pairs.select(F.col("a").alias("owner"), F.struct("a", "b", "part", "first", "last").alias("cut"))
        .union(pairs.select("b", F.struct("a", "b", "part", "other_first", "other_last")))
        .groupBy("owner")
        .agg(F.collect_list("cut").alias("cuts"))
    )
    sides = texts.join(wanted, F.col("doc") == F.col("owner")).select("doc", "text", "cuts")
    cut = F.struct("first", "shingles")
    sides = (
        sides.mapInArrow(_cut, _CUTS)
        .groupBy("a", "b", "part")
        .agg(F.max(F.when(F.expr("doc = a"), cut)).alias("x"), F.max(F.when(F.expr("doc = b"), cut)).alias("y"))
    )

    @F.pandas_udf("array<struct<first: int, last: int, other_first: int, other_last: int, similarity: double>>")
    def compared(one: pd.Series, other: pd.Series) -> pd.Series:
        names = ("first", "last", "other_first", "other_last", "similarity")
        return pd.Series([[dict(zip(names, m, strict=True)) for m in alike_passages(x, y)] for x, y in zip(one, other, strict=True)])

    found = sides.select(
        "a", "b", F.col("x.first").alias("af"), F.col("y.first").alias("bf"), F.explode(compared("x.shingles", "y.shingles")).alias("m")
    )
    tail = SHINGLE_WORDS - 1
    # Neighbouring parts overlap, so one may hold a piece of what another has whole.
    aligned = Window.partitionBy("doc_id", "other_doc_id", F.expr("other_first_word - first_word"))
    earlier = aligned.orderBy("first_word", F.desc("last_word")).rowsBetween(Window.unboundedPreceding, -1)
    return (
        found.select(
            F.col("a").alias("doc_id"),
            F.expr("af + m.first").alias("first_word"),
            F.expr(f"af + m.last + {tail}").alias("last_word"),
            F.col("b").alias("other_doc_id"),
            F.expr("bf + m.other_first").alias("other_first_word"),
            F.expr(f"bf + m.other_last + {tail}").alias("other_last_word"),
            F.col("m.similarity").alias("similarity"),
        )
        .withColumn("piece", F.col("last_word") <= F.max("last_word").over(earlier))
        .where("piece IS NULL OR NOT piece")
        .drop("piece")
    )


def _side(doc: str, at: str, reach: str) -> Column:
    return F.expr(
        f"struct({doc} AS doc, {at} AS at, shiftright({reach}, 32) AS before, {reach} & 4294967295 AS after)"
    )


def _near_links(texts: DataFrame, variants: DataFrame) -> DataFrame:
    """Links between windows whose words around a common shingle are near copies.

    The variants of a frequent shingle are dealt into blocks, and every two
    blocks meet in a cell of their own.
    """
    blocks = variants.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / BLOCK_VARIANTS).alias("blocks"))
    block = F.pmod(F.xxhash64("doc", "at"), "blocks")
    cells = F.expr(
        "transform(filter(sequence(0L, blocks - 1), x -> blocks = 1 OR x <> block),"
        " x -> xxhash64(key, least(x, block), greatest(x, block)))"
    )
    wanted = (
        variants.join(blocks, "key")
        .withColumn("block", block)
        .select("doc", F.struct("at", "reach", cells.alias("cells")).alias("spot"))
        .groupBy(F.col("doc").alias("owner"))
        .agg(F.collect_list("spot").alias("spots"))
    )
    return (
        texts.join(wanted, F.col("doc") == F.col("owner"))
        .select("doc", "text", "spots")
        .mapInArrow(_variants, _VARIANTS)
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(_linked, _LINKS)
    )


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words around each wanted spot, as 16-bit hashes, once for each cell."""
    for part, hashes in _joined(batches):
        texts = [(t >> np.uint64(48)).astype(np.uint16) for t in hashes]
        size = np.array([len(t) for t in texts])
        spots, per_text = part.column(2).flatten(), part.column(2).value_lengths().to_numpy()
        cells, per_spot = spots.field(2).flatten(), spots.field(2).value_lengths().to_numpy()
        doc, start = (np.repeat(c, per_text) for c in (part.column(0).to_numpy(), np.cumsum(size) - size))
        at, reach = spots.field(0).to_numpy(), spots.field(1).to_numpy()
        before, after = (np.minimum(r, WIDTH - 1) for r in (reach >> 32, reach & 0xFFFFFFFF))
        first, length = start + at - before, before + after + SHINGLE_WORDS
        doc, at, reach, first, length = (np.repeat(c, per_spot) for c in (doc, at, reach, first, length))
        ends = np.cumsum(length)
        around = np.concatenate(texts)[np.repeat(first - ends + length, length) + np.arange(length.sum())]
        offsets = np.concatenate([[0], 2 * ends]).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(around)])
        yield pa.RecordBatch.from_arrays([cells, *map(pa.array, (doc, at, reach)), words], _names(_VARIANTS))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The wanted parts of each text, as 32-bit shingle hashes."""

    def handed(rows: list[tuple], parts: list[np.ndarray]) -> pa.RecordBatch:
        ends = np.cumsum([0, *map(len, parts)], dtype=np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts)))
        a, b, part, doc, first = (pa.array(c, pa.int64()) for c in zip(*rows, strict=True))
        return pa.RecordBatch.from_arrays([a, b, part, doc, first.cast(pa.int32()), lists], _names(_CUTS))

    rows, parts, n = [], [], 0
    for joined, texts in _joined(batches):
        for doc, text, cuts in zip(joined.column(0).to_pylist(), texts, joined.column(2).to_pylist(), strict=True):
            shingles = (shingled(text) >> _HALF).astype(np.uint32).view(np.int32)
            for c in cuts:
                first = max(c["first"] - MIN_WORDS, 0)
                rows.append((c["a"], c["b"], c["part"], doc, first))
                parts.append(shingles[first : c["last"] + MIN_WORDS + 1])
                n += len(parts[-1])
            if n >= CUT_SHINGLES:
                yield handed(rows, parts)
                rows, parts, n = [], [], 0
    if rows:
        yield handed(rows, parts)
