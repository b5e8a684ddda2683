"""Removal of long byte strings that occur earlier in a corpus, found with suffix arrays.

Every 100-byte window of a text is assigned to the 60-byte run in it with the least hash, its anchor, so equal
windows have equal anchors at equal places.  Windows of one anchor are neighbours and form a fragment.
Anchors that occur once need no more work, and of equal fragments all but the first are repeats.  Where an
anchor stands in different fragments, their texts go into a suffix array, and windows that are neighbours in
it and equal are repeats of the earliest one.  Only these fragments are sorted, each with its anchor as a
single symbol.  An anchor with more fragments than one suffix array holds is crowded: tasks compare what they
have of it in parts, and the windows still new are then dealt by a hash of their own, so that equal ones meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from hirescope.llm import bytetext
from hirescope.llm.suffixes import suffix_array
from hirescope.llm.wordtable import spread
from hirescope.session import materialize

WINDOW, ANCHOR = 100, 60
# Text bytes whose fragments a task holds at a time, and symbols per suffix array.
RANGE_BYTES, ARRAY_SYMBOLS = 8 << 20, 6_000
# Fragments of crowded anchors that a task compares at a time, and bytes of a window beside its anchor.
CROWD, BESIDE = 20_000, WINDOW - ANCHOR
FRAGMENT = np.dtype([("gram", "<u8"), ("content", "<u8"), ("doc_id", "<i8"), ("row_id", "<i8"), ("start", "<i4"), ("windows", "<i2"), ("ahead", "<i2")])
SPANS = "row_id long, start int, windows int, ahead int, gram long, crowded boolean"
AROUND = "key long, gram long, place long, row_id long, start int, windows int, ahead int, around binary"
COLUMNS = [c.split()[0] for c in AROUND.split(", ")]


def window_fragments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fragments of all windows of some texts, and the row of each; ``ahead`` is what precedes the anchor."""
    if len(data) < WINDOW:
        return np.empty(0, FRAGMENT), np.empty(0, np.int64)
    prefix = bytetext.hash_prefix(data)
    grams = bytetext.slide_hash(prefix, ANCHOR)
    low = np.uint64(0xFFFFFFFF)
    least = grams & ~low | np.arange(len(grams), dtype=np.uint64)
    span, width = 1, WINDOW - ANCHOR + 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    anchor = (least & low).astype(np.int64)
    whole = np.zeros(len(anchor) + 1, bool)
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        whole[a:max(a, b - WINDOW + 1)] = True
    whole[-1] = False
    changes = np.r_[True, anchor[1:] != anchor[:-1], True]
    # The last window of a text and the first of the next one are never neighbours, as texts end between them.
    first = np.flatnonzero(whole[:-1] & (changes[:-1] | ~np.r_[False, whole[:-2]]))
    last = np.flatnonzero(whole[:-1] & (changes[1:] | ~whole[1:]))
    out = np.zeros(len(first), FRAGMENT)
    at = anchor[first]
    row = np.searchsorted(offsets, first, "right") - 1
    out["gram"], out["ahead"], out["windows"], out["start"] = grams[at], at - first, last - first + 1, first - offsets[row]
    out["content"] = bytetext.run_hash(prefix, first, last + WINDOW) + out["ahead"].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return out, row


def first_fragments(found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fragments in order of anchor and place; which are the first of their kind, and which are later ones.

    A fragment that stands twice at the same place, from a repeated row, is neither.
    """
    found = found[np.lexsort((found["start"], found["row_id"], found["doc_id"]))]
    key = bytetext.mix(found["gram"] * np.uint64(3) + found["content"])
    order = np.argsort(key, kind="stable")
    new = np.r_[True, key[order][1:] != key[order][:-1]] if len(found) else np.empty(0, bool)
    head = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))] if len(found) else order
    first = np.zeros(len(found), bool)
    first[order[new]] = True
    later = np.zeros(len(found), bool)
    later[order] = (found["row_id"][order] != found["row_id"][head]) | (found["start"][order] != found["start"][head])
    return found, first, later


def _spans(found: np.ndarray, gram: np.ndarray | None = None, crowded: np.ndarray | None = None) -> pa.RecordBatch:
    """Rows of ``SPANS``; without ``gram``, windows that are repeats for certain."""
    grams = pa.nulls(len(found), pa.int64()) if gram is None else pa.array(gram.view(np.int64))
    crowds = pa.nulls(len(found), pa.bool_()) if crowded is None else pa.array(crowded)
    return pa.RecordBatch.from_arrays(
        [pa.array(found["row_id"]), pa.array(found["start"]), pa.array(found["windows"].astype(np.int32)),
         pa.array(found["ahead"].astype(np.int32)), grams, crowds], ["row_id", "start", "windows", "ahead", "gram", "crowded"])


def _collect_fragments(docs: DataFrame, ranges: int) -> DataFrame:
    """Fragments of all documents, packed by range of their anchors' hashes.

    Of equal fragments in a few MB of text only the first is compared further; later ones are repeats already.
    """

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_id, row_id = _order_of(batch.column("doc_id")), batch.column("row_id").to_numpy()
            data, offsets = bytetext.text_bytes(batch.column("text"))
            for first_row, last_row in bytetext.blocks(offsets, RANGE_BYTES):
                yield from pack(data, offsets[first_row:last_row + 1], doc_id[first_row:last_row], row_id[first_row:last_row])

    def pack(data: np.ndarray, offsets: np.ndarray, doc_id: np.ndarray, row_id: np.ndarray) -> Iterator[pa.RecordBatch]:
        parts = []
        for a, b in bytetext.blocks(offsets):
            part, row = window_fragments(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
            part["doc_id"], part["row_id"] = doc_id[a:b][row], row_id[a:b][row]
            parts.append(part)
        found, first, later = first_fragments(np.concatenate(parts))
        for some, settled in ((found[first], False), (found[later], True)):
            # Anchors have low hashes, so these are scrambled once more to fill all ranges alike.
            part = (bytetext.mix(some["gram"]) >> np.uint64(32)).astype(np.int64) * ranges >> 32
            some, part = some[np.argsort(part, kind="stable")], np.sort(part)
            cut = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]) if len(part) else part
            packed = [b"".join(some[a:b][c].tobytes() for c in FRAGMENT.names) for a, b in zip(cut, np.r_[cut[1:], len(part)])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part[cut]), pa.array(np.full(len(cut), settled)), pa.array(packed, pa.binary())], ["range", "settled", "fragments"])

    return docs.select("doc_id", "row_id", "text").mapInArrow(collect, "range long, settled boolean, fragments binary")


def _unpack(packed: bytes) -> np.ndarray:
    n, at = len(packed) // FRAGMENT.itemsize, 0
    out = np.empty(n, FRAGMENT)
    for name in FRAGMENT.names:
        out[name] = np.frombuffer(packed, FRAGMENT[name], n, at)
        at += n * FRAGMENT[name].itemsize
    return out


def _settle_range(table: pa.Table) -> pa.Table:
    """Repeats among the fragments of one range, and with their ``gram`` those that a suffix array must settle."""
    parts: dict[bool, list[np.ndarray]] = {False: [], True: []}
    for settled, packed in zip(table["settled"].to_pylist(), table["fragments"]):
        parts[settled].append(_unpack(packed.as_py()))
    repeated = [_spans(p) for p in parts[True]]
    if not parts[False]:
        return pa.Table.from_batches(repeated)
    found, first, later = first_fragments(np.concatenate(parts[False]))
    open_ = found[first]
    open_ = open_[np.argsort(open_["gram"], kind="stable")]
    same = open_["gram"][1:] == open_["gram"][:-1]
    open_ = open_[np.r_[False, same] | np.r_[same, False]]
    _, anchor = np.unique(open_["gram"], return_inverse=True)
    crowded = np.bincount(anchor, open_["windows"] + BESIDE + 1.0)[anchor] > ARRAY_SYMBOLS
    return pa.Table.from_batches([*repeated, _spans(found[later]), _spans(open_, open_["gram"], crowded)])


def _cut_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes around the anchor of every open fragment; those of crowded anchors are compared and cut into windows."""
    crowd: list[pa.Table] = []
    for batch in batches:
        data, offsets = bytetext.text_bytes(batch.column("text"))
        lists = batch.column("open")
        rows = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
        flat = lists.flatten()
        start, windows, ahead = (flat.field(c).to_numpy().astype(np.int64) for c in ("start", "windows", "ahead"))
        begin = offsets[rows] + start
        behind = begin + ahead + ANCHOR
        raw = data.tobytes()
        texts = [raw[a:b] + raw[c:d] for a, b, c, d in zip(begin.tolist(), (begin + ahead).tolist(), behind.tolist(), (begin + windows - 1 + WINDOW).tolist())]
        found = pa.table(
            [flat.field("gram"), flat.field("gram"), pa.array(_order_of(batch.column("doc_id"))[rows]), batch.column("row_id").take(pa.array(rows)),
             flat.field("start"), flat.field("windows"), flat.field("ahead"), pa.array(texts, pa.binary())], COLUMNS)
        crowded = flat.field("crowded")
        yield from found.filter(pc.invert(crowded)).to_batches()
        crowd.append(found.filter(crowded))
        if sum(t.num_rows for t in crowd) >= CROWD:
            yield from _part_crowd(pa.concat_tables(crowd))
            crowd = []
    if crowd:
        yield from _part_crowd(pa.concat_tables(crowd))


def _in_order(rows: pa.Table) -> pa.Table:
    """Fragments by key and place, each once: a repeated row brings its fragments again."""
    key, place, row_id, start = (rows[c].to_numpy() for c in ("key", "place", "row_id", "start"))
    order = np.lexsort((start, row_id, place, key))
    again = np.zeros(len(order), bool)
    again[1:] = (key[order][1:] == key[order][:-1]) & (row_id[order][1:] == row_id[order][:-1]) & (start[order][1:] == start[order][:-1])
    return rows.take(pa.array(order[~again]))


def _part_crowd(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Windows of some fragments that none of the others has earlier, and the repeats without their bytes."""
    for first in range(0, rows.num_rows, 2 * CROWD):
        some = _in_order(rows.slice(first, 2 * CROWD))
        size = np.cumsum(some["windows"].to_numpy() + BESIDE + 1)
        parts = some.set_column(0, "key", pa.array(size // max(ARRAY_SYMBOLS - 2 * BESIDE - 2, 1)))
        repeated = find_repeats(parts)
        single = _in_order(_single_windows(some, ~repeated))
        again = find_repeats(single)
        for found in (_repeated_runs(some, repeated), _repeated_runs(single, again)):
            row_id, n = pa.array(found["row_id"]), len(found)
            yield pa.RecordBatch.from_arrays(
                [row_id, pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), row_id, pa.array(found["start"]),
                 pa.array(found["windows"].astype(np.int32)), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], COLUMNS)
        yield from single.filter(pa.array(~again)).combine_chunks().to_batches(max_chunksize=50_000)


def _single_windows(rows: pa.Table, chosen: np.ndarray) -> pa.Table:
    """The chosen windows as fragments of their own, with a hash of their bytes as key."""
    around = rows["around"].cast(pa.large_binary()).combine_chunks()
    if isinstance(around, pa.ChunkedArray):
        around = pa.concat_arrays(around.chunks) if around.num_chunks else pa.array([], pa.large_binary())
    windows = rows["windows"].to_numpy().astype(np.int64)
    owner = np.repeat(np.arange(len(windows)), windows)[chosen]
    inner = spread(np.zeros(len(windows), np.int64), windows)[chosen]
    if not len(owner):
        return rows.slice(0, 0)
    offsets = np.frombuffer(around.buffers()[1], np.int64)[around.offset:]
    data = np.frombuffer(around.buffers()[2], np.uint8)
    texts = np.lib.stride_tricks.sliding_window_view(data, BESIDE)[offsets[owner] + inner]
    gram, ahead = rows["gram"].to_numpy()[owner], rows["ahead"].to_numpy()[owner] - inner.astype(np.int32)
    key = bytetext.mix(gram.view(np.uint64) + ahead.astype(np.uint64))
    for part in texts.view(np.uint64).T:
        key = bytetext.mix(key * np.uint64(0x9E3779B97F4A7C15) + part)
    ends = np.arange(0, len(owner) * BESIDE + 1, BESIDE, dtype=np.int32)
    return pa.table(
        [pa.array(key.view(np.int64)), pa.array(gram), pa.array(rows["place"].to_numpy()[owner]), pa.array(rows["row_id"].to_numpy()[owner]),
         pa.array(rows["start"].to_numpy()[owner] + inner.astype(np.int32)), pa.array(np.ones(len(owner), np.int32)), pa.array(ahead),
         pa.Array.from_buffers(pa.binary(), len(owner), [None, pa.py_buffer(ends), pa.py_buffer(texts)])], COLUMNS)


def repeated_windows(gram: np.ndarray, windows: np.ndarray, ahead: np.ndarray, around: list[bytes]) -> np.ndarray:
    """Whether each window of some fragments, given in order of place, repeats an earlier one.

    Sorts all suffixes of the fragments' texts, in which one symbol stands for the anchor.  A window then
    has ``WINDOW - ANCHOR + 1`` symbols, and equal ones are neighbours.
    """
    names = {g: 257 + k for k, g in enumerate(dict.fromkeys(gram.tolist()))}
    text: list[int] = []
    starts = []
    for g, n, left, raw in zip(gram.tolist(), windows.tolist(), ahead.tolist(), around):
        starts.append(len(text))
        text.extend(raw[:left])
        text.append(names[g])
        text.extend(raw[left:])
        text.append(-1)
    text.append(-2)
    begins = spread(np.array(starts, np.int64), windows.astype(np.int64))
    valid = np.full(len(text), -1)
    valid[begins] = np.arange(len(begins))
    order = np.array(suffix_array(text))
    order = order[valid[order] >= 0]
    width = WINDOW - ANCHOR + 1
    symbols = np.lib.stride_tricks.sliding_window_view(np.array(text, np.int32), width)
    group = np.cumsum(np.r_[False, (symbols[order[1:]] != symbols[order[:-1]]).any(1)])
    number = valid[order]
    earliest = np.full(group[-1] + 1 if len(group) else 0, len(begins))
    np.minimum.at(earliest, group, number)
    out = np.zeros(len(begins), bool)
    out[number] = number != earliest[group]
    return out


def find_repeats(rows: pa.Table) -> np.ndarray:
    """Whether each window of ``rows``, in order of key and place, repeats an earlier one with the same key.

    A suffix array holds a few keys.  Only single windows have keys that are too many for one: they are taken
    in parts, each with the windows that were new in the parts before it.
    """
    key, gram, windows, ahead = (rows[c].to_numpy() for c in ("key", "gram", "windows", "ahead"))
    out, begin = np.zeros(windows.sum(), bool), np.cumsum(windows, dtype=np.int64) - windows
    same = key[1:] == key[:-1]
    rest = np.flatnonzero(np.r_[False, same] | np.r_[same, False]) if len(key) else np.empty(0, np.int64)
    around = rows["around"].take(pa.array(rest)).to_pylist()
    ends = np.flatnonzero(np.r_[key[rest][1:] != key[rest][:-1], True]) + 1
    size = np.r_[0, np.cumsum(windows[rest] + BESIDE + 1)]

    def compare(some: np.ndarray) -> np.ndarray:
        at = rest[some]
        repeated = repeated_windows(gram[at], windows[at], ahead[at], [around[i] for i in some.tolist()])
        out[spread(begin[at], windows[at].astype(np.int64))] = repeated
        return repeated

    a = 0
    while a < len(rest):
        fit = np.searchsorted(size, size[a] + ARRAY_SYMBOLS, "right") - 1
        k = np.searchsorted(ends, fit, "right") - 1
        if k >= 0 and ends[k] > a:
            compare(np.arange(a, ends[k]))
            a = ends[k]
            continue
        end, new = ends[np.searchsorted(ends, a, "right")], np.empty(0, np.int64)
        while a < end:
            b = min(end, a + max(ARRAY_SYMBOLS // (BESIDE + 2) - len(new), 1))
            some = np.r_[new, np.arange(a, b)]
            new, a = some[~compare(some)], b
    return out


def _repeated_runs(rows: pa.Table, repeated: np.ndarray) -> np.ndarray:
    """The repeated windows of some fragments, neighbours as one."""
    row_id, start, windows = (rows[c].to_numpy() for c in ("row_id", "start", "windows"))
    owner = np.repeat(np.arange(len(windows)), windows)
    inner = spread(np.zeros(len(windows), np.int64), windows.astype(np.int64))
    joined = repeated[1:] & repeated[:-1] & (owner[1:] == owner[:-1])
    first, last = repeated.copy(), repeated.copy()
    first[1:] &= ~joined
    last[:-1] &= ~joined
    first, last = np.flatnonzero(first), np.flatnonzero(last)
    found = np.zeros(len(first), FRAGMENT)
    found["row_id"], found["start"], found["windows"] = row_id[owner[first]], start[owner[first]] + inner[first], last - first + 1
    return found


def _settle_arrays(table: pa.Table) -> pa.Table:
    """Repeated windows among the open fragments of some keys, with those already found."""
    known = table.filter(pc.is_null(table["around"]))
    done = np.zeros(known.num_rows, FRAGMENT)
    for c in ("row_id", "start", "windows"):
        done[c] = known[c].to_numpy()
    rows = _in_order(table.filter(pc.is_valid(table["around"])))
    return pa.Table.from_batches([_spans(done), _spans(_repeated_runs(rows, find_repeats(rows)))])


def _order_of(doc_ids: pa.Array) -> np.ndarray:
    """Places of documents in the order that "earlier" means; those without id come first."""
    return doc_ids.fill_null(-(2**63)).to_numpy()


def repeated_spans(rows: DataFrame) -> DataFrame:
    """``(row_id, spans)``: start and number of repeated windows in every text that has some.

    ``rows`` has doc_id, row_id and text; ``row_id`` tells rows with equal ids apart.
    """
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    fragments = _collect_fragments(rows, size // RANGE_BYTES + 1)
    settled = materialize(fragments.groupBy("range").applyInArrow(_settle_range, SPANS), "repeat-ranges")
    unsettled = settled.where("gram is not null")
    pieces = unsettled.agg(F.sum(F.when(F.col("crowded"), F.col("windows")).otherwise(1))).first()[0] or 0
    arrays = pieces * (BESIDE + 22) // (100 * ARRAY_SYMBOLS) + 1
    listed = unsettled.groupBy("row_id").agg(F.collect_list(F.struct("start", "windows", "ahead", "gram", "crowded")).alias("open"))
    around = rows.join(listed, "row_id").select("doc_id", "row_id", "text", "open").mapInArrow(_cut_fragments, AROUND)
    sorted_ = around.groupBy(F.pmod(F.xxhash64("key"), F.lit(arrays)).alias("array")).applyInArrow(_settle_arrays, SPANS)
    every = settled.where("gram is null").unionByName(sorted_)
    return every.groupBy("row_id").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))


def _kept_parts(batch: pa.RecordBatch) -> Iterator[tuple[bytes, int, int, int]]:
    """For every row: the bytes that stay, and how many bytes and runs of bytes go, after its length."""
    data, offsets = bytetext.text_bytes(batch.column("text"))
    raw = data.tobytes()
    for a, b, spans in zip(offsets[:-1].tolist(), offsets[1:].tolist(), batch.column("spans")):
        if not spans.is_valid or not len(spans):
            yield raw[a:b], b - a, 0, 0
            continue
        start, windows = (spans.values.field(c).to_numpy().astype(np.int64) for c in ("start", "windows"))
        change = np.zeros(b - a + 1, np.int32)
        np.add.at(change, start, 1)
        np.add.at(change, start + windows - 1 + WINDOW, -1)
        gone = np.cumsum(change[:-1]) > 0
        yield data[a:b][~gone].tobytes(), b - a, int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())


def _with_spans(docs: DataFrame) -> DataFrame:
    rows = docs.withColumn("row_id", F.xxhash64("doc_id", "text"))
    return rows.join(repeated_spans(rows.select("doc_id", "text", "row_id")), "row_id", "left")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with every byte removed from ``text`` that a 100-byte string covers which also starts earlier.

    Earlier means a smaller doc_id, or a smaller start in the same text; all strings are judged on the input.
    Characters cut in two are dropped.  Documents without id come first, repeated rows count as one document,
    and a null text stays null.  Other columns stay as they are.
    """
    columns = docs.columns
    source = docs.withColumnsRenamed({c: f"_{i}" for i, c in enumerate(columns) if c not in ("doc_id", "text")})
    names = source.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch.column("text").is_valid().to_pylist()
            texts = [part[0].decode(errors="ignore") if k else None for k, part in zip(known, _kept_parts(batch))]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if c == "text" else batch.column(c) for c in names], names)

    return _with_spans(source).select(*names, "spans").mapInArrow(cut, source.schema).toDF(*columns)


def repeat_digests(docs: DataFrame) -> DataFrame:
    """How much of every text repeats earlier text, and the SHA-256 of the bytes that stay."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(size, gone, runs, hashlib.sha256(kept).hexdigest()) for kept, size, gone, runs in _kept_parts(batch)]
            size, gone, runs, kept = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(size, pa.int64()), pa.array(gone, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return _with_spans(docs.select("doc_id", "text")).select("doc_id", "text", "spans").mapInArrow(
        digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
