"""Removal of long byte strings that already stand earlier in the corpus, by suffix arrays.

Equal strings must meet in one task.  Every string of ``LENGTH`` bytes is
therefore named by the smallest hash of the short grams inside it: neighbours
mostly share that name, so a text falls into short windows, one name each, and
equal strings always bear equal names.  Windows that are equal as a whole are
copies of the first of them.  Those that share a name but differ are brought
together, and a suffix array over their texts finds the strings they share.

The array is built by two-stage sorting: only suffixes smaller than their
successors are sorted directly; all others follow from them in one scan over
the buckets of first bytes.  Neighbours in the array with a common prefix of
``LENGTH`` bytes are equal strings, and only the earliest stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from praia.llm.common import arrow_map, sized_partitions, stored, table, utf8

LENGTH = 100
GRAM = 32
WINDOW_STARTS = 512  # strings of one window, at most
TEXT_BYTES = 1 << 20  # text of one suffix array; a name with more is settled string by string
ROWS_EACH = 500_000  # windows of one partition

_COPY = -(2**63)  # stands for the form of windows that are known copies
_WINDOWS = "name long, form long, doc_id long, place long"


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from every place on, as numbers that compare like the bytes."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    out = np.zeros(len(text), np.uint64)
    for i in range(8):
        out = (out << np.uint64(8)) | padded[i: i + len(text)]
    return out


def _sort_directly(places: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """``places`` ordered by the first ``depth`` bytes from each, eight bytes at a time among those still equal."""
    places = places[np.argsort(words[places], kind="stable")]
    same = np.concatenate([[False], words[places][1:] == words[places][:-1]]) if len(places) else np.zeros(0, bool)
    last = len(words) - 1
    for at in range(8, depth, 8):
        tied = np.flatnonzero(same | np.append(same[1:], False))
        if not len(tied):
            break
        group = np.cumsum(~same[tied])
        key = np.where(places[tied] + at <= last, words[np.minimum(places[tied] + at, last)], np.uint64(0))
        order = np.lexsort((key, group))
        places[tied] = places[tied][order]
        key, group = key[order], group[order]
        same[tied] = np.concatenate([[False], (key[1:] == key[:-1]) & (group[1:] == group[:-1])])
    return places


def suffix_array(text: np.ndarray, depth: int = LENGTH) -> np.ndarray:
    """Places of ``text`` (bytes) in the order of their suffixes, compared by ``depth`` bytes at least."""
    n = len(text)
    if not n:
        return np.empty(0, np.int64)
    places = np.arange(n)
    differs = np.append(text[:-1] != text[1:], True)
    change = np.minimum.accumulate(np.where(differs, places, n)[::-1])[::-1]  # next place whose successor differs
    smaller = np.append(text[:-1] < text[1:], False)[change]
    direct = _sort_directly(np.flatnonzero(smaller), _words(text), depth)
    edges = np.searchsorted(text[direct], np.arange(257))
    queues: list[list[np.ndarray]] = [[] for _ in range(256)]
    queues[text[-1]].append(np.array([n - 1]))
    out = []
    for byte in range(256):
        # Larger than their successor, which stood in a smaller bucket; then runs of the same byte before these.
        wave = np.concatenate(queues[byte]) if queues[byte] else places[:0]
        bucket = []
        while len(wave):
            bucket.append(wave)
            before = wave[wave > 0] - 1
            wave = before[(text[before] == byte) & ~smaller[before]]
        bucket.append(direct[edges[byte]: edges[byte + 1]])
        found = np.concatenate(bucket)
        out.append(found)
        before = found[found > 0] - 1
        before = before[(text[before] > byte) & ~smaller[before]]
        order = np.argsort(text[before], kind="stable")
        before = before[order]
        for part in np.split(before, np.flatnonzero(np.diff(text[before])) + 1):
            if len(part):
                queues[text[part[0]]].append(part)
    return np.concatenate(out)


def same_as_next(text: np.ndarray, order: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """For each suffix but the last, whether it shares a prefix of ``length`` bytes with the next in order."""
    words, a, b = _words(text), order[:-1], order[1:]
    alive = np.flatnonzero(np.maximum(a, b) + length <= len(text))
    for at in [*range(0, length - 8, 8), length - 8]:
        alive = alive[words[a[alive] + at] == words[b[alive] + at]]
    out = np.zeros(len(a), bool)
    out[alive] = True
    return out


def _pack(start: np.ndarray, tag: np.ndarray, count: np.ndarray, repeats: np.ndarray | int = 0) -> np.ndarray:
    """First string, a tag of the text that tells rows with one id apart, whether strings may repeat inside, and their number."""
    return (start.astype(np.int64) << 30) | (tag.astype(np.int64) << 10) | (np.asarray(repeats, np.int64) << 9) | (count - 1)


def _start_and_count(place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return place >> 30, (place & 511) + 1


def _windows(batch: pa.RecordBatch) -> dict:
    """The windows of a batch of texts; of equal ones in the batch all but the first are marked as copies."""
    texts = batch.column("text").to_pylist()
    joined, ends = b"".join(texts), np.cumsum([len(t) for t in texts])
    x = np.frombuffer(joined, np.uint8)
    if len(x) < LENGTH:
        return dict.fromkeys(("name", "form", "doc_id", "place"), np.empty(0, np.int64))
    gram, factor = x.astype(np.uint64) + np.uint64(1), 0x9E3779B97F4A7C15
    for size in (1, 2, 4, 8, 16):
        gram = gram[:-size] * np.uint64(pow(factor, size, 2**64)) + gram[size:]
    gram = (gram ^ (gram >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    gram ^= gram >> np.uint64(32)
    low, reach, width = gram, 1, LENGTH - GRAM + 1
    while 2 * reach <= width:
        low, reach = np.minimum(low[:-reach], low[reach:]), 2 * reach
    low = np.minimum(low[: len(low) - (width - reach)], low[width - reach:])

    # A window with its smallest gram twice may hold a string twice: find grams that are smallest somewhere, and repeats.
    high, reach = np.concatenate([np.zeros(width - 1, np.uint64), low, np.zeros(width - 1, np.uint64)]), 1
    while 2 * reach <= width:
        high, reach = np.maximum(high[:-reach], high[reach:]), 2 * reach
    high = np.maximum(high[: len(high) - (width - reach)], high[width - reach:])
    smallest = np.flatnonzero(gram == high)
    twice = np.flatnonzero((gram[smallest][1:] == gram[smallest][:-1]) & (np.diff(smallest) <= width))
    one, other = smallest[twice], smallest[twice + 1]

    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    starts = np.flatnonzero(np.arange(len(low)) + LENGTH <= ends[owner[: len(low)]])
    fresh = np.ones(len(starts), bool)
    fresh[1:] = (np.diff(starts) != 1) | (low[starts[1:]] != low[starts[:-1]])
    at = np.arange(len(starts))
    fresh |= (at - np.maximum.accumulate(np.where(fresh, at, 0))) % WINDOW_STARTS == 0
    first = np.flatnonzero(fresh)
    count = np.diff(np.append(first, len(starts)))
    begin = starts[first]
    digest = xxhash.xxh3_64_intdigest
    form = np.array([digest(joined[a:b]) for a, b in zip(begin.tolist(), (begin + count + LENGTH - 1).tolist())],
                    np.uint64).view(np.int64)
    doc_id, tag = (batch.column(c).to_numpy()[owner[begin]] for c in ("doc_id", "tag"))
    start = begin - (ends - [len(t) for t in texts])[owner[begin]]
    name = low[begin].view(np.int64)
    repeats = np.searchsorted(other, begin + count + width - 2, "right") > np.searchsorted(one, begin, "left")
    place = _pack(start, tag, count, repeats)
    order = np.lexsort((place, doc_id, form, name))
    again = np.concatenate([[False], (name[order][1:] == name[order][:-1]) & (form[order][1:] == form[order][:-1])]) \
        if len(order) else np.zeros(0, bool)
    copies = order[again]
    form[copies] = _COPY
    name[copies] = place[copies] * 0x5851F42D % (2**61)  # copies are settled: spread them evenly
    return {"name": name, "form": form, "doc_id": doc_id, "place": place}


def _copies_and_variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From windows sorted by name, form and place: copies of an earlier window, and windows to compare.

    To compare are those whose name has several forms, and those that may repeat a string inside.
    """
    columns = ("name", "form", "doc_id", "place")
    held = {c: np.empty(0, np.int64) for c in columns}  # the last first-of-its-form, whose successor is not known yet
    last_name_was_shared = False

    def out(rows: dict, variant: np.ndarray, copy: np.ndarray) -> pa.RecordBatch:
        take = variant | copy
        return pa.record_batch({"name": rows["name"][take], "doc_id": rows["doc_id"][take],
                                "place": rows["place"][take], "copy": copy[take]})

    for batch in batches:
        own = {c: batch.column(c).to_numpy() for c in columns}
        rows = {c: np.concatenate([held[c], own[c]]) for c in columns}
        name, form = rows["name"], rows["form"]
        copy = form == _COPY
        copy[1:] |= (name[1:] == name[:-1]) & (form[1:] == form[:-1])
        firsts = np.flatnonzero(~copy)
        shared = np.zeros(len(firsts), bool)
        equal = name[firsts][1:] == name[firsts][:-1]
        shared[1:] |= equal
        shared[:-1] |= equal
        shared |= (rows["place"][firsts] >> 9) & 1 == 1
        if len(held["name"]) and last_name_was_shared:
            shared[0] = True
        variant = np.zeros(len(name), bool)
        variant[firsts[shared]] = True
        if len(firsts):
            # Hold back the last first-of-its-form: the next batch may bring copies or another form.
            keep = firsts[-1]
            last_name_was_shared = bool(shared[-1])
            variant[keep] = False
            held = {c: rows[c][keep: keep + 1] for c in columns}
        yield out(rows, variant, copy)
    if len(held["name"]) and last_name_was_shared:
        yield out(held, np.ones(1, bool), np.zeros(1, bool))


def _later_strings(doc_ids: np.ndarray, place: np.ndarray, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Id and place of the strings in windows that another window, or the same, holds earlier."""
    lengths = np.array([len(t) + 1 for t in texts])
    text = np.frombuffer(b"\xff".join(texts) + b"\xff", np.uint8)  # 0xFF never stands in UTF-8
    owner = np.repeat(np.arange(len(texts)), lengths)
    inside = np.arange(len(text)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    order = suffix_array(text)
    same = same_as_next(text, order)
    group = np.cumsum(np.concatenate([[True], ~same]))
    whole = inside[order] + LENGTH < lengths[owner[order]]
    order, group = order[whole], group[whole]
    start = _start_and_count(place)[0][owner] + inside
    doc_id = doc_ids[owner]
    rank = np.lexsort((start[order], doc_id[order], group))
    order, group = order[rank], group[rank]
    later = np.sort(order[np.concatenate([[False], group[1:] == group[:-1]])]) if len(order) else order
    runs = np.flatnonzero(np.concatenate([[True], np.diff(later) != 1])) if len(later) else later
    first = later[runs]
    tag = (place[owner[first]] >> 10) & 0xFFFFF
    return doc_id[first], _pack(start[first], tag, np.diff(np.append(runs, len(later))))


def _strings(doc_ids: np.ndarray, place: np.ndarray, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Every single string of the windows, with a digest."""
    start, count = _start_and_count(place)
    step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    tag = np.repeat((place >> 10) & 0xFFFFF, count)
    digests = [xxhash.xxh3_128_digest(t[i: i + LENGTH]) for t, n in zip(texts, count.tolist()) for i in range(n)]
    return np.repeat(doc_ids, count), _pack(np.repeat(start, count) + step, tag, np.ones(len(step), np.int64)), digests


def _sorted_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run suffix arrays over windows sorted by name, whole names at a time.

    A name with too much text comes back string by string, with a digest.
    """
    names, doc_ids, place, texts, crowded = (np.empty(0, np.int64),) * 3 + ([], None)

    def result(doc_id: np.ndarray, place: np.ndarray, digests: list | None = None) -> pa.RecordBatch:
        return pa.record_batch({"doc_id": pa.array(doc_id, pa.int64()), "place": pa.array(place, pa.int64()),
                                "digest": pa.array(digests or [None] * len(doc_id), pa.binary())})

    for whole in batches:
        for at in range(0, whole.num_rows, 2048):
            batch = whole.slice(at, 2048)
            names, doc_ids, place = (np.concatenate([old, batch.column(c).to_numpy()]) for old, c in
                                     ((names, "name"), (doc_ids, "doc_id"), (place, "place")))
            texts += batch.column("window").to_pylist()
            if sum(map(len, texts)) < TEXT_BYTES:
                continue
            if names[0] == crowded or names[0] == names[-1]:  # one name fills all, or went on from there
                crowded = names[0]
                cut = int(np.searchsorted(names, crowded, "right"))
                yield result(*_strings(doc_ids[:cut], place[:cut], texts[:cut]))
            else:  # the last name may go on
                cut = int(np.searchsorted(names, names[-1], "left"))
                yield result(*_later_strings(doc_ids[:cut], place[:cut], texts[:cut]))
            names, doc_ids, place, texts = names[cut:], doc_ids[cut:], place[cut:], texts[cut:]
    cut = int(np.searchsorted(names, crowded, "right")) if crowded is not None else 0
    if cut:
        yield result(*_strings(doc_ids[:cut], place[:cut], texts[:cut]))
    if cut < len(names):
        yield result(*_later_strings(doc_ids[cut:], place[cut:], texts[cut:]))


def _without(text: bytes, places: list[int] | None) -> tuple[int, int, bytes]:
    """Removed bytes, removed runs and what remains."""
    if not places:
        return 0, 0, text
    start, count = _start_and_count(np.sort(np.array(places, np.int64)))
    end = np.maximum.accumulate(start + count + LENGTH - 1)
    new = np.concatenate([[True], start[1:] > end[:-1]])
    begin, stop = start[new], end[np.append(np.flatnonzero(new)[1:] - 1, len(end) - 1)]
    kept = b"".join(text[a:b] for a, b in zip([0, *stop.tolist()], [*begin.tolist(), len(text)]))
    return int((stop - begin).sum()), len(begin), kept


def drop_repeated_strings(documents: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``documents`` (``doc_id, text``).

    A byte goes if a string of ``LENGTH`` bytes covers it that also starts
    earlier: in a smaller ``doc_id``, or before it in the same document.
    Strings are compared on the texts as given and never cross documents;
    ``kept`` joins the remaining bytes, which may cut a character.  A missing
    text is empty.  A missing id sorts first; equal rows with one id count as
    one document and are returned each.
    """
    tag = F.xxhash64("text").bitwiseAND(F.lit(0xFFFFF))
    docs = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc_id"),
                            F.coalesce(tag, F.lit(0)).alias("tag"), utf8())
    parts = sized_partitions(docs, F.octet_length("text"), 30 * ROWS_EACH)
    windows = arrow_map(docs, _windows, _WINDOWS, slice_rows=256)
    together = windows.repartition(parts, "name").sortWithinPartitions("name", "form", "doc_id", "place")
    settled = stored(together.mapInArrow(_copies_and_variants, "name long, doc_id long, place long, copy boolean"), "windows")

    def key(place: str = "place"):
        return F.shiftright(place, 10).bitwiseAND(F.lit(0xFFFFF)).alias("tag")

    wanted = settled.where("not copy").groupBy("doc_id", key()).agg(F.collect_set(F.struct("name", "place")).alias("wanted"))

    def cut(batch: pa.RecordBatch) -> dict:
        out: dict[str, list] = {"name": [], "doc_id": [], "place": [], "window": []}
        for doc_id, text, found in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "wanted"))):
            for w in found or ():
                start, count = w["place"] >> 30, (w["place"] & 511) + 1
                out["name"].append(w["name"])
                out["doc_id"].append(doc_id)
                out["place"].append(w["place"])
                out["window"].append(text[start: start + count + LENGTH - 1])
        return out

    variants = arrow_map(docs.join(wanted, ["doc_id", "tag"], "left").select("doc_id", "text", "wanted"), cut,
                         "name long, doc_id long, place long, window binary").distinct()
    compared = stored(variants.repartition("name").sortWithinPartitions("name").mapInArrow(
        _sorted_windows, "doc_id long, place long, digest binary"), "later-strings")
    strings = compared.where("digest is not null")
    firsts = strings.groupBy("digest").agg(F.min(F.struct("doc_id", "place")).alias("first"))
    crowded = strings.join(firsts, "digest").where(F.struct("doc_id", "place") != F.col("first"))

    places = settled.where("copy").select("doc_id", "place").unionByName(
        compared.where("digest is null").select("doc_id", "place")).unionByName(crowded.select("doc_id", "place"))
    removed = places.groupBy("doc_id", key()).agg(F.collect_list("place").alias("places"))

    def rewrite(batch: pa.RecordBatch) -> dict:
        texts = batch.column("text").to_pylist()
        rows = [_without(t, p) for t, p in zip(texts, batch.column("places").to_pylist())]
        ids = batch.column("doc_id").to_pylist()
        return {"doc_id": [None if i == -(2**63) else i for i in ids], "n_bytes": [len(t) for t in texts],
                "n_removed": [r[0] for r in rows], "n_spans": [r[1] for r in rows], "kept": [r[2] for r in rows]}

    return arrow_map(docs.join(removed, ["doc_id", "tag"], "left").select("doc_id", "text", "places"), rewrite,
                     "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Removed bytes of every document, with the SHA-256 of what remains."""
    return drop_repeated_strings(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
