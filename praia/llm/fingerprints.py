"""Document fingerprints that can be subtracted: invertible Bloom lookup sketches of a text's paragraphs.

Each paragraph's digest is added to three cells of a table (a count and two xor
sums).  Subtracting the tables of two versions leaves only the paragraphs that
differ; peeling cells that hold a single digest recovers these.  A paragraph is
a line; very long ones are cut every ``PARAGRAPH_WORDS`` words.  Short texts have
too few paragraphs to tell how alike they are, so their fingerprints hold a
second table, of pieces of ``PIECE_WORDS`` words, which is used where both have it.

A text's fingerprint has enough cells to peel empty by itself; one that does
not is sketched again with more.  Any two fingerprints therefore
give their exact difference: tables of different sizes are folded to a common
one and subtracted, and where the versions differ in more pieces than this
holds, both tables are peeled at their full size.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from praia.llm.common import sized_partitions, table

PARAGRAPH_WORDS = 128  # longer paragraphs are cut after so many words
SHORT_BYTES = 2000  # texts up to this length are also sketched in short pieces
PIECE_WORDS = 5
BLOCK_BYTES = 16 << 20  # text of neighbouring documents that are handled together
PEEL_ROUNDS = 1000  # a table that still changes after these counts as too small
CELL_BYTES = 13  # a count, a digest and a check sum

_PARAGRAPH = re.compile(rb"\S+(?:[^\S\n]+\S+){0,%d}" % (PARAGRAPH_WORDS - 1))
_PIECE = re.compile(rb"[^\s.!?]+(?:[ \t]+[^\s.!?]+){0,%d}[.!?]*" % (PIECE_WORDS - 1))


def digests(text: bytes, piece: re.Pattern = _PARAGRAPH) -> np.ndarray:
    """A distinct 64-bit digest for every piece; the second of two equal pieces gets another than the first."""
    digest = xxhash.xxh3_64_intdigest
    found = np.sort(np.array([digest(p) for p in piece.findall(text)], np.uint64))
    if len(found) > 1 and (again := found[1:] == found[:-1]).any():
        places = np.arange(len(found))
        start = np.maximum.accumulate(np.where(np.concatenate([[True], ~again]), places, 0))
        found = found + (places - start).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return found


def _mix(x: np.ndarray, factor: int) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(factor)
    return x ^ (x >> np.uint64(29))


def _check(keys: np.ndarray) -> np.ndarray:
    return _mix(keys, 0x94D049BB133111EB).astype(np.uint32)


class Sketches:
    """Lookup tables of many texts, side by side: a count (modulo 256) and xor sums of digests and check sums per cell."""

    def __init__(self, thirds: np.ndarray) -> None:
        """``thirds[i]`` is a third of the cells of text ``i``."""
        self.thirds = np.asarray(thirds, np.int64)
        self.starts = np.cumsum(3 * self.thirds) - 3 * self.thirds
        size = int(3 * self.thirds.sum())
        self.count, self.ids, self.checks = np.zeros(size, np.int8), np.zeros(size, np.uint64), np.zeros(size, np.uint32)

    @classmethod
    def read(cls, fingerprints: Sequence[str]) -> Sketches:
        raw = [base64.b64decode(f) for f in fingerprints]
        out = cls(np.array([len(r) // (3 * CELL_BYTES) for r in raw], np.int64))
        for r, start, cells in zip(raw, out.starts.tolist(), (3 * out.thirds).tolist()):
            own = slice(start, start + cells)
            out.count[own] = np.frombuffer(r, np.int8, cells)
            out.ids[own] = np.frombuffer(r, np.uint64, cells, cells)
            out.checks[own] = np.frombuffer(r, np.uint32, cells, 9 * cells)
        return out

    def written(self) -> list[str]:
        """Each table as text."""
        owns = [slice(a, a + n) for a, n in zip(self.starts.tolist(), (3 * self.thirds).tolist())]
        return [base64.b64encode(b"".join(x[own].tobytes() for x in (self.count, self.ids, self.checks))).decode()
                for own in owns]

    def taken(self, texts: np.ndarray) -> Sketches:
        """A copy of some of the tables."""
        out = Sketches(self.thirds[texts])
        cells = np.arange(len(out.count)) + np.repeat(self.starts[texts] - out.starts, 3 * out.thirds)
        out.count, out.ids, out.checks = self.count[cells], self.ids[cells], self.checks[cells]
        return out

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.thirds)), 3 * self.thirds)

    def pieces(self) -> np.ndarray:
        """How many digests each table holds."""
        return np.bincount(self.owners(), self.count, len(self.thirds)).astype(np.int64) // 3

    def cells(self, keys: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Each digest's three cells, one in each third of its text's table."""
        third, x = self.thirds[owner], _mix(keys, 0xBF58476D1CE4E5B9)
        local = [((x >> np.uint64(21 * i)) & np.uint64(0x1FFFFF)).astype(np.int64) % third + i * third for i in range(3)]
        return np.stack(local) + self.starts[owner]

    def add(self, keys: np.ndarray, owner: np.ndarray, sign: np.ndarray | int) -> np.ndarray:
        """Add digests (sign 1) or subtract them (-1); returns the cells that changed."""
        at, checks, sign = self.cells(keys, owner), _check(keys), np.asarray(sign, np.int8)
        for cells in at:
            np.add.at(self.count, cells, sign)
            np.bitwise_xor.at(self.ids, cells, keys)
            np.bitwise_xor.at(self.checks, cells, checks)
        return at

    def fold(self, other: Sketches, sign: int) -> None:
        """Add (1) or subtract (-1) the tables of ``other``, whose thirds are multiples of these."""
        owner = other.owners()
        part, place = np.divmod(np.arange(len(owner)) - other.starts[owner], other.thirds[owner])
        at = self.starts[owner] + part * self.thirds[owner] + place % self.thirds[owner]
        np.add.at(self.count, at, np.int8(sign) * other.count)
        np.bitwise_xor.at(self.ids, at, other.ids)
        np.bitwise_xor.at(self.checks, at, other.checks)

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Recovered digests with owner and sign, and the texts whose tables were too small."""
        owners = self.owners()
        found, open_ = [], np.arange(len(owners))
        for _ in range(PEEL_ROUNDS):
            at = open_[(np.abs(self.count[open_]) == 1) & (_check(self.ids[open_]) == self.checks[open_])]
            first, second, third = self.cells(self.ids[at], owners[at])
            own = (at == first) | (at == second) | (at == third)
            at, first, second = at[own], first[own], second[own]
            if not len(at):
                break
            single = np.zeros(len(owners), bool)
            single[at] = True
            # A digest may stand alone in several of its cells: take it from the first of these.
            at = at[(at == first) | ~single[first] & ((at == second) | ~single[second])]
            found.append((self.ids[at], owners[at], self.count[at]))
            touched = np.zeros(len(owners), bool)
            touched[self.add(*found[-1][:2], -found[-1][2])] = True
            open_ = np.flatnonzero(touched)
        keys, owner, sign = (np.concatenate(x) for x in zip(*found)) if found else (self.ids[:0], owners[:0], self.count[:0])
        return keys, owner, sign, np.unique(owners[(self.count != 0) | (self.ids != 0)])


def _round_up(thirds: np.ndarray) -> np.ndarray:
    """The next numbers of the form 4 to 7 times a power of two (or below 4), which have large common divisors."""
    step = 1 << np.maximum(np.frexp(thirds.astype(float))[1] - 3, 0).astype(np.int64)
    return -(-thirds // step) * step


def packed(texts: list[np.ndarray], thirds: np.ndarray | None = None) -> list[str]:
    """Each text's fingerprint; tables that do not peel empty are sketched again with more cells."""
    thirds = 1 + np.array([len(t) for t in texts], np.int64) * 21 // 50 if thirds is None else thirds
    out, left = [""] * len(texts), np.arange(len(texts))
    while len(left):
        thirds = _round_up(thirds)
        tables, own = Sketches(thirds), [texts[i] for i in left]
        tables.add(np.concatenate(own), np.repeat(np.arange(len(own)), [len(t) for t in own]), 1)
        for i, fingerprint in zip(left.tolist(), tables.written()):
            out[i] = fingerprint
        failed = tables.peel()[3]
        left, thirds = left[failed], thirds[failed] + 1
    return out


def fingerprints(texts: list[str]) -> list[str]:
    """Each text's table of paragraphs and, if it is short, its table of short pieces after a dot."""
    raw = [t.encode("utf-8", "replace") for t in texts]
    short = [i for i, t in enumerate(raw) if len(t) <= SHORT_BYTES]
    out = packed([digests(t) for t in raw])
    for i, fine in zip(short, packed([digests(raw[i], _PIECE) for i in short])):
        out[i] = f"{out[i]}.{fine}"
    return out


def _finest(before: list[str], after: list[str]) -> tuple[Sketches, Sketches]:
    """The tables to compare: those of the shortest pieces that both versions have."""
    common = [list(zip(a.split("."), b.split(".")))[-1] for a, b in zip(before, after)]
    return Sketches.read([a for a, _ in common]), Sketches.read([b for _, b in common])


def _recovered(before: Sketches, after: Sketches) -> Iterator[tuple]:
    """Digests in which pairs of versions differ, with pair and sign (1: only in the first), in arrays."""
    tables = Sketches(np.gcd(before.thirds, after.thirds))
    tables.fold(before, 1)
    tables.fold(after, -1)
    keys, pair, sign, failed = tables.peel()
    good = ~np.isin(pair, failed)
    yield keys[good], pair[good], sign[good]

    # These differ in more than the common table holds: what both versions hold, peeled one by one, is shared.
    keys, pair, sign = (np.concatenate(x) for x in zip(*(
        (keys, failed[owner], side * found) for side, version in ((1, before), (-1, after))
        for keys, owner, found, _ in [version.taken(failed).peel()])))
    order = np.lexsort((keys, pair))
    keys, pair, sign = keys[order], pair[order], sign[order]
    shared = (keys[1:] == keys[:-1]) & (pair[1:] == pair[:-1])
    apart = ~(np.append(shared, False) | np.append(False, shared))[: len(keys)]
    yield keys[apart], pair[apart], sign[apart]


def differences(before: list[str], after: list[str]) -> list[tuple[set, set]]:
    """For every pair of fingerprints, the digests only in the first and only in the second."""
    out: list[tuple[set, set]] = [(set(), set()) for _ in before]
    for found in _recovered(*_finest(before, after)):
        for key, pair, sign in zip(*(x.tolist() for x in found)):
            out[pair][sign < 0].add(key)
    return out


def likeness(before: list[str], after: list[str]) -> list[float]:
    """Shared pieces over all pieces, for every pair of fingerprints; two texts without any are alike."""
    first, second = _finest(before, after)
    both = first.pieces() + second.pieces()
    apart = sum((np.bincount(pair, minlength=len(both)) for _, pair, _ in _recovered(first, second)), 0 * both)
    return np.where(both > 0, (both - apart) / np.maximum(both + apart, 1), 1.0).tolist()


def with_next(documents: DataFrame, block_bytes: int) -> DataFrame:
    """``documents`` in blocks of neighbouring ids, each with the row that follows it as ``guest``.

    A missing id sorts first.  The last block's guest is the first row of all.
    """
    docs = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc_id"),
                            F.coalesce(F.col("text"), F.lit("")).alias("text"))
    blocks = sized_partitions(docs, F.octet_length("text") + 64, block_bytes)
    smallest, borders = docs.agg(F.min("doc_id"), F.percentile_approx(
        "doc_id", [i / blocks for i in range(1, blocks)] or [0.5], max(10_000, 10 * blocks))).first()
    # Borders are ids of the table, so each is the first id of its block; eight bytes a block go to the tasks.
    edges = np.array(sorted({b for b in borders or [] if blocks > 1 and b > smallest}), np.int64)

    @F.pandas_udf("array<int>")
    def blocks_of(ids: pd.Series) -> pd.Series:
        ids = ids.to_numpy()
        own = np.searchsorted(edges, ids, "right")
        opens = own > np.searchsorted(edges, ids, "left")
        before = np.where(ids == smallest, len(edges), np.where(opens, own - 1, -1))  # the block that ends with this row
        return pd.Series([[b] if g < 0 else [b, g] for b, g in zip(own.tolist(), before.tolist())])

    return docs.select("doc_id", "text", F.posexplode(blocks_of("doc_id")).alias("guest", "block"))


def edited(text: str, following: str) -> str:
    """The text with its last half replaced by the beginning of the following document."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def compare_neighbours(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Fingerprints of every row's text and of its edited text, and how alike they are.

    Columns: ``doc_id, n_chars, edited, fingerprint, edited_fingerprint,
    near_edited, near_next``; the likenesses come from the fingerprints, the
    second from that of the next row.  A paragraph with any change counts as another
    one, so texts above ``SHORT_BYTES`` seem less alike than they are by the
    paragraphs that an edit cuts.  Documents follow each other by ``doc_id``, the
    first after the last; rows that share an id follow by text.  A missing text
    is empty, a missing id sorts first; an empty table gives an empty result.
    """
    schema = ("doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")

    def compare(rows: pa.Table) -> pa.Table:
        order = sorted(zip(rows.column("guest").to_pylist(), rows.column("doc_id").to_pylist(),
                           rows.column("text").to_pylist()))
        own = [(i, t) for guest, i, t in order if not guest]
        following = [t for _, _, t in order[1: len(own) + 1]]
        prints = fingerprints([*(t for _, t in own), following[-1]])
        changed = [edited(t, n) for (_, t), n in zip(own, following)]
        changed_prints = fingerprints(changed)
        return pa.Table.from_pydict({
            "doc_id": [None if i == -(2**63) else i for i, _ in own], "n_chars": [len(t) for _, t in own],
            "edited": changed, "fingerprint": prints[:-1], "edited_fingerprint": changed_prints,
            "near_edited": likeness(prints[:-1], changed_prints), "near_next": likeness(prints[:-1], prints[1:])}, arrow)

    arrow = to_arrow_schema(documents.sparkSession.createDataFrame([], schema).schema)
    return with_next(documents, block_bytes).groupBy("block").applyInArrow(compare, schema)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and of an edited version made from it and its successor."""
    found = compare_neighbours(table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                        "edited_fingerprint", "near_edited", "near_next")
