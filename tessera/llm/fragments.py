"""Exchange of 64-bit keys between documents, cut by key range into fragments.

Documents hold sets of hashed keys (n-grams, anchors, windows). To compare the
keys of all documents, the key range is cut into fragments of about equal
size. Each input batch sends one packed row per fragment, and one task then
sees every document's keys of that fragment. The number of fragments follows
the size of the text, so a fragment stays small whatever the input, and a
group of copies spreads over all fragments. What a fragment finds out goes
back packed in the same way, to buckets that gather the keys of each document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import mix

TEXT_BYTES_PER_FRAGMENT = 8 << 20
PACKED_SCHEMA = "fragment int, ids binary, sizes binary, keys binary"
KEYS_PER_PACK = 1_000_000
RETURNED_SCHEMA = "bucket int, fragment int, ids binary, sizes binary, kept binary, keys binary, notes binary"
_KEY_BYTES = 6  # a fragment's own number holds the upper bits


def fragment_count(docs: DataFrame, column: str = "text",
                   text_bytes: int = TEXT_BYTES_PER_FRAGMENT) -> int:
    """Fragments for the keys of a text column, in proportion to its size."""
    total = docs.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return max(1, -(-total // text_bytes))


def pack(documents: Iterable[tuple[int, np.ndarray]], fragments: int) -> Iterator[pd.DataFrame]:
    """Rows of packed keys, one for each fragment and each KEYS_PER_PACK keys of the documents."""
    ids, keys, total = [], [], 0
    for doc_id, own in documents:
        if len(own):
            ids.append(doc_id)
            keys.append(own)
            total += len(own)
        if total >= KEYS_PER_PACK:
            yield _packed(ids, keys, fragments)
            ids, keys, total = [], [], 0
    if total:
        yield _packed(ids, keys, fragments)


def _packed(ids: list[int], keys: list[np.ndarray], fragments: int) -> pd.DataFrame:
    flat = np.concatenate(keys)
    owner = np.repeat(np.arange(len(ids), dtype=np.uint32), [len(k) for k in keys])
    part = fragment_of(flat, fragments).astype(np.uint16 if fragments <= 1 << 16 else np.uint32)
    order = np.argsort(part, kind="stable")
    flat, owner, part = flat[order], owner[order], part[order]
    all_ids = np.asarray(ids, np.int64)
    edges = np.flatnonzero(np.diff(part)) + 1
    rows = []
    for start, end in zip([0, *edges], [*edges, len(flat)], strict=True):
        own = owner[start:end]
        first = np.concatenate([[0], np.flatnonzero(np.diff(own)) + 1])
        rows.append((int(part[start]), all_ids[own[first]].tobytes(),
                     np.diff(np.append(first, len(own))).astype(np.uint32).tobytes(), pack_keys(flat[start:end])))
    return pd.DataFrame(rows, columns=["fragment", "ids", "sizes", "keys"])


def unpack_keys(packed: bytes) -> np.ndarray:
    wide = np.zeros((len(packed) // _KEY_BYTES, 8), np.uint8)
    wide[:, :_KEY_BYTES] = np.frombuffer(packed, np.uint8).reshape(-1, _KEY_BYTES)
    return wide.view(np.uint64).ravel()


def pack_keys(keys: np.ndarray) -> bytes:
    return np.ascontiguousarray(keys).view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES].tobytes()


def fragment_of(keys: np.ndarray, fragments: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(fragments)) >> np.uint64(32)


def numbered(keys: np.ndarray, fragment: np.ndarray) -> np.ndarray:
    """Keys as buckets hold them: the low bits, with the fragment's number above."""
    return (keys & np.uint64((1 << 8 * _KEY_BYTES) - 1)) | (fragment << np.uint64(8 * _KEY_BYTES))


class Fragment:
    """All keys of one fragment, one document after another.

    `ids` and `sizes` say whose keys follow each other. A document sent in
    several rows of the input comes several times, unless `merge` is set.
    """

    def __init__(self, rows: pd.DataFrame, merge: bool = False):
        self.number = int(rows["fragment"].iloc[0])
        self.ids = np.frombuffer(b"".join(rows["ids"]), np.int64)
        self.sizes = np.frombuffer(b"".join(rows["sizes"]), np.uint32).astype(np.int64)
        self.keys = unpack_keys(b"".join(rows["keys"]))
        if merge and len(np.unique(self.ids)) < len(self.ids):
            docs = np.repeat(self.ids, self.sizes)
            order = np.lexsort((self.keys, docs))
            docs, keys = docs[order], self.keys[order]
            new = np.ones(len(keys), bool)
            new[1:] = (docs[1:] != docs[:-1]) | (keys[1:] != keys[:-1])
            self.keys = keys[new]
            self.ids, self.sizes = np.unique(docs[new], return_counts=True)

    def by_key(self) -> tuple[np.ndarray, np.ndarray]:
        """An order that brings equal keys together, and where each key's run starts."""
        order = np.argsort(self.keys, kind="stable")
        ordered = self.keys[order]
        return order, np.concatenate([[0], np.flatnonzero(ordered[1:] != ordered[:-1]) + 1])

    def send_back(self, wanted: np.ndarray, fragments: int, notes: np.ndarray | None = None) -> pd.DataFrame:
        """The wanted keys, packed for the buckets of documents that gather them (one note byte each)."""
        owner = np.repeat(np.arange(len(self.ids), dtype=np.uint32), self.sizes)[wanted]
        bucket = (mix(self.ids.view(np.uint64)) % np.uint64(fragments)).astype(np.int64)
        by_bucket, keys_by_bucket = np.argsort(bucket, kind="stable"), np.argsort(bucket[owner], kind="stable")
        kept = np.bincount(owner, minlength=len(self.ids))[by_bucket]
        keys = self.keys[wanted][keys_by_bucket]
        notes = np.zeros(len(keys), np.uint8) if notes is None else notes[wanted][keys_by_bucket]
        ids, sizes, bucket = self.ids[by_bucket], self.sizes[by_bucket], bucket[by_bucket]
        ends = np.concatenate([[0], np.cumsum(kept)])
        edges = np.flatnonzero(np.diff(bucket)) + 1
        rows = [(int(bucket[a]), self.number, ids[a:b].tobytes(), sizes[a:b].astype(np.uint32).tobytes(), kept[a:b].astype(np.uint32).tobytes(),
                 pack_keys(keys[ends[a]:ends[b]]), notes[ends[a]:ends[b]].tobytes()) for a, b in zip([0, *edges], [*edges, len(ids)], strict=True)]
        return pd.DataFrame(rows, columns=["bucket", "fragment", "ids", "sizes", "kept", "keys", "notes"])


class Bucket:
    """The keys that all fragments sent back for one bucket of documents, by document.

    `sizes` counts all keys of a document, `kept` those sent back, which are
    `keys[bounds[k]:bounds[k + 1]]` with their fragment's number on top.
    """

    def __init__(self, rows: pd.DataFrame):
        rows = rows.sort_values("fragment")
        ids, sizes, kept = (np.frombuffer(b"".join(rows[c]), kind) for c, kind in (("ids", np.int64), ("sizes", np.uint32), ("kept", np.uint32)))
        self.ids, place = np.unique(ids, return_inverse=True)
        self.sizes = np.bincount(place, sizes).astype(np.int64)
        self.kept = np.bincount(place, kept).astype(np.int64)
        fragment = np.repeat(rows["fragment"].to_numpy(np.uint64), [len(n) for n in rows["notes"]])
        order = np.argsort(np.repeat(place.astype(np.uint32), kept), kind="stable")
        self.keys = numbered(unpack_keys(b"".join(rows["keys"])), fragment)[order]
        self.notes = np.frombuffer(b"".join(rows["notes"]), np.uint8)[order]
        self.bounds = np.concatenate([[0], np.cumsum(self.kept)])
