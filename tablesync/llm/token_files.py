"""Token ids of documents as binary shards with constant-time access by document key.

A shard holds the ids of consecutive documents, in ascending key order, as raw little-endian
unsigned 32-bit integers. Its index is a minimal perfect hash: every key of the shard has a slot
of its own and no slot is empty, so the index stores no keys, only a fingerprint per slot by which
foreign keys are told apart, and the document's place. Shards are rows of Parquet files, written
and read by Spark, so they can lie in any store that Spark reaches; their key range is a column, so
a reader that looks for one key skips the others.
"""

from __future__ import annotations

import os
import string
import struct
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.llm.workers import ship_package
from tablesync.session import scratch_path

#: Raw ids in one shard, unless a single document has more.
SHARD_BYTES = 8 << 20
#: Words whose ids a worker remembers; when there are more, only those used since the last time stay.
REMEMBERED_WORDS = 500_000
#: Signs that may follow a word; they are encoded apart from it.
SIGNS = string.punctuation
#: The first character after the Latin letters of Unicode's first blocks.
LATIN_END = "\u0250"

SHARD_SCHEMA = (
    "shard string, part int, n_ids long, first_key long, last_key long, keys binary, offsets binary, "
    "level_bits array<int>, levels binary, fingerprints binary, places binary, ids binary"
)


def mix_bits(keys: np.ndarray, seed: int) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit keys (the finaliser of splitmix64)."""
    x = keys.astype(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Minimal perfect hash of distinct 64-bit keys.

    On each level the keys left over are hashed into a bitmap twice their number. Keys alone on
    their bit stay there, the others go on to the next level. A key's slot is the number of bits
    set before its own.
    """

    def __init__(self, level_bits: Iterable[int], levels: bytes):
        self.level_bits = [int(n) for n in level_bits]
        self.levels = levels
        bits = np.unpackbits(np.frombuffer(levels, np.uint8))
        self._bits = bits.astype(bool)
        self._rank = np.cumsum(bits, dtype=np.int64) - bits

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        sizes, bitmaps = [], []
        while len(keys):
            size = -(-2 * len(keys) // 8) * 8
            at = (mix_bits(keys, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            bitmaps.append(np.packbits(alone))
            keys = keys[~alone[at]]
        return cls(sizes, b"".join(b.tobytes() for b in bitmaps))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key; -1 or any slot for a key that the hash was not built with."""
        found = np.full(len(keys), -1, np.int64)
        left, start = np.arange(len(keys)), 0
        for level, size in enumerate(self.level_bits):
            at = start + (mix_bits(keys[left], level) % np.uint64(size)).astype(np.int64)
            here = self._bits[at]
            found[left[here]] = self._rank[at[here]]
            left, start = left[~here], start + size
        return found


def fingerprint(keys: np.ndarray) -> np.ndarray:
    return (mix_bits(keys, 1 << 20) >> np.uint64(32)).astype("<u4")


def build_shard(name: str, part: int, keys: list[int | None], payloads: list[bytes]) -> dict:
    """One shard of documents in key order. Documents without a key are stored but not indexed."""
    offsets = np.concatenate([[0], np.cumsum([len(p) // 4 for p in payloads])]).astype("<i8")
    known = np.array([k for k in keys if k is not None], np.int64)
    n_null = len(keys) - len(known)
    distinct, first = np.unique(known, return_index=True)
    index = PerfectHash.build(distinct)
    slots = index.slots(distinct)
    fingerprints, places = np.zeros(len(distinct), "<u4"), np.zeros(len(distinct), "<i4")
    fingerprints[slots], places[slots] = fingerprint(distinct), first + n_null
    return {
        "shard": name, "part": part, "n_ids": int(offsets[-1]),
        "first_key": int(known[0]) if len(known) else None, "last_key": int(known[-1]) if len(known) else None,
        "keys": pa.array(keys, pa.int64()).fill_null(0).to_numpy().astype("<i8").tobytes() + n_null.to_bytes(4, "little"),
        "offsets": offsets.tobytes(), "level_bits": index.level_bits, "levels": index.levels,
        "fingerprints": fingerprints.tobytes(), "places": places.tobytes(), "ids": b"".join(payloads),
    }


class Shard:
    """A shard as read back; ``row`` is a mapping of its columns."""

    def __init__(self, row: dict):
        self.n_null = int.from_bytes(row["keys"][-4:], "little")
        self.keys = np.frombuffer(row["keys"][:-4], "<i8")
        self.offsets = np.frombuffer(row["offsets"], "<i8")
        self._index = PerfectHash(row["level_bits"], row["levels"])
        self._fingerprints = np.frombuffer(row["fingerprints"], "<u4")
        self._places = np.frombuffer(row["places"], "<i4")
        self._ids = memoryview(row["ids"])

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Place in the shard of the first document with each key; -1 for keys it does not hold."""
        if not len(self._places):
            return np.full(len(keys), -1)
        slots = self._index.slots(keys)
        held = (slots >= 0) & (self._fingerprints[slots] == fingerprint(keys))
        return np.where(held, self._places[slots], -1)

    def ids_at(self, place: int) -> memoryview:
        """Raw ids of one document."""
        return self._ids[4 * self.offsets[place] : 4 * self.offsets[place + 1]]

    def ids_of(self, key: int) -> np.ndarray | None:
        """Ids of the (first) document with this key, None if the shard has none."""
        place = self.places(np.array([key], np.int64))[0]
        return None if place < 0 else np.frombuffer(self.ids_at(place), "<u4")


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class KnownWords(dict):
    """Ids by word; those of a new word are taken from ``older`` or computed when it is first asked for."""

    def __init__(self, compute: Callable[[str], bytes], older: dict[str, bytes]):
        self._compute, self._older = compute, older

    def __missing__(self, word: str) -> bytes:
        ids = self._older.get(word)
        if ids is None:
            ids = self._compute(word)
        self[word] = ids
        return ids


class WordEncoder:
    """Ids of texts for tokenizers that ignore case and treat words and signs between spaces separately.

    The tokenizer encodes each different word once; its ids are then looked up. Texts are cut at
    spaces and line feeds only, where no token of such a tokenizer can reach across.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        #: What the model gets for each small Latin letter, so that it can be asked directly for words of them.
        self._letters = {ord(c): self._model_input(c) for c in map(chr, range(ord(LATIN_END))) if c.isalpha() and c == c.lower()}
        self._takes_words = self._model_input("wörd") == "wörd".translate(self._letters)
        self._known = KnownWords(self._encode_word, {})

    def _model_input(self, text: str) -> str:
        normalizer, split = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return " ".join(part for part, _ in split.pre_tokenize_str(text)) if split else text

    def _encode_word(self, word: str) -> bytes:
        stem = word.rstrip(SIGNS)
        small = stem.lower()
        if small.isalpha() and max(small) < LATIN_END:
            if small != word:
                return self._known[small] + self._known[word[len(stem) :]]
            if self._takes_words:
                return pack_ids([token.id for token in self._model.tokenize(word.translate(self._letters))])
        return pack_ids(self._tokenizer.encode_batch_fast([word], add_special_tokens=False)[0].ids)

    def encode(self, text: str) -> bytes:
        if len(self._known) > REMEMBERED_WORDS // 2:
            self._known = KnownWords(self._encode_word, dict(self._known))
        return b"".join(map(self._known.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def write_shards(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 1, key_col: str = "doc_id", text_col: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Encode every document and write its ids, ``end_id`` last, as shards in ascending key order.

    NULL texts count as empty. Documents with a NULL key come first and can only be read in
    order. Of documents that share a key, access by key finds the first. The tokenizer file must
    be at ``tokenizer_path`` on every executor.
    """
    ship_package(docs.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer_path), np.array([end_id], "<u4").tobytes()
        name, part, keys, payloads, size = None, 0, [], [], 0

        def shard() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([build_shard(name, part, keys, payloads)], schema=ARROW_SHARD)

        for batch in batches:
            for key, text in zip(batch[0].to_pylist(), batch[1], strict=True):
                # A retried task names its shards anew; only one attempt's files are kept.
                name = name or uuid.uuid4().hex
                ids = encoder.encode(text.as_py() or "") + end
                if keys and size + len(ids) > shard_bytes:
                    yield shard()
                    part, keys, payloads, size = part + 1, [], [], 0
                keys.append(key)
                payloads.append(ids)
                size += len(ids)
        if keys:
            yield shard()

    (
        docs.select(F.col(key_col).cast("long").alias("key"), F.col(text_col).alias("text"))
        .repartitionByRange("key").sortWithinPartitions("key")
        .mapInArrow(pack, SHARD_SCHEMA)
        .write.parquet(path)
    )


ARROW_SHARD = pa.schema([
    ("shard", pa.string()), ("part", pa.int32()), ("n_ids", pa.int64()), ("first_key", pa.int64()), ("last_key", pa.int64()),
    ("keys", pa.binary()), ("offsets", pa.binary()), ("level_bits", pa.list_(pa.int32())), ("levels", pa.binary()),
    ("fingerprints", pa.binary()), ("places", pa.binary()), ("ids", pa.binary()),
])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document in the shards: ``doc_id``, ``start`` (ids before it), ``n_tokens``, ``ids_crc32``.

    Each document with a key is found through its shard's index.
    """
    ship_package(spark)
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(row)
                places = np.arange(len(shard.keys))
                keyed = shard.keys[shard.n_null :]
                # Documents that share a key lie side by side, the first where the index says.
                again = places[shard.n_null :] - np.searchsorted(keyed, keyed) - shard.n_null
                places[shard.n_null :] = shard.places(keyed) + again
                yield pa.RecordBatch.from_pydict({
                    "shard": [row["shard"]] * len(places), "part": pa.array([row["part"]] * len(places), pa.int32()),
                    "doc_id": pa.array(shard.keys, pa.int64(), mask=np.arange(len(places)) < shard.n_null),
                    "within": shard.offsets[places],
                    "n_tokens": shard.offsets[places + 1] - shard.offsets[places],
                    "ids_crc32": pa.array([zlib.crc32(shard.ids_at(p)) for p in places], pa.int64()),
                })

    found = shards.mapInArrow(unpack, "shard string, part int, doc_id long, within long, n_tokens long, ids_crc32 long")
    # One row per shard, so a single task adds them up.
    order = Window.orderBy(F.col("last_key").asc_nulls_first(), F.col("first_key").asc_nulls_first(), "shard", "part")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("shard", "part", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("before"))
    return found.join(starts, ["shard", "part"]).select(
        "doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"
    )


def read_ids(spark: SparkSession, path: str, key: int) -> np.ndarray | None:
    """Ids of one document by its key, None if there is none; reads only shards whose range holds it."""
    holding = spark.read.schema(SHARD_SCHEMA).parquet(path).where((F.col("first_key") <= key) & (F.col("last_key") >= key))
    for row in holding.orderBy("first_key", "shard", "part").toLocalIterator():
        if (ids := Shard(row.asDict()).ids_of(key)) is not None:
            return ids
    return None


def tokenized_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents encoded, written as shards and read back."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    path = scratch_path(spark, "token-shards")
    write_shards(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_documents(spark, path)
