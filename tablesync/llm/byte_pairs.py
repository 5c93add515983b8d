"""Byte-level BPE encoding and decoding as a tree reduction.

A text is cut in half until the pieces are short; pieces are encoded on their own and joined
pairwise. A join re-encodes a window around the seam. The window grows until both its ends lie
where the split pattern separates tokens whatever stands further out, so the ids outside it are
proved to be those of the whole text. Joining is associative, and decoding is concatenation up
the same tree. No call into the tokenizer ever sees more than a short piece, except where a text
has no such place at all.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.workers import ship_package

#: How texts are split before merging bytes: contractions, then runs of letters, digits, other signs and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The pattern always separates a character from white space after it, a letter or digit from
#: punctuation after it, and letters from digits. Letters here are Latin, Han, Kana, Hangul and Thai ones.
SEAM = re.compile(
    r"(?<=[^\s])(?=[ \t\n\r])|(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])"
    r"|(?<=[A-Za-z0-9\u4e00-\u9fa5\u3041-\u3096\u30a1-\u30fa\uac00-\ud7a3\u0e01-\u0e30])(?=[.,;:!?()\u3001\u3002\u300c\u300d\uff01\uff0c\uff1a\uff1b\uff1f])"
)
#: Characters in a piece that is encoded in one go, and to either side of a seam at first.
PIECE, REACH = 1000, 32

Encode = Callable[[str], list[int]]


def last_seam(text: str, start: int, end: int) -> int | None:
    """Last place from ``start`` to before ``end`` where tokens are always separate."""
    found = None
    for match in SEAM.finditer(text, start, end):
        found = match.start()
    return found


def first_seam(text: str, start: int, end: int) -> int | None:
    match = SEAM.search(text, start, end)
    return match.start() if match else None


def encode_tree(text: str, encode: Encode, piece: int = PIECE, reach: int = REACH) -> np.ndarray:
    """Ids of ``text``, the same as ``encode`` gives for the whole."""

    def encoded(start: int, end: int) -> np.ndarray:
        return np.array(encode(text[start:end]), "<u4")

    def reduce(start: int, end: int) -> np.ndarray:
        # Without a place to join at, every join would encode all of it again.
        if end - start <= piece or first_seam(text, start + 1, end) is None:
            return encoded(start, end)
        middle = (start + end) // 2
        return join(start, middle, end, reduce(start, middle), reduce(middle, end))

    def join(start: int, middle: int, end: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        width, low, high = reach, None, None
        while low is None:
            low = start if middle - width <= start else last_seam(text, middle - width, middle)
            width *= 2
        width = reach
        while high is None:
            high = end if middle + width >= end else first_seam(text, middle + 1, middle + width)
            width *= 2
        # What the halves say about the window makes way for the window encoded as one.
        kept_left = left[: len(left) - len(encoded(low, middle))] if low > start else left[:0]
        kept_right = right[len(encoded(middle, high)) :] if high < end else right[:0]
        return np.concatenate([kept_left, encoded(low, high), kept_right])

    return reduce(0, len(text))


@lru_cache(maxsize=2)
def load_ranks(path: str):
    """A tokenizer over the ranks in ``path``, without special tokens."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=2)
def token_table(path: str) -> tuple[np.ndarray, np.ndarray]:
    """All tokens' bytes end to end, and where each id's begin."""
    ranks = load_ranks(path)
    tokens = [ranks.decode_single_token_bytes(i) for i in range(ranks.n_vocab)]
    return np.frombuffer(b"".join(tokens), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in tokens])])


def decode_ids(ids: np.ndarray, path: str, piece: int = 1 << 16) -> bytes:
    """Bytes of the tokens, joined in halves."""
    if len(ids) > piece:
        middle = len(ids) // 2
        return decode_ids(ids[:middle], path, piece) + decode_ids(ids[middle:], path, piece)
    table, starts = token_table(path)
    lengths = starts[ids + 1] - starts[ids]
    ends = np.cumsum(lengths)
    if not len(ends):
        return b""
    # Each output byte's place in the table: its token's start plus its distance from the token's first byte.
    return table[np.repeat(starts[ids] - (ends - lengths), lengths) + np.arange(ends[-1])].tobytes()


def map_column(df: DataFrame, column: str, out: str, convert: Callable[[object], bytes]) -> DataFrame:
    """``df`` with the binary column ``out`` made from ``column``, value by value; other columns stay in the JVM."""
    ship_package(df.sparkSession)

    @F.arrow_udf("binary")
    def converted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            yield pa.array([convert(value.as_py()) for value in values], pa.binary())

    return df.withColumn(out, converted(F.col(column)))


def encode_documents(docs: DataFrame, ranks_path: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with the ids of each text in ``ids_col``, as little-endian unsigned 32-bit integers.

    NULL and empty texts have no ids. Rows are converted one by one, so repeated rows and NULL keys
    need no care; a column already named ``ids_col`` is replaced. The file ``ranks_path`` must be on
    every executor.
    """

    def encode(text: str | None) -> bytes:
        return encode_tree(text or "", load_ranks(ranks_path).encode_ordinary).tobytes()

    return map_column(docs, text_col, ids_col, encode)


def decode_documents(docs: DataFrame, ranks_path: str, ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that ``ids_col`` stands for in ``bytes_col``; NULL ids give none."""

    def decode(ids: bytes | None) -> bytes:
        return decode_ids(np.frombuffer(ids or b"", "<u4").astype(np.int64), ranks_path)

    return map_column(docs, ids_col, bytes_col, decode)


def digest_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Number and SHA-256 of each document's ids, and SHA-256 of the bytes decoded from them."""
    decoded = decode_documents(encode_documents(docs.select("doc_id", "text"), ranks_path).drop("text"), ranks_path)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents encoded with the multilingual ranks and decoded again."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return digest_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
