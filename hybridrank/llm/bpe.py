"""Byte-level BPE encoding and decoding with chunks that documents share.

``TextCodec`` reads a tokenizer's JSON file and gives the ids that the tokenizers library gives for it
without added special tokens.  Texts are cut into chunks where a rolling hash of the last few bytes
hits a pattern, so a passage is cut alike wherever it stands.  Each distinct chunk is encoded once and
reused; around every cut, the text between the last certain token edge on its left and the first one
on its right is encoded anew, so the joined ids are exactly those of the whole text.

A null text is encoded as the empty text.  Rows are independent: null or repeated ids do not matter.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hybridrank.llm import batches as B

#: The split pattern of byte-level BPE with the "ByteLevel" pre-tokenizer.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A cut falls where the low bits of the rolling hash are all zero: every 512 bytes on average.
CHUNK_MASK = np.uint32((1 << 9) - 1)
WINDOW = 8
#: Bytes of chunk texts and ids that a worker keeps before it starts afresh.
CACHE_BYTES = 48 << 20

_GEAR = np.random.default_rng(7).integers(0, 1 << 32, 256, dtype=np.uint32)
_codecs: dict[str, TextCodec] = {}


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file, mapped to the byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _cuts(data: np.ndarray) -> np.ndarray:
    """Offsets at which the rolling hash of the last ``WINDOW`` bytes asks for a cut, never inside a character."""
    if len(data) <= WINDOW:
        return np.zeros(0, np.int64)
    mixed, h = _GEAR[data], np.zeros(len(data) - WINDOW, np.uint32)
    for k in range(WINDOW):
        h = h * np.uint32(0x01000193) + mixed[k: k + len(h)]
    at = np.flatnonzero((h >> np.uint32(9)) & CHUNK_MASK == 0) + WINDOW
    return at[(data[at] & 0xC0) != 0x80]


def _edges(chunk: bytes) -> tuple[int, int]:
    """The first and last certain token edge: a space after a visible ASCII character.  -1 if there is none."""
    i = chunk.find(b" ", 1)
    while i > 0 and not 33 <= chunk[i - 1] <= 126:
        i = chunk.find(b" ", i + 1)
    j = chunk.rfind(b" ", 1)
    while j > 0 and not 33 <= chunk[j - 1] <= 126:
        j = chunk.rfind(b" ", 1, j)
    return i, j


class TextCodec:
    """Encodes and decodes texts with the byte-level BPE vocabulary in a tokenizer's JSON."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        letters = _byte_letters()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in word): i for word, i in spec["model"]["vocab"].items() if word not in special}
        self._bpe = tiktoken.Encoding("vocabulary", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.size = max([*ranks.values(), *special.values()]) + 1
        self._bytes: list[bytes] = [b""] * self.size
        for word, i in [*ranks.items(), *((k.encode(), v) for k, v in special.items())]:
            self._bytes[i] = word
        self._chunks: dict[bytes, tuple[bytes, bytes, bytes] | None] = {}
        self._seams: dict[bytes, bytes] = {}
        self._held = 0

    def encode_whole(self, text: str) -> np.ndarray:
        """The ids of ``text``, without reuse of chunks."""
        return self._bpe.encode_to_numpy(text, allowed_special="all").astype(np.uint32, copy=False)

    def _encode(self, text: bytes) -> bytes:
        return self.encode_whole(text.decode()).tobytes() if text else b""

    def _parts(self, chunk: bytes) -> tuple[bytes, bytes, bytes] | None:
        """The text before the first certain edge, the ids up to the last one, and the text after it."""
        i, j = _edges(chunk)
        return None if i < 0 else (chunk[:i], self._encode(chunk[i:j]), chunk[j:])

    def encode(self, text: bytes) -> np.ndarray:
        """The ids of ``text``, chunk by chunk; equal to ``encode_whole``."""
        cuts = _cuts(np.frombuffer(text, np.uint8)).tolist()
        out, open_text = [], []
        for a, b in zip([0, *cuts], [*cuts, len(text)]):
            chunk = text[a:b]
            parts = self._chunks.get(chunk, 0)
            if parts == 0:
                parts = self._chunks[chunk] = self._parts(chunk)
                self._held += 2 * len(chunk) + (len(parts[1]) if parts else 0) + 400
            if parts is None:
                open_text.append(chunk)
                continue
            head, ids, tail = parts
            open_text.append(head)
            out += [self._seam(b"".join(open_text)), ids]
            open_text = [tail]
        out.append(self._seam(b"".join(open_text)))
        if self._held > CACHE_BYTES:
            self._chunks, self._seams, self._held = {}, {}, 0
        return np.frombuffer(b"".join(out), np.uint32)

    def _seam(self, text: bytes) -> bytes:
        ids = self._seams.get(text)
        if ids is None:
            ids = self._seams[text] = self._encode(text)
            self._held += len(text) + len(ids) + 200
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, special tokens included; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self._bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


def codec(tokenizer_json: str) -> TextCodec:
    """This process's codec for a vocabulary, built on first use."""
    if tokenizer_json not in _codecs:
        _codecs[tokenizer_json] = TextCodec(tokenizer_json)
    return _codecs[tokenizer_json]


def load_tokenizer(spark: SparkSession, path: str):
    """The tokenizer file's text, sent once to every executor.  Its size is that of a vocabulary, not of the data."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encode_texts(spark: SparkSession, docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``docs`` with ``token_ids``, the ids of each whole ``text``."""
    vocabulary = load_tokenizer(spark, tokenizer_path)

    def compute(texts: pa.Array) -> list[pa.Array]:
        encode = codec(vocabulary.value).encode
        ids = [encode(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in texts]
        offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids], dtype=np.int64)]).astype(np.int32)
        values = np.concatenate(ids) if ids else np.zeros(0, np.uint32)
        return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int32)))]

    return B.append_columns(docs, ["text"], [B.column("token_ids", T.ArrayType(T.IntegerType()))], compute)


def decode_ids(spark: SparkSession, encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``encoded`` with ``decoded_text``, the text of each row's ``token_ids``; null ids give an empty text."""
    vocabulary = load_tokenizer(spark, tokenizer_path)

    def compute(ids: pa.Array) -> list[pa.Array]:
        decode = codec(vocabulary.value).decode
        return [pa.array([decode(row.values.to_numpy(zero_copy_only=False)) if row.is_valid else "" for row in ids], pa.string())]

    return B.append_columns(encoded, ["token_ids"], [B.column("decoded_text", T.StringType())], compute)
