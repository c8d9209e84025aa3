"""Byte-pair encoding and decoding of whole documents with a published vocabulary.

A word is a contiguous array of parts with the merge ranks of neighbouring parts: the lowest rank is
found by a scan, the boundary between its two parts is deleted, and only the ranks beside it are looked
up again. The new words of a batch take these steps side by side, as rows of one numpy array, and each
Python worker remembers recent ones. The ids are those of the ``tokenizers`` library for the same file,
in about a tenth of its time.

Null texts encode to no ids. Extra columns pass through; a column named as the output is replaced.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterable
from functools import cached_property, lru_cache
from itertools import chain
from unicodedata import category, normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fieldbook.sources.tables import read_table

VOCABULARY_FILE = "word_bpe_49k.json"
NO_RANK = 1 << 60
# Words up to this many bytes are merged by scanning; a heap keeps longer ones from quadratic time.
ROW_BYTES = 96
# Text that is split and encoded at once; it bounds the memory for places in it.
SLICE_BYTES = 4_000_000
# Words merged side by side.
BLOCK_WORDS = 4096
# A Latin letter before punctuation other than an apostrophe: words always end there, whatever surrounds them.
WORD_END = r"([a-zA-ZÀ-ÖØ-öø-ÿ])([!-&(-/:-@\[-`{-~])"
# Up to here every character is known to all versions of Unicode in use.
LONG_KNOWN = "\u0377"


def default_vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others follow from U+0100 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class WordCodec:
    """Encodes texts to ids and back for one vocabulary file with word-end marks.

    ``remembered`` bounds the words whose ids are kept between batches.
    """

    def __init__(self, path: str, remembered: int = 250_000):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocabulary, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = [""] * (1 + max([*vocabulary.values(), *self.special.values()]))
        for name, i in [*vocabulary.items(), *self.special.items()]:
            self.names[i] = name
        letters = byte_letters()
        self.inner = np.array([vocabulary[c] for c in letters], np.int64)
        self.last = np.array([vocabulary[c + end] for c in letters], np.int64)
        pairs = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in spec["model"]["merges"]], np.int64)
        self.rank_at = np.argsort(pairs)
        self.pairs = pairs[self.rank_at]
        self.merged = np.array([vocabulary[a + b] for a, b in spec["model"]["merges"]], np.int64)
        self.path = path
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words_of = regex.compile(split["pattern"]["Regex"]).findall
        self.remembered = remembered
        self.chunks: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    @cached_property
    def library(self) -> Tokenizer:
        """The library's own encoder, loaded only where a text needs it."""
        return Tokenizer.from_file(self.path)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of parts, NO_RANK where they don't merge or one is missing (-1)."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (left >= 0), self.rank_at[at], NO_RANK)

    def _merge_short(self, words: list[bytes]) -> list[bytes]:
        """Merge words of similar length side by side, one row of parts and ranks for each."""
        sizes = np.array([len(w) for w in words])
        width = int(sizes.max()) + 1
        filled = np.arange(width) < sizes[:, None]
        parts = np.full((len(words), width), -1, np.int64)
        raw = np.frombuffer(b"".join(words), np.uint8)
        parts[filled] = self.inner[raw]
        parts[np.arange(len(words)), sizes - 1] = self.last[raw[np.cumsum(sizes) - 1]]
        ranks = self._ranks(parts[:, :-1], parts[:, 1:])
        done, rows, column = parts.copy(), np.arange(len(words)), np.arange(width)
        while len(rows):
            at = ranks.argmin(1)
            low = ranks[np.arange(len(rows)), at]
            going = low < NO_RANK
            if not going.all():
                done[rows[~going], :parts.shape[1]] = parts[~going]
                rows, parts, ranks, at, low = (x[going] for x in (rows, parts, ranks, at, low))
                if not len(rows):
                    break
            row = np.arange(len(rows))
            parts[row, at] = self.merged[low]
            # Deleting the boundary after part `at` moves all later parts and ranks one place down.
            keep = column[:parts.shape[1]] != (at + 1)[:, None]
            parts = parts[keep].reshape(len(rows), -1)
            ranks = ranks[keep[:, 1:]].reshape(len(rows), -1)
            done[rows, parts.shape[1]] = -1
            if not ranks.shape[1]:
                done[rows, :parts.shape[1]] = parts
                break
            before, after = np.maximum(at - 1, 0), np.minimum(at, ranks.shape[1] - 1)
            for i in (before, after):
                ranks[row, i] = self._ranks(parts[row, i], parts[row, i + 1])
        counts = (done >= 0).sum(1)
        flat, ends = done[done >= 0].astype("<u4").tobytes(), np.cumsum(counts) * 4
        return [flat[e - 4 * n:e] for e, n in zip(ends.tolist(), counts.tolist())]

    def _merge_long(self, word: bytes) -> bytes:
        """The same merges in the same order for a very long word, in n log n steps."""
        parts = self.inner[np.frombuffer(word, np.uint8)].tolist()
        parts[-1] = int(self.last[word[-1]])
        n = len(parts)
        after, before = [*range(1, n), -1], [*range(-1, n - 1)]
        first = self._ranks(np.array(parts[:-1]), np.array(parts[1:])).tolist()
        heap = [(rank, i) for i, rank in enumerate(first) if rank < NO_RANK]
        heapq.heapify(heap)
        current = dict(enumerate(first))
        while heap:
            rank, i = heapq.heappop(heap)
            if parts[i] < 0 or current.get(i) != rank:
                continue
            j = after[i]
            parts[i], parts[j] = int(self.merged[rank]), -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            current.pop(j, None)
            for left in (before[i], i):
                if left >= 0:
                    right = after[left]
                    found = NO_RANK if right < 0 else int(self._ranks(np.array([parts[left]]), np.array([parts[right]]))[0])
                    current[left] = found
                    if found < NO_RANK:
                        heapq.heappush(heap, (found, left))
        return np.array([p for p in parts if p >= 0], "<u4").tobytes()

    def _merge(self, words: set[str]) -> dict[str, bytes]:
        """The ids of distinct words; blocks of similar length keep the rows short."""
        raw = sorted(((w.encode(), w) for w in words), key=lambda x: len(x[0]))
        short = [x for x in raw if len(x[0]) <= ROW_BYTES]
        out = {w: self._merge_long(b) for b, w in raw[len(short):]}
        for i in range(0, len(short), BLOCK_WORDS):
            block = short[i:i + BLOCK_WORDS]
            out.update(zip((w for _, w in block), self._merge_short([b for b, _ in block])))
        return out

    def _learn(self, chunks: list[str]) -> list[bytes]:
        """The ids of each distinct chunk of text without white space."""
        if len(self.chunks) > self.remembered:
            self.older, self.chunks = self.chunks, {}
        alone: dict[str, str] = {}
        words: dict[str, list[str]] = {}
        found = list(map(self.chunks.get, chunks))
        for chunk in [c for c, ids in zip(chunks, found) if ids is None]:
            if (known := self.older.get(chunk)) is not None:
                self.chunks[chunk] = known
            elif chunk in self.special:
                self.chunks[chunk] = np.array([self.special[chunk]], "<u4").tobytes()
            elif chunk.isascii():
                if chunk.isalpha():
                    alone[chunk] = chunk.lower()
                else:
                    words[chunk] = self.words_of(chunk.lower())
            elif max(chunk) > LONG_KNOWN and any(category(c) == "Cn" for c in chunk):
                # Characters newer than Python's Unicode tables: their class is known to the library.
                self.chunks[chunk] = np.array(self.library.encode(chunk, add_special_tokens=False).ids, "<u4").tobytes()
            else:
                words[chunk] = self.words_of(normalize("NFC", chunk).replace("Σ", "σ").lower())
        ids = self._merge({*alone.values(), *chain.from_iterable(words.values())})
        self.chunks.update((chunk, ids[word]) for chunk, word in alone.items())
        self.chunks.update((chunk, b"".join([ids[w] for w in own])) for chunk, own in words.items())
        return [self.chunks[c] if ids is None else ids for c, ids in zip(chunks, found)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in one array, and where each text's ids end; a null text has none."""
        places = np.concatenate([[0], np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))])
        parts, first = [(np.zeros(0, "<u4"), np.zeros(0, np.int64))], 0
        while first < len(texts):
            after = max(first + 1, int(np.searchsorted(places, places[first] + SLICE_BYTES, "right")) - 1)
            parts.append(self._encode(texts[first:after]))
            first = after
        pa.default_memory_pool().release_unused()
        return np.concatenate([ids for ids, _ in parts]), np.cumsum(np.concatenate([counts for _, counts in parts]))

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids, and how many each text has.

        No word spans white space, so Arrow splits the texts and Python sees each distinct chunk once.
        """
        texts = texts.fill_null("")
        if pc.any(pc.match_substring(texts, "<|")).as_py():
            for special in self.special:
                texts = pc.replace_substring(texts, special, f" {special} ")
        else:
            texts = pc.replace_substring_regex(pc.ascii_lower(texts), WORD_END, r"\1 \2")
        split = pc.ascii_split_whitespace(texts)
        chunks = split.flatten().dictionary_encode()
        known = pa.array(self._learn(chunks.dictionary.to_pylist()), pa.large_binary()).take(chunks.indices)
        _, ends, ids = known.buffers()
        ends = np.frombuffer(ends, np.int64, len(known) + 1) // 4 if len(known) else np.zeros(1, np.int64)
        ids = np.frombuffer(ids, "<u4", ends[-1]) if ends[-1] else np.zeros(0, "<u4")
        return ids, np.diff(ends[split.offsets.to_numpy() - split.offsets[0].as_py()])

    def decode(self, ids: Iterable[int]) -> str:
        """The names of the ids, special ones included, joined by spaces as the vocabulary has no decoder."""
        return " ".join(map(self.names.__getitem__, ids))


@lru_cache(maxsize=2)
def codec(path: str) -> WordCodec:
    """One codec for each file and Python worker, so that its remembered words serve all tasks."""
    return WordCodec(path)


def encode_documents(docs: DataFrame, vocabulary: str | None = None, text: str = "text", into: str = "ids") -> DataFrame:
    """Add the ids of each whole text as an array of integers."""
    path = vocabulary or default_vocabulary()

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids, ends = codec(path).encode(texts)
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(ids.view("<i4")))

    return docs.withColumn(into, encode(text))


def decode_documents(docs: DataFrame, vocabulary: str | None = None, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Add the text that each array of ids stands for; a null array gives an empty text."""
    path = vocabulary or default_vocabulary()

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        flat, names = lists.flatten().to_numpy(zero_copy_only=False), codec(path)
        ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        return pa.array((names.decode(part.tolist()) for part in np.split(flat, ends)[:-1]), pa.string(), size=len(lists))

    return docs.withColumn(into, decode(ids))


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's ids and of the text decoded from them: a check of any other encoder.

    ``doc_id``, ``n_tokens``, SHA-256 of the ids in decimal joined by spaces, SHA-256 of the decoded text.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    coded = decode_documents(encode_documents(docs)).drop("text")
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
