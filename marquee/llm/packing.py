"""Pack tokenised documents into training sequences of fixed length.

Best-two-fit: a sequence is first filled greedily, always with the longest
piece that still fits. If a gap is left, the smallest piece in the sequence
may be exchanged for two unpacked ones that together fill the space more
tightly. Only lengths matter for that, so the packer works on a histogram of
lengths and hands out the actual pieces at the end.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from string import ascii_uppercase
from unicodedata import normalize

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from marquee.llm.storage import Scratch
from marquee.llm.text_arrays import in_chunks

END_OF_DOCUMENT = 1
_MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_PLAIN_WORD = re.compile("[a-zß-öø-ÿ]+")
_CACHED_WORDS = 2_500_000  # about 400 MB in each worker


class WordTokenizer:
    """Token ids of texts, word by word.

    For tokenizers that split text at white space and between letters and
    punctuation. Each distinct word is encoded once and then looked up, which
    is several times faster than encoding running text.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        special = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        # Some combining marks merge with a small letter only, so case matters before one.
        self.needs_case = "|".join(["[\u0300-\u037f]", *(re.escape(x.lower()) for x in special)])
        self.marks = _MARKS.translate(None, "".join(special).encode())
        encode = lambda x: self.tokenizer.encode(x, add_special_tokens=False).ids
        self.ignores_case = all(encode(x) == encode(x.lower()) for x in ascii_uppercase)

        # Words of small letters need no normalising, and a suffix of their tokens tells where they end.
        self.plain, suffix = Tokenizer.from_file(path), getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.plain.normalizer = None
        self.plain.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        letters = [x for x in map(chr, range(256)) if _PLAIN_WORD.fullmatch(x)]
        self.has_ends = bool(suffix) and all(
            encode(x) == self.plain.encode(x, add_special_tokens=False).ids for x in letters)
        if self.has_ends:
            vocabulary = self.tokenizer.get_vocab()
            self.is_end = np.zeros(max(vocabulary.values()) + 1, bool)
            self.is_end[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word, from one pass over all of them: a pass for each takes half as long again."""
        found = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        first_characters = np.fromiter((start for start, _ in found.offsets), np.int64, len(found.offsets))
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        ends = (4 * np.searchsorted(first_characters, np.cumsum(sizes))).tolist()
        ids = array("I", found.ids).tobytes()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def _encode_plain_words(self, words: list[str]) -> list[bytes]:
        """The same for words of small letters, in half the time."""
        if self.has_ends:
            ids = np.array(self.plain.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, "<u4")
            ends = (4 * np.flatnonzero(self.is_end[ids]) + 4).tolist()
            if len(ends) == len(words):
                ids = ids.tobytes()
                return [ids[a:b] for a, b in zip([0, *ends], ends)]
        return self._encode_words(words)

    def _learn(self, words: set[bytes]) -> None:
        """Encode new words; marks at the end of a word have tokens of their own, if they follow a letter.

        Some letters end in a combining mark once they are normalised.
        """
        marked, parts = [], set()
        for word in words:
            stem = word.rstrip(self.marks)
            if len(stem) < len(word) and (stem.isalpha() or normalize("NFC", stem.decode().lower()).isalpha()):
                marks = word[len(stem):]
                marked.append((word, stem, marks))
                parts.update((stem, marks))
            else:
                parts.add(word)
        plain, other = [], []
        for word in parts.difference(self.known):
            text = word.decode()
            (plain if _PLAIN_WORD.fullmatch(text) else other).append((word, text))
        for new, encode in ((plain, self._encode_plain_words), (other, self._encode_words)):
            for at in range(0, len(new), 1000):
                part, texts = zip(*new[at:at + 1000])
                self.known.update(zip(part, encode(texts)))
        self.known.update((word, self.known[stem] + self.known[marks]) for word, stem, marks in marked)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Little-endian 32-bit ids of each text, without special tokens; null is empty."""
        whole = texts.take(pa.array(np.arange(len(texts))))  # a copy, as ascii_lower garbles slices
        texts = pc.fill_null(whole.cast(pa.large_string()), "")
        if self.ignores_case:
            small = pc.ascii_lower(texts)
            texts = pc.if_else(pc.match_substring_regex(small, self.needs_case), texts, small)
        split = pc.ascii_split_whitespace(texts)
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > _CACHED_WORDS:
            self.known.clear()
        self._learn(set(words).difference(self.known))
        ids = pa.array([self.known[word] for word in words], pa.large_binary()).take(coded.indices)
        _, ends, tokens = ids.buffers()
        bounds = np.frombuffer(ends, np.int64)[split.offsets.to_numpy()].tolist() if len(ids) else [0] * len(split.offsets)
        tokens = memoryview(tokens or b"")
        return [tokens[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]


#: Kept between the tasks of a worker, with the words they know.
_tokenizers: dict[str, WordTokenizer] = {}


def token_pieces(docs: DataFrame, tokenizer_file: str, length: int = 4096, text: str = "text",
                 id_col: str = "doc_id", with_ids: bool = False) -> DataFrame:
    """Token pieces of every document, each at most ``length`` tokens long.

    A document's tokens are those of its whole text (none, if it is null or
    empty) and one end-of-document token. Only a document longer than
    ``length`` is cut. ``start`` counts its tokens before the piece and
    ``ids_crc32`` is the CRC-32 of the piece's little-endian 32-bit ids, which
    ``with_ids`` adds as an array.
    """
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_file not in _tokenizers:
            _tokenizers[tokenizer_file] = WordTokenizer(tokenizer_file)
        tokenizer = _tokenizers[tokenizer_file]
        for batch in in_chunks(batches, "text", 1 << 23):
            rows, pieces = [], []
            for i, ids in enumerate(tokenizer.encode(batch.column("text"))):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at:at + 4 * length]
                    rows.append((i, piece, at // 4, len(part) // 4, zlib.crc32(part)))
                    if with_ids:
                        pieces.append(np.frombuffer(part, "<i4"))
            i, piece, start, size, crc = np.array(rows, np.int64).reshape(-1, 5).T
            out = {"id": batch.column("id").take(pa.array(i)), "piece": piece.astype(np.int32),
                   "start": start, "length": size, "ids_crc32": crc}
            if with_ids:
                out["ids"] = pa.array(pieces, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(out)

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return (docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
            .mapInArrow(cut, schema).withColumnRenamed("id", id_col))


class _Lengths:
    """Histogram of unpacked lengths that finds the longest one up to a limit at once."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self.count = np.bincount(lengths, minlength=capacity + 1)
        self.longest = np.maximum.accumulate(np.where(self.count > 0, np.arange(capacity + 1), 0))

    def take(self, length: int) -> None:
        self.count[length] -= 1
        if not self.count[length]:
            end = np.searchsorted(self.longest, length, "right")
            self.longest[length:end] = self.longest[length - 1]

    def give_back(self, length: int) -> None:
        self.count[length] += 1
        if self.count[length] == 1:
            end = np.searchsorted(self.longest, length, "right")
            self.longest[length:end] = length

    def best_two(self, space: int) -> tuple[int, int]:
        """The two unpacked lengths with the largest sum up to ``space``; zeros if there are none."""
        a = np.flatnonzero(self.count[:space // 2 + 1])
        b = self.longest[space - a]
        b = np.where((b == a) & (self.count[a] < 2), self.longest[np.maximum(a - 1, 0)], b)
        total = np.where(b > 0, a + b, 0)
        if not total.any():
            return 0, 0
        i = total.argmax()
        return int(a[i]), int(b[i])


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each length; no sequence exceeds ``capacity``."""
    left = _Lengths(lengths, capacity)
    sequences: list[list[int]] = []
    while left.longest[capacity]:
        filled, gap = [], capacity
        while longest := int(left.longest[gap]):
            left.take(longest)
            filled.append(longest)
            gap -= longest
        if gap and len(filled) > 1:
            smallest = filled[-1]
            pair = left.best_two(gap + smallest)
            if sum(pair) > smallest:
                left.give_back(filled.pop())
                for length in pair:
                    left.take(length)
                    filled.append(length)
        sequences.append(filled)
    sizes = np.fromiter(map(len, sequences), np.int64, len(sequences))
    placed = np.array([x for filled in sequences for x in filled], np.int64)
    ends = np.cumsum(placed)
    firsts = np.repeat(np.cumsum(sizes) - sizes, sizes)
    slots = np.argsort(placed, kind="stable")
    sequence, offset = np.empty((2, len(lengths)), np.int64)
    pieces = np.argsort(lengths, kind="stable")
    sequence[pieces] = np.repeat(np.arange(len(sizes)), sizes)[slots]
    offset[pieces] = (ends - placed - (ends - placed)[firsts])[slots] if len(placed) else placed
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = 4096, pieces_per_task: int = 100_000,
         id_col: str = "doc_id") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Every piece is packed. The pieces are dealt evenly to tasks, and each task
    packs its own; with many thousand pieces in each, what the split wastes is
    one partly filled sequence a task. Sequence ids are unique but have gaps.
    """
    tasks = max(1, -(-pieces.count() // pieces_per_task))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [f for f in frames if len(f)]
        if rows:
            rows = pd.concat(rows).sort_values(["id", "piece"], kind="stable", ignore_index=True)
            sequence, offset = best_two_fit(rows["length"].to_numpy(np.int64), capacity)
            yield rows.assign(sequence_id=sequence + (TaskContext.get().partitionId() << 32), offset=offset)

    kind = pieces.schema[id_col].dataType.simpleString()
    placed = (pieces.select(F.col(id_col).alias("id"), "piece", "start", "length", "ids_crc32")
              .repartition(tasks, F.xxhash64(id_col, "piece"))
              .mapInPandas(place, f"id {kind}, piece int, start long, length long, ids_crc32 long, "
                                  "sequence_id long, offset long"))
    return placed.withColumnRenamed("id", id_col)


def training_sequences(placed: DataFrame, pieces: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Token ids of every sequence with the lengths of its pieces, from pieces made ``with_ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    return (placed.join(pieces.select(id_col, "piece", "ids"), [id_col, "piece"])
            .groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.length").alias("lengths")))


def pack_documents(documents: DataFrame, tokenizer_file: str, length: int = 4096) -> DataFrame:
    """Tokenise whole documents and give every piece its place in a sequence."""
    scratch = Scratch(documents.sparkSession, "packing")
    return pack(scratch.save(token_pieces(documents, tokenizer_file, length), "pieces"), length)
