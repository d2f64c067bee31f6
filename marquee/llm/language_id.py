"""Language of documents and of the spans of mixed-language text.

Every word gets a score in each language from the byte trigrams of the
language's training text. The script of the word's letters narrows the
languages that may score. The Viterbi algorithm then finds the sequence of
languages with the highest total score, less a penalty for every switch, so
that one odd word does not break a sentence into pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from marquee.llm.text_arrays import Words, in_chunks
from marquee.session import make_importable_on_workers

UNDETERMINED = "und"
TRIGRAM_BINS = 1 << 15
_LETTER = regex.compile(r"\p{L}")

#: First code point of each script's range; letters outside the named scripts form one more group.
SCRIPT_RANGES = (
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"),
    (0x0590, "Hebrew"), (0x0600, "Arabic"), (0x0900, "Indic"), (0x0E00, "Thai and Lao"),
    (0x1100, "Hangul"), (0x1200, "other"), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "other"),
    (0x3040, "Kana"), (0x3100, "other"), (0x3400, "Han"), (0xA000, "other"), (0xAC00, "Hangul"),
    (0xD800, "other"),
)
SCRIPTS = sorted({name for _, name in SCRIPT_RANGES})


@dataclass
class LanguageModel:
    """``scores[bin, i]`` is the log probability of a trigram in ``languages[i]``;
    ``allowed[script, i]`` tells whether the language is written in the script."""

    languages: list[str]
    scores: np.ndarray
    allowed: np.ndarray


def _lowered(column: pa.Array) -> list[bytes]:
    return [b"" if x is None else x.lower().encode() for x in column.to_pylist()]


def _trigram_bins(data: np.ndarray) -> np.ndarray:
    """Bin of the trigram that starts at each byte; the last two wrap round."""
    x = data.astype(np.uint32)
    code = x | (np.roll(x, -1) << np.uint32(8)) | (np.roll(x, -2) << np.uint32(16))
    return (code * np.uint32(2654435761)) >> np.uint32(17)


def _scripts(data: np.ndarray) -> np.ndarray:
    """Script number of the character that starts at each byte, -1 for bytes that start no letter."""
    x = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.int32)
    a, b, c, d = x[:-3], x[1:-2] & 63, x[2:-1] & 63, x[3:] & 63
    point = np.where(a < 0x80, a, np.where(a < 0xE0, (a & 31) << 6 | b, np.where(
        a < 0xF0, (a & 15) << 12 | b << 6 | c, (a & 7) << 18 | b << 12 | c << 6 | d)))
    ranges = np.array([start for start, _ in SCRIPT_RANGES])
    numbers = np.array([SCRIPTS.index(name) for _, name in SCRIPT_RANGES])
    out = numbers[np.searchsorted(ranges, point, "right") - 1]
    ascii_letter = (a | 32 >= ord("a")) & (a | 32 <= ord("z"))
    return np.where((a < 0x80) & ~ascii_letter | (a & 0xC0 == 0x80), -1, out)


def _word_scripts(words: Words) -> np.ndarray:
    """Script of each word's letters (the highest number, if it mixes them), -1 without letters."""
    if not len(words.starts):
        return np.zeros(0, np.int64)
    return np.maximum.reduceat(_scripts(words.data), words.starts)


def train(labelled: DataFrame, text: str = "text", language: str = "lang", id_col: str = "doc_id",
          docs_per_language: int = 4000) -> LanguageModel:
    """Count trigrams and scripts per language in labelled documents.

    At most about ``docs_per_language`` documents of each language are read,
    chosen by a hash of the id; languages with fewer are used whole. The model
    has a fixed number of trigram bins per language, which bounds what the
    driver receives. Rows with a null text or language do not take part.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(language).isNotNull())
    sizes = {r[0]: r[1] for r in rows.groupBy(language).count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((TRIGRAM_BINS, 0), np.float32), np.zeros((len(SCRIPTS), 0), bool))
    share = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, min(1.0, docs_per_language / n))])
    picked = rows.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) < share[F.col(language)] * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in in_chunks(batches, "text", 1 << 21):
            names = np.array(batch.column("lang").to_pylist(), object)
            texts = np.array(_lowered(batch.column("text")), object)
            for name in set(names):
                words = Words(list(texts[names == name]))
                found = _scripts(words.data)
                total = totals.setdefault(name, np.zeros(TRIGRAM_BINS + len(SCRIPTS), np.int64))
                total[:TRIGRAM_BINS] += np.bincount(_trigram_bins(words.data), minlength=TRIGRAM_BINS)
                total[TRIGRAM_BINS:] += np.bincount(found[found >= 0], minlength=len(SCRIPTS))
        for name, total in totals.items():
            (used,) = np.nonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": [name] * len(used), "bin": used, "n": total[used]})

    counts = (picked.select(F.col(text).alias("text"), F.col(language).alias("lang"))
              .mapInArrow(count, "lang string, bin long, n long")
              .groupBy("lang", "bin").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(sizes)
    table = np.zeros((TRIGRAM_BINS + len(SCRIPTS), len(languages)))
    column = counts["lang"].map({name: i for i, name in enumerate(languages)})
    table[counts["bin"].to_numpy(np.int64), column.to_numpy(np.int64)] = counts["n"]
    trigrams, scripts = table[:TRIGRAM_BINS] + 0.1, table[TRIGRAM_BINS:]
    return LanguageModel(languages, np.log(trigrams / trigrams.sum(0)).astype(np.float32),
                         scripts > 0.01 * scripts.sum(0))


def _word_scores(words: Words, model: LanguageModel) -> np.ndarray:
    """Score of each word in each language; languages not written in its script are ruled out."""
    out = np.zeros((len(words.starts), len(model.languages)), np.float32)
    bins, step = _trigram_bins(words.data), 1 << 16
    for at in range(0, len(out), step):  # a word's trigrams run from the space before it to its end
        starts, ends = words.starts[at:at + step] - 1, words.ends[at:at + step] - 1
        first, last = starts[0], ends[-1]
        scores = np.add.accumulate(model.scores[bins[first:last]], 0, np.float64)
        scores = np.concatenate([np.zeros((1, scores.shape[1])), scores])
        out[at:at + step] = scores[ends - first] - scores[starts - first]
    script = _word_scripts(words)
    out[script < 0] = 0
    ruled_out = ~model.allowed & model.allowed.any(1, keepdims=True)
    out[(script >= 0)[:, None] & ruled_out[script]] -= 1e4
    return out


def _best_languages(scores: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi path of every text at once: step t handles word t of all texts that have one."""
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    firsts, active = bounds[:-1][order], np.searchsorted(-sizes[order], -np.arange(1, sizes.max(initial=0) + 1), "right")
    came_from = np.zeros(scores.shape, np.uint16)
    own, total = np.arange(scores.shape[1], dtype=np.uint16), np.zeros((len(order), scores.shape[1]), np.float64)
    for t, n in enumerate(active.tolist()):
        live, at = total[:n], firsts[:n] + t
        if t:
            best = live.argmax(1)
            top = live[np.arange(n), best][:, None] - penalty
            came_from[at] = np.where(live >= top, own, best[:, None])
            np.maximum(live, top, out=live)
            live -= live.max(1, keepdims=True)
        live += scores[at]
    path, state = np.zeros(len(scores), np.int64), total.argmax(1)
    for t in range(len(active) - 1, -1, -1):
        at = firsts[:active[t]] + t
        path[at] = state[:active[t]]
        if t:
            state[:active[t]] = came_from[at, path[at]]
    return path


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", id_col: str = "doc_id",
             switch_penalty: float = 15.0, keep_columns: bool = False) -> DataFrame:
    """Language, certainty and language spans of every document.

    Returns the id, ``lang_pred``, ``score`` and ``spans``, an array of
    (lang, first_word, n_words). With ``keep_columns`` all columns of ``docs``
    come first, but for those of the same three names. ``lang_pred`` is the language that holds most
    of the words' bytes, the first in alphabetical order on ties, and
    ``score`` its share, from 0 to 1. A null text, a text without letters and
    a model without languages give 'und', 0 and no spans. Only the text is
    looked at. The whole text counts, however long.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    found = ("lang_pred", "score", "spans")
    kept = [c for c in docs.columns if c not in found] if keep_columns else [id_col]
    places = [f"c{i}" for i in range(len(kept))]  # own names, as a column of docs may have any

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in in_chunks(batches, "text", 1 << 21):
            texts = _lowered(batch.column("text"))
            known = np.array([bool(model.languages) and x is not None and bool(_LETTER.search(x))
                              for x in batch.column("text").to_pylist()], bool)
            words = Words([x if k else b"" for x, k in zip(texts, known)])
            weights = np.where(_word_scripts(words) >= 0, words.ends - words.starts, 0)
            doc = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
            path = np.zeros(0, np.int64)
            if known.any():
                path = _best_languages(_word_scores(words, model), words.bounds, switch_penalty)
            width = len(names)
            held = np.bincount(doc * width + path, weights, len(texts) * width).reshape(-1, width)
            winner = np.where(known, held.argmax(1), width - 1)
            score = np.where(known, held.max(1) / np.maximum(held.sum(1), 1), 0.0)
            new = np.flatnonzero(np.diff(doc * width + path, prepend=-1))
            sizes = np.diff(np.append(new, len(path)))
            spans = pa.StructArray.from_arrays(
                [pa.array(names[path[new]], pa.string()), pa.array(new - words.bounds[doc[new]], pa.int32()),
                 pa.array(sizes, pa.int32())], ["lang", "first_word", "n_words"])
            offsets = np.searchsorted(doc[new], np.arange(len(texts) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column("text" if c == text else at) for c, at in zip(kept, places)),
                 pa.array(names[winner], pa.string()), pa.array(score),
                 pa.ListArray.from_arrays(pa.array(offsets), spans)], [*places, *found])

    added = StructType.fromDDL("lang_pred string, score double, spans array<struct<lang: string, first_word: int, n_words: int>>")
    schema = StructType([*(StructField(at, docs.schema[c].dataType) for c, at in zip(kept, places)), *added])
    rows = docs.select(F.col(text).alias("text"), *[F.col(c).alias(at) for c, at in zip(kept, places) if c != text])
    return rows.mapInArrow(label, schema).toDF(*kept, *found)


def held_out_fold(id_col: str = "doc_id", folds: int = 5):
    """Fold of a row from the CRC-32 of its id as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def predict_documents(documents: DataFrame) -> DataFrame:
    """Train on four fifths of the labelled documents and label all of them.

    ``held_out`` marks the fifth that training never saw.
    """
    make_importable_on_workers(documents.sparkSession)
    model = train(documents.where(held_out_fold() != 0))
    return (identify(documents, model)
            .select("doc_id", (held_out_fold() == 0).alias("held_out"), "lang_pred", "score", "spans"))
