"""Language spans of mixed text: script ranges, per-word scores and a Viterbi path.

A model holds, for each language, log probabilities of hashed three-byte grams within
words and the scripts its texts use. Each word of a text is scored for the languages that
write its script. The path through the words with the highest total score, less a
penalty for every change of language, labels each word, and runs of one label are the
spans. A short foreign name therefore stays part of its surroundings, while an inserted
sentence becomes a span of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehop.llm.documents import ids_and_texts
from ratehop.llm.text_arrays import Words, slices, split_words
from ratehop.session import table_path

GRAM_BITS = 16
SWITCH_PENALTY = 16.0
FOREIGN_SCRIPT = -20.0
MIN_SCRIPT_SHARE = 0.01
MAX_TRAINING_DOCS = 20_000
UNKNOWN = "und"
NOT_LETTERS = bytes(b for b in range(128) if not 97 <= b < 123)

# First code points of script ranges, ascending, and the script from there on.
SCRIPT_STARTS = (
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0780, "other"), (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "gurmukhi"),
    (0x0A80, "gujarati"), (0x0B00, "oriya"), (0x0B80, "tamil"), (0x0C00, "telugu"), (0x0C80, "kannada"),
    (0x0D00, "malayalam"), (0x0D80, "sinhala"), (0x0E00, "thai"), (0x0E80, "lao"), (0x0F00, "tibetan"),
    (0x1000, "myanmar"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "ethiopic"), (0x1400, "other"),
    (0x1780, "khmer"), (0x1800, "mongolian"), (0x18B0, "other"), (0x1E00, "latin"), (0x1F00, "greek"),
    (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"), (0xA000, "other"),
    (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"), (0x20000, "han"),
)
SCRIPTS = sorted({name for _, name in SCRIPT_STARTS})
STARTS = np.array([start for start, _ in SCRIPT_STARTS])
SCRIPT_OF_RANGE = np.array([SCRIPTS.index(name) for _, name in SCRIPT_STARTS])
COUNTS = "lang string, script boolean, code int, n bigint"
SPANS = "array<struct<lang:string,begin:int,finish:int>>"
LABELS = f"doc_id bigint, lang_pred string, score double, spans {SPANS}"


class LanguageModel(NamedTuple):
    languages: list[str]
    grams: np.ndarray  # language x hashed gram: log probability, relative to their mean
    writes: np.ndarray  # language x script: whether the language uses it


def word_scripts(words: Words) -> np.ndarray:
    """The script of each word's first letter, from its UTF-8 bytes."""
    data = np.concatenate([words.data, np.zeros(4, np.uint8)]).astype(np.int64)
    b0, b1, b2, b3 = (data[words.start + k] for k in range(4))
    tail = b1 & 63
    point = np.where(b0 < 0x80, b0, ((b0 & 31) << 6) | tail)
    point = np.where(b0 >= 0xE0, ((b0 & 15) << 12) | tail << 6 | b2 & 63, point)
    point = np.where(b0 >= 0xF0, ((b0 & 7) << 18) | tail << 12 | (b2 & 63) << 6 | b3 & 63, point)
    return SCRIPT_OF_RANGE[np.searchsorted(STARTS, point, "right") - 1]


def gram_codes(words: Words) -> np.ndarray:
    """Hashed three-byte gram that ends at each byte (and one past the last); bytes between words count as blank."""
    inside = np.zeros(len(words.data) + 1, np.int8)
    inside[words.start] += 1
    np.subtract.at(inside, words.end, 1)
    letters = np.zeros(len(words.data) + 3, np.uint32)
    letters[2:-1] = np.where(np.cumsum(inside[:-1]), words.data, 0)
    middle = letters[1:-1]
    gram = letters[2:] | middle << np.uint32(8) | np.where(middle > 0, letters[:-2], 0).astype(np.uint32) << np.uint32(16)
    return (gram * np.uint32(2654435761)) >> np.uint32(32 - GRAM_BITS)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    grams: dict[str, np.ndarray] = {}
    scripts: dict[str, np.ndarray] = {}
    for batch in slices(batches):
        words = split_words(batch.column("text"), NOT_LETTERS, lower=True)
        codes, script = gram_codes(words), word_scripts(words)
        for i, lang in enumerate(batch.column("lang").to_pylist()):
            a, b = words.first[i], words.first[i + 1]
            if a < b:
                own = codes[words.start[a] : words.end[b - 1] + 1]
                grams[lang] = grams.get(lang, 0) + np.bincount(own, minlength=1 << GRAM_BITS)
                scripts[lang] = scripts.get(lang, 0) + np.bincount(script[a:b], minlength=len(SCRIPTS))
    for kind, found in ((False, grams), (True, scripts)):
        for lang, n in found.items():
            at = np.flatnonzero(n)
            yield pa.record_batch(
                [pa.array([lang] * len(at)), pa.array([kind] * len(at)), pa.array(at.astype(np.int32)), pa.array(n[at])],
                names=["lang", "script", "code", "n"],
            )


def fit_languages(labelled: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> LanguageModel:
    """Learn a model from rows with ``doc_id``, ``text`` and ``lang``; null languages are left out.

    At most about ``max_docs`` rows are used, chosen by a hash of their id. What reaches the
    driver are counts per language and hashed gram, not texts.
    """
    labelled = labelled.where("lang IS NOT NULL").select("doc_id", "lang", "text")
    rows = labelled.select("lang").count()
    if rows > max_docs:
        labelled = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1e6 * max_docs / rows))
    counts = labelled.mapInArrow(_counted, COUNTS).groupBy("lang", "script", "code").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    grams = np.full((len(languages), 1 << GRAM_BITS), 0.5)
    writes = np.zeros((len(languages), len(SCRIPTS)))
    for (lang, script), own in counts.groupby(["lang", "script"]):
        (writes if script else grams)[languages.index(lang), own["code"]] += own["n"]
    if languages:
        grams = np.log(grams / grams.sum(axis=1, keepdims=True))
        grams -= grams.mean(axis=0)
        writes = writes >= MIN_SCRIPT_SHARE * writes.sum(axis=1, keepdims=True)
    return LanguageModel(languages, grams.astype(np.float32), writes > 0)


def word_scores(words: Words, model: LanguageModel) -> np.ndarray:
    """Log score of every word for every language."""
    codes, script = gram_codes(words), word_scripts(words)
    edges = np.stack([words.start, words.end + 1], axis=1).ravel()
    edges[-1:] = np.minimum(edges[-1:], len(codes))
    if len(edges) and edges[-1] == len(codes):
        codes = np.append(codes, codes[:1])
    scores = np.stack([np.add.reduceat(grams[codes], edges)[::2] for grams in model.grams], axis=1)
    allowed = model.writes[:, script].T
    known = allowed.any(axis=1)
    return np.where(known[:, None], np.where(allowed, scores, np.minimum(scores, 0) + FOREIGN_SCRIPT), 0)


def may_switch(scores: np.ndarray, first: np.ndarray, best: np.ndarray, penalty: float) -> np.ndarray:
    """Texts in which some run of words gains more than ``penalty`` over the best single language."""
    text = np.repeat(np.arange(len(best)), np.diff(first))
    gain = scores - np.take_along_axis(scores, best[text][:, None], axis=1)
    total = np.vstack([np.zeros(scores.shape[1]), np.cumsum(gain, axis=0, dtype=np.float64)])
    before, after = total[:-1], total[1:]
    drop = (np.abs(gain).sum(axis=0).max() + 1) * text[:, None]
    lowest = np.minimum.accumulate(before - drop, axis=0) + drop
    found = np.zeros(len(best), bool)
    found[text[((after - lowest) > penalty).any(axis=1)]] = True
    return found


def viterbi(scores: np.ndarray, penalty: float) -> list[int]:
    """The language index of each word on the best path."""
    value, came = [0.0] * scores.shape[1], []
    for row in scores.tolist():
        top = max(value)
        source, jump = value.index(top), top - penalty
        came.append((source, [v >= jump for v in value]))
        value = [(v if v >= jump else jump) + s for v, s in zip(value, row)]
    at, path = value.index(max(value)), []
    for source, stays in reversed(came):
        path.append(at)
        at = at if stays[at] else source
    return path[::-1]


def _labelled(model, penalty: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: LanguageModel = model.value
        for batch in slices(batches):
            words = split_words(batch.column("text"), NOT_LETTERS, lower=True)
            n, first = np.diff(words.first), words.first
            full = np.flatnonzero(n)
            rows = [(UNKNOWN, 0.0, [])] * batch.num_rows
            if len(full) and own.languages:
                scores = word_scores(words, own)
                best = np.add.reduceat(scores, first[full], axis=0).argmax(axis=1)
                mixed = may_switch(scores, np.append(first[full], first[-1]), best, penalty)
                length = words.end - words.start
                for i, lang, switches in zip(full.tolist(), best.tolist(), mixed.tolist()):
                    a, b = first[i], first[i + 1]
                    path = np.array(viterbi(scores[a:b], penalty)) if switches else np.full(b - a, lang)
                    weight = np.bincount(path, weights=length[a:b], minlength=len(own.languages))
                    edges = np.concatenate([[0], np.flatnonzero(np.diff(path)) + 1, [b - a]])
                    at = words.text_start[i]
                    spans = [
                        {"lang": own.languages[path[x]], "begin": words.start[a + x] - at, "finish": words.end[a + y - 1] - at}
                        for x, y in zip(edges[:-1], edges[1:])
                    ]
                    rows[i] = (own.languages[int(weight.argmax())], weight.max() / weight.sum(), spans)
                plain = np.maximum.reduceat(words.data[words.start] < 128, first[full])
                for i in full[~plain].tolist():  # non-ASCII words may be symbols only
                    if not any(c.isalpha() for c in batch.column("text")[i].as_py()):
                        rows[i] = (UNKNOWN, 0.0, [])
            lang, score, spans = zip(*rows)
            kind = pa.list_(pa.struct([("lang", pa.string()), ("begin", pa.int32()), ("finish", pa.int32())]))
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(lang), pa.array(score, pa.float64()), pa.array(spans, kind)],
                names=["doc_id", "lang_pred", "score", "spans"],
            )

    return run


def label_languages(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """One row per document: ``doc_id``, ``lang_pred``, ``score`` and ``spans``.

    ``spans`` are the stretches of one language with byte offsets in the UTF-8 text; ``lang_pred``
    is the language with most letters and ``score`` its share of them. A text that is null, empty
    or has no letter gives ``und``, score 0 and no spans, and so does an empty model. Of
    equally good languages the first in alphabetical order wins.
    """
    docs = ids_and_texts(docs)
    return docs.mapInArrow(_labelled(docs.sparkSession.sparkContext.broadcast(model), penalty), LABELS)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of the ``documents`` table, learned from the two thirds of its rows that are not held out."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = label_languages(docs, fit_languages(docs.where(~held_out)))
    return labels.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")
