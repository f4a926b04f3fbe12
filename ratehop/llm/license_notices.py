"""License notices in texts: exact phrases, and short notices with a few typing errors.

A notice that is allowed ``k`` errors is cut into ``k + 1`` pieces: wherever it occurs, one piece
occurs unchanged. Pieces are found by plain substring search; around each find, the regex
library looks for the whole notice with at most ``k`` insertions, deletions or changes and
reports where it stands. Texts are compared as words (letters, digits and non-ASCII
characters, A-Z in lower case) with one blank between them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from ratehop.llm.documents import ids_and_texts
from ratehop.llm.text_arrays import slices, split_words, word_hashes
from ratehop.session import table_path

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Opening or naming words of common licenses, their labels and the errors allowed in them. What follows
# a bar tells similar licenses apart, so it must stand there exactly.
NOTICES = (
    ("licensed under the apache license version |2 0", "apache-2.0", 3),
    ("licensed under the apache license version |1 1", "apache-1.1", 3),
    ("this work is licensed under the gnu general public license version |3", "gpl-3.0", 4),
    ("this work is licensed under the gnu general public license version |2", "gpl-2.0", 4),
    ("gnu lesser general public license", "lgpl", 2),
    ("gnu affero general public license", "agpl", 2),
    ("mozilla public license", "mpl", 2),
    ("released under the mit license", "mit-notice", 2),
    ("permission is hereby granted free of charge to any person obtaining a copy", "mit-text", 5),
    ("redistribution and use in source and binary forms with or without modification", "bsd-text", 5),
    ("permission to use copy modify and or distribute this software for any purpose", "isc-text", 5),
    ("licensed under cc |by nc 4 0", "cc-by-nc-4.0", 1),
    ("licensed under cc |by nd 4 0", "cc-by-nd-4.0", 1),
    ("licensed under cc |by sa 4 0", "cc-by-sa-4.0", 1),
    ("creative commons attribution", "creative-commons", 2),
    ("free and unencumbered software released into the public domain", "unlicense", 4),
)
NOT_WORDS = bytes(b for b in range(128) if not (48 <= b < 58 or 97 <= b < 123))
SPAN = "struct<label:string,begin:int,finish:int,errors:int>"
FOUND = (
    "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
    f"base_labels string, labels string, score double, spans array<{SPAN}>"
)


def seeds(notice: str, errors: int) -> list[tuple[int, bytes]]:
    """``errors + 1`` pieces of about equal length, each with its offset."""
    cuts = [round(k * len(notice) / (errors + 1)) for k in range(errors + 2)]
    return [(a, notice[a:b].encode()) for a, b in zip(cuts, cuts[1:])]


def fuzzy_spans(text: bytes, notices=NOTICES) -> list[tuple[int, int, str, int, int]]:
    """``(begin, end, label, errors, length)`` of notices in ``text``, its lines kept apart."""
    found = []
    for notice, label, errors in notices:
        notice, _, exact = notice.partition("|")
        ending = rb"%s(?![0-9a-z])" % regex.escape(exact).encode() if exact else b""
        pattern = regex.compile(rb"(?b)(?:%s){e<=%d}%s" % (regex.escape(notice).encode(), errors, ending))
        places = set()
        for offset, piece in seeds(notice, errors):
            at = text.find(piece)
            while at >= 0:
                places.add(at - offset)
                at = text.find(piece, at + 1)
        reached = -1
        for place in sorted(places):
            low, high = max(place - errors, reached, 0), place + len(notice) + errors + len(exact) + bool(exact)
            if low >= high - errors:
                continue
            low = max(low, text.rfind(b"\n", low, max(place + len(notice) // 2, low)) + 1)
            end = text.find(b"\n", max(place + len(notice) // 2, low), high)
            match = pattern.search(text, low, high if end < 0 else end)
            if match:
                reached = match.end()
                found.append((match.start(), match.end(), label, sum(match.fuzzy_counts), len(notice + exact)))
    return found


def base_places(hashes: np.ndarray, text_of: np.ndarray) -> list[tuple[int, str]]:
    """First word and label of every place where a phrase's words stand in a row."""
    places = []
    for phrase, label in PHRASES.items():
        own = word_hashes(split_words(pa.array([phrase]), NOT_WORDS))
        at = np.flatnonzero(hashes == own[0])
        at = at[at + len(own) <= len(hashes)]
        for k in range(1, len(own)):
            at = at[(hashes[at + k] == own[k]) & (text_of[at + k] == text_of[at])]
        places += [(i, label) for i in at.tolist()]
    return sorted(places)


def _scanned(batches: Iterator[pa.RecordBatch], notices) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in FOUND.partition(", spans")[0].split(", ")]
    for batch in slices(batches):
        words = split_words(batch.column("text"), NOT_WORDS, lower=True)
        n = np.diff(words.first)
        text_of = np.repeat(np.arange(batch.num_rows), n)
        rows = [[int(k), 0, None, None, set(), set(), 0.0, []] for k in n]
        for at, label in base_places(word_hashes(words), text_of):
            row, i = rows[text_of[at]], int(at - words.first[text_of[at]])
            row[1:4] = row[1] + 1, i if row[2] is None else row[2], i
            row[4].add(label)
            row[6] = 1.0
        # One blank after each word, a line end after each text.
        length = words.end - words.start
        place = np.cumsum(length + 1) - length - 1
        kept = np.repeat(words.start - place, length + 1) + np.arange((length + 1).sum())
        plain = np.append(words.data, np.uint8(32))[kept]
        plain[place + length] = 32
        last = words.first[1:][n > 0] - 1
        plain[(place + length)[last]] = 10
        for begin, end, label, errors, size in fuzzy_spans(plain.tobytes(), notices):
            i = text_of[np.searchsorted(place, begin, "right") - 1]
            begin, end = int(kept[begin] - words.text_start[i]), int(kept[end - 1] + 1 - words.text_start[i])
            rows[i][5].add(label)
            rows[i][6] = max(rows[i][6], 1 - errors / size)
            rows[i][7].append({"label": label, "begin": begin, "finish": end, "errors": errors})
        for row in rows:
            row[4:6] = ",".join(sorted(row[4])), ",".join(sorted(row[4] | row[5]))
        columns = list(zip(*rows))
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        span = pa.struct([("label", pa.string()), *((k, pa.int32()) for k in ("begin", "finish", "errors"))])
        arrays = [pa.array(c, k) for c, k in zip(columns, [*kinds, pa.list_(span)])]
        yield pa.record_batch([batch.column("doc_id"), *arrays], names=[*names, "spans"])


def find_notices(docs: DataFrame, notices=NOTICES) -> DataFrame:
    """One row per document with its exact phrases and fuzzy ``notices`` (text, label, errors allowed).

    ``n_base`` counts all places of the phrases, ``first_word`` and ``last_word`` are the smallest and
    largest index of their first words (null without one). ``spans`` has the notices with byte offsets
    in the UTF-8 text and their errors. ``score`` is 1 with an exact phrase, else the best
    notice's share of unchanged characters, else 0. Null and empty texts have no words.
    """
    docs = ids_and_texts(docs)
    return docs.mapInArrow(lambda batches: _scanned(batches, notices), FOUND)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in the ``documents`` table."""
    return find_notices(spark.read.parquet(table_path(tables_dir, "documents")))
