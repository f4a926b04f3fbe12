"""Token counts of texts by a SentencePiece model; only the counts leave the tasks.

Texts are encoded in batches of about a megabyte, whatever number of rows that is. Long texts are
cut into parts first, only where the model cannot build a token across the cut, so the counts of
the parts add up to that of the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehop.llm.documents import ids_and_texts
from ratehop.llm.text_arrays import slices, text_bytes
from ratehop.session import table_path

MODEL = "piece_bpe_32k.model"
MAX_TOKENS = 4096
PART_CHARS = 1 << 15
SPACE = "▁"  # stands for a space in the model's pieces
COUNTS = "doc_id bigint, n_bytes bigint, n_tokens bigint"


class TokenCounter:
    """Counts what ``model.encode(text)`` returns, without begin and end tokens.

    The model puts a space before every text. A part that follows a space therefore starts after it;
    any other part has one token too many, the space, which its first character must not join.
    """

    def __init__(self, path: str, part_chars: int = PART_CHARS):
        from sentencepiece import SentencePieceProcessor

        self.model, self.part_chars = SentencePieceProcessor(model_file=path), part_chars
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.joined = {pair for piece in pieces for pair in zip(piece, piece[1:])}
        # Parts are exact only for models that leave every character as it is.
        self.splits = self.model.normalize(" ﬁ  x ") == f"{SPACE * 2}ﬁ{SPACE * 2}x{SPACE}"

    def parts(self, text: str) -> Iterator[tuple[str, int]]:
        """Parts of a text, each with the number of tokens that it has too many."""
        begin, extra, at = 0, 0, self.part_chars
        while self.splits and at < len(text) - 1:
            before, after = (SPACE if c == " " else c for c in text[at - 1 : at + 1])
            apart = (before, after) not in self.joined
            if apart and (after == SPACE or (SPACE, after) not in self.joined):
                yield text[begin:at], extra
                begin, extra = (at + 1, 0) if after == SPACE else (at, 1)
                at = begin + self.part_chars
            else:
                at += 1
        yield text[begin:], extra

    def count(self, texts: list[str]) -> np.ndarray:
        owner, parts, extra = [], [], []
        for i, text in enumerate(texts):
            for part, more in self.parts(text):
                owner.append(i)
                parts.append(part)
                extra.append(more)
        found = [len(ids) for ids in self.model.encode(parts, num_threads=1)]
        return np.bincount(owner, np.subtract(found, extra), len(texts)).astype(np.int64)


@lru_cache(maxsize=1)
def token_counter(path: str) -> TokenCounter:
    """The counter of this worker process."""
    return TokenCounter(path)


def _counts(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text")
            n_tokens = token_counter(path).count(texts.fill_null("").to_pylist())
            columns = [batch.column("doc_id"), pa.array(np.diff(text_bytes(texts)[1])), pa.array(n_tokens)]
            yield pa.record_batch(columns, names=["doc_id", "n_bytes", "n_tokens"])

    return run


def token_counts(docs: DataFrame, model_path: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """One row per document: ``doc_id, n_bytes`` (UTF-8), ``n_tokens, over_limit``.

    ``over_limit`` marks more than ``max_tokens`` tokens. Marks such as ``</s>`` inside a text count as the
    text they are. A null or empty text has no bytes and no tokens, one of white space has tokens. Repeated
    rows are counted each; rows without a ``doc_id`` and other columns are ignored. An empty
    table gives no rows.
    """
    counts = ids_and_texts(docs).mapInArrow(_counts(model_path), COUNTS)
    return counts.withColumn("over_limit", F.col("n_tokens") > max_tokens)


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of the ``documents`` table; ``tokenizers`` is the models' folder, by default TOKENIZER_DIR."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], MODEL)
    return token_counts(spark.read.parquet(table_path(tables_dir, "documents")), path)
