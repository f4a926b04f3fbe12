"""Small rows grouped by key in packed blocks, and what the searches for repeats build on them."""

from __future__ import annotations

import pyarrow as pa

from ratehop.llm.repeated_passages import sentence_batches
from ratehop.llm.shared_keys import BLOCK_ROWS, in_blocks, with_several_owners

SCHEMA = "key bigint, owner bigint, size int"


def test_rows_of_shared_keys_come_back_once(spark):
    rows = [(i % 40 - 20, i % 3 if i % 40 < 10 else 7, 5) for i in range(400)]
    source = spark.createDataFrame(rows, SCHEMA)
    for expected in (0, 9 * BLOCK_ROWS):  # one block, and ten
        found = in_blocks(source, SCHEMA, expected, with_several_owners, SCHEMA).collect()
        assert sorted(tuple(r) for r in found) == sorted({r for r in rows if r[0] < -10})
    assert in_blocks(source.limit(0), SCHEMA, 0, with_several_owners, SCHEMA).count() == 0


def test_only_sentences_with_characters_as_words_are_respelled():
    characters = "".join(chr(0x4E00 + 7 * i) for i in range(9))  # characters in a row, made up for the test
    plain = "one  two three four five six seven eight."
    batch = pa.record_batch({"doc_id": pa.array([1, 2]), "text": pa.array([characters, plain])})
    (found,) = sentence_batches(iter([batch]))
    assert found.column("sentence").to_pylist() == [" ".join(characters), plain]
