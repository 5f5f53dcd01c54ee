"""Statistics of each text's characters, words and lines, as an array of
fixed length whose entries don't depend on the text's length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.common import batch_of, map_batches
from storelens.llm.words import Words, find_words

_MARKS = [b".", b",", b"!", b"?", b"|", b"#*", b"$%", b"&", b"<>{}[]", b"\"'()", b":;=", b"-_/\\@+"]


def _kind(chars: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(chars)] = True
    return out


_KINDS = [_kind(m) for m in _MARKS]
_UPPER, _LOWER, _DIGIT = (_kind(bytes(range(a, b))) for a, b in ((65, 91), (97, 123), (48, 58)))
N_STATISTICS = len(_KINDS) + 12


def _statistics(words: Words) -> np.ndarray:
    data, n = words.data, np.diff(words.bounds)
    size, many = np.maximum(np.diff(words.offsets), 1), np.maximum(n, 1)
    text = np.repeat(np.arange(len(n)), n)
    length = words.end - words.start
    mean = lambda values: np.bincount(text, values, len(n)) / many
    opening = data[words.start] if len(text) else data[:0]
    closing = data[words.end - 1] if len(text) else data[:0]
    hashes = words.hashes(lower=True)
    order = np.lexsort((hashes, text))
    repeated = np.append(False, (np.diff(text[order]) == 0) & (hashes[order][1:] == hashes[order][:-1])) if len(text) else np.zeros(0, bool)
    average = mean(length)
    columns = [
        *(np.sqrt(words.per_text(kind[data]) / size) for kind in _KINDS),
        *(words.per_text(kind[data]) / size for kind in (_UPPER, _LOWER, _DIGIT)),
        words.per_text(data >= 128) / size, np.sqrt(words.per_text(data == 10) / size), np.log1p(n) / 10, average / 10,
        np.sqrt(np.maximum(mean(length.astype(float) ** 2) - average**2, 0)) / 10, mean(_UPPER[opening]), mean(length == 1),
        mean(~(_UPPER | _LOWER | _DIGIT)[closing] & (closing < 128)), np.bincount(text[order], repeated, len(n)) / many / np.log(many + 2),
    ]
    return np.stack(columns, 1)


def row_key() -> Column:
    """A hash of a document's id and text."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, ``row_key`` and ``statistics`` of each text; nulls count as empty
    texts. The key is a hash of id and text, for tables that repeat ids."""

    def each(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for words in find_words(batch["text"]):
            found = _statistics(words)
            lists = pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * N_STATISTICS, found.ravel())
            own = batch.slice(words.first, len(found))
            yield batch_of(doc_id=own["doc_id"], row_key=own["row_key"], statistics=lists)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), row_key().alias("row_key"))
    return map_batches(rows, each, "doc_id long, row_key long, statistics array<double>")


def matrix(column: pa.Array) -> np.ndarray:
    """The statistics of a batch as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
