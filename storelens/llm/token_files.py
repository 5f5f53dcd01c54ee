"""Token files: texts as token ids, Huffman-coded from the ids' global counts.

A token file set is a Parquet folder. Each row is a segment: the ids of some
consecutive documents, in ascending order of document id, as one bit stream
with a bit-offset checkpoint per block of ids, so that blocks are decoded
independently of each other. The code lengths stand in a second, small folder.

Nulls count as empty texts. Rows with equal document ids are all kept, next to
each other. An empty table gives an empty set of files.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storelens.llm.common import batch_of, map_batches, read_table, written
from storelens.llm.huffman import Code
from storelens.sources.tables import run_dir

#: Ids per independently decoded block, and ids per segment at least (but for
#: the last of a file).
BLOCK, SEGMENT = 256, 1 << 20
#: Longest code in bits; enough for vocabularies of up to 65,536 ids.
CODE_BITS = 16
#: Distinct words that a worker remembers before it starts anew.
KNOWN_WORDS = 1_500_000

_ADJACENT_SPACE = re.compile(r"\s\s")
_SEGMENT_SCHEMA = "shard int, segment int, start long, doc_ids array<long>, lengths array<long>, offsets array<long>, bits binary"


class _Numbers(dict):
    """Gives each new word the next number and remembers it as new."""

    def __init__(self, known: dict[str, int]) -> None:
        super().__init__(known)
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = n = len(self)
        return n


class WordTokenizer:
    """Encodes texts with a byte-level tokenizer, each distinct word once.

    Such a tokenizer never joins a word with the single space or line break
    after it. So a text without adjacent white space is the sequence of its
    words, each with the space before it, and its line breaks. Other texts are
    encoded whole, as are those that hold the string of a special token, which
    stands for that token.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        (self.line_break,) = self._whole("\n")
        self._forget()

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def _forget(self) -> None:
        self.number = _Numbers({"": 0, "\n": 1})
        self.ids, self.offsets = np.array([self.line_break], np.uint32), np.array([0, 0, 1])

    def _learn(self) -> None:
        """Encode the new words, many at a time with line breaks between."""
        new, self.number.new = self.number.new, []
        lines = ["\n".join([*new[at : at + 2000], ""]) for at in range(0, len(new), 2000)]
        found = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)]
        joined = np.concatenate([np.zeros(0, np.uint32), *found])
        ends = np.flatnonzero(joined == self.line_break)
        self.ids = np.concatenate([self.ids, np.delete(joined, ends)])
        self.offsets = np.concatenate([self.offsets, self.offsets[-1] + ends - np.arange(len(ends))])

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        if len(self.number) > KNOWN_WORDS:
            self._forget()
        coded: list[np.ndarray | str] = []
        for text in texts:
            if "\0" in text or text[:1].isspace() or text[-1:].isspace() or _ADJACENT_SPACE.search(text) or any(s in text for s in self.special):
                coded.append(text)
            else:
                words = text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")
                coded.append(np.fromiter(map(self.number.__getitem__, words), np.int64, len(words)))
        self._learn()
        for codes in coded:
            if isinstance(codes, str):
                yield self._whole(codes)
                continue
            first = self.offsets[codes]
            size = self.offsets[codes + 1] - first
            ends = np.cumsum(size)
            yield self.ids[np.repeat(first - ends + size, size) + np.arange(int(ends[-1]))]


#: One per tokenizer and Python worker, as workers outlive tasks.
_TOKENIZERS: dict[int, WordTokenizer] = {}


def _tokenizer(tokenizer_json: str) -> WordTokenizer:
    key = zlib.crc32(tokenizer_json.encode())
    if key not in _TOKENIZERS:
        _TOKENIZERS.clear()
        _TOKENIZERS[key] = WordTokenizer(tokenizer_json)
    return _TOKENIZERS[key]


def tokenize(docs: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    """doc_id, n_tokens and the compressed ids of each text, ``end_id``
    after each. ``seen`` holds, once per batch of texts, how often each id
    occurs in them."""
    json_text = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def each(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = _tokenizer(json_text.value)
        pack = zstandard.ZstdCompressor(level=3).compress
        total = np.zeros(1, np.int64)
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            ids = [np.append(x, end_id).astype("<u4") for x in encoder.encode([t or "" for t in part["text"].to_pylist()])]
            packed = [pack(_planes(x)) for x in ids]
            own = np.bincount(np.concatenate(ids))
            if len(own) > len(total):
                own, total = total, own
            total[: len(own)] += own
            seen: list[bytes | None] = [None] * len(ids)
            if at + 500 >= batch.num_rows:
                used = np.flatnonzero(total)
                seen[0] = np.concatenate([used, total[used]]).tobytes()
            yield batch_of(doc_id=part["doc_id"], n_tokens=np.fromiter(map(len, ids), np.int64, len(ids)), ids=pa.array(packed, pa.binary()), seen=pa.array(seen, pa.binary()))

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), each, "doc_id long, n_tokens long, ids binary, seen binary")


def _planes(ids: np.ndarray) -> bytes:
    """Little-endian ids, first all lowest bytes, then the next ones: the
    high bytes are mostly zero and so compress to little."""
    return ids.view(np.uint8).reshape(-1, 4).T.tobytes()


def _ids(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def token_counts(tokens: DataFrame) -> DataFrame:
    """How often each id occurs in all texts: one row per id."""

    def each(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for seen in batch["seen"]:
            used, n = np.frombuffer(seen.as_py(), np.int64).reshape(2, -1)
            yield batch_of(id=used, n=n)

    return map_batches(tokens.select("seen").where("seen is not null"), each, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_files(docs: DataFrame, tokenizer_json: str, path: str, end_id: int = 2) -> str:
    """Write the token files of ``docs`` (doc_id, text) below ``path``.

    Texts are encoded where they lie. Only their compressed ids are then
    dealt out by ranges of document id. The counts of ids that the driver
    gathers are bounded by the vocabulary.
    """
    spark = docs.sparkSession
    tokens = written(tokenize(docs, tokenizer_json, end_id), "token-ids")
    counts = token_counts(tokens).toPandas().sort_values("id")
    code = Code.from_counts(counts["id"].to_numpy(np.int64), counts["n"].to_numpy(np.int64), CODE_BITS)
    lengths = spark.createDataFrame(list(zip(code.ids.tolist(), code.lengths.tolist())), "id long, bits long")
    lengths.coalesce(1).write.parquet(f"{path}/code")
    shared = spark.sparkContext.broadcast((code.ids, code.lengths))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        own, shard = Code(*shared.value), TaskContext.get().partitionId()
        doc_ids, parts, start, segment = [], [], 0, 0

        def flush() -> pa.RecordBatch:
            bits, offsets = own.encode(np.concatenate(parts), BLOCK)
            return batch_of(
                shard=pa.array([shard], pa.int32()), segment=pa.array([segment], pa.int32()), start=[start],
                doc_ids=[doc_ids], lengths=[[len(p) for p in parts]], offsets=[offsets], bits=pa.array([bits], pa.binary()),
            )

        size = 0
        for batch in batches:
            for doc_id, packed in zip(batch["doc_id"], batch["ids"]):
                doc_ids.append(doc_id.as_py())
                parts.append(_ids(packed.as_py()))
                size += len(parts[-1])
                if size >= SEGMENT:
                    yield flush()
                    doc_ids, parts, start, segment, size = [], [], start + size, segment + 1, 0
        if parts:
            yield flush()

    ranged = tokens.select("doc_id", "ids").repartitionByRange(F.col("doc_id").asc_nulls_first()).sortWithinPartitions(F.col("doc_id").asc_nulls_first())
    ranged.mapInArrow(encode, _SEGMENT_SCHEMA).write.option("compression", "uncompressed").parquet(f"{path}/segments")
    return path


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """One row per document of a token file set: doc_id, start (ids of all
    documents before it), n_tokens, ids_crc32 (of the ids as little-endian
    32-bit integers) and, unless left out, the ids."""
    segments = spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{path}/segments")
    lengths = spark.read.parquet(f"{path}/code").toPandas()
    shared = spark.sparkContext.broadcast((lengths["id"].to_numpy(np.int64), lengths["bits"].to_numpy(np.int64)))
    # One row per file, not per document: where each file's ids begin.
    sizes = segments.select("shard", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    before, total = {}, 0
    for shard, n in sorted(map(tuple, sizes.groupBy("shard").agg(F.sum("n")).collect())):
        before[shard], total = total, total + n
    state: dict[str, Code] = {}

    def each(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        code = state.get("own") or state.setdefault("own", Code(*shared.value))
        for row in range(batch.num_rows):
            one = {name: batch[name].slice(row, 1) for name in batch.schema.names}
            sizes = one["lengths"].flatten().to_numpy()
            ends = np.cumsum(sizes)
            ids = code.decode(one["bits"][0].as_py(), one["offsets"].flatten().to_numpy(), BLOCK, int(ends[-1])).astype("<u4")
            starts = ends - sizes
            found = {
                "doc_id": one["doc_ids"].flatten(),
                "start": starts + before[one["shard"][0].as_py()] + one["start"][0].as_py(),
                "n_tokens": sizes,
                "ids_crc32": np.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)], np.int64),
            }
            if with_ids:
                found["ids"] = pa.LargeListArray.from_arrays(np.append(starts, ends[-1]), ids.astype(np.int32)).cast(pa.list_(pa.int32()))
            yield batch_of(**found)

    return map_batches(segments, each, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids)


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The text of a tokenizer file; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token files and return what the files hold per
    document."""
    docs = read_table(spark, tables, "documents")
    path = write_token_files(docs, tokenizer_file(), run_dir(spark, "token-files", tables))
    return read_token_files(spark, path, with_ids=False)
