"""CSV files of any size whose quoted fields may hold line breaks.

Spark reads the parts of a large text file side by side and cuts them at line
breaks, so a part may begin inside a quoted field. A first pass notes for each
part how it ends if it begins outside and inside of quotes; following these
notes from part to part tells how each one really begins. A second pass joins
the lines of each record. Only records that cross the end of a part are grouped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.session import ship_package

_FIRST_OPENS = re.compile(r'[ \t\ufeff]*"')
_OPENS = re.compile(r',[ \t]*"')
_CLOSES = re.compile(r'[^"]*+(?:""[^"]*+)*+"')
_BATCH_ROWS = 5_000


def quote_open_after(line: str, inside: bool) -> bool:
    """Whether a quoted field is open at the end of ``line``, if one was
    (``inside``) or wasn't at its start. Quotes open a field only as its first
    character, and a doubled quote stands for itself."""
    if '"' not in line:
        return inside
    at = 0
    if not inside:
        opens = _FIRST_OPENS.match(line) or _OPENS.search(line)
        if not opens:
            return False
        at = opens.end()
    while True:
        closes = _CLOSES.match(line, at)
        if not closes:
            return True
        opens = _OPENS.search(line, closes.end())
        if not opens:
            return False
        at = opens.end()


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], str]]:
    for batch in batches:
        yield from zip(zip(batch["path"].to_pylist(), batch["start"].to_pylist()), batch["line"].to_pylist())


def _part_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per part: whether quotes are open at its end if it begins
    outside and inside of them, and whether a record ends in the latter case."""
    found: dict[tuple[str, int], list[bool]] = {}
    for part, line in _walk(batches):
        state = found.setdefault(part, [False, True, False])
        if '"' in line:
            state[:2] = quote_open_after(line, state[0]), quote_open_after(line, state[1])
        state[2] |= not state[1]
    columns = [[p for p, _ in found], [s for _, s in found], *([state[i] for state in found.values()] for i in range(3))]
    types = [pa.string(), pa.int64(), pa.bool_(), pa.bool_(), pa.bool_()]
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["path", "start", "outside", "inside", "ended"])


def _begun_before(ends: list[tuple]) -> dict[tuple[str, int], int]:
    """For each part that begins inside a record, the part where it began."""
    found, path, is_open, origin = {}, None, False, 0
    for own_path, start, outside, inside, ended in sorted(ends):
        if own_path != path:
            path, is_open = own_path, False
        if is_open:
            found[path, start] = origin
        began_here = not is_open or ended
        is_open = inside if is_open else outside
        if is_open and began_here:
            origin = start
    return found


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Each record of the CSV file (or folder of files) at ``path`` as text,
    with ``is_header`` set for the first record of each file. Blank lines are
    left out.

    The driver holds one short row per part of a file, which is
    ``spark.sql.files.maxPartitionBytes`` long.
    """
    ship_package(spark)
    lines = spark.read.option("lineSep", "\n").text(path)
    lines = lines.select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"))
    ends = lines.mapInArrow(_part_ends, "path string, start long, outside boolean, inside boolean, ended boolean").collect()
    origins = _begun_before([tuple(r) for r in ends])

    def join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        part, held, origin, is_open, is_header = None, [], None, False, False
        for own_part, line in _walk(batches):
            if own_part != part:
                if held:
                    rows.append((part[0], part[1] if origin is None else origin, part[1], "\n".join(held), is_header))
                part, held, origin = own_part, [], origins.get(own_part)
                is_open, is_header = origin is not None, own_part[1] == 0
            held.append(line)
            is_open = quote_open_after(line, is_open)
            if not is_open:
                record = "\n".join(held).removesuffix("\r")
                if record.strip() or origin is not None:
                    rows.append((part[0], origin, part[1], record, is_header))
                    is_header = False
                held, origin = [], None
            if len(rows) >= _BATCH_ROWS:
                yield _batch(rows)
                rows = []
        if held:
            rows.append((part[0], part[1] if origin is None else origin, part[1], "\n".join(held), is_header))
        yield _batch(rows)

    found = lines.mapInArrow(join_lines, "path string, origin long, start long, record string, is_header boolean")
    whole = found.where("origin is null").select("record", "is_header")
    if not any(r.outside for r in ends):
        return whole
    return whole.unionByName(_joined(found))


def _joined(found: DataFrame) -> DataFrame:
    pieces = F.array_sort(F.collect_list(F.struct("start", "record")))
    grouped = found.where("origin is not null").groupBy("path", "origin").agg(pieces.alias("pieces"), F.max("is_header").alias("is_header"))
    return grouped.select(F.expr("array_join(transform(pieces, p -> p.record), '\\n')").alias("record"), "is_header")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.bool_()]
    columns = list(zip(*rows)) or [()] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["path", "origin", "start", "record", "is_header"])
