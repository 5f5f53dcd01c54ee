"""Documents whose sets of word groups are nearly equal, by PartEnum
signatures.

Most elements of a set that has a close partner occur in some other set too.
Few sets pass this test, so the others get no signatures.

Sets are dealt to bands by size. In a band, two sets above the similarity
bound differ in at most k elements. The range of element hashes is cut into
(k + 1) / 2 partitions, so at least one of them holds one difference or none,
and each partition into a few cells. A signature covers all cells of a
partition but one; some signature of the two sets must then be equal.

Sets that share a signature are not compared in pairs. Each belongs to one
leader, the set whose signatures are the most common ones, which connects
most of a group of near copies. Two sets that are close to each other, but not
both to the leader, must differ from it in some of the same elements. They
meet under such an element and are compared by their few differences from the
leader, in blocks of bounded size. Around a leader of few sets, all are compared
at once. There, short sketches first rule out sets that are close to no other,
so that few sets have to be sent whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.common import batch_of, map_batches, read_table, written
from storelens.llm.components import connected_components
from storelens.llm.marked import bits_for, is_marked, marked
from storelens.llm.words import find_words, mix, run_hashes

SHINGLE = 3
#: Least Jaccard similarity of linked sets, in percent.
PERCENT = 90
#: Cells per partition, of which each signature leaves one out. With fewer, a
#: signature covers few elements, and unlike sets share it.
CELLS = 4
#: Ranges of element hashes in which repeated ones are looked for, as a power
#: of two, at least 8.
RANGE_BITS = 10
#: Characters of text per element that several texts hold, about. A map of these
#: elements that is too full would let sets without a partner pass.
REPEATED_EVERY = 64
#: Elements that are sorted into ranges at once, about.
SORTED = 1 << 19
#: Sets per block where differences are compared in pairs.
BLOCK = 1000
#: Most bytes of sketches around a leader that are compared at once.
SKETCHED = 1 << 25
#: Sets times differences up to which all sets around a leader are one block.
ROOM = 1 << 24


def shingle_sets(column: pa.Array, shingle: int) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct groups of ``shingle`` words,
    A-Z in lower case; a shorter text is one group."""
    for words in find_words(column):
        hashes = words.hashes(lower=True)
        groups = run_hashes(hashes, shingle)
        for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
            if b - a < shingle:
                yield run_hashes(hashes[a:b], max(1, b - a))
                continue
            own = np.sort(groups[a : b - shingle + 1])
            new = np.ones(len(own), bool)
            np.not_equal(own[1:], own[:-1], out=new[1:])
            yield own[new]


def _gathered(sets: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """The elements of consecutive sets in arrays of about ``SORTED``, however
    long the texts are."""
    held, size = [], 0
    for elements in sets:
        held.append(elements)
        size += len(elements)
        if size >= SORTED:
            yield np.concatenate(held)
            held, size = [], 0
    if size:
        yield np.concatenate(held)


def _bands(size: int, percent: int) -> list[tuple[int, int]]:
    """Number and largest difference k of each band in which a set of ``size``
    elements may meet a partner. Bands grow by half."""
    low, number = 1, 0
    while (high := max(low + 1, low * 3 // 2)) <= size:
        low, number = high, number + 1
    out = [(number, (high - 1) * (100 - percent) // percent)]
    if number and size * percent < low * 100:  # a partner may lie one band below
        out.append((number - 1, (low - 1) * (100 - percent) // percent))
    return out


def signatures(elements: np.ndarray, percent: int = PERCENT, cells: int = CELLS) -> np.ndarray:
    """The signatures of a set of sorted 64-bit hashes."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(elements)])
    out = []
    for band, k in _bands(len(elements), percent):
        if not k:
            out.append(mix(sums[-1:] + np.uint64(band)))
            continue
        parts = k // 2 + 1
        cell = (elements >> np.uint64(32)) * np.uint64(parts * cells) >> np.uint64(32)
        edges = sums[np.searchsorted(cell, np.arange(parts * cells + 1, dtype=np.uint64))]
        own = np.diff(edges).reshape(parts, cells)
        left = own.sum(1, keepdims=True, dtype=np.uint64) - own
        out.append(mix(left.ravel() + mix(np.arange(parts * cells, dtype=np.uint64) + np.uint64(band << 40))))
    return np.concatenate(out)


def sketch(elements: np.ndarray) -> bytes:
    """Whether each cell of a hash table of four to eight cells per element
    holds an odd number of elements, one bit each. The sketches of two sets
    differ in no more bits than the sets in elements."""
    cells = 1 << max(6, (4 * len(elements) - 1).bit_length())
    odd = np.bincount((elements & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1
    return np.packbits(odd.astype(bool), bitorder="little").tobytes()


def least_apart(sketches: list[bytes]) -> np.ndarray:
    """For each two sets, a number of elements in which they differ at least.
    Longer sketches are folded to the length of the shortest."""
    length = min(map(len, sketches))
    folded = np.stack([np.bitwise_xor.reduce(np.frombuffer(s, np.uint64).reshape(-1, length // 8), 0) for s in sketches])
    return np.stack([np.bitwise_count(folded ^ own).sum(1, dtype=np.int64) for own in folded])


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def _set_key(elements: np.ndarray) -> int:
    return int(mix(elements.sum(keepdims=True) + np.uint64(len(elements)))[0].view(np.int64))


def _repeated(docs: DataFrame, shingle: int) -> np.ndarray:
    """A bit map of the elements that several texts hold, by forty bits of
    each. Others may be marked by chance.

    Elements are dealt out by their place in the map, so each range of places
    gives its piece of the map."""
    size = bits_for((docs.agg(F.sum(F.length("text"))).first()[0] or 0) // REPEATED_EVERY)
    rest = np.uint64(40 - size)
    within = 40 - RANGE_BITS

    def each(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for elements in _gathered(shingle_sets(batch["text"], shingle)):
            elements >>= np.uint64(24)
            placed = np.sort((elements & np.uint64((1 << size) - 1)) << rest | elements >> np.uint64(size))
            # Two of a kind tell as much as more.
            new = np.ones(len(placed), bool)
            np.not_equal(placed[2:], placed[:-2], out=new[2:])
            placed = placed[new]
            edges = np.searchsorted(placed, np.arange((1 << RANGE_BITS) + 1, dtype=np.uint64) << np.uint64(within)).tolist()
            low = placed.astype(np.uint32)
            yield batch_of(part=np.arange(1 << RANGE_BITS), elements=pa.array([low[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])], pa.binary()))

    def several(held: pa.Table) -> pa.Table:
        low = np.sort(np.frombuffer(b"".join(held["elements"].to_pylist()), np.uint32) & np.uint32((1 << within) - 1))
        found = np.zeros(1 << size - RANGE_BITS, bool)
        found[low[1:][low[1:] == low[:-1]] >> np.uint32(rest)] = True
        return pa.table({"part": held["part"][:1], "bits": pa.array([np.packbits(found, bitorder="little").tobytes()], pa.binary())})

    parts = map_batches(docs.select("text"), each, "part long, elements binary")
    bits = np.zeros((1 << RANGE_BITS, 1 << size - RANGE_BITS - 3), np.uint8)
    for row in parts.groupBy("part").applyInArrow(several, "part long, bits binary").collect():
        bits[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def _described(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    bits = docs.sparkSession.sparkContext.broadcast(_repeated(docs, shingle))

    def each(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sizes, keys, signed, sketches = [], [], [], []
        for elements in shingle_sets(batch["text"], shingle):
            sizes.append(len(elements))
            keys.append(_set_key(elements) if len(elements) else None)
            # A partner holds at least ``percent`` of the elements.
            able = len(elements) and 100 * int(is_marked(bits.value, elements >> np.uint64(24)).sum()) >= percent * len(elements)
            signed.append(signatures(elements, percent) if able else np.zeros(0, np.uint64))
            sketches.append(sketch(elements) if able else None)
        offsets = np.concatenate([[0], np.cumsum([len(s) for s in signed])]).astype(np.int32)
        yield batch_of(
            doc_id=batch["doc_id"], n_shingles=pa.array(sizes, pa.int64()), set_key=pa.array(keys, pa.int64()),
            signatures=pa.ListArray.from_arrays(offsets, np.concatenate(signed).view(np.int64)), sketch=pa.array(sketches, pa.binary()),
        )

    return map_batches(docs, each, "doc_id long, n_shingles long, set_key long, signatures array<long>, sketch binary")


def _packed(elements: np.ndarray) -> bytes:
    """Forty bits of each element, which tell those of two sets apart."""
    return (elements >> np.uint64(24)).view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    out = np.zeros((len(packed) // 5, 8), np.uint8)
    out[:, :5] = np.frombuffer(packed, np.uint8).reshape(-1, 5)
    return out.view(np.int64).ravel()


def _sent(docs: DataFrame, sets: DataFrame, pairs: DataFrame, shingle: int) -> DataFrame:
    """leader, blocks, block, set_key and packed elements of the sets to compare,
    from one document of each. The sets around a leader are dealt to blocks, and
    each block gets the leader itself too."""
    blocks = pairs.groupBy("leader").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = pairs.join(blocks, "leader").select("set_key", "leader", "blocks", F.pmod(F.hash("set_key"), "blocks").alias("block"))
    led = blocks.select(F.col("leader").alias("set_key"), "leader", "blocks", F.explode(F.expr("sequence(0, blocks - 1)")).alias("block"))
    places = own.unionByName(led).groupBy("set_key").agg(F.collect_list(F.struct("leader", "blocks", "block")).alias("places"))
    first = sets.join(places, "set_key", "left_semi").groupBy("set_key").agg(F.min("doc_id").alias("doc_id")).where("doc_id is not null")
    holders = written(first.join(places, "set_key"), "set-holders")
    bits = docs.sparkSession.sparkContext.broadcast(marked(holders, F.xxhash64("doc_id")))

    def holding(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield batch.filter(pa.array(is_marked(bits.value, batch["place"].to_numpy()))).select(["doc_id", "text"])

    docs = map_batches(docs.where("doc_id is not null").withColumn("place", F.xxhash64("doc_id")), holding, "doc_id long, text string")

    def each(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            # Rows with equal ids may hold other texts.
            packed = [_packed(s) if len(s) and _set_key(s) == key else None for s, key in zip(shingle_sets(part["text"], shingle), part["set_key"].to_pylist())]
            yield batch_of(set_key=part["set_key"], places=part["places"], elements=pa.array(packed, pa.binary()))

    # A broadcast join would leave both Python steps in one task, with a worker
    # and its memory for each.
    found = map_batches(docs.join(holders.hint("merge"), "doc_id").select("set_key", "places", "text"), each, "set_key long, places array<struct<leader: long, blocks: int, block: int>>, elements binary")
    return found.where("elements is not null").select("set_key", "elements", F.inline("places"))


def _sharing(sets: DataFrame, starts: DataFrame) -> DataFrame:
    """group and set_key of signatures that may start with one of ``starts``."""
    bits = sets.sparkSession.sparkContext.broadcast(marked(starts, F.col("start")))

    def each(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        groups = batch["signatures"].flatten().to_numpy()
        keys = np.repeat(batch["set_key"].to_numpy(), np.diff(batch["signatures"].offsets.to_numpy()))
        found = is_marked(bits.value, groups >> 24)
        yield batch_of(group=groups[found], set_key=keys[found])

    return map_batches(sets.where("set_key is not null").select("set_key", "signatures"), each, "group long, set_key long")


def similar_sets(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id reachable over
    links between documents with a Jaccard similarity of ``percent`` or more.

    Texts without words, nulls among them, have an empty set and link with
    nothing. Equal texts always link, also those of rows with equal ids.
    """
    docs = _texts(docs)
    sets = written(_described(docs, shingle, percent), "shingle-sets")
    signed = sets.where("set_key is not null").select("set_key", F.explode("signatures").alias("group"))
    # Signatures of one set alone go first, in an aggregate of small rows.
    # Forty bits of a signature tell nearly all apart.
    start = F.shiftright("group", 24)
    shared = signed.groupBy(start.alias("start")).agg(F.min(F.hash("set_key")).alias("a"), F.max(F.hash("set_key")).alias("b")).where("a <> b").select("start")
    shared = written(shared, "signature-starts")
    members = written(_sharing(sets, shared).join(shared, start == F.col("start")).select("group", "set_key").distinct(), "shared-signatures")
    # The same sets often share many signatures; once is enough.
    alike = members.groupBy("group").agg(F.count("*").alias("n"), F.bit_xor("set_key").alias("members")).where("n > 1")
    groups = written(members.join(alike.groupBy("members", "n").agg(F.min("group").alias("group")), "group").select("group", "set_key", "n"), "set-groups")
    standing = groups.groupBy("set_key").agg(F.sum("n").alias("standing"))
    leaders = groups.join(standing, "set_key").groupBy("group").agg(F.max(F.struct("standing", "set_key")).alias("leader")).select("group", F.col("leader.set_key").alias("leader"))
    pairs = written(groups.join(leaders, "group").where("set_key <> leader").select("set_key", "leader").distinct(), "set-pairs")
    pairs = written(_promising(pairs, sets, percent), "set-pairs")
    compared = written(_compare(_sent(docs, sets, pairs, shingle), percent), "set-comparisons")
    links = compared.where("linked").select(F.col("set_key").alias("a"), F.col("leader").alias("b")).unionByName(_around_leaders(compared, percent))
    parts = connected_components(links)
    rows = sets.select("doc_id", "n_shingles", "set_key").join(parts.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn("part", F.coalesce("component", "set_key"))
    first = rows.where("part is not null").groupBy("part").agg(F.min("doc_id").alias("first"))
    return rows.join(first, "part", "left").select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id"))


def _promising(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of a set and its leader, without sets that by their sketches link
    with neither the leader nor another set around it. Around a leader of many
    or very large sets, all stay."""
    sketches = sets.where("sketch is not null").groupBy("set_key").agg(F.first("n_shingles").alias("size"), F.first("sketch").alias("sketch"))
    around = pairs.unionByName(pairs.select(F.col("leader").alias("set_key"), "leader").distinct())
    bytes_of = sketches.select("set_key", F.length("sketch").alias("bytes"))
    few = around.join(bytes_of, "set_key").groupBy("leader").agg(F.expr(f"count(*) <= {BLOCK} and sum(bytes) <= {SKETCHED}").alias("few"))
    few = written(few, "set-leaders")
    rows = around.join(few.where("few"), "leader").join(sketches, "set_key").select("leader", "set_key", "size", "sketch")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in _runs(batches, "leader"):
            keys, sizes = unit["set_key"].to_numpy(), unit["size"].to_numpy()
            apart, both = least_apart(unit["sketch"].to_pylist()), sizes[:, None] + sizes
            near = 100 * (both - apart) >= percent * (both + apart)
            np.fill_diagonal(near, False)
            leader = unit["leader"].to_numpy()
            kept = near.any(1) & (keys != leader)
            yield batch_of(set_key=keys[kept], leader=leader[kept])

    near = rows.repartition("leader").sortWithinPartitions("leader").mapInArrow(each, "set_key long, leader long")
    return near.unionByName(pairs.join(few.where("not few"), "leader").select("set_key", "leader"))


def _compare(sent: DataFrame, percent: int) -> DataFrame:
    """Each set against its leader: whether they link, and elements in which
    they differ, enough of them to meet every partner that the leader does not
    connect.

    Take x close to y, and y not close to the leader. With d(x) the elements
    in which x and the leader differ, x and y share more than half of d(x)
    times the least similarity, and all of d(y) but as many elements as y may
    differ in from a partner. So they share one of the first elements of each,
    in any order that both follow; elements that the leader lacks come first,
    as they are rarer. ``keys`` is how many.

    Few sets around a leader are compared with each other at once, as they are
    together here: ``partner`` is then another set that links lead to, and their
    differences are left out.
    """

    def output(rows: list[tuple]) -> pa.RecordBatch:
        keys, leaders, linked, sizes, differs, first, partners = zip(*rows)
        return batch_of(
            set_key=pa.array(keys, pa.int64()), leader=pa.array(leaders, pa.int64()), linked=pa.array(linked), size=pa.array(sizes, pa.int32()),
            differs=pa.array(differs, pa.list_(pa.int32())), keys=pa.array(first, pa.int32()), partner=pa.array(partners, pa.int64()),
        )

    def finished(rows: list[tuple]) -> pa.RecordBatch:
        part = np.arange(len(rows))
        if not all(r[2] for r in rows):
            part = _linked_parts(np.array([r[3] for r in rows]), pa.array([r[4] for r in rows], pa.list_(pa.int32())), percent)
        return output([(*r[:4], None, None, rows[p][0] if p != i else None) for i, (r, p) in enumerate(zip(rows, part.tolist()))])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, led, last = None, np.zeros(0, np.int64), None
        held, apart_of_held, few = [], 0, False
        for batch in batches:
            for leader, blocks, block, key, packed in zip(*(batch[c].to_pylist() for c in ("leader", "blocks", "block", "set_key", "elements"))):
                if (leader, block) != place and held:
                    yield finished(held) if few else output(held)
                    held = []
                if key == leader:
                    if (leader, block) != place:
                        place, led, last, apart_of_held, few = (leader, block), _unpacked(packed), None, 0, blocks == 1
                # Several rows may hold the same document.
                elif place == (leader, block) and key != last:
                    last, own = key, _unpacked(packed)
                    more, less = np.setdiff1d(own, led), np.setdiff1d(led, own)
                    apart = len(more) + len(less)
                    linked = 100 * (len(own) - len(more)) >= percent * (len(led) + len(more))
                    least = apart * percent // 200 + 1 if linked else max(1, apart - len(own) * (100 - percent) // percent)
                    # Half of the bits do for the few elements that are left.
                    differs = (np.concatenate([more, less]) & 0x7FFFFFFF).astype(np.int32)
                    held.append((key, leader, linked, len(own), differs, apart - least + 1, None))
                    apart_of_held += apart
                    few = few and len(held) * apart_of_held <= ROOM
                    if not few and apart_of_held > ROOM // BLOCK:
                        yield output(held)
                        held, apart_of_held = [], 0
        if held:
            yield finished(held) if few else output(held)

    # The leader comes first in each block.
    rows = sent.repartition("leader", "block").sortWithinPartitions("leader", "block", F.col("set_key") != F.col("leader"), "set_key")
    columns = "set_key long, leader long, linked boolean, size int, differs array<int>, keys int, partner long"
    return rows.select("leader", "blocks", "block", "set_key", "elements").mapInArrow(each, columns)


def _around_leaders(compared: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect whatever the leaders leave apart."""
    found = compared.where("partner is not null").select(F.col("set_key").alias("a"), F.col("partner").alias("b"))
    compared = compared.where("differs is not null")
    around = compared.groupBy("leader").agg(F.count("*").alias("n"), F.min("linked").alias("all_linked"))
    around = written(around.where("n > 1 and not all_linked").select("leader"), "set-leaders")
    met = compared.join(around, "leader").select("leader", "set_key", "linked", F.explode(F.expr("slice(differs, 1, greatest(keys, 0))")).alias("element"))
    groups = met.groupBy("leader", "element").agg(F.count("*").alias("n"), F.min("linked").alias("all_linked"), F.bit_xor("set_key").alias("members"))
    # The same sets often meet under many elements; once is enough.
    groups = groups.where("n > 1 and not all_linked").groupBy("leader", "members", "n").agg(F.min("element").alias("element"))
    # Large groups are dealt to blocks; each pair of blocks is a task's unit.
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    open_sets = met.join(groups.select("leader", "element", blocks.alias("blocks")), ["leader", "element"])
    own = F.pmod(F.hash("set_key"), F.col("blocks"))
    open_sets = open_sets.select("leader", "element", "set_key", own.alias("own"), F.explode(F.expr("sequence(0, blocks - 1)")).alias("other"))
    unit = F.xxhash64("leader", "element", F.least("own", "other"), F.greatest("own", "other")).alias("unit")
    rows = open_sets.select(unit, "leader", "set_key").join(compared.select("leader", "set_key", "size", "differs"), ["leader", "set_key"])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in _runs(batches, "unit"):
            keys, sizes = unit["set_key"].to_numpy(), unit["size"].to_numpy().astype(np.int64)
            part = _linked_parts(sizes, unit["differs"].combine_chunks(), percent)
            moved = part != np.arange(len(part))
            yield batch_of(a=keys[moved], b=keys[part[moved]])

    rows = rows.select("unit", "set_key", "size", "differs").repartition("unit").sortWithinPartitions("unit")
    return found.unionByName(rows.mapInArrow(each, "a long, b long"))


def _runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of the rows with equal ``key``, from rows sorted by it."""
    held: list[pa.Table] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for a, b in zip(edges[:-1], edges[1:]):
            if a == b:
                continue
            if held and held[0][key][0].as_py() != keys[a]:
                yield pa.concat_tables(held)
                held = []
            held.append(pa.Table.from_batches([batch.slice(a, b - a)]))
    if held:
        yield pa.concat_tables(held)


def _linked_parts(sizes: np.ndarray, differs: pa.ListArray, percent: int) -> np.ndarray:
    """For each of some sets, given by their differences from one other set,
    the first set that links of at least ``percent`` lead to."""
    owner = np.repeat(np.arange(len(sizes)), np.diff(differs.offsets.to_numpy()))
    _, column, count = np.unique(differs.flatten().to_numpy(), return_inverse=True, return_counts=True)
    apart = np.bincount(owner, minlength=len(sizes))
    shared = count[column] > 1
    _, column = np.unique(column[shared], return_inverse=True)
    held = np.zeros((len(sizes), int(column.max(initial=-1)) + 1), np.float32)
    held[owner[shared], column] = 1
    between = apart[:, None] + apart - 2 * (held @ held.T).astype(np.int64)
    both = sizes[:, None] + sizes
    linked = 100 * (both - between) >= percent * (both + between)
    np.fill_diagonal(linked, True)
    part = np.arange(len(sizes))
    while True:
        now = np.where(linked, part, len(part)).min(1)
        now = now[now]
        if (now == part).all():
            return part
        part = now


def link_similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Components of near-equal documents among all documents."""
    return similar_sets(read_table(spark, tables, "documents"))
