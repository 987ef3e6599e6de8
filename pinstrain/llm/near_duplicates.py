"""Groups of documents whose sets of word n-grams nearly agree.

Two documents link when the Jaccard similarity of their n-gram sets reaches
a threshold; a group is everything that links reach. The join is exact, but for
the chance that `run_keys` states for long texts.

1. Every text becomes its sorted set of 64-bit n-gram codes. Documents with
   equal sets are one from here on, so copies cost one row each.
2. Sets that may link meet by a pigeonhole argument: linked sets differ in
   at most d n-grams, so when the code range is cut into more than d parts, some
   part is equal in both. Only sets that share such a part are compared. For
   thresholds that leave parts with few codes, sets meet by runs of codes that
   follow each other in both (see `run_keys`).
3. Sets that meet, directly or through others, are joined with a prefix tree
   over the sorted codes, in tiles of bounded size.

Empty cases: a null text or one without words has an empty set and links
with nothing. A text with fewer words than an n-gram has one n-gram, all its
words. Rows without an id are grouped with nothing and keep a null component;
repeated rows of one id stay repeated.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinstrain.llm.byte_text import WHITE_SPACE, find_words, is_separator, pieces, scramble, window_codes
from pinstrain.operators.components import connected_components
from pinstrain.sources.tables import read_table

WORDS = 3
PERCENT = 90
#: Codes in the two halves of a tile together; bounds the memory of one join task.
TILE_CODES = 4_000_000
#: Sets in the two halves of a tile together; bounds the time of one join task, which grows with their square.
TILE_SETS = 20_000
STRIDE = 64
#: Each size class reaches from its smallest size to just below this multiple of it.
CLASS_RATIO = 1.2
#: Parts with at most so many codes agree by chance and are passed over where others suffice.
SMALL_PART = 2
#: Below this similarity parts hold too few codes to tell texts apart, and runs of codes serve as keys.
LEAST_PART_PERCENT = 90
#: Sets of twice as many codes or more give keys for a share of their runs, at least about so many.
LEAST_RUNS = 64


def ngram_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> list[np.ndarray]:
    """The sorted distinct n-gram codes of every document of a piece."""
    found = find_words(data, offsets, is_separator(WHITE_SPACE))
    windows, bounds = window_codes(found.code, words), found.bounds
    sets = []
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if last - first >= words:
            sets.append(np.unique(windows[first : last - words + 1]))
        else:
            sets.append(window_codes(found.code[first:last], last - first) if last > first else windows[:0])
    return sets


def part_keys(codes: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the parts of a set of codes; two sets that link have one in common.

    Sets A and B that link differ in at most (|A| + |B|) (100 - p) / (100 + p)
    codes, so all but that many parts are equal. The number of parts follows from
    the largest size of the set's class, and a set that can link into the next
    class gives keys for both.

    There are `spare` more parts than needed, so over `spare` parts are equal. If all
    of them are small, both sets have more than `spare` small parts; only such
    sets give keys for small parts, and then for pairs of them, since one empty or
    nearly empty part would bring unrelated short texts together. Classes whose sets
    link only when they are equal need no keys.
    """
    keys, low = [codes[:0]], 1
    while 100 * len(codes) >= percent * low:
        high = max(low + 1, int(low * CLASS_RATIO))
        unlike = 2 * (high - 1) * (100 - percent) // (100 + percent)
        if len(codes) < high and unlike:
            spare = 1 + unlike // 8
            parts = unlike + 1 + spare
            part = ((codes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            running = np.concatenate(([np.uint64(0)], np.cumsum(scramble(codes + np.uint64(1)), dtype=np.uint64)))
            edges = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
            sums = running[edges[1:]] - running[edges[:-1]]
            key = scramble(scramble(sums) + np.arange(parts, dtype=np.uint64) + np.uint64(high << 32))
            large = np.diff(edges) > SMALL_PART
            keys.append(key[large])
            small = key[~large]
            if len(small) > spare:
                one, other = np.triu_indices(len(small), 1)
                keys.append(scramble(small[one] + scramble(small[other])))
        low = high
    return np.concatenate(keys)


def run_keys(codes: np.ndarray, percent: int) -> np.ndarray:
    """Keys of runs of neighbours in a sorted set of codes; two sets that link have one in common.

    The d codes in which two sets differ cut their s common codes into at most d + 1
    runs, so one run has over (s - 1) // (d + 1) codes. The set gives keys for the run
    lengths that follow from every s with which it can link.

    At the threshold, about two fifths of all runs are common. Sets of 2 * LEAST_RUNS codes
    or more therefore give only the keys that a hash picks, by a share that halves
    whenever the size doubles, so what a larger set picks a smaller one picks too. The
    chance that two long sets at the threshold share none of them is below 1 in 10^8.
    """
    size = len(codes)
    common = np.arange(-(-percent * size // 100), size + 1)
    unlike = common * (100 - percent) // percent
    lengths = np.unique(((common - 1) // (unlike + 1) + 1)[unlike > 0])
    keys = np.concatenate([codes[:0], *(window_codes(codes, int(length)) for length in lengths)])
    halvings = max(size // LEAST_RUNS, 1).bit_length() - 1
    return keys[keys & np.uint64((1 << halvings) - 1) == 0]


def join_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the index of a set that stands for everything it links to within the list.

    The sorted sets are the paths of a prefix tree, visited depth first. The
    state at a node counts, for every other set, how many codes of the path it
    holds; paths with a common beginning share that work. A path is left as
    soon as the codes that remain cannot lift any other set to the threshold.
    Sets already known to be reachable from one another are not compared.
    """
    count = len(sets)
    order = sorted(range(count), key=lambda i: sets[i].astype(">u8").tobytes())
    size = np.array([len(sets[i]) for i in order])
    flat = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)[1]
    ends = np.cumsum(size)
    holder = np.repeat(np.arange(count), size)[np.argsort(flat, kind="stable")]
    held = np.concatenate(([0], np.cumsum(np.bincount(flat))))
    group = np.arange(count)
    path, states = flat[:0], [(0, np.zeros(count, dtype=np.int64))]
    for i in range(count):
        others = i + 1 + np.flatnonzero(group[i + 1 :] != group[i])
        needed = -(-percent * (size[i] + size[others]) // (100 + percent))
        others, needed = (column[np.minimum(size[others], size[i]) >= needed] for column in (others, needed))
        if not len(others):
            continue
        codes = flat[ends[i] - size[i] : ends[i]]
        same = min(len(path), len(codes))
        differs = np.flatnonzero(path[:same] != codes[:same])
        same = int(differs[0]) if len(differs) else same
        while states[-1][0] > same:
            states.pop()
        path = codes
        depth, shared = states[-1]
        while len(others) and depth < size[i]:
            step = codes[depth : depth + STRIDE]
            runs = held[step + 1] - held[step]
            at = np.repeat(held[step] - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())
            shared = shared + np.bincount(holder[at], minlength=count)
            depth += len(step)
            states.append((depth, shared))
            most = shared[others] + np.minimum(size[i] - depth, size[others] - shared[others])
            others, needed = others[most >= needed], needed[most >= needed]
        for j in others[shared[others] >= needed]:
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
    result = np.empty(count, dtype=np.int64)
    result[order] = np.array(order)[group]
    return result


def near_duplicate_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Gives every row of `docs` (doc_id, text) its n-gram count and its group.

    Returns doc_id, n_shingles and component_id, the smallest doc_id of the
    document's group.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = _describe(docs, words).checkpoint()
    alike = ["n_shingles", "sum_a", "sum_b"]
    first = described.where("doc_id IS NOT NULL AND n_shingles > 0").groupBy(*alike).agg(F.min("doc_id").alias("first_id"))
    clusters = connected_components(_meeting_sets(docs, words, percent)).withColumnRenamed("id", "sum_a")
    links = _join_in_tiles(docs, first.join(clusters, "sum_a"), words, percent)
    groups = connected_components(links).withColumnRenamed("id", "first_id")
    members = first.join(groups, "first_id", "left").select(*alike, F.coalesce("component", "first_id").alias("component"))
    group = F.when(F.col("n_shingles") == 0, F.col("doc_id")).when(F.col("doc_id").isNotNull(), F.col("component"))
    return described.join(members, alike, "left").select("doc_id", "n_shingles", group.alias("component_id"))


def _sum_codes(codes: np.ndarray, salt: int) -> int:
    """A number that stands for a whole set."""
    return int(np.sum(scramble(codes ^ np.uint64(salt)), dtype=np.uint64))


_SALTS = (0x5851F42D, 0x14057B7E)


def _describe(docs: DataFrame, words: int) -> DataFrame:
    """Per row, the size of its set and 128 bits that tell sets apart."""

    def describe(batches):
        for rows, data, offsets in pieces(batches):
            sets = ngram_sets(data, offsets, words)
            sums = (pa.array(np.array([_sum_codes(s, salt) for s in sets], dtype=np.uint64).view(np.int64)) for salt in _SALTS)
            size = pa.array([len(s) for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), size, *sums], names=["doc_id", "n_shingles", "sum_a", "sum_b"])

    return docs.mapInArrow(describe, "doc_id long, n_shingles long, sum_a long, sum_b long")


def _meeting_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs of set numbers (sum_a) that connect all sets with a key in common.

    The keys of all sets are dealt out and sorted once; the sets of a key are all
    paired with its first one while the rows stream past, so a key that many sets
    share takes no memory.
    """

    keys_of = part_keys if percent >= LEAST_PART_PERCENT else run_keys

    def give_keys(batches):
        for _, data, offsets in pieces(batches):
            sets = [s for s in ngram_sets(data, offsets, words) if len(s)]
            if sets:
                keys = [keys_of(s, percent) for s in sets]
                owner = np.repeat(np.array([_sum_codes(s, _SALTS[0]) for s in sets], dtype=np.uint64), [len(k) for k in keys])
                columns = (pa.array(x.view(np.int64)) for x in (np.concatenate(keys), owner))
                yield pa.RecordBatch.from_arrays([*columns], names=["key", "owner"])

    def pair(batches):
        last = (np.empty(0, np.int64), np.empty(0, np.int64))
        for batch in batches:
            key, owner = (np.concatenate((x, batch.column(c).to_numpy())) for x, c in zip(last, ("key", "owner"), strict=True))
            begins = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
            hub = np.repeat(owner[begins], np.diff(np.append(begins, len(key))))
            last = (key[-1:], hub[-1:])
            pairs = np.unique(np.stack((owner, hub))[:, owner != hub], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])

    keys = docs.where("doc_id IS NOT NULL").mapInArrow(give_keys, "key long, owner long")
    return keys.repartition("key").sortWithinPartitions("key", "owner").mapInArrow(pair, "a long, b long")


def _join_in_tiles(docs: DataFrame, clusters: DataFrame, words: int, percent: int) -> DataFrame:
    """Links within every cluster of sets, as pairs of an id and the id that stands for its group in a tile.

    A cluster is cut into as many parts as its sets need, and each pair of
    parts is a tile, so any two of its sets meet in one task of bounded size.
    """

    def pack(batches):
        for rows, data, offsets in pieces(batches):
            packed = pa.array([s.tobytes() for s in ngram_sets(data, offsets, words)], pa.binary())
            kept = [rows.column(c) for c in ("doc_id", "component", "parts")]
            yield pa.RecordBatch.from_arrays([*kept, packed], names=["doc_id", "component", "parts", "codes"])

    def join(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        group = join_sets([np.frombuffer(c.as_buffer(), np.uint64) for c in table.column("codes")], percent)
        return pa.table({"a": ids, "b": ids[group]})

    parts = clusters.groupBy("component").agg(
        F.ceil(2 * F.greatest(F.sum("n_shingles") / TILE_CODES, F.count("*") / TILE_SETS)).cast("int").alias("parts")
    )
    placed = clusters.join(parts, "component").select(F.col("first_id").alias("doc_id"), "component", "parts")
    sets = docs.join(placed, "doc_id").mapInArrow(pack, "doc_id long, component long, parts int, codes binary")
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    tiles = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "doc_id", "codes", "component", F.least(own, "other").alias("low"), F.greatest(own, "other").alias("high")
    )
    return tiles.groupBy("component", "low", "high").applyInArrow(join, "a long, b long").where("a != b")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document: three-word n-grams, Jaccard similarity 0.9 or more."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
