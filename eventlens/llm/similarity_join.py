"""Groups of near-duplicate documents: an exact Jaccard join on word n-grams.

The join is size-aware. Two sets that reach the similarity share a subset of a
size fixed by their own sizes. Small sets list those subsets, so only sets with
an equal subset meet. Large sets have too many subsets; they meet in the
inverted lists of their rarest shingles instead. The boundary between the two
is the set size up to which listing subsets costs less than reading lists.

Only sets that can have a partner go on. They are gathered into candidate
groups, and there the overlaps of all pairs of different sets are counted:
frequent shingles by a matrix product, the others by scanning inverted lists.
Equal sets are compared once for all their documents, so a group of thousands
of exact copies costs no more than one text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.components import connected_components
from eventlens.llm.storage import saved
from eventlens.llm.words import byte_values, mix, shingle_hashes, text_chunks, word_hashes

#: Words are separated by ASCII white space only.
_WORDS = byte_values(b" \t\n\v\f\r")
#: Largest sets whose subsets are ever listed; beyond it their number explodes.
_MOST_SUBSET_WORDS = 19
#: Shingles that one task compares at once. Larger candidate groups are compared block by block.
BLOCK_SHINGLES = 2_000_000
#: Shingles of smaller groups that share a task.
TASK_SHINGLES = 400_000
#: Size of the bitmap that marks documents with possible partners: 8 MB for any corpus.
FILTER_BITS = 1 << 26
#: Entries of the matrix of frequent shingles, and list entries and pairs counted at once: about 130 MB each.
MATRIX_ENTRIES, STRIP_PAIRS = 1 << 25, 1 << 22
#: A shingle is frequent in at least one of so many sets; below that its list is cheaper than a column.
_FREQUENT = 32


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", *,
                          words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` and ``n_links``.

    Two documents link when their sets of distinct ``words``-word shingles have
    ``100 * intersection >= percent * union``; ``component_id`` is the smallest id
    reachable by links, and ``n_links`` the number of other documents that the document
    itself links with. A text of fewer words is one shingle. Documents without
    words (null, empty or blank texts) have no shingles and link with nothing.
    Rows without an id are returned with a null component and take no part.
    Rows that repeat an id are compared each by its own text and share their
    row's smallest component. An empty table gives no rows. Other columns are ignored.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    heads = saved(docs.mapInArrow(_heads(words, percent),
                                  "id long, n_shingles long, set_id long, need int, head array<long>"), "shingle-heads")
    sets = (heads.where("n_shingles > 0 AND id IS NOT NULL").groupBy("set_id", "n_shingles", "need")
            .agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("head").alias("head")))
    members = _candidate_groups(sets, percent)
    links = saved(_links_within_groups(docs, members, words, percent), "links")
    merged = connected_components(links.select("a", "b")).withColumnRenamed("node", "set_id")
    representatives = sets.select("set_id", "id").join(merged, "set_id")
    smallest = representatives.groupBy("component").agg(F.min("id").alias("component_id"))
    grouped = merged.join(smallest, "component").select("set_id", "component_id")
    partners = links.groupBy(F.col("a").alias("set_id")).agg(F.sum("partners").alias("partners"))
    alone = sets.select("set_id", F.col("id").alias("own"), "copies")
    answer = (alone.join(grouped, "set_id", "left").join(partners, "set_id", "left")
              .select("set_id", F.coalesce("component_id", "own").alias("component_id"),
                      (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links")))
    return (heads.select("id", "n_shingles", F.when(F.expr("n_shingles > 0 AND id IS NOT NULL"), F.col("set_id")).alias("set_id"))
            .join(answer, "set_id", "left")
            .select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))


def _missing(size, percent: int):
    """How many of its elements a set of this size can lack in a partner: size - ceil(percent/100 * size)."""
    return size * (100 - percent) // 100


def _spare(size, percent: int):
    """Shared shingles wanted of every head: the more, the longer the heads and the rarer chance meetings."""
    return _missing(size, percent) // 2 + 1


def _shingle_sets(batch: pa.RecordBatch, words: int) -> Iterator[np.ndarray]:
    hashes, first = shingle_hashes(*word_hashes(batch.column("text"), _WORDS), words)
    for begin, end in zip(first[:-1], first[1:], strict=True):
        yield np.unique(hashes[begin:end])


def _set_id(shingles: np.ndarray) -> np.int64:
    return mix(mix(shingles).sum(keepdims=True) + np.uint64(len(shingles))).astype(np.int64)[0]


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in arrays])]).astype(np.int32)
    values = np.concatenate([np.zeros(0, np.uint64), *arrays]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def _heads(words: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per document, the size and id of its set and the set's head, its smallest hashes.

    Linked sets share at least ``need`` shingles within their heads, by the
    pigeonhole principle: too few elements are missing for the others to fill a head.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text"):
            sizes, ids, needs, heads = [], [], [], []
            for shingles in _shingle_sets(batch, words):
                n = len(shingles)
                sizes.append(n)
                ids.append(_set_id(shingles))
                needs.append(_spare(-(-n * percent // 100), percent))
                heads.append(shingles if n <= _MOST_SUBSET_WORDS else shingles[:_missing(n, percent) + _spare(n, percent)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                 pa.array(needs, pa.int32()), _lists(heads)], ["id", "n_shingles", "set_id", "need", "head"])
    return run


def _candidate_groups(sets: DataFrame, percent: int) -> DataFrame:
    """Rows ``set_id, id, copies, n_shingles, cluster``: linked sets are always in one cluster; sets without partners are left out."""
    postings = sets.select("set_id", "n_shingles", "need", F.explode("head").alias("shingle"))
    shared = saved(postings.groupBy("shingle").agg(F.count("*").alias("lists")).where("lists > 1"), "shared-shingles")
    boundary = _subset_boundary(sets, shared, percent)
    # A set keeps its rarest shingles, all but need - 1 of its head; those in no other head find nothing.
    rare = (postings.where(F.col("n_shingles") > boundary * percent // 100).join(shared, "shingle")
            .groupBy("set_id", "need")
            .agg(F.sort_array(F.collect_list(F.struct("lists", "shingle"))).alias("found"))
            .withColumn("keep", F.expr("size(found) - need + 1")).where("keep > 0")
            .select("set_id", F.explode(F.slice("found", 1, F.col("keep"))).alias("x"))
            .select("set_id", F.col("x.shingle").alias("key")))
    subsets = (sets.where(F.col("n_shingles") <= boundary).select("set_id", "head")
               .mapInArrow(_subsets(percent), "set_id long, key long"))
    keys = saved(rare.unionByName(subsets), "candidate-keys")
    edges = keys.join(keys.groupBy("key").agg(F.min("set_id").alias("b"), F.max("set_id").alias("most")).where("b < most"), "key")
    clusters = connected_components(edges.select(F.col("set_id").alias("a"), "b").distinct())
    return saved(clusters.select(F.col("node").alias("set_id"), F.col("component").alias("cluster"))
                 .join(sets.select("set_id", "id", "copies", "n_shingles"), "set_id"), "candidate-groups")


def _subset_boundary(sets: DataFrame, shared: DataFrame, percent: int) -> int:
    """The largest set size up to which listing subsets costs no more rows than reading the inverted lists."""
    row = shared.agg(F.sum(F.col("lists").cast("double") * F.col("lists")).alias("read"), F.sum("lists").alias("entries")).first()
    mean_list = (row["read"] or 0.0) / (row["entries"] or 1)
    best = 0
    for size in range(1, _MOST_SUBSET_WORDS + 1):
        subsets = sum(_choose(size, gone) for gone in range(_missing(size, percent) + 1))
        if subsets > (_missing(size, percent) + 1) * max(mean_list, 1.0):
            break
        best = size
    return best


def _choose(n: int, k: int) -> int:
    out = 1
    for i in range(k):
        out = out * (n - i) // (i + 1)
    return out


def _subsets(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Hashes of all subsets that a set can have in common with a linked one, at most ``_missing`` elements smaller."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for set_id, head in zip(batch.column("set_id").to_pylist(), batch.column("head"), strict=True):
                shingles = mix(np.array(head.values).view(np.uint64))
                total, n = shingles.sum(), len(shingles)
                keys = [total + np.uint64(n)]
                for gone in range(1, _missing(n, percent) + 1):
                    picked = shingles[np.array(list(combinations(range(n), gone)))].sum(axis=1)
                    keys.extend(total - picked + np.uint64(n - gone))
                keys = mix(np.array(keys, dtype=np.uint64)).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), set_id)), pa.array(keys)], ["set_id", "key"])
    return run


def _links_within_groups(docs: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Rows ``a, b, partners``: links between set ids that connect exactly the linked sets, and how many documents ``a`` links with.

    A set has a row for every task that compares it; its partners are their sum,
    as every pair of sets meets in one task only.
    """
    total = members.agg(F.sum("n_shingles")).first()[0] or 0
    tasks = int(total // TASK_SHINGLES + 1)
    blocks = (members.groupBy("cluster").agg(F.sum("n_shingles").alias("size"))
              .withColumn("blocks", F.ceil(F.col("size") / BLOCK_SHINGLES).cast("int")))
    placed = (members.join(blocks, "cluster")
              .withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
              .select("id", "set_id", "copies", "cluster", "blocks", "block"))
    sets = (docs.where("id IS NOT NULL").select("id", "text", _bit(F.col("id")).alias("bit"))
            .mapInArrow(_full_sets(words, _bitmap_of(members)), "id long, set_id long, shingles array<long>"))
    texts = sets.join(placed, ["id", "set_id"])
    # Small clusters share a task; of a large one, each block and every two blocks have a task of their own.
    # Both go through one plan, as a union would compute and shuffle the sets twice.
    others = F.explode(F.expr("sequence(0, blocks - 1)"))
    task = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("cluster"), F.lit(tasks))).otherwise(F.col("cluster"))
    dealt = (texts.withColumn("other", others)
             .select(task.alias("task"), F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "cluster", "block", "set_id", "copies", "shingles"))
    return dealt.groupBy("task", "low", "high").applyInArrow(_linked(percent), "a long, b long, partners long")


def _bit(ids: Column) -> Column:
    return F.pmod(F.xxhash64(ids), F.lit(FILTER_BITS))


def _bitmap_of(members: DataFrame) -> Broadcast:
    """A bitmap of fixed size with the hashed ids of ``members``, to leave out most other documents before the join."""
    parts = (members.select(_bit(F.col("id")).alias("bit")).groupBy(F.shiftright("bit", 15).alias("part"))
             .agg(F.bitmap_construct_agg(F.col("bit").bitwiseAND(F.lit(32767))).alias("bits")).toLocalIterator())
    bitmap = np.zeros((FILTER_BITS >> 15, 4096), np.uint8)
    for row in parts:
        bitmap[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return members.sparkSession.sparkContext.broadcast(bitmap.ravel())


def _full_sets(words: int, bitmap: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text"):
            bit = batch.column("bit").to_numpy()
            batch = batch.filter(pa.array((bitmap.value[bit >> 3] >> (bit & 7) & 1).astype(bool)))
            sets = list(_shingle_sets(batch, words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([_set_id(s) for s in sets], pa.int64()), _lists(sets)], ["id", "set_id", "shingles"])
    return run


def _linked(percent: int) -> Callable[[pa.Table], pa.Table]:
    def run(group: pa.Table) -> pa.Table:
        # Rows that repeat an id with its text bring their set again.
        _, once = np.unique(group.column("set_id").to_numpy(), return_index=True)
        group = group.take(once).combine_chunks().sort_by([("cluster", "ascending"), ("block", "ascending")])
        clusters, blocks = group.column("cluster").to_numpy(), group.column("block").to_numpy()
        ids, copies = group.column("set_id").to_numpy(), group.column("copies").to_numpy()
        lists = pa.concat_arrays(group.column("shingles").chunks)
        offsets, shingles = lists.offsets.to_numpy(), lists.values.to_numpy()
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(clusters)) + 1, [len(ids)]])
        across = group.column("low")[0] != group.column("high")[0]
        b, partners = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
            second = int(np.searchsorted(blocks[begin:end], blocks[end - 1])) if across else 0
            if across and not second:  # the other block is empty
                second = end - begin
            label, found = _links_of(offsets[begin:end + 1] - offsets[begin], shingles[offsets[begin]:offsets[end]],
                                     copies[begin:end], second, percent)
            b.append(ids[begin:end][label])
            partners.append(found)
        return pa.table({"a": ids, "b": np.concatenate(b), "partners": np.concatenate(partners)})
    return run


def _links_of(offsets: np.ndarray, shingles: np.ndarray, copies: np.ndarray, second: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """For every set, the position of another set of its component, the same for all of them, and the copies of its partners.

    Compares all pairs of sets; or, where ``second`` is not 0, each set before that position with each one from there on.
    """
    sizes = np.diff(offsets)
    n = len(sizes)
    label, partners = np.arange(n), np.zeros(n, np.int64)
    _, token, length = np.unique(shingles, return_inverse=True, return_counts=True)
    owner = np.repeat(label, sizes)
    frequent = np.argsort(-length, kind="stable")[:max(1, MATRIX_ENTRIES // n)]
    frequent = frequent[(length[frequent] > 1) & (length[frequent] * _FREQUENT >= n)]
    column = np.full(len(length), -1)
    column[frequent] = np.arange(len(frequent))
    column = column[token]
    matrix = np.zeros((n, len(frequent)), np.float32)
    matrix[owner[column >= 0], column[column >= 0]] = 1
    listed = (column < 0) & (length[token] > 1)
    token, owner = token[listed], owner[listed]
    first = np.searchsorted(owner, np.arange(n + 1))
    by_token = np.argsort(token, kind="stable")
    lists, start = owner[by_token], np.searchsorted(token[by_token], np.arange(len(length)))
    # Strips of sets with about equally many list entries and pairs.
    read = np.concatenate([[0], np.cumsum(length[token])])[first]
    cost = (read + n * np.arange(n + 1)) // STRIP_PAIRS
    rows = second or n
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(cost[:rows])) + 1, [rows]])
    for x, y in zip(cuts[:-1], cuts[1:], strict=True):
        left = second or x  # the first set that this strip is compared with
        common = (matrix[x:y] @ matrix[left:].T).astype(np.int64)
        mine = token[first[x]:first[y]]
        runs = length[mine]
        at = np.arange(runs.sum()) + np.repeat(start[mine] - (np.cumsum(runs) - runs), runs)
        row, other = np.repeat(owner[first[x]:first[y]] - x, runs), lists[at] - left
        pairs = (row * (n - left) + other)[other >= 0]
        common += np.bincount(pairs, minlength=common.size).reshape(common.shape)
        linked = (100 + percent) * common >= percent * (sizes[x:y, None] + sizes[left:])
        if not second:
            linked = np.triu(linked, 1)
        partners[x:y] += linked @ copies[left:]
        partners[left:] += copies[x:y] @ linked
        for i in np.flatnonzero(linked.any(axis=1)):
            near = label[left:][linked[i]]
            if (near != label[x + i]).any():
                near = np.append(near, label[x + i])
                label[np.isin(label, near)] = near.min()
    return label, partners


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table: four-word shingles, similarity of 85 percent or more."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"), words=4, percent=85)
