"""Near-duplicate texts by Jaccard similarity of five-word shingles, found with a MinHash LSH forest.

Each tree orders texts by a sequence of MinHash values, so texts that share a long prefix
are likely to be alike. Prefixes start long and get shorter until the expected share of
found pairs at the wanted similarity reaches the target. A group with a common prefix links
each member to its first and to its neighbour. Links are verified on the full shingle sets,
and connected texts form a class. Most groups are then in one class; in the others, each
text outside the largest class is compared with the whole group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bullion.llm import vectors
from bullion.session import materialize

WORDS = 5
TREES = 24
LONGEST = 9
BLOCK_TEXTS = 512
MATRIX_COLUMNS = 8192

ENTRY = np.dtype([("prefix", "<u8"), ("content", "<i8")])
MEMBER = np.dtype([("prefix", "<u8"), ("class", "<i8"), ("content", "<i8")])


def depths(similarity: float, recall: float) -> range:
    """Prefix lengths from the longest down to the first that finds the target share of pairs."""
    enough = [d for d in range(1, LONGEST + 1) if 1 - (1 - similarity**d) ** TREES >= recall]
    return range(LONGEST, max(enough, default=1) - 1, -1)


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of the distinct shingles of each text, sorted; a text of one to four words has one."""
    found = vectors.words(*vectors.text_bytes(column), vectors.WHITE_SPACE)
    text, gram = vectors.grams(found, WORDS)
    short = np.flatnonzero(np.bincount(found.text, minlength=len(column)) < WORDS)
    for size in range(1, WORDS):
        few, whole = vectors.grams(found, size)
        alone = np.isin(few, short) & (np.bincount(found.text, minlength=len(column))[few] == size)
        text, gram = np.concatenate([text, few[alone]]), np.concatenate([gram, whole[alone]])
    order = np.lexsort((gram, text))
    text, gram = text[order], gram[order]
    new = np.concatenate([[True], (text[1:] != text[:-1]) | (gram[1:] != gram[:-1])])[: len(text)]
    return text[new], gram[new]


def sign(documents: DataFrame, levels: range) -> DataFrame:
    """(row, doc_id, content, prefixes): a hash of each row's shingle set, and one of every prefix in every tree."""

    def sign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(11)
        flip, factor = random.integers(1, 1 << 32, (2, TREES, LONGEST), dtype=np.uint32)
        for batch in vectors.slices(batches):
            text, gram = shingles(batch.column("text"))
            filled, begins = np.unique(text, return_index=True)
            content = np.zeros(batch.num_rows, np.int64)
            prefixes = np.zeros((len(filled), TREES * len(levels)), np.uint64)
            if len(filled):
                content[filled] = vectors.mixed(np.add.reduceat(vectors.mixed(gram), begins)).astype(np.int64)
                low, column = (gram >> np.uint64(32)).astype(np.uint32), 0
                for tree in range(TREES):
                    path = np.full(len(filled), tree + 1, np.uint64)
                    for depth in range(LONGEST):
                        least = np.minimum.reduceat((low ^ flip[tree, depth]) * (factor[tree, depth] | np.uint32(1)), begins)
                        path = vectors.mixed(path * np.uint64(0x9E3779B97F4A7C15) + least)
                        if depth + 1 in levels:
                            prefixes[:, column], column = path, column + 1
            packed = np.full(batch.num_rows, None, object)
            packed[filled] = [x.tobytes() for x in prefixes]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), pa.array(content), pa.array(packed, pa.binary())], names=["row", "doc_id", "content", "prefixes"])

    return documents.select("row", "doc_id", "text").mapInArrow(sign_batches, "row long, doc_id long, content long, prefixes binary")


def forest_links(contents: DataFrame, buckets: int) -> DataFrame:
    """(a, b): in each group of contents with a common prefix, links to its first and to the neighbour."""

    def linked(entries: np.ndarray) -> np.ndarray:
        entries = np.sort(entries, order=["prefix", "content"])
        same = np.flatnonzero(entries["prefix"][1:] == entries["prefix"][:-1]) + 1
        first = np.searchsorted(entries["prefix"], entries["prefix"][same])
        content = entries["content"]
        pairs = np.concatenate([np.stack([content[first], content[same]], 1), np.stack([content[same - 1], content[same]], 1)])
        return np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 4096):
                part = batch.slice(low, 4096)
                prefix = np.frombuffer(b"".join(x.as_py() for x in part.column("prefixes")), np.uint64)
                entries = np.zeros(len(prefix), ENTRY)
                entries["prefix"], entries["content"] = prefix, np.repeat(part.column("content").to_numpy(), len(prefix) // part.num_rows)
                yield vectors.scattered((prefix % np.uint64(buckets)).astype(np.int64), entries)

    def link(key: tuple, group: pa.Table) -> pa.Table:
        pairs = linked(vectors.gathered(group.column("rows"), ENTRY))
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return contents.select("content", "prefixes").mapInArrow(deal, "bucket int, rows binary").groupBy("bucket").applyInArrow(link, "a long, b long").distinct()


def verified(links: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The links whose shingle sets have at least the wanted similarity."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                common = len(x) + len(y) - len(np.union1d(x, y)) if min(len(x), len(y)) >= similarity * max(len(x), len(y)) else 0
                kept.append(common >= similarity * (len(x) + len(y) - common) - 1e-9)
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    joined = links.join(sets.select(F.col("content").alias("a"), F.col("set").alias("x")), "a").join(sets.select(F.col("content").alias("b"), F.col("set").alias("y")), "b")
    return joined.select("a", "b", "x", "y").mapInArrow(keep, "a long, b long")


def connected(links: DataFrame) -> DataFrame:
    """(content, class): the least content that each one is connected to. Labels spread until none changes."""
    both = materialize(links.union(links.select("b", "a")).distinct())
    labels = materialize(both.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("content"), F.least("a", "least").alias("class")))
    while True:
        heard = both.join(labels.withColumnRenamed("content", "b"), "b").groupBy(F.col("a").alias("content")).agg(F.min("class").alias("heard"))
        nearer = labels.join(heard, "content").select("content", F.least("class", "heard").alias("nearer"), F.col("class").alias("before"))
        # The class is a content too, so its own label is a shortcut.
        jump = labels.select(F.col("content").alias("nearer"), F.col("class").alias("jump"))
        moved = materialize(nearer.join(jump, "nearer").select("content", F.least("nearer", "jump").alias("class"), "before"))
        labels = moved.select("content", "class")
        if moved.where("class != before").isEmpty():
            return labels


def alike(column: pa.ChunkedArray, similarity: float) -> np.ndarray:
    """Matrix of the packed shingle sets that have at least the wanted similarity to each other."""
    sets = [np.frombuffer(x.as_py(), np.uint64) for x in column]
    size = np.array([len(x) for x in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Shingles of one text only can't be common.
    number = np.where(count > 1, np.cumsum(count > 1) - 1, -1)[column]
    text = np.repeat(np.arange(len(sets)), size)[number >= 0]
    number = number[number >= 0]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(number, kind="stable")
    text, number = text[order], number[order]
    for low in range(0, int(number.max(initial=-1)) + 1, MATRIX_COLUMNS):
        a, b = np.searchsorted(number, [low, low + MATRIX_COLUMNS])
        held = np.zeros((len(sets), min(MATRIX_COLUMNS, int(number[-1]) + 1 - low)), np.float32)
        held[text[a:b], number[a:b] - low] = 1
        common += held @ held.T
    near = common >= similarity * (size[:, None] + size - common) - 1e-6
    np.fill_diagonal(near, False)
    return near


def divided_groups(entries: np.ndarray) -> pa.Table:
    """Members of the groups with a common prefix that are in several classes, dealt into blocks.

    Members outside the group's largest class come first, in the blocks below `open`. Groups
    of up to three are left out: links to the first and to the neighbour are all their pairs.
    """
    entries = np.sort(entries, order=["prefix", "class", "content"])
    prefix, kind = entries["prefix"], entries["class"]
    starts = np.flatnonzero(np.concatenate([[True], (prefix[1:] != prefix[:-1]) | (kind[1:] != kind[:-1])])[: len(entries)])
    length = np.diff(starts, append=len(entries))
    _, group, runs = np.unique(prefix[starts], return_inverse=True, return_counts=True)
    size = np.bincount(group, length, len(runs)).astype(np.int64)
    largest = np.zeros(len(starts), bool)
    largest[np.lexsort((length, group))[np.cumsum(runs) - 1]] = True
    outside = size - length[largest]
    chosen = np.repeat(((runs > 1) & (size > 3))[group], length)
    group, settled = np.repeat(group, length)[chosen], np.repeat(largest, length)[chosen]
    order = np.lexsort((settled, group))
    group, entries = group[order], entries[chosen][order]
    rank = np.arange(len(group)) - np.searchsorted(group, group)
    columns = {"block": rank // BLOCK_TEXTS, "blocks": -(-size[group] // BLOCK_TEXTS), "open": -(-outside[group] // BLOCK_TEXTS)}
    return pa.table({"prefix": entries["prefix"].astype(np.int64), "content": entries["content"], **{name: x.astype(np.int32) for name, x in columns.items()}})


def missed_links(contents: DataFrame, sets: DataFrame, similarity: float, buckets: int) -> DataFrame:
    """(a, b): links that join classes whose texts are similar and share a prefix, for (content, class, prefixes).

    Each pair of blocks of a group is compared in a task of its own, which gives at most one link for each text.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 4096):
                part = batch.slice(low, 4096)
                # Texts with a common longer prefix share the shortest one of the tree too.
                prefix = np.frombuffer(b"".join(x.as_py() for x in part.column("prefixes")), np.uint64).reshape(part.num_rows, TREES, -1)[:, :, 0].ravel()
                entries = np.zeros(len(prefix), MEMBER)
                entries["prefix"] = prefix
                for name in ("class", "content"):
                    entries[name] = np.repeat(part.column(name).to_numpy(), TREES)
                yield vectors.scattered((prefix % np.uint64(buckets)).astype(np.int64), entries)

    def divide(key: tuple, group: pa.Table) -> pa.Table:
        return divided_groups(vectors.gathered(group.column("rows"), MEMBER))

    def compare(key: tuple, group: pa.Table) -> pa.Table:
        near, content = alike(group.column("set"), similarity), group.column("content").to_numpy()
        least, before = np.arange(len(content)), None
        while before is None or np.any(least != before):
            before = least
            least = np.minimum(least, np.where(near, least, len(least)).min(1))
            least = least[least]
        joined = np.flatnonzero(least != np.arange(len(least)))
        return pa.table({"a": content[least[joined]], "b": content[joined]})

    dealt = contents.select("content", "class", "prefixes").mapInArrow(deal, "bucket int, rows binary").groupBy("bucket")
    members = materialize(dealt.applyInArrow(divide, "prefix long, content long, block int, blocks int, open int"))
    members = members.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    members = members.select("prefix", "content", "open", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")).where("i < open")
    return members.join(sets.select("content", "set"), "content").groupBy("prefix", "i", "j").applyInArrow(compare, "a long, b long").distinct()


def count_links(members: DataFrame, similarity: float) -> DataFrame:
    """(content, near): rows with another text that is similar, for (content, class, copies, set).

    Similar texts are in one class. Large classes are compared block by block, each pair of
    blocks in a task of its own, and only a number for each text leaves the task.
    """
    sizes = members.groupBy("class").agg(F.ceil(F.count("*") / BLOCK_TEXTS).cast("int").alias("blocks"))
    dealt = members.join(sizes, "class").withColumn("block", F.pmod(F.xxhash64("content"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    dealt = dealt.select("*", other).withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")})

    def compare(key: tuple, group: pa.Table) -> pa.Table:
        near, block = alike(group.column("set"), similarity), group.column("block").to_numpy()
        if key[1].as_py() != key[2].as_py():
            near &= block[:, None] != block
        return pa.table({"content": group.column("content"), "near": (near @ group.column("copies").to_numpy()).astype(np.int64)})

    return dealt.select("class", "i", "j", "content", "block", "copies", "set").groupBy("class", "i", "j").applyInArrow(compare, "content long, near long").groupBy("content").agg(F.sum("near").alias("near"))


def near_duplicates(spark: SparkSession, documents: DataFrame, similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """(row, doc_id, class_id, n_links, first) for every row.

    class_id is the smallest doc_id of the class, and `first` marks one row that has it; n_links counts the other rows whose texts are at
    least `similarity` alike, copies included. A null, empty or blank text is a class of its own
    with no links, under its own doc_id. Case is ignored. `row` numbers the rows as stored.
    """
    buckets = max(64, int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    signed = materialize(sign(rows, depths(similarity, recall)))
    filled = signed.where("prefixes is not null")
    contents = filled.groupBy("content").agg(F.min("row").alias("row"), F.count("*").alias("copies"))
    distinct = signed.join(contents.select("row"), "row", "left_semi").where("prefixes is not null")
    links = materialize(forest_links(distinct, buckets))

    linked = links.select(F.explode(F.array("a", "b")).alias("content")).distinct().join(contents, "content")

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in vectors.slices(batches):
            text, gram = shingles(batch.column("text"))
            cuts = np.searchsorted(text, np.arange(1, batch.num_rows))
            yield pa.RecordBatch.from_arrays([batch.column("content"), batch.column("copies"), pa.array([x.tobytes() for x in np.split(gram, cuts)], pa.binary())], names=["content", "copies", "set"])

    sets = materialize(rows.join(linked, "row").select("content", "copies", "text").mapInArrow(read_sets, "content long, copies long, set binary"))
    classes = connected(verified(links, sets, similarity))
    labelled = sets.select("content").join(classes, "content", "left").select("content", F.coalesce("class", "content").alias("class"))
    missed = materialize(missed_links(distinct.join(labelled, "content"), sets, similarity, buckets))
    if not missed.isEmpty():
        classes = connected(missed.union(classes.where("content != class").select("content", "class")))
    near = count_links(sets.join(classes, "content"), similarity)
    known = contents.join(classes, "content", "left").join(near, "content", "left").select("content", F.coalesce("class", "content").alias("class"), "copies", F.coalesce("near", F.lit(0)).alias("near"))
    judged = filled.select("row", "doc_id", "content").join(known, "content")
    leaders = judged.groupBy("class").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "row")).alias("leader"))
    found = judged.join(leaders, "class").select(
        "row", "doc_id", F.col("leader.doc_id").alias("class_id"), (F.col("copies") - 1 + F.col("near")).alias("n_links"), (F.col("row") == F.col("leader.row")).alias("first")
    )
    blank = signed.where("prefixes is null")
    return found.union(blank.select("row", "doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"), F.lit(True).alias("first")))


def keep_first(spark: SparkSession, documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The rows, with all their columns, without all but the first of each class."""
    again = materialize(near_duplicates(spark, documents, similarity).where("not first").select(F.col("row").alias("repeated_row")))
    rows = documents.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row"))
    return rows.join(again, F.col("row") == F.col("repeated_row"), "left_anti").select("document.*")
