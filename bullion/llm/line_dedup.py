"""Near-duplicate lines, by an exact set-similarity join in DataFrame operations.

A line is the set of its five-word shingles, rarest first. Two lines of n and m shingles
with a Jaccard similarity of t share at least t / (1 + t) * (n + m) of them, so they meet
in a short prefix of both. Only pairs whose lengths and whose places of a common shingle
leave room for that many are compared in full. The later line of a similar pair goes.
A line of one to four words has one shingle, the whole line, so only its copies are similar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bullion.session import materialize

WORDS = 5
#: Places of the table of frequencies. Shingles that share a place add up, so it must be large enough for frequent ones to stand out.
TABLE_SIZE = 1 << 18
#: White space at the ends of a line, which doesn't count.
SPACE = " \t\v\f\r"
#: Words of 64 bits in the table that filters lines by content.
BIT_WORDS = 1 << 16


def read_lines(documents: DataFrame) -> DataFrame:
    """(row, doc_id, line_no, line, short, content) of every line that isn't blank.

    content is the line's hash; short lines, of fewer than five words, have it without regard to white space, others but for their ends.
    """
    lines = documents.select("row", "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    lines = lines.withColumn("line", F.trim("line", F.lit(SPACE)))
    lines = lines.where(F.col("line").rlike(r"\S")).withColumn("short", ~F.col("line").rlike(r"^\s*(?:\S+\s+){4}\S"))
    words = F.regexp_replace(F.regexp_replace("line", r"^\s+|\s+$", ""), r"\s+", " ")
    return lines.withColumn("content", F.xxhash64(F.when(F.col("short"), words).otherwise(F.col("line"))))


def lookup_table(values: DataFrame, size: int) -> Column:
    """(place, value) as one array with a value for each of `size` places, 0 where there is none."""
    stored = materialize(values)
    places = values.sparkSession.range(size).join(stored, F.col("id") == F.col("place"), "left")
    pairs = F.sort_array(F.collect_list(F.struct("id", F.coalesce("value", F.lit(0)).alias("value"))))
    return places.agg(F.transform(pairs, lambda x: x["value"])).scalar()


def place_of(hashed: Column) -> Column:
    return hashed.bitwiseAND(F.lit(TABLE_SIZE - 1)).cast("int")


def rarity_table(lines: DataFrame) -> Column:
    """Frequency of all shingles in logarithmic steps, below 128, by the first bits of the shingle's hash."""
    words = lines.select(F.split("line", " ").alias("words")).select("words", F.posexplode("words").alias("place", "word"))
    shingle = F.xxhash64(*(F.get("words", F.col("place") + k) for k in range(WORDS)))
    counted = words.where(F.col("place") <= F.size("words") - WORDS).groupBy(place_of(shingle).alias("place")).count()
    return lookup_table(counted.select("place", F.least(F.floor(4 * F.log2("count")), F.lit(127)).cast("int").alias("value")), TABLE_SIZE)


def with_shingles(lines: DataFrame, rarity: Column) -> DataFrame:
    """Adds `shingles`: distinct codes of five words between single spaces, which sort by frequency, then by hash."""
    words = F.split("line", " ")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (WORDS - 1), F.lit(1)))
    hashed = F.array_distinct(F.transform(starts, lambda start: F.xxhash64(F.slice("words", start, WORDS))))
    code = lambda x: F.shiftleft(F.get("rarity", place_of(x)).cast("long"), 56).bitwiseOR(F.shiftrightunsigned(x, 8))
    # The table is used once in the last step, so Spark puts it there as a constant instead of copying it into each row.
    with_hashes = lines.withColumn("words", words).withColumns({"hashed": hashed, "rarity": rarity}).drop("words")
    return with_hashes.withColumn("shingles", F.sort_array(F.transform("hashed", code))).drop("hashed", "rarity")


def least_overlap(similarity: float, sizes: Column) -> Column:
    """Shingles that two similar lines share, by the sum of their sizes."""
    return F.ceil(F.lit(similarity / (1 + similarity)) * sizes - 1e-9)


def shared_prefixes(lines: DataFrame, rarity: Column, similarity: float) -> DataFrame:
    """One row per distinct line and shingle of its prefix that another line has too.

    doc_id and line_no say where the line appears first. `hub` is the line of the shingle's group
    that has it nearest to the start of its prefix: of near copies, one with the fewest changes.
    """
    size = F.size("shingles")
    prefix = F.slice("shingles", 1, (size - F.ceil(similarity * size - 1e-9) + 1).cast("int"))
    tokens = with_shingles(lines, rarity).select("content", "doc_id", "line_no", size.alias("size"), F.posexplode(prefix).alias("place", "token"))
    distinct = tokens.repartition("token").groupBy("token", "content", "size", "place").agg(F.min(F.struct("doc_id", "line_no")).alias("at"))
    group = Window.partitionBy("token")
    hub = F.min(F.struct("place", "at", "content", "size")).over(group)
    return materialize(distinct.withColumns({"lines": F.count("*").over(group), "hub": hub}).where("lines > 1").drop("lines"))


def may_be_similar(similarity: float, one: str, other: str) -> Column:
    """Whether the lengths of two lines, and the places of a shingle they share, allow the similarity."""
    size, other_size = F.col(f"{one}.size"), F.col(f"{other}.size")
    rest = F.least(size - F.col(f"{one}.place"), other_size - F.col(f"{other}.place"))
    return (F.least(size, other_size) >= similarity * F.greatest(size, other_size) - 1e-9) & (rest >= least_overlap(similarity, size + other_size))


def confirmed(lines: DataFrame, rarity: Column, pairs: DataFrame, similarity: float) -> DataFrame:
    """(content) of the later lines of those (first, later) pairs whose whole shingle sets are similar."""
    pairs = materialize(pairs.distinct())
    # A bit table of fixed size keeps most lines without a pair out of the join that fetches the texts.
    involved = materialize(pairs.select(F.explode(F.array("first", "later")).alias("content")).distinct())
    bit = F.shiftrightunsigned("content", 64 - 6 - BIT_WORDS.bit_length() + 1)
    place, within = F.shiftrightunsigned(bit, 6).cast("int"), bit.bitwiseAND(F.lit(63)).cast("int")
    bits = lookup_table(involved.groupBy(place.alias("place")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), within)).alias("value")), BIT_WORDS)
    texts = lines.select("content", "line").where(F.call_function("getbit", F.get(bits, place), within) == 1)
    texts = texts.join(involved, "content", "left_semi").groupBy("content").agg(F.max("line").alias("line"))
    texts = with_shingles(texts, rarity).select("content", "shingles")
    both = pairs.join(texts.withColumnsRenamed({"content": "first", "shingles": "x"}), "first").join(texts.withColumnsRenamed({"content": "later", "shingles": "y"}), "later")
    common = F.size(F.array_intersect("x", "y"))
    return materialize(both.where(common >= similarity * (F.size("x") + F.size("y") - common) - 1e-9).select(F.col("later").alias("content")).distinct())


def similar_contents(lines: DataFrame, similarity: float) -> DataFrame:
    """(content) of lines that are similar to another one which appears earlier.

    Each line is compared with the hubs of its groups first, which settles most near copies in
    a number of pairs that grows with the lines. Only lines still open meet the rest of a group.
    """
    rarity = rarity_table(lines)
    shared = shared_prefixes(lines, rarity, similarity)
    line, hub = F.struct("at", "content"), F.struct("hub.at", "hub.content")
    with_hub = shared.alias("a").where((F.col("content") != F.col("hub.content")) & may_be_similar(similarity, "a", "hub"))
    with_hub = with_hub.select(F.least(line, hub)["content"].alias("first"), F.greatest(line, hub)["content"].alias("later"))
    settled = confirmed(lines, rarity, with_hub, similarity)

    still_open = shared.where("content != hub.content").join(settled, "content", "left_anti").alias("b")
    earlier = F.struct("a.at", "a.content") < F.struct("b.at", "b.content")
    others = shared.where("content != hub.content").alias("a").join(still_open, (F.col("a.token") == F.col("b.token")) & earlier & may_be_similar(similarity, "a", "b"))
    return settled.union(confirmed(lines, rarity, others.select(F.col("a.content").alias("first"), F.col("b.content").alias("later")), similarity)).distinct()


def remove_similar_lines(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Removes each line that is similar to one that appears earlier, in any document.

    White space at the ends of a line doesn't count. Earlier means a smaller doc_id (null first), then a smaller line number. Returns the columns
    of `documents` with the text that is left, and n_lines and n_removed. Blank lines stay. A null
    text stays null. The documents have to come from a stored table,
    which gives its rows in the same order each time.
    """
    rows = documents.select(F.struct("*").alias("document"), "doc_id", "text", F.monotonically_increasing_id().alias("row"))
    lines = read_lines(rows)
    similar = similar_contents(lines.where("not short"), similarity).withColumn("similar", F.lit(True))
    copy = F.row_number().over(Window.partitionBy("content").orderBy("doc_id", "line_no", "row"))
    judged = lines.select("row", "doc_id", "line_no", "content").withColumn("copy", copy).join(similar, "content", "left")
    removed = judged.where("copy > 1 or similar").groupBy("row").agg(F.collect_set("line_no").alias("removed"))
    kept = F.filter(F.split("text", "\n"), lambda line, place: ~F.array_contains("removed", place))
    cut = rows.join(removed, "row", "left").select(
        "document",
        F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.size(F.split(F.coalesce("text", F.lit("")), "\n")).alias("n_lines"),
        F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"),
    )
    others = [F.col("text") if c == "text" else F.col(f"document.`{c}`").alias(c) for c in documents.columns if c not in ("n_lines", "n_removed")]
    return cut.select(*others, "n_lines", "n_removed")
