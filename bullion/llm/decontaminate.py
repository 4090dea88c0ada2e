"""Benchmark items that occur in documents, up to a share of edits.

An item that occurs with at most k edits, split into k + 1 pieces, has a piece that
occurs unchanged. One automaton finds all pieces in a single pass over each text, and
only the text around a hit is compared with the whole item, by Myers' bit-parallel
edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bullion.session import materialize

#: Bytes of items that one scan looks for; more items take more scans.
SCAN_BYTES = 16 << 20

_PLAIN = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def plain(text: str | None) -> str:
    """Lower-case words with single spaces between, one character for each UTF-8 byte. Null is empty."""
    return b" ".join((text or "").lower().encode().translate(_PLAIN).split()).decode("latin-1")


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """The item in edits + 1 parts of about the same length, each with its place."""
    cuts = [len(item) * k // (edits + 1) for k in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:]) if b > a]


def letter_masks(item: str) -> dict[str, int]:
    masks: dict[str, int] = {}
    for place, letter in enumerate(item):
        masks[letter] = masks.get(letter, 0) | 1 << place
    return masks


def least_edits(size: int, masks: dict[str, int], text: str) -> int:
    """Edits between an item of `size` letters and the part of the text that is nearest to it."""
    ones, last = (1 << size) - 1, 1 << (size - 1)
    up, down, score = ones, 0, size
    best = size
    for letter in text:
        match = masks.get(letter, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        rise, fall = down | ~(diagonal | up) & ones, up & diagonal
        score += bool(rise & last) - bool(fall & last)
        best = min(best, score)
        rise, fall = rise << 1 & ones, fall << 1 & ones
        up, down = fall | ~(diagonal | rise) & ones, rise & diagonal
    return best


def scan(documents: DataFrame, items: list[tuple[int, str]], edit_share: float) -> DataFrame:
    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places: dict[str, list[tuple[int, int]]] = {}
        budgets = [int(edit_share * len(text)) for _, text in items]
        masks = [letter_masks(text) for _, text in items]
        for number, (_, text) in enumerate(items):
            for place, piece in pieces(text, budgets[number]):
                places.setdefault(piece, []).append((number, place))
        automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            automaton.add_word(piece, (len(piece), found))
        automaton.make_automaton()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                text = plain(text.as_py())
                best: dict[int, int] = {}
                tried: dict[int, int] = {}
                for end, (size, found) in automaton.iter(text) if places else ():
                    for number, place in found:
                        start, budget = end + 1 - size - place, budgets[number]
                        # Hits whose starts differ by no more than the budget need one comparison.
                        if best.get(number) == 0 or (number in tried and abs(start - tried[number]) <= budget):
                            continue
                        length = len(items[number][1])
                        tried[number] = start
                        edits = least_edits(length, masks[number], text[max(start - 2 * budget, 0) : max(start + length + 3 * budget, 0)])
                        if edits <= budget:
                            best[number] = min(edits, best.get(number, edits))
                rows += [(doc_id, items[number][0], edits) for number, edits in best.items()]
            doc_ids, item_ids, edits = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(item_ids, pa.int64()), pa.array(edits, pa.int32())], names=["doc_id", "item_id", "edits"])

    return documents.select("doc_id", "text").mapInArrow(scan_batches, "doc_id long, item_id long, edits int")


def find_items(documents: DataFrame, benchmark: DataFrame, edit_share: float = 0.07) -> DataFrame:
    """(doc_id, item_id, edits) for each item that a document holds with at most `edit_share` of its length in edits.

    Case, punctuation and white space don't count. Items without letters or digits, and null
    texts, match nothing; a repeated row gives repeated pairs.
    """
    items = benchmark.select("item_id", "text").where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    scans = size // SCAN_BYTES + 1
    found = None
    for k in range(scans):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(scans)) == k) if scans > 1 else items
        known = sorted(((x["item_id"], plain(x["text"])) for x in part.collect()), key=str)  # about SCAN_BYTES
        hits = scan(documents, [x for x in known if x[1]], edit_share)
        found = hits if found is None else found.union(hits)
    return found


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, edit_share: float = 0.07) -> DataFrame:
    """The rows, with all their columns, that hold no benchmark item."""
    # Ids may be null or shared, so rows go by their number. The documents have to come from a stored table.
    number = F.monotonically_increasing_id()
    found = materialize(find_items(documents.select(number.alias("doc_id"), "text"), benchmark, edit_share).select(F.col("doc_id").alias("found_row")).distinct())
    rows = documents.select(F.struct("*").alias("document"), number.alias("row"))
    return rows.join(found, F.col("row") == F.col("found_row"), "left_anti").select("document.*")
