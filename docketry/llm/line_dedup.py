"""Removal of lines that repeat, exactly or nearly, anywhere in the corpus.

Every distinct normalised line gets a 64-bit SimHash of its less common words.  The hash is cut into
four blocks, and every pair of blocks is a key: by the pigeonhole principle two hashes that differ
in at most two bits share a key, and many of those that differ in a few more do as well.  Three more
keys, each of two words drawn by hash, catch near copies whose hashes differ in more bits.
Each line is first compared, by edit distance in words, with the most frequent line under its keys.
This joins large groups of near copies without forming all their pairs, but finds only some of
the similar lines.  Then all lines that are still in different groups are compared if they share
one of their rarest pairs of adjacent words, which every two similar lines do.  The lines with one
word grow with the corpus, but few of them share a pair of words.
Of each connected group of lines, the first occurrence stays.

Words are hashed with numpy, on whole Arrow columns; Spark joins and groups the results.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.llm.components import connected_components
from docketry.llm.word_arrays import mix, text_chunks, word_hashes
from docketry.session import cut_lineage, remove_stages

LEAST_WORDS = 5
SIMILARITY = 0.8
BLOCK_BITS = 16
COMMON_SHARE = 16
# Words are told apart by two bytes, from ``FIRST_CODE`` on and below the surrogates of UTF-16.
FIRST_CODE = 0x100
WORD_CODES = 0xCF00
WORDS_AT_ONCE = 1 << 18
DRAWS = 3
LIST_LINES = 4096
PAIRS_AT_ONCE = 1 << 20
# Lines are compared by rare word pairs in one round for each of these ranges of their number of words.
ROUND_SIZES = (0, 32, 64, 96, 160)


def document_key(id_: Column, text: Column) -> Column:
    """Rows with equal ids and texts are one document."""
    return F.xxhash64(id_, text)


def _lines(texts: pa.Array, least_words: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(row, place, size, words) of the lines with at least ``least_words`` words, for runs of texts.

    ``words`` are the word hashes of all these lines, one line after the other.  Lines are
    compared in lower case with everything but letters and digits as one space.
    """
    for row, data, offsets in text_chunks(texts):
        plain = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data))
        plain = pc.replace_substring_regex(pc.utf8_lower(plain), r"[^\p{L}\p{N}\n]+", " ")
        _, data, offsets = next(text_chunks(plain, 1 << 60))
        feeds = np.flatnonzero(data == 10)
        rows = np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets, feeds, "right") - 1])
        starts = np.concatenate([offsets[:-1], feeds + 1])
        order = np.lexsort((starts, rows))
        rows, starts = rows[order], starts[order]
        hashes, first = word_hashes(data, np.append(starts, len(data)))
        size = np.diff(first)
        keep = size >= least_words
        if keep.any():
            place = np.arange(len(rows)) - np.searchsorted(rows, rows)
            yield row + rows[keep], place[keep], size[keep], hashes[np.repeat(keep, size)]


def numbered_words(size: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's words, hashed together with how often the line had them before; returns (words, line of each).

    So the words of a line are all different, and one edit changes at most one of them into another.
    """
    line = np.repeat(np.arange(len(size)), size)
    words = words[np.lexsort((words, line))]
    new = np.ones(len(words), bool)
    new[1:] = (words[1:] != words[:-1]) | (line[1:] != line[:-1])
    own = np.arange(len(words))
    before = (own - np.maximum.accumulate(np.where(new, own, 0))).astype(np.uint64)
    return np.where(new, words, mix(words + before)), line


def _coded_lines(lines: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first line, size, words) for runs of lines of about ``WORDS_AT_ONCE`` words, each word a number below ``WORD_CODES``."""
    lines = lines.cast(pa.large_binary())
    offsets = np.frombuffer(lines.buffers()[1], np.int64)[lines.offset:lines.offset + len(lines) + 1]
    data = np.frombuffer(lines.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(lines):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + 2 * WORDS_AT_ONCE, "right")) - 1)
        yield at, np.diff(offsets[at:end + 1]) // 2, data[offsets[at]:offsets[end]].view(">u2").astype(np.int64) - FIRST_CODE
        at = end


def word_levels(lines: DataFrame) -> np.ndarray:
    """How often each of ``WORD_CODES`` words occurs in ``lines``, eight levels for each doubling.

    The size of the table is fixed, whatever the number of different words.
    """
    def count(batches):
        counts = np.zeros(WORD_CODES, np.int64)
        for batch in batches:
            for _, _, words in _coded_lines(batch.column(0)):
                counts += np.bincount(words, minlength=WORD_CODES)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts[filled])], ["word", "n"])

    counts = lines.select("words").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    levels = np.zeros(WORD_CODES, np.uint8)
    levels[counts["word"].to_numpy()] = np.minimum(255, np.log2(counts["n"].to_numpy() + 1.0) * 8)
    return levels


def sim_hashes(words: np.ndarray, line: np.ndarray, lines: int) -> np.ndarray:
    """64-bit SimHash of each line's words: a bit is set if more than half of the words have it."""
    codes = np.zeros(lines, np.uint64)
    if not len(words):
        return codes
    starts = np.flatnonzero(np.diff(line, prepend=-1))
    half = np.diff(starts, append=len(words)).astype(np.uint64) // np.uint64(2)
    found = np.zeros(len(starts), np.uint64)
    for bit in range(32):  # two counters share a number
        both = np.add.reduceat((words >> np.uint64(bit)) & np.uint64(0x100000001), starts)
        found |= ((both & np.uint64(0xFFFFFFFF)) > half).astype(np.uint64) << np.uint64(bit)
        found |= ((both >> np.uint64(32)) > half).astype(np.uint64) << np.uint64(bit + 32)
    codes[line[starts]] = found
    return codes


def least_hashes(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """``DRAWS`` numbers for each line, each made of two words drawn by hash, so that near copies mostly draw the same."""
    keys = []
    for draw in range(DRAWS):
        pair = [np.minimum.reduceat(mix(words + np.uint64(2 * draw + side + 1)), starts) for side in (0, 1)]
        keys.append(mix(pair[0] + mix(pair[1] + np.uint64(draw))))
    return np.stack(keys, axis=1).view(np.int64)


def lines_of(docs: DataFrame, id_column: str, text_column: str, least_words: int = LEAST_WORDS) -> DataFrame:
    """(document, id, place, name, words) of every line with at least ``least_words`` words.

    ``name`` is a hash of the whole line, and ``words`` has two bytes for each word.
    """
    text = F.col(text_column).cast("string")
    rows = docs.select(document_key(F.col(id_column), text).alias("document"), F.col(id_column).alias("id"), F.make_valid_utf8(text).alias("text"))

    def split(batches):
        for batch in batches:
            for row, place, size, words in _lines(batch.column(2), least_words):
                starts = np.cumsum(size) - size
                spot = (np.arange(len(words)) - np.repeat(starts, size)).astype(np.uint64)
                name = mix(np.add.reduceat(mix(words + mix(spot + np.uint64(1))), starts))
                codes = (words % np.uint64(WORD_CODES) + np.uint64(FIRST_CODE)).astype(">u2")
                ends = np.append(0, np.cumsum(size * 2)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)), pa.array(place.astype(np.int32)), pa.array(name.view(np.int64)),
                    pa.BinaryArray.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(ends), pa.py_buffer(codes.tobytes())]),
                ], ["document", "id", "place", "name", "words"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(split, f"document long, id {id_type}, place int, name long, words binary")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Every different line once, with what its comparisons need.

    Returns (name, copies, words, size, code, drawn, odd0, odd1, rare): ``size`` counts the line's words,
    ``code`` is its SimHash, and ``drawn`` holds more keys of near copies.  ``odd0`` and ``odd1`` have one bit for each
    of 128 groups of words, set if the line has an odd number of them: every changed word changes at most two.

    ``rare`` holds the pairs of adjacent words by which the line can have a partner (see ``rare_pairs``).
    Taking those first whose words are the rarest mostly leaves out a passage that many lines share.
    """
    levels = word_levels(lines)
    common = int(levels.max()) - 8 * int(np.log2(COMMON_SHARE))

    def describe(batches):
        for batch in batches:
            for row, size, codes in _coded_lines(batch.column(2)):
                starts = np.cumsum(size) - size
                words, level = mix(codes.astype(np.uint64) + np.uint64(1)), levels[codes]
                telling = level < common
                code = sim_hashes(words[telling], np.repeat(np.arange(len(size)), size)[telling], len(size))
                taken = rare_pairs(size)
                rare = _rarest_pairs(size, words, level, taken)
                every, _ = numbered_words(size, words)
                bit = np.uint64(1) << (every & np.uint64(63))
                high = (every & np.uint64(64)) > 0
                odd = [np.bitwise_xor.reduceat(np.where(high == side, bit, np.uint64(0)), starts) for side in (False, True)]
                drawn = least_hashes(every, starts)
                yield pa.RecordBatch.from_arrays([
                    *[column.slice(row, len(size)) for column in batch.columns], pa.array(size.astype(np.int32)), pa.array(code.view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(size) + 1, dtype=np.int32) * DRAWS), pa.array(drawn.ravel())),
                    *[pa.array(x.view(np.int64)) for x in odd],
                    pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(taken)).astype(np.int32)), pa.array(rare)),
                ], ["name", "copies", "words", "size", "code", "drawn", "odd0", "odd1", "rare"])

    once = lines.groupBy("name").agg(F.count("*").alias("copies"), F.first("words").alias("words"))
    return once.mapInArrow(describe, "name long, copies long, words binary, size int, code long, drawn array<long>, odd0 long, odd1 long, rare array<int>")


def block_keys(code: Column) -> Column:
    """The keys of a SimHash: every two of its blocks with their numbers."""
    blocks = [F.shiftrightunsigned(code, low).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1)) for low in range(0, 64, BLOCK_BITS)]
    return F.array(*[F.shiftleft(blocks[a], BLOCK_BITS).bitwiseOR(blocks[b]).bitwiseOR(F.lit(k << 2 * BLOCK_BITS))
                     for k, (a, b) in enumerate(combinations(range(len(blocks)), 2))])


def led_lines(distinct: DataFrame) -> DataFrame:
    """(name, other), written: each line with those leaders of its keys that may be similar, by size and odd words.

    The leader is the line that occurs most often, as near copies are mostly closest to it.
    """
    keyed = distinct.select("name", "copies", F.explode(F.concat(block_keys(F.col("code")), "drawn")).alias("key"))
    leaders = keyed.groupBy("key").agg(F.min(F.struct(-F.col("copies"), "name")).alias("leader"), F.count("*").alias("n")).where("n > 1")
    leaders = cut_lineage(leaders.select("key", F.col("leader.name").alias("other")), "line-leaders")
    led = cut_lineage(keyed.join(leaders, "key").where("name != other").select("name", "other").distinct(), "line-pairs")
    marks = distinct.select("name", "size", "odd0", "odd1")
    both = led.join(marks, "name").join(marks.select(*[F.col(c).alias(f"other_{c}") for c in marks.columns]), F.col("other") == F.col("other_name"))
    edits = F.floor(F.greatest("size", "other_size") * (1 - SIMILARITY) + 1e-9)
    changed = sum(F.bit_count(F.col(c).bitwiseXOR(F.col(f"other_{c}"))) for c in ("odd0", "odd1"))
    near = both.where((changed <= 2 * edits) & (F.abs(F.col("size") - F.col("other_size")) <= edits)).select("name", "other")
    near = cut_lineage(near, "near-lines")
    remove_stages(leaders, led)
    return near


def similar_pairs(pairs: DataFrame, distinct: DataFrame) -> DataFrame:
    """The rows of ``pairs``, written, whose lines name and other need at most one word in five changed, added or left out."""
    named = pairs.select("name").unionByName(pairs.select(F.col("other").alias("name"))).distinct()
    texts = cut_lineage(distinct.select("name", "words").join(named, "name", "left_semi"), "compared-lines")
    both = pairs.join(texts, "name").join(texts.select(F.col("name").alias("other"), F.col("words").alias("other_words")), "other")
    most = F.floor(F.greatest(F.length("words"), F.length("other_words")) / 2 * (1 - SIMILARITY) + 1e-9).cast("int")
    line, other = (F.decode(c, "UTF-16BE") for c in ("words", "other_words"))
    similar = cut_lineage(both.where(F.call_function("levenshtein", line, other, most) >= 0).select(pairs.columns), "similar-lines")
    remove_stages(texts)
    return similar


def most_edits(size: np.ndarray) -> np.ndarray:
    """How many words may differ between similar lines of which the longer has ``size`` words."""
    return (size * (1 - SIMILARITY) + 1e-9).astype(np.int32)


def rare_pairs(size: np.ndarray) -> np.ndarray:
    """By how many of its rarest pairs of adjacent words a line of ``size`` words is found.

    A word that is changed or left out takes two pairs from the line, and one that is added splits a
    pair.  So this is one more than a similar line can lack, also where that line is longer and may
    differ in one more word.  Of two similar lines, take the one whose last pair here comes first in
    the common order: the other line has one of these pairs, and has it among its own rarest.
    """
    lacking = np.maximum(2 * most_edits(size), 2 * most_edits(size + 1) - 1)
    return np.minimum(lacking + 1, size - 1).astype(np.int64)


def _rarest_pairs(size: np.ndarray, words: np.ndarray, level: np.ndarray, taken: np.ndarray) -> np.ndarray:
    """Hashes of each line's first ``taken`` pairs of adjacent words, in an order that is the same for all lines."""
    inner = np.ones(len(words), bool)
    inner[np.cumsum(size) - 1] = False
    first = np.flatnonzero(inner)
    rank = (level[first].astype(np.uint64) + level[first + 1]) << np.uint64(55)
    pairs, line = numbered_words(size - 1, rank | (mix(words[first] + mix(words[first + 1] + np.uint64(1))) >> np.uint64(9)))
    starts = np.cumsum(size - 1) - (size - 1)
    return pairs[np.arange(len(pairs)) - starts[line] < taken[line]].astype(np.uint32).view(np.int32)


def _pairs_in_lists(rows: dict, below: int) -> Iterator[pa.RecordBatch]:
    """Possible pairs between the parts of each list whose shorter line has fewer than ``below`` words.

    ``rows`` are whole lists, ordered by list and part.
    """
    count = len(rows["name"])
    new_list = np.append(np.any([np.diff(rows[c]) != 0 for c in ("pair", "low", "high")], axis=0), True)
    new_part = new_list | np.append(np.diff(rows["part"]) != 0, True)
    list_ends, part_ends = (np.flatnonzero(ends) + 1 for ends in (new_list, new_part))
    own = np.arange(count)
    after = part_ends[np.searchsorted(part_ends, own, "right")]
    partners = list_ends[np.searchsorted(list_ends, own, "right")] - after
    total = np.append(0, np.cumsum(partners))
    at = 0
    while at < count:
        end = max(at + 1, int(np.searchsorted(total, total[at] + PAIRS_AT_ONCE, "right")) - 1)
        left = np.repeat(own[at:end], partners[at:end])
        right = np.arange(total[at], total[end]) - total[left] + after[left]
        edits = most_edits(np.maximum(rows["size"][left], rows["size"][right]))
        changed = sum(np.bitwise_count((rows[c][left] ^ rows[c][right]).view(np.uint64)).astype(np.int32) for c in ("odd0", "odd1"))
        shorter = np.minimum(rows["size"][left], rows["size"][right])
        near = (changed <= 2 * edits) & (np.abs(rows["size"][left] - rows["size"][right]) <= edits) & (shorter < below)
        left, right = left[near], right[near]
        if len(left):
            yield pa.RecordBatch.from_arrays([pa.array(rows[c][side]) for side in (left, right) for c in ("name", "part")],
                                             ["name", "part", "other", "other_part"])
        at = end


def lines_by_rare_pairs(distinct: DataFrame) -> DataFrame:
    """(name, part, other, other_part), written: lines of different parts that share a rare pair of words and may be similar.

    Each range of ``ROUND_SIZES`` is a round of its own, for the pairs whose shorter line is in it,
    so that the lists of all lines are never on disk at once.
    """
    long = distinct.select(F.explode("rare").alias("pair")).groupBy("pair").agg(F.ceil(F.count("*") / LIST_LINES).cast("int").alias("blocks"))
    long = cut_lineage(long.where("blocks > 1"), "long-lists")
    largest = np.iinfo(np.int32).max
    found = []
    for low, below in zip(ROUND_SIZES, (*ROUND_SIZES[1:], largest)):
        longest = largest if below == largest else int(below / SIMILARITY)
        found.append(cut_lineage(_pairs_of_round(distinct.where(F.col("size").between(low, longest)), long, below), "line-pairs"))
    pairs = cut_lineage(reduce(DataFrame.unionByName, found), "line-pairs")
    remove_stages(long, *found)
    return pairs


def _pairs_of_round(lines: DataFrame, long: DataFrame, below: int) -> DataFrame:
    """The pairs among ``lines`` whose shorter line has fewer than ``below`` words.

    The lines of a word pair that more than ``LIST_LINES`` lines have are dealt into blocks, and
    every two blocks make a list of their own, so that no task gets all lines of a pair.
    """
    keyed = lines.select("name", "part", "size", "odd0", "odd1", F.explode("rare").alias("pair"))
    keyed = keyed.join(long, "pair", "left").withColumn("own", F.pmod(F.xxhash64("name"), F.coalesce("blocks", F.lit(1))).cast("int"))
    keyed = keyed.withColumn("with", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)))
    keyed = keyed.select("pair", F.least("own", "with").alias("low"), F.greatest("own", "with").alias("high"),
                         "part", "name", "size", "odd0", "odd1")

    def compare(batches):
        rows = None
        for batch in batches:
            more = {c: batch.column(c).to_numpy() for c in batch.schema.names}
            rows = more if rows is None else {c: np.concatenate([rows[c], more[c]]) for c in more}
            changes = np.flatnonzero(np.any([np.diff(rows[c]) != 0 for c in ("pair", "low", "high")], axis=0))
            if len(changes):
                whole = changes[-1] + 1
                yield from _pairs_in_lists({c: x[:whole] for c, x in rows.items()}, below)
                rows = {c: x[whole:] for c, x in rows.items()}
        if rows is not None and len(rows["name"]):
            yield from _pairs_in_lists(rows, below)

    lists = keyed.repartition("pair", "low", "high").sortWithinPartitions("pair", "low", "high", "part")
    return lists.mapInArrow(compare, "name long, part long, other long, other_part long").distinct()


def line_groups(distinct: DataFrame) -> DataFrame:
    """(name, part) of the distinct lines that are similar to others."""
    led = led_lines(distinct)
    similar = similar_pairs(led, distinct)
    parts = connected_components(similar).select(F.col("node").alias("name"), F.col("component").alias("part"))
    remove_stages(led, similar)
    placed = distinct.join(parts, "name", "left").withColumn("part", F.coalesce("part", "name"))
    apart = lines_by_rare_pairs(placed)
    similar = similar_pairs(apart, distinct)
    tops = connected_components(similar.select("part", "other_part"))
    remove_stages(apart, similar)
    tops = tops.select(F.col("node").alias("part"), F.col("component").alias("top"))
    alone = tops.join(parts, tops["part"] == parts["name"], "left_anti").select(F.col("part").alias("name"), F.col("top").alias("part"))
    return parts.join(tops, "part", "left").select("name", F.coalesce("top", "part").alias("part")).unionByName(alone)


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        count_column: str = "dropped_lines", least_words: int = LEAST_WORDS) -> DataFrame:
    """Keep one occurrence of every group of similar lines; adds the number of lines dropped.

    The occurrence with the smallest id and place stays (a NULL id comes first), so every
    group keeps exactly one line, repeated rows of one document aside.  Lines with fewer than
    ``least_words`` words, such as headings, always stay, even where they repeat exactly, as do
    NULL texts and the order of lines.  Other columns are kept as they are.
    """
    lines = cut_lineage(lines_of(docs, id_column, text_column, least_words), "lines")
    distinct = cut_lineage(distinct_lines(lines), "distinct-lines")
    places = cut_lineage(lines.drop("words"), "line-places")
    remove_stages(lines)
    groups = line_groups(distinct)
    remove_stages(distinct)
    spots = places.select("name", "document", "place", F.struct("id", "document", "place").alias("spot"))
    per_line = spots.groupBy("name").agg(F.min("spot").alias("spot"), F.count("*").alias("n"))
    placed = cut_lineage(per_line.join(groups, "name", "left").withColumn("part", F.coalesce("part", "name")), "line-groups")
    kept = placed.groupBy("part").agg(F.min("spot").alias("kept"), F.sum("n").alias("n")).where("n > 1").drop("n")
    repeated = placed.select("name", "part").join(kept, "part").select("name", "kept")
    dropped = (spots.join(repeated, "name").where((F.col("document") != F.col("kept.document")) | (F.col("place") != F.col("kept.place")))
               .groupBy("document").agg(F.collect_set("place").alias("_dropped")))
    dropped = cut_lineage(dropped, "dropped-lines").withColumnRenamed("document", "_document")
    remove_stages(places, placed)
    text = F.col(text_column).cast("string")
    rest = F.array_join(F.filter(F.split(text, "\n"), lambda line, k: ~F.array_contains("_dropped", k)), "\n")
    return (docs.withColumn("_document", document_key(F.col(id_column), text)).join(dropped, "_document", "left")
            .withColumn(text_column, F.when(F.col("_dropped").isNull(), text).otherwise(rest))
            .withColumn(count_column, F.coalesce(F.size("_dropped"), F.lit(0))).drop("_document", "_dropped"))


def deduplicate_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ``documents`` table without repeated lines."""
    return drop_repeated_lines(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))


def keep_first_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop repeated lines, and the documents of which nothing is left."""
    cleaned = drop_repeated_lines(docs, count_column="_dropped_lines")
    left = (F.col("_dropped_lines") == 0) | (F.trim(F.regexp_replace("text", r"\s+", " ")) != "")
    return cleaned.where(left).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)
