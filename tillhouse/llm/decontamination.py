"""Finds benchmark items inside documents, so that a model isn't trained on its own test.

1. Windows as long as the items slide over every document, and each gets a 64-bit SimHash of its words
   (Charikar, "Similarity Estimation Techniques from Rounding Algorithms").
2. A fingerprint is cut into four blocks. Two that differ in at most r bits differ in at most (r - j) // 4 bits of
   some block j, so an index of the items' blocks and those neighbours finds every pair within the
   radius (Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing").
3. The passage under each candidate is compared with the item exactly, by weighted word shingles. Most candidates owe
   their likeness to everyday words, and lack a word that any match needs. Those are dropped before any shuffle.

Windows advance by a stride of a few words. An item takes the largest of a few sizes that leaves it a stride to spare,
and is indexed at every offset, so some window always lines up with a verbatim copy. An edited copy is found when a
window stays within the radius. One word can take a short window beyond it, but leaves the item's first or last shingle
whole, so those two are also looked up exactly. Only built-in functions run, and the windows are never shuffled.
"""

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import bind, count_below, indexes, prefix_sums
from tillhouse.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    materialize_join_side,
    join_findings,
)
from tillhouse.operators.evaluation import force_evaluation
from tillhouse.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    skew_aware_join,
    union_all,
)
from tillhouse.runtime import written

# The sizes of windows, as a stride in words and a number of strides. Each size in use is another pass over every text.
# The votes of one stride are counted in half-bytes, which stay clear of a long's sign up to 7.
_WINDOW_SHAPES = (
    *((1, steps) for steps in (1, 2, 3, 4, 6)),
    (3, 3),
    (3, 4),
    *((7, steps) for steps in (2, 3, 4, 6, 8)),
)
_STEPS = range(8)
_LANES = range(4)
# The lowest bit of every counter.
_HALF_BYTES = 0x1111111111111111
_BYTES = 0x0101010101010101
_BLOCKS, _BLOCK_BITS = 4, 16


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    radius: int = 9,
    max_index_rows: int = 1_000_000,
    allow_one_edit: bool = True,
) -> DataFrame:
    """One row per document and item in it: ``doc_id``, ``text_hash``, ``item_id``, ``first_word``, ``similarity``.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of letters and digits, in either case. The similarity
    is the share of the item's shingle weight that a passage of the item's length holds, and the row describes the
    best such passage. A shingle weighs less the more items have it, so a shared question template counts little.
    An item with fewer words than a shingle is one shingle. Texts without words, on either side, match nothing.

    One word is in up to ``shingle_words`` shingles, a large share of a short item. With ``allow_one_edit``, the item
    with one word replaced, added or left out therefore counts below the threshold too, if it holds most of the weight.

    Short windows resemble each other by chance, so a window's radius is at most half its number of words.
    The index is broadcast in parts of about ``max_index_rows`` rows, with two passes over the corpus for each.
    """
    items = _prepare_items(benchmark)
    weights = written(_shingle_weights(items, shingle_words))
    candidates = _find_candidates(docs, items, shingle_words, radius, max_index_rows)
    # One edit cannot take both of an item's two longest words.
    by_length = "sort_array(transform(array_distinct(words), word -> struct(length(word), word AS word)), false)"
    wanted = (
        select_anchor_words(weights, threshold)
        .join(items, "item")
        .selectExpr(
            "item",
            "words AS item_words",
            f"array_union(anchors, slice({by_length}.word, 1, 2)) AS anchors",
        )
    )
    anchored = skew_aware_join(
        candidates, materialize_join_side(wanted), ["item"]
    ).filter(F.arrays_overlap("words", "anchors"))
    is_copy = F.lit(allow_one_edit) & _within_one_edit(
        F.col("words"), F.col("item_words")
    )
    found = (
        anchored.withColumn("is_copy", is_copy).drop("anchors", "item_words").distinct()
    )
    passage = [*DOCUMENT_KEY_COLUMNS, "item", "first_word", "is_copy"]
    shingles = found.select(
        *passage, F.explode(_shingles(shingle_words)).alias("shingle")
    )
    scored = (
        skew_aware_join(shingles, broadcast_if_small(weights), ["item", "shingle"])
        .groupBy(*passage, "item_id")
        .agg((F.sum("weight") / F.max("item_weight")).alias("similarity"))
        .filter(
            (F.col("similarity") >= threshold) | F.expr("is_copy AND similarity > 0.5")
        )
    )
    best = F.min_by("first_word", F.struct(-F.col("similarity"), "first_word"))
    return scored.groupBy(*DOCUMENT_KEY_COLUMNS, "item_id").agg(
        best.alias("first_word"), F.max("similarity").alias("similarity")
    )


def flag_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """For every row: ``doc_id``, ``contaminated``, ``n_items``, and the closest ``item_id`` with its ``similarity``.

    A clean row, as one with a null or empty text, has no item and a similarity of 0. ``options`` go to ``find_leaks``.
    """
    leaks = (
        find_leaks(docs, benchmark, **options)
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(
            F.count("*").alias("n_items"),
            F.min_by("item_id", F.struct(-F.col("similarity"), "item_id")).alias(
                "item_id"
            ),
            F.max("similarity").alias("similarity"),
        )
    )
    return join_findings(docs, leaks).select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "item_id",
        F.coalesce("similarity", F.lit(0.0)).alias("similarity"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``docs``, with all their columns, in which ``find_leaks`` finds nothing."""
    leaking = (
        find_leaks(docs, benchmark, **options).select(*DOCUMENT_KEY_COLUMNS).distinct()
    )
    return join_findings(docs, leaking, "left_anti").select("row.*")


def find_leaked_words(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Per leaking document, the words to be ``spared`` by an edit after which ``find_leaks`` should still find it.

    These are the passages of ``find_leaks``, as numbers from 0 among the words that white space separates.
    """
    lengths = benchmark.groupBy("item_id").agg(
        F.max(F.size(_words(F.col("text")))).alias("n_words")
    )
    leaks = join_null_safe(
        find_leaks(docs, benchmark, **options),
        materialize_join_side(lengths),
        ["item_id"],
    )
    passages = leaks.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        F.collect_set(F.struct("first_word", "n_words")).alias("passages")
    )
    sizes = F.transform(
        F.array_remove(F.split("row.text", r"\s"), ""),
        lambda spaced: F.size(_words(spaced)),
    )
    counted = join_findings(docs, passages, "inner").select(
        *DOCUMENT_KEY_COLUMNS, "passages", prefix_sums(sizes).alias("ends")
    )

    def numbers(passage: Column) -> Column:
        end = F.least(
            passage["first_word"] + passage["n_words"], F.element_at("ends", -1)
        )
        return F.sequence(
            count_below(F.col("ends"), passage["first_word"] + 1),
            count_below(F.col("ends"), end),
        )

    spared = F.array_distinct(F.flatten(F.transform("passages", numbers)))
    return force_evaluation(counted, ["ends"]).select(
        *DOCUMENT_KEY_COLUMNS, spared.alias("spared")
    )


def window_fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, ``start``, ``size``, ``simhash`` and index ``blocks`` of windows over the array of word ``hashes``.

    A window starts every ``stride`` words, for each number of strides in the array ``steps``. A bit is set where
    most of the window's hashes have it. All 64 bits are counted at once, in counters packed into longs: first per
    stride, and then per window from the strides' tallies.
    """

    def tallies(stride: int) -> str:
        starts = f"sequence(0, size(hashes) - {stride}, {stride})"
        parts = f"transform({starts}, at -> struct({', '.join(f'get(hashes, at + {n})' for n in range(stride))}))"
        votes = (
            [
                f"(shiftright(part.col{n + 1}, {lane}) & {_HALF_BYTES})"
                for n in range(stride)
            ]
            for lane in _LANES
        )
        lanes = ", ".join(f"coalesce({' + '.join(lane)}, 0L)" for lane in votes)
        return f"WHEN stride = {stride} AND size(hashes) >= {stride} THEN transform({parts}, part -> struct({lanes}))"

    windows = (
        texts.selectExpr(
            *keys,
            "stride",
            "steps",
            f"CASE {' '.join(map(tallies, dict(_WINDOW_SHAPES)))} END AS tallies",
        )
        .withColumn("steps", F.explode_outer("steps"))
        .withColumn("first", F.explode(indexes(F.expr("size(tallies) - steps + 1"))))
    )
    nothing = f"struct({', '.join('0L' for _ in _LANES)})"
    covered = (
        f"coalesce(if(steps > {n}, get(tallies, first + {n}), NULL), {nothing}) AS tally{n}"
        for n in _STEPS
    )
    placed = windows.selectExpr(
        *keys,
        "first * stride AS start",
        "coalesce(stride * steps, 0) AS size",
        *covered,
    )

    def majority(lane: int, shift: int) -> str:
        votes = " + ".join(
            f"((tally{n}.col{lane + 1} >> {shift}) & {15 * _BYTES})" for n in _STEPS
        )
        # With this head start a counter reaches 64, and so sets its seventh bit, exactly when it has a majority.
        head_start = f"(63 - (size >> 1)) * {_BYTES}"
        return f"(((({head_start} + {votes}) >> 6) & {_BYTES}) << {shift + lane})"

    # Shared by two columns, the sum is compiled as a method of its own, which is small enough for the JIT compiler.
    simhash = F.expr(
        " | ".join(majority(lane, shift) for lane in _LANES for shift in (0, 4))
    )
    return placed.select(
        *keys,
        "start",
        "size",
        simhash.alias("simhash"),
        index_blocks(simhash).alias("blocks"),
    )


def index_blocks(simhash: Column) -> Column:
    """The blocks of a fingerprint, each marked with its number and the window's ``size``."""

    def key(block: int) -> Column:
        bits = F.shiftright(simhash, block * _BLOCK_BITS).bitwiseAND(
            (1 << _BLOCK_BITS) - 1
        )
        return F.shiftleft(F.col("size") * _BLOCKS + block, _BLOCK_BITS).bitwiseOR(bits)

    return F.array(*map(key, range(_BLOCKS)))


def build_block_index(windows: DataFrame, max_radius: int) -> DataFrame:
    """Each window under every ``block`` that is needed to find it from within its own ``radius``."""
    chosen = (
        bits
        for count in range(max_radius // _BLOCKS + 1)
        for bits in combinations(range(_BLOCK_BITS), count)
    )
    flips = ", ".join(str(sum(1 << bit for bit in bits)) for bits in chosen)
    return (
        windows.selectExpr("*", "posexplode_outer(blocks) AS (number, block)")
        .selectExpr("*", f"explode(array({flips})) AS flips")
        .filter(f"bit_count(flips) * {_BLOCKS} + number <= radius")
        .withColumn("block", F.expr("block ^ flips"))
        .withColumnRenamed("simhash", "indexed_simhash")
        .drop("number", "flips", "size", "blocks")
    )


def hamming_join(windows: DataFrame, index: DataFrame) -> DataFrame:
    """Each window with the indexed ones of its size that it is near to, once for every block that finds the pair."""
    pairs = windows.withColumn("block", F.explode_outer("blocks")).join(index, "block")
    return pairs.filter("bit_count(simhash ^ indexed_simhash) <= radius").drop(
        "block", "blocks"
    )


def select_anchor_words(weights: DataFrame, threshold: float) -> DataFrame:
    """For each ``item``, the ``anchors``: words of which a passage needs at least one to reach the threshold.

    Shingles are set aside until the remaining ones weigh too little, and each gives its longest word. Long words are
    rare, so the shingles that have the longest go first.
    """
    longest = F.expr(
        "array_max(transform(split(shingle, ' '), word -> struct(length(word) AS size, word AS word)))"
    )
    onwards = (
        Window.partitionBy("item")
        .orderBy(F.desc("longest"), "shingle")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    remaining = F.col("item_weight") - F.sum("weight").over(onwards) + F.col("weight")
    shares = weights.withColumn("longest", longest).withColumn(
        "share", remaining / F.col("item_weight")
    )
    return (
        shares.filter(F.col("share") >= threshold)
        .groupBy("item")
        .agg(F.collect_set("longest.word").alias("anchors"))
    )


def _words(text: Column) -> Column:
    # Upper case, because a sharp s doesn't come back from it.
    return F.array_remove(F.split(F.upper(text), r"[^\p{L}\p{N}]+"), "")


def _hash_words(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _shingles(shingle_words: int) -> Column:
    width = F.least("n_words", F.lit(shingle_words))
    starts = indexes(F.size("words") - width + 1)
    return F.array_distinct(
        F.transform(
            starts, lambda at: F.array_join(F.slice("words", at + 1, width), " ")
        )
    )


def _within_one_edit(passage: Column, item: Column) -> Column:
    """Whether a passage, read from either end, is the item of ``n_words`` but for a replaced, added or missing word."""

    def from_start(have: Column, want: Column) -> Column:
        def rest_agrees(differs_at: Column) -> Column:
            def rest(words: Column, skipped: int) -> Column:
                return F.slice(
                    words, differs_at + skipped, F.col("n_words") - differs_at
                )

            replaced = rest(have, 1) == rest(want, 1)
            added = rest(have, 1) == rest(want, 0)
            return F.when(differs_at == 0, True).otherwise(
                replaced | added | (rest(have, 0) == rest(want, 1))
            )

        return bind(
            F.array_position(
                F.zip_with(have, want, lambda a, b: a.eqNullSafe(b)), False
            ),
            rest_agrees,
        )

    return from_start(passage, item) | from_start(F.reverse(passage), F.reverse(item))


def _prepare_items(benchmark: DataFrame) -> DataFrame:
    """The distinct items, each with the longest window that its stride is sure to place inside the item."""
    fitting = (
        f"WHEN n_words >= {(steps + 1) * stride - 1} THEN array({stride}, {steps})"
        for stride, steps in _WINDOW_SHAPES
    )
    longest = F.expr(f"CASE {' '.join(reversed(list(fitting)))} END")
    items = benchmark.select("item_id", _words(F.col("text")).alias("words")).distinct()
    sized = items.withColumns(
        {"item": F.xxhash64("item_id", "words"), "n_words": F.size("words")}
    ).filter("n_words > 0")
    return written(sized.withColumns({"stride": longest[0], "steps": longest[1]}))


def _find_candidates(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int,
    radius: int,
    max_index_rows: int,
) -> DataFrame:
    """The ``words`` that an item would cover in a document, for windows within the radius and for equal ends."""
    phased = items.withColumn("phase", F.explode(indexes(F.col("stride")))).withColumns(
        {
            "hashes": _hash_words(F.slice("words", F.col("phase") + 1, "n_words")),
            "steps": F.array("steps"),
        }
    )
    at_every_offset = window_fingerprints(phased, ["item", "n_words", "phase"])
    placed = {
        "offset": F.expr("phase + start"),
        "radius": F.least(F.lit(radius), F.shiftright("size", 1)),
    }
    item_windows = written(at_every_offset.withColumns(placed).drop("phase", "start"))
    parts = max(
        1, math.ceil(build_block_index(item_windows, radius).count() / max_index_rows)
    )

    in_use = items.groupBy("stride").agg(F.collect_set("steps")).collect()
    shapes = F.array(
        *(F.struct(F.lit(stride), F.lit(steps)) for stride, steps in in_use)
    )
    split = docs.select(*document_key(), _words(F.col("text")).alias("words"))
    texts = split.withColumn("hashes", _hash_words(F.col("words")))
    shaped = texts.select(
        "*", F.inline(shapes.cast("array<struct<stride int, steps array<int>>>"))
    )
    windows = window_fingerprints(shaped, [*DOCUMENT_KEY_COLUMNS, "words"])

    shingle = F.xxhash64(
        *(F.get("words", F.col("start") + step) for step in range(shingle_words))
    ).alias("shingle")
    starts = split.withColumn(
        "start", F.explode(indexes(F.size("words") - shingle_words + 1))
    )
    outermost = F.explode(F.array(F.lit(0), F.col("n_words") - shingle_words))
    at_ends = items.filter(F.col("n_words") > shingle_words).withColumn(
        "start", outermost
    )
    ends = at_ends.select("item", "n_words", F.col("start").alias("offset"), shingle)

    def passages(pairs: DataFrame) -> DataFrame:
        near = pairs.withColumn("first_word", F.expr("greatest(start - offset, 0)"))
        passage = "slice(words, first_word + 1, n_words) AS words"
        return near.selectExpr(
            *DOCUMENT_KEY_COLUMNS, "item", "n_words", "first_word", passage
        )

    def search(part: int) -> DataFrame:
        in_part = F.pmod(F.xxhash64("item", "offset"), F.lit(parts)) == part
        index = build_block_index(item_windows.filter(in_part), radius)
        # Sorted, the rows under one block lie together in memory, and a lookup costs far fewer cache misses.
        near = hamming_join(windows, F.broadcast(written(index.sort("block"))))
        equal = starts.select("*", shingle).join(
            F.broadcast(ends.filter(in_part)), "shingle"
        )
        return written(union_all(map(passages, [near, equal])))

    return union_all(map(search, range(parts)))


def _shingle_weights(items: DataFrame, shingle_words: int) -> DataFrame:
    """Inverse item frequencies, in thousandths so that their sums don't depend on the order of adding."""
    shingles = items.select(
        "item", "item_id", F.explode(_shingles(shingle_words)).alias("shingle")
    )
    weight = F.round(1000 * F.log1p(items.count() / F.count("*"))).cast("long")
    weighted = skew_aware_join(
        shingles, shingles.groupBy("shingle").agg(weight.alias("weight")), ["shingle"]
    )
    return weighted.join(
        weighted.groupBy("item").agg(F.sum("weight").alias("item_weight")), "item"
    )
