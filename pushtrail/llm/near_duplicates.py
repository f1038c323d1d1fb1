"""Group documents whose texts are nearly the same, by signatures made of hashed darts.

A text is a set of five-word shingles, however often each occurs: a text written
twice in a row is like the text itself.  Darts are thrown at the plane of shingle weight,
here always 1, against rank: where they land depends on the shingle alone, so two texts
share the darts that hit the shingles both have.  Every dart belongs to one signature
coordinate, and a coordinate keeps the dart of the least rank.  Two texts agree in a
coordinate with a probability equal to their Jaccard similarity.  Since few darts are thrown per coordinate, however long the text,
signing costs little more than reading the shingles.

Coordinates are joined into bands.  Texts that share a band are compared exactly, but
never all with all: each is compared with a few leaders of its band, texts that match
become one class, and only bands that still hold several classes elect new leaders.
When leaders find few links more, the texts of such bands are joined on their rarest
shingles, which finds every similar pair that is left among them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pushtrail.llm.common import WORD, bucketed, keyed_rows, small_batches, written
from pushtrail.operators.components import connected_components
from pushtrail.operators.joins import join_groups

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Texts of similarity 0.8 share a band with probability 0.999, texts of similarity 0.3 with 0.02.
BANDS, ROWS = 24, 6
#: Texts of a band with which all others of it are compared in one turn.
LEADERS = 4
#: Leaders are drawn anew until a turn finds less than one link for so many texts; the rarest shingles find the rest.
FEW_LINKS = 50
#: Shingles signed in one numpy step, over as many documents as that takes.
STEP_SHINGLES = 100_000
#: Words whose hashes a worker remembers.
REMEMBERED_WORDS = 50_000
#: Height of the first layer of ranks; each further layer doubles the height so far.
FIRST_LAYER = 0.125

#: Numbers of 64 bits in a sketch.  Each shingle turns one bit, so two sketches differ in no more bits than the sets in shingles.
SKETCH = 8

SIGNED = "key long, size int, bands array<long>, sketch array<long>, shingles array<int>"


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _uniform(x: np.ndarray) -> np.ndarray:
    return (mix(x) >> np.uint64(11)).astype(np.float64) / 2**53


def _poisson_shares(mean: float) -> np.ndarray:
    """Distribution function of a Poisson variable at 0, 1, 2, ..."""
    share = [np.exp(-mean)]
    for k in range(1, 20):
        share.append(share[-1] * mean / k)
    return np.cumsum(share)


def dart_signatures(document: np.ndarray, element: np.ndarray, weight: np.ndarray, documents: int, length: int) -> np.ndarray:
    """Signatures of weighted sets: one row of ``length`` dart numbers for each of ``documents`` sets.

    The three arrays hold the sets' elements: number of the set, hash and positive
    weight.  Each set must have an element.
    """
    cells = np.ceil(weight).astype(np.int64)
    owner, hashes, limit = (np.repeat(x, cells) for x in (document, element, weight))
    level = np.arange(len(owner)) - np.repeat(np.cumsum(cells) - cells, cells)
    region = mix(hashes + mix(level.astype(np.uint64) + np.uint64(1)))
    darts = np.zeros(documents * length, np.uint64)
    empty = np.ones(documents * length, bool)
    low, high = 0.0, FIRST_LAYER
    while empty.any():
        # Layers taller than 1 are cut into pieces of height 1, to keep the darts of a piece few.
        piece = min(high - low, 1.0)
        for start in np.arange(low, high, piece):
            seed = mix(region + mix(np.array([start * 1024], np.float64).astype(np.uint64) + np.uint64(0x9E37)))
            count = np.searchsorted(_poisson_shares(piece), _uniform(seed), side="right")
            hit = np.repeat(np.flatnonzero(count), count[count > 0])
            if not len(hit):
                continue
            number = np.arange(len(hit)) - np.repeat(np.cumsum(count[count > 0]) - count[count > 0], count[count > 0])
            dart = mix(seed[hit] + number.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1))
            rank = start + piece * _uniform(dart + np.uint64(1))
            place = owner[hit] * length + (mix(dart + np.uint64(2)) % np.uint64(length)).astype(np.int64)
            kept = empty[place] & (level[hit] + _uniform(dart + np.uint64(3)) < limit[hit])
            # Written in falling order of rank, so that the least rank stays.
            order = np.flatnonzero(kept)[np.argsort(-rank[kept], kind="stable")]
            darts[place[order]] = dart[order]
            empty[place[order]] = False
        low, high = high, high * 2
        unfinished = empty.reshape(documents, length).any(axis=1)[owner]
        owner, limit, level, region = owner[unfinished], limit[unfinished], level[unfinished], region[unfinished]
    return darts.reshape(documents, length)


def shingle_hashes(text: str, known: dict[bytes, int]) -> np.ndarray:
    """The distinct shingles of a text, hashed; ``known`` remembers word hashes.

    A text of fewer than five words is one shingle; a text without words has none.
    """
    words = text.encode().split()
    if len(known) > REMEMBERED_WORDS:
        known.clear()
    for word in set(words).difference(known):
        known[word] = xxhash.xxh64_intdigest(word)
    ids = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(ids))
    if not width:
        return ids
    count, windows = len(ids) - width + 1, np.full(len(ids) - width + 1, width, np.uint64)
    for k in range(width):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + ids[k : k + count]
    return np.unique(mix(windows))


def sketches(elements: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sketches of sets that begin at ``starts``: SKETCH numbers for each."""
    bits, numbers = np.uint64(1) << (elements & np.uint64(63)), elements >> np.uint64(6) & np.uint64(SKETCH - 1)
    return np.stack([np.bitwise_xor.reduceat(np.where(numbers == n, bits, np.uint64(0)), starts) for n in range(SKETCH)], axis=1)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sign (key, text) rows, each key once; texts without words are left out."""
    seen: set[int] = set()
    known: dict[bytes, int] = {}
    keys, sets, waiting = [], [], 0

    def sign() -> pa.RecordBatch:
        sizes = np.array([len(shingles) for shingles in sets])
        elements = np.concatenate(sets)
        darts = dart_signatures(np.repeat(np.arange(len(sets)), sizes), elements, np.ones(len(elements)), len(sets), BANDS * ROWS)
        bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(sets), 1))
        for row in range(ROWS):
            bands = mix(bands + darts[:, row::ROWS])
        band_ends, set_ends = np.arange(len(sets) + 1, dtype=np.int32) * BANDS, np.cumsum([0, *sizes]).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(keys, pa.int64()), pa.array(sizes, pa.int32()),
                pa.ListArray.from_arrays(pa.array(band_ends), pa.array(bands.ravel().view(np.int64))),
                pa.ListArray.from_arrays(
                    pa.array(np.arange(len(sets) + 1, dtype=np.int32) * SKETCH), pa.array(sketches(elements, set_ends[:-1]).ravel().view(np.int64))
                ),
                pa.ListArray.from_arrays(pa.array(set_ends), pa.array((elements >> np.uint64(32)).astype(np.uint32).view(np.int32))),
            ],
            [column.split()[0] for column in SIGNED.split(", ")],
        )

    for batch in batches:
        for key, text in zip(batch.column(0), batch.column(1), strict=True):
            if key.as_py() in seen:
                continue
            seen.add(key.as_py())
            shingles = shingle_hashes(text.as_py(), known)
            if len(shingles):
                keys.append(key.as_py())
                sets.append(shingles)
                waiting += len(shingles)
            if waiting >= STEP_SHINGLES:
                yield sign()
                keys, sets, waiting = [], [], 0
    if keys:
        yield sign()


def _similar(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` (a, b) whose shingle sets have at least this Jaccard similarity.

    A leader ``b`` may have very many pairs.  They are dealt out by a hash of ``a``, and the
    leader's set goes once to each share, so no task gets all of them.
    """
    dealt = pairs.withColumn("share", F.pmod(F.xxhash64("a"), F.lit(256)))
    of_leader = sets.select(F.col("key").alias("b"), F.col("shingles").alias("b_set"))
    of_member = sets.select(F.col("key").alias("a"), F.col("shingles").alias("a_set"))
    leaders = dealt.select("b", "share").distinct().join(of_leader, "b")
    a_size, b_size = F.size("a_set"), F.size("b_set")
    return (
        dealt.join(of_member, "a")
        .join(leaders, ["b", "share"])
        .where(F.least(a_size, b_size) >= similarity * F.greatest(a_size, b_size) - 1e-9)
        .withColumn("both", F.size(F.array_intersect("a_set", "b_set")))
        .where(F.col("both") >= similarity * (a_size + b_size - F.col("both")) - 1e-9)
        .select(pairs.columns)
    )


def _may_be_similar(similarity: float) -> Column:
    """False for rows a and b of _possible_pairs that cannot be similar, by the bounds that they carry."""
    differing = (1 - similarity) / (1 + similarity)
    bits = sum(F.bit_count(F.get("a.sketch", F.lit(n)).bitwiseXOR(F.get("b.sketch", F.lit(n)))) for n in range(SKETCH))
    return (
        (F.col("a.left") + F.col("b.left") >= -1e-9)
        & (F.col("a.high") >= similarity * F.col("b.low") - 1e-9)
        & (F.col("b.high") >= similarity * F.col("a.low") - 1e-9)
        & ((F.col("a.texts") > 1) | (F.col("b.texts") > 1) | (bits <= differing * (F.col("a.low") + F.col("b.low")) + 1e-9))
    )


def _possible_pairs(texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, class_a, b, class_b) of ``texts`` (key, class, size, sketch, shingles), among them all similar ones of different classes.

    Each text's shingles are put in one order, rarest first.  What stands before the first
    shingle that two texts share is in one of them only, and similar texts differ in few
    shingles.  So that shingle stands near the start of both, and very near that of one.
    Shingles that only one class has come first of all: they take up places, but join nothing.
    Sizes and sketches rule out most of the pairs that remain.
    """
    differing = (1 - similarity) / (1 + similarity)
    each = texts.select("key", "class", "size", "sketch", F.explode("shingles").alias("shingle"))
    spread = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts"), F.min("class").alias("first"), F.max("class").alias("last"))
    spread = written(spread.where("first <> last").select("shingle", "texts"), "spread-shingles")
    total = texts.agg(F.sum("size")).first()[0] or 0
    shared = join_groups(each, spread, "shingle", "texts", total)
    of_text = Window.partitionBy("key")
    place = F.col("size") - F.count(F.lit(1)).over(of_text) + F.row_number().over(of_text.orderBy("texts", "shingle")) - 1
    starts = shared.withColumn("place", place).where(F.col("place") <= (1 - similarity) * F.col("size") + 1e-9)
    # Places that a text has left before it differs too much from one that shares its first shingle.
    starts = starts.withColumn("left", differing * F.col("size") - F.col("place"))
    starts = written(starts.select("shingle", "class", "key", "left", F.col("size").alias("low"), F.col("size").alias("high"), "sketch", F.lit(1).alias("texts")), "rare-shingles")

    # Classes are paired before their texts, so that texts of one class never meet.
    classes = starts.groupBy("shingle", "class").agg(
        F.max("key").alias("key"), F.max("left").alias("left"), F.min("low").alias("low"), F.max("high").alias("high"),
        F.max("sketch").alias("sketch"), F.count(F.lit(1)).alias("texts"),
    )
    classes = written(classes, "rare-shingle-classes")
    # Of two classes that both stand near enough to the start, the smaller number comes first.
    once = (F.col("b.left") < -1e-9) | (F.col("a.class") < F.col("b.class"))
    met = classes.where("left >= -1e-9").alias("a").join(
        classes.alias("b"), (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.class") != F.col("b.class")) & once & _may_be_similar(similarity)
    )
    # The class with fewer texts is named first.
    ordered = [F.struct(F.col(f"{x}.texts").alias("texts"), F.col(f"{x}.class").alias("class"), F.col(f"{x}.key").alias("key")) for x in "ab"]
    met = written(met.select("a.shingle", F.least(*ordered).alias("few"), F.greatest(*ordered).alias("many")), "paired-classes")
    # Only the texts of the smaller class are listed for each pair; then they meet those of the larger one.
    spread_out = met.where("many.texts > 1").select("shingle", F.col("few.class").alias("class"), F.col("many.class").alias("other"))
    listed = spread_out.join(starts, ["shingle", "class"])
    found = listed.alias("a").join(
        starts.alias("b"), (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.other") == F.col("b.class")) & _may_be_similar(similarity)
    )
    pairs = met.where("many.texts = 1").select("few.key", "few.class", F.col("many.key").alias("b"), F.col("many.class").alias("class_b")).unionAll(
        found.select("a.key", "a.class", "b.key", "b.class")
    ).toDF("a", "class_a", "b", "class_b")
    return pairs.distinct()


def _merged(classes: DataFrame, links: DataFrame) -> DataFrame:
    """The ``classes`` (key, class) after those that ``links`` (class_a, class_b) connect became one."""
    merged = connected_components(links.select(F.col("class_a").alias("a"), F.col("class_b").alias("b")).distinct())
    merged = merged.withColumnsRenamed({"node": "class"})
    return written(
        classes.join(merged, "class", "left").select("key", F.coalesce("component", "class").alias("class")), "text-classes"
    )


def _classes(signed: DataFrame, similarity: float) -> DataFrame:
    """(key, class) of all keys that are similar to another; a class is named by its least key."""
    members = signed.select("key", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.min("key").alias("first"), F.max("key").alias("last"), F.count("key").alias("size"))
    total = signed.count() * BANDS
    crowded = written(
        join_groups(members, shared.where("first <> last"), "band", "size", total).select("key", "band").distinct(), "shared-bands"
    )
    keys = crowded.select("key").distinct()
    total = crowded.count()
    sets = signed.select("key", "shingles")
    classes, turn = keys.withColumn("class", F.col("key")), 0
    while True:
        placed = crowded.join(classes, "key") if turn else crowded.withColumn("class", F.col("key"))
        # The least text leads at first, so that copies meet in many bands; later leaders are drawn anew.
        orders = [F.xxhash64("key", F.lit(turn * LEADERS + k)) for k in range(LEADERS)] if turn else [F.col("key")]
        leaders = [F.min(F.struct(order.alias("order"), F.col("key"), F.col("class"))) for order in orders]
        bands = placed.groupBy("band").agg(
            F.min("class").alias("first"), F.max("class").alias("last"), F.count(F.lit(1)).alias("size"),
            F.array_distinct(F.transform(F.array(*leaders), lambda x: F.struct(x["key"].alias("b"), x["class"].alias("class_b")))).alias("leaders"),
        )
        pairs = (
            join_groups(placed, bands.where("first <> last"), "band", "size", total)
            .select(F.col("key").alias("a"), F.col("class").alias("class_a"), F.inline("leaders"))
            .where("class_a <> class_b")
        )
        # One leader each at first: most copies find their class there, and the rest follow in the next turns.
        least = pairs.groupBy("a", "class_a").agg(F.min(F.struct("b", "class_b")).alias("least"))
        pairs = written(pairs.distinct() if turn else least.select("a", "class_a", "least.*"), "compared-pairs")
        links = written(_similar(pairs, sets, similarity), "similar-pairs")
        found = links.count()
        if found:
            classes = _merged(classes, links)
        if turn and found * FEW_LINKS <= total / BANDS:
            break
        turn += 1
    # Two texts were compared if either led, so a band of two is done.
    undecided = join_groups(placed, bands.where("first <> last and size > 2"), "band", "size", total).select("key").distinct()
    undecided = written(signed.drop("bands").join(undecided.join(classes, "key"), "key"), "undecided-texts")
    pairs = written(_possible_pairs(undecided, similarity), "possible-pairs")
    links = written(_similar(pairs, sets, similarity), "last-similar-pairs")
    return classes if links.isEmpty() else _merged(classes, links)


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: doc_id, text_key, class, class_id and class_size.

    Documents whose five-word shingles have a Jaccard similarity of at least
    ``similarity`` are linked, and linked documents form a class, named by its least
    doc_id (``class_id``).  Copies of a text always share a class.  A text of fewer than five words is
    one shingle.  Null texts and texts without words are like no other: each is a class
    of its own, with a null text_key.  An empty table gives no rows; columns other than doc_id
    and text are ignored.
    """
    text = F.col("text").cast("string")
    has_words = text.rlike(WORD)
    rows = written(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.when(has_words, F.xxhash64(text)).alias("text_key")), "text-keys")
    signed = docs.where(has_words).select(F.xxhash64(text), text).mapInArrow(_signed, SIGNED)
    # Copies of a text in several files were signed once in each.
    with small_batches(docs.sparkSession), bucketed(signed, "key", "signatures") as signed:
        classes = _classes(signed, similarity).withColumnRenamed("key", "text_key")
    texts = rows.where("text_key is not null").groupBy("text_key").agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("least"))
    texts = written(texts.join(classes, "text_key", "left").withColumn("class", F.coalesce("class", "text_key")), "texts")
    named = texts.groupBy("class").agg(F.min("least").alias("class_id"), F.sum("copies").alias("class_size"), F.count(F.lit(1)).alias("texts"))
    texts = join_groups(texts.drop("least"), named, "class", "texts", texts.count())
    total = rows.count()
    found = join_groups(rows.where("text_key is not null"), texts, "text_key", "copies", total)
    alone = rows.where("text_key is null").withColumns(
        {"class": F.lit(None).cast("long"), "class_id": F.col("doc_id"), "class_size": F.lit(1).cast("long")}
    )
    return found.select("doc_id", "text_key", "class", "class_id", "class_size").unionByName(alone)


def without_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents with one of each class, that of the least doc_id.

    Rows that repeat a document, id and text alike, are reduced to one.  Null texts and
    texts without words stay.  All columns are kept, whatever their names.
    """
    classes = written(near_duplicate_classes(docs, similarity).where("class_size > 1"), "near-duplicates")
    of_row = F.struct("doc_id", "text_key")
    first = classes.groupBy("class").agg(F.min(of_row).alias("row")).select("row.*")
    copies = written(classes.groupBy("doc_id", "text_key").agg(F.count(F.lit(1)).alias("times")), "duplicate-rows")

    def same(a: DataFrame, b: DataFrame) -> Column:
        return (a["text_key"] == b["text_key"]) & a["doc_id"].eqNullSafe(b["doc_id"])

    others = copies.join(first, (copies["text_key"] == first["text_key"]) & copies["doc_id"].eqNullSafe(first["doc_id"]), "left_anti")
    keyed = keyed_rows(docs)
    kept = keyed.join(others, same(keyed, others), "left_anti")
    repeated = copies.where("times > 1")
    if not repeated.isEmpty():
        once = kept.join(repeated, same(kept, repeated), "left_semi").dropDuplicates(["doc_id", "text_key"])
        kept = kept.join(repeated, same(kept, repeated), "left_anti").unionByName(once)
    return kept.select("doc.*")
