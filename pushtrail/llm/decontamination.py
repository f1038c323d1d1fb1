"""Find benchmark questions in text, also when their numbers, names and units were changed.

Text and benchmark are brought to templates: numbers, names and units become typed
placeholders.  Windows of template words are hashed and joined, so a question matches
whatever its parameters.  The parameters then tell a re-parameterised copy from
accidental likeness: a value that the question repeats must be replaced by one value
throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pushtrail.llm.common import keyed_rows, written

WINDOW_WORDS = 5
#: Of so many successive windows of a question, the one that starts with the longest word stands for all.
BLOCK_WINDOWS = 3
#: Share of a question's chosen windows that a text must hold in one piece.
LEAST_SHARE = 0.6
#: While the chosen windows start with so many different words, text is searched for these
#: words.  For a larger benchmark all windows of the text are looked up.
SEARCHED_WORDS = 20_000
#: So many windows, each a small row, may be broadcast; of more, only so many hashes, which
#: leave few windows of the text to shuffle.
BROADCAST_WINDOWS, BROADCAST_HASHES = 200_000, 4_000_000

WHITE_SPACE = r"[\x20\x09-\x0D]+"
NUMBER, NAME, UNIT = "<number>", "<name>", "<unit>"
UNITS = (
    "mm", "cm", "m", "km", "in", "ft", "yd", "mi", "inches", "feet", "yards", "miles", "meters", "metres", "kilometers",
    "mg", "g", "kg", "lb", "lbs", "oz", "grams", "kilograms", "pounds", "ounces", "tons", "ml", "l", "liters", "litres",
    "gallons", "s", "ms", "min", "h", "seconds", "minutes", "hours", "days", "weeks", "months", "years", "km/h", "mph",
    "usd", "eur", "dollars", "euros", "cents", "percent",
)


CAPITALISED = r"\p{Lu}\p{Ll}+"
#: Joins the words of one name; it is no white space to WHITE_SPACE.
JOINT = "\u00a0"


def _joined_names(text: Column) -> Column:
    """The text with successive capitalised words made one word."""
    return F.regexp_replace(text, rf"(?<![\p{{L}}\p{{N}}])({CAPITALISED})\x20(?={CAPITALISED})", f"$1{JOINT}")


def template(text: Column, any_start: bool = False) -> Column:
    """The text with placeholders and in lower case; its white space stays.

    A capitalised word within a sentence is a name.  The first word of a sentence may be any
    word: it stays, or with ``any_start`` counts as a name too.
    """
    numbers = F.regexp_replace(text, r"\d[\d.,:/]*", NUMBER)
    units = F.regexp_replace(numbers, rf"{NUMBER}([\x20-]?)(?:{'|'.join(UNITS)})(?![\p{{L}}\p{{N}}])", f"{NUMBER}$1{UNIT}")
    name = rf"(?<![\p{{L}}\p{{N}}]){CAPITALISED}(?:{JOINT}{CAPITALISED})*+" if any_start else rf"(?<=[\p{{L}},;>]\x20){CAPITALISED}"
    return F.lower(F.regexp_replace(units, name, NAME))


def _windows(texts: DataFrame, keys: list[str], first_words: list[str] | None = None, own_words: bool = True) -> DataFrame:
    """(keys, any_start, pos, words, shapes, window): runs of WINDOW_WORDS words, those of the template, and the hash of these.

    Every text is read twice: with the first words of sentences as they are, and with all
    capitalised words as names, successive ones as one name.  The second reading finds names that start sentences
    or have another number of words, the first one text in other capitals.
    With ``first_words``, only the runs that start with one of them.  Without ``own_words``, the
    text stands in place of the words; this is cheaper if few runs are looked at.
    """
    count = F.size("shapes") - (WINDOW_WORDS - 1)
    starts = F.sequence(F.lit(0), count - 1)
    if first_words is not None:
        found = F.transform("shapes", lambda word, i: F.when(word.isin(first_words) & (i < count), i))
        starts = F.array_compact(found)
    joined = _joined_names(F.col("text"))
    readings = F.array(
        *[
            F.struct(
                F.lit(any_start).alias("any_start"),
                F.split(text, WHITE_SPACE).alias("words") if own_words else text.alias("text"),
                F.split(template(text, any_start), WHITE_SPACE).alias("shapes"),
            )
            for any_start, text in ((False, F.col("text")), (True, joined))
        ]
    )

    def run(pos: Column) -> Column:
        columns = ("words", "shapes") if own_words else ("shapes",)
        return F.struct(pos.alias("pos"), *[F.slice(c, pos + 1, WINDOW_WORDS).alias(c) for c in columns])

    return (
        texts.select(*keys, F.inline(readings))
        .where(F.size("shapes") >= WINDOW_WORDS)
        .select(*keys, "any_start", *([] if own_words else ["text"]), F.inline(F.transform(starts, run)))
        .withColumn("window", F.xxhash64("shapes"))
    )


def find_contamination(docs: DataFrame, benchmark: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """Documents that hold a benchmark question: (doc_id, text_key, item_id, share, changed, consistent).

    ``share`` is the part of the question's chosen windows found in one aligned piece, at least
    ``least_share``.  ``changed`` counts its placeholders with another value than in the
    question, and ``consistent`` says that equal values were replaced by equal ones.
    ``text_key`` is the hash of the text, which with doc_id names a row.  Questions of
    fewer than five words, or of placeholders only, identify nothing and are never found; null
    and empty texts hold none.  An item listed several times is found once for each different
    text, and so is a document whose row is repeated.  An empty table gives no rows; columns
    other than doc_id, item_id and text are ignored.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    items = items.where("text is not null").distinct().withColumn("item_key", F.xxhash64("text"))
    windows = _windows(items, ["item_id", "item_key"])
    # Placeholders alone fit any row of numbers.
    windows = windows.where(F.exists("shapes", lambda word: ~word.startswith("<")))
    first = F.get("shapes", F.lit(0))
    rank = F.struct((~first.startswith("<")).alias("literal"), F.length(first).alias("length"), (-F.col("pos")).alias("early"))
    places = F.filter(F.sequence(F.lit(0), F.lit(WINDOW_WORDS - 1)), lambda k: F.get("shapes", k).startswith("<"))
    slots = F.transform(places, lambda k: F.struct(k.alias("k"), F.get("words", k).alias("value")))
    chosen = windows.groupBy("item_id", "item_key", "any_start", F.floor(F.col("pos") / BLOCK_WINDOWS).alias("block")).agg(
        F.max_by(F.struct("window", F.col("pos").alias("item_pos"), first.alias("first"), slots.alias("slots")), rank).alias("w")
    )
    wanted = written(chosen.select("item_id", "item_key", "any_start", "w.*"), "benchmark-windows")
    sizes = wanted.groupBy("item_id", "item_key", "any_start").agg(F.count(F.lit(1)).alias("item_windows"))
    words = [row["first"] for row in wanted.select("first").distinct().limit(SEARCHED_WORDS + 1).collect()]
    count, hashes = wanted.count(), wanted.select("window").distinct()
    wanted = wanted.drop("first").join(sizes, ["item_id", "item_key", "any_start"])
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.where("text is not null").withColumn("text_key", F.xxhash64("text"))
    filled = F.transform(
        "slots", lambda s: F.struct(s["value"].alias("asked"), F.get("words", s["k"]).alias("found"))
    )
    looked_up = count <= BROADCAST_HASHES
    runs = _windows(texts, ["doc_id", "text_key"], words if len(words) <= SEARCHED_WORDS else None, own_words=not looked_up)
    own = F.slice(F.split("text", WHITE_SPACE), F.col("pos") + 1, WINDOW_WORDS)
    if count <= BROADCAST_WINDOWS:
        runs = runs.join(F.broadcast(wanted), ["any_start", "window"]).withColumn("words", own)
    else:
        # Only a run's own words are shuffled, never the text.
        runs = runs.join(F.broadcast(hashes), "window", "left_semi").withColumn("words", own).drop("text") if looked_up else runs
        runs = runs.join(wanted, ["any_start", "window"])
    matches = runs.select(
        "doc_id", "text_key", "item_id", "item_key", "any_start", "item_windows", "item_pos",
        (F.col("pos") - F.col("item_pos")).alias("shift"), filled.alias("filled"),
    )
    # One group is one question at one place of one text, so it has no more rows than the question has windows.
    pieces = matches.groupBy("doc_id", "text_key", "item_id", "item_key", "any_start", "item_windows", "shift").agg(
        F.count_distinct("item_pos").alias("n"), F.array_distinct(F.flatten(F.collect_set("filled"))).alias("filled")
    )
    asked = F.array_distinct(F.transform("filled", lambda s: s["asked"]))
    return (
        pieces.withColumn("share", F.col("n") / F.col("item_windows"))
        .where(F.col("share") >= least_share)
        .withColumn("changed", F.size(F.filter("filled", lambda s: s["asked"] != s["found"])))
        .withColumn("consistent", F.size("filled") == F.size(asked))
        .groupBy("doc_id", "text_key", "item_id", "item_key")
        .agg(F.max(F.struct("consistent", "share", (-F.col("changed")).alias("same"))).alias("best"))
        .select("doc_id", "text_key", "item_id", "best.share", (-F.col("best.same")).alias("changed"), "best.consistent")
    )


def without_contamination(docs: DataFrame, benchmark: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """The documents that hold no benchmark question with consistently replaced values, with all their columns."""
    found = find_contamination(docs, benchmark, least_share).where("consistent").select("doc_id", "text_key").distinct()
    found = written(found, "contaminated")
    keyed = keyed_rows(docs)
    same = (keyed["text_key"] == found["text_key"]) & keyed["doc_id"].eqNullSafe(found["doc_id"])
    return keyed.join(found, same, "left_anti").select("doc.*")
