"""Replace personal data by surrogates that keep its type, format, script and gender.

A surrogate is the entity itself, enciphered: every letter or digit moves within its own
alphabet by an amount that the key and the other characters decide.  The same person
thus gets the same surrogate everywhere, in any spelling or format, and different ones
never share a surrogate, without any table of them.  What a cipher cannot rule out is a
surrogate that is somebody else's real data.  All surrogates but names, which many people
share, are therefore checked against all real entities of the corpus, and those that clash are made anew, until none
is anybody's and no two entities share one.
Everything is done in column expressions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pushtrail.llm.common import keyed_rows, written

#: Characters are replaced within their alphabet, vowels by vowels, so that names stay readable.
ALPHABETS = (
    "0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "áàâäãåéèêëíìîïóòôöõøúùûü", "çñšžćčđł",
    "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ",
)
#: First and last letter of scripts with too many letters to list; a letter is replaced within its script.
SCRIPTS = (("א", "ת"), ("ا", "غ"), ("अ", "ह"), ("ก", "ฮ"), ("ぁ", "ゖ"), ("ァ", "ヺ"), ("一", "鿿"), ("가", "힣"))
TITLES = ("Mr", "Mrs", "Ms", "Miss", "Dr", "Herr", "Frau", "Monsieur", "Madame", "Señor", "Señora", "г-н", "г-жа")
#: Given names by script and gender; a name is replaced by another of its row.
GIVEN_NAMES = (
    ("James", "John", "Robert", "Michael", "William", "David", "Thomas", "Daniel", "Paul", "Peter", "Hans", "Karl",
     "Jürgen", "Stefan", "Pierre", "Jean", "Luc", "Carlos", "Juan", "José", "Miguel", "Pedro"),
    ("Mary", "Patricia", "Jennifer", "Linda", "Elizabeth", "Susan", "Sarah", "Anna", "Laura", "Emma", "Ursula", "Greta",
     "Heike", "Claire", "Marie", "Sophie", "Camille", "Maria", "Carmen", "Lucía", "Elena", "Isabel"),
    ("Иван", "Пётр", "Алексей", "Сергей", "Дмитрий", "Николай"),
    ("Анна", "Мария", "Елена", "Ольга", "Наталья", "Татьяна"),
    ("Γιώργος", "Νίκος", "Δημήτρης", "Κώστας"),
    ("Μαρία", "Ελένη", "Κατερίνα", "Σοφία"),
)
EMAIL = r"[\p{L}\p{N}][\p{L}\p{N}._%+-]*+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+"
ADDRESS = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)(?:\.(?:25[0-5]|2[0-4]\d|1?\d?\d)){3}(?![\d])"
CARD = r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?![\p{L}\p{N}])"
PHONE = r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)|\(\d{2,5}\)[ .-]?\d{3,4}[ .-]\d{3,4}(?!\d)|\d{3}[.-]\d{2,3}[.-]\d{4}(?!\d)"
NAME = (
    rf"(?:(?:{'|'.join(TITLES)})\.? )(?:\p{{Lu}}\p{{Ll}}+)(?: \p{{Lu}}\p{{Ll}}+)?"
    rf"|(?:{'|'.join(name for names in GIVEN_NAMES for name in names)}) \p{{Lu}}\p{{Ll}}+"
)
ENTITY = rf"(?<![\p{{L}}\p{{N}}._%+-])(?:{EMAIL}|{ADDRESS}|{CARD}|{PHONE}|(?=\p{{Lu}}|г-){NAME})"
#: Text without any of this holds no entity.
HINT = rf"[@\d]|(?=\p{{Lu}}|г-)(?:{'|'.join((*TITLES, *[n for names in GIVEN_NAMES for n in names]))})\.? \p{{Lu}}"
ROUNDS = 6
#: So many surrogates of an entity's own length are tried before longer ones.
SAME_LENGTH = 4


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _moved(char: Column, by: Column) -> Column:
    moved, code = char, F.ascii(char)
    for first, last in SCRIPTS:
        new = (code - ord(first) + by) % (ord(last) - ord(first) + 1) + ord(first)
        letter = F.decode(F.unhex(F.lpad(F.hex(new), 4, "0")), "UTF-16BE")
        moved = F.when(code.between(ord(first), ord(last)), letter).otherwise(moved)
    for alphabet in ALPHABETS:
        place = F.instr(F.lit(alphabet), char)
        moved = F.when(place > 0, F.substring(F.lit(alphabet), (place - 1 + by) % len(alphabet) + 1, F.lit(1))).otherwise(moved)
    return moved


def _amount(digest: Column, i: Column) -> Column:
    return F.conv(F.substring(digest, (i * 2) % 60 + 1, F.lit(4)), 16, 10).cast("int")


def _enciphered(parts: Column, key: str, moved: Callable[[Column, Column], Column]) -> Column:
    """Change the even and the odd parts in turn, each time by a keyed digest of the others: a reversible step."""

    def turn(state: Column, number: Column) -> Column:
        others = F.array_join(F.filter(state, lambda _, i: i % 2 != number % 2), "|")
        digest = F.sha2(F.concat_ws("|", F.lit(key), number, others).cast("binary"), 256)
        return _let(
            digest,
            lambda d: F.transform(state, lambda c, i: F.when(i % 2 == number % 2, moved(c, _amount(d, i))).otherwise(c)),
        )

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), parts, turn)


def _plain(text: Column) -> Column:
    return F.lower(F.regexp_replace(text, r"[^\p{L}\p{N}]", ""))


def _letters(text: Column, key: str) -> Column:
    """Encipher letters and digits; other characters, capitals and the length stay."""

    def place(state: Column, char: Column) -> Column:
        new = F.get(state["new"], state["n"])
        cased = F.when(F.lower(char) != char, F.upper(new)).otherwise(new)
        used = char.rlike(r"[\p{L}\p{N}]")
        return F.struct(
            F.concat(state["text"], F.when(used, cased).otherwise(char)).alias("text"), state["new"].alias("new"),
            (state["n"] + used.cast("int")).alias("n"),
        )

    new = _enciphered(F.split(_plain(text), ""), key, _moved)
    start = F.struct(F.lit("").alias("text"), new.alias("new"), F.lit(0).alias("n"))
    return F.when(_plain(text) == "", text).otherwise(F.aggregate(F.split(text, ""), start, place, lambda s: s["text"]))


def _check_digit(digits: Column) -> Column:
    """The digit that completes these to a valid card number."""
    doubled = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, i: F.when(i % 2 == 0, (d.cast("int") * 2) % 10 + (d.cast("int") * 2 / 10).cast("int")).otherwise(d.cast("int")),
    )
    return (10 - F.aggregate(doubled, F.lit(0), lambda a, b: a + b) % 10) % 10


def _card(text: Column, key: str) -> Column:
    """Keep the first digit, which names the issuer, and whether the number is valid."""
    body = F.substring(text, F.lit(1), F.length(text) - 1)
    new = F.concat(F.substring(text, 1, 1), _letters(F.substring(body, F.lit(2), F.length(body)), key))
    plain = F.regexp_replace(body, r"\D", "")
    off = F.right(text, F.lit(1)).cast("int") - _check_digit(plain) + 10
    return _let(new, lambda n: F.concat(n, ((_check_digit(F.regexp_replace(n, r"\D", "")) + off) % 10).cast("string")))


def _name_word(word: Column, key: str) -> Column:
    """Keep a title, replace a known given name by another of its gender and script, encipher other names."""
    given = {}
    for names in GIVEN_NAMES:
        order = sorted(names, key=lambda name: hashlib.sha256(f"{key}|{name}".encode()).digest())
        given |= dict(zip(order, order[1:] + order[:1], strict=True))
    known = F.create_map(*[F.lit(x) for pair in given.items() for x in pair])
    is_title = F.regexp_replace(word, r"\.$", "").isin(*TITLES)
    return F.when(is_title, word).otherwise(F.coalesce(F.try_element_at(known, word), _letters(word, key)))


def _name(text: Column, key: str) -> Column:
    return F.array_join(F.transform(F.split(text, " "), lambda word: _name_word(word, key)), " ")


def _recurring_names(text: Column, found: Column, key: str) -> Column:
    """Replace the parts of the names ``found`` also where they stand alone, as in the full name."""
    names = F.filter(found, lambda e: ~e.rlike(r"[@\d]"))
    words = F.array_distinct(F.flatten(F.transform(names, lambda e: F.split(e, " "))))
    words = F.filter(words, lambda w: w.rlike(r"^\p{Lu}\p{Ll}{2,}$") & ~w.isin(*TITLES))

    def replaced(text: Column, word: Column) -> Column:
        alone = F.concat(F.lit(r"(?<![\p{L}\p{N}])"), word, F.lit(r"(?![\p{L}\p{N}])"))
        return F.regexp_replace(text, alone, _name_word(word, key))

    return F.aggregate(words, text, replaced)


def surrogate(entity: Column, key: str) -> Column:
    """The surrogate of one entity."""
    octets = F.array_join(_enciphered(F.split(entity, r"\."), key, lambda o, by: ((o.cast("int") + by) % 256).cast("string")), ".")
    ending = F.regexp_extract(entity, r"\.[^.]*$", 0)
    country = F.regexp_extract(entity, r"^\+\d{1,3}(?=\D)|^", 0)
    return (
        F.when(entity.contains("@"), F.concat(_letters(F.substring(entity, F.lit(1), F.length(entity) - F.length(ending)), key), ending))
        .when(entity.rlike(rf"^{ADDRESS}$"), octets)
        .when(entity.rlike(rf"^{CARD}$"), _card(entity, key))
        .when(entity.rlike(r"^[+(\d]"), F.concat(country, _letters(F.substring(entity, F.length(country) + 1, F.length(entity)), key)))
        .otherwise(_name(entity, key))
    )


def _entities(text: Column) -> Column:
    found = F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0))
    return F.when(text.rlike(HINT), found).otherwise(F.array().cast("array<string>"))


def _taken(docs: DataFrame, key: str) -> DataFrame | None:
    """(doc_id, text_key, again): new surrogates of entities whose first one is real data; None without such."""
    each = docs.select("doc_id", "text_key", F.explode(F.array_distinct(_entities(F.col("text")))).alias("entity"))
    # Names are shared by many people, and every one of them is somebody's.
    each = written(each.where(F.col("entity").rlike(r"[@\d]")), "entities")
    plain = _plain(F.col("entity")).alias("plain")
    used = each.select(plain).distinct()
    made = written(each.select("entity").distinct().withColumn("new", surrogate(F.col("entity"), key)), "first-surrogates")
    new_plain = _plain(F.col("new"))
    clash = written(made.join(used, new_plain == F.col("plain"), "left_semi"), "clashes")
    if clash.isEmpty():
        return None
    used = used.unionByName(made.join(clash, "entity", "left_anti").select(new_plain.alias("plain")))
    done, attempt = None, 1
    while not clash.isEmpty():
        # Another key each time; where a format has hardly a free value left, the surrogate grows longer.
        more = "x" * max(0, attempt - SAME_LENGTH), "0" * max(0, attempt - SAME_LENGTH)
        longer = (
            F.when(F.col("entity").contains("@"), F.concat(F.lit(more[0]), "entity"))
            .when(F.col("entity").rlike(rf"^{ADDRESS}$"), F.col("entity"))
            .otherwise(F.concat("entity", F.lit(more[1])))
        )
        tried = written(clash.select("entity", surrogate(longer, f"{key}|{attempt}").alias("new")), "further-surrogates")
        clash = written(tried.join(used, new_plain == F.col("plain"), "left_semi"), "clashes")
        free = written(tried.join(clash, "entity", "left_anti"), "free-surrogates")
        used = used.unionByName(free.select(new_plain.alias("plain")))
        done = free if done is None else done.unionByName(free)
        attempt += 1
    return each.join(done, "entity").groupBy("doc_id", "text_key").agg(
        F.map_from_entries(F.collect_set(F.struct("entity", "new"))).alias("again")
    )


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """The documents with surrogates in their text, and ``entities``, the number of replacements.

    Returns doc, all columns of ``docs`` with the new text, and entities.

    E-mail and network addresses, phone and card numbers, and names with a title or a known
    given name are replaced.  Parts of such a name are then also replaced where they stand
    alone in the same text.  Names that neither a title nor a listed given name marks stay.
    Null texts stay null; repeated rows are treated alike; an empty table gives no rows.
    """
    keyed = keyed_rows(docs).withColumn("text", F.col("doc.text").cast("string"))
    taken = _taken(keyed.select("doc_id", "text", "text_key"), key)
    again = F.lit(None).cast("map<string,string>")
    if taken is not None:
        taken = taken.withColumnsRenamed({"doc_id": "_id", "text_key": "_key"})
        keyed = keyed.join(taken, (keyed["text_key"] == taken["_key"]) & keyed["doc_id"].eqNullSafe(taken["_id"]), "left")
        again = F.col("again")
    new = F.transform("found", lambda e: F.coalesce(F.try_element_at(again, e), surrogate(e, key)))
    # Names that stand alone are looked for between the entities, so that no surrogate is replaced again.
    between = F.transform(F.split(F.col("text"), ENTITY, -1), lambda part: _recurring_names(part, F.col("found"), key))
    text = F.array_join(F.flatten(F.zip_with(between, new, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    return keyed.withColumn("found", _entities(F.col("text"))).select(
        F.col("doc").withField("text", F.when(F.size("found") > 0, text).otherwise(F.col("text"))).alias("doc"), F.size("found").alias("entities")
    )
