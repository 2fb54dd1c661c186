"""Personal data replaced by keyed surrogates of the same kind and format.

Detected are e-mail addresses, phone, payment card, bank account and social
security numbers, IPv4 addresses, credentials, and names of persons (a capitalised
word after a known given name, or up to three after a title). Where a document names a
person so, the given name or surname standing alone is replaced in the same way.

An entity is known by its letters and digits in lower case (addresses also by
their dots), so the same number written in two ways is one entity, and it gets
the same surrogate in every document. A surrogate is drawn with a secret key: digits become digits, vowels
vowels and consonants consonants of the same script; case and punctuation stay
where they were; given names keep their gender; card numbers that pass the
check-digit test still do. Surrogates that meet each other or an original are
drawn again until all are distinct; where a format has too few other values, as
names of two letters may have, surrogates become a little longer.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edustats.session import stored

#: Common given names of one gender and script; a name is replaced by another of its list.
GIVEN_NAMES = {
    "female": ("Anna", "Maria", "Laura", "Julia", "Sarah", "Emma", "Sophie", "Claire", "Carmen", "Lucia", "Elena", "Isabel",
               "Emily", "Alice", "Linda", "Karen", "Susan", "Nancy", "Marie", "Petra", "Ingrid", "Monika", "Jane", "Mary",
               "Olivia", "Ava", "Sophia", "Charlotte", "Amelia", "Mia", "Hannah", "Lena", "Camille", "Chloe", "Martina", "Paula",
               "Jennifer", "Jessica", "Elizabeth", "Patricia", "Barbara", "Margaret", "Katharina", "Fatima", "Aisha", "Priya"),
    "male": ("John", "James", "Robert", "Michael", "David", "Thomas", "Peter", "Paul", "Daniel", "Martin", "Carlos", "Miguel",
             "Pedro", "Pierre", "Jacques", "Louis", "Hans", "Klaus", "Stefan", "Andreas", "George", "William", "Henry", "Mark",
             "Noah", "Liam", "Oliver", "Lucas", "Leon", "Felix", "Jonas", "Hugo", "Javier", "Alejandro", "Luis", "Antonio",
             "Richard", "Joseph", "Charles", "Christopher", "Matthew", "Anthony", "Mohammed", "Ahmed", "Omar", "Raj"),
    "female_cyrillic": ("Анна", "Мария", "Елена", "Ольга", "Наталья", "Ирина", "Светлана", "Татьяна"),
    "male_cyrillic": ("Иван", "Сергей", "Дмитрий", "Андрей", "Алексей", "Михаил", "Николай", "Павел"),
}
TITLES = ("Mr", "Mrs", "Ms", "Dr", "Mister", "Miss", "Doctor", "Prof", "Professor", "Herr", "Frau", "Monsieur", "Madame", "Señor", "Señora")

_ALL_GIVEN = "|".join(name for names in GIVEN_NAMES.values() for name in names)
#: A capitalised name, also with a hyphen or an apostrophe, without a possessive s.
_SURNAME = r"(?:\p{Lu}\p{L}*(?:['’-](?!s\b)\p{L}+){1,3}|\p{Lu}\p{L}*\p{Ll})"
#: Splits a text into words that can be names and all that stands between them.
_NAME_OR_REST = r"\p{L}+(?:['’-]\p{Lu}\p{L}*){0,3}|[^\p{L}]+"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"

#: Pattern of each kind.
KINDS = {
    "email": r"[\p{L}\p{N}._%+-]{1,64}+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "access key": r"AKIA[0-9A-Z]{16}\b",
    "credential": r"(?<=[=:][\"' ]{0,2})(?<=(?i:password|passwd|token|secret|api_key|apikey)\s{0,2}[=:]\s{0,2}[\"']?)(?=[^\s\"',;]*[\p{L}\p{N}])[^\s\"',;]{6,}",
    "iban": r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "ip": rf"{_OCTET}(?:\.{_OCTET}){{3}}\b(?!\.?\d)",
    "ssn": r"\d{3}-\d{2}-\d{4}\b",
    "card": r"\d(?:[ -]?\d){12,18}\b",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?)\d{3,4}[ .-]?\d{3,4}\b|\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}\b"
             r"|\d{3}[.-]\d{3}[.-]\d{4}\b",
    "person": rf"(?:(?:{'|'.join(TITLES)})\.?\s(?:{_SURNAME}[  ]){{0,2}}|(?:{_ALL_GIVEN})\s){_SURNAME}",
}
#: What begins at a word, with a cheap look at its first character before the costly patterns.
PATTERN = (r"(?<![\p{L}\p{N}])(?:(?=[\d+(])(?:" + "|".join(KINDS[k] for k in ("ip", "ssn", "card", "phone"))
           + r")|(?=\p{Lu})(?:" + "|".join(KINDS[k] for k in ("access key", "iban", "person"))
           + ")|" + KINDS["email"] + "|" + KINDS["credential"] + ")")

#: A character is replaced by one of its own class.
CLASSES = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "àáâãäåèéêëìíîïòóôõöùúûü", "çñß",
           "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ")


def _letters(first: str, n: int) -> str:
    return "".join(c for c in map(chr, range(ord(first), ord(first) + n)) if c.isalpha())


#: For characters in none of the classes: what they match, and what takes their place.
OTHER_CLASSES = {
    r"\p{IsHan}": _letters("一", 160), r"\p{IsHangul}": _letters("가", 160), r"\p{IsHiragana}": _letters("あ", 70),
    r"\p{IsKatakana}": _letters("ア", 70), r"\p{IsArabic}": _letters("ب", 19), r"\p{IsHebrew}": _letters("א", 27),
    r"\p{IsDevanagari}": _letters("क", 37), r"\p{IsThai}": _letters("ก", 46), r"\p{N}": CLASSES[0], r"\p{L}": _letters("a", 26),
}
#: After so many draws without a free surrogate, every further one adds a character.
DRAWS_IN_FORMAT = 4


def _kind(entity: Column) -> Column:
    """Which pattern an extracted entity came from."""
    told = F.lit("credential")
    for kind in ("person", "phone", "card", "ssn", "ip", "iban", "access key", "email"):
        told = F.when(entity.rlike(f"^(?:{KINDS[kind]})$"), kind).otherwise(told)
    return told


def _draw(core: Column, kind: Column, key: str, attempt: int) -> Column:
    """A surrogate of the letters and digits ``core`` of an entity."""
    def hashed(i: Column) -> Column:
        return F.xxhash64(F.lit(key), kind, core, i, F.lit(attempt))

    def one_of(members: str, i: Column) -> Column:
        return F.substring(F.lit(members), (F.pmod(hashed(i), F.lit(len(members))) + 1).cast("int"), F.lit(1))

    def other(c: Column, i: Column) -> Column:
        new = c
        for pattern, members in reversed(OTHER_CLASSES.items()):
            new = F.when(c.rlike(pattern), one_of(members, i)).otherwise(new)
        for members in CLASSES:
            new = F.when(F.lit(members).contains(c), one_of(members, i)).otherwise(new)
        return new

    # What tells the kind stays: a card's first digit, a country code, a top-level domain.
    head = (F.when(kind == "card", 1).when(kind == "access key", 4).when(kind == "iban", 2)
            .when(kind == "phone", F.length(core) - 10).otherwise(0))
    tail = F.length(core) - F.when(kind == "email", F.length(F.substring_index(core, ".", -1))).otherwise(0)
    drawn = F.array_join(F.transform(F.split(core, ""), lambda c, i: F.when(
        (i < head) | (i >= tail), c).otherwise(other(c, i))), "")
    body = F.substring(drawn, F.lit(1), F.length(core) - 1)
    checked = F.get(F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(body, d.cast("string"))),
                             lambda number: F.call_function("luhn_check", number)), F.lit(0))
    octets = F.array_join(F.transform(F.split(core, r"\."), lambda o, i: F.when(
        F.length(o) == 3, 100 + F.pmod(hashed(i), F.lit(156))).when(F.length(o) == 2, 10 + F.pmod(hashed(i), F.lit(90)))
        .otherwise(1 + F.pmod(hashed(i), F.lit(9))).cast("string")), ".")
    more = F.lit("")
    if attempt > DRAWS_IN_FORMAT:
        # Any address will do then, and other surrogates grow: addresses in front, the rest at the end.
        octets = F.array_join(F.transform(F.split(core, r"\."), lambda o, i: (1 + F.pmod(hashed(i), F.lit(254))).cast("string")), ".")
        numeric = kind.isin("phone", "card", "ssn", "iban")
        places = [F.lit(1000 + i) for i in range(attempt - DRAWS_IN_FORMAT)]
        more = F.concat(*(F.when(numeric, one_of(CLASSES[0], i)).otherwise(one_of(CLASSES[2], i)) for i in places))
    return (F.when(kind == "ip", octets).when(kind == "email", F.concat(more, drawn))
            .when((kind == "card") & F.call_function("luhn_check", core) & (more == ""), checked).otherwise(F.concat(drawn, more)))


def _given(name: Column, key: str) -> Column:
    """Another name of the same list, by a keyed rotation, so distinct names stay distinct; else the word itself."""
    new = name
    for group, names in GIVEN_NAMES.items():
        turn = 1 + F.pmod(F.xxhash64(F.lit(key), F.lit(group)), F.lit(len(names) - 1))
        listed = F.array(*map(F.lit, names))
        place = F.array_position(listed, name)
        new = F.when(place > 0, F.get(listed, F.pmod(place - 1 + turn, F.lit(len(names))))).otherwise(new)
    return new


def _dressed(entity: Column, core: Column) -> Column:
    """The letters and digits of ``core`` in the format and case of ``entity``."""
    def place(c: Column, i: Column) -> Column:
        before = F.when(F.length(core) == F.length(entity), i + 1).otherwise(
            F.length(F.regexp_replace(F.substring(entity, F.lit(1), i + 1), r"[^\p{L}\p{N}]", "")))
        new = F.substring(core, before, F.lit(1))
        return F.when(~c.rlike(r"[\p{L}\p{N}]"), c).when(c != F.lower(c), F.upper(new)).otherwise(new)

    return F.array_join(F.transform(F.split(entity, ""), place), "")


def surrogate_table(spark: SparkSession, entities: DataFrame, key: str) -> DataFrame:
    """Distinct surrogates for a table of distinct strings: entity, kind, surrogate."""
    # A person is replaced name by name. Titles, and known given names before the last one, are not drawn.
    entity, kind, part = F.col("entity"), F.col("kind"), F.col("part")
    parts = F.when(kind == "person", F.regexp_extract_all(entity, F.lit(r"\S+|\s+"), F.lit(0))).otherwise(F.array(entity))
    split = entities.withColumn("kind", _kind(entity)).select("entity", "kind", F.size(parts).alias("n"), F.posexplode(parts).alias("at", "part"))
    listed = part.rlike(rf"^(?:\s+|{_ALL_GIVEN})$") | ((F.col("at") == 0) & part.rlike(rf"^(?:{'|'.join(TITLES)})\.?$"))
    core = F.when(kind.isin("ip", "email"), F.lower(part)).otherwise(F.lower(F.regexp_replace(part, r"[^\p{L}\p{N}]", "")))
    known = stored(spark, split.withColumn(
        "core", F.when((kind != "person") | ~listed | (F.col("at") == F.col("n") - 1), core)), "entities")
    cores = known.where("core is not null").select("kind", "core").distinct()
    open_, taken, attempt = cores, cores.select("kind", F.col("core").alias("new")), 0
    done = []
    while True:
        drawn = open_.withColumn("new", _draw(F.col("core"), F.col("kind"), key, attempt))
        # Of the entities that drew the same surrogate the least keeps it, unless it is taken.
        first = (drawn.groupBy("kind", "new").agg(F.min("core").alias("core"))
                 .join(taken, ["kind", "new"], "left_anti"))
        first = stored(spark, first.select("kind", "core", "new"), "surrogates")
        done.append(first)
        open_ = stored(spark, open_.join(first, ["kind", "core"], "left_anti"), "open-entities")
        if open_.isEmpty():
            break
        taken, attempt = taken.union(first.select("kind", "new")), attempt + 1
    mapped = done[0]
    for more in done[1:]:
        mapped = mapped.union(more)
    longer = F.length("new") - F.length("core")
    new = (F.when(F.col("core").isNull(), _given(part, key)).when(kind == "ip", F.col("new"))
           .when(kind == "email", F.concat(F.expr("left(new, length(new) - length(core))"), _dressed(part, F.substring(
               F.col("new"), longer + 1, F.length("core")))))
           .otherwise(F.concat(_dressed(part, F.substring(F.col("new"), F.lit(1), F.length("core"))),
                               F.substring(F.col("new"), F.length("core") + 1, longer))))
    return known.join(mapped, ["kind", "core"], "left").groupBy("entity", "kind").agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("at", new.alias("new"))))["new"], "").alias("surrogate"))


def _names(entity: Column, surrogate: Column) -> Column:
    """The single names of a person with their surrogates; titles stay as they are and are left out."""
    both = F.zip_with(F.split(entity, r"\s"), F.split(surrogate, r"\s"), lambda old, new: F.struct(old.alias("old"), new.alias("new")))
    return F.filter(both, lambda name: name["old"] != name["new"])


def _renamed(piece: Column, names: Column) -> Column:
    """A text without detected entities, with every bare mention of one of ``names`` replaced."""
    old = F.transform(names, lambda name: name["old"])
    words = F.regexp_extract_all(piece, F.lit(_NAME_OR_REST), F.lit(0))
    return F.when(F.size(names) > 0, F.array_join(F.transform(words, lambda word: F.coalesce(
        F.get(names, F.array_position(old, word).cast("int") - 1)["new"], word)), "")).otherwise(piece)


def replace_personal_data(spark: SparkSession, docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace every detected entity in ``text``; all other columns and rows stay as they are.

    Appends n_entities (0 for a NULL text, which stays NULL) unless ``docs`` has a column of that name. It does not count
    bare mentions of persons that are named in full elsewhere in the text. Rows are never
    joined by their own columns, so repeated rows and NULL ids are kept.
    """
    body = F.col(text)
    found = F.regexp_extract_all(body, F.lit(PATTERN), F.lit(0))
    lists = stored(spark, docs.select(found.alias("found")).where(F.size("found") > 0).distinct()
                   .withColumn("list", F.md5(F.to_json("found"))), "entity-lists")
    table = surrogate_table(spark, lists.select(F.explode("found").alias("entity")).distinct(), key)
    renamed = (lists.select("list", F.posexplode("found").alias("at", "entity")).join(table, "entity")
               .groupBy("list").agg(F.sort_array(F.collect_list(F.struct("at", "surrogate"))).alias("_new"),
                                    F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.when(
                                        F.col("kind") == "person", _names(F.col("entity"), F.col("surrogate"))))))).alias("_names")))
    whole = F.struct(*(F.col(c) for c in docs.columns))
    rows = docs.select(whole.alias("_row"), found.alias("_found"))
    # A row without entities gets a key of its own, which spreads such rows evenly.
    rows = rows.withColumn("list", F.when(F.size("_found") > 0, F.md5(F.to_json("_found")))
                           .otherwise(F.xxhash64("_row").cast("string"))).drop("_found")
    pieces = F.split(F.col(f"_row.{text}"), PATTERN, -1)
    filled = F.array_join(F.transform(pieces, lambda piece, i: F.concat(
        _renamed(piece, F.col("_names")), F.coalesce(F.get("_new", i)["surrogate"], F.lit("")))), "")
    joined = rows.join(renamed, "list", "left")
    return joined.select(
        *(F.when(F.col("_new").isNull(), F.col(f"_row.{c}")).otherwise(filled).alias(c) if c == text
          else F.col(f"_row.{c}").alias(c) for c in docs.columns),
        F.coalesce(F.size("_new"), F.lit(0)).alias("n_entities") if "n_entities" not in docs.columns else F.lit(0).alias("_n")
    ).drop("_n")
