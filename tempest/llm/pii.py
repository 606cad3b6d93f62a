"""Replace personal data and secrets by surrogates.

Each detected entity gets a keyed replacement of the same type and format: a
digit stands for another digit, a letter for another letter of the same case
and script, and a person keeps the form of address and gets a first name of the
same gender. The same entity gets the same surrogate in every document, and a
surname the same one with and without a first name, so references survive. Two entities never share a surrogate and no
surrogate equals a detected entity: clashes are found by grouping and drawn
again. Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tempest.llm.storage import saved
from tempest.llm.wordcolumns import bound
from tempest.sources.tables import read_table

#: Types of entities and their patterns; where two match, the first wins.
PATTERNS = {
    "email": r"[\p{L}\p{N}._%+\-]+@[\p{L}\p{N}\-]+(?:\.[\p{L}\p{N}\-]+)+",
    "secret": r"\b(?=[0-9A-Za-z]*[0-9])(?=[0-9A-Za-z]*[A-Za-z])[0-9A-Za-z]{32,}\b",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "number": r"(?<![\d\-])\d(?:[ \-]?\d){12,18}(?![\d\-])|(?<![\d\-])\d{3}-\d{2}-\d{4}(?![\d\-])",
    "phone": r"(?<![\d\w])(?:\+\d{1,3}[ .\-]?)?\(?\d{3}\)?[ .\-]\d{3}[ .\-]\d{4}(?!\d)"
             r"|\+\d{1,3}(?:[ .\-]?\(?\d{2,4}\)?){2,5}(?!\d)",
    "person": r"\b(?:Mr|Mrs|Ms|Herr|Frau|Monsieur|Madame|Señor|Señora|Господин|Госпожа)\b\.?"
              r"(?: \p{Lu}\p{Ll}+){1,2}",
}
ANY_ENTITY = "|".join(f"(?:{p})" for p in PATTERNS.values())
#: Texts without any of these can't hold an entity.
HINT = r"[0-9@]|\b(?:Mr|Mrs|Ms|Herr|Frau|Monsieur|Madame|Señora?|Господин|Госпожа)\b"
FEMALE = r"^(?:Mrs|Ms|Frau|Madame|Señora|Госпожа)\b"
#: First names by gender and script.
FIRST_NAMES = {
    ("f", "latin"): ["Anna", "Clara", "Elena", "Julia", "Laura", "Maria", "Nora", "Sofia"],
    ("m", "latin"): ["Adam", "Daniel", "David", "Leon", "Martin", "Oscar", "Paul", "Victor"],
    ("f", "cyrillic"): ["Анна", "Вера", "Елена", "Мария", "Нина", "Ольга"],
    ("m", "cyrillic"): ["Антон", "Борис", "Иван", "Олег", "Павел", "Юрий"],
}
#: Characters by script and case, and the alphabet that stands in for them; the first that fits counts.
ALPHABETS = {
    r"[0-9]": "0123456789",
    r"[\p{Lu}&&\p{IsCyrillic}]": "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ",
    r"[\p{L}&&\p{IsCyrillic}]": "абвгдежзиклмнопрстуфхцчшэюя",
    r"[\p{Lu}&&\p{IsGreek}]": "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ",
    r"[\p{L}&&\p{IsGreek}]": "αβγδεζηθικλμνξοπρστυφχψω",
    r"\p{IsHan}": "天地人山川田中木林水火土金石花草月日星空",
    r"[\p{IsHiragana}\p{IsKatakana}]": "あいうえおかきくけこさしすせそたちつてと",
    r"\p{IsHangul}": "가나다라마바사아자차카타파하",
    r"\p{Lu}": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    r"\p{L}": "abcdefghijklmnopqrstuvwxyz",
}
HEXADECIMAL = {r"\p{Lu}": "ABCDEF", r"\p{L}": "abcdef"}
#: Surnames get at least this many letters, or short ones would soon clash.
SURNAME_LETTERS = 6
MAX_DRAWS = 50


def _kind(entity: Column) -> Column:
    kind = F.lit("other")
    for name, pattern in reversed(PATTERNS.items()):
        kind = F.when(entity.rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    return kind


def _scrambled(entity: Column, seed: Column, hexadecimal: Column | None = None) -> Column:
    """Each letter and digit replaced by another of its alphabet, drawn by ``seed`` and place."""
    def draw(character: Column, place: Column) -> Column:
        number = F.pmod(F.xxhash64(seed, place), F.lit(1 << 40))

        def other(alphabet: str) -> Column:
            # any but the character itself: a step of less than the alphabet's length from its place
            step = number % (len(alphabet) - 1) + F.instr(F.lit(alphabet), character)
            return F.substring(F.lit(alphabet), (step % len(alphabet)).cast("int") + 1, F.lit(1))

        drawn = character
        for letters, alphabet in reversed(ALPHABETS.items()):
            found = other(alphabet)
            if hexadecimal is not None and letters in HEXADECIMAL:
                found = F.when(hexadecimal, other(HEXADECIMAL[letters])).otherwise(found)
            drawn = F.when(character.rlike(letters), found).otherwise(drawn)
        return drawn

    return F.array_join(F.transform(F.split(entity, ""), draw), "")


def _seed(*parts: Column) -> Column:
    return F.sha2(F.concat_ws("\u0001", *parts), 256)


def _person(entity: Column, key: str, number: Column, draw: Column) -> Column:
    """Form of address, a first name if there was one, and the surname's own surrogate."""
    names = F.regexp_replace(entity, r"^\S+ ", "")
    surname = F.substring_index(names, " ", -1)
    cyrillic = surname.rlike(r"\p{IsCyrillic}")
    padded = F.concat(surname, F.repeat(F.when(cyrillic, "а").otherwise("a"), F.greatest(
        F.lit(0), F.lit(SURNAME_LETTERS) - F.length(surname))))
    first = F.lit(None).cast("string")
    for (gender, script), choices in FIRST_NAMES.items():
        fits = (entity.rlike(FEMALE) == F.lit(gender == "f")) & (cyrillic == F.lit(script == "cyrillic"))
        name = lambda of: F.get(F.array(*map(F.lit, choices)), (of % len(choices)).cast("int"))
        # where many people share a surname, single first names run out
        first = F.when(fits & (draw > 2), F.concat(name(number), F.lit("-"), name(F.floor(number / 64)))
                       ).when(fits, name(number)).otherwise(first)
    return F.concat_ws(" ", F.regexp_extract(entity, r"^\S+", 0), F.when(names.contains(" "), first),
                       _scrambled(padded, _seed(F.lit(key), F.lit("surname"), surname)))


def _surrogate(entity: Column, key: str, draw: Column) -> Column:
    """The replacement of an entity; another ``draw`` gives another one."""
    seed = _seed(F.lit(key), entity, draw.cast("string"))
    number = F.conv(F.substring(seed, 1, 8), 16, 10).cast("long")
    kind = _kind(entity)
    # a clash that first names can't settle is settled by more letters
    more = F.when(draw > 9, F.translate(F.substring(seed, 1, 8), "0123456789", "ghijklmnop")).otherwise("")
    mailbox = F.concat(_scrambled(F.substring_index(entity, "@", 1), seed), more, F.lit("@example.org"))
    address = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(2)), lambda i: F.pmod(
        F.xxhash64(seed, i), F.lit(256)).cast("string")), ".")
    person = F.concat(_person(entity, key, number, draw), more)
    scrambled = _scrambled(entity, seed, entity.rlike("^[0-9a-fA-F]+$"))
    country = F.regexp_extract(entity, r"^(?:\+\d+)?", 0)
    phone = F.concat(country, _scrambled(F.regexp_replace(entity, r"^\+\d+", ""), seed))
    return (F.when(kind == "email", mailbox).when(kind == "phone", phone).when(kind == "ip", F.concat(F.lit("10."), address))
            .when(kind == "person", person).otherwise(scrambled))


def surrogates(entities: DataFrame, key: str) -> DataFrame:
    """A distinct surrogate for each distinct ``entity``.

    Entities whose surrogate is taken, by another entity or by a detected one,
    draw again until none clashes. If an address space is nearly full, the
    remaining ones get a number at the end.
    """
    entities = saved(entities.select("entity").filter("entity is not null").distinct(), "entities")
    drawn = entities.withColumn("draw", F.lit(0))
    for _ in range(MAX_DRAWS):
        drawn = saved(drawn.select("entity", "draw", _surrogate(
            F.col("entity"), key, F.col("draw")).alias("surrogate")), "surrogates")
        taken = (drawn.groupBy("surrogate").agg(F.min("entity").alias("owner"), F.count("*").alias("n"))
                 .join(entities.select(F.col("entity").alias("surrogate"), F.lit(True).alias("real")),
                       "surrogate", "left").filter("n > 1 or real"))
        clashes = saved(drawn.join(taken, "surrogate").filter("real or entity <> owner")
                        .select("entity"), "clashes")
        if clashes.isEmpty():
            return drawn.select("entity", "surrogate")
        drawn = (drawn.join(clashes.withColumn("again", F.lit(1)), "entity", "left")
                 .select("entity", (F.col("draw") + F.coalesce("again", F.lit(0))).alias("draw")))
    return drawn.join(clashes.withColumn("again", F.lit(True)), "entity", "left").select(
        "entity", F.when(F.col("again"), F.concat(
            _surrogate(F.col("entity"), key, F.col("draw")), F.lit("-"),
            F.substring(F.sha2(F.concat(F.lit(key), "entity"), 256), 1, 16)))
        .otherwise(_surrogate(F.col("entity"), key, F.col("draw"))).alias("surrogate"))


def surrogate_key() -> str:
    """The key in the environment variable ``PII_KEY``; without one, a new key for this run.

    Who knows the key can test guesses of what a surrogate stands for. Runs
    with the same key give the same surrogates.
    """
    return os.environ.get("PII_KEY") or secrets.token_hex(16)


def replace_pii(docs: DataFrame, key: str) -> DataFrame:
    """Replace the entities in ``text``; add ``n_entities``, how many there were.

    ``docs`` has a ``doc_id``; repeated rows get the same surrogates. All other columns stay as they are. Null
    and empty texts stay null and empty. Rows without ``doc_id`` keep their
    place but lose their entities altogether, as nothing ties a row to its
    surrogates. ``key`` decides the surrogates and must be kept secret.
    """
    docs = docs.drop("n_entities")
    columns = docs.columns
    found = saved(
        docs.filter(F.col("text").rlike(HINT))
        .select("doc_id", F.xxhash64("text").alias("text_hash"),
                F.regexp_extract_all("text", F.lit(f"({ANY_ENTITY})"), F.lit(1)).alias("entities"))
        .filter("doc_id is not null and size(entities) > 0")
        .select("doc_id", "text_hash", F.posexplode("entities").alias("place", "entity")), "found")
    # a set, as a repeated row finds the same entities in the same places again
    replaced = (found.join(surrogates(found, key), "entity")
                .groupBy(F.col("doc_id").alias("found_in"), "text_hash")
                .agg(F.sort_array(F.collect_set(F.struct("place", "surrogate"))).alias("new")))
    # a gap before, between and after the entities; each but the last is followed by a surrogate
    text = bound(F.split("text", ANY_ENTITY, -1), lambda gaps: F.array_join(F.transform(
        gaps, lambda gap, i: F.concat(gap, F.coalesce(F.get(F.col("new"), i)["surrogate"], F.lit("")))), ""))
    nameless = F.col("doc_id").isNull() & F.col("text").rlike(HINT)
    rows = docs.select("doc_id", "text", F.struct(*columns).alias("row"))
    own = (rows["doc_id"] == replaced["found_in"]) & (F.xxhash64(rows["text"]) == replaced["text_hash"])
    changed = (F.when(F.col("new").isNotNull(), text)
               .when(nameless, F.regexp_replace("text", ANY_ENTITY, "")).otherwise(F.col("text")))
    return (rows.join(replaced, own, "left")
            .select(*[changed.alias("text") if c == "text" else F.col("row")[c].alias(c) for c in columns],
                    F.coalesce(F.size("new"), F.lit(0)).cast("long").alias("n_entities")))


def pii_replaced_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` with surrogates in place of personal data and secrets."""
    return replace_pii(read_table(spark, folder, "documents"), surrogate_key())
