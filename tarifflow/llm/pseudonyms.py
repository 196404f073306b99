"""Replaces personal data and secrets in texts with keyed surrogates.

A surrogate looks like what it stands for: digits stay digits, letters stay
letters of the same script and case, an address keeps its ending, and a name
keeps the gender of its title. It follows from the secret key and the value,
so one value has the same surrogate in all documents. Surrogates are checked
against each other and against all values found; where two would meet, one is
drawn again until every value has a surrogate of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow.sources.snapshot import stage
from tarifflow.sources.tables import read_table

FEMALE = ("Mrs", "Ms", "Miss", "Mme", "Frau", "Señora", "Sra", "Г-жа", "Κυρία")
MALE = ("Mr", "Monsieur", "Herr", "Señor", "Sr", "Г-н", "Κύριος")
#: Patterns by kind; where two fit at one place the first one counts.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    "secret": r"(?<![\p{L}\p{N}])(?=[A-Fa-f]*[0-9])[0-9A-Fa-f]{32,64}(?![\p{L}\p{N}])",
    "card": r"(?<![\p{L}\p{N}])[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![\p{L}\p{N}])",
    "ip": r"(?<![\p{L}\p{N}.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![\p{L}\p{N}]|\.[0-9])",
    "phone": r"(?<![\p{L}\p{N}])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\)|[0-9]{3})[ .-][0-9]{3}[ .-][0-9]{4}(?![\p{L}\p{N}])",
    "ssn": r"(?<![\p{L}\p{N}-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\p{L}\p{N}-])",
    "name": rf"(?<!\p{{L}})(?:{'|'.join(FEMALE + MALE)})\.? \p{{Lu}}\p{{L}}+(?: \p{{Lu}}\p{{L}}+)?",
}
ANY = "|".join(PATTERNS.values())
#: Consonants and vowels that names are made of, by script.
SCRIPTS = {r"\p{IsCyrillic}": ("бвгдзклмнпрст", "аеиоу"), r"\p{IsGreek}": ("βγδζθκλμνπρστ", "αειου"), r"\p{L}": ("bdfgklmnprstvz", "aeiou")}


def kind_of(value: Column) -> Column:
    """Which kind of entity a match is."""
    kind = F.lit("name")
    for name, pattern in reversed(PATTERNS.items()):
        kind = F.when(value.rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    return kind


def surrogate(value: Column, attempt: Column, key: str) -> Column:
    """The surrogate of a match; each ``attempt`` gives another one."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lower(value), attempt.cast("string")), 256)
    # As an array's only element the digest is worked out once, not for each letter.
    return F.get(F.transform(F.array(digest), lambda once: _drawn(value, attempt, once)), 0)


def _drawn(value: Column, attempt: Column, digest: Column) -> Column:
    kind = kind_of(value)

    def draw(letters: str, at: Column) -> Column:
        return F.substr(F.lit(letters), F.pmod(F.xxhash64(digest, at), F.lit(len(letters))).cast("int") + 1, F.lit(1))

    def as_case(letter: Column, like: Column) -> Column:
        return F.when(like == F.lower(like), letter).otherwise(F.upper(letter))

    def same_shape(text: Column, letters: str) -> Column:
        return F.array_join(F.transform(F.split(text, ""), lambda c, k: F.when(c.rlike("[0-9]"), draw("0123456789", k))
                                        .when(c.rlike(r"\p{L}"), as_case(draw(letters, k), c)).otherwise(c)), "")

    def name(text: Column, vowel_ends: Column) -> Column:
        size = F.length(text)

        def letter(c: Column, k: Column) -> Column:
            last = (k == size - 1)
            found = c
            for script, (consonants, vowels) in reversed(SCRIPTS.items()):
                vowel = F.when(last, vowel_ends).otherwise(k % 2 == 1)
                found = F.when(c.rlike(script), as_case(F.when(last & vowel, F.lit(vowels[0])).when(vowel, draw(vowels, k)).otherwise(draw(consonants, k)), c)).otherwise(found)
            return found

        # Short names run out of surrogates, so another attempt is a letter longer.
        longer = F.concat(text, F.repeat(F.lower(F.substr(text, F.lit(2), F.lit(1))), attempt.cast("int")))
        return F.array_join(F.transform(F.split(longer, ""), letter), "")

    ending, title = F.regexp_extract(value, r"\.[^.@]+$", 0), F.regexp_extract(value, r"^\S+ ", 0)
    octets = F.array_join(F.transform(F.split(value, r"\."), lambda _, k: (F.pmod(F.xxhash64(digest, k), F.lit(254)) + 1).cast("string")), ".")
    country = F.regexp_extract(value, r"^\+[0-9]+", 0)
    female = F.regexp_replace(title, r"[. ]", "").isin(*FEMALE)
    return (F.when(kind == "email", F.concat(same_shape(F.regexp_replace(value, r"\.[^.@]+$", ""), "abcdefghijklmnopqrstuvwxyz"), ending))
            .when(kind == "ip", octets)
            .when(kind == "phone", F.concat(country, same_shape(F.regexp_replace(value, r"^\+[0-9]+", ""), "x")))
            .when(kind == "name", F.concat(title, name(F.regexp_replace(value, r"^\S+ ", ""), female)))
            .otherwise(same_shape(value, "abcdef")))


def _distinct_surrogates(values: DataFrame, key: str) -> DataFrame:
    """``value`` (lower case but for names), its ``surrogate`` and the ``attempt`` that gave it, for values whose first one is taken."""
    drawn = stage(values.select("value", F.lit(0).alias("attempt"), surrogate(F.col("value"), F.lit(0), key).alias("surrogate")), "surrogates")
    while True:
        # A surrogate is taken if a smaller value has it, or if it is a value itself.
        owners = drawn.groupBy("surrogate").agg(F.min("value").alias("owner"), F.count("*").alias("n"))
        real = drawn.select(F.col("value").alias("surrogate")).join(drawn.select("surrogate").distinct(), "surrogate", "left_semi").withColumn("real", F.lit(True))
        taken = stage(owners.join(real, "surrogate", "left").where("n > 1 OR real"), "taken")
        if taken.isEmpty():
            return drawn.where("attempt > 0")
        again = F.col("owner").isNotNull() & (F.col("real").isNotNull() | (F.col("owner") != F.col("value")))
        attempt = F.col("attempt") + again.cast("int")
        drawn = stage(drawn.join(taken, "surrogate", "left").select("value", attempt.alias("attempt"), F.when(again, surrogate(F.col("value"), attempt, key)).otherwise(F.col("surrogate")).alias("surrogate")), "surrogates")


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text``, and the number ``replaced`` in it.

    All columns of ``docs`` stay; one named ``replaced`` is overwritten. Values
    that differ in case only are one value. A null text stays null.
    """
    # Texts are searched once. Few hold anything to replace, and only these have to meet the attempts of their values.
    scanned = stage(docs.select(F.struct("*").alias("row"), F.regexp_extract_all("text", F.lit(ANY), F.lit(0)).alias("found")), "matches")
    held, others = scanned.where(F.size("found") > 0), scanned.where(F.coalesce(F.size("found"), F.lit(0)) <= 0)
    same = lambda value: F.when(kind_of(value) == "name", value).otherwise(F.lower(value))
    ids = held.select(F.col("row.doc_id").alias("id"), F.explode(F.array_distinct("found")).alias("v")).select("id", same(F.col("v")).alias("value")).distinct()
    redrawn = _distinct_surrogates(ids.select("value").distinct(), key).select("value", "attempt")
    attempts = ids.join(redrawn, "value").groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("value", "attempt"))).alias("attempts"))
    new = F.transform("found", lambda v: surrogate(v, F.coalesce(F.element_at("attempts", same(v)), F.lit(0)), key))
    text = F.array_join(F.zip_with(F.split("row.text", ANY), new, lambda part, name: F.concat(part, F.coalesce(name, F.lit("")))), "")

    def rows(some: DataFrame, text: Column, replaced: Column) -> DataFrame:
        return some.select(*[(text if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns if c != "replaced"], replaced.alias("replaced"))

    return (rows(others, F.col("row.text"), F.lit(0))
            .unionAll(rows(held.join(attempts, F.col("row.doc_id") == F.col("id"), "left"), text, F.size("found"))))


def pseudonymise_documents(spark: SparkSession, root: str, key: str = "rotate this key") -> DataFrame:
    """Every document with surrogates in place of personal data and secrets."""
    return pseudonymise(read_table(spark, root, "documents").select("doc_id", "text"), key)
