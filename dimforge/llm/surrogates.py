"""Replace personal data by surrogates, with DataFrame functions only.

Each entity becomes a made-up one of its own kind and format, derived from a secret
key, so the same entity has the same surrogate wherever it occurs.  Before texts are
rewritten, the distinct entities of the whole corpus are checked against each other:
one whose surrogate is taken, or equals a real entity, draws again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.session import materialize

#: Given names by script and gender: found in texts, and used for surrogates.
GIVEN_NAMES = {
    ("latin", "f"): (
        "Agnieszka Alice Amanda Ana Andrea Angela Anita Anna Anne Astrid Barbara Beatriz Birgit Carmen "
        "Caroline Catherine Chiara Christine Clara Claudia Diana Elena Elisabeth Elizabeth Emily Emma Eva "
        "Fatima Francesca Gabriela Hannah Helena Ingrid Isabel Jana Jennifer Jessica Joanna Julia Karen "
        "Karin Katarzyna Katharina Laura Lena Linda Lisa Lucia Magdalena Margaret Maria María Marie Marta "
        "Martina Mary Michelle Monika Nancy Natalia Nicole Olivia Patricia Petra Rebecca Sabine Sandra "
        "Sarah Silvia Sofia Sophie Stefanie Susan Susanne Teresa Ursula Valentina").split(),
    ("latin", "m"): (
        "Adam Ahmed Alberto Alejandro Alexander Andreas Andrew Anthony Antonio Benjamin Bernd Brian "
        "Carlos Charles Christian Christopher Daniel David Diego Dieter Edward Eric Fernando Florian "
        "Francisco François Frank Friedrich Georg George Giovanni Giuseppe Hans Henry Ivan Jacques James "
        "Jan Javier Jean Johannes John Jonathan José Joseph Juan Jürgen Kevin Klaus Lars Louis Luca Luis "
        "Lukas Marco Martin Matthew Michael Miguel Mohammed Nicolas Oliver Pablo Patrick Paul Pedro Peter "
        "Philipp Pierre Piotr Richard Robert Simon Stefan Stephen Steven Thomas Tobias William Wolfgang").split(),
    ("cyrillic", "f"): (
        "Александра Алина Анастасия Анна Валентина Виктория Галина Дарья Екатерина Елена Ирина Ксения "
        "Людмила Мария Наталья Нина Ольга Светлана Татьяна Юлия").split(),
    ("cyrillic", "m"): (
        "Александр Алексей Андрей Антон Борис Виктор Владимир Дмитрий Евгений Иван Игорь Константин "
        "Максим Михаил Николай Олег Павел Пётр Сергей Юрий").split(),
}
_SYLLABLES = {
    "latin": ["ba", "den", "fo", "gar", "hel", "ki", "lan", "mor", "ne", "pol", "ri", "sta", "tem", "vo", "wil", "zan"],
    "cyrillic": ["ба", "вер", "гор", "да", "жу", "зи", "кол", "ла", "мор", "ни", "пет", "ро", "сте", "тар", "фо", "ша"],
}
_ENDINGS = {("latin", "f"): "er", ("latin", "m"): "er", ("cyrillic", "f"): "ова", ("cyrillic", "m"): "ов"}

_START, _WORD = r"(?<![\p{L}\p{N}])", r"[\p{L}\p{N}._%+-]"
_END, _GROUP = r"(?![\p{L}\p{N}])", "[0-9a-fA-F]{1,4}"
_NAMES = "|".join(name for names in GIVEN_NAMES.values() for name in names)
_FAMILY_NAME = r"\p{Lu}['’]?\p{L}*\p{Ll}(?:-\p{Lu}\p{L}*\p{Ll})*"
_FAMILY = f"{_START}{_FAMILY_NAME}{_END}"
PATTERNS = {
    "email": rf"(?<!{_WORD}){_WORD}{{1,64}}+@(?:[\p{{L}}\p{{N}}-]{{1,63}}\.){{1,8}}\p{{L}}{{2,24}}",
    "token": rf"{_START}(?=[0-9a-fA-F]*[a-fA-F])[0-9a-fA-F]{{32,64}}(?![\p{{L}}\p{{N}}])",
    "ip": r"(?<![\p{L}\p{N}.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\d|\.\d)",
    "ipv6": rf"{_START}(?:(?:{_GROUP}:){{7}}{_GROUP}|(?:{_GROUP}:){{2,6}}(?::{_GROUP}){{1,5}}){_END}",
    "code": rf"{_START}(?:A[KS]IA[A-Z0-9]{{16}}"  # cloud access keys and international bank accounts
            rf"|[A-Z]{{2}}\d\d ?[A-Z0-9]{{4}}(?: ?\d{{4}}){{2,6}}(?: ?[A-Z0-9]{{1,3}})?){_END}",
    "ssn": rf"{_START}\d{{3}}-\d\d-\d{{4}}(?![\p{{L}}\p{{N}}]|-\d)",
    "card": rf"{_START}(?:\d{{4}}([ -]?)\d{{4}}\1\d{{4}}\1\d{{4}}|3[47]\d\d([ -]?)\d{{6}}\2\d{{5}})(?!\d)",
    "phone": rf"(?:\+\d{{1,3}}[ .-]?|{_START})(?:\(\d{{3}}\)[ .-]?|\d{{3}}[ .-])\d{{3}}[ .-]\d{{4}}(?!\d)"
             rf"|{_START}\+[1-9](?:[ .()/-]{{0,2}}\d){{7,14}}(?!\d)",
    "person": rf"{_START}(?=\p{{Lu}})(?:{_NAMES}) {_FAMILY_NAME}{_END}",
}
_ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())


def _kind(entity: Column) -> Column:
    """Which pattern found the entity, told from its form."""
    return (F.when(F.contains(entity, F.lit("@")), "email").when(F.contains(entity, F.lit(":")), "ipv6")
            .when(entity.rlike(r"^[0-9a-fA-F]{32,}$"), "token")
            .when(entity.rlike(r"^[\d.]*$") & (F.length(F.regexp_replace(entity, r"\d", "")) == 3)
                  & ~entity.rlike(r"\d{4}"), "ip")
            .when(entity.rlike(r"^\d{4}[ -]?(\d{4}[ -]?\d{4}[ -]?\d{4}|\d{6}[ -]?\d{5})$"), "card")
            .when(entity.rlike(r"^\d{3}-\d\d-\d{4}$"), "ssn").when(entity.rlike(r"^[A-Z]{2}[A-Z0-9 ]{13,}$"), "code")
            .when(entity.rlike(r"\d"), "phone").otherwise("person"))


def _canonical(entity: Column, kind: Column) -> Column:
    """One form for all ways to write an entity."""
    digits = F.regexp_replace(entity, r"\D", "")
    # Ten digits after a country code, in groups of 3, 3 and 4 or after +1, may also stand without it.
    ten = ~entity.startswith("+") | entity.rlike(r"^\+1(\D*\d){10}$|\d{3}\D{1,2}\d{3}[ .-]\d{4}$")
    return (F.when(kind.isin("email", "token", "ipv6"), F.lower(entity)).when(kind.isin("card", "ssn"), digits)
            .when(kind == "code", F.translate(entity, " ", ""))
            .when(kind == "phone", F.when(ten, F.right(digits, F.lit(10))).otherwise(F.concat(F.lit("+"), digits)))
            .otherwise(entity))


def _pick(options: list[str], digest: Column, at: int) -> Column:
    """An option chosen by two hexadecimal digits of the digest."""
    number = F.conv(F.substring(digest, at, 2), 16, 10).cast("int")
    return F.element_at(F.array(*map(F.lit, options)), number % len(options) + 1)


def _surrogate(kind: Column, canonical: Column, attempt: Column, key: str) -> Column:
    """The surrogate in canonical form, drawn from a keyed digest."""
    digest = F.concat(*[F.sha2(F.concat_ws("\n", F.lit(key), F.lit(str(i)), kind, canonical, attempt.cast("string")), 256)
                        for i in range(2)])
    digits = F.translate(digest, "abcdef", "172839")
    letters = F.translate(digest, "0123456789", "ghklmnprst")
    local = F.substring_index(canonical, "@", 1)
    email = F.concat(
        F.array_join(F.transform(F.split(local, ""), lambda c, i: F.when(c.rlike(r"\d"), F.substring(digits, i + 1, F.lit(1)))
                                 .when(c.rlike(r"\p{L}"), F.substring(letters, i + 1, F.lit(1))).otherwise(c)), ""),
        F.when(attempt > 0, F.substring(letters, 70, 10)).otherwise(""),
        F.lit("@"), _pick(["example.com", "example.org", "example.net"], digest, 100))
    octet = lambda at, low, span: (F.conv(F.substring(digest, at, 4), 16, 10).cast("int") % span + low).cast("string")
    ip = F.concat_ws(".", octet(1, 240, 15), octet(5, 0, 256), octet(9, 0, 256), octet(13, 0, 256))
    groups = [F.substring(digest, at, 4) for at in range(3, 31, 4)]
    ipv6 = F.concat_ws(":", F.concat(F.lit("fd"), F.substring(digest, 1, 2)), *groups)
    # The country of an account and the kind of a key stay.
    fixed = F.when(canonical.rlike("^A[KS]IA"), 4).otherwise(2)
    code = F.array_join(F.transform(F.split(canonical, ""), lambda c, i: F.when(i < fixed, c).when(
        c.between("0", "9"), F.substring(digits, i + 1, F.lit(1))).otherwise(F.upper(F.substring(letters, i + 1, F.lit(1))))), "")
    person = F.lit(None).cast("string")
    for (script, gender), names in GIVEN_NAMES.items():
        syllables = lambda *places: F.concat(*[_pick(_SYLLABLES[script], digest, at) for at in places])
        # Names drawn again are longer, so there are enough for any number of persons.
        family = F.initcap(F.concat(syllables(3, 5, 7, 9), F.when(attempt > 0, syllables(11, 13, 15, 17)).otherwise(""),
                                    F.lit(_ENDINGS[script, gender])))
        person = F.when(F.substring_index(canonical, " ", 1).isin(*names),
                        F.concat_ws(" ", _pick(names, digest, 1), family)).otherwise(person)
    return (F.when(kind == "email", email).when(kind == "ip", ip).when(kind == "person", person)
            .when(kind == "ipv6", ipv6).when(kind == "code", code)
            .when(kind == "token", F.concat(F.lit("f"), F.substring(digest, F.lit(2), F.length(canonical) - 1)))
            .when(F.startswith(canonical, F.lit("+")), F.concat(
                F.substring(canonical, 1, 3), F.substring(digits, F.lit(1), F.length(canonical) - 3)))
            .otherwise(F.substring(digits, F.lit(1), F.length(canonical))))


def _dress(entity: Column, kind: Column, surrogate: Column) -> Column:
    """The surrogate written the way the entity was."""
    new = F.ltrim(surrogate, F.lit("+"))
    # Digits are put in from the right; those of a country code before them stay.
    left = lambda i: F.length(F.translate(F.substring(entity, i + 1, F.lit(50)), " .()/+-", ""))
    number = F.array_join(F.transform(F.split(entity, ""), lambda c, i: F.when(
        c.between("0", "9") & (left(i) <= F.length(new)), F.substring(new, F.length(new) - left(i) + 1, F.lit(1)))
        .otherwise(c)), "")
    token = F.when(entity == F.upper(entity), F.upper(surrogate)).otherwise(surrogate)
    spaced = F.array_join(F.transform(F.split(entity, ""), lambda c, i: F.when(c == " ", c).otherwise(F.substring(
        surrogate, F.length(F.translate(F.substring(entity, F.lit(1), i + 1), " ", "")), F.lit(1)))), "")
    return (F.when(kind.isin("card", "phone", "ssn"), number).when(kind == "code", spaced).when(kind == "token", token)
            .otherwise(surrogate))


def _entities(text: Column) -> Column:
    """The entities of a text in order: as written, kind, and canonical form."""
    found = F.transform(F.regexp_extract_all(text, F.lit(_ANY), F.lit(0)),
                        lambda e: F.struct(e.alias("entity"), _kind(e).alias("kind")))
    return F.transform(found, lambda e: F.struct(e["entity"], e["kind"],
                                                 _canonical(e["entity"], e["kind"]).alias("canonical")))


def _families(persons: Column) -> Column:
    """The family names of a text's persons and of their surrogates.  Of persons who share a
    family name, the first counts."""
    family = lambda name: F.substring(name, F.instr(name, " ") + 1, F.length(name))
    names = F.transform(persons, lambda e: F.struct(family(e["entity"]).alias("old"), family(e["surrogate"]).alias("new")))
    old = F.transform(names, lambda n: n["old"])
    return F.map_from_entries(F.filter(names, lambda n, i: F.array_position(old, n["old"]) == i + 1))


def _rename(plain: Column, families: Column) -> Column:
    """A stretch of text with the family names that stand alone in it replaced."""
    words = F.regexp_extract_all(plain, F.lit(_FAMILY), F.lit(0))
    return F.array_join(F.zip_with(F.split(plain, _FAMILY, -1), words, lambda between, word: F.concat(
        between, F.coalesce(F.try_element_at(families, word), word, F.lit("")))), "")


def redraws(docs: DataFrame, key: str) -> DataFrame:
    """Entities (kind, canonical) that can't have their first surrogate, each with
    the number of the ``attempt`` that gives it one of its own."""
    drawn = materialize(
        docs.select(F.explode(_entities(F.col("text"))).alias("e")).select("e.kind", "e.canonical").distinct()
        .withColumn("attempt", F.lit(0))
        .withColumn("surrogate", _surrogate(F.col("kind"), F.col("canonical"), F.col("attempt"), key)))
    real = drawn.select("kind", F.col("canonical").alias("surrogate"), F.lit(True).alias("real"))
    while True:
        order = Window.partitionBy("kind", "surrogate").orderBy("attempt", "canonical")
        tried = (drawn.join(real, ["kind", "surrogate"], "left")
                 .withColumn("taken", F.col("real").isNotNull() | (F.row_number().over(order) > 1)))
        if tried.where("taken").isEmpty():
            return drawn.where("attempt > 0").select("kind", "canonical", "attempt")
        attempt = F.col("attempt") + F.col("taken").cast("int")
        drawn = materialize(tried.select("kind", "canonical", attempt.alias("attempt"), F.when(
            F.col("taken"), _surrogate(F.col("kind"), F.col("canonical"), attempt, key))
            .otherwise(F.col("surrogate")).alias("surrogate")))


def replace_entities(docs: DataFrame, key: str, columns: tuple[str, str] = ("text", "surrogates")) -> DataFrame:
    """``docs`` with every entity in ``text`` replaced, and a new column (by default
    ``surrogates``) with the (kind, surrogate) pairs put in, in order.

    E-mail addresses, secret tokens, cloud access keys, IP addresses, card, account, phone
    and US social security numbers and names of persons (a known given name and a family
    name) are found.  Where a person's family name stands alone in the same text, it becomes
    that of the surrogate.  A null text stays null; one without entities stays as it is.  Repeated rows are kept and other
    columns pass through.  ``key`` is a secret: whoever has it can test guesses.
    """
    text, found = columns
    again = redraws(docs.select(F.col(text).alias("text")), key)
    attempts = F.lit(None).cast("map<string,int>")
    rows = docs
    if not again.isEmpty():  # rare: then the documents concerned learn of it by a join
        again = again.withColumnRenamed("attempt", "_attempt")
        own = (docs.select(F.xxhash64(text).alias("_text"), F.explode(_entities(F.col(text))).alias("e"))
               .select("_text", "e.kind", "e.canonical").distinct().join(again, ["kind", "canonical"])
               .groupBy("_text").agg(F.map_from_entries(F.collect_list(F.struct(
                   F.concat_ws("\n", "kind", "canonical"), "_attempt"))).alias("_attempts")))
        rows = docs.withColumn("_text", F.xxhash64(text)).join(own, "_text", "left")
        attempts = F.col("_attempts")

    def draw(e: Column) -> Column:
        attempt = F.coalesce(F.try_element_at(attempts, F.concat_ws("\n", e["kind"], e["canonical"])), F.lit(0))
        return F.struct(e["entity"], e["kind"],
                        _surrogate(e["kind"], e["canonical"], attempt, key).alias("surrogate"))

    put = lambda e: F.struct(e["entity"], e["kind"], _dress(e["entity"], e["kind"], e["surrogate"]).alias("surrogate"))
    rows = rows.withColumn(found, F.transform(F.transform(_entities(F.col(text)), draw), put))
    persons = F.filter(F.col(found), lambda e: e["kind"] == "person")
    rows = rows.withColumn("_families", F.when(F.size(persons) > 0, _families(persons)))
    pieces = F.zip_with(F.split(F.col(text), _ANY, -1), F.col(f"{found}.surrogate"), lambda plain, new: F.concat(
        F.when(F.col("_families").isNull(), plain).otherwise(_rename(plain, F.col("_families"))), F.coalesce(new, F.lit(""))))
    changed = F.when(F.size(found) > 0, F.array_join(pieces, "")).otherwise(F.col(text))
    shown = F.transform(F.col(found), lambda e: F.struct(e["kind"], e["surrogate"]))
    return rows.withColumns({text: changed, found: shown}).drop("_text", "_attempts", "_families")


def documents_without_personal_data(spark: SparkSession, sf_dir: str, key: str = "change this key") -> DataFrame:
    """The ``documents`` table's texts with surrogates for personal data."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return replace_entities(docs, key)
