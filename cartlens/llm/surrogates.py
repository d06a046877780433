"""Personal data and secrets replaced by surrogates, with SQL functions only.

Each e-mail address, phone or card number, network address, secret and name of a
person becomes another of the same kind and format. Surrogates follow from a
secret key and the entity itself, so an entity has the same one everywhere.

People are found by a title ("Mr. John Smith") or by a common given name before
another name ("Anna Berg"). Every given and family name has a surrogate of its
own, and once a document has named a person, these names are replaced wherever
it writes them, so "Smith" stays the Smith of "Mr. John Smith". Initials and
words such as "von" stay.

Where two entities would share a surrogate, or a surrogate is an entity that
really occurs, another one is drawn until all are distinct. From the third draw
on surrogates grow longer, so there is always a free one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm.graph import saved

MALE_TITLES = ("Mr", "Herr", "Herrn", "Monsieur", "Señor", "г-н")
FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "г-жа")
#: Common given names that show a person without a title.
MALE_NAMES = ("Alexander", "Andreas", "Antonio", "Carlos", "Charles", "Daniel", "David", "François", "George", "Hans",
              "James", "Jean", "John", "José", "Juan", "Klaus", "Louis", "Luis", "Michael", "Paul", "Peter", "Pierre",
              "Robert", "Thomas", "William", "Александр", "Алексей", "Дмитрий", "Иван", "Сергей")
FEMALE_NAMES = ("Ana", "Anna", "Barbara", "Carmen", "Catherine", "Claudia", "Elizabeth", "Emma", "Hannah", "Isabel",
                "Jane", "Jennifer", "Julia", "Laura", "Linda", "Lucía", "Maria", "María", "Marie", "Mary", "Monika",
                "Sabine", "Sarah", "Sophie", "Susan", "Анна", "Екатерина", "Елена", "Мария", "Ольга")
GIVEN_NAMES = {
    ("male", "latin"): ("Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Hugo", "Jonas", "Karim", "Leo"),
    ("female", "latin"): ("Anna", "Berta", "Clara", "Diana", "Emma", "Flora", "Hanna", "Julia", "Karla", "Lea"),
    ("male", "cyrillic"): ("Антон", "Борис", "Виктор", "Денис", "Иван", "Олег", "Павел", "Роман"),
    ("female", "cyrillic"): ("Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Нина", "Ольга"),
}
SYLLABLES = {
    "latin": ("ba", "de", "fi", "go", "ha", "ke", "li", "mo", "na", "pe", "ri", "so", "ta", "ve", "wi", "zo"),
    "cyrillic": ("ба", "ве", "ги", "до", "жа", "зе", "ки", "ло", "ма", "не", "пи", "ро", "са", "те", "фи", "хо"),
}

#: Signs between digits, then numbers of 8 to 15 digits: with a country code, with a leading zero (but no
#: date), and of nine or ten digits without either.
_GAP = r"[ ()./-]{0,2}"
_NUMBERS = "|".join((
    rf"(?:\+|00)[1-9](?:{_GAP}\d){{6,13}}\d",
    rf"\(?(?!\d\d[./-]\d\d[./-]\d{{4}}(?!\d))0[1-9](?:{_GAP}\d){{5,12}}\d",
    r"[6-9]\d\d(?:(?:[ -]?\d{3}){2}|(?:[ -]\d\d){3})",
    r"[2-9]\d{9}",
))

#: Kinds in the order in which they are tried; each pattern is a Java regular expression.
PATTERNS = {
    # Lengths are those that mail allows. The look behind and the possessive signs let each word be read only once.
    "email": r"(?<![\p{L}\p{M}\p{N}_.+-])[\p{L}\p{M}\p{N}_.+-]{1,64}+@[\p{L}\p{M}\p{N}_-]{1,63}+(?:\.[\p{L}\p{M}\p{N}_-]{1,63}+){1,126}+",
    "address": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)",
    "card": r"(?<![\w-])\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}(?![\w-])",
    "phone": r"(?<!\w)(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{3}[ .-])\d{3,4}[ .-]\d{4}(?!\w)"
             rf"|(?<![\w-])(?<!\d[.,])(?:{_NUMBERS})(?!\w)",
    "hex": r"(?<!\w)(?=[a-f]*\d)(?=\d*[a-f])[0-9a-f]{16,}(?!\w)",
    "secret": r"(?<!\w)AKIA[0-9A-Z]{16}(?!\w)",
}
_ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())

#: One given or family name, and what may stand between two names of a person.
_NAME = r"(?:\p{Lu}['’])?\p{Lu}[\p{L}\p{M}]++"
_LINK = r"[ -](?:(?:\p{Lu}\.|von|van|der|den|de|del|la|le|du|di) ){0,3}"
_PERSON = (
    # The look ahead spares most letters the long lists of titles and names.
    rf"(?=[\p{{Lu}}г])(?<![\p{{L}}\p{{M}}])(?:(?:{'|'.join(MALE_TITLES + FEMALE_TITLES)})\.?{_LINK}{_NAME}(?:{_LINK}{_NAME}){{0,3}}"
    rf"|(?:{'|'.join(MALE_NAMES + FEMALE_NAMES)})(?:{_LINK}{_NAME}){{1,3}})")
_TITLE = rf"^(?:{'|'.join(MALE_TITLES + FEMALE_TITLES)})\.? "
PERSON_KINDS = ("male", "female", "family")


def _people(text: Column) -> Column:
    """The names of the people in a text: given names of men, given names of women, family names."""
    def named(person: Column) -> Column:
        names = F.regexp_extract_all(F.regexp_replace(person, _TITLE, ""), F.lit(_NAME), F.lit(0))
        alone = (F.size(names) == 1) & ~F.element_at(names, 1).isin(*MALE_NAMES, *FEMALE_NAMES)
        given = F.when(F.size(names) == 1, F.when(alone, F.slice(names, 1, 0)).otherwise(names)).otherwise(
            F.slice(names, F.lit(1), F.size(names) - 1))
        first = F.rtrim(F.substring_index(F.substring_index(person, " ", 1), "-", 2), F.lit("."))
        man = first.isin(*MALE_TITLES) | F.substring_index(first, "-", 1).isin(*MALE_NAMES)
        return F.struct(man.alias("man"), given.alias("given"), F.array_except(names, given).alias("family"))

    people = F.transform(F.regexp_extract_all(text, F.lit(_PERSON), F.lit(0)), named)
    given = lambda chosen: F.array_distinct(F.flatten(F.transform(F.filter(people, chosen), lambda p: p["given"])))
    return F.struct(
        given(lambda p: p["man"]).alias("male"), given(lambda p: ~p["man"]).alias("female"),
        F.array_distinct(F.flatten(F.transform(people, lambda p: p["family"]))).alias("family"))


def _pattern(people: Column) -> Column:
    """The pattern of all entities of a text that names these people."""
    names = F.array_union(F.array_union(people["male"], people["female"]), people["family"])
    mention = F.concat(F.lit(r"|(?<![\p{L}\p{M}])(?=\p{Lu})(?:"), F.array_join(names, "|"), F.lit(r")(?![\p{L}\p{M}])"))
    return F.concat(F.lit(_ANY), F.when(F.size(names) > 0, mention).otherwise(""))


def _kind(entity: Column, people: Column) -> Column:
    found = F.when(F.lit(False), "")
    for kind, pattern in PATTERNS.items():
        found = found.when(entity.rlike(f"^(?:{pattern})$"), kind)
    for kind in PERSON_KINDS:
        found = found.when(F.array_contains(people[kind], entity), kind)
    return found


def _with_entities(documents: DataFrame, text: Column) -> DataFrame:
    """``documents`` plus ``_pattern`` and ``_found``, the entities of each text in order with their kinds."""
    people = documents.withColumn("_people", _people(text)).withColumn("_pattern", _pattern(F.col("_people")))
    return people.withColumn("_found", F.transform(
        F.regexp_extract_all(text, F.col("_pattern"), F.lit(0)),
        lambda e: F.struct(e.alias("entity"), _kind(e, F.col("_people")).alias("kind")))).drop("_people")


def _canonical(entity: Column, kind: Column) -> Column:
    """What makes two spellings the same entity: the digits of numbers, else the text in lower case."""
    return F.when(kind.isin("phone", "card"), F.regexp_replace(entity, r"\D", "")).when(
        kind == "secret", entity).otherwise(F.lower(entity))


def _pick(values: tuple[str, ...], seed: Column, number: Column | int) -> Column:
    place = F.pmod(F.xxhash64(seed, F.lit(number) if isinstance(number, int) else number), F.lit(len(values)))
    return F.element_at(F.array(*map(F.lit, values)), place.cast("int") + 1)


def _reshaped(entity: Column, seed: Column, kind: Column) -> Column:
    """Letters for letters and digits for digits; signs, the country code and a card's first digit stay.

    So do the zeros and the first other digit of a phone number that begins
    with zero or a country code, and the first of nine digits.

    Characters are numbered from the end without signs, so two spellings of
    one number get the same digits.
    """
    def swap(char: Column, place: Column) -> Column:
        after = F.length(F.regexp_replace(F.substring(entity, place + 1, F.length(entity)), r"[^\p{L}\p{N}]", ""))
        draw = lambda count: F.pmod(F.xxhash64(seed, after), F.lit(count)).cast("int")
        letter = F.substring(F.lit("abcdefghijklmnopqrstuvwxyz"), draw(26) + 1, F.lit(1))
        fixed = (
            ((kind == "card") & (after == 15)) | ((kind == "phone") & (after >= 10))
            | ((kind == "phone") & (after >= 6) & F.substring(entity, F.lit(1), place).rlike(r"^(?:\(?0+|\+)[1-9]?$"))
            | ((kind == "phone") & (after == 8) & (place == 1))
            | ((kind == "secret") & (after >= 16))
            | ((kind == "email") & (place > F.length(entity) - F.length(F.substring_index(entity, ".", -1)))))
        return (
            F.when(fixed, char)
            .when(char.between("0", "9"), F.when((kind == "phone") & after.isin(6, 9), draw(8) + 2).otherwise(draw(10)).cast("string"))
            .when(char.between("a", "z"), letter).when(char.between("A", "Z"), F.upper(letter))
            .when(char.rlike(r"\p{L}"), letter).otherwise(char))
    chars = F.filter(F.split(entity, ""), lambda c: c != "")
    return F.array_join(F.transform(chars, lambda c, i: swap(c, i + 1)), "")


def _name(entity: Column, kind: Column, seed: Column, longer: Column) -> Column:
    """A name of the same gender and script; ``longer`` syllables are added."""
    def written(script: str) -> Column:
        syllables = lambda last: F.array_join(F.transform(
            F.sequence(F.lit(2), last), lambda i: _pick(SYLLABLES[script], seed, i)), "")
        given = F.when(kind == "male", _pick(GIVEN_NAMES["male", script], seed, 1)).otherwise(
            _pick(GIVEN_NAMES["female", script], seed, 1))
        # More syllables come first, as the end of a given name shows its gender.
        given = F.when(longer > 0, F.concat(syllables(longer + 1), given)).otherwise(given)
        return F.initcap(F.when(kind == "family", syllables(longer + 5)).otherwise(given))
    name = F.when(entity.rlike(r"\p{IsCyrillic}$"), written("cyrillic")).otherwise(written("latin"))
    return F.when(entity == F.upper(entity), F.upper(name)).otherwise(name)


def surrogate(entity: Column, kind: Column, key: str, attempt: Column) -> Column:
    """The surrogate of an entity as it is written; ``attempt`` counts draws that were taken."""
    seed = F.sha2(F.concat_ws("|", F.lit(key), kind, _canonical(entity, kind), attempt.cast("string")), 256)
    octet = lambda i: F.pmod(F.xxhash64(seed, F.lit(i)), F.lit(254)) + 1
    longer = F.greatest(attempt - 1, F.lit(0)).cast("int")
    more = F.substring(seed, F.lit(1), longer)
    in_letters, in_digits = (F.translate(more, *signs) for signs in (("0123456789", "ghijklmnop"), ("abcdef", "012345")))
    reshaped = _reshaped(entity, seed, kind)
    return (
        F.when(kind == "address", F.concat_ws(".", *[octet(i).cast("string") for i in range(4)]))
        .when(kind.isin(*PERSON_KINDS), _name(entity, kind, seed, longer))
        .when(kind == "hex", F.substring(F.repeat(seed, F.ceil(F.length(entity) / 64).cast("int")), F.lit(1), F.length(entity)))
        .when(kind == "email", F.concat(in_letters, reshaped))
        .otherwise(F.concat(reshaped, in_digits)))


def _redrawn(entities: DataFrame, key: str) -> DataFrame:
    """``kind, canonical, attempt`` of the entities whose first surrogate was taken."""
    named = lambda rows: rows.withColumn(
        "other", _canonical(surrogate(F.col("entity"), F.col("kind"), key, F.col("attempt")), F.col("kind")))
    current = saved(named(entities.withColumn("attempt", F.lit(0))))
    this = F.struct("canonical", "kind")
    while True:
        shared = current.groupBy("other").agg(F.min(this).alias("owner"), F.count("*").alias("n")).where("n > 1")
        late = current.join(shared, "other").where(this != F.col("owner")).select("kind", "canonical")
        real = current.join(entities.select(F.col("canonical").alias("other")), "other", "left_semi").select("kind", "canonical")
        again = saved(late.union(real).distinct().withColumn("again", F.lit(1)))
        if again.isEmpty():
            return current.where("attempt > 0").select("kind", "canonical", "attempt")
        current = saved(named(current.drop("other").join(again, ["kind", "canonical"], "left").withColumn(
            "attempt", F.col("attempt") + F.coalesce("again", F.lit(0))).drop("again")))


def _mentions(found: Column, between: Column) -> Column:
    """How many entities were found, where the names of one person in a row count once."""
    person = lambda e: F.coalesce(e["kind"].isin(*PERSON_KINDS), F.lit(False))
    return F.size(F.filter(found, lambda e, i: ~(
        person(e) & person(F.get(found, i - 1)) & F.get(between, i).rlike(f"^{_LINK}$"))))


def replace_personal_data(documents: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """``documents`` with surrogates in the text, plus ``n_replaced``.

    Everything outside the entities stays as it is. Null texts stay null and
    have nothing to replace; repeated rows all stay and get the same surrogates.
    The same key gives the same surrogates again for the same documents. Where
    nouns have capitals, one straight behind a name is taken for a part of it.
    """
    text = F.col(text_column).cast("string")
    rows = _with_entities(documents, text)
    each = [F.col("e.entity").alias("entity"), F.col("e.kind").alias("kind")]
    canonical = _canonical(F.col("entity"), F.col("kind")).alias("canonical")
    entities = saved(
        rows.select(F.explode("_found").alias("e")).select(*each)
        .groupBy("kind", canonical).agg(F.min("entity").alias("entity")))
    redrawn = _redrawn(entities, key)
    if redrawn.isEmpty():
        attempts = lambda entity: F.lit(0)
    else:
        version = F.xxhash64(text)
        touched = (
            rows.select(version.alias("_version"), F.explode("_found").alias("e")).select("_version", *each).distinct()
            .withColumn("canonical", canonical).join(redrawn, ["kind", "canonical"])
            .groupBy("_version").agg(F.map_from_entries(F.collect_list(F.struct("entity", "attempt"))).alias("_attempts")))
        rows = rows.withColumn("_version", version).join(touched, "_version", "left")
        attempts = lambda entity: F.coalesce(F.element_at("_attempts", entity), F.lit(0))
    rows = rows.withColumn("_between", F.split(text, F.col("_pattern"), -1))
    new = F.concat(F.transform("_found", lambda e: surrogate(e["entity"], e["kind"], key, attempts(e["entity"]))), F.array(F.lit("")))
    replaced = F.array_join(F.zip_with("_between", new, lambda a, b: F.concat(a, b)), "")
    return (
        rows.withColumn("n_replaced", F.greatest(_mentions(F.col("_found"), F.col("_between")), F.lit(0)).cast("long"))
        .withColumn(text_column, F.when(F.size("_found") > 0, replaced).otherwise(text))
        .drop("_pattern", "_found", "_between", "_version", "_attempts"))
