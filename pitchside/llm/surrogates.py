"""Personal data and secrets replaced by keyed surrogates of the same type and format.

One pass of column expressions finds the entities and rewrites the text. Numbers
go through a keyed permutation of their digits, so different numbers can't meet;
names, addresses and secrets are drawn from a keyed hash. A surrogate depends only
on the key and on the entity without its punctuation and case, so an entity has
one surrogate wherever and however it is written. Before anything is rewritten,
the surrogates of all different entities are compared; while any are shared, the key
is varied and the surrogates of names and addresses get longer.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MALE = r"Mr|Herr|Monsieur|Señor|Sr|господин|г-н"
FEMALE = r"Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|госпожа|г-жа"
TITLES = rf"(?:{MALE}|{FEMALE}|Dr|Prof)\.?"
# A name's word, such as Smith or O'Neil, but not the ending of Smith's.
NAME_WORD = r"\p{Lu}(?:\p{L}++|(?=['’]))(?:['’]\p{Lu}\p{L}++)*+"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
# Each starts only where a run of its characters starts, so a long run is read once.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "secret": r"(?<![A-Za-z0-9])(?:(?=[a-fA-F]*\d)(?:[0-9a-f]{32,}+|[0-9A-F]{32,}+)|AKIA[0-9A-Z]{16}|(?:ghp_|sk-)[A-Za-z0-9]{20,}+)(?![A-Za-z0-9])",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "address": rf"(?<![\d.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d)",
    "card": r"(?<![\d-])(?:\d{16}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3})(?![\d-])",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)|(?<![\w+])\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}(?!\d)|(?<![\w.-])(?:\d{3}-\d{3}-\d{4}|\d{3}\.\d{3}\.\d{4})(?![\w-])",
    "number": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "name": rf"(?<!\p{{L}}){TITLES} {NAME_WORD}(?:[ -]{NAME_WORD})*+",
}
ANY = rf"(?<![A-Za-z0-9])(?:{'|'.join(PATTERNS.values())})"
# Every entity has a digit or one of these.
SIGNS = ["@", "AKIA", "ghp_", "sk-", *re.findall(r"[^|.]+", f"{MALE}|{FEMALE}|Dr|Prof")]

KEY_VERSIONS = 8  # each lengthens names by two syllables and e-mail addresses by four letters

# Starts of given names by script and gender.
GIVEN_NAMES = {
    ("latin", "male"): "Adam Bruno Daniel Emil Felix Hugo Ivan Jonas Leo Marco Noah Oscar Paul Robin Simon Victor".split(),
    ("latin", "female"): "Alice Bella Clara Diana Emma Flora Helena Ida Julia Laura Maria Nora Olivia Rosa Sara Vera".split(),
    ("cyrillic", "male"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Лев Максим Никита Олег Павел Роман Семён Юрий".split(),
    ("cyrillic", "female"): "Алла Белла Вера Галина Дарья Ева Жанна Зоя Ирина Клара Лидия Мария Нина Ольга Раиса Юлия".split(),
}
# Syllables of family names, and of the rest of given names.
SYLLABLES = {
    "latin": [c + v for c in "bdfgklmnprstvwzh" for v in "aeio"],
    "cyrillic": [c + v for c in "бвгдзклмнпрстфхш" for v in "аеио"],
}


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), lambda v: use(v)), F.lit(0))


def _hash(key: str, use: str, value: Column) -> Column:
    return F.sha2(F.concat(F.lit(f"{key}|{use}|"), value), 256)


def _hash_number(digest: Column, place: Column | int = 0) -> Column:
    """Twelve hexadecimal digits of a digest, from ``place``, as a number."""
    at = (F.lit(place) if isinstance(place, int) else place) + 1
    return F.conv(F.substr(digest, at, F.lit(12)), 16, 10).cast("long")


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _permute(digits: Column, key: str) -> Column:
    """A keyed permutation of the numbers of one length: four Feistel rounds over the two halves."""
    half = (F.length(digits) / 2).cast("int")
    start = F.struct(F.substr(digits, F.lit(1), half).alias("a"), F.substr(digits, half + 1).alias("b"))

    def turn(halves: Column, number: Column) -> Column:
        a, b = halves["a"], halves["b"]
        size = F.length(a)
        moved = (a.cast("long") + _hash_number(_hash(key, "digits", F.concat(number.cast("string"), b)))) % F.pow(F.lit(10), size).cast("long")
        return F.struct(b.alias("a"), F.lpad(moved.cast("string"), size, F.lit("0")).alias("b"))

    return F.aggregate(F.array(*map(F.lit, range(4))), start, turn, lambda halves: F.concat(halves["a"], halves["b"]))


def _into_format(text: Column, digits: Column) -> Column:
    """``text`` with its digits replaced, in order, by ``digits``."""

    def fill(new: Column) -> Column:
        place = lambda i: F.length(_digits(F.substr(text, F.lit(1), i + 1)))
        return F.array_join(F.transform(F.split(text, ""), lambda c, i: F.when(c.rlike(r"^\d$"), F.substr(new, place(i), F.lit(1))).otherwise(c)), "")

    return _let(digits, fill)


def _check_digit(payload: Column) -> Column:
    """The digit that makes a card number valid."""

    def add(total: Column, i: Column) -> Column:
        d = F.substr(payload, F.length(payload) - i + 1, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)

    return F.aggregate(F.sequence(F.lit(1), F.length(payload)), F.lit(0), add, lambda total: (10 - total % 10) % 10)


def _card(text: Column, key: str) -> Column:
    """Keeps the first digit, and the number's validity."""
    payload = lambda digits: F.substr(digits, F.lit(1), F.length(digits) - 1)

    def renumber(digits: Column) -> Column:
        off = F.substr(digits, F.length(digits)).cast("int") - _check_digit(payload(digits))
        new = F.concat(F.substr(digits, F.lit(1), F.lit(1)), _let(F.substr(payload(digits), F.lit(2)), lambda d: _permute(d, key)))
        return _let(new, lambda n: F.concat(n, ((_check_digit(n) + off + 10) % 10).cast("string")))

    return _into_format(text, _let(_digits(text), renumber))


def _phone(text: Column, key: str) -> Column:
    """Keeps what stands before the last ten digits, such as a country code."""

    def renumber(digits: Column) -> Column:
        kept = F.greatest(F.length(digits) - 10, F.lit(0))
        return F.concat(F.substr(digits, F.lit(1), kept), _let(F.substr(digits, kept + 1), lambda last: _permute(last, key)))

    return _into_format(text, _let(_digits(text), renumber))


def _address(text: Column, key: str) -> Column:
    parts = F.transform(F.split(text, r"\."), lambda p: p.cast("int"))
    start = F.struct((parts[0] * 256 + parts[1]).alias("a"), (parts[2] * 256 + parts[3]).alias("b"))

    def turn(halves: Column, number: Column) -> Column:
        mask = _hash_number(_hash(key, "address", F.concat_ws("|", number, halves["b"]))) % 65536
        return F.struct(halves["b"].alias("a"), halves["a"].bitwiseXOR(mask.cast("int")).alias("b"))

    def written(h: Column) -> Column:
        return F.concat_ws(".", *(F.floor(x) for half in (h["a"], h["b"]) for x in (half / 256, half % 256)))

    return F.aggregate(F.array(*map(F.lit, range(4))), start, turn, written)


def _letters(text: Column, digest: Column) -> Column:
    """``text`` with letters and digits replaced by keyed ones of their kind."""

    def letter(c: Column, i: Column, keyed: Column) -> Column:
        n = F.conv(F.substr(keyed, (i * 2) % 62 + 1, F.lit(3)), 16, 10).cast("int") + i
        small = F.substr(F.lit("abcdefghijklmnopqrstuvwxyz"), n % 26 + 1, F.lit(1))
        return F.when(c.rlike("^[0-9]$"), (n % 10).cast("string")).when(c.rlike(r"^\p{Lu}$"), F.upper(small)).when(c.rlike(r"^\p{L}$"), small).otherwise(c)

    return _let(digest, lambda keyed: F.array_join(F.transform(F.split(text, ""), lambda c, i: letter(c, i, keyed)), ""))


def _email(text: Column, key: str, longer: int) -> Column:
    """Ten letters or more before the sign; the domain keeps its form and last part, and is the same for all its addresses."""
    local, domain = F.substring_index(text, "@", 1), F.substring_index(text, "@", -1)
    host = F.regexp_replace(domain, r"\.[^.]+$", "")
    padded = F.concat(local, F.substr(F.lit("a" * (10 + 4 * longer)), F.lit(1), F.greatest(10 + 4 * longer - F.length(local), F.lit(0))))
    own, shared = _hash(key, "email", F.lower(text)), _hash(key, "domain", F.lower(domain))
    return F.concat(_letters(F.lower(padded), own), F.lit("@"), _letters(F.lower(host), shared), F.lit("."), F.substring_index(domain, ".", -1))


def _secret(text: Column, key: str) -> Column:
    """Of hexadecimal strings the same length and case; others keep their prefix."""
    digest = _hash(key, "secret", text)
    blocks = _let(digest, lambda d: F.transform(F.sequence(F.lit(0), F.floor(F.length(text) / 64)), lambda i: F.sha2(F.concat(d, i.cast("string")), 256)))
    plain = F.substr(F.array_join(blocks, ""), F.lit(1), F.length(text))
    prefix = F.regexp_extract(text, "^(AKIA|ghp_|sk-)", 1)
    marked = F.concat(prefix, _letters(F.substr(text, F.length(prefix) + 1), digest))
    return F.when(F.length(prefix) > 0, marked).when(text.rlike("[A-F]"), F.upper(plain)).otherwise(plain)


def _name(text: Column, key: str, longer: int) -> Column:
    """Title, number of names and hyphens stay. The given name follows the title's gender, both follow the script."""
    title = F.regexp_extract(text, rf"^({TITLES}) ", 1)
    whole = F.substr(text, F.length(title) + 2)
    names, signs = F.split(whole, "[ -]"), F.regexp_extract_all(whole, F.lit("[ -]"), F.lit(0))
    female = title.rlike(rf"^(?:{FEMALE})\.?$")

    def syllables(script: str, digest: Column, places: range) -> Column:
        return F.concat(*(F.element_at(F.array(*map(F.lit, SYLLABLES[script])), (_hash_number(digest, 2 * k) % 64 + 1).cast("int")) for k in places))

    def given(name: Column) -> Column:
        digest = _hash(key, "given", F.lower(name))
        pick = lambda script, gender: F.element_at(F.array(*map(F.lit, GIVEN_NAMES[script, gender])), (_hash_number(digest) % 16 + 1).cast("int"))
        by_gender = lambda script: F.concat(F.when(female, pick(script, "female")).otherwise(pick(script, "male")), syllables(script, digest, range(1, 6 + 2 * longer)))
        return F.when(name.rlike(r"\p{IsCyrillic}"), by_gender("cyrillic")).otherwise(by_gender("latin"))

    def family(name: Column) -> Column:
        digest = _hash(key, "family", F.lower(name))
        built = lambda script: F.initcap(syllables(script, digest, range(6 + 2 * longer)))
        return F.when(name.rlike(r"\p{IsCyrillic}"), built("cyrillic")).otherwise(built("latin"))

    new = F.transform(names, lambda n, i: F.when((i == 0) & (F.size(names) > 1), given(n)).otherwise(family(n)))
    return F.concat(title, F.lit(" "), F.array_join(F.transform(new, lambda n, i: F.concat(n, F.coalesce(F.get(signs, i), F.lit("")))), ""))


def _kind(text: Column) -> Column:
    """Which pattern an entity was found by."""
    kind = F.when(text.contains("@"), "email").when(text.rlike(f"^(?:{TITLES}) "), "name")
    for name in ("secret", "iban", "address", "card", "number"):
        kind = kind.when(text.rlike(f"^(?:{PATTERNS[name]})$"), name)
    return kind.otherwise("phone")


def surrogate(text: Column, key: str, longer: int = 0) -> Column:
    """The replacement of one entity; ``longer`` lengthens names and e-mail addresses."""

    def by_kind(kind: Column) -> Column:
        return (
            F.when(kind == "email", _email(text, key, longer))
            .when(kind == "secret", _secret(text, key))
            .when(kind == "iban", F.concat(F.substr(text, F.lit(1), F.lit(2)), _letters(F.substr(text, F.lit(3)), _hash(key, "iban", F.replace(text, F.lit(" "))))))
            .when(kind == "address", _address(text, key))
            .when(kind == "card", _card(text, key))
            .when(kind == "number", _into_format(text, _let(_digits(text), lambda d: _permute(d, key))))
            .when(kind == "name", _name(text, key, longer))
            .otherwise(_phone(text, key))
        )

    return _let(_kind(text), by_kind)


def _same_entity(text: Column) -> Column:
    """Equal for all spellings of one entity: without case and punctuation; names without their title."""
    plain = F.lower(F.regexp_replace(text, r"[ ().-]|^\+", ""))
    name = F.lower(F.translate(F.regexp_replace(text, f"^{TITLES} ", ""), "-", " "))
    return F.when(text.rlike(f"^(?:{TITLES}) "), name).when(text.contains("@"), F.lower(text)).when(text.contains("."), text).otherwise(plain)


def _entities(text: Column) -> Column:
    """The entities in a text, in order. Texts without their signs, which are most, skip the search."""
    possible = text.rlike("[0-9]")
    for sign in SIGNS:
        possible = possible | text.contains(sign)
    return F.when(possible, F.regexp_extract_all(text, F.lit(ANY), F.lit(0)))


def entity_surrogates(documents: DataFrame, key: str, longer: int = 0) -> DataFrame:
    """The texts' different entities and their surrogates, both without case and punctuation."""
    found = documents.select(F.explode(F.array_distinct(_entities(F.col("text")))).alias("entity")).distinct()
    return found.select(_same_entity(F.col("entity")).alias("entity"), _let(surrogate(F.col("entity"), key, longer), _same_entity).alias("new"))


def shares_surrogates(documents: DataFrame, key: str, longer: int = 0) -> bool:
    """Whether two different entities of the texts would get one surrogate under ``key``."""
    shared = entity_surrogates(documents, key, longer).groupBy("new").agg((F.min("entity") != F.max("entity")).alias("shared"))
    return bool(shared.agg(F.max("shared")).first()[0])


def _mentions(found: Column, text: Column, key: str, longer: int) -> Column:
    """The names after titles in ``found``, whole and word by word, as they can stand in the text without a title.

    Words of longer names come before names of one word, so that a person's given name stays the same
    where it stands alone. A word of a longer name that the text also has in small letters is an ordinary
    word, so it is no mention.
    """

    def parts(name: Column) -> Column:
        plain = lambda n: F.regexp_replace(n, f"^{TITLES} ", "")
        whole = F.struct(plain(name).alias("old"), plain(surrogate(name, key, longer)).alias("new"))
        words = lambda pair: F.zip_with(F.split(pair["old"], "[ -]"), F.split(pair["new"], "[ -]"), lambda old, new: F.struct(old.alias("old"), new.alias("new")))
        return _let(whole, lambda pair: F.struct(pair.alias("whole"), words(pair).alias("words")))

    def listed(names: Column) -> Column:
        several, single = (F.filter(names, lambda n: (F.size(n["words"]) > 1) == many) for many in (True, False))
        ordinary = lambda word: F.rlike(text, F.concat(F.lit(r"(?<!\p{L})"), F.lower(word), F.lit(r"(?!\p{L})")))
        return F.concat(several["whole"], F.filter(F.flatten(several["words"]), lambda w: ~ordinary(w["old"])), single["whole"])

    titled = F.filter(found, lambda entity: entity.rlike(f"^{TITLES} "))
    return F.when(F.size(titled) > 0, _let(F.transform(titled, parts), listed))


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """``row`` (a struct of the input's columns, whatever their names), the rewritten ``text`` and ``n_entities``.

    Found are e-mail and IP addresses, card, phone, bank account and social
    security numbers, hexadecimal secrets and access keys, names after a title,
    and the same names where the text has them without one. Other text stays as it is, null texts stay null. The same ``key``
    gives the same surrogates in every run over the same documents. Texts and entities may be of any
    length; an empty table gives no rows.
    """
    longer = next((v for v in range(KEY_VERSIONS - 1) if not shares_surrogates(documents, f"{key}/{v}", v)), KEY_VERSIONS - 1)
    key = f"{key}/{longer}"
    text = F.col("row.text")
    found = documents.select(F.struct("*").alias("row")).withColumn("found", _entities(text))
    found = found.withColumn("mentions", _mentions(F.col("found"), text, key, longer))
    names = F.array_join(F.transform("mentions", lambda m: m["old"]), "|")
    found = found.withColumn("pattern", F.when(F.col("mentions").isNotNull(), F.concat(F.lit(rf"{ANY}|(?<!\p{{L}})(?:"), names, F.lit(r")(?!\p{L})"))))
    found = found.withColumn("found", F.when(F.col("pattern").isNotNull(), F.regexp_extract_all(text, F.col("pattern"), F.lit(0))).otherwise(F.col("found")))
    between = F.split(text, F.coalesce("pattern", F.lit(ANY)), -1)
    known = lambda entity: F.get(F.filter("mentions", lambda m: m["old"] == entity), F.lit(0))["new"]
    alone = rf"^({TITLES} )({NAME_WORD})$"
    titled = lambda entity: F.when(entity.rlike(alone), F.concat(F.regexp_extract(entity, alone, 1), known(F.regexp_extract(entity, alone, 2))))
    new = F.transform("found", lambda entity, i: F.concat(F.coalesce(known(entity), titled(entity), surrogate(entity, key, longer)), F.get(F.col("between"), i + 1)))
    found = found.withColumn("between", F.when(F.size("found") > 0, between))
    rewritten = F.when(F.size("found") > 0, F.concat(F.get("between", F.lit(0)), F.array_join(new, ""))).otherwise(text)
    return found.select("row", rewritten.alias("text"), F.when(F.col("found").isNull(), 0).otherwise(F.size("found")).cast("long").alias("n_entities"))


def without_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with ``text`` rewritten (see ``replace_personal_data``)."""
    replaced = replace_personal_data(documents, key)
    return replaced.select(*(F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in documents.columns))
