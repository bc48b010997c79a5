"""Pseudonyms for personal data that keep its format.

Card, phone and social security numbers, dates, network addresses and the
names in e-mail addresses are found by pattern and checked.  A keyed Feistel
network then permutes each value within its own format: a card number becomes
another valid card number, a date another date.  Equal values get equal
pseudonyms, so documents stay linked, and who lacks the key can't go back.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 10
EMAIL = r"(?<![\w.%+-])[A-Za-z0-9._%+-]++@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
DATE = r"(?<![\d./-])(?:\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}|\d\d?\.\d\d?\.\d{4})(?![/-]?\d)"
SOCIAL = r"(?<![\d-])\d{3}-\d\d-\d{4}(?!-?\d)"
PHONE = (r"(?:(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{3}\)|\d{3})|(?<!\w)\(\d{3}\)|(?<![\d.-])\d{3}(?=[.-]\d{3}[.-]))"
         r"[ .-]?\d{3}[ .-]?\d{4}(?!\d)")
CARD = r"(?<!\d)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)"
VALUE = "|".join((EMAIL, ADDRESS, DATE, SOCIAL, PHONE, CARD))
FIRST_DAY = "1900-01-01"
# days from 1900 to 2099, as the product of two sizes
DAYS = (17, 4297)
# How many days after the 12th lie before each month of a common year; there are 221 of them.
LATE_DAYS = (0, 19, 35, 54, 72, 91, 109, 128, 147, 165, 184, 202)


def _part(value: Column, size: Column, shown: Column) -> Column:
    """A part of a value: ``value`` out of ``size`` possible ones; ``shown`` is the text of a part that never changes."""
    return F.struct(value.cast("long").alias("value"), size.cast("long").alias("size"), shown.alias("shown"))


def _permute(parts: Column, kind: str, key: str) -> Column:
    """Parts after a Feistel network: in turn, each half is shifted by keyed hashes of the other one."""

    def step(state: Column, number: Column) -> Column:
        half = F.floor(F.size(state) / 2).cast("int")

        def shift(part: Column, at: Column) -> Column:
            in_first = at < half
            other = F.when(in_first, F.slice(state, half + 1, F.size(state))).otherwise(F.slice(state, F.lit(1), half))
            values = F.array_join(F.transform(other, lambda p: p["value"].cast("string")), ",")
            digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), number, at, values), 256)
            moved = F.pmod(part["value"] + F.conv(F.substring(digest, 1, 12), 16, 10).cast("long"), part["size"])
            return _part(F.when(in_first == (number % 2 == 0), moved).otherwise(part["value"]), part["size"], part["shown"])

        return F.transform(state, shift)

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), parts, step)


def _characters(text: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.substring(text, i, F.lit(1)))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _fill(template: Column, digits: Column) -> Column:
    """``template`` with its digits replaced by ``digits``, in order."""

    def place(i: Column) -> Column:
        character = F.substring(template, i, F.lit(1))
        before = F.length(_digits(F.substring(template, F.lit(1), i)))
        return F.when(character.between("0", "9"), F.substring(digits, before, F.lit(1))).otherwise(character)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(template)), place), "")


def _joined(parts: Column) -> Column:
    return F.array_join(F.transform(parts, lambda p: F.coalesce(p["shown"], p["value"].cast("string"))), "")


def _luhn_sum(digits: Column, first_doubled: int) -> Column:
    """The check sum of card digits, counted from the right; every other one is doubled from ``first_doubled`` on."""

    def value(digit: Column, at: Column) -> Column:
        number = digit.cast("int")
        doubled = number * 2 - F.when(number > 4, 9).otherwise(0)
        return F.when(at % 2 == first_doubled, doubled).otherwise(number)

    return F.aggregate(F.transform(_characters(F.reverse(digits)), value), F.lit(0), lambda total, n: total + n)


def _card(found: Column, key: str) -> Column:
    digits = _digits(found)
    body = F.substring(digits, F.lit(1), F.length(digits) - 1)
    parts = F.transform(_characters(body), lambda d: _part(d, F.lit(10), F.lit(None).cast("string")))
    # bound by a one-element array, as the new digits are needed twice
    renewed = F.transform(F.array(_joined(_permute(parts, "card", key))),
                          lambda d: F.concat(d, F.pmod(-_luhn_sum(d, 0), F.lit(10)).cast("string")))
    return F.when(_luhn_sum(digits, 1) % 10 == 0, _fill(found, renewed[0])).otherwise(found)


def _phone(found: Column, key: str) -> Column:
    digits = _digits(found)
    country = F.substring(digits, F.lit(1), F.length(digits) - 10)

    def part(digit: Column, at: Column) -> Column:
        # area and exchange codes begin with 2 to 9; one that doesn't keeps its first digit
        leads = at.isin(0, 3)
        return _part(F.when(leads, digit.cast("int") - 2).otherwise(digit.cast("int")),
                     F.when(leads, 8).otherwise(10), F.when(leads & (digit < "2"), digit))

    renewed = _permute(F.transform(_characters(F.right(digits, F.lit(10))), part), "phone", key)
    text = F.array_join(F.transform(renewed, lambda p: F.coalesce(
        p["shown"], (p["value"] + F.when(p["size"] == 8, 2).otherwise(0)).cast("string"))), "")
    return _fill(found, F.concat(country, text))


def _numbers(values: list[Column], sizes: list[int], kind: str, key: str) -> Column:
    none = F.lit(None).cast("string")
    return _permute(F.array(*[_part(v, F.lit(s), none) for v, s in zip(values, sizes, strict=True)]), kind, key)


def _address(found: Column, key: str) -> Column:
    parts = F.split(found, r"\.")
    octets = _numbers([parts[i].cast("int") for i in range(4)], [256] * 4, "address", key)
    valid = F.forall(parts, lambda p: p.cast("int") < 256)
    return F.when(valid, F.array_join(F.transform(octets, lambda p: p["value"].cast("string")), ".")).otherwise(found)


def _social(found: Column, key: str) -> Column:
    area, group, serial = (F.split(found, "-")[i].cast("int") for i in range(3))
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    renewed = _numbers([area - F.when(area > 666, 2).otherwise(1), group - 1, serial - 1], [898, 99, 9999], "social", key)
    text = F.transform(F.array(renewed), lambda p: F.format_string(
        "%03d-%02d-%04d", p[0]["value"] + F.when(p[0]["value"] >= 665, 2).otherwise(1), p[1]["value"] + 1, p[2]["value"] + 1))
    return F.when(valid, text[0]).otherwise(found)


def _any_day(day: Column, key: str) -> Column:
    """Another day from 1900 to 2099."""
    number = F.datediff(day, F.lit(FIRST_DAY).cast("date"))
    renewed = _numbers([F.floor(number / DAYS[1]), number % DAYS[1]], list(DAYS), "date", key)
    return F.transform(F.array(renewed), lambda p: F.date_add(
        F.lit(FIRST_DAY).cast("date"), (p[0]["value"] * DAYS[1] + p[1]["value"]).cast("int")))[0]


def _late_day(day: Column, key: str) -> Column:
    """Another day after the 12th of its month, from 1900 to 2099; a leap day becomes another leap day."""
    leap = _numbers([F.floor((F.year(day) - 1904) / 28), F.floor((F.year(day) - 1904) / 4) % 7], [7, 7], "leap day", key)
    leap_day = F.transform(F.array(leap), lambda p: F.make_date(
        (1904 + 28 * p[0]["value"] + 4 * p[1]["value"]).cast("int"), F.lit(2), F.lit(29)))[0]
    before = F.array(*map(F.lit, LATE_DAYS))
    renewed = _numbers([F.year(day) - 1900, before[F.month(day) - 1] + F.day(day) - 13], [200, 221], "late day", key)

    def build(p: Column) -> Column:
        month = F.size(F.filter(before, lambda n: n <= p[1]["value"]))
        return F.make_date((1900 + p[0]["value"]).cast("int"), month, (p[1]["value"] - before[month - 1] + 13).cast("int"))

    return F.when((F.month(day) == 2) & (F.day(day) == 29), leap_day).otherwise(F.transform(F.array(renewed), build)[0])


def _date(found: Column, key: str) -> Column:
    """Another date in the first format that reads this one as a day from 1900 to 2099.

    A date with slashes is read month first where that is possible.  One that
    can only be read day first becomes another such date, so that no two
    dates share a pseudonym.
    """
    out = found
    for shape, style in (("^\\d+\\.", "d.M.yyyy"), ("/", "d/M/yyyy"), ("/", "M/d/yyyy"), ("^\\d{4}-", "yyyy-MM-dd")):
        day = F.try_to_timestamp(found, F.lit(style)).cast("date")
        moved = (_late_day if style == "d/M/yyyy" else _any_day)(day, key)
        wide = found.rlike(r"^\d\d[./]\d\d[./]")  # days and months of two digits stay so
        text = F.when(wide, F.date_format(moved, style.replace("d", "dd").replace("M", "MM") if "-" not in style else style)
                      ).otherwise(F.date_format(moved, style))
        out = F.when(found.rlike(shape) & F.year(day).between(1900, 2099), text).otherwise(out)
    return out


def _email(found: Column, key: str) -> Column:
    def part(character: Column) -> Column:
        digit, lower = character.between("0", "9"), F.lower(character)
        letter = lower.between("a", "z")
        return _part(F.when(digit, F.ascii(character) - 48).when(letter, F.ascii(lower) - 97).otherwise(0),
                     F.when(digit, 10).when(letter, 26).otherwise(1), F.when(~(digit | letter), character))

    name, domain = F.substring_index(found, "@", 1), F.substring_index(found, "@", -1)
    renewed = _permute(F.transform(_characters(name), part), "email", key)
    text = F.array_join(F.transform(renewed, lambda p: F.coalesce(p["shown"], F.when(
        p["size"] == 10, p["value"].cast("string")).otherwise(F.char(p["value"] + 97)))), "")
    return F.concat(text, F.lit("@"), domain)


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one value that :data:`VALUE` found; a value that fails its check stays."""
    whole = lambda pattern: found.rlike(f"^(?:{pattern})$")
    return (F.when(found.contains("@"), _email(found, key)).when(whole(ADDRESS), _address(found, key))
            .when(whole(DATE), _date(found, key)).when(whole(SOCIAL), _social(found, key))
            .when(whole(CARD), _card(found, key)).otherwise(_phone(found, key)))


def pseudonymized(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``replaced``, the number of values that changed.

    Null and empty texts stay as they are, and so do all other columns but an
    earlier ``replaced``.  Every row is treated by itself, so repeated rows
    and hot sources make no difference.  The key shows up in query plans:
    keep those, and the event log, from readers who may not undo pseudonyms.
    """
    columns = [c for c in docs.columns if c != "replaced"]
    found = F.when(F.col("text").rlike("[0-9@]"), F.regexp_extract_all("text", F.lit(VALUE), F.lit(0)))
    docs = docs.select(*columns, found.alias("_found"))
    docs = docs.select("*", F.when(F.size("_found") > 0, F.transform("_found", lambda v: pseudonym(v, key))).alias("_new"))
    between = F.split("text", VALUE, -1)
    text = F.array_join(F.transform(between, lambda gap, i: F.concat(gap, F.coalesce(F.get("_new", i), F.lit("")))), "")
    changed = F.size(F.filter(F.arrays_zip("_found", "_new"), lambda p: p["_found"] != p["_new"]))
    has = F.col("_new").isNotNull()
    return docs.select(*[F.when(has, text).otherwise(F.col("text")).alias("text") if c == "text" else c for c in columns],
                       F.when(has, changed).otherwise(0).alias("replaced"))


def pseudonym_key(spark: SparkSession) -> str:
    """The secret from the setting ``spark.gridcast.pseudonym.key`` or the variable ``GRIDCAST_PSEUDONYM_KEY``."""
    key = spark.conf.get("spark.gridcast.pseudonym.key", None) or os.environ.get("GRIDCAST_PSEUDONYM_KEY")
    if not key:
        raise RuntimeError("set spark.gridcast.pseudonym.key to a secret; pseudonyms can be undone with it")
    return key


def document_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """``documents`` with pseudonyms under the key of :func:`pseudonym_key`."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pseudonymized(docs, pseudonym_key(spark)).select("doc_id", "replaced", "text")
