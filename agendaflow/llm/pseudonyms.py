"""Replaces personal numbers, dates and addresses in texts by keyed pseudonyms.

Numbers and dates are validated, then permuted among all values of their own
format: a Feistel network adds keyed hashes of one half to the other half, in
turn, each half within its own range. It is a permutation, so different values
never meet, and equal values get equal pseudonyms in every document.

- Card numbers (13 to 19 digits, valid check digit) stay card numbers with a valid check digit.
  Beside other numbers, such as an expiry date or a security code, a card number is one block of
  digits or grouped as cards print it; alone it may have any grouping.
- Phone and social security numbers keep their punctuation and country code.
  Phone numbers are +1 (652) 555-4544, 652-555-4544, +33 6 12 34 56 78, 06 12 34 56 78 and the like.
- IPv4 addresses stay IPv4 addresses.
- Dates (2024-02-29, 29/02/2024 or 02/29/2024) stay dates between 1800 and 2199.
- E-mail addresses keep their domain; a keyed digest replaces the name.

Text around them is unchanged. Null texts stay null, other columns and all
rows are kept.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agendaflow.llm.matches import matches, rewritten

ROUNDS = 8
EXAMPLE_KEY = "example key"

_EMAIL = r"(?<![\w.+-])[\w.+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
_IP = r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d)"
_DATE = r"(?<![\w/-])(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4})(?![\w/]|-\d)"
_SSN = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w]|-\d)"
_CARD = r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w@])"
_PHONE = (r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\w)"
          r"|(?<![\w+])\+\d{1,3}[ .-]?(?:\(0\) ?)?\d{1,3}(?:[ .-]\d{2}){3,4}(?!\w)"
          r"|(?<![\w+.-])0[1-9](?:[ .-]\d{2}){4}(?!\w)"
          r"|(?<![\w+-])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)")
PERSONAL = "|".join((_EMAIL, _IP, _DATE, _SSN, _PHONE))  # card numbers are found before, by their check digit

# Card numbers as printed, which may stand beside other numbers. The look-ahead finds one at every
# group of digits, also where they overlap; of two that start together the earlier form wins.
_ISSUED = r"(?:2[2-7]|[3-6]\d)\d\d"
_PRINTED = tuple(rf"(?<![\w.-])(?=({form})(?![\w@]))\d" for form in (
    rf"\d{{13,19}}|{_ISSUED}(?:(?:[ -]\d{{4}}){{3}}|[ -]\d{{6}}[ -]\d{{4,5}}|(?:[ -]\d{{3}}){{3}})",
    rf"{_ISSUED}(?:[ -]\d{{4}}){{3}}[ -]\d{{1,3}}"))
# In any other grouping: numbers that stand alone, and among others those that begin like a card number.
_GROUPED = rf"(?<!\d[ -]){_CARD}(?![ -]\d)|(?=2[2-7]|[3-6]){_CARD}"

# All dates of 1800 to 2199, a whole cycle of the calendar: 189 * 773 days.
_FIRST_DAY = "1800-01-01"
_DAYS = (189, 773)
_MOST_STEPS = 100  # three in five dates lie after the 12th of a month, so this many never pass without one


def _keyed(key: str, *parts: Column) -> Column:
    """A keyed pseudo-random number of 60 bits."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts], F.lit(key)), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def permuted(high: Column, low: Column, highs: Column, lows: Column, key: str) -> Column:
    """A keyed permutation of the pairs (high, low) with ``high < highs`` and ``low < lows``."""
    def mixed(pair, turn):
        return F.when(turn % 2 == 0, F.struct(
            F.pmod(pair["high"] + _keyed(key, highs, lows, turn, pair["low"]), highs).alias("high"),
            pair["low"].alias("low"))).otherwise(F.struct(
                pair["high"].alias("high"),
                F.pmod(pair["low"] + _keyed(key, highs, lows, turn, pair["high"]), lows).alias("low")))

    start = F.struct(high.cast("long").alias("high"), low.cast("long").alias("low"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, mixed)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def permuted_digits(digits: Column, key: str) -> Column:
    """As many digits, permuted among all numbers of that length (2 to 18)."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    ten = F.lit("1")
    highs, lows = F.rpad(ten, half + 1, F.lit("0")).cast("long"), F.rpad(ten, n - half + 1, F.lit("0")).cast("long")
    pair = permuted(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, n), highs, lows, key)
    return _with(pair, lambda pair: F.concat(F.lpad(pair["high"].cast("string"), half, F.lit("0")),
                                             F.lpad(pair["low"].cast("string"), n - half, F.lit("0"))))


def _in_format(text: Column, digits: Column) -> Column:
    """``text`` with its digits replaced, in order, by ``digits``."""
    def character(at, digits):
        here = F.substring(text, at, F.lit(1))
        nth = F.length(_digits(F.substring(text, F.lit(1), at)))
        return F.when(here.between("0", "9"), F.substring(digits, nth, F.lit(1))).otherwise(here)

    return _with(digits, lambda digits: F.array_join(
        F.transform(F.sequence(F.lit(1), F.length(text)), lambda at: character(at, digits)), ""))


def _valid_check_digit(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _card(text: Column, key: str) -> Column:
    digits = _digits(text)
    payload = permuted_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key)

    def checked(payload):
        whole = F.transform(F.sequence(F.lit(0), F.lit(9)), lambda c: F.concat(payload, c.cast("string")))
        return F.filter(whole, _valid_check_digit)[0]

    return _in_format(text, _with(payload, checked))


def _cards(text: Column) -> Column:
    """The different card numbers of ``text``, as written there."""
    def valid(found):
        return F.filter(found, lambda number: _valid_check_digit(_digits(number)))

    def others(printed):
        return F.filter(valid(matches(text, _GROUPED)), lambda number: ~number.rlike(PERSONAL) & ~F.exists(
            printed, lambda card: F.contains(number, card)))

    printed = valid(F.concat(*[matches(text, form, 1) for form in _PRINTED]))
    return _with(printed, lambda printed: F.array_distinct(F.concat(printed, others(printed))))


def _phone(text: Column, key: str) -> Column:
    country = F.regexp_extract(text, r"^\+\d{1,3}(?=[ .(-])", 0)
    rest = F.substring(text, F.length(country) + 1, F.length(text))
    return F.concat(country, _in_format(rest, permuted_digits(_digits(rest), key)))


def _ip(text: Column, key: str) -> Column:
    parts = F.transform(F.split(text, r"\."), lambda part: part.cast("long"))
    side = F.lit(1 << 16).cast("long")
    pair = permuted(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], side, side, key)

    def joined(pair):
        octets = [octet for half in (pair["high"], pair["low"]) for octet in (F.shiftright(half, 8), half % 256)]
        return F.concat_ws(".", *[octet.cast("string") for octet in octets])

    return F.when(F.array_max(parts) < 256, _with(pair, joined))


def _moved_day(day: Column, key: str) -> Column:
    """The date that a day, counted from the first, is permuted to."""
    highs, lows = (F.lit(n).cast("long") for n in _DAYS)
    return _with(permuted(F.floor(day / lows), F.pmod(day, lows), highs, lows, key), lambda pair: F.date_add(
        F.lit(_FIRST_DAY).cast("date"), (pair["high"] * lows + pair["low"]).cast("int")))


def _days(date: Column) -> Column:
    return F.datediff(date, F.lit(_FIRST_DAY).cast("date"))


def _date(text: Column, key: str) -> Column:
    """Dates with slashes are read day first where that gives a date.

    All others are month first with a day after the 12th. They are permuted
    until the result is such a date too, so no two texts get the same pseudonym.
    """
    def read(form: str) -> Column:
        day = _days(F.try_to_timestamp(text, F.lit(form)).cast("date"))
        return F.when(F.length(text).eqNullSafe(len(form)) & day.between(0, _DAYS[0] * _DAYS[1] - 1), day)

    def month_first(day: Column) -> Column:
        start = F.struct(F.lit(False).alias("found"), F.date_add(F.lit(_FIRST_DAY).cast("date"), day).alias("date"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(_MOST_STEPS)), start, lambda state, _: F.when(
            state["found"], state).otherwise(_with(_moved_day(_days(state["date"]), key), lambda date: F.struct(
                (F.dayofmonth(date) > 12).alias("found"), date.alias("date")))))["date"]

    return F.coalesce(F.date_format(_moved_day(read("yyyy-MM-dd"), key), "yyyy-MM-dd"),
                      F.date_format(_moved_day(read("dd/MM/yyyy"), key), "dd/MM/yyyy"),
                      F.date_format(month_first(read("MM/dd/yyyy")), "MM/dd/yyyy"))


def _email(text: Column, key: str) -> Column:
    name = F.lower(F.substring_index(text, "@", 1))
    domain = F.substring_index(text, "@", -1)
    return F.concat(F.lit("user"), F.lpad(_keyed(key, name, F.lower(domain)).cast("string"), 19, F.lit("0")),
                    F.lit("@"), domain)


def pseudonym(text: Column, key: str) -> Column:
    """The pseudonym of one match of ``PERSONAL``, or the match itself where it is no valid value."""
    new = _phone(text, key)
    for pattern, form in ((_SSN, lambda t, k: _in_format(t, permuted_digits(_digits(t), k))),
                          (_DATE, _date), (_IP, _ip), (_EMAIL, _email)):
        new = F.when(text.rlike(f"^(?:{pattern})$"), form(text, key)).otherwise(new)
    return F.coalesce(new, text)


def _private_line(line: Column, key: str) -> Column:
    """``line`` with pseudonyms for its card numbers, and for other personal data between them."""
    def private(part):
        return F.when(part.rlike(PERSONAL), rewritten(part, PERSONAL, lambda found: pseudonym(found, key))).otherwise(part)

    def around(cards):
        pattern = F.concat(F.lit(r"(?<![\w.-])(?:"), F.array_join(cards, "|"), F.lit(r")(?![\w@])"))
        new = F.transform(F.regexp_extract_all(line, pattern, F.lit(0)), lambda card: _card(card, key))
        parts = F.zip_with(F.split(line, pattern, -1), new,
                           lambda before, card: F.concat(private(before), F.coalesce(card, F.lit(""))))
        return F.when(F.size(cards) > 0, F.array_join(parts, "")).otherwise(private(line))

    return F.when(line.rlike(_CARD), _with(_cards(line), around)).otherwise(private(line))


def pseudonymized(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with pseudonyms in ``text``. Keep ``key`` secret, and the same for texts to be linked."""
    text = F.col("text")
    # No personal data spans lines, and a line is short enough to look for each of its card numbers.
    lines = F.transform(F.split(text, "\n", -1), lambda line: F.when(
        line.rlike("[0-9@]"), _private_line(line, key)).otherwise(line))
    new = F.when(text.rlike("[0-9@]") & text.rlike(f"{PERSONAL}|{_CARD}"), F.array_join(lines, "\n")).otherwise(text)
    return docs.withColumn("text", new)


def secret_key() -> str:
    """The key in the environment variable PSEUDONYM_KEY, or an example that is no secret."""
    return os.environ.get("PSEUDONYM_KEY", EXAMPLE_KEY)


def pseudonymized_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every row of a folder's ``documents`` table with pseudonyms in its text."""
    return pseudonymized(spark.read.parquet(f"{source_dir}/documents.parquet"), secret_key()).select("doc_id", "text")
