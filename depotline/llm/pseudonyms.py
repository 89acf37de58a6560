"""Format-preserving pseudonyms for personal data in texts.

Card numbers, phone numbers, addresses of mail and of machines, access tokens and dates are replaced
by others of the same form with a keyed Feistel network: each value is cut in two halves that take
turns in shifting each other, so no two values ever share a pseudonym, and a value keeps its own in all
documents. Only what is valid is touched: card numbers need a right check digit, and get one again;
dates must exist, and stay within their century; each part of an IP address stays a byte.

Whoever knows the key can undo the pseudonyms: keep it secret, and keep it the same for as long as
documents are to be linked. Built-in column functions only; texts without such data are not rebuilt.
NULL stays NULL and other columns pass through.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import warehouse_root
from .columns import fresh_name, read_documents

EMAIL = r"(?<![\w.+-])[\w.+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ADDRESS = r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)"
PHONE = r"(?<![\w+])\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,3}(?!\d)"
DATE = r"(?<![\w-])[12]\d{3}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\w-])"
TOKEN = r"(?<![0-9A-Za-z])[0-9a-f]{32,64}(?![0-9A-Za-z])"
CARD = r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w]|[.-]\d)"

# None starts within a word, and all but a mail address start with a digit, "+" or a letter up to "f".
# Asked first, this spares most places in a text the search for each kind.
START = r"(?<![0-9A-Za-z])"
OTHER = f"(?=[0-9a-f+])(?:{'|'.join((ADDRESS, PHONE, DATE, TOKEN, CARD))})"
FOUND = f"{START}(?:{EMAIL}|{OTHER})"
FOUND_WITHOUT_EMAIL = f"{START}{OTHER}"

DIGITS, HEX = "0123456789", "0123456789abcdef"
ALPHABETS = (DIGITS, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
ROUNDS = 4


def keyed_number(key: str, turn: int, *parts: Column) -> Column:
    """A number below 2**52 that only the key's owner can predict."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(turn), *(part.cast("string") for part in parts), F.lit(key)), 256)
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("long")


def permute_text(value: Column, key: str, alphabets: tuple[str, ...] = ALPHABETS) -> Column:
    """Another string of the same form: each character moves within its alphabet, others stay."""
    half = F.floor(F.length(value) / 2).cast("int")
    left, right = F.substr(value, F.lit(1), half), F.substr(value, half + 1)

    def shifted(moving: Column, still: Column, turn: int) -> Column:
        def move(i: Column) -> Column:
            char = F.substr(moving, i, F.lit(1))
            out = char
            for letters in alphabets:
                place = F.position(char, F.lit(letters)) + F.pmod(keyed_number(key, turn, still, i), F.lit(len(letters)))
                out = F.when(F.lit(letters).contains(char), F.substr(F.lit(letters * 2), place.cast("int"), F.lit(1))).otherwise(out)
            return out

        places = F.filter(F.sequence(F.lit(0), F.length(moving)), lambda i: i > 0)
        return F.array_join(F.transform(places, move), "")

    return feistel(left, right, shifted, F.concat)


def feistel(left, right, shifted, join):
    """Let the halves shift each other in turns; each turn starts from the finished result of the last."""

    def step(turn: int):
        def take(s: Column) -> Column:
            a, b = (s["a"], shifted(s["b"], s["a"], turn)) if turn % 2 else (shifted(s["a"], s["b"], turn), s["b"])
            return F.struct(a.alias("a"), b.alias("b"))

        return take

    state = F.array(F.struct(left.alias("a"), right.alias("b")))
    for turn in range(ROUNDS):
        state = F.transform(state, step(turn))
    return F.get(F.transform(state, lambda s: join(s["a"], s["b"])), F.lit(0))


def permute_number(value: Column, key: str, high: int, low: int) -> Column:
    """Another number below ``high * low``."""

    def shifted(moving: Column, still: Column, turn: int) -> Column:
        return F.pmod(moving + keyed_number(key, turn, still), F.lit(low if turn % 2 else high))

    return feistel(F.floor(value / low), F.pmod(value, F.lit(low)), shifted, lambda a, b: a * low + b)


def refill(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced, one after the other, by ``digits``."""

    def fill(i: Column) -> Column:
        char = F.substr(form, i, F.lit(1))
        before = F.length(F.regexp_replace(F.substr(form, F.lit(1), i), r"\D", ""))
        return F.when(char.rlike(r"\d"), F.substr(digits, before, F.lit(1))).otherwise(char)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(form)), fill), "")


def card_pseudonym(value: Column, key: str) -> Column:
    """Another card number with a right check digit; a number without one is left alone."""
    digits = F.regexp_replace(value, r"\D", "")
    valid = lambda number: F.call_function("luhn_check", number)
    body = permute_text(F.substr(digits, F.lit(1), F.length(digits) - 1), key)
    endings = F.transform(F.array(body), lambda b: F.filter(F.transform(F.array(*map(F.lit, DIGITS)), lambda d: F.concat(b, d)), valid))
    return F.when(valid(digits), refill(value, F.get(F.flatten(endings), F.lit(0)))).otherwise(value)


def date_pseudonym(value: Column, key: str) -> Column:
    """Another day of the same century."""
    start = F.concat(F.substring(value, 1, 2), F.lit("00-01-01")).cast("date")
    day = F.datediff(F.try_to_date(value), start).cast("long")
    leap = F.date_format(F.date_add(start, 59), "dd") == "29"  # 36525 = 75 * 487 days, else 36524 = 92 * 397
    moved = F.when(leap, permute_number(day, key, 75, 487)).otherwise(permute_number(day, key, 92, 397))
    return F.coalesce(F.date_format(F.date_add(start, moved.cast("int")), "yyyy-MM-dd"), value)


def address_pseudonym(value: Column, key: str) -> Column:
    part = F.transform(F.split(value, r"\."), lambda p: p.cast("long"))
    number = F.aggregate(part, F.lit(0).cast("long"), lambda total, p: total * 256 + p)
    moved = F.array(permute_number(number, key, 65536, 65536))
    bytes_of = lambda n: F.concat_ws(".", *(F.pmod(F.floor(n / 256**k), F.lit(256)).cast("string") for k in (3, 2, 1, 0)))
    return F.get(F.transform(moved, bytes_of), F.lit(0))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one string that matches ``FOUND``."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    name, country = F.regexp_extract(value, r"^[^@]+", 0), F.regexp_extract(value, r"^\+\d+", 0)
    rest = F.substr(value, F.length(country) + 1)
    number = permute_text(F.regexp_replace(rest, r"\D", ""), key)
    return (
        F.when(whole(EMAIL), F.concat(permute_text(name, key), F.substr(value, F.length(name) + 1)))
        .when(whole(ADDRESS), address_pseudonym(value, key))
        .when(whole(PHONE), F.concat(country, F.get(F.transform(F.array(number), lambda n: refill(rest, n)), F.lit(0))))
        .when(whole(DATE), date_pseudonym(value, key))
        .when(whole(CARD), card_pseudonym(value, key))
        .otherwise(permute_text(value, key, (HEX,)))
    )


def personal_data(text: Column) -> Column:
    """All strings in ``text`` that match ``FOUND``, in order; NULL if it is NULL."""
    search = lambda pattern: F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.when(F.contains(text, F.lit("@")), search(FOUND)).otherwise(search(FOUND_WITHOUT_EMAIL))


def replace_personal_data(docs: DataFrame, key: str, text: str = "text", count: str = "n_replaced") -> DataFrame:
    """``docs`` with pseudonyms in ``text`` and, in ``count``, how many values were replaced."""
    names = [fresh_name(docs, name) for name in ("_found", "_new")]
    found, new = map(F.col, names)
    marked = docs.withColumn(names[0], personal_data(F.col(text)))
    marked = marked.withColumn(names[1], F.transform(found, lambda value: pseudonym(value, key)))
    joined = F.zip_with(F.split(F.col(text), FOUND), new, lambda gap, value: F.concat(gap, F.coalesce(value, F.lit(""))))
    changed = F.size(F.filter(F.zip_with(found, new, lambda a, b: a != b), lambda differs: differs))
    replaced = F.when(F.size(found) > 0, F.array_join(joined, "")).otherwise(F.col(text))
    return marked.withColumns({text: replaced, count: F.coalesce(changed, F.lit(0))}).drop(*names)


def own_key(spark: SparkSession) -> str:
    """The secret that the warehouse keeps for pseudonyms, made up at random when first asked for."""
    path = f"{warehouse_root(spark)}/pseudonym-key"
    spark.createDataFrame([(secrets.token_hex(32),)], "value string").coalesce(1).write.mode("ignore").text(path)
    return spark.read.text(path).first()[0]


def private_documents(spark: SparkSession, source_dir: str, key: str | None = None) -> DataFrame:
    """Every document's text with personal data replaced, and how many values that were.

    Without ``key`` the session's ``spark.depotline.pseudonymKey`` is used, else the warehouse's own.
    """
    key = key or spark.conf.get("spark.depotline.pseudonymKey", None) or own_key(spark)
    return replace_personal_data(read_documents(spark, source_dir).select("doc_id", "text"), key)
