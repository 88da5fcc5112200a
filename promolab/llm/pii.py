"""Replace personal data by format-preserving pseudonyms.

Numbers and dates that pass their own validity rules are permuted inside their
format by a keyed Feistel network (Black and Rogaway, "Ciphers with arbitrary
finite domains", 2002). A card number becomes another valid card number, a date
another date. The permutation depends on the key and the value alone, so equal
values stay equal, and different ones different, across all documents.
"""

from __future__ import annotations

import datetime
import hashlib
import re
import secrets
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolab.functions import ship_with_tasks
from promolab.llm.common import table

ship_with_tasks(__name__)

ROUNDS = 8
#: Session setting with the secret key.
KEY_SETTING = "spark.promolab.pseudonymKey"

FIRST_DAY = datetime.date(1900, 1, 1).toordinal()
LAST_DAY = datetime.date(2099, 12, 31).toordinal()

PERSONAL = re.compile(r"""
    (?P<email>(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)
  | (?P<account>(?<!\w)[A-Z]{2}\d{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?(?!\w))
  | (?P<phone>(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)
      | (?<![\w.+-])(?:1[ .-])?(?:\([2-9]\d\d\)[ ]?|[2-9]\d\d[.-])[2-9]\d\d[.-]\d{4}(?![\w-]|\.\d))
  | (?P<date>(?<![\w./-])(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4})(?![\w/-]|\.\d))
  | (?P<ip>(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d))
  | (?P<social>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))
  | (?P<card>(?<!\w)\d(?:[ -]?\d){12,18}(?!\w))
""", re.VERBOSE | re.ASCII)
#: First digits and lengths that card issuers use.
ISSUED = re.compile(r"4(?:\d{12}|\d{15}|\d{18})|3[47]\d{13}|3[0689]\d{12}|35\d{14}|(?:2[2-7]|5[1-5]|8[12]|97)\d{14}"
                    r"|(?:5[0678]|6\d)\d{11,17}")
DIGIT_GROUP = re.compile(r"\d+(?!\w)", re.ASCII)
#: Card numbers are written in at most this many groups.
CARD_GROUPS = 5
KINDS = ("email", "phone", "date", "ip", "social", "card", "account")


def permute(value: int, size: int, key: bytes, label: str, valid: Callable[[int], bool] = lambda _: True) -> int:
    """The place of ``value`` in a keyed permutation of the valid numbers below ``size``.

    A Feistel network permutes the next even number of bits; results outside
    the domain go through it again until one is inside.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    width = (half + 7) // 8
    while True:
        left, right = value >> half, value & mask
        for i in range(ROUNDS):
            text = f"{label}/{size}/{i}/".encode() + right.to_bytes(width, "big")
            mixed = int.from_bytes(hashlib.blake2b(text, key=key, digest_size=min(64, width + 8)).digest(), "big")
            left, right = right, left ^ (mixed & mask)
        value = left << half | right
        if value < size and valid(value):
            return value


def check_digit(digits: str) -> int:
    """The Luhn digit that completes a card number."""
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (2 - i % 2)
        total += d - 9 * (d > 9)
    return -total % 10


def refill(pattern: str, digits: str) -> str:
    """``pattern`` with its digits replaced in order."""
    rest = iter(digits)
    return "".join(next(rest) if c.isdigit() else c for c in pattern)


def _digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def _valid_card(digits: str) -> bool:
    return check_digit(digits[:-1]) == int(digits[-1]) and len(set(digits)) > 1


def issued_card_end(text: str, start: int) -> int | None:
    """Where the longest valid number of a card issuer ends that begins at
    ``start`` and consists of whole digit groups."""
    digits, end = "", None
    for _ in range(CARD_GROUPS):
        group = DIGIT_GROUP.match(text, start)
        if group is None or len(digits) + len(group[0]) > 19:
            break
        digits += group[0]
        if ISSUED.fullmatch(digits) and _valid_card(digits):
            end = group.end()
        if text[group.end():group.end() + 1] not in (" ", "-"):
            break
        start = group.end() + 1
    return end


def _card(text: str, key: bytes) -> str | None:
    digits = _digits(text)
    if not _valid_card(digits):
        return None
    n = len(digits) - 1

    def several_digits(value: int) -> bool:
        body = f"{value:0{n}d}"
        return len(set(body + str(check_digit(body)))) > 1

    body = f"{permute(int(digits[:-1]), 10 ** n, key, 'card', several_digits):0{n}d}"
    return refill(text, body + str(check_digit(body)))


def _north_american(value: int) -> bool:
    """Area and exchange start with 2 to 9."""
    return value // 10 ** 9 > 1 and value // 10 ** 6 % 10 > 1


def _phone(text: str, key: bytes) -> str | None:
    """A number keeps its country; ``+1`` and North American numbers without it are the same."""
    country = re.match(r"\+\d{1,3}(?=\D)|\+\d|1(?=[ .-])|", text)[0]
    rest = text[len(country):]
    digits = _digits(rest)
    if not 7 <= len(digits) <= 14:
        return None
    label = country if country.startswith("+") else "+1"
    valid = {"valid": _north_american} if label == "+1" and len(digits) == 10 and _north_american(int(digits)) else {}
    return country + refill(rest, f"{permute(int(digits), 10 ** len(digits), key, 'phone' + label, **valid):0{len(digits)}d}")


def _account_remainder(account: str) -> int:
    """An international account number is valid when this is 1."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97


def _account(text: str, key: bytes) -> str | None:
    """New digits and the check digits that fit them; country and letters stay.

    Capitals behind the number may look like a part of it, so shorter numbers of
    whole groups are tried too.
    """
    number = text
    while _account_remainder(number.replace(" ", "")) != 1:
        number = number.rpartition(" ")[0]
        if len(number.replace(" ", "")) < 12:
            return None
    head, rest = number[:4], number[4:]
    digits = _digits(rest)
    if not digits:
        return None
    shape = re.sub(r"\d", "0", rest.replace(" ", ""))
    new = refill(rest, f"{permute(int(digits), 10 ** len(digits), key, f'account/{head[:2]}{shape}'):0{len(digits)}d}")
    check = 98 - _account_remainder(head[:2] + "00" + new.replace(" ", ""))
    return f"{head[:2]}{check:02d}{new}{text[len(number):]}"


def _ip(text: str, key: bytes) -> str | None:
    parts = [int(x) for x in text.split(".")]
    if max(parts) > 255:
        return None
    value = permute(int.from_bytes(bytes(parts), "big"), 2 ** 32, key, "ip")
    return ".".join(str(b) for b in value.to_bytes(4, "big"))


def _valid_social(value: int) -> bool:
    area, group, serial = value // 10 ** 6, value // 10 ** 4 % 100, value % 10 ** 4
    return area not in (0, 666) and area < 900 and group > 0 and serial > 0


def _social(text: str, key: bytes) -> str | None:
    value = int(_digits(text))
    return refill(text, f"{permute(value, 10 ** 9, key, 'social', _valid_social):09d}") if _valid_social(value) else None


def _date(text: str, key: bytes) -> str | None:
    """Dates with slashes are read with the day first, and with the month first if that gives none."""
    styles = ["%Y-%m-%d"] if text[4] == "-" else ["%d/%m/%Y", "%m/%d/%Y"] if text[2] == "/" else ["%d.%m.%Y"]
    for style in styles:
        try:
            day = datetime.datetime.strptime(text, style).date().toordinal()
        except ValueError:
            continue
        if FIRST_DAY <= day <= LAST_DAY:
            moved = permute(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date")
            return datetime.date.fromordinal(moved + FIRST_DAY).strftime(style)
    return None


def _email(text: str, key: bytes) -> str:
    """Letters and digits of the local part change within their own kind."""
    name, domain = text.split("@")
    value, size, bases = 0, 1, []
    for c in name:
        first, base = ("0", 10) if c.isdigit() else ("a", 26) if c.islower() else ("A", 26) if c.isupper() else (c, 1)
        value, size = value * base + ord(c) - ord(first), size * base
        bases.append((ord(first), base))
    shape = "".join(chr(first) for first, _ in bases)
    value = permute(value, size, key, f"email/{shape}@{domain.lower()}") if size > 1 else value
    out = []
    for first, base in reversed(bases):
        value, digit = divmod(value, base)
        out.append(chr(first + digit))
    return "".join(reversed(out)) + "@" + domain


_RULES = {"email": _email, "phone": _phone, "date": _date, "ip": _ip, "social": _social, "card": _card,
          "account": _account}


def pseudonymize_text(text: str, key: bytes) -> tuple[str, dict[str, int]]:
    """The text with pseudonyms, and how many values of each kind it had."""
    found = dict.fromkeys(KINDS, 0)
    if re.search("[0-9@]", text) is None:
        return text, found
    out, done, at, tried = [], 0, 0, 0
    while match := PERSONAL.search(text, at):
        kind, start, at = match.lastgroup, match.start(), match.end()
        if kind == "card":
            # Other numbers may stand beside the card, so an issuer's number counts before the whole run of digits.
            end = issued_card_end(text, start)
            inner = (m.start() for m in DIGIT_GROUP.finditer(text, start + 1, at) if text[m.start() - 1] in " -")
            if end is None and (start < tried or any(issued_card_end(text, i) for i in inner)
                                or not _valid_card(_digits(match[0]))):
                tried, at = max(tried, at), DIGIT_GROUP.match(text, start).end()
                continue
            at = end or at
        new = _RULES[kind](text[start:at], key)
        if new is not None:
            found[kind] += 1
            out += text[done:start], new
            done = at
        elif kind == "account":
            # Other numbers may follow what only begins like an account.
            at = start + 4
    return "".join([*out, text[done:]]), found


def pseudonymize(docs: DataFrame, key: str, into: str = "pseudonyms") -> DataFrame:
    """Add a struct of the new ``text`` and the number of values of each kind.

    Values that only look like personal data (a card number with a wrong check
    digit, an impossible date) stay. A null text stays null with counts of 0.
    """
    secret = hashlib.sha256(key.encode()).digest()

    @F.pandas_udf("text string, " + ", ".join(f"n_{k} int" for k in KINDS))
    def replaced(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = [pseudonymize_text(x, secret) if x is not None else (None, dict.fromkeys(KINDS, 0)) for x in batch]
            yield pd.DataFrame({"text": [t for t, _ in rows],
                                **{f"n_{k}": [n[k] for _, n in rows] for k in KINDS}})

    return docs.withColumn(into, replaced(F.col("text")))


def session_key(spark: SparkSession) -> str:
    """The key from the session's settings.

    A session without one gets a random key, which its later calls use too. Its
    pseudonyms are linked with each other, but not with those of other sessions.
    """
    if not spark.conf.get(KEY_SETTING, ""):
        spark.conf.set(KEY_SETTING, secrets.token_hex(32))
    return spark.conf.get(KEY_SETTING)


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of ``documents`` with pseudonyms in its text."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymize(docs, session_key(spark)).select("doc_id", "pseudonyms.*")
