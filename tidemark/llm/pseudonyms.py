"""Pseudonyms for personal data that keep its format.

Numbers, dates and addresses that pass their own checks are replaced by others of the same form. A
keyed Feistel network permutes all values of a form, so equal values have equal pseudonyms in every
document, different ones stay different, and nothing but the key is needed to tell which.
"""

from __future__ import annotations

import datetime
import hashlib
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable
from functools import lru_cache
from math import isqrt

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import load

ROUNDS = 8
FIRST_DAY = datetime.date(1900, 1, 1).toordinal()
DAYS = datetime.date(2100, 1, 1).toordinal() - FIRST_DAY


@lru_cache(maxsize=100_000)
def permute(value: int, size: int, key: bytes, form: str) -> int:
    """A keyed permutation of the numbers below ``size``, another one for each ``form``.

    The value is split in two halves that are shifted by keyed digests of each other. Results beyond
    ``size`` are permuted again until they fit.
    """
    half = isqrt(max(size - 1, 0)) + 1
    width = (half.bit_length() + 7) // 8 + 8
    while True:
        left, right = divmod(value, half)
        for i in range(ROUNDS):
            digest = hashlib.shake_256(b"%s|%s|%d|%d|%d" % (key, form.encode(), size, i, right)).digest(width)
            left, right = right, (left + int.from_bytes(digest, "big")) % half
        value = left * half + right
        if value < size:
            return value


def _refill(text: str, digits: str) -> str:
    """``text`` with its digits replaced in turn."""
    rest = iter(digits)
    return "".join(next(rest) if c.isdigit() else c for c in text)


def _luhn(digits: str) -> int:
    """The digit that completes ``digits`` to a valid card number."""
    return -sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10


def _number(text: str, key: bytes, form: str, keep: int = 0, valid: Callable[[str], bool] = lambda digits: True) -> str | None:
    """Permute the digits after the first ``keep`` ones among those that are valid."""
    digits = "".join(filter(str.isdigit, text))
    if not valid(digits):
        return None
    head, rest = digits[:keep], digits[keep:]
    while True:
        rest = str(permute(int(rest), 10 ** len(rest), key, f"{form}{len(rest)}")).zfill(len(rest))
        if valid(head + rest):
            return _refill(text, head + rest)


def _card(text: str, key: bytes) -> str | None:
    digits = "".join(filter(str.isdigit, text))
    if not 13 <= len(digits) <= 19 or _luhn(digits[:-1]) != int(digits[-1]):
        return None
    body = str(permute(int(digits[:-1]), 10 ** (len(digits) - 1), key, f"card{len(digits)}")).zfill(len(digits) - 1)
    return _refill(text, f"{body}{_luhn(body)}")


def _phone(text: str, key: bytes) -> str | None:
    """The country code stays; numbers with a single leading 0 are permuted among themselves."""
    country = re.match(r"\+(\d{1,3})\D", text)

    def national(digits: str) -> bool:
        return digits[0] == "0" != digits[1]

    own = national("".join(filter(str.isdigit, text)))
    return _number(text, key, "phone", len(country[1]) if country else 0, lambda d: 8 <= len(d) <= 15 and national(d) == own)


def _social_security(text: str, key: bytes) -> str | None:
    return _number(text, key, "ssn", 0, lambda d: d[:3] not in ("000", "666") and d[0] != "9" and d[3:5] != "00" and d[5:] != "0000")


def _network_address(text: str, key: bytes) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "ip").to_bytes(4, "big")))


def _account(text: str, key: bytes) -> str | None:
    """An IBAN: the digits after the checksum are permuted, and the checksum is made anew."""
    plain = text.replace(" ", "")

    def number(code: str) -> int:
        return int("".join(str(int(c, 36)) for c in code))

    if not 15 <= len(plain) <= 34 or number(plain[4:] + plain[:4]) % 97 != 1:
        return None
    own = "".join(filter(str.isdigit, plain[4:]))
    body = _refill(plain[4:], str(permute(int(own), 10 ** len(own), key, f"iban{plain[:2]}{len(own)}")).zfill(len(own)))
    made = iter(f"{plain[:2]}{98 - number(body + plain[:2] + '00') % 97:02d}{body}")
    return "".join(c if c == " " else next(made) for c in text)


def _date(text: str, key: bytes) -> str | None:
    """A day from 1900 to 2099, written year first, or day first unless only month first is a date."""
    parts = [int(p) for p in re.findall(r"\d+", text)]
    for order in ((0, 1, 2),) if parts[0] > 31 else ((2, 1, 0), (2, 0, 1)):
        try:
            day = datetime.date(*(parts[i] for i in order)).toordinal() - FIRST_DAY
        except ValueError:
            continue
        if not 0 <= day < DAYS:
            return None
        new = datetime.date.fromordinal(FIRST_DAY + permute(day, DAYS, key, "date"))
        placed = dict(zip(order, (new.year, new.month, new.day)))
        written = iter(f"{placed[i]:02d}" for i in range(3))
        return re.sub(r"\d+", lambda _: next(written), text)
    return None


def _mail(text: str, key: bytes) -> str | None:
    """Each letter and digit before the last dot moves within its own kind; capitals stay capitals."""
    name, dot, top = text.rpartition(".")
    sizes = [10 if c.isdigit() else 26 if c.isalpha() else 1 for c in name]
    value, size = 0, 1
    for c, n in zip(name.lower(), sizes):
        value = value * n + (int(c) if n == 10 else ord(c) - 97 if n == 26 else 0)
        size *= n
    value, made = permute(value, size, key, "mail" + re.sub("[a-z]", "a", re.sub(r"\d", "0", name.lower()))), []
    for c, n in zip(reversed(name), reversed(sizes)):
        value, place = divmod(value, n)
        made.append(c if n == 1 else str(place) if n == 10 else chr((65 if c.isupper() else 97) + place))
    return "".join(reversed(made)) + dot + top


#: Phone numbers with a leading 0 and no country code, of nine digits or more: in pairs, or an area code and the rest.
#: Longer rows of pairs and groups inside longer numbers are none.
NATIONAL_PHONE = (
    r"(?<!\d[ .,/-])(?=0[1-9](?:[ ./-]{0,3}\d){7})(?:0[1-9]([ .-])\d\d(?:\1\d\d){3}(?!\1\d\d\b)"
    r"|0[1-9](?: ?[/-] ?| )(?:\d{7,8}|\d{3} \d\d \d\d|\d{3,4} \d{3,4})"
    r"|0[1-9]\d{1,4}(?: ?[/-] ?| )\d{2,4}(?:[ -]?\d{2,4}){1,3})"
)

#: Each kind's form and how it is checked and replaced, the more particular first.
KINDS: dict[str, tuple[str, Callable[[str, bytes], str | None]]] = {
    "mail": (r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}", _mail),
    "account": (r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", _account),
    "ip": (r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)", _network_address),
    "date": (r"(?<![\w/.-])(?:\d{4}-\d{2}-\d{2}|\d{1,2}([/.-])\d{1,2}\1\d{4})(?![\w/]|[.-]\d)", _date),
    "ssn": (r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w]|-\d)", _social_security),
    "card": (r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w]|-\d)", _card),
    "phone": (
        r"(?<![\w+(])(?:(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})|\(\d{2,4}\)|\d{3}(?=[ .-]\d{3}[ .-]\d{4}))(?:[ .-]?\d{2,4}){2,4}"
        rf"|{NATIONAL_PHONE})(?![\w]|-\d)",
        _phone,
    ),
}


def replace_personal_data(text: str, key: bytes) -> tuple[str, Counter]:
    """The text with pseudonyms, and how many values of each kind were replaced.

    A value that fails its checks stays as it is; later kinds may still match it. What one kind has
    replaced is not looked at again.
    """
    found, done, starts = Counter(), [], []  # what was replaced, in the order of the text
    for kind, (form, replace) in KINDS.items():
        for match in re.finditer(form, text):
            i = bisect_left(starts, match.end())
            # The last replaced value that starts before this one ends is the only one it can overlap.
            if (not i or done[i - 1][1] <= match.start()) and (new := replace(match[0], key)):
                done.insert(i, (*match.span(), new))
                starts.insert(i, match.start())
                found[kind] += 1
    parts, at = [], 0
    for start, end, new in done:
        parts += [text[at:start], new]
        at = end
    return "".join(parts) + text[at:], found


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Every text with its personal data replaced: doc_id, text, n_replaced, kinds (kind to count).

    Null texts stay null. The same key gives the same pseudonyms in every run and document; keep it
    secret, as it undoes them. Repeated rows are repeated; other columns are not read.
    """
    secret = key.encode()

    @F.pandas_udf("text string, n_replaced long, kinds map<string,long>")
    def replaced(texts: pd.Series) -> pd.DataFrame:
        rows = [(None, Counter()) if t is None else replace_personal_data(t, secret) for t in texts]
        return pd.DataFrame({"text": [t for t, _ in rows], "n_replaced": [k.total() for _, k in rows], "kinds": [dict(k) for _, k in rows]})

    return docs.select("doc_id", replaced("text").alias("r")).select("doc_id", "r.*")


def pseudonyms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with pseudonyms, by the key in the setting ``spark.tidemark.pseudonymKey``.

    Without that setting a fixed key is used, which only suits trials.
    """
    return pseudonymise(load(spark, tables_dir, "documents"), spark.conf.get("spark.tidemark.pseudonymKey", "trial"))
