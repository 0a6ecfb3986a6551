"""Replacing personal values in texts by keyed pseudonyms of the same format.

Numbers, dates and addresses that pass their format's checks are permuted among the valid
values of that format by a Feistel network under a secret key.  The same value
gets the same pseudonym in every document, different values stay different, and nothing is
stored: a card number stays a valid card number, a date stays a date.
"""

from __future__ import annotations

import datetime as dt
import functools
import hashlib
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import text_by_text, unused_name

ROUNDS = 8
FIRST_DAY, END_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2100, 1, 1).toordinal()


def _number(value: int) -> bytes:
    """A number for use in a seed; Python writes only numbers of up to 4,300 digits as decimals."""
    return b"%d" % value if value.bit_length() < 14_000 else value.to_bytes(value.bit_length() // 8 + 1)


def permute(value: int, size: int, key: bytes, use: str) -> int:
    """A keyed permutation of 0 to ``size - 1``, another one for each ``use``."""
    half = max(1, -(-(size - 1).bit_length() // 2))
    low, n_bytes = (1 << half) - 1, half // 8 + 9
    while True:  # values beyond the range are permuted again until they fall inside
        left, right = value >> half, value & low
        for i in range(ROUNDS):
            seed = b"%b|%b|%b|%d|%b" % (key, use.encode(), _number(size), i, _number(right))
            left, right = right, left ^ (int.from_bytes(hashlib.shake_128(seed).digest(n_bytes)) & low)
        value = left << half | right
        if value < size:
            return value


def check_digit(digits: str) -> str:
    """The last digit that makes a card number valid (Luhn)."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _refill(shape: str, digits: str) -> str:
    new = iter(digits)
    return "".join(next(new) if c.isdigit() else c for c in shape)


def _digits(text: str, kept: int, key: bytes, use: str) -> str:
    """``text`` with all digits after the first ``kept`` permuted."""
    digits = re.sub(r"\D", "", text)
    tail = digits[kept:]
    return _refill(text, digits[:kept] + str(permute(int(tail), 10 ** len(tail), key, use)).zfill(len(tail)))


def _card(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if not 13 <= len(digits) <= 19 or digits[0] == "0" or check_digit(digits[:-1]) != digits[-1]:
        return None
    body = _digits(digits[:-1], 1, key, "card")
    return _refill(text, body + check_digit(body))


# A country code ends at the first separator, or where the numbering plan ends it.
_COUNTRY = re.compile(r"\+(\d{1,3}(?=\D)|[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})")


def _phone(text: str, key: bytes) -> str | None:
    """Phone numbers; the country code stays."""
    digits = re.sub(r"\D", "", text)
    if not 8 <= len(digits) <= 15:
        return None
    return _digits(text, len(_COUNTRY.match(text)[1]) if text[0] == "+" else 0, key, "phone")


def _reserved(value: int) -> bool:
    """Network addresses that name no machine of their own: this host, loopback, multicast and broadcast."""
    return value >> 24 in (0, 127) or value >> 24 >= 224


def _address(text: str, key: bytes) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255 or _reserved(value := int.from_bytes(bytes(parts))):
        return None
    while True:
        value = permute(value, 1 << 32, key, "address")
        if not _reserved(value):
            return ".".join(map(str, value.to_bytes(4)))


def _social(text: str, key: bytes) -> str | None:
    """Social security numbers: no group is zero, and the first is neither 666 nor from 900 on."""

    def valid(digits: str) -> bool:
        return digits[:3] not in ("000", "666") and digits[0] != "9" and digits[3:5] != "00" and digits[5:] != "0000"

    digits = text.replace("-", "")
    if not valid(digits):
        return None
    while True:
        digits = str(permute(int(digits), 10**9, key, "social")).zfill(9)
        if valid(digits):
            return _refill(text, digits)


def _day(text: str, key: bytes) -> str | None:
    """Dates from 1900 to 2099, as yyyy-mm-dd, with the day first or, where that is no date, with the month first.

    Days after the 12th stay after the 12th, so that the order of day and month stays as clear as it was.
    """
    a, mark, b, _, c = re.split(r"([-/.])", text)
    orders = [((a, b, c), "%Y %m %d")] if len(a) == 4 else [((c, b, a), "%d %m %Y"), ((c, a, b), "%m %d %Y")]
    for parts, order in orders:
        try:
            day = dt.date(*map(int, parts))
        except ValueError:
            continue
        if not FIRST_DAY <= day.toordinal() < END_DAY:
            return None
        new = day
        while True:
            new = dt.date.fromordinal(FIRST_DAY + permute(new.toordinal() - FIRST_DAY, END_DAY - FIRST_DAY, key, "day"))
            if (new.day > 12) == (day.day > 12):
                return new.strftime(order.replace(" ", mark))
    return None


@functools.cache
def _alphabet(c: str) -> str:
    """The characters that one may be replaced by: digits, or letters of the same case from its part of the character table."""
    if c.isascii():
        return next((a for a in ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ") if c in a), c)
    near = map(chr, range(ord(c) & ~63, (ord(c) | 63) + 1))
    return "".join(n for n in near if not n.isascii() and n.isalpha() and n.islower() == c.islower()) if c.isalpha() else c


def _characters(text: str, key: bytes, use: str) -> str:
    """Letters and digits permuted among their like; other characters stay."""
    alphabets = [_alphabet(c) for c in text]
    value, size = 0, 1
    for c, alphabet in zip(text, alphabets, strict=True):
        value, size = value * len(alphabet) + alphabet.index(c), size * len(alphabet)
    value, out = permute(value, size, key, use), []
    for alphabet in reversed(alphabets):
        value, i = divmod(value, len(alphabet))
        out.append(alphabet[i])
    return "".join(reversed(out))


def _email(text: str, key: bytes) -> str:
    """The name and the host are permuted; the registered domain stays."""
    name, _, domain = text.partition("@")
    host, dot, rest = domain.partition(".") if domain.count(".") > 1 else ("", "", domain)
    new = _characters(f"{name}@{host}", key, "email")
    return f"{new}{dot}{rest}"


def _hex(text: str, key: bytes) -> str:
    """Hexadecimal secrets stay hexadecimal, in lower case."""
    return f"{permute(int(text, 16), 16 ** len(text), key, 'secret'):0{len(text)}x}"


_PHONE_FORMS = [
    r"(?:\+\d{1,3}[ .-]?\(\d{1,4}\)[ .-]?|\(\d{3}\) ?|\d{3}-(?=\d{3}-\d{4}\b)|\+\d{1,3}[ .-]\d{2,4}[ .-])\d{3,4}[ .-]?\d{3,4}(?!\w)",
    r"\+\d{8,15}(?!\w)",
    r"\d{3}\.\d{3}\.\d{4}(?!\w|\.\d)",
    r"0[1-9](?P<mark>[ .-])\d\d(?:(?P=mark)\d\d){3}(?!\w|[ .-]\d)",
    r"\+\d{1,3}[ .-]?\(\d{1,4}\)(?:[ .-]?\d){4,8}(?!\w|[./-]\d)",
    r"\+\d(?:[ .-]?\d){7,14}(?!\w|[./-]\d)",  # groups of any size
]
_PHONE = rf"(?<![\w+])(?:{'|'.join(_PHONE_FORMS)})"

# Each kind: what a text must hold for it, its pattern, and the function that checks and replaces a match.
KINDS = {
    "email": ("@", r"(?<![\w.+-])[\w.+-]+@(?:[\w-]+\.)+[^\W\d_]{2,}", _email),
    "access_key": ("AKIA", r"(?<=\bAKIA)[0-9A-Z]{16}\b", lambda text, key: _characters(text, key, "access_key")),
    "secret": ("=", r"(?i)(?<=[=\s\"'])[0-9a-f]{16,}\b", _hex),
    "address": (".", r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\w)", _address),
    "day": ("", r"(?<![\w./-])(?:\d{4}([-/.])\d\d\1\d\d|\d\d([-/.])\d\d\2\d{4})(?![/-]?\w)", _day),
    "social": ("-", r"(?<![\w-])\d{3}-\d\d-\d{4}(?!-?\w)", _social),
    "phone": ("", _PHONE, _phone),
    "card": ("", r"(?<![\w-])(?<!\d\.)(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}[ -]\d{6}[ -]\d{5})(?![-.]?\d|\w)", _card),
}
_PATTERNS = [(kind, hint, re.compile(pattern), replace) for kind, (hint, pattern, replace) in KINDS.items()]
_DIGIT = re.compile("[0-9]")
# Four numbers after such a word are no network address.
_VERSION = re.compile(r"(?i)\b(?:version|release|revision|build|ver|rev|v)[.:]?\s*$")
# A secret counts as one only where it is given as such.
_NAMED_SECRET = re.compile(r"(?i)\b(?:password|passwd|pwd|token|secret|api_?key)\b\s*[=:]\s*[\"']?$")


def pseudonymise(text: str | None, key: bytes) -> tuple[str | None, dict[str, int]]:
    """The text with its personal values replaced, and how many there were of each kind."""
    found: Counter[str] = Counter()
    if not text:
        return text, {}
    has_digit = bool(_DIGIT.search(text))
    for kind, hint, pattern, replace in _PATTERNS:
        if hint not in text or not (hint or has_digit):  # kinds without a hint consist of digits
            continue

        def new(match: re.Match[str], kind: str = kind, replace=replace) -> str:
            if kind == "secret" and not _NAMED_SECRET.search(match.string, max(0, match.start() - 40), match.start()):
                return match[0]
            if kind == "address" and _VERSION.search(match.string, max(0, match.start() - 20), match.start()):
                return match[0]
            value = replace(match[0], key)
            if value is None:
                return match[0]
            found[kind] += 1
            return value

        text = pattern.sub(new, text)
    return text, dict(found)


def pseudonymise_documents(documents: DataFrame, key: bytes, text: str = "text", found: str | None = None) -> DataFrame:
    """``documents`` with the personal values in ``text`` replaced; all other columns stay.

    ``found`` names an extra column for the number of values of each kind.  Null and
    empty texts stay as they are.
    """

    def new_text(old: str | None) -> dict[str, object]:
        new, counts = pseudonymise(old, key)
        return {"text": new, "found": list(counts.items())}

    result = pa.struct([("text", pa.string()), ("found", pa.map_(pa.string(), pa.int32()))])
    replace = F.arrow_udf("text string, found map<string, int>")(text_by_text(new_text, result))
    name = unused_name(documents, "new")
    new = documents.withColumn(name, replace(F.col(text)))
    columns = [F.col(name)["text"].alias(text) if c == text else F.col(f"`{c}`") for c in documents.columns]
    return new.select(*columns, *([F.col(name)["found"].alias(found)] if found else []))
