"""Pseudonyms that keep the format of personal values and link equal ones.

Card and account numbers, telephone numbers, internet addresses, mail addresses,
secret tokens and calendar dates are recognised and validated, and then permuted
among the values of their own format by a keyed Feistel network. A card number
keeps its length and whether its check digit holds, a date becomes a date, a
address an address. The permutation depends on the key and the value alone, so
a value has the same pseudonym in every text, and whoever has the key can undo it.

Defined cases: null texts stay null; texts without such values stay as they are;
numbers and dates that fail validation (an address part over 255, 31 February)
stay as well, as do 13 digits in a row without a valid check digit; of values that
stand side by side each has its own pseudonym; a value may be of any length.
"""

from __future__ import annotations

import datetime
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tablewright.llm.words import BoundedCache

ROUNDS = 8
#: Characters of a mail name that are permuted as one number; real names are shorter.
PART = 512
_FIRST_DAY = datetime.date(1900, 1, 1).toordinal()
_DAYS = datetime.date(2100, 1, 1).toordinal() - _FIRST_DAY
_LETTERS = "abcdefghijklmnopqrstuvwxyz"
_VALUES = re.compile(
    r"(?<![A-Za-z0-9._%+-])(?P<mail>[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})"
    r"|(?<![\w.])(?P<address>\d{1,3}(?:\.\d{1,3}){3})(?!\w|\.\d)"
    r"|(?<!\w)(?P<date>\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4})(?![\w/-])"
    r"|(?P<phone>\+\d{1,3}[ -]?(?:\(\d{1,4}\)|\d{1,4})(?:[ -]?\d{2,4}){2,4})(?!\w)"
    r"|(?<![\w-])(?P<card>\d(?:[ -]?\d){12,18})(?![\w-])"
    r"|(?<!\w)(?P<token>(?=[0-9A-Fa-f]*\d)(?=[0-9A-Fa-f]*[A-Fa-f])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64}))(?!\w)")
#: What follows when a number was cut out of an address, a decimal, a date or a mail address.
_CUT = re.compile(r"[./-]\d|[\w.%+-]*@")
_CARD_FORMS = re.compile(r"\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}(?:\1\d{3})?|\d{4}([ -])\d{6}\2\d{4,5}")


def _end(text: str, match: re.Match) -> int:
    """Where a value ends. Telephone and card numbers may have taken groups of digits from what follows.

    Only forms are looked at that pseudonyms keep, so that values are found again when they are undone.
    """
    kind, start = match.lastgroup, match.start()
    if kind not in ("phone", "card"):
        return match.end()

    def rank(end: int) -> tuple[bool, bool, bool, int]:
        value = text[start:end]
        usual = _CARD_FORMS.fullmatch(value) if kind == "card" else value[1] == "1" and size[end] == 11
        apart = not text[end + 1 : end + 2].isdigit() or _VALUES.match(text, end + 1)
        return bool(usual), not _CUT.match(text, end), bool(apart), end

    size = {start + run.end(): sum(c.isdigit() for c in match[0][: run.end()]) for run in re.finditer(r"\d+", match[0])}
    least, most = (13, 19) if kind == "card" else (7 + _country(match[0]), 15)
    ends = [end for end, n in size.items() if least <= n <= most]
    if kind == "card":
        ends = [end for end in ends if not _CUT.match(text, end)] or ends
    return max(ends, key=rank, default=match.end())


def _mixed(message: bytes, key: bytes, size: int) -> bytes:
    """``size`` bytes that depend on all of the message; long ones are drawn from several digests."""
    if size <= 64:
        return hashlib.blake2b(message, key=key, digest_size=size).digest()
    seed = hashlib.blake2b(message, key=key).digest()
    return b"".join(hashlib.blake2b(seed + i.to_bytes(8, "little"), key=key).digest() for i in range(-(-size // 64)))


def _country(value: str) -> int:
    """Digits of a telephone number's country code: those before the first gap, or by its first digit."""
    size = len(re.match(r"\+(\d+)", value)[1])
    return size if size <= 3 else 1 if value[1] in "17" else 2


def permuted(value: int, size: int, key: bytes, kind: str, back: bool = False) -> int:
    """A keyed permutation of the numbers below ``size``, undone with ``back``.

    A balanced Feistel network over the next even number of bits, walked until
    the result is below ``size`` again.
    """
    half = max((size - 1).bit_length() + 1, 2) // 2
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for turn in reversed(range(ROUNDS)) if back else range(ROUNDS):
            source = left if back else right
            change = int.from_bytes(_mixed(f"{kind}|{size}|{turn}|{source}".encode(), key, (half + 7) // 8 + 8), "little") & mask
            left, right = (right ^ change, left) if back else (right, left ^ change)
        value = left << half | right
        if value < size:
            return value


def check_digit(digits: str) -> int:
    """The last digit that makes ``digits`` a valid card number."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return -total % 10


def _laid(digits: str, shape: str) -> str:
    """``digits`` in the places that ``shape`` has digits in."""
    rest = iter(digits)
    return "".join(next(rest) if c.isdigit() else c for c in shape)


def pseudonym(kind: str, value: str, key: bytes, back: bool = False) -> str | None:
    """The pseudonym of a value of this kind, or None if the value is not valid."""
    digits = re.sub(r"\D", "", value)
    if kind == "card":
        body, own = digits[:-1], int(digits[-1])
        if len(value) == 13 and check_digit(body) != own:
            return None  # a time in milliseconds, most likely
        other = permuted(int(body), 10 ** len(body), key, "card", back)
        new = str(other).zfill(len(body))
        return _laid(new + str((check_digit(new) + own - check_digit(body)) % 10), value)
    if kind == "phone":
        country = _country(value)
        rest = digits[country:]
        if len(rest) < 7:
            return None
        new = permuted(int(rest), 10 ** len(rest), key, "phone", back)
        return _laid(digits[:country] + str(new).zfill(len(rest)), value)
    if kind == "address":
        parts = [int(x) for x in value.split(".")]
        if max(parts) > 255:
            return None
        new = permuted(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "address", back)
        return ".".join(map(str, new.to_bytes(4, "big")))
    if kind == "date":
        form = "%Y-%m-%d" if value[4] == "-" else "%d/%m/%Y"
        try:
            day = datetime.datetime.strptime(value, form).date().toordinal() - _FIRST_DAY
        except ValueError:
            return None
        if not 0 <= day < _DAYS:
            return None
        new = datetime.date.fromordinal(permuted(day, _DAYS, key, "date", back) + _FIRST_DAY)
        return new.strftime(form)
    if kind == "token":
        new = permuted(int(value, 16), 16 ** len(value), key, "token", back)
        shown = f"{new:0{len(value)}x}"
        return shown.upper() if value.isupper() else shown
    name, at, host = value.partition("@")
    return "".join(_renamed(name[i : i + PART], key, back) for i in range(0, len(name), PART)) + at + host


def _renamed(name: str, key: bytes, back: bool) -> str:
    """Letters become letters and digits digits, all of them as one number."""
    size, number = 1, 0
    for c in name:
        base = 10 if c.isdigit() else 26 if c.isalpha() else 1
        size, number = size * base, number * base + (int(c) if base == 10 else _LETTERS.index(c.lower()) if base == 26 else 0)
    number, out = permuted(number, size, key, "mail", back), []
    for c in reversed(name):
        if c.isdigit():
            number, new = divmod(number, 10)
            out.append(str(new))
        elif c.isalpha():
            number, new = divmod(number, 26)
            out.append(_LETTERS[new].upper() if c.isupper() else _LETTERS[new])
        else:
            out.append(c)
    return "".join(reversed(out))


def pseudonymised(text: str, key: bytes, back: bool = False, known: dict | None = None) -> tuple[str, int]:
    """The text with pseudonyms, and how many values were replaced."""
    known = BoundedCache(lambda x: pseudonym(*x, key, back)) if known is None else known
    count, done, out = 0, 0, []
    while match := _VALUES.search(text, done):
        end = _end(text, match)
        value = text[match.start() : end]
        other = known[match.lastgroup, value]
        count += other is not None
        out += [text[done : match.start()], value if other is None else other]
        done = end
    return "".join([*out, text[done:]]), count


def with_pseudonyms(docs: DataFrame, key: bytes, text_col: str = "text", count_col: str = "n_pseudonyms") -> DataFrame:
    """``docs`` with the values in ``text_col`` replaced and counted in ``count_col``."""
    rest = docs.drop(count_col)
    place = rest.columns.index(text_col)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = BoundedCache(lambda x: pseudonym(*x, key))
        for batch in batches:
            known.trim()
            new = [(None, 0) if t is None else pseudonymised(t, key, known=known) for t in batch.column(place).to_pylist()]
            columns = list(batch.columns)
            columns[place] = pa.array([t for t, _ in new], columns[place].type)
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array([n for _, n in new], pa.int32())], [*batch.schema.names, count_col])

    return rest.mapInArrow(rows, T.StructType([*rest.schema.fields, T.StructField(count_col, T.IntegerType())]))
