"""Keyed pseudonyms for personal data: each value is permuted within its own format.

A value is read as a number in the space of all values with the same format, and a Feistel network permutes that
space. So a card number stays a valid card number, a date stays a date, equal values stay equal across
documents, and whoever holds the key can turn them back.
"""

from __future__ import annotations

import datetime
import hashlib
import hmac
import math
import re
import string
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

ROUNDS = 10
ALPHABETS = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
HEX = (string.digits + "abcdef",)
DATE_FROM, DATE_DAYS = datetime.date(1900, 1, 1).toordinal(), 73_049  # up to the end of 2099


def feistel(value: int, size: int, key: bytes, tweak: bytes, inverse: bool = False) -> int:
    """A keyed permutation of range(size): Feistel over the next a x b grid, walked until it lands inside."""
    if size < 2:
        return value
    a = math.isqrt(size - 1) + 1
    b = -(-size // a)

    def mix(i: int, half: int, modulus: int) -> int:
        seed = hmac.digest(key, b"%d|%b|%d" % (i, tweak, half), "sha256")
        wide = modulus.bit_length() // 8 + 9
        while len(seed) < wide:
            seed += hashlib.sha256(seed).digest()
        return int.from_bytes(seed[:wide], "big") % modulus

    while True:
        left, right = divmod(value, b)  # left < a, right < b
        for i in reversed(range(ROUNDS)) if inverse else range(ROUNDS):
            sign = -1 if inverse else 1
            if i % 2:
                right = (right + sign * mix(i, left, b)) % b
            else:
                left = (left + sign * mix(i, right, a)) % a
        value = left * b + right
        if value < size:
            return value


def permute_text(value: str, key: bytes, kind: str, inverse: bool = False,
                 alphabets: tuple[str, ...] = ALPHABETS) -> str:
    """Permute characters within their own alphabets; characters outside these keep their places."""
    sets = [next((a for a in alphabets if c in a), "") for c in value]
    number, size = 0, 1
    for c, a in zip(value, sets):
        if a:
            number, size = number * len(a) + a.index(c), size * len(a)
    shape = "".join(a[0] if a else c for c, a in zip(value, sets))
    number = feistel(number, size, key, f"{kind}|{shape}".encode(), inverse)
    out = list(value)
    for i in reversed(range(len(value))):
        if sets[i]:
            number, digit = divmod(number, len(sets[i]))
            out[i] = sets[i][digit]
    return "".join(out)


def luhn_digit(digits: str) -> str:
    """The check digit that completes a card number."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def iban_valid(value: str) -> bool:
    joined = re.sub(r"\s", "", value)
    return int("".join(str(int(c, 36)) for c in joined[4:] + joined[:4])) % 97 == 1


def _card(value: str, key: bytes, inverse: bool) -> str | None:
    digits = re.sub(r"\D", "", value)
    if luhn_digit(digits[:-1]) != digits[-1]:
        return None
    body = permute_text(digits[:-1], key, "card", inverse)
    new = iter(body + luhn_digit(body))
    return re.sub(r"\d", lambda _: next(new), value)


def _iban(value: str, key: bytes, inverse: bool) -> str | None:
    if not iban_valid(value):
        return None
    joined = re.sub(r"\s", "", value)
    body = permute_text(joined[4:], key, "iban" + joined[:2], inverse)
    rest = int("".join(str(int(c, 36)) for c in body + joined[:2] + "00")) % 97
    new = iter(joined[:2] + f"{98 - rest:02d}" + body)
    return re.sub(r"\S", lambda _: next(new), value)


def _date(value: str, key: bytes, inverse: bool) -> str | None:
    parts = re.split(r"(\D)", value)
    year_first = len(parts[0]) == 4
    y, m, d = (int(parts[i]) for i in ((0, 2, 4) if year_first else (4, 2, 0)))
    try:
        day = datetime.date(y, m, d).toordinal() - DATE_FROM
    except ValueError:
        return None
    if not 0 <= day < DATE_DAYS:
        return None
    new = datetime.date.fromordinal(DATE_FROM + feistel(day, DATE_DAYS, key, b"date", inverse))
    shown = [f"{new.year:04d}", f"{new.month:02d}", f"{new.day:02d}"]
    return parts[1].join(shown if year_first else shown[::-1])


def _address(value: str, key: bytes, inverse: bool) -> str | None:
    parts = [int(x) for x in value.split(".")]
    if max(parts) > 255:
        return None
    number = feistel(int.from_bytes(bytes(parts), "big"), 1 << 32, key, b"address", inverse)
    return ".".join(map(str, number.to_bytes(4, "big")))


def _email(value: str, key: bytes, inverse: bool) -> str:
    name, at, host = value.rpartition("@")
    return permute_text(name, key, "email@" + host.lower(), inverse) + at + host


def _phone(value: str, key: bytes, inverse: bool) -> str:
    country = re.match(r"(?:\+\d{1,3}[ .-])?", value).group()
    return country + permute_text(value[len(country):], key, "phone" + country, inverse)


def _secret(value: str, key: bytes, inverse: bool) -> str:
    """Hexadecimal values stay hexadecimal."""
    for alphabet in (HEX, (HEX[0].upper(),)):
        if all(c in alphabet[0] for c in value):
            return permute_text(value, key, "hex", inverse, alphabet)
    return permute_text(value, key, "secret", inverse)


#: Kind, pattern and permutation, which gives None for a value that fails its check.
KINDS: tuple[tuple[str, str, Callable[[str, bytes, bool], str | None]], ...] = (
    ("email", r"[\w.%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", _email),
    ("iban", r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)", _iban),
    ("address", r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)", _address),
    ("date", r"(?<!\d)(?:\d{4}-\d{2}-\d{2}|\d{2}[./]\d{2}[./]\d{4})(?!\d)", _date),
    ("card", r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)", _card),
    ("phone", r"(?<!\w)(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]\d{3,4}[ .-]\d{3,4}(?!\w)|(?<!\w)\+\d{8,15}(?!\d)",
     _phone),
    ("secret", r"(?<![A-Za-z0-9])(?=[A-Za-z]*\d)(?=\d*[A-Za-z])[A-Za-z0-9]{32,}(?![A-Za-z0-9])", _secret),
)
FINDER = re.compile("|".join(f"(?P<{name}>{pattern})" for name, pattern, _ in KINDS))
PATTERNS = {name: re.compile(pattern) for name, pattern, _ in KINDS}
RARE = re.compile("[0-9@]+")
#: Every value has a digit or @ in nearly all its parts; wider gaps between such parts end a value.
GAP = 6
#: Groups of capitals, which can end an IBAN.
CAPITALS = re.compile(r"(?: [A-Z]{1,4}(?!\w))*")
#: No value reaches across these.
CELL = re.compile(r"[^\n\r\t,;|]+")
GROUP = re.compile(r"\w+|\W")
#: Cards are written in groups of four digits, or of four, six and the rest.
CARD_START = re.compile(r"\d{4}[ -]?\d{4}")
MORE_DIGITS = re.compile(r"[ .-]?\d")
#: A number that stands alone in the usual layout of a card.
LONE_CARD = re.compile(r"\d{4}([ -])\d{4}\1\d{4}\1\d{4}(?![ -]?\d)")
PERMUTE = {name: permute for name, _, permute in KINDS}
#: Characters of an IBAN by country.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BI": 27, "BR": 29,
    "BY": 28, "CH": 21, "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DJ": 27, "DK": 18, "DO": 28, "EE": 20, "EG": 29,
    "ES": 24, "FI": 18, "FK": 18, "FO": 18, "FR": 27, "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28,
    "HN": 28, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IQ": 23, "IS": 26, "IT": 27, "JO": 30, "KW": 30, "KZ": 20,
    "LB": 28, "LC": 32, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "LY": 25, "MC": 27, "MD": 24, "ME": 22, "MK": 19,
    "MN": 20, "MR": 27, "MT": 31, "MU": 30, "NI": 28, "NL": 18, "NO": 15, "OM": 23, "PK": 24, "PL": 28, "PS": 29,
    "PT": 25, "QA": 29, "RO": 24, "RS": 22, "RU": 33, "SA": 24, "SC": 31, "SD": 18, "SE": 24, "SI": 19, "SK": 24,
    "SM": 27, "SO": 23, "ST": 25, "SV": 28, "TL": 23, "TN": 24, "TR": 26, "UA": 29, "VA": 22, "VG": 24, "XK": 20,
    "YE": 30,
}
#: How often values are permuted again until the new text reads like the old one.
TRIES = 100


def _zones(text: str) -> Iterator[tuple[int, int]]:
    """Stretches from white space to white space that may hold a value; most of a text is none."""
    start = end = -1
    for found in RARE.finditer(text):
        if found.end() <= end:
            continue
        left, right = found.start(), found.end()
        while left > max(end, 0) and not text[left - 1].isspace():
            left -= 1
        while right < len(text) and not text[right].isspace():
            right += 1
        if end >= 0 and left - end > GAP:
            yield start, end
            start = left
        elif start < 0:
            start = left
        end = CAPITALS.match(text, right).end()
    if end >= 0:
        yield start, end


def _iban_end(text: str, start: int, end: int) -> int | None:
    """Where an IBAN from ``start`` ends by the length that its country has, if a group ends there."""
    places = [i for i in range(start, end) if text[i] != " "]
    length = IBAN_LENGTHS.get(text[start:start + 2], len(places) + 1)
    if length > len(places):
        return None
    at = places[length - 1] + 1
    return at if at == len(text) or not text[at].isalnum() else None


def _readings(text: str, start: int) -> Iterator[tuple[str, int]]:
    """Kinds and ends of the values that may start here, the likeliest first."""
    late = []
    for kind, pattern in PATTERNS.items():
        found = pattern.match(text, start)
        if not found:
            continue
        end = found.end()
        ends = [end]
        if kind in ("iban", "card"):
            ends += [i for i in range(end - 1, start, -1) if text[i] in " -" and pattern.fullmatch(text, start, i)]
        if kind == "iban" and (own := _iban_end(text, start, end)):
            ends.insert(0, own)
        # Other groups than those of cards are rather phone numbers if more digits follow.
        if kind == "card" and not CARD_START.match(text, start):
            whole = not MORE_DIGITS.match(text, end)
            late, ends = ends[whole:], ends[:whole]
        yield from ((kind, i) for i in ends)
    yield from (("card", i) for i in late)


def _values(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of every valid value.

    Where a check fails, shorter ends and other kinds are tried, then the search goes on after the first group. A
    mistyped card number, IBAN or address is no phone number, though parts of it may look like one.
    """
    values, at, mistyped = [], 0, 0
    while found := FINDER.search(text, at):
        start = found.start()
        for kind, end in _readings(text, start):
            if kind == "phone" and start < mistyped:
                continue
            if PERMUTE[kind](text[start:end], b"", False) is not None:
                values.append((start, end, kind))
                at = end
                break
            if kind == "address":
                mistyped = max(mistyped, end)
            elif kind == "iban":
                mistyped = max(mistyped, _iban_end(text, start, end) or 0)
            elif kind == "card" and (lone := LONE_CARD.match(text, start)):
                mistyped = max(mistyped, lone.end())
        else:
            at = GROUP.match(text, start).end()
    return values


def _frame(text: str, values: list[tuple[int, int, str]]) -> list[str]:
    """The kinds of the values and the text around them."""
    ends = [0, *[end for _, end, _ in values]]
    return [x for done, (start, _, kind) in zip(ends, values) for x in (text[done:start], kind)] + [text[ends[-1]:]]


def _replace(text: str, key: bytes, inverse: bool, counts: dict[str, int]) -> str:
    values = _values(text)
    if not values:
        return text
    for _, _, kind in values:
        counts[kind] = counts.get(kind, 0) + 1
    frame = _frame(text, values)
    new = [text[start:end] for start, end, _ in values]
    for _ in range(TRIES):
        # New digits can pass a check together with their neighbours; the way back needs the same values to be found.
        new = [PERMUTE[kind](value, key, inverse) or value for value, (_, _, kind) in zip(new, values)]
        out = "".join(x for pair in zip(frame[::2], [*new, ""]) for x in pair)
        if _frame(out, _values(out)) == frame:
            break
    return out


def pseudonymise(text: str, key: bytes, inverse: bool = False) -> tuple[str, dict[str, int]]:
    """The text with every valid value replaced, and how many values of each kind were."""
    counts: dict[str, int] = {}
    parts, done = [], 0
    for start, end in _zones(text):
        parts += [text[done:start], CELL.sub(lambda cell: _replace(cell.group(), key, inverse, counts), text[start:end])]
        done = end
    return "".join([*parts, text[done:]]), counts


def pseudonymise_texts(docs: DataFrame, key: bytes, text: str = "text", inverse: bool = False) -> DataFrame:
    """Replace personal data in each whole text; ``n_replaced`` counts the values by kind.

    Other columns stay as they are. A null text stays null with no counts; repeated values get the same
    pseudonym in every row, except next to digits with which it would read as another value: there it is permuted
    again. With ``inverse`` and the same key the original values come back; only in long rows of numbers side by
    side may no reading stay the same within ``TRIES``, and then some of that row don't.
    """
    counted = T.MapType(T.StringType(), T.IntegerType())
    schema = T.StructType([f for f in docs.schema if f.name != "n_replaced"]).add("n_replaced", counted)
    at = docs.drop("n_replaced").columns.index(text)

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [(None, {}) if x is None else pseudonymise(x, key, inverse) for x in batch.column(at).to_pylist()]
            columns = list(batch.columns)
            columns[at] = pa.array([t for t, _ in made], pa.string())
            counts = pa.array([list(c.items()) for _, c in made], pa.map_(pa.string(), pa.int32()))
            yield pa.RecordBatch.from_arrays([*columns, counts], names=[*batch.schema.names, "n_replaced"])
    return docs.drop("n_replaced").mapInArrow(mapped, schema)
