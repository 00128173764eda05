"""Format-preserving pseudonyms for personal data.

Numbers and dates are found by pattern, validated (check digits, ranges, the
calendar) and replaced by another valid value of the same format. The replacement
is a Feistel permutation under a secret key, so a value has the same pseudonym in every
document, different values never share one, and the holder of the key can restore them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from datetime import date
from functools import lru_cache
from hashlib import blake2b
from math import isqrt, prod
from secrets import token_hex

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8
KEY_CONF = "parcelwatch.pseudonym.key"
#: Pseudonyms that a worker remembers.
REMEMBERED = 100_000

DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
HEX = "0123456789abcdef"
#: Dates from the first to before the second day are permuted among each other.
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal()

#: Country codes of phone numbers; those not listed have three digits.
_COUNTRY = r"(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
#: Cards, addresses, dates and social security numbers, which a phone number before them doesn't take in.
_NEXT = "|".join([
    r"\d{13}", r"\d{4}(?:[ -]\d{4}){3}(?:(?:[ -]\d{4}){4})*(?![ -]\d{4}(?!\d))", r"\d{4}[ -]\d{6}[ -]\d{4}", r"\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    r"\d{1,2}[/.]\d{1,2}[/.]\d{4}", r"\d{1,2}/\d{2}(?!\d)", r"\d{4}-\d{2}-\d{2}", r"\d{3}-\d{2}-\d{4}",
])

PATTERNS = {
    # the part before the @ has 64 characters at most, which also keeps long unbroken texts quick to search
    "email": r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "credential": r"(?i:\b(?:password|passwd|pwd|secret|token|api_?key)\s*[=:]\s*[\"']?)[^\s\"'<>]{6,}",
    "access_key": r"\bA(?:KIA|SIA)[0-9A-Z]{16}\b",
    "secret": r"\b[0-9a-f]{32,64}\b",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "date": r"(?<![\d.-])(?:\d{4}-\d{2}-\d{2}|\d{1,2}([/.])\d{1,2}\1\d{4})(?![\d-])",
    "ip": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": r"(?<![\w+])(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    rf"|\+[1-9](?:\d|(?: (?!{_NEXT})|[.()/-]){{1,3}}\d){{7,15}})(?!\d)",
    # more digits than a card has, as other numbers may stand beside it
    "card": r"(?<![\d-])\d(?:[ -]?\d){12,37}(?![\d-])",
}
#: What one value looks like, for kinds whose pattern may take in words or numbers beside it.
ONE = {"card": re.compile(r"\d(?:[ -]?\d){12,18}"), "iban": re.compile(PATTERNS["iban"])}
_USUAL_CARD = re.compile(r"\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}[ -]\d{6}[ -]\d{4,5}")
_PHONE_HEAD = re.compile(rf"\+{_COUNTRY}(?:[ .-]?\(0\))?")
_GROUP = re.compile(r"[^\W_]+")
_ANY = re.compile("|".join(f"(?P<{k}>{p})" for k, p in PATTERNS.items()).replace(r"\1", "(?:[/.])"))
_CREDENTIAL = re.compile(r"""(?s)([^=:]*[=:]\s*["']?)(.*)""")
_HEX = re.compile(r"[0-9a-f]{16,}")
_HINT = re.compile(r"[0-9@=:]")


def permute(value: int, size: int, key: bytes, label: str, back: bool = False) -> int:
    """A keyed permutation of 0 .. size - 1; ``back`` undoes it.

    The value is split into two digits of nearly equal range, which a Feistel network
    mixes; results out of range are permuted again.
    """
    a = isqrt(size - 1) + 1
    b = -(-size // a)

    def mixed(number: int, half: int) -> int:
        text = f"{label}|{size}|{number}|{half}".encode()
        return int.from_bytes(blake2b(text, key=key, digest_size=40).digest(), "big")

    while True:
        left, right = divmod(value, b)
        for number in reversed(range(ROUNDS)) if back else range(ROUNDS):
            sign = -1 if back else 1
            if number % 2:
                right = (right + sign * mixed(number, left)) % b
            else:
                left = (left + sign * mixed(number, right)) % a
        value = left * b + right
        if value < size:
            return value


def permute_text(text: str, key: bytes, label: str, back: bool = False, alphabets: tuple[str, ...] = (DIGITS, LOWER, UPPER)) -> str:
    """``text`` with each character replaced by one of its own alphabet; others stay."""
    own = [next((x for x in alphabets if c in x), c) for c in text]
    value = 0
    for c, alphabet in zip(text, own):
        value = value * len(alphabet) + alphabet.index(c)
    size = prod(map(len, own))
    value = permute(value, size, key, label, back) if size > 1 else 0
    out = []
    for alphabet in reversed(own):
        value, i = divmod(value, len(alphabet))
        out.append(alphabet[i])
    return "".join(reversed(out))


def _refill(text: str, characters: str) -> str:
    """``text`` with its letters and digits taken from ``characters`` in turn."""
    fresh = iter(characters)
    return "".join(next(fresh) if c.isalnum() else c for c in text)


def luhn_digit(digits: str) -> str:
    """The check digit that completes a card number."""
    total = sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _iban_check(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02d}"


def _card(text: str, key: bytes, back: bool) -> str | None:
    digits = re.sub(r"\D", "", text)
    if luhn_digit(digits[:-1]) != digits[-1]:
        return None
    body = permute_text(digits[:-1], key, "card", back)
    return _refill(text, body + luhn_digit(body))


def _iban(text: str, key: bytes, back: bool) -> str | None:
    plain = text.replace(" ", "")
    if _iban_check(plain[:2], plain[4:]) != plain[2:4]:
        return None
    account = permute_text(plain[4:], key, "iban", back)
    return _refill(text, plain[:2] + _iban_check(plain[:2], account) + account)


def _ip(text: str, key: bytes, back: bool) -> str | None:
    parts = [int(x) for x in text.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, permute(int.from_bytes(bytes(parts), "big"), 2**32, key, "ip", back).to_bytes(4, "big")))


def _date(text: str, key: bytes, back: bool) -> str | None:
    """Day, month and year in this order, unless the year leads or only month, day and year make a real day.

    The new date is one that reads the same way and has as many digits in each place.
    """
    mark = next(c for c in text if not c.isdigit())
    parts = text.split(mark)
    if len(parts[0]) == 4:
        year, month, day = map(int, parts)
        widths, swapped = (2, 2), False
    else:
        day, month, year = map(int, parts)
        widths, swapped = (len(parts[0]), len(parts[1])), month > 12 and mark == "/"
        if swapped:
            day, month = month, day
    try:
        number = date(year, month, day).toordinal() - FIRST_DAY
    except ValueError:
        return None

    def written(day: date) -> tuple[int, int]:
        return (day.month, day.day) if swapped else (day.day, day.month)

    def fits(day: date) -> bool:
        one_digit = 1 in widths
        return not (swapped and day.day <= 12) and not any(one_digit and (value < 10) != (width == 1) for value, width in zip(written(day), widths))

    if not 0 <= number < LAST_DAY - FIRST_DAY or not fits(date.fromordinal(FIRST_DAY + number)):
        return None
    while True:
        number = permute(number, LAST_DAY - FIRST_DAY, key, "date", back)
        new = date.fromordinal(FIRST_DAY + number)
        if fits(new):
            break
    return new.isoformat() if mark == "-" else mark.join([*(f"{x:0{w}d}" for x, w in zip(written(new), widths)), f"{new.year}"])


def _phone(text: str, key: bytes, back: bool) -> str | None:
    """The country code stays; one number written in several ways keeps one pseudonym."""
    head = _PHONE_HEAD.match(text)
    start = head.end() if head else 0
    digits = re.sub(r"\D", "", text[start:])
    # North American numbers have ten digits
    if not (10 if text[:2] == "+1" else 7) <= len(digits) <= 14:
        return None
    return text[:start] + _refill(text[start:], permute_text(digits, key, "phone", back))


def _ssn(text: str, key: bytes, back: bool) -> str | None:
    if text[:3] in ("000", "666") or text[0] == "9" or text[4:6] == "00" or text[7:] == "0000":
        return None
    value = ((int(text[:3]) - 1 - (text[:3] > "666")) * 99 + int(text[4:6]) - 1) * 9999 + int(text[7:]) - 1
    rest, serial = divmod(permute(value, 898 * 99 * 9999, key, "ssn", back), 9999)
    area, group = divmod(rest, 99)
    return f"{area + 1 + (area + 1 >= 666):03d}-{group + 1:02d}-{serial + 1:04d}"


def _credential(text: str, key: bytes, back: bool) -> str:
    """Hexadecimal values stay hexadecimal, and others don't become so."""
    name, value = _CREDENTIAL.match(text).groups()
    is_hex = _HEX.fullmatch(value)
    alphabets = (HEX,) if is_hex else (DIGITS, LOWER, UPPER)
    value = permute_text(value, key, "credential", back, alphabets)
    while not is_hex and _HEX.fullmatch(value):
        value = permute_text(value, key, "credential", back, alphabets)
    return name + value


def _email(text: str, key: bytes, back: bool) -> str:
    name, domain = text.rsplit("@", 1)
    return f"{permute_text(name, key, f'email@{domain.lower()}', back)}@{domain}"


REPLACE: dict[str, Callable[[str, bytes, bool], str | None]] = {
    "email": _email,
    "credential": _credential,
    "access_key": lambda text, key, back: text[:4] + permute_text(text[4:], key, "access_key", back, (DIGITS + UPPER,)),
    "secret": lambda text, key, back: permute_text(text, key, "secret", back, (HEX,)),
    "iban": _iban,
    "date": _date,
    "ip": _ip,
    "ssn": _ssn,
    "phone": _phone,
    "card": _card,
}


@lru_cache(maxsize=REMEMBERED)
def pseudonym(kind: str, text: str, key: bytes, back: bool = False) -> str | None:
    """Another value of the same kind and format, or None if ``text`` is not a valid one."""
    return REPLACE[kind](text, key, back)


def _parts(text: str, match: re.Match) -> list[tuple[int, int]]:
    """Where a value may stand within a match: whole groups, the likeliest first.

    Cards in a usual layout come before others, and what cuts no date or address (``12/27``, ``10.0.0.1``) before all.
    """
    one = ONE.get(match.lastgroup)
    if one is None:
        return [match.span()]
    groups = [x.span() for x in _GROUP.finditer(text, *match.span())]
    parts = [(start, stop) for i, (start, _) in enumerate(groups) for _, stop in groups[i:] if one.fullmatch(text[start:stop])]

    def rank(part: tuple[int, int]) -> tuple:
        start, stop = part
        cuts = bool(re.match(r"[./]\d", text[stop : stop + 2]) or re.match(r"\d[./]", text[max(start - 2, 0) : start]))
        return cuts, not _USUAL_CARD.fullmatch(text[start:stop]), start, -stop

    return sorted(parts, key=rank)


def _found(text: str, key: bytes, back: bool, start: int, stop: int) -> Iterator[tuple[int, int, str, str]]:
    """Start, stop, kind and pseudonym of each valid value, in order."""
    while match := _ANY.search(text, start, stop):
        kind = match.lastgroup
        tried = ((a, b, pseudonym(kind, text[a:b], key, back)) for a, b in _parts(text, match))
        first, last, new = next((x for x in tried if x[2] is not None), (0, 0, None))
        if new is None:
            # another value may start at the next group of this one
            groups = _GROUP.finditer(text, *match.span())
            start = next((x.start() for x in groups if x.start() > match.start()), match.end())
            continue
        if first > match.start():
            yield from _found(text, key, back, match.start(), first)
        yield first, last, kind, new
        start = last


def _replaced(text: str, found: Iterable[tuple[int, int, str, str]]) -> tuple[str, list[dict]]:
    parts, spans, end, length = [], [], 0, 0
    for start, stop, kind, new in found:
        parts += [text[end:start], new]
        length += start - end
        spans.append({"kind": kind, "start": length, "stop": length + len(new)})
        length += len(new)
        end = stop
    return "".join([*parts, text[end:]]), spans


def pseudonymize_text(text: str, key: bytes, back: bool = False) -> tuple[str, list[dict]]:
    """``text`` with pseudonyms, and what was replaced: kind, start and stop in the new text."""
    if not _HINT.search(text):
        return text, []
    return _replaced(text, _found(text, key, back, 0, len(text)))


def restore_text(text: str, spans: list[dict], key: bytes) -> tuple[str, list[dict]]:
    """The original of a text whose pseudonyms stand at ``spans``."""
    places = ((x["start"], x["stop"], x["kind"]) for x in spans)
    return _replaced(text, ((a, b, kind, pseudonym(kind, text[a:b], key, True)) for a, b, kind in places))


def pseudonymize(docs: DataFrame, key: str, back: bool = False) -> DataFrame:
    """``docs`` with pseudonyms in ``text``, and ``pseudonyms`` (kind, start and stop of each).

    Whole texts are searched; null texts stay null, and what fails its validation
    stays. Not looked for are IPv6 addresses, IBANs in lower case and phone numbers without a plus sign that
    aren't written in groups of three, three and four digits. ``back`` restores the original values with the same key, at the places that
    ``pseudonyms`` names. Without that column they are searched for, and numbers side by
    side can be taken for another one. Each row stands for itself, so repeated rows get
    equal results. Other columns pass through.
    """
    secret = blake2b(key.encode(), digest_size=32).digest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))
        for batch in batches:
            texts = batch["text"].to_pylist()
            if placed:
                done = [(None, []) if x is None else restore_text(x, y or [], secret) for x, y in zip(texts, batch["pseudonyms"].to_pylist())]
            else:
                done = [(None, []) if x is None else pseudonymize_text(x, secret, back) for x in texts]
            columns = {name: batch[name] for name in batch.schema.names if name != "pseudonyms"}
            columns |= {"text": pa.array([x[0] for x in done], pa.string()), "pseudonyms": pa.array([x[1] for x in done], spans)}
            yield pa.RecordBatch.from_pydict(columns)

    plain = docs.drop("pseudonyms")
    added = F.lit(None).cast("array<struct<kind:string,start:int,stop:int>>")
    schema = plain.withColumn("pseudonyms", added).schema
    placed = back and "pseudonyms" in docs.columns and docs.schema["pseudonyms"].dataType == schema["pseudonyms"].dataType
    return (docs if placed else plain).mapInArrow(run, schema)


def pseudonyms_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with pseudonyms for its personal data.

    The key is the session's setting ``parcelwatch.pseudonym.key``; without one a new key is made, which links
    values within this run only.
    """
    key = spark.conf.get(KEY_CONF, None) or token_hex(32)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return pseudonymize(docs, key).withColumn("n_pseudonyms", F.size("pseudonyms"))
