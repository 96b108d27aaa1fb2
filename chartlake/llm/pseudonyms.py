"""Replace PII with keyed, format-preserving pseudonyms that pass the same validation.

A pseudonym depends only on the key and the value, so equal values map consistently across
documents, runs and formats without a lookup table or shuffle. Distinct values never collide.

| Kind | Validation | Preserved |
| --- | --- | --- |
| email | has a local part and a domain | domain; letter case; letter and digit positions |
| iban | valid check digits | country code; letter and digit positions |
| phone | North American or starts with + | first digit after a +, and any before the last ten |
| ip | valid IPv4 address | number of digits in each octet |
| ssn | all three groups are in issued ranges | digit grouping |
| date | valid date from 1900 to 2099 | order of year, month and day |
| card | 13 to 19 digits and passes the Luhn check | first digit |
"""

import re
import string
from collections.abc import Callable, Iterable
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.llm.feistel import FeistelCipher
from chartlake.llm.texts import find_matching_texts, map_text_batches
from chartlake.operators.frames import unique_column_name

_FIRST_DAY = date(1900, 1, 1).toordinal()
_END_DAY = date(2100, 1, 1).toordinal()
_DATE_FORMATS = {"-": "%Y-%m-%d", ".": "%d.%m.%Y", "/": "%m/%d/%Y"}
_OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_SSN_GROUPS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)

_PII_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"


def pseudonymize(docs: DataFrame, key: bytes, reveal: bool = False) -> DataFrame:
    """Pseudonymize PII in ``text`` and list each span's ``kind``, ``start`` and ``end`` in ``pii``.

    Text length is preserved, so the spans (in code points) apply to both input and output. Matches
    that fail validation are left unchanged. Set ``reveal`` with the same key to restore the
    original values.

    Null or empty texts are returned unchanged with no spans. Rows are processed independently. All
    columns are preserved, except that an existing ``pii`` column is overwritten.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    cipher = FeistelCipher(key, reveal)

    def replace_batch(texts: pa.Array) -> list:
        new_texts = [None] * len(texts)
        spans = [[] for _ in range(len(texts))]
        for row, text in find_matching_texts(texts, r"\d\d|\d\.\d|\+\d|@"):
            new_texts[row], spans[row] = _replace_pii(text, cipher)
        return [new_texts, spans]

    result = unique_column_name("result", docs)
    replaced = docs.withColumn(
        result, map_text_batches(replace_batch, f"text string, pii {_PII_SPANS_TYPE}")
    )
    columns = {
        "text": F.coalesce(F.col(result)["text"], "text"),
        "pii": F.col(result)["pii"],
    }
    return replaced.withColumns(columns).drop(result)


def _replace_pii(
    text: str, cipher: FeistelCipher
) -> tuple[str, list[tuple[str, int, int]]]:
    spans = []

    def replace_match(match: re.Match) -> str:
        _, pseudonymize_value = _PII_TYPES[match.lastgroup]
        pseudonym = pseudonymize_value(match[0], cipher)
        if pseudonym:
            spans.append((match.lastgroup, *match.span()))
        return pseudonym or match[0]

    return _PII_REGEX.sub(replace_match, text), spans


def _pseudonymize_email(value: str, cipher: FeistelCipher) -> str:
    local_part, _, domain = value.partition("@")
    symbols = _symbols(local_part)
    permuted = _permute_symbols(f"email {domain.lower()}", symbols.upper(), cipher)
    cased = (
        b.lower() if a.islower() else b for a, b in zip(symbols, permuted, strict=True)
    )
    return f"{_replace_alphanumerics(local_part, cased)}@{domain}"


def _pseudonymize_iban(value: str, cipher: FeistelCipher) -> str | None:
    symbols = _symbols(value)
    country = symbols[:2]
    check_digits = symbols[2:4]
    account = symbols[4:]
    if check_digits != _iban_check_digits(country, account):
        return None
    account = _permute_symbols(f"iban {country}", account, cipher)
    return _replace_alphanumerics(
        value, country + _iban_check_digits(country, account) + account
    )


def _pseudonymize_phone(value: str, cipher: FeistelCipher) -> str:
    digits = _symbols(value)
    prefix_len = max(len(digits) - 10, value.startswith("+"))
    return _replace_alphanumerics(
        value,
        digits[:prefix_len] + _permute_symbols("phone", digits[prefix_len:], cipher),
    )


def _pseudonymize_ip(value: str, cipher: FeistelCipher) -> str | None:
    return _permute_groups(
        "ip", value, [_OCTET_RANGES[len(octet)] for octet in value.split(".")], cipher
    )


def _pseudonymize_ssn(value: str, cipher: FeistelCipher) -> str | None:
    return _permute_groups("ssn", value, _SSN_GROUPS, cipher)


def _pseudonymize_date(value: str, cipher: FeistelCipher) -> str | None:
    date_format = _DATE_FORMATS[value.strip(string.digits)[0]]
    try:
        ordinal = datetime.strptime(value, date_format).toordinal()
    except ValueError:
        return None
    if not _FIRST_DAY <= ordinal < _END_DAY:
        return None
    (ordinal,) = cipher.choices("date", [ordinal], [range(_FIRST_DAY, _END_DAY)])
    return date.fromordinal(ordinal).strftime(date_format)


def _pseudonymize_card(value: str, cipher: FeistelCipher) -> str | None:
    digits = _symbols(value)
    if digits[-1] != _luhn_check_digit(digits[:-1]):
        return None
    payload = digits[0] + _permute_symbols(f"card {digits[0]}", digits[1:-1], cipher)
    return _replace_alphanumerics(value, payload + _luhn_check_digit(payload))


def _luhn_check_digit(payload: str) -> str:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in payload[::-2])
    return str(-(sum(doubled) + sum(map(int, payload[-2::-2]))) % 10)


def _iban_check_digits(country: str, account: str) -> str:
    number = int("".join(str(int(symbol, 36)) for symbol in f"{account}{country}00"))
    return f"{98 - number % 97:02}"


def _permute_symbols(tweak: str, symbols: str, cipher: FeistelCipher) -> str:
    """Apply the cipher, preserving each character's class (digit or uppercase letter)."""
    domains = [
        string.digits if symbol.isdigit() else string.ascii_uppercase
        for symbol in symbols
    ]
    return "".join(cipher.choices(tweak, symbols, domains))


def _permute_groups(
    tweak: str, value: str, domains: list, cipher: FeistelCipher
) -> str | None:
    """Permute digit groups within their domains, preserving width. Return None if out of range."""
    groups = re.findall(r"\d+", value)
    if not all(
        int(group) in domain for group, domain in zip(groups, domains, strict=True)
    ):
        return None
    numbers = cipher.choices(tweak, list(map(int, groups)), domains)
    return _replace_alphanumerics(
        value, "".join(map(str.zfill, map(str, numbers), map(len, groups)))
    )


def _symbols(value: str) -> str:
    return "".join(filter(str.isalnum, value))


def _replace_alphanumerics(value: str, symbols: Iterable[str]) -> str:
    """Replace the alphanumeric characters in ``value`` with ``symbols``, preserving separators."""
    replacements = iter(symbols)
    return "".join(
        next(replacements) if character.isalnum() else character for character in value
    )


# Maps each PII type to its regex and pseudonymizer, which returns None for invalid values. Patterns
# only distinguish character classes, which pseudonyms preserve, so ``reveal`` finds the same spans.
_PII_TYPES: dict[str, tuple[str, Callable[[str, FeistelCipher], str | None]]] = {
    "email": (
        r"[\w.%+-]{1,64}@(?:[A-Za-z\d-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    "iban": (
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)",
        _pseudonymize_iban,
    ),
    "phone": (
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+\d(?:[ -]?\d){7,14}",
        _pseudonymize_phone,
    ),
    "ip": (r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)", _pseudonymize_ip),
    "ssn": (r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    "date": (r"\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4}", _pseudonymize_date),
    "card": (
        r"(?<!\d\.)\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
        _pseudonymize_card,
    ),
}
_PII_PATTERN = "|".join(
    f"(?P<{kind}>{pattern})" for kind, (pattern, _) in _PII_TYPES.items()
)

# A match must not be adjacent to a letter or digit, except for a time component following a date.
_PII_REGEX = re.compile(
    rf"(?<![^\W_])(?:{_PII_PATTERN})(?:(?![^\W_])|(?=[A-Z]\d\d:))", re.ASCII
)
