"""Parsers that expand an anchor match into the surrounding PII span and validate it.

Each parser takes the text, the anchor offsets ``[begin, after)``, and ``floor``, the offset already
consumed for its PII kind. It returns the span it consumed, valid or not, and anchors inside that
span are then skipped. As a result, matches of the same kind never overlap, a rejected candidate is
not rescanned from the middle, and parsing runs in linear time.
"""

from __future__ import annotations

import ipaddress
import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

_DIGITS = frozenset(string.digits)
_LETTERS = frozenset(string.ascii_letters)
_ALPHANUMERIC = _DIGITS | _LETTERS
_EMAIL_LOCAL_CHARS = _ALPHANUMERIC | set("._%+-")
_DOMAIN_LABEL_CHARS = _ALPHANUMERIC | {"-"}
_HANDLE_CHARS = _ALPHANUMERIC | {"_"}
_PHONE_CHARS = _DIGITS | set(" ().-")
_IPV6_CHARS = frozenset(string.hexdigits + ":.")
_URL_CHARS = _ALPHANUMERIC | set("-._~:/?#@!$&*+,;=%")
_SECRET_CHARS = _ALPHANUMERIC | set("-._~/+=!@#$%^&*?")
_QUOTES = frozenset("\"'")
_VALUE_SEPARATORS = frozenset(" \t.:#=")

# Words allowed between a keyword and its identifier, as in "account no. 12345".
_FILLER_WORDS = ("number", "no", "nr", "id", "is")
# URL paths and query parameters that identify an individual.
_PERSONAL_PATHS = ("/~", "/@", "/u/", "/user/", "/users/", "/profile/", "/people/")
_PERSONAL_PARAMETERS = ("user", "username", "uid", "email", "token", "session", "key")


class ParseResult(NamedTuple):
    start: int
    end: int
    is_valid: bool


class PiiKind(NamedTuple):
    """A PII kind, defined by its lowercase anchors and the parser that expands them."""

    anchors: Sequence[str]
    parse: Callable[[str, int, int, int], ParseResult]


def email(text: str, begin: int, after: int, floor: int) -> ParseResult:
    """Parse an email address: a local part, ``@``, and a domain with at least two labels."""
    start = _find_run_start(text, begin, _EMAIL_LOCAL_CHARS, floor)
    labels, end = _scan_delimited_runs(text, after, _DOMAIN_LABEL_CHARS, ".")
    if start == begin or len(labels) < 2:
        # Consume only the anchor: the rejected domain may be the local part of the next address.
        return ParseResult(begin, after, False)
    return ParseResult(start, end, True)


def ip(text: str, begin: int, after: int, floor: int) -> ParseResult:
    """Parse an IPv4 address: four dot-separated octets, each at most 255."""
    start = _find_run_start(text, begin, _DIGITS, floor)
    octets, end = _scan_delimited_runs(text, start, _DIGITS, ".", most=4)
    in_range = all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255 for octet in octets
    )
    return ParseResult(start, end, in_range and len(octets) == 4)


def card(text: str, begin: int, after: int, floor: int) -> ParseResult:
    """Parse 12 to 19 Luhn-valid card digits, optionally grouped by single spaces or hyphens."""
    groups, end = _scan_delimited_runs(text, begin, _DIGITS, " -")
    digits = "".join(groups)
    return ParseResult(begin, end, 12 <= len(digits) <= 19 and _passes_luhn(digits))


def phone(text: str, begin: int, after: int, floor: int) -> ParseResult:
    """Parse an international phone number: ``+`` followed by 9 to 15 digits in any grouping."""
    digit_count, end = _scan_phone_digits(text, begin + 1)
    return ParseResult(begin, end, 9 <= digit_count <= 15)


def local_phone(text: str, begin: int, after: int, floor: int) -> ParseResult:
    """Parse a phone number of 7 to 15 digits, with no country code, following a keyword."""
    start = _find_value_start(text, after)
    digit_count, end = _scan_phone_digits(text, start)
    return ParseResult(
        start, end, _is_whole_word(text, begin, after) and 7 <= digit_count <= 15
    )


def ipv6(text: str, begin: int, after: int, floor: int) -> ParseResult:
    """Parse an IPv6 address, requiring one four-digit group to exclude code such as ``1::2``."""
    start = _find_run_start(text, begin, _IPV6_CHARS, floor)
    end = _find_run_end(text, after, _IPV6_CHARS)
    if text[start - 1 : start].isalnum():
        start = after
    address = text[start:end].rstrip(".")
    if address.count(":") < 2 or 4 not in map(len, address.split(":")):
        return ParseResult(start, end, False)
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return ParseResult(start, end, False)
    return ParseResult(
        start, start + len(address), _is_whole_word(text, start, start + len(address))
    )


def handle(text: str, begin: int, after: int, floor: int) -> ParseResult:
    """Parse a handle: ``@`` at the start of a word, then a username of 3 to 30 characters."""
    end = _find_run_end(text, after, _HANDLE_CHARS)
    is_username = 3 <= end - after <= 30 and text[after] in _LETTERS
    is_standalone = text[
        begin - 1 : begin
    ] not in _EMAIL_LOCAL_CHARS and _is_whole_word(text, begin, end)
    is_dotted = text[end : end + 1] == "." and text[end + 1 : end + 2].isalnum()
    return ParseResult(begin, end, is_username and is_standalone and not is_dotted)


def link(text: str, begin: int, after: int, floor: int) -> ParseResult:
    """Parse an absolute URL containing user info, a profile path or an identifying parameter."""
    url = text[after : _find_run_end(text, after, _URL_CHARS)].rstrip(".,;:!?").lower()
    base_url, _, query = url.partition("?")
    parameter_names = {parameter.partition("=")[0] for parameter in query.split("&")}
    is_personal = (
        "@" in base_url.partition("/")[0]
        or any(base_url.partition(path)[2] for path in _PERSONAL_PATHS)
        or not parameter_names.isdisjoint(_PERSONAL_PARAMETERS)
    )
    return ParseResult(
        _find_run_start(text, begin, _LETTERS, floor), after + len(url), is_personal
    )


def iban(text: str, begin: int, after: int, floor: int) -> ParseResult:
    """Parse the longest run of groups after the keyword with 15 to 34 chars that passes mod-97."""
    start = _find_value_start(text, after)
    groups, _ = _scan_delimited_runs(text[start : start + 50], 0, _ALPHANUMERIC, " ")
    while groups and not _is_iban("".join(groups)):
        groups.pop()
    return ParseResult(start, start + len(" ".join(groups)), bool(groups))


def account(text: str, begin: int, after: int, floor: int) -> ParseResult:
    """Parse an identifier with at least five digits following a keyword."""
    start = _find_value_start(text, after)
    parts, end = _scan_delimited_runs(text, start, _ALPHANUMERIC, "-/")
    digit_count = sum(map(str.isdigit, "".join(parts)))
    return ParseResult(
        start, end, _is_whole_word(text, begin, after) and digit_count >= 5
    )


def secret(text: str, begin: int, after: int, floor: int) -> ParseResult:
    """Parse a value of 6+ characters assigned to a keyword. Unquoted values need a digit."""
    start = _find_run_end(text, after, _QUOTES | set(" \t:="))
    separator = text[after:start]
    value = text[start : _find_run_end(text, start, _SECRET_CHARS)].rstrip(".")
    is_literal = separator[-1:] in _QUOTES or not _DIGITS.isdisjoint(value)
    if not (":" in separator or "=" in separator):
        return ParseResult(after, after, False)
    return ParseResult(start, start + len(value), is_literal and len(value) >= 6)


def street(text: str, begin: int, after: int, floor: int) -> ParseResult:
    """Parse a house number and up to three capitalised words before a suffix such as ``Street``."""
    *words, remainder = text[max(begin - 80, floor) : begin].split(" ")
    if remainder or not _is_whole_word(text, begin, after) or not text[begin].isupper():
        return ParseResult(begin, begin, False)
    start = begin
    for word_count, word in enumerate(reversed(words[-4:])):
        start -= len(word) + 1
        if word_count and word[:1] in _DIGITS and word.isalnum() and len(word) <= 6:
            return ParseResult(start, after, True)
        if not word[:1].isupper():
            break
    return ParseResult(begin, begin, False)


# All PII kinds. Their order breaks ties between matches that start at the same offset.
PII_KINDS = {
    "email": PiiKind(["@"], email),
    "ip": PiiKind([f"{digit}." for digit in string.digits], ip),
    "card": PiiKind(string.digits, card),
    "phone": PiiKind([f"+{digit}" for digit in string.digits], phone),
    "local_phone": PiiKind(["tel", "telephone", "phone", "mobile", "fax"], local_phone),
    "ipv6": PiiKind([":"], ipv6),
    "handle": PiiKind(["@"], handle),
    "link": PiiKind(["://"], link),
    "iban": PiiKind(["iban"], iban),
    "account": PiiKind(
        ["account", "acct", "customer", "member", "passport", "ssn"], account
    ),
    "secret": PiiKind(
        ["password", "passwd", "secret", "token", "apikey", "_key", "-key"], secret
    ),
    "street": PiiKind(["street", "avenue", "road", "lane", "boulevard"], street),
}


def _find_run_start(text: str, pos: int, allowed: frozenset[str], floor: int) -> int:
    while pos > floor and text[pos - 1] in allowed:
        pos -= 1
    return pos


def _find_run_end(text: str, pos: int, allowed: frozenset[str]) -> int:
    while pos < len(text) and text[pos] in allowed:
        pos += 1
    return pos


def _scan_delimited_runs(
    text: str,
    start: int,
    allowed: frozenset[str],
    delimiters: str,
    most: int | None = None,
) -> tuple[list[str], int]:
    """Return consecutive runs separated by single delimiters, and the last run's end offset."""
    runs, end = [], start
    while (
        len(runs) != most and (run_end := _find_run_end(text, start, allowed)) > start
    ):
        runs.append(text[start:run_end])
        start, end = run_end + 1, run_end
        if end == len(text) or text[end] not in delimiters:
            break
    return runs, end


def _scan_phone_digits(text: str, start: int) -> tuple[int, int]:
    """Return the digit count and end offset of the phone number at ``start``."""
    number = text[start : _find_run_end(text, start, _PHONE_CHARS)].rstrip(" ().-")
    return sum(map(str.isdigit, number)), start + len(number)


def _find_value_start(text: str, pos: int) -> int:
    """Skip the separators and filler words between a keyword and its value."""
    while True:
        pos = _find_run_end(text, pos, _VALUE_SEPARATORS)
        lookahead = text[pos : pos + 8]
        word = lookahead[: _find_run_end(lookahead, 0, _ALPHANUMERIC)]
        if word.lower() not in _FILLER_WORDS:
            return pos
        pos += len(word)


def _is_whole_word(text: str, start: int, end: int) -> bool:
    return not text[start - 1 : start].isalnum() and not text[end : end + 1].isalnum()


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_iban(code: str) -> bool:
    if not (15 <= len(code) <= 34 and code[:2].isalpha() and code[2:4].isdigit()):
        return False
    return int("".join(str(int(char, 36)) for char in code[4:] + code[:4])) % 97 == 1
