"""Regex rules and validators that detect PII seeds and other identifier-like strings.

Each rule takes the leftmost non-overlapping matches of its pattern, then drops those that fail
validation. All rules run in linear time on any input.
"""

import re
import string
from collections.abc import Iterable, Iterator

KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]+)+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Six or more grouped digits, or a word or dotted name containing a digit or an at sign.
_IDENTIFIER = re.compile(
    r"(?<![\w@])(?:[+(]{0,2}[0-9](?:[ ().-]{0,2}[0-9]){5,30}(?![\w@])"
    r"|(?=[\w.+%/-]{0,40}[0-9@])@?\w+(?:[@.+%/-]\w+)*)"
)
_MIN_IDENTIFIER_LENGTH = 6
_NAME = re.compile(r"@?\w+(?:[@.+%/-]\w+)*")
# A word or a single symbol. In scripts without spaces around names, each character is a token.
TOKEN = re.compile(r"[^\W_\u0e00-\u0eff\u2e80-\ud7ff]+|\S")


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip_address(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    digits = _digits(text)
    if not 14 <= len(digits) <= 19:
        return False
    luhn_doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(luhn_doubled)) % 10 == 0


def _is_phone(text: str) -> bool:
    return 10 <= len(_digits(text)) <= 15


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans, expanding from each at sign to avoid quadratic time on long words."""
    cursor = 0
    for domain in _AT_DOMAIN.finditer(text):
        at_index = domain.start()
        start = cursor + len(text[cursor:at_index].rstrip(_MAILBOX_CHARACTERS))
        if start < at_index:
            yield start, domain.end()
        cursor = domain.end() if start < at_index else at_index


def find_seeds(text: str) -> list[tuple[int, int, str]]:
    """Return ``(start, end, kind)`` for every rule match. Spans of different kinds may overlap."""
    seeds = [(start, end, "email") for start, end in _find_emails(text)]
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip_address),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        seeds += [
            (*match.span(), kind)
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return seeds


def _covered(text: str, spans: Iterable[tuple]) -> bytearray:
    mask = bytearray(len(text))
    for start, end, *_ in spans:
        mask[start:end] = b"\1" * (end - start)
    return mask


def find_mentions(text: str) -> list[tuple[int, int, str | None]]:
    """Return the seeds, followed by other identifier-like spans with a kind of None."""
    seeds = find_seeds(text)
    seed_mask = _covered(text, seeds)
    return seeds + [
        (*match.span(), None)
        for match in _IDENTIFIER.finditer(text)
        if len(match[0]) >= _MIN_IDENTIFIER_LENGTH
        and seed_mask.find(1, *match.span()) < 0
    ]


def expand_to_names(
    text: str, word_spans: list[tuple[int, int]]
) -> list[tuple[int, int, None]]:
    """Expand `word_spans` to their enclosing names, skipping overlaps with `find_mentions`."""
    if not word_spans:
        return []
    word_mask = _covered(text, word_spans)
    mention_mask = _covered(text, find_mentions(text))
    return [
        (*match.span(), None)
        for match in _NAME.finditer(text)
        if word_mask.find(1, *match.span()) >= 0
        and mention_mask.find(1, *match.span()) < 0
    ]


def filter_new_mentions(
    text: str, spans: list[tuple[int, int]]
) -> list[tuple[int, int, None]]:
    """Return the `spans` that are neither returned by `find_mentions` nor fully inside seeds."""
    if not spans:
        return []
    existing = set(find_mentions(text))
    seed_mask = _covered(text, (mention for mention in existing if mention[2]))
    candidates = [(*span, None) for span in spans if seed_mask.find(0, *span) >= 0]
    return [mention for mention in candidates if mention not in existing]
