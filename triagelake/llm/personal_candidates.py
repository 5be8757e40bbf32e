"""Extract candidate PII spans using four strict formats, plus looser patterns whose matches need classification."""

from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
import regex

from triagelake.llm.personal_labelers import GIVEN_NAMES
from triagelake.llm.spans import drop_contained_spans, iter_matching_texts

CANDIDATES_TYPE = "array<struct<kind: string, start: int, end: int, value: string, before: string, checked: boolean>>"

# Matches of these kinds are always treated as PII if they pass validation.
STRICT_KINDS = ("email", "ip", "card", "phone")

_CONTEXT_CHARACTERS = 40


class _Candidate(NamedTuple):
    kind: str
    start: int
    end: int
    value: str
    before: str
    checked: bool | None


class _Pattern(NamedTuple):
    """A PII pattern. ``hint`` is a cheap prefilter with no false negatives; ``check`` returns None if unset."""

    kind: str
    hint: str
    pattern: str
    check: Callable[[str], bool | None] = lambda _: None


def _digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def _is_ip_address(value: str) -> bool:
    octets = [part.lstrip("0") for part in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(value: str) -> bool:
    digits = _digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


_OBFUSCATED_AT_PATTERN = r"[\[(]at[\])]"
_NAME_PATTERN = r"\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?"
_TITLE_PATTERN = r"(?:Mr|Mrs|Ms|Dr|Prof|Mme|Sr|Sra)\. "
_GIVEN_NAME_PATTERN = f"(?:{'|'.join(GIVEN_NAMES.title().split())}) "

# Exclude a capitalised word before a given name and surname, as it is usually just the start of the sentence.
_FULL_NAME_PATTERN = rf"(?={_NAME_PATTERN} {_NAME_PATTERN})(?:{_GIVEN_NAME_PATTERN}|{_NAME_PATTERN} (?!{_TITLE_PATTERN}|{_GIVEN_NAME_PATTERN}{_NAME_PATTERN})){_NAME_PATTERN}"

# (*SKIP) avoids quadratic rescanning of a character run that already failed to match. It does not affect the results.
_PATTERNS = (
    _Pattern(
        "email",
        "@",
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: True,
    ),
    _Pattern("ip", "[0-9]", r"[0-9]++(*SKIP)(?:\.[0-9]++){3}", _is_ip_address),
    _Pattern("card", "[0-9]", r"[0-9](?:[ -]?[0-9]){12,}+", _is_card_number),
    _Pattern(
        "phone",
        "[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(_digits(value)) <= 15,
    ),
    _Pattern(
        "local_phone",
        "[0-9]",
        r"(?<![\w+.-])(?:(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}|0[1-9](?:[ ./-]?[0-9]){8,10})\b",
    ),
    _Pattern(
        "national_id",
        "[0-9]",
        r"\b(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{2}(?: ?[0-9]{2}){3} ?[A-D])\b",
    ),
    _Pattern(
        "account",
        "[0-9]",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
        _is_iban,
    ),
    _Pattern(
        "birth_date",
        "[0-9]",
        r"\b(?:[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2})\b",
    ),
    _Pattern("address", "[0-9]", rf"\b[0-9]{{1,5}}(?: {_NAME_PATTERN}){{2,4}}"),
    _Pattern(
        "masked_email",
        _OBFUSCATED_AT_PATTERN,
        rf"[\w.+-]++(*SKIP) ?{_OBFUSCATED_AT_PATTERN} ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)\w++)+",
    ),
    _Pattern(
        "name",
        rf"\p{{Lu}}\p{{Ll}}+ \p{{Lu}}|{_TITLE_PATTERN}",
        rf"\b(?:{_TITLE_PATTERN}\K{_NAME_PATTERN}|{_FULL_NAME_PATTERN})(?: {_NAME_PATTERN})?",
    ),
)


def propose(texts: pa.Array) -> list[list]:
    """Return a `CANDIDATES_TYPE` column with each text's validated strict matches, then candidates they do not contain.

    Both groups are ordered by pattern, then by start offset.
    """
    confirmed = [[] for _ in range(len(texts))]
    unconfirmed = [[] for _ in range(len(texts))]
    texts_by_hint = {
        hint: list(iter_matching_texts(texts, hint))
        for hint in {pattern.hint for pattern in _PATTERNS}
    }
    for kind, hint, pattern, validate in _PATTERNS:
        compiled = regex.compile(pattern)
        for row_index, text in texts_by_hint[hint]:
            for match in compiled.finditer(text):
                start, end = match.span()
                left_context = text[max(0, start - _CONTEXT_CHARACTERS) : start]
                candidate = _Candidate(
                    kind, start, end, match[0], left_context, validate(match[0])
                )
                (
                    confirmed
                    if kind in STRICT_KINDS and candidate.checked
                    else unconfirmed
                )[row_index].append(candidate)
    return [
        [
            strict_spans + drop_contained_spans(other_spans, strict_spans)
            for strict_spans, other_spans in zip(confirmed, unconfirmed)
        ]
    ]
