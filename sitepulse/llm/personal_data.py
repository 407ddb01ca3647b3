"""Personal data in texts, found from anchors.

One Aho-Corasick pass finds the places worth a look: at-signs, plus signs,
digits, URL schemes and words that introduce an identifier. A small parser per
kind expands the place to the whole find and checks it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import add_columns

#: Kinds in the order in which finds that start together are listed.
KINDS = ("email", "ip", "card", "phone", "login", "account")

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DIGITS = frozenset("0123456789")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_QUAD = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CHAIN = re.compile(r"[0-9](?:[ -]?[0-9])*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"[^\s/:@]+:[^\s/@]+(?=@)")
_AFTER_CUE = re.compile(r"[\s:#.]{1,3}(?:is )?")
_IBAN = re.compile(r"[A-Za-z]{2}[0-9]{2}(?: ?[A-Za-z0-9]){11,30}")
_SOCIAL = re.compile(r"[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![A-Za-z0-9])")
_PASSPORT = re.compile(r"(?=[A-Za-z]*[0-9])[A-Za-z0-9]{6,9}(?![A-Za-z0-9])")
#: One number, parts joined by hyphens, or groups of four digits.
_NUMBER = re.compile(r"(?:[0-9]{4}(?: [0-9]{4}){1,4}|(?=(?:-?[0-9]){5})[0-9]+(?:-[0-9]+)*)(?![A-Za-z0-9])")

Find = tuple[int, int, int]


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [2 * v - 9 * (v > 4) for v in values[1::2]]) % 10 == 0


def _is_byte(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) <= 3 and int(digits or 0) <= 255


def _iban_end(text: str, start: int) -> int | None:
    """The end of the IBAN at ``start``: of the ends between words, the last one whose check digits are right."""
    match = _IBAN.match(text, start)
    end = match.end() if match else start
    while end - start >= 15:
        if not text[end : end + 1].isalnum():
            held = text[start:end].replace(" ", "")
            if len(held) >= 15 and int("".join(str(int(c, 36)) for c in held[4:] + held[:4])) % 97 == 1:
                return end
        end = text.rfind(" ", start, end)
    return None


def _ends(pattern: re.Pattern) -> Callable[[str, int], int | None]:
    return lambda text, start: match.end() if (match := pattern.match(text, start)) else None


#: What follows each word that introduces an account, tax or passport number: a parser gives the find's end.
CUES = {
    "account number": _ends(_NUMBER), "account no": _ends(_NUMBER), "tax id": _ends(_NUMBER), "iban": _iban_end,
    "passport no": _ends(_PASSPORT), "passport number": _ends(_PASSPORT), "social security": _ends(_SOCIAL), "ssn": _ends(_SOCIAL),
}


def anchors() -> ahocorasick.Automaton:
    """Marks of each kind: @, +, digits, schemes and cues."""
    found = ahocorasick.Automaton()
    for mark in ("@", "+", *sorted(_DIGITS), "://", *CUES):
        found.add_word(mark, mark)
    found.make_automaton()
    return found


def find_personal_data(text: str, marks: ahocorasick.Automaton) -> list[Find]:
    """(start, kind, end) of every find in order; finds of one kind do not overlap.

    An IP address has four parts up to 255, a card number 12 to 19 digits that
    pass Luhn's check, a phone number 9 to 15 digits after a plus sign. What
    has the form but fails the check is passed over as a whole.
    """
    found: list[Find] = []
    email = quad = chain = 0
    # Only A-Z are lower-cased: other letters can become two, which would move the places.
    for last, mark in marks.iter(text.translate(_LOWER)):
        if mark in _DIGITS:
            if last >= quad and (last == 0 or text[last - 1] not in _DIGITS):
                match = _QUAD.match(text, last)
                if match:
                    quad = match.end()
                    if all(map(_is_byte, match[0].split("."))):
                        found.append((last, 1, quad))
            if last >= chain:
                chain = _CHAIN.match(text, last).end()
                digits = text[last:chain].replace(" ", "").replace("-", "")
                if 12 <= len(digits) <= 19 and _luhn(digits):
                    found.append((last, 2, chain))
        elif mark == "@":
            start = last
            while start > email and text[start - 1] in _LOCAL:
                start -= 1
            match = _DOMAIN.match(text, last + 1) if start < last else None
            if match:
                email = match.end()
                found.append((start, 0, email))
        elif mark == "+":
            match = _PHONE.match(text, last)
            if match and 9 <= sum(c in _DIGITS for c in match[0]) <= 15:
                found.append((last, 3, match.end()))
        elif mark == "://":
            match = _LOGIN.match(text, last + 1)
            if match:
                found.append((match.start(), 4, match.end()))
        else:
            match = _AFTER_CUE.match(text, last + 1)
            end = CUES[mark](text, match.end()) if match else None
            if end:
                found.append((match.end(), 5, end))
    return sorted(set(found))


def mark_personal_data(documents: DataFrame, drop: tuple[str, ...] = ()) -> DataFrame:
    """``documents`` with ``finds``: kind, start and end (exclusive) of each, in characters."""

    def start():
        marks = anchors()

        def compute(batch):
            texts: Iterator[str] = (value.as_py() or "" for value in batch.column("text"))
            return {"finds": [
                [{"kind": KINDS[k], "start": s, "end": e} for s, k, e in find_personal_data(text, marks)] for text in texts
            ]}

        return compute

    return add_columns(documents, "finds array<struct<kind:string,start:int,end:int>>", start, drop)


def redact(documents: DataFrame) -> DataFrame:
    """``documents`` whose texts show ``[kind]`` in place of each find; overlapping finds become one."""

    def start():
        marks = anchors()

        def clean(text: str | None) -> str | None:
            if text is None:
                return None
            out, done = [], 0
            for s, k, e in find_personal_data(text, marks):
                if s >= done:
                    out += [text[done:s], f"[{KINDS[k]}]"]
                done = max(done, e)
            return "".join(out) + text[done:]

        return lambda batch: {"_clean": [clean(value.as_py()) for value in batch.column("text")]}

    cleaned = add_columns(documents, "_clean string", start, drop=("text",))
    return cleaned.select([F.col("_clean").alias("text") if c == "text" else F.col(f"`{c}`") for c in documents.columns])
