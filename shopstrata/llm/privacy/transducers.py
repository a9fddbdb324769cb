"""Deobfuscate text while tracking character offsets back to the original."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from operator import attrgetter
from typing import NamedTuple

# Maps ASCII characters to their Cyrillic, Greek and symbol homoglyphs. Equivalents that Unicode
# defines, such as full-width letters and other scripts' digits, are derived in `_to_ascii`.
HOMOGLYPHS = {
    "+": "➕",
    "-": "−",
    ".": "。｡",
    "A": "АΑ",
    "B": "ВΒ",
    "C": "С",
    "E": "ЕΕ",
    "H": "НΗ",
    "I": "ІΙ",
    "J": "Ј",
    "K": "КΚ",
    "M": "МΜ",
    "N": "Ν",
    "O": "ОΟ",
    "P": "РΡ",
    "S": "Ѕ",
    "T": "ТΤ",
    "X": "ХΧ",
    "Y": "УΥ",
    "Z": "Ζ",
    "a": "аα",
    "c": "сϲ",
    "d": "ԁ",
    "e": "е",
    "h": "һ",
    "i": "іι",
    "j": "ј",
    "l": "ӏ",
    "m": "м",
    "o": "оο",
    "p": "рρ",
    "s": "ѕ",
    "v": "ν",
    "x": "х",
    "y": "у",
}
DIGIT_WORDS = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)
REPEAT_WORDS = {"double": 2, "triple": 3}
# A bare "at" is only treated as "@" before a domain that ends in one of these TLDs.
COMMON_TLDS = "biz ca ch co com de edu es eu fr gov info io net nl org ru uk".split()


class Edit(NamedTuple):
    """A span of a transducer's output and the input span it replaces."""

    start: int
    end: int
    source_start: int
    source_end: int


@dataclass(frozen=True)
class Transducer:
    """A regex replacement rule. Text containing none of the `cues` substrings cannot match."""

    pattern: re.Pattern
    replacement: Callable[[re.Match], str]
    cues: tuple[str, ...] = ("",)

    def apply(self, text: str) -> tuple[str, list[Edit]]:
        """Return the rewritten text and its edits in left-to-right order."""
        parts, edits, cursor, shift = [], [], 0, 0
        for match in self.pattern.finditer(text):
            new_text = self.replacement(match)
            if new_text != match[0]:
                parts += text[cursor : match.start()], new_text
                start, cursor = match.start() + shift, match.end()
                edits.append(Edit(start, start + len(new_text), *match.span()))
                shift += len(new_text) - len(match[0])
        return "".join([*parts, text[cursor:]]), edits


@dataclass(frozen=True)
class DeobfuscatedText:
    """Deobfuscated text, with one layer of edits per transducer that changed it."""

    text: str
    layers: list[list[Edit]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the deobfuscated text back to the original text."""
        for edits in reversed(self.layers):
            start = _find_source_range(edits, start)[0]
            end = _find_source_range(edits, end - 1)[1]
        return start, end


def deobfuscate(text: str) -> DeobfuscatedText:
    """Normalise homoglyphs, invisible characters, spelled digits and obfuscated "@" and "."."""
    layers, lowered = [], text.lower()
    for transducer in build_cascade():
        if any(cue in lowered for cue in transducer.cues):
            text, edits = transducer.apply(text)
            if edits:
                layers.append(edits)
                lowered = text.lower()
    return DeobfuscatedText(text, layers)


@cache
def build_cascade() -> list[Transducer]:
    """Return the transducers in order. Each feeds the next, which handles nested obfuscation."""
    return [
        _homoglyph_transducer(),
        _spelled_digit_transducer(),
        _constant_transducer(r"\bplus ?(?=[0-9])", "+", "plus"),
        _constant_transducer(
            r" (?<=[0-9] )(?:dash|hyphen) (?=[0-9])", "-", " dash ", " hyphen "
        ),
        _constant_transducer(_bracketed_pattern("at|@"), "@", *"[({<"),
        _constant_transducer(
            r"([_-])(?<=[a-z0-9].)at\1(?=[a-z0-9])", "@", "_at_", "-at-"
        ),
        _bare_at_transducer(),
        _constant_transducer(_bracketed_pattern(r"dot|\."), ".", *"[({<"),
        _constant_transducer(r"([ _-])(?<=[a-z0-9].)dot\1(?=[a-z0-9])", ".", "dot"),
    ]


def _find_source_range(edits: list[Edit], position: int) -> tuple[int, int]:
    """Return the input span that produced the output character at `position`."""
    index = bisect_right(edits, position, key=attrgetter("start"))
    if index:
        edit = edits[index - 1]
        if position < edit.end:
            return edit.source_start, edit.source_end
        position += edit.source_end - edit.end
    return position, position + 1


def _homoglyph_transducer() -> Transducer:
    forms = {chr(code): _to_ascii(chr(code)) for code in range(0x80, 0x20000)}
    ascii_map = {char: form for char, form in forms.items() if form is not None}
    ascii_map |= {
        glyph: char for char, glyphs in HOMOGLYPHS.items() for glyph in glyphs
    }
    # Skip the table lookup for accented Latin letters.
    candidates = re.compile(r"[^\x00-\x7fÀ-ž]")
    return Transducer(candidates, lambda match: ascii_map.get(match[0], match[0]))


def _to_ascii(char: str) -> str | None:
    category = unicodedata.category(char)
    if category == "Cf":
        return ""
    if category == "Nd":
        return str(unicodedata.digit(char))
    if category == "Pd":
        return "-"
    form = unicodedata.normalize("NFKC", char)
    return form if form.isascii() else None


def _spelled_digit_transducer() -> Transducer:
    """Convert spelled digits and drop separators between them: "one nine two" becomes "192"."""
    digit = "|".join(DIGIT_WORDS)
    repeat = "|".join(REPEAT_WORDS)
    separator = rf"(?:,? |-)(?=(?:(?:{repeat}) )?(?:{digit})\b)"

    def to_digits(match: re.Match) -> str:
        repeat_count = REPEAT_WORDS[match[1].lower()] if match[1] else 1
        return str(DIGIT_WORDS.index(match[2].lower())) * repeat_count

    pattern = _compile_ignore_case(rf"\b(?:({repeat}) )?({digit})\b(?:{separator})?")
    return Transducer(pattern, to_digits, DIGIT_WORDS)


def _bare_at_transducer() -> Transducer:
    """Replace a bare "at" only in an email-like context, since the word is common in prose."""
    dot = r"(?:\.| dot |" + _bracketed_pattern(r"dot|\.") + ")"
    domain = rf"(?:[a-z0-9-]{{1,63}}+{dot}){{1,8}}(?:{'|'.join(COMMON_TLDS)})\b"
    local_part = re.compile(r"[A-Za-z][._0-9][A-Za-z0-9._]*(?<!\.)\Z")

    def replace_at(match: re.Match) -> str:
        is_explicit = match[1] in ("AT", "@")
        has_obfuscated_dot = re.search(r"[ \[({<]", match[2])
        has_local_part = local_part.search(
            match.string, max(match.start() - 64, 0), match.start()
        )
        return "@" if is_explicit or has_obfuscated_dot or has_local_part else match[0]

    return Transducer(
        _compile_ignore_case(rf" (at|@) (?=({domain}))"), replace_at, (" at ", " @ ")
    )


def _constant_transducer(pattern: str, replacement: str, *cues: str) -> Transducer:
    return Transducer(_compile_ignore_case(pattern), lambda _: replacement, cues)


def _bracketed_pattern(inner: str) -> str:
    return rf" {{0,3}}[\[({{<] ?(?:{inner}) ?[\])}}>] {{0,3}}"


def _compile_ignore_case(pattern: str) -> re.Pattern:
    return re.compile(pattern, re.ASCII | re.IGNORECASE)
