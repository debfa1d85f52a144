"""Normalise text so that obfuscated spellings of a word match its plain spelling."""

import re
import unicodedata
from collections.abc import Callable

# Cyrillic, Greek and other homoglyphs of each Latin letter. "1" and "I" can each represent either "l" or "i",
# so both letters are normalised to "i".
HOMOGLYPHS = {
    "a": "АаΑαɑ",
    "b": "ВвЬьΒβ",
    "c": "Сс¢",
    "d": "ԁđ",
    "e": "ЕеЄєΕε€",
    "g": "ɡ",
    "h": "НнҺһΗ",
    "i": "LlІіӀӏΙιıł",
    "j": "Јј",
    "k": "КкΚκ",
    "m": "МмΜ",
    "n": "пΝη",
    "o": "ОоΟοØø",
    "p": "РрΡρ",
    "q": "Ԛԛ",
    "r": "г",
    "s": "Ѕѕ",
    "t": "ТтΤτ",
    "u": "υμ",
    "v": "ν",
    "w": "Ԝԝω",
    "x": "ХхΧχ",
    "y": "УуΥγ",
    "z": "Ζ",
}
# Leetspeak substitutions. "!" and "|" also map to "i", but only inside a word.
SUBSTITUTES = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
}
# Scripts written without spaces between words: Thai, Lao, Burmese, Khmer, kana and Han.
UNSPACED_SCRIPT_PATTERN = "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]"

_FOLD_MAP = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
} | SUBSTITUTES
_INNER_SYMBOL_PATTERN = re.compile(r"[!|](?<=\w.)(?=\w)")


class _LazyTranslationTable(dict):
    """A ``str.translate`` table that computes and caches each character's mapping on first lookup."""

    def __init__(self, translate: Callable[[str], str]) -> None:
        super().__init__()
        self._translate = translate

    def __missing__(self, code_point: int) -> str:
        return self.setdefault(code_point, self._translate(chr(code_point)))


def _fold_code_point(character: str) -> str:
    category = unicodedata.category(character)
    if character in _FOLD_MAP:
        return _FOLD_MAP[character]
    if category in ("Mn", "Me", "Cf"):
        return ""
    return (
        "".join(_FOLD_MAP.get(lower, lower) for lower in character.casefold())
        if category[0] in "LMN"
        else " "
    )


def _fold_character(character: str) -> str:
    return "".join(map(_fold_code_point, unicodedata.normalize("NFKD", character)))


def _fold_keeping_accents(character: str) -> str:
    base, *accents = unicodedata.normalize("NFD", lower := character.lower())
    if accents and len(lower) == 1 and base.isascii() and base.isalpha():
        return lower
    return re.sub(UNSPACED_SCRIPT_PATTERN, r" \g<0> ", _fold_character(character))


_FOLDED = _LazyTranslationTable(_fold_keeping_accents)
_BARE = _LazyTranslationTable(_fold_character)


def fold(text: str) -> str:
    """Return the normalised words of a text joined by single spaces, with a leading and a trailing space.

    Case and width are folded, invisible characters are removed, and homoglyphs and leetspeak are mapped to the
    letters they represent. Latin letters keep their accents, which distinguish words. In scripts without spaces,
    each character is treated as a word, so terms match at any position. The result is for matching, not display.
    """
    composed = unicodedata.normalize("NFC", text)
    return " ".join(
        ["", *_INNER_SYMBOL_PATTERN.sub("i", composed).translate(_FOLDED).split(), ""]
    )


def strip_accents(folded_text: str) -> str:
    """Remove accents from folded text, preserving character offsets."""
    return folded_text if folded_text.isascii() else folded_text.translate(_BARE)
