"""Pull parser for standard JSON of any size or depth that decodes only the requested values.

Spark's JSON parsers return null when a number, key, string or document exceeds a fixed size limit, which is
indistinguishable from malformed input. These helpers run inside tasks. Skipped values are validated against
the grammar but never materialised.
"""

import collections
import json
import re
from collections.abc import Iterator
from typing import NamedTuple

# JSON token patterns. The %s in the string pattern takes the characters that must not appear unescaped.
_SPACE = re.compile(r"[ \t\n\r]*")
_OPEN_STRING = r'"(?:[^"\\%s]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
_INTEGER_PART = r"-?(?:0|[1-9][0-9]*+)"
_SCALAR = rf'{_OPEN_STRING}"|{_INTEGER_PART}(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null'
# Matches a string, number or literal that is truncated by the end of the input.
_TRUNCATED_SCALAR = (
    rf"{_OPEN_STRING}(?:\\(?:u[0-9a-fA-F]{{0,3}})?)?"
    rf"|-|{_INTEGER_PART}(?:\.|(?:\.[0-9]++)?[eE][+-]?)"
    r"|t|tr|tru|f|fa|fal|fals|n|nu|nul"
)
_STRICT_TOKENS, _LENIENT_TOKENS = (
    (re.compile(_SCALAR % disallowed), re.compile(_TRUNCATED_SCALAR % disallowed))
    for disallowed in (r"\x00-\x1f", "")
)
_CLOSING_BRACKETS = {"[": "]", "{": "}"}
_CONTROL_ESCAPES = {code: f"\\u{code:04x}" for code in range(0x20)}


class NumberLiteral(str):
    """The source text of a JSON number."""


class IntegerLiteral(NumberLiteral):
    """A number literal with no fraction or exponent."""


class UnparsedContainer(str):
    """The JSON text of an array or object that is too deeply nested to decode."""


class ParseFailure(NamedTuple):
    """Describes why a text is not a single JSON value. ``position`` is the character offset of the invalid token.

    ``kind`` is 'blank', 'cut' (truncated, so more input could complete the value), 'trailing' (extra data after a
    complete value) or 'syntax' (anything else). For blank or truncated input, ``position`` is the end of the text.
    """

    kind: str
    position: int


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not standard JSON")


_STRICT, _LENIENT = (
    {
        "parse_float": NumberLiteral,
        "parse_int": IntegerLiteral,
        "parse_constant": _reject_constant,
        "strict": strict,
    }
    for strict in (True, False)
)


class Cursor:
    """A read cursor over JSON text. All methods except ``fault`` raise ``ValueError`` on invalid syntax.

    Set ``control_characters`` to allow unescaped control characters, such as newlines, inside strings.
    """

    def __init__(self, text: str, control_characters: bool = False) -> None:
        self._text = text
        self._position = 0
        self._token_start = 0
        self._scalar, self._stump = (
            _LENIENT_TOKENS if control_characters else _STRICT_TOKENS
        )
        self._decode = json.JSONDecoder(
            **(_LENIENT if control_characters else _STRICT)
        ).raw_decode

    def peek(self) -> str:
        """Return the next non-whitespace character without consuming it, or '' at the end of the input."""
        self._position = _SPACE.match(self._text, self._position).end()
        return self._text[self._position : self._position + 1]

    def expect(self, char: str) -> None:
        if not self._take(char):
            raise ValueError(
                f"expected {char or 'the end'} at character {self._position}"
            )

    def value(self, fallback_depth: int = 3) -> object:
        """Decode the next value. If it exceeds the recursion limit, decode only ``fallback_depth`` levels."""
        first_char = self.peek()
        try:
            value, self._position = self._decode(self._text, self._position)
            return value
        except RecursionError:
            if not fallback_depth:
                return UnparsedContainer(self.rewritten())
            if first_char == "[":
                return [self.value(fallback_depth - 1) for _ in self.items()]
            return {key: self.value(fallback_depth - 1) for key in self.names()}

    def scalar(self) -> object:
        """Decode the next value if it is a scalar; otherwise skip it and return None."""
        return self.skip() if self.peek() in _CLOSING_BRACKETS else self.value()

    def skip(self) -> None:
        collections.deque(self._tokens(), maxlen=0)

    def items(self) -> Iterator[None]:
        """Yield before each element of the next array so the caller can consume it. A non-array value is skipped."""
        return self._parts("[")

    def names(self) -> Iterator[str]:
        """Like ``items``, but for an object: yield each key with the cursor positioned before its value."""
        for _ in self._parts("{"):
            yield self._decode(self._name())[0]

    def rewritten(self) -> str:
        """Serialise the next value as compact, strict JSON, preserving number literals and escape sequences."""
        stack: list[list[str]] = [[]]
        for token in self._tokens():
            if token in _CLOSING_BRACKETS:
                stack.append([])
                continue
            if token == "]":
                text = "[%s]" % ",".join(stack.pop())
            elif token == "}":
                parts = stack.pop()
                members = {
                    json.loads(key): f"{key}:{value}"
                    for key, value in zip(parts[::2], parts[1::2])
                }
                text = "{%s}" % ",".join(members.values())
            else:
                text = token.translate(_CONTROL_ESCAPES)
            stack[-1].append(text)
        return stack[0][0]

    def fault(self) -> ParseFailure | None:
        """Validate that the remaining text is exactly one JSON value. Return the failure, or None if it is valid."""
        if not self.peek():
            return ParseFailure("blank", len(self._text))
        try:
            self.skip()
            if not self.peek():
                return None
            kind = "trailing"
        except ValueError:
            kind = "syntax"
        if not self.peek() or self._stump.fullmatch(self._text, self._token_start):
            return ParseFailure("cut", len(self._text))
        return ParseFailure(kind, self._position)

    def _tokens(self) -> Iterator[str]:
        """Yield the brackets, keys and scalars of the next value, using an explicit stack to avoid recursion."""
        bracket_stack = []
        while True:
            if (first_char := self.peek()) in _CLOSING_BRACKETS:
                self._position += 1
                bracket_stack.append(_CLOSING_BRACKETS[first_char])
                yield first_char
                has_next = self.peek() != bracket_stack[-1]
            else:
                yield self._token()
                has_next = False
            while bracket_stack and not (has_next or self._take(",")):
                self.expect(bracket_stack[-1])
                yield bracket_stack.pop()
            if not bracket_stack:
                return
            if bracket_stack[-1] == "}":
                yield self._name()

    def _parts(self, opening_bracket: str) -> Iterator[None]:
        if not self._take(opening_bracket):
            return self.skip()
        has_next = self.peek() != _CLOSING_BRACKETS[opening_bracket]
        while has_next:
            yield
            has_next = self._take(",")
        self.expect(_CLOSING_BRACKETS[opening_bracket])

    def _name(self) -> str:
        if self.peek() != '"':
            raise ValueError(f"expected a name at character {self._position}")
        key = self._token()
        self.expect(":")
        return key

    def _token(self) -> str:
        self._token_start = self._position
        if not (match := self._scalar.match(self._text, self._position)):
            raise ValueError(f"expected a value at character {self._position}")
        self._position = match.end()
        return match[0]

    def _take(self, char: str) -> bool:
        matched = self.peek() == char
        self._position += matched
        return matched


def as_object(value: object) -> dict:
    return value if isinstance(value, dict) else {}


def as_text(value: object) -> str | None:
    """Convert a value to text. Strings, number literals and None pass through; anything else is serialised as JSON."""
    if value is None:
        return None
    text = (
        str(value) if isinstance(value, str) else json.dumps(value, ensure_ascii=False)
    )
    # Replace lone surrogates, which cannot be encoded as UTF-8.
    return text if text.isascii() else text.encode(errors="replace").decode()


def as_string(value: object) -> str | None:
    return as_text(value) if type(value) is str else None


def as_score(value: object) -> float | None:
    return float(value) if isinstance(value, NumberLiteral | bool) else None


def as_integer(value: object) -> int | None:
    return as_count(value) if isinstance(value, IntegerLiteral) else None


def as_number(value: object) -> float | None:
    return float(value) if isinstance(value, NumberLiteral) else None


def as_count(value: object) -> int | None:
    """Truncate a number to an integer. Return None if the value is not a number or overflows bigint."""
    if not isinstance(value, NumberLiteral) or abs(float(value)) > 2**63:
        return None
    int_value = int(value if isinstance(value, IntegerLiteral) else float(value))
    return int_value if -(2**63) <= int_value < 2**63 else None
