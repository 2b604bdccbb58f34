"""Parse chat templates, which use a small subset of Jinja syntax.

    text, {# comment #}, {{ expression }}
    {% if ... %} {% elif ... %} {% else %} {% endif %}
    {% for message in messages %} {% endfor %}
    {% generation %} {% endgeneration %}

A minus sign inside a delimiter, as in ``{%-`` or ``-}}``, strips the whitespace on that side.
Expressions support strings, integers, ``true``, ``false``, lists, names such as ``message.role``
or ``message['role']``, filters (``value | filter``), ``a if test else b``, and the operators in
``PRECEDENCE_LEVELS``.
"""

import ast
import re
from collections.abc import Iterator
from typing import NamedTuple

# Binary operators and the unary "not", from lowest to highest precedence.
PRECEDENCE_LEVELS = (
    ("or",),
    ("and",),
    ("not",),
    ("==", "!=", "<", "<=", ">", ">=", "in", "not in"),
    ("+", "-"),
    ("~",),
    ("%",),
)

_STRING = r""""(?:\\.|[^"\\])*"|'(?:\\.|[^'\\])*'"""
_TAG = re.compile(
    rf"""\{{#.*?#\}}|\{{(?P<kind>[{{%])(?P<left>-?)(?P<code>(?:{_STRING}|[^"'])*?)"""
    r"(?P<right>-?)[%}]\}",
    re.DOTALL,
)
_TOKEN = re.compile(rf"{_STRING}|not in\b|\w+|[=!<>]=|\S", re.DOTALL | re.ASCII)


class TemplateError(ValueError):
    """Raised when a template is malformed or violates the sandbox restrictions."""


class Constant(NamedTuple):
    value: object


class Name(NamedTuple):
    path: str


class Apply(NamedTuple):
    operator: str
    arguments: tuple


class Output(NamedTuple):
    value: "Expression"


class If(NamedTuple):
    test: "Expression"
    then: list
    otherwise: list


class Loop(NamedTuple):
    variable: str
    body: list


class Generation(NamedTuple):
    body: list


Expression = Constant | Name | Apply
Statement = Output | If | Loop | Generation


def parse(source: str) -> list[Statement]:
    """Parse a template into a syntax tree."""
    return _parse_block(_scan_template(source), until=())[0]


class _TokenStream:
    """Token stream and recursive descent expression parser for a single tag."""

    def __init__(self, code: str):
        self._tokens = _TOKEN.findall(code)[::-1]

    def take(self, *accepted: str) -> str | None:
        return (
            self._tokens.pop()
            if self._tokens and self._tokens[-1] in accepted
            else None
        )

    def expect(self, *expected: str) -> None:
        for token in expected:
            if not self.take(token):
                raise TemplateError(f"expected {token!r}")

    def next(self) -> str:
        if not self._tokens:
            raise TemplateError("a tag ends too early")
        return self._tokens.pop()

    def finish(self) -> None:
        if self._tokens:
            raise TemplateError(f"unexpected {self._tokens[-1]!r}")

    def whole_expression(self) -> Expression:
        value = self._expression()
        self.finish()
        return value

    def _expression(self) -> Expression:
        value = self._binary(0)
        if not self.take("if"):
            return value
        test = self._binary(0)
        self.expect("else")
        return Apply("if", (test, value, self._expression()))

    def _binary(self, level: int) -> Expression:
        if level == len(PRECEDENCE_LEVELS):
            value = self._atom()
            while self.take("|"):
                value = Apply(f"|{self.next()}", (value,))
            return value
        if PRECEDENCE_LEVELS[level] == ("not",):
            negated = self.take("not")
            return (
                Apply("not", (self._binary(level),))
                if negated
                else self._binary(level + 1)
            )
        value = self._binary(level + 1)
        while operator := self.take(*PRECEDENCE_LEVELS[level]):
            value = Apply(operator, (value, self._binary(level + 1)))
        return value

    def _atom(self) -> Expression:
        token = self.next()
        if token == "(":
            value = self._expression()
            self.expect(")")
            return value
        if token == "[":
            items = [self._expression()]
            while self.take(","):
                items.append(self._expression())
            self.expect("]")
            return Apply("list", tuple(items))
        if token in ("true", "false"):
            return Constant(token == "true")
        if not token.isidentifier():
            return Constant(_parse_literal(token))
        while accessor := self.take(".", "["):
            token += (
                f".{self.next() if accessor == '.' else _parse_literal(self.next())}"
            )
            if accessor == "[":
                self.expect("]")
        return Name(token)


def _parse_literal(token: str) -> str | int:
    try:
        return ast.literal_eval(token.replace("\n", r"\n"))
    except (SyntaxError, ValueError) as error:
        raise TemplateError(f"unexpected {token!r}") from error


def _scan_template(source: str) -> Iterator[Output | _TokenStream]:
    """Yield ``Output`` nodes for text and expressions, and a token stream for each block tag."""

    def parse_text(text: str, strip_start: bool, strip_end: bool) -> Output:
        if re.search(r"\{[{%#]", text):
            raise TemplateError("a tag is not closed")
        text = text.lstrip() if strip_start else text
        return Output(Constant(text.rstrip() if strip_end else text))

    offset, strip_next = 0, False
    for tag in _TAG.finditer(source):
        yield parse_text(source[offset : tag.start()], strip_next, bool(tag["left"]))
        if tag["kind"]:
            tokens = _TokenStream(tag["code"])
            yield tokens if tag["kind"] == "%" else Output(tokens.whole_expression())
        offset, strip_next = tag.end(), bool(tag["right"])
    yield parse_text(source[offset:], strip_next, False)


def _parse_block(
    segments: Iterator, until: tuple[str, ...]
) -> tuple[list[Statement], str, _TokenStream | None]:
    """Parse up to a keyword in ``until`` and return the statements, that keyword and its tag."""
    body = []
    for segment in segments:
        if isinstance(segment, Output):
            body.append(segment)
            continue
        keyword = segment.next()
        if keyword in until:
            if keyword != "elif":
                segment.finish()
            return body, keyword, segment
        if keyword == "if":
            body.append(_parse_if(segment, segments))
        elif keyword == "for":
            variable = segment.next()
            segment.expect("in", "messages")
            segment.finish()
            body.append(Loop(variable, _parse_block(segments, ("endfor",))[0]))
        elif keyword == "generation":
            segment.finish()
            body.append(Generation(_parse_block(segments, ("endgeneration",))[0]))
        else:
            raise TemplateError(f"unexpected tag {keyword!r}")
    if until:
        raise TemplateError(f"{until[-1]!r} is missing")
    return body, "", None


def _parse_if(tag: _TokenStream, segments: Iterator) -> If:
    test = tag.whole_expression()
    then, keyword, tag = _parse_block(segments, ("elif", "else", "endif"))
    if keyword == "elif":
        return If(test, then, [_parse_if(tag, segments)])
    return If(
        test, then, _parse_block(segments, ("endif",))[0] if keyword == "else" else []
    )
