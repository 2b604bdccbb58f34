"""Compile chat templates into closures.

Templates are sandboxed by construction. Every name and operator is resolved against an allowlist
at compile time, with no attribute lookups on Python objects and no calls by name. The only loop
is over the messages, so rendering time is linear in the length of the conversation.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from tallyworks.llm.template_syntax import (
    Apply,
    Constant,
    Expression,
    Generation,
    If,
    Loop,
    Name,
    Output,
    Statement,
    TemplateError,
    parse,
)

OPERATORS: dict[str, Callable] = {
    "not": operator.not_,
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda item, items: item in items,
    "not in": lambda item, items: item not in items,
    "+": operator.add,
    "-": operator.sub,
    "~": lambda left, right: f"{left}{right}",
    "%": lambda left, right: operator.index(left) % operator.index(right),
    "list": lambda *items: items,
    "|trim": str.strip,
    "|upper": str.upper,
    "|lower": str.lower,
    "|capitalize": str.capitalize,
    "|length": len,
}


class TurnContext(NamedTuple):
    """The only data exposed to a template: a message and its position in the conversation."""

    role: str
    text: str
    index0: int
    length: int


_MESSAGE_FIELDS = {
    "role": lambda turn: turn.role,
    "text": lambda turn: turn.text,
    "content": lambda turn: turn.text,
}
_LOOP_FIELDS = {
    "loop.index0": lambda turn: turn.index0,
    "loop.index": lambda turn: turn.index0 + 1,
    "loop.length": lambda turn: turn.length,
    "loop.first": lambda turn: turn.index0 == 0,
    "loop.last": lambda turn: turn.index0 == turn.length - 1,
}

Scope = Mapping[str, Callable[[TurnContext], object]]


class _RenderBuffer:
    """Accumulates rendered text and the spans that the model should generate."""

    def __init__(self):
        self.pieces, self.size, self.generated = [], 0, []

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.size += len(text)


class Template:
    """A compiled template consisting of a prefix, one loop over the messages, and a suffix.

    ``constants`` maps names to values known at compile time, such as special tokens.
    """

    def __init__(self, source: str, constants: Mapping[str, object] | None = None):
        tree = fold_constants(parse(source), constants or {})
        loop_indices = [
            index for index, node in enumerate(tree) if isinstance(node, Loop)
        ]
        if len(loop_indices) != 1:
            raise TemplateError(
                "a template has exactly one loop, outside of all other tags"
            )
        variable, body = tree[loop_indices[0]]
        scope = {
            f"{variable}.{field}": getter for field, getter in _MESSAGE_FIELDS.items()
        }
        self._opening = _compile_block(tree[: loop_indices[0]], {})
        self._turn = _compile_block(body, scope | _LOOP_FIELDS)
        self._closing = _compile_block(tree[loop_indices[0] + 1 :], {})

    def render(
        self,
        messages: Sequence[tuple[str, str]],
        start_index: int = 0,
        total_messages: int | None = None,
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render (role, text) pairs, returning the text and its generation spans in code points.

        ``messages`` may be a slice, beginning at ``start_index``, of a conversation with
        ``total_messages`` messages. Concatenating the rendered slices gives the full text.
        """
        total_messages = len(messages) if total_messages is None else total_messages
        buffer = _RenderBuffer()
        if start_index == 0:
            self._opening(None, buffer)
        for index, (role, text) in enumerate(messages, start_index):
            self._turn(TurnContext(role, text, index, total_messages), buffer)
        if start_index + len(messages) == total_messages:
            self._closing(None, buffer)
        return "".join(buffer.pieces), buffer.generated


def fold_constants(
    block: list[Statement], constants: Mapping[str, object]
) -> list[Statement]:
    """Evaluate constant expressions, eliminate dead branches and merge adjacent text."""
    folded: list[Statement] = []
    for statement in block:
        for node in _fold_statement(statement, constants):
            match folded[-1:], node:
                case _, Output(Constant("")):
                    pass
                case [Output(Constant(previous_text))], Output(Constant(text)):
                    folded[-1] = Output(Constant(f"{previous_text}{text}"))
                case _:
                    folded.append(node)
    return folded


def _fold_statement(
    node: Statement, constants: Mapping[str, object]
) -> list[Statement]:
    match node:
        case Output(value):
            return [Output(_fold_expression(value, constants))]
        case If(test, then, otherwise):
            test = _fold_expression(test, constants)
            if isinstance(test, Constant):
                return fold_constants(then if test.value else otherwise, constants)
            return [
                If(
                    test,
                    fold_constants(then, constants),
                    fold_constants(otherwise, constants),
                )
            ]
        case _:
            return [node._replace(body=fold_constants(node.body, constants))]


def _fold_expression(node: Expression, constants: Mapping[str, object]) -> Expression:
    if isinstance(node, Name) and node.path in constants:
        return Constant(constants[node.path])
    if not isinstance(node, Apply):
        return node
    arguments = tuple(
        _fold_expression(argument, constants) for argument in node.arguments
    )
    match node.operator, arguments:
        case "if", (Constant(test), then, otherwise):
            return then if test else otherwise
        case "and", (Constant(left), right):
            return right if left else Constant(left)
        case "or", (Constant(left), right):
            return Constant(left) if left else right
    node = Apply(node.operator, arguments)
    if not all(isinstance(argument, Constant) for argument in arguments):
        return node
    try:
        return Constant(_compile_expression(node, {})(None))
    except (TypeError, ZeroDivisionError) as error:
        raise TemplateError(f"cannot apply {node.operator!r}: {error}") from error


def _compile_block(
    block: list[Statement], scope: Scope, generating: bool = False
) -> Callable:
    renderers = [_compile_statement(node, scope, generating) for node in block]

    def render_block(turn: TurnContext | None, buffer: _RenderBuffer) -> None:
        for render in renderers:
            render(turn, buffer)

    return render_block


def _compile_statement(node: Statement, scope: Scope, generating: bool) -> Callable:
    match node:
        case Output(value):
            evaluate = _compile_expression(value, scope)
            return lambda turn, buffer: buffer.write(str(evaluate(turn)))
        case If(test, then, otherwise):
            condition = _compile_expression(test, scope)
            render_then, render_else = (
                _compile_block(branch, scope, generating)
                for branch in (then, otherwise)
            )
            return lambda turn, buffer: (
                render_then if condition(turn) else render_else
            )(turn, buffer)
        case Generation(body) if not generating:
            render_body = _compile_block(body, scope, generating=True)

            def render_generation(
                turn: TurnContext | None, buffer: _RenderBuffer
            ) -> None:
                start = buffer.size
                render_body(turn, buffer)
                buffer.generated.append((start, buffer.size))

            return render_generation
    raise TemplateError("loops and generation tags cannot be nested")


def _compile_expression(node: Expression, scope: Scope) -> Callable:
    if isinstance(node, Constant):
        return lambda turn: node.value
    if isinstance(node, Name):
        if node.path not in scope:
            raise TemplateError(f"unknown name {node.path!r}")
        return scope[node.path]
    arguments = [_compile_expression(argument, scope) for argument in node.arguments]
    match node.operator, arguments:
        case "if", (test, then, otherwise):
            return lambda turn: then(turn) if test(turn) else otherwise(turn)
        case "and", (left, right):
            return lambda turn: left(turn) and right(turn)
        case "or", (left, right):
            return lambda turn: left(turn) or right(turn)
    if node.operator not in OPERATORS:
        raise TemplateError(f"unknown filter {node.operator[1:]!r}")
    apply = OPERATORS[node.operator]
    return lambda turn: apply(*[argument(turn) for argument in arguments])
