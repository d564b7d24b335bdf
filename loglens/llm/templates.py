"""A small template language for conversations, compiled to Python closures.

Text is copied. ``{{ value | filter }}`` inserts a value. ``{% for x in xs %}``,
``{% if test %}``/``{% elif test %}``/``{% else %}``/``{% endif %}`` and ``{% endfor %}``
work as usual, and ``{% generation %}`` .. ``{% endgeneration %}`` marks what a model
should learn to write. A ``-`` inside a tag's bracket removes the white space on that side.
Values are strings, names, ``name.field`` or ``name['field']``, ``==``, ``!=``, ``not``,
``and``, ``or`` and ``+``. In a loop, ``loop`` has ``index``, ``index0``, ``first`` and
``last``. Anything else is refused. Nothing else of Python can be reached: fields are
looked up in mappings only, and filters are the functions passed in.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping

Piece = tuple[str, bool]  # text, and whether it is generated
_PARTS = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.S)
_TOKENS = re.compile(r"""\s*(?:("(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*')|([A-Za-z_]\w*)|(==|!=|[][+|.()]))""")
_LOOP_FIELDS = ("index", "index0", "first", "last")
_ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}


class TemplateError(ValueError):
    """The template's text is not in the language."""


class _Expression:
    """Recursive descent over one expression's tokens; builds tuples ``(kind, ...)``."""

    def __init__(self, source: str):
        self.tokens, at = [], 0
        source = source.strip()
        while at < len(source):
            found = _TOKENS.match(source, at)
            if not found:
                raise TemplateError(f"can't read {source[at:]!r}")
            self.tokens.append(found.group(found.lastindex))
            at = found.end()

    def next(self) -> str:
        return self.tokens.pop(0) if self.tokens else ""

    def accept(self, *choices: str) -> str:
        return self.next() if self.tokens and self.tokens[0] in choices else ""

    def whole(self) -> tuple:
        tree = self.binary(0)
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0]!r}")
        return tree

    def binary(self, level: int) -> tuple:
        levels = (("or",), ("and",), ("==", "!="), ("+",))
        if level == len(levels):
            return self.filtered()
        if level == 2 and self.accept("not"):
            return _folded(("not", self.binary(2)))
        left = self.binary(level + 1)
        while kind := self.accept(*levels[level]):
            left = _folded((kind, left, self.binary(level + 1)))
        return left

    def filtered(self) -> tuple:
        tree = self.atom()
        while self.accept("|"):
            tree = ("filter", self.next(), tree)
        return tree

    def atom(self) -> tuple:
        token = self.next()
        if token == "(":
            tree = self.binary(0)
            if not self.accept(")"):
                raise TemplateError("missing )")
            return tree
        if token[:1] in ("'", '"'):
            return ("text", _unquoted(token))
        if not token.isidentifier():
            raise TemplateError(f"expected a value, not {token!r}")
        tree = ("name", token)
        while opened := self.accept(".", "["):
            field = self.next()
            if not (field.isidentifier() if opened == "." else field[:1] in ("'", '"') and self.accept("]")):
                raise TemplateError(f"expected a field, not {field!r}")
            tree = ("field", tree, field if opened == "." else _unquoted(field))
            if tree[1] == ("name", "loop") and tree[2] not in _LOOP_FIELDS:
                raise TemplateError(f"loop has no {tree[2]!r}")
        return tree


def _unquoted(token: str) -> str:
    return re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), token[1:-1], flags=re.S)


_OPERATIONS: dict[str, Callable] = {
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "+": lambda a, b: a + b,
    "and": lambda a, b: a and b,
    "or": lambda a, b: a or b,
    "not": lambda a: not a,
}


def _folded(tree: tuple) -> tuple:
    """A constant in place of an operation on constants."""
    kind, *parts = tree
    return ("text", _OPERATIONS[kind](*(p[1] for p in parts))) if all(p[0] == "text" for p in parts) else tree


def _value(tree: tuple, filters: Mapping[str, Callable]) -> Callable[[dict], object]:
    kind, *parts = tree
    if kind == "text":
        return lambda scope: parts[0]
    if kind == "name":
        return lambda scope: scope.get(parts[0], "")
    if kind == "field":
        owner, name = _value(parts[0], filters), parts[1]

        def field(scope: dict) -> object:
            found = owner(scope)
            return found.get(name, "") if isinstance(found, Mapping) else ""

        return field
    if kind == "filter":
        if parts[0] not in filters:
            raise TemplateError(f"no filter {parts[0]!r}")
        change, inner = filters[parts[0]], _value(parts[1], filters)
        return lambda scope: change(inner(scope))
    operands = [_value(p, filters) for p in parts]
    if kind == "and":
        return lambda scope: operands[0](scope) and operands[1](scope)
    if kind == "or":
        return lambda scope: operands[0](scope) or operands[1](scope)
    return lambda scope: _OPERATIONS[kind](*(f(scope) for f in operands))


def _condition(test: str, parts: list[str]) -> list[tuple]:
    """The branches of an ``if`` or ``elif``; only one if its test is constant."""
    tree = _Expression(test).whole()
    then, closer, rest = _parse(parts, ("elif", "else", "endif"))
    other = _condition(rest, parts) if closer == "elif" else _parse(parts, ("endif",))[0] if closer == "else" else []
    return (then if tree[1] else other) if tree[0] == "text" else [("if", tree, then, other)]


def _parse(parts: list[str], closers: tuple[str, ...]) -> tuple[list[tuple], str, str]:
    """Statements up to one of ``closers``, which one it was, and what stands behind its word."""
    body: list[tuple] = []
    while parts:
        part = parts.pop(0)
        if part.startswith("{{"):
            body.append(("insert", _Expression(part[2:-2]).whole()))
        elif part.startswith("{%"):
            word, _, rest = part[2:-2].strip().partition(" ")
            if word in closers:
                return body, word, rest
            if word == "for":
                name, found, source = rest.partition(" in ")
                if not found or not name.strip().isidentifier():
                    raise TemplateError(f"can't read {part!r}")
                body.append(("for", name.strip(), _Expression(source).whole(), _parse(parts, ("endfor",))[0]))
            elif word == "if":
                body += _condition(rest, parts)
            elif word == "generation":
                body.append(("generation", _parse(parts, ("endgeneration",))[0]))
            else:
                raise TemplateError(f"unknown {part!r}")
        elif part:
            body.append(("insert", ("text", part)))
    if closers:
        raise TemplateError(f"missing {closers[-1]}")
    return body, "", ""


def _joined(body: list[tuple]) -> list[tuple]:
    """Neighbouring constant texts as one."""
    out: list[tuple] = []
    for step in body:
        if step[0] == "insert" and step[1][0] == "text" and out and out[-1][0] == "insert" and out[-1][1][0] == "text":
            out[-1] = ("insert", ("text", out[-1][1][1] + step[1][1]))
        else:
            out.append(step)
    return out


def _rounds(items: Iterable) -> Iterator[tuple[object, dict]]:
    """Each item with what ``loop`` says about it; one item is read ahead."""
    rest = iter(items)
    item = next(rest, rest)
    index = 0
    while item is not rest:
        following = next(rest, rest)
        yield item, {"index": index + 1, "index0": index, "first": index == 0, "last": following is rest}
        item, index = following, index + 1


def _block(body: list[tuple], filters: Mapping[str, Callable], generated: bool) -> Callable[[dict], Iterator[Piece]]:
    steps: list[Callable[[dict], Iterator[Piece]]] = []
    for kind, *parts in _joined(body):
        if kind == "insert":
            steps.append(lambda scope, value=_value(parts[0], filters): iter(((str(value(scope)), generated),)))
        elif kind == "generation":
            steps.append(_block(parts[0], filters, True))
        elif kind == "if":
            test, then, other = _value(parts[0], filters), _block(parts[1], filters, generated), _block(parts[2], filters, generated)
            steps.append(lambda scope, test=test, then=then, other=other: (then if test(scope) else other)(scope))
        else:
            items, inner = _value(parts[1], filters), _block(parts[2], filters, generated)
            steps.append(lambda scope, name=parts[0], items=items, inner=inner: (p for x, loop in _rounds(items(scope)) for p in inner(scope | {"loop": loop, name: x})))

    def run(scope: dict) -> Iterator[Piece]:
        for step in steps:
            yield from step(scope)

    return run


def compiled(template: str, filters: Mapping[str, Callable[[str], str]]) -> Callable[[Iterable[Mapping]], Iterator[Piece]]:
    """A function from messages to pieces of text, made one message at a time."""
    template = re.sub(r"-([%}]\})\s*", r"\1", re.sub(r"\s*(\{[{%])-", r"\1", template))
    render = _block(_parse(_PARTS.split(template), ())[0], filters, False)
    return lambda messages: render({"messages": messages})
