"""A compiler for chat templates.

Templates mix text with ``{{ value }}`` and the blocks ``for``, ``if`` (with
``elif`` and ``else``), ``set`` and ``generation``, which marks what a model
learns to say. A template is parsed into a tree, constant parts are folded into
single strings, and the tree becomes nested Python closures. Templates are
sandboxed: they reach the keys of the values they are given and the filters
listed here, no Python attributes, calls or imports.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Any

TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\}|\{#.*?#\})", re.S)
TOKEN = re.compile(r"""\s*(?:(?P<text>'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|(?P<number>\d+)|(?P<name>[A-Za-z_]\w*)|(?P<sign>==|!=|<=|>=|[<>+\-%.|()\[\]~]))""")
ESCAPES = {"n": "\n", "t": "\t", "\\": "\\", "'": "'", '"': '"'}

FILTERS: dict[str, Callable[[Any], Any]] = {
    "trim": lambda v: str(v).strip(),
    "upper": lambda v: str(v).upper(),
    "lower": lambda v: str(v).lower(),
    "length": len,
    "string": str,
}
COMPARE: dict[str, Callable[[Any, Any], Any]] = {
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "<": lambda a, b: a < b,
    ">": lambda a, b: a > b,
    "<=": lambda a, b: a <= b,
    ">=": lambda a, b: a >= b,
    "in": lambda a, b: a in b,
}
COMBINE: dict[str, Callable[[Any, Any], Any]] = {
    "+": lambda a, b: a + b,
    "-": lambda a, b: a - b,
    "%": lambda a, b: a % b,
    "~": lambda a, b: f"{a}{b}",
}


class TemplateError(ValueError):
    """The template is not in the language."""


@dataclass
class Output:
    """Rendered parts, and the ``start, end`` characters that generation blocks gave."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


# A syntax tree node is a tuple: its kind, then its parts. ("const", value) is constant.
Node = tuple
Scope = dict[str, Any]


class Expression:
    """Recursive descent over one expression, lowest precedence first."""

    def __init__(self, source: str, filters: dict[str, Callable[[Any], Any]]):
        self.tokens: list[tuple[str, str]] = []
        self.filters = filters
        at = 0
        source = source.rstrip()
        while at < len(source):
            match = TOKEN.match(source, at)
            if not match:
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.tokens.append((match.lastgroup or "", match[match.lastgroup or 0]))
            at = match.end()

    def take(self, *values: str) -> str | None:
        if self.tokens and self.tokens[0][0] != "text" and self.tokens[0][1] in values:
            return self.tokens.pop(0)[1]
        return None

    def need(self, value: str) -> None:
        if not self.take(value):
            raise TemplateError(f"{value!r} expected")

    def parse(self) -> Node:
        node = self.either()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r}")
        return node

    def either(self) -> Node:
        node = self.both()
        while self.take("or"):
            node = ("or", node, self.both())
        return node

    def both(self) -> Node:
        node = self.negated()
        while self.take("and"):
            node = ("and", node, self.negated())
        return node

    def negated(self) -> Node:
        if self.take("not"):
            return fold("call", lambda v: not v, self.negated())
        left = self.joined()
        if sign := self.take(*COMPARE):
            return fold("call", COMPARE[sign], left, self.joined())
        return left

    def joined(self) -> Node:
        node = self.value()
        while sign := self.take(*COMBINE):
            node = fold("call", COMBINE[sign], node, self.value())
        return node

    def value(self) -> Node:
        if not self.tokens:
            raise TemplateError("a value is missing")
        if self.take("("):
            node = self.either()
            self.need(")")
        else:
            kind, word = self.tokens.pop(0)
            if kind == "text":
                node = ("const", re.sub(r"\\(.)", lambda m: ESCAPES.get(m[1], m[0]), word[1:-1], flags=re.S))
            elif kind == "number":
                node = ("const", int(word))
            elif kind == "name":
                node = ("const", {"true": True, "false": False, "none": None}[word]) if word in ("true", "false", "none") else ("name", word)
            else:
                raise TemplateError(f"unexpected {word!r}")
        while sign := self.take(".", "[", "|"):
            if sign == "[":
                node = ("item", node, self.either())
                self.need("]")
                continue
            if not self.tokens or self.tokens[0][0] != "name":
                raise TemplateError("a name is missing")
            name = self.tokens.pop(0)[1]
            if sign == ".":
                node = ("item", node, ("const", name))
            elif name in self.filters:
                node = fold("call", self.filters[name], node)
            else:
                raise TemplateError(f"no filter {name!r}")
        return node


def fold(kind: str, do: Callable[..., Any], *parts: Node) -> Node:
    """A call, or its result where all parts are constant."""
    if all(part[0] == "const" for part in parts):
        return ("const", do(*(part[1] for part in parts)))
    return (kind, do, *parts)


def parse(source: str, filters: dict[str, Callable[[Any], Any]]) -> list[Node]:
    """The syntax tree of a template."""
    pieces = TAG.split(source)
    at = 0

    def body(*ends: str) -> tuple[list[Node], str]:
        nonlocal at
        nodes: list[Node] = []
        while at < len(pieces):
            piece = pieces[at]
            at += 1
            if at % 2:
                nodes.append(("text", piece))
            elif piece.startswith("{{"):
                nodes.append(("show", Expression(piece[2:-2], filters).parse()))
            elif piece.startswith("{%"):
                inside = piece[2:-2].strip()
                word = inside.split(None, 1)[0] if inside else ""
                rest = inside[len(word) :]
                if word in ends:
                    return nodes, inside
                nodes.append(block(word, rest))
        if ends:
            raise TemplateError(f"{ends[-1]} is missing")
        return nodes, ""

    def block(word: str, rest: str) -> Node:
        if word == "for":
            match = re.fullmatch(r"\s*([A-Za-z_]\w*)\s+in\s+(.+)", rest, re.S)
            if not match:
                raise TemplateError(f"cannot read for {rest!r}")
            return ("for", match[1], Expression(match[2], filters).parse(), body("endfor")[0])
        if word == "if":
            test = Expression(rest, filters).parse()
            then, end = body("elif", "else", "endif")
            if end.startswith("elif"):
                return ("if", test, then, [block("if", end[4:])])
            return ("if", test, then, body("endif")[0] if end == "else" else [])
        if word == "set":
            match = re.fullmatch(r"\s*([A-Za-z_]\w*)\s*=(.+)", rest, re.S)
            if not match:
                raise TemplateError(f"cannot read set {rest!r}")
            return ("set", match[1], Expression(match[2], filters).parse())
        if word == "generation":
            return ("generation", body("endgeneration")[0])
        raise TemplateError(f"no block {word!r}")

    return simplify(body()[0])


def simplify(nodes: list[Node]) -> list[Node]:
    """Turn constant values into text, drop branches never taken, and join neighbouring texts."""
    out: list[Node] = []
    for node in nodes:
        if node[0] == "show" and node[1][0] == "const":
            node = ("text", str(node[1][1]))
        if node[0] == "if" and node[1][0] == "const":
            more = simplify(node[2] if node[1][1] else node[3])
        else:
            more = [tuple(simplify(part) if isinstance(part, list) else part for part in node)]
        for new in more:
            if new[0] == "text" and out and out[-1][0] == "text":
                out[-1] = ("text", out[-1][1] + new[1])
            elif new != ("text", ""):
                out.append(new)
    return out


def pick(value: Any, key: Any) -> Any:
    """Keys of dicts and positions of lists; nothing else can be reached."""
    if isinstance(value, dict):
        return value.get(key)
    if isinstance(value, (list, tuple, str)) and isinstance(key, int):
        return value[key]
    return None


def evaluate(node: Node) -> Callable[[Scope], Any]:
    kind, *parts = node
    if kind == "const":
        return lambda scope: parts[0]
    if kind == "name":
        return lambda scope: scope.get(parts[0])
    if kind == "call":
        do, inner = parts[0], [evaluate(part) for part in parts[1:]]
        if len(inner) == 1:
            only = inner[0]
            return lambda scope: do(only(scope))
        a, b = inner
        return lambda scope: do(a(scope), b(scope))
    left, right = evaluate(parts[0]), evaluate(parts[1])
    if kind == "item":
        return lambda scope: pick(left(scope), right(scope))
    if kind == "or":
        return lambda scope: left(scope) or right(scope)
    return lambda scope: left(scope) and right(scope)


def generate(nodes: list[Node]) -> Callable[[Scope, Output], None]:
    """Closures that write the nodes."""
    steps = [step(node) for node in nodes]

    def run(scope: Scope, out: Output) -> None:
        for each in steps:
            each(scope, out)

    return run


def step(node: Node) -> Callable[[Scope, Output], None]:
    kind, *parts = node
    if kind == "text":
        return lambda scope, out: out.write(parts[0])
    if kind == "show":
        value = evaluate(parts[0])
        return lambda scope, out: out.write("" if (v := value(scope)) is None else str(v))
    if kind == "set":
        name, value = parts[0], evaluate(parts[1])
        return lambda scope, out: scope.__setitem__(name, value(scope))
    if kind == "if":
        test, then, other = evaluate(parts[0]), generate(parts[1]), generate(parts[2])
        return lambda scope, out: then(scope, out) if test(scope) else other(scope, out)
    if kind == "generation":
        inner = generate(parts[0])

        def mark(scope: Scope, out: Output) -> None:
            start = out.length
            inner(scope, out)
            out.spans.append((start, out.length))

        return mark
    name, values, inner = parts[0], evaluate(parts[1]), generate(parts[2])

    def loop(scope: Scope, out: Output) -> None:
        items = values(scope) or []
        for i, item in enumerate(items):
            inner({**scope, name: item, "loop": {"index": i + 1, "index0": i, "first": i == 0, "last": i == len(items) - 1}}, out)

    return loop


def compile_template(source: str, filters: dict[str, Callable[[Any], Any]] | None = None) -> Callable[..., tuple[str, list[tuple[int, int]]]]:
    """A function from named values to the rendered text and its generation spans.

    ``filters`` adds to the filters that templates may use.
    """
    run = generate(parse(source, FILTERS | (filters or {})))

    def render(**values: Any) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        run(dict(values), out)
        return "".join(out.parts), out.spans

    return render
