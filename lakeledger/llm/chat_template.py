"""Chat templates, compiled to Python closures that render conversations.

The template language has literal text; values, ``{{ turn.role }}``, ``{{ turn.text }}``
and ``{{ "text" }}``, with filters (``| title``, ``| upper``, ``| lower``, ``| trim``); and
blocks, each closed by ``{% end %}``: ``{% for turn in turns %}``, ``{% if turn.role == "user" %}``
(or ``!=``) with ``{% else %}``, and ``{% generation %}``, which marks what a model
learns to write. There is nothing else to call or reach, so a template cannot run code.

Control strings of the template are escaped with a backslash where roles and texts
hold them, and so are backslashes; ``unescape`` undoes it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

TAG = re.compile(r"(\{%.*?%\}|\{\{.*?\}\})", re.S)
VALUE = re.compile(r'(?:turn\.(role|text)|"([^"]*)")((?:\s*\|\s*\w+)*)')
TEST = re.compile(r"if\s+(.+?)\s*(==|!=)\s*(.+)")
FILTERS: dict[str, Callable[[str], str]] = {"title": str.title, "upper": str.upper, "lower": str.lower, "trim": str.strip}

Turn = tuple[str, str]


class TemplateError(ValueError):
    """A template that the language does not allow."""


@dataclass(frozen=True)
class Text:
    value: str


@dataclass(frozen=True)
class Field:
    name: str
    filters: tuple[str, ...]


@dataclass(frozen=True)
class Loop:
    body: list


@dataclass(frozen=True)
class Generation:
    body: list


@dataclass(frozen=True)
class Choice:
    left: Text | Field
    equal: bool
    right: Text | Field
    body: list
    other: list


def filtered(value: str, filters: Sequence[str]) -> str:
    for name in filters:
        value = FILTERS[name](value)
    return value


def parse_value(source: str) -> Text | Field:
    found = VALUE.fullmatch(source.strip())
    filters = tuple(re.findall(r"\w+", found[3])) if found else ()
    if not found or not set(filters) <= set(FILTERS):
        raise TemplateError(f"not a value: {source}")
    return Field(found[1], filters) if found[1] else Text(filtered(found[2], filters))


def parse(source: str) -> list:
    """The syntax tree of a template."""
    tags = iter([*TAG.split(source), "{% end %}"])

    def body(*stops: str) -> tuple[list, str]:
        nodes: list = []
        for tag in tags:
            if tag.startswith("{{"):
                nodes.append(parse_value(tag[2:-2]))
            elif not tag.startswith("{%"):
                nodes.append(Text(tag))
            elif (name := " ".join(tag[2:-2].split())) in stops:
                return nodes, name
            elif name == "for turn in turns":
                nodes.append(Loop(body("end")[0]))
            elif name == "generation":
                nodes.append(Generation(body("end")[0]))
            elif test := TEST.fullmatch(name):
                yes, stop = body("end", "else")
                no = body("end")[0] if stop == "else" else []
                nodes.append(Choice(parse_value(test[1]), test[2] == "==", parse_value(test[3]), yes, no))
            else:
                raise TemplateError(f"unexpected tag: {name}")
        raise TemplateError("a block has no end")

    nodes, _ = body("end")
    if next(tags, None) is not None:
        raise TemplateError("an end without a block")
    return nodes


def fold(nodes: list) -> list:
    """Settle tests of constants and join neighbouring literal texts."""
    out: list = []
    for node in nodes:
        match node:
            case Choice(Text(left), equal, Text(right), yes, no):
                new = fold(yes if (left == right) == equal else no)
            case Choice(left, equal, right, yes, no):
                new = [Choice(left, equal, right, fold(yes), fold(no))]
            case Loop(body) | Generation(body):
                new = [type(node)(fold(body))]
            case _:
                new = [node]
        for item in new:
            if isinstance(item, Text) and out and isinstance(out[-1], Text):
                out[-1] = Text(out[-1].value + item.value)
            elif item != Text(""):
                out.append(item)
    return out


class Page:
    """Rendered text in parts, its length so far and the spans marked for learning."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


class ChatTemplate:
    """A compiled template.

    ``controls`` are the strings that structure its output; none may overlap itself.
    """

    def __init__(self, source: str, controls: Sequence[str]):
        for control in controls:
            if not control or "\\" in control or any(control.startswith(control[i:]) for i in range(1, len(control))):
                raise TemplateError(f"not a control string: {control!r}")
        self.escaped = re.compile("|".join(map(re.escape, ("\\", *sorted(controls, key=len, reverse=True)))))
        self.run = self.compiled(fold(parse(source)))

    def escape(self, text: str) -> str:
        return self.escaped.sub(lambda found: "\\" + found[0], text)

    def value(self, node: Text | Field) -> Callable[[Turn], str]:
        if isinstance(node, Text):
            return lambda turn: node.value
        place = ("role", "text").index(node.name)
        return lambda turn: filtered(turn[place], node.filters)

    def compiled(self, nodes: list) -> Callable[[Page, Sequence[Turn], Turn], None]:
        steps = [self.step(node) for node in nodes]

        def run(page: Page, turns: Sequence[Turn], turn: Turn) -> None:
            for step in steps:
                step(page, turns, turn)

        return run

    def step(self, node) -> Callable[[Page, Sequence[Turn], Turn], None]:
        match node:
            case Text(text):
                return lambda page, turns, turn: page.write(text)
            case Field():
                value = self.value(node)
                return lambda page, turns, turn: page.write(self.escape(value(turn)))
            case Loop(nodes):
                body = self.compiled(nodes)

                def loop(page: Page, turns: Sequence[Turn], turn: Turn) -> None:
                    for each in turns:
                        body(page, turns, each)

                return loop
            case Generation(nodes):
                body = self.compiled(nodes)

                def generation(page: Page, turns: Sequence[Turn], turn: Turn) -> None:
                    start = page.length
                    body(page, turns, turn)
                    page.spans.append((start, page.length))

                return generation
            case Choice(left, equal, right, yes, no):
                a, b, then, other = self.value(left), self.value(right), self.compiled(yes), self.compiled(no)
                return lambda page, turns, turn: (then if (a(turn) == b(turn)) == equal else other)(page, turns, turn)
        raise TypeError(node)

    def render(self, turns: Sequence[Turn]) -> tuple[str, list[tuple[int, int]]]:
        """The formatted conversation, and the spans of it that are learned."""
        page = Page()
        self.run(page, turns, ("", ""))
        return "".join(page.parts), page.spans


def unescape(text: str) -> str:
    """Undo the escapes of a rendered role or text."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)
