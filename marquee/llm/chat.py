"""Chat formatting: a small template language compiled to Python closures.

A template has text, ``{{ expression }}``, ``{% for x in list %}``, ``{% if %}`` with
``{% elif %}`` and ``{% else %}``, and ``{% generation %}`` around what a model is to
learn to write. Expressions have strings, numbers, names, fields (``m.role``),
``loop.index``, ``loop.first`` and ``loop.last``, ``==``, ``!=``, ``+``, ``not``, ``and``,
``or``, brackets and the filters below. There are no calls and no attributes of Python
objects, so a template can reach nothing but the values it is given.

The source is parsed into a syntax tree, constant parts are folded, and each node
becomes a closure that appends to the output; a conversation is rendered
without looking at the template again. Rendering also returns the spans of
the output that lie within generation markers.

Turns are told apart by control strings. The ``escape`` filter rewrites those in a
text so that they cannot occur in it, and ``unescape`` restores the text exactly.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CODES = {"\\": "\\\\", "###": "\\h", "</turn>": "\\t"}
PLAIN = {code[1]: text for text, code in CODES.items()}
TURNS = (
    "{% for m in messages %}### {{ m.role | escape }} ###\n"
    "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}"
    "{% else %}{{ m.text | escape }}{% endif %}</turn>\n{% endfor %}"
)
TURN = re.compile(r"### (.*?) ###\n(.*?)</turn>\n", re.S)


def escape(text: str) -> str:
    return re.sub(r"\\|###|</turn>", lambda m: CODES[m[0]], text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: PLAIN[m[1]], text)


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "trim": str.strip, "upper": str.upper, "lower": str.lower}
TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
TOKEN = re.compile(r"""\s*(?:('[^']*'|"[^"]*")|(\d+)|(\w+)|(==|!=|[.+|()]))""")


class TemplateError(ValueError):
    """A template that cannot be compiled."""


@dataclass(frozen=True)
class Node:
    """A node of the syntax tree: its kind, a value, and the nodes below it."""

    kind: str
    value: object = None
    below: tuple[Node, ...] = ()


class _Expression:
    """Recursive descent over the tokens of one expression."""

    def __init__(self, source: str):
        self.tokens, at = [], 0
        source = source.strip()
        while at < len(source):
            found = TOKEN.match(source, at)
            if not found:
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.tokens.append(found)
            at = found.end()
        self.at = 0

    def take(self, *wanted: str) -> str | None:
        if self.at < len(self.tokens) and not self.tokens[self.at][1] and self.tokens[self.at][0].strip() in wanted:
            self.at += 1
            return self.tokens[self.at - 1][0].strip()
        return None

    def whole(self) -> Node:
        node = self.either()
        if self.at < len(self.tokens):
            raise TemplateError(f"did not expect {self.tokens[self.at][0]!r}")
        return node

    def either(self) -> Node:
        node = self.both()
        while self.take("or"):
            node = Node("or", None, (node, self.both()))
        return node

    def both(self) -> Node:
        node = self.negated()
        while self.take("and"):
            node = Node("and", None, (node, self.negated()))
        return node

    def negated(self) -> Node:
        if self.take("not"):
            return Node("not", None, (self.negated(),))
        node = self.joined()
        if sign := self.take("==", "!="):
            node = Node(sign, None, (node, self.joined()))
        return node

    def joined(self) -> Node:
        node = self.filtered()
        while self.take("+"):
            node = Node("+", None, (node, self.filtered()))
        return node

    def filtered(self) -> Node:
        node = self.single()
        while True:
            if self.take("."):
                node = Node("field", self.word(), (node,))
            elif self.take("|"):
                name = self.word()
                if name not in FILTERS:
                    raise TemplateError(f"no filter {name!r}")
                node = Node("filter", name, (node,))
            else:
                return node

    def word(self) -> str:
        if self.at < len(self.tokens) and self.tokens[self.at][3]:
            self.at += 1
            return self.tokens[self.at - 1][3]
        raise TemplateError("expected a name")

    def single(self) -> Node:
        if self.take("("):
            node = self.either()
            if not self.take(")"):
                raise TemplateError("missing )")
            return node
        if self.at < len(self.tokens) and self.tokens[self.at][1]:
            self.at += 1
            return Node("constant", self.tokens[self.at - 1][1][1:-1])
        if self.at < len(self.tokens) and self.tokens[self.at][2]:
            self.at += 1
            return Node("constant", int(self.tokens[self.at - 1][2]))
        return Node("name", self.word())


def parse(source: str) -> Node:
    """The syntax tree of a template."""
    parts: list[tuple[str, str]] = []
    at = 0
    for tag in TAG.finditer(source):
        parts.append(("text", source[at : tag.start()]))
        parts.append(("print", tag[1]) if tag[1] is not None else ("tag", tag[2].strip()))
        at = tag.end()
    parts.append(("text", source[at:]))
    stream = iter(parts)

    def block(*ends: str) -> tuple[Node, str]:
        found: list[Node] = []
        for kind, body in stream:
            if kind == "text":
                found.append(Node("text", body))
                continue
            if kind == "print":
                found.append(Node("print", None, (_Expression(body).whole(),)))
                continue
            word = body.split(None, 1)[0] if body else ""
            if word in ends:
                return Node("block", None, tuple(found)), body
            if word == "for" and (loop := re.fullmatch(r"for\s+(\w+)\s+in\s+(.+)", body, re.S)):
                found.append(Node("for", loop[1], (_Expression(loop[2]).whole(), block("endfor")[0])))
            elif word == "if":
                found.append(choice(body[2:]))
            elif word == "generation":
                found.append(Node("generation", None, (block("endgeneration")[0],)))
            else:
                raise TemplateError(f"did not expect {{% {body} %}}")
        if ends:
            raise TemplateError(f"missing {ends[0]}")
        return Node("block", None, tuple(found)), ""

    def choice(condition: str) -> Node:
        then, end = block("elif", "else", "endif")
        if end.startswith("elif"):
            other = choice(end[4:])
        elif end == "else":
            other = block("endif")[0]
        else:
            other = Node("block")
        return Node("if", None, (_Expression(condition).whole(), then, other))

    return block()[0]


def _value(node: Node) -> Callable[[dict], object]:
    """The closure of an expression."""
    parts = [_value(n) for n in node.below]
    match node.kind:
        case "constant":
            return lambda names, v=node.value: v
        case "name":
            return lambda names, n=node.value: names.get(n, "")
        case "field":
            return lambda names, n=node.value, of=parts[0]: of(names).get(n, "") if isinstance(of(names), dict) else ""
        case "filter":
            return lambda names, f=FILTERS[node.value], of=parts[0]: f(str(of(names)))
        case "not":
            return lambda names, of=parts[0]: not of(names)
    a, b = parts
    return {
        "==": lambda names: a(names) == b(names),
        "!=": lambda names: a(names) != b(names),
        "and": lambda names: a(names) and b(names),
        "or": lambda names: a(names) or b(names),
        "+": lambda names: str(a(names)) + str(b(names)),
    }[node.kind]


def fold(node: Node) -> Node:
    """The tree with constant expressions worked out, branches that cannot be taken
    removed, and neighbouring texts joined."""
    below = tuple(map(fold, node.below))
    node = Node(node.kind, node.value, below)
    if node.kind in ("filter", "not", "==", "!=", "and", "or", "+") and all(n.kind == "constant" for n in below):
        return Node("constant", _value(node)({}))
    if node.kind == "print" and below[0].kind == "constant":
        return Node("text", str(below[0].value))
    if node.kind == "if" and below[0].kind == "constant":
        return below[1] if below[0].value else below[2]
    if node.kind == "block":
        flat: list[Node] = []
        for n in below:
            for part in n.below if n.kind == "block" else (n,):
                if part.kind == "text" and flat and flat[-1].kind == "text":
                    flat[-1] = Node("text", str(flat[-1].value) + str(part.value))
                elif part != Node("text", ""):
                    flat.append(part)
        return Node("block", None, tuple(flat))
    return node


class _Output:
    def __init__(self):
        self.parts: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []

    def add(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


def _writer(node: Node) -> Callable[[dict, _Output], None]:
    """The closure of a statement."""
    if node.kind == "text":
        return lambda names, out, text=str(node.value): out.add(text)
    if node.kind == "print":
        return lambda names, out, value=_value(node.below[0]): out.add(str(value(names)))
    if node.kind == "block":
        steps = [_writer(n) for n in node.below]

        def run(names: dict, out: _Output) -> None:
            for step in steps:
                step(names, out)

        return run
    if node.kind == "generation":
        body = _writer(node.below[0])

        def mark(names: dict, out: _Output) -> None:
            start = out.length
            body(names, out)
            out.spans.append((start, out.length))

        return mark
    if node.kind == "if":
        condition, then, other = _value(node.below[0]), _writer(node.below[1]), _writer(node.below[2])
        return lambda names, out: (then if condition(names) else other)(names, out)
    items, each = _value(node.below[0]), _writer(node.below[1])

    def loop(names: dict, out: _Output) -> None:
        rows = items(names)
        for i, row in enumerate(rows):
            each(names | {str(node.value): row, "loop": {"index": i + 1, "first": i == 0, "last": i == len(rows) - 1}}, out)

    return loop


@functools.lru_cache(maxsize=64)
def compile_template(source: str) -> Callable[..., tuple[str, list[tuple[int, int]]]]:
    """A function from named values to the text and its generation spans."""
    write = _writer(fold(parse(source)))

    def render(**names: object) -> tuple[str, list[tuple[int, int]]]:
        out = _Output()
        write(names, out)
        return "".join(out.parts), out.spans

    return render


FORMATTED = "conv_id long, formatted string, loss_spans array<struct<start: long, end: long>>"


def format_conversations(turns: DataFrame, template: str = TURNS) -> DataFrame:
    """One row per conversation: its text and the spans to learn from.

    ``turns`` has conv_id, turn, role and text. Turns are ordered by number, then role
    and text; a null number comes first, null roles and texts are empty, repeated
    rows are turns of their own, and rows without conv_id form one conversation.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write = compile_template(template)
        for batch in batches:
            rows = [(i, *write(messages=messages)) for i, messages in zip(*(c.to_pylist() for c in batch.columns))]
            ids, texts, spans = zip(*rows) if rows else ((), (), ())
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            marked = pa.array([[{"start": a, "end": b} for a, b in s] for s in spans], kind)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(texts, pa.string()), marked], ["conv_id", "formatted", "loss_spans"])

    message = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(message)).alias("messages"))
    return grouped.mapInArrow(render, FORMATTED)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a conversation formatted by the standard template."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation and read it back: number and digest of its turns,
    and length and digest of what lies under the loss mask."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                text = row["formatted"]
                found = read_turns(text)
                learnt = "".join(unescape(text[s["start"] : s["end"]]) for s in row["loss_spans"])
                whole = "".join(f"{role}\n{said}\n" for role, said in found)
                rows.append((row["conv_id"], len(found), sha256(whole.encode()).hexdigest(), len(learnt), sha256(learnt.encode()).hexdigest(), len(text)))
            columns = list(zip(*rows)) or [()] * 6
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return format_conversations(turns).mapInArrow(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
