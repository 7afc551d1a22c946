"""Decode one split of Turtle 1.1 within a task, since SQL cannot parse nested structures."""

from __future__ import annotations

import re
from collections.abc import Callable, Generator, Iterator
from typing import NoReturn

from triplemill.functions.terms import BLANK_PREFIX, BNODE, IRI, LITERAL
from triplemill.session import register_module_by_value
from triplemill.sources.rdf_syntax import (
    BLANK_LABEL,
    ECHAR,
    ECHAR_MEANINGS,
    IRI_BODY,
    LANGUAGE_TAG,
    PN_CHARS,
    PN_CHARS_BASE,
    PN_PREFIX,
    UCHAR,
    string_body,
)
from triplemill.vocabulary import RDF, XSD

register_module_by_value(__name__)

Object = tuple[str, str, str, str]

# A generator that parses one nesting level. It yields a nested level and receives its parsed node.
Level = Generator["Level | None", Object, Object | None]

_RDF, _XSD = RDF.iri, XSD.iri
_NIL = (_RDF + "nil", IRI, "", "")
_PLX = r"%[0-9A-Fa-f]{2}|\\[_~.\-!$&'()*+,;=/?#@%]"
_PN_LOCAL = rf"(?:[0-9_:{PN_CHARS_BASE}]|{_PLX})(?:\.*+(?:[:{PN_CHARS}]++|{_PLX}))*+"
_STRING = "|".join(
    rf"{q * 3}(?:{q}{{0,2}}(?:[^{q}\\]++|{ECHAR}|{UCHAR}))*+{q * 3}"
    rf"|(?!{q * 3}){q}{string_body(q)}{q}"
    for q in "\"'"
)
_TOKENS = {
    "name": rf"(?:{PN_PREFIX})?:(?:{_PN_LOCAL})?",
    "mark": r"[;,\[\]()]|\.(?![0-9])|\^\^|a",
    "string": _STRING,
    "iri": rf"<{IRI_BODY}>",
    "label": rf"_:{BLANK_LABEL}",
    "tag": rf"@{LANGUAGE_TAG}",
    "double": r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)[eE][+-]?[0-9]+",
    "decimal": r"[+-]?[0-9]*\.[0-9]+",
    "integer": r"[+-]?[0-9]+",
    "boolean": r"true|false",
    "keyword": r"(?ai:prefix|base)",
    "end": r"\Z",
    "unknown": r"(?s:.)",
}
_TOKEN = re.compile(
    r"(?:[ \t\r\n]++|#[^\r\n]*+)*+(?:"
    + "|".join(f"(?P<{kind}>{pattern})" for kind, pattern in _TOKENS.items())
    + ")"
)
_ESCAPE = re.compile(r"\\(?:u(.{4})|U(.{8})|(.))")
_SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*:")
_IRI_PARTS = re.compile(
    r"([A-Za-z][A-Za-z0-9+.-]*:|)(//[^/?#]*|)([^?#]*)(\?[^#]*|)(.*)", re.DOTALL
)


class Decoder:
    """Parses statements into ``triples``, raising ``ValueError`` at the first syntax error.

    ``blank_node_namer`` names a blank node from its label or, if unlabelled, its text offset.
    """

    def __init__(self, blank_node_namer: Callable[[str | int], str] = str) -> None:
        self.base = ""
        self.prefixes: dict[str, str] = {}
        self.triples: list[tuple[str, ...]] = []
        self._name_node = blank_node_namer

    def read(self, text: str) -> Decoder:
        """Decode the entire text and return this decoder."""
        for _ in self.step_through(tokenize(text)):
            pass
        return self

    def step_through(
        self, tokens: Iterator[re.Match], first_line: int = 1
    ) -> Iterator[None]:
        """Decode tokens, yielding often (even mid-statement) so callers can flush ``triples``."""
        self._first_line = first_line
        self._tokens = tokens
        self._text = ""
        self._advance()
        while self._kind != "end":
            if _starts_directive(self._kind, self._text):
                self._directive()
            else:
                yield from _run_trampoline(self._statement())

    def _advance(self) -> str:
        """Consume the current token and return its text."""
        consumed = self._text
        self._match = next(self._tokens)
        self._kind = self._match.lastgroup
        self._text = self._match[self._kind]
        return consumed

    def _accept(self, symbol: str) -> bool:
        return self._text == symbol and bool(self._advance())

    def _expect(self, symbol: str) -> None:
        if not self._accept(symbol):
            self._fail(repr(symbol))

    def _fail(self, expected: str) -> NoReturn:
        text = self._match.string
        start = self._match.start(self._kind)
        line = self._first_line + text.count("\n", 0, start)
        found = (
            repr(text[start : start + 30].splitlines()[0]) if self._text else "the end"
        )
        raise ValueError(f"line {line}: expected {expected} but found {found}")

    def _directive(self) -> None:
        keyword = self._advance()
        if keyword.lower().endswith("base"):
            self.base = self._bracketed_iri()
        elif self._kind == "name" and not self._text.partition(":")[2]:
            prefix = self._advance()[:-1]
            self.prefixes[prefix] = self._bracketed_iri()
        else:
            self._fail("a prefix")
        if keyword.startswith("@"):
            self._expect(".")

    def _statement(self) -> Level:
        if self._kind not in ("name", "iri", "label") and self._text not in ("[", "("):
            self._fail("a subject")
        is_property_list = self._text == "[" and not _is_empty_bracket_pair(self._match)
        subject = (self._plain_object() or (yield self._nested_object()))[0]
        if not (is_property_list and self._text == "."):
            yield from self._properties(subject)
        self._expect(".")

    def _properties(self, subject: str) -> Level:
        while True:
            predicate = _RDF + "type" if self._accept("a") else self._iri("a predicate")
            while True:
                value = self._plain_object() or (yield self._nested_object())
                self.triples.append((subject, predicate, *value))
                if not self._accept(","):
                    break
                yield None
            if self._text != ";":
                return
            while self._accept(";"):
                pass
            if self._text in (".", "]"):
                return

    def _plain_object(self) -> Object | None:
        kind = self._kind
        if kind == "string":
            return self._literal()
        if kind == "label":
            return (
                self._name_node(self._advance().removeprefix(BLANK_PREFIX)),
                BNODE,
                "",
                "",
            )
        if kind in ("integer", "decimal", "double", "boolean"):
            return self._advance(), LITERAL, _XSD + kind, ""
        return (
            None if self._text in ("[", "(") else (self._iri("an object"), IRI, "", "")
        )

    def _nested_object(self) -> Level:
        """Parse ``[ ... ]`` or ``( ... )``, naming the node after its opening bracket's offset."""
        node = cell = self._name_node(self._match.start(self._kind)), BNODE, "", ""
        if self._advance() == "[":
            if self._text != "]":
                yield from self._properties(node[0])
            self._expect("]")
            return node
        if self._accept(")"):
            return _NIL
        while cell != _NIL:
            item = self._plain_object() or (yield self._nested_object())
            next_cell = (
                self._name_node(self._match.start(self._kind)) + "c",
                BNODE,
                "",
                "",
            )
            rest = _NIL if self._text == ")" else next_cell
            self.triples += (cell[0], _RDF + "first", *item), (
                cell[0],
                _RDF + "rest",
                *rest,
            )
            cell = rest
            yield None
        self._advance()
        return node

    def _literal(self) -> Object:
        token = self._advance()
        text = _unescape(token[3:-3] if token[:3] in ('"""', "'''") else token[1:-1])
        if self._kind == "tag":
            return text, LITERAL, _RDF + "langString", self._advance()[1:].lower()
        return (
            text,
            LITERAL,
            self._iri("a datatype") if self._accept("^^") else _XSD + "string",
            "",
        )

    def _iri(self, expected: str) -> str:
        if self._kind != "name":
            return self._bracketed_iri(expected)
        prefix, _, local_name = self._text.partition(":")
        if prefix not in self.prefixes:
            self._fail("a declared prefix")
        self._advance()
        return self.prefixes[prefix] + local_name.replace("\\", "")

    def _bracketed_iri(self, expected: str = "an IRI") -> str:
        if self._kind != "iri":
            self._fail(expected)
        return resolve_iri(_unescape(self._advance()[1:-1]), self.base)


def tokenize(text: str) -> Iterator[re.Match]:
    """Return token matches followed by an ``end`` token. ``lastgroup`` gives each token's kind."""
    return _TOKEN.finditer(text)


def classify_tokens(text: str) -> Iterator[tuple[re.Match, bool]]:
    """Yield each token with a flag indicating whether it is part of a directive."""
    remaining, previous_kind = 0, None
    for token in tokenize(text):
        if (kind := token.lastgroup) == "end":
            return
        if previous_kind != "string" and _starts_directive(kind, token[kind]):
            remaining = (
                2 + token[kind].lower().endswith("prefix") + token[kind].startswith("@")
            )
        yield token, remaining > 0
        remaining, previous_kind = remaining - 1, kind


def extract_directives(text: str) -> str:
    """Return only the prefix and base declarations in the text."""
    return " ".join(
        token[token.lastgroup]
        for token, in_directive in classify_tokens(text)
        if in_directive
    )


def merge_directives(earlier: str, later: str) -> str:
    """Return the deduplicated declarations in effect after ``earlier`` and then ``later``."""
    if not later:
        return earlier
    try:
        decoder = Decoder().read(earlier).read(later)
    except ValueError:
        return earlier
    declarations = [
        f"PREFIX {prefix}: <{iri}>" for prefix, iri in decoder.prefixes.items()
    ]
    return " ".join([*declarations, f"BASE <{decoder.base}>"])


def resolve_iri(reference: str, base: str) -> str:
    """Resolve an IRI reference per RFC 3986, section 5.2. Without a base, return it unchanged."""
    if not base or _SCHEME.match(reference):
        return reference
    scheme, base_host, base_path, base_query, _ = _IRI_PARTS.match(base).groups()
    _, host, path, query, fragment = _IRI_PARTS.match(reference).groups()
    if not host and not path:
        return scheme + base_host + base_path + (query or base_query) + fragment
    if not host and not path.startswith("/"):
        path = (base_path[: base_path.rfind("/") + 1] or "/" * bool(base_host)) + path
    segments: list[str] = []
    for segment in path.split("/"):
        if segment == ".." and segments not in ([], [""]):
            segments.pop()
        elif segment not in (".", ".."):
            segments.append(segment)
    if segment in (".", ".."):
        segments.append("")
    return scheme + (host or base_host) + "/".join(segments) + query + fragment


def _run_trampoline(root_level: Level) -> Iterator[None]:
    """Run nested levels on an explicit stack to avoid Python's recursion limit."""
    stack, node = [root_level], None
    while stack:
        try:
            nested_level, node = stack[-1].send(node), None
            if nested_level:
                stack.append(nested_level)
        except StopIteration as stop:
            node = stop.value
            stack.pop()
        yield


def _is_empty_bracket_pair(bracket: re.Match) -> bool:
    return _TOKEN.match(bracket.string, bracket.end())["mark"] in ("]", ")")


def _starts_directive(kind: str, text: str) -> bool:
    return kind == "keyword" or text in ("@prefix", "@base")


def _unescape(text: str) -> str:
    def decode(escape: re.Match) -> str:
        digits = escape[1] or escape[2]
        return (
            chr(int(digits, 16)) if digits else ECHAR_MEANINGS.get(escape[3], escape[3])
        )

    return _ESCAPE.sub(decode, text) if "\\" in text else text
