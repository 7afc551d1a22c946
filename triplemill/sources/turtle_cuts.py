"""Find split points in large Turtle files and carry parser state from one split to the next.

A block is split at its first statement terminator. A block without one, because it lies inside a
very large statement, bracket or list, is split between two terms regardless of line breaks. The
preceding split is summarised by the few terms per nesting level needed to resume parsing. Folding
these summaries in file order gives the stack of open brackets at each boundary, with their nodes
and predicates.

Each split is then decoded with a short prefix that rebuilds that stack. A triple belongs to the
split containing the token after it, so it is emitted exactly once, in the original file order.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from triplemill.session import register_module_by_value
from triplemill.sources.pieces import RecordSyntax
from triplemill.sources.turtle_decoder import (
    extract_directives,
    merge_directives,
    classify_tokens,
)

register_module_by_value(__name__)

Token = tuple[
    str, int
]  # Token text and file offset. The offset is used to name blank nodes.
TokenGroup = list[
    Token
]  # A punctuation mark, a term with its tag or datatype, or a closed bracket.

_PLACEHOLDER_TERM = [("<>", -1)]
_PLACEHOLDER_PROPERTY = [("a", -1), *_PLACEHOLDER_TERM]
_MAX_GROUPS_PER_LEVEL = 8


def restore_decoder_state(preamble: str) -> tuple[str, list[Token]]:
    """Return the directives in effect at a boundary and valid tokens that restore decoder state."""
    directives, groups = json.loads(preamble or '["", []]')
    levels: list[list[TokenGroup]] = [[]]
    for group in groups:
        if _get_single_token(group) in ("[", "("):
            levels.append([])
        if _get_single_token(group) != ".":
            levels[-1].append(group)
    rebuilt_groups = (
        group for level in levels if level for group in _rebuild_level(*level)
    )
    return directives, [token for group in rebuilt_groups for token in group]


def summarise_split(text: str, offset: int, pauses: bool) -> str:
    """Return JSON with a split's directives and, if it ends mid-statement, its parser state."""
    return json.dumps(
        [
            extract_directives(text),
            _compact_groups(_iter_token_groups(text, offset)) if pauses else None,
        ]
    )


def next_preamble(preamble: str, summary: str) -> str:
    """Return the parser state after a split, given the previous state and the split's summary."""
    directives, groups = json.loads(preamble or '["", []]')
    new_directives, new_groups = json.loads(summary)
    pending_groups = [] if new_groups is None else _compact_groups(groups + new_groups)
    return json.dumps([merge_directives(directives, new_directives), pending_groups])


def _iter_token_groups(text: str, offset: int) -> Iterator[TokenGroup]:
    group: TokenGroup = []
    for token, in_directive in classify_tokens(text):
        kind = token.lastgroup
        token_text = "." if in_directive else token[kind]
        if group and kind != "tag" and "^^" not in (token_text, group[-1][0]):
            yield group
            group = []
        group.append((token_text, offset + token.start(kind)))
    if group:
        yield group


def _compact_groups(groups: Iterable[TokenGroup]) -> list[TokenGroup]:
    """Drop token groups that cannot affect later parsing, regardless of the preceding state."""
    leading: list[TokenGroup] = []
    levels: list[list[TokenGroup]] = [[]]
    for group in groups:
        symbol = _get_single_token(group)
        if symbol == ".":
            leading, levels = [group], [[]]
        elif symbol in ("[", "("):
            levels.append([group])
        elif symbol not in ("]", ")"):
            _append_to_level(levels[-1], group)
        elif len(levels) == 1:
            leading += [*levels[0][:1], group]
            levels = [[]]
        else:
            open_bracket, *content = levels.pop()
            placeholder = content and (
                _PLACEHOLDER_PROPERTY if symbol == "]" else _PLACEHOLDER_TERM
            )
            _append_to_level(levels[-1], open_bracket + placeholder + group)
    return leading + [group for level in levels for group in level]


def _append_to_level(level: list[TokenGroup], group: TokenGroup) -> None:
    """Append a group, compacting the level if it exceeds the size limit.

    Compaction keeps the subject, the first predicate, the last ``;`` with the predicate after it,
    and the final group.
    """
    level.append(group)
    if len(level) > _MAX_GROUPS_PER_LEVEL:
        last_semicolon = _last_semicolon_index(level)
        required_indices = {0, 1, last_semicolon, last_semicolon + 1, len(level) - 1}
        level[:] = [
            item for index, item in enumerate(level) if index in required_indices
        ]


def _rebuild_level(start: TokenGroup, *groups: TokenGroup) -> list[TokenGroup]:
    """Fill a compacted level's gaps with placeholders. ``start`` is its subject or bracket."""
    if _get_single_token(start) == "(":
        return (
            [start, _PLACEHOLDER_TERM, groups[-1]]
            if len(groups) > 1
            else [start, *groups]
        )
    last_semicolon = _last_semicolon_index(groups)
    previous = (
        [_PLACEHOLDER_PROPERTY, groups[last_semicolon]] if last_semicolon >= 0 else []
    )
    current = groups[last_semicolon + 1 :]
    if len(current) > 1:
        current = (
            current[0],
            _PLACEHOLDER_TERM if _get_single_token(current[-1]) == "," else [],
            current[-1],
        )
    return [start, *previous, *current]


def _last_semicolon_index(groups: Iterable[TokenGroup]) -> int:
    return max(
        (
            index
            for index, group in enumerate(groups)
            if _get_single_token(group) == ";"
        ),
        default=-1,
    )


def _get_single_token(group: TokenGroup) -> str | None:
    return group[0][0] if len(group) == 1 else None


def _summary_column() -> Column:
    """Build the column that summarises each split.

    Splits with no directive and no unfinished statement send no text to the Python UDF.
    """

    def summarise_batch(
        texts: pa.Array, offsets: pa.Array, pauses: pa.Array
    ) -> pa.Array:
        columns = (column.to_pylist() for column in (texts, offsets, pauses))
        return pa.array(list(map(summarise_split, *columns)), pa.string())

    needs_summary = F.col("pauses") | F.col("text").rlike(
        r"@(?:prefix|base)|(?i:prefix|base)[\s<#]"
    )
    text = F.when(needs_summary, F.make_valid_utf8("text")).otherwise("")
    return F.arrow_udf(summarise_batch, "string")(text, "offset", "pauses")


# Splitting only needs to skip over tokens; the decoder validates them. Punctuation has no meaning
# inside the following tokens. None of the patterns matches if the block ends mid-token.
_IRI = r"<[^>\s]*+(?!\z)>?+"
_COMMENT = r"#[^\r\n]*+(?!\z)"
_OPAQUE_TOKEN = "|".join(
    (
        *(rf"{q * 3}(?:[^{q}\\]++|\\(?s:.)|{q}(?!{q * 2}))*+{q * 3}" for q in "\"'"),
        *(rf"(?!{q * 3}){q}(?:[^{q}\\\r\n]++|\\.)*+(?!\z){q}?+" for q in "\"'"),
        _IRI,
        _COMMENT,
    )
)
_WORD_DELIMITERS = r"""\s"'<#,;\[\]()\\"""
_ANY_TOKEN = (
    rf"(?:\s++|(?:[^{_WORD_DELIMITERS}]++|\\(?s:.))++|[,;\[\]()]|{_OPAQUE_TOKEN})"
)
_PLAIN_TERM = rf"(?:{_IRI}|(?:[^@{_WORD_DELIMITERS}]++|\\(?s:.))++(?<!(?<![\w:-])(?i:prefix|base)))"
# Never split a directive, or a literal from its tag or datatype. No string or delimiter starts
# inside them, and four consecutive plain terms cannot end inside them, whatever precedes the block.
_SPLIT_POINT = rf"""(?:(?=["',;\[\]()])|(?:{_PLAIN_TERM}(?:\s++|{_COMMENT})*+){{3}}{_PLAIN_TERM}(?<!\^))"""

TURTLE_SYNTAX = RecordSyntax(
    quotes=('"""', "'''"),
    closing="\"\"\"|'''",
    token=rf"""[^"'<#.\\]++|{_OPAQUE_TOKEN}|\\(?s:.)|\.(?![\s<\[(@#])""",
    end=r"\.",
    declared=_summary_column,
    accumulate=next_preamble,
    line_quotes=('"', "'", "<", "#"),
    pause=rf"{_ANY_TOKEN}(?:(?!{_SPLIT_POINT}(?!\z)){_ANY_TOKEN})*+{_SPLIT_POINT}(?!\z)",
    # A chunk may end anywhere except inside a UTF-8 character, an escape or a sequence of quotes.
    chunk_end=rb"""[^"'\\](?![\x80-\xbf])""",
)
