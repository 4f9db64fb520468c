"""A language-agnostic lexer for source code and configuration assignments anywhere in a text.

It finds a target and its operator, parses the right-hand side into literals and references, and resolves
each reference to the assignment that defines it.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

_TARGET_PATTERN = re.compile(
    r"""
      <(?P<tag>[A-Za-z_][\w.-]*+)>(?=[^<\n]*+</(?P=tag)>)           # <name>value</name>
    | (?<![\w.-])-{0,2}(?P<name>[A-Za-z_][\w.-]*+)["']?\]?          # name, --name, "name" or table["name"]
      (?::[ ]?[\w.\[\]]++(?=[ ]=[ ]))?                              # a declared type
      [ \t]*+(?P<operator>:=|=>|<-|\+=|=(?!=)|:(?![:/]))[ \t]*+
    """,
    re.VERBOSE | re.ASCII,
)
_OPERAND_PATTERN = re.compile(
    r"""
      [bfru@]{0,2}(?P<quote>\"{3}|'{3}|["'`])
      (?P<quoted>(?:(?<=\"{3})|(?<='{3}))(?s:.*?)|(?:\\.|(?!(?P=quote))[^\\\n])*+)(?P=quote)
    | (?P<bare>(?:\$\{[\w.]++\}|[^\s"'`,;&<>()\[\]{}])++)(?P<call>[(\[])?
    """,
    re.VERBOSE | re.ASCII,
)
_CONCATENATION_PATTERN = re.compile(r"[ \t]*+(?:\+|\.\.?(?=[ ])|\|\|)\s*+")
_INTERPOLATION_PATTERN = re.compile(
    r"\$?\{{1,3}+[ ]?([\w.]++)[ ]?\}+|%\(([\w.]++)\)s|\$(?P<plain>[A-Za-z_]\w*+)",
    re.ASCII,
)
_IDENTIFIER_PATTERN = re.compile(r"\$?[A-Za-z_.]+")


@dataclass(eq=False)
class Assignment:
    """A parsed assignment. ``literals`` are text spans, and ``sources`` are the earlier assignments it references."""

    target: str
    literals: list[tuple[int, int]] = field(default_factory=list)
    sources: list["Assignment"] = field(default_factory=list)


def parse_assignments(text: str) -> Iterator[Assignment]:
    """Yield assignments in source order, including those inside strings, such as connection string parameters."""
    symbol_table: dict[str, Assignment] = {}
    previous, cursor = Assignment(""), 0
    while lhs := _TARGET_PATTERN.search(text, cursor):
        assignment = Assignment(lhs["tag"] or lhs["name"])
        if (
            assignment.target.lower() == "value"
            and previous.target.lower() in ("name", "key")
            and previous.literals
        ):
            assignment.target = text[slice(*previous.literals[0])]
        if lhs["operator"] == "+=" and assignment.target in symbol_table:
            assignment.sources.append(symbol_table[assignment.target])

        # In other contexts, an unquoted word without digits or symbols is a variable or prose, not a literal.
        allow_bare_words = (
            lhs["tag"]
            or lhs[0].endswith(f"{lhs['name']}=")
            or lhs["name"].lower() in ("name", "key")
        )
        cursor = _parse_expression(
            text, lhs.end(), assignment, symbol_table, bool(allow_bare_words)
        )
        symbol_table[assignment.target] = previous = assignment
        yield assignment


def _parse_expression(
    text: str,
    start: int,
    assignment: Assignment,
    symbol_table: dict[str, Assignment],
    allow_bare_words: bool,
) -> int:
    """Parse concatenated operands into ``assignment`` and return the offset at which to resume scanning."""
    cursor, resume_offset = start, start
    while (operand := _OPERAND_PATTERN.match(text, cursor)) and not operand["call"]:
        if operand["bare"] is None:
            _parse_literal(text, *operand.span("quoted"), assignment, symbol_table)
        elif source := symbol_table.get(operand["bare"].lstrip("$*")):
            assignment.sources.append(source)
        elif allow_bare_words or not _IDENTIFIER_PATTERN.fullmatch(operand["bare"]):
            _parse_literal(text, *operand.span("bare"), assignment, symbol_table)
            resume_offset = operand.end()
        if not (concat_operator := _CONCATENATION_PATTERN.match(text, operand.end())):
            break
        cursor = concat_operator.end()
    return operand.end() if operand and operand["call"] else resume_offset


def _parse_literal(
    text: str,
    start: int,
    end: int,
    assignment: Assignment,
    symbol_table: dict[str, Assignment],
) -> None:
    """Split a literal at its interpolated variables. A plain ``$word`` counts as a variable only if it is defined."""
    spans = []
    for placeholder in _INTERPOLATION_PATTERN.finditer(text, start, end):
        source = symbol_table.get(placeholder[placeholder.lastindex])
        if source or not placeholder["plain"]:
            spans.append((start, placeholder.start()))
            start = placeholder.end()
        if source:
            assignment.sources.append(source)
    assignment.literals += [(lo, hi) for lo, hi in [*spans, (start, end)] if lo < hi]
