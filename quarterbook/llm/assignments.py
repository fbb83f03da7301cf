"""A tolerant, language-agnostic lexer for assignments in source code and configuration files.

Parses `name = value` with `=`, `:`, `:=`, `=>` or `+=`, where the name may be quoted, subscripted
or typed, as well as `#define NAME value`, `ENV NAME value` and `<name>value</name>`. Also parses
setters such as `put("name", value)`, the option `--name value`, and settings with a `name` or `key`
followed by its `value`. A value is a concatenation of strings, bare words and variable references.
Every pattern runs in linear time.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

TARGET_PATTERN = re.compile(
    r"""
      (?<![\w.$-]) (?P<name>[\w.$-]++) ["']? \]? [ \t]*+
      (?: : [ \t]*+ &? (?:[Ss]tr(?:ing)?|bytes|Final(?:\[str\])?) [ \t]*+ (?==)
        | \[\d*+\] [ \t]*+ )?
      (?P<operator> := | => | \+= | =(?![=~]) | :(?![:/]) ) [ \t]*+
    | ^ [ \t]*+ (?:\#define|ENV) [ \t]++ (?P<declared>\w++) [ \t]++
    | \b (?:[Ss]et|put|define) \w*+ \( [ \t]*+ ["'] (?P<setting>[\w.-]++) ["'] , [ \t]*+
    | (?<!\S) -- (?P<option>\w[\w-]*+) [ \t]++ (?!-)
    | < (?P<tag>[\w.-]++) > (?P<content>[^<\n]++) (?=</)
    """,
    re.VERBOSE | re.MULTILINE | re.ASCII,
)
TERM_PATTERN = re.compile(
    r"""
      (?P<prefix>[bfru]{0,2}) (?:
          "{3} (?P<block>(?:[^"]|"(?!""))*+) "{3}
        | " (?P<double>(?:[^"\\\n]|\\.)*+) "
        | ' (?P<single>(?:[^'\\\n]|\\.)*+) '
        | ` (?P<template>[^`]*+) ` )
    | (?P<bare> (?: \$\{\w++\} | [^\s"'`,;&(){}\[\]<>] )++ ) (?P<call>[(\[])?
    """,
    re.VERBOSE,
)
OPEN_PAREN_PATTERN = re.compile(r"(?:\(\s*+)?")
CONCAT_PATTERN = re.compile(
    r"""[ \t]*+(?:\+|\.\.?|\|\|)\s*+|[ \t]*+(?:\\\n\s*+)?(?=["'])"""
)
INTERPOLATION_PATTERN = re.compile(r"\$?\{([\w.]++)\}|\$(\w++)")
# Matches the separator between a setting's name and the word `value` in YAML, JSON and XML.
VALUE_SEPARATOR_PATTERN = re.compile(r"""(?:</\w++>)?[\s"',]*+""")


@dataclass
class Assignment:
    """A `target`, the spans of its `literals`, and the earlier assignments it references."""

    target: str
    literals: list[tuple[int, int]] = field(default_factory=list)
    sources: list[int] = field(default_factory=list)
    quoted: bool = False


def _normalise_variable_name(name: str) -> str:
    return name.lstrip("$").removeprefix("self.").removeprefix("this.")


def _parse_terms(text: str, pos: int) -> Iterator[re.Match]:
    """Yield the terms of the value starting at `pos`, stopping at the first call or subscript."""
    pos = OPEN_PAREN_PATTERN.match(text, pos).end()
    while (term := TERM_PATTERN.match(text, pos)) is not None:
        yield term
        if (
            term["call"]
            or (concat_match := CONCAT_PATTERN.match(text, term.end())) is None
        ):
            return
        pos = concat_match.end()


def _add_term(assignment: Assignment, term: re.Match, bindings: dict[str, int]) -> None:
    """Record a term's references to names in `bindings`, and the literal spans around them."""
    if term["bare"]:
        names = [
            _normalise_variable_name(name) for name in term["bare"].split("+") if name
        ]
        if all(name in bindings for name in names):
            assignment.sources += [bindings[name] for name in names]
            return
    assignment.quoted |= not term["bare"]
    start, end = term.span(term.lastgroup)
    for reference in INTERPOLATION_PATTERN.finditer(term.string, start, end):
        name = _normalise_variable_name(reference[1] or reference[2])
        if name in bindings:
            assignment.sources.append(bindings[name])
        elif reference[2] and not (name.isupper() and reference.span() == (start, end)):
            continue
        if reference.start() > start:
            assignment.literals.append((start, reference.start()))
        start = reference.end()
    if end > start:
        assignment.literals.append((start, end))


def _resolve_target(match: re.Match, previous: list[Assignment]) -> str:
    """Return the target name, resolving `value` to the immediately preceding `name` or `key`."""
    target = next(
        filter(None, match.group("name", "declared", "setting", "option", "tag"))
    )
    if (
        target.lower() == "value"
        and previous
        and previous[-1].target.lower() in ("name", "key")
    ):
        for start, end in previous[-1].literals[-1:]:
            if VALUE_SEPARATOR_PATTERN.fullmatch(match.string, end, match.start()):
                return match.string[start:end]
    return target


def parse_assignments(text: str) -> list[Assignment]:
    """Parse the assignments in `text` in order. A reference resolves to its most recent binding."""
    assignments: list[Assignment] = []
    bindings: dict[str, int] = {}
    pos = 0
    while (match := TARGET_PATTERN.search(text, pos)) is not None:
        assignment = Assignment(_resolve_target(match, assignments))
        name = _normalise_variable_name(assignment.target)
        pos = match.end()
        if match["tag"]:
            assignment.literals, assignment.quoted = [match.span("content")], True
        else:
            if match["operator"] == "+=" and name in bindings:
                assignment.sources.append(bindings[name])
            for term in _parse_terms(text, pos):
                # In `note: key = value`, the apparent value is actually the next target.
                if match["operator"] == ":" and _is_target(term):
                    break
                if not term["call"]:
                    _add_term(assignment, term, bindings)
                # In `note: key=value` the term could be a value or a target, so it is scanned again.
                if not (term["bare"] and text.endswith(": ", 0, term.start())):
                    pos = term.end()
        bindings[name] = len(assignments)
        assignments.append(assignment)
    return assignments


def _is_target(term: re.Match) -> bool:
    target_match = TARGET_PATTERN.match(term.string, term.start() + (not term["bare"]))
    return target_match is not None and target_match.end() > term.end()
