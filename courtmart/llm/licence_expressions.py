"""Parse and evaluate SPDX licence expressions such as ``MIT OR (GPL-2.0+ WITH x AND Zlib)``."""

import re
from collections.abc import Iterable
from enum import IntEnum
from typing import NamedTuple


class LicenceTerms(IntEnum):
    """Licence categories, ordered from least to most restrictive."""

    PUBLIC_DOMAIN = 0
    PERMISSIVE = 1
    WEAK_COPYLEFT = 2
    COPYLEFT = 3
    RESTRICTED = 4
    UNKNOWN = 5
    RESERVED = 6


class Expression(NamedTuple):
    """A parsed expression: its lower-case tokens in postfix order and its end offset."""

    postfix: list[str]
    end: int


# Unversioned labels of common licences, grouped by their terms.
_FAMILIES = {
    LicenceTerms.PUBLIC_DOMAIN: "0bsd cc0 public-domain unlicense",
    LicenceTerms.PERMISSIVE: "apache bsd bsd-2-clause bsd-3-clause bsl cc-by isc mit zlib",
    LicenceTerms.WEAK_COPYLEFT: "cddl epl lgpl mpl",
    LicenceTerms.COPYLEFT: "agpl cc-by-sa eupl gfdl gpl",
    LicenceTerms.RESTRICTED: "cc-by-nc cc-by-nc-nd cc-by-nc-sa cc-by-nd",
    LicenceTerms.RESERVED: "all-rights-reserved",
}
_TERMS_BY_FAMILY = {
    family: terms
    for terms, families in _FAMILIES.items()
    for family in families.split()
}
# Exceptions that let other work link to copyleft code.
_LINKING_EXCEPTIONS = ("classpath-exception", "gcc-exception", "linux-syscall-note")
_PRECEDENCE = {"(": 0, "or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(r"[ \t]*+([()]|[A-Za-z0-9]+(?:[.-][A-Za-z0-9]+)*\+?)")
_VERSION_PATTERN = re.compile(r"-[0-9][0-9.]*$")


def parse(text: str, start: int = 0) -> Expression | None:
    """Parse the expression at ``start`` with the shunting-yard algorithm; return None if malformed.

    WITH binds tighter than AND, and AND tighter than OR. Parsing stops at the end of the line or
    before the first token that cannot continue the expression, so trailing prose or a closing
    comment delimiter is allowed.
    """
    postfix = []
    operator_stack = []
    depth = 0
    expects_operand = True
    allows_exception = False
    while match := _TOKEN_PATTERN.match(text, start):
        token = match[1].lower()
        if expects_operand:
            is_exception = operator_stack[-1:] == ["with"]
            if token == "(" and not is_exception:
                operator_stack.append(token)
                depth += 1
            elif token in _PRECEDENCE or token == ")":
                return None
            else:
                postfix.append(token)
                expects_operand = False
                allows_exception = not is_exception
        elif token == ")" and depth:
            while (operator := operator_stack.pop()) != "(":
                postfix.append(operator)
            depth, allows_exception = depth - 1, False
        elif token == "with" and not allows_exception:
            return None
        elif _PRECEDENCE.get(token):
            while (
                operator_stack and _PRECEDENCE[operator_stack[-1]] >= _PRECEDENCE[token]
            ):
                postfix.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        else:
            break
        start = match.end()
    return (
        None
        if expects_operand or depth
        else Expression([*postfix, *reversed(operator_stack)], start)
    )


def evaluate(postfix: Iterable[str]) -> tuple[LicenceTerms, list[str]]:
    """Return the least restrictive terms that satisfy a parsed expression, and its licence labels.

    OR takes the less restrictive operand because the user may choose, and AND takes the more
    restrictive because both apply. A linking exception reduces copyleft to weak copyleft.
    """
    stack, labels = [], []
    for token in postfix:
        if token == "with":
            stack.pop()
            if (
                labels.pop().startswith(_LINKING_EXCEPTIONS)
                and stack[-1] == LicenceTerms.COPYLEFT
            ):
                stack[-1] = LicenceTerms.WEAK_COPYLEFT
        elif token in ("and", "or"):
            stack.append((max if token == "and" else min)(stack.pop(), stack.pop()))
        else:
            labels.append(get_licence_label(token))
            stack.append(get_licence_terms(labels[-1]))
    return stack.pop(), sorted(set(labels))


def get_licence_label(identifier: str) -> str:
    """Normalise a lower-case identifier to its label, e.g. ``gpl-3.0-or-later`` to ``gpl-3``."""
    for suffix in ("+", "-or-later", "-only", ".0"):
        identifier = identifier.removesuffix(suffix)
    return (
        _VERSION_PATTERN.sub("", identifier)
        if identifier.startswith("cc")
        else identifier
    )


def get_licence_terms(label: str) -> LicenceTerms:
    """Return the terms for a licence label, or ``UNKNOWN`` if it is not recognised."""
    return _TERMS_BY_FAMILY.get(_VERSION_PATTERN.sub("", label), LicenceTerms.UNKNOWN)
