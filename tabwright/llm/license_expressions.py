"""Evaluate SPDX licence expressions such as ``MIT OR (GPL-2.0-only WITH Classpath-exception-2.0 AND BSD-3-Clause)``."""

from __future__ import annotations

import re
from typing import NamedTuple

from tabwright.llm.license_terms import (
    spdx_to_label,
    get_openness,
    apply_license_exception,
)

_PRECEDENCE = {"OR": 1, "AND": 2, "WITH": 3}
_TOKEN_PATTERN = re.compile(r"[ \t]*([()]|[A-Za-z0-9]+(?:[-.:][A-Za-z0-9]+)*\+?)")


class LicenseTerms(NamedTuple):
    """An expression's source text, its licence labels and its overall openness score."""

    expression: str
    labels: frozenset[str]
    openness: float


def evaluate(text: str, start: int = 0) -> LicenseTerms | None:
    """Evaluate the expression at offset ``start``, or return None if it is malformed. Trailing text is ignored.

    ``OR`` lets the user choose a licence, so it takes the higher openness score; ``AND`` takes the lower one.
    """
    postfix, end = _to_postfix(text, start)
    if not postfix:
        return None
    labels: set[str] = set()
    stack: list[str | float] = []

    def pop_openness() -> float:
        operand = stack.pop()
        if isinstance(operand, float):
            return operand
        labels.add(spdx_to_label(operand))
        return get_openness(spdx_to_label(operand))

    for token in postfix:
        if token == "WITH":
            if not isinstance(stack.pop(), str):
                return None
            stack.append(apply_license_exception(pop_openness()))
        elif token in _PRECEDENCE:
            stack.append(
                (max if token == "OR" else min)(pop_openness(), pop_openness())
            )
        else:
            stack.append(token)
    openness = pop_openness()
    return LicenseTerms(text[start:end].strip(), frozenset(labels), openness)


def _to_postfix(text: str, position: int) -> tuple[list[str], int]:
    """Parse with the shunting-yard algorithm. Return the postfix tokens (empty if malformed) and the end offset."""
    output: list[str] = []
    operator_stack: list[str] = []
    depth, expects_operand = 0, True
    while match := _TOKEN_PATTERN.match(text, position):
        token = match[1]
        if expects_operand and token == "(":
            operator_stack.append(token)
            depth += 1
        elif expects_operand and token != ")" and token.upper() not in _PRECEDENCE:
            output.append(token)
            expects_operand = False
        elif not expects_operand and token.upper() in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token.upper()]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token.upper())
            expects_operand = True
        elif not expects_operand and token == ")" and depth:
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
            depth -= 1
        else:
            break
        position = match.end()
    return [] if expects_operand or depth else output + operator_stack[::-1], position
