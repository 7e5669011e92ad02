"""Exploratory analysis of a labelled DataFrame, reported as ``(section, item, value)`` findings."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if

from tabwright.functions.columns import column, numeric_columns, require_columns
from tabwright.operators.outliers import OutlierBounds
from tabwright.operators.profile import null_counts
from tabwright.session import run_concurrently

logger = logging.getLogger("tabwright")

FINDINGS_SCHEMA = "section string, item string, value bigint"
STOP = "stop"

# An LLM callable that takes a prompt and returns the response.
Adviser = Callable[[str], str]


class Finding(NamedTuple):
    section: str
    item: str
    value: int


class Analysis(NamedTuple):
    purpose: str
    needs: Sequence[str]
    run: Callable[[], list[Finding]]


@dataclass(frozen=True)
class Explorer:
    """Profiles ``df``. ``classes`` maps class names to label values; ``measure`` is the column checked for outliers."""

    df: DataFrame
    label: str
    classes: Mapping[str, object]
    measure: str

    def all_findings(self) -> list[Finding]:
        """Run the overview and all analyses concurrently and return their findings."""
        require_columns(self.df, [self.measure, self.label], "exploration")
        steps = [
            self._overview,
            *(analysis.run for analysis in self._analyses().values()),
        ]
        return [
            finding
            for findings in run_concurrently(self.df.sparkSession, *steps)
            for finding in findings
        ]

    def guided_findings(
        self, adviser: Adviser | None = None, max_turns: int = 3
    ) -> list[Finding]:
        """Run the overview, then the analyses that ``adviser`` selects in up to ``max_turns`` turns.

        The adviser receives the table's shape and column names, never row data. A response that does not name a
        remaining analysis still consumes a turn. Without an adviser, analyses whose required columns exist run in order.
        """
        findings = self._overview()
        remaining = {
            name: analysis
            for name, analysis in self._analyses().items()
            if set(analysis.needs) <= set(self.df.columns)
        }
        for _ in range(max_turns):
            if not remaining:
                break
            response = (
                adviser(self._prompt(findings[0].value, remaining))
                if adviser
                else next(iter(remaining))
            )
            choice = response.strip(" \n\t.'\"`").lower()
            if choice == STOP:
                break
            if choice in remaining:
                findings += remaining.pop(choice).run()
            else:
                logger.warning(
                    "exploration: %r is not one of %s", response, ", ".join(remaining)
                )
        return findings

    def _analyses(self) -> dict[str, Analysis]:
        return {
            "numeric": Analysis("list the numeric columns", [], self._numeric),
            "outliers": Analysis(
                f"count the outliers of {self.measure}", [self.measure], self._outliers
            ),
            "target": Analysis(
                f"count the classes of {self.label}", [self.label], self._target
            ),
        }

    def _prompt(self, num_rows: int, remaining: Mapping[str, Analysis]) -> str:
        options = "\n".join(
            f"{name}: {analysis.purpose}" for name, analysis in remaining.items()
        )
        return (
            f"A table of {num_rows} rows is being prepared for a classifier.\n"
            f"Its columns are {', '.join(self.df.columns)}.\n"
            f"These analyses have not been run yet:\n{options}\n"
            f"Answer with the one word that names the most useful of them, or with {STOP} if none would help."
        )

    def _overview(self) -> list[Finding]:
        counts = null_counts(self.df, self.df.columns).collect()
        shape = [
            Finding("shape", "rows", counts[0].n_rows),
            Finding("shape", "columns", len(counts)),
        ]
        return shape + [
            Finding("missing", row.column_name, row.null_count)
            for row in counts
            if row.null_count
        ]

    def _numeric(self) -> list[Finding]:
        return [Finding("numeric", name, 1) for name in numeric_columns(self.df)]

    def _outliers(self) -> list[Finding]:
        return [
            Finding(
                "outliers",
                self.measure,
                OutlierBounds.fences(self.df, self.measure).outliers(self.df).count(),
            )
        ]

    def _target(self) -> list[Finding]:
        counts = self.df.agg(
            *[count_if(column(self.label) == value) for value in self.classes.values()]
        ).first()
        return [
            Finding("target", name, count) for name, count in zip(self.classes, counts)
        ]
