"""Derive named columns from a catalogue of SQL formulas, skipping those whose inputs are not in the schema.

A formula is a SQL template in which ``{name}`` refers to a column or another formula. A catalogue
entry may list several alternatives; the first whose inputs all exist is used. That choice depends only
on the schema, never on row values.
"""

import logging
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from string import Formatter

from pyspark.sql import DataFrame

from slotcast.functions.sql import quote, with_columns

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FormulaCatalogue:
    formulas: Mapping[str, str | tuple[str, ...]]

    def expression(self, name: str, columns: Collection[str]) -> str | None:
        """Resolve a formula to a SQL expression over ``columns``, or return None if an input is missing."""
        entry = self.formulas.get(name, ())
        for formula in [entry] if isinstance(entry, str) else entry:
            input_exprs = {
                field: (
                    f"double({quote(field)})"
                    if field in columns
                    else self.expression(field, columns)
                )
                for _, field, _, _ in Formatter().parse(formula)
                if field
            }
            if all(input_exprs.values()):
                return f"({formula.format(**input_exprs)})"
        return None

    def skipped(self, names: Iterable[str], columns: Collection[str]) -> list[str]:
        """Return the formulas in ``names`` that cannot be resolved against ``columns``."""
        return [name for name in names if self.expression(name, columns) is None]

    def derive(self, df: DataFrame, names: Collection[str]) -> DataFrame:
        """Append the named formulas in a single projection, logging any skipped because of missing inputs."""
        if unknown := [name for name in names if name not in self.formulas]:
            raise KeyError(f"no such formulas: {', '.join(unknown)}")
        columns = set(df.columns)
        if skipped := self.skipped(names, columns):
            log.warning(
                "skipped formulas whose inputs are absent: %s", ", ".join(skipped)
            )
        return with_columns(
            df,
            {
                name: self.expression(name, columns)
                for name in names
                if name not in skipped
            },
        )
