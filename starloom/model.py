"""Declarative warehouse model: cleaning rules, dimensions and the star.

A model names columns only; the operators in ``starloom.operators`` turn it
into DataFrame plans.  One ``DimensionSpec`` replaces the per-dimension recipe
that a notebook would repeat for every dimension.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


def capitalised(name: str) -> str:
    """``order_id`` -> ``Order_Id``: each underscore-separated part capitalised."""
    return "_".join(part[:1].upper() + part[1:] for part in name.split("_"))


@dataclass(frozen=True)
class CleaningRules:
    """How raw lines become source lines.

    quantity: raw quantity column; ``quantity_offset`` is subtracted from it.
    drop: raw columns removed (personal or unused data).
    rename_overrides: explicit renames; every other kept column takes its
      capitalised name.
    Lines whose corrected quantity is 0 or NULL are removed; negative
    corrected quantities stay.
    """

    quantity: str
    quantity_offset: int
    drop: tuple[str, ...]
    rename_overrides: tuple[tuple[str, str], ...] = ()

    def new_name(self, raw: str) -> str:
        return dict(self.rename_overrides).get(raw, capitalised(raw))

    @property
    def cleaned_quantity(self) -> str:
        return self.new_name(self.quantity)


@dataclass(frozen=True)
class DimensionSpec:
    """A dimension: its grain is the whole attribute tuple.

    Keys number the distinct tuples 1..N in ascending order of ``leading``,
    ties broken by the other attributes in listed order, NULLs first.
    ``business_id`` is the attribute that identifies the real-world entity
    (several tuples may share it).
    """

    name: str
    attributes: tuple[str, ...]
    key: str
    leading: str
    business_id: str | None = None

    @property
    def order(self) -> tuple[str, ...]:
        return (self.leading,) + tuple(a for a in self.attributes if a != self.leading)


@dataclass(frozen=True)
class StarModel:
    """The whole warehouse: raw schema, cleaning, line key, dimensions, measures."""

    raw_schema: T.StructType
    cleaning: CleaningRules
    line_key: str
    line_order: str
    dimensions: tuple[DimensionSpec, ...]
    measures: tuple[str, ...]
    control_measures: tuple[str, ...]
    source_table: str = "source_sales"
    staging_table: str = "staging_sales"
    fact_table: str = "fact_sales"
    report_table: str = "report_sales"
    audit_columns: tuple[str, ...] = field(
        default=("LOAD_DATE", "TGT_CREATED_DATE", "TGT_MODIFIED_DATE")
    )

    @property
    def raw_columns(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.raw_schema.fields)

    @property
    def source_columns(self) -> tuple[str, ...]:
        dropped = {d.lower() for d in self.cleaning.drop}
        return tuple(
            self.cleaning.new_name(c) for c in self.raw_columns if c.lower() not in dropped
        )

    @property
    def attributes(self) -> tuple[str, ...]:
        return tuple(a for d in self.dimensions for a in d.attributes)

    @property
    def report_columns(self) -> tuple[str, ...]:
        return self.attributes + self.measures

    @property
    def fact_columns(self) -> tuple[str, ...]:
        return (self.line_key,) + tuple(d.key for d in self.dimensions) + self.measures

    @property
    def line_order_columns(self) -> tuple[str, ...]:
        return (self.line_order,) + tuple(c for c in self.source_columns if c != self.line_order)

    def dimension(self, name: str) -> DimensionSpec:
        for d in self.dimensions:
            if d.name == name:
                return d
        raise KeyError(name)

    @property
    def table_names(self) -> tuple[str, ...]:
        return (
            (self.source_table, self.staging_table)
            + tuple(d.name for d in self.dimensions)
            + (self.fact_table, self.report_table)
        )
