"""Source definitions: where each raw field sits and how its text is read.

A source delivers headerless, delimited Latin-1 text. Only a handful of
positions matter to the warehouse; a :class:`SourceSpec` names them, says
which ones must parse for a row to be kept, and which ones are measures that
fall back to zero.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Texts read as missing, compared before trimming (pandas' default NA strings).
NULL_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# White space stripped around every field: space, tab, CR, LF, VT, FF,
# the four information separators, NEL and no-break space.
TRIM_CHARS = " \t\r\n\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0"

# Valid acceptance dates: the span a nanosecond timestamp can hold.
MIN_DATE = "1677-09-22"
MAX_DATE = "2262-04-11"


@dataclass(frozen=True)
class SourceSpec:
    """How one source family is laid out and typed.

    ``fields`` maps each raw field name to its zero-based position.
    ``date_field`` and ``id_field`` must both parse or the row is rejected.
    ``measures`` become doubles and ``integral`` become longs; both fall back
    to 0 when missing or invalid. ``output`` maps curated column names to the
    raw field they come from, in table order.
    """

    name: str
    fields: dict[str, int]
    date_field: str
    id_field: str
    min_fields: int
    decimal_mark: str
    output: tuple[tuple[str, str], ...]
    measures: tuple[str, ...] = ()
    integral: tuple[str, ...] = ()
    separator: str = ";"
    encoding: str = "ISO-8859-1"
    extra: dict[str, str] = field(default_factory=dict)

    @property
    def raw_columns(self) -> list[str]:
        """Raw field names in the source's declared order (position order for
        the standard layouts), as scans and reject files list them."""
        return list(self.fields)

    @property
    def curated_columns(self) -> list[str]:
        return [c for c, _ in self.output] + ["read_at", "year", "month", "processed_at"]

    def with_positions(self, **positions: int) -> "SourceSpec":
        """A copy with some raw fields bound to other positions."""
        fields = dict(self.fields)
        fields.update(positions)
        return SourceSpec(
            self.name, fields, self.date_field, self.id_field, self.min_fields,
            self.decimal_mark, self.output, self.measures, self.integral,
            self.separator, self.encoding, dict(self.extra),
        )

    def with_decimal_mark(self, mark: str) -> "SourceSpec":
        return SourceSpec(
            self.name, dict(self.fields), self.date_field, self.id_field,
            self.min_fields, mark, self.output, self.measures, self.integral,
            self.separator, self.encoding, dict(self.extra),
        )


ITEMS = SourceSpec(
    name="items",
    fields={
        "accepted_raw": 0,
        "declaration_raw": 1,
        "total_weight_raw": 24,
        "exporter_raw": 28,
        "tariff_raw": 64,
        "item_weight_raw": 65,
        "unit_fob_raw": 66,
    },
    date_field="accepted_raw",
    id_field="declaration_raw",
    min_fields=67,
    decimal_mark=",",
    output=(
        ("accepted_on", "accepted_raw"),
        ("declaration_id", "declaration_raw"),
        ("total_weight", "total_weight_raw"),
        ("exporter_id", "exporter_raw"),
        ("tariff_code", "tariff_raw"),
        ("item_weight", "item_weight_raw"),
        ("unit_fob", "unit_fob_raw"),
    ),
    measures=("total_weight_raw", "item_weight_raw", "unit_fob_raw"),
    integral=("exporter_raw", "tariff_raw"),
)

# The binding an earlier version of the loader produced: four item fields were
# read from each other's positions and measures only accepted '.' as decimal
# mark. Kept to reconcile with figures published under it.
LEGACY_ITEMS = ITEMS.with_positions(
    exporter_raw=24, total_weight_raw=28, unit_fob_raw=64, tariff_raw=66,
).with_decimal_mark(".")

PACKAGES = SourceSpec(
    name="packages",
    fields={"declaration_raw": 0, "accepted_raw": 1, "count_raw": 4},
    date_field="accepted_raw",
    id_field="declaration_raw",
    min_fields=5,
    decimal_mark=".",
    output=(
        ("declaration_id", "declaration_raw"),
        ("accepted_on", "accepted_raw"),
        ("package_count", "count_raw"),
    ),
    integral=("count_raw",),
)

SPECS = {ITEMS.name: ITEMS, PACKAGES.name: PACKAGES}
