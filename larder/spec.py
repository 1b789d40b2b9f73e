"""Dataset specifications shared by all load, refresh and clustering jobs."""

from __future__ import annotations

import re
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field

_COLUMN_NAME_PATTERN = re.compile(r"[A-Za-z][A-Za-z0-9_]*")

# Columns that jobs add to a dataset.
_RESERVED_COLUMNS = {
    "source_table",
    "refreshed_at",
    "reasons",
    "batch",
    "bucket",
    "cluster_id",
    "distance",
}


@dataclass(frozen=True)
class DatasetSpec:
    """A dataset's columns and validation rules.

    Attributes:
        text_columns: Descriptive columns. The first is the item key, which need not be unique.
        features: Numeric columns, in model feature order.
        ranges: Inclusive lower and upper bounds for each feature.
        file_fields: Export file header names, where they differ from the column names.
        text_widths: Maximum length of each text column in a database table, in characters.
    """

    text_columns: tuple[str, ...]
    features: tuple[str, ...]
    ranges: Mapping[str, tuple[float, float]]
    file_fields: Mapping[str, str] = field(default_factory=dict)
    text_widths: Mapping[str, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.text_columns or not self.features:
            raise ValueError("A spec needs at least one text column and one feature")
        for column in self.columns:
            if not _COLUMN_NAME_PATTERN.fullmatch(column):
                raise ValueError(
                    f"Column '{column}' must be letters, digits and underscores"
                )
            if column.lower() in _RESERVED_COLUMNS:
                raise ValueError(f"Column '{column}' has a reserved name")
            if self.columns.count(column) > 1:
                raise ValueError(f"Column '{column}' is listed twice")
        for feature in self.features:
            if feature not in self.ranges:
                raise ValueError(f"Feature '{feature}' has no range")
            low, high = self.ranges[feature]
            if not low <= high:
                raise ValueError(
                    f"Feature '{feature}' has an empty range: {low} to {high}"
                )

    @classmethod
    def from_toml(cls, text: str) -> DatasetSpec:
        """Build a spec from a TOML document whose keys are this class's attributes."""
        config = tomllib.loads(text)
        return cls(
            text_columns=tuple(config.get("text_columns", ())),
            features=tuple(config.get("features", ())),
            ranges={
                name: tuple(bounds) for name, bounds in config.get("ranges", {}).items()
            },
            file_fields=config.get("file_fields", {}),
            text_widths=config.get("text_widths", {}),
        )

    @property
    def columns(self) -> tuple[str, ...]:
        """All columns, in table order."""
        return (*self.text_columns, *self.features)

    @property
    def key(self) -> str:
        """The key column that identifies an item."""
        return self.text_columns[0]

    @property
    def labels(self) -> tuple[str, ...]:
        """The text columns other than the key."""
        return self.text_columns[1:]

    def file_field(self, column: str) -> str:
        """Return the header name for ``column`` in export files."""
        return self.file_fields.get(column, column)


# Packaged food: kilocalories and grams per 100 g, restricted to plausible ranges.
NUTRITION = DatasetSpec(
    text_columns=("product_code", "product_name", "brands"),
    features=(
        "energy_kcal_100g",
        "fat_100g",
        "carbohydrates_100g",
        "sugars_100g",
        "proteins_100g",
        "salt_100g",
    ),
    ranges={
        "energy_kcal_100g": (0, 1000),
        "fat_100g": (0, 100),
        "carbohydrates_100g": (0, 100),
        "sugars_100g": (0, 100),
        "proteins_100g": (0, 100),
        "salt_100g": (0, 20),
    },
    file_fields={"product_code": "code", "energy_kcal_100g": "energy-kcal_100g"},
    text_widths={"product_code": 64, "product_name": 255, "brands": 255},
)

# Order line items with quantity, price, discount and tax in typical ranges.
LINE_ITEMS = DatasetSpec(
    text_columns=("l_orderkey", "l_returnflag", "l_linestatus"),
    features=("l_quantity", "l_extendedprice", "l_discount", "l_tax"),
    ranges={
        "l_quantity": (1, 45),
        "l_extendedprice": (1000, 100000),
        "l_discount": (0, 0.08),
        "l_tax": (0, 0.08),
    },
)
