"""Tests that dataset specs are validated at construction time rather than during a job."""

import pytest

from larder.spec import DatasetSpec
from tests.support import NAN


@pytest.mark.parametrize(
    ("text_columns", "features", "ranges", "complaint"),
    [
        (("id",), ("x", "y"), {"x": (0, 1)}, "'y' has no range"),
        (("id",), ("x",), {"x": (2, 1)}, "empty range"),
        (("id",), ("x",), {"x": (0, NAN)}, "empty range"),
        (("x",), ("x",), {"x": (0, 1)}, "listed twice"),
        (("id",), ("x-y",), {"x-y": (0, 1)}, "letters, digits and underscores"),
        (("id",), ("distance",), {"distance": (0, 1)}, "reserved"),
        (("id",), (), {}, "at least one"),
    ],
)
def test_invalid_specs_are_rejected(text_columns, features, ranges, complaint):
    with pytest.raises(ValueError, match=complaint):
        DatasetSpec(text_columns, features, ranges)


def test_spec_is_parsed_from_toml():
    spec = DatasetSpec.from_toml("""
        text_columns = ["sku", "title"]
        features = ["weight"]
        ranges.weight = [0, 2.5]
        file_fields.weight = "net weight"
        """)
    assert (spec.key, spec.labels, spec.ranges) == (
        "sku",
        ("title",),
        {"weight": (0, 2.5)},
    )
    assert list(map(spec.file_field, spec.columns)) == ["sku", "title", "net weight"]
