"""DuckDB SQL fragments shared by the reference queries."""

from larder.spec import NUTRITION


def per_feature(template: str, separator: str = ", ") -> str:
    """Render ``template`` with each feature's name, export field, 1-based index and range bounds."""
    return separator.join(
        template.format(
            name=name,
            field=NUTRITION.file_field(name),
            index=index,
            low=NUTRITION.ranges[name][0],
            high=NUTRITION.ranges[name][1],
        )
        for index, name in enumerate(NUTRITION.features, start=1)
    )


FEATURES = per_feature("{name}")
FEATURE_MEANS = per_feature("avg({name}) AS avg_{name}")
IS_VALID = f"coalesce({per_feature('{name} BETWEEN {low} AND {high}', ' AND ')}, false)"
TRIMMED_TEXT = """trim(product_code, ' ') AS product_code, trim(product_name, ' ') AS product_name,
                  trim(brands, ' ') AS brands"""

SOURCE_ROWS = f"(SELECT {TRIMMED_TEXT}, {FEATURES} FROM product_nutrition)"
VALID_SOURCE_ROWS = f"(SELECT * FROM {SOURCE_ROWS} WHERE {IS_VALID})"
