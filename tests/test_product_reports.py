"""Tests for data quality, feature and segment reports, using hand-computed expected values."""

from larder.plans import features, segments
from tests.support import (
    EXPORT_HEADER,
    NAN,
    PRODUCT_SCHEMA,
    assert_rows_equal,
    make_product_row,
)

RANGE_SCHEMA = "spec_name STRING, feature STRING, min_value DOUBLE, max_value DOUBLE"
MODEL_SCHEMA = """model_id BIGINT, feature_means ARRAY<DOUBLE>, feature_stds ARRAY<DOUBLE>,
    centres ARRAY<ARRAY<DOUBLE>>"""
FAT_OR_SALT_FILTER = "feature IN ('fat_100g', 'salt_100g')"


def table(*rows):
    return rows, PRODUCT_SCHEMA


def make_model_rows(*centres_by_model):
    """Return rows and schema for models that halve fat, leave salt unscaled and ignore other features.

    Each argument lists one model's centres as scaled (fat, salt) pairs, oldest model first.
    """
    rows = [
        (
            model_id,
            [0] * 6,
            [0, 2, 0, 0, 0, 1],
            [[0, fat, 0, 0, 0, salt] for fat, salt in centres],
        )
        for model_id, centres in enumerate(centres_by_model)
    ]
    return rows, MODEL_SCHEMA


# A product with 20 g of fat is equidistant from the two centres.
FAT_MODEL_ROWS = make_model_rows([(0, 1), (20, 1)])


def test_feature_summary_handles_even_count_single_row_and_empty_input(run_on):
    for fat_values, expected in {
        (0, 0, 3, 9): (4, 2, 0.0, 9.0, 3.0, 18**0.5, 1.5),
        (7,): (1, 0, 7.0, 7.0, 7.0, 0.0, 7.0),
        (): (0, 0, None, None, None, None, None),
    }.items():
        mart = table(*[make_product_row(fat=fat) for fat in fat_values])
        actual = run_on(features.feature_summary, dm_product_nutrition=mart)
        assert_rows_equal(
            actual.filter("feature = 'fat_100g'").drop("feature"), [expected]
        )


def test_correlations_are_null_for_constant_features(run_on):
    mart = table(
        *[
            make_product_row(energy=n, fat=4 - n, salt=salt)
            for n, salt in [(1, 1), (2, 3), (3, 2)]
        ]
    )
    actual = run_on(features.feature_correlations, dm_product_nutrition=mart).collect()
    assert len(actual) == 15
    assert_rows_equal(
        [row for row in actual if row.correlation is not None],
        [
            ("energy_kcal_100g", "fat_100g", -1.0),
            ("energy_kcal_100g", "salt_100g", 0.5),
            ("fat_100g", "salt_100g", -0.5),
        ],
    )


def test_feature_drift_groups_tied_values_and_skips_invalid_rows(run_on):
    actual = run_on(
        features.feature_drift,
        dm_product_nutrition=table(*[make_product_row(fat=fat) for fat in (0, 2, 4)]),
        product_nutrition=table(
            *[make_product_row(fat=fat) for fat in (2, 4, 4, 10, 101, None)]
        ),
    )
    expected = [
        ("fat_100g", 2.0, 5.0, 1.5, 2 / 3 - 1 / 4),
        ("salt_100g", 1.0, 1.0, None, 0.0),
    ]
    assert_rows_equal(actual.filter(FAT_OR_SALT_FILTER), expected)


def test_brand_mix_includes_null_brand_and_breaks_ties_by_lowest_cluster_id(run_on):
    mart = table(
        make_product_row(fat=0),
        make_product_row(fat=20),
        make_product_row(fat=40),
        make_product_row(brand=None, fat=40),
    )
    actual = run_on(
        segments.brand_segment_mix,
        dm_product_nutrition=mart,
        kmeans_models=FAT_MODEL_ROWS,
    )
    expected = [
        ("Acme", 0, 2, 2 / 3, 4 / 3),
        ("Acme", 1, 1, 1 / 3, 2 / 3),
        (None, 1, 1, 1.0, 2.0),
    ]
    assert_rows_equal(actual, expected)


def test_exemplars_sort_nulls_last_and_rank_duplicates_separately(run_on):
    mart = table(
        *[make_product_row("z", fat=4)] * 9,
        *[make_product_row(code, fat=2) for code in (None, "a", "B")]
    )
    actual = run_on(
        segments.segment_exemplars,
        dm_product_nutrition=mart,
        kmeans_models=FAT_MODEL_ROWS,
    )
    expected = [(1, "B", 1.0), (2, "a", 1.0), (3, None, 1.0)]
    expected += [(rank, "z", 2.0) for rank in range(4, 11)]
    assert_rows_equal(actual.select("place", "product_code", "distance"), expected)


def test_segment_migration_compares_two_latest_models(run_on):
    mart = table(*[make_product_row(fat=fat) for fat in (0, 0, 0, 16, 40)])
    model_rows = make_model_rows([(0, 0)], [(0, 1), (20, 1)], [(10, 1), (0, 1)])
    actual = run_on(
        segments.segment_migration, dm_product_nutrition=mart, kmeans_models=model_rows
    )
    assert_rows_equal(actual, [(0, 1, 3, 0.75), (0, 0, 1, 0.25), (1, 0, 1, 1.0)])
    assert_rows_equal(
        run_on(segments.segment_migration, kmeans_models=FAT_MODEL_ROWS), []
    )


def test_segment_new_export_assigns_only_valid_products_with_new_codes(run_on):
    export_rows = [
        *[make_product_row(" 01", fat=34)] * 2,
        make_product_row(" 1 "),
        make_product_row(" "),
        make_product_row("2", salt=21),
    ]
    lines = [EXPORT_HEADER, *["\t".join(map(str, row)) for row in export_rows]]
    actual = run_on(
        segments.segment_new_export,
        export_lines=(
            [("a.tsv", *line) for line in enumerate(lines, 1)],
            "file_name STRING, line_no BIGINT, line_text STRING",
        ),
        dm_product_nutrition=table(make_product_row("1"), make_product_row(None)),
        kmeans_models=FAT_MODEL_ROWS,
    )
    assert_rows_equal(actual, [("01", "Oats", "Acme", 1, 3.0)] * 2)


def test_single_missing_feature_is_imputed_from_nearest_centre_and_clamped_to_range(
    run_on,
):
    source = table(
        make_product_row(" a ", fat=NAN, salt=20),
        make_product_row("tie", fat=20, salt=None),
        make_product_row(None, fat=40, salt=None),
        make_product_row("two gaps", fat=None, salt=None),
        make_product_row("out of range", fat=101, salt=None),
        make_product_row("whole"),
    )
    out_of_range_model = make_model_rows([(0, -3), (20, 25)])
    assert_rows_equal(
        run_on(
            segments.impute_from_segments,
            product_nutrition=source,
            kmeans_models=out_of_range_model,
        ),
        [
            ("a", "fat_100g", 1, 40.0),
            ("tie", "salt_100g", 0, 0.0),
            (None, "salt_100g", 1, 20.0),
        ],
    )
