"""Generators for small, synthetic edge-case versions of all tables.

Values are sampled from short lists, so nulls, duplicates, ties and boundary values are common.
"""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from larder.operators.sample_lines import SAMPLE_FIELDS
from tests.support import EXPORT_HEADER, FEATURES, INF, NAN, timestamp_at

CODES = [None, "", " ", "001", " 001 ", "1", "\t1", "hot", "hot", "hot", "é", "￮", "🥕"]
TEXTS = [None, "", " Acme", "Acme", "acme", "a, b", "\xa0x", "x" * 300]
RESOURCE_REQUESTS = [None, "", "0", "768M", "-1"]


def write_edge_case_tables(output_dir, reference_dir, num_rows):
    """Write every table with about ``num_rows`` rows, using its schema from ``reference_dir``."""
    output_dir.mkdir()
    rng = random.Random(11)
    tables = {
        "product_nutrition": [
            _random_product(rng, faults=0.08) for _ in range(num_rows)
        ]
        * 2,
        "dm_product_nutrition": [
            (*_random_product(rng), "source", timestamp_at(0)) for _ in range(num_rows)
        ]
        * 2,
        "product_edits": _random_edits(rng, num_rows),
        "export_lines": _make_archive_rows(
            EXPORT_HEADER, [_random_export_line(rng) for _ in range(num_rows)]
        ),
        "range_specs": _make_range_specs(),
        "kmeans_models": _random_models(rng),
        "dm_refresh_log": [
            _random_refresh_row(rng, index) for index in range(num_rows)
        ],
        "dm_kmeans_clusters": [
            row
            for index in range(num_rows // 3)
            for row in _random_cluster_run_rows(rng, index)
        ],
        "pod_readings": _random_readings(rng, 5 * num_rows),
        "usage_lines": _make_archive_rows(
            ",".join(SAMPLE_FIELDS), [_random_usage_line(rng) for _ in range(num_rows)]
        ),
        "lineitem": [_random_line_item(rng) for _ in range(num_rows)],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        schema = pq.read_schema(f"{reference_dir}/{name}.parquet").remove_metadata()
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def _random_product(rng, faults=0.0):
    code = rng.choice([*CODES, *[str(rng.randrange(200))] * 13])
    values = [rng.choice([0.0, 0.3, 7.0, 20.0, 61.7, 100.0]) for _ in range(5)] + [0.5]
    invalid_values = [None, NAN, INF, -INF, -0.01, 1000.5]
    values = [
        rng.choice(invalid_values) if rng.random() < faults else value
        for value in values
    ]
    return (code, rng.choice(TEXTS), rng.choice(TEXTS), *values)


def _random_edits(rng, num_edits):
    edits = [
        (
            2**60 + index**3,
            timestamp_at(rng.randrange(4)),
            rng.random() < 0.3,
            *_random_product(rng, 0.05),
        )
        for index in range(num_edits)
    ]
    return edits + edits[::5]


def _make_archive_rows(header, records):
    files = {
        "only a header": [],
        **{f"file {index}": records[index::3] for index in range(3)},
    }
    return [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate([header, *lines], start=1)
    ]


def _random_export_line(rng):
    fields = ["" if value is None else str(value) for value in _random_product(rng)]
    edge_case_numbers = ["1,5", " 2 ", "1e1", "NaN", "", " ", "1,2.3", "3f"]
    fields[rng.randrange(3, 9)] = rng.choice(edge_case_numbers)
    fields[1] = rng.choice([fields[1], '"a\tb"', '5" pie', '""'])
    complete_line = "\t".join(fields)
    malformed_lines = [
        "",
        " \t ",
        "\t".join(fields[:4]),
        complete_line + "\t\t",
        EXPORT_HEADER,
    ]
    return rng.choice([complete_line] * 9 + malformed_lines)


def _make_range_specs():
    return [
        ("open", "fat_100g", -INF, INF),
        ("swapped", "fat_100g", 9.0, 1.0),
        ("no end", "salt_100g", 0.0, NAN),
        ("it's two", "fat_100g", 0.3, 20.0),
        ("it's two", "sugars_100g", 0.0, 7.0),
        ("unknown", "fibre", 0.0, 1.0),
        ("unknown", "Fat_100g", 0.0, 1.0),
        ("unknown", "fat_100g", 0.0, 1.0),
    ]


def _random_models(rng):
    def make_model_row(model_id, k):
        centroids = [[rng.gauss(0, 1) for _ in FEATURES] for _ in range(k)]
        redundant_centroids = [centroids[0], [500.0] * 6]
        return (
            model_id,
            timestamp_at(0),
            [30.0] * 6,
            [35.0, 31.0, 0.0, 38.0, 33.0, 2.0],
            redundant_centroids + centroids,
        )

    return [make_model_row(-3, 1), make_model_row(7, 12), make_model_row(2**40, 4)]


def _random_refresh_row(rng, run_index):
    source_count = rng.choice([0, 10, 2**33])
    mart_count = source_count // rng.choice([1, 2])
    run_id = f"{rng.choice(CODES)}{run_index}"
    mart = rng.choice(["a", "a", "A", "b"])
    return (
        run_id,
        "source",
        mart,
        source_count,
        mart_count,
        source_count - mart_count,
        _random_timestamp(rng),
    )


def _random_cluster_run_rows(rng, run_index):
    mart = rng.choice(["a", "a", "b", "never refreshed"])
    created_at = _random_timestamp(rng)
    run_id = f"{rng.choice(CODES)}{run_index}"
    silhouette = rng.choice([-0.25, 0.5, 0.123456])
    for cluster_id in rng.sample([-1, 0, 1, 2, 3], rng.randint(1, 4)):
        means = [rng.choice([None, NAN, INF, *[rng.random()] * 60]) for _ in FEATURES]
        run_metadata = (
            run_id,
            mart,
            rng.choice([2, 4]),
            42,
            1.0,
            10,
            10,
            silhouette,
            "model",
        )
        yield (*run_metadata, cluster_id, 5, *means, created_at)


def _random_timestamp(rng):
    return timestamp_at(rng.randrange(30) * 43_200 - rng.randrange(2))


def _random_readings(rng, num_rows):
    rows, current_second, cpu_ns = [], 80_000, 0
    for index in range(num_rows):
        step = rng.choice([0, 0, 1, 1, 2, 2, 2, 7, 7, 60, 60, 600])
        current_second = current_second + step
        cpu_ns = cpu_ns + step * rng.randrange(2 * 10**9)
        poll_second = current_second - rng.choice([0] * 9 + [1, 700])
        rows.append(
            (
                index**2 - 1000,
                timestamp_at(poll_second),
                rng.choice(["hot", "hot", "hot", "", "a, b"]),
                rng.choice(["p", "p", "q"]),
                rng.choice(["executor"] * 8 + ["Executor", "", None]),
                2**60 + poll_second * 10**9 + rng.choice([0, 1, 12_345]),
                rng.choice([cpu_ns] * 12 + [0, None]),
                rng.choice([None, *[rng.randrange(700 * 2**20, 2**30)] * 12]),
                rng.choice(RESOURCE_REQUESTS + ["750m", "0.3333"] * 8),
                rng.choice(RESOURCE_REQUESTS + ["1Gi", "1000000Ki"] * 8),
            )
        )
    return rows


def _random_usage_line(rng):
    times = [
        "09:30:00+0300",
        "06:30:00+0000",
        "06:30:01-0000",
        "06:30:02+0530",
        "25:00:00+0000",
    ]
    timestamp = f"2025-02-01T{rng.choice(times)}"
    app = rng.choice(["", "a", " a", '"b'])
    amounts = [f"{rng.uniform(1, 900):.3f}" for _ in range(4)]
    amounts = [rng.choice(["", "NaN", "0"] + [amount] * 20) for amount in amounts]
    complete_line = ",".join([timestamp, app, "p", "", *amounts, "", "x"])
    return rng.choice(
        [complete_line] * 9
        + ["", complete_line[:40], complete_line[:30] + complete_line]
    )


def _random_line_item(rng):
    quantity = rng.choice([None, NAN, 1.0, 45.0, 46.0])
    price = rng.choice([999.0, 1e3, 1e5])
    discount = rng.choice([0.0, 0.08, 0.09])
    flag = rng.choice(TEXTS)
    return (
        rng.randrange(9),
        1,
        1,
        1,
        quantity,
        price,
        discount,
        0.0,
        flag,
        " O ",
        None,
    )
