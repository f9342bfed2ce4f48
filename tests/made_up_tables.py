"""Small synthetic input tables for tests.

Default risk decreases as the three external scores increase. The data includes duplicate and corrected
records, null targets, all-null and constant columns, a hot client key, invalid amounts, unseen
categories and a truncated CSV line.
"""

from datetime import date, datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from riskloom.schemas import EXTERNAL_SCORES, TABLE_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
_N_CLIENTS = 3000
_RELEASES = ("2024-10", "2024-11", "2024-12")
_FILL_VALUES = {
    **dict.fromkeys(EXTERNAL_SCORES, 0.5),
    "credit_income_ratio": 3,
    "days_birth": 1e4,
    "bureau_active_count": 0,
}


def _generate_application(rng, client_id: int) -> dict:
    scores = rng.random(3).round(3)
    credit_amount = float(rng.integers(1, 9) * 100_000)
    return {
        "sk_id_curr": client_id,
        "target": int(rng.random() < 1 / (1 + np.exp(scores @ [6, 2, 8] - 6))),
        **{
            name: None if rng.random() < 0.1 else score
            for name, score in zip(EXTERNAL_SCORES, scores)
        },
        "code_gender": rng.choice(
            ["F", "M", "m", "", None], p=[0.5, 0.4, 0.02, 0.02, 0.06]
        ),
        "organization_type": f"firm {client_id}" if client_id % 2 else "Trade",
        "amt_income_total": rng.choice(
            [2e5, 4e5, 0, -1, None], p=[0.5, 0.44, 0.02, 0.02, 0.02]
        ),
        "amt_credit": credit_amount,
        "amt_annuity": credit_amount / 16,
        "days_birth": -int(rng.integers(7000, 26000)),
        "days_employed": float(rng.choice([365243, -100, -3000])),
        "flag_mobil": 1,
    }


def _add_ingestion_columns(rows: list[dict]) -> list[dict]:
    return [
        {"dt": f"2025-{1 + row_no % 4:02d}", **row, "row_no": row_no}
        for row_no, row in enumerate(rows)
    ]


def _generate_submissions(rng) -> list[dict]:
    edge_cases = [{"amt_credit": amount} for amount in (0, np.nan, np.inf)] + [
        {"code_gender": "new"},
        {"sk_id_curr": None},
    ]
    rows = [
        {
            **_generate_application(rng, n % 90),
            **(edge_cases[n % 20] if n % 20 < 5 else {}),
        }
        for n in range(200)
    ] + [{}]
    return [
        {**row, "submission_id": n, "received_at": datetime(2026, 4, 1 + n % 30)}
        for n, row in enumerate(rows)
    ]


def _generate_landing_lines(rng) -> list[dict]:
    records = [_generate_application(rng, _N_CLIENTS + i) for i in range(40)]
    lines = [
        ",".join(records[0]).upper(),
        *(",".join(map(str, record.values())) for record in records),
        '7,"cut',
    ]
    file_metadata = {"file_id": 1, "run_date": date(2026, 1, 2), "feed": "applications"}
    return [
        {**file_metadata, "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines)
    ]


def _build_stumps(release_dt: str, leaf_scale: float) -> list[dict]:
    """Build the nodes of one decision stump per feature, using its fill value as the split threshold."""
    nodes = []
    for tree_no, (feature, threshold) in enumerate(_FILL_VALUES.items()):
        left_value = (
            leaf_scale
            * (1 + tree_no / 8)
            * (1 if feature in EXTERNAL_SCORES else -0.125)
        )
        node_defaults = {
            "release_dt": release_dt,
            "tree_no": tree_no,
            "feature": "",
            "cut": 0,
            "leaf_value": 0,
        }
        nodes += [
            {
                **node_defaults,
                "node_no": 1,
                "is_leaf": False,
                "feature": feature,
                "cut": threshold,
                "cover": 4,
            },
            {
                **node_defaults,
                "node_no": 2,
                "is_leaf": True,
                "leaf_value": left_value,
                "cover": 1,
            },
            {
                **node_defaults,
                "node_no": 3,
                "is_leaf": True,
                "leaf_value": -left_value,
                "cover": 3,
            },
        ]
    return nodes


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> None:
    """Write the input tables as Parquet. Missing columns are null, and omitted tables are empty."""
    for name, columns in TABLE_SCHEMAS.items():
        schema = pa.schema(
            {column: _ARROW_TYPES[sql_type] for column, sql_type in columns.items()}
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )


def write(output_dir: Path) -> None:
    """Generate all input tables and write them to the output directory."""
    rng = np.random.default_rng(11)
    applications = [
        _generate_application(rng, client_id) for client_id in range(_N_CLIENTS)
    ]
    duplicates = [{**row, "dt": "2025-05"} for row in applications[:60]]
    corrections = [
        {**row, "dt": "2025-06", "target": None} for row in applications[:20]
    ]
    client_ids = (
        [0] * 700 + [None] * 10 + list(rng.integers(_N_CLIENTS + 100, size=1400))
    )
    credit_defaults = {
        "credit_active": "Active",
        "amt_credit_sum": 1000,
        "amt_credit_sum_debt": -5,
    }
    numeric_feature = {
        "is_text": False,
        "fill_text": "",
        "categories": [],
        "caption": "",
    }
    column_note = {
        "line_no": 1,
        "file_name": "application.csv",
        "column_name": "AMT_CREDIT",
        "description": b" cr\xe9dito\n",
    }
    tables = {
        "applications": _add_ingestion_columns(applications + duplicates + corrections),
        "bureau_credits": _add_ingestion_columns(
            [
                {**credit_defaults, "sk_id_bureau": n, "sk_id_curr": client_id}
                for n, client_id in enumerate(client_ids)
            ]
        ),
        "previous_applications": _add_ingestion_columns(
            [
                {"sk_id_prev": n // 2, "sk_id_curr": client_id}
                for n, client_id in enumerate(client_ids)
            ]
        ),
        "landing_lines": _generate_landing_lines(rng),
        "new_applications": _generate_submissions(rng),
        "model_features": [
            {
                **numeric_feature,
                "release_dt": release_dt,
                "feature_no": feature_no,
                "feature": name,
                "fill_number": fill_value,
            }
            for release_dt in _RELEASES
            for feature_no, (name, fill_value) in enumerate(_FILL_VALUES.items())
        ],
        "model_nodes": [
            node
            for dt, leaf_scale in zip(_RELEASES, (2**-20, 0.25, 0.5))
            for node in _build_stumps(dt, leaf_scale)
        ],
        "column_notes": [column_note],
    }
    write_tables(output_dir, tables)
