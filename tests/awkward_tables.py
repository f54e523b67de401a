"""Small edge-case tables with boundary and skewed keys, null and constant columns and unusual text.

All data is synthetic, and the malformed CSV lines are intentional.
"""

from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tabwright.plans.cells.samples import GRADES

NAN, INF = float("nan"), float("inf")
NO_BREAK = chr(0xA0)
IDEOGRAPHIC_SPACE = chr(0x3000)
ZERO_WIDTH = chr(0x200B)
# These two characters sort differently by code point than by UTF-16 code unit.
LAST_PLANE, FULL_WIDTH = chr(0x1F600), chr(0xFF21)
TIMESTAMPS = [
    None,
    *(datetime(2025, 3, 1, 23, 30) + timedelta(hours=9 * step) for step in range(6)),
]


class _ColumnSampler:
    """A seeded sampler that generates equal-length columns from lists of values."""

    def __init__(self, rows: int, seed: int) -> None:
        self.rows = rows
        self.random = np.random.default_rng(seed)

    def __call__(self, values: list, kind: pa.DataType | None = None) -> pa.Array:
        return pa.array(values, kind).take(
            self.random.integers(len(values), size=self.rows)
        )

    def ints(self, values: list) -> pa.Array:
        return self(values, pa.int32())

    def keys(self) -> np.ndarray:
        boundary_keys = [-(2**63), 2**63 - 1, 2**63 - 2, 0]
        return self.random.permutation(
            [*boundary_keys, *range(7, 7 * (self.rows - 3), 7)]
        )


def _subscriber_fields(sample: _ColumnSampler, unseen_categories: list[str]) -> dict:
    customers = ["BULK"] * 20 + [
        "bulk",
        " BULK\t",
        None,
        "NA",
        *(f"C{n}" for n in range(36)),
    ]
    charges = ["12.5", " 7 ", "3\n", " ", *"1e3 -.5 5. +3 1e999 12d NaN 1,2 .".split()]
    payments = [
        'say "hi", go',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "back\\",
        '\\"',
        "#1",
        "`x`.y",
        '"',
        "%s",
    ]
    return {
        "customer_id": sample(customers),
        "senior_citizen": sample.ints([1]),
        "tenure": sample.ints([None, -3, 0, 12, 13, 48, 49, 72, 2**31 - 1]),
        "monthly_charges": sample(
            [None, NAN, INF, -INF, 0.0, -0.0, *np.linspace(-5, 99, 40)]
        ),
        "total_charges": sample([None, *charges]),
        "data_gb": sample([None, NAN], pa.float64()),
        "support_calls": sample.ints([0] * 60 + [1, None]),
        "contract": sample(
            ["Monthly", "monthly", f"{NO_BREAK}Annual ", "", None, *unseen_categories]
        ),
        "internet_service": sample(
            [LAST_PLANE, FULL_WIDTH, "A", f"A{ZERO_WIDTH}", "~x", " N/A "]
        ),
        "tech_support": sample([None, "NA", IDEOGRAPHIC_SPACE]),
        "online_security": sample(["Only", None]),
        "payment_method": sample(payments + unseen_categories),
        "paperless_billing": sample(["No", "Yes", "YES"]),
        "service_area": sample(["x" * 5_000, "null", "NaN", "0"]),
    }


def _subscribers() -> pa.Table:
    sample = _ColumnSampler(150, seed=1)
    labels = sample(["Yes", "No", "No", " No ", "yes", None, "Pending"])
    return pa.table(
        {"row_id": sample.keys(), **_subscriber_fields(sample, []), "churn": labels}
    )


def _subscriber_feed() -> pa.Table:
    sample = _ColumnSampler(80, seed=2)
    fields = _subscriber_fields(sample, ["Never seen"])
    key_columns = {"feed_id": sample.keys(), "customer_id": fields.pop("customer_id")}
    feed = pa.table({**key_columns, "changed_at": sample(TIMESTAMPS), **fields})
    return feed.take([*range(80), *[3] * 40, *range(0, 80, 9)])


def _cell_samples() -> pa.Table:
    sample = _ColumnSampler(160, seed=3)
    grades = {name: sample.ints([1, 1, 1, 2, 3, 0, 11, None]) for name in GRADES}
    grades["bare_nuclei"] = sample([1.0, 1.0, 2.5, 10.0, NAN, INF, None])
    grades["normal_nucleoli"], grades["mitoses"] = sample.ints([None]), sample.ints(
        [1, None]
    )
    with_duplicates = pa.table(grades).take(
        np.where(np.arange(160) % 3 == 0, 0, np.arange(160))
    )
    return pa.table(
        {
            "row_id": sample.keys(),
            "sample_code_number": sample([1, 2, None]),
            **dict(zip(GRADES, with_duplicates.columns, strict=True)),
            "class_code": sample.ints([2, 2, 2, 2, 4, 4, 0, 1, 3, None]),
        }
    )


def _creatures_and_matchups() -> tuple[pa.Table, pa.Table]:
    sample = _ColumnSampler(60, seed=5)
    sample_matchups = _ColumnSampler(600, seed=6)
    stats = [45, 45, 50, 62, 63, 5, 90, 90, 130, 0, -7, 2**31 - 1, -(2**31), None]
    keys = sample.keys().tolist()
    creatures = {
        "creature_id": keys,
        "name": sample(["Ash", "Ash", "", None, " 100% {hp} %s ", LAST_PLANE]),
        "type_1": sample(
            ["Fire", "Fire", "Water", "Electric", "fire", " Fire", "Moss", None]
        ),
        **{name: sample.ints(stats) for name in ("hp", "attack", "defense", "speed")},
        "legendary": sample([True, False, None]),
    }
    join_keys = {
        "left_id": sample_matchups([keys[1]] * 30 + [*keys, None]),
        "right_id": sample_matchups([*keys, 1, None]),
    }
    return pa.table(creatures), pa.table(
        {"matchup_id": sample_matchups([1, 2, 3]), **join_keys}
    )


def _scored_cases() -> pa.Table:
    probabilities = {
        "smooth": [*np.linspace(-0.01, 1.01, 300), NAN, INF, None],
        "Smooth": [0.0, -0.0, 0.1, 0.2, 0.3, 0.5, 0.7, 1.0, 1.0, 1.0],
        "piled": [0.0] * 8 + [1e-300, 1.0],
        "flat": [0.25],
        "margins": [NAN, None],
        "votes": [None],
        "one class": [0.2, 0.9],
        "": [0.6],
    }
    model_tables = []
    for seed, (model, values) in enumerate(probabilities.items()):
        sample = _ColumnSampler({"smooth": 200, "": 1}.get(model, 37 + seed), seed)
        labels = [0] if model in ("one class", "") else [0, 0, 0, 1, 1, 1, -1, 2, None]
        columns = {
            "model": sample([model]),
            "fold": sample.ints([1, 2, 3, 9, None]),
            "scored_at": sample(TIMESTAMPS),
            "label": sample.ints(labels),
            "probability": sample(values, pa.float64()),
            "margin": sample(
                [NAN] if model == "votes" else [-2.0, 0.5, 3.0, -INF, None]
            ),
            "vote": sample.ints([0, 1, 1, 7, None, None]),
        }
        model_tables.append(pa.table(columns))
    cases = pa.concat_tables(model_tables)
    return cases.add_column(
        0, "score_id", pa.array(_ColumnSampler(len(cases), seed=7).keys())
    )


def _export_lines() -> pa.Table:
    long_field = '"' + 'a"",' * 5_000 + '"'
    files = {
        ("cells", "twice.csv"): [
            "",
            "\r",
            "mitoses,class_code,mitoses\r",
            "1,2,9\r",
            " 3 ,4.0,",
        ],
        ("cells", "no class.csv"): ["mitoses,Class_code", "1,2"],
        ("cells", "odd.csv"): [
            "class_code,bare_nuclei",
            "3,1e999",
            '"","1d"',
            "NaN,.5",
            "2",
        ],
        ("cells", "bad header.csv"): ['"class_code,mitoses', "2,1", '"'],
        ("cells", "blank.csv"): ["", "\r"],
        ("churn", " NA "): [
            "churn,contract,tenure",
            ' Yes ,"a,""b""",7',
            "churn,contract,tenure",
        ],
        ("churn", "q.csv"): [
            "contract,churn",
            f"{long_field},No",
            'a"b,No',
            '"a"b,No',
            '" ",',
        ],
        ("churn", "returns.csv"): ["tenure,contract", "1,x\r\r", "\r\r", "1,2,3", ","],
        ("wine", "header only.csv"): ['"quality",,ph'],
        ("wine", "types.csv"): [
            "ph,a,b,c,d,e",
            "1.2.3,TRUE,+1,1,NA,1",
            ".,false,-2,1e1,N/A,true",
        ],
        ("wine", "wide.csv"): ["ph,density", f"{'9' * 400},{'1' * 19}", "2.5,1"],
        ("other", "one column.csv"): [" ", '""', "7"],
    }
    rows = [
        dict(
            line_id=line_idx * 100 + file_idx - 150,
            folder=folder,
            file_name=name,
            line_text=text,
        )
        for file_idx, ((folder, name), lines) in enumerate(files.items())
        for line_idx, text in enumerate(lines)
    ]
    return pa.Table.from_pylist(rows[::-1])


def _embeddings() -> pa.Table:
    sample = _ColumnSampler(60, seed=8)
    values = sample.random.normal(size=(54, 64))
    values[:, 9], values[:18] = 0.1, values[0]
    values[:18, 9] = 0.1
    base = values[20].tolist()
    invalid = [
        None,
        [],
        base[:3],
        [*base, 1.0],
        [None, *base[1:]],
        [*base[:9], 7.0, INF, *base[11:]],
    ]
    vectors = pa.array([*values.tolist(), *invalid], pa.list_(pa.float32()))
    return pa.table(
        {"vec_id": sample.keys(), "embedding": vectors, "label": sample.ints([0, None])}
    )


def write_split_files(table: pa.Table, output_dir: Path, n_files: int) -> None:
    """Split a table into ``n_files`` Parquet files, which Spark reads as one partition each."""
    output_dir.mkdir(parents=True)
    for file_idx, row_indices in enumerate(
        np.array_split(np.arange(len(table)), n_files)
    ):
        pq.write_table(table.take(row_indices), output_dir / f"part-{file_idx}.parquet")
