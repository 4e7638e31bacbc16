"""A small synthetic test dataset covering edge cases. The malformed log lines are
intentional.

Clicks depend on the creative's size, the province and one tag, so models have a signal to learn.
A third of the training rows are duplicates of one impression.
"""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from clickmill.schema import (
    FLAG_COLUMNS,
    IMPRESSION_SCHEMA,
    SCORING_SCHEMA,
    TABLE_SCHEMAS,
)

SECONDS_PER_DAY = 86400
JANUARY_27_EPOCH_SECONDS = 1706313600

EDGE_CASE_TEXTS = [
    "",
    "-1",
    " pad ",
    "Pad",
    'a,"b"',
    "a=b",
    "é",
    "禾",
    "～",
    "😀",
    "10",
    "9",
]
EDGE_CASE_TAGS = [
    "AG_1",
    "ag_1",
    "x",
    "",
    "a-bc",
    "标签",
    "ÉNO",
    "★vip★",
    "²²",
    "aa；bb cc",
]
EDGE_CASE_PROBS = [None, float("nan"), 0.0, 1.0, -0.1, 1.5, 1e-300]


def generate_impression(rng: random.Random, instance_id: int, day_offset: int) -> dict:
    """Generate a labelled impression dated `day_offset` days after 27 January."""
    ad_id = 7 if rng.random() < 0.33 else rng.randrange(60)
    tags = [f"t{rng.randrange(150)}" for _ in range(rng.randrange(4))] + rng.sample(
        EDGE_CASE_TAGS, 2
    )
    has_signal_tag = rng.random() < 0.3
    row = {name: rng.randrange(4) for name in SCORING_SCHEMA.names} | {
        "instance_id": instance_id,
        "time": JANUARY_27_EPOCH_SECONDS
        + day_offset * SECONDS_PER_DAY
        + 1800 * rng.randrange(48),
        "city": rng.choice([-1, 2, 10, 41030022400]),
        "user_tags": ",".join(tags + ["Keen"] * has_signal_tag),
        "make": rng.choice(EDGE_CASE_TEXTS),
        "model": f"m{rng.randrange(200)}",
        "osv": rng.choice(["9.0", " 10.0", "v9_1"]),
        "os_name": rng.choice(["one", "two"]),
        "adid": ad_id,
        "advert_id": ad_id % 7,
        "advert_industry_inner": ["71_72", "71_73", "80", "1_2_3", "_9"][ad_id % 5],
        "advert_name": f"name{ad_id % 6}",
        "campaign_id": ad_id % 20,
        "creative_id": ad_id % 30,
        "f_channel": rng.choice([None, None, "c1", "c2"]),
        "inner_slot_id": f"slot{rng.randrange(40)}",
        "creative_width": rng.choice([0, 320, 640]),
        "creative_height": rng.choice([50, 960]),
    }
    row |= {name: rng.random() < 0.3 for name in FLAG_COLUMNS}
    is_tall = row["creative_height"] > 50
    in_signal_province = row["province"] == 0
    click_prob = (
        0.03 + 0.45 * is_tall + 0.15 * in_signal_province + 0.3 * has_signal_tag
    )
    row["click"] = int(rng.random() < click_prob)
    for name in SCORING_SCHEMA.names[2:]:
        if rng.random() < 0.02:
            row[name] = None
    return row


def to_tsv_line(row: dict, header: list[str]) -> str:
    """Serialize a row as a tab-separated line in header order."""
    return "\t".join(
        "NULL" if row.get(name) is None else str(row[name]) for name in header
    )


def build_tables() -> dict[str, list[dict]]:
    """Generate the rows of all seven tables, keyed by table name."""
    rng = random.Random(7)
    day_offsets = [*range(7)] * 10 + [-1, 7]
    unique_rows = [
        generate_impression(rng, 1000 + 3 * n, rng.choice(day_offsets))
        for n in range(1600)
    ]
    unique_rows[1]["instance_id"] = -(2**63)
    unique_rows[2]["instance_id"] = 2**63 - 1
    unique_rows[3]["user_tags"] = "t1," * 8000 + "keen"
    unique_rows[4] |= dict.fromkeys(SCORING_SCHEMA.names[2:])
    train_rows = unique_rows + unique_rows[5:25] + unique_rows[:1] * 800
    rng.shuffle(train_rows)
    score_rows = [
        generate_impression(rng, 90_000 + n, rng.choice([7] * 8 + [6, 8]))
        for n in range(80)
    ]
    score_rows[0] |= {
        "instance_id": unique_rows[9]["instance_id"],
        "adid": 999,
        "make": "unseen",
    }
    score_rows[1] |= dict.fromkeys(SCORING_SCHEMA.names[2:])
    score_rows[2] |= {"advert_id": 3000, "make": "Also unseen", "city": 5}
    runs = [
        (1, 3, 1.0),
        (2, 12, 3.0),
        (3, 2, None),
        (4, 0, 2.0),
        (5, 1, float("nan")),
        (6, 2, 0.5),
    ]
    return {
        "train_impressions": train_rows,
        "score_impressions": score_rows,
        "log_lines": _generate_log_lines(rng, unique_rows),
        "model_runs": [dict(zip(("run_id", "n_folds", "weight"), run)) for run in runs],
        "fold_probs": _generate_fold_probs(rng, score_rows),
        "validation_probs": _generate_validation_probs(rng, unique_rows),
        "tree_nodes": _generate_tree_nodes(rng),
    }


def write_table(rows: list[dict], table_name: str, path: Path) -> None:
    """Write rows as one Parquet file with the schema of the named table."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name])), path
    )


def write_data_folder(tables: dict[str, list[dict]], folder: Path) -> str:
    """Write one Parquet file per table; tables missing from `tables` are written empty."""
    for table_name in TABLE_SCHEMAS:
        write_table(
            tables.get(table_name, []), table_name, folder / f"{table_name}.parquet"
        )
    return str(folder)


def _generate_log_lines(rng: random.Random, existing_rows: list[dict]) -> list[dict]:
    header = IMPRESSION_SCHEMA.names
    new_rows = [
        generate_impression(rng, 4 * 10**18 + n, rng.randrange(7)) for n in range(700)
    ]
    updated_rows = [
        row | {"click": 1 - row["click"]} for row in existing_rows[5:15] + new_rows[:10]
    ]
    parsing_cases = [
        {
            "adid": "7.0",
            "app_paid": "tRuE",
            "city": "n/a",
            "carrier": "-0",
            "os": "007",
        },
        {"adid": "7.00"},
        {"adid": " 7", "click": "x"},
        {"city": str(2**63)},
        {"city": "٣"},
        {"app_paid": "1"},
        {"app_paid": "falſe"},
        {"instance_id": None, "time": None},
        {"time": "NaN", "click": 5},
        {"click": 2**40},
        {"click": "1.0"},
        {"click": "nan"},
    ]
    reordered_header = ["extra", *reversed(header[:4] + header[5:]), "adid"]
    files = {
        1: [
            "\t".join(header),
            *(to_tsv_line(row, header) for row in new_rows),
            "",
            "\r",
            "1\t2",
        ],
        2: [
            "\t".join(header[:-1]),
            *(to_tsv_line(row, header[:-1]) for row in new_rows[:30] * 2),
        ],
        3: ["\t".join(header)] * 2
        + [
            to_tsv_line(new_rows[20] | overrides, header) for overrides in parsing_cases
        ],
        5: [""] + ["", "lonely"],
        6: ["\t".join(header)],
        9: [
            "\t".join(reordered_header) + "\r",
            *(
                to_tsv_line(row, reordered_header[:-1]) + "\tignored\r"
                for row in updated_rows
            ),
            to_tsv_line(new_rows[0] | parsing_cases[2], reordered_header) + "\r\r",
        ],
    }
    lines = [
        {"file_id": file_id, "line_no": line_no, "raw_line": line}
        for file_id, content in files.items()
        for line_no, line in enumerate(content, start=1)
    ]
    lines.append(
        {"file_id": 4, "line_no": 2, "raw_line": to_tsv_line(new_rows[0], header)}
    )
    rng.shuffle(lines)
    return lines


def _maybe_edge_case_prob(rng: random.Random, default_prob: float) -> float | None:
    return rng.choice(EDGE_CASE_PROBS) if rng.random() < 0.03 else default_prob


def _generate_fold_probs(rng: random.Random, score_rows: list[dict]) -> list[dict]:
    folds_by_run = {1: range(-1, 4), 2: range(12), 3: range(2), 4: [0], 5: [0], 77: [0]}
    rows = [
        {
            "instance_id": id_,
            "run_id": run_id,
            "fold": fold,
            "prob": _maybe_edge_case_prob(rng, rng.random()),
        }
        for id_ in [row["instance_id"] for row in score_rows[:-3]] + [5]
        for run_id, folds in folds_by_run.items()
        for fold in folds
        if rng.random() > 0.01
    ]
    rows += rows[:200] + rows[1:2] * 900
    rng.shuffle(rows)
    return rows


def _generate_validation_probs(
    rng: random.Random, train_rows: list[dict]
) -> list[dict]:
    rows = [
        {
            "instance_id": row["instance_id"],
            "run_id": run_id,
            "fold": rng.randrange(3),
            "prob": _maybe_edge_case_prob(
                rng,
                label_weight * row["click"] + (1 - label_weight) * rng.random() ** 2,
            ),
        }
        for row in train_rows[:400] + [{"instance_id": 5, "click": 0}]
        for run_id, label_weight in {1: 0.1, 2: 0.2, 3: 0.0}.items()
    ]
    rows += rows[:100] + rows[:1] * 600
    rng.shuffle(rows)
    return rows


def _generate_tree_nodes(rng: random.Random) -> list[dict]:
    numeric_splits = [
        ("creative_width", 320),
        ("creative_height", 0),
        ("area", 16000.5),
        ("hour", 11),
    ]
    indicators = [f"make={text}" for text in EDGE_CASE_TEXTS] + [
        f"user_tags={tag}" for tag in EDGE_CASE_TAGS
    ]
    indicators += ["os=2", "os=02", "app_paid=1", "app_paid=-1", "user_tags=keen"]
    invalid_features = ["click=1", "hour=5", "os", "", "line\nbreak", "back\\slash"]
    splits = (
        numeric_splits * 5
        + [(name, 0.5) for name in indicators + invalid_features]
        + [("os=1", -0.5)]
    )
    nodes = []
    for model_id, tree_no in [
        (model, 2 * n) for model in (1, 40) for n in range(1, 13)
    ]:
        for node_no in range(1, 16):
            feature, threshold = rng.choice(splits) if node_no < 8 else (None, None)
            threshold = None if rng.random() < 0.05 else threshold
            value = None if rng.random() < 0.05 else rng.uniform(-0.4, 0.3)
            if rng.random() > 0.05:
                nodes.append((model_id, tree_no, node_no, feature, threshold, value))
    # Model 7 improves again only after early stopping has triggered; model 8 is overconfident.
    nodes += [
        (7, n, 1, None, None, {1: 2.0, 103: -2.0}.get(n, 0.0)) for n in range(1, 105)
    ]
    nodes += [(8, 1, 1, None, None, 80.0), (8, 2, 2, None, None, 1.0)]
    return [dict(zip(TABLE_SCHEMAS["tree_nodes"].names, node)) for node in nodes]
