"""Builders for small test input tables. All users, orders and malformed records are synthetic."""

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from sendback.sources import schemas

Tables = dict[str, list[dict]]

START_DATE = date(2016, 4, 1)

# Strings that collide with reserved category levels, differ only in case, whitespace or Unicode
# normalisation, or need CSV quoting.
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "misc",
    "nan",
    "-1",
    "?",
    "gold",
    "Gold",
    "gold ",
    "floral",
    "unsized",
    "café",
    "café",
    "～",
    "\U0001f457",
    'a "b", c',
    "x" * 2000,
)

VALID_CSV_LINE = (
    "7,2016-04-01,2016-04-03,4,m,red,101,9.5,1,Mrs,1970-01-01,North,2015-02-17,1"
)


def make_line(order_item_id: int, **overrides) -> dict:
    """Build a labelled order line with default values and optional column overrides."""
    return {
        "order_item_id": order_item_id,
        "order_date": START_DATE,
        "delivery_date": START_DATE + timedelta(2),
        "item_id": 4,
        "item_size": "m",
        "item_color": "red",
        "brand_id": 101,
        "item_price": 10.0,
        "user_id": 1,
        "user_title": "Mrs",
        "user_dob": date(1970, 1, 1),
        "user_state": "North",
        "user_reg_date": date(2015, 2, 17),
        "returned": order_item_id % 2,
    } | overrides


def make_update_message(
    update_id: int, minute: int, state: dict, voided: bool = False
) -> dict:
    """Build a change feed message that sets an order line's state at the given minute offset."""
    timestamp = datetime(2017, 1, 1, tzinfo=UTC) + timedelta(minutes=minute)
    header = {
        "update_id": update_id,
        "changed_at": timestamp,
        "received_at": timestamp,
        "voided": voided,
    }
    return header | state


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows as one Parquet file with an input table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(schemas.SCHEMAS_BY_TABLE[table])),
        path,
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to a folder and return its path. Omitted tables are written empty."""
    for table in schemas.SCHEMAS_BY_TABLE:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def make_edge_case_tables() -> Tables:
    """Build tables with nulls, ties, duplicates, edge-case strings and skewed keys.

    Each hot key holds about a third of the rows. Line ids overlap between ``known_lines`` and
    ``unknown_lines``.
    """
    rng = random.Random(5)
    labelled = [
        _make_edge_case_line(rng, line_id, coded=True) for line_id in range(900)
    ]
    unlabelled = [
        _make_edge_case_line(rng, line_id, coded=False) for line_id in range(450)
    ]
    updates = [
        make_update_message(
            update_id,
            rng.randrange(20),
            _make_edge_case_line(
                rng, _pick_with_skew(rng, 3, rng.randrange(800, 1000)), coded=True
            )
            | {"returned": rng.choice([0, 1, 1, None])},
            voided=rng.random() < 0.15,
        )
        for update_id in rng.sample(range(600), 600)
    ]
    return {
        "known_lines": labelled,
        "unknown_lines": unlabelled,
        "line_updates": updates + rng.choices(updates, k=80),
        "export_lines": _make_edge_case_exports(rng),
        "past_scores": _make_edge_case_scores(rng, labelled),
    }


def make_extreme_value_tables() -> Tables:
    """Build small edge-case tables with negative and huge ids and prices, and dates centuries apart."""
    rng = random.Random(3)
    base_tables = make_edge_case_tables()
    extremes = {
        "item_price": [-5.0, 5.0, -0.0, 0.125, 1e-9, 1e12],
        "item_id": [-3, -1, 0, 1, 3, 2**52 + 1],
        "user_id": [-1, 0, 2**62],
        "brand_id": [-1, 0, 99],
        "order_date": [date(1000, 1, 1), date(2016, 3, 30), date(9999, 12, 31)],
        "user_dob": [date(1, 1, 1), date(1582, 10, 10), date(9999, 12, 31)],
    }

    def inject_extremes(row: dict) -> dict:
        return row | {
            name: rng.choice(extremes[name]) for name in extremes if rng.random() < 0.15
        }

    return {
        "known_lines": [
            inject_extremes(row) for row in base_tables["known_lines"][:60]
        ],
        "unknown_lines": [
            inject_extremes(row) for row in base_tables["unknown_lines"][:30]
        ],
        "line_updates": [
            make_update_message(n, 0, inject_extremes(make_line(n)))
            for n in range(50, 70)
        ],
    }


def make_constant_tables() -> Tables:
    """Build only ``known_lines``, with constant values, a single class and null optional columns."""
    optional_columns = set(schemas.UNKNOWN_LINES_SCHEMA.names) - set(
        schemas.REQUIRED_COLUMNS
    )
    nulls = dict.fromkeys(optional_columns)
    return {
        "known_lines": [make_line(line_id, returned=0, **nulls) for line_id in range(3)]
    }


def _pick_with_skew(rng: random.Random, hot_value, other_value):
    return hot_value if rng.random() < 1 / 3 else other_value


def _make_edge_case_line(rng: random.Random, line_id: int, coded: bool) -> dict:
    user, day = _pick_with_skew(
        rng, (1, 90), (int(rng.paretovariate(0.3)) % 400, 3 * rng.randrange(-1, 40))
    )
    order_date = START_DATE + timedelta(day)
    item = _pick_with_skew(rng, 7, int(rng.expovariate(1 / 12)))
    price = {7: rng.uniform(1, 99), 3: 0.0, 5: None, 9: 19.9}.get(
        item,
        rng.choice([None, 0.0, 19.9, 19.9, 24.5, 59.9, 1e5 if line_id == 11 else 5.0]),
    )
    return make_line(
        line_id,
        order_date=order_date,
        delivery_date=rng.choice(
            [None, date(1994, 12, 31), date(1994, 1, 1)]
            + [order_date + timedelta(rng.randint(-2, 12))] * 7
        ),
        item_id=rng.choice([2 * item + 2] * 9 + [2 * item + 1]) if coded else item,
        item_size=rng.choice([*EDGE_CASE_TEXTS, *"sml" * 60]),
        item_color=rng.choice(EDGE_CASE_TEXTS),
        brand_id=item % 9 + (100 if coded else 1),
        item_price=None if day == 30 else price,
        user_id=user,
        user_title=rng.choice(
            [None, "Company", "Family", "Mr", "MR", "Mrs", "not reported"]
        ),
        user_dob=rng.choice(
            [
                None,
                date(1900, 11, 21),
                date(1949, 11, 21),
                date(1901, 12, 31),
                date(1902, 1, 1),
            ]
            + [date(2016, 9, 9)]
            + [date(1950, 1, 1) + timedelta(rng.randrange(15_000))] * 6
        ),
        user_state=rng.choices(["North", "South", "nan", None], [200, 100, 1, 1])[0],
        user_reg_date=rng.choice(
            [None, *(order_date + timedelta(d) for d in (-400, -9, 0, 1, 2, 5))]
        ),
        returned=int(rng.random() < 0.2 + 0.15 * (item % 5)),
    )


def _make_edge_case_exports(rng: random.Random) -> list[dict]:
    malformed_values = (
        "",
        '""',
        '"',
        'a"b',
        '"a"b',
        " 1",
        "-1",
        "1e3",
        "NaN",
        "1,5",
        ".5",
        "5.",
        "9" * 19,
        "٣",
        "2016-02-30",
        "2016-4-1",
        "01.04.2016",
        "0000-01-01",
        "2",
        "007",
        "1 ",
    )
    rows = []
    for record_id in range(700):
        file_name = _pick_with_skew(
            rng,
            "known_1.csv",
            rng.choice(["known_2.csv", "unknown_1.csv", "Known.csv"]),
        )
        values = list(
            _make_edge_case_line(
                rng, _pick_with_skew(rng, 1, rng.randrange(300)), True
            ).values()
        )
        texts = ["" if value is None else str(value) for value in values]
        fields = [
            (
                '"' + text.replace('"', '""') + '"'
                if '"' in text or rng.random() < 0.1
                else text
            )
            for text in (texts if file_name.startswith("known") else texts[:-1])
        ]
        if rng.random() < 0.4:
            fields[rng.randrange(len(fields))] = rng.choice(malformed_values)
        (text,) = rng.choices(
            [",".join(fields), None, "", "order_item_id,x"], [30, 1, 1, 1]
        )
        rows.append(
            dict(
                record_id=record_id,
                file_name=file_name,
                line_no=record_id + 1,
                raw_text=text,
            )
        )
    rows.append(
        {"record_id": 700, "file_name": "blank.csv", "line_no": 1, "raw_text": ""}
    )
    return rng.sample(rows, len(rows))


def _make_edge_case_scores(
    rng: random.Random, labelled_lines: list[dict]
) -> list[dict]:
    models = {
        "fine": lambda label: rng.betavariate(2 + label, 3 - label),
        "Fine": lambda label: rng.choice([None, 0.0, 0.5, 1.0, float(label)]),
        "crowded": lambda label: 0.5 + (rng.random() + label / 3) * 1e-12,
        "one class": lambda label: rng.random() if label else None,
        "other class": lambda label: None if label else rng.random(),
        "failed": lambda label: None,
    }
    rows = [
        {
            "order_item_id": row["order_item_id"],
            "model_name": name,
            "probability": predict(row["returned"]),
        }
        for row in [*labelled_lines, make_line(5_000)]
        for name, predict in models.items()
    ]
    return rows + rng.choices(rows, k=100) + rows[:1] * 2_000


def make_evenly_distributed_tables() -> dict[str, list[dict]]:
    """Build tables with order lines distributed evenly across 40 order dates."""
    lines = [
        make_line(
            n,
            order_date=START_DATE + timedelta(n % 40),
            user_id=n % 120 if n % 7 else 1_000 + n,
            item_id=2 * (n % 23 + 1),
            item_price=float(n % 17),
            returned=n % 3 % 2,
        )
        for n in range(800)
    ]
    return {"known_lines": lines[:560], "unknown_lines": lines[560:]}
