"""Small synthetic sales datasets, written as directories of Parquet tables for the jobs to read."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shelfcast.functions.dates import month_range
from shelfcast.sources.tables import TABLE_SCHEMAS

UPLOAD_HEADER = "CreateDate,IdCompany,IdBranchCompany,IdWarehouse,IdProduct,NameProduct,Quantity,UnitPrice"


def make_line_item(
    product_id: int | None = 1,
    name: str | None = "tea",
    quantity: float | None = 1,
    price: object = 10,
) -> dict:
    """Build a single sale line item."""
    unit_price = None if price is None else Decimal(str(price))
    return {
        "product_id": product_id,
        "product_name": name,
        "quantity": quantity,
        "unit_price": unit_price,
    }


def write_rows(rows: list[dict], table: str, path: Path) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table])), path
    )


class SalesDataBuilder:
    """Collects rows for the six input tables."""

    def __init__(self) -> None:
        self.rows: dict[str, list[dict]] = defaultdict(list)
        self._ids = count(5_000_000_001)

    def sell(
        self, sale_date: date | str | None, *items: dict, **header: int | None
    ) -> int:
        """Add a sale and return its ID. Defaults to an accepted sale for company 150."""
        sale_id = next(self._ids)
        self.rows["sale_header"].append(
            {"sale_id": sale_id, **_make_sale_header(sale_date, header)}
        )
        self.add_lines(sale_id, *items)
        return sale_id

    def add_lines(self, sale_id: int | None, *items: dict) -> None:
        self.rows["sale_detail"] += [
            {"sale_detail_id": next(self._ids), "sale_id": sale_id, **item}
            for item in items
        ]

    def change(
        self,
        sale_id: int | None,
        sale_date: date | str | None,
        *items: dict | None,
        **header: int | None,
    ) -> dict:
        """Append an update to the change feed, or an insert if ``sale_id`` is ``None``."""
        details = [
            item and {"sale_detail_id": next(self._ids), **item} for item in items
        ]
        return self._feed(
            sale_id,
            "update" if sale_id else "insert",
            **_make_sale_header(sale_date, header),
            details=details,
        )

    def delete(self, sale_id: int) -> dict:
        return self._feed(sale_id, "delete")

    def upload(self, csv_text: str, file_name: str | None = None) -> dict:
        self.rows["export_file"].append(
            {
                "file_name": file_name or f"upload_{next(self._ids)}.csv",
                "csv_text": csv_text,
            }
        )
        return self.rows["export_file"][-1]

    def write(self, data_dir: Path) -> Path:
        for table in TABLE_SCHEMAS:
            write_rows(self.rows[table], table, data_dir / f"{table}.parquet")
        return data_dir

    def _feed(self, sale_id: int | None, change_type: str, **state: object) -> dict:
        change_id = next(self._ids)
        changed_at = datetime(2026, 2, 1) + timedelta(
            hours=7 * len(self.rows["sale_change"])
        )
        change = {
            "change_id": change_id,
            "sale_id": sale_id or change_id,
            "change_type": change_type,
        }
        self.rows["sale_change"].append({**change, "changed_at": changed_at, **state})
        return self.rows["sale_change"][-1]


def make_seasonal_dataset() -> SalesDataBuilder:
    """Build learnable seasonal demand for 2023-01 to 2025-12, mirrored in the sales, export and uploads.

    Company 150 has 20 products in 2 warehouses, plus a few edge-case series. Company 151 is small, with constant
    demand ending in 2025-06, and 152 has too little history to train on. The change feed adds 2026-01.
    """
    builder = SalesDataBuilder()
    for month in month_range(date(2023, 1, 1), date(2026, 1, 1)):
        day, seasonality = month.replace(day=15), 1 + 0.3 * math.sin(
            2 * math.pi * month.month / 12
        )
        for warehouse in (1, 2):
            demand_factor = seasonality * (0.8 + 0.2 * warehouse)
            items = [
                make_line_item(
                    p, f"Item {p:02d}", round((3 + 2 * p) * demand_factor), 10 + p
                )
                for p in range(1, 21)
            ]
            if month.year == 2026:
                builder.change(
                    None,
                    day,
                    *items[1:],
                    make_line_item(99, "novelty", 4),
                    warehouse_id=warehouse,
                )
                continue
            builder.sell(day, *items, warehouse_id=warehouse)
            site_keys = {"company_id": 150, "branch_id": 1, "warehouse_id": warehouse}
            builder.rows["sales_export"] += [
                {"create_date": str(day), **site_keys, **item} for item in items
            ]
            csv_lines = (
                f"{day},150,1,{warehouse}," + ",".join(map(str, item.values()))
                for item in items
            )
            builder.upload("\n".join([UPLOAD_HEADER, *csv_lines]))
        if month.year < 2026:
            builder.sell(
                day,
                make_line_item(31, None, 6),
                make_line_item(32, "", 6),
                make_line_item(33, 'Ñandú, 1"\nlarge', 6),
            )
            builder.sell(day, make_line_item(1, "Item 01", 5), warehouse_id=None)
        if month < date(2025, 7, 1):
            builder.sell(day, make_line_item(34, "discontinued", 9))
            builder.sell(
                day,
                make_line_item(1, "soap", 3),
                make_line_item(2, "salt", 30),
                company_id=151,
                branch_id=7,
                warehouse_id=7,
            )
        if date(2025, 3, 1) <= month < date(2026, 1, 1):
            builder.sell(day, make_line_item(35, "newcomer", 12))
            builder.sell(
                day,
                make_line_item(1, "rice", 8),
                company_id=152,
                branch_id=8,
                warehouse_id=8,
            )
    builder.rows["sales_export"].append(
        {"create_date": "31/12/2024", "company_id": 150, **make_line_item()}
    )
    builder.upload("not a header\n1,2,3")
    return builder


def make_dirty_dataset(seed: int = 7) -> SalesDataBuilder:
    """Build a random dataset with occasional nulls or edge-case values in every column."""
    rng = random.Random(seed)
    builder = SalesDataBuilder()

    def maybe_replace(
        default: object, *alternatives: object, rate: float = 0.04
    ) -> object:
        return rng.choice(alternatives) if rng.random() < rate else default

    def random_timestamp() -> datetime | None:
        timestamp = datetime(2022, 11, 1) + timedelta(
            seconds=rng.uniform(0, 1180 * 86400)
        )
        edge_cases = (
            datetime(2023, 1, 1),
            datetime(2022, 12, 31, 23, 59, 59, 999999),
            datetime(2024, 9, 8, 0, 30),
        )
        return maybe_replace(timestamp, None, datetime(1500, 3, 1), *edge_cases)

    def random_site_keys() -> dict:
        return {
            "company_id": maybe_replace(150, 151, 151, 151, None, rate=0.2),
            "branch_id": maybe_replace(1, None, 2),
            "warehouse_id": maybe_replace(rng.choice([1, 2]), None),
        }

    def random_item() -> dict:
        product = maybe_replace(rng.randint(1, 5), *range(6, 26), None, -3, rate=0.15)
        name_variants = (
            f" TÉ {product} ",
            f"té{' ' * 8}{product}",
            f"té{' ' * 9}{product}",
            f"té\t{product}",
        )
        edge_case_names = (
            'a,"b"\\',
            "line\r\nbreak",
            "🌿青",
            "\N{HALFWIDTH WHITE CIRCLE}",
            "x" * 2000,
        )
        other_names = (None, "", "  ", f"té {(product or 0) + 1}", *edge_case_names)
        return make_line_item(
            product,
            maybe_replace(f"Té {product}", *name_variants, *other_names, rate=0.08),
            maybe_replace(
                rng.randint(1, 60) / 4,
                None,
                math.nan,
                math.inf,
                -math.inf,
                0.0,
                -1.0,
                -40.0,
            ),
            maybe_replace(
                rng.randint(101, 9000) / 100,
                None,
                0,
                1,
                "1.000001",
                -5,
                "999999999999.999999",
            ),
        )

    def random_header() -> dict:
        return {
            **random_site_keys(),
            "status_id": maybe_replace(19, 20, 17, None, rate=0.1),
        }

    def random_items() -> list[dict]:
        items = [random_item() for _ in range(rng.randint(0, 5))]
        return maybe_replace(items, items + items)

    sale_ids = [
        builder.sell(random_timestamp(), *random_items(), **random_header())
        for _ in range(600)
    ]
    builder.add_lines(None, random_item(), random_item())
    builder.add_lines(404, random_item())

    for _ in range(220):
        target_id = rng.choice([None, 404, *rng.sample(sale_ids, 3), *sale_ids[-2:]])
        if target_id and rng.random() < 0.25:
            builder.delete(target_id)
            continue
        sale_date = maybe_replace(
            random_timestamp(), datetime(2026, 2, 3), datetime(2026, 3, 1), rate=0.3
        )
        change = builder.change(
            target_id,
            sale_date,
            *random_items(),
            *maybe_replace([], [None], rate=0.1),
            **random_header(),
        )
        change.update(
            maybe_replace(
                {},
                {"details": None},
                {"change_type": "DELETE"},
                {"change_type": "delete"},
                rate=0.15,
            )
        )
        sale_ids.append(change["sale_id"])
    builder.rows["sale_change"] += rng.sample(builder.rows["sale_change"], 30)
    rng.shuffle(builder.rows["sale_change"])

    invalid_dates = (
        "2024-02-30",
        "2024-1-05",
        " 2024-01-05",
        "2024-01-05\n",
        "0000-01-01",
        "2024-01-05 24:00:00",
    )
    valid_dates = (
        "2024-02-29",
        "2024-03-01T01:02:03",
        "0001-01-01",
        "2024-03-01 01:02:03.5",
    )

    def random_date_string() -> str | None:
        return maybe_replace(
            str(random_timestamp()),
            *invalid_dates,
            *valid_dates,
            "",
            None,
            "2024-03-01 01:02:03.1234567",
            rate=0.1,
        )

    builder.rows["sales_export"] = [
        {"create_date": random_date_string(), **random_site_keys(), **random_item()}
        for _ in range(1200)
    ]
    builder.rows["sales_export"] += builder.rows["sales_export"][:40]

    def format_csv_field(value: object) -> str:
        text = "" if value is None else str(value)
        return maybe_replace(text, '"' + text.replace('"', '""') + '"', rate=0.3)

    for _ in range(25):
        column_order = rng.sample(range(9), 9)
        records = [[*UPLOAD_HEADER.split(","), "Note"]]
        records += [
            [
                random_date_string(),
                *random_site_keys().values(),
                *random_item().values(),
                None,
            ]
            for _ in range(rng.randint(0, 20))
        ]
        csv_lines = [
            ",".join(format_csv_field(record[index]) for index in column_order)
            for record in records
        ]
        csv_lines = [
            maybe_replace(
                line, "", " ", csv_lines[0], line + ",", line + '"', line[:20], rate=0.1
            )
            for line in csv_lines
        ]
        newline = rng.choice(["\n", "\r\n"])
        builder.upload(
            maybe_replace("", "\N{BYTE ORDER MARK}", rate=0.3)
            + newline.join(csv_lines)
            + rng.choice(["", newline])
        )
    for text in (
        "",
        "\n",
        UPLOAD_HEADER,
        *(upload["csv_text"] for upload in builder.rows["export_file"][:4]),
    ):
        builder.upload(text)

    scores = (None, None, math.nan, 0.4, 0.39, 0.55, 0.9, -2.0)
    for model_id in range(60):
        metrics = {name: rng.choice(scores) for name in ("train_r2", "test_r2", "r2")}
        builder.rows["saved_model"].append(
            {
                "model_id": model_id,
                "company_id": maybe_replace(rng.randint(151, 175), None),
                "saved_at": rng.choice(
                    [None, datetime(2025, 1, 1), datetime(2025, 6, 1)]
                ),
                "has_encodings": maybe_replace(True, False, None, rate=0.2),
                "last_metrics": maybe_replace(metrics, None, rate=0.1),
            }
        )
    for company in range(152, 172):
        builder.sell("2025-05-05", company_id=company)
    return builder


def _make_sale_header(sale_date: date | str | None, overrides: dict) -> dict:
    created_at = None if sale_date is None else datetime.fromisoformat(str(sale_date))
    return {
        "created_at": created_at,
        "company_id": 150,
        "branch_id": 1,
        "warehouse_id": 1,
        "status_id": 19,
        **overrides,
    }
