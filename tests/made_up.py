"""Synthetic test data: valid rows with per-cell overrides, and small tables of deliberately corrupt values."""

import csv
import io
import random
import zipfile
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.specs import SALES, SOURCES, Source

VALID_CELLS = {
    "invoice_number": "HD1",
    "order_number": "PN1",
    "line_number": "1",
    "product_code": "SP1",
    "store_code": "CH1",
    "customer_code": "KH1",
    "employee_code": "NV1",
    "supplier_code": "NCC1",
    "sale_date": "15/03/2025",
    "snapshot_date": "15/03/2025",
    "order_date": "15/03/2025",
    "quantity": "5",
    "unit_price": "100",
    "unit_cost": "60",
    "opening_qty": "100",
    "cost_price": "60",
    "list_price": "100",
    "product_name": "Milk",
    "brand": "Acme",
    "supplier_name": "Dairy Co",
    "store_name": "Central",
    "full_name": "An Nguyen",
    "city": "Ha Noi",
}


def day(day_of_month: int) -> date:
    return date(2025, 3, day_of_month)


def feed_table(source: Source, rows: list[dict]) -> pa.Table:
    types = {"row_id": pa.int64(), "batch_date": pa.date32()}
    columns = ["row_id", *source.batch, *source.columns, "source_file"]
    return pa.Table.from_pylist(
        rows, pa.schema([(name, types.get(name, pa.string())) for name in columns])
    )


def feed(spark: SparkSession, source: Source, *rows: dict) -> DataFrame:
    """Build a feed DataFrame where each row overrides valid defaults (tenant A, batch date 2025-03-16)."""
    defaults = {
        "tenant_id": "A",
        "batch_date": day(16),
        "source_file": "A/file.csv",
        **VALID_CELLS,
    }
    return spark.createDataFrame(
        feed_table(
            source, [{"row_id": i, **defaults, **row} for i, row in enumerate(rows, 1)]
        )
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = (df.selectExpr(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def build_workbook(sheets: dict[str, list[list]], inline: bool = False) -> bytes:
    """Build a minimal xlsx file. Strings become text cells, numbers become numeric cells, and ``None`` is omitted."""
    shared_strings = []

    def render_cell(address: str, value) -> str:
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'
        if inline:
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        shared_strings.append(
            f"<si><r><t>{escape(value[:1])}</t></r><r><t>{escape(value[1:])}</t></r></si>"
        )
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        sheets_xml, rels_xml = (
            "",
            '<Relationship Id="s" Type="x/sharedStrings" Target="sharedStrings.xml"/>',
        )
        for i, (name, rows) in enumerate(sheets.items()):
            cells = (
                "".join(render_cell(f"{chr(65 + c)}{r}", v) for c, v in enumerate(row))
                for r, row in enumerate(rows, 1)
            )
            body = "".join(f"<row>{row}</row>" for row in cells)
            package.writestr(
                f"xl/tabs/{9 - i}.xml",
                f"<worksheet><sheetData>{body}</sheetData></worksheet>",
            )
            sheets_xml += f'<sheet name="{name}" r:id="r{i}"/>'
            rels_xml += f'<Relationship Id="r{i}" Type="x/worksheet" Target="tabs/{9 - i}.xml"/>'
        package.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns:r="links"><sheets>{sheets_xml}</sheets></workbook>',
        )
        package.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
        package.writestr(
            "xl/sharedStrings.xml", f"<sst>{''.join(shared_strings)}</sst>"
        )
    return buffer.getvalue()


# Includes tenant IDs that differ only in case or need special handling in paths or SQL. "idle" has no input data.
TENANT_ACTIVE_FLAGS = {
    "A": True,
    "a": True,
    "x/y='%41 ": True,
    "": True,
    "idle": True,
    "closed": False,
}
_TENANT_CREATED_AT = datetime(2024, 1, 1, tzinfo=UTC)
_TENANT_IDS = ["A", "A", "A", "a", "x/y='%41 ", "", "closed", "unregistered"]
_BATCH_DATES = [
    date(2025, 1, 5),
    date(2025, 3, 31),
    date(2025, 4, 1),
    date(2025, 6, 1),
    date(2025, 7, 9),
]
_INVALID_VALUES = [None, "", " ", "nan", "N/A", "\x07", "#VALUE!"]
_DATES = [
    *(
        "31/12/2024",
        "2025-01-01",
        "29.1.2025",
        "03/25/2025",
        "20250402",
        "1/6/2025 7:05",
        "2025-06-30 23:59:59",
    ),
    *(
        "1/1/2020",
        "1/1/2020 0:01",
        "29/02/2000",
        "31/02/2025",
        "1/1/1989",
        "15/08/2030",
    ),
]
_NUMBERS = [
    "0",
    "1",
    "2",
    "3",
    "7",
    "8",
    "40",
    "12.7",
    "-1.5",
    " 16 ",
    "0.005",
    "2.5e1",
    "1e12",
    "1,5",
    "999999999999",
]
_TEXTS = [
    "hà nội",
    "HCM",
    "pet-care",
    " a\tb ",
    "\x07 x",
    "Café cafe",
    "online",
    "social media",
    "paid",
    "late",
    "f",
]
_VALUES_BY_COLUMN = {
    "full_name": ["Ông  An", "anhtuan lê", "MRS.bee-an", "Bà.", "chị\xa0Mai"],
    "phone": ["+84 912 345 678", "0912-345-679", "12345678"],
    "email": ["An@Shop.VN", "b@c", " mai@shop.vn\t"],
    "line_number": ["1", "2", "3", "0"],
    "return_flag": ["0", "0", "0", "0.0", "1", "0.5", "yes"],
    "points": ["0", "99999", "100000", "2e6", "-5"],
}


def _generate_dirty_cell(rng: random.Random, source: Source, column: str) -> str | None:
    if rng.random() < 0.08:
        return rng.choice(_INVALID_VALUES)
    if column in _VALUES_BY_COLUMN:
        return rng.choice(_VALUES_BY_COLUMN[column])
    if column.endswith(("_code", "_number")):
        cardinality = {
            "store_code": 2,
            "customer_code": 12,
            "invoice_number": 30,
            "order_number": 6,
        }.get(column, 4)
        code = f"{column[:2]}-{rng.randrange(cardinality + bool(source.event_date))}"
        return rng.choice([code, code.upper(), f"\xa0{code}\n"])
    if column == source.event_date or column in source.other_dates:
        return rng.choice(_DATES)
    is_numeric = column.endswith(
        ("qty", "quantity", "price", "cost", "discount", "tax", "level")
    )
    return rng.choice(_NUMBERS if is_numeric else _TEXTS)


def _generate_dirty_feed(rng: random.Random, source: Source) -> pa.Table:
    """Generate a feed in which most rows have duplicate keys. Row IDs are not ordered by batch date."""
    rows = []
    for row_id in rng.sample(
        range(10_000), 900 if source.event_date else 40 if source.shared else 250
    ):
        row = {name: _generate_dirty_cell(rng, source, name) for name in source.columns}
        row["tenant_id"] = rng.choice(_TENANT_IDS)
        if rows and rng.random() < 0.4:
            updated_column = rng.choice([*source.columns, "source_file"])
            row = rng.choice(rows) | {updated_column: row.get(updated_column)}
        rows.append(row | {"row_id": row_id, "batch_date": rng.choice(_BATCH_DATES)})
    return feed_table(source, rows)


def _generate_dirty_files(rng: random.Random) -> list[dict]:
    files = []
    for file_index in range(60):
        source = rng.choice([SALES, rng.choice(SOURCES)])
        fields = [
            field
            for field in source.fields
            if rng.random() < (0.98 if field.required else 0.8)
        ]
        rng.shuffle(fields)
        rows = [[rng.choice(field.headers).swapcase() for field in fields]]
        rows += [
            [_generate_dirty_cell(rng, source, field.name) for field in fields]
            for _ in range(rng.randrange(25))
        ]
        buffer = io.StringIO()
        csv.writer(buffer).writerows(rows)
        extension = "csv"
        content = buffer.getvalue().encode()
        if file_index % 3 == 0:
            xml_safe_rows = [
                [cell and cell.replace("\x07", "") for cell in row] for row in rows
            ]
            extension = "xlsx"
            content = build_workbook(
                {"Sheet1": xml_safe_rows}, inline=file_index % 2 == 0
            )
        folder = (
            ""
            if source.shared
            else rng.choice(["A/", "A/", "a/", "unregistered/", ".hidden/"])
        )
        path = f"{folder}{source.name}_{file_index}.{extension}"
        files.append(
            {
                "file_path": path,
                "delivered_at": _generate_timestamp(rng),
                "content": content,
            }
        )
    return files


def _generate_timestamp(rng: random.Random) -> datetime:
    return datetime(2025, 4, 2, tzinfo=UTC) + timedelta(
        seconds=rng.choice([-8_000_000, -1, 0, 0, 1, 3_000_000])
    )


def _generate_run_log_entry(rng: random.Random, run_id: int) -> dict:
    return {
        "run_id": run_id,
        "tenant_id": rng.choice([*_TENANT_IDS, "SHARED"]),
        "procedure_name": "load",
        "source_type": rng.choice(
            ["sales", "inventory", "purchase", "store", "Sales", None]
        ),
        "status": rng.choice(
            ["SUCCESS", "SUCCESS", "FAILED", "FAILED", "RUNNING", "WARNING", "success"]
        ),
        "rows_extracted": rng.choice([None, run_id]),
        **{
            f"rows_{kind}": 1
            for kind in ("processed", "inserted", "updated", "skipped", "failed")
        },
        "error_message": rng.choice([None, f"note {run_id}"]),
        "start_time": _generate_timestamp(rng),
        "end_time": rng.choice([None, _generate_timestamp(rng)]),
        "duration_seconds": rng.choice([None, run_id]),
        "job_name": "nightly",
    }


def _generate_error_log_entry(rng: random.Random, error_id: int) -> dict:
    text_columns = (
        "source_table",
        "error_type",
        "error_message",
        "source_key",
        "raw_data",
        "resolved_by",
    )
    return {
        "error_id": error_id,
        "tenant_id": rng.choice(_TENANT_IDS),
        "error_code": 410,
        **{name: rng.choice(_TEXTS) for name in text_columns},
        "batch_date": rng.choice(_BATCH_DATES),
        "logged_at": _generate_timestamp(rng),
        "is_resolved": rng.random() < 0.3,
        "resolved_at": rng.choice([None, _generate_timestamp(rng)]),
    }


def write_dirty_tables(output_dir: Path, seed: int = 7) -> None:
    """Write a small Parquet file of dirty data for each input table."""
    rng = random.Random(seed)
    rows_by_table = {
        "tenants": [
            {
                "tenant_id": name,
                "tenant_name": f"Chain {name.lower()}",
                "is_active": active,
                "created_at": _TENANT_CREATED_AT,
            }
            for name, active in TENANT_ACTIVE_FLAGS.items()
        ],
        "drop_files": _generate_dirty_files(rng),
        "run_log": [_generate_run_log_entry(rng, run_id) for run_id in range(150)],
        "error_log": [
            _generate_error_log_entry(rng, error_id) for error_id in range(100)
        ],
    }
    tables = {name: pa.Table.from_pylist(rows) for name, rows in rows_by_table.items()}
    tables |= {
        source.feed_table: _generate_dirty_feed(rng, source) for source in SOURCES
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
