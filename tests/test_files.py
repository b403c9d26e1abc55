"""Tests for file ingestion against pure-Python reference readers. Dirty files are synthetic, many deliberately malformed."""

import io
import os
import random
import zipfile
from collections import Counter
from datetime import UTC, date, datetime

import by_hand
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from comparison import open_tables, validate_result_schema
from made_up import day, feed_table, build_workbook
from tillhouse.queries.streams import stream_sales_files
from tillhouse.sources.drop_folder import read_drop_folder
from tillhouse.sources.specs import PRODUCT, SALES

HEADER = ["MaHoaDon", "NgayBan", "MaSP", "MaCH", "SoLuong", "DonGiaBan"]


def make_sales_csv(*dates: str) -> bytes:
    return "\n".join(
        [
            ",".join(HEADER),
            *(f"H{i},{sale_date},P,S,2,3" for i, sale_date in enumerate(dates)),
        ]
    ).encode()


def make_sales_sheet(*dates) -> list[list]:
    return [
        [],
        [None, *HEADER],
        *(
            [None, 7, sale_date, "p", None, 2.5, " 3 ", None, "stray"]
            for sale_date in dates
        ),
        [None, ""],
    ]


def make_dirty_files() -> dict[str, bytes]:
    files = {
        "A/sales_month_first.csv": make_sales_csv("03/04/2025", "03/25/2025", " "),
        "A/sales_old_month_first.CSV": make_sales_csv("03/04/2025", "03/25/1925"),
        "A/sales_mixed.csv": make_sales_csv("03/04/2025", "03/25/2025", "25/03/2025"),
        "A/sales_undated.csv": b"\xef\xbb\xbf\r\n" + make_sales_csv(""),
        "A/sales_doubled.csv": b"Qty," + make_sales_csv("1/1/2025"),
        "A/sales_days.xlsx": build_workbook(
            {
                "Cover": [["x"]],
                "Sales": make_sales_sheet(45000, 45000.75, 20250101, "45000"),
            }
        ),
        "A/sales_texts.XLSX": build_workbook(
            {"Data": make_sales_sheet("03/04/2025", "03/25/2025", 1), "Notes": []},
            inline=True,
        ),
        "A/sales_preferred.xlsx": build_workbook(
            {"Sheet1": make_sales_sheet(45000), "DanhSachHoaDon": [HEADER]}
        ),
        "A/sales_cut.xlsx": build_workbook({"Sales": make_sales_sheet(45000)})[:-30],
        "A/sales_no_sheets.xlsx": build_workbook({}),
        "A/sales_nothing.xlsx": b"",
        "A/sales_nothing.csv": b"",
        "product_overlong.csv": b"MaSP,TenSP,DanhMuc\n1,2,3,4",
        "A/store_covered.xlsx": build_workbook(
            {"Sheet1": [["x"]], "Shop": [["MaCH", "TenCH", "City"], [1, "a", "b"]]}
        ),
        "product_sheet.xlsx": build_workbook(
            {"Sheet1": [["MaSP", "TenSP", "DanhMuc"], [1, "x", "y"]]}
        ),
    }
    nonstandard_paths = [
        "sales_1.csv",
        "A/product_1.csv",
        "A/B/sales_1.csv",
        ".A/sales_1.csv",
        "/sales_1.csv",
        "A/sales.csv",
    ]
    files |= dict.fromkeys(
        [*nonstandard_paths, "A/sales_1", "A/sales_1.csv.bak", "A/Sales_1.csv"],
        make_sales_csv("1/1/2025"),
    )

    rng = random.Random(4)
    tokens = [token.encode() for token in (*',;\t|"\n\n\r x7é', '""', '"a,b"', "\r\n")]
    for i in range(300):
        body = b"".join(rng.choices(tokens, k=rng.randrange(25))) + rng.choice(
            [b"", b"", b"\xe9"]
        )
        files[f"B/sales_{i}.csv"] = make_sales_csv() + b",PTTT\n" + body
        header = rng.choice([b",", b";", b"\t", b"|"]).join(
            [b'"MaSP"', b" tensp", b"DanhMuc", b'"x;y"']
        )
        files[f"product_{i}.csv"] = header + b"\r\n" + body
    return files


@pytest.fixture(scope="module")
def delivered(sample_dir, odd_dir, tmp_path_factory):
    """Return a directory whose ``drop_files`` holds all sample and dirty files, and the reference reader's results."""
    input_tables = [
        pq.read_table(f"{data_dir}/drop_files.parquet")
        for data_dir in (sample_dir, odd_dir)
    ]
    contents = {
        row["file_path"]: row["content"]
        for table in input_tables
        for row in table.to_pylist()
    } | make_dirty_files()
    delivery_times = [datetime(2025, 1, 1, tzinfo=UTC)] * len(contents)
    data_dir = tmp_path_factory.mktemp("delivered")
    table = pa.table(
        {
            "file_path": list(contents),
            "delivered_at": delivery_times,
            "content": list(contents.values()),
        }
    )
    pq.write_table(table, data_dir / "drop_files.parquet")
    return str(data_dir), [
        by_hand.read_file(path, content) for path, content in contents.items()
    ]


def assert_rows(spark, data_dir: str, query, expected) -> None:
    df = validate_result_schema(query.__name__, query(spark, data_dir))
    actual = Counter(tuple(row.values()) for row in df.toArrow().to_pylist())
    expected = Counter(expected)
    assert expected
    assert (list(actual - expected)[:3], list(expected - actual)[:3]) == ([], [])


def filter_loadable_sales_files(files):
    return [file for file in files if file.status == "OK" and file.source is SALES]


def to_utc(timestamp):
    return timestamp and timestamp.replace(tzinfo=UTC)


def test_stream_ingests_each_file_exactly_once(spark, delivered):
    data_dir, files = delivered
    expected = [
        (
            *(file.path, file.tenant_id, file.status, len(file.records)),
            sum(by_hand.parse_int(record["quantity"]) for record in file.records),
            to_utc(max(filter(None, file.event_times()), default=None)),
        )
        for file in files
        if file.source is SALES
    ]
    assert_rows(spark, data_dir, stream_sales_files, expected)


def open_tables_with_file_feeds(data_dir: str, sources, get_batch_date):
    """Open the directory's tables in DuckDB, replacing each source's feed with file records in delivery order."""
    connection = open_tables(data_dir)
    ordered_files_sql = "SELECT delivered_at::DATE, file_path, content FROM drop_files ORDER BY delivered_at, file_path"
    files = [
        (delivery_date, by_hand.read_file(*file))
        for delivery_date, *file in connection.execute(ordered_files_sql).fetchall()
    ]
    for source in sources:
        rows = []
        for file_index, (delivery_date, file) in enumerate(
            entry for entry in files if entry[1].source is source
        ):
            lineage = {
                "tenant_id": file.tenant_id,
                "batch_date": get_batch_date(file_index, delivery_date),
                "source_file": file.path,
            }
            for row_number, record in enumerate(file.records, 1):
                date_override = (
                    {source.event_date: str(file.event_times()[row_number - 1])}
                    if source.event_date
                    else {}
                )
                rows.append(
                    {
                        **record,
                        **date_override,
                        **lineage,
                        "row_id": 1000 * file_index + row_number,
                    }
                )
        connection.execute(f"DROP VIEW {source.feed_table}")
        connection.register(source.feed_table, feed_table(source, rows))
    return connection


@pytest.fixture
def drop(spark, tmp_path):
    """Return a function that writes a file to an on-disk drop folder and returns the folder's deliveries."""

    def deliver_file(path: str, content: bytes, delivery_date: date | None = None):
        target = tmp_path / "drop folder" / path
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(content)
        if delivery_date:
            mtime = datetime(
                delivery_date.year,
                delivery_date.month,
                delivery_date.day,
                12,
                tzinfo=UTC,
            ).timestamp()
            os.utime(target, (mtime, mtime))
        return read_drop_folder(spark, str(tmp_path / "drop folder"))

    return deliver_file


def make_max_width_workbook(num_records: int) -> bytes:
    """Build a workbook where every row, including the header, has a cell in Excel's last column (XFD)."""
    rows = [
        [*HEADER, "PTTT"],
        *[["H", "1/1/2025", "P", "S", 1, 1, "far"]] * num_records,
    ]
    source_zip = zipfile.ZipFile(
        io.BytesIO(build_workbook({"Sales": rows}, inline=True))
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as output_zip:
        for part in source_zip.namelist():
            output_zip.writestr(part, source_zip.read(part).replace(b'r="G', b'r="XFD'))
    return buffer.getvalue()
