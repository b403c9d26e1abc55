"""Specs for the eight sources: columns, header aliases and defaults for missing columns."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

# Placeholder tenant ID used in logs and row counts for the shared catalogs.
SHARED = "SHARED"

DEFAULT_STORE_TYPE = "Cửa hàng truyền thống"


@dataclass(frozen=True)
class Field:
    """A source column. ``default`` applies only when the entire column is missing from a file or feed."""

    name: str
    headers: tuple[str, ...]
    required: bool = False
    default: str | None = None


@dataclass(frozen=True)
class Source:
    """An input source spec. Shared sources apply to all tenants; sources with an ``event_date`` are transactional.

    Workbooks are read from the first matching name in ``sheets``, falling back to the workbook's first sheet.
    """

    name: str
    fields: tuple[Field, ...]
    shared: bool = False
    event_date: str | None = None
    other_dates: tuple[str, ...] = ()
    sheets: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def owner(self) -> list[str]:
        """The tenant key columns: ``tenant_id``, or none for a shared source."""
        return [] if self.shared else ["tenant_id"]

    @property
    def tenant(self) -> str:
        """SQL expression for the ``tenant_id`` that a row is counted under."""
        return f"'{SHARED}' AS tenant_id" if self.shared else "tenant_id"

    @property
    def batch(self) -> list[str]:
        """The columns that identify a batch."""
        return [*self.owner, "batch_date"]

    @property
    def feed_table(self) -> str:
        return f"{self.name}_feed"

    @property
    def staging_table(self) -> str:
        return f"stg_{self.name}"

    @property
    def feed_schema(self) -> str:
        """DDL schema of the raw feed: the row key, every source column as a string, then the lineage column."""
        tenant_columns = [f"{name} string" for name in self.owner]
        data_columns = [f"{name} string" for name in self.columns]
        return ", ".join(
            [
                "row_id bigint",
                *tenant_columns,
                "batch_date date",
                *data_columns,
                "source_file string",
            ]
        )

    def with_headers(self, **headers: Sequence[str]) -> "Source":
        """Return a copy with additional header aliases, keyed by column name."""
        if unknown := headers.keys() - set(self.columns):
            raise ValueError(f"{self.name} has no column {', '.join(sorted(unknown))}")
        fields = (
            replace(field, headers=(*field.headers, *headers.get(field.name, ())))
            for field in self.fields
        )
        return replace(self, fields=tuple(fields))

    def with_sheets(self, *names: str) -> "Source":
        """Return a copy with additional sheet names that take priority over the existing ones."""
        return replace(self, sheets=(*names, *self.sheets))


# Sheet names and header aliases for each source, as they appear in tenants' POS exports and spreadsheets.
SALES = Source(
    "sales",
    event_date="sale_date",
    sheets=("DanhSachHoaDon", "Sheet1", "Sales", "DoanhThu"),
    fields=(
        Field(
            "invoice_number",
            (
                "MaHoaDon",
                "Mã Hóa Đơn",
                "SoHoaDon",
                "So Hoa Don",
                "Invoice Number",
                "InvoiceNo",
                "Invoice",
            ),
            required=True,
        ),
        Field("line_number", ("SoDong", "Số Dòng", "Line")),
        Field(
            "sale_date",
            (
                "NgayBan",
                "Ngày Bán",
                "Ngày",
                "Date",
                "Sale Date",
                "SaleDate",
                "DateOfSale",
            ),
            required=True,
        ),
        Field(
            "product_code",
            ("MaSP", "Mã SP", "Product Code", "Product", "ProductCode", "San Pham"),
            required=True,
        ),
        Field(
            "store_code",
            ("MaCH", "Mã CH", "Store Code", "StoreCode", "CuaHang"),
            required=True,
        ),
        Field(
            "customer_code",
            ("MaKH", "Mã KH", "Customer Code", "KhachHang", "CustomerCode"),
        ),
        Field(
            "employee_code",
            ("MaNV", "Mã NV", "Employee Code", "NhanVien", "EmployeeCode"),
        ),
        Field("quantity", ("SoLuong", "Số Lượng", "Quantity", "Qty"), required=True),
        Field(
            "unit_price",
            ("DonGiaBan", "Đơn Giá", "Unit Price", "Price", "DonGia", "UnitPrice"),
            required=True,
        ),
        Field("discount", ("ChietKhau", "Chiết Khấu", "Discount")),
        Field(
            "payment_method",
            ("PhuongThucTT", "Phương Thức TT", "Payment Method", "Payment", "PTTT"),
            default="Tiền mặt",
        ),
        Field(
            "channel",
            ("KenhBan", "Kênh Bán", "Sales Channel", "Channel"),
            default="InStore",
        ),
        Field(
            "sales_group",
            ("NhomBanHang", "Nhóm Bán Hàng", "Sales Group"),
            default="Bán lẻ",
        ),
        Field(
            "return_flag", ("IsHoanTra", "Is Hoan Tra", "HoanTra", "IsReturn", "Return")
        ),
        Field("return_reason", ("LyDoHoanTra", "Lý Do Hoàn Trả", "Return Reason")),
    ),
)

INVENTORY = Source(
    "inventory",
    event_date="snapshot_date",
    sheets=("QuanLyKho", "Sheet1", "Inventory", "TonKho"),
    fields=(
        Field(
            "store_code",
            ("Store Code", "MaCH", "StoreCode", "Mã Cửa Hàng", "CuaHang"),
            required=True,
        ),
        Field(
            "product_code",
            ("MaSP", "Mã SP", "Product Code", "Product", "ProductCode"),
            required=True,
        ),
        Field(
            "snapshot_date",
            ("NgayChot", "Ngày Chốt", "Snapshot Date", "Date", "Ngay", "SnapshotDate"),
            required=True,
        ),
        Field(
            "opening_qty",
            ("TonDauNgay", "Tồn Đầu Ngày", "Opening Qty", "TonDau", "OpeningQty"),
            required=True,
        ),
        Field(
            "received_qty",
            (
                "NhapTrongNgay",
                "Nhập Trong Ngày",
                "Received Qty",
                "Nhap",
                "SoLuongNhap",
                "ReceivedQty",
            ),
            required=True,
        ),
        Field(
            "sold_qty",
            (
                "BanTrongNgay",
                "Bán Trong Ngày",
                "Sold Qty",
                "Ban",
                "SoLuongBan",
                "SoldQty",
            ),
            required=True,
        ),
        Field(
            "returned_qty",
            (
                "TraLaiNhap",
                "Trả Lại Nhập",
                "Return To Supplier",
                "TraLai",
                "ReturnToSupplier",
            ),
            default="0",
        ),
        Field(
            "adjusted_qty",
            ("DieuChinh", "Điều Chỉnh", "Adjustment", "SoLuongDieuChinh"),
            default="0",
        ),
        Field(
            "unit_cost",
            (
                "DonGiaVon",
                "Đơn Giá Vốn",
                "Unit Cost",
                "GiaVon",
                "CostPrice",
                "UnitCost",
            ),
            required=True,
        ),
        Field(
            "reorder_level",
            ("MucTonToiThieu", "Mức Tồn Tối Thiểu", "Reorder Level", "ReorderLevel"),
            default="0",
        ),
        Field(
            "movement_type",
            ("LoaiChuyen", "Loại Chuyển", "TransType", "TransactionType"),
            default="Daily Count",
        ),
    ),
)

PURCHASE = Source(
    "purchase",
    event_date="order_date",
    other_dates=("grn_date", "received_date", "due_date"),
    sheets=("PhieuNhapKho", "Purchase", "NhapKho", "Sheet1"),
    fields=(
        Field(
            "order_number",
            (
                "SoPhieuNhap",
                "Số Phiếu Nhập",
                "Purchase Order",
                "PONumber",
                "PhieuNhap",
                "SoPhieu",
                "PurchaseOrder",
            ),
            required=True,
        ),
        Field(
            "line_number",
            ("SoDong", "Số Dòng", "Line Number", "LineNumber"),
            required=True,
        ),
        Field(
            "order_date",
            ("NgayNhap", "Ngày Nhập", "Purchase Date", "Date", "PurchaseDate"),
            required=True,
        ),
        Field(
            "store_code",
            ("MaCH", "Mã CH", "Store Code", "StoreCode", "CuaHang"),
            required=True,
        ),
        Field(
            "supplier_code",
            ("MaNCC", "Mã NCC", "Supplier Code", "NCC", "SupplierCode", "NhaCungCap"),
            required=True,
        ),
        Field(
            "product_code",
            ("MaSP", "Mã SP", "Product Code", "Product", "ProductCode"),
            required=True,
        ),
        Field("quantity", ("SoLuong", "Số Lượng", "Quantity", "Qty"), required=True),
        Field(
            "unit_cost",
            ("DonGiaNhap", "Đơn Giá Nhập", "Unit Cost", "Cost", "GiaNhap", "UnitCost"),
            required=True,
        ),
        Field("discount", ("ChietKhau", "Chiết Khấu", "Discount"), default="0"),
        Field("tax", ("ThueGTGT", "Thuế GTGT", "VAT", "Tax"), default="0"),
        Field("grn_number", ("SoGRN", "Số GRN", "GRN Number", "GRN", "GRNNumber")),
        Field("grn_date", ("NgayGRN", "Ngày GRN", "GRN Date", "GRNDate")),
        Field(
            "received_qty",
            ("SoLuongThucNhan", "Số Lượng Thực Nhận", "Actual Received", "ReceivedQty"),
        ),
        Field(
            "received_date",
            ("NgayNhanHang", "Ngày Nhận Hàng", "Received Date", "ReceivedDate"),
        ),
        Field(
            "quality_status",
            (
                "TinhTrangChatLuong",
                "Tình Trạng Chất Lượng",
                "Quality Status",
                "ChatLuong",
                "QualityStatus",
            ),
            default="Passed",
        ),
        Field(
            "payment_status",
            (
                "TinhTrangThanhToan",
                "Tình Trạng Thanh Toán",
                "Payment Status",
                "TinhTrangTT",
                "PaymentStatus",
            ),
            default="Pending",
        ),
        Field(
            "payment_method",
            ("PhuongThucTT", "Phương Thức TT", "Payment Method", "Payment", "PTTT"),
            default="Tiền mặt",
        ),
        Field(
            "due_date",
            (
                "HanThanhToan",
                "Hạn Thanh Toán",
                "Payment Due Date",
                "DueDate",
                "PaymentDueDate",
            ),
        ),
        Field("notes", ("GhiChu", "Ghi Chú", "Notes", "Comment")),
    ),
)

PRODUCT = Source(
    "product",
    shared=True,
    fields=(
        Field(
            "product_code",
            ("MaSP", "Mã SP", "Product Code", "Product", "ProductCode", "MaSanPham"),
            required=True,
        ),
        Field(
            "product_name",
            (
                "TenSP",
                "Tên SP",
                "Product Name",
                "SanPham",
                "TenSanPham",
                "Name",
                "Name_Vi",
                "ProductName",
            ),
            required=True,
        ),
        Field(
            "brand",
            ("ThuongHieu", "Thương Hiệu", "Brand", "BrandName", "HangSX", "NhaSanXuat"),
        ),
        Field(
            "category",
            (
                "DanhMuc",
                "Danh Mục",
                "Category",
                "CategoryName",
                "NhomSanPham",
                "LoaiSanPham",
            ),
            required=True,
        ),
        Field(
            "subcategory",
            ("PhanLoai", "Phân Loại", "Sub Category", "PhanLoaiSanPham", "SubCategory"),
        ),
        Field(
            "cost_price",
            ("GiaVon", "Giá Vốn", "CostPrice", "UnitCost", "GiaCost", "DonGiaVon"),
        ),
        Field(
            "list_price",
            (
                "GiaNiemYet",
                "Giá Niêm Yết",
                "ListPrice",
                "UnitPrice",
                "GiaBan",
                "DonGiaBan",
            ),
        ),
        Field("sku", ("SKU", "Product SKU", "SKUCode", "ProductSKU")),
        Field("barcode", ("Bar Code", "EAN", "EAN13", "BarCode")),
    ),
)

SUPPLIER = Source(
    "supplier",
    shared=True,
    fields=(
        Field(
            "supplier_code",
            ("MaNCC", "Mã NCC", "Supplier Code", "NCC", "SupplierCode", "Code"),
            required=True,
        ),
        Field(
            "supplier_name",
            (
                "TenNCC",
                "Tên NCC",
                "Supplier Name",
                "NhaCungCap",
                "Name",
                "SupplierName",
            ),
            required=True,
        ),
        Field(
            "contact_name",
            (
                "NguoiLienHe",
                "Người Liên Hệ",
                "Nguoi Lien He",
                "Contact Person",
                "Contact",
                "LienHe",
                "ContactPerson",
            ),
        ),
        Field(
            "contact_title",
            ("ChucVu", "Chức Vụ", "Contact Title", "Title", "ContactTitle"),
        ),
        Field(
            "phone",
            ("DienThoai", "Điện Thoại", "Phone", "PhoneNumber", "Mobile", "SDT"),
        ),
        Field("email", ("Email", "Email Address", "EmailAddress")),
        Field("address", ("DiaChi", "Địa Chỉ", "Address")),
        Field("city", ("ThanhPho", "Thành Phố", "City", "Province")),
        Field("country", ("QuocGia", "Quốc Gia", "Country")),
        Field(
            "tax_code", ("MaSoThue", "Mã Số Thuế", "Tax ID", "TaxCode", "MST", "TaxID")
        ),
        Field(
            "payment_terms",
            (
                "DieuKhoanTT",
                "Điều Khoản TT",
                "Payment Terms",
                "DieuKhoan",
                "Terms",
                "PaymentTerms",
            ),
        ),
    ),
)

CUSTOMER = Source(
    "customer",
    other_dates=("birth_date", "member_since"),
    sheets=("DanhSachKhachHang", "KhachHang", "Customer", "Sheet1"),
    fields=(
        Field(
            "customer_code",
            (
                "MaKH",
                "Mã KH",
                "Customer Code",
                "Customer",
                "MaKhachHang",
                "CustomerCode",
            ),
            required=True,
        ),
        Field(
            "full_name",
            (
                "HoTen",
                "Họ Tên",
                "Full Name",
                "Name",
                "FullName",
                "TenKhachHang",
                "KhachHang",
            ),
            required=True,
        ),
        Field("gender", ("GioiTinh", "Giới Tính", "Gender", "Sex")),
        Field(
            "birth_date", ("NgaySinh", "Ngày Sinh", "DateOfBirth", "BirthDate", "DOB")
        ),
        Field(
            "phone",
            ("DienThoai", "Điện Thoại", "Phone", "PhoneNumber", "Mobile", "SDT"),
        ),
        Field("email", ("Email", "Email Address", "EmailAddress")),
        Field("address", ("DiaChi", "Địa Chỉ", "Address")),
        Field("city", ("ThanhPho", "Thành Phố", "City", "Province")),
        Field(
            "customer_type",
            ("LoaiKH", "Loại KH", "Customer Type", "Type", "CustomerType"),
            default="Khách lẻ",
        ),
        Field(
            "member_tier",
            ("HangTV", "Hạng TV", "Loyalty Tier", "Rank", "Hang", "LoyaltyTier"),
            default="Bronze",
        ),
        Field(
            "points",
            (
                "DiemTichLuy",
                "Điểm Tích Lũy",
                "Loyalty Points",
                "Points",
                "Diem",
                "LoyaltyPoints",
            ),
            default="0",
        ),
        Field(
            "member_since",
            (
                "NgayDangKy",
                "Ngày Đăng Ký",
                "Member Since",
                "RegistrationDate",
                "JoinDate",
                "MemberSince",
            ),
        ),
    ),
)

EMPLOYEE = Source(
    "employee",
    other_dates=("birth_date", "hire_date", "leave_date"),
    sheets=("DanhSachNhanVien", "NhanVien", "Employee", "Sheet1"),
    fields=(
        Field(
            "employee_code",
            (
                "MaNV",
                "Mã NV",
                "Employee Code",
                "Employee",
                "MaNhanVien",
                "NhanVien",
                "EmployeeCode",
            ),
            required=True,
        ),
        Field(
            "full_name",
            ("HoTen", "Họ Tên", "Full Name", "Name", "FullName", "TenNhanVien"),
            required=True,
        ),
        Field("gender", ("GioiTinh", "Giới Tính", "Gender", "Sex")),
        Field(
            "birth_date", ("NgaySinh", "Ngày Sinh", "DateOfBirth", "BirthDate", "DOB")
        ),
        Field(
            "phone",
            ("DienThoai", "Điện Thoại", "Phone", "PhoneNumber", "Mobile", "SDT"),
        ),
        Field("email", ("Email", "Email Address", "EmailAddress")),
        Field("job_title", ("ChucVu", "Chức Vụ", "Position", "JobTitle")),
        Field("department", ("PhongBan", "Phòng Ban", "Department", "Dept")),
        Field(
            "shift",
            ("CaLamViec", "Ca Làm Việc", "Shift", "WorkShift", "Ca"),
            default="Sáng",
        ),
        Field(
            "hire_date",
            (
                "NgayVaoLam",
                "Ngày Vào Làm",
                "Hire Date",
                "StartDate",
                "JoinDate",
                "HireDate",
            ),
        ),
        Field(
            "leave_date",
            (
                "NgayNghiViec",
                "Ngày Nghỉ Việc",
                "Termination Date",
                "EndDate",
                "ResignDate",
                "TerminationDate",
            ),
        ),
    ),
)

STORE = Source(
    "store",
    other_dates=("open_date", "close_date"),
    sheets=("DanhSachCuaHang", "CuaHang", "Store", "Shop", "Sheet1"),
    fields=(
        Field(
            "store_code",
            ("MaCH", "Mã CH", "Store Code", "StoreCode", "ShopCode"),
            required=True,
        ),
        Field(
            "store_name",
            (
                "TenCH",
                "Tên CH",
                "Store Name",
                "CuaHang",
                "Name",
                "TenCuaHang",
                "StoreName",
            ),
            required=True,
        ),
        Field(
            "store_type",
            ("LoaiCH", "Loại CH", "Store Type", "Type", "LoaiCuaHang", "StoreType"),
            default=DEFAULT_STORE_TYPE,
        ),
        Field("address", ("DiaChi", "Địa Chỉ", "Address", "AddressLine")),
        Field("ward", ("Phuong", "Phường", "Ward")),
        Field("district", ("Quan", "Quận", "District")),
        Field(
            "city",
            ("ThanhPho", "Thành Phố", "City", "Province", "TinhThanh"),
            required=True,
        ),
        Field("region", ("Vung", "Vùng", "Region", "Zone")),
        Field(
            "phone",
            ("DienThoai", "Điện Thoại", "Phone", "PhoneNumber", "Mobile", "SDT"),
        ),
        Field("email", ("Email", "Email Address", "EmailAddress")),
        Field(
            "manager_name",
            (
                "NguoiQuanLy",
                "Người Quản Lý",
                "Store Manager",
                "Manager",
                "QuanLy",
                "StoreManager",
            ),
        ),
        Field(
            "open_date",
            (
                "NgayKhaiTruong",
                "Ngày Khai Trương",
                "Open Date",
                "KhaiTruong",
                "OpeningDate",
                "OpenDate",
            ),
        ),
        Field(
            "close_date",
            (
                "NgayDongCua",
                "Ngày Đóng Cửa",
                "Close Date",
                "DongCua",
                "EndDate",
                "CloseDate",
            ),
        ),
    ),
)

TRANSACTION_SOURCES = (SALES, INVENTORY, PURCHASE)
MASTER_DATA_SOURCES = (PRODUCT, SUPPLIER, CUSTOMER, EMPLOYEE, STORE)
SOURCES = (*TRANSACTION_SOURCES, *MASTER_DATA_SOURCES)
