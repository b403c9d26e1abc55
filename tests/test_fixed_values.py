"""Check labels, headers, defaults, sheet names and holidays against hard-coded values independent of the library."""

import pyarrow as pa
import pytest
from made_up import collect_sorted_rows

from tillhouse.functions import labels
from tillhouse.plans.calendar import calendar
from tillhouse.sources.specs import SOURCES

# Each canonical label and the normalized aliases that must map to it.
LABELS = {
    "SALES_PAYMENT": """Tiền mặt = (null), TIEN MAT, CASH; Chuyển khoản = CHUYEN KHOAN, TRANSFER, BANK, BANKING; Thẻ =
        THE, CARD, CREDIT CARD, DEBIT CARD, CARD PAYMENT; QR Code = QR, QRCODE, VIETQR, VNPAY QR, VNPAYQR, QR PAYMENT;
        COD = TRA SAU, CASH ON DELIVERY; ODD-ONE OUT = ODD-ONE OUT""",
    "SALES_CHANNEL": """InStore = (null), INSTORE, OFFLINE, TRADITIONAL, CUA HANG, SHOP; Online = ONLINE, E-COMMERCE,
        ECOMMERCE, WEBSITE, LAZADA, SHOPEE, TIKTOK; Telephone = TELEPHONE, CALL, HOTLINE; Social Media = SOCIAL,
        FACEBOOK, ZALO, MESSENGER; ODD-ONE OUT = ODD-ONE OUT""",
    "SALES_GROUP": """Bán sỉ = BAN SI, WHOLESALE, SI; Bán online = BAN ONLINE, ONLINE, ECOMMERCE; Bán lẻ = ODD-ONE
        OUT""",
    "STOCK_MOVEMENT": """Daily Count = (null), DAILY COUNT, COUNT, INVENTORY COUNT, KIEM KE, DAILY; Adjustment =
        ADJUSTMENT, ADJUST, ADJUSTED, DIEU CHINH; Transfer In = TRANSFER IN, TRANSFERIN, NHAP CHUYEN, RECEIVE; Transfer
        Out = TRANSFER OUT, TRANSFEROUT, XUAT CHUYEN, SEND; Purchase Receipt = PURCHASE, NHAP KHO, RECEIVING; Sales
        Deduction = SALE, SALES, BAN; ODD-ONE OUT = ODD-ONE OUT""",
    "PURCHASE_PAYMENT": """Tiền mặt = (null), TIEN MAT, CASH; Chuyển khoản = CHUYEN KHOAN, TRANSFER, BANK, BANKING; Thẻ
        = THE, CARD, CREDIT CARD, DEBIT CARD; COD = TRA SAU; ODD-ONE OUT = ODD-ONE OUT""",
    "QUALITY_STATUS": """Passed = PASSED, OK, DAT, GOOD, QUALIFIED; Failed = FAILED, LOI, KHONG DAT, NOT OK, REJECTED;
        Pending = (null), PENDING, CHO, DANG CHO, INSPECTING; Conditional = CONDITIONAL, CO DIEU KIEN, CONDITIONALLY
        PASSED; ODD-ONE OUT = ODD-ONE OUT""",
    "PAYMENT_STATUS": """Paid = PAID, DA THANH TOAN, DA TT, COMPLETED, COMPLETE; Pending = (null), PENDING, CHO, CHUA
        TT, UNPAID; Partial = PARTIAL, MOT PHAN, PARTIALLY PAID; Overdue = OVERDUE, QUA HAN, LATE; Cancelled =
        CANCELLED, CANCELED, DA HUY; Refunded = REFUNDED, REFUND, DA HOAN; ODD-ONE OUT = ODD-ONE OUT""",
    "PRODUCT_CATEGORY": """Khác = (null); Thực phẩm = THUC PHAM, FOOD, TP; Đồ uống = DO UONG, DRINK, BEVERAGE; Sữa =
        SUA, MILK, DAIRY; Mỹ phẩm = MY PHAM, COSMETIC, BEAUTY; Điện máy = DIEN MAY, ELECTRONIC, APPLIANCE; Thời trang =
        THOI TRANG, FASHION; Gia dụng = GIA DUNG, HOUSEWARE; Sách = SACH, BOOK; Thể thao = THE THAO, SPORT; Nội thất =
        MEBELL, FURNITURE; Ô tô = OTO, CAR; Xe máy = XE MAY, MOTORCYCLE; Dược phẩm = THUOC, PHARMACY, PHARMA; Văn phòng
        phẩm = VAN PHONG PHAM, STATIONERY; Mẹ và Bé = ME VA BE, BABY, MOTHER CHILD; Odd-One Out = ODD-ONE OUT""",
    "CUSTOMER_CITY": """Hà Nội = HA NOI, HANOI, HN; Hồ Chí Minh = HO CHI MINH, HOCHIMINH, TP HCM, TPHCM, HCM; Đà Nẵng =
        DA NANG, DANANG, DN; Cần Thơ = CAN THO, CANTHO; Hải Phòng = HAIPHONG, HP; Bà Rịa - Vũng Tàu = BRVT, VUNGT AU;
        Bình Dương = BINH DUONG; Đồng Nai = DONG NAI; Odd-One Out = ODD-ONE OUT""",
    "STORE_CITY": """Hà Nội = HA NOI, HANOI, HN; Hồ Chí Minh = HO CHI MINH, HOCHIMINH, TP HCM, TPHCM, HCM; Đà Nẵng = DA
        NANG, DANANG, DN; Cần Thơ = CAN THO, CANTHO; Odd-One Out = ODD-ONE OUT""",
    "GENDER": """Nam = NAM, M, MALE, 0, TRUE; Nữ = NU, NỮ, FEMALE, F, 1, FALSE; (null) = ODD-ONE OUT""",
    "CUSTOMER_TYPE": """Khách sỉ = KHACH SI, WHOLESALE, SI, BUSINESS; Khách VIP = KHACH VIP, VIP, PREMIUM; Khách online
        = KHACH ONLINE, ONLINE; Khách doanh nghiệp = CORPORATE; Khách lẻ = ODD-ONE OUT""",
    "POSITION": """Quản lý = QUAN LY, QL, MANAGER; Giám đốc = GM, DIRECTOR; Bán hàng = BAN HANG, BH, SALE, SALES,
        SALESMAN; Thu ngân = THU NGAN, TN, CASHIER; Kế toán = KE TOAN, KT, ACCOUNTANT; Kho = KHO, WAREHOUSE, INVENTORY;
        Giao hàng = GIAO HANG, DELIVERY, SHIPPER; Bảo vệ = BAO VE, SECURITY; Vệ sinh = VE SINH, CLEANER; Nhân sự = HR,
        NHAN SU, HUMAN RESOURCES; IT = IT; Lễ tân = RECEPTIONIST, RECEPTION, LE TAN; Odd-One Out = ODD-ONE OUT""",
    "DEPARTMENT": """Bán hàng = BAN HANG, SALES, BH; Kế toán = KE TOAN, ACCOUNTING, KT; Kho = KHO, WAREHOUSE; Nhân sự =
        NHAN SU, HR, HUMAN RESOURCES; IT = IT; Hành chính = ADMIN, HANH CHINH, ADMINISTRATION; Logistics = LOGISTICS,
        LOGISTIC; Chăm sóc khách hàng = CHAM SOC KHACH HANG, CSKH, CUSTOMER SERVICE; Lễ tân = LE TAN, RECEPTION; Bảo vệ
        = BAO VE, SECURITY; Odd-One Out = ODD-ONE OUT""",
    "SHIFT": """Sáng = (null), SANG, MORNING, DAY; Chiều = CHIEU, AFTERNOON; Đêm = DEM, NIGHT; Hành chính = FULL TIME,
        CA HANH CHINH, REGULAR; Luân phiên = ROTATING, LUAN PHIEN; Odd-One Out = ODD-ONE OUT""",
}

# Each source's columns in order: name (with an asterisk if required), canonical header and optional default.
COLUMNS = {
    "sales": """invoice_number* MaHoaDon, line_number SoDong, sale_date* NgayBan, product_code* MaSP, store_code* MaCH,
        customer_code MaKH, employee_code MaNV, quantity* SoLuong, unit_price* DonGiaBan, discount ChietKhau,
        payment_method PhuongThucTT Tiền mặt, channel KenhBan InStore, sales_group NhomBanHang Bán lẻ,
        return_flag IsHoanTra, return_reason LyDoHoanTra""",
    "inventory": """store_code* MaCH, product_code* MaSP, snapshot_date* NgayChot, opening_qty* TonDauNgay,
        received_qty* NhapTrongNgay, sold_qty* BanTrongNgay, returned_qty TraLaiNhap 0, adjusted_qty DieuChinh 0,
        unit_cost* DonGiaVon, reorder_level MucTonToiThieu 0, movement_type LoaiChuyen Daily Count""",
    "purchase": """order_number* SoPhieuNhap, line_number* SoDong, order_date* NgayNhap, store_code* MaCH,
        supplier_code* MaNCC, product_code* MaSP, quantity* SoLuong, unit_cost* DonGiaNhap, discount ChietKhau 0,
        tax ThueGTGT 0, grn_number SoGRN, grn_date NgayGRN, received_qty SoLuongThucNhan, received_date NgayNhanHang,
        quality_status TinhTrangChatLuong Passed, payment_status TinhTrangThanhToan Pending,
        payment_method PhuongThucTT Tiền mặt, due_date HanThanhToan, notes GhiChu""",
    "product": """product_code* MaSP, product_name* TenSP, brand ThuongHieu, category* DanhMuc, subcategory PhanLoai,
        cost_price GiaVon, list_price GiaNiemYet, sku SKU, barcode Barcode""",
    "supplier": """supplier_code* MaNCC, supplier_name* TenNCC, contact_name NguoiLienHe, contact_title ChucVu,
        phone DienThoai, email Email, address DiaChi, city ThanhPho, country QuocGia, tax_code MaSoThue,
        payment_terms DieuKhoanTT""",
    "customer": """customer_code* MaKH, full_name* HoTen, gender GioiTinh, birth_date NgaySinh, phone DienThoai,
        email Email, address DiaChi, city ThanhPho, customer_type LoaiKH Khách lẻ, member_tier HangTV Bronze,
        points DiemTichLuy 0, member_since NgayDangKy""",
    "employee": """employee_code* MaNV, full_name* HoTen, gender GioiTinh, birth_date NgaySinh, phone DienThoai,
        email Email, job_title ChucVu, department PhongBan, shift CaLamViec Sáng, hire_date NgayVaoLam,
        leave_date NgayNghiViec""",
    "store": """store_code* MaCH, store_name* TenCH, store_type LoaiCH Cửa hàng truyền thống, address DiaChi,
        ward Phuong, district Quan, city* ThanhPho, region Vung, phone DienThoai, email Email, manager_name NguoiQuanLy,
        open_date NgayKhaiTruong, close_date NgayDongCua""",
}

SHEETS = {
    "sales": "DanhSachHoaDon Sheet1 Sales DoanhThu",
    "inventory": "QuanLyKho Sheet1 Inventory TonKho",
    "purchase": "PhieuNhapKho Purchase NhapKho Sheet1",
    "customer": "DanhSachKhachHang KhachHang Customer Sheet1",
    "employee": "DanhSachNhanVien NhanVien Employee Sheet1",
    "store": "DanhSachCuaHang CuaHang Store Shop Sheet1",
}


def split_values(text: str, separator: str) -> list[str | None]:
    return [
        None if part == "(null)" else part
        for part in " ".join(text.split()).split(separator)
    ]


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, value in vars(labels).items()
        if isinstance(value, labels.LabelMapping)
    ],
)
def test_maps_aliases_to_canonical_labels(spark, name):
    entries = (split_values(entry, " = ") for entry in split_values(LABELS[name], "; "))
    expected = {
        alias: label
        for label, aliases in entries
        for alias in split_values(aliases or "(null)", ", ")
    }
    input_df = spark.createDataFrame(pa.table({"cell": list(expected)}))
    assert (
        dict(input_df.select("cell", getattr(labels, name).label("cell")).collect())
        == expected
    )


@pytest.mark.parametrize("source", SOURCES, ids=lambda source: source.name)
def test_source_declares_expected_columns_and_sheets(source):
    for field, entry in zip(
        source.fields, split_values(COLUMNS[source.name], ", "), strict=True
    ):
        name, header, *default = entry.split(" ")
        assert (field.name, field.required, field.default) == (
            name.rstrip("*"),
            "*" in name,
            " ".join(default) or None,
        )
        assert [
            f for f in source.fields if header.upper() in map(str.upper, f.headers)
        ] == [field]
    assert " ".join(source.sheets) == SHEETS.get(source.name, "")


def test_calendar_flags_fixed_and_lunar_holidays(spark):
    holidays = dict(
        collect_sorted_rows(
            calendar(spark).filter("is_holiday"), "date_key", "holiday_name"
        )
    )
    fixed_holidays = {101: "Tết Dương lịch", 430: "Ngày Giải phóng miền Nam"}
    fixed_holidays |= {501: "Ngày Quốc tế Lao động", 902: "Ngày Quốc khánh"}
    lunar_new_year_dates = """20150214 20150215 20150216 20160208 20170128 20180216 20190205 20200125 20210212 20220201 20230122
        20240210 20250129 20260217 20270206 20280126 20290213 20300203""".split()
    expected = {
        10_000 * year + day: name
        for year in range(2015, 2031)
        for day, name in fixed_holidays.items()
    }
    assert holidays == expected | {
        int(day): f"Tết Nguyên đán {day[:4]}" for day in lunar_new_year_dates
    }
