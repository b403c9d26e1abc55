"""Canonical labels for the Vietnamese and English spelling variants that tenants use.

Each mapping lists a label followed by its cleaned spellings. The empty string represents a
missing value.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.cells import Cell, translate
from tillhouse.functions.text import title_case


def _identity(cleaned: Cell) -> Cell:
    return cleaned


def _constant(label: str | None) -> Callable[[Cell], Column]:
    return lambda _: F.lit(label)


@dataclass(frozen=True)
class LabelMapping:
    """Canonical labels and their spellings, with a fallback for unmapped values."""

    spellings: Mapping[str, Sequence[str]]
    otherwise: Callable[[Cell], Cell] = _identity

    def label(self, cleaned: Cell) -> Column:
        """Return the canonical label for a value already normalized by ``clean_text``."""
        labels = {
            spelling: label
            for label, spellings in self.spellings.items()
            for spelling in spellings
        }
        return F.coalesce(
            translate(F.coalesce(cleaned, F.lit("")), labels), self.otherwise(cleaned)
        )


SALES_PAYMENT = LabelMapping(
    {
        "Tiền mặt": ["", "TIEN MAT", "CASH"],
        "Chuyển khoản": ["CHUYEN KHOAN", "TRANSFER", "BANK", "BANKING"],
        "Thẻ": ["THE", "CARD", "CREDIT CARD", "DEBIT CARD", "CARD PAYMENT"],
        "QR Code": ["QR", "QRCODE", "VIETQR", "VNPAY QR", "VNPAYQR", "QR PAYMENT"],
        "COD": ["TRA SAU", "CASH ON DELIVERY"],
    }
)

SALES_CHANNEL = LabelMapping(
    {
        "InStore": ["", "INSTORE", "OFFLINE", "TRADITIONAL", "CUA HANG", "SHOP"],
        "Online": [
            "ONLINE",
            "E-COMMERCE",
            "ECOMMERCE",
            "WEBSITE",
            "LAZADA",
            "SHOPEE",
            "TIKTOK",
        ],
        "Telephone": ["TELEPHONE", "CALL", "HOTLINE"],
        "Social Media": ["SOCIAL", "FACEBOOK", "ZALO", "MESSENGER"],
    }
)

SALES_GROUP = LabelMapping(
    {
        "Bán sỉ": ["BAN SI", "WHOLESALE", "SI"],
        "Bán online": ["BAN ONLINE", "ONLINE", "ECOMMERCE"],
    },
    otherwise=_constant("Bán lẻ"),
)

STOCK_MOVEMENT = LabelMapping(
    {
        "Daily Count": [
            "",
            "DAILY COUNT",
            "COUNT",
            "INVENTORY COUNT",
            "KIEM KE",
            "DAILY",
        ],
        "Adjustment": ["ADJUSTMENT", "ADJUST", "ADJUSTED", "DIEU CHINH"],
        "Transfer In": ["TRANSFER IN", "TRANSFERIN", "NHAP CHUYEN", "RECEIVE"],
        "Transfer Out": ["TRANSFER OUT", "TRANSFEROUT", "XUAT CHUYEN", "SEND"],
        "Purchase Receipt": ["PURCHASE", "NHAP KHO", "RECEIVING"],
        "Sales Deduction": ["SALE", "SALES", "BAN"],
    }
)

PURCHASE_PAYMENT = LabelMapping(
    {
        "Tiền mặt": ["", "TIEN MAT", "CASH"],
        "Chuyển khoản": ["CHUYEN KHOAN", "TRANSFER", "BANK", "BANKING"],
        "Thẻ": ["THE", "CARD", "CREDIT CARD", "DEBIT CARD"],
        "COD": ["TRA SAU"],
    }
)

QUALITY_STATUS = LabelMapping(
    {
        "Passed": ["PASSED", "OK", "DAT", "GOOD", "QUALIFIED"],
        "Failed": ["FAILED", "LOI", "KHONG DAT", "NOT OK", "REJECTED"],
        "Pending": ["", "PENDING", "CHO", "DANG CHO", "INSPECTING"],
        "Conditional": ["CONDITIONAL", "CO DIEU KIEN", "CONDITIONALLY PASSED"],
    }
)

PAYMENT_STATUS = LabelMapping(
    {
        "Paid": ["PAID", "DA THANH TOAN", "DA TT", "COMPLETED", "COMPLETE"],
        "Pending": ["", "PENDING", "CHO", "CHUA TT", "UNPAID"],
        "Partial": ["PARTIAL", "MOT PHAN", "PARTIALLY PAID"],
        "Overdue": ["OVERDUE", "QUA HAN", "LATE"],
        "Cancelled": ["CANCELLED", "CANCELED", "DA HUY"],
        "Refunded": ["REFUNDED", "REFUND", "DA HOAN"],
    }
)

PRODUCT_CATEGORY = LabelMapping(
    {
        "Khác": [""],
        "Thực phẩm": ["THUC PHAM", "FOOD", "TP"],
        "Đồ uống": ["DO UONG", "DRINK", "BEVERAGE"],
        "Sữa": ["SUA", "MILK", "DAIRY"],
        "Mỹ phẩm": ["MY PHAM", "COSMETIC", "BEAUTY"],
        "Điện máy": ["DIEN MAY", "ELECTRONIC", "APPLIANCE"],
        "Thời trang": ["THOI TRANG", "FASHION"],
        "Gia dụng": ["GIA DUNG", "HOUSEWARE"],
        "Sách": ["SACH", "BOOK"],
        "Thể thao": ["THE THAO", "SPORT"],
        "Nội thất": ["MEBELL", "FURNITURE"],
        "Ô tô": ["OTO", "CAR"],
        "Xe máy": ["XE MAY", "MOTORCYCLE"],
        "Dược phẩm": ["THUOC", "PHARMACY", "PHARMA"],
        "Văn phòng phẩm": ["VAN PHONG PHAM", "STATIONERY"],
        "Mẹ và Bé": ["ME VA BE", "BABY", "MOTHER CHILD"],
    },
    otherwise=title_case,
)

CUSTOMER_CITY = LabelMapping(
    {
        "Hà Nội": ["HA NOI", "HANOI", "HN"],
        "Hồ Chí Minh": ["HO CHI MINH", "HOCHIMINH", "TP HCM", "TPHCM", "HCM"],
        "Đà Nẵng": ["DA NANG", "DANANG", "DN"],
        "Cần Thơ": ["CAN THO", "CANTHO"],
        "Hải Phòng": ["HAIPHONG", "HP"],
        "Bà Rịa - Vũng Tàu": ["BRVT", "VUNGT AU"],
        "Bình Dương": ["BINH DUONG"],
        "Đồng Nai": ["DONG NAI"],
    },
    otherwise=title_case,
)

STORE_CITY = LabelMapping(
    {
        city: CUSTOMER_CITY.spellings[city]
        for city in ("Hà Nội", "Hồ Chí Minh", "Đà Nẵng", "Cần Thơ")
    },
    otherwise=title_case,
)

GENDER = LabelMapping(
    {
        "Nam": ["NAM", "M", "MALE", "0", "TRUE"],
        "Nữ": ["NU", "NỮ", "FEMALE", "F", "1", "FALSE"],
    },
    otherwise=_constant(None),
)

CUSTOMER_TYPE = LabelMapping(
    {
        "Khách sỉ": ["KHACH SI", "WHOLESALE", "SI", "BUSINESS"],
        "Khách VIP": ["KHACH VIP", "VIP", "PREMIUM"],
        "Khách online": ["KHACH ONLINE", "ONLINE"],
        "Khách doanh nghiệp": ["CORPORATE"],
    },
    otherwise=_constant("Khách lẻ"),
)

POSITION = LabelMapping(
    {
        "Quản lý": ["QUAN LY", "QL", "MANAGER"],
        "Giám đốc": ["GM", "DIRECTOR"],
        "Bán hàng": ["BAN HANG", "BH", "SALE", "SALES", "SALESMAN"],
        "Thu ngân": ["THU NGAN", "TN", "CASHIER"],
        "Kế toán": ["KE TOAN", "KT", "ACCOUNTANT"],
        "Kho": ["KHO", "WAREHOUSE", "INVENTORY"],
        "Giao hàng": ["GIAO HANG", "DELIVERY", "SHIPPER"],
        "Bảo vệ": ["BAO VE", "SECURITY"],
        "Vệ sinh": ["VE SINH", "CLEANER"],
        "Nhân sự": ["HR", "NHAN SU", "HUMAN RESOURCES"],
        "IT": ["IT"],
        "Lễ tân": ["RECEPTIONIST", "RECEPTION", "LE TAN"],
    },
    otherwise=title_case,
)

DEPARTMENT = LabelMapping(
    {
        "Bán hàng": ["BAN HANG", "SALES", "BH"],
        "Kế toán": ["KE TOAN", "ACCOUNTING", "KT"],
        "Kho": ["KHO", "WAREHOUSE"],
        "Nhân sự": ["NHAN SU", "HR", "HUMAN RESOURCES"],
        "IT": ["IT"],
        "Hành chính": ["ADMIN", "HANH CHINH", "ADMINISTRATION"],
        "Logistics": ["LOGISTICS", "LOGISTIC"],
        "Chăm sóc khách hàng": ["CHAM SOC KHACH HANG", "CSKH", "CUSTOMER SERVICE"],
        "Lễ tân": ["LE TAN", "RECEPTION"],
        "Bảo vệ": ["BAO VE", "SECURITY"],
    },
    otherwise=title_case,
)

SHIFT = LabelMapping(
    {
        "Sáng": ["", "SANG", "MORNING", "DAY"],
        "Chiều": ["CHIEU", "AFTERNOON"],
        "Đêm": ["DEM", "NIGHT"],
        "Hành chính": ["FULL TIME", "CA HANH CHINH", "REGULAR"],
        "Luân phiên": ["ROTATING", "LUAN PHIEN"],
    },
    otherwise=title_case,
)
