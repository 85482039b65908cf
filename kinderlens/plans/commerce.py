"""Commerce extracts of the print shop: order items, orders, refunds and workspaces.

The shop exports its tables with display names as column names (spaces,
dots, brackets, Korean). Each extract selects the needed columns under code
names and states every money amount net of VAT (``functions.money``).
Order items are kept only in the accepted statuses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinderlens.config import DEFAULTS, ReportSettings
from kinderlens.functions.money import net_of_vat

# Output columns of each extract, in order: (export column, output name, net of VAT).
ORDER_ITEM_COLUMNS = (
    ("Item ID", "item_id", False),
    ("Order ID", "order_id", False),
    ("User ID", "user_id", False),
    ("Product SKU", "product_sku", False),
    ("Product Name", "product_name", False),
    ("Vendor ID", "vendor_id", False),
    ("Price Sale", "price_sale", True),
    ("Product Option", "product_option", False),
    ("Sum Price Sale", "sum_price_sale", True),
    ("Product Quantity", "product_quantity", False),
    ("Product Sale Price", "product_sale_price", True),
    ("Product Discount Price (coupon)", "product_discount_price", True),
    ("Product Refund Quantity", "product_refund_quantity", False),
    ("Product Refund Payment Price", "product_refund_payment_price", True),
    ("Product Settle Price", "revenue", True),
    ("Product Status", "product_status", False),
    ("배송 상태", "배송 상태", False),
    ("Invoice Date", "Invoice Date", False),
    ("Shipping Name", "Shipping Name", False),
    ("Invoice Number", "Invoice Number", False),
    ("Pages", "pages", False),
    ("User ID.1", "username", False),
    ("xxSpace ID", "ws_id", False),
)

ORDER_COLUMNS = (
    ("Order ID", "order_id", False),
    ("Order Number", "order_number", False),
    ("Order Date", "order_date", False),
    ("Order Status", "order_status", False),
    ("User Username", "user_username", False),
    ("User ID", "user_id", False),
    ("Order Quantity", "order_quantity", False),
    ("Order Payment Price", "order_payment_price", True),
    ("Order Discount Price", "order_discount_price", True),
    ("Order Shipping Cost", "order_shipping_cost", True),
    ("Order Payment Amount", "order_payment_amount", True),
    ("Order Refund Payment Price", "order_refund_payment_price", True),
    ("Order Settle Amount", "order_settle_amount", True),
    ("Payment Method", "payment_method", False),
    ("Payment Date", "payment_date", False),
)

REFUND_COLUMNS = (
    ("Refund ID", "refund_id", False),
    ("Refund Date", "refund_date", False),
    ("Item ID", "item_id", False),
    ("Refund Quantity", "refund_quantity", False),
    ("Refund Shipping Cost", "refund_shipping_cost", True),
    ("Refund Payment Price", "refund_payment_price", True),
    ("Status", "Status", False),
)

WORKSPACE_COLUMNS = (
    ("Workspace ID", "workspace_id", False),
    ("User ID", "username", False),
    ("User PK", "user_id", False),
    ("선택한 유아", "child_info", False),
    ("책장 기간", "책장 기간", False),
    ("생성일", "created_time", False),
    ("수정일", "recently_modified_time", False),
    ("Cart 등록 여부", "is_in_cart", False),
    ("알림장 개수(가정에서)", "알림장 개수(가정에서)", False),
    ("알림장 개수(원에서)", "알림장 개수(원에서)", False),
    ("적은 본문 알림장 개수", "적은 본문 알림장 개수", False),
    ("사진 없는 알림장 개수", "사진 없는 알림장 개수", False),
    ("알림장 댓글 개수", "알림장 댓글 개수", False),
    ("앨범 개수", "앨범 개수", False),
    ("비율차 사진 개수", "비율차 사진 개수", False),
    ("Device - Model", "device_model", False),
    ("Device - Version", "device_version", False),
    ("Device - OS", "device_os", False),
    ("Device - Device ID", "device_id", False),
)

WORKSPACE_STEP_COLUMNS = (
    ("Workspace ID", "ws_id", False),
    ("Status", "ws_status", False),
    ("[R-071-1] 알림장 제외", "filter1_1", False),
    ("[R-071-1] 앨범 제외", "filter1_2", False),
    ("[R-071-2] 가정에서 보낸 알림장 제외", "filter2", False),
    ("[R-071-3] 첨부파일 없는 알림장을 제외", "filter3", False),
    ("[R-071-4] 적은 본문 알림장 제외", "filter4", False),
    ("[R-071-5] 댓글 제외", "filter5", False),
    ("[R-071-6]사진 비율 1:2.5 비율 사진 제외?", "filter6", False),
    ("[R-07x] Task 진행율", "task_progress", False),
)


def _quoted(name: str):
    return F.col("`" + name.replace("`", "``") + "`")


def project(raw: DataFrame, columns, settings: ReportSettings = DEFAULTS) -> DataFrame:
    """Select ``columns`` from an export under their output names, money net of VAT."""
    out = []
    for source, name, money in columns:
        col = _quoted(source)
        out.append((net_of_vat(col, settings.vat_divisor) if money else col).alias(name))
    return raw.select(*out)


def extract_order_items(raw_items: DataFrame, settings: ReportSettings = DEFAULTS) -> DataFrame:
    """Order items in an accepted status (exact match), renamed, six prices net of VAT; the settle
    price becomes ``revenue``."""
    accepted = raw_items.where(_quoted("Product Status").isin(*settings.item_statuses))
    return project(accepted, ORDER_ITEM_COLUMNS, settings)


def extract_orders(raw_orders: DataFrame, settings: ReportSettings = DEFAULTS) -> DataFrame:
    """Every order, renamed, six money columns net of VAT."""
    return project(raw_orders, ORDER_COLUMNS, settings)


def extract_refunds(raw_refunds: DataFrame, settings: ReportSettings = DEFAULTS) -> DataFrame:
    """Every refund, renamed, the two refund amounts net of VAT."""
    return project(raw_refunds, REFUND_COLUMNS, settings)


def extract_workspaces(raw_workspaces: DataFrame) -> DataFrame:
    """Workspace owner, content counts, cart flag and device, renamed."""
    return project(raw_workspaces, WORKSPACE_COLUMNS)


def extract_workspace_steps(raw_steps: DataFrame) -> DataFrame:
    """Workspace status, seven filter settings and task progress, renamed."""
    return project(raw_steps, WORKSPACE_STEP_COLUMNS)
