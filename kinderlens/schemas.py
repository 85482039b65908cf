"""Declared schemas of the exported service and shop tables.

Tables are read with these schemas rather than inferred ones, so a column
exported with another type fails the load instead of silently changing a
report. Timestamps carry no time zone (``TIMESTAMP_NTZ``).
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_TS = T.TimestampNTZType()
_B = T.BooleanType()
_D = T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


COUNTRIES = _struct(("id", _L), ("alpha2", _S), ("name", _S))

CENTERS = _struct(
    ("id", _L), ("created", _TS), ("modified", _TS), ("name", _S), ("kind", _S),
    ("type_id", _L), ("type_name", _S), ("num_registration", _S), ("unique_key", _S),
    ("portal_center_id", _L), ("portal_code", _S), ("phone", _S), ("language", _S),
    ("homepage_domain", _S), ("main_admin_user_id", _L), ("hash", _S), ("status", _S),
    ("app_type", _S),
)

CENTER_ADDRESSES = _struct(("center_id", _L), ("country_id", _L), ("state", _S), ("city", _S))

ACCOUNTS = _struct(
    ("id", _L), ("username", _S), ("type", _S), ("phone", _S), ("date_joined", _TS),
    ("last_login", _TS), ("subscription_updated_at", _TS), ("country_id", _L),
    ("subscription", _B), ("third_party_consent", _B),
)

CENTER_ADMINS = _struct(("id", _L), ("user_id", _L), ("center_id", _L))
TEACHERS = _struct(("id", _L), ("user_id", _L))
PARENTS = _struct(("id", _L), ("user_id", _L))

EMPLOYMENTS = _struct(
    ("id", _L), ("teacher_id", _L), ("center_id", _L), ("class_in_charge_id", _L),
    ("date_approved", _TS), ("is_approved", _B), ("date_left", _TS),
)

CHILDREN = _struct(("id", _L), ("parent_id", _L), ("date_birth", _D), ("gender", _S))

ENROLLMENTS = _struct(
    ("id", _L), ("child_id", _L), ("center_id", _L), ("belong_to_class_id", _L),
    ("date_approved", _TS), ("is_approved", _B), ("date_left", _TS),
)

PUSH_DEVICES = _struct(
    ("id", _L), ("user_id", _L), ("app_version", _S), ("os", _S), ("push_type", _S),
    ("last_login", _TS), ("last_logout", _TS),
)

ACTIVITY_LOG = _struct(
    ("log_date", _D), ("event_time", _TS), ("center", _L), ("user_id", _L),
    ("menu", _S), ("action", _S), ("platform", _S),
)

SERVICE_SCHEMAS: dict[str, T.StructType] = {
    "countries": COUNTRIES,
    "centers": CENTERS,
    "center_addresses": CENTER_ADDRESSES,
    "accounts": ACCOUNTS,
    "center_admins": CENTER_ADMINS,
    "teachers": TEACHERS,
    "parents": PARENTS,
    "employments": EMPLOYMENTS,
    "children": CHILDREN,
    "enrollments": ENROLLMENTS,
    "push_devices": PUSH_DEVICES,
}

_I = T.IntegerType()
_M = T.DecimalType(18, 2)

ITEM = _struct(
    ("item_id", _L), ("order_id", _L), ("user_id", _L), ("product_sku", _S), ("product_name", _S),
    ("vendor_id", _L), ("price_sale", _M), ("product_option", _S), ("sum_price_sale", _M),
    ("product_quantity", _I), ("product_sale_price", _M), ("product_discount_price", _M),
    ("product_refund_quantity", _I), ("product_refund_payment_price", _M), ("product_settle_price", _M),
    ("product_status", _S), ("delivery_status", _S), ("invoice_date", _TS), ("shipping_name", _S),
    ("invoice_number", _S), ("pages", _I), ("username", _S), ("ws_id", _L),
)

ORDER_TABLE = _struct(
    ("order_id", _L), ("order_number", _S), ("order_date", _TS), ("order_status", _S), ("user_username", _S),
    ("user_id", _L), ("order_quantity", _I), ("order_payment_price", _M), ("order_discount_price", _M),
    ("order_shipping_cost", _M), ("order_payment_amount", _M), ("order_refund_payment_price", _M),
    ("order_settle_amount", _M), ("payment_method", _S), ("payment_date", _TS),
)

REFUND = _struct(
    ("refund_id", _L), ("refund_date", _TS), ("item_id", _L), ("refund_quantity", _I),
    ("refund_shipping_cost", _M), ("refund_payment_price", _M), ("status", _S),
)

WORKSPACE_INFO = _struct(
    ("workspace_id", _L), ("username", _S), ("user_id", _L), ("child_info", _S), ("shelf_period", _S),
    ("created_time", _TS), ("recently_modified_time", _TS), ("is_in_cart", _S), ("home_note_count", _I),
    ("center_note_count", _I), ("short_note_count", _I), ("no_photo_note_count", _I), ("note_comment_count", _I),
    ("album_count", _I), ("odd_ratio_photo_count", _I), ("device_model", _S), ("device_version", _S),
    ("device_os", _S), ("device_id", _S), ("step_status", _S), ("filter1_1", _S), ("filter1_2", _S),
    ("filter2", _S), ("filter3", _S), ("filter4", _S), ("filter5", _S), ("filter6", _S),
    ("task_progress", T.DoubleType()),
)

# The print shop's exports; the first column of each is its key.
SHOP_SCHEMAS: dict[str, T.StructType] = {
    "item": ITEM,
    "order_table": ORDER_TABLE,
    "refund": REFUND,
    "workspace_info": WORKSPACE_INFO,
}

ALL_SCHEMAS: dict[str, T.StructType] = {**SERVICE_SCHEMAS, "activity_log": ACTIVITY_LOG, **SHOP_SCHEMAS}
