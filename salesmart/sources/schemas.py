"""Declared schemas of the sales order source tables.

Each source table has a fixed column list with Spark types, the columns the
source declares NOT NULL, and its primary key. Reads match columns by name and
cast to the declared type, so a file that stores an ID as ``int`` still lands as
``bigint``. Nothing is inferred or evolved.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
RATE = T.DecimalType(10, 4)
WEIGHT = T.DecimalType(8, 2)
ID = T.LongType()
TS = T.TimestampNTZType()


@dataclass(frozen=True)
class SourceTable:
    """One source table: ordered columns, NOT NULL columns and the primary key."""

    name: str
    columns: tuple[tuple[str, T.DataType, bool], ...]
    key: tuple[str, ...]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [n for n, _, _ in self.columns]

    @property
    def required(self) -> list[str]:
        return [n for n, _, nullable in self.columns if not nullable]


def _cols(*spec: tuple) -> tuple[tuple[str, T.DataType, bool], ...]:
    # spec items are (name, type) for NOT NULL columns and (name, type, True) for nullable ones
    return tuple((s[0], s[1], len(s) > 2 and s[2]) for s in spec)


ORDER_HEADER = SourceTable(
    "order_header",
    _cols(
        ("sales_order_id", ID), ("revision_number", T.ShortType()), ("order_date", TS), ("due_date", TS),
        ("ship_date", TS, True), ("status", T.ShortType()), ("online_order_flag", T.BooleanType()),
        ("sales_order_number", T.StringType()), ("purchase_order_number", T.StringType(), True),
        ("account_number", T.StringType(), True), ("customer_id", ID), ("sales_person_id", ID, True),
        ("territory_id", ID, True), ("bill_to_address_id", ID), ("ship_to_address_id", ID),
        ("ship_method_id", ID), ("credit_card_id", ID, True), ("credit_card_approval_code", T.StringType(), True),
        ("currency_rate_id", ID, True), ("sub_total", MONEY), ("tax_amt", MONEY), ("freight", MONEY),
        ("total_due", MONEY), ("comment", T.StringType(), True), ("rowguid", T.StringType()), ("modified_date", TS),
    ),
    ("sales_order_id",),
)

ORDER_DETAIL = SourceTable(
    "order_detail",
    _cols(
        ("sales_order_id", ID), ("sales_order_detail_id", ID), ("carrier_tracking_number", T.StringType(), True),
        ("order_qty", T.ShortType()), ("product_id", ID), ("special_offer_id", ID), ("unit_price", MONEY),
        ("unit_price_discount", MONEY), ("line_total", MONEY), ("rowguid", T.StringType()), ("modified_date", TS),
    ),
    ("sales_order_detail_id",),
)

CUSTOMER_SNAPSHOT = SourceTable(
    "customer_snapshot",
    _cols(
        ("snapshot_date", T.DateType()), ("customer_id", ID), ("person_id", ID, True), ("store_id", ID, True),
        ("territory_id", ID, True), ("account_number", T.StringType()), ("rowguid", T.StringType()),
        ("modified_date", TS),
    ),
    ("snapshot_date", "customer_id"),
)

PERSON_SNAPSHOT = SourceTable(
    "person_snapshot",
    _cols(
        ("business_entity_id", ID), ("snapshot_date", T.DateType()), ("person_type", T.StringType()),
        ("name_style", T.BooleanType()), ("title", T.StringType(), True), ("first_name", T.StringType()),
        ("middle_name", T.StringType(), True), ("last_name", T.StringType()), ("suffix", T.StringType(), True),
        ("email_promotion", T.IntegerType()), ("additional_contact_info", T.StringType(), True),
        ("demographics", T.StringType(), True), ("rowguid", T.StringType()), ("modified_date", TS),
    ),
    ("business_entity_id", "snapshot_date"),
)

ADDRESS = SourceTable(
    "address",
    _cols(
        ("address_id", ID), ("address_line1", T.StringType()), ("address_line2", T.StringType(), True),
        ("city", T.StringType()), ("state_province_id", ID), ("postal_code", T.StringType()),
        ("spatial_location", T.BinaryType(), True), ("rowguid", T.StringType()), ("modified_date", TS),
    ),
    ("address_id",),
)

PRODUCT = SourceTable(
    "product",
    _cols(
        ("product_id", ID), ("name", T.StringType()), ("product_number", T.StringType()),
        ("make_flag", T.BooleanType()), ("finished_goods_flag", T.BooleanType()), ("color", T.StringType(), True),
        ("safety_stock_level", T.ShortType()), ("reorder_point", T.ShortType()), ("standard_cost", MONEY),
        ("list_price", MONEY), ("size", T.StringType(), True), ("size_unit_measure_code", T.StringType(), True),
        ("weight_unit_measure_code", T.StringType(), True), ("weight", WEIGHT, True),
        ("days_to_manufacture", T.IntegerType()), ("product_line", T.StringType(), True),
        ("class", T.StringType(), True), ("style", T.StringType(), True), ("product_subcategory_id", ID, True),
        ("product_model_id", ID, True), ("sell_start_date", TS), ("sell_end_date", TS, True),
        ("discontinued_date", TS, True), ("rowguid", T.StringType()), ("modified_date", TS),
    ),
    ("product_id",),
)

PRODUCT_SUBCATEGORY = SourceTable(
    "product_subcategory",
    _cols(
        ("product_subcategory_id", ID), ("product_category_id", ID), ("name", T.StringType()),
        ("rowguid", T.StringType()), ("modified_date", TS),
    ),
    ("product_subcategory_id",),
)

PRODUCT_CATEGORY = SourceTable(
    "product_category",
    _cols(("product_category_id", ID), ("name", T.StringType()), ("rowguid", T.StringType()), ("modified_date", TS)),
    ("product_category_id",),
)

SALES_TERRITORY = SourceTable(
    "sales_territory",
    _cols(
        ("territory_id", ID), ("name", T.StringType()), ("country_region_code", T.StringType()),
        ("group", T.StringType()), ("sales_ytd", MONEY), ("sales_last_year", MONEY), ("cost_ytd", MONEY),
        ("cost_last_year", MONEY), ("rowguid", T.StringType()), ("modified_date", TS),
    ),
    ("territory_id",),
)

COUNTRY_REGION = SourceTable(
    "country_region",
    _cols(("country_region_code", T.StringType()), ("name", T.StringType()), ("modified_date", TS)),
    ("country_region_code",),
)

SALES_REP = SourceTable(
    "sales_rep",
    _cols(
        ("business_entity_id", ID), ("territory_id", ID, True), ("sales_quota", MONEY, True), ("bonus", MONEY),
        ("commission_pct", RATE), ("sales_ytd", MONEY), ("sales_last_year", MONEY), ("rowguid", T.StringType()),
        ("modified_date", TS),
    ),
    ("business_entity_id",),
)

EMPLOYEE = SourceTable(
    "employee",
    _cols(
        ("business_entity_id", ID), ("national_id_number", T.StringType()), ("login_id", T.StringType()),
        ("job_title", T.StringType()), ("birth_date", T.DateType()), ("marital_status", T.StringType()),
        ("gender", T.StringType()), ("hire_date", T.DateType()), ("salaried_flag", T.BooleanType()),
        ("vacation_hours", T.ShortType()), ("sick_leave_hours", T.ShortType()), ("current_flag", T.BooleanType()),
        ("rowguid", T.StringType()), ("modified_date", TS),
    ),
    ("business_entity_id",),
)

# Landing order of the nightly load.
SOURCE_TABLES: tuple[SourceTable, ...] = (
    ORDER_HEADER, ORDER_DETAIL, CUSTOMER_SNAPSHOT, PERSON_SNAPSHOT, ADDRESS, PRODUCT, PRODUCT_SUBCATEGORY,
    PRODUCT_CATEGORY, SALES_TERRITORY, COUNTRY_REGION, SALES_REP, EMPLOYEE,
)

BY_NAME: dict[str, SourceTable] = {t.name: t for t in SOURCE_TABLES}
