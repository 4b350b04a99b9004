"""The retail sales warehouse: raw order lines -> five dimensions + one fact.

This module and the query modules are the only places that know sales column
names.
"""

from __future__ import annotations

from pyspark.sql import types as T

from starloom.model import CleaningRules, DimensionSpec, StarModel

_STR = T.StringType()
_BIG = T.LongType()
_INT = T.IntegerType()
_MONEY = T.DecimalType(12, 2)

# The 36 raw columns of an exported order line, in export order, with types.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("order_id", _STR),
        T.StructField("order_date", T.DateType()),
        T.StructField("status", _STR),
        T.StructField("item_id", _BIG),
        T.StructField("sku", _STR),
        T.StructField("qty_ordered", _INT),
        T.StructField("price", _MONEY),
        T.StructField("value", _MONEY),
        T.StructField("discount_amount", _MONEY),
        T.StructField("total", _MONEY),
        T.StructField("category", _STR),
        T.StructField("payment_method", _STR),
        T.StructField("bi_st", _STR),
        T.StructField("cust_id", _BIG),
        T.StructField("year", _INT),
        T.StructField("month", _STR),
        T.StructField("ref_num", _BIG),
        T.StructField("name_prefix", _STR),
        T.StructField("first_name", _STR),
        T.StructField("middle_initial", _STR),
        T.StructField("last_name", _STR),
        T.StructField("gender", _STR),
        T.StructField("age", _INT),
        T.StructField("full_name", _STR),
        T.StructField("e_mail", _STR),
        T.StructField("customer_since", _STR),
        T.StructField("ssn", _STR),
        T.StructField("phone_no", _STR),
        T.StructField("place_name", _STR),
        T.StructField("county", _STR),
        T.StructField("city", _STR),
        T.StructField("state", _STR),
        T.StructField("zip", _STR),
        T.StructField("region", _STR),
        T.StructField("user_name", _STR),
        T.StructField("discount_percent", T.DecimalType(5, 2)),
    ]
)

# Personal or unused raw columns that the load removes.
DROPPED = (
    "phone_no",
    "ssn",
    "name_prefix",
    "full_name",
    "middle_initial",
    "e_mail",
    "bi_st",
    "first_name",
    "last_name",
    "customer_since",
    "payment_method",
)

CLEANING = CleaningRules(
    quantity="qty_ordered",
    quantity_offset=1,  # the export writes one more than the true quantity
    drop=DROPPED,
    rename_overrides=(("sku", "Item_Name"),),
)

DIM_ORDERS = DimensionSpec(
    name="dim_orders",
    attributes=("Order_Id", "Ref_Num", "Order_Date", "Status", "Year", "Month"),
    key="Purchase_Id",
    leading="Order_Date",
    business_id="Order_Id",
)
DIM_ITEMS = DimensionSpec(
    name="dim_items",
    attributes=("Item_Id", "Item_Name", "Category"),
    key="Product_Id",
    leading="Item_Id",
    business_id="Item_Id",
)
DIM_CUSTOMERS = DimensionSpec(
    name="dim_customers",
    attributes=("Cust_Id", "User_Name", "Gender"),
    key="User_Id",
    leading="Cust_Id",
    business_id="Cust_Id",
)
DIM_ADDRESS = DimensionSpec(
    name="dim_address",
    attributes=("State", "County", "City", "Place_Name", "Zip"),
    key="Add_Id",
    leading="State",
)
DIM_REGION = DimensionSpec(
    name="dim_region",
    attributes=("Region",),
    key="Region_Id",
    leading="Region",
)

SALES = StarModel(
    raw_schema=RAW_SCHEMA,
    cleaning=CLEANING,
    line_key="Sales_ID",
    line_order="Order_Date",
    dimensions=(DIM_ORDERS, DIM_ITEMS, DIM_CUSTOMERS, DIM_ADDRESS, DIM_REGION),
    measures=(
        "Age",
        "Discount_Amount",
        "Price",
        "Qty_Ordered",
        "Total",
        "Value",
        "Discount_Percent",
    ),
    control_measures=("Total", "Discount_Amount", "Qty_Ordered"),
)
