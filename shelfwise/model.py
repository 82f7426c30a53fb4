"""Schemas, names and fixed vocabularies of the catalog-validation domain."""

from __future__ import annotations

from pyspark.sql import types as T

# Key columns of an attribute cell: one profiled column of one dataset.
COL = ("retailer_id", "dataset_id", "column_name")
# A column split by comma shape.
SHAPE = COL + ("type_guess",)

# Catalog columns that are bookkeeping, not attributes; the report never
# unpivots them.
REPORT_EXCLUDED_COLUMNS = ("retailer_id", "dataset_id", "update_time", "custom")

# Columns that joins with the configuration tables add to catalog rows.
JOINED_COLUMNS = ("cutoff_time", "retailer_name")

# The 30 standard attributes the attribute audit profiles, in the audit's order.
AUDIT_ATTRIBUTES = (
    "product_type", "adult", "age_group", "availability", "brand", "color",
    "condition", "energy_efficiency_class", "expiration_date", "gender",
    "is_bundle", "loyalty_points", "material", "mobile_link", "mpn",
    "multipack", "pattern", "promotion_id", "sale_price",
    "sale_price_effective_date_begin", "sale_price_effective_date_end",
    "shipping", "shipping_height", "shipping_label", "shipping_length",
    "shipping_width", "shipping_weight", "size", "size_type", "tax",
)

# Comma shapes, in the order the classifier tests them.
HAS_COMMA_SPACE_AND = "has-comma-space-and"
HAS_COMMA_SPACE = "has-comma-space"
HAS_COMMA = "has-comma"
NO_COMMA = "no-comma"
COMMA_SHAPES = (HAS_COMMA_SPACE_AND, HAS_COMMA_SPACE, HAS_COMMA)

# Report record kinds, severities, readiness states and fixed messages.
RUN_SUMMARY = "RUN_SUMMARY"
DATASET_SUMMARY = "DATASET_SUMMARY"
FIELD = "FIELD"
HIGH, MEDIUM, NONE = "HIGH", "MEDIUM", "NONE"
NOT_READY, READY_WITH_FIXES, READY = "NOT_READY", "READY_WITH_FIXES", "READY"
NOT_ASSESSED = "Not assessed"
MULTI_STRING, STRING, UNKNOWN = "MULTI_STRING", "STRING", "UNKNOWN"
PRODUCT_TYPE_UPPER = "PRODUCT_TYPE"
REASON_ESCAPING = "product_type appears under-escaped for CSV parsing"
REASON_MISUSE = "field contains comma-separated values but schema type is not MULTI_STRING"
REASON_NONE = "no issue detected"

# Declared (read) schemas of the six input tables.
CATALOG_SCHEMA = T.StructType([
    T.StructField("retailer_id", T.LongType()),
    T.StructField("dataset_id", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("item_group_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("link", T.StringType()),
    T.StructField("image_link", T.StringType()),
    T.StructField("additional_image_link", T.StringType()),
    T.StructField("mobile_link", T.StringType()),
    T.StructField("product_type", T.StringType()),
    T.StructField("price", T.DecimalType(12, 2)),
    T.StructField("sale_price", T.DecimalType(12, 2)),
    T.StructField("sale_price_effective_date_begin", T.TimestampNTZType()),
    T.StructField("sale_price_effective_date_end", T.TimestampNTZType()),
    T.StructField("availability", T.StringType()),
    T.StructField("availability_date", T.TimestampNTZType()),
    T.StructField("expiration_date", T.TimestampNTZType()),
    T.StructField("brand", T.StringType()),
    T.StructField("mpn", T.StringType()),
    T.StructField("color", T.StringType()),
    T.StructField("size", T.StringType()),
    T.StructField("size_type", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age_group", T.StringType()),
    T.StructField("material", T.StringType()),
    T.StructField("pattern", T.StringType()),
    T.StructField("condition", T.StringType()),
    T.StructField("adult", T.BooleanType()),
    T.StructField("is_bundle", T.BooleanType()),
    T.StructField("multipack", T.LongType()),
    T.StructField("energy_efficiency_class", T.StringType()),
    T.StructField("loyalty_points", T.StringType()),
    T.StructField("promotion_id", T.StringType()),
    T.StructField("shipping", T.StringType()),
    T.StructField("shipping_label", T.StringType()),
    T.StructField("shipping_weight", T.StringType()),
    T.StructField("shipping_length", T.StringType()),
    T.StructField("shipping_width", T.StringType()),
    T.StructField("shipping_height", T.StringType()),
    T.StructField("tax", T.StringType()),
    T.StructField("update_time", T.TimestampNTZType()),
    T.StructField("custom", T.StringType()),
])

ACCOUNTS_SCHEMA = T.StructType([
    T.StructField("retailer_id", T.LongType()),
    T.StructField("retailer_name", T.StringType()),
    T.StructField("archived", T.BooleanType()),
])

EXPIRATIONS_SCHEMA = T.StructType([
    T.StructField("dataset_id", T.LongType()),
    T.StructField("cutoff_time", T.TimestampNTZType()),
])

DATASET_INFO_SCHEMA = T.StructType([
    T.StructField("dataset_id", T.LongType()),
    T.StructField("archive_time", T.TimestampNTZType()),
])

DECLARED_COLUMNS_SCHEMA = T.StructType([
    T.StructField("retailer_id", T.LongType()),
    T.StructField("dataset_id", T.LongType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("data_type", T.StringType()),
])

NAMED_COLUMNS_SCHEMA = T.StructType([
    T.StructField("retailer_id", T.LongType()),
    T.StructField("dataset_id", T.LongType()),
    T.StructField("dataset_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("column_type", T.StringType()),
    T.StructField("retailer_shortname", T.StringType()),
])

# The 22-column validation report, in output order.
REPORT_SCHEMA = T.StructType([
    T.StructField("record_type", T.StringType()),
    T.StructField("retailer_id", T.LongType()),
    T.StructField("retailer_name", T.StringType()),
    T.StructField("dataset_id", T.LongType()),
    T.StructField("dataset_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("column_type", T.StringType()),
    T.StructField("type_guess", T.StringType()),
    T.StructField("k", T.LongType()),
    T.StructField("total_rows_with_value", T.LongType()),
    T.StructField("approx_distinct_values", T.LongType()),
    T.StructField("sample_product_id", T.StringType()),
    T.StructField("sample_value", T.StringType()),
    T.StructField("longest_value_1", T.StringType()),
    T.StructField("longest_value_2", T.StringType()),
    T.StructField("longest_value_3", T.StringType()),
    T.StructField("sample_quote_count", T.LongType()),
    T.StructField("issue_flag_product_type_escaping", T.LongType()),
    T.StructField("issue_flag_multistring_misuse", T.LongType()),
    T.StructField("recommended_type", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("issue_reason", T.StringType()),
])
REPORT_COLUMNS = tuple(f.name for f in REPORT_SCHEMA.fields)
