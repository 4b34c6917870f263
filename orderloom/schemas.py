"""Explicit DDL schemas for the stored tables. Schemas are never inferred from the data."""

ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "customer_email",
    "order_ts",
    "status",
    "channel",
    "sku",
    "product_name",
    "category",
    "qty",
    "unit_price",
    "currency",
    "country",
    "fx_reference_date",
)
CLEAN_COLUMNS = (*ORDER_COLUMNS, "line_total")
RATE_KEY = ("rate_date", "currency")
RATE_COLUMNS = (*RATE_KEY, "rate_to_eur")
LINE_KEY = ("order_id", "sku")
FETCH_KEY = ("source_id", "fetched_at")

# Orders are ingested as strings so that malformed values cannot fail a load. Columns are cast during cleaning.
RAW_ORDERS = ", ".join(f"{column} string" for column in ORDER_COLUMNS)

CLEAN_ORDERS = (
    "order_id string, customer_id string, customer_email string, order_ts timestamp_ntz, status string, "
    "channel string, sku string, product_name string, category string, qty int, unit_price decimal(18,4), "
    "currency string, country string, fx_reference_date date, line_total decimal(20,4)"
)

TABLES = {
    "orders_raw": RAW_ORDERS,
    "orders_clean": CLEAN_ORDERS,
    "order_feed": f"feed_id bigint, batch_id bigint, received_at timestamp, {RAW_ORDERS}",
    "order_pages": "source_id bigint, fetched_at timestamp, page_no int, page_size int, http_status int, body string",
    "fx_rates": "rate_date date, currency string, rate_to_eur decimal(12,6)",
    "rate_payloads": "payload_id bigint, fetched_at timestamp, http_status int, body string",
    "refresh_runs": "id bigint, run_at timestamp, status string, detail string",
    "run_row_counts": "run_id bigint, table_name string, row_count bigint",
}
