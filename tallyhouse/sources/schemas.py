"""Explicit schemas for all input tables. Schema inference is never used."""

_USERS_SCHEMA = """
    id BIGINT, first_name STRING, last_name STRING, email STRING, age BIGINT, gender STRING,
    state STRING, street_address STRING, postal_code STRING, city STRING, country STRING,
    latitude DOUBLE, longitude DOUBLE, traffic_source STRING, created_at TIMESTAMP
"""

_PRODUCTS_SCHEMA = """
    id BIGINT, name STRING, category STRING, brand STRING, department STRING, sku STRING,
    cost DOUBLE, retail_price DOUBLE, distribution_center_id BIGINT
"""

RAW_SCHEMAS = {
    "shop_users": _USERS_SCHEMA,
    "user_extracts": f"{_USERS_SCHEMA}, extracted_at TIMESTAMP",
    "products": _PRODUCTS_SCHEMA,
    "product_extracts": f"{_PRODUCTS_SCHEMA}, extracted_at TIMESTAMP",
    "shop_orders": """
        order_id BIGINT, user_id BIGINT, status STRING, gender STRING, num_of_item BIGINT,
        created_at TIMESTAMP, shipped_at TIMESTAMP, delivered_at TIMESTAMP, returned_at TIMESTAMP,
        arrived_at TIMESTAMP
    """,
    "order_items": """
        id BIGINT, order_id BIGINT, user_id BIGINT, product_id BIGINT, inventory_item_id BIGINT,
        status STRING, sale_price DOUBLE, created_at TIMESTAMP, shipped_at TIMESTAMP,
        delivered_at TIMESTAMP, returned_at TIMESTAMP, arrived_at TIMESTAMP
    """,
    "inventory_items": """
        id BIGINT, product_id BIGINT, product_category STRING, product_name STRING,
        product_brand STRING, product_retail_price DOUBLE, product_department STRING,
        product_sku STRING, product_distribution_center_id BIGINT, cost DOUBLE,
        created_at TIMESTAMP, sold_at TIMESTAMP, arrived_at TIMESTAMP
    """,
    "web_events": """
        id BIGINT, user_id BIGINT, sequence_number BIGINT, session_id STRING, event_type STRING,
        ip_address STRING, city STRING, state STRING, postal_code STRING, browser STRING,
        traffic_source STRING, uri STRING, created_at TIMESTAMP, arrived_at TIMESTAMP
    """,
    "distribution_centers": "id BIGINT, name STRING, latitude DOUBLE, longitude DOUBLE",
    "channel_map": "raw_traffic_source STRING, normalized_channel STRING, is_paid BOOLEAN",
    "build_runs": """
        log_id BIGINT, logged_at TIMESTAMP, project_id STRING, target_name STRING,
        run_started_at STRING, run_completed_at STRING, exit_code STRING, ci_run_id STRING,
        commit_sha STRING, git_ref STRING, run_results STRING
    """,
    "warehouse_jobs": """
        job_id STRING, project_id STRING, state STRING,
        error_result STRUCT<reason: STRING, message: STRING>, total_bytes_processed BIGINT
    """,
}

LOOKUP_SCHEMAS = {
    "channel_map": RAW_SCHEMAS["channel_map"],
    "churn_thresholds": "segment STRING, churn_days BIGINT, ltv_target_usd BIGINT",
}
