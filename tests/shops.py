"""Builders for small shop test datasets. All names, emails and build logs are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.sources.schemas import RAW_SCHEMAS

ShopData = dict[str, list[dict]]


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string without an offset as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def append_raw_file(source_dir: Path | str, table_name: str, rows: list[dict]) -> None:
    """Append a Parquet file to a raw table, filling missing columns with nulls."""
    path = Path(source_dir, f"{table_name}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(path.iterdir()))}.parquet"
    pq.write_table(
        pa.Table.from_pylist(rows, _get_arrow_schema(table_name)), path / file_name
    )


def write_shop(source_dir: Path, shop: ShopData) -> str:
    """Write all raw tables. Tables missing from ``shop`` are written empty."""
    for table_name in RAW_SCHEMAS:
        append_raw_file(source_dir, table_name, shop.get(table_name, []))
    return str(source_dir)


def user(user_id: int, **fields: object) -> dict:
    """Return a user row with a default signup date of 2024-01-01."""
    email = f"user{user_id}@example.com"
    return {
        "id": user_id,
        "email": email,
        "created_at": parse_utc("2024-01-01"),
        **fields,
    }


def add_order(
    shop: ShopData,
    user_id: int,
    order_time: str,
    *prices: float,
    status: str = "complete",
    **fields: object,
) -> None:
    """Add an order with one item per price; ``fields`` apply to both the order and its items."""
    orders = shop.setdefault("shop_orders", [])
    items = shop.setdefault("order_items", [])
    timestamps = {
        "created_at": parse_utc(order_time),
        "arrived_at": parse_utc(order_time),
    }
    order = {
        "order_id": len(orders) + 1,
        "user_id": user_id,
        "status": status,
        **timestamps,
        **fields,
    }
    orders.append(order)
    for product_id, price in enumerate(prices, start=1):
        items.append(
            {
                "id": len(items) + 1,
                "product_id": product_id,
                "sale_price": price,
                **order,
            }
        )


def event(
    event_id: int, session_id: str | None, event_time: str, **fields: object
) -> dict:
    """Return a web event row with no ingestion delay by default."""
    timestamps = {
        "created_at": parse_utc(event_time),
        "arrived_at": parse_utc(event_time),
    }
    ids = {"id": event_id, "session_id": session_id, "sequence_number": event_id}
    return {**ids, "event_type": "home", **timestamps, **fields}


def make_clean_shop() -> ShopData:
    """Build a clean dataset with four users.

    User 1 orders monthly, 2 skips a month, 3 has only a cancelled order and 4 has no orders.
    """
    shop = {
        "shop_users": [
            user(user_id, traffic_source="Banner") for user_id in (1, 2, 3, 4)
        ],
        "products": [
            {
                "id": 1,
                "name": "Cap",
                "category": "Hats",
                "department": "Men",
                "cost": 10.0,
            },
            {
                "id": 2,
                "name": "Boot",
                "category": "Shoes",
                "department": "Men",
                "cost": 20.0,
            },
        ],
        "web_events": [
            event(1, "a", "2024-01-10T08:00", user_id=1, event_type="product"),
            event(2, "a", "2024-01-10T08:05", user_id=1, event_type="purchase"),
        ],
        "distribution_centers": [{"id": 1, "name": "North"}],
        "channel_map": [
            {
                "raw_traffic_source": "Banner",
                "normalized_channel": "ads",
                "is_paid": True,
            }
        ],
    }
    add_order(shop, 1, "2024-01-10", 100)
    add_order(shop, 1, "2024-02-10", 100)
    add_order(shop, 1, "2024-03-20", 150)
    add_order(shop, 2, "2024-01-31", 80)
    add_order(shop, 2, "2024-03-05", 50)
    add_order(shop, 3, "2024-02-14", 40, status="cancelled")
    return shop


def generate_dirty_shop(seed: int) -> ShopData:
    """Generate random raw tables where only keys and required columns are guaranteed valid."""
    generator = _DirtyDataGenerator(seed)
    users = [generator.user(i) for i in range(-1, 40)]
    products = [generator.product(i) for i in range(28)]
    events = [generator.event(i) for i in range(700)]
    items_by_key = {
        (row["id"], row["arrived_at"]): row for row in map(generator.line, range(500))
    }
    channel_mappings = [
        ("Banner", "ads", True),
        ("BANNER", "free ads", False),
        ("Vidéo", "ads", True),
    ]
    return {
        "shop_users": users,
        "user_extracts": generator.extracts(users, generator.user),
        "products": products,
        "product_extracts": generator.extracts(products, generator.product),
        "shop_orders": [generator.order(i) for i in range(260)],
        "order_items": generator.with_copies(list(items_by_key.values())),
        "inventory_items": [generator.unit(i) for i in range(150)],
        "web_events": generator.with_copies(events),
        "distribution_centers": [
            {"id": i, "name": n} for i, n in enumerate([" Nörd ", None, "b"])
        ],
        "channel_map": [
            {
                "raw_traffic_source": source,
                "normalized_channel": channel,
                "is_paid": is_paid,
            }
            for source, channel, is_paid in [
                *channel_mappings,
                ("", 'a "b",\r\n c ', True),
            ]
        ],
        "build_runs": [generator.build(i) for i in range(30)],
        "warehouse_jobs": [
            generator.job(project, i) for project in "pq" for i in ("", "j1", "j2")
        ],
    }


class _DirtyDataGenerator:
    """Generates rows from small value sets so ties, duplicates and edge cases are common."""

    DAYS = (
        "2024-01-31 2024-02-01 2024-03-10 2024-06-15 2024-11-03 2024-12-31 2025-01-01 2025-04-01 "
        "2025-04-02 2025-05-01 2025-06-26 2025-06-27 2025-06-28 2025-06-29 2025-06-30 2025-07-05"
    ).split()
    STATUSES = ("complete",) * 5 + ("returned", "cancelled", "shipped", "lost")

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def pick(self, *values: object) -> object:
        return self.random.choice(values)

    def maybe(self, *values: object) -> object:
        return None if self.random.random() < 0.12 else self.pick(*values)

    def text(self, *words: str) -> str | None:
        word = self.pick(*words)
        padded = f"\N{NO-BREAK SPACE}\t{word.title()}\N{IDEOGRAPHIC SPACE}\r\n"
        return self.maybe(
            *[word] * 6, word.upper(), padded, f"{word} ", self.pick("", " ")
        )

    def moment(self) -> datetime:
        seconds = self.pick(0, 0, 1.5, 3599, 34_000, 86_399.999999)
        return parse_utc(self.pick(*self.DAYS)) + timedelta(seconds=seconds)

    def times(self, *extra_columns: str) -> dict:
        created_at = self.moment()
        delay = timedelta(days=self.pick(0, 0, 0, 0, 1, 3, 4, 30, -9))
        timestamps = [
            created_at + timedelta(hours=h) for h in (-1.5, -0.5, 0.9, 2, 30, 100)
        ]
        return {"created_at": created_at, "arrived_at": created_at + delay} | {
            column: self.maybe(*timestamps, None, None) for column in extra_columns
        }

    def price(self) -> float | None:
        return self.maybe(
            0.1, 0.2, 0.3, 0.0, -20.0, 50.0, 50.0, 75.0, 149.99, 1 / 3, 100.0, 250.0
        )

    def source(self) -> str | None:
        return self.text("banner", "vidéo", "direct")

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = rows + self.random.choices(rows, k=len(rows) // 8)
        return self.random.sample(rows_with_duplicates, len(rows_with_duplicates))

    def extracts(self, current_rows: list[dict], make_row) -> list[dict]:
        extract_rows = []
        for day in (
            "2024-02-01",
            "2024-06-15",
            "2025-01-01",
            "2025-06-28",
            "2025-07-01",
        ):
            for row in self.random.sample(
                [*current_rows, make_row(99)], len(current_rows) - 4
            ):
                column = self.pick(*row, *["id"] * len(row))
                extract_rows.append(
                    row
                    | {
                        column: make_row(row["id"])[column],
                        "extracted_at": parse_utc(day),
                    }
                )
        return self.with_copies(extract_rows)

    def user(self, user_id: int) -> dict:
        return {
            "id": user_id,
            "first_name": self.text("åsa", "зоя"),
            "email": self.text(f"u{self.random.randrange(60)}@example.com") or "",
            "age": self.maybe(-3, 24, 25, 39, 40, 54, 55),
            "city": self.text("x", "y"),
            "country": self.text("ñand", "zed", "élan"),
            "traffic_source": self.source(),
            "created_at": self.moment(),
        }

    def product(self, product_id: int) -> dict:
        return {
            "id": product_id,
            "name": self.text("red  cap", "boot"),
            "category": self.text("hats", "shoes") or "",
            "brand": self.text("acme"),
            "department": self.text("men", "women"),
            "cost": self.price(),
            "retail_price": self.price(),
            "distribution_center_id": self.maybe(*range(4)),
        }

    def order(self, order_id: int) -> dict:
        user_id = self.pick(1, self.random.randrange(45), self.random.randrange(45))
        timestamps = self.times("shipped_at", "delivered_at", "returned_at")
        status = self.text(*self.STATUSES)
        return {
            "order_id": order_id,
            "user_id": user_id,
            "status": status,
            **timestamps,
        }

    def line(self, item_id: int) -> dict:
        return {
            "id": self.pick(item_id, item_id, self.random.randrange(60)),
            "order_id": self.maybe(*range(280)),
            "user_id": self.maybe(*range(45)),
            "product_id": self.maybe(*range(32)),
            "inventory_item_id": self.maybe(*range(200)),
            "status": self.text(*self.STATUSES),
            "sale_price": 10_000.01 if item_id == 499 else self.price(),
            **self.times("returned_at"),
        }

    def unit(self, inventory_item_id: int) -> dict:
        return {
            "id": inventory_item_id,
            "product_id": self.maybe(*range(32)),
            "product_category": self.text("hats", "shoes"),
            "product_distribution_center_id": self.maybe(*range(4)),
            "cost": self.price(),
            **self.times("sold_at"),
        }

    def event(self, event_id: int) -> dict:
        session_index = self.random.randrange(90)
        return {
            "id": event_id,
            "user_id": self.maybe(
                *[session_index % 45] * 30, self.random.randrange(45)
            ),
            "sequence_number": self.maybe(*range(6)),
            "session_id": self.maybe(f"s{session_index}" if session_index else ""),
            "event_type": self.text(
                "home", "product", "product", "cart", "purchase", "cancel"
            ),
            "city": self.text("x", "y"),
            "browser": self.maybe("a", "b", None),
            "traffic_source": self.source(),
            **self.times(),
        }

    def iso_text(self) -> str | None:
        timestamp = self.moment().replace(tzinfo=None).isoformat()
        return self.maybe(
            timestamp,
            f"{timestamp}Z",
            f"{timestamp}+05:30",
            f"{timestamp}-08:00",
            "",
            "pending",
        )

    def step(self) -> dict:
        byte_counts = (0, "0", "", "n/a", "12.5", "4096", 3 * 1024**3)
        timing = {"started_at": self.iso_text(), "completed_at": self.iso_text()}
        response = {"job_id": self.maybe("", "j1", "j9"), "jobId": self.maybe("", "j2")}
        response |= {
            "bytes_processed": self.maybe(*byte_counts),
            "bytesProcessed": self.maybe(*byte_counts),
        }
        step = {
            "unique_id": self.maybe(
                "model.shop.a", "model.shop.b", "test.shop.c.1f", "plain", ""
            ),
            "status": self.maybe(
                "success", "pass", "pass", "pass", "warn", "error", "skipped"
            ),
            "message": self.maybe("OK", 'line one\n"two"'),
            "execution_time": self.maybe(0, 1.25, "2.5", "NaN", "slow"),
            "config": self.maybe({"materialized": "table"}, {}, "broken"),
            "timing": self.maybe(
                [], [timing], [timing, {"started_at": self.iso_text()}]
            ),
            "adapter_response": self.maybe(response, response | {"state": "DONE"}, {}),
        }
        return {name: value for name, value in step.items() if self.maybe(True)}

    def build(self, log_id: int) -> dict:
        run_results = {
            "metadata": self.maybe({"invocation_id": self.maybe("", *"abcdefghij")}),
            "results": self.maybe(
                [self.step() for _ in range(self.random.randrange(7))]
            ),
        }
        payload = json.dumps(run_results, indent=self.pick(None, 2))
        invalid_payloads = (payload[:-9], f"{payload} x", f"[{payload}]", "null", "")
        return {
            "log_id": log_id,
            "logged_at": parse_utc(self.pick(*self.DAYS[:3])),
            "project_id": self.pick("p", "q", "r"),
            "target_name": self.pick("prod", "dev"),
            "run_started_at": self.iso_text(),
            "run_completed_at": self.iso_text(),
            "exit_code": self.maybe("0", "0", "1", "", "None"),
            "ci_run_id": self.maybe("7", "8"),
            "commit_sha": self.maybe("0123456789abcdef", "abc"),
            "run_results": self.maybe(*[payload] * 12, *invalid_payloads),
        }

    def job(self, project_id: str, job_id: str) -> dict:
        return {
            "job_id": job_id,
            "project_id": project_id,
            "state": self.maybe("DONE", "RUNNING"),
            "error_result": self.pick(None, {"reason": "quota"}, {"reason": None}),
            "total_bytes_processed": self.pick(None, 0, 5 * 1024**2),
        }


def _get_arrow_schema(table_name: str) -> pa.Schema:
    schema_ddl = RAW_SCHEMAS[table_name].replace("TIMESTAMP", "TIMESTAMPTZ")
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE TABLE t ({schema_ddl.translate(str.maketrans('<>', '()', ':'))})"
        )
        return conn.sql("FROM t").to_arrow_table().schema
