"""Generate a small synthetic shop dataset with a high rate of edge cases.

Timestamps fall on and around every time boundary the jobs use. The keys are skewed: one order id and one product
account for about a third of the rows. Any field may be null, and some JSON payloads are deliberately malformed.
"""

import json
import random
from datetime import timedelta
from decimal import Decimal

from tests.builders import at, change, event, iso_at, line, message, order
from tiffin import shop

_BASE_TIME_OFFSETS = (0, -60, -120, -300, -3600, -7200, -14400, -72030, -86400, -200000)
_TIME_JITTERS = (
    0,
    0,
    0,
    0.0009,
    0.001,
    -0.001,
    1,
    -30,
    -30.001,
    -60,
    -60.001,
    7200,
    -7200,
    7200.001,
    -7200.001,
)
_LAGS = (
    0,
    0,
    0,
    0,
    0.2,
    1,
    59,
    60,
    60.001,
    90,
    119.999,
    120,
    14400,
    14400.001,
    30000,
    -20,
    -90000,
)
_INVALID_TIMESTAMPS = (
    None,
    "",
    "soon",
    "2024-02-31T10:15:00",
    "2024-01-30 19:59:00",
    "2024-01-30T19:59:00Z",
    "2024-01-30",
)
_STATUSES = (
    *shop.LIFECYCLE,
    *shop.LIFECYCLE[3:],
    None,
    "",
    "delivered",
    "BEING_COOKED ",
)
_PRODUCT_IDS = (
    "1",
    "1",
    "1",
    "1",
    "1",
    "2",
    "2",
    "3",
    "4",
    "5",
    "6",
    "7",
    "01",
    " 1",
    "",
    "gone",
    None,
)
_CATEGORIES = ("pies", "Pies", "pies ", "crêpes", "\U0001f336", "～", "", None)
_LATS = (
    "12.98",
    "12.98",
    "12.981",
    "12.982",
    "12.9799",
    "13.07",
    "0.0",
    "-0.29",
    "90",
    "999.0",
    "NaN",
    "1d",
    "",
    None,
)
_LONS = (
    "77.6",
    "77.6",
    "77.601",
    "77.602",
    "77.598",
    "77.57",
    "0.0",
    "-179.5",
    "180.1",
    "None",
    None,
)
_USER_IDS = (1, 1, 1, 2, 3, 4, 5, 2**60 + 1, 99, None)
_PRICES = (10.0, 10.1, 0.2, 1234.56, 99.995, 0.0, -5.0, None)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every SQL-readable input table, with event logs sorted by ``received_at``."""
    return _EdgeCaseGenerator(seed).tables()


class _EdgeCaseGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.placed_at = {
            f"order-{i:02d}": self.pick(_BASE_TIME_OFFSETS) for i in range(70)
        }

    def tables(self) -> dict[str, list[dict]]:
        basket_lines = [
            {"basket_id": basket_id, "line_no": line_no, **self.line()}
            for basket_id in range(12)
            for line_no in range(basket_id)
        ]
        return {
            "order_events": self.log(self.order, 220),
            "status_events": self.log(self.status, 600),
            "courier_pings": self.log(self.status, 600),
            "legacy_orders": self.log(
                lambda: {**self.order(), **self.line(), "total": self.pick(_PRICES)}, 60
            ),
            "product_changes": self.log(self.change, 260),
            "topic_records": self.log(self.message, 400),
            "menu_products": [
                {"product_id": product_id, **self.product()}
                for product_id in ("", *"1234567")
            ],
            "shop_users": [
                self.user(user_id) for user_id in (1, 2, 3, 4, 5, 6, 2**60 + 1)
            ],
            "basket_lines": self.random.sample(
                basket_lines * 2, len(basket_lines) + 20
            ),
        }

    def log(self, row_factory, count: int) -> list[dict]:
        rows = [row_factory() for _ in range(count)]
        for row in self.random.choices(rows, k=count // 5):
            rows.append(
                {
                    **row,
                    "received_at": row["received_at"]
                    + timedelta(seconds=abs(self.pick(_LAGS))),
                }
            )
        rows.sort(key=lambda row: row["received_at"])
        return [{**row, "seq": 2**40 + 7 * i} for i, row in enumerate(rows)]

    def dated(self, row_factory, time_field: str, **fields) -> dict:
        order_id = (
            "order-00"
            if self.random.random() < 0.33
            else self.pick([*self.placed_at, None, ""])
        )
        offset_seconds = self.placed_at.get(order_id, 0) + self.pick(_TIME_JITTERS)
        if self.random.random() < 0.15:
            offset_seconds += self.pick(_BASE_TIME_OFFSETS)
        coordinates = {
            "delivery_lat": self.pick(_LATS),
            "delivery_lon": self.pick(_LONS),
        }
        row = row_factory(
            order_id,
            offset_seconds,
            received_at=at(offset_seconds + self.pick(_LAGS)),
            **coordinates,
            **fields,
        )
        return (
            {**row, time_field: self.pick(_INVALID_TIMESTAMPS)}
            if self.random.random() < 0.06
            else row
        )

    def line(self) -> dict:
        return line(
            self.pick(_PRODUCT_IDS),
            self.pick((1, 1, 1, 2, 3, 5, 0, -1, None)),
            self.pick(_PRICES),
        )

    def order(self) -> dict:
        lines = [self.line() for _ in range(self.pick((1, 1, 1, 2, 3, 6, 30)))]
        items = self.pick([lines] * 7 + [[None, *lines], [], None])
        price = self.pick((10.0, 10.1, 10.104, 20.2, 100.0, 1234.56, 0.0, -5.0, None))
        return self.dated(
            order, "created_at", user_id=self.pick(_USER_IDS), price=price, items=items
        )

    def status(self) -> dict:
        return self.dated(event, "updated_at", status=self.pick(_STATUSES))

    def product(self) -> dict:
        return {
            "name": self.pick(("Fig Pie", "Fig Pie", 'The "Big" One', "Açaí\\", None)),
            "description": self.pick(("", "a, b\nc", None)),
            "category": self.pick(_CATEGORIES),
            "image": self.pick(("a.jpg", "b.jpg", None)),
            "price": self.pick(_PRICES),
        }

    def change(self) -> dict:
        product_id = self.pick(_PRODUCT_IDS[:12])
        offset_seconds = self.pick(_BASE_TIME_OFFSETS[:-1]) + self.pick(_TIME_JITTERS)
        after = self.pick([{"id": product_id, **self.product()}] * 4 + [None])
        row = change(
            product_id,
            offset_seconds,
            None,
            after_row=after,
            received_at=at(offset_seconds + self.pick(_LAGS)),
        )
        return {**row, "ts_ms": None} if self.random.random() < 0.1 else row

    def user(self, user_id: int) -> dict:
        lat, lon = self.pick(
            (
                ("12.98", "77.6"),
                ("13.07", "77.66"),
                ("77.6", "12.98"),
                ("0", "0"),
                ("12.9", "77.55"),
            )
        )
        return {
            "user_id": user_id,
            "lat": None if user_id == 5 else Decimal(lat),
            "lon": Decimal(lon),
        }

    def message(self) -> dict:
        topic = self.pick(
            (
                "orders",
                "order_statuses",
                "delivery_statuses",
                "products_cdc",
                "products_flat",
            )
        )
        event_time = self.pick(
            [iso_at(self.pick(_TIME_JITTERS))] * 5
            + [self.pick(_INVALID_TIMESTAMPS), 17]
        )
        product = self.pick(
            [{**self.product(), "price": self.number()}] * 4 + [None, "text", [], {}]
        )
        envelope = {
            "after": product,
            "before": self.product(),
            "op": self.pick(("u", None)),
            "ts_ms": self.number(),
        }
        lines = [
            self.pick(
                [
                    {
                        "productId": self.pick((1, 2, "1", "01", None)),
                        "quantity": self.number(),
                    }
                ]
                * 5
                + [None]
            )
            for _ in range(self.pick((0, 1, 3)))
        ]
        fields = {
            "id": self.pick(["a", "b", "é", ""] * 3 + [7, None, {"id": "a"}]),
            "createdAt": event_time,
            "updatedAt": event_time,
            "status": self.pick(_STATUSES),
            "items": self.pick([lines] * 5 + [None, "none", {}]),
            "payload": product if topic == "products_flat" else envelope,
            "ID": "other",
            **{
                name: self.number()
                for name in ("userId", "price", "deliveryLat", "deliveryLon")
            },
        }
        body = json.dumps(
            dict(self.random.sample(list(fields.items()), 10)),
            indent=self.pick((None, 1)),
        )
        malformed_bodies = [
            None,
            "",
            "null",
            "5",
            f"[{body}]",
            body[:-1],
            body + "}",
            body + body,
            body.replace('"', "'"),
        ]
        key = self.pick(
            ['{"payload": {"id": 1}}', '{"payload": {"id": "2"}}'] * 4
            + ['{"payload": {}}', "{", None]
        )
        value = self.pick(malformed_bodies) if self.random.random() < 0.2 else body
        return {
            **message(topic, value, key),
            "received_at": at(self.random.uniform(-50, 50)),
        }

    def number(self) -> object:
        return self.pick(
            (3, 3, "4", -1, 2.5, "2.5", 2**60 + 1, "n/a", "", None, True, [1])
        )
