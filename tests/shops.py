"""Two shop datasets for tests. All names, contact details and malformed payloads are synthetic."""

import csv
import io
import json
import math
import random
from datetime import date, datetime, timedelta

from starcart import schemas
from tests.support import cart, event, line, response

NAN, INF = math.nan, math.inf


def make_handcrafted_tables():
    """Build seven order lines with a tie, a half cent, an empty month, orphans and invalid values."""
    products = [
        (1, "Mug", "kitchen", "Acme", "9.99"),
        (2, "Pan", "kitchen", None, "10"),
        (3, "Mug", "gifts", "Acme", "1000"),
        (4, "Pot", "kitchen", "Acme", "n/a"),
    ]
    users = [
        (1, "Ana", "Lima", "17"),
        (2, None, "Reis", "25"),
        (3, "Rui", None, "55"),
        (4,),
    ]
    dates = {
        10: date(2025, 1, 31),
        11: date(2025, 2, 1),
        12: date(2025, 4, 6),
        13: date(2025, 5, 5),
    }
    return {
        "raw_products": [
            dict(zip(("id", "title", "category", "brand", "price"), row))
            for row in products
        ],
        "raw_users": [
            dict(zip(("id", "firstName", "lastName", "age"), row)) for row in users
        ],
        "raw_carts": [
            cart(10, 1, line(1, 2, 10.0), line(2, 1, 20.0)),
            cart(11, 2, line(3, 1, 1.25, 10.0)),
            cart(12, 99, line(4, 1, 5.0), line(77, 1, 8.0, 50.0)),
            cart(13, 99, line(1, 0, 10.0), line(4, 1, -1.0)),
            cart(14, 3),
        ],
        "order_dates": [
            {"pedido_id": order_id, "data_pedido": day}
            for order_id, day in dates.items()
        ],
    }


# Expected reports for the handcrafted tables, computed by hand.
HANDCRAFTED_EXPECTED_REPORTS = {
    "monthly_revenue": [
        ("2025-01", 40.0),
        ("2025-02", 1.13),
        ("2025-04", 9.0),
        ("2025-05", -1.0),
    ],
    "top_products": [
        (1, "Mug", "kitchen", 20.0, 2),
        (2, "Pan", "kitchen", 20.0, 1),
        (4, "Pot", "kitchen", 4.0, 2),
        (3, "Mug", "gifts", 1.13, 1),
    ],
    "category_share": [("kitchen", 44.0, 97.5), ("gifts", 1.13, 2.5)],
    "product_rank_in_category": [
        ("gifts", 3, "Mug", 1.13, 1),
        ("kitchen", 1, "Mug", 20.0, 1),
        ("kitchen", 2, "Pan", 20.0, 1),
        ("kitchen", 4, "Pot", 4.0, 3),
    ],
    "revenue_moving_avg": [
        ("2025-01", 40.0, 40.0),
        ("2025-02", 1.13, 20.57),
        ("2025-04", 9.0, 16.71),
        ("2025-05", -1.0, 3.04),
    ],
    "avg_ticket_by_age_band": [("18-24", 1, 40.0), ("25-34", 1, 1.13)],
    "orphan_orders": [(12, 99, 9.0), (13, 99, -1.0)],
}


def make_edge_case_tables(seed=7):
    """Generate random tables with many hot keys, ties, nulls, duplicates and unparseable values."""
    return _EdgeCaseShopGenerator(seed).tables()


TEXTS = [None, "", " ", "NA", "Mug", " mug\t", "MUG"]
TEXTS += ["a,b", 'say "hi"', "c:\\", "two\nlines", "pão 😀"]
NUMBERS = [
    None,
    "",
    "9.99",
    "10",
    " 25\t",
    "+50",
    "-1",
    "2e2",
    "1000",
    "NaN",
    "12d",
    "1e999",
    ".5",
]
CATEGORIES = [None, "", "tools", "tools", "tools", "Tools ", "toys", "toys", "é"]


class _EdgeCaseShopGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self):
        carts = [self.cart(i) for i in range(-5, 400)]
        return {
            "raw_products": [self.product(i) for i in range(-2, 90) if i % 9],
            "raw_users": [self.user(i) for i in range(-2, 40) if i % 7],
            "raw_carts": self.with_repeats(carts + [carts[20]] * 40),
            "order_dates": [
                {"pedido_id": i, "data_pedido": self.day()} for i in range(5, 420)
            ],
            "cart_feed": self.with_repeats([self.event(i) for i in range(300)]),
            "product_updates": self.updates(self.product, lambda: self.key(12) or 500),
            "user_updates": self.updates(self.user, lambda: self.key(45) or 0),
            "api_responses": list(
                map(self.response, self.random.sample(range(99), 70))
            ),
            "csv_exports": [self.csv_file(i) for i in range(30)],
        }

    def with_repeats(self, records):
        with_duplicates = records + self.random.choices(records, k=len(records) // 5)
        return self.random.sample(with_duplicates, len(with_duplicates))

    def key(self, max_key):
        return self.pick(
            [None, 1, 1, 1, 1, *(self.random.randint(-2, max_key) for _ in range(7))]
        )

    def day(self):
        offset = self.pick(
            [self.random.randrange(20), *self.random.sample(range(420, 640), 5)]
        )
        return self.pick([None, *[date(2024, 9, 25) + timedelta(offset)] * 9])

    def moment(self):
        """Return a half-hour timestamp near a DST transition, sometimes offset by a microsecond."""
        offset = timedelta(minutes=30 * self.random.randrange(110))
        return (
            datetime(2026, 3, 7, 12)
            + offset
            + timedelta(microseconds=self.pick([0, 0, 1]))
        )

    def product(self, product_id):
        return {
            "id": product_id,
            "title": self.pick([*TEXTS, f"Item {product_id}"]),
            "description": self.pick(TEXTS),
            "category": self.pick(CATEGORIES),
            "brand": self.pick(TEXTS[:5]),
            "price": self.pick(NUMBERS),
            "discountPercentage": self.pick([None, NAN, 0.0, 10.0]),
            "rating": self.pick([None, NAN, 4.5]),
            "stock": self.pick([None, -1, 0, 0, 5, 70]),
            "availabilityStatus": self.pick(TEXTS[:4]),
            "dimensions": self.pick([None, {"width": 1.5}]),
        }

    def user(self, user_id):
        address = {
            field: self.pick([None, "A", "B"]) for field in ("city", "state", "country")
        }
        email = f"u{self.random.randrange(12)}@shop.example"
        return {
            "id": user_id,
            "firstName": self.pick([*TEXTS, "\u00a0Ana"]),
            "lastName": self.pick([*TEXTS, "Lima\u2003"]),
            "age": self.pick(NUMBERS),
            "gender": self.pick(TEXTS[:4]),
            "email": self.pick([None, " ", email, f" {email.upper()}"]),
            "phone": self.pick(
                [None, "none", "+999 00000-0000", f"({self.random.randrange(9)})"]
            ),
            "address": self.pick([None, address, address, {"city": "A"}]),
            "company": self.pick(
                [None, {"name": self.pick(TEXTS), "title": self.pick(TEXTS)}]
            ),
        }

    def entries(self):
        n_lines = self.pick([0, 1, 1, 2, 3, 4, 6] * 12 + [400])
        lines = [
            line(
                self.key(100 if n_lines > 6 else 14),
                self.pick([None, -1, 0, 1, 1, 1, 2, 2, 3]),
                self.pick(
                    [None, NAN, INF, -2.0, 0.0, 0.125, 0.545, 1.015, *[10.0, 9.99] * 5]
                ),
                self.pick([None, NAN, 120.0, 12.5, *[0.0, 10.0, 50.0] * 3]),
            )
            for _ in range(n_lines)
        ]
        return self.pick([None, [None, *lines], *[lines] * 14])

    def cart(self, cart_id):
        totals = [None, NAN, INF, 0.0, 0.0, 9.0, 10.0, 10.0, 11.01, 20.0]
        return {
            "id": cart_id,
            "userId": self.key(45),
            "products": self.entries(),
            "total": self.pick(totals),
            "discountedTotal": self.pick(totals),
        }

    def event(self, event_id):
        action = self.pick(["create", "create", "create", "update", "cancel", "CANCEL"])
        ordered_at = self.pick([None, *[self.moment()] * 9])
        cart_id = self.pick([20, *self.random.sample(range(370, 450), 5)])
        header = event(
            event_id, cart_id, action, ordered=ordered_at, received=self.moment()
        )
        return {**header, "userId": self.key(45), "products": self.entries()}

    def updates(self, make_record, make_key):
        changes = [
            {
                **make_record(make_key()),
                "update_id": update_id,
                "changedAt": self.moment(),
                "deleted": self.random.random() < 0.2,
            }
            for update_id in range(150)
        ]
        return self.with_repeats(changes)

    def response(self, response_id):
        endpoint = self.pick(["products", "users", "carts", "carts", "Carts"])
        make_record = {"products": self.product, "users": self.user}.get(
            endpoint, self.cart
        )
        records = [make_record(self.key(14)) for _ in range(self.pick([0, 3, 8]))]
        payload = json.loads(
            json.dumps({endpoint: records}), parse_constant=lambda _: None
        )
        valid = json.dumps({**payload, "skip": 0}, indent=self.pick([None, 1]))
        invalid = [
            None,
            "",
            valid[:-1],
            valid[: len(valid) // 2],
            valid + "]",
            f"[{valid}]",
            "<p>",
            "{}",
        ]
        body = self.pick([valid] * 14 + invalid + [json.dumps({endpoint: {"id": 1}})])
        status = self.pick([200] * 8 + [None, 429, 500])
        return response(response_id, endpoint, self.random.randrange(5), body, status)

    def csv_file(self, file_id):
        name = self.pick([*schemas.STAR_TABLES, "fato_vendas", "fato_vendas"])
        schema = schemas.STAR_TABLES[name]
        buffer = io.StringIO()
        writer = csv.writer(buffer, delimiter=self.pick(",,,,,,;"), lineterminator="\n")
        writer.writerow(schema.names)
        for _ in range(self.pick([0, 5, 20])):
            cells = [self.cell(field.dataType) for field in schema]
            writer.writerow(
                self.pick([[], cells[:4], [*cells, "surplus"], *[cells] * 9])
            )
        content = self.pick(["", "\ufeff"]) + buffer.getvalue()
        declared_name = self.pick([name] * 9 + ["other"])
        return {"file_id": file_id, "table_name": declared_name, "content": content}

    def cell(self, data_type):
        if data_type == schemas.STRING:
            return self.pick(TEXTS)
        valid_values = {
            schemas.DOUBLE: self.pick([-1.5, 0, 1.25, 1.25, 2.5]),
            schemas.DATE: date(2023, self.random.randint(1, 6), 1),
            schemas.BOOLEAN: self.pick([True, False]),
        }
        return self.pick(
            [None, "#####", *[valid_values.get(data_type, self.key(14))] * 12]
        )
