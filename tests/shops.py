"""Two small retail test datasets: one clean and one full of edge cases.

All names, addresses, messages and corrupted text are synthetic.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

LOADED_AT = datetime(2024, 7, 1)


def make_clean_tables() -> dict[str, list[tuple]]:
    """Build tables with six orders over three days that pass every data quality check."""
    customers = [
        (name, "Moss", f"{name.lower()}@shop.test", "Vale", "North", "Arden")
        for name in ("Ina", "Joss", "Kit")
    ]
    products = [("Lamp", "Home", "Lumo", "20.00"), ("Mug", "Kitchen", "Kiln", "4.50")]
    days = [date(2024, 3, day) for day in (1, 2, 3)]
    sales = [
        (1, 1, 1, 1),
        (2, 2, 1, 2),
        (3, 2, 2, 3),
        (1, 2, 2, 1),
        (2, 1, 3, 2),
        (3, 1, 3, 2),
    ]
    raw_orders, order_entries = [], []
    for n, (customer_id, product_id, day, quantity) in enumerate(sales, 1):
        price = Decimal(products[product_id - 1][3])
        values = (quantity, price, price * quantity, "SHIPPED")
        raw_orders.append(
            (
                n,
                customer_id,
                product_id,
                day,
                *map(str, values),
                str(days[day - 1]),
                n,
                LOADED_AT,
            )
        )
        order_entries.append(
            (10 * n, 10 * customer_id, 10 * product_id, days[day - 1], *values)
        )
    return {
        "raw_customers": [
            (n, *row, "2024-01-01", n, LOADED_AT) for n, row in enumerate(customers, 1)
        ],
        "raw_products": [
            (n, *row, "2024-01-01", n, LOADED_AT) for n, row in enumerate(products, 1)
        ],
        "raw_date_dim": [
            (n, *_make_date_dim_row(day), LOADED_AT) for n, day in enumerate(days, 1)
        ],
        "raw_orders": raw_orders,
        "customer_entries": [(10 * n, *row) for n, row in enumerate(customers, 1)],
        "product_entries": [
            (10 * n, *row[:3], Decimal(row[3])) for n, row in enumerate(products, 1)
        ],
        "order_entries": order_entries,
    }


def make_messy_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Build tables with nulls, duplicates, ties, skew, malformed text and boundary timestamps."""
    generator = _MessyDataGenerator(seed)
    customers = [generator.customer(n) for n in range(60)]
    snapshot_dates = [
        date(2024, 3, 31),
        date(2024, 4, 30),
        date(2024, 5, 1),
        date(2024, 6, 30),
    ]
    return {
        "raw_customers": generator.with_copies(customers),
        "raw_products": generator.with_copies(
            [generator.product(n) for n in range(30)]
        ),
        "raw_orders": generator.with_copies([generator.order(n) for n in range(700)]),
        "raw_date_dim": generator.with_copies(
            [generator.day(n) for n in range(70) if n % 17]
        ),
        "raw_clicks": generator.with_copies([generator.click(n) for n in range(600)]),
        "raw_tickets": [generator.ticket(n) for n in range(120)],
        "order_export_lines": generator.with_copies(
            [generator.line(n) for n in range(200)]
        ),
        "customer_snapshots": [
            (n, day, *customers[n + generator.choice([0, 0, 1])][1:7])
            for n in range(40)
            for day in snapshot_dates
            if generator.random() < 0.75
        ],
        "customer_entries": [
            (n, *generator.person()) for n in generator.sample(range(-3, 45), 40)
        ],
        "product_entries": [
            (n, *generator.product(n)[1:4], generator.usually(Decimal(n), Decimal(-1)))
            for n in range(14)
        ],
        "order_entries": [
            generator.order_entry(n) for n in generator.sample(range(2**40), 400)
        ],
        "events": generator.with_copies([generator.event(n) for n in range(300)]),
    }


def _make_date_dim_row(day: date) -> tuple:
    return day, day.year, day.month, day.day, f"{day:%A}", day.weekday() >= 5


_EDGE_CASE_NUMBERS = (
    "",
    " ",
    "n/a",
    "NaN",
    "1,204.00",
    "1.2.3",
    "-",
    "0",
    "-2.5",
    " +7. ",
    "1e2",
    ".5",
)
_EDGE_CASE_TIMESTAMPS = (
    "",
    "soon",
    "2024-02-30 10:15:00",
    "2024-3-1",
    "1710037800",
    " 2024-03-10 ",
    "0",
)
_EDGE_CASE_NAMES = (
    "",
    "  ",
    "\tana",
    " mary-JANE o'neil ",
    "élodie",
    "ЮЛИЯ",
    'a,"b"\nc',
    "x" * 3000,
)
_EDGE_CASE_PAYLOADS = (
    "",
    "[1]",
    '"text"',
    '{"page":"/cut',
    '{"page":"/a"} trailing',
    '{"page":7,"dwell_ms":"9","device":null}',
    '{ "page": "\\u00e9\\"", "dwell_ms": -4, "more": {"device": "nested"} }',
    '{"dwell_ms":1.5,"Page":"/upper"}',
    '{"dwell_ms":99999999999999999999}',
)
# Month ends, the start of daylight saving time in New York, and just before the default as-of time.
_LOAD_TIMES = (
    datetime(2024, 1, 31, 22),
    datetime(2024, 3, 10),
    datetime(2024, 4, 30, 22),
    datetime(2024, 5, 31, 22),
    datetime(2024, 6, 30, 16),
)
_ONE_MICROSECOND = timedelta(microseconds=1)


class _MessyDataGenerator(Random):
    def usually(self, value, *edge_cases):
        return value if self.random() < 0.85 else self.choice((None, *edge_cases))

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        with_duplicates = rows + self.choices(rows, k=len(rows) // 8) + rows[:1] * 10
        return self.sample(with_duplicates, len(with_duplicates))

    def key(self, cardinality: int) -> int | None:
        skewed_key = self.choice(
            [1, self.randrange(cardinality), self.randrange(cardinality)]
        )
        return self.usually(skewed_key, -1, 2**62, cardinality + self.randrange(9))

    def load_time(self) -> datetime:
        return self.choice(_LOAD_TIMES) + timedelta(minutes=30 * self.randrange(12))

    def shortly_before(
        self, timestamp: datetime, lateness_limit: timedelta
    ) -> datetime:
        delays = [timedelta(minutes=30 * n) for n in range(4)]
        return timestamp - self.choice(
            2 * delays
            + [
                _ONE_MICROSECOND,
                -_ONE_MICROSECOND,
                lateness_limit,
                lateness_limit + _ONE_MICROSECOND,
                -40 * lateness_limit,
            ]
        )

    def time_text(self, timestamp: datetime) -> str | None:
        return self.usually(
            timestamp.isoformat(self.choice(" T")), *_EDGE_CASE_TIMESTAMPS
        )

    def person(self) -> tuple:
        email = self.usually(
            f"user{self.randrange(45)}@shop.test", "", " ", " USER1@shop.test "
        )
        names = [self.usually(name, *_EDGE_CASE_NAMES) for name in ("ina", "MOSS")]
        address_fields = [
            self.usually(self.choice(["Vale", "vale"]), " ", " Vale ") for _ in range(3)
        ]
        return *names, email, *address_fields

    def customer(self, n: int) -> tuple:
        loaded_at = self.load_time()
        return self.key(30), *self.person(), self.time_text(loaded_at), n, loaded_at

    def product(self, n: int) -> tuple:
        loaded_at = self.load_time()
        text_fields = [
            self.usually(f"{word} {n % 3}", *_EDGE_CASE_NAMES)
            for word in ("3-in-1", "TOYS", "b")
        ]
        price = self.usually(
            self.choice(["2.50", "4"]), "100000000", *_EDGE_CASE_NUMBERS
        )
        return self.key(8), *text_fields, price, self.time_text(loaded_at), n, loaded_at

    def order(self, n: int) -> tuple:
        loaded_at = self.load_time()
        quantity = self.randint(1, 4)
        price = self.choice([2.5, 4])
        bulk_quantity = self.choice([40, 123456789012])
        total = quantity * price
        return (
            self.key(500),
            self.key(30),
            self.key(8),
            self.key(70),
            self.usually(
                str(quantity if n % 40 else bulk_quantity),
                "9" * 39,
                *_EDGE_CASE_NUMBERS,
            ),
            self.usually(
                str(price) if n % 46 else "",
                "2.495",
                "99999999.995",
                *_EDGE_CASE_NUMBERS,
            ),
            self.usually(
                str(total if n % 23 else total * n),
                "1e10",
                "-0.004",
                *_EDGE_CASE_NUMBERS,
            ),
            self.usually(
                self.choice(["SHIPPED", "CANCELLED"]), "", " returned ", 'a "b", c'
            ),
            self.time_text(self.shortly_before(loaded_at, timedelta(hours=48))),
            n,
            loaded_at,
        )

    def day(self, n: int) -> tuple:
        day, *attributes = _make_date_dim_row(date(2024, 3, 5) + timedelta(n))
        key_fields = self.usually(n, n + 1), self.usually(day, day + timedelta(1))
        return (
            *key_fields,
            *[self.usually(value) for value in attributes],
            _LOAD_TIMES[0],
        )

    def click(self, n: int) -> tuple:
        loaded_at = self.load_time()
        event_type = self.usually(
            self.choice(["product_view", "add_to_cart", "checkout"]), "CHECKOUT"
        )
        event_time = self.usually(self.shortly_before(loaded_at, timedelta(hours=2)))
        payload = self.usually(
            f'{{"page":"/p","device":"","dwell_ms":{n}}}', *_EDGE_CASE_PAYLOADS
        )
        return (
            n,
            self.key(12),
            self.key(30),
            self.key(8),
            event_type,
            event_time,
            payload,
            loaded_at,
        )

    def ticket(self, n: int) -> tuple:
        status = self.usually(self.choice(["open", "solved"]), "CLOSED", "")
        text_fields = status, self.usually("low"), self.usually("hello", "two\nlines")
        tags = self.usually(["late"], [], ["a", "a", None])
        timestamps = self.usually(_LOAD_TIMES[0]), self.choice(_LOAD_TIMES)
        ids = n, self.randrange(40), self.key(30), self.key(500)
        return (
            *ids,
            *text_fields,
            tags,
            *timestamps,
            self.usually(n % 5 == 0),
            self.load_time(),
        )

    def line(self, n: int) -> tuple:
        def format_csv_field(value) -> str:
            text = "" if value is None else str(value)
            needs_quotes = '"' in text or "," in text or self.random() < 0.05
            return '"' + text.replace('"', '""') + '"' if needs_quotes else text

        values = list(self.order(n)[:9])
        values[n % 4] = self.usually(
            values[n % 4], "2.7", " 8 ", "x", str(2**63), "-0.5"
        )
        text = ",".join(map(format_csv_field, values))
        malformed_lines = (
            "",
            "  ",
            text[:9],
            f"{text},",
            f'"{text}',
            f'x"{text}',
            "page 1 of 2",
        )
        file_no, line_no = divmod(n, 40)
        return (
            9 - file_no,
            line_no + 1,
            self.usually(text, *malformed_lines),
            _LOAD_TIMES[file_no],
        )

    def order_entry(self, n: int) -> tuple:
        quantity = self.choice([1, 2, 2, 3, 3, 3, 0]) if n % 19 else 90
        price = Decimal("2.50")
        order_date = self.usually(date(2024, 3, 5) + timedelta(self.randrange(70)))
        values = (
            self.usually(quantity),
            self.usually(price, -price),
            self.usually(price * quantity),
        )
        return (
            n,
            self.key(40),
            self.key(8),
            order_date,
            *values,
            self.usually("PENDING"),
        )

    def event(self, n: int) -> tuple:
        value = self.usually(self.gauss(0, 1), float("nan"), float("inf"), -50.0, 1e6)
        event_type = self.usually(self.choice(["view", "flat"]), "View", "")
        return n // 2, event_type, 0.1 if event_type == "flat" else value
