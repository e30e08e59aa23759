"""Small synthetic input tables with far more edge cases than any real export.

Values are sampled from short lists, so ties, duplicate keys, zero totals and boundary values are
common. About 10% of values are null, 10% of rows are duplicated, and each column is skewed so that
the first value in its list fills about a third of the rows.
"""

import random
from collections.abc import Sequence

from tests.documents import build_customer_xml, build_xlsx_from_rows

MAX_BIGINT = 2**63 - 1
BILLING_IDS = [5_000_000_000 + number for number in range(60)] + [MAX_BIGINT, -3]
PRODUCTS = [1, 2, 3, 4, 5, 6, 7, 8, -1, MAX_BIGINT]
CUSTOMER_IDS = [*range(1, 25), MAX_BIGINT, -5]
EMPLOYEE_IDS = list(range(100, 112))
REGIONS = ["North", "north", "East ", "", "unknown"]
LOCATION_IDS = ["01001", "1001", "02002", ""]
TIMESTAMPS = [
    "2008-09-30 23:45:00",
    "2008-10-01 00:15:00",
    "2008-10-01 00:45:00.000001",
    "1969-12-31 23:59:59.5",
    "1999-12-31 23:59:59",
    "2000-01-01 00:00:00",
    "2007-09-03 00:00:00",
    "2007-10-01 00:00:00",
    "2008-02-29 12:00:00",
    "2008-12-29 00:00:00",
    "2009-01-04 23:59:59",
    "2009-02-28 12:00:00",
    "2009-03-01 12:00:00.5",
    "2009-09-15 10:00:00",
    "2009-12-31 23:59:59",
    "2010-01-01 00:00:00",
]
OUTLET_IDS = [*range(1, 10), MAX_BIGINT]
MONTHS = ["2009-01-01", "2008-12-01", "2009-01-20", "2009-02-01", "2009-04-01"]
AMOUNTS = ["1.10", "-1.10", "0.00", "7.25"]
EXPORT_TIMESTAMPS = [
    "2010-01-04 00:00",
    "2010-01-05 08:00",
    "2010-01-06 00:00",
    "2010-01-09 12:00",
]
NAMES = [
    "Ána Núñez",
    " ÁNA  núñez",
    "Ana Nunez",
    "Ána Núñes",
    "Ána",
    "",
    " ",
    "Иван",
    "иваны",
    "x",
]
BIRTH_DATES = [
    "29/02/1980",
    "29/2/1980",
    "1/3/1980",
    "31/02/1975",
    "01/01/1900",
    "1/1/2009",
    "5/5/2012",
]
BIRTH_DATES += [
    "1980-02-29",
    "1/1/80",
    " 1/1/1980",
    "1/1/1980\n",
    "15/09/1955",
    "7/7/1992",
    "",
]
EMPLOYEE_DATES = [
    "1970-12-31",
    "1985-1-1",
    "2008-02-29",
    "2008-10-01",
    "1970-02-30",
    "unknown",
]
EMPLOYEE_DATES += ["1960-06-15", "1975-07-04 00:00:00"]
RAW_PRODUCT_IDS = [
    "1  ",
    "\t2",
    "003",
    "+4",
    "5\xa0",
    "6",
    "7",
    "-1 ",
    str(MAX_BIGINT),
    "9" * 20,
    "2.0",
    "",
]
PRODUCT_DETAILS = [
    "Energy drink",
    "Energy drink\xa0\t",
    " Energy drink",
    "Cola ",
    "cola",
    "Té",
    "  ",
]
PACKAGES = [
    "330 cm3 can",
    "1.5 Liter",
    "500 cm3 Can",
    "187.5 cm3",
    "1,5 Liter",
    "2  Liter",
]
PACKAGES += ["Liter", "5 Liter jerrycan", "1 Liter\n", "1. Liter", "0.1 Liter", ""]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)

    def generate_rows(count: int, *columns: Sequence) -> list[tuple]:
        def sample_value(choices: Sequence) -> object:
            draw = rng.random()
            return (
                None
                if draw < 0.1
                else choices[0] if draw < 0.35 else rng.choice(choices)
            )

        rows = [tuple(map(sample_value, columns)) for _ in range(count)]
        return rng.sample(rows + rows[::10], k=count + len(rows[::10]))

    def generate_files(count: int, feeds: Sequence[str], build_content) -> list[tuple]:
        """Generate raw file rows, truncating the content of every seventh file."""
        file_feeds = [rng.choice(feeds) for _ in range(count)]
        return [
            (
                file_id,
                feed,
                rng.choice(EXPORT_TIMESTAMPS),
                build_content(feed)[: None if file_id % 7 else -9],
            )
            for file_id, feed in enumerate(file_feeds)
        ]

    def generate_xml(_: str) -> str:
        fields = ("customer_id", "full_name", "birth_date", "location_id", "email")
        records = generate_rows(
            4,
            CUSTOMER_IDS[:12] + ["7b", 77],
            NAMES[:2],
            BIRTH_DATES[:3],
            LOCATION_IDS[:1],
            ["a@x"],
        )
        return build_customer_xml(*(dict(zip(fields, values)) for values in records))

    def generate_delimited(feed: str) -> str:
        columns = product_cols if feed == "products" else region_cols
        return "\n".join(
            "|".join(field or "NA" for field in line)
            for line in generate_rows(4, *columns)
        )

    billing_cols = (
        BILLING_IDS,
        REGIONS,
        [1, 2, MAX_BIGINT],
        TIMESTAMPS,
        CUSTOMER_IDS,
        EMPLOYEE_IDS,
    )
    product_cols = (RAW_PRODUCT_IDS, PRODUCT_DETAILS, PACKAGES)
    region_cols = (
        REGIONS,
        ["A", "B", "unknown"],
        ["Zed", "Ébre", "unknown"],
        LOCATION_IDS,
    )
    customer_cols = (CUSTOMER_IDS[:-3], NAMES, BIRTH_DATES, LOCATION_IDS)
    employee_cols = (
        ["Sales", "Manager"],
        EMPLOYEE_DATES,
        EMPLOYEE_DATES,
        ["School", ""],
        ["F", "M", "M", "f "],
    )
    changes = [
        (change_id, rng.choice("IUUDu"), rng.choice(EXPORT_TIMESTAMPS), *values)
        for change_id, values in enumerate(generate_rows(40, *billing_cols))
    ]
    workbooks = generate_files(
        8,
        [""],
        lambda _: build_xlsx_from_rows(
            generate_rows(4, EMPLOYEE_IDS + [" 105 ", "x"], NAMES, *employee_cols)
        ),
    )
    return {
        "billing": generate_rows(110, *billing_cols),
        "billing_detail": generate_rows(
            260,
            BILLING_IDS[:-12] + [MAX_BIGINT, 7],
            PRODUCTS,
            [1, 2, 3, -1, -2, 0, 999],
        ),
        "prices": generate_rows(
            45, PRODUCTS[:-3] + [-1], TIMESTAMPS, ["1.10", "2.20", "3.30", "0.00"]
        ),
        "products": generate_rows(22, *product_cols),
        "regions": generate_rows(12, *region_cols),
        "customer_retail": generate_rows(
            40, *customer_cols, ["", "a@x", " A@X", "b@x", "c@x"]
        ),
        "customer_wholesale": generate_rows(15, *customer_cols, ["Depot", ""]),
        "employees": generate_rows(40, EMPLOYEE_IDS[:-1], NAMES, *employee_cols),
        "billing_changes": rng.sample(changes + changes[:5], k=len(changes) + 5),
        "customer_files": generate_files(16, ["Retail", "Wholesale"], generate_xml),
        "delimited_files": generate_files(
            10, ["products", "regions"], generate_delimited
        ),
        "employee_workbooks": [
            (file_id, exported_at, content)
            for file_id, _, exported_at, content in workbooks
        ],
        "promotions": generate_rows(
            14, OUTLET_IDS, REGIONS[:2], PRODUCT_DETAILS[::3], MONTHS, ["0.20", "0.05"]
        ),
        "outlet_sales": [
            row
            for row in generate_rows(
                900, OUTLET_IDS, REGIONS[:2], MONTHS, PRODUCTS, [1, 0], AMOUNTS
            )
            if None not in (*row[:4], row[5])
        ],
    }
