"""Synthetic sales data small enough to compute every report's expected results by hand."""

TABLES = {
    "products": [
        ("1  ", "Cola  ", "1 Liter"),
        ("2", "Energy drink ", "330 cm3 can"),
        ("3", "Cola", "500 cm3 Can"),
        ("4", "Juice", "12 oz"),
        ("5", "energy drink", "2 Liter"),
    ],
    "customer_wholesale": [
        (10, "Alpha Ltd", "03/04/1980", "01001", "Alpha"),
        (11, "Beta Ltd", "29/02/1980", "01002", "Beta"),
    ],
    "customer_retail": [
        (11, "Beta Shop", "15/06/1990", "02001", None),
        (12, "Gamma Shop", "31/02/1975", None, None),
    ],
    "employees": [
        (100, "Employee A", "Sales", "2001-03-01", "1970-12-31", "College", "F"),
        (101, "Employee B", "Sales", "2005-07-15", "1985-01-01", "School", "M"),
        (102, "Employee C", "Manager", "2003-01-10", "unknown", "College", "F"),
    ],
    "regions": [
        ("North", "State A", "City A", "01001"),
        ("North", "State A", "City B", "01002"),
        ("South", "State B", "City C", "02001"),
    ],
    "billing": [
        (1, "North", 1, "2008-04-02 09:00:00", 10, 100),
        (2, "North", 1, "2008-04-02 18:30:00", 10, 101),
        (3, "South", 2, "2009-02-28 12:00:00", 11, 100),
        (4, None, 2, "2009-09-10 08:00:00", 12, 102),
        (5, "West", 3, "2009-04-03 10:00:00", 10, 101),
        (6, "East", 3, "2009-09-11 10:00:00", 10, 100),
        (7, "South", 2, "2009-09-30 23:59:59", 99, 999),
    ],
    "billing_detail": [
        (1, 1, 2),
        (1, 2, 10),
        (2, 1, None),
        (2, 3, 4),
        (3, 2, 100),
        (4, 1, 5),
        (5, 4, 7),
        (5, 9, 3),
        (7, 2, 1),
        (7, 5, 3),
    ],
    "prices": [
        (1, "2008-01-01 00:00:00", "2.00"),
        (2, "2008-01-01 00:00:00", "3.00"),
        (2, "2009-01-01 00:00:00", "4.00"),
        (4, "2009-06-01 00:00:00", "1.50"),
        (5, "2008-01-01 00:00:00", "6.00"),
        (9, "2008-01-01 00:00:00", "10.00"),
    ],
}
