"""A small, clean marketplace written as raw tables, with known results.

The rows are made up for the tests. They pass all 29 source checks and pin
the quirks of the marts and reports: a payment count that is the highest
sequence number, two reviews that must not double a payment, a two-minute
delivery that counts as one day, unpaid and undated deliveries, orphan lines
and products, and a volume beyond 32 bits.
"""

import datetime as dt

from marketmart.sources.tables import RAW_SCHEMAS


def ts(s):
    return dt.datetime.fromisoformat(s) if s else None


GOLDEN = {
    "raw_customers": [
        ("c1", "u1", "01001", " sao paulo ", "SP"),
        ("c2", "u1", "20010", "Rio", "RJ "),
    ],
    "raw_geolocation": [
        ("01001", -23.5, -46.5, "sao paulo", "SP"),
        ("01001", -23.5, -46.5, "sao paulo", "SP"),
        ("01001", -22.0, -45.0, "Sao Paulo", "SP"),
        ("20010", None, -43.25, "rio", "RJ"),
    ],
    "raw_orders": [
        ("o1", "c1", " Delivered ", ts("2018-01-01 23:59:00"), ts("2018-01-02 00:00:00"),
         ts("2018-01-02 00:00:00"), ts("2018-01-02 00:01:00"), ts("2018-01-05 00:00:00")),
        ("o2", "c2", "delivered", ts("2018-01-20 10:00:00"), None, ts("2018-01-22 00:00:00"),
         ts("2018-01-30 09:00:00"), ts("2018-01-28 00:00:00")),
        ("o3", "c1", "SHIPPED", ts("2018-02-03 08:00:00"), ts("2018-02-03 09:00:00"),
         ts("2018-02-04 00:00:00"), None, ts("2018-02-15 00:00:00")),
        ("o4", "c2", "delivered", ts("2018-02-10 12:00:00"), None, None, None,
         ts("2018-02-20 00:00:00")),
    ],
    "raw_order_items": [
        ("o1", 1, "p1", "s1", ts("2018-01-03 00:00:00"), 10.00, 2.00),
        ("o1", 2, "p1", "s1", ts("2018-01-03 00:00:00"), 10.00, 2.00),
        ("o2", 1, "p2", "s1", ts("2018-01-23 00:00:00"), 30.00, 6.00),
        ("o3", 1, "p3", "s2", ts("2018-02-05 00:00:00"), 5.00, 2.00),
        ("o4", 1, "p9", "s2", ts("2018-02-12 00:00:00"), 35.00, 5.00),
        ("o9", 1, "p3", "s2", ts("2018-02-12 00:00:00"), 8.00, 1.00),
    ],
    "raw_order_payments": [
        ("o1", 1, " Voucher", 1, 10.00),
        ("o1", 3, "voucher", 4, 20.50),
        ("o3", 1, "boleto", 1, 7.00),
        ("o4", 2, "credit_card", 2, 40.00),
    ],
    "raw_order_reviews": [
        ("r1", "o1", 5, " great ", None, None, None),
        ("r2", "o1", 4, None, None, None, None),
        ("r1", "o2", 3, None, "late, but fine", None, None),
    ],
    "raw_products": [
        ("p1", " toys ", 5, 50, 1, 100, 10, 10, 10),
        ("p2", "toys", 5, 50, 1, 400, 20, 10, None),
        ("p3", None, None, None, None, 50, 2000, 2000, 2000),
        ("p4", "Toys", 5, 50, 1, 10, 1, 1, 1),
    ],
    "raw_sellers": [
        ("s1", "01001", " sao paulo ", "SP"),
        ("s2", "20010", "rio", "RJ "),
        ("s3", "20010", "rio", "RJ"),
    ],
}


def write_tables(spark, folder, tables=None):
    """Write the tables (default: the golden ones) as ``<name>.parquet`` under ``folder``."""
    for name, rows in (tables or GOLDEN).items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.mode("overwrite") \
            .parquet(f"{folder}/{name}.parquet")
    return folder
