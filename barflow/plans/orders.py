"""Quote, book and order jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barflow.operators import orders as ops
from barflow.plans.tables import table_path
from barflow.sources.books import book_entries, read_order_books, read_order_changes
from barflow.sources.quotes import quotes_flat, read_quote_payloads


def _entries(spark, root):
    return book_entries(read_order_books(spark, table_path(root, "order_books")))


def quote_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Quotes flattened to last price, ask and bid per request."""
    return quotes_flat(read_quote_payloads(spark, table_path(root, "quote_payloads")))


def order_book_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Order and trade book snapshots as one row per entry."""
    return _entries(spark, root)


def order_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The book entry each order change names, in the latest orders book by then."""
    books = read_order_books(spark, table_path(root, "order_books"))
    snapshots = books.where("book = 'orders'").select("snapshot_id", "taken_at")
    return ops.order_lookup(read_order_changes(spark, table_path(root, "order_changes")), snapshots, book_entries(books))


def order_amendments(spark: SparkSession, root: str) -> DataFrame:
    """Each order's type, limit price and quantity after its changes."""
    return ops.order_amendments(read_order_changes(spark, table_path(root, "order_changes")), _entries(spark, root))


# Reference SQL (DuckDB) for the flattened quotes: the first entry only; a
# null or zero ask or bid falls back to the last price.
QUOTES_FLAT_SQL = """
SELECT quote_id, symbol, fetched_at,
  d[1].v.lp AS ltp,
  CASE WHEN d[1].v.ask IS NULL OR d[1].v.ask = 0 THEN d[1].v.lp ELSE d[1].v.ask END AS ask,
  CASE WHEN d[1].v.bid IS NULL OR d[1].v.bid = 0 THEN d[1].v.lp ELSE d[1].v.bid END AS bid
FROM quote_payloads
"""

# Book entries with their 0-based place in the book.
BOOK_ENTRIES_SQL = """
WITH x AS (
  SELECT snapshot_id, account, book, taken_at,
    generate_subscripts(entries, 1) - 1 AS book_pos, unnest(entries) AS e
  FROM order_books
)
SELECT snapshot_id, CAST(book_pos AS INTEGER) AS book_pos, account, book, taken_at,
  e.id AS id, e.alt_id AS alt_id, e.symbol AS symbol, e.side AS side, e.order_type AS order_type,
  e.product_type AS product_type, e.qty AS qty, e.filled_qty AS filled_qty, e.limit_price AS limit_price,
  e.status AS status, e.placed_at AS placed_at, e.message AS message
FROM x
"""

# Each change's order in the latest orders book taken by then (any account):
# the entry of smallest book_pos whose id or alt_id equals the order id.
ORDER_LOOKUP_SQL = f"""
WITH ent AS ({BOOK_ENTRIES_SQL}), snaps AS (
  SELECT snapshot_id, taken_at FROM order_books WHERE book = 'orders'
), req AS (
  SELECT c.seq, c.order_id, (
    SELECT s.snapshot_id FROM snaps s WHERE s.taken_at <= c.changed_at
    ORDER BY s.taken_at DESC, s.snapshot_id DESC LIMIT 1) AS snap
  FROM order_changes c
), m AS (
  SELECT r.seq, e.snapshot_id, e.book_pos, e.id, e.alt_id, e.status,
    row_number() OVER (PARTITION BY r.seq ORDER BY e.book_pos) AS rn
  FROM req r JOIN ent e ON e.snapshot_id = r.snap AND (e.id = r.order_id OR e.alt_id = r.order_id)
)
SELECT r.seq, r.order_id, m.snapshot_id, m.book_pos, m.id AS found_id, m.alt_id AS found_alt_id, m.status
FROM req r LEFT JOIN m ON m.seq = r.seq AND m.rn = 1
"""

# Orders after their changes: per field the latest non-null change by seq,
# else the value in the latest snapshot listing the order.
ORDER_AMENDMENTS_SQL = f"""
WITH ent AS ({BOOK_ENTRIES_SQL}), base AS (
  SELECT id, order_type, limit_price, qty FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY taken_at DESC, snapshot_id DESC, book_pos) AS rn
    FROM ent WHERE book = 'orders' AND id IS NOT NULL
  ) WHERE rn = 1
), ch AS (
  SELECT order_id,
    arg_max(order_type, seq) FILTER (WHERE order_type IS NOT NULL) AS c_type,
    arg_max(limit_price, seq) FILTER (WHERE limit_price IS NOT NULL) AS c_price,
    arg_max(qty, seq) FILTER (WHERE qty IS NOT NULL) AS c_qty
  FROM order_changes GROUP BY order_id
)
SELECT b.id, coalesce(ch.c_type, b.order_type) AS order_type, coalesce(ch.c_price, b.limit_price) AS limit_price,
  coalesce(ch.c_qty, b.qty) AS qty,
  coalesce(ch.c_type IS NOT NULL OR ch.c_price IS NOT NULL OR ch.c_qty IS NOT NULL, false) AS changed
FROM base b LEFT JOIN ch ON ch.order_id = b.id
"""
