"""Reference SQL (DuckDB dialect) stating what each exact job returns.

Each constant is a complete query over the raw tables, registered as views named
``receipt_lines``, ``product_master`` and ``store_master``. The tests run them
with DuckDB and compare with the Spark jobs of the same name. Doubles are formed
the same way in both engines (exact decimal sums, then one division), so results
agree to the last bit.
"""

from __future__ import annotations

# Edge white space removed by store-name cleaning (RE2 and Java regex alike).
_EDGE = r"'^[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$'"


def _clean(col: str) -> str:
    stripped = f"regexp_replace({col}, {_EDGE}, '', 'g')"
    return f"CASE WHEN lower({stripped}) = 'miller''s wharf' THEN 'Miller''s Wharf' ELSE {stripped} END"


_SLOT = ("CASE WHEN h BETWEEN 5 AND 11 THEN 'Morning' WHEN h BETWEEN 12 AND 16 THEN 'Afternoon' "
         "WHEN h BETWEEN 17 AND 20 THEN 'Evening' ELSE 'Night' END")
_SLOT_ORDER = ("CASE time_slot WHEN 'Morning' THEN 1 WHEN 'Afternoon' THEN 2 WHEN 'Evening' THEN 3 "
               "WHEN 'Night' THEN 4 END")
_RAW_COLS = ("transaction_id, line_no, transaction_ts, store_id, store_location, product_id, product_detail, "
             "product_category, product_type, transaction_qty, unit_price, note, received_ts")
_TIEBREAK = "received_ts NULLS LAST"
_REVENUE = "CAST(CAST(transaction_qty AS DECIMAL(20,0)) * unit_price AS DECIMAL(38,2))"

# Clean sale lines: valid rows, first copy per line, cleaned store, derived features.
SALE_LINES = f"""
sale_lines AS (
  SELECT transaction_id, line_no, transaction_ts, store_id, {_clean('store_location')} AS store_location,
         product_id, product_detail, product_category, product_type, transaction_qty, unit_price, note,
         received_ts, {_REVENUE} AS revenue, CAST(h AS INTEGER) AS hour, {_SLOT} AS time_slot
  FROM (
    SELECT *, hour(transaction_ts) AS h,
           row_number() OVER (PARTITION BY transaction_id, line_no ORDER BY {_TIEBREAK}) AS rn
    FROM receipt_lines WHERE transaction_ts IS NOT NULL AND unit_price IS NOT NULL
  ) WHERE rn = 1
)"""

_KEYS = "product_id, product_detail, product_category, product_type"
_KEYED = ("product_id IS NOT NULL AND product_detail IS NOT NULL AND product_category IS NOT NULL "
          "AND product_type IS NOT NULL")

# Product rows of all sale lines.
PRODUCTS = f"""
products AS (
  SELECT {_KEYS}, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, CAST(sum(transaction_qty) AS BIGINT) AS units,
         count(*) AS transactions
  FROM sale_lines WHERE {_KEYED} GROUP BY ALL
)"""

_REV_ORDER = "revenue DESC, product_id, product_detail, product_category, product_type"

# Product rows with revenue order statistics.
RANKED = f"""
ranked AS (
  SELECT *, row_number() OVER (ORDER BY {_REV_ORDER}) AS position,
         dense_rank() OVER (ORDER BY revenue DESC) AS revenue_rank,
         sum(revenue) OVER (ORDER BY {_REV_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_revenue,
         sum(revenue) OVER () AS total_revenue, count(*) OVER () AS product_rows
  FROM products
)"""


def _ratio(a: str, b: str) -> str:
    return f"CASE WHEN {b} IS NULL OR CAST({b} AS DOUBLE) = 0 THEN 0.0 ELSE CAST({a} AS DOUBLE) / CAST({b} AS DOUBLE) END"


def _median(table: str, col: str, cents: bool) -> str:
    v = f"CAST(round({col} * 100) AS BIGINT)" if cents else col
    scale = " / 100.0" if cents else ""
    return f"""(SELECT CASE WHEN count(*) = 0 THEN 0.0 ELSE (sum(v) / 2.0){scale} / (count(*) / 2.0) END FROM (
        SELECT {v} AS v, row_number() OVER (ORDER BY {col}) AS p, count(*) OVER () AS n FROM {table}
      ) WHERE p = (n + 1) // 2 OR p = n // 2 + 1)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


INGEST_RECEIPT_LINES = _with(SALE_LINES) + "\nSELECT * FROM sale_lines"

FILTER_SALES = INGEST_RECEIPT_LINES

DEDUPE_RECEIPT_LINES = f"""
SELECT {_RAW_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id, line_no ORDER BY {_TIEBREAK}) AS rn FROM receipt_lines
) WHERE rn = 1"""

DERIVE_SALES_FEATURES = f"""
SELECT {_RAW_COLS}, {_REVENUE} AS revenue, CAST(h AS INTEGER) AS hour, {_SLOT} AS time_slot
FROM (SELECT *, hour(transaction_ts) AS h FROM receipt_lines
      WHERE transaction_ts IS NOT NULL AND unit_price IS NOT NULL)"""

STORE_NAME_CLEANING = f"""
SELECT store_location AS raw_location, {_clean('store_location')} AS clean_location, count(*) AS raw_rows
FROM receipt_lines WHERE store_location IS NOT NULL GROUP BY store_location"""

REJECTED_LINE_COUNTS = f"""
WITH m AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id, line_no ORDER BY {_TIEBREAK}) AS rn FROM receipt_lines
), c AS (
  SELECT count(*) FILTER (WHERE rn > 1) AS duplicate_copy,
         count(*) FILTER (WHERE transaction_ts IS NULL) AS missing_ts,
         count(*) FILTER (WHERE transaction_ts IS NOT NULL AND unit_price IS NULL) AS missing_price,
         count(*) FILTER (WHERE rn = 1 AND transaction_ts IS NOT NULL AND unit_price IS NOT NULL) AS accepted
  FROM m
)
SELECT 'duplicate_copy' AS reason, duplicate_copy AS rows FROM c
UNION ALL SELECT 'missing_ts', missing_ts FROM c
UNION ALL SELECT 'missing_price', missing_price FROM c
UNION ALL SELECT 'accepted', accepted FROM c"""

LOAD_PRODUCT_MASTER = """
SELECT product_id, product_detail, product_category, product_type, list_price, abc_class, segment, launched_on
FROM product_master"""

LOAD_STORE_MASTER = f"""
SELECT store_id, {_clean('store_location')} AS store_location, city, opened_on FROM store_master"""

FILTER_OPTIONS = _with(SALE_LINES) + """
SELECT 'store' AS dimension, v AS value, row_number() OVER (ORDER BY v) AS ordinal
FROM (SELECT DISTINCT store_location AS v FROM sale_lines WHERE store_location IS NOT NULL)
UNION ALL
SELECT 'category', v, row_number() OVER (ORDER BY v)
FROM (SELECT DISTINCT product_category AS v FROM sale_lines WHERE product_category IS NOT NULL)"""

AVAILABLE_TYPES = _with(SALE_LINES) + """
SELECT product_type, row_number() OVER (ORDER BY product_type) AS ordinal
FROM (SELECT DISTINCT product_type FROM sale_lines WHERE product_type IS NOT NULL)"""

SELECTION_HAS_ROWS = _with(SALE_LINES) + "\nSELECT count(*) > 0 AS has_rows FROM sale_lines"

SELECTION_VS_TOTAL = _with(SALE_LINES) + f"""
SELECT s AS selected_revenue, s AS total_revenue, n AS selected_lines, n AS total_lines,
       u AS selected_units, u AS total_units, {_ratio('s', 's')} AS revenue_share
FROM (SELECT CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,2)) AS s, count(*) AS n,
             CAST(coalesce(sum(transaction_qty), 0) AS BIGINT) AS u FROM sale_lines)"""

PRODUCT_ROLLUP = _with(SALE_LINES, PRODUCTS) + "\nSELECT * FROM products"

SALES_KPIS = _with(SALE_LINES) + f"""
SELECT total_revenue, products, lines, units, {_ratio('total_revenue', 'lines')} AS avg_order_value
FROM (SELECT CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,2)) AS total_revenue,
             count(DISTINCT product_id) AS products, count(*) AS lines,
             CAST(coalesce(sum(transaction_qty), 0) AS BIGINT) AS units FROM sale_lines)"""

REVENUE_BY_CATEGORY = _with(SALE_LINES) + """
SELECT product_category, revenue, row_number() OVER (ORDER BY revenue DESC, product_category) AS ordinal
FROM (SELECT product_category, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue FROM sale_lines
      WHERE product_category IS NOT NULL GROUP BY ALL)"""

REVENUE_BY_STORE = _with(SALE_LINES) + f"""
SELECT store_location, revenue, {_ratio('revenue', 'sum(revenue) OVER ()')} AS share,
       row_number() OVER (ORDER BY revenue DESC, store_location) AS ordinal
FROM (SELECT store_location, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue FROM sale_lines
      WHERE store_location IS NOT NULL GROUP BY ALL)"""

REVENUE_BY_HOUR = _with(SALE_LINES) + """
SELECT hour, printf('%02d:00', hour) AS label, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
FROM sale_lines WHERE hour IS NOT NULL GROUP BY hour"""

REVENUE_BY_TIME_SLOT = _with(SALE_LINES) + f"""
SELECT time_slot, CAST({_SLOT_ORDER} AS INTEGER) AS slot_order, revenue
FROM (SELECT time_slot, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue FROM sale_lines GROUP BY ALL)"""

_LABELLED = f"""
labelled AS (SELECT p.*, m.abc_class, m.segment FROM products p LEFT JOIN product_master m USING (product_id))"""

REVENUE_BY_ABC_CLASS = _with(SALE_LINES, PRODUCTS, _LABELLED) + """
SELECT abc_class, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, count(*) AS products
FROM labelled WHERE abc_class IS NOT NULL GROUP BY abc_class"""

REVENUE_BY_SEGMENT = _with(SALE_LINES, PRODUCTS, _LABELLED) + """
SELECT segment, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, count(*) AS products
FROM labelled WHERE segment IS NOT NULL GROUP BY segment"""

ATTACH_STATIC_LABELS = _with(SALE_LINES, PRODUCTS, _LABELLED) + "\nSELECT * FROM labelled"


BREAKDOWN_LEADERS = _with(
    SALE_LINES, PRODUCTS, _LABELLED,
    """cat AS (SELECT product_category AS l, sum(revenue) AS revenue FROM sale_lines
               WHERE product_category IS NOT NULL GROUP BY 1)""",
    """sto AS (SELECT store_location AS l, sum(revenue) AS revenue FROM sale_lines
               WHERE store_location IS NOT NULL GROUP BY 1)""",
    """slo AS (SELECT time_slot AS l, sum(revenue) AS revenue FROM sale_lines GROUP BY 1)""",
    """abc AS (SELECT abc_class AS l, sum(revenue) AS revenue FROM labelled WHERE abc_class IS NOT NULL GROUP BY 1)""",
    """seg AS (SELECT segment AS l, sum(revenue) AS revenue FROM labelled WHERE segment IS NOT NULL GROUP BY 1)""",
) + "\n" + "\nUNION ALL".join(
    f"""
SELECT '{name}' AS breakdown, CAST(arg_min(l, (-revenue, l)) AS VARCHAR) AS leader,
       CAST(max(revenue) AS DOUBLE) AS value, 100.0 * {_ratio('max(revenue)', 'sum(revenue)')} AS pct
FROM {src} HAVING count(*) > 0"""
    for name, src in (("category", "cat"), ("store", "sto"), ("time_slot", "slo"), ("abc_class", "abc"),
                      ("segment", "seg"))
) + f"""
UNION ALL
SELECT 'product_revenue', (SELECT product_detail FROM products ORDER BY {_REV_ORDER} LIMIT 1),
       CAST(max(revenue) AS DOUBLE), 100.0 * {_ratio('max(revenue)', 'sum(revenue)')} FROM products HAVING count(*) > 0
UNION ALL
SELECT 'product_units',
       (SELECT product_detail FROM products ORDER BY units DESC, revenue DESC, {_KEYS} LIMIT 1),
       CAST(max(units) AS DOUBLE), 100.0 * {_ratio('max(units)', 'sum(units)')} FROM products HAVING count(*) > 0"""

PEAK_HOUR = _with(SALE_LINES) + """
SELECT hour, printf('%02d:00', hour) AS label, revenue FROM (
  SELECT hour, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue FROM sale_lines GROUP BY hour
) ORDER BY revenue DESC, hour LIMIT 1"""

_STORE_ROWS = f"""
srows AS (
  SELECT store_location, {_KEYS}, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
         CAST(sum(transaction_qty) AS BIGINT) AS units
  FROM sale_lines WHERE store_location IS NOT NULL AND {_KEYED} GROUP BY ALL
), sranked AS (
  SELECT *, sum(revenue) OVER (PARTITION BY store_location) AS total,
         dense_rank() OVER (PARTITION BY store_location ORDER BY revenue DESC) AS revenue_rank,
         dense_rank() OVER (PARTITION BY store_location ORDER BY units DESC) AS volume_rank,
         row_number() OVER (PARTITION BY store_location ORDER BY {_REV_ORDER}) AS position,
         sum(revenue) OVER (PARTITION BY store_location ORDER BY {_REV_ORDER}
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
  FROM srows
)"""

STORE_PRODUCT_RANKING = _with(SALE_LINES, _STORE_ROWS) + f"""
SELECT store_location, {_KEYS}, revenue, units, {_ratio('revenue', 'total')} AS store_pct, revenue_rank,
       volume_rank, position, {_ratio('cum', 'total')} AS cum_pct FROM sranked"""


def _abc(cum: str, total: str) -> str:
    return (f"CASE WHEN {total} = 0 OR {cum} <= {total} * 0.70 THEN 'A' "
            f"WHEN {cum} <= {total} * 0.90 THEN 'B' ELSE 'C' END")


STORE_ABC_CLASSES = _with(SALE_LINES, _STORE_ROWS) + f"""
SELECT store_location, abc_class, count(*) AS products, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
       {_ratio('sum(revenue)', 'any_value(total)')} AS revenue_pct
FROM (SELECT *, {_abc('cum', 'total')} AS abc_class FROM sranked) GROUP BY store_location, abc_class"""

CATEGORY_PARETO = _with(SALE_LINES, PRODUCTS) + """
, c AS (
  SELECT *, sum(revenue) OVER (PARTITION BY product_category ORDER BY revenue DESC, product_id, product_detail,
                               product_type ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         sum(revenue) OVER (PARTITION BY product_category) AS total,
         row_number() OVER (PARTITION BY product_category ORDER BY revenue DESC, product_id, product_detail,
                            product_type) AS position,
         count(*) OVER (PARTITION BY product_category) AS n
  FROM products
)
SELECT product_category, count(*) AS products, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
       CAST(CASE WHEN sum(revenue) = 0 THEN count(*)
                 ELSE least(count(*), count(*) FILTER (WHERE cum <= total * 0.80) + 1) END AS BIGINT) AS needed,
       CAST(greatest(1, round_even(CAST(count(*) AS DECIMAL(20,0)) * 0.20, 0)) AS BIGINT) AS k,
       """ + _ratio("sum(revenue) FILTER (WHERE position <= greatest(1, round_even(CAST(n AS DECIMAL(20,0)) * 0.20, 0)))",
                    "sum(revenue)") + """ AS top_share
FROM c GROUP BY product_category"""

STORE_HOUR_REVENUE = _with(SALE_LINES) + """
, cells AS (
  SELECT store_location, hour, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, count(*) AS lines
  FROM sale_lines WHERE store_location IS NOT NULL GROUP BY ALL
)
SELECT store_location, hour, revenue, lines,
       hour = first_value(hour) OVER (PARTITION BY store_location ORDER BY revenue DESC, hour) AS is_peak
FROM cells"""

CATEGORY_TIME_SLOT_REVENUE = _with(SALE_LINES) + f"""
SELECT product_category, time_slot, CAST({_SLOT_ORDER} AS INTEGER) AS slot_order, revenue,
       {_ratio('revenue', 'sum(revenue) OVER (PARTITION BY product_category)')} AS share
FROM (SELECT product_category, time_slot, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue FROM sale_lines
      WHERE product_category IS NOT NULL GROUP BY ALL)"""

HALF_YEAR_RANK_CHANGE = _with(SALE_LINES) + """
, per AS (
  SELECT CASE WHEN transaction_ts < TIMESTAMP '2025-07-01 00:00:00' THEN 1 ELSE 2 END AS half, product_id,
         CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
  FROM sale_lines WHERE product_id IS NOT NULL GROUP BY ALL
), r AS (SELECT *, dense_rank() OVER (PARTITION BY half ORDER BY revenue DESC) AS rk FROM per)
SELECT product_id,
       coalesce(max(revenue) FILTER (WHERE half = 1), 0)::DECIMAL(38,2) AS h1_revenue,
       coalesce(max(revenue) FILTER (WHERE half = 2), 0)::DECIMAL(38,2) AS h2_revenue,
       max(rk) FILTER (WHERE half = 1) AS h1_rank, max(rk) FILTER (WHERE half = 2) AS h2_rank,
       max(rk) FILTER (WHERE half = 1) - max(rk) FILTER (WHERE half = 2) AS rank_change
FROM r GROUP BY product_id"""

PRODUCT_NAME_CONFLICTS = _with(SALE_LINES) + f"""
, ids AS (SELECT * FROM sale_lines WHERE product_id IS NOT NULL)
, v AS (SELECT product_id, count(*) AS variants FROM (SELECT DISTINCT {_KEYS} FROM ids WHERE {_KEYED})
        GROUP BY product_id HAVING count(*) >= 2)
, f AS (SELECT product_id, count(*) AS lines,
               arg_min(product_detail, (transaction_ts, transaction_id, line_no)) AS first_seen_detail
        FROM ids GROUP BY product_id)
SELECT v.product_id, variants, lines, first_seen_detail, m.product_detail AS master_detail
FROM v JOIN f USING (product_id) LEFT JOIN product_master m USING (product_id)"""

_DELAY = "((epoch_us(received_ts) - epoch_us(transaction_ts)) // 1000000)"

LATE_LINE_REPORT = _with(SALE_LINES) + f"""
SELECT store_id, CAST(transaction_ts AS DATE) AS sale_date, count(*) AS lines,
       count(*) FILTER (WHERE {_DELAY} > 3600) AS late_lines,
       CAST(coalesce(sum(revenue) FILTER (WHERE {_DELAY} > 3600), 0) AS DECIMAL(38,2)) AS late_revenue,
       CAST(max({_DELAY}) AS BIGINT) AS max_delay_seconds
FROM sale_lines GROUP BY ALL"""

MASTER_COVERAGE = _with(SALE_LINES) + """
, sold AS (SELECT product_id, count(*) AS sold_lines, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
           FROM sale_lines WHERE product_id IS NOT NULL GROUP BY ALL)
, m AS (SELECT product_id, abc_class IS NOT NULL AND segment IS NOT NULL AS lab FROM product_master)
SELECT coalesce(s.product_id, m.product_id) AS product_id, m.product_id IS NOT NULL AS in_master,
       coalesce(sold_lines, 0) AS sold_lines, coalesce(revenue, 0)::DECIMAL(38,2) AS revenue,
       m.product_id IS NOT NULL AND coalesce(lab, false) AS labelled,
       CASE WHEN m.product_id IS NULL THEN 'missing' WHEN coalesce(sold_lines, 0) = 0 THEN 'unsold'
            WHEN NOT coalesce(lab, false) THEN 'unlabelled' ELSE 'ok' END AS status
FROM sold s FULL OUTER JOIN m ON s.product_id = m.product_id"""

_MEDIANS = f"""
med AS (SELECT {_median('products', 'units', False)} AS median_units,
               {_median('products', 'revenue', True)} AS median_revenue)"""


def _segment(u: str, r: str) -> str:
    return (f"CASE WHEN {u} AND {r} THEN 'Hero' WHEN {r} THEN 'Premium' WHEN {u} THEN 'Long Tail' "
            f"ELSE 'Underperforming' END")


_LIVE = f"""
live AS (
  SELECT r.*, {_abc('cum_revenue', 'total_revenue')} AS live_abc,
         {_segment('units >= median_units', 'revenue >= median_revenue')} AS live_segment
  FROM ranked r, med
)"""

LIVE_VS_STORED_LABELS = _with(SALE_LINES, PRODUCTS, RANKED, _MEDIANS, _LIVE) + f"""
SELECT {_KEYS}, m.abc_class AS stored_abc, live_abc, m.segment AS stored_segment, live_segment,
       m.abc_class IS NULL OR m.segment IS NULL OR m.abc_class <> live_abc OR m.segment <> live_segment AS changed
FROM live LEFT JOIN (SELECT product_id, abc_class, segment FROM product_master) m USING (product_id)"""

BUILD_PRODUCT_SUMMARY = _with(
    SALE_LINES,
    f"""products AS (
  SELECT {_KEYS}, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, CAST(sum(transaction_qty) AS BIGINT) AS units,
         count(*) AS transaction_count, CAST(sum(unit_price) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS avg_unit_price
  FROM sale_lines WHERE {_KEYED} GROUP BY ALL
)""", RANKED, _MEDIANS, _LIVE) + f"""
SELECT {_KEYS}, revenue AS total_revenue, units AS total_qty, transaction_count, avg_unit_price,
       CASE WHEN units <> 0 THEN CAST(revenue AS DOUBLE) / CAST(units AS DOUBLE) END AS revenue_per_unit,
       round_even(100.0 * {_ratio('revenue', 'total_revenue')}, 4) AS revenue_pct, live_abc AS abc_class,
       revenue_rank, dense_rank() OVER (ORDER BY units DESC) AS volume_rank, live_segment AS segment
FROM live"""

BUILD_STORE_SUMMARY = _with(SALE_LINES) + f"""
SELECT store_id, store_location, total_revenue, total_qty, transaction_count,
       {_ratio('total_revenue', 'transaction_count')} AS avg_order_value,
       round_even(100.0 * {_ratio('total_revenue', 'sum(total_revenue) OVER ()')}, 2) AS revenue_share_pct
FROM (SELECT store_id, store_location, CAST(sum(revenue) AS DECIMAL(38,2)) AS total_revenue,
             CAST(sum(transaction_qty) AS BIGINT) AS total_qty, count(*) AS transaction_count
      FROM sale_lines WHERE store_location IS NOT NULL GROUP BY ALL)"""

PRODUCT_PERFORMANCE = _with(SALE_LINES, PRODUCTS, RANKED) + f"""
SELECT {_KEYS}, revenue, units, transactions,
       CASE WHEN units <> 0 THEN CAST(revenue AS DOUBLE) / CAST(units AS DOUBLE) END AS avg_price,
       m.abc_class, m.segment, {_ratio('revenue', 'total_revenue')} AS revenue_pct, revenue_rank,
       {_ratio('cum_revenue', 'total_revenue')} AS cum_revenue_pct,
       dense_rank() OVER (ORDER BY units DESC) AS volume_rank,
       dense_rank() OVER (ORDER BY units DESC) - revenue_rank AS rank_delta, position
FROM ranked LEFT JOIN (SELECT product_id, abc_class, segment FROM product_master) m USING (product_id)"""

SEARCH_PRODUCTS = f"SELECT * FROM ({PRODUCT_PERFORMANCE}) WHERE regexp_matches(product_detail, '(?i)^house')"

EXECUTIVE_SUMMARY = _with(SALE_LINES, PRODUCTS, _MEDIANS) + """
, cat AS (SELECT product_category AS l, CAST(sum(revenue) AS DECIMAL(38,2)) AS r FROM sale_lines
          WHERE product_category IS NOT NULL GROUP BY 1)
, sto AS (SELECT store_location AS l, CAST(sum(revenue) AS DECIMAL(38,2)) AS r FROM sale_lines
          WHERE store_location IS NOT NULL GROUP BY 1)
, hr AS (SELECT hour AS l, sum(revenue) AS r FROM sale_lines GROUP BY 1)
SELECT (SELECT CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,2)) FROM sale_lines) AS total_revenue,
       (SELECT count(*) FROM sale_lines) AS lines,
       (SELECT count(DISTINCT product_id) FROM sale_lines) AS products,
       (SELECT arg_min(l, (-r, l)) FROM cat) AS top_category,
       (SELECT coalesce(max(r), 0) FROM cat) AS top_category_revenue,
       100.0 * (SELECT """ + _ratio("max(r)", "sum(r)") + """ FROM cat) AS top_category_pct,
       (SELECT arg_min(l, (-r, l)) FROM sto) AS top_store,
       (SELECT coalesce(max(r), 0) FROM sto) AS top_store_revenue,
       100.0 * (SELECT """ + _ratio("max(r)", "sum(r)") + """ FROM sto) AS top_store_pct,
       (SELECT CAST(arg_min(l, (-r, l)) AS INTEGER) FROM hr) AS peak_hour,
       median_units, median_revenue
FROM med"""

TOP_PRODUCTS_IN_SELECTION = _with(SALE_LINES, PRODUCTS, RANKED) + f"""
SELECT position, {_KEYS}, revenue, {_ratio('revenue', 'total_revenue')} AS revenue_pct, revenue_rank
FROM ranked WHERE position <= 10"""

_TOPK = "greatest(1, round_even(CAST(product_rows AS DECIMAL(20,0)) * 0.20, 0))"

PORTFOLIO_SUMMARY = _with(SALE_LINES, PRODUCTS, RANKED, _LABELLED.replace("products p", "ranked p"), _MEDIANS) + f"""
SELECT count(*) AS products,
       CAST(CASE WHEN count(*) = 0 THEN 0 WHEN coalesce(any_value(total_revenue), 0) = 0 THEN count(*)
                 ELSE least(count(*), count(*) FILTER (WHERE cum_revenue <= total_revenue * 0.80) + 1) END
            AS BIGINT) AS products_to_80,
       CAST(greatest(1, round_even(CAST(count(*) AS DECIMAL(20,0)) * 0.20, 0)) AS BIGINT) AS top_k,
       {_ratio(f'sum(revenue) FILTER (WHERE position <= {_TOPK})', 'any_value(total_revenue)')} AS top_k_share,
       count(*) FILTER (WHERE abc_class = 'A') AS a_count, count(*) FILTER (WHERE abc_class = 'C') AS c_count,
       count(*) FILTER (WHERE segment = 'Hero') AS hero, count(*) FILTER (WHERE segment = 'Premium') AS premium,
       count(*) FILTER (WHERE segment = 'Long Tail') AS long_tail,
       count(*) FILTER (WHERE segment = 'Underperforming') AS underperforming,
       (SELECT median_units FROM med) AS median_units, (SELECT median_revenue FROM med) AS median_revenue
FROM labelled"""

SEGMENT_COUNTS = _with(SALE_LINES, PRODUCTS, _LABELLED) + """
SELECT s.segment, CAST(s.seg_order AS INTEGER) AS seg_order, count(l.segment) AS products
FROM (VALUES ('Hero', 1), ('Premium', 2), ('Long Tail', 3), ('Underperforming', 4)) s(segment, seg_order)
LEFT JOIN labelled l ON l.segment = s.segment GROUP BY s.segment, s.seg_order"""

ABC_CLASS_COUNTS = _with(SALE_LINES, PRODUCTS, _LABELLED) + """
SELECT count(*) FILTER (WHERE abc_class = 'A') AS a_products, count(*) FILTER (WHERE abc_class = 'C') AS c_products
FROM labelled"""

PARETO_CURVE = _with(SALE_LINES, PRODUCTS, RANKED) + f"""
SELECT position, product_id, product_detail, revenue, 100.0 * {_ratio('cum_revenue', 'total_revenue')} AS cum_pct
FROM ranked"""

PRODUCTS_TO_REACH_SHARE = _with(SALE_LINES, PRODUCTS, RANKED) + """
SELECT CAST(CASE WHEN count(*) = 0 THEN 0 WHEN any_value(total_revenue) = 0 THEN count(*)
                 ELSE least(count(*), count(*) FILTER (WHERE cum_revenue <= total_revenue * 0.80) + 1) END
            AS BIGINT) AS needed, count(*) AS products
FROM ranked"""

TOP_FRACTION_SHARE = _with(SALE_LINES, PRODUCTS, RANKED) + f"""
SELECT CAST(greatest(1, round_even(CAST(count(*) AS DECIMAL(20,0)) * 0.20, 0)) AS BIGINT) AS k,
       {_ratio(f'sum(revenue) FILTER (WHERE position <= {_TOPK})', 'any_value(total_revenue)')} AS share
FROM ranked"""

POPULARITY_VS_REVENUE = _with(SALE_LINES, PRODUCTS, _LABELLED, _MEDIANS) + f"""
SELECT {_KEYS}, units, revenue, segment, median_units, median_revenue FROM labelled, med"""

CLASSIFY_ABC = _with(SALE_LINES, PRODUCTS, RANKED) + f"""
SELECT {_KEYS}, revenue, {_ratio('cum_revenue', 'total_revenue')} AS cum_share,
       {_abc('cum_revenue', 'total_revenue')} AS abc_class FROM ranked"""

SEGMENT_PRODUCTS = _with(SALE_LINES, PRODUCTS, _MEDIANS) + f"""
SELECT {_KEYS}, units, revenue, {_segment('units >= median_units', 'revenue >= median_revenue')} AS segment
FROM products, med"""

REVENUE_SHARE = _with(SALE_LINES, PRODUCTS, RANKED) + f"""
SELECT {_KEYS}, revenue, {_ratio('revenue', 'total_revenue')} AS revenue_pct FROM ranked"""

REVENUE_RANK = _with(SALE_LINES, PRODUCTS, RANKED) + f"""
SELECT {_KEYS}, revenue, revenue_rank, position FROM ranked"""

CUMULATIVE_REVENUE_SHARE = _with(SALE_LINES, PRODUCTS, RANKED) + f"""
SELECT {_KEYS}, revenue, CAST(cum_revenue AS DECIMAL(38,2)) AS cum_revenue,
       {_ratio('cum_revenue', 'total_revenue')} AS cum_revenue_pct FROM ranked"""

VOLUME_RANK = _with(SALE_LINES, PRODUCTS) + f"""
SELECT {_KEYS}, units, dense_rank() OVER (ORDER BY units DESC) AS volume_rank FROM products"""

TOP_BY_REVENUE = _with(SALE_LINES, PRODUCTS, RANKED) + f"""
SELECT position, {_KEYS}, revenue, units, revenue_rank FROM ranked WHERE position <= 10"""

TOP_BY_VOLUME = _with(SALE_LINES, PRODUCTS) + f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY units DESC, revenue DESC, {_KEYS}) AS position, {_KEYS}, units, revenue,
         dense_rank() OVER (ORDER BY units DESC) AS volume_rank FROM products
) WHERE position <= 10"""

BOTTOM_BY_REVENUE = _with(SALE_LINES, PRODUCTS) + f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY revenue, {_KEYS}) AS position, {_KEYS}, revenue, units FROM products
) WHERE position <= 10"""

BOTTOM_REVENUE_TOTAL = f"""
SELECT count(*) AS products, CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,2)) AS revenue
FROM ({BOTTOM_BY_REVENUE})"""

PRODUCT_MEDIANS = _with(SALE_LINES, PRODUCTS, _MEDIANS) + "\nSELECT median_units, median_revenue FROM med"

MERGE_PRODUCT_SUMMARY = _with(SALE_LINES, PRODUCTS) + f"""
SELECT {_KEYS}, revenue AS total_revenue, units AS total_qty, transactions AS transaction_count FROM products"""

# Final results of the streaming jobs, once the whole feed has arrived.
STREAM_INGEST_RECEIPT_LINES = INGEST_RECEIPT_LINES

STREAM_SALES_KPIS = SALES_KPIS

STREAM_PRODUCT_ROLLUP = PRODUCT_ROLLUP

STREAM_TOP_PRODUCTS = _with(SALE_LINES, PRODUCTS, RANKED) + f"""
SELECT position, {_KEYS}, revenue, units FROM ranked WHERE position <= 10"""

_WITHIN_ALLOWANCE = f"{_DELAY} <= 40 * 86400"

STREAM_STORE_HOURLY_REVENUE = _with(SALE_LINES) + f"""
SELECT store_id, date_trunc('hour', transaction_ts) AS window_start, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
       count(*) AS lines
FROM sale_lines WHERE {_WITHIN_ALLOWANCE} GROUP BY ALL"""

STREAM_DAILY_STORE_SLOT_REVENUE = _with(SALE_LINES) + f"""
SELECT store_id, CAST(transaction_ts AS DATE) AS sale_date, time_slot, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
       count(*) AS lines
FROM sale_lines WHERE {_WITHIN_ALLOWANCE} GROUP BY ALL"""

STREAM_LATE_LINES = _with(SALE_LINES) + f"""
SELECT transaction_id, line_no, store_id, transaction_ts, received_ts, CAST({_DELAY} AS BIGINT) AS delay_seconds,
       revenue
FROM sale_lines WHERE {_DELAY} > 3600"""

REVENUE_BY_WEEK = _with(SALE_LINES) + """
SELECT store_location, CAST(date_trunc('week', transaction_ts) AS DATE) AS week_start,
       CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, count(*) AS lines
FROM sale_lines WHERE store_location IS NOT NULL GROUP BY ALL"""

# A price's period is a run of the product's sale dates that all have a line at that price.
PRODUCT_PRICE_CHANGES = _with(SALE_LINES) + """
SELECT product_id, unit_price, min(day) AS first_date, max(day) AS last_date, CAST(sum(n) AS BIGINT) AS lines
FROM (SELECT *, turn - row_number() OVER (PARTITION BY product_id, unit_price ORDER BY day) AS period
      FROM (SELECT product_id, unit_price, day, n, dense_rank() OVER (PARTITION BY product_id ORDER BY day) AS turn
            FROM (SELECT product_id, unit_price, CAST(transaction_ts AS DATE) AS day, count(*) AS n
                  FROM sale_lines WHERE product_id IS NOT NULL GROUP BY ALL)))
GROUP BY product_id, unit_price, period"""

STORE_SUMMARY_VS_MASTER = _with(SALE_LINES) + f"""
, named AS (SELECT store_id, store_location, count(*) AS n, sum(revenue) AS revenue FROM sale_lines
            WHERE store_location IS NOT NULL GROUP BY ALL),
masters AS (SELECT store_id, {_clean('store_location')} AS master_location FROM store_master),
ids AS (SELECT store_id FROM sale_lines UNION SELECT store_id FROM store_master)
SELECT *, CASE WHEN store_id NOT IN (SELECT store_id FROM masters) THEN 'unknown_store'
               WHEN transaction_count + unnamed_lines = 0 THEN 'no_lines'
               WHEN EXISTS (FROM named WHERE named.store_id = r.store_id AND named.store_location IS DISTINCT FROM r.master_location)
               THEN 'name_differs' ELSE 'ok' END AS status
FROM (SELECT store_id, (SELECT any_value(master_location) FROM masters m WHERE m.store_id = i.store_id) AS master_location,
             (SELECT count(*) FROM named n WHERE n.store_id = i.store_id) AS summary_names,
             (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM named n WHERE n.store_id = i.store_id) AS transaction_count,
             (SELECT CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,2)) FROM named n WHERE n.store_id = i.store_id) AS total_revenue,
             (SELECT count(*) FROM sale_lines s WHERE s.store_id = i.store_id AND store_location IS NULL) AS unnamed_lines
      FROM ids i) r"""

DASHBOARD_CUBE = _with(SALE_LINES) + """
SELECT store_location, product_id, product_detail, product_category, product_type, hour, time_slot,
       CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, CAST(sum(transaction_qty) AS BIGINT) AS units, count(*) AS lines
FROM sale_lines GROUP BY ALL"""

PRODUCTS_BOUGHT_TOGETHER = _with(SALE_LINES) + """
, held AS (SELECT DISTINCT transaction_id, product_id FROM sale_lines WHERE product_id IS NOT NULL AND transaction_qty > 0),
each AS (SELECT product_id, count(*) AS n FROM held GROUP BY ALL),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS receipts_both
          FROM held a JOIN held b ON a.transaction_id = b.transaction_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, receipts_both, a.n AS receipts_a, b.n AS receipts_b,
       receipts_both::DOUBLE * (SELECT count(DISTINCT transaction_id) FROM held) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN each a ON a.product_id = product_a JOIN each b ON b.product_id = product_b"""

REPAIR_REJECTED_LINES = _with(SALE_LINES) + f"""
, rejected AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id, line_no ORDER BY {_TIEBREAK}) AS rn
                 FROM receipt_lines ANTI JOIN sale_lines USING (transaction_id, line_no)) WHERE rn = 1),
timed AS (
  SELECT * REPLACE (coalesce(transaction_ts, (SELECT min(o.transaction_ts) FROM receipt_lines o
                                              WHERE o.transaction_id = r.transaction_id)) AS transaction_ts) FROM rejected r),
priced AS (
  SELECT * REPLACE (coalesce(unit_price, (SELECT arg_max(s.unit_price, (s.transaction_ts, s.transaction_id, s.line_no)) FROM sale_lines s
                                          WHERE s.product_id = t.product_id AND s.transaction_ts <= t.transaction_ts)) AS unit_price) FROM timed t)
SELECT transaction_id, line_no, transaction_ts, store_id, {_clean('store_location')} AS store_location, product_id, product_detail,
       product_category, product_type, transaction_qty, unit_price, note, received_ts, {_REVENUE} AS revenue, CAST(h AS INTEGER) AS hour,
       CASE WHEN h IS NOT NULL THEN {_SLOT} END AS time_slot, transaction_ts IS NOT NULL AND unit_price IS NOT NULL AS repaired
FROM (SELECT *, hour(transaction_ts) AS h FROM priced)"""

PUBLISH_REPORTING_TABLES = _with(SALE_LINES, PRODUCTS) + """
, lines AS (SELECT count(*) AS n, coalesce(sum(revenue), 0) AS revenue, coalesce(sum(transaction_qty), 0) AS units FROM sale_lines),
stores AS (SELECT count(*) AS n, sum(revenue) AS revenue, sum(transaction_qty) AS units FROM sale_lines WHERE store_location IS NOT NULL
           GROUP BY store_id, store_location),
covered AS (
  SELECT 'sale_lines' AS table_name, n AS table_rows, n AS transaction_count, units, revenue FROM lines
  UNION ALL SELECT 'product_summary', count(*), sum(transactions), sum(units), sum(revenue) FROM products
  UNION ALL SELECT 'store_summary', count(*), sum(n), sum(units), sum(revenue) FROM stores)
SELECT table_name, table_rows, CAST(transaction_count AS BIGINT) AS transaction_count, CAST(c.units AS BIGINT) AS total_qty,
       CAST(c.revenue AS DECIMAL(38,2)) AS total_revenue, CAST(n - transaction_count AS BIGINT) AS missing_lines,
       CAST(lines.revenue - c.revenue AS DECIMAL(38,2)) AS missing_revenue
FROM covered c, lines"""

# Till and delivery lines with the list price in force on their day.
_PRICED = """
sold AS (
  SELECT 'till' AS channel, transaction_id AS sale_id, line_no, store_id, product_id, CAST(transaction_ts AS DATE) AS sale_date, transaction_qty, unit_price
  FROM sale_lines
  UNION ALL SELECT 'delivery', delivery_line_id, NULL, store_id, product_id, CAST(ordered_ts AS DATE), transaction_qty, unit_price FROM delivery_lines),
days AS (SELECT DISTINCT product_id, sale_date FROM sold),
in_force AS (
  SELECT d.product_id, sale_date, arg_max(list_price, (valid_from, price_id)) AS list_price FROM days d JOIN price_list p
  ON p.product_id = d.product_id AND valid_from <= sale_date AND (valid_to IS NULL OR sale_date <= valid_to) GROUP BY ALL),
priced AS (SELECT sold.*, list_price FROM sold LEFT JOIN in_force USING (product_id, sale_date) WHERE product_id IS NOT NULL AND transaction_qty > 0)"""

PRICE_AUDIT = _with(SALE_LINES, _PRICED) + """
SELECT *, CAST(CAST(transaction_qty AS DECIMAL(20,0)) * (unit_price - list_price) AS DECIMAL(38,2)) AS difference
FROM priced WHERE unit_price IS DISTINCT FROM list_price"""

STORE_PRICE_SPREAD = _with(SALE_LINES, _PRICED) + """
SELECT product_id, CAST(date_trunc('week', sale_date) AS DATE) AS week_start, min(unit_price) AS lowest_price, max(unit_price) AS highest_price,
       arg_min(store_id, (unit_price, store_id)) AS lowest_store, arg_max(store_id, (unit_price, -store_id)) AS highest_store,
       count(DISTINCT store_id) AS stores,
       coalesce(list_sort(list(DISTINCT store_id) FILTER (unit_price <> list_price)), []) AS off_list_stores
FROM priced GROUP BY ALL"""

PRICE_CHANGE_EFFECT = _with(SALE_LINES) + """
, lines AS (SELECT product_id, CAST(transaction_ts AS DATE) AS day, sum(transaction_qty) AS units, sum(revenue) AS revenue FROM sale_lines GROUP BY ALL),
changes AS (SELECT product_id, valid_from AS day FROM price_list UNION SELECT product_id, valid_to + 1 FROM price_list WHERE valid_to IS NOT NULL),
found AS (
  SELECT product_id, day AS change_date,
         (SELECT arg_max(list_price, (valid_from, price_id)) FROM price_list p WHERE p.product_id = c.product_id AND valid_from <= c.day - 1
          AND (valid_to IS NULL OR c.day - 1 <= valid_to)) AS old_price,
         (SELECT arg_max(list_price, (valid_from, price_id)) FROM price_list p WHERE p.product_id = c.product_id AND valid_from <= c.day
          AND (valid_to IS NULL OR c.day <= valid_to)) AS new_price
  FROM changes c WHERE day - 28 >= (SELECT min(day) FROM lines) AND day + 27 <= (SELECT max(day) FROM lines)),
daily AS (SELECT day, sum(units) AS units FROM lines GROUP BY day)
SELECT product_id, change_date, old_price, new_price,
       CAST(coalesce((SELECT sum(units) FROM lines l WHERE l.product_id = f.product_id AND day BETWEEN change_date - 28 AND change_date - 1), 0) AS BIGINT) AS units_before,
       CAST(coalesce((SELECT sum(units) FROM lines l WHERE l.product_id = f.product_id AND day BETWEEN change_date AND change_date + 27), 0) AS BIGINT) AS units_after,
       CAST(coalesce((SELECT sum(revenue) FROM lines l WHERE l.product_id = f.product_id AND day BETWEEN change_date - 28 AND change_date - 1), 0) AS DECIMAL(38,2)) AS revenue_before,
       CAST(coalesce((SELECT sum(revenue) FROM lines l WHERE l.product_id = f.product_id AND day BETWEEN change_date AND change_date + 27), 0) AS DECIMAL(38,2)) AS revenue_after,
       CAST((SELECT sum(units) FROM daily WHERE day BETWEEN change_date - 28 AND change_date - 1) AS BIGINT) AS all_units_before,
       CAST((SELECT sum(units) FROM daily WHERE day BETWEEN change_date AND change_date + 27) AS BIGINT) AS all_units_after
FROM found f WHERE old_price <> new_price"""

REFUND_REPORT = _with(SALE_LINES) + """
SELECT *, CASE WHEN sold_lines > 0 THEN refund_lines / sold_lines END AS refund_rate FROM (
  SELECT store_id, product_id, count(*) FILTER (transaction_qty > 0) AS sold_lines,
         CAST(coalesce(sum(revenue) FILTER (transaction_qty > 0), 0) AS DECIMAL(38,2)) AS sold_revenue,
         count(*) FILTER (transaction_qty < 0) AS refund_lines,
         CAST(coalesce(sum(revenue) FILTER (transaction_qty < 0), 0) AS DECIMAL(38,2)) AS refund_revenue
  FROM sale_lines WHERE product_id IS NOT NULL AND transaction_qty <> 0 GROUP BY ALL)"""

STORE_TRADING_SESSIONS = _with(SALE_LINES) + """
, gaps AS (SELECT *, transaction_ts - lag(transaction_ts) OVER (PARTITION BY store_id ORDER BY transaction_ts) AS gap FROM sale_lines),
sessions AS (SELECT *, count(*) FILTER (gap IS NULL OR gap >= INTERVAL 3 HOURS)
                       OVER (PARTITION BY store_id ORDER BY transaction_ts RANGE UNBOUNDED PRECEDING) AS session FROM gaps)
SELECT store_id, min(transaction_ts) AS session_start, max(transaction_ts) AS session_end, count(*) AS lines, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
       CAST(floor(epoch(max(gap) FILTER (gap >= INTERVAL 3 HOURS))) AS BIGINT) AS silent_seconds
FROM sessions GROUP BY store_id, session"""

PRODUCT_DELISTING_IMPACT = _with(SALE_LINES) + """
, bought AS (SELECT * FROM sale_lines WHERE transaction_qty > 0),
held AS (SELECT transaction_id, product_id, count(*) AS n, sum(revenue) AS revenue FROM bought WHERE product_id IS NOT NULL GROUP BY ALL),
whole AS (SELECT transaction_id, count(*) AS all_n, sum(revenue) AS all_revenue FROM bought GROUP BY ALL)
SELECT product_id, (SELECT any_value(abc_class) FROM product_master m WHERE m.product_id = h.product_id) AS abc_class,
       CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, count(*) AS receipts, count(*) FILTER (n = all_n) AS alone_receipts,
       CAST(sum(all_revenue - revenue) AS DECIMAL(38,2)) AS companion_revenue
FROM held h JOIN whole USING (transaction_id) GROUP BY product_id"""

# Sets are grown by one larger product at a time; a set is frequent only if the one it grew from is.
FREQUENT_PRODUCT_SETS = "WITH RECURSIVE " + SALE_LINES + """
, held AS (SELECT DISTINCT transaction_id, product_id FROM sale_lines WHERE product_id IS NOT NULL AND transaction_qty > 0),
receipts AS (SELECT count(DISTINCT transaction_id) AS n FROM held),
sets(transaction_id, products) AS (
  SELECT transaction_id, [product_id] FROM held
  UNION ALL SELECT transaction_id, list_append(products, product_id) FROM sets JOIN held USING (transaction_id) WHERE product_id > products[-1])
SELECT products, CAST(len(products) AS INTEGER) AS set_size, count(*) AS receipts, count(*) / (SELECT n FROM receipts) AS share
FROM sets WHERE len(products) >= 3 GROUP BY products HAVING count(*) >= 2 AND count(*) * 20000 >= (SELECT n FROM receipts)"""
