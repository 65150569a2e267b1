"""Reference SQL (DuckDB dialect) stating what the star, mart and view jobs return.

Tests run these over the same Parquet tables, registered as views under their table names,
and compare with the Spark results. Surrogate keys are row numbers in natural-key order
(ascending, nulls first), which is the order the Spark jobs assign them in.
"""

# Parsing of `M/d/yyyy` text to a date, null when not a real calendar day.
_US_DATE = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
    "THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END"
)


def us_date(column: str) -> str:
    return _US_DATE.format(c=column)


def half_up_avg(total_cents: str, count: str) -> str:
    """Half-up rounded average of an integer cent total, as DECIMAL(15,2)."""
    return (
        f"CAST(CASE WHEN {count} > 0 THEN CAST(sign({total_cents}) * ((2 * abs({total_cents}) + {count}) "
        f"// (2 * {count})) AS DECIMAL(18,0)) * 0.01 END AS DECIMAL(15,2))"
    )


def _key(cols: str) -> str:
    return ", ".join(f"{c.strip()} ASC NULLS FIRST" for c in cols.split(","))


STAR_CTES = f"""
dim_customer AS (
  SELECT CAST(row_number() OVER (ORDER BY {_key("first_name, last_name, age, email, country, postal_code, pet_name, pet_type, pet_breed")}) AS INTEGER) AS customer_id, *
  FROM (SELECT DISTINCT customer_first_name AS first_name, customer_last_name AS last_name, customer_age AS age,
          customer_email AS email, customer_country AS country, customer_postal_code AS postal_code,
          customer_pet_name AS pet_name, customer_pet_type AS pet_type, customer_pet_breed AS pet_breed
        FROM pet_sales_flat WHERE customer_email IS NOT NULL) c
),
dim_seller AS (
  SELECT CAST(row_number() OVER (ORDER BY {_key("first_name, last_name, email, country, postal_code")}) AS INTEGER) AS seller_id, *
  FROM (SELECT DISTINCT seller_first_name AS first_name, seller_last_name AS last_name, seller_email AS email,
          seller_country AS country, seller_postal_code AS postal_code FROM pet_sales_flat) s
),
dim_store AS (
  SELECT CAST(row_number() OVER (ORDER BY {_key("store_name, location, city, state, country, phone, email")}) AS INTEGER) AS store_key, *
  FROM (SELECT DISTINCT store_name, store_location AS location, store_city AS city, store_state AS state,
          store_country AS country, store_phone AS phone, store_email AS email FROM pet_sales_flat) s
),
dim_supplier AS (
  SELECT CAST(row_number() OVER (ORDER BY {_key("supplier_name, contact_person, email, phone, address, city, country")}) AS INTEGER) AS supplier_key, *
  FROM (SELECT DISTINCT supplier_name, supplier_contact AS contact_person, supplier_email AS email, supplier_phone AS phone,
          supplier_address AS address, supplier_city AS city, supplier_country AS country FROM pet_sales_flat
        WHERE supplier_name IS NOT NULL AND supplier_contact IS NOT NULL AND supplier_email IS NOT NULL
          AND supplier_phone IS NOT NULL AND supplier_address IS NOT NULL AND supplier_city IS NOT NULL
          AND supplier_country IS NOT NULL) s
),
dim_date AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, d AS full_date,
         CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day
  FROM (SELECT DISTINCT {us_date("sale_date")} AS d FROM pet_sales_flat) x WHERE d IS NOT NULL
),
dim_product AS (
  SELECT CAST(row_number() OVER (ORDER BY {_key("product_name, category_name, pet_category, brand_name, color_name, material_name, size, price, weight, rating, reviews, release_date, expiry_date, description")}) AS INTEGER) AS product_id, *
  FROM (SELECT DISTINCT * FROM (
          SELECT product_name, product_category AS category_name, pet_category, product_brand AS brand_name,
                 product_color AS color_name, product_material AS material_name, product_size AS size,
                 product_price AS price, product_weight AS weight, product_rating AS rating, product_reviews AS reviews,
                 {us_date("product_release_date")} AS release_date, {us_date("product_expiry_date")} AS expiry_date,
                 product_description AS description
          FROM pet_sales_flat) p
        WHERE product_name IS NOT NULL AND category_name IS NOT NULL AND pet_category IS NOT NULL AND brand_name IS NOT NULL
          AND color_name IS NOT NULL AND material_name IS NOT NULL AND size IS NOT NULL AND price IS NOT NULL
          AND weight IS NOT NULL AND rating IS NOT NULL AND reviews IS NOT NULL AND release_date IS NOT NULL
          AND expiry_date IS NOT NULL AND description IS NOT NULL) q
),
fact_sales AS (
  SELECT c.customer_id AS customer_key, se.seller_id AS seller_key, p.product_id AS product_key, st.store_key,
         su.supplier_key, CAST(year(f.d) * 10000 + month(f.d) * 100 + day(f.d) AS INTEGER) AS date_key,
         f.sale_quantity AS quantity, f.sale_total_price AS total_price
  FROM (SELECT *, {us_date("sale_date")} AS d FROM pet_sales_flat) f
  LEFT JOIN dim_customer c ON f.customer_email = c.email
  LEFT JOIN dim_seller se ON f.seller_email = se.email
  LEFT JOIN dim_product p ON f.product_name = p.product_name AND f.product_price = p.price
       AND f.product_size = p.size AND f.product_weight = p.weight
  LEFT JOIN dim_store st ON f.store_name = st.store_name AND f.store_location = st.location
       AND f.store_city = st.city AND f.store_country = st.country
  LEFT JOIN dim_supplier su ON f.supplier_email = su.email
)"""

MART_CTES = f"""{STAR_CTES},
rep1 AS (
  SELECT p.product_id, p.product_name, p.category_name, p.rating, p.reviews, f.quantity, f.total_price
  FROM fact_sales f LEFT JOIN dim_product p ON f.product_key = p.product_id
),
rep2 AS (
  SELECT c.customer_id, c.first_name, c.last_name, c.email, c.country,
         CAST(s.total AS DECIMAL(20,2)) AS total_spent, {half_up_avg("s.cents", "s.n")} AS avg_check
  FROM dim_customer c LEFT JOIN (
    SELECT customer_key, sum(total_price) AS total, CAST(sum(total_price * 100) AS HUGEINT) AS cents, count(total_price) AS n
    FROM fact_sales GROUP BY customer_key) s ON c.customer_id = s.customer_key
),
rep3 AS (
  SELECT CAST(date_key // 10000 AS INTEGER) AS year, CAST((date_key // 100) % 100 AS INTEGER) AS month,
         CAST(sum(total_price) AS DECIMAL(20,2)) AS revenue,
         {half_up_avg("CAST(sum(total_price * 100) AS HUGEINT)", "count(total_price)")} AS avg_order_price,
         CAST(count(*) AS BIGINT) AS orders_count, CAST(sum(quantity) AS BIGINT) AS total_quantity,
         {half_up_avg("CAST(sum(quantity) * 100 AS HUGEINT)", "count(quantity)")} AS avg_quantity
  FROM fact_sales WHERE date_key IS NOT NULL GROUP BY 1, 2
),
rep4 AS (
  SELECT s.store_key, s.store_name, s.city, s.country, CAST(sum(f.total_price) AS DECIMAL(20,2)) AS revenue,
         {half_up_avg("CAST(sum(f.total_price * 100) AS HUGEINT)", "count(f.total_price)")} AS avg_check,
         CAST(count(*) AS BIGINT) AS sales_count
  FROM fact_sales f JOIN dim_store s ON f.store_key = s.store_key
  GROUP BY s.store_key, s.store_name, s.city, s.country
),
rep5 AS (
  SELECT s.supplier_key, s.supplier_name, s.country, CAST(sum(f.total_price) AS DECIMAL(20,2)) AS total_revenue,
         {half_up_avg("CAST(sum(p.price * 100) AS HUGEINT)", "count(p.price)")} AS avg_price,
         CAST(count(*) AS BIGINT) AS sales_count
  FROM fact_sales f JOIN dim_supplier s ON f.supplier_key = s.supplier_key
  JOIN dim_product p ON p.product_id = f.product_key
  GROUP BY s.supplier_key, s.supplier_name, s.country
),
rep6 AS (
  SELECT p.product_id, p.product_name, p.rating, p.reviews, CAST(sum(f.quantity) AS BIGINT) AS total_sold
  FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_id
  GROUP BY p.product_id, p.product_name, p.rating, p.reviews
)"""


def with_star(select: str) -> str:
    return f"WITH {STAR_CTES}\n{select}"


def with_marts(select: str) -> str:
    return f"WITH {MART_CTES}\n{select}"


DIM_CUSTOMER_SQL = with_star("SELECT * FROM dim_customer")
DIM_SELLER_SQL = with_star("SELECT * FROM dim_seller")
DIM_STORE_SQL = with_star("SELECT * FROM dim_store")
DIM_SUPPLIER_SQL = with_star("SELECT * FROM dim_supplier")
DIM_DATE_SQL = with_star("SELECT * FROM dim_date")
DIM_PRODUCT_SQL = with_star("SELECT * FROM dim_product")

MART_PRODUCT_SALES_SQL = with_marts("SELECT * FROM rep1")
MART_CUSTOMERS_SQL = with_marts("SELECT * FROM rep2")
MART_TIME_SQL = with_marts("SELECT * FROM rep3")
MART_STORES_SQL = with_marts("SELECT * FROM rep4")
MART_SUPPLIERS_SQL = with_marts("SELECT * FROM rep5")
MART_PRODUCT_QUALITY_SQL = with_marts("SELECT * FROM rep6")

TOP10_PRODUCTS_BY_QUANTITY_SQL = with_marts("""
SELECT product_id, product_name, category_name, CAST(sum(quantity) AS BIGINT) AS total_quantity_sold,
       CAST(sum(total_price) AS DECIMAL(20,2)) AS total_revenue
FROM rep1 GROUP BY product_id, product_name, category_name
ORDER BY total_quantity_sold DESC NULLS LAST, product_id ASC NULLS LAST LIMIT 10""")

REVENUE_BY_CATEGORY_SQL = with_marts("""
SELECT category_name, CAST(sum(total_price) AS DECIMAL(20,2)) AS total_revenue
FROM rep1 GROUP BY category_name ORDER BY total_revenue DESC NULLS LAST""")

PRODUCT_RATING_REVIEWS_SQL = with_marts("""
SELECT product_id, product_name, avg(CAST(rating AS DOUBLE)) AS avg_rating, CAST(sum(reviews) AS BIGINT) AS total_reviews
FROM rep1 GROUP BY product_id, product_name ORDER BY avg_rating DESC NULLS LAST""")

TOP10_CUSTOMERS_BY_SPENT_SQL = with_marts("""
SELECT customer_id, first_name, last_name, email, total_spent FROM rep2
ORDER BY total_spent DESC NULLS LAST, customer_id LIMIT 10""")

CUSTOMERS_BY_COUNTRY_SQL = with_marts("""
SELECT country, CAST(count(DISTINCT customer_id) AS BIGINT) AS customer_count FROM rep2
GROUP BY country ORDER BY customer_count DESC""")

AVG_CHECK_PER_CUSTOMER_SQL = with_marts("""
SELECT customer_id, first_name, last_name, email, avg_check FROM rep2 ORDER BY avg_check DESC NULLS LAST""")

SALES_TRENDS_MONTH_SQL = with_marts("""
SELECT year, month, revenue, avg_order_price, orders_count, total_quantity FROM rep3 ORDER BY year, month""")

SALES_TRENDS_YEAR_SQL = with_marts(f"""
SELECT year, CAST(sum(revenue) AS DECIMAL(30,2)) AS revenue,
       {half_up_avg("CAST(sum(avg_order_price * 100) AS HUGEINT)", "count(avg_order_price)")} AS avg_order_price,
       CAST(sum(orders_count) AS BIGINT) AS orders_count, CAST(sum(total_quantity) AS BIGINT) AS total_quantity
FROM rep3 GROUP BY year ORDER BY year""")

AVG_ORDER_BY_MONTH_SQL = with_marts("""
SELECT year, month, avg_order_price, avg_quantity FROM rep3 ORDER BY year, month""")

TOP5_STORES_BY_REVENUE_SQL = with_marts("""
SELECT store_key, store_name, revenue FROM rep4 ORDER BY revenue DESC NULLS LAST, store_key LIMIT 5""")

SALES_BY_CITY_SQL = with_marts("""
SELECT country, city, CAST(sum(revenue) AS DECIMAL(30,2)) AS total_revenue FROM rep4
GROUP BY country, city ORDER BY total_revenue DESC NULLS LAST""")

SALES_BY_COUNTRY_SQL = with_marts("""
SELECT country, CAST(sum(revenue) AS DECIMAL(30,2)) AS total_revenue FROM rep4
GROUP BY country ORDER BY total_revenue DESC NULLS LAST""")

AVG_CHECK_PER_STORE_SQL = with_marts("""
SELECT store_key, store_name, avg_check FROM rep4 ORDER BY avg_check DESC NULLS LAST""")

TOP5_SUPPLIERS_BY_REVENUE_SQL = with_marts("""
SELECT supplier_key, supplier_name, total_revenue FROM rep5 ORDER BY total_revenue DESC NULLS LAST, supplier_key LIMIT 5""")

AVG_PRICE_PER_SUPPLIER_SQL = with_marts("""
SELECT supplier_key, supplier_name, avg_price FROM rep5 ORDER BY avg_price DESC NULLS LAST""")

SALES_BY_SUPPLIER_COUNTRY_SQL = with_marts("""
SELECT country, CAST(sum(total_revenue) AS DECIMAL(30,2)) AS total_revenue,
       CAST(count(DISTINCT supplier_key) AS BIGINT) AS supplier_count, CAST(sum(sales_count) AS BIGINT) AS sales_count
FROM rep5 GROUP BY country ORDER BY total_revenue DESC NULLS LAST""")

TOP_RATED_PRODUCTS_SQL = with_marts("""
SELECT product_id, product_name, rating, total_sold, reviews FROM rep6
WHERE rating = (SELECT max(rating) FROM rep6) ORDER BY product_name""")

LOWEST_RATED_PRODUCTS_SQL = with_marts("""
SELECT product_id, product_name, rating, total_sold, reviews FROM rep6
WHERE rating = (SELECT min(rating) FROM rep6) ORDER BY product_name""")

RATING_SALES_CORRELATION_SQL = with_marts("""
SELECT CASE WHEN count(*) >= 2 AND var_pop(r) > 0 AND var_pop(t) > 0 THEN corr(r, t) END AS correlation
FROM (SELECT CAST(rating AS DOUBLE) AS r, CAST(total_sold AS DOUBLE) AS t FROM rep6
      WHERE rating IS NOT NULL AND total_sold IS NOT NULL) x""")

TOP_PRODUCTS_BY_REVIEWS_SQL = with_marts("""
SELECT product_id, product_name, reviews, rating, total_sold FROM rep6
ORDER BY reviews DESC NULLS LAST, rating DESC NULLS LAST, product_id LIMIT 10""")

STAR_TABLE_COUNTS_SQL = with_star("""
SELECT 'dim_customer' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_customer
UNION ALL SELECT 'dim_seller', count(*) FROM dim_seller
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_store', count(*) FROM dim_store
UNION ALL SELECT 'dim_supplier', count(*) FROM dim_supplier
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales""")

MART_TABLE_COUNTS_SQL = with_marts("""
SELECT 'rep1' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM rep1
UNION ALL SELECT 'rep2', count(*) FROM rep2
UNION ALL SELECT 'rep3', count(*) FROM rep3
UNION ALL SELECT 'rep4', count(*) FROM rep4
UNION ALL SELECT 'rep5', count(*) FROM rep5
UNION ALL SELECT 'rep6', count(*) FROM rep6""")

FK_NULL_AUDIT_SQL = with_star("""
SELECT CAST(count(*) AS BIGINT) AS total_rows,
  CAST(count(*) FILTER (WHERE customer_key IS NULL) AS BIGINT) AS null_customer,
  CAST(count(*) FILTER (WHERE seller_key IS NULL) AS BIGINT) AS null_seller,
  CAST(count(*) FILTER (WHERE product_key IS NULL) AS BIGINT) AS null_product,
  CAST(count(*) FILTER (WHERE store_key IS NULL) AS BIGINT) AS null_store,
  CAST(count(*) FILTER (WHERE supplier_key IS NULL) AS BIGINT) AS null_supplier,
  CAST(count(*) FILTER (WHERE date_key IS NULL) AS BIGINT) AS null_date
FROM fact_sales""")

CONTROL_TOTALS_SQL = with_star("""
SELECT CAST(sum(total_price) AS DECIMAL(20,2)) AS total_revenue, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM fact_sales""")

TOP5_PRODUCTS_BY_REVENUE_SQL = with_star("""
SELECT product_name, category_name, total_sold, revenue FROM (
  SELECT p.product_id, p.product_name, p.category_name, CAST(sum(f.quantity) AS BIGINT) AS total_sold,
         CAST(sum(f.total_price) AS DECIMAL(20,2)) AS revenue
  FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_id
  GROUP BY p.product_id, p.product_name, p.category_name) x
ORDER BY revenue DESC NULLS LAST, product_id LIMIT 5""")

TOP5_CUSTOMERS_BY_SPEND_SQL = with_star("""
SELECT first_name, last_name, email, total_spent FROM (
  SELECT c.customer_id, c.first_name, c.last_name, c.email, CAST(sum(f.total_price) AS DECIMAL(20,2)) AS total_spent
  FROM fact_sales f JOIN dim_customer c ON f.customer_key = c.customer_id
  GROUP BY c.customer_id, c.first_name, c.last_name, c.email) x
ORDER BY total_spent DESC NULLS LAST, customer_id LIMIT 5""")

SELLER_PERFORMANCE_SQL = with_star("""
SELECT s.seller_id, s.first_name, s.last_name, s.email, CAST(sum(f.total_price) AS DECIMAL(20,2)) AS revenue,
       CAST(count(*) AS BIGINT) AS sales_count, CAST(count(DISTINCT f.customer_key) AS BIGINT) AS customers
FROM fact_sales f JOIN dim_seller s ON f.seller_key = s.seller_id
GROUP BY s.seller_id, s.first_name, s.last_name, s.email""")

CATEGORY_REVENUE_YOY_SQL = f"""WITH {STAR_CTES},
y AS (
  SELECT p.category_name, CAST(f.date_key // 10000 AS INTEGER) AS year, CAST(sum(f.total_price) AS DECIMAL(20,2)) AS revenue
  FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_id JOIN dim_date d ON f.date_key = d.date_key
  GROUP BY 1, 2)
SELECT a.category_name, a.year, a.revenue, b.revenue AS prev_revenue, CAST(a.revenue - b.revenue AS DECIMAL(21,2)) AS change
FROM y a LEFT JOIN y b ON a.category_name IS NOT DISTINCT FROM b.category_name AND b.year = a.year - 1"""

STORE_REVENUE_SHARE_SQL = with_marts("""
SELECT store_key, store_name, country, revenue,
       CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY country) AS DOUBLE) AS share,
       CAST(rank() OVER (PARTITION BY country ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS country_rank
FROM rep4""")

COUNTRY_CATEGORY_ROLLUP_SQL = with_star("""
SELECT CASE grouping(s.country, p.category_name) WHEN 0 THEN 'cell' WHEN 1 THEN 'country' ELSE 'total' END AS level,
       s.country, p.category_name, CAST(sum(f.total_price) AS DECIMAL(20,2)) AS revenue, CAST(count(*) AS BIGINT) AS sales_count
FROM fact_sales f JOIN dim_store s ON f.store_key = s.store_key JOIN dim_product p ON f.product_key = p.product_id
GROUP BY ROLLUP (s.country, p.category_name)""")

MONTHLY_REVENUE_RUNNING_TOTAL_SQL = with_marts("""
SELECT year, month, revenue,
       CAST(sum(revenue) OVER (PARTITION BY year ORDER BY month ROWS UNBOUNDED PRECEDING) AS DECIMAL(30,2)) AS ytd_revenue,
       CAST(sum(revenue) OVER (ORDER BY year, month ROWS UNBOUNDED PRECEDING) AS DECIMAL(30,2)) AS cumulative_revenue
FROM rep3""")

FACT_YEAR_PARTITIONED_WRITE_SQL = with_star("""
SELECT CAST(date_key // 10000 AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS row_count FROM fact_sales GROUP BY 1""")

_KEY_SPECS = [
    ("customer", "dim_customer", ["customer_email"], ["email"]),
    ("seller", "dim_seller", ["seller_email"], ["email"]),
    ("product", "dim_product", ["product_name", "product_price", "product_size", "product_weight"],
     ["product_name", "price", "size", "weight"]),
    ("store", "dim_store", ["store_name", "store_location", "store_city", "store_country"],
     ["store_name", "location", "city", "country"]),
    ("supplier", "dim_supplier", ["supplier_email"], ["email"]),
]


def _collisions(name: str, dim: str, flat_cols: list[str], dim_cols: list[str]) -> str:
    dim_sel = ", ".join(f"{d} AS k{i}" for i, d in enumerate(dim_cols))
    flat_sel = ", ".join(f"{f} AS k{i}" for i, f in enumerate(flat_cols))
    keys = ", ".join(f"k{i}" for i in range(len(dim_cols)))
    dim_nn = " AND ".join(f"{d} IS NOT NULL" for d in dim_cols)
    on = " AND ".join(f"m.k{i} = r.k{i}" for i in range(len(dim_cols)))
    return f"""SELECT '{name}' AS dimension,
  CAST((SELECT count(*) FROM (SELECT {keys} FROM (SELECT {dim_sel} FROM {dim} WHERE {dim_nn}) z GROUP BY {keys} HAVING count(*) > 1) q) AS BIGINT) AS colliding_keys,
  CAST(coalesce((SELECT sum(m.c - 1) FROM (SELECT {keys}, count(*) AS c FROM (SELECT {dim_sel} FROM {dim} WHERE {dim_nn}) z GROUP BY {keys} HAVING count(*) > 1) m
     JOIN (SELECT {flat_sel} FROM flat_d) r ON {on}), 0) AS BIGINT) AS extra_fact_rows"""


def _unmatched(name: str, dim: str, flat_cols: list[str], dim_cols: list[str]) -> str:
    complete = " AND ".join(f"f.{c} IS NOT NULL" for c in flat_cols)
    on = " AND ".join(f"f.{a} = d.{b}" for a, b in zip(flat_cols, dim_cols))
    return f"""SELECT '{name}' AS dimension,
  CAST(count(*) FILTER (WHERE NOT ({complete})) AS BIGINT) AS incomplete_rows,
  CAST(count(*) FILTER (WHERE {complete} AND NOT EXISTS (SELECT 1 FROM {dim} d WHERE {on})) AS BIGINT) AS unmatched_rows
FROM flat_d f"""


_FLAT_D = f"flat_d AS (SELECT *, CAST(year({us_date('sale_date')}) * 10000 + month({us_date('sale_date')}) * 100 + day({us_date('sale_date')}) AS INTEGER) AS sale_key FROM pet_sales_flat)"

NATURAL_KEY_COLLISIONS_SQL = f"WITH {STAR_CTES}, {_FLAT_D}\n" + "\nUNION ALL\n".join(
    [_collisions(*spec) for spec in _KEY_SPECS] + [_collisions("date", "dim_date", ["sale_key"], ["date_key"])]
)

UNMATCHED_NATURAL_KEYS_SQL = f"WITH {STAR_CTES}, {_FLAT_D}\n" + "\nUNION ALL\n".join(
    [_unmatched(*spec) for spec in _KEY_SPECS] + [_unmatched("date", "dim_date", ["sale_key"], ["date_key"])]
)

PRODUCT_PAIR_AFFINITY_SQL = with_star("""
SELECT a.product_key AS product_a, b.product_key AS product_b, CAST(count(*) AS BIGINT) AS baskets
FROM (SELECT DISTINCT customer_key, date_key, product_key FROM fact_sales
      WHERE customer_key IS NOT NULL AND date_key IS NOT NULL AND product_key IS NOT NULL) a
JOIN (SELECT DISTINCT customer_key, date_key, product_key FROM fact_sales
      WHERE customer_key IS NOT NULL AND date_key IS NOT NULL AND product_key IS NOT NULL) b
  ON a.customer_key = b.customer_key AND a.date_key = b.date_key AND a.product_key < b.product_key
GROUP BY 1, 2 HAVING count(*) >= 2""")

CSV_HEADER_CHECK_SQL = """
SELECT file_name, line AS header,
       line = 'id,customer_first_name,customer_last_name,customer_age,customer_email,customer_country,customer_postal_code,customer_pet_type,customer_pet_name,customer_pet_breed,seller_first_name,seller_last_name,seller_email,seller_country,seller_postal_code,product_name,product_category,product_price,product_quantity,sale_date,sale_customer_id,sale_seller_id,sale_product_id,sale_quantity,sale_total_price,store_name,store_location,store_city,store_state,store_country,store_phone,store_email,pet_category,product_weight,product_color,product_size,product_brand,product_material,product_description,product_rating,product_reviews,product_release_date,product_expiry_date,supplier_name,supplier_contact,supplier_email,supplier_phone,supplier_address,supplier_city,supplier_country' AS matches,
       CAST(len(string_split(line, ',')) AS INTEGER) AS field_count
FROM sales_csv_lines WHERE line_no = 1"""

RESTART_PENDING_FILES_SQL = """
SELECT d.file_name, CAST(count(l.file_name) AS BIGINT) AS prior_attempts, max(l.started_at) AS last_started_at
FROM (SELECT DISTINCT file_name FROM sales_csv_lines) d
LEFT JOIN loaded_files l ON l.file_name = d.file_name
WHERE d.file_name NOT IN (SELECT file_name FROM loaded_files WHERE finished_at IS NOT NULL)
GROUP BY d.file_name"""

# Flat-table quality ---------------------------------------------------------------------

_FLAT_COLUMN_TYPES = [
    ("id", False), ("customer_first_name", True), ("customer_last_name", True), ("customer_age", False),
    ("customer_email", True), ("customer_country", True), ("customer_postal_code", True), ("customer_pet_type", True),
    ("customer_pet_name", True), ("customer_pet_breed", True), ("seller_first_name", True), ("seller_last_name", True),
    ("seller_email", True), ("seller_country", True), ("seller_postal_code", True), ("product_name", True),
    ("product_category", True), ("product_price", False), ("product_quantity", False), ("sale_date", True),
    ("sale_customer_id", False), ("sale_seller_id", False), ("sale_product_id", False), ("sale_quantity", False),
    ("sale_total_price", False), ("store_name", True), ("store_location", True), ("store_city", True),
    ("store_state", True), ("store_country", True), ("store_phone", True), ("store_email", True), ("pet_category", True),
    ("product_weight", False), ("product_color", True), ("product_size", True), ("product_brand", True),
    ("product_material", True), ("product_description", True), ("product_rating", False), ("product_reviews", False),
    ("product_release_date", True), ("product_expiry_date", True), ("supplier_name", True), ("supplier_contact", True),
    ("supplier_email", True), ("supplier_phone", True), ("supplier_address", True), ("supplier_city", True),
    ("supplier_country", True),
]

FLAT_EXACT_DUPLICATES_SQL = """
SELECT *, CAST(count(*) AS BIGINT) AS copies FROM pet_sales_flat GROUP BY ALL HAVING count(*) > 1"""

FLAT_DEDUPLICATED_SQL = "SELECT DISTINCT * FROM pet_sales_flat"

FLAT_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, CAST(count(*) AS BIGINT) AS total_rows, "
    f"CAST(count(*) FILTER (WHERE {name} IS NULL) AS BIGINT) AS null_count, "
    + (f"CAST(count(*) FILTER (WHERE regexp_full_match({name}, '\\s*')) AS BIGINT)" if text else "CAST(NULL AS BIGINT)")
    + " AS blank_count FROM pet_sales_flat"
    for name, text in _FLAT_COLUMN_TYPES
)

SALE_DATE_QUARANTINE_SQL = f"""
SELECT *, CASE WHEN sale_date IS NULL THEN 'missing' ELSE 'unparsable' END AS reason
FROM pet_sales_flat WHERE sale_date IS NULL OR {us_date("sale_date")} IS NULL"""

PRICE_MISMATCH_ROWS_SQL = """
SELECT *, CAST(product_price * sale_quantity AS DECIMAL(21,2)) AS expected_total,
       CAST(product_price * sale_quantity - sale_total_price AS DECIMAL(22,2)) AS difference
FROM pet_sales_flat
WHERE product_price IS NOT NULL AND sale_quantity IS NOT NULL AND sale_total_price IS NOT NULL
  AND sale_total_price <> product_price * sale_quantity"""

EMAIL_VARIANT_COLLISIONS_SQL = """
SELECT lower(regexp_replace(customer_email, '^\\s+|\\s+$', '', 'g')) AS normalized_email,
       CAST(count(DISTINCT customer_email) AS BIGINT) AS variants, CAST(count(*) AS BIGINT) AS sale_rows
FROM pet_sales_flat WHERE customer_email IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT customer_email) >= 2"""

# Customers --------------------------------------------------------------------------------

CUSTOMER_PURCHASE_SUMMARY_SQL = f"""
SELECT customer_email AS email, min({us_date("sale_date")}) AS first_sale, max({us_date("sale_date")}) AS last_sale,
       CAST(count(*) AS BIGINT) AS sale_rows, CAST(sum(sale_total_price) AS DECIMAL(20,2)) AS total_spent,
       CAST(count(DISTINCT product_name) AS BIGINT) AS distinct_products
FROM pet_sales_flat WHERE customer_email IS NOT NULL GROUP BY customer_email"""

CUSTOMER_RETENTION_COHORTS_SQL = f"""
WITH s AS (SELECT customer_email AS email, {us_date("sale_date")} AS d FROM pet_sales_flat WHERE customer_email IS NOT NULL),
first AS (SELECT email, date_trunc('month', min(d)) AS cohort FROM s WHERE d IS NOT NULL GROUP BY email),
active AS (
  SELECT DISTINCT f.email, f.cohort,
         CAST((year(s.d) * 12 + month(s.d)) - (year(f.cohort) * 12 + month(f.cohort)) AS INTEGER) AS months_since
  FROM s JOIN first f ON s.email = f.email WHERE s.d IS NOT NULL),
sizes AS (SELECT cohort, count(*) AS n FROM first GROUP BY cohort)
SELECT CAST(a.cohort AS DATE) AS cohort_month, a.months_since, CAST(count(*) AS BIGINT) AS active_customers,
       CAST(max(z.n) AS BIGINT) AS cohort_size
FROM active a JOIN sizes z ON a.cohort = z.cohort GROUP BY 1, 2"""

CUSTOMER_ATTRIBUTE_CHANGES_SQL = """
WITH today AS (
  SELECT customer_email AS email, customer_country AS country, customer_postal_code AS postal_code, count(*) AS n
  FROM pet_sales_flat WHERE customer_email IS NOT NULL GROUP BY 1, 2, 3)
SELECT p.customer_id, p.email, p.country AS old_country, p.postal_code AS old_postal_code,
       t.country AS new_country, t.postal_code AS new_postal_code, CAST(t.n AS BIGINT) AS sale_rows
FROM customer_dim_prior p JOIN today t ON p.email = t.email
WHERE p.country IS DISTINCT FROM t.country OR p.postal_code IS DISTINCT FROM t.postal_code"""

RATING_SALES_REGRESSION_SQL = with_marts("""
SELECT CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN
            CASE WHEN var_pop(y) > 0 THEN power(covar_pop(x, y), 2) / (var_pop(x) * var_pop(y)) END END AS r2,
       CAST(count(*) AS BIGINT) AS n
FROM (SELECT CAST(rating AS DOUBLE) AS x, CAST(total_sold AS DOUBLE) AS y FROM rep6
      WHERE rating IS NOT NULL AND total_sold IS NOT NULL) t""")

# Build and publish jobs report row counts of what they wrote ------------------------------

STAR_SCHEMA_BUILD_SQL = STAR_TABLE_COUNTS_SQL

REPORT_MARTS_BUILD_SQL = MART_TABLE_COUNTS_SQL.replace("AS table_name", "AS mart_name")

_VIEW_SQL = {
    "top10_products_by_quantity": TOP10_PRODUCTS_BY_QUANTITY_SQL,
    "revenue_by_category": REVENUE_BY_CATEGORY_SQL,
    "product_rating_reviews": PRODUCT_RATING_REVIEWS_SQL,
    "top10_customers_by_spent": TOP10_CUSTOMERS_BY_SPENT_SQL,
    "customers_by_country": CUSTOMERS_BY_COUNTRY_SQL,
    "avg_check_per_customer": AVG_CHECK_PER_CUSTOMER_SQL,
    "sales_trends_month": SALES_TRENDS_MONTH_SQL,
    "sales_trends_year": SALES_TRENDS_YEAR_SQL,
    "avg_order_by_month": AVG_ORDER_BY_MONTH_SQL,
    "top5_stores_by_revenue": TOP5_STORES_BY_REVENUE_SQL,
    "sales_by_city": SALES_BY_CITY_SQL,
    "sales_by_country": SALES_BY_COUNTRY_SQL,
    "avg_check_per_store": AVG_CHECK_PER_STORE_SQL,
    "top5_suppliers_by_revenue": TOP5_SUPPLIERS_BY_REVENUE_SQL,
    "avg_price_per_supplier": AVG_PRICE_PER_SUPPLIER_SQL,
    "sales_by_supplier_country": SALES_BY_SUPPLIER_COUNTRY_SQL,
    "top_rated_products": TOP_RATED_PRODUCTS_SQL,
    "lowest_rated_products": LOWEST_RATED_PRODUCTS_SQL,
    "rating_sales_correlation": RATING_SALES_CORRELATION_SQL,
    "top_products_by_reviews": TOP_PRODUCTS_BY_REVIEWS_SQL,
}

REPORT_VIEWS_PUBLISH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS view_name, CAST((SELECT count(*) FROM ({sql}) v) AS BIGINT) AS row_count"
    for name, sql in _VIEW_SQL.items()
)

_ANSWER_ONLY_VIEWS = {"top_rated_products", "lowest_rated_products", "rating_sales_correlation", "top_products_by_reviews"}

VERIFICATION_REPORT_SQL = "\nUNION ALL\n".join(
    ["SELECT 'flat_rows' AS check_name, CAST(count(*) AS BIGINT) AS actual, count(*) = 10000 AS passed FROM pet_sales_flat"]
    + [
        f"SELECT 'star:{name}', CAST(n AS BIGINT), n > 0 FROM ({with_star(f'SELECT count(*) AS n FROM {name}')}) c"
        for name in ["dim_customer", "dim_seller", "dim_product", "dim_store", "dim_supplier", "dim_date", "fact_sales"]
    ]
    + ["SELECT 'namespace:reports', CAST(1 AS BIGINT), true"]
    + [f"SELECT 'mart:{name}', CAST(n AS BIGINT), n > 0 FROM ({with_marts(f'SELECT count(*) AS n FROM {name}')}) c"
       for name in ["rep1", "rep2", "rep3", "rep4", "rep5", "rep6"]]
    + [
        f"SELECT 'view:{name}', CAST(n AS BIGINT), {'true' if name in _ANSWER_ONLY_VIEWS else 'n > 0'} "
        f"FROM (SELECT count(*) AS n FROM ({sql}) v) c"
        for name, sql in _VIEW_SQL.items()
    ]
)

SALES_OUTSIDE_PRODUCT_LIFE_SQL = f"""
WITH d AS (
  SELECT id, customer_email, product_name, store_name, sale_date, product_release_date, product_expiry_date,
         {us_date("sale_date")} AS sale_day, {us_date("product_release_date")} AS release_day,
         {us_date("product_expiry_date")} AS expiry_day
  FROM pet_sales_flat)
SELECT *, CASE WHEN sale_day < release_day THEN 'before_release' ELSE 'after_expiry' END AS problem
FROM d WHERE sale_day IS NOT NULL AND (sale_day < release_day OR sale_day > expiry_day)"""

CUSTOMER_IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE rec AS (
  SELECT row_number() OVER () AS rid, customer_first_name, customer_last_name, customer_email, customer_postal_code,
         lower(regexp_replace(customer_email, '^\\s+|\\s+$', '', 'g')) AS e,
         CASE WHEN customer_first_name IS NOT NULL AND customer_last_name IS NOT NULL AND customer_postal_code IS NOT NULL
              THEN lower(regexp_replace(customer_first_name, '^\\s+|\\s+$', '', 'g')) || chr(1) ||
                   lower(regexp_replace(customer_last_name, '^\\s+|\\s+$', '', 'g')) || chr(1) ||
                   lower(regexp_replace(customer_postal_code, '^\\s+|\\s+$', '', 'g')) END AS n
  FROM (SELECT DISTINCT customer_first_name, customer_last_name, customer_email, customer_postal_code
        FROM pet_sales_flat WHERE customer_email IS NOT NULL) d),
edges AS (
  SELECT a.rid AS src, b.rid AS dst FROM rec a JOIN rec b ON a.e = b.e
  UNION SELECT a.rid, b.rid FROM rec a JOIN rec b ON a.n = b.n),
reach(src, dst) AS (
  SELECT src, dst FROM edges
  UNION SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src),
labels AS (
  SELECT r.src AS rid, min(t.e) AS cluster_email FROM reach r JOIN rec t ON t.rid = r.dst GROUP BY r.src)
SELECT rec.customer_first_name, rec.customer_last_name, rec.customer_email, rec.customer_postal_code,
       labels.cluster_email, CAST(count(*) OVER (PARTITION BY labels.cluster_email) AS BIGINT) AS cluster_size
FROM rec JOIN labels ON rec.rid = labels.rid"""

HEAVY_HITTER_PRODUCTS_SQL = """
WITH c AS (SELECT product_name, count(*) AS n FROM pet_sales_flat WHERE product_name IS NOT NULL GROUP BY 1)
SELECT product_name, CAST(n AS DOUBLE) AS approx_rows FROM c
WHERE n >= (SELECT sum(n) FROM c) * 0.0075"""

# Exact quantiles by rank ceil(q * n). The quantile sketch returns exactly these while a group
# holds fewer rows than its accuracy (10,000); beyond that it stays within 1% of n in rank.
APPROX_SALE_VALUE_QUANTILES_SQL = """
WITH r AS (
  SELECT store_country, sale_total_price AS v,
         row_number() OVER (PARTITION BY store_country ORDER BY sale_total_price) AS k,
         count(*) OVER (PARTITION BY store_country) AS n
  FROM pet_sales_flat WHERE sale_total_price IS NOT NULL)
SELECT store_country, CAST(max(n) AS BIGINT) AS n,
       CAST(max(CASE WHEN k = ceil(0.25 * n) THEN v END) AS DECIMAL(10,2)) AS p25,
       CAST(max(CASE WHEN k = ceil(0.5 * n) THEN v END) AS DECIMAL(10,2)) AS p50,
       CAST(max(CASE WHEN k = ceil(0.75 * n) THEN v END) AS DECIMAL(10,2)) AS p75,
       CAST(max(CASE WHEN k = ceil(0.9 * n) THEN v END) AS DECIMAL(10,2)) AS p90
FROM r GROUP BY store_country"""

# Exact distinct counts; the HyperLogLog++ estimate must lie within 5% of them.
APPROX_CUSTOMERS_BY_COUNTRY_SQL = """
SELECT customer_country AS country, CAST(count(DISTINCT customer_email) AS DOUBLE) AS approx_customers
FROM pet_sales_flat WHERE customer_email IS NOT NULL GROUP BY 1"""

_HISTORY_ATTRS = "first_name, last_name, age, country, postal_code, pet_name, pet_type, pet_breed"

CUSTOMER_HISTORY_SCD2_SQL = f"""
WITH events AS (
  SELECT email, CAST(NULL AS DATE) AS day, {_HISTORY_ATTRS}, 'prior' AS src FROM customer_dim_prior
  QUALIFY row_number() OVER (PARTITION BY email ORDER BY customer_id NULLS LAST, first_name NULLS FIRST, last_name NULLS FIRST,
    age NULLS FIRST, country NULLS FIRST, postal_code NULLS FIRST, pet_name NULLS FIRST, pet_type NULLS FIRST, pet_breed NULLS FIRST) = 1
  UNION ALL
  SELECT DISTINCT customer_email, {us_date("sale_date")}, customer_first_name, customer_last_name, customer_age,
         customer_country, customer_postal_code, customer_pet_name, customer_pet_type, customer_pet_breed, 'sales'
  FROM pet_sales_flat WHERE customer_email IS NOT NULL AND {us_date("sale_date")} IS NOT NULL),
ordered AS (
  SELECT *, row_number() OVER w AS rn,
         CASE WHEN row_number() OVER w = 1
                OR (first_name, last_name, age, country, postal_code, pet_name, pet_type, pet_breed)
                   IS DISTINCT FROM (lag(first_name) OVER w, lag(last_name) OVER w, lag(age) OVER w, lag(country) OVER w,
                                     lag(postal_code) OVER w, lag(pet_name) OVER w, lag(pet_type) OVER w, lag(pet_breed) OVER w)
              THEN 1 ELSE 0 END AS changed
  FROM events
  WINDOW w AS (PARTITION BY email ORDER BY day ASC NULLS FIRST, first_name ASC NULLS FIRST, last_name ASC NULLS FIRST,
               age ASC NULLS FIRST, country ASC NULLS FIRST, postal_code ASC NULLS FIRST, pet_name ASC NULLS FIRST,
               pet_type ASC NULLS FIRST, pet_breed ASC NULLS FIRST)),
versioned AS (
  SELECT *, CAST(sum(changed) OVER (PARTITION BY email ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS version
  FROM ordered),
versions AS (
  SELECT email, version, any_value(first_name) AS first_name, any_value(last_name) AS last_name, any_value(age) AS age,
         any_value(country) AS country, any_value(postal_code) AS postal_code, any_value(pet_name) AS pet_name,
         any_value(pet_type) AS pet_type, any_value(pet_breed) AS pet_breed, min(day) AS valid_from, min(src) AS source,
         CAST(count(*) FILTER (WHERE src = 'sales') AS BIGINT) AS sale_days
  FROM versioned GROUP BY email, version)
SELECT (SELECT CAST(min(p.customer_id) AS BIGINT) FROM customer_dim_prior p WHERE p.email IS NOT DISTINCT FROM versions.email) AS customer_id,
       email, version, {_HISTORY_ATTRS}, valid_from,
       lead(valid_from) OVER (PARTITION BY email ORDER BY version) AS valid_to,
       lead(version) OVER (PARTITION BY email ORDER BY version) IS NULL AS is_current, source, sale_days
FROM versions"""

# Merge of today's customers into the earlier dimension. Where an email's latest-dated rows
# disagree the contract allows any of them, so this states the result only for data without
# such ties (sf0.01 has none). New keys continue above the largest earlier key in email order.
CUSTOMER_DIM_UPSERT_SQL = f"""
WITH r AS (
  SELECT customer_email AS email, coalesce({us_date("sale_date")}, DATE '0001-01-01') AS d,
         {{'first_name': customer_first_name, 'last_name': customer_last_name, 'age': customer_age,
          'country': customer_country, 'postal_code': customer_postal_code, 'pet_name': customer_pet_name,
          'pet_type': customer_pet_type, 'pet_breed': customer_pet_breed}} AS a
  FROM pet_sales_flat WHERE customer_email IS NOT NULL),
t AS (SELECT email, arg_max(a, d) AS a FROM r GROUP BY email)
SELECT CAST(p.customer_id AS BIGINT) AS customer_id,
       CASE WHEN t.email IS NULL THEN p.first_name ELSE t.a.first_name END AS first_name,
       CASE WHEN t.email IS NULL THEN p.last_name ELSE t.a.last_name END AS last_name,
       CASE WHEN t.email IS NULL THEN p.age ELSE t.a.age END AS age,
       p.email,
       CASE WHEN t.email IS NULL THEN p.country ELSE t.a.country END AS country,
       CASE WHEN t.email IS NULL THEN p.postal_code ELSE t.a.postal_code END AS postal_code,
       CASE WHEN t.email IS NULL THEN p.pet_name ELSE t.a.pet_name END AS pet_name,
       CASE WHEN t.email IS NULL THEN p.pet_type ELSE t.a.pet_type END AS pet_type,
       CASE WHEN t.email IS NULL THEN p.pet_breed ELSE t.a.pet_breed END AS pet_breed,
       CASE WHEN t.email IS NOT NULL AND (p.first_name, p.last_name, p.age, p.country, p.postal_code, p.pet_name, p.pet_type, p.pet_breed)
                 IS DISTINCT FROM (t.a.first_name, t.a.last_name, t.a.age, t.a.country, t.a.postal_code, t.a.pet_name, t.a.pet_type, t.a.pet_breed)
            THEN 'updated' ELSE 'kept' END AS action
FROM customer_dim_prior p LEFT JOIN t ON p.email = t.email
UNION ALL
SELECT CAST((SELECT max(customer_id) FROM customer_dim_prior) + row_number() OVER (ORDER BY t.email) AS BIGINT),
       t.a.first_name, t.a.last_name, t.a.age, t.email, t.a.country, t.a.postal_code, t.a.pet_name, t.a.pet_type,
       t.a.pet_breed, 'inserted'
FROM t WHERE t.email NOT IN (SELECT email FROM customer_dim_prior)"""

# CSV delivery ---------------------------------------------------------------------------
# An independent statement of the delivery rules in SQL: records are assembled from lines by
# the running quote count, fields are split by a regular expression (a field is a mix of
# unquoted runs and quoted segments with doubled quotes), unquoted and typed with TRY_CAST.

_FLAT_KINDS = [
    ("id", "int"), ("customer_first_name", "s"), ("customer_last_name", "s"), ("customer_age", "int"),
    ("customer_email", "s"), ("customer_country", "s"), ("customer_postal_code", "s"), ("customer_pet_type", "s"),
    ("customer_pet_name", "s"), ("customer_pet_breed", "s"), ("seller_first_name", "s"), ("seller_last_name", "s"),
    ("seller_email", "s"), ("seller_country", "s"), ("seller_postal_code", "s"), ("product_name", "s"),
    ("product_category", "s"), ("product_price", "DECIMAL(10,2)"), ("product_quantity", "int"), ("sale_date", "s"),
    ("sale_customer_id", "int"), ("sale_seller_id", "int"), ("sale_product_id", "int"), ("sale_quantity", "int"),
    ("sale_total_price", "DECIMAL(10,2)"), ("store_name", "s"), ("store_location", "s"), ("store_city", "s"),
    ("store_state", "s"), ("store_country", "s"), ("store_phone", "s"), ("store_email", "s"), ("pet_category", "s"),
    ("product_weight", "DECIMAL(10,2)"), ("product_color", "s"), ("product_size", "s"), ("product_brand", "s"),
    ("product_material", "s"), ("product_description", "s"), ("product_rating", "DECIMAL(3,2)"),
    ("product_reviews", "int"), ("product_release_date", "s"), ("product_expiry_date", "s"), ("supplier_name", "s"),
    ("supplier_contact", "s"), ("supplier_email", "s"), ("supplier_phone", "s"), ("supplier_address", "s"),
    ("supplier_city", "s"), ("supplier_country", "s"),
]


def _raw_field(i: int) -> str:
    f = f"fields[{i + 1}]"
    return (f"CASE WHEN {f} = '' THEN NULL WHEN {f} NOT LIKE '%\"%' THEN {f} "
            f"WHEN regexp_full_match({f}, '\"([^\"]|\"\")*\"') THEN replace({f}[2:length({f}) - 1], '\"\"', '\"') "
            f"ELSE {f} END")


def _typed_field(raw: str, kind: str) -> str:
    if kind == "s":
        return raw
    if kind == "int":
        return f"CASE WHEN regexp_full_match({raw}, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST(trim({raw}) AS INTEGER) END"
    return f"TRY_CAST({raw} AS {kind})"


_PARSED_CTES = f"""
body AS (
  SELECT file_name, line_no, line,
         CASE WHEN sum(length(line) - length(replace(line, '"', ''))) OVER (PARTITION BY file_name ORDER BY line_no
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) % 2 = 0 THEN 1 ELSE 0 END AS closes
  FROM sales_csv_lines WHERE line_no >= 2),
numbered AS (
  SELECT *, CAST(coalesce(sum(closes) OVER (PARTITION BY file_name ORDER BY line_no
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + 1 AS INTEGER) AS record_no
  FROM body),
records AS (
  SELECT file_name, record_no, string_agg(line, chr(10) ORDER BY line_no) AS record FROM numbered GROUP BY 1, 2),
split AS (
  SELECT file_name, record_no, record,
         regexp_extract_all(',' || record, ',([^,"]*(?:"[^"]*(?:""[^"]*)*"[^,"]*)*)', 1) AS fields
  FROM records),
raw AS (
  SELECT file_name, record_no, len(fields) = 50 AND array_to_string(fields, ',') = record AS well_formed,
         {", ".join(f"{_raw_field(i)} AS r_{name}" for i, (name, _) in enumerate(_FLAT_KINDS))}
  FROM split),
parsed AS (
  SELECT file_name, record_no,
         {", ".join(f"{_typed_field('r_' + name, kind)} AS {name}" for name, kind in _FLAT_KINDS)},
         NOT well_formed OR {" OR ".join(f"(r_{name} IS NOT NULL AND ({_typed_field('r_' + name, kind)}) IS NULL)"
                                         for name, kind in _FLAT_KINDS if kind != "s")} AS bad
  FROM raw),
committed AS (SELECT DISTINCT file_name FROM loaded_files WHERE finished_at IS NOT NULL),
file_stats AS (SELECT file_name, count(*) AS records, count(*) FILTER (WHERE bad) AS bad_records FROM parsed GROUP BY 1),
accepted AS (
  SELECT p.* FROM parsed p JOIN file_stats s ON p.file_name = s.file_name
  WHERE s.bad_records = 0 AND p.file_name NOT IN (SELECT file_name FROM committed))"""

CSV_DELIVERY_LOAD_SQL = f"""WITH {_PARSED_CTES}
SELECT file_name, record_no, {", ".join(name for name, _ in _FLAT_KINDS)} FROM accepted"""

CSV_IMPORT_REPORT_SQL = f"""WITH {_PARSED_CTES},
names AS (SELECT file_name FROM sales_csv_lines UNION SELECT file_name FROM delivery_manifest),
arrived AS (SELECT DISTINCT file_name FROM sales_csv_lines)
SELECT n.file_name, CAST(coalesce(s.records, 0) AS BIGINT) AS records, CAST(coalesce(s.bad_records, 0) AS BIGINT) AS bad_records,
       CASE WHEN n.file_name NOT IN (SELECT file_name FROM arrived) THEN 'missing'
            WHEN n.file_name IN (SELECT file_name FROM committed) THEN 'skipped'
            WHEN coalesce(s.bad_records, 0) > 0 THEN 'rejected' ELSE 'loaded' END AS status
FROM names n LEFT JOIN file_stats s ON n.file_name = s.file_name"""

DELIVERY_RECONCILIATION_SQL = f"""WITH {_PARSED_CTES},
names AS (SELECT file_name FROM sales_csv_lines UNION SELECT file_name FROM delivery_manifest),
content AS (SELECT file_name, list(line ORDER BY line_no) AS body FROM sales_csv_lines GROUP BY 1),
dups AS (SELECT a.file_name, min(b.file_name) AS duplicate_of FROM content a JOIN content b
         ON a.body = b.body AND a.file_name <> b.file_name GROUP BY 1)
SELECT n.file_name, m.expected_records,
       CAST(CASE WHEN c.file_name IS NOT NULL THEN coalesce(s.records, 0) END AS BIGINT) AS actual_records,
       c.file_name IS NOT NULL AS arrived,
       CAST(m.expected_records AS BIGINT) = CAST(CASE WHEN c.file_name IS NOT NULL THEN coalesce(s.records, 0) END AS BIGINT)
         AS counts_match,
       d.duplicate_of
FROM names n LEFT JOIN delivery_manifest m ON n.file_name = m.file_name
LEFT JOIN content c ON n.file_name = c.file_name
LEFT JOIN file_stats s ON n.file_name = s.file_name
LEFT JOIN dups d ON n.file_name = d.file_name"""

LATE_DELIVERY_RECORDS_SQL = f"""WITH {_PARSED_CTES}
SELECT file_name, record_no, sale_date, {us_date("sale_date")} AS sale_day,
       CAST(DATE '2024-10-01' - {us_date("sale_date")} AS INTEGER) AS days_late
FROM accepted WHERE {us_date("sale_date")} < DATE '2024-10-01'"""

CSV_REJECTED_FILES_SQL = f"""WITH {_PARSED_CTES},
reasons AS (
  SELECT p.file_name, p.record_no,
         CASE WHEN NOT r.well_formed THEN
                   CASE WHEN (length(s.record) - length(replace(s.record, '"', ''))) % 2 = 1 THEN 'unbalanced quote'
                        ELSE CAST(len(s.fields) AS VARCHAR) || ' fields' END
              ELSE 'bad value in ' || concat_ws(', ', {", ".join(
                  f"CASE WHEN r.r_{name} IS NOT NULL AND ({_typed_field('r.r_' + name, kind)}) IS NULL THEN '{name}' END"
                  for name, kind in _FLAT_KINDS if kind != "s")}) END AS reason
  FROM parsed p JOIN raw r USING (file_name, record_no) JOIN split s USING (file_name, record_no) WHERE p.bad)
SELECT s.file_name, CAST(s.records AS BIGINT) AS records, CAST(s.bad_records AS BIGINT) AS bad_records,
       'record ' || CAST(min(x.record_no) AS VARCHAR) || ': ' || arg_min(x.reason, x.record_no) AS reason
FROM file_stats s JOIN reasons x ON s.file_name = x.file_name
WHERE s.file_name NOT IN (SELECT file_name FROM committed)
GROUP BY s.file_name, s.records, s.bad_records"""

_DATED_PRODUCTS = f"""dated AS (
  SELECT *, {us_date("sale_date")} AS day FROM pet_sales_flat
  WHERE {us_date("sale_date")} IS NOT NULL AND product_name IS NOT NULL AND product_price IS NOT NULL
    AND product_size IS NOT NULL AND product_weight IS NOT NULL)"""

PRODUCT_STOCK_COVER_SQL = f"""WITH {_DATED_PRODUCTS},
latest AS (SELECT product_name, product_price, product_size, product_weight, max(day) AS last_sale FROM dated GROUP BY ALL),
stocks AS (
  SELECT l.*, (SELECT min(product_quantity) FROM dated d WHERE d.product_name = l.product_name AND d.product_price = l.product_price
                AND d.product_size = l.product_size AND d.product_weight = l.product_weight AND d.day = l.last_sale) AS stock
  FROM latest l),
sold AS (
  SELECT product_name, product_price, product_size, product_weight, sum(sale_quantity) AS units FROM dated
  WHERE day > (SELECT max(day) FROM dated) - 90 GROUP BY ALL)
SELECT s.*, CAST(coalesce(units, 0) AS BIGINT) AS units_sold,
       CASE WHEN coalesce(units, 0) <> 0 THEN CAST(stock AS DOUBLE) * 90 / units END AS days_of_cover
FROM stocks s LEFT JOIN sold USING (product_name, product_price, product_size, product_weight)"""

MONTHLY_REVENUE_RESTATEMENT_SQL = f"""WITH {_PARSED_CTES},
added AS (
  SELECT CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month, coalesce(sum(sale_total_price), 0) AS amount, count(*) AS n
  FROM (SELECT sale_total_price, {us_date("sale_date")} AS day FROM accepted) WHERE day IS NOT NULL GROUP BY ALL),
earlier AS (
  SELECT year(day) AS year, month(day) AS month, coalesce(sum(sale_total_price), 0) AS amount
  FROM (SELECT sale_total_price, {us_date("sale_date")} AS day FROM pet_sales_flat) WHERE day IS NOT NULL GROUP BY ALL)
SELECT a.year, a.month, CAST(coalesce(e.amount, 0) AS DECIMAL(20,2)) AS revenue_before, CAST(a.amount AS DECIMAL(20,2)) AS revenue_added,
       CAST(coalesce(e.amount, 0) + a.amount AS DECIMAL(20,2)) AS revenue_after, a.n AS sales_added,
       CASE WHEN coalesce(e.amount, 0) <> 0 THEN 100 * CAST(a.amount AS DOUBLE) / CAST(e.amount AS DOUBLE) END AS change_pct,
       last_day(make_date(a.year, a.month, 1)) < DATE '2024-10-01' AS closed
FROM added a LEFT JOIN earlier e ON a.year = e.year AND a.month = e.month"""
