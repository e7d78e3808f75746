"""Reference SQL (DuckDB dialect) stating what the main queries return.

Each statement reads the ledger tables registered as views under their own
names (invoice_lines, stock_exclusions, text_extract) and is written
independently of the Spark plans: it uses the plain full feature grid from
the data set's first month, exact SQL medians and direct joins, so agreement
with the Spark jobs is a real check. Statements are assembled from shared
common-table expressions; ``ORACLES`` maps query names to statements.
"""

from __future__ import annotations


def _idx(m: str) -> str:
    return f"(CAST(substr({m}, 1, 4) AS INTEGER) * 12 + CAST(substr({m}, 6, 2) AS INTEGER) - 1)"


def _month(i: str) -> str:
    return f"printf('%04d-%02d', ({i}) // 12, ({i}) % 12 + 1)"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


FIRST, PARTIAL, LAST_FULL = "2021-03", "2023-03", "2023-02"
FIRST_IDX = 2021 * 12 + 2
PARTIAL_IDX = 2023 * 12 + 2

CTE_NORM = f"""
norm AS (
  SELECT {_strip('invoice')} AS invoice,
         upper({_strip('stock_code')}) AS stock_code,
         nullif({_strip('description')}, '') AS description,
         quantity, invoice_date, price, customer_id, country, source_sheet,
         strftime(invoice_date, '%Y-%m') AS month
  FROM invoice_lines)"""

CTE_CLEAN = CTE_NORM + f""",
excl AS (
  SELECT DISTINCT upper({_strip('stock_code')}) AS code FROM stock_exclusions WHERE status = 'confirmed'),
surv AS (
  SELECT * FROM norm
  WHERE NOT (coalesce(starts_with(invoice, 'C'), false) OR coalesce(starts_with(invoice, 'A'), false))
    AND quantity > 0 AND price > 0
    AND stock_code NOT IN (SELECT code FROM excl)),
kept AS (
  SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country,
         min(source_sheet) AS source_sheet, min(month) AS month, count(*) AS copies
  FROM surv GROUP BY invoice, stock_code, description, quantity, invoice_date, price, customer_id, country),
dcount AS (
  SELECT stock_code, description, count(*) AS n FROM kept WHERE description IS NOT NULL GROUP BY 1, 2),
canon AS (
  SELECT stock_code, description, n, nv FROM (
    SELECT stock_code, description, n, count(*) OVER (PARTITION BY stock_code) AS nv,
           row_number() OVER (PARTITION BY stock_code ORDER BY n DESC, description) AS rn
    FROM dcount) WHERE rn = 1),
clean AS (
  SELECT k.invoice, k.stock_code, c.description, k.description AS description_raw, k.quantity,
         k.invoice_date, k.month, k.price, k.customer_id, k.country, k.quantity * k.price AS line_revenue,
         k.month = '{PARTIAL}' AS is_partial_month, k.quantity > 5000 AS is_abnormal_qty, k.source_sheet
  FROM kept k LEFT JOIN canon c USING (stock_code)),
rets AS (
  SELECT upper({_strip('stock_code')}) AS stock_code, strftime(invoice_date, '%Y-%m') AS month,
         abs(quantity) AS quantity_abs, {_strip('invoice')} AS invoice
  FROM invoice_lines WHERE starts_with({_strip('invoice')}, 'C'))"""

CTE_PANEL = CTE_CLEAN + f""",
pm AS (
  SELECT stock_code, month, {_idx('month')} AS idx, sum(quantity) AS units_sold, sum(line_revenue) AS gross_revenue,
         count(DISTINCT invoice) AS invoice_count, count(*) AS sale_line_count,
         count(DISTINCT customer_id) AS customer_count, max(quantity) AS max_line_qty, max(description) AS description
  FROM clean GROUP BY stock_code, month),
pend AS (SELECT greatest({PARTIAL_IDX}, max(idx)) AS e FROM pm),
pbounds AS (SELECT stock_code, min(idx) AS f, max(description) AS description FROM pm GROUP BY 1),
dense AS (
  SELECT b.stock_code, b.description, unnest(generate_series(b.f, pend.e)) AS idx FROM pbounds b, pend),
filled AS (
  SELECT d.stock_code, d.idx, {_month('d.idx')} AS month, d.description,
         coalesce(p.units_sold, 0) AS units_sold, coalesce(p.gross_revenue, 0.0) AS gross_revenue,
         coalesce(p.invoice_count, 0) AS invoice_count, coalesce(p.sale_line_count, 0) AS sale_line_count,
         coalesce(p.customer_count, 0) AS customer_count, coalesce(p.max_line_qty, 0) AS max_line_qty
  FROM dense d LEFT JOIN pm p ON p.stock_code = d.stock_code AND p.idx = d.idx),
retm AS (SELECT stock_code, month, sum(quantity_abs) AS returned_units FROM rets GROUP BY 1, 2),
panel AS (
  SELECT f.month, f.stock_code, f.description, f.units_sold, f.gross_revenue,
         coalesce(last_value(CASE WHEN f.units_sold > 0 THEN f.gross_revenue / f.units_sold END IGNORE NULLS)
                  OVER (PARTITION BY f.stock_code ORDER BY f.idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0)
           AS avg_unit_price,
         f.invoice_count, f.sale_line_count, f.customer_count, f.max_line_qty,
         coalesce(r.returned_units, 0) AS returned_units, f.month = '{PARTIAL}' AS is_partial_month, f.idx
  FROM filled f LEFT JOIN retm r ON r.stock_code = f.stock_code AND r.month = f.month)"""


def _abc(name: str, where: str) -> str:
    return f""",
{name}_rev AS (SELECT stock_code, sum(gross_revenue) AS revenue, sum(units_sold) AS units FROM panel WHERE {where} GROUP BY 1),
{name} AS (
  SELECT stock_code, revenue, units, revenue / sum(revenue) OVER () AS revenue_share,
         sum(revenue) OVER (ORDER BY revenue DESC, stock_code ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           / sum(revenue) OVER () AS cum_share,
         row_number() OVER (ORDER BY revenue DESC, stock_code) AS rnk, count(*) OVER () AS n_products,
         sum(revenue) OVER () AS total
  FROM {name}_rev),
{name}_cls AS (
  SELECT *, CASE WHEN revenue <= 0 THEN 'C' WHEN cum_share <= 0.80 + 1e-9 THEN 'A'
                 WHEN cum_share <= 0.95 + 1e-9 THEN 'B' ELSE 'C' END AS abc_class FROM {name})"""


CTE_ABC = CTE_PANEL + _abc("abc", "month <= '2022-08'") + """,
abc_train AS (
  SELECT p.stock_code, coalesce(a.abc_class, 'C') AS abc_class, coalesce(a.revenue_share, 0.0) AS revenue_share,
         coalesce(a.cum_share, 0.0) AS cum_share,
         CASE WHEN a.stock_code IS NULL THEN 'default_no_train_history' ELSE 'training_window' END AS abc_source
  FROM (SELECT DISTINCT stock_code FROM panel) p LEFT JOIN abc_cls a USING (stock_code))"""


def _features_cte(name: str, first_t: str, last_t: str) -> str:
    return f""",
{name}_grid AS (
  SELECT b.stock_code, unnest(generate_series({FIRST_IDX}, greatest(b.l, {_idx(f"'{last_t}'")}))) AS idx
  FROM (SELECT stock_code, max(idx) AS l FROM panel GROUP BY 1) b),
{name}_g AS (
  SELECT g.stock_code, g.idx, coalesce(p.units_sold, 0) AS u, p.invoice_count, p.avg_unit_price
  FROM {name}_grid g LEFT JOIN panel p ON p.stock_code = g.stock_code AND p.idx = g.idx),
{name}_w AS (
  SELECT stock_code, idx, {_month('idx - 1')} AS forecast_origin, {_month('idx')} AS target_month,
    lag(u, 1) OVER w AS lag_1, lag(u, 2) OVER w AS lag_2, lag(u, 3) OVER w AS lag_3,
    avg(u) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rolling_mean_3,
    avg(u) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS rolling_mean_6,
    median(u) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS rolling_median_6,
    stddev_pop(u) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rolling_std_3,
    max(u) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS rolling_max_6,
    sum(CASE WHEN u > 0 THEN 1 ELSE 0 END) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS nonzero_months_6,
    idx - max(CASE WHEN u > 0 THEN idx END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS months_since_last_sale,
    idx - min(CASE WHEN u > 0 THEN idx END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS product_age_months,
    lag(coalesce(invoice_count, 0), 1) OVER w AS invoice_count_lag_1,
    lag(avg_unit_price, 1) OVER w AS avg_unit_price_lag_1,
    idx % 12 + 1 AS target_month_of_year, (idx % 12) // 3 + 1 AS target_quarter, u AS y,
    coalesce(sum(u) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING), 0) > 0 AS is_active
  FROM {name}_g WINDOW w AS (PARTITION BY stock_code ORDER BY idx)),
{name} AS (
  SELECT * FROM {name}_w WHERE is_active AND target_month BETWEEN '{first_t}' AND '{last_t}')"""


CTE_FEATURES = CTE_ABC + _features_cte("features", "2021-06", "2023-02")

FEATURE_COLS = (
    "stock_code, forecast_origin, target_month, lag_1, lag_2, lag_3, rolling_mean_3, rolling_mean_6, "
    "rolling_median_6, rolling_std_3, rolling_max_6, nonzero_months_6, months_since_last_sale, "
    "product_age_months, invoice_count_lag_1, avg_unit_price_lag_1, target_month_of_year, target_quarter, y, is_active"
)


def _backtest_rows(src: str) -> str:
    return f"""
  SELECT f.forecast_origin, f.target_month, f.stock_code, 'B1_last_month' AS model, CAST(f.y AS DOUBLE) AS actual,
         CAST(f.lag_1 AS DOUBLE) AS prediction_raw FROM {src} f
  UNION ALL
  SELECT f.forecast_origin, f.target_month, f.stock_code, 'B2_ma3', CAST(f.y AS DOUBLE), CAST(f.rolling_mean_3 AS DOUBLE) FROM {src} f
  UNION ALL
  SELECT f.forecast_origin, f.target_month, f.stock_code, 'B3_seasonal_naive', CAST(f.y AS DOUBLE), CAST(p.units_sold AS DOUBLE)
  FROM {src} f LEFT JOIN panel p ON p.stock_code = f.stock_code AND p.idx = f.idx - 12"""


CTE_BACKTEST = CTE_FEATURES + f""",
bt_raw AS ({_backtest_rows("(SELECT * FROM features WHERE target_month BETWEEN '2021-09' AND '2023-02')")}),
backtest AS (
  SELECT forecast_origin, target_month, stock_code, model, actual, prediction_raw,
         CASE WHEN prediction_raw IS NULL THEN NULL ELSE greatest(prediction_raw, 0.0) END AS prediction,
         actual - CASE WHEN prediction_raw IS NULL THEN NULL ELSE greatest(prediction_raw, 0.0) END AS residual
  FROM bt_raw),
holdout AS (SELECT * FROM backtest WHERE target_month BETWEEN '2022-09' AND '2023-02')"""


def _metrics(src: str, by: str, extra: str = "") -> str:
    return f"""
  SELECT {by},
    CASE WHEN sum(actual) <> 0 THEN sum(abs(actual - prediction)) / sum(actual) END AS wmape,
    CASE WHEN sum(actual) <> 0 THEN sum(prediction - actual) / sum(actual) END AS bias,
    avg(abs(actual - prediction)) AS mae, sqrt(avg((actual - prediction) * (actual - prediction))) AS rmse,
    count(*) AS n_rows{extra}
  FROM {src} WHERE prediction IS NOT NULL GROUP BY {by}"""


def _sigma_cte(name: str, targets: str, residuals: str) -> str:
    """Exact MAD sigma with product, class and global fallbacks for the (stock_code, target_month, model) targets."""
    return f""",
{name}_t AS (SELECT t.stock_code, t.target_month, t.model, a.abc_class FROM ({targets}) t LEFT JOIN abc_train a USING (stock_code)),
{name}_r AS (SELECT r.stock_code, r.target_month AS rt, r.model, r.residual AS e, a.abc_class
             FROM ({residuals}) r LEFT JOIN abc_train a USING (stock_code) WHERE r.residual IS NOT NULL),
{name}_months AS (SELECT DISTINCT model, target_month FROM {name}_t),
{name}_prod_pool AS (
  SELECT t.stock_code, t.target_month, t.model, r.e FROM (SELECT DISTINCT stock_code, target_month, model FROM {name}_t) t
  JOIN {name}_r r ON r.stock_code = t.stock_code AND r.model = t.model AND r.rt < t.target_month),
{name}_prod_med AS (SELECT stock_code, target_month, model, median(e) AS m, count(*) AS n FROM {name}_prod_pool GROUP BY 1, 2, 3),
{name}_prod AS (
  SELECT p.stock_code, p.target_month, p.model, 1.4826 * median(abs(p.e - m.m)) AS s, any_value(m.n) AS n
  FROM {name}_prod_pool p JOIN {name}_prod_med m USING (stock_code, target_month, model) GROUP BY 1, 2, 3),
{name}_cls_pool AS (
  SELECT c.abc_class, c.target_month, c.model, r.e FROM (SELECT DISTINCT abc_class, target_month, model FROM {name}_t) c
  JOIN {name}_r r ON r.abc_class = c.abc_class AND r.model = c.model AND r.rt < c.target_month),
{name}_cls_med AS (SELECT abc_class, target_month, model, median(e) AS m, count(*) AS n FROM {name}_cls_pool GROUP BY 1, 2, 3),
{name}_cls AS (
  SELECT p.abc_class, p.target_month, p.model, 1.4826 * median(abs(p.e - m.m)) AS s, any_value(m.n) AS n
  FROM {name}_cls_pool p JOIN {name}_cls_med m USING (abc_class, target_month, model) GROUP BY 1, 2, 3),
{name}_glob_pool AS (
  SELECT g.target_month, g.model, r.e FROM {name}_months g JOIN {name}_r r ON r.model = g.model AND r.rt < g.target_month),
{name}_glob_med AS (SELECT target_month, model, median(e) AS m FROM {name}_glob_pool GROUP BY 1, 2),
{name}_glob AS (
  SELECT p.target_month, p.model, 1.4826 * median(abs(p.e - m.m)) AS s
  FROM {name}_glob_pool p JOIN {name}_glob_med m USING (target_month, model) GROUP BY 1, 2),
{name} AS (
  SELECT t.stock_code, t.target_month, t.model,
    CASE WHEN coalesce(p.n, 0) >= 6 THEN p.s WHEN coalesce(c.n, 0) >= 6 THEN c.s ELSE g.s END AS sigma,
    CASE WHEN coalesce(p.n, 0) >= 6 THEN 'product' WHEN coalesce(c.n, 0) >= 6 THEN 'abc_group' ELSE 'global' END AS sigma_source,
    coalesce(p.n, 0) AS n_residuals_product, t.abc_class
  FROM {name}_t t
  LEFT JOIN {name}_prod p ON p.stock_code = t.stock_code AND p.target_month = t.target_month AND p.model = t.model
  LEFT JOIN {name}_cls c ON c.abc_class = t.abc_class AND c.target_month = t.target_month AND c.model = t.model
  LEFT JOIN {name}_glob g ON g.target_month = t.target_month AND g.model = t.model)"""


CTE_SIGMA = CTE_BACKTEST + _sigma_cte(
    "sigma", "SELECT stock_code, target_month, model FROM holdout", "SELECT stock_code, target_month, model, residual FROM backtest"
)

CTE_POLICY = CTE_SIGMA + """,
full_keys AS (
  SELECT stock_code, target_month FROM holdout WHERE prediction IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT model) = 3),
prow AS (
  SELECT h.stock_code, h.target_month, a.abc_class, h.actual, h.model, h.prediction AS forecast, s.sigma, s.sigma_source
  FROM holdout h JOIN full_keys k USING (stock_code, target_month)
  LEFT JOIN sigma s USING (stock_code, target_month, model) LEFT JOIN abc_train a USING (stock_code)),
pz AS (SELECT * FROM (VALUES ('forecast_only'), ('forecast_plus_ss')) p(policy), (VALUES (1.28::DOUBLE), (1.645::DOUBLE), (2.05::DOUBLE)) z(z)),
replay0 AS (
  SELECT r.*, pz.policy, pz.z,
    CAST(ceil(greatest(round(r.forecast + pz.z * CASE WHEN pz.policy = 'forecast_only' THEN 0.0 ELSE r.sigma END, 9), 0.0)) AS BIGINT)
      AS target_inventory
  FROM prow r, pz),
replay AS (
  SELECT stock_code, target_month, abc_class, model, policy, z, actual, forecast, sigma, sigma_source, target_inventory,
    greatest(actual - target_inventory, 0.0) AS shortage, greatest(target_inventory - actual, 0.0) AS excess,
    least(CAST(target_inventory AS DOUBLE), actual) AS fulfilled
  FROM replay0)"""


def _kpi(by: str, scope: str, group: str) -> str:
    return f"""
  SELECT model, policy, z, '{scope}' AS scope, {group} AS "group",
    CASE WHEN sum(actual) <> 0 THEN sum(fulfilled) / sum(actual) END AS fill_rate,
    sum(shortage) AS stockout_units, sum(excess) AS excess_units,
    avg(CASE WHEN shortage > 0 THEN 1.0 ELSE 0.0 END) AS stockout_skumonth_rate,
    CASE WHEN sum(shortage) <> 0 THEN sum(excess) / sum(shortage) END AS excess_per_unit_shortage, count(*) AS n_rows
  FROM replay GROUP BY model, policy, z{by}"""


CTE_OPERATIONAL = CTE_BACKTEST + _features_cte("opf", "2023-03", "2023-03") + _sigma_cte(
    "opsig",
    "SELECT stock_code, target_month, 'B2_ma3' AS model FROM opf",
    "SELECT stock_code, target_month, model, residual FROM backtest WHERE model = 'B2_ma3'",
) + """,
plan AS (
  SELECT p.stock_code, p.description, '2023-02' AS forecast_origin, '2023-03' AS target_month, 'B2_ma3' AS model,
    f.rolling_mean_3 AS forecast, s.sigma, s.sigma_source, s.n_residuals_product,
    CASE WHEN f.stock_code IS NOT NULL THEN 1.645 END AS z,
    CASE WHEN f.stock_code IS NOT NULL THEN 1.645 * s.sigma END AS safety_stock,
    CASE WHEN f.stock_code IS NOT NULL THEN CAST(ceil(greatest(round(f.rolling_mean_3 + 1.645 * s.sigma, 9), 0.0)) AS BIGINT) END
      AS target_inventory,
    CASE WHEN f.stock_code IS NOT NULL THEN s.sigma / greatest(f.rolling_mean_3, 1.0) END AS uncertainty_ratio,
    a.abc_class, f.lag_1 AS last_month_units, f.rolling_mean_3 AS ma3_units,
    f.months_since_last_sale, f.product_age_months,
    CASE WHEN f.stock_code IS NOT NULL THEN 'Forecast'
         WHEN p.first_month > '2023-02' THEN 'Insufficient History / New Product'
         ELSE 'Inactive (no sales in last 6 months)' END AS status, 'plan' AS run_id
  FROM (SELECT stock_code, max(description) AS description, min(month) AS first_month FROM panel GROUP BY 1) p
  LEFT JOIN opf f USING (stock_code) LEFT JOIN opsig s USING (stock_code) LEFT JOIN abc_train a USING (stock_code))"""


def _with(ctes: str, body: str) -> str:
    return "WITH " + ctes.strip() + "\n" + body


CLEAN_TRANSACTIONS_SQL = _with(CTE_CLEAN, "SELECT * FROM clean")
RETURNS_LINES_SQL = _with(CTE_CLEAN, "SELECT * FROM rets")
CANONICAL_DESCRIPTION_SQL = _with(
    CTE_CLEAN,
    """SELECT k.stock_code, c.description, coalesce(c.n, 0) AS n_lines, coalesce(c.nv, 0) AS n_variants
       FROM (SELECT DISTINCT stock_code FROM kept) k LEFT JOIN canon c USING (stock_code)""",
)
NORMALISE_KEYS_SQL = _with(
    CTE_NORM,
    f"""SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country, source_sheet,
               month, coalesce(month = '{PARTIAL}', false) AS is_partial_month FROM norm""",
)
CLEANING_WATERFALL_SQL = _with(
    CTE_CLEAN,
    """, tag AS (
  SELECT n.*, CASE WHEN coalesce(starts_with(invoice, 'C'), false) OR coalesce(starts_with(invoice, 'A'), false) THEN 5
                   WHEN quantity IS NULL OR quantity <= 0 THEN 6 WHEN price IS NULL OR price <= 0 THEN 7
                   WHEN stock_code IN (SELECT code FROM excl) THEN 8 END AS step FROM norm n),
removed AS (
  SELECT step, count(*) AS r, sum(quantity) AS u, sum(CAST(quantity AS DECIMAL(38, 8)) * CAST(price AS DECIMAL(38, 8))) AS v
  FROM tag WHERE step IS NOT NULL GROUP BY 1
  UNION ALL
  SELECT 9, sum(copies - 1), sum((copies - 1) * quantity), sum(CAST((copies - 1) * quantity AS DECIMAL(38, 8)) * CAST(price AS DECIMAL(38, 8)))
  FROM kept),
tot AS (SELECT count(*) AS r, sum(quantity) AS u, sum(CAST(quantity AS DECIMAL(38, 8)) * CAST(price AS DECIMAL(38, 8))) AS v FROM norm),
steps AS (SELECT * FROM (VALUES
  (1, 'dataset_intake', 'load_raw'), (2, 'raw_schema_validation', 'required_columns'),
  (3, 'normalise_keys', 'strip_upper_stockcode'), (4, 'convert_dates', 'month_and_partial_flag'),
  (5, 'remove_cancellations_adjustments', 'cancellation_prefixes,adjustment_prefixes'),
  (6, 'remove_nonpositive_quantity', 'drop_quantity_at_or_below'), (7, 'remove_nonpositive_price', 'drop_price_at_or_below'),
  (8, 'remove_non_inventory_codes', 'non_inventory_file'), (9, 'remove_exact_duplicates', 'duplicate_policy'),
  (10, 'canonical_descriptions', 'most_frequent_nonempty')) s(step_no, step, rule)),
chain AS (
  SELECT s.step_no, s.step, s.rule, coalesce(r.r, 0) AS rr, coalesce(r.u, 0) AS ru, coalesce(r.v, 0) AS rv FROM steps s LEFT JOIN removed r ON r.step = s.step_no)
SELECT c.step_no, c.step, c.rule,
  t.r - coalesce(sum(rr) OVER (ORDER BY step_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS rows_before,
  rr AS rows_removed, t.r - sum(rr) OVER (ORDER BY step_no) AS rows_after,
  t.u - coalesce(sum(ru) OVER (ORDER BY step_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS units_before,
  ru AS units_removed, t.u - sum(ru) OVER (ORDER BY step_no) AS units_after,
  CAST(round(t.v - sum(rv) OVER (ORDER BY step_no), 2) AS DOUBLE) AS revenue_after
FROM chain c, tot t""",
)

MONTHLY_AGGREGATE_SQL = _with(
    CTE_PANEL,
    """SELECT stock_code, month, units_sold, gross_revenue, invoice_count, sale_line_count, customer_count, max_line_qty FROM pm""",
)
BUILD_PANEL_SQL = _with(
    CTE_PANEL,
    """SELECT month, stock_code, description, units_sold, gross_revenue, avg_unit_price, invoice_count, sale_line_count,
              customer_count, max_line_qty, returned_units, is_partial_month FROM panel""",
)
ORPHAN_RETURNS_SQL = _with(
    CTE_PANEL,
    """SELECT r.stock_code, r.month, CAST(r.returned_units AS BIGINT) AS returned_units
       FROM retm r ANTI JOIN panel p ON p.stock_code = r.stock_code AND p.month = r.month""",
)
ACTIVE_MASK_SQL = _with(
    CTE_PANEL,
    """SELECT stock_code, month,
         coalesce(sum(units_sold) OVER (PARTITION BY stock_code ORDER BY idx RANGE BETWEEN 6 PRECEDING AND 1 PRECEDING), 0) > 0
           AS is_active FROM panel""",
)
ABC_CLASSIFY_SQL = _with(CTE_ABC, "SELECT stock_code, revenue, revenue_share, cum_share, abc_class FROM abc_cls")
ABC_TRAIN_SQL = _with(CTE_ABC, "SELECT * FROM abc_train")
BUILD_FEATURES_SQL = _with(CTE_FEATURES, f"SELECT {FEATURE_COLS} FROM features")
TEMPORAL_SPLIT_SQL = _with(
    CTE_FEATURES,
    """SELECT stock_code, target_month, target_month BETWEEN '2021-06' AND '2022-08' AS is_train,
              target_month BETWEEN '2022-04' AND '2022-08' AS is_validation,
              target_month BETWEEN '2022-09' AND '2023-02' AS is_holdout FROM features""",
)
BASELINE_BACKTEST_SQL = _with(CTE_BACKTEST, "SELECT * FROM backtest")
HOLDOUT_EVALUATION_SQL = _with(
    CTE_BACKTEST,
    """, m AS (""" + _metrics("holdout", "model", ", sum(actual) AS sum_actual, sum(prediction) AS sum_forecast, "
                      "avg(CASE WHEN prediction_raw < 0 THEN 1.0 ELSE 0.0 END) AS negative_share") + """),
cov AS (SELECT model, count(prediction) * 1.0 / count(*) AS coverage_share FROM holdout GROUP BY 1)
SELECT c.model, wmape, bias, mae, rmse, coalesce(n_rows, 0) AS n_rows, sum_actual, sum_forecast, negative_share, coverage_share
FROM cov c LEFT JOIN m USING (model)""",
)
HOLDOUT_BY_MONTH_SQL = _with(CTE_BACKTEST, _metrics("holdout", "model, target_month"))
HOLDOUT_BY_ABC_SQL = _with(
    CTE_BACKTEST,
    _metrics("(SELECT h.*, a.abc_class FROM holdout h LEFT JOIN abc_train a USING (stock_code))", "model, abc_class",
             ", sum(actual) AS sum_actual"),
)
FORECAST_METRICS_SQL = _with(
    CTE_BACKTEST,
    _metrics("backtest", "model, stock_code", ", sum(actual) AS sum_actual, sum(prediction) AS sum_forecast, "
             "avg(CASE WHEN prediction_raw < 0 THEN 1.0 ELSE 0.0 END) AS negative_share"),
)
BACKTEST_BY_ORIGIN_SQL = _with(
    CTE_BACKTEST,
    """SELECT model, forecast_origin, count(*) AS n_rows,
         CASE WHEN sum(actual) <> 0 THEN sum(abs(actual - prediction)) / sum(actual) END AS wmape,
         CASE WHEN sum(actual) <> 0 THEN sum(prediction - actual) / sum(actual) END AS bias
       FROM backtest WHERE prediction IS NOT NULL GROUP BY 1, 2""",
)
PREDICTIONS_WIDE_SQL = _with(
    CTE_BACKTEST,
    """SELECT h.stock_code, h.target_month, a.abc_class, max(h.actual) AS actual,
         max(CASE WHEN model = 'B1_last_month' THEN prediction END) AS pred_B1_last_month,
         max(CASE WHEN model = 'B2_ma3' THEN prediction END) AS pred_B2_ma3,
         max(CASE WHEN model = 'B3_seasonal_naive' THEN prediction END) AS pred_B3_seasonal_naive
       FROM holdout h LEFT JOIN abc_train a USING (stock_code) GROUP BY h.stock_code, h.target_month, a.abc_class""",
)
IMPROVEMENT_VS_BASELINE_SQL = _with(
    CTE_BACKTEST,
    """, m AS (""" + _metrics("holdout", "model") + """)
SELECT m.model, 'B2_ma3' AS baseline, m.wmape, b.wmape AS baseline_wmape, (b.wmape - m.wmape) * 100 AS improvement_points,
  CASE WHEN b.wmape <> 0 THEN (b.wmape - m.wmape) / b.wmape END AS improvement_relative,
  coalesce((b.wmape - m.wmape) * 100 >= 2.0, false) AS meaningful
FROM m, (SELECT wmape FROM m WHERE model = 'B2_ma3') b""",
)
SIGMA_TABLE_SQL = _with(CTE_SIGMA, "SELECT *, sigma = 0 AS zero_mad FROM sigma")
OPERATIONAL_SIGMA_SQL = _with(CTE_OPERATIONAL, "SELECT *, sigma = 0 AS zero_mad FROM opsig")
POLICY_REPLAY_SQL = _with(CTE_POLICY, "SELECT * FROM replay")
POLICY_KPIS_SQL = _with(
    CTE_POLICY,
    _kpi("", "overall", "'all'") + "\nUNION ALL" + _kpi(", target_month", "month", "target_month")
    + "\nUNION ALL" + _kpi(", abc_class", "abc", "abc_class"),
)
SERVICE_LEVEL_WHATIF_SQL = _with(
    CTE_POLICY.replace(
        "(VALUES (1.28::DOUBLE), (1.645::DOUBLE), (2.05::DOUBLE)) z(z)",
        "(VALUES (0.5::DOUBLE), (1.0::DOUBLE), (1.28::DOUBLE), (1.645::DOUBLE), (2.05::DOUBLE), (2.5::DOUBLE), (3.0::DOUBLE)) z(z)",
    ),
    """SELECT model, z, CASE WHEN sum(actual) <> 0 THEN sum(fulfilled) / sum(actual) END AS fill_rate,
         sum(shortage) AS stockout_units, sum(excess) AS excess_units, count(*) AS n_rows
       FROM replay WHERE policy = 'forecast_plus_ss' AND model IN ('B1_last_month', 'B2_ma3') GROUP BY 1, 2""",
)
EXCESS_CONCENTRATION_SQL = _with(
    CTE_POLICY,
    """, r AS (SELECT model, policy, excess, row_number() OVER (PARTITION BY model, policy ORDER BY excess DESC) AS rn,
                  count(*) OVER (PARTITION BY model, policy) AS n, sum(excess) OVER (PARTITION BY model, policy) AS tot
           FROM replay WHERE z = 1.645),
ps AS (SELECT * FROM (VALUES (0.01::DOUBLE), (0.05::DOUBLE)) t(p))
SELECT model, policy, p, CAST(greatest(1, ceil(n * p)) AS BIGINT) AS k, any_value(tot) AS total_excess,
  CASE WHEN any_value(tot) <> 0 THEN sum(CASE WHEN rn <= greatest(1, ceil(n * p)) THEN excess ELSE 0 END) / any_value(tot) END AS top_share
FROM r, ps GROUP BY model, policy, p, n""",
)
INVENTORY_PLAN_SQL = _with(CTE_OPERATIONAL, "SELECT * FROM plan")
QUARTERLY_FORECAST_SQL = _with(
    CTE_BACKTEST,
    """SELECT stock_code, substr(target_month, 1, 4) || '-Q' || CAST((CAST(substr(target_month, 6, 2) AS INTEGER) + 2) // 3 AS VARCHAR) AS quarter,
         model, sum(prediction) AS forecast_sum, sum(actual) AS actual_sum, count(DISTINCT target_month) AS n_months,
         count(DISTINCT target_month) = 3 AS complete, string_agg(DISTINCT target_month, ';' ORDER BY target_month) AS months_included,
         'backtest' AS estimate_type
       FROM backtest WHERE prediction IS NOT NULL GROUP BY 1, 2, 3""",
)
QUARTERLY_METRICS_SQL = _with(
    CTE_BACKTEST,
    """, q AS (
  SELECT stock_code, substr(target_month, 1, 4) || '-Q' || CAST((CAST(substr(target_month, 6, 2) AS INTEGER) + 2) // 3 AS VARCHAR) AS quarter,
         model, sum(prediction) AS fs, sum(actual) AS a, count(DISTINCT target_month) AS n
  FROM backtest WHERE prediction IS NOT NULL GROUP BY 1, 2, 3),
c AS (SELECT * FROM q WHERE n = 3)
SELECT model, 'all' AS scope, 'all' AS quarter, CASE WHEN sum(a) <> 0 THEN sum(abs(a - fs)) / sum(a) END AS wmape,
       CASE WHEN sum(a) <> 0 THEN sum(fs - a) / sum(a) END AS bias, count(*) AS n_rows FROM c GROUP BY model
UNION ALL
SELECT model, 'quarter', quarter, CASE WHEN sum(a) <> 0 THEN sum(abs(a - fs)) / sum(a) END,
       CASE WHEN sum(a) <> 0 THEN sum(fs - a) / sum(a) END, count(*) FROM c GROUP BY model, quarter""",
)
ROLLING_QUARTER_ESTIMATE_SQL = _with(
    CTE_OPERATIONAL,
    """SELECT p.stock_code, '2023-Q1' AS quarter, 'B2_ma3' AS model,
         coalesce((SELECT sum(units_sold) FROM panel x WHERE x.stock_code = p.stock_code AND x.month IN ('2023-01', '2023-02')), 0) + p.forecast
           AS forecast_sum, CAST(NULL AS DOUBLE) AS actual_sum, 3 AS n_months, false AS complete,
         '2023-01;2023-02;2023-03' AS months_included, 'actuals+next_month_forecast' AS estimate_type
       FROM plan p WHERE p.status = 'Forecast'""",
)
MONTHLY_DEMAND_SQL = _with(
    CTE_CLEAN,
    f"""SELECT month, sum(quantity) AS units, sum(line_revenue) AS revenue, count(DISTINCT invoice) AS invoices,
              month = '{PARTIAL}' AS is_partial_month FROM clean GROUP BY month""",
)
WEEKDAY_PATTERN_SQL = _with(
    CTE_CLEAN,
    """SELECT (dayofweek(invoice_date) + 6) % 7 AS weekday, sum(quantity) AS units, count(*) AS lines,
              count(DISTINCT invoice) AS invoices FROM clean GROUP BY 1""",
)
HOUR_PATTERN_SQL = _with(
    CTE_CLEAN,
    """SELECT hour(invoice_date) AS hour, sum(quantity) AS units, count(*) AS lines, count(DISTINCT invoice) AS invoices
       FROM clean GROUP BY 1""",
)
PRODUCTS_PER_MONTH_SQL = _with(
    CTE_PANEL,
    """SELECT month, count(DISTINCT CASE WHEN units_sold > 0 THEN stock_code END) AS products_selling,
              bool_or(is_partial_month) AS is_partial_month FROM panel GROUP BY 1""",
)
PRODUCT_LIFECYCLE_SQL = _with(
    CTE_PANEL,
    f"""SELECT stock_code, count(*) AS selling_months, min(month) AS first_month, max(month) AS last_month,
              {_idx('max(month)')} - {_idx('min(month)')} + 1 AS span_months, sum(units_sold) AS units
       FROM panel WHERE units_sold > 0 GROUP BY 1""",
)
LIFECYCLE_SUMMARY_SQL = _with(
    CTE_PANEL,
    f""", life AS (SELECT stock_code, count(*) AS sm, {_idx('max(month)')} - {_idx('min(month)')} + 1 AS span
                FROM panel WHERE units_sold > 0 GROUP BY 1)
SELECT count(*) AS products, count(*) FILTER (WHERE sm <= 6) AS short_lived,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE sm <= 6) * 1.0 / count(*) ELSE 0 END AS short_share,
       count(*) FILTER (WHERE sm >= 24) AS long_lived,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE sm >= 24) * 1.0 / count(*) ELSE 0 END AS long_share,
       median(sm) AS median_selling_months, median(span) AS median_span_months FROM life""",
)
SELLING_MONTHS_HISTOGRAM_SQL = _with(
    CTE_PANEL,
    """SELECT selling_months, count(*) AS products FROM
         (SELECT stock_code, count(*) AS selling_months FROM panel WHERE units_sold > 0 GROUP BY 1) GROUP BY 1""",
)
PANEL_BY_MONTH_SQL = _with(
    CTE_PANEL,
    """SELECT month, count(*) AS rows, count(*) FILTER (WHERE units_sold = 0) AS zero_rows,
         count(*) FILTER (WHERE units_sold = 0) * 1.0 / count(*) AS zero_share, count(DISTINCT stock_code) AS products,
         sum(units_sold) AS units, count(*) FILTER (WHERE is_partial_month) AS partial_rows FROM panel GROUP BY 1""",
)
PANEL_SUMMARY_SQL = _with(
    CTE_PANEL,
    """SELECT count(*) AS rows, count(DISTINCT stock_code) AS products, count(DISTINCT month) AS months,
         min(month) AS first_month, max(month) AS last_month, count(*) FILTER (WHERE units_sold = 0) AS zero_rows,
         CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE units_sold = 0) * 1.0 / count(*) ELSE 0 END AS zero_share,
         count(*) FILTER (WHERE is_partial_month) AS partial_rows FROM panel""",
)
ZERO_SHARE_PER_PRODUCT_SQL = _with(
    CTE_PANEL,
    f"""SELECT stock_code, count(*) AS panel_months, count(*) FILTER (WHERE units_sold = 0) AS zero_months,
         sum(units_sold) AS units, count(*) FILTER (WHERE units_sold = 0) * 1.0 / count(*) AS zero_share
       FROM panel WHERE month BETWEEN '{FIRST}' AND '{LAST_FULL}' GROUP BY 1""",
)
ZERO_SHARE_BY_K_SQL = _with(
    CTE_PANEL,
    """, a AS (
  SELECT p.stock_code, p.month, p.units_sold, k.k,
    coalesce((SELECT sum(q.units_sold) FROM panel q WHERE q.stock_code = p.stock_code AND q.idx BETWEEN p.idx - k.k AND p.idx - 1), 0) > 0 AS act
  FROM panel p, (VALUES (1), (3), (6), (12)) k(k) WHERE p.month BETWEEN '2021-06' AND '2023-02')
SELECT k, count(*) FILTER (WHERE act) AS rows, count(DISTINCT CASE WHEN act THEN stock_code END) AS products,
  count(*) FILTER (WHERE act AND units_sold = 0) AS zero_rows,
  CASE WHEN count(*) FILTER (WHERE act) > 0 THEN count(*) FILTER (WHERE act AND units_sold = 0) * 1.0 / count(*) FILTER (WHERE act) ELSE 0 END
    AS zero_target_share, k = 6 AS is_configured_k
FROM a GROUP BY k""",
)
LARGEST_LINES_SQL = _with(
    CTE_CLEAN,
    """SELECT row_number() OVER (ORDER BY quantity DESC, invoice, stock_code, invoice_date) AS rank, invoice, stock_code, description,
              quantity, price, invoice_date, customer_id, country
       FROM clean ORDER BY quantity DESC, invoice, stock_code, invoice_date LIMIT 20""",
)
LARGEST_PRODUCT_MONTHS_SQL = _with(
    CTE_PANEL,
    """SELECT row_number() OVER (ORDER BY units_sold DESC, stock_code, month) AS rank, stock_code, month, description, units_sold,
              gross_revenue, invoice_count, max_line_qty FROM panel ORDER BY units_sold DESC, stock_code, month LIMIT 20""",
)
CUSTOMER_IDENTIFICATION_SQL = _with(
    CTE_CLEAN,
    """, s AS (SELECT CASE WHEN customer_id IS NOT NULL THEN 'identified' ELSE 'anonymous' END AS segment,
                  count(*) AS rows, sum(quantity) AS units, sum(line_revenue) AS revenue FROM clean GROUP BY 1),
segs AS (SELECT * FROM (VALUES ('identified'), ('anonymous')) t(segment))
SELECT g.segment, coalesce(rows, 0) AS rows, coalesce(units, 0) AS units, coalesce(revenue, 0.0) AS revenue,
  coalesce(rows, 0) * 1.0 / sum(coalesce(rows, 0)) OVER () AS row_share,
  coalesce(units, 0) * 1.0 / sum(coalesce(units, 0)) OVER () AS units_share,
  coalesce(revenue, 0) / sum(coalesce(revenue, 0)) OVER () AS revenue_share
FROM segs g LEFT JOIN s USING (segment)""",
)
TOP_COUNTRIES_SQL = _with(
    CTE_CLEAN,
    """, c AS (SELECT country, sum(quantity) AS units, sum(line_revenue) AS revenue, count(DISTINCT customer_id) AS customers
           FROM clean GROUP BY 1)
SELECT row_number() OVER (ORDER BY units DESC, country) AS rank, country, units, revenue, customers,
  units * 1.0 / (SELECT sum(units) FROM c) AS units_share, revenue / (SELECT sum(revenue) FROM c) AS revenue_share
FROM c ORDER BY units DESC, country LIMIT 10""",
)
CANCELLATION_RATE_SQL = _with(
    CTE_CLEAN,
    """, s AS (SELECT month, sum(quantity) AS su, count(*) AS sr FROM clean GROUP BY 1),
r AS (SELECT month, sum(quantity_abs) AS ru, count(*) AS cr FROM rets GROUP BY 1)
SELECT coalesce(s.month, r.month) AS month, coalesce(su, 0) AS sold_units, coalesce(ru, 0) AS returned_units,
  coalesce(sr, 0) AS sale_rows, coalesce(cr, 0) AS cancellation_rows,
  CASE WHEN coalesce(su, 0) <> 0 THEN coalesce(ru, 0) * 1.0 / su ELSE 0 END AS unit_return_rate,
  CASE WHEN coalesce(sr, 0) + coalesce(cr, 0) <> 0 THEN coalesce(cr, 0) * 1.0 / (coalesce(sr, 0) + coalesce(cr, 0)) ELSE 0 END AS row_cancel_rate
FROM s FULL OUTER JOIN r ON s.month = r.month""",
)
TOP_RETURNED_SQL = _with(
    CTE_PANEL,
    """, r AS (SELECT stock_code, sum(quantity_abs) AS returned_units, count(*) AS return_lines FROM rets GROUP BY 1),
s AS (SELECT stock_code, sum(units_sold) AS units_sold FROM panel GROUP BY 1)
SELECT row_number() OVER (ORDER BY returned_units DESC, r.stock_code) AS rank, r.stock_code, returned_units, return_lines, units_sold,
  CASE WHEN units_sold IS NOT NULL AND units_sold <> 0 THEN returned_units * 1.0 / units_sold END AS return_ratio,
  units_sold IS NOT NULL AS in_panel
FROM r LEFT JOIN s USING (stock_code) ORDER BY returned_units DESC, r.stock_code LIMIT 20""",
)
PRICE_STABILITY_SQL = _with(
    CTE_PANEL,
    """SELECT stock_code, count(*) AS selling_months, avg(avg_unit_price) AS mean_price,
         CASE WHEN count(*) < 2 THEN 0.0 ELSE stddev_samp(avg_unit_price) END AS std_price,
         CASE WHEN count(*) >= 2 AND avg(avg_unit_price) <> 0 THEN stddev_samp(avg_unit_price) / avg(avg_unit_price) END AS cv
       FROM panel WHERE units_sold > 0 GROUP BY 1""",
)
TOP_PRODUCTS_SQL = _with(
    CTE_PANEL,
    f""", t AS (SELECT stock_code, max(description) AS description, CAST(sum(units_sold) AS DOUBLE) AS units, sum(gross_revenue) AS revenue
           FROM panel WHERE month BETWEEN '{FIRST}' AND '{LAST_FULL}' GROUP BY 1)
(SELECT 'units' AS measure, row_number() OVER (ORDER BY units DESC, stock_code) AS rank, stock_code, description, units AS value,
        units / (SELECT sum(units) FROM t) AS share FROM t ORDER BY units DESC, stock_code LIMIT 20)
UNION ALL
(SELECT 'revenue', row_number() OVER (ORDER BY revenue DESC, stock_code), stock_code, description, revenue,
        revenue / (SELECT sum(revenue) FROM t) FROM t ORDER BY revenue DESC, stock_code LIMIT 20)""",
)
PARETO_CURVE_SQL = _with(
    CTE_PANEL + _abc("fy", f"month BETWEEN '{FIRST}' AND '{LAST_FULL}'"),
    """SELECT stock_code, rnk AS rank, revenue, rnk * 1.0 / n_products AS cum_product_share,
         CASE WHEN total <> 0 THEN cum_share ELSE 0 END AS cum_revenue_share FROM fy""",
)
ABC_SUMMARY_SQL = _with(
    CTE_PANEL + _abc("fy", f"month BETWEEN '{FIRST}' AND '{LAST_FULL}'"),
    """, g AS (SELECT abc_class, count(*) AS products, sum(revenue) AS revenue, sum(units) AS units FROM fy_cls GROUP BY 1),
c AS (SELECT * FROM (VALUES ('A'), ('B'), ('C')) t(abc_class))
SELECT c.abc_class, coalesce(products, 0) AS products, coalesce(revenue, 0.0) AS revenue, coalesce(units, 0) AS units,
  coalesce(products, 0) * 1.0 / sum(coalesce(products, 0)) OVER () AS product_share,
  coalesce(revenue, 0.0) / sum(coalesce(revenue, 0.0)) OVER () AS revenue_share,
  coalesce(units, 0) * 1.0 / sum(coalesce(units, 0)) OVER () AS units_share
FROM c LEFT JOIN g USING (abc_class)""",
)
DEMAND_QUANTILES_SQL = _with(
    CTE_PANEL,
    """, v AS (SELECT CAST(units_sold AS DOUBLE) AS v FROM panel WHERE units_sold > 0)
SELECT 'units_sold' AS metric, 'units' AS unit, s AS statistic, val AS value FROM (
  SELECT 'count' AS s, CAST(count(*) AS DOUBLE) AS val FROM v UNION ALL SELECT 'mean', avg(v) FROM v UNION ALL SELECT 'max', max(v) FROM v
  UNION ALL SELECT 'p10', quantile_cont(v, 0.10) FROM v UNION ALL SELECT 'p25', quantile_cont(v, 0.25) FROM v
  UNION ALL SELECT 'p50', quantile_cont(v, 0.50) FROM v UNION ALL SELECT 'p75', quantile_cont(v, 0.75) FROM v
  UNION ALL SELECT 'p90', quantile_cont(v, 0.90) FROM v UNION ALL SELECT 'p99', quantile_cont(v, 0.99) FROM v
  UNION ALL SELECT 'p99.9', quantile_cont(v, 0.999) FROM v)""",
)
RAW_PROFILE_SQL = f"""
SELECT count(*) AS rows, sum(quantity) AS units, sum(quantity * price) AS revenue,
  count(DISTINCT {_strip('invoice')}) AS invoices, count(DISTINCT upper({_strip('stock_code')})) AS stock_codes,
  count(DISTINCT customer_id) AS customers, min(invoice_date) AS first_date, max(invoice_date) AS last_date,
  max(quantity) AS largest_quantity,
  arg_min({_strip('invoice')}, (-quantity, {_strip('invoice')}, upper({_strip('stock_code')}))) AS largest_invoice,
  arg_min(upper({_strip('stock_code')}), (-quantity, {_strip('invoice')}, upper({_strip('stock_code')}))) AS largest_stock_code
FROM invoice_lines"""
DUPLICATE_PROFILE_SQL = """
WITH b AS (SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country, source_sheet, count(*) AS c
           FROM invoice_lines GROUP BY ALL),
g AS (SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country, sum(c) AS size, sum(c - 1) AS within
      FROM b GROUP BY invoice, stock_code, description, quantity, invoice_date, price, customer_id, country),
t AS (SELECT sum(size - 1) AS extra_rows, sum((size - 1) * quantity) AS extra_units, sum(within) AS within_source,
             sum(size) AS r, sum(size * quantity) AS u FROM g)
SELECT extra_rows, extra_units, CASE WHEN r <> 0 THEN extra_rows * 1.0 / r ELSE 0 END AS row_share,
  CASE WHEN u <> 0 THEN extra_units * 1.0 / u ELSE 0 END AS units_share, within_source, extra_rows - within_source AS across_source,
  (CASE WHEN r <> 0 THEN extra_rows * 1.0 / r ELSE 0 END) > 0.015 OR (CASE WHEN u <> 0 THEN extra_units * 1.0 / u ELSE 0 END) > 0.01 AS warning
FROM t"""
TOP_DUPLICATES_SQL = """
WITH g AS (SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country, count(*) AS occurrences
           FROM invoice_lines GROUP BY ALL HAVING count(*) > 1)
SELECT row_number() OVER (ORDER BY occurrences DESC, invoice DESC NULLS LAST, stock_code DESC NULLS LAST, description DESC NULLS LAST,
         quantity DESC NULLS LAST, invoice_date DESC NULLS LAST, price DESC NULLS LAST, customer_id DESC NULLS LAST, country DESC NULLS LAST) AS rank,
  * FROM g ORDER BY rank LIMIT 10"""
RULE_HIT_PROFILE_SQL = f"""
WITH r AS (SELECT *, upper({_strip('stock_code')}) AS code, {_strip('invoice')} AS inv FROM invoice_lines),
n AS (SELECT count(*) AS n FROM r)
SELECT 'code_changed_by_normalising' AS rule, count(*) AS rows, CASE WHEN n > 0 THEN count(*) * 1.0 / n ELSE 0 END AS share,
       count(DISTINCT stock_code) AS codes FROM r, n WHERE stock_code <> code GROUP BY n
UNION ALL
SELECT 'nonpositive_quantity_outside_cancellations', count(*), CASE WHEN n > 0 THEN count(*) * 1.0 / n ELSE 0 END, count(DISTINCT code)
FROM r, n WHERE quantity <= 0 AND NOT coalesce(starts_with(inv, 'C'), false) GROUP BY n
UNION ALL
SELECT 'nonpositive_price', count(*), CASE WHEN n > 0 THEN count(*) * 1.0 / n ELSE 0 END, count(DISTINCT code) FROM r, n WHERE price <= 0 GROUP BY n"""
NONPRODUCT_CODES_SQL = f"""
WITH r AS (SELECT upper({_strip('stock_code')}) AS code, quantity, quantity * price AS rev, nullif({_strip('description')}, '') AS d
           FROM invoice_lines),
x AS (SELECT * FROM r WHERE NOT (regexp_matches(code, '^[0-9]{{5}}[A-Z]{{0,2}}$') OR starts_with(code, 'DCGS'))),
d AS (SELECT code, d FROM (SELECT code, d, row_number() OVER (PARTITION BY code ORDER BY count(*) DESC, d) AS rn
                           FROM x WHERE d IS NOT NULL GROUP BY code, d) WHERE rn = 1),
l AS (SELECT DISTINCT upper({_strip('stock_code')}) AS code FROM stock_exclusions)
SELECT x.code AS stock_code, count(*) AS rows, sum(quantity) AS units, sum(rev) AS revenue, any_value(d.d) AS description,
       bool_or(l.code IS NOT NULL) AS in_exclusion_list
FROM x LEFT JOIN d USING (code) LEFT JOIN l USING (code) GROUP BY x.code"""
EXCLUSION_REVIEW_UPSERT_SQL = f"""
WITH seen AS (SELECT DISTINCT upper({_strip('stock_code')}) AS code FROM invoice_lines
              WHERE NOT (regexp_matches(upper({_strip('stock_code')}), '^[0-9]{{5}}[A-Z]{{0,2}}$') OR starts_with(upper({_strip('stock_code')}), 'DCGS'))),
l AS (SELECT *, upper({_strip('stock_code')}) AS code FROM stock_exclusions)
SELECT l.stock_code, l.reason, CASE WHEN l.code IN (SELECT code FROM seen) THEN 'confirmed' ELSE l.status END AS status FROM l
UNION ALL
SELECT code, NULL, 'review_needed' FROM seen WHERE code NOT IN (SELECT code FROM l)"""
ABNORMAL_LINES_SQL = _with(
    CTE_CLEAN,
    """SELECT invoice, stock_code, description, quantity, price, invoice_date, customer_id, country, line_revenue,
              customer_id IS NOT NULL AS customer_identified FROM clean WHERE quantity > 5000""",
)
SEASONAL_INDEX_SQL = _with(
    CTE_CLEAN,
    f""", md AS (SELECT month, sum(quantity) AS u FROM clean GROUP BY 1),
y AS (SELECT {_month(f'{FIRST_IDX} + i')} AS month, i // 12 AS yr FROM range(0, 24) t(i)),
s AS (SELECT y.month, y.yr, coalesce(md.u, 0) AS u FROM y LEFT JOIN md USING (month)),
sh AS (SELECT month, CASE WHEN sum(u) OVER (PARTITION BY yr) <> 0 THEN u * 1.0 / sum(u) OVER (PARTITION BY yr) ELSE 0 END AS share FROM s)
SELECT CAST(substr(month, 6, 2) AS BIGINT) AS month_of_year, avg(share) AS mean_share, avg(share) * 12 AS seasonal_index, 2 AS years
FROM sh GROUP BY 1""",
)
YEAR_OVER_YEAR_SQL = _with(
    CTE_CLEAN,
    f""", md AS (SELECT month, sum(quantity) AS u, sum(line_revenue) AS v, count(DISTINCT invoice) AS n FROM clean GROUP BY 1),
y AS (SELECT {_month(f'{FIRST_IDX} + i')} AS month, i // 12 AS yr FROM range(0, 24) t(i)),
g AS (SELECT yr, min(y.month) AS first_month, max(y.month) AS last_month, sum(coalesce(u, 0)) AS units, sum(coalesce(v, 0)) AS revenue,
             sum(coalesce(n, 0)) AS invoices FROM y LEFT JOIN md USING (month) GROUP BY yr)
SELECT first_month || '..' || last_month AS year, first_month, last_month, units, revenue, invoices,
  CASE WHEN lag(units) OVER (ORDER BY yr) <> 0 THEN units * 1.0 / lag(units) OVER (ORDER BY yr) - 1 END AS units_growth,
  CASE WHEN lag(revenue) OVER (ORDER BY yr) <> 0 THEN revenue / lag(revenue) OVER (ORDER BY yr) - 1 END AS revenue_growth
FROM g""",
)
PEAK_SHARE_SQL = _with(
    CTE_CLEAN,
    f""", md AS (SELECT month, sum(quantity) AS u, sum(line_revenue) AS v FROM clean GROUP BY 1),
y AS (SELECT {_month(f'{FIRST_IDX} + i')} AS month, i // 12 AS yr FROM range(0, 24) t(i)),
s AS (SELECT y.*, coalesce(u, 0) AS u, coalesce(v, 0.0) AS v, CAST(substr(y.month, 6, 2) AS INTEGER) IN (9, 10, 11) AS peak
      FROM y LEFT JOIN md USING (month)),
lab AS (SELECT yr, min(month) || '..' || max(month) AS year FROM s GROUP BY yr)
SELECT year, sum(CASE WHEN peak THEN u ELSE 0 END) AS peak_units,
  CASE WHEN sum(u) <> 0 THEN sum(CASE WHEN peak THEN u ELSE 0 END) * 1.0 / sum(u) ELSE 0 END AS units_share,
  sum(CASE WHEN peak THEN v ELSE 0 END) AS peak_revenue,
  CASE WHEN sum(v) <> 0 THEN sum(CASE WHEN peak THEN v ELSE 0 END) / sum(v) ELSE 0 END AS revenue_share
FROM s JOIN lab USING (yr) GROUP BY year
UNION ALL
SELECT 'pooled', sum(CASE WHEN peak THEN u ELSE 0 END), CASE WHEN sum(u) <> 0 THEN sum(CASE WHEN peak THEN u ELSE 0 END) * 1.0 / sum(u) ELSE 0 END,
  sum(CASE WHEN peak THEN v ELSE 0 END), CASE WHEN sum(v) <> 0 THEN sum(CASE WHEN peak THEN v ELSE 0 END) / sum(v) ELSE 0 END FROM s""",
)
BACKTEST_CONSISTENCY_SQL = _with(
    CTE_BACKTEST,
    """, o AS (SELECT model, forecast_origin, CASE WHEN sum(actual) <> 0 THEN sum(abs(actual - prediction)) / sum(actual) END AS wmape,
                  CASE WHEN sum(actual) <> 0 THEN sum(prediction - actual) / sum(actual) END AS bias
           FROM backtest WHERE prediction IS NOT NULL GROUP BY 1, 2)
SELECT model, forecast_origin, wmape, bias, avg(wmape) OVER m AS mean_wmape, stddev_samp(wmape) OVER m AS std_wmape,
  min(wmape) OVER m AS min_wmape, max(wmape) OVER m AS max_wmape,
  avg(CASE WHEN wmape IS NOT NULL THEN bias END) OVER m AS mean_bias,
  sum(CASE WHEN wmape IS NOT NULL AND abs(bias) > 0.25 THEN 1 ELSE 0 END) OVER m AS n_origins_over_bias
FROM o WINDOW m AS (PARTITION BY model)""",
)
TEXT_EXTRACT_QUARANTINE_SQL = f"""
WITH t AS (SELECT *, {_strip('quantity')} AS q, {_strip('unitprice')} AS p, {_strip('invoicedate')} AS d FROM text_extract)
SELECT invoiceno, stockcode, description, quantity, invoicedate, unitprice, customerid, country, reason IS NOT NULL AS is_quarantined, reason
FROM (SELECT *, CASE
  WHEN invoiceno IS NULL OR {_strip('invoiceno')} = '' THEN 'missing_invoice'
  WHEN stockcode IS NULL OR {_strip('stockcode')} = '' THEN 'missing_stock_code'
  WHEN q IS NULL OR NOT regexp_matches(q, '^[+-]?[0-9]+(\\.0*)?$') THEN 'bad_quantity'
  WHEN p IS NULL OR NOT regexp_matches(p, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') THEN 'bad_price'
  WHEN d IS NULL OR coalesce(try_strptime(d, '%Y-%m-%d %H:%M:%S'), try_strptime(d, '%d/%m/%Y %H:%M')) IS NULL
       OR NOT (regexp_matches(d, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
               OR regexp_matches(d, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}$')) THEN 'bad_invoice_date'
  END AS reason FROM t)"""

STREAM_MONTHLY_DEMAND_SQL = _with(
    CTE_CLEAN,
    f"""SELECT month, sum(quantity) AS units, sum(line_revenue) AS revenue, count(DISTINCT invoice) AS invoices,
              count(*) AS lines, month = '{PARTIAL}' AS is_partial_month FROM clean GROUP BY month""",
)

# What each launch sold in its first 14 days and up to day 90, and the median ratio of launches complete by day 14.
COLD_START_SQL = _with(CTE_CLEAN + """,
launched AS (SELECT stock_code, min(CAST(invoice_date AS DATE)) AS d FROM clean GROUP BY 1 HAVING min(CAST(invoice_date AS DATE)) >= DATE '2021-04-01'),
final AS (SELECT max(CAST(invoice_date AS DATE)) AS last FROM clean),
sold AS (
  SELECT l.stock_code, l.d, sum(quantity) FILTER (WHERE CAST(invoice_date AS DATE) <= l.d + 13) AS early,
         coalesce(sum(quantity) FILTER (WHERE CAST(invoice_date AS DATE) BETWEEN l.d + 14 AND l.d + 89), 0) AS late
  FROM launched l JOIN clean USING (stock_code) GROUP BY 1, 2)""", """
SELECT s.stock_code, s.d AS launch_date, s.d + 13 AS decision_date, s.early AS units_first_14,
       count(e.stock_code) AS n_earlier_launches, median(e.late / e.early) AS ratio, s.early * median(e.late / e.early) AS forecast_units,
       CASE WHEN s.d + 89 <= last THEN s.late END AS actual_units
FROM sold s CROSS JOIN final LEFT JOIN sold e ON e.d + 89 <= s.d + 13
WHERE s.d + 13 <= last GROUP BY s.stock_code, s.d, s.early, s.late, last""")

# The moving average, and the same from lines whose first copy had arrived before the target month.
FORECAST_AS_KNOWN_SQL = _with(CTE_BACKTEST + f""",
loads AS (
  SELECT {_strip('invoice')} AS invoice, upper({_strip('stock_code')}) AS stock_code, nullif({_strip('description')}, '') AS description,
         quantity, invoice_date, price, customer_id, country, min(loaded_at) AS loaded_at
  FROM invoice_lines GROUP BY ALL),
known AS (
  SELECT k.stock_code, {_idx('k.month')} AS idx, k.quantity, l.loaded_at
  FROM kept k JOIN loads l ON k.invoice = l.invoice AND k.stock_code = l.stock_code AND k.description IS NOT DISTINCT FROM l.description
    AND k.quantity = l.quantity AND k.invoice_date = l.invoice_date AND k.price = l.price
    AND k.customer_id IS NOT DISTINCT FROM l.customer_id AND k.country IS NOT DISTINCT FROM l.country)""", f"""
SELECT b.forecast_origin, b.target_month, b.stock_code, b.actual, b.prediction AS prediction_final,
       coalesce(sum(k.quantity) FILTER (WHERE k.loaded_at < CAST(b.target_month || '-01' AS TIMESTAMP)), 0) / 3.0 AS prediction_known,
       coalesce(sum(k.quantity) FILTER (WHERE k.loaded_at >= CAST(b.target_month || '-01' AS TIMESTAMP)), 0) AS late_units
FROM backtest b LEFT JOIN known k ON k.stock_code = b.stock_code AND k.idx BETWEEN {_idx('b.target_month')} - 3 AND {_idx('b.target_month')} - 1
WHERE b.model = 'B2_ma3' GROUP BY ALL""")

ORACLES = {
    "orphan_returns": ORPHAN_RETURNS_SQL,
    "clean_transactions": CLEAN_TRANSACTIONS_SQL,
    "returns_lines": RETURNS_LINES_SQL,
    "canonical_description": CANONICAL_DESCRIPTION_SQL,
    "normalise_keys": NORMALISE_KEYS_SQL,
    "cleaning_waterfall": CLEANING_WATERFALL_SQL,
    "monthly_aggregate": MONTHLY_AGGREGATE_SQL,
    "build_panel": BUILD_PANEL_SQL,
    "active_mask": ACTIVE_MASK_SQL,
    "abc_classify": ABC_CLASSIFY_SQL,
    "abc_train": ABC_TRAIN_SQL,
    "build_features": BUILD_FEATURES_SQL,
    "temporal_split": TEMPORAL_SPLIT_SQL,
    "baseline_backtest": BASELINE_BACKTEST_SQL,
    "cold_start_forecast": COLD_START_SQL,
    "forecast_as_known": FORECAST_AS_KNOWN_SQL,
    "holdout_evaluation": HOLDOUT_EVALUATION_SQL,
    "holdout_by_month": HOLDOUT_BY_MONTH_SQL,
    "holdout_by_abc": HOLDOUT_BY_ABC_SQL,
    "forecast_metrics": FORECAST_METRICS_SQL,
    "backtest_by_origin": BACKTEST_BY_ORIGIN_SQL,
    "predictions_wide": PREDICTIONS_WIDE_SQL,
    "improvement_vs_baseline": IMPROVEMENT_VS_BASELINE_SQL,
    "sigma_table": SIGMA_TABLE_SQL,
    "operational_sigma": OPERATIONAL_SIGMA_SQL,
    "policy_replay": POLICY_REPLAY_SQL,
    "policy_kpis": POLICY_KPIS_SQL,
    "service_level_whatif": SERVICE_LEVEL_WHATIF_SQL,
    "excess_concentration": EXCESS_CONCENTRATION_SQL,
    "inventory_plan": INVENTORY_PLAN_SQL,
    "quarterly_forecast": QUARTERLY_FORECAST_SQL,
    "quarterly_metrics": QUARTERLY_METRICS_SQL,
    "rolling_quarter_estimate": ROLLING_QUARTER_ESTIMATE_SQL,
    "monthly_demand": MONTHLY_DEMAND_SQL,
    "weekday_pattern": WEEKDAY_PATTERN_SQL,
    "hour_pattern": HOUR_PATTERN_SQL,
    "products_per_month": PRODUCTS_PER_MONTH_SQL,
    "product_lifecycle": PRODUCT_LIFECYCLE_SQL,
    "lifecycle_summary": LIFECYCLE_SUMMARY_SQL,
    "selling_months_histogram": SELLING_MONTHS_HISTOGRAM_SQL,
    "panel_by_month": PANEL_BY_MONTH_SQL,
    "panel_summary": PANEL_SUMMARY_SQL,
    "zero_share_per_product": ZERO_SHARE_PER_PRODUCT_SQL,
    "zero_share_by_k": ZERO_SHARE_BY_K_SQL,
    "largest_lines": LARGEST_LINES_SQL,
    "largest_product_months": LARGEST_PRODUCT_MONTHS_SQL,
    "customer_identification": CUSTOMER_IDENTIFICATION_SQL,
    "top_countries": TOP_COUNTRIES_SQL,
    "cancellation_rate": CANCELLATION_RATE_SQL,
    "top_returned": TOP_RETURNED_SQL,
    "price_stability": PRICE_STABILITY_SQL,
    "top_products": TOP_PRODUCTS_SQL,
    "pareto_curve": PARETO_CURVE_SQL,
    "abc_summary": ABC_SUMMARY_SQL,
    "demand_quantiles": DEMAND_QUANTILES_SQL,
    "raw_profile": RAW_PROFILE_SQL,
    "duplicate_profile": DUPLICATE_PROFILE_SQL,
    "top_duplicates": TOP_DUPLICATES_SQL,
    "rule_hit_profile": RULE_HIT_PROFILE_SQL,
    "nonproduct_codes": NONPRODUCT_CODES_SQL,
    "exclusion_review_upsert": EXCLUSION_REVIEW_UPSERT_SQL,
    "abnormal_lines": ABNORMAL_LINES_SQL,
    "seasonal_index": SEASONAL_INDEX_SQL,
    "year_over_year": YEAR_OVER_YEAR_SQL,
    "peak_share": PEAK_SHARE_SQL,
    "backtest_consistency": BACKTEST_CONSISTENCY_SQL,
    "text_extract_quarantine": TEXT_EXTRACT_QUARANTINE_SQL,
    "typed_export_roundtrip": BUILD_PANEL_SQL.replace(
        "gross_revenue, avg_unit_price,",
        "CAST(round(CAST(gross_revenue AS DECIMAL(38, 9)), 4) AS DOUBLE) AS gross_revenue, "
        "CAST(round(CAST(avg_unit_price AS DECIMAL(38, 9)), 4) AS DOUBLE) AS avg_unit_price,",
    ),
}
