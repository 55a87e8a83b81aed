"""Reference SQL for the jobs in ``jobs``, written for DuckDB.

Each constant states, in plain SQL over the raw tables (registered as views
under their table names), what the job of the same name returns.  The tests run
both and compare the rows.  The typing rules are spelled out once as CTEs.
"""

from __future__ import annotations


def _strip(col: str) -> str:
    return rf"regexp_replace({col}, '^\s+|\s+$', '', 'g')"


def _day_time(col: str, sep: str) -> str:
    t = _strip(col)
    pattern = rf"\d{{1,2}}{sep}\d{{1,2}}{sep}\d{{4}} \d{{1,2}}:\d{{1,2}}:\d{{1,2}}"
    return (f"CASE WHEN regexp_full_match({t}, '{pattern}') "
            f"THEN try_strptime({t}, '%d{sep}%m{sep}%Y %H:%M:%S') END")


def _day(col: str) -> str:
    t = _strip(col)
    return (rf"CASE WHEN regexp_full_match({t}, '\d{{1,2}}/\d{{1,2}}/\d{{4}}') "
            f"THEN CAST(try_strptime({t}, '%d/%m/%Y') AS DATE) END")


def _money(col: str) -> str:
    t = _strip(col)
    return (rf"CASE WHEN regexp_full_match({t}, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?') "
            f"THEN try_cast({t} AS DECIMAL(18,2)) END")


def _int(col: str) -> str:
    t = _strip(col)
    return rf"CASE WHEN regexp_full_match({t}, '[+-]?\d+') THEN try_cast({t} AS INTEGER) END"


def _name(col: str) -> str:
    return f"NULLIF({_strip(col)}, '')"


def _joined(*cols: str) -> str:
    present = " OR ".join(f"{c} IS NOT NULL" for c in cols)
    return f"CASE WHEN {present} THEN concat_ws(' ', {', '.join(cols)}) END"


STAGED = f"""
staged_errors AS (
  SELECT error_id, file, message, {_day_time('logged_at', '-')} AS ts, {_name('username')} AS username,
         {_int('line')} AS line FROM error_log),
errors AS (SELECT * FROM staged_errors WHERE ts IS NOT NULL AND line IS NOT NULL),
staged_requests AS (
  SELECT request_id, {_name('username')} AS username, request_text AS text,
         {_day_time('requested_at', '-')} AS ts FROM request_log),
requests AS (SELECT * FROM staged_requests WHERE ts IS NOT NULL),
staged_activity AS (
  SELECT activity_id, {_name('username')} AS username, activity, {_day_time('logged_at', '/')} AS ts, ip
  FROM activity_log),
activity AS (SELECT * FROM staged_activity WHERE ts IS NOT NULL),
staged_invoices AS (
  SELECT account_id, invoice_no AS invoice_id,
         CASE service WHEN 'AD' THEN 'Web Design' WHEN 'AH' THEN 'Hébergement Web'
                      WHEN 'AM' THEN 'Marketing en ligne' ELSE service END AS service,
         {_day_time('issued_at', '/')} AS ts, {_money('total')} AS total, {_name('username')} AS username
  FROM invoices),
invoices_typed AS (SELECT * FROM staged_invoices WHERE ts IS NOT NULL),
staged_expenses AS (
  SELECT expense_no AS expense_id, category, description, {_money('amount')} AS amount, supplier,
         {_day('spent_on')} AS spent_on FROM expenses),
expenses_typed AS (SELECT * FROM staged_expenses WHERE spent_on IS NOT NULL),
users AS (
  SELECT user_id, {_name('username')} AS username, {_joined('first_name', 'last_name')} AS full_name,
         email, phone, {_joined('street', 'city', 'postal_code')} AS address,
         CASE province WHEN 'Québec' THEN 'QC' WHEN 'Quebec' THEN 'QC' WHEN 'Ontario' THEN 'ON'
                       WHEN 'Georgia' THEN 'GA' WHEN 'France' THEN 'FR' ELSE province END AS province,
         access_level FROM user_accounts)
"""


def _with(body: str) -> str:
    return f"WITH {STAGED}\n{body}"


def _trend(left: str, right: str, bucket: str = "ts", key: str = "ts") -> str:
    return f"""SELECT l.k AS {key}, CAST(l.n * r.n AS BIGINT) AS pair_count
FROM (SELECT {bucket} AS k, count(*) AS n FROM {left} GROUP BY 1) l
JOIN (SELECT {bucket} AS k, count(*) AS n FROM {right} GROUP BY 1) r ON l.k = r.k"""


_ACCESS = "'201105', 'Membre', 'admin', 'isens', 'limited', 'membre'"
_SERVICES = "'Hébergement Web', 'Marketing en ligne', 'Web Design'"
_CATEGORIES = "'Deplacement', 'Equipement', 'Nourriture', 'Services'"
_TOKENS = r"regexp_extract_all(lower(coalesce({c}, '')), '[\p{{L}}\p{{N}}_]{{2,}}')"


def _tokens(col: str) -> str:
    return _TOKENS.format(c=col)


INGEST_ERROR_LOG = _with("SELECT * FROM errors")
INGEST_REQUEST_LOG = _with("SELECT * FROM requests")
INGEST_ACTIVITY_LOG = _with("SELECT * FROM activity")
INGEST_INVOICES = _with("SELECT * FROM invoices_typed")
INGEST_EXPENSES = _with("SELECT * FROM expenses_typed")
INGEST_USER_ACCOUNTS = _with("SELECT * FROM users")

LOAD_ALL_SOURCES = _with("""
SELECT 'error_log' AS table_name, count(*) AS rows_read, count(*) FILTER (ts IS NOT NULL AND line IS NOT NULL) AS rows_kept,
       count(*) FILTER (ts IS NULL OR line IS NULL) AS rows_rejected FROM staged_errors
UNION ALL SELECT 'request_log', count(*), count(ts), count(*) - count(ts) FROM staged_requests
UNION ALL SELECT 'activity_log', count(*), count(ts), count(*) - count(ts) FROM staged_activity
UNION ALL SELECT 'invoices', count(*), count(ts), count(*) - count(ts) FROM staged_invoices
UNION ALL SELECT 'expenses', count(*), count(spent_on), count(*) - count(spent_on) FROM staged_expenses
UNION ALL SELECT 'user_accounts', count(*), count(*), 0 FROM users""")

LATEST_ACTIVITY = _with("""
SELECT * FROM (SELECT * FROM staged_activity ORDER BY activity_id DESC LIMIT 10000) WHERE ts IS NOT NULL""")

ERRORS_WITH_USERS = _with("""
SELECT e.error_id, u.user_id, e.username, e.file, e.message, e.ts, e.line, u.full_name, u.province, u.access_level
FROM errors e JOIN users u ON e.username = u.username""")
REQUESTS_WITH_USERS = _with("""
SELECT r.request_id, u.user_id, r.username, r.text, r.ts, u.full_name, u.province, u.access_level
FROM requests r JOIN users u ON r.username = u.username""")
ACTIVITY_WITH_USERS = _with("""
SELECT a.activity_id, u.user_id, a.username, a.activity, a.ts, a.ip, u.full_name, u.province, u.access_level
FROM activity a JOIN users u ON a.username = u.username""")
INVOICES_WITH_USERS = _with("""
SELECT i.invoice_id, i.account_id, u.user_id, i.username, i.service, i.ts, i.total, u.full_name, u.access_level
FROM invoices_typed i JOIN users u ON i.username = u.username""")

REQUEST_ERROR_PAIRS = _with("""
SELECT r.ts, r.request_id, e.error_id, r.username AS request_username, e.username AS error_username
FROM requests r JOIN errors e ON r.ts = e.ts""")
ACTIVITY_ERROR_PAIRS = _with("""
SELECT a.ts, a.activity_id, e.error_id, a.username AS activity_username, e.username AS error_username
FROM activity a JOIN errors e ON a.ts = e.ts""")
ACTIVITY_INVOICE_PAIRS = _with("""
SELECT a.ts, a.activity_id, a.activity, i.invoice_id, i.service, i.total
FROM activity a JOIN invoices_typed i ON a.ts = i.ts""")

REQUEST_ERROR_TREND = _with(_trend("requests", "errors"))
ACTIVITY_ERROR_TREND = _with(_trend("activity", "errors"))
ACTIVITY_INVOICE_TREND = _with(_trend("activity", "invoices_typed"))
REQUEST_ERROR_TREND_BY_MINUTE = _with(_trend("requests", "errors", "date_trunc('minute', ts)", "minute"))
REQUEST_ERROR_TREND_BY_HOUR = _with(_trend("requests", "errors", "date_trunc('hour', ts)", "hour_start"))
BUSIEST_SECONDS = _with("""
SELECT CAST(row_number() OVER (ORDER BY l.n * r.n DESC, l.k) AS INTEGER) AS rank, l.k AS ts,
       l.n AS requests, r.n AS errors, CAST(l.n * r.n AS BIGINT) AS pair_count
FROM (SELECT ts AS k, count(*) AS n FROM requests GROUP BY 1) l
JOIN (SELECT ts AS k, count(*) AS n FROM errors GROUP BY 1) r ON l.k = r.k
ORDER BY pair_count DESC, ts LIMIT 20""")

TREND_MEANS = _with(f"""
SELECT (SELECT avg(pair_count) FROM ({_trend('requests', 'errors')})) AS request_trend_mean,
       (SELECT avg(pair_count) FROM ({_trend('activity', 'errors')})) AS activity_trend_mean,
       (SELECT avg(pair_count) FROM ({_trend('activity', 'invoices_typed')})) AS activity_invoice_trend_mean""")


def _money_impact(table: str, column: str, measure: str, levels: str, suffix: str) -> str:
    return _with(f"""
SELECT CASE WHEN {column} IN ({levels}) THEN {column} ELSE 'other' END AS {column},
       CAST(sum({measure}) AS DOUBLE) / count({measure}) AS mean_{suffix},
       CAST(coalesce(sum({measure}), 0) AS DECIMAL(28,2)) AS sum_{suffix}
FROM {table} GROUP BY 1""")


INVOICE_SERVICE_IMPACT = _money_impact("invoices_typed", "service", "total", _SERVICES, "total")
EXPENSE_CATEGORY_IMPACT = _money_impact("expenses_typed", "category", "amount", _CATEGORIES, "amount")

ACCESS_ACTIVITY_IMPACT = _with(f"""
SELECT CASE WHEN u.access_level IN ({_ACCESS}) THEN u.access_level ELSE 'other' END AS access_level,
       CAST(count(a.activity_id) AS BIGINT) AS n
FROM users u LEFT JOIN activity a ON a.username = u.username GROUP BY 1""")
ACCESS_ERROR_IMPACT = _with(f"""
SELECT CASE WHEN u.access_level IN ({_ACCESS}) THEN u.access_level ELSE 'other' END AS access_level,
       CAST(count(p.activity_id) AS BIGINT) AS n
FROM users u LEFT JOIN (SELECT a.activity_id, a.username FROM activity a JOIN errors e ON a.ts = e.ts) p
  ON p.username = u.username GROUP BY 1""")

SERVICE_INDICATORS = _with("""
SELECT invoice_id, ts, total, coalesce(service = 'Hébergement Web', false) AS service_hebergement_web,
       coalesce(service = 'Marketing en ligne', false) AS service_marketing_en_ligne,
       coalesce(service = 'Web Design', false) AS service_web_design FROM invoices_typed""")
SERVICE_REVENUE_BY_MONTH = _with(f"""
SELECT CAST(date_trunc('month', ts) AS DATE) AS month,
       CASE WHEN service IN ({_SERVICES}) THEN service ELSE 'other' END AS service,
       count(*) AS invoice_rows, CAST(coalesce(sum(total), 0) AS DECIMAL(28,2)) AS sum_total,
       CAST(sum(total) AS DOUBLE) / count(total) AS mean_total
FROM invoices_typed GROUP BY 1, 2""")

ERROR_USERS = _with("SELECT DISTINCT username FROM errors WHERE username IS NOT NULL")
FLAG_ERROR_USERS = _with("""
SELECT r.request_id, CAST(CASE WHEN r.username IN (SELECT username FROM errors WHERE username IS NOT NULL)
                          THEN 1 ELSE 0 END AS INTEGER) AS user_has_errors FROM requests r""")
DAILY_ERROR_LABELS = _with("""
SELECT r.request_id, CAST(r.ts AS DATE) AS day, CAST(coalesce(d.n, 0) AS BIGINT) AS daily_errors
FROM requests r LEFT JOIN (SELECT CAST(ts AS DATE) AS day, count(*) AS n FROM errors GROUP BY 1) d
  ON CAST(r.ts AS DATE) = d.day""")
REQUEST_TRAINING_TABLE = _with("""
SELECT r.request_id, CAST(hour(r.ts) AS INTEGER) AS hour,
       CAST(CASE WHEN r.username IN (SELECT username FROM errors WHERE username IS NOT NULL) THEN 1 ELSE 0 END
            AS INTEGER) AS user_has_errors,
       CAST(coalesce(d.n, 0) AS BIGINT) AS daily_errors
FROM requests r LEFT JOIN (SELECT CAST(ts AS DATE) AS day, count(*) AS n FROM errors GROUP BY 1) d
  ON CAST(r.ts AS DATE) = d.day""")

HOURLY_REQUEST_ERROR_RATES = _with("""
SELECT CAST(h.hour AS INTEGER) AS hour, coalesce(r.n, 0) AS requests, coalesce(e.n, 0) AS errors,
       CASE WHEN coalesce(r.n, 0) > 0 THEN coalesce(e.n, 0) / r.n END AS errors_per_request
FROM range(24) h(hour)
LEFT JOIN (SELECT hour(ts) AS hour, count(*) AS n FROM requests GROUP BY 1) r ON r.hour = h.hour
LEFT JOIN (SELECT hour(ts) AS hour, count(*) AS n FROM errors GROUP BY 1) e ON e.hour = h.hour""")
DAILY_REQUEST_ERROR_RATES = _with("""
SELECT day, CAST(sum(r) AS BIGINT) AS requests, CAST(sum(e) AS BIGINT) AS errors,
       CASE WHEN sum(r) > 0 THEN sum(e) / sum(r) END AS errors_per_request
FROM (SELECT CAST(ts AS DATE) AS day, 1 AS r, 0 AS e FROM requests
      UNION ALL SELECT CAST(ts AS DATE), 0, 1 FROM errors)
GROUP BY day""")
DAILY_OPERATIONS_SUMMARY = _with("""
SELECT day, CAST(sum(r) AS BIGINT) AS requests, CAST(sum(e) AS BIGINT) AS errors,
       CAST(sum(a) AS BIGINT) AS activities, CAST(sum(i) AS BIGINT) AS invoice_rows,
       CAST(sum(amount) AS DECIMAL(28,2)) AS invoice_total
FROM (SELECT CAST(ts AS DATE) AS day, 1 AS r, 0 AS e, 0 AS a, 0 AS i, 0 AS amount FROM requests
      UNION ALL SELECT CAST(ts AS DATE), 0, 1, 0, 0, 0 FROM errors
      UNION ALL SELECT CAST(ts AS DATE), 0, 0, 1, 0, 0 FROM activity
      UNION ALL SELECT CAST(ts AS DATE), 0, 0, 0, 1, coalesce(total, 0) FROM invoices_typed)
GROUP BY day""")

USER_INDEX = _with("""
SELECT username, CAST(row_number() OVER (ORDER BY username) - 1 AS INTEGER) AS idx
FROM (SELECT DISTINCT username FROM users WHERE username IS NOT NULL)""")
USER_ERROR_PROFILE = _with("""
SELECT u.username, (SELECT count(*) FROM requests r WHERE r.username = u.username) AS requests,
       (SELECT count(*) FROM errors e WHERE e.username = u.username) AS errors,
       (SELECT count(*) FROM activity a WHERE a.username = u.username) AS activities,
       (SELECT count(*) FROM errors e WHERE e.username = u.username) > 0 AS has_errors
FROM (SELECT DISTINCT username FROM users WHERE username IS NOT NULL) u""")
USER_ONEHOT = _with("""
SELECT r.request_id, CAST(x.idx AS INTEGER) AS idx, 1.0::DOUBLE AS value
FROM requests r JOIN (SELECT username, row_number() OVER (ORDER BY username) - 1 AS idx
                      FROM (SELECT DISTINCT username FROM users WHERE username IS NOT NULL)) x
  ON r.username = x.username""")

_SOURCE_LINES = r"""
source_lines AS (
  SELECT path AS file, CAST(generate_subscripts(parts, 1) AS INTEGER) AS line_no, unnest(parts) AS code
  FROM (SELECT path, string_split_regex(regexp_replace(content, '\r?\n$', ''), '\r?\n') AS parts
        FROM source_files))"""
_SNIPPET = """(SELECT coalesce(string_agg(code, chr(10) ORDER BY line_no), '') FROM source_lines s
   WHERE s.file = {f} AND s.line_no BETWEEN {l} - 5 AND {l} + 5)"""
ERROR_CONTEXT_SNIPPETS = _with(f""", {_SOURCE_LINES.strip()}
SELECT e.error_id, e.file, e.line, {_SNIPPET.format(f='e.file', l='e.line')} AS snippet FROM errors e""")
ERROR_HOTSPOTS = _with(f""", {_SOURCE_LINES.strip()}
SELECT g.file, g.line, g.errors, g.users, {_SNIPPET.format(f='g.file', l='g.line')} AS snippet
FROM (SELECT file, line, count(*) AS errors, count(DISTINCT username) AS users FROM errors
      WHERE file IS NOT NULL GROUP BY 1, 2) g""")

TOKENIZE_REQUESTS = _with(f"SELECT request_id, {_tokens('text')} AS tokens FROM requests")


def _tfidf(table: str, id_col: str, text_col: str) -> str:
    return f"""
tok AS (SELECT {id_col} AS id, {_tokens(text_col)} AS tokens FROM {table}),
n_docs AS (SELECT count(*) AS n FROM tok),
df AS (SELECT term, count(DISTINCT id) AS doc_freq FROM (SELECT id, unnest(tokens) AS term FROM tok) GROUP BY term),
vocab AS (SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS idx, doc_freq,
                 ln((1 + n_docs.n) / (1 + doc_freq)) + 1 AS idf FROM df, n_docs),
counts AS (SELECT id, term, count(*) AS c FROM (SELECT id, unnest(tokens) AS term FROM tok) GROUP BY 1, 2),
weighted AS (SELECT id, counts.term, c * idf AS r FROM counts JOIN vocab USING (term)),
vectors AS (SELECT id, term, r / sqrt(sum(r * r) OVER (PARTITION BY id)) AS value FROM weighted)"""


TFIDF_VOCABULARY = _with("," + _tfidf("requests", "request_id", "text") + "\nSELECT term, idx, doc_freq, idf FROM vocab")
TFIDF_REQUEST_VECTORS = _with("," + _tfidf("requests", "request_id", "text")
                              + "\nSELECT id AS request_id, term, value FROM vectors")
DOCUMENTS_TFIDF = ("WITH " + _tfidf("documents", "doc_id", "text").lstrip().rstrip()
                   + "\nSELECT id AS doc_id, term, value FROM vectors")

STREAM_INGEST_ERROR_LOG = INGEST_ERROR_LOG
STREAM_REQUEST_ERROR_TREND = REQUEST_ERROR_TREND
STREAM_DAILY_ERROR_COUNTS = _with("SELECT CAST(ts AS DATE) AS day, count(*) AS errors FROM errors GROUP BY 1")
STREAM_ERROR_USERS = _with("""
SELECT username, min(ts) AS first_error_ts, count(*) AS error_count FROM errors
WHERE username IS NOT NULL GROUP BY 1""")


def _features(requests: str, encoders: str = "model_encoders") -> str:
    """CTEs turning the typed requests named ``requests`` into ``feat`` rows with the given encoders."""
    return f"""
enc AS (SELECT * FROM {encoders}),
sizes AS (SELECT count(*) FILTER (kind = 'term') AS v, count(*) FILTER (kind = 'user') AS u FROM enc),
stats AS (SELECT max(value) FILTER (name = 'trend_act_mean') AS act, max(value) FILTER (name = 'trend_req_mean') AS req
          FROM enc WHERE kind = 'stat'),
terms AS (SELECT name AS term, idx, value AS idf FROM enc WHERE kind = 'term'),
tcounts AS (SELECT request_id, term, count(*) AS c
            FROM (SELECT request_id, unnest({_tokens('text')}) AS term FROM {requests}) GROUP BY ALL),
tw AS (SELECT request_id, idx, c * idf AS r FROM tcounts JOIN terms USING (term)),
feat_all AS (
  SELECT request_id, idx AS feature, r / sqrt(sum(r * r) OVER (PARTITION BY request_id)) AS value FROM tw
  UNION ALL SELECT q.request_id, sizes.v + e.idx, 1.0 FROM {requests} q JOIN enc e ON e.kind = 'user' AND e.name = q.username, sizes
  UNION ALL SELECT request_id, sizes.v + sizes.u, CAST(hour(ts) AS DOUBLE) FROM {requests}, sizes
  UNION ALL SELECT request_id, sizes.v + sizes.u + 1, 1.0 FROM {requests}, sizes
            WHERE username IN (SELECT username FROM errors WHERE username IS NOT NULL)
  UNION ALL SELECT request_id, sizes.v + sizes.u + 2, coalesce(stats.act, 0) FROM {requests}, sizes, stats
  UNION ALL SELECT request_id, sizes.v + sizes.u + 3, coalesce(stats.req, 0) FROM {requests}, sizes, stats),
feat AS (SELECT request_id, CAST(feature AS INTEGER) AS feature, value FROM feat_all WHERE value <> 0),
names AS (
  SELECT idx AS feature, kind, name FROM enc WHERE kind = 'term'
  UNION ALL SELECT sizes.v + idx, kind, name FROM enc, sizes WHERE kind = 'user'
  UNION ALL SELECT sizes.v + sizes.u + d.k, 'dense', d.name FROM sizes,
    (VALUES (0, 'hour'), (1, 'user_has_errors'), (2, 'trend_act'), (3, 'trend_req')) d(k, name))"""


def _rates(requests: str, draws: str) -> str:
    """CTEs computing ``rates(request_id, draw, eta, rate)`` for the draws selected by ``draws``."""
    return _features(requests) + f""",
wts AS (SELECT * FROM model_weights WHERE {draws}),
dr AS (SELECT DISTINCT draw FROM wts),
w1 AS (SELECT w.draw, w.unit, n.feature, max(w.value) AS w FROM wts w JOIN names n ON w.kind = n.kind AND w.name = n.name
       WHERE w.param = 'w1' GROUP BY ALL),
sums AS (SELECT f.request_id, w1.draw, w1.unit, sum(f.value * w1.w) AS s FROM feat f JOIN w1 ON f.feature = w1.feature
         GROUP BY ALL),
grid AS (SELECT q.request_id, dr.draw, u.unit FROM {requests} q, dr, range(10) u(unit)),
hidden AS (
  SELECT g.request_id, g.draw, g.unit,
         greatest(coalesce(s.s, 0) + coalesce((SELECT max(value) FROM wts b WHERE b.param = 'b1' AND b.draw = g.draw AND b.unit = g.unit), 0), 0) AS h,
         coalesce((SELECT max(value) FROM wts b WHERE b.param = 'w2' AND b.draw = g.draw AND b.unit = g.unit), 0) AS w2
  FROM grid g LEFT JOIN sums s ON s.request_id = g.request_id AND s.draw = g.draw AND s.unit = g.unit),
rates AS (
  SELECT request_id, draw,
         least(coalesce((SELECT max(value) FROM wts b WHERE b.param = 'b2' AND b.draw = h.draw), 0) + sum(w2 * h), 89) AS eta
  FROM hidden h GROUP BY request_id, draw)"""


_INCOMING = f"""
incoming AS (SELECT request_id, {_name('username')} AS username, request_text AS text,
                    {_day_time('submitted_at', '-')} AS ts FROM incoming_requests),
ok AS (SELECT * FROM incoming WHERE ts IS NOT NULL)"""

SCORING_FEATURES = _with("," + _INCOMING + "," + _features("ok") + "\nSELECT * FROM feat")
EXPECTED_ERRORS = _with("," + _INCOMING + "," + _rates("ok", "draw = 0")
                        + "\nSELECT request_id, eta, exp(eta) AS rate FROM rates")
POSTERIOR_RATES = _with("," + _INCOMING + "," + _rates("ok", "draw > 0")
                        + "\nSELECT request_id, CAST(draw AS INTEGER) AS draw, exp(eta) AS rate FROM rates")
_SCORES = """
SELECT i.request_id, CASE WHEN i.ts IS NULL THEN 'bad_date' ELSE 'ok' END AS status,
       s.mean_rate, s.p05, s.p95, s.p_error
FROM incoming i LEFT JOIN (
  SELECT request_id, avg(exp(eta)) AS mean_rate, quantile_cont(exp(eta), 0.05) AS p05,
         quantile_cont(exp(eta), 0.95) AS p95, avg(1 - exp(-exp(eta))) AS p_error
  FROM rates GROUP BY request_id) s ON s.request_id = i.request_id"""
SCORE_INCOMING_REQUESTS = _with("," + _INCOMING + "," + _rates("ok", "draw > 0") + _SCORES)
STREAM_SCORE_REQUESTS = SCORE_INCOMING_REQUESTS
TRAINING_LOG_LIKELIHOOD = _with("," + _rates("requests", "draw = 0") + """,
lab AS (SELECT r.request_id, coalesce(d.n, 0) AS y FROM requests r
        LEFT JOIN (SELECT CAST(ts AS DATE) AS day, count(*) AS n FROM errors GROUP BY 1) d ON CAST(r.ts AS DATE) = d.day)
SELECT count(*) AS n, sum(y * eta - exp(eta) - lgamma(y + 1)) AS loglik FROM rates JOIN lab USING (request_id)""")

_FITTED = "," + _tfidf("requests", "request_id", "text") + f""",
fitted AS (
  SELECT 'term' AS kind, term AS name, idx, idf AS value FROM vocab
  UNION ALL SELECT 'user', username, CAST(row_number() OVER (ORDER BY username) - 1 AS INTEGER), NULL
            FROM (SELECT DISTINCT username FROM users WHERE username IS NOT NULL)
  UNION ALL SELECT 'stat', 'trend_act_mean', 0,
            coalesce((SELECT avg(pair_count) FROM ({_trend('activity', 'errors')})), 0)
  UNION ALL SELECT 'stat', 'trend_req_mean', 1,
            coalesce((SELECT avg(pair_count) FROM ({_trend('requests', 'errors')})), 0))"""

FIT_MODEL_ENCODERS = _with(_FITTED + "\nSELECT kind, name, CAST(idx AS INTEGER) AS idx, value FROM fitted")
TRAINING_FEATURES = _with(_FITTED + "," + _features("requests", "fitted") + "\nSELECT * FROM feat")
_PRIOR_ROWS = """
d AS (SELECT count(*) FILTER (kind IN ('term', 'user')) + 4 AS n FROM fitted),
cold AS (
  SELECT 'w1' AS param, CAST(u.unit AS INTEGER) AS unit, CAST(f.feature AS INTEGER) AS feature
  FROM range(10) u(unit), d, range(d.n) f(feature)
  UNION ALL SELECT p.param, CAST(u.unit AS INTEGER), NULL FROM (VALUES ('b1'), ('w2')) p(param), range(10) u(unit)
  UNION ALL SELECT 'b2', NULL, NULL)"""
COLD_PRIOR = _with(_FITTED + "," + _PRIOR_ROWS + "\nSELECT param, unit, feature, 0.0::DOUBLE AS mean, 1.0::DOUBLE AS sd FROM cold")
WARM_PRIOR = _with(_FITTED + "," + _features("requests", "fitted") + "," + _PRIOR_ROWS + """,
saved AS (SELECT * FROM model_weights WHERE draw = 0)
SELECT c.param, c.unit, c.feature,
       coalesce(CASE WHEN c.param = 'w1' THEN
                  (SELECT max(s.value) FROM saved s JOIN names n ON s.kind = n.kind AND s.name = n.name
                   WHERE s.param = 'w1' AND s.unit = c.unit AND n.feature = c.feature)
                ELSE (SELECT max(s.value) FROM saved s WHERE s.param = c.param AND s.unit IS NOT DISTINCT FROM c.unit)
                END, 0.0) AS mean,
       1.0::DOUBLE AS sd
FROM cold c""")
CORRELATION_REPORT = _with(f"""
SELECT 'errors_with_users_rows' AS metric, CAST((SELECT count(*) FROM errors e JOIN users u USING (username)) AS DOUBLE) AS value
UNION ALL SELECT 'requests_with_users_rows', (SELECT count(*) FROM requests r JOIN users u USING (username))
UNION ALL SELECT 'activity_with_users_rows', (SELECT count(*) FROM activity a JOIN users u USING (username))
UNION ALL SELECT 'invoices_with_users_rows', (SELECT count(*) FROM invoices_typed i JOIN users u USING (username))
UNION ALL SELECT 'request_error_pairs', (SELECT coalesce(sum(pair_count), 0) FROM ({_trend('requests', 'errors')}))
UNION ALL SELECT 'activity_error_pairs', (SELECT coalesce(sum(pair_count), 0) FROM ({_trend('activity', 'errors')}))
UNION ALL SELECT 'activity_invoice_pairs', (SELECT coalesce(sum(pair_count), 0) FROM ({_trend('activity', 'invoices_typed')}))
UNION ALL SELECT 'request_trend_mean', (SELECT avg(pair_count) FROM ({_trend('requests', 'errors')}))
UNION ALL SELECT 'activity_trend_mean', (SELECT avg(pair_count) FROM ({_trend('activity', 'errors')}))
UNION ALL SELECT 'activity_invoice_trend_mean', (SELECT avg(pair_count) FROM ({_trend('activity', 'invoices_typed')}))""")
