"""Reference SQL (DuckDB) for the named queries, used to test the Spark jobs.

Each ``<name>.sql`` file holds the final query of one job. :func:`reference_sql` prefixes it with
the shared CTEs below, which restate the cleaning rules, the named fact and the spread records
in plain SQL over the source tables (registered as views under their table names).
"""

from __future__ import annotations

from pathlib import Path

from ledgerflow.functions.cells import MISSING_TOKENS

_HERE = Path(__file__).parent

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_TS_PATTERN = (r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
               r"(Z|[+-][0-9]{2}:[0-9]{2})?")
_AMOUNT_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def text_sql(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def amount_sql(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL OR {c} IN ({_TOKENS}) THEN NULL "
            f"WHEN regexp_full_match(trim({c}), '{_AMOUNT_PATTERN}') "
            f"THEN TRY_CAST(trim({c}) AS DECIMAL(28, 8)) END")


def timestamp_sql(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL OR {c} IN ({_TOKENS}) "
            f"OR NOT regexp_full_match({c}, '{_TS_PATTERN}') THEN NULL "
            f"ELSE timezone('UTC', TRY_CAST(CASE WHEN regexp_matches({c}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') "
            f"THEN {c} ELSE {c} || '+00:00' END AS TIMESTAMPTZ)) END")


def _rule_event_name(file_name: str) -> str:
    return (f"(SELECT event_name FROM load_rules WHERE trim(file_name) = '{file_name}' "
            f"ORDER BY rule_id LIMIT 1)")


# Typed landed rows, clean tables, the fact with names, the users dimension, the first rule per
# file name, parsed polls and spread records.
SHARED_CTES = f"""
first_rules AS (
  SELECT trim(file_name) AS match_name, rule_id, table_name, staging_table_name FROM load_rules
  QUALIFY row_number() OVER (PARTITION BY trim(file_name) ORDER BY rule_id) = 1),
p_users AS (SELECT src_line, {text_sql('user_id')} AS user_id FROM user_rows),
p_deposit AS (
  SELECT src_line, id, {timestamp_sql('event_timestamp')} AS event_timestamp,
         {text_sql('user_id')} AS user_id, {amount_sql('amount')} AS amount,
         {text_sql('currency')} AS currency, {text_sql('tx_status')} AS tx_status
  FROM deposit_rows),
p_withdrawal AS (
  SELECT src_line, id, {timestamp_sql('event_timestamp')} AS event_timestamp,
         {text_sql('user_id')} AS user_id, {amount_sql('amount')} AS amount,
         {text_sql('interface')} AS interface, {text_sql('currency')} AS currency,
         {text_sql('tx_status')} AS tx_status
  FROM withdrawal_rows),
p_event AS (
  SELECT src_line, id, {timestamp_sql('event_timestamp')} AS event_timestamp,
         {text_sql('user_id')} AS user_id, {text_sql('event_name')} AS event_name
  FROM event_rows),
c_users AS (
  SELECT user_id AS USER_ID FROM p_users
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY src_line) = 1),
d_deposit AS (
  SELECT * FROM p_deposit QUALIFY row_number() OVER (PARTITION BY id ORDER BY src_line) = 1),
c_deposit AS (
  SELECT id AS ID, event_timestamp AS EVENT_TIMESTAMP, user_id AS USER_ID,
         CAST(coalesce(amount, 0) AS DECIMAL(28, 8)) AS AMOUNT, currency AS CURRENCY,
         tx_status AS TX_STATUS, {_rule_event_name('deposit.csv')} AS EVENT_NAME
  FROM d_deposit
  WHERE coalesce(amount, 0) >= 0 AND id IS NOT NULL AND event_timestamp IS NOT NULL
    AND user_id IS NOT NULL AND currency IS NOT NULL AND tx_status IS NOT NULL),
d_withdrawal AS (
  SELECT * FROM p_withdrawal QUALIFY row_number() OVER (PARTITION BY id ORDER BY src_line) = 1),
c_withdrawal AS (
  SELECT id AS ID, event_timestamp AS EVENT_TIMESTAMP, user_id AS USER_ID,
         CAST(coalesce(amount, 0) AS DECIMAL(28, 8)) AS AMOUNT, interface AS INTERFACE,
         currency AS CURRENCY, tx_status AS TX_STATUS,
         {_rule_event_name('withdrawal.csv')} AS EVENT_NAME
  FROM d_withdrawal
  WHERE coalesce(amount, 0) >= 0 AND id IS NOT NULL AND event_timestamp IS NOT NULL
    AND user_id IS NOT NULL AND interface IS NOT NULL AND currency IS NOT NULL
    AND tx_status IS NOT NULL),
d_event AS (
  SELECT * FROM p_event QUALIFY row_number() OVER (PARTITION BY id ORDER BY src_line) = 1),
c_event AS (
  SELECT id AS ID, event_timestamp AS EVENT_TIMESTAMP, user_id AS USER_ID,
         event_name AS LOGIN_TYPE, {_rule_event_name('event.csv')} AS EVENT_NAME
  FROM d_event WHERE event_name IN ('login', '2falogin', 'login_api')),
activity AS (
  SELECT EVENT_TIMESTAMP, USER_ID, AMOUNT, CURRENCY AS CURRENCY_NAME, TX_STATUS,
         NULL::VARCHAR AS INTERFACE, NULL::VARCHAR AS LOGIN_TYPE, EVENT_NAME,
         CAST(EVENT_TIMESTAMP AS DATE) AS EVENT_DATE FROM c_deposit
  UNION ALL
  SELECT EVENT_TIMESTAMP, USER_ID, AMOUNT, CURRENCY, TX_STATUS, INTERFACE, NULL, EVENT_NAME,
         CAST(EVENT_TIMESTAMP AS DATE) FROM c_withdrawal
  UNION ALL
  SELECT EVENT_TIMESTAMP, USER_ID, NULL, NULL, NULL, NULL, LOGIN_TYPE, EVENT_NAME,
         CAST(EVENT_TIMESTAMP AS DATE) FROM c_event),
users_dim AS (SELECT DISTINCT USER_ID FROM c_users WHERE USER_ID IS NOT NULL),
first_polls AS (
  SELECT book, timezone('UTC', poll_ts) AS poll_ts, http_status, body FROM book_polls
  QUALIFY row_number() OVER (PARTITION BY book, poll_ts ORDER BY landed_at) = 1),
poll_json AS (
  SELECT *,
    CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_extract(body, '$.payload.bids') END AS bids_j,
    CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_extract(body, '$.payload.asks') END AS asks_j
  FROM first_polls),
poll_facts AS (
  SELECT book, poll_ts, http_status,
    coalesce(json_type(bids_j) = 'ARRAY' AND json_type(asks_j) = 'ARRAY', false) AS body_ok,
    CASE WHEN json_type(bids_j) = 'ARRAY' THEN json_array_length(bids_j) END AS n_bids,
    CASE WHEN json_type(asks_j) = 'ARRAY' THEN json_array_length(asks_j) END AS n_asks,
    CASE WHEN json_type(bids_j) = 'ARRAY'
         THEN TRY_CAST(json_extract_string(bids_j, '$[0].price') AS DOUBLE) END AS bid,
    CASE WHEN json_type(asks_j) = 'ARRAY'
         THEN TRY_CAST(json_extract_string(asks_j, '$[0].price') AS DOUBLE) END AS ask
  FROM poll_json),
records AS (
  SELECT strftime(poll_ts, '%Y-%m-%dT%H:%M:%S.%f') AS orderbook_timestamp, book, bid, ask,
         (ask - bid) * 100.0 / ask AS spread, poll_ts
  FROM poll_facts
  WHERE book IN ('btc_mxn', 'usd_mxn') AND http_status = 200 AND body_ok AND n_bids > 0
    AND n_asks > 0 AND bid IS NOT NULL AND ask IS NOT NULL AND ask <> 0)
"""

# The stream jobs end in the same rows as their batch counterparts.
SAME_AS = {
    "clean_deposit_stream": "clean_deposit",
    "staged_deposit_rows": "typed_deposit_rows",
    "user_rows_stream": "dim_users",
}

_PROFILE_COLUMNS = {
    "user_rows": ["user_id"],
    "deposit_rows": ["id", "event_timestamp", "user_id", "amount", "currency", "tx_status"],
    "withdrawal_rows": ["id", "event_timestamp", "user_id", "amount", "interface", "currency",
                        "tx_status"],
    "event_rows": ["id", "event_timestamp", "user_id", "event_name"],
}


def _profile_sql() -> str:
    parts = []
    for table, columns in _PROFILE_COLUMNS.items():
        for c in columns:
            if c == "id":
                token, bad, value = "0", "0", c
            else:
                token = f"count(*) FILTER (WHERE {c} IN ({_TOKENS}))"
                if c == "amount":
                    value = amount_sql(c)
                elif c == "event_timestamp":
                    value = timestamp_sql(c)
                else:
                    value = text_sql(c)
                if c in ("amount", "event_timestamp"):
                    bad = (f"count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN ({_TOKENS}) "
                           f"AND ({value}) IS NULL)")
                else:
                    bad = "0"
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, "
                f"count(*) FILTER (WHERE {c} IS NULL) AS n_null, CAST({token} AS BIGINT) AS n_token, "
                f"CAST({bad} AS BIGINT) AS n_bad, count(DISTINCT ({value})) AS n_distinct "
                f"FROM {table}")
    return "\nUNION ALL\n".join(parts)


RAW_PARSE_REPORT_SQL = _profile_sql()


def _body(name: str) -> str:
    if name == "raw_parse_report":
        return RAW_PARSE_REPORT_SQL
    return (_HERE / f"{SAME_AS.get(name, name)}.sql").read_text().strip()


def reference_sql(name: str) -> str:
    """Standalone DuckDB SQL for the named query."""
    body = _body(name)
    if body[:4].upper() == "WITH":
        return f"WITH {SHARED_CTES.strip()},\n{body[4:].lstrip()}"
    return f"WITH {SHARED_CTES.strip()}\n{body}"


def names() -> list[str]:
    files = sorted(p.stem for p in _HERE.glob("*.sql"))
    return sorted(set(files) | set(SAME_AS) | {"raw_parse_report"})


def oracle_queries() -> dict[str, str]:
    """Reference SQL for every query that has one."""
    return {n: reference_sql(n) for n in names()}
