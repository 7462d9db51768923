"""DuckDB restatements of the line rules, used to build reference SQL.

Each job that SQL can state has a reference query beside its code; those
queries are assembled from the fragments here so that they parse lines the
same way the Spark rules do.  Field positions are 1-based in DuckDB lists.
"""

INTEGER = r"'^\s*([+-]?[0-9]+)\s*$'"
WEI = r"'^\s*([+-]?[0-9]{1,38})\s*$'"
NUMBER = r"'^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$'"
PLAIN_NUMBER = r"'^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$'"
MIN_EPOCH, MAX_EPOCH = -62135596800, 253402300799


def matched(x: str, pattern: str) -> str:
    return f"NULLIF(regexp_extract({x}, {pattern}, 1), '')"


def long_(x: str) -> str:
    return f"TRY_CAST({matched(x, INTEGER)} AS BIGINT)"


def wei(x: str) -> str:
    return f"TRY_CAST({matched(x, WEI)} AS DECIMAL(38,0))"


def rounded_wei(x: str) -> str:
    zero = f"CASE WHEN regexp_matches({matched(x, NUMBER)}, '^[+-]?[0.]+([eE]|$)') THEN 0 END"
    return f"COALESCE(TRY_CAST({matched(x, NUMBER)} AS DECIMAL(38,0)), {zero})"


def plain_double(x: str) -> str:
    return f"TRY_CAST({matched(x, PLAIN_NUMBER)} AS DOUBLE)"


def epoch(x: str) -> str:
    return long_(x)


def finite_epoch(x: str) -> str:
    v = f"TRY_CAST({matched(x, NUMBER)} AS DOUBLE)"
    return f"CASE WHEN isfinite({v}) THEN {v} END"


def in_calendar(e: str) -> str:
    """Epoch seconds of the years 1 to 9999, else NULL."""
    return f"(CASE WHEN {e} BETWEEN {MIN_EPOCH} AND {MAX_EPOCH} THEN {e} END)"


def day(e: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor({in_calendar(e)} / 86400) AS INTEGER))"


def month(d: str) -> str:
    return f"CAST(date_trunc('month', {d}) AS DATE)"


def time(e: str) -> str:
    return f"make_timestamp(CAST({in_calendar(e)} AS BIGINT) * 1000000)"


def mean(total: str, count: str) -> str:
    """Exact sum divided by a count, through text so both engines agree."""
    return f"CAST(CAST({total} AS VARCHAR) AS DOUBLE) / {count}"


def tx_parsed(source: str) -> str:
    """Every transaction line of ``source`` with its field count and every field parsed."""
    return f"""
tx_split AS (SELECT raw_line, string_split(raw_line, ',') AS f FROM {source}),
tx_parsed AS (
  SELECT raw_line, len(f) AS n_fields,
         {long_('f[1]')} AS block_number, f[2] AS from_address, f[3] AS to_address,
         {wei('f[4]')} AS value_wei, {rounded_wei('f[4]')} AS value_rounded_wei,
         {long_('f[5]')} AS gas, {long_('f[6]')} AS gas_price_wei,
         {epoch('f[7]')} AS epoch, {finite_epoch('f[7]')} AS epoch_number
  FROM tx_split)"""


TX_PARSED = tx_parsed("tx_lines")

STRICT = ("n_fields = 7 AND block_number IS NOT NULL AND value_wei IS NOT NULL AND gas IS NOT NULL"
          " AND gas_price_wei IS NOT NULL AND epoch IS NOT NULL")
ACTIVITY = "n_fields = 7 AND value_rounded_wei IS NOT NULL AND epoch_number IS NOT NULL"
CONTRACTS = "n_fields = 7 AND value_wei > 0"
GAS = "n_fields = 7 AND gas IS NOT NULL AND gas_price_wei IS NOT NULL AND epoch IS NOT NULL"
SCAMS = "n_fields >= 7 AND value_wei IS NOT NULL AND epoch IS NOT NULL"
TIMED_TRANSFER = "n_fields = 7 AND value_wei IS NOT NULL AND epoch IS NOT NULL"

# Activity rows: day, month and rounded value of lines kept by the activity rule.
ACTIVITY_ROWS = f"""{TX_PARSED},
activity AS (
  SELECT {day('epoch_number')} AS day, value_rounded_wei AS value_wei
  FROM tx_parsed WHERE {ACTIVITY})"""

GAS_ROWS = f"""{TX_PARSED},
gas_rows AS (
  SELECT {day('epoch')} AS day, epoch, gas, gas_price_wei FROM tx_parsed WHERE {GAS})"""

# Scam matches: each transfer (scam rule) once per exact registry listing.
SCAM_MATCHES = f"""{TX_PARSED},
listings AS (
  SELECT scam_id, category, status, url, unnest(addresses) AS address FROM scam_registry),
matches AS (
  SELECT {time('t.epoch')} AS block_time, {day('t.epoch')} AS day, t.from_address AS sender,
         t.to_address AS recipient, t.value_wei, l.scam_id, l.category, l.status
  FROM tx_parsed t JOIN listings l ON t.to_address = l.address
  WHERE t.n_fields >= 7 AND t.value_wei IS NOT NULL AND t.epoch IS NOT NULL)"""

CONTRACT_ADDRESSES = """
contract_split AS (SELECT string_split(raw_line, ',') AS f FROM contract_lines),
contract_addresses AS (SELECT f[1] AS address FROM contract_split WHERE len(f) = 5)"""

# Positive transfer totals per recipient (the contracts rule).
RECIPIENT_TOTALS = f"""{TX_PARSED},
recipient_totals AS (
  SELECT to_address AS recipient, sum(value_wei) AS total_wei, count(*) AS transfer_count
  FROM tx_parsed WHERE {CONTRACTS} GROUP BY to_address)"""

BLOCK_PARSED = f"""
block_split AS (SELECT raw_line, string_split(raw_line, ',') AS f FROM block_lines),
block_parsed AS (
  SELECT raw_line, len(f) AS n_fields, f[3] AS miner, {long_('f[5]')} AS size_bytes,
         {epoch('f[8]')} AS epoch
  FROM block_split)"""

def prices_typed(source: str = "price_quotes") -> str:
    """Typed quote rows of ``source`` as the CTE ``prices_typed``."""
    return f"""
prices_typed AS (
  SELECT try_strptime(quote_date, '%d/%m/%Y')::DATE AS day,
         {long_('unix_ts')} AS unix_ts,
         {plain_double('open')} AS open, {plain_double('high')} AS high,
         {plain_double('low')} AS low, {plain_double('volume')} AS volume,
         {plain_double('price')} AS price
  FROM {source})"""


PRICES_TYPED = prices_typed()
