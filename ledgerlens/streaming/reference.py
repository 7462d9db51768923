"""Reference SQL for the streaming jobs' final results (DuckDB)."""

from ledgerlens.functions import reference_sql as R

STREAM_SCAM_ALERTS_SQL = f"""WITH {R.TX_PARSED},
l AS (SELECT scam_id, unnest(addresses) AS address FROM scam_registry),
ids AS (SELECT address, list_sort(list(DISTINCT scam_id)) AS scam_ids FROM l
        WHERE address IS NOT NULL GROUP BY address)
SELECT {R.time('t.epoch')} AS block_time, t.from_address AS sender, t.to_address AS recipient,
       t.value_wei, i.scam_ids
FROM tx_parsed t JOIN ids i ON t.to_address = i.address WHERE {R.SCAMS}"""

STREAM_HOURLY_GAS_PRICE_SQL = f"""WITH {R.GAS_ROWS}
SELECT make_timestamp(CAST(floor(epoch / 3600) AS BIGINT) * 3600 * 1000000) AS window_start,
       count(*) AS tx_count,
       CAST(sum(CAST(gas_price_wei AS DECIMAL(38,0))) AS DOUBLE) / count(*) AS mean_gas_price_wei,
       max(gas_price_wei) AS max_gas_price_wei
FROM gas_rows GROUP BY 1"""

STREAM_SLIDING_TX_RATE_SQL = f"""WITH {R.TX_PARSED},
hours AS (SELECT CAST(floor(epoch_number / 3600) AS BIGINT) AS h FROM tx_parsed WHERE {R.ACTIVITY}),
windows AS (SELECT h - k AS start_hour FROM hours, range(0, 24) AS r(k))
SELECT make_timestamp(start_hour * 3600 * 1000000) AS window_start,
       make_timestamp((start_hour + 24) * 3600 * 1000000) AS window_end,
       count(*) AS tx_count
FROM windows GROUP BY start_hour"""

STREAM_SENDER_SESSIONS_SQL = f"""WITH {R.TX_PARSED},
events AS (SELECT from_address AS sender, epoch, value_wei FROM tx_parsed WHERE {R.TIMED_TRANSFER}),
marked AS (
  SELECT *, CASE WHEN epoch - lag(epoch) OVER (PARTITION BY sender ORDER BY epoch) < 1800
                 THEN 0 ELSE 1 END AS new_session
  FROM events),
numbered AS (
  SELECT *, sum(new_session) OVER (PARTITION BY sender ORDER BY epoch, new_session DESC
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM marked)
SELECT sender, {R.time('min(epoch)')} AS session_start, {R.time('max(epoch)')} AS session_end,
       count(*) AS tx_count, sum(value_wei) AS total_value_wei
FROM numbered GROUP BY sender, session"""

STREAM_DISTINCT_LINES_SQL = f"""WITH {R.TX_PARSED},
good AS (SELECT DISTINCT raw_line, block_number, from_address, to_address, value_wei, gas,
                         gas_price_wei, epoch FROM tx_parsed WHERE {R.STRICT})
SELECT block_number, from_address, NULLIF(to_address, '') AS to_address, value_wei, gas,
       gas_price_wei, {R.time('epoch')} AS block_time
FROM good"""

STREAM_MINER_FEES_SQL = f"""WITH {R.TX_PARSED},
blocks AS (SELECT DISTINCT {R.long_('f[1]')} AS block_number, f[3] AS miner
           FROM (SELECT string_split(raw_line, ',') AS f FROM block_lines) WHERE len(f) = 9)
SELECT miner, {R.month(R.day('epoch'))} AS month, count(*) AS tx_count,
       sum(CAST(gas AS DECIMAL(19,0)) * CAST(gas_price_wei AS DECIMAL(19,0))) AS fee_wei
FROM tx_parsed JOIN blocks USING (block_number) WHERE {R.STRICT} GROUP BY ALL"""
