"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each constant runs over the input tables registered as views under their
table names and yields the same rows as the job of the same name. Tests
compare the two. Timestamps are returned as naive UTC values.
"""

# Parsed export lines: signal name, UTC time and finite value, as in ingestion.
_PARSED_LINES = r"""
parsed AS (
    SELECT building_id, file_name, time_text, value_text,
           regexp_replace(file_name, '\.[cC][sS][vV]$', '') AS signal,
           landed_at,
           trim(time_text, E' \t\n\r') AS t,
           trim(value_text, E' \t\n\r') AS v
    FROM raw_readings
),
typed AS (
    SELECT *,
           coalesce(
               CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                    THEN try_cast(
                        CASE WHEN regexp_full_match(t, '.*(Z|[+-]\d{2}:\d{2})') THEN t ELSE t || '+00:00' END
                        AS TIMESTAMPTZ) END,
               CASE WHEN regexp_full_match(split_part(t, '.', 1), '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}')
                    THEN try_cast(split_part(t, '.', 1) || '+00:00' AS TIMESTAMPTZ) END
           ) AS tsz,
           CASE WHEN regexp_full_match(v, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
                     AND isfinite(try_cast(v AS DOUBLE))
                THEN try_cast(v AS DOUBLE) END AS value
    FROM parsed
),
readings AS (
    SELECT building_id, signal, timezone('UTC', tsz) AS ts, value, timezone('UTC', landed_at) AS landed_at
    FROM typed WHERE tsz IS NOT NULL AND value IS NOT NULL
)
"""

INGEST_READINGS = "WITH " + _PARSED_LINES + """
SELECT building_id, signal, ts, value, landed_at FROM readings
"""

DUPLICATE_TIMESTAMPS = "WITH " + _PARSED_LINES + """,
per_ts AS (
    SELECT building_id, signal, ts, count(*) AS n, count(DISTINCT value) AS nv
    FROM readings GROUP BY ALL
)
SELECT building_id, signal,
       sum(n)::BIGINT AS n_readings,
       count(*)::BIGINT AS n_timestamps,
       count(*) FILTER (WHERE n >= 2)::BIGINT AS dup_timestamps,
       count(*) FILTER (WHERE nv >= 2)::BIGINT AS conflicting_timestamps,
       (sum(n) - count(*))::BIGINT AS extra_lines
FROM per_ts GROUP BY ALL
"""

# Daily heat-pump COP from hourly max - min of the meter counters.
DAILY_COP_REPORT = "WITH " + _PARSED_LINES + """,
hourly AS (
    SELECT building_id, signal, date_trunc('hour', ts) AS h,
           greatest(max(value) - min(value), 0) AS v
    FROM readings
    WHERE lower(signal) LIKE '%waerme_wp%' OR lower(signal) LIKE '%strom_wp%'
    GROUP BY ALL
),
daily AS (
    SELECT building_id, CAST(h AS DATE) AS day,
           sum(v) FILTER (WHERE lower(signal) LIKE '%waerme_wp%') AS heat,
           sum(v) FILTER (WHERE lower(signal) LIKE '%strom_wp%') AS elec
    FROM hourly GROUP BY ALL
),
bounds AS (SELECT building_id, min(day) AS d0, max(day) AS d1 FROM daily GROUP BY ALL),
days AS (
    SELECT building_id, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS day FROM bounds
),
dense AS (
    SELECT d.building_id, d.day, coalesce(heat, 0.0) AS heat_kwh, coalesce(elec, 0.0) AS elec_kwh
    FROM days d LEFT JOIN daily USING (building_id, day)
),
cop AS (
    SELECT *, CASE WHEN elec_kwh = 0 THEN NULL
                   WHEN heat_kwh / elec_kwh < 0 THEN 0.0
                   WHEN heat_kwh / elec_kwh > 8 THEN 8.0
                   ELSE heat_kwh / elec_kwh END AS cop
    FROM dense
)
SELECT building_id, day, heat_kwh, elec_kwh, cop,
       CASE WHEN count(cop) OVER w >= 7 THEN avg(cop) OVER w END AS cop_14d
FROM cop
WINDOW w AS (PARTITION BY building_id ORDER BY day ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
"""

INVENTORY_SUMMARY = r"""
WITH f AS (
    SELECT CASE WHEN contains(file_name, '.') THEN lower(regexp_extract(file_name, '\.([^.]*)$', 1)) ELSE '' END AS ext,
           size_bytes
    FROM landing_files
)
SELECT CASE WHEN GROUPING(ext) = 1 THEN NULL WHEN ext = '' THEN '(no ext)' ELSE ext END AS extension,
       count(*)::BIGINT AS n_files,
       sum(size_bytes)::BIGINT AS total_bytes,
       count(*) FILTER (WHERE size_bytes = 0)::BIGINT AS n_empty,
       count(*) FILTER (WHERE ext NOT IN ('csv', ''))::BIGINT AS n_non_csv
FROM f
GROUP BY ROLLUP (ext)
"""

LARGEST_FILES = """
SELECT CAST(row_number() OVER (ORDER BY size_bytes DESC, path) AS INTEGER) AS rank,
       path, file_name, size_bytes::BIGINT AS size_bytes,
       round(size_bytes / 1048576.0, 4) AS size_mib
FROM landing_files
ORDER BY size_bytes DESC, path
LIMIT 30
"""

LIST_SIGNALS = """
SELECT DISTINCT pin FROM datapoints WHERE tenant_id = 'tn-0007' AND pin IS NOT NULL ORDER BY pin
"""

LATEST_OBSERVATIONS = """
WITH last AS (
    SELECT dp_hash, max(ts) AS last_seen FROM observations GROUP BY ALL
)
SELECT d.dp_id, d.hash AS dp_hash, d.building_id, d.tenant_id, d.pin, d.brick, d.unit,
       timezone('UTC', l.last_seen) AS last_seen, o.value AS last_value, o.quality
FROM datapoints d
JOIN last l ON l.dp_hash = d.hash
JOIN observations o ON o.dp_hash = l.dp_hash AND o.ts = l.last_seen
"""

STORE_DAILY_COP = """
WITH rows AS (
    SELECT d.building_id, d.pin, o.ts, o.value
    FROM observations o JOIN datapoints d ON d.hash = o.dp_hash
    WHERE d.tenant_id = 'tn-0007' AND d.pin IN ('greal_E_Waerme_WP1', 'greal_E_Strom_WP1')
),
daily AS (
    SELECT building_id, CAST(timezone('UTC', ts) AS DATE) AS day,
           sum(CASE WHEN pin = 'greal_E_Waerme_WP1' THEN value ELSE 0 END) AS heat,
           sum(CASE WHEN pin = 'greal_E_Strom_WP1' THEN value ELSE 0 END) AS elec
    FROM rows GROUP BY ALL
)
SELECT building_id, day, heat, elec, heat / elec AS cop FROM daily WHERE elec > 0
"""

# Name-level rules: the first matching rule (exact names before patterns, then
# the lowest priority), the hourly rule from the category, and the drop flag.
_NAME_RULES = r"""
names AS (SELECT DISTINCT signal FROM parsed),
matched AS (
    SELECT n.signal, r.priority, r.kind, coalesce(r.category, '') AS category,
           coalesce(r.unit, '') AS unit, coalesce(r.exclude, false) AS exclude
    FROM names n JOIN signal_rules r
      ON (r.kind = 'exact' AND list_contains(r.patterns, n.signal))
      OR (r.kind = 'pattern' AND len(r.patterns) > 0
          AND list_bool_and(list_transform(r.patterns, lambda p: contains(lower(n.signal), lower(p)))))
),
best AS (
    SELECT signal, category, unit, exclude,
           row_number() OVER (PARTITION BY signal
                              ORDER BY CASE WHEN kind = 'exact' THEN 0 ELSE 1 END, priority) AS k
    FROM matched
),
name_rules AS (
    SELECT n.signal,
           coalesce(b.category, 'unknown') AS category,
           coalesce(b.unit, '') AS unit,
           coalesce(b.exclude, false) AS exclude,
           CASE WHEN regexp_matches(lower(trim(coalesce(b.category, 'unknown'))), 'energy|gas|volume|counter|pulse|dint')
                     OR starts_with(lower(n.signal), 'dint') THEN 'delta'
                WHEN regexp_matches(lower(trim(coalesce(b.category, 'unknown'))), 'defrost|abtau')
                     OR contains(lower(n.signal), 'abtau') THEN 'sum'
                WHEN regexp_matches(lower(trim(coalesce(b.category, 'unknown'))), 'setpoint|setback|curve|schedule|timer|param')
                     THEN 'last'
                ELSE 'mean' END AS rule,
           n.signal IN ('A', '_value', 'pilot') OR coalesce(b.exclude, false) AS dropped
    FROM names n LEFT JOIN (SELECT * FROM best WHERE k = 1) b USING (signal)
)
"""

# Hourly values before filling of every kept series, and the counts behind them.
_HOUR_VALUES = _NAME_RULES + r""",
rows_in AS (SELECT building_id, signal, count(*) AS rows_in FROM parsed GROUP BY ALL),
timed AS (
    SELECT building_id, signal, ts, value, date_trunc('hour', ts) AS h,
           max(ts) OVER (PARTITION BY building_id, signal, date_trunc('hour', ts)) AS h_last
    FROM readings
),
per_hour AS (
    SELECT building_id, signal, h, avg(value) AS v_mean, greatest(max(value) - min(value), 0) AS v_delta,
           sum(value) AS v_sum, max(value) FILTER (WHERE ts = h_last) AS v_last
    FROM timed GROUP BY ALL
),
hour_values AS (
    SELECT p.building_id, p.signal, p.h AS hour_utc, n.rule,
           CASE n.rule WHEN 'mean' THEN v_mean WHEN 'delta' THEN v_delta WHEN 'sum' THEN v_sum ELSE v_last END AS value
    FROM per_hour p JOIN name_rules n USING (signal) JOIN rows_in r USING (building_id, signal)
    WHERE NOT n.dropped AND r.rows_in >= 20
)
"""

HOURLY_RESAMPLE = "WITH " + _PARSED_LINES + "," + _HOUR_VALUES + """,
spine AS (SELECT DISTINCT building_id, hour_utc FROM hour_values),
last_series AS (
    SELECT building_id, signal, min(hour_utc) AS first_hour FROM hour_values WHERE rule = 'last' GROUP BY ALL
),
grid AS (
    SELECT s.building_id, l.signal, s.hour_utc, v.value AS own
    FROM spine s JOIN last_series l ON l.building_id = s.building_id AND s.hour_utc >= l.first_hour
    LEFT JOIN hour_values v ON v.building_id = s.building_id AND v.signal = l.signal AND v.hour_utc = s.hour_utc
),
filled AS (
    SELECT building_id, signal, hour_utc,
           last_value(own IGNORE NULLS) OVER (PARTITION BY building_id, signal ORDER BY hour_utc
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value,
           'last' AS rule, own IS NULL AS filled
    FROM grid
)
SELECT building_id, signal, hour_utc, value, rule, false AS filled FROM hour_values WHERE rule <> 'last'
UNION ALL
SELECT building_id, signal, hour_utc, value, rule, filled FROM filled
"""

RESAMPLE_LOG = "WITH " + _PARSED_LINES + "," + _HOUR_VALUES + """,
hours AS (SELECT building_id, signal, count(*) AS n_hours FROM per_hour GROUP BY ALL),
series AS (
    SELECT r.building_id, r.signal, n.category, n.rule, r.rows_in, coalesce(h.n_hours, 0) AS n_hours
    FROM rows_in r JOIN name_rules n USING (signal) LEFT JOIN hours h USING (building_id, signal)
    WHERE NOT n.dropped
)
SELECT building_id, signal, category, rule, rows_in::BIGINT AS rows_in,
       (CASE WHEN rows_in < 20 THEN 0 ELSE n_hours END)::BIGINT AS rows_out,
       CASE WHEN rows_in < 20 THEN 'snapshot_skipped (' || rows_in || ' rows)'
            WHEN n_hours = 0 THEN 'no data after resample'
            ELSE 'ok' END AS status
FROM series
"""

# Steps between consecutive distinct timestamps of each whole series. Rounded
# figures go through a decimal, so that halves round up as in Spark's round.
_STEPS = r""",
distinct_ts AS (SELECT DISTINCT building_id, signal, ts FROM readings),
steps AS (
    SELECT building_id, signal, ts,
           lag(ts) OVER (PARTITION BY building_id, signal ORDER BY ts) AS prev_ts
    FROM distinct_ts
)
"""

CADENCE_PROFILE = "WITH " + _PARSED_LINES + _STEPS + """,
kept AS (
    SELECT building_id, signal, (epoch_us(ts) - epoch_us(prev_ts)) / 1e6 AS s
    FROM steps WHERE prev_ts IS NOT NULL
),
kept2 AS (SELECT * FROM kept WHERE s > 0 AND s < 86400),
stats AS (
    SELECT building_id, signal, count(*) AS n_steps, round(median(s)::DECIMAL(38, 9), 1)::DOUBLE AS median_s,
           round(min(s)::DECIMAL(38, 9), 1)::DOUBLE AS min_s, round(max(s)::DECIMAL(38, 9), 1)::DOUBLE AS max_s
    FROM kept2 GROUP BY ALL
),
near AS (
    SELECT k.building_id, k.signal,
           count(*) FILTER (WHERE abs(k.s - st.median_s) <= 0.2 * st.median_s + 1) AS n_near
    FROM kept2 k JOIN stats st USING (building_id, signal) GROUP BY ALL
),
span AS (SELECT building_id, signal, min(ts) AS start_time, max(ts) AS end_time FROM readings GROUP BY ALL)
SELECT sp.building_id, sp.signal, sp.start_time, sp.end_time,
       CASE WHEN sp.end_time > sp.start_time
            THEN round(((epoch_us(sp.end_time) / 1e6 - epoch_us(sp.start_time) / 1e6) / 86400)::DECIMAL(38, 9), 1)::DOUBLE
       END AS duration_days,
       coalesce(st.n_steps, 0)::BIGINT AS n_steps, st.median_s, st.min_s, st.max_s,
       CASE WHEN st.median_s IS NULL THEN 'unknown'
            WHEN st.median_s <= 7 THEN '~5s' WHEN st.median_s <= 22 THEN '~20s'
            WHEN st.median_s <= 65 THEN '~1min' WHEN st.median_s <= 310 THEN '~5min'
            WHEN st.median_s <= 3700 THEN '~1hr'
            ELSE '~' || CAST(round_even(st.median_s / 60, 0) AS BIGINT) || 'min' END AS interval_label,
       CASE WHEN coalesce(st.n_steps, 0) >= 3 THEN nr.n_near >= 0.9 * st.n_steps END AS regular,
       coalesce(st.max_s > 5 * st.median_s AND st.median_s > 0, false) AS has_gap
FROM span sp LEFT JOIN stats st USING (building_id, signal) LEFT JOIN near nr USING (building_id, signal)
"""

GAP_SCAN = "WITH " + _PARSED_LINES + _STEPS + """,
gaps AS (
    SELECT building_id, signal, prev_ts AS gap_start, ts AS gap_end,
           epoch_us(ts) / 1e6 - epoch_us(prev_ts) / 1e6 AS gap_s
    FROM steps WHERE prev_ts IS NOT NULL AND epoch_us(ts) / 1e6 - epoch_us(prev_ts) / 1e6 > 3600
)
SELECT building_id, signal, gap_start, gap_end, gap_s,
       CAST(row_number() OVER (PARTITION BY building_id, signal ORDER BY gap_s DESC, gap_start) AS INTEGER)
           AS rank_in_series
FROM gaps
"""

REJECT_SUMMARY = "WITH " + _PARSED_LINES + """,
status AS (
    SELECT building_id, file_name,
           CASE WHEN tsz IS NULL THEN 'bad_time' WHEN value IS NULL THEN 'bad_value' ELSE 'ok' END AS reason,
           CASE WHEN tsz IS NULL THEN time_text ELSE value_text END AS raw_text
    FROM typed
),
per_file AS (SELECT building_id, file_name, count(*) AS n_file FROM status GROUP BY ALL),
texts AS (
    SELECT building_id, file_name, reason, coalesce(raw_text, '<null>') AS text, count(*) AS n
    FROM status WHERE reason <> 'ok' GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY building_id, file_name, reason ORDER BY text) AS k FROM texts
)
SELECT r.building_id, r.file_name, r.reason, sum(r.n)::BIGINT AS n_lines, sum(r.n) / any_value(f.n_file) AS share,
       list_sort(list(r.text) FILTER (WHERE r.k <= 3)) AS examples
FROM ranked r JOIN per_file f USING (building_id, file_name)
GROUP BY ALL
"""

# Monthly COP after each building's first 7 COP days against their mean.
EFFICIENCY_DRIFT = "WITH cop_days AS (" + DAILY_COP_REPORT + """),
days AS (
    SELECT building_id, day, cop, row_number() OVER (PARTITION BY building_id ORDER BY day) <= 7 AS in_base
    FROM cop_days WHERE cop IS NOT NULL
),
base AS (
    SELECT building_id, avg(cop) AS baseline_cop, count(*) AS baseline_days, max(day) AS base_end
    FROM days WHERE in_base GROUP BY ALL
),
monthly AS (
    SELECT d.building_id, CAST(date_trunc('month', d.day) AS DATE) AS month, avg(d.cop) AS month_cop,
           count(*) AS n_days
    FROM days d JOIN base b USING (building_id) WHERE d.day > b.base_end GROUP BY ALL
)
SELECT m.building_id, m.month, m.month_cop, m.n_days::BIGINT AS n_days, b.baseline_cop,
       b.baseline_days::BIGINT AS baseline_days,
       CASE WHEN b.baseline_cop > 0 THEN m.month_cop / b.baseline_cop - 1 END AS change,
       coalesce(CASE WHEN b.baseline_cop > 0 THEN m.month_cop / b.baseline_cop - 1 END < -0.10, false) AS drifted
FROM monthly m JOIN base b USING (building_id)
"""

SERIES_HEAD = "WITH " + _PARSED_LINES + """,
ranked AS (
    SELECT building_id, signal, ts, value,
           row_number() OVER (PARTITION BY building_id, signal ORDER BY ts, value) AS rn
    FROM readings
)
SELECT building_id, signal, CAST(rn AS INTEGER) AS rn, ts, value FROM ranked WHERE rn <= 5000
"""

SERIES_TAIL = "WITH " + _PARSED_LINES + """,
ranked AS (
    SELECT building_id, signal, ts, value,
           row_number() OVER (PARTITION BY building_id, signal ORDER BY ts DESC, value DESC) AS rn
    FROM readings
)
SELECT building_id, signal, CAST(rn AS INTEGER) AS rn, ts, value FROM ranked WHERE rn <= 8000
"""

# Restart-aware hourly consumption of the series resampled by the delta rule.
COUNTER_RESET_DELTA = "WITH " + _PARSED_LINES + "," + _NAME_RULES + """,
pts AS (
    SELECT building_id, signal, ts, max(value) AS value
    FROM readings JOIN name_rules n USING (signal)
    WHERE NOT n.dropped AND n.rule = 'delta'
    GROUP BY ALL
),
steps AS (
    SELECT building_id, signal, ts, value,
           value - lag(value) OVER (PARTITION BY building_id, signal ORDER BY ts) AS d
    FROM pts
)
SELECT building_id, signal, date_trunc('hour', ts) AS hour_utc,
       sum(CASE WHEN d < 0 THEN value ELSE d END) AS value,
       count(*) FILTER (WHERE d < 0)::BIGINT AS restarts
FROM steps WHERE d IS NOT NULL GROUP BY ALL
"""

# Runs of an unchanged value lasting a day or more, counters and flags left out.
STUCK_SENSORS = "WITH " + _PARSED_LINES + "," + _NAME_RULES + """,
pts AS (
    SELECT building_id, signal, ts, min(value) AS value
    FROM readings JOIN name_rules n USING (signal)
    WHERE NOT n.dropped AND n.rule <> 'delta' AND NOT contains(lower(n.category), 'flag')
    GROUP BY ALL
),
flagged AS (
    SELECT *, CASE WHEN lag(value) OVER w IS NULL OR lag(value) OVER w <> value THEN 1 ELSE 0 END AS chg
    FROM pts WINDOW w AS (PARTITION BY building_id, signal ORDER BY ts)
),
numbered AS (
    SELECT *, sum(chg) OVER (PARTITION BY building_id, signal ORDER BY ts
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
    FROM flagged
),
runs AS (
    SELECT building_id, signal, run_id, min(ts) AS run_start, max(ts) AS run_end,
           count(*) AS n_readings, any_value(value) AS value
    FROM numbered GROUP BY ALL
),
constant AS (
    SELECT building_id, signal, min(value) = max(value) AS constant_series FROM pts GROUP BY ALL
)
SELECT r.building_id, r.signal, r.run_start, r.run_end, r.n_readings::BIGINT AS n_readings, r.value,
       c.constant_series
FROM runs r JOIN constant c USING (building_id, signal)
WHERE epoch_us(r.run_end) / 1e6 - epoch_us(r.run_start) / 1e6 >= 86400
"""

LATE_ARRIVAL_REPORT = "WITH " + _PARSED_LINES + """,
flagged AS (
    SELECT building_id, signal, ts,
           epoch_us(landed_at) / 1e6 - epoch_us(ts) / 1e6 AS delay_s,
           landed_at <> min(landed_at) OVER (PARTITION BY building_id, signal, ts, value) AS is_resent
    FROM readings
)
SELECT building_id, signal, CAST(ts AS DATE) AS day,
       count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE delay_s <= 86400)::BIGINT AS on_time,
       count(*) FILTER (WHERE delay_s > 86400 AND delay_s <= 3 * 86400)::BIGINT AS late,
       count(*) FILTER (WHERE delay_s > 3 * 86400)::BIGINT AS very_late,
       count(*) FILTER (WHERE delay_s < 0)::BIGINT AS negative,
       count(*) FILTER (WHERE is_resent)::BIGINT AS resent,
       max(delay_s) / 3600.0 AS max_delay_h
FROM flagged GROUP BY ALL
"""

BUILDING_LATEST = """
WITH last AS (
    SELECT dp_hash, max(ts) AS last_seen, arg_max(value, ts) AS last_value, arg_max(quality, ts) AS quality
    FROM observations GROUP BY ALL
)
SELECT d.building_id, d.pin, d.dp_id, d.unit, timezone('UTC', l.last_seen) AS last_seen, l.last_value, l.quality
FROM datapoints d LEFT JOIN last l ON l.dp_hash = d.hash
"""

_PIN_ROWS = """
pin_rows AS (
    SELECT d.building_id, d.pin, timezone('UTC', o.ts) AS ts, o.value
    FROM observations o JOIN datapoints d ON d.hash = o.dp_hash
    WHERE d.tenant_id = 'tn-0007' AND d.pin IN ({pins})
)
"""

SIGNAL_BROWSER = "WITH " + _PIN_ROWS.format(pins="'real_P_Verbrauch_Haus'") + """
SELECT building_id, ts, value FROM pin_rows
"""

# Six-hour means aligned to the epoch.
BUCKETED_SERIES = "WITH " + _PIN_ROWS.format(pins="'real_P_Verbrauch_Haus'") + """
SELECT building_id, to_timestamp(floor(epoch(ts) / 21600) * 21600)::TIMESTAMPTZ AT TIME ZONE 'UTC' AS bucket_start,
       avg(value) AS value
FROM pin_rows GROUP BY ALL
"""

STORE_ENERGY_BALANCE = "WITH " + _PIN_ROWS.format(
    pins="'real_P_PV_Summe', 'greal_P_BHKW_el', 'real_P_Verbrauch_Haus'"
) + """
SELECT building_id, pin, CAST(date_trunc('month', ts) AS DATE) AS month,
       greatest(max(value) - min(value), 0) AS value
FROM pin_rows GROUP BY ALL
"""

# Analytics over the hourly table: the hourly statement is their input.
_HOURLY = "WITH hourly AS (" + HOURLY_RESAMPLE + "),\nspine AS (SELECT DISTINCT building_id, hour_utc FROM hourly)"

BATTERY_CYCLING = _HOURLY + """,
daily AS (
    SELECT building_id, CAST(hour_utc AS DATE) AS day, max(value) - min(value) AS swing
    FROM hourly WHERE signal = 'green_bat_soc' AND value IS NOT NULL GROUP BY ALL
)
SELECT building_id, day, swing,
       avg(swing) OVER (PARTITION BY building_id, date_trunc('month', day)) AS month_mean_swing,
       median(swing) OVER (PARTITION BY building_id) AS median_swing
FROM daily
"""

HOURLY_COMPLETENESS = _HOURLY + """,
spine_size AS (SELECT building_id, count(*) AS n_spine FROM spine GROUP BY ALL),
per AS (
    SELECT building_id, signal, count(*) AS n_hours, min(hour_utc) AS first_hour
    FROM hourly WHERE value IS NOT NULL GROUP BY ALL
)
SELECT building_id, signal, n_hours::BIGINT AS n_hours,
       round((100 * (1 - n_hours / n_spine))::DECIMAL(38, 9), 2)::DOUBLE AS missing_pct, first_hour,
       CAST(row_number() OVER (PARTITION BY building_id ORDER BY n_hours DESC, signal) AS INTEGER) AS rank
FROM per JOIN spine_size USING (building_id)
"""

SPINE_STEPS = _HOURLY + """,
steps AS (
    SELECT building_id,
           (epoch(hour_utc) - epoch(lag(hour_utc) OVER (PARTITION BY building_id ORDER BY hour_utc))) / 3600 AS step
    FROM spine
),
counts AS (
    SELECT building_id, CAST(step AS BIGINT) AS step_hours, count(*) AS n FROM steps WHERE step IS NOT NULL GROUP BY ALL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY building_id ORDER BY n DESC, step_hours) AS k FROM counts)
SELECT building_id, step_hours, n::BIGINT AS n, CAST(k AS INTEGER) AS rank FROM ranked WHERE k <= 5
"""

PV_YIELD = _HOURLY + """,
months AS (
    SELECT building_id, last_day(CAST(hour_utc AS DATE)) AS month, count(*) AS n_spine FROM spine GROUP BY ALL
),
pv AS (
    SELECT building_id, last_day(CAST(hour_utc AS DATE)) AS month, sum(value) AS kwh,
           count(*) FILTER (WHERE value = 0) AS n_zero
    FROM hourly WHERE signal = 'real_P_PV_Summe' GROUP BY ALL
)
SELECT m.building_id, m.month, coalesce(pv.kwh, 0.0) AS kwh, 100.0 * coalesce(pv.n_zero, 0) / m.n_spine AS zero_pct
FROM months m LEFT JOIN pv USING (building_id, month)
"""

SELF_SUFFICIENCY = _HOURLY + """,
per_hour AS (
    SELECT s.building_id, s.hour_utc,
           coalesce(sum(h.value) FILTER (WHERE h.signal IN ('real_P_PV_Summe', 'greal_P_BHKW_el')), 0) AS gen,
           max(h.value) FILTER (WHERE h.signal = 'real_P_Verbrauch_Haus') AS dem
    FROM spine s LEFT JOIN hourly h USING (building_id, hour_utc) GROUP BY ALL
),
ratios AS (
    SELECT building_id, hour_utc,
           CASE WHEN dem IS NULL OR dem = 0 THEN NULL
                WHEN gen / dem < 0 THEN 0.0 WHEN gen / dem > 1 THEN 1.0 ELSE gen / dem END AS ratio
    FROM per_hour
)
SELECT building_id, last_day(CAST(hour_utc AS DATE)) AS month, 100 * avg(ratio) AS pct,
       count(ratio)::BIGINT AS n_hours
FROM ratios GROUP BY ALL HAVING count(ratio) > 0
"""

# Daily sums of every hourly series, dense over its building's spine days.
CALENDAR_ROLLUP = _HOURLY + """,
bounds AS (
    SELECT building_id, CAST(min(hour_utc) AS DATE) AS d0, CAST(max(hour_utc) AS DATE) AS d1 FROM spine GROUP BY ALL
),
days AS (SELECT building_id, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS bin FROM bounds),
series AS (SELECT DISTINCT building_id, signal FROM hourly),
vals AS (
    SELECT building_id, signal, CAST(hour_utc AS DATE) AS bin, sum(value) AS v, count(value) AS n FROM hourly GROUP BY ALL
)
SELECT s.building_id, s.signal, d.bin, coalesce(v.v, 0.0) AS value, coalesce(v.n, 0)::BIGINT AS n_hours
FROM series s JOIN days d USING (building_id) LEFT JOIN vals v USING (building_id, signal, bin)
"""

# Monthly kWh of the energy meters, dense over the building's spine months.
MONTHLY_ENERGY = "WITH " + _PARSED_LINES + "," + _NAME_RULES + ", hourly AS (" + HOURLY_RESAMPLE + """),
spine AS (SELECT DISTINCT building_id, hour_utc FROM hourly),
meters AS (
    SELECT h.building_id, h.signal, h.hour_utc, h.value
    FROM hourly h JOIN name_rules n USING (signal) WHERE h.rule = 'delta' AND n.unit = 'kWh'
),
extremes AS (SELECT building_id, signal, min(value) AS hourly_min, max(value) AS hourly_max FROM meters GROUP BY ALL),
bounds AS (
    SELECT building_id, date_trunc('month', min(hour_utc)) AS m0, date_trunc('month', max(hour_utc)) AS m1
    FROM spine GROUP BY ALL
),
months AS (
    SELECT building_id, last_day(CAST(unnest(generate_series(m0, m1, INTERVAL 1 MONTH)) AS DATE)) AS month FROM bounds
),
sums AS (
    SELECT building_id, signal, last_day(CAST(hour_utc AS DATE)) AS month, sum(value) AS kwh FROM meters GROUP BY ALL
)
SELECT e.building_id, e.signal, m.month, coalesce(s.kwh, 0.0) AS kwh, e.hourly_min, e.hourly_max
FROM extremes e JOIN months m USING (building_id) LEFT JOIN sums s USING (building_id, signal, month)
"""

# Fifty equal-width bins of the hourly battery state of charge; a value's bin
# is the last one whose lower edge it reaches (brute force over all bins).
VALUE_HISTOGRAM = _HOURLY + """,
vals AS (
    SELECT building_id, value, row_number() OVER () AS id
    FROM hourly WHERE signal = 'green_bat_soc' AND value IS NOT NULL
),
rng AS (
    SELECT building_id,
           CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
           CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
    FROM vals GROUP BY ALL
),
bins AS (
    SELECT building_id, lo, (hi - lo) / 50 AS w, unnest(range(1, 51)) AS bin FROM rng
),
member AS (
    SELECT v.building_id, v.value, max(b.bin) AS bin
    FROM vals v JOIN bins b ON b.building_id = v.building_id AND v.value >= b.lo + (b.bin - 1) * b.w
    GROUP BY v.building_id, v.value, v.id
),
counts AS (SELECT building_id, bin, count(*) AS c FROM member GROUP BY ALL)
SELECT b.building_id, CAST(b.bin AS INTEGER) AS bin, b.lo + (b.bin - 1) * b.w AS bin_lo, b.lo + b.bin * b.w AS bin_hi,
       coalesce(c.c, 0)::BIGINT AS count
FROM bins b LEFT JOIN counts c USING (building_id, bin)
"""

# Box-plot figures of each series' first 5,000 readings.
BOX_STATISTICS = "WITH " + _PARSED_LINES + """,
ranked AS (
    SELECT building_id, signal, value,
           row_number() OVER (PARTITION BY building_id, signal ORDER BY ts, value) AS rn
    FROM readings
),
head AS (SELECT building_id, signal, value FROM ranked WHERE rn <= 5000),
q AS (
    SELECT building_id, signal, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
           quantile_cont(value, 0.75) AS q3
    FROM head GROUP BY ALL
),
w AS (
    SELECT h.building_id, h.signal,
           min(h.value) FILTER (WHERE h.value >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_lo,
           max(h.value) FILTER (WHERE h.value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_hi
    FROM head h JOIN q USING (building_id, signal) GROUP BY ALL
),
o AS (
    SELECT h.building_id, h.signal,
           count(*) FILTER (WHERE h.value < w.whisker_lo OR h.value > w.whisker_hi) AS n_outliers
    FROM head h JOIN w USING (building_id, signal) GROUP BY ALL
)
SELECT q.building_id, q.signal, q.n::BIGINT AS n, q.q1, q.median, q.q3, w.whisker_lo, w.whisker_hi,
       o.n_outliers::BIGINT AS n_outliers
FROM q JOIN w USING (building_id, signal) JOIN o USING (building_id, signal)
"""

# Weekly defrost hours per unit, weeks labelled by their Sunday, dense over the spine.
WEEKLY_DEFROST = _HOURLY + """,
defrost AS (SELECT * FROM hourly WHERE rule = 'sum' AND contains(lower(signal), 'abtau')),
bounds AS (
    SELECT building_id, CAST(min(hour_utc) AS DATE) AS d0, CAST(max(hour_utc) AS DATE) AS d1 FROM spine GROUP BY ALL
),
weeks AS (
    SELECT building_id,
           CAST(unnest(generate_series(CAST(date_trunc('week', d0) AS DATE) + 6, CAST(date_trunc('week', d1) AS DATE) + 6,
                                       INTERVAL 7 DAY)) AS DATE) AS week
    FROM bounds
),
units AS (SELECT DISTINCT building_id, signal FROM defrost),
sums AS (
    SELECT building_id, signal, CAST(date_trunc('week', hour_utc) AS DATE) + 6 AS week, sum(value) AS s
    FROM defrost GROUP BY ALL
)
SELECT u.building_id, u.signal, w.week, coalesce(s.s, 0.0) / 3600.0 AS hours
FROM units u JOIN weeks w USING (building_id) LEFT JOIN sums s USING (building_id, signal, week)
"""

FILTERED_COP = "WITH cop_days AS (" + DAILY_COP_REPORT + """),
kept AS (
    SELECT building_id, day, heat_kwh, elec_kwh,
           CASE WHEN heat_kwh / elec_kwh < 0.5 THEN 0.5 WHEN heat_kwh / elec_kwh > 8 THEN 8.0
                ELSE heat_kwh / elec_kwh END AS cop
    FROM cop_days WHERE heat_kwh > 0.1 AND elec_kwh > 0.1
)
SELECT building_id, day, heat_kwh, elec_kwh, cop,
       CASE WHEN count(cop) OVER w >= 3 THEN avg(cop) OVER w END AS cop_7
FROM kept
WINDOW w AS (PARTITION BY building_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

COP_SUMMARY = "WITH cop_days AS (" + DAILY_COP_REPORT + """),
days AS (SELECT building_id, strftime(day, '%Y-%m') AS month, cop FROM cop_days WHERE cop IS NOT NULL),
monthly AS (SELECT building_id, month, avg(cop) AS month_cop, count(*) AS month_days FROM days GROUP BY ALL),
overall AS (
    SELECT building_id, avg(cop) AS all_mean, median(cop) AS all_median, count(*) AS all_days FROM days GROUP BY ALL
),
ranks AS (
    SELECT building_id, arg_min(month, (-month_cop, month)) AS best_month, arg_min(month, (month_cop, month)) AS worst_month
    FROM monthly GROUP BY ALL
)
SELECT m.building_id, m.month, m.month_cop, m.month_days::BIGINT AS month_days, o.all_mean, o.all_median,
       o.all_days::BIGINT AS all_days, r.best_month, r.worst_month
FROM monthly m JOIN overall o USING (building_id) JOIN ranks r USING (building_id)
"""

# Local calendar parts of every hourly row in its building's zone.
LOCAL_CALENDAR = _HOURLY + """,
zoned AS (
    SELECT h.building_id, h.signal, h.hour_utc, h.value,
           timezone(coalesce(b.timezone, 'Europe/Berlin'), h.hour_utc AT TIME ZONE 'UTC') AS local_time
    FROM hourly h LEFT JOIN buildings b USING (building_id)
)
SELECT building_id, signal, hour_utc, value, local_time,
       CAST(hour(local_time) AS INTEGER) AS local_hour, CAST(isodow(local_time) - 1 AS INTEGER) AS weekday,
       CAST(month(local_time) AS INTEGER) AS month,
       CASE WHEN month(local_time) IN (12, 1, 2) THEN 'winter' WHEN month(local_time) IN (3, 4, 5) THEN 'spring'
            WHEN month(local_time) IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season
FROM zoned
"""

SEASONAL_LOAD_PROFILE = "WITH local AS (" + LOCAL_CALENDAR + """)
SELECT building_id, season, local_hour, avg(value) AS mean, count(value)::BIGINT AS n_hours
FROM local WHERE signal = 'real_P_Verbrauch_Haus' AND value IS NOT NULL GROUP BY ALL
"""

# Daily CHP output per gas volume, clipped to [0, 1], dense over the spine days.
CHP_EFFICIENCY = _HOURLY + """,
bounds AS (
    SELECT building_id, CAST(min(hour_utc) AS DATE) AS d0, CAST(max(hour_utc) AS DATE) AS d1 FROM spine GROUP BY ALL
),
days AS (SELECT building_id, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS day FROM bounds),
sums AS (
    SELECT building_id, CAST(hour_utc AS DATE) AS day,
           sum(value) FILTER (WHERE signal = 'greal_P_BHKW_el') AS p,
           sum(value) FILTER (WHERE signal = 'dint_Gas_BHKW') AS g
    FROM hourly GROUP BY ALL
),
daily AS (
    SELECT d.building_id, d.day, coalesce(s.p, 0.0) AS power_sum, coalesce(s.g, 0.0) AS gas_sum
    FROM days d LEFT JOIN sums s USING (building_id, day)
),
eff AS (
    SELECT *, CASE WHEN gas_sum = 0 THEN NULL WHEN power_sum / gas_sum < 0 THEN 0.0
                   WHEN power_sum / gas_sum > 1 THEN 1.0 ELSE power_sum / gas_sum END AS efficiency
    FROM daily
)
SELECT building_id, day, power_sum, gas_sum, efficiency,
       avg(efficiency) OVER (PARTITION BY building_id, date_trunc('month', day)) AS month_mean,
       avg(power_sum) OVER (PARTITION BY building_id, date_trunc('week', day)) AS week_mean_output
FROM eff
"""

HOUR_MONTH_PROFILE = "WITH local AS (" + LOCAL_CALENDAR + """)
SELECT building_id, local_hour, month, avg(value) AS mean, count(value)::BIGINT AS n_hours
FROM local WHERE signal = 'real_P_Verbrauch_Haus' AND value IS NOT NULL GROUP BY ALL
"""

# Share of hours the night-setback flag is on, by local weekday and hour.
ACTIVATION_HEATMAP = "WITH local AS (" + LOCAL_CALENDAR + """)
SELECT building_id, weekday, local_hour, avg(CASE WHEN value > 0 THEN 1.0 ELSE 0.0 END) AS rate,
       count(*)::BIGINT AS n_hours
FROM local WHERE signal = 'V_real_Nachtabsenkung_HK1' AND value IS NOT NULL GROUP BY ALL
"""

ACTIVE_WINDOW = _HOURLY + """
SELECT building_id, signal, hour_utc, value FROM hourly
WHERE hour_utc >= TIMESTAMP '2024-01-01 00:00:00' AND hour_utc < TIMESTAMP '2024-02-01 00:00:00' AND value IS NOT NULL
"""

# Unpivoting the wide matrix gives back the hourly rows with a value.
UNPIVOT_HOURLY = _HOURLY + """
SELECT building_id, signal, hour_utc, value FROM hourly WHERE value IS NOT NULL
"""

COP_VS_TEMPERATURE = "WITH cop_days AS (" + DAILY_COP_REPORT + "), hourly AS (" + HOURLY_RESAMPLE + """),
temps AS (
    SELECT building_id, CAST(hour_utc AS DATE) AS day, avg(value) AS temp_mean
    FROM hourly WHERE signal = 'real_T_Aussen' AND value IS NOT NULL GROUP BY ALL
)
SELECT c.building_id, c.day, c.cop, t.temp_mean,
       CASE WHEN month(c.day) IN (12, 1, 2) THEN 'winter' WHEN month(c.day) IN (3, 4, 5) THEN 'spring'
            WHEN month(c.day) IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season
FROM cop_days c JOIN temps t USING (building_id, day)
WHERE c.cop IS NOT NULL
"""

SHORT_LIVED_SIGNALS = "WITH cadence AS (" + CADENCE_PROFILE + """)
SELECT building_id, signal, duration_days, start_time, end_time,
       CAST(row_number() OVER (ORDER BY duration_days, building_id, signal) AS INTEGER) AS rank
FROM cadence WHERE duration_days IS NOT NULL AND duration_days < 7
"""

# The actual outdoor temperature of a day beside the forecast stored one day later.
FORECAST_VS_ACTUAL = _HOURLY + """,
daily AS (
    SELECT building_id, signal, CAST(hour_utc AS DATE) AS day, avg(value) AS mean
    FROM hourly WHERE signal IN ('real_T_Aussen', 'wetter_T_prognose_morgen') AND value IS NOT NULL GROUP BY ALL
)
SELECT a.building_id, a.day, a.mean AS actual, f.mean AS forecast, f.mean - a.mean AS error
FROM daily a JOIN daily f ON f.building_id = a.building_id AND f.day = a.day + 1
WHERE a.signal = 'real_T_Aussen' AND f.signal = 'wetter_T_prognose_morgen'
"""

# The heat-pump meter pair side by side on every spine hour.
ALIGN_WIDE = _HOURLY + """
SELECT s.building_id, s.hour_utc,
       max(h.value) FILTER (WHERE h.signal = 'greal_E_Waerme_WP1') AS greal_E_Waerme_WP1,
       max(h.value) FILTER (WHERE h.signal = 'greal_E_Strom_WP1') AS greal_E_Strom_WP1
FROM spine s LEFT JOIN hourly h USING (building_id, hour_utc)
GROUP BY ALL
"""

DEFROST_IMBALANCE = _HOURLY + """,
daily AS (
    SELECT building_id, signal, CAST(hour_utc AS DATE) AS day, sum(value) / 3600.0 AS defrost_h,
           count(*) FILTER (WHERE value > 0) AS n_active_hours
    FROM hourly WHERE rule = 'sum' AND contains(lower(signal), 'abtau') AND value IS NOT NULL GROUP BY ALL
),
peers AS (SELECT *, avg(defrost_h) OVER (PARTITION BY building_id, day) AS peer_mean FROM daily)
SELECT building_id, signal, day, defrost_h, n_active_hours::BIGINT AS n_active_hours, peer_mean,
       CASE WHEN peer_mean = 0 THEN NULL ELSE defrost_h / peer_mean END AS ratio
FROM peers
"""

QUERIES = {
    "ingest_readings": INGEST_READINGS,
    "duplicate_timestamps": DUPLICATE_TIMESTAMPS,
    "daily_cop_report": DAILY_COP_REPORT,
    "inventory_summary": INVENTORY_SUMMARY,
    "largest_files": LARGEST_FILES,
    "list_signals": LIST_SIGNALS,
    "latest_observations": LATEST_OBSERVATIONS,
    "store_daily_cop": STORE_DAILY_COP,
    "hourly_resample": HOURLY_RESAMPLE,
    "resample_log": RESAMPLE_LOG,
    "cadence_profile": CADENCE_PROFILE,
    "gap_scan": GAP_SCAN,
    "reject_summary": REJECT_SUMMARY,
    "efficiency_drift": EFFICIENCY_DRIFT,
    "series_head": SERIES_HEAD,
    "series_tail": SERIES_TAIL,
    "counter_reset_delta": COUNTER_RESET_DELTA,
    "stuck_sensors": STUCK_SENSORS,
    "late_arrival_report": LATE_ARRIVAL_REPORT,
    "building_latest": BUILDING_LATEST,
    "signal_browser": SIGNAL_BROWSER,
    "bucketed_series": BUCKETED_SERIES,
    "store_energy_balance": STORE_ENERGY_BALANCE,
    "battery_cycling": BATTERY_CYCLING,
    "hourly_completeness": HOURLY_COMPLETENESS,
    "spine_steps": SPINE_STEPS,
    "pv_yield": PV_YIELD,
    "self_sufficiency": SELF_SUFFICIENCY,
    "calendar_rollup": CALENDAR_ROLLUP,
    "monthly_energy": MONTHLY_ENERGY,
    "value_histogram": VALUE_HISTOGRAM,
    "box_statistics": BOX_STATISTICS,
    "weekly_defrost": WEEKLY_DEFROST,
    "filtered_cop": FILTERED_COP,
    "cop_summary": COP_SUMMARY,
    "local_calendar": LOCAL_CALENDAR,
    "seasonal_load_profile": SEASONAL_LOAD_PROFILE,
    "chp_efficiency": CHP_EFFICIENCY,
    "hour_month_profile": HOUR_MONTH_PROFILE,
    "activation_heatmap": ACTIVATION_HEATMAP,
    "active_window": ACTIVE_WINDOW,
    "unpivot_hourly": UNPIVOT_HOURLY,
    "cop_vs_temperature": COP_VS_TEMPERATURE,
    "short_lived_signals": SHORT_LIVED_SIGNALS,
    "forecast_vs_actual": FORECAST_VS_ACTUAL,
    "align_wide": ALIGN_WIDE,
    "defrost_imbalance": DEFROST_IMBALANCE,
}
