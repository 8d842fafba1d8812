"""DuckDB SQL stating the expected result of each query that SQL can express.

The tables are views under their own names (topic_messages, subscriptions,
topics, text_lines).  The SQL is deliberately naive: panes follow a
recursive chain of "first arrival at or after start + D", payloads are
decoded by tokenising their hex digits into UTF-8 characters and maximal
invalid subparts, and the heartbeat test looks for line terminators at byte
boundaries.  Queries with approximate or random results have no entry.
"""

from __future__ import annotations

# One UTF-8 character, as uppercase hex digits.
_VALID = (
    "[0-7][0-9A-F]"
    "|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]"
    "|E0[AB][0-9A-F][89AB][0-9A-F]"
    "|E[1-9A-CEF][89AB][0-9A-F][89AB][0-9A-F]"
    "|ED[89][0-9A-F][89AB][0-9A-F]"
    "|F0[9AB][0-9A-F](?:[89AB][0-9A-F]){2}"
    "|F[1-3](?:[89AB][0-9A-F]){3}"
    "|F48[0-9A-F](?:[89AB][0-9A-F]){2}"
)
# Truncated characters (maximal invalid subparts longer than one byte),
# longest first.
_PREFIX = (
    "F0[9AB][0-9A-F][89AB][0-9A-F]|F[1-3](?:[89AB][0-9A-F]){2}|F48[0-9A-F][89AB][0-9A-F]"
    "|E0[AB][0-9A-F]|E[1-9A-CEF][89AB][0-9A-F]|ED[89][0-9A-F]"
    "|F0[9AB][0-9A-F]|F[1-3][89AB][0-9A-F]|F48[0-9A-F]"
)
_TOKEN = f"(?:{_VALID})|(?:{_PREFIX})|.."


def decoded(payload: str = "payload") -> str:
    """SQL text of a payload decoded as UTF-8 with U+FFFD per invalid subpart."""
    return (
        f"decode(unhex(array_to_string(list_transform("
        f"regexp_extract_all(hex(coalesce({payload}, ''::BLOB)), '{_TOKEN}'), "
        f"lambda x: CASE WHEN regexp_full_match(x, '{_VALID}') THEN x ELSE 'EFBFBD' END), '')))"
    )


def heartbeat(payload: str = "payload") -> str:
    """SQL test that a payload's decoded text is 'dummy' followed by no line
    terminator (\\n, \\r, U+0085, U+2028, U+2029)."""
    return (
        f"coalesce(starts_with(hex({payload}), '64756D6D79') AND NOT "
        f"regexp_matches(hex({payload}), '^(?:..)*?(?:0A|0D|C285|E280A8|E280A9)'), false)"
    )


def valid_utf8(payload: str = "payload") -> str:
    return f"regexp_full_match(hex({payload}), '(?:{_VALID})*')"


def ts(us: str) -> str:
    """The instant ``us`` micros after the epoch, whatever the session zone."""
    return f"(to_timestamp(0) + to_microseconds(CAST({us} AS BIGINT)))"


def day(col: str) -> str:
    return f"(CAST(to_timestamp(0) AT TIME ZONE 'UTC' AS DATE) + CAST(floor(epoch_us({col}) / 86400000000) AS INTEGER))"


def floor_us(col: str, width_us: int) -> str:
    return f"(epoch_us({col}) - ((epoch_us({col}) % {width_us}) + {width_us}) % {width_us})"


def _fleet_d() -> str:
    return (
        "coalesce((SELECT CASE WHEN s.pane_seconds > 0 THEN s.pane_seconds ELSE 5 END "
        "FROM subscriptions s WHERE s.sub_name = m0.subscription LIMIT 1), 5) * 1000000"
    )


def panes_cte(d_expr: str, extra: str = "") -> str:
    """CTEs ``m`` (rows with us and d), ``p`` (pane starts) and ``a`` (rows
    with pane_start_us)."""
    return f"""
m AS (SELECT m0.*, epoch_us(m0.arrival_ts) AS us, {d_expr} AS d{extra} FROM topic_messages m0),
t AS (SELECT DISTINCT subscription, d, us FROM m),
nx AS MATERIALIZED (
  SELECT a.subscription, a.us, b.us AS nxt FROM t a
  ASOF LEFT JOIN t b ON a.subscription = b.subscription AND a.us + a.d <= b.us),
p(subscription, s) AS (
  SELECT subscription, min(us) FROM t GROUP BY subscription
  UNION ALL
  SELECT nx.subscription, nx.nxt FROM p JOIN nx ON nx.subscription = p.subscription AND nx.us = p.s
  WHERE nx.nxt IS NOT NULL),
a AS (SELECT m.*, p.s AS pane_start_us FROM m ASOF JOIN p ON m.subscription = p.subscription AND m.us >= p.s)"""


_D5 = "5000000"

READ_MESSAGES_SQL = """
SELECT subscription, topic, message_id, publish_ts, arrival_ts, payload, attributes FROM topic_messages"""

PUBLISHED_MESSAGES_SQL = """
SELECT topic, coalesce(payload, ''::BLOB) AS payload, attributes FROM topic_messages"""

DECODED_TEXT_SQL = f"""
SELECT subscription, message_id, arrival_ts, {decoded()} AS text FROM topic_messages"""

NON_HEARTBEAT_TEXT_SQL = f"""
SELECT subscription, message_id, arrival_ts, {decoded()} AS text FROM topic_messages WHERE NOT {heartbeat()}"""

WRAPPED_RECORDS_SQL = f"""
SELECT subscription, message_id, encode({decoded()}) AS payload, NULL::MAP(VARCHAR, VARCHAR) AS attributes
FROM topic_messages WHERE NOT {heartbeat()}"""

FORWARDED_RECORDS_SQL = f"""
SELECT subscription, message_id, arrival_ts, encode({decoded()}) AS payload FROM topic_messages WHERE NOT {heartbeat()}"""

ROWS_WITH_PANES_SQL = f"""
WITH RECURSIVE {panes_cte(_D5)}
SELECT subscription, message_id, arrival_ts, {ts("pane_start_us")} AS pane_start FROM a"""

ROWS_PER_PANE_SQL = f"""
WITH RECURSIVE {panes_cte(_D5)}
SELECT subscription, {ts("pane_start_us")} AS pane_start, count(*) AS n FROM a GROUP BY ALL"""

IDLE_SIGNAL_SQL = f"""
WITH RECURSIVE {panes_cte(_D5)}
SELECT subscription, {ts("pane_start_us")} AS pane_start, '1'::BLOB AS payload
FROM a GROUP BY subscription, pane_start_us HAVING count(*) = 1"""

COUNT_EQUALS_ONE_SQL = f"""
WITH RECURSIVE {panes_cte(_D5)}
SELECT subscription, {ts("pane_start_us")} AS pane_start, count(*) AS n
FROM a GROUP BY subscription, pane_start_us HAVING count(*) = 1"""

COUNT_MESSAGES_SQL = f"""
WITH RECURSIVE {panes_cte(_D5)}
SELECT subscription, {ts("pane_start_us")} AS pane_start, encode(count(*)::VARCHAR) AS payload,
       NULL::MAP(VARCHAR, VARCHAR) AS attributes
FROM a GROUP BY subscription, pane_start_us"""

HEARTBEAT_MESSAGES_SQL = f"""
WITH RECURSIVE {panes_cte(_D5)}
SELECT DISTINCT subscription, {ts("pane_start_us")} AS pane_start, 'dummy'::BLOB AS payload,
       NULL::MAP(VARCHAR, VARCHAR) AS attributes FROM a"""

HEARTBEAT_PER_PANE_SQL = f"""
WITH RECURSIVE {panes_cte(_D5)}
SELECT DISTINCT subscription, {ts("pane_start_us")} AS pane_start, 'dummy'::BLOB AS payload FROM a"""

RELAY_OUTPUT_SQL = f"""
WITH RECURSIVE {panes_cte(_D5)},
c AS (SELECT subscription, pane_start_us, count(*) AS n FROM a GROUP BY ALL)
SELECT subscription, 'bq_topic' AS out_topic, NULL::TIMESTAMPTZ AS pane_start, message_id, arrival_ts,
       encode({decoded()}) AS payload
FROM topic_messages WHERE NOT {heartbeat()}
UNION ALL
SELECT subscription, 'export', {ts("pane_start_us")}, NULL, NULL, '1'::BLOB FROM c WHERE n = 1
UNION ALL
SELECT subscription, 'foo', {ts("pane_start_us")}, NULL, NULL, 'dummy'::BLOB FROM c"""

FLEET_RELAY_SQL = f"""
WITH RECURSIVE {panes_cte(_fleet_d())},
reg AS (SELECT * FROM subscriptions),
c AS (SELECT subscription, pane_start_us, count(*) AS n FROM a GROUP BY ALL)
SELECT m.subscription, 'record' AS kind, r.record_topic AS out_topic, NULL::TIMESTAMPTZ AS pane_start, m.message_id,
       encode({decoded("m.payload")}) AS payload
FROM topic_messages m JOIN reg r ON r.sub_name = m.subscription
WHERE NOT {heartbeat("m.payload")} AND r.record_topic IS NOT NULL AND r.record_topic <> '_deleted-topic_'
UNION ALL
SELECT c.subscription, 'signal', r.signal_topic, {ts("c.pane_start_us")}, NULL, '1'::BLOB
FROM c JOIN reg r ON r.sub_name = c.subscription
WHERE c.n = 1 AND r.signal_topic IS NOT NULL AND r.signal_topic <> '_deleted-topic_'
UNION ALL
SELECT c.subscription, 'heartbeat', r.topic_name, {ts("c.pane_start_us")}, NULL, 'dummy'::BLOB
FROM c JOIN reg r ON r.sub_name = c.subscription
WHERE r.heartbeat AND r.topic_name IS NOT NULL AND r.topic_name <> '_deleted-topic_'"""

DEDUPLICATED_RECORDS_SQL = f"""
WITH r AS (SELECT *, coalesce(payload, ''::BLOB) AS pl FROM topic_messages WHERE NOT {heartbeat()}),
f AS (SELECT subscription, message_id, arg_min(publish_ts, (arrival_ts, pl)) AS publish_ts,
             min(arrival_ts) AS first_arrival_ts, count(*) AS deliveries, arg_min(pl, (arrival_ts, pl)) AS pl
      FROM r GROUP BY ALL)
SELECT subscription, message_id, publish_ts, first_arrival_ts, deliveries, encode({decoded("pl")}) AS payload FROM f"""

PAYLOAD_STATUS_SQL = f"""
SELECT subscription, message_id, arrival_ts,
  CASE WHEN payload IS NULL THEN 'null_payload' WHEN NOT {valid_utf8()} THEN 'invalid_utf8' ELSE 'ok' END AS status,
  CASE WHEN payload IS NOT NULL AND {valid_utf8()} THEN decode(payload) END AS text
FROM topic_messages"""

TOP_TOPICS_SQL = f"""
WITH c AS (SELECT {day("arrival_ts")} AS day, topic, count(*) AS rows FROM topic_messages
           WHERE NOT {heartbeat()} GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY rows DESC, topic::BLOB) AS rank FROM c)
SELECT day, CAST(rank AS INTEGER) AS rank, topic, rows FROM r WHERE rank <= 10"""

HEARTBEAT_SHARE_SQL = f"""
SELECT subscription, {ts(floor_us("arrival_ts", 3600000000))} AS hour_start, count(*) AS rows,
       sum(CASE WHEN {heartbeat()} THEN 1 ELSE 0 END) AS heartbeats,
       sum(CASE WHEN {heartbeat()} THEN 1 ELSE 0 END) / count(*) AS share
FROM topic_messages GROUP BY 1, 2"""

SLIDING_RATE_SQL = f"""
WITH r AS (SELECT subscription, {floor_us("arrival_ts", 60000000)} AS m FROM topic_messages WHERE NOT {heartbeat()}),
w AS (SELECT subscription, m - k * 60000000 AS ws FROM r, range(5) AS k(k))
SELECT subscription, {ts("ws")} AS window_start, count(*) AS rows, count(*) / 300 AS rate_per_second FROM w GROUP BY ALL"""

TRAFFIC_PER_WINDOW_SQL = f"""
SELECT topic, {ts(floor_us("publish_ts", 60000000))} AS window_start,
       {ts(floor_us("publish_ts", 60000000) + " + 60000000")} AS window_end,
       count(*) AS rows, count(DISTINCT message_id) AS messages,
       sum(CASE WHEN {heartbeat()} THEN 1 ELSE 0 END) AS heartbeats,
       sum(coalesce(octet_length(payload), 0)) AS bytes
FROM topic_messages GROUP BY topic, {floor_us("publish_ts", 60000000)}"""

PAYLOAD_SIZE_SQL = """
SELECT topic, count(*) AS rows, count(*) FILTER (WHERE payload IS NULL) AS null_payloads,
       count(*) FILTER (WHERE octet_length(payload) = 0) AS empty_payloads,
       min(octet_length(payload)) AS min_bytes, max(octet_length(payload)) AS max_bytes,
       avg(octet_length(payload)) AS mean_bytes, sum(coalesce(octet_length(payload), 0)) AS total_bytes
FROM topic_messages GROUP BY topic"""

ATTRIBUTE_KEYS_SQL = """
WITH e AS (SELECT topic, unnest(map_keys(attributes)) AS attr_key, unnest(map_values(attributes)) AS v
           FROM topic_messages WHERE attributes IS NOT NULL)
SELECT topic, attr_key, count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS null_values,
       count(DISTINCT v) AS distinct_values FROM e GROUP BY ALL"""

TEAM_ROLLUP_SQL = f"""
SELECT t.owner_team, {day("m.arrival_ts")} AS day, count(DISTINCT m.topic) AS topics, count(*) AS rows,
       count(*) FILTER (WHERE NOT {heartbeat("m.payload")}) AS real_rows,
       sum(coalesce(octet_length(m.payload), 0)) AS bytes
FROM topic_messages m LEFT JOIN topics t ON t.topic_name = m.topic GROUP BY ALL"""

DAILY_REPORT_SQL = f"""
SELECT subscription, {day("arrival_ts")} AS day, count(*) AS rows, count(DISTINCT message_id) AS messages,
       count(*) FILTER (WHERE {heartbeat()}) AS heartbeats, count(*) - count(DISTINCT message_id) AS redeliveries,
       count(*) FILTER (WHERE payload IS NULL OR NOT {valid_utf8()}) AS bad_payloads,
       sum(coalesce(octet_length(payload), 0)) AS bytes
FROM topic_messages GROUP BY ALL"""

ANOMALY_SQL = f"""
WITH c AS (SELECT topic, {floor_us("publish_ts", 3600000000)} AS h, count(*) AS rows FROM topic_messages
           WHERE NOT {heartbeat()} GROUP BY ALL),
s AS (SELECT topic, min(h) AS h0, max(h) AS h1 FROM c GROUP BY topic),
g AS (SELECT s.topic, h FROM s, range(s.h0, s.h1 + 1, 3600000000) AS r(h)),
f AS (SELECT g.topic, g.h, coalesce(c.rows, 0) AS rows, ((g.h // 3600000000) % 24) AS hod
      FROM g LEFT JOIN c ON c.topic = g.topic AND c.h = g.h),
b AS (SELECT *, avg(rows) OVER (PARTITION BY topic, hod) AS baseline_mean,
             stddev_pop(rows) OVER (PARTITION BY topic, hod) AS baseline_std FROM f)
SELECT topic, {ts("h")} AS hour_start, rows, baseline_mean, baseline_std, (rows - baseline_mean) / baseline_std AS z
FROM b WHERE baseline_std > 0 AND abs((rows - baseline_mean) / baseline_std) >= 3"""

FIRST_DELIVERY_CTE = """
fd AS (SELECT subscription, message_id, arg_min(topic, (arrival_ts, publish_ts, topic)) AS topic,
              arg_min(publish_ts, (arrival_ts, publish_ts, topic)) AS publish_ts, min(arrival_ts) AS first_arrival_ts
       FROM topic_messages GROUP BY ALL),
fl AS (SELECT *, (epoch_us(first_arrival_ts) - epoch_us(publish_ts)) / 1e6 AS latency FROM fd)"""

REDELIVERY_SQL = """
SELECT subscription, message_id, count(*) AS deliveries, count(DISTINCT arrival_ts) AS distinct_arrivals,
       min(arrival_ts) AS first_arrival_ts, max(arrival_ts) AS last_arrival_ts,
       (epoch_us(max(arrival_ts)) - epoch_us(min(arrival_ts))) / 1e6 AS redelivery_seconds,
       max(delivery_attempt) AS max_attempt
FROM topic_messages GROUP BY ALL HAVING count(*) >= 2"""

LATENCY_STATS_SQL = f"""
WITH {FIRST_DELIVERY_CTE}
SELECT subscription, {ts(floor_us("publish_ts", 3600000000))} AS hour_start, count(*) AS messages,
       min(latency) AS min_latency, avg(latency) AS mean_latency, max(latency) AS max_latency
FROM fl GROUP BY subscription, {floor_us("publish_ts", 3600000000)}"""

LATE_ARRIVALS_SQL = f"""
WITH {FIRST_DELIVERY_CTE}
SELECT subscription, message_id, publish_ts, first_arrival_ts, latency AS lateness_seconds FROM fl WHERE latency > 60"""

BACKLOG_SQL = f"""
WITH {FIRST_DELIVERY_CTE},
s AS (SELECT subscription, epoch_us(publish_ts) AS p, CAST(ceil(epoch_us(publish_ts) / 60000000) AS BIGINT) * 60000000 AS lo,
             (CAST(ceil(epoch_us(first_arrival_ts) / 60000000) AS BIGINT) - 1) * 60000000 AS hi FROM fl),
e AS (SELECT subscription, p, t FROM s, range(lo, hi + 1, 60000000) AS r(t) WHERE lo <= hi)
SELECT subscription, {ts("t")} AS minute, count(*) AS backlog, (t - min(p)) / 1e6 AS oldest_age_seconds
FROM e GROUP BY subscription, t"""

ORDERING_SQL = """
WITH k AS (SELECT * FROM topic_messages WHERE ordering_key IS NOT NULL),
x AS (SELECT k.*, max(epoch_us(publish_ts)) OVER (PARTITION BY subscription, ordering_key ORDER BY epoch_us(arrival_ts)
                  RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mp FROM k)
SELECT subscription, ordering_key, message_id, arrival_ts, publish_ts, (to_timestamp(0) + to_microseconds(CAST(mp AS BIGINT))) AS max_prior_publish_ts
FROM x WHERE mp > epoch_us(publish_ts)"""

CONFIG_ISSUES_SQL = """
WITH t AS (SELECT DISTINCT topic_name FROM topics),
i AS (
  SELECT sub_name, 'default_pane' AS issue FROM subscriptions WHERE pane_seconds IS NULL
  UNION ALL SELECT sub_name, 'bad_pane' FROM subscriptions WHERE pane_seconds <= 0
  UNION ALL SELECT sub_name, 'deleted_topic' FROM subscriptions WHERE topic_name = '_deleted-topic_'
  UNION ALL SELECT sub_name, 'unknown_topic' FROM subscriptions
            WHERE topic_name <> '_deleted-topic_' AND topic_name NOT IN (SELECT topic_name FROM t)
  UNION ALL SELECT sub_name, 'no_record_topic' FROM subscriptions WHERE record_topic IS NULL
  UNION ALL SELECT sub_name, 'no_signal_topic' FROM subscriptions WHERE signal_topic IS NULL
  UNION ALL SELECT sub_name, 'unknown_record_topic' FROM subscriptions
            WHERE record_topic IS NOT NULL AND record_topic NOT IN (SELECT topic_name FROM t)
  UNION ALL SELECT sub_name, 'unknown_signal_topic' FROM subscriptions
            WHERE signal_topic IS NOT NULL AND signal_topic NOT IN (SELECT topic_name FROM t))
SELECT DISTINCT sub_name, issue FROM i"""

ORPHANS_SQL = """
SELECT subscription, topic,
       topic NOT IN (SELECT topic_name FROM topics) AS missing_topic,
       subscription NOT IN (SELECT sub_name FROM subscriptions) AS missing_subscription,
       count(*) AS rows, min(arrival_ts) AS first_arrival_ts, max(arrival_ts) AS last_arrival_ts
FROM topic_messages GROUP BY ALL
HAVING topic NOT IN (SELECT topic_name FROM topics) OR subscription NOT IN (SELECT sub_name FROM subscriptions)"""

SILENT_SQL = f"""
WITH c AS (SELECT subscription, count(*) AS rows, count(*) FILTER (WHERE {heartbeat()}) AS hb
           FROM topic_messages GROUP BY ALL)
SELECT s.sub_name, s.topic_name, coalesce(c.hb, 0) AS heartbeat_rows,
       CASE WHEN c.rows IS NULL THEN 'no_rows' ELSE 'heartbeats_only' END AS reason
FROM subscriptions s LEFT JOIN c ON c.subscription = s.sub_name WHERE coalesce(c.rows - c.hb, 0) = 0"""

_REAL_PAIRS = f"""
r AS (SELECT DISTINCT subscription, epoch_us(arrival_ts) AS us FROM topic_messages WHERE NOT {heartbeat()}),
g AS (SELECT subscription, lag(us) OVER (PARTITION BY subscription ORDER BY us) AS prev, us FROM r)"""

QUIET_GAPS_SQL = f"""
WITH {_REAL_PAIRS}
SELECT subscription, {ts("prev")} AS gap_start, {ts("us")} AS gap_end, (us - prev) / 1e6 AS gap_seconds
FROM g WHERE us - prev >= 600000000"""

SESSIONS_SQL = f"""
WITH {_REAL_PAIRS},
s AS (SELECT subscription, us, sum(CASE WHEN prev IS NULL OR us - prev >= 600000000 THEN 1 ELSE 0 END)
        OVER (PARTITION BY subscription ORDER BY us) AS sid FROM g),
rows AS (SELECT m.subscription, m.message_id, epoch_us(m.arrival_ts) AS us FROM topic_messages m WHERE NOT {heartbeat("m.payload")})
SELECT rows.subscription, {ts("min(rows.us)")} AS session_start, {ts("max(rows.us)")} AS session_end,
       count(*) AS rows, count(DISTINCT rows.message_id) AS messages
FROM rows JOIN s ON s.subscription = rows.subscription AND s.us = rows.us GROUP BY rows.subscription, s.sid"""

HEARTBEAT_HEALTH_SQL = f"""
WITH m AS (SELECT m0.*, {_fleet_d()} AS d, epoch_us(arrival_ts) AS us, {heartbeat("m0.payload")} AS hb FROM topic_messages m0),
b AS (SELECT DISTINCT subscription, d, us FROM m WHERE hb),
g AS (SELECT subscription, d, lag(us) OVER (PARTITION BY subscription ORDER BY us) AS prev, us FROM b)
SELECT g.subscription, {ts("g.prev")} AS gap_start, {ts("g.us")} AS gap_end, (g.us - g.prev) / 1e6 AS gap_seconds,
       (SELECT count(*) FROM m WHERE NOT m.hb AND m.subscription = g.subscription AND m.us > g.prev AND m.us < g.us) AS real_rows
FROM g WHERE g.us - g.prev > 2 * g.d"""

HOT_KEYS_SQL = """
WITH k AS (SELECT topic, ordering_key, count(*) AS c FROM topic_messages WHERE ordering_key IS NOT NULL GROUP BY ALL),
t AS (SELECT topic, sum(c) AS total FROM k GROUP BY topic)
SELECT k.topic, k.ordering_key, k.c::DOUBLE AS est_rows, k.c / t.total AS share
FROM k JOIN t USING (topic) WHERE k.c >= 0.01 * t.total"""

_FLEET_PANES = f"""WITH RECURSIVE {panes_cte(_fleet_d())},
pc AS (SELECT subscription, d, pane_start_us, count(*) AS n, count(*) FILTER (WHERE {heartbeat()}) AS n_hb,
              count(DISTINCT message_id) AS n_distinct FROM a GROUP BY ALL)"""

FLEET_PANE_COUNTS_SQL = f"""
{_FLEET_PANES}
SELECT subscription, d // 1000000 AS pane_seconds, {ts("pane_start_us")} AS pane_start,
       {ts("pane_start_us + d")} AS pane_end, n, n_hb AS n_heartbeats, n_distinct FROM pc"""

FLEET_IDLE_SIGNALS_SQL = f"""
{_FLEET_PANES}
SELECT pc.subscription, {ts("pane_start_us")} AS pane_start,
       (SELECT CASE WHEN s.signal_topic <> '_deleted-topic_'
                    THEN s.signal_topic END FROM subscriptions s WHERE s.sub_name = pc.subscription LIMIT 1) AS signal_topic,
       n_hb = 1 AS lone_heartbeat, '1'::BLOB AS payload
FROM pc WHERE n = 1"""

PANE_HISTOGRAM_SQL = f"""
{_FLEET_PANES}
SELECT subscription, n, count(*) AS panes FROM pc GROUP BY ALL"""

PANE_SUMMARY_SQL = f"""
{_FLEET_PANES}
SELECT subscription, {day(ts("pane_start_us"))} AS day, count(*) AS panes, count(*) FILTER (WHERE n = 1) AS idle_panes,
       sum(n) AS rows, sum(n) / count(*) AS mean_n, max(n) AS max_n FROM pc GROUP BY ALL"""

SIGNALS_BY_HOUR_SQL = f"""
{_FLEET_PANES}
SELECT subscription, CAST((pane_start_us // 3600000000) % 24 AS INTEGER) AS hour_of_day, count(*) AS panes,
       count(*) FILTER (WHERE n = 1) AS signals, count(*) FILTER (WHERE n = 1) / count(*) AS signal_rate
FROM pc GROUP BY ALL"""

IDLE_EPISODES_SQL = f"""
{_FLEET_PANES},
r AS (SELECT *, sum(CASE WHEN n = 1 THEN 0 ELSE 1 END) OVER (PARTITION BY subscription ORDER BY pane_start_us) AS grp FROM pc)
SELECT subscription, {ts("min(pane_start_us)")} AS first_pane_start, {ts("max(pane_start_us)")} AS last_pane_start,
       count(*) AS panes, bool_and(n_hb = 1) AS heartbeat_only
FROM r WHERE n = 1 GROUP BY subscription, grp"""

STATUS_LATEST_SQL = f"""
{_FLEET_PANES},
lp AS (SELECT subscription, max(pane_start_us) AS s, arg_max(n, pane_start_us) AS n FROM pc GROUP BY subscription),
st AS (SELECT subscription, count(*) AS rows, max(arrival_ts) AS last_arrival_ts,
              max(arrival_ts) FILTER (WHERE NOT {heartbeat()}) AS last_real_arrival_ts,
              max(arrival_ts) FILTER (WHERE {heartbeat()}) AS last_heartbeat_ts FROM topic_messages GROUP BY ALL)
SELECT st.*, {ts("lp.s")} AS last_pane_start, lp.n AS last_pane_n, lp.n = 1 AS idle
FROM st LEFT JOIN lp USING (subscription)"""

OUTPUT_SUMMARY_SQL = f"""
WITH RECURSIVE {panes_cte(_D5)},
pc AS (SELECT subscription, pane_start_us, count(*) AS n FROM a GROUP BY ALL),
rec AS (SELECT subscription, {day("arrival_ts")} AS day, count(*) AS records FROM topic_messages
        WHERE NOT {heartbeat()} GROUP BY ALL),
pn AS (SELECT subscription, {day(ts("pane_start_us"))} AS day, count(*) FILTER (WHERE n = 1) AS signals,
              count(*) AS heartbeats FROM pc GROUP BY ALL)
SELECT subscription, day, coalesce(records, 0) AS records, coalesce(signals, 0) AS signals,
       coalesce(heartbeats, 0) AS heartbeats
FROM rec FULL OUTER JOIN pn USING (subscription, day)"""

_MANIFEST = """
WITH l AS (SELECT *, (epoch_us(emitted_ts) // 3600000000) * 3600000000 AS ws FROM text_lines WHERE text IS NOT NULL),
f AS (SELECT ws, CAST(line_id % 2 AS INTEGER) AS shard, count(*) AS n_lines FROM l GROUP BY ALL),
nm AS (SELECT *, '/out/part-' || lpad(((ws // 3600000000) % 24)::VARCHAR, 2, '0') || ':' ||
              lpad(((ws // 60000000) % 60)::VARCHAR, 2, '0') || '-' ||
              lpad((((ws + 3600000000) // 3600000000) % 24)::VARCHAR, 2, '0') || ':' ||
              lpad((((ws + 3600000000) // 60000000) % 60)::VARCHAR, 2, '0') || '-' || shard::VARCHAR || '-of-2' AS file_name
       FROM f)"""

MANIFEST_SQL = f"""{_MANIFEST}
SELECT (to_timestamp(0) + to_microseconds(CAST(ws AS BIGINT))) AS window_start, (to_timestamp(0) + to_microseconds(CAST(ws + 3600000000 AS BIGINT))) AS window_end,
       shard, 2 AS num_shards, file_name, n_lines FROM nm"""

COLLISIONS_SQL = f"""{_MANIFEST}
SELECT file_name, count(*) AS windows, (to_timestamp(0) + to_microseconds(CAST(min(ws) AS BIGINT))) AS first_window_start,
       (to_timestamp(0) + to_microseconds(CAST(max(ws) AS BIGINT))) AS last_window_start, sum(n_lines) AS lines
FROM nm GROUP BY file_name HAVING count(*) >= 2"""

LATENESS_SQL = """
WITH l AS (SELECT *, (epoch_us(emitted_ts) // 3600000000) * 3600000000 AS ws FROM text_lines)
SELECT source, (to_timestamp(0) + to_microseconds(CAST(ws AS BIGINT))) AS window_start, count(*) AS lines,
       count(*) FILTER (WHERE epoch_us(received_ts) > ws + 3600000000 + 600000000) AS late_lines,
       max((epoch_us(received_ts) - epoch_us(emitted_ts)) / 1e6) AS max_delay_seconds
FROM l GROUP BY source, ws"""

RESENT_SQL = """
SELECT source, emitted_ts, text, count(*) AS copies, arg_min(line_id, (received_ts, line_id)) AS first_line_id
FROM text_lines WHERE text IS NOT NULL GROUP BY ALL HAVING count(*) >= 2"""


def _stamp(us: str) -> str:
    return f"strftime(make_timestamp({us}), '%Y%m%dT%H%M%S')"


WINDOWED_TEXT_SQL = f"""
WITH l AS (SELECT *, (epoch_us(emitted_ts) // 3600000000) * 3600000000 AS ws, CAST(line_id % 2 AS INTEGER) AS shard
           FROM text_lines WHERE text IS NOT NULL),
s AS (SELECT ws, shard, unnest(regexp_split_to_array(text || chr(10), '\\r\\n|\\r|\\n')[:-2]) AS line FROM l)
SELECT (to_timestamp(0) + to_microseconds(CAST(ws AS BIGINT))) AS window_start, (to_timestamp(0) + to_microseconds(CAST(ws + 3600000000 AS BIGINT))) AS window_end,
       2 AS num_shards, shard, '-' || {_stamp("ws")} || '-' || {_stamp("ws + 3600000000")} || '-' || shard::VARCHAR || '-of-2' AS file_name,
       line AS text
FROM s"""

ARCHIVE_SQL = f"""
WITH r AS (SELECT *, coalesce(payload, ''::BLOB) AS pl FROM topic_messages WHERE NOT {heartbeat()}),
f AS (SELECT subscription, message_id, arg_min(publish_ts, (arrival_ts, pl)) AS publish_ts, arg_min(pl, (arrival_ts, pl)) AS pl
      FROM r GROUP BY ALL)
SELECT subscription, {ts("(epoch_us(publish_ts) // 3600000000) * 3600000000")} AS window_start,
       {ts("(epoch_us(publish_ts) // 3600000000) * 3600000000 + 3600000000")} AS window_end,
       message_id, {decoded("pl")} AS text FROM f"""

# Without a fixed number of shards, a window under 256 MB has one.
LINES_BY_DAY_SQL = f"""
WITH l AS (SELECT text, (epoch_us(emitted_ts) // 3600000000) * 3600000000 AS ws FROM text_lines WHERE text IS NOT NULL)
SELECT {ts("ws")} AS window_start, {ts("ws + 3600000000")} AS window_end,
       strftime(make_timestamp(ws), '%Y-%m-%d/part-%H:%M-') || strftime(make_timestamp(ws + 3600000000), '%H:%M') AS file_stem,
       1 AS num_shards, CAST(sum(strlen(text) + 1) AS BIGINT) AS n_bytes,
       CAST(sum(length(text) - length(replace(text, chr(10), '')) + 1) AS BIGINT) AS n_lines
FROM l GROUP BY ws"""

LATEST_RECORDS_SQL = f"""
WITH r AS (SELECT *, coalesce(payload, ''::BLOB) AS pl FROM topic_messages WHERE ordering_key IS NOT NULL AND NOT {heartbeat()}),
n AS (SELECT *, row_number() OVER (PARTITION BY topic, ordering_key
             ORDER BY publish_ts DESC, encode(message_id) DESC, pl DESC) AS place FROM r)
SELECT topic, ordering_key, message_id, publish_ts, {decoded("pl")} AS text FROM n WHERE place = 1"""

# Lists every pane, empty ones included, and looks at each.
PANE_LENGTHS_SQL = f"""
WITH r AS (SELECT subscription, epoch_us(arrival_ts) AS us FROM topic_messages WHERE NOT {heartbeat()}),
s AS (SELECT subscription, min(us) AS first FROM r GROUP BY ALL),
d AS (SELECT unnest([5, 10, 30, 60, 300, 600]) AS pane_seconds),
p AS (SELECT subscription, pane_seconds, unnest(range(((SELECT max(us) FROM r) - first) // (pane_seconds * 1000000) + 1)) AS k FROM s, d),
c AS (SELECT subscription, pane_seconds, (us - first) // (pane_seconds * 1000000) AS k, count(*) AS n
      FROM r JOIN s USING (subscription), d GROUP BY ALL),
f AS (SELECT subscription, pane_seconds, k, coalesce(n, 0) + (k > 0)::INTEGER = 1 AS signal FROM p LEFT JOIN c USING (subscription, pane_seconds, k)),
g AS (SELECT *, signal AND NOT lag(signal, 1, false) OVER (PARTITION BY subscription, pane_seconds ORDER BY k) AS begins FROM f)
SELECT subscription, pane_seconds, count(*) AS panes, count(*) FILTER (WHERE signal) AS signals, count(*) FILTER (WHERE begins) AS silences
FROM g GROUP BY ALL"""

ORACLE_SQL: dict[str, str] = {
    "read_messages": READ_MESSAGES_SQL,
    "publish_messages": PUBLISHED_MESSAGES_SQL,
    "extract_payload": DECODED_TEXT_SQL,
    "drop_heartbeats": NON_HEARTBEAT_TEXT_SQL,
    "wrap_records": WRAPPED_RECORDS_SQL,
    "forward_records": FORWARDED_RECORDS_SQL,
    "assign_panes": ROWS_WITH_PANES_SQL,
    "count_per_pane": ROWS_PER_PANE_SQL,
    "incremental_pane_counts": ROWS_PER_PANE_SQL,
    "idle_signals": IDLE_SIGNAL_SQL,
    "heartbeat_loop": HEARTBEAT_PER_PANE_SQL,
    "filter_count_equals": COUNT_EQUALS_ONE_SQL,
    "counts_to_messages": COUNT_MESSAGES_SQL,
    "heartbeat_messages": HEARTBEAT_MESSAGES_SQL,
    "relay": RELAY_OUTPUT_SQL,
    "relay_fleet": FLEET_RELAY_SQL,
    "forward_records_deduplicated": DEDUPLICATED_RECORDS_SQL,
    "quarantine_invalid_payloads": PAYLOAD_STATUS_SQL,
    "top_topics_by_volume": TOP_TOPICS_SQL,
    "heartbeat_share": HEARTBEAT_SHARE_SQL,
    "sliding_traffic_rate": SLIDING_RATE_SQL,
    "traffic_per_window": TRAFFIC_PER_WINDOW_SQL,
    "payload_size_stats": PAYLOAD_SIZE_SQL,
    "attribute_key_usage": ATTRIBUTE_KEYS_SQL,
    "team_traffic_rollup": TEAM_ROLLUP_SQL,
    "daily_subscription_report": DAILY_REPORT_SQL,
    "traffic_anomalies": ANOMALY_SQL,
    "redelivery_report": REDELIVERY_SQL,
    "delivery_latency_stats": LATENCY_STATS_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "backlog_over_time": BACKLOG_SQL,
    "ordering_violations": ORDERING_SQL,
    "check_subscription_config": CONFIG_ISSUES_SQL,
    "orphan_messages": ORPHANS_SQL,
    "silent_subscriptions": SILENT_SQL,
    "quiet_gaps": QUIET_GAPS_SQL,
    "activity_sessions": SESSIONS_SQL,
    "heartbeat_loop_health": HEARTBEAT_HEALTH_SQL,
    "approx_hot_ordering_keys": HOT_KEYS_SQL,
    "pane_counts_by_subscription": FLEET_PANE_COUNTS_SQL,
    "idle_signals_by_subscription": FLEET_IDLE_SIGNALS_SQL,
    "pane_count_histogram": PANE_HISTOGRAM_SQL,
    "pane_summary": PANE_SUMMARY_SQL,
    "signals_by_hour_of_day": SIGNALS_BY_HOUR_SQL,
    "idle_episodes": IDLE_EPISODES_SQL,
    "stream_status_latest": STATUS_LATEST_SQL,
    "relay_output_summary": OUTPUT_SUMMARY_SQL,
    "window_file_manifest": MANIFEST_SQL,
    "file_name_collisions": COLLISIONS_SQL,
    "text_lines_lateness": LATENESS_SQL,
    "resent_text_lines": RESENT_SQL,
    "write_windowed_text": WINDOWED_TEXT_SQL,
    "archive_records_hourly": ARCHIVE_SQL,
    "latest_record_per_key": LATEST_RECORDS_SQL,
    "pane_length_what_if": PANE_LENGTHS_SQL,
    "archive_lines_by_day": LINES_BY_DAY_SQL,
}
