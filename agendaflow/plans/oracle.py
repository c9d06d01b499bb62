"""Reference statements in DuckDB SQL for jobs whose result plain SQL can state.

Each statement runs over the input tables registered as views under their
table names. Tests compare the Spark jobs with them; they are written
independently of the DataFrame code, straight from each job's rules.
"""

from __future__ import annotations

# Per appointment: the newest error-free, not-reminded outbox row, when the
# appointment has no reminded row at all, and how many such rows exist.
LATEST_REMINDER_CANDIDATES_SQL = """
WITH o AS (SELECT DISTINCT * FROM outbox WHERE appointment_id IS NOT NULL),
reminded AS (
  SELECT DISTINCT tenant_id, appointment_id FROM o
  WHERE upper(rtrim(coalesce(reminded_flag, 'N'))) = 'S'),
cand AS (
  SELECT o.* FROM o
  WHERE NOT has_error AND upper(rtrim(coalesce(reminded_flag, 'N'))) <> 'S'
    AND NOT EXISTS (SELECT 1 FROM reminded r
                    WHERE r.tenant_id = o.tenant_id AND r.appointment_id = o.appointment_id))
SELECT tenant_id, appointment_id, max(message_id) AS message_id, count(*) AS candidates
FROM cand GROUP BY tenant_id, appointment_id
"""

# Distinct outbox rows whose (tenant, appointment) has no appointments row.
ORPHAN_MESSAGES_SQL = """
SELECT DISTINCT tenant_id, message_id, appointment_id, message_type, sent_flag, reminded_flag,
       has_error, queued_at
FROM outbox o
WHERE NOT EXISTS (SELECT 1 FROM appointments a
                  WHERE a.tenant_id = o.tenant_id AND a.appointment_id = o.appointment_id)
"""

# Appointments with two or more welcome rows in the de-duplicated queue.
DUPLICATE_WELCOME_ROWS_SQL = """
WITH d AS (SELECT DISTINCT * FROM outbox),
ok AS (SELECT * FROM d WHERE (tenant_id, message_id) IN (
         SELECT tenant_id, message_id FROM d GROUP BY 1, 2 HAVING count(*) = 1))
SELECT tenant_id, appointment_id, count(*) AS welcome_rows,
       list_sort(list(message_id)) AS message_ids,
       count(*) FILTER (WHERE upper(rtrim(sent_flag)) = 'S') AS sent_rows
FROM ok
WHERE upper(rtrim(message_type)) = 'AGENDAINICIO' AND appointment_id IS NOT NULL
GROUP BY tenant_id, appointment_id HAVING count(*) >= 2
"""

# Attempts, messages and deciding results per tenant and stage.
DELIVERY_FAILURE_RATES_SQL = """
WITH d AS (SELECT DISTINCT * FROM outcomes),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY tenant_id, message_id, stage
                               ORDER BY sent_at DESC, ok ASC) AS rn FROM d),
decided AS (SELECT * FROM ranked WHERE rn = 1),
att AS (SELECT tenant_id, stage, count(*) AS attempts FROM d GROUP BY 1, 2),
msg AS (SELECT tenant_id, stage, count(*) AS messages,
               count(*) FILTER (WHERE ok) AS delivered FROM decided GROUP BY 1, 2)
SELECT a.tenant_id, a.stage, attempts, messages, delivered, messages - delivered AS failed,
       CAST(messages - delivered AS DOUBLE) / messages AS failure_rate
FROM att a JOIN msg m ON a.tenant_id = m.tenant_id AND a.stage = m.stage
"""

# Messages with successful deliveries at two or more distinct times.
DUPLICATE_DELIVERIES_SQL = """
WITH ok AS (SELECT DISTINCT * FROM outcomes WHERE ok)
SELECT tenant_id, message_id, stage, count(*) AS deliveries,
       min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM ok GROUP BY tenant_id, message_id, stage
HAVING count(DISTINCT sent_at) >= 2
"""

# Contact phone of a view row: cleaned landline if 10+ characters, else the
# cleaned mobile; a leading 55 is dropped from numbers longer than 11.
_PHONE_CTE = """
p AS (
  SELECT *, CASE WHEN length(raw_phone) > 11 AND left(raw_phone, 2) = '55'
                 THEN substring(raw_phone, 3, 20) ELSE raw_phone END AS phone
  FROM (SELECT *, CASE WHEN length(translate(coalesce(landline, ''), ' -()+./', '')) >= 10
                       THEN translate(coalesce(landline, ''), ' -()+./', '')
                       ELSE translate(coalesce(mobile, ''), ' -()+./', '') END AS raw_phone
        FROM appointments))
"""

# Reachable phones used by two or more distinct patients of a tenant.
SHARED_PHONES_SQL = "WITH " + _PHONE_CTE.strip() + """
SELECT tenant_id, phone, count(DISTINCT patient_id) AS patients,
       count(DISTINCT appointment_id) AS appointments
FROM p WHERE length(phone) >= 10
GROUP BY tenant_id, phone HAVING count(DISTINCT patient_id) >= 2
"""

# Appointments with exactly one distinct view row, and their queue coverage per day.
REMINDER_COVERAGE_SQL = """
WITH v AS (SELECT DISTINCT * FROM appointments WHERE appointment_id IS NOT NULL),
single AS (SELECT tenant_id, appointment_id, min(appointment_ts) AS ts FROM v
           GROUP BY 1, 2 HAVING count(*) = 1),
o AS (SELECT tenant_id, appointment_id,
             bool_or(upper(rtrim(sent_flag)) = 'S') AS welcomed,
             bool_or(upper(rtrim(reminded_flag)) = 'S') AS reminded
      FROM outbox WHERE appointment_id IS NOT NULL GROUP BY 1, 2)
SELECT s.tenant_id, CAST(s.ts AS DATE) AS day, count(*) AS appointments,
       count(o.appointment_id) AS queued,
       count(*) FILTER (WHERE coalesce(o.welcomed, false)) AS welcomed,
       count(*) FILTER (WHERE coalesce(o.reminded, false)) AS reminded,
       count(*) - count(o.appointment_id) AS unqueued
FROM single s LEFT JOIN o ON s.tenant_id = o.tenant_id AND s.appointment_id = o.appointment_id
GROUP BY 1, 2
"""

# Booking-feed reschedules of appointments whose welcome was already sent.
RESCHEDULED_AFTER_WELCOME_SQL = """
WITH b AS (SELECT DISTINCT tenant_id, appointment_id, changed_at, booking_id,
                  CAST(appointment_ts AS DATE) AS day FROM bookings),
per AS (SELECT tenant_id, appointment_id,
               arg_min(day, (changed_at, booking_id)) AS first_day,
               arg_max(day, (changed_at, booking_id)) AS current_day,
               count(DISTINCT day) AS days
        FROM b GROUP BY 1, 2),
d AS (SELECT DISTINCT * FROM outbox),
w AS (SELECT tenant_id, appointment_id, max(message_id) AS welcome_message_id FROM d
      WHERE upper(rtrim(message_type)) = 'AGENDAINICIO' AND upper(rtrim(sent_flag)) = 'S'
      GROUP BY 1, 2)
SELECT per.tenant_id, per.appointment_id, first_day, current_day, days, welcome_message_id
FROM per JOIN w ON per.tenant_id = w.tenant_id AND per.appointment_id = w.appointment_id
WHERE days >= 2
"""

# Appointments (single distinct view row) due on the default run day or the
# next one that have no outbox row at all.
UNNOTIFIED_LATE_BOOKINGS_SQL = "WITH " + _PHONE_CTE.strip() + """,
v AS (SELECT DISTINCT * FROM p WHERE appointment_id IS NOT NULL),
single AS (SELECT * FROM v WHERE (tenant_id, appointment_id) IN (
             SELECT tenant_id, appointment_id FROM v GROUP BY 1, 2 HAVING count(*) = 1))
SELECT tenant_id, appointment_id, appointment_ts, time_text, patient_id,
       length(phone) >= 10 AS reachable
FROM single s
WHERE CAST(appointment_ts AS DATE) BETWEEN DATE '2026-04-15' AND DATE '2026-04-16'
  AND NOT EXISTS (SELECT 1 FROM outbox o
                  WHERE o.tenant_id = s.tenant_id AND o.appointment_id = s.appointment_id)
"""

# Due appointments whose newest reminder candidate has a short phone while an
# older candidate has a usable one.
HIDDEN_REMINDERS_SQL = """
WITH o AS (SELECT DISTINCT * FROM outbox WHERE appointment_id IS NOT NULL),
reminded AS (
  SELECT DISTINCT tenant_id, appointment_id FROM o
  WHERE upper(rtrim(coalesce(reminded_flag, 'N'))) = 'S'),
cand AS (
  SELECT o.*, coalesce(length(rtrim(phone)) >= 10, false) AS usable FROM o
  WHERE NOT has_error AND upper(rtrim(coalesce(reminded_flag, 'N'))) <> 'S'
    AND NOT EXISTS (SELECT 1 FROM reminded r
                    WHERE r.tenant_id = o.tenant_id AND r.appointment_id = o.appointment_id)),
per AS (
  SELECT tenant_id, appointment_id, max(message_id) AS latest_message_id,
         arg_max(usable, message_id) AS latest_usable,
         max(message_id) FILTER (WHERE usable) AS hidden_message_id
  FROM cand GROUP BY 1, 2)
SELECT tenant_id, appointment_id, latest_message_id, hidden_message_id FROM per
WHERE NOT latest_usable AND hidden_message_id IS NOT NULL
  AND EXISTS (SELECT 1 FROM appointments a
              WHERE a.tenant_id = per.tenant_id AND a.appointment_id = per.appointment_id
                AND CAST(a.appointment_ts AS DATE) BETWEEN DATE '2026-04-15' AND DATE '2026-04-16')
"""

# Appointment snapshot: appointments with exactly one distinct view row.
INGEST_APPOINTMENTS_SQL = """
WITH v AS (SELECT DISTINCT * FROM appointments WHERE appointment_id IS NOT NULL)
SELECT * FROM v WHERE (tenant_id, appointment_id) IN (
  SELECT tenant_id, appointment_id FROM v GROUP BY 1, 2 HAVING count(*) = 1)
"""

# Queue snapshot: messages with one distinct row, flags upper-cased without
# trailing spaces and the message type without trailing spaces.
INGEST_OUTBOX_SQL = """
WITH d AS (SELECT DISTINCT * FROM outbox)
SELECT tenant_id, message_id, appointment_id, rtrim(message_type) AS message_type,
       upper(rtrim(sent_flag)) AS sent_flag, upper(rtrim(reminded_flag)) AS reminded_flag,
       has_error, phone, queued_name, queued_at, company_id, patient_id, visit_id,
       professional, procedure_name
FROM d WHERE (tenant_id, message_id) IN (
  SELECT tenant_id, message_id FROM d GROUP BY 1, 2 HAVING count(*) = 1)
"""

# The next outbox: failed, unfinished messages with a dialable phone, an
# appointment still to come and no delivery that the flags miss are open again.
RETRY_FAILED_MESSAGES_SQL = f"""
WITH o AS ({INGEST_OUTBOX_SQL}), r AS (
  SELECT tenant_id, message_id FROM o
  WHERE has_error AND (sent_flag IS DISTINCT FROM 'S' OR reminded_flag IS DISTINCT FROM 'S')
    AND length(rtrim(phone, ' ')) >= 10 AND length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 8
    AND EXISTS (SELECT 1 FROM appointments a WHERE a.tenant_id = o.tenant_id
                AND a.appointment_id = o.appointment_id AND a.appointment_ts >= DATE '2026-04-15')
    AND NOT EXISTS (SELECT 1 FROM outcomes d WHERE d.tenant_id = o.tenant_id AND d.message_id = o.message_id
                    AND d.ok AND ((d.stage = 'welcome' AND sent_flag IS DISTINCT FROM 'S')
                                  OR (d.stage = 'reminder' AND reminded_flag IS DISTINCT FROM 'S'))))
SELECT o.* REPLACE (has_error AND r.message_id IS NULL AS has_error), r.message_id IS NOT NULL AS retried
FROM o LEFT JOIN r USING (tenant_id, message_id)
"""

# Messages whose appointment is over are archived, but for each tenant's newest one.
ARCHIVE_OUTBOX_SQL = f"""
WITH o AS ({INGEST_OUTBOX_SQL})
SELECT tenant_id, message_id, appointment_id, last_day,
       coalesce(last_day < DATE '2026-04-15', false)
       AND message_id < max(message_id) OVER (PARTITION BY tenant_id) AS archived
FROM o LEFT JOIN (SELECT tenant_id, appointment_id, CAST(max(appointment_ts) AS DATE) AS last_day
                  FROM appointments GROUP BY 1, 2) USING (tenant_id, appointment_id)
"""

# Last delivered message of each appointment against the appointment's newest booking version.
OUTDATED_NOTICES_SQL = f"""
WITH sent AS (
  SELECT tenant_id, message_id, stage, sent_at, payload, list_filter(
    CAST(json_extract(payload, '$.templateData.template.components') AS JSON[]),
    lambda c: json_extract_string(c, '$.type') = 'body')[1] AS body
  FROM outcomes WHERE ok AND json_valid(payload)),
told AS (
  SELECT *, CAST(try_strptime(json_extract_string(body, '$.parameters[1].text'), '%d/%m/%Y') AS DATE) AS told_day,
         split_part(json_extract_string(body, '$.parameters[2].text'), ' - ', 1) AS told_text FROM sent),
last AS (
  SELECT t.*, appointment_id FROM told t JOIN ({INGEST_OUTBOX_SQL}) o USING (tenant_id, message_id)
  WHERE told_day IS NOT NULL QUALIFY row_number() OVER (
    PARTITION BY tenant_id, appointment_id ORDER BY sent_at DESC, message_id DESC, stage DESC, payload DESC) = 1),
now AS (
  SELECT tenant_id, appointment_id, CAST(appointment_ts AS DATE) AS new_day, time_text FROM (
    SELECT tenant_id, appointment_id, appointment_ts, time_text, changed_at, booking_id FROM bookings
    UNION ALL SELECT tenant_id, appointment_id, appointment_ts, time_text, NULL, NULL FROM ({INGEST_APPOINTMENTS_SQL}))
  QUALIFY row_number() OVER (PARTITION BY tenant_id, appointment_id
                             ORDER BY changed_at DESC NULLS LAST, booking_id DESC) = 1),
both_times AS (
  SELECT *, strftime(try_strptime(trim(told_text, ' '), ['%H:%M', '%H:%M:%S']), '%H:%M') AS told_time,
         strftime(try_strptime(trim(time_text, ' '), ['%H:%M', '%H:%M:%S']), '%H:%M') AS new_time
  FROM last JOIN now USING (tenant_id, appointment_id))
SELECT tenant_id, appointment_id, message_id, stage, sent_at, told_day, new_day, told_time, new_time FROM both_times
WHERE (told_day <> new_day OR coalesce(told_time <> new_time, false)) AND greatest(told_day, new_day) >= DATE '2026-04-15'
"""

ORACLE_SQL = {
    "retry_failed_messages": RETRY_FAILED_MESSAGES_SQL,
    "archive_outbox": ARCHIVE_OUTBOX_SQL,
    "outdated_notices": OUTDATED_NOTICES_SQL,
    "ingest_appointments": INGEST_APPOINTMENTS_SQL,
    "ingest_outbox": INGEST_OUTBOX_SQL,
    "unnotified_late_bookings": UNNOTIFIED_LATE_BOOKINGS_SQL,
    "hidden_reminders": HIDDEN_REMINDERS_SQL,
    "latest_reminder_candidates": LATEST_REMINDER_CANDIDATES_SQL,
    "orphan_messages": ORPHAN_MESSAGES_SQL,
    "duplicate_welcome_rows": DUPLICATE_WELCOME_ROWS_SQL,
    "delivery_failure_rates": DELIVERY_FAILURE_RATES_SQL,
    "duplicate_deliveries": DUPLICATE_DELIVERIES_SQL,
    "shared_phones": SHARED_PHONES_SQL,
    "reminder_coverage": REMINDER_COVERAGE_SQL,
    "rescheduled_after_welcome": RESCHEDULED_AFTER_WELCOME_SQL,
}
