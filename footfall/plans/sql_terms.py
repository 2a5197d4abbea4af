"""DuckDB expressions and common table expressions shared by the ``*_SQL`` constants."""

from __future__ import annotations

ENTRY_MARKERS = "('other-search', 'other-empty', 'other-external', 'other-internal')"
MARKERS = (
    "('other-search', 'other-empty', 'other-external', 'other-internal', 'other-other')"
)
WHITE_SPACE = r"[\t-\r\x1c-\x1f\x{85}\p{Z}]"
FILE_HOUR = """try_strptime(regexp_extract(source_file, '([0-9]{8}-[0-9]{2})0000[.]gz$', 1),
    '%Y%m%d-%H') AT TIME ZONE 'UTC' """


def strict_json(text: str) -> str:
    """Build SQL that returns ``text`` if it is valid JSON without DuckDB extensions, else NULL."""
    outside_strings = rf"""regexp_replace({text}, '"(?:[^"\\]|\\.)*"', '""', 'g')"""
    return rf"""CASE WHEN json_valid({text}) THEN CASE
        WHEN NOT regexp_matches({outside_strings}, '(?i)nan|inf|,\s*[\]}}]')
         AND len(json_keys({text})) = list_unique(json_keys({text})) THEN {text} END END"""


def parse_integer(text: str) -> str:
    """Build SQL that parses an optionally signed digit string as a 64-bit integer."""
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN try_cast({text} AS BIGINT) END"


def integer_member(document: str, field: str) -> str:
    """Build SQL that extracts a JSON integer field if it fits in 64 bits."""
    return f"""CASE WHEN json_type({document}, '$.{field}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast({document} ->> '$.{field}' AS BIGINT) END"""


def lenient_member(document: str, field: str) -> str:
    """Build SQL that rounds a JSON number or plain decimal string field to the nearest integer."""
    return rf"""CASE WHEN json_type({document}, '$.{field}') = 'DOUBLE'
          OR regexp_full_match({document} ->> '$.{field}', '[+-]?[0-9]+(\.[0-9]+)?')
        THEN try_cast(try_cast({document} ->> '$.{field}' AS DECIMAL(38, 0)) AS BIGINT) END"""


def value_kind(json_type: str) -> str:
    """Build SQL that maps a DuckDB JSON type to its standard JSON type name."""
    return f"""CASE WHEN {json_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN {json_type} = 'VARCHAR' THEN 'string' ELSE lower({json_type}) END"""


def assign_span_groups(spans: str, keys: str = "project") -> str:
    """Build SQL that assigns the same group ID (``chain``) to overlapping or adjacent spans."""
    return f"""
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY {keys} ORDER BY session_start) AS chain
    FROM (SELECT *, session_start > max(session_end) OVER (
                        PARTITION BY {keys} ORDER BY session_start
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS opens
          FROM {spans})"""


LINKS = f"""links AS (
    SELECT prev, curr, sum(n)::BIGINT AS weight FROM nav_edges
    WHERE prev NOT IN {MARKERS} AND curr NOT IN {MARKERS} AND prev <> curr
    GROUP BY ALL HAVING sum(n) > 0)"""

PAGES = f"""all_pages AS (
    SELECT DISTINCT page FROM (SELECT unnest([prev, curr]) AS page FROM nav_edges)
    WHERE page NOT IN {MARKERS})"""

FUNNEL_STEPS = """step_pairs AS (
    SELECT funnel_id, step::INT AS step, steps[step] AS prev, steps[step + 1] AS curr
    FROM (SELECT *, unnest(range(1, len(steps))) AS step FROM funnel_defs)),
funnel_steps AS (
    SELECT funnel_id, step, prev, curr, coalesce(sum(n), 0)::BIGINT AS transitions
    FROM step_pairs LEFT JOIN nav_edges USING (prev, curr) GROUP BY ALL)"""

DUMP_LINES = f"""dump_lines AS (
    SELECT source_file, line_pos, line_text = '' AS empty, len(f) AS field_count,
           nullif(f[1], '') AS prev, nullif(f[2], '') AS curr, nullif(f[3], '') AS type,
           CASE WHEN len(f) = 4 THEN {parse_integer("f[4]")} END AS n
    FROM (SELECT *, string_split(line_text, chr(9)) AS f FROM edge_lines))"""

LOG_LINES = f"""stripped_lines AS (
    SELECT source_file, line_pos,
           regexp_replace(line_text, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g') AS line
    FROM pageview_lines),
split_lines AS MATERIALIZED (
    SELECT *, {strict_json("line")} AS doc, regexp_split_to_array(line, '{WHITE_SPACE}+') AS t,
           row_number() OVER (PARTITION BY source_file ORDER BY line_pos) AS line_number
    FROM stripped_lines WHERE line <> ''),
judged_lines AS (
    SELECT *, CASE WHEN json_type(doc) = 'OBJECT' THEN 'json'
                   WHEN doc IS NOT NULL THEN 'not_an_object'
                   WHEN len(t) < 4 THEN 'too_few_fields'
                   WHEN {parse_integer("t[-2]")} IS NULL
                     OR {parse_integer("t[-1]")} IS NULL THEN 'bad_integer'
                   ELSE 'positional' END AS outcome,
           outcome = 'positional' AS plain
    FROM split_lines),
log_lines AS (
    SELECT source_file, line_pos, line_number, line, doc, outcome, len(t) AS tokens,
           outcome IN ('json', 'positional') AS is_record,
           {FILE_HOUR} AS file_hour,
           if(plain, if(t[1] LIKE '"%', nullif(trim(t[1], '"'), ''), t[1]),
              doc ->> '$.project') AS project,
           if(plain, array_to_string(t[2:-3], ' '), doc ->> '$.page') AS page,
           if(plain, try_cast(t[-2] AS BIGINT), {integer_member("doc", "views")}) AS views,
           if(plain, try_cast(t[-1] AS BIGINT), {integer_member("doc", "bytes")}) AS bytes
    FROM judged_lines),
log_records AS (SELECT * FROM log_lines WHERE is_record)"""

MESSAGES = f"""parsed_messages AS MATERIALIZED (
    SELECT *, {strict_json("value_text")} AS doc, nullif(try(decode(msg_key)), '') AS key_text
    FROM (SELECT *, try(decode(msg_value)) AS value_text FROM topic_messages)),
opened_messages AS MATERIALIZED (
    SELECT *, {strict_json("content")} AS inner_doc
    FROM (SELECT *, if(json_type(doc) = 'VARCHAR', doc ->> '$', doc) AS content
          FROM parsed_messages)),
messages AS (
    SELECT *, if(json_type(inner_doc) = 'OBJECT', inner_doc, NULL) AS payload FROM opened_messages),
typed_events AS (
    SELECT topic, msg_partition, msg_offset, msg_time AS event_ts, doc ->> '$.project' AS project,
           doc ->> '$.page' AS page, coalesce({integer_member("doc", "views")}, 0) AS views,
           coalesce({integer_member("doc", "bytes")}, 0) AS bytes, arrived_at
    FROM parsed_messages WHERE (doc ->> '$.project') IS NOT NULL)"""

FINAL_WATERMARK = "(SELECT max(event_ts) - INTERVAL 15 MINUTE FROM typed_events)"

SESSIONS = f"""{MESSAGES},
event_spans AS (
    SELECT *, event_ts AS session_start, event_ts + INTERVAL 10 MINUTE AS session_end
    FROM typed_events),
session_events AS ({assign_span_groups("event_spans")}),
sessions AS (
    SELECT project, min(session_start) AS session_start, max(session_end) AS session_end,
           count(*) AS events, sum(views)::BIGINT AS total_views, sum(bytes)::BIGINT AS total_bytes
    FROM session_events GROUP BY project, chain)"""

RAW_ROWS = f"""raw_rows AS MATERIALIZED (
    SELECT *, {strict_json("raw")} AS doc FROM pageviews_raw)"""

TOPIC_ROWS = """topic_rows AS (
    SELECT source_file[7:] AS topic, source_partition AS msg_partition,
           line_number AS msg_offset, ingested_at
    FROM pageviews_raw WHERE source_file LIKE 'kafka:%')"""
