"""DuckDB SQL that restates the parse, filter and de-duplication rules of the
load as plain SQL over the stored tables.  Query modules build their reference
SQL on these common table expressions, and the tests compare each Spark job
with its reference query."""

from __future__ import annotations

from clickstar.schema import EVENT_SCHEMA, FACT_EVENT_FIELDS, OPTION_FIELDS

# Usable epoch seconds: years 1 to 9999.
USABLE = "({ts} BETWEEN -62135596800 AND 253402300799)"


def usable(ts: str = "time_stamp") -> str:
    return USABLE.format(ts=ts)


def utc_date(ts: str = "time_stamp") -> str:
    return f"(CASE WHEN {usable(ts)} THEN DATE '1970-01-01' + CAST(floor({ts} / 86400) AS INTEGER) END)"


def utc_hour(ts: str = "time_stamp") -> str:
    return f"(CASE WHEN {usable(ts)} THEN CAST(((({ts} % 86400) + 86400) % 86400) // 3600 AS INTEGER) END)"


def instant(ts: str = "time_stamp") -> str:
    return f"(CASE WHEN {usable(ts)} THEN make_timestamptz(CAST({ts} AS BIGINT) * 1000000) END)"


def _string_member(doc: str, name: str) -> str:
    path = f"'$.{name}'"
    return (
        f"CASE json_type({doc}, {path}) WHEN 'VARCHAR' THEN {doc} ->> {path} WHEN 'NULL' THEN NULL "
        f"ELSE CAST(json_extract({doc}, {path}) AS VARCHAR) END"
    )


def _field(name: str, kind: str) -> str:
    path = f"'$.{name}'"
    if kind == "bigint":
        expr = f"CASE WHEN json_type(j, {path}) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> {path} AS BIGINT) END"
    elif kind == "boolean":
        expr = f"CASE WHEN json_type(j, {path}) = 'BOOLEAN' THEN CAST(j ->> {path} AS BOOLEAN) END"
    elif kind == "array":
        element = "struct_pack(" + ", ".join(f"{m} := {_string_member('e', m)}" for m in OPTION_FIELDS) + ")"
        arr = f"CAST(json_extract(j, {path}) AS JSON[])"
        expr = (
            f"CASE WHEN json_type(j, {path}) = 'ARRAY' AND coalesce(list_bool_and(list_transform({arr}, "
            f"lambda e: json_type(e) IN ('OBJECT', 'NULL'))), true) THEN list_transform({arr}, "
            f"lambda e: CASE WHEN json_type(e) = 'NULL' THEN NULL ELSE {element} END) END"
        )
    else:
        expr = _string_member("j", name)
    return f"{expr} AS {name}"


_KINDS = {"long": "bigint", "boolean": "boolean", "array": "array"}
_FIELDS_SQL = ",\n    ".join(
    _field(f.name, _KINDS.get(f.dataType.typeName(), "string")) for f in EVENT_SCHEMA.fields
)

_OPTION_MEMBER_JSON = ", ".join(
    f"CASE WHEN e.{m} IS NOT NULL THEN '\"{m}\":' || to_json(e.{m}) END" for m in OPTION_FIELDS
)

# Option array as compact JSON text: NULL members omitted, NULL elements as null.
OPTION_JSON = (
    "(CASE WHEN option IS NULL THEN NULL ELSE '[' || array_to_string(list_transform(option, "
    f"lambda e: CASE WHEN e IS NULL THEN 'null' ELSE '{{' || concat_ws(',', {_OPTION_MEMBER_JSON}) || '}}' END), ',') || ']' END)"
)

# parsed: one row per record of ``source`` with partition, offset, broker_time,
# value, the parsed document j, is_object and the 21 event fields.  views:
# product views.  batch_views: one view per _id (NULL as one value), the lowest
# (partition, offset).  load_time: the newest broker time, the default load
# time of a batch.  fact_rows: the fact table of the batch.
def views_cte(source: str = "topic_records") -> str:
    fact_cols = ", ".join(c if c != "option" else OPTION_JSON + " AS option" for c in FACT_EVENT_FIELDS)
    return f"""
_texts AS (
  SELECT "partition", "offset", "timestamp" AS broker_time, value, try(decode(value)) AS txt
  FROM {source}
),
_docs AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
                 THEN CAST(txt AS JSON) END AS j
  FROM _texts
),
parsed AS (
  SELECT "partition", "offset", broker_time, value, j, j IS NOT NULL AS is_object,
    {_FIELDS_SQL}
  FROM _docs
),
views AS (SELECT * FROM parsed WHERE collection = 'view_product_detail'),
batch_views AS (
  SELECT * FROM views
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY "partition", "offset") = 1
),
load_time AS (SELECT max("timestamp") AS load_ts FROM {source}),
fact_rows AS (
  SELECT {fact_cols}, (SELECT load_ts FROM load_time) AS inserted_at
  FROM batch_views
)"""


# Product views of a load with one batch per UTC date of the broker time: one view per
# date and _id; load_ts is the end of the date.
DAILY_VIEWS_CTE = """
daily_views AS (
  SELECT *, make_timestamptz((loaded_on + 1) * 86400000000) AS load_ts
  FROM (SELECT *, CAST(floor(epoch_us(broker_time) / 86400000000.0) AS BIGINT) AS loaded_on FROM views)
  QUALIFY row_number() OVER (PARTITION BY loaded_on, _id ORDER BY "partition", "offset") = 1
)"""


# User-agent labels of a CTE named ``agents`` (column user_agent): the lowest
# matching rule of each target, Other when none matches.
AGENT_LABELS_CTE = """
_agent_rule AS (
  SELECT a.user_agent, r.target, arg_min(r.label, r.rule_id) AS label
  FROM agents a JOIN ua_rules r ON regexp_matches(a.user_agent, r.pattern)
  GROUP BY a.user_agent, r.target
),
agent_labels AS (
  SELECT a.user_agent, coalesce(b.label, 'Other') AS browser, coalesce(o.label, 'Other') AS os
  FROM agents a
  LEFT JOIN _agent_rule b ON b.user_agent = a.user_agent AND b.target = 'browser'
  LEFT JOIN _agent_rule o ON o.user_agent = a.user_agent AND o.target = 'os'
)"""

DIM_USER_AGENT_CTE = (
    "agents AS (SELECT DISTINCT user_agent FROM batch_views WHERE user_agent IS NOT NULL),"
    + AGENT_LABELS_CTE
)

FACT_COLUMN_LIST = ", ".join(FACT_EVENT_FIELDS + ["inserted_at"])


def with_views(select: str, *ctes: str, source: str = "topic_records") -> str:
    """A full query: the common table expressions (plus ``ctes``), then ``select``."""
    extra = "".join(",\n" + c for c in ctes)
    return f"WITH {views_cte(source)}{extra}\n{select}"
