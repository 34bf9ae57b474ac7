"""Shared pieces of the DuckDB expected-result SQL that the tests compare jobs with.

The statements run over the archive's tables registered as views under their
own names.  They restate each job's result in plain SQL, independently of the
Spark plans.
"""

from __future__ import annotations

# One live row per id: highest score, most kids, smallest title and text
# (NULLs last), unless that row is deleted, dead or without a time; ``month``
# is the first day of its UTC month.
COMPLETENESS_SQL = " + ".join(
    f'CAST("{c}" IS NOT NULL AS INTEGER)'
    for c in ["type", "by", "time"])

TIE_BREAKS_SQL = f'{COMPLETENESS_SQL} DESC, "by" NULLS LAST, "time" NULLS LAST, type NULLS LAST'

LIVE_ITEMS_CTE = f"""
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY score DESC NULLS LAST,
         len(kids) DESC NULLS LAST, title ASC NULLS LAST, "text" ASC NULLS LAST, {TIE_BREAKS_SQL}) AS rn
  FROM posts
),
live AS (
  SELECT * EXCLUDE (rn),
         CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor("time" / 86400) AS INTEGER)) AS DATE) AS month
  FROM ranked
  WHERE rn = 1 AND NOT coalesce(deleted, false) AND NOT coalesce(dead, false) AND "time" IS NOT NULL
)"""


def tokens_sql(col: str) -> str:
    """Token list of an HTML column: tags to spaces, the entities that occur in
    the archive decoded (``&amp;`` last), lower-cased, maximal matches."""
    decoded = f"regexp_replace(coalesce({col}, ''), '<[^>]*>', ' ', 'g')"
    for entity, char in [("&#x27;", "''"), ("&quot;", '"'), ("&gt;", ">"), ("&lt;", "<"),
                         ("&#x2F;", "/"), ("&#39;", "''"), ("&amp;", "&")]:
        decoded = f"replace({decoded}, '{entity}', '{char}')"
    return f"regexp_extract_all(lower({decoded}), '[a-z0-9]+[+#]*')"


ITEM_TOKENS_SQL = f"list_concat({tokens_sql('title')}, {tokens_sql('text')})"

TOKENS_CTE = f"""
toks AS (SELECT id, month, unnest({ITEM_TOKENS_SQL}) AS token FROM live)"""

ALIAS_MENTIONS_CTE = """
aliases AS (SELECT DISTINCT lower(trim(alias)) AS token, language FROM language_aliases),
mentions AS (SELECT DISTINCT id, month, language FROM toks JOIN aliases USING (token))"""

CATEGORY_SQL = """CASE WHEN type = 'job' THEN 'job' WHEN type = 'poll' THEN 'poll'
  WHEN lower(regexp_replace(title, '^\\s+', '')) LIKE 'ask hn%' THEN 'ask'
  WHEN lower(regexp_replace(title, '^\\s+', '')) LIKE 'show hn%' THEN 'show'
  WHEN url IS NOT NULL THEN 'link' ELSE 'text' END"""

SETTLED_CTE = """
settled AS (
  SELECT id FROM posts UNION SELECT id FROM fetch_log WHERE status IN ('ok', 'absent')
)"""

CAMPAIGN_CTE = """
bounds AS (SELECT min(start_id) AS lo, max(end_id) AS hi FROM chunk_queue)"""


def _int_ok(key: str, lo: int, hi: int) -> str:
    return (f"coalesce(json_type(jb, '$.{key}') IN ('BIGINT', 'UBIGINT') AND "
            f"TRY_CAST(json_extract_string(jb, '$.{key}') AS HUGEINT) BETWEEN {lo} AND {hi}, false)")


_I64 = (-(2 ** 63), 2 ** 63 - 1)
_I32 = (-(2 ** 31), 2 ** 31 - 1)
_KINDS = {
    "id": "i64", "type": "str", "by": "str", "time": "i64", "text": "str", "url": "str",
    "title": "str", "score": "i32", "descendants": "i32", "parent": "i64", "kids": "arr",
    "deleted": "bool", "dead": "bool",
}


def _key_ok(key: str) -> str:
    kind = _KINDS[key]
    if kind == "i64":
        return _int_ok(key, *_I64)
    if kind == "i32":
        return _int_ok(key, *_I32)
    if kind == "str":
        return f"json_type(jb, '$.{key}') = 'VARCHAR'"
    if kind == "bool":
        return f"json_type(jb, '$.{key}') = 'BOOLEAN'"
    return (f"(json_type(jb, '$.{key}') = 'ARRAY' AND list_bool_and(list_transform("
            f"CAST(json_extract(jb, '$.{key}') AS JSON[]), lambda x: json_type(x) IN ('BIGINT', 'UBIGINT')"
            f" AND TRY_CAST(CAST(x AS VARCHAR) AS HUGEINT) BETWEEN {_I64[0]} AND {_I64[1]})) IS NOT false)")


def _key_value(key: str) -> str:
    kind = _KINDS[key]
    ok = _key_ok(key)
    if kind == "i64":
        value = f"CAST(json_extract_string(jb, '$.{key}') AS BIGINT)"
    elif kind == "i32":
        value = f"CAST(json_extract_string(jb, '$.{key}') AS INTEGER)"
    elif kind == "str":
        value = f"json_extract_string(jb, '$.{key}')"
    elif kind == "bool":
        value = f"CAST(json_extract(jb, '$.{key}') AS BOOLEAN)"
    else:
        value = (f"CASE WHEN json_array_length(jb, '$.{key}') > 0 "
                 f"THEN CAST(json_extract(jb, '$.{key}') AS BIGINT[]) END")
    return f"CASE WHEN is_obj AND {ok} THEN {value} END AS \"{key}\""


def _key_bad(key: str) -> str:
    return (f"(json_type(jb, '$.{key}') IS NOT NULL AND json_type(jb, '$.{key}') <> 'NULL'"
            f" AND NOT {_key_ok(key)})")


# Every ``ok`` log row decoded: log columns, the 13 item columns, and reason
# (NULL when clean).
PARSED_CTE = f"""
raw_ok AS (
  SELECT id AS log_id, started_at, finished_at, body,
         CASE WHEN json_valid(body) THEN body END AS jv
  FROM fetch_log WHERE status = 'ok'
),
ok_rows AS (
  SELECT *, CASE WHEN is_obj THEN jv END AS jb FROM (
    SELECT *, coalesce(json_type(jv) = 'OBJECT' AND rtrim(jv) LIKE '%}}', false) AS is_obj FROM raw_ok)
),
parsed AS (
  SELECT log_id, started_at, finished_at, body,
         {", ".join(_key_value(k) for k in _KINDS)},
         CASE WHEN NOT is_obj THEN 'not_json'
              WHEN NOT {_int_ok('id', *_I64)} THEN 'no_id'
              WHEN {" OR ".join(_key_bad(k) for k in _KINDS)} THEN 'bad_value' END AS reason
  FROM ok_rows
),
valid AS (SELECT * FROM parsed WHERE reason IS NULL),
first_valid AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY finished_at NULLS LAST,
           started_at NULLS LAST, body NULLS LAST) AS rn FROM valid) WHERE rn = 1
)"""

POST_COLUMNS_SQL = ('id, type, "by", "time", "text", url, title, score, descendants, parent, '
                    'kids, deleted, dead')

# Status of a recorded answer ``r``, as the downloader logs it.
ANSWER_STATUS_SQL = r"""CASE WHEN r.http_status IS NULL OR r.http_status >= 400 OR r.body IS NULL OR regexp_full_match(r.body, '\s*') THEN 'error'
     WHEN regexp_full_match(r.body, '\s*null\s*') THEN 'absent' ELSE 'ok' END"""
