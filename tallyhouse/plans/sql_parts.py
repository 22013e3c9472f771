"""Common table expressions shared by the plans' DuckDB reference queries."""


def _json_object_sql(expr: str) -> str:
    return f"CASE WHEN try(json_type({expr})) = 'OBJECT' THEN {expr} END"


def _integer_field_sql(field: str) -> str:
    return (
        f"CASE WHEN json_type(doc, '$.{field}') IN ('BIGINT', 'UBIGINT')"
        f" THEN try_cast(doc ->> '$.{field}' AS BIGINT) END"
    )


_AGE_EXPR = "CASE WHEN regexp_full_match(doc ->> '$.age', '[0-9]{1,3}') THEN (doc ->> '$.age')::INT END"

WORD_PATTERN = r"'[^ \t\n\x0B\f\r]+'"

JSON_TYPE_NAME_EXPR = """
CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'number'
    WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' ELSE lower(kind) END"""

BATCH_COUNTS_CTE = """
batch_counts AS (
    SELECT time_bucket(INTERVAL 10 SECOND, received_at) AS batch_start, line, count(*) AS n
    FROM socket_lines GROUP BY ALL
)"""

FILE_WORDS_CTE = f"""
file_words AS (
    SELECT file_path, modified_at, unnest(regexp_extract_all(body, {WORD_PATTERN})) AS word
    FROM text_files
)"""

USER_DOCUMENTS_CTE = f"""
user_documents AS (
    SELECT *, doc ->> '$.name' AS name, doc ->> '$.sex' AS sex, doc ->> '$.age' AS age_text,
        {_AGE_EXPR} AS age
    FROM (SELECT *, {_json_object_sql("body")} AS doc FROM user_files)
)"""

RECORDS_CTE = f"""
records AS (
    SELECT *, {_json_object_sql("value_text")} AS doc
    FROM (
        SELECT DISTINCT *, try(decode(msg_key)) AS key_text, try(decode(msg_value)) AS value_text
        FROM topic_records
    )
)"""

ACTIONS_CTE = f"""{RECORDS_CTE},
actions AS (
    SELECT partition_no, offset_no, logged_at, logged_at::DATE AS log_day,
        doc ->> '$.id' AS action_id, doc ->> '$.name' AS user_name,
        doc ->> '$.action' AS action_type, doc ->> '$.device' AS device,
        {_integer_field_sql("amount")} AS amount,
        {_integer_field_sql("ts")} AS ts,
        CASE WHEN ts BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms(ts) END AS acted_at
    FROM records WHERE topic = 'actions' AND doc IS NOT NULL
)"""

USER_CHANGES_CTE = f"""{RECORDS_CTE},
user_changes AS (
    SELECT key_text AS user_name, logged_at, partition_no, offset_no,
        msg_value IS NULL AS is_deletion, doc ->> '$.sex' AS sex, {_AGE_EXPR} AS age
    FROM records
    WHERE topic = 'users' AND key_text IS NOT NULL AND (msg_value IS NULL OR doc IS NOT NULL)
)"""

COMMITTED_OFFSETS_CTE = """
positions AS (
    SELECT group_name, topic, partition_no, next_offset FROM offset_commits
    QUALIFY row_number() OVER (
        PARTITION BY group_name, topic, partition_no ORDER BY committed_at DESC, next_offset DESC
    ) = 1
)"""

LATEST_EXTRACTS_CTE = """
newest_extracts AS (
    SELECT * FROM stored_users
    QUALIFY row_number() OVER (
        PARTITION BY user_id
        ORDER BY updated_at DESC, user_name DESC, sex DESC NULLS LAST, age DESC NULLS LAST
    ) = 1
)"""
