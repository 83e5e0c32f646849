"""Plain SQL statements of what the catalogue queries return.

Each constant states one query's result independently of the DataFrame
code (correlated ``EXISTS`` where the code uses joins and aggregates), in the
SQL dialect of DuckDB, over views named after the tables.  The test suite
runs them in DuckDB and compares their rows with the Spark results.

The mail-index LIKE (ASCII letters case-blind, no escape character) is
written as ``translate(x, 'A…Z', 'a…z') LIKE '<lower-case pattern>'``.
"""

from __future__ import annotations


def _like(column: str, pattern: str) -> str:
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    folded = pattern.translate(str.maketrans(upper, upper.lower())).replace("'", "''")
    return f"translate({column}, '{upper}', '{upper.lower()}') LIKE '{folded}'"


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


_MSG_COLS = "store_id, message_id, global_message_id, mailbox_id, sender_id, subject_id, date_received"


def _scope_ctes(pattern: str = "%INBOX%", source: str = "messages") -> str:
    return f"""m AS (SELECT DISTINCT {_MSG_COLS} FROM {source}),
scope AS (
  SELECT m.* FROM m
  WHERE EXISTS (SELECT 1 FROM mailboxes b
                WHERE b.store_id = m.store_id AND b.mailbox_id = m.mailbox_id
                  AND {_like('b.url', pattern)}))"""


def _surplus_pred(alias: str, table: str = "scope") -> str:
    return f"""{alias}.global_message_id IS NOT NULL AND EXISTS (
    SELECT 1 FROM {table} o WHERE o.store_id = {alias}.store_id
      AND o.global_message_id = {alias}.global_message_id AND o.message_id < {alias}.message_id)"""


def _sender_pred(alias: str, op: str, value: str) -> str:
    test = f"a.address = {_q(value)}" if op == "equals" else _like("a.address", value)
    return f"""EXISTS (SELECT 1 FROM addresses a WHERE a.store_id = {alias}.store_id
    AND a.address_id = {alias}.sender_id AND {test})"""


def _subject_pred(alias: str, op: str, value: str) -> str:
    test = f"s.subject = {_q(value)}" if op == "equals" else _like("s.subject", value)
    return f"""EXISTS (SELECT 1 FROM subjects s WHERE s.store_id = {alias}.store_id
    AND s.subject_id = {alias}.subject_id AND {test})"""


_STORES = "(SELECT store_id FROM messages UNION SELECT store_id FROM mailboxes)"
_STORES3 = ("(SELECT store_id FROM messages UNION SELECT store_id FROM mailboxes "
            "UNION SELECT store_id FROM local_message_actions)")

FILTER_MAILBOX_SQL = f"WITH {_scope_ctes()} SELECT * FROM scope"

FILTER_SENDER_EQUALS_SQL = (
    f"WITH {_scope_ctes()} SELECT * FROM scope c WHERE {_sender_pred('c', 'equals', 'alerts@shop.test')}"
)
FILTER_SENDER_LIKE_SQL = (
    f"WITH {_scope_ctes()} SELECT * FROM scope c WHERE {_sender_pred('c', 'like', '%example.com')}"
)
FILTER_SUBJECT_LIKE_SQL = (
    f"WITH {_scope_ctes()} SELECT * FROM scope c WHERE {_subject_pred('c', 'like', '%Newsletter%')}"
)
FILTER_SUBJECT_EQUALS_SQL = (
    f"WITH {_scope_ctes()} SELECT * FROM scope c WHERE {_subject_pred('c', 'equals', 'Weekly Newsletter')}"
)
FILTER_CUSTOM_SQL = f"""WITH {_scope_ctes()}
SELECT c.* FROM scope c JOIN addresses a ON a.store_id = c.store_id AND a.address_id = c.sender_id
WHERE a.address = 'updates@social.invalid' OR a.address = 'alerts@shop.test'"""
MATCH_CRITERIA_SQL = f"""WITH {_scope_ctes()}
SELECT DISTINCT store_id, message_id FROM scope c
WHERE {_sender_pred('c', 'like', '%example.com')} AND {_subject_pred('c', 'like', '%Newsletter%')}"""

DUPLICATE_GROUPS_SQL = f"""WITH {_scope_ctes()}
SELECT store_id, global_message_id, count(*)::BIGINT AS copies FROM scope
WHERE global_message_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1"""
DUPLICATE_KEEPERS_SQL = f"""WITH {_scope_ctes()}
SELECT store_id, global_message_id, min(message_id) AS message_id FROM scope
WHERE global_message_id IS NOT NULL GROUP BY 1, 2"""
DUPLICATE_MEMBERS_SQL = f"""WITH {_scope_ctes()}
SELECT c.* FROM scope c WHERE c.global_message_id IS NOT NULL AND EXISTS (
  SELECT 1 FROM scope o WHERE o.store_id = c.store_id AND o.global_message_id = c.global_message_id
    AND o.message_id <> c.message_id)"""
SURPLUS_DUPLICATES_SQL = f"WITH {_scope_ctes()} SELECT c.* FROM scope c WHERE {_surplus_pred('c')}"
COUNT_DUPLICATES_SQL = f"""WITH {_scope_ctes()}
SELECT u.store_id, (SELECT count(*) FROM scope c WHERE c.store_id = u.store_id AND {_surplus_pred('c')})::BIGINT AS total
FROM {_STORES} u"""
DUPLICATE_COPY_HISTOGRAM_SQL = f"""WITH {_scope_ctes()},
g AS (SELECT store_id, global_message_id, count(*) AS copies FROM scope
      WHERE global_message_id IS NOT NULL GROUP BY 1, 2)
SELECT store_id, copies::BIGINT AS copies, count(*)::BIGINT AS groups FROM g WHERE copies >= 2 GROUP BY 1, 2"""
DUPLICATE_COUNTS_BY_MAILBOX_SQL = f"""WITH {_scope_ctes()}
SELECT store_id, mailbox_id, count(*)::BIGINT AS surplus FROM scope c WHERE {_surplus_pred('c')} GROUP BY 1, 2"""
COUNT_REMAINING_SQL = f"""WITH {_scope_ctes()}
SELECT u.store_id, (SELECT count(*) FROM scope c WHERE c.store_id = u.store_id)::BIGINT AS remaining
FROM {_STORES} u"""
COUNT_MATCHES_SQL = f"""WITH {_scope_ctes()}
SELECT u.store_id, (SELECT count(*) FROM scope c WHERE c.store_id = u.store_id
                    AND {_sender_pred('c', 'like', '%example.com')})::BIGINT AS total
FROM {_STORES} u"""
SYNC_GATE_SQL = f"""WITH p AS (SELECT store_id, count(*) AS n FROM (SELECT DISTINCT * FROM local_message_actions) GROUP BY 1)
SELECT u.store_id, coalesce(p.n, 0)::BIGINT AS pending, coalesce(p.n, 0) = 0 AS ready
FROM {_STORES3} u LEFT JOIN p USING (store_id)"""
NEXT_BATCH_SQL = f"""WITH {_scope_ctes()},
s AS (SELECT store_id, message_id, row_number() OVER (PARTITION BY store_id ORDER BY message_id) AS r
      FROM scope c WHERE {_surplus_pred('c')})
SELECT store_id, message_id FROM s WHERE r <= 50"""
MAILBOX_MESSAGE_COUNTS_SQL = f"""WITH m AS (SELECT DISTINCT {_MSG_COLS} FROM messages)
SELECT b.store_id, b.mailbox_id, b.url, b.account_number, b.name,
  (SELECT count(*) FROM m WHERE m.store_id = b.store_id AND m.mailbox_id = b.mailbox_id)::BIGINT AS messages
FROM mailboxes b"""


def _top_sql(lookup: str, id_col: str, ref: str, value: str) -> str:
    return f"""WITH {_scope_ctes()},
c AS (SELECT s.store_id, l.{value} AS v, count(*) AS n FROM scope s
      JOIN {lookup} l ON l.store_id = s.store_id AND l.{id_col} = s.{ref}
      WHERE l.{value} IS NOT NULL GROUP BY 1, 2),
r AS (SELECT store_id, v, n, row_number() OVER (PARTITION BY store_id ORDER BY n DESC, encode(v)) AS rk FROM c)
SELECT store_id, rk::INTEGER AS rank, v AS {value}, n::BIGINT AS messages FROM r WHERE rk <= 10"""


TOP_SENDERS_IN_SCOPE_SQL = _top_sql("addresses", "address_id", "sender_id", "address")
TOP_SUBJECTS_SQL = _top_sql("subjects", "subject_id", "subject_id", "subject")

TOP_SENDER_SUBJECT_PAIRS_SQL = f"""WITH {_scope_ctes()},
c AS (SELECT s.store_id, a.address, j.subject, count(*) AS n FROM scope s
      JOIN addresses a ON a.store_id = s.store_id AND a.address_id = s.sender_id
      JOIN subjects j ON j.store_id = s.store_id AND j.subject_id = s.subject_id
      WHERE a.address IS NOT NULL AND j.subject IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY n DESC, encode(address), encode(subject)) AS rk
      FROM c)
SELECT store_id, rk::INTEGER AS rank, address, subject, n::BIGINT AS messages FROM r WHERE rk <= 10"""

CROSS_ACCOUNT_DUPLICATES_SQL = f"""WITH m AS (SELECT DISTINCT {_MSG_COLS} FROM messages)
SELECT m.store_id, m.global_message_id, count(DISTINCT b.account_number)::BIGINT AS accounts,
       count(*)::BIGINT AS copies
FROM m LEFT JOIN mailboxes b ON b.store_id = m.store_id AND b.mailbox_id = m.mailbox_id
WHERE m.global_message_id IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT b.account_number) >= 2"""
SELF_MAIL_PAIRS_SQL = f"""WITH m AS (SELECT DISTINCT {_MSG_COLS} FROM messages),
c AS (SELECT m.store_id, m.global_message_id,
        count(*) FILTER (WHERE b.name IN ('Sent Messages', 'Sent Items')) AS sent_copies,
        count(*) FILTER (WHERE b.name IN ('INBOX', 'Inbox')) AS inbox_copies
      FROM m JOIN mailboxes b ON b.store_id = m.store_id AND b.mailbox_id = m.mailbox_id
      WHERE m.global_message_id IS NOT NULL GROUP BY 1, 2)
SELECT store_id, global_message_id, sent_copies::BIGINT AS sent_copies, inbox_copies::BIGINT AS inbox_copies
FROM c WHERE sent_copies >= 1 AND inbox_copies >= 1"""
TRASH_KEEPER_HAZARDS_SQL = f"""WITH m AS (SELECT DISTINCT {_MSG_COLS} FROM messages),
s AS (SELECT m.*, b.name FROM m JOIN mailboxes b ON b.store_id = m.store_id AND b.mailbox_id = m.mailbox_id
      WHERE b.url IS NOT NULL AND m.global_message_id IS NOT NULL),
k AS (SELECT store_id, global_message_id, min(message_id) AS keeper_id, count(*) AS copies FROM s GROUP BY 1, 2)
SELECT k.store_id, k.global_message_id, k.keeper_id,
  (SELECT count(*) FROM s WHERE s.store_id = k.store_id AND s.global_message_id = k.global_message_id
     AND s.message_id <> k.keeper_id
     AND (s.name IS NULL OR s.name NOT IN ('Deleted Messages', 'Deleted Items')))::BIGINT AS live_copies
FROM k JOIN s ON s.store_id = k.store_id AND s.message_id = k.keeper_id
WHERE k.copies >= 2 AND s.name IN ('Deleted Messages', 'Deleted Items')"""


# ------------------------------------------------------------------ jobs


def _job_sql(
    pattern: str = "%INBOX%",
    sender: tuple[str, str] | None = None,
    subject: tuple[str, str] | None = None,
    source: str = "INBOX",
    destination: str = "Deleted Messages",
    account: int = 1,
    gate: bool = True,
    dedup_refusal: bool = True,
    source_table: str = "messages",
) -> str:
    """Action rows (store_id, message_id, from_mailbox_id, to_mailbox_id,
    batch_no, status) of one rule; deduplicate when ``sender`` is None."""
    preds = []
    if sender is None:
        preds.append(_surplus_pred("c"))
        if dedup_refusal:
            preds.append(f"""c.store_id NOT IN (SELECT store_id FROM mailboxes WHERE account_number = {account}
                AND name = {_q(destination)} AND {_like('url', pattern)})""")
    else:
        preds.append(_sender_pred("c", *sender))
        if subject is not None:
            preds.append(_subject_pred("c", *subject))
    if gate:
        preds.append("c.store_id NOT IN (SELECT store_id FROM local_message_actions)")
    where = " AND ".join(preds)
    return f"""WITH {_scope_ctes(pattern, source_table)},
cand AS (SELECT c.* FROM scope c WHERE {where}),
src AS (SELECT store_id, count(*) AS n FROM mailboxes WHERE account_number = {account} AND name = {_q(source)} GROUP BY 1),
dst AS (SELECT store_id, min(mailbox_id) AS id FROM mailboxes
        WHERE account_number = {account} AND name = {_q(destination)} GROUP BY 1),
decided AS (
  SELECT c.store_id, c.message_id, c.mailbox_id AS from_mailbox_id,
    CASE WHEN src.n IS NULL OR dst.id IS NULL THEN 'failed'
         WHEN b.account_number = {account} AND b.name = {_q(source)} THEN 'moved'
         ELSE 'skipped' END AS status,
    dst.id AS dest_id,
    ((row_number() OVER (PARTITION BY c.store_id ORDER BY c.message_id) - 1) // 50 + 1)::BIGINT AS batch_no
  FROM cand c JOIN mailboxes b ON b.store_id = c.store_id AND b.mailbox_id = c.mailbox_id
  LEFT JOIN src ON src.store_id = c.store_id LEFT JOIN dst ON dst.store_id = c.store_id)
SELECT store_id, message_id, from_mailbox_id,
       CASE WHEN status = 'moved' THEN dest_id END AS to_mailbox_id, batch_no, status
FROM decided"""


DELETE_ACTIONS_SQL = _job_sql(sender=("like", "%example.com"))
DEDUPLICATE_ACTIONS_SQL = _job_sql()
MOVE_ACTIONS_SQL = _job_sql(sender=("equals", "alerts@shop.test"), destination="Archive")
MOVE_BY_DOMAIN_ACTIONS_SQL = _job_sql(sender=("like", "%shop.test"), destination="Receipts")
DELETE_BY_SENDER_AND_SUBJECT_ACTIONS_SQL = _job_sql(
    sender=("like", "%example.com"), subject=("like", "%Newsletter%")
)
DELETE_BY_SUBJECT_ONLY_ACTIONS_SQL = _job_sql(sender=("like", "%"), subject=("like", "%receipt%"))
DEDUPLICATE_SENT_ACTIONS_SQL = _job_sql(pattern="%Sent%", source="Sent Messages")

_MOVE_NO_GATE = _job_sql(sender=("equals", "alerts@shop.test"), destination="Archive", gate=False)

RESOLVE_TARGETS_SQL = f"""WITH a AS ({_MOVE_NO_GATE})
SELECT store_id, message_id, from_mailbox_id, to_mailbox_id, status FROM a"""

ASSIGN_BATCHES_SQL = f"""WITH a AS ({_job_sql(sender=("like", "%example.com"), gate=False)})
SELECT store_id, message_id, batch_no FROM a"""
BATCH_MANIFEST_SQL = f"""WITH a AS ({_job_sql(sender=("like", "%example.com"), gate=False)})
SELECT store_id, batch_no, count(*)::BIGINT AS n,
       string_agg(message_id::VARCHAR, ',' ORDER BY message_id) AS ids
FROM a GROUP BY 1, 2"""


def _snapshot_sql(actions_sql: str, source_table: str = "messages") -> str:
    return f"""WITH a AS ({actions_sql}), m AS (SELECT DISTINCT {_MSG_COLS} FROM {source_table})
SELECT m.store_id, m.message_id, m.global_message_id,
       coalesce(a.to_mailbox_id, m.mailbox_id) AS mailbox_id,
       m.sender_id, m.subject_id, m.date_received
FROM m LEFT JOIN a ON a.store_id = m.store_id AND a.message_id = m.message_id AND a.status = 'moved'"""


APPLY_MOVES_SQL = _snapshot_sql(_MOVE_NO_GATE)
DEDUPLICATE_SNAPSHOT_SQL = _snapshot_sql(DEDUPLICATE_ACTIONS_SQL)
WRITE_SNAPSHOT_SQL = _snapshot_sql(DELETE_ACTIONS_SQL)


def _preview_sql(actions_sql: str) -> str:
    return f"""WITH a AS ({actions_sql}),
b AS (SELECT store_id, batch_no, count(*) AS n FROM a GROUP BY 1, 2)
SELECT store_id, batch_no, n::BIGINT AS n,
       (sum(n) OVER (PARTITION BY store_id ORDER BY batch_no))::BIGINT AS running_total FROM b"""


DRY_RUN_PREVIEW_SQL = _preview_sql(DELETE_ACTIONS_SQL)
DEDUPLICATE_PREVIEW_SQL = _preview_sql(DEDUPLICATE_ACTIONS_SQL)
MOVE_PREVIEW_SQL = _preview_sql(MOVE_ACTIONS_SQL)

RUNNING_PROGRESS_SQL = f"""WITH a AS ({DELETE_ACTIONS_SQL}),
b AS (SELECT store_id, batch_no, count(*) FILTER (WHERE status = 'moved') AS moved FROM a GROUP BY 1, 2),
t AS (SELECT store_id, count(*) AS total FROM a GROUP BY 1)
SELECT b.store_id, b.batch_no, b.moved::BIGINT AS moved,
       (sum(b.moved) OVER (PARTITION BY b.store_id ORDER BY b.batch_no))::BIGINT AS running_moved,
       t.total::BIGINT AS total
FROM b JOIN t USING (store_id)"""


def _summary_sql(actions_sql: str) -> str:
    return f"""WITH a AS ({actions_sql}),
c AS (SELECT store_id, count(*) AS matched, count(*) FILTER (WHERE status = 'moved') AS moved,
        count(*) FILTER (WHERE status = 'skipped') AS skipped,
        count(*) FILTER (WHERE status = 'failed') AS failed FROM a GROUP BY 1),
blocked AS (SELECT DISTINCT store_id FROM local_message_actions)
SELECT u.store_id,
  CASE WHEN u.store_id IN (SELECT store_id FROM blocked) THEN 'blocked'
       WHEN coalesce(c.matched, 0) = 0 THEN 'no_matches' ELSE 'done' END AS outcome,
  coalesce(c.matched, 0)::BIGINT AS matched, coalesce(c.moved, 0)::BIGINT AS moved,
  coalesce(c.skipped, 0)::BIGINT AS skipped, coalesce(c.failed, 0)::BIGINT AS failed
FROM {_STORES3} u LEFT JOIN c USING (store_id)"""


RUN_SUMMARY_SQL = _summary_sql(DELETE_ACTIONS_SQL)
DEDUPLICATE_SUMMARY_SQL = _summary_sql(DEDUPLICATE_ACTIONS_SQL)
MOVE_SUMMARY_SQL = _summary_sql(MOVE_ACTIONS_SQL)

SNAPSHOT_DIFF_SQL = f"""WITH a AS ({DELETE_ACTIONS_SQL}), m AS (SELECT DISTINCT {_MSG_COLS} FROM messages)
SELECT a.store_id, a.message_id, m.mailbox_id AS old_mailbox_id, a.to_mailbox_id AS new_mailbox_id
FROM a JOIN m USING (store_id, message_id)
WHERE a.status = 'moved' AND m.mailbox_id IS DISTINCT FROM a.to_mailbox_id"""

AUDIT_RECONCILE_SQL = f"""WITH a AS ({DELETE_ACTIONS_SQL}), m AS (SELECT DISTINCT {_MSG_COLS} FROM messages),
r AS (SELECT store_id, count(*) AS n FROM m GROUP BY 1),
mv AS (SELECT store_id, count(*) AS n FROM a WHERE status = 'moved' GROUP BY 1),
ch AS (SELECT a.store_id, count(*) AS n FROM a JOIN m USING (store_id, message_id)
       WHERE a.status = 'moved' AND m.mailbox_id IS DISTINCT FROM a.to_mailbox_id GROUP BY 1)
SELECT u.store_id, coalesce(r.n, 0)::BIGINT AS rows_before, coalesce(r.n, 0)::BIGINT AS rows_after,
  coalesce(mv.n, 0)::BIGINT AS moved_actions, coalesce(ch.n, 0)::BIGINT AS changed_rows,
  coalesce(mv.n, 0) = coalesce(ch.n, 0) AS consistent
FROM {_STORES} u LEFT JOIN r USING (store_id) LEFT JOIN mv USING (store_id) LEFT JOIN ch USING (store_id)"""

BLOCKED_STORE_BACKLOG_SQL = f"""WITH {_scope_ctes()},
p AS (SELECT store_id, count(*) AS pending FROM local_message_actions GROUP BY 1)
SELECT p.store_id, p.pending::BIGINT AS pending,
  (SELECT count(*) FROM scope c WHERE c.store_id = p.store_id
     AND {_sender_pred('c', 'like', '%example.com')})::BIGINT AS waiting
FROM p"""

STORE_OVERVIEW_SQL = f"""WITH {_scope_ctes()}
SELECT u.store_id,
  (SELECT count(*) FROM messages x WHERE x.store_id = u.store_id)::BIGINT AS rows,
  (SELECT count(*) FROM m WHERE m.store_id = u.store_id)::BIGINT AS messages,
  (SELECT count(*) FROM mailboxes b WHERE b.store_id = u.store_id)::BIGINT AS mailboxes,
  (SELECT count(*) FROM local_message_actions l WHERE l.store_id = u.store_id)::BIGINT AS pending,
  (SELECT count(*) FROM local_message_actions l WHERE l.store_id = u.store_id) > 0 AS blocked,
  (SELECT count(*) FROM scope c WHERE c.store_id = u.store_id)::BIGINT AS in_scope,
  (SELECT count(*) FROM scope c WHERE c.store_id = u.store_id AND {_surplus_pred('c')})::BIGINT AS surplus
FROM {_STORES3} u"""


# ------------------------------------------------------------------ data quality

_M_DISTINCT = f"m AS (SELECT DISTINCT {_MSG_COLS} FROM messages)"

VALIDATE_MAIL_TABLES_SQL = f"""WITH {_M_DISTINCT},
p AS (
  SELECT 'messages' AS table_name, store_id, 'repeated_row' AS problem,
         count(*) - count(DISTINCT message_id) AS rows FROM messages GROUP BY store_id
  UNION ALL SELECT 'messages', store_id, 'null_global_message_id', count(*) FILTER (WHERE global_message_id IS NULL) FROM m GROUP BY 2
  UNION ALL SELECT 'messages', store_id, 'empty_global_message_id', count(*) FILTER (WHERE global_message_id = '') FROM m GROUP BY 2
  UNION ALL SELECT 'messages', store_id, 'null_mailbox', count(*) FILTER (WHERE mailbox_id IS NULL) FROM m GROUP BY 2
  UNION ALL SELECT 'messages', store_id, 'dangling_mailbox', count(*) FILTER (WHERE mailbox_id IS NOT NULL AND NOT EXISTS (
      SELECT 1 FROM mailboxes b WHERE b.store_id = m.store_id AND b.mailbox_id = m.mailbox_id)) FROM m GROUP BY 2
  UNION ALL SELECT 'messages', store_id, 'null_sender', count(*) FILTER (WHERE sender_id IS NULL) FROM m GROUP BY 2
  UNION ALL SELECT 'messages', store_id, 'dangling_sender', count(*) FILTER (WHERE sender_id IS NOT NULL AND NOT EXISTS (
      SELECT 1 FROM addresses a WHERE a.store_id = m.store_id AND a.address_id = m.sender_id)) FROM m GROUP BY 2
  UNION ALL SELECT 'messages', store_id, 'null_subject', count(*) FILTER (WHERE subject_id IS NULL) FROM m GROUP BY 2
  UNION ALL SELECT 'messages', store_id, 'dangling_subject', count(*) FILTER (WHERE subject_id IS NOT NULL AND NOT EXISTS (
      SELECT 1 FROM subjects s WHERE s.store_id = m.store_id AND s.subject_id = m.subject_id)) FROM m GROUP BY 2
  UNION ALL SELECT 'messages', store_id, 'null_date', count(*) FILTER (WHERE date_received IS NULL) FROM m GROUP BY 2
  UNION ALL SELECT 'mailboxes', store_id, 'null_url', count(*) FILTER (WHERE url IS NULL) FROM mailboxes GROUP BY 2
  UNION ALL SELECT 'mailboxes', store_id, 'null_name', count(*) FILTER (WHERE name IS NULL) FROM mailboxes GROUP BY 2
  UNION ALL SELECT 'mailboxes', b.store_id, 'ambiguous_name', count(*) FROM mailboxes b
      WHERE b.account_number IS NOT NULL AND b.name IS NOT NULL AND (
        SELECT count(*) FROM mailboxes o WHERE o.store_id = b.store_id
          AND o.account_number = b.account_number AND o.name = b.name) > 1 GROUP BY 2
  UNION ALL SELECT 'addresses', store_id, 'null_address', count(*) FILTER (WHERE address IS NULL) FROM addresses GROUP BY 2
  UNION ALL SELECT 'addresses', store_id, 'blank_address', count(*) FILTER (WHERE trim(address, ' \t\n\r' || chr(11) || chr(12) || chr(160) || chr(12288)) = '') FROM addresses GROUP BY 2
  UNION ALL SELECT 'subjects', store_id, 'null_subject', count(*) FILTER (WHERE subject IS NULL) FROM subjects GROUP BY 2)
SELECT table_name, store_id, problem, rows::BIGINT AS rows FROM p WHERE rows > 0"""

ORPHAN_REFERENCES_SQL = f"""WITH {_M_DISTINCT}
SELECT store_id, message_id, 'mailbox' AS reference, mailbox_id AS missing_id FROM m
WHERE mailbox_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM mailboxes b WHERE b.store_id = m.store_id AND b.mailbox_id = m.mailbox_id)
UNION ALL
SELECT store_id, message_id, 'sender', sender_id FROM m
WHERE sender_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM addresses a WHERE a.store_id = m.store_id AND a.address_id = m.sender_id)
UNION ALL
SELECT store_id, message_id, 'subject', subject_id FROM m
WHERE subject_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM subjects s WHERE s.store_id = m.store_id AND s.subject_id = m.subject_id)"""

_TRIM_WS = "' \t\n\r' || chr(11) || chr(12) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)"

ADDRESS_VARIANTS_SQL = f"""WITH {_M_DISTINCT},
n AS (SELECT store_id, address_id, address, lower(trim(address, {_TRIM_WS})) AS normal
      FROM addresses WHERE address IS NOT NULL),
g AS (SELECT store_id, normal, count(DISTINCT address) AS variants FROM n GROUP BY 1, 2 HAVING count(DISTINCT address) >= 2)
SELECT g.store_id, g.normal, g.variants::BIGINT AS variants,
  (SELECT count(*) FROM m WHERE m.store_id = g.store_id AND m.sender_id IN (
     SELECT address_id FROM n WHERE n.store_id = g.store_id AND n.normal = g.normal))::BIGINT AS messages
FROM g"""

SENDER_DOMAIN_COUNTS_SQL = f"""WITH {_M_DISTINCT},
d AS (SELECT m.store_id,
        CASE WHEN strpos(a.address, '@') > 0
             THEN lower(trim(regexp_extract(a.address, '@([^@]*)$', 1), {_TRIM_WS})) END AS domain
      FROM m LEFT JOIN addresses a ON a.store_id = m.store_id AND a.address_id = m.sender_id)
SELECT store_id, domain, count(*)::BIGINT AS messages FROM d GROUP BY 1, 2"""

AMBIGUOUS_MAILBOX_NAMES_SQL = """SELECT store_id, account_number, name, count(*)::BIGINT AS folders,
  min(mailbox_id) AS min_mailbox_id, max(mailbox_id) AS max_mailbox_id
FROM mailboxes WHERE account_number IS NOT NULL AND name IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) >= 2"""

MAILBOX_NAME_RESOLUTION_SQL = """WITH best AS (
  SELECT b.store_id, b.mailbox_id, a.account_number, a.url_prefix,
         row_number() OVER (PARTITION BY b.store_id, b.mailbox_id ORDER BY length(a.url_prefix) DESC) AS r
  FROM mailboxes b JOIN accounts a ON a.store_id = b.store_id AND starts_with(b.url, a.url_prefix)),
d AS (
  SELECT b.store_id, b.mailbox_id, b.account_number AS stored_account, b.name AS stored_name,
    x.account_number AS account_number,
    CASE WHEN x.url_prefix IS NOT NULL THEN substr(b.url, length(x.url_prefix) + 1)
         WHEN starts_with(b.url, 'local:///') THEN substr(b.url, 10) END AS raw_name
  FROM mailboxes b LEFT JOIN (SELECT * FROM best WHERE r = 1) x USING (store_id, mailbox_id))
SELECT store_id, mailbox_id, account_number::INTEGER AS account_number, url_decode(raw_name) AS name,
  (account_number IS NOT DISTINCT FROM stored_account) AND (url_decode(raw_name) IS NOT DISTINCT FROM stored_name) AS agrees
FROM d"""

ESTIMATE_DISTINCT_EXACT_SQL = """SELECT store_id, count(DISTINCT global_message_id)::DOUBLE AS distinct_estimate,
  count(*) AS copies FROM messages GROUP BY 1"""

BATCH_ROUNDS_UNTIL_EMPTY_SQL = f"""WITH a AS ({DELETE_ACTIONS_SQL})
SELECT store_id, max(batch_no)::BIGINT AS rounds,
  count(*) FILTER (WHERE status = 'moved')::BIGINT AS moved,
  count(*) FILTER (WHERE status = 'skipped')::BIGINT AS skipped,
  count(*) FILTER (WHERE status = 'failed')::BIGINT AS failed
FROM a GROUP BY 1"""


# ------------------------------------------------------------------ saved rules

def _rule_like(value: str, pattern: str) -> str:
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return f"translate({value}, '{upper}', '{upper.lower()}') LIKE translate({pattern}, '{upper}', '{upper.lower()}')"


_RULE_STORES = """rs AS (
  SELECT r.*, s.store_id AS target_store FROM cleanup_rules r
  JOIN (SELECT DISTINCT store_id FROM mailboxes) s ON r.store_id IS NULL OR r.store_id = s.store_id
  UNION ALL
  SELECT r.*, r.store_id FROM cleanup_rules r
  WHERE r.store_id IS NOT NULL AND r.store_id NOT IN (SELECT store_id FROM mailboxes))"""

RULE_SANITY_CHECKS_SQL = f"""WITH {_RULE_STORES}
SELECT rs.rule_id, rs.target_store AS store_id,
  EXISTS (SELECT 1 FROM mailboxes b WHERE b.store_id = rs.target_store AND b.account_number = rs.account_number
          AND b.name = rs.source_mailbox) AS source_exists,
  EXISTS (SELECT 1 FROM mailboxes b WHERE b.store_id = rs.target_store AND b.account_number = rs.account_number
          AND b.name = rs.destination_mailbox) AS destination_exists,
  rs.source_mailbox = rs.destination_mailbox AS same_folder,
  EXISTS (SELECT 1 FROM mailboxes b WHERE b.store_id = rs.target_store AND b.account_number = rs.account_number
          AND b.name = rs.destination_mailbox AND {_rule_like('b.url', 'rs.mailbox_filter')}) AS destination_in_scope
FROM rs"""


def _rule_candidates_sql(gate: bool, jobs: tuple[str, ...]) -> str:
    gate_pred = "AND rs.target_store NOT IN (SELECT store_id FROM local_message_actions)" if gate else ""
    job_list = ", ".join(f"'{j}'" for j in jobs)
    return f"""WITH {_M_DISTINCT}, {_RULE_STORES},
r AS (SELECT * FROM rs WHERE job IN ({job_list}) {gate_pred}),
sc AS (SELECT r.rule_id, r.job, r.sender_filter, r.sender_match, r.subject_filter, r.use_subject_filter, m.*
       FROM r JOIN m ON m.store_id = r.target_store
       WHERE EXISTS (SELECT 1 FROM mailboxes b WHERE b.store_id = m.store_id AND b.mailbox_id = m.mailbox_id
                     AND {_rule_like('b.url', 'r.mailbox_filter')})),
c AS (
  SELECT sc.* FROM sc WHERE job = 'deduplicate' AND global_message_id IS NOT NULL AND EXISTS (
    SELECT 1 FROM sc o WHERE o.rule_id = sc.rule_id AND o.store_id = sc.store_id
      AND o.global_message_id = sc.global_message_id AND o.message_id < sc.message_id)
  UNION ALL
  SELECT sc.* FROM sc WHERE job <> 'deduplicate'
    AND EXISTS (SELECT 1 FROM addresses a WHERE a.store_id = sc.store_id AND a.address_id = sc.sender_id
                AND ((sc.sender_match = 'equals' AND a.address = sc.sender_filter)
                     OR (sc.sender_match = 'like' AND {_rule_like('a.address', 'sc.sender_filter')})))
    AND (NOT sc.use_subject_filter OR EXISTS (
         SELECT 1 FROM subjects s WHERE s.store_id = sc.store_id AND s.subject_id = sc.subject_id
           AND {_rule_like('s.subject', 'sc.subject_filter')})))"""


CLEANUP_RULES_PREVIEW_SQL = (
    _rule_candidates_sql(True, ("deduplicate", "delete", "move"))
    + "\nSELECT rule_id, store_id, count(*)::BIGINT AS candidates FROM c GROUP BY 1, 2"
)
RULE_OVERLAP_SQL = _rule_candidates_sql(False, ("delete", "move")) + """,
o AS (SELECT c.store_id, c.message_id, c.rule_id, r.priority FROM c JOIN cleanup_rules r USING (rule_id))
SELECT store_id, message_id, count(*)::BIGINT AS rules,
       arg_min(rule_id, priority::BIGINT * 1000000000 + rule_id) AS first_rule_id
FROM o GROUP BY 1, 2 HAVING count(*) >= 2"""

RULE_IMPACT_BY_FOLDER_SQL = _rule_candidates_sql(False, ("deduplicate", "delete", "move")) + """
SELECT c.rule_id, c.store_id, c.mailbox_id, b.url,
       coalesce(b.account_number = r.account_number AND b.name = r.source_mailbox, FALSE) AS meant,
       count(*)::BIGINT AS candidates
FROM c JOIN cleanup_rules r USING (rule_id) JOIN mailboxes b ON b.store_id = c.store_id AND b.mailbox_id = c.mailbox_id
GROUP BY ALL"""

FOLDER_AGE_PROFILE_SQL = f"""WITH {_M_DISTINCT}
SELECT m.store_id, m.mailbox_id, b.url, date_trunc('month', m.date_received)::DATE AS month, count(*)::BIGINT AS messages
FROM m JOIN mailboxes b ON b.store_id = m.store_id AND b.mailbox_id = m.mailbox_id GROUP BY 1, 2, 3, 4"""


# ------------------------------------------------------------------ scans, reruns and streams

SCAN_MESSAGES_SQL = f"SELECT {_MSG_COLS} FROM messages"

DELETE_RERUN_SUMMARY_SQL = _summary_sql(
    _job_sql(sender=("like", "%example.com"), source_table=f"({WRITE_SNAPSHOT_SQL})")
)

INCREMENTAL_SURPLUS_SQL = f"WITH {_scope_ctes()} SELECT c.store_id, c.message_id FROM scope c WHERE {_surplus_pred('c')}"

STREAMING_MAILBOX_COUNTS_SQL = f"""WITH {_M_DISTINCT}
SELECT store_id, mailbox_id, count(*)::BIGINT AS messages FROM m GROUP BY 1, 2"""

PENDING_ACTIONS_STREAM_SQL = """SELECT store_id, lower(action_type) AS action_kind, count(*)::BIGINT AS pending
FROM (SELECT DISTINCT * FROM local_message_actions) GROUP BY 1, 2"""

DRAIN_BACKLOG_SQL = f"""WITH a AS ({DELETE_ACTIONS_SQL})
SELECT store_id, message_id, from_mailbox_id, to_mailbox_id, status FROM a"""


# ------------------------------------------------------------------ filing, archiving and taking back

_READY = "store_id NOT IN (SELECT store_id FROM local_message_actions)"


def _first_fits(rules: str) -> str:
    """CTE ``best``: for each message and folder, the first rule that would move
    the message from there, if it lay there."""
    return f"""m AS (SELECT DISTINCT {_MSG_COLS} FROM messages WHERE {_READY}),
best AS (
  SELECT m.store_id, m.message_id, b.mailbox_id AS at_id, r.rule_id,
         (SELECT min(d.mailbox_id) FROM mailboxes d WHERE d.store_id = b.store_id AND d.account_number = r.account_number
            AND d.name = r.destination_mailbox) AS to_id
  FROM m JOIN mailboxes b ON b.store_id = m.store_id
  JOIN {rules} r ON (r.store_id IS NULL OR r.store_id = m.store_id) AND r.job IN ('delete', 'move') AND NOT r.dry_run
    AND r.source_mailbox <> r.destination_mailbox AND b.account_number = r.account_number AND b.name = r.source_mailbox
    AND {_rule_like('b.url', 'r.mailbox_filter')}
  JOIN addresses a ON a.store_id = m.store_id AND a.address_id = m.sender_id
    AND ((r.sender_match = 'equals' AND a.address = r.sender_filter)
         OR (r.sender_match = 'like' AND {_rule_like('a.address', 'r.sender_filter')}))
  LEFT JOIN subjects s ON s.store_id = m.store_id AND s.subject_id = m.subject_id
  WHERE (NOT r.use_subject_filter OR {_rule_like('s.subject', 'r.subject_filter')}) AND to_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY m.store_id, m.message_id, b.mailbox_id ORDER BY r.priority, r.rule_id) = 1)"""


FILE_ARRIVING_MAIL_SQL = f"""WITH {_first_fits("cleanup_rules")}
SELECT store_id, message_id, rule_id, at_id AS from_mailbox_id, to_id AS to_mailbox_id
FROM best JOIN m USING (store_id, message_id) WHERE m.mailbox_id = at_id"""

RUN_STORE_RULES_SQL = f"""WITH RECURSIVE {_first_fits("store_rules")},
way AS (
  SELECT store_id, message_id, mailbox_id AS first_id, mailbox_id AS now_id, [mailbox_id] AS seen, FALSE AS looped
  FROM m WHERE mailbox_id IS NOT NULL
  UNION ALL
  SELECT w.store_id, w.message_id, w.first_id, CASE WHEN list_contains(w.seen, b.to_id) THEN w.now_id ELSE b.to_id END,
         CASE WHEN list_contains(w.seen, b.to_id) THEN w.seen ELSE list_append(w.seen, b.to_id) END, list_contains(w.seen, b.to_id)
  FROM way w JOIN best b ON b.store_id = w.store_id AND b.message_id = w.message_id AND b.at_id = w.now_id WHERE NOT w.looped)
SELECT store_id, message_id, first_id AS from_mailbox_id, now_id AS to_mailbox_id, (len(seen) - 1)::BIGINT AS moves, looped
FROM way WHERE len(seen) > 1
QUALIFY row_number() OVER (PARTITION BY store_id, message_id ORDER BY len(seen) DESC, looped DESC) = 1"""

UNDO_OVERBROAD_DELETE_SQL = f"""WITH a AS ({DELETE_ACTIONS_SQL}), m AS (SELECT DISTINCT {_MSG_COLS} FROM messages)
SELECT a.store_id, a.message_id, a.to_mailbox_id AS from_mailbox_id, a.from_mailbox_id AS to_mailbox_id
FROM a JOIN m USING (store_id, message_id) WHERE a.status = 'moved' AND NOT {_subject_pred("m", "like", "%Newsletter%")}"""

ARCHIVE_OLD_MAIL_SQL = f"""WITH {_scope_ctes()},
decided AS (
  SELECT c.store_id, c.message_id, c.mailbox_id AS from_mailbox_id, b.name,
    (SELECT min(d.mailbox_id) FROM mailboxes d WHERE d.store_id = b.store_id AND d.account_number = b.account_number
       AND d.name = 'Archive') AS dest_id,
    ((row_number() OVER (PARTITION BY c.store_id ORDER BY c.message_id) - 1) // 50 + 1)::BIGINT AS batch_no
  FROM scope c JOIN mailboxes b USING (store_id, mailbox_id)
  WHERE c.date_received < TIMESTAMP '2020-01-01 00:00:00' AND c.{_READY})
SELECT store_id, message_id, from_mailbox_id, CASE WHEN name IN ('INBOX', 'Inbox') THEN dest_id END AS to_mailbox_id, batch_no,
  CASE WHEN dest_id IS NULL THEN 'failed' WHEN name IN ('INBOX', 'Inbox') THEN 'moved' ELSE 'skipped' END AS status
FROM decided"""

_PERSONS = f"persons AS (SELECT store_id, address_id, lower(trim(address, {_TRIM_WS})) AS person FROM addresses WHERE address IS NOT NULL)"
_SENT = "name IN ('Sent Messages', 'Sent Items')"

DELETE_NEWSLETTERS_SPARING_CONTACTS_SQL = f"""WITH {_PERSONS},
contacts AS (
  SELECT DISTINCT p.store_id, p.person FROM recipients t JOIN messages m USING (store_id, message_id)
  JOIN mailboxes b ON b.store_id = m.store_id AND b.mailbox_id = m.mailbox_id AND b.{_SENT}
  JOIN persons p ON p.store_id = t.store_id AND p.address_id = t.address_id),
spared AS (SELECT p.store_id, p.address_id FROM persons p JOIN contacts USING (store_id, person)),
strange AS (
  SELECT m.* FROM messages m JOIN persons p ON p.store_id = m.store_id AND p.address_id = m.sender_id
  WHERE NOT EXISTS (SELECT 1 FROM spared s WHERE s.store_id = m.store_id AND s.address_id = m.sender_id))
{_job_sql(sender=("like", "%"), subject=("like", "%Newsletter%"), source_table="strange").replace("WITH ", ", ", 1)}"""

CORRESPONDENTS_SQL = f"""WITH {_PERSONS},
m AS (SELECT DISTINCT m.store_id, m.message_id, m.sender_id, EXISTS (
        SELECT 1 FROM mailboxes b WHERE b.store_id = m.store_id AND b.mailbox_id = m.mailbox_id AND b.{_SENT}) AS outgoing
      FROM messages m),
sent_by AS (SELECT m.store_id, m.message_id, p.person, m.outgoing FROM m
            JOIN persons p ON p.store_id = m.store_id AND p.address_id = m.sender_id),
sent_to AS (SELECT DISTINCT m.store_id, m.message_id, p.person, m.outgoing FROM m JOIN recipients t USING (store_id, message_id)
            JOIN persons p ON p.store_id = t.store_id AND p.address_id = t.address_id),
counts AS (
  SELECT store_id, person, 'received' AS kind FROM sent_by WHERE NOT outgoing
  UNION ALL SELECT store_id, person, 'written' FROM sent_to WHERE outgoing
  UNION ALL SELECT store_id, person, 'to_self' FROM sent_to SEMI JOIN sent_by USING (store_id, message_id, person))
SELECT store_id, person AS address, count(*) FILTER (kind = 'received') AS received, count(*) FILTER (kind = 'written') AS written,
  count(*) FILTER (kind = 'to_self') AS to_self,
  (SELECT count(DISTINCT a.address) FROM addresses a JOIN persons p USING (store_id, address_id)
   WHERE p.store_id = counts.store_id AND p.person = counts.person) AS spellings
FROM counts GROUP BY store_id, person"""

SUGGEST_FILING_RULES_SQL = f"""WITH m AS (SELECT DISTINCT {_MSG_COLS} FROM messages),
named AS (
  SELECT m.store_id, b.account_number, a.address, b.name FROM m JOIN mailboxes b USING (store_id, mailbox_id)
  JOIN addresses a ON a.store_id = m.store_id AND a.address_id = m.sender_id
  WHERE a.address IS NOT NULL AND b.account_number IS NOT NULL AND b.name IS NOT NULL),
waits AS (SELECT store_id, account_number, address, count(*) AS waiting FROM named WHERE name IN ('INBOX', 'Inbox') GROUP BY ALL),
filed AS (
  SELECT store_id, account_number, address, name AS destination, count(*) AS filed FROM named
  WHERE name NOT IN ('INBOX', 'Inbox', 'Sent Messages', 'Sent Items', 'Drafts') GROUP BY store_id, account_number, address, name
  QUALIFY row_number() OVER (PARTITION BY store_id, account_number, address ORDER BY count(*) DESC, name) = 1)
SELECT * FROM filed JOIN waits USING (store_id, account_number, address)"""

_AFTER_DEDUPLICATE = f"({DEDUPLICATE_SNAPSHOT_SQL})"
_THEN_DELETE = _job_sql(sender=("like", "%example.com"), source_table=_AFTER_DEDUPLICATE)
_AFTER_DELETE = f"({_snapshot_sql(_THEN_DELETE, _AFTER_DEDUPLICATE)})"
_THEN_MOVE = _job_sql(sender=("equals", "alerts@shop.test"), destination="Archive", source_table=_AFTER_DELETE)

PUBLISH_CLEANUP_VERSIONS_SQL = "\nUNION ALL ".join(
    f"SELECT store_id, message_id, {version} AS version, from_mailbox_id, to_mailbox_id FROM ({actions}) WHERE status = 'moved'"
    for version, actions in enumerate((DEDUPLICATE_ACTIONS_SQL, _THEN_DELETE, _THEN_MOVE), 1)
)
