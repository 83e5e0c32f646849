"""Every catalogue query against its reference SQL, run in DuckDB over the
same Parquet tables: the smallest scale and the copy with nulls, repeated
rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from mailsift.plans import catalog as c
from mailsift.plans import reference_sql as r
from mailsift.streaming import catalog as sc
from tests.oracle import compare, duckdb_over

PAIRS = {
    "scan_mail_tables": (c.scan_mail_tables, r.SCAN_MESSAGES_SQL),
    "validate_mail_tables": (c.validate_mail_tables, r.VALIDATE_MAIL_TABLES_SQL),
    "write_snapshot": (c.write_snapshot, r.WRITE_SNAPSHOT_SQL),
    "filter_mailbox": (c.filter_mailbox, r.FILTER_MAILBOX_SQL),
    "filter_sender_equals": (c.filter_sender_equals, r.FILTER_SENDER_EQUALS_SQL),
    "filter_sender_like": (c.filter_sender_like, r.FILTER_SENDER_LIKE_SQL),
    "filter_subject_like": (c.filter_subject_like, r.FILTER_SUBJECT_LIKE_SQL),
    "filter_subject_equals": (c.filter_subject_equals, r.FILTER_SUBJECT_EQUALS_SQL),
    "filter_custom": (c.filter_custom, r.FILTER_CUSTOM_SQL),
    "match_criteria": (c.match_criteria, r.MATCH_CRITERIA_SQL),
    "duplicate_groups": (c.duplicate_groups, r.DUPLICATE_GROUPS_SQL),
    "duplicate_members": (c.duplicate_members, r.DUPLICATE_MEMBERS_SQL),
    "duplicate_keepers": (c.duplicate_keepers, r.DUPLICATE_KEEPERS_SQL),
    "surplus_duplicates": (c.surplus_duplicates, r.SURPLUS_DUPLICATES_SQL),
    "sync_gate": (c.sync_gate, r.SYNC_GATE_SQL),
    "count_matches": (c.count_matches, r.COUNT_MATCHES_SQL),
    "count_duplicates": (c.count_duplicates, r.COUNT_DUPLICATES_SQL),
    "count_remaining": (c.count_remaining, r.COUNT_REMAINING_SQL),
    "next_batch": (c.next_batch, r.NEXT_BATCH_SQL),
    "assign_batches": (c.assign_batches_query, r.ASSIGN_BATCHES_SQL),
    "batch_manifest": (c.batch_manifest, r.BATCH_MANIFEST_SQL),
    "resolve_targets": (c.resolve_targets, r.RESOLVE_TARGETS_SQL),
    "apply_moves": (c.apply_moves, r.APPLY_MOVES_SQL),
    "dry_run_preview": (c.dry_run_preview, r.DRY_RUN_PREVIEW_SQL),
    "running_progress": (c.running_progress, r.RUNNING_PROGRESS_SQL),
    "run_summary": (c.run_summary, r.RUN_SUMMARY_SQL),
    "deduplicate_mailbox": (c.deduplicate_mailbox, r.DEDUPLICATE_ACTIONS_SQL),
    "delete_by_criteria": (c.delete_by_criteria, r.DELETE_ACTIONS_SQL),
    "move_by_criteria": (c.move_by_criteria, r.MOVE_ACTIONS_SQL),
    "move_by_domain": (c.move_by_domain, r.MOVE_BY_DOMAIN_ACTIONS_SQL),
    "delete_by_sender_and_subject": (c.delete_by_sender_and_subject, r.DELETE_BY_SENDER_AND_SUBJECT_ACTIONS_SQL),
    "delete_by_subject_only": (c.delete_by_subject_only, r.DELETE_BY_SUBJECT_ONLY_ACTIONS_SQL),
    "deduplicate_sent": (c.deduplicate_sent, r.DEDUPLICATE_SENT_ACTIONS_SQL),
    "deduplicate_preview": (c.deduplicate_preview, r.DEDUPLICATE_PREVIEW_SQL),
    "move_preview": (c.move_preview, r.MOVE_PREVIEW_SQL),
    "deduplicate_summary": (c.deduplicate_summary, r.DEDUPLICATE_SUMMARY_SQL),
    "move_summary": (c.move_summary, r.MOVE_SUMMARY_SQL),
    "deduplicate_snapshot": (c.deduplicate_snapshot, r.DEDUPLICATE_SNAPSHOT_SQL),
    "delete_rerun_summary": (c.delete_rerun_summary, r.DELETE_RERUN_SUMMARY_SQL),
    "rule_sanity_checks": (c.rule_sanity_checks, r.RULE_SANITY_CHECKS_SQL),
    "cleanup_rules_preview": (c.cleanup_rules_preview, r.CLEANUP_RULES_PREVIEW_SQL),
    "rule_overlap": (c.rule_overlap, r.RULE_OVERLAP_SQL),
    "mailbox_message_counts": (c.mailbox_message_counts, r.MAILBOX_MESSAGE_COUNTS_SQL),
    "top_senders_in_scope": (c.top_senders_in_scope, r.TOP_SENDERS_IN_SCOPE_SQL),
    "sender_domain_counts": (c.sender_domain_counts, r.SENDER_DOMAIN_COUNTS_SQL),
    "top_subjects": (c.top_subjects, r.TOP_SUBJECTS_SQL),
    "top_sender_subject_pairs": (c.top_sender_subject_pairs, r.TOP_SENDER_SUBJECT_PAIRS_SQL),
    "duplicate_counts_by_mailbox": (c.duplicate_counts_by_mailbox, r.DUPLICATE_COUNTS_BY_MAILBOX_SQL),
    "duplicate_copy_histogram": (c.duplicate_copy_histogram, r.DUPLICATE_COPY_HISTOGRAM_SQL),
    "self_mail_pairs": (c.self_mail_pairs, r.SELF_MAIL_PAIRS_SQL),
    "cross_account_duplicates": (c.cross_account_duplicates, r.CROSS_ACCOUNT_DUPLICATES_SQL),
    "store_overview": (c.store_overview, r.STORE_OVERVIEW_SQL),
    "orphan_references": (c.orphan_references, r.ORPHAN_REFERENCES_SQL),
    "mailbox_name_resolution": (c.mailbox_name_resolution, r.MAILBOX_NAME_RESOLUTION_SQL),
    "ambiguous_mailbox_names": (c.ambiguous_mailbox_names, r.AMBIGUOUS_MAILBOX_NAMES_SQL),
    "snapshot_diff": (c.snapshot_diff, r.SNAPSHOT_DIFF_SQL),
    "audit_reconcile": (c.audit_reconcile, r.AUDIT_RECONCILE_SQL),
    "address_variants": (c.address_variants, r.ADDRESS_VARIANTS_SQL),
    "trash_keeper_hazards": (c.trash_keeper_hazards, r.TRASH_KEEPER_HAZARDS_SQL),
    "blocked_store_backlog": (c.blocked_store_backlog, r.BLOCKED_STORE_BACKLOG_SQL),
    "batch_rounds_until_empty": (c.batch_rounds_until_empty, r.BATCH_ROUNDS_UNTIL_EMPTY_SQL),
    "incremental_surplus_duplicates": (sc.incremental_surplus_duplicates, r.INCREMENTAL_SURPLUS_SQL),
    "streaming_mailbox_counts": (sc.streaming_mailbox_counts, r.STREAMING_MAILBOX_COUNTS_SQL),
    "pending_actions_stream": (sc.pending_actions_stream, r.PENDING_ACTIONS_STREAM_SQL),
    "drain_backlog": (sc.drain_backlog, r.DRAIN_BACKLOG_SQL),
    "folder_age_profile": (c.folder_age_profile, r.FOLDER_AGE_PROFILE_SQL),
    "rule_impact_by_folder": (c.rule_impact_by_folder, r.RULE_IMPACT_BY_FOLDER_SQL),
    "file_arriving_mail": (sc.file_arriving_mail, r.FILE_ARRIVING_MAIL_SQL),
    "undo_overbroad_delete": (c.undo_overbroad_delete, r.UNDO_OVERBROAD_DELETE_SQL),
    "suggest_filing_rules": (c.suggest_filing_rules, r.SUGGEST_FILING_RULES_SQL),
    "archive_old_mail": (c.archive_old_mail, r.ARCHIVE_OLD_MAIL_SQL),
    "run_store_rules": (c.run_store_rules, r.RUN_STORE_RULES_SQL),
    "delete_newsletters_sparing_contacts": (
        c.delete_newsletters_sparing_contacts, r.DELETE_NEWSLETTERS_SPARING_CONTACTS_SQL),
    "publish_cleanup_versions": (c.publish_cleanup_versions, r.PUBLISH_CLEANUP_VERSIONS_SQL),
    "correspondents": (c.correspondents, r.CORRESPONDENTS_SQL),
}


def _folders():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        return []
    return [p for p in (os.path.join(root, "sf0.001"), os.path.join(root, "odd")) if os.path.isdir(p)]


@pytest.fixture(scope="module", params=_folders() or [None], ids=lambda p: os.path.basename(p) if p else "none")
def folder(request):
    if request.param is None:
        pytest.skip("TEST_DATA_DIR is not set")
    return request.param, duckdb_over(request.param)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_reference_sql(spark, folder, name):
    root, con = folder
    query, sql = PAIRS[name]
    ok, detail = compare(query(spark, root), con, sql)
    assert ok, f"{name} on {os.path.basename(root)}: {detail}"
