"""Reading and writing the mail tables."""

from mailsift.sources.tables import (
    MAIL_TABLES,
    MailTables,
    SchemaMismatch,
    load_mail_tables,
    read_table,
    scan_mail_tables,
)

__all__ = [
    "MAIL_TABLES",
    "MailTables",
    "SchemaMismatch",
    "load_mail_tables",
    "read_table",
    "scan_mail_tables",
]
