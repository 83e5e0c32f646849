"""Cleanup rules: what to select and where it goes.

A rule names a scope (a LIKE pattern on folder URLs), for delete and move
jobs a sender test and an optional subject test, and the folders a client
would use: the *source* a message must be in to be moved and the
*destination*, both looked up by exact name within one account.
Deduplicate and delete rules send messages to the trash; move rules to any
named folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from mailsift.operators.selection import Equals, Like, Matcher

JOBS = ("deduplicate", "delete", "move")


class RuleRejected(ValueError):
    """A rule that must not run as given."""


@dataclass(frozen=True)
class Rule:
    job: str
    mailbox_like: str = "%INBOX%"
    sender: Matcher | None = None
    subject: Matcher | None = None
    source: str = "INBOX"
    destination: str = "Deleted Messages"
    account: int = 1
    dry_run: bool = False
    store_id: str | None = None  # restrict the rule to one store

    def validate(self) -> "Rule":
        """Raise ``RuleRejected`` for a rule that cannot run safely."""
        if self.job not in JOBS:
            raise RuleRejected(f"unknown job {self.job!r}")
        if self.job == "deduplicate":
            if self.sender is not None or self.subject is not None:
                raise RuleRejected("a deduplicate rule takes no sender or subject test")
        elif self.sender is None:
            raise RuleRejected(f"a {self.job} rule needs a sender test (use Like('%') for any sender)")
        if self.source == self.destination:
            raise RuleRejected(f"source and destination are both {self.source!r}")
        return self


# The three jobs as shipped: deduplicate the inbox scope into the trash,
# delete mail from '%example.com' senders, and file 'alerts@shop.test' mail
# into 'Archive'.
DEFAULT_DEDUPLICATE = Rule("deduplicate")
DEFAULT_DELETE = Rule("delete", sender=Like("%example.com"))
DEFAULT_MOVE = Rule("move", sender=Equals("alerts@shop.test"), destination="Archive")
