"""URL filtering with pattern rules indexed by their rarest literal token.

A rule is a regular expression over an address without scheme, query and
fragment (``host`` in lower case, then ``path``), together with the literal
tokens that any matching address must contain.  Each rule is filed under the
one of its tokens that the fewest addresses contain.  The tokens of an
address fetch candidate rules from that index, and only those candidates run
their regular expression.  Everything happens within the row, so no address
is shuffled, whatever its host's share of the table.

Rules come from Python or from a filter list in the syntax of ad blockers
(see ``filter_rule``).  The index travels with the query as a few constants,
some 100 bytes for each rule, so lists of tens of thousands of rules are fine.

Null addresses and those without ``://`` have an empty host and path.  Rows
are independent: repeated rows get repeated verdicts.  Of several matching
rules the first in order of preference wins: site rules before word rules,
longer site rules first, then exceptions of filter lists, then as given.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

#: Words that mark an address as unwanted when they stand alone in it.
BLOCKED_WORDS = ("ads", "adserver", "banner", "bets", "betting", "casino", "jackpot", "pills", "poker", "porn", "spam", "viagra")

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """``tokens`` may be empty; the rule is then tried on every address."""

    name: str
    action: str
    pattern: str
    tokens: tuple[str, ...]
    length: int = 0


def site_rule(action: str, site: str) -> UrlRule:
    """A rule for a host, all its subdomains and the paths that start as
    given, e.g. ``example.com/en/``.  ``site`` must contain a slash."""
    host, path = site.split("/", 1)
    site = f"{host.lower()}/{path}"
    literal = re.findall("[A-Za-z0-9]+(?=[^A-Za-z0-9])", site)  # a path may go on after the last one
    return UrlRule(site, action, rf"^(?:[^/]*\.)?{re.escape(site)}", tuple(t.lower() for t in literal), len(site))


def word_rule(action: str, word: str) -> UrlRule:
    """A rule for addresses in which ``word`` (letters and digits) stands
    alone, in any case."""
    return UrlRule(word, action, rf"(?i)(?:^|[^a-z0-9]){re.escape(word)}(?:$|[^a-z0-9])", (word.lower(),))


def filter_rule(line: str) -> UrlRule | None:
    """A rule from a line of a filter list; None for lines that don't judge
    addresses alone (comments, headers, page elements, regular expressions and rules with options).

    ``||`` stands for a host or one of its subdomains, ``*`` for any text,
    ``^`` for a separator or the end, and a ``|`` at the end for the end.
    Lines that start with ``@@`` are exceptions.  Case does not matter.
    """
    text = line.strip()
    action = ALLOW if text.startswith("@@") else BLOCK
    text = text.removeprefix("@@")
    if not text.strip("*^|") or text[0] in "![" or "$" in text or re.search("#[@?]?#", text) or re.match(r"/.*/$|\|(?!\|)", text):
        return None
    at_host, at_end = text.startswith("||"), text.endswith("|")
    body = text.removeprefix("||").removesuffix("|")
    meanings = {"*": ".*", "^": "(?:[^a-z0-9_.%-]|$)"}
    pattern = "".join(meanings.get(sign) or re.escape(sign) for sign in body)
    pattern = "(?is)" + r"^(?:[^/]*\.)?" * at_host + pattern + r"\z" * at_end
    # Only runs with a known border on both sides are whole tokens of an address.
    bordered = "/" * at_host + body + "/" * at_end
    tokens = re.findall("(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])", bordered.lower())
    return UrlRule(line.strip(), action, pattern, tuple(tokens), int(action == ALLOW))


def read_filter_list(lines: DataFrame) -> list[UrlRule]:
    """Rules from a table with one line of a filter list in each row (column
    ``value``, as ``spark.read.text`` gives it), without repeated ones."""
    found = (filter_rule(row.value) for row in lines.where("value is not null").select("value").distinct().orderBy("value").collect())
    return [rule for rule in found if rule]


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit("")), F.coalesce(path, F.lit(""))


def _tokens(address: Column) -> Column:
    return F.array_distinct(F.split(F.translate(address, _UPPER, _LOWER), "[^a-z0-9]+"))


def _strings(values: Sequence[str]) -> Column:
    """An array that is one constant in the plan, however long."""
    return F.split(F.lit("\0".join(values)), "\0")


def _numbers(values: Sequence[int]) -> Column:
    return (_strings([str(value) for value in values]) if values else F.array()).cast("array<int>")


def token_frequencies(addresses: DataFrame, tokens: Sequence[str]) -> dict[str, int]:
    """In how many rows of column ``address`` each of the given tokens
    occurs; at most one result row for each token reaches the driver."""
    wanted = addresses.sparkSession.range(1).select(F.explode(_strings(tokens)).alias("token"))
    found = addresses.select(F.explode(_tokens(F.col("address"))).alias("token")).join(wanted, "token")
    return {row.token: row["count"] for row in found.groupBy("token").count().collect()}


def _index(rules: Sequence[UrlRule], frequency: dict[str, int]) -> tuple[list[list[int]], list[int]]:
    """Hash buckets of rule numbers by rarest token, and the rules without one."""
    buckets: list[list[int]] = [[] for _ in range(1 << (2 * len(rules)).bit_length())]
    always = []
    for number, rule in enumerate(rules):
        if rule.tokens:
            rarest = min(rule.tokens, key=lambda token: (frequency.get(token, 0), token))
            buckets[zlib.crc32(rarest.encode()) % len(buckets)].append(number)
        else:
            always.append(number)
    return buckets, always


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], url_column: str = "url") -> DataFrame:
    """The rows with ``host``, ``path``, ``rule`` (name of the rule that
    decided, else null) and ``verdict`` (that rule's action, else ``allow``).
    Input columns of these names are replaced."""
    rules = sorted(rules, key=lambda rule: -rule.length)
    host, path = address_parts(F.col(url_column))
    address = F.concat("host", "path")
    parts = pages.select(host.alias("host"), path.alias("path")).select(address.alias("address"))
    buckets, always = _index(rules, token_frequencies(parts, sorted({t for rule in rules for t in rule.tokens})))

    filed = _numbers([number for bucket in buckets for number in bucket])
    starts = _numbers(list(accumulate(map(len, buckets), initial=0)))
    patterns = _strings([rule.pattern for rule in rules])

    def fetch(token: Column) -> Column:
        bucket = (F.crc32(token.cast("binary")) % len(buckets)).cast("int")
        return F.slice(filed, starts[bucket] + 1, starts[bucket + 1] - starts[bucket])

    fetched = F.flatten(F.transform(_tokens(address), fetch))
    matching = F.filter(
        F.array_distinct(F.concat(fetched, _numbers(always))), lambda number: F.regexp_like(address, patterns[number])
    )
    names, actions = _strings([rule.name for rule in rules]), _strings([rule.action for rule in rules])
    found = pages.withColumns({"host": host, "path": path}).withColumn("rule", F.array_min(matching))
    # Unlike square brackets, get() gives null for a null position.
    return found.withColumns({"verdict": F.coalesce(F.get(actions, "rule"), F.lit(ALLOW)), "rule": F.get(names, "rule")})
