"""URL filtering with allow and block patterns, using an inverted index to avoid testing every rule on every URL.

Each rule is indexed by its literal token with the lowest frequency among the URLs. A URL's tokens are used to look up
candidate rules, and only those rules' regular expressions are evaluated.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    concat,
    explode,
    lit,
    regexp_extract,
    regexp_extract_all,
    translate,
)

from tracemill.llm.tasks import with_computed_columns
from tracemill.sources.tables import create_string_df

# Every task holds the index in memory, which takes about 100 MB at this size.
MAX_RULES = 250_000

_TOKEN = "[A-Za-z0-9]+"
_LITERAL_TOKEN = f"(?<![A-Za-z0-9*]){_TOKEN}(?![A-Za-z0-9*])"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True, slots=True)
class Rule:
    """A `pattern` such as ``example.com/de/``, ``example.com`` or ``ads.*/*/banner``, and its `verdict`.

    The part before the first slash fits a host and all its subdomains, and the rest fits the start of a path. A star
    stands for any text within its part. Of the rules that fit, the highest `priority` wins, then the longest pattern,
    then ``block``.
    """

    pattern: str
    verdict: str
    priority: int = 0

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A verdict is allow or block, not {self.verdict!r}.")

    def tokens(self) -> list[str]:
        """Return the tokens that every matching URL must contain.

        Tokens next to a wildcard or at the end of the path prefix are excluded, since they may be longer in the URL.
        """
        host, slash, path = self.pattern.partition("/")
        return re.findall(_LITERAL_TOKEN, _ascii_lower(host) + (slash and f"/{path}*"))


class RuleIndex:
    """Rules in precedence order, indexed by their rarest token. Rules with no literal token are always candidates."""

    def __init__(self, rules: Iterable[Rule], frequencies: Mapping[str, int]):
        precedence = sorted(
            {
                (rule.priority, len(rule.pattern), rule.verdict, rule.pattern)
                for rule in rules
            }
        )
        self.rules = [
            Rule(pattern, verdict, priority)
            for priority, _, verdict, pattern in reversed(precedence)
        ]
        self.filed: dict[str, list[int]] = defaultdict(list)
        for rule_id, rule in enumerate(self.rules):
            rarest_token = min(
                rule.tokens(),
                key=lambda token: (frequencies.get(token, 0), -len(token)),
                default="",
            )
            self.filed[rarest_token].append(rule_id)

    def candidates(self, address: str) -> list[Rule]:
        tokens = {"", *re.findall(_TOKEN, address)}
        rule_ids = [
            rule_id for token in tokens for rule_id in self.filed.get(token, ())
        ]
        return [self.rules[rule_id] for rule_id in sorted(rule_ids)]

    def winner(self, address: str) -> Rule | None:
        return next(
            (
                rule
                for rule in self.candidates(address)
                if _compile_rule_pattern(rule.pattern).match(address)
            ),
            None,
        )


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], default: str = "allow"
) -> DataFrame:
    """Classify each ``url``, adding ``host``, ``path``, ``rule`` (the highest-precedence match) and ``verdict``.

    Existing columns with these names are replaced. The host is ASCII-lowercased and keeps any port or user name. A URL
    that is null or has no ``://`` gets an empty host and path. ``rule`` holds the matched pattern; if nothing matches,
    it is null and the verdict is `default`. Rows are classified independently, including duplicates. Empty input
    produces empty output.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(
            f"{len(rules)} rules are more than the {MAX_RULES} that a task can hold."
        )
    host, path = (
        coalesce(regexp_extract("url", _HOST_AND_PATH, group), lit(""))
        for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed = pages.withColumns({"host": host, "path": path})
    address = concat("host", "path")
    index = RuleIndex(rules, count_token_frequencies(parsed, address, rules))

    def classify_batch(addresses: pa.Array) -> tuple[list, list]:
        matches = list(map(index.winner, addresses.to_pylist()))
        return [rule and rule.pattern for rule in matches], [
            rule.verdict if rule else default for rule in matches
        ]

    return with_computed_columns(
        parsed, [address], classify_batch, "rule string, verdict string"
    )


def count_token_frequencies(
    pages: DataFrame, address: Column, rules: Iterable[Rule]
) -> dict[str, int]:
    """Count the addresses that contain each rule token. The result has at most one entry per distinct rule token."""
    rule_tokens = create_string_df(
        pages.sparkSession, token={token for rule in rules for token in rule.tokens()}
    )
    tokens = explode(array_distinct(regexp_extract_all(address, lit(_TOKEN), 0)))
    counts = (
        pages.select(tokens.alias("token"))
        .join(broadcast(rule_tokens), "token")
        .groupBy("token")
        .count()
    )
    return dict(counts.collect())


@lru_cache(maxsize=50_000)
def _compile_rule_pattern(pattern: str) -> re.Pattern:
    host, slash, path = pattern.partition("/")
    subdomains = "" if host.startswith("*") else r"(?:[^/]*\.)?"
    host = "[^/]*".join(map(re.escape, _ascii_lower(host).split("*")))
    path = "/" + ".*".join(map(re.escape, path.split("*"))) if slash else r"(?:/|\Z)"
    return re.compile(subdomains + host + path, re.DOTALL)


def _ascii_lower(text: str) -> str:
    return text.encode().lower().decode()
