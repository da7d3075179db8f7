"""Allow or block pages by URL in one scan, without a shuffle.

All rules are compiled into one bit-parallel automaton, which reads each canonical URL once. The
canonical form is the lowercased host and the path, without the scheme, query or fragment.
"""

import string
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.llm.corpus import pack_row, unpack_rows
from statloom.llm.shift_and import GlobAutomaton

ALLOW, BLOCK = "allow", "block"

# A starter blocklist for text corpora: gambling, pharmaceutical, adult, spam and
# advertising hosts, followed by account pages and non-text files.
BLOCKED_GLOBS = (
    "*casino*",
    "*poker*",
    "*betting*",
    "*-bets.*",
    "*pills*",
    "*viagra*",
    "adult-*",
    "*.adult-*",
    "*porn*",
    "*.xxx",
    "spam-*",
    "*.spam-*",
    "ads.*",
    "*.ads.*",
    "ads-*",
    "*.ads-*",
    "*/wp-admin/*",
    "*/login",
    "*/cart",
    "*/checkout",
    "*/*.exe",
    "*/*.zip",
    "*/*.jpg",
    "*/*.png",
    "*/*.gif",
    "*/*.mp?",
)

# Separates the host from the path in the canonical form. It cannot occur in either.
_SEPARATOR = "#"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_STATE_BYTES = 1 << 22


def with_url_verdicts(
    pages: DataFrame,
    site_rules: Mapping[str, str],
    glob_rules: Mapping[str, str],
    default: str = ALLOW,
) -> DataFrame:
    """Add ``host``, ``path``, the matched site ``rule`` or ``glob`` if any, and the ``verdict``.

    Both kinds of rules map to ``"allow"`` or ``"block"``. A site rule such as ``example.org/fr/``
    matches that host and its subdomains if the path starts with the rule's path. A glob is a
    pattern for the full host, optionally followed by one for the full path, as in
    ``*.example.*/*.pdf``. Site rules take precedence over globs, and longer rules over shorter
    ones; block rules win ties. If no rule matches, the verdict is ``default``.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased.
    The path extends from there to ``?`` or ``#``. Both are empty if the URL is NULL or has no
    ``://``, and an empty path does not match the prefix ``/``. URLs are never truncated, and each
    row is evaluated independently.
    """
    if invalid_verdicts := {*site_rules.values(), *glob_rules.values(), default} - {
        ALLOW,
        BLOCK,
    }:
        raise ValueError(
            f"A verdict is {ALLOW!r} or {BLOCK!r}, unlike {sorted(invalid_verdicts)}."
        )
    patterns, outcomes = [], []
    for kind, rules, expand in (
        ("rule", site_rules, _site_patterns),
        ("glob", glob_rules, _glob_patterns),
    ):
        for rule in sorted(
            rules, key=lambda rule: (-len(rule), rules[rule] != BLOCK, rule)
        ):
            for pattern in expand(*_split_rule(rule)):
                patterns.append(pattern)
                outcomes.append({kind: rule, "verdict": rules[rule]})
    automaton = GlobAutomaton.compile(patterns, _SEPARATOR)
    outcome_type = pa.struct(dict.fromkeys(("rule", "glob", "verdict"), pa.string()))
    outcome_lookup = pa.array([{"verdict": default}, *outcomes], outcome_type)

    @F.arrow_udf("rule string, glob string, verdict string")
    def classify_urls(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_size = max(_STATE_BYTES // automaton.initial.nbytes, 1)
        for urls in arrays:
            for start in range(0, len(urls), batch_size):
                yield outcome_lookup.take(
                    automaton.first_match(urls[start : start + batch_size]) + 1
                )

    url = F.coalesce(F.col("url"), F.lit(""))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed = pages.select(pack_row(), host.alias("host"), path.alias("path"))
    classified = parsed.withColumn(
        "outcome", classify_urls(F.concat_ws(_SEPARATOR, "host", "path"))
    )
    outcome_columns = {name: F.col("outcome")[name] for name in outcome_type.names}
    return unpack_rows(
        classified, host=F.col("host"), path=F.col("path"), **outcome_columns
    )


def _split_rule(rule: str) -> tuple[str, str]:
    host, slash, path = rule.partition("/")
    return host.translate(_LOWER_CASE), slash + path


def _site_patterns(host: str, path: str) -> list[str]:
    return [f"{subdomains}{host}{_SEPARATOR}{path}*" for subdomains in ("", "*.")]


def _glob_patterns(host: str, path: str) -> list[str]:
    return [f"{host}{_SEPARATOR}{path or '*'}"]
