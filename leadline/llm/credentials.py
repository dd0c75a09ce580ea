"""Finding and redacting credentials, in SQL alone.

A credential has up to three parts: an identifier, a secret and an endpoint. A strong rule's match
is reported wherever it stands. A weak rule's match, such as a user name, a host or a short
password, is common in harmless text. It is reported only if an interval join finds a complementary
part close by in the same paragraph: a secret for an identifier or endpoint, and one of those for a
secret.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import starmap
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, expr, length, when

from leadline.functions.sql import case_when, exprs, literal, record
from leadline.llm.corpus import TEXT
from leadline.llm.spans import span_gaps, slices, span
from leadline.operators.bloom import BloomFilter
from leadline.session import checkpoint


@dataclass(frozen=True)
class DetectionRule:
    """A kind of part. Its span is the pattern's one group, which has to end the match.

    Matches are leftmost and do not overlap. Those with too short a group are then dropped. A group
    that is wholly ``harmless``, by that pattern, is reported, but not redacted on its own evidence.
    """

    kind: str
    role: Literal["identifier", "secret", "endpoint", "scope", "value"]
    pattern: str
    min_length: int = 1
    strong: bool = False
    harmless: str | None = None


_ASSIGNMENT = r"""["']? *[:=] *["']?"""
_VALUE = r"([A-Za-z0-9+/_.=-]+)"
# A whole value is all between its quotes. Without any it goes on to white space, or to punctuation
# that ends a phrase or leads to another field.
_QUOTED_VALUE = "|".join(
    rf"(?<={quote})(?:[^{quote}\\\n]|\\.)++(?={quote})" for quote in "\"'"
)
_UNQUOTED_VALUE = r"""(?:[^\s"',;&]|["',;&]++(?=[^\s)\]}>])(?!\w++["']? *[:=]))++"""
_WHOLE_VALUE = rf"""({_QUOTED_VALUE}|(?!["']){_UNQUOTED_VALUE})"""
_BASE64 = "[A-Za-z0-9+/]"
_MIXED_CHARS_LOOKAHEAD = "".join(
    f"(?={_BASE64}*?[{needed}])" for needed in ("a-z", "A-Z", "0-9")
)
_ACCOUNT_KEYWORDS = (
    r"user(?:_?name)?|login|client_?id|account_?(?:id|name|sid)|access_?key(?:_?id)?"
)
_USERINFO = r"[^\s/:@]++"
_HOST = r"([A-Za-z0-9-]++\.[A-Za-z0-9.-]*[A-Za-z0-9](?::\d+)?)"

STRONG_RULES = (
    DetectionRule(
        "assign",
        "secret",
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT}{_VALUE}",
        12,
        True,
    ),
    DetectionRule("access", "identifier", r"(AKIA[A-Z0-9]{14,})", strong=True),
    DetectionRule(
        "hex",
        "secret",
        r"([0-9a-f]{16,})",
        strong=True,
        harmless=r"[0-9]+(e[0-9]{0,3})?",
    ),
)
WEAK_RULES = (
    DetectionRule(
        "key",
        "secret",
        rf"(?<![A-Za-z0-9+/.:])(?={_BASE64}{{32}}){_MIXED_CHARS_LOOKAHEAD}({_BASE64}++={{0,2}})",
    ),
    DetectionRule(
        "password",
        "secret",
        rf"(?i:password|passwd|pwd|secret){_ASSIGNMENT}(?!\[){_WHOLE_VALUE}",
        4,
    ),
    DetectionRule(
        "user",
        "identifier",
        rf"(?i:{_ACCOUNT_KEYWORDS}){_ASSIGNMENT}([A-Za-z0-9_.@-]+)",
        3,
    ),
    DetectionRule(
        "host", "endpoint", rf"(?i:host(?:name)?|server|endpoint){_ASSIGNMENT}{_HOST}"
    ),
    DetectionRule("url_user", "identifier", rf"://({_USERINFO})(?=:{_USERINFO}@)"),
    DetectionRule(
        "url_password", "secret", rf"://{_USERINFO}:({_USERINFO})(?=@)(?<!\])"
    ),
    DetectionRule("url_host", "endpoint", rf"://(?:{_USERINFO}:{_USERINFO}@)?{_HOST}"),
)
RULES = STRONG_RULES + WEAK_RULES

_PARAGRAPH_BREAK = DetectionRule("break", "scope", r"(\n[ \t\r]*+\n)")
_SECRET_VALUE = DetectionRule(
    "value",
    "value",
    rf"(?i:password|passwd|pwd|secret|token|api_?key){_ASSIGNMENT}{_WHOLE_VALUE}",
)
_FINDINGS_SCHEMA = """ARRAY<STRUCT<
    kind: STRING, start: INT, end: INT, linked_with: ARRAY<STRING>, match_start: INT>>"""


def scan_credentials(
    docs: DataFrame, rules: Sequence[DetectionRule] = RULES, reach: int = 200
) -> DataFrame:
    """Add ``findings``, replacing a column of that name: the reported parts of each text.

    A finding has its ``kind``, its ``start`` and exclusive ``end`` in code points, and the kinds
    that it is ``linked_with``: complementary parts at most ``reach`` characters away. Findings go
    by start, then in the order of the rules. A weak match with a strong one's span is left out.
    ``match_start`` is where the whole match begins, with any lead-in such as ``token=``.

    Every row is returned, repeated or not, and only its text is read. A null or empty text has no
    findings, a long one is scanned whole, and no rows give no rows. Rows that cannot hold a finding
    pass straight through; only the others are shuffled.
    """
    findings = f"coalesce(findings, CAST(array() AS {_FINDINGS_SCHEMA})) AS findings"
    return _scan(docs.drop("findings"), rules, reach).selectExpr("doc.*", findings)


def redact_credentials(
    docs: DataFrame,
    marker: str = "[REDACTED]",
    length_column: str | None = None,
    rules: Sequence[DetectionRule] = RULES,
    reach: int = 200,
) -> DataFrame:
    """The same rows and columns, with each run of findings in ``text`` replaced by the marker.

    A finding in the value of a password, token or key takes that whole value with it. A long plain
    number that is neither in such a value nor linked stays. ``length_column`` is set to the new
    text's length. A row with nothing to hide, as one with a null text, stays exactly as it is.
    """
    found = expr("size(hidden) > 0")
    scanned = _scan(docs, rules, reach).select("doc", "hidden", "doc.text")
    redacted = array_join(expr(slices(TEXT, span_gaps(TEXT, "hidden"))), marker)
    texts = scanned.withColumn("text", when(found, redacted).otherwise(col("text")))
    columns = {name: col("doc")[name] for name in docs.columns} | {"text": col("text")}
    if length_column:
        columns[length_column] = when(found, length("text")).otherwise(
            columns[length_column]
        )
    return texts.select(*(column.alias(name) for name, column in columns.items()))


def _scan(docs: DataFrame, rules: Sequence[DetectionRule], reach: int) -> DataFrame:
    """Each row as the struct ``doc``, with what ``_findings`` lists for it or else nulls.

    The patterns that pick out the suspect rows run over the corpus once. To leave these out of the
    other rows, they run again only on what passes a Bloom filter of the suspects' texts.
    """
    telling = (rule for rule in rules if rule.strong or rule.role == "secret")
    suspect = expr(
        " OR ".join(f"text RLIKE {literal(rule.pattern)}" for rule in telling)
    )
    rows = docs.selectExpr("struct(*) AS doc", f"{TEXT} AS text")
    held = checkpoint(
        rows.filter(suspect).selectExpr("doc", "monotonically_increasing_id() AS row")
    )
    texts = held.select("row", "doc.text").selectExpr("row", f"{TEXT} AS text")
    found = held.join(
        _build_findings(checkpoint(_parts(texts, rules)), reach), "row", "left"
    )
    others = rows.filter(~(BloomFilter(texts, ["text"]).may_hold() & suspect)).drop(
        "text"
    )
    return others.unionByName(found, allowMissingColumns=True)


def _parts(texts: DataFrame, rules: Sequence[DetectionRule]) -> DataFrame:
    """Every match with its span, its paragraph as ``scope``, and the last ``value`` begun."""
    matches = ", ".join(
        starmap(
            _rule_matches_expr, enumerate([*rules, _PARAGRAPH_BREAK, _SECRET_VALUE])
        )
    )
    end = "int(sum(advance) OVER (PARTITION BY row, rule ORDER BY n))"
    so_far = "OVER (PARTITION BY row ORDER BY start)"
    scope = f"count_if(role = 'scope') {so_far} AS scope"
    value = f"max(if(role = 'value', {span('start', 'end')}, NULL)) {so_far} AS value"
    return (
        texts.selectExpr("row", f"posexplode(concat({matches})) AS (n, found)")
        .select("row", "n", "found.*")
        .repartition("row")
        .selectExpr("*", f"{end} AS end")
        .filter("long_enough")
        .selectExpr("*", "end - size AS start", "end - match_size AS match_start")
        .selectExpr(
            "* EXCEPT (n, advance, size, match_size, long_enough)", scope, value
        )
        .filter("role NOT IN ('scope', 'value')")
    )


def _rule_matches_expr(number: int, rule: DetectionRule) -> str:
    """A rule's matches. SQL gives no offsets, so each says how far it ends after the one before."""
    up_to_each = (
        f"regexp_extract_all(text, {literal(rf'\G(?s:.*?)(?:{rule.pattern})')}, 0)"
    )
    wholes, groups = (
        f"regexp_extract_all(text, {literal(rule.pattern)}, {n})" for n in (0, 1)
    )
    lengths = record({"advance": "length(passed)", "whole": "length(whole)"})
    measured = f"zip_with({up_to_each}, {wholes}, (passed, whole) -> {lengths})"
    found = {
        "rule": literal(number),
        "kind": literal(rule.kind),
        "role": literal(rule.role),
        "strong": literal(rule.strong),
        "advance": "lengths.advance",
        "match_size": "lengths.whole",
        "size": "length(part)",
        "harmless": (
            f"part RLIKE {literal(f'^(?:{rule.harmless})$')}"
            if rule.harmless
            else "false"
        ),
        "long_enough": f"length(part) >= {rule.min_length}",
    }
    return f"zip_with({measured}, {groups}, (lengths, part) -> {record(found)})"


def _build_findings(parts: DataFrame, reach: int) -> DataFrame:
    """Link the parts, and list per ``row`` the reported ones and the spans to be ``hidden``.

    Intervals meet on the blocks of text that they touch, so a part is compared only with those
    near it however many a paragraph holds.
    """
    block = max(reach, 64)
    nearby = f"sequence(greatest(start - {reach}, 0) div {block}, (end + {reach}) div {block})"
    others = parts.selectExpr(
        "struct(*) AS other",
        f"explode(sequence(start div {block}, end div {block})) AS touched",
    )
    complements = expr(
        "row = other.row AND scope = other.scope AND block = touched"
        " AND (role = 'secret') <> (other.role = 'secret')"
        f" AND greatest(start - other.end, other.start - end) BETWEEN 0 AND {reach}"
    )
    shadowed = "bool_or(strong) OVER (PARTITION BY row, start, end)"
    in_order = "sort_array(collect_list(struct(start, rule, kind, end, linked_with, match_start)))"
    fields = ("kind", "start", "end", "linked_with", "match_start")
    finding = record({name: f"part.{name}" for name in fields})
    hidden = case_when(
        ("value.end > start", span("value.start", "greatest(end, value.end)")),
        ("NOT harmless OR size(linked_with) > 0", span("start", "end")),
    )
    findings = f"transform({in_order}, part -> {finding}) AS findings"
    return (
        parts.selectExpr("*", f"explode({nearby}) AS block")
        .join(others, complements, "left")
        .groupBy(*parts.columns)
        .agg(*exprs("sort_array(collect_set(other.kind)) AS linked_with"))
        .repartition("row")
        .selectExpr("*", f"{shadowed} AS shadowed")
        .filter("strong OR size(linked_with) > 0 AND NOT shadowed")
        .groupBy("row")
        .agg(*exprs(findings, f"collect_list({hidden}) AS hidden"))
    )
