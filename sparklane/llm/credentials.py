"""Secret detection in text, using only built-in Spark functions.

Some strings are sensitive on their own. Many others, such as a random-looking token, a username or a host, are
harmless alone but form a working credential together. Each match therefore has a role, and a weak match is reported
only if its scope contains a complementary match: a secret needs an identifier or an endpoint, and either of those
needs a secret. A scope ends at a blank line or before a `[section]` header.

Matches are never compared pairwise. Each is checked against the minimum end and maximum start offsets of the
complementary matches in its scope, regardless of how many there are.
"""

import codecs
import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparklane.llm.frames import ROW_KEY, join_on_row_key, row_key, text_or_empty
from sparklane.storage.workspace import stage

MASK = "[SECRET]"

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


class CredentialRule(NamedTuple):
    """A detection rule. The reported span is capture `group` of `pattern`, which must end where the match ends.

    Matches are leftmost and don't overlap within a rule. A span shorter than `min_length` is dropped, but its match
    still consumes the text. Every match contains one of the `clues`, so the regex is skipped for texts with none.
    """

    name: str
    role: str
    pattern: str
    group: int = 0
    min_length: int = 1
    clues: tuple[str, ...] = ("",)


_ASSIGNMENT_OPERATOR_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNMENT_OPERATORS = (":", "=")
_TOKEN_CHAR = "[A-Za-z0-9+/_-]"

_ASSIGNMENT_PATTERN = rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR_PATTERN}([A-Za-z0-9+/_.=-]+)"
_RANDOM_TOKEN_PATTERN = (
    rf"(?<!{_TOKEN_CHAR})(?={_TOKEN_CHAR}{{24}})"
    rf"(?={_TOKEN_CHAR}*?[0-9])(?={_TOKEN_CHAR}*?[a-z])(?={_TOKEN_CHAR}*?[A-Z]){_TOKEN_CHAR}+={{0,2}}"
)
_PASSPHRASE_PATTERN = rf"""(?i)(?<![a-z])(?:pwd|pass|passphrase|password|passwd){_ASSIGNMENT_OPERATOR_PATTERN}([^\s"';,]+)"""
_ACCOUNT_PATTERN = rf"(?i)(?<![a-z])(?:user(?:_?name|_?id)?|uid|login|(?:client|account|key|app)_?id){_ASSIGNMENT_OPERATOR_PATTERN}([\w.@-]*\w)"
_URL_PATTERN = r"""(?<![a-z0-9+])[a-z][a-z0-9+]{1,15}+://[^\s"'<>;,]*[\w/]"""
_HOST_PATTERN = rf"(?i)(?<![a-z])(?:host(?:name)?|server|endpoint){_ASSIGNMENT_OPERATOR_PATTERN}([\w.:-]++)(?!//)"

# Rules whose matches are always reported.
STRONG_RULES = (
    CredentialRule(
        "assign",
        SECRET,
        _ASSIGNMENT_PATTERN,
        group=2,
        min_length=8,
        clues=_ASSIGNMENT_OPERATORS,
    ),
    CredentialRule(
        "access", IDENTIFIER, "AKIA[A-Z0-9]+", min_length=16, clues=("AKIA",)
    ),
    CredentialRule("hex", SECRET, "[0-9a-f]{32,}"),
)

# Rules whose matches are reported only if the same scope contains a complementary match.
WEAK_RULES = (
    CredentialRule(
        "random_token", SECRET, _RANDOM_TOKEN_PATTERN, clues=tuple(string.digits)
    ),
    CredentialRule(
        "passphrase",
        SECRET,
        _PASSPHRASE_PATTERN,
        group=1,
        min_length=4,
        clues=_ASSIGNMENT_OPERATORS,
    ),
    CredentialRule(
        "account",
        IDENTIFIER,
        _ACCOUNT_PATTERN,
        group=1,
        min_length=3,
        clues=_ASSIGNMENT_OPERATORS,
    ),
    CredentialRule("url", ENDPOINT, _URL_PATTERN, clues=("://",)),
    CredentialRule(
        "host",
        ENDPOINT,
        _HOST_PATTERN,
        group=1,
        min_length=4,
        clues=_ASSIGNMENT_OPERATORS,
    ),
)

RULES = STRONG_RULES + WEAK_RULES

_SCOPE_END_RULE = CredentialRule(
    "scope_end", "", r"\n[ \t\r]*+(?:\n|(?=\[[^\]\n]{1,80}\]))"
)
_SECRETS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"


def find_secrets(docs: DataFrame, whole_assignments: bool = False) -> DataFrame:
    """Add a `secrets` column with each reported match's `kind`, `start` and `end`, sorted by start, then `RULES` order.

    Offsets are zero-based code point positions with an exclusive end. Matches in a scope complement each other at any
    distance unless they overlap. A weak match with the same span as a strong one is dropped as a duplicate. Null or
    empty text has no secrets, and each input row is returned exactly once, even if its id is null or duplicated.

    An 'assign' span covers only the value, which is what needs masking. With `whole_assignments`, it starts at the
    key name instead. The same matches are reported either way.
    """
    join_key = row_key(text_or_empty())
    reported_spans = stage(
        _filter_reportable_spans(_find_candidate_spans(docs, join_key))
    )
    if whole_assignments:
        reported_spans = reported_spans.withColumn(
            "start", F.expr(f"IF(kind_no < {len(STRONG_RULES)}, match_start, start)")
        )
    sorted_spans = F.array_sort(F.collect_list(F.struct("start", "kind_no", "end")))
    rule_names = F.lit([rule.name for rule in RULES])
    secrets = F.transform(
        sorted_spans,
        lambda span: F.struct(rule_names[span["kind_no"]], span["start"], span["end"]),
    )
    joined = join_on_row_key(
        docs,
        join_key,
        reported_spans.groupBy(ROW_KEY).agg(
            secrets.cast(_SECRETS_SCHEMA).alias("secrets")
        ),
    )
    return joined.withColumn("secrets", F.coalesce("secrets", F.array()))


def redact_secrets(text: Column, secrets: Column, mask: str = MASK) -> Column:
    """Replace each run of overlapping or adjacent `secrets` with a single `mask`. Null text stays null.

    The cost scales with the text length plus the number of secrets, not with their product.
    """
    # With starts and ends sorted independently, a gap occurs exactly where a start is greater than the previous end.
    gaps = F.arrays_zip(
        F.array_prepend(F.sort_array(secrets["end"]), 0).alias("start"),
        F.concat(F.sort_array(secrets["start"]), F.array(F.length(text))).alias("end"),
    )
    unmasked_spans = F.filter(
        gaps,
        lambda gap, index: (gap["end"] > gap["start"]) | index.isin(0, F.size(secrets)),
    )
    return F.when(
        F.size(secrets) > 0, F.array_join(_extract_spans(text, unmasked_spans), mask)
    ).otherwise(text)


def _extract_spans(text: Column, spans: Column) -> Column:
    """Extract each span's text. UTF-32 allows random access, whereas UTF-8 needs a scan from the start per span."""

    def decode_span(utf32: Column, span: Column) -> Column:
        byte_start = (span["start"] * 4 + 1).cast("int")
        byte_length = ((span["end"] - span["start"]) * 4).cast("int")
        return F.decode(
            F.concat(
                F.lit(codecs.BOM_UTF32_BE), F.substr(utf32, byte_start, byte_length)
            ),
            "UTF-32",
        )

    # Bind the encoded text to a lambda argument so it is encoded once rather than once per span.
    return F.transform(
        F.array(F.encode(text, "UTF-32")),
        lambda utf32: F.transform(spans, lambda s: decode_span(utf32, s)),
    )[0]


def _find_matches(text: Column, rule_no: int, rule: CredentialRule) -> Column:
    """Return each match's full length (`whole`), span `length` and distance from the previous end (`advance`)."""
    pattern = F.lit(rule.pattern)
    segments = F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("whole"),
        F.regexp_extract_all(text, pattern, rule.group).alias("span"),
    )

    def build_match_struct(segment: Column, match_no: Column) -> Column:
        advance = F.length(segment["gap"]) + F.length(segment["whole"])
        fields = F.struct(
            F.lit(rule_no),
            match_no,
            advance,
            F.length(segment["whole"]),
            F.length(segment["span"]),
        )
        return fields.cast(
            "struct<kind_no: int, match_no: int, advance: int, whole: int, length: int>"
        )

    matches = F.filter(segments, lambda segment: segment["whole"].isNotNull())
    passes_prefilter = F.exists(
        F.lit(list(rule.clues)), lambda substring: text.contains(substring)
    )
    return F.when(
        passes_prefilter & text.rlike(rule.pattern),
        F.transform(matches, build_match_struct),
    ).otherwise(F.array())


def _find_candidate_spans(docs: DataFrame, join_key: Column) -> DataFrame:
    rules = (*RULES, _SCOPE_END_RULE)
    texts = docs.select(join_key.alias(ROW_KEY), text_or_empty().alias("text"))
    match_array = F.concat(
        *(
            _find_matches(F.col("text"), rule_no, rule)
            for rule_no, rule in enumerate(rules)
        )
    )
    matches = (
        texts.select(ROW_KEY, F.inline(match_array)).distinct().repartition(ROW_KEY)
    )

    end_offset = F.sum("advance").over(
        Window.partitionBy(ROW_KEY, "kind_no").orderBy("match_no")
    )
    spans = matches.withColumn("end", end_offset).withColumn(
        "start", F.col("end") - F.col("length")
    )
    rule_no = F.col("kind_no")
    valid_spans = spans.filter(
        F.col("length") >= F.lit([rule.min_length for rule in rules])[rule_no]
    )
    scoped_spans = valid_spans.select(
        ROW_KEY,
        F.count_if(rule_no == len(RULES))
        .over(Window.partitionBy(ROW_KEY).orderBy("start"))
        .alias("scope"),
        "kind_no",
        "start",
        "end",
        (F.col("end") - F.col("whole")).alias("match_start"),
        F.lit([rule.role == SECRET for rule in rules])[rule_no].alias("is_secret"),
        F.min(rule_no)
        .over(Window.partitionBy(ROW_KEY, "start", "end"))
        .alias("first_kind_no"),
    )
    is_strong_or_first = (rule_no < len(STRONG_RULES)) | (
        rule_no == F.col("first_kind_no")
    )
    return scoped_spans.filter(is_strong_or_first & (rule_no < len(RULES))).drop(
        "first_kind_no"
    )


def _filter_reportable_spans(candidates: DataFrame) -> DataFrame:
    scope_window = Window.partitionBy(ROW_KEY, "scope")
    is_secret = F.col("is_secret")

    def has_disjoint_span(is_complement: Column) -> Column:
        min_end = F.min(F.when(is_complement, F.col("end"))).over(scope_window)
        max_start = F.max(F.when(is_complement, F.col("start"))).over(scope_window)
        return (min_end <= F.col("start")) | (max_start >= F.col("end"))

    has_complement = F.when(is_secret, has_disjoint_span(~is_secret)).otherwise(
        has_disjoint_span(is_secret)
    )
    flagged_spans = candidates.withColumn(
        "is_reported", (F.col("kind_no") < len(STRONG_RULES)) | has_complement
    )
    return flagged_spans.filter("is_reported").select(
        ROW_KEY, "kind_no", "match_start", "start", "end"
    )
