"""Incremental secret scanning across all file versions, deduplicated by content hash.

Content is identified by its SHA-256 as a *blob*, and a rule by a hash of its definition. A ledger
records which rule versions have been applied to each blob, along with their findings. A scan
processes only the (blob, rule version) pairs missing from the ledger, so new history scans only
its new blobs and a changed rule reruns only that rule. Only built-in Spark functions are used.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_position,
    coalesce,
    col,
    collect_set,
    element_at,
    flatten,
    get,
    inline,
    lit,
    lower,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from rxfield.llm.columns import let, prefix_sums, text_or_empty
from rxfield.llm.lookups import LookupTable
from rxfield.sources import files
from rxfield.sources.scratch import materialise

_LEDGER_SCHEMA = """blob binary, rule_versions array<string>,
    findings array<struct<rule_version: string, start: long, end: long>>"""
_SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"


@dataclass(frozen=True)
class Rule:
    """A Java regex whose leftmost, non-overlapping matches are secrets of one ``kind``.

    The secret is capture group ``group``, which must extend to the end of the match. Matches whose
    secret is shorter than ``min_length`` are dropped. The reported span covers the secret, or the
    full match if ``whole_match`` is set, which for an assignment includes the variable name. The
    pattern must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """A hash of the rule definition, which changes whenever any field does."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
        whole_match=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Publicly documented key and token formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("bearer", r"Bearer\x20+([\w.~+/-]{20,}=*)", group=1),
    Rule("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", group=1),
)
RULES = BASE_RULES + FORMAT_RULES


def scan_versions(
    versions_df: DataFrame,
    ledger_path: str,
    keys: Sequence[str],
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Update the ledger at ``ledger_path`` and return the findings for each row of ``versions_df``.

    The ``keys`` columns identify a version (e.g. path and commit), and ``text`` holds its content.
    Returns the keys, ``blob`` (hex) and ``spans`` of ``kind``, ``start`` and ``end`` (code points,
    end exclusive), sorted by start and then by rule order. Null or empty text has no spans; rows
    with null or duplicate keys are preserved.

    Ledger rows are self-contained and duplicates are ignored, so an interrupted scan is safe to
    rerun. The ledger stores offsets, never the secrets themselves.
    """
    spark = versions_df.sparkSession
    blob = unhex(sha2(text_or_empty(), 256)).alias("blob")
    hashed_df = materialise(versions_df.select(struct(*keys).alias("version"), blob))

    pending = LookupTable(
        _find_pending_scans(hashed_df, read_ledger(spark, ledger_path), rules), "blob"
    )
    if not pending.is_empty:
        contents_df = pending.prefilter(
            versions_df.select(blob, text_or_empty())
        ).dropDuplicates(["blob"])
        findings = flatten(array_compact(array(*map(_findings_if_pending, rules))))
        scanned_df = contents_df.join(pending.table, "blob").withColumn(
            "findings", findings
        )
        scanned_df.drop("text").write.parquet(ledger_path, mode="append")

    spans_lookup = LookupTable(
        _spans_per_blob(read_ledger(spark, ledger_path), rules), "blob"
    )
    return spans_lookup.onto(hashed_df, spread_by="version").select(
        "version.*",
        lower(F.hex("blob")).alias("blob"),
        coalesce("spans", array().cast(_SPANS_TYPE)).alias("spans"),
    )


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Read the ledger: one row per ``blob`` scan, with its ``rule_versions`` and ``findings``."""
    if not files.exists(spark, ledger_path):
        return spark.range(0).select(
            inline(array().cast(f"array<struct<{_LEDGER_SCHEMA}>>"))
        )
    return spark.read.schema(_LEDGER_SCHEMA).parquet(ledger_path)


def _find_pending_scans(
    hashed_df: DataFrame, ledger_df: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return the blobs that need scanning, each with the ``rule_versions`` not yet applied."""
    applied_df = ledger_df.groupBy("blob").agg(
        flatten(collect_set("rule_versions")).alias("seen")
    )
    pending_versions = array_except(_rule_versions(rules), coalesce("seen", array()))
    return (
        hashed_df.select("blob")
        .distinct()
        .join(applied_df, "blob", "left")
        .select("blob", pending_versions.alias("rule_versions"))
        .filter(size("rule_versions") > 0)
    )


def _findings_if_pending(rule: Rule) -> Column:
    """Return the rule's findings, or null if the rule is not pending or does not match.

    Spark does not expose match offsets, so they are computed as prefix sums of the match and gap
    lengths.
    """
    text, pattern = col("text"), lit(rule.pattern)

    def group_lengths(group: int) -> Column:
        return transform(
            regexp_extract_all(text, pattern, group), lambda capture: F.length(capture)
        )

    offset_deltas = zip_with(
        split(text, rule.pattern),
        group_lengths(0),
        lambda gap, length: F.length(gap) + length,
    )
    matches = zip_with(
        group_lengths(0 if rule.whole_match else rule.group),
        prefix_sums(offset_deltas),
        lambda length, end: struct(
            lit(rule.version).alias("rule_version"),
            (end - length).alias("start"),
            end.alias("end"),
        ),
    )
    valid_matches = zip_with(
        matches,
        group_lengths(rule.group),
        lambda match, length: when(length >= rule.min_length, match),
    )
    findings = array_compact(valid_matches)
    is_pending = array_contains("rule_versions", rule.version)
    return when(is_pending & text.rlike(rule.pattern), findings)


def _spans_per_blob(ledger_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Aggregate the findings of ``rules`` into sorted, deduplicated spans per blob.

    Findings from other rule versions are ignored but remain in the ledger.
    """
    kinds = lit([rule.kind for rule in rules])

    def to_ranked_span(finding: Column) -> Column:
        rank = array_position(_rule_versions(rules), finding["rule_version"]).cast(
            "int"
        )
        start = finding["start"].alias("start")
        end = finding["end"].alias("end")
        return when(rank > 0, struct(start, rank.alias("rank"), end))

    def resolve_kind(span: Column) -> Column:
        return struct(element_at(kinds, span["rank"]), span["start"], span["end"])

    ranked_spans = array_compact(
        transform(flatten(collect_set("findings")), to_ranked_span)
    )
    distinct_spans = let(
        sort_array(ranked_spans),
        lambda spans: F.filter(
            spans, lambda span, i: ~span.eqNullSafe(get(spans, i - 1))
        ),
    )
    spans = transform(distinct_spans, resolve_kind).cast(_SPANS_TYPE)
    return (
        ledger_df.filter(size("findings") > 0).groupBy("blob").agg(spans.alias("spans"))
    )


def _rule_versions(rules: Sequence[Rule]) -> Column:
    return lit([rule.version for rule in rules])
