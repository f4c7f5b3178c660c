"""Incremental secret scanning across all versions of each text, using only built-in DataFrame functions.

Each text is a content-addressed blob keyed by its SHA-256. A ledger records the rule versions each blob has been
scanned with and the offsets of any findings, never the secrets themselves. A scan processes only the
(blob, rule version) pairs missing from the ledger, then joins the findings back to every path with that blob.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_except,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    element_at,
    flatten,
    floor,
    inline,
    inline_outer,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from reelsift.llm.secret_rules import DEFAULT_RULES, SecretRule
from reelsift.scaling.joins import join_lookup, join_wide
from reelsift.scaling.sizes import fits_broadcast, fit_partitions_to_source
from reelsift.schema import quoted_columns, unique_column_name
from reelsift.storage.files import exists
from reelsift.storage.scratch import materialize, scratch_folder

REDACTED = "[REDACTED]"

_BLOCK_CHARACTERS = 1024
_HAS_PENDING_RULES = "size(rules) > 0"
_LEDGER_SCHEMA = "blob_id binary, rules array<bigint>, findings array<struct<rule: bigint, start: bigint, end: bigint>>"


class BlobLedger:
    """A Parquet directory in which each row records one scan of one blob and its findings.

    The ledger is append-only and each row is self-contained, so it stays consistent when scans are
    interrupted, retried or run concurrently.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ):
        if not rules:
            raise ValueError("a scan needs at least one rule")
        self.spark = spark
        self.path = str(path)
        self.rules = list(dict.fromkeys(rules))
        self._versions = lit([rule.version for rule in self.rules]).cast(
            "array<bigint>"
        )

    def entries(self) -> DataFrame:
        if not exists(self.spark, self.path):
            return self.spark.range(0).limit(0).to(StructType.fromDDL(_LEDGER_SCHEMA))
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(self.path)

    def update(
        self, texts: DataFrame, path_columns: Sequence[str], text_column: str
    ) -> DataFrame:
        """Run pending scans and append the results. Return each input row's ``blob_id`` and ``path`` struct."""
        path = struct(*path_columns).alias("path")
        text = col(text_column).alias("text")
        blobs = texts.select(path, text, blob_id(text).alias("blob_id")).withColumn(
            "holder", xxhash64("path")
        )
        blob_refs = materialize(blobs.drop("text"))

        # Deduplicate without shuffling the text, and scan only one representative path per blob.
        distinct = blob_refs.groupBy("blob_id").agg(
            F.min("holder").alias("holder"), count("*").alias("copies")
        )
        scanned = (
            self.entries()
            .groupBy("blob_id")
            .agg(flatten(collect_list("rules")).alias("seen"))
        )
        pending_rules = array_except(self._versions, coalesce("seen", array())).alias(
            "rules"
        )
        scan_plan = distinct.join(scanned, "blob_id", "left").select(
            "blob_id", "holder", "copies", pending_rules
        )
        scan_plan = materialize(fit_partitions_to_source(scan_plan, blob_refs))
        if not scan_plan.filter(_HAS_PENDING_RULES).isEmpty():
            pending = self._pending(blobs.drop("path"), scan_plan)
            fit_partitions_to_source(self._scan(pending), scan_plan).write.mode(
                "append"
            ).parquet(self.path)
        return blob_refs

    def findings(self) -> DataFrame:
        """Return ``blob_id`` and ``spans`` for each blob with findings under the current rules."""
        entries = self.entries()
        findings = entries.select("blob_id", inline("findings"))
        findings = findings.withColumn(
            "rule_no", array_position(self._versions, col("rule")).cast("int")
        )
        kind = element_at(
            lit([rule.kind for rule in self.rules]), col("rule_no")
        ).alias("kind")
        sorted_spans = sort_array(collect_set(struct("start", "rule_no", "end", kind)))
        spans = transform(
            sorted_spans, lambda span: struct(span["kind"], span["start"], span["end"])
        )
        spans = spans.cast("array<struct<kind: string, start: bigint, end: bigint>>")
        return fit_partitions_to_source(
            findings.filter("rule_no > 0").groupBy("blob_id").agg(spans.alias("spans")),
            entries,
        )

    def _pending(self, blobs: DataFrame, scan_plan: DataFrame) -> DataFrame:
        """Return the text at the representative path of each blob with pending ``rules``.

        The text is not shuffled when few blobs are duplicated or already scanned (a first scan after
        deduplication), or when few are new (an incremental scan). Otherwise it is shuffled once.
        """
        needs_override = (col("copies") > 1) | (size("rules") < len(self.rules))
        overrides = materialize(
            scan_plan.filter(needs_override).selectExpr(
                "blob_id", "holder AS chosen", "rules"
            )
        )
        if not fits_broadcast(overrides):
            return join_wide(
                blobs,
                materialize(scan_plan.filter(_HAS_PENDING_RULES)),
                ["blob_id", "holder"],
            )
        selected = blobs.join(broadcast(overrides), "blob_id", "left").filter(
            "chosen IS NULL OR chosen = holder"
        )
        return selected.withColumn("rules", coalesce("rules", self._versions)).filter(
            _HAS_PENDING_RULES
        )

    def _scan(self, pending: DataFrame) -> DataFrame:
        """Scan each blob's ``text`` with its pending ``rules`` and return the new ledger rows."""
        matches = pending.select(
            "blob_id", "rules", inline_outer(concat(*map(_find_matches, self.rules)))
        )
        # Rows with a duplicate path are all scanned, so deduplicate their matches before shuffling them to one task.
        matches = matches.distinct().repartition("blob_id")
        end = F.sum("advance").over(
            Window.partitionBy("blob_id", "rule").orderBy("match_no")
        )
        finding = struct("rule", (col("end") - col("width")).alias("start"), "end")
        findings = collect_list(when(col("passes"), finding)).alias("findings")
        return matches.withColumn("end", end).groupBy("blob_id", "rules").agg(findings)


def blob_id(text: Column) -> Column:
    """Return the SHA-256 content hash of the text, treating null as empty."""
    return unhex(sha2(coalesce(text, lit("")), 256))


def scan_secrets(
    texts: DataFrame,
    ledger_path: str | None = None,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    path_columns: Sequence[str] = ("doc_id",),
    text_column: str = "text",
) -> DataFrame:
    """Scan for secrets and return each row's ``path_columns`` (such as file name and commit) and ``spans``.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Spans are sorted by start, then
    by rule order. Reuse ``ledger_path`` across runs to scan incrementally; without it, everything is scanned.

    Null and empty texts have no spans. Rows with duplicate paths or null path values are preserved.
    Empty input returns no rows, and other columns are ignored.
    """
    ledger = _open_ledger(texts.sparkSession, ledger_path, rules)
    blob_refs = ledger.update(texts, path_columns, text_column)
    joined = join_lookup(blob_refs, ledger.findings(), "blob_id", "left")
    return joined.select("path.*", coalesce("spans", array()).alias("spans"))


def redact_secrets(
    texts: DataFrame,
    ledger_path: str | None = None,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    path_columns: Sequence[str] = ("doc_id",),
    text_column: str = "text",
    replacement: str = REDACTED,
) -> DataFrame:
    """Redact the spans ``scan_secrets`` finds, keeping all rows and columns. Null and unmatched texts are unchanged."""
    ledger = _open_ledger(texts.sparkSession, ledger_path, rules)
    ledger.update(texts, path_columns, text_column)
    join_key = unique_column_name("blob_id", texts)
    spans_column = unique_column_name("spans", texts)
    text = col(text_column)
    keyed = texts.withColumn(join_key, blob_id(text))
    joined = join_lookup(
        keyed, ledger.findings().toDF(join_key, spans_column), join_key, "left"
    )
    redacted = when(col(spans_column).isNull(), text).otherwise(
        replace_spans(text, col(spans_column), replacement)
    )
    return joined.withColumn(text_column, redacted).select(quoted_columns(texts))


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Merge overlapping or adjacent spans and replace each merged span with ``replacement``."""
    # With starts and ends sorted independently, there is a gap wherever a start exceeds the previous end.
    ends = array_prepend(sort_array(spans["end"]), 0).alias("after")
    starts = array_append(
        sort_array(spans["start"]), F.length(text).cast("long")
    ).alias("before")
    gaps = F.filter(
        arrays_zip(ends, starts),
        lambda gap, i: (gap["before"] > gap["after"]) | (i == 0) | (i == size(spans)),
    )

    def extract_gap(blocks: Column, gap: Column) -> Column:
        first_block = floor(gap["after"] / _BLOCK_CHARACTERS)
        length = gap["before"] - gap["after"]
        block_text = array_join(
            F.slice(blocks, first_block + 1, floor(length / _BLOCK_CHARACTERS) + 2), ""
        )
        return substring(block_text, gap["after"] % _BLOCK_CHARACTERS + 1, length)

    def concat_gaps(blocks: Column) -> Column:
        return array_join(
            transform(gaps, lambda gap: extract_gap(blocks, gap)), replacement
        )

    # Split the text into blocks once; otherwise every substring() call would scan from the start of the text.
    blocks = regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_CHARACTERS}}}+"), 0)
    return transform(array(blocks), concat_gaps)[0]


def _open_ledger(
    spark: SparkSession, path: str | None, rules: Sequence[SecretRule]
) -> BlobLedger:
    return BlobLedger(spark, path or scratch_folder(spark, "ledger"), rules)


def _find_matches(rule: SecretRule) -> Column:
    """Return the rule's matches in ``text``.

    ``width`` is the match length, and ``advance`` is its end offset relative to the previous match's end.
    """
    text = col("text")
    pattern = lit(rule.pattern)
    version = lit(rule.version).cast("long")
    segments = arrays_zip(
        split(text, rule.pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("match"),
        regexp_extract_all(text, pattern, rule.group).alias("secret"),
    )

    def build_match(segment: Column, index: Column) -> Column:
        return struct(
            version.alias("rule"),
            index.alias("match_no"),
            F.length(segment["match"]).alias("width"),
            (F.length(segment["gap"]) + F.length(segment["match"])).alias("advance"),
            (F.length(segment["secret"]) >= rule.min_length).alias("passes"),
        )

    rule_applies = (
        array_contains("rules", version)
        & text.contains(rule.keyword)
        & text.rlike(rule.pattern)
    )
    return when(rule_applies, transform(segments, build_match)).otherwise(array())
