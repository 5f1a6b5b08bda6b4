"""Incremental secret scanning backed by a blob ledger, using only DataFrame operations.

Each document version is content-addressed by the SHA-256 of its text. The ledger records the rule
versions run on each blob and their findings. A run scans only the missing (blob, rule version)
pairs, on one copy of each blob, and joins the findings back to all paths. Previously scanned
versions and duplicates therefore cost one hash each, and changing a rule reruns only that rule.

The ledger stores match offsets, never the secrets themselves.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.llm.corpus import materialize_to_parquet, text_or_empty
from cardlake.operators.joins import hint_by_size, null_safe_join
from cardlake.sources.folders import Folder


@dataclass(frozen=True)
class Rule:
    """A Java regex whose leftmost, non-overlapping, non-empty matches are reported as findings.

    A match is dropped if its `secret_group` has fewer than `min_length` characters.
    """

    kind: str
    pattern: str
    secret_group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]}"


# Credential assignments, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        secret_group=2,
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)

# The base rules plus PEM private key headers, JSON Web Tokens, and passwords in URLs.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("web_token", r"eyJh(?<![\w-]eyJh)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+"),
    Rule("url_password", r"://[^\s/:@]++:[^\s/@]++@"),
)

_LEDGER_SCHEMA = (
    "blob_id binary, scanned array<string>, "
    "findings array<struct<rule: string, start: bigint, end: bigint>>"
)


class BlobLedger:
    """An append-only Parquet table of scan results. Concurrent writers are not supported.

    A blob's id, the rule versions run on it and their findings share one row, so an interrupted
    run leaves no partial records and the next run scans whatever is still missing.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)

    def read(self) -> DataFrame:
        """Return all recorded scans."""
        self.folder.create()
        return self.folder.spark.read.schema(_LEDGER_SCHEMA).parquet(self.folder.path)

    def scan(
        self,
        documents: DataFrame,
        rules: Sequence[Rule] = DEFAULT_RULES,
        path_columns: Sequence[str] = ("doc_id",),
    ) -> DataFrame:
        """Update the ledger and return each row's path columns, `blob_id` and `spans`.

        A span holds the `kind`, `start` and `end` of a full match, as zero-based code point offsets
        with an exclusive end. Spans are sorted by start, then by rule order. Null or empty text has
        no spans. Rows with a null or duplicate path each get their own result. Columns other than
        the path columns and `text` are ignored, and empty input returns no rows.
        """
        hashed = documents.select(
            F.struct(*path_columns).alias("path"),
            F.xxhash64(*path_columns).alias("path_hash"),
            F.unhex(F.sha2(text_or_empty(), 256)).alias("blob_id"),
            text_or_empty().alias("text"),
        )
        paths = materialize_to_parquet(hashed.drop("text"))
        pending_blobs = materialize_to_parquet(self._unseen(paths, rules))
        if not pending_blobs.isEmpty():
            self._record(hashed.drop("path"), pending_blobs, rules)
        return null_safe_join(paths, self._spans(rules), ["blob_id"], "left").select(
            "path.*",
            F.lower(F.hex("blob_id")).alias("blob_id"),
            F.coalesce("spans", F.array()).alias("spans"),
        )

    def _unseen(self, paths: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        """Return blobs with pending rules, each with one path hash and the rules already `done`."""
        blobs = paths.groupBy("blob_id").agg(F.min("path_hash").alias("path_hash"))
        completed_rules = F.flatten(F.collect_list("scanned")).alias("done")
        history = self.read().groupBy("blob_id").agg(completed_rules)
        return blobs.join(history, "blob_id", "left").filter(
            F.size(_pending_rule_versions(rules)) > 0
        )

    def _record(
        self, texts: DataFrame, pending_blobs: DataFrame, rules: Sequence[Rule]
    ) -> None:
        # Adding the path to the join key picks one copy per blob and avoids skew if this shuffles.
        blobs = texts.join(hint_by_size(pending_blobs), ["blob_id", "path_hash"])
        findings = _scan_blobs(
            blobs.withColumn("due", _pending_rule_versions(rules)), rules
        )
        scans = pending_blobs.join(findings, "blob_id", "left").select(
            "blob_id", _pending_rule_versions(rules).alias("scanned"), "findings"
        )
        scans.write.mode("append").parquet(self.folder.path)

    def _spans(self, rules: Sequence[Rule]) -> DataFrame:
        """Return the sorted spans of each blob that has findings for these rule versions."""
        rule_no = F.array_position(
            F.lit([rule.version for rule in rules]), F.col("rule")
        )
        kind = F.element_at(
            F.lit([rule.kind for rule in rules]), F.col("rule_no").cast("int")
        )
        span = F.struct(kind.alias("kind"), "start", "end").alias("span")
        sorted_findings = F.sort_array(
            F.collect_set(F.struct("start", "rule_no", span))
        )
        return (
            self.read()
            .select("blob_id", F.inline("findings"))
            .withColumn("rule_no", rule_no)
            .filter(F.col("rule_no") > 0)
            .groupBy("blob_id")
            .agg(sorted_findings["span"].alias("spans"))
        )


def _pending_rule_versions(rules: Sequence[Rule]) -> Column:
    versions = F.lit([rule.version for rule in rules])
    return F.coalesce(F.array_except(versions, "done"), versions)


def _scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Run each blob's `due` rules. End offsets are the running sum of gap and match lengths."""
    matches = (
        blobs.select(
            "blob_id", F.explode(F.array(*map(_match_lengths, rules))).alias("found")
        )
        .select(
            "blob_id",
            "found.rule",
            F.posexplode("found.lengths").alias("match_no", "lengths"),
        )
        .select("blob_id", "rule", "match_no", "lengths.*")
        # Rows with the same path and text produce duplicate matches.
        .distinct()
    )
    match_window = Window.partitionBy("blob_id", "rule").orderBy("match_no")
    finding = F.struct("rule", (F.col("end") - F.col("match")).alias("start"), "end")
    return (
        matches.withColumn(
            "end", F.sum(F.col("gap") + F.col("match")).over(match_window)
        )
        .filter("is_long_enough")
        .groupBy("blob_id")
        .agg(F.collect_list(finding).alias("findings"))
    )


def _match_lengths(rule: Rule) -> Column:
    """Return match and preceding gap lengths; null unless the rule is pending and matches."""
    pattern = F.lit(rule.pattern)

    def extract_group(group: int) -> Column:
        return F.regexp_extract_all("text", pattern, group)

    lengths = F.arrays_zip(
        F.transform(F.split("text", rule.pattern), F.length).alias("gap"),
        F.transform(extract_group(0), F.length).alias("match"),
        F.transform(
            extract_group(rule.secret_group),
            lambda secret: F.length(secret) >= rule.min_length,
        ).alias("is_long_enough"),
    )
    has_match = F.array_contains("due", rule.version) & F.regexp_like("text", pattern)
    return F.when(
        has_match, F.struct(F.lit(rule.version).alias("rule"), lengths.alias("lengths"))
    )
