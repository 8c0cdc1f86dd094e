"""Secret scanning that links the parts of a credential: identifier, secret and endpoint.

Strong patterns are always reported. Weak ones, such as a user name, a short password or a host, are
common in harmless text, and are reported only if an interval join finds a complementary part nearby in
the same scope. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewgauge.errors import ConfigError
from crewgauge.functions.names import find_field
from crewgauge.llm.corpus import document_text, identity, unpack_row, pack_row
from crewgauge.operators.joins import join_lookup
from crewgauge.operators.lineage import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Detector:
    """A detection rule for one kind of credential part. Its span covers the ``value`` after the ``lead`` prefix.

    The patterns are Java regular expressions without capturing groups. Matches are leftmost and
    non-overlapping; those whose value does not match ``accept`` are then dropped. Every match must contain
    one of the ``cues``, if any are given, and ``unbroken`` consecutive non-whitespace characters. Both are
    cheap prefilters that avoid running the full pattern on most texts.
    """

    kind: str
    role: str
    value: str
    lead: str = ""
    accept: str = ""
    cues: tuple[str, ...] = ()
    strong: bool = False
    unbroken: int = 0

    @property
    def pattern(self) -> str:
        return f"(?:{self.lead})({self.value})"

    def may_occur_in(self, text: Column) -> Column:
        has_cue = (
            reduce(or_, map(text.contains, self.cues)) if self.cues else F.lit(True)
        )
        if not self.unbroken:
            return has_cue
        # Skip to the last whitespace character in range, which is much faster than trying every position.
        return has_cue & text.rlike(
            rf"(?s)^(?:.{{0,{self.unbroken - 1}}}\s)*+.{{{self.unbroken}}}"
        )

    def occurs_in(self, text: Column) -> Column:
        return self.may_occur_in(text) & text.rlike(self.pattern)


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_PATTERN = r"[A-Za-z0-9+/_.=-]+"
_ASSIGNMENT_OPERATORS = (":", "=")
_MIXED_ALPHANUMERIC_PATTERN = r"^(?=.*[a-z])(?=.*[A-Z])(?=.*\d)"

DETECTORS = (
    Detector(
        "assign",
        SECRET,
        _VALUE_PATTERN,
        f"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}",
        ".{8}",
        _ASSIGNMENT_OPERATORS,
        strong=True,
    ),
    Detector("access", IDENTIFIER, "AKIA[A-Z0-9]{12,}", cues=("AKIA",), strong=True),
    Detector("hex", SECRET, "[0-9a-f]{32,}", strong=True, unbroken=32),
    Detector(
        "password",
        SECRET,
        _VALUE_PATTERN,
        f"(?i:passw(?:or)?d|passphrase|pwd|secret|api_?key){_ASSIGNMENT_PATTERN}",
        ".{4}",
        _ASSIGNMENT_OPERATORS,
    ),
    Detector(
        "url_password",
        SECRET,
        r"[^\s/@]{1,256}(?=@)",
        r"://[^\s:/@]{1,128}:",
        cues=("://",),
    ),
    Detector(
        "opaque",
        SECRET,
        r"[A-Za-z0-9+/_-]{20,}=*",
        r"""^|[\x20\t\n\x0B\f\r"']""",
        _MIXED_ALPHANUMERIC_PATTERN,
        unbroken=20,
    ),
    Detector(
        "account",
        IDENTIFIER,
        r"[A-Za-z0-9_.@-]{3,}",
        f"(?i:user(?:_?name)?|login|(?:client|account|app|key|user)_?id){_ASSIGNMENT_PATTERN}",
        cues=_ASSIGNMENT_OPERATORS,
    ),
    Detector(
        "endpoint",
        ENDPOINT,
        r"[A-Za-z0-9][A-Za-z0-9.-]*[A-Za-z0-9](?::\d+)?",
        rf"://(?:[^\s/@]{{1,400}}@)?|(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}(?![a-z:+]{{1,32}}//)",
        cues=_ASSIGNMENT_OPERATORS,
    ),
)

# A scope ends at a blank line or an INI-style section header.
_SCOPE_END = Detector("scope_end", "", r"\n(?=[\x20\t\r]*\n|\[[\w\x20.-]{1,80}\]\r?\n)")


def scan_secrets(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS, reach: int = 200
) -> DataFrame:
    """Add a ``spans`` column with each document's findings, ordered by start offset and then by detector.

    A span has ``start`` and ``end`` (zero-based code point offsets, end exclusive), ``kind``, ``role``,
    ``strong``, ``partners`` (the start offsets of linked parts) and ``match_start`` (the offset of its prefix).
    A secret is linked to each identifier and endpoint in its scope that is at most ``reach`` characters
    away. A weak part is dropped if it has no linked part, or if an earlier detector found the same span.

    Null and empty texts have no spans. All rows are preserved, including duplicates and rows with a null id.
    """
    if reach < 1:
        raise ConfigError("reach must be at least one character.")
    reported = _link_parts(
        materialize(_find_candidate_parts(docs, detectors)).frame, reach
    ).filter("strong OR size(partners) > 0")
    span = F.struct(
        "start", "end", "kind", "role", "strong", "partners", "match_start"
    ).alias("span")
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "detector", span)))[
        "span"
    ]
    findings = reported.groupBy("identity").agg(sorted_spans.alias("spans"))
    scanned = join_lookup(docs.select(identity(), pack_row()), findings, ["identity"])
    return unpack_row(
        scanned.withColumn("spans", F.coalesce("spans", F.array())), "spans"
    )


def redact_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    reach: int = 200,
    marker: str = "[REDACTED]",
) -> DataFrame:
    """Return all documents with each detected span replaced by ``marker``, merging overlapping spans.

    Rows without spans are unchanged, even if their text is null. For redacted rows, ``n_chars`` is
    recomputed if the column exists.
    """
    scanned = scan_secrets(
        docs.select("doc_id", document_text(), pack_row()), detectors, reach
    )
    redacted_text = F.when(
        F.size("spans") > 0, _redact_spans(F.col("text"), F.col("spans"), marker)
    )
    row = F.col("row").withField("text", F.coalesce("cleaned", "row.text"))
    if length_field := find_field(docs.schema, "n_chars"):
        row = row.withField(
            length_field.name,
            F.coalesce(F.length("cleaned").cast(length_field.dataType), "row.n_chars"),
        )
    return unpack_row(
        scanned.withColumn("cleaned", redacted_text).select(row.alias("row"))
    )


def _find_candidate_parts(docs: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return one row per candidate part, with its span and scope index. No document text is shuffled."""
    text = F.col("text")
    # Every link involves a secret, so a text with neither a secret nor a strong match can be skipped.
    predicates = [
        detector.occurs_in(text)
        for detector in detectors
        if detector.strong or detector.role == SECRET
    ]
    candidate_docs = docs.select(identity(), document_text()).filter(
        reduce(or_, predicates, F.lit(False))
    )
    all_matches = F.concat(
        *(
            _find_matches(text, d, index)
            for index, d in enumerate([*detectors, _SCOPE_END])
        )
    )
    matches = (
        candidate_docs.select("identity", F.inline(all_matches))
        .distinct()
        .repartition("identity")
    )

    end = F.sum("step").over(
        Window.partitionBy("identity", "detector").orderBy("place")
    )
    spans = (
        matches.withColumn("end", end)
        .withColumn("start", F.col("end") - F.col("width"))
        .filter("accepted")
    )
    is_scope_end = F.col("detector") == len(detectors)
    scope = F.count_if(is_scope_end).over(
        Window.partitionBy("identity").orderBy("start")
    )
    first_detector = F.min("detector").over(
        Window.partitionBy("identity", "start", "end")
    )
    return (
        spans.withColumns(
            {
                "scope": scope,
                "finder": first_detector,
                "match_start": F.col("end") - F.col("match_width"),
            }
        )
        .filter(~is_scope_end & F.expr("strong OR detector = finder"))
        .select(
            "identity",
            "scope",
            "start",
            "end",
            "detector",
            "kind",
            "role",
            "strong",
            "match_start",
        )
    )


def _find_matches(text: Column, detector: Detector, detector_index: int) -> Column:
    """Return an array of a detector's matches. ``step`` is a match's end offset relative to the previous one's."""
    pattern = F.lit(detector.pattern)
    segments = F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("whole"),
        F.regexp_extract_all(text, pattern, 1).alias("value"),
    )
    matches = F.transform(
        F.filter(segments, lambda segment: segment["whole"].isNotNull()),
        lambda segment, match_index: F.struct(
            F.lit(detector_index).alias("detector"),
            F.lit(detector.kind).alias("kind"),
            F.lit(detector.role).alias("role"),
            F.lit(detector.strong).alias("strong"),
            match_index.alias("place"),
            (F.length(segment["gap"]) + F.length(segment["whole"])).alias("step"),
            F.length(segment["value"]).alias("width"),
            F.length(segment["whole"]).alias("match_width"),
            segment["value"].rlike(detector.accept).alias("accepted"),
        ),
    )
    return F.when(detector.may_occur_in(text), matches).otherwise(F.array())


def _link_parts(parts: DataFrame, reach: int) -> DataFrame:
    """Add ``partners`` via an interval join. Buckets of ``reach`` characters keep pairs linear in text length."""

    def explode_buckets(margin: int) -> Column:
        return F.expr(
            f"explode(sequence((start - {margin}) DIV {reach}, (end + {margin}) DIV {reach}))"
        )

    left = parts.withColumn("stretch", explode_buckets(reach)).alias("own")
    right = parts.withColumn("stretch", explode_buckets(0)).alias("other")
    join_condition = F.expr(
        f"""own.identity = other.identity AND own.scope = other.scope AND own.stretch = other.stretch
        AND other.start <= own.end + {reach} AND own.start <= other.end + {reach}
        AND (own.role = '{SECRET}') != (other.role = '{SECRET}')"""
    )
    return (
        left.join(right, join_condition, "left")
        .groupBy(*(f"own.{name}" for name in parts.columns))
        .agg(F.sort_array(F.collect_set("other.start")).alias("partners"))
    )


def _redact_spans(text: Column, spans: Column, marker: str) -> Column:
    """Replace spans with ``marker`` in time linear in the text length. Spans must be sorted by start offset."""
    # With starts and ends sorted separately, the text between the i-th end and the next start is outside all spans.
    gap_starts = F.concat(F.array(F.lit(0)), F.sort_array(spans["end"]))
    gap_ends = F.concat(spans["start"], F.array(F.length(text)))
    gaps = F.filter(
        F.arrays_zip(gap_starts.alias("at"), gap_ends.alias("to")),
        lambda gap: gap.at <= gap.to,
    )

    def extract_gaps(characters: Column) -> Column:
        return F.transform(
            gaps,
            lambda gap: F.array_join(
                F.slice(characters, gap.at + 1, gap.to - gap.at), ""
            ),
        )

    return F.array_join(
        F.transform(F.array(F.split(text, "")), extract_gaps)[0], marker
    )
