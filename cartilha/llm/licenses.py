"""License detection using the ordered signature rules in `license_rules.txt`.

A single Aho-Corasick pass finds the rule keywords in a text, and only the matching rules are
evaluated, so the cost is nearly independent of the number of rules. Scanning requires no shuffle.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from importlib import resources

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cartilha.llm.corpus import null_to_empty, nest_row, read_table, unnest_row

# Label for text that mentions a license without granting it.
NO_LICENSE_LABEL = "none"

PATTERN_MACROS = {
    "<under>": r"(?:licen[sc]ed|released|distributed|published|provided|available) under"
    r"(?: the terms(?: and conditions)? of)?(?: the| an?)?",
    "<lic>": r"licen[sc]e",
    "<v>": r"(?:version |ver |v ?)?",
    "<gap>": r"(?: \S+){0,6}?",
}

# Base names of the three most common licenses. The report counts these even when suppressed.
COMMON_LICENSE_NAMES = ("mit license", "apache license", "general public license")

# Lowercases ASCII letters and replaces non-alphanumeric ASCII characters with spaces.
NORMALISATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()

DETECTION_TYPE = pa.struct(
    {
        "label": pa.string(),
        "pattern": pa.string(),
        "priority": pa.int32(),
        "start": pa.int64(),
        "end": pa.int64(),
        "suppressed": pa.bool_(),
    }
)
SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "detections": pa.list_(DETECTION_TYPE)}
)


@dataclass(frozen=True)
class Rule:
    """A pattern over normalised text, evaluated only if its keyword occurs at a word start."""

    label: str
    keyword: str
    pattern: str
    priority: int

    def compiled(self) -> re.Pattern:
        """Compile a whole-word regex for space-padded text. Matches include the leading space."""
        pattern = self.pattern
        for macro, expansion in PATTERN_MACROS.items():
            pattern = pattern.replace(macro, expansion)
        return re.compile(f" (?:{pattern})(?= )", re.ASCII)


@dataclass
class Detection:
    """A rule match spanning word offsets `start` (inclusive) to `end` (exclusive)."""

    label: str
    pattern: str
    priority: int
    start: int
    end: int
    suppressed: bool = False


def parse_rules(text: str) -> list[Rule]:
    """Parse rules in the format documented in `license_rules.txt`."""
    rules, priority = [], 0
    for line in map(str.strip, text.splitlines()):
        if line.startswith("["):
            priority = int(line.strip("[]").split()[-1])
        elif line and not line.startswith("#"):
            rules.append(Rule(*line.split(" :: "), priority))
    return rules


def load_default_rules() -> list[Rule]:
    """Load the rules bundled with the package."""
    return parse_rules(
        (resources.files(__package__) / "license_rules.txt").read_text("utf-8")
    )


class LicenseScanner:
    """Matches compiled license rules against text, using a keyword prefilter."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        self.rules = [(rule, rule.compiled()) for rule in rules]
        rule_ids_by_keyword = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            rule_ids_by_keyword[f" {rule.keyword}"].append(rule_id)
        self.keywords = ahocorasick.Automaton()
        for keyword, rule_ids in rule_ids_by_keyword.items():
            self.keywords.add_word(keyword, rule_ids)
        self.keywords.make_automaton()

    def scan(self, text: bytes) -> dict:
        words = text.translate(NORMALISATION_TABLE).split()
        normalised = f" {b' '.join(words).decode(errors='replace')} "
        candidates = {
            rule_id
            for _, rule_ids in self.keywords.iter(normalised)
            for rule_id in rule_ids
        }
        detections = [
            det
            for rule_id in sorted(candidates)
            for det in self._matches(rule_id, normalised)
        ]
        return {
            "n_words": len(words),
            "detections": [asdict(det) for det in resolve_overlaps(detections)],
        }

    def _matches(self, rule_id: int, normalised: str) -> Iterator[Detection]:
        rule, pattern = self.rules[rule_id]
        word_offset, char_offset = 0, 0
        for match in pattern.finditer(normalised):
            word_offset += normalised.count(" ", char_offset, match.start())
            char_offset = match.start()
            end = word_offset + match[0].count(" ")
            yield Detection(rule.label, rule.pattern, rule.priority, word_offset, end)


def resolve_overlaps(detections: list[Detection]) -> list[Detection]:
    """Mark superseded detections as suppressed, and return all detections sorted by start.

    A detection contained in another is suppressed, such as "general public license" within "lesser
    general public license". Remaining overlaps are resolved by highest priority, then longest span,
    then earliest start. If the input is in rule order, exact ties go to the earlier rule.
    """
    sorted_detections = sorted(
        detections, key=lambda det: (det.start, -det.end, -det.priority)
    )
    max_end = 0
    for det in sorted_detections:
        det.suppressed = det.end <= max_end
        max_end = max(max_end, det.end)
    covered_offsets: set[int] = set()
    for det in sorted(
        sorted_detections, key=lambda det: (-det.priority, det.start - det.end)
    ):
        span = range(det.start, det.end)
        det.suppressed = det.suppressed or not covered_offsets.isdisjoint(span)
        if not det.suppressed:
            covered_offsets.update(span)
    return sorted_detections


def scan_licenses(
    docs: DataFrame, rules: Sequence[Rule] | None = None, text_col: str = "text"
) -> DataFrame:
    """Add `n_words`, all `detections`, the distinct unsuppressed `licenses`, and `license_score`.

    A word is a run of ASCII letters, digits and non-ASCII characters; word offsets are zero-based.
    The score is the highest priority among unsuppressed licenses, divided by 100. Texts without a
    license, including null and empty texts, get empty arrays and a score of 0.
    """
    rules = rules or load_default_rules()

    @F.arrow_udf(from_arrow_type(SCAN_RESULT_TYPE))
    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = LicenseScanner(rules)
        for texts in batches:
            yield pa.array(
                [scanner.scan(text.as_py()) for text in texts], SCAN_RESULT_TYPE
            )

    detections = F.col("scan.detections")
    accepted = F.filter(
        detections, lambda det: ~det["suppressed"] & (det["label"] != NO_LICENSE_LABEL)
    )
    return unnest_row(
        nest_row(docs, scan=scan_batches(null_to_empty(text_col).cast("binary"))),
        n_words=F.col("scan.n_words"),
        detections=detections,
        licenses=F.sort_array(F.array_distinct(accepted["label"])),
        license_score=F.coalesce(F.array_max(accepted["priority"]) / 100, F.lit(0.0)),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license labels and the positions of common license names."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    base_detections = F.filter(
        "detections", lambda det: det["pattern"].isin(*COMMON_LICENSE_NAMES)
    )
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_detections).cast("long").alias("n_base"),
        F.array_min(base_detections["start"]).alias("first_word"),
        F.array_max(base_detections["start"]).alias("last_word"),
        format_labels(base_detections["label"]).alias("base_labels"),
        format_labels(F.concat(base_detections["label"], "licenses")).alias("labels"),
        F.col("license_score").alias("score"),
    )
