"""Secret scanning using regex patterns and two character-level Markov models.

Patterns detect password assignments, access keys and long hex strings. Other long tokens are
scored by their log-likelihood ratio under a model of random strings versus a model of ordinary
identifiers. Training and scanning use built-in expressions only.
"""

import codecs
import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.llm.corpus import (
    bounded_sample,
    null_to_empty,
    nest_row,
    read_table,
    unnest_row,
)
from cartilha.llm.expressions import let, evaluate_once, prefix_sums

SPANS_TYPE = "array<struct<start:int,order:int,end:int,kind:string>>"

# Tokens scored by the models, and the size of their alphabet.
TOKEN_PATTERN = r"[A-Za-z0-9+/_-]{16,}"
TOKEN_ALPHABET_SIZE = 66
ASCII_SIZE = 128

# Common source code words, included so the identifier model learns them regardless of the corpus.
CODE_WORDS = """
    abstract access account adapter admin application array async attribute auth backup binary
    block body box buffer build button byte cache callback check class click client column config
    connection context controller copy count create cursor data database debug default delete
    display document download element empty error event exception execute export factory field
    file filter flow format function get global graph group handler header helper http image
    index input instance item java job json key label layout length library link list lock log
    manager map max message method model module name network number object offset option output
    package parse path pixel policy project property proxy public python query queue read
    request response result row schema server service session set size source static stream
    string style switch sync system table task test text thread time type update user util
    value vector version view widget width window worker wrapper write xml zero zip zone
"""


@dataclass(frozen=True)
class SecretPattern:
    """A known secret format: a `pattern` match whose `group` is at least `min_chars` long."""

    kind: str
    pattern: str
    min_chars: int
    group: int = 0


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_chars=6,
        group=2,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}", min_chars=20),
    SecretPattern("hex", r"[0-9a-f]{24,}", min_chars=24),
)


@dataclass(frozen=True)
class CharacterModels:
    """Log ratios for each ASCII transition a -> b: log P(b | a, random) - log P(b | a, ordinary)."""

    log_ratios: tuple[float, ...]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Score an ASCII token in nats: positive if likely random, negative if likely ordinary."""
        lookup = F.from_json(F.lit(json.dumps(self.log_ratios)), "array<double>")
        return F.aggregate(
            _encode_transitions(token),
            F.lit(0.0),
            lambda acc, transition: acc + lookup[transition],
        )


def train_character_models(
    samples: DataFrame, smoothing: float = 0.5
) -> CharacterModels:
    """Fit both first-order Markov models on the `token` and `is_random` columns.

    Rows with nulls or non-ASCII characters are ignored, and a model with no samples is uniform.
    Only the transition counts are collected to the driver, at most 2 x 128 x 128 rows.
    """
    counts_df = (
        samples.filter(
            F.col("token").rlike(r"^\p{ASCII}+\z") & F.col("is_random").isNotNull()
        )
        .select(
            "is_random", F.explode(_encode_transitions(F.col("token"))).alias("step")
        )
        .groupBy("is_random", "step")
        .count()
    )
    counts = {label: [0] * ASCII_SIZE**2 for label in (True, False)}
    for is_random, transition, count in counts_df.collect():
        counts[is_random][transition] = count

    def compute_log_probs(transition_counts: list[int]) -> list[float]:
        totals = [
            sum(transition_counts[prev * ASCII_SIZE : (prev + 1) * ASCII_SIZE])
            for prev in range(ASCII_SIZE)
        ]
        return [
            math.log(
                (count + smoothing)
                / (totals[transition // ASCII_SIZE] + smoothing * TOKEN_ALPHABET_SIZE)
            )
            for transition, count in enumerate(transition_counts)
        ]

    log_prob_pairs = zip(
        compute_log_probs(counts[True]), compute_log_probs(counts[False])
    )
    return CharacterModels(
        tuple(round(random - ordinary, 3) for random, ordinary in log_prob_pairs)
    )


def generate_training_samples(
    docs: DataFrame,
    max_documents: int = 500,
    max_words_per_doc: int = 100,
    text: str = "text",
) -> DataFrame:
    """Generate synthetic labelled training samples for an unlabelled corpus.

    Ordinary samples are words formatted as identifiers, paths and version names. The words come
    from `CODE_WORDS` and up to `max_documents` documents, at most `max_words_per_doc` from each.
    Random samples are hashes in the encodings that key generators use.
    """
    spark = docs.sparkSession
    distinct_words = F.array_distinct(
        F.regexp_extract_all("text", F.lit(r"\b[A-Za-z][a-z]{1,23}\b"), 0)
    )
    sampled_df = bounded_sample(
        docs.select(null_to_empty(text).alias("text")), max_documents
    )
    code_words = F.array_sort(
        F.transform(
            F.split(F.lit(CODE_WORDS.strip()), r"\s+"),
            lambda word: F.struct(
                F.xxhash64(word, "id").alias("lot"), word.alias("word")
            ),
        )
    )["word"]
    word_lists_df = sampled_df.select(
        F.slice(distinct_words, 1, max_words_per_doc).alias("words")
    ).union(spark.range(20).select(code_words))
    trigrams_df = word_lists_df.select(
        "words", F.posexplode("words").alias("at", "word")
    ).select(
        F.lower(F.array_join(F.slice("words", F.col("at") + 1, 3), " ")).alias("words")
    )
    ordinary_df = trigrams_df.select(
        F.explode(_format_identifiers(F.col("words"))).alias("token")
    )
    random_df = spark.range(5000).select(F.explode(_keys(F.col("id"))).alias("token"))
    return ordinary_df.withColumn("is_random", F.lit(False)).union(
        random_df.withColumn("is_random", F.lit(True))
    )


def find_secrets(
    docs: DataFrame,
    models: CharacterModels | None = None,
    min_log_ratio: float = 10.0,
    text: str = "text",
) -> DataFrame:
    """Add a `secrets` column of (`start`, `end`, `kind`) spans, sorted by start and then kind.

    Offsets are zero-based code point positions with an exclusive end. Kinds follow the order of
    `SECRET_PATTERNS`, then `random`: a token that scores at least `min_log_ratio` nats and is not
    covered by a pattern match. Spans of different kinds may overlap. Null or empty text has no
    spans. If `models` is omitted, they are trained on `generate_training_samples(docs)`.
    """
    models = models or train_character_models(
        generate_training_samples(docs, text=text)
    )
    text_col = null_to_empty(text)

    def find_pattern_spans(order: int, rule: SecretPattern) -> Column:
        captures = F.regexp_extract_all(text_col, F.lit(rule.pattern), rule.group)
        accept_mask = F.transform(
            captures, lambda capture: F.length(capture) >= rule.min_chars
        )
        return _accepted_spans(text_col, rule.pattern, accept_mask, order, rule.kind)

    tokens = F.regexp_extract_all(text_col, F.lit(TOKEN_PATTERN), 0)
    accept_mask = F.transform(
        tokens, lambda token: models.log_likelihood_ratio(token) >= min_log_ratio
    )
    spans = F.concat(
        *(
            find_pattern_spans(order, rule)
            for order, rule in enumerate(SECRET_PATTERNS)
        ),
        _accepted_spans(
            text_col, TOKEN_PATTERN, accept_mask, len(SECRET_PATTERNS), "random"
        ),
    )

    def drop_redundant_spans(sorted_spans: Column) -> Column:
        # Spans of the same kind are disjoint, so only the last few spans can cover a token.
        def should_keep(span: Column, index: Column) -> Column:
            prev_ends = [
                F.get(sorted_spans, index - lag)["end"]
                for lag in range(1, len(SECRET_PATTERNS) + 1)
            ]
            return (span["kind"] != "random") | (
                F.greatest(*prev_ends, F.lit(0)) < span["end"]
            )

        return F.transform(
            F.filter(sorted_spans, should_keep), lambda span: span.dropFields("order")
        )

    scanned_df = nest_row(
        docs, secrets=evaluate_once(let(F.sort_array(spans), drop_redundant_spans))
    )
    return unnest_row(scanned_df, "secrets")


def redact_secrets(
    docs: DataFrame,
    models: CharacterModels | None = None,
    placeholder: str = "[REDACTED]",
    text: str = "text",
    length: str | None = None,
) -> DataFrame:
    """Replace secrets with `placeholder`, merging overlapping spans into a single replacement.

    All rows and columns are preserved. Rows without secrets, including those with null or empty
    text, are unchanged. In redacted rows, the column named by `length` is set to the new character
    count.
    """
    scanned_df = find_secrets(nest_row(docs, text=F.col(text)), models)
    secrets = F.col("secrets")
    boundaries = F.concat(
        F.transform(
            secrets, lambda s: F.struct(s["start"].alias("at"), F.lit(-1).alias("step"))
        ),
        F.transform(
            secrets, lambda s: F.struct(s["end"].alias("at"), F.lit(1).alias("step"))
        ),
    )

    def redact_text(boundaries: Column, utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Prepend a byte order mark because the decoder strips one from the start.
            chunk = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), chunk), "UTF-32")

        def get_text_after_boundary(depth: Column, index: Column) -> Column:
            end = F.nvl(
                F.get(boundaries, index + 1)["at"],
                F.shiftright(F.length(utf32_bytes), 2),
            )
            return F.when(depth == 0, slice_text(boundaries[index]["at"], end))

        prefix = slice_text(F.lit(0), boundaries[0]["at"])
        return F.concat_ws(
            placeholder,
            prefix,
            F.transform(prefix_sums(boundaries["step"]), get_text_after_boundary),
        )

    # UTF-32 uses four bytes per code point, so slicing avoids a scan from the start of the text.
    redacted = let(
        F.encode("text", "UTF-32"),
        lambda utf32_bytes: let(
            F.sort_array(boundaries), lambda ordered: redact_text(ordered, utf32_bytes)
        ),
    )
    row, clean_text = F.col("row"), F.col("clean")
    updated_row = row.withField(f"`{text}`", clean_text)
    if length:
        char_count = F.length(clean_text).cast(docs.schema[length].dataType)
        updated_row = updated_row.withField(f"`{length}`", char_count)
    redacted_df = scanned_df.select(
        row, evaluate_once(F.when(F.size(secrets) > 0, redacted)).alias("clean")
    )
    return unnest_row(
        redacted_df.withColumn(
            "row", F.when(clean_text.isNull(), row).otherwise(updated_row)
        )
    )


def _encode_transitions(token: Column) -> Column:
    """Encode each ASCII transition as `128 * previous + current`, starting from code 0."""
    return let(
        F.transform(F.split(token, ""), lambda character: F.ascii(character)),
        lambda codes: F.transform(
            codes,
            lambda code, index: F.nvl(F.get(codes, index - 1), F.lit(0)) * ASCII_SIZE
            + code,
        ),
    )


def _format_identifiers(words: Column) -> Column:
    """Format space-separated lowercase words in common identifier naming styles."""

    def join_words(separator: str, parts: Column = words) -> Column:
        return F.replace(parts, F.lit(" "), F.lit(separator))

    number = F.pmod(F.xxhash64(words), F.lit(10_000)).cast("string")
    pascal_case = join_words("", F.initcap(words))
    acronym = F.upper(F.right(pascal_case, F.lit(3)))
    return F.array(
        join_words(""),
        pascal_case,
        join_words("_", F.upper(words)),
        join_words("/"),
        F.concat_ws("_", join_words("_"), number),
        F.concat_ws("-", number, F.reverse(number), join_words("-")),
        F.concat(pascal_case, F.left(number, F.lit(2))),
        F.concat(acronym, pascal_case, F.lit("V"), F.left(number, F.lit(1))),
    )


def _keys(seed: Column) -> Column:
    """Encode the seed's hash as hex, base64, URL-safe base64 and upper/lowercase alphanumeric."""
    digest = F.sha2(seed.cast("string"), 256)
    base64 = F.left(F.base64(F.unhex(digest)), F.lit(40))
    alphanumeric = F.translate(base64, "+/", "")
    return F.array(
        F.left(digest, F.lit(24)),
        F.upper(F.right(digest, F.lit(24))),
        base64,
        F.translate(base64, "+/", "-_"),
        F.upper(alphanumeric),
        F.lower(alphanumeric),
    )


def _accepted_spans(
    text: Column, pattern: str, accept_mask: Column, order: int, kind: str
) -> Column:
    """Return the spans of the pattern matches whose entry in `accept_mask` is true.

    Spark's regex extraction does not return offsets, so they are derived from the lengths of the
    matches and the gaps between them. This is only done for texts with an accepted match.
    """

    def compute_spans(matches: Column, mask: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        strides = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )

        def build_span(end: Column, index: Column) -> Column:
            return F.struct(
                end - F.length(matches[index]), F.lit(order), end, F.lit(kind)
            )

        all_spans = F.transform(prefix_sums(strides), build_span)
        return F.filter(all_spans, lambda _, index: mask[index]).cast(SPANS_TYPE)

    def get_spans_or_empty(mask: Column) -> Column:
        matches = F.regexp_extract_all(text, F.lit(pattern), 0)
        spans = let(matches, lambda bound_matches: compute_spans(bound_matches, mask))
        return F.when(F.array_contains(mask, True), spans).otherwise(
            F.array().cast(SPANS_TYPE)
        )

    return let(accept_mask, get_spans_or_empty)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, counts by kind and a checksum of the pattern spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    kinds = [rule.kind for rule in SECRET_PATTERNS]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        F.size(filter_by_kind("random")).cast("long").alias("n_random"),
    )
