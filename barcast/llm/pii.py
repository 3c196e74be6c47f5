"""PII detection using fixed formats and bootstrapped context patterns.

Email addresses, IP addresses, card numbers and international phone numbers are the seeds. Their
contexts, such as "call me on _", are lexical patterns, and every identifier-like string is an
instance of the patterns it occurs in. Spark scores this pattern-instance graph iteratively over the
whole corpus: a pattern is trusted if most of its instances are known to be of one kind, and the
other instances of trusted patterns are then labelled and used as evidence in the next iteration.
"""

from __future__ import annotations

import re
import string
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.llm.batches import flat_map_texts, iter_string_slices, decode_strings
from barcast.llm.joins import keyed_texts, findings_join_condition
from barcast.session import materialize

PII_KINDS = ("email", "ip", "card", "phone")

# Seed formats: the characters allowed in an email's local part, then one regex per PII kind.
_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# An identifier is a token or run of digit groups with at least six characters and a digit or an @.
_TOKEN = re.compile(
    r"[+(]?[A-Za-z0-9]+(?:(?:[._@/-]|(?<=[0-9])[ ()]{1,2}(?=[0-9]))[A-Za-z0-9]+)*"
)
_DIGIT_OR_AT = re.compile("[0-9@]")
_MIN_IDENTIFIER_LENGTH = 6
_CONTEXT_TOKEN = re.compile(r"\w+|[^\w\s]")
_CONTEXT_CHARACTERS = 80
# The z-score for a one-sided 95% confidence bound.
_WILSON_Z = 1.645
# Must match the seed used by Spark's `xxhash64`.
_HASH_SEED = 42


@dataclass(frozen=True)
class BootstrapSettings:
    """Settings for pattern bootstrapping.

    A pattern's confidence is the lower 95% bound on the fraction of its instances of one kind.
    A discovered instance has at most `decay` times the weight of a seed, so evidence weakens with
    each iteration.
    """

    turns: int = 4
    min_confidence: float = 0.5
    decay: float = 0.9

    def __post_init__(self):
        if self.turns < 1 or not (0 < self.min_confidence < 1 and 0 < self.decay < 1):
            raise ValueError("turns must be positive, and the shares between 0 and 1")


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Return `doc_id`, `text_hash` and `spans` for texts containing PII; duplicate rows count once.

    A span has `kind`, `start` and `end` in code points, `confidence`, and `discovered`, which is
    false for matches of the seed formats. Spans are sorted by start, then in `PII_KINDS` order;
    only seed matches of different kinds can overlap. `seeds` can supply additional known
    identifiers of any kind, in columns `kind` and `value`.
    """
    mentions = materialize(_extract_mentions(docs))
    if seeds is not None:
        seeds = seeds.select(F.xxhash64(F.lower("value")).alias("instance"), "kind")
        seeds = seeds.dropna().distinct()
    return _collect_findings(
        mentions, _learn_patterns(mentions, seeds, settings), seeds
    )


def scrub(
    docs: DataFrame,
    length_column: str | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
    max_shared_patterns: int = 200_000,
) -> DataFrame:
    """Detect and redact PII, matching `find_personal_data` plus `redact` even on edge cases.

    Findings grow with the corpus, but the pattern set stays small, so the patterns are broadcast
    and each task detects and redacts in one pass without shuffling the texts. Above
    `max_shared_patterns`, this falls back to joining findings to the texts, with the same result.
    """
    mentions = materialize(_extract_mentions(docs))
    patterns = _learn_patterns(mentions, None, settings)
    if patterns.count() > max_shared_patterns:
        return redact(docs, _collect_findings(mentions, patterns, None), length_column)
    pattern_rows = _most_confident_kind(patterns, ["pattern"]).collect()
    trusted_patterns = {row.pattern: (row.confidence, row.kind) for row in pattern_rows}
    patterns_bc = docs.sparkSession.sparkContext.broadcast(trusted_patterns)

    @F.arrow_udf("string")
    def scrub_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_string_slices(batches):
            redacted = [
                _replace(text, _find_spans(patterns_bc.value, text)) for text in texts
            ]
            yield pa.array(redacted, pa.string())

    return _replace_text(
        docs, scrub_texts(F.when(_may_contain_pii(), F.col("text"))), length_column
    )


def bootstrap_patterns(
    edges: DataFrame, seeds: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Learn `pattern`, `kind` and `confidence` from pattern-instance `edges` and labelled seeds."""
    edges = materialize(edges.distinct())
    degrees = edges.groupBy("pattern").agg(F.count("*").alias("degree"))
    known_instances = seeds = seeds.distinct().withColumn("confidence", F.lit(1.0))
    confidence = _wilson_lower_bound(F.col("support"), F.col("degree"))
    pattern_count = 0
    for _ in range(settings.turns):
        patterns = materialize(
            edges.join(known_instances, "instance")
            .groupBy("pattern", "kind")
            .agg(F.sum("confidence").alias("support"))
            .join(degrees, "pattern")
            .select("pattern", "kind", F.round(confidence, 6).alias("confidence"))
            .filter(F.col("confidence") >= settings.min_confidence)
        )
        previous_count = pattern_count
        pattern_count = patterns.count()
        if pattern_count == previous_count:
            break
        noisy_or = 1 - F.product(1 - F.col("confidence"))
        learned_instances = (
            edges.join(patterns, "pattern")
            .groupBy("instance", "kind")
            .agg(F.round(settings.decay * noisy_or, 6).alias("confidence"))
        )
        known_instances = _most_confident_kind(
            seeds.union(learned_instances), ["instance"]
        )
    return patterns


def span_report(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Report seed match counts, a seed match hash and all serialized spans for each input row."""
    doc_keys = keyed_texts(docs).drop("text")
    join_condition = [
        doc_keys[key].eqNullSafe(findings[key]) for key in doc_keys.columns
    ]
    spans = F.coalesce("spans", F.array())
    seed_matches = F.filter(spans, lambda span: ~span["discovered"])

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(seed_matches, lambda s: s["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(span_array: Column) -> Column:
        parts = F.transform(
            span_array, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return doc_keys.join(findings, join_condition, "left").select(
        doc_keys["doc_id"],
        *map(count_matches, PII_KINDS),
        F.sha2(format_spans(seed_matches), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
        (F.size(spans) - F.size(seed_matches)).cast("long").alias("n_discovered"),
    )


def redact(
    docs: DataFrame, findings: DataFrame, length_column: str | None = None
) -> DataFrame:
    """Return all rows of `docs` with each span replaced by a placeholder such as `[EMAIL]`.

    Overlapping spans are merged and take the first span's kind. Texts without findings, including
    nulls, are unchanged. If given, `length_column` is recomputed for redacted texts.
    """

    @F.arrow_udf("string")
    def redact_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(decode_strings(texts), spans.to_pylist())
        return pa.array(
            [_replace(text, text_spans) for text, text_spans in rows], pa.string()
        )

    spans_column = f"spans_{uuid.uuid4().hex}"
    joined = docs.join(findings, findings_join_condition(docs, findings), "left")
    annotated = joined.select(docs["*"], findings["spans"].alias(spans_column))
    pii_text = F.when(F.col(spans_column).isNotNull(), F.col("text"))
    return _replace_text(
        annotated, redact_texts(pii_text, spans_column), length_column
    ).drop(spans_column)


def seed_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield (kind, start, end) for each valid leftmost match of a seed format, in linear time."""
    cursor = 0
    for domain in _DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_MAILBOX_CHARACTERS))
        cursor = domain.start()
        if start < domain.start():
            cursor = domain.end()
            yield "email", start, cursor
    for match in _IP.finditer(text):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            yield "ip", *match.span()
    for match in _CARD.finditer(text):
        digits = [int(digit) for digit in match[0] if digit.isdigit()]
        luhn_doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        if (
            12 <= len(digits) <= 19
            and (sum(digits[-1::-2]) + luhn_doubled_sum) % 10 == 0
        ):
            yield "card", *match.span()
    for match in _PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, match[0])) <= 15:
            yield "phone", *match.span()


def context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return a span's context patterns, excluding those without a letter.

    The context windows are one to three tokens before the span, one on each side, and two after.
    """
    before = _CONTEXT_TOKEN.findall(
        text[max(start - _CONTEXT_CHARACTERS, 0) : start].lower()
    )
    after = _CONTEXT_TOKEN.findall(text[end : end + _CONTEXT_CHARACTERS].lower())
    patterns = {
        " ".join([*before[len(before) - left :], "_", *after[:right]])
        for left, right in ((1, 0), (2, 0), (3, 0), (1, 1), (0, 2))
        if left <= len(before) and right <= len(after)
    }
    return sorted(pattern for pattern in patterns if any(map(str.isalpha, pattern)))


def _find_identifiers(text: str) -> Iterator[tuple[str | None, int, int]]:
    """Yield the seed matches, then the unclassified identifier-like spans outside them."""
    seeds = sorted(seed_spans(text), key=lambda span: span[1])
    cursor = 0
    yield from seeds
    for _, start, end in [*seeds, (None, len(text), len(text))]:
        for token in _TOKEN.finditer(text, cursor, start):
            if len(token[0]) >= _MIN_IDENTIFIER_LENGTH and _DIGIT_OR_AT.search(
                token[0]
            ):
                yield None, *token.span()
        cursor = max(cursor, end)


def _may_contain_pii() -> Column:
    return F.col("text").rlike(_DIGIT_OR_AT.pattern)


def _extract_mentions(docs: DataFrame) -> DataFrame:
    def extract(batch: pa.RecordBatch) -> Iterator[tuple]:
        keys = zip(batch["doc_id"].to_pylist(), batch["text_hash"].to_pylist())
        for key, text in zip(keys, decode_strings(batch["text"])):
            for kind, start, end in _find_identifiers(text):
                yield *key, kind, start, end, text[start:end], context_patterns(
                    text, start, end
                )

    texts = keyed_texts(docs).filter(_may_contain_pii())
    schema = (
        "doc_id long, text_hash long, kind string, start long, end long, "
        "instance string, patterns array<string>"
    )
    # Store only hashes to keep plaintext PII out of the intermediate tables.
    hashed_columns = {
        "instance": F.xxhash64(F.lower("instance")),
        "patterns": F.transform("patterns", lambda pattern: F.xxhash64(pattern)),
    }
    return flat_map_texts(texts, extract, schema).withColumns(hashed_columns)


def _learn_patterns(
    mentions: DataFrame, seeds: DataFrame | None, settings: BootstrapSettings
) -> DataFrame:
    edges = mentions.select(F.explode("patterns").alias("pattern"), "instance")
    labelled = mentions.dropna(subset="kind").select("instance", "kind")
    return bootstrap_patterns(
        edges, labelled if seeds is None else labelled.union(seeds), settings
    )


def _collect_findings(
    mentions: DataFrame, patterns: DataFrame, seeds: DataFrame | None
) -> DataFrame:
    """Aggregate each text's seed matches and the mentions classified by `patterns` or `seeds`."""
    span_keys = ["doc_id", "text_hash", "start", "end"]
    full_confidence = F.lit(1.0).alias("confidence")
    exploded = _unclassified_mentions(mentions).withColumn(
        "pattern", F.explode("patterns")
    )
    candidates = exploded.join(patterns, "pattern").select(
        *span_keys, "kind", "confidence"
    )
    if seeds is not None:
        known_mentions = _unclassified_mentions(mentions).join(seeds, "instance")
        candidates = candidates.union(
            known_mentions.select(*span_keys, "kind", full_confidence)
        )
    discovered = _most_confident_kind(candidates, span_keys).withColumn(
        "discovered", F.lit(True)
    )
    seed_matches = mentions.dropna(subset="kind").select(
        *span_keys, "kind", full_confidence, F.lit(False)
    )

    rank = F.array_position(F.lit(list(PII_KINDS)), F.col("kind")).alias("rank")
    span = F.struct("kind", "start", "end", "confidence", "discovered").alias("span")
    spans = F.sort_array(F.collect_set(F.struct("start", rank, span)))["span"]
    return (
        discovered.union(seed_matches)
        .groupBy("doc_id", "text_hash")
        .agg(spans.alias("spans"))
    )


def _find_spans(
    trusted_patterns: Mapping[int, tuple[float, str]], text: str
) -> list[dict]:
    """Find the PII spans in one text; the local equivalent of `_collect_findings`.

    `trusted_patterns` maps each pattern hash to its (confidence, kind).
    """
    spans = []
    for kind, start, end in (
        _find_identifiers(text) if trusted_patterns else seed_spans(text)
    ):
        if kind is None:
            matches = [
                trusted_patterns.get(_hash_pattern(pattern))
                for pattern in context_patterns(text, start, end)
            ]
            _, kind = max(filter(None, matches), default=(0, None))
        if kind:
            spans.append({"kind": kind, "start": start, "end": end})
    return sorted(spans, key=lambda span: span["start"])


def _hash_pattern(pattern: str) -> int:
    return int.from_bytes(
        xxhash.xxh64_digest(pattern.encode(), _HASH_SEED), "big", signed=True
    )


def _unclassified_mentions(mentions: DataFrame) -> DataFrame:
    return mentions.filter(F.col("kind").isNull()).drop("kind")


def _most_confident_kind(df: DataFrame, keys: list[str]) -> DataFrame:
    kind = F.max_by("kind", F.struct("confidence", "kind")).alias("kind")
    return df.groupBy(keys).agg(kind, F.max("confidence").alias("confidence"))


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    margin = _WILSON_Z * F.sqrt(
        successes * (trials - successes) / trials + _WILSON_Z**2 / 4
    )
    return (successes + _WILSON_Z**2 / 2 - margin) / (trials + _WILSON_Z**2)


def _replace_text(
    df: DataFrame, new_text: Column, length_column: str | None
) -> DataFrame:
    """Update `text` and the optional `length_column` in rows where `new_text` is not null."""
    temp_column = f"changed_{uuid.uuid4().hex}"
    updates = {"text": F.coalesce(temp_column, "text")}
    if length_column:
        length = F.length(temp_column).cast(df.schema[length_column].dataType)
        updates[length_column] = F.coalesce(length, length_column)
    return df.withColumn(temp_column, new_text).withColumns(updates).drop(temp_column)


def _replace(text: str, spans: list[dict] | None) -> str | None:
    """Replace the spans in `text` with placeholders, or return None if there are no spans."""
    if not spans:
        return None
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]
